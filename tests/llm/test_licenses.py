import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import jobs, license_texts
from forecourt.llm.license_texts import TEMPLATES, LicenseTemplate
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.patience import align, longest_increasing_subsequence
from tests.llm.corpora import create_test_df, generate_prose, read_documents

SEQUENCES = st.lists(st.integers(0, 6), max_size=25)

NOTICES = {
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def plain(template_text: str) -> str:
    return template_text.replace("[", "").replace("]", "")


def collect_license_scan(spark, texts, **options):
    return scan_licenses(
        create_test_df(spark, [[text] for text in texts], "text string"), **options
    ).collect()


@settings(deadline=None)
@given(st.permutations(range(7)))
def test_increasing_subsequence_has_maximum_length(values):
    actual = [
        value for _, value in longest_increasing_subsequence(list(enumerate(values)))
    ]
    assert actual == sorted(actual)
    assert not any(
        list(candidate) == sorted(candidate)
        for candidate in combinations(values, len(actual) + 1)
    )


@settings(deadline=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_is_maximal_common_subsequence(text, template):
    pairs = align(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    for (prev_i, prev_j), (next_i, next_j) in pairwise(
        [(-1, -1), *pairs, (len(text), len(template))]
    ):
        assert prev_i < next_i and prev_j < next_j
        assert not set(text[prev_i + 1 : next_i]) & set(template[prev_j + 1 : next_j])
    assert len(align(template * 2, template)) == len(template)


def test_each_template_matches_only_its_own_license(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_prose(rng, 50, 'cc')} “{plain(template.wording)}” {generate_prose(rng, 50)}"
        for template in TEMPLATES
    ]
    for template, row in zip(
        TEMPLATES, collect_license_scan(spark, texts), strict=True
    ):
        [finding] = row.licenses
        assert (row.license, row.coverage, finding.terms) == (
            template.license,
            1,
            template.terms,
        )
        assert row.text[finding.start : finding.end] == plain(template.wording).strip(
            "\n./"
        )


def test_handles_edited_scattered_and_repeated_license_text(spark):
    # License texts altered for the test.
    rng = random.Random(0)
    mit_words = plain(license_texts.MIT).split()
    cases = {
        " * ".join(
            "changed" if i % 10 == 9 else word.upper()
            for i, word in enumerate(mit_words)
        ): ["MIT"],
        " ".join(mit_words[:60]): [],
        " ".join(rng.sample(mit_words, len(mit_words))): [],
        " ".join(f"{word} {generate_prose(rng, 30)}" for word in mit_words): [],
        " ".join(mit_words * 5): ["MIT"],
        "All rights reserved. " * 2000: ["LicenseRef-All-Rights-Reserved"],
        "All men have rights, and some seats are reserved": [],
        "Released under the Beerware License": [],
        "Distributed under the MIT licence": ["MIT"],
        f"{generate_prose(rng, 200_000)} Licensed under CC BY 4.0 or {' '.join(mit_words)}": [
            "MIT",
            "CC-BY-4.0",
        ],
    }
    rows = collect_license_scan(spark, cases)
    assert [[finding.license for finding in row.licenses] for row in rows] == list(
        cases.values()
    )
    assert rows[0].coverage == pytest.approx(0.9, abs=0.01)


def test_custom_templates_support_non_latin_scripts(spark):
    custom_templates = [
        LicenseTemplate("Own", "restricted", "все [права] защищены законом")
    ]
    [row] = collect_license_scan(
        spark, ["«все права защищены»"], templates=custom_templates
    )
    assert (row.license, row.coverage) == ("Own", 0.75)


def test_job_matches_substring_search_for_notices(spark, medium):
    rows = jobs.document_licenses(spark, medium).collect()
    assert {
        row.doc_id: {finding.license for finding in row.licenses} for row in rows
    } == {
        doc["doc_id"]: {
            license_id
            for notice, license_id in NOTICES.items()
            if notice in doc["text"]
        }
        for doc in read_documents(medium)
    }


def test_dirty_rows_have_no_license_and_preserve_columns(untidy, no_documents):
    rows = scan_licenses(untidy.selectExpr("*", "7 AS License")).collect()
    assert list(map(tuple, rows)) == [(*row, None, 0.0, []) for row in untidy.collect()]
    assert scan_licenses(no_documents).collect() == []
