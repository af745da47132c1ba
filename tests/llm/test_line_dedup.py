import random
from collections import Counter
from fractions import Fraction

import pytest
from xxhash import xxh64_intdigest

from forecourt.llm import jobs, line_dedup
from forecourt.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    create_test_df,
    apply_random_edits,
    lower_ascii,
    generate_prose,
    read_documents,
    words_of,
)
from tests.support import get_physical_plan


def brute_force_line_dedup(docs: list, threshold: Fraction) -> Counter:
    def sort_key(doc: tuple) -> tuple:
        doc_id, text = doc
        return (
            doc_id is None,
            doc_id,
            xxh64_intdigest((text or "").encode(), 42) ^ 1 << 63,
        )

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return (
            overlap * threshold.denominator
            >= (len(a) + len(b) - overlap) * threshold.numerator
        )

    seen_token_sets, results, docs = (
        [],
        {},
        [(doc["doc_id"], doc["text"]) for doc in docs],
    )
    for doc_id, text in sorted(set(docs), key=sort_key):
        lines = [] if text is None else text.split("\n")
        unique_lines = []
        for line in lines:
            tokens = set(words_of(lower_ascii(line)))
            if not tokens or not any(
                meets_jaccard_threshold(tokens, other) for other in seen_token_sets
            ):
                unique_lines.append(line)
            seen_token_sets.append(tokens)
        results[doc_id, text] = (
            doc_id,
            text and "\n".join(unique_lines),
            len(lines),
            len(lines) - len(unique_lines),
        )
    return Counter(results[doc] for doc in docs)


def test_job_matches_brute_force_and_splits_each_text_once(spark, small):
    result_df = jobs.unrepeated_lines(spark, small)
    assert (
        get_physical_plan(result_df.filter("text != '' AND n_removed > 0")).count(
            "split("
        )
        == 1
    )
    assert Counter(result_df.collect()) == brute_force_line_dedup(
        read_documents(small), Fraction(4, 5)
    )


def test_dirty_rows_match_brute_force_and_preserve_columns(spark, untidy):
    edge_case_text = "p q r s\nP Q R S t\n\np q r s t u v\n \ns r q p p"
    docs = untidy.unionByName(
        create_test_df(spark, [(9000, edge_case_text, None, None, None)]),
        allowMissingColumns=True,
    )
    result_df = dedup_lines(docs.selectExpr("*", "'own' AS n_lines"))
    assert result_df.columns == [*docs.columns, "n_lines", "n_removed"]
    rows = result_df.collect()
    actual = Counter((*row[:2], *row[-2:]) for row in rows)
    assert actual == brute_force_line_dedup(docs.collect(), Fraction(4, 5))
    assert (9000, "p q r s\n\np q r s t u v\n ", 6, 2) in actual
    assert Counter(row[2:-2] for row in rows) == Counter(
        row[2:] for row in docs.collect()
    )


def test_finds_all_matches_with_split_shards_and_rejected_candidates(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        line_dedup, "_pieces", lambda n_postings: n_postings.astype(int) // 500 + 1
    )
    monkeypatch.setattr(line_dedup, "FIRST_QUOTA", 1)
    monkeypatch.setattr(line_dedup, "QUOTA_GROWTH", 40)
    rng = random.Random(8)
    originals = [generate_prose(rng, length) for length in (5, 20, 66, 230)]
    lines = [
        apply_random_edits(rng, line, rng.randint(1, line.count(" ") // 3 + 1))
        for line in originals * 60
    ]
    lines += [
        " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))) for _ in range(200)
    ]
    rng.shuffle(lines)
    docs = create_test_df(
        spark,
        [(doc_id, "\n".join(lines[doc_id::90])) for doc_id in range(90)],
        "doc_id bigint, text string",
    )
    assert Counter(dedup_lines(docs, 0.7).collect()) == brute_force_line_dedup(
        docs.collect(), Fraction(7, 10)
    )


def test_empty_input_returns_no_rows(no_documents):
    assert dedup_lines(no_documents).collect() == []


def test_rejects_invalid_threshold(tidy):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(tidy, 0)
