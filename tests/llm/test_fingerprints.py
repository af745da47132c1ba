import random
from collections import Counter
from itertools import pairwise
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col

from forecourt.llm import fingerprints
from forecourt.llm.fingerprints import (
    fingerprint_similarity,
    find_near_fingerprints,
    with_fingerprints,
)
from tests.llm.corpora import (
    create_test_df,
    apply_random_edits,
    lower_ascii,
    generate_prose,
    words_of,
)


def test_fingerprint_depends_only_on_normalized_words(untidy):
    rows = with_fingerprints(untidy.selectExpr("*", "'own' AS fingerprint")).collect()
    assert [row[:-1] for row in rows] == untidy.collect()
    reformatted_df = untidy.selectExpr(
        "replace(replace(text, ' ', '\n '), 'k', 'K') AS text"
    )
    rows += with_fingerprints(reformatted_df.repartition(2)).collect()
    word_fingerprints = {
        (tuple(words_of(lower_ascii(row.text))), row.fingerprint) for row in rows
    }
    assert len(word_fingerprints) == len(dict(word_fingerprints))
    assert dict(word_fingerprints)[()] == 0


def expected_similarity(*texts: str) -> float:
    """Estimate the fraction of matching fingerprint bits using random projections of the term weights."""
    term_counts = [Counter(pairwise([*text.split(), None])) for text in texts]
    weights = np.array(
        [
            [tf[term].bit_length() for term in sum(term_counts, Counter())]
            for tf in term_counts
        ],
        float,
    )
    bits_a, bits_b = (
        weights
        @ np.random.default_rng(len(texts[1])).choice(
            [-1.0, 1.0], (weights.shape[1], 500)
        )
        > 0
    )
    return float(np.mean(bits_a == bits_b))


def test_similarity_matches_random_projection_estimate(spark):
    rng, records = random.Random(7), []
    for i in range(60):
        text, suffix = generate_prose(rng, 400), f" la{i}" * 2000
        records += [
            (str(n_edits), text, apply_random_edits(rng, text, n_edits))
            for n_edits in (0, 2, 40)
        ]
        records += [
            ("other", text, generate_prose(rng, 400, "bb")),
            ("refrain", text + suffix, generate_prose(rng, 99) + suffix),
        ]
    pairs_df = with_fingerprints(
        create_test_df(spark, records, "kind string, a string, b string"),
        first="a",
        second="b",
    )
    scores = pairs_df.select(
        "kind", fingerprint_similarity(col("first"), col("second"))
    ).collect()
    for kind in ("0", "2", "40", "other", "refrain"):
        expected = fmean(
            expected_similarity(a, b) for row_kind, a, b in records if row_kind == kind
        )
        assert fmean(
            score for row_kind, score in scores if row_kind == kind
        ) == pytest.approx(expected, abs=0.03)


@pytest.mark.parametrize(("radius", "spare_bits"), [(3, 3), (5, 12)])
def test_block_tables_find_all_pairs_within_hamming_radius(
    spark, as_if_large, monkeypatch, radius, spare_bits
):
    monkeypatch.setattr(fingerprints, "SPARE_KEY_BITS", spare_bits)
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    flipped = [
        centres[i % 6] ^ sum(1 << bit for bit in rng.sample(range(64), i % 7))
        for i in range(420)
    ]
    hashes = np.array(flipped, np.uint64).view(np.int64).tolist()
    result_df = find_near_fingerprints(
        create_test_df(
            spark, [[value] for value in [*hashes, None]], "fingerprint bigint"
        ),
        radius,
    )
    expected = {
        a: sorted(b for b in set(hashes) if 0 < ((a ^ b) % 2**64).bit_count() <= radius)
        for a in hashes
    }
    assert sorted(result_df.collect()) == sorted(
        (value, matches) for value, matches in expected.items() if matches
    )


def test_empty_input_returns_no_fingerprints(no_documents):
    assert find_near_fingerprints(with_fingerprints(no_documents)).collect() == []
