"""Weighted SimHash fingerprints, searched with permuted block tables (Manku, Jain and Das Sarma, 2007)."""

from itertools import chain, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    collect_list,
    flatten,
    posexplode,
    sort_array,
)

from forecourt.functions.columns import column, literal_array
from forecourt.llm.arrays import mix64, segment_ids
from forecourt.llm.corpus import Corpus, with_arrow_columns
from forecourt.llm.hamming import (
    FINGERPRINT_BITS,
    bit_blocks,
    hamming_distance,
    majority_bits,
    bit_mask,
    find_bucket_matches,
)
from forecourt.llm.text import SHINGLE_MULTIPLIER, Words
from forecourt.storage import checkpoint

# Table keys use SPARE_KEY_BITS more bits than are needed to index the fingerprints, up to MAX_KEY_BLOCKS
# blocks. Longer keys give smaller buckets but require more tables.
SPARE_KEY_BITS = 3
MAX_KEY_BLOCKS = 4


def with_fingerprints(docs: DataFrame, **texts: str) -> DataFrame:
    """Add a 64-bit fingerprint for each named text column. By default, compute ``fingerprint`` from ``text``.

    Terms are word bigrams, with A-Z lowercased. Each term is weighted by the bit length of its count, so
    frequent terms do not dominate. It votes with that weight for the bits set in its hash and against
    the unset bits; ties resolve to 0.

    A fingerprint depends only on its text, so identical texts and duplicate rows get the same value. Null
    and blank texts get 0. Empty input produces empty output. Existing columns of the same name are replaced.
    """
    texts = texts or {"fingerprint": "text"}
    inputs = {f"text_{position}": name for position, name in enumerate(texts.values())}
    corpus = Corpus(docs, inputs["text_0"], **inputs)
    schema = ", ".join(f"{name} bigint" for name in texts)
    df = with_arrow_columns(
        corpus.rows,
        lambda *columns: [_compute_fingerprints(col) for col in columns],
        list(inputs),
        schema,
    )
    return corpus.restore(df, *texts)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - hamming_distance(first, second) / FINGERPRINT_BITS


def find_near_fingerprints(
    df: DataFrame, radius: int = 3, fingerprint: str = "fingerprint"
) -> DataFrame:
    """Return each ``fingerprint`` that has matches within ``radius`` bits, with a sorted array of its ``neighbours``.

    The bits are split into blocks, and matching fingerprints differ in at most ``radius`` of them. One
    table is built for each combination of all but ``radius`` blocks. Grouping by the selected blocks
    finds the same candidates as permuting those blocks to the front and sorting.

    Duplicates and nulls are dropped first, so each array is bounded by the size of the Hamming ball.
    """
    if not 0 <= radius <= FINGERPRINT_BITS - MAX_KEY_BLOCKS:
        raise ValueError(
            f"The radius must be from 0 to {FINGERPRINT_BITS - MAX_KEY_BLOCKS}"
        )
    distinct_df = checkpoint(
        df.select(column(fingerprint).alias("fingerprint")).dropna().distinct()
    )
    masks = posexplode(
        literal_array(_table_masks(radius, distinct_df.count()), "bigint")
    ).alias("table", "mask")
    entries = distinct_df.select("fingerprint", masks).selectExpr(
        "`table`", "fingerprint & mask AS key", "fingerprint"
    )
    matches = find_bucket_matches(entries, entries, radius).groupBy("fingerprint")
    return matches.agg(
        sort_array(array_distinct(flatten(collect_list("matches")))).alias("neighbours")
    )


def _table_masks(radius: int, n_fingerprints: int) -> list[int]:
    target_bits = n_fingerprints.bit_length() + SPARE_KEY_BITS
    valid_block_counts = (
        n
        for n in range(1, MAX_KEY_BLOCKS)
        if FINGERPRINT_BITS * n // (n + radius) >= target_bits
    )
    n_key_blocks = next(valid_block_counts, MAX_KEY_BLOCKS)
    return [
        bit_mask(*chain(*blocks))
        for blocks in combinations(bit_blocks(n_key_blocks + radius), n_key_blocks)
    ]


def _compute_fingerprints(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts, lower_case=True)
    hashes = words.hashes()
    text_ids = segment_ids(words.counts)
    terms = hashes * SHINGLE_MULTIPLIER
    terms[:-1] += hashes[1:] * (text_ids[1:] == text_ids[:-1])
    terms = mix64(terms)
    term_ids, unique_terms = pd.factorize(
        terms + text_ids.view(np.uint64), size_hint=len(terms)
    )
    term_positions = np.empty(len(unique_terms), np.int64)
    term_positions[term_ids] = np.arange(len(term_ids))
    _, weights = np.frexp(np.bincount(term_ids))
    return majority_bits(
        terms[term_positions],
        text_ids[term_positions],
        len(texts),
        weights.astype(np.float64),
    )
