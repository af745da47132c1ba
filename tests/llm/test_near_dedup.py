import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from forecourt.llm import jobs
from forecourt.llm.components import connected_components
from forecourt.llm.near_dedup import SimHashDedup
from forecourt.llm.workspace import Workspace
from tests.llm.corpora import (
    create_test_df,
    apply_random_edits,
    lower_ascii,
    generate_prose,
    read_documents,
    words_of,
)


def fingerprint(text: str | None, shingle_size: int) -> int:
    words = words_of(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_groups(docs: list, dedup: SimHashDedup) -> list[tuple]:
    """Return (doc_id, fingerprint, minimum doc_id in the group, group label) for each document."""
    hashes = np.array(
        [fingerprint(doc["text"], dedup.shingle_words) for doc in docs], np.uint64
    )
    adjacency, groups = np.bitwise_count(
        hashes[:, None] ^ hashes
    ) <= dedup.max_distance, np.arange(len(docs))
    while not np.array_equal(
        groups, next_groups := np.where(adjacency, groups, len(docs)).min(axis=1)
    ):
        groups = next_groups
    ids = [doc["doc_id"] for doc in docs]
    min_ids = {
        group: doc_id
        for doc_id, group in sorted(
            (pair for pair in zip(ids, groups) if pair[0] is not None)
        )[::-1]
    }
    return [
        (doc_id, simhash, min_ids.get(group), group)
        for doc_id, simhash, group in zip(ids, hashes.tolist(), groups)
    ]


def assert_groups_match_brute_force(docs, dedup: SimHashDedup) -> None:
    actual = Counter(
        (doc_id, simhash % 2**64, min_id)
        for doc_id, simhash, min_id in dedup.groups(docs).collect()
    )
    assert actual == Counter(
        row[:3] for row in brute_force_groups(docs.collect(), dedup)
    )


def test_job_matches_brute_force(spark, medium):
    expected = brute_force_groups(read_documents(medium), SimHashDedup())
    actual = sorted(jobs.near_duplicate_groups(spark, medium).collect())
    assert actual == sorted(
        (doc_id, f"{simhash:016x}", min_id) for doc_id, simhash, min_id, _ in expected
    )


def test_dirty_rows_match_brute_force(untidy):
    assert_groups_match_brute_force(untidy, SimHashDedup())


def test_keeps_exactly_one_row_per_group(untidy):
    rows = untidy.collect()
    deduped_df = SimHashDedup().apply(untidy)
    groups = dict(zip(rows, brute_force_groups(rows, SimHashDedup())))
    assert deduped_df.columns == untidy.columns
    assert Counter(
        (row.doc_id, groups[row][3]) for row in deduped_df.collect()
    ) == Counter({g[2:] for g in groups.values()})


def test_large_near_duplicate_cluster_matches_brute_force(spark, as_if_large):
    rng = random.Random(4)
    original = generate_prose(rng, 250)
    docs = create_test_df(
        spark,
        [(doc_id, apply_random_edits(rng, original, 4)) for doc_id in range(300)],
        "doc_id bigint, text string",
    )
    assert_groups_match_brute_force(
        docs, SimHashDedup(shingle_words=2, max_distance=4, n_segments=3)
    )


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    chain = random.Random(5).sample(range(-30, 30), 60)
    edges = [
        *((a, [b]) for a, b in zip(chain, chain[1:])),
        *((leaf, [999]) for leaf in range(100, 160)),
    ]
    edges_df = create_test_df(
        session,
        random.Random(6).sample(edges, len(edges)),
        "node bigint, neighbours array<bigint>",
    )
    with Workspace(session) as workspace:
        roots = sorted(connected_components(edges_df, workspace).collect())
    assert roots == [(node, -30) for node in range(-29, 30)] + [
        (node, 100) for node in [*range(101, 160), 999]
    ]


def test_empty_input_returns_no_groups(no_documents):
    assert SimHashDedup().groups(no_documents).collect() == []


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="Impossible"):
        SimHashDedup(shingle_words=0)
