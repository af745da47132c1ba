import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forecourt.llm import jobs, neighbours
from forecourt.llm.neighbours import VectorIndex
from tests.llm.corpora import create_test_df

SCHEMA = "vec_id bigint, embedding array<float>"


def recall(result_df, vectors: dict[int, list], query_ids: list[int], k: int) -> float:
    """Validate ranks and scores, then return recall@k against an exact search."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == sorted(query_ids)
    n_hits = 0
    for query_id, rows in rows_by_query.items():
        scores = dict(zip(ids, matrix @ vectors[query_id]))
        del scores[query_id]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        n_hits += len(
            set(sorted(scores, key=scores.get)[-k:]) & {row.vec_id for row in rows}
        )
    return n_hits / (k * len(query_ids))


def test_job_has_high_recall(spark, data_dir):
    source = data_dir / "sf0.1"
    table = pq.read_table(source / "embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    result_df = jobs.nearest_embeddings(spark, str(source))
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert (
        recall(
            result_df, vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
        >= 0.99
    )


def test_multi_block_search_handles_uncentred_vectors_with_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "BLOCK_COMPONENTS", 128 * 400)
    rng = np.random.default_rng(9)
    matrix = (
        rng.normal(size=(2400, 24)) * rng.lognormal(0, 0.5, (2400, 1)) + 2
    ).astype(np.float32)
    vectors = dict(enumerate(matrix.tolist()))
    df = create_test_df(spark, vectors.items(), SCHEMA)
    index = VectorIndex.build(df, min_bits=128)
    assert (
        recall(index.search(df.filter("vec_id < 60"), 10), vectors, list(range(60)), 10)
        >= 0.98
    )

    original_exact, n_scored = neighbours._exact, []
    monkeypatch.setattr(
        neighbours,
        "_exact",
        lambda *args: n_scored.append(len(args[1])) or original_exact(*args),
    )
    queries = pa.table({"id": range(60), "vector": matrix[:60].tolist()})
    neighbours._search_block(queries, index.coded.toArrow(), index.quantizer, 10, 2.5)
    assert sum(n_scored) < 0.05 * 60 * 2400


def test_handles_dirty_rows_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (1, [-1.0, 5.0]),
        (1, [-2.0, 0.0]),
    ]
    df = create_test_df(
        spark,
        [*valid_rows, (None, [9.0, 9.0]), *zip(range(20, 140, 20), invalid_vectors)],
        SCHEMA,
    )
    df = df.selectExpr("*", "'own' AS id", "'own' AS vector", "'own' AS score")
    result_df = VectorIndex.build(df).search(df.filter("vec_id % 20 = 0"), 20)
    assert sorted(result_df.collect()) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_breaks_ties_between_duplicate_vectors_by_id(spark):
    df = create_test_df(
        spark, [(vec_id, [0.1, -0.7, 0.3]) for vec_id in range(300)], SCHEMA
    )
    result_df = VectorIndex.build(df).search(df.filter("vec_id = 2"), 4)
    assert [row.vec_id for row in sorted(result_df.collect())] == [0, 1, 3, 4]


def test_empty_input_returns_no_neighbours(spark):
    df = create_test_df(spark, [], SCHEMA)
    assert VectorIndex.build(df).search(df, 5).collect() == []
