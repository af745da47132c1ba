"""Maximum inner product search with randomly rotated one-bit codes (RaBitQ: Gao and Long, 2024).

Each vector is mean-centred, randomly rotated and quantized to its sign bits. Together with a few scalars,
these give an unbiased estimate of any inner product and an error bound. A vector is scored exactly
only if its upper bound reaches the query's current k-th best exact score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
)

from forecourt.functions.columns import column
from forecourt.llm.arrays import (
    to_binary_array,
    columns_to_numpy,
    from_binary_array,
    from_list_array,
    concat_ranges,
    run_offsets,
)
from forecourt.llm.corpus import limit_arrow_batch_size
from forecourt.llm.shards import MAX_PARTITIONS
from forecourt.operators.ordering import top_k_rows
from forecourt.storage import checkpoint

QUANTIZED_SCHEMA = "id bigint, vector array<double>, code binary, scale double, error double, shift double"
NEIGHBOUR_SCHEMA = "query_id bigint, vec_id bigint, score double"

# Approximate maximum number of components per block. A task holds one vector block and one query block.
BLOCK_COMPONENTS = 1 << 21
MIN_BLOCKS = 4

# Batch sizes within a task: estimates, and vector components for exact scoring.
ESTIMATES_PER_BATCH = 1 << 19
COMPONENTS_PER_BATCH = 1 << 18

# Number of top-estimate candidates, per requested neighbour, used to set a query's initial threshold.
SEEDS_PER_NEIGHBOUR = 2
ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Quantizer:
    """One-bit quantizer defined by a centroid and a random rotation into a space with one dimension per bit."""

    centre: np.ndarray
    rotation: np.ndarray

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Convert vectors to matrix rows, zero-padded or truncated to the centroid's dimension."""
        values, lengths = from_list_array(vectors)
        rows = np.zeros((len(lengths), len(self.centre)))
        rows[np.arange(len(self.centre)) < lengths[:, None]] = values[
            concat_ranges(0, lengths) < len(self.centre)
        ]
        return rows

    def directions(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's rotated unit direction and distance from the centroid."""
        residuals = vectors - self.centre
        distances = np.linalg.norm(residuals, axis=1)
        return (
            residuals / np.where(distances > 0, distances, 1)[:, None] @ self.rotation,
            distances,
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add the packed sign bits and the correction factors used to estimate inner products."""
        n_bits = self.rotation.shape[1]
        for batch in batches:
            vectors = self.matrix(batch["vector"])
            directions, distances = self.directions(vectors)
            # Cosine similarity between each direction and its sign vector.
            cosine = np.clip(
                np.abs(directions).sum(axis=1), 1, math.sqrt(n_bits)
            ) / math.sqrt(n_bits)
            codes = to_binary_array(
                np.packbits(directions > 0), np.arange(len(batch) + 1) * (n_bits // 8)
            )
            new_columns = {
                "code": codes.cast(pa.binary()),
                "scale": distances / cosine / math.sqrt(n_bits),
                "error": distances * np.sqrt((1 - cosine**2) / (n_bits - 1)) / cosine,
                "shift": (vectors - self.centre) @ self.centre,
            }
            yield pa.record_batch(
                {"id": batch["id"], "vector": batch["vector"], **new_columns}
            )


@dataclass(frozen=True)
class VectorIndex:
    """A table's valid vectors and their quantized codes, checkpointed to shared storage.

    A row is excluded from both indexing and querying if its id is null or its vector is null, empty, all
    zeros, or has a null or non-finite component. Rows are deduplicated by id, keeping the maximum
    vector. Shorter vectors are zero-padded. Other columns are ignored.
    """

    coded: DataFrame
    n_vectors: int
    quantizer: Quantizer

    @classmethod
    def build(
        cls,
        df: DataFrame,
        min_bits: int = 256,
        seed: int = 0,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> "VectorIndex":
        """Build an index using one bit per dimension, and at least ``min_bits`` bits per vector."""
        valid_vectors = _select_valid_vectors(df, key, vector)
        dimension_stats = (
            valid_vectors.select(posexplode("vector"))
            .groupBy("pos")
            .agg(F.sum("col"), count("*"))
        )
        totals = sorted(dimension_stats.collect()) or [(0, 0.0, 0)]
        n_vectors = totals[0][2]
        centre = np.array([total for _, total, _ in totals]) / max(n_vectors, 1)
        n_bits = 64 * math.ceil(max(len(centre), min_bits) / 64)
        basis, triangular = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((n_bits, len(centre)))
        )
        quantizer = Quantizer(centre, (basis * np.sign(triangular.diagonal())).T)
        limit_arrow_batch_size(df.sparkSession)
        return cls(
            checkpoint(valid_vectors.mapInArrow(quantizer.encode, QUANTIZED_SCHEMA)),
            n_vectors,
            quantizer,
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float = 2.5,
        key: str = "vec_id",
        vector: str = "embedding",
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id`` and exact ``score``.

        Vectors with the same id as the query are excluded, and ties go to the smaller id. The error bound
        is ``confidence`` standard deviations; a neighbour is missed only if its score is underestimated
        by more than that. The result is empty if there are no vectors or no queries.
        """
        if k < 1 or confidence < 0:
            raise ValueError(
                "Ask for at least one neighbour, with a confidence that is not negative"
            )
        valid_queries = checkpoint(_select_valid_vectors(queries, key, vector))
        quantizer = self.quantizer
        block_rows = max(
            1,
            BLOCK_COMPONENTS
            // max(len(quantizer.centre), quantizer.rotation.shape[1] // 2),
        )
        n_blocks = max(MIN_BLOCKS, math.ceil(self.n_vectors / block_rows))
        n_cores = queries.sparkSession.sparkContext.defaultParallelism
        n_query_blocks = math.ceil(
            max(valid_queries.count() / block_rows, n_cores / n_blocks)
        )

        def replicate_blocks(
            df: DataFrame, n_own: int, own_stride: int, n_other: int, other_stride: int
        ):
            """Replicate each block to one grid cell per block of the other side, for a blocked cross join."""
            first_cell = pmod(F.hash("id"), lit(n_own)) * own_stride
            cells = explode(
                sequence(
                    first_cell,
                    first_cell + (n_other - 1) * other_stride,
                    lit(other_stride),
                )
            )
            n_partitions = min(n_own * n_other, MAX_PARTITIONS)
            return (
                df.withColumn("cell", cells)
                .repartitionById(n_partitions, "cell")
                .groupBy("cell")
            )

        cells = replicate_blocks(
            valid_queries, n_query_blocks, n_blocks, n_blocks, 1
        ).cogroup(replicate_blocks(self.coded, n_blocks, 1, n_query_blocks, n_blocks))
        candidates = cells.applyInArrow(
            lambda left, right: _search_block(left, right, quantizer, k, confidence),
            NEIGHBOUR_SCHEMA,
        )
        top_k = top_k_rows(
            candidates, [desc("score"), asc("vec_id")], k, within=["query_id"]
        )
        return top_k.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _select_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    projected = df.select(
        column(key).cast("bigint").alias("id"),
        column(vector).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    valid = projected.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda value: value != 0)
    )
    return valid.groupBy("id").agg(F.max("vector").alias("vector"))


def _search_block(
    query_block: pa.Table,
    index_block: pa.Table,
    quantizer: Quantizer,
    k: int,
    confidence: float,
) -> pa.Table:
    results = [
        pa.table(
            {
                "query_id": np.empty(0, np.int64),
                "vec_id": np.empty(0, np.int64),
                "score": np.empty(0),
            }
        )
    ]
    if not query_block.num_rows or not index_block.num_rows:
        return results[0]
    ids, scales, errors, shifts = columns_to_numpy(
        index_block, "id", "scale", "error", "shift"
    )
    vectors = quantizer.matrix(index_block["vector"].combine_chunks())
    bits = np.unpackbits(
        from_binary_array(index_block["code"].combine_chunks())[0]
    ).reshape(len(ids), -1)
    signs = bits.astype(np.float32) * 2 - 1
    n_seeds = SEEDS_PER_NEIGHBOUR * k

    for batch in query_block.combine_chunks().to_batches(
        max(1, ESTIMATES_PER_BATCH // len(ids))
    ):
        query_ids = batch["id"].to_numpy()
        queries = quantizer.matrix(batch["vector"])
        directions, distances = quantizer.directions(queries)
        estimates = (
            (directions.astype(np.float32) @ signs.T) * scales * distances[:, None]
        )
        estimates += shifts + (queries @ quantizer.centre)[:, None]
        is_candidate = query_ids[:, None] != ids
        if n_seeds < len(ids):
            seeds = np.argpartition(
                np.where(is_candidate, estimates, -np.inf), -n_seeds, axis=1
            )[:, -n_seeds:]
            seed_scores = _exact(
                queries,
                np.repeat(np.arange(len(queries)), n_seeds),
                vectors,
                seeds.ravel(),
            )
            thresholds = np.sort(seed_scores.reshape(-1, n_seeds), axis=1)[:, [-k]]
            upper_bounds = estimates + confidence * distances[:, None] * errors
            np.put_along_axis(upper_bounds, seeds, np.inf, axis=1)
            is_candidate &= ~(
                upper_bounds < thresholds - ROUNDING_TOLERANCE * np.abs(thresholds)
            )
        query_idx, candidate_idx = np.nonzero(is_candidate)
        scores = _exact(queries, query_idx, vectors, candidate_idx)
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, np.diff(run_offsets(query_idx))) < k]
        columns = {
            "query_id": query_ids[query_idx[top_k]],
            "vec_id": ids[candidate_idx[top_k]],
            "score": scores[top_k],
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results).combine_chunks()


def _exact(
    queries: np.ndarray, query: np.ndarray, vectors: np.ndarray, candidate: np.ndarray
) -> np.ndarray:
    """Compute each pair's inner product, summing in component order so that equal vectors tie exactly."""
    scores = np.empty(len(query))
    batch_size = max(1, COMPONENTS_PER_BATCH // queries.shape[1])
    for start in range(0, len(query), batch_size):
        pairs = slice(start, start + batch_size)
        scores[pairs] = np.cumsum(
            queries[query[pairs]] * vectors[candidate[pairs]], axis=1
        )[:, -1]
    return scores
