"""Line-level near-duplicate removal using an exact set-similarity join.

1. Count token frequencies, to sort each line's tokens from rarest to most frequent.
2. Keep only the first line for each distinct token set. The rest are known duplicates.
3. Shard each set by its prefix tokens and generate candidates with the filters in ``token_sets``.
4. Verify each candidate pair by computing Jaccard similarity on the actual words.

One earlier match is enough to mark a line as a duplicate, so each pass generates only a few candidates
per line. Lines with no match and a truncated search are retried in further passes until none remain. The
cost of a large near-duplicate cluster is thus linear in its size, and the result equals an all-pairs comparison.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    get,
    inline,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)

from forecourt.llm import shards, token_sets
from forecourt.llm.arrays import (
    columns_to_numpy,
    from_list_array,
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    spread,
)
from forecourt.llm.corpus import (
    DOC_KEY_COLUMNS,
    Corpus,
    limit_arrow_batch_size,
    with_arrow_columns,
    with_columns_evaluated_once,
)
from forecourt.llm.shards import Shards, shard_count
from forecourt.llm.text import WORD_PATTERN, Words, slice_batches
from forecourt.llm.token_sets import (
    EARLIER_LINE_KEY,
    ENTRY,
    LINE_KEY,
    PROBE,
    SLOT_BITS,
    token_slots,
)
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import Lookup

N_SLOTS = 1 << SLOT_BITS
STRIPE_SCHEMA = "stripe int, counts binary"

# Memory used per posting while its shard is searched.
POSTING_BYTES = 80

FIRST_QUOTA = 3
QUOTA_GROWTH = 128


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove lines whose token set has a Jaccard similarity of at least ``threshold`` to that of an earlier line.

    Text is split on line feeds, and each line is tokenized into words with A-Z lowercased. Lines are ordered
    by document id, then by line number; an earlier line counts as a match even if it is itself removed.
    The text column is overwritten, and ``n_lines`` and ``n_removed`` are added or overwritten.

    Blank lines are preserved, and null text stays null with zero lines. Null ids sort last. Rows with the same
    id are ordered by text hash; duplicate rows are treated as one document and all get the same result.
    Empty input gives empty output, and other columns pass through.
    """
    ratio = Fraction(threshold).limit_denominator(10_000)
    if not 0 < ratio <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    corpus = Corpus(docs, text, key)
    limit_arrow_batch_size(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        compute_signatures = partial(
            token_sets.signatures, counts=_token_counts(corpus.rows), threshold=ratio
        )
        signatures_df = corpus.texts.mapInArrow(
            compute_signatures, token_sets.SIGNATURE_SCHEMA
        )
        first_line = F.min(struct(*LINE_KEY, "size", "prefix", "bitmap")).alias("first")
        sets_df = workspace.store(
            signatures_df.groupBy("digest", "check").agg(first_line).select("first.*")
        )
        duplicates_df = reduce(
            DataFrame.union, _find_duplicate_lines(sets_df, corpus, ratio, workspace)
        )
        deduped_df = sets_df.select(*LINE_KEY).join(
            duplicates_df, list(LINE_KEY), "anti"
        )
        retained_lookup = workspace.keep(
            deduped_df.groupBy(*DOC_KEY_COLUMNS).agg(collect_list("line").alias("kept"))
        )
    result_df = _with_kept_lines(
        retained_lookup.attach_to(corpus.identified, DOC_KEY_COLUMNS, "left")
    )
    return corpus.restore(result_df, "n_lines", "n_removed", text_as=text)


def _token_counts(df: DataFrame) -> np.ndarray:
    """Return the corpus-wide token frequency per hash slot, log-scaled to one byte.

    Each task builds its own array of partial counts, which are then summed by stripe (a range of slots).
    """
    n_stripes = 1 << df.sparkSession.sparkContext.defaultParallelism.bit_length()

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(N_SLOTS, np.int64)
        for batch in slice_batches(batches):
            np.add.at(
                counts,
                token_slots(Words.of(batch["text"], lower_case=True).hashes()),
                1,
            )
        if counts.any():
            stripes = [
                pa.compress(stripe, "zstd", asbytes=True)
                for stripe in counts.reshape(n_stripes, -1)
            ]
            yield pa.record_batch(
                {"stripe": np.arange(n_stripes, dtype=np.int32), "counts": stripes}
            )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(N_SLOTS // n_stripes, np.int64)
        stripe = None
        for batch in batches:
            stripe = batch["stripe"][:1]
            for counts in batch["counts"]:
                totals += np.frombuffer(
                    pa.decompress(counts.as_py(), totals.nbytes, "zstd"), np.int64
                )
        if stripe is not None:
            yield pa.record_batch(
                {
                    "stripe": stripe,
                    "counts": [(4 * np.log2(totals + 1)).astype(np.uint8).tobytes()],
                }
            )

    partial_counts_df = (
        df.select("text")
        .mapInArrow(count_tokens, STRIPE_SCHEMA)
        .repartitionById(n_stripes, "stripe")
    )
    log_counts = np.zeros((n_stripes, N_SLOTS // n_stripes), np.uint8)
    for stripe, counts in partial_counts_df.mapInArrow(
        merge_counts, STRIPE_SCHEMA
    ).collect():
        log_counts[stripe] = np.frombuffer(counts, np.uint8)
    return log_counts.ravel()


def _find_duplicate_lines(
    sets_df: DataFrame, corpus: Corpus, threshold: Fraction, workspace: Workspace
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass with the line keys of token sets that match an earlier set."""
    n_postings = sets_df.agg(F.sum(size("prefix"))).first()[0] or 0
    n_shards = min(
        shard_count(sets_df.sparkSession, n_postings * POSTING_BYTES), N_SLOTS
    )
    entry_splits = _pieces(_count_postings_by_slot(sets_df, n_shards))
    partitioner = _PostingPartitioner(entry_splits)
    flagged_df = sets_df.withColumn("is_open", lit(True))
    quota = FIRST_QUOTA
    while True:
        search = partial(token_sets.candidates, threshold=threshold, quota=quota)
        candidates_df = Shards.scatter(
            flagged_df, partitioner.postings, partitioner.n_cells
        ).gather(search, token_sets.CANDIDATE_SCHEMA)
        pairs = workspace.store(
            candidates_df.groupBy(*LINE_KEY, *EARLIER_LINE_KEY).agg(
                F.max("cut_off").alias("cut_off")
            )
        )
        results_df = workspace.store(
            _verify_candidates(pairs, corpus, threshold, workspace)
        )
        yield results_df.filter("is_match").select(*LINE_KEY)
        unresolved = Lookup.measure(
            results_df.filter("cut_off AND NOT is_match").selectExpr(
                *LINE_KEY, "true AS is_open"
            )
        )
        if not unresolved.n_bytes:
            return
        flagged_df = unresolved.attach_to(sets_df, LINE_KEY, "left")
        n_probes = _count_postings_by_slot(flagged_df.filter("is_open"), N_SLOTS)
        probe_splits = _pieces(
            np.bincount(
                np.flatnonzero(n_probes) % n_shards, n_probes[n_probes > 0], n_shards
            )
        )
        partitioner = _PostingPartitioner(entry_splits, probe_splits, n_probes > 0)
        quota = quota * QUOTA_GROWTH


def _count_postings_by_slot(sets_df: DataFrame, modulus: int) -> np.ndarray:
    slot = col("col").bitwiseAND(N_SLOTS - 1) % modulus
    counts = (
        sets_df.select(explode("prefix")).groupBy(slot.alias("slot")).count().toArrow()
    )
    return np.bincount(*columns_to_numpy(counts, "slot", "count"), minlength=modulus)


def _pieces(n_postings: np.ndarray) -> np.ndarray:
    return (n_postings * POSTING_BYTES // (1.5 * shards.SHARD_BYTES)).astype(
        np.int64
    ) + 1


class _PostingPartitioner:
    """Assigns postings to partitions (cells). Each token maps to one shard, and skewed shards are split by salting.

    In the first pass, each set is both index entry and probe in one cell of the shard, which matches nearly
    all near-duplicates. Later passes split the entries and the unresolved probes independently, with one cell
    per pair of splits. They emit only tokens whose slots have at least one probe (the ``wanted`` mask).
    """

    def __init__(
        self,
        entry_splits: np.ndarray,
        probe_splits: np.ndarray | None = None,
        slot_mask: np.ndarray | None = None,
    ):
        self.entry_pieces = entry_splits
        self.probe_pieces = probe_splits
        self.wanted = slot_mask
        self.first_cells = sizes_to_offsets(
            entry_splits if slot_mask is None else entry_splits * probe_splits
        )
        self.n_cells = int(self.first_cells[-1])

    def postings(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        for batch in batches:
            tokens, n_prefix = from_list_array(batch["prefix"])
            row_ids = segment_ids(n_prefix)
            shard = token_slots(tokens) % len(self.entry_pieces)
            salt = spread(1 << 62, *columns_to_numpy(batch, *LINE_KEY))[row_ids]
            sets = batch.select([*LINE_KEY, "size", "bitmap"])
            positions = concat_ranges(0, n_prefix).astype(np.int32)
            is_unresolved = (
                batch["is_open"].is_valid().to_numpy(zero_copy_only=False)[row_ids]
            )
            for role, indices, cells in self._cells(tokens, shard, salt, is_unresolved):
                new_cols = {
                    "token": tokens[indices],
                    "position": positions[indices],
                    "role": np.full(len(indices), role, np.int8),
                    "sees_all": (self.entry_pieces[shard[indices]] == 1)
                    | (role == PROBE),
                    "shard": (self.first_cells[shard[indices]] + cells).astype(
                        np.int32
                    ),
                }
                yield pa.table(
                    [*sets.take(row_ids[indices]).columns, *new_cols.values()],
                    names=[*sets.column_names, *new_cols],
                )

    def _cells(
        self,
        tokens: np.ndarray,
        shard: np.ndarray,
        salt: np.ndarray,
        is_unresolved: np.ndarray,
    ) -> Iterator[tuple]:
        """Yield each role with the indices of its postings and their target cells within the shard."""
        entry_splits = self.entry_pieces[shard]
        if self.wanted is None:
            yield ENTRY | PROBE, np.arange(len(tokens)), salt % entry_splits
            return
        probe_splits = self.probe_pieces[shard]
        n_replicas = probe_splits * self.wanted[token_slots(tokens)]
        indices = segment_ids(n_replicas)
        yield ENTRY, indices, concat_ranges(0, n_replicas) * entry_splits[
            indices
        ] + salt[indices] % entry_splits[indices]
        n_replicas = entry_splits * is_unresolved
        indices = segment_ids(n_replicas)
        yield PROBE, indices, salt[indices] % probe_splits[indices] * entry_splits[
            indices
        ] + concat_ranges(0, n_replicas)


def _verify_candidates(
    pairs: DataFrame, corpus: Corpus, threshold: Fraction, workspace: Workspace
) -> DataFrame:
    """Return, per line with candidates, whether any matched (``is_match``) and the truncation flag ``cut_off``."""
    later = struct(*LINE_KEY)
    earlier = struct(
        *(
            col(earlier_name).alias(name)
            for name, earlier_name in zip(LINE_KEY, EARLIER_LINE_KEY)
        )
    )
    unpaired_df = pairs.filter(later == earlier).withColumn("is_match", lit(False))
    paired_df = pairs.filter(later != earlier)
    lines_df = workspace.store(
        _fetch_line_content(paired_df.select(inline(array(later, earlier))), corpus)
    )

    def meets_threshold(left: pa.Array, right: pa.Array) -> list[list[bool]]:
        sets = (
            (set(line.lower().split()) for line in side.cast("binary").to_pylist())
            for side in (left, right)
        )
        sizes = ((len(x & y), len(x) + len(y)) for x, y in zip(*sets))
        return [
            [
                overlap * threshold.denominator
                >= (total - overlap) * threshold.numerator
                for overlap, total in sizes
            ]
        ]

    # Join skew is bounded because a line is a candidate only for the probes in its own cells.
    joined_df = paired_df.join(
        lines_df.toDF(*EARLIER_LINE_KEY, "other"), list(EARLIER_LINE_KEY)
    ).join(lines_df, list(LINE_KEY))
    verified_df = with_arrow_columns(
        joined_df, meets_threshold, ["content", "other"], "is_match boolean"
    )
    by_line = verified_df.unionByName(unpaired_df, allowMissingColumns=True).groupBy(
        *LINE_KEY
    )
    return by_line.agg(*(F.max(name).alias(name) for name in ("is_match", "cut_off")))


def _fetch_line_content(line_keys_df: DataFrame, corpus: Corpus) -> DataFrame:
    """Return one row per distinct line key, with the line's text in ``content``."""
    line_lookup = Lookup.measure(
        line_keys_df.groupBy(*DOC_KEY_COLUMNS).agg(collect_set("line").alias("wanted"))
    )
    split_df = with_columns_evaluated_once(
        line_lookup.attach_to(corpus.texts, DOC_KEY_COLUMNS), lines=split("text", "\n")
    )
    line_structs = transform(
        "wanted",
        lambda line: struct(line.alias("line"), get("lines", line).alias("content")),
    )
    lines_df = split_df.select(*DOC_KEY_COLUMNS, inline(line_structs))
    return (
        lines_df if corpus.has_unique_ids else lines_df.dropDuplicates(list(LINE_KEY))
    )


def _with_kept_lines(df: DataFrame) -> DataFrame:
    split_df = with_columns_evaluated_once(df, lines=split("text", "\n"))
    blank_indices = array_compact(
        transform("lines", lambda line, index: when(~line.rlike(WORD_PATTERN), index))
    )
    return with_columns_evaluated_once(
        split_df.withColumn(
            "kept", sort_array(concat(coalesce("kept", array()), blank_indices))
        ),
        text=array_join(transform("kept", lambda index: get("lines", index)), "\n"),
        n_lines=zeroifnull(array_size("lines")).cast("bigint"),
        n_removed=zeroifnull(array_size("lines") - array_size("kept")).cast("bigint"),
    )
