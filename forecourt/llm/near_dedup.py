"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, 2012).

If two fingerprints are within a Hamming distance, at least one of their segments is within a
proportional share of that distance. Each segment therefore gets a hash table, which is probed with
every value in a small Hamming ball around the segment. Fingerprints are deduplicated before the search.
"""

from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forecourt.functions.columns import literal_array
from forecourt.llm.arrays import segment_ids, concat_ranges
from forecourt.llm.components import connected_components
from forecourt.llm.corpus import DOC_KEY_COLUMNS, Corpus, with_arrow_columns
from forecourt.llm.hamming import (
    FINGERPRINT_BITS,
    bit_blocks,
    majority_bits,
    bit_mask,
    find_bucket_matches,
)
from forecourt.llm.text import Words
from forecourt.llm.workspace import Workspace
from forecourt.operators.joins import Lookup
from forecourt.operators.ordering import top_k_rows
from forecourt.storage import checkpoint

SHINGLE_SEED = 42


@dataclass(frozen=True)
class SimHashDedup:
    """Transitively groups documents whose fingerprints differ by at most ``max_distance`` bits.

    Each fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles,
    after lowercasing A-Z. A text shorter than a shingle counts as one shingle. Null or blank text has
    fingerprint zero and is matched like any other. ``n_segments`` only affects performance: two 32-bit
    segments keep buckets small for up to billions of documents.
    """

    shingle_words: int = 3
    max_distance: int = 3
    n_segments: int = 2

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.max_distance < 0
            or not 1 <= self.n_segments <= FINGERPRINT_BITS
        ):
            raise ValueError(f"Impossible settings: {self}")

    def groups(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum id in its group).

        Duplicate rows are preserved. Null ids are grouped normally, but ``component_id`` is null only if
        the group has no other id. Other columns are ignored, and empty input gives an empty result.
        """
        return self._grouped(Corpus(docs, text, key)).select(
            "doc_id", "fingerprint", "component_id"
        )

    def apply(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep exactly one row per group, with all its columns: the one with the minimum id, nulls last.

        Ties, such as between duplicate rows, are broken by a content hash.
        """
        corpus = Corpus(docs, text, key)
        duplicates = (
            self._grouped(corpus)
            .filter("NOT is_first")
            .select(*DOC_KEY_COLUMNS, lit(True).alias("is_later"))
        )
        flagged = Lookup.measure(duplicates.distinct()).attach_to(
            corpus.identified, DOC_KEY_COLUMNS, "left"
        )
        deduped = flagged.filter("is_later IS NULL")
        if not corpus.has_unique_ids:
            deduped = top_k_rows(
                deduped,
                [xxhash64(struct(*corpus.carried).cast("string"))],
                1,
                within=DOC_KEY_COLUMNS,
            )
        return corpus.restore(deduped)

    def _grouped(self, corpus: Corpus) -> DataFrame:
        compute_fingerprints = partial(
            shingle_fingerprints, shingle_words=self.shingle_words
        )
        rows = with_arrow_columns(
            corpus.identified, compute_fingerprints, ["text"], "fingerprint bigint"
        )
        fingerprints = checkpoint(
            rows.select("doc_id", *DOC_KEY_COLUMNS, "fingerprint")
        )
        with Workspace(fingerprints.sparkSession) as workspace:
            edges = self._links(
                workspace.store(fingerprints.select("fingerprint").distinct())
            )
            roots = workspace.keep(
                connected_components(edges, workspace).withColumnRenamed(
                    "node", "fingerprint"
                )
            )
        labelled = roots.attach_to(fingerprints, ["fingerprint"], "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        groups = labelled.groupBy("root").agg(
            F.min(struct(*DOC_KEY_COLUMNS)).alias("first"), F.min("doc_id"), count("*")
        )
        duplicate_groups = groups.toDF("root", "first", "least_id", "n_rows").filter(
            "n_rows > 1"
        )
        canonical = duplicate_groups.selectExpr(
            "root",
            "least_id",
            "first.doc AS first_doc",
            "first.variant AS first_variant",
        )
        is_first = expr(
            "first_doc IS NULL OR (doc = first_doc AND variant = first_variant)"
        )
        joined = Lookup.measure(canonical).attach_to(labelled, ["root"], "left")
        return joined.withColumns(
            {"component_id": coalesce("least_id", "doc_id"), "is_first": is_first}
        )

    def _links(self, fingerprints: DataFrame) -> DataFrame:
        """Return partial adjacency lists of fingerprints that together cover every near-duplicate edge."""
        flips = [
            {"table": table, "mask": bit_mask(*segment), "flip": bit_mask(*bits)}
            for table, segment in enumerate(bit_blocks(self.n_segments))
            for n_bits in range((self.max_distance - table) // self.n_segments + 1)
            for bits in combinations(segment, n_bits)
        ]
        exploded = fingerprints.select(
            "*",
            inline(literal_array(flips, "struct<table:int,mask:bigint,flip:bigint>")),
        )
        segment_key = col("fingerprint").bitwiseAND(col("mask"))
        keyed = exploded.withColumn("key", segment_key.bitwiseXOR(col("flip")))
        # Hamming distance is symmetric, so only the side with the larger segment value needs to probe.
        entries = keyed.filter("flip = 0")
        probes = keyed.filter(col("key") <= segment_key)
        return find_bucket_matches(
            entries.drop("mask", "flip"), probes.drop("mask", "flip"), self.max_distance
        )


def shingle_fingerprints(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Compute the SimHash fingerprint of each text, returned as a single column."""
    words = Words.of(texts, lower_case=True)
    normalized, offsets = words.single_spaced()
    lengths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(lengths, words.counts - lengths + 1, 0)
    first_word = concat_ranges(words.offsets[:-1], n_shingles)
    text_idx = segment_ids(n_shingles)
    data = normalized.tobytes()
    bounds = zip(
        offsets[first_word].data, (offsets[first_word + lengths[text_idx]] - 1).data
    )
    hashes = np.fromiter(
        (xxh64_intdigest(data[start:end], SHINGLE_SEED) for start, end in bounds),
        np.uint64,
    )
    return [majority_bits(hashes, text_idx, len(texts))]
