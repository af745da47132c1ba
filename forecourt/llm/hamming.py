"""Bitwise majority voting and bucketed Hamming distance search for 64-bit fingerprints."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    lower,
    lpad,
    pmod,
    sequence,
)

from forecourt.operators.joins import Lookup

FINGERPRINT_BITS = 64

# Buckets with more fingerprints than this are salted into sub-buckets of about this size.
BUCKET_SIZE = 2048


def majority_bits(
    hashes: np.ndarray,
    texts: np.ndarray,
    n_texts: int,
    weights: np.ndarray | None = None,
) -> np.ndarray:
    """Return the weighted bitwise majority of each text's hashes as a signed integer. Ties resolve to 0."""
    signs = (
        np.unpackbits(
            np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
        )
        * 2.0
        - 1
    )
    bin_offsets = texts * 256
    octets = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)
    votes = [
        np.bincount(bin_offsets + octet, weights, n_texts * 256).reshape(-1, 256)
        @ signs
        for octet in octets.T
    ]
    return (
        np.packbits(np.hstack(votes) > 0, axis=1, bitorder="little").view("<i8").ravel()
    )


def hamming_distance(first: Column, second: Column) -> Column:
    """Count the bits that differ between two fingerprints."""
    return bit_count(first.bitwiseXOR(second))


def to_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as 16 lowercase hexadecimal digits."""
    return lpad(lower(F.hex(fingerprint)), FINGERPRINT_BITS // 4, "0")


def bit_blocks(n_blocks: int) -> list[range]:
    """Split the bit positions into blocks of nearly equal length."""
    return [
        range(
            FINGERPRINT_BITS * block // n_blocks,
            FINGERPRINT_BITS * (block + 1) // n_blocks,
        )
        for block in range(n_blocks)
    ]


def bit_mask(*bits: int) -> int:
    """Return a signed 64-bit integer with only the given bits set."""
    return int.from_bytes(sum(1 << bit for bit in bits).to_bytes(8), signed=True)


def find_bucket_matches(
    entries: DataFrame, probes: DataFrame, radius: int
) -> DataFrame:
    """Return each probe's ``fingerprint`` with ``matches``, the other fingerprints in its bucket within ``radius``.

    Both inputs have the columns ``table``, ``key`` and ``fingerprint``. Skewed buckets are salted on both
    sides: entries by ``piece`` and probes by ``lane``. Each side is replicated across the other's salts,
    so every combination has its own join key. Unmatched probes are dropped.
    """
    bucket_keys = ["table", "key"]
    fingerprint = col("fingerprint")
    salt_counts = entries.groupBy(bucket_keys).agg(
        ceil(count("*") / BUCKET_SIZE).cast("int").alias("n_pieces")
    )
    skewed = Lookup.measure(salt_counts.filter("n_pieces > 1"))

    def add_salt(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        n_salts = coalesce("n_pieces", lit(1))
        salt = pmod(F.hash(fingerprint), n_salts)
        replicas = explode(sequence(lit(0), n_salts - 1))
        return skewed.attach_to(df, bucket_keys, "left").select(
            *bucket_keys, fingerprint, salt.alias(salt_col), replicas.alias(replica_col)
        )

    if skewed.n_bytes:
        entries, probes = add_salt(entries, "piece", "lane"), add_salt(
            probes, "lane", "piece"
        )
    join_keys = [name for name in entries.columns if name != "fingerprint"]
    members = (
        entries.repartition(*join_keys)
        .groupBy(join_keys)
        .agg(collect_list(fingerprint).alias("members"))
    )
    matches = F.filter(
        "members",
        lambda candidate: hamming_distance(fingerprint, candidate).between(1, radius),
    )
    return (
        probes.join(members.hint("merge"), join_keys)
        .select(fingerprint, matches.alias("matches"))
        .filter("size(matches) > 0")
    )
