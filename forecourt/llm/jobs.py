"""Jobs that apply each corpus operator to a full table with production settings.

A job's ``source`` is a folder of Parquet tables, or ``catalog:<database>``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, size

from forecourt.llm.hamming import to_hex
from forecourt.llm.language import fit_language_model, identify_languages
from forecourt.llm.licenses import scan_licenses
from forecourt.llm.line_dedup import dedup_lines
from forecourt.llm.mixing import mix_sources
from forecourt.llm.near_dedup import SimHashDedup
from forecourt.llm.neighbours import VectorIndex
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.substring_dedup import dedup_substrings
from forecourt.llm.token_files import write_token_files
from forecourt.llm.tokenizing import resolve_tokenizer_path
from forecourt.reporting import publish_report
from forecourt.sources.catalog import Table
from forecourt.storage import new_scratch_path

DOCUMENTS = Table("documents")
EMBEDDINGS = Table("embeddings")

SOURCE_WEIGHTS = (5, 2, 1)
NEAR_DEDUP = SimHashDedup(shingle_words=3, max_distance=3)
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix with source weights 5, 2 and 1."""
    return mix_sources(
        DOCUMENTS.read(spark, source), SOURCE_WEIGHTS, max_epochs=3
    ).accounts()


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Detect the licences in each document and report how much of the licence text matches."""
    return scan_licenses(_read_texts(spark, source)).drop("text")


def token_checksums(
    spark: SparkSession, source: str, work_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's location, length and checksum.

    The files are written to a new directory under ``work_dir`` (default: the shared folder), whose path is reported.
    """
    folder = new_scratch_path(spark, "tokens", work_dir)
    tokenizer = resolve_tokenizer_path(WORD_TOKENIZER)
    publish_report("token files", folder)
    return write_token_files(
        _read_texts(spark, source), folder, tokenizer, END_OF_DOCUMENT, by_word=True
    ).checksums()


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return NEAR_DEDUP.groups(_read_texts(spark, source)).withColumn(
        "fingerprint", to_hex(col("fingerprint"))
    )


def sampled_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, and report whether they decode to its text."""
    return encode_pieces(
        _read_texts(spark, source), resolve_tokenizer_path(PIECE_MODEL), dropout=0.1
    ).drop("text")


def unrepeated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines with a Jaccard similarity of at least 0.8 to an earlier line from each document."""
    return dedup_lines(_read_texts(spark, source), threshold=0.8)


def nearest_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = EMBEDDINGS.read(spark, source)
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 13-word spans seen in earlier documents, and return removal counts and a hash of each remaining text."""
    cleaned = dedup_substrings(
        _read_texts(spark, source), window=13, keep_spacing=False
    )
    digest = sha2(coalesce("text", lit("")), 256)
    n_repeats = size("repeats").cast("bigint")
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        digest.alias("kept_sha256"),
        n_repeats.alias("n_repeats"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = DOCUMENTS.read(spark, source).select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return DOCUMENTS.read(spark, source).select("doc_id", "text")
