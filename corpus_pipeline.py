"""Build a deduplicated, mixed and tokenised training corpus from raw documents.

Every stage takes a Spark session, the previous stage's output and the input table directory. All stages
except the last preserve their input columns, so extra columns pass through regardless of their names.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from forecourt.llm.corpus import Corpus
from forecourt.llm.jobs import DOCUMENTS, NEAR_DEDUP, PIECE_MODEL, SOURCE_WEIGHTS
from forecourt.llm.language import fit_language_model, has_letter, identify_languages
from forecourt.llm.line_dedup import dedup_lines
from forecourt.llm.mixing import mix_sources
from forecourt.llm.pieces import encode_pieces
from forecourt.llm.text import WORD_PATTERN
from forecourt.llm.tokenizing import resolve_tokenizer_path
from forecourt.session import build_session
from forecourt.storage import OwnFolders, shared_folder

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labelled documents and drop documents with a low prediction score.

    Null texts and texts without letters are always dropped. A null ``lang`` is filled with the prediction.
    If there are no labelled documents to train on, every document containing a letter is kept.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter(col("text")))
    corpus = Corpus(docs, "text", lang="lang")
    confident_df = identify_languages(corpus.rows, model).filter(
        col("score") >= MIN_LANGUAGE_SCORE
    )
    return corpus.restore(
        confident_df.withColumn("lang", coalesce("lang", "lang_pred")), "lang"
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that match an earlier line, and drop documents left with no words as a result.

    ``n_chars`` is recomputed. Null and blank texts are unchanged, and duplicate rows are preserved.
    """
    corpus = Corpus(docs, "text", "doc_id")
    deduped_df = dedup_lines(corpus.rows).filter(
        (col("n_removed") == 0) | col("text").rlike(WORD_PATTERN)
    )
    return corpus.restore(
        deduped_df.withColumn("n_chars", length("text").cast("bigint")),
        "n_chars",
        text_as="text",
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Null and blank texts form one group."""
    return NEAR_DEDUP.apply(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match the target source weights. Null counts as a source."""
    return mix_sources(docs, SOURCE_WEIGHTS).documents()


def encode_as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece ids, with a round-trip check. Null or empty text yields no ids."""
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL)).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("sentencepiece", encode_as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared folder and read back by the next stage. The
    previous stage's output is deleted once the write completes.
    """
    docs = DOCUMENTS.read(spark, sf_dir)
    stage_dirs = OwnFolders(spark)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        output_dir = stage_dirs.make(f"{shared_folder(spark)}/forecourt/{name}")
        result.write.parquet(output_dir)
        stage_dirs.remove_all_but({output_dir})
        docs = spark.read.schema(result.schema).parquet(output_dir)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="a folder that holds documents.parquet, or catalog:<database>"
    )
    parser.add_argument("output", help="a new folder for the result as Parquet")
    options = parser.parse_args()
    run(build_session(), options.source).write.parquet(options.output)


if __name__ == "__main__":
    main()
