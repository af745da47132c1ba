"""SentencePiece encoding and decoding, with seeded BPE-dropout."""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from forecourt.functions.columns import column
from forecourt.llm.arrays import to_list_array, from_list_array, sizes_to_offsets
from forecourt.llm.corpus import Corpus, limit_arrow_batch_size, with_arrow_columns
from forecourt.llm.piece_model import PieceModel
from forecourt.llm.text import decode_texts

# Merging holds several integers per character in memory, so use smaller slices than the default.
SLICE_BYTES = 1 << 17


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path,
    dropout: float = 0.1,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize each full text, adding ``piece_ids``, ``n_pieces`` and a ``lossless`` round-trip flag.

    Each candidate merge is skipped with probability ``dropout``, using a hash keyed on ``seed`` and the
    document id, so results are deterministic for a given seed and vary between seeds. Without dropout
    the output matches the ``sentencepiece`` library, except that U+2581 is encoded as byte pieces
    because the library would turn it into a space.

    Null or empty text yields no pieces. Null ids share one key, and duplicate rows get the same pieces.
    Empty input gives an empty result. Existing output columns are overwritten, and others pass through.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must be from 0 to 1")
    model = PieceModel.load(model_file)

    def encode(texts: pa.Array, keys: pa.Array) -> list:
        originals = decode_texts(texts)
        ids, offsets = model.encode(originals, keys.to_numpy(), dropout)
        lossless = [
            decoded == original
            for decoded, original in zip(model.decode(ids, offsets), originals)
        ]
        return [to_list_array(ids, offsets), np.diff(offsets), lossless]

    corpus = Corpus(docs, text, key)
    keyed = corpus.rows.withColumn("key", xxhash64(lit(seed), "doc_id"))
    schema = "piece_ids array<int>, n_pieces bigint, lossless boolean"
    encoded = with_arrow_columns(keyed, encode, ["text", "key"], schema, SLICE_BYTES)
    return corpus.restore(encoded, "piece_ids", "n_pieces", "lossless")


def decode_pieces(
    df: DataFrame, model_file: str | Path, ids: str = "piece_ids", text: str = "text"
) -> DataFrame:
    """Decode the ``ids`` column into the ``text`` column, overwriting it if it exists.

    A null or empty list decodes to an empty string. Control pieces, nulls and out-of-vocabulary ids are
    skipped, and byte pieces that are not valid UTF-8 decode to U+FFFD.
    """
    model = PieceModel.load(model_file)

    def decode(id_lists: pa.Array) -> pa.Array:
        values, sizes = from_list_array(id_lists)
        in_vocab = (values >= 0) & (values < len(model.surfaces))
        return pa.array(
            model.decode(
                values[in_vocab].astype(np.int32),
                sizes_to_offsets(in_vocab)[sizes_to_offsets(sizes)],
            ),
            pa.string(),
        )

    limit_arrow_batch_size(df.sparkSession)
    return df.withColumn(text, arrow_udf(decode, "string")(column(ids)))
