"""Language identification with a string kernel (Ionescu, Popescu and Cahill, 2016).

The kernel counts the distinct character n-grams, up to a maximum length, that two texts share, and is
normalized to 1 for identical texts. Each language gets a one-vs-rest kernel ridge regression,
approximated with a set of landmark texts (the Nystroem method). The landmarks' n-grams and coefficients
are precomputed into a weight matrix, so scoring a batch is a single product with its presence matrix.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    lit,
    xxhash64,
)

from forecourt.llm.arrays import (
    to_list_array,
    from_list_array,
    sizes_to_offsets,
    segment_ids,
    sorted_distinct,
)
from forecourt.llm.corpus import Corpus, with_arrow_columns
from forecourt.llm.text import (
    SLICE_BYTES,
    SLICE_ROWS,
    SPACE,
    code_points,
    slice_batches,
    decode_texts,
)
from forecourt.llm.workspace import Workspace
from forecourt.operators.ordering import top_k_rows
from forecourt.session import create_local_df

UNDETERMINED = "und"

# Spark decodes the entire string to match a regex, so check a short prefix for a letter first.
LETTER = r"\p{L}"
PREFIX_CHARS = 64

# An n-gram hash is packed into 32 bits together with its row index within the slice.
GRAM_BITS = 32 - (SLICE_ROWS - 1).bit_length()
GRAM_MULTIPLIER = 0x9E3779B1

# Each character starts several n-grams, so slices must be smaller than usual to fit in the CPU cache.
SCORING_BYTES = SLICE_BYTES // 4

# The presence matrix is multiplied in dense blocks of this shape.
BLOCK_TEXTS = 64
BLOCK_GRAMS = 1 << 13

# Building dense blocks only pays off when the cost is amortized over many columns.
NARROW_COLUMNS = 16

FITTING_TASKS = 8


@dataclass(frozen=True)
class Spectra:
    """The distinct n-gram hashes of each text in one flat array, with the n-gram count per text."""

    grams: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, longest_gram: int) -> "Spectra":
        """Extract n-gram spectra from full texts, lowercased and with non-letter ASCII replaced by spaces."""
        padding = " " * longest_gram
        chars, offsets = code_points(
            [*(padding + text.lower() for text in decode_texts(texts)), padding]
        )
        chars = np.where(
            (chars > 0x7F) | (chars - ord("a") < 26), chars, np.uint32(SPACE)
        )
        row_keys = np.arange(len(texts), dtype=np.uint32) << GRAM_BITS
        char_row_keys = np.repeat(row_keys, np.diff(offsets[:-1]))
        packed_keys = np.empty((offsets[-2], longest_gram), np.uint32)
        hashes = np.zeros(offsets[-2], np.uint32)
        for position, key_column in enumerate(packed_keys.T):
            hashes ^= hashes >> 15
            hashes += chars[position : position + len(hashes)]
            hashes *= GRAM_MULTIPLIER
            key_column[:] = hashes >> (32 - GRAM_BITS) | char_row_keys
        distinct_keys = sorted_distinct(
            packed_keys.ravel(), cuts=(longest_gram * offsets[1:-2]).tolist()
        )
        sizes = np.diff(
            np.searchsorted(distinct_keys, row_keys), append=len(distinct_keys)
        )
        return cls((distinct_keys & ((1 << GRAM_BITS) - 1)).view(np.int32), sizes)

    def times(
        self,
        vocabulary: pd.Index,
        get_rows: Callable[[np.ndarray], np.ndarray],
        n_cols: int,
    ) -> np.ndarray:
        """Multiply the row-wise L2-normalized presence matrix by a matrix with one row per vocabulary n-gram."""
        product = np.zeros((len(self.sizes), n_cols))
        offsets = sizes_to_offsets(self.sizes)
        for row_start in range(0, len(self.sizes), BLOCK_TEXTS):
            sizes = self.sizes[row_start : row_start + BLOCK_TEXTS]
            gram_indices, grams = pd.factorize(
                self.grams[offsets[row_start] : offsets[row_start + len(sizes)]]
            )
            presence = np.zeros((len(grams), len(sizes)), bool)
            presence[gram_indices, segment_ids(sizes)] = True
            vocab_indices = vocabulary.get_indexer(grams)
            in_vocab = np.flatnonzero(vocab_indices >= 0)
            for gram_start in range(0, len(in_vocab), BLOCK_GRAMS):
                block = in_vocab[gram_start : gram_start + BLOCK_GRAMS]
                factor = get_rows(vocab_indices[block])
                product[row_start : row_start + len(sizes)] += (
                    presence[block].astype(factor.dtype).T @ factor
                )
        return product / np.sqrt(self.sizes)[:, None]

    def times_weights(self, vocabulary: pd.Index, weights: np.ndarray) -> np.ndarray:
        """Apply ``times`` to an in-memory matrix. For a narrow matrix, sum each text's n-gram weights directly."""
        n_cols = weights.shape[1]
        if n_cols > NARROW_COLUMNS:
            return self.times(vocabulary, weights.__getitem__, n_cols)
        vocab_indices = vocabulary.get_indexer(self.grams)
        starts = sizes_to_offsets(self.sizes)[:-1]
        product = np.zeros((len(self.sizes), n_cols))
        out_of_vocab = np.flatnonzero(vocab_indices < 0)
        for col_index, column in enumerate(weights.T):
            terms = column[vocab_indices]
            terms[out_of_vocab] = 0
            product[:, col_index] += np.add.reduceat(terms, starts)
        return product / np.sqrt(self.sizes)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """Linear classifier with one weight per landmark n-gram and language, for at most ``2**GRAM_BITS`` n-grams."""

    languages: tuple[str, ...]
    longest_gram: int
    vocabulary: pd.Index
    weights: np.ndarray

    def predict(self, texts: pa.Array, has_letter: pa.Array) -> list[np.ndarray]:
        """Return each text's top language and that language's fraction of the summed positive outputs."""
        is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(self.languages)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if is_scorable.any():
            spectra = Spectra.of(texts.filter(is_scorable), self.longest_gram)
            outputs = spectra.times_weights(self.vocabulary, self.weights)
            positive = np.maximum(outputs, 0)
            predictions[is_scorable] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[is_scorable] = positive.max(axis=1) / np.maximum(
                positive.sum(axis=1), np.finfo(float).tiny
            )
        return [predictions, scores]


def fit_language_model(
    docs: DataFrame,
    max_rows: int = 8000,
    n_landmarks: int = 384,
    longest_gram: int = 4,
    penalty: float = 0.01,
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Fit a classifier for the languages in the ``label`` column on a sample of at most ``max_rows`` full texts.

    The sample and the landmarks are stratified equally across languages and selected by text hash.
    If there are more languages than ``max_rows``, only the most frequent are used. Rows with a null
    label or no letters are dropped, and duplicates count once. If no rows remain, the model has no
    languages. Other columns are ignored.
    """
    if min(max_rows, n_landmarks, longest_gram) < 1 or penalty < 0:
        raise ValueError("Sizes must be positive, and the penalty must not be negative")
    valid_df = Corpus(docs, text, label=label).rows.where(
        col("label").isNotNull() & has_letter(col("text"))
    )
    with Workspace(docs.sparkSession) as workspace:
        sample = workspace.store(
            _balanced_sample(valid_df.select("label", "text"), max_rows)
        )
        languages = tuple(
            sorted(name for (name,) in sample.select("label").distinct().collect())
        )
        if not languages:
            return LanguageModel((), longest_gram, pd.Index([]), np.zeros((0, 0)))
        landmarks = _collect_spectra(
            sample.orderBy("place", "label").limit(n_landmarks), longest_gram
        )
        grams, gram_indices = np.unique(landmarks.grams, return_inverse=True)
        vocabulary = pd.Index(grams)
        landmark_ids = segment_ids(landmarks.sizes)
        n_cols = len(landmarks.sizes)
        presence = np.zeros((len(grams), -(-n_cols // 8)), np.uint8)
        np.bitwise_or.at(
            presence,
            (gram_indices, landmark_ids // 8),
            (128 >> landmark_ids % 8).astype(np.uint8),
        )
        scales = landmarks.sizes**-0.5

        def compute_kernel(spectra: Spectra) -> np.ndarray:
            def unpack_rows(vocab_indices: np.ndarray) -> np.ndarray:
                return np.unpackbits(
                    presence[vocab_indices], axis=1, count=n_cols
                ).astype(np.float32)

            return spectra.times(vocabulary, unpack_rows, n_cols) * scales

        sums = _normal_equations(
            sample,
            lambda texts: compute_kernel(Spectra.of(texts, longest_gram)),
            languages,
        )
    sums = sums.reshape(n_cols, -1)
    coefs = np.linalg.lstsq(
        sums[:, :n_cols] + penalty * compute_kernel(landmarks),
        sums[:, n_cols:],
        rcond=1e-12,
    )[0]
    weights = np.stack(
        [np.bincount(gram_indices, (coef * scales)[landmark_ids]) for coef in coefs.T],
        axis=1,
    )
    # Quantize the weights so that sums are exact in any order and a score does not depend on the rest of its batch.
    return LanguageModel(
        languages, longest_gram, vocabulary, np.round(weights * 2.0**30) / 2.0**30
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add the predicted language of each full text as ``lang_pred``, with a confidence ``score`` from 0 to 1.

    Predictions depend only on the text, so duplicate rows get the same result. Ties are broken by language
    name, ascending. Texts that are null or have no letters get ``und`` with score 0, as do all texts if the
    model has no languages. Empty input gives empty output. Existing columns with these names are overwritten.
    """
    corpus = Corpus(docs, text)
    df = corpus.rows.withColumn("has_letter", has_letter(col("text")))
    scored_df = with_arrow_columns(
        df,
        model.predict,
        ["text", "has_letter"],
        "lang_pred string, score double",
        SCORING_BYTES,
    )
    return corpus.restore(scored_df, "lang_pred", "score")


def has_letter(text: Column) -> Column:
    """Return whether the text contains a Unicode letter, or false if it is null."""
    return coalesce(
        text.substr(1, PREFIX_CHARS).rlike(LETTER) | text.rlike(LETTER), lit(False)
    )


def _balanced_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample the lowest-hash texts per language, ranked in ``place``. Most others are filtered before the shuffle."""
    hashed_df = df.withColumn("draw", xxhash64("text"))
    counts_df = hashed_df.groupBy("label").agg(
        approx_count_distinct("draw").alias("n_texts")
    )
    language_counts = (
        counts_df.orderBy(desc("n_texts"), "label").limit(max_rows).collect()
    )
    rows_per_language = max_rows // max(len(language_counts), 1)
    fractions = [
        (label, (1.5 * rows_per_language + 30) / max(n_texts, 1))
        for label, n_texts in language_counts
    ]
    # Safe to broadcast: there are at most max_rows sampling fractions.
    joined_df = hashed_df.join(
        broadcast(
            create_local_df(df.sparkSession, fractions, "label string, share double")
        ),
        "label",
    )
    candidates_df = (
        joined_df.where(col("draw") / 2.0**64 + 0.5 <= col("share"))
        .drop("share")
        .distinct()
    )
    return top_k_rows(
        candidates_df, [col("draw"), col("text")], rows_per_language, within=["label"]
    ).drop("draw")


def _collect_spectra(df: DataFrame, longest_gram: int) -> Spectra:
    def extract_grams(texts: pa.Array) -> list[pa.Array]:
        spectra = Spectra.of(texts, longest_gram)
        return [to_list_array(spectra.grams, sizes_to_offsets(spectra.sizes))]

    table = (
        with_arrow_columns(df, extract_grams, ["text"], "grams array<int>")
        .drop("text")
        .toArrow()
    )
    sorted_table = table.sort_by([("place", "ascending"), ("label", "ascending")])
    return Spectra(*from_list_array(sorted_table["grams"].combine_chunks()))


def _normal_equations(
    sample: DataFrame, kernel: Callable[[pa.Array], np.ndarray], languages: tuple
) -> np.ndarray:
    """Compute ``K'[K Y]``, flattened, from the sample's kernel matrix ``K`` and one-hot language labels ``Y``."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in slice_batches(batches):
            kernel_matrix = kernel(batch["text"])
            one_hot = batch["label"].to_numpy(zero_copy_only=False)[
                :, None
            ] == np.array(languages, object)
            total += kernel_matrix.T @ np.hstack([kernel_matrix, one_hot])
        if np.ndim(total):
            yield pa.record_batch({"sums": [total.tobytes()]})

    sorted_df = sample.repartitionById(FITTING_TASKS, "place").sortWithinPartitions(
        "place", "label"
    )
    return sum(
        np.frombuffer(part)
        for (part,) in sorted_df.mapInArrow(
            compute_partial_sums, "sums binary"
        ).collect()
    )
