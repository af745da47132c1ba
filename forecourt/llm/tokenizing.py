"""Encode texts as token ids with the ``tokenizers`` library."""

import os
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from forecourt.llm.arrays import to_binary_array, from_binary_array, sizes_to_offsets
from forecourt.llm.text import decode_texts

ID_BYTES = 4
WORDS_PER_CALL = 256

# Maximum number of words cached per task. Frequent words appear early, so no eviction is needed.
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 40

WHITESPACE_SAMPLE = " One  two\tthree,\nfour\r\n5\x0b6\x0c's "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("Name the folder of tokenizer files, or set TOKENIZER_DIR")
    return Path(folder, name)


class Encoder:
    """Encodes whole texts, without special tokens, padding or truncation.

    A tokenizer that discards whitespace gives a word the same ids regardless of context. ``by_word``
    uses this to tokenize each distinct word only once, which is several times faster.
    """

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._by_word = by_word
        self._known: dict[bytes, bytes] = {}
        sample = pa.array([WHITESPACE_SAMPLE])
        if by_word and not np.array_equal(
            self._encode_words(sample)[0], self._encode_whole(sample)[0]
        ):
            raise ValueError(
                "This tokenizer encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and offsets of the texts. Null is treated as empty."""
        return self._encode_words(texts) if self._by_word else self._encode_whole(texts)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in decode_texts(texts)
        )
        ids = [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate(ids), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        encoded = list(map(self._known.get, distinct_words))
        cache_misses = [word_idx for word_idx, ids in enumerate(encoded) if ids is None]
        new_ids = chain.from_iterable(
            map(self._ids_of, batched(distinct_words[cache_misses], WORDS_PER_CALL))
        )
        for word_idx, word, ids in zip(
            cache_misses, distinct_words[cache_misses], new_ids, strict=True
        ):
            encoded[word_idx] = ids
            if (
                len(self._known) < WORD_CACHE_SIZE
                and len(word) <= MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = ids
        data, offsets = from_binary_array(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return data.view(np.uint32), offsets[word_lists.offsets.to_numpy()] // ID_BYTES

    def _ids_of(self, words: tuple[bytes, ...]) -> np.ndarray:
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(
            np.array(encoding.ids, np.uint32), offsets * ID_BYTES
        ).to_numpy(zero_copy_only=False)
