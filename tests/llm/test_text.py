import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.text import SLICE_ROWS, Words, iter_slices
from tests.llm.corpora import words_of

TEXTS = st.lists(st.none() | st.text("ab\0é \t\n\x0b\x1c ", max_size=40), min_size=2)


@settings(deadline=None)
@given(TEXTS)
def test_word_splitting_matches_regex_and_hashes_are_unique_per_word(texts):
    words = Words.of(pa.array(texts, pa.string())[1:])
    expected = list(map(words_of, texts[1:]))
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert words.single_spaced()[0].tobytes().decode() == "".join(
        f"{word} " for word in all_words
    )
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


def test_word_hash_includes_last_byte():
    texts = [
        "a" * length + suffix
        for length in (0, 7, 8, 15, 16, 5000)
        for suffix in ("b", "c", "b\0")
    ]
    assert len(np.unique(Words.of(pa.array(texts)).hashes())) == len(texts)


def test_slices_are_bounded_and_cover_every_row():
    texts = pa.array(["abcd", None, "x" * 50, "ab", "cd", *[""] * 3000])
    batches = [texts[row_slice] for row_slice in iter_slices(texts, 6)]
    assert pa.concat_arrays(batches) == texts
    assert list(map(len, batches[:3])) == [2, 1, SLICE_ROWS]
