import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from forecourt.llm import jobs, pfor, token_files
from forecourt.llm.token_files import write_token_files
from forecourt.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.llm.corpora import read_documents

BYTE_TOKENIZER = "byte_bpe_50k.json"


def reference_token_ids(tokenizer_name: str, texts: list) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)
        for text in texts
    ]


@settings(deadline=None)
@given(
    st.integers(0, 900),
    st.integers(0, 32),
    st.integers(0, 32),
    st.integers(1, 100),
    st.slices(900),
)
def test_pfor_round_trips_and_decodes_any_slice(
    length, typical_bits, outlier_bits, percentile, bounds
):
    rng = np.random.default_rng(length)
    values = rng.integers(
        0, 2 ** rng.choice([typical_bits, outlier_bits], length, p=[0.95, 0.05])
    )
    packed = pfor.encode(values, percentile)
    assert pfor.decode(packed).tolist() == values.tolist()
    assert (
        pfor.decode(packed, bounds.start, bounds.stop).tolist()
        == values[bounds.start : bounds.stop].tolist()
    )


def test_pfor_bit_width_is_unaffected_by_large_minimum_or_few_outliers():
    values = 4_000_000_000 + np.arange(25_600) % 8
    values[::64] = 2**32 - 1
    assert (
        len(pfor.encode(values))
        < 4.1 / 8 * len(values)
        < len(pfor.encode(values, 100)) / 5
    )
    assert pfor.decode(pfor.encode(values)).tolist() == values.tolist()


def test_pfor_decode_rejects_invalid_input():
    with pytest.raises(ValueError, match="blocks"):
        pfor.decode(bytes(64))


def test_job_checksums_match_reference_tokenizer(spark, small):
    docs = sorted(read_documents(small), key=lambda doc: doc["doc_id"])
    expected_ids = reference_token_ids(
        jobs.WORD_TOKENIZER, [doc["text"] for doc in docs]
    )
    assert sorted(jobs.token_checksums(spark, small).collect()) == [
        (doc["doc_id"], start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for doc, token_ids, start in zip(
            docs, expected_ids, accumulate(map(len, expected_ids), initial=0)
        )
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(jobs.WORD_TOKENIZER, True), (BYTE_TOKENIZER, False)]
)
def test_dirty_rows_form_contiguous_stream_ordered_by_doc_id(
    untidy, tmp_path, monkeypatch, name, by_word
):
    monkeypatch.setattr(token_files, "SEGMENT_TEXT_BYTES", 5000)
    files = write_token_files(
        untidy, str(tmp_path), resolve_tokenizer_path(name), 1, by_word
    )
    rows = sorted(files.documents().collect(), key=lambda row: row.start)
    doc_ids, texts = zip(*untidy.select("doc_id", "text").collect())
    assert Counter((row.doc_id, tuple(row.ids)) for row in rows) == Counter(
        zip(doc_ids, reference_token_ids(name, texts))
    )
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(row.ids) for row in rows)
    )

    stream = [token for row in rows for token in row.ids]
    assert [
        token for row in sorted(files.stretch(777, 9999).collect()) for token in row.ids
    ] == stream[777:9999]


def test_empty_input_returns_empty_stream(no_documents, tmp_path):
    files = write_token_files(
        no_documents, str(tmp_path), resolve_tokenizer_path(BYTE_TOKENIZER), 1
    )
    assert files.checksums().collect() == files.stretch(0, 10).collect() == []


def test_by_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(resolve_tokenizer_path(BYTE_TOKENIZER).read_text("utf-8"), by_word=True)
