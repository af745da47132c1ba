import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from forecourt.llm import jobs, piece_model
from forecourt.llm.piece_model import SPACE_MARK, PieceModel
from forecourt.llm.pieces import decode_pieces, encode_pieces
from forecourt.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import create_test_df, generate_mixed_texts, read_documents

TEXTS = [text or "" for text, _ in generate_mixed_texts(20) if len(text or "") < 10_000]


@pytest.fixture(scope="module")
def model_file():
    return resolve_tokenizer_path(jobs.PIECE_MODEL)


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.load(model_file)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


def encode_texts(
    model: PieceModel, texts: list[str], dropout: float
) -> list[list[int]]:
    ids, offsets = model.encode(texts, np.arange(len(texts)) << 32, dropout)
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text("thering  .\n-=é", max_size=120), min_size=1, max_size=5
    )
)
def test_encoding_matches_sentencepiece_and_round_trips_with_dropout(
    model, library, texts
):
    cleaned_texts = [text.replace(SPACE_MARK, "") for text in texts]
    assert encode_texts(model, cleaned_texts, 0) == library.encode(
        cleaned_texts, num_threads=1
    )
    assert model.decode(*model.encode(texts, np.arange(len(texts)), 0.3)) == texts


@pytest.mark.parametrize("dropout", [0, 0.3])
def test_vectorized_merge_matches_heap_merge(model, monkeypatch, dropout):
    vectorized_ids = encode_texts(model, TEXTS, dropout)
    monkeypatch.setattr(piece_model, "LONGEST_IN_STEP", 0)
    assert encode_texts(model, TEXTS, dropout) == vectorized_ids


def test_merges_are_skipped_at_dropout_rate(model):
    lengths = np.array([len(ids) for ids in encode_texts(model, ["a"] * 20_000, 0.1)])
    assert (lengths == 2).mean() == pytest.approx(0.1, abs=0.01)
    assert len(encode_texts(model, ["nothing merges"], 1)[0]) == len(" nothing merges")


def test_sampled_segmentations_vary_and_match_sentencepiece_mean_length(model, library):
    sampled = encode_texts(model, ["the international understanding"] * 4000, 0.2)
    reference = library.encode(
        ["the international understanding"] * 4000, enable_sampling=True, alpha=0.2
    )
    assert len(set(map(tuple, sampled))) > 100
    assert sum(map(len, sampled)) == pytest.approx(sum(map(len, reference)), rel=0.04)


def test_job_output_decodes_with_sentencepiece(spark, small, library):
    texts = {doc["doc_id"]: doc["text"] for doc in read_documents(small)}
    rows = jobs.sampled_pieces(spark, small).collect()
    assert {row.doc_id: library.decode(row.piece_ids) for row in rows} == texts
    assert all(row.lossless and row.n_pieces == len(row.piece_ids) for row in rows)
    assert sum(row.n_pieces for row in rows) > 1.03 * sum(
        map(len, library.encode(list(texts.values())))
    )


def test_dirty_rows_round_trip(untidy, no_documents, model_file):
    encoded_df = encode_pieces(untidy.selectExpr("*", "'own' AS piece_ids"), model_file)
    rows = decode_pieces(encoded_df, model_file, text="decoded").collect()
    assert [row[: len(untidy.columns)] for row in rows] == untidy.collect()
    assert all(row.lossless and row.decoded == (row.text or "") for row in rows)
    assert all(row.piece_ids == [] for row in rows if not row.text)
    assert encode_pieces(no_documents, model_file).collect() == []


def test_encoding_depends_on_seed_but_not_partitioning(tidy, model_file):
    def collect_piece_ids(docs, seed):
        return dict(
            encode_pieces(docs, model_file, seed=seed)
            .select("doc_id", "piece_ids")
            .collect()
        )

    assert (
        collect_piece_ids(tidy.repartition(2), 1)
        == collect_piece_ids(tidy, 1)
        != collect_piece_ids(tidy, 2)
    )


def test_decode_skips_control_and_invalid_ids(spark, model_file, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    ids_df = create_test_df(
        spark,
        [[None], [[]], [[1, *word_ids, None, -5, 99_999, 2]], [[invalid_byte_id]]],
        "piece_ids array<int>",
    )
    assert [row.text for row in decode_pieces(ids_df, model_file).collect()] == [
        "",
        "",
        "word",
        "�",
    ]
