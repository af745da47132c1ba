import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from forecourt.llm import jobs, language
from forecourt.llm.arrays import sorted_distinct
from forecourt.llm.language import (
    PREFIX_CHARS,
    Spectra,
    fit_language_model,
    has_letter,
    identify_languages,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_test_df,
    generate_prose,
    read_documents,
    write_documents,
)
from tests.support import get_physical_plan


def grams(text: str) -> set[str]:
    padded = re.sub(r"[\x00-`{-\x7f]", " ", f"   {text.lower()}   ")
    return {
        padded[i : i + length]
        for length in (1, 2, 3)
        for i in range(len(padded) - length + 1)
    }


def ngram_kernel(texts: list[str], others: list[str]) -> np.ndarray:
    return np.array(
        [
            [len(a & b) / (len(a) * len(b)) ** 0.5 for b in map(grams, others)]
            for a in map(grams, texts)
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rng = random.Random(11)
    texts, labels = zip(
        *((generate_prose(rng, 8, lang), lang) for lang in list(SYLLABLES) * 8)
    )
    train_df = create_test_df(spark, zip(texts, labels), "text string, lang string")
    model = fit_language_model(train_df, longest_gram=3, penalty=0.1)

    queries = [
        f"{generate_prose(rng, 4, lang_a)}, {generate_prose(rng, 2, lang_b).upper()}"
        for lang_a in SYLLABLES
        for lang_b in SYLLABLES
    ]
    one_hot = np.array(labels)[:, None] == np.array(list(SYLLABLES))
    outputs = ngram_kernel(queries, texts) @ np.linalg.solve(
        ngram_kernel(texts, texts) + 0.1 * np.eye(len(texts)), one_hot
    )
    predictions, scores = model.predict(
        pa.array(queries), pa.array([True] * len(queries))
    )
    assert predictions.tolist() == [
        list(SYLLABLES)[best] for best in outputs.argmax(axis=1)
    ]
    assert scores == pytest.approx(
        outputs.max(axis=1) / outputs.clip(0).sum(axis=1), abs=1e-5
    )


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, medium, tmp_path
):
    docs = {doc["doc_id"]: doc for doc in read_documents(medium)}
    rows = sorted(jobs.document_languages(spark, medium).collect())
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in sorted(docs)
    ]
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean(
            [row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out]
        )
        > 0.97
    )

    relabelled = [
        (
            doc_id,
            docs[doc_id]["text"],
            "xx" if held_out else docs[doc_id]["lang"],
            None,
            None,
        )
        for doc_id, held_out, *_ in rows
    ]
    assert (
        sorted(
            jobs.document_languages(
                spark, write_documents(tmp_path, relabelled[::-1])
            ).collect()
        )
        == rows
    )


def test_handles_dirty_rows_with_small_sample_and_few_landmarks(untidy):
    model = fit_language_model(untidy, max_rows=45, n_landmarks=12)
    rows = identify_languages(untidy.selectExpr("*", "7 AS lang_pred"), model).collect()
    assert [row[:-2] for row in rows] == untidy.collect()
    assert len({(row.text, row.lang_pred, row.score) for row in rows}) == len(
        {row.text for row in rows}
    )
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ([row.lang] if row.lang else SYLLABLES)
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_language_is_undetermined_without_training_labels(tidy, no_documents):
    model = fit_language_model(no_documents)
    assert set(
        identify_languages(tidy, model).select("lang_pred", "score").collect()
    ) == {("und", 0)}
    assert identify_languages(no_documents, model).collect() == []


def test_sparse_scoring_is_used_for_few_languages_and_matches_dense(
    untidy, monkeypatch
):
    model = fit_language_model(untidy, max_rows=45, n_landmarks=12)
    texts = pa.array([row.text for row in untidy.collect()])
    letter_mask = pa.array([True] * len(texts))
    with monkeypatch.context() as patch:
        patch.setattr(
            Spectra,
            "times",
            lambda *_: pytest.fail("A dense presence matrix was built"),
        )
        sparse_result = model.predict(texts, letter_mask)

    monkeypatch.setattr(language, "NARROW_COLUMNS", 0)
    assert [arr.tolist() for arr in sparse_result] == [
        arr.tolist() for arr in model.predict(texts, letter_mask)
    ]


def test_spectra_per_text_sort_matches_global_sort(monkeypatch):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[::-1]]
    segment_lengths = []

    def spy_sorted_distinct(values: np.ndarray, cuts=()) -> np.ndarray:
        segment_lengths.extend(np.diff([0, *cuts, len(values)]))
        distinct = sorted_distinct(values, cuts)
        assert np.array_equal(distinct, np.unique(values))
        return distinct

    monkeypatch.setattr(language, "sorted_distinct", spy_sorted_distinct)
    spectra = Spectra.of(pa.array(texts), 3)
    assert len(segment_lengths) == len(texts)
    assert spectra.sizes.tolist() == [len(grams(text or "")) for text in texts]


def test_has_letter_checks_prefix_then_full_text(spark, tmp_path):
    # Synthetic test data; some values are deliberately invalid UTF-8.
    suffixes = [
        b"",
        b"a",
        "é".encode(),
        "𐐀".encode(),
        b"\xff",
        b"\xc3",
        b"\xf0a",
        b"\xe2" + "龘".encode(),
    ]
    lengths = [0, PREFIX_CHARS - 1, PREFIX_CHARS, 5000]
    texts = [
        (filler * n).encode() + suffix
        for filler in "7€"
        for n in lengths
        for suffix in suffixes
    ]
    create_test_df(spark, zip([None, *texts]), "raw binary").write.parquet(
        path := str(tmp_path / "texts")
    )

    result_df = spark.read.parquet(path).select(
        "raw", has_letter(col("raw").cast("string")).alias("found")
    )
    expected = {
        text: any(map(str.isalpha, text.decode(errors="replace"))) for text in texts
    }
    assert dict(result_df.collect()) == {None: False, **expected}
    assert re.search(r"RLIKE\(substr.* OR RLIKE\(", get_physical_plan(result_df))
