import random
from collections import Counter
from pathlib import Path

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from forecourt.llm import jobs
from forecourt.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    create_test_df,
    generate_prose,
    make_dirty_rows,
    with_clashing_columns,
    words_of,
    write_documents,
)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, monkeypatch):
    original = generate_prose(random.Random(12), 300)
    rewrapped = "\n".join(
        " ".join(original.split()[i : i + 30]) for i in range(0, 300, 30)
    )
    duplicates = [
        (doc_id, text, None, "rare", None)
        for doc_id, text in enumerate([original, original, rewrapped], 9000)
    ]
    docs = with_clashing_columns(
        create_test_df(spark, make_dirty_rows() + duplicates),
        "score",
        "n_removed",
        "copies",
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs, source: stage_inputs.append(docs.collect()) or stage(
            spark, docs, source
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path)).collect()
    raw, language_filtered, line_deduped, near_deduped, mixed = stage_inputs

    for rows in stage_inputs:
        assert rows[0].__fields__ == docs.columns
        assert {row[5:] for row in rows} == {("own",) * (len(CLASHING_COLUMNS) + 3)}
    assert [
        {row.doc_id for row in rows if row.source == "rare"}
        for rows in stage_inputs[1:]
    ] == [
        {9000, 9001, 9002},
        {9000, 9002},
        {9000},
        {9000},
    ]
    assert {row for row in raw if row.lang} <= set(language_filtered)
    assert all(
        row.lang and any(map(str.isalpha, row.text)) for row in language_filtered
    )
    assert all(
        row.n_chars == len(row.text) and words_of(row.text) for row in line_deduped
    )
    line_counts = Counter(
        line for row in near_deduped for line in row.text.split("\n") if words_of(line)
    )
    assert set(line_counts.values()) == {1}
    assert (
        set(mixed) <= set(near_deduped)
        and Counter(row.doc_id for row in mixed)[9000] == 3
    )

    tokenizer = SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.PIECE_MODEL))
    )
    decoded = Counter((row.doc_id, tokenizer.decode(row.piece_ids)) for row in encoded)
    assert decoded == Counter(row[:2] for row in mixed)
    remaining_checkpoints = {
        path.name.split("-")[0]
        for path in Path(spark.conf.get("spark.checkpoint.dir"), "forecourt").iterdir()
    }
    assert not remaining_checkpoints & {
        "work",
        *(name for name, _ in corpus_pipeline.STAGES[:-1]),
    }


def test_language_filter_keeps_documents_with_letters_when_no_labels_exist(spark):
    docs = create_test_df(
        spark,
        [
            (doc_id, text, None, None, None)
            for doc_id, text in enumerate(["word", "123", None])
        ],
    )
    assert [
        row.text
        for row in corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    ] == ["word"]


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(tmp_path, [])).collect() == []
