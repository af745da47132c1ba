"""Tests for behaviour shared by all corpus jobs."""

import pytest

from forecourt.llm import jobs
from tests.llm.corpora import write_documents
from tests.support import assert_tables_equal, simulate_executor_loss

DOCUMENT_JOBS = [
    jobs.source_mix,
    jobs.document_licenses,
    jobs.token_checksums,
    jobs.near_duplicate_groups,
    jobs.sampled_pieces,
    jobs.unrepeated_lines,
    jobs.repeated_passages,
    jobs.document_languages,
]


@pytest.mark.parametrize(
    "job", [*DOCUMENT_JOBS, jobs.nearest_embeddings], ids=lambda job: job.__name__
)
def test_results_survive_executor_loss(spark, small, job):
    result_df = job(spark, small)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert expected.num_rows
    assert_tables_equal(result_df.toArrow(), expected)


@pytest.mark.parametrize("job", DOCUMENT_JOBS, ids=lambda job: job.__name__)
def test_null_or_blank_text_returns_one_row_per_input_row(spark, tmp_path, job):
    rows = [
        (1, None, "aa", "web", None),
        (2, "", None, None, 0),
        (3, " \n", "aa", "web", 2),
        *[(None,) * 5] * 2,
    ]
    actual = job(spark, write_documents(tmp_path, rows)).collect()
    assert sorted((row.doc_id for row in actual), key=str) == [1, 2, 3, None, None]
