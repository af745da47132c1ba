"""Streaming results must not depend on arrival order, micro-batch boundaries, restarts or crashes."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from forecourt.sources.stepwise import AppendedTable
from forecourt.streaming import ingestion, monitors, refit, scoring, upsert
from tests import samples
from tests.support import assert_matches_sql
from tests.test_csv_files import VALID_LINE, write_file
from tests.test_jobs_match_sql import SQL_BY_JOB

CATALOG_TABLES = {
    monitors.stream_missing_counts: "daily_missing_cells",
    monitors.stream_mean_price: "weekly_mean_prices",
    monitors.stream_error_metrics: "daily_appraisal_errors",
    refit.stream_linear_refit: "daily_price_models",
    scoring.stream_score_listings: None,
    upsert.stream_upsert_listings: "current_listings",
}


def append_source_file(source, table_name, rows):
    """Append a Parquet file containing the given rows to a source table."""
    folder = source / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, samples.SCHEMAS[table_name]),
        folder / f"{len(list(folder.iterdir()))}.parquet",
    )


def crash_on_next_write(monkeypatch, after_writing, sink=""):
    original_write = AppendedTable.write

    def failing_write(table, *args):
        if not table.folder.endswith(sink):
            return original_write(table, *args)
        monkeypatch.setattr(AppendedTable, "write", original_write)
        if after_writing:
            original_write(table, *args)
        raise ConnectionError("lost the cluster")

    monkeypatch.setattr(AppendedTable, "write", failing_write)


@pytest.mark.parametrize("job", CATALOG_TABLES, ids=lambda job: job.__name__)
def test_result_is_unaffected_by_batching_restarts_and_crashes(
    spark, job, tmp_path, monkeypatch
):
    run_with_stops_and_crashes(spark, job, tmp_path, monkeypatch)


@pytest.mark.parametrize(
    "share", [0.25, 100], ids=["merged now and then", "never merged"]
)
def test_pending_changes_are_merged_on_read(spark, share, tmp_path, monkeypatch):
    monkeypatch.setattr(upsert, "MERGE_AT_SHARE", share)
    run_with_stops_and_crashes(
        spark, upsert.stream_upsert_listings, tmp_path, monkeypatch
    )


def run_with_stops_and_crashes(spark, job, tmp_path, monkeypatch):
    source = tmp_path / "source"
    tables = samples.edge_case_tables()
    append_source_file(source, "listings", tables["listings"])

    def append_batch(batch_index):
        for name in ("listing_feed", "appraisals"):
            append_source_file(source, name, tables[name][batch_index::4])

    def run_and_verify():
        result = job(spark, str(source), str(tmp_path / "work"), files_per_batch=1)
        assert_matches_sql(result, str(source), SQL_BY_JOB[job])
        if CATALOG_TABLES[job]:
            assert_matches_sql(
                spark.table(CATALOG_TABLES[job]).select(result.columns),
                str(source),
                SQL_BY_JOB[job],
            )

    append_batch(0)
    run_and_verify()
    append_batch(1)
    append_batch(2)
    for after_writing in (False, True):
        crash_on_next_write(monkeypatch, after_writing)
        with pytest.raises(StreamingQueryException, match="lost the cluster"):
            run_and_verify()
    run_and_verify()
    append_batch(3)
    append_batch(1)
    run_and_verify()
    assert not spark.streams.active


def run_with_a_crash_around_each_write(run_stream, sinks, monkeypatch):
    for sink in sinks:
        for after_writing in (False, True):
            crash_on_next_write(monkeypatch, after_writing, sink)
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                run_stream()
    run_stream()


def test_scoring_writes_each_message_exactly_once_after_crashes(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "source"
    work_dir = tmp_path / "work"
    tables = samples.edge_case_tables()
    append_source_file(source, "listings", tables["listings"])
    append_source_file(source, "listing_feed", tables["listing_feed"])

    def run_stream():
        scoring.stream_score_listings(spark, str(source), str(work_dir))

    run_with_a_crash_around_each_write(run_stream, ["scored", "set_aside"], monkeypatch)
    append_source_file(source, "listing_feed", tables["listing_feed"])
    run_stream()
    scored, rejected = (
        pq.read_table(work_dir / name)["message_id"].to_pylist()
        for name in ("scored", "set_aside")
    )
    assert sorted(scored + rejected) == sorted(
        {message["message_id"] for message in tables["listing_feed"]}
    )
    assert spark.table("scored_messages").count() == len(scored)


def test_ingestion_writes_each_line_exactly_once_after_crashes(
    spark, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    write_file(landing_dir / "a.csv", [VALID_LINE, VALID_LINE, "no advert"])
    sinks = ["loaded", "quarantine"]

    def run_stream():
        ingestion.ingest_advert_files(spark, str(landing_dir), str(work_dir))

    run_with_a_crash_around_each_write(run_stream, sinks, monkeypatch)
    assert [pq.read_table(work_dir / name).num_rows for name in sinks] == [2, 1]
    assert spark.table("ingested_listings").count() == 2


def test_resumed_stream_reuses_original_model(spark, tmp_path):
    source = tmp_path / "source"
    tables = samples.edge_case_tables()
    message = {**samples.constant_tables()["listing_feed"][0], "year": None}
    append_source_file(source, "listings", tables["listings"][:200])
    append_source_file(source, "listing_feed", [message])
    scoring.stream_score_listings(spark, str(source), str(tmp_path / "work"))
    append_source_file(source, "listings", tables["listings"][200:])
    append_source_file(source, "listing_feed", [message | {"message_id": 2}])
    first, second = scoring.stream_score_listings(
        spark, str(source), str(tmp_path / "work")
    ).collect()
    assert first.status == "scored"
    assert first.prediction == second.prediction


def test_upsert_defers_merge_until_threshold_and_rewrites_only_affected_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "MIN_ROWS_PER_BUCKET", 10)
    source = tmp_path / "source"
    tables = samples.constant_tables()
    append_source_file(source, "listings", tables["listings"])

    def upsert_and_list_base_files(*ids):
        [message] = tables["listing_feed"]
        append_source_file(
            source,
            "listing_feed",
            [message | {"message_id": key, "listing_id": key} for key in ids],
        )
        result = upsert.stream_upsert_listings(
            spark, str(source), str(tmp_path / "work")
        )
        assert_matches_sql(
            result, str(source), SQL_BY_JOB[upsert.stream_upsert_listings]
        )
        return {file for file in result.inputFiles() if "/stored/" in file}

    initial_files = upsert_and_list_base_files()
    assert len(initial_files) == 5
    assert upsert_and_list_base_files(1) == initial_files
    assert len(initial_files - upsert_and_list_base_files(2, 3)) == 1


def test_upsert_scales_bucket_count_and_merge_threshold_with_table_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(upsert, "MIN_ROWS_PER_BUCKET", 1000)
    source = tmp_path / "source"
    tables = samples.constant_tables()
    append_source_file(source, "listings", tables["listings"])

    def upsert_and_list_base_files(ids):
        [message] = tables["listing_feed"]
        append_source_file(
            source,
            "listing_feed",
            [message | {"message_id": key, "listing_id": key} for key in ids],
        )
        result = upsert.stream_upsert_listings(
            spark, str(source), str(tmp_path / "work")
        )
        for df in (result, spark.table("current_listings").select(result.columns)):
            assert_matches_sql(
                df, str(source), SQL_BY_JOB[upsert.stream_upsert_listings]
            )
        return {file for file in result.inputFiles() if "/stored/" in file}

    files_after_growth = upsert_and_list_base_files(
        range(100 * len(tables["listings"]))
    )
    assert len(files_after_growth) >= 4
    assert upsert_and_list_base_files(range(0, 4000, 40)) == files_after_growth
    assert len(files_after_growth - upsert_and_list_base_files(range(5000, 5200))) == 4


def test_stream_preserves_session_config(spark, uniform):
    original_conf = spark.conf.getAll
    monitors.stream_missing_counts(spark, uniform)
    assert spark.conf.getAll == original_conf
