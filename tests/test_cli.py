import json
import re
from pathlib import Path

import pytest

from forecourt import cli


@pytest.fixture(autouse=True)
def use_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_jobs_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"model_leaderboard", "load_advert_files", "stream_upsert_listings"} <= set(
        descriptions
    )


def test_every_job_is_documented():
    job_docs = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"^\| `(\w+)`", job_docs, re.MULTILINE)) == set(
        cli.find_jobs()
    )


def test_run_writes_result_and_reports(spark, small, tmp_path):
    output_dir = tmp_path / "clean"
    cli.main(["run", "clean_listings", small, "--output", str(output_dir)])
    assert (
        spark.read.parquet(str(output_dir)).count()
        == spark.read.parquet(f"{small}/listing_uploads.parquet").count()
    )
    missing_counts = json.loads((output_dir / "_reports.json").read_text())[
        "missing cells"
    ]
    assert missing_counts["before"]["year"] > missing_counts["after"]["year"] == 0


def test_run_prints_preview_without_output_dir(small, capsys):
    cli.main(["run", "preview_rows", small])
    assert "listing_id" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["no_such_job", "."], ["preview_rows", ".", "--work-dir", "work"]]
)
def test_run_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        cli.main(["run", *arguments])
