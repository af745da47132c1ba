import pytest

from forecourt.sources.csv_files import load_advert_files
from forecourt.streaming.ingestion import ingest_advert_files

HEADER = "model,year,price,Transmission,mileage,fuelType,engineSize"
VALID_LINE = "Alder,2019,100,Manual,5,Diesel,1.5"

# Synthetic CSV lines, some deliberately malformed, mapped to their expected parsed rows.
EXPECTED_BY_LINE = {
    VALID_LINE: ("Alder", 2019, 100, "Manual", 5, "Diesel", 1.5, False),
    '"A, ""B"", c","2019",-7,"",+0005," é ","2"': (
        'A, "B", c',
        2019,
        -7,
        None,
        5,
        " é ",
        2.0,
        False,
    ),
    '"""",,,"a"",""b",,"""x""",': ('"', None, None, 'a","b', None, '"x"', None, False),
    '#1 \\,,,"back\\",, ,': ("#1 \\", None, None, "back\\", None, " ", None, False),
    ",,,,,,": (None, None, None, None, None, None, None, False),
    " Alder ,2019.0, 1,NaN,2147483648,null,1e3": (
        " Alder ",
        None,
        None,
        "NaN",
        None,
        "null",
        None,
        True,
    ),
    "Alder,٢٠١٩,1,,2,,1.5f": ("Alder", None, 1, None, 2, None, None, True),
    "Alder,2019,100,Manual,5,Diesel,1.": (
        "Alder",
        2019,
        100,
        "Manual",
        5,
        "Diesel",
        None,
        True,
    ),
    "Alder,2019,100,Manual,5,Diesel": (
        "Alder",
        2019,
        100,
        "Manual",
        5,
        "Diesel",
        None,
        True,
    ),
    VALID_LINE + ",": ("Alder", 2019, 100, "Manual", 5, "Diesel", 1.5, True),
    VALID_LINE + ",x" * 30_000: ("Alder", 2019, 100, "Manual", 5, "Diesel", 1.5, True),
    "Alder;2019;100": ("Alder;2019;100", None, None, None, None, None, None, True),
    HEADER: ("model", None, None, "Transmission", None, "fuelType", None, True),
    '"'
    + "long, " * 5000
    + '",,,,,,': ("long, " * 5000, None, None, None, None, None, None, False),
}


def write_file(path, lines, line_end="\n"):
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(line_end.join([HEADER, *lines]).encode())


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_parses_lines_into_expected_rows(spark, tmp_path, line_end):
    write_file(
        tmp_path / "a b+5%.csv", ["", *EXPECTED_BY_LINE, "   ", VALID_LINE], line_end
    )
    write_file(tmp_path / "header only.csv", [], line_end)
    df = load_advert_files(spark, str(tmp_path))
    assert list(map(tuple, df.collect())) == [
        ("a b+5%.csv", *EXPECTED_BY_LINE[line])
        for line in [*EXPECTED_BY_LINE, VALID_LINE]
    ]


def test_flags_tab_lines_and_excess_fields_as_malformed(spark, tmp_path):
    # Deliberately malformed lines.
    lines = ["\t", " \t\x0b ", VALID_LINE + "," * 1_200_000, '"A"lder' + "," * 30_000]
    write_file(tmp_path / "landing" / "a.csv", [*lines, "  ", VALID_LINE])
    rows = load_advert_files(spark, str(tmp_path / "landing")).collect()
    assert sorted(row.malformed for row in rows) == [False, True, True, True, True]
    assert {row.model for row in rows} >= set(lines[:2])
    assert ("a.csv", *EXPECTED_BY_LINE[VALID_LINE][:-1], True) in rows

    [summary] = ingest_advert_files(
        spark, str(tmp_path / "landing"), str(tmp_path / "work")
    ).collect()
    assert summary == ("a.csv", 1, 4, 100)
    assert {
        row.line
        for row in spark.read.parquet(str(tmp_path / "work" / "quarantine")).collect()
    } == set(lines)


def test_unbalanced_quotes_do_not_affect_later_lines(spark, tmp_path):
    write_file(
        tmp_path / "a.csv",
        ['"Alder,2019,100', 'Al"der,2019,100,"Man"ual,5,Diesel,1.5', VALID_LINE],
    )
    rows = load_advert_files(spark, str(tmp_path)).collect()
    assert len(rows) == 3
    assert rows[2][1:] == EXPECTED_BY_LINE[VALID_LINE]


def test_skips_only_first_header_when_file_spans_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    write_file(tmp_path / "a.csv", [VALID_LINE, HEADER] * 500)
    df = load_advert_files(session, str(tmp_path))
    assert dict(df.groupBy("malformed").count().collect()) == {False: 500, True: 500}


def test_rerun_replaces_table_without_breaking_existing_readers(spark, tmp_path):
    write_file(tmp_path / "a.csv", [VALID_LINE])
    first_df = load_advert_files(spark, str(tmp_path), table="stock")
    write_file(tmp_path / "b.csv", [VALID_LINE])
    load_advert_files(spark, str(tmp_path), table="stock")
    assert (first_df.count(), spark.table("stock").count()) == (1, 2)


def test_stream_ingests_each_file_once_and_quarantines_raw_malformed_lines(
    spark, tmp_path
):
    landing_dir = tmp_path / "landing"
    work_dir = str(tmp_path / "work")
    write_file(landing_dir / "a.csv", EXPECTED_BY_LINE)
    write_file(landing_dir / "b.csv", ["no advert"])
    ingest_advert_files(spark, str(landing_dir), work_dir, files_per_batch=1)
    write_file(landing_dir / "c.csv", [VALID_LINE, VALID_LINE])
    write_file(landing_dir / "d.csv", [""])
    summary_df = ingest_advert_files(
        spark, str(landing_dir), work_dir, files_per_batch=1
    )

    malformed_lines = [line for line, row in EXPECTED_BY_LINE.items() if row[-1]]
    assert sorted(summary_df.collect()) == [
        (
            "a.csv",
            len(EXPECTED_BY_LINE) - len(malformed_lines),
            len(malformed_lines),
            93,
        ),
        ("b.csv", 0, 1, 0),
        ("c.csv", 2, 0, 200),
    ]
    quarantined = spark.read.parquet(f"{work_dir}/quarantine").drop("step").collect()
    assert sorted(quarantined) == sorted(
        [("b.csv", "no advert"), *(("a.csv", line) for line in malformed_lines)]
    )
