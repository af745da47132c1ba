"""Read CSV files with headers against a declared schema, keeping and flagging malformed lines."""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    from_csv,
    left,
    lit,
    octet_length,
    regexp_substr,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import NumericType, StructType

from forecourt.functions.columns import column, quoted
from forecourt.functions.parsing import parse_number_strict
from forecourt.sources.catalog import publish_table
from forecourt.sources.tables import ADVERT_SCHEMA

# Disable quoting and use a separator that cannot occur within a line. The CSV source then only drops
# each file's header and blank lines, and still splits large files across tasks.
LINE_READ_OPTIONS = {"header": "true", "sep": "\r", "quote": ""}

# The CSV source treats a line of only tabs or other control characters as blank.
CONTROL_CHARS_ONLY_PATTERN = r"\A *+[\x00-\x20]++\z"

# Quotes are escaped by doubling. The parser fails on more than maxColumns fields, which a line within the threshold cannot have.
LONG_LINE_THRESHOLD = 20_000
CSV_PARSE_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_wrong_width",
    "maxColumns": "20480",
}
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    folder: str,
    file_name: Column | None = None,
) -> DataFrame:
    """Read the ``file_name`` and raw ``line`` of every record in the files under ``folder``.

    Pass ``file_name`` to customize how the name is derived from ``_metadata``, for deliveries split into
    parts that each have a header. Only the CSV source can drop a header without reading the whole file in one
    task, and only the text source returns lines of just control characters, so the files are read with both.
    """
    if file_name is None:
        # Spark returns the name URI-encoded. Escape plus signs so that they are not decoded as spaces.
        file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
    reader = reader.schema("line string").options(
        recursiveFileLookup="true", **LINE_READ_OPTIONS
    )
    csv_df, text_df = (
        read(folder).select(file_name.alias("file_name"), "line")
        for read in (reader.csv, reader.text)
    )
    return csv_df.union(
        text_df.filter(
            (col("line") < "!") & col("line").rlike(CONTROL_CHARS_ONLY_PATTERN)
        )
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line by position into the string and numeric columns of ``schema``, and add a ``malformed`` flag.

    Empty, missing and unparseable fields become null without affecting the others. A line is
    malformed if it has the wrong number of fields or an unparseable number.
    """
    string_schema = ", ".join(
        f"{quoted(name)} string" for name in [*schema.names, "_wrong_width"]
    )
    raw_fields = col("_fields")
    parsed_cols = {}
    is_malformed = raw_fields["_wrong_width"].isNotNull()
    for field in schema:
        raw_value = raw_fields[field.name]
        if isinstance(field.dataType, NumericType):
            parsed_cols[field.name] = parse_number_strict(raw_value, field.dataType)
            is_malformed |= raw_value.isNotNull() & column(field.name).isNull()
        else:
            parsed_cols[field.name] = raw_value
    return (
        lines_df.withColumn(
            "_fields",
            from_csv(
                _truncate_extra_fields(col("line"), len(schema)),
                string_schema,
                CSV_PARSE_OPTIONS,
            ),
        )
        .withColumns(parsed_cols)
        .withColumn("malformed", is_malformed)
        .drop("_fields")
    )


def _truncate_extra_fields(line: Column, n_fields: int) -> Column:
    """Truncate a long line after the comma that starts its first extra field, or by length if its quoting is invalid."""
    valid_prefix = regexp_substr(
        line,
        lit(rf"\A(?:{FIELD_PATTERN},){{0,{n_fields - 1}}}+{FIELD_PATTERN}(?:,|\z)"),
    )
    return when(octet_length(line) <= LONG_LINE_THRESHOLD, line).otherwise(
        coalesce(valid_prefix, left(line, lit(LONG_LINE_THRESHOLD)))
    )


def load_advert_files(
    spark: SparkSession,
    source: str,
    table: str = "loaded_listings",
    location: str | None = None,
    file_name: Column | None = None,
) -> DataFrame:
    """Load listings from the CSV files in the ``source`` folder into a catalog table, and return the table.

    Malformed lines are kept and flagged, with any fields that could be parsed. A rerun replaces the table.
    Its files are written under ``location`` (the warehouse by default).
    """
    listings = parse_lines(read_lines(spark.read, source, file_name), ADVERT_SCHEMA)
    return publish_table(listings.drop("line"), table, location)
