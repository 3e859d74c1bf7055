"""Parse order-line CSV files that arrive as a table of text lines.

Each row of the input is one line of one file (file_name, line_no, line). Line 1
of a file is its header; every other line is one record. Parsing is a per-row
projection with Spark's own CSV parser (``from_csv``), so files of any size are
split across tasks like any other table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.schemas import CSV_FIELDS, CSV_HEADER

_FIELD_COUNT = len(CSV_FIELDS)
_SCHEMA_DDL = ", ".join(f"`{name}` STRING" for name in CSV_FIELDS)
# A quoted field, with doubled quotes inside it. The possessive repeats never step
# back, so a field of any length takes a few stack frames.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'


def _without_line_end(line) -> F.Column:
    """A carriage return ending the line belongs to the line end, not to the last field."""
    return F.regexp_replace(line, "\r\\z", "")


def _field_count(line) -> F.Column:
    """Number of comma-separated fields, commas inside quoted fields not counted."""
    unquoted = F.regexp_replace(line, _QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def check_headers(lines: DataFrame) -> None:
    """Fail unless line 1 of every file is the expected header.

    This runs as its own small job before parsing: the filter on line 1 reaches
    the Parquet scan, and at most one offending row comes back to the driver.
    """
    text = _without_line_end(F.col("line"))
    bad = lines.where((F.col("line_no") == 1) & (text != F.lit(CSV_HEADER))).select("file_name", "line").limit(1)
    found = bad.collect()
    if found:
        raise ValueError(f"unexpected header in {found[0]['file_name']}: {found[0]['line']!r}")
    headerless = (
        lines.groupBy("file_name").agg(F.min("line_no").alias("_first")).where(F.col("_first") != 1).limit(1).collect()
    )
    if headerless:
        raise ValueError(f"no header line in {headerless[0]['file_name']}")


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Rows of the 18 source fields, as text, with file_name and line_no.

    Fails when a header differs from the expected one or when a data line does
    not hold exactly 18 fields. Empty fields are null; other values are kept
    exactly, without trimming or case changes.
    """
    check_headers(lines)
    text = _without_line_end(F.col("line"))
    bad_line = F.concat(
        F.lit("expected 18 fields in "),
        F.col("file_name"),
        F.lit(" line "),
        F.col("line_no").cast("string"),
    )
    data = lines.where(F.col("line_no") != 1).select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        F.when(_field_count(text) != _FIELD_COUNT, F.raise_error(bad_line)).otherwise(text).alias("_text"),
    )
    parsed = data.select(
        "file_name",
        "line_no",
        F.from_csv(
            F.col("_text"),
            _SCHEMA_DDL,
            {"quote": '"', "escape": '"', "mode": "FAILFAST", "nullValue": ""},
        ).alias("_fields"),
    )
    return parsed.select("file_name", "line_no", *[F.col(f"_fields.{n}").alias(n) for n in CSV_FIELDS])
