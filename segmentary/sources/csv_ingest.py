"""Typed reading of raw table exports delivered as CSV files.

Columns bind by header name, in any order. An empty field and the tokens
NA, N/A, null and NaN are missing values in every column. Dates are
day/month/year, load times year-month-day hours:minutes:seconds with
fractional digits. A field that does not parse as its type stops the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmentary.sources.tables import BANK_TRANSACTIONS

# Field texts read as missing values, in every column.
MISSING_TOKENS = ("", "NA", "N/A", "null", "NaN")

DATE_FORMAT = "dd/MM/yyyy"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Encodings in which quotes, commas and line ends are the same single bytes as in UTF-8.
ONE_BYTE_QUOTES = ("UTF-8", "US-ASCII", "ISO-8859-1")


def _parse(text: F.Column, name: str, kind: str) -> F.Column:
    missing = text.isNull() | text.isin(*MISSING_TOKENS)
    if kind == "string":
        value = text
    elif kind == "date":
        value = F.to_date(text, DATE_FORMAT)
    elif kind == "timestamp_ntz":
        value = F.to_timestamp_ntz(text, F.lit(TIMESTAMP_FORMAT))
    else:
        value = text.cast(kind)
    # ANSI casts already fail on bad numbers; dates and times are checked here.
    checked = F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"unparseable {name}: "), text))
    )
    return F.when(missing, F.lit(None).cast(kind)).otherwise(checked).alias(name)


def has_line_breaks_in_fields(spark: SparkSession, path: str, encoding: str = "UTF-8") -> bool:
    """Whether a field of the CSV files at ``path`` may hold a line break.

    False is certain: every line then closes the quotes that it opens, so each
    line is a whole row. Odd quoting counts as a line break. The pass is split
    over many tasks and stops at the first such line.
    """
    if encoding.upper() not in ONE_BYTE_QUOTES:
        return True
    line = F.regexp_replace("value", r"\r$", "")
    # Without doubled quotes and whole quoted fields, no quote may be left.
    rest = F.regexp_replace(F.replace(line, F.lit('""'), F.lit("")), r'(?<![^,])"[^"]*+"(?![^,])', "")
    lines = spark.read.option("lineSep", "\n").text(path)
    return not lines.filter(F.contains(rest, F.lit('"')) | F.contains(line, F.lit("\r"))).isEmpty()


def read_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
             multi_line: bool | None = None) -> DataFrame:
    """Read CSV exports with a header into ``schema``.

    Where a field holds a line break, one task reads a whole file; otherwise
    large files are split. A first pass over the lines finds out which it is,
    unless ``multi_line`` says so. One file with line breaks decides for all of
    ``path``, so give very large files without them a folder of their own.
    """
    if multi_line is None:
        multi_line = has_line_breaks_in_fields(spark, path, encoding)
    raw = (
        spark.read.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("inferSchema", False)
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    present = set(raw.columns)
    cols = []
    for field in schema.fields:
        kind = field.dataType.simpleString()
        if field.name not in present:
            raise ValueError(f"column {field.name} missing from the CSV header")
        cols.append(_parse(F.col(f"`{field.name}`"), field.name, kind))
    return raw.select(*cols)


def read_transactions_csv(spark: SparkSession, path: str, schema: StructType = BANK_TRANSACTIONS) -> DataFrame:
    """Read CSV exports of the transaction feed."""
    return read_csv(spark, path, schema)
