"""Column expressions on whole texts shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate words.
SPACE = r"[\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """Words of ``text`` as an array: runs without ASCII white space; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def ascii_count(text: Column, characters: str) -> Column:
    """How many characters of ``text`` match a class of ASCII characters; needs no decoding."""
    return F.octet_length(text) - F.octet_length(F.regexp_replace(text, characters + "+", ""))


def pack(df: DataFrame, name: str = "row") -> DataFrame:
    """All columns of ``df`` in one struct column, so that new columns can't clash with them."""
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(name))


# Columns that tell rows apart.
ROW_KEY = ["key_a", "key_b"]


def keyed(df: DataFrame) -> DataFrame:
    """``pack(df)`` with ``ROW_KEY``, a 128-bit hash of all columns: only equal rows share one.

    Hashes pass over NULLs, so that the places of the NULLs are hashed too.
    """
    nulls = [F.col(f"row.`{c}`").isNull() for c in df.columns]
    values = hashable(df, "row")
    return pack(df).select("row", *[F.xxhash64(F.lit(k), *values, *nulls).alias(c) for k, c in enumerate(ROW_KEY)])


def hashable(df: DataFrame, packed: str) -> list[Column]:
    """The columns of ``df``, packed as ``packed``, in a form that Spark can hash: maps as JSON."""
    return [F.to_json(F.struct(f"{packed}.`{c}`")) if "map<" in df.schema[c].dataType.simpleString() else F.col(f"{packed}.`{c}`")
            for c in df.columns]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is evaluated once, even if ``body`` uses it in a lambda function.

    Spark calls the functions in ``body`` instead of generating their loops into
    one large method, which the JVM would not compile.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
