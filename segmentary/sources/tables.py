"""Typed readers for the raw personal-finance tables.

Each raw table is read with its declared schema, so a column that changes
type upstream fails the read instead of silently re-typing the job. Every
double column is passed through ``nan_to_null``: downstream code only has to
handle SQL NULL, never NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from segmentary.functions.columns import nan_to_null

BANK_TRANSACTIONS = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("psid", T.StringType()),
        T.StructField("account_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("category_group", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("made_on", T.DateType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("psid", T.StringType()),
        T.StructField("balance", T.DoubleType()),
        T.StructField("currency_code", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

BUDGETS = T.StructType(
    [
        T.StructField("budget_id", T.LongType()),
        T.StructField("psid", T.StringType()),
        T.StructField("goal_name", T.StringType()),
        T.StructField("target_amount", T.DoubleType()),
        T.StructField("saved_amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)

ACCOUNT_SNAPSHOTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("snapshot_on", T.DateType()),
        T.StructField("balance", T.DoubleType()),
    ]
)

FX_RATES = T.StructType(
    [
        T.StructField("currency", T.StringType()),
        T.StructField("rate_date", T.DateType()),
        T.StructField("per_base", T.DoubleType()),
    ]
)

# The tables that features are made of.
SCHEMAS = {
    "bank_transactions": BANK_TRANSACTIONS,
    "accounts": ACCOUNTS,
    "budgets": BUDGETS,
    "fx_rates": FX_RATES,
}


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def clean_doubles(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column, keeping column order."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, T.DoubleType):
            cols.append(nan_to_null(field.name).alias(field.name))
        else:
            cols.append(field.name)
    return df.select(*cols)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema, NaN turned into NULL."""
    schema = ACCOUNT_SNAPSHOTS if name == "account_snapshots" else SCHEMAS[name]
    return clean_doubles(spark.read.schema(schema).parquet(table_path(source_dir, name)))


def transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "bank_transactions")


def accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "accounts")


def budgets(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "budgets")


def fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "fx_rates")


def account_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "account_snapshots")


def table_stamp(spark: SparkSession, source_dir: str, name: str) -> tuple | None:
    """Size, files and time of the last change of a stored table; None if it doesn't exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(source_dir, name))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    files = fs.listStatus(path)
    return sum(f.getLen() for f in files), len(files), max((f.getModificationTime() for f in files), default=0)


class RawTables:
    """The four raw inputs of the segmentation, read lazily from one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    @property
    def transactions(self) -> DataFrame:
        return transactions(self.spark, self.source_dir)

    @property
    def accounts(self) -> DataFrame:
        return accounts(self.spark, self.source_dir)

    @property
    def budgets(self) -> DataFrame:
        return budgets(self.spark, self.source_dir)

    @property
    def fx_rates(self) -> DataFrame:
        return fx_rates(self.spark, self.source_dir)
