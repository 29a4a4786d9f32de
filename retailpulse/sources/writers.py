"""Writing report tables: Parquet tables, header-led CSV folders, month-partitioned tables.

Rows written are counted from the table as stored (for Parquet a count over
the written files' metadata), so the number reported is what a reader sees.
Replacing earlier output uses Spark's own overwrite of the named table folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .readers import CSV_OPTIONS

CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: list[str] | None = None,
    dynamic_partitions: bool = False,
) -> int:
    """Write ``df`` to ``path`` replacing earlier output; returns rows written."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path).count()


# Report columns holding money as doubles; exported with two decimals like the decimal ones.
MONEY_DOUBLE_COLUMNS = ("avg_order_value", "CLV_historical", "CLV_projected")


#: Metrics of a (metric, value) table that hold money.
MONEY_METRICS = ("total_sales", "average_order_value", "avg_clv_historical", "avg_clv_projected")


def _metric_text() -> F.Column:
    """A metric's value without an exponent: money with two decimals, counts whole, rates as they are."""
    value = F.col("value")
    return (
        F.when(F.col("metric").isin(*MONEY_METRICS), value.cast("decimal(38,2)").cast("string"))
        .when(value == F.rint(value), value.cast("decimal(38,0)").cast("string"))
        .otherwise(value.cast("string"))
    )


def csv_ready(df: DataFrame) -> DataFrame:
    """Money (decimals and the money doubles) as two-decimal numbers; other columns as they are."""
    if df.columns == ["metric", "value"]:
        return df.select("metric", _metric_text().alias("value"))
    cols = []
    for f in df.schema.fields:
        money_double = isinstance(f.dataType, T.DoubleType) and f.name in MONEY_DOUBLE_COLUMNS
        if isinstance(f.dataType, T.DecimalType) or money_double:
            cols.append(F.col(f.name).cast("decimal(38,2)").alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv_folder(df: DataFrame, path: str) -> int:
    """A header-led CSV folder: ``yyyy-MM-dd HH:mm:ss`` times, ``true``/``false``, empty nulls."""
    ready = csv_ready(df)
    (
        ready.write.mode("overwrite")
        .option("header", True)
        .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
        .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
        .option("nullValue", "")
        .option("lineSep", "\n")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return read_csv_folder(df.sparkSession, path, df.schema).count()


def read_csv_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_folder` back with the table's schema."""
    options = CSV_OPTIONS | {"lineSep": "\n", "timestampNTZFormat": CSV_TIMESTAMP_FORMAT, "enforceSchema": False}
    return spark.read.options(**options).schema(schema).csv(path)
