"""Reading the raw shop exports into DataFrames bound to the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import ALL_TABLES, RAW_SCHEMAS, REQUIRED_TABLES


#: Reads text as it was written. An empty field is null and a quoted empty one is empty text (the mark for null
#: is a character that no export holds). As quoted text may span lines, each file is read by one task:
#: a large table is best exported as several files.
CSV_OPTIONS = {
    "header": True,
    "nullValue": "\uffff",
    "emptyValue": "",
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingInputError(FileNotFoundError):
    """A required raw table does not exist at its source path."""


class RawTables:
    """The raw exports, each bound to its declared schema and read on first use.

    Construction checks that every required table exists (failing with
    :class:`MissingInputError` naming them); a table's files and footer are
    only read when a job first touches it.
    """

    def __init__(self, frames: dict[str, DataFrame | None] | None = None, loader=None, names=ALL_TABLES, **given):
        self._frames = dict(frames or {})
        self._frames.update(given)
        self._loader = loader
        self._names = tuple(names)
        self.missing_columns: dict[str, list[str]] = {}

    def _get(self, name: str) -> DataFrame | None:
        if name not in self._frames:
            self._frames[name] = self._loader(name) if self._loader else None
        return self._frames[name]

    def __getattr__(self, name: str):
        if name in ALL_TABLES:
            return self._get(name)
        raise AttributeError(name)

    def or_empty(self, name: str) -> DataFrame:
        """The table, or one without rows where an optional table is absent."""
        df = self._get(name)
        return df if df is not None else self.shop_orders.sparkSession.createDataFrame([], RAW_SCHEMAS[name])

    def present(self) -> dict[str, DataFrame]:
        """Every table that exists, read now."""
        out = {}
        for name in self._names:
            df = self._get(name)
            if df is not None:
                out[name] = df
        return out


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of one raw table under a source folder: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def bind_schema(df: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    """Select the declared columns of ``name`` by column name.

    Extra columns are dropped; declared columns the source lacks become typed
    nulls and are returned, sorted, as the second element. Values whose type
    differs from the declared one are converted with ``try_cast``.
    """
    schema = RAW_SCHEMAS[name]
    present = {c.lower(): c for c in df.columns}
    cols, missing = [], []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            missing.append(field.name)
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols), sorted(missing)


def _read_one(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    # Text as exported: every column of a CSV file is read as a string and bound by header name.
    options = CSV_OPTIONS if fmt == "csv" else {}
    return spark.read.options(**options).format(fmt).load(path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.globStatus(hpath))


def read_raw_tables(
    spark: SparkSession,
    root: str,
    fmt: str = "parquet",
    paths: dict[str, str] | None = None,
    tables: tuple[str, ...] = ALL_TABLES,
) -> RawTables:
    """The raw tables under ``root`` (or at explicit ``paths``), read on first use.

    A required table that does not exist raises :class:`MissingInputError`
    naming it before any job starts; a missing optional table is ``None``.
    """
    paths = dict(paths or {})
    where = {name: paths.get(name) or table_path(root, name, fmt) for name in tables}
    absent = {name for name, path in where.items() if not _exists(spark, path)}
    missing_required = [f"{n} ({where[n]})" for n in tables if n in absent and n in REQUIRED_TABLES]
    if missing_required:
        raise MissingInputError("required input table not found: " + ", ".join(missing_required))
    result = RawTables(names=tables)

    def load(name: str) -> DataFrame | None:
        if name not in where or name in absent:
            return None
        df, missing = bind_schema(_read_one(spark, where[name], fmt), name)
        result.missing_columns[name] = missing
        return df

    result._loader = load
    return result


def load_inputs_report(spark: SparkSession, tables: RawTables) -> DataFrame:
    """One row per present input: table_name, rows_read and missing_columns.

    Row counts come from one global aggregate per table; the rows themselves
    are neither changed nor dropped.
    """
    parts = []
    for name, df in tables.present().items():
        missing = ",".join(tables.missing_columns.get(name, []))
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows_read")).select(
                F.lit(name).alias("table_name"),
                F.col("rows_read").cast("bigint"),
                F.lit(missing).alias("missing_columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
