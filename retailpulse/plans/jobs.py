"""Batch jobs that build report tables and write them under an output folder.

``run_order_analytics`` is the whole job: check inputs, build the five report
tables and write each as its own table. ``resume_order_analytics`` is the same
job made restartable: each run writes a table to a folder of its own and publishes
it with a manifest once it is complete. A restart keeps published tables.
"""

from __future__ import annotations

import hashlib
import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..operators import cohorts as cohort_ops
from ..operators import orders as order_ops
from ..operators import quality as quality_ops
from ..operators import restatement
from ..operators import sales as sales_ops
from ..operators.history import segment_history
from ..sources.readers import RawTables, load_inputs_report, read_raw_tables
from ..sources.schemas import REQUIRED_TABLES
from ..sources.writers import write_csv_folder, write_table
from .analytics import OrderAnalytics
from .storage import drops_intermediates, file_state, has_partitions, materialize, new_run_id, path_exists

log = logging.getLogger("retailpulse.jobs")

REPORT_TABLES = ("fact_orders", "dim_customers_rfm", "cohort_table", "geo_sales", "kpi_summary")


class InputCheckError(ValueError):
    """Required inputs are absent or lack declared columns."""


def _counts(spark: SparkSession, rows: list[tuple[str, int]], count_name: str = "row_count") -> DataFrame:
    schema = T.StructType(
        [T.StructField("table_name", T.StringType(), False), T.StructField(count_name, T.LongType(), False)]
    )
    return spark.createDataFrame(rows, schema)


def check_inputs(tables: RawTables) -> None:
    """Fail before any work when a required table lacks declared columns."""
    for name in REQUIRED_TABLES:
        getattr(tables, name)
    missing = {name: cols for name, cols in tables.missing_columns.items() if cols and name in REQUIRED_TABLES}
    if missing:
        raise InputCheckError("required inputs lack declared columns: " + json.dumps(missing, sort_keys=True))


def report_tables(run: OrderAnalytics) -> dict[str, DataFrame]:
    """The five report tables of one run, by output name."""
    return {
        "fact_orders": run.fact,
        "dim_customers_rfm": run.customers,
        "cohort_table": run.cohorts,
        "geo_sales": sales_ops.geo_sales(run.fact, run.customers),
        "kpi_summary": sales_ops.kpi_summary(run.fact, run.customers, run.config),
    }


def _downstream(run: OrderAnalytics, fact_path: str, fmt: str) -> dict[str, DataFrame]:
    """Report tables after the facts, built from the fact table as written."""
    stored = run.with_fact(run.spark.read.format(fmt).load(fact_path))
    tables = report_tables(stored)
    tables.pop("fact_orders")
    return tables


def _shared(run: OrderAnalytics) -> OrderAnalytics:
    """The run with its fact table stored once, for jobs that build several tables from it."""
    return run.with_fact(run.fact if "fact" in run.__dict__ else materialize(run.fact))


def dashboard_tables(run: OrderAnalytics) -> dict[str, DataFrame]:
    """The ten tables behind the dashboard visuals."""
    run = _shared(run)
    c = run.customers
    return {
        "segment_counts": sales_ops.segment_counts(c),
        "top_states": sales_ops.top_states(run.fact, 10),
        "churn_check": sales_ops.churn_check(c),
        "kpi_cards": sales_ops.kpi_cards(run.fact, c, run.config),
        "recency_frequency": sales_ops.recency_frequency(c),
        "segment_clv": sales_ops.segment_clv(c),
        "cohort_matrix": cohort_ops.cohort_matrix(run.cohorts, 25),
        "retention_curve": cohort_ops.retention_curve(run.cohorts),
        "top_customers": sales_ops.top_customers(c, 10, "CLV_historical"),
        "monthly_sales": sales_ops.monthly_sales(run.fact),
    }


@drops_intermediates
def run_order_analytics(run: OrderAnalytics, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Check inputs, build the five report tables and write each under ``out_dir``.

    Returns (table_name, row_count). Rows read per input, rows dropped by order
    cleaning and rows written per table are logged and written to ``_run_report``.
    """
    check_inputs(run.tables)
    fact_path = f"{out_dir}/fact_orders"
    written = [("fact_orders", write_table(run.fact, fact_path, fmt))]
    for name, df in _downstream(run, fact_path, fmt).items():
        n = write_table(df, f"{out_dir}/{name}", fmt)
        written.append((name, n))
        log.info("wrote %s: %d rows", name, n)
    dropped = order_ops.cleaning_counts(run.tables.shop_orders).first()["rows_dropped"]
    report = [(name, None, None, n) for name, n in written]
    for name, n, _ in load_inputs_report(run.spark, run.tables).collect():
        report.append((name, n, dropped if name == "shop_orders" else 0, None))
        log.info("read %s: %d rows, dropped %d", *report[-1][:3])
    run.spark.createDataFrame(
        report, "table_name string, rows_read long, rows_dropped long, rows_written long"
    ).coalesce(1).write.mode("overwrite").json(f"{out_dir}/_run_report")
    return _counts(run.spark, written)


# -- restartable run -----------------------------------------------------------------------------


def input_fingerprint(run: OrderAnalytics) -> str:
    """Identity of the inputs and parameters: the files read, as they are now, and the configuration."""
    files = sorted(file_state(run.spark, f) for df in run.tables.present().values() for f in df.inputFiles())
    text = json.dumps({"files": files, "config": repr(run.config)}, sort_keys=True)
    return hashlib.sha256(text.encode()).hexdigest()


MANIFEST_SCHEMA = "table_name string, row_count long, fingerprint string, run_id string"


def _manifest_path(out_dir: str, name: str) -> str:
    return f"{out_dir}/_manifest/{name}"


def _version_path(out_dir: str, record: dict) -> str:
    return f"{out_dir}/{record['table_name']}/{record['run_id']}"


def read_manifest(spark: SparkSession, out_dir: str, name: str) -> dict | None:
    """The record of one output table's published version, or None when absent or unreadable."""
    path = _manifest_path(out_dir, name)
    if not path_exists(spark, path):
        return None
    rows = spark.read.schema(MANIFEST_SCHEMA).json(path).collect()
    return rows[0].asDict() if len(rows) == 1 else None


def write_manifest(spark: SparkSession, out_dir: str, record: dict) -> None:
    spark.createDataFrame([record], MANIFEST_SCHEMA).coalesce(1).write.mode("overwrite").json(
        _manifest_path(out_dir, record["table_name"])
    )


@drops_intermediates
def resume_order_analytics(
    run: OrderAnalytics, out_dir: str, fmt: str = "parquet", stop_after: int | None = None
) -> DataFrame:
    """The whole job, restartable after a stop at any point.

    A table that is published for the same inputs is kept. Any other is written to a
    new folder, and only then does its manifest name that folder; until then readers get the
    version before. Earlier versions stay on disk. ``stop_after`` stops after that many
    tables, to rehearse a stop.
    """
    check_inputs(run.tables)
    spark = run.spark
    fp = input_fingerprint(run)
    run_id = new_run_id()
    published: dict[str, dict] = {}
    downstream = None
    for i, name in enumerate(REPORT_TABLES):
        if stop_after is not None and i >= stop_after:
            raise RuntimeError(f"stopped before {name}")
        record = read_manifest(spark, out_dir, name)
        if not record or record["fingerprint"] != fp:
            if name == "fact_orders":
                df = run.fact
            else:
                downstream = downstream or _downstream(run, _version_path(out_dir, published["fact_orders"]), fmt)
                df = downstream[name]
            record = dict(table_name=name, row_count=None, fingerprint=fp, run_id=run_id)
            record["row_count"] = write_table(df, _version_path(out_dir, record), fmt)
            write_manifest(spark, out_dir, record)
        published[name] = record
    return _counts(spark, [(name, int(record["row_count"])) for name, record in published.items()])


def read_complete_table(spark: SparkSession, out_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """The published version of an output table."""
    record = read_manifest(spark, out_dir, name)
    if not record:
        raise FileNotFoundError(f"{name} under {out_dir} is not complete")
    return spark.read.format(fmt).load(_version_path(out_dir, record))


def publish_table(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write a table to a new folder and make it the published version; returns it as stored. Earlier versions stay."""
    spark = df.sparkSession
    record = dict(table_name=name, row_count=None, fingerprint=None, run_id=new_run_id())
    record["row_count"] = write_table(df, _version_path(out_dir, record))
    write_manifest(spark, out_dir, record)
    return spark.read.parquet(_version_path(out_dir, record))


# -- histories -----------------------------------------------------------------------------------

SALES_VERSIONS = "monthly_sales_versions"


@drops_intermediates
def restate_monthly_sales(fact: DataFrame, arrivals: DataFrame, out_dir: str, through: str | None = None) -> DataFrame:
    """Close all months up to ``through`` (``yyyy-MM``) that are still open, and restate those closed before.

    A month gets a new version whenever orders of it have arrived since; versions published by earlier runs stay as
    they are. Returns all versions, which :func:`retailpulse.operators.restatement.sales_as_known` reads.
    """
    spark = fact.sparkSession
    known = read_manifest(spark, out_dir, SALES_VERSIONS)
    published = read_complete_table(spark, out_dir, SALES_VERSIONS) if known else spark.createDataFrame([], restatement.VERSIONS)
    arrived = materialize(restatement.sales_by_arrival(fact, arrivals))
    new = restatement.next_versions(arrived, published, through)
    return publish_table(published.unionByName(new).coalesce(1), out_dir, SALES_VERSIONS)  # a row per pair of months


@drops_intermediates
def build_segment_history(fact: DataFrame, out_dir: str, config: AnalyticsConfig = DEFAULT_CONFIG) -> DataFrame:
    """Score all persons at every month end, and write since when each has been in which segment."""
    return publish_table(segment_history(fact, config), out_dir, "segment_history")


# -- exports -------------------------------------------------------------------------------------


@drops_intermediates
def export_tables(run: OrderAnalytics, out_dir: str) -> DataFrame:
    """Write the five report tables as header-led CSV folders; returns rows written per table."""
    rows = [(name, write_csv_folder(df, f"{out_dir}/{name}")) for name, df in report_tables(_shared(run)).items()]
    return _counts(run.spark, rows, "rows_written")


@drops_intermediates
def run_csv_exports(
    spark: SparkSession, folder: str, files: dict[str, str], out_dir: str, config: AnalyticsConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The whole job from CSV exports: build the five report tables and write them as header-led CSV.

    ``files`` maps each table to the name of its file in ``folder``. A required file that is missing, or
    lacks declared columns, stops the job before it writes. Returns (stage, table_name, row_count) for
    rows ``read`` per file, ``dropped`` by order cleaning and ``written`` per report table.
    """
    paths = {name: f"{folder.rstrip('/')}/{file}" for name, file in files.items()}
    tables = read_raw_tables(spark, folder, "csv", paths)
    check_inputs(tables)
    # Parsed once: each report reads the columns that it needs from the stored copy.
    stored = {name: materialize(df) for name, df in tables.present().items()}
    rows = [("read", name, df.count()) for name, df in stored.items()]
    rows.append(("dropped", "shop_orders", order_ops.cleaning_counts(stored["shop_orders"]).first()["rows_dropped"]))
    written = export_tables(OrderAnalytics(spark, RawTables(stored), config), out_dir)
    rows += [("written", r.table_name, r.rows_written) for r in written.collect()]
    return spark.createDataFrame(rows, "stage string, table_name string, row_count long")


def partitioned_fact_export(run: OrderAnalytics, out_dir: str, months: list[str] | None = None) -> DataFrame:
    """Write order facts partitioned by purchase month, replacing an earlier export.

    With ``months`` given, only those months are rewritten (dynamic partition
    overwrite) and the others stay; the result lists the fact rows per month as stored.
    """
    path = f"{out_dir}/fact_orders_by_month"
    fact = run.fact
    if months is not None:
        fact = fact.where(F.col("order_year_month").isin(*months))
    fact = fact.hint("rebalance", "order_year_month")  # few files per month, however many tasks
    write_table(fact, path, "parquet", partition_by=["order_year_month"], dynamic_partitions=months is not None)
    if not has_partitions(run.spark, path):
        return run.spark.createDataFrame([], "order_year_month string, rows_written long")
    stored = run.spark.read.parquet(path)
    if months is not None:
        stored = stored.where(F.col("order_year_month").isin(*months))
    # Counted now, since the next export replaces the files.
    counts = stored.groupBy(F.col("order_year_month").cast("string")).count().collect()
    return run.spark.createDataFrame(counts, "order_year_month string, rows_written long")


@drops_intermediates
def refresh_dashboard_tables(run: OrderAnalytics, out_dir: str) -> DataFrame:
    """Rebuild and write the ten dashboard tables; returns their row counts."""
    rows = [(name, write_table(df, f"{out_dir}/{name}")) for name, df in dashboard_tables(run).items()]
    return _counts(run.spark, rows)


def dedupe_raw_tables(tables: RawTables, out_dir: str) -> DataFrame:
    """Write each raw table without exact repeated rows; report rows read, kept and removed."""
    out = []
    for name, df in tables.present().items():
        kept = write_table(df.distinct(), f"{out_dir}/{name}")
        n = df.count()
        out.append((name, n, kept, n - kept))
    schema = "table_name string, n_rows long, n_distinct_rows long, n_removed long"
    return tables.shop_orders.sparkSession.createDataFrame(out, schema)


def write_quarantine(q: quality_ops.Quarantine, out_dir: str, name: str) -> DataFrame:
    """Write quarantined rows, the clean table and counts per rule; return the quarantine as stored."""
    spark = q.clean.sparkSession
    write_table(q.quarantined, f"{out_dir}/{name}/quarantine")
    write_table(q.clean, f"{out_dir}/{name}/clean")
    write_table(q.reason_counts, f"{out_dir}/{name}/reason_counts")
    return spark.read.parquet(f"{out_dir}/{name}/quarantine")
