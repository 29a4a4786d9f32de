"""Erase persons from the raw tables and from the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..sources.readers import RawTables
from ..sources.writers import write_table
from . import jobs
from .analytics import OrderAnalytics
from .storage import drops_intermediates, materialize, new_run_id

PERSON = "customer_unique_id"
VERSION = "all_tables"


def persons_rows(tables: RawTables, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accounts that belong to a requested person by any of their rows, and the orders of these accounts."""
    persons = requests.select(PERSON).distinct()
    accounts = materialize(tables.shop_customers.join(persons, PERSON, "left_semi").select("customer_id").distinct())
    orders = materialize(tables.shop_orders.join(accounts, "customer_id", "left_semi").select("order_id").distinct())
    return accounts, orders


@drops_intermediates
def erase_persons(
    tables: RawTables, requests: DataFrame, out_dir: str, config: AnalyticsConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Write the raw tables without the persons in ``requests``, and rebuild the five report tables from what is left.

    An account goes with all its rows, orders, order lines and payments; every other row stays as it is.
    All tables are written to a new folder under ``out_dir``, which is published as one version at the
    end: readers never see some tables with a person and others without, and after a stop the job is simply run again.
    Earlier versions still hold the persons, so delete them once nobody reads them.

    Returns rows read, removed and kept per raw table.
    """
    spark = requests.sparkSession
    accounts, orders = persons_rows(tables, requests)
    gone = {
        "shop_customers": ("customer_id", accounts),
        "shop_orders": ("customer_id", accounts),
        "order_items": ("order_id", orders),
        "order_payments": ("order_id", orders),
    }
    run_id = new_run_id()
    kept, rows = {"geolocation": tables.geolocation}, []
    for name, (key, removed) in gone.items():
        path = f"{_version_folder(out_dir, run_id)}/{name}"
        n_kept = write_table(getattr(tables, name).join(removed, key, "left_anti").select(*getattr(tables, name).columns), path)
        kept[name] = spark.read.parquet(path)
        n_read = getattr(tables, name).count()
        rows.append((name, n_read, n_read - n_kept, n_kept))
    jobs.run_order_analytics(OrderAnalytics(spark, RawTables(kept), config), _version_folder(out_dir, run_id))
    jobs.write_manifest(spark, out_dir, dict(table_name=VERSION, row_count=None, fingerprint=None, run_id=run_id))
    return spark.createDataFrame(rows, "table_name string, n_read long, n_removed long, n_kept long")


def _version_folder(out_dir: str, run_id: str) -> str:
    return f"{out_dir}/{VERSION}/{run_id}"


def read_erased(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """A raw or report table as the last complete erasure left it."""
    record = jobs.read_manifest(spark, out_dir, VERSION)
    if not record:
        raise FileNotFoundError(f"no complete erasure under {out_dir}")
    return spark.read.parquet(f"{_version_folder(out_dir, record['run_id'])}/{name}")
