"""Release written report tables to the dashboard, if they agree with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import round_half_even
from ..operators.sales import person_kpis, sales_kpis
from .jobs import REPORT_TABLES
from .storage import path_exists

RELEASE_SCHEMA = "number long, folder string"


def audit_report_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """Headline figures against the same figures from the other report tables.

    ``tables`` holds the five tables of one run, as written. Returns (check_name, expected, found, passed); figures that
    are both missing agree.
    """
    fact, customers, cohorts, regions, kpis = (tables[name] for name in REPORT_TABLES)
    sales = sales_kpis(fact).select("total_sales", "total_orders")
    persons = person_kpis(customers).select("churn_rate", "avg_clv_historical", "avg_clv_projected", F.col("n").alias("customers"))
    members = cohorts.where("cohort_index = 0").agg(F.coalesce(F.sum("n_customers"), F.lit(0)).alias("cohort_customers"))
    by_region = regions.agg(round_half_even(F.sum("total_sales"), 2).alias("region_sales"))
    against = {"region_sales": "total_sales", "cohort_customers": "unique_customers", "customers": "unique_customers"}
    found = None
    for figures in (sales, persons, members, by_region):  # one row each
        values = [F.struct(F.lit(c).alias("check_name"), F.lit(against.get(c, c)).alias("metric"), F.col(c).cast("double").alias("found")) for c in figures.columns]
        rows = figures.select(F.inline(F.array(*values)))
        found = rows if found is None else found.unionByName(rows)
    return found.join(kpis.select("metric", F.col("value").alias("expected")), "metric", "left").select(
        "check_name", "expected", "found", F.col("expected").eqNullSafe(F.col("found")).alias("passed")
    )


def release_report_tables(spark: SparkSession, delivery: str, release_dir: str, fmt: str = "parquet") -> DataFrame:
    """Audit the five report tables under ``delivery`` and release them if every check passes.

    Released tables stay where they were written, so each delivery needs a folder of its own. A release adds a record under
    ``release_dir``, and readers follow the last one; a delivery that fails changes nothing there. Returns the checks,
    with ``released`` for all of them.
    """
    tables = {name: spark.read.format(fmt).load(f"{delivery}/{name}") for name in REPORT_TABLES}
    checks = [tuple(r) for r in audit_report_tables(tables).collect()]  # eight rows
    released = all(passed for *_, passed in checks)
    if released:
        number = (_last_release(spark, release_dir) or {"number": 0})["number"] + 1
        spark.createDataFrame([(number, delivery)], RELEASE_SCHEMA).coalesce(1).write.json(f"{release_dir}/_releases/{number}")
    schema = "check_name string, expected double, found double, passed boolean, released boolean"
    return spark.createDataFrame([(*check, released) for check in checks], schema)


def _last_release(spark: SparkSession, release_dir: str) -> dict | None:
    if not path_exists(spark, f"{release_dir}/_releases"):
        return None
    last = spark.read.schema(RELEASE_SCHEMA).json(f"{release_dir}/_releases/*").orderBy(F.desc("number")).first()
    return last.asDict() if last else None


def read_released(spark: SparkSession, release_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A report table of the last delivery that passed its checks."""
    last = _last_release(spark, release_dir)
    if not last:
        raise FileNotFoundError(f"nothing was released under {release_dir}")
    return spark.read.format(fmt).load(f"{last['folder']}/{name}")
