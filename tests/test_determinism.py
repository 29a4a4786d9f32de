"""Reports do not depend on the number of shuffle partitions or the session time zone."""

from __future__ import annotations

from collections import Counter

from conftest import data_dir

from retailpulse.plans import queries as reports

NAMES = ("dim_customers_rfm", "cohort_retention", "geo_sales", "repeat_purchase_intervals", "kpi_summary")


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_same_results_across_partitions_and_time_zones(spark):
    folder = data_dir("odd")
    base = {n: _rows(getattr(reports, n)(spark, folder)) for n in NAMES}
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        for n in NAMES:
            assert _rows(getattr(reports, n)(spark, folder)) == base[n], n
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for n in NAMES:
            assert _rows(getattr(reports, n)(spark, folder)) == base[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.session.timeZone", before[1])
