"""The whole job from CSV exports, on files made up for the tests."""

from __future__ import annotations

import os

import pytest
from conftest import data_dir

from retailpulse.operators import orders
from retailpulse.plans import jobs
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.sources.readers import MissingInputError, read_raw_tables
from retailpulse.sources.writers import write_csv_folder

FILES = {"shop_orders": "o.csv", "shop_customers": "c 1.csv", "order_items": "i.txt", "order_payments": "p.csv", "geolocation": "g.csv"}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_text_arrives_unchanged(spark, scratch, line_end):
    cities = ['"a ""quoted"" town"', '" spaces "', '"a,b"', '"two\nlines"', '""', "", "back\\slash", "São Paulo", " plain "]
    rows = ["customer_state,customer_city,ignored,customer_id", *[f"SP,{city},x,{i}" for i, city in enumerate(cities)]]
    with open(f"{scratch}/accounts.csv", "w", encoding="utf-8", newline="") as file:
        file.write(line_end.join(rows) + line_end)
    tables = read_raw_tables(spark, scratch, "csv", {"shop_customers": f"{scratch}/accounts.csv"}, tables=("shop_customers",))
    found = {r.customer_id: r.customer_city for r in tables.shop_customers.collect()}
    expected = ['a "quoted" town', " spaces ", "a,b", "two\nlines", "", None, "back\\slash", "São Paulo", " plain "]
    assert found == {str(i): city for i, city in enumerate(expected)}
    assert tables.missing_columns["shop_customers"] == ["customer_unique_id", "customer_zip_code_prefix"]


def test_reports_equal_those_of_the_tables(spark, scratch):
    tables = read_raw_tables(spark, data_dir("odd"))
    for name, file in FILES.items():
        df = tables.present()[name]
        write_csv_folder(df.select(*reversed(df.columns)), f"{scratch}/in/{file}")
    for _ in range(2):  # a second run replaces what the first wrote
        found = {(r.stage, r.table_name): r.row_count for r in jobs.run_csv_exports(spark, f"{scratch}/in", FILES, f"{scratch}/out").collect()}
    assert {name: n for (stage, name), n in found.items() if stage == "read"} == {name: tables.present()[name].count() for name in FILES}
    assert found["dropped", "shop_orders"] == tables.shop_orders.count() - orders.clean_orders(tables.shop_orders).count()
    run = OrderAnalytics(spark, tables)
    assert {name: n for (stage, name), n in found.items() if stage == "written"} == {
        name: df.count() for name, df in jobs.report_tables(run).items()
    }
    lines = lambda path: sorted(r.value for r in spark.read.text(path).collect())
    jobs.export_tables(run, f"{scratch}/direct")
    for name in jobs.REPORT_TABLES:
        assert lines(f"{scratch}/out/{name}") == lines(f"{scratch}/direct/{name}")


def test_a_missing_file_stops_the_job_before_it_writes(spark, scratch):
    for name, file in FILES.items():
        if name != "order_payments":
            open(f"{scratch}/{file}", "w").close()
    with pytest.raises(MissingInputError, match="order_payments.*p.csv"):
        jobs.run_csv_exports(spark, scratch, FILES, f"{scratch}/out")
    assert not os.path.exists(f"{scratch}/out")
