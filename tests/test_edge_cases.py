"""Hand-worked cases: twelve orders whose every report value is computed by hand.

The rows are made up for the test; each one exercises one rule (split
payments, zero payments falling back to lines, padding of zips, the churn
boundary, a purchase across a year end, ties split by id, one person in two
regions).
"""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from retailpulse.operators import sales as sales_ops
from retailpulse.plans.analytics import OrderAnalytics
from retailpulse.sources.readers import RawTables, bind_schema

ORDERS = """order_id,customer_id,order_status,order_purchase_timestamp
o01,c1,delivered,2016-08-31 10:00:00
o02,c2,shipped,2018-08-01 10:00:00
o03,c3,delivered,2018-03-03 13:00:00
o04,c4,invoiced,2018-03-03 12:00:00
o05,c5,processing,2017-12-31 23:00:00
o06,c5,approved,2018-01-01 01:00:00
o07,c6,delivered,2018-08-15 09:00:00
o08,c7,delivered,2018-08-15 09:00:00
o09,c8,delivered,2018-08-20 09:00:00
o10,c9,canceled,2018-09-30 09:00:00
o11,cX,delivered,2018-08-31 12:00:00
o12,c3,delivered,not-a-date
"""
CUSTOMERS = """customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state
c1,u1,1037,alpha,SP
c2,u1,20040,beta,RJ
c3,u2,01037,alpha,SP
c4,u3,99999,,
c5,u4,20040,beta,RJ
c6,u5,1037,alpha,SP
c7,u6,30100,gamma,MG
c8,u7,30100,gamma,MG
c9,u8,1037,alpha,SP
"""
ITEMS = """order_id,order_item_id,price,freight_value
o01,1,100.00,10.00
o01,2,50.00,abc
o02,1,40.00,5.00
o03,1,20.00,2.50
o04,1,30.00,0.00
o05,1,10.00,0.00
o06,1,10.25,abc
o09,1,70.00,7.00
o10,1,500.00,0.00
o11,1,15.00,0.00
o99,1,1.00,1.00
"""
PAYMENTS = """order_id,payment_value
o01,100.00
o01,55.00
o02,45.00
o04,30.00
o08,77.00
o09,0.00
o10,500.00
"""
GEO = """geolocation_zip_code_prefix,geolocation_lat,geolocation_lng
1037,-23.0,-46.0
1037,-24.0,-47.0
01037,-23.25,-46.25
1037,-30.0,-50.0
20040,-22.0,-43.0
30100,-19.5,-44.0
"""


def _frame(spark, text, name, casts=()):
    rows = list(csv.DictReader(io.StringIO(text)))
    cols = list(rows[0].keys())
    data = [tuple((r[c] if r[c] != "" else None) for c in cols) for r in rows]
    df = spark.createDataFrame(data, ", ".join(f"{c} string" for c in cols))
    for c, t in casts:
        df = df.withColumn(c, df[c].cast(t))
    return bind_schema(df, name)[0]


@pytest.fixture(scope="module")
def run(spark):
    tables = RawTables(
        shop_orders=_frame(spark, ORDERS, "shop_orders"),
        shop_customers=_frame(spark, CUSTOMERS, "shop_customers"),
        order_items=_frame(spark, ITEMS, "order_items", [("order_item_id", "int")]),
        order_payments=_frame(spark, PAYMENTS, "order_payments"),
        geolocation=_frame(
            spark, GEO, "geolocation", [("geolocation_lat", "double"), ("geolocation_lng", "double")]
        ),
    )
    return OrderAnalytics(spark, tables)


def test_order_revenue_rules(run):
    rev = {r.order_id: (float(r.order_revenue), r.n_items) for r in run.order_revenue.collect()}
    assert rev["o01"] == (155.0, 2)
    assert rev["o03"] == (22.5, 1)
    assert rev["o06"] == (10.25, 1)
    assert rev["o09"] == (77.0, 1)
    assert rev["o08"] == (77.0, 0)
    assert "o07" not in rev
    assert rev["o99"] == (2.0, 1)


def test_fact_rows(run):
    fact = {r.order_id: r for r in run.fact.collect()}
    assert len(fact) == 11 and "o12" not in fact and "o99" not in fact
    assert float(fact["o07"].order_revenue) == 0.0 and fact["o07"].n_items == 0
    assert fact["o10"].is_valid_sale is False
    assert fact["o11"].customer_state == "unknown" and fact["o11"].customer_unique_id is None
    assert (fact["o03"].lat, fact["o03"].lng) == (-23.625, -46.625)


EXPECTED_CUSTOMERS = {
    # id: (state, frequency, monetary, recency, tenure, aov, RFM, segment, churned, projected)
    "u1": ("SP", 2, 200.00, 30, 700, 100.00, "355", "Loyal Customers", False, 208.71),
    "u2": ("SP", 1, 22.50, 180, 0, 22.50, "212", "Lost / Hibernating", False, 45.00),
    "u3": ("unknown", 1, 30.00, 181, 0, 30.00, "113", "Needs Attention", True, 0.00),
    "u4": ("RJ", 2, 20.25, 242, 0, 10.12, "151", "At Risk", True, 0.00),
    "u5": ("SP", 1, 0.00, 16, 0, 0.00, "521", "New / Promising", False, 0.00),
    "u6": ("MG", 1, 77.00, 16, 0, 77.00, "434", "Loyal Customers", False, 154.00),
    "u7": ("MG", 1, 77.00, 11, 0, 77.00, "545", "Champions", False, 154.00),
}


def test_customer_table(run):
    got = {r.customer_unique_id: r for r in run.customers.collect()}
    assert set(got) == set(EXPECTED_CUSTOMERS)
    for uid, (state, freq, mon, rec, ten, aov, code, seg, churned, proj) in EXPECTED_CUSTOMERS.items():
        r = got[uid]
        assert (r.customer_state, r.frequency, float(r.monetary)) == (state, freq, mon), uid
        assert (r.recency_days, r.tenure_days, r.avg_order_value) == (rec, ten, aov), uid
        assert (r.RFM_score, r.RFM_segment, r.is_churned) == (code, seg, churned), uid
        assert (r.CLV_historical, r.CLV_projected) == (mon, proj), uid


def test_regions(run):
    geo = {r.customer_state: r for r in sales_ops.geo_sales(run.fact, run.customers).collect()}
    expected = {
        "SP": (177.50, 3, 3, -23.625, -46.625, 59.17, 0.0),
        "MG": (154.00, 2, 2, -19.5, -44.0, 77.00, 0.0),
        "RJ": (65.25, 3, 2, -22.0, -43.0, 21.75, 1.0),
        "unknown": (45.00, 2, 1, None, None, 22.50, 1.0),
    }
    assert set(geo) == set(expected)
    for state, want in expected.items():
        r = geo[state]
        got = (float(r.total_sales), r.total_orders, r.unique_customers, r.avg_lat, r.avg_lng,
               r.avg_order_value, r.churn_rate)
        assert got == want, state


def test_cohorts(run):
    cells = {(r.cohort_month, r.cohort_index): (r.n_customers, r.retention_rate) for r in run.cohorts.collect()}
    assert cells == {
        ("2016-08", 0): (1, 1.0),
        ("2016-08", 24): (1, 1.0),
        ("2017-12", 0): (1, 1.0),
        ("2017-12", 1): (1, 1.0),
        ("2018-03", 0): (2, 1.0),
        ("2018-08", 0): (3, 1.0),
    }


def test_kpis(run):
    rows = sales_ops.kpi_summary(run.fact, run.customers, run.config).collect()
    assert [r.metric for r in rows] == [
        "total_sales", "total_orders", "unique_customers", "average_order_value",
        "churn_rate", "avg_clv_historical", "avg_clv_projected", "churn_window_days",
    ]
    assert [r.value for r in rows] == [441.75, 10.0, 7.0, 44.18, 0.2857, 60.96, 80.24, 180.0]


def test_earlier_snapshot_drops_later_orders(run):
    back = run.at_snapshot(dt.datetime(2018, 3, 3, 12, 30)).customers.collect()
    ids = {r.customer_unique_id for r in back}
    assert ids == {"u1", "u3", "u4"}
    u3 = next(r for r in back if r.customer_unique_id == "u3")
    assert u3.recency_days == 0
