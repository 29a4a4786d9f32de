"""Strict time and money parsing agree with a plain-Python statement of the rules.

Inputs are made up for the test: valid texts, near misses (impossible dates,
other layouts, decimal commas, currency signs) and arbitrary junk.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailpulse.functions.columns import pad_zip, parse_money, parse_timestamp

TIME = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", re.ASCII)
MONEY = re.compile(r"^-?\d+(\.\d+)?$", re.ASCII)


def want_time(s):
    if s is None or not TIME.match(s):
        return None
    try:
        t = dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    return t if t.year >= 1 else None


def want_money(s):
    if s is None or not MONEY.match(s):
        return None
    d = Decimal(s).quantize(Decimal("0.01"), rounding="ROUND_HALF_UP")
    return d if abs(d) < Decimal(10) ** 16 else None


times = st.one_of(
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")
    ),
    st.builds(
        lambda y, m, d, h, mi, s: f"{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
        st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
    ),
    st.sampled_from(
        ["", "not available", "0000-00-00 00:00:00", "0000-05-05 10:10:10", "31/12/2017 10:00", "2018-02-29 10:00:00", "2018-01-01"]
    ),
    st.text(max_size=20),
    st.none(),
)
monies = st.one_of(
    st.decimals(min_value=-10**6, max_value=10**6, places=2, allow_nan=False).map(str),
    st.builds(lambda a, b: f"{a}.{b}", st.integers(-999, 999), st.integers(0, 99)),
    st.sampled_from(["", "n/a", "12,90", "NaN", "R$ 49.90", "1.299,00", "NULL", "-3.5", "007", "1.", ".5", "+1"]),
    st.text(alphabet="0123456789.,-+ aeE", max_size=8),
    st.none(),
)


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(times, monies), min_size=1, max_size=40))
def test_parsers_follow_the_rules(spark, rows):
    df = spark.createDataFrame(rows, "t string, m string")
    got = df.select(parse_timestamp("t").alias("t"), parse_money("m").alias("m")).collect()
    for (t, m), r in zip(rows, got):
        assert r.t == want_time(t), t
        assert r.m == want_money(m), m


def test_zip_padding(spark):
    df = spark.createDataFrame([("1037",), ("01037",), ("0",), ("123456",), ("ABC12",), (None,)], "z string")
    assert [r.p for r in df.select(pad_zip("z").alias("p")).collect()] == ["01037", "01037", "00000", "123456", "ABC12", None]
