"""Data-quality operators on the raw exports: profiles, link checks, de-duplication and quarantines.

Rules are evaluated once per *distinct* raw row (grouping by every column,
nulls equal), carrying the number of copies. So an exact row repeated a
million times is one grouped row, combined map-side, never a hot window
partition; flagged copies are re-expanded in bounded chunks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import KNOWN_ORDER_STATUSES, KNOWN_PAYMENT_TYPES, UNKNOWN_PLACE
from ..functions.columns import (
    ZIP_PATTERN,
    is_negative_amount,
    is_plain_decimal,
    is_positive_amount,
    is_readable_timestamp,
    pad_zip,
)
from ..plans.storage import materialize
from ..sources.schemas import MONEY_TEXT_COLUMNS, TIME_TEXT_COLUMNS

COPIES = "_copies"
REPLICATE_CHUNK = 8192


def group_copies(raw: DataFrame) -> DataFrame:
    """One row per distinct raw row with its number of copies."""
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias(COPIES))


def replicate(df: DataFrame, count_col: str, chunk: int = REPLICATE_CHUNK) -> DataFrame:
    """Emit each row ``count_col`` times, splitting large counts into chunks across tasks."""
    cols = [c for c in df.columns if c != count_col]
    chunked = df.where(F.col(count_col) > 0).select(
        *cols,
        F.col(count_col),
        F.explode(F.sequence(F.lit(0), ((F.col(count_col) - 1) / chunk).cast("long"))).alias("_chunk"),
    )
    spread = chunked.repartition(*cols, "_chunk")
    size = F.least(F.lit(chunk).cast("long"), F.col(count_col) - F.col("_chunk") * chunk)
    return spread.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), size)).alias("_i")).drop("_i")


def _flag_unknown(df: DataFrame, key: str, parent: DataFrame, parent_key: str, flag: str) -> DataFrame:
    """Add ``flag`` = the row's key has no partner among ``parent``'s keys (exact text)."""
    keys = parent.select(F.col(parent_key).alias(key)).where(F.col(key).isNotNull()).distinct()
    keys = keys.withColumn("_hit", F.lit(True))
    return df.join(keys, key, "left").withColumn(flag, F.col("_hit").isNull()).drop("_hit")


@dataclass
class Quarantine:
    """Rows breaking rules (one row per row and rule), the passing rows, and counts per rule."""

    quarantined: DataFrame
    clean: DataFrame
    reason_counts: DataFrame


def quarantine(grouped: DataFrame, rules: dict[str, Column], out_cols: list[str], raw_cols: list[str]) -> Quarantine:
    """Split grouped raw rows by rule.

    ``grouped`` has the raw columns plus :data:`COPIES` and any helper columns
    the ``rules`` read. Every copy of a row breaking a row rule is reported; for
    exact repeats, every copy beyond the first is reported as ``repeated_row``.
    The clean table keeps one copy of each row that breaks no row rule.
    """
    names = list(rules)
    reasons = F.array(*[F.when(rules[r], F.lit(r)) for r in names])
    # Stored, since each of the three results reads it.
    flagged = materialize(grouped.select(*raw_cols, COPIES, F.array_compact(reasons).alias("_reasons")))
    per_rule = flagged.select(*out_cols, F.explode("_reasons").alias("reason"), F.col(COPIES).alias("_n"))
    repeats = flagged.where(F.col(COPIES) > 1).select(
        *out_cols, F.lit("repeated_row").alias("reason"), (F.col(COPIES) - 1).alias("_n")
    )
    marks = per_rule.unionByName(repeats)
    counts = marks.groupBy("reason").agg(F.sum("_n").cast("bigint").alias("n_rows"))
    quarantined = replicate(marks, "_n")
    clean = flagged.where(F.size("_reasons") == 0).select(*raw_cols)
    return Quarantine(quarantined.select(*out_cols, "reason"), clean, counts)


def validate_orders(orders: DataFrame, customers: DataFrame) -> Quarantine:
    g = _flag_unknown(group_copies(orders), "customer_id", customers, "customer_id", "_unknown_customer")
    rules = {
        "bad_purchase_time": ~is_readable_timestamp("order_purchase_timestamp"),
        "unknown_status": ~F.coalesce(F.col("order_status").isin(*KNOWN_ORDER_STATUSES), F.lit(False)),
        "unknown_customer": F.col("_unknown_customer"),
    }
    out = ["order_id", "customer_id", "order_status", "order_purchase_timestamp"]
    return quarantine(g, rules, out, orders.columns)


def validate_customers(customers: DataFrame) -> Quarantine:
    g = group_copies(customers)
    variants = g.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_variants"))
    g = g.join(variants, "customer_id", "left")
    zip_ = F.col("customer_zip_code_prefix")
    rules = {
        "missing_zip": zip_.isNull(),
        "malformed_zip": zip_.isNotNull() & ~F.coalesce(pad_zip(zip_).rlike(ZIP_PATTERN), F.lit(False)),
        "missing_city": F.col("customer_city").isNull()
        | (F.regexp_replace(F.col("customer_city"), r"(?U)\s", "") == ""),
        "missing_state": F.col("customer_state").isNull(),
        "conflicting_account": F.col("_variants") > 1,
    }
    out = ["customer_id", "customer_unique_id", "customer_zip_code_prefix"]
    return quarantine(g, rules, out, customers.columns)


def validate_order_lines(items: DataFrame, orders: DataFrame) -> Quarantine:
    g = _flag_unknown(group_copies(items), "order_id", orders, "order_id", "_unknown_order")
    rules = {
        "bad_price": ~is_plain_decimal("price"),
        "bad_freight": ~is_plain_decimal("freight_value"),
        "negative_amount": is_negative_amount("price") | is_negative_amount("freight_value"),
        "unknown_order": F.col("_unknown_order"),
    }
    out = ["order_id", "order_item_id", "price", "freight_value"]
    return quarantine(g, rules, out, items.columns)


def validate_payments(payments: DataFrame, orders: DataFrame) -> Quarantine:
    g = _flag_unknown(group_copies(payments), "order_id", orders, "order_id", "_unknown_order")
    rules = {
        "bad_value": ~is_plain_decimal("payment_value"),
        "non_positive_value": is_plain_decimal("payment_value") & ~is_positive_amount("payment_value"),
        "unknown_type": ~F.coalesce(F.col("payment_type").isin(*KNOWN_PAYMENT_TYPES), F.lit(False)),
        "unknown_order": F.col("_unknown_order"),
    }
    out = ["order_id", "payment_sequential", "payment_type", "payment_value"]
    return quarantine(g, rules, out, payments.columns)


# -- profiles and links -------------------------------------------------------------------------


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): rows, nulls, exact distinct values and unreadable time or money texts.

    Each table is unpivoted to (column, value-as-text) once; a first aggregation
    collapses repeated values map-side, a second one sums per column, and the
    readability test runs on distinct values only.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        checks = {c: "time" for c in TIME_TEXT_COLUMNS.get(name, ())}
        checks.update({c: "money" for c in MONEY_TEXT_COLUMNS.get(name, ())})
        long = df.select(
            F.inline(
                F.array(
                    *[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v")) for c in cols]
                )
            )
        )
        values = long.groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("n"))
        # A row without weight for each column, so that an empty table has its rows too.
        none = df.sparkSession.range(0, 1, 1, 1).select(
            F.explode(F.array(*map(F.lit, cols))).alias("column_name"),
            F.lit(None).cast("string").alias("v"),
            F.lit(0).cast("bigint").alias("n"),
        )
        values = values.unionByName(none)
        unreadable = F.lit(None).cast("boolean")
        for c, kind in checks.items():
            test = ~is_readable_timestamp("v") if kind == "time" else ~is_plain_decimal("v")
            unreadable = F.when(F.col("column_name") == c, F.col("v").isNotNull() & test).otherwise(unreadable)
        prof = values.groupBy("column_name").agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.sum(F.when(F.col("v").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("n_nulls"),
            F.count("v").cast("bigint").alias("n_distinct"),
            F.sum(F.when(unreadable, F.col("n")).otherwise(0)).cast("bigint").alias("_unreadable"),
        )
        checked = F.col("column_name").isin(*checks) if checks else F.lit(False)
        parts.append(
            prof.select(
                F.lit(name).alias("table_name"),
                "column_name",
                "n_rows",
                "n_nulls",
                "n_distinct",
                F.when(checked, F.col("_unreadable")).alias("n_unreadable"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _link(name: str, child: DataFrame, key: Column, parent_keys: DataFrame) -> DataFrame:
    """Rows and distinct keys of ``child`` whose non-null ``key`` has no partner."""
    k = child.select(key.alias("k")).where(F.col("k").isNotNull())
    hits = parent_keys.select(F.col(parent_keys.columns[0]).alias("k")).distinct().withColumn("_hit", F.lit(True))
    j = k.join(hits, "k", "left")
    return j.agg(
        F.count(F.lit(1)).cast("bigint").alias("child_rows"),
        F.count_if(F.col("_hit").isNull()).cast("bigint").alias("unmatched_rows"),
        F.count_distinct(F.when(F.col("_hit").isNull(), F.col("k"))).cast("bigint").alias("unmatched_keys"),
    ).select(F.lit(name).alias("link"), "*")


def referential_integrity(tables, zips: DataFrame) -> DataFrame:
    """Unmatched rows and keys for each link between the raw tables."""
    t = tables
    links = [
        _link("orders_to_customers", t.shop_orders, F.col("customer_id"), t.shop_customers.select("customer_id")),
        _link("items_to_orders", t.order_items, F.col("order_id"), t.shop_orders.select("order_id")),
        _link("payments_to_orders", t.order_payments, F.col("order_id"), t.shop_orders.select("order_id")),
        _link("items_to_products", t.order_items, F.col("product_id"), t.or_empty("products").select("product_id")),
        _link(
            "customers_to_geolocation",
            t.shop_customers,
            pad_zip("customer_zip_code_prefix"),
            zips.select("zip"),
        ),
        _link(
            "products_to_translation",
            t.or_empty("products"),
            F.col("product_category_name"),
            t.or_empty("category_translation").select("product_category_name"),
        ),
    ]
    out = links[0]
    for p in links[1:]:
        out = out.unionByName(p)
    return out


def person_accounts(customers: DataFrame, orders_clean: DataFrame) -> DataFrame:
    """Per person: distinct accounts, distinct clean orders of those accounts, distinct regions."""
    people = customers.groupBy("customer_unique_id").agg(
        F.count_distinct("customer_id").cast("bigint").alias("n_accounts"),
        F.count_distinct("customer_state").cast("bigint").alias("n_states"),
    )
    accounts = customers.select("customer_unique_id", "customer_id").distinct()
    orders = orders_clean.select("customer_id", "order_id").distinct()
    per = (
        accounts.join(orders, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count_distinct("order_id").cast("bigint").alias("n_orders"))
    )
    return people.join(per, "customer_unique_id", "left").select(
        "customer_unique_id",
        "n_accounts",
        F.coalesce("n_orders", F.lit(0)).cast("bigint").alias("n_orders"),
        "n_states",
    )


def zip_coverage(customers: DataFrame, zips: DataFrame) -> DataFrame:
    """Per region: accounts, those whose padded zip has a known point, and the coverage share."""
    rows = customers.select(
        "customer_id",
        F.coalesce("customer_state", F.lit(UNKNOWN_PLACE)).alias("customer_state"),
        pad_zip("customer_zip_code_prefix").alias("zip"),
    )
    known = zips.select("zip").distinct().withColumn("_hit", F.lit(True))
    per_account = (
        rows.join(known, "zip", "left")
        .groupBy("customer_state", "customer_id")
        .agg(F.bool_or(F.col("_hit").isNotNull()).alias("mapped"))
    )
    return per_account.groupBy("customer_state").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_accounts"),
        F.count_if("mapped").cast("bigint").alias("mapped_accounts"),
        F.count_if(~F.col("mapped")).cast("bigint").alias("unmapped_accounts"),
        (F.count_if("mapped") / F.count(F.lit(1))).alias("coverage"),
    )
