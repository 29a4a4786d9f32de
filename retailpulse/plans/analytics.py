"""One analytics run over a set of raw tables: the shared intermediate results.

``OrderAnalytics`` builds each intermediate result once per run and hands the
same DataFrame to every report that needs it. Only the customer metrics are
materialised (checkpointed): the exact score cuts read them several times.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, AnalyticsConfig
from ..operators import cohorts as cohort_ops
from ..operators import customers as customer_ops
from ..operators import orders as order_ops
from ..sources.readers import RawTables, read_raw_tables
from .storage import materialize


class OrderAnalytics:
    """Lazily built facts, customers and cohorts for one set of raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        tables: RawTables,
        config: AnalyticsConfig = DEFAULT_CONFIG,
        snapshot: dt.datetime | None = None,
        share_fact: bool = False,
        points: bool = True,
    ) -> None:
        self.spark = spark
        # Reports without coordinates leave the zip points out and never read them.
        self.points = points
        # Store the fact table once when a report reads it more than once.
        self.share_fact = share_fact
        self.tables = tables
        self.config = config
        self.snapshot = snapshot

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        root: str,
        config: AnalyticsConfig = DEFAULT_CONFIG,
        fmt: str = "parquet",
        share_fact: bool = False,
        points: bool = True,
        paths: dict[str, str] | None = None,
    ) -> "OrderAnalytics":
        """A run over the tables in ``root``; ``paths`` names single tables kept elsewhere."""
        return cls(spark, read_raw_tables(spark, root, fmt, paths), config, share_fact=share_fact, points=points)

    @cached_property
    def clean_orders(self) -> DataFrame:
        return order_ops.clean_orders(self.tables.shop_orders)

    @cached_property
    def zip_centroids(self) -> DataFrame:
        return order_ops.zip_centroids(self.tables.geolocation, self.config)

    @cached_property
    def revenue_components(self) -> DataFrame:
        return order_ops.revenue_components(self.tables.order_items, self.tables.order_payments)

    @cached_property
    def order_revenue(self) -> DataFrame:
        return order_ops.order_revenue(self.tables.order_items, self.tables.order_payments)

    @cached_property
    def fact(self) -> DataFrame:
        fact = order_ops.build_fact_orders(
            self.clean_orders,
            self.tables.shop_customers,
            self.order_revenue,
            self.zip_centroids if self.points else None,
            self.config,
        )
        return materialize(fact) if self.share_fact else fact

    @cached_property
    def person_aggregates(self) -> DataFrame:
        """Per-person aggregates (plus the no-person group), materialised once."""
        return materialize(customer_ops.person_aggregates(self.fact, self.snapshot))

    @cached_property
    def _person_stats(self):
        """Persons with a valid sale and the latest valid purchase, in one pass over the aggregate."""
        return self.person_aggregates.agg(
            F.count("customer_unique_id").alias("n"), F.max("last_purchase_date").alias("latest")
        ).first()

    @property
    def latest_purchase(self) -> dt.datetime | None:
        """Time of the latest valid purchase, also of orders without a person."""
        return self._person_stats["latest"]

    @cached_property
    def metrics(self) -> DataFrame:
        """Customer metrics over the stored aggregates."""
        snapshot = self.snapshot if self.snapshot is not None else self._person_stats["latest"]
        return customer_ops.metrics_from_aggregates(self.person_aggregates, snapshot)

    @cached_property
    def n_persons(self) -> int:
        return int(self._person_stats["n"])

    @cached_property
    def customer_values(self) -> DataFrame:
        """Metrics, churn flag and lifetime values, for reports that need no scores."""
        return customer_ops.customer_clv(customer_ops.churn_flags(self.metrics, self.config), self.config)

    @cached_property
    def customers(self) -> DataFrame:
        """The customer table (metrics, scores, segment, churn, CLV)."""
        return customer_ops.dim_customers_rfm(self.metrics, self.config, self.n_persons)

    @cached_property
    def person_months(self) -> DataFrame:
        return cohort_ops.person_months(self.fact)

    @cached_property
    def cohorts(self) -> DataFrame:
        return cohort_ops.cohort_retention(self.fact)

    def with_fact(self, fact: DataFrame) -> "OrderAnalytics":
        """The same run continuing from a stored copy of its fact table (e.g. the one just written)."""
        other = OrderAnalytics(self.spark, self.tables, self.config, self.snapshot)
        other.__dict__["fact"] = fact
        return other

    def at_snapshot(self, snapshot: dt.datetime) -> "OrderAnalytics":
        """The same tables seen from an earlier snapshot: later orders are ignored."""
        other = OrderAnalytics(self.spark, self.tables, self.config, snapshot)
        other.__dict__["fact"] = self.fact
        return other
