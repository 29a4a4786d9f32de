"""retailpulse: customer and sales analytics on shop order exports, built on Spark.

From orders, order lines, payments, accounts and zip points it builds a
reconciled order fact table, exact RFM scores and segments, churn flags,
historical and projected lifetime value, monthly cohort retention, regional
sales, headline KPIs and the report tables behind a dashboard.
"""

from .config import DEFAULT_CONFIG, AnalyticsConfig

__all__ = ["AnalyticsConfig", "DEFAULT_CONFIG"]
