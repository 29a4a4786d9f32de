"""RFM segment labels as one ordered CASE expression (first matching rule wins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def segment_label(r: Column | str = "R_score", f: Column | str = "F_score", m: Column | str = "M_score") -> Column:
    r = F.col(r) if isinstance(r, str) else r
    f = F.col(f) if isinstance(f, str) else f
    m = F.col(m) if isinstance(m, str) else m
    return (
        F.when((r >= 4) & (f >= 4) & (m >= 4), "Champions")
        .when((r >= 3) & (f >= 3) & (m >= 3), "Loyal Customers")
        .when((r >= 4) & (f <= 2), "New / Promising")
        .when((r <= 2) & (f >= 4) & (m >= 4), "At Risk (High Value)")
        .when((r <= 2) & (f >= 3), "At Risk")
        .when((r <= 2) & (f <= 2) & (m <= 2), "Lost / Hibernating")
        .otherwise("Needs Attention")
    )

