"""Parameters of the order analytics jobs.

Every job takes an :class:`AnalyticsConfig`; the defaults reproduce the standard
report definitions (180-day churn window, five revenue-generating statuses,
quintile RFM scores and a two-year CLV horizon).
"""

from __future__ import annotations

from dataclasses import dataclass

# Order statuses that count as completed, revenue-generating sales (case-sensitive).
VALID_ORDER_STATUSES = ("delivered", "shipped", "invoiced", "processing", "approved")

# Every status the order export may carry, valid or not.
KNOWN_ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)

# Payment types accepted as real payments.
KNOWN_PAYMENT_TYPES = ("credit_card", "boleto", "debit_card", "voucher")

# Label used when an order has no known city or region.
UNKNOWN_PLACE = "unknown"


@dataclass(frozen=True)
class AnalyticsConfig:
    """Tunable parameters shared by all jobs."""

    churn_window_days: int = 180
    valid_statuses: tuple[str, ...] = VALID_ORDER_STATUSES
    score_buckets: int = 5
    clv_horizon_years: float = 2.0
    min_observed_years: float = 1.0
    days_per_year: float = 365.25
    zip_width: int = 5
    unknown_place: str = UNKNOWN_PLACE
    # Upper bound on rows handled by one task when an exact rank cut is located.
    rank_selection_rows: int = 200_000


DEFAULT_CONFIG = AnalyticsConfig()
