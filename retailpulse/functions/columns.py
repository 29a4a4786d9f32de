"""Column-level helpers: parsing raw text, rounding, day and month arithmetic.

All helpers return JVM-side ``Column`` expressions, so they stay inside
whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
# Money as written may have more decimals; totals are rounded to cents, single values are not.
# It has as many digits before the dot as MONEY: a longer amount can't be stated and counts as unreadable.
MONEY_AS_WRITTEN = "decimal(26,10)"

# A time text counts only in exactly this layout (the layout of the exports).
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
# Plain decimal number: optional minus, digits, optional dot and digits.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A zip prefix after padding must be exactly five digits to be well formed.
ZIP_PATTERN = r"^[0-9]{5}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: Column | str) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP_NTZ; anything else is null.

    The layout is checked first; the cast then rejects impossible calendar
    values (month 13, day 45). Year 0000 names no calendar year and is
    rejected too. Each value is read on its own.
    """
    c = _col(c)
    counts = c.rlike(TIMESTAMP_PATTERN) & (F.substring(c, 1, 4) != F.lit("0000"))
    return F.when(counts, c.try_cast("timestamp_ntz"))


def is_readable_timestamp(c: Column | str) -> Column:
    """True when a non-null time text parses under :func:`parse_timestamp`."""
    return parse_timestamp(c).isNotNull()


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock datetime, independent of any time zone.

    Built from text: a Python datetime literal would pass through an instant in
    the session time zone before the cast.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def parse_money(c: Column | str) -> Column:
    """Plain decimal text to its value; null, unreadable text and amounts of over 16 digits before the dot are null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(MONEY_AS_WRITTEN))


def money_or_zero(c: Column | str) -> Column:
    """Money text as its value, with unreadable or missing text counted as 0.

    Bring sums to ``MONEY`` with :func:`as_money`.
    """
    return F.coalesce(parse_money(c), F.lit(0).cast(MONEY_AS_WRITTEN))


def as_money(total: Column) -> Column:
    """A total in ``MONEY``. One too large for it stands as the largest amount that it holds, and stops no job."""
    largest = F.lit("9999999999999999.99").cast(MONEY)
    return F.coalesce(total.try_cast(MONEY), F.when(total > 0, largest).when(total < 0, -largest))


def is_negative_amount(c: Column | str) -> Column:
    """Whether text is a plain decimal number below 0, however small or long; false for null."""
    return is_plain_decimal(c) & _col(c).rlike("^-.*[1-9]")


def is_positive_amount(c: Column | str) -> Column:
    """Whether text is a plain decimal number above 0, however small or long; false for null."""
    return is_plain_decimal(c) & _col(c).rlike("^[^-]*[1-9]")


def is_plain_decimal(c: Column | str) -> Column:
    """Whether text is a plain decimal number of any length; false for null."""
    return F.coalesce(_col(c).rlike(DECIMAL_PATTERN), F.lit(False))


def pad_zip(c: Column | str, width: int = 5) -> Column:
    """Left-pad a zip prefix with zeros to ``width``; longer text stays as written."""
    c = _col(c)
    return F.when(F.length(c) >= width, c).otherwise(F.lpad(c, width, "0"))


def round_half_even(c: Column | str, places: int) -> Column:
    """Round a double half to even by scaling, as NumPy does: rint(x * 10^d) / 10^d."""
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def whole_days(later: Column | str, earlier: Column | str) -> Column:
    """Complete 24-hour periods from ``earlier`` to ``later`` (TIMESTAMP_NTZ inputs).

    Subtracting the timestamps gives a day-time interval whose DAY field counts
    whole days independently of the session time zone.
    """
    return F.extract(F.lit("DAY"), _col(later) - _col(earlier)).cast("int")


def month_number(ts: Column | str) -> Column:
    """Months since year 0 (``year * 12 + month - 1``) for calendar-month arithmetic."""
    ts = _col(ts)
    return F.year(ts) * 12 + F.month(ts) - 1


def month_label(ts: Column | str) -> Column:
    """``yyyy-MM`` label of a timestamp's calendar month."""
    ts = _col(ts)
    return F.format_string("%04d-%02d", F.year(ts), F.month(ts))


def month_label_from_number(n: Column | str) -> Column:
    n = _col(n)
    return F.format_string("%04d-%02d", F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"))


def month_number_from_label(label: Column | str) -> Column:
    label = _col(label)
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 6, 2).cast("int") - 1


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double, null when den is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
