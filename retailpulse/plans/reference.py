"""Plain-SQL statements of what each report returns, for checking the Spark jobs.

The SQL (DuckDB dialect, files in ``sql/`` beside this module) states each
report over whole tables registered under their raw names (``shop_orders``,
``shop_customers``, ...), using global windows and single-node constructs that
the distributed jobs deliberately avoid. Tests run both and compare.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SNAPSHOT_TEXT = "2018-01-01 00:00:00"
_SPLIT = "--- select"


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _persons(prefix: str, sales_filter: str, snapshot: str) -> str:
    return _read("base_persons").format(p=prefix, sales_filter=sales_filter, snapshot=snapshot)


def _chain() -> list[str]:
    return [
        _read("base_orders"),
        _persons("", "TRUE", "(SELECT max(order_purchase_timestamp) FROM sales)"),
        _persons(
            "snap_",
            f"order_purchase_timestamp <= TIMESTAMP '{SNAPSHOT_TEXT}'",
            f"TIMESTAMP '{SNAPSHOT_TEXT}'",
        ),
        _read("base_reports"),
    ]


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("-- "))


def reference_names() -> list[str]:
    """Reports that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("base_"))


def reference_sql(name: str) -> str:
    """One self-contained statement: the shared definitions, then the report's query."""
    return with_definitions(_read(name))


def with_definitions(body: str, **persons: tuple[str, str]) -> str:
    """A statement that may use the shared definitions.

    ``persons`` adds customer tables of other times: the prefix of their names with the filter on sales and the snapshot.
    """
    extra_persons = [_persons(prefix, *values) for prefix, values in persons.items()]
    parts = [_strip_comments(c).strip().rstrip(",") for c in (*_chain(), *extra_persons)]
    if _SPLIT in body:
        extra, body = body.split(_SPLIT, 1)
        parts.append(extra.strip().rstrip(","))
    return "WITH " + ",\n".join(parts) + "\n" + body.strip()
