"""Text fragments for the DuckDB cross-check queries kept beside each report.

DuckDB returns DOUBLE for decimal division, and its double rounding differs from a decimal
HALF_UP, so a rounded ratio is written there as exact integer arithmetic:
``sign(n) * ((2 |n| 10^k + d) div 2d)``, which rounds ``n / d`` half away from zero
(the signs are taken apart so that either side may be negative).
"""

from __future__ import annotations

AS_OF_SQL = "DATE '2025-10-01'"


def half_up(num: str, den: str, shift: int = 2, scale: int = 2, out: str = "DECIMAL(10,2)") -> str:
    """``num / den`` rounded half up to ``scale`` places, where ``num`` is an integer expression.

    ``shift`` is how many powers of ten ``num`` lacks relative to the result's last place (for an
    integer mean rounded to cents, 2; for cents already in ``num``, 0).
    """
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    dd = f"abs({d})" if shift >= 0 else f"(abs({d}) * {10 ** -shift})"
    up = 10 ** max(shift, 0)
    unit = "0." + "0" * (scale - 1) + "1" if scale > 0 else "1"
    q = f"sign({n}) * sign({d}) * ((2 * abs({n}) * {up} + {dd}) // (2 * {dd}))"
    return f"CAST(CASE WHEN {d} = 0 THEN NULL ELSE CAST({q} AS DECIMAL(38,0)) * {unit} END AS {out})"


def mean_int(col: str, out: str = "DECIMAL(10,2)") -> str:
    """Exact mean of an integer column rounded half up to 2 places (aggregate expression)."""
    return half_up(f"sum({col})", f"count({col})", 2, 2, out)


def mean_cents(col: str, out: str = "DECIMAL(20,2)") -> str:
    """Exact mean of a 2-decimal money column rounded half up to cents (aggregate expression)."""
    return half_up(f"CAST(sum({col}) * 100 AS HUGEINT)", f"count({col})", 0, 2, out)


def mean_price(col: str = "price", out: str = "DECIMAL(20,2)") -> str:
    """Exact mean of a DOUBLE price taken as DECIMAL(18,4), rounded half up to cents."""
    return half_up(f"CAST(sum(CAST({col} AS DECIMAL(18,4))) * 10000 AS HUGEINT)", f"count({col})", -2, 2, out)


def pct(num: str, den: str, out: str = "DECIMAL(10,2)") -> str:
    """``num * 100 / den`` rounded half up to 2 places; NULL when ``den`` is 0."""
    return half_up(f"({num}) * 100", den, 2, 2, out)


OVERDUE_SQL = f"(return_date > due_date OR (return_date IS NULL AND due_date < {AS_OF_SQL}))"


def json_ok(col: str) -> str:
    """DuckDB: ``col`` is a JSON object (a cut-off or non-object text is not)."""
    return f"coalesce(json_valid({col}) AND ltrim({col}) LIKE '{{%', false)"


def json_field(col: str, field: str, sql_type: str) -> str:
    """DuckDB: field ``field`` of the JSON object in ``col`` as ``sql_type``; NULL when unreadable."""
    return f"(CASE WHEN {json_ok(col)} THEN CAST(json_extract_string({col}, '$.{field}') AS {sql_type}) END)"


def feed_changes(table: str, op: str | None = None) -> str:
    """DuckDB: the captured table's changes, each seq once."""
    where = f"table_name = '{table}'" + (f" AND op = '{op}'" if op else "")
    return f"(SELECT DISTINCT ON (seq) * FROM row_changes WHERE {where} ORDER BY seq)"
