"""Column expressions shared by the reports, the circulation operators and the row rules.

Everything here returns a pyspark ``Column`` built from JVM-side functions, so the expressions stay
inside whole-stage code generation. Dates are always passed in (``as_of``); nothing reads the clock.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = "_dt.date | str | Column"


def date_lit(value) -> Column:
    """A DATE literal from a ``date``, an ISO string or an existing Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def full_name(first: str = "first_name", last: str = "last_name") -> Column:
    """First name, a blank, last name; NULL when either part is NULL (SQL ``||`` semantics)."""
    return F.concat(F.col(first), F.lit(" "), F.col(last))


def is_open(return_date: str = "return_date") -> Column:
    """An open (active) loan has no return date."""
    return F.col(return_date).isNull()


def is_overdue(as_of, due: str = "due_date", returned: str = "return_date") -> Column:
    """Returned after its due date, or still open with the due date before ``as_of``."""
    r, d = F.col(returned), F.col(due)
    return (r > d) | (r.isNull() & (d < date_lit(as_of)))


def is_currently_overdue(as_of, due: str = "due_date", returned: str = "return_date") -> Column:
    """Still open and due before ``as_of``."""
    return F.col(returned).isNull() & (F.col(due) < date_lit(as_of))


def exact_mean(col, scale: int = 2, out: str | None = None) -> Column:
    """Mean of the non-NULL values, computed exactly and rounded half up to ``scale`` places.

    ``avg`` on integers returns a double and on decimals rounds to 6 places first, so the mean is
    taken as a decimal sum over a count: Spark gives the quotient 18-20 fractional digits before
    the final HALF_UP ``round``. NULL when there is nothing to average. Works on int, long and
    decimal columns (a double must be cast to a decimal first, see ``price_decimal``).
    """
    c = F.col(col) if isinstance(col, str) else col
    mean = F.round(F.try_divide(F.sum(c), F.count(c)), scale)
    return mean.cast(out) if out else mean


def weighted_mean(total: Column, count: Column, scale: int = 2, out: str | None = None) -> Column:
    """``round(total / count, scale)`` half up, NULL on a zero or NULL count."""
    q = F.round(F.try_divide(total, count.cast("decimal(20,0)")), scale)
    return q.cast(out) if out else q


def percent(num: Column, den: Column, scale: int = 2, out: str = "decimal(10,2)") -> Column:
    """``num * 100 / den`` rounded half up to ``scale`` places; NULL when ``den`` is 0 or NULL.

    The numerator is widened to ``decimal(22,0)`` so the quotient keeps 16 fractional digits
    before rounding, which keeps the result exact for any realistic row count.
    """
    n = (num.cast("decimal(20,0)") * 100).cast("decimal(22,0)")
    return F.round(F.try_divide(n, den.cast("decimal(20,0)")), scale).cast(out)


def price_decimal(col: str = "price") -> Column:
    """Book prices are stored as DOUBLE; money arithmetic uses them as ``decimal(18,4)``.

    Casting to a decimal with no scale would drop the cents, and summing doubles depends on the
    summation order, so sums, means and comparisons of prices go through this cast.
    """
    return F.col(col).cast("decimal(18,4)")


def months_back(as_of, months: int) -> Column:
    """``as_of`` minus ``months`` calendar months."""
    return F.add_months(date_lit(as_of), -int(months))


def month_label(col: str, pattern: str = "yyyy-MM") -> Column:
    """Text label of a date's month, e.g. ``2025-07`` or ``07-2025``."""
    return F.date_format(F.col(col), pattern)


def fine_for_days(late_days: Column, rate) -> Column:
    """``rate`` per late day as money, ``decimal(18,2)``."""
    return (late_days.cast("decimal(10,0)") * F.lit(Decimal(str(rate))).cast("decimal(8,2)")).cast(
        "decimal(18,2)"
    )


def late_fine(returned: Column, due: Column, rate) -> Column:
    """``rate`` per day that ``returned`` is after ``due``, else 0.00 (also when either is NULL)."""
    return F.when(returned > due, fine_for_days(F.datediff(returned, due), rate)).otherwise(
        F.lit(Decimal("0.00")).cast("decimal(18,2)")
    )


def positive_part_or_one(c: Column) -> Column:
    """``max(c, 1)`` with NULL as 0: the row multiplier of a one-to-many left join."""
    return F.greatest(F.coalesce(c, F.lit(0)), F.lit(1))
