"""Analytical questions over the library tables.

Each function takes a ``Library`` (and ``as_of`` where the answer depends on the day) and returns a
lazy DataFrame. Some reports reproduce a known quirk of the legacy report SQL on purpose (a NULL-aware
``NOT IN``, a ``LEAD`` labelled with the earlier month, an inner join that drops months); those
take ``corrected=True`` for the evident intent, and the docstring says which is which.

Scale notes that apply throughout:

* Facts are aggregated per key before they meet a dimension, so member_id 1 (a tenth of all
  loans) or the three lead titles are one row each by the time a join or a window sees them.
* Top-k within a group is ``rank() <= k`` on a window: Spark plans a partial ``WindowGroupLimit``
  before the shuffle, so each map task forwards at most k rows (plus ties) per key.
* Global top-k is ``orderBy(...).limit(k)``, planned as ``TakeOrderedAndProject``: a per-partition
  top-k merged on one node, never a full sort.
* Anti joins replace ``NOT IN`` subqueries; the NULL-aware semantics, where asked for, come from a
  one-row flag instead of a broadcast of an unbounded subquery.

The ``*_SQL`` constants state the same answers in DuckDB SQL over tables of the same names at
``as_of`` 2025-10-01; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import (
    date_lit,
    exact_mean,
    full_name,
    is_currently_overdue,
    is_open,
    is_overdue,
    months_back,
    positive_part_or_one,
    price_decimal,
)
from ..functions.sqltext import AS_OF_SQL, OVERDUE_SQL, half_up, mean_int, mean_price
from ..sources.tables import Library
from .ordering import running_sum

CUTOFF_12M_SQL = f"({AS_OF_SQL} - INTERVAL 12 MONTH)"


def _names(lib: Library) -> DataFrame:
    return lib.members.select("member_id", "first_name", "last_name")


def _window_loans(lib: Library, as_of, months: int) -> DataFrame:
    return lib.book_loans.where(F.col("loan_date") >= months_back(as_of, months))


# ---------------------------------------------------------------------------------------------
# Members


def loyal_members(lib: Library, as_of, months: int = 12, n: int = 3, corrected: bool = False) -> DataFrame:
    """Top ``n`` borrowers of the last ``months`` months with no positive fine in that window.

    The legacy report excludes fined members with ``NOT IN``: one fined loan with a NULL member_id
    makes the predicate unknown for everybody and empties the result. That is kept by default
    through a one-row flag; ``corrected=True`` excludes only members who were themselves fined.
    """
    window = _window_loans(lib, as_of, months).select("member_id", "fine")
    fined = window.where(F.col("fine") > 0).select("member_id")
    counts = (
        window.where(F.col("member_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("total_books_borrowed"))
        .join(fined.where(F.col("member_id").isNotNull()).distinct(), "member_id", "left_anti")
    )
    if not corrected:
        nulls = fined.agg(F.count_if(F.col("member_id").isNull()).alias("null_fined"))
        counts = counts.crossJoin(nulls).where(F.col("null_fined") == 0).drop("null_fined")
    return (
        counts.join(_names(lib), "member_id")
        .select("member_id", "first_name", "last_name", "total_books_borrowed")
        .orderBy(F.desc("total_books_borrowed"), "member_id")
        .limit(n)
    )


def _loyal_sql(corrected: bool) -> str:
    excl = (
        "l.member_id NOT IN (SELECT member_id FROM w WHERE fine > 0)"
        if not corrected
        else "NOT EXISTS (SELECT 1 FROM w f WHERE f.fine > 0 AND f.member_id = l.member_id)"
    )
    return f"""
WITH w AS (SELECT * FROM book_loans WHERE loan_date >= {CUTOFF_12M_SQL})
SELECT m.member_id, m.first_name, m.last_name, count(*) AS total_books_borrowed
FROM w l JOIN members m ON l.member_id = m.member_id
WHERE {excl}
GROUP BY m.member_id, m.first_name, m.last_name
ORDER BY total_books_borrowed DESC, m.member_id LIMIT 3
"""


LOYAL_MEMBERS_SQL = _loyal_sql(False)
LOYAL_MEMBERS_CORRECTED_SQL = _loyal_sql(True)


def members_never_borrowed(lib: Library) -> DataFrame:
    """Members whose id appears on no loan."""
    return lib.members.join(lib.book_loans.select("member_id").distinct(), "member_id", "left_anti").select(
        "member_id", "first_name", "last_name", "email"
    )


MEMBERS_NEVER_BORROWED_SQL = """
SELECT m.member_id, m.first_name, m.last_name, m.email FROM members m
WHERE NOT EXISTS (SELECT 1 FROM book_loans l WHERE l.member_id = m.member_id)
"""


def loans_per_member(lib: Library) -> DataFrame:
    """Loans (with a book) per existing member, returned ones included, with name and address."""
    counts = (
        lib.book_loans.where(F.col("book_id").isNotNull())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("total_books_on_loan"))
    )
    return lib.members.join(counts, "member_id").select(
        "member_id", full_name().alias("full_name"), "address", "total_books_on_loan"
    )


LOANS_PER_MEMBER_SQL = """
SELECT m.member_id, m.first_name || ' ' || m.last_name AS full_name, m.address, count(*) AS total_books_on_loan
FROM members m JOIN book_loans l ON l.member_id = m.member_id
WHERE l.book_id IS NOT NULL GROUP BY m.member_id, m.first_name, m.last_name, m.address
"""


def overdue_members(lib: Library, as_of) -> DataFrame:
    """One row per open loan past its due date, naming its (existing) member."""
    late = lib.book_loans.where(is_currently_overdue(as_of)).select("loan_id", "member_id")
    return late.join(lib.members, "member_id").select("member_id", full_name().alias("full_name"), "loan_id")


OVERDUE_MEMBERS_SQL = f"""
SELECT m.member_id, m.first_name || ' ' || m.last_name AS full_name, l.loan_id
FROM book_loans l JOIN members m ON l.member_id = m.member_id
WHERE l.return_date IS NULL AND l.due_date < {AS_OF_SQL}
"""


def members_below_loan_count(lib: Library, n: int = 3) -> DataFrame:
    """Members (NULL id a group) holding from 1 to ``n - 1`` open loans."""
    return (
        lib.book_loans.where(is_open())
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .where(F.col("count") < n)
        .select("count", "member_id")
    )


MEMBERS_BELOW_LOAN_COUNT_SQL = """
SELECT count(*) AS count, member_id FROM book_loans WHERE return_date IS NULL
GROUP BY member_id HAVING count(*) < 3
"""


def members_with_pending_reservations(lib: Library) -> DataFrame:
    """Existing members with reservations whose status is exactly 'Pending', and how many."""
    pending = (
        lib.reservations.where(F.col("status") == "Pending")
        .groupBy("member_id")
        .agg(F.count(F.lit(1)).alias("total_pending_reservations"))
    )
    return _names(lib).join(pending, "member_id").select(
        "member_id", "first_name", "last_name", "total_pending_reservations"
    )


MEMBERS_WITH_PENDING_RESERVATIONS_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(*) AS total_pending_reservations
FROM reservations r JOIN members m ON r.member_id = m.member_id
WHERE r.status = 'Pending' GROUP BY m.member_id, m.first_name, m.last_name
"""


def members_covering_all_genres(lib: Library) -> DataFrame:
    """Existing members who borrowed books of every genre in the genre table.

    Loans are reduced to distinct (member, book) pairs before the book join and to distinct
    (member, genre) pairs after it; both are partial aggregations, so the bulk-borrowing card
    is collapsed map-side.
    """
    pairs = lib.book_loans.select("member_id", "book_id").join(lib.members.select("member_id"), "member_id", "left_semi")
    pairs = pairs.distinct()
    genres = lib.genres.select("genre_id")
    member_genres = (
        pairs.join(lib.books.select("book_id", "genre_id"), "book_id")
        .join(genres, "genre_id", "left_semi")
        .select("member_id", "genre_id")
        .distinct()
    )
    per_member = member_genres.groupBy("member_id").agg(F.count(F.lit(1)).alias("total_genres_borrowed"))
    total = genres.agg(F.count(F.lit(1)).alias("n_genres"))
    return (
        per_member.crossJoin(total)
        .where(F.col("total_genres_borrowed") == F.col("n_genres"))
        .join(_names(lib), "member_id")
        .select("member_id", "first_name", "last_name", "total_genres_borrowed")
    )


MEMBERS_COVERING_ALL_GENRES_SQL = """
SELECT m.member_id, m.first_name, m.last_name, count(DISTINCT g.genre_id) AS total_genres_borrowed
FROM book_loans l JOIN members m ON l.member_id = m.member_id JOIN books b ON l.book_id = b.book_id
JOIN genres g ON b.genre_id = g.genre_id
GROUP BY m.member_id, m.first_name, m.last_name
HAVING count(DISTINCT g.genre_id) = (SELECT count(*) FROM genres)
"""


def _member_month_counts(loans: DataFrame, label: str, pattern: str = "yyyy-MM") -> DataFrame:
    return (
        loans.where(F.col("loan_date").isNotNull())
        .groupBy("member_id", F.date_format("loan_date", pattern).alias(label))
        .agg(F.count(F.lit(1)).alias("total_books_borrowed"))
    )


def top_members_per_month(lib: Library, as_of, months: int = 12, k: int = 3) -> DataFrame:
    """The top ``k`` borrowers of each month of the window, ties kept (``rank``)."""
    counts = _member_month_counts(_window_loans(lib, as_of, months), "month_year")
    w = Window.partitionBy("month_year").orderBy(F.desc("total_books_borrowed"))
    ranked = counts.withColumn("rank_in_month", F.rank().over(w)).where(F.col("rank_in_month") <= k)
    return ranked.join(_names(lib), "member_id", "left").select(
        "member_id", "first_name", "last_name", "total_books_borrowed", "month_year", "rank_in_month"
    )


TOP_MEMBERS_PER_MONTH_SQL = f"""
WITH c AS (SELECT member_id, strftime(loan_date, '%Y-%m') AS month_year, count(*) AS total_books_borrowed
           FROM book_loans WHERE loan_date >= {CUTOFF_12M_SQL} GROUP BY 1, 2),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY month_year ORDER BY total_books_borrowed DESC) AS INTEGER)
        AS rank_in_month FROM c)
SELECT r.member_id, m.first_name, m.last_name, r.total_books_borrowed, r.month_year, r.rank_in_month
FROM r LEFT JOIN members m ON r.member_id = m.member_id WHERE r.rank_in_month <= 3
"""


def top_borrower_per_month(lib: Library) -> DataFrame:
    """Exactly one top borrower per month over all time; ties to the lowest member_id, NULL last.

    A ``min`` over a struct (negated count, NULL flag, id) picks the winner in one partial
    aggregation, no window needed.
    """
    counts = _member_month_counts(lib.book_loans, "year_month")
    best = counts.groupBy("year_month").agg(
        F.min(
            F.struct(
                (-F.col("total_books_borrowed")).alias("k"),
                F.col("member_id").isNull().alias("null_id"),
                F.col("member_id"),
            )
        ).alias("b")
    )
    return best.select(
        F.col("b.member_id").alias("member_id"), "year_month", (-F.col("b.k")).alias("total_books_borrowed")
    )


TOP_BORROWER_PER_MONTH_SQL = """
WITH c AS (SELECT member_id, strftime(loan_date, '%Y-%m') AS year_month, count(*) AS n
           FROM book_loans WHERE loan_date IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year_month ORDER BY n DESC, member_id ASC NULLS LAST) AS rn FROM c)
SELECT member_id, year_month, n AS total_books_borrowed FROM r WHERE rn = 1
"""


def top_borrowers_per_month_ties(lib: Library) -> DataFrame:
    """Every borrower tied for the month's highest loan count, over all time."""
    counts = _member_month_counts(lib.book_loans, "year_month")
    top = counts.groupBy("year_month").agg(F.max("total_books_borrowed").alias("total_books_borrowed"))
    return counts.join(top, ["year_month", "total_books_borrowed"]).select(
        "member_id", "year_month", "total_books_borrowed"
    )


TOP_BORROWERS_PER_MONTH_TIES_SQL = """
WITH c AS (SELECT member_id, strftime(loan_date, '%Y-%m') AS year_month, count(*) AS total_books_borrowed
           FROM book_loans WHERE loan_date IS NOT NULL GROUP BY 1, 2)
SELECT member_id, year_month, total_books_borrowed FROM c
WHERE total_books_borrowed = (SELECT max(total_books_borrowed) FROM c c2 WHERE c2.year_month = c.year_month)
"""


def rising_borrowers(lib: Library, as_of, months: int = 12) -> DataFrame:
    """Members whose monthly loan count rose strictly over three calendar-adjacent months.

    Counts are taken per (member, month) first; the lag window then sees at most ``months + 1``
    rows per member, so the bulk-borrowing card is no hotter than anyone else.
    """
    counts = (
        _window_loans(lib, as_of, months)
        .where(F.col("member_id").isNotNull())
        .groupBy("member_id", F.trunc("loan_date", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("books_borrowed"))
        .withColumn("idx", F.year("m") * 12 + F.month("m"))
    )
    w = Window.partitionBy("member_id").orderBy("idx")
    lagged = counts.select(
        "*",
        F.lag("books_borrowed", 1).over(w).alias("prev_month"),
        F.lag("books_borrowed", 2).over(w).alias("prev_month_2"),
        F.lag("idx", 2).over(w).alias("idx2"),
    )
    rising = lagged.where(
        (F.col("idx2") == F.col("idx") - 2)
        & (F.col("prev_month_2") < F.col("prev_month"))
        & (F.col("prev_month") < F.col("books_borrowed"))
    )
    return rising.join(_names(lib), "member_id").select(
        "member_id",
        "first_name",
        "last_name",
        F.date_format("m", "yyyy-MM").alias("year_month"),
        "books_borrowed",
        "prev_month",
        "prev_month_2",
    )


RISING_BORROWERS_SQL = f"""
WITH c AS (SELECT member_id, date_trunc('month', loan_date) AS m, count(*) AS n
           FROM book_loans WHERE loan_date >= {CUTOFF_12M_SQL} AND member_id IS NOT NULL GROUP BY 1, 2)
SELECT c0.member_id, mm.first_name, mm.last_name, strftime(c0.m, '%Y-%m') AS year_month,
       c0.n AS books_borrowed, c1.n AS prev_month, c2.n AS prev_month_2
FROM c c0 JOIN c c1 ON c1.member_id = c0.member_id AND c1.m = c0.m - INTERVAL 1 MONTH
JOIN c c2 ON c2.member_id = c0.member_id AND c2.m = c0.m - INTERVAL 2 MONTH
JOIN members mm ON mm.member_id = c0.member_id
WHERE c2.n < c1.n AND c1.n < c0.n
"""


def _paid_and_fined(lib: Library) -> DataFrame:
    paid = lib.payments.groupBy("member_id").agg(F.sum("amount").alias("p"))
    fined = lib.book_loans.groupBy("member_id").agg(F.sum("fine").alias("f"))
    return _names(lib).join(paid, "member_id", "left").join(fined, "member_id", "left")


def top_revenue_members(lib: Library, n: int = 10, corrected: bool = False) -> DataFrame:
    """Ten members ranked by payments plus fines.

    As the legacy report computes it, a member missing either side has a NULL total, and NULLs sort
    first in a descending order, so such members lead the list; ``corrected=True`` counts a
    missing side as 0. Ties in the limit go to the lower member_id.
    """
    both = _paid_and_fined(lib)
    if corrected:
        zero = F.lit(0).cast("decimal(20,2)")
        total = F.coalesce(F.col("p"), zero) + F.coalesce(F.col("f"), zero)
        order = F.col("total_revenue").desc()
    else:
        total = F.col("p") + F.col("f")
        order = F.col("total_revenue").desc_nulls_first()
    top = (
        both.select("member_id", "first_name", "last_name", total.cast("decimal(30,2)").alias("total_revenue"))
        .orderBy(order, "member_id")
        .limit(n)
    )
    # At most n rows: the window below runs on a bounded set.
    return top.withColumn("ranking", F.rank().over(Window.orderBy(order)))


def _top_revenue_sql(corrected: bool) -> str:
    if corrected:
        tot, order = "coalesce(p.p, 0) + coalesce(f.f, 0)", "total_revenue DESC"
    else:
        tot, order = "p.p + f.f", "total_revenue DESC NULLS FIRST"
    return f"""
WITH p AS (SELECT member_id, sum(amount) AS p FROM payments GROUP BY member_id),
f AS (SELECT member_id, sum(fine) AS f FROM book_loans GROUP BY member_id),
t AS (SELECT m.member_id, m.first_name, m.last_name, CAST({tot} AS DECIMAL(30,2)) AS total_revenue
      FROM members m LEFT JOIN p ON p.member_id = m.member_id LEFT JOIN f ON f.member_id = m.member_id
      ORDER BY {order}, m.member_id LIMIT 10)
SELECT *, CAST(rank() OVER (ORDER BY {order}) AS INTEGER) AS ranking FROM t
"""


TOP_REVENUE_MEMBERS_SQL = _top_revenue_sql(False)
TOP_REVENUE_MEMBERS_CORRECTED_SQL = _top_revenue_sql(True)


def fine_by_member(lib: Library) -> DataFrame:
    """Total fines per member_id of the loan table (NULL id a group; NULL when all fines NULL)."""
    return lib.book_loans.groupBy("member_id").agg(F.sum("fine").cast("decimal(17,2)").alias("total_fine"))


FINE_BY_MEMBER_SQL = "SELECT member_id, CAST(sum(fine) AS DECIMAL(17,2)) AS total_fine FROM book_loans GROUP BY member_id"


# ---------------------------------------------------------------------------------------------
# Loans


def overdue_loans(lib: Library, as_of) -> DataFrame:
    """Every overdue loan of an existing member with title and days late, most days late first."""
    late = lib.book_loans.where(is_overdue(as_of))
    end = F.coalesce(F.col("return_date"), date_lit(as_of))
    return (
        late.join(_names(lib), "member_id")
        .join(lib.books.select("book_id", "title"), "book_id", "left")
        .select(
            "member_id", "first_name", "last_name", "book_id", "title", "due_date", "return_date",
            F.datediff(end, F.col("due_date")).alias("days_late"), "loan_id",
        )
        .orderBy(F.col("days_late").desc_nulls_first(), "loan_id")
    )


OVERDUE_LOANS_SQL = f"""
SELECT m.member_id, m.first_name, m.last_name, l.book_id, b.title, l.due_date, l.return_date,
       CAST(coalesce(l.return_date, {AS_OF_SQL}) - l.due_date AS INTEGER) AS days_late, l.loan_id
FROM book_loans l JOIN members m ON l.member_id = m.member_id LEFT JOIN books b ON l.book_id = b.book_id
WHERE {OVERDUE_SQL}
"""


def loan_status(lib: Library, as_of, months: int = 6) -> DataFrame:
    """Each loan made on or after ``as_of - months`` labelled Late, Not Returned or On Time."""
    status = (
        F.when(F.col("return_date") > F.col("due_date"), "Late")
        .when(F.col("return_date").isNull(), "Not Returned")
        .otherwise("On Time")
    )
    return _window_loans(lib, as_of, months).select(
        "loan_id", "book_id", "member_id", "loan_date", "due_date", "return_date", status.alias("status")
    )


LOAN_STATUS_SQL = f"""
SELECT loan_id, book_id, member_id, loan_date, due_date, return_date,
       CASE WHEN return_date > due_date THEN 'Late' WHEN return_date IS NULL THEN 'Not Returned' ELSE 'On Time' END
         AS status
FROM book_loans WHERE loan_date >= {AS_OF_SQL} - INTERVAL 6 MONTH
"""


def _monthly_counts(lib: Library, as_of, months: int) -> DataFrame:
    return (
        _window_loans(lib, as_of, months)
        .groupBy(F.trunc("loan_date", "month").alias("m"))
        .agg(F.count(F.lit(1)).alias("total_loans"))
    )


def _growth_text(num: F.Column, den: F.Column) -> F.Column:
    pct = F.round(F.try_divide((num.cast("decimal(20,0)") * 100).cast("decimal(22,0)"), den.cast("decimal(20,0)")), 2)
    return F.concat(pct.cast("decimal(30,2)").cast("string"), F.lit("%"))


def monthly_loan_growth(lib: Library, as_of, months: int = 12, corrected: bool = False) -> DataFrame:
    """Month-over-month loan growth over the window, one row per month with loans.

    As the legacy report writes it, each month is labelled with the growth from it to the *next* listed
    month (``LEAD``) and the count is not shown; ``corrected=True`` compares each month with the
    previous listed month (``LAG``) and adds ``total_loans``. The window runs over at most
    ``months + 1`` aggregated rows.
    """
    counts = _monthly_counts(lib, as_of, months)
    w = Window.orderBy("m")
    label = F.date_format("m", "MM-yyyy").alias("loan_month")
    if corrected:
        prev = F.lag("total_loans").over(w)
        return counts.select(
            label, "total_loans", _growth_text(F.col("total_loans") - prev, prev).alias("growth_percent")
        )
    nxt = F.lead("total_loans").over(w)
    return counts.select(label, _growth_text(nxt - F.col("total_loans"), F.col("total_loans")).alias("growth_percent"))


def _growth_sql(corrected: bool) -> str:
    if corrected:
        num, den, extra = "n - lag(n) OVER (ORDER BY m)", "lag(n) OVER (ORDER BY m)", "n AS total_loans, "
    else:
        num, den, extra = "lead(n) OVER (ORDER BY m) - n", "n", ""
    return f"""
WITH c AS (SELECT date_trunc('month', loan_date) AS m, count(*) AS n FROM book_loans
           WHERE loan_date >= {CUTOFF_12M_SQL} GROUP BY 1),
g AS (SELECT m, n, {num} AS num, {den} AS den FROM c)
SELECT strftime(m, '%m-%Y') AS loan_month, {extra}
       CAST({half_up('num * 100', 'den')} AS VARCHAR) || '%' AS growth_percent
FROM g
"""


MONTHLY_LOAN_GROWTH_SQL = _growth_sql(False)
MONTHLY_LOAN_GROWTH_CORRECTED_SQL = _growth_sql(True)


def monthly_revenue(lib: Library, as_of, months: int = 12, corrected: bool = False) -> DataFrame:
    """Payments (by payment month) plus fines (by loan month) per month of the window.

    The legacy report inner-joins the two monthly sums, so a month present on one side only is
    dropped and an all-NULL fine month gives a NULL total; ``corrected=True`` keeps every month
    and counts a missing side as 0.
    """
    cutoff = months_back(as_of, months)
    pays = (
        lib.payments.where(F.col("payment_date") >= cutoff)
        .groupBy(F.date_format("payment_date", "yyyy-MM").alias("revenue_month"))
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_payments"))
    )
    fines = (
        lib.book_loans.where(F.col("loan_date") >= cutoff)
        .groupBy(F.date_format("loan_date", "yyyy-MM").alias("revenue_month"))
        .agg(F.sum("fine").cast("decimal(17,2)").alias("total_fine"))
    )
    if corrected:
        j = pays.join(fines, "revenue_month", "full")
        p = F.coalesce(F.col("total_payments"), F.lit(0).cast("decimal(20,2)"))
        f = F.coalesce(F.col("total_fine"), F.lit(0).cast("decimal(17,2)"))
    else:
        j = pays.join(fines, "revenue_month")
        p, f = F.col("total_payments"), F.col("total_fine")
    return j.select(
        "revenue_month",
        p.cast("decimal(20,2)").alias("total_payments"),
        f.cast("decimal(17,2)").alias("total_fine"),
        F.round(p + f, 2).cast("decimal(21,2)").alias("total_revenue"),
    )


def _revenue_sql(corrected: bool) -> str:
    base = f"""
WITH p AS (SELECT strftime(payment_date, '%Y-%m') AS revenue_month, CAST(sum(amount) AS DECIMAL(20,2)) AS tp
           FROM payments WHERE payment_date >= {CUTOFF_12M_SQL} GROUP BY 1),
f AS (SELECT strftime(loan_date, '%Y-%m') AS revenue_month, CAST(sum(fine) AS DECIMAL(17,2)) AS tf
      FROM book_loans WHERE loan_date >= {CUTOFF_12M_SQL} GROUP BY 1)
"""
    if corrected:
        return base + """
SELECT coalesce(p.revenue_month, f.revenue_month) AS revenue_month,
       CAST(coalesce(p.tp, 0) AS DECIMAL(20,2)) AS total_payments, CAST(coalesce(f.tf, 0) AS DECIMAL(17,2)) AS total_fine,
       CAST(coalesce(p.tp, 0) + coalesce(f.tf, 0) AS DECIMAL(21,2)) AS total_revenue
FROM p FULL JOIN f ON p.revenue_month = f.revenue_month
"""
    return base + """
SELECT p.revenue_month, p.tp AS total_payments, f.tf AS total_fine, CAST(p.tp + f.tf AS DECIMAL(21,2)) AS total_revenue
FROM p JOIN f ON p.revenue_month = f.revenue_month
"""


MONTHLY_REVENUE_SQL = _revenue_sql(False)
MONTHLY_REVENUE_CORRECTED_SQL = _revenue_sql(True)


def running_payment_total(lib: Library) -> DataFrame:
    """Every payment with the running total of amounts in (payment_date NULLs last, payment_id) order.

    A plain window with no partition key would move the whole table into one task; the
    distributed prefix sum of ``ordering.running_sum`` numbers range partitions instead.
    """
    out = running_sum(
        lib.payments,
        "amount",
        [F.col("payment_date").asc_nulls_last(), F.col("payment_id").asc()],
        name="running_sum",
    )
    return out.select(
        "payment_id", "member_id", "amount", "payment_date", "payment_type",
        F.col("running_sum").cast("decimal(38,2)").alias("running_sum"),
    )


RUNNING_PAYMENT_TOTAL_SQL = """
SELECT payment_id, member_id, amount, payment_date, payment_type,
       CAST(sum(amount) OVER (ORDER BY payment_date ASC NULLS LAST, payment_id
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_sum
FROM payments
"""


# ---------------------------------------------------------------------------------------------
# Books, authors and genres


def _loans_per_book(lib: Library) -> DataFrame:
    return lib.book_loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_loans"))


def popular_books(lib: Library, min_borrows: int = 10, corrected: bool = False) -> DataFrame:
    """Books borrowed at least ``min_borrows`` times, with their mean rating (0 with none).

    The legacy report joins loans and reviews to the book at once, so a book's borrows are its loans
    times its reviews (at least one); ``corrected=True`` counts each loan once.
    """
    reviews = lib.reviews.groupBy("book_id").agg(
        F.count(F.lit(1)).alias("n_reviews"),
        exact_mean(F.col("rating").cast("decimal(10,0)"), out="decimal(10,2)").alias("avg_rating"),
    )
    per_book = lib.books.select("book_id", "title").join(_loans_per_book(lib), "book_id").join(reviews, "book_id", "left")
    borrows = F.col("n_loans") if corrected else F.col("n_loans") * positive_part_or_one(F.col("n_reviews"))
    return per_book.select(
        "book_id",
        "title",
        borrows.cast("long").alias("total_borrows"),
        F.coalesce(F.col("avg_rating"), F.lit(0).cast("decimal(10,2)")).alias("avg_rating"),
    ).where(F.col("total_borrows") >= min_borrows)


def _popular_sql(corrected: bool) -> str:
    borrows = "l.n" if corrected else "l.n * greatest(coalesce(r.n, 0), 1)"
    return f"""
WITH l AS (SELECT book_id, count(*) AS n FROM book_loans GROUP BY book_id),
r AS (SELECT book_id, count(*) AS n, {mean_int('rating')} AS avg_rating FROM reviews GROUP BY book_id)
SELECT b.book_id, b.title, CAST({borrows} AS BIGINT) AS total_borrows,
       coalesce(r.avg_rating, CAST(0 AS DECIMAL(10,2))) AS avg_rating
FROM books b JOIN l ON l.book_id = b.book_id LEFT JOIN r ON r.book_id = b.book_id
WHERE {borrows} >= 10
"""


POPULAR_BOOKS_SQL = _popular_sql(False)
POPULAR_BOOKS_CORRECTED_SQL = _popular_sql(True)


def top_books_per_year(lib: Library, k: int = 3) -> DataFrame:
    """Books holding the ``k`` highest loan counts of each loan year (``dense_rank``, ties kept)."""
    counts = (
        lib.book_loans.where(F.col("loan_date").isNotNull())
        .groupBy("book_id", F.year("loan_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_borrows"))
        .join(lib.books.select("book_id", "title"), "book_id")
    )
    w = Window.partitionBy("year").orderBy(F.desc("total_borrows"))
    ranked = counts.withColumn("rank_in_year", F.dense_rank().over(w)).where(F.col("rank_in_year") <= k)
    return ranked.select("book_id", "title", "year", "total_borrows", "rank_in_year")


TOP_BOOKS_PER_YEAR_SQL = """
WITH c AS (SELECT l.book_id, b.title, CAST(year(l.loan_date) AS INTEGER) AS year, count(*) AS total_borrows
           FROM book_loans l JOIN books b ON l.book_id = b.book_id WHERE l.loan_date IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_borrows DESC) AS INTEGER) AS rank_in_year FROM c)
SELECT book_id, title, year, total_borrows, rank_in_year FROM r WHERE rank_in_year <= 3
"""


def books_not_on_loan(lib: Library) -> DataFrame:
    """Books with no open loan, whatever their stock."""
    open_loans = lib.book_loans.where(is_open()).select("book_id").distinct()
    return lib.books.join(open_loans, "book_id", "left_anti").select("book_id", "title")


BOOKS_NOT_ON_LOAN_SQL = """
SELECT b.book_id, b.title FROM books b
WHERE NOT EXISTS (SELECT 1 FROM book_loans l WHERE l.book_id = b.book_id AND l.return_date IS NULL)
"""


def most_expensive_books(lib: Library, n: int = 10) -> DataFrame:
    """The ``n`` most expensive books having both an author and a genre; NULL prices first."""
    return (
        lib.books.join(lib.authors.select("author_id", "author_name"), "author_id")
        .join(lib.genres.select("genre_id", "genre_name"), "genre_id")
        .select("title", "price", "author_name", "genre_name", "book_id")
        .orderBy(F.col("price").desc_nulls_first(), "book_id")
        .limit(n)
    )


MOST_EXPENSIVE_BOOKS_SQL = """
SELECT b.title, b.price, a.author_name, g.genre_name, b.book_id
FROM books b JOIN authors a ON b.author_id = a.author_id JOIN genres g ON b.genre_id = g.genre_id
ORDER BY b.price DESC NULLS FIRST, b.book_id LIMIT 10
"""


def prolific_authors(lib: Library, n: int = 5) -> DataFrame:
    """The ``n`` author names (namesakes merged) with the most books."""
    return (
        lib.books.join(lib.authors.select("author_id", "author_name"), "author_id")
        .groupBy("author_name")
        .agg(F.count(F.lit(1)).alias("total_books"))
        .orderBy(F.desc("total_books"), F.col("author_name").asc_nulls_last())
        .limit(n)
    )


PROLIFIC_AUTHORS_SQL = """
SELECT a.author_name, count(*) AS total_books FROM books b JOIN authors a ON b.author_id = a.author_id
GROUP BY a.author_name ORDER BY total_books DESC, a.author_name ASC NULLS LAST LIMIT 5
"""


def books_above_average_price(lib: Library) -> DataFrame:
    """Books priced strictly above the mean of all non-NULL prices, with their author.

    ``price > sum / count`` is tested as ``price * count > sum`` in decimals, so a price equal
    to the mean is never misjudged by a rounded quotient.
    """
    stats = lib.books.agg(F.sum(price_decimal()).alias("s"), F.count("price").alias("n"))
    above = lib.books.crossJoin(stats).where(price_decimal() * F.col("n").cast("decimal(20,0)") > F.col("s"))
    return above.join(lib.authors.select("author_id", "author_name"), "author_id").select(
        "title", "author_name", "price", "book_id"
    )


BOOKS_ABOVE_AVERAGE_PRICE_SQL = """
SELECT b.title, a.author_name, b.price, b.book_id FROM books b JOIN authors a ON b.author_id = a.author_id
WHERE CAST(b.price AS DECIMAL(18,4)) * (SELECT count(price) FROM books)
      > (SELECT sum(CAST(price AS DECIMAL(18,4))) FROM books)
"""


def large_genres(lib: Library, more_than: int = 50) -> DataFrame:
    """Genre names holding more than ``more_than`` books."""
    per_genre = lib.books.groupBy("genre_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_genre.join(lib.genres, "genre_id")
        .groupBy("genre_name")
        .agg(F.sum("n").cast("long").alias("total_books"))
        .where(F.col("total_books") > more_than)
    )


LARGE_GENRES_SQL = """
SELECT g.genre_name, count(*) AS total_books FROM books b JOIN genres g ON b.genre_id = g.genre_id
GROUP BY g.genre_name HAVING count(*) > 50
"""


def priciest_per_genre(lib: Library, k: int = 3) -> DataFrame:
    """The ``k`` highest-priced books of each genre name (``rank``, NULL prices first, ties kept)."""
    books = lib.books.join(lib.genres.select("genre_id", "genre_name"), "genre_id")
    w = Window.partitionBy("genre_name").orderBy(F.col("price").desc_nulls_first())
    ranked = books.withColumn("r", F.rank().over(w)).where(F.col("r") <= k)
    return ranked.select("title", "genre_name", "price", "book_id")


PRICIEST_PER_GENRE_SQL = """
SELECT title, genre_name, price, book_id FROM (
  SELECT b.title, g.genre_name, b.price, b.book_id,
         rank() OVER (PARTITION BY g.genre_name ORDER BY b.price DESC NULLS FIRST) AS r
  FROM books b JOIN genres g ON b.genre_id = g.genre_id) t WHERE r <= 3
"""


def inventory_value_by_genre(lib: Library) -> DataFrame:
    """Shelf value (price x copies owned) per genre, rounded half up to cents at the end."""
    value = lib.books.select("genre_id", (price_decimal() * F.col("stock").cast("decimal(10,0)")).alias("v"))
    per_genre = value.groupBy("genre_id").agg(F.sum("v").alias("v"))
    return per_genre.join(lib.genres, "genre_id").select(
        "genre_name", F.round(F.col("v"), 2).cast("decimal(38,2)").alias("total_revenue"), "genre_id"
    )


INVENTORY_VALUE_BY_GENRE_SQL = """
SELECT g.genre_name, CAST(round(sum(CAST(b.price AS DECIMAL(18,4)) * b.stock), 2) AS DECIMAL(38,2)) AS total_revenue,
       g.genre_id
FROM books b JOIN genres g ON b.genre_id = g.genre_id GROUP BY g.genre_id, g.genre_name
"""


def genres_report(lib: Library) -> DataFrame:
    """Book count and exact mean price per genre that has books."""
    per_genre = lib.books.groupBy("genre_id").agg(
        F.count(F.lit(1)).alias("total_no_books"),
        exact_mean(price_decimal(), out="decimal(20,2)").alias("avg_book_price"),
    )
    return per_genre.join(lib.genres, "genre_id").select("genre_id", "genre_name", "total_no_books", "avg_book_price")


GENRES_REPORT_SQL = f"""
SELECT g.genre_id, g.genre_name, count(*) AS total_no_books, {mean_price('b.price')} AS avg_book_price
FROM books b JOIN genres g ON b.genre_id = g.genre_id GROUP BY g.genre_id, g.genre_name
"""


def nationality_stats(lib: Library) -> DataFrame:
    """Authors per nationality (exact text) and their exact mean author_id."""
    return lib.authors.groupBy("nationality").agg(
        F.count(F.lit(1)).alias("n"),
        exact_mean(F.col("author_id").cast("decimal(20,0)"), out="decimal(30,2)").alias("avg_id"),
    )


NATIONALITY_STATS_SQL = f"""
SELECT nationality, count(*) AS n, {mean_int('author_id', 'DECIMAL(30,2)')} AS avg_id FROM authors GROUP BY nationality
"""


# ---------------------------------------------------------------------------------------------
# Lookups for the desk


def lookup_request_members(lib: Library) -> DataFrame:
    """Each desk request with its member's contact details, NULLs on a miss."""
    members = lib.members.select(
        F.col("member_id").alias("_mid"), "first_name", "last_name", "email", "membership_type"
    )
    return lib.desk_requests.select("seq", "member_id").join(
        members, F.col("member_id") == F.col("_mid"), "left"
    ).select(
        "seq", "member_id", "first_name", "last_name", "email", "membership_type",
        F.col("_mid").isNotNull().alias("found"),
    )


LOOKUP_REQUEST_MEMBERS_SQL = """
SELECT d.seq, d.member_id, m.first_name, m.last_name, m.email, m.membership_type, m.member_id IS NOT NULL AS found
FROM desk_requests d LEFT JOIN members m ON d.member_id = m.member_id
"""


def count_request_matches(lib: Library) -> DataFrame:
    """For each member named in the desk requests, the number of loans held (0 when none)."""
    probes = lib.desk_requests.where(F.col("member_id").isNotNull()).select("member_id").distinct()
    held = lib.book_loans.groupBy("member_id").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return probes.join(held, "member_id", "left").select("member_id", n.alias("n"), (n > 0).alias("found"))


COUNT_REQUEST_MATCHES_SQL = """
SELECT p.member_id, count(l.loan_id) AS n, count(l.loan_id) > 0 AS found
FROM (SELECT DISTINCT member_id FROM desk_requests WHERE member_id IS NOT NULL) p
LEFT JOIN book_loans l ON l.member_id = p.member_id GROUP BY p.member_id
"""


# ---------------------------------------------------------------------------------------------
# Calendar and bands


def loan_calendar(lib: Library) -> DataFrame:
    """One row per day from the first to the last loan date, with calendar labels and the day's
    loans (0 on days without any).

    The span comes from the loans themselves; the calendar is built with ``sequence`` per year
    (``sources.tables.calendar``), so it holds one row per day however many loans there are.
    """
    from ..sources.tables import calendar_between

    per_day = lib.book_loans.where(F.col("loan_date").isNotNull()).groupBy(F.col("loan_date").alias("date")).agg(
        F.count(F.lit(1)).alias("loans")
    )
    span = lib.book_loans.agg(F.min("loan_date").alias("lo"), F.max("loan_date").alias("hi"))
    days = calendar_between(span, "lo", "hi")
    return days.join(per_day, "date", "left").select(
        "date", "year", "month", "day", "month_name", "week_num", "week_name",
        F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
    )


LOAN_CALENDAR_SQL = """
WITH s AS (SELECT min(loan_date) AS lo, max(loan_date) AS hi FROM book_loans),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM s),
l AS (SELECT loan_date, count(*) AS n FROM book_loans WHERE loan_date IS NOT NULL GROUP BY 1)
SELECT d.date, CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
       CAST(day(d.date) AS INTEGER) AS day, strftime(d.date, '%b') AS month_name,
       CAST(dayofweek(d.date) AS INTEGER) AS week_num, rpad(strftime(d.date, '%A'), 9, ' ') AS week_name,
       CAST(coalesce(l.n, 0) AS BIGINT) AS loans
FROM d LEFT JOIN l ON l.loan_date = d.date
"""


def borrowing_band(lib: Library, high_max: int | None = None) -> DataFrame:
    """Each existing member's loan count with its band: Low (1-4), Medium (5-7), High (8 and up,
    or 8 to ``high_max``); NULL outside the bands (no loans, or above ``high_max``)."""
    counts = lib.book_loans.groupBy("member_id").agg(F.count(F.lit(1)).alias("total_loans"))
    n = F.coalesce(F.col("total_loans"), F.lit(0))
    high = (n >= 8) if high_max is None else n.between(8, high_max)
    band = F.when(n.between(1, 4), "Low").when(n.between(5, 7), "Medium").when(high, "High")
    return _names(lib).join(counts, "member_id", "left").select(
        "member_id", "first_name", "last_name", n.cast("long").alias("total_loans"), band.alias("band")
    )


BORROWING_BAND_SQL = """
WITH c AS (SELECT member_id, count(*) AS n FROM book_loans GROUP BY member_id)
SELECT m.member_id, m.first_name, m.last_name, CAST(coalesce(c.n, 0) AS BIGINT) AS total_loans,
       CASE WHEN coalesce(c.n, 0) BETWEEN 1 AND 4 THEN 'Low' WHEN coalesce(c.n, 0) BETWEEN 5 AND 7 THEN 'Medium'
            WHEN coalesce(c.n, 0) >= 8 THEN 'High' END AS band
FROM members m LEFT JOIN c ON c.member_id = m.member_id
"""
