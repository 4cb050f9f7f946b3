"""How the library's figures developed day by day, and who waits for which copy.

Loans and payments are first reduced to changes per day. A running total over the calendar then
gives the state at the end of each day, so no window is longer than the calendar.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import date_lit, is_open, percent, weighted_mean
from ..sources.tables import Library
from .ordering import ordered_index

#: First and last day of the loan history in the extracts.
FIRST_DAY, LAST_DAY = _dt.date(2022, 1, 1), _dt.date(2025, 9, 30)


def _calendar(spark, first, last) -> DataFrame:
    return spark.range(1).select(F.explode(F.sequence(date_lit(first), date_lit(last))).alias("day"))


def _loan_changes_per_day(lib: Library) -> DataFrame:
    """(at, loans, returned, overdue): how much each figure rises or falls on a day."""
    made, back = F.col("loan_date"), F.greatest("loan_date", "return_date")
    returned = F.col("return_date").isNotNull()
    late_from = F.greatest(made, F.date_add("due_date", 1))
    was_late = F.col("due_date").isNotNull() & (~returned | (late_from < back))

    def change(at, loans=0, back=0, late=F.lit(0)):
        return F.struct(at.alias("at"), F.lit(loans).alias("loans"), F.lit(back).alias("returned"), late.cast("int").alias("overdue"))

    changes = F.array(
        change(made, loans=1),
        F.when(was_late, change(late_from, late=F.lit(1))),
        F.when(
            returned,
            change(back, back=1, late=F.coalesce((F.col("return_date") > F.col("due_date")).cast("int"), F.lit(0)) - was_late.cast("int")),
        ),
    )
    loans = lib.book_loans.where(made.isNotNull()).groupBy("loan_date", "due_date", "return_date").agg(F.count(F.lit(1)).alias("n"))
    each = loans.select("n", F.explode(F.array_compact(changes)).alias("c"))
    return each.groupBy("c.at").agg(*[F.sum(F.col("n") * F.col(f"c.{name}")).alias(name) for name in ("loans", "returned", "overdue")])


def kpi_history(lib: Library, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """The dashboard's headline figures at the end of every day from ``first`` to ``last``.

    All figures are running totals that include what happened before ``first``. Rows without a loan,
    payment or review date never count. A loan without a due date is never overdue.
    """
    paid = lib.payments.groupBy(F.col("payment_date").alias("at")).agg(F.sum("amount").cast("decimal(20,2)").alias("revenue"))
    rated = lib.reviews.groupBy(F.col("review_date").alias("at")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("ratings"), F.sum("rating").alias("stars")
    )
    changes = _loan_changes_per_day(lib).unionByName(paid, True).unionByName(rated, True).where("at is not null")
    names = ("loans", "returned", "overdue", "revenue", "reviews", "ratings", "stars")
    daily = changes.groupBy(F.greatest("at", date_lit(first)).alias("day")).agg(*[F.sum(n).alias(n) for n in names])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    total = _calendar(lib.spark, first, last).join(daily, "day", "left").select(
        "day", *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]
    )
    return total.select(
        "day",
        F.col("loans").alias("total_loans"),
        F.col("returned").alias("returned_loans"),
        (F.col("loans") - F.col("returned")).alias("active_loans"),
        F.col("overdue").alias("overdue_loans"),
        percent(F.col("overdue"), F.col("loans")).alias("overdue_in_percent"),
        F.col("revenue").cast("decimal(20,2)").alias("total_revenue"),
        F.col("reviews").alias("total_reviews"),
        weighted_mean(F.col("stars").cast("decimal(20,0)"), F.col("ratings"), out="decimal(10,2)").alias("avg_rating"),
    )


KPI_HISTORY_SQL = f"""
WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY)),
l AS (SELECT day, count(*) AS n, count(*) FILTER (WHERE coalesce(return_date <= day, false)) AS back,
             count(*) FILTER (WHERE CASE WHEN return_date <= day THEN return_date > due_date ELSE due_date < day END) AS late
      FROM d JOIN book_loans ON loan_date <= day GROUP BY day),
p AS (SELECT day, sum(amount) AS paid FROM d JOIN payments ON payment_date <= day GROUP BY day),
r AS (SELECT day, count(*) AS n, count(rating) AS k, sum(rating) AS stars FROM d JOIN reviews ON review_date <= day GROUP BY day)
SELECT day, coalesce(l.n, 0) AS total_loans, coalesce(back, 0) AS returned_loans, coalesce(l.n - back, 0) AS active_loans,
       coalesce(late, 0) AS overdue_loans,
       CAST((2 * CAST(late AS HUGEINT) * 10000 + l.n) // (2 * l.n) * 0.01 AS DECIMAL(10,2)) AS overdue_in_percent,
       CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS total_revenue, coalesce(r.n, 0) AS total_reviews,
       CASE WHEN k > 0 THEN CAST((2 * CAST(stars AS HUGEINT) * 100 + k) // (2 * k) * 0.01 AS DECIMAL(10,2)) END AS avg_rating
FROM d LEFT JOIN l USING (day) LEFT JOIN p USING (day) LEFT JOIN r USING (day)
"""


def demand_against_stock(lib: Library, first=FIRST_DAY, last=LAST_DAY) -> DataFrame:
    """Per book the most copies out on one day, the first such day, and the days without a copy.

    A loan holds a copy from its loan date until the day before its return. Days without a copy are
    those on which as many copies were out as the library owns, or more.
    """
    start, end = date_lit(first), date_lit(last)
    n_days = F.datediff(end, start) + 1
    held = lib.book_loans.where(
        F.col("book_id").isNotNull() & (F.col("loan_date") <= end)
        & (F.col("return_date").isNull() | ((F.col("return_date") > F.col("loan_date")) & (F.col("return_date") > start)))
    )
    ends = F.array(
        F.struct(F.greatest("loan_date", start).alias("day"), F.lit(1).alias("change")),
        F.when(F.col("return_date") <= end, F.struct(F.col("return_date").alias("day"), F.lit(-1).alias("change"))),
    )
    daily = held.select("book_id", F.explode(F.array_compact(ends)).alias("e")).groupBy("book_id", "e.day").agg(F.sum("e.change").alias("change"))
    by_day = Window.partitionBy("book_id").orderBy("day")  # at most one row per calendar day
    spans = daily.select(
        "book_id", "day", F.sum("change").over(by_day).alias("copies"),
        F.datediff(F.coalesce(F.lead("day").over(by_day), F.date_add(end, 1)), F.col("day")).alias("days"),
    )
    peak = F.max_by(F.struct("copies", "day"), F.struct("copies", -F.datediff(F.col("day"), start)))
    per_book = spans.groupBy("book_id").agg(peak.alias("peak"), F.collect_list(F.struct("copies", "days")).alias("spans"))
    quiet = F.struct(F.lit(0).cast("long").alias("copies"), (n_days - F.aggregate("spans", F.lit(0), lambda a, s: a + s["days"])).alias("days"))
    no_spans = F.array().cast("array<struct<copies:bigint,days:int>>")
    books = lib.books.select("book_id", "stock").join(per_book, "book_id", "left").withColumn("spans", F.coalesce("spans", no_spans))
    short = F.filter(F.concat("spans", F.array(quiet)), lambda s: s["copies"] >= F.col("stock"))
    copies = F.coalesce("peak.copies", F.lit(0))
    return books.select(
        "book_id", "stock", copies.cast("long").alias("peak_on_loan"), F.when(copies > 0, F.col("peak.day")).alias("peak_day"),
        F.when(F.col("stock").isNotNull(), F.aggregate(short, F.lit(0).cast("long"), lambda a, s: a + s["days"])).alias("days_without_copy"),
    )


DEMAND_AGAINST_STOCK_SQL = f"""
WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '{FIRST_DAY}', DATE '{LAST_DAY}' + 1, INTERVAL 1 DAY)),
h AS (SELECT book_id, day, count(*) AS n FROM book_loans JOIN d ON loan_date <= day AND (return_date IS NULL OR day < return_date)
      GROUP BY book_id, day),
b AS (SELECT book_id, stock, day, coalesce(n, 0) AS n FROM books CROSS JOIN d LEFT JOIN h USING (book_id, day))
SELECT book_id, stock, max(n) AS peak_on_loan,
       CASE WHEN max(n) > 0 THEN first(day ORDER BY n DESC, day) END AS peak_day,
       CASE WHEN stock IS NOT NULL THEN count(*) FILTER (WHERE n >= stock) END AS days_without_copy
FROM b GROUP BY book_id, stock
"""


def reservation_queue(lib: Library) -> DataFrame:
    """Each waiting member's place in the queue for a book, and the day a copy is due back for them.

    A member who reserved a book repeatedly holds the place of the first pending reservation. The
    n-th in the queue is served by the n-th open loan to fall due; there may be fewer open loans.
    """
    waiting = lib.reservations.where((F.col("status") == "Pending") & F.col("book_id").isNotNull() & F.col("member_id").isNotNull())
    place = F.struct(F.col("reservation_date").isNull().alias("undated"), F.col("reservation_date").alias("since"), "reservation_id")
    first = waiting.groupBy("book_id", "member_id").agg(F.min(place).alias("place")).select("book_id", "member_id", "place.*")
    order = [F.col("undated"), F.col("since"), F.col("reservation_id"), F.col("member_id")]
    queue = ordered_index(first, order, keys=["book_id"], name="queue_position")
    wanted = first.select("book_id").distinct()
    back = lib.book_loans.where(is_open()).select("book_id", "due_date", "loan_id").join(wanted, "book_id", "left_semi")
    back = ordered_index(back, [F.col("due_date").asc_nulls_last(), F.col("loan_id")], keys=["book_id"], name="queue_position")
    back = back.select("book_id", "queue_position", F.col("due_date").alias("expected_date"))
    return queue.join(back, ["book_id", "queue_position"], "left").select(
        "book_id", "member_id", "reservation_id", "queue_position", "expected_date"
    )


RESERVATION_QUEUE_SQL = """
WITH f AS (SELECT book_id, member_id, reservation_date AS since, reservation_id FROM reservations
           WHERE status = 'Pending' AND book_id IS NOT NULL AND member_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY book_id, member_id ORDER BY reservation_date NULLS LAST, reservation_id) = 1),
q AS (SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY since NULLS LAST, reservation_id) AS queue_position FROM f),
o AS (SELECT book_id, due_date, row_number() OVER (PARTITION BY book_id ORDER BY due_date NULLS LAST) AS queue_position
      FROM book_loans WHERE return_date IS NULL)
SELECT q.book_id, q.member_id, q.reservation_id, q.queue_position, o.due_date AS expected_date
FROM q LEFT JOIN o ON o.book_id = q.book_id AND o.queue_position = q.queue_position
"""
