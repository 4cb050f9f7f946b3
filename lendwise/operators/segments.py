"""Figures at every level at once: by any calendar period, and by any combination of attributes.

Facts are first counted per finest cell (a day, or one value of every attribute). The levels are then
grouping sets over those cells, so the facts are read once however many levels there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import is_overdue, percent
from ..functions.sqltext import pct
from ..sources.tables import Library

PERIODS = ("month", "quarter", "year")


def figures_by_period(lib: Library) -> DataFrame:
    """Members joined, payments and loans by month, quarter, year and in total, per category.

    Categories are the membership type and the payment type, compared as stored. ``share`` is the
    category's percentage of the figure in the period, ``running_number`` its number up to and including
    the period. Rows without a date are left out.
    """
    none = F.lit(None)
    days = [
        lib.members.select(F.lit("members").alias("figure"), F.col("join_date").alias("day"), F.col("membership_type").alias("category"), none.cast("decimal(10,2)").alias("amount")),
        lib.payments.select(F.lit("payments").alias("figure"), F.col("payment_date").alias("day"), F.col("payment_type").alias("category"), "amount"),
        lib.book_loans.select(F.lit("loans").alias("figure"), F.col("loan_date").alias("day"), none.cast("string").alias("category"), none.cast("decimal(10,2)").alias("amount")),
    ]
    cells = [
        d.where(F.col("day").isNotNull()).groupBy("figure", "category", F.trunc("day", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("number"), F.sum("amount").alias("amount"))
        for d in days
    ]
    months = cells[0].unionByName(cells[1]).unionByName(cells[2])
    months = months.withColumn("quarter", F.trunc("month", "quarter")).withColumn("year", F.trunc("month", "year"))
    keys = [F.col("figure"), F.col("category")]
    levels = months.groupingSets([[*keys, F.col(p)] for p in PERIODS] + [keys], *keys, *[F.col(p) for p in PERIODS]).agg(
        F.sum("number").alias("number"), F.sum("amount").cast("decimal(20,2)").alias("amount"),
        *[F.grouping(p).alias(f"no_{p}") for p in PERIODS],
    )
    grain, start = F.lit("total"), none.cast("date")
    for p in PERIODS:
        grain, start = F.when(F.col(f"no_{p}") == 0, p).otherwise(grain), F.when(F.col(f"no_{p}") == 0, F.col(p)).otherwise(start)
    levels = levels.select("figure", grain.alias("grain"), start.alias("period_start"), "category", "number", "amount")
    period = Window.partitionBy("figure", "grain", "period_start")
    so_far = Window.partitionBy("figure", "grain", "category").orderBy("period_start").rowsBetween(Window.unboundedPreceding, 0)
    return levels.select(
        "figure", "grain", "period_start", "category", F.col("number").cast("long").alias("number"), "amount",
        percent(F.col("number"), F.sum("number").over(period)).alias("share"), F.sum("number").over(so_far).cast("long").alias("running_number"),
    )


FIGURES_BY_PERIOD_SQL = f"""
WITH f AS (
  SELECT 'members' AS figure, join_date AS day, membership_type AS category, CAST(NULL AS DECIMAL(10,2)) AS amount FROM members
  UNION ALL SELECT 'payments', payment_date, payment_type, amount FROM payments
  UNION ALL SELECT 'loans', loan_date, NULL, NULL FROM book_loans),
g AS (
  SELECT figure, grain, CAST(CASE WHEN grain <> 'total' THEN date_trunc(grain, day) END AS DATE) AS period_start, category, amount
  FROM f, (VALUES ('month'), ('quarter'), ('year'), ('total')) v(grain) WHERE day IS NOT NULL),
n AS (SELECT figure, grain, period_start, category, count(*) AS number, CAST(sum(amount) AS DECIMAL(20,2)) AS amount FROM g GROUP BY ALL)
SELECT figure, grain, period_start, category, number, amount,
       {pct('number', 'sum(number) OVER (PARTITION BY figure, grain, period_start)')} AS share,
       CAST(sum(number) OVER (PARTITION BY figure, grain, category ORDER BY period_start) AS BIGINT) AS running_number
FROM n
"""


#: What a loan can be told apart by, in the order in which segments name them.
ATTRIBUTES = ("membership_type", "genre_name", "loan_days", "weekday")


def overdue_segments(lib: Library, as_of) -> DataFrame:
    """Loans and overdue loans of every segment: all loans, each value of each attribute, and every combination.

    ``fixed_attributes`` names the attributes that a segment fixes. An attribute that a loan lacks is NULL,
    a value like any other. ``above_average`` is the distance of the segment's percentage from that of all loans.
    """
    loans = lib.book_loans.select(
        "member_id", "book_id", F.datediff("due_date", "loan_date").alias("loan_days"), (F.dayofweek("loan_date") - 1).alias("weekday"),
        F.coalesce(is_overdue(as_of), F.lit(False)).cast("int").alias("overdue"),
    )
    # A card that borrows in bulk and a much-lent title shrink to few rows before they meet their attributes.
    loans = loans.groupBy("member_id", "book_id", "loan_days", "weekday").agg(F.count(F.lit(1)).alias("loans"), F.sum("overdue").alias("overdue_loans"))
    genres = lib.books.join(lib.genres, "genre_id").select("book_id", "genre_name")
    cells = loans.join(lib.members.select("member_id", "membership_type"), "member_id", "left").join(genres, "book_id", "left")
    segments = cells.cube(*ATTRIBUTES).agg(
        F.sum("loans").alias("loans"), F.sum("overdue_loans").alias("overdue_loans"), *[F.grouping(a).alias(f"any_{a}") for a in ATTRIBUTES]
    )
    fixed = F.concat_ws(",", *[F.when(F.col(f"any_{a}") == 0, a) for a in ATTRIBUTES])
    segments = segments.where("loans > 0").select(
        fixed.alias("fixed_attributes"), *ATTRIBUTES, "loans", "overdue_loans", percent(F.col("overdue_loans"), F.col("loans")).alias("overdue_percent")
    )
    average = cells.agg(percent(F.sum("overdue_loans"), F.sum("loans")).alias("average"))
    return segments.join(F.broadcast(average)).select("*", (F.col("overdue_percent") - F.col("average")).cast("decimal(10,2)").alias("above_average")).drop("average")


OVERDUE_SEGMENTS_SQL = f"""
WITH l AS (
  SELECT m.membership_type, g.genre_name, CAST(l.due_date - l.loan_date AS INTEGER) AS loan_days, CAST(dayofweek(l.loan_date) AS INTEGER) AS weekday,
         coalesce(l.return_date > l.due_date OR (l.return_date IS NULL AND l.due_date < DATE '2025-10-01'), false) AS late
  FROM book_loans l LEFT JOIN members m ON m.member_id = l.member_id
  LEFT JOIN books b ON b.book_id = l.book_id LEFT JOIN genres g ON g.genre_id = b.genre_id),
s AS (
  SELECT concat_ws(',', CASE WHEN grouping(membership_type) = 0 THEN 'membership_type' END, CASE WHEN grouping(genre_name) = 0 THEN 'genre_name' END,
                   CASE WHEN grouping(loan_days) = 0 THEN 'loan_days' END, CASE WHEN grouping(weekday) = 0 THEN 'weekday' END) AS fixed_attributes,
         membership_type, genre_name, loan_days, weekday, count(*) AS loans, count(*) FILTER (late) AS overdue_loans
  FROM l GROUP BY CUBE (membership_type, genre_name, loan_days, weekday) HAVING count(*) > 0)
SELECT *, {pct('overdue_loans', 'loans')} AS overdue_percent,
       CAST({pct('overdue_loans', 'loans')} - (SELECT {pct('overdue_loans', 'loans')} FROM s WHERE fixed_attributes = '') AS DECIMAL(10,2)) AS above_average
FROM s
"""
