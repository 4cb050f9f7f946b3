"""Measures and small visuals of the BI report, built on the dashboard datasets.

Three have published formulas (reviews per member name, membership progress bars, index within
rating); the rest are visuals the report names (top authors, weekday matrix, stock-out rate, loans
per publication year, genre demand, availability what-if, membership growth, payment mix and the
review card), given a formula here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import date_lit, percent, price_decimal, weighted_mean
from ..functions.sqltext import AS_OF_SQL, mean_int, mean_price, pct
from ..sources.tables import Library
from . import dashboard
from .ordering import ordered_index


def reviews_by_member_name(lib: Library, as_of, days: int = 180) -> DataFrame:
    """Recent reviews, each with the number of recent reviews under the same member name.

    Counted with a group-by and joined back on the name (NULL names form one group) instead of
    a window, so a common name is a partial aggregate rather than one task holding its rows.
    """
    rows = dashboard.recent_reviews(lib, as_of, days)
    per_name = rows.groupBy(F.col("member_name").alias("_name")).agg(
        F.count(F.lit(1)).alias("total_reviews_by_member")
    )
    return rows.join(per_name, rows["member_name"].eqNullSafe(per_name["_name"])).drop("_name")


REVIEWS_BY_MEMBER_NAME_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY member_name) AS total_reviews_by_member
FROM ({dashboard.RECENT_REVIEWS_SQL}) t
"""


def completion_progress(lib: Library, as_of) -> DataFrame:
    """member_id and membership progress in percent, as the member table computes it."""
    term = F.datediff("expiry_date", "join_date")
    progress = F.when(
        term != 0, percent(F.datediff(date_lit(as_of), F.col("join_date")), term, out="decimal(20,2)")
    )
    return lib.members.select("member_id", progress.alias("completion_progress"))


def membership_progress_bars(lib: Library, as_of, width: int = 260) -> DataFrame:
    """Bar width (``width`` x progress / 100, unclamped) and a whole-percent label per member."""
    p = F.coalesce(F.col("completion_progress"), F.lit(0).cast("decimal(20,2)"))
    return completion_progress(lib, as_of).select(
        "member_id",
        (F.lit(float(width)) * p.cast("double") / F.lit(100.0)).alias("bar_width"),
        F.concat(F.round(p, 0).cast("decimal(20,0)").cast("string"), F.lit("%")).alias("label"),
    )


MEMBERSHIP_PROGRESS_BARS_SQL = f"""
WITH p AS (SELECT member_id,
                  coalesce(CASE WHEN expiry_date - join_date <> 0
                                THEN {pct(f'({AS_OF_SQL} - join_date)', '(expiry_date - join_date)', 'DECIMAL(20,2)')}
                           END, 0) AS p
           FROM members)
SELECT member_id, 260.0 * CAST(p AS DOUBLE) / 100.0 AS bar_width,
       CAST(CAST(round(p, 0) AS DECIMAL(20,0)) AS VARCHAR) || '%' AS label
FROM p
"""


def review_index_within_rating(lib: Library, as_of, days: int = 180) -> DataFrame:
    """Recent reviews numbered within their rating by review_id (1 + smaller ids of that rating)."""
    rows = dashboard.recent_review_rows(lib, as_of, days).select("review_id", "rating")
    indexed = ordered_index(rows, [F.col("review_id").asc()], keys=["rating"], name="index_by_id")
    return indexed.select("review_id", "rating", F.col("index_by_id").cast("int").alias("index_by_id"))


REVIEW_INDEX_WITHIN_RATING_SQL = f"""
SELECT review_id, rating, CAST(row_number() OVER (PARTITION BY rating ORDER BY review_id) AS INTEGER) AS index_by_id
FROM ({dashboard.RECENT_REVIEWS_ROWS_SQL}) t
"""


def review_page(lib: Library, as_of, rating: int = 5, index: int = 1, days: int = 180) -> DataFrame:
    """The ``index``-th most recent review of the chosen star rating, or no row.

    The rating filter is applied before the numbering (it is the numbering's group key), so only
    that rating's reviews are ranked.
    """
    rows = dashboard.recent_review_rows(lib, as_of, days).where(F.col("rating") == rating)
    indexed = ordered_index(
        rows, [F.col("review_date").desc_nulls_last(), F.col("review_id").asc()], keys=["rating"], name="review_index"
    )
    return indexed.where(F.col("review_index") == index).select(
        "member_name", "review_id", "rating", "comments", F.col("review_index").cast("int").alias("review_index")
    )


REVIEW_PAGE_SQL = f"SELECT * FROM ({dashboard.RECENT_REVIEWS_SQL}) t WHERE rating = 5 AND review_index = 1"


def top_authors(lib: Library, genres: Sequence[str] | None = None, n: int = 5) -> DataFrame:
    """The ``n`` authors with most loans, optionally only counting the named genres."""
    pairs = dashboard.author_genre_loans(lib)
    if genres is not None:
        pairs = pairs.where(F.col("genre_name").isin(list(genres)))
    return (
        pairs.groupBy("author_id", "author_name")
        .agg(F.sum("total_loans").cast("long").alias("total_loans"))
        .orderBy(F.desc("total_loans"), "author_id")
        .limit(n)
    )


TOP_AUTHORS_SQL = f"""
SELECT author_id, author_name, CAST(sum(total_loans) AS BIGINT) AS total_loans
FROM ({dashboard.AUTHOR_GENRE_LOANS_SQL}) t GROUP BY author_id, author_name
ORDER BY total_loans DESC, author_id LIMIT 5
"""

#: Output column per weekday, Sunday first (``dayofweek`` 1-7).
WEEKDAY_COLUMNS = ("sun", "mon_day", "tue", "wed", "thu", "fri", "sat")


def weekly_loan_matrix(lib: Library) -> DataFrame:
    """Loans per month of year (rows) and weekday (columns), all years together.

    One aggregation with a conditional count per weekday; no pivot pass is needed because the
    seven columns are known.
    """
    loans = lib.book_loans.where(F.col("loan_date").isNotNull())
    dow = F.dayofweek("loan_date")
    aggs = [F.count_if(dow == i + 1).alias(c) for i, c in enumerate(WEEKDAY_COLUMNS)]
    per_month = loans.groupBy(F.month("loan_date").alias("m")).agg(*aggs)
    label = F.make_date(F.lit(2000), F.col("m"), F.lit(1))
    return per_month.select(
        F.lpad(F.col("m").cast("string"), 2, "0").alias("mon_index"),
        F.date_format(label, "MMM").alias("mon"),
        *WEEKDAY_COLUMNS,
    )


WEEKLY_LOAN_MATRIX_SQL = "SELECT strftime(make_date(2000, m, 1), '%m') AS mon_index, strftime(make_date(2000, m, 1), '%b') AS mon, " + ", ".join(
    f"count(*) FILTER (WHERE d = {i}) AS {c}" for i, c in enumerate(WEEKDAY_COLUMNS)
) + """
FROM (SELECT month(loan_date) AS m, dayofweek(loan_date) AS d FROM book_loans WHERE loan_date IS NOT NULL) t GROUP BY m
"""


def stock_out_rate(lib: Library) -> DataFrame:
    """Books, books with no available copy, and their percentage."""
    avail = dashboard.book_availability(lib)
    row = avail.agg(
        F.count(F.lit(1)).alias("books"), F.count_if(F.col("available_copies") <= 0).alias("stocked_out")
    )
    return row.select("books", "stocked_out", percent(F.col("stocked_out"), F.col("books")).alias("rate"))


STOCK_OUT_RATE_SQL = f"""
WITH a AS ({dashboard.BOOK_AVAILABILITY_SQL}),
c AS (SELECT count(*) AS books, count(*) FILTER (WHERE available_copies <= 0) AS stocked_out FROM a)
SELECT books, stocked_out, {pct('stocked_out', 'books')} AS rate FROM c
"""


def loans_by_published_year(lib: Library, target: int = 1000) -> DataFrame:
    """Loans per publication year of existing books and the gap to ``target``."""
    per_book = lib.book_loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("n"))
    per_year = (
        per_book.join(lib.books.select("book_id", "published_year"), "book_id")
        .groupBy("published_year")
        .agg(F.sum("n").cast("long").alias("total_loans"))
    )
    return per_year.select("published_year", "total_loans", (F.lit(target) - F.col("total_loans")).alias("gap"))


LOANS_BY_PUBLISHED_YEAR_SQL = """
SELECT b.published_year, count(*) AS total_loans, 1000 - count(*) AS gap
FROM book_loans l JOIN books b ON l.book_id = b.book_id GROUP BY b.published_year
"""


def genre_demand(lib: Library) -> DataFrame:
    """Per genre: loans of its books, exact mean book price and exact mean review rating."""
    loans = lib.book_loans.groupBy("book_id").agg(F.count(F.lit(1)).alias("n_loans"))
    ratings = lib.reviews.groupBy("book_id").agg(
        F.sum(F.col("rating").cast("decimal(10,0)")).alias("rs"), F.count("rating").alias("rn")
    )
    per_book = lib.books.select("book_id", "genre_id", price_decimal().alias("p"))
    per_book = per_book.join(loans, "book_id", "left").join(ratings, "book_id", "left")
    per_genre = per_book.groupBy("genre_id").agg(
        F.sum("n_loans").alias("n_loans"),
        F.sum("p").alias("ps"),
        F.count("p").alias("pn"),
        F.sum("rs").alias("rs"),
        F.sum("rn").alias("rn"),
    )
    return lib.genres.join(per_genre, "genre_id", "left").select(
        "genre_id",
        "genre_name",
        F.coalesce(F.col("n_loans"), F.lit(0)).cast("long").alias("total_loans"),
        weighted_mean(F.col("ps"), F.col("pn"), out="decimal(20,2)").alias("avg_price"),
        weighted_mean(F.col("rs"), F.col("rn"), out="decimal(10,2)").alias("avg_rating"),
    )


GENRE_DEMAND_SQL = f"""
WITH l AS (SELECT b.genre_id, count(*) AS n FROM book_loans x JOIN books b ON x.book_id = b.book_id GROUP BY 1),
p AS (SELECT genre_id, {mean_price('price')} AS avg_price FROM books GROUP BY 1),
r AS (SELECT b.genre_id, {mean_int('x.rating')} AS avg_rating FROM reviews x JOIN books b ON x.book_id = b.book_id GROUP BY 1)
SELECT g.genre_id, g.genre_name, CAST(coalesce(l.n, 0) AS BIGINT) AS total_loans, p.avg_price, r.avg_rating
FROM genres g LEFT JOIN l ON l.genre_id = g.genre_id LEFT JOIN p ON p.genre_id = g.genre_id
LEFT JOIN r ON r.genre_id = g.genre_id
"""


def availability_what_if(lib: Library) -> DataFrame:
    """Per book asked for in the day's borrow requests: requested copies, availability, shortfall."""
    asked = (
        lib.desk_requests.where((F.col("kind") == "borrow") & F.col("book_id").isNotNull())
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("requested"))
    )
    avail = dashboard.book_availability(lib).select("book_id", "available_copies")
    j = asked.join(avail, "book_id", "left")
    a, r = F.col("available_copies"), F.col("requested")
    return j.select(
        "book_id",
        "requested",
        "available_copies",
        (a >= r).alias("can_meet"),
        F.when(a.isNotNull(), F.greatest(r - a, F.lit(0))).cast("long").alias("shortfall"),
    )


AVAILABILITY_WHAT_IF_SQL = f"""
WITH q AS (SELECT book_id, count(*) AS requested FROM desk_requests WHERE kind = 'borrow' AND book_id IS NOT NULL GROUP BY 1),
a AS ({dashboard.BOOK_AVAILABILITY_SQL})
SELECT q.book_id, q.requested, a.available_copies, a.available_copies >= q.requested AS can_meet,
       CAST(CASE WHEN a.available_copies IS NOT NULL THEN greatest(q.requested - a.available_copies, 0) END AS BIGINT)
         AS shortfall
FROM q LEFT JOIN a ON q.book_id = a.book_id
"""


def membership_growth(lib: Library) -> DataFrame:
    """New members per join month and the running total.

    The running total is a window over the monthly aggregate, one row per calendar month: its
    size follows the calendar, not the member count.
    """
    per_month = (
        lib.members.where(F.col("join_date").isNotNull())
        .groupBy(F.date_format("join_date", "yyyy-MM").alias("join_month"))
        .agg(F.count(F.lit(1)).alias("new_members"))
    )
    upto = Window.orderBy("join_month").rowsBetween(Window.unboundedPreceding, 0)
    return per_month.withColumn("cumulative_members", F.sum("new_members").over(upto).cast("long"))


MEMBERSHIP_GROWTH_SQL = """
SELECT join_month, new_members, CAST(sum(new_members) OVER (ORDER BY join_month) AS BIGINT) AS cumulative_members
FROM (SELECT strftime(join_date, '%Y-%m') AS join_month, count(*) AS new_members
      FROM members WHERE join_date IS NOT NULL GROUP BY 1) t
"""


def payment_mix(lib: Library) -> DataFrame:
    """Per month and payment type: payments, amount and share of the month's payments."""
    groups = (
        lib.payments.where(F.col("payment_date").isNotNull())
        .groupBy(F.date_format("payment_date", "yyyy-MM").alias("pay_month"), "payment_type")
        .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount").cast("decimal(20,2)").alias("amount"))
    )
    month_total = groups.groupBy("pay_month").agg(F.sum("payments").alias("_month"))
    return groups.join(month_total, "pay_month").select(
        "pay_month", "payment_type", "payments", "amount",
        percent(F.col("payments"), F.col("_month")).alias("share"),
    )


PAYMENT_MIX_SQL = f"""
WITH g AS (SELECT strftime(payment_date, '%Y-%m') AS pay_month, payment_type, count(*) AS payments,
                  CAST(sum(amount) AS DECIMAL(20,2)) AS amount
           FROM payments WHERE payment_date IS NOT NULL GROUP BY 1, 2)
SELECT pay_month, payment_type, payments, amount,
       {pct('payments', 'sum(payments) OVER (PARTITION BY pay_month)')} AS share
FROM g
"""
