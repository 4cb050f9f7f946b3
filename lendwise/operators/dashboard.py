"""Dashboard datasets: the tables the BI report imports, one function per visual.

Each function takes a ``Library`` (and ``as_of`` where the figure depends on the day) and returns
a lazy DataFrame with the dataset's columns and types. Fact tables are aggregated per key before
they meet a dimension, so no join multiplies fact rows. Where the dashboard's own join multiplies
rows (a book's loans times its reviews, a member's loans times payments), the multiplier is
applied arithmetically to per-key aggregates; the row product is never built.

Each ``*_SQL`` constant states the same dataset in DuckDB SQL over tables of the same names, at
``as_of`` 2025-10-01; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import (
    exact_mean,
    full_name,
    is_open,
    is_overdue,
    months_back,
    percent,
    positive_part_or_one,
    weighted_mean,
    date_lit,
)
from ..functions.sqltext import AS_OF_SQL, OVERDUE_SQL, mean_cents, mean_int, pct
from ..sources.tables import Library


def _dec(col: str, p: int = 10) -> F.Column:
    return F.col(col).cast(f"decimal({p},0)")


# ---------------------------------------------------------------------------------------------
# Loan aggregates shared by several datasets


def _as_of_key(as_of) -> str:
    return str(as_of.isoformat() if hasattr(as_of, "isoformat") else as_of)


def book_loan_stats(lib: Library) -> DataFrame:
    """Per book_id with loans: n_loans, n_open, next_due (earliest due date of its open loans),
    fine_sum (NULL when every fine is NULL)."""

    def build() -> DataFrame:
        return lib.book_loans.groupBy("book_id").agg(
            F.count(F.lit(1)).alias("n_loans"),
            F.count_if(is_open()).alias("n_open"),
            F.min(F.when(is_open(), F.col("due_date"))).alias("next_due"),
            F.sum("fine").alias("fine_sum"),
        )

    return lib.derived("book_loan_stats", build)


def loan_date_stats(lib: Library) -> DataFrame:
    """Per (loan_date, due_date), NULLs as their own values: n, n_returned, n_open and n_late
    (returned after the due date). Overdue at any ``as_of`` is ``n_late`` plus ``n_open`` of
    the rows due before it, so the aggregate does not depend on the day. It holds one row per
    loan day and loan period, a few thousand rows however many loans there are."""

    def build() -> DataFrame:
        return lib.book_loans.groupBy("loan_date", "due_date").agg(
            F.count(F.lit(1)).alias("n"),
            F.count("return_date").alias("n_returned"),
            F.count_if(is_open()).alias("n_open"),
            F.count_if(F.col("return_date") > F.col("due_date")).alias("n_late"),
        )

    return lib.derived("loan_date_stats", build)


def _overdue_in(as_of) -> F.Column:
    """Overdue loans of a ``loan_date_stats`` row at ``as_of``."""
    due_passed = F.coalesce(F.col("due_date") < date_lit(as_of), F.lit(False))
    return F.col("n_late") + F.when(due_passed, F.col("n_open")).otherwise(F.lit(0))


def member_loan_stats(lib: Library, as_of) -> DataFrame:
    """Per member_id (NULL a row of its own): n_loans and n_overdue at ``as_of``."""

    def build() -> DataFrame:
        return lib.book_loans.groupBy("member_id").agg(
            F.count(F.lit(1)).alias("n_loans"), F.count_if(is_overdue(as_of)).alias("n_overdue")
        )

    return lib.derived(f"member_loan_stats@{_as_of_key(as_of)}", build)


# ---------------------------------------------------------------------------------------------
# Headline cards


#: How ``books.stock`` is read: copies the library owns (the reports' reading, the default) or
#: copies on the shelf (the circulation operators' reading, where lending already lowered it).
STOCK_OWNED, STOCK_SHELF = "owned", "shelf"


def kpi_cards(lib: Library, as_of, stock_is: str = STOCK_OWNED) -> DataFrame:
    """One row of headline figures: loans by state, revenue, copies, staff, salary, ratings.

    With ``stock_is="shelf"`` the stock already excludes lent copies, so it is the available count.
    """
    loans = loan_date_stats(lib).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_loans"),
        F.coalesce(F.sum("n_returned"), F.lit(0)).cast("long").alias("returned_loans"),
        F.coalesce(F.sum("n_open"), F.lit(0)).cast("long").alias("active_loans"),
        F.coalesce(F.sum(_overdue_in(as_of)), F.lit(0)).cast("long").alias("overdue_loans"),
    )
    revenue = lib.payments.agg(F.sum("amount").cast("decimal(20,2)").alias("total_revenue"))
    copies = lib.books.agg(F.sum("stock").cast("long").alias("total_books"))
    staff = lib.staff.agg(
        F.count(F.lit(1)).alias("total_staff"),
        exact_mean("salary", out="decimal(20,2)").alias("avg_salary"),
    )
    reviews = lib.reviews.agg(
        exact_mean(_dec("rating"), out="decimal(10,2)").alias("avg_rating"),
        F.count(F.lit(1)).alias("total_reviews"),
    )
    row = loans.crossJoin(revenue).crossJoin(copies).crossJoin(staff).crossJoin(reviews)
    return row.select(
        "total_loans",
        "returned_loans",
        "active_loans",
        "overdue_loans",
        percent(F.col("overdue_loans"), F.col("total_loans")).alias("overdue_in_percent"),
        "total_revenue",
        (F.col("total_books") - (F.col("active_loans") if stock_is == STOCK_OWNED else F.lit(0)))
        .alias("available_copies"),
        "total_books",
        "total_staff",
        "avg_salary",
        "avg_rating",
        "total_reviews",
    )


KPI_CARDS_SQL = f"""
WITH l AS (
  SELECT count(*) AS total_loans, count(return_date) AS returned_loans,
         count(*) FILTER (WHERE return_date IS NULL) AS active_loans,
         count(*) FILTER (WHERE {OVERDUE_SQL}) AS overdue_loans
  FROM book_loans),
p AS (SELECT CAST(sum(amount) AS DECIMAL(20,2)) AS total_revenue FROM payments),
b AS (SELECT CAST(sum(stock) AS BIGINT) AS total_books FROM books),
s AS (SELECT count(*) AS total_staff, {mean_cents('salary')} AS avg_salary FROM staff),
r AS (SELECT {mean_int('rating')} AS avg_rating, count(*) AS total_reviews FROM reviews)
SELECT total_loans, returned_loans, active_loans, overdue_loans,
       {pct('overdue_loans', 'total_loans')} AS overdue_in_percent,
       total_revenue, total_books - active_loans AS available_copies, total_books,
       total_staff, avg_salary, avg_rating, total_reviews
FROM l, p, b, s, r
"""


# ---------------------------------------------------------------------------------------------
# Stock


def _open_loans_per_book(lib: Library) -> DataFrame:
    return book_loan_stats(lib).where(F.col("n_open") > 0).select(
        "book_id", F.col("n_open").alias("active_loans"), F.col("next_due").alias("next_available_date")
    )


def _availability(books: DataFrame, stock_is: str = STOCK_OWNED) -> tuple[F.Column, F.Column]:
    lent = F.coalesce(F.col("active_loans"), F.lit(0)) if stock_is == STOCK_OWNED else F.lit(0)
    available = (F.col("stock") - lent).cast("long")
    risk = F.when(
        F.col("stock") > 0, percent(F.col("available_copies"), F.col("stock"))
    ).otherwise(F.lit(0).cast("decimal(10,2)"))
    return available, risk


def stock_outs(lib: Library, corrected: bool = False, stock_is: str = STOCK_OWNED) -> DataFrame:
    """Books with no copy available, with open loans, pending reservations and next due date.

    As the dashboard computes it, ``active_reservations`` is the pending count times the open
    loan count, and NULL for a book without open loans; ``corrected=True`` counts each pending
    reservation once.
    """
    opened = _open_loans_per_book(lib)
    pending = (
        lib.reservations.where(F.col("status") == "Pending")
        .groupBy("book_id")
        .agg(F.count(F.lit(1)).alias("pending"))
    )
    books = lib.books.select("book_id", "title", "stock").join(opened, "book_id", "left")
    available, _ = _availability(books, stock_is)
    books = books.withColumn("available_copies", available).where(F.col("available_copies") <= 0)
    _, risk = _availability(books, stock_is)
    books = books.join(pending, "book_id", "left")
    if corrected:
        reservations = F.coalesce(F.col("pending"), F.lit(0)).cast("long")
    else:
        reservations = F.when(
            F.col("active_loans").isNotNull(), F.coalesce(F.col("pending"), F.lit(0)) * F.col("active_loans")
        ).cast("long")
    return books.select(
        "book_id",
        "title",
        "stock",
        F.coalesce(F.col("active_loans"), F.lit(0)).cast("long").alias("active_loans"),
        "available_copies",
        risk.alias("stock_out_risk_percentage"),
        reservations.alias("active_reservations"),
        "next_available_date",
    )


def _stock_outs_sql(corrected: bool) -> str:
    res = "coalesce(p.pending, 0)" if corrected else (
        "CASE WHEN o.active_loans IS NOT NULL THEN coalesce(p.pending, 0) * o.active_loans END")
    return f"""
WITH o AS (SELECT book_id, count(*) AS active_loans, min(due_date) AS next_available_date
           FROM book_loans WHERE return_date IS NULL GROUP BY book_id),
p AS (SELECT book_id, count(*) AS pending FROM reservations WHERE status = 'Pending' GROUP BY book_id),
b AS (SELECT b.book_id, b.title, b.stock, coalesce(o.active_loans, 0) AS active_loans,
             CAST(b.stock - coalesce(o.active_loans, 0) AS BIGINT) AS available_copies,
             o.active_loans AS open_n, o.next_available_date
      FROM books b LEFT JOIN o ON b.book_id = o.book_id)
SELECT b.book_id, b.title, b.stock, CAST(b.active_loans AS BIGINT) AS active_loans, b.available_copies,
       CASE WHEN b.stock > 0 THEN {pct('b.available_copies', 'b.stock')} ELSE CAST(0 AS DECIMAL(10,2)) END
         AS stock_out_risk_percentage,
       CAST({res.replace('o.active_loans', 'b.open_n')} AS BIGINT) AS active_reservations,
       b.next_available_date
FROM b LEFT JOIN p ON b.book_id = p.book_id
WHERE b.available_copies <= 0
"""


STOCK_OUTS_SQL = _stock_outs_sql(False)
STOCK_OUTS_CORRECTED_SQL = _stock_outs_sql(True)


def book_availability(lib: Library, stock_is: str = STOCK_OWNED) -> DataFrame:
    """Every book with author, genre, copies available and percent available."""
    books = lib.books.join(_open_loans_per_book(lib).drop("next_available_date"), "book_id", "left")
    available, _ = _availability(books, stock_is)
    books = books.withColumn("available_copies", available)
    _, risk = _availability(books, stock_is)
    books = books.withColumn("stock_out_risk_percentage", risk)
    authors = lib.authors.select("author_id", "author_name")
    genres = F.broadcast(lib.genres.select("genre_id", "genre_name"))
    return (
        books.join(authors, "author_id", "left")
        .join(genres, "genre_id", "left")
        .select("book_id", "title", "author_name", "genre_name", "available_copies", "stock_out_risk_percentage")
    )


BOOK_AVAILABILITY_SQL = f"""
WITH o AS (SELECT book_id, count(*) AS active_loans FROM book_loans WHERE return_date IS NULL GROUP BY book_id),
b AS (SELECT b.*, CAST(b.stock - coalesce(o.active_loans, 0) AS BIGINT) AS available_copies
      FROM books b LEFT JOIN o ON b.book_id = o.book_id)
SELECT b.book_id, b.title, a.author_name, g.genre_name, b.available_copies,
       CASE WHEN b.stock > 0 THEN {pct('b.available_copies', 'b.stock')} ELSE CAST(0 AS DECIMAL(10,2)) END
         AS stock_out_risk_percentage
FROM b LEFT JOIN authors a ON b.author_id = a.author_id LEFT JOIN genres g ON b.genre_id = g.genre_id
"""


# ---------------------------------------------------------------------------------------------
# Members


def member_activity(lib: Library, as_of, corrected: bool = False) -> DataFrame:
    """Every member with membership progress, remaining days, loan, payment and overdue totals.

    As the dashboard's two left joins compute it, loan and overdue counts are multiplied by the
    member's payment count and the payment sum by the loan count (each at least 1);
    ``corrected=True`` reports the true totals.
    """
    loans = member_loan_stats(lib, as_of)
    pays = lib.payments.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("n_pay"), F.sum("amount").alias("pay_sum")
    )
    m = lib.members.select("member_id", "first_name", "last_name", "join_date", "expiry_date")
    m = m.join(loans, "member_id", "left").join(pays, "member_id", "left")
    n_loans = F.coalesce(F.col("n_loans"), F.lit(0))
    n_overdue = F.coalesce(F.col("n_overdue"), F.lit(0))
    if corrected:
        total_loans, overdue, paid = n_loans, n_overdue, F.col("pay_sum").cast("decimal(20,2)")
    else:
        p_plus, l_plus = positive_part_or_one(F.col("n_pay")), positive_part_or_one(F.col("n_loans"))
        total_loans = n_loans * p_plus
        overdue = n_overdue * p_plus
        paid = (F.col("pay_sum") * l_plus.cast("decimal(20,0)")).cast("decimal(30,2)")
    term = F.datediff("expiry_date", "join_date")
    progress = F.when(term != 0, percent(F.datediff(date_lit(as_of), F.col("join_date")), term, out="decimal(20,2)"))
    return m.select(
        "member_id",
        full_name().alias("member_name"),
        "join_date",
        progress.alias("completion_progress"),
        F.datediff(F.col("expiry_date"), date_lit(as_of)).alias("remaining_days"),
        total_loans.cast("long").alias("total_loans"),
        paid.alias("total_payments"),
        overdue.cast("long").alias("overdue_count"),
    )


def _member_activity_sql(corrected: bool) -> str:
    if corrected:
        tl, oc, tp = ("coalesce(l.n_loans, 0)", "coalesce(l.n_overdue, 0)", "CAST(p.pay_sum AS DECIMAL(20,2))")
    else:
        tl = "coalesce(l.n_loans, 0) * greatest(coalesce(p.n_pay, 0), 1)"
        oc = "coalesce(l.n_overdue, 0) * greatest(coalesce(p.n_pay, 0), 1)"
        tp = "CAST(p.pay_sum * greatest(coalesce(l.n_loans, 0), 1) AS DECIMAL(30,2))"
    term = "(m.expiry_date - m.join_date)"
    return f"""
WITH l AS (SELECT member_id, count(*) AS n_loans, count(*) FILTER (WHERE {OVERDUE_SQL}) AS n_overdue
           FROM book_loans GROUP BY member_id),
p AS (SELECT member_id, count(*) AS n_pay, sum(amount) AS pay_sum FROM payments GROUP BY member_id)
SELECT m.member_id, m.first_name || ' ' || m.last_name AS member_name, m.join_date,
       CASE WHEN {term} <> 0 THEN {pct(f'({AS_OF_SQL} - m.join_date)', term, 'DECIMAL(20,2)')} END
         AS completion_progress,
       CAST(m.expiry_date - {AS_OF_SQL} AS INTEGER) AS remaining_days,
       CAST({tl} AS BIGINT) AS total_loans, {tp} AS total_payments, CAST({oc} AS BIGINT) AS overdue_count
FROM members m LEFT JOIN l ON m.member_id = l.member_id LEFT JOIN p ON m.member_id = p.member_id
"""


MEMBER_ACTIVITY_SQL = _member_activity_sql(False)
MEMBER_ACTIVITY_CORRECTED_SQL = _member_activity_sql(True)


def member_kpis(lib: Library, as_of, months: int = 6, corrected: bool = False) -> DataFrame:
    """Members who joined in the last ``months`` months, and the mean payment of known members.

    As the dashboard labels it, the "revenue per member" is a mean per payment;
    ``corrected=True`` divides the total paid by the number of members instead.
    """
    new = lib.members.agg(
        F.count_if(F.col("join_date") > months_back(as_of, months)).alias("new_members_last_6_months")
    )
    known = lib.payments.join(lib.members.select("member_id"), "member_id", "left_semi")
    if corrected:
        total = known.agg(F.sum("amount").alias("s"))
        n = lib.members.agg(F.count(F.lit(1)).alias("n"))
        avg = total.crossJoin(n).select(weighted_mean(F.col("s"), F.col("n"), out="decimal(20,2)").alias("avg_revenue_per_member"))
    else:
        avg = known.agg(exact_mean("amount", out="decimal(20,2)").alias("avg_revenue_per_member"))
    return new.crossJoin(avg)


MEMBER_KPIS_SQL = f"""
SELECT (SELECT count(*) FROM members WHERE join_date > {AS_OF_SQL} - INTERVAL 6 MONTH) AS new_members_last_6_months,
       (SELECT {mean_cents('amount')} FROM payments WHERE member_id IN (SELECT member_id FROM members))
         AS avg_revenue_per_member
"""


def membership_types_distribution(lib: Library) -> DataFrame:
    """Number of members of each membership type, compared exactly."""
    return lib.members.groupBy("membership_type").agg(F.count(F.lit(1)).alias("members_count")).select(
        "members_count", "membership_type"
    )


MEMBERSHIP_TYPES_DISTRIBUTION_SQL = """
SELECT count(*) AS members_count, membership_type FROM members GROUP BY membership_type
"""


# ---------------------------------------------------------------------------------------------
# Books and genres


def _loans_per_book(lib: Library) -> DataFrame:
    return book_loan_stats(lib).select("book_id", "n_loans")


def price_vs_loan(lib: Library) -> DataFrame:
    """Loan count of every book next to its price and genre name."""
    genres = F.broadcast(lib.genres.select("genre_id", "genre_name"))
    return (
        lib.books.join(_loans_per_book(lib), "book_id", "left")
        .join(genres, "genre_id", "left")
        .select(
            "book_id", "title", "price", "genre_name",
            F.coalesce(F.col("n_loans"), F.lit(0)).cast("long").alias("total_loans"),
        )
    )


PRICE_VS_LOAN_SQL = """
WITH l AS (SELECT book_id, count(*) AS n FROM book_loans GROUP BY book_id)
SELECT b.book_id, b.title, b.price, g.genre_name, CAST(coalesce(l.n, 0) AS BIGINT) AS total_loans
FROM books b LEFT JOIN l ON b.book_id = l.book_id LEFT JOIN genres g ON b.genre_id = g.genre_id
"""


def genre_slicer(lib: Library) -> DataFrame:
    """The genre list that drives the genre filter, unchanged."""
    return lib.genres.select("genre_id", "genre_name")


GENRE_SLICER_SQL = "SELECT genre_id, genre_name FROM genres"


def author_genre_loans(lib: Library) -> DataFrame:
    """Loans per (author, genre) pair, highest first, no row limit.

    Loans are counted per book first, so the join to books carries one row per book instead of
    one per loan; a hot book then costs nothing extra.
    """
    per_book = _loans_per_book(lib).join(lib.books.select("book_id", "author_id", "genre_id"), "book_id")
    pairs = per_book.groupBy("author_id", "genre_id").agg(F.sum("n_loans").cast("long").alias("total_loans"))
    genres = F.broadcast(lib.genres.select("genre_id", "genre_name"))
    return (
        pairs.join(lib.authors.select("author_id", "author_name"), "author_id")
        .join(genres, "genre_id")
        .select("total_loans", "author_name", "genre_name", "author_id", "genre_id")
        .orderBy(F.desc("total_loans"), "author_id", "genre_id")
    )


AUTHOR_GENRE_LOANS_SQL = """
SELECT count(*) AS total_loans, a.author_name, g.genre_name, a.author_id, g.genre_id
FROM book_loans l JOIN books b ON l.book_id = b.book_id JOIN authors a ON b.author_id = a.author_id
JOIN genres g ON b.genre_id = g.genre_id
GROUP BY a.author_id, g.genre_id, a.author_name, g.genre_name
"""


def payment_type_counts(lib: Library) -> DataFrame:
    """Number of payments (rows, not amounts) of each payment type, compared exactly."""
    return lib.payments.groupBy("payment_type").agg(F.count(F.lit(1)).alias("payments")).select(
        "payments", "payment_type"
    )


PAYMENT_TYPE_COUNTS_SQL = "SELECT count(*) AS payments, payment_type FROM payments GROUP BY payment_type"


def _ratings_per_book(lib: Library) -> DataFrame:
    return lib.reviews.groupBy("book_id").agg(
        F.sum(F.col("rating").cast("decimal(10,0)")).alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.count(F.lit(1)).alias("n_reviews"),
    )


def average_rating_per_genre(lib: Library) -> DataFrame:
    """Mean review rating of each genre that has reviewed books."""
    per_genre = (
        _ratings_per_book(lib)
        .join(lib.books.select("book_id", "genre_id"), "book_id")
        .groupBy("genre_id")
        .agg(F.sum("rating_sum").alias("s"), F.sum("rating_n").alias("n"))
    )
    genres = F.broadcast(lib.genres.select("genre_id", "genre_name"))
    return per_genre.join(genres, "genre_id").select(
        weighted_mean(F.col("s"), F.col("n"), out="decimal(10,2)").alias("avg_rating"), "genre_name", "genre_id"
    )


AVERAGE_RATING_PER_GENRE_SQL = f"""
SELECT {mean_int('r.rating')} AS avg_rating, g.genre_name, g.genre_id
FROM reviews r JOIN books b ON r.book_id = b.book_id JOIN genres g ON b.genre_id = g.genre_id
GROUP BY g.genre_id, g.genre_name
"""


def genre_reviews(lib: Library) -> DataFrame:
    """Every genre name with its mean review rating and its number of reviews."""
    per_genre = (
        _ratings_per_book(lib)
        .join(lib.books.select("book_id", "genre_id"), "book_id")
        .groupBy("genre_id")
        .agg(F.sum("rating_sum").alias("s"), F.sum("rating_n").alias("n"), F.sum("n_reviews").alias("r"))
    )
    named = lib.genres.select("genre_id", "genre_name").join(per_genre, "genre_id", "left")
    return named.groupBy("genre_name").agg(
        weighted_mean(F.sum("s"), F.sum("n"), out="decimal(10,2)").alias("avg_rating"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("reviewers"),
    )


GENRE_REVIEWS_SQL = f"""
SELECT g.genre_name, {mean_int('r.rating')} AS avg_rating, count(r.review_id) AS reviewers
FROM genres g LEFT JOIN books b ON b.genre_id = g.genre_id LEFT JOIN reviews r ON r.book_id = b.book_id
GROUP BY g.genre_name
"""


def genre_rating_vs_fine(lib: Library) -> DataFrame:
    """Every genre name with the mean rating and total fines of its books, as the join computes it.

    The dashboard joins each book to its loans and to its reviews, so a book contributes
    loans x reviews rows: a rating counts once per loan and a fine once per review (a missing
    side counting as one row). The weights are applied to per-book aggregates.
    """
    loans = book_loan_stats(lib).select("book_id", "n_loans", "fine_sum")
    per_book = (
        lib.books.select("book_id", "genre_id")
        .join(loans, "book_id", "left")
        .join(_ratings_per_book(lib), "book_id", "left")
    )
    l_plus = positive_part_or_one(F.col("n_loans")).cast("decimal(20,0)")
    r_plus = positive_part_or_one(F.col("n_reviews")).cast("decimal(20,0)")
    per_genre = per_book.groupBy("genre_id").agg(
        F.sum(F.col("rating_sum") * l_plus).alias("ws"),
        F.sum(F.col("rating_n") * l_plus).alias("wn"),
        F.sum(F.col("fine_sum") * r_plus).alias("wf"),
    )
    named = lib.genres.select("genre_id", "genre_name").join(per_genre, "genre_id", "left")
    return named.groupBy("genre_name").agg(
        weighted_mean(F.sum("ws"), F.sum("wn"), out="decimal(10,2)").alias("avg_rating"),
        F.sum("wf").cast("decimal(30,2)").alias("total_fine"),
    )


GENRE_RATING_VS_FINE_SQL = f"""
SELECT g.genre_name, {mean_int('r.rating')} AS avg_rating, CAST(sum(l.fine) AS DECIMAL(30,2)) AS total_fine
FROM genres g LEFT JOIN books b ON b.genre_id = g.genre_id
LEFT JOIN book_loans l ON l.book_id = b.book_id LEFT JOIN reviews r ON r.book_id = b.book_id
GROUP BY g.genre_name
"""


# ---------------------------------------------------------------------------------------------
# Loans over time


def loans_by_month(lib: Library) -> DataFrame:
    """Number of loans in each calendar month, labelled for the monthly trend chart."""
    month = F.trunc("loan_date", "month")
    return (
        loan_date_stats(lib).where(F.col("loan_date").isNotNull())
        .groupBy(month.alias("m"))
        .agg(F.sum("n").cast("long").alias("total_book_loans"))
        .select(
            "total_book_loans",
            F.date_format("m", "MMM").alias("by_month"),
            F.date_format("m", "yyyy").alias("by_year"),
            F.month("m").alias("by_month_num"),
        )
    )


LOANS_BY_MONTH_SQL = """
SELECT count(*) AS total_book_loans, strftime(date_trunc('month', loan_date), '%b') AS by_month,
       strftime(date_trunc('month', loan_date), '%Y') AS by_year, CAST(month(loan_date) AS INTEGER) AS by_month_num
FROM book_loans WHERE loan_date IS NOT NULL
GROUP BY date_trunc('month', loan_date), month(loan_date)
"""


def loan_date_slicer(lib: Library) -> DataFrame:
    """One loan date per loan (not distinct), NULLs included."""
    return lib.book_loans.select("loan_date")


LOAN_DATE_SLICER_SQL = "SELECT loan_date FROM book_loans"


def overdue_by_year(lib: Library, as_of) -> DataFrame:
    """Overdue loans by the year the loan was made, years with none included."""
    return loan_date_stats(lib).groupBy(F.date_format("loan_date", "yyyy").alias("loan_year")).agg(
        F.sum(_overdue_in(as_of)).cast("long").alias("overdue_loans")
    )


OVERDUE_BY_YEAR_SQL = f"""
SELECT strftime(loan_date, '%Y') AS loan_year, count(*) FILTER (WHERE {OVERDUE_SQL}) AS overdue_loans
FROM book_loans GROUP BY 1
"""


def loans_by_day(lib: Library) -> DataFrame:
    """Loans on each calendar day with weekday and month labels (the date itself not output)."""
    return (
        loan_date_stats(lib).where(F.col("loan_date").isNotNull())
        .groupBy("loan_date")
        .agg(F.sum("n").cast("long").alias("loans"))
        .select(
            "loans",
            F.date_format("loan_date", "EEE").alias("dow"),
            F.dayofweek("loan_date").cast("string").alias("dow_index"),
            F.date_format("loan_date", "MMM").alias("mon"),
            F.date_format("loan_date", "MM").alias("mon_index"),
        )
    )


LOANS_BY_DAY_SQL = """
SELECT count(*) AS loans, strftime(loan_date, '%a') AS dow, CAST(dayofweek(loan_date) + 1 AS VARCHAR) AS dow_index,
       strftime(loan_date, '%b') AS mon, strftime(loan_date, '%m') AS mon_index
FROM book_loans WHERE loan_date IS NOT NULL GROUP BY loan_date
"""


# ---------------------------------------------------------------------------------------------
# Staff and reviews


def staff_by_position(lib: Library) -> DataFrame:
    """Head count of staff per position, compared exactly."""
    return lib.staff.groupBy("position").agg(F.count(F.lit(1)).alias("staff_count")).select("staff_count", "position")


STAFF_BY_POSITION_SQL = "SELECT count(*) AS staff_count, position FROM staff GROUP BY position"


def recent_review_rows(lib: Library, as_of, days: int = 180) -> DataFrame:
    """Reviews dated strictly after ``as_of - days`` by existing members, with the member name."""
    recent = lib.reviews.where(F.col("review_date") > F.date_sub(date_lit(as_of), int(days)))
    names = lib.members.select("member_id", full_name().alias("member_name"))
    return recent.join(names, "member_id").select(
        "member_name", "review_id", "rating", "comments", "review_date"
    )


def recent_reviews(lib: Library, as_of, days: int = 180) -> DataFrame:
    """Reviews of the last ``days`` days, numbered newest first within each star rating.

    Only a handful of ratings exist, so a plain window would leave each rating in one task; the
    numbering is distributed with ``ordered_index``.
    """
    from .ordering import ordered_index

    rows = recent_review_rows(lib, as_of, days)
    indexed = ordered_index(
        rows, [F.col("review_date").desc_nulls_last(), F.col("review_id").asc()], keys=["rating"], name="review_index"
    )
    return indexed.select(
        "member_name", "review_id", "rating", "comments", F.col("review_index").cast("int").alias("review_index")
    )


RECENT_REVIEWS_ROWS_SQL = f"""
SELECT m.first_name || ' ' || m.last_name AS member_name, r.review_id, r.rating, r.comments, r.review_date
FROM reviews r JOIN members m ON r.member_id = m.member_id
WHERE r.review_date > {AS_OF_SQL} - INTERVAL 180 DAY
"""

RECENT_REVIEWS_SQL = f"""
SELECT member_name, review_id, rating, comments,
       CAST(row_number() OVER (PARTITION BY rating ORDER BY review_date DESC NULLS LAST, review_id) AS INTEGER)
         AS review_index
FROM ({RECENT_REVIEWS_ROWS_SQL}) t
"""


def top_and_low_review_months(lib: Library) -> DataFrame:
    """For each year, the busiest and the quietest review month (ties to the earlier month)."""
    monthly = (
        lib.reviews.where(F.col("review_date").isNotNull())
        .groupBy(F.year("review_date").alias("y"), F.month("review_date").alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    yearly = monthly.groupBy("y").agg(
        F.min(F.struct((-F.col("n")).alias("k"), F.col("m"))).alias("top"),
        F.min(F.struct(F.col("n").alias("k"), F.col("m"))).alias("low"),
    )

    def month_name(c: str) -> F.Column:
        return F.date_format(F.make_date(F.col("y"), F.col(f"{c}.m"), F.lit(1)), "MMMM")

    return yearly.select(
        F.lpad(F.col("y").cast("string"), 4, "0").alias("year_name"),
        month_name("top").alias("month_name_t"),
        (-F.col("top.k")).cast("long").alias("review_count_t"),
        F.lit(1).cast("int").alias("top_review"),
        month_name("low").alias("month_name_l"),
        F.col("low.k").cast("long").alias("review_count_l"),
        F.lit(1).cast("int").alias("lowest_review"),
    )


TOP_AND_LOW_REVIEW_MONTHS_SQL = """
WITH m AS (SELECT year(review_date) AS y, month(review_date) AS mo, count(*) AS n
           FROM reviews WHERE review_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT y, arg_min(mo, (-n, mo)) AS tm, max(n) AS tn, arg_min(mo, (n, mo)) AS lm, min(n) AS ln FROM m GROUP BY y)
SELECT CAST(y AS VARCHAR) AS year_name, strftime(make_date(y, tm, 1), '%B') AS month_name_t, tn AS review_count_t,
       1 AS top_review, strftime(make_date(y, lm, 1), '%B') AS month_name_l, ln AS review_count_l, 1 AS lowest_review
FROM t
"""
