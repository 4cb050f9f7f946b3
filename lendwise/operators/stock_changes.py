"""What a scheduled refresh has to tell the dashboard: the books whose availability changed.

The figures are kept as sums that take additions and withdrawals. A change to a loan or reservation
withdraws the row's former image and adds the new one, so a refresh costs what changed. The given
tables are read once, for the books that any change touches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.exprs import is_open
from ..functions.schemas import CORE_TABLES
from ..functions.sqltext import feed_changes, json_field, json_ok
from ..session import cut_lineage
from ..sources.changes import with_images
from ..sources.tables import Library

#: Hours of the day at which the dashboard is refreshed.
REFRESH_HOURS = (9, 21)
#: Stands for the state of the given tables, before the first refresh.
_GIVEN = "timestamp_ntz '0001-01-01 00:00:00'"


def _next_refresh(at: Column) -> Column:
    """The first refresh at or after ``at``."""
    day = F.to_date(at)
    times = [F.date_add(day, d).cast("timestamp_ntz") + F.expr(f"interval {h} hours") for d in (0, 1) for h in sorted(REFRESH_HOURS)]
    return F.coalesce(*[F.when(at <= t, t) for t in times])


def _movements(lib: Library, table: str, active: Column, pending: Column, due: Column) -> tuple[DataFrame, DataFrame]:
    """(movements, given) of one table, both (book_id, refresh_at, active, pending, due_date, n).

    ``n`` is 1 for a row that comes in and -1 for one that is withdrawn. Of the changes to a row that a
    refresh sees, the last in ``seq`` order counts, and only if no earlier refresh saw a later one.
    """
    key, *columns = CORE_TABLES[table].names
    changes = with_images(lib.row_changes.where((F.col("table_name") == table) & F.col("arrived_at").isNotNull()), table)
    changes = changes.where("op = 'DELETE' or new_ok").withColumn("refresh_at", _next_refresh(F.col("arrived_at")))
    image = F.when(F.col("op") != "DELETE", F.struct(*[F.col(f"new.{c}").alias(c) for c in columns]))
    last = changes.groupBy("row_key", "refresh_at").agg(F.max(F.struct("seq", image.alias("image"))).alias("last")).select("row_key", "refresh_at", "last.*")
    by_time = Window.partitionBy("row_key").orderBy("refresh_at")  # at most one row per refresh
    last = last.withColumn("newest", F.max("seq").over(by_time)).where("seq = newest")
    last = cut_lineage(last.select("row_key", "refresh_at", "image", F.lead("refresh_at").over(by_time).alias("until")))

    def figures(rows: DataFrame, at: Column, n: int) -> DataFrame:
        return rows.select("book_id", at.alias("refresh_at"), active.alias("active"), pending.alias("pending"), due.alias("due_date"), F.lit(n).alias("n"))

    images = last.where("image is not null").select("refresh_at", "until", "image.*")
    first = last.groupBy("row_key").agg(F.min("refresh_at").alias("until"))
    given = lib.table(table)
    replaced = given.join(first, given[key] == first["row_key"])
    moved = figures(images, F.col("refresh_at"), 1)
    for withdrawn in (images.where("until is not null"), replaced):
        moved = moved.unionByName(figures(withdrawn, F.col("until"), -1))
    return moved.where("book_id is not null"), figures(given, F.expr(_GIVEN), 1)


def publish_stock_changes(lib: Library) -> DataFrame:
    """Per refresh, the books whose availability figures differ from those of the refresh before.

    Refreshes run at ``REFRESH_HOURS`` and see every change delivered by then. A change whose new image
    is missing or unreadable is skipped. A book's last row holds its present figures; a book
    without a row still has those of the given tables.
    """
    zero, no_date = F.lit(0), F.lit(None).cast("date")
    waiting = F.coalesce(F.col("status") == "Pending", F.lit(False)).cast("int")
    loans, given_loans = _movements(lib, "book_loans", is_open().cast("int"), zero, F.when(is_open(), F.col("due_date")))
    waits, given_waits = _movements(lib, "reservations", zero, waiting, no_date)
    moved = cut_lineage(loans.unionByName(waits))
    touched = moved.select("book_id").distinct()
    given = given_loans.unionByName(given_waits).join(touched, "book_id", "left_semi")
    amounts = [F.sum(F.col(c) * F.col("n")).alias(c) for c in ("active", "pending")]
    daily = cut_lineage(moved.unionByName(given).groupBy("book_id", "refresh_at", "due_date").agg(*amounts))

    by_time = Window.partitionBy("book_id").orderBy("refresh_at")  # one row per refresh from here on
    start = touched.select("book_id", F.expr(_GIVEN).alias("refresh_at"), zero.cast("long").alias("active"), zero.cast("long").alias("pending"))
    totals = daily.drop("due_date").unionByName(start).groupBy("book_id", "refresh_at").agg(F.sum("active").alias("active"), F.sum("pending").alias("pending"))
    totals = totals.select("book_id", "refresh_at", *[F.sum(c).over(by_time).alias(c) for c in ("active", "pending")])

    of_date = Window.partitionBy("book_id", "due_date").orderBy("refresh_at")
    spans = daily.where("due_date is not null").select(
        "book_id", "due_date", F.col("refresh_at").alias("since"), F.sum("active").over(of_date).alias("open"), F.lead("refresh_at").over(of_date).alias("until")
    )
    spans = spans.where("open > 0").withColumnRenamed("book_id", "_book")
    within = (F.col("book_id") == F.col("_book")) & (F.col("refresh_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("refresh_at") < F.col("until")))
    next_due = totals.join(spans, within).groupBy("book_id", "refresh_at").agg(F.min("due_date").alias("next_available_date"))

    figures = lib.books.select("book_id", "stock").join(totals, "book_id").join(next_due, ["book_id", "refresh_at"], "left").select(
        "refresh_at", "book_id", F.col("active").alias("active_loans"), (F.col("stock") - F.col("active")).alias("available_copies"),
        F.col("pending").alias("pending_reservations"), "next_available_date",
    )
    shown = F.struct("active_loans", "available_copies", "pending_reservations", "next_available_date")
    compared = figures.withColumn("_same", shown.eqNullSafe(F.lag(shown).over(by_time)))
    return compared.where(~F.col("_same") & (F.col("refresh_at") > F.expr(_GIVEN))).drop("_same")


def _state_sql(table: str, key: str, fields: dict[str, str]) -> str:
    """DuckDB: the rows of ``table`` as each refresh ``r.seen_at`` sees them."""
    images = ", ".join(f"{json_field('new_row', name, kind)} AS {name}" for name, kind in fields.items())
    seen = f"SELECT DISTINCT ON (seen_at, row_key) seen_at, row_key, op, {images} FROM r JOIN {feed_changes(table)} c ON arrived_at <= seen_at WHERE op = 'DELETE' OR {json_ok('new_row')} ORDER BY seen_at, row_key, seq DESC"
    names = ", ".join(fields)
    return f"""(WITH s AS MATERIALIZED ({seen}) SELECT seen_at, {names} FROM s WHERE op <> 'DELETE'
      UNION ALL SELECT seen_at, {names} FROM r CROSS JOIN {table} t WHERE NOT EXISTS (FROM s WHERE s.seen_at = r.seen_at AND s.row_key = t.{key}))"""


#: Every refresh computed in full, then compared with the one before.
PUBLISH_STOCK_CHANGES_SQL = f"""
WITH r AS MATERIALIZED (
  SELECT TIMESTAMP '1900-01-01' AS seen_at UNION ALL
  SELECT unnest(generate_series(date_trunc('day', min(arrived_at)) + INTERVAL 9 HOUR, max(arrived_at) + INTERVAL 1 DAY, INTERVAL 12 HOUR)) FROM row_changes),
l AS (SELECT seen_at, book_id, count(*) AS n, min(due_date) AS due
      FROM {_state_sql('book_loans', 'loan_id', {'book_id': 'BIGINT', 'due_date': 'DATE', 'return_date': 'DATE'})} WHERE return_date IS NULL GROUP BY ALL),
w AS (SELECT seen_at, book_id, count(*) AS n
      FROM {_state_sql('reservations', 'reservation_id', {'book_id': 'BIGINT', 'status': 'VARCHAR'})} WHERE status = 'Pending' GROUP BY ALL),
f AS (SELECT r.seen_at AS refresh_at, b.book_id, coalesce(l.n, 0) AS active_loans, stock - coalesce(l.n, 0) AS available_copies,
             coalesce(w.n, 0) AS pending_reservations, due AS next_available_date
      FROM r CROSS JOIN books b LEFT JOIN l ON l.seen_at = r.seen_at AND l.book_id = b.book_id LEFT JOIN w ON w.seen_at = r.seen_at AND w.book_id = b.book_id),
p AS (SELECT *, lag((active_loans, available_copies, pending_reservations, next_available_date)) OVER (PARTITION BY book_id ORDER BY refresh_at) AS was FROM f)
SELECT * EXCLUDE (was) FROM p
WHERE refresh_at > TIMESTAMP '1900-01-01' AND (active_loans, available_copies, pending_reservations, next_available_date) IS DISTINCT FROM was
"""
