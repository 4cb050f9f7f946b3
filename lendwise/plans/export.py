"""Dashboard export and stored-report refresh.

``export_dashboard`` computes every dataset the BI report imports at one ``as_of`` and writes
each to its own folder of one published run (see ``publish``), so a refresh replaces the whole
export at once. ``refresh_stored_reports`` does the same for the materialized reports, which stay
as stored until the next refresh recomputes them from the current tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..operators import dashboard, reports
from ..sources.tables import Library
from .publish import current, new_run, publish

#: Dataset name -> builder taking (library, as_of), in the order the report lists its visuals.
DASHBOARD_DATASETS: dict[str, Callable[[Library, object], DataFrame]] = {
    "kpi_cards": lambda lib, d: dashboard.kpi_cards(lib, d),
    "stock_outs": lambda lib, d: dashboard.stock_outs(lib),
    "member_activity": lambda lib, d: dashboard.member_activity(lib, d),
    "price_vs_loan": lambda lib, d: dashboard.price_vs_loan(lib),
    "member_kpis": lambda lib, d: dashboard.member_kpis(lib, d),
    "genre_slicer": lambda lib, d: dashboard.genre_slicer(lib),
    "loans_by_month": lambda lib, d: dashboard.loans_by_month(lib),
    "membership_types_distribution": lambda lib, d: dashboard.membership_types_distribution(lib),
    "author_genre_loans": lambda lib, d: dashboard.author_genre_loans(lib),
    "payment_type_counts": lambda lib, d: dashboard.payment_type_counts(lib),
    "average_rating_per_genre": lambda lib, d: dashboard.average_rating_per_genre(lib),
    "genre_reviews": lambda lib, d: dashboard.genre_reviews(lib),
    "genre_rating_vs_fine": lambda lib, d: dashboard.genre_rating_vs_fine(lib),
    "staff_by_position": lambda lib, d: dashboard.staff_by_position(lib),
    "recent_reviews": lambda lib, d: dashboard.recent_reviews(lib, d),
    "loan_date_slicer": lambda lib, d: dashboard.loan_date_slicer(lib),
    "book_availability": lambda lib, d: dashboard.book_availability(lib),
    "top_and_low_review_months": lambda lib, d: dashboard.top_and_low_review_months(lib),
    "overdue_by_year": lambda lib, d: dashboard.overdue_by_year(lib, d),
    "loans_by_day": lambda lib, d: dashboard.loans_by_day(lib),
}

#: Stored report name -> builder taking a library.
STORED_REPORTS: dict[str, Callable[[Library], DataFrame]] = {
    "genres_report": reports.genres_report,
    "books_snapshot": lambda lib: lib.books,
    "total_fine": reports.fine_by_member,
}


def write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and return the rows written, counted by the write job itself
    (``DataFrame.observe``), without reading the output back."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return int(seen.get["rows"])


def _write_all(spark: SparkSession, out: str, frames: dict[str, DataFrame], label: str) -> DataFrame:
    run = new_run(out)
    counts = [(name, write_counted(df, f"{run}/{name}")) for name, df in frames.items()]
    publish(spark, run)
    return spark.createDataFrame(counts, f"{label} string, row_count long")


def share_loan_aggregates(lib: Library, folder: str, as_of) -> Library:
    """Store the per-book, per-day and per-member loan aggregates under ``folder`` and make
    ``lib`` read them from there, so the datasets built next scan the loan table only for the
    aggregates (three passes) and the date slicer, instead of once per dataset."""
    shared = {
        "book_loan_stats": dashboard.book_loan_stats(lib),
        "loan_date_stats": dashboard.loan_date_stats(lib),
        f"member_loan_stats@{dashboard._as_of_key(as_of)}": dashboard.member_loan_stats(lib, as_of),
    }
    for i, (name, df) in enumerate(shared.items()):
        path = f"{folder.rstrip('/')}/shared-{i}"
        df.write.mode("overwrite").parquet(path)
        lib.with_derived(name, lib.spark.read.parquet(path))
    return lib


def export_dashboard(lib: Library, out: str, as_of) -> DataFrame:
    """Write every dashboard dataset at ``as_of`` as one published run; (dataset, row_count)."""
    run = new_run(out)
    shared = share_loan_aggregates(lib.replace(), f"{run}/_aggregates", as_of)
    counts = [(name, write_counted(build(shared, as_of), f"{run}/{name}")) for name, build in DASHBOARD_DATASETS.items()]
    publish(lib.spark, run)
    return lib.spark.createDataFrame(counts, "dataset string, row_count long")


def refresh_stored_reports(lib: Library, out: str) -> DataFrame:
    """Recompute the stored reports from the current tables and publish them; (report, row_count)."""
    frames = {name: build(lib) for name, build in STORED_REPORTS.items()}
    return _write_all(lib.spark, out, frames, "report")


def read_published(spark: SparkSession, out: str, name: str) -> DataFrame:
    """One table of the current published run under ``out``."""
    run = current(spark, out)
    if run is None:
        raise FileNotFoundError(f"nothing published under {out}")
    return spark.read.parquet(f"{run}/{name}")


def _counts_sql(label: str, statements: dict[str, str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, (SELECT count(*) FROM ({sql}) t) AS row_count" for name, sql in statements.items()
    )


#: DuckDB statement of the export summary: each dataset's rows at as_of 2025-10-01.
EXPORT_DASHBOARD_SQL = _counts_sql(
    "dataset", {name: getattr(dashboard, f"{name.upper()}_SQL") for name in DASHBOARD_DATASETS}
)

#: DuckDB statement of the stored-report summary.
REFRESH_STORED_REPORTS_SQL = _counts_sql(
    "report",
    {"genres_report": reports.GENRES_REPORT_SQL, "books_snapshot": "SELECT * FROM books",
     "total_fine": reports.FINE_BY_MEMBER_SQL},
)
