"""Every report as a job over a folder of table extracts: ``job(spark, root, ...)``.

Each function reads the tables it needs from ``root`` (one ``<table>.parquet`` per table) and
returns the lazy result. ``as_of`` defaults to the business day after the extracts were taken.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import dashboard, desk, desk_day, feed, history, maintenance, measures, reports, rules, segments, stock_changes, suggestions
from .plans import apply, buckets, cleaning, export, quality
from .plans import constraint_changes as violation_changes
from .session import scratch_path
from .sources.changes import store_changes
from .sources.tables import Library
from .streaming import feed_stream

#: The business day the extracts describe: the desk batch date, one day after the last loan date.
DEFAULT_AS_OF = _dt.date(2025, 10, 1)


def kpi_cards(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline figures of the dashboard."""
    return dashboard.kpi_cards(Library.read(spark, root), as_of)


def stock_outs(spark: SparkSession, root: str) -> DataFrame:
    """Books with no copy available (pending reservations as the dashboard multiplies them)."""
    return dashboard.stock_outs(Library.read(spark, root))


def stock_outs_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Books with no copy available, each pending reservation counted once."""
    return dashboard.stock_outs(Library.read(spark, root), corrected=True)


def member_activity(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The dashboard's member table, totals as its joins multiply them."""
    return dashboard.member_activity(Library.read(spark, root), as_of)


def member_activity_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The member table with true loan, payment and overdue totals."""
    return dashboard.member_activity(Library.read(spark, root), as_of, corrected=True)


def price_vs_loan(spark: SparkSession, root: str) -> DataFrame:
    """Loan count of every book next to its price and genre."""
    return dashboard.price_vs_loan(Library.read(spark, root))


def member_kpis(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """New members of the last six months and the mean payment of known members."""
    return dashboard.member_kpis(Library.read(spark, root), as_of)


def genre_slicer(spark: SparkSession, root: str) -> DataFrame:
    """The genre filter list."""
    return dashboard.genre_slicer(Library.read(spark, root))


def loans_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Loans per calendar month."""
    return dashboard.loans_by_month(Library.read(spark, root))


def membership_types_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Members per membership type."""
    return dashboard.membership_types_distribution(Library.read(spark, root))


def author_genre_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loans per (author, genre)."""
    return dashboard.author_genre_loans(Library.read(spark, root))


def payment_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Payments per payment type."""
    return dashboard.payment_type_counts(Library.read(spark, root))


def average_rating_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per genre with reviews."""
    return dashboard.average_rating_per_genre(Library.read(spark, root))


def genre_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and review count per genre name."""
    return dashboard.genre_reviews(Library.read(spark, root))


def genre_rating_vs_fine(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating and total fines per genre name, as the dashboard join weights them."""
    return dashboard.genre_rating_vs_fine(Library.read(spark, root))


def staff_by_position(spark: SparkSession, root: str) -> DataFrame:
    """Staff head count per position."""
    return dashboard.staff_by_position(Library.read(spark, root))


def recent_reviews(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Reviews of the last 180 days, numbered within their rating."""
    return dashboard.recent_reviews(Library.read(spark, root), as_of)


def loan_date_slicer(spark: SparkSession, root: str) -> DataFrame:
    """Loan dates for the date filter."""
    return dashboard.loan_date_slicer(Library.read(spark, root))


def book_availability(spark: SparkSession, root: str) -> DataFrame:
    """Copies available per book."""
    return dashboard.book_availability(Library.read(spark, root))


def top_and_low_review_months(spark: SparkSession, root: str) -> DataFrame:
    """Busiest and quietest review month per year."""
    return dashboard.top_and_low_review_months(Library.read(spark, root))


def overdue_by_year(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Overdue loans per loan year."""
    return dashboard.overdue_by_year(Library.read(spark, root), as_of)


def loans_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Loans per day with weekday and month labels."""
    return dashboard.loans_by_day(Library.read(spark, root))


def reviews_by_member_name(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent reviews with the count of recent reviews under the same name."""
    return measures.reviews_by_member_name(Library.read(spark, root), as_of)


def membership_progress_bars(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Membership progress bar width and label per member."""
    return measures.membership_progress_bars(Library.read(spark, root), as_of)


def review_index_within_rating(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Recent reviews numbered within their rating by review id."""
    return measures.review_index_within_rating(Library.read(spark, root), as_of)


def top_authors(spark: SparkSession, root: str) -> DataFrame:
    """The five authors with most loans."""
    return measures.top_authors(Library.read(spark, root))


def weekly_loan_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Loans per month of year and weekday."""
    return measures.weekly_loan_matrix(Library.read(spark, root))


def stock_out_rate(spark: SparkSession, root: str) -> DataFrame:
    """Percent of books with no copy available."""
    return measures.stock_out_rate(Library.read(spark, root))


def loans_by_published_year(spark: SparkSession, root: str) -> DataFrame:
    """Loans per publication year and the gap to a target."""
    return measures.loans_by_published_year(Library.read(spark, root))


def genre_demand(spark: SparkSession, root: str) -> DataFrame:
    """Loans, mean price and mean rating per genre."""
    return measures.genre_demand(Library.read(spark, root))


def availability_what_if(spark: SparkSession, root: str) -> DataFrame:
    """Whether the day's borrow requests could be met from available copies."""
    return measures.availability_what_if(Library.read(spark, root))


def membership_growth(spark: SparkSession, root: str) -> DataFrame:
    """New and cumulative members per month."""
    return measures.membership_growth(Library.read(spark, root))


def payment_mix(spark: SparkSession, root: str) -> DataFrame:
    """Count, amount and share per payment type and month."""
    return measures.payment_mix(Library.read(spark, root))


def review_page(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The most recent five-star review as a card."""
    return measures.review_page(Library.read(spark, root), as_of)


def most_expensive_books(spark: SparkSession, root: str) -> DataFrame:
    """The ten most expensive books."""
    return reports.most_expensive_books(Library.read(spark, root))


def prolific_authors(spark: SparkSession, root: str) -> DataFrame:
    """The five author names with most books."""
    return reports.prolific_authors(Library.read(spark, root))


def books_above_average_price(spark: SparkSession, root: str) -> DataFrame:
    """Books priced above the mean price."""
    return reports.books_above_average_price(Library.read(spark, root))


def large_genres(spark: SparkSession, root: str) -> DataFrame:
    """Genres with more than 50 books."""
    return reports.large_genres(Library.read(spark, root))


def priciest_per_genre(spark: SparkSession, root: str) -> DataFrame:
    """The three highest-priced books per genre, ties kept."""
    return reports.priciest_per_genre(Library.read(spark, root))


def loan_status(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans of the last six months labelled Late, Not Returned or On Time."""
    return reports.loan_status(Library.read(spark, root), as_of)


def inventory_value_by_genre(spark: SparkSession, root: str) -> DataFrame:
    """Shelf value per genre."""
    return reports.inventory_value_by_genre(Library.read(spark, root))


def members_with_pending_reservations(spark: SparkSession, root: str) -> DataFrame:
    """Members with pending reservations."""
    return reports.members_with_pending_reservations(Library.read(spark, root))


def loyal_members(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top borrowers of the last year without fines (NULL-aware NOT IN kept)."""
    return reports.loyal_members(Library.read(spark, root), as_of)


def loyal_members_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top borrowers of the last year without fines of their own."""
    return reports.loyal_members(Library.read(spark, root), as_of, corrected=True)


def monthly_loan_growth(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Month-over-month loan growth labelled with the earlier month."""
    return reports.monthly_loan_growth(Library.read(spark, root), as_of)


def monthly_loan_growth_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Loans per month with growth against the previous month."""
    return reports.monthly_loan_growth(Library.read(spark, root), as_of, corrected=True)


def top_revenue_members(spark: SparkSession, root: str) -> DataFrame:
    """Ten members by payments plus fines, a missing side making the total NULL."""
    return reports.top_revenue_members(Library.read(spark, root))


def top_revenue_members_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Ten members by payments plus fines, a missing side counting 0."""
    return reports.top_revenue_members(Library.read(spark, root), corrected=True)


def popular_books(spark: SparkSession, root: str) -> DataFrame:
    """Books borrowed at least ten times, borrows as the review join multiplies them."""
    return reports.popular_books(Library.read(spark, root))


def popular_books_corrected(spark: SparkSession, root: str) -> DataFrame:
    """Books borrowed at least ten times, each loan counted once."""
    return reports.popular_books(Library.read(spark, root), corrected=True)


def overdue_loans(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Every overdue loan with days late."""
    return reports.overdue_loans(Library.read(spark, root), as_of)


def monthly_revenue(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly payments plus fines, months on both sides only."""
    return reports.monthly_revenue(Library.read(spark, root), as_of)


def monthly_revenue_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Monthly payments plus fines, months on either side."""
    return reports.monthly_revenue(Library.read(spark, root), as_of, corrected=True)


def top_members_per_month(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Top three borrowers per month of the last year."""
    return reports.top_members_per_month(Library.read(spark, root), as_of)


def members_covering_all_genres(spark: SparkSession, root: str) -> DataFrame:
    """Members who borrowed every genre."""
    return reports.members_covering_all_genres(Library.read(spark, root))


def members_never_borrowed(spark: SparkSession, root: str) -> DataFrame:
    """Members without loans."""
    return reports.members_never_borrowed(Library.read(spark, root))


def top_books_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Books with the three highest loan counts per year."""
    return reports.top_books_per_year(Library.read(spark, root))


def rising_borrowers(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Members with three months of strictly rising borrowing."""
    return reports.rising_borrowers(Library.read(spark, root), as_of)


def top_borrower_per_month(spark: SparkSession, root: str) -> DataFrame:
    """One top borrower per month."""
    return reports.top_borrower_per_month(Library.read(spark, root))


def top_borrowers_per_month_ties(spark: SparkSession, root: str) -> DataFrame:
    """All tied top borrowers per month."""
    return reports.top_borrowers_per_month_ties(Library.read(spark, root))


def books_not_on_loan(spark: SparkSession, root: str) -> DataFrame:
    """Books with no open loan."""
    return reports.books_not_on_loan(Library.read(spark, root))


def loans_per_member(spark: SparkSession, root: str) -> DataFrame:
    """Loans per member with name and address."""
    return reports.loans_per_member(Library.read(spark, root))


def genres_report(spark: SparkSession, root: str) -> DataFrame:
    """Book count and mean price per genre."""
    return reports.genres_report(Library.read(spark, root))


def overdue_members(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row per currently overdue loan with its member."""
    return reports.overdue_members(Library.read(spark, root), as_of)


def members_below_loan_count(spark: SparkSession, root: str) -> DataFrame:
    """Members holding one or two open loans."""
    return reports.members_below_loan_count(Library.read(spark, root))


def fine_by_member(spark: SparkSession, root: str) -> DataFrame:
    """Total fines per member."""
    return reports.fine_by_member(Library.read(spark, root))


def running_payment_total(spark: SparkSession, root: str) -> DataFrame:
    """Running total of payments in payment order."""
    return reports.running_payment_total(Library.read(spark, root))


def lookup_request_members(spark: SparkSession, root: str) -> DataFrame:
    """Member details for each desk request."""
    return reports.lookup_request_members(Library.read(spark, root))


def count_request_matches(spark: SparkSession, root: str) -> DataFrame:
    """Loans held by each member named in the desk requests."""
    return reports.count_request_matches(Library.read(spark, root))


def nationality_stats(spark: SparkSession, root: str) -> DataFrame:
    """Authors and mean author id per nationality."""
    return reports.nationality_stats(Library.read(spark, root))


# ---------------------------------------------------------------------------------------------
# Change feed


def _parsed(spark: SparkSession, root: str, table: str) -> Library:
    """The library with the changes of ``table`` parsed and stored, for jobs that read them more than once."""
    return store_changes(Library.read(spark, root), table, scratch_path(spark, "changes"))


def merge_loan_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the loan change feed; publishes the merged table and quarantine under ``out``."""
    return apply.apply_loan_feed(Library.read(spark, root), out or scratch_path(spark, "loan-merge"))


def merge_member_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the roster changes; publishes the roster and the misses under ``out``."""
    return apply.apply_member_feed(Library.read(spark, root), out or scratch_path(spark, "roster-merge"))


def merge_reservation_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the reservation changes; publishes the merged table and quarantine under ``out``."""
    return apply.apply_reservation_feed(Library.read(spark, root), out or scratch_path(spark, "reservation-merge"))


def merge_staff_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the salary changes; publishes the staff table, the misses and quarantine under ``out``."""
    return apply.apply_staff_feed(Library.read(spark, root), out or scratch_path(spark, "staff-merge"))


def loan_state_as_of(spark: SparkSession, root: str, until: str = feed.STATE_TIME) -> DataFrame:
    """The loan table at commit time ``until``."""
    return feed.loan_state_as_of(Library.read(spark, root), until)


def apply_optional_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Member and loan changes through the optional rules. Logs accepted member deletes under ``out``."""
    return apply.apply_optional_rule_set(Library.read(spark, root), out or scratch_path(spark, "optional-rules"))


def diff_loan_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The change feed between the loan table and its merged successor."""
    return feed.diff_merged_loans(Library.read(spark, root))


def audit_loan_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Audit rows for every loan change. Appended to the ``audit_log`` under ``out``; returns this feed's rows."""
    lib = _parsed(spark, root, "book_loans")
    rows = feed.audit_loan_changes(lib)
    apply.append_log(spark, f"{out or scratch_path(spark, 'logs')}/audit_log", rows)
    return rows


def log_reservation_status(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reservation status change log. Appended to the ``reservation_status_log`` under ``out``; returns this feed's rows."""
    lib = _parsed(spark, root, "reservations")
    rows = feed.log_reservation_status(lib)
    apply.append_log(spark, f"{out or scratch_path(spark, 'logs')}/reservation_status_log", rows)
    return rows


def log_salary_change(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Staff salary update log. Appended to the ``salary_audit_log`` under ``out``; returns this feed's rows."""
    lib = _parsed(spark, root, "staff")
    rows = feed.log_salary_change(lib)
    apply.append_log(spark, f"{out or scratch_path(spark, 'logs')}/salary_audit_log", rows)
    return rows


def log_due_date_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loan due-date assignment log. Appended to the ``practice_loans_log`` under ``out``; returns this feed's rows."""
    lib = _parsed(spark, root, "book_loans")
    rows = feed.log_due_date_changes(lib)
    apply.append_log(spark, f"{out or scratch_path(spark, 'logs')}/practice_loans_log", rows, ("seq", "action_type"))
    return rows


def apply_loan_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loan changes through the loan rules in the database's firing order. Writes the rule set's decisions and log rows under ``out``."""
    lib = Library.read(spark, root)
    return apply.apply_loan_rule_set(lib, out or scratch_path(spark, 'loan-rules'), corrected=False)


def apply_loan_rules_corrected(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loan changes through the loan rules in the corrected order. Writes the rule set's decisions and log rows under ``out``."""
    lib = Library.read(spark, root)
    return apply.apply_loan_rule_set(lib, out or scratch_path(spark, 'loan-rules'), corrected=True)


def apply_member_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roster changes through the roster rules. Writes the rule set's decisions and log rows under ``out``."""
    lib = Library.read(spark, root)
    return apply.apply_member_rule_set(lib, out or scratch_path(spark, 'member-rules'))


def validate_new_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loan inserts defaulted and checked in the corrected order."""
    return rules.validate_new_loans(Library.read(spark, root))


def price_loan_returns(spark: SparkSession, root: str) -> DataFrame:
    """Loan returns priced in the corrected order."""
    return rules.price_loan_returns(Library.read(spark, root))


def member_insert_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roster inserts checked and defaulted. Appends its log rows to the practice log under ``out``."""
    lib = _parsed(spark, root, "members")
    decisions = rules.member_insert_rules(lib)
    apply.append_rule_logs(lib, decisions, out or scratch_path(spark, "practice-log"), "members")
    return decisions


def member_update_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roster updates checked, renames stamped. Appends its log rows to the practice log under ``out``."""
    lib = _parsed(spark, root, "members")
    decisions = rules.member_update_rules(lib)
    apply.append_rule_logs(lib, decisions, out or scratch_path(spark, "practice-log"), "members")
    return decisions


def member_delete_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Roster deletes checked. Writes the rule set's decisions and log rows under ``out``."""
    judged = apply.apply_member_rule_set(Library.read(spark, root), out or scratch_path(spark, "practice-log"))
    return judged.where("op = 'DELETE'").select("seq", F.col("row_key").alias("member_id"), "accepted", "reason")


def loan_insert_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loan inserts in the database's firing order. Appends its log rows to the practice log under ``out``."""
    lib = _parsed(spark, root, "book_loans")
    decisions = rules.loan_insert_rules(lib)
    apply.append_rule_logs(lib, decisions, out or scratch_path(spark, "practice-log"), "book_loans")
    return decisions


def loan_update_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loan updates in the database's firing order. Appends its log rows to the practice log under ``out``."""
    lib = _parsed(spark, root, "book_loans")
    decisions = rules.loan_update_rules(lib)
    apply.append_rule_logs(lib, decisions, out or scratch_path(spark, "practice-log"), "book_loans")
    return decisions


def loan_delete_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Loan deletes checked. Appends its log rows to the practice log under ``out``."""
    lib = _parsed(spark, root, "book_loans")
    decisions = rules.loan_delete_rules(lib)
    apply.append_rule_logs(lib, decisions, out or scratch_path(spark, "practice-log"), "book_loans")
    return decisions


# ---------------------------------------------------------------------------------------------
# Counter requests and feed admission checks


def borrow_books(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Outcome of each borrow request. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.borrow_books(lib, as_of), out or scratch_path(spark, "borrow-books"))


def return_and_promote(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Outcome of each (member, book) return request. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.return_and_promote(lib, as_of), out or scratch_path(spark, "return-and-promote"))


def issue_loans(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Outcome of each loan issue request. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.issue_loans(lib, as_of), out or scratch_path(spark, "issue-loans"))


def close_loans(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Outcome of each close-by-loan-id request. Publishes the outcomes and new loans under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.close_loans(lib), out or scratch_path(spark, "close-loans"))


def return_and_restock(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Outcome of each return-and-restock request. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.return_and_restock(lib, as_of), out or scratch_path(spark, "return-and-restock"))


def record_payments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Accepted payments per member and the new expiry dates. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.record_payments(lib, as_of), out or scratch_path(spark, "record-payments"))


def limit_open_loans(spark: SparkSession, root: str) -> DataFrame:
    """Loan inserts admitted while the member holds fewer than four open loans."""
    return desk.limit_open_loans(Library.read(spark, root))


def reject_duplicate_reservation(spark: SparkSession, root: str) -> DataFrame:
    """Reservation inserts rejected when the pair already has a pending reservation."""
    return desk.reject_duplicate_reservation(Library.read(spark, root))


# ---------------------------------------------------------------------------------------------
# Loading, checking and publishing


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every row that breaks a declared constraint."""
    return quality.check_constraints(Library.read(spark, root))


def check_constraints_by_table(spark: SparkSession, root: str) -> DataFrame:
    """Violations of each declared constraint of each table."""
    return quality.check_constraints_by_table(Library.read(spark, root))


def prepare_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Unify category spellings and set double-posted payments aside; the corrections made."""
    return cleaning.prepare_extracts(Library.read(spark, root), out or scratch_path(spark, "prepared"))


def load_library_extracts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the extracts, quarantine broken rows, write clean tables; rows per table."""
    return quality.load_library_extracts(spark, root, out or scratch_path(spark, "load"))


def export_dashboard(spark: SparkSession, root: str, out: str | None = None, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Write every dashboard dataset at one as_of; rows written per dataset."""
    return export.export_dashboard(Library.read(spark, root), out or scratch_path(spark, "dashboard"), as_of)


def refresh_stored_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Recompute and store the materialized reports; rows stored per report."""
    return export.refresh_stored_reports(Library.read(spark, root), out or scratch_path(spark, "stored"))


# ---------------------------------------------------------------------------------------------
# Streams

#: The change feed's file in an extract folder.
FEED_FILE = "row_changes.parquet"


def stream_loan_rules(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Run the loan rule stream over the feed until it has consumed every file; its decisions."""
    out = out or scratch_path(spark, "loan-rules")
    q = feed_stream.start_loan_rules(spark, root, out, checkpoint or f"{out}/_checkpoint", name_glob=FEED_FILE)
    q.awaitTermination()
    return feed_stream.decisions_so_far(spark, out)


def stream_refresh(spark: SparkSession, root: str, out: str | None = None, checkpoint: str | None = None,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    """Take in the whole feed, then republish the changed tables and all reports; the merged loans."""
    out = out or scratch_path(spark, "refresh")
    feed_stream.refresh(spark, root, root, out, checkpoint or f"{out}/_checkpoint", as_of, name_glob=FEED_FILE)
    return feed_stream.current_table(spark, out, "book_loans")


def process_desk_day(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """One outcome per counter request of the day, all kinds served in seq order. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk_day.process_desk_day(lib, as_of), out or scratch_path(spark, "process-desk-day"))


def list_with_total(spark: SparkSession, root: str) -> DataFrame:
    """Every member with the number of members beside it."""
    return maintenance.list_with_total(Library.read(spark, root).members, "total_members")


def loan_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Every day of the loan history with calendar labels and its loans."""
    return reports.loan_calendar(Library.read(spark, root))


def borrowing_band(spark: SparkSession, root: str) -> DataFrame:
    """Each member's loan count banded Low, Medium or High."""
    return reports.borrowing_band(Library.read(spark, root))


def return_and_promote_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Returns by (member, book), serving only a pair's first return of a loan open before the batch. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.return_and_promote(lib, as_of, corrected=True), out or scratch_path(spark, "return-and-promote-corrected"))


def return_and_restock_corrected(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, out: str | None = None) -> DataFrame:
    """Returns by loan id, serving only the first request for a loan open before the batch. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.return_and_restock(lib, as_of, corrected=True), out or scratch_path(spark, "return-and-restock-corrected"))


def kpi_history(spark: SparkSession, root: str) -> DataFrame:
    """The headline figures at the end of every day of the loan history."""
    return history.kpi_history(Library.read(spark, root))


def demand_against_stock(spark: SparkSession, root: str) -> DataFrame:
    """Per book the most copies out at once and the days without a copy."""
    return history.demand_against_stock(Library.read(spark, root))


def reservation_queue(spark: SparkSession, root: str) -> DataFrame:
    """Each waiting member's place in a book's queue and the day a copy is due back."""
    return history.reservation_queue(Library.read(spark, root))


def borrow_within_limit(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, max_open: int = 4, out: str | None = None) -> DataFrame:
    """Outcome of each borrow request where members may hold ``max_open`` loans. Publishes the outcomes and new tables under ``out``."""
    lib = Library.read(spark, root)
    return apply.write_desk_result(lib, desk.borrow_within_limit(lib, as_of, max_open), out or scratch_path(spark, "borrow-within-limit"))


def figures_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Members joined, payments and loans by month, quarter, year and in total."""
    return segments.figures_by_period(Library.read(spark, root))


def overdue_segments(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of overdue loans in every segment of members, genres, loan lengths and weekdays."""
    return segments.overdue_segments(Library.read(spark, root), as_of)


def constraint_changes(spark: SparkSession, root: str) -> DataFrame:
    """Constraint violations that the change feed brought into the tables or cured."""
    return violation_changes.constraint_changes(Library.read(spark, root))


def replay_loan_rules(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Verdict on each loan change where refused changes leave no trace. Publishes the loan table under ``out`` and appends the log rows."""
    return apply.apply_replayed_loan_rules(Library.read(spark, root), out or scratch_path(spark, "replay-loan-rules"))


def books_borrowed_together(spark: SparkSession, root: str) -> DataFrame:
    """For every book, the five others that most share its borrowers."""
    return suggestions.books_borrowed_together(Library.read(spark, root))


def publish_stock_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per scheduled refresh, the books whose availability figures changed since the one before."""
    return stock_changes.publish_stock_changes(Library.read(spark, root))


def maintain_reservations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The reservations kept in buckets of their key, each batch of changes rewriting only its buckets."""
    return buckets.maintain_reservations(Library.read(spark, root), out or scratch_path(spark, "reservations"))
