"""Row rules over the change feed: defaults, validations, pricing and log rows per change.

The circulation database checks each written row with rules that run in a fixed firing order;
the first rejection stops the change and keeps none of its logs. Here every change is judged on
its own (``as_of`` is the day it was committed), so each rule set is a projection of column
expressions over the deduplicated feed: no join, no shuffle beyond the ``seq`` deduplication.

Two orders exist. The *firing order* is the one the database actually uses (rules of one
timing run in name order): loan inserts are validated before defaults are filled, and on a loan
update the late surcharge is computed before, and then overwritten by, the return pricing. The
*corrected order* fills defaults before validating and stamps the return before pricing it.

Every function returns one row per change with ``accepted``, ``reason`` (NULL when accepted)
and ``logs`` (the action types written, in order). ``bad_image`` rejects a change whose needed
image is not valid JSON.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.exprs import late_fine
from ..functions.sqltext import feed_changes, json_field, json_ok
from ..sources.changes import sets, table_changes
from ..sources.tables import Library
from .feed import due_date_message, loan_changes

#: Loan period in days used when a new loan has no due date.
LOAN_PERIOD_DAYS = 14
#: Fine per late day when a return is priced by the update rules.
RETURN_RATE = Decimal("10.00")
#: Surcharge added when a loan comes back more than 30 days after its old due date.
LATE_SURCHARGE = Decimal("200.00")
LATE_SURCHARGE_AFTER_DAYS = 30
#: Largest fine an update may leave on a loan.
FINE_LIMIT = Decimal("500.00")

MONEY = "decimal(18,2)"


def _logs(*entries: tuple[Column, Column]) -> Column:
    """Array of the log texts whose condition holds, in the given order."""
    arr = F.array(*[F.when(cond, text) for cond, text in entries])
    marks = F.array(*[F.when(cond, F.lit(True)) for cond, _ in entries])
    zipped = F.arrays_zip(arr.alias("t"), marks.alias("m"))
    return F.transform(F.filter(zipped, lambda z: z["m"].isNotNull()), lambda z: z["t"])


def _no_logs() -> Column:
    return F.array().cast("array<string>")


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The reason of the first check that fires (NULL conditions do not fire)."""
    out = None
    for cond, reason in checks:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(reason)) if out is None else out.when(c, F.lit(reason))
    return out


def _is_weekend(d: Column) -> Column:
    return F.dayofweek(d).isin(1, 7)


# ---------------------------------------------------------------------------------------------
# Loan inserts


def loan_insert_rules(lib: Library, corrected: bool = False) -> DataFrame:
    """Loan inserts judged in the firing order (validate, then fill defaults) or corrected.

    Firing order: reject ``due_before_loan`` then ``weekend_loan`` on the image as given,
    then a NULL loan_date becomes the commit day and a NULL due_date loan_date + 14, unchecked.
    Corrected (``validate_new_loans``): defaults first, then the same two checks.
    """
    ch = loan_changes(lib).where(F.col("op") == "INSERT")
    loan_date, due_date = F.col("new.loan_date"), F.col("new.due_date")
    filled_loan = F.coalesce(loan_date, F.col("change_day"))
    filled_due = F.coalesce(due_date, F.date_add(filled_loan, LOAN_PERIOD_DAYS))
    if corrected:
        checked_loan, checked_due = filled_loan, filled_due
    else:
        checked_loan, checked_due = loan_date, due_date
    reason = F.when(~F.col("new_ok"), F.lit("bad_image")).otherwise(
        _first_reason((checked_due < checked_loan, "due_before_loan"), (_is_weekend(checked_loan), "weekend_loan"))
    )
    accepted = reason.isNull()
    out_loan = F.when(~F.col("new_ok"), F.lit(None).cast("date")).when(accepted | F.lit(corrected), filled_loan).otherwise(loan_date)
    out_due = F.when(~F.col("new_ok"), F.lit(None).cast("date")).when(accepted | F.lit(corrected), filled_due).otherwise(due_date)
    return ch.select(
        "seq",
        F.col("row_key").alias("loan_id"),
        out_loan.alias("loan_date"),
        out_due.alias("due_date"),
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(accepted, F.array(F.lit("New Loan"))).otherwise(_no_logs()).alias("logs"),
    )


def validate_new_loans(lib: Library) -> DataFrame:
    """Loan inserts with defaults filled before the checks (no log column)."""
    return loan_insert_rules(lib, corrected=True).drop("logs")


# ---------------------------------------------------------------------------------------------
# Loan updates


def _update_frame(lib: Library) -> DataFrame:
    return loan_changes(lib).where(F.col("op") == "UPDATE")


def _update_logs(accepted: Column) -> Column:
    as_of = F.col("change_day")
    overdue = (F.col("old.due_date") < as_of) & F.col("old.return_date").isNull()
    logs = _logs(
        (sets("due_date"), due_date_message(F.col("old.due_date"), F.col("new.due_date"))),
        (F.coalesce(overdue, F.lit(False)), F.lit("Overdue Loan")),
    )
    return F.when(accepted, logs).otherwise(_no_logs())


def _surcharge(fine: Column, returned: Column) -> Column:
    late = returned > F.date_add(F.col("old.due_date"), LATE_SURCHARGE_AFTER_DAYS)
    return F.when(F.coalesce(late, F.lit(False)), fine + F.lit(LATE_SURCHARGE)).otherwise(fine).cast(MONEY)


def loan_update_rules(lib: Library) -> DataFrame:
    """Loan updates in the database's firing order.

    1) surcharge on the image's fine; 2) reject ``fine_limit`` on that fine; 3) when the update
    assigns return_date, the fine is re-priced at 10 per late day, discarding the surcharge;
    4) an assigned return on a loan that was open is stamped with the commit day.
    """
    ch = _update_frame(lib)
    r = sets("return_date")
    fine1 = _surcharge(F.col("new.fine").cast(MONEY), F.col("new.return_date"))
    reason = F.when(~(F.col("old_ok") & F.col("new_ok")), F.lit("bad_image")).otherwise(
        _first_reason((fine1 > F.lit(FINE_LIMIT), "fine_limit"))
    )
    accepted = reason.isNull()
    priced = late_fine(F.col("new.return_date"), F.col("new.due_date"), RETURN_RATE)
    readable = F.col("old_ok") & F.col("new_ok")
    fine = F.when(readable, F.when(r, priced).otherwise(fine1)).cast(MONEY)
    returned = F.when(readable, F.when(r & F.col("old.return_date").isNull(), F.col("change_day")).otherwise(
        F.col("new.return_date")))
    return ch.select(
        "seq",
        F.col("row_key").alias("loan_id"),
        returned.alias("return_date"),
        fine.alias("fine"),
        accepted.alias("accepted"),
        reason.alias("reason"),
        _update_logs(accepted).alias("logs"),
    )


def _corrected_update(ch: DataFrame) -> DataFrame:
    r = sets("return_date")
    readable = F.col("old_ok") & F.col("new_ok")
    returned = F.when(readable, F.when(r & F.col("old.return_date").isNull(), F.col("change_day")).otherwise(
        F.col("new.return_date")))
    priced = F.when(r, late_fine(returned, F.col("new.due_date"), RETURN_RATE)).otherwise(F.col("new.fine").cast(MONEY))
    fine = F.when(readable, _surcharge(priced.cast(MONEY), returned))
    reason = F.when(~(F.col("old_ok") & F.col("new_ok")), F.lit("bad_image")).otherwise(
        _first_reason((fine > F.lit(FINE_LIMIT), "fine_limit"))
    )
    return ch.select("*", returned.alias("_ret"), fine.alias("_fine"), reason.alias("_reason"))


def price_loan_returns(lib: Library) -> DataFrame:
    """Updates that assign a return date, priced in the corrected order.

    Stamp the return (commit day when the loan was open), price 10 per late day, add the
    surcharge for returns more than 30 days after the old due date, then reject fines over
    500.00 without clamping.
    """
    ch = _corrected_update(_update_frame(lib).where(sets("return_date")))
    return ch.select(
        "seq",
        F.col("row_key").alias("loan_id"),
        F.col("_ret").alias("return_date"),
        F.col("_fine").alias("fine"),
        F.col("_reason").isNull().alias("accepted"),
    )


# ---------------------------------------------------------------------------------------------
# Loan deletes


def loan_delete_rules(lib: Library) -> DataFrame:
    """Deletes refused while the loan is not yet due (``not_due``) or still open (``open_loan``)."""
    ch = loan_changes(lib).where(F.col("op") == "DELETE")
    reason = F.when(~F.col("old_ok"), F.lit("bad_image")).otherwise(
        _first_reason(
            (F.col("old.due_date") > F.col("change_day"), "not_due"),
            (F.col("old.return_date").isNull(), "open_loan"),
        )
    )
    accepted = reason.isNull()
    return ch.select(
        "seq",
        F.col("row_key").alias("loan_id"),
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(accepted, F.array(F.lit("Loan Delete"))).otherwise(_no_logs()).alias("logs"),
    )


def _as_rule_rows(df: DataFrame, op: str) -> DataFrame:
    return df.select(
        "seq", F.lit(op).alias("op"), F.col(df.columns[1]).alias("row_key"), "accepted", "reason", "logs"
    )


def apply_loan_rules(lib: Library, corrected: bool = False) -> DataFrame:
    """Every loan change through the rule set of its kind: seq, op, row_key, accepted, reason, logs."""
    inserts = loan_insert_rules(lib, corrected=corrected)
    if corrected:
        ch = _corrected_update(_update_frame(lib))
        accepted = F.col("_reason").isNull()
        updates = ch.select(
            "seq", F.lit("UPDATE").alias("op"), "row_key", accepted.alias("accepted"),
            F.col("_reason").alias("reason"), _update_logs(accepted).alias("logs"),
        )
    else:
        updates = _as_rule_rows(loan_update_rules(lib), "UPDATE")
    deletes = loan_delete_rules(lib)
    return _as_rule_rows(inserts, "INSERT").unionByName(updates).unionByName(_as_rule_rows(deletes, "DELETE"))


# ---------------------------------------------------------------------------------------------
# Member roster


def _member_changes(lib: Library, op: str) -> DataFrame:
    ch = table_changes(lib, "members")
    return ch.where(F.col("op") == op)


def member_insert_rules(lib: Library) -> DataFrame:
    """New members: reject ``future_join``, log 'Insert', default the join date, log 'Insert' again."""
    ch = _member_changes(lib, "INSERT")
    reason = F.when(~F.col("new_ok"), F.lit("bad_image")).otherwise(
        _first_reason((F.col("new.join_date") > F.col("change_day"), "future_join"))
    )
    accepted = reason.isNull()
    join = F.when(accepted, F.coalesce(F.col("new.join_date"), F.col("change_day"))).otherwise(F.col("new.join_date"))
    return ch.select(
        "seq",
        F.col("row_key").alias("member_id"),
        join.alias("join_date"),
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(accepted, F.array(F.lit("Insert"), F.lit("Insert"))).otherwise(_no_logs()).alias("logs"),
    )


def member_update_rules(lib: Library) -> DataFrame:
    """Roster updates: reject ``same_name`` and ``blank_name``; a rename resets the join date.

    Logs in firing order: 'Valid Name Update', 'Update', then 'Name Changed' when both names are
    known and differ, then 'Update'.
    """
    ch = _member_changes(lib, "UPDATE")
    old_n, new_n = F.col("old.member_name"), F.col("new.member_name")
    reason = F.when(~(F.col("old_ok") & F.col("new_ok")), F.lit("bad_image")).otherwise(
        _first_reason((old_n == new_n, "same_name"), (new_n == F.lit(""), "blank_name"))
    )
    accepted = reason.isNull()
    renamed = sets("member_name") & ~old_n.eqNullSafe(new_n)
    join = F.when(accepted & renamed, F.col("change_day")).otherwise(F.col("new.join_date"))
    both_known_differ = F.coalesce(old_n != new_n, F.lit(False))
    logs = _logs(
        (F.lit(True), F.lit("Valid Name Update")),
        (F.lit(True), F.lit("Update")),
        (both_known_differ, F.lit("Name Changed")),
        (F.lit(True), F.lit("Update")),
    )
    return ch.select(
        "seq",
        F.col("row_key").alias("member_id"),
        new_n.alias("member_name"),
        join.alias("join_date"),
        accepted.alias("accepted"),
        reason.alias("reason"),
        F.when(accepted, logs).otherwise(_no_logs()).alias("logs"),
    )


def member_delete_rules(lib: Library) -> DataFrame:
    """Deletes of members with no name (NULL or '') are refused as ``unnamed``."""
    ch = _member_changes(lib, "DELETE")
    name = F.col("old.member_name")
    reason = F.when(~F.col("old_ok"), F.lit("bad_image")).otherwise(
        _first_reason((name.isNull() | (name == F.lit("")), "unnamed"))
    )
    return ch.select(
        "seq", F.col("row_key").alias("member_id"), reason.isNull().alias("accepted"), reason.alias("reason")
    )


def apply_member_rules(lib: Library) -> DataFrame:
    """Every roster change through the rule set of its kind (deletes log nothing)."""
    ins = _as_rule_rows(member_insert_rules(lib), "INSERT")
    upd = _as_rule_rows(member_update_rules(lib), "UPDATE")
    dele = member_delete_rules(lib).withColumn("logs", _no_logs())
    return ins.unionByName(upd).unionByName(_as_rule_rows(dele, "DELETE"))


def member_log_rows(lib: Library) -> DataFrame:
    """The practice log the roster rules write, after purging members whose delete was accepted.

    Columns: action_type, table_name ('practice_members'), member_id, log_date (commit time).
    """
    ch = table_changes(lib, "members").select("seq", "changed_at")
    judged = apply_member_rules(lib).join(ch, "seq")
    rows = judged.select(
        F.explode("logs").alias("action_type"),
        F.lit("practice_members").alias("table_name"),
        F.col("row_key").alias("member_id"),
        F.col("changed_at").alias("log_date"),
    )
    deleted = judged.where((F.col("op") == "DELETE") & F.col("accepted")).select(F.col("row_key").alias("member_id"))
    return rows.join(deleted, "member_id", "left_anti")


# ---------------------------------------------------------------------------------------------
# Optional checks, outside the default rule sets


def _judged(ch: DataFrame, reason: Column, key: str) -> DataFrame:
    return ch.select("seq", F.col("row_key").alias(key), reason.isNull().alias("accepted"), reason.alias("reason"))


def freeze_join_date(lib: Library) -> DataFrame:
    """Roster updates that change a known join date are refused (to or from NULL passes)."""
    ch = _member_changes(lib, "UPDATE").where(F.col("old_ok") & F.col("new_ok"))
    return _judged(ch, _first_reason((F.col("old.join_date") != F.col("new.join_date"), "join_date_frozen")), "member_id")


def protect_new_member(lib: Library, days: int = 30) -> DataFrame:
    """Deletes of members who joined within ``days`` days of the commit day are refused."""
    ch = _member_changes(lib, "DELETE").where(F.col("old_ok"))
    recent = F.col("old.join_date") > F.date_sub(F.col("change_day"), days)
    return _judged(ch, _first_reason((recent, "new_member")), "member_id")


def freeze_loan_date(lib: Library) -> DataFrame:
    """Loan updates that change a known loan date are refused (to or from NULL passes)."""
    ch = _update_frame(lib).where(F.col("old_ok") & F.col("new_ok"))
    return _judged(ch, _first_reason((F.col("old.loan_date") != F.col("new.loan_date"), "loan_date_frozen")), "loan_id")


def freeze_returned_loan(lib: Library) -> DataFrame:
    """Updates assigning the due or loan date of a loan already returned are refused."""
    ch = _update_frame(lib).where(F.col("old_ok") & F.col("new_ok"))
    touches = F.arrays_overlap(F.col("set_cols"), F.array(F.lit("due_date"), F.lit("loan_date")))
    return _judged(ch, _first_reason((touches & F.col("old.return_date").isNotNull(), "returned_loan")), "loan_id")


def remaining_days(lib: Library) -> DataFrame:
    """For updates assigning a return date: days from the commit day to the due date."""
    ch = _update_frame(lib).where(sets("return_date") & F.col("new_ok"))
    return ch.select(
        "seq",
        F.col("row_key").alias("loan_id"),
        F.when(F.col("new.return_date").isNotNull(), F.datediff(F.col("new.due_date"), F.col("change_day")))
        .alias("remaining_days"),
    )


def apply_optional_rules(lib: Library, days: int = 30) -> DataFrame:
    """All optional rules over the roster's updates and deletes and the loan updates.

    One row per change: seq, table_name, op, row_key, accepted, the first ``reason`` that fires, and
    ``remaining_days`` of accepted loan updates that assign a return date. A change whose old image
    (on updates also the new one) does not parse is refused as ``bad_image``.
    """
    bad = (~F.col("old_ok") | ((F.col("op") == "UPDATE") & ~F.col("new_ok")), "bad_image")
    update = F.col("op") == "UPDATE"
    members = table_changes(lib, "members").where(F.col("op").isin("UPDATE", "DELETE"))
    member_reason = _first_reason(
        bad, (update & (F.col("old.join_date") != F.col("new.join_date")), "join_date_frozen"),
        (~update & (F.col("old.join_date") > F.date_sub(F.col("change_day"), days)), "new_member"),
    )
    loans = table_changes(lib, "book_loans").where(update)
    loan_reason = _first_reason(
        bad, (F.col("old.loan_date") != F.col("new.loan_date"), "loan_date_frozen"),
        ((sets("due_date") | sets("loan_date")) & F.col("old.return_date").isNotNull(), "returned_loan"),
    )
    left = F.when(sets("return_date") & F.col("new.return_date").isNotNull(), F.datediff(F.col("new.due_date"), F.col("change_day")))

    def judged(ch: DataFrame, reason: Column, days_left: Column) -> DataFrame:
        ch = ch.withColumn("reason", reason)
        accepted = F.col("reason").isNull()
        return ch.select("seq", "table_name", "op", "row_key", accepted.alias("accepted"), "reason",
                         F.when(accepted, days_left).cast("int").alias("remaining_days"))

    return judged(members, member_reason, F.lit(None)).unionByName(judged(loans, loan_reason, left))


# DuckDB statements of the same results, over views named after the tables.

_OLD_JOIN, _NEW_JOIN = (json_field(row, "join_date", "DATE") for row in ("old_row", "new_row"))
_OLD_LOAN, _NEW_LOAN = (json_field(row, "loan_date", "DATE") for row in ("old_row", "new_row"))

APPLY_OPTIONAL_RULES_SQL = f"""
WITH c AS (SELECT *, CAST(changed_at AS DATE) AS d, NOT {json_ok('old_row')} OR (op = 'UPDATE' AND NOT {json_ok('new_row')}) AS bad
           FROM (SELECT * FROM {feed_changes('members')} a UNION ALL SELECT * FROM {feed_changes('book_loans')} b)
           WHERE op = 'UPDATE' OR (op = 'DELETE' AND table_name = 'members')),
r AS (SELECT *, CASE WHEN bad THEN 'bad_image'
                     WHEN table_name = 'members' AND op = 'UPDATE' AND {_OLD_JOIN} <> {_NEW_JOIN} THEN 'join_date_frozen'
                     WHEN table_name = 'members' AND op = 'DELETE' AND {_OLD_JOIN} > d - 30 THEN 'new_member'
                     WHEN table_name = 'book_loans' AND {_OLD_LOAN} <> {_NEW_LOAN} THEN 'loan_date_frozen'
                     WHEN table_name = 'book_loans' AND list_has_any(set_cols, ['due_date', 'loan_date'])
                          AND {json_field('old_row', 'return_date', 'DATE')} IS NOT NULL THEN 'returned_loan' END AS reason FROM c)
SELECT seq, table_name, op, row_key, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL AND table_name = 'book_loans' AND list_contains(set_cols, 'return_date')
                 AND {json_field('new_row', 'return_date', 'DATE')} IS NOT NULL
            THEN CAST({json_field('new_row', 'due_date', 'DATE')} - d AS INTEGER) END AS remaining_days
FROM r
"""

LOAN_DELETE_RULES_SQL = f"""
WITH j AS (SELECT seq, row_key, {json_ok('old_row')} AS ok, {json_field('old_row', 'due_date', 'DATE')} AS due,
                  {json_field('old_row', 'return_date', 'DATE')} AS ret, CAST(changed_at AS DATE) AS d
           FROM {feed_changes('book_loans', 'DELETE')} c),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_image' WHEN due > d THEN 'not_due' WHEN ret IS NULL THEN 'open_loan' END
                AS reason FROM j)
SELECT seq, row_key AS loan_id, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN ['Loan Delete'] ELSE []::VARCHAR[] END AS logs
FROM r
"""

MEMBER_DELETE_RULES_SQL = f"""
WITH j AS (SELECT seq, row_key, {json_ok('old_row')} AS ok, {json_field('old_row', 'member_name', 'VARCHAR')} AS name
           FROM {feed_changes('members', 'DELETE')} c),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_image' WHEN name IS NULL OR name = '' THEN 'unnamed' END AS reason FROM j)
SELECT seq, row_key AS member_id, reason IS NULL AS accepted, reason FROM r
"""

MEMBER_INSERT_RULES_SQL = f"""
WITH j AS (SELECT seq, row_key, {json_ok('new_row')} AS ok, {json_field('new_row', 'join_date', 'DATE')} AS jd,
                  CAST(changed_at AS DATE) AS d
           FROM {feed_changes('members', 'INSERT')} c),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_image' WHEN jd > d THEN 'future_join' END AS reason FROM j)
SELECT seq, row_key AS member_id, CASE WHEN reason IS NULL THEN coalesce(jd, d) ELSE jd END AS join_date,
       reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN ['Insert', 'Insert'] ELSE []::VARCHAR[] END AS logs
FROM r
"""

VALIDATE_NEW_LOANS_SQL = f"""
WITH j AS (SELECT seq, row_key, {json_ok('new_row')} AS ok, CAST(changed_at AS DATE) AS d,
                  {json_field('new_row', 'loan_date', 'DATE')} AS ld, {json_field('new_row', 'due_date', 'DATE')} AS dd
           FROM {feed_changes('book_loans', 'INSERT')} c),
f AS (SELECT *, coalesce(ld, d) AS fl FROM j),
g AS (SELECT *, coalesce(dd, CAST(fl + INTERVAL 14 DAY AS DATE)) AS fd FROM f),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_image' WHEN fd < fl THEN 'due_before_loan'
                     WHEN dayofweek(fl) IN (0, 6) THEN 'weekend_loan' END AS reason FROM g)
SELECT seq, row_key AS loan_id, CASE WHEN ok THEN fl END AS loan_date, CASE WHEN ok THEN fd END AS due_date,
       reason IS NULL AS accepted, reason
FROM r
"""

LOAN_INSERT_RULES_SQL = f"""
WITH j AS (SELECT seq, row_key, {json_ok('new_row')} AS ok, CAST(changed_at AS DATE) AS d,
                  {json_field('new_row', 'loan_date', 'DATE')} AS ld, {json_field('new_row', 'due_date', 'DATE')} AS dd
           FROM {feed_changes('book_loans', 'INSERT')} c),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_image' WHEN dd < ld THEN 'due_before_loan'
                     WHEN dayofweek(ld) IN (0, 6) THEN 'weekend_loan' END AS reason FROM j)
SELECT seq, row_key AS loan_id,
       CASE WHEN NOT ok THEN NULL WHEN reason IS NULL THEN coalesce(ld, d) ELSE ld END AS loan_date,
       CASE WHEN NOT ok THEN NULL
            WHEN reason IS NULL THEN coalesce(dd, CAST(coalesce(ld, d) + INTERVAL 14 DAY AS DATE)) ELSE dd END AS due_date,
       reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN ['New Loan'] ELSE []::VARCHAR[] END AS logs
FROM r
"""

_UPDATE_FIELDS_SQL = f"""
SELECT seq, row_key, set_cols, {json_ok('old_row')} AND {json_ok('new_row')} AS ok, CAST(changed_at AS DATE) AS d,
       {json_field('old_row', 'due_date', 'DATE')} AS od, {json_field('old_row', 'return_date', 'DATE')} AS oret,
       {json_field('new_row', 'due_date', 'DATE')} AS nd, {json_field('new_row', 'return_date', 'DATE')} AS nr,
       {json_field('new_row', 'fine', 'DECIMAL(18,2)')} AS nf, list_contains(set_cols, 'return_date') AS r_set
FROM {feed_changes('book_loans', 'UPDATE')} c
"""

_UPDATE_LOGS_SQL = """
CASE WHEN reason IS NULL THEN list_concat(
    CASE WHEN list_contains(set_cols, 'due_date')
         THEN ['Due Date changed from ' || strftime(od, '%Y-%m-%d') || ' to ' || strftime(nd, '%Y-%m-%d')]
         ELSE []::VARCHAR[] END,
    CASE WHEN od < d AND oret IS NULL THEN ['Overdue Loan'] ELSE []::VARCHAR[] END)
ELSE []::VARCHAR[] END
"""

LOAN_UPDATE_RULES_SQL = f"""
WITH u AS ({_UPDATE_FIELDS_SQL}),
s AS (SELECT *, CASE WHEN nr > od + 30 THEN nf + 200 ELSE nf END AS fine1 FROM u),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_image' WHEN fine1 > 500 THEN 'fine_limit' END AS reason FROM s)
SELECT seq, row_key AS loan_id,
       CASE WHEN NOT ok THEN NULL WHEN r_set AND oret IS NULL THEN d ELSE nr END AS return_date,
       CAST(CASE WHEN NOT ok THEN NULL WHEN r_set THEN (CASE WHEN nr > nd THEN 10 * (nr - nd) ELSE 0 END)
                 ELSE fine1 END AS DECIMAL(18,2)) AS fine,
       reason IS NULL AS accepted, reason, {_UPDATE_LOGS_SQL} AS logs
FROM r
"""

PRICE_LOAN_RETURNS_SQL = f"""
WITH u AS ({_UPDATE_FIELDS_SQL}),
t AS (SELECT *, CASE WHEN oret IS NULL THEN d ELSE nr END AS ret FROM u WHERE r_set),
p AS (SELECT *, CASE WHEN ret > nd THEN 10 * (ret - nd) ELSE 0 END AS f0 FROM t),
q AS (SELECT *, CASE WHEN ret > od + 30 THEN f0 + 200 ELSE f0 END AS f FROM p)
SELECT seq, row_key AS loan_id, CASE WHEN ok THEN ret END AS return_date,
       CAST(CASE WHEN ok THEN f END AS DECIMAL(18,2)) AS fine, ok AND NOT coalesce(f > 500, false) AS accepted
FROM q
"""

MEMBER_UPDATE_RULES_SQL = f"""
WITH j AS (SELECT seq, row_key, set_cols, {json_ok('old_row')} AND {json_ok('new_row')} AS ok, CAST(changed_at AS DATE) AS d,
                  {json_field('old_row', 'member_name', 'VARCHAR')} AS old_name,
                  {json_field('new_row', 'member_name', 'VARCHAR')} AS new_name,
                  {json_field('new_row', 'join_date', 'DATE')} AS jd
           FROM {feed_changes('members', 'UPDATE')} c),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_image' WHEN old_name = new_name THEN 'same_name'
                     WHEN new_name = '' THEN 'blank_name' END AS reason FROM j)
SELECT seq, row_key AS member_id, new_name AS member_name,
       CASE WHEN reason IS NULL AND list_contains(set_cols, 'member_name') AND old_name IS DISTINCT FROM new_name
            THEN d ELSE jd END AS join_date,
       reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN list_concat(['Valid Name Update', 'Update'],
            CASE WHEN old_name <> new_name THEN ['Name Changed'] ELSE []::VARCHAR[] END, ['Update'])
            ELSE []::VARCHAR[] END AS logs
FROM r
"""

_CORRECTED_UPDATES_SQL = f"""
WITH u AS ({_UPDATE_FIELDS_SQL}),
t AS (SELECT *, CASE WHEN r_set AND oret IS NULL THEN d ELSE nr END AS ret FROM u),
p AS (SELECT *, CASE WHEN r_set THEN (CASE WHEN ret > nd THEN 10 * (ret - nd) ELSE 0 END) ELSE nf END AS f0 FROM t),
q AS (SELECT *, CASE WHEN ret > od + 30 THEN f0 + 200 ELSE f0 END AS f FROM p),
r AS (SELECT *, CASE WHEN NOT ok THEN 'bad_image' WHEN f > 500 THEN 'fine_limit' END AS reason FROM q)
SELECT seq, 'UPDATE' AS op, row_key, reason IS NULL AS accepted, reason, {_UPDATE_LOGS_SQL} AS logs FROM r
"""

APPLY_LOAN_RULES_SQL = f"""
SELECT seq, 'INSERT' AS op, loan_id AS row_key, accepted, reason, logs FROM ({LOAN_INSERT_RULES_SQL}) i
UNION ALL SELECT seq, 'UPDATE', loan_id, accepted, reason, logs FROM ({LOAN_UPDATE_RULES_SQL}) u
UNION ALL SELECT seq, 'DELETE', loan_id, accepted, reason, logs FROM ({LOAN_DELETE_RULES_SQL}) d
"""

APPLY_LOAN_RULES_CORRECTED_SQL = f"""
SELECT seq, 'INSERT' AS op, loan_id AS row_key, accepted, reason,
       CASE WHEN accepted THEN ['New Loan'] ELSE []::VARCHAR[] END AS logs FROM ({VALIDATE_NEW_LOANS_SQL}) i
UNION ALL SELECT * FROM ({_CORRECTED_UPDATES_SQL}) u
UNION ALL SELECT seq, 'DELETE', loan_id, accepted, reason, logs FROM ({LOAN_DELETE_RULES_SQL}) d
"""

APPLY_MEMBER_RULES_SQL = f"""
SELECT seq, 'INSERT' AS op, member_id AS row_key, accepted, reason, logs FROM ({MEMBER_INSERT_RULES_SQL}) i
UNION ALL SELECT seq, 'UPDATE', member_id, accepted, reason, logs FROM ({MEMBER_UPDATE_RULES_SQL}) u
UNION ALL SELECT seq, 'DELETE', member_id, accepted, reason, []::VARCHAR[] FROM ({MEMBER_DELETE_RULES_SQL}) d
"""
