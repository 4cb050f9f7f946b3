"""Writing what the feed, rule and desk operators decide.

Tables an operator rewrites (the merged loan table, the roster, the tables after a counter day)
are written as one published run (``publish``), so a reader sees the old tables or the new
ones, never a mix. Logs grow by appending: ``append_log`` adds only the rows whose keys the
log does not hold yet, so running the same changes again appends nothing. The practice log of
the members is also purged of deleted members, so it is rewritten as a published run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.schemas import BOOK_LOANS, PRACTICE_LOG
from ..operators import desk, feed, replay, rules
from ..sources.changes import store_changes, table_changes
from ..sources.tables import Library
from .publish import _fs, current, new_run, publish

LOAN_COLUMNS = [f.name for f in BOOK_LOANS.fields]


def write_run(spark: SparkSession, out: str, frames: dict[str, DataFrame]) -> str:
    """Write ``frames`` as one published run under ``out``; the run folder."""
    run = new_run(out)
    for name, df in frames.items():
        df.write.mode("overwrite").parquet(f"{run}/{name}")
    publish(spark, run)
    return run


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and any(s.getPath().getName().endswith(".parquet") for s in fs.listStatus(p))


def _unseen(rows: DataFrame, log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows whose ``keys`` the log does not hold; NULL equals NULL."""
    seen = log.select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    return rows.join(seen, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left_anti")


def append_log(spark: SparkSession, path: str, rows: DataFrame, keys: Sequence[str] = ("seq",)) -> DataFrame:
    """Append the rows whose ``keys`` are new to the log at ``path``; the whole log after it."""
    fresh = rows
    if _exists(spark, path):
        fresh = _unseen(rows, spark.read.parquet(path), keys)
    fresh.write.mode("append").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------------------------
# Change feed


def apply_loan_feed(lib: Library, out: str) -> DataFrame:
    """Merge the loan feed; publish the merged table and the quarantined changes. The table."""
    merged, quarantined = feed.merge_loans(lib)
    run = write_run(lib.spark, out, {"book_loans": merged, "quarantine": quarantined})
    return lib.spark.read.parquet(f"{run}/book_loans")


def apply_member_feed(lib: Library, out: str) -> DataFrame:
    """Merge the roster feed; publish the roster and the misses (absent keys, bad images)."""
    roster, misses = feed.merge_members(lib)
    run = write_run(lib.spark, out, {"roster": roster, "misses": misses})
    return lib.spark.read.parquet(f"{run}/roster")


def apply_reservation_feed(lib: Library, out: str) -> DataFrame:
    """Merge the reservation feed; publish the merged table and the quarantined changes. The table."""
    merged, quarantined = feed.merge_table(lib, "reservations")
    run = write_run(lib.spark, out, {"reservations": merged, "quarantine": quarantined})
    return lib.spark.read.parquet(f"{run}/reservations")


def apply_staff_feed(lib: Library, out: str) -> DataFrame:
    """Merge the salary changes; publish the staff table, the misses and the quarantined changes. The table."""
    staff, misses, quarantined = feed.merge_staff(lib)
    run = write_run(lib.spark, out, {"staff": staff, "misses": misses, "quarantine": quarantined})
    return lib.spark.read.parquet(f"{run}/staff")


def apply_optional_rule_set(lib: Library, out: str) -> DataFrame:
    """Judge the feed by the optional rules; store the decisions and log the accepted member deletes."""
    run = write_run(lib.spark, f"{out.rstrip('/')}/optional_rules", {"decisions": rules.apply_optional_rules(lib)})
    decisions = lib.spark.read.parquet(f"{run}/decisions")
    deletes = decisions.where("accepted and op = 'DELETE'").select("seq", F.array(F.lit("Delete")).alias("logs"))
    append_rule_logs(lib, deletes, out, "members")
    return decisions


def update_member_log(spark: SparkSession, out: str, rows: DataFrame, deleted: DataFrame | None = None) -> None:
    """Publish the members' practice log under ``out`` with ``rows`` added and deleted members purged.

    ``rows`` has seq and the log's columns; those the log holds already are not added again.
    ``deleted`` (member_id) lists members whose delete was accepted. They are remembered beside the
    log, so no later run brings their rows back.
    """
    root = f"{out.rstrip('/')}/practice_members_log"
    log = rows.select("seq", *PRACTICE_LOG.names)
    gone = deleted.select("member_id") if deleted is not None else spark.createDataFrame([], "member_id long")
    prev = current(spark, root)
    if prev:
        old = spark.read.parquet(f"{prev}/log")
        log = old.unionByName(_unseen(log, old, ("seq", "action_type")))
        gone = gone.unionByName(spark.read.parquet(f"{prev}/deleted"))
    gone = gone.distinct()
    write_run(spark, root, {"log": log.join(gone, "member_id", "left_anti").select("seq", *PRACTICE_LOG.names), "deleted": gone})


# ---------------------------------------------------------------------------------------------
# Row rules


def _loan_images(lib: Library) -> DataFrame:
    ch = table_changes(lib, "book_loans")
    return ch.select("seq", "old", "new", "changed_at")


def apply_loan_rule_set(lib: Library, out: str, corrected: bool = False) -> DataFrame:
    """Judge the loan feed; write accepted changes (new image after defaults and pricing),
    rejected changes with their rule, and append the practice-log rows. The decisions."""
    spark, o = lib.spark, out.rstrip("/")
    run = new_run(f"{o}/loan_rules")
    lib = store_changes(lib.replace(), "book_loans", f"{run}/changes")
    decisions = rules.apply_loan_rules(lib, corrected=corrected)
    inserts = rules.loan_insert_rules(lib, corrected=corrected).select("seq", "loan_date", "due_date")
    if corrected:
        priced = rules._corrected_update(rules._update_frame(lib))
        updates = priced.select("seq", F.col("_ret").alias("return_date"), F.col("_fine").alias("fine"))
    else:
        updates = rules.loan_update_rules(lib).select("seq", "return_date", "fine")
    images = _loan_images(lib)
    j = (
        decisions.join(images, "seq")
        .join(inserts.withColumnsRenamed({"loan_date": "_ld", "due_date": "_dd"}), "seq", "left")
        .join(updates.withColumnsRenamed({"return_date": "_rd", "fine": "_fine"}), "seq", "left")
    )
    after = {
        "loan_date": F.coalesce(F.col("_ld"), F.col("new.loan_date")),
        "due_date": F.coalesce(F.col("_dd"), F.col("new.due_date")),
        "return_date": F.when(F.col("op") == "UPDATE", F.col("_rd")).otherwise(F.col("new.return_date")),
        "fine": F.when(F.col("op") == "UPDATE", F.col("_fine").cast("decimal(7,2)")).otherwise(F.col("new.fine")),
    }
    image = F.when(
        F.col("op") != "DELETE",
        F.struct(*[after.get(c, F.col(f"new.{c}")).cast(BOOK_LOANS[c].dataType).alias(c) for c in LOAN_COLUMNS]),
    )
    src = F.when(F.col("op") == "DELETE", F.col("old.member_id")).otherwise(F.col("new.member_id"))
    # Judge once: the decisions, the image after the rules and the log source are stored, and
    # every output below reads that stored copy instead of parsing the feed again.
    judged_path = f"{run}/judged"
    j.select(*decisions.columns, image.alias("new_row"), src.alias("member_id"), "changed_at").write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    judged.where("accepted").select("seq", "op", "row_key", "new_row").write.parquet(f"{run}/accepted")
    judged.where(~F.col("accepted")).select("seq", "op", "row_key", F.col("reason").alias("rule")).write.parquet(
        f"{run}/rejected"
    )
    publish(spark, run)
    log_rows = judged.select(
        "seq", F.explode("logs").alias("action_type"), F.lit("practice_loans").alias("table_name"),
        "member_id", F.col("changed_at").alias("log_date"),
    )
    append_log(spark, f"{o}/practice_loans_log", log_rows, ("seq", "action_type"))
    return judged.select(*decisions.columns)


def apply_member_rule_set(lib: Library, out: str) -> DataFrame:
    """Judge the roster feed; write accepted and rejected changes, and publish the practice log
    with this feed's rows added and the rows of accepted deleted members removed."""
    spark, o = lib.spark, out.rstrip("/")
    run = new_run(f"{o}/member_rules")
    lib = store_changes(lib.replace(), "members", f"{run}/changes")
    judged_rules = rules.apply_member_rules(lib)
    stamps = table_changes(lib, "members").select("seq", "new", "changed_at")
    judged_rules.join(stamps, "seq").write.parquet(f"{run}/judged")
    j = spark.read.parquet(f"{run}/judged")
    decisions = j.select(*judged_rules.columns)
    accepted = j.where("accepted").select("seq", "op", "row_key", "new")
    rejected = j.where(~F.col("accepted")).select("seq", "op", "row_key", F.col("reason").alias("rule"))
    new_rows = j.select(
        "seq", F.explode("logs").alias("action_type"), F.lit("practice_members").alias("table_name"),
        F.col("row_key").alias("member_id"), F.col("changed_at").alias("log_date"),
    )
    accepted.write.parquet(f"{run}/accepted")
    rejected.write.parquet(f"{run}/rejected")
    publish(spark, run)
    deleted = accepted.where("op = 'DELETE'").select(F.col("row_key").alias("member_id"))
    update_member_log(spark, o, new_rows, deleted)
    return decisions


# ---------------------------------------------------------------------------------------------
# Counter requests


def write_desk_result(lib: Library, result: desk.DeskResult, out: str) -> DataFrame:
    """Publish a counter operator's outcomes and new tables as one run; the outcomes."""
    frames = {"outcomes": result.outcomes, **result.tables}
    run = write_run(lib.spark, out, frames)
    return lib.spark.read.parquet(f"{run}/outcomes")


def append_rule_logs(lib: Library, decisions: DataFrame, out: str, table: str) -> None:
    """Append the log rows of one kind of rule decision (``seq``, ``logs``) to the practice log
    of ``table`` ('book_loans' or 'members') under ``out``."""
    ch = table_changes(lib, table).select("seq", "op", "row_key", "old", "new", "changed_at")
    j = decisions.select("seq", "logs").join(ch, "seq")
    if table == "book_loans":
        member = F.when(F.col("op") == "DELETE", F.col("old.member_id")).otherwise(F.col("new.member_id"))
        name = "practice_loans"
    else:
        member, name = F.col("row_key"), "practice_members"
    rows = j.select("seq", F.explode("logs").alias("action_type"), F.lit(name).alias("table_name"),
                    member.alias("member_id"), F.col("changed_at").alias("log_date"))
    if table == "members":
        update_member_log(lib.spark, out, rows)
    else:
        append_log(lib.spark, f"{out.rstrip('/')}/{name}_log", rows, ("seq", "action_type"))


def apply_replayed_loan_rules(lib: Library, out: str) -> DataFrame:
    """Publish the loan table that the feed leaves under the loan rules and append the log rows of accepted changes.

    Returns seq, loan_id, accepted, reason, and the loan's return_date and fine after each change.
    """
    o = out.rstrip("/")
    judged, loans = replay.replay_loan_rules(lib)
    run = write_run(lib.spark, f"{o}/replayed_loans", {"book_loans": loans, "verdicts": judged})
    judged = lib.spark.read.parquet(f"{run}/verdicts")
    stamps = table_changes(lib, "book_loans").select("seq", F.col("changed_at").alias("log_date"))
    log_rows = judged.where("accepted").join(stamps, "seq").select(
        "seq", F.explode("logs").alias("action_type"), F.lit("practice_loans").alias("table_name"), "member_id", "log_date"
    )
    append_log(lib.spark, f"{o}/practice_loans_log", log_rows, ("seq", "action_type"))
    return judged.select("seq", "loan_id", "accepted", "reason", "loan.return_date", "loan.fine")
