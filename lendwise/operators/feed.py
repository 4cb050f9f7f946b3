"""Keyed table maintenance from the change feed: merges, snapshot diffs, audit and change logs.

A merge is the state after applying a key's changes in ``seq`` order. For the loan table (plain
upsert and delete) that is the last valid change of each key, found with one partial aggregation
(``max_by`` of each column by ``seq``) and a full outer join to the table; no per-key sort. The
roster merge has insert-if-absent and update-if-present rules, so whether a change takes effect
depends on the last insert or delete before it; that is a distributed "last value before" scan
(``ordering.last_before``), which splits a key with many changes over many tasks.
Either way the result is idempotent: merging the same feed again, or a prefix then the rest,
gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.schemas import BOOK_LOANS, CORE_TABLES, MEMBER_IMAGE, MEMBERS, STAFF
from ..functions.exprs import full_name
from ..functions.sqltext import feed_changes, json_field, json_ok
from ..sources.changes import delivered_changes, sets, table_changes
from ..sources.tables import Library
from .ordering import last_before

LOAN_COLUMNS = [f.name for f in BOOK_LOANS.fields]
MEMBER_COLUMNS = [f.name for f in MEMBER_IMAGE.fields]


def loan_changes(lib: Library) -> DataFrame:
    """Deduplicated loan changes with parsed images."""
    return table_changes(lib, "book_loans")


def _image_ok(op: F.Column) -> F.Column:
    """The image a change needs parses: the new image for INSERT/UPDATE; DELETE needs none."""
    return F.when(op == "DELETE", F.lit(True)).otherwise(F.col("new_ok"))


def merge_table(lib: Library, table: str) -> tuple[DataFrame, DataFrame]:
    """(``table`` after its captured changes, quarantined changes whose image cannot be read).

    For tables whose images carry every column: the last change of each key wins.
    """
    key, *columns = CORE_TABLES[table].names
    deliveries, ch = delivered_changes(lib, table), table_changes(lib, table)
    ok = _image_ok(F.col("op"))
    quarantined = ch.where(~ok).select(
        "seq", "table_name", "op", "row_key", "new_row", "changed_at", F.lit("bad_image").alias("reason")
    )
    # Column by column, so that unused ones are never read and numbers and dates need no sort.
    values = {"_gone": F.col("op") == "DELETE"} | {f"_new_{c}": F.col(f"new.{c}") for c in columns}
    last = deliveries.where(ok).groupBy(F.col("row_key").alias("_key")).agg(*[F.max_by(v, "seq").alias(name) for name, v in values.items()])
    base = lib.table(table)
    j = base.join(last, base[key] == last["_key"], "full")
    touched = F.col("_key").isNotNull()
    cols = [F.when(touched, F.col("_key")).otherwise(F.col(key)).alias(key)]
    cols += [F.when(touched, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) for c in columns]
    return j.where(~touched | ~F.col("_gone")).select(*cols), quarantined


def merge_loans(lib: Library) -> tuple[DataFrame, DataFrame]:
    """(merged loan table, quarantined changes whose image does not parse)."""
    return merge_table(lib, "book_loans")


def merge_staff(lib: Library) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(staff after the salary changes, changes to absent staff, changes that cannot be read).

    Images carry only the salary, so a change never adds a row: after a delete the row stays gone,
    and later changes to it are misses.
    """
    ch = table_changes(lib, "staff")
    salary = F.col("new.salary").try_cast(STAFF["salary"].dataType)
    ok = _image_ok(F.col("op")) & ((F.col("op") == "DELETE") | F.col("new.salary").isNull() | salary.isNotNull())
    unread = ch.where(~ok).select("seq", "table_name", "op", "row_key", "new_row", "changed_at", F.lit("bad_image").alias("reason"))
    valid = ch.where(ok).select("seq", "op", "row_key", salary.alias("salary"))
    last = valid.groupBy("row_key").agg(
        F.max(F.struct("seq", "salary")).alias("_last"), F.min(F.when(F.col("op") == "DELETE", F.col("seq"))).alias("_gone")
    )
    joined = lib.staff.withColumnRenamed("salary", "_salary").join(last, F.col("staff_id") == F.col("row_key"), "left")
    salary = F.when(F.col("_last").isNotNull(), F.col("_last.salary")).otherwise(F.col("_salary"))
    staff = joined.where("_gone is null").withColumn("salary", salary).select(*STAFF.names)
    present = lib.staff.select(F.col("staff_id").alias("row_key"), F.lit(True).alias("_present")).distinct()
    judged = valid.join(present, "row_key", "left").join(last.select("row_key", "_gone"), "row_key")
    misses = judged.where("_present is null or seq > _gone").select("seq", "op", "row_key", F.lit("absent").alias("reason"))
    return staff, misses, unread


def loan_state_as_of(lib: Library, until) -> DataFrame:
    """The loan table as it stood at commit time ``until``, whenever the changes arrived."""
    committed = lib.row_changes.where(F.col("changed_at") <= F.lit(str(until)).cast("timestamp_ntz"))
    return merge_table(lib.replace(row_changes=committed), "book_loans")[0]


def merge_loan_changes(lib: Library) -> DataFrame:
    """The loan table after all committed changes with a readable image."""
    return merge_loans(lib)[0]


def roster(lib: Library) -> DataFrame:
    """The member roster: member_id, member_name (first, blank, last; NULL if either is), join_date."""
    return lib.members.select("member_id", full_name().alias("member_name"), "join_date")


def _merged_members(lib: Library) -> tuple[DataFrame, DataFrame]:
    """(members after the member changes, misses and unparsable changes).

    Besides the columns of the member table, a row has ``member_name`` and ``_renamed``: whether a
    change gave it another name than its first and last name make.

    INSERT adds the image if the key is absent, UPDATE replaces a present row, DELETE removes a
    present row. Presence before a change is given by the last INSERT (present) or DELETE
    (absent) among the key's earlier changes, else by the roster.
    """
    ch = table_changes(lib, "members")
    ok = _image_ok(F.col("op"))
    bad = ch.where(~ok).select("seq", "op", "row_key", F.lit("bad_image").alias("reason"))
    before = lib.members.withColumn("member_name", full_name())
    exists = before.select(F.col("member_id").alias("row_key"), F.lit(True).alias("_in_roster"))
    valid = ch.where(ok).select("seq", "op", "row_key", "new").join(exists, "row_key", "left")
    valid = valid.withColumn("_id_op", F.when(F.col("op").isin("INSERT", "DELETE"), F.col("op")))
    valid = last_before(valid, "_id_op", "seq", keys=["row_key"], name="_last_id")
    last_id = F.col("_last_id")
    present = F.when(last_id.isNull(), F.coalesce(F.col("_in_roster"), F.lit(False))).otherwise(last_id == "INSERT")
    judged = valid.withColumn("_present", present)
    effective = ((F.col("op") == "INSERT") & ~F.col("_present")) | ((F.col("op") == "UPDATE") & F.col("_present"))
    judged = judged.withColumn("_effective", effective)
    misses = judged.where(F.col("op").isin("UPDATE", "DELETE") & ~F.col("_present")).select(
        "seq", "op", "row_key", F.lit("absent").alias("reason")
    )
    per_key = judged.groupBy("row_key").agg(
        F.max_by(F.col("op") == "INSERT", F.when(F.col("op").isin("INSERT", "DELETE"), F.col("seq"))).alias("inserted"),
        F.max(F.when(F.col("_effective"), F.struct("seq", "new"))).alias("last_write"),
    )
    j = before.join(per_key, before["member_id"] == per_key["row_key"], "full")
    in_roster = F.col("member_id").isNotNull()
    alive = F.coalesce("inserted", in_roster)
    written = F.col("last_write").isNotNull()
    name = F.col("last_write.new.member_name")
    out = j.where(alive).select(
        F.coalesce(F.col("member_id"), F.col("row_key")).alias("member_id"),
        F.when(written, name).otherwise(F.col("member_name")).alias("member_name"),
        F.when(written, F.col("last_write.new.join_date")).otherwise(F.col("join_date")).alias("join_date"),
        (written & ~name.eqNullSafe(F.col("member_name"))).alias("_renamed"),
        *[c for c in MEMBERS.names if c not in ("member_id", "join_date")],
    )
    return out, bad.unionByName(misses)


def merge_members(lib: Library) -> tuple[DataFrame, DataFrame]:
    """(roster after the member changes, misses and unparsable changes)."""
    merged, misses = _merged_members(lib)
    return merged.select(*MEMBER_COLUMNS), misses


def merge_member_table(lib: Library) -> DataFrame:
    """The member table after the member changes.

    A changed name is cut at its first blank into first and last name; without a blank the last name
    is empty. Columns that the roster does not carry keep their values, and are NULL for new members.
    """
    merged, _ = _merged_members(lib)
    first = F.substring_index("member_name", " ", 1)
    rest = F.expr("substring(member_name, length(substring_index(member_name, ' ', 1)) + 2)")
    names = {"first_name": first, "last_name": rest}
    return merged.select(*[F.when(F.col("_renamed"), names[c]).otherwise(F.col(c)).alias(c) if c in names else c for c in MEMBERS.names])


def merge_member_changes(lib: Library) -> DataFrame:
    """The member roster after the member changes."""
    return merge_members(lib)[0]


def diff_loan_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """The change feed that turns ``before`` into ``after``, one row per differing loan_id.

    A full outer join on the key; columns are compared NULL-safely, and ``changed_cols`` lists
    the differing ones in table order.
    """
    b = before.select(F.col("loan_id").alias("_k"), F.struct(*LOAN_COLUMNS).alias("old_row"))
    a = after.select(F.col("loan_id").alias("_k2"), F.struct(*LOAN_COLUMNS).alias("new_row"))
    j = b.join(a, b["_k"] == a["_k2"], "full")
    diffs = F.array(
        *[F.when(~F.col(f"old_row.{c}").eqNullSafe(F.col(f"new_row.{c}")), F.lit(c)) for c in LOAN_COLUMNS]
    )
    changed = F.filter(diffs, lambda x: x.isNotNull())
    op = (
        F.when(F.col("_k").isNull(), "INSERT")
        .when(F.col("_k2").isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    empty = F.array().cast("array<string>")
    out = j.select(
        F.coalesce(F.col("_k"), F.col("_k2")).alias("loan_id"),
        op.alias("op"),
        "old_row",
        "new_row",
        F.when(op == "UPDATE", changed).otherwise(empty).alias("changed_cols"),
    )
    return out.where((F.col("op") != "UPDATE") | (F.size("changed_cols") > 0))


def diff_merged_loans(lib: Library) -> DataFrame:
    """The loan table before the feed against the table after ``merge_loan_changes``."""
    return diff_loan_snapshots(lib.book_loans, merge_loan_changes(lib))


def _image_json(image: str) -> F.Column:
    return F.to_json(F.struct(*[F.col(f"{image}.{c}").alias(c) for c in LOAN_COLUMNS]), {"ignoreNullFields": "false"})


def audit_loan_changes(lib: Library) -> DataFrame:
    """One audit row per loan change with both images as JSON (NULL fields kept).

    The ids come from the new image, or the old one on DELETE. An image that does not parse is
    kept as its raw text and gives NULL ids.
    """
    ch = loan_changes(lib)
    src = F.when(F.col("op") == "DELETE", F.col("old")).otherwise(F.col("new"))
    old_data = F.when(F.col("old_ok"), _image_json("old")).otherwise(F.col("old_row"))
    new_data = F.when(F.col("new_ok"), _image_json("new")).otherwise(F.col("new_row"))
    return ch.select(
        "seq",
        F.col("op").alias("event_type"),
        src["book_id"].alias("book_id"),
        src["member_id"].alias("member_id"),
        F.col("changed_at").alias("event_time"),
        old_data.alias("old_data"),
        new_data.alias("new_data"),
    )


def log_reservation_status(lib: Library) -> DataFrame:
    """A log row for every reservation update whose status changed (exact text, NULL distinct)."""
    ch = table_changes(lib, "reservations")
    ups = ch.where((F.col("op") == "UPDATE") & F.col("old_ok") & F.col("new_ok"))
    changed = ups.where(~F.col("old.status").eqNullSafe(F.col("new.status")))
    return changed.select(
        "seq",
        F.col("row_key").alias("reservation_id"),
        F.col("old.status").alias("old_status"),
        F.col("new.status").alias("new_status"),
        F.col("change_day").alias("change_date"),
    )


def log_salary_change(lib: Library) -> DataFrame:
    """A log row for every staff update that assigned the salary, changed or not."""
    ch = table_changes(lib, "staff")
    ups = ch.where((F.col("op") == "UPDATE") & sets("salary") & F.col("old_ok") & F.col("new_ok"))
    return ups.select(
        "seq",
        F.col("new.staff_id").alias("emp_id"),
        F.col("old.salary").cast("decimal(18,2)").alias("old_salary"),
        F.col("new.salary").cast("decimal(18,2)").alias("new_salary"),
        "changed_at",
    )


def due_date_message(old_due: F.Column, new_due: F.Column) -> F.Column:
    """'Due Date changed from <old> to <new>' with ISO dates; NULL when either date is NULL."""
    return F.concat(
        F.lit("Due Date changed from "), F.date_format(old_due, "yyyy-MM-dd"), F.lit(" to "),
        F.date_format(new_due, "yyyy-MM-dd"),
    )


def log_due_date_changes(lib: Library) -> DataFrame:
    """A practice-log row for each loan update that assigned the due date, equal dates included."""
    ch = loan_changes(lib)
    ups = ch.where((F.col("op") == "UPDATE") & sets("due_date") & F.col("old_ok") & F.col("new_ok"))
    return ups.select(
        "seq",
        due_date_message(F.col("old.due_date"), F.col("new.due_date")).alias("action_type"),
        F.lit("practice_loans").alias("table_name"),
        F.col("new.member_id").alias("member_id"),
        F.col("changed_at").alias("log_date"),
    )


# DuckDB statements of the same results, over views named after the tables.

_LOAN_FIELDS = [("book_id", "BIGINT"), ("member_id", "BIGINT"), ("loan_date", "DATE"), ("due_date", "DATE"),
                ("return_date", "DATE"), ("fine", "DECIMAL(7,2)")]

_RESERVATION_FIELDS = [("book_id", "BIGINT"), ("member_id", "BIGINT"), ("reservation_date", "DATE"), ("status", "VARCHAR")]

#: The commit time at which ``LOAN_STATE_AS_OF_SQL`` looks at the loan table.
STATE_TIME = "2025-08-15 12:00:00"


def _merge_sql(table: str, key: str, fields: list[tuple[str, str]], when: str = "true") -> str:
    return f"""
WITH v AS (SELECT * FROM {feed_changes(table)} c WHERE {when} AND (op = 'DELETE' OR {json_ok('new_row')})),
last AS (SELECT DISTINCT ON (row_key) * FROM v ORDER BY row_key, seq DESC)
SELECT row_key AS {key}, {', '.join(f"{json_field('new_row', f, t)} AS {f}" for f, t in fields)}
FROM last WHERE op <> 'DELETE'
UNION ALL
SELECT * FROM {table} WHERE {key} NOT IN (SELECT row_key FROM last)
"""


MERGE_LOAN_CHANGES_SQL = _merge_sql("book_loans", "loan_id", _LOAN_FIELDS)
LOAN_STATE_AS_OF_SQL = _merge_sql("book_loans", "loan_id", _LOAN_FIELDS, f"changed_at <= TIMESTAMP '{STATE_TIME}'")
MERGE_RESERVATION_CHANGES_SQL = _merge_sql("reservations", "reservation_id", _RESERVATION_FIELDS)

MERGE_STAFF_CHANGES_SQL = f"""
WITH v AS (SELECT * FROM {feed_changes('staff')} c WHERE op = 'DELETE' OR {json_ok('new_row')}),
last AS (SELECT DISTINCT ON (row_key) row_key, {json_field('new_row', 'salary', 'DECIMAL(10,2)')} AS pay FROM v ORDER BY row_key, seq DESC)
SELECT staff_id, staff_name, position, hire_date, CASE WHEN row_key IS NULL THEN salary ELSE pay END AS salary
FROM staff LEFT JOIN last ON row_key = staff_id WHERE staff_id NOT IN (SELECT row_key FROM v WHERE op = 'DELETE')
"""

LOG_RESERVATION_STATUS_SQL = f"""
SELECT seq, row_key AS reservation_id, {json_field('old_row', 'status', 'VARCHAR')} AS old_status,
       {json_field('new_row', 'status', 'VARCHAR')} AS new_status, CAST(changed_at AS DATE) AS change_date
FROM {feed_changes('reservations', 'UPDATE')} c
WHERE {json_ok('old_row')} AND {json_ok('new_row')}
  AND {json_field('old_row', 'status', 'VARCHAR')} IS DISTINCT FROM {json_field('new_row', 'status', 'VARCHAR')}
"""

LOG_SALARY_CHANGE_SQL = f"""
SELECT seq, {json_field('new_row', 'staff_id', 'BIGINT')} AS emp_id, {json_field('old_row', 'salary', 'DECIMAL(18,2)')} AS old_salary,
       {json_field('new_row', 'salary', 'DECIMAL(18,2)')} AS new_salary, changed_at
FROM {feed_changes('staff', 'UPDATE')} c
WHERE list_contains(set_cols, 'salary') AND {json_ok('old_row')} AND {json_ok('new_row')}
"""

LOG_DUE_DATE_CHANGES_SQL = f"""
SELECT seq, 'Due Date changed from ' || strftime({json_field('old_row', 'due_date', 'DATE')}, '%Y-%m-%d') || ' to '
            || strftime({json_field('new_row', 'due_date', 'DATE')}, '%Y-%m-%d') AS action_type,
       'practice_loans' AS table_name, {json_field('new_row', 'member_id', 'BIGINT')} AS member_id, changed_at AS log_date
FROM {feed_changes('book_loans', 'UPDATE')} c
WHERE list_contains(set_cols, 'due_date') AND {json_ok('old_row')} AND {json_ok('new_row')}
"""

MERGE_MEMBER_CHANGES_SQL = f"""
WITH v AS (SELECT * FROM {feed_changes('members')} c WHERE op = 'DELETE' OR {json_ok('new_row')}),
e AS (SELECT v.*, m.member_id IS NOT NULL AS in_roster,
             last_value(CASE WHEN op IN ('INSERT', 'DELETE') THEN op END IGNORE NULLS)
               OVER (PARTITION BY row_key ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS last_id
      FROM v LEFT JOIN members m ON m.member_id = v.row_key),
p AS (SELECT *, CASE WHEN last_id IS NULL THEN in_roster ELSE last_id = 'INSERT' END AS present FROM e),
lw AS (SELECT DISTINCT ON (row_key) row_key, {json_field('new_row', 'member_name', 'VARCHAR')} AS name,
              {json_field('new_row', 'join_date', 'DATE')} AS jd
       FROM p WHERE (op = 'INSERT' AND NOT present) OR (op = 'UPDATE' AND present) ORDER BY row_key, seq DESC),
li AS (SELECT DISTINCT ON (row_key) row_key, op FROM v WHERE op IN ('INSERT', 'DELETE') ORDER BY row_key, seq DESC),
k AS (SELECT member_id AS key FROM members UNION SELECT row_key FROM v)
SELECT k.key AS member_id,
       CASE WHEN lw.row_key IS NOT NULL THEN lw.name ELSE m.first_name || ' ' || m.last_name END AS member_name,
       CASE WHEN lw.row_key IS NOT NULL THEN lw.jd ELSE m.join_date END AS join_date
FROM k LEFT JOIN members m ON m.member_id = k.key LEFT JOIN lw ON lw.row_key = k.key LEFT JOIN li ON li.row_key = k.key
WHERE CASE WHEN li.op IS NULL THEN m.member_id IS NOT NULL ELSE li.op = 'INSERT' END
"""

_LOAN_STRUCT = "struct_pack(" + ", ".join(f"{c} := {{t}}.{c}" for c in LOAN_COLUMNS) + ")"

DIFF_LOAN_SNAPSHOTS_SQL = f"""
WITH a AS ({MERGE_LOAN_CHANGES_SQL}),
j AS (SELECT b.loan_id AS bk, a.loan_id AS ak, {_LOAN_STRUCT.format(t='b')} AS old_s, {_LOAN_STRUCT.format(t='a')} AS new_s,
             list_filter([{', '.join(f"CASE WHEN b.{c} IS DISTINCT FROM a.{c} THEN '{c}' END" for c in LOAN_COLUMNS)}],
                         lambda x: x IS NOT NULL) AS diffs
      FROM book_loans b FULL JOIN a ON a.loan_id = b.loan_id)
SELECT coalesce(bk, ak) AS loan_id,
       CASE WHEN bk IS NULL THEN 'INSERT' WHEN ak IS NULL THEN 'DELETE' ELSE 'UPDATE' END AS op,
       CASE WHEN bk IS NOT NULL THEN old_s END AS old_row, CASE WHEN ak IS NOT NULL THEN new_s END AS new_row,
       CASE WHEN bk IS NOT NULL AND ak IS NOT NULL THEN diffs ELSE []::VARCHAR[] END AS changed_cols
FROM j WHERE bk IS NULL OR ak IS NULL OR len(diffs) > 0
"""


def _json_text_sql(col: str) -> str:
    """DuckDB: the seven loan fields of image ``col`` as compact JSON text, NULL fields kept."""
    def value(field: str, kind: str) -> str:
        if kind == "DATE":
            return f"""coalesce('"' || strftime({json_field(col, field, 'DATE')}, '%Y-%m-%d') || '"', 'null')"""
        if kind == "MONEY":
            return f"coalesce(printf('%.2f', {json_field(col, field, 'DECIMAL(7,2)')}), 'null')"
        return f"coalesce(CAST({json_field(col, field, 'BIGINT')} AS VARCHAR), 'null')"

    kinds = {"loan_id": "BIGINT", "book_id": "BIGINT", "member_id": "BIGINT", "loan_date": "DATE",
             "due_date": "DATE", "return_date": "DATE", "fine": "MONEY"}
    pieces = [f"""'{"," if i else "{"}"{f}":' || {value(f, k)}""" for i, (f, k) in enumerate(kinds.items())]
    return " || ".join(pieces) + " || '}'"


AUDIT_LOAN_CHANGES_SQL = f"""
SELECT seq, op AS event_type,
       CASE WHEN op = 'DELETE' THEN {json_field('old_row', 'book_id', 'BIGINT')} ELSE {json_field('new_row', 'book_id', 'BIGINT')} END
         AS book_id,
       CASE WHEN op = 'DELETE' THEN {json_field('old_row', 'member_id', 'BIGINT')} ELSE {json_field('new_row', 'member_id', 'BIGINT')} END
         AS member_id,
       changed_at AS event_time,
       CASE WHEN {json_ok('old_row')} THEN {_json_text_sql('old_row')} ELSE old_row END AS old_data,
       CASE WHEN {json_ok('new_row')} THEN {_json_text_sql('new_row')} ELSE new_row END AS new_data
FROM {feed_changes('book_loans')} c
"""
