"""The loan rules over a whole feed, where each change meets the loan as accepted changes left it.

``rules`` judges every change alone, by the images it carries. Here a refused change leaves no trace:
the next change to the same loan starts from the last accepted state. The changes of each loan are read
in ``seq`` order behind the loan itself, and only its current state is kept between two of them, so a loan
that changes very often needs no more memory than any other.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from decimal import Decimal
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.schemas import BOOK_LOANS
from ..session import cut_lineage
from ..sources.changes import table_changes
from ..sources.tables import Library
from .rules import FINE_LIMIT, LATE_SURCHARGE, LATE_SURCHARGE_AFTER_DAYS, LOAN_PERIOD_DAYS, RETURN_RATE

_COLUMNS = BOOK_LOANS.names[1:]
_LOAN = "struct<book_id: long, member_id: long, loan_date: date, due_date: date, return_date: date, fine: decimal(18,2)>"
_LOAN_ARROW = pa.struct([
    ("book_id", pa.int64()), ("member_id", pa.int64()), ("loan_date", pa.date32()), ("due_date", pa.date32()),
    ("return_date", pa.date32()), ("fine", pa.decimal128(18, 2)),
])
_JUDGED_ARROW = pa.schema([
    ("seq", pa.int64()), ("loan_id", pa.int64()), ("accepted", pa.bool_()), ("reason", pa.string()), ("loan", _LOAN_ARROW),
    ("member_id", pa.int64()), ("logs", pa.list_(pa.string())), ("is_last", pa.bool_()),
])


def _insert(new: dict, day: dt.date) -> tuple[str | None, dict, list]:
    loaned, due = new["loan_date"], new["due_date"]
    if loaned and due and due < loaned:
        return "due_before_loan", new, []
    if loaned and loaned.weekday() >= 5:
        return "weekend_loan", new, []
    loaned = loaned or day
    return None, new | {"loan_date": loaned, "due_date": due or loaned + dt.timedelta(days=LOAN_PERIOD_DAYS)}, ["New Loan"]


def _update(old: dict, new: dict, assigned: set[str], day: dt.date) -> tuple[str | None, dict, list]:
    new = old | {c: new[c] for c in _COLUMNS if c in assigned}
    due, returned, fine = old["due_date"], new["return_date"], new["fine"]
    if fine is not None and returned and due and (returned - due).days > LATE_SURCHARGE_AFTER_DAYS:
        fine += LATE_SURCHARGE
    if fine is not None and fine > FINE_LIMIT:
        return "fine_limit", old, []
    logs = []
    if "due_date" in assigned:
        logs.append(f"Due Date changed from {due} to {new['due_date']}" if due and new["due_date"] else None)
    if due and due < day and old["return_date"] is None:
        logs.append("Overdue Loan")
    if "return_date" in assigned:  # priced by the date given, and stamped with the day of the change if it was open
        late = (returned - new["due_date"]).days if returned and new["due_date"] else 0
        fine = Decimal(str(RETURN_RATE)) * max(late, 0)
        returned = returned if old["return_date"] else day
    return None, new | {"return_date": returned, "fine": fine}, logs


def _delete(old: dict, day: dt.date) -> tuple[str | None, None, list]:
    if old["due_date"] and old["due_date"] > day:
        return "not_due", None, []
    return ("open_loan", None, []) if old["return_date"] is None else (None, None, ["Loan Delete"])


def judge(loan: dict | None, change: dict) -> tuple[str | None, dict | None, list]:
    """Reason to refuse ``change`` (None if accepted), the loan it would leave, and the log texts."""
    op, day = change["op"], change["day"]
    if op != "DELETE" and not change["readable"]:
        return "bad_image", None, []
    if (op == "INSERT") == (loan is not None):
        return "loan_exists" if loan else "no_loan", None, []
    if op == "INSERT":
        return _insert(change["loan"], day)
    return _update(loan, change["loan"], set(change["assigned"]), day) if op == "UPDATE" else _delete(loan, day)


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    done: list[dict] = []
    for loan_id, entries in groupby(rows, key=lambda row: row["loan_id"]):
        loan, told = None, None
        for entry in entries:
            if entry["seq"] is None:
                loan = entry["loan"]
                continue
            if told:
                done.append(told)
            reason, after, logs = judge(loan, entry)
            member = (after or loan or {}).get("member_id")
            loan = loan if reason else after
            told = {"seq": entry["seq"], "loan_id": loan_id, "accepted": reason is None, "reason": reason, "loan": loan,
                    "member_id": member, "logs": logs, "is_last": False}
            if len(done) > 10_000:
                yield pa.RecordBatch.from_pylist(done, schema=_JUDGED_ARROW)
                done = []
        if told:
            done.append(told | {"is_last": True})
    yield pa.RecordBatch.from_pylist(done, schema=_JUDGED_ARROW)


def replay_loan_rules(lib: Library) -> tuple[DataFrame, DataFrame]:
    """(every change with its verdict, the loan table that the accepted changes leave).

    Refused before the rules: bad_image (an insert or update that cannot be read), loan_exists and no_loan.
    An update takes only the columns that it assigns from its image. Verdicts have seq, loan_id, accepted,
    reason, loan (its state after the change, NULL if there is none), member_id and logs.
    """
    changes = table_changes(lib, "book_loans")
    shaped = lambda prefix: F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in _COLUMNS]).cast(_LOAN).alias("loan")
    changes = changes.select(
        F.col("row_key").alias("loan_id"), "seq", "op", F.col("new_ok").alias("readable"), F.col("set_cols").alias("assigned"), F.col("change_day").alias("day"), shaped("new.")
    )
    touched = changes.select("loan_id").distinct()
    loans = lib.book_loans.join(touched, "loan_id", "left_semi").select("loan_id", shaped(""))
    entries = changes.unionByName(loans, allowMissingColumns=True).repartition("loan_id").sortWithinPartitions("loan_id", F.col("seq").asc_nulls_first())
    judged = cut_lineage(entries.mapInArrow(
        _replay, f"seq long, loan_id long, accepted boolean, reason string, loan {_LOAN}, member_id long, logs array<string>, is_last boolean"
    ))
    left = judged.where("is_last and loan is not null").select("loan_id", "loan.*")
    left = left.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in BOOK_LOANS.fields])
    return judged.drop("is_last"), lib.book_loans.join(touched, "loan_id", "left_anti").select(*BOOK_LOANS.names).unionByName(left)
