"""Random small counter days against the one-at-a-time replays.

Each case builds tiny made-up tables (a few members and books, copies 0-2, some open loans and
pending reservations) and a day of requests full of double taps, unknown ids, NULLs and shared
loan ids, so that the closed forms of the desk operators are tested where order matters most.
"""

import datetime as dt
import os
import random
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendwise import jobs
from lendwise.functions.schemas import ALL_TABLES
from lendwise.operators import desk, desk_day
from lendwise.sources.tables import Library

from . import oracle

D0 = dt.date(2025, 9, 1)


def _write(root, name, schema, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), f"{root}/{name}.parquet")


def _day(seed: int) -> str:
    rnd = random.Random(seed)
    root = tempfile.mkdtemp(prefix=f"lendwise-case-{seed}-", dir="/tmp")
    members = [1, 2, 3, 4]
    books = [1, 2, 3]

    def some(pool, unknown):
        r = rnd.random()
        return None if r < 0.08 else (unknown if r < 0.16 else rnd.choice(pool))

    _write(root, "members", pa.schema([("member_id", pa.int64()), ("first_name", pa.string()), ("last_name", pa.string()),
                                       ("email", pa.string()), ("phone", pa.string()), ("address", pa.string()),
                                       ("membership_type", pa.string()), ("join_date", pa.date32()),
                                       ("expiry_date", pa.date32())]),
           [{"member_id": m, "first_name": "F", "last_name": "L", "join_date": D0,
             "expiry_date": rnd.choice([None, D0, dt.date(2028, 2, 29)])} for m in members])
    _write(root, "books", pa.schema([("book_id", pa.int64()), ("title", pa.string()), ("author_id", pa.int64()),
                                     ("genre_id", pa.int64()), ("published_year", pa.int32()), ("price", pa.float64()),
                                     ("stock", pa.int32())]),
           [{"book_id": b, "title": f"T{b}", "stock": rnd.choice([0, 1, 2, None])} for b in books])
    loans = []
    for i in range(rnd.randint(0, 6)):
        loans.append({"loan_id": 100 + i, "book_id": some(books, 9), "member_id": some(members, 99),
                      "loan_date": D0, "due_date": D0 + dt.timedelta(days=rnd.choice([7, 14, 60])),
                      "return_date": rnd.choice([None, None, D0 + dt.timedelta(days=3)]),
                      "fine": rnd.choice([None, Decimal("0.00"), Decimal("5.00")])})
    _write(root, "book_loans", pa.schema([("loan_id", pa.int64()), ("book_id", pa.int64()), ("member_id", pa.int64()),
                                          ("loan_date", pa.date32()), ("due_date", pa.date32()),
                                          ("return_date", pa.date32()), ("fine", pa.decimal128(7, 2))]), loans)
    res = []
    for i in range(rnd.randint(0, 8)):
        res.append({"reservation_id": 500 + i, "book_id": rnd.choice(books), "member_id": some(members, 99),
                    "reservation_date": rnd.choice([None, D0, D0 - dt.timedelta(days=2)]),
                    "status": rnd.choice(["Pending", "Pending", "pending", "Completed", "Cancelled"])})
    _write(root, "reservations", pa.schema([("reservation_id", pa.int64()), ("book_id", pa.int64()),
                                            ("member_id", pa.int64()), ("reservation_date", pa.date32()),
                                            ("status", pa.string())]), res)
    _write(root, "payments", pa.schema([("payment_id", pa.int64()), ("member_id", pa.int64()),
                                        ("amount", pa.decimal128(10, 2)), ("payment_date", pa.date32()),
                                        ("payment_type", pa.string())]), [])
    reqs = []
    for seq in range(1, rnd.randint(8, 30)):
        kind = rnd.choice(["borrow", "borrow", "return", "issue", "pay", "close", "restock"])
        r = {"seq": seq, "kind": kind, "requested_at": dt.datetime(2025, 10, 1, 9) + dt.timedelta(minutes=seq)}
        if kind in ("borrow", "return"):
            r.update(member_id=some(members, 99), book_id=some(books, 9))
        elif kind == "issue":
            r.update(loan_id=rnd.choice([None, 100, 200, 201, 202]), book_id=some(books, 9),
                     member_id=some(members, 99), due_date=D0 + dt.timedelta(days=40))
        elif kind in ("close", "restock"):
            r.update(loan_id=rnd.choice([None, 100, 101, 102, 200, 201, 999]), return_date=rnd.choice([None, D0, D0 + dt.timedelta(days=30)]))
        else:
            r.update(member_id=some(members, 99), amount=Decimal("3.00"))
        reqs.append(r)
        if rnd.random() < 0.2:  # a double tap repeats the request
            reqs.append(dict(r, seq=seq + 1000))
    _write(root, "desk_requests", pa.schema([("seq", pa.int64()), ("kind", pa.string()), ("member_id", pa.int64()),
                                             ("book_id", pa.int64()), ("loan_id", pa.int64()),
                                             ("return_date", pa.date32()), ("due_date", pa.date32()),
                                             ("amount", pa.decimal128(10, 2)), ("requested_at", pa.timestamp("us"))]),
           sorted(reqs, key=lambda r: r["seq"]))
    changes = []
    for i in range(rnd.randint(0, 10)):
        m = rnd.choice([1, 2, 3, None])
        changes.append({"seq": i + 1, "table_name": "book_loans", "op": "INSERT", "row_key": 900 + i,
                        "new_row": '{"loan_id": %d, "member_id": %s, "return_date": %s}'
                        % (900 + i, "null" if m is None else m, rnd.choice(["null", '"2025-09-02"'])),
                        "set_cols": [], "changed_at": dt.datetime(2025, 9, 1), "arrived_at": dt.datetime(2025, 9, 1)})
    _write(root, "row_changes", pa.schema([("seq", pa.int64()), ("table_name", pa.string()), ("op", pa.string()),
                                           ("row_key", pa.int64()), ("old_row", pa.string()), ("new_row", pa.string()),
                                           ("set_cols", pa.list_(pa.string())), ("changed_at", pa.timestamp("us")),
                                           ("arrived_at", pa.timestamp("us"))]), changes)
    return root


@pytest.mark.parametrize("seed", range(int(os.environ.get("LENDWISE_CASES", "6"))))
def test_random_counter_days(spark, seed):
    root = _day(seed)
    assert {r.seq: r.outcome for r in jobs.borrow_books(spark, root).collect()} == oracle.borrow_books(root)
    got = {r.seq: (r.closed_loans, r.promoted_member_id) for r in jobs.return_and_promote(spark, root).collect()}
    assert got == oracle.return_and_promote(root)
    got = {r.seq: (r.closed_loans, r.promoted_member_id) for r in jobs.return_and_promote_corrected(spark, root).collect()}
    assert got == oracle.return_and_promote_corrected(root)
    assert {r.seq: r.outcome for r in jobs.issue_loans(spark, root).collect()} == oracle.issue_loans(root)
    got = {r.member_id: (r.payments, r.new_expiry_date) for r in jobs.record_payments(spark, root).collect()}
    assert got == oracle.record_payments(root)
    got = {r.seq: (r.member_id, r.accepted, r.open_before) for r in jobs.limit_open_loans(spark, root).collect()}
    assert got == oracle.limit_open_loans(root)


def _same_day(root, result):
    outcomes, left = oracle.desk_day(root)
    assert {r.seq: (r.kind, r.outcome, r.loan_id) for r in result.outcomes.collect()} == outcomes
    assert {r.book_id: r.stock for r in result.tables["books"].collect()} == left["stock"]
    for name in ("book_loans", "reservations"):
        got = [tuple(r[c] for c in sorted(r.asDict())) for r in result.tables[name].collect()]
        want = [tuple(r[c] for c in sorted(r)) for r in left[name]]
        assert sorted(got, key=str) == sorted([tuple(v.quantize(oracle.CENT) if isinstance(v, Decimal) else v for v in r) for r in want], key=str)


@pytest.mark.parametrize("seed", range(int(os.environ.get("LENDWISE_CASES", "6"))))
def test_mixed_days_in_request_order(spark, seed):
    root = _day(seed + 100)
    slices = [1_000_000, 3][seed % 2]  # some days are served in very short slices
    _same_day(root, desk_day.process_desk_day(Library.read(spark, root), oracle.AS_OF, slices))


def test_whole_day_in_request_order(spark, tables_dir):
    _same_day(tables_dir, desk_day.process_desk_day(Library.read(spark, tables_dir), oracle.AS_OF))


@pytest.mark.parametrize("seed", range(int(os.environ.get("LENDWISE_CASES", "6"))))
def test_borrowing_within_a_limit(spark, seed):
    root = _day(seed + 200)
    for limit in (1, 2):
        got = {r.seq: r.outcome for r in jobs.borrow_within_limit(spark, root, max_open=limit).collect()}
        assert got == oracle.borrow_books(root, limit)


def test_whole_day_of_borrowing_within_a_limit(spark, tables_dir):
    result = desk.borrow_within_limit(Library.read(spark, tables_dir), oracle.AS_OF)
    outcomes = {r.seq: (r.outcome, r.loan_id) for r in result.outcomes.collect()}
    assert {seq: outcome for seq, (outcome, _) in outcomes.items()} == oracle.borrow_books(tables_dir, 4)
    assert result.rounds >= 1
    loaned = {loan_id for outcome, loan_id in outcomes.values() if outcome == "loaned"}
    old = {r["loan_id"] for r in oracle.rows(tables_dir, "book_loans")}
    assert {r.loan_id for r in result.tables["book_loans"].collect()} == old | loaned and not old & loaned


def test_refusals_that_free_copies_in_a_long_chain(spark, monkeypatch):
    """Each member takes one book and is refused the next, whose copy then goes to the next member."""
    monkeypatch.setattr(desk, "SLICE_REQUESTS", 3)
    links = 8
    asked = [pair for i in range(1, links + 1) for pair in ((i, i), (i, i + 1))]
    requests = spark.createDataFrame([(seq, "borrow", m, b) for seq, (m, b) in enumerate(asked, 1)], "seq long, kind string, member_id long, book_id long")
    books = spark.range(1, links + 2).select(F.col("id").alias("book_id"), F.lit(1).alias("stock"))
    tables = {t: spark.createDataFrame([], schema) for t, schema in ALL_TABLES.items()}
    tables |= {"desk_requests": requests, "members": spark.range(1, links + 1).withColumnRenamed("id", "member_id")}
    tables["books"] = spark.createDataFrame([], ALL_TABLES["books"]).unionByName(books, allowMissingColumns=True)
    result = desk.borrow_within_limit(Library(spark, tables), oracle.AS_OF, max_open=1)
    assert [r.outcome for r in result.outcomes.orderBy("seq").collect()] == ["loaned", "limit_reached"] * links
    assert result.rounds > 3
