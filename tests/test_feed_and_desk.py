"""Feed merges, row rules and counter operators against one-at-a-time replays (tests/oracle.py)."""

from decimal import Decimal

from lendwise import jobs
from lendwise.operators import desk, feed, replay
from lendwise.sources.tables import Library

from . import oracle


def _dec(v):
    return None if v is None else Decimal(v).quantize(oracle.CENT)


def test_merge_loan_changes(spark, tables_dir):
    got = {r.loan_id: oracle.loan_tuple(r.asDict()) for r in jobs.merge_loan_changes(spark, tables_dir).collect()}
    assert got == oracle.merge_loans(tables_dir)


def test_merge_loan_changes_is_idempotent(spark, tables_dir):
    lib = Library.read(spark, tables_dir)
    once = feed.merge_loan_changes(lib)
    twice = feed.merge_loan_changes(lib.replace(book_loans=once))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_merge_member_changes(spark, tables_dir):
    got = {r.member_id: tuple(r) for r in jobs.merge_member_changes(spark, tables_dir).collect()}
    assert got == oracle.merge_members(tables_dir)


def test_diff_replays_to_merged_table(spark, tables_dir):
    before = {r["loan_id"]: oracle.loan_tuple(r) for r in oracle.rows(tables_dir, "book_loans")}
    after = oracle.merge_loans(tables_dir)
    for d in jobs.diff_loan_snapshots(spark, tables_dir).collect():
        if d.op == "DELETE":
            assert d.changed_cols == [] and d.new_row is None
            before.pop(d.loan_id)
        else:
            new = oracle.loan_tuple(d.new_row.asDict())
            if d.op == "UPDATE":
                old = before[d.loan_id]
                names = ["loan_id", "book_id", "member_id", "loan_date", "due_date", "return_date", "fine"]
                assert d.changed_cols == [n for i, n in enumerate(names) if old[i] != new[i]]
            before[d.loan_id] = new
    assert before == after


def test_audit_rows(spark, tables_dir):
    import json

    got = {r.seq: r for r in jobs.audit_loan_changes(spark, tables_dir).collect()}
    changes = oracle.feed(tables_dir, "book_loans")
    assert set(got) == {c["seq"] for c in changes}
    for c in changes:
        r = got[c["seq"]]
        src = oracle.image(c["old_row"] if c["op"] == "DELETE" else c["new_row"])
        assert r.event_type == c["op"] and r.event_time == c["changed_at"]
        assert r.book_id == (src or {}).get("book_id") and r.member_id == (src or {}).get("member_id")
        for text, kept in ((c["new_row"], r.new_data), (c["old_row"], r.old_data)):
            img = oracle.image(text)
            if img is None:
                assert kept == text
            else:
                parsed = json.loads(kept)
                assert len(parsed) == 7
                assert oracle.loan_from_image(parsed["loan_id"], parsed)[1:] == oracle.loan_from_image(0, img)[1:]


def test_loan_insert_rules(spark, tables_dir):
    got = {r.seq: tuple(r) for r in jobs.loan_insert_rules(spark, tables_dir).collect()}
    assert got == oracle.loan_insert_rules(tables_dir)


def test_validate_new_loans(spark, tables_dir):
    got = {r.seq: tuple(r) for r in jobs.validate_new_loans(spark, tables_dir).collect()}
    want = {k: v[:6] for k, v in oracle.loan_insert_rules(tables_dir, corrected=True).items()}
    assert got == want


def test_loan_update_rules(spark, tables_dir):
    got = {r.seq: (r.seq, r.loan_id, r.return_date, _dec(r.fine), r.accepted, r.reason, r.logs)
           for r in jobs.loan_update_rules(spark, tables_dir).collect()}
    assert got == oracle.loan_update_rules(tables_dir)


def test_price_loan_returns(spark, tables_dir):
    got = {r.seq: (r.seq, r.loan_id, r.return_date, _dec(r.fine), r.accepted)
           for r in jobs.price_loan_returns(spark, tables_dir).collect()}
    want = {k: (v[0], v[1], v[2], v[3], v[4])
            for k, v in oracle.loan_update_rules(tables_dir, corrected=True, only_returns=True).items()}
    assert got == want


def test_loan_delete_rules(spark, tables_dir):
    got = {r.seq: tuple(r) for r in jobs.loan_delete_rules(spark, tables_dir).collect()}
    assert got == oracle.loan_delete_rules(tables_dir)


def test_apply_loan_rules_unions_the_three(spark, tables_dir):
    got = {r.seq: (r.op, r.accepted, r.reason, r.logs) for r in jobs.apply_loan_rules(spark, tables_dir).collect()}
    want = {}
    for k, v in oracle.loan_insert_rules(tables_dir).items():
        want[k] = ("INSERT", v[4], v[5], v[6])
    for k, v in oracle.loan_update_rules(tables_dir).items():
        want[k] = ("UPDATE", v[4], v[5], v[6])
    for k, v in oracle.loan_delete_rules(tables_dir).items():
        want[k] = ("DELETE", v[2], v[3], v[4])
    assert got == want


def test_member_rules(spark, tables_dir):
    got = {r.seq: tuple(r) for r in jobs.member_update_rules(spark, tables_dir).collect()}
    assert got == oracle.member_update_rules(tables_dir)
    got = {r.seq: tuple(r) for r in jobs.member_insert_rules(spark, tables_dir).collect()}
    assert got == oracle.member_insert_rules(tables_dir)


def test_borrow_books(spark, tables_dir):
    rows = jobs.borrow_books(spark, tables_dir).collect()
    assert {r.seq: r.outcome for r in rows} == oracle.borrow_books(tables_dir)
    ids = [r.loan_id for r in rows if r.outcome == "loaned"]
    max_id = max(r["loan_id"] for r in oracle.rows(tables_dir, "book_loans"))
    assert len(set(ids)) == len(ids) and all(i is not None and i > max_id for i in ids)
    assert all(r.loan_id is None for r in rows if r.outcome != "loaned")


def test_borrow_books_tables(spark, tables_dir):
    lib = Library.read(spark, tables_dir)
    result = desk.borrow_books(lib, oracle.AS_OF)
    outcomes = {r.seq: r.outcome for r in result.outcomes.collect()}
    loaned = sum(1 for o in outcomes.values() if o == "loaned")
    reserved = sum(1 for o in outcomes.values() if o == "reserved")
    assert result.tables["book_loans"].count() == lib.book_loans.count() + loaned
    assert result.tables["reservations"].count() == lib.reservations.count() + reserved
    before = sum(r["stock"] or 0 for r in oracle.rows(tables_dir, "books"))
    after = result.tables["books"].agg({"stock": "sum"}).collect()[0][0]
    nulls = sum(1 for r in oracle.rows(tables_dir, "books") if r["stock"] is None)
    assert nulls or after == before - loaned


def test_return_and_promote(spark, tables_dir):
    got = {r.seq: (r.closed_loans, r.promoted_member_id) for r in jobs.return_and_promote(spark, tables_dir).collect()}
    assert got == oracle.return_and_promote(tables_dir)


def test_issue_loans(spark, tables_dir):
    got = {r.seq: r.outcome for r in jobs.issue_loans(spark, tables_dir).collect()}
    assert got == oracle.issue_loans(tables_dir)


def test_close_loans(spark, tables_dir):
    got = {r.seq: (r.outcome, _dec(r.fine)) for r in jobs.close_loans(spark, tables_dir).collect()}
    assert got == oracle.close_loans(tables_dir)


def test_return_and_restock(spark, tables_dir):
    lib = Library.read(spark, tables_dir)
    result = desk.return_and_restock(lib, oracle.AS_OF)
    want, stock = oracle.return_and_restock(tables_dir)
    got = {r.seq: (r.outcome, _dec(r.fine)) for r in result.outcomes.collect()}
    assert got == want
    assert {r.book_id: r.stock for r in result.tables["books"].collect()} == stock


def test_record_payments(spark, tables_dir):
    got = {r.member_id: (r.payments, r.new_expiry_date) for r in jobs.record_payments(spark, tables_dir).collect()}
    assert got == oracle.record_payments(tables_dir)


def test_limit_open_loans(spark, tables_dir):
    got = {r.seq: (r.member_id, r.accepted, r.open_before) for r in jobs.limit_open_loans(spark, tables_dir).collect()}
    assert got == oracle.limit_open_loans(tables_dir)


def test_reject_duplicate_reservation(spark, tables_dir):
    got = {r.seq: r.accepted for r in jobs.reject_duplicate_reservation(spark, tables_dir).collect()}
    assert got == oracle.reject_duplicate_reservation(tables_dir)


def test_process_desk_day_gives_one_outcome_per_request(spark, tables_dir):
    rows = jobs.process_desk_day(spark, tables_dir).collect()
    seqs = [r.seq for r in rows]
    assert len(seqs) == len(set(seqs)) == len(oracle.rows(tables_dir, "desk_requests"))


def test_corrected_returns(spark, tables_dir):
    got = {r.seq: (r.closed_loans, r.promoted_member_id)
           for r in jobs.return_and_promote_corrected(spark, tables_dir).collect()}
    assert got == oracle.return_and_promote_corrected(tables_dir)
    got = {r.seq: (r.outcome, _dec(r.fine)) for r in jobs.return_and_restock_corrected(spark, tables_dir).collect()}
    assert got == oracle.return_and_restock_corrected(tables_dir)


def test_shelf_stock_reading(spark, tables_dir):
    from lendwise.operators import dashboard

    lib = Library.read(spark, tables_dir)
    shelf = {r.book_id: r.available_copies for r in dashboard.book_availability(lib, stock_is="shelf").collect()}
    assert shelf == {r["book_id"]: r["stock"] for r in oracle.rows(tables_dir, "books")}


def _same_rows(df, want):
    """``df`` holds exactly the rows of ``want`` (dicts), money compared by value."""
    def key(row):
        return tuple(str(_dec(v)) if isinstance(v, Decimal) else str(v) for v in (row[c] for c in df.columns))

    assert sorted(key(r.asDict()) for r in df.collect()) == sorted(key(r) for r in want)


def test_close_loans_table(spark, tables_dir):
    loans = {r["loan_id"]: dict(r) for r in oracle.rows(tables_dir, "book_loans")}
    oracle.close_loans(tables_dir, loans)
    _same_rows(desk.close_loans(Library.read(spark, tables_dir)).tables["book_loans"], loans.values())


def test_return_and_promote_tables(spark, tables_dir):
    want = {}
    oracle.return_and_promote(tables_dir, want)
    got = desk.return_and_promote(Library.read(spark, tables_dir), oracle.AS_OF).tables
    _same_rows(got["reservations"], want["reservations"])
    assert {r.book_id: r.stock for r in got["books"].collect()} == want["stock"]
    _same_rows(got["book_loans"], want["book_loans"])


def test_issue_loans_table(spark, tables_dir):
    outcomes = oracle.issue_loans(tables_dir)
    new = [
        {"loan_id": q["loan_id"], "book_id": q["book_id"], "member_id": q["member_id"], "loan_date": oracle.AS_OF,
         "due_date": q["due_date"], "return_date": None, "fine": None}
        for q in oracle.requests(tables_dir, "issue") if outcomes[q["seq"]] == "issued"
    ]
    got = desk.issue_loans(Library.read(spark, tables_dir), oracle.AS_OF).tables["book_loans"]
    _same_rows(got, [*oracle.rows(tables_dir, "book_loans"), *new])


def test_record_payments_tables(spark, tables_dir):
    moved = oracle.record_payments(tables_dir)
    top = max(r["payment_id"] for r in oracle.rows(tables_dir, "payments"))
    new = [
        {"payment_id": top + q["seq"], "member_id": q["member_id"], "amount": q["amount"], "payment_date": oracle.AS_OF,
         "payment_type": "Online"}
        for q in oracle.requests(tables_dir, "pay") if q["member_id"] in moved
    ]
    got = desk.record_payments(Library.read(spark, tables_dir), oracle.AS_OF).tables
    _same_rows(got["payments"], [*oracle.rows(tables_dir, "payments"), *new])
    expiry = {r["member_id"]: r["expiry_date"] for r in oracle.rows(tables_dir, "members")} | {m: day for m, (_, day) in moved.items()}
    assert {r.member_id: r.expiry_date for r in got["members"].collect()} == expiry


def test_replayed_loan_rules(spark, tables_dir):
    verdicts, loans = replay.replay_loan_rules(Library.read(spark, tables_dir))
    want, left = oracle.replay_loan_rules(tables_dir)
    assert {r.seq: (r.seq, r.loan_id, r.accepted, r.reason, r.loan and r.loan.return_date, r.loan and _dec(r.loan.fine)) for r in verdicts.collect()} == {
        seq: (*row[:5], _dec(row[5])) for seq, row in want.items()
    }
    _same_rows(loans, [{"loan_id": k, **v} for k, v in left.items()])


def test_refused_loan_changes_leave_no_trace(spark, tables_dir):
    lib = Library.read(spark, tables_dir)
    verdicts, loans = replay.replay_loan_rules(lib)
    accepted = lib.row_changes.join(verdicts.where("accepted").select("seq"), "seq")
    again = replay.replay_loan_rules(lib.replace(row_changes=accepted))[1]
    assert loans.exceptAll(again).count() == 0 and again.exceptAll(loans).count() == 0
