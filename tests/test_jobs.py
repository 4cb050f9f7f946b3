"""Laws of the loading, checking, export and stream jobs."""

import datetime as dt
import os
import tempfile
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from lendwise import jobs
from lendwise.functions.schemas import CORE_TABLES, ROW_CHANGES
from lendwise.operators import dashboard, feed
from lendwise.plans import constraint_changes, export, quality
from lendwise.plans.publish import current
from lendwise.sources.tables import Library
from lendwise.streaming import feed_stream

from . import oracle


def _fresh(prefix):
    return tempfile.mkdtemp(prefix=prefix, dir="/tmp")


def test_load_keeps_plus_quarantines_everything(spark, tables_dir):
    out = _fresh("lendwise-load-")
    summary = {r.table_name: r for r in quality.load_library_extracts(spark, tables_dir, out).collect()}
    for table, r in summary.items():
        assert r.rows_read == len(oracle.rows(tables_dir, table))
        assert r.rows_kept + r.rows_quarantined == r.rows_read
    run = [d for d in os.listdir(out) if d.startswith("load-")][0]
    clean = Library(spark, {t: spark.read.parquet(f"{out}/{run}/clean/{t}") for t in summary})
    left = quality.check_constraints(clean).where(~F.col("constraint_name").startswith("fk_")).count()
    assert left == 0


def test_check_constraints_finds_planted_violations(spark):
    # Made-up rows for the test: a duplicated review id, a rating of 9, an orphan book, a long status.
    lib = Library(
        spark,
        {
            "genres": spark.createDataFrame([(1, "Poetry")], "genre_id long, genre_name string"),
            "authors": spark.createDataFrame([(1, "A", "X")], "author_id long, author_name string, nationality string"),
            "members": spark.createDataFrame(
                [(1, "Ann", "Lee", None, None, None, None, None, None)],
                "member_id long, first_name string, last_name string, email string, phone string, address string, "
                "membership_type string, join_date date, expiry_date date",
            ),
            "books": spark.createDataFrame(
                [(1, "T", 1, 1, 2000, 1.0, 1)],
                "book_id long, title string, author_id long, genre_id long, published_year int, price double, stock int",
            ),
            "staff": spark.createDataFrame([], "staff_id long, staff_name string, position string, hire_date date, salary decimal(10,2)"),
            "book_loans": spark.createDataFrame(
                [(1, 7, 1, None, None, None, None), (2, None, None, None, None, None, None)],
                "loan_id long, book_id long, member_id long, loan_date date, due_date date, return_date date, fine decimal(7,2)",
            ),
            "reservations": spark.createDataFrame(
                [(1, 1, 1, None, "Pending long text")],
                "reservation_id long, book_id long, member_id long, reservation_date date, status string",
            ),
            "payments": spark.createDataFrame([], "payment_id long, member_id long, amount decimal(10,2), payment_date date, payment_type string"),
            "reviews": spark.createDataFrame(
                [(5, 1, 1, 9, None, ""), (5, 1, 1, 3, None, ""), (None, 1, 1, None, None, "")],
                "review_id long, member_id long, book_id long, rating int, review_date date, comments string",
            ),
        },
    )
    got = sorted(tuple(r) for r in quality.check_constraints(lib).collect())
    assert got == sorted([
        ("book_loans", "fk_book_id", 1),
        ("reservations", "length_status", 1),
        ("reviews", "pk_duplicate", 5),
        ("reviews", "rating_range", 5),
        ("reviews", "pk_null", None),
    ])


def test_key_checks_neither_sort_nor_shuffle_whole_rows(spark, tables_dir, monkeypatch, capsys):
    lib = Library.read(spark, tables_dir)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = quality.annotate(lib, "book_loans")
        checked.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
        # Too many broken keys to send: the rows are shuffled to them, with the same result over several tasks.
        monkeypatch.setattr(quality, "FEW_KEYS", -1)
        monkeypatch.setattr(quality, "KEYS_PER_TASK", 100)
        shuffled = quality.annotate(lib, "book_loans")
        assert sorted(map(str, shuffled.collect())) == sorted(map(str, checked.collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_export_is_replaced_whole(spark, tables_dir):
    out = _fresh("lendwise-export-")
    lib = Library.read(spark, tables_dir)
    first = {r.dataset: r.row_count for r in export.export_dashboard(lib, out, oracle.AS_OF).collect()}
    run1 = current(spark, out)
    assert set(first) == set(export.DASHBOARD_DATASETS)
    second = {r.dataset: r.row_count for r in export.export_dashboard(lib, out, oracle.AS_OF).collect()}
    run2 = current(spark, out)
    assert run2 != run1 and first == second
    assert export.read_published(spark, out, "kpi_cards").count() == 1


def test_stored_reports_replace_on_refresh(spark, tables_dir):
    out = _fresh("lendwise-stored-")
    lib = Library.read(spark, tables_dir)
    export.refresh_stored_reports(lib, out)
    fewer = lib.replace(books=lib.books.limit(3))
    counts = {r.report: r.row_count for r in export.refresh_stored_reports(fewer, out).collect()}
    assert counts["books_snapshot"] == 3
    assert export.read_published(spark, out, "books_snapshot").count() == 3


def _split_feed(spark, tables_dir, parts):
    """Copies of the feed in arrival order, split into ``parts`` files, as a landing folder would hold."""
    src = f"{_fresh('lendwise-feed-src-')}/all"
    feed = spark.read.parquet(f"{tables_dir}/row_changes.parquet").repartitionByRange(parts, "arrived_at", "seq")
    feed.write.parquet(src)
    return sorted(os.path.join(src, f) for f in os.listdir(src) if f.endswith(".parquet"))


def test_loan_rule_stream_survives_restart(spark, tables_dir):
    files = _split_feed(spark, tables_dir, 4)
    landing = _fresh("lendwise-landing-")
    out, ckpt = _fresh("lendwise-rules-out-"), _fresh("lendwise-rules-ckpt-")
    for i, f in enumerate(files[:2]):
        os.link(f, f"{landing}/part-{i}.parquet")
    feed_stream.start_loan_rules(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    for i, f in enumerate(files[2:], start=2):
        os.link(f, f"{landing}/part-{i}.parquet")
    # Files 0 and 1 land again, as a redelivery, under new names.
    for i, f in enumerate(files[:2]):
        os.link(f, f"{landing}/again-{i}.parquet")
    feed_stream.start_loan_rules(spark, landing, out, ckpt, files_per_batch=1).awaitTermination()
    got = feed_stream.decisions_so_far(spark, out)
    want = jobs.apply_loan_rules(spark, tables_dir)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_batch_reads_only_the_ranges_it_touches(spark, scratch_dir):
    out = f"{scratch_dir}/ranges"
    change = "table_name string, op string, row_key long, old_row string, new_row string, set_cols array<string>, changed_at timestamp_ntz, arrived_at timestamp_ntz"
    now = dt.datetime(2025, 9, 1)
    for batch_id, first in enumerate([0, 1, 2, 3, 1]):
        seqs = [first * feed_stream.RANGE + i for i in range(5)]
        rows = [(seq, "book_loans", "DELETE", seq, None, None, [], now, now) for seq in seqs]
        feed_stream.loan_rules_batch(spark.createDataFrame(rows, f"seq long, {change}"), batch_id, out)
    files = feed_stream.judged_before(spark, out, [2], 5).inputFiles()
    assert len(files) == 1 and "range=2" in files[0]
    assert feed_stream.judged_before(spark, out, [1], 1).count() == 0  # a batch that runs again does not see itself
    assert feed_stream.decisions_so_far(spark, out).count() == 20  # the redelivered batch added nothing


def test_refresh_stream_equals_batch_merge(spark, tables_dir):
    files = _split_feed(spark, tables_dir, 3)
    landing = _fresh("lendwise-landing-")
    out, ckpt = _fresh("lendwise-refresh-out-"), _fresh("lendwise-refresh-ckpt-")
    os.link(files[0], f"{landing}/part-0.parquet")
    feed_stream.refresh(spark, landing, tables_dir, out, ckpt, oracle.AS_OF, files_per_batch=1)
    for i, f in enumerate(files[1:], start=1):
        os.link(f, f"{landing}/part-{i}.parquet")
    os.link(files[0], f"{landing}/again.parquet")  # a redelivery
    feed_stream.refresh(spark, landing, tables_dir, out, ckpt, oracle.AS_OF, files_per_batch=1)
    lib = Library.read(spark, tables_dir)
    want = {t: feed.merge_table(lib, t)[0] for t in ("book_loans", "reservations")}
    want["staff"] = feed.merge_staff(lib)[0]
    want["members"] = feed.merge_member_table(lib)
    for table, rows in want.items():
        got = feed_stream.current_table(spark, out, table)
        assert got.exceptAll(rows).count() == 0 and rows.exceptAll(got).count() == 0, table
    merged = lib.replace(**want)
    cards = export.read_published(spark, f"{out}/dashboard", "kpi_cards")
    assert cards.collect() == dashboard.kpi_cards(merged, oracle.AS_OF).select(*cards.columns).collect()


def test_feed_changes_salaries_reservations_and_names(spark):
    """A made-up feed of one change per case."""
    def table(name, *rows):
        return spark.createDataFrame(rows, CORE_TABLES[name])

    def change(seq, name, op, key, new):
        return (seq, name, op, key, None, new, None, None, None)

    member = (None,) * 4 + ("Gold", date(2024, 1, 1), None)
    lib = Library(spark, {
        "staff": table("staff", (1, "Ann", "Desk", None, Decimal(10)), (2, "Bo", "Desk", None, None), (3, "Cy", "Desk", None, None)),
        "reservations": table("reservations", (1, 5, 7, None, "Pending")),
        "members": table("members", (1, "Ann", "Lee Roy", *member[1:]), (2, "Bo", "Day", *member[1:]), (3, "Cy", "Oak", *member[1:])),
        "row_changes": spark.createDataFrame([
            change(1, "staff", "UPDATE", 1, '{"staff_id": 1, "salary": 20.5}'),
            change(2, "staff", "UPDATE", 2, '{"staff_id": 2, "salary": 99999999999.0}'),  # too large for the column
            change(3, "staff", "UPDATE", 9, '{"staff_id": 9, "salary": 5}'),  # no such row
            change(10, "staff", "DELETE", 3, None),
            change(11, "staff", "INSERT", 3, '{"staff_id": 3, "salary": 5}'),  # gone by then
            change(5, "reservations", "UPDATE", 1, '{"reservation_id": 1, "book_id": 5, "member_id": 7, "status": "Completed"}'),
            change(4, "reservations", "UPDATE", 1, '{"reservation_id": 1, "book_id": 5, "member_id": 7, "status": "Cancelled"}'),
            change(6, "members", "UPDATE", 1, '{"member_id": 1, "member_name": "Ann Lee Roy", "join_date": "2024-02-02"}'),
            change(7, "members", "UPDATE", 2, '{"member_id": 2, "member_name": "Bo van Day", "join_date": "2024-01-01"}'),
            change(8, "members", "DELETE", 3, None),
            change(9, "members", "INSERT", 4, '{"member_id": 4, "member_name": "Dee", "join_date": null}'),
        ], ROW_CHANGES),
    })
    staff, misses, misfits = feed.merge_staff(lib)
    assert {r.staff_id: (r.staff_name, r.salary) for r in staff.collect()} == {1: ("Ann", Decimal("20.50")), 2: ("Bo", None)}
    assert [r.seq for r in misfits.collect()] == [2]
    assert sorted(r.seq for r in misses.collect()) == [3, 11]
    assert [r.status for r in feed.merge_table(lib, "reservations")[0].collect()] == ["Completed"]
    got = {r.member_id: (r.first_name, r.last_name, r.membership_type, r.join_date) for r in feed.merge_member_table(lib).collect()}
    assert got == {
        1: ("Ann", "Lee Roy", "Gold", date(2024, 2, 2)), 2: ("Bo", "van Day", "Gold", date(2024, 1, 1)), 4: ("Dee", "", None, None),
    }


def test_last_change_of_a_loan_is_found_without_sorting(spark):
    def change(seq, op, key, book=None):
        return (seq, "book_loans", op, key, None, book and f'{{"loan_id": {key}, "book_id": {book}, "member_id": 7}}', None, None, None)

    loans = [(1, 5, 7, None, None, None, None), (2, 5, 7, None, None, None, None), (3, 5, 7, None, None, None, None)]
    changes = [change(1, "UPDATE", 1, 6), change(3, "UPDATE", 1, 8), change(3, "UPDATE", 1, 8), change(2, "UPDATE", 1, 7), change(4, "DELETE", 2), change(5, "INSERT", 4, 9)]
    lib = Library(spark, {"book_loans": spark.createDataFrame(loans, CORE_TABLES["book_loans"]), "row_changes": spark.createDataFrame(changes, ROW_CHANGES)})
    merged = feed.merge_table(lib, "book_loans")[0]
    assert sorted((r.loan_id, r.book_id) for r in merged.collect()) == [(1, 8), (3, 5), (4, 9)]
    assert "SortAggregate" not in merged._jdf.queryExecution().executedPlan().toString()


def test_constraint_changes_deal_rows_by_number(spark, monkeypatch):
    """However small the rows are on disk, more of them make more tasks."""
    tables = {name: spark.createDataFrame([], schema) for name, schema in CORE_TABLES.items()}
    ids = lambda name, *keys: spark.createDataFrame([(k,) + (None,) * (len(CORE_TABLES[name]) - 1) for k in keys], CORE_TABLES[name])
    tables |= {
        "members": ids("members", *range(8)), "books": ids("books", 5),
        "payments": spark.createDataFrame([(i, i % 10, None, None, None) for i in range(20)], "payment_id long, member_id long, a int, b int, c int"),
        "row_changes": spark.createDataFrame([
            (1, "members", "DELETE", 3, None, None, None, None, None),
            (2, "members", "INSERT", 8, None, '{"member_id": 8, "member_name": "Ann Lee"}', None, None, None),
        ], ROW_CHANGES),
    }
    monkeypatch.setattr(constraint_changes, "KEYS_PER_TASK", 1)
    got = constraint_changes.constraint_changes(Library(spark, tables))
    assert sorted((r.row_key, r.change) for r in got.collect()) == [(3, "new"), (8, "cured"), (13, "new"), (18, "cured")]
    assert got.rdd.getNumPartitions() == 1 + 4 + 9  # changed rows, and members of either state


def test_rule_logs_append_once_and_purge_deleted_members(spark, tables_dir):
    from lendwise.plans import apply

    out = _fresh("lendwise-apply-")
    lib = Library.read(spark, tables_dir)
    apply.apply_loan_rule_set(lib, out)
    first = spark.read.parquet(f"{out}/practice_loans_log").count()
    apply.apply_loan_rule_set(lib, out)
    assert spark.read.parquet(f"{out}/practice_loans_log").count() == first
    want = sum(len(v[6]) for v in oracle.loan_insert_rules(tables_dir).values())
    want += sum(len(v[6]) for v in oracle.loan_update_rules(tables_dir).values())
    want += sum(len(v[4]) for v in oracle.loan_delete_rules(tables_dir).values())
    assert first == want


def test_member_log_keeps_no_row_of_deleted_members(spark, tables_dir):
    out = _fresh("lendwise-member-log-")

    def log():
        return spark.read.parquet(f"{current(spark, out + '/practice_members_log')}/log")

    def run_all():
        jobs.member_insert_rules(spark, tables_dir, out=out)
        jobs.member_update_rules(spark, tables_dir, out=out)
        return jobs.member_delete_rules(spark, tables_dir, out=out)

    deleted = run_all().where("accepted").select("member_id")
    first = log()
    assert first.count() > 0
    assert first.join(deleted, "member_id", "left_semi").count() == 0
    run_all()
    assert log().exceptAll(first).count() == 0 and first.exceptAll(log()).count() == 0


def test_desk_results_are_published(spark, tables_dir):
    out = _fresh("lendwise-desk-")
    outcomes = jobs.borrow_books(spark, tables_dir, out=out)
    run = current(spark, out)
    assert outcomes.count() == len(oracle.requests(tables_dir, "borrow"))
    assert spark.read.parquet(f"{run}/book_loans").count() >= len(oracle.rows(tables_dir, "book_loans"))
