"""Keyed maintenance operators, optional rules and view registration on small made-up tables."""

import datetime as dt
import json

from lendwise.operators import maintenance, rules
from lendwise.plans.views import drop_views, register_views
from lendwise.sources.tables import Library

from . import oracle

SCHEMA = "id long, name string, n int"


def test_append_insert_update_delete(spark):
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA)
    appended = maintenance.append_rows(base, spark.createDataFrame([(3, "c")], "id long, name string"),
                                       {"n": maintenance.F.lit(7)})
    assert sorted(tuple(r) for r in appended.collect()) == [(1, "a", 1), (2, "b", 2), (3, "c", 7)]

    rows = spark.createDataFrame([(2, "x", 9, 1), (4, "d", 4, 2), (4, "e", 5, 3), (None, "z", 0, 4)],
                                 "id long, name string, n int, seq long")
    inserted = maintenance.insert_if_absent(base, rows, ["id"], order="seq")
    assert sorted((tuple(r) for r in inserted.collect()), key=str) == sorted(
        [(1, "a", 1), (2, "b", 2), (4, "d", 4), (None, "z", 0)], key=str)

    assert maintenance.insert_if_absent(base, rows.drop("seq"), ["id"]).where("id = 4").count() == 1

    ups = spark.createDataFrame([(1, 5, "p"), (1, 6, "q"), (9, 1, "r")], "id long, seq long, name string")
    updated, misses = maintenance.update_by_key(base, ups, "id")
    assert sorted(tuple(r) for r in updated.collect()) == [(1, "q", 1), (2, "b", 2)]
    assert [r.id for r in misses.collect()] == [9]

    kept, missed = maintenance.delete_by_key(base, spark.createDataFrame([(2,), (5,)], "id long"), "id")
    assert [r.id for r in kept.collect()] == [1] and [r.id for r in missed.collect()] == [5]

    nullable = spark.createDataFrame([(1, None, 1), (2, "b", 2)], SCHEMA)
    stay = maintenance.delete_where(nullable, maintenance.F.col("name") == "b")
    assert [r.id for r in stay.collect()] == [1]
    assert maintenance.truncate(base).count() == 0
    set_where = maintenance.update_where(nullable, maintenance.F.col("name") == "b", {"n": maintenance.F.lit(0)})
    assert sorted((tuple(r) for r in set_where.collect()), key=str) == [(1, None, 1), (2, "b", 0)]
    totals = maintenance.list_with_total(base)
    assert {r.total for r in totals.collect()} == {2}


def _feed(spark, rows):
    # Made-up change feed rows for the test.
    schema = ("seq long, table_name string, op string, row_key long, old_row string, new_row string, "
              "set_cols array<string>, changed_at timestamp_ntz, arrived_at timestamp_ntz")
    return Library(spark, {"row_changes": spark.createDataFrame(rows, schema)})


def test_optional_rules(spark):
    t = dt.datetime(2025, 9, 1, 10, 0)
    old = {"loan_id": 1, "book_id": 1, "member_id": 1, "loan_date": "2025-08-01", "due_date": "2025-08-15",
           "return_date": "2025-08-10", "fine": 0.0}
    moved = dict(old, loan_date="2025-08-02")
    lib = _feed(spark, [
        (1, "book_loans", "UPDATE", 1, json.dumps(old), json.dumps(moved), ["loan_date"], t, t),
        (2, "book_loans", "UPDATE", 1, json.dumps(dict(old, loan_date=None)), json.dumps(moved), ["loan_date"], t, t),
        (3, "members", "UPDATE", 5, json.dumps({"member_id": 5, "member_name": "A", "join_date": "2025-01-01"}),
         json.dumps({"member_id": 5, "member_name": "A", "join_date": "2025-01-02"}), ["join_date"], t, t),
        (4, "members", "DELETE", 6, json.dumps({"member_id": 6, "member_name": "B", "join_date": "2025-08-20"}),
         None, [], t, t),
    ])
    assert {r.seq: r.reason for r in rules.freeze_loan_date(lib).collect()} == {1: "loan_date_frozen", 2: None}
    assert {r.seq: r.reason for r in rules.freeze_returned_loan(lib).collect()} == {1: "returned_loan", 2: "returned_loan"}
    assert {r.seq: r.reason for r in rules.freeze_join_date(lib).collect()} == {3: "join_date_frozen"}
    assert {r.seq: r.reason for r in rules.protect_new_member(lib).collect()} == {4: "new_member"}


def test_register_views(spark, tables_dir):
    names = register_views(Library.read(spark, tables_dir), oracle.AS_OF, prefix="t_")
    assert spark.sql("SELECT total_loans FROM t_kpi_cards").count() == 1
    drop_views(spark, names)
    assert not spark.catalog.tableExists("t_kpi_cards")


def test_assign_ids_and_evolve(spark):
    base = spark.createDataFrame([(5, "a", 1)], SCHEMA)
    new = spark.createDataFrame([(None, "z", 3), (None, "y", 1), (None, "x", 2)], SCHEMA)
    got = maintenance.assign_ids(new.drop("id"), "id", [maintenance.F.col("n").asc()], existing=base)
    assert sorted((r.n, r.id) for r in got.collect()) == [(1, 6), (2, 7), (3, 8)]
    again = maintenance.assign_ids(new.drop("id"), "id", [maintenance.F.col("name").asc()], start=100)
    assert sorted((r.name, r.id) for r in again.collect()) == [("x", 101), ("y", 102), ("z", 103)]
    evolved = maintenance.evolve(base, add={"note": "string"}, drop=["n"])
    assert evolved.columns == ["id", "name", "note"] and evolved.collect()[0].note is None


def test_sizing_scales_partitions_with_input(spark, tables_dir):
    from lendwise.session import input_size, sizing

    small = sizing(input_size(spark, tables_dir), cores=8)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    big = sizing(100 * 10**12, cores=8000)
    assert int(big["spark.sql.shuffle.partitions"]) == -(-100 * 10**12 // (256 << 20))
