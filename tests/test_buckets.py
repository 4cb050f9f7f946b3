"""Tables stored in buckets: a change rewrites only the buckets of its keys."""

import datetime as dt
import json
import uuid

from lendwise.functions.schemas import CORE_TABLES
from lendwise.plans import buckets
from lendwise.sources.tables import Library

FEED = "seq long, table_name string, op string, row_key long, old_row string, new_row string, set_cols array<string>, changed_at timestamp_ntz, arrived_at timestamp_ntz"
DAY = dt.date(2025, 9, 1)
AT = dt.datetime(2025, 9, 2)


def _change(seq, op, key, status=None):
    # Row images made up for this test.
    row = {"reservation_id": key, "book_id": 1, "member_id": 2, "reservation_date": str(DAY), "status": status}
    return (seq, "reservations", op, key, None, json.dumps(row) if status else None, [], AT, AT)


def test_untouched_buckets_keep_their_files(spark, scratch_dir):
    out = f"{scratch_dir}/buckets-{uuid.uuid4().hex}"
    rows = {i: (i, 1, 2, DAY, "Pending") for i in range(40)}
    table = spark.createDataFrame(list(rows.values()), CORE_TABLES["reservations"])
    buckets.write_buckets(table, out, "reservations", 8)
    before = buckets.places(spark, out)

    def apply(*changes):
        lib = Library(spark, {"reservations": table, "row_changes": spark.createDataFrame(changes, FEED)})
        return buckets.apply_changes(lib, "reservations", out, 8)

    def stored():
        return {r.reservation_id: tuple(r) for r in buckets.read_buckets(spark, out, "reservations").collect()}

    touched = apply(_change(1, "UPDATE", 3, "Completed"), _change(2, "DELETE", 3), _change(3, "UPDATE", 3, "Approved"))
    after = buckets.places(spark, out)
    assert len(touched) == 1 and {b for b in before if before[b] != after[b]} == touched
    rows[3] = (3, 1, 2, DAY, "Approved")
    assert stored() == rows

    assert apply() == set() and buckets.places(spark, out) == after
    apply(_change(4, "INSERT", 99, "Pending"), *[_change(5 + i, "DELETE", i) for i in range(40)])
    assert stored() == {99: (99, 1, 2, DAY, "Pending")} and len(buckets.places(spark, out)) == 1
    apply(_change(50, "DELETE", 99))
    assert stored() == {}
