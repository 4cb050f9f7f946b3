"""CSV loading on small files made up for these tests."""

import datetime as dt

from lendwise.functions.schemas import CORE_TABLES
from lendwise.plans.csv_load import load_csv
from lendwise.plans.publish import current

REVIEWS = [
    "review_id,member_id,book_id,rating,review_date,comments",
    '1,2,3,5,2025-01-31," blanks, ""quotes""\nand a line break "',
    '2,2,3,5,2025-02-31,no such day',
    "3,2,3,5,2025-01-31",
    '4,,3,,,""',
    "5,x,3,4.5,2025-1-3,three misfits",
    "6,2,3,5,2025-01-31,É😀",
    "7,2,3,5,2025-01-31,",
]


def test_bad_records_are_set_aside_and_values_unchanged(spark, tmp_path):
    for table, schema in CORE_TABLES.items():
        lines = REVIEWS if table == "reviews" else [",".join(f.name for f in schema.fields)]
        (tmp_path / f"{table}.csv").write_bytes("".join(f"{line}\r\n" for line in lines).encode())
    report = {(r.table_name, r.column_name): tuple(r)[2:] for r in load_csv(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert report["reviews", "comments"] == (7, 4, 0, 3, len(' blanks, "quotes"\nand a line break ') + 2)
    assert report["reviews", "review_date"] == (7, 4, 2, 3, None)
    assert report["reviews", "member_id"] == (7, 4, 1, 3, None)
    assert report["books", "title"] == (0, 0, 0, 0, 0)

    run = current(spark, str(tmp_path / "out/csv"))
    loaded = {r.review_id: tuple(r)[1:] for r in spark.read.parquet(f"{run}/loaded/reviews").collect()}
    day = dt.date(2025, 1, 31)
    assert loaded == {
        1: (2, 3, 5, day, ' blanks, "quotes"\nand a line break '), 4: (None, 3, None, None, ""), 6: (2, 3, 5, day, "É😀"), 7: (2, 3, 5, day, None),
    }
    aside = {r.record[0]: (r.record, r.reasons) for r in spark.read.parquet(f"{run}/set_aside/reviews").collect()}
    assert {k: v[1] for k, v in aside.items()} == {"2": ["review_date"], "3": ["fields"], "5": ["member_id", "rating", "review_date"]}
    assert aside["3"][0].strip() == REVIEWS[3]
