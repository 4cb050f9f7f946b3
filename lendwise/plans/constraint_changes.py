"""Which constraint violations a change feed brings into the tables, and which it cures.

Only rows that the feed can have changed are checked: those it names, and the rows of members that it
adds or removes. The result is the difference between a full check before and one after.

Rows are dealt to tasks by their number, not by their size on disk: ids compress so well that a task of
some megabytes would hold many millions of them. Joins look ids up in a hash table and sort nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.schemas import LENGTH_LIMITS, PRIMARY_KEYS
from ..operators.feed import MERGE_LOAN_CHANGES_SQL, MERGE_MEMBER_CHANGES_SQL, MERGE_RESERVATION_CHANGES_SQL, merge_member_changes, merge_table
from ..session import scratch_path
from ..sources.tables import Library
from .quality import KEYS_PER_TASK

#: Tables with rows that belong to a member; the feed changes the first two itself.
CHANGED, OWNED = ("book_loans", "reservations"), ("payments", "reviews")


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _look_up(rows: DataFrame, ids: DataFrame, column: str, how: str, tasks: int) -> DataFrame:
    """Join ``rows`` to ``ids``, which has each value of ``column`` once, in ``tasks`` tasks."""
    return rows.repartition(tasks, column).join(ids.repartition(tasks, column).hint("shuffle_hash"), column, how)


def _changed_keys(lib: Library, table: str, tasks: int) -> DataFrame:
    """The keys of ``table`` that the feed names, once each, under the name they have in the table."""
    keys = lib.row_changes.where(F.col("table_name") == table).select(F.col("row_key").alias(PRIMARY_KEYS[table]))
    return keys.repartition(tasks, PRIMARY_KEYS[table]).distinct()


def _members(lib: Library, tasks: int) -> DataFrame:
    """Every member of either state: member_id, and whether it exists before (``was``) and after the feed (``is``)."""
    changed = _changed_keys(lib, "members", tasks)
    left = merge_member_changes(lib.replace(members=_look_up(lib.members, changed, "member_id", "left_semi", tasks)))
    sources = {"was": lib.members, "named": changed, "left": left}
    marked = [df.select("member_id", *[F.lit(name == n).alias(n) for n in sources]) for name, df in sources.items()]
    ids = marked[0].unionByName(marked[1]).unionByName(marked[2]).where("member_id is not null").repartition(tasks, "member_id")
    ids = ids.groupBy("member_id").agg(*[F.max(n).alias(n) for n in sources])
    return ids.select("member_id", "was", (F.col("left") | F.col("was") & ~F.col("named")).alias("is")).where("was or is")


def _states(lib: Library, table: str, moved: DataFrame, tasks: int) -> DataFrame:
    """Rows of ``table`` that the feed can have changed, as they are ``before`` it, ``after`` it, or in both states."""
    key = PRIMARY_KEYS[table]
    too_long = F.char_length("status") > LENGTH_LIMITS[table, "status"] if (table, "status") in LENGTH_LIMITS else F.lit(False)
    book = F.col("book_id") if table in CHANGED else F.lit(None).cast("long")

    def state(rows: DataFrame, before: bool, after: bool) -> DataFrame:
        sides = F.lit(before).alias("before"), F.lit(after).alias("after")
        return rows.select(F.lit(table).alias("table_name"), F.col(key).alias("row_key"), "member_id", book.alias("book_id"), too_long.alias("too_long"), *sides)

    rows = lib.table(table)
    if table not in CHANGED:
        return state(_look_up(rows, moved, "member_id", "left_semi", tasks), True, True)
    changed = _changed_keys(lib, table, tasks)
    own = _look_up(rows, changed, key, "left_semi", tasks)
    others = _look_up(_look_up(rows, changed, key, "left_anti", tasks), moved, "member_id", "left_semi", tasks)
    merged = merge_table(lib.replace(**{table: own}), table)[0]
    return state(others, True, True).unionByName(state(own, True, False)).unionByName(state(merged, False, True))


def constraint_changes(lib: Library) -> DataFrame:
    """Violations found only after the feed ('new') or only before it ('cured'): table_name, constraint_name, row_key, change.

    Covers the foreign keys of loans, reservations, payments and reviews to members, those of loans and
    reservations to books, and the width of a reservation's status. A row that is deleted is cured.
    """
    tasks = lambda *tables: 1 + sum(t.count() for t in tables) // KEYS_PER_TASK
    members = _stored(_members(lib, tasks(lib.members, lib.row_changes)), "members")
    moved = members.where("was <> is").select("member_id")
    states = [_states(lib, t, moved, tasks(lib.table(t), lib.row_changes)) for t in (*CHANGED, *OWNED)]
    rows = states[0]
    for more in states[1:]:
        rows = rows.unionByName(more)
    rows = _stored(rows, "states")

    n = tasks(rows, members)
    books = lib.books.select("book_id").where("book_id is not null").repartition(n, "book_id").distinct().withColumn("has_book", F.lit(True))
    rows = _look_up(_look_up(rows, members, "member_id", "left", n), books, "book_id", "left", n)
    missing = lambda column, found: F.col(column).isNotNull() & ~F.coalesce(F.col(found), F.lit(False))
    broken: dict[str, tuple[Column, Column]] = {  # before and after the feed
        "fk_member_id": (missing("member_id", "was"), missing("member_id", "is")),
        "fk_book_id": (missing("book_id", "has_book"),) * 2,
        "length_status": (F.coalesce("too_long", F.lit(False)),) * 2,
    }
    found = F.array(*[
        F.struct(F.lit(name).alias("constraint_name"), (F.col("before") & old).alias("old"), (F.col("after") & new).alias("new"))
        for name, (old, new) in broken.items()
    ])
    found = rows.select("table_name", "row_key", F.inline(F.filter(found, lambda c: c["old"] | c["new"]))).repartition(n, "row_key")
    net = found.groupBy("table_name", "constraint_name", "row_key").agg(F.max("old").alias("old"), F.max("new").alias("new")).where("old <> new")
    return net.select("table_name", "constraint_name", "row_key", F.when(F.col("new"), "new").otherwise("cured").alias("change"))


def _full_check_sql(loans: str, reservations: str, members: str) -> str:
    tables = {"book_loans": loans, "reservations": reservations, "payments": "payments", "reviews": "reviews"}
    parts = []
    for table, source in tables.items():
        key = PRIMARY_KEYS[table]
        for column, parents in (("member_id", members), ("book_id", "books")):
            if column == "member_id" or table in CHANGED:
                parts.append(f"SELECT '{table}' AS table_name, 'fk_{column}' AS constraint_name, {key} AS row_key FROM {source} "
                             f"WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parents})")
    parts.append(f"SELECT 'reservations', 'length_status', reservation_id FROM {reservations} WHERE length(status) > {LENGTH_LIMITS['reservations', 'status']}")
    return "\nUNION ALL ".join(parts)


CONSTRAINT_CHANGES_SQL = f"""
WITH loans_after AS MATERIALIZED ({MERGE_LOAN_CHANGES_SQL}), reservations_after AS MATERIALIZED ({MERGE_RESERVATION_CHANGES_SQL}),
members_after AS MATERIALIZED ({MERGE_MEMBER_CHANGES_SQL}),
old AS ({_full_check_sql('book_loans', 'reservations', 'members')}),
new AS ({_full_check_sql('loans_after', 'reservations_after', 'members_after')})
SELECT *, 'new' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
UNION ALL SELECT *, 'cured' FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
"""
