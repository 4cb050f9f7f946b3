"""Declared table constraints: finding the rows that break them and quarantining them on load.

Every row of a table gets the list of constraints it breaks (``annotate``): primary key NULL or
held by more than one row, a non-NULL foreign key with no parent row, a text longer than its
declared width (counted in Unicode code points), a rating outside 1-5. NULL passes the foreign
key, length and range checks. Foreign keys are checked against the parent table as read, so a
child of a quarantined parent stays clean.

Duplicate and orphan keys are found first, on the key columns alone and with a bounded number of rows
per task. Only these broken keys then meet the whole rows, which are neither shuffled nor sorted
while the broken keys are few enough to be sent to every task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.schemas import CORE_TABLES, FOREIGN_KEYS, LENGTH_LIMITS, PRIMARY_KEYS, RATING_RANGE
from ..session import cut_lineage
from ..sources.tables import Library, read_table
from .export import write_counted

BROKEN = "_broken"
#: Rows whose keys one task compares; more rows make more tasks.
KEYS_PER_TASK = 1_000_000
#: Up to so many broken keys are sent to every task, rather than shuffling whole rows.
FEW_KEYS = 1_000_000


def _find(df: DataFrame, column: str, keys: DataFrame, name: str) -> DataFrame:
    """``df`` with the column ``name``: the value of ``column`` if it is one of the distinct ``keys``, else NULL."""
    keys = cut_lineage(keys.select(F.col(column).alias(name)))
    return df.join(F.broadcast(keys) if keys.count() <= FEW_KEYS else keys, F.col(column) == F.col(name), "left")


def annotate(lib: Library, table: str) -> DataFrame:
    """The table's rows, each with ``_broken``: the names of the constraints it breaks."""
    rows = df = lib.table(table)
    pk = PRIMARY_KEYS[table]
    tasks = 1 + rows.count() // KEYS_PER_TASK
    keys = rows.where(F.col(pk).isNotNull()).select(pk).repartition(tasks, pk)
    df = _find(df, pk, keys.groupBy(pk).count().where("count > 1"), "_twice")
    checks = [(F.col(pk).isNull(), "pk_null"), (F.col("_twice").isNotNull(), "pk_duplicate")]
    for (child, col), (parent, parent_key) in FOREIGN_KEYS.items():
        if child != table:
            continue
        # Dealt by both keys, so that a parent with very many children does not fill one task.
        used = rows.where(F.col(col).isNotNull()).select(pk, col).repartition(tasks, pk, col).select(col).distinct()
        parents = lib.table(parent).select(F.col(parent_key).alias(col))
        df = _find(df, col, used.join(parents, col, "left_anti"), f"_orphan_{col}")
        checks.append((F.col(f"_orphan_{col}").isNotNull(), f"fk_{col}"))
    for (t, col), width in LENGTH_LIMITS.items():
        if t == table:
            checks.append((F.char_length(F.col(col)) > width, f"length_{col}"))
    if table == "reviews":
        lo, hi = RATING_RANGE
        checks.append((F.col("rating").isNotNull() & ~F.col("rating").between(lo, hi), "rating_range"))
    names = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for cond, name in checks])
    broken = F.filter(names, lambda x: x.isNotNull())
    cols = [f.name for f in CORE_TABLES[table].fields]
    return df.select(*cols, broken.alias(BROKEN))


def check_constraints(lib: Library) -> DataFrame:
    """One row per violation: table_name, constraint_name, row_key (NULL for ``pk_null``).

    A duplicated key is reported once per key value; every other violation once per row.
    """
    parts = []
    for table in CORE_TABLES:
        pk = PRIMARY_KEYS[table]
        rows = annotate(lib, table).select(
            F.lit(table).alias("table_name"), F.explode(BROKEN).alias("constraint_name"), F.col(pk).alias("row_key")
        )
        dup = rows.where(F.col("constraint_name") == "pk_duplicate").distinct()
        parts.append(rows.where(F.col("constraint_name") != "pk_duplicate").unionByName(dup))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def declared_constraints() -> list[tuple[str, str]]:
    """(table, constraint) of every declared constraint."""
    keys = [(table, name) for table in CORE_TABLES for name in ("pk_null", "pk_duplicate")]
    foreign = [(table, f"fk_{column}") for table, column in FOREIGN_KEYS]
    widths = [(table, f"length_{column}") for table, column in LENGTH_LIMITS]
    return [*keys, *foreign, *widths, ("reviews", "rating_range")]


def check_constraints_by_table(lib: Library) -> DataFrame:
    """Violations of every declared constraint, 0 included: table_name, constraint_name, violations."""
    pair = ["table_name", "constraint_name"]
    declared = lib.spark.createDataFrame(declared_constraints(), "table_name string, constraint_name string")
    found = check_constraints(lib).groupBy(*pair).agg(F.count(F.lit(1)).alias("violations"))
    return declared.join(found, pair, "left").select(*pair, F.coalesce("violations", F.lit(0)).alias("violations"))


def load_library_extracts(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Read the nine extracts with their declared schemas, write clean tables and quarantine.

    Writes ``<out>/clean/<table>`` with the rows that break nothing (unchanged) and
    ``<out>/quarantine/<table>`` with the other rows and the names of the constraints they break
    (``broken``); ``<out>/checked/<table>`` has all rows with those names. Returns one row per table: table_name, rows_read, rows_kept, rows_quarantined.
    """
    lib = Library(spark, {t: read_table(spark, root, t) for t in CORE_TABLES})
    run = f"{out.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    summary = []
    for table in CORE_TABLES:
        # Both writes read the annotated rows; they are stored first so that the joins run once.
        annotated = annotate(lib, table)
        annotated.write.parquet(f"{run}/checked/{table}")
        marked = spark.read.schema(annotated.schema).parquet(f"{run}/checked/{table}")
        q_path, c_path = f"{run}/quarantine/{table}", f"{run}/clean/{table}"
        quarantined = write_counted(marked.where(F.size(BROKEN) > 0).withColumnRenamed(BROKEN, "broken"), q_path)
        kept = write_counted(marked.where(F.size(BROKEN) == 0).drop(BROKEN), c_path)
        summary.append((table, kept + quarantined, kept, quarantined))
    return spark.createDataFrame(summary, "table_name string, rows_read long, rows_kept long, rows_quarantined long")


def _check_constraints_sql() -> str:
    parts = []
    for table in CORE_TABLES:
        pk = PRIMARY_KEYS[table]
        parts.append(f"SELECT '{table}' AS table_name, 'pk_null' AS constraint_name, CAST(NULL AS BIGINT) AS row_key "
                     f"FROM {table} WHERE {pk} IS NULL")
        parts.append(f"SELECT '{table}', 'pk_duplicate', {pk} FROM {table} WHERE {pk} IS NOT NULL "
                     f"GROUP BY {pk} HAVING count(*) > 1")
        for (child, col), (parent, parent_key) in FOREIGN_KEYS.items():
            if child == table:
                parts.append(f"SELECT '{table}', 'fk_{col}', {pk} FROM {table} t WHERE t.{col} IS NOT NULL "
                             f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = t.{col})")
        for (t, col), width in LENGTH_LIMITS.items():
            if t == table:
                parts.append(f"SELECT '{table}', 'length_{col}', {pk} FROM {table} WHERE length({col}) > {width}")
        if table == "reviews":
            lo, hi = RATING_RANGE
            parts.append(f"SELECT '{table}', 'rating_range', {pk} FROM {table} "
                         f"WHERE rating IS NOT NULL AND rating NOT BETWEEN {lo} AND {hi}")
    return "\nUNION ALL\n".join(parts)


#: DuckDB statement of ``check_constraints`` over views named after the tables.
CHECK_CONSTRAINTS_SQL = _check_constraints_sql()


CHECK_CONSTRAINTS_BY_TABLE_SQL = f"""
WITH v AS ({CHECK_CONSTRAINTS_SQL}),
d(table_name, constraint_name) AS (VALUES {', '.join(str(pair) for pair in declared_constraints())})
SELECT d.table_name, d.constraint_name, count(v.table_name) AS violations
FROM d LEFT JOIN v ON v.table_name = d.table_name AND v.constraint_name = d.constraint_name GROUP BY ALL
"""


def _load_summary_sql() -> str:
    parts = []
    for table in CORE_TABLES:
        pk = PRIMARY_KEYS[table]
        broken = [f"t.{pk} IS NULL",
                  f"t.{pk} IN (SELECT {pk} FROM {table} WHERE {pk} IS NOT NULL GROUP BY {pk} HAVING count(*) > 1)"]
        for (child, col), (parent, parent_key) in FOREIGN_KEYS.items():
            if child == table:
                broken.append(f"(t.{col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{parent_key} = t.{col}))")
        for (t, col), width in LENGTH_LIMITS.items():
            if t == table:
                broken.append(f"coalesce(length(t.{col}) > {width}, false)")
        if table == "reviews":
            lo, hi = RATING_RANGE
            broken.append(f"coalesce(t.rating NOT BETWEEN {lo} AND {hi}, false)")
        flag = " OR ".join(broken)
        parts.append(
            f"SELECT '{table}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE NOT ({flag})) AS rows_kept, "
            f"count(*) FILTER (WHERE {flag}) AS rows_quarantined FROM {table} t"
        )
    return "\nUNION ALL\n".join(parts)


#: DuckDB statement of the load summary: rows read, kept and quarantined per table.
LOAD_LIBRARY_EXTRACTS_SQL = _load_summary_sql()
