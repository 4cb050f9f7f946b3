"""Preparing extracts for reports: one spelling per category, double-posted payments set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.schemas import CORE_TABLES, PRIMARY_KEYS
from ..sources.tables import Library
from .apply import write_run

#: The column of each table that names a category.
CATEGORIES = {
    "members": "membership_type",
    "staff": "position",
    "authors": "nationality",
    "reservations": "status",
    "payments": "payment_type",
}


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def one_spelling(df: DataFrame, column: str) -> DataFrame:
    """Add ``_was``, the old value, and give ``column`` the category's most frequent trimmed spelling.

    Values that differ only in case or in white space at either end are one category. Of equally
    frequent spellings the highest in code point order is taken. NULL stays.
    """
    spelling = _trimmed(F.col(column))
    counted = df.where(F.col(column).isNotNull()).groupBy(spelling.alias("_name")).agg(F.count(F.lit(1)).alias("_n"))
    names = counted.groupBy(F.lower("_name").alias("_category")).agg(F.max(F.struct("_n", "_name")).alias("_best"))
    named = df.join(names, F.lower(spelling) == F.col("_category"), "left").withColumn("_was", F.col(column))
    return named.withColumn(column, F.col("_best._name")).select(*df.columns, "_was")


def double_postings(payments: DataFrame) -> DataFrame:
    """(payment_id, kept_id) of payments that equal one with a lower id in everything else."""
    rest = [c for c in payments.columns if c != "payment_id"]
    kept = payments.groupBy(*rest).agg(F.min("payment_id").alias("kept_id"), F.max("payment_id").alias("_last"))
    kept = kept.where("kept_id < _last").select("kept_id", *[F.col(c).alias(f"_{c}") for c in rest])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rest]
    return payments.join(kept, same).where("payment_id > kept_id").select("payment_id", "kept_id")


def prepare_extracts(lib: Library, out: str) -> DataFrame:
    """Write the cleaned tables, the payments set aside and the log of corrections; the log.

    The log has a row per changed value, and one per payment set aside, whose new value is the id
    of the payment that stays. Cleaning the cleaned tables changes nothing.
    """
    named = {table: one_spelling(lib.table(table), column) for table, column in CATEGORIES.items()}
    steps = write_run(lib.spark, f"{out.rstrip('/')}/named", named)
    named = {table: lib.spark.read.parquet(f"{steps}/{table}") for table in CATEGORIES}
    clean = {table: df.select(*CORE_TABLES[table].names) for table, df in named.items()}
    doubles = double_postings(clean["payments"])
    log = doubles.select(
        F.lit("payments").alias("table_name"), F.col("payment_id").alias("row_key"), F.lit("payment_id").alias("column_name"),
        F.col("payment_id").cast("string").alias("old_value"), F.col("kept_id").cast("string").alias("new_value"),
    )
    for table, column in CATEGORIES.items():
        log = log.unionByName(named[table].where(F.col(column) != F.col("_was")).select(
            F.lit(table).alias("table_name"), F.col(PRIMARY_KEYS[table]).alias("row_key"), F.lit(column).alias("column_name"),
            F.col("_was").alias("old_value"), F.col(column).alias("new_value"),
        ))
    aside = clean["payments"].join(doubles, "payment_id")
    clean["payments"] = clean["payments"].join(doubles, "payment_id", "left_anti")
    run = write_run(lib.spark, out, {**clean, "payments_set_aside": aside, "corrections": log})
    return lib.spark.read.schema(log.schema).parquet(f"{run}/corrections")


def _named_sql(table: str, column: str) -> str:
    name = f"regexp_replace({column}, '^\\s+|\\s+$', '', 'g')"
    return f"""{table}_names AS (SELECT {name} AS name, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1),
{table}_best AS (SELECT lower(name) AS category, first(name ORDER BY n DESC, name DESC) AS name FROM {table}_names GROUP BY 1),
{table}_named AS (SELECT t.*, b.name FROM {table} t LEFT JOIN {table}_best b ON lower({name}) = b.category)"""


def _corrections_sql() -> str:
    logs = [
        f"SELECT '{t}' AS table_name, {PRIMARY_KEYS[t]} AS row_key, '{c}' AS column_name, {c} AS old_value, name AS new_value "
        f"FROM {t}_named WHERE name <> {c}" for t, c in CATEGORIES.items()
    ]
    rest = ", ".join("name" if c == "payment_type" else c for c in CORE_TABLES["payments"].names if c != "payment_id")
    kept = f"SELECT payment_id, min(payment_id) OVER (PARTITION BY {rest}) AS kept FROM payments_named"
    logs.append(f"SELECT 'payments', payment_id, 'payment_id', CAST(payment_id AS VARCHAR), CAST(kept AS VARCHAR) FROM ({kept}) WHERE payment_id > kept")
    return "WITH " + ",\n".join(_named_sql(t, c) for t, c in CATEGORIES.items()) + "\n" + "\nUNION ALL\n".join(logs)


#: The log of corrections in DuckDB SQL.
PREPARE_EXTRACTS_SQL = _corrections_sql()
