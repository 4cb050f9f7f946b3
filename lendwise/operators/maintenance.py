"""Keyed table maintenance as bulk operators: append, insert-if-absent, update, delete, listing.

Parquet tables are not changed in place; each operator returns the new table (and, where a
request can miss, the misses) for the caller to write to a new location. Requests carry a
``seq`` when several may target one key; the last one wins. All of them are joins and
partial aggregations on the key.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_rows(df: DataFrame, rows: DataFrame, defaults: Mapping[str, Column] | None = None) -> DataFrame:
    """``df`` plus ``rows``; columns ``rows`` omits take their default, else NULL."""
    filled = rows
    for f in df.schema.fields:
        if f.name not in rows.columns:
            value = (defaults or {}).get(f.name, F.lit(None))
            filled = filled.withColumn(f.name, value.cast(f.dataType))
    return df.unionByName(filled.select(*[F.col(f.name).cast(f.dataType) for f in df.schema.fields]))


def insert_if_absent(df: DataFrame, rows: DataFrame, keys: Sequence[str], order: str | None = None) -> DataFrame:
    """Insert the rows whose key is not in ``df``; of several rows with one new key, the first.

    ``order`` names the column that says which row comes first (e.g. ``seq``); without it, any one
    of them is inserted. A NULL key part never matches, so such rows are always inserted.
    """
    fresh = rows.join(df.select(*keys).distinct(), list(keys), "left_anti")
    has_key = F.lit(True)
    for k in keys:
        has_key = has_key & F.col(k).isNotNull()
    keyed = fresh.where(has_key)
    if order:
        first = keyed.groupBy(*keys).agg(F.min(order).alias(order))
        keyed = keyed.join(first, [*keys, order], "left_semi")
    fresh = keyed.dropDuplicates(list(keys)).unionByName(fresh.where(~has_key))
    if order and order not in df.columns:
        fresh = fresh.drop(order)
    return append_rows(df, fresh)


def update_by_key(df: DataFrame, updates: DataFrame, key: str, order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """(table with the updates applied, updates whose key matched nothing).

    ``updates`` holds ``key``, ``order`` and the columns to set; of several updates to one key
    the one with the highest ``order`` wins. Columns it does not name keep their values.
    """
    set_cols = [c for c in updates.columns if c not in (key, order)]
    last = updates.groupBy(key).agg(F.max(F.struct(order, *set_cols)).alias("_u"))
    j = df.join(last, key, "left")
    hit = F.col("_u").isNotNull()
    out = j.select(
        *[F.when(hit, F.col(f"_u.{c}")).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in set_cols
          else F.col(c) for c in df.columns]
    )
    misses = updates.join(df.select(key).distinct(), key, "left_anti")
    return out, misses


def update_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``predicate`` is true (NULL counts as false)."""
    hit = F.coalesce(predicate, F.lit(False))
    return df.select(
        *[F.when(hit, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in assignments
          else F.col(c) for c in df.columns]
    )


def delete_by_key(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(table without the given keys, keys that matched nothing)."""
    k = keys.select(key).distinct()
    return df.join(k, key, "left_anti"), k.join(df.select(key).distinct(), key, "left_anti")


def delete_where(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is not true; rows where it is NULL stay."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def truncate(df: DataFrame) -> DataFrame:
    """An empty table with the same schema."""
    return df.where(F.lit(False))


def assign_ids(rows: DataFrame, key: str, order: Sequence[Column], existing: DataFrame | None = None,
               start: int | None = None) -> DataFrame:
    """Give ``rows`` surrogate keys ``key`` in ``order``: 1, 2, ... after ``start``, or after the
    largest key of ``existing`` when ``start`` is None (0 for an empty table).

    ``order`` must be total (end it with a unique column). Numbering is distributed
    (``ordering.ordered_index``), so no task holds all new rows.
    """
    from .ordering import ordered_index

    numbered = ordered_index(rows, list(order), name="_n")
    if start is not None:
        base = F.lit(int(start))
        return numbered.withColumn(key, (base + F.col("_n")).cast("long")).drop("_n")
    top = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("_base"))
    return numbered.crossJoin(top).withColumn(key, (F.col("_base") + F.col("_n")).cast("long")).drop("_n", "_base")


def evolve(df: DataFrame, add: Mapping[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Add nullable columns (name -> SQL type) and drop columns, leaving the rows as they are."""
    out = df.drop(*drop)
    for name, sql_type in (add or {}).items():
        out = out.withColumn(name, F.lit(None).cast(sql_type))
    return out


def list_with_total(df: DataFrame, name: str = "total") -> DataFrame:
    """Every row with the table's row count beside it (a one-row aggregate cross-joined)."""
    return df.crossJoin(df.agg(F.count(F.lit(1)).alias(name)))


#: The member listing with its total, in DuckDB SQL over a ``members`` table.
LIST_WITH_TOTAL_SQL = "SELECT *, count(*) OVER () AS total_members FROM members"
