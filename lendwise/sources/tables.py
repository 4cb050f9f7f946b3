"""Reading the library tables.

``Library`` is a bundle of lazily read DataFrames, one per table, each read with its declared
schema so that nothing is inferred. Operators take a ``Library`` and return DataFrames; a job
swaps tables (``Library.replace``) to run the same report over updated data.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.schemas import ALL_TABLES, CORE_TABLES
from ..functions.exprs import date_lit


def table_path(root: str, name: str) -> str:
    """Location of one table extract: ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet extract with its declared schema (no inference, columns pruned by Spark)."""
    schema = schema or ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Typed load of a headered CSV extract of one of the core tables."""
    return (
        spark.read.schema(CORE_TABLES[name])
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("dateFormat", "yyyy-MM-dd")
        .csv(path)
    )


class Library:
    """The tables of one library data set, read on first use.

    ``Library.read(spark, root)`` points at a folder of ``<table>.parquet`` extracts;
    ``Library(spark, {name: df})`` wraps DataFrames already in hand (tests, merged tables).
    """

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame] | None = None, root: str | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})
        self._derived: dict[str, DataFrame] = {}

    def derived(self, name: str, build) -> DataFrame:
        """A per-key aggregate shared by several reports, built once per bundle.

        ``build()`` gives the lazy plan; a job that runs many reports can first store the
        aggregate (``with_derived``) so that each report reads the small stored table instead
        of scanning the facts again.
        """
        if name not in self._derived:
            self._derived[name] = build()
        return self._derived[name]

    def with_derived(self, name: str, df: DataFrame) -> "Library":
        """Use ``df`` as the derived aggregate ``name`` from now on (e.g. a stored copy)."""
        self._derived[name] = df
        return self

    def derived_names(self) -> list[str]:
        return sorted(self._derived)

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Library":
        return cls(spark, root=root)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(f"table {name!r} is not in this library")
            self._tables[name] = read_table(self.spark, self.root, name)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def replace(self, **tables: DataFrame) -> "Library":
        """A new bundle with some tables swapped; the others are shared (or still read lazily).

        Derived aggregates are not carried over: they may depend on the swapped tables.
        """
        merged = dict(self._tables)
        merged.update(tables)
        return Library(self.spark, merged, root=self.root)


def calendar(spark: SparkSession, start, end) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Columns: date, year, month, day, month_name (short English name), week_num
    (day of week, Sunday = 0) and week_name (full weekday name padded to 9 characters). Built with
    ``sequence`` rather than row-by-row recursion, split into yearly ranges so that no single
    array holds the whole span.
    """
    s = start if isinstance(start, _dt.date) else _dt.date.fromisoformat(str(start))
    e = end if isinstance(end, _dt.date) else _dt.date.fromisoformat(str(end))
    years = spark.range(s.year, e.year + 1).select(F.col("id").cast("int").alias("y"))
    lo = F.greatest(F.make_date(F.col("y"), F.lit(1), F.lit(1)), date_lit(s))
    hi = F.least(F.make_date(F.col("y"), F.lit(12), F.lit(31)), date_lit(e))
    days = years.select(F.explode(F.sequence(lo, hi)).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "MMM").alias("month_name"),
        (F.dayofweek("date") - 1).alias("week_num"),
        F.rpad(F.date_format("date", "EEEE"), 9, " ").alias("week_name"),
    )


def calendar_between(bounds: DataFrame, lo: str, hi: str) -> DataFrame:
    """``calendar`` for a span held in a one-row DataFrame (columns ``lo`` and ``hi``, dates).

    The span is read from data rather than given as literals, so a report's calendar follows
    its facts. Years are exploded first and days within each year, so no array holds the span.
    """
    years = bounds.where(F.col(lo).isNotNull()).select(
        F.explode(F.sequence(F.year(lo), F.year(hi))).alias("y"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi")
    )
    first = F.greatest(F.make_date(F.col("y"), F.lit(1), F.lit(1)), F.col("_lo"))
    last = F.least(F.make_date(F.col("y"), F.lit(12), F.lit(31)), F.col("_hi"))
    days = years.select(F.explode(F.sequence(first, last)).alias("date"))
    return days.select(
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"),
        F.date_format("date", "MMM").alias("month_name"),
        (F.dayofweek("date") - 1).alias("week_num"),
        F.rpad(F.date_format("date", "EEEE"), 9, " ").alias("week_name"),
    )
