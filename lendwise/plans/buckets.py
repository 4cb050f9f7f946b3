"""A keyed table stored in buckets, so that a small change rewrites only the buckets it falls in.

Each published run (``publish``) holds the buckets that it rewrote and, in ``places``, the run that
has the rows of every bucket. Buckets without a change are not read or copied; readers of an
earlier run keep seeing that run's table.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.schemas import CORE_TABLES
from ..operators import feed
from ..sources.tables import Library
from .publish import _fs, current, new_run, publish


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(buckets)).cast("int")


def places(spark: SparkSession, out: str) -> dict[int, str]:
    """The name of the run that holds each bucket; a bucket without rows has none."""
    run = current(spark, out)
    return {r.bucket: r.run for r in spark.read.parquet(f"{run}/places").collect()} if run else {}


def read_buckets(spark: SparkSession, out: str, table: str, only: Collection[int] | None = None) -> DataFrame:
    """The stored table, or its buckets ``only``."""
    runs = f"{out.rstrip('/')}/runs"
    paths = [f"{runs}/{run}/rows/bucket={b}" for b, run in places(spark, out).items() if only is None or b in only]
    schema = CORE_TABLES[table]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, out: str, table: str, buckets: int, replaced: Collection[int] | None = None) -> None:
    """Publish ``rows`` as the new content of the buckets ``replaced``, or of the whole table."""
    spark, run = rows.sparkSession, new_run(out)
    kept = {} if replaced is None else {b: r for b, r in places(spark, out).items() if b not in replaced}
    placed = rows.withColumn("bucket", _bucket(CORE_TABLES[table].names[0], buckets))
    placed.repartition(buckets, "bucket").write.partitionBy("bucket").parquet(f"{run}/rows")
    fs, folder = _fs(spark, f"{run}/rows")
    names = [s.getPath().getName() for s in fs.listStatus(folder) if s.isDirectory()]
    name = run.rsplit("/", 1)[-1]
    held = kept | {int(n.removeprefix("bucket=")): name for n in names if n.startswith("bucket=")}
    spark.createDataFrame(list(held.items()), "bucket int, run string").coalesce(1).write.parquet(f"{run}/places")
    publish(spark, run)


def apply_changes(lib: Library, table: str, out: str, buckets: int) -> set[int]:
    """Apply the captured changes of ``lib`` to the table stored at ``out``; the buckets rewritten.

    Rows are inserted, replaced and deleted by key, the last readable change of a key winning.
    Changes to one table must come in ``seq`` order from call to call; repeating the last call is harmless.
    """
    keys = lib.row_changes.where(F.col("table_name") == table).select(_bucket("row_key", buckets).alias("bucket")).distinct()
    touched = {r.bucket for r in keys.collect()}  # no more than there are buckets
    if touched:
        before = read_buckets(lib.spark, out, table, touched)
        merged, _ = feed.merge_table(lib.replace(**{table: before}), table)
        write_buckets(merged, out, table, buckets, touched)
    return touched


def maintain_reservations(lib: Library, out: str, buckets: int = 16, batches: int = 3) -> DataFrame:
    """Store the reservations in buckets and apply the feed in ``batches`` ranges of ``seq``; the table after it."""
    write_buckets(lib.reservations, out, "reservations", buckets)
    first, last = lib.row_changes.agg(F.min("seq"), F.max("seq")).first()
    if first is not None:
        width = (last - first) // batches + 1
        for start in range(first, last + 1, width):
            batch = lib.row_changes.where(F.col("seq").between(start, start + width - 1))
            apply_changes(lib.replace(row_changes=batch), "reservations", out, buckets)
    return read_buckets(lib.spark, out, "reservations")
