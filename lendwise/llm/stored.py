"""Intermediate tables in the cluster's shared folder, and connected components built on them."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.session import scratch_path

#: Stands for a missing id inside the operators, so that rows without one sort last.
NO_ID = (1 << 63) - 1

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffle_files_removed(spark: SparkSession):
    """Have Spark delete a job's shuffle files when it ends: its result is stored by then."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared directory and read it back.

    Later steps start from these files, so a lost executor never sends them back further.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    with _shuffle_files_removed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(ids: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """Mark short rows (ids, numbers) for broadcast if there are at most ``rows``; else Spark shuffles the join."""
    return F.broadcast(ids) if ids.limit(rows + 1).count() <= rows else ids


def row_id(column: str = "doc_id"):
    """The id as a number, with ``NO_ID`` for null."""
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def identified(docs: DataFrame) -> DataFrame:
    """(doc_id, id, text) per row of ``docs``, where no two different texts share an ``id``.

    Where every row has a ``doc_id`` of its own, that is the ``id``. Otherwise different texts under one
    ``doc_id``, or without any, get numbers of their own in order of ``doc_id``, null last, and the
    rows are stored with them. Rows equal in both ``doc_id`` and text keep one number.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_id().alias("id"), F.col("text").cast("string").alias("text"))
    if rows.groupBy("id").count().where((F.col("count") > 1) | (F.col("id") == NO_ID)).isEmpty():
        return rows
    place = ["id", "digest"]
    rows = rows.withColumn("digest", F.coalesce(F.md5("text"), F.lit("")))
    numbers = rows.select(*place).distinct().repartitionByRange(*place).sortWithinPartitions(*place)
    numbers = store(numbers.withColumn("number", F.monotonically_increasing_id()), "numbers")
    return store(rows.join(numbers, place).select("doc_id", F.col("number").alias("id"), "text"), "identified")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): one row (node, component) per node.

    ``component`` is the smallest node reachable. In each round every node points to its smallest
    neighbour, pointers are followed twice, and the edges between what is left go on to the next
    round. Both steps are aggregates and joins on node ids; a node with very many neighbours is
    reduced by partial aggregation, and its joins can be split.
    """
    left = store(edges.select("a", "b").where("a <> b").distinct(), "edges")
    labels = None
    while True:
        both = left.unionByName(left.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("up"))
        up = store(up, "pointers")
        over = up.select(F.col("node").alias("up"), F.col("up").alias("top"))
        jumped = store(up.join(over, "up").select("node", F.col("top").alias("up")), "pointers")
        if labels is None:
            labels = jumped.select("node", F.col("up").alias("component"))
        else:
            step = jumped.select(F.col("node").alias("component"), "up")
            labels = labels.join(step, "component", "left").select(
                "node", F.coalesce("up", "component").alias("component")
            )
        labels = store(labels, "labels")
        a, b = (jumped.select(F.col("node").alias(x), F.col("up").alias(f"{x}_up")) for x in "ab")
        left = left.join(a, "a").join(b, "b").select(F.col("a_up").alias("a"), F.col("b_up").alias("b"))
        left = store(left.where("a <> b").distinct(), "edges")
        if left.isEmpty():
            return labels
