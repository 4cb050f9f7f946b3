"""Structured Streaming over the change feed: continuous rule checks and continuous refresh.

Both jobs read the feed as a file stream with the declared schema and process each micro-batch
in ``foreachBatch``. Progress lives in the checkpoint folder; outputs are written so that a
replayed batch changes nothing:

* ``stream_loan_rules`` writes each batch's decisions, audit rows and log rows into folders
  named by the batch id (``mode("overwrite")`` of that one folder), after dropping the changes
  an earlier batch already decided (anti join on ``seq`` with the decisions written so far).
  A batch replayed after a crash rewrites the same folder with the same rows; a redelivered
  change in a later batch is dropped. The rules judge each change alone, so the union of the
  batches equals the batch job over the whole feed, whatever the arrival order.
* The refresh stream only files the captured changes, one folder per batch. When it has read what
  has arrived, ``refresh_tables`` merges all filed changes into the extracts of loans, members,
  reservations and staff, each ``seq`` once and in ``seq`` order. So late arrivals, redeliveries
  and replayed batches leave the same tables, and the tables and reports are written once per
  refresh, however many batches it took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..functions.schemas import CORE_TABLES, ROW_CHANGES
from ..operators import feed, rules
from ..plans import export
from ..plans.apply import write_run
from ..plans.publish import _fs, current
from ..sources.changes import changes_for, store_changes, table_changes
from ..sources.tables import Library

DECISIONS = "decisions"
AUDIT = "audit"
LOGS = "logs"
#: Changes judged so far, by range of ``seq`` and batch.
SEEN = "seen"
#: Numbers per range: late and repeated changes make a batch read only the ranges they fall in.
RANGE = 1_000_000


def read_feed_stream(spark: SparkSession, path: str, files_per_batch: int | None = None,
                     name_glob: str | None = None) -> DataFrame:
    """The change feed as a stream of the Parquet files landing in folder ``path``.

    ``name_glob`` picks the feed's files when the folder holds other files too.
    """
    reader = spark.readStream.schema(ROW_CHANGES)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _batch_dir(out: str, name: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/{name}/batch={batch_id:012d}"


def _written(spark: SparkSession, out: str, name: str, schema: str) -> DataFrame:
    """What earlier batches wrote under ``out/name`` (empty before the first batch)."""
    path = f"{out.rstrip('/')}/{name}"
    fs, p = _fs(spark, path)
    if not fs.exists(p) or not any(s.isDirectory() for s in fs.listStatus(p)):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def judged_before(spark: SparkSession, out: str, ranges: list[int], batch_id: int) -> DataFrame:
    """``seq`` of the changes in these ranges that batches before ``batch_id`` judged; no other range is read or listed."""
    root = f"{out.rstrip('/')}/{SEEN}"
    paths = [path for path in (f"{root}/range={r}" for r in ranges) if _fs(spark, path)[0].exists(_fs(spark, path)[1])]
    if not paths:
        return spark.createDataFrame([], "seq long")
    seen = spark.read.schema("seq long, range long, batch long").option("basePath", root).parquet(*paths)
    return seen.where(F.col("batch") < batch_id).select("seq")


def loan_rules_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Judge one micro-batch of loan changes and write its decisions, audit rows and logs."""
    spark = batch.sparkSession
    span = F.floor(F.col("seq") / RANGE)
    ranges = [r[0] for r in batch.select(span).distinct().collect()]
    fresh = changes_for(batch, "book_loans").join(judged_before(spark, out, ranges, batch_id), "seq", "left_anti")
    # Parse the batch's images once; the decisions, audit rows and logs read the stored copy.
    lib = store_changes(Library(spark, {"row_changes": fresh}), "book_loans", _batch_dir(out, "changes", batch_id))
    decisions = rules.apply_loan_rules(lib)
    decisions.write.mode("overwrite").parquet(_batch_dir(out, DECISIONS, batch_id))
    feed.audit_loan_changes(lib).write.mode("overwrite").parquet(_batch_dir(out, AUDIT, batch_id))
    stamps = table_changes(lib, "book_loans").select("seq", "changed_at")
    logs = decisions.join(stamps, "seq").select(
        F.explode("logs").alias("action_type"),
        F.lit("practice_loans").alias("table_name"),
        "seq",
        F.col("changed_at").alias("log_date"),
    )
    logs.write.mode("overwrite").parquet(_batch_dir(out, LOGS, batch_id))
    # Noted last: a batch that fails before this is judged again as a whole.
    judged = table_changes(lib, "book_loans").select("seq", span.alias("range"), F.lit(batch_id).alias("batch"))
    judged = judged.repartition("range").write.partitionBy("range", "batch").mode("overwrite")
    judged.option("partitionOverwriteMode", "dynamic").parquet(f"{out.rstrip('/')}/{SEEN}")


def start_loan_rules(spark: SparkSession, feed_path: str, out: str, checkpoint: str, available_now: bool = True,
                     files_per_batch: int | None = None, name_glob: str | None = None):
    """Start the rule stream; returns the ``StreamingQuery``."""
    stream = read_feed_stream(spark, feed_path, files_per_batch, name_glob).where(F.col("table_name") == "book_loans")
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: loan_rules_batch(df, bid, out)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def decisions_so_far(spark: SparkSession, out: str) -> DataFrame:
    """All decisions written by the rule stream: seq, op, row_key, accepted, reason, logs."""
    schema = "seq long, op string, row_key long, accepted boolean, reason string, logs array<string>, batch long"
    return _written(spark, out, DECISIONS, schema).drop("batch")


# ---------------------------------------------------------------------------------------------
# Continuous refresh


CAPTURED = "captured"
TABLES = "tables"


def start_capture(spark: SparkSession, feed_path: str, out: str, checkpoint: str, files_per_batch: int | None = None,
                  name_glob: str | None = None):
    """File the changes that have arrived since the last run under ``out``; returns the ``StreamingQuery``."""
    stream = read_feed_stream(spark, feed_path, files_per_batch, name_glob)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: df.write.mode("overwrite").parquet(_batch_dir(out, CAPTURED, bid))
    )
    return writer.trigger(availableNow=True).start()


def refresh_tables(spark: SparkSession, root: str, out: str) -> Library:
    """Publish the four captured tables with all filed changes merged; the library that holds them."""
    base = Library.read(spark, root)
    filed = _written(spark, out, CAPTURED, StructType([*ROW_CHANGES.fields, StructField("batch", LongType())]))
    changed = base.replace(row_changes=filed.drop("batch"))
    merged = {t: feed.merge_table(changed, t)[0] for t in ("book_loans", "reservations")}
    merged["staff"] = feed.merge_staff(changed)[0]
    merged["members"] = feed.merge_member_table(changed)
    run = write_run(spark, f"{out.rstrip('/')}/{TABLES}", merged)
    return base.replace(**{t: spark.read.schema(CORE_TABLES[t]).parquet(f"{run}/{t}") for t in merged})


def current_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A captured table as the last refresh published it."""
    run = current(spark, f"{out.rstrip('/')}/{TABLES}")
    if run is None:
        raise FileNotFoundError(f"no refreshed tables under {out}")
    return spark.read.schema(CORE_TABLES[table]).parquet(f"{run}/{table}")


def refresh(spark: SparkSession, feed_path: str, root: str, out: str, checkpoint: str, as_of,
            files_per_batch: int | None = None, name_glob: str | None = None) -> None:
    """Take in the changes that have arrived, then republish tables, stored reports and dashboard.

    Meant to be run on a schedule. A run that was cut short is made good by the next one.
    """
    start_capture(spark, feed_path, out, checkpoint, files_per_batch, name_glob).awaitTermination()
    lib = refresh_tables(spark, root, out)
    export.refresh_stored_reports(lib, f"{out.rstrip('/')}/stored")
    export.export_dashboard(lib, f"{out.rstrip('/')}/dashboard", as_of)
