"""The circulation change feed: one row per committed row change, delivered at least once.

``changes_for`` selects one captured table's changes and drops redelivered copies (rows equal in
``seq`` are copies, so deduplication is by ``seq``; a partial aggregation, not a sort). Row images
are JSON text; ``parse_image`` turns one into a typed struct, or NULL when the text is not a JSON
object (a cut-off delivery), so that callers can quarantine it instead of reading a half row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.schemas import IMAGE_SCHEMAS


def changes_for(feed: DataFrame, table: str) -> DataFrame:
    """Changes of one captured table, each ``seq`` once."""
    return feed.where(F.col("table_name") == table).dropDuplicates(["seq"])


def is_valid_json(text: Column) -> Column:
    """True when ``text`` is a JSON object, False when it is not, NULL when ``text`` is NULL."""
    return F.when(text.isNotNull(), F.json_object_keys(text).isNotNull())


def parse_image(text: Column, schema: StructType) -> Column:
    """The row image as a struct of ``schema``; NULL when absent or not a JSON object.

    Fields missing from the image come out NULL; dates are ``yyyy-MM-dd`` strings and money is a
    JSON number, both read exactly into the declared types.
    """
    return F.when(F.coalesce(is_valid_json(text), F.lit(False)), F.from_json(text, schema))


def with_images(changes: DataFrame, table: str) -> DataFrame:
    """Adds ``old`` and ``new`` (parsed images) and ``old_ok``/``new_ok`` (parse flags) to changes."""
    schema = IMAGE_SCHEMAS[table]
    return changes.select(
        "*",
        parse_image(F.col("old_row"), schema).alias("old"),
        parse_image(F.col("new_row"), schema).alias("new"),
        F.coalesce(is_valid_json(F.col("old_row")), F.lit(False)).alias("old_ok"),
        F.coalesce(is_valid_json(F.col("new_row")), F.lit(False)).alias("new_ok"),
        F.to_date("changed_at").alias("change_day"),
    )


def sets(col: str) -> Column:
    """True when the UPDATE assigned ``col`` (named in ``set_cols``)."""
    return F.array_contains(F.col("set_cols"), col)


def table_changes(lib, table: str) -> DataFrame:
    """One captured table's deduplicated changes with parsed images, built once per ``Library``.

    Several rule sets and logs read the same changes; a job can store them once
    (``store_changes``) so that the feed is deduplicated and parsed a single time.
    """
    return lib.derived(f"changes:{table}", lambda: with_images(changes_for(lib.row_changes, table), table))


def delivered_changes(lib, table: str) -> DataFrame:
    """As ``table_changes``, but redelivered copies may remain: for steps that copies do not alter.

    Dropping copies sorts whole rows with their images; this needs no sort.
    """
    if f"changes:{table}" in lib.derived_names():
        return table_changes(lib, table)
    return with_images(lib.row_changes.where(F.col("table_name") == table), table)


def store_changes(lib, table: str, path: str):
    """Write ``table_changes`` to ``path`` and make ``lib`` read them from there."""
    table_changes(lib, table).write.mode("overwrite").parquet(path)
    lib.with_derived(f"changes:{table}", lib.spark.read.parquet(path))
    return lib
