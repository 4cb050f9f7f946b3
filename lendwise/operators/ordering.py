"""Positions and running totals in a total order, without sending a whole group to one task.

A window ``row_number().over(Window.partitionBy(k).orderBy(o))`` puts every row of a key in one
task, and with no key at all it moves the whole table into a single partition. With a hot key
holding a third of the rows that task becomes the job. Here the rows are range partitioned on
``(key, order)`` so a hot key spans many partitions. Each (key, partition) slice is numbered or
summed locally, and the totals of the earlier slices of the same key are added back as an offset.
This is the distributed form of ``zipWithIndex``.

The range partition ids are frozen with a reliable checkpoint before they are used twice (for
the slice totals and for the local numbering). A recomputed upstream shuffle can feed rows in a
different order, and a new range sample could then move rows between partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

_PART = "_lw_part"
_LOCAL = "_lw_local"
_OFFSET = "_lw_offset"
_SLICE = "_lw_slice"


def _keys_match(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    cond = left[_PART] == right[_PART]
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _ranged(df: DataFrame, keys: Sequence[str], order: Sequence[Column], parts: int | None) -> DataFrame:
    n = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k).asc_nulls_last() for k in keys], *order)
    return cut_lineage(ranged.withColumn(_PART, F.spark_partition_id()))


def _attach_offsets(ranged: DataFrame, local: DataFrame, keys: Sequence[str], slice_total: Column,
                    combine) -> DataFrame:
    slices = ranged.groupBy(*keys, _PART).agg(slice_total.alias(_SLICE))
    before = Window.partitionBy(*keys).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn(_OFFSET, combine(F.col(_SLICE), before)).drop(_SLICE)
    if not keys:
        offsets = F.broadcast(offsets)  # one row per range partition
    o = offsets.alias("o")
    joined = local.alias("l").join(o, _keys_match(local.alias("l"), o, keys), "inner")
    return joined.select("l.*", F.col(f"o.{_OFFSET}"))


def ordered_index(
    df: DataFrame,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    name: str = "ordinal",
    parts: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its key group in ``order``.

    ``order`` must be a total order within each key (end it with a unique column). NULL key
    values form one group.
    """
    ranged = _ranged(df, keys, order, parts)
    local = ranged.withColumn(_LOCAL, F.row_number().over(Window.partitionBy(*keys, _PART).orderBy(*order)))

    def combine(slice_count: Column, before: Window) -> Column:
        return F.coalesce(F.sum(slice_count).over(before), F.lit(0))

    out = _attach_offsets(ranged, local, keys, F.count(F.lit(1)), combine)
    return out.withColumn(name, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long")).drop(_PART, _LOCAL, _OFFSET)


def running_sum(
    df: DataFrame,
    value: str,
    order: Sequence[Column],
    keys: Sequence[str] = (),
    name: str = "running_sum",
    parts: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of non-NULL ``value`` over this and all earlier rows of the key group.

    NULL until the first non-NULL value, as a SQL ``SUM`` window would give.
    """
    ranged = _ranged(df, keys, order, parts)
    frame = Window.partitionBy(*keys, _PART).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn(_LOCAL, F.sum(value).over(frame))

    def combine(slice_sum: Column, before: Window) -> Column:
        return F.sum(slice_sum).over(before)

    out = _attach_offsets(ranged, local, keys, F.sum(value), combine)
    local_v, off = F.col(_LOCAL), F.col(_OFFSET)
    total = F.when(local_v.isNull() & off.isNull(), F.lit(None)).otherwise(
        F.coalesce(local_v, F.lit(0)) + F.coalesce(off, F.lit(0))
    )
    return out.withColumn(name, total).drop(_PART, _LOCAL, _OFFSET)


def last_before(
    df: DataFrame,
    value: str,
    order: str,
    keys: Sequence[str] = (),
    name: str = "last_before",
    parts: int | None = None,
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` on an earlier row of the key group (by ``order``).

    ``order`` is one column, ascending and unique within a key. NULL on the group's first rows.
    Each range slice takes its own last value before each row; the slices' last values are then
    carried forward per key over the (few) slices, so no task holds a whole group.
    """
    ranked_order = [F.col(order).asc()]
    ranged = _ranged(df, keys, ranked_order, parts)
    before = Window.partitionBy(*keys, _PART).orderBy(*ranked_order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn(_LOCAL, F.last(value, ignorenulls=True).over(before))
    slice_last = F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order)))

    def combine(slice_value: Column, prior: Window) -> Column:
        return F.last(slice_value, ignorenulls=True).over(prior)

    out = _attach_offsets(ranged, local, keys, slice_last, combine)
    return out.withColumn(name, F.coalesce(F.col(_LOCAL), F.col(_OFFSET))).drop(_PART, _LOCAL, _OFFSET)
