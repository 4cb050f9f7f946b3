"""Distributed numbering, running sums and last-value scans against plain Python, with a hot key."""

import random

from pyspark.sql import functions as F

from lendwise.operators.ordering import last_before, ordered_index, running_sum


def _rows(n=600, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if i % 3 == 0 else rnd.choice([2, 3, 4, None])  # key 1 holds a third of the rows
        value = None if rnd.random() < 0.2 else rnd.randint(-5, 20)
        out.append((i, key, value, rnd.choice(["a", None])))
    return out


def _frame(spark, rows):
    return spark.createDataFrame(rows, "seq long, k long, v int, tag string")


def test_ordered_index_and_running_sum(spark):
    rows = _rows()
    df = _frame(spark, rows)
    idx = ordered_index(df, [F.col("seq").asc()], keys=["k"], name="pos", parts=5)
    got = {r.seq: r.pos for r in idx.collect()}
    sums = running_sum(df, "v", [F.col("seq").asc()], keys=["k"], name="run", parts=5)
    got_sum = {r.seq: r.run for r in sums.collect()}
    pos, tot = {}, {}
    for seq, k, v, _ in sorted(rows):
        pos[k] = pos.get(k, 0) + 1
        assert got[seq] == pos[k]
        if v is not None:
            tot[k] = tot.get(k, 0) + v
        assert got_sum[seq] == tot.get(k)


def test_last_before(spark):
    rows = _rows()
    df = _frame(spark, rows)
    got = {r.seq: r.lb for r in last_before(df, "tag", "seq", keys=["k"], name="lb", parts=5).collect()}
    last = {}
    for seq, k, _, tag in sorted(rows):
        assert got[seq] == last.get(k)
        if tag is not None:
            last[k] = tag


def test_global_order_without_keys(spark):
    rows = _rows(200)
    df = _frame(spark, rows)
    got = {r.seq: r.pos for r in ordered_index(df, [F.col("v").desc_nulls_last(), F.col("seq").asc()], name="pos", parts=4).collect()}
    order = sorted(rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}
