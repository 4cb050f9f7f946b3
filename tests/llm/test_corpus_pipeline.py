"""The corpus pipeline on small texts made up for these tests, with missing and shared ids."""

import random
import uuid

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(6)
    return lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n))


def _texts(df):
    return sorted(r.text for r in df.collect())


def test_rows_that_share_an_id_keep_their_own_lines(spark, prose):
    line, own = prose(12), [prose(12) for _ in range(5)]
    rows = [(1, line), (None, f"{own[0]}\n{line}"), (None, f"{own[1]}\n{own[2]}"), (2, f"{line}\n{own[3]}"), (2, own[4])]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_repeated_lines(spark, docs, "")
    assert _texts(kept) == sorted([line, own[0], f"{own[1]}\n{own[2]}", own[3], own[4]])


def test_a_dropped_row_takes_no_other_with_it(spark, prose, scratch_dir):
    item, own = prose(30), [prose(60) for _ in range(4)]
    root = f"{scratch_dir}/{uuid.uuid4().hex}"
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    rows = [(None, item), (None, own[0]), (3, own[1]), (3, f"{own[2]} {item}"), (4, own[3]), (4, own[3])]
    docs = spark.createDataFrame([(i, t, "a") for i, t in rows], SCHEMA)
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, root)
    assert _texts(clean) == sorted([own[0], own[1], own[3], own[3]])
    assert _texts(corpus_pipeline.drop_similar_documents(spark, clean, root)) == sorted([own[0], own[1], own[3]])


def test_the_mix_cuts_each_row_at_its_own_words(spark, prose):
    texts = [prose(n) for n in (5, 50, 80, 7)]
    docs = spark.createDataFrame([(i, t, s) for i, t, s in zip([None, None, 1, 1], texts, "abab")], SCHEMA)
    mix = corpus_pipeline.weigh_sources(spark, docs, "")
    assert mix.columns == ["doc_id", "text", "source", "words_taken"]
    assert all(len(r.text.split()) == r.words_taken and any(r.text in t for t in texts) for r in mix.collect())
