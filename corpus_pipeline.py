"""Turn raw documents into a training mix: filter, de-duplicate, decontaminate, weigh sources.

``STAGES`` lists the steps in order. Each takes (spark, docs, root), where ``docs`` is what the
step before kept and ``root`` the folder of the other tables, and returns documents with the columns
of ``docs`` and ``row_key``; the last one returns the mix. ``run`` applies them all to the documents
table.

Every decision is about one row. Ids may be missing or shared by different texts, so the first step
numbers the rows, and the operators and joins of all steps go by that number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.benchmark_leaks import find_leaks
from lendwise.llm.quality_classifier import fit_quality, labelled_sample, score_quality
from lendwise.llm.repeated_lines import remove_repeated_lines
from lendwise.llm.similar_documents import similar_documents
from lendwise.llm.source_mixture import mix_sources
from lendwise.llm.stored import store

#: Unique number of a document's row, in order of doc_id with null last.
KEY = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with stored row keys; keys from an earlier step stay.

    Rows are ordered by range, and then by text, so rows that share an id spread over many tasks.
    """
    if KEY in docs.columns:
        return docs
    order = [F.col("doc_id").cast("long").asc_nulls_last(), F.xxhash64("text")]
    ordered = docs.repartitionByRange(*order).sortWithinPartitions(*order)
    return store(ordered.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def _by_key(docs: DataFrame) -> DataFrame:
    """``docs`` as the operators read them, with the row key for an id."""
    return docs.withColumn("doc_id", F.col(KEY))


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose key is not a doc_id of ``found``."""
    return docs.join(found.select(F.col("doc_id").alias("_key")), F.col(KEY) == F.col("_key"), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labels table."""
    docs = _keyed(docs)
    labels = spark.read.parquet(f"{root}/labels.parquet")
    scored = score_quality(_by_key(docs), fit_quality(labelled_sample(docs, labels)))
    return _without(docs, scored.where("score < 0.5"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines seen earlier out of the texts; a document that loses all of its lines goes."""
    docs = _keyed(docs)
    kept = remove_repeated_lines(_by_key(docs)).where("n_removed > 0")
    kept = kept.select(F.col("doc_id").alias("_key"), F.col("kept_text").alias("_kept"))
    joined = docs.join(kept, F.col(KEY) == F.col("_key"), "left")
    text = F.coalesce("_kept", "text")
    emptied = F.col("_kept").isNotNull() & (F.trim("_kept") == "")
    joined = joined.where(~emptied)
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("_kept").cast(docs.schema["n_chars"].dataType)))
    return joined.withColumn("text", text).select(*docs.columns)


def drop_similar_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    docs = _keyed(docs)
    groups = similar_documents(_by_key(docs))
    return _without(docs, groups.where("component_id <> doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark table."""
    docs = _keyed(docs)
    return _without(docs, find_leaks(_by_key(docs), spark.read.parquet(f"{root}/benchmark.parquet")))


def weigh_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix: a row per pass over a document, with the text taken and its number of words.

    A document that the mix takes twice has two rows. Where a pass takes only part of a document,
    ``text`` holds those words joined by blanks.
    """
    docs = _keyed(docs)
    mixed = mix_sources(_by_key(docs)).where("taken > 0")
    mixed = mixed.select(F.col("doc_id").alias("_key"), F.struct("size", "passes", "begin", "length").alias("_mix"))
    whole = F.array_repeat(F.struct(F.lit(0).cast("long").alias("begin"), F.col("_mix.size").alias("length")), F.col("_mix.passes"))
    part = F.when(F.col("_mix.length") > 0, F.array(F.struct("_mix.begin", "_mix.length"))).otherwise(F.expr("array()"))
    taken = docs.join(mixed, F.col(KEY) == F.col("_key")).withColumn("_take", F.explode(F.concat(whole, part)))
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.array_join(F.slice(words, (F.col("_take.begin") + 1).cast("int"), F.col("_take.length").cast("int")), " ")
    text = F.when(F.col("_take.length") == F.col("_mix.size"), F.col("text")).otherwise(cut)
    return taken.withColumn("text", text).select(*docs.drop(KEY).columns, F.col("_take.length").alias("words_taken"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_similar_documents),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixture", weigh_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply every stage to the documents table; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
