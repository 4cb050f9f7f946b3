"""Corpus jobs over a folder of tables: each takes (spark, root) and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.llm.benchmark_leaks import find_leaks
from lendwise.llm.edit_fingerprints import edited_fingerprints
from lendwise.llm.license_scans import FAMILIES, scan_licenses
from lendwise.llm.quality_classifier import fit_quality, labelled_sample, score_quality
from lendwise.llm.repeated_lines import remove_repeated_lines
from lendwise.llm.repeated_passages import remove_repeated_passages
from lendwise.llm.similar_documents import similar_documents
from lendwise.llm.source_mixture import mix_sources
from lendwise.llm.token_counts import count_tokens
from lendwise.llm.url_filters import judge_urls
from lendwise.llm.web_archive import read_captures, write_archive
from lendwise.session import scratch_path

#: Hosts and paths that a crawl takes or leaves: (host, path, verdict).
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_counts(spark: SparkSession, root: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Bytes and byte-level BPE tokens of each document, and whether it exceeds a 1,024-token context.

    ``tokenizer`` defaults to byte_bpe_50k.json in the folder that TOKENIZER_DIR names; without
    ``cache`` the run starts a cache of its own in the shared folder.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = count_tokens(_table(spark, root, "documents"), tokenizer, cache or scratch_path(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group documents that share at least 80 % of their five-word shingles."""
    return similar_documents(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, exactly or nearly: one row per document and item."""
    return find_leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the lines left after removing exact and near repeats of earlier lines."""
    kept = remove_repeated_lines(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_lines", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, the words left after removing 20-word passages seen earlier in the corpus."""
    kept = remove_repeated_passages(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document; a third of the labels is held out to measure it."""
    docs = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where(~_held_out())
    scored = score_quality(docs, fit_quality(labelled_sample(docs, labels)))
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document and of the same text half overwritten by the next document."""
    prints = edited_fingerprints(_table(spark, root, "documents"))
    return prints.select(
        "doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint", "near_edited", "near_next"
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Words taken of each document so that sources weigh 5, 2, 1 in a mix of 150 % of the corpus."""
    mixed = mix_sources(_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page as a WARC record, then report what the archive holds of it."""
    path = scratch_path(spark, "archive")
    pages = _table(spark, root, "pages")
    write_archive(pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "UTF-8").alias("payload")), path)
    found = read_captures(spark, path)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES`` and by the verdicts on its aliases."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(_table(spark, root, "pages"), rules)


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """Licence families and identifiers named in each document, and how freely it may be used."""
    found = scan_licenses(_table(spark, root, "documents"))
    family = F.filter("notices", lambda n: n["label"].isin(*FAMILIES.values()))
    places = found.withColumn("family", family).withColumn("words", F.col("family.word"))
    return places.select(
        "doc_id", "n_words", F.size("family").cast("long").alias("n_base"),
        F.array_min("words").alias("first_word"), F.array_max("words").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("family.label")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score",
    )
