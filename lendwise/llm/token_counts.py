"""Count the tokens of texts, encoding each distinct text once per tokenizer version.

Counts are kept in a cache table keyed by the digest of the tokenizer's file and the digest of the
text. A run joins its texts with the cache, encodes the distinct texts that are missing, appends
their counts, and reads every count from the cache.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.stored import row_id, store

_CACHE = "text_digest binary, n_tokens long, tokenizer string"
_BATCH_CHARS = 200_000


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _count(definition: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        tokenizer = _tokenizer(definition)
        for batch in batches:
            counts, texts, chars = [], [], 0
            for text in batch["text"]:
                texts.append(text.as_py())
                chars += len(texts[-1])
                if chars > _BATCH_CHARS:
                    counts += map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
                    texts, chars = [], 0
            counts += map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
            yield pa.RecordBatch.from_arrays([batch["text_digest"], pa.array(counts, pa.int64())], names=["text_digest", "n_tokens"])

    return rows


def count_tokens(docs: DataFrame, tokenizer_file: str, cache: str) -> DataFrame:
    """Bytes and tokens of each text: (doc_id, n_bytes, n_tokens) per row of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver; ``cache`` is a folder that all
    executors share, which may not exist yet and serves later runs and other tokenizers too. No
    begin, end or padding tokens are added and nothing is cut off. The strings of special tokens
    inside a text count as those tokens. A null text counts as empty; no other text is folded,
    because a byte-level vocabulary tells all texts apart. Ids may be null or shared: each row gets
    the count of its own text. Columns besides doc_id and text are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id"), row_id().alias("id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("text_digest"))
    described = store(rows.select("doc_id", "id", F.octet_length("text").cast("long").alias("n_bytes"), "text_digest"), "digests")

    def known() -> DataFrame:
        stored = spark.read.schema(_CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return stored.groupBy("text_digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may add one text

    spark.createDataFrame([], _CACHE).write.mode("append").partitionBy("tokenizer").parquet(cache)
    wanted = described.groupBy("text_digest").agg(F.min("id").alias("id")).join(known(), "text_digest", "left_anti")
    missing = rows.select("id", "text_digest", "text").join(wanted, ["id", "text_digest"]).select("text_digest", "text")
    counted = store(missing.mapInArrow(_count(definition), "text_digest binary, n_tokens long"), "counts")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    return described.join(known(), "text_digest").select("doc_id", "n_bytes", "n_tokens")
