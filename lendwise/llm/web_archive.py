"""A content-addressed archive of WARC records.

The archive is two tables: ``payloads`` holds each distinct payload once, under its SHA-256
digest, and ``records`` holds the exact header of every record. Joining them gives the original
records back, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers state it: five hex digits make four letters."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*fives)), _DIGITS, _BASE32)


def _line(name: str, *value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), *[F.lit(v) if isinstance(v, str) else v for v in value], F.lit("\r\n"))


def write_archive(captures: DataFrame, path: str, min_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``captures`` (id long, url string, payload binary), one WARC/1.1 record per row.

    Of captures with equal payloads of at least ``min_bytes`` the one with the largest id becomes a
    response record and the others revisit it; every smaller payload gets a response record of its
    own. A null payload is empty, a null url leaves out the target line, and captures without an id
    are responses that nothing refers to. Rows that share the largest id are all responses.
    """
    rows = captures.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    digest = F.sha2("payload", 256)
    described = rows.select("id", "url", digest.alias("digest"), F.length("payload").cast("long").alias("n_bytes"), base32_sha1(F.col("payload")).alias("sha1"))
    leaders = described.groupBy("digest").agg(F.max("id").alias("leader"))
    revisit = (F.col("n_bytes") >= min_bytes) & (F.col("id") < F.col("leader"))
    kind = F.when(revisit, "revisit").otherwise("response")
    header = F.concat(
        F.lit("WARC/1.1\r\n"), _line("WARC-Type", kind), _line("WARC-Date", date),
        F.coalesce(_line("WARC-Record-ID", "<urn:capture:", F.col("id").cast("string"), ">"), F.lit("")),
        F.coalesce(_line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        _line("WARC-Payload-Digest", "sha1:", F.col("sha1")),
        F.when(revisit, F.concat(_line("WARC-Profile", _SAME_PAYLOAD), _line("WARC-Refers-To", "<urn:capture:", F.col("leader").cast("string"), ">"))).otherwise(""),
        _line("Content-Length", F.when(revisit, "0").otherwise(F.col("n_bytes").cast("string"))), F.lit("\r\n"),
    )
    joined = described.join(leaders, "digest")
    joined.select("id", "digest", kind.alias("kind"), header.alias("header")).write.parquet(f"{path}/records")
    # One row per payload: the leader's, or any one where no capture has an id.
    stored = leaders.select(F.col("digest").alias("_digest"), F.col("leader").alias("id"))
    named = rows.select("id", "payload").where("id is not null").join(stored, "id").where(digest == F.col("_digest"))
    unnamed = rows.where("id is null").select(digest.alias("digest"), "payload").join(leaders.where("leader is null"), "digest", "left_semi")
    payloads = named.select(F.col("_digest").alias("digest"), "payload").unionByName(unnamed)
    payloads.write.parquet(f"{path}/payloads")


def _payloads(spark: SparkSession, path: str) -> DataFrame:
    """Stored payloads whose bytes still have the digest they are filed under; others stop the job."""
    right = F.sha2("payload", 256) == F.col("digest")
    checked = F.when(right, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))))
    return spark.read.parquet(f"{path}/payloads").select("digest", checked.cast("binary").alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: (id, record binary), header, payload and closing blank lines included."""
    records = spark.read.parquet(f"{path}/records")
    payloads = _payloads(spark, path).dropDuplicates(["digest"])
    responses = records.where("kind = 'response'").join(payloads, "digest")
    revisits = records.where("kind = 'revisit'").withColumn("payload", F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), F.col("payload"), F.lit(b"\r\n\r\n"))
    return responses.unionByName(revisits).select("id", record.alias("record"))


def read_captures(spark: SparkSession, path: str) -> DataFrame:
    """What the archive says of each record, read from its header and its stored payload.

    Returns id, payload_bytes, payload_digest, record_type and refers_to.
    """
    field = lambda name, value: F.regexp_extract("header", f"\r\n{name}: {value}\r\n", 1)
    sizes = _payloads(spark, path).select("digest", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{path}/records").select(
        "digest", "id", field("WARC-Type", r"(\w+)").alias("record_type"),
        F.nullif(field("WARC-Refers-To", r"<urn:capture:(-?\d+)>"), F.lit("")).cast("long").alias("refers_to"),
    )
    joined = records.join(sizes.dropDuplicates(["digest"]), "digest")
    return joined.select("id", "payload_bytes", "payload_digest", "record_type", "refers_to")
