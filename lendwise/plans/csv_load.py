"""Loading tables from CSV files without losing a value silently.

Every field is read as text first and then cast to the type its column declares. A record with a
missing field, or with a value that its type cannot hold exactly, is set aside with its text and the
reason; all other values arrive unchanged, blanks, line breaks and empty texts included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from ..functions.schemas import CORE_TABLES
from .publish import new_run, publish

_RECORD = "_record"
#: Stands for an empty field while records are parsed, to tell it from an empty text in quotes.
_MISSING = "\0"

#: Reason for a record that has too few or too many fields.
FIELDS = "fields"


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Records of the CSV files under ``path`` as text columns, and ``_record``: the text of those with missing fields.

    Files are UTF-8 with a header; fields may be quoted, with quotes inside doubled. An empty field is NULL.
    """
    texts = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField(_RECORD, StringType())])
    options = {
        "header": True, "multiLine": True, "quote": '"', "escape": '"', "nullValue": _MISSING, "emptyValue": "", "lineSep": "\r\n",
        "mode": "PERMISSIVE", "columnNameOfCorruptRecord": _RECORD, "enforceSchema": True,
    }
    return spark.read.schema(texts).options(**options).csv(path)


def _typed(field: StructField) -> tuple[Column, Column]:
    """The field's value in its type, and whether the type holds it exactly."""
    text = F.col(field.name)
    value = text.try_cast(field.dataType)
    exact = value.isNotNull()
    if isinstance(field.dataType, DateType):
        exact = exact & text.rlike(r"\A\d{4}-\d\d-\d\d\z")
    elif isinstance(field.dataType, DecimalType):
        exact = exact & (text.try_cast("decimal(38,10)") == value)
    return value, text.isNull() | F.coalesce(exact, F.lit(False))


def load_csv(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load every table from ``<folder>/<table>.csv``; publishes ``loaded/<table>`` and ``set_aside/<table>`` as one run.

    Records set aside carry their text and ``reasons``: the columns whose values do not fit, or ``fields``. Returns a
    row per table and column: table_name, column_name, records_read, records_loaded, bad_values (records set
    aside for this column), filled (loaded values that are not NULL) and characters (of loaded text).
    """
    run = new_run(f"{out.rstrip('/')}/csv")
    summary = []
    for table, schema in CORE_TABLES.items():
        typed = {f.name: _typed(f) for f in schema.fields}
        misfits = F.array_compact(F.array(*[F.when(~fits, name) for name, (_, fits) in typed.items()]))
        records = read_records(spark, f"{folder.rstrip('/')}/{table}.csv", schema)
        reasons = F.when(F.col(_RECORD).isNotNull(), F.array(F.lit(FIELDS))).otherwise(misfits)
        # The record's text is written only where it is set aside.
        text = F.coalesce(_RECORD, F.to_csv(F.struct(*typed)))
        judged = records.withColumn("reasons", reasons).withColumn("record", F.when(F.size("reasons") > 0, text))
        values = [value.alias(name) for name, (value, _) in typed.items()]
        judged.select(*values, "reasons", "record").write.parquet(f"{run}/judged/{table}")
        judged = spark.read.parquet(f"{run}/judged/{table}")
        loaded = judged.where(F.size("reasons") == 0)
        loaded.select(*typed).write.parquet(f"{run}/loaded/{table}")
        judged.where(F.size("reasons") > 0).select("record", "reasons").write.parquet(f"{run}/set_aside/{table}")

        fine = F.size("reasons") == 0
        counts = [F.count(F.lit(1)).alias("read"), F.count_if(fine).alias("loaded")]
        for f in schema.fields:
            counts.append(F.count_if(F.array_contains("reasons", f.name)).alias(f"bad_{f.name}"))
            counts.append(F.count_if(fine & F.col(f.name).isNotNull()).alias(f"filled_{f.name}"))
            length = F.char_length(f.name) if isinstance(f.dataType, StringType) else F.lit(None)
            counts.append(F.sum(F.when(fine, length).cast("long")).alias(f"characters_{f.name}"))
        found = judged.agg(*counts).first()
        for f in schema.fields:
            characters = (found[f"characters_{f.name}"] or 0) if isinstance(f.dataType, StringType) else None
            summary.append((table, f.name, found["read"], found["loaded"], found[f"bad_{f.name}"], found[f"filled_{f.name}"], characters))
    publish(spark, run)
    columns = "table_name string, column_name string, records_read long, records_loaded long, bad_values long, filled long, characters long"
    return spark.createDataFrame(summary, columns)
