"""Bulk file loads: CSV extracts, the delivery-date seed, and JSON document files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidewater.functions.columns import strict_json

SEED_SCHEMA = "order_id string, delivery_date string"


# Quotes are doubled inside quoted text, backslashes and outer spaces are plain text, and
# times carry microseconds and their offset from UTC.
_CSV = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_ROWS_PER_FILE = 1_000_000


def export_csv(df: DataFrame, path: str) -> None:
    """Write a table as CSV files that ``load_csv`` reads back unchanged.  Text with line
    breaks keeps a file in one task when read, so files are kept small."""
    df.write.options(**_CSV).option("maxRecordsPerFile", CSV_ROWS_PER_FILE).csv(path)


def load_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Load CSV files as exact raw copies with a declared schema.  Quoted fields may
    span lines (review texts do); empty text is quoted, null is not."""
    # The reader puts this text for a missing value, and takes it for null wherever it stands.
    missing = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV).options(multiLine=True, mode="FAILFAST", nullValue=missing)
    return reader.csv(path)


def read_seed_csv(spark: SparkSession, path: str) -> DataFrame:
    """The hand-kept delivery-date list as text, ready for ``retail.load_seed``."""
    return load_csv(spark, path, SEED_SCHEMA)


def load_json_documents(spark: SparkSession, path: str) -> DataFrame:
    """Load landed JSON files into one ``raw_data`` variant column.

    A file may be JSON lines or one JSON array of documents.  Each file is read whole
    (landed files are small batches), parsed as an array when it is one, else split
    into lines; a line that does not parse is skipped rather than failing the load.
    """
    files = spark.read.text(path, wholetext=True)
    whole = F.try_parse_json(F.col("value"))
    is_array = F.ltrim(F.col("value")).startswith("[")
    as_array = F.try_variant_get(whole, "$", "array<variant>")
    lines = F.transform(
        F.filter(F.split(F.col("value"), r"\r?\n"), lambda s: F.length(F.trim(s)) > 0),
        lambda s: F.try_parse_json(s),
    )
    docs = files.select(F.explode(F.when(is_array & as_array.isNotNull(), as_array).otherwise(lines)).alias("raw_data"))
    return docs.where(F.col("raw_data").isNotNull() & ~F.is_variant_null("raw_data"))


def write_document_files(documents: DataFrame, path: str, folders: list[str]) -> None:
    """Write each text to a file of its own, in the folder named by its ``folders`` columns,
    which tell the texts apart."""
    documents.select("value", *folders).repartition(*folders).write.partitionBy(*folders).text(path)


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in landed JSON files: the columns that their folders name, ``position``
    from 0 and ``document`` as a variant.

    A file that holds an array gives each element as a document, and one with any other value
    gives that.  Empty and malformed files give none.
    """
    files = spark.read.text(path, wholetext=True).withColumn("_whole", strict_json(F.col("value")))
    elements = F.when(F.col("value").rlike(r"^\s*\["), F.try_variant_get("_whole", "$", "array<variant>")).otherwise(F.array("_whole"))
    return files.where(F.col("_whole").isNotNull()).select(*[c for c in files.columns if c not in ("value", "_whole")], F.posexplode(elements).alias("position", "document"))
