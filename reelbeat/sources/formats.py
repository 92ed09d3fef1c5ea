"""Readers and writers for CSV, JSON Lines, Parquet and Avro folders.

Text formats read with a declared schema (never inferred); Parquet and Avro take the schema
stored in their files. Writers replace the target folder's contents.

CSV dialect: fields that need it are enclosed in double quotes with inner quotes doubled,
NULL is an empty unquoted field and the empty string a quoted empty field, and surrounding
spaces are kept. Writing and reading back with these functions gives every value unchanged,
NULL and '' kept apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Avro through the data source class bundled with Spark, which needs no extra package.
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"
# A null marker no real value uses, so that only an unquoted empty field reads as NULL.
_NO_NULL_MARKER = "\u0000"

# Bounds the files that one task has to read whole when fields can hold line breaks.
CSV_FILE_RECORDS = 1_000_000
_CSV_WRITE = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
_CSV_READ = {
    "escape": '"',
    "nullValue": _NO_NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    header: bool = True,
    multi_line: bool = False,
    corrupt_column: str | None = None,
) -> DataFrame:
    """A CSV folder with a declared schema, read permissively.

    A field that cannot be read as its declared type becomes NULL and the row stays. With
    ``corrupt_column`` the raw text of such rows is kept in that extra column (it must be in
    ``schema`` as a string). ``multi_line`` allows line breaks inside quoted fields at the cost
    of reading each file in one task.
    """
    reader = spark.read.schema(schema).options(**_CSV_READ).option("header", header).option("mode", "PERMISSIVE")
    if multi_line:
        reader = reader.option("multiLine", "true")
    if corrupt_column:
        reader = reader.option("columnNameOfCorruptRecord", corrupt_column)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """Write a CSV folder, without a header line by default, replacing earlier contents."""
    writer = df.write.mode("overwrite").options(**_CSV_WRITE).option("maxRecordsPerFile", CSV_FILE_RECORDS)
    writer.option("header", header).csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """A JSON Lines folder with a declared schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write a JSON Lines folder (NULL fields omitted), replacing earlier contents."""
    df.write.mode("overwrite").json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table, schema from its files."""
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a Parquet folder, replacing earlier contents."""
    df.write.mode("overwrite").parquet(path)


def read_avro(spark: SparkSession, path: str) -> DataFrame:
    """An Avro folder, schema from its files."""
    return spark.read.format(AVRO).load(path)


def write_avro(df: DataFrame, path: str) -> None:
    """Write an Avro folder, replacing earlier contents."""
    df.write.mode("overwrite").format(AVRO).save(path)
