"""Headed comma-separated feeds: reading with type inference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, ShortType, StringType, StructField,
                               StructType, TimestampNTZType, TimestampType)

from lookupforge.sources.feeds import type_name


def breaks_lines(spark: SparkSession, path: str) -> bool:
    """Whether a field holds a line break, or a line holds nothing but white space.

    Such text is only read right file by file, each by one task; all other text can be split
    at its lines. A line that ends inside a quoted field has an odd number of quotes, since
    quotes within fields are doubled.
    """
    line = F.rtrim(F.col("value"), F.lit("\r"))
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    odd = (quotes % 2 == 1) | F.contains(line, F.lit("\r")) | line.rlike(r"^[\x00-\x20]+\z")
    return not spark.read.option("lineSep", "\n").text(path).where(odd).isEmpty()


def _reader(spark: SparkSession, whole_files: bool) -> DataFrameReader:
    return (spark.read.option("header", True).option("multiLine", whole_files).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("dateFormat", "yyyy-MM-dd").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]")
            .option("nanValue", "NaN"))


def _infer(spark: SparkSession, path: str, whole_files: bool) -> StructType:
    """Infer the column types of headed CSV.

    Whole numbers become integers, numbers with a fraction or ``NaN``
    doubles, ``yyyy-MM-dd`` dates and ``yyyy-MM-dd HH:mm:ss[.ffffff]``
    zone-less timestamps; everything else text. Empty fields are NULL and
    leading spaces are kept. Inference scans the data once; pass a schema
    (``read_csv``) on hot paths.
    """
    reader = _reader(spark, whole_files).option("inferSchema", True).option("preferDate", True)
    return widened(reader.csv(path).schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read headed CSV with a declared schema (no inference pass)."""
    return _reader(spark, breaks_lines(spark, path)).schema(schema).csv(path)


def widened(schema: StructType) -> StructType:
    """Inferred types made uniform: whole numbers are bigint, and timestamps,
    written without a zone, are zone-less."""
    def fix(dtype):
        if isinstance(dtype, (ShortType, IntegerType)):
            return LongType()
        if isinstance(dtype, TimestampType):
            return TimestampNTZType()
        return dtype
    return StructType([StructField(f.name, fix(f.dataType), True) for f in schema.fields])


def infer_csv_schema(spark: SparkSession, path: str) -> StructType:
    return _infer(spark, path, breaks_lines(spark, path))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Infer the schema in one pass, then read the text with it."""
    whole_files = breaks_lines(spark, path)
    return _reader(spark, whole_files).schema(_infer(spark, path, whole_files)).csv(path)


REPORT = StructType([StructField("table_name", StringType()),
                     StructField("column_name", StringType()),
                     StructField("ordinal", IntegerType()),
                     StructField("data_type", StringType())])


def inferred_schema_report(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """One row per column of each CSV feed with its inferred type and position."""
    rows = []
    for table, path in paths.items():
        schema = infer_csv_schema(spark, path)
        rows += [(table, f.name, i + 1, type_name(f.dataType)) for i, f in enumerate(schema.fields)]
    return spark.createDataFrame(rows, REPORT)
