"""Declared schemas of the raw table, the series catalog and the API documents."""

from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

# Raw revision log: one row per point per fetch.  Every field except value is
# required; the reader does not enforce that, so loads check it explicitly.
RAW_SCHEMA = StructType([
    StructField("filter_id", LongType(), False),
    StructField("region", StringType(), False),
    StructField("resolution", StringType(), False),
    StructField("timestamp_ms", LongType(), False),
    StructField("value", DoubleType(), True),
    StructField("ingestion_date", DateType(), False),
    StructField("fetched_at", TimestampType(), False),
])

RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
REQUIRED_RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields if not f.nullable]

CATALOG_SCHEMA = StructType([
    StructField("filter_id", LongType(), False),
    StructField("filter_name_de", StringType(), True),
    StructField("filter_name_en", StringType(), False),
    StructField("category", StringType(), False),
])

CHART_INDEX_SCHEMA = StructType([
    StructField("filter_id", LongType(), False),
    StructField("region", StringType(), False),
    StructField("resolution", StringType(), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("http_status", IntegerType(), False),
    StructField("body", StringType(), True),
])

CHART_PAYLOAD_SCHEMA = StructType([
    StructField("filter_id", LongType(), False),
    StructField("region", StringType(), False),
    StructField("resolution", StringType(), False),
    StructField("bucket_ms", LongType(), False),
    StructField("fetched_at", TimestampType(), False),
    StructField("http_status", IntegerType(), False),
    StructField("body", StringType(), True),
])

LANDING_LINES_SCHEMA = StructType([
    StructField("file_path", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("line", StringType(), False),
])

# JSON shapes of the two API documents.  Payload entries are parsed as strings so
# that a quoted number in one element does not null the whole payload.
INDEX_BODY_SCHEMA = StructType([StructField("timestamps", ArrayType(LongType()), True)])
PAYLOAD_BODY_SCHEMA = StructType([
    StructField("series", ArrayType(ArrayType(StringType())), True),
])

CHECK_RESULT_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("column_name", StringType(), False),
    StructField("check_name", StringType(), False),
    StructField("failures", LongType(), False),
])
