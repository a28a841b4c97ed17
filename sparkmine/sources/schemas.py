"""Explicit schemas of the input tables, so no job infers types from data."""

from pyspark.sql import types as T

CORPUS_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
])

STOP_WORDS = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("list_name", T.StringType()),
])

POINTS = T.StructType([
    T.StructField("point_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("batch_name", T.StringType()),
    T.StructField("recorded_at", T.TimestampType()),
])

SEED_CENTERS = T.StructType([
    T.StructField("center_id", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

LABELED_POINTS = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("label", T.StringType()),
    T.StructField("target", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

QUERY_POINTS = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
    T.StructField("submitted_at", T.TimestampType()),
])

SORT_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("sort_key", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

NUMBER_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("raw", T.StringType()),
])

BY_NAME = {
    "corpus_lines": CORPUS_LINES,
    "stop_words": STOP_WORDS,
    "points": POINTS,
    "seed_centers": SEED_CENTERS,
    "labeled_points": LABELED_POINTS,
    "query_points": QUERY_POINTS,
    "sort_records": SORT_RECORDS,
    "number_lines": NUMBER_LINES,
}
