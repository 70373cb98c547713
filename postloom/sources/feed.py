"""Batch and streaming readers for the post feed: JSON lines such as ``{"data": {"id": "1", "text": "hello"}}``.

The feed also contains blank keep-alive lines, error notices and truncated lines. Spark's JSON
source would partially parse those, so lines are read as text and parsed strictly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from postloom.functions.text import is_blank
from postloom.functions.times import parse_iso_timestamp
from postloom.functions.values import evaluate_once

# The fields of ``data``. The like count is a variant, so the string "7" is not coerced to the integer 7.
POST_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("author_id", StringType()),
        StructField("text", StringType()),
        StructField("created_at", StringType()),
        StructField(
            "public_metrics", StructType([StructField("like_count", VariantType())])
        ),
    ]
)
POST_COLUMNS = ("post_id", "author_id", "text", "created_at", "like_count")


def infer_post_schema(spark: SparkSession, sample_path: str) -> StructType:
    """Return ``POST_SCHEMA`` extended with any additional fields inferred from a sample file."""
    inferred_schema = spark.read.json(sample_path).schema
    data_type = (
        inferred_schema["data"].dataType if "data" in inferred_schema.names else None
    )
    inferred_fields = data_type.fields if isinstance(data_type, StructType) else []
    reserved_names = {*POST_SCHEMA.names, *POST_COLUMNS, "line", "line_class"}
    return StructType(
        POST_SCHEMA.fields
        + [
            field
            for field in inferred_fields
            if field.name.lower() not in reserved_names
        ]
    )


def decode_lines(lines: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Add ``line_class`` and the post columns to a batch or streaming DataFrame with a ``line`` column.

    The class is ``post`` (a JSON object whose ``data`` is an object), ``notice`` (any other JSON
    object), ``blank`` or ``malformed``. Missing or unparseable fields are null. Fields in
    ``schema`` that are not in ``POST_SCHEMA`` become additional columns.
    """
    # The parser ignores trailing content after the first value. To detect it, wrap the line in an array and check
    # that the second element is our sentinel. The sentinel is the line's own hash, which the line cannot contain.
    sentinel = F.xxhash64("line").cast("string")
    framed = F.try_parse_json(
        F.concat(F.lit("["), "line", F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_valid_json = F.try_variant_get("framed", "$[1]", "string") == sentinel
    root = F.when(
        is_valid_json,
        F.try_variant_get("framed", "$[0]", StructType().add("data", schema).toDDL()),
    )
    parsed = lines.select("*", evaluate_once(framed).alias("framed"))
    parsed = parsed.select(*lines.columns, evaluate_once(root).alias("root"))

    data = F.col("root.data")
    like_count = F.col("root.data.public_metrics.like_count")
    line_class = (
        F.when(data.isNotNull(), "post")
        .when(F.isnotnull("root"), "notice")
        .when(is_blank("line"), "blank")
        .otherwise("malformed")
    )
    return parsed.select(
        *lines.columns,
        line_class.alias("line_class"),
        data["id"].alias("post_id"),
        data["author_id"].alias("author_id"),
        data["text"].alias("text"),
        parse_iso_timestamp(data["created_at"]).alias("created_at"),
        _json_integer(like_count).alias("like_count"),
        *(
            data[name].alias(name)
            for name in schema.names
            if name not in POST_SCHEMA.names
        ),
    )


def decode_posts(lines: DataFrame, schema: StructType = POST_SCHEMA) -> DataFrame:
    """Decode the lines and keep only posts. Columns other than ``line`` are preserved."""
    return (
        decode_lines(lines, schema)
        .filter("line_class = 'post'")
        .drop("line", "line_class")
    )


def read_posts(
    spark: SparkSession, path: str, schema: StructType = POST_SCHEMA
) -> DataFrame:
    """Read posts from a JSON Lines file or directory."""
    return decode_posts(spark.read.text(path).toDF("line"), schema)


def stream_posts(
    spark: SparkSession,
    input_dir: str,
    schema: StructType = POST_SCHEMA,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream posts from JSON Lines files as they arrive in a directory."""
    return decode_posts(stream_lines(spark, input_dir, max_files_per_batch), schema)


def stream_lines(
    spark: SparkSession, input_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read text files arriving in a directory as a streaming DataFrame with a ``line`` column."""
    reader = spark.readStream
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.text(input_dir).toDF("line")


def _json_integer(value: Column) -> Column:
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )
