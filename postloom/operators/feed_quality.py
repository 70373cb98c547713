"""Data quality checks on captured feed lines: per-capture audits and JSON schema profiling."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postloom.functions.times import SECOND_US, period_index
from postloom.sources.feed import decode_lines

_SLOT_US = 10 * SECOND_US
_STRING_BODY = r'(?:[^"\\]++|\\.)*+"'
# Captures a field name in full, but only the opening quote of a string value.
_NAME_OR_STRING = rf'("{_STRING_BODY}\s*+:)|("){_STRING_BODY}'
# Captures everything up to the next digits outside a string, then consumes those digits.
_UP_TO_DIGITS = rf'\G((?:"{_STRING_BODY}|[^"\d-]++)*+)-?\d++'


def audit_captures(feed_lines: DataFrame) -> DataFrame:
    """Return line counts by class, the distinct post count, the time span and the longest gap per ``capture_id``."""
    line_classes = {
        "n_blank": "blank",
        "n_posts": "post",
        "n_notices": "notice",
        "n_malformed": "malformed",
    }
    counts = (
        decode_lines(feed_lines.select("capture_id", "line"))
        .groupBy("capture_id")
        .agg(
            F.count("*").alias("n_lines"),
            *(
                F.count_if(F.col("line_class") == value).alias(name)
                for name, value in line_classes.items()
            ),
            F.count_distinct("post_id").alias("n_post_ids"),
        )
    )
    return counts.join(_compute_spans_and_gaps(feed_lines), "capture_id")


def _compute_spans_and_gaps(feed_lines: DataFrame) -> DataFrame:
    """Compute each capture's time span and longest gap.

    Gaps are measured within short time slots and then between slots, to avoid sorting a whole capture.
    """
    timestamps = feed_lines.select(
        "capture_id",
        period_index("received_at", _SLOT_US).alias("slot"),
        F.unix_micros("received_at").alias("at"),
    ).distinct()
    slot_window = Window.partitionBy("capture_id", "slot").orderBy("at")
    slots = (
        timestamps.withColumn("gap", F.col("at") - F.lag("at").over(slot_window))
        .groupBy("capture_id", "slot")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.max("gap").alias("inner_gap"),
        )
    )
    capture_window = Window.partitionBy("capture_id").orderBy("slot")
    return (
        slots.withColumn(
            "outer_gap", F.col("first") - F.lag("last").over(capture_window)
        )
        .groupBy("capture_id")
        .agg(
            F.timestamp_micros(F.min("first")).alias("first_at"),
            F.timestamp_micros(F.max("last")).alias("last_at"),
            F.max(F.greatest("inner_gap", "outer_gap", F.lit(0))).alias(
                "longest_gap_us"
            ),
        )
    )


def profile_json_fields(feed_lines: DataFrame) -> DataFrame:
    """Return every JSON ``path`` and type (``kind``) in the feed, with ``n_lines`` and ``first_seen``.

    String values and digits are masked first. This collapses billions of lines into a few distinct
    templates, and only those are traversed.
    """
    json_lines = decode_lines(feed_lines.select("received_at", "line")).where(
        "line_class IN ('post', 'notice')"
    )
    template = F.regexp_replace(
        F.regexp_replace("line", _NAME_OR_STRING, "$1$2$2"), _UP_TO_DIGITS, r"$1\0"
    )
    return (
        json_lines.groupBy(template.alias("shape"))
        .agg(F.count("*").alias("n_lines"), F.min("received_at").alias("first_seen"))
        .select(F.inline(_extract_json_paths("shape")), "n_lines", "first_seen")
        .groupBy("path", "kind")
        .agg(F.sum("n_lines").alias("n_lines"), F.min("first_seen").alias("first_seen"))
    )


def _extract_json_paths(json_col: str) -> Column:
    """Return the distinct paths and types below the root of a JSON object."""
    json_types = {
        dict: "object",
        list: "array",
        str: "string",
        bool: "boolean",
        int: "integer",
        float: "number",
    }

    def collect_paths(text: str) -> list[dict]:
        typed_paths = set()
        stack = list(json.loads(text).items())
        while stack:
            path, value = stack.pop()
            typed_paths.add(
                (
                    path.encode(errors="replace").decode(),
                    json_types.get(type(value), "null"),
                )
            )
            if isinstance(value, dict):
                stack.extend((f"{path}.{name}", child) for name, child in value.items())
            elif isinstance(value, list):
                stack.extend((f"{path}[]", element) for element in value)
        return [{"path": path, "kind": kind} for path, kind in sorted(typed_paths)]

    return F.pandas_udf(
        lambda texts: texts.map(collect_paths),
        "array<struct<path: string, kind: string>>",
    )(json_col)
