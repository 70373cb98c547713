"""Read and write the negative-word list: headerless CSV with the columns ``id,word``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.text import is_blank

WORD_LIST_SCHEMA = "id int, word string"
# Keep the word even if the line has an invalid id or an extra field. Values are not trimmed.
_CSV_OPTIONS = {"sep": ",", "escape": '"', "mode": "PERMISSIVE"}


def parse_word_lines(lines: DataFrame) -> DataFrame:
    """Parse ``id`` and ``word`` from each non-blank line. Columns other than ``line`` are preserved."""
    entry = F.from_csv("line", WORD_LIST_SCHEMA, _CSV_OPTIONS)
    return (
        lines.filter(~is_blank("line"))
        .select("*", F.inline(F.array(entry)))
        .drop("line")
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read entries from a word-list file or directory."""
    return parse_word_lines(spark.read.text(path).toDF("line"))


def classify_entries(entries: DataFrame) -> DataFrame:
    """Classify each entry (``line_id``, ``id``, ``word``) by whether it can match a token.

    ``status`` is ``empty``, ``unmatchable`` (the word contains whitespace), ``repeat`` (a duplicate
    of an earlier line's word) or ``usable``.
    """
    first_occurrences = entries.groupBy("word").agg(
        F.min("line_id").alias("first_line")
    )
    status = (
        F.when(F.isnull("word"), "empty")
        .when(F.col("word").rlike(r"\s"), "unmatchable")
        .when(F.col("line_id") > F.col("first_line"), "repeat")
        .otherwise("usable")
    )
    return entries.join(first_occurrences, "word", "left").select(
        "line_id", "id", "word", status.alias("status")
    )


def write_word_list(entries: DataFrame, path: str) -> None:
    """Write entries to a new directory in the format that ``read_word_list`` expects."""
    entries.select("id", "word").write.csv(
        path, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )
