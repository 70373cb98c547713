"""Parser for the crawler's user dump: nine comma-separated fields, with lists that are not CSV-quoted.

    41,belo_rax,[ "#tavo", "#mirel" ],10,2,en,1710115200000,901,[ "17", "2093" ]

The fields are id, screen name, tags, follower count, friend count, language, crawl timestamp, last
post id, and friends. A CSV reader would split both lists on their commas, so the lines are read
as text. Header lines may appear anywhere, since dumps get concatenated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.functions.values import evaluate_once, null_if_empty, parse_integer

_FIELD_PATTERN = r"([^,]*+)"
_TAGS_PATTERN = r" *+((?:\[[^\]]*+\]|(?!\[))[^,]*+)"
_RECORD_PATTERN = (
    "(?s)^"
    + ",".join([_FIELD_PATTERN, _FIELD_PATTERN, _TAGS_PATTERN] + [_FIELD_PATTERN] * 5)
    + r"(?:,(.*))?\z"
)
_N_FIELDS = 9
# Value of the id field in a header line.
_HEADER_ID = "id"
# Characters to strip from list fields: brackets, double quotes, plus signs and whitespace.
_LIST_SYNTAX_PATTERN = r'[\[\]"+\s]'


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``is_record`` and the nine typed fields to a batch or streaming DataFrame with a ``line`` column.

    A valid record has at least eight fields and an id that is neither empty nor the header value. Empty
    fields and invalid numbers are null. ``[]`` is an empty list, while a missing list is null.
    """
    # Lines never contain a newline, so a single regex match can insert it as the field delimiter.
    delimited = F.regexp_replace(
        "line",
        _RECORD_PATTERN,
        "\n".join(f"${group + 1}" for group in range(_N_FIELDS)),
    )
    split_lines = lines.select(
        "*", evaluate_once(F.split(delimited, "\n")).alias("fields")
    )
    (
        user_id,
        screen_name,
        tags,
        followers_count,
        friends_count,
        lang,
        last_seen,
        last_post_id,
        friends,
    ) = (null_if_empty(F.trim(F.get("fields", index))) for index in range(_N_FIELDS))
    return split_lines.select(
        *lines.columns,
        (
            (F.size("fields") == _N_FIELDS)
            & user_id.isNotNull()
            & (user_id != _HEADER_ID)
        ).alias("is_record"),
        user_id.alias("user_id"),
        screen_name.alias("screen_name"),
        _parse_list_field(tags).alias("tags"),
        parse_integer(followers_count, "int").alias("followers_count"),
        parse_integer(friends_count, "int").alias("friends_count"),
        lang.alias("lang"),
        parse_integer(last_seen, "bigint").alias("last_seen"),
        last_post_id.alias("last_post_id"),
        _parse_list_field(friends).alias("friends"),
    )


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse the lines into the ``accounts`` schema and keep only valid records. Other columns are preserved."""
    return parse_lines(lines).filter("is_record").drop("line", "is_record")


def read_user_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read the valid records from a dump file or directory."""
    return parse_records(spark.read.text(path).toDF("line"))


def _parse_list_field(field: Column) -> Column:
    """Parse a list field into an array of non-empty entries. Unclosed and unquoted lists are also accepted."""
    return F.array_remove(
        F.split(F.regexp_replace(field, _LIST_SYNTAX_PATTERN, ""), ","), ""
    )
