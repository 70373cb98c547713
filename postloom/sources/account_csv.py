"""Read and write the accounts table as standard, lossless CSV, with quoted fields and a header in every file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ACCOUNT_CSV_SCHEMA = (
    "user_id string, screen_name string, tags string, followers_count int, friends_count int, "
    "lang string, last_seen bigint, last_post_id string, friends string"
)
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # An explicit line separator keeps the parser from normalizing line breaks inside values.
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_account_csv(
    accounts: DataFrame, path: str, rows_per_file: int = 500_000
) -> None:
    """Write accounts to a new directory, serializing arrays as ``[ "10", "11" ]``.

    Values may contain line breaks, so the files are not splittable; ``rows_per_file`` limits their size.
    """
    serialized = accounts.withColumns(
        {"tags": _format_list_column("tags"), "friends": _format_list_column("friends")}
    )
    writer = serialized.select(*StructType.fromDDL(ACCOUNT_CSV_SCHEMA).names).write
    writer.options(quoteAll=True, maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS).csv(
        path
    )


def read_account_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_account_csv``. Empty strings are read as null."""
    return (
        spark.read.schema(ACCOUNT_CSV_SCHEMA)
        .options(multiLine=True, mode="FAILFAST", **_CSV_OPTIONS)
        .csv(path)
    )


def _format_list_column(col_name: str) -> Column:
    entries = F.array_compact(col_name)
    quoted = F.concat(F.lit('[ "'), F.array_join(entries, '", "'), F.lit('" ]'))
    return F.when(F.size(entries) == 0, "[]").otherwise(quoted)
