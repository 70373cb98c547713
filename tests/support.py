"""Helpers for comparing results and for building small inputs."""

from __future__ import annotations

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from postloom.plans import sql
from postloom.session import build_session
from postloom.sources.catalog import SCHEMAS

START = datetime(2024, 3, 4, tzinfo=UTC)


def start_test_session() -> SparkSession:
    """Start a local SparkSession in a time zone far from UTC to expose hidden time zone dependencies."""
    config = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        # Test jobs are tiny, so the optimising JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    spark = build_session("local[*]", config)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_folder(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp the given number of minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from row dictionaries. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame. ``schema`` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(SCHEMAS.get(schema, schema))
    )


def make_accounts_df(spark: SparkSession, friends: dict[str, list[str]]) -> DataFrame:
    """Build an accounts DataFrame, using each user ID as the screen name."""
    rows = [
        {"user_id": user_id, "screen_name": user_id, "friends": list(ids)}
        for user_id, ids in friends.items()
    ]
    return make_df(spark, "accounts", rows)


def make_posts_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Build a posts DataFrame from the given texts, with sequential IDs starting at 0."""
    return make_df(
        spark,
        "posts",
        [{"post_id": str(post_id), "text": text} for post_id, text in enumerate(texts)],
    )


def make_lexicon_df(spark: SparkSession, *words: str | None) -> DataFrame:
    return make_df(spark, "lexicon", [{"word": word} for word in words])


def make_lines_df(spark: SparkSession, *lines: str) -> DataFrame:
    """Build a DataFrame of raw lines, with sequential IDs starting at 0."""
    return make_df(
        spark,
        "user_lines",
        [{"line_id": line_id, "line": line} for line_id, line in enumerate(lines)],
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_post_line(
    post_id: str | None, text: str | None = None, likes=None, **extra_fields
) -> str:
    data = {
        "id": post_id,
        "text": text,
        "public_metrics": {"like_count": likes},
        **extra_fields,
    }
    return json.dumps({"data": data})


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the input tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, query: str) -> list[tuple]:
    """Run a query and return its rows. The query may reference the views used by the reports' SQL."""
    return rows_of(connection.sql(sql.prepend_views(query)).to_arrow_table())


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving their order and converting timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(
        zip(
            *(_cast_to_utc(column).to_pylist() for column in table.columns), strict=True
        )
    )


def _cast_to_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def sorted_rows(result: DataFrame | pa.Table | list[tuple]) -> list[tuple]:
    """Return rows sorted by their non-float values, so floating-point error cannot affect the order."""
    rows = result if isinstance(result, list) else rows_of(result)
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_result(
    result: DataFrame | pa.Table, expected: pa.Table, ordered: bool = False
) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert actual.column_names == expected.column_names
    assert [_normalize_type(column.type) for column in actual.columns] == [
        _normalize_type(column.type) for column in expected.columns
    ]
    collect_rows = rows_of if ordered else sorted_rows
    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _normalize_type(arrow_type: pa.DataType) -> str:
    return "timestamp" if pa.types.is_timestamp(arrow_type) else str(arrow_type)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9)
    return got == wanted


def edit_distance(source: str, target: str) -> int:
    """Return the Levenshtein distance between two strings, measured in code points."""
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]
