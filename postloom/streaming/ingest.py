"""Ingest the live feed into raw text files, a posts table and a table of flagged posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.functions.times import utc_day
from postloom.operators.terms import with_lexicon_hits
from postloom.sources.feed import POST_SCHEMA, decode_posts
from postloom.storage.tables import BatchTable
from postloom.streaming.jobs import StreamJob, create_foreach_batch_job

LINES_PER_FILE = 1_000


def land_lines(
    lines: DataFrame, output_dir: str, lines_per_file: int = LINES_PER_FILE
) -> StreamJob:
    """Land a stream's ``line`` column, unparsed, as text files of at most ``lines_per_file`` lines.

    The stream can come from any Spark source. Each batch's files are committed atomically through the
    sink's metadata log, so Spark readers of the directory never see uncommitted files.
    """
    spark = lines.sparkSession
    sanitized_lines = lines.select(
        F.regexp_replace(F.coalesce("line", F.lit("")), r"[\r\n]", " ")
    )
    writer = (
        sanitized_lines.writeStream.format("text")
        .option("path", output_dir)
        .option("maxRecordsPerFile", lines_per_file)
    )
    return StreamJob(
        spark, writer, output_dir, lambda: spark.read.text(output_dir).toDF("line")
    )


def ingest_posts(
    feed_lines: DataFrame, output_dir: str, schema: StructType = POST_SCHEMA
) -> StreamJob:
    """Parse posts from a stream of feed lines and append them to a Parquet table partitioned by ``received_day``."""
    spark = feed_lines.sparkSession
    posts = decode_posts(feed_lines, schema).withColumn(
        "received_day", utc_day("received_at")
    )
    writer = (
        posts.writeStream.format("parquet")
        .option("path", output_dir)
        .partitionBy("received_day")
    )
    return StreamJob(
        spark,
        writer,
        output_dir,
        lambda: spark.read.schema(posts.schema).parquet(output_dir),
    )


def flag_negative_posts(
    feed_lines: DataFrame, lexicon: DataFrame, output_dir: str
) -> StreamJob:
    """Append each post line that contains a lexicon word to a moderation table, with its ``n_hits`` and ``words``."""
    schema = "line_id bigint, received_at timestamp, post_id string, n_hits bigint, words string"
    table = BatchTable(feed_lines.sparkSession, output_dir, schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        words = F.array_join(F.sort_array(F.array_distinct("hits")), " ")
        flagged_posts = with_lexicon_hits(batch_df, lexicon).filter("size(hits) > 0")
        table.commit(
            batch_id,
            flagged_posts.withColumns(
                {"n_hits": F.size("hits").cast("bigint"), "words": words}
            ),
        )

    posts = decode_posts(feed_lines).select("line_id", "received_at", "post_id", "text")
    return create_foreach_batch_job(posts, table, process_batch, table.read)
