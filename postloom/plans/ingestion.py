"""Jobs that turn raw feed lines, user dumps and word lists into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom.graph import follows
from postloom.operators import feed_quality, history, stores
from postloom.sources import account_csv, feed, user_dump, word_list
from postloom.sources.catalog import read_table
from postloom.storage.scratch import scratch_path, write_table


def _write_accepted_and_rejected(
    parsed: DataFrame, accept_condition: str, columns: list[str], out: str
) -> DataFrame:
    """Write ``columns`` of the accepted lines and the raw text of the rejected lines in one pass.

    The output is partitioned into ``outcome=accepted`` and ``outcome=rejected``. Returns the accepted rows.
    """
    is_accepted = F.expr(accept_condition)
    rows = parsed.select(
        "line_id",
        *(F.when(is_accepted, F.col(name)).alias(name) for name in columns),
        F.when(~is_accepted, F.col("line")).alias("line"),
        F.when(is_accepted, "accepted").otherwise("rejected").alias("outcome"),
    )
    rows.write.partitionBy("outcome").parquet(out)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(out)
    return stored.filter("outcome = 'accepted'").select("line_id", *columns)


def posts_json_scan(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the captured feed as typed posts, and quarantine the lines that are neither posts nor blank."""
    lines = feed.decode_lines(read_table(spark, data_dir, "feed_lines")).filter(
        "line_class != 'blank'"
    )
    path = out or scratch_path(spark, "posts")
    return _write_accepted_and_rejected(
        lines, "line_class = 'post'", list(feed.POST_COLUMNS), path
    )


def feed_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field seen in the feed's JSON, with its type and when it first appeared."""
    return feed_quality.profile_json_fields(read_table(spark, data_dir, "feed_lines"))


def feed_capture_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each collector run delivered and how long its gaps lasted."""
    return feed_quality.audit_captures(read_table(spark, data_dir, "feed_lines"))


def post_archive_merge(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the captured feed into an archive table with one row per post."""
    archive = stores.open_post_archive(spark, out or scratch_path(spark, "archive"))
    if not archive.log.loads():
        archive.upsert(read_table(spark, data_dir, "posts"))
    archive.upsert(feed.decode_posts(read_table(spark, data_dir, "feed_lines")))
    return archive.read()


def lexicon_csv_scan(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Classify the raw word list's entries by whether they can ever match, and write the usable ones as a clean list."""
    entries = word_list.classify_entries(
        word_list.parse_word_lines(read_table(spark, data_dir, "lexicon_lines"))
    )
    word_list.write_word_list(
        entries.filter("status = 'usable'"), out or scratch_path(spark, "word_list")
    )
    return entries


def _read_user_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_dump.parse_records(read_table(spark, data_dir, "user_lines"))


def users_csv_scan(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the user dump as typed profiles, and quarantine the lines that are not valid records."""
    lines = user_dump.parse_lines(read_table(spark, data_dir, "user_lines"))
    columns = ["user_id", "screen_name", "followers_count", "friends_count"]
    return _write_accepted_and_rejected(
        lines, "is_record", columns, out or scratch_path(spark, "profiles")
    )


def follow_edges(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the user dump's friend lists as the follow graph's edge table."""
    return write_table(
        follows.get_follow_edges(_read_user_dump(spark, data_dir)),
        out or scratch_path(spark, "edges"),
    )


def user_friend_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user in the dump with their name and cleaned friend list."""
    return follows.build_friend_lists(_read_user_dump(spark, data_dir))


def accounts_upsert(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Upsert the user dump into a table of each user's latest profile and friends."""
    users = stores.open_user_table(spark, out or scratch_path(spark, "users"))
    if not users.log.loads():
        users.upsert(
            read_table(spark, data_dir, "accounts").withColumn(
                "source", F.lit("stored")
            )
        )
    users.upsert(
        _read_user_dump(spark, data_dir)
        .drop("line_id")
        .withColumn("source", F.lit("dump"))
    )
    return users.read().selectExpr(
        "user_id",
        "screen_name",
        "followers_count",
        "last_seen",
        "array_join(friends, ',') AS friends",
        "source",
    )


def accounts_csv_export(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the user table as quoted CSV, then read it back and return the result."""
    path = out or scratch_path(spark, "accounts_csv")
    account_csv.write_account_csv(read_table(spark, data_dir, "accounts"), path)
    return account_csv.read_account_csv(spark, path)


def profile_history(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Load both crawls in sequence into a history table of profile versions and their validity intervals."""
    history_table = history.ProfileHistoryTable(
        spark, out or scratch_path(spark, "profile_history")
    )
    history_table.load(read_table(spark, data_dir, "accounts"))
    history_table.load(_read_user_dump(spark, data_dir))
    return history_table.read()


def posts_with_author_profile(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Store the profile history, and enrich each archived or captured post with its author's point-in-time profile."""
    history_table = history.ProfileHistoryTable(
        spark, out or scratch_path(spark, "profile_history")
    )
    history_table.load(
        read_table(spark, data_dir, "accounts"), _read_user_dump(spark, data_dir)
    )
    captured_posts = feed.decode_posts(read_table(spark, data_dir, "feed_lines"))
    posts = history.deduplicate_posts(
        read_table(spark, data_dir, "posts"), captured_posts
    )
    return history.with_author_profile(posts, history_table.read())
