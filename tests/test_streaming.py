"""Tests for streaming job behaviour beyond the final result: per-batch progress, restarts and clean shutdown."""

from __future__ import annotations

import itertools
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from postloom.operators import hashtags, negativity
from postloom.sources.catalog import SCHEMAS
from postloom.sources.feed import stream_lines, stream_posts
from postloom.sources.replay import ReplaySource, replay
from postloom.streaming import (
    follows,
    ingest,
    leaderboards,
    likes,
    mentions,
    service,
    stories,
    windows,
)
from tests.support import (
    make_accounts_df,
    make_arrow_table,
    timestamp_at,
    make_df,
    make_lexicon_df,
    make_post_line,
    rows_of,
    sorted_rows,
)


class FileSource:
    """A directory-backed streaming source; each call to ``add`` writes one new file."""

    def __init__(self, spark, folder: Path, table: str | None = None):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.numbers = itertools.count()
        folder.mkdir()

    def add(self, *rows) -> None:
        path = self.folder / f"part{next(self.numbers)}"
        if self.table:
            pq.write_table(make_arrow_table(self.table, list(rows)), path)
        else:
            path.write_text("".join(f"{line}\n" for line in rows), encoding="utf-8")

    def stream(self):
        if self.table:
            return self.spark.readStream.schema(SCHEMAS[self.table]).parquet(
                str(self.folder)
            )
        return stream_posts(self.spark, str(self.folder), max_files_per_batch=1)


@pytest.fixture
def source(spark, tmp_path):
    return lambda table=None: FileSource(spark, tmp_path / (table or "feed"), table)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def delete_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    last_commit = max(
        Path(output_dir, "_checkpoint", "commits").glob("[0-9]*"),
        key=lambda path: int(path.name),
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def make_post(received: float, text: str | None, created: float | None = None) -> dict:
    return {
        "text": text,
        "received_at": timestamp_at(received),
        "created_at": timestamp_at(received if created is None else created),
    }


def test_land_lines_commits_all_lines_in_bounded_files(spark, source, out):
    lines = source("feed_lines")
    lines.add(*({"line": f"line {i}"} for i in range(2_500)))
    ingest.land_lines(lines.stream(), out).run()
    initial_files = {path: path.read_bytes() for path in Path(out).glob("part-*")}
    assert sorted(content.count(b"\n") for content in initial_files.values()) == [
        500,
        1_000,
        1_000,
    ]

    Path(out, "part-of-a-failed-task.txt").write_text("never published\n")
    delete_last_commit(out)
    lines.add({"line": ""}, {"line": " two\r\nlines "})
    landed_df = ingest.land_lines(lines.stream(), out).run()
    assert sorted_rows(landed_df) == sorted(
        [("",), (" two  lines ",), *((f"line {i}",) for i in range(2_500))]
    )
    assert all(path.read_bytes() == content for path, content in initial_files.items())


def test_leaderboard_is_emitted_per_batch_and_promotes_tags_into_top_k(source, out):
    feed, snapshots = source(), []
    for text in ["#a #a #a #b #b #c", "not a tag", "#c #c #c"]:
        feed.add(make_post_line("1", text), "", "cut {")
        time.sleep(0.02)
    leaderboards.hashtag_leaderboard(
        feed.stream(), out, k=2, on_update=lambda df: snapshots.append(rows_of(df))
    ).run()
    assert snapshots == [
        [("#a", 3), ("#b", 2)],
        [("#a", 3), ("#b", 2)],
        [("#c", 4), ("#a", 3)],
    ]


def test_batch_rankings_run_on_stream_in_complete_mode(spark, source, out):
    feed = source()
    feed.add(make_post_line("1", "#a #b bad"))
    feed.add(make_post_line("2", "#b #c bad awful"))
    rankings = {
        "tags": (
            hashtags.trending_hashtags(feed.stream(), k=2),
            [("#b", 2), ("#a", 1)],
        ),
        "words": (
            negativity.count_negative_words(
                feed.stream(), make_lexicon_df(spark, "bad")
            ),
            [("bad", 2)],
        ),
    }
    for name, (ranking_df, expected) in rankings.items():
        writer = (
            ranking_df.writeStream.outputMode("complete")
            .format("memory")
            .queryName(name)
        )
        writer.option("checkpointLocation", f"{out}/{name}").trigger(
            availableNow=True
        ).start().awaitTermination()
        assert rows_of(spark.table(name)) == expected


def test_written_but_uncommitted_batch_is_counted_once(source, out):
    feed = source()
    feed.add(make_post_line("1", "#a #a"))
    leaderboards.hashtag_leaderboard(feed.stream(), out).run()
    delete_last_commit(out)
    feed.add(make_post_line("1", "#a"))
    assert rows_of(leaderboards.hashtag_leaderboard(feed.stream(), out).run()) == [
        ("#a", 3)
    ]


def test_posts_are_deduplicated_across_restarts(source, out):
    feed = source()
    feed.add(make_post_line("1", "#a #a"), make_post_line("1", "#a"))
    leaderboards.distinct_post_leaderboard(feed.stream(), out).run()
    feed.add(
        make_post_line("1", "#a #b"),
        make_post_line("2", "#a"),
        make_post_line(None, "#a"),
    )
    assert rows_of(
        leaderboards.distinct_post_leaderboard(feed.stream(), out).run()
    ) == [("#a", 2), ("#b", 1)]


def test_timed_run_stops_and_leaves_session_conf_unchanged(spark, source, out):
    feed = source()
    feed.add(make_post_line("1", "#a"))
    original_conf = spark.conf.getAll
    leaderboard_df = service.watch_hashtags(
        spark, str(feed.folder), out, seconds=1, sample=str(feed.folder / "part0")
    )
    assert rows_of(leaderboard_df) == [("#a", 1)]
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_service_failure_stops_both_queries_and_propagates(spark, source, out):
    def raise_error(_df):
        raise RuntimeError("the display is gone")

    feed = source()
    feed.add(make_post_line("1", "#a"))
    lines_df = stream_lines(spark, str(feed.folder))
    lexicon_df = make_lexicon_df(spark, "bad")
    with pytest.raises(StreamingQueryException, match="the display is gone"):
        service.run_live_service(
            lines_df, lexicon_df, out, seconds=600, on_update=raise_error
        )
    assert not spark.streams.active
    assert rows_of(service.run_live_service(lines_df, lexicon_df, out)) == [
        ("hashtag", "#a", 1, 1)
    ]


def test_hourly_windows_close_on_received_time_and_evict_state(source, out):
    posts = source("posts")
    job = windows.hourly_hashtag_counts(posts.stream(), out)
    posts.add(
        make_post(5, "#a"),
        make_post(6, "#future", created=600),
        make_post(69.99, "#a", created=59),
    )
    assert rows_of(job.run()) == []

    posts.add(make_post(70, "#late", created=30), make_post(70, None))
    query = job.start(until_drained=True)
    query.awaitTermination()
    assert rows_of(job.read()) == [(timestamp_at(0), "#a", 2)]
    # Only the future window's count and the current window's heartbeat row remain in state.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2

    posts.add(make_post(100, "#a", created=10), make_post(670, ""))
    assert sorted_rows(job.run()) == [
        (timestamp_at(0), "#a", 2),
        (timestamp_at(600), "#future", 1),
    ]


def test_open_episodes_survive_restarts(source, out):
    posts = source("posts")
    posts.add(make_post(0, "#a #a #b #b"), make_post(30, "#other"))
    assert sorted_rows(
        windows.hashtag_episodes(posts.stream(), out, min_uses=2).run()
    ) == [
        *[
            ("#a", timestamp_at(0), timestamp_at(0), 2),
            ("#b", timestamp_at(0), timestamp_at(0), 2),
        ]
    ]
    delete_last_commit(out)
    posts.add(make_post(30, "#a"), make_post(30.01, "#b"), make_post(200, "#a #a"))
    assert sorted_rows(
        windows.hashtag_episodes(posts.stream(), out, min_uses=2).run()
    ) == [
        *[
            ("#a", timestamp_at(0), timestamp_at(30), 3),
            ("#a", timestamp_at(200), timestamp_at(200), 2),
            ("#b", timestamp_at(0), timestamp_at(0), 2),
        ]
    ]


def test_negativity_alert_is_evaluated_over_full_hour(spark, source, out):
    posts = source("posts")
    job = windows.negativity_alerts(
        posts.stream(), make_lexicon_df(spark, "bad"), out, min_rows=2
    )
    posts.add(make_post(1, "#a #b bad bad"), make_post(1, "#a #b bad bad"))
    assert sorted_rows(job.run()) == [
        (timestamp_at(0), "#a", 2, 2),
        (timestamp_at(0), "#b", 2, 2),
    ]
    posts.add(
        *[make_post(2, "#a #b")] * 3, make_post(59, "#b"), make_post(60, "#b bad")
    )
    assert sorted_rows(job.run()) == [(timestamp_at(0), "#a", 5, 2)]


def test_readings_join_posts_regardless_of_arrival_order(source, out):
    posts = source("posts")
    readings = source("like_readings")
    job = likes.track_first_hour_likes(posts.stream(), readings.stream(), out)
    before_midnight = 1_430
    delays = (-1, 60, 61)
    readings.add(
        *(
            {
                "post_id": "1",
                "read_at": timestamp_at(before_midnight + delay),
                "like_count": delay,
            }
            for delay in delays
        )
    )
    assert rows_of(job.run()) == []
    posts.add(
        *(
            {"post_id": post_id, "created_at": timestamp_at(before_midnight)}
            for post_id in "112"
        )
    )
    assert sorted_rows(job.run()) == [
        ("1", timestamp_at(before_midnight), 1, 60),
        ("2", timestamp_at(before_midnight), 0, None),
    ]
    readings.add(
        *(
            {
                "post_id": post_id,
                "read_at": timestamp_at(before_midnight + 20),
                "like_count": 7,
            }
            for post_id in "122"
        )
    )
    assert sorted_rows(job.run()) == [
        ("1", timestamp_at(before_midnight), 2, 60),
        ("2", timestamp_at(before_midnight), 1, 7),
    ]


def test_each_version_of_hot_post_joins_its_own_first_hour_readings(source, out):
    rng = random.Random(4)
    created_minutes = {rng.randrange(1_300, 1_600) for _ in range(60)}
    reading_rows = [
        (rng.randrange(1_250, 1_620), rng.randrange(1_000)) for _ in range(150)
    ]
    posts = source("posts")
    readings = source("like_readings")
    posts.add(
        *(
            {"post_id": "1", "created_at": timestamp_at(minute)}
            for minute in created_minutes
        )
    )
    readings.add(
        *(
            {"post_id": "1", "read_at": timestamp_at(minute), "like_count": count}
            for minute, count in reading_rows
        )
    )

    def compute_expected_row(start: int) -> tuple:
        in_window = [
            (minute, count)
            for minute, count in reading_rows
            if start <= minute <= start + 60
        ]
        return (
            "1",
            timestamp_at(start),
            len({minute for minute, _ in in_window}),
            max((count for _, count in in_window), default=None),
        )

    result_df = likes.track_first_hour_likes(
        posts.stream(), readings.stream(), out
    ).run()
    assert sorted_rows(result_df) == [
        compute_expected_row(start) for start in sorted(created_minutes)
    ]


def test_follows_are_retracted_once_after_crash_between_writes(source, out):
    def make_record(line_id: int, user_id: str, last_seen: int, friends: str) -> dict:
        return {
            "line_id": line_id,
            "line": f"{user_id},name,[],1,1,en,{last_seen},9,{friends}",
        }

    lines = source("user_lines")
    job = follows.track_follower_counts(lines.stream(), out)
    lines.add(make_record(1, "1", 5, "[a, b, b]"), make_record(2, "2", 5, "[a]"))
    assert sorted_rows(job.run()) == [("a", 2), ("b", 1)]
    lines.add(
        make_record(3, "1", 6, "[c]"),
        make_record(4, "2", 4, "[stale]"),
        make_record(5, "2", 9, ""),
    )
    job.run()
    delete_last_commit(out)
    next(Path(out).glob("load=1/*/_SUCCESS")).unlink()
    assert sorted_rows(job.run()) == [("a", 1), ("c", 1)]


def test_story_lifecycle_is_tracked_across_restarts(source, out):
    def make_hourly_lines(hour: int, n_storm_posts: int) -> list[dict]:
        texts = [f"#usual chat {i}" for i in range(60)] + ["RT @fan: #copied text"] * 30
        texts += [f"#Storm! flood http://news {hour}.{i}" for i in range(n_storm_posts)]
        return [
            {
                "received_at": timestamp_at(60 * hour + 1),
                "line": make_post_line("1", text),
            }
            for text in texts
        ]

    lines = source("feed_lines")
    job = stories.detect_emerging_stories(lines.stream(), out)
    for hourly_counts in [
        {0: 0, 1: 0, 2: 0, 3: 0, 4: 20, 5: 25},
        {5: 40, 6: 15, 7: 0, 8: 0},
    ]:
        lines.add(
            *(
                line
                for hour, n_storm_posts in hourly_counts.items()
                for line in make_hourly_lines(hour, n_storm_posts)
            )
        )
        stories_df = job.run()
    assert sorted_rows(stories_df.drop("expected_posts")) == [
        (
            "#storm",
            timestamp_at(240),
            timestamp_at(240),
            "new",
            20,
            "#storm",
            "http://news",
            "flood",
        ),
        (
            "#storm",
            timestamp_at(240),
            timestamp_at(300),
            "growing",
            40,
            "#storm",
            "http://news",
            "flood",
        ),
        (
            "#storm",
            timestamp_at(240),
            timestamp_at(360),
            "fading",
            15,
            "#storm",
            "http://news",
            "flood",
        ),
        ("#storm", timestamp_at(240), timestamp_at(420), "over", 0, None, None, None),
    ]


def test_many_stories_in_open_window_are_returned_with_keywords(source, out):
    texts = [(hour, f"#usual chat {i}") for hour in range(4) for i in range(2_000)]
    texts += [
        (4, f"#story{story} word{story} {story}.{i}")
        for story in range(300)
        for i in range(8)
    ]
    lines = source("feed_lines")
    lines.add(
        *(
            {
                "received_at": timestamp_at(60 * hour + 1),
                "line": make_post_line("1", text),
            }
            for hour, text in texts
        )
    )
    stories_df = (
        stories.detect_emerging_stories(lines.stream(), out)
        .run()
        .select("story", "status", "n_posts", "words")
    )
    assert sorted_rows(stories_df) == sorted(
        (f"#story{story}", "new", 8, f"word{story}") for story in range(300)
    )


def test_small_follows_batch_does_not_read_existing_output(source, out):
    lines = source("user_lines")
    job = follows.track_follower_counts(lines.stream(), out)
    lines.add(
        *(
            {"line_id": user_id, "line": f"{user_id},name,[],1,1,en,5,9,[a{user_id}]"}
            for user_id in range(50)
        )
    )
    job.run()
    for path in Path(out).glob("load=0/*/*.parquet"):
        path.write_bytes(b"unreadable")
    lines.add({"line_id": 99, "line": "7,name,[],1,1,en,6,9,[b]"})
    job.start(until_drained=True).awaitTermination()
    assert sorted_rows(
        job.spark.read.parquet(*map(str, Path(out).glob("load=1/*")))
    ) == [("a7", -1), ("b", 1)]


def test_friend_list_is_passed_to_keyed_state_as_single_column(
    source, out, monkeypatch
):
    stream_df = source("user_lines").stream()
    captured_dtypes = []
    original_group_by = type(stream_df).groupBy
    monkeypatch.setattr(
        type(stream_df),
        "groupBy",
        lambda df, key: captured_dtypes.append(df.dtypes) or original_group_by(df, key),
    )
    follows.track_follower_counts(stream_df, out)
    assert captured_dtypes == [[("user_id", "string"), ("record", "string")]]


def test_edge_case_ids_and_timestamps_round_trip_through_state(source, out):
    def make_record(
        line_id: int, user_id: str, last_seen: int | str, friends: str
    ) -> dict:
        return {
            "line_id": line_id,
            "line": f"{user_id},name,[],1,1,en,{last_seen},9,{friends}",
        }

    # These IDs and the malformed lines are synthetic test data.
    edge_case_ids = [
        "back\\slash",
        "{a:1}",
        "null",
        "007",
        "\x00",
        "\U0001f600",
        "x" * 60_000,
    ]
    lines = source("user_lines")
    job = follows.track_follower_counts(lines.stream(), out)
    lines.add(
        make_record(1, "1", 2**63 - 1, f"[{','.join(edge_case_ids * 2)}]"),
        make_record(2, "2", -5, "[dated]"),
        {"line_id": 3},
    )
    lines.add(
        make_record(4, "1", 2**63 - 2, "[stale]"),
        make_record(9, "3", "", "[first]"),
        make_record(5, "4", 1, "[dropped]"),
    )
    assert dict(rows_of(job.run())) == dict.fromkeys(
        [*edge_case_ids, "dated", "first", "dropped"], 1
    )
    lines.add(
        make_record(10, "3", "bad", "[second]"),
        make_record(11, "2", "", "[undated]"),
        make_record(12, "", 1, "[nobody]"),
    )
    lines.add(
        make_record(2, "2", -5, "[dated]"),
        make_record(13, "4", 1, "[]"),
        make_record(14, "5", 1, "[]"),
    )
    assert dict(rows_of(job.run())) == dict.fromkeys(
        [*edge_case_ids, "dated", "second"], 1
    )


def test_request_reads_one_bucket_and_restart_does_not_recompute(spark, source, out):
    accounts_df = make_accounts_df(
        spark, {f"u{user}": [f"f{user // 2}"] for user in range(40)}
    )
    requests = source("name_requests")
    requests.add({"request_id": 1, "screen_name": "u6"})
    assert rows_of(
        follows.serve_recommendations(
            requests.stream(), accounts_df, out, names_per_bucket=5
        ).run()
    ) == [(1, "u7", 1, 1)]
    bucket_files = list(Path(out).glob("answers/*/*/bucket=*/*.parquet"))
    unrelated_files = [
        path
        for path in bucket_files
        if "u9" not in pq.ParquetFile(path).read()["screen_name"].to_pylist()
    ]
    for path in unrelated_files:
        path.write_bytes(b"unreadable")
    requests.add({"request_id": 2, "screen_name": "u9"})
    result_df = follows.serve_recommendations(
        requests.stream(), accounts_df.limit(0), out
    ).run()
    assert len(unrelated_files) > 4 and sorted_rows(result_df) == [
        (1, "u7", 1, 1),
        (2, "u8", 1, 1),
    ]


def test_late_rows_are_routed_to_side_output(spark, source, out):
    posts = source("posts")
    job = windows.hashtag_episodes(posts.stream(), out)
    posts.add(make_post(600, "#a"))
    job.run()
    posts.add(make_post(5, "#late"), make_post(601, "#a"))
    assert {row.hashtag for row in job.run().collect()} <= {"#a"}
    assert [row.hashtag for row in spark.read.parquet(f"{out}/late").collect()] == [
        "#late"
    ]


@pytest.mark.parametrize(
    "make_job", [windows.hashtag_episodes, windows.sliding_hashtag_boards]
)
def test_window_job_results_are_independent_of_batch_count(spark, tmp_path, make_job):
    rng = random.Random(6)
    posts_df = make_df(
        spark,
        "posts",
        [make_post(rng.randrange(600), f"#{rng.randrange(6)}") for _ in range(150)],
    )

    def run_replay(n_batches: int) -> list[tuple]:
        replay_source = ReplaySource(posts_df, "received_at", deliveries=n_batches)
        return sorted_rows(
            replay(
                make_job(replay_source.stream(), str(tmp_path / str(n_batches))).run,
                replay_source,
            )
        )

    assert run_replay(1) == run_replay(5) != []


def test_small_readings_batch_scans_only_nearby_hourly_partitions(source, out):
    posts = source("posts")
    readings = source("like_readings")
    job = likes.track_first_hour_likes(posts.stream(), readings.stream(), out)
    posts.add(
        *(
            {"post_id": str(hour), "created_at": timestamp_at(60 * hour + 30)}
            for hour in range(10)
        )
    )
    job.run()
    for partition_dir in sorted(Path(out).glob("history/period=*"))[:7]:
        next(partition_dir.glob("*.parquet")).write_bytes(b"unreadable")
    readings.add({"post_id": "8", "read_at": timestamp_at(9 * 60), "like_count": 4})
    assert rows_of(job.run().filter("n_readings > 0")) == [
        ("8", timestamp_at(8 * 60 + 30), 1, 4)
    ]


def test_mentions_join_preceding_hour_posts_across_restarts_and_evict_old_state(
    spark, source, out
):
    def make_post_by(author_id: str, minute: float, text: str = "") -> dict:
        return {
            "author_id": author_id,
            "text": text,
            "received_at": timestamp_at(minute),
        }

    posts = source("posts")
    job = mentions.track_mentions_after_posts(
        posts.stream(), make_accounts_df(spark, {"Ann": [], "bob": []}), out
    )
    # A row-level join would produce the Cartesian product of these posts and the mentions that follow.
    posts.add(
        make_post_by("x", 0, "@ann"),
        *[make_post_by("Ann", 0.5)] * 20_000,
        *[make_post_by("x", 1.2, "@ann! @ANN @bob @nobody")] * 20_000,
    )
    assert job.run().isEmpty()
    posts.add(
        make_post_by("y", 1.9, "@Ann"),
        make_post_by("Ann", 30),
        make_post_by("x", 60.9, "@ann"),
        make_post_by("x", 61, "@ann"),
        make_post_by("x", 91, "@ann"),
    )
    job.run()
    delete_last_commit(out)
    job.run()
    posts.add(make_post_by("x", 1.5, "@ann too late"), make_post_by("z", 500))
    query = job.start(until_drained=True)
    query.awaitTermination()
    assert sorted_rows(job.read()) == [
        ("Ann", timestamp_at(1), 20_001, 20_000, 1),
        ("Ann", timestamp_at(60), 1, 20_001, 30),
        ("Ann", timestamp_at(61), 1, 1, 31),
    ]
    assert sorted(
        operator["numRowsTotal"] for operator in query.lastProgress["stateOperators"]
    ) == [0, 0, 1]


def test_mention_join_reads_only_recent_state_for_continuously_active_account(
    spark, source, out
):
    posts = source("posts")
    job = mentions.track_mentions_after_posts(
        posts.stream(), make_accounts_df(spark, {"ann": []}), out
    )
    posts.add(
        *(
            {"author_id": "ann", "text": "@ann", "received_at": timestamp_at(minute)}
            for minute in range(1_001)
        )
    )
    query = job.start(until_drained=True)
    query.awaitTermination()
    assert sorted_rows(job.read()) == [
        ("ann", timestamp_at(minute), 1, min(minute, 60), 1)
        for minute in range(1, 1_000)
    ]
    operators = [
        operator
        for progress in query.recentProgress
        for operator in progress["stateOperators"]
    ]
    assert (
        sum(operator["customMetrics"]["rocksdbGetCount"] for operator in operators)
        < 250_000
    )
