"""Hand-computed boundary cases for each report."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from postloom.operators import erasure
from postloom.plans import negativity, network, trends
from tests.support import (
    timestamp_at,
    make_post_line,
    rows_of,
    sorted_rows,
    write_tables,
)

HOUR, DAY = 60, 1_440


def test_burst_requires_five_uses_and_over_a_quarter_of_previous_day_count(
    spark, tmp_path
):
    uses = [
        (0, "#over " * 19 + "#level " * 20),
        (-1, "#over " * 50),
        (DAY + 59, "#over #level " * 5 + "#few " * 4),
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "posts": [
                {"created_at": timestamp_at(minute), "text": text}
                for minute, text in uses
            ]
        },
    )
    actual = [
        row
        for row in sorted_rows(trends.hashtag_bursts(spark, input_dir))
        if row[0] == timestamp_at(DAY)
    ]
    assert actual == [(timestamp_at(DAY), "#over", 5, 19)]


def test_daily_movers_compare_with_previous_calendar_day_beyond_top_twenty(
    spark, tmp_path
):
    text_by_minute = {
        DAY - 1: " ".join(f"#{i:02}" for i in range(21)),
        DAY: "#new #20",
        3 * DAY: "#20",
    }
    posts = [
        {"created_at": timestamp_at(minute), "text": text}
        for minute, text in text_by_minute.items()
    ]
    actual = sorted_rows(
        trends.hashtag_daily_movers(spark, write_tables(tmp_path, {"posts": posts}))
    )
    assert actual[19:] == [
        (date(2024, 3, 4), "#19", 1, 20, 0, None),
        (date(2024, 3, 5), "#20", 1, 1, 1, 21),
        (date(2024, 3, 5), "#new", 1, 2, 0, None),
        (date(2024, 3, 7), "#20", 1, 1, 0, None),
    ]


def test_url_spread_requires_five_distinct_authors(spark, tmp_path):
    shares = [("9", 0), ("10", 0), ("10", 1), ("c", 2), ("d", 3), ("d", 9)]
    posts = [
        {
            "author_id": author,
            "created_at": timestamp_at(minute),
            "text": "http://a http://b",
        }
        for author, minute in shares
    ]
    posts += [
        {"author_id": "e", "created_at": timestamp_at(7), "text": "http://a"},
        {"author_id": "f", "text": "http://b"},
    ]
    actual = sorted_rows(
        trends.url_spread(spark, write_tables(tmp_path, {"posts": posts}))
    )
    assert actual == [("http://a", 5, "10", timestamp_at(0), timestamp_at(7))]


def test_like_count_recovery_is_not_counted_as_gain(spark, tmp_path):
    counts = [
        ("a", 59, 10),
        ("a", HOUR, 4),
        ("a", 2 * HOUR, 10),
        ("a", 3 * HOUR, 11),
        ("b", 3 * HOUR, 1),
        ("c", 0, 0),
    ]
    readings = [
        {"post_id": post_id, "read_at": timestamp_at(minute), "like_count": n}
        for post_id, minute, n in counts
    ]
    actual = sorted_rows(
        trends.fastest_rising_posts(
            spark, write_tables(tmp_path, {"like_readings": readings})
        )
    )
    assert actual == [
        (timestamp_at(0), "a", 10, 10, 1),
        (timestamp_at(3 * HOUR), "a", 11, 1, 1),
        (timestamp_at(3 * HOUR), "b", 1, 1, 2),
    ]


def test_lexicon_accuracy_skips_tied_votes_and_uses_max_hits_per_post(spark, tmp_path):
    texts = [("1", "bad"), ("1", "bad bad"), ("2", "bad"), ("3", None), ("4", "bad")]
    votes = [
        ("1", True),
        ("1", None),
        ("2", False),
        ("3", True),
        ("4", True),
        ("4", False),
        ("5", True),
    ]
    tables = {
        "posts": [{"post_id": post_id, "text": text} for post_id, text in texts],
        "post_labels": [
            {"post_id": post_id, "is_negative": vote} for post_id, vote in votes
        ],
        "lexicon": [{"word": "bad"}],
    }
    actual = (
        negativity.lexicon_accuracy(spark, write_tables(tmp_path, tables))
        .orderBy("min_hits")
        .collect()
    )
    assert actual == [
        (1, 1, 1, 1, 0, 0.5, 0.5),
        (2, 1, 0, 1, 1, 1.0, 0.5),
        (3, 0, 0, 2, 1, None, 0.0),
    ]


def test_lexicon_change_reclassifies_only_posts_unmatched_by_other_lexicon(
    spark, tmp_path
):
    texts = [
        ("1", "old"),
        ("2", "old"),
        ("2", "kept"),
        ("3", "old new"),
        ("4", "new new"),
    ]
    tables = {
        "posts": [{"post_id": post_id, "text": text} for post_id, text in texts],
        "lexicon": [{"word": "old"}, {"word": "kept"}],
        "lexicon_lines": [
            {"line_id": n, "line": f"{n},{word}"}
            for n, word in enumerate(("kept", "new", "old new"))
        ],
    }
    actual = sorted_rows(
        negativity.lexicon_change_impact(spark, write_tables(tmp_path, tables))
    )
    assert actual == [
        ("new", "added", 2, 1),
        ("old", "removed", 3, 1),
        ("old new", "added", 0, 0),
    ]


def test_backtest_top_five_includes_fifth_candidate_and_excludes_sixth(spark, tmp_path):
    friends = {"me": ["star", "a"]} | dict.fromkeys("abcdefg", ["star"])
    tables = {
        "accounts": [
            {"user_id": user, "screen_name": user, "friends": ids}
            for user, ids in friends.items()
        ],
        "user_lines": [
            {"line_id": 1, "line": "me,me,[],1,1,en,5,9,[star, me, f, g, stranger]"}
        ],
    }
    actual = sorted_rows(
        network.recommendation_backtest(spark, write_tables(tmp_path, tables))
    )
    assert actual == [(1, 1, 3, 0, 0), (5, 1, 3, 1, 1), (20, 1, 3, 2, 1)]


def test_repost_matches_full_text_after_prefix_to_earliest_post(spark, tmp_path):
    texts = [
        ("0", None, "hi\nall"),
        ("9", 5, "hi\nall"),
        ("10", 5, "hi\nall"),
        ("1", 6, "RT @a: hi\nall"),
    ]
    texts += [
        texts[-1],
        ("2", 8, "RT @a: hi\nall"),
        ("3", 9, "RT @b: RT @a: hi\nall"),
        ("4", None, "RT @c: "),
    ]
    texts += [("5", 1, "RT @a:hi"), ("6", 1, "RT @é: hi"), (None, 1, "RT @a: hi\nall")]
    posts = [
        {
            "post_id": post_id,
            "created_at": minute and timestamp_at(minute),
            "text": text,
        }
        for post_id, minute, text in texts
    ]
    assert rows_of(
        trends.repost_spread(spark, write_tables(tmp_path, {"posts": posts}))
    ) == [
        ("a", "hi\nall", "10", 2, 0, timestamp_at(6), timestamp_at(8)),
        ("b", "RT @a: hi\nall", "1", 1, 0, timestamp_at(9), timestamp_at(9)),
        ("c", "", None, 1, 0, None, None),
    ]


def test_erasure_is_resumable_and_idempotent(spark, tmp_path):
    tables = {
        "accounts": [
            {"user_id": "1", "screen_name": "gone"},
            {
                "user_id": "2",
                "screen_name": "stays",
                "friends": ["3", "1", None, "1", "3"],
            },
        ],
        "posts": [
            {"post_id": "a", "author_id": "1"},
            {"author_id": "1"},
            {"post_id": "b"},
            {"post_id": "c"},
            {},
        ],
        "feed_lines": [
            {"line_id": 1, "line": make_post_line("b", author_id="1")},
            {"line_id": 2, "line": make_post_line("a", author_id="2")},
            {"line_id": 3, "line": make_post_line("c", author_id="1")[:-1]},
        ],
        "like_readings": [{"post_id": "b"}, {"post_id": "c"}],
        "user_lines": [
            {"line_id": 1, "line": "1,gone,[],1,1,en,5,9,[2]"},
            {"line_id": 2, "line": "1,cut"},
        ],
    }
    input_dir = write_tables(tmp_path, tables)
    output_dir = str(tmp_path / "out")
    expected = dict(
        zip(
            erasure.TABLES,
            [(1, 1, 1), (3, 2, 0), (2, 1, 0), (1, 1, 0), (0, 0, 0), (1, 1, 0)],
        )
    )
    network.account_erasure(spark, input_dir, "gone", output_dir)
    next(Path(output_dir).glob("posts/*/*/_SUCCESS")).unlink()
    assert {
        name: tuple(counts)
        for name, *counts in network.account_erasure(
            spark, input_dir, "gone", output_dir
        ).collect()
    } == expected

    output_tables = {
        path.parts[-4]: spark.read.parquet(str(path.parent))
        for path in Path(output_dir).glob("*/*/*/_SUCCESS")
    }
    assert rows_of(output_tables["accounts"].select("friends")) == [(["3", None, "3"],)]
    rerun_df = erasure.erase_accounts(
        output_tables, spark.sql("SELECT '1'"), str(tmp_path / "again")
    )
    assert rerun_df.filter("n_removed + n_edited > 0").isEmpty()
    with pytest.raises(RuntimeError):
        network.account_erasure(spark, input_dir, "stays", output_dir)
