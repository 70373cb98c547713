from __future__ import annotations

import pytest

from postloom.cli import main
from tests.support import get_data_folder, make_post_line


@pytest.fixture
def run(spark, capsys):
    def run_cli(*argv) -> list[str]:
        main([str(arg) for arg in argv], spark)
        return capsys.readouterr().out.strip().splitlines()

    return run_cli


@pytest.fixture
def feed(tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    lines = [
        make_post_line("1", "#a bad http://b http://a", 3),
        make_post_line("2", "http://b", 8),
    ]
    (feed_dir / "capture").write_text("\n".join(lines))
    return feed_dir


def test_urls_are_printed_in_full_or_saved(spark, run, feed, tmp_path):
    assert run("urls", feed) == ["url\tn", "http://b\t2", "http://a\t1"]
    assert run("urls", feed, "--save", tmp_path / "saved") == []
    assert spark.read.parquet(str(tmp_path / "saved")).count() == 2


def test_recommend_and_follow_distances_require_screen_name(run, tmp_path):
    dump_path = tmp_path / "users.csv"
    dump_path.write_text("1,ann,[],1,1,en,1,1,[7, 8]\n2,bob,[],1,1,en,1,1,[8]\n")
    assert run("recommend", dump_path, "ann") == ["user_id\tshared_friends", "2\t1"]
    for argv in [("recommend", dump_path), ("report", "follow_distances", tmp_path)]:
        with pytest.raises(SystemExit):
            run(*argv)


def test_streaming_commands_read_landed_files(run, feed, tmp_path):
    lexicon_path = tmp_path / "words.csv"
    landing_dir = tmp_path / "landed"
    lexicon_path.write_text("1,bad\n")
    run("land", "--option", f"path={feed}", "--out", landing_dir, "--drain")
    assert run(
        "negativity", landing_dir, lexicon_path, "--out", tmp_path / "words", "--drain"
    ) == ["word\tn", "bad\t1"]
    assert run("top-liked", landing_dir, "--out", tmp_path / "liked", "--drain") == [
        "post_id\tlike_count",
        "2\t8",
        "1\t3",
    ]


def test_replay_backfill_requires_new_output_directory(spark, run, tmp_path):
    backfill_args = (
        "report",
        "negative_posts_stream",
        get_data_folder("sf0.001"),
        "--out",
        tmp_path / "flagged",
    )
    _header, *flagged_rows = run(*backfill_args)
    assert (
        spark.read.parquet(str(tmp_path / "flagged")).count() == len(flagged_rows) > 0
    )
    with pytest.raises(FileExistsError):
        run(*backfill_args)


def test_reports_are_listed_and_run_by_name(run):
    assert any(line.startswith("trending_hashtags ") for line in run("list"))
    assert len(run("report", "trending_hashtags", get_data_folder("sf0.001"))) == 21
