from __future__ import annotations

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from postloom.operators import stores
from postloom.storage.scratch import materialize, scratch_path, scratch_scope
from postloom.storage.tables import KeyedTable, BatchTable
from tests.support import timestamp_at, make_df, make_lexicon_df, sorted_rows


def counts(spark, **values):
    return make_df(
        spark,
        "key string, n bigint",
        [{"key": key, "n": n} for key, n in values.items()],
    )


def test_scratch_data_uses_checkpoint_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists()
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3
    assert spark.conf.get("spark.checkpoint.dir", "") in scratch_path(spark, "any")


def test_batch_commit_is_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "key string, n bigint")
    assert table.read().count() == 0
    assert table.commit(0, counts(spark, a=1))
    assert not table.commit(0, counts(spark, a=2))

    table.commit(1, counts(spark, lost=1))
    next(tmp_path.glob("load=1/*/_SUCCESS")).unlink()
    with pytest.raises(PySparkException):
        table.commit(
            1,
            counts(spark, b=1).withColumn(
                "n", F.raise_error(F.lit("cut off")).cast("bigint")
            ),
        )
    assert sorted_rows(table.read()) == [("a", 1)]

    assert table.commit(1, counts(spark, b=1))
    assert sorted_rows(table.read()) == [("a", 1), ("b", 1)]
    assert sorted_rows(table.read_latest()) == [("b", 1)]


def test_keyed_table_supports_tiered_compaction_and_time_travel(spark, tmp_path):
    log = BatchTable(spark, str(tmp_path), "key string, n bigint")
    table = KeyedTable(
        log, ["key"], lambda df: df.groupBy("key").agg(F.sum("n").alias("n")), fan_in=2
    )
    for values in [
        {"a": 1, "b": 1},
        {"a": 10},
        {"c": 100},
        {"a": 1_000},
        {"d": 1},
        {"d": 2},
        {"b": 5},
    ]:
        table.upsert(counts(spark, **values))
    assert [batch.label for batch in log.loads()] == ["0", "0", "2", "0", "4", "4", "6"]
    assert [batch.number for batch in table.current_loads()] == [6, 5, 3]
    assert sorted_rows(log.read_load(5)) == [("d", 3)]
    assert sorted_rows(table.read(before=3)) == [("a", 11), ("b", 1), ("c", 100)]
    table.compact()
    assert (
        sorted_rows(log.read_latest())
        == sorted_rows(table.read())
        == [("a", 1_011), ("b", 6), ("c", 100), ("d", 3)]
    )
    for _ in range(2):
        table.upsert(counts(spark, a=1))
    assert dict(sorted_rows(table.read())) == {"a": 1_013, "b": 6, "c": 100, "d": 3}


def test_archive_upserts_are_order_independent_and_idempotent(spark, tmp_path):
    old_record = {
        "post_id": "1",
        "author_id": "a",
        "text": "old",
        "like_count": 9,
        "received_at": timestamp_at(0),
    }
    new_record = {
        "post_id": "1",
        "text": "new",
        "like_count": 2,
        "received_at": timestamp_at(1),
    }
    early_df = make_df(spark, "posts", [old_record])
    late_df = make_df(spark, "posts", [new_record, {"received_at": timestamp_at(2)}])
    for name, batches in {
        "forward": [early_df, late_df, late_df],
        "backward": [late_df, early_df],
    }.items():
        archive = stores.open_post_archive(spark, str(tmp_path / name))
        for batch_df in batches:
            archive.upsert(batch_df)
        assert sorted_rows(archive.read()) == [
            ("1", None, "new", None, 9, timestamp_at(1))
        ]


def test_late_arriving_posts_update_only_their_event_date_partition(spark, tmp_path):
    minutes_per_day = 24 * 60
    deliveries = [
        (0, 0),
        (minutes_per_day, minutes_per_day),
        (minutes_per_day, 2 * minutes_per_day),
        (2 * minutes_per_day, 2 * minutes_per_day),
    ]
    rows = [
        {
            "text": "#a",
            "created_at": timestamp_at(created),
            "received_at": timestamp_at(received),
        }
        for created, received in deliveries
    ]
    posts = make_df(spark, "posts", rows)
    table = stores.DailyTermCounts(spark, str(tmp_path))
    loaded = [
        table.load(posts, make_lexicon_df(spark), date(2024, 3, day))
        for day in (6, 4, 5, 6)
    ]
    assert loaded == [True, True, True, False]
    expected = [
        (date(2024, 3, day), "hashtag", "#a", n) for day, n in [(4, 1), (5, 2), (6, 1)]
    ]
    assert sorted_rows(table.read()) == expected
    assert [path.name for path in tmp_path.glob("load=2/*/day=*")] == ["day=2024-03-05"]
