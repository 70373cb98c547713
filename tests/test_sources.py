"""Tests for the raw source formats. All malformed lines here are synthetic."""

from __future__ import annotations

import csv

from postloom.plans import ingestion
from postloom.sources import account_csv, feed, user_dump, word_list
from tests.support import (
    timestamp_at,
    make_df,
    make_lines_df,
    make_post_line,
    rows_of,
    sorted_rows,
    write_tables,
)


def test_feed_lines_are_classified_strictly(spark):
    cases = {
        '{"data":{"id":"1"}}': "post",
        ' {"data":{}} ': "post",
        '{"data":null}': "notice",
        '{"data":"text"}': "notice",
        '{"errors":[]}': "notice",
        " \t": "blank",
        "": "blank",
        '{"data":{"id":"1"}': "malformed",
        '{"data":{"id":"1"}}}': "malformed",
        '{"data":{"id":"1"}}] x': "malformed",
        '{"data":{"id":"1"}},{"data":{}}': "malformed",
        '{"data":{"id":"1"}},"end"': "malformed",
        '{"data":{"id":"1"}},"end"] x': "malformed",
        '{"data":{"id":"1",}}': "malformed",
        '{"data":{"n":NaN}}': "malformed",
        '[{"data":{}}]': "malformed",
        "null": "malformed",
    }
    assert (
        dict(
            rows_of(
                feed.decode_lines(make_lines_df(spark, *cases)).select(
                    "line", "line_class"
                )
            )
        )
        == cases
    )


def test_invalid_field_nulls_only_its_own_column(spark):
    lines = make_lines_df(
        spark,
        make_post_line(
            "1",
            "a　\U0001f600",
            2**63 - 1,
            author_id="9",
            created_at="2024-03-04T01:00:00+01:00",
            new=[1],
        ),
        make_post_line("2", "", "7", created_at="unknown"),
        make_post_line(None, None, 7.0),
        '{"data":{"public_metrics":[],"text":"kept"}}',
    )
    assert sorted_rows(feed.decode_posts(lines)) == [
        (0, "1", "9", "a　\U0001f600", timestamp_at(0), 2**63 - 1),
        (1, "2", None, "", None, None),
        (2, None, None, None, None, None),
        (3, None, None, "kept", None, None),
    ]


def test_inferred_schema_adds_fields_and_tolerates_schema_drift(spark, tmp_path):
    (tmp_path / "sample").write_text(
        '{"data":{"id":"1","lang":"en","geo":{"a b":1}}}\nbroken'
    )
    (tmp_path / "later").write_text(
        '{"data":{"text":"hi","lang":"fr","geo":"nowhere"}}'
    )
    schema = feed.infer_post_schema(spark, str(tmp_path / "sample"))
    posts = feed.read_posts(spark, str(tmp_path / "later"), schema)
    assert rows_of(posts.select("text", "lang", "geo")) == [("hi", "fr", None)]


def test_empty_sample_falls_back_to_declared_schema(spark, tmp_path):
    (tmp_path / "sample").write_text("\n")
    assert feed.infer_post_schema(spark, str(tmp_path / "sample")) == feed.POST_SCHEMA


def test_dump_fields_are_not_shifted_by_lists(spark):
    lines = make_lines_df(
        spark,
        '1, ann , [ "#a", "#b" ] , 10,3,en,77,901, [ "10", "+11", "", "10"',
        "2,,[],n/a,2147483648,,1e3,902,[]",
        "3,$1\\ ,#a,-1,+2,en,7,903",
        " id ,screenName,tags,followersCount,friendsCount,lang,lastSeen,postId,friends",
        '4,open,[ "#a",1,1,en,7,904,10,11',
        ",nobody,[],1,1,en,7,905,[]",
        "5,short,[],1,1,en,7",
    )
    assert sorted(rows_of(user_dump.parse_records(lines))) == [
        (0, "1", "ann", ["#a", "#b"], 10, 3, "en", 77, "901", ["10", "11", "10"]),
        (1, "2", None, [], None, None, None, None, "902", []),
        (2, "3", "$1\\ ", ["#a"], -1, 2, "en", 7, "903", None),
    ]


def test_rejected_lines_keep_their_ids(spark, tmp_path):
    feed_lines = [
        {"line_id": line_id, "line": line}
        for line_id, line in enumerate([make_post_line("1"), " ", "{", "{}"])
    ]
    user_lines = [
        {"line_id": line_id, "line": line}
        for line_id, line in enumerate(["1,a,[],1,1,en,1,1", "junk"])
    ]
    data_dir = write_tables(
        tmp_path, {"feed_lines": feed_lines, "user_lines": user_lines}
    )
    expected_rejects = {
        ingestion.posts_json_scan: [(2, "{"), (3, "{}")],
        ingestion.users_csv_scan: [(1, "junk")],
    }
    for scan, expected in expected_rejects.items():
        output_dir = str(tmp_path / scan.__name__)
        assert scan(spark, data_dir, output_dir).count() == 1
        assert (
            sorted_rows(
                spark.read.parquet(f"{output_dir}/outcome=rejected").select(
                    "line_id", "line"
                )
            )
            == expected
        )


def test_usable_words_round_trip(spark, tmp_path):
    raw_lines = [
        "1,bad",
        "2,bad",
        'x,"a,b"',
        '4,"say""so"',
        "5,back\\slash,extra",
        "6, padded",
        "7",
        "#8,#tag",
    ]
    lines = make_lines_df(spark, *raw_lines)
    entries = word_list.classify_entries(word_list.parse_word_lines(lines))
    assert [status for *_, status in sorted_rows(entries)] == [
        *[
            "usable",
            "repeat",
            "usable",
            "usable",
            "usable",
            "unmatchable",
            "empty",
            "usable",
        ]
    ]
    word_list.write_word_list(
        entries.filter("status = 'usable'"), str(tmp_path / "list")
    )
    assert sorted_rows(word_list.read_word_list(spark, str(tmp_path / "list"))) == [
        *[(None, "#tag"), (None, "a,b"), (1, "bad"), (4, 'say"so'), (5, "back\\slash")]
    ]


def test_account_csv_is_standard_and_lossless(spark, tmp_path):
    names = [
        "user_id",
        "#x",
        ' a,"b" ',
        "\\",
        'end\\"',
        '"',
        '""',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        " ",
        "null",
    ]
    names += ["ж\U0001f600", "x" * 50_000]
    rows = [
        {
            "user_id": name,
            "screen_name": name,
            "tags": [None],
            "friends": [name, None, ""],
        }
        for name in names
    ]
    account_csv.write_account_csv(
        make_df(spark, "accounts", rows), str(tmp_path / "csv"), rows_per_file=1
    )
    columns = ["user_id", "screen_name", "tags", "lang", "friends"]
    result_df = account_csv.read_account_csv(spark, str(tmp_path / "csv")).select(
        *columns
    )
    assert sorted_rows(result_df) == sorted(
        (name, name, "[]", None, f'[ "{name}", "" ]') for name in names
    )

    records_per_file = []
    for path in (tmp_path / "csv").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records_per_file.append(list(csv.DictReader(file)))
    assert sorted(
        record["screen_name"] for records in records_per_file for record in records
    ) == sorted(names)
