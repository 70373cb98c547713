"""Tests that symmetric term associations are counted once, with the same statistics as mirrored pairs."""

from __future__ import annotations

import random

from postloom.functions import text
from postloom.models import features, topics
from tests.support import make_posts_df, rows_of, sorted_rows


def test_extracts_one_row_per_term_pair_occurrence(spark):
    pairs_df = topics._extract_term_pairs(make_posts_df(spark, "#tag one two"))
    assert sorted_rows(pairs_df) == [("#tag", "one"), ("#tag", "two"), ("one", "two")]


def test_symmetric_associations_match_associations_of_mirrored_pairs(spark):
    rng = random.Random(8)
    pairs_df = spark.createDataFrame(
        [tuple(rng.sample("abcdefghijklmnopé", 2)) for _ in range(400)], ["one", "two"]
    )
    columns = ["one", "two", "n", "n_one", "n_two", "expected", "surprise"]
    expected_df = features.find_associations(
        pairs_df.union(pairs_df.select("two", "one"))
    ).filter("one < two")
    actual = sorted_rows(features.find_symmetric_associations(pairs_df).select(columns))
    assert actual and actual == sorted_rows(expected_df.select(columns))


def test_plain_word_fast_paths_match_reference_regexes(spark):
    tokens = ["Word", "word!?", "a.b", "z{", "a`", "É…", "é", "7", "...", "", None]
    tokens += ["#a", "a#", "@a", "a@", "xhttpx"]
    df = spark.createDataFrame([(token,) for token in tokens], "token string")
    regex_exprs = (
        r"lower(regexp_replace(token, r'[\p{P}\p{S}]+\z', ''))",
        "token NOT RLIKE '^[#@]|http'",
    )
    assert rows_of(
        df.select(text.folded("token"), text.is_plain_token("token"))
    ) == rows_of(df.selectExpr(*regex_exprs))
