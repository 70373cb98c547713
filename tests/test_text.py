from __future__ import annotations

import re
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postloom.functions import text, times
from postloom.operators import hashtags, links, negativity, terms
from tests.support import (
    timestamp_at,
    make_df,
    make_lexicon_df,
    make_posts_df,
    rows_of,
    sorted_rows,
)

TEXT_FRAGMENTS = [
    "#",
    "@",
    "http",
    "htt",
    "a",
    "B",
    " ",
    "\t",
    "\n",
    "\x0b",
    "\f",
    "\r",
    " ",
    "　",
    "\x85",
    "\U0001f600",
]


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=60,
        max_size=60,
    )
)
def test_extractors_match_ascii_whitespace_split(spark, texts):
    rows = rows_of(
        make_posts_df(spark, *texts).select(
            "text", text.extract_tokens(), text.extract_hashtags(), text.extract_urls()
        )
    )
    for raw_text, tokens, tags, urls in rows:
        expected = [token for token in re.split("[ \t\n\x0b\f\r]", raw_text) if token]
        assert tokens == expected
        assert (tags or []) == [token for token in expected if token.startswith("#")]
        assert (urls or []) == [token for token in expected if "http" in token]


def test_hashtags_preserve_case_and_punctuation_and_break_ties_by_code_point(spark):
    posts_df = make_posts_df(
        spark, "#spark #spark #Spark", "  #spark,\t# a#b", "#\U0001f600 #～", "", None
    )
    expected = [("#spark", 2), ("#", 1), ("#Spark", 1), ("#spark,", 1), ("#～", 1)]
    assert rows_of(hashtags.trending_hashtags(posts_df, k=5)) == expected


def test_extracts_terms_at_end_of_long_text(spark):
    posts_df = make_posts_df(
        spark, "word " * 200_000 + "x" * 200_000 + " #end http://end"
    )
    assert sorted_rows(terms.explode_terms(posts_df, None)) == [
        ("hashtag", "#end"),
        ("url", "http://end"),
    ]


def test_hashtag_normalization_merges_variants_but_preserves_accents(spark):
    posts_df = make_posts_df(spark, "#Café! #café #cafe #!", "#ΟΔΟΣ #οδος")
    assert rows_of(hashtags.rank_hashtags_by_authors(posts_df)) == [
        ("cafe", 1, 0, 1),
        ("café", 2, 0, 2),
        ("οδος", 2, 0, 2),
    ]


def test_url_variants_normalize_to_same_host(spark):
    url_variants = "(HTTPS://www.X.example.:8080/a) http://x.example/http://y.example httpd http://www. https://"
    posts_df = make_posts_df(spark, url_variants)
    assert rows_of(links.count_links_by_host(posts_df)) == [("x.example", 2, 2, 0)]


def test_phrase_matching_counts_overlaps_and_ignores_case_and_punctuation(spark):
    posts_df = make_posts_df(spark, "No, no... NO way", "No, no... NO way", "way")
    lexicon_df = make_lexicon_df(
        spark, "no no", "NO-NO", "no way", "way out", "?", None
    )
    counts_df = negativity.count_negative_phrases(posts_df, lexicon_df)
    assert sorted_rows(counts_df) == [("no no", 4, 2), ("no way", 2, 2)]


def test_hour_and_day_truncation_uses_utc_including_before_epoch(spark):
    timestamps_df = make_df(
        spark,
        "t timestamp",
        [{"t": timestamp_at(-0.5)}, {"t": timestamp_at(-0.5).replace(year=1969)}],
    )
    assert sorted_rows(
        timestamps_df.select(times.utc_hour("t"), times.utc_day("t"))
    ) == [
        (timestamp_at(-60).replace(year=1969), date(1969, 3, 3)),
        (timestamp_at(-60), date(2024, 3, 3)),
    ]


def test_parse_iso_timestamp_requires_time_zone(spark):
    cases = {
        "2024-03-04T00:01:00.000Z": timestamp_at(1),
        "2024-03-04T02:01:00+02:00": timestamp_at(1),
        "2024-03-03T23:01-0100": timestamp_at(1),
        "2024-03-04T00:01:00": None,
        "2024-02-30T00:00:00Z": None,
        "2024": None,
    }
    input_df = make_df(spark, "t string", [{"t": case} for case in cases])
    assert (
        dict(rows_of(input_df.select("t", times.parse_iso_timestamp(F.col("t")))))
        == cases
    )
