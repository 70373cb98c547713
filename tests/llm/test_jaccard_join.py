"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from postloom.llm import jaccard_join
from postloom.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from postloom.llm.set_tiles import compute_intersection_sizes
from tests.llm.support import (
    EDGE_CASE_ROWS,
    DocumentRows,
    make_documents_df,
    random_words,
    with_clashing_columns,
    tokenize_words,
)
from tests.support import rows_of, sorted_rows


def shingles(text: str | None, size: int) -> frozenset[tuple[str, ...]]:
    words = tokenize_words(text)
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def all_links(
    rows: DocumentRows, threshold: str, shingle_size: int
) -> dict[tuple[int, int], float]:
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by their indices in ``rows``."""
    pairs = combinations(enumerate(shingles(text, shingle_size) for _, text in rows), 2)
    similarities = {
        (i, j): Fraction(len(left & right), len(left | right))
        for (i, left), (j, right) in pairs
        if left and right
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= Fraction(threshold)
    }


def reference_components(
    rows: DocumentRows, threshold: str = "0.8", shingle_size: int = 5
) -> list[tuple]:
    components = [{index} for index in range(len(rows))]
    for left, right in all_links(rows, threshold, shingle_size):
        merged = components[left] | components[right]
        for index in merged:
            components[index] = merged
    component_ids = [
        min({rows[index][0] for index in component} - {None}, default=None)
        for component in components
    ]
    return sorted_rows(
        [
            (doc_id, len(shingles(text, shingle_size)), component_id)
            for (doc_id, text), component_id in zip(rows, component_ids)
        ]
    )


@pytest.fixture(scope="module")
def corpus() -> DocumentRows:
    """Build clusters of incrementally edited texts, a shared passage with growing suffixes, and pairs at the threshold."""
    rng, texts = random.Random(3), []
    for _ in range(8):
        variants = [random_words(rng, rng.randint(30, 120))]
        for _ in range(14):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = random_words(
                    rng, rng.randint(0, 2), 4
                )
            variants.append(words)
        texts += variants
    passage, at_threshold, below_threshold = (
        random_words(rng, count) for count in (60, 14, 13)
    )
    texts += [passage + random_words(rng, n_extra) for n_extra in range(3, 25)]
    texts += [
        at_threshold,
        at_threshold[:-2],
        below_threshold,
        below_threshold[:-2],
        ["Two", "WORDS"],
        ["two\twords"],
        ["words", "two"],
    ]
    rng.shuffle(texts)
    return [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    rows = corpus + EDGE_CASE_ROWS + [(None, corpus[0][1])]
    assert sorted_rows(
        find_near_duplicate_groups(
            with_clashing_columns(make_documents_df(spark, rows))
        )
    ) == reference_components(rows)


@pytest.mark.parametrize(("threshold", "size"), [("0.8", 5), ("0.55", 2)])
def test_finds_all_similar_pairs_of_distinct_sets(spark, corpus, threshold, size):
    members, links = find_similar_pairs(
        make_documents_df(spark, corpus), float(threshold), size
    )
    class_ids = {doc_id: class_id for doc_id, _, class_id in rows_of(members)}
    expected = all_links(corpus, threshold, size)
    assert all(
        (class_ids[left] == class_ids[right]) == (similarity == 1)
        for (left, right), similarity in expected.items()
    )
    cross_class_links = {
        (*sorted((class_ids[left], class_ids[right])), similarity)
        for (left, right), similarity in expected.items()
        if similarity < 1
    }
    assert sorted(rows_of(links)) == sorted(cross_class_links)


def test_sets_with_frequent_shingles_require_more_prefix_matches(spark, corpus):
    join = jaccard_join._SetSimilarityJoin(make_documents_df(spark, corpus), 0.8, 5)
    required_matches = {
        matches for (matches,) in rows_of(join.prefixes.select("matches"))
    }
    assert 1 in required_matches and max(required_matches) > 2


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = " ".join(random_words(random.Random(1), 50))
    docs = with_clashing_columns(
        make_documents_df(
            spark,
            [(7, text), (3, f"{text} more"), (None, text.upper()), *EDGE_CASE_ROWS],
        )
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert sorted_rows(deduplicated.select("doc_id", "text")) == sorted_rows(
        list({(3, f"{text} more"), *EDGE_CASE_ROWS})
    )


def test_large_near_duplicate_group_is_joined_via_salted_pivot(spark):
    rng = random.Random(2)
    base_words = random_words(rng, 60)
    rows = [
        (doc_id, " ".join([*base_words, f"own{doc_id}"])) for doc_id in range(1, 1_500)
    ]
    actual = find_near_duplicate_groups(
        make_documents_df(
            spark, [*rows, (0, " ".join(base_words + random_words(rng, 30)))]
        )
    )
    assert sorted_rows(actual.groupBy("component_id").count()) == [(0, 1), (1, 1_499)]


def test_finds_all_similar_templated_texts_with_bounded_replication(spark, monkeypatch):
    """Nearly all of the 180,000 pairs share a prefix shingle, but only a few are similar."""
    rng = random.Random(5)
    rows = []
    captured_visits = []
    original_visits = jaccard_join._SetSimilarityJoin.visits
    monkeypatch.setattr(
        jaccard_join._SetSimilarityJoin,
        "visits",
        lambda *args: captured_visits.append(original_visits(*args))
        or captured_visits[0],
    )
    template = random_words(rng, 200)
    for doc_id in range(600):
        replaced_positions = rng.sample(range(200), 4)
        words = [
            f"own{doc_id}" if pos in replaced_positions else word
            for pos, word in enumerate(template)
        ]
        rows.append((doc_id, " ".join(words)))
    shingle_sets = [set(map(hash, shingles(text, 5))) for _, text in rows]
    expected = [
        (i, j)
        for i, j in combinations(range(600), 2)
        if 9 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * 2 * 196
    ]
    assert (
        sorted_rows(
            find_similar_pairs(make_documents_df(spark, rows)).links.drop("similarity")
        )
        == expected
        != []
    )
    assert captured_visits[0].count() <= 6 * len(rows)


def test_intersection_sizes_match_reference_for_frequent_and_rare_values():
    rng = random.Random(6)
    sets = [
        {int(rng.paretovariate(0.4)) for _ in range(rng.randrange(60))}
        for _ in range(120)
    ]
    left_sets = sets[:70]
    right_sets = sets[70:]
    flat_arrays = []
    for side in (left_sets, right_sets):
        flat_arrays += [
            np.array([value for values in side for value in values]),
            np.array(list(map(len, side))),
        ]
    assert compute_intersection_sizes(*flat_arrays).tolist() == [
        [len(left & right) for right in right_sets] for left in left_sets
    ]
