"""Tests that the Jaccard join finds the same links as a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm.divide_skip import InvertedIndex, merge_skip
from postlens.llm.jaccard_join import JaccardJoin
from postlens.llm.ragged import RaggedArray
from postlens.llm.reports import near_copies
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_row_counts,
    create_documents_df,
    split_words,
)

SMALL_SETS = st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25)


@settings(deadline=None, database=None)
@given(SMALL_SETS, st.integers(1, 8))
def test_merge_skip_counts_match_full_merge(sets, min_count):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(
        (value, count) for value, count in counts.items() if count >= min_count
    )
    assert list(merge_skip([[], *map(sorted, sets)], min_count)) == expected


@settings(deadline=None, database=None)
@given(SMALL_SETS, st.sampled_from([Fraction(1, 3), Fraction(3, 4), Fraction(1)]))
def test_divide_skip_finds_every_similar_set_with_its_overlap(sets, threshold):
    sets.sort(key=len)
    index = InvertedIndex(
        RaggedArray.of_lists(sets, np.int64), np.array(list(map(len, sets)))
    )
    for query_id, query in enumerate(sets):
        matches = index.similar(
            np.array(list(query)), len(query), threshold, below=query_id
        )
        assert dict(zip(*matches)) == {
            candidate_id: len(query & candidate)
            for candidate_id, candidate in enumerate(sets[:query_id])
            if Fraction(len(query & candidate), len(query | candidate)) >= threshold
        }


def make_near_duplicate_rows() -> list[tuple]:
    """Generate a large near-duplicate cluster, a chain, a shared passage and edge cases."""
    rng = random.Random(7)

    def make_words(count):
        return [f"w{rng.randrange(10**9)}" for _ in range(count)]

    original = make_words(90)
    passage = make_words(60)
    chain = make_words(200)
    boundary = make_words(44)
    texts = [original, original, boundary, boundary[:34], boundary[11:]]
    for _ in range(150):
        variant = original[: rng.randint(80, 90)]
        for _ in range(rng.randint(0, 4)):
            variant[rng.randrange(len(variant))] = rng.choice(["this", "THIS", "that"])
        texts.append(variant)
    texts += [chain[start : start + 100] for start in range(0, 100, 10)]
    texts += [make_words(rng.randint(0, 40)) + passage for _ in range(60)]
    rng.shuffle(texts)
    long_text = EDGE_CASE_ROWS[-1][1]
    return [
        *enumerate(map(" ".join, texts)),
        *EDGE_CASE_ROWS,
        (8000, long_text[:-9_000] + " the end"),
    ]


def brute_force_jaccard_join(rows, threshold, width):
    """Return each row's shingle set and the indices of its similar rows."""
    shingles = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in (split_words(text) for _, text in rows)
    ]
    neighbours = [set() for _ in rows]
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            neighbours[a].add(b)
            neighbours[b].add(a)
    return shingles, neighbours


def expected_components(rows) -> Counter:
    shingles, neighbours = brute_force_jaccard_join(rows, 0.75, 5)
    expected = Counter()
    for i, (doc_id, _) in enumerate(rows):
        visited = {i}
        while (
            frontier := set().union(*(neighbours[node] for node in visited)) - visited
        ):
            visited |= frontier
        root = min(
            visited, key=lambda node: (rows[node][0] is None, rows[node][0] or 0, node)
        )
        expected[doc_id, len(shingles[i]), rows[root][0], root == i] += 1
    return expected


def compute_components(spark, rows, **options) -> Counter:
    components_df = JaccardJoin(create_documents_df(spark, rows), **options).classes()
    return collect_row_counts(
        components_df, "doc_id", "n_shingles", "component_id", "kept"
    )


@pytest.mark.parametrize("segment_shingles", [32_000, 400])
def test_components_match_brute_force_for_any_segment_size(spark, segment_shingles):
    rows = make_near_duplicate_rows()
    assert compute_components(
        spark, rows, segment_shingles=segment_shingles
    ) == expected_components(rows)


def test_components_match_brute_force_without_broadcast(spark, as_if_huge):
    assert compute_components(spark, EDGE_CASE_ROWS) == expected_components(
        EDGE_CASE_ROWS
    )


def test_link_counts_with_custom_threshold_and_shingle_width(spark):
    rows = make_near_duplicate_rows()
    join = JaccardJoin(
        create_documents_df(spark, rows), 0.625, 3, segment_shingles=1_000
    )
    neighbours = brute_force_jaccard_join(rows, 0.625, 3)[1]
    expected = Counter(
        (doc_id, len(links)) for (doc_id, _), links in zip(rows, neighbours)
    )
    assert collect_row_counts(join.link_counts(), "doc_id", "n_links") == expected
    assert collect_row_counts(join.counted_classes(), "doc_id", "n_links") == expected


def test_report_includes_component_and_link_count_per_document(spark, tmp_path):
    rows = make_near_duplicate_rows()
    create_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = near_copies(spark, str(tmp_path)).collect()
    shingles, neighbours = brute_force_jaccard_join(rows, 0.75, 5)
    assert Counter(
        (row.doc_id, row.n_shingles, row.n_links) for row in actual
    ) == Counter(
        (doc_id, len(doc_shingles), len(links))
        for (doc_id, _), doc_shingles, links in zip(rows, shingles, neighbours)
    )
    components = expected_components(rows).elements()
    assert Counter(row[:3] for row in actual) == Counter(row[:3] for row in components)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " "), (2, " ")]])
def test_handles_empty_input_and_blank_documents(spark, rows):
    assert compute_components(spark, rows) == Counter(
        (doc_id, 0, doc_id, True) for doc_id, _ in rows
    )
