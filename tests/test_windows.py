"""Tests comparing pane-based sliding window aggregations with brute-force counts."""

import random
from collections import Counter, defaultdict
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import expr

from postlens.primitives.windows import SlidingWindow
from tests.builders import create_dataframe, collect_tuples

WINDOW_START_EXPR = "unix_seconds(window_start)"


@pytest.fixture(
    params=[SlidingWindow(900, 15), SlidingWindow(300, 45), SlidingWindow(60, 60)],
    ids=str,
)
def window(request):
    return request.param


@pytest.fixture(scope="module")
def events():
    """Generate events before and after the epoch, with a hot key, many ties and a long gap."""
    rng = random.Random(3)
    seconds = [rng.choice([-1200, 0, 14000]) + rng.randrange(1300) for _ in range(500)]
    return [
        (time, f"k{int(rng.paretovariate(0.6)) % 40}", rng.choice("xyz"))
        for time in seconds
    ]


@pytest.fixture
def panes(spark, events, window):
    rows = [
        (datetime.fromtimestamp(time, UTC), key, part) for time, key, part in events
    ]
    events_df = create_dataframe(
        spark, rows, "received_at timestamp, key string, part string"
    )
    return events_df.groupBy(window.pane(), "key", "part").count()


@pytest.fixture
def by_hand(events, window):
    """Return brute-force counts of each `part` value, grouped by (window start, key)."""
    counts = defaultdict(Counter)
    for time, key, part in events:
        for start in range(time - window.length + 1, time + 1):
            if start % window.slide == 0:
                counts[start, key][part] += 1
    return counts


def test_totals_and_merge_match_brute_force_counts(panes, by_hand, window):
    expected = sorted(
        (*group, part_counts.total()) for group, part_counts in by_hand.items()
    )
    totals_df = window.totals(panes, ["key"], ["count"])
    merged_df = window.merge(panes, ["key"], expr("sum(count) AS count"))
    assert (
        sorted(collect_tuples(totals_df, WINDOW_START_EXPR, "key", "count")) == expected
    )
    assert (
        sorted(collect_tuples(merged_df, WINDOW_START_EXPR, "key", "count")) == expected
    )


def test_pruning_preserves_top_k_keys(panes, by_hand, window):
    candidates_by_window = defaultdict(list)
    for (start, key), part_counts in by_hand.items():
        candidates_by_window[start].append((-part_counts.total(), key))
    expected = sorted(
        (start, rank, key, -negated_count)
        for start, candidates in candidates_by_window.items()
        for rank, (negated_count, key) in enumerate(sorted(candidates)[:3], 1)
    )
    top_k_df = window.most_frequent(panes, "key", "count", 3)
    assert (
        sorted(collect_tuples(top_k_df, WINDOW_START_EXPR, "rank", "key", "count"))
        == expected
    )

    detail_df = window.drill_down(panes, top_k_df.drop("count"), "key")
    totals_df = detail_df.groupBy("window_start", "rank", "key").agg(
        expr("sum(count) AS count")
    )
    assert (
        sorted(collect_tuples(totals_df, WINDOW_START_EXPR, "rank", "key", "count"))
        == expected
    )


def test_breakdowns_are_complete_and_sorted(panes, by_hand, window):
    rows = collect_tuples(
        window.breakdowns(panes, "key", ["part"], "count"),
        WINDOW_START_EXPR,
        "key",
        "breakdown",
    )
    assert len(rows) == len(by_hand)
    for start, key, breakdown in rows:
        assert [tuple(entry.values()) for entry in breakdown] == sorted(
            by_hand[start, key].items()
        )


@pytest.mark.parametrize("length, slide", [(10, 0), (10, 20)])
def test_sliding_window_rejects_invalid_slide(length, slide):
    with pytest.raises(ValueError):
        SlidingWindow(length, slide)
