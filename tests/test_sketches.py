"""Tests that sketch estimates match exact results within their stated error bounds."""

import pytest

from postlens.operators import sketches
from postlens.plans import hashtags, sentiment, spread, trends
from postlens.plans import sql_parts as sql
from postlens.primitives.windows import SlidingWindow
from postlens.streaming.trends import VocabularySizeJob
from tests.builders import FileStreamSource, make_split_post, collect_tuples
from tests.comparison import run_sql


def pair_with_exact_rows(approx_df, query, folder):
    """Return (estimated, exact) row pairs matched on the first column, omitting that column."""
    exact = {
        key: values
        for key, *values in map(dict.values, run_sql(query, folder).to_pylist())
    }
    rows = collect_tuples(approx_df)
    assert sorted(key for key, *_ in rows) == sorted(exact)
    return [(values, exact[key]) for key, *values in rows]


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantile(estimate, values, fraction, tolerance):
    assert any(abs(value - estimate) < 1e-12 for value in values)
    assert sum(value < estimate - 1e-12 for value in values) <= (
        fraction + tolerance
    ) * len(values)
    assert sum(value <= estimate + 1e-12 for value in values) >= (
        fraction - tolerance
    ) * len(values)


def test_window_vocabulary(spark, odd_tables):
    query = f"""
        WITH {sql.SPLIT_POSTS}, {sql.window_cte("spread", "post", 900, 15)}
        SELECT window_start, count(*), list_unique(flatten(list(words))),
            list_unique([h FOR h IN flatten(list(hashtags)) IF h <> ''])
        FROM spread GROUP BY ALL
    """
    approx_df = trends.approx_window_vocabulary(spark, odd_tables)
    for row, (post_count, word_count, tag_count) in pair_with_exact_rows(
        approx_df, query, odd_tables
    ):
        assert row == [post_count, approx_count(word_count), approx_count(tag_count)]


def test_vocabulary_sketches_merge_across_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "split_posts")
    for start in (0, 20_000):
        words = [f"word{i}" for i in range(start, start + 40_000)]
        job = VocabularySizeJob(spark, str(tmp_path / "job"), SlidingWindow(60, 60))
        job.run(source.deliver([make_split_post(str(start), 1, words, ["#same", ""])]))
    assert collect_tuples(job.result().drop("window_start")) == [
        (2, approx_count(60_000), 1)
    ]


def test_hashtag_reach(spark, medium_tables):
    query = f"""
        WITH {sql.POSTS}, {sql.TAGGED}
        SELECT hashtag, count(*), count(DISTINCT {sql.floored("received_at", 3600)}),
            count(DISTINCT user_id)
        FROM tagged GROUP BY ALL
    """
    approx_df = hashtags.approx_hashtag_reach(spark, medium_tables)
    for row, (post_count, hour_count, author_count) in pair_with_exact_rows(
        approx_df, query, medium_tables
    ):
        assert row == [post_count, hour_count, approx_count(author_count)]


def assert_heavy_pairs(approx_df, exact, min_support, error):
    total = sum(exact.values())
    estimates = {
        (word, hashtag): count for word, hashtag, count in collect_tuples(approx_df)
    }
    assert {
        pair for pair, count in exact.items() if count >= min_support * total
    } <= set(estimates)
    for pair, count in estimates.items():
        assert exact[pair] >= (min_support - 2 * error) * total
        assert abs(count - exact[pair]) <= error * total


def test_heavy_hitter_pairs(spark, odd_tables):
    query = f"""
        WITH {sql.SPLIT_POSTS}, {sql.FACTS}
        SELECT word, hashtag, count(*) AS facts FROM fact WHERE hashtag <> '' GROUP BY ALL
    """
    rows = run_sql(query, odd_tables).to_pylist()
    exact = {(row["word"], row["hashtag"]): row["facts"] for row in rows}
    assert_heavy_pairs(
        trends.approx_heavy_pairs(spark, odd_tables), exact, 0.0005, 0.0001
    )


def test_heavy_hitter_pairs_when_cardinality_exceeds_sketch_capacity(spark):
    word_expr = "IF(id % 2 = 0, id, -int(sqrt(pmod(xxhash64(id), 3600))))"
    posts_df = spark.range(0, 300_000, 1, 12).selectExpr(
        f"array(string({word_expr})) AS words", "array('#tag') AS hashtags"
    )
    counts_df = posts_df.selectExpr("words[0] AS word").groupBy("word").count()
    exact = {(word, "#tag"): count for word, count in collect_tuples(counts_df)}
    assert_heavy_pairs(
        sketches.find_heavy_hitter_pairs(posts_df, 0.01, 0.002), exact, 0.01, 0.002
    )


def test_polarity_quantiles(spark, odd_tables):
    query = f"""
        WITH {sql.POSTS}, {sql.TOKENS}, {sql.POLARITY}, {sql.TAGGED}
        SELECT hashtag, list(shown) FROM tagged JOIN mood USING (pid) GROUP BY ALL
    """
    approx_df = sentiment.approx_polarity_quantiles(spark, odd_tables)
    for (post_count, *quantiles), (values,) in pair_with_exact_rows(
        approx_df, query, odd_tables
    ):
        assert post_count == len(values)
        for estimate, fraction in zip(quantiles, (0.1, 0.5, 0.9), strict=True):
            assert_quantile(estimate, values, fraction, 0.01)


def test_arrival_lag(spark, odd_tables):
    query = f"""
        SELECT {sql.floored("received_at", 900)},
            list(epoch_us(received_at) // 1000 - {sql.CREATED_MS})
        FROM posts GROUP BY ALL
    """
    approx_df = spread.approx_arrival_lag(spark, odd_tables)
    for (non_null_count, null_count, *quantiles), (lags,) in pair_with_exact_rows(
        approx_df, query, odd_tables
    ):
        non_null_lags = [lag for lag in lags if lag is not None]
        assert (non_null_count, null_count) == (
            len(non_null_lags),
            len(lags) - len(non_null_lags),
        )
        for estimate, fraction in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert_quantile(estimate, non_null_lags, fraction, 0.001)
