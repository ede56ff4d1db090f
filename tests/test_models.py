"""Tests that models beat their baselines on held-out posts and recover topics in synthetic data."""

import json
import random
from collections import Counter, defaultdict

import pytest

from postlens.models import classifier, contexts, suggestions, themes
from postlens.operators.topics import parse_topics
from postlens.plans import learning
from postlens.plans import sql_parts as sql
from postlens.session import ROWS_PER_TASK, overridden
from postlens.streaming.sentiment import LabellingJob
from tests.builders import FileStreamSource, create_dataframe, make_post, collect_tuples
from tests.comparison import assert_same_rows, run_sql

LABELLED_SCHEMA = "id bigint, body string, sentiment string"
TOPICS = ("sea", "farm", "space")


def generate_topic_posts(spark):
    """Generate synthetic posts of shared filler words, adding one topic's words to every other post."""
    rng = random.Random(11)
    rows = []
    for id in range(1500):
        topic = TOPICS[id % 3] if id % 2 else None
        words = [f"filler{number}" for number in rng.sample(range(30), 4)]
        if topic:
            words += [f"{topic}{number}" for number in rng.sample(range(8), 3)]
        rng.shuffle(words)
        rows.append((id, words, [f"#{topic}"] if topic else []))
    return create_dataframe(
        spark, rows, "id bigint, words array<string>, hashtags array<string>"
    )


def test_classifier_beats_majority_class_baseline(spark, medium_tables):
    posts = run_sql(
        f"WITH {sql.deduplicated_posts_cte()} FROM post", medium_tables
    ).to_pylist()
    training_posts = [row for row in posts if row["sentiment"] and row["id"] % 5]
    remaining_posts = {
        row["id"]: row for row in posts if not (row["sentiment"] and row["id"] % 5)
    }
    majority_class = Counter(row["sentiment"] for row in training_posts).most_common(1)[
        0
    ][0]

    predictions = collect_tuples(learning.sentiment_classifier(spark, medium_tables))
    assert sorted(id for id, *_ in predictions) == sorted(remaining_posts)
    prediction_by_body, accuracy_deltas = {}, []
    for id, held_out, predicted, confidence in predictions:
        label = remaining_posts[id]["sentiment"]
        assert held_out == bool(label) and 1 / 3 <= confidence <= 1
        assert (
            prediction_by_body.setdefault(remaining_posts[id]["body"], predicted)
            == predicted
        )
        if held_out:
            accuracy_deltas.append((predicted == label) - (majority_class == label))
    assert sum(accuracy_deltas) / len(accuracy_deltas) >= 0.2


def test_saved_model_excludes_held_out_labels_and_scores_stream(spark, tmp_path):
    examples = [(body, "positive") for body in ("Good", "not bad")]
    examples += [(body, "negative") for body in ("bad", "not good")]
    rows = [
        (5 * i + id, *example)
        for i in range(9)
        for id, example in enumerate(examples, 1)
    ]
    rows += [(5 * i, "not bad", "sarcastic") for i in range(50)]
    labelled_df = classifier.label_remaining_posts(
        create_dataframe(spark, rows, LABELLED_SCHEMA), str(tmp_path)
    )
    assert set(collect_tuples(labelled_df, "held_out", "predicted")) == {
        (True, "positive")
    }
    assert json.loads((tmp_path / "accuracy.json").read_text()) == {
        "posts": 50,
        "accuracy": 0,
    }

    saved_model = classifier.SentimentClassifier.load(str(tmp_path / "model"))
    unseen_posts = [make_post(1, 0, "NOT BAD"), make_post(2, 0, "not good")]
    stream = FileStreamSource(spark, tmp_path, "posts").deliver(unseen_posts)
    predictions_df = (
        LabellingJob(spark, str(tmp_path / "job"), saved_model).run(stream).result()
    )
    assert sorted(collect_tuples(predictions_df, "id", "predicted")) == [
        (1, "positive"),
        (2, "negative"),
    ]


def test_classifier_requires_labelled_posts(spark):
    with pytest.raises(ValueError, match="rated posts"):
        classifier.SentimentClassifier.fit(create_dataframe(spark, [], LABELLED_SCHEMA))


def test_hashtag_suggestions_beat_popularity_baseline(spark, medium_tables):
    query = f"""
        WITH {sql.deduplicated_posts_cte("retweeted_status IS NULL")}
        SELECT id, [h FOR h IN {sql.FOUND_HASHTAGS_OR_NONE} IF h <> 'NONE'] AS tags FROM post
    """
    tags_by_id = {
        row["id"]: set(row["tags"]) for row in run_sql(query, medium_tables).to_pylist()
    }
    training_ids = {id for id in tags_by_id if tags_by_id[id] and id % 5}
    training_tag_counts = Counter(tag for id in training_ids for tag in tags_by_id[id])
    top_tags = {tag for tag, _ in training_tag_counts.most_common(3)}

    suggestions_by_id = defaultdict(dict)
    for id, rank, held_out, tag in collect_tuples(
        learning.hashtag_suggestions(spark, medium_tables)
    ):
        assert held_out == bool(tags_by_id[id]) and tag in training_tag_counts
        suggestions_by_id[id][tag] = rank
    assert set(suggestions_by_id) == set(tags_by_id) - training_ids
    assert all(
        sorted(ranks.values()) == [1, 2, 3] for ranks in suggestions_by_id.values()
    )
    hit_deltas = [
        bool(tags_by_id[id] & set(ranks)) - bool(tags_by_id[id] & top_tags)
        for id, ranks in suggestions_by_id.items()
        if tags_by_id[id]
    ]
    assert sum(hit_deltas) / len(hit_deltas) >= 0.08


def test_suggestions_ignore_existing_hashtags_in_post(spark, tmp_path):
    rows = [(id, "waves #sea") for id in (1, 2, 3)] + [
        (id, "cows #farm") for id in (4, 6, 7)
    ]
    posts_df = create_dataframe(
        spark, [*rows, (5, "waves #farm #cows"), (8, "")], "id bigint, body string"
    )
    assert sorted(
        collect_tuples(suggestions.suggest_for_remaining_posts(posts_df, str(tmp_path)))
    ) == [
        (5, 1, True, "#sea"),
        (5, 2, True, "#farm"),
        (8, 1, False, "#farm"),
        (8, 2, False, "#sea"),
    ]


def test_themes_recover_synthetic_topics(spark):
    rows = collect_tuples(themes.discover_themes(generate_topic_posts(spark), themes=3))
    assert sorted(id for id, *_ in rows) == list(range(1500))
    for id, theme, words, hashtags in rows:
        if id % 2:
            assert hashtags == [f"#{TOPICS[id % 3]}"]
            assert len(words) == 5 and all(
                word.startswith(TOPICS[id % 3]) for word in words
            )
        else:
            assert (theme, hashtags) == (themes.UNASSIGNED_THEME, [])


def test_every_post_gets_one_theme(spark, odd_tables):
    ids = run_sql("SELECT DISTINCT id FROM posts WHERE text <> ''", odd_tables)[
        "id"
    ].to_pylist()
    rows = collect_tuples(learning.topic_clusters(spark, odd_tables))
    assert sorted(id for id, *_ in rows) == sorted(ids)


def test_partition_count_scales_with_word_pair_count(spark):
    words_expr = "transform(sequence(0, 6), n -> concat(IF(n < 6, id % 40, id), ':', n)) AS words"
    small_df, large_df = (
        spark.range(size).selectExpr(words_expr) for size in (400, 800)
    )
    original_conf = spark.conf.getAll
    with overridden(spark, {ROWS_PER_TASK.key: 2000}):
        small_result_df = contexts.compute_associations(small_df)
        large_result_df = contexts.compute_associations(large_df)
    assert (
        small_result_df.rdd.getNumPartitions(),
        large_result_df.rdd.getNumPartitions(),
    ) == (4, 8)
    assert spark.conf.getAll == original_conf
    assert_same_rows(large_result_df, contexts.compute_associations(large_df))


def test_related_terms_match_topic_and_exclude_existing_terms(spark):
    topic_lists_df = create_dataframe(
        spark, [(1, "Sea0, sea1, unheard"), (2, "farm0 farm1"), (3, "")], "topic_lists"
    )
    vectors = contexts.build_word_vectors(
        contexts.compute_associations(generate_topic_posts(spark))
    )
    terms_by_topic = defaultdict(set)
    for topic, _, word, *_ in collect_tuples(
        contexts.find_related_terms(vectors, parse_topics(topic_lists_df))
    ):
        terms_by_topic[topic].add(word)
    sea_terms, farm_terms = (
        {f"{prefix}{number}" for number in range(2, 8)} for prefix in ("sea", "farm")
    )
    assert terms_by_topic == {
        "sea0": sea_terms,
        "sea1": sea_terms,
        "farm0 farm1": farm_terms,
    }


def test_related_terms_are_ranked_by_similarity(spark, odd_tables):
    rankings_by_topic = defaultdict(list)
    related_terms_df = learning.related_topic_terms(spark, odd_tables)
    for topic, rank, _, similarity, _, support in collect_tuples(related_terms_df):
        assert 0 < similarity <= 1 + 1e-9 and support > 0
        rankings_by_topic[topic].append((-round(similarity, 6), rank))
    assert rankings_by_topic
    for ranking in rankings_by_topic.values():
        assert [rank for _, rank in sorted(ranking)] == list(range(1, len(ranking) + 1))


def test_clustering_finds_rare_theme_among_frequent_words(spark):
    def make_associations(topic, num_words, cooccurrences):
        pairs = [
            (f"{topic}{n}", f"{topic}-hub{hub}")
            for n in range(num_words)
            for hub in range(3)
        ]
        return [
            (*edge, cooccurrences, 0.3, 1.0)
            for pair in pairs
            for edge in (pair, pair[::-1])
        ]

    rows = (
        make_associations("sea", 700, 9)
        + make_associations("farm", 700, 9)
        + make_associations("space", 100, 3)
    )
    schema = (
        "word string, context string, meetings bigint, share double, strength double"
    )
    theme_by_word = dict(
        collect_tuples(
            themes.cluster_words(create_dataframe(spark, rows, schema), 20),
            "word",
            "theme",
        )
    )
    assert theme_by_word.keys() == {word for word, *_ in rows}
    rare_themes = {
        theme for word, theme in theme_by_word.items() if word.startswith("space")
    }
    assert all(
        word.startswith("space")
        for word, theme in theme_by_word.items()
        if theme in rare_themes
    )


def test_topic_seen_once_gets_related_terms_with_support_of_one(spark):
    posts_df = (
        generate_topic_posts(spark)
        .select("words")
        .union(spark.sql("SELECT array('rare', 'sea0')"))
    )
    topics_df = parse_topics(create_dataframe(spark, [(1, "rare")], "topic_lists"))
    associations_df = contexts.compute_associations(
        posts_df, needed=topics_df.selectExpr("topic AS word")
    )
    related_terms_df = contexts.find_related_terms(
        contexts.build_word_vectors(associations_df), topics_df
    )
    assert set(collect_tuples(related_terms_df, "word", "support")) == {
        (f"sea{n}", 1) for n in range(8)
    }


def test_classifier_uses_every_informative_word(spark):
    labelled_df = spark.range(21_000 * 8).selectExpr(
        "concat('word', id DIV 8) AS body",
        "IF(id DIV 8 % 2 = 0, 'even', 'odd') AS sentiment",
    )
    predictions_df = classifier.SentimentClassifier.fit(labelled_df).predict(
        labelled_df.distinct().sample(0.1, 1)
    )
    assert predictions_df.selectExpr("avg(int(confidence > 0.8))").first()[0] > 0.975
