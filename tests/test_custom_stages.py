"""Tests for user-defined Python stages in batch and streaming modes."""

from collections import defaultdict

import pytest

from postlens.operators import custom
from postlens.plans import sql_parts as sql
from postlens.plans.text import custom_post_stage
from tests.builders import FileStreamSource, create_dataframe, make_post, collect_tuples
from tests.comparison import run_sql

BIG_ID = 2**60 + 1
POSTS = [
    make_post(BIG_ID, 0, "two words"),
    make_post(2, 0, None),
    make_post(3, 0, "one"),
]
SCHEMA = "id bigint, text string"

STAGES = {
    "rows": (
        custom.map_rows(
            lambda row: row["text"] and {**row, "text": row["text"].upper()}, SCHEMA
        ),
        [(3, "ONE"), (BIG_ID, "TWO WORDS")],
    ),
    "one-to-many": (
        custom.expand_rows(
            lambda row: (
                {"id": row["id"], "text": word} for word in (row["text"] or "").split()
            ),
            SCHEMA,
        ),
        [(3, "one"), (BIG_ID, "two"), (BIG_ID, "words")],
    ),
    "batches": (
        custom.map_batches(lambda batch: batch[["id", "text"]].dropna(), SCHEMA),
        [(3, "one"), (BIG_ID, "two words")],
    ),
}


@pytest.mark.parametrize("kind", STAGES)
def test_stage_output_matches_in_batch_and_streaming(spark, tmp_path, kind):
    stage, expected = STAGES[kind]
    assert (
        sorted(collect_tuples(create_dataframe(spark, POSTS, "posts").transform(stage)))
        == expected
    )

    stream_df = (
        FileStreamSource(spark, tmp_path, "posts").deliver(POSTS).transform(stage)
    )
    writer = stream_df.writeStream.option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()
    assert sorted(collect_tuples(spark.read.parquet(str(tmp_path / "out")))) == expected


def test_external_tokenizer_drops_only_whitespace(spark, odd_tables):
    tokens_by_post = defaultdict(dict)
    for id, received_at, offset, _, token in collect_tuples(
        custom_post_stage(spark, odd_tables)
    ):
        tokens_by_post[id, received_at][offset] = token
    for row in run_sql(f"WITH {sql.POSTS} FROM post", odd_tables).to_pylist():
        tokens = sorted(tokens_by_post[row["id"], row["received_at"]].items())
        assert all(row["body"].startswith(token, offset) for offset, token in tokens)
        assert "".join(token for _, token in tokens) == "".join(row["body"].split())
