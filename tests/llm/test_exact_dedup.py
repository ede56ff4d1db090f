"""Tests that chunk-based deduplication groups texts if and only if they are identical."""

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length

from postlens.llm.exact_dedup import split_into_chunks, find_exact_duplicates
from postlens.llm.survivors import filter_retained_documents
from tests.llm.corpora import collect_row_counts, create_documents_df

COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")
SENTENCES = [f"Sentence number {i}." for i in range(400)]


def brute_force_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        digest = hashlib.sha256(text.encode()).hexdigest()
        expected.update(
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )
    return expected


def test_duplicate_groups_match_brute_force(documents, rows, either_strategy):
    assert collect_row_counts(
        find_exact_duplicates(documents), *COLUMNS
    ) == brute_force_dedup(rows)


def test_fingerprint_collisions_and_reordered_chunks_are_not_duplicates(spark):
    texts = ["a.b.", "b.a.", "a.b.", "a.a.b.", "a.b.b.", "c.d.", "a.b", "A.b.", "c.d."]
    rows = list(enumerate(texts))
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows), sentences_per_chunk=1, fingerprint=length
    )
    assert collect_row_counts(result_df, *COLUMNS) == brute_force_dedup(rows)


def test_texts_differing_only_in_invalid_utf8_are_not_duplicates(spark):
    # Synthetic text with deliberately invalid UTF-8.
    rows = [(1, b"a\xff"), (2, b"a\xfe"), (3, b"a\xff"), (4, b"61FF")]
    raw_df = spark.createDataFrame(rows, "doc_id long, raw binary")
    result_df = find_exact_duplicates(
        raw_df.selectExpr("doc_id", "string(raw) AS text")
    )
    assert dict(result_df.select("doc_id", "keep_id").collect()) == {
        1: 3,
        2: 2,
        3: 3,
        4: 4,
    }


def test_insertion_changes_only_one_chunk(spark):
    texts = ["".join(SENTENCES), "New start " + "".join(SENTENCES)]
    documents_df = spark.createDataFrame(
        list(enumerate(texts)), "doc_id long, text string"
    )
    chunks = (
        split_into_chunks(documents_df, sentences_per_chunk=16)
        .orderBy("position")
        .collect()
    )
    before, after = (
        [row.chunk for row in chunks if row.doc_id == doc_id] for doc_id in (0, 1)
    )
    assert ["".join(before), "".join(after)] == texts
    assert len(before) > 10
    assert len(set(before) - set(after)) == 1


def test_plan_has_no_python_udfs(documents):
    plan = (
        find_exact_duplicates(documents)._jdf.queryExecution().executedPlan().toString()
    )
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def test_retains_one_full_row_per_distinct_text(documents, rows, either_strategy):
    deduped_df = filter_retained_documents(documents, find_exact_duplicates(documents))
    assert deduped_df.columns == documents.columns
    assert Counter(row.text or "" for row in deduped_df.collect()) == Counter(
        {t or "" for _, t in rows}
    )
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        row[:1] for row in brute_force_dedup(rows) if row[3]
    )


@pytest.mark.parametrize("copies", [0, 3_000])
def test_handles_empty_input_and_single_large_group(spark, copies, as_if_huge):
    documents_df = spark.range(copies).selectExpr("id AS doc_id", "'same' AS text")
    actual = collect_row_counts(
        find_exact_duplicates(documents_df).where("kept"), "doc_id", "group_size"
    )
    assert list(actual) == ([(copies - 1, copies)] if copies else [])
