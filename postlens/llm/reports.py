"""Reports that apply each corpus operator to a whole table, as functions of ``(spark, folder)``.

Reports that can be expressed in SQL are followed by the DuckDB reference query used to test them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from postlens.llm.encoding import resolve_tokenizer_path
from postlens.llm.exact_dedup import find_exact_duplicates
from postlens.llm.jaccard_join import JaccardJoin
from postlens.llm.language_id import detect_language, train_language_filters
from postlens.llm.packing import pack_documents
from postlens.llm.piece_sampling import sample_segmentations
from postlens.llm.pitman_yor import score_documents
from postlens.llm.tables import read_table
from postlens.llm.token_counts import count_tokens
from postlens.llm.token_files import read_token_files, write_token_files
from postlens.llm.url_filter import ALLOW, BLOCK, build_rule_index, apply_url_rules
from postlens.llm.vector_search import quantise, find_top_inner_products
from postlens.sources.folders import new_run_folder

SEQUENCE_LENGTH = 2048
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_END_ID = 1
FILE_END_ID = 2

# Each rule is (host, path, verdict).
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]

_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORDS_SQL = rf"""
    SELECT doc_id,
        regexp_extract_all({_LOWER_SQL.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS words
    FROM documents
"""


def _is_held_out(n_folds: int) -> Column:
    """Flag documents in the held-out fold. Documents with a null id are never held out."""
    return expr(f"crc32(string(doc_id)) % {n_folds} <=> 2")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find connected components of near duplicates (Jaccard >= 0.75 on five-word shingles).

    ``n_links`` is the number of other documents that each document matches directly.
    """
    components = JaccardJoin(read_table(spark, folder, "documents")).counted_classes()
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


NEAR_COPIES_SQL = f"""
    WITH RECURSIVE shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[start:start + 4], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS start FROM ({_WORDS_SQL}))
        WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS src, b.doc_id AS dst
        FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, dst FROM reached JOIN links ON other = src)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = r.doc_id) AS n_shingles,
        min(other) AS component_id,
        (SELECT count(*) FROM links WHERE src = r.doc_id AND dst != src) AS n_links
    FROM reached r GROUP BY doc_id
"""


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_url_rules(read_table(spark, folder, "pages"), build_rule_index(rules))


URL_VERDICTS_SQL = f"""
    WITH rules(domain, prefix, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
    urls AS (
        SELECT page_id,
            {_LOWER_SQL.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM urls LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and which member is retained."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).drop(
        "text_hash"
    )


EXACT_COPIES_SQL = """
    SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
        doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
    FROM documents
    WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language detector on three of four folds and predict every document's language."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(4)
    language = detect_language(
        spark, train_language_filters(documents.filter(~held_out))
    )
    predictions = documents.select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select(
        "doc_id", "held_out", "language.lang_pred", "language.score"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, excluding itself."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantise(col("embedding"), scale=1024)
    )
    return find_top_inner_products(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


NEAREST_VECTORS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
        FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id != c.vec_id)
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
        vec_id, score
    FROM scored
    QUALIFY rank <= 10
"""


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count tokens per document and flag documents longer than one training sequence."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(WORD_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > SEQUENCE_LENGTH)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    documents = read_table(spark, folder, "documents")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    chunks = pack_documents(documents, tokenizer_path, PACKING_END_ID, SEQUENCE_LENGTH)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model on six of seven folds and score every document."""
    scores = score_documents(
        read_table(spark, folder, "documents"), train_on=~_is_held_out(7)
    )
    metrics = [
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    ]
    return scores.selectExpr("doc_id", "NOT trained_on AS held_out", *metrics)


# Omits the sampled model's score. DuckDB lacks crc32, so the held-out ids are read from a table.
WORD_FREQUENCY_SCORES_SQL = f"""
    WITH tokens AS (
        SELECT doc_id, doc_id IN (SELECT doc_id FROM held_out_documents) AS held_out,
            unnest(list_append(words, ' ')) AS token
        FROM ({_WORDS_SQL})),
    counted AS (
        SELECT *, count(*) FILTER (NOT held_out) OVER (PARTITION BY token) AS uses,
            (SELECT count(*) FROM tokens WHERE NOT held_out) AS train_tokens,
            (SELECT count(DISTINCT token) FROM tokens WHERE NOT held_out) AS types
        FROM tokens)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(*) FILTER (uses > 0) AS n_known,
        train_tokens, fsum(log10((uses + 1) / (train_tokens + types + 1))) AS base_score
    FROM counted GROUP BY ALL
"""


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as bit-packed token files, read them back and summarise each document."""
    path = new_run_folder(spark, "token-files")
    documents = read_table(spark, folder, "documents")
    write_token_files(
        documents, path, resolve_tokenizer_path(BYTE_TOKENIZER), FILE_END_ID
    )
    checksum = crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Sample three segmentations per document and check that each decodes to the original text."""
    return sample_segmentations(
        read_table(spark, folder, "documents"), resolve_tokenizer_path(PIECE_MODEL)
    )
