"""Score documents with a corpus-wide hierarchical Pitman-Yor bigram language model.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the
words that follow it. Each of its tables contributes one customer to a parent restaurant shared by
all contexts, whose base distribution is uniform over the known words plus one unknown token (Teh,
"A Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006).

The model is fully distributed. Words are hash-partitioned into shards, and word pairs (dishes) are
partitioned by the hash of both words, so frequent contexts do not cause skew. A Gibbs sweep sends
each word's rates to the pair shards, resamples their table counts (see :mod:`postlens.llm.seating`)
and aggregates those counts by word. Each sweep is materialised, and only a few totals are collected
to the driver.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from postlens.llm.pair_counts import (
    FIRST_REPEATED,
    RANK_BITS,
    PairCounts,
    shard_pairs,
    get_block_tokens,
    shard_words,
)
from postlens.llm.parcels import (
    MESSAGE_SCHEMA,
    ShardRequests,
    pack,
    receive,
    send,
    totals,
    unpack,
)
from postlens.llm.ragged import RaggedArray
from postlens.llm.seating import (
    STRENGTH_GRID,
    sample_new_table_rates,
    resample_table_counts,
    compute_strength_log_likelihood,
)
from postlens.llm.tables import materialise_table
from postlens.llm.tasks import Columns, map_cogroups, map_rows
from postlens.llm.word_blocks import Block, WordBlocks

_SEATING_SCHEMA = """
    shard long, parent_customers long, parent_tables long, evidence array<double>,
    seating binary, questions binary
"""
_SCORES_SCHEMA = """
    doc_id long, trained_on boolean, n_tokens long, n_known long, base_score double, score double
"""
_SHARD_KEYS = ("shard", "receiver")


@dataclass(frozen=True)
class SamplerConfig:
    """Prior hyperparameters and the numbers of Gibbs sweeps to discard as burn-in and to average.

    The strength of the context restaurants is sampled during burn-in and then held fixed.
    """

    discount: float = 0.85
    parent_discount: float = 0.7
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie strictly between 0 and 1")
        if self.parent_strength <= 0 or self.burn_in < 1 or self.samples < 1:
            raise ValueError("parent_strength, burn_in and samples must be positive")

    def random(self, purpose: str, sweep: int, shard: int = 0) -> np.random.Generator:
        """Return a separately seeded RNG for each step, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, sweep, shard, *purpose.encode()])


@dataclass(frozen=True)
class _SweepTotals:
    """Global seating statistics that every shard needs after a sweep."""

    sampler: SamplerConfig
    n_tokens: int
    n_types: int
    sweep: int
    parent_customers: int
    parent_tables: int
    strength: float

    def parent_chances(self, table_weights: np.ndarray) -> np.ndarray:
        """Return each word's probability in the parent restaurant, given its tables' weight."""
        prior = self.sampler
        new_table_weight = (
            prior.parent_strength + prior.parent_discount * self.parent_tables
        )
        weights = table_weights + new_table_weight / (self.n_types + 1)
        return weights / (prior.parent_strength + self.parent_customers)


def score_documents(
    documents: DataFrame,
    train_on: Column,
    sampler: SamplerConfig = SamplerConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``train_on`` is true, then score every row.

    Texts are tokenised by splitting on ASCII whitespace, lower-casing A-Z and appending an
    end-of-sequence (EOS) token. Each output row has ``doc_id``, ``trained_on``, ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``score`` (log10 probability under
    predictions averaged over the sampled seatings), its ``perplexity``, and ``base_score`` (log10
    probability under a unigram model with add-one smoothing).

    A null or empty text consists only of EOS. Duplicate rows are counted each time, and rows with a
    null id are treated like any other. With no training data, every token is unknown and scores
    are 0. The result depends on the seed, but not on row order or partitioning.
    """
    blocks = WordBlocks(documents, id_column, text_column, train_on.eqNullSafe(True))
    counts = PairCounts(blocks)
    chain = [_init_seating(counts, sampler)]
    for _ in range(sampler.burn_in + sampler.samples):
        chain.append(_run_gibbs_sweep(counts, *chain[-1]))
    retained_sweeps = chain[-sampler.samples :]
    responses = _union_with_source(
        [
            _build_word_responses(counts, retained_sweeps),
            _build_pair_responses(counts, chain[-sampler.samples - 1 : -1]),
        ]
    )
    score_fn = functools.partial(
        _score_block, [stats for _, stats in retained_sweeps], blocks.n_shards
    )
    return blocks.hear(responses, score_fn, _SCORES_SCHEMA).selectExpr(
        "*",
        f"{counts.n_tokens}L AS train_tokens",
        "pow(10, -score / n_tokens) AS perplexity",
    )


def _init_seating(
    counts: PairCounts, sampler: SamplerConfig
) -> tuple[DataFrame, _SweepTotals]:
    """Initialise the Markov chain with one table per customer."""
    table_counts = map_rows(
        counts.dishes.select("shard", "repeated"),
        lambda row: _send_table_counts(row, unpack(row["repeated"][0])[-1]),
        MESSAGE_SCHEMA,
    )
    corpus_totals = counts.n_tokens, counts.n_types
    return _resample_parent_seating(
        counts,
        table_counts,
        _SweepTotals(sampler, *corpus_totals, -1, *corpus_totals, strength=1.0),
    )


def _run_gibbs_sweep(
    counts: PairCounts, seating: DataFrame, stats: _SweepTotals
) -> tuple[DataFrame, _SweepTotals]:
    table_counts = map_cogroups(
        counts.dishes.select("shard", "repeated"),
        _sample_rates(seating, stats),
        _SHARD_KEYS,
        lambda row, rates: _send_table_counts(
            row, _sample_dish_tables(row, rates, stats)
        ),
        MESSAGE_SCHEMA,
    )
    return _resample_parent_seating(counts, table_counts, stats)


def _sample_rates(seating: DataFrame, stats: _SweepTotals) -> DataFrame:
    """Sample context new-table rates and parent word probabilities for the requesting shards."""
    sampler = stats.sampler

    def sample_shard(row: pa.RecordBatch) -> Columns:
        shard = row["shard"][0].as_py()
        rng = sampler.random("rates", stats.sweep, shard)
        context_tables, parent_customers, parent_tables = unpack(row["seating"][0])
        new_table_rates = sample_new_table_rates(
            context_tables, sampler.discount, stats.strength, rng
        )
        parent_probs = stats.parent_chances(
            rng.gamma(parent_customers - sampler.parent_discount * parent_tables)
        )
        bits = (
            rates.astype(np.float32).view(np.uint32)
            for rates in (new_table_rates, parent_probs)
        )
        return ShardRequests.unpack(row["questions"][0]).answer(shard, *bits)

    return map_rows(seating, sample_shard, MESSAGE_SCHEMA)


def _sample_dish_tables(
    row: pa.Table, rates: pa.Table, stats: _SweepTotals
) -> np.ndarray:
    """Sample table counts for a shard's repeated pairs in the sweep that follows ``stats``."""
    _, contexts, words, customers = unpack(row["repeated"][0])
    new_table_rates, parent_probs = (
        bits.astype(np.uint32).view(np.float32) for bits in receive(rates, 2)[1:]
    )
    rng = stats.sampler.random("dishes", stats.sweep, row["shard"][0].as_py())
    pair_rates = new_table_rates[contexts].astype(float) * parent_probs[words]
    return resample_table_counts(customers, pair_rates, stats.sampler.discount, rng)


def _send_table_counts(
    row: pa.Table | pa.RecordBatch, table_counts: np.ndarray
) -> Columns:
    """Sum pair table counts by context and by word, and send the totals to the word shards."""
    ids, contexts, words, _ = unpack(row["repeated"][0])
    sums = (totals(indices, table_counts, len(ids)) for indices in (contexts, words))
    return send(row["shard"][0].as_py(), *np.divmod(ids, 2**RANK_BITS), *sums)


def _resample_parent_seating(
    counts: PairCounts, table_counts: DataFrame, prev_stats: _SweepTotals
) -> tuple[DataFrame, _SweepTotals]:
    """Aggregate table counts by word, resample the parent seating and materialise the result."""
    sampler = prev_stats.sampler
    sweep = prev_stats.sweep + 1
    rng = sampler.random("shared", sweep)
    discount = sampler.parent_discount
    new_table_rate = sample_new_table_rates(
        prev_stats.parent_tables, discount, sampler.parent_strength, rng
    )
    word_rate = new_table_rate / (prev_stats.n_types + 1)

    def resample_shard(row: pa.Table, messages: pa.Table) -> Columns:
        shard = row["shard"][0].as_py()
        word_counts, context_tables, customers = unpack(row["settled"][0])
        senders, ranks, tables_by_context, tables_by_word = receive(messages, 3)
        context_tables += totals(ranks, tables_by_context, len(word_counts))
        customers += totals(ranks, tables_by_word, len(word_counts))
        shard_rng = sampler.random("parent", sweep, shard)
        parent_tables = resample_table_counts(
            customers, np.full(len(word_counts), word_rate), discount, shard_rng
        )
        log_likelihoods = compute_strength_log_likelihood(
            word_counts, context_tables, sampler.discount
        )
        state = (
            pack(context_tables, customers, parent_tables),
            ShardRequests(senders, ranks).pack(),
        )
        return [
            [value]
            for value in (
                shard,
                customers.sum(),
                parent_tables.sum(),
                log_likelihoods,
                *state,
            )
        ]

    seating = materialise_table(
        map_cogroups(
            counts.settled, table_counts, _SHARD_KEYS, resample_shard, _SEATING_SCHEMA
        ),
        "seating",
    )
    sum_columns = ["parent_customers", "parent_tables"]
    sum_columns += [f"evidence[{i}]" for i in range(len(STRENGTH_GRID))]
    customers, parent_tables, *log_likelihoods = seating.selectExpr(
        *(f"ifnull(sum({column}), 0)" for column in sum_columns)
    ).first()
    strength = prev_stats.strength
    if 0 < sweep <= sampler.burn_in:
        strength = STRENGTH_GRID[
            np.argmax(log_likelihoods + rng.gumbel(size=len(STRENGTH_GRID)))
        ]
    return seating, replace(
        prev_stats,
        sweep=sweep,
        parent_customers=customers,
        parent_tables=parent_tables,
        strength=strength,
    )


def _union_with_source(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames, recording each row's source index in a ``part`` column."""
    tagged_dfs = (df.withColumn("part", lit(i)) for i, df in enumerate(dfs))
    return functools.reduce(DataFrame.union, tagged_dfs)


def _part(rows: pa.Table, source_index: int) -> pa.Table:
    return rows.filter(pc.equal(rows["part"], source_index))


def _build_word_responses(
    counts: PairCounts, kept: list[tuple[DataFrame, _SweepTotals]]
) -> DataFrame:
    """Send each block its words' training counts and their seating in each retained sweep."""

    def respond(row: pa.Table, seatings: pa.Table) -> Columns:
        states = [row["uses"][0], *seatings.sort_by("part")["seating"]]
        columns = (column for state in states for column in unpack(state))
        return ShardRequests.unpack(row["questions"][0]).answer(
            row["shard"][0].as_py(), *columns
        )

    seatings = _union_with_source(
        [df.selectExpr("shard AS receiver", "seating") for df, _ in kept]
    )
    return map_cogroups(counts.words, seatings, _SHARD_KEYS, respond, MESSAGE_SCHEMA)


def _build_pair_responses(
    counts: PairCounts, prev_sweeps: list[tuple[DataFrame, _SweepTotals]]
) -> DataFrame:
    """Send each block its pairs' customer counts, and table counts summed over retained sweeps.

    Pair table counts are not stored; they are recomputed exactly from the same rates and seeds.
    """
    sweep_stats = [stats for _, stats in prev_sweeps]

    def respond(row: pa.Table, rates: pa.Table) -> Columns:
        table_counts = sum(
            _sample_dish_tables(row, _part(rates, i), stats)
            for i, stats in enumerate(sweep_stats)
        )
        fixed_counts = np.arange(FIRST_REPEATED)
        return ShardRequests.unpack(row["questions"][0]).answer(
            row["shard"][0].as_py(),
            np.concatenate([fixed_counts, unpack(row["repeated"][0])[-1]]),
            np.concatenate([fixed_counts * len(sweep_stats), table_counts]),
        )

    pair_counts = counts.dishes.select("shard", "repeated", "questions")
    rates = _union_with_source([_sample_rates(*state) for state in prev_sweeps])
    return map_cogroups(pair_counts, rates, _SHARD_KEYS, respond, MESSAGE_SCHEMA)


def _score_block(
    kept: list[_SweepTotals], n_shards: int, block: Block, answers: pa.Table
) -> Columns:
    sampler = kept[0].sampler
    strength = kept[0].strength
    tokens = get_block_tokens(block)
    _, contexts, words, pair_indices = shard_pairs(block, n_shards)
    response_indices = np.argsort(shard_words(block, n_shards)[1])
    word_counts, *seatings = (
        c[response_indices] for c in receive(_part(answers, 0), 1 + 3 * len(kept))[1:]
    )
    customers, table_counts = receive(_part(answers, 1), 2)[1:]

    weights = len(kept) * customers - sampler.discount * table_counts
    for i, stats in enumerate(kept):
        context_tables, parent_customers, parent_tables = seatings[3 * i : 3 * i + 3]
        parent_probs = stats.parent_chances(
            parent_customers - sampler.parent_discount * parent_tables
        )
        weights += (strength + sampler.discount * context_tables)[
            contexts
        ] * parent_probs[words]
    log_probs = np.log10(weights / len(kept) / (strength + word_counts)[contexts])
    unigram_log_probs = np.log10(
        (word_counts + 1) / (kept[0].n_tokens + kept[0].n_types + 1)
    )
    token_metrics = (
        (word_counts > 0)[tokens.values],
        unigram_log_probs[tokens.values],
        log_probs[pair_indices],
    )
    sums_by_text = (
        RaggedArray(values, tokens.offsets).sums() for values in token_metrics
    )
    return block.doc_ids, block.tags > 0, tokens.lengths, *sums_by_text
