"""Sample distinct SentencePiece segmentations and decode them back to text.

Adding Gumbel noise to the log-probability of every path through a text's lattice and keeping the
top k samples k paths without replacement (Kool, van Hoof and Welling, 2019). An A* search finds
them without enumerating the paths: each region in its priority queue is keyed by its maximum
perturbed score, sampled from the region's total probability (Maddison, Tarlow and Minka, 2014).
Texts are encoded within their input partitions, with no shuffle.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64

from postlens.llm.encoding import ID_TYPE, split_words
from postlens.llm.piece_lattice import Lattice, PieceVocabulary, load_pieces
from postlens.llm.ragged import (
    RaggedArray,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
)
from postlens.llm.tasks import (
    Batches,
    Columns,
    select_id_and_text,
    map_partitions,
    ship_library,
    slice_by_size,
    split_text_batches,
)

_SCHEMA = """
    doc_id long, sample int, log_probability double, log_inclusion double,
    ids binary, lossless boolean
"""
_LATTICE_BYTES = 6 * 2**20
_WORDS_PER_OUTPUT = 30_000
_STEPS_PER_EXPANSION = 64


class Segmentation(NamedTuple):
    edges: np.ndarray
    log_probability: float
    log_inclusion: float


class _Region(NamedTuple):
    """The set of paths that follow ``path`` up to ``step`` and then take one of ``edges``.

    If ``edges`` is empty, it covers all paths that diverge from ``path`` at or after ``step``.
    """

    path: np.ndarray
    step: int
    edges: list[int]


def sample_segmentations(
    documents: DataFrame,
    model_path: str,
    samples: int = 3,
    alpha: float = 0.5,
    seed: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``samples`` distinct segmentations of each whole text, or all of them if fewer exist.

    Each row has ``doc_id``, the 1-based ``sample`` number, the piece ``ids`` as little-endian 32-bit
    integers, their ``log_probability`` among the text's segmentations, and ``log_inclusion``, the
    log inclusion probability. Weighting by probability divided by inclusion probability gives
    unbiased estimates. ``lossless`` indicates whether the ids decode to exactly the original text.
    A lower ``alpha`` flattens the distribution.

    Sampling depends only on ``seed``, the id and the text, so retried tasks and duplicate rows give
    the same samples; rows with a null id share one RNG key. A null or empty text yields one sample
    with no ids. Segmentations with equal probability are equally likely to be sampled.
    """
    if samples < 1:
        raise ValueError("samples must be positive")
    model = Path(model_path).read_bytes()

    def encode(batches: Batches) -> Iterator[Columns]:
        vocabulary = load_pieces(model)
        for batch in split_text_batches(batches, _LATTICE_BYTES):
            words, texts = split_words(
                vocabulary.normalise(batch["text"]), vocabulary.separators
            )
            lattice = Lattice(vocabulary, words, alpha)
            for span in slice_by_size(texts.lengths, _WORDS_PER_OUTPUT):
                yield _build_sample_rows(
                    vocabulary, lattice, batch[span], texts.part(span), samples
                )

    texts = select_id_and_text(documents, id_column, text_column)
    keyed_texts = texts.withColumn("key", xxhash64(lit(seed), "doc_id"))
    return map_partitions(keyed_texts, encode, _SCHEMA)


def decode_piece_ids(
    spark: SparkSession, model_path: str, ids_column: str = "ids"
) -> Column:
    """Decode a column of piece ids, packed as little-endian 32-bit integers, to text.

    Control pieces are dropped, invalid UTF-8 becomes U+FFFD and nulls are preserved. An id outside
    the vocabulary fails the job.
    """
    ship_library(spark)
    model = Path(model_path).read_bytes()

    @arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        raw = RaggedArray.of_bytes(packed.fill_null(b""))
        ids = RaggedArray(raw.values.view(ID_TYPE), raw.offsets // ID_TYPE.itemsize)
        return pc.if_else(
            packed.is_valid(), load_pieces(model).decode(ids).cast(pa.binary()), None
        )

    return make_valid_utf8(decode(ids_column).cast("string"))


class _AStarSearch:
    """A* search over one text's lattice paths, ordered by perturbed score.

    The best path in a region is distributed as a plain random walk, so it is sampled directly. The
    rest of the region is partitioned into one subregion per step at which a path could diverge.
    Subregions far along the path are grouped and expanded lazily when popped from the queue.
    """

    def __init__(self, lattice: Lattice, rng: np.random.Generator) -> None:
        self._lattice = lattice
        self._random = rng
        self._serial = itertools.count()
        self._agenda: list[tuple[float, int, _Region]] = []

    def best_paths(self, rollouts: Sequence[RaggedArray]) -> list[Segmentation]:
        """Return the top paths, at most one per rollout (a random walk through each word)."""
        paths = [rollouts[0].values]
        self._divide(_Region(paths[0], 0, []), -self._random.gumbel(), len(rollouts))
        while self._agenda and len(paths) < len(rollouts):
            cost, _, region = heapq.heappop(self._agenda)
            n_remaining = len(rollouts) - len(paths)
            if region.edges:
                prefix = region.path[: region.step]
                rollout = rollouts[len(paths)]
                paths.append(
                    _complete_path(
                        self._lattice, prefix, region.edges, rollout, self._random
                    )
                )
                self._divide(region._replace(path=paths[-1]), cost, n_remaining)
            else:
                self._divide(region, cost, n_remaining + 1, holds_best=True)
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        log_probs = [self._lattice.log_chance.take(path).sum() for path in paths]
        return [
            Segmentation(p, lp, _gumbel_log_survival(lp - threshold))
            for p, lp in zip(paths, log_probs)
        ]

    def _divide(
        self, region: _Region, cost: float, top_k: int, holds_best: bool = False
    ) -> None:
        """Partition a region, excluding its own path, and enqueue the ``top_k`` best subregions.

        ``cost`` is the region's negated maximum score. If ``holds_best`` is true, one subregion
        attains that score; otherwise the path attained it and all subregions score lower.
        """
        path, start, edges = region
        log_masses = self._branch_masses(
            region, len(path) if holds_best else _STEPS_PER_EXPANSION
        )
        scores = log_masses + self._random.gumbel(size=len(log_masses))
        top_indices = [
            int(index)
            for index in np.argsort(-scores)[:top_k]
            if scores[index] > -math.inf
        ]
        for index in top_indices:
            extra_cost = -scores[index]
            if holds_best:
                extra_cost += _log1mexp(scores[index] - scores[top_indices[0]])
            if index == _STEPS_PER_EXPANSION and not holds_best:
                alternatives = []
            elif index == 0 and edges:
                alternatives = [edge for edge in edges if edge != path[start]]
            else:
                alternatives = self._lattice.alternatives(path[start + index])
            subregion = _Region(path, start + index, alternatives)
            heapq.heappush(
                self._agenda,
                (np.logaddexp(cost, extra_cost), next(self._serial), subregion),
            )

    def _branch_masses(self, region: _Region, n_steps: int) -> np.ndarray:
        """Return log-probabilities of diverging at each of the next steps, then at any later one."""
        path, start, edges = region
        lattice, end = self._lattice, start + n_steps
        edge_log_probs = lattice.log_chance.take(path[:end])
        prefix_log_probs = edge_log_probs.cumsum()
        branch_log_probs = lattice.log_other.take(path[start:end])
        if edges:
            alternatives = [edge for edge in edges if edge != path[start]]
            branch_log_probs[0] = np.logaddexp.reduce(lattice.log_chance[alternatives])
        log_masses = (prefix_log_probs - edge_log_probs)[start:] + branch_log_probs
        if end >= len(path):
            return log_masses
        return np.append(
            log_masses,
            prefix_log_probs[-1] + _log1mexp(lattice.log_chance.take(path[end:]).sum()),
        )


def _complete_path(
    lattice: Lattice,
    prefix: np.ndarray,
    edges: Sequence[int],
    rollout: RaggedArray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Extend a prefix via one of ``edges`` to the end of that word, then follow the rollout."""
    sampled_edges: list[int] = []
    while edges:
        perturbed = lattice.log_chance[edges] + rng.gumbel(size=len(edges))
        sampled_edges.append(edges[perturbed.argmax()])
        edges = lattice.edges_from(lattice.target[sampled_edges[-1]])
    next_word = np.count_nonzero(lattice.target.take(prefix) == 0) + 1
    return np.concatenate(
        [prefix, sampled_edges, rollout.values[rollout.offsets[next_word] :]]
    )


def _log1mexp(log_prob: float) -> float:
    return math.log(-math.expm1(log_prob)) if log_prob < 0 else -math.inf


def _gumbel_log_survival(margin: float) -> float:
    """Return log P(score + Gumbel noise > threshold), where ``margin`` is score - threshold."""
    if margin < -30:
        return margin
    return math.log(-math.expm1(-math.exp(min(margin, 30))))


def _build_sample_rows(
    vocabulary: PieceVocabulary,
    lattice: Lattice,
    batch: pa.RecordBatch,
    texts: RaggedArray,
    samples: int,
) -> Columns:
    keys = batch["key"].to_numpy()
    seeds = splitmix64(concat_ranges(keys, texts.lengths))
    rollouts = [
        lattice.draw_paths(texts.values, splitmix64(seeds + n)) for n in range(samples)
    ]
    rows = []
    for doc_index, key in enumerate(keys.view(np.uint64).tolist()):
        word_span = slice(*texts.offsets[doc_index : doc_index + 2])
        doc_rollouts = [rollout.part(word_span) for rollout in rollouts]
        segmentations = _AStarSearch(lattice, np.random.default_rng(key)).best_paths(
            doc_rollouts
        )
        rows += [
            (doc_index, sample, *segmentation)
            for sample, segmentation in enumerate(segmentations, 1)
        ]
    doc_indices, ranks, paths, log_probabilities, log_inclusions = zip(*rows)
    source_rows = batch.take(list(doc_indices))
    ids = RaggedArray(
        lattice.piece.take(np.concatenate(paths)),
        lengths_to_offsets(list(map(len, paths))),
    )
    lossless = pc.equal(
        vocabulary.decode(ids), source_rows["text"].cast(pa.large_binary())
    )
    return (
        source_rows["doc_id"],
        ranks,
        log_probabilities,
        log_inclusions,
        ids.to_binary(),
        lossless,
    )
