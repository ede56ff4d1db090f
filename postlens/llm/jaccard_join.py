"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Documents with identical shingle sets collapse into one *node*. Nodes with the same blocking key
(the ``home`` shingle) form a *family*, and large families are split into *segments* of bounded
size. Each node probes the families that contain one of its rarest shingles, and each task runs
DivideSkip on one segment's inverted index with a bounded shard of those queries. Candidate pairs
are never shuffled, and nothing is capped or sampled. Shingles are compared as 64-bit hashes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from postlens.llm.divide_skip import InvertedIndex
from postlens.llm.ragged import RaggedArray, lengths_to_offsets
from postlens.llm.shingles import build_shingle_profiles
from postlens.llm.tables import materialise_table
from postlens.llm.tasks import Columns, map_groups
from postlens.primitives.graphs import connected_components
from postlens.primitives.joins import SizedDataFrame, measure_size, skew_safe_join
from postlens.primitives.reuse import materialise

Edge = tuple[int, int, float]

# Cap the weight of large shingle sets so that a segment always fits a reasonable number of sets.
_WEIGHT_SQL = "least(size(shared), 2000)"
_PROBE_COLUMNS = ["node", "weight", "family", "segments"]
_TILE_KEYS = ["family", "segment", "share"]
_TILE_SORT_KEYS = [
    ("n_shingles", "ascending"),
    ("node", "ascending"),
    ("is_query", "descending"),
]


class JaccardJoin:
    """Match documents whose ``shingle_words``-word shingle sets meet a Jaccard ``threshold``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text shorter than a shingle
    yields one shingle. A null or blank text has no shingles and matches nothing, not even other
    such texts. Rows with a duplicate or null ID are separate documents. ``segment_shingles``
    bounds the work per task and never affects the result.
    """

    def __init__(
        self,
        documents: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
        segment_shingles: int = 32_000,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError("threshold must be in (0, 1] and shingle_words positive")
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._capacity = segment_shingles
        self._profiles = build_shingle_profiles(
            documents, id_column, text_column, shingle_words, self._threshold
        )
        candidates = self._profiles.filter("n_probed > 0")
        by_digest = candidates.groupBy("set_digest")
        nodes = measure_size(
            by_digest.agg(F.min("row").alias("node"), F.count("*").alias("copies"))
        )
        self._members = skew_safe_join(candidates, nodes, ["set_digest"])
        columns = [
            "node",
            "n_shingles",
            "n_probed",
            "n_indexed",
            "home AS family",
            "shared",
        ]
        representatives = self._members.filter("row = node")
        shingle_sets = representatives.selectExpr(
            *columns, "copies", f"{_WEIGHT_SQL} AS weight"
        )
        self._sets = materialise_table(shingle_sets, "sets")
        indexed = self._sets.filter("n_indexed > 0")
        self._families = measure_size(
            indexed.groupBy("family").agg(self._parts("segments"), *_sizes())
        )
        self._indexed = _assign_segments(indexed, self._families)

    def classes(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``text_hash``.

        ``component_id`` is the smallest ID in the connected component, with nulls last. Exactly
        one row per component, one with that ID, is ``kept``. A large cluster of near-duplicates
        is not compared pairwise once it is connected.
        """
        return self._classes(self._components().withColumn("partners", lit(0))).drop(
            "n_links"
        )

    def counted_classes(self) -> DataFrame:
        """Return :meth:`classes` plus ``n_links``, the number of other documents each one matches.

        A single search finds every edge, so the cost is quadratic in near-duplicate cluster size.
        Edges are counted in the task that finds them, which emits one row per node.
        """
        schema = "src long, dst long, partners long"
        edges = materialise(
            self._search(
                self._visits(), self._indexed, _find_star_edges_with_counts, schema
            )
        )
        components = connected_components(
            edges.filter("src != dst").select("src", "dst")
        )
        match_counts = edges.groupBy("src").sum("partners").toDF("node", "partners")
        return self._classes(match_counts.join(components, "node", "left"))

    def membership(self) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and the ``node`` for its shingle set."""
        singletons = self._profiles.filter("n_probed <= 0").select(
            "doc_id", "n_shingles", "row"
        )
        return self._members.select("doc_id", "n_shingles", "node").union(singletons)

    def links(self) -> DataFrame:
        """Return each edge between :meth:`membership` nodes once, as ``src, dst, similarity``."""
        schema = "src long, dst long, similarity double"
        return self._search(self._visits(), self._indexed, _find_tile_edges, schema)

    def link_counts(self) -> DataFrame:
        """Return :meth:`membership` plus ``n_links``, the number of other documents each one matches."""
        members = self.membership()
        member_counts = measure_size(
            members.groupBy("node").agg(F.count("*").alias("n_links"))
        )
        directed_edges = self.links().selectExpr(
            "stack(2, src, dst, dst, src) AS (near, node)"
        )
        neighbour_counts = skew_safe_join(
            directed_edges, member_counts, ["node"]
        ).select("near", "n_links")
        counts = (
            member_counts.rows.union(neighbour_counts)
            .groupBy("node")
            .agg(expr("sum(n_links) - 1"))
        )
        return skew_safe_join(members, counts.toDF("node", "n_links"), ["node"])

    def _classes(self, nodes: DataFrame) -> DataFrame:
        """Propagate each matched node's ``component`` and ``partners`` count to its documents."""
        members = skew_safe_join(self._members.drop("shared"), nodes, ["node"], "left")
        members = members.withColumn("component", coalesce("component", "node"))
        representative = expr(
            "min(struct(doc_id IS NULL, doc_id, text_hash, row)) AS first"
        )
        labelled = skew_safe_join(
            members, members.groupBy("component").agg(representative), ["component"]
        )
        singletons = self._profiles.filter("n_probed <= 0")
        return labelled.selectExpr(
            "doc_id",
            "n_shingles",
            "first.doc_id AS component_id",
            "row = first.row AS kept",
            "text_hash",
            "copies - 1 + ifnull(partners, 0) AS n_links",
        ).union(
            singletons.selectExpr(
                "doc_id", "n_shingles", "doc_id", "true", "text_hash", "0L"
            )
        )

    def _components(self) -> DataFrame:
        """Compute connected components, skipping searches between nodes that are already connected.

        The first pass probes one segment per family, which connects most of a large near-duplicate
        cluster. Nodes in the remaining segments are then regrouped: those in the same large
        component form a separate family, which that component does not need to probe.
        """
        schema = "src long, dst long"
        probes = self._visits()
        initial_probes = SizedDataFrame(
            probes.rows.withColumn("segments", lit(1)), probes.small
        )
        initial_edges = self._search(
            initial_probes,
            self._indexed.filter("segment = 0"),
            _find_star_edges,
            schema,
        )
        components = connected_components(initial_edges)
        pending_probes = probes.rows.filter("segments > 1").selectExpr(
            "node", "weight", "family AS home"
        )
        if pending_probes.isEmpty():
            return components

        components = measure_size(components)
        weighted_nodes = skew_safe_join(
            self._sets.select("node", "weight"), components, ["node"]
        )
        large_components = (
            weighted_nodes.groupBy("component")
            .agg(self._parts("parts"))
            .filter("parts > 1")
        )
        clustered_nodes = measure_size(
            skew_safe_join(components.rows, large_components, ["component"], "semi")
        )
        remaining = skew_safe_join(
            self._indexed.filter("segment > 0"), clustered_nodes, ["node"], "left"
        )
        remaining = remaining.selectExpr(
            *(
                "node",
                "n_shingles",
                "shared",
                "weight",
                "component AS held",
                "family AS home",
            ),
            *("copies", "xxhash64(family, component) AS family"),
        )
        families = measure_size(
            remaining.groupBy("home", "held", "family").agg(self._parts("segments"))
        )
        query_nodes = skew_safe_join(pending_probes, clustered_nodes, ["node"], "left")
        probes = measure_size(
            skew_safe_join(query_nodes, families, ["home"])
            .filter("ifnull(component != held, true)")
            .select(*_PROBE_COLUMNS)
        )
        new_edges = self._search(
            probes, _assign_segments(remaining, families), _find_star_edges, schema
        )
        return connected_components(new_edges.union(components.rows))

    def _parts(self, alias: str) -> Column:
        """Return an aggregate for the number of weight-bounded partitions a group of nodes needs."""
        return expr(f"int(ceil(sum(weight) / {self._capacity})) AS {alias}")

    def _visits(self) -> SizedDataFrame:
        """Return the families each node must probe. In each pair, the larger node is the query.

        Each row already has its own family, so only the few shingles that span families need a join.
        """
        nodes = self._sets.select("node", "n_shingles", "weight", "family")
        prefixes = self._sets.selectExpr(
            *nodes.columns,
            "n_indexed",
            "posexplode(slice(shared, 1, n_probed)) AS (rank, shingle)",
        )
        span_flags = prefixes.groupBy("shingle").agg(
            expr("min(family) != max(family) AS spans")
        )
        spanning = skew_safe_join(
            prefixes, span_flags.filter("spans").drop("spans"), ["shingle"], "semi"
        )
        posting_stats = (
            spanning.filter("rank < n_indexed")
            .groupBy("shingle", "family")
            .agg(*_sizes())
        )
        cross_family = skew_safe_join(
            spanning.drop("family"), posting_stats, ["shingle"]
        )
        same_family = skew_safe_join(nodes, self._families, ["family"])

        numerator, denominator = self._threshold.as_integer_ratio()
        size_filter = f"""
            (smallest < n_shingles OR smallest = n_shingles AND first < node)
            AND largest * {denominator} >= n_shingles * {numerator}
        """
        same_family, cross_family = (
            df.filter(size_filter).select(nodes.columns)
            for df in (same_family, cross_family)
        )
        probes = same_family.union(cross_family).distinct()
        return measure_size(
            skew_safe_join(probes, self._families, ["family"]).select(*_PROBE_COLUMNS)
        )

    def _search(
        self,
        probes: SizedDataFrame,
        index: DataFrame,
        find_edges: Callable[[pa.Table, Fraction], Iterable[tuple]],
        schema: str,
    ) -> DataFrame:
        """Run ``find_edges`` on each tile: one index segment paired with one shard of its queries."""
        shard_counts = measure_size(
            probes.rows.groupBy("family").agg(self._parts("shares"))
        )
        columns = [*_TILE_KEYS, "node", "n_shingles", "shared", "copies"]
        query_nodes = skew_safe_join(
            self._sets.drop("weight", "family"), probes, ["node"]
        )
        query_rows = (
            skew_safe_join(query_nodes, shard_counts, ["family"])
            .withColumn("share", expr("pmod(hash(node), shares)"))
            .withColumn("segment", expr("explode(sequence(0, segments - 1))"))
            .selectExpr(*columns, "true AS is_query")
        )
        index_rows = (
            skew_safe_join(index, shard_counts, ["family"])
            .withColumn("share", expr("explode(sequence(0, shares - 1))"))
            .selectExpr(*columns, "false AS is_query")
        )
        threshold = self._threshold

        def search_tile(tile: pa.Table) -> Columns:
            return list(zip(*find_edges(tile, threshold)))

        return map_groups(query_rows.union(index_rows), _TILE_KEYS, search_tile, schema)


def _sizes() -> list[Column]:
    """Return aggregates for the ``smallest`` and ``largest`` set size and the ``first`` smallest node."""
    return [
        expr("min(n_shingles) AS smallest"),
        expr("max(n_shingles) AS largest"),
        expr("min(struct(n_shingles, node)).node AS first"),
    ]


def _assign_segments(nodes: DataFrame, families: SizedDataFrame) -> DataFrame:
    with_segment_counts = skew_safe_join(nodes, families, ["family"])
    return with_segment_counts.withColumn("segment", expr("pmod(hash(node), segments)"))


def _find_tile_edges(tile: pa.Table, threshold: Fraction) -> Iterator[Edge]:
    """Yield edges from each query to the matching indexed nodes that precede it by size and ID."""
    tile = tile.sort_by(_TILE_SORT_KEYS)
    is_query = tile["is_query"].to_numpy()
    nodes, sizes, shingle_sets = _to_node_arrays(tile.filter(~is_query))
    index = InvertedIndex(shingle_sets, sizes)
    preceding_counts = np.cumsum(~is_query)[is_query]
    for node, size, shingles, n_preceding in zip(
        *_to_node_arrays(tile.filter(is_query)), preceding_counts
    ):
        matches, overlaps = index.similar(shingles, size, threshold, n_preceding)
        similarities = overlaps / (sizes[matches] + size - overlaps)
        for neighbour, similarity in zip(
            nodes[matches].tolist(), similarities.tolist()
        ):
            yield int(node), neighbour, similarity


def _to_node_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
    offsets = lengths_to_offsets(pc.list_value_length(table["shared"]).to_numpy())
    shingle_sets = RaggedArray(pc.list_flatten(table["shared"]).to_numpy(), offsets)
    return table["node"].to_numpy(), table["n_shingles"].to_numpy(), shingle_sets


def _find_star_edges(tile: pa.Table, threshold: Fraction) -> list[tuple[int, int]]:
    return _to_star_edges(_find_tile_edges(tile, threshold))


def _find_star_edges_with_counts(
    tile: pa.Table, threshold: Fraction
) -> list[tuple[int, int, int]]:
    """Return each matched node, the smallest node ID in its component and its matching document count."""
    member_counts = dict(zip(tile["node"].to_pylist(), tile["copies"].to_pylist()))
    match_counts: Counter[int] = Counter()

    def count_edge(edge: Edge) -> Edge:
        src, dst, _ = edge
        match_counts[src] += member_counts[dst]
        match_counts[dst] += member_counts[src]
        return edge

    roots = dict(_to_star_edges(map(count_edge, _find_tile_edges(tile, threshold))))
    return [
        (node, roots.get(node, node), count) for node, count in match_counts.items()
    ]


def _to_star_edges(edges: Iterable[Edge]) -> list[tuple[int, int]]:
    """Link each node to its component's smallest node ID using union-find, preserving connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for src, dst, _ in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return [(node, root) for node in list(parents) if (root := find_root(node)) != node]
