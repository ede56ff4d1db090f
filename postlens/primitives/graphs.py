"""Connected components by iterative joins, truncating lineage by writing to the shared folder."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from postlens.primitives.joins import SizedDataFrame, skew_safe_join
from postlens.primitives.reuse import materialise
from postlens.session import BROADCAST_BYTES
from postlens.sources.files import write_and_read_back
from postlens.sources.folders import new_run_folder

_MAX_ITERATIONS = 100


class ConvergenceError(RuntimeError):
    """An algorithm hit its iteration limit before converging; no partial result is returned."""


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge ``(src, dst, ...)`` together with its reverse."""
    return edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "* EXCEPT (src, dst)"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``(src, dst)`` edges with its component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its minimum node. The
    number of iterations is logarithmic in the longest path, and the edge count never grows.
    """
    run_folder = new_run_folder(edges.sparkSession, "components")
    edges = materialise(
        edges.filter("src != dst").selectExpr(
            "greatest(src, dst) AS src", "least(src, dst) AS dst"
        )
    )
    broadcastable = _is_always_broadcastable(edges)
    for iteration in range(_MAX_ITERATIONS):
        if _is_star_forest(edges):
            members = edges.selectExpr(
                "explode(array(src, dst)) AS node", "dst AS component"
            )
            return members.distinct()
        next_edges = _small_star(_large_star(edges, broadcastable), broadcastable)
        # Writing a table, unlike checkpointing, also resets the size estimates that joins inflate.
        edges = write_and_read_back(
            next_edges, posixpath.join(run_folder, str(iteration))
        )
    raise ConvergenceError(
        f"components were still merging after {_MAX_ITERATIONS} passes"
    )


def _is_always_broadcastable(edges: DataFrame) -> bool:
    """Check whether this many edges could be broadcast even if all used the longest node ID."""
    max_id_bytes_sql = (
        "max(greatest(octet_length(string(src)), octet_length(string(dst))))"
    )
    size_bytes = edges.selectExpr(
        f"count(*) * 2 * (16 + ifnull({max_id_bytes_sql}, 0))"
    ).first()[0]
    return size_bytes <= BROADCAST_BYTES.of(edges.sparkSession)


def _with_min_neighbour(
    edges: DataFrame, endpoint_col: str, broadcastable: bool
) -> DataFrame:
    """Add ``least``, the minimum lower-ID neighbour of each edge's ``endpoint_col``, if any."""
    min_neighbours = edges.groupBy("src").agg(F.min("dst")).toDF(endpoint_col, "least")
    return skew_safe_join(
        edges, SizedDataFrame(min_neighbours, broadcastable), [endpoint_col], "left"
    )


def _large_star(edges: DataFrame, broadcastable: bool) -> DataFrame:
    """Replace the lower-ID endpoint of each edge with that node's minimum neighbour."""
    edges_with_min = _with_min_neighbour(edges, "dst", broadcastable)
    return edges_with_min.selectExpr("src", "coalesce(least, dst) AS dst")


def _small_star(edges: DataFrame, broadcastable: bool) -> DataFrame:
    """Connect each node and all its lower-ID neighbours to the minimum among them."""
    edges_with_min = _with_min_neighbour(edges, "src", broadcastable)
    return edges_with_min.selectExpr(
        "IF(dst = least, src, dst) AS src", "least AS dst"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node has either a single edge to a lower ID or only incoming edges."""
    endpoints = edges.selectExpr("stack(2, src, true, dst, false) AS (node, is_upper)")
    nodes = endpoints.groupBy("node").agg(
        expr("bool_or(is_upper) AND count(*) > 1 AS unsettled")
    )
    return nodes.filter("unsettled").isEmpty()
