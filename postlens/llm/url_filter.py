"""URL allowlist and blocklist filtering backed by memory-mapped arrays of sorted digests.

A rule consists of a host and a path prefix, concatenated into a key and indexed by 64-bit xxHash.
Each URL's candidate keys are hashed and looked up by binary search, then compared with the stored
string to rule out hash collisions. Each executor fetches the index files once and its workers
share the mapped memory, so millions of rules use no heap and the input rows are never shuffled.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    translate,
)

from postlens.llm.ragged import RaggedArray
from postlens.llm.tasks import (
    Batches,
    Columns,
    map_groups,
    map_partitions,
    sanitise_text,
)
from postlens.primitives.reuse import materialise
from postlens.sources.folders import Folder, new_run_folder

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BYTES_PER_RULE = 17


def digests_of(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, keys), "<u8", len(keys))


class DigestArray:
    """A memory-mapped index file: count, sorted digests, key offsets, blocked flags and keys."""

    def __init__(self, path: str) -> None:
        mapped = np.memmap(path, np.uint8, "r")
        count = int(mapped[:8].view("<i8")[0])
        section_ends = np.cumsum([8, 8 * count, 8 * (count + 1), count])
        _, digests, offsets, blocked, key_bytes = np.split(mapped, section_ends)
        self.digests = digests.view("<u8")
        self.blocked = blocked.view(bool)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(key_bytes)]
        self.keys = pa.Array.from_buffers(pa.large_binary(), count, buffers)

    @staticmethod
    def write(stream: pa.NativeFile, keys: pa.Array, blocked: np.ndarray) -> None:
        digests = digests_of(keys.to_pylist())
        order = np.argsort(digests)
        key_bytes = RaggedArray.of_bytes(keys.take(order))
        count = np.array([len(order)], "<i8")
        for section in (
            count,
            digests[order],
            key_bytes.offsets,
            blocked[order],
            key_bytes.values,
        ):
            stream.write(section.tobytes())

    def find(self, keys: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return each key's position, or -1 if absent, probing linearly on hash collisions."""
        result = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        positions = np.searchsorted(self.digests, digests)
        while len(pending):
            stored_digests = self.digests.take(positions, mode="clip")
            digest_match = (positions < len(self.digests)) & (
                stored_digests == digests[pending]
            )
            pending = pending[digest_match]
            positions = positions[digest_match]
            key_match = np.asarray(
                pc.equal(self.keys.take(positions), keys.take(pending))
            )
            result[pending[key_match]] = positions[key_match]
            pending = pending[~key_match]
            positions = positions[~key_match] + 1
        return result


@dataclass(frozen=True)
class RuleIndex:
    """Index file names, plus the host depth and path lengths that limit the keys to look up."""

    files: tuple[str, ...]
    most_labels: int
    path_lengths: tuple[int, ...]

    def possible_keys(self, host: str, path: str) -> list[bytes]:
        """Return all rule keys that could match a URL, highest precedence first."""
        labels = host.rsplit(".", self.most_labels)[-self.most_labels :]
        domains = [".".join(labels[start:]) for start in range(len(labels))]
        prefixes = [
            path[:length] for length in self.path_lengths if length <= len(path)
        ]
        keys = [domain + prefix for domain in domains for prefix in prefixes]
        return [key.encode() for key in sorted(keys, key=len, reverse=True)]


def build_rule_index(
    rules_df: DataFrame, file_bytes: int = 64 * 2**20, max_bytes: int = 8 * 2**30
) -> RuleIndex:
    """Write ``(host, path, verdict)`` rules as digest arrays and distribute them to executors.

    A null path matches every path, and a missing leading ``/`` is added. Rules without a host, or
    with a verdict other than ``allow`` or ``block``, are ignored. If duplicate rules have
    conflicting verdicts, ``block`` takes precedence. Raises ``ValueError`` if the index would
    exceed ``max_bytes``, the disk limit per executor.
    """
    spark = rules_df.sparkSession
    path = regexp_replace(sanitise_text("path"), "^(?=[^/])", "/")
    keyed_df = materialise(
        rules_df.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .select(
            _lower_ascii(sanitise_text("host")).alias("host"),
            path.alias("path"),
            "verdict",
        )
        .groupBy("host", "path")
        .agg(bool_or(col("verdict") == BLOCK).alias("blocked"))
        .withColumn("key", concat("host", "path").cast("binary"))
    )
    n_bytes, max_labels, path_lengths = keyed_df.selectExpr(
        f"ifnull(sum({_BYTES_PER_RULE} + length(key)), 0)",
        "ifnull(max(regexp_count(host, '[.]')), 0) + 1",
        "array_sort(collect_set(length(path)))",
    ).first()
    if n_bytes > max_bytes:
        raise ValueError(
            f"the rules take {n_bytes} bytes, more than the {max_bytes} allowed"
        )
    folder = Folder(spark, new_run_folder(spark, "url-rules"))
    folder.create()
    uri = folder.uri()

    def write_part(table: pa.Table) -> Columns:
        filesystem, root = FileSystem.from_uri(uri)
        file_name = f"{uuid.uuid4().hex}.digests"
        with filesystem.open_output_stream(posixpath.join(root, file_name)) as stream:
            DigestArray.write(
                stream, table["key"].combine_chunks(), table["blocked"].to_numpy()
            )
        return [[file_name]]

    part_id = pmod(F.hash("key"), lit(n_bytes // file_bytes + 1)).alias("part")
    files_df = map_groups(
        keyed_df.select("key", "blocked", part_id), ["part"], write_part, "name string"
    )
    file_names = tuple(row.name for row in files_df.collect())
    for file_name in file_names:
        spark.sparkContext.addFile(folder.child(file_name))
    return RuleIndex(file_names, max_labels, tuple(path_lengths))


def apply_url_rules(
    pages: DataFrame,
    index: RuleIndex,
    default: str = ALLOW,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matching ``rule`` and ``verdict``.

    The host follows the first ``://`` and has A-Z lower-cased; the path ends at ``?`` or ``#``.
    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest match takes precedence, with ties broken by the longer host. Unmatched URLs get a null
    ``rule`` and the ``default`` verdict. This includes URLs that are null or lack ``://``, whose
    host and path are empty. Duplicate rows and rows with a null id are evaluated normally.
    """

    def evaluate_batches(batches: Batches) -> Iterator[Columns]:
        digest_arrays = [
            DigestArray(SparkFiles.get(file_name)) for file_name in index.files
        ]
        for batch in batches:
            urls = zip(batch["host"].to_pylist(), batch["path"].to_pylist())
            rules, blocked = _find_first_matching_rules(
                [index.possible_keys(*url) for url in urls], digest_arrays
            )
            yield *batch.columns, rules, pc.if_else(blocked, BLOCK, ALLOW).fill_null(
                default
            )

    url = sanitise_text(url_column)
    parsed_df = pages.select(
        col(id_column).cast("long").alias("page_id"),
        _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    schema = "page_id long, host string, path string, rule string, verdict string"
    return map_partitions(parsed_df, evaluate_batches, schema)


def _find_first_matching_rules(
    candidate_keys: list[list[bytes]], digest_arrays: list[DigestArray]
) -> tuple[pa.Array, pa.Array]:
    """Return each URL's first matching rule key and its blocked flag, or nulls if unmatched."""
    flat_keys = [key for keys in candidate_keys for key in keys]
    keys = pa.array(flat_keys, pa.large_binary())
    digests = digests_of(flat_keys)
    is_rule, blocked = np.zeros((2, len(flat_keys)), bool)
    for digest_array in digest_arrays:
        positions = digest_array.find(keys, digests)
        is_rule |= positions >= 0
        blocked |= (positions >= 0) & digest_array.blocked[positions]
    match_indices = np.flatnonzero(is_rule)
    url_indices = np.repeat(
        np.arange(len(candidate_keys)), list(map(len, candidate_keys))
    )
    matched_urls, first_matches = np.unique(
        url_indices[match_indices], return_index=True
    )
    best_indices = np.full(len(candidate_keys), -1)
    best_indices[matched_urls] = match_indices[first_matches]
    take_indices = pa.array(best_indices, mask=best_indices < 0)
    return keys.take(take_indices), pa.array(blocked).take(take_indices)


def _lower_ascii(text: Column) -> Column:
    return translate(text, _CAPITALS, _CAPITALS.lower())
