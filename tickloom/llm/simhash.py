"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and multi-index hashing (Norouzi et al., CVPR 2012).

Fingerprints are split into segments, each with its own hash table. Similar fingerprints must be very close in
at least one segment, so probing a small Hamming ball around each segment's value finds every candidate pair.
Candidates are then verified by their full Hamming distance.

Only distinct fingerprints are indexed, so exact duplicates add no cost. Buckets are split into pages that are
verified in separate tasks, and each task emits a spanning forest instead of every edge. Oversized buckets are
never compared pairwise: their members are re-indexed on additional bits until the buckets are small.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    map_from_arrays,
    min_by,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from tickloom.kernels import register_pickle_by_value
from tickloom.llm.arrays import concat_ranges, start_offsets
from tickloom.llm.texts import map_texts, split_text
from tickloom.operators.components import component_roots
from tickloom.operators.joins import join_lookup
from tickloom.session import materialize

register_pickle_by_value(__name__)

_HASH_SEED = 42

# The segment and the mask of key bits identify a hash table; the masked value identifies a bucket within it.
_BUCKET_KEYS = ("segment", "mask", "value")

# Buckets with more pages than this are re-indexed.
_MAX_PAGES = 8

# Approximate number of Hamming distances computed per batch.
_PAIRS_PER_BATCH = 2**19


def _bit_votes(shingles: Iterator[bytes]) -> np.ndarray:
    """Return, for each bit position, the count of ones minus the count of zeros across the shingle hashes."""
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    set_bits = (
        np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int32)
    )
    return 2 * set_bits - len(hashes)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer."""
    votes, words, word_count = np.zeros(64, np.int64), [], 0
    for chunk in split_text(text):
        new_words = chunk.lower().split()
        word_count += len(new_words)
        words = words[max(0, len(words) - shingle_words + 1) :] + new_words
        votes += _bit_votes(
            map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        )
    if 0 < word_count < shingle_words:
        votes = _bit_votes(iter([b" ".join(words)]))
    return int(np.packbits(votes > 0).view("<i8")[0])


def _bitmask(bits: Iterable[int]) -> int:
    """Return the signed 64-bit integer with only the given bits set."""
    return (sum(1 << bit for bit in bits) + 2**63) % 2**64 - 2**63


def _bigint_array_literal(values: Iterable[int]) -> Column:
    return expr(f"CAST(array({', '.join(map(str, values))}) AS ARRAY<BIGINT>)")


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a 2 x N edge array to one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    node_indices = np.arange(len(nodes))
    root = node_indices.copy()
    while (
        endpoints := root[endpoints[:, root[endpoints[0]] != root[endpoints[1]]]]
    ).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return np.stack([nodes, nodes[root]])[:, root != node_indices]


def _verify_candidate_pairs(
    page_pairs: pa.RecordBatch, max_distance: int
) -> pa.RecordBatch:
    """Compare each pair of pages and return a spanning forest of the fingerprints within `max_distance` bits."""
    probes, targets = (
        page_pairs[name].flatten().to_numpy() for name in ("probing", "fetched")
    )
    probe_counts, sizes = (
        page_pairs[name].value_lengths().to_numpy() for name in ("probing", "fetched")
    )
    starts = np.repeat(start_offsets(sizes), probe_counts)
    sizes = np.repeat(sizes, probe_counts)
    forest = np.empty((2, 0), np.int64)
    split_points = np.flatnonzero(np.diff(start_offsets(sizes) // _PAIRS_PER_BATCH)) + 1
    for batch in np.split(np.arange(len(probes)), split_points):
        pairs = np.stack(
            [
                np.repeat(probes[batch], sizes[batch]),
                targets[concat_ranges(starts[batch], sizes[batch])],
            ]
        )
        is_match = (
            np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
        )
        forest = _spanning_forest(np.hstack([forest, pairs[:, is_match]]))
    return pa.record_batch(list(forest), names=["a", "b"])


@dataclass(frozen=True)
class SimHash:
    """Group documents into connected components, linking fingerprints within Hamming distance `most_bits`.

    Text is lowercased (A-Z only) and split on ASCII whitespace. Every shingle of `shingle_words` words,
    including repeats, is hashed with XXH64; a shorter text forms a single shingle. A fingerprint bit is set if
    more than half of the hashes set it, so ties give zero. Texts are never truncated. Null texts and texts with
    no words get fingerprint zero, which is matched like any other. Empty input produces empty output.
    Columns other than id and text never affect the grouping, regardless of their names.

    `segments` and `page_size` affect performance only. Each segment should be at least about
    log2(document count) bits wide.
    """

    shingle_words: int = 3
    most_bits: int = 3
    segments: int = 2
    page_size: int = 256
    id_column: str = "doc_id"
    text_column: str = "text"

    def __post_init__(self):
        if self.shingle_words < 1 or self.most_bits < 0 or not 2 <= self.segments <= 64:
            raise ValueError(
                "need shingle_words >= 1, most_bits >= 0 and 2 to 64 segments"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return the id, ``fingerprint`` and ``component_id`` of every row, including duplicates.

        The component id is the smallest id in the component. Rows with a null id are grouped like any other;
        the component id is null only if all member ids are null.
        """
        fingerprints = self._fingerprints(docs)
        labelled = join_lookup(
            fingerprints, self._leaders(fingerprints), ["fingerprint"], "id"
        )
        component_id = coalesce("leader_id", "id").alias("component_id")
        return labelled.select(
            col("id").alias(self.id_column), "fingerprint", component_id
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the full row with the smallest id in each component. Duplicates of that row are also dropped."""
        fingerprints = self._fingerprints(docs)
        is_leader = expr("id <=> leader_id AND digest = leader_digest").alias("leads")
        grouped = join_lookup(
            fingerprints, self._leaders(fingerprints), ["fingerprint"], "id", "inner"
        )
        duplicates = (
            grouped.groupBy("id", "digest", is_leader)
            .count()
            .filter("NOT leads OR count > 1")
            .drop("count")
        )
        duplicates = materialize(duplicates, "surplus")
        rows = docs.select(struct("*").alias("row"), *self._identity())
        flagged = join_lookup(
            rows, duplicates, ["id", "digest"], "spark_partition_id()"
        )
        deduplicated = flagged.filter("leads IS NULL").select("row")
        if not duplicates.filter("leads").isEmpty():
            leaders = (
                flagged.filter("leads")
                .groupBy("id", "digest")
                .agg(min_by("row", to_json("row")).alias("row"))
            )
            deduplicated = deduplicated.union(leaders.select("row"))
        return deduplicated.select("row.*")

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges that form the same connected components as the full set of near-duplicate pairs.

        The input must be a materialized, single-column DataFrame of distinct fingerprints.
        """
        pages = self._index(fingerprints)
        flips = explode(
            array(*map(self._ball, range(self.segments)))[col("segment")]
        ).alias("flip")
        # Compare each pair of buckets once: only the bucket with the larger value probes the other.
        probes = (
            pages.select("*", flips)
            .drop("members")
            .withColumn("target", expr("value ^ flip"))
        )
        renames = {
            "value": "target",
            "page": "target_page",
            "refined": "target_refined",
            "members": "fetched",
        }
        targets = pages.drop("size").withColumnsRenamed(renames)
        join_keys = ["segment", "mask", "target"]
        matches = (
            probes.filter("target <= value AND (flip <> 0 OR page > 0 OR size > 1)")
            .join(targets.drop("fetched"), join_keys)
            .filter(
                "(target < value OR target_page <= page) AND NOT (refined AND target_refined)"
            )
        )
        # Join members by page so that the matches of a skewed bucket are spread across tasks.
        probe_pages = pages.select(
            *_BUCKET_KEYS, "page", col("members").alias("probing")
        )
        pairs = matches.join(targets, [*join_keys, "target_page"]).join(
            probe_pages, [*_BUCKET_KEYS, "page"]
        )
        max_distance = self.most_bits
        return pairs.select("probing", "fetched").mapInArrow(
            lambda batches: (
                _verify_candidate_pairs(batch, max_distance) for batch in batches
            ),
            "a BIGINT, b BIGINT",
        )

    def _identity(self) -> list[Column]:
        """Return the composite key (id, text digest), which distinguishes rows with null or duplicate ids."""
        return [
            col(self.id_column).alias("id"),
            xxhash64(self.text_column).alias("digest"),
        ]

    def _fingerprints(self, docs: DataFrame) -> DataFrame:
        shingle_words = self.shingle_words

        def kernel(texts: list[bytes]) -> pa.Array:
            return pa.array(
                [fingerprint(text, shingle_words) for text in texts], pa.int64()
            )

        fingerprint_col = map_texts(
            col(self.text_column), lambda: kernel, "BIGINT"
        ).alias("fingerprint")
        return materialize(
            docs.select(*self._identity(), fingerprint_col), "fingerprints"
        )

    def _bits(self, segment: int) -> range:
        return range(64 * segment // self.segments, 64 * (segment + 1) // self.segments)

    def _ball(self, segment: int) -> Column:
        """Return the XOR masks of the segment's Hamming ball, which map a bucket to the buckets it must probe.

        Fingerprints that lie outside the radius in every segment differ in more than `most_bits` bits.
        """
        radius = (self.most_bits - segment) // self.segments
        return _bigint_array_literal(
            _bitmask(bits)
            for count in range(radius + 1)
            for bits in combinations(self._bits(segment), count)
        )

    def _finer_masks(self, mask: int) -> Column:
        """Split the unmasked bits into `most_bits` + 1 groups and return `mask` extended with each group.

        Near-duplicate fingerprints match exactly on at least one group.
        """
        free_bits = [bit for bit in range(64) if not mask >> bit & 1]
        num_groups = self.most_bits + 1
        return _bigint_array_literal(
            mask | _bitmask(free_bits[group::num_groups]) for group in range(num_groups)
        )

    def _index(self, fingerprints: DataFrame) -> DataFrame:
        """Build the pages of each segment's hash table, re-indexing ``refined`` buckets with finer masks."""
        tables = posexplode(
            _bigint_array_literal(
                _bitmask(self._bits(segment)) for segment in range(self.segments)
            )
        )
        levels = [
            self._pages(
                fingerprints.toDF("fingerprint").select(
                    "*", tables.alias("segment", "mask")
                )
            )
        ]
        while masks := [
            row.mask
            for row in levels[-1].filter("refined").select("mask").distinct().collect()
        ]:
            finer_masks = map_from_arrays(
                _bigint_array_literal(masks), array(*map(self._finer_masks, masks))
            )[col("mask")]
            members = (
                levels[-1]
                .filter("refined")
                .selectExpr("explode(members) AS fingerprint", "segment", "mask")
            )
            levels.append(self._pages(members.withColumn("mask", explode(finer_masks))))
        return reduce(DataFrame.union, levels)

    def _pages(self, entries: DataFrame) -> DataFrame:
        """Split buckets into pages of up to roughly `page_size` members.

        Returns (segment, mask, value, page, refined, size, members).
        """
        entries = entries.withColumn("value", expr("fingerprint & mask"))
        large_buckets = (
            entries.groupBy(*_BUCKET_KEYS)
            .agg(ceil(F.count("*") / self.page_size).alias("pages"))
            .filter("pages > 1")
        )
        paged = join_lookup(
            entries, materialize(large_buckets, "crowded"), _BUCKET_KEYS, "fingerprint"
        ).fillna(1, ["pages"])
        page = pmod(xxhash64("fingerprint"), "pages").alias("page")
        refined = expr(
            f"pages > {_MAX_PAGES} AND bit_count(~mask) > {self.most_bits} AS refined"
        )
        members = collect_list("fingerprint").alias("members")
        return materialize(
            paged.groupBy(*_BUCKET_KEYS, page, refined).agg(
                F.count("*").alias("size"), members
            ),
            "pages",
        )

    def _leaders(self, fingerprints: DataFrame) -> DataFrame:
        """Map each fingerprint to its component's representative row, for components with multiple rows.

        Returns (fingerprint, leader_id, leader_digest).
        """
        leader = expr("min(struct(id IS NULL AS unnamed, id, digest)) AS leader")
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(leader, F.count("*").alias("n")),
            "distinct",
        )
        roots = component_roots(
            self.links(distinct.select("fingerprint"))
        ).withColumnRenamed("node", "fingerprint")
        members = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        components = (
            members.groupBy("root")
            .agg(F.min("leader").alias("leader"), F.sum("n").alias("n"))
            .filter("n > 1")
        )
        leaders = components.selectExpr(
            "root", "leader.id AS leader_id", "leader.digest AS leader_digest"
        )
        with_leaders = join_lookup(
            members, materialize(leaders, "leaders"), ["root"], "fingerprint", "inner"
        )
        return materialize(
            with_leaders.select("fingerprint", "leader_id", "leader_digest"), "led"
        )
