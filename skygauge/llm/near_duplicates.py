"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

Exact duplicates are first collapsed into one node. Two nodes have an edge if they share an LSH
bucket and their probability Jaccard meets the threshold. Clusters are the connected components.

Buckets are never capped or expanded into all pairs. Each member is verified against the bucket's
most central node, which resolves any number of close duplicates in linear time. Members left
outside the bucket's largest cluster are then compared with all other members in tiles of bounded
size, and each tile emits only the edges that merge separate clusters.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skygauge.llm.arrays import (
    expand_groups,
    to_list_array,
    counts_to_offsets,
    to_python_rows,
)
from skygauge.llm.corpus import (
    ROW_KEY,
    arrow_schema,
    join_findings,
    flat_map_texts,
    join_skewed,
    keyed_texts,
    iter_row_slices,
    make_text_udf,
    text_or_empty,
)
from skygauge.llm.probminhash import (
    band_keys,
    probability_jaccard,
    compute_signatures,
    weighted_shingles,
)
from skygauge.operators.components import connected_components
from skygauge.session import materialize

_ROUNDING_TOLERANCE = 1e-9
# Identify exact duplicates by two independent 64-bit hashes.
_CONTENT_KEY = ["text_hash", "first_band"]
_EDGE_SCHEMA = "src long, dst long, standing struct<others: long, node: long>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With 25 bands of 5 registers, a pair at similarity 0.8 shares a bucket with probability 0.99995.
    ``tile_shingles`` is the number of shingles per side of a tile and only affects partitioning.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5
    tile_shingles: int = 50_000


def near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``class_id`` (its cluster's lowest id), ``class_size`` and ``is_duplicate``.

    Each cluster has one canonical, non-duplicate text: the one with the lowest id, with ties broken
    by lowest hash and null ids sorted last. Identical rows get the same result. Null and empty
    texts form a single cluster, and texts are never truncated for comparison.
    """
    sketches = materialize(_compute_sketches(docs, config))
    return _assign_clusters(docs, sketches, config, "left").drop("text_hash")


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster from :func:`near_duplicate_clusters`, preserving all columns.

    If several rows share the canonical id and text, an arbitrary one is kept.
    """
    clustered = _assign_clusters(
        docs, materialize(_compute_sketches(docs, config)), config, "inner"
    )
    duplicate_keys = (
        clustered.groupBy(*ROW_KEY, "is_duplicate")
        .count()
        .filter("is_duplicate OR count > 1")
    )
    duplicate_keys = materialize(duplicate_keys)
    unique_docs, _ = join_findings(docs, duplicate_keys.select(ROW_KEY), "left_anti")
    repeated_canonical_keys = duplicate_keys.filter("NOT is_duplicate").select(ROW_KEY)
    if repeated_canonical_keys.isEmpty():
        return unique_docs
    canonical_copies, key_col = join_findings(docs, repeated_canonical_keys, "inner")
    return unique_docs.union(canonical_copies.dropDuplicates([key_col]).drop(key_col))


def _compute_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> dict:
        shingles = weighted_shingles(texts, config.shingle_words)
        signatures = compute_signatures(shingles, config.bands * config.band_registers)
        keys = band_keys(signatures, config.bands).ravel()
        offsets = np.arange(len(texts) + 1) * config.bands
        return {
            "size": np.diff(shingles.offsets),
            "bands": to_list_array(offsets, keys),
        }

    sketch_udf = make_text_udf(sketch_batch, "size long, bands array<long>")
    sketches = keyed_texts(docs).select(*ROW_KEY, sketch_udf("text").alias("sketch"))
    return sketches.select(*ROW_KEY, "sketch.*").withColumn(
        "first_band", F.col("bands")[0]
    )


def _assign_clusters(
    docs: DataFrame, sketches: DataFrame, config: SimilarityConfig, how: str
) -> DataFrame:
    """Assign each row to a cluster. An inner join excludes singleton clusters."""
    nodes = materialize(
        sketches.groupBy(*_CONTENT_KEY, "size", "bands")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = connected_components(_find_verified_edges(docs, nodes, config))
    clustered = materialize(
        nodes.join(components.hint("merge"), "node", "left")
        .filter("component IS NOT NULL OR copies > 1")
        .select(
            "doc_id",
            *_CONTENT_KEY,
            "copies",
            F.coalesce("component", "node").alias("component"),
        )
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("is_unnamed"), *ROW_KEY)
    clusters = clustered.groupBy("component").agg(
        F.min(sort_key).alias("first"), F.sum("copies").alias("class_size")
    )
    by_content = join_skewed(
        clustered.drop("doc_id"), clusters, ["component"], "class_size"
    )
    rows = join_skewed(
        sketches.select("doc_id", *_CONTENT_KEY),
        by_content,
        _CONTENT_KEY,
        "copies",
        how,
    )
    canonical_key = F.coalesce("first", sort_key)
    return rows.select(
        *ROW_KEY,
        canonical_key["doc_id"].alias("class_id"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
        (~sort_key.eqNullSafe(canonical_key)).alias("is_duplicate"),
    )


def _find_verified_edges(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return verified edges that give the same components as verifying all pairs in each bucket."""
    candidates = materialize(_candidates(nodes, config))
    candidate_keys = candidates.select("node", *ROW_KEY)
    matched, findings_col = join_findings(
        docs.select("doc_id", "text"), candidate_keys, "inner"
    )
    texts = materialize(
        matched.select(f"{findings_col}.node", text_or_empty().alias("text")).distinct()
    )

    members = candidates.select(
        "node", "size", "standing", F.explode("buckets").alias("bucket")
    )
    centres = members.groupBy("bucket").agg(
        F.count("*").alias("n_members"), F.max("standing").alias("centre")
    )
    with_centres = join_skewed(members, centres, ["bucket"], "n_members")
    edges = materialize(
        _verify_candidates(_build_star_tiles(with_centres), texts, config)
    )

    # Label each node with the most central node it matched; the rest default to their own id.
    labels = edges.groupBy("dst").agg(F.max("standing")["node"])
    unresolved = _find_unresolved_members(
        with_centres.filter("n_members > 2"), labels, config
    )
    oversized = unresolved.filter("rows > 1")
    if not oversized.isEmpty():
        # Prune the probes in two linear passes before comparing each with its entire bucket.
        isolated = _find_isolated_nodes(
            texts.join(oversized.hint("merge"), "node", "left_semi"), config
        )
        is_prunable = F.expr("rows > 1 AND node = loner")
        remaining = materialize(
            unresolved.join(isolated.hint("merge"), is_prunable, "left_anti")
        )
        local_tiles = remaining.withColumn(
            "tile", F.xxhash64("bucket", _node_partition("columns"))
        )
        edges = edges.union(
            materialize(
                _verify_candidates(local_tiles.filter("rows > 1"), texts, config)
            )
        )
        unresolved = _find_unresolved_members(
            remaining, connected_components(edges), config
        )
    return edges.union(
        materialize(
            _verify_candidates(_build_remaining_tiles(unresolved), texts, config)
        )
    )


def _candidates(nodes: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the nodes that share ``buckets``, with a centrality score in ``standing``.

    Buckets are keyed by a hash of their members, which deduplicates identical buckets across bands.
    """
    banded = nodes.select("node", *ROW_KEY, "size", F.explode("bands").alias("band"))
    band_stats = banded.groupBy("band").agg(
        (F.count("*") - 1).alias("others"),
        _partition_count(F.sum("size"), config).alias("parts"),
        F.bit_xor(F.xxhash64("node")).alias("bucket"),
    )
    centrality = F.struct(
        F.sum("others").alias("others"), "node", F.max("parts").alias("parts")
    )
    return (
        join_skewed(banded, band_stats.filter("others > 0"), ["band"], "others")
        .groupBy("node", *ROW_KEY, "size")
        .agg(centrality.alias("standing"), F.collect_set("bucket").alias("buckets"))
    )


def _partition_count(n_shingles: Column, config: SimilarityConfig) -> Column:
    return F.ceil(n_shingles / config.tile_shingles)


def _node_partition(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _build_star_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that each compare a centre with one partition of its buckets' members."""
    endpoints = members.filter("node != centre.node").select(
        F.xxhash64("centre.node", _node_partition("centre.parts")).alias("tile"),
        F.posexplode(F.array("standing", "centre")).alias("end", "standing"),
    )
    return endpoints.selectExpr(
        "tile", "standing", "standing.node AS label", "end = 1 AS probes"
    )


def _build_remaining_tiles(unresolved: DataFrame) -> DataFrame:
    """Build a tile for every (probe partition, member partition) pair in each bucket."""

    def partition_ids(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    def assign_tile(row: Column, column: Column) -> Column:
        is_probe = F.col("probes") & (row == _node_partition("rows"))
        return F.struct(
            F.xxhash64("bucket", row, column).alias("tile"), is_probe.alias("probes")
        )

    column_tiles = F.transform(
        partition_ids("rows"), lambda row: assign_tile(row, _node_partition("columns"))
    )
    row_tiles = F.transform(
        partition_ids("columns"),
        lambda column: assign_tile(_node_partition("rows"), column),
    )
    assignments = F.when(F.col("probes"), F.concat(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return unresolved.select("standing", "label", F.inline(assignments))


def _find_unresolved_members(
    members: DataFrame, labels: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the members of buckets that have more than one label.

    ``labels`` maps nodes to a node they are connected to. Members outside the label with the most
    shingles are flagged as ``probes``. Each bucket's probes are split into ``rows`` partitions, and
    all of its members into ``columns`` partitions.
    """
    labelled = members.join(labels.toDF("node", "hub").hint("merge"), "node", "left")
    label = F.coalesce("hub", "node").alias("label")
    members = materialize(labelled.select("node", "size", "standing", "bucket", label))
    label_sizes = members.groupBy("bucket", "label").agg(F.sum("size").alias("size"))
    bucket_stats = label_sizes.groupBy("bucket").agg(
        F.max(F.struct("size", "label"))["label"].alias("heaviest"),
        _partition_count(F.sum("size") - F.max("size"), config).alias("rows"),
        _partition_count(F.sum("size"), config).alias("columns"),
    )
    unresolved = join_skewed(
        members, bucket_stats.filter("rows > 0"), ["bucket"], "columns"
    )
    return unresolved.withColumn("probes", F.col("label") != F.col("heaviest"))


def _find_isolated_nodes(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Find nodes with too much weight on unique shingles to match any other node in ``texts``.

    This prunes, in linear time, large buckets whose members only share a common passage.
    """

    def count_shingles(rows: pa.RecordBatch, batch_texts: pa.Array) -> dict:
        hashes, weights, offsets = weighted_shingles(batch_texts, config.shingle_words)
        hashes, first_idx, counts = np.unique(
            hashes, return_index=True, return_counts=True
        )
        node_ids = rows["node"].take(expand_groups(np.diff(offsets))[0][first_idx])
        return {
            "hash": hashes.view(np.int64),
            "n": counts,
            "node": node_ids,
            "share": weights[first_idx],
        }

    shingles = flat_map_texts(
        texts, count_shingles, "hash long, n long, node long, share double"
    )
    shingle_stats = shingles.groupBy("hash").agg(
        F.sum("n").alias("n"),
        F.min("node").alias("loner"),
        F.min("share").alias("share"),
    )
    unique_weights = (
        shingle_stats.filter("n = 1")
        .groupBy("loner")
        .agg(F.sum("share").alias("share"))
    )
    return unique_weights.filter(
        F.col("share") > 1 - config.threshold + _ROUNDING_TOLERANCE
    ).select("loner")


class _TileMember(NamedTuple):
    tile: int
    node: int
    others: int
    label: int
    probes: bool
    hashes: np.ndarray
    shares: np.ndarray


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare each tile's probes with all of its members and return edges that merge clusters."""
    schema = arrow_schema(_EDGE_SCHEMA)

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[_TileMember]:
        for rows, batch_texts in iter_row_slices(batches):
            hashes, weights, offsets = weighted_shingles(
                batch_texts, config.shingle_words
            )
            for row, i, j in zip(
                to_python_rows(rows.drop_columns("text")), offsets, offsets[1:]
            ):
                yield _TileMember(**row, hashes=hashes[i:j], shares=weights[i:j])

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = (
            {"src": src.node, "dst": dst.node, "standing": (src.others, src.node)}
            for _, tile in itertools.groupby(
                iter_members(batches), lambda member: member.tile
            )
            for src, dst in _spanning_edges(
                list(tile), config.threshold - _ROUNDING_TOLERANCE
            )
        )
        while chunk := list(itertools.islice(edges, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    # A large cluster's centre can be in any number of tiles, so keep one row per assignment.
    assignments = tiles.select(
        "standing.node", "tile", "standing.others", "label", "probes"
    ).distinct()
    with_texts = assignments.join(texts.hint("merge"), "node")
    return (
        with_texts.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(emit_edges, _EDGE_SCHEMA)
    )


def _spanning_edges(
    tile: list[_TileMember], threshold: float
) -> Iterator[tuple[_TileMember, _TileMember]]:
    vocab, shingle_ids = np.unique(
        np.concatenate([m.hashes for m in tile]), return_inverse=True
    )
    weights = np.concatenate([member.shares for member in tile])
    offsets = counts_to_offsets([len(member.hashes) for member in tile])
    labels = np.array([member.label for member in tile])
    for i, probe in enumerate(tile):
        if not probe.probes or (labels == labels[i]).all():
            continue
        probe_vector = np.zeros(len(vocab))
        probe_vector[shingle_ids[offsets[i] : offsets[i + 1]]] = probe.shares
        probe_weights = probe_vector[shingle_ids]
        # Treating all shared shingles as one gives an upper bound on the similarity.
        x = np.add.reduceat(probe_weights, offsets[:-1])
        y = np.add.reduceat(weights * (probe_weights > 0), offsets[:-1])
        is_candidate = (x * y > threshold * (x + y - x * y)) & (labels != labels[i])
        for j in np.flatnonzero(is_candidate):
            if labels[j] != labels[i]:
                overlap = probe_weights[offsets[j] : offsets[j + 1]]
                if (
                    probability_jaccard(
                        overlap[overlap > 0], tile[j].shares[overlap > 0]
                    )
                    >= threshold
                ):
                    labels[labels == labels[j]] = labels[i]
                    yield probe, tile[j]
