"""Connected components of a graph of any size."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skygauge.session import (
    materialize,
    materialize_with_aggregate,
    register_module_by_value,
)

register_module_by_value(__name__)

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each ``node`` of the ``src``-``dst`` edges with the minimum ID in its ``component``.

    Each task finds local components within chunks of its partition. Conflicting roots assigned
    to a node by different chunks form the edges of a much smaller graph, which is solved
    recursively until it fits in one chunk. Edges are range-partitioned, so convergence is fastest
    when adjacent nodes have similar IDs.
    """

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        return map(_find_component_roots, _iter_chunks(batches, edges_per_chunk))

    id_type = edges.schema["src"].dataType.simpleString()
    partitioned_edges = (
        edges.select("src", "dst")
        .repartitionByRange("src", "dst")
        .sortWithinPartitions("src")
    )
    local_roots = materialize(
        partitioned_edges.mapInPandas(
            find_local_components, f"node {id_type}, root {id_type}"
        )
    )
    min_roots = local_roots.groupBy("node").agg(F.min("root").alias("component"))
    conflict_edges = (
        local_roots.join(min_roots, "node")
        .where(F.col("root") != F.col("component"))
        .select(F.col("component").alias("src"), F.col("root").alias("dst"))
        .distinct()
    )
    conflict_edges, n_conflicts = materialize_with_aggregate(
        conflict_edges, F.count("*")
    )
    if not n_conflicts:
        return min_roots
    if n_conflicts <= edges_per_chunk:
        resolved_roots = conflict_edges.repartition(1).mapInPandas(
            find_local_components, local_roots.schema
        )
    else:
        resolved_roots = connected_components(conflict_edges, edges_per_chunk)
    merged = min_roots.join(
        resolved_roots.toDF("component", "merged"), "component", "left"
    )
    return materialize(
        merged.select("node", F.coalesce("merged", "component").alias("component"))
    )


def _iter_chunks(
    batches: Iterator[pd.DataFrame], chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= chunk_size:
            yield pd.concat(buffer)
            buffer = []
    if buffer:
        yield pd.concat(buffer)


def _find_component_roots(edges: pd.DataFrame) -> pd.DataFrame:
    codes, nodes = pd.factorize(pd.concat([edges["src"], edges["dst"]]), sort=True)
    src, dst = np.split(codes, 2)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})
