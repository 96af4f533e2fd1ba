"""Compute connected components for many independent graphs at once.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014), which need few iterations even for long chains and never increase
the edge count. Between iterations, each task also runs union-find on its own partition in bounded
batches, which resolves most small components early.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from editatlas.operators.joins import skew_aware_join
from editatlas.runtime import materialize

LINKS_PER_BATCH = 1_000_000


def connected_components(
    edges: DataFrame, group_keys: Sequence[str] = (), batch_size: int = LINKS_PER_BATCH
) -> DataFrame:
    """Return ``(*group_keys, node, root)`` for each non-root node in the edges ``(a, b)``.

    ``root`` is the component's smallest node. Each value of ``group_keys`` is a separate graph.
    """
    ordered_endpoints = ("greatest(a, b) AS node", "least(a, b) AS root")
    links = edges.where("a != b").selectExpr(*group_keys, *ordered_endpoints)
    while True:
        links = materialize(
            _merge_within_partitions(links.distinct(), group_keys, batch_size)
        )
        if _has_converged(links, group_keys):
            return links
        links = _run_small_star(materialize(_large_star(links, group_keys)), group_keys)


def with_component(
    nodes: DataFrame, node_column: str, edges: DataFrame, group_keys: Sequence[str] = ()
) -> DataFrame:
    """Add ``component``, the smallest node in each node's component (itself if isolated)."""
    roots = connected_components(edges, group_keys).withColumnRenamed(
        "node", node_column
    )
    return nodes.join(roots, [*group_keys, node_column], "left").selectExpr(
        *nodes.columns, f"coalesce(root, {node_column}) AS component"
    )


def _has_converged(links: DataFrame, group_keys: Sequence[str]) -> bool:
    """Return whether every node has exactly one root and no root has a parent."""
    return (
        links.selectExpr(*group_keys, "stack(2, node, 1, root, 0) AS (member, is_leaf)")
        .groupBy(*group_keys, "member")
        .agg(F.expr("max(is_leaf) = 1 AND count(*) > 1 AS unsettled"))
        .where("unsettled")
        .isEmpty()
    )


def _min_root_per_node(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    return links.groupBy(*group_keys, "node").agg(F.expr("min(root) AS lowest"))


def _large_star(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots = _min_root_per_node(links, group_keys).withColumnRenamed("node", "root")
    joined = skew_aware_join(links, min_roots, [*group_keys, "root"], "left")
    return joined.selectExpr(*group_keys, "node", "coalesce(lowest, root) AS root")


def _run_small_star(links: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = skew_aware_join(
        links, _min_root_per_node(links, group_keys), [*group_keys, "node"]
    )
    return joined.selectExpr(
        *group_keys, "if(root = lowest, node, root) AS node", "lowest AS root"
    )


def _merge_within_partitions(
    links: DataFrame, group_keys: Sequence[str], batch_size: int
) -> DataFrame:
    node_keys = [*group_keys, "node"]

    def union_find(batch: pd.DataFrame) -> pd.DataFrame:
        endpoints = pd.concat(
            [batch[node_keys], batch.assign(node=batch["root"])[node_keys]]
        )
        node_indices = endpoints.groupby(node_keys, sort=True).ngroup().to_numpy()
        nodes = endpoints.iloc[np.unique(node_indices, return_index=True)[1]]
        a, b = np.split(node_indices, 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        return nodes.assign(root=nodes["node"].to_numpy()[root])[
            root != np.arange(len(nodes))
        ]

    def merge_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buffer: list[pd.DataFrame] = []
        for chunk in chunks:
            for start in range(0, len(chunk), batch_size):
                buffer.append(chunk.iloc[start : start + batch_size])
                if sum(map(len, buffer)) >= batch_size:
                    yield union_find(pd.concat(buffer, ignore_index=True))
                    buffer = []
        if buffer:
            yield union_find(pd.concat(buffer, ignore_index=True))

    return links.mapInPandas(merge_partition, links.schema)
