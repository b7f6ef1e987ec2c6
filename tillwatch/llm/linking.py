"""Connected components, with most edges contracted within each partition before any shuffle."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwatch.llm.tasks import arrow_layout, record_batch
from tillwatch.operators.components import find_connected_components
from tillwatch.sources.scratch import materialize

_EDGE_SCHEMA = "node long, hub long"


def connected_components(
    edges_df: DataFrame, n_edges: int, links_per_task: int = 500_000
) -> DataFrame:
    """Map each ``node`` to its ``hub``, the smallest node id in its component. Hubs themselves get no row.

    ``edges_df`` is a materialised table of about ``n_edges`` rows, ideally with related edges co-located. Edges are
    contracted locally into star graphs, ``links_per_task`` at a time, then merged by ``find_connected_components``.
    """
    coalesced_df = edges_df.select("node", "hub").coalesce(
        max(1, math.ceil(n_edges / links_per_task))
    )
    star_edges_df = coalesced_df.mapInArrow(
        partial(_contract_edges, arrow_layout(_EDGE_SCHEMA), links_per_task),
        _EDGE_SCHEMA,
    )
    return find_connected_components(materialize(star_edges_df))


def _contract_edges(
    layout: pa.Schema, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    edges = np.zeros((2, 0), np.int64)
    for batch in batches:
        edges = np.concatenate(
            [edges, [batch["node"].to_numpy(), batch["hub"].to_numpy()]], axis=1
        )
        while edges.shape[1] > limit:
            yield _build_star_edges(layout, edges[:, :limit])
            edges = edges[:, limit:]
    yield _build_star_edges(layout, edges)


def _build_star_edges(layout: pa.Schema, edges: np.ndarray) -> pa.RecordBatch:
    nodes, (left, right) = np.unique(edges, return_inverse=True)
    parents = np.arange(len(nodes))
    while (is_unmerged := left != right).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        left, right = parents[left], parents[right]
    is_non_root = parents != np.arange(len(nodes))
    return record_batch(layout, [nodes[is_non_root], nodes[parents[is_non_root]]])
