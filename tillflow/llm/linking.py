"""Connected components over links between integer ids, with map-side contraction."""

from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillflow.llm.arrays import Batches
from tillflow.operators.components import component_roots

LINK_SCHEMA = "node long, root long"

# Number of links a task contracts at once, and the rough equivalent in default-size Arrow batches.
LINKS_PER_TASK, _BATCHES_AT_ONCE = 1_000_000, 128


def to_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Link each non-root ``node`` directly to ``root``, the smallest id in its component."""
    ids, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(ids))
    edges = edges.reshape(2, -1)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    is_non_root = parent != np.arange(len(ids))
    return pa.record_batch({"node": ids[is_non_root], "root": ids[parent[is_non_root]]})


def _contract_links(batches: Batches) -> Batches:
    for chunk in batched(batches, _BATCHES_AT_ONCE):
        links = pa.Table.from_batches(chunk)
        yield to_star_links(links["node"].to_numpy(), links["root"].to_numpy())


def find_roots(links: DataFrame, links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """Return each non-root ``node`` with its ``root``. The links should be materialized.

    Contracting a bounded number of links per task saves iterations of the distributed algorithm.
    """
    contracted = links.coalesce(links.count() // links_per_task + 1).mapInArrow(
        _contract_links, LINK_SCHEMA
    )
    return component_roots(contracted, "node", "root")
