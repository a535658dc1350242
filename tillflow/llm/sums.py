"""Distributed summation of per-partition vectors, without collecting them all on one node."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.arrays import Batches


def sum_over_tasks(
    df: DataFrame, partition_fn: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition's batches and sum the resulting integer vectors."""

    def to_sparse_entries(batches: Batches) -> Batches:
        vector = partition_fn(batches)
        nonzero_indices = np.flatnonzero(vector)
        yield pa.record_batch(
            {"index": nonzero_indices, "value": vector[nonzero_indices]}
        )

    grouped = df.mapInArrow(to_sparse_entries, "index long, value long").groupBy(
        "index"
    )
    summed = grouped.agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size, np.int64)
    total[summed["index"].to_numpy()] = summed["value"].to_numpy()
    return total
