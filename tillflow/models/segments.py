"""K-means segmentation of orders by size, value and time of day."""

import logging
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit

from tillflow.functions import measures
from tillflow.functions.clock import second_of_day
from tillflow.sources.lake import Lake, SnapshotTable

log = logging.getLogger(__name__)

FEATURES = ("ln(units)", "ln(revenue)", "double(second_of_day)")

# Initial centroids come from a histogram with cells 0.25 standard deviations wide, clipped at five
# standard deviations. This caps it at 41 ** 3 cells regardless of the number of orders.
_CELLS_PER_DEVIATION = 4
_MAX_CELL_INDEX = 20
_NUM_RESTARTS = 8

_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.01

# Floating-point sums vary slightly with row order. Rounding keeps reruns reproducible.
_DIGITS = 9

_MODEL_SCHEMA = {
    "centre": "array<double>",
    "spread": "array<double>",
    "means": "array<array<double>>",
}


def order_features(lines: DataFrame) -> DataFrame:
    """Aggregate features for each order with positive units and revenue and a valid time."""
    return (
        lines.filter("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            measures.units(),
            measures.revenue(),
            F.min(second_of_day("order_time")).alias("second_of_day"),
        )
        .filter("units > 0 AND revenue > 0 AND second_of_day IS NOT NULL")
    )


@dataclass(frozen=True)
class Segments:
    """K-means model: per-feature mean and standard deviation, and the standardised centroids."""

    centre: list[float]
    spread: list[float]
    means: list[list[float]]

    def scaled(self) -> list[str]:
        """Return SQL expressions for the standardised features. Constant features map to 0."""
        return [
            f"({feature} - {mean}D) / {stddev}D" if stddev else "0D"
            for feature, mean, stddev in zip(FEATURES, self.centre, self.spread)
        ]

    def nearest(self) -> Column:
        """Return a ``segment`` column with the index of each order's nearest centroid."""
        distances = (
            " + ".join(
                f"pow({value} - {coord}D, 2)"
                for value, coord in zip(self.scaled(), centroid)
            )
            for centroid in self.means
        )
        candidates = (
            f"struct({d} AS distance, {i} AS segment)" for i, d in enumerate(distances)
        )
        return F.expr(f"array_min(array({', '.join(candidates)})).segment AS segment")

    def assign(self, features: DataFrame) -> DataFrame:
        """Add the predicted ``segment`` to the order features."""
        return features.select("*", self.nearest())

    def save(self, lake: Lake) -> None:
        """Save the model, replacing the previous one."""
        fields = (lit(getattr(self, name)).alias(name) for name in _MODEL_SCHEMA)
        _model_table(lake).replace(lake.spark.range(1, numPartitions=1).select(*fields))

    @classmethod
    def load(cls, lake: Lake) -> "Segments":
        """Load the most recently saved model."""
        return cls(*_model_table(lake).read().first())


def _model_table(lake: Lake) -> SnapshotTable:
    return SnapshotTable(lake, "models", "order_segments", _MODEL_SCHEMA)


def _initial_centroids(cells: np.ndarray, counts: np.ndarray, k: int) -> np.ndarray:
    """Pick the best of several seeded k-means runs on the histogram to avoid poor local optima."""
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(_NUM_RESTARTS):
        centroids = rng.choice(
            cells, k, replace=len(cells) < k, p=counts / counts.sum()
        )
        for _ in range(_MAX_ITERATIONS):
            distances = ((cells[:, None] - centroids) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            previous = centroids.copy()
            for segment in np.unique(labels):
                mask = labels == segment
                centroids[segment] = np.average(
                    cells[mask], axis=0, weights=counts[mask]
                )
            if np.array_equal(centroids, previous):
                break
        runs.append((counts @ distances.min(axis=1), centroids))
    return min(runs, key=lambda run: run[0])[1]


def fit_segments(features: DataFrame, k: int = 4) -> Segments:
    """Fit k-means on materialized order features. The result is independent of partitioning.

    Each iteration assigns orders to their nearest centroid and recomputes the centroids in a single
    aggregation, until convergence or the iteration limit.
    """
    moments = (
        f"array({', '.join(f'round(coalesce({func}({expr}), 0), {_DIGITS})' for expr in FEATURES)})"
        for func in ("avg", "stddev_pop")
    )
    model = Segments(
        *features.selectExpr(*moments).first(), means=[[0.0] * len(FEATURES)] * k
    )

    indices = (f"rint({expr} * {_CELLS_PER_DEVIATION})" for expr in model.scaled())
    clipped = (
        f"int(least(greatest({i}, -{_MAX_CELL_INDEX}), {_MAX_CELL_INDEX}))"
        for i in indices
    )
    histogram = np.array(
        sorted(features.groupBy(*map(F.expr, clipped)).count().collect())
    )
    if not histogram.size:
        return model
    centroids = _initial_centroids(
        histogram[:, :-1] / _CELLS_PER_DEVIATION, histogram[:, -1], k
    )
    model = replace(model, means=sorted(centroids.round(_DIGITS).tolist()))

    centroid_agg = array(
        *(F.expr(f"round(avg({expr}), {_DIGITS})") for expr in model.scaled())
    )
    for _ in range(_MAX_ITERATIONS):
        updated = dict(features.groupBy(model.nearest()).agg(centroid_agg).collect())
        previous = model.means
        model = replace(model, means=[updated.get(i, previous[i]) for i in range(k)])
        if np.allclose(model.means, previous, rtol=0, atol=_CONVERGENCE_TOLERANCE):
            return model
    log.warning(
        "the means of the segments had not settled after %d passes", _MAX_ITERATIONS
    )
    return model
