"""Places around the circle that keep strong partners close together."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRANGED = "graph_id long, idx int, place int, length long, saved_length long"


def steps_apart(n: int) -> np.ndarray:
    """The number of steps between every two of n places on a circle, the shorter way round."""
    apart = np.abs(np.subtract.outer(np.arange(n), np.arange(n)))
    return np.minimum(apart, n - apart)


def arrange(weights: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Exchange two nodes' places, the best pair first, until no exchange makes the links shorter.

    Starts from the saved order, so the result is never longer. Each exchange shortens the
    total, a whole number, so the search ends. Returns the places and both lengths.
    """
    n = len(weights)
    links = weights + weights.T
    np.fill_diagonal(links, 0)
    steps = steps_apart(n)
    place = np.arange(n)
    saved = length = int((links * steps).sum()) // 2
    while n > 1:
        apart = steps[np.ix_(place, place)]
        cost = links @ apart  # cost[i, j]: node i's links if it stood where j stands
        own = np.diag(cost)
        gain = own[:, None] + own[None, :] - cost - cost.T - 2 * links * apart
        i, j = np.unravel_index(np.argmax(gain), gain.shape)
        if gain[i, j] <= 0:
            break
        place[[i, j]] = place[[j, i]]
        length -= int(gain[i, j])
    return place, length, saved


def arranged_nodes(rows: DataFrame) -> DataFrame:
    """A place for every node of each weight matrix (graph_id, i, vector, n).

    A graph is one saved document, so its matrix came in one row and fits one task.
    """

    def arranged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for graph_id, matrix in zip(batch["graph_id"], batch["matrix"], strict=True):
                place, length, saved = arrange(np.array([row["vector"] for row in matrix], dtype=np.int64))
                yield pd.DataFrame(
                    {"graph_id": graph_id, "idx": np.arange(len(place)), "place": place, "length": length, "saved_length": saved}
                )

    matrices = rows.groupBy("graph_id").agg(F.array_sort(F.collect_list(F.struct("i", "vector"))).alias("matrix"))
    return matrices.mapInPandas(arranged, ARRANGED)
