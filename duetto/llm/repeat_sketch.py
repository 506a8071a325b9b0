"""A count-min prefilter for repeated windows: which windows may occur more than once?

Every window of a sequence is represented by its anchor, the run with the smallest hash
among the runs of RUN items in it. Equal windows have equal anchors, so a window occurs at
most as often as its anchor: counting anchors, of which there are several times fewer than
windows, overestimates and never misses. Each task counts its anchors by cell of the sketch,
Spark adds the partitions' counts, and the cells counted at least twice form a bitmap of
fixed size that is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duetto.llm.arrays import small_batches

#: Cells of the sketch; the bitmap takes an eighth of this in bytes, whatever the input.
CELL_BITS = 27
_SLICE_BITS = 15


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every width consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        x = np.minimum(x[: len(x) - step], x[step:])
        have += step
    return x


def cells(anchors: np.ndarray) -> np.ndarray:
    return (anchors * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def repeated_cells(texts: DataFrame, runs_of: Callable[[pa.Array], Iterator[np.ndarray]], span: int) -> np.ndarray:
    """The bitmap of sketch cells counted twice or more over the one text column of texts.

    runs_of yields, per text, the hashes of its runs; a window holds span runs.
    """
    return counted_cells(texts, runs_of, span)[0]


def counted_cells(
    texts: DataFrame, runs_of: Callable[[pa.Array], Iterator[np.ndarray]], span: int, crowd: int = 1 << 62
) -> tuple[np.ndarray, np.ndarray]:
    """The bitmap of repeated_cells, and the sorted cells that were counted more than crowd times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [np.zeros(0, np.int64)]
            for runs in runs_of(batch.column(0)):
                if len(runs) >= span:
                    lowest = sliding_min(runs, span)
                    padded = np.concatenate([np.zeros(span - 1, np.uint64), lowest, np.zeros(span - 1, np.uint64)])
                    highest = ~sliding_min(~padded, span)
                    found.append(cells(runs[runs == highest]))
            cell, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell.astype(np.int32)), pa.array(n)], ["cell", "n"])

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(1 << _SLICE_BITS, dtype=bool)
        bits[part["cell"].to_numpy() & ((1 << _SLICE_BITS) - 1)] = True
        crowded = part["cell"].to_numpy()[part["n"].to_numpy() > crowd].astype(np.int64)
        slice_of = int(part["cell"].iloc[0]) >> _SLICE_BITS
        return pd.DataFrame({"slice": [slice_of], "bits": [np.packbits(bits).tobytes()], "crowded": [crowded.tobytes()]})

    counted = texts.mapInArrow(count, "cell int, n bigint").groupBy("cell").agg(F.sum("n").alias("n")).filter("n > 1")
    slices = counted.groupBy(F.shiftright("cell", _SLICE_BITS)).applyInPandas(pack, "slice int, bits binary, crowded binary")
    bitmap = np.zeros((1 << CELL_BITS - _SLICE_BITS, 1 << _SLICE_BITS - 3), dtype=np.uint8)
    crowded = [np.zeros(0, np.int64)]
    for at, bits, cell in slices.toPandas().itertuples(index=False):
        bitmap[at] = np.frombuffer(bits, np.uint8)
        crowded.append(np.frombuffer(cell, np.int64))
    return bitmap.ravel(), np.sort(np.concatenate(crowded))


def marked(bitmap: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """True for the anchors that may occur more than once."""
    at = cells(anchors)
    return (bitmap[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
