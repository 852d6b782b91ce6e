"""Sums of one vector per batch over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(rows: DataFrame, size: int, compute: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of `compute(batch)`, a vector of `size` numbers, over all rows.

    A task returns the places of its own sum that are not 0, and Spark adds them up: the driver gets one row a place.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            total += compute(batch)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "value"])

    sums = rows.mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros(size)
    out[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return out
