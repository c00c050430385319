"""Fixed-size bit filters of hash values, built by Spark and shipped to every task.

A filter has ``2 ** bits`` places whatever the number of values, so its size on
the driver and in a broadcast is bounded. It never misses a value; a crowded
filter only lets more strangers pass, which later exact steps drop.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def build_filter(values: DataFrame, column: str, bits: int) -> Broadcast:
    """Broadcast the filter of a long column, as an array of 64-bit words."""
    place = F.shiftrightunsigned(column, 64 - bits)
    words = (values.groupBy(F.shiftright(place, 6).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))"))
                  .alias("mask")).toArrow())
    table = np.zeros(1 << (bits - 6), np.uint64)
    table[words.column("word").to_numpy()] = words.column("mask").to_numpy().view(np.uint64)
    return values.sparkSession.sparkContext.broadcast(table)


def passes(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the (unsigned) hashes may be among the filter's values."""
    place = hashes >> np.uint64(64 - 6 - int(len(table)).bit_length() + 1)
    return table[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1) == 1
