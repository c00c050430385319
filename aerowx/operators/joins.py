"""Join helpers: broadcasting only sides of a measured, bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Estimated size below which a side is shipped to every task instead of
# shuffling the fact table.
BROADCAST_BYTES = 512 * 1024 * 1024
_TEXT_BYTES = 32
_OTHER_BYTES = 8


def row_bytes(schema: T.StructType) -> int:
    """A rough size of one row in memory without the elements of its arrays: text columns count 32 bytes, others 8."""
    return 16 + sum(_TEXT_BYTES if isinstance(f.dataType, T.StringType) else _OTHER_BYTES for f in schema.fields)


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Whether ``df`` is small enough to broadcast: its row count times its row size, and the elements of its arrays.

    Both are plain aggregates, so every task adds up its own rows and no row
    moves.
    """
    lengths = [F.coalesce(F.array_size(f.name), F.lit(0)) for f in df.schema.fields if isinstance(f.dataType, T.ArrayType)]
    size = df.agg(F.count(F.lit(1)).alias("rows"), F.sum(sum(lengths, F.lit(0))).alias("elements")).first()
    return size["rows"] * row_bytes(df.schema) + (size["elements"] or 0) * _OTHER_BYTES <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it fits.

    A larger side is left to the planner (sort-merge join with adaptive skew
    splitting). The side is computed for the count and again for the join, so
    store a costly one first.
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df
