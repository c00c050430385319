"""Stacking tables that share a layout."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_all(frames: list[DataFrame], by_name: bool = False) -> DataFrame:
    """UNION ALL of ``frames``: duplicates stay; columns match by position unless ``by_name``.

    By position, the result takes the first frame's column names, as
    appending files of one layout does.
    """
    if not frames:
        raise ValueError("union_all needs at least one frame")
    if by_name:
        return reduce(lambda a, b: a.unionByName(b), frames)
    return reduce(lambda a, b: a.union(b), frames)
