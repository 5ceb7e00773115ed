"""Set operations over result fragments."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns missing from a fragment are NULL; duplicates kept."""
    if not frames:
        raise ValueError("no fragments to union")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def split_by_keys(rows: DataFrame, keys: DataFrame, names: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose columns ``names`` are among ``keys``, and the others; NULL equals NULL."""
    keys = keys.select(*[F.col(n).alias(f"_{n}") for n in names]).distinct()
    same = reduce(and_, [F.col(n).eqNullSafe(F.col(f"_{n}")) for n in names])
    return rows.join(keys, same, "left_semi"), rows.join(keys, same, "left_anti")
