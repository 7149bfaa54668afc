"""Latest record per key: log compaction and point-in-time state.

Both reduce a keyed change topic to one record per key with a ``max_by``
aggregate, which Spark computes partially on the map side before the
shuffle, so a hot key costs one partial row per task instead of all its
records in one place. Deletions (null values) win like any other record and
then remove the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[Column | str], order: Sequence[str],
                   keep: Sequence[str]) -> DataFrame:
    """For each key, the ``keep`` columns of the row with the greatest ``order``.

    ``keys`` may be expressions; they must be aliased. Ties on ``order`` keep
    any one of the tied rows, which is exact when tied rows are copies (with
    one ordering column, each kept column is picked on its own, so tied rows
    must be copies).
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    if len(order) == 1:
        # One ordering column: one max_by per kept column. With fixed-width
        # types these run as hash aggregates.
        picked = [F.max_by(F.col(c), F.col(order[0])).alias(c) for c in keep]
        return df.groupBy(*key_cols).agg(*picked)
    picked = F.max_by(F.struct(*[F.col(c) for c in keep]), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*key_cols).agg(picked.alias("_latest"))
    return out.select(*[c for c in out.columns if c != "_latest"], "_latest.*")
