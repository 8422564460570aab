"""Differences between two versions of a keyed list (for example two published snapshots)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDED, REMOVED, CHANGED = "added", "removed", "changed"


def list_delta(previous: DataFrame, current: DataFrame,
               keys: Sequence[str] = ("TIPO", "ID")) -> DataFrame:
    """Rows added, removed or changed from previous to current, by key.

    One full outer join on the key (one shuffle of each side). A row is
    changed when any other column differs, NULL equal to NULL; the comparison
    is exact, with no hashing. Unchanged rows are left out. Output: the key,
    change, and the other columns as they are now (as they were, for removed
    rows).
    """
    keys = list(keys)
    others = [c for c in current.columns if c not in keys]
    prev = previous.select(*keys, F.struct(*others).alias("_before"))
    cur = current.select(*keys, F.struct(*others).alias("_after"))
    joined = prev.join(cur, on=keys, how="full")
    change = (F.when(F.col("_before").isNull(), F.lit(ADDED))
              .when(F.col("_after").isNull(), F.lit(REMOVED))
              .when(~F.col("_before").eqNullSafe(F.col("_after")), F.lit(CHANGED)))
    row = F.coalesce(F.col("_after"), F.col("_before"))
    return (joined.withColumn("change", change).filter(F.col("change").isNotNull())
            .select(*keys, "change", *[row[c].alias(c) for c in others]))
