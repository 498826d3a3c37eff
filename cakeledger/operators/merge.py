"""Keyed upsert and deletion on a current-state table, as DataFrame plans.

Without a transactional table format the merged table is computed as a new
DataFrame and written to a new folder; the caller repoints the table at it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Batches known to have at most so many rows are broadcast, so that stored rows of other keys skip the shuffle.
BROADCAST_ROWS = 2_000_000


def _window_merge(stored: DataFrame, batch: DataFrame, keys: list[str], seq: str, batch_order: list[str]) -> DataFrame:
    cols = stored.columns
    ties = [f"_t{i}" for i in range(len(batch_order))]
    both = (stored.select(*cols, F.lit(0).alias("_src"), *[F.lit(None).alias(t) for t in ties])
            .unionByName(batch.select(*cols, F.lit(1).alias("_src"),
                                      *[F.col(c).alias(t) for c, t in zip(batch_order, ties)])))
    w = Window.partitionBy(*keys)
    order = [F.col(seq).desc_nulls_last(), F.col("_src").desc(), *[F.col(t).desc_nulls_last() for t in ties],
             F.xxhash64(*[F.col(c) for c in cols]).desc()]
    ranked = (both
              .withColumn("_has_batch", F.max("_src").over(w))
              .withColumn("_rank", F.row_number().over(w.orderBy(*order))))
    return ranked.filter((F.col("_has_batch") == 0) | (F.col("_rank") == 1)).select(*cols)


def upsert_latest(stored: DataFrame, batch: DataFrame, key: str | list[str] = "order_id", seq: str = "updated_at",
                  batch_order: list[str] | None = None, batch_rows_bound: int | None = None) -> DataFrame:
    """Merge ``batch`` into ``stored``; the source wins unless older.

    * Stored rows of keys not in the batch are kept unchanged, duplicates included.
    * For each batch key exactly one row remains: the newest batch row (by ``seq``,
      then the ``batch_order`` columns, larger first) when its ``seq`` is at least the latest stored ``seq`` of
      that key (or the key is new), else the stored row with the latest ``seq``.  A
      matched row is replaced whole.

    The batch need not be reduced first: one window partitioned by ``key`` over the
    union of both sides picks the winner, so the merge costs a single shuffle. ``key`` may
    name several columns, in which NULLs are equal. A caller that knows how many rows the
    batch has at most passes ``batch_rows_bound``: the keys of a small batch are broadcast,
    and stored rows of other keys stay unshuffled. Applying the same batch again changes
    nothing.
    """
    batch_order = batch_order or []
    keys = [key] if isinstance(key, str) else list(key)
    if batch_rows_bound is not None and batch_rows_bound <= BROADCAST_ROWS:
        known = F.broadcast(batch.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct())
        same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys])
        return stored.join(known, same, "left_anti").unionByName(
            _window_merge(stored.join(known, same, "left_semi"), batch, keys, seq, batch_order))
    return _window_merge(stored, batch, keys, seq, batch_order)


def delete_by_key(stored: DataFrame, notices: DataFrame, key: str = "order_id") -> DataFrame:
    """Rows of ``stored`` whose key appears in no notice; repeats delete once."""
    return stored.join(notices.select(key).filter(F.col(key).isNotNull()), key, "left_anti").select(*stored.columns)

