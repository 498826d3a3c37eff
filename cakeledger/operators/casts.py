"""Casts that tell how many values they lost, counted while the result is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def count_casts(df: DataFrame, texts: dict[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` with counters on its typed columns, given the source text of each.

    The counters fill when the returned DataFrame is first computed, for instance by its
    write; no pass of its own is needed. ``cast_losses`` reads them.
    """
    seen = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    for number, (column, text) in enumerate(texts.items()):
        metrics += [F.count(text).alias(f"given_{number}"),
                    F.count_if(text.isNotNull() & F.col(column).isNull()).alias(f"lost_{number}")]
    return df.observe(seen, *metrics), seen


def cast_losses(seen: Observation, texts: dict[str, Column]) -> list[tuple[str, int, int, int]]:
    """(column, rows, given texts, texts that did not fit the type) after the counted write."""
    counts = seen.get
    return [(column, counts.get("rows", 0), counts.get(f"given_{number}", 0), counts.get(f"lost_{number}", 0))
            for number, column in enumerate(texts)]
