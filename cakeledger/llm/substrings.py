"""Long word runs that an earlier text holds too, by seed and extend.

1. Seeds: of every few neighbouring starts, the one whose next words have the smallest hash is
   an anchor. Two texts that share a run of the asked length share one of its anchors.
2. Texts are joined on their anchors, each with the earliest text that holds the same one.
   Anchors overlap, so matching neighbours make one longer match.
3. A match is extended word by word both ways, up to where the texts differ or another anchor's
   match goes on; those of the asked length are kept, and together make the maximal repeats.
4. The earliest holder of an anchor need not share the most with every other one. Where an
   anchor has more holders and a run around it is still unmatched, the whole run is the seed:
   texts that share it match over its full length by definition.

A very common anchor meets one partner per text, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cakeledger.llm.storage import stored
from cakeledger.llm.words import Words, run_hashes, split_words

#: A key with more than one in so many rows is hot. There can't be more hot keys than this.
HOT_SHARE = 1000
_PLACE_BITS = np.uint64(24)


def join_one_side(rows: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` joined with ``side``, which has one row per key and the key's rows in ``n``.

    Hot keys, at most ``HOT_SHARE`` of them, are broadcast, so that no task gets all their rows.
    Both tables should be written ones, as they are read twice.
    """
    hot = F.broadcast(side.filter(F.col("n") * HOT_SHARE > rows.count()))
    others = side.join(hot.select(*keys), keys, "left_anti")
    return (rows.join(hot, keys).unionByName(
        rows.join(hot.select(*keys), keys, "left_anti").join(others, keys)).drop("n"))


def starts_of(words: Words, size: int) -> np.ndarray:
    """All starts of runs of ``size`` words within one text."""
    last = len(words.hashes) - size + 1
    if last <= 0:
        return np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    return np.flatnonzero(text[:last] == text[size - 1:])


def anchors(words: Words, least: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the chosen runs of ``size`` words: one in each run of ``least``."""
    runs = starts_of(words, least)
    if not len(runs):
        return runs, np.zeros(0, np.uint64)
    hashes = run_hashes(words.hashes, np.arange(len(words.hashes) - size + 1), size)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    lowest = (hashes & ~low) | (np.arange(len(hashes), dtype=np.uint64) & low)  # the first of equal hashes
    span, reach = least - size + 1, 1
    while reach * 2 <= span:
        lowest = np.minimum(lowest[:-reach], lowest[reach:])
        reach *= 2
    if reach < span:
        lowest = np.minimum(lowest[:reach - span], lowest[span - reach:])
    chosen = np.zeros(len(hashes), bool)
    with np.errstate(over="ignore"):
        chosen[(runs + ((lowest[runs] - runs.astype(np.uint64)) & low).astype(np.int64))] = True
    starts = np.flatnonzero(chosen)
    return starts, hashes[starts]


def _anchor_rows(texts: DataFrame, least: int, size: int) -> DataFrame:
    """``(seed, row, place, times)``: each anchor of a text once, at its first place."""
    def found(batches):
        for batch in batches:
            for words in split_words(batch.column(1)):
                starts, seeds = anchors(words, least, size)
                text = np.searchsorted(words.bounds, starts, side="right") - 1
                order = np.lexsort((starts, seeds, text))
                seeds, text, starts = seeds[order], text[order], starts[order]
                heads = np.flatnonzero(np.append(True, (seeds[1:] != seeds[:-1]) | (text[1:] != text[:-1]))[:len(seeds)])
                times = np.diff(np.append(heads, len(seeds)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds[heads].view(np.int64)), batch.column(0).take(pa.array(words.first + text[heads])),
                     pa.array((starts - words.bounds[text])[heads].astype(np.int32)), pa.array(times.astype(np.int32))],
                    ["seed", "row", "place", "times"])

    return texts.select("row", "text").mapInArrow(found, _schema(texts, "place int, times int", seed="long"))


def _schema(texts: DataFrame, after: str, seed: str | None = None) -> StructType:
    fields = StructType.fromDDL(f"seed {seed}").fields if seed else []
    return StructType([*fields, StructField("row", texts.schema["row"].dataType), *StructType.fromDDL(after).fields])


def _matches(hits: DataFrame, size: int) -> DataFrame:
    """``(row, first, start, end, first_start, first_end)``: neighbouring hits of two texts as one match."""
    line = Window.partitionBy("row", "first", "shift").orderBy("place")
    fresh = F.coalesce(F.col("place") - F.lag("place").over(line) > size, F.lit(True)).cast("int")
    return (hits.withColumn("shift", F.col("first_place") - F.col("place"))
            .withColumn("run", F.sum(fresh).over(line)).groupBy("row", "first", "shift", "run")
            .agg(F.min("place").alias("start"), (F.max("place") + size).alias("end"))
            .select("row", "first", "start", "end", (F.col("start") + F.col("shift")).alias("first_start"),
                    (F.col("end") + F.col("shift")).alias("first_end")))


def _surroundings(texts: DataFrame, matches: DataFrame, reach: int) -> DataFrame:
    """``(first, first_place, n, before, after)``: the words around each end of the earlier texts' matches."""
    def around(batches):
        for batch in batches:
            rows, places, counts, before, after = [], [], [], [], []
            for words in split_words(batch.column(1)):
                hashes = words.hashes.view(np.int64)
                for text, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    for end in batch.column(2)[words.first + text].as_py():
                        place = a + end["place"]
                        rows.append(words.first + text)
                        places.append(end["place"])
                        counts.append(end["n"])
                        before.append(hashes[max(a, place - reach):place][::-1])
                        after.append(hashes[place:min(b, place + reach)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(places, pa.int32()), pa.array(counts, pa.int64()),
                 pa.array(before, pa.list_(pa.int64())), pa.array(after, pa.list_(pa.int64()))],
                ["row", "first_place", "n", "before", "after"])

    ends = (matches.select(F.col("first").alias("row"), F.explode(F.array("first_start", "first_end")).alias("place"))
            .groupBy("row", "place").agg(F.count("*").alias("n"))
            .groupBy("row").agg(F.collect_list(F.struct("place", "n")).alias("ends")))
    return (texts.join(ends.hint("shuffle_hash"), "row").select("row", "text", "ends")
            .mapInArrow(around, _schema(texts, "first_place int, n long, before array<long>, after array<long>"))
            .withColumnRenamed("row", "first").dropDuplicates(["first", "first_place"]))


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many elements two arrays have in common from their start."""
    size = min(len(left), len(right))
    differ = np.flatnonzero(left[:size] != right[:size])
    return int(differ[0]) if len(differ) else size


def _extended(texts: DataFrame, matches: DataFrame, shared: DataFrame, least: int, size: int) -> DataFrame:
    """Repeats ``(row, start, end)`` and, with ``run`` only, unmatched runs.

    ``matches(row, start, end, before, after)`` grow both ways;
    ``shared(row, seed)`` are anchors around which runs that no match covers are reported, each
    once per text.
    """
    def grown(batches):
        for batch in batches:
            rows, starts, ends = [], [], []
            run_rows, runs = [], []
            found, seeds = batch.column(2), batch.column(3)
            offset = found.offsets.to_numpy()
            values = found.values
            for words in split_words(batch.column(1)):
                hashes = words.hashes.view(np.int64)
                for text, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    row = words.first + text
                    covered = np.zeros(b - a + 1, np.int64)
                    for at in range(int(offset[row]), int(offset[row + 1])) if found[row].is_valid else ():
                        start, end = values.field("start")[at].as_py(), values.field("end")[at].as_py()
                        before, after = (values.field(side)[at].values.to_numpy() for side in ("before", "after"))
                        left = _agreeing(hashes[max(a, a + start - len(before)):a + start][::-1], before)
                        right = _agreeing(hashes[a + end:min(b, a + end + len(after))], after)
                        if end + right - start + left >= least:
                            rows.append(row)
                            starts.append(start - left)
                            ends.append(end + right)
                            covered[start - left] += 1
                            covered[end + right - least + 1] -= 1
                    if seeds[row].is_valid and b - a >= least:
                        own = run_hashes(words.hashes[a:b], np.arange(b - a - size + 1), size)
                        near = np.zeros(b - a + 1, np.int64)
                        places = np.flatnonzero(np.isin(own, seeds[row].values.to_numpy().view(np.uint64)))
                        np.add.at(near, np.maximum(0, places - least + size), 1)
                        np.add.at(near, places + 1, -1)
                        open_ = np.flatnonzero((np.cumsum(near) > 0)[:b - a - least + 1]
                                               & (np.cumsum(covered) == 0)[:b - a - least + 1])
                        whole = np.unique(run_hashes(words.hashes[a:b], open_, least))
                        run_rows.append(np.full(len(whole), row))
                        runs.append(whole.view(np.int64))
            runs = np.concatenate(runs or [np.zeros(0, np.int64)])
            run_rows = np.concatenate(run_rows or [np.zeros(0, np.int64)]).astype(np.int64)
            blank = [None] * len(runs)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.append(np.array(rows, np.int64), run_rows))),
                 pa.array([*starts, *blank], pa.int32()), pa.array([*ends, *blank], pa.int32()),
                 pa.concat_arrays([pa.nulls(len(rows), pa.int64()), pa.array(runs)])],
                ["row", "start", "end", "run"])

    per_row = matches.groupBy("row").agg(F.collect_list(
        F.struct("start", "end", "before", "after")).alias("matches"))
    anchors_of = shared.groupBy("row").agg(F.collect_set("seed").alias("seeds"))
    wanted = per_row.join(anchors_of, "row", "full")
    return (texts.join(wanted.hint("shuffle_hash"), "row").select("row", "text", "matches", "seeds")
            .mapInArrow(grown, _schema(texts, "start int, end int, run long")))


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(row, text)``; a row is its id and, to tell apart repeated ids, a hash of its text."""
    text = F.col(text_col).cast("string")
    return docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("text")).alias("row"), text.alias("text"))


def _repeats(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """Repeats as ``_extended`` gives them, and ``(row, run)`` of other runs to remove."""
    size = least // 2 + 1
    seeds = stored(_anchor_rows(texts, least, size), "substrings")
    heads = stored(seeds.groupBy("seed").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "place")).alias("head"), F.max("row.id").alias("last"),
        (F.max("times") > 1).alias("again"))
        .withColumn("more", F.col("again") | (F.col("n") > 2))
        .filter(~F.col("head.row.id").eqNullSafe(F.col("last"))).drop("last"), "substrings")
    hits = stored(join_one_side(seeds, heads, ["seed"]).select(
        "seed", "row", "place", F.col("head.row").alias("first"), F.col("head.place").alias("first_place"),
        # All others were held against the anchor's only place in its earliest text.
        (F.col("more") & (F.col("again") | (F.col("row") != F.col("head.row")))).alias("more")), "substrings")
    later = hits.filter(~F.col("row.id").eqNullSafe(F.col("first.id")))
    matches = stored(_matches(later, size), "substrings")
    around = stored(_surroundings(texts, matches, least - size), "substrings")
    starts = around.select("first", F.col("first_place").alias("first_start"), "n", "before")
    ends = around.select("first", F.col("first_place").alias("first_end"), "n", "after")
    begun = stored(join_one_side(matches, starts, ["first", "first_start"]), "substrings")
    shared = hits.filter("more").select("row", "seed")
    grown = stored(_extended(texts, join_one_side(begun, ends, ["first", "first_end"]), shared, least, size), "substrings")
    runs = grown.filter("run is not null").select("row", "run")
    holders = stored(runs.groupBy("run").agg(F.count("*").alias("n"), F.min("row.id").alias("holder"), F.max("row.id").alias("last"))
                     .filter(~F.col("holder").eqNullSafe(F.col("last"))).drop("last"), "substrings")
    others = join_one_side(runs, holders, ["run"]).filter(~F.col("row.id").eqNullSafe(F.col("holder")))
    return grown.filter("run is null").drop("run"), others.select("row", "run")


def kept_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    kept = np.flatnonzero(keep)
    text = np.searchsorted(words.bounds, kept, side="right") - 1
    followed = np.append(text[1:] == text[:-1], False)[:len(kept)]
    data = words.data.copy()
    data[words.ends[kept[followed]]] = 32  # the byte behind the word separates it from the next kept one
    marks = np.zeros(len(data) + 2, np.int64)
    marks[words.starts[kept]] += 1
    np.add.at(marks, words.ends[kept] + followed, -1)
    inside = np.cumsum(marks)[:len(data)] > 0
    offsets = np.append(0, np.cumsum(inside))[words.text_ends]
    return pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(offsets.astype(np.int64)),
                                                                 pa.py_buffer(data[inside])])


def _stretches(words: Words, gone: np.ndarray) -> pa.Array:
    """Each text's unbroken stretches of removed words, as structs of start and end."""
    opens, closes = np.zeros(len(gone) + 1, bool), np.zeros(len(gone) + 1, bool)
    opens[words.bounds] = closes[words.bounds] = True
    starts = np.flatnonzero(gone & (opens[:-1] | ~np.append(False, gone[:-1])))
    ends = np.flatnonzero(gone & (closes[1:] | ~np.append(gone[1:], False))) + 1
    shift = words.bounds[np.searchsorted(words.bounds, starts, side="right") - 1]
    values = pa.StructArray.from_arrays([pa.array((x - shift).astype(np.int32)) for x in (starts, ends)], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, words.bounds).astype(np.int32)), values)


def drop_repeated_substrings(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's text without the runs of ``least_words`` words that a text with a smaller id holds.

    Returns ``id_col``, ``n_words``, ``n_removed``, ``text`` (the kept words, joined by one space)
    and ``repeats``: the removed words as maximal stretches from ``start`` to ``end`` (word
    numbers, end excluded). Words are divided by ASCII white space and compared as they are; runs are judged on
    the input, not on what is left of it. A null text counts as an empty one and both give an
    empty text. Rows of one id don't shorten each other, and repeated rows are treated alike. A
    null id is the smallest. An empty table gives an empty result; other columns are not read.
    """
    texts = _identified(docs, id_col, text_col)
    found, runs = _repeats(texts, least_words)
    spans = found.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    cuts = spans.join(runs.groupBy("row").agg(F.collect_set("run").alias("runs")), "row", "full")

    def cut(batches):
        for batch in batches:
            spans, runs = batch.column(2), batch.column(3)
            totals, removed, kept, repeats = [], [], [], []
            for words in split_words(batch.column(1)):
                marks = np.zeros(len(words.hashes) + 1, np.int64)
                for text, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    for span in spans[words.first + text].as_py() or ():
                        marks[a + span["start"]] += 1
                        marks[a + span["end"]] -= 1
                    if runs[words.first + text].is_valid:
                        own = run_hashes(words.hashes[a:b], np.arange(b - a - least_words + 1), least_words)
                        at = a + np.flatnonzero(np.isin(own, runs[words.first + text].values.to_numpy().view(np.uint64)))
                        marks[at] += 1
                        marks[at + least_words] -= 1
                keep = np.cumsum(marks)[:-1] == 0
                left = np.append(0, np.cumsum(keep))[words.bounds]
                totals.append(np.diff(words.bounds))
                removed.append(totals[-1] - np.diff(left))
                kept.append(kept_words(words, keep))
                repeats.append(_stretches(words, ~keep))
            columns = [pa.array(np.concatenate(c or [np.zeros(0)]).astype(np.int64)) for c in (totals, removed)]
            text = pa.chunked_array(kept, pa.large_string()).cast(pa.string()).combine_chunks()
            spots = pa.concat_arrays(repeats) if repeats else pa.array([], pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, text, spots],
                                             ["row", "n_words", "n_removed", "text", "repeats"])

    joined = texts.join(cuts.hint("shuffle_hash"), "row", "left").select("row", "text", "spans", "runs")
    return joined.mapInArrow(cut, _schema(texts, "n_words long, n_removed long, text string, "
                                          "repeats array<struct<start: int, end: int>>")).select(
        F.col("row.id").alias(id_col), "n_words", "n_removed", "text", "repeats")
