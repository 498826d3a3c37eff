"""Passages that repeat across texts, by a sparse suffix array.

Only suffixes at content-selected places are kept: in every run of neighbouring starts, the
one whose first words have the smallest hash. Two texts that share a passage of the asked
length therefore keep a suffix at the same place of it. Suffixes are brought together by
their opening words; each is compared with the first of its run of equals, so a passage of
any number of texts costs one row per occurrence. Neighbouring matches of two texts join
into one, which is then extended word by word to the left and to the right. Where several
texts share more with each other than with the first of their run, the stretches of the asked
length that are still unmatched are compared whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cakeledger.llm.storage import columns_of, stored, with_id
from cakeledger.llm.words import mix, run_hashes, split_words, windows

#: Words by whose hash a start is selected, at most.
SELECT_WORDS = 8
_PLACE_BITS = np.uint64(22)


def _selected(words, least: int, opening: int) -> tuple[np.ndarray, np.ndarray]:
    """Kept starts (word numbers of the chunk) and the text of each."""
    grams = windows(words.hashes, min(SELECT_WORDS, opening))
    count = len(words.hashes) - least + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts = np.arange(len(grams), dtype=np.uint64)
    low = (np.uint64(1) << _PLACE_BITS) - np.uint64(1)
    value = (grams & ~low) | (starts & low)  # equal hashes: the first one
    span, reach = least - opening + 1, 1
    while reach * 2 <= span:
        value = np.minimum(value[:-reach], value[reach:])
        reach *= 2
    if reach < span:
        value = np.minimum(value[:len(value) - (span - reach)], value[span - reach:])
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    inside = np.flatnonzero(text[:count] == text[least - 1:])
    first = starts[inside]
    with np.errstate(over="ignore"):
        chosen = first + ((value[inside] - first) & low)
    marks = np.zeros(len(words.hashes), bool)
    marks[chosen.astype(np.int64)] = True
    chosen = np.flatnonzero(marks)
    return chosen, text[chosen]


def _scope_codes(column: pa.Array) -> np.ndarray:
    return column.fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64)


def _suffixes(texts: DataFrame, least: int, opening: int) -> DataFrame:
    """``(entry, row, place)`` of every kept suffix of ``texts(row, scope, text)``."""
    def found(batches):
        for batch in batches:
            rows, scopes = batch.column(0).to_numpy(), _scope_codes(batch.column(1))
            for words in split_words(batch.column(2), lower=True):
                starts, text = _selected(words, least, opening)
                with np.errstate(over="ignore"):
                    entry = mix(run_hashes(words.hashes, starts, opening) + scopes[words.first + text])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(entry.view(np.int64)), pa.array(rows[words.first + text]),
                     pa.array((starts - words.bounds[text]).astype(np.int32))], ["entry", "row", "place"])

    return texts.select("row", "scope", "text").mapInArrow(found, "entry long, row long, place int")


def _surroundings(texts: DataFrame, points: DataFrame, reach: int) -> DataFrame:
    """``(id, row, place, before, after)``: hashes of the words around each point, nearest first."""
    def around(batches):
        for batch in batches:
            places = batch.column(2)
            rows, at, before, after = [], [], [], []
            for words in split_words(batch.column(1), lower=True):
                short = words.hashes.view(np.int32)[::2]
                for text, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    for place in places[words.first + text].as_py():
                        rows.append(words.first + text)
                        at.append(place)
                        before.append(short[max(a, a + place - reach):a + place][::-1])
                        after.append(short[a + place:min(b, a + place + reach)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(3).take(pa.array(rows, pa.int64())),
                 batch.column(0).take(pa.array(rows, pa.int64())), pa.array(at, pa.int32()),
                 pa.array(before, pa.list_(pa.int32())), pa.array(after, pa.list_(pa.int32()))],
                ["id", "row", "place", "before", "after"])

    wanted = points.groupBy("row").agg(F.collect_set("place").alias("places"))
    return (texts.select("row", "text", "id").join(wanted.hint("shuffle_hash"), "row").select("row", "text", "places", "id")
            .mapInArrow(around, with_id(texts.schema["id"], "row long, place int, before array<int>, after array<int>"))
            .dropDuplicates(["row", "place"]))


def _agreeing(left: str, right: str) -> Column:
    """How many elements two arrays have in common from their start."""
    differs = F.array_position(F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs > 0, differs - 1).otherwise(F.least(F.size(left), F.size(right))).cast("int")


def _identified(docs: DataFrame, id_col: str, text_col: str, scope_col: str | None) -> DataFrame:
    return docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"),
        (F.xxhash64(F.col(scope_col)) if scope_col else F.lit(0).cast("long")).alias("scope"),
        F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))


def _joined_runs(pairs: DataFrame, length: int) -> DataFrame:
    """Neighbouring matches of ``length`` words of ``pairs(row, first, shift, place)`` as one match each."""
    line = Window.partitionBy("row", "first", "shift").orderBy("place")
    fresh = F.coalesce(F.col("place") - F.lag("place").over(line) > length, F.lit(True)).cast("int")
    return (pairs.select("row", "first", "shift", "place").distinct()
            .withColumn("fresh", fresh).withColumn("run", F.sum("fresh").over(line))
            .groupBy("row", "first", "shift", "run")
            .agg(F.min("place").alias("start"), (F.max("place") + length).alias("end"))
            .select("row", "first", "start", "end", (F.col("start") + F.col("shift")).alias("first_start"),
                    (F.col("end") + F.col("shift")).alias("first_end")))


def _unmatched_stretches(texts: DataFrame, points: DataFrame, found: DataFrame, least: int, opening: int) -> DataFrame:
    """``(id, entry, row, place)`` of stretches of ``least`` words around ``points`` outside all ``found`` matches."""
    def stretches(batches):
        for batch in batches:
            scopes, points, spans = _scope_codes(batch.column(2)), batch.column(3), batch.column(4)
            for words in split_words(batch.column(1), lower=True):
                starts, owner = [], []
                for text, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
                    open_ = np.zeros(max(0, b - a - least + 1), bool)
                    for place in points[words.first + text].as_py():
                        open_[max(0, place - least + opening):place + 1] = True
                    for span in spans[words.first + text].as_py() or ():
                        open_[span["start"]:span["end"] - least + 1] = False
                    starts.append(a + np.flatnonzero(open_))
                    owner.append(np.full(len(starts[-1]), text))
                starts, owner = np.concatenate(starts), np.concatenate(owner)
                rows = pa.array(words.first + owner)
                with np.errstate(over="ignore"):
                    entry = mix(run_hashes(words.hashes, starts, least) + scopes[words.first + owner])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(5).take(rows), pa.array(entry.view(np.int64)), batch.column(0).take(rows),
                     pa.array((starts - words.bounds[owner]).astype(np.int32))], ["id", "entry", "row", "place"])

    wanted = points.groupBy("row").agg(F.collect_set("place").alias("places"))
    spans = found.groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return (texts.join(wanted.join(spans, "row", "left").hint("shuffle_hash"), "row")
            .select("row", "text", "scope", "places", "spans", "id")
            .mapInArrow(stretches, with_id(texts.schema["id"], "entry long, row long, place int")))


def _matches(texts: DataFrame, least: int) -> DataFrame:
    """Matches of ``least`` words or more: all occurrences of a passage but one, with another text's."""
    opening = least - least * 2 // 5
    suffixes = _suffixes(texts, least, opening)
    heads = (suffixes.groupBy("entry").agg(F.min("row").alias("first"), F.max("row").alias("last"))
             .filter("first < last").select("entry", "first"))
    repeated = stored(suffixes.join(heads, "entry"), "passages")
    # Grouped straight from the written rows, so that a very common entry is reduced before it is shuffled.
    own, other = F.when(F.col("row") == F.col("first"), F.col("place")), F.when(F.col("row") != F.col("first"), F.col("row"))
    at = repeated.groupBy("entry").agg(
        F.min(own).alias("first_place"), ((F.min(own) < F.max(own)) | (F.min(other) < F.max(other))).alias("several"))
    pairs = repeated.filter("row != first").join(at, "entry").withColumn("shift", F.col("first_place") - F.col("place"))
    runs = stored(_joined_runs(pairs, opening), "passages")
    points = None
    for row, place in (("row", "start"), ("row", "end"), ("first", "first_start"), ("first", "first_end")):
        one = runs.select(F.col(row).alias("row"), F.col(place).alias("place"))
        points = one if points is None else points.unionAll(one)
    around = stored(_surroundings(texts, points.distinct(), least), "passages")

    def side(row: str, place: str, words: str, name: str, *more: Column) -> DataFrame:
        return around.select(F.col("row").alias(row), F.col("place").alias(place), F.col(words).alias(name), *more)

    found = stored(
        runs.join(side("row", "start", "before", "left"), ["row", "start"])
        .join(side("first", "first_start", "before", "first_left", F.col("id").alias("first_id")), ["first", "first_start"])
        .withColumn("left", _agreeing("left", "first_left")).drop("first_left")
        .join(side("row", "end", "after", "right"), ["row", "end"])
        .join(side("first", "first_end", "after", "first_right"), ["first", "first_end"])
        .withColumn("right", _agreeing("right", "first_right"))
        .select("row", (F.col("start") - F.col("left")).alias("start"), (F.col("end") + F.col("right")).alias("end"),
                "first_id", (F.col("first_start") - F.col("left")).alias("first_start"))
        .filter(F.col("end") - F.col("start") >= least), "passages")

    # Two occurrences besides the compared one can share more with each other than with it.
    points = (repeated.join(at.filter("several"), "entry").filter("row != first or place != first_place")
              .select("row", "place"))
    stretches = stored(_unmatched_stretches(texts, points, found, least, opening), "passages")
    heads = (stretches.groupBy("entry").agg(F.min(F.struct("row", "place", "id")).alias("head"), F.max("row").alias("last"))
             .filter("head.row < last"))
    others = (stretches.join(heads, "entry").filter("row != head.row")
              .select("row", "place", F.col("head.row").alias("first"), (F.col("head.place") - F.col("place")).alias("shift")))
    ids = heads.select(F.col("head.row").alias("first"), F.col("head.id").alias("first_id")).distinct()
    # In a text that repeats one word, every place matches the same one: some of them cover all.
    in_text = Window.partitionBy("row").orderBy("start")
    amid = ((F.lag("start").over(in_text) == F.col("start") - 1) & (F.lead("start").over(in_text) == F.col("start") + 1)
            & (F.col("end") - F.col("start") == least) & (F.col("start") % least != 0))
    more = _joined_runs(others, least).withColumn("amid", F.coalesce(amid, F.lit(False))).filter("not amid")
    return found.unionByName(more.join(ids, "first").select("row", "start", "end", "first_id", "first_start"))


def repeated_passages(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                      scope_col: str | None = None) -> DataFrame:
    """Passages of ``least_words`` or more that stand in another text too.

    One row per passage and text, but for one text of each passage, which the others name:
    ``id_col``, ``start`` and ``end`` (word numbers, end excluded), ``n_words``,
    ``first_<id_col>`` and ``first_start``. Words compare without the case of A-Z. With
    ``scope_col`` only texts of one scope are compared. Repeats inside one text don't count;
    rows equal in id and text are one text. Null, empty and shorter texts have no passages.
    """
    texts = _identified(docs, id_col, text_col, scope_col)
    ids = texts.select("row", "id").distinct()
    return _matches(texts, least_words).join(ids, "row").select(
        F.col("id").alias(id_col), "start", "end", (F.col("end") - F.col("start")).alias("n_words"),
        F.col("first_id").alias(f"first_{id_col}"), "first_start")


def cut_repeated_passages(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
                          scope_col: str | None = None, drop_emptied: bool = False) -> DataFrame:
    """``docs`` with every repeated passage cut from all texts but one.

    All columns stay, in order. A text that loses passages keeps the rest of its characters
    as they are; with ``drop_emptied``, rows whose text loses all its words go. Other texts,
    null ones included, don't change.
    """
    def cut(batches):
        for batch in batches:
            spans, out = batch.column(2), batch.column(1).to_pylist()
            filled = np.ones(len(out), bool)
            for words in split_words(batch.column(1)):
                for text in range(len(words)):
                    own = spans[words.first + text].as_py()
                    if not own:
                        continue
                    a, start, end = words.bounds[text], words.text_ends[text], words.text_ends[text + 1]
                    keep = np.ones(int(end - start), bool)
                    for span in own:
                        last = a + span["end"]
                        stop = words.starts[last] if last < words.bounds[text + 1] else end
                        keep[words.starts[a + span["start"]] - start:stop - start] = False
                    filled[words.first + text] = keep[words.starts[a:words.bounds[text + 1]] - start].any()
                    out[words.first + text] = words.data[start:end][keep].tobytes().decode("utf-8", "replace")
            result = pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, batch.schema.field(1).type)], ["others", "text"])
            yield result.filter(pa.array(filled)) if drop_emptied else result

    texts = _identified(docs, id_col, text_col, scope_col)
    spans = _matches(texts, least_words).groupBy("row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    others = F.struct(*[column for name, column in zip(docs.columns, columns_of(docs)) if name != text_col])
    joined = (docs.select(others.alias("others"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"))
              .join(spans.hint("shuffle_hash"), "row", "left").select("others", "text", "spans"))
    return joined.mapInArrow(cut, StructType(joined.schema.fields[:2])).select(
        *[(F.col("text") if name == text_col else F.col("others").getField(name)).alias(name) for name in docs.columns])
