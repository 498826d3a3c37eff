"""Benchmark items inside training texts, exact or edited.

All runs of three words of an item are the seeds that bring a text's passage and the item
together: an edited copy keeps only some of them, and no one knows which. The passage around
a seed is then aligned with the whole item (Smith-Waterman over words), so replaced, added
and dropped words lower the score but don't hide the copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructField, StructType

from cakeledger.llm.words import split_words, windows

SEED_WORDS = 3
#: Words of items that are compared with all texts at once; a larger benchmark takes more passes.
BLOCK_WORDS = 2_000_000
#: Scores of an alignment: an equal word, a replaced one, one added or dropped.
EQUAL, REPLACED, GAP = 1.0, -0.4, -0.4


@dataclass
class Items:
    """Items' words back to back; ``seeds`` is sorted, with each seed's item and place."""

    ids: list
    bounds: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    ids, texts, size = [], [], 0
    for row in benchmark.toLocalIterator():
        if row[1] and sum(len(w.hashes) for w in split_words(pa.array([row[1]]), bare=True)) >= SEED_WORDS:
            ids.append(row[0])
            texts.append(row[1])
            size += len(row[1].split())
        if size >= BLOCK_WORDS:
            yield _items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _items(ids, texts)


def _items(ids: list, texts: list[str]) -> Items:
    parts = [np.concatenate([w.hashes for w in split_words(pa.array([t]), lower=True, bare=True)]) for t in texts]
    bounds = np.append(0, np.cumsum([len(p) for p in parts]))
    seeds = [windows(p, SEED_WORDS) for p in parts]
    item = np.repeat(np.arange(len(ids)), [len(s) for s in seeds])
    place = np.concatenate([np.arange(len(s)) for s in seeds])
    seeds = np.concatenate(seeds)
    order = np.argsort(seeds, kind="stable")
    return Items(ids, bounds, np.concatenate(parts), seeds[order], item[order], place[order])


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score, and the end of its part of each side."""
    steps = np.arange(len(passage) + 1) * -GAP
    above, best = np.zeros(len(passage) + 1), (0.0, 0, 0)
    for row, word in enumerate(item, 1):
        here = np.zeros(len(passage) + 1)
        here[1:] = np.maximum(above[:-1] + np.where(passage == word, EQUAL, REPLACED), above[1:] + GAP)
        above = np.maximum.accumulate(np.maximum(here, 0) + steps) - steps
        top = int(above.argmax())
        if above[top] > best[0]:
            best = (float(above[top]), top, row)
    return best


def _leaks_of(hashes: np.ndarray, places: np.ndarray, seeds: np.ndarray, items: Items, least: float) -> dict:
    """Best leak of each item in one text: score, start and end word. ``places`` hold ``seeds``."""
    found, tried = {}, set()
    for place, seed in zip(places.tolist(), seeds.tolist()):
        while True:  # items may share a seed
            item = int(items.item[seed])
            own = items.words[items.bounds[item]:items.bounds[item + 1]]
            slack = len(own) // 3 + 2
            start = place - int(items.place[seed]) - slack
            if (item, start // slack) not in tried:
                tried.add((item, start // slack))
                start = max(0, start - slack)
                passage = hashes[start:place - int(items.place[seed]) + len(own) + 2 * slack]
                # An alignment can't score more than the item's words that the passage has at all.
                if np.isin(own, passage).sum() * EQUAL >= least * len(own):
                    score, end, rows = align(passage, own)
                    if score >= least * len(own) and score / len(own) > found.get(item, (0,))[0]:
                        _, length, _ = align(passage[:end][::-1], own[:rows][::-1])
                        found[item] = (round(score / len(own), 6), start + end - length, start + end)
            if seed + 1 < len(items.seeds) and items.seeds[seed + 1] == items.seeds[seed]:
                seed += 1
            else:
                break
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_id_col: str = "item_id", item_text_col: str = "text", least_score: float = 0.5) -> DataFrame:
    """Every text and benchmark item that it holds, in full or edited.

    Columns: ``id_col``, ``item_id_col``, ``score`` (1 for an exact copy, ``least_score`` at
    least), ``start`` and ``end`` (numbers of words between blanks and punctuation, end
    excluded) of the best place. Words compare without punctuation and the case of A-Z. Null
    and empty texts and items have no leaks; repeated rows give repeated results. Items of
    fewer than three words can't be told from ordinary text and are left out, and so are copies
    that keep no three neighbouring words of their item.
    """
    texts = docs.select(F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"))
    items_in = benchmark.select(F.col(item_id_col), F.col(item_text_col).cast("string"))
    schema = StructType([StructField(id_col, texts.schema["id"].dataType), StructField(item_id_col, items_in.schema[0].dataType),
                         *StructType.fromDDL("score double, start long, end long").fields])
    item_arrow = to_arrow_type(items_in.schema[0].dataType)

    def searched(items: Items):
        shared = texts.sparkSession.sparkContext.broadcast(items)

        def leaks(batches):
            items = shared.value
            for batch in batches:
                rows, ids, values = [], [], []
                for words in split_words(batch.column(0), lower=True, bare=True):
                    runs = windows(words.hashes, SEED_WORDS)
                    at = np.minimum(np.searchsorted(items.seeds, runs), len(items.seeds) - 1)
                    hits = np.flatnonzero(items.seeds[at] == runs)
                    text = np.searchsorted(words.bounds, hits, side="right") - 1
                    hits = hits[hits + SEED_WORDS <= words.bounds[text + 1]] if len(hits) else hits
                    text = np.searchsorted(words.bounds, hits, side="right") - 1
                    for own in np.split(np.arange(len(hits)), np.flatnonzero(np.diff(text)) + 1):
                        if len(own):
                            a, b = words.bounds[text[own[0]]], words.bounds[text[own[0]] + 1]
                            for item, leak in _leaks_of(words.hashes[a:b], hits[own] - a, at[hits[own]], items,
                                                        least_score).items():
                                rows.append(words.first + int(text[own[0]]))
                                ids.append(items.ids[item])
                                values.append(leak)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1).take(pa.array(rows, pa.int64())), pa.array(ids, item_arrow),
                     *(pa.array([v[i] for v in values], t) for i, t in enumerate((pa.float64(), pa.int64(), pa.int64())))],
                    [id_col, item_id_col, "score", "start", "end"])

        return texts.mapInArrow(leaks, schema)

    found = [searched(items) for items in _blocks(items_in)]
    return reduce(DataFrame.unionAll, found) if found else docs.sparkSession.createDataFrame([], schema)
