"""Packing of tokenised texts into as few training sequences as possible.

Texts longer than a sequence are cut; whole-length pieces fill a sequence each. The other
pieces are dealt at random into tasks of bounded size. A task starts from a best-fit
packing and improves it by local search: it empties the least filled sequences by moving a
piece, or by exchanging one for one, two for one or one for two, wherever that raises the
sum of squared fills. A task leaves at most about one sequence more than a packing of everything.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from heapq import heapify, heappop, heappush
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.llm.storage import stored, with_id
from cakeledger.llm.token_ids import SegmentEncoder, read_ranks, read_special_tokens

#: Pieces that one task packs together, on average.
TASK_PIECES = 60_000


def _best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Sequences of piece numbers: longest first, each into the tightest gap."""
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    gaps, bins = 0, []  # gaps: bit g is set while some sequence has room for exactly g
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        size = lengths[piece]
        fitting = gaps >> size
        if fitting:
            gap = size + (fitting & -fitting).bit_length() - 1
            at = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
            bins[at].append(piece)
        else:
            gap, at = capacity, len(bins)
            bins.append([piece])
        by_gap[gap - size].append(at)
        gaps |= 1 << gap - size
    return bins


class _Pool:
    """Pieces that may still move, by size; bit ``s`` of ``sizes`` is set while one of size ``s`` is there."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.sizes = lengths, 0
        self.by_size: list[set[int]] = [set() for _ in range(capacity + 1)]

    def add(self, piece: int) -> None:
        self.by_size[self.lengths[piece]].add(piece)
        self.sizes |= 1 << self.lengths[piece]

    def remove(self, piece: int) -> None:
        size = self.lengths[piece]
        self.by_size[size].discard(piece)
        if not self.by_size[size]:
            self.sizes &= ~(1 << size)

    def largest(self, limit: int) -> int:
        """The largest size up to ``limit``; 0 if there is none."""
        return max(0, (self.sizes & (1 << limit + 1) - 1).bit_length() - 1)

    def two_largest(self, limit: int) -> tuple[int, int]:
        """Sizes of two pieces with the largest sum up to ``limit``; zeros if there are none."""
        best, small = (0, 0), self.sizes & (1 << limit // 2 + 1) - 1
        while small and sum(best) < limit:
            size = small.bit_length() - 1
            small ^= 1 << size
            other = self.largest(limit - size)
            if other == size and len(self.by_size[size]) < 2:
                other = self.largest(size - 1)
            if other and size + other > sum(best):
                best = (size, other)
        return best


def _best_exchange(own: list[int], gap: int, pool: _Pool) -> tuple[list[int], list[int]]:
    """Pieces to give away and sizes to take instead, which fill most of a sequence's ``gap``.

    Moves into the gap, one for one and two for one are tried first, one for two where they
    leave a gap.
    """
    best, gain, lengths = ([], []), 0, pool.lengths
    for out in ([], *([p] for p in own), *combinations(own, 2)):
        given = sum(lengths[p] for p in out)
        size = pool.largest(given + gap)
        if size - given > gain:
            best, gain = (list(out), [size]), size - given
    for piece in own if gain < gap else ():
        pair = pool.two_largest(lengths[piece] + gap)
        if sum(pair) - lengths[piece] > gain:
            best, gain = ([piece], list(pair)), sum(pair) - lengths[piece]
    return best


def _empty_sequences(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: the fullest sequence with room exchanges pieces with less filled ones until it is full.

    As each exchange makes the fuller one fuller, the sum of squared fills rises with every
    step, and the least filled sequences run empty.
    """
    bins = [list(b) for b in bins]
    fills = [sum(lengths[p] for p in b) for b in bins]
    home = {p: at for at, b in enumerate(bins) for p in b}
    pool = _Pool(lengths, capacity)
    for at, b in enumerate(bins):
        for piece in b if fills[at] < capacity else ():
            pool.add(piece)
    waiting = [(-fill, at) for at, fill in enumerate(fills) if fill < capacity]
    heapify(waiting)
    while waiting:
        fill, at = heappop(waiting)
        if -fill != fills[at] or not fill:
            continue  # it has changed since, and waits again with its new fill
        for piece in bins[at]:
            pool.remove(piece)
        while fills[at] < capacity:
            out, sizes = _best_exchange(bins[at], capacity - fills[at], pool)
            if not sizes:
                break
            taken = []
            for size in sizes:
                taken.append(next(iter(pool.by_size[size])))
                pool.remove(taken[-1])
            # What is given away goes where a taken piece leaves room for it.
            given, left = sum(lengths[p] for p in out), Counter()
            for piece in taken:
                left[home[piece]] += lengths[piece]
            other = next((o for o in left if fills[o] - left[o] + given <= capacity), None)
            if other is None:
                for piece in taken:
                    pool.add(piece)
                break
            for piece, source, target in [*((p, home[p], at) for p in taken), *((p, at, other) for p in out)]:
                bins[source].remove(piece)
                bins[target].append(piece)
                fills[source] -= lengths[piece]
                fills[target] += lengths[piece]
                home[piece] = target
                heappush(waiting, (-fills[source], source))
            for piece in out:
                pool.add(piece)
            heappush(waiting, (-fills[other], other))
        fills[at] = capacity + 1  # finished: no later entry of this sequence counts
    return [b for b in bins if b]


def pack_lengths(lengths: list[int], capacity: int) -> list[list[int]]:
    """Piece numbers per sequence, in as few sequences as the search finds."""
    return _empty_sequences(_best_fit(lengths, capacity), lengths, capacity)


def tokenised_pieces(docs: DataFrame, capacity: int, tokenizer: str, end_id: int,
                     id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, piece, start, length, ids_crc32 (and ids)."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast((read_ranks(tokenizer), read_special_tokens(tokenizer)))

    def cut(batches):
        encoder = SegmentEncoder(*shared.value)
        for batch in batches:
            rows, piece, start, length, crc, ids_out = [], [], [], [], [], []
            for row, ids in encoder.encode(batch.column(1)):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for number, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    rows.append(row)
                    piece.append(number)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(ids[a:b]))
                    if with_ids:
                        ids_out.append(ids[a:b].astype(np.int32))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(ids_out, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return texts.mapInArrow(cut, with_id(texts.schema["id"], "piece int, start long, length long, ids_crc32 long"
                            + ", ids array<int>" * with_ids))


def pack_documents(docs: DataFrame, capacity: int = 1024, tokenizer: str | None = None, end_id: int = 2,
                   id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Every piece of every text with its place in a sequence.

    A text's ids are those that the tokenizers library gives for the file (by default the byte-level one in
    ``TOKENIZER_DIR``) and ``end_id``. Texts longer than ``capacity`` are cut into pieces of
    that length, the first of which may be shorter. Columns: ``id_col``, ``piece``,
    ``start`` (ids of the text before it), ``length``, ``ids_crc32``, ``sequence_id``,
    ``offset``, and ``ids`` on request. A null or empty text is its end id alone. Repeated
    rows are packed one by one. Other columns of ``docs`` are not read.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(tokenised_pieces(docs, capacity, path, end_id, id_col, text_col, with_ids), "packing")
    whole = (pieces.filter(F.col("length") == capacity)
             .withColumn("sequence_id", 2 * F.monotonically_increasing_id() + 1).withColumn("offset", F.lit(0).cast("long")))
    parts = pieces.filter(F.col("length") < capacity)
    tasks = max(1, -(-parts.count() // TASK_PIECES))

    def packed(frames):
        from pyspark import TaskContext
        task = TaskContext.get().partitionId()
        frame = pd.concat(list(frames) or [pd.DataFrame()], ignore_index=True)
        if not len(frame):
            return
        bins = pack_lengths(frame["length"].tolist(), capacity)
        order = np.array([p for b in bins for p in b])
        frame = frame.iloc[order]
        number = np.repeat(np.arange(len(bins)), [len(b) for b in bins])
        ends = frame["length"].to_numpy().cumsum()
        firsts = np.flatnonzero(np.append(True, number[1:] != number[:-1]))
        before = ends - frame["length"].to_numpy()
        yield frame.assign(sequence_id=2 * ((np.int64(task) << 32) + number), offset=before - before[firsts][number])

    dealt = parts.repartition(tasks, F.xxhash64("id", "piece", "ids_crc32"))
    return (dealt.mapInPandas(packed, whole.schema).unionByName(whole)
            .withColumnRenamed("id", id_col))
