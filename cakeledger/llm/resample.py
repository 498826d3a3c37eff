"""Importance resampling: draw the texts that look most like a target collection.

Word runs are hashed into buckets by CRC-32, and every bucket gets a gain: how much more
often the target fills it than the corpus does. A text's weight is the sum of its features'
gains; seeded noise added to the weights turns the highest scores into a weighted sample
without replacement.

CRC-32 is linear, so a run's checksum is the XOR of one table entry per byte, chosen by the
byte and its distance from the run's end, and of a constant for the run's length. All runs of
an Arrow batch are hashed by one ``reduceat``; runs longer than the table are cut into blocks
whose checksums fold into each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.llm.storage import stored, with_id
from cakeledger.llm.words import Words, split_words

#: The reversed generator polynomial of CRC-32.
POLYNOMIAL = 0xEDB88320
#: Distances from the end that the position table covers.
BLOCK_BYTES = 64

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def _position_table(size: int) -> np.ndarray:
    """Row ``d``: what each byte value adds to a checksum when ``d`` bytes follow it."""
    table = np.zeros((size, 256), np.uint32)
    table[0] = np.arange(256)
    for _ in range(8):
        table[0] = np.where(table[0] & 1, table[0] >> 1 ^ np.uint32(POLYNOMIAL), table[0] >> 1)
    for distance in range(1, size):
        nearer = table[distance - 1]
        table[distance] = table[0][nearer & 255] ^ nearer >> 8
    return table


_TABLE = _position_table(BLOCK_BYTES)


def _past_block(state: np.ndarray) -> np.ndarray:
    """Checksums after one more block of zero bytes: their own bytes count as its first four."""
    out = np.zeros_like(state)
    for place in range(4):
        out ^= _TABLE[BLOCK_BYTES - 1 - place, state >> np.uint32(8 * place) & 255]
    return out


def _length_constants() -> np.ndarray:
    """The starting value after 0 to ``BLOCK_BYTES`` zero bytes."""
    out = np.full(BLOCK_BYTES + 1, 0xFFFFFFFF, np.uint32)
    for length in range(1, len(out)):
        out[length] = _TABLE[0, out[length - 1] & 255] ^ out[length - 1] >> 8
    return out


_CONSTANTS = _length_constants()


def crc32_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """CRC-32 of ``data[start:end]`` for every pair of ``starts`` and ``ends``; no span is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    blocks = (lengths - 1) // BLOCK_BYTES + 1
    heads = lengths - (blocks - 1) * BLOCK_BYTES  # a span's first block takes what the others leave
    first = np.cumsum(blocks) - blocks
    sizes = np.full(blocks.sum(), BLOCK_BYTES)
    sizes[first] = heads
    offsets = np.cumsum(sizes) - sizes
    total = int(lengths.sum())
    places = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(total)
    left = np.repeat(offsets + sizes - 1, sizes) - np.arange(total)
    parts = np.bitwise_xor.reduceat(_TABLE[left, data[places]], offsets)
    state = parts[first] ^ _CONSTANTS[heads]
    longer = np.flatnonzero(blocks > 1)
    step = 1
    while len(longer):
        state[longer] = _past_block(state[longer]) ^ parts[first[longer] + step]
        step += 1
        longer = longer[blocks[longer] > step]
    return state ^ np.uint32(0xFFFFFFFF)


def _joined_by_space(data: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' bytes with one space between neighbours, and each word's start and end there."""
    lengths = words.ends - words.starts
    starts = np.cumsum(lengths + 1) - lengths - 1
    out = np.full(int((lengths + 1).sum()), 32, np.uint8)
    steps = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(starts, lengths) + steps] = data[np.repeat(words.starts, lengths) + steps]
    return out, starts, starts + lengths


def feature_buckets(words: Words, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every run of 1 to ``longest`` words, repeats included."""
    data, starts, ends = _LOWER[words.data], words.starts, words.ends
    if longest > 1 and len(starts):
        data, starts, ends = _joined_by_space(data, words)
    text = np.repeat(np.arange(len(words)), np.diff(words.bounds))
    texts, found = [], []
    for size in range(1, longest + 1):
        last = len(starts) - size + 1
        if last <= 0:
            break
        inside = np.flatnonzero(text[:last] == text[size - 1:])
        texts.append(text[inside])
        found.append(crc32_spans(data, starts[inside], ends[inside + size - 1]) % np.uint32(buckets))
    return np.concatenate(texts or [text]), np.concatenate(found or [np.zeros(0, np.uint32)]).astype(np.int64)


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """Features per bucket over all of ``texts(text)``; a partition sends one row per bucket at most."""
    def counted(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for words in split_words(batch.column(0), bare=True):
                counts += np.bincount(feature_buckets(words, longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    found = (texts.select("text").mapInArrow(counted, "bucket long, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed shares, rounded down, per bucket."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + size) / ((corpus + 1.0) * (target.sum() + size))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _ranked(scored: DataFrame, draw_percent: int) -> DataFrame:
    """``(row, rank)`` of the drawn rows of ``scored(row, id, score)``, best score first.

    Rows are sorted by ranges, and a row's rank is its place in its range plus the size of
    the earlier ranges. One number per range passes through the driver.
    """
    ordered = stored(scored.repartitionByRange(F.col("score").desc(), F.col("id").asc_nulls_last(), "row")
                     .sortWithinPartitions(F.col("score").desc(), F.col("id").asc_nulls_last(), "row")
                     .select("row", F.monotonically_increasing_id().alias("at")), "resample")
    part = F.shiftright("at", 33)
    sizes = sorted(map(tuple, ordered.groupBy(part.alias("part")).count().collect()))
    before, offsets = 0, []
    for number, size in sizes:
        offsets.append((number, before))
        before += size
    offsets = ordered.sparkSession.createDataFrame(offsets, "part long, before long")
    rank = F.col("before") + F.col("at").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return (ordered.withColumn("part", part.cast("long")).join(F.broadcast(offsets), "part").select("row", rank.alias("rank"))
            .filter(F.col("rank") <= draw_percent * before // 100))


def resample_to_target(docs: DataFrame, target: DataFrame, draw_percent: int = 10, longest: int = 1, buckets: int = 10_000,
                       least_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
                       target_text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its weight, score and rank in the sample.

    Returns ``id_col``, ``n_features`` (runs of 1 to ``longest`` words), ``weight``, ``score``
    and ``rank``: 1, 2, 3 and so on from the best score for the drawn rows, ``draw_percent`` of
    those with ``least_words`` words, and NULL for the others. Equal scores go by the smaller
    id. Words are runs of letters, digits and characters outside ASCII, with A-Z as a-z.

    Null and empty texts have no features and weight 0. Repeated rows are scored alike and
    drawn one by one. A null id counts as an empty one and comes last among equal scores. An
    empty ``target`` favours rare words; an empty ``docs`` gives an empty result. Other columns
    of either table are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    wanted = target.select(F.col(target_text_col).cast("string").alias("text"))
    gains = docs.sparkSession.sparkContext.broadcast(
        bucket_gains(bucket_counts(texts, longest, buckets), bucket_counts(wanted, longest, buckets)))

    def weighed(batches):
        for batch in batches:
            n_words, n_features, weights = [], [], []
            for words in split_words(batch.column(1), bare=True):
                text, found = feature_buckets(words, longest, buckets)
                total = np.zeros(len(words), np.int64)
                np.add.at(total, text, gains.value[found])
                n_words.append(np.diff(words.bounds))
                n_features.append(np.bincount(text, minlength=len(words)))
                weights.append(total)
            columns = [pa.array(np.concatenate(c or [np.zeros(0)]).astype(np.int64)) for c in (n_words, n_features, weights)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", "n_words", "n_features", "weight"])

    share = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8),
                   16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((share + 0.5) / float(1 << 32))))
    scored = stored(texts.mapInArrow(weighed, with_id(texts.schema["id"], "n_words long, n_features long, weight long"))
                    .withColumn("score", F.col("weight") + noise).withColumn("row", F.monotonically_increasing_id()), "resample")
    drawn = _ranked(scored.filter(F.col("n_words") >= least_words).select("row", "id", "score"), draw_percent)
    return scored.join(drawn, "row", "left").select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank")
