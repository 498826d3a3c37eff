"""Quality rules: how far a text's make-up is from that of its likely language.

Each language of the corpus gets two reference histograms, summed over all its texts:
character classes, and its common words. A text is compared with every language by the
Jensen-Shannon distance (0: equal, 1: nothing in common) and keeps its nearest one. Prose
in an unlisted style, shouting, tables of symbols and word lists are far from all of them.
Fixed rules for very short and self-repeating texts come first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.llm.storage import stored, with_id
from cakeledger.llm.words import Words, split_words, windows

#: Character classes by byte. Bytes inside a character count with its first byte's class.
LOWER, UPPER, DIGIT, BLANK, STOP, SYMBOL, OTHER, WIDE, INNER = range(9)
SYMBOLS = b"#*$%&|<>"
_CLASS = np.full(256, OTHER, np.uint8)
_CLASS[ord("a"):ord("z") + 1] = LOWER
_CLASS[ord("A"):ord("Z") + 1] = UPPER
_CLASS[ord("0"):ord("9") + 1] = DIGIT
_CLASS[[9, 10, 11, 12, 13, 32]] = BLANK
_CLASS[list(b".,;:?'\"-()")] = STOP
_CLASS[list(SYMBOLS)] = SYMBOL
_CLASS[0xC0:] = WIDE
_CLASS[0x80:0xC0] = INNER

#: A word is common in a language if it makes up at least this share of its words.
COMMON_WORD = 0.004
#: Largest distances at which a text is kept: for very long texts, and what is allowed on top
#: for chance, divided by the square root of the text's words.
CHARACTER_LIMIT, CHARACTER_CHANCE = 0.18, 0.8
WORD_LIMIT, WORD_CHANCE = 0.2, 1.3


def class_counts(words: Words) -> np.ndarray:
    """Characters per text and class (the last class, inner bytes, left out)."""
    kinds = _CLASS[words.data]
    return np.stack([np.diff(np.append(0, np.cumsum(kinds == k))[words.text_ends]) for k in range(INNER)], axis=1)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of histograms along the last axis."""
    p = p / np.maximum(p.sum(-1, keepdims=True), 1)
    q = q / np.maximum(q.sum(-1, keepdims=True), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / middle), 0).sum(-1)
        right = np.where(q > 0, q * np.log2(q / middle), 0).sum(-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


def _by_language(batch: pa.RecordBatch):
    """Words of a batch of ``(lang, text)``, each word's language, and the languages of its texts."""
    langs = np.array(batch.column(0).to_pylist(), dtype=object)
    for words in split_words(batch.column(1), lower=True):
        own = langs[words.first:words.first + len(words)]
        yield words, np.repeat(own, np.diff(words.bounds)), own


def _sums(texts: DataFrame, counted, values: list[str]) -> list:
    """Sums of ``values`` by lang, kind and item over what ``counted`` makes of each partition."""
    names = ["lang", "kind", "item", *values]

    def rows(batches):
        found: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for key, *value in counted(batch):
                found[key] = found.get(key, 0) + np.array(value)
        columns = [*zip(*found)] or [()] * 3
        numbers = np.array(list(found.values()), np.int64).reshape(-1, len(values))
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()),
                                          pa.array(columns[2], pa.int64()), *(pa.array(c) for c in numbers.T.copy())], names)

    return (texts.select("lang", "text").filter("lang is not null")
            .mapInArrow(rows, "lang string, kind string, item long, " + ", ".join(f"{v} long" for v in values))
            .groupBy("lang", "kind", "item").agg(*[F.sum(v).alias(v) for v in values]))


def language_references(texts: DataFrame) -> dict[str, tuple[np.ndarray, dict[int, float]]]:
    """Class counts and common words' shares by language, from all of ``texts(lang, text)``.

    A first pass finds the words that can be common: each stretch of text reports those with
    half the asked share, so a word can't have more of the others than that half. At most
    ``2 / COMMON_WORD`` words a language remain. A second pass counts these in full, so the
    result doesn't depend on how the texts are divided. Texts without a language don't count.
    """
    def reported(batch):
        for words, word_lang, own in _by_language(batch):
            per_text = class_counts(words)
            for lang in set(own.tolist()):
                found, times = np.unique(words.hashes[word_lang == lang], return_counts=True)
                total = int(times.sum())
                yield (lang, "total", 0), total, 0
                yield from (((lang, "class", k), int(n), 0) for k, n in enumerate(per_text[own == lang].sum(axis=0)))
                keep = times * 2 >= COMMON_WORD * total
                yield from (((lang, "word", w), n, total) for w, n in zip(found[keep].view(np.int64).tolist(), times[keep].tolist()))

    first = stored(_sums(texts, reported, ["n", "seen"]), "quality")
    totals = {r.lang: r.n for r in first.filter("kind = 'total'").collect()}
    found = {lang: (np.zeros(INNER), {}) for lang in totals}
    for row in first.filter("kind = 'class'").collect():
        found[row.lang][0][row["item"]] = row.n
    whole = first.filter("kind = 'total'").select("lang", F.col("n").alias("total"))
    most = F.col("n") + (F.col("total") - F.col("seen")) * (COMMON_WORD / 2)
    words_of: dict[str, list[int]] = {}
    for row in first.filter("kind = 'word'").join(whole, "lang").filter(most >= F.col("total") * COMMON_WORD).collect():
        words_of.setdefault(row.lang, []).append(row["item"])
    shared = texts.sparkSession.sparkContext.broadcast({k: np.sort(np.array(v, np.int64).view(np.uint64)) for k, v in words_of.items()})

    def counted(batch):
        for words, word_lang, own in _by_language(batch):
            for lang in set(own.tolist()) & set(shared.value):
                known, mine = shared.value[lang], words.hashes[word_lang == lang]
                at = np.minimum(np.searchsorted(known, mine), len(known) - 1)
                times = np.bincount(at[known[at] == mine], minlength=len(known))
                yield from (((lang, "word", w), n) for w, n in zip(known.view(np.int64).tolist(), times.tolist()))

    for row in _sums(texts, counted, ["n"]).collect() if words_of else ():
        if row.n >= COMMON_WORD * totals[row.lang]:
            found[row.lang][1][row["item"]] = row.n / totals[row.lang]
    return found


def _repeated(words: Words, size: int) -> np.ndarray:
    """Words of each text inside runs of ``size`` words that it holds twice or more."""
    runs, out = windows(words.hashes, size), np.zeros(len(words), np.int64)
    for text, (a, b) in enumerate(zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())):
        if b - a > size:
            own = runs[a:b - size + 1]
            order = np.argsort(own, kind="stable")
            equal = own[order][1:] == own[order][:-1]
            if equal.any():
                again = np.zeros(len(own), bool)
                again[order[1:][equal]] = again[order[:-1][equal]] = True
                marks = np.zeros(b - a + 1, np.int64)
                marks[:len(own)] += again
                marks[size:size + len(own)] -= again
                out[text] = np.count_nonzero(np.cumsum(marks)[:-1])
    return out


def _repeated_lines(text: bytes) -> int:
    if b"\n" not in text:
        return 0
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                  least_words: int = 20, repeat_percent: int = 30) -> DataFrame:
    """Every row of ``docs`` with its measures, distances and verdict.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (fewer than ``least_words`` words, or more than ``repeat_percent`` of
    them in repeated runs of eight), ``kept``, ``character_distance``, ``word_distance`` and
    ``nearest_lang`` to ``id_col``. Null and empty texts have no words and fail. The languages
    only shape the references: a text's own one is not used to judge it, and without any
    language in the corpus the fixed rules alone decide. Repeated rows are judged alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                        F.col(text_col).cast("string").alias("text"))
    references = language_references(texts)
    langs = sorted(references)
    vocabulary = np.array(sorted({w for _, words in references.values() for w in words}), np.int64)
    classes = np.array([references[x][0] for x in langs]).reshape(len(langs), INNER)
    shares = np.array([[references[x][1].get(w, 0) for w in vocabulary.tolist()] for x in langs])
    shares = shares.reshape(len(langs), len(vocabulary))
    shared = texts.sparkSession.sparkContext.broadcast((langs, vocabulary, classes, shares))

    def judged(batches):
        langs, vocabulary, classes, shares = shared.value
        order = np.argsort(vocabulary.view(np.uint64))
        known = vocabulary.view(np.uint64)[order]
        # Each language is compared over its own common words; all others are one bin.
        own = [np.flatnonzero(row > 0) for row in shares[:, order]]
        expected = [np.append(row[o], max(0, 1 - row[o].sum())) for row, o in zip(shares[:, order], own)]
        for batch in batches:
            columns = [[] for _ in range(10)]
            for words in split_words(batch.column(2)):
                n_words, kinds = np.diff(words.bounds), class_counts(words)
                repeats = _repeated(words, 8)
                lines = [_repeated_lines(words.data[a:b].tobytes())
                         for a, b in zip(words.text_ends[:-1].tolist(), words.text_ends[1:].tolist())]
                failed = (n_words < least_words) | (100 * repeats > repeat_percent * n_words)
                by_class = np.ones((len(words), max(1, len(langs))))
                by_word = np.ones_like(by_class)
                lowered = next(split_words(batch.column(2).slice(words.first, len(words)), lower=True)).hashes
                place = np.searchsorted(known, lowered) if len(known) else np.zeros(len(lowered), int)
                hit = known[np.minimum(place, len(known) - 1)] == lowered if len(known) else np.zeros(len(lowered), bool)
                text = np.repeat(np.arange(len(words)), n_words)
                counts = np.bincount(text[hit] * max(1, len(known)) + place[hit],
                                     minlength=len(words) * max(1, len(known))).reshape(len(words), -1)
                for k in range(len(langs)):
                    by_class[:, k] = distance(kinds, classes[k])
                    mine = counts[:, own[k]]
                    by_word[:, k] = distance(np.column_stack([mine, n_words - mine.sum(axis=1)]), expected[k])
                best = (by_class / CHARACTER_LIMIT + by_word / WORD_LIMIT).argmin(axis=1)
                rows = np.arange(len(words))
                character, word = by_class[rows, best], by_word[rows, best]
                chance = 1 / np.sqrt(np.maximum(n_words, 1))
                near = ((character <= CHARACTER_LIMIT + CHARACTER_CHANCE * chance)
                        & (word <= WORD_LIMIT + WORD_CHANCE * chance))
                nearest = np.array(langs or [None], dtype=object)[best]
                for column, values in zip(columns, (
                        n_words, kinds.sum(axis=1) - kinds[:, BLANK], kinds[:, SYMBOL], lines, repeats, failed,
                        ~failed & (near | (not langs)), character, word, nearest)):
                    column.extend(values.tolist() if isinstance(values, np.ndarray) else values)
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] * 2 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                 "character_distance", "word_distance", "nearest_lang"])

    return texts.mapInArrow(judged, with_id(texts.schema["id"], "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                            "n_repeat_words long, base_failed boolean, kept boolean, character_distance double, "
                            "word_distance double, nearest_lang string")).withColumnRenamed("id", id_col)
