"""Language identification by the nearest of several centroids per language.

A text is a vector of byte trigrams of its words, weighted by TF-IDF and normalised. Each
language's training texts are clustered into a few centroids, since one language is written
in several styles. A text gets the language of the centroid with the highest cosine; one
that is far from all of them is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cakeledger.llm.storage import with_id
from cakeledger.llm.words import CHUNK_BYTES, split_words

#: Hash bins of the trigrams.
FEATURES = 4096
#: Training texts per language at most, and their centroids.
SAMPLE_PER_LANGUAGE = 600
CENTROIDS = 4
#: Texts with a lower cosine to every centroid are marked as rejected.
LEAST_COSINE = 0.2

_LETTER = regex.compile(r"\p{L}")

#: Bytes as trigrams see them: lower-case letters and inner bytes stay, all else is a gap.
_FOLDED = np.full(256, 32, np.int64)
_FOLDED[ord("a"):ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLDED[128:] = np.arange(128, 256)


@dataclass
class LanguageModel:
    """``centroids`` has unit rows; ``languages`` names each row's language."""

    languages: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray


def trigram_counts(column: pa.Array):
    """Row number and trigram counts of every text; null counts as empty."""
    for words in split_words(column):
        codes = _FOLDED[words.data]
        codes = np.concatenate([[32], codes, [32, 32]])
        grams = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA77 + codes[2:] * 0xC2B2AE3D) >> 7
        inner = codes[1:-1] != 32
        for text, (a, b) in enumerate(zip(words.text_ends[:-1].tolist(), words.text_ends[1:].tolist())):
            counts = np.zeros(FEATURES)
            for low in range(a, b, CHUNK_BYTES):
                part = slice(low, min(b, low + CHUNK_BYTES))
                counts += np.bincount(grams[part][inner[part]] % FEATURES, minlength=FEATURES)
            yield words.first + text, counts


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)


def _clustered(vectors: np.ndarray, clusters: int, rounds: int = 15) -> np.ndarray:
    """Centroids by spherical k-means, started from texts that are far apart."""
    chosen = [_unit(vectors.mean(axis=0))]
    while len(chosen) < min(clusters, len(vectors)):
        chosen.append(vectors[np.max(vectors @ np.array(chosen).T, axis=1).argmin()])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        used = np.unique(nearest)
        centroids = _unit(np.array([vectors[nearest == k].mean(axis=0) for k in used]))
    return centroids


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``labelled(id, text, lang)``: the ``per_language`` texts of each language with the lowest hash.

    The sample bounds what reaches the driver. Every language has its texts in it, however often
    an id or a row repeats. Rows without a language or text don't count.
    """
    draw = F.xxhash64("id", "text", F.lit(17)).alias("draw")
    labelled = labelled.filter("lang is not null and text is not null").select("lang", "text", draw)
    # Spark passes on no more than the lowest draws of each task. One row a language then tells which texts to take.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    highest = (labelled.select("lang", "draw").withColumn("place", place).filter(F.col("place") <= per_language)
               .groupBy("lang").agg(F.max("draw").alias("highest")))
    picked = (labelled.join(F.broadcast(highest), "lang").filter(F.col("draw") <= F.col("highest"))
              .withColumn("place", place).filter(F.col("place") <= per_language).select("lang", "text"))

    def counted(batches):
        for batch in batches:
            vectors = [c.astype(np.float32) for _, c in trigram_counts(batch.column(1))]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in vectors], pa.binary())], ["lang", "counts"])

    rows = picked.mapInArrow(counted, "lang string, counts binary").toArrow()
    if not rows.num_rows:
        return LanguageModel(np.zeros(0, object), np.zeros((0, FEATURES)), np.ones(FEATURES))
    counts = np.frombuffer(b"".join(rows.column(1).to_pylist()), np.float32).reshape(-1, FEATURES)
    langs = np.array(rows.column(0).to_pylist(), dtype=object)
    weights = np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))) + 1
    vectors = _unit(np.log1p(counts) * weights)
    names, centroids = [], []
    for lang in sorted(set(langs)):
        own = vectors[(langs == lang) & (counts.sum(axis=1) > 0)]
        if len(own):
            centroids.append(_clustered(own, CENTROIDS))
            names += [lang] * len(centroids[-1])
    return LanguageModel(np.array(names, object), np.concatenate(centroids or [np.zeros((0, FEATURES))]), weights)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text",
                     least_cosine: float = LEAST_COSINE) -> DataFrame:
    """``id_col``, ``lang_pred``, ``score`` (the cosine) and ``rejected`` for every row of ``docs``.

    A null text, or one without a letter, is ``und`` with score 0, as is every text when the
    model has no language. A rejected text still names its nearest language. Only the text
    is used; other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predicted(batches):
        model = shared.value
        for batch in batches:
            texts, names, scores = batch.column(1), [], []
            for row, counts in trigram_counts(texts):
                # Signs outside ASCII have trigrams too, so the text itself tells whether it has a letter.
                if not len(model.languages) or not counts.any() or not _LETTER.search(texts[row].as_py()):
                    names.append("und")
                    scores.append(0.0)
                    continue
                cosines = model.centroids @ _unit(np.log1p(counts) * model.weights)
                best = int(cosines.argmax())
                names.append(model.languages[best])
                scores.append(float(min(1.0, max(0.0, cosines[best]))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array([s < least_cosine for s in scores], pa.bool_())], ["id", "lang_pred", "score", "rejected"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(predicted, with_id(texts.schema["id"], "lang_pred string, score double, rejected boolean")).withColumnRenamed("id", id_col)
