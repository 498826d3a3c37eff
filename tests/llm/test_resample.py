"""Importance resampling: checksums against the standard library, results against a plain restatement."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cakeledger.llm import queries
from cakeledger.llm.resample import crc32_spans, feature_buckets, resample_to_target
from cakeledger.llm.words import split_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest=1):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return found, [" ".join(found[i:i + n]) for n in range(1, longest + 1) for i in range(len(found) - n + 1)]


def by_hand(docs, target, percent=10, longest=1, buckets=10_000, least=20, seed=2024):
    def bucket(feature):
        return zlib.crc32(feature.encode()) % buckets

    corpus = Counter(bucket(f) for _, t in docs for f in features(t, longest)[1])
    wanted = Counter(bucket(f) for t in target for f in features(t, longest)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    rows = []
    for key, text in docs:
        words, found = features(text, longest)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
                     for b in map(bucket, found))
        h = int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([key, len(found), weight, score, None, len(words)])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted(tuple(r[:5]) for r in rows)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.binary(min_size=1, max_size=400), min_size=1, max_size=8))
def test_checksums_of_spans(parts):
    ends = np.cumsum([len(p) for p in parts])
    got = crc32_spans(np.frombuffer(b"".join(parts), np.uint8), np.append(0, ends[:-1]), ends)
    assert got.tolist() == [zlib.crc32(p) for p in parts]


def test_word_runs_are_joined_by_one_space():
    texts = ["One,  two -- DREI", None, "é", "", "a\nb"]
    words = next(split_words(pa.array(texts), bare=True))
    text, found = feature_buckets(words, 3, 1 << 20)
    want = Counter((i, zlib.crc32(f.encode()) % (1 << 20)) for i, t in enumerate(texts) for f in features(t, 3)[1])
    assert Counter(zip(text.tolist(), found.tolist())) == want


def test_query_equals_restatement(spark, sf_small, odd_dir):
    for folder in (sf_small, odd_dir):
        docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        target = [r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
        got = queries.documents_like_benchmark(spark, folder).collect()
        assert Counter(map(tuple, got)) == Counter(by_hand(docs, target))
        assert any(r["rank"] for r in got)


def test_longer_runs_and_other_settings(spark):
    draw = random.Random(3)
    docs = [(i, " ".join(draw.choices(["red", "Blue", "x" * 300, "grün", "7"], k=i % 40))) for i in range(300)]
    target = ["red red x blue", "", "7 7 7"]
    frame = spark.createDataFrame([(i, t, 0, 1) for i, t in docs], "key int, body string, row int, at int").repartition(7)
    got = resample_to_target(frame, spark.createDataFrame([(t,) for t in target], "text string"), 35, 2, 97, 5, 11, "key", "body")
    assert sorted(map(tuple, got.collect())) == by_hand(docs, target, 35, 2, 97, 5, 11)


def test_repeated_rows_nulls_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text)] * 10 + [(None, text), (2, None), (3, "")], "doc_id int, text string")
    none = spark.createDataFrame([], "text string")
    rows = resample_to_target(docs, none, 50).collect()
    assert sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5]
    assert {(r.n_features, r.weight) for r in rows if r.doc_id in (2, 3)} == {(0, 0)}
    assert resample_to_target(docs.limit(0), none).count() == 0
