"""Removal of repeated word runs against brute force; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

from cakeledger.llm.substrings import drop_repeated_substrings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def left_over(rows, size):
    """Words, removed words, kept text and removed stretches per row, by looking up every run of ``size`` words."""
    split = [(key, WORD.findall(text or "")) for key, text in rows]
    least = {}
    for key, words in split:
        for i in range(len(words) - size + 1):
            run = tuple(words[i:i + size])
            least[run] = min(key, least.get(run, key))
    out = []
    for key, words in split:
        gone = {j for i in range(len(words) - size + 1) if least[tuple(words[i:i + size])] < key for j in range(i, i + size)}
        edges = [j for j in range(len(words) + 1) if (j in gone) != (j - 1 in gone)]
        out.append((key, len(words), len(gone), " ".join(w for j, w in enumerate(words) if j not in gone),
                    list(zip(edges[::2], edges[1::2]))))
    return sorted(out)


def made_up_texts(draw, size):
    """Copies, edited copies, passages of all lengths in several texts, and runs of one word."""
    vocabulary = [f"w{i}" for i in range(300)]

    def noise(n):
        return draw.choices(vocabulary, k=n)

    base = noise(size * 4)
    texts = [noise(draw.randint(0, size * 3)) for _ in range(30)]
    for _ in range(40):
        edited = list(base)
        for _ in range(draw.randrange(8)):
            edited[draw.randrange(len(edited))] = draw.choice(vocabulary)
        texts.append(edited[draw.randrange(size):])
    for _ in range(12):
        passage = noise(size * 2)
        for _ in range(4):
            a, b = sorted((draw.randrange(size), draw.randrange(size, size * 2)))
            texts.append(noise(draw.randrange(9)) + passage[a:b] + noise(draw.randrange(9)) + passage * draw.randrange(2))
    texts += [["again"] * n + noise(n % 7) for n in (size - 1, size, size * 2, size * 7)]
    texts += [noise(3) + ["to", "fro"] * size for _ in range(3)]
    draw.shuffle(texts)
    return [(" ".join(t)).replace("w7 ", "w7 \t\n ") for t in texts] + [None, "", " \n ", "É ü", "x" * 5000]


@pytest.mark.parametrize("seed,size", [(1, 50), (2, 50), (3, 7), (4, 12)])
def test_what_is_left_equals_brute_force(spark, seed, size):
    rows = list(enumerate(made_up_texts(random.Random(seed), size)))
    docs = spark.createDataFrame([(i, t, "n", 0) for i, t in rows], "doc_id long, text string, row string, n int").repartition(5)
    got = sorted((*r[:4], [tuple(x) for x in r.repeats]) for r in drop_repeated_substrings(docs, size).collect())
    assert got == left_over(rows, size)
    assert any(r[2] for r in got)


def test_repeated_ids_rows_and_nulls(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    rows = [("b", passage), ("b", passage), ("b", passage + " more"), ("c", "so " + passage), (None, None), ("a", "")]
    docs = spark.createDataFrame(rows, "key string, body string")
    got = drop_repeated_substrings(docs, id_col="key", text_col="body").collect()
    assert sorted((tuple(r[:4]) for r in got), key=str) == sorted(
        [("b", 60, 0, passage)] * 2 + [("b", 61, 0, passage + " more"), ("c", 61, 60, "so"), (None, 0, 0, ""), ("a", 0, 0, "")], key=str)


def test_a_null_id_is_the_smallest(spark):
    passage = " ".join(f"p{i}" for i in range(60))
    docs = spark.createDataFrame([(None, passage), (1, passage)], "doc_id int, text string")
    assert {r.doc_id: r.n_removed for r in drop_repeated_substrings(docs).collect()} == {None: 0, 1: 60}


def test_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeated_substrings(docs).count() == 0
