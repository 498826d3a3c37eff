"""The similarity join and repeated passages against brute force over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from cakeledger.llm import jaccard
from cakeledger.llm.jaccard import jaccard_components
from cakeledger.llm.passages import cut_repeated_passages, repeated_passages
from cakeledger.operators.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def made_up_texts(seed=5):
    """Random texts, copies with growing numbers of edits, a shared passage, and odd rows."""
    draw = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base = draw.choices(vocabulary, k=140)
    shared = draw.choices(vocabulary, k=70)
    texts = [" ".join(draw.choices(vocabulary, k=draw.randint(1, 200))) for _ in range(120)]
    for i in range(160):
        edited = list(base)
        for _ in range(i % 20):
            edited[draw.randrange(len(edited))] = draw.choice(vocabulary)
        texts.append(" ".join(edited))
    texts += [" ".join(draw.choices(vocabulary, k=30) + shared + draw.choices(vocabulary, k=30)) for _ in range(25)]
    texts += [None, "", " \n\t ", "one", "ONE", "one two three", "one two three", "é à b c", "x " * 3000]
    return list(enumerate(texts))


def brute_components(rows, percent=75):
    sets = [frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if (w := words(t)) else frozenset() for _, t in rows]
    parent = list(range(len(rows)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    links = [0] * len(rows)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                parent[find(i)] = find(j)
                links[i] += 1
                links[j] += 1
    least = defaultdict(lambda: 1 << 60)
    for i, (key, _) in enumerate(rows):
        least[find(i)] = min(least[find(i)], key)
    return sorted((key, len(sets[i]), least[find(i)], links[i]) for i, (key, _) in enumerate(rows))


def test_components_equal_brute_force(spark):
    rows = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, key string, n int").repartition(5)
    assert sorted(map(tuple, jaccard_components(docs).collect())) == brute_components(rows)


@pytest.mark.parametrize("block", [1, 7, 40])
def test_components_do_not_depend_on_the_size_of_families(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK", block)
    rows = made_up_texts(8)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, jaccard_components(docs).collect())) == brute_components(rows)


def chained_texts(count):
    """Made-up texts that each share a third of their words with the next one: all chained, none linked."""
    draw = random.Random(3)
    parts = [[f"w{draw.randrange(10 ** 9)}" for _ in range(60)] for _ in range(2 * count + 1)]
    return [(i, " ".join(sum(parts[2 * i:2 * i + 3], []))) for i in range(count)]


def test_chained_texts_are_compared_with_their_neighbours_only(spark):
    def compared(count):
        docs = spark.createDataFrame(chained_texts(count), "doc_id long, text string").select("text")
        edges = jaccard._candidates(jaccard._prefix_rows(docs, 5, 75, jaccard._common_shingles(docs, 5)), 75)
        return jaccard._tasks(edges).count()

    few, many = compared(1500), compared(3000)
    assert 1500 < few < 2 * 1500 and few * 1.8 < many < few * 2.2


def test_components_of_no_texts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_components(docs).count() == 0 and repeated_passages(docs).count() == 0


def test_connected_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


@pytest.fixture(scope="module")
def passages(spark):
    rows = made_up_texts(9)[:305]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    return rows, docs, repeated_passages(docs).collect()


def shared_windows(texts, size=50):
    """Runs of ``size`` words that more than one text holds."""
    holders = defaultdict(set)
    for i, text in texts.items():
        for j in range(len(text) - size + 1):
            holders[tuple(text[j:j + size])].add(i)
    return {k: v for k, v in holders.items() if len(v) > 1}


def test_reported_passages_match(passages):
    rows, _, found = passages
    split = {i: words(t) for i, t in rows}
    assert shared_windows(split)
    for r in found:
        assert r.n_words >= 50 and r.doc_id != r.first_doc_id
        assert split[r.doc_id][r.start:r.end] == split[r.first_doc_id][r.first_start:r.first_start + r.n_words]


def test_cutting_leaves_no_shared_passage_and_other_texts_alone(passages):
    rows, docs, found = passages
    cut = {r.doc_id: r.text for r in cut_repeated_passages(docs).collect()}
    touched = {r.doc_id for r in found}
    assert set(cut) == {i for i, _ in rows}
    assert not shared_windows({i: words(t) for i, t in cut.items()})
    assert all(cut[i] == t for i, t in rows if i not in touched)
    assert all(len(words(cut[i])) < len(words(t)) for i, t in rows if i in touched)


def test_a_text_with_part_of_a_passage_does_not_hide_it(spark):
    draw = random.Random(4)

    def noise(n):
        return [f"w{draw.randrange(10 ** 9)}" for _ in range(n)]

    texts = []
    for _ in range(80):
        passage = noise(60)
        texts += [noise(9) + part + noise(9) for part in (passage, passage, passage[12:48], passage[10:47])]
    texts += [["again"] * 90, ["again"] * 200 + noise(5), noise(5) + ["again"] * 120]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    cut = {r.doc_id: words(r.text) for r in cut_repeated_passages(docs).collect()}
    assert not shared_windows(cut)
    lost = [len(t) - len(cut[i]) for i, t in enumerate(texts)]
    assert sum(lost[:-3]) == 80 * 60
    assert sorted(lost[-3:]) in ([0, 90, 120], [0, 90, 200], [0, 120, 200])  # one text keeps its stretch
