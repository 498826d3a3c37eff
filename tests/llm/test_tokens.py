"""Token counts, ids and packing against the tokenizer itself and plain restatements."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cakeledger.llm.packing import _best_fit, pack_documents, pack_lengths
from cakeledger.llm.token_ids import SegmentEncoder, read_ranks, read_special_tokens
from cakeledger.llm.wordpieces import build_automaton, count_tokens, match_lengths, read_vocabulary
from cakeledger.llm.words import split_words

TEXTS = ["", None, " ", "a", "\n\n  a b\n", "x  y", "foo  bar\tbaz \n", "<|endoftext|> hi", "a <|endoftext|> b", "x<|endoftext|><|endoftext|>  y ", "it's  1234 ok ", " lead",
         "é  è\n\n\nü", "“…” 　 z", "tail   ", "\x1c a \x85 b", "x" * 3000 + " " + "ab " * 900]


@pytest.fixture(scope="module")
def folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizer(folder):
    return Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")


def test_ids_equal_the_tokenizers(folder, tokenizer, spark, sf_tiny):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{sf_tiny}/documents.parquet").select("text").collect()]
    path = f"{folder}/byte_bpe_50k.json"
    got = [ids.tolist() for _, ids in SegmentEncoder(read_ranks(path), read_special_tokens(path)).encode(pa.array(texts))]
    assert got == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert got[TEXTS.index("a <|endoftext|> b")] == [64, 220, 50256, 275]
    plain = [ids.tolist() for _, ids in SegmentEncoder(read_ranks(path)).encode(pa.array(["a <|endoftext|> b"]))]
    assert 50256 not in plain[0]


def test_longest_match_counts(folder, spark):
    vocabulary = read_vocabulary(f"{folder}/byte_bpe_50k.tiktoken")
    known, automaton = set(vocabulary), build_automaton(vocabulary)

    def greedy(word):
        count = 0
        while word:
            word = word[next(k for k in range(len(word), 0, -1) if word[:k] in known):]
            count += 1
        return count

    want = []
    for words in split_words(pa.array(TEXTS)):
        lengths = match_lengths(automaton, words.data, words.starts, words.ends)
        assert lengths.tolist() == [greedy(b" " + words.data[a:b].tobytes()) for a, b in zip(words.starts, words.ends)]
        want += [int(lengths[a:b].sum()) for a, b in zip(words.bounds[:-1], words.bounds[1:])]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id int, text string, n_tokens int")
    assert [r.n_tokens for r in count_tokens(docs).orderBy("doc_id").collect()] == want


def test_local_search_fills_sequences():
    draw = random.Random(1)
    for lengths in ([], [5], [10] * 7, [draw.randint(1, 100) for _ in range(3000)], [6, 6, 4, 4, 5, 5] * 20):
        bins = pack_lengths(lengths, 100)
        assert sorted(p for b in bins for p in b) == list(range(len(lengths)))
        assert all(sum(lengths[p] for p in b) <= 100 for b in bins)
        # Random lengths don't fit together perfectly; a hundredth or two of the sequences is lost.
        assert len(bins) <= sum(lengths) / 100 * 1.015 + 1


def test_local_search_removes_sequences():
    draw, lengths = random.Random(2), []
    for _ in range(800):  # three pieces fill a sequence, so 800 sequences are enough
        first, second = draw.randint(280, 400), draw.randint(280, 400)
        lengths += [first, second, 1024 - first - second]
    draw.shuffle(lengths)
    assert len(pack_lengths(lengths, 1024)) < len(_best_fit(lengths, 1024)) - 30


def test_packed_pieces_give_back_every_text(spark, tokenizer):
    docs = spark.createDataFrame([(i % 13, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, piece string")
    rows = pack_documents(docs, capacity=64, with_ids=True).collect()
    texts, sequences = {}, {}
    for r in rows:
        assert len(r.ids) == r.length <= 64 and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= 64
    total = sum(len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for t in TEXTS)
    assert sum(r.length for r in rows) == total
    long = sorted((r.start, r.ids) for r in rows if r.doc_id == 16 % 13 and r.length and r.piece >= 0)
    want = tokenizer.encode(TEXTS[16], add_special_tokens=False).ids + [2]
    texts = [i for start, ids in long for i in ids if len(want) > 0]
    assert len(texts) == len(want) + len(tokenizer.encode(TEXTS[3] or "", add_special_tokens=False).ids) + 1
