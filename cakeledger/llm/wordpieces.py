"""Token counts by greedy longest match, without building the tokens.

A trie over the vocabulary gets a failure link and a popped-token count per node: when no
child fits the next byte, the tokens that longest match would emit from the node's string
are popped at once and matching goes on from the link's node. Every byte is read once.
Distinct words of a chunk are matched side by side, one byte of each per step.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cakeledger.llm.storage import with_id
from cakeledger.llm.words import split_words

#: With so few words left to match, bytes are read in a plain loop.
FEW_WORDS = 16


@dataclass
class Automaton:
    """``edges`` holds sorted ``node * 256 + byte``, ``children`` the node behind each edge."""

    edges: np.ndarray
    children: np.ndarray
    fail: np.ndarray
    popped: np.ndarray
    rest: np.ndarray


def read_vocabulary(path: str) -> list[bytes]:
    """Tokens of a rank file with lines of base64 and rank."""
    with open(path, "rb") as lines:
        return [base64.b64decode(line.split()[0]) for line in lines if line.strip()]


def build_automaton(vocabulary: Iterable[bytes]) -> Automaton:
    """The matching automaton; single bytes outside the vocabulary count as one token each."""
    tokens = {t for t in vocabulary if t} | {bytes([b]) for b in range(256)}
    children: dict[int, int] = {}
    parents, whole = [0], [False]
    for token in sorted(tokens, key=len):
        node = 0
        for byte in token:
            edge = node * 256 + byte
            if edge not in children:
                children[edge] = len(parents)
                parents.append(edge)
                whole.append(False)
            node = children[edge]
        whole[node] = True
    fail, popped, rest = [0] * len(parents), [0] * len(parents), [0] * len(parents)
    depth = [0] * len(parents)
    for node in range(1, len(parents)):
        depth[node] = depth[parents[node] >> 8] + 1
    for node in sorted(range(1, len(parents)), key=depth.__getitem__):
        if whole[node]:
            popped[node] = 1
        else:
            parent, byte = divmod(parents[node], 256)
            link, popped[node] = fail[parent], popped[parent]
            while link * 256 + byte not in children:
                popped[node] += popped[link]
                link = fail[link]
            fail[node] = children[link * 256 + byte]
        rest[node] = popped[node] + rest[fail[node]]
    edges = np.array(sorted(children), np.int64)
    return Automaton(edges, np.array([children[e] for e in edges.tolist()], np.int32),
                     *(np.array(x, np.int32) for x in (fail, popped, rest)))


def match_lengths(automaton: Automaton, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Tokens in every ``data[start:end]``, each read with a space in front."""
    edges, children = automaton.edges, automaton.children
    state = np.full(len(starts), children[np.searchsorted(edges, 32)], np.int64)
    tokens, place = np.zeros(len(starts), np.int64), starts.astype(np.int64)
    active = np.flatnonzero(place < ends)
    while len(active) > FEW_WORDS:
        byte, open_ = data[place[active]].astype(np.int64), active
        while len(open_):
            edge = state[open_] * 256 + byte
            at = np.minimum(np.searchsorted(edges, edge), len(edges) - 1)
            found = edges[at] == edge
            state[open_[found]] = children[at[found]]
            open_, byte = open_[~found], byte[~found]
            tokens[open_] += automaton.popped[state[open_]]
            state[open_] = automaton.fail[state[open_]]
        place[active] += 1
        active = active[place[active] < ends[active]]
    if len(active):
        step = _steps(automaton)
        for word in active.tolist():
            node, count = int(state[word]), 0
            for byte in data[place[word]:ends[word]].tobytes():
                while (after := step.get(node * 256 + byte)) is None:
                    count += int(automaton.popped[node])
                    node = int(automaton.fail[node])
                node = after
            state[word], tokens[word] = node, tokens[word] + count
    return tokens + automaton.rest[state]


def _steps(automaton: Automaton) -> dict[int, int]:
    if not hasattr(automaton, "steps"):
        automaton.steps = dict(zip(automaton.edges.tolist(), automaton.children.tolist()))
    return automaton.steps


def count_tokens(docs: DataFrame, vocabulary: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words`` and ``n_tokens`` of every text, one row per row of ``docs``.

    Each word, with a space before it, is split by greedy longest match over the tokens of
    the rank file ``vocabulary`` (by default the byte-level one in ``TOKENIZER_DIR``); other
    white space has no tokens. Null and empty texts count 0. Other columns are not read.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shared = docs.sparkSession.sparkContext.broadcast(build_automaton(read_vocabulary(path)))

    def counted(batches):
        for batch in batches:
            n_words, n_tokens = [], []
            for words in split_words(batch.column(1)):
                _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                lengths = match_lengths(shared.value, words.data, words.starts[first], words.ends[first])
                sums = np.append(0, np.cumsum(lengths[which]))
                n_words.append(np.diff(words.bounds))
                n_tokens.append(np.diff(sums[words.bounds]))
            empty = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.concatenate(x or empty), pa.int64()) for x in (n_words, n_tokens))],
                ["id", "n_words", "n_tokens"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(counted, with_id(texts.schema["id"], "n_words long, n_tokens long")).withColumnRenamed("id", id_col)
