"""Token ids of whole texts under a byte-level BPE tokenizer.

The tokenizer never joins text across the start of a run of white space, so a text's ids
are those of its segments (white space and the word behind it) in order. Each distinct
segment is encoded once; the ids of all texts are then gathered in one step.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

from cakeledger.llm.words import Words, mix, split_words

#: Distinct segments kept from chunk to chunk; past this the store starts afresh.
KEPT_SEGMENTS = 1_000_000

#: First two bytes of the white space outside ASCII, which may continue a run.
_WIDE_SPACE = [0xC285, 0xC2A0, 0xE19A, 0xE280, 0xE281, 0xE380]

#: How byte-level tokenizers of this kind split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level tokenizer file (JSON), without its special tokens.

    The file writes printable bytes as themselves and the others, in order, as characters
    from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    codes = {chr(b): b for b in plain}
    codes |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {token["content"] for token in content["added_tokens"]}
    return {bytes(codes[c] for c in token): number
            for token, number in content["model"]["vocab"].items() if token not in special}


def read_special_tokens(path: str) -> dict[str, int]:
    """Strings of a tokenizer file that are one token each wherever they stand in a text, with their ids."""
    with open(path, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


class SegmentEncoder:
    """Encodes texts with the tokens and ids of ``read_ranks``; merges go by ascending id.

    The strings of ``special_tokens`` get their own ids; without any, they are ordinary text.
    """

    def __init__(self, ranks: dict[bytes, int], special_tokens: dict[str, int] | None = None):
        self.special = [text.encode() for text in special_tokens or ()]
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special_tokens or {})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self._forget()

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.lengths = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode_ordinary(text.decode("utf-8", "replace")), np.uint32)

    def _whole_ids(self, text: bytes) -> np.ndarray:
        return np.array(self.encoding.encode(text.decode("utf-8", "replace"), allowed_special="all"), np.uint32)

    def _places_of_special(self, data: np.ndarray) -> list[int]:
        text = data.tobytes() if self.special else b""
        return [match.start() for token in self.special for match in re.finditer(re.escape(token), text)]

    def _learn(self, keys: np.ndarray, texts: list[bytes]) -> None:
        """``texts`` start with white space, so that their joint ids are each one's in order."""
        found = self._ids(b"".join(texts))
        ends = np.searchsorted(np.cumsum(self.sizes[found]), np.cumsum([len(t) for t in texts])) + 1
        lengths = np.diff(np.append(0, ends))
        places = len(self.ids) + ends - lengths
        self.ids = np.concatenate([self.ids, found])
        keys = np.concatenate([self.keys, keys])
        order = np.argsort(keys)
        self.keys = keys[order]
        self.places = np.concatenate([self.places, places])[order]
        self.lengths = np.concatenate([self.lengths, lengths])[order]

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
        """Row number and uint32 ids of every text; null counts as empty."""
        for words in split_words(column):
            yield from self._encode_chunk(words)

    def _encode_chunk(self, words: Words) -> Iterator[tuple[int, np.ndarray]]:
        data, text_ends, bounds = words.data, words.text_ends, words.bounds
        # A segment runs from the end of the word before it (or the text's start) to its word's end.
        filled = bounds[1:] > bounds[:-1]
        begins = np.append(0, words.ends[:-1]) if len(words.ends) else np.zeros(0, np.int64)
        openings = bounds[:-1][filled]
        begins[openings] = text_ends[:-1][filled]
        gap = words.starts - begins
        alone = gap == 1
        codes = np.zeros(len(gap), np.uint64)
        codes[alone] = data[begins[alone]]
        for at in np.flatnonzero(gap > 1).tolist():
            codes[at] = hash(data[begins[at]:words.starts[at]].tobytes()) & 0xFFFFFFFFFFFF | 1 << 50
        with np.errstate(over="ignore"):
            keys = mix(words.hashes + mix(codes))
        # A text's first word may have no white space in front; it is encoded by itself.
        bare = gap == 0
        distinct, first, which = np.unique(keys[~bare], return_index=True, return_inverse=True)
        first = np.flatnonzero(~bare)[first]
        if len(self.keys) > KEPT_SEGMENTS:
            self._forget()
        new = ~np.isin(distinct, self.keys, assume_unique=True)
        if new.any():
            self._learn(distinct[new], [data[a:b].tobytes() for a, b in zip(
                begins[first[new]].tolist(), words.ends[first[new]].tolist())])
        segment = np.zeros(len(gap), np.int64)
        segment[~bare] = np.searchsorted(self.keys, distinct)[which]
        pairs = (data[:-1].astype(np.uint16) << 8 | data[1:]) if len(data) else data
        wide = np.flatnonzero(np.isin(pairs, _WIDE_SPACE)) if data.max(initial=0) >= 0xC2 else np.zeros(0, int)
        wide = np.append(wide, self._places_of_special(data)).astype(np.int64)
        wide = set((np.searchsorted(text_ends, wide, side="right") - 1).tolist())
        for text in range(len(words)):
            start, end, low, high = int(text_ends[text]), int(text_ends[text + 1]), bounds[text], bounds[text + 1]
            if text in wide:
                ids = self._whole_ids(data[start:end].tobytes())
            else:
                opening = low < high and bare[low]
                head = self._ids(data[start:words.ends[low]].tobytes()) if opening else self.ids[:0]
                low += opening
                own = segment[low:high]
                counts = self.lengths[own]
                ends = np.cumsum(counts)
                total = int(ends[-1]) if len(ends) else 0
                ids = self.ids[np.repeat(self.places[own] - ends + counts, counts) + np.arange(total)]
                last = int(words.ends[high - 1]) if bounds[text] < high else start
                tail = self._ids(data[last:end].tobytes()) if last < end else self.ids[:0]
                ids = np.concatenate([head, ids, tail])
            yield words.first + text, ids
