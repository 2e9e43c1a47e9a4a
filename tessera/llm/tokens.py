"""Byte-pair encoding of many texts, each distinct word encoded once.

A token never spans a single space between two other characters: the space
begins the next word's token.  So texts can be cut there, and since most words
recur, a task encodes each distinct word once and looks the others up.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken

from tessera.llm.words import EXACT_BYTES, chunks, hash_runs

#: How the vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's one added token.  Its id is the first behind those of the merged bytes.
END_OF_TEXT = "<|endoftext|>"
#: Words kept between chunks; with chunks of this size a worker stays some 50 MB above its start.
_MOST_CACHED = 100_000
_SPACE = 32
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True


@lru_cache(maxsize=2)
def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


class WordEncoder:
    """Encodes texts to arrays of token ids; texts are cut at the added token first, which has an id of its own."""

    def __init__(self, folder: str | None = None):
        self.encoding = load_encoding(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY))
        self.vocabulary_size = self.encoding.n_vocab + 1  # with the added token
        self.dtype = np.dtype("<u2" if self.encoding.n_vocab < 1 << 16 else "<u4")
        self.token_bytes = np.array([len(self.encoding.decode_single_token_bytes(i)) if i < self.encoding.n_vocab else 0
                                     for i in range(self.encoding.n_vocab)], np.int64)
        self._forget()

    def _forget(self) -> None:
        """Known words: sorted hashes, and where each word's ids stand in ``table``."""
        self.keys = np.zeros(0, np.uint64)
        self.first = self.size = np.zeros(0, np.int64)
        self.table = np.zeros(0, self.dtype)

    def encode(self, texts) -> Iterator[np.ndarray]:
        mark = np.array([self.encoding.n_vocab], self.dtype)
        for part in chunks(texts):
            pieces = [(t or "").split(END_OF_TEXT) for t in texts[part]]
            encoded = self._encode_chunk([p.encode("utf-8", "replace") for cut in pieces for p in cut])
            for cut in pieces:
                ids = next(encoded)
                if len(cut) > 1:
                    ids = np.concatenate([ids, *(a for _ in cut[1:] for a in (mark, next(encoded)))])
                yield ids

    def _learn(self, raw: bytes, keys: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        """Encode new words.  Those that could follow each other in a text are encoded as one text."""
        data = np.frombuffer(raw, np.uint8)
        second = data[np.minimum(starts + 1, len(data) - 1)]
        joined = ((data[starts] == _SPACE) & (ends - starts > 1) & (second < 128) & ~_WHITE[second] & ~_WHITE[data[ends - 1]])
        order = np.argsort(~joined, kind="stable")
        n = int(joined.sum())
        pieces = [raw[a:b].decode("utf-8") for a, b in zip(starts[order].tolist(), ends[order].tolist(), strict=True)]
        ids = np.array(self.encoding.encode_ordinary("".join(pieces[:n])), self.dtype)
        lengths = (ends - starts)[order]
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum(lengths[:n])) + 1
        single = [np.array(self.encoding.encode_ordinary(p), self.dtype) for p in pieces[n:]]
        sizes = np.concatenate([np.diff(stops, prepend=0), [len(s) for s in single]]).astype(np.int64)
        first = np.concatenate([self.first, len(self.table) + np.cumsum(sizes) - sizes])
        self.table = np.concatenate([self.table, ids, *single])
        keys = np.concatenate([self.keys, keys[order]])
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.first, self.size = keys[by_key], first[by_key], np.concatenate([self.size, sizes])[by_key]

    def _encode_chunk(self, parts: list[bytes]) -> Iterator[np.ndarray]:
        raw = b"".join(parts)
        bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
        if not raw:
            yield from (np.zeros(0, self.dtype) for _ in parts)
            return
        data = np.frombuffer(raw, np.uint8)
        white = _WHITE[data]
        cut = np.zeros(len(data), bool)
        # Between two characters beyond ASCII the space may be part of a longer run of white space.
        cut[1:-1] = (data[1:-1] == _SPACE) & ~white[:-2] & ~white[2:] & ((data[:-2] < 128) | (data[2:] < 128))
        cut[bounds[:-1][bounds[:-1] < len(data)]] = True
        starts = np.flatnonzero(cut)
        keys, at, where = np.unique(hash_runs(data, starts, EXACT_BYTES), return_index=True, return_inverse=True)
        if len(self.keys) > _MOST_CACHED:
            self._forget()
        new = ~np.isin(keys, self.keys, assume_unique=True)
        if new.any():
            self._learn(raw, keys[new], starts[at[new]], np.append(starts[1:], len(data))[at[new]])
        word = np.searchsorted(self.keys, keys)[where]
        size = self.size[word]
        stop = np.cumsum(size)
        ids = self.table[np.repeat(self.first[word] - stop + size, size) + np.arange(stop[-1])]
        edges = np.concatenate([[0], stop])[np.searchsorted(starts, bounds)]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield ids[a:b]
