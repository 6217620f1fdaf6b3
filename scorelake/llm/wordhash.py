"""Words of many texts as arrays, and XXH64 of many slices of one buffer at once."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))  # the constants of XXH64


@dataclass
class Words:
    """The words of several texts in one buffer, each followed by one space.

    ``starts`` has each word's position in ``buffer`` and, at the end, that after the last word's space;
    ``first`` has each text's first word and, at the end, the number of words.
    """

    buffer: np.ndarray
    starts: np.ndarray
    first: np.ndarray


def words_of_texts(texts: Sequence[bytes]) -> Words:
    """Split UTF-8 texts at ASCII white space (space, tab, line feed, vertical tab, form feed, return)."""
    split = [t.split() for t in texts]
    first = np.concatenate(([0], np.cumsum([len(w) for w in split]))).astype(np.int64)
    joined = b"".join(b" ".join(w) + b" " for w in split if w)
    buffer = np.frombuffer(joined + bytes(8), dtype=np.uint8)  # room to read eight bytes at any word
    starts = np.concatenate(([0], np.flatnonzero(buffer == 32) + 1)).astype(np.int64)
    return Words(buffer, starts, first)


def text_batches(texts: Sequence[bytes | None], limit: int = 1 << 21) -> Iterator[list[bytes]]:
    """Texts in order, in lists of about ``limit`` bytes (or one longer text); null is empty."""
    batch, size = [], 0
    for text in texts:
        batch.append(text or b"")
        size += len(batch[-1])
        if size >= limit:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _rotated(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _round(acc: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _rotated(acc + lane * P2, 31) * P1


def xxh64(buffer: np.ndarray, starts: np.ndarray, lengths: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of every slice ``buffer[start : start + length]``; the buffer has eight spare bytes at its end."""
    out = np.empty(len(starts), dtype=np.uint64)
    if not len(starts):
        return out
    at = np.ndarray((len(buffer) - 7,), dtype="<u8", buffer=buffer, strides=(1,))
    order = np.argsort(lengths, kind="stable")
    sizes, begins = np.unique(lengths[order], return_index=True)
    with np.errstate(over="ignore"):
        for size, rows in zip(sizes.tolist(), np.split(order, begins[1:]), strict=True):
            out[rows] = _same_length(buffer, at, starts[rows], size, np.uint64(seed))
    return out


def _same_length(buffer: np.ndarray, at: np.ndarray, pos: np.ndarray, size: int, seed: np.uint64) -> np.ndarray:
    pos, left = pos.copy(), size
    if size >= 32:
        lanes = [np.full(len(pos), s, dtype=np.uint64) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
        while left >= 32:
            lanes = [_round(acc, at[pos + 8 * i]) for i, acc in enumerate(lanes)]
            pos += 32
            left -= 32
        acc = sum((_rotated(x, by) for x, by in zip(lanes, (1, 7, 12, 18), strict=True)), np.uint64(0))
        for lane in lanes:
            acc = (acc ^ _round(np.uint64(0), lane)) * P1 + P4
    else:
        acc = np.full(len(pos), seed + P5, dtype=np.uint64)
    acc = acc + np.uint64(size)
    while left >= 8:
        acc = _rotated(acc ^ _round(np.uint64(0), at[pos]), 27) * P1 + P4
        pos += 8
        left -= 8
    if left >= 4:
        acc = _rotated(acc ^ ((at[pos] & np.uint64(0xFFFFFFFF)) * P1), 23) * P2 + P3
        pos += 4
        left -= 4
    for _ in range(left):
        acc = _rotated(acc ^ (buffer[pos].astype(np.uint64) * P5), 11) * P1
        pos += 1
    acc = (acc ^ (acc >> np.uint64(33))) * P2
    acc = (acc ^ (acc >> np.uint64(29))) * P3
    return acc ^ (acc >> np.uint64(32))


def numbered(keys: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Each value's number among the distinct ones, and those."""
    encoded = keys.dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), encoded.dictionary


def numbered_words(texts: Sequence[bytes], table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """The number of each word, of its text and of its piece; the distinct words, and their hashes.

    ``table`` translates the bytes first; words then lie between spaces, and pieces between line feeds.
    """
    joined = b"\n".join([t.translate(table) for t in texts])
    buffer = np.frombuffer(joined, dtype=np.uint8)
    cut, inside = buffer == 10, np.zeros(len(buffer) + 2, dtype=bool)
    inside[1:-1] = ~cut & (buffer != 32)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    cuts, ends = np.flatnonzero(cut), np.concatenate(([0], np.cumsum(lengths)))
    letters = buffer[inside[1:-1]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends.astype("<i8")), pa.py_buffer(letters)])
    ids, distinct = numbered(words)
    offsets = np.frombuffer(distinct.buffers()[1], dtype="<i8")[distinct.offset : distinct.offset + len(distinct) + 1]
    content = np.frombuffer((distinct.buffers()[2] or b"") and distinct.buffers()[2].to_pybytes() + bytes(8), dtype=np.uint8)
    hashes = xxh64(content, offsets[:-1], np.diff(offsets)) if len(distinct) else np.empty(0, dtype=np.uint64)
    text = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")
    return ids, text, np.searchsorted(cuts, starts), distinct, hashes
