"""Range asymmetric numeral coding of token ids with one static frequency table per file.

The ids are cut into blocks, each block into interleaved lanes with a 64-bit state of their own; all
lanes of all blocks advance together as arrays. The table of block positions and token counts lets a
reader start at any block, and every block has a checksum of its ids.
"""

from __future__ import annotations

import json
import zlib

import numpy as np

MAGIC = b"TOKANS01"
LANES = 64
BLOCK = 1 << 16
SCALE = 20  # frequencies add up to at most 2**SCALE
LOW, WORD = np.uint64(1 << 32), np.uint64(32)


def _frequencies(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids, their scaled frequencies, and each id's place among them."""
    if len(ids) and ids.max() < 1 << 22:  # a vocabulary: count by id instead of sorting
        by_id = np.bincount(ids)
        symbols = np.flatnonzero(by_id)
        counts, places = by_id[symbols], (np.cumsum(by_id > 0) - 1)[ids]
    else:
        symbols, places, counts = np.unique(ids, return_inverse=True, return_counts=True)
    room = (1 << SCALE) - max(2, len(symbols))
    if room < len(symbols):
        raise ValueError("too many distinct ids for the frequency table")
    return symbols, np.maximum(1, counts * room // max(1, len(ids))).astype(np.uint64), places


def encode(ids: np.ndarray, **directory: np.ndarray) -> bytes:
    """A file with the ids; ``directory`` are further integer arrays to store with them."""
    ids = np.asarray(ids, dtype=np.uint32)
    symbols, freq, places = _frequencies(ids)
    start = np.concatenate(([0], np.cumsum(freq)[:-1])).astype(np.uint64) if len(freq) else freq
    blocks = -(-len(ids) // BLOCK)
    steps = -(-len(ids) // (blocks * LANES)) if blocks else 0
    padded = np.full(blocks * steps * LANES, freq.argmax() if len(freq) else 0, dtype=np.int64)
    padded[: len(ids)] = places
    padded = padded.reshape(blocks, steps, LANES)

    state = np.full((blocks, LANES), LOW, dtype=np.uint64)
    words, given = np.zeros(padded.shape, dtype=np.uint32), np.zeros(padded.shape, dtype=bool)
    for step in range(steps - 1, -1, -1):
        f = freq[padded[:, step]]
        full = (state >> np.uint64(64 - SCALE)) >= f
        words[:, step], given[:, step] = state & np.uint64(0xFFFFFFFF), full
        state = np.where(full, state >> WORD, state)
        whole = state // f
        state = (whole << np.uint64(SCALE)) + (state - whole * f) + start[padded[:, step]]

    size = steps * LANES
    arrays = {
        "symbols": symbols,
        "frequencies": freq,
        "states": state.ravel(),
        "block_words": given.sum(axis=(1, 2)),
        "block_tokens": np.diff(np.minimum(np.arange(blocks + 1) * size, len(ids))),
        "block_crc32": np.array([zlib.crc32(ids[b * size : (b + 1) * size].tobytes()) for b in range(blocks)]),
    }
    packed = {name: zlib.compress(np.ascontiguousarray(a, dtype="<u8" if name == "states" else "<i8").tobytes(), 1) for name, a in (arrays | directory).items()}
    header = json.dumps({"steps": steps, "arrays": {name: len(data) for name, data in packed.items()}}).encode()
    return b"".join([MAGIC, len(header).to_bytes(8, "little"), header, *packed.values(), words[given].astype("<u4").tobytes()])


def read_directory(data: bytes) -> tuple[dict[str, np.ndarray], int, int]:
    """The file's arrays, the steps of a block, and where the coded words begin."""
    if data[:8] != MAGIC:
        raise ValueError("not a file of coded token ids")
    at = 16 + int.from_bytes(data[8:16], "little")
    header, arrays = json.loads(data[16:at]), {}
    for name, size in header["arrays"].items():
        arrays[name] = np.frombuffer(zlib.decompress(data[at : at + size]), dtype="<u8" if name == "states" else "<i8")
        at += size
    return arrays, header["steps"], at


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids of the blocks from ``first`` to before ``last``, checked against their checksums."""
    arrays, steps, at = read_directory(data)
    ends = np.concatenate(([0], np.cumsum(arrays["block_words"])))
    chosen = slice(first, len(arrays["block_tokens"]) if last is None else last)
    tokens, checks = arrays["block_tokens"][chosen], arrays["block_crc32"][chosen]
    if not len(tokens):
        return np.zeros(0, dtype=np.uint32)
    coded = np.frombuffer(data, dtype="<u4", offset=at)
    freq = arrays["frequencies"].astype(np.uint64)
    start = np.cumsum(freq) - freq
    symbol_at = np.repeat(np.arange(len(freq)), freq.astype(np.int64))

    state = arrays["states"].reshape(-1, LANES)[chosen].copy()
    read = ends[:-1][chosen].copy()
    out = np.empty((len(tokens), steps, LANES), dtype=np.int64)
    for step in range(steps):
        slot = state & np.uint64((1 << SCALE) - 1)
        symbol = symbol_at[slot.astype(np.int64)]
        out[:, step] = symbol
        state = freq[symbol] * (state >> np.uint64(SCALE)) + slot - start[symbol]
        low = state < LOW
        lane, place = np.nonzero(low), (read[:, None] + np.cumsum(low, axis=1) - 1)[low]
        state[lane] = (state[lane] << WORD) | coded[place]
        read += low.sum(axis=1)
    ids = arrays["symbols"].astype(np.uint32)[out.reshape(len(tokens), -1)]
    parts = [row[:n] for row, n in zip(ids, tokens.tolist(), strict=True)]
    for number, (part, crc) in enumerate(zip(parts, checks.tolist(), strict=True)):
        if zlib.crc32(part.tobytes()) != crc:
            raise ValueError(f"block {chosen.start + number} is damaged")
    return np.concatenate(parts)
