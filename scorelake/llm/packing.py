"""Packing of tokenized documents into sequences of a fixed length by minimum bin slack.

Every task takes windows of documents. Whole sequences are cut from long documents; for each further
sequence a subset-sum over the remaining lengths, held as the bits of one integer, finds the lengths that
fill it best.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.llm.tokens import encoder_of_process

#: Tokens of the documents that are packed together.
WINDOW_TOKENS = 2_000_000
TEXTS = 512
SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def best_filling(counts: dict[int, int], size: int) -> dict[int, int]:
    """How many pieces of each length fill ``size`` best: the longest fitting piece, and others up to the least slack.

    Bit ``n`` of ``reached`` says that some of the pieces so far add up to ``n``; the steps are kept and
    walked back from the best sum to the pieces that make it.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= size), reverse=True)
    if not lengths:
        return {}
    chosen = {lengths[0]: 1}
    room = size - lengths[0]
    reached, steps, within = 1, [], (1 << (room + 1)) - 1
    for length in lengths:
        left = min(counts[length] - chosen.get(length, 0), room // length)
        together = 1
        while left > 0 and not reached >> room & 1:  # 1, 2, 4, ... pieces at once
            together = min(together, left)
            steps.append((length, together, reached))
            reached |= reached << length * together & within
            left -= together
            together *= 2
    total = reached.bit_length() - 1
    for length, together, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + together
            total -= length * together
    return chosen


def pack(lengths: list[int], size: int) -> tuple[list[list[tuple[int, int, int]]], list[tuple[int, int, int]]]:
    """Sequences of pieces ``(document, start, length)`` that hold exactly ``size`` tokens, and the pieces left over.

    Less than ``size`` tokens are left over. A document is cut where no choice of whole pieces fills a sequence.
    """
    full, rest = [], defaultdict(list)
    for doc, length in enumerate(lengths):
        cut = length - length % size
        full += [[(doc, start, size)] for start in range(0, cut, size)]
        if length > cut:
            rest[length - cut].append((doc, cut, length - cut))
    counts, tokens = {n: len(p) for n, p in rest.items()}, sum(n * len(p) for n, p in rest.items())
    while tokens >= size:
        chosen = best_filling(counts, size)
        slack = size - sum(n * c for n, c in chosen.items())
        times = 1 if slack else min(counts[n] // c for n, c in chosen.items())
        for _ in range(times):
            full.append([rest[n].pop() for n, c in chosen.items() for _ in range(c)])
        for n, c in chosen.items():
            counts[n] -= c * times
        if slack:  # every piece left is longer than the slack, or it would have been chosen
            longest = max(n for n, c in counts.items() if c)
            doc, start, length = rest[longest].pop()
            full[-1].append((doc, start, slack))
            rest[length - slack].append((doc, start + slack, length - slack))
            counts[longest] -= 1
            counts[length - slack] = counts.get(length - slack, 0) + 1
        tokens -= size * times
    return full, [piece for pieces in rest.values() for piece in pieces]


def _short_sequences(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """The last pieces in sequences of falling powers of two, which need no padding."""
    left, out = sum(length for _, _, length in pieces), []
    pieces = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        out.append([])
        while room:
            doc, start, length = pieces.pop()
            taken = min(length, room)
            out[-1].append((doc, start, taken))
            if taken < length:
                pieces.append((doc, start + taken, length - taken))
            room -= taken
    return out


def pack_documents(docs: DataFrame, tokenizer: str, keeps_spaces: bool = False, end_id: int = 2, size: int = 4096, window_tokens: int = WINDOW_TOKENS) -> DataFrame:
    """The documents' token ids, each text's followed by ``end_id``, cut into pieces that fill sequences of ``size``.

    Returns one row per piece: ``doc_id, start`` (the document's ids before it), ``length, doc_tokens,
    sequence_id, offset`` (its place in the sequence) and ``ids`` as little-endian unsigned 32-bit integers.
    Sequences hold exactly ``size`` tokens, except the last ones of a task, whose lengths are powers of two.
    Null and empty texts consist of the end id; every row is packed, also if ids are null or repeated.
    ``sequence_id`` is unique, not gapless. Documents stay in their task: nothing is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = encoder_of_process(tokenizer, keeps_spaces), np.array([end_id], dtype=np.uint32)
        sequence = TaskContext.get().partitionId() << 36
        held: list[tuple[int | None, int, int, np.ndarray]] = []  # id, ids already packed, ids in all, ids to pack

        def emit(sequences: list[list[tuple[int, int, int]]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            for at in range(0, len(sequences), 256):
                rows = []
                for pieces in sequences[at : at + 256]:
                    offset = 0
                    for doc, start, length in pieces:
                        doc_id, before, total, ids = held[doc]
                        rows.append((doc_id, before + start, length, total, sequence, offset, ids[start : start + length].astype("<u4").tobytes()))
                        offset += length
                    sequence += 1
                kinds = [pa.int64()] * 6 + [pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        tokens, left = 0, []
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                some = batch.slice(at, TEXTS)
                for doc_id, ids in zip(some.column(0).to_pylist(), encoder.encode(some.column(1).to_pylist()), strict=True):
                    held.append((doc_id, 0, len(ids) + 1, np.concatenate((ids, end))))
                    tokens += len(ids) + 1
                if tokens >= window_tokens:
                    full, left = pack([len(h[3]) for h in held], size)
                    yield from emit(full)
                    held = [(held[d][0], held[d][1] + start, held[d][2], held[d][3][start : start + length].copy()) for d, start, length in left]
                    tokens = sum(length for _, _, length in left)
        full, left = pack([len(h[3]) for h in held], size)
        yield from emit(full)
        yield from emit(_short_sequences(left))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SCHEMA)
