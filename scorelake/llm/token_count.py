"""Token counts of whole texts by a finite-state transducer compiled from a piece vocabulary.

Reading a text, the transducer is always in a state that holds what byte-pair merging may still change: the
places from which a vocabulary piece can yet end, each with the token before it. A transition carries the
number of tokens by which the count of the text so far changes. States and transitions are compiled when
first met. No piece reaches over the start of a word, so there every state acts as the start state.

Texts are read in chunks of a few characters. A chunk maps each state before it to a state and a count, and the
maps of a text's chunks compose in order. What a chunk does to a state is worked out once by single characters
and then kept with the state. So common words take one step, and a text without spaces takes no more memory
than any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
#: A chunk: a word with a few spaces before it, or a part of a longer word or run of spaces.
CHUNK = re.compile(" {0,8}[^ ]{1,24}| {1,8}")
#: Texts whose counts tell models that rewrite text or do not merge by score.
PROBES = ["", " ", "  two  spaces ", "tab\tand\nline ", "ﬁ Ａ ½ ① e\u0301 é", "日本語 😀\u200d😀", "\x00\x7f", "ABC abc 0123456789", "▁a▁▁b"]


class State:
    """``places``: for each open place the text read since, the token before it, and the count there less the count now."""

    __slots__ = ("places", "spaced", "steps", "chunks")

    def __init__(self, places: tuple[tuple[str, str, int], ...]):
        self.places = places
        self.spaced = places[-1][1][-1:] in ("", " ")  # whether a further space belongs to the same word
        self.steps: dict[str, tuple[State, int]] = {}
        self.chunks: dict[str, tuple[State, int]] = {}


class CountingTransducer:
    """Counts the tokens of byte-pair merging with byte fallback over scored pieces.

    About ``remembered`` states and as many chunks are kept; beyond that, all are compiled anew.
    """

    def __init__(self, pieces: Iterable[tuple[str, float]], remembered: int = 500_000):
        self.score = {piece.replace(SPACE, " "): score for piece, score in pieces}
        if any(" " in piece.lstrip(" ") for piece in self.score):
            raise ValueError("a piece reaches over the start of a word")
        self.remembered = remembered
        self.beginnings = {piece[:n] for piece in self.score for n in range(1, len(piece) + 1)}
        self.follows: dict[tuple[str, str], bool] = {}
        self.start = State((("", "", 0),))
        self.states = {self.start.places: self.start}
        self.kept = 0

    def _forget(self) -> None:
        for state in self.states.values():
            state.chunks.clear()
        self.kept = 0
        if len(self.states) > self.remembered:
            for state in self.states.values():  # states refer to each other
                state.steps.clear()
            self.states = {self.start.places: self.start}

    def merged(self, text: str) -> list[str]:
        """Byte-pair merging as defined: the best-scored neighbours first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = max(((self.score.get(a + b, -float("inf")), -i) for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))), default=(None, 0))
            if best == -float("inf"):
                break
            parts[-at : 2 - at] = [parts[-at] + parts[1 - at]]
        return parts

    def _can_follow(self, left: str, token: str) -> bool:
        """Whether merging leaves the two tokens apart, which decides it for any text around them."""
        if not left:
            return True
        if (left, token) not in self.follows:
            self.follows[left, token] = self.merged(left + token) == [left, token]
        return self.follows[left, token]

    def _step(self, state: State, char: str) -> tuple[State, int]:
        if char == " " and not state.spaced:
            state = self.start
        places, last, change = [], char, None
        for text, left, count in state.places:
            text += char
            if change is None and (text in self.score or text == char) and self._whole(text) and self._can_follow(left, text):
                last = text
                change = count + (1 if text in self.score else len(char.encode("utf-8", "replace")))
            if text in self.beginnings:
                places.append((text, left, count))
        after = (*((t, left, count - change) for t, left, count in places), ("", last, 0))
        if after not in self.states:
            self.states[after] = State(after)
        return self.states[after], change

    def _whole(self, piece: str) -> bool:
        """Whether merging makes the piece out of its own characters."""
        if len(piece) > 1 and ("", piece) not in self.follows:
            self.follows["", piece] = self.merged(piece) == [piece]
        return len(piece) == 1 or self.follows["", piece]

    def _map(self, before: State, chunk: str) -> tuple[State, int]:
        """The state that a chunk leads to, and the tokens it adds."""
        if max(self.kept, len(self.states)) > self.remembered:
            self._forget()
        state, total = before, 0
        for char in chunk:
            if char not in state.steps:
                state.steps[char] = self._step(state, char)
            state, change = state.steps[char]
            total += change
        before.chunks[chunk] = state, total
        self.kept += 1
        return state, total

    def count(self, text: str | None) -> int:
        """The tokens of a text, as the library counts them. Null and empty texts have none."""
        if not text:
            return 0
        state, total = self.start, 0
        for found in CHUNK.finditer(" " + text.replace(SPACE, " ")):
            chunk = found[0]
            if chunk[0] == " " and not state.spaced:
                state = self.start
            state, added = state.chunks.get(chunk) or self._map(state, chunk)
            total += added
        return total


@lru_cache(maxsize=1)
def transducer_of_process(path: str) -> CountingTransducer:
    """The transducer of a sentencepiece model file, shared by the tasks of one Python worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    usable = (i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))
    transducer = CountingTransducer((model.id_to_piece(i), model.get_score(i)) for i in usable)
    pieces = [model.id_to_piece(i) for i in range(0, model.get_piece_size(), 1 + model.get_piece_size() // 500)]
    for text in [*PROBES, "".join(pieces), "".join(reversed(pieces))]:
        if transducer.count(text) != len(model.encode(text)):
            raise ValueError(f"{path} rewrites text or does not merge pieces by score: its tokens cannot be counted")
    return transducer


def count_tokens(docs: DataFrame, model: str, into: str = "n_tokens") -> DataFrame:
    """Every row of ``docs`` with the number of its text's tokens by a sentencepiece byte-pair ``model`` file.

    The model must take text unchanged but for one space before it, as models without normalisation do. Another
    model, or one that does not merge pieces by their score, raises an error.
    Null and empty texts have no tokens. ``into`` must not name a column of ``docs``.
    """
    text_at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = transducer_of_process(model)
        for batch in batches:
            counts = pa.array([transducer.count(t.as_py()) for t in batch.column(text_at)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, into])

    return docs.select(*[F.col(f"`{c}`") for c in docs.columns]).mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, T.LongType())]))
