"""Token ids of whole texts by a public tokenizer file, with repeated words encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np

#: A run of plain white space with the word after it. The tokenizers split there whatever surrounds it.
SPACED_WORD = re.compile("[ \n\t\r]*[^ \n\t\r]+|[ \n\t\r]+")
WORD = re.compile("[^ \n\t\r]+")
#: Longer words are encoded each time: they rarely come back, and a text without spaces is one word.
LONGEST_REMEMBERED = 64
#: Characters of the texts that are looked up together, and new words that the library encodes together.
TOGETHER, GROUP = 1 << 20, 256
#: About what a remembered word takes besides its characters and ids.
ENTRY_BYTES = 180
#: Marks that are tokens of their own behind a word.
MARKS = frozenset(".,;:!?")
SPACES = frozenset(["", *" \n\t\r"])


def text_groups(texts: Sequence[str | None], limit: int = TOGETHER) -> Iterator[Sequence[str | None]]:
    """Texts in order, in slices of about ``limit`` characters (or one longer text)."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= limit:
            yield texts[first : i + 1]
            first, size = i + 1, 0
    if first < len(texts):
        yield texts[first:]


class WordwiseEncoder:
    """Encodes texts as ``Tokenizer.encode(text, add_special_tokens=False)`` does, word by word.

    ``keeps_spaces`` says whether white space belongs to the tokens, as in byte-level vocabularies that
    split at ``\\s+(?!\\S)|\\s+``, or is dropped. Words met before are looked up. The words kept take about
    ``memory`` bytes at most; beyond that, those not met again since the last time are forgotten.
    """

    def __init__(self, path: str, keeps_spaces: bool, memory: int = 256 << 20):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task for each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_spaces = keeps_spaces
        self.memory = memory
        self.known: dict[str, bytes | bool] = {}
        self.older: dict[str, bytes | bool] = {}
        self.known_bytes = 0
        vocabulary = self.tokenizer.get_vocab()
        self.bounds = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        for token, number in vocabulary.items():  # tokens that begin a spaced word, or end a word
            self.bounds[number] = token.startswith("Ġ") if keeps_spaces else token.endswith("</w>")

    def _split(self, text: str) -> list[str]:
        if self.keeps_spaces:
            return SPACED_WORD.findall(text)
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # white space for str.split alone
            return WORD.findall(text)
        return text.split()

    def encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        """The ids of every text as unsigned 32-bit integers; null counts as empty."""
        return [ids for group in text_groups(texts) for ids in self._encode(group)]

    def _encode(self, texts: Sequence[str | None]) -> list[np.ndarray]:
        split = [self._split(text or "") for text in texts]
        found = [list(map(self.known.get, words)) for words in split]
        gaps = [[i for i, ids in enumerate(own) if ids is None] if None in own else () for own in found]
        learned = self._learn({words[i] for words, own in zip(split, gaps, strict=True) for i in own})
        for words, own, missing in zip(split, found, gaps, strict=True):
            for i in missing:
                own[i] = learned[words[i]]
        return [self._joined(text, own) for text, own in zip(texts, found, strict=True)]

    def _learn(self, words: set[str]) -> dict[str, bytes | bool]:
        """The ids of words that ``known`` lacks; False for one whose ids depend on what follows it."""
        learned = {word: self.older[word] for word in words & self.older.keys()} if self.older else {}
        words -= learned.keys()
        long = {word for word in words if len(word) > LONGEST_REMEMBERED}
        learned.update(self._encoded(words - long if long else words))
        size = sum(map(len, learned)) + sum(map(len, filter(None, learned.values()))) + ENTRY_BYTES * len(learned)
        if self.known_bytes + size > self.memory // 2:
            self.older, self.known, self.known_bytes = self.known, {}, 0
        if size <= self.memory // 2:
            self.known.update(learned)
            self.known_bytes += size
        for word in long:
            learned.update(self._each([word]))
        return learned

    def _encoded(self, words: Iterable[str]) -> dict[str, bytes | bool]:
        """The ids of each word. Plain words are encoded in joined groups, whose ids are then cut apart."""
        plain, other, out = [], [], {}
        for word in words:
            if word[0] == " " and word[1:2] not in SPACES if self.keeps_spaces else word.isalpha() or word[-1] in MARKS and word[:-1].isalpha():
                plain.append(word)
            else:
                other.append(word)
        for at in range(0, len(plain), GROUP):
            group = plain[at : at + GROUP]
            cut = self._cut(group)
            if cut is None:
                other += group
            else:
                out.update(zip(group, cut, strict=True))
        for at in range(0, len(other), GROUP):
            out.update(self._each(other[at : at + GROUP]))
        return out

    def _cut(self, group: list[str]) -> list[bytes] | None:
        """The ids of plain words, encoded together; None if they do not show where each word ends.

        A spaced word has at least one token that begins with a space, a bare one at least one that ends a
        word, or two with a mark behind it. So if the total is right, every word has just its own.
        """
        text = ("" if self.keeps_spaces else " ").join(group)
        ids = self._ids(text)
        marked = np.flatnonzero(self.bounds[ids])
        if self.keeps_spaces:
            if len(marked) != len(group) or len(text.split()) != len(group):
                return None
            cuts = [*(4 * marked).tolist(), 4 * len(ids)]
        else:
            last = np.cumsum([1 + (word[-1] in MARKS) for word in group])
            if len(marked) != last[-1]:
                return None
            cuts = [0, *(4 * marked[last - 1] + 4).tolist()]
        joined = ids.tobytes()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _each(self, words: Iterable[str]) -> Iterator[tuple[str, bytes | bool]]:
        words = list(words)
        for word, found in zip(words, self.tokenizer.encode_batch_fast(words, add_special_tokens=False), strict=True):
            joins = self.keeps_spaces and word[-1].isspace() and word.strip(" \n\t\r")  # a rarer white space and a run of spaces
            yield word, False if joins else np.array(found.ids, dtype="<u4").tobytes()

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")

    def _joined(self, text: str | None, found: list[bytes | bool]) -> np.ndarray:
        return self._ids(text) if False in found else np.frombuffer(b"".join(found), dtype="<u4")


@lru_cache(maxsize=1)
def encoder_of_process(path: str, keeps_spaces: bool) -> WordwiseEncoder:
    """The encoder that the tasks of one Python worker share, with the words it has met."""
    return WordwiseEncoder(path, keeps_spaces)
