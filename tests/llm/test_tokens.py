"""Word-wise encoding against the tokenizers library on whole texts."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scorelake.llm.tokens import WordwiseEncoder

FILES = {"byte_bpe_50k.json": True, "word_bpe_49k.json": False}
PATHS = {name: os.path.join(os.environ["TOKENIZER_DIR"], name) for name in FILES}
WHOLE = {name: Tokenizer.from_file(path) for name, path in PATHS.items()}
OURS = {name: WordwiseEncoder(path, FILES[name], memory=20_000) for name, path in PATHS.items()}

PIECES = ["a", "The", "it's", "'ll", "é", "é", "́", "ß", "Σ", "ΑΣ", "12", "!?", "<|endoftext|>", "日本", "😀", " ", " ", "\x1c", "\x85", "\x0b", "\x0c", "　", "​", "\x00", " ", "  ", "   ", "\n", "\n\n", "\t", "\r\n"]


@pytest.mark.parametrize("name", FILES)
@settings(max_examples=1500, deadline=None)
@given(texts=st.lists(st.lists(st.one_of(st.sampled_from(PIECES), st.characters(exclude_categories=["Cs"])), max_size=12).map("".join), min_size=1, max_size=4))
def test_ids_equal_whole_text_encoding(name, texts):
    for text, ids in zip(texts, OURS[name].encode(texts), strict=True):
        assert ids.tolist() == WHOLE[name].encode(text, add_special_tokens=False).ids


def test_null_and_long_texts():
    long = "word " * 50_000 + "\n\n end"
    for name, ours in OURS.items():
        null, empty, ids = ours.encode([None, "", long])
        assert len(null) == len(empty) == 0
        assert ids.tolist() == WHOLE[name].encode(long, add_special_tokens=False).ids


def test_remembered_words_stay_within_their_memory():
    for name, path in PATHS.items():
        ours = WordwiseEncoder(path, FILES[name], memory=100_000)
        ours.encode(["abc" * 1_000 + str(i) for i in range(1_000)])
        assert not ours.known and not ours.older
        for start in range(0, 5_000, 500):
            texts = [f"one w{i}" for i in range(start, start + 500)]
            ours.encode(texts)
            assert ours.known_bytes <= 50_000 and len(ours.known) + len(ours.older) < 1_000
