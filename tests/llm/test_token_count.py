"""Token counts against the sentencepiece library."""

from __future__ import annotations

import os
import random
import unicodedata

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from scorelake.llm.token_count import CountingTransducer, count_tokens, transducer_of_process

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=PATH)
OURS = transducer_of_process(PATH)

PIECES = ["a", "the", "tion", "ing", "Über", "eeee", "1234", "<s>", "</s>", "<unk>", "<0x41>", "▁", "日本", "😀", "é", "́", "\x00", " ", "  ", "     ", "\n", "\t", ".", "ation", "un", "re", "s"]
TEXT = st.lists(st.one_of(st.sampled_from(PIECES), st.text("aeinorst ", max_size=12), st.characters(exclude_categories=["Cs"])), max_size=14).map("".join)


@settings(max_examples=4000, deadline=None)
@given(TEXT)
def test_counts_equal_library(text):
    assert OURS.count(text) == len(LIBRARY.encode(text))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["a", "th", "tion", "ee", "1", "日本", "    ", "é"]), min_size=20, max_size=90).map("".join))
def test_long_words_pass_through_several_chunks(text):
    assert OURS.count(text) == len(LIBRARY.encode(text))


def test_texts_without_spaces_leave_no_more_than_the_bound():
    usable = [(piece, score) for piece, score in OURS.score.items()]
    small = CountingTransducer(usable, remembered=2_000)
    draw = random.Random(3)
    for _ in range(100):
        text = "".join(draw.choices("abcdefghinorst", k=3_000))
        assert small.count(text) == len(LIBRARY.encode(text))
        assert len(small.states) <= 2_100 and small.kept <= 2_001
        assert max(map(len, small.start.chunks), default=0) <= 32


def test_every_row_is_counted(spark):
    rows = [(1, "some words"), (None, None), (2, ""), (2, "x" * 30_000 + " " * 70_000 + "y"), (3, "very long " * 20_000)]
    docs = spark.createDataFrame(rows, "n_chars long, text string")
    got = {(r["n_chars"], r["text"]): r["n_tokens"] for r in count_tokens(docs, PATH).collect()}
    assert got == {(i, t): len(LIBRARY.encode(t or "")) for i, t in rows}
    assert count_tokens(docs.limit(0), PATH).count() == 0


def test_a_model_that_rewrites_text_is_refused(monkeypatch):
    class Folding(SentencePieceProcessor):
        def encode(self, text):
            return super().encode(unicodedata.normalize("NFKC", text))

    monkeypatch.setattr("sentencepiece.SentencePieceProcessor", Folding)
    with pytest.raises(ValueError, match="rewrites text"):
        transducer_of_process.__wrapped__(PATH)
