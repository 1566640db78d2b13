"""Remembered words give the same token ids as encoding each whole text."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from carelake.llm.tokens import text_encoder, tokenizer_file

# Made up for the test: white space, accents, punctuation and scripts in unusual places.
TEXTS = ["", " ", "\n", "  A\n\n b ", "Don't, DON'T! it's.", "a.B,c'S", "é, Á.b x,́y", "ΑΣ. İI.", "中文。,x?!", "a\t,b .c", "x" * 5000 + ",", "≮ (a), b.)"]


@pytest.mark.parametrize("known_words", [3, 200_000])
def test_ids_equal_those_of_whole_texts(known_words):
    rules = Path(tokenizer_file()).read_text(encoding="utf-8")
    encode = text_encoder(rules, known_words)
    whole = [np.array(e.ids, "<u4").tobytes() for e in Tokenizer.from_str(rules).encode_batch(TEXTS, add_special_tokens=False)]
    for _ in range(3):
        assert encode(pa.array(TEXTS)) == whole
        assert encode(pa.array(TEXTS).slice(4, 3)) == whole[4:7]
    assert encode(pa.array([], pa.string())) == []
