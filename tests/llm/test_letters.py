"""Texts without any letter have no language. The texts are made up for the test."""

from __future__ import annotations

import pytest

from carelake.llm.language import n_grams


@pytest.mark.parametrize("text", [None, "", "½", "① ②", "12 _ !?", "²³"])
def test_no_letters_no_features(text):
    assert not len(n_grams(text))


def test_numeric_signs_beside_words_are_left_out():
    assert n_grams("ab ½ cd").tolist() == n_grams("ab cd").tolist()
    assert len(n_grams("語"))
