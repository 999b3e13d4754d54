"""Long texts are hashed in pieces with the same result."""

from __future__ import annotations

import random

import numpy as np
import pytest

from leaselake.llm import texts


@pytest.mark.parametrize("text", ["w" * 500, " " * 300, "\n a b  c" * 60, "é🙂 " * 40 + "x" * 90 + " end"])
def test_pieces_end_between_words(monkeypatch, text):
    data = np.frombuffer(text.encode(), np.uint8)
    offsets = np.array([0, len(data)])
    whole, before = texts.hashed_words(data, offsets, texts.SPACED)
    monkeypatch.setattr(texts, "GROUP_BYTES", random.Random(len(text)).randrange(7, 60))
    pieces, again = texts.hashed_words(data, offsets, texts.SPACED)
    assert pieces.tolist() == whole.tolist() and again.tolist() == before.tolist()
