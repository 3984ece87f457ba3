"""The lattice of a word against a plain recursion over its bytes, on made-up words."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from panelhouse.llm.byte_pairs import RANKS_FILE, read_ranks
from panelhouse.llm.lattice_scores import Pieces, lattice
from panelhouse.llm.words import find_words

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def pieces():
    made = Pieces(RANKS)
    made.weigh(np.random.default_rng(1).integers(0, 1000, len(made.ranks)).astype(float))
    return made


def plainly(word: bytes, logs: dict[bytes, float]) -> float:
    """The log-probability of a blank and ``word``, over all ways to cut them."""
    text = b" " + word
    longest = max(map(len, logs))
    reached = [0.0] + [-np.inf] * len(text)
    for end in range(1, len(text) + 1):
        for begin in range(max(end - longest, 0), end):
            if text[begin:end] in logs:
                reached[end] = np.logaddexp(reached[end], reached[begin] + logs[text[begin:end]])
    return reached[-1]


def test_words_of_any_length(pieces):
    ranks = read_ranks(RANKS)
    tokens = [ranks.bytes[b - n:b].tobytes() for b, n in zip(ranks.ends.tolist(), ranks.lengths.tolist())]
    logs = {tokens[r]: log for r, log in zip(pieces.ranks.tolist(), pieces.logs.tolist())}
    rng = random.Random(3)
    words = ["".join(rng.choices(["the", "ing", "un", "e", "=", "/", "q"], k=n))[:n] for n in (1, 2, 16, 17, 63, 64, 65, 66, 96, 130, 500)]
    words += ["".join(rng.choices("今日本語中文人大学生", k=n)) for n in (5, 21, 22, 30, 160)] + ["=" * 200, "https://example.org/" + "a-b/" * 30]
    found = find_words(pa.array([" ".join(words)]))
    uses = np.zeros(len(pieces.ranks))
    scores = lattice(found, found.starts, found.ends, pieces, uses)
    assert scores.tolist() == pytest.approx([plainly(w.encode(), logs) for w in words])
    # Pieces used, in the mean over all segmentations, make up the words and their blanks.
    sizes = np.array([len(tokens[r]) for r in pieces.ranks])
    assert uses @ sizes == pytest.approx(sum(len(w.encode()) + 1 for w in words))
