"""Which open mentions become personal data. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from deskflow.llm import personal_data as pd
from deskflow.llm.words import blocks


def spans(text, pairs):
    """What is found after `pairs` pairs of look-alike card numbers, all of one kind, were counted."""
    digits, chain = np.zeros((pd.NONE, pd.MAX_DIGITS + 1)), np.zeros((pd.NONE, pd.NONE))
    digits[2, 16] = chain[2, 2] = pairs
    potentials = pd.Potentials(digits, chain, np.array([pairs, 0.0]), np.zeros((pd.LABELS, pd.CONTEXTS)))
    (block,) = blocks(pa.array([text]))
    return [(s["kind"], text[s["start"] : s["end"]], s["certain"]) for s in pd.find_spans(block, potentials)[0].to_pylist()[0]]


@pytest.mark.parametrize("pairs", [0, 1_000_000])
def test_labels_do_not_depend_on_the_size_of_the_table(pairs):
    assert spans("4111111111111112 and 4111111111111112", pairs) == []
    assert spans("4111111111111112 " * 9, pairs) == []
    found = spans("4111 1111 1111 1111 or 9111111111111111", pairs)
    assert found == [("card", "4111 1111 1111 1111", True), ("card", "9111111111111111", False)]


def test_names_are_found_beside_letters_that_grow_in_lower_case():
    text = "İstanbul: jo.doe77@mail.example.com wrote; JO.DOE77 again"
    assert spans(text, 0) == [("email", "jo.doe77@mail.example.com", True), ("email", "JO.DOE77", False)]
