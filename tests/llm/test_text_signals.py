"""Tests that text signals match a byte-by-byte reference implementation. All texts are synthetic."""

import re
import string
import zlib
from collections import Counter
from itertools import pairwise, product
from math import log, sqrt
from random import Random
from statistics import fmean

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from homesift.llm.text_signals import compute_text_signals
from tests.llm.corpus import generate_prose

CHAR_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits]
CHAR_CLASSES += [" \t", "\n\r", ".", ",;:", "!?", "\"'()-"]


def get_char_class(byte: int) -> int:
    char = chr(byte) if byte < 128 else "a"
    return sum(
        class_id for class_id, members in enumerate(CHAR_CLASSES, 1) if char in members
    )


def compute_reference_signals(text: bytes) -> list[float]:
    words = re.findall(rb"\S+", text)
    size = len(text) + 1
    *lines, unterminated_line = re.split(rb"\r\n|\r|\n", text)
    lines += [unterminated_line] if unterminated_line else []
    transition_counts = Counter(pairwise(map(get_char_class, text)))
    return [
        log(1 + len(words)),
        log(1 + size / (len(words) + 1)),
        log(1 + size / (len(lines) + 1)),
        (len(set(words)) + 1) / (len(words) + 1),
        len(b"".join(set(words))) / size,
        sum(a == b for a, b in pairwise(words)) / (len(words) + 1),
        (len(b"".join(set(lines))) + len(lines)) / size,
        min(len(zlib.compress(text, level=1, wbits=-13)), size) / size,
        *(
            sqrt(transition_counts[pair] / size)
            for pair in product(range(len(CHAR_CLASSES) + 1), repeat=2)
        ),
    ]


@given(st.text("abA1é #\t\n\r\x0b.,!(", max_size=200))
@example("")
@example(string.printable)
def test_short_text_is_processed_as_single_chunk(text):
    assert list(compute_text_signals(text.encode())) == pytest.approx(
        compute_reference_signals(text.encode())
    )


def test_long_text_signals_are_averaged_over_equal_chunks_covering_full_text():
    chunks = [
        generate_prose(Random(0), 5000).encode()[:7000],
        b"buy now!!\n" * 700,
        b"#" * 7000,
    ]
    means = map(fmean, zip(*map(compute_reference_signals, chunks)))
    assert list(compute_text_signals(b"".join(chunks))) == pytest.approx(list(means))
