"""Language-agnostic, document-level features for training text quality models."""

import zlib
from math import ceil, log1p
from operator import eq

import numpy as np

# Character classes, numbered from 1. All other ASCII characters fall into class 0 (symbols).
_CHAR_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n\r",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
]
_N_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = bytes(
    next(
        (
            class_id
            for class_id, members in enumerate(_CHAR_CLASSES, 1)
            if byte in members
        ),
        0,
    )
    for byte in range(256)
)
_SEGMENT_BYTES = 8192

N_SUMMARY_STATS = 8
N_SIGNALS = N_SUMMARY_STATS + _N_CHAR_CLASSES**2


def compute_text_signals(text: bytes) -> np.ndarray:
    """Return ``N_SUMMARY_STATS`` length and repetition stats, then character-class bigram features.

    Long texts are split into evenly sized segments that cover the whole text, and the signals are
    averaged. This keeps them comparable with those of short texts and bounds memory usage.
    """
    n_segments = max(1, ceil(len(text) / _SEGMENT_BYTES))
    bounds = [len(text) * i // n_segments for i in range(n_segments + 1)]
    return (
        sum(_compute_segment_signals(text[a:b]) for a, b in zip(bounds, bounds[1:]))
        / n_segments
    )


def _compute_segment_signals(text: bytes) -> np.ndarray:
    words = text.split()
    lines = text.splitlines()
    size = len(text) + 1
    classes = np.frombuffer(text.translate(_BYTE_TO_CHAR_CLASS), np.uint8)
    bigram_counts = np.bincount(
        classes[:-1] * _N_CHAR_CLASSES + classes[1:], minlength=_N_CHAR_CLASSES**2
    )
    vocabulary = set(words)
    summary_stats = (
        log1p(len(words)),
        log1p(size / (len(words) + 1)),
        log1p(size / (len(lines) + 1)),
        (len(vocabulary) + 1) / (len(words) + 1),
        sum(map(len, vocabulary)) / size,
        sum(map(eq, words, words[1:])) / (len(words) + 1),
        (sum(map(len, set(lines))) + len(lines)) / size,
        min(len(zlib.compress(text, 1, -13)) / size, 1),
    )
    return np.concatenate([summary_stats, np.sqrt(bigram_counts / size)])
