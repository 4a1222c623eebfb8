"""Sets of word shingles, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from cinerank.llm.hashing import mix, prefix_hashes, span_hashes

WORDS = 5
#: Texts are hashed together up to about this many bytes at once.
BUFFER_BYTES = 1 << 20
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[*range(9, 14), 32]] = True


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and length of every word; letters A-Z count as lower case."""
    data = np.frombuffer(text.lower(), dtype=np.uint8)
    bounds = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    starts, ends = bounds[::2], bounds[1::2]
    return mix(span_hashes(prefix_hashes(data), starts, ends)), starts, ends - starts


def combine(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every ``width`` consecutive words."""
    count = len(words) - width + 1
    out = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        out = out * np.uint64(0xD6E8FEB86659FD93) + words[i:i + count]
    return mix(out)


def shingle_sets(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A text of one to four words has one shingle, all its words; a text without
    words has none.
    """
    encoded = [text.encode() for text in texts]
    at = 0
    while at < len(encoded):
        end, size = at, 0
        while end < len(encoded) and (end == at or size + len(encoded[end]) <= BUFFER_BYTES):
            size += len(encoded[end]) + 1
            end += 1
        words, starts, _ = word_hashes(b"\n".join(encoded[at:end]))
        bounds = np.searchsorted(starts, np.cumsum([0] + [len(text) + 1 for text in encoded[at:end]]))
        every = combine(words, WORDS) if len(words) >= WORDS else words[:0]
        for first, last in zip(bounds[:-1], bounds[1:]):
            if last - first >= WORDS:
                yield np.unique(every[first:last - WORDS + 1])
            else:
                yield combine(words[first:last], last - first) if last > first else words[:0]
        at = end
