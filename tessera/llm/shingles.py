"""Word shingles of whole texts as 64-bit hashes, computed for many texts at once.

Words are runs of characters other than space and the control characters tab
to carriage return; A-Z count as a-z. A shingle is five words in a row. A text
of fewer words has one shingle, its whole word sequence; one without words has none.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from tessera.llm.rolling import BLOCK_BYTES, Stretches, mixed

SHINGLE_WORDS = 5

_LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
_IS_WORD = bytes(0 if i == 32 or 9 <= i <= 13 else 1 for i in range(256))
_ORDER = np.uint64(0xD6E8FEB86659FD93)


def _word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and hash of each word; the data must end in white space."""
    is_word = np.frombuffer(data.translate(_IS_WORD), dtype=np.int8)
    turns = np.flatnonzero(np.diff(is_word, prepend=np.int8(0)))
    starts, ends = turns[::2], turns[1::2]
    return starts, Stretches(data.translate(_LOWER)).hashes(starts, ends)


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Cut data into blocks that end in white space, longer only where a word is."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data) and _IS_WORD[data[end - 1]]:
            end += 1
        yield at, data[at:end]
        at = end


def shingle_sets(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1])
        if size >= BLOCK_BYTES:
            yield from _sets_of(group)
            group, size = [], 0
    yield from _sets_of(group)


def _sets_of(group: list[bytes]) -> Iterator[np.ndarray]:
    if not group:
        return
    data = b"\n".join(group) + b"\n"
    parts = [(at + starts, hashes) for at, block in _blocks(data) for starts, hashes in [_word_hashes(block)]]
    starts, words = (np.concatenate(c) for c in zip(*parts))
    text_ends = np.cumsum([len(t) + 1 for t in group])
    last_word = np.searchsorted(starts, text_ends)
    rows = np.zeros(max(len(words) - SHINGLE_WORDS + 1, 0), dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        rows = rows * _ORDER + words[i:i + len(rows)]
    rows = mixed(rows)
    first = 0
    for last in last_word.tolist():
        if last - first >= SHINGLE_WORDS:
            found = np.sort(rows[first:last - SHINGLE_WORDS + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif last > first:
            whole = np.array([last - first], dtype=np.uint64)
            for word in words[first:last]:
                whole = whole * _ORDER + word
            yield mixed(whole)
        else:
            yield np.zeros(0, dtype=np.uint64)
        first = last
