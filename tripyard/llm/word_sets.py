"""Word and shingle hashes of whole Arrow text columns, computed with numpy.

A text is taken as its UTF-8 bytes with A-Z lower-cased; words are maximal
runs without white space (bytes 0x20 and 0x09-0x0D). Every function works on
the concatenated bytes of many texts at once, so the cost is per byte, not per
text, and long texts are cut into blocks at white space to bound memory.
Hashes have 64 bits: two different words or shingles of one comparison are
taken as equal with a chance of about 2**-64 each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BLOCK_BYTES = 1 << 20
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: dict[str, np.ndarray] = {}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers["up"]) <= n:
        size = max(n + 1, _BLOCK_BYTES + 1)
        up = np.full(size, _BASE, dtype=np.uint64)
        down = np.full(size, pow(_BASE, -1, 2**64), dtype=np.uint64)
        up[0] = down[0] = 1
        _powers["up"], _powers["down"] = np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one, so that equal low bits say nothing about the rest."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sequence_hasher(values: np.ndarray):
    """Function (starts, ends) -> hash of each values[start:end]; equal sequences of 64-bit values give equal hashes."""
    up, down = _power_table(len(values))
    prefix = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[: len(values)], out=prefix[1:])

    def hashes(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefix[ends] - prefix[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    return hashes


def span_hasher(data: np.ndarray, values: np.ndarray = _BYTE_VALUE):
    """``sequence_hasher`` of bytes, each standing for its entry in ``values``."""
    return sequence_hasher(values[data])


def utf8_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all texts, offset of each text and the end); null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_blocks(offsets: np.ndarray, limit: int = _BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes each, or of one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, last
        first = last


def _block_word_hashes(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of each word; no word crosses a cut."""
    word = ~_SPACE[data]
    begins = word.copy()
    begins[1:] &= ~word[:-1]
    inner = cuts[(cuts > 0) & (cuts < len(data))]
    begins[inner] = word[inner]
    starts = np.flatnonzero(begins)
    ends_here = word.copy()
    ends_here[:-1] &= ~word[1:]
    ends_here[inner - 1] = word[inner - 1]
    ends = np.flatnonzero(ends_here) + 1
    return starts, span_hasher(data)(starts, ends)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash of each word, byte position of each word, index of each text's first word and the end)."""
    positions, hashes, at = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.uint64)], 0
    while at < len(data):
        end = min(at + _BLOCK_BYTES, len(data))
        while end < len(data):  # cut only at white space; a longer word lengthens the block
            spaces = np.flatnonzero(_SPACE[data[max(at, end - 4096) : end]])
            if len(spaces):
                end = max(at, end - 4096) + int(spaces[-1]) + 1
                break
            end = min(end + _BLOCK_BYTES, len(data))
        low, high = np.searchsorted(offsets, (at, end))
        starts, found = _block_word_hashes(data[at:end], offsets[low:high] - at)
        positions.append(starts + at)
        hashes.append(found)
        at = end
    position = np.concatenate(positions)
    return np.concatenate(hashes), position, np.searchsorted(position, offsets)


def shingle_sets(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's set of ``size``-word shingles: (sorted distinct hashes, index of each text's first and the end).

    A text with fewer words has its whole sequence as one shingle; without words the set is empty.
    """
    counts = np.diff(firsts)
    text = np.repeat(np.arange(len(counts)), counts)
    left = firsts[1:][text] - np.arange(len(words))
    total = words.copy()
    for step in range(1, size):
        total *= np.uint64(0xC2B2AE3D27D4EB4F)
        followed = max(0, len(words) - step)
        total[:followed] += np.where(left[:followed] > step, words[step:], np.uint64(0))
    whole = (left >= size) | ((counts[text] < size) & (left == counts[text]))
    shingles, text = mix(total[whole]), text[whole]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def text_shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, shingles, offsets) for block after block of a text column."""
    data, offsets = utf8_bytes(column)
    for first, last in row_blocks(offsets):
        block = offsets[first : last + 1]
        words, _, firsts = word_hashes(data[block[0] : block[-1]], block - block[0])
        yield first, last, *shingle_sets(words, firsts, size)
