"""Words of many texts at once, as 64-bit hashes in numpy arrays.

Tasks receive Arrow batches of texts and need their words millions at a time.
The functions here treat a batch as one byte buffer: letters A-Z are lowered,
words are cut at ASCII white space, and each word becomes one hash, so that
counting, shingling and lookups are array operations and not Python loops.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# Bytes of text handled at once; about twenty times as much memory is in use meanwhile.
CHUNK_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Bytes that stand inside words: all but white space, or only digits, letters and non-ASCII characters.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.array([chr(b).isalnum() or b > 127 for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (one more entry than texts).

    NULL counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    large = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type)
                                else "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset:texts.offset + len(texts) + 1]
    at = at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash per word; words are byte ranges of ``data`` in order."""
    global _POWERS
    lengths = ends - starts
    if not len(starts):
        return np.zeros(0, np.uint64)
    if lengths.max() > len(_POWERS):
        _POWERS = _powers(int(lengths.max()) * 2)
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    values = _BYTE_VALUES[data[np.repeat(starts, lengths) + place]] * _POWERS[place]
    return mix(np.add.reduceat(values, first) + lengths.astype(np.uint64))


def find_words(data: np.ndarray, offsets: np.ndarray,
               inside: np.ndarray = NOT_SPACE) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """Goes over the buffer in chunks that end between words.

    Yields the chunk with A-Z lowered, the start and end of each word in it,
    and the chunk's place in the buffer.  ``inside`` marks the bytes of words;
    words never cross the border of two texts.
    """
    at, size = 0, len(data)
    breaks = np.zeros(size + 1, dtype=bool)
    breaks[offsets] = True
    while at < size:
        to = min(size, at + CHUNK_BYTES)
        while to < size and inside[data[to]] and not breaks[to]:
            to += 1
        held = inside[data[at:to]]
        cut = breaks[at:to + 1]
        before = np.concatenate(([False], held[:-1])) & ~cut[:-1]
        after = np.concatenate((held[1:], [False])) & ~cut[1:]
        yield _LOWER[data[at:to]], np.flatnonzero(held & ~before), np.flatnonzero(held & ~after) + 1, at
        at = to


def word_hashes(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE,
                stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of each text, and where each text's words start (one more entry than texts).

    With ``stems``, the hashes have a second dimension: the whole word, then
    its first so many bytes for each entry of ``stems``.
    """
    hashes, found = [], []
    for part, starts, ends, at in find_words(data, offsets, inside):
        columns = [_hash_words(part, starts, ends)]
        columns += [_hash_words(part, starts, np.minimum(ends, starts + n)) for n in stems]
        hashes.append(np.stack(columns, axis=1) if stems else columns[0])
        found.append(starts + at)
    if not hashes:
        return np.zeros((0, 1 + len(stems)) if stems else 0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(found), offsets)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive words of one text.

    A shorter text gives its whole word sequence as one shingle, a text
    without words none.
    """
    size = min(size, len(hashes))
    if not size:
        return hashes
    out = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(hashes) - size + 1 + k])
    return out


def slices(batches: Iterable[pa.RecordBatch], text: str = "text",
           size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows with about ``size`` bytes of text, so that long texts can't pile up."""
    for batch in batches:
        _, offsets = text_buffer(batch.column(text))
        row = 0
        while row < len(batch):
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
            yield batch.slice(row, to - row)
            row = to
