"""Words of many texts at once: their places and 64-bit hashes, found with array operations instead of a loop."""

from __future__ import annotations

import numpy as np


def mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit number for each 64-bit number (distinct ones stay distinct)."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
BYTE_HASH = mixed(np.arange(1, 257))[LOWER]
PLACE_HASH = mixed(np.arange(1 << 10, 1 << 11)) | np.uint64(1)


def find_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, byte after the last, and text number of every space-separated word.

    ``data`` holds the texts one after another and ``bounds`` where each begins
    and the last one ends; a word never crosses from one text into the next.
    """
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = ~SPACE[data]
    before = np.empty_like(inside)
    before[0] = False
    before[1:] = inside[:-1]
    edge = inside != before
    cuts = bounds[1:-1]
    cuts = np.unique(cuts[inside[cuts] & before[cuts]])
    places = np.sort(np.concatenate([np.flatnonzero(edge), cuts, cuts]))
    starts, ends = places[::2], places[1::2]
    return starts, ends, np.searchsorted(bounds, starts, side="right") - 1


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, the same for upper and lower case A-Z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    letters = data[place + np.repeat(starts, lengths)]
    weights = PLACE_HASH[place & 1023]
    if lengths.max() > 1024:
        weights = weights + mixed(place >> 10) * np.uint64(2)
    return mixed(np.add.reduceat(BYTE_HASH[letters] * weights, first) + lengths.astype(np.uint64))
