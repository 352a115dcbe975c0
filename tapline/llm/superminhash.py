"""SuperMinHash signatures of many sets at once.

Every element draws its own permutation of the signature's places and fills
them in that order: place ``p[j]`` gets ``j`` plus a random fraction, and each
place keeps its least value over the elements.  The ranks ``j`` of one element
are all different, which makes estimates less variable than independent
hashes do, and a set is finished as soon as no later rank can win a place.
"""

from __future__ import annotations

import numpy as np

from tapline.llm.words import mix

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
_UNSET = np.iinfo(np.int64).max
#: Elements whose permutations are held at a time.
_BLOCK = 8192
#: What an element's hash is moved by for each rank.
_STEPS = np.arange(1, 4097, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)


def signatures(elements: np.ndarray, starts: np.ndarray, places: int) -> np.ndarray:
    """One row of ``places`` values for each set; a set without elements keeps the largest value.

    ``elements`` are 64-bit hashes, those of set ``i`` at ``starts[i]:starts[i + 1]``.
    Two sets agree in a place with a probability of their Jaccard similarity.
    """
    out = np.full((len(starts) - 1, places), _UNSET, dtype=np.int64)
    sizes = np.diff(starts)
    order = np.argsort(sizes, kind="stable")  # sets of like size need like numbers of ranks
    order = order[sizes[order] > 0]
    blocks = np.flatnonzero(np.diff(np.cumsum(sizes[order]) // _BLOCK, prepend=0))
    for sets in np.split(order, blocks):
        if len(sets):
            _fill(out, elements, starts, sets, places)
    return out


def _fill(out: np.ndarray, elements: np.ndarray, starts: np.ndarray, sets: np.ndarray, places: int) -> None:
    sizes = starts[sets + 1] - starts[sets]
    within = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    seeds = elements[np.repeat(starts[sets], sizes) + within]
    for at in range(0, len(seeds), 8 * _BLOCK):  # more than one part only for a very large set
        _fill_part(out, seeds[at : at + 8 * _BLOCK], np.repeat(sets, sizes)[at : at + 8 * _BLOCK], places)


def _fill_part(out: np.ndarray, seeds: np.ndarray, owner: np.ndarray, places: int) -> None:
    flat = out.reshape(-1)
    permutation = None
    for rank in range(places):
        random = mix(seeds + _STEPS[rank])
        chosen = rank + (((random & _LOW) * np.uint64(places - rank)) >> _HALF).astype(np.int64)
        if permutation is None:
            place = chosen
        else:
            rows = np.arange(len(seeds)) * places
            place = permutation[rows + chosen]
            permutation[rows + chosen] = permutation[rows + rank]
        np.minimum.at(flat, owner * places + place, (rank << 32) + (random >> _HALF).astype(np.int64))
        open_sets = np.unique(owner)
        open_sets = open_sets[out[open_sets].max(axis=1) >= (rank + 1) << 32]
        if not len(open_sets):
            return
        going = np.isin(owner, open_sets)
        if permutation is None:
            seeds, owner, first = seeds[going], owner[going], chosen[going]
            permutation = np.tile(np.arange(places, dtype=np.int16), len(seeds))
            permutation[np.arange(len(seeds)) * places + first] = 0
        elif going.mean() < 0.7:
            permutation = permutation.reshape(-1, places)[going].reshape(-1)
            seeds, owner = seeds[going], owner[going]
