"""ProbMinHash: sketches whose agreement estimates how alike two weighted sets are.

Every element is a Poisson process whose rate is its weight. Each of its arrivals falls on a
register that is drawn at random, and a register keeps the element that arrived first. The share
of registers in which two sketches agree estimates the probability Jaccard similarity of the two
sets, which is their Jaccard similarity where all weights are equal. Elements stop as soon as their
next arrival is later than all that the registers hold, so most are done after one.
"""

from __future__ import annotations

import numpy as np

from starlens.llm.hashing import mix


def sketch_sets(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int,
                registers: int) -> np.ndarray:
    """The elements that arrived first, as (set, register).

    ``owner`` has the set of each element, ``elements`` its 64-bit hash. An empty set has zeros.
    """
    first = np.full(n_sets * registers, np.inf)
    kept = np.zeros(n_sets * registers, np.uint64)
    when, seed = np.zeros(len(elements)), elements
    while len(elements):
        seed = mix(seed + np.uint64(0x632BE59BD9B4E019))
        when = when - np.log(((seed >> np.uint64(11)) + 0.5) * 2.0**-53) / weights
        place = owner * registers + (mix(seed) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, place, when)
        won = when == first[place]
        kept[place[won]] = elements[won]
        last = first.reshape(n_sets, registers).max(1)
        on = when < last[owner]
        owner, elements, weights, when, seed = owner[on], elements[on], weights[on], when[on], seed[on]
    return kept.reshape(n_sets, registers)


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """One key for each band of neighbouring registers, as (set, band); equal bands have equal keys."""
    n, registers = sketches.shape
    rows = sketches.reshape(n, bands, registers // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (n, bands))
    for k in range(rows.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, k])
    return keys.view(np.int64)
