"""Locality-sensitive hashing of word windows: windows with a small edit distance are likely to share a key.

A random walk over a window embeds edit distance into Hamming distance (Chakraborty, Goldenberg and
Koucký, 2016), and a few sampled steps of the walk form a hash key (Zhang and Zhang, 2017).
"""

from collections.abc import Iterator
from functools import cache
from math import ceil
from random import Random

import numpy as np

SAMPLED_STEPS = 3

_WALKS_PER_TRIAL = 16
_WALK_BATCH_SIZE = 2**16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Substitution, insertion and deletion, as (words removed, words added).
_EDITS = ((1, 1), (0, 1), (1, 0))


class RandomWalks:
    """Random walks over fixed-size windows, with the steps that each walk samples for its hash key."""

    def __init__(self, size: int, seeds: range):
        # A walk advances every second step on average, so further steps would mostly read padding.
        num_steps = 2 * size
        generators = [np.random.default_rng([size, seed]) for seed in seeds]
        self.size = size
        self.coins = np.array(
            [
                rng.integers(2**32, size=num_steps, dtype=np.uint32) | 1
                for rng in generators
            ]
        ).T
        self.sampled = np.array(
            [rng.permutation(num_steps) < SAMPLED_STEPS for rng in generators]
        ).T

    def __len__(self) -> int:
        return self.coins.shape[1]

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one key per walk and window. A hash of the step and current word decides if the walk advances."""
        # Pad with 0, whose hash never advances a walk.
        words = np.pad(windows, [(0, 0), (0, 1)]).ravel()
        positions = np.tile(np.arange(len(windows)) * (self.size + 1), (len(self), 1))
        keys = np.repeat(
            self.coins[0].astype(np.uint64)[:, None] << 32, len(windows), axis=1
        )
        for multipliers, sampled in zip(self.coins, self.sampled):
            current_words = words.take(positions)
            keys[sampled] = (keys[sampled] + current_words[sampled]) * _HASH_MULTIPLIER
            positions += (current_words * multipliers[:, None]) >> 31
        return keys

    def keys_at(
        self, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple]:
        """Yield batches of window keys with their indices into ``starts``. Windows are truncated at ``ends``."""
        batch_size = max(1, _WALK_BATCH_SIZE // len(self))
        for offset in range(0, len(starts), batch_size):
            batch = np.arange(offset, min(offset + batch_size, len(starts)))
            positions = starts[batch, None] + np.arange(self.size)
            words = hashes.take(positions, mode="clip").astype(np.uint32) | 1
            yield self.keys(words * (positions < ends[batch, None])).ravel(), np.tile(
                batch, len(self)
            )


@cache
def walks_reaching(recall: float, size: int, edits: int) -> RandomWalks:
    """Return enough walks for a simulated miss rate of at most ``(1 - recall) / 2`` on scattered and burst edits."""
    walk_counts = (
        _estimate_walk_count(recall, size, edits, burst) for burst in (False, True)
    )
    return RandomWalks(size, range(max(walk_counts) if edits else 1))


def _estimate_walk_count(recall: float, size: int, edits: int, burst: bool) -> int:
    rng = Random(size)
    num_trials = ceil(10 / (1 - recall))
    unmatched = np.array(
        [_generate_trial_windows(size, edits, burst, rng) for _ in range(num_trials)],
        np.uint32,
    )
    num_walks = 0
    while len(unmatched) > num_trials * (1 - recall) / 2:
        walks = RandomWalks(size, range(num_walks, num_walks + _WALKS_PER_TRIAL))
        keys = walks.keys(unmatched.reshape(-1, size)).reshape(
            len(walks), len(unmatched), -1
        )
        unmatched = unmatched[~(keys[:, :, :1] == keys[:, :, 1:]).any(axis=(0, 2))]
        num_walks += _WALKS_PER_TRIAL
    return num_walks


def _generate_trial_windows(
    size: int, edits: int, burst: bool, rng: Random
) -> list[list[int]]:
    """Return a random window and a start-aligned edited copy, plus an end-aligned copy for burst edits."""

    def generate_words(count: int) -> list[int]:
        return [rng.getrandbits(32) | 1 for _ in range(count)]

    text = generate_words(size + 2 * edits)
    source = text[edits:-edits]
    if burst:
        position, (removed, added) = edits + rng.choice(
            [0, rng.randrange(size), size - edits]
        ), rng.choice(_EDITS)
        text[position : position + removed * edits] = generate_words(added * edits)
        return [source, text[edits:][:size], text[:-edits][-size:]]
    for position in sorted(rng.sample(range(edits, edits + size), edits), reverse=True):
        removed, added = rng.choice(_EDITS)
        text[position : position + removed] = generate_words(added)
    return [source, text[edits:][:size]]
