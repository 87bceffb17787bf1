"""MinHash signatures and near-duplicate detection within a bounded set of texts."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from townsift.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    distinct,
    hash_ngrams,
    generate_hash_multipliers,
    concat_ranges,
)

_SHINGLE_BATCH_SIZE = 512
_PARITIES_PER_SHINGLE = 8


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash settings. Texts are near-duplicates if their shingle sets' Jaccard similarity is at least ``similarity``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than ``shingle_words``
    words forms a single shingle. A pair exactly at the threshold is missed (has too few signature collisions)
    with probability at most ``miss_rate``. More similar pairs are missed far less often.
    """

    similarity: float = 0.75
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1 and self.shingle_words > 0 and self.matches > 0
        ):
            raise ValueError(
                "so few coordinates cannot find this similarity, or a setting is out of range"
            )

    @cached_property
    def matches(self) -> int:
        """The highest collision threshold that keeps the false negative rate within ``miss_rate``."""
        n, p = self.coordinates, self.similarity
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    @cached_property
    def ratio(self) -> tuple[int, int]:
        """The similarity threshold as an integer ratio, so that comparisons at the threshold are exact."""
        return Fraction(self.similarity).limit_denominator(10**6).as_integer_ratio()

    @cached_property
    def _permutations(self) -> np.ndarray:
        return generate_hash_multipliers(self.coordinates, "coordinate")[:, None]

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the distinct 64-bit shingle hashes of each text."""
        words = TokenizedTexts.split(pc.ascii_lower(texts))
        hashes = words.hashes()
        shingle_size = self.shingle_words
        shingles = hash_ngrams(
            hashes, np.arange(len(hashes) - shingle_size + 1), shingle_size
        )
        return [
            (
                distinct(shingles[start : end - shingle_size + 1])
                if end - start >= shingle_size
                else hash_ngrams(hashes, np.arange(start, end)[:1], end - start)
            )
            for start, end in pairwise(words.bounds.tolist())
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute each set's MinHash signature: its minimum hash value under each permutation."""
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.int64).max
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    self._permutations * shingles[start : start + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(
                    signature, permuted.view(np.int64).min(axis=1), out=signature
                )
        return min_hashes


def parities(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap in which each shingle toggles one bit.

    The Hamming distance of two bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes, 2020).
    """
    n_bits = 1 << (_PARITIES_PER_SHINGLE * len(shingles) | 63).bit_length()
    return np.packbits(
        np.bincount((shingles >> 24).view(np.int64) % n_bits, minlength=n_bits) % 2
    ).tobytes()


class Tile:
    """An inverted index over rows with ``signature``, ``n_shingles`` and ``parities`` columns.

    Each query row (``asking``) is compared with the candidate rows (``offered``) of other ``group`` values. Two
    ``probe`` rows are paired in both directions, so only the one with the smaller ``node`` runs the comparison.
    """

    def __init__(self, rows: pa.Table, config: MinHashConfig):
        self.rows = rows
        self.likeness = config
        self.sizes = rows["n_shingles"].to_numpy()
        signatures = (
            pc.list_flatten(rows["signature"])
            .to_numpy()
            .astype(np.int64)
            .reshape(rows.num_rows, -1)
        )
        posting_keys = signatures * config.coordinates + np.arange(config.coordinates)
        _, list_ids, self.list_sizes = np.unique(
            posting_keys.ravel(), return_inverse=True, return_counts=True
        )
        self.lists, self.list_starts = list_ids.reshape(
            posting_keys.shape
        ), sizes_to_offsets(self.list_sizes)
        self.posted = np.argsort(list_ids) // config.coordinates
        self.parities = [
            np.frombuffer(bitmap, np.uint64) for bitmap in rows["parities"].to_pylist()
        ]
        self.widths = np.array([len(bitmap) for bitmap in self.parities])
        self._folded = {}

    def clusters(self) -> pa.Table:
        """Return the connected components formed by candidate pairs, excluding singletons.

        A component's ``unit`` is a hash of its nodes, so the same component gets the same id in every tile.
        """
        nodes, groups = (self.rows[name].to_numpy() for name in ("node", "group"))
        labels = np.arange(len(nodes))
        for probe, candidates in self._likely(groups):
            labels[np.isin(labels, labels[candidates])] = labels[probe]
        cluster_ids = np.zeros(len(nodes), np.uint64)
        is_clustered = np.bincount(labels)[labels] > 1
        for label in np.unique(labels[is_clustered]):
            cluster_ids[labels == label] = xxhash.xxh3_64_intdigest(
                np.sort(nodes[labels == label])
            )
        return pa.table(
            {"unit": cluster_ids.view(np.int64), "node": nodes, "group": groups}
        ).filter(is_clustered)

    def links(self) -> pa.Table:
        """Verify candidate pairs against their ``shingles`` and return merged groups as nodes sharing a ``link``."""
        original_groups, (numerator, denominator) = (
            self.rows["group"].to_numpy(),
            self.likeness.ratio,
        )
        groups = original_groups.copy()
        shingle_sets = [
            shingles.values.to_numpy() for shingles in self.rows["shingles"]
        ]
        for probe, candidates in self._likely(groups):
            for candidate in (
                candidate
                for candidate in candidates
                if groups[candidate] != groups[probe]
            ):
                overlap = len(
                    np.intersect1d(
                        shingle_sets[probe], shingle_sets[candidate], assume_unique=True
                    )
                )
                if (
                    overlap * denominator
                    >= (self.sizes[probe] + self.sizes[candidate] - overlap) * numerator
                ):
                    groups[groups == groups[probe]] = groups[candidate]
        nodes, first_indices = np.unique(original_groups, return_index=True)
        is_merged = np.isin(groups[first_indices], groups[groups != original_groups])
        links = pa.array(
            [
                f"{self.rows['unit'][0]}/{group}"
                for group in groups[first_indices][is_merged]
            ],
            pa.string(),
        )
        return pa.table({"node": nodes[is_merged], "link": links})

    def _likely(self, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(probe, candidates)`` for each row with candidates. The caller may merge ``groups`` while iterating."""
        nodes, is_probe, is_query, is_candidate = (
            self.rows[name].to_numpy()
            for name in ("node", "probe", "asking", "offered")
        )
        for probe in np.flatnonzero(is_query):
            is_eligible = (
                is_candidate
                & (groups != groups[probe])
                & (~is_probe | (nodes > nodes[probe]))
            )
            if is_eligible.any() and len(
                candidates := self._close(probe, self._colliding(probe, is_eligible))
            ):
                yield probe, candidates

    def _colliding(self, probe: int, is_eligible: np.ndarray) -> np.ndarray:
        """Return the eligible rows that have enough signature collisions with the probe.

        The probe's short posting lists are merged to find candidates. Its long lists are only checked for those rows.
        """
        probe_lists = self.lists[probe]
        min_collisions = self.likeness.matches
        short_coords, long_coords = np.split(
            np.argsort(self.list_sizes[probe_lists]),
            [len(probe_lists) - min_collisions + 1],
        )
        postings = self.posted[
            concat_ranges(
                self.list_starts[probe_lists[short_coords]],
                self.list_sizes[probe_lists[short_coords]],
            )
        ]
        short_collisions = np.bincount(postings, minlength=len(is_eligible))
        candidates = np.flatnonzero(is_eligible & (short_collisions > 0))
        long_collisions = (
            self.lists[candidates[:, None], long_coords] == probe_lists[long_coords]
        ).sum(axis=1)
        return candidates[
            short_collisions[candidates] + long_collisions >= min_collisions
        ]

    def _close(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the size and parity bitmap filters, nearest to the probe first."""
        numerator, denominator = self.likeness.ratio
        max_distances = (
            (self.sizes[probe] + self.sizes[candidates])
            * (denominator - numerator)
            // (denominator + numerator)
        )
        size_mask = np.abs(self.sizes[probe] - self.sizes[candidates]) <= max_distances
        if not size_mask.any():
            return candidates[size_mask]
        bitmaps = self._of_one_width(np.append(probe, candidates[size_mask]))
        distance_ratios = np.bitwise_count(bitmaps[1:] ^ bitmaps[0]).sum(axis=1) / (
            max_distances[size_mask] + 0.5
        )
        return candidates[size_mask][
            np.argsort(distance_ratios)[: np.count_nonzero(distance_ratios < 1)]
        ]

    def _of_one_width(self, row_indices: np.ndarray) -> np.ndarray:
        """Return the parity bitmaps of the given rows, XOR-folded to the smallest width among them."""
        width = self.widths[row_indices].min()
        if width not in self._folded:
            foldable_rows = np.flatnonzero(self.widths >= width)
            folded = [
                np.bitwise_xor.reduce(self.parities[row].reshape(-1, width))
                for row in foldable_rows
            ]
            self._folded[width] = foldable_rows, np.array(folded)
        foldable_rows, folded = self._folded[width]
        return folded[np.searchsorted(foldable_rows, row_indices)]
