"""Word tokenization of text batches into flat arrays, and n-gram hashing."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import repeat
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# These scripts are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` has the UTF-8 words ``vocabulary[ids[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace without normalizing them. Null texts have no words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        non_empty = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(non_empty).dictionary_encode()
        offsets = sizes_to_offsets(non_empty)[token_lists.offsets.to_numpy()]
        return cls(
            encoded.dictionary.cast(pa.binary()), encoded.indices.to_numpy(), offsets
        )

    @classmethod
    def normalized(cls, texts: pa.Array) -> Self:
        """Tokenize texts into lowercase alphanumeric words, ignoring case, punctuation and spacing."""
        lowered = pc.utf8_lower(pc.utf8_normalize(texts, "NFKC"))
        # Case-fold sharp s and final sigma, which do not round-trip through uppercase.
        casefolded = pc.replace_substring(
            pc.replace_substring(lowered, "ß", "ss"), "ς", "σ"
        )
        cleaned = pc.replace_substring_regex(casefolded, r"[^\pL\pN\pM ]+", " ")
        return cls.split(
            pc.replace_substring_regex(cleaned, _UNSPACED_SCRIPTS, r" \0 ")
        )

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate one or more batches in order, merging their vocabularies."""
        encoded = pa.concat_arrays(
            [batch.vocabulary for batch in batches]
        ).dictionary_encode()
        offsets = sizes_to_offsets([len(batch.vocabulary) for batch in batches])
        ids = np.concatenate(
            [
                encoded.indices.to_numpy()[offset:][batch.ids]
                for offset, batch in zip(offsets, batches)
            ]
        )
        return cls(
            encoded.dictionary,
            ids,
            sizes_to_offsets(np.concatenate([batch.counts for batch in batches])),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def starts(self, length: int) -> np.ndarray:
        """Return the start position of every n-gram of ``length`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of the word at each position."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, words, repeat(seed)), np.uint64, len(words)
        )[self.ids]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For hashes this is several times faster than ``np.unique``."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def generate_hash_multipliers(count: int, namespace: str) -> np.ndarray:
    """Return deterministic pseudorandom odd 64-bit integers. Multiplying by one permutes the hash space."""
    return np.array(
        [
            xxhash.xxh3_64_intdigest(f"{namespace} {n}".encode()) | 1
            for n in range(count)
        ],
        np.uint64,
    )


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of the n-gram of ``length`` words at each start position."""
    ngram_hashes = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(generate_hash_multipliers(length, "place")):
        ngram_hashes += hashes[offset:][starts] * multiplier
    return ngram_hashes
