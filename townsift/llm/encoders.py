"""Encoders that convert texts to token ids chunk by chunk, with a cache to avoid re-encoding repeated chunks."""

import json
import os
from abc import ABC, abstractmethod
from array import array
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from townsift.llm.words import TokenizedTexts

DEFAULT_CACHE_SIZE = 680_000
MAX_CACHED_CHUNK_LENGTH = 64

_MAX_CACHE_MISSES = 8 * DEFAULT_CACHE_SIZE
_CHUNK_BATCH_SIZE = 256
_SEPARATOR = b" ^ "


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return a vocabulary file's path on the submitting machine. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class Encoder(ABC):
    """Base class for tokenizers whose ids are below ``size`` and whose tokens never cross chunk boundaries.

    Each Python worker caches the ids of up to ``remembered`` chunks, at about 160 bytes per entry.
    """

    def __init__(self, size: int):
        self.size = size
        self.remembered = DEFAULT_CACHE_SIZE
        self._memory, self._misses = {}, 0

    @abstractmethod
    def chunks(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into chunks that can be encoded independently."""

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> Iterable[list[int]]:
        """Return the token ids of each chunk."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each full text. Null texts are treated as empty."""
        chunked = self.chunks(texts)
        packed_ids = self._recall(
            chunked.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        _, offsets, buffer = (
            pa.array(packed_ids, pa.large_binary()).take(chunked.ids).buffers()
        )
        text_offsets = (
            np.frombuffer(offsets, np.int64, len(chunked.ids) + 1)[chunked.bounds] // 4
        )
        return pa.ListArray.from_arrays(
            text_offsets, np.frombuffer(buffer or b"", np.int32, text_offsets[-1])
        )

    def _recall(self, chunks: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each chunk, encoding only the cache misses.

        The cache keeps the first chunks seen, since frequent chunks tend to appear early.
        It is cleared after too many misses, in case the text distribution has shifted.
        """
        packed_ids = list(map(self._memory.get, chunks))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        self._misses += len(miss_indices)
        if self._misses > _MAX_CACHE_MISSES:
            self._memory, self._misses = {}, 0
        for start in range(0, len(miss_indices), _CHUNK_BATCH_SIZE):
            batch_indices = miss_indices[start : start + _CHUNK_BATCH_SIZE]
            for index, ids in zip(
                batch_indices,
                self.encode_chunks([chunks[index] for index in batch_indices]),
            ):
                packed_ids[index] = array("i", ids).tobytes()
                if (
                    len(self._memory) < self.remembered
                    and len(chunks[index]) <= MAX_CACHED_CHUNK_LENGTH
                ):
                    self._memory[chunks[index]] = packed_ids[index]
        return packed_ids


class LibraryEncoder(Encoder):
    """An encoder backed by the tokenizers library and a JSON file. It never adds special tokens or truncates.

    Set ``word_by_word`` for tokenizers that split on whitespace and discard it. This produces the same ids
    many times faster.
    """

    def __init__(self, path: str | Path, word_by_word: bool = False):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self.tokenizer = Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )
        super().__init__(max(self.tokenizer.get_vocab().values()) + 1)
        self.word_by_word = word_by_word
        self._separator_ids = self._ids(_SEPARATOR)

    def chunks(self, texts: pa.Array) -> TokenizedTexts:
        if self.word_by_word:
            return TokenizedTexts.split(texts)
        return TokenizedTexts(
            texts.fill_null("").cast(pa.binary()),
            np.arange(len(texts)),
            np.arange(len(texts) + 1),
        )

    def encode_chunks(self, chunks: list[bytes]) -> Iterable[list[int]]:
        """Encode chunks in one separator-delimited call, or individually if any chunk produces the separator's id."""
        if self.word_by_word and len(self._separator_ids) == 1:
            ids = self._ids(_SEPARATOR.join([*chunks, b""]))
            ends = np.flatnonzero(np.array(ids) == self._separator_ids[0]).tolist()
            if len(ends) == len(chunks):
                return (ids[start + 1 : end] for start, end in pairwise([-1, *ends]))
        return map(self._ids, chunks)

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids
