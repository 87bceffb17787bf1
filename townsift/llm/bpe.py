"""Byte-level BPE encoding and decoding of a corpus, with token ids that match the tokenizers library."""

import json
import re
from collections.abc import Collection, Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from townsift.functions.text import WHITE_SPACE
from townsift.llm.encoders import Encoder
from townsift.llm.rows import compute_arrow_column, shared, unnest_rows
from townsift.llm.words import TokenizedTexts, sizes_to_offsets

# Vocabulary files map these bytes to themselves. All other bytes map, in order, to code points starting at 256.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_OTHER_BYTES = dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256))
# The pre-tokenization pattern used by byte-level vocabularies.
_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Latin, Greek, Cyrillic, punctuation, kana, Han and Hangul, which all recent Unicode versions classify identically.
STABLE_UNICODE_PATTERN = re.compile(
    r"[\x00-\u04ff\u2000-\u206f\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]*"
)
# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_MAX_COMPILED_LENGTH = 100_000
_TOMBSTONE = -1

Merges = dict[tuple[int, int], tuple[int, int]]


def token_bytes(token: str) -> bytes:
    """Convert a token from a byte-level vocabulary file to its raw bytes."""
    return token.translate(_OTHER_BYTES).encode("latin-1", "replace")


def merge_symbols(symbols: list[int], merges: Merges) -> list[int]:
    """Apply ``(left, right): (rank, merged)`` rules, lowest rank first, breaking ties by leftmost position.

    The symbols form a doubly linked list, and a heap holds the candidate merges. Stale entries, whose pair
    has changed since they were pushed, are skipped, so a word of n bytes takes O(n log n) time.
    """
    get_rule = merges.get
    heap = [
        (rule, left)
        for left, rule in enumerate(map(get_rule, pairwise(symbols)))
        if rule
    ]
    heapify(heap)
    # A single sentinel serves both ends: it follows the last symbol and, as index -1, precedes the first.
    symbols = [*symbols, _TOMBSTONE]
    prev_indices = list(range(-1, len(symbols)))
    next_indices = list(range(1, len(symbols)))
    while heap:
        rule, left = heappop(heap)
        right = next_indices[left]
        if get_rule((symbols[left], symbols[right])) is not rule:
            continue
        merged = symbols[left] = rule[1]
        symbols[right] = _TOMBSTONE
        successor = next_indices[left] = next_indices[right]
        prev_indices[successor] = left
        if rule := get_rule((symbols[prev_indices[left]], merged)):
            heappush(heap, (rule, prev_indices[left]))
        if rule := get_rule((merged, symbols[successor])):
            heappush(heap, (rule, left))
    return [symbol for symbol in symbols if symbol != _TOMBSTONE]


class ByteBpe(Encoder):
    """A byte-level BPE encoder loaded from a tokenizers JSON file. Special tokens in a text map to their own ids.

    The library is used only for pre-tokenization, so that both implementations classify letters identically.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        self.ids = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self.merges = {
            (self.ids[left], self.ids[right]): (rank, self.ids[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self.splitter = ByteLevel(add_prefix_space=False)

        id_to_bytes = {
            token_id: token_bytes(token) for token, token_id in self.ids.items()
        }
        self.byte_ids = {
            raw[0]: token_id for token_id, raw in id_to_bytes.items() if len(raw) == 1
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        super().__init__(max(id_to_bytes) + 1)
        self.strings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(self.size + 1)],
            pa.binary(),
        )

    def chunks(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts at guaranteed word boundaries.

        These fall between a letter and punctuation, and around the last whitespace character before a word.
        """
        texts = texts.fill_null("").cast(pa.binary())
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        buffer = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), b"")[
            0
        ].as_buffer()
        byte_values = np.frombuffer(buffer, np.uint8)
        special_bytes = set("".join(self.special_ids).encode()) - set(
            ascii_letters.encode()
        )
        whitespace_lead_bytes = {char.encode()[0] for char in WHITE_SPACE}

        def match_bytes(values: Collection[int]) -> np.ndarray:
            return np.isin(np.arange(256), list(values)).take(byte_values)

        is_boundary, is_last_whitespace = np.zeros((2, len(byte_values) + 1), bool)
        is_boundary[text_offsets] = True
        is_last_whitespace[:-2] = (
            match_bytes(whitespace.encode())[:-1]
            & ~match_bytes(whitespace_lead_bytes | special_bytes)[1:]
            & ~is_boundary[1:-1]
        )
        # A space attaches to the next word; any other whitespace character becomes its own chunk.
        is_boundary[1:] |= is_last_whitespace[:-1] & (byte_values != ord(" "))
        is_boundary[1:-1] |= (
            match_bytes(ascii_letters.encode())[:-1]
            & match_bytes(set(punctuation.encode()) - special_bytes)[1:]
        )
        offsets = np.flatnonzero(is_boundary | is_last_whitespace)
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
        )
        encoded = chunks.dictionary_encode()
        return TokenizedTexts(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

    def encode_chunks(self, chunks: list[bytes]) -> Iterable[list[int]]:
        return map(self._ids, chunks)

    def _ids(self, chunk: bytes) -> list[int]:
        if chunk.removeprefix(b" ").isalpha():
            return merge_symbols([self.byte_ids[byte] for byte in chunk], self.merges)
        ids = []
        for part in self.special.split(chunk.decode(errors="replace")):
            if part in self.special_ids:
                ids.append(self.special_ids[part])
                continue
            for word, _ in self.splitter.pre_tokenize_str(part):
                ids += merge_symbols([self.ids[byte] for byte in word], self.merges)
        return ids

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids by concatenating their vocabulary entries."""
        ids = id_lists.flatten().fill_null(self.size).to_numpy()
        tokens = self.strings.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.size)
        )
        offsets = sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class CompiledBpe(ByteBpe):
    """A faster :class:`ByteBpe` with identical ids, which uses tiktoken wherever its pre-tokenization matches."""

    def __init__(self, path: str | Path):
        super().__init__(path)
        merged_ids = [token_id for _, token_id in self.merges.values()]
        if any(first >= second for first, second in pairwise(merged_ids)):
            raise ValueError(
                "the ids of this vocabulary are not in the order of its merges; use ByteBpe"
            )
        id_to_bytes = self.strings.to_pylist()
        ranks = {
            id_to_bytes[token_id]: token_id
            for token_id in (*self.byte_ids.values(), *merged_ids)
        }
        self.compiled = tiktoken.Encoding(
            "own", pat_str=_WORD_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def _ids(self, chunk: bytes) -> list[int]:
        text = chunk.decode(errors="replace")
        if (
            len(text) <= _MAX_COMPILED_LENGTH
            and STABLE_UNICODE_PATTERN.fullmatch(text)
            and not self.special.search(text)
        ):
            return self.compiled.encode_ordinary(text)
        return super()._ids(chunk)


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
        or not all(
            re.fullmatch(r"[^\w\s]\S*", token["content"])
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "only plain byte-level BPE is supported; use LibraryEncoder for this file"
        )


def encode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Encode each full text into a ``token_ids`` column, overwriting any existing column of that name.

    Null and empty texts produce no tokens, and each text must fit in a single task's memory. Rows are encoded
    independently, and an empty input produces an empty output.
    """
    broadcast_bpe = shared(docs.sparkSession, bpe)
    ids = compute_arrow_column(
        lambda texts: broadcast_bpe.value.encode(texts), "array<int>", "text"
    )
    return docs.withColumn("token_ids", ids)


def decode(df: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, overwriting any existing column of that name.

    Null lists and null or unknown ids decode to empty strings. Invalid UTF-8 becomes the replacement character.
    """
    broadcast_bpe = shared(df.sparkSession, bpe)
    return df.withColumn(
        "decoded",
        compute_arrow_column(
            lambda id_lists: broadcast_bpe.value.decode(id_lists), "string", "token_ids"
        ),
    )


def encode_and_decode(docs: DataFrame, bpe: ByteBpe) -> DataFrame:
    """Apply the equivalent of :func:`encode` followed by :func:`decode` in a single Python pass."""
    broadcast_bpe = shared(docs.sparkSession, bpe)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = broadcast_bpe.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, broadcast_bpe.value.decode(ids)], ["ids", "text"]
        )

    nested_df = docs.select(
        F.struct("*").alias("row"),
        compute_arrow_column(round_trip, "ids array<int>, text string", "text").alias(
            "both"
        ),
    )
    return unnest_rows(
        nested_df, token_ids=F.col("both.ids"), decoded=F.col("both.text")
    )
