"""BPE encoding for vocabularies with an end-of-word suffix, with merges applied in native code."""

import json
import unicodedata
from collections.abc import Iterable
from itertools import pairwise
from pathlib import Path

import regex
import tiktoken

from townsift.llm.bpe import STABLE_UNICODE_PATTERN, token_bytes
from townsift.llm.encoders import LibraryEncoder

# The tokenizer pipeline steps that this module reimplements instead of calling the tokenizers library.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
)
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN.pattern},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


class WordBpe(LibraryEncoder):
    """An encoder matching the tokenizers library for configs that lowercase, drop whitespace and mark word ends.

    Words never contain spaces, so a space can represent the end-of-word suffix and tiktoken can apply the merges.
    Suffixed bytes have lower ids than all merges and are therefore merged first. Chunks with special tokens, or
    with characters whose handling may vary across Unicode versions, fall back to the tokenizers library.
    """

    def __init__(self, path: str | Path):
        super().__init__(path, word_by_word=True)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self.compiled = tiktoken.Encoding(
            "own",
            pat_str="[^ ]+ ",
            mergeable_ranks=_build_token_ranks(config),
            special_tokens={},
        )
        special_pattern = "|".join(
            regex.escape(token["content"]) for token in config["added_tokens"]
        )
        self.special = regex.compile(special_pattern or "(?!)")

    def encode_chunks(self, chunks: list[bytes]) -> Iterable[list[int]]:
        return map(self._merged, chunks)

    def _merged(self, chunk: bytes) -> list[int]:
        text = chunk.decode()
        if chunk.isalpha():
            return self.compiled.encode_ordinary(f"{text.lower()} ")
        if not STABLE_UNICODE_PATTERN.fullmatch(text) or self.special.search(text):
            return self._ids(chunk)
        # The tokenizers library lowercases per character, so a capital sigma never becomes a final sigma.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self.compiled.encode_ordinary(
            " ".join([*_WORD_PATTERN.findall(lowered), ""])
        )


def _build_token_ranks(config: dict) -> dict[bytes, int]:
    """Map each token's bytes to its id, replacing the end-of-word suffix with a space."""
    model = config["model"]
    suffix = model.get("end_of_word_suffix")
    if (
        not suffix
        or any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        or (config["pre_tokenizer"] or {}).get("pretokenizers") != _PRE_TOKENIZERS
        or any(token["normalized"] for token in config["added_tokens"])
    ):
        raise ValueError(
            "only lower-casing BPE with word ends is supported; use LibraryEncoder for this file"
        )
    vocab = model["vocab"]
    base_tokens = sorted(
        (token for token in vocab if len(token.removesuffix(suffix)) == 1),
        key=vocab.get,
    )
    tokens = [
        *base_tokens,
        *("".join(pair).replace(" ", "") for pair in model["merges"]),
    ]
    if any(vocab[first] >= vocab[second] for first, second in pairwise(tokens)):
        raise ValueError(
            "the ids of this vocabulary are not in the order of its merges; use LibraryEncoder"
        )
    return {token_bytes(token.replace(suffix, " ")): vocab[token] for token in tokens}
