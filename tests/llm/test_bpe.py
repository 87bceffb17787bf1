"""Test each BPE encoder against the ``tokenizers`` library."""

import json
from functools import cache
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    create_corpus_df,
    make_edge_case_rows,
    check_and_drop_extra_columns,
)
from tests.support import assert_rows
from townsift.llm.bpe import (
    ByteBpe,
    CompiledBpe,
    decode,
    encode,
    merge_symbols,
    encode_and_decode,
    token_bytes,
)
from townsift.llm.encoders import LibraryEncoder, get_tokenizer_path
from townsift.llm.queries import bpe_round_trip, load_byte_bpe
from townsift.llm.word_bpe import WordBpe
from townsift.sources.tables import create_local_table

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 .!^<|'7aéΣ中😀́\x00",
    "  ",
    "The",
    "'s",
    "'LL",
    "<|endoftext|>",
]
TEXTS = (
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12).map(
        "".join
    )
    | st.none()
)


@cache
def library(name):
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def reference_token_ids(text, name=BYTES):
    return library(name).encode(text or "", add_special_tokens=False).ids


@cache
def encoders():
    library_encoders = [
        (name, LibraryEncoder(get_tokenizer_path(name), word_by_word=name == WORDS))
        for name in (BYTES, WORDS)
    ]
    return [
        (BYTES, load_byte_bpe()),
        (BYTES, load_byte_bpe(CompiledBpe)),
        (WORDS, WordBpe(get_tokenizer_path(WORDS))),
        *library_encoders,
    ]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoders_match_reference_on_arbitrary_batches(texts):
    batch = pa.array(["before", *texts], pa.string())[1:]
    for name, encoder in encoders():
        assert encoder.encode(batch).to_pylist() == [
            reference_token_ids(text, name) for text in texts
        ]


def test_compiled_bpe_matches_reference_on_vocabulary_and_unicode_ranges():
    characters = (
        chr(code)
        for code in (*range(0x5000), *range(0x9F00, 0xAD00), *range(0xD700, 0xD800))
    )
    texts = [f"a{char}s 1{char}2 .{char}'s  {char} " for char in characters]
    texts += library(BYTES).decode_batch([[token_id] for token_id in range(50_256)])
    expected = [
        encoded.ids
        for encoded in library(BYTES).encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert load_byte_bpe(CompiledBpe).encode(pa.array(texts)).to_pylist() == expected


def test_encodes_very_long_whitespace_run():
    text = f"a{' ' * 1_100_000}b"
    assert load_byte_bpe(CompiledBpe).encode(pa.array([text])).to_pylist() == [
        reference_token_ids(text)
    ]


def test_word_bpe_matches_reference_on_vocabulary_and_unicode_ranges():
    characters = (
        chr(code)
        for code in (*range(0x5000), *range(0x9F00, 0xAD00), *range(0xD700, 0xD800))
    )
    texts = [f"a{char}S 1{char}2 .{char}'s {char}{char} E{char}" for char in characters]
    words = [
        token_bytes(token.removesuffix("</w>")).decode(errors="ignore")
        for token in library(WORDS).get_vocab()
    ]
    texts += [f"{word} {word}q {word.upper()}" for word in words] + [
        "ab" * 5_000,
        "ΟΔΟΣ",
        "x<|endoftext|>Y",
    ]
    expected = [
        encoded.ids
        for encoded in library(WORDS).encode_batch_fast(texts, add_special_tokens=False)
    ]
    assert (
        WordBpe(get_tokenizer_path(WORDS)).encode(pa.array(texts)).to_pylist()
        == expected
    )


def test_word_bpe_rejects_unsupported_tokenizer_configs(tmp_path):
    config = json.loads(library(WORDS).to_str())
    reordered_model = config["model"] | {"merges": config["model"]["merges"][::-1]}
    for unsupported_config in (
        json.loads(library(BYTES).to_str()),
        config | {"normalizer": None},
        config | {"model": reordered_model},
    ):
        (tmp_path / "changed.json").write_text(json.dumps(unsupported_config))
        with pytest.raises(ValueError, match="use LibraryEncoder"):
            WordBpe(tmp_path / "changed.json")


def test_merges_lowest_rank_first_and_skips_stale_entries():
    merges = {(2, 3): (0, 10), (1, 2): (1, 11), (1, 10): (2, 12), (1, 1): (3, 13)}
    assert merge_symbols([1, 2, 3, 1, 2], merges) == [12, 11]
    assert merge_symbols([1] * 5, merges) == [13, 13, 1]
    assert merge_symbols([], merges) == []


def test_round_trip_preserves_edge_case_rows(spark):
    docs = create_corpus_df(spark, make_edge_case_rows()).selectExpr(
        "*", "1 AS token_ids", "2 AS decoded"
    )
    bpe = load_byte_bpe()
    expected = [
        (doc_id, text, reference_token_ids(text), text or "")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows(check_and_drop_extra_columns(encode_and_decode(docs, bpe)), expected)
    assert_rows(check_and_drop_extra_columns(decode(encode(docs, bpe), bpe)), expected)
    assert_rows(encode_and_decode(create_corpus_df(spark, []), bpe), [])


def test_decode_handles_malformed_token_ids(spark):
    truncated_ids = reference_token_ids("a😀")[:-1]
    token_ids_df = create_local_table(
        spark,
        zip([None, [], [64, None, -1, 10**6, 65], truncated_ids]),
        "token_ids array<int>",
    )
    assert_rows(
        decode(token_ids_df, load_byte_bpe()).select("decoded"),
        zip(["", "", "ab", library(BYTES).decode(truncated_ids)]),
    )


def test_byte_bpe_rejects_other_models_and_library_encoder_ignores_truncation(tmp_path):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(get_tokenizer_path(WORDS))
    truncation = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    (tmp_path / "cut.json").write_text(
        json.dumps(json.loads(library(WORDS).to_str()) | {"truncation": truncation})
    )
    assert LibraryEncoder(tmp_path / "cut.json").encode(
        pa.array(["a b c"])
    ).to_pylist() == [reference_token_ids("a b c", WORDS)]


def test_round_trip_query_returns_expected_digests(spark, data_root):
    def build_expected_row(doc):
        ids = reference_token_ids(doc["text"])
        texts = ",".join(map(str, ids)), library(BYTES).decode(
            ids, skip_special_tokens=False
        )
        return (
            doc["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").to_pylist()
    assert_rows(
        bpe_round_trip(spark, str(data_root / "sf0.001")), map(build_expected_row, docs)
    )
