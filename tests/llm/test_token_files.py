"""Test token file round trips, partial reads and corruption detection."""

from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard

from tests.llm.corpus import create_corpus_df, make_edge_case_rows, generate_text
from tests.llm.test_bpe import WORDS, reference_token_ids
from tests.support import assert_rows
from townsift.llm.encoders import LibraryEncoder, get_tokenizer_path
from townsift.llm.queries import token_file_index
from townsift.llm.token_files import TokenFile, read_token_files, write_token_files


@pytest.fixture(scope="module")
def encoder():
    return LibraryEncoder(get_tokenizer_path(WORDS), word_by_word=True)


@pytest.mark.parametrize(("end_id", "stored_as"), [(1, "<u2"), (70_000, "<u4")])
def test_edge_case_rows_round_trip_in_order_and_decode_with_standard_zstd(
    spark, as_if_large, encoder, tmp_path, end_id, stored_as
):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, n)) for n in range(60)),
        *[(7, "again")] * 30,
    ]
    output_dir = tmp_path / "to kens"
    write_token_files(
        create_corpus_df(spark, rows),
        encoder,
        end_id,
        str(output_dir),
        documents_per_file=5,
    )
    actual = read_token_files(spark, str(output_dir)).toArrow().sort_by("start")
    assert_rows(
        actual.select(["doc_id", "token_ids"]),
        [(n, [*reference_token_ids(text, WORDS), end_id]) for n, text in rows],
    )
    assert actual["doc_id"].to_pylist() == sorted(
        (n for n, _ in rows), key=lambda n: (n is None, n or 0)
    )
    assert (
        actual["start"].to_pylist()
        == [0, *accumulate(actual["n_tokens"].to_pylist())][:-1]
    )

    compressed = b"".join(
        path.read_bytes() for path in sorted(output_dir.glob("*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert (
        np.frombuffer(decompressed, stored_as).tolist()
        == actual["token_ids"].combine_chunks().flatten().to_pylist()
    )


def test_detects_corruption_only_in_requested_documents(spark, encoder, tmp_path):
    rows = [(n, generate_text(n, 5)) for n in range(3)]
    output_dir = tmp_path / "tokens"
    write_token_files(create_corpus_df(spark, rows), encoder, 1, str(output_dir))
    (path,) = output_dir.glob("*.zst")
    # Flip one bit to corrupt the first frame.
    content = bytearray(path.read_bytes())
    content[12] ^= 1
    path.write_bytes(content)
    start = sum(len(reference_token_ids(text, WORDS)) + 1 for _, text in rows[:2])
    token_ids = [*reference_token_ids(rows[2][1], WORDS), 1]
    assert_rows(
        read_token_files(spark, str(output_dir), [2, 99]),
        [(2, start, len(token_ids), token_ids)],
    )
    with pytest.raises(Exception, match="frame 0 of the token file is damaged"):
        read_token_files(spark, str(output_dir)).collect()
    with pytest.raises(ValueError, match="no seek table"):
        TokenFile(pa.BufferReader(bytes(content[:-1])))


def test_empty_input_creates_empty_output_that_is_not_overwritten(
    spark, encoder, tmp_path
):
    write_token_files(create_corpus_df(spark, []), encoder, 1, f"{tmp_path}/tokens")
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            create_corpus_df(spark, [(1, "a")]), encoder, 1, f"{tmp_path}/tokens"
        )
    assert_rows(read_token_files(spark, f"{tmp_path}/tokens"), [])


def test_query_reports_offsets_and_checksums(spark, data_root):
    docs = pq.read_table(data_root / "sf0.001" / "documents.parquet").sort_by("doc_id")
    tokens = [
        np.array([*reference_token_ids(text, WORDS), 1], "<u4")
        for text in docs["text"].to_pylist()
    ]
    expected = zip(
        docs["doc_id"].to_pylist(),
        [0, *accumulate(map(len, tokens))],
        map(len, tokens),
        map(crc32, tokens),
    )
    assert_rows(token_file_index(spark, str(data_root / "sf0.001")), expected)
