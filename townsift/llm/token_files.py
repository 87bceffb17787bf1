"""Read and write token ids as seekable Zstandard files, so readers decompress only the documents they need.

Files follow the public Zstandard Seekable Format, so ``zstd -d`` outputs all token ids in order. All
numbers are little-endian. Each file contains:

1. One independent frame per document, holding its token ids as fixed-width unsigned integers.
2. A skippable frame with the token width, the document ids, their null mask, and a checksum.
3. The seek table, with the compressed size, uncompressed size and checksum of each preceding frame.

An output directory is complete once it contains its ``manifest``, a Parquet table with one row per file.
"""

import struct
import uuid
from collections.abc import Collection, Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from townsift.llm.encoders import Encoder
from townsift.llm.rows import DOCUMENT_KEY_COLUMNS, document_key, pieces, shared, slices
from townsift.llm.words import sizes_to_offsets
from townsift.operators.skew import repartition_for_fan_out
from townsift.sources.scratch import resolve_task_uri

DOCUMENTS_PER_FILE = 250_000

# The format's magic numbers and record layouts.
_ID_FRAME_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_FRAME_HEADER = "<II"
_ENTRY = "<III"
_FOOTER = "<IBI"

_READ_BATCH_BYTES = 4 * 1024**2
_MANIFEST_SCHEMA = (
    "file string, first_id bigint, last_id bigint, n_documents bigint, n_tokens bigint"
)


def write_token_files(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    path: str,
    documents_per_file: int = DOCUMENTS_PER_FILE,
) -> None:
    """Tokenize each row's text, append ``end_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Rows with a null id sort last, and rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces no token files.
    Each text, however long, is loaded in full by one task and written as one frame.

    Executors write each file under a unique temporary name and rename it when complete, so task failures are safe.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError("end_id must be a token id")
    spark = docs.sparkSession
    output_uri = resolve_task_uri(spark, path)
    broadcast_encoder = shared(spark, encoder)
    token_width = 2 if max(encoder.size - 1, end_id) < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(output_uri)
        documents = (
            (doc_id.as_py(), np.append(token_ids.values.to_numpy(), end_id))
            for batch in batches
            for chunk in pieces(batch["text"])
            for doc_id, token_ids in zip(
                batch["doc_id"][chunk],
                broadcast_encoder.value.encode(batch["text"][chunk]),
            )
        )
        for file_index, first_document in enumerate(documents):
            file_name = (
                f"tokens-{TaskContext.get().partitionId():08d}-{file_index:06d}.zst"
            )
            temp_path = f"{root}/.{file_name}.{uuid.uuid4().hex}"
            with file_system.open_output_stream(
                temp_path, compression=None, buffer_size=1024**2
            ) as output:
                _write_file(
                    output,
                    chain([first_document], islice(documents, documents_per_file - 1)),
                    token_width,
                )
            with file_system.open_input_file(temp_path) as temp_file:
                manifest_row = TokenFile(temp_file).summary(file_name)
            file_system.move(temp_path, f"{root}/{file_name}")
            yield manifest_row

    keyed_df = docs.select(
        *document_key(),
        F.spark_partition_id().alias("origin"),
        F.col("doc_id").cast("long"),
        "text",
    )
    sorted_df = keyed_df.repartitionByRange(
        *DOCUMENT_KEY_COLUMNS, "origin"
    ).sortWithinPartitions(*DOCUMENT_KEY_COLUMNS)
    sorted_df.select("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(f"{path}/manifest")


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Collection[int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read all documents in a directory, or only those in ``doc_ids``, as ``(doc_id, start, n_tokens, token_ids)``.

    ``start`` is the document's global token offset. With ``as_bytes``, token ids are returned as one binary value
    of little-endian unsigned 32-bit integers. A corrupt frame fails the job only if it is read.
    """
    input_uri = resolve_task_uri(spark, path)
    requested_ids = None if doc_ids is None else pa.array(sorted(doc_ids), pa.int64())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(input_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{root}/{entry['file']}") as source:
                yield from _read_documents(
                    TokenFile(source), entry["start"], requested_ids, as_bytes
                )

    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    manifest_df = manifest_df.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    )
    if requested_ids is not None:
        id_array = F.from_json(F.lit(str(requested_ids.to_pylist())), "array<bigint>")
        manifest_df = manifest_df.where(
            F.exists(
                id_array,
                lambda doc_id: doc_id.between(F.col("first_id"), F.col("last_id")),
            )
        )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if as_bytes else 'array<int>'}"
    return repartition_for_fan_out(manifest_df, "file").mapInArrow(
        read_partition, schema
    )


class TokenFile:
    """Random-access token file reader. Opening reads only the trailing metadata; each document takes one more read."""

    def __init__(self, source: pa.NativeFile):
        footer_size, entry_size, header_size = map(
            struct.calcsize, (_FOOTER, _ENTRY, _FRAME_HEADER)
        )
        table_end = source.size() - footer_size
        num_frames, _, magic = (
            struct.unpack(_FOOTER, source.read_at(footer_size, table_end))
            if table_end > 0
            else (0, 0, 0)
        )
        if magic != _SEEKABLE_MAGIC or not 0 < num_frames * entry_size <= table_end:
            raise ValueError("the token file has no seek table")
        seek_table = np.frombuffer(
            source.read_at(
                num_frames * entry_size, table_end - num_frames * entry_size
            ),
            "<u4",
        ).reshape(num_frames, 3)
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        self._offsets = sizes_to_offsets(seek_table[:, 0]).tolist()
        self._checksums = seek_table[:, 2].tolist()

        metadata = self._frame(num_frames - 1)[header_size:]
        if metadata[-4:] != _checksum(metadata[:-4]).to_bytes(4, "little"):
            raise ValueError("the token file's list of documents is damaged")
        num_documents = num_frames - 1
        self._width = metadata[0]
        null_mask = np.frombuffer(metadata, bool, num_documents, 1 + 8 * num_documents)
        self.doc_ids = pa.array(
            np.frombuffer(metadata, "<i8", num_documents, 1).copy(), mask=null_mask
        )
        self.lengths = seek_table[:-1, 1].astype(np.int64) // self._width

    def _frame(self, index: int) -> bytes:
        return self._source.read_at(
            self._offsets[index + 1] - self._offsets[index], self._offsets[index]
        )

    def tokens(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index``, validated against the seek table."""
        try:
            decompressed = self._decompressor.decompress(self._frame(index))
        except zstandard.ZstdError as error:
            raise ValueError(f"frame {index} of the token file is damaged") from error
        if (
            _checksum(decompressed) != self._checksums[index]
            or len(decompressed) != self.lengths[index] * self._width
        ):
            raise ValueError(f"frame {index} of the token file is damaged")
        return np.frombuffer(decompressed, f"<u{self._width}").astype("<i4")

    def summary(self, file_name: str) -> pa.RecordBatch:
        """Return the manifest row for this file."""
        id_range = pc.min_max(self.doc_ids)
        count_columns = {
            "n_documents": [len(self.lengths)],
            "n_tokens": [self.lengths.sum()],
        }
        id_columns = {
            "first_id": pa.repeat(id_range["min"], 1),
            "last_id": pa.repeat(id_range["max"], 1),
        }
        return pa.record_batch({"file": [file_name]} | id_columns | count_columns)


def _write_file(
    output: pa.NativeFile,
    documents: Iterable[tuple[int | None, np.ndarray]],
    token_width: int,
) -> None:
    compressor = zstandard.ZstdCompressor(level=3)
    doc_ids, seek_entries = [], []
    for doc_id, tokens in documents:
        token_bytes = tokens.astype(f"<u{token_width}").tobytes()
        seek_entries.append(
            struct.pack(
                _ENTRY,
                output.write(compressor.compress(token_bytes)),
                len(token_bytes),
                _checksum(token_bytes),
            )
        )
        doc_ids.append(doc_id)
    id_values = np.array([doc_id or 0 for doc_id in doc_ids], "<i8")
    null_mask = (doc_id is None for doc_id in doc_ids)
    metadata = bytes([token_width]) + id_values.tobytes() + bytes(null_mask)
    frame_size = output.write(
        _pack_skippable_frame(
            _ID_FRAME_MAGIC, metadata + _checksum(metadata).to_bytes(4, "little")
        )
    )
    seek_entries.append(struct.pack(_ENTRY, frame_size, 0, _checksum(b"")))
    footer = struct.pack(_FOOTER, len(seek_entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC)
    output.write(
        _pack_skippable_frame(_SEEK_TABLE_MAGIC, b"".join(seek_entries) + footer)
    )


def _read_documents(
    token_file: TokenFile,
    base_offset: int,
    requested_ids: pa.Array | None,
    as_bytes: bool,
) -> Iterator[pa.RecordBatch]:
    doc_indices = (
        np.arange(len(token_file.lengths))
        if requested_ids is None
        else np.flatnonzero(pc.is_in(token_file.doc_ids, requested_ids))
    )
    token_offsets = base_offset + sizes_to_offsets(token_file.lengths)
    for chunk in slices(4 * token_file.lengths[doc_indices], _READ_BATCH_BYTES):
        batch_indices = doc_indices[chunk]
        tokens = [token_file.tokens(index) for index in batch_indices.tolist()]
        yield pa.record_batch(
            {
                "doc_id": token_file.doc_ids.take(batch_indices),
                "start": token_offsets[batch_indices],
                "n_tokens": token_file.lengths[batch_indices],
                "token_ids": [ids.tobytes() for ids in tokens] if as_bytes else tokens,
            }
        )


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack(_FRAME_HEADER, magic, len(content)) + content


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF
