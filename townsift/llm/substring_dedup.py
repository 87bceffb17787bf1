"""Substring deduplication: remove passages that occur earlier in the corpus, using difference-cover anchors.

A difference cover is a set of remainders whose pairwise differences give every remainder. For any two identical
windows, some shift below the period therefore aligns both to cover positions (Burkhardt and Kärkkäinen, 2003).
Short anchors are hashed only at those positions, and only duplicate anchors are extended to full windows.
Each occurrence is compared only with the first occurrence, which avoids pairwise comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townsift.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    compute_arrow_column,
    document_key,
    pieces,
    stored,
    unnest_rows,
    join_findings,
)
from townsift.llm.words import TokenizedTexts, hash_ngrams, generate_hash_multipliers
from townsift.operators.skew import salted_join
from townsift.sources.scratch import scratch_scope

# Limits skew: each text chunk of this size sends a passage to its reduce task only once, however often it repeats.
THINNED_BYTES = 6 * 1024**2

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_CUT_RESULT_TYPE = pa.struct(
    [("text", pa.binary()), ("n_words", pa.int64()), ("spans", pa.list_(_SPAN_TYPE))]
)


@dataclass(frozen=True)
class DifferenceCover:
    """Remainders modulo ``period`` such that every remainder is the difference of two of them."""

    period: int = 13
    remainders: tuple[int, ...] = (0, 1, 3, 9)

    def __post_init__(self):
        if (
            len(
                {
                    (a - b) % self.period
                    for a in self.remainders
                    for b in self.remainders
                }
            )
            != self.period
        ):
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the positions that belong to the cover."""
        return np.isin(np.arange(self.period), np.mod(self.remainders, self.period))[
            positions % self.period
        ]


def remove_duplicate_substrings(
    docs: DataFrame, window: int = 20, cover: DifferenceCover = DifferenceCover()
) -> DataFrame:
    """Remove from ``text`` every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the document. Words are split on ASCII
    whitespace, and windows are compared by 128-bit hash. Whitespace in the remaining text is preserved.
    Adds ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (word positions, end exclusive).

    Null, empty and short texts are unchanged. Documents with a null id sort last. Rows with the same
    id and text count as one document and get the same result. Empty input gives an empty result.
    Each text is loaded in full by one task, however long. Output columns overwrite inputs with the same names.
    """
    if window < cover.period:
        raise ValueError("the cover's period must not exceed the window")
    texts = docs.select(*document_key(), "text")
    with scratch_scope(keep_last=True):
        anchors = stored(_find_shared_anchors(texts, window, cover))
        duplicate_windows = _find_duplicate_windows(
            salted_join(
                texts, anchors, DOCUMENT_KEY_COLUMNS, deal_by=DOCUMENT_KEY_COLUMNS
            ),
            window,
            cover,
        )
        findings = stored(
            duplicate_windows.join(
                _find_exact_duplicates(docs), DOCUMENT_KEY_COLUMNS, "full"
            )
        )

    def deduplicate_batch(texts: pa.Array, *finding_arrays: pa.Array) -> pa.Array:
        columns = (
            array.to_numpy(zero_copy_only=False)
            for array in (texts.cast(pa.binary()), *finding_arrays)
        )
        return pa.array(
            [_remove_windows(*document, window) for document in zip(*columns)],
            _CUT_RESULT_TYPE,
        )

    data_type = (
        "text binary, n_words bigint, spans array<struct<start: bigint, end: bigint>>"
    )
    result = compute_arrow_column(
        deduplicate_batch, data_type, "row.text", "starts", "is_copy"
    )
    return unnest_rows(
        join_findings(docs, findings).select("row", result.alias("cut")),
        text=F.col("cut.text").cast("string"),
        n_words=F.col("cut.n_words"),
        n_removed=F.aggregate(
            "cut.spans",
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["end"] - span["start"],
        ),
        removed_spans=F.col("cut.spans"),
    )


def _find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier documents. All of their windows are removed, so no search is needed."""
    hashed_df = stored(
        docs.select(*document_key(), F.unhex(F.sha2("text", 256)).alias("content"))
    )
    first_occurrences_df = hashed_df.groupBy("content").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first"),
        F.count("*").alias("rows"),
    )
    duplicates_df = salted_join(
        hashed_df, first_occurrences_df.where(F.col("rows") > 1), "content"
    )
    return (
        duplicates_df.where(F.struct(*DOCUMENT_KEY_COLUMNS) != F.col("first"))
        .select(*DOCUMENT_KEY_COLUMNS, F.lit(True).alias("is_copy"))
        .distinct()
    )


def _find_shared_anchors(
    texts: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Return the ``starts`` of each document's anchors that also occur elsewhere, ignoring exact copies of its text."""
    anchor_length = window - cover.period + 1

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_document_batches(batches):
            positions = words.starts(anchor_length)
            positions = positions[
                cover.holds(positions - words.bounds[words.owners(positions)])
            ]
            doc_indices = words.owners(positions)
            origins = batch["digest"].to_numpy()[doc_indices] ^ (
                positions - words.bounds[doc_indices]
            )
            anchor_hashes = hash_ngrams(words.hashes(), positions, anchor_length)
            first_indices = _first_occurrence_indices(anchor_hashes)
            is_shared = (
                np.bincount(first_indices, origins != origins[first_indices])[
                    first_indices
                ]
                > 0
            )
            yield _build_occurrence_batch(
                batch,
                words,
                positions,
                is_shared,
                anchor=_salt_duplicate_hashes(anchor_hashes, first_indices, batch),
            )

    schema = "id bigint, digest bigint, known boolean, start bigint, anchor bigint"
    anchors = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).mapInArrow(
        hash_anchors, schema
    )
    origin = F.col("origin")
    window_spec = Window.partitionBy("anchor")
    anchors = anchors.repartition("anchor").withColumn(
        "origin", F.col("digest").bitwiseXOR(F.col("start"))
    )
    return _aggregate_start_offsets(
        anchors.withColumn(
            "found", F.min(origin).over(window_spec) != F.max(origin).over(window_spec)
        )
    )


def _find_duplicate_windows(
    anchored_df: DataFrame, window: int, cover: DifferenceCover
) -> DataFrame:
    """Extend shared anchors to all enclosing windows and return the ``starts`` of those that occurred earlier."""

    def hash_candidate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, words in _iter_document_batches(batches):
            doc_offsets = np.repeat(
                words.bounds[:-1], pc.list_value_length(batch["starts"]).to_numpy()
            )
            anchor_positions = doc_offsets + batch["starts"].flatten().to_numpy()
            contains_anchor = np.zeros(len(words.ids), bool)
            for shift in range(cover.period):
                contains_anchor[np.maximum(anchor_positions - shift, doc_offsets)] = (
                    True
                )
            positions = words.starts(window)
            positions = positions[contains_anchor[positions]]
            high, low = (
                hash_ngrams(words.hashes(seed), positions, window) for seed in (1, 2)
            )
            indices = np.arange(len(positions))
            first_indices = _first_occurrence_indices(high)
            first_indices = np.where(low[first_indices] == low, first_indices, indices)
            yield _build_occurrence_batch(
                batch,
                words,
                positions,
                first_indices != indices,
                high=_salt_duplicate_hashes(high, first_indices, batch),
                low=low,
            )

    schema = (
        "id bigint, digest bigint, known boolean, start bigint, high bigint, low bigint"
    )
    windows = anchored_df.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).mapInArrow(
        hash_candidate_windows, schema
    )
    rank = F.rank().over(
        Window.partitionBy("high", "low").orderBy(*DOCUMENT_KEY_COLUMNS, "start")
    )
    return _aggregate_start_offsets(windows.withColumn("found", rank > 1))


def _aggregate_start_offsets(occurrences: DataFrame) -> DataFrame:
    duplicates_df = occurrences.where(F.col("known") | F.col("found"))
    return duplicates_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        F.sort_array(F.collect_set("start")).alias("starts")
    )


def _iter_document_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Yield deduplicated, tokenized document chunks. Input is sorted by key, so task retries yield the same chunks."""
    for input_batch in batches:
        for chunk in pieces(input_batch["text"], THINNED_BYTES):
            ids, digests = (
                input_batch[name][chunk].to_numpy() for name in DOCUMENT_KEY_COLUMNS
            )
            batch = input_batch[chunk].filter(
                np.append(True, (ids[1:] != ids[:-1]) | (digests[1:] != digests[:-1]))
            )
            yield batch, TokenizedTexts.split(batch["text"])


def _first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """Return the index of the first occurrence of each hash."""
    return pc.index_in(hashes, pa.array(hashes)).to_numpy()


def _salt_duplicate_hashes(
    hashes: np.ndarray, first_indices: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    """Salt all but the first occurrence of each hash. Known duplicates need not be shuffled to the same task."""
    salt_multiplier = generate_hash_multipliers(
        1, f"{batch['id'][0]} {batch['digest'][0]}"
    )
    return (
        hashes
        + (np.arange(len(hashes)) - first_indices).astype(np.uint64) * salt_multiplier
    )


def _build_occurrence_batch(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    positions: np.ndarray,
    is_known_duplicate: np.ndarray,
    **hashes: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = words.owners(positions)
    columns = {
        **{name: batch[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS},
        "known": is_known_duplicate,
        "start": positions - words.bounds[doc_indices],
    }
    return pa.record_batch(
        columns | {name: values.view(np.int64) for name, values in hashes.items()}
    )


def _remove_windows(
    text: bytes | None,
    starts: np.ndarray | None,
    is_exact_duplicate: bool | None,
    window: int,
) -> tuple:
    """Remove the windows at the sorted ``starts``. Return the remaining text, original word count and removed spans."""
    if is_exact_duplicate:
        starts = np.arange(len(text.split()) - window + 1)
    if starts is None or not len(starts):
        return text, len((text or b"").split()), []
    byte_values = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (byte_values == 32) | ((byte_values >= 9) & (byte_values <= 13))
    word_offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    gaps = np.flatnonzero(np.diff(starts) > window)
    span_starts = starts[np.append(0, gaps + 1)]
    span_ends = starts[np.append(gaps, -1)] + window
    retained_segments = (
        text[start:end]
        for start, end in zip(
            [0, *word_offsets[span_ends]], [*word_offsets[span_starts], len(text)]
        )
    )
    return (
        b"".join(retained_segments),
        len(word_offsets) - 1,
        list(zip(span_starts.tolist(), span_ends.tolist())),
    )
