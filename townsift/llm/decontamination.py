"""Detect benchmark contamination in a corpus, allowing for word substitutions, insertions and deletions.

Items and item-sized windows of the corpus are hashed by repeated random walks (:mod:`townsift.llm.walks`).
A single corpus scan extracts an excerpt wherever a window's key may match an item's key. Excerpts are
joined to items on those keys, and each candidate pair is verified by exact alignment.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import floor
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.llm.hash_filter import HashFilter
from townsift.llm.rows import (
    DOCUMENT_KEY_COLUMNS,
    compute_arrow_column,
    document_key,
    split_batches,
    shared,
    stored,
    unnest_rows,
    join_findings,
)
from townsift.llm.walks import RandomWalks, walks_reaching
from townsift.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    hash_ngrams,
    concat_ranges,
)
from townsift.operators.skew import salted_join
from townsift.sources.scratch import scratch_scope

# Walks diverge as edits accumulate, so longer items are split into equal passages of at most this many words.
# If a whole item matches within the edit rate, at least one of its passages does too.
PASSAGE_WORDS = 64

# Passage lengths are rounded down to one of these sizes, so that passages of similar length share their walks.
_WINDOW_SIZES = np.array(
    [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
        10,
        12,
        14,
        17,
        20,
        24,
        28,
        33,
        39,
        46,
        54,
        PASSAGE_WORDS + 1,
    ]
)
_SLOTS_PER_WORD = 32
_ALIGNMENT_COST = 100


def with_leaks(
    docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.2, recall: float = 0.99
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) found in each document.

    An item of any length matches if a span of the document is within ``edit_rate`` word edits per word of the
    whole item. Case and punctuation are ignored. Each leak contains the ``item_id``, its ``n_words``, and the
    ``edits`` and ``end_word`` of its best match. There are no false positives. Exact matches are always found,
    and matches with the maximum number of edits, scattered or contiguous, are found with probability ``recall``.

    Texts and items without words never match, and each must fit in a single task's memory. Null ids are
    preserved, items are deduplicated, duplicate documents get the same result, and an empty benchmark produces
    no leaks. Any existing ``leaks`` column is overwritten.

    The search scans the corpus once, regardless of benchmark size. Only two filters of bounded size are broadcast.
    """
    if not (0 <= edit_rate <= 0.3 and 0 < recall < 1):
        raise ValueError("edit_rate must be from 0 to 0.3, and recall between 0 and 1")
    with scratch_scope(keep_last=True):
        items = stored(_hash_items(benchmark))
        size_stats = items.select(F.explode("sizes").alias("size"), "n_words").groupBy(
            "size"
        )
        size_stats = size_stats.agg(
            F.max("n_words").alias("longest"), F.sum("n_words").alias("words")
        ).collect()
        window_configs = [
            _WindowConfig.of(row.size, row.longest, edit_rate, recall)
            for row in size_stats
        ]
        n_slots = _SLOTS_PER_WORD * sum(row.words for row in size_stats)
        entries = stored(_build_index_entries(items, window_configs))
        item_keys = entries.where("flag = 0").drop("flag")
        bigrams = entries.where("flag > 0")
        filters = HashFilter.of(
            bigrams, F.col("key"), n_slots, F.col("flag")
        ), HashFilter.of(item_keys, F.col("key"), n_slots)

        excerpts = stored(
            _extract_excerpts(docs, _BenchmarkScanner(window_configs, *filters))
        )
        candidate_pairs = salted_join(
            excerpts.select("excerpt", F.explode("keys").alias("key")), item_keys, "key"
        )
        candidate_pairs = stored(candidate_pairs.select("excerpt", "item").distinct())
        candidates, counts = (
            candidate_pairs.join(excerpts.drop("keys"), "excerpt"),
            candidate_pairs.groupBy("item").count(),
        )
        candidates = salted_join(
            candidates, items, "item", counts=counts, row_cost=_ALIGNMENT_COST
        )
        findings = stored(_verify_candidates(candidates, edit_rate))
    return unnest_rows(
        join_findings(docs, findings), leaks=F.coalesce("leaks", F.array())
    )


def _max_edits(n_words: int, edit_rate: float) -> int:
    return floor(round(n_words * edit_rate, 9))


@dataclass(frozen=True)
class _WindowConfig:
    """Settings for one window size: its walks, the ``edits`` they tolerate and the maximum match extent (``reach``)."""

    walks: RandomWalks
    edits: int
    reach: int

    @classmethod
    def of(
        cls, size: int, max_item_words: int, edit_rate: float, recall: float
    ) -> Self:
        edits = _max_edits(int(_WINDOW_SIZES[_WINDOW_SIZES > size][0]) - 1, edit_rate)
        return cls(
            walks_reaching(recall, size, edits),
            edits,
            max_item_words + 2 * _max_edits(max_item_words, edit_rate),
        )


def _split_passages(word_counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split consecutive items into passages and return each passage's item index, start, end and window size."""
    n_passages = -(-word_counts // PASSAGE_WORDS)
    item_indices = np.repeat(np.arange(len(n_passages)), n_passages)
    passage_indices = concat_ranges(np.zeros_like(n_passages), n_passages)
    starts, ends = (
        sizes_to_offsets(word_counts)[item_indices]
        + word_counts[item_indices] * n // n_passages[item_indices]
        for n in (passage_indices, passage_indices + 1)
    )
    return (
        item_indices,
        starts,
        ends,
        _WINDOW_SIZES[np.searchsorted(_WINDOW_SIZES, ends - starts, "right") - 1],
    )


def _hash_items(benchmark: DataFrame) -> DataFrame:
    """Return each distinct ``item`` with its word hashes (``pattern``) and the window ``sizes`` of its passages."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.normalized(texts)
        item_indices, _, _, sizes = _split_passages(words.counts)
        patterns = pa.array(
            [
                hashes.tobytes()
                for hashes in np.split(words.hashes(), words.bounds[1:-1])
            ]
        )
        sizes = pa.ListArray.from_arrays(
            sizes_to_offsets(np.bincount(item_indices, minlength=len(texts))), sizes
        )
        return pa.StructArray.from_arrays(
            [patterns, words.counts, sizes], ["pattern", "n_words", "sizes"]
        )

    items = benchmark.select(F.col("item_id").cast("long"), "text").distinct()
    items = items.withColumn(
        "own",
        compute_arrow_column(
            hash_texts, "pattern binary, n_words bigint, sizes array<bigint>", "text"
        ),
    )
    items = items.select(
        F.monotonically_increasing_id().alias("item"), "item_id", "own.*"
    )
    return items.withColumn("sizes", F.array_distinct("sizes"))


def _build_index_entries(
    items: DataFrame, window_configs: Sequence[_WindowConfig]
) -> DataFrame:
    """Emit a ``key`` per walk and bigram of each passage. ``flag`` is 0 for walks and the config's bit for bigrams."""

    def generate_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "pattern"):
            hashes = np.frombuffer(b"".join(batch["pattern"].to_pylist()), np.uint64)
            *passages, sizes = _split_passages(batch["n_words"].to_numpy())
            for bit, config in enumerate(window_configs):
                item_indices, starts, ends = (
                    field[sizes == config.walks.size] for field in passages
                )
                bigrams = hash_ngrams(
                    hashes, concat_ranges(starts, ends - starts - 1), 2
                )
                yield _build_entry_batch(
                    batch["item"].take(np.repeat(item_indices, ends - starts - 1)),
                    bigrams,
                    1 << bit,
                )
                for keys, windows in config.walks.keys_at(hashes, starts, ends):
                    yield _build_entry_batch(
                        batch["item"].take(item_indices[windows]), keys, 0
                    )

    return items.select("item", "pattern", "n_words").mapInArrow(
        generate_entries, "item bigint, key bigint, flag bigint"
    )


def _build_entry_batch(items: pa.Array, keys: np.ndarray, flag: int) -> pa.RecordBatch:
    return pa.record_batch(
        {"item": items, "key": keys.view(np.int64), "flag": np.full(len(keys), flag)}
    )


@dataclass(frozen=True)
class _BenchmarkScanner:
    """Benchmark state broadcast to each task: the window configs, and hash filters for bigrams and walk keys."""

    shapes: Sequence[_WindowConfig]
    pairs: HashFilter
    keys: HashFilter

    def excerpts(self, words: TokenizedTexts) -> Iterator[tuple[np.ndarray, dict]]:
        """Yield text indices and candidate excerpts: start position (``first``), hashed ``words`` and ``keys``."""
        hashes = words.hashes()
        # Left-pad each text: matching an item with its leading words deleted needs a window that starts earlier.
        pad_size = max((config.edits for config in self.shapes), default=0)
        padded = np.insert(hashes, np.repeat(words.bounds[:-1], pad_size), 0)
        ends = words.bounds[1:] + pad_size * np.arange(1, len(words.bounds))
        bigram_flags = self.pairs.flags(
            hash_ngrams(padded, np.arange(len(padded) - 1), 2)
        ).astype(np.uint32)
        for bit, config in enumerate(self.shapes):
            if hits := list(self._hits(config, padded, ends, bigram_flags >> bit & 1)):
                spans = pa.concat_tables(hits).group_by(
                    ["owner", "span"], use_threads=False
                )
                spans = spans.aggregate(
                    [("start_min", "min"), ("start_max", "max"), ("key", "distinct")]
                )
                text_indices = spans["owner"].to_numpy()
                excerpt_starts = np.maximum(
                    spans["start_min_min"].to_numpy()
                    + words.counts[text_indices]
                    - config.reach,
                    0,
                )
                excerpt_ends = (
                    np.minimum(spans["start_max_max"].to_numpy() + config.reach, 0)
                    + words.bounds[text_indices + 1]
                )
                excerpt_hashes = pa.array(
                    (
                        hashes[a:b].tobytes()
                        for a, b in zip(
                            words.bounds[text_indices] + excerpt_starts, excerpt_ends
                        )
                    ),
                    pa.binary(),
                )
                yield text_indices, {
                    "first": excerpt_starts,
                    "words": excerpt_hashes,
                    "keys": spans["key_distinct"].combine_chunks(),
                }

    def _hits(
        self,
        config: _WindowConfig,
        padded: np.ndarray,
        ends: np.ndarray,
        bigram_mask: np.ndarray,
    ) -> Iterator[pa.Table]:
        """Yield the window keys that pass the filter, with window start offsets relative to the end of their text.

        An edit changes at most two bigrams. A window with too few benchmark bigrams cannot
        start a match, so it is pruned before the walks are computed.
        """
        size = config.walks.size
        prefix_sums = np.cumsum(np.pad(bigram_mask, (1, size)), dtype=np.int32)
        starts = np.flatnonzero(
            prefix_sums[size - 1 :][: len(padded)] - prefix_sums[: len(padded)]
            >= size - 1 - 2 * config.edits
        )
        text_indices = np.searchsorted(ends, starts, "right")
        for keys, windows in config.walks.keys_at(padded, starts, ends[text_indices]):
            hit_indices = np.flatnonzero(self.keys.may_hold(keys))
            if len(hit_indices):
                hit_text_indices = text_indices[windows[hit_indices]]
                start = starts[windows[hit_indices]] - ends[hit_text_indices]
                key = keys[hit_indices].view(np.int64)
                hits = pa.table(
                    {
                        "owner": hit_text_indices,
                        "span": start // config.reach,
                        "key": key,
                        "start": start,
                    }
                )
                grouped = hits.group_by(["owner", "span", "key"], use_threads=False)
                yield grouped.aggregate([("start", "min"), ("start", "max")])


def _extract_excerpts(docs: DataFrame, scanner: _BenchmarkScanner) -> DataFrame:
    broadcast_scanner = shared(docs.sparkSession, scanner)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            for text_indices, excerpt_columns in broadcast_scanner.value.excerpts(
                TokenizedTexts.normalized(batch["text"])
            ):
                yield pa.record_batch(
                    {
                        name: batch[name].take(text_indices)
                        for name in DOCUMENT_KEY_COLUMNS
                    }
                    | excerpt_columns
                )

    schema = "id bigint, digest bigint, first bigint, words binary, keys array<bigint>"
    excerpts = docs.select(*document_key(), "text").mapInArrow(scan, schema)
    return excerpts.withColumn("excerpt", F.monotonically_increasing_id())


def _verify_candidates(candidates: DataFrame, edit_rate: float) -> DataFrame:
    """Return each document's ``leaks``: the items whose full ``pattern`` matches an excerpt within ``edit_rate``."""

    def align(excerpts: pa.Array, patterns: pa.Array) -> pa.Array:
        matches = []
        for pair in zip(patterns.to_pylist(), excerpts.to_pylist()):
            pattern, text = (
                np.frombuffer(hashes, np.uint64).tolist() for hashes in pair
            )
            match = find_best_match(pattern, text)
            matches.append(
                match if match[0] <= _max_edits(len(pattern), edit_rate) else None
            )
        return pa.array(matches, pa.list_(pa.int64()))

    alignment = compute_arrow_column(align, "array<bigint>", "words", "pattern")
    match = F.col("match")
    verified = candidates.withColumn("match", alignment).where(match.isNotNull())
    best_match = F.min(
        F.struct(match[0].alias("edits"), (F.col("first") + match[1]).alias("end_word"))
    ).alias("best")
    leaks = F.sort_array(
        F.collect_set(F.struct("item_id", "n_words", "best.edits", "best.end_word"))
    ).alias("leaks")
    return (
        verified.groupBy(*DOCUMENT_KEY_COLUMNS, "item", "item_id", "n_words")
        .agg(best_match)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(leaks)
    )


def find_best_match(pattern: list, text: list) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the earliest end of such a span.

    Uses Myers' bit-vector algorithm (1999), which stores one distance matrix column as positive and negative deltas.
    """
    position_masks = defaultdict(int)
    for position, word in enumerate(pattern):
        position_masks[word] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_bit = len(pattern) - 1
    vertical_pos = full_mask
    vertical_neg = 0
    distance = len(pattern)
    best_match = (distance, 0)
    for end, word in enumerate(text, 1):
        match_mask = position_masks.get(word, 0) | vertical_neg
        diagonal_zero = (
            ((match_mask & vertical_pos) + vertical_pos) ^ vertical_pos
        ) | match_mask
        horizontal_pos = vertical_neg | ~(diagonal_zero | vertical_pos)
        horizontal_neg = vertical_pos & diagonal_zero
        distance += (horizontal_pos >> last_bit & 1) - (horizontal_neg >> last_bit & 1)
        vertical_neg = horizontal_pos << 1 & diagonal_zero & full_mask
        vertical_pos = (
            horizontal_neg << 1 | ~(horizontal_pos << 1 | diagonal_zero)
        ) & full_mask
        if distance < best_match[0]:
            best_match = (distance, end)
    return best_match
