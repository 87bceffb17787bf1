"""Exact BM25 ranking of a full corpus for many query items, using integer scores.

The corpus is read once into posting blocks that only hold frequencies of terms that may occur in an item. Each task
then runs a dual-tree search over its blocks (:mod:`townsift.llm.dual_tree`). Blocks are searched in waves of increasing
size, each using the k-th best scores so far as thresholds, so pruning becomes more effective as the corpus grows.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from townsift.llm.dual_tree import TopKSearch, SparseRows
from townsift.llm.hash_filter import HashFilter
from townsift.llm.rows import MISSING_ID, cogroup_tiles, pieces, shared, slices, stored
from townsift.llm.words import TokenizedTexts, sizes_to_offsets
from townsift.operators.skew import salted_join
from townsift.sources.scratch import scratch_scope
from townsift.sources.tables import create_local_table

TILE_ITEM_BYTES = 4 * 1024**2
TILE_POSTINGS = 500_000

# A term is a run of ASCII alphanumerics and non-ASCII characters. The translation table applies this rule to bytes.
_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TERM_BYTES = bytes(
    code if code > 0x7F or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()
_FILTER_SLOTS = 250_000
_SPARK_HASH_SEED = 42
_WAVE_GROWTH = 16
_HITS_SCHEMA = "item bigint, id bigint, score bigint"
_BLOCKS_SCHEMA = (
    "part int, documents bigint, length bigint, load bigint, ids array<bigint>, lengths array<bigint>,"
    " sizes array<bigint>, terms array<binary>, holders array<bigint>, columns binary, counts binary"
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters: term frequency saturation (k1) in tenths, and length normalization (b) in percent."""

    saturation: int = 8
    length_share: int = 75

    def __post_init__(self):
        if self.saturation < 0 or not 0 <= self.length_share <= 100:
            raise ValueError(f"not a usable ranking: {self}")

    def impacts(
        self,
        term_freqs: SparseRows,
        doc_lengths: list[int],
        n_docs: int,
        corpus_length: int,
    ) -> SparseRows:
        """Convert term frequencies to BM25 impact scores, in millionths of each term's weight."""
        norms = np.array(
            [
                100
                - self.length_share
                + self.length_share * doc_length * n_docs // corpus_length
                for doc_length in doc_lengths
            ]
        )
        values = (
            10**9
            * term_freqs.values
            // (1000 * term_freqs.values + self.saturation * norms[term_freqs.owners])
        )
        return SparseRows(term_freqs.bounds, term_freqs.columns, values)


def search_top_k_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    tile_item_bytes: int = TILE_ITEM_BYTES,
    tile_postings: int = TILE_POSTINGS,
) -> DataFrame:
    """Return the top ``k`` documents per item (``item_id``, ``text``) as ``(item_id, rank, doc_id, score)``.

    Only A to Z are lowercased. Each term is weighted by its frequency in the item times its IDF, computed as
    floor(1000 * log((2 N + 2) / (2 df + 1))). Only positive scores are ranked, and ties go to the smaller id.

    Texts that are null or have no terms are skipped, and each text must fit in one task's memory. Duplicate
    documents are counted individually, and null document ids rank last in ties. Items are deduplicated, but
    different texts with the same id (including null) are ranked separately. Other columns are ignored, and the
    result is empty if either input is empty.

    Items totaling at most ``tile_item_bytes`` are broadcast, so term counts are the only corpus data shuffled.
    Larger item sets are split into groups of that size, each cogrouped with the blocks ``tile_postings`` at a time.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = docs.sparkSession
    with scratch_scope(keep_last=True):
        items = stored(
            items.select("item_id", "text")
            .distinct()
            .withColumn("item", F.monotonically_increasing_id())
        )
        item_terms_df = stored(_count_item_terms(items))
        blocks_df = stored(
            _build_posting_blocks(
                docs, HashFilter.of(item_terms_df, F.xxhash64("term"), _FILTER_SLOTS)
            )
        )
        n_docs, corpus_length, max_partition_id = blocks_df.agg(
            F.sum("documents"), F.sum("length"), F.max("part")
        ).first()
        vectors_df = stored(_build_item_vectors(item_terms_df, blocks_df, n_docs or 0))
        n_item_groups = ceil(
            (vectors_df.agg(F.sum("bytes")).first()[0] or 0) / tile_item_bytes
        )

        def search(
            queries: pa.Table, batches: Iterable[pa.RecordBatch]
        ) -> pa.RecordBatch:
            terms = (
                pc.list_flatten(queries["terms"]).combine_chunks().dictionary_encode()
            )
            offsets = sizes_to_offsets(
                pc.list_value_length(queries["terms"]).to_numpy()
            )
            weights = SparseRows(
                offsets,
                terms.indices.to_numpy(),
                pc.list_flatten(queries["weights"]).to_numpy(),
            )
            searcher = TopKSearch(
                weights, len(terms.dictionary), k, queries["floor"].to_numpy()
            )
            for blocks in (
                batch[chunk]
                for batch in batches
                for chunk in slices(batch["load"].to_numpy(), tile_postings)
            ):
                term_freqs = _build_term_frequency_matrix(blocks, terms.dictionary)
                doc_lengths = blocks["lengths"].flatten().to_pylist()
                searcher.add(
                    bm25.impacts(term_freqs, doc_lengths, n_docs, corpus_length),
                    blocks["ids"].flatten().to_numpy(),
                )
            query_indices, doc_ids, scores = searcher.hits()
            return pa.record_batch(
                {
                    "item": queries["item"].to_numpy()[query_indices],
                    "id": doc_ids,
                    "score": scores,
                }
            )

        def search_wave(wave_df: DataFrame, queries_df: DataFrame) -> DataFrame:
            if n_item_groups == 1:
                broadcast_queries = shared(spark, queries_df.toArrow())
                return wave_df.mapInArrow(
                    lambda batches: iter([search(broadcast_queries.value, batches)]),
                    _HITS_SCHEMA,
                )
            n_block_groups = ceil(
                (wave_df.agg(F.sum("load")).first()[0] or 1) / tile_postings
            )
            tiles = cogroup_tiles(
                queries_df,
                n_item_groups,
                ["item"],
                wave_df,
                n_block_groups,
                ["part", "ids"],
            )
            return tiles.applyInArrow(
                lambda queries, blocks: pa.table(search(queries, blocks.to_batches())),
                _HITS_SCHEMA,
            )

        rank = F.row_number().over(
            Window.partitionBy("item").orderBy(F.desc("score"), "id")
        )
        top_k_df = create_local_table(spark, [], f"{_HITS_SCHEMA}, rank int")
        for start, end in _iter_wave_ranges(
            max_partition_id + 1 if n_item_groups else 0
        ):
            thresholds_df = top_k_df.where(F.col("rank") == k).select(
                "item", F.col("score").alias("floor")
            )
            wave_df = blocks_df.where(
                (F.col("part") >= start) & (F.col("part") < end)
            ).drop("holders")
            hits_df = search_wave(
                wave_df,
                vectors_df.join(thresholds_df, "item", "left").fillna(1, "floor"),
            )
            top_k_df = stored(
                hits_df.unionByName(top_k_df.drop("rank"))
                .withColumn("rank", rank)
                .where(F.col("rank") <= k)
            )
        doc_id = F.nullif("id", F.lit(MISSING_ID)).alias("doc_id")
        return stored(
            top_k_df.join(items, "item").select("item_id", "rank", doc_id, "score")
        )


def _iter_wave_ranges(n_partitions: int) -> Iterator[tuple[int, int]]:
    """Return consecutive ``(start, end)`` partition ranges that grow geometrically in size."""
    boundaries = [n_partitions]
    while boundaries[-1]:
        boundaries.append(boundaries[-1] // _WAVE_GROWTH)
    return pairwise(reversed(boundaries))


def _count_item_terms(items: DataFrame) -> DataFrame:
    terms = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(_TERM_PATTERN), 0
    )
    return (
        items.select("item", F.explode(terms.cast("array<binary>")).alias("term"))
        .groupBy("item", "term")
        .count()
    )


def _build_posting_blocks(docs: DataFrame, term_filter: HashFilter) -> DataFrame:
    """Build one row per block of consecutive documents, with postings for the ``terms`` that pass the filter."""
    broadcast_filter = shared(docs.sparkSession, term_filter)

    def build_block(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        normalized_texts = [
            text.translate(_TERM_BYTES)
            for text in texts.fill_null("").cast(pa.binary()).to_pylist()
        ]
        words = TokenizedTexts.split(
            pa.array(normalized_texts, pa.binary()).view(pa.string())
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            words.vocabulary.to_numpy(zero_copy_only=False),
            repeat(_SPARK_HASH_SEED),
        )
        term_mask = broadcast_filter.value.may_hold(np.fromiter(hashes, np.uint64))
        positions = np.flatnonzero(term_mask[words.ids])
        n_columns = max(term_mask.sum(), 1)
        flat_indices = (
            np.repeat(np.arange(len(doc_ids)), words.counts)[positions] * n_columns
            + sizes_to_offsets(term_mask)[words.ids[positions]]
        )
        flat_indices, term_freqs = np.unique(flat_indices, return_counts=True)
        doc_indices, term_indices = np.divmod(flat_indices, n_columns)
        return pa.record_batch(
            {
                "part": [np.int32(TaskContext.get().partitionId())],
                "documents": [np.count_nonzero(words.counts)],
                "length": [len(words.ids)],
                "load": [len(flat_indices) + len(doc_ids)],
                "ids": [doc_ids.to_numpy()],
                "lengths": [words.counts],
                "sizes": [np.bincount(doc_indices, minlength=len(doc_ids))],
                "terms": pa.ListArray.from_arrays(
                    [0, term_mask.sum()], words.vocabulary.filter(term_mask)
                ),
                "holders": [np.bincount(term_indices)],
                "columns": [term_indices.astype(np.int32).tobytes()],
                "counts": [term_freqs.astype(np.int32).tobytes()],
            }
        )

    def index_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                build_block(batch["id"][chunk], batch["text"][chunk])
                for chunk in pieces(batch["text"])
            )

    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MISSING_ID))
    return docs.select(doc_id.alias("id"), "text").mapInArrow(
        index_batches, _BLOCKS_SCHEMA
    )


def _build_item_vectors(
    item_terms_df: DataFrame, blocks_df: DataFrame, n_docs: int
) -> DataFrame:
    """Return each item's ``terms`` that occur in the corpus, with their TF-IDF ``weights`` and size in ``bytes``."""
    doc_freqs_df = blocks_df.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    idf = F.floor(1000 * F.log(F.lit(2 * n_docs + 2) / (2 * F.sum("holders") + 1)))
    idf_df = stored(
        doc_freqs_df.groupBy("term").agg(idf.alias("weight")).where("weight > 0")
    )
    entries = F.collect_list(
        F.struct("term", (F.col("count") * F.col("weight")).alias("weight"))
    ).alias("entries")
    vectors = salted_join(item_terms_df, idf_df, "term").groupBy("item")
    vectors = vectors.agg(entries, F.sum(F.length("term") + 12).alias("bytes"))
    return vectors.select("item", "entries.term", "entries.weight", "bytes").toDF(
        "item", "terms", "weights", "bytes"
    )


def _build_term_frequency_matrix(
    blocks: pa.RecordBatch, vocabulary: pa.Array
) -> SparseRows:
    """Build a sparse document-term frequency matrix from ``blocks``, restricted to ``vocabulary``."""
    index_maps = (
        pc.index_in(terms.values, vocabulary).fill_null(-1).to_numpy()
        for terms in blocks["terms"]
    )
    local_indices = (
        np.frombuffer(buffer, np.int32) for buffer in blocks["columns"].to_pylist()
    )
    term_indices = np.concatenate(list(map(np.take, index_maps, local_indices)))
    term_freqs = np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.int32)
    offsets = sizes_to_offsets(blocks["sizes"].flatten().to_numpy())
    in_vocabulary = term_indices >= 0
    return SparseRows(
        sizes_to_offsets(in_vocabulary)[offsets],
        term_indices[in_vocabulary],
        term_freqs[in_vocabulary].astype(np.int64),
    )
