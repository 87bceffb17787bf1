"""Score documents by how much better a target language model predicts them than a background corpus model.

This is the cross-entropy difference of Moore and Lewis (2010). Both n-gram models use the same order,
smoothing and vocabulary, and are trained on every token of their texts. Because a model overfits its training data,
texts are split into folds and each fold is scored with out-of-fold counts. The models are stored as tables and
never need to be loaded in full by a task: each document block is joined only with the n-grams it contains.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.llm.encoders import Encoder
from townsift.llm.rows import pieces, shared, stored
from townsift.llm.words import sizes_to_offsets
from townsift.operators.narrowing import narrowed
from townsift.operators.skew import salted_join, repartition_for_fan_out
from townsift.sources.scratch import scratch_scope

BLOCK_TOKENS = 4_000_000
DISCOUNT = 0.75
FOLDS = 4
MODELS = ("target", "background")

_BEGINNING, _UNKNOWN = 0, 1
_NGRAM_KEY_COLUMNS = ["fold", "gram"]
# Per-row overhead in tokens, so that blocks of empty texts are also bounded in size.
_ROW_TOKENS = 16


def compute_cross_entropy_difference(
    docs: DataFrame,
    target_df: DataFrame,
    encoder: Encoder,
    order: int = 2,
    min_count: int = 2,
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Return ``(doc_id, n_tokens, target_loss, background_loss, score)`` for each row of ``docs``.

    Losses are in bits per token, under models trained on ``target_df`` and on all ``docs``. The score is the target
    loss minus the background loss, so lower means closer to the target. The shared vocabulary consists of the tokens
    that occur at least ``min_count`` times in the target, plus one out-of-vocabulary symbol. If ``target_df``
    has no ``text`` column, it selects documents from ``docs`` by ``doc_id``.

    Folds are assigned by text checksum, so neither model is trained on the text it scores or on a duplicate of it.
    A document therefore gains no advantage from being in the target.

    Null or empty texts have no tokens and get null losses and scores. Each text must fit in one task's memory.
    Null ids are kept, duplicate rows are counted individually, and other columns are ignored. An empty corpus
    produces no rows, and with an empty target all scores are 0.
    """
    with scratch_scope(keep_last=True):
        encoded_corpus_df = stored(_encode_documents(docs, encoder, block_tokens))
        with scratch_scope(keep_last=True):
            encoded_target_df = stored(
                _encode_target(target_df, encoded_corpus_df, encoder, block_tokens)
            )
            vocabulary = _build_shared_vocabulary(
                encoded_target_df, encoder.size, order, min_count
            )
            target_ngrams_df = stored(
                _count_block_ngrams(encoded_target_df, vocabulary)
                .groupBy(*_NGRAM_KEY_COLUMNS)
                .agg(F.sum("n").alias("n"))
            )
        corpus_ngrams_df = stored(_count_block_ngrams(encoded_corpus_df, vocabulary))
        counts_df = target_ngrams_df.select(*_NGRAM_KEY_COLUMNS, "n", F.lit(0)).union(
            corpus_ngrams_df.select(*_NGRAM_KEY_COLUMNS, F.lit(0), "n")
        )
        model_df = stored(
            _compute_ngram_probabilities(
                _compute_out_of_fold_counts(
                    counts_df.toDF(*_NGRAM_KEY_COLUMNS, *MODELS)
                ),
                vocabulary.size,
                order,
            )
        )
        block_probs_df = salted_join(
            corpus_ngrams_df.drop("n"), model_df, _NGRAM_KEY_COLUMNS
        ).drop("fold")

        def compute_block_losses(rows: pa.Table, ngram_probs: pa.Table) -> pa.Table:
            ngram_indices = pc.index_in(
                vocabulary.grams(rows), ngram_probs["gram"]
            ).to_numpy()
            lengths = rows["n_tokens"].to_numpy()
            result = rows.select(["doc_id", "n_tokens"])
            for name in MODELS:
                total_bits = np.add.reduceat(
                    np.append(-np.log2(ngram_probs[name].to_numpy())[ngram_indices], 0),
                    sizes_to_offsets(lengths)[:-1],
                )
                result = result.append_column(
                    name,
                    pa.array(total_bits / np.maximum(lengths, 1), mask=lengths == 0),
                )
            return result

        cogrouped_blocks = (
            repartition_for_fan_out(encoded_corpus_df, "block")
            .groupBy("block")
            .cogroup(repartition_for_fan_out(block_probs_df, "block").groupBy("block"))
        )
        losses_df = cogrouped_blocks.applyInArrow(
            compute_block_losses,
            "doc_id bigint, n_tokens bigint, target double, background double",
        )
        scored_df = losses_df.withColumn("score", F.col("target") - F.col("background"))
        return stored(
            scored_df.withColumnsRenamed({name: f"{name}_loss" for name in MODELS})
        )


@dataclass(frozen=True)
class _Vocabulary:
    """Maps token ids to symbols. An n-gram is encoded as a base-``size`` integer, with the latest symbol last."""

    symbols: np.ndarray
    size: int
    order: int

    def grams(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Return the n-gram ending at each token of the encoded rows."""
        decompress = zstandard.ZstdDecompressor().decompress
        token_ids = np.frombuffer(
            b"".join(map(decompress, rows["tokens"].to_pylist())),
            np.min_scalar_type(len(self.symbols)),
        )
        lengths = rows["n_tokens"].to_numpy()
        doc_starts = sizes_to_offsets(lengths)[:-1][lengths > 0]
        ngrams = shifted_symbols = self.symbols[token_ids]
        for _ in range(1, self.order):
            shifted_symbols = np.roll(shifted_symbols, 1)
            shifted_symbols[doc_starts] = _BEGINNING
            shifted_symbols *= self.size
            ngrams += shifted_symbols
        return ngrams


def _encode_documents(
    docs: DataFrame, encoder: Encoder, block_tokens: int
) -> DataFrame:
    """Encode each row as compressed ``tokens``, grouping a fold's consecutive rows into blocks of about ``block_tokens``."""
    broadcast_encoder = shared(docs.sparkSession, encoder)
    token_dtype = np.min_scalar_type(encoder.size)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        fold_totals = np.zeros(FOLDS, np.int64)
        for batch in batches:
            for chunk in pieces(batch["text"]):
                tokens = [
                    ids.values.to_numpy()
                    for ids in broadcast_encoder.value.encode(batch["text"][chunk])
                ]
                lengths = np.array([len(ids) for ids in tokens])
                folds = batch["fold"][chunk].to_numpy()
                running_totals = (
                    fold_totals
                    + np.cumsum(
                        (folds == np.arange(FOLDS)[:, None]) * (lengths + _ROW_TOKENS),
                        axis=1,
                    ).T
                )
                fold_totals = running_totals[-1]
                block_indices = (
                    running_totals[np.arange(len(folds)), folds] // block_tokens
                )
                yield pa.record_batch(
                    {
                        "block": (
                            (TaskContext.get().partitionId() << 32) + block_indices
                        )
                        * FOLDS
                        + folds,
                        "doc_id": batch["doc_id"][chunk],
                        "n_tokens": lengths,
                        "tokens": [
                            compress(ids.astype(token_dtype).tobytes())
                            for ids in tokens
                        ],
                    }
                )

    fold = F.crc32(F.coalesce("text", F.lit(""))) % FOLDS
    input_df = docs.select(F.col("doc_id").cast("long"), fold.alias("fold"), "text")
    return input_df.mapInArrow(
        encode_batches, "block bigint, doc_id bigint, n_tokens bigint, tokens binary"
    )


def _encode_target(
    target_df: DataFrame,
    encoded_corpus_df: DataFrame,
    encoder: Encoder,
    block_tokens: int,
) -> DataFrame:
    """Encode the target. A target given by ids reuses the corpus tokens, so no text is shuffled or encoded twice."""
    if "text" in target_df.columns:
        return _encode_documents(
            target_df.select(F.lit(0).alias("doc_id"), "text"), encoder, block_tokens
        )
    target_ids_df = target_df.select(F.col("doc_id").cast("long")).distinct()
    matched_df = salted_join(
        narrowed(encoded_corpus_df, target_ids_df, "doc_id"),
        target_ids_df,
        "doc_id",
        "left_semi",
    )
    # The join may spread a block across partitions, and counting each fragment separately would repeat most n-grams.
    return repartition_for_fan_out(matched_df, "block").sortWithinPartitions("block")


def _count_block_ngrams(encoded_df: DataFrame, vocabulary: _Vocabulary) -> DataFrame:
    """Count n-grams per block. A block that spans multiple batches produces partial counts for each batch."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id in pc.unique(batch["block"]):
                rows = batch.filter(pc.equal(batch["block"], block_id))
                ngrams, counts = pc.value_counts(vocabulary.grams(rows)).flatten()
                yield pa.record_batch(
                    {
                        "block": pa.repeat(block_id, len(ngrams)),
                        "gram": ngrams,
                        "n": counts,
                    }
                )

    return encoded_df.mapInArrow(
        count_ngrams, "block bigint, gram bigint, n bigint"
    ).withColumn("fold", F.col("block") % FOLDS)


def _build_shared_vocabulary(
    encoded_target_df: DataFrame, n_token_ids: int, order: int, min_count: int
) -> _Vocabulary:
    """Build a vocabulary from the target's frequent tokens. Collects at most one row per token id to the driver."""
    unigram_vocabulary = _Vocabulary(np.arange(n_token_ids), n_token_ids, 1)
    counts_df = (
        _count_block_ngrams(encoded_target_df, unigram_vocabulary)
        .groupBy("gram")
        .agg(F.sum("n").alias("n"))
    )
    frequent_ids = np.sort(
        counts_df.where(F.col("n") >= min_count).toArrow()["gram"].to_numpy()
    )
    vocab_size = len(frequent_ids) + 2
    if order < 1 or vocab_size**order >= 2**63:
        raise ValueError(
            f"n-grams of order {order} over {vocab_size} symbols do not fit into 64 bits"
        )
    symbols = np.full(n_token_ids, _UNKNOWN)
    symbols[frequent_ids] = np.arange(2, vocab_size)
    return _Vocabulary(symbols, vocab_size, order)


def _sum_ngram_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy(*_NGRAM_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in MODELS)
    )


def _compute_out_of_fold_counts(counts_df: DataFrame) -> DataFrame:
    """Give each fold the other folds' counts. Its own n-grams are kept with a count of 0 so they can be scored."""
    replicated_df = _sum_ngram_counts(counts_df).withColumn(
        "scored", F.explode(F.sequence(F.lit(0), F.lit(FOLDS - 1)))
    )
    out_of_fold_counts = (
        F.when(F.col("fold") != F.col("scored"), F.col(name)).otherwise(0).alias(name)
        for name in MODELS
    )
    return replicated_df.select(
        F.col("scored").cast("long").alias("fold"), "gram", *out_of_fold_counts
    )


def _compute_ngram_probabilities(
    counts_df: DataFrame, vocab_size: int, order: int
) -> DataFrame:
    """Compute per-fold n-gram probabilities for both models, using interpolated absolute discounting.

    Each history or lower-order n-gram matches at most one n-gram per symbol, so neither join is skewed.
    """
    counts_df = stored(_sum_ngram_counts(counts_df))
    ngrams_df = counts_df.withColumns(
        {
            "history": F.expr(f"gram div {vocab_size}"),
            "shorter": F.col("gram") % vocab_size ** (order - 1),
        }
    )
    histories_df = ngrams_df.groupBy("fold", "history").agg(
        *(F.sum(name).alias(f"{name}_total") for name in MODELS),
        *(F.count_if(F.col(name) > 0).alias(f"{name}_kinds") for name in MODELS),
    )
    if order == 1:
        ngrams_df = ngrams_df.withColumns(
            {f"{name}_shorter": F.lit(1 / (vocab_size - 1)) for name in MODELS}
        )
    else:
        lower_order_df = _compute_ngram_probabilities(
            ngrams_df.select("fold", F.col("shorter").alias("gram"), *MODELS),
            vocab_size,
            order - 1,
        )
        lower_order_df = lower_order_df.toDF(
            "fold", "shorter", *(f"{name}_shorter" for name in MODELS)
        )
        ngrams_df = ngrams_df.join(lower_order_df, ["fold", "shorter"])

    def compute_probability(name: str) -> Column:
        history_count, n_continuations, lower_order_prob = (
            F.col(f"{name}_{suffix}") for suffix in ("total", "kinds", "shorter")
        )
        smoothed_count = (
            F.greatest(F.col(name) - DISCOUNT, F.lit(0.0))
            + DISCOUNT * n_continuations * lower_order_prob
        )
        return (
            F.when(history_count > 0, smoothed_count / history_count)
            .otherwise(lower_order_prob)
            .alias(name)
        )

    return ngrams_df.join(histories_df, ["fold", "history"]).select(
        *_NGRAM_KEY_COLUMNS, *map(compute_probability, MODELS)
    )
