"""Toxicity scoring with a recurrent network over overlapping windows of words.

Each word is represented by its word embedding concatenated with the sum of its character n-gram embeddings. Both
use feature hashing, so no word is out of vocabulary and no vocabulary is stored. Training and inference both use
the highest-scoring window of a text, so a toxic passage counts regardless of its position. The network is trained
on a bounded sample of full texts and has a fixed size, so it can be broadcast to every task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townsift.llm.attention_gru import Adam, ForwardPass, Weights, init_weights, sigmoid
from townsift.llm.rows import (
    compute_arrow_column,
    pieces,
    release_memory,
    shared,
    stored,
)
from townsift.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    distinct,
    generate_hash_multipliers,
    concat_ranges,
)
from townsift.operators.skew import salted_join
from townsift.sources.scratch import scratch_scope
from townsift.sources.tables import create_local_table

WINDOW, STRIDE = 256, 192
EMBEDDING, HIDDEN = 4, 12
TABLE_BITS = 20
GRAM_BYTES = (4, 5, 6)
SAMPLE_ROWS, SAMPLE_BYTES = 6_000, 16 * 1024**2
TRAINING_STEPS = 150

# Each word embedding sums this many table rows, so a single hash collision does not make two words identical.
_ROWS_PER_WORD = 2
_TEXTS_PER_LABEL, _STEPS_PER_DRAW = 16, 50
_LEARNING_RATE = 0.05
_WORD_DROPOUT = 0.3
_INITIAL_NOISE = 0.02
# Prior log odds against a table row being associated with the label.
_LOG_ODDS_SHRINKAGE = 9
_WINDOWS_AT_ONCE = 256
_VOCABULARY_BYTES = 64 * 1024


def with_toxicity(docs: DataFrame, model: "ToxicityModel") -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 that depends only on the row's full text.

    Null texts and texts without words score 0. Each text is loaded in full by one task, however long it is.
    Rows are scored independently, without a shuffle. An existing ``toxicity`` column is overwritten.
    """
    broadcast_model = shared(docs.sparkSession, model)
    scores = compute_arrow_column(
        lambda texts: pa.array(broadcast_model.value.score(texts)), "double", "text"
    )
    return docs.withColumn("toxicity", scores)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    steps: int = TRAINING_STEPS,
) -> "ToxicityModel":
    """Train a model on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Distinct texts are sampled by hash, up to ``sample_rows`` rows and ``sample_bytes`` bytes, with each label
    limited to half of both. Null ids, labels and texts are ignored, and a text with conflicting labels is
    treated as toxic. If either class has no examples, the model scores everything 0.
    """
    doc_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select(
        "doc_id",
        "text",
        F.xxhash64("text").alias("digest"),
        F.octet_length("text").alias("size"),
    )
    eligible = texts.drop("text").where(F.col("size").between(1, sample_bytes // 2))
    selected = []
    with scratch_scope():
        labelled = (
            salted_join(eligible, doc_labels, "doc_id")
            .groupBy("digest", "size")
            .agg(F.max("toxic").alias("toxic"))
        )
        labelled = stored(labelled)
        for label in (0, 1):
            rows = (
                labelled.where(F.col("toxic") == label)
                .orderBy("digest")
                .limit(sample_rows // 2)
                .collect()
            )
            count = np.searchsorted(
                np.cumsum([row["size"] for row in rows]), sample_bytes // 2, "right"
            )
            selected += [(row["digest"], label) for row in rows[:count]]
    sample_labels = F.broadcast(
        create_local_table(docs.sparkSession, selected, "digest bigint, toxic int")
    )
    sample = (
        texts.join(sample_labels, "digest")
        .select("digest", "text", "toxic")
        .dropDuplicates(["digest"])
    )
    sample = sample.toArrow().sort_by("digest")
    model = ToxicityModel.train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1, steps
    )
    release_memory()
    return model


@dataclass(frozen=True)
class ToxicityModel:
    """A hashed embedding ``table`` and the network ``weights``. With empty weights, every text scores 0."""

    table: np.ndarray
    weights: Weights

    @classmethod
    def train(
        cls, texts: pa.Array, toxic: np.ndarray, steps: int = TRAINING_STEPS
    ) -> Self:
        """Train on labelled texts. The result is deterministic for the same texts in the same order."""
        rng = np.random.default_rng(0)
        words = TokenizedTexts.joined(
            [
                TokenizedTexts.normalized(texts[chunk])
                for chunk in [*pieces(texts)] or [slice(0)]
            ]
        )
        negatives, positives = (
            np.flatnonzero((toxic == label) & (words.counts > 0))
            for label in (False, True)
        )
        if not (len(negatives) and len(positives)):
            return cls(np.empty(0), {})
        release_memory()
        model = cls._untrained(_compute_shrunk_log_odds(words, toxic), rng)
        windows = _Windows(words)
        optimizer = Adam(model.weights | {"table": model.table})
        probs = None
        for step in range(steps):
            if step and step % _STEPS_PER_DRAW == 0:
                # Hard negative mining: oversample high-scoring clean texts, which are the most informative.
                probs = sigmoid(model._worst(windows, negatives)[1]) + 1e-9
                probs = 0.5 * probs / probs.sum() + 0.5 / len(negatives)
            batch = np.append(
                rng.choice(negatives, _TEXTS_PER_LABEL, p=probs),
                rng.choice(positives, _TEXTS_PER_LABEL),
            )
            gradients, rows = model._gradients(
                windows, model._worst(windows, batch)[0], toxic[batch], rng
            )
            optimizer.step(
                gradients,
                _LEARNING_RATE * min(1, 2 * (1 - step / steps)),
                {"table": rows},
            )
        return cls(model.table.astype(np.float16), model.weights)

    @classmethod
    def _untrained(cls, log_odds: np.ndarray, rng: np.random.Generator) -> Self:
        """Initialize a random model, shifting each embedding along the score gradient by its log odds.

        A few words determine the label of a long text, and gradient descent alone would rarely find their window.
        """
        weights = init_weights(2 * EMBEDDING, HIDDEN, rng)
        weights["input"][..., EMBEDDING:] = weights["input"][..., :EMBEDDING]
        baseline = ForwardPass(
            weights,
            np.zeros((1, 2 * EMBEDDING, 1), np.float32),
            np.ones((1, 1), bool),
            for_training=True,
        )
        input_grad = baseline.gradients(np.arange(1), np.ones(1, np.float32))[
            1
        ].ravel()[:EMBEDDING]
        table = _INITIAL_NOISE * rng.standard_normal(
            (len(log_odds), EMBEDDING), np.float32
        )
        table += np.outer(log_odds, input_grad / np.linalg.norm(input_grad))
        return cls(table, weights)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window score for each text."""
        scores = np.zeros(len(texts))
        words = TokenizedTexts.normalized(texts)
        if self.weights and len(words.ids):
            non_empty = np.flatnonzero(words.counts)
            scores[non_empty] = sigmoid(self._worst(_Windows(words), non_empty)[1])
        return scores

    def inputs(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's input vector: its word embedding followed by its summed n-gram embeddings."""
        vectors = np.zeros((len(vocabulary), 2, EMBEDDING), np.float32)
        for chunk in pieces(vocabulary, _VOCABULARY_BYTES):
            for kind, rows, word_ids in _hash_features(vocabulary[chunk]):
                vectors[chunk, kind] += _sum_by_group(
                    self.table.take(rows, axis=0), word_ids, chunk.stop - chunk.start
                )
        return vectors.reshape(len(vocabulary), -1)

    def _worst(
        self, windows: "_Windows", text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and logit of each given text's highest-scoring window. The texts must contain words."""
        counts = windows.counts[text_ids]
        window_ids = concat_ranges(windows.firsts[text_ids], counts)
        vocabulary, id_map = windows.words_in(window_ids)
        vectors = self.inputs(vocabulary)
        logits = np.empty(len(window_ids))
        shortest_first = np.argsort(windows.lengths[window_ids])
        for batch in np.split(
            shortest_first, range(_WINDOWS_AT_ONCE, len(window_ids), _WINDOWS_AT_ONCE)
        ):
            ids, mask = windows.padded(window_ids[batch])
            logits[batch] = ForwardPass(
                self.weights, vectors.take(id_map[ids], axis=0).mT, mask
            ).logits
        max_indices = np.lexsort(
            (-logits, np.repeat(np.arange(len(text_ids)), counts))
        )[sizes_to_offsets(counts)[:-1]]
        return window_ids[max_indices], logits[max_indices]

    def _gradients(
        self,
        windows: "_Windows",
        window_ids: np.ndarray,
        toxic: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[Weights, np.ndarray]:
        """Return the log loss gradients for the given windows, and the row indices of the sparse table gradient."""
        (vocabulary, id_map), (ids, mask) = windows.words_in(
            window_ids
        ), windows.padded(window_ids)
        # Dropout on word embeddings forces the network to learn from character n-grams as well.
        keep_mask = np.ones((len(vocabulary), 2 * EMBEDDING), np.float32)
        keep_mask[rng.random(len(keep_mask)) < _WORD_DROPOUT, :EMBEDDING] = 0
        forward = ForwardPass(
            self.weights,
            (self.inputs(vocabulary) * keep_mask)[id_map[ids]].mT,
            mask,
            for_training=True,
        )
        gradients, input_grads = forward.gradients(
            np.arange(len(window_ids)),
            (sigmoid(forward.logits) - toxic) / len(window_ids),
        )
        word_grads = (
            _sum_by_group(input_grads.mT[mask], id_map[ids[mask]], len(keep_mask))
            * keep_mask
        ).reshape(-1, 2, EMBEDDING)
        feature_grads = [
            (rows, word_grads[word_ids, kind])
            for kind, rows, word_ids in _hash_features(vocabulary)
        ]
        rows, row_grads = map(np.concatenate, zip(*feature_grads))
        encoded_rows = pa.array(rows).dictionary_encode()
        table_grads = _sum_by_group(
            row_grads, encoded_rows.indices.to_numpy(), len(encoded_rows.dictionary)
        )
        return gradients | {"table": table_grads}, encoded_rows.dictionary.to_numpy()


def _hash_features(
    vocabulary: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (feature kind, embedding table rows, word ids), where kind is 0 for whole words and 1 for n-grams."""
    indices = np.arange(len(vocabulary))
    hashes = TokenizedTexts(vocabulary, indices, indices).hashes()
    features = [(0, hashes, indices)] * _ROWS_PER_WORD + [
        (1, *ngrams) for ngrams in _extract_byte_ngrams(vocabulary)
    ]
    for (kind, codes, word_ids), multiplier in zip(
        features, generate_hash_multipliers(len(features), "row")
    ):
        yield kind, (codes * multiplier >> 64 - TABLE_BITS).view(np.int64), word_ids


def _extract_byte_ngrams(
    vocabulary: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length, yield the byte n-grams of the space-padded words, packed as integers, and their word ids."""
    sizes = pc.binary_length(vocabulary).to_numpy()
    buffer = (
        b" "
        + pc.binary_join(pa.ListArray.from_arrays([0, len(sizes)], vocabulary), b" ")[
            0
        ].as_py()
        + b" " * 8
    )
    packed_bytes = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1).copy()
    for length in GRAM_BYTES:
        counts = np.maximum(sizes + 3 - length, 0)
        codes = packed_bytes[
            concat_ranges(sizes_to_offsets(sizes + 1)[:-1], counts)
        ] & np.uint64(256**length - 1)
        yield codes, np.repeat(np.arange(len(sizes)), counts)


def _compute_shrunk_log_odds(words: TokenizedTexts, toxic: np.ndarray) -> np.ndarray:
    """Return the toxicity log odds of each embedding table row, shrunk towards zero where the evidence is weak."""
    vocab_size = len(words.vocabulary)
    counts = np.zeros((2, 2**TABLE_BITS), np.float32)
    text_ids, word_ids = np.divmod(
        distinct(
            np.repeat(np.arange(len(toxic)), words.counts) * vocab_size + words.ids
        ),
        vocab_size,
    )
    doc_freqs = np.array(
        [
            np.bincount(word_ids[toxic[text_ids] == label], minlength=vocab_size)
            for label in (0, 1)
        ],
        np.float32,
    )
    for chunk in pieces(words.vocabulary, _VOCABULARY_BYTES):
        for _, rows, chunk_word_ids in _hash_features(words.vocabulary[chunk]):
            for totals, label_freqs in zip(counts, doc_freqs):
                np.add.at(totals, rows, label_freqs[chunk][chunk_word_ids])
    priors = doc_freqs.sum(axis=1, keepdims=True) / doc_freqs.sum()
    log_likelihood_ratio = (
        counts * np.log(counts.clip(1) / (priors * counts.sum(axis=0).clip(1)))
    ).sum(axis=0)
    log_odds = np.log((counts[1] / priors[1] + 4) / (counts[0] / priors[0] + 4))
    return log_odds * sigmoid(log_likelihood_ratio - _LOG_ODDS_SHRINKAGE)


def _sum_by_group(
    values: np.ndarray, group_ids: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``values`` by group id, returning one row per group."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in values.T], axis=1
    ).astype(np.float32)


class _Windows:
    """Sliding windows over a batch of texts. Each text's last window is aligned with the end of the text."""

    def __init__(self, words: TokenizedTexts):
        max_offsets = np.maximum(words.counts - WINDOW, 0)
        self.words = words
        self.counts = (words.counts > 0) - (-max_offsets // STRIDE)
        self.firsts, text_ids = sizes_to_offsets(self.counts), np.repeat(
            np.arange(len(max_offsets)), self.counts
        )
        offsets = np.minimum(
            STRIDE * concat_ranges(np.zeros_like(max_offsets), self.counts),
            max_offsets[text_ids],
        )
        self.starts = words.bounds[text_ids] + offsets
        self.lengths = np.minimum(words.counts, WINDOW)[text_ids]

    def words_in(self, window_ids: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return the vocabulary of the given windows and a mapping from global word ids to indices in it."""
        used = np.zeros(len(self.words.vocabulary), bool)
        used[
            self.words.ids[
                concat_ranges(self.starts[window_ids], self.lengths[window_ids])
            ]
        ] = True
        return self.words.vocabulary.filter(used), np.cumsum(used, dtype=np.int32) - 1

    def padded(self, window_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return padded word ids with shape (step, window) and a mask that is false for padding."""
        steps = np.arange(self.lengths[window_ids].max())[:, None]
        return (
            self.words.ids.take(self.starts[window_ids] + steps, mode="clip"),
            steps < self.lengths[window_ids],
        )
