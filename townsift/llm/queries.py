"""Corpus operators exposed as ``(spark, data_dir)`` queries that run on a full table with production settings.

The data directory contains the ``documents``, ``embeddings``, ``labels`` and ``benchmark`` Parquet tables. Large
values are reported as hashes. The ``.sql`` files next to this module are DuckDB references for five of the queries.
"""

import logging
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.llm.bpe import ByteBpe, CompiledBpe, encode_and_decode
from townsift.llm.decontamination import with_leaks
from townsift.llm.encoders import get_tokenizer_path
from townsift.llm.filter_audit import audit_filters, with_failure_flags
from townsift.llm.lexical_search import search_top_k_documents
from townsift.llm.lm_scoring import compute_cross_entropy_difference
from townsift.llm.near_dedup import with_duplicate_groups
from townsift.llm.packing import BestFitConfig, pack_pieces, tokenize_and_split
from townsift.llm.pii import replace_personal_data
from townsift.llm.rows import stored
from townsift.llm.sharding import assign_shards, build_uniform_tree, get_shard_id
from townsift.llm.substring_dedup import remove_duplicate_substrings
from townsift.llm.token_files import read_token_files, write_token_files
from townsift.llm.toxicity import ToxicityModel, fit_toxicity, with_toxicity
from townsift.llm.vector_search import (
    build_approximation_file,
    is_valid_vector,
    search_top_k,
)
from townsift.llm.word_bpe import WordBpe
from townsift.operators.skew import salted_join
from townsift.sources.scratch import create_temp_folder
from townsift.sources.tables import table_path

SHARDS = 16
SEQUENCE_TOKENS = 2048
TOXICITY_THRESHOLD = 0.7
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.townsift.surrogates.secret"

log = logging.getLogger(__name__)


def get_reference_sql(name: str) -> str:
    """Return the DuckDB reference SQL for the named query."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the named Parquet table in ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def load_byte_bpe(kind: type[ByteBpe] = ByteBpe) -> ByteBpe:
    """Load the byte-level BPE tokenizer with a 50,257-token vocabulary."""
    return kind(get_tokenizer_path("byte_bpe_50k.json"))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for PII surrogates. If unset, log a warning and use an insecure default."""
    secret_key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret_key:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return secret_key or "for trials only"


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out one third."""
    train_labels = read_corpus_table(spark, data_dir, "labels").where(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), train_labels)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for every 20th embedding, with components quantized to 1/64."""
    quantized = F.transform(
        "embedding", lambda x: F.floor(64 * x.cast("double"))
    ).alias("embedding")
    vectors = (
        read_corpus_table(spark, data_dir, "embeddings")
        .where(is_valid_vector(F.col("embedding")))
        .select("vec_id", quantized)
    )
    return search_top_k(
        build_approximation_file(vectors),
        vectors.where(F.col("vec_id") % 20 == 0),
        k=20,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and return each document's word counts and a hash of its remaining text."""
    deduplicated_df = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        window=20,
    )
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling out to 17."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    sharded_df = assign_shards(
        stored(metadata_df).withColumn("law", F.lit("key")), build_uniform_tree(SHARDS)
    )
    return sharded_df.withColumn(
        "grown_shard", get_shard_id(F.col("doc_id"), build_uniform_tree(SHARDS + 1))
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matched benchmark items, and matches."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_count = F.size(F.array_distinct("leaks.item_id"))
    leaks_df = with_leaks(docs.select("doc_id", "text"), benchmark)
    return leaks_df.select(
        "doc_id",
        (item_count > 0).alias("contaminated"),
        item_count.alias("n_items"),
        "leaks",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a similarity threshold of 0.75."""
    grouped_df = with_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return grouped_df.select("doc_id", "n_shingles", "component_id", "kept")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hashes of each document's byte-level BPE token ids and decoded text."""
    return encode_and_decode(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        load_byte_bpe(),
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether it was held out from training."""
    scored_df = with_toxicity(
        read_corpus_table(spark, data_dir, "documents"),
        build_toxicity_model(spark, data_dir),
    )
    score = F.col("toxicity")
    predicted = (score >= TOXICITY_THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        score.alias("score"),
        predicted.alias("predicted"),
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, read them back, and return each one's offset, length and checksum."""
    output_dir = create_temp_folder(spark, "tokens")
    encoder = WordBpe(get_tokenizer_path("word_bpe_49k.json"))
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"),
        encoder,
        end_id=1,
        path=output_dir,
    )
    documents = read_token_files(spark, output_dir, as_bytes=True)
    return documents.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogates and report what was replaced."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark)).withColumn(
        "n_entities", F.size("entity_kinds")
    )


def quality_loss_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's loss under a high-quality model minus a general model, both fit on other documents."""
    high_quality_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .where(F.col("quality") == 1)
        .select("doc_id")
    )
    return compute_cross_entropy_difference(
        read_corpus_table(spark, data_dir, "documents"),
        high_quality_ids,
        load_byte_bpe(CompiledBpe),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks_df = tokenize_and_split(
        docs, load_byte_bpe(CompiledBpe), end_id=0, max_tokens=SEQUENCE_TOKENS
    )
    return pack_pieces(
        chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"),
        BestFitConfig(SEQUENCE_TOKENS),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what filters A to E remove per source in every ordering, and how much of it is high quality or toxic."""
    docs = with_failure_flags(
        read_corpus_table(spark, data_dir, "documents").select(
            "doc_id", "source", "text"
        )
    )
    label_aggs = (F.max(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    labels = (
        read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    )
    filters = dict(
        zip("ABCDE", map(F.col, ("short", "repetitive", "shouting", "symbols", "copy")))
    )
    weights = {"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")}
    return audit_filters(
        salted_join(docs, labels, "doc_id", "left"), filters, F.col("source"), weights
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    return search_top_k_documents(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        ),
        k=10,
    )
