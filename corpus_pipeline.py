"""Corpus preprocessing pipeline: drop toxic, duplicate and contaminated documents, replace PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. All stages follow the same contract:

* Every stage but the last preserves its input columns, even if a name collides with an operator's output column.
  The last stage reads only ``doc_id`` and ``text``.
* Null and empty texts pass through and produce no tokens. Nulls in other columns, including ``doc_id``, are kept.
* A very long text is processed in full by a single task.
* Duplicate rows are treated identically until near deduplication keeps one of them.
* Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from townsift.llm.bpe import encode_and_decode
from townsift.llm.decontamination import with_leaks
from townsift.llm.near_dedup import drop_near_duplicates
from townsift.llm.pii import replace_personal_data
from townsift.llm.queries import (
    TOXICITY_THRESHOLD,
    load_byte_bpe,
    read_corpus_table,
    get_surrogate_key,
    build_toxicity_model,
)
from townsift.llm.rows import stored, unnest_rows
from townsift.llm.toxicity import with_toxicity
from townsift.sources.scratch import scratch_scope

# Python workers from earlier stages still hold memory during the last stage, so its encoder uses a smaller cache.
ENCODER_CACHE_SIZE = 170_000


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting the other columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.7 or higher, using a model trained on the ``labels`` table."""
    scored_df = with_toxicity(
        _nest_extra_columns(docs), build_toxicity_model(spark, sf_dir)
    )
    return unnest_rows(
        scored_df.where(F.col("toxicity") < TOXICITY_THRESHOLD), text=F.col("text")
    )


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, and one copy of identical rows."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    flagged_df = with_leaks(
        _nest_extra_columns(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unnest_rows(flagged_df.where(F.size("leaks") == 0), text=F.col("text"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts."""
    column_updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        column_updates["n_chars"] = F.when(
            F.size("entity_kinds") > 0, F.length("text")
        ).otherwise(F.col("row.n_chars"))
    return unnest_rows(
        replace_personal_data(_nest_extra_columns(docs), get_surrogate_key(spark)),
        **column_updates,
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and whether the ids decode back to its text."""
    bpe = load_byte_bpe()
    bpe.remembered = ENCODER_CACHE_SIZE
    return encode_and_decode(docs.select("doc_id", "text"), bpe).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_to_text"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", drop_duplicates),
    ("decontamination", drop_contaminated),
    ("pii", hide_personal_data),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""

    def run_stages(num_stages: int) -> DataFrame:
        """Run the first ``num_stages`` stages, deleting intermediate data once the output is written."""
        if not num_stages:
            return read_corpus_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        with scratch_scope(keep_last=True):
            return stored(stage(spark, run_stages(num_stages - 1), sf_dir))

    return run_stages(len(STAGES))
