"""End-to-end pipeline tests on a corpus with one injected case per cleaning stage. All PII is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.llm.test_bpe import BYTES, library
from tests.llm.test_toxicity import generate_toxic_text
from tests.support import assert_rows
from townsift.llm.queries import read_corpus_table
from townsift.llm.rows import stored

BENCHMARK_TEXT = generate_text("item", 30)
INJECTED_DOCS = {
    "toxicity": (500, generate_toxic_text("unlabelled")),
    "near_dedup": (501, generate_text(1, 50) + " more"),
    "decontamination": (502, f"{generate_text('before', 80)} {BENCHMARK_TEXT}"),
    "pii": (503, f"{generate_text('letter', 30)} 10.0.0.1"),
}
EXTRA_COLUMNS = ("lang", "toxicity", "leaks", "entity_kinds", "row")


def write_input_tables(data_dir, rows):
    texts = pa.array([text for _, text in rows], pa.string())
    docs = {
        "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
        "text": texts,
    }
    docs["n_chars"] = pa.array(
        [text and len(text) or None for _, text in rows], pa.int64()
    )
    docs |= {
        name: pa.array([name if doc_id else None for doc_id, _ in rows], pa.string())
        for name in EXTRA_COLUMNS
    }
    labels = {"doc_id": range(120), "toxic": [int(n % 4 == 0) for n in range(120)]}
    for name, columns in {
        "documents": docs,
        "labels": labels,
        "benchmark": {"item_id": [1], "text": [BENCHMARK_TEXT]},
    }.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_affects_only_its_target_rows(spark, tmp_path):
    labelled_rows = [
        (n, generate_text(n, 50) if n % 4 else generate_toxic_text(n))
        for n in range(120)
    ]
    rows = [*labelled_rows, *INJECTED_DOCS.values(), *make_edge_case_rows()]
    sf_dir = write_input_tables(tmp_path, rows)
    other_dropped_rows = {
        "toxicity": labelled_rows[::4],
        "near_dedup": [(9007, generate_text("twice", 40))],
        "decontamination": [],
    }
    docs = input_df = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stored(stage(spark, docs, sf_dir))
        for row in (INJECTED_DOCS[name], *other_dropped_rows[name]):
            rows.remove(row)
        assert_rows(docs.select("doc_id", "text"), rows)

    masked_df = stored(corpus_pipeline.hide_personal_data(spark, docs, sf_dir))
    (changed_row,) = masked_df.exceptAll(input_df).collect()
    assert masked_df.dtypes == input_df.dtypes and masked_df.count() == len(rows)
    assert (
        changed_row.doc_id == 503
        and "10.0.0.1" not in changed_row.text
        and changed_row.n_chars == len(changed_row.text)
    )

    tokenized_rows = corpus_pipeline.tokenize(spark, masked_df, sf_dir).collect()
    decoded = [
        (row.doc_id, library(BYTES).decode(row.token_ids, skip_special_tokens=False))
        for row in tokenized_rows
    ]
    assert_rows(masked_df.select("doc_id", "text").fillna(""), decoded)
    assert all(row.decodes_to_text for row in tokenized_rows)


def test_run_tokenizes_clean_and_pii_masked_documents(spark, tmp_path):
    labelled_rows = [
        (n, generate_text(n, 50) if n % 4 else generate_toxic_text(n))
        for n in range(120)
    ]
    result = corpus_pipeline.run(
        spark,
        write_input_tables(
            tmp_path, [*labelled_rows, *INJECTED_DOCS.values(), (600, None)]
        ),
    ).collect()
    texts = {row.doc_id: library(BYTES).decode(row.token_ids) for row in result}
    body, _, ip_address = texts.pop(503).rpartition(" ")
    assert (
        body == generate_text("letter", 30)
        and ip_address.count(".") == 3
        and ip_address != "10.0.0.1"
    )
    assert (
        texts == {n: text for n, text in labelled_rows if n % 4} | {600: ""}
        and len(result) == len(texts) + 1
    )


def test_run_handles_empty_corpus(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_input_tables(tmp_path, [])), [])
