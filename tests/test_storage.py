"""Test stored tables, the catalog and the shared checkpoint directory, focusing on failures and restarts."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows, with_injected_failure
from townsift.operators.incremental import merge_idempotently, add_stored_totals
from townsift.sources import warehouse
from townsift.sources.scratch import materialize, scratch_scope, get_shared_folder
from townsift.sources.stored import KeyedTable, StoredTable
from townsift.sources.tables import create_local_table


def pairs(spark, *rows):
    return create_local_table(spark, rows, "key string, value bigint")


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file, *_ = materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_df = materialize(outer_df)
    assert outer_df.count() == 3
    assert not any(Path(urlsplit(file).path).exists() for file in inner_df.inputFiles())


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_append_is_atomic_and_idempotent_per_label(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.append(pairs(spark, ("a", 1)), "first")
    with pytest.raises(Exception, match="on purpose"):
        table.append(with_injected_failure(pairs(spark, ("b", 2))), "second")
    assert_rows(table.read(), [("a", 1)])
    assert_rows(table.append(pairs(spark, ("other", 9)), "first"), [("a", 1)])
    table.append(pairs(spark, ("b", 2)), "second")
    assert_rows(StoredTable(spark, str(tmp_path)).read(), [("a", 1), ("b", 2)])


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    snapshot_df = table.replace(pairs(spark, ("a", 1)))
    table.replace(snapshot_df.withColumn("value", F.col("value") + 1))
    assert_rows(snapshot_df, [("a", 1)])
    assert_rows(table.read(), [("a", 2)])


@pytest.mark.parametrize("compact_after", [2, 100])
def test_upsert_updates_deletes_and_reinserts_keys(spark, tmp_path, compact_after):
    table, expected = (
        KeyedTable(spark, str(tmp_path), ["key"], compact_after=compact_after),
        {},
    )
    for changes in [
        {"a": 1, None: 2, "x": None},
        {"b": 3, None: 4},
        {"a": None},
        {"b": 5},
        {"a": 6, None: None},
        {},
    ]:
        table.upsert(
            pairs(spark, *changes.items()).withColumn("gone", F.isnull("value")),
            removed="gone",
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert_rows(table.read(), expected.items())


def test_interrupted_merge_recovers_without_double_counting(spark, tmp_path):
    journal = StoredTable(spark, f"{tmp_path}/journal")
    totals = KeyedTable(spark, f"{tmp_path}/totals", ["all"])

    def accumulate(new_df, _previous_df):
        return add_stored_totals(
            new_df.groupBy(F.lit("all").alias("all")).agg(
                F.sum("value").alias("value")
            ),
            totals,
        )

    merge_idempotently(pairs(spark, ("a", 1)), "key", journal, totals, accumulate)
    with pytest.raises(Exception, match="on purpose"):
        merge_idempotently(
            pairs(spark, ("b", 10)),
            "key",
            journal,
            totals,
            lambda *dfs: with_injected_failure(accumulate(*dfs)),
        )
    for _ in range(2):
        merge_idempotently(
            pairs(spark, ("a", 1), ("b", 10), ("c", 100)),
            "key",
            journal,
            totals,
            accumulate,
        )
    assert_rows(totals.read(), [("all", 111)])


def test_append_raw_is_idempotent_only_with_load_id(spark, namespace):
    for load_id in (None, None, "monday", "monday"):
        warehouse.append_raw(pairs(spark, ("007", 1)), namespace, "raw", load_id)
    assert_rows(
        warehouse.scan_table(spark, namespace, "raw").drop("load_id"), [("007", 1)] * 3
    )


def test_publish_table_overwrites_atomically(spark, namespace):
    warehouse.publish_table(pairs(spark, ("a", 1), ("b", 2)), namespace, "mart")
    warehouse.publish_table(pairs(spark, ("c", 3)), namespace, "mart")
    with pytest.raises(Exception, match="on purpose"):
        warehouse.publish_table(
            with_injected_failure(pairs(spark, ("d", 4))), namespace, "mart"
        )
    assert_rows(spark.sql(f"SELECT * FROM {namespace}.mart"), [("c", 3)])


def test_stored_tables_are_discovered_when_catalog_is_empty(spark, namespace, tmp_path):
    location = str(tmp_path / "it's a folder")
    warehouse.create_namespace(spark, namespace, location)
    warehouse.append_raw(pairs(spark, ("a", 1)), namespace, "raw", "one")
    warehouse.publish_table(pairs(spark, ("b", 2)), namespace, "mart")
    warehouse.create_namespace(spark, f"{namespace}_later", location)
    assert_rows(
        warehouse.scan_table(spark, f"{namespace}_later", "raw"), [("a", 1, "one")]
    )
    assert_rows(warehouse.scan_table(spark, f"{namespace}_later", "mart"), [("b", 2)])
    assert [path.name for path in tmp_path.iterdir()] == ["it's a folder"]


def test_rejects_names_that_allow_sql_injection_or_path_traversal(spark, namespace):
    with pytest.raises(ValueError, match="name"):
        warehouse.publish_table(pairs(spark), namespace, "../mart")
    with pytest.raises(ValueError, match="label"):
        warehouse.append_raw(pairs(spark), namespace, "raw", "a/b")
