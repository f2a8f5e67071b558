"""Test that table writes are atomic and scratch tables stay in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from smeltery.schemas import BIGINT, CONTACT, CONTACTS, columns
from smeltery.sources import keyed
from smeltery.sources.compaction import compact
from smeltery.sources.files import Folder
from smeltery.sources.scratch import checkpoint_folder, materialize, scratch_scope
from smeltery.sources.tables import Batch, ConcurrentModificationError, PartitionSpec
from smeltery.sources.warehouse import Warehouse
from tests.brute_force import normalize_key
from tests.support import to_multiset, make_df, run_with_commit_failures

ID_SCHEMA = columns(id=BIGINT)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("bronze", "numbers", ID_SCHEMA)
    table.replace(spark.range(3))
    failing_df = spark.range(9).selectExpr(
        "if(id = 8, raise_error('bad row'), id) AS id"
    )
    with pytest.raises(Exception, match="bad row"):
        table.replace(failing_df)
    assert ids(warehouse.table("bronze", "numbers").read()) == [0, 1, 2]


def test_batch_append_is_idempotent_across_failures_and_replays(spark, warehouse):
    def append_batch():
        warehouse.table("bronze", "numbers", ID_SCHEMA).append(
            spark.range(2), Batch("feed", 0)
        )

    run_with_commit_failures(append_batch)
    append_batch()
    table = warehouse.table("bronze", "numbers")
    table.append(spark.range(1), Batch("other feed", 0))
    assert ids(table.read()) == [0, 0, 1]
    assert len(table.unused_folders()) == 1


def test_rewrite_leaves_other_partitions_untouched(spark, warehouse):
    table = warehouse.table("silver", "numbers", ID_SCHEMA)
    parity_spec = PartitionSpec("odd", col("id") % 2)
    table.replace(spark.range(6), parity_spec)
    even_folder, odd_folder = table.folders()
    table.rewrite(lambda df: df.filter("id <> 3"), spark.range(3, 4), parity_spec)
    assert ids(table.read()) == [0, 1, 2, 4, 5]
    assert even_folder in table.folders() and odd_folder not in table.folders()


def test_keyed_table_returns_latest_rows_after_upserts_and_compaction(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_CHANGE_FOLDERS", 3)
    monkeypatch.setattr(keyed, "LISTED_KEYS", 2)
    table, expected = warehouse.table("bronze", CONTACTS, CONTACT), []
    for step, keys in enumerate(
        [["a", "b", None], ["A ", "a"], [None], ["a", "c"], ["b"], ["c"]]
    ):
        rows = [(key, str(step), None) for key in keys]
        if step == 3:
            table.append(make_df(spark, rows, CONTACT))
        else:
            table.put(make_df(spark, rows, CONTACT))
            expected = [
                row
                for row in expected
                if normalize_key(row[0]) not in map(normalize_key, keys)
            ]
        expected += rows
    catalog_df = spark.table(warehouse.sql_name("bronze", CONTACTS))
    assert to_multiset(table.read()) == to_multiset(catalog_df) == to_multiset(expected)
    for keys in ([], ["a"], [None, "b "], ["a", "c", "z"]):
        actual = table.rows_like(make_df(spark, zip(keys), "customerid string"))
        assert to_multiset(actual) == to_multiset(
            row for row in expected if normalize_key(row[0]) in map(normalize_key, keys)
        )
    assert compact(table) == 4 and len(table.folders()) == 1
    assert to_multiset(table.read()) == to_multiset(expected)


def test_compaction_merges_small_folders_per_partition_and_preserves_batch_ids(
    spark, warehouse
):
    table = warehouse.table("silver", "numbers", ID_SCHEMA)
    parity_spec = PartitionSpec("odd", col("id") % 2)
    for batch_id, partition_spec in enumerate(
        [None, parity_spec, parity_spec, parity_spec, None]
    ):
        table.append(
            spark.range(batch_id, batch_id + 1), Batch("feed", batch_id), partition_spec
        )
    [even_folder] = [folder for folder in table.folders() if folder.endswith("odd=0")]
    assert [compact(table), compact(table)] == [4, 0]
    assert len(table.folders()) == 3 and even_folder in table.folders()
    assert ids(table.read(table.folders_holding(spark.range(1, 2), parity_spec))) == [
        0,
        1,
        3,
        4,
    ]
    assert table.includes(Batch("feed", 4))


def test_rewrite_fails_on_concurrent_replace(spark, warehouse):
    table = warehouse.table("silver", "numbers", ID_SCHEMA)
    table.replace(spark.range(3))

    def replace_concurrently(df):
        warehouse.table("silver", "numbers").replace(spark.range(1))
        return df

    with pytest.raises(ConcurrentModificationError):
        table.rewrite(replace_concurrently)
    assert ids(table.read()) == [0]


def test_catalog_entry_with_different_owner_is_not_overwritten(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "owned_")
    name = warehouse.sql_name("gold", "numbers")
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT 'theirs' AS note")
    with pytest.raises(ValueError, match="another owner"):
        warehouse.table("gold", "numbers", ID_SCHEMA).replace(spark.range(1))
    assert spark.table(name).columns == ["note"]


def test_all_write_operations_are_visible_to_sql_in_another_session(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "changing_")
    reader_session = spark.newSession()
    table = warehouse.table("gold", "numbers", ID_SCHEMA)
    name = warehouse.sql_name("gold", "numbers")
    parity_spec = PartitionSpec("odd", col("id") % 2)
    for write in (
        lambda: table.replace(spark.range(2)),
        lambda: table.append(spark.range(5, 8), division=parity_spec),
        lambda: table.rewrite(
            lambda df: df.filter("id <> 5"), spark.range(1, 2), parity_spec
        ),
        lambda: table.replace(spark.range(0), parity_spec),
        lambda: table.replace(spark.range(3)),
        lambda: table.replace(spark.range(4)),
    ):
        write()
        assert to_multiset(reader_session.sql(f"SELECT * FROM {name}")) == to_multiset(
            table.read()
        )


def test_another_session_can_attach_warehouse(spark, tmp_path):
    root = str(tmp_path / "it's here")
    Warehouse(spark, root, "writer_").table("bronze", "numbers", ID_SCHEMA).replace(
        spark.range(2)
    )
    Warehouse(spark, root, "reader_").attach()
    assert ids(spark.table("reader_bronze.numbers")) == [0, 1]
    Warehouse(spark, root, "writer_").table("bronze", "numbers").replace(spark.range(3))
    with pytest.raises(Exception, match="has changed since it was entered"):
        spark.table("reader_bronze.numbers").collect()


def test_existing_commit_file_is_not_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_input_path(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    outer_df = materialize(spark.range(1))
    with scratch_scope(spark):
        scoped_df = materialize(spark.range(1))
        assert get_input_path(scoped_df).is_relative_to(
            checkpoint_folder(spark).removeprefix("file:")
        )
    assert get_input_path(outer_df).exists() and not get_input_path(scoped_df).exists()


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
