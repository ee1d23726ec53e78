"""Tests for the store, keyed tables, scratch storage and table name overrides."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quartier import Store, Tables
from quartier.sources.keyed_table import KeyedTable
from quartier.toolkit import files
from quartier.toolkit.concurrency import run_concurrently
from quartier.toolkit.scratch import frees_scratch, materialize, make_scratch_folder

TOTALS_SCHEMA = "key int, total bigint"


def test_create_if_absent_preserves_existing_table_and_replace_overwrites(spark, table):
    store = Store(spark)
    with pytest.raises(LookupError, match="'t'"):
        store.read("t")
    store.create_if_absent("t", StructType.fromDDL("id bigint, a string"))
    assert store.read("t").collect() == []
    store.append("t", table("a string, id bigint", ("x", 1)))
    store.create_if_absent("t", StructType.fromDDL("other int"))
    assert store.read("t").collect() == [(1, "x")]
    assert store.replace("t", table("other int", (5,))).collect() == [(5,)]
    assert spark.sql(f"SELECT other FROM {store.database}.t").collect() == [(5,)]


def test_existing_tables_are_discovered_with_empty_catalog(spark, table, tmp_path):
    location = str(tmp_path / "a store")
    Store(spark, location).replace("t", table("id bigint", (7,)))
    reopened_store = Store(spark, location, database="a_later_session")
    reopened_store.append_numbered("t", table("id bigint", (1,), (2,)))
    assert sorted(reopened_store.read("t").collect()) == [(7,), (8,), (9,)]


def test_failed_append_writes_no_rows(spark):
    store = Store(spark)
    store.replace("t", spark.range(1))
    with pytest.raises(PySparkException):
        store.append(
            "t",
            spark.range(100, numPartitions=20).selectExpr(
                "if(id = 99, raise_error('stop'), id) AS id"
            ),
        )
    assert store.read("t").count() == 1


def test_replace_supports_self_overwrite_and_preserves_data_on_failure(spark):
    store = Store(spark)
    doubled_df = store.replace(
        "t", store.replace("t", spark.range(3)).selectExpr("2 * id AS twice")
    )
    with pytest.raises(PySparkException):
        store.replace(
            "t",
            doubled_df.selectExpr("if(twice = 4, raise_error('stop'), twice) AS id"),
        )
    assert sorted(store.read("t").collect()) == [(0,), (2,), (4,)]


def test_replace_interrupted_during_swap_completes_on_next_read(
    spark, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    store.replace("t", spark.range(1))
    original_write = store._write
    failing_expr = "if(id = 1, raise_error('stop'), id) AS id"
    monkeypatch.setattr(
        store,
        "_write",
        lambda name, df: original_write(name, df.selectExpr(failing_expr)),
    )
    with pytest.raises(PySparkException):
        store.replace("t", spark.range(2))
    assert sorted(Store(spark, str(tmp_path)).read("t").collect()) == [(0,), (1,)]


def upsert_totals(keyed_table: KeyedTable, batch_id: int, batch_df) -> None:
    """Merge a batch into the per-key totals, deleting keys whose total becomes 0."""
    total = F.sum("total").alias("total")
    keyed_table.update(
        batch_id,
        batch_df,
        lambda existing_df: existing_df.union(batch_df)
        .groupBy("key")
        .agg(total)
        .where("total != 0"),
    )


def test_keyed_table_rewrites_only_affected_buckets_and_ignores_replays(spark, table):
    store = Store(spark)
    keyed_table = KeyedTable(store, "t", TOTALS_SCHEMA, "key")
    assert keyed_table.read().collect() == []
    upsert_totals(
        keyed_table, 0, table(TOTALS_SCHEMA, *[(key, 1) for key in range(50)])
    )
    files_before = set(keyed_table.read().inputFiles())
    for _ in range(2):
        upsert_totals(keyed_table, 1, table(TOTALS_SCHEMA, (7, 5)))
    assert len(files_before - set(keyed_table.read().inputFiles())) == 1
    upsert_totals(
        keyed_table, 2, table(TOTALS_SCHEMA, *[(key, -1) for key in range(50)])
    )
    upsert_totals(keyed_table, 3, table(TOTALS_SCHEMA))
    assert Store(spark, store.location, database="later_with_buckets").read(
        "t"
    ).collect() == [(7, 5)]
    with pytest.raises(ValueError, match="lost its progress"):
        upsert_totals(keyed_table, 0, table(TOTALS_SCHEMA))


@pytest.mark.parametrize("unwritten", ["_draft", "applied-1"])
def test_keyed_table_applies_interrupted_batch_exactly_once(
    spark, table, monkeypatch, unwritten
):
    def failing_write_text(session, path, text):
        if path.endswith(unwritten):
            raise InterruptedError
        original_write_text(session, path, text)

    store = Store(spark)
    original_write_text = files.write_text
    upsert_totals(
        KeyedTable(store, "t", TOTALS_SCHEMA, "key"), 0, table(TOTALS_SCHEMA, (1, 1))
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_text", failing_write_text)
        upsert_totals(
            KeyedTable(store, "t", TOTALS_SCHEMA, "key"),
            1,
            table(TOTALS_SCHEMA, (1, 10)),
        )
    upsert_totals(
        KeyedTable(store, "t", TOTALS_SCHEMA, "key"), 1, table(TOTALS_SCHEMA, (1, 10))
    )
    assert store.read("t").collect() == [(1, 11)]


def test_frees_scratch_deletes_intermediate_tables_but_keeps_result(spark):
    scratch_files = []

    @frees_scratch
    def double_ids(df):
        (intermediate_df,) = run_concurrently(spark, [lambda: materialize(df, "step")])
        scratch_files.extend(intermediate_df.inputFiles())
        return intermediate_df.selectExpr("2 * id")

    assert double_ids(spark.range(1, 2)).collect() == [(2,)]
    assert scratch_files and not any(
        files.exists(spark, path) for path in scratch_files
    )


def test_scratch_tables_are_written_to_shared_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1), "probe").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files.qualify_path(spark, path).startswith(
        files.qualify_path(spark, checkpoint_dir)
    )


def test_make_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        make_scratch_folder(SimpleNamespace(sparkContext=sc, conf={}), "probe")


def test_table_names_can_be_overridden(spark, small_dir):
    assert (
        "top_tnp"
        in Tables.in_folder(spark, small_dir, customers="fichier_tnp").customers.columns
    )
    with pytest.raises(ValueError, match="custmers"):
        Tables.in_folder(spark, small_dir, custmers="x")


def test_keyed_table_merges_only_rows_matching_batch_keys(spark, table):
    keyed_table = KeyedTable(Store(spark), "t", TOTALS_SCHEMA, "key")
    merged_keys = []
    keys = [None, *range(400)]
    upsert_totals(keyed_table, 0, table(TOTALS_SCHEMA, *[(key, 1) for key in keys]))

    def double_totals(existing_df):
        merged_keys.extend(row.key for row in existing_df.collect())
        return existing_df.selectExpr("key", "2 * total AS total")

    keyed_table.update(
        1, table(TOTALS_SCHEMA, *[(key, 0) for key in keys[:40]]), double_totals
    )
    assert len(merged_keys) == 40 and set(merged_keys) == set(keys[:40])
    rows = keyed_table.read().collect()
    assert len(rows) == len(keys) and dict(rows) == dict.fromkeys(
        keys, 1
    ) | dict.fromkeys(keys[:40], 2)


def test_keyed_table_recovers_batch_interrupted_between_file_renames(
    spark, table, monkeypatch
):
    def failing_rename(session, source, target):
        renamed_files.extend([target] * target.endswith(".parquet"))
        if len(renamed_files) == 3:
            raise InterruptedError
        original_rename(session, source, target)

    store = Store(spark)
    original_rename = files.rename
    renamed_files = []
    batch_df = table(TOTALS_SCHEMA, *[(key, 1) for key in range(50)])
    upsert_totals(KeyedTable(store, "t", TOTALS_SCHEMA, "key"), 0, batch_df)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", failing_rename)
        upsert_totals(KeyedTable(store, "t", TOTALS_SCHEMA, "key"), 1, batch_df)
    assert sorted(KeyedTable(store, "t", TOTALS_SCHEMA, "key").read().collect()) == [
        (key, 2) for key in range(50)
    ]
