"""Tests for table writes and staging cleanup during customer data erasure."""

import pytest
from pyspark.errors import PySparkException

from quartier import Store
from quartier.plans import erasure
from quartier.toolkit import files


def test_erasure_stages_only_customer_table(spark, odd_dir, monkeypatch):
    def spy_staged(store, name, *args):
        staged_tables.append(name)
        return original_staged(store, name, *args)

    original_staged, staged_tables = Store.staged, []
    monkeypatch.setattr(Store, "staged", spy_staged)
    erasure.client_erasure(spark, odd_dir)
    assert staged_tables == [erasure.CUSTOMER_TABLE]


def test_rebuild_removes_staging_data_and_can_be_retried_after_failure(spark):
    store = Store(spark)
    store.replace("t", spark.range(3)).write.parquet(store.staging_path("t"))
    with store.rebuilding():
        store.replace("t", spark.range(2))
        assert not files.exists(spark, store.staging_path("t"))
        with pytest.raises(PySparkException):
            store.replace(
                "t",
                spark.range(2).selectExpr("if(id = 1, raise_error('stop'), id) AS id"),
            )
        assert not store.exists("t")
        assert store.replace("t", spark.range(1)).collect() == [(0,)]
    assert store.replace("t", store.read("t").selectExpr("id + 1 AS id")).collect() == [
        (1,)
    ]
