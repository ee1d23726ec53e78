"""The documents here are made up for the tests, and some are spoilt on purpose."""

from collections import Counter
from random import Random

import corpus_pipeline
from quartier.toolkit.scratch import materialize
from tests.llm.corpus import DOCUMENT_SCHEMA, words

SCHEMA = f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars bigint, epoch string, row string, slot string"


def write_data_folder(table, folder, documents, labels, benchmark_items):
    rows = [
        (doc_id, text, None, source, None, "own", None, "old")
        for doc_id, text, source in documents
    ]
    table(SCHEMA, *rows).write.parquet(f"{folder}/documents.parquet")
    table("doc_id bigint, quality int, toxic int", *labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    table("item_id bigint, text string", *benchmark_items).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, table, tmp_path):
    rng = Random(1)
    clean = {doc_id: " ".join(words(rng, 80, 10**6)) for doc_id in range(160)}
    junk = {doc_id: "### ".join(words(rng, 80, 10**6)) for doc_id in range(200, 260)}
    toxic = {
        doc_id: " ".join(words(rng, 80, 10**6)) + " you nitwit"
        for doc_id in range(300, 360)
    }
    duplicates = {400: clean[1], 401: clean[2] + " w1"}
    texts = [
        *(clean | junk | toxic | duplicates).items(),
        (3, clean[3]),
        (None, clean[4]),
        (500, None),
        (501, ""),
    ]
    documents = [
        (doc_id, text, None if doc_id in range(140, 160) else "large")
        for doc_id, text in texts
    ]
    labels = [
        (doc_id, int(doc_id not in junk), int(doc_id in toxic))
        for doc_id in clean | junk | toxic
        if doc_id % 4
    ]
    folder = write_data_folder(
        table, tmp_path, documents, labels, [(1, " ".join(clean[5].split()[20:35]))]
    )

    docs, id_counts_by_stage = spark.read.parquet(f"{folder}/documents.parquet"), []
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, folder), "stage")
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))
    filtered, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert filtered == Counter(list(clean | duplicates))
    assert deduplicated == Counter(list(clean))
    assert decontaminated == deduplicated - Counter([5])
    assert mixed.keys() < decontaminated.keys() and all(
        mixed[doc_id] >= 2 for doc_id in range(140, 160)
    )
    assert sharded == mixed and docs.select("epoch").distinct().collect() == [("own",)]
    assert docs.select("shard", "slot").distinct().count() == sharded.total()
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        docs.collect()
    )


def test_handles_empty_tables(spark, table, tmp_path):
    result = corpus_pipeline.run(spark, write_data_folder(table, tmp_path, [], [], []))
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]
