"""Reading, loading and exporting CSV files. The damaged files here are made up for the tests."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from quartier.plans.steps import loading
from quartier.sources import csv_reader, drop_folder
from quartier.sources.archive import restore_csv_folder
from quartier.sources.csv_export import read_csv, write_csv
from quartier.sources.drop_folder import inspect_folder
from quartier.toolkit import files

LISTING_SCHEMA = "file_id bigint, file_name string, header_line string"


@pytest.fixture
def in_blocks(configure):
    """Split input files into partitions of at most 257 bytes and Arrow batches of five lines."""
    configure(
        {"spark.sql.files.maxPartitionBytes": 257, "spark.sql.files.openCostInBytes": 1}
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 5})


@pytest.fixture(params=["whole", "in_blocks"])
def either_way(request):
    if request.param == "in_blocks":
        request.getfixturevalue("in_blocks")


@pytest.fixture
def drop(tmp_path):
    """Return a factory that creates a drop folder from a mapping of file names to contents."""

    def create_drop_folder(contents: dict[str, str | bytes]) -> str:
        for name, content in contents.items():
            path = tmp_path / "drop" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content.encode() if isinstance(content, str) else content)
        return str(tmp_path / "drop")

    return create_drop_folder


def make_edge_case_texts(rng: random.Random, count: int) -> list[str]:
    tokens = [
        "a",
        "é",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\n\n",
        "\r\n",
        "\r",
        "#",
        "NA",
        "\t",
        "'",
    ]
    return ["".join(rng.choices(tokens, k=rng.randrange(7))) for _ in range(count)]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_reads_all_rows_in_order(spark, either_way, drop, line_end):
    rng = random.Random(line_end)
    rows = [make_edge_case_texts(rng, 3) for _ in range(300)]
    rows[100][1] = "a field that spans many blocks\n" * 60
    lines = ["\N{BYTE ORDER MARK}A,B,C"]
    for row in rows:
        csv.writer(buffer := io.StringIO()).writerow(row)
        lines += [buffer.getvalue().removesuffix("\r\n"), *[""] * (rng.random() < 0.1)]
    (file,) = inspect_folder(spark, drop({"t.csv": line_end.join(lines)}))
    assert (file.error, file.stored_names) == (None, ["a", "b", "c"])
    assert sorted(file.text_rows().collect()) == [
        (row_num, *row) for row_num, row in enumerate(rows, start=1)
    ]


def test_type_inference_detects_string_in_last_row_of_large_file(spark, drop):
    (file,) = inspect_folder(
        spark, drop({"t.csv": "floor\n" + "1234567\n" * 400_000 + "5F\n"})
    )
    assert (file.n_rows, file.columns[0].sql_type) == (400_001, "VARCHAR(255)")


def test_detects_unclosed_quote_without_assembling_records(spark, in_blocks, drop):
    folder = drop({"t.csv": 'a\n"short\none"\n"' + "line\n" * 100})
    records, unclosed_quotes = csv_reader.read_records(
        spark, csv_reader.list_csv_files(spark, folder)
    )
    assert unclosed_quotes == {0: 2} and records.isEmpty()


def test_supports_very_wide_header(spark, drop):
    header = ",".join(f"c{i}" for i in range(21_000))
    (file,) = inspect_folder(spark, drop({"t.csv": f"{header}\n{',' * 20_999}7\n"}))
    assert (file.error, len(file.columns), file.columns[-1].sql_type) == (
        None,
        21_000,
        "INT",
    )


def test_missing_file_does_not_block_other_files(spark, drop, monkeypatch):
    folder = drop({"kept.csv": "a\n1\n"})
    listing = [
        csv_reader.CsvSource(1, name, [f"{folder}/{name}"])
        for name in ("gone.csv", "kept.csv")
    ]
    monkeypatch.setattr(drop_folder, "list_csv_files", lambda *_: listing)
    missing_file, valid_file = inspect_folder(spark, folder)
    assert missing_file.error and (valid_file.error, valid_file.n_rows) == (None, 1)


def test_cluster_failure_is_raised_instead_of_recorded_as_file_error(
    spark, drop, monkeypatch
):
    monkeypatch.setattr(
        drop_folder,
        "_field_statistics",
        lambda *_: spark.sql("SELECT raise_error('lost')").collect(),
    )
    with pytest.raises(PySparkException, match="lost"):
        inspect_folder(spark, drop({"sound.csv": "a\n1\n"}))


def test_restores_large_archived_file_as_multiple_part_files(spark, table, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    listing = table(LISTING_SCHEMA, (1, "t.csv", "n,text"), (2, "../out.csv", "a"))
    records = spark.range(2000).selectExpr(
        "-id AS record_id", "1L AS file_id", """id || ',"a\nb"' AS record_text"""
    )
    folder = restore_csv_folder(listing, records)
    assert len(csv_reader.list_csv_files(spark, folder)[0].pieces) > 1
    assert not files.exists(spark, f"{folder}/../out.csv")
    (file,) = inspect_folder(spark, folder)
    assert sorted(file.typed_rows().collect()) == [
        (row_num, 2000 - row_num, "a\nb") for row_num in range(1, 2001)
    ]


def test_export_overwrites_previous_export_and_round_trips_in_spark_and_python(
    spark, table, tmp_path
):
    texts = make_edge_case_texts(random.Random(0), 600) + [None, "007", "x" * 100_000]
    rows = [
        (first, number, last)
        for number, (first, last) in enumerate(zip(texts, reversed(texts)))
    ]
    schema = "first string, number int, last string"
    folder = str(tmp_path / "export")
    write_csv(table("old int", (1,)), folder)
    write_csv(table(schema, *rows), folder)
    assert read_csv(spark, folder, schema).orderBy("number").collect() == [
        (a or None, n, b or None) for a, n, b in rows
    ]

    python_rows = []
    for path in Path(folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as handle:
            python_rows += [
                (row["first"], int(row["number"]), row["last"])
                for row in csv.DictReader(handle)
            ]
    assert sorted(python_rows, key=lambda row: row[1]) == [
        (a or "", n, b or "") for a, n, b in rows
    ]


def test_export_refuses_to_overwrite_unrelated_files(spark, drop):
    folder = drop({"notes.txt": "keep me"})
    with pytest.raises(FileExistsError):
        write_csv(spark.range(1), folder)
    assert Path(folder, "notes.txt").exists()
