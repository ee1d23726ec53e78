"""Restore a drop folder from its two archive tables: the file listing and the records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.functions.csv_text import has_odd_quotes
from quartier.functions.text import is_blank
from quartier.sources.csv_reader import CsvSource, write_manifest
from quartier.toolkit import files
from quartier.toolkit.concurrency import run_concurrently
from quartier.toolkit.scratch import make_scratch_folder


def restore_csv_folder(listing_df: DataFrame, records_df: DataFrame) -> str:
    """Write the archived files to a new scratch folder that ``list_csv_files`` can read, and return its path.

    Each file consists of its ``header_line`` followed by its records in ``record_id`` order; a file with no header
    is restored as empty. The write is distributed, so a file may span several part files. Output is partitioned by
    ``file_id``, so original file names can be arbitrary and need not be unique. Unbalanced quotes are detected here
    because only the archive preserves record boundaries: in the restored file, two unclosed quotes would pair up.
    """
    spark = listing_df.sparkSession
    folder = f"{make_scratch_folder(spark, 'drop')}/files"

    headers_df = listing_df.selectExpr("file_id", "header_line AS record_text")
    lines_df = records_df.unionByName(headers_df, allowMissingColumns=True).where(
        ~is_blank("record_text")
    )
    sort_keys = ["file_id", F.asc_nulls_first("record_id")]
    sorted_df = (
        lines_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("file_id", "record_text")
    )
    unclosed_counts_df = (
        lines_df.where(has_odd_quotes("record_text")).groupBy("file_id").count()
    )
    _, unclosed_counts, listing_rows = run_concurrently(
        spark,
        [
            lambda: sorted_df.write.partitionBy("file_id").text(folder),
            lambda: dict(unclosed_counts_df.collect()),
            listing_df.select("file_id", "file_name", ~is_blank("header_line")).collect,
        ],
    )

    sources = []
    for file_id, name, has_header in sorted(listing_rows):
        part_files = (
            files.list_folder(spark, f"{folder}/file_id={file_id}")
            if has_header
            else []
        )
        part_paths = sorted(
            (f"file_id={file_id}/{entry.name}" for entry in part_files),
            key=lambda path: (len(path), path),
        )
        error = (
            f"{unclosed_counts[file_id]} record(s) with an unclosed quote"
            if file_id in unclosed_counts
            else None
        )
        sources.append(CsvSource(file_id, name, part_paths, error, quotes_checked=True))
    write_manifest(spark, folder, sources)
    return folder
