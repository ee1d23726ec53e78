"""Read CSV files in parallel and number their records in file order.

Spark's built-in reader cannot both split a file and allow line breaks inside quotes, and it does not number
rows. This reader splits every file into blocks. Whether a block starts inside a quoted field depends only on the
parity of the quotes before it, so each task counts its block's records for both cases, and a prefix sum over the
blocks selects the correct count. Only the lines of multiline records are shuffled.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quartier.functions.csv_text import has_odd_quotes, has_valid_line_breaks
from quartier.toolkit import files
from quartier.toolkit.joins import join_lookup
from quartier.toolkit.literal import create_literal_df
from quartier.toolkit.scratch import materialize, make_scratch_folder

# If present, this manifest defines the folder's CSV files, which may be stored under arbitrary names.
MANIFEST_FILE = "_listing.json"

_BLOCK_KEYS = ["file_no", "piece_no", "start"]
_LINE_SCHEMA = """
    start bigint, line_no bigint, odd boolean, filled boolean, line string,
    file_no int, piece_no int, flipped boolean, if_outside bigint, if_inside bigint
"""


class CsvSource(NamedTuple):
    """A logical CSV file: its ID in arrival order, its name, and the ordered paths of its part files.

    The producer may record a known error in ``fault``, and sets ``quotes_checked`` if it validated quotes per record.
    """

    file_id: int
    name: str
    pieces: Sequence[str]
    fault: str | None = None
    quotes_checked: bool = False


def write_manifest(
    spark: SparkSession, folder: str, sources: Sequence[CsvSource]
) -> None:
    """Write the manifest of a folder's CSV files. Paths in ``pieces`` must be relative to ``folder``."""
    files.write_text(spark, f"{folder}/{MANIFEST_FILE}", json.dumps(sources))


def list_csv_files(spark: SparkSession, folder: str) -> list[CsvSource]:
    """List the files in a folder whose names end in '.csv', oldest first. Subfolders are not searched."""
    if files.exists(spark, f"{folder}/{MANIFEST_FILE}"):
        manifest = (
            CsvSource(*entry)
            for entry in json.loads(files.read_text(spark, f"{folder}/{MANIFEST_FILE}"))
        )
        sources = [
            source._replace(pieces=[f"{folder}/{path}" for path in source.pieces])
            for source in manifest
        ]
    else:
        entries = sorted(
            files.list_folder(spark, folder),
            key=lambda entry: (entry.modified_ms, entry.name),
        )
        sources = [
            CsvSource(n, entry.name, [entry.path])
            for n, entry in enumerate(entries, 1)
            if not entry.is_folder
        ]
    return [
        source
        for source in sources
        if source.name.endswith(".csv") and "/" not in source.name
    ]


def _ensure_readable_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or the path of a scratch copy if Spark would skip or fail to open a file with that name."""
    name = path.rsplit("/", 1)[1]
    if not name.startswith(("_", ".")) and ":" not in name:
        return path
    files.copy(
        spark, path, copy_path := f"{make_scratch_folder(spark, 'renamed')}/copy.csv"
    )
    return copy_path


def _make_block_record_counter(
    part_ids_by_path: Mapping[str, tuple[int, int]],
) -> Callable:
    """Build a ``mapInArrow`` function that computes running counts of the records started in each block.

    Counts cover both possible start states: outside and inside quotes. ``part_ids_by_path`` maps each path to its
    ``(file_no, piece_no)``.

    The functions are nested so that they are serialized with the task and executors need not install this package.
    """

    def get_path_suffix(path: str) -> tuple[str, ...]:
        return tuple(path.split("/")[-2:])

    part_ids_by_suffix = {
        get_path_suffix(path): part_id for path, part_id in part_ids_by_path.items()
    }

    def count_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = {}
        for batch in batches:
            path_ids = batch["path"].dictionary_encode().indices.to_numpy()
            offsets = batch["start"].to_numpy()
            block_boundaries = np.flatnonzero(
                np.diff(path_ids, prepend=-1) | np.diff(offsets, prepend=-1)
            )
            for low, high in pairwise([*block_boundaries, batch.num_rows]):
                lines = batch[low:high].drop_columns("path")
                block_key = (
                    *part_ids_by_suffix[
                        get_path_suffix(unquote(batch["path"][low].as_py()))
                    ],
                    offsets[low],
                )
                odd_quotes, non_blank = (
                    lines[name].to_numpy(zero_copy_only=False)
                    for name in ("odd", "filled")
                )
                odd_line_count, count_if_outside, count_if_inside = running_totals.get(
                    block_key, (0, 0, 0)
                )
                odd_line_count += np.cumsum(odd_quotes)
                quote_state_flipped = (odd_line_count - odd_quotes) % 2 == 1
                count_if_outside += np.cumsum(non_blank & ~quote_state_flipped)
                count_if_inside += np.cumsum(non_blank & quote_state_flipped)
                running_totals[block_key] = (
                    odd_line_count[-1],
                    count_if_outside[-1],
                    count_if_inside[-1],
                )
                new_columns = {
                    "file_no": np.full(len(odd_quotes), block_key[0], np.int32),
                    "piece_no": np.full(len(odd_quotes), block_key[1], np.int32),
                    "flipped": quote_state_flipped,
                    "if_outside": count_if_outside,
                    "if_inside": count_if_inside,
                }
                yield pa.record_batch(
                    dict(zip(lines.column_names, lines.columns)) | new_columns
                )

    return count_records


def _read_lines_with_counts(
    spark: SparkSession, sources: Sequence[CsvSource]
) -> DataFrame:
    part_ids_by_path = {
        _ensure_readable_path(spark, path): (file_no, piece_no)
        for file_no, source in enumerate(sources)
        for piece_no, path in enumerate(source.pieces)
    }
    lines_df = spark.read.text(
        list(map(files.literal_path, part_ids_by_path)), lineSep="\n"
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("line_no"),
        has_odd_quotes("value").alias("odd"),
        F.expr(r"btrim(value, ' \r') != '' AS filled"),
        F.col("value").alias("line"),
    )
    return materialize(
        lines_df.mapInArrow(_make_block_record_counter(part_ids_by_path), _LINE_SCHEMA),
        "lines",
    )


def _compute_block_start_states(
    lines_df: DataFrame,
) -> tuple[DataFrame, dict[int, int]]:
    """Compute each block's initial quote state and record offset, collecting one row per block to the driver.

    Also return the last record number of each file that ends inside quotes.
    """
    block_totals_df = lines_df.groupBy(_BLOCK_KEYS).agg(
        F.count_if("odd"), F.max("if_outside"), F.max("if_inside")
    )
    odd_lines_by_file = Counter()
    records_by_file = Counter()
    start_states = []
    for (
        file_no,
        piece_no,
        start,
        odd_line_count,
        count_if_outside,
        count_if_inside,
    ) in sorted(block_totals_df.collect()):
        in_quotes = odd_lines_by_file[file_no] % 2 == 1
        start_states.append(
            (file_no, piece_no, start, in_quotes, records_by_file[file_no])
        )
        odd_lines_by_file[file_no] += odd_line_count
        records_by_file[file_no] += count_if_inside if in_quotes else count_if_outside
    unclosed = {
        file_no: records_by_file[file_no] - 1
        for file_no, count in odd_lines_by_file.items()
        if count % 2
    }
    schema = (
        "file_no int, piece_no int, start bigint, inside boolean, records_before bigint"
    )
    return (
        create_literal_df(
            lines_df.sparkSession,
            [row for row in start_states if row[0] not in unclosed],
            schema,
        ),
        unclosed,
    )


def read_records(
    spark: SparkSession, sources: Sequence[CsvSource]
) -> tuple[DataFrame, dict[int, int]]:
    """Return the non-blank CSV records, and a map from ``file_no`` to the record number of any unclosed quote.

    ``file_no`` is the file's index in ``sources``; a file that ends inside quotes produces no rows. ``record_no``
    is 0 for the header and increases consecutively. ``text`` is null for a record that is not valid UTF-8. Unless
    the file has ``quotes_checked`` set, it is also null when a line break falls outside a properly quoted field,
    which happens when two unclosed quotes pair up.
    """
    lines_df = _read_lines_with_counts(spark, sources)
    start_states_df, unclosed = _compute_block_start_states(lines_df)
    numbered_df = join_lookup(
        lines_df, start_states_df, _BLOCK_KEYS, "inner"
    ).selectExpr(
        "*",
        "records_before + if(inside, if_inside, if_outside) - 1 AS record_no",
        "odd OR inside != flipped AS spans",
    )
    single_line_df = numbered_df.where("filled AND NOT spans").select(
        "file_no", "record_no", "line"
    )

    sorted_lines = F.array_sort(
        F.collect_list(F.struct("piece_no", "start", "line_no", "line"))
    )["line"]
    multiline_df = (
        numbered_df.where("spans")
        .groupBy("file_no", "record_no")
        .agg(F.array_join(sorted_lines, "\n").alias("line"))
    )
    quotes_checked = F.col("file_no").isin(
        [file_no for file_no, source in enumerate(sources) if source.quotes_checked]
    )
    multiline_df = multiline_df.withColumn(
        "line", F.when(quotes_checked | has_valid_line_breaks("line"), F.col("line"))
    )

    text = F.when(F.is_valid_utf8("line"), F.rtrim("line", F.lit("\r")))
    return (
        single_line_df.union(multiline_df).select(
            "file_no", "record_no", text.alias("text")
        ),
        unclosed,
    )
