"""Substring deduplication: remove passages that already occur in an earlier document.

``suffix_trees`` finds candidate maximal repeats in a lossy encoding of the corpus. Each candidate is then
verified against its source word by word, so the result is exact.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quartier.llm.arrays import (
    Batches,
    TokenizedTexts,
    binary_array,
    list_sums,
    counts_to_offsets,
    chunk_by_size,
    concat_ranges,
    mark_run_starts,
    split_batches,
)
from quartier.llm.frames import select_unique_docs, in_steps
from quartier.llm.suffix_trees import GROUP_SUFFIXES, find_maximal_repeats
from quartier.toolkit.scratch import materialize

# Source documents are fetched in pages of this many windows, so a heavily duplicated document is extracted
# only once, even if many different spans of it are copied.
_PAGE_WINDOWS = 64
_EXCERPT_WORDS_PER_BATCH = 1_000_000

_EXCERPT_SCHEMA = "doc_id bigint, source_id bigint, source_start int, excerpt string, starts array<int>"
_COMPARED_SCHEMA = "doc_id bigint, starts array<int>, length int, window string"
_RESULT_SCHEMA = """
    doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>
"""


def _plan_excerpts(repeats: DataFrame, min_words: int) -> DataFrame:
    """List each document's excerpts: its repeats, split at source page boundaries, and its pages used as sources."""
    segments = repeats.selectExpr(
        "*",
        f"""explode(sequence(source_start - source_start % {_PAGE_WINDOWS}, source_start + windows - 1,
                             {_PAGE_WINDOWS})) AS page""",
    ).selectExpr(
        "*",
        "greatest(page, source_start) AS low",
        f"least(page + {_PAGE_WINDOWS}, source_start + windows) AS high",
    )
    requests = segments.selectExpr(f"""stack(2,
            doc_id, start + low - source_start, high - low + {min_words - 1}, source_id, low,
            source_id, page, {_PAGE_WINDOWS + min_words - 1}, NULL, NULL
        ) AS (doc_id, start, length, source_id, source_start)""")
    excerpt = F.struct("start", "length", "source_id", "source_start")
    return requests.groupBy("doc_id").agg(F.collect_set(excerpt).alias("wanted"))


def _extract_excerpts(batches: Batches) -> Batches:
    """Extract the requested excerpts, merging duplicates (common in periodic text) per document and source."""
    for batch in split_batches(batches):
        words = TokenizedTexts.of(batch["text"])
        requests = batch["wanted"].flatten()
        rows = pc.list_parent_indices(batch["wanted"]).to_numpy()
        starts = words.offsets[rows] + requests.field("start").to_numpy()
        lengths = np.minimum(
            requests.field("length").to_numpy(), words.offsets[rows + 1] - starts
        )
        for chunk in chunk_by_size(lengths, _EXCERPT_WORDS_PER_BATCH):
            key = {
                "doc_id": batch["doc_id"].take(rows[chunk]),
                "source_id": requests.field("source_id")[chunk],
                "source_start": requests.field("source_start")[chunk],
                "excerpt": words.joined(
                    concat_ranges(starts[chunk], lengths[chunk]), lengths[chunk]
                ),
            }
            grouped = pa.table(
                key | {"start": requests.field("start")[chunk]}
            ).group_by(list(key), use_threads=False)
            yield from grouped.aggregate([("start", "list")]).rename_columns(
                {"start_list": "starts"}
            ).to_batches()


def _compare_excerpts(min_words: int, batches: Batches) -> Batches:
    """Compare excerpts with their source pages word by word, yielding rows of ``_COMPARED_SCHEMA``.

    A null ``window`` marks a confirmed repeat of an earlier document. A non-null one marks a hash collision: a
    window with the same encoding as its source but different words.
    """
    for batch in split_batches(batches, "page_text"):
        excerpts = TokenizedTexts.of(batch["excerpt"])
        pages = TokenizedTexts.of(batch["page_text"])
        source_indices = concat_ranges(
            pages.offsets[:-1] + batch["source_start"].to_numpy() % _PAGE_WINDOWS,
            excerpts.counts,
        )
        is_mismatch = pc.not_equal(
            excerpts.take(np.arange(excerpts.offsets[-1])), pages.take(source_indices)
        )
        mismatches_before = counts_to_offsets(
            is_mismatch.to_numpy(zero_copy_only=False)
        )
        windows = concat_ranges(excerpts.offsets[:-1], excerpts.counts - min_words + 1)
        rows = np.repeat(np.arange(batch.num_rows), excerpts.counts - min_words + 1)
        is_collision = (
            mismatches_before[windows + min_words] > mismatches_before[windows]
        )

        run_starts = np.flatnonzero(
            is_collision | mark_run_starts(is_collision) | mark_run_starts(rows)
        )
        lengths = np.diff(run_starts, append=len(windows)) + min_words - 1
        should_emit = (
            is_collision[run_starts]
            | (batch["source_id"].to_numpy() < batch["doc_id"].to_numpy())[
                rows[run_starts]
            ]
        )
        run_starts = run_starts[should_emit]
        lengths = lengths[should_emit]
        span_starts = windows[run_starts]
        rows = rows[run_starts]
        is_collision = is_collision[run_starts]
        collision_lengths = lengths * is_collision

        starts = batch["starts"].take(rows)
        shifted_starts = starts.flatten().to_numpy() + np.repeat(
            span_starts - excerpts.offsets[rows], starts.value_lengths()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "starts": pa.ListArray.from_arrays(
                    starts.offsets, shifted_starts.astype(np.int32)
                ),
                "length": lengths.astype(np.int32),
                "window": pc.if_else(
                    is_collision,
                    excerpts.joined(
                        concat_ranges(span_starts, collision_lengths), collision_lengths
                    ),
                    None,
                ),
            }
        )


def _compare_with_sources(
    texts: DataFrame, repeats: DataFrame, min_words: int
) -> DataFrame:
    with_requests = texts.join(
        materialize(_plan_excerpts(repeats, min_words), "wanted"), "doc_id"
    )
    excerpts = materialize(
        with_requests.mapInArrow(_extract_excerpts, _EXCERPT_SCHEMA), "excerpts"
    )
    pages = excerpts.where("source_id IS NULL").selectExpr(
        "doc_id", "starts[0]", "excerpt"
    )
    segments = excerpts.withColumn(
        "page", F.expr(f"source_start - source_start % {_PAGE_WINDOWS}")
    )
    paired = segments.join(
        pages.toDF("source_id", "page", "page_text"), ["source_id", "page"]
    )
    return paired.mapInArrow(partial(_compare_excerpts, min_words), _COMPARED_SCHEMA)


def _find_repeated_spans(compared: DataFrame) -> DataFrame:
    """Return the confirmed repeats, plus the colliding windows that also occur in an earlier document.

    Windows with identical words share an encoding and a source, so every duplicate of a collision is also one.
    """
    collisions = compared.where("window IS NOT NULL")
    id_ranges = collisions.groupBy("window").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    duplicates = collisions.join(
        materialize(id_ranges.where("first_id < last_id"), "strays"), "window"
    ).where("first_id < doc_id")
    return compared.where("window IS NULL").unionByName(
        duplicates.drop("first_id", "last_id")
    )


def _remove_spans(
    words: TokenizedTexts,
    starts: np.ndarray,
    ends: np.ndarray,
    span_offsets: np.ndarray,
) -> pa.Array:
    """Remove the words in each ``[start, end)`` span from the texts, along with their trailing whitespace."""
    spans_per_text = np.diff(span_offsets)
    text_starts = words.text_offsets[:-1]
    text_ends = words.text_offsets[1:] - 1
    word_starts = np.append(words.edges[0::2], len(words.data))
    cut_ends = np.minimum(word_starts[ends], np.repeat(text_ends, spans_per_text))
    boundaries = np.sort(
        np.concatenate([text_starts, word_starts[starts], cut_ends, text_ends])
    )
    retained_segments = binary_array(words.data, boundaries).take(
        np.arange(0, len(boundaries), 2)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            counts_to_offsets(spans_per_text + 1), retained_segments
        ),
        b"",
    ).view(pa.string())


def _remove_spans_from_batches(keep_layout: bool, batches: Batches) -> Batches:
    for batch in split_batches(batches):
        words, spans = TokenizedTexts.of(batch["text"]), batch["spans"].flatten()
        doc_offsets = np.repeat(
            words.offsets[:-1], batch["spans"].value_lengths().fill_null(0)
        )
        relative_starts = spans.field("starts")
        span_starts = relative_starts.flatten().to_numpy() + np.repeat(
            doc_offsets, relative_starts.value_lengths()
        )
        span_ends = span_starts + np.repeat(
            spans.field("length").to_numpy(), relative_starts.value_lengths()
        )
        start_counts, end_counts = (
            np.bincount(boundaries, minlength=words.offsets[-1] + 1)
            for boundaries in (span_starts, span_ends)
        )
        in_span = np.cumsum(start_counts - end_counts) > 0
        continues_span = in_span & np.roll(in_span, 1)
        continues_span[words.offsets] = False
        starts = np.flatnonzero(in_span & ~continues_span)
        ends = np.flatnonzero(in_span[:-1] & ~continues_span[1:]) + 1
        span_offsets = np.searchsorted(starts, words.offsets)
        n_removed = list_sums(ends - starts, span_offsets)
        if keep_layout:
            text = _remove_spans(words, starts, ends, span_offsets)
        else:
            text = words.joined(np.flatnonzero(~in_span[:-1]), words.counts - n_removed)
        shift = np.repeat(words.offsets[:-1], np.diff(span_offsets))
        merged_spans = pa.StructArray.from_arrays(
            [np.int32(starts - shift), np.int32(ends - shift)], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": text,
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": pa.ListArray.from_arrays(span_offsets, merged_spans),
            }
        )


@in_steps
def _spans_per_document(
    texts: DataFrame, min_words: int, group_suffixes: int
) -> DataFrame:
    repeats = find_maximal_repeats(texts, min_words, group_suffixes)
    compared = materialize(_compare_with_sources(texts, repeats, min_words), "compared")
    return (
        _find_repeated_spans(compared)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("starts", "length")).alias("spans"))
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    keep_layout: bool = True,
    group_suffixes: int = GROUP_SUFFIXES,
) -> DataFrame:
    """Remove every run of ``min_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and not normalised. Repeats are detected on the original input, and repeats
    within a single document are kept. Returns one row per document: ``doc_id``, the remaining ``text``, ``n_words``
    (before removal), ``n_removed``, and the ``removed`` word spans (zero-based, ``end`` exclusive). With
    ``keep_layout``, only the removed words and their trailing whitespace are dropped; otherwise the remaining words
    are joined by single spaces. ``group_suffixes`` bounds memory per task and does not affect the result.

    Null texts are treated as empty, and texts shorter than ``min_words`` words have no words removed. Long texts
    are never truncated. Rows with a null ``doc_id`` are dropped, and duplicate ids keep the lexicographically
    greatest text. Other columns are ignored, and empty input returns an empty result.
    """
    texts = select_unique_docs(docs)
    spans = _spans_per_document(texts, min_words, group_suffixes)
    return texts.join(spans, "doc_id", "left").mapInArrow(
        partial(_remove_spans_from_batches, keep_layout), _RESULT_SCHEMA
    )
