"""Detect and remove benchmark contamination in training documents using only DataFrame functions.

Documents and benchmark items are normalised the same way: A-Z are lower-cased, and a word is a run of ASCII letters,
digits and non-ASCII characters. The benchmark's word n-gram hashes are broadcast and probed with every document n-gram
during the scan, and each hash match is verified against the actual words. Only the matches are shuffled. A benchmark
over the broadcast limit (``spark.quartier.broadcastBytes``) falls back to a shuffle join with the same result.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quartier.llm.frames import (
    select_unique_docs,
    deduplicate_by_id,
    unpack_row,
    text_or_empty,
    pack_row,
)
from quartier.toolkit.joins import broadcast_if_small, join_aggregate
from quartier.toolkit.scratch import materialize

WINDOW_WORDS = 10

_SEPARATORS = "".join(chr(code) for code in range(128) if not chr(code).isalnum())
_WORD_CHARACTERS = r"0-9A-Za-z\x{80}-\x{10FFFF}"


def _tokenize(text: Column) -> Column:
    normalized = F.translate(
        text, ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(_SEPARATORS)
    )
    return F.array_remove(F.split(normalized, " "), "")


def _window_starts(width: Column) -> Column:
    """Explode to the start offset of each ``width``-word window in ``words``. Offset 0 is always included."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("words") - width, F.lit(0)))
    )


def benchmark_windows(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each item's distinct n-grams as ``item_id``, ``item_words`` and ``item_hash``.

    An item shorter than ``window_words`` yields a single n-gram.
    """
    items = benchmark.select(
        "item_id", _tokenize(text_or_empty()).alias("words")
    ).where(F.size("words") > 0)
    ngrams = items.withColumn("start", _window_starts(F.lit(window_words))).select(
        "item_id",
        F.slice("words", F.col("start") + 1, window_words).alias("item_words"),
    )
    return ngrams.distinct().withColumn("item_hash", F.xxhash64("item_words"))


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans into a sorted array of disjoint spans."""
    starts = F.sort_array(spans["start"])
    ends = F.sort_array(spans["end"])
    max_int = F.lit(2**31 - 1)
    bounds = F.zip_with(
        F.array_prepend(ends, -1),
        F.array_append(starts, max_int),
        lambda end, start: F.array(end, start),
    )

    def gaps_to_spans(gaps: Column) -> Column:
        next_gaps = F.slice(gaps, 2, F.size(gaps))
        return F.transform(
            next_gaps,
            lambda gap, i: F.struct(gaps[i][1].alias("start"), gap[0].alias("end")),
        )

    # Wrap the gaps in a single-element array so they are evaluated once rather than once per span.
    return F.transform(
        F.array(F.filter(bounds, lambda gap: gap[0] < gap[1])), gaps_to_spans
    )[0]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Find where documents match ``window_words`` consecutive words of a benchmark item, or an entire shorter item.

    ``benchmark`` must have ``item_id`` and ``text``. Returns one row per document with ``doc_id``, ``n_words``,
    ``n_hit`` (the number of words covered by a match), the sorted matching ``item_ids``, and the matched ``spans``
    as zero-based word offsets with an exclusive ``end``.

    Null text has no words, and an item with no words matches nothing. An item with a null id still matches but is
    not listed; duplicate items count once. Texts are never truncated. Rows with a null ``doc_id`` are dropped, and
    duplicate ids resolve to the text that sorts last. Other columns are ignored. An empty benchmark produces no
    matches, and empty ``docs`` produce an empty result.
    """
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    item_ngrams = materialize(benchmark_windows(benchmark, window_words), "benchmark")
    widths = sorted(
        {
            window_words,
            *(
                row[0]
                for row in item_ngrams.select(F.size("item_words")).distinct().collect()
            ),
        }
    )

    tokenized = select_unique_docs(docs).select(
        "doc_id", _tokenize(F.col("text")).alias("words")
    )
    with_widths = tokenized.withColumn("width", F.explode(F.lit(widths)))
    with_starts = with_widths.withColumn("start", _window_starts(F.col("width")))
    ngram = F.slice("words", F.col("start") + 1, "width").alias("window")
    doc_ngrams = with_starts.select(
        "doc_id", F.size("words").alias("n_words"), "start", ngram
    )
    # Compare the words with array_contains, because an equality predicate would become part of the join key.
    condition = (F.xxhash64("window") == F.col("item_hash")) & F.array_contains(
        F.array("item_words"), F.col("window")
    )
    is_match = F.isnotnull("item_hash")
    joined = doc_ngrams.join(broadcast_if_small(item_ngrams), condition, "left").where(
        is_match | (F.col("start") == 0)
    )

    span = F.struct("start", (F.col("start") + F.size("item_words")).alias("end"))
    doc_matches = joined.groupBy("doc_id").agg(
        F.max("n_words").cast("bigint").alias("n_words"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        _merge_spans(F.collect_set(F.when(is_match, span))).alias("spans"),
    )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return doc_matches.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), "item_ids", "spans"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the documents with no ``find_contamination`` match, deduplicated by id and with all columns preserved."""
    contaminated_ids = (
        find_contamination(docs, benchmark, window_words)
        .where("n_hit > 0")
        .select("doc_id")
    )
    return join_aggregate(deduplicate_by_id(docs), contaminated_ids, "doc_id", "anti")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words matched by ``find_contamination``, along with their trailing separators.

    Returns one row per document. The remaining text and all other columns are unchanged.
    """
    contaminated = (
        find_contamination(docs, benchmark, window_words)
        .where("n_hit > 0")
        .select("doc_id", "spans")
    )
    joined = join_aggregate(
        deduplicate_by_id(docs).select("doc_id", "text", pack_row(docs)),
        contaminated,
        "doc_id",
    )
    token_pattern = F.lit(f"[{_WORD_CHARACTERS}]+[^{_WORD_CHARACTERS}]*")

    def drop_matched_tokens(tokens: Column) -> Column:
        starts = F.array_prepend(F.col("spans.end"), 0)
        ends = F.array_append(F.col("spans.start"), F.size(tokens))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(tokens, start + 1, end - start)
            )
        )

    clean_tokens = F.transform(
        F.array(F.regexp_extract_all("text", token_pattern, 0)), drop_matched_tokens
    )[0]
    clean_text = F.concat(
        F.regexp_extract("text", f"^[^{_WORD_CHARACTERS}]*", 0),
        F.array_join(clean_tokens, ""),
    )
    text = F.when(F.isnull("spans"), F.col("text")).otherwise(clean_text)
    return unpack_row(joined.select(F.col("row").withField("text", text).alias("row")))
