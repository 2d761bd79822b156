"""Exact substring deduplication of a corpus using longest-previous-factor (LPF) arrays.

A global suffix array over 100 TB is too expensive, and unnecessary. Two suffixes only need to be compared
if they share a full window of ``min_bytes``, in which case their windows have the same anchor (see
``kernels.minimizers``). Suffixes are therefore partitioned by anchor and each partition is sorted independently:

1. Count anchors without shuffling any text. A span whose anchor occurs once contains no duplicates.
2. Shuffle the bytes of the remaining candidate spans by anchor. Skewed anchors are first split using
   longer seeds, until each has few distinct spans.
3. Sort the suffixes in each partition and find the originals: windows whose LPF is below ``min_bytes``.
4. Remove the bytes of every candidate window that is not an original.

Hashes only determine which suffixes are compared. Matching uses the actual bytes, so the result is exact.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    sort_array,
    struct,
    substring,
)

from kerbstone.llm.corpus import (
    DOCUMENT_KEY,
    as_documents,
    join_group_aggregates,
    left_join_results,
    inner_join_results,
    with_document_key,
    with_result_fields,
)
from kerbstone.llm.kernels.minimizers import find_window_spans
from kerbstone.llm.kernels.ragged import (
    Ragged,
    lengths_to_offsets,
    slice_batches,
    concat_ranges,
    runs,
    slice_by_size,
)
from kerbstone.llm.kernels.suffixes import SuffixArray
from kerbstone.operators.execution import checkpoint_to_parquet
from kerbstone.operators.scratch import Scratch

SLICE_BYTES = 1 << 20
# Small anchor groups are sorted together, in batches that fit in the CPU cache.
SORT_BATCH_BYTES = 1 << 16
MAX_SPANS_PER_ANCHOR = 2_000

KEY_SCHEMA = "doc_order long, doc_variant long"
ANCHORED_SCHEMA = f"{KEY_SCHEMA}, start int, windows int, anchor long, recurs boolean"
WINDOW_SPANS_SCHEMA = (
    f"{KEY_SCHEMA}, start int, anchor long, bytes binary, copied boolean"
)
CORPUS_ORDER = [(name, "ascending") for name in ("anchor", *DOCUMENT_KEY, "start")]
BYTE_SPAN_TYPE = pa.struct([("start", pa.int32()), ("end", pa.int32())])


def remove_duplicate_substrings(
    documents: DataFrame,
    min_bytes: int = 200,
    keep_first: bool = True,
    whole_characters: bool = False,
    stretches_per_anchor: int = MAX_SPANS_PER_ANCHOR,
) -> DataFrame:
    """Add ``removed_spans`` (maximal UTF-8 byte ranges, as ``start`` and ``end``) and ``kept_bytes``.

    A byte is removed if it is part of a substring of ``min_bytes`` that also occurs earlier, either in a smaller
    ``doc_id`` or earlier in the same text. If ``keep_first`` is false, later matches count too, so every
    occurrence is removed. Occurrences may overlap, never cross documents, and are matched against the input.
    ``whole_characters`` shrinks each span to character boundaries, so valid UTF-8 stays valid.

    Nothing is removed from null, empty or short texts. Rows with the same id and text tie for first occurrence, so
    with ``keep_first`` they all keep the text. ``stretches_per_anchor`` limits task memory without affecting the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    keyed = with_document_key(as_documents(documents))
    texts = keyed.select(*DOCUMENT_KEY, col("text").cast("binary").alias("bytes"))
    first_seed, *longer_seeds = seed_lengths(min_bytes)
    with Scratch(documents.sparkSession) as scratch:
        candidates = _find_candidate_spans(
            texts, min_bytes, first_seed, stretches_per_anchor, scratch
        )
        span_bytes = scratch.table(
            _extract_span_bytes(inner_join_results(texts, candidates), min_bytes)
        )
        balanced_spans = _reduce_anchor_skew(
            span_bytes, min_bytes, longer_seeds, stretches_per_anchor, scratch
        )
        find_originals = partial(
            _find_original_windows, window=min_bytes, keep_first=keep_first
        )
        originals = balanced_spans.repartition("anchor").sortWithinPartitions("anchor")
        originals = originals.mapInArrow(
            find_originals, f"{KEY_SCHEMA}, start int, windows int"
        )
        run_boundaries = checkpoint_to_parquet(
            _find_run_boundaries(candidates, originals)
        )

    @arrow_udf("removed_spans array<struct<start: int, end: int>>, kept_bytes binary")
    def remove_spans(contents: pa.Array, marks: pa.Array) -> pa.Array:
        return _remove_marked_spans(contents, marks, min_bytes, whole_characters)

    joined = left_join_results(keyed.drop("text"), run_boundaries)
    # Mark the UDF as nondeterministic so that filtering on its result does not make Spark evaluate it twice.
    return with_result_fields(
        joined,
        remove_spans.asNondeterministic()(
            coalesce("row.text", lit("")).cast("binary"), "marks"
        ),
    )


def seed_lengths(window: int) -> list[int]:
    """Return increasing seed lengths. The last is the full window, where each anchor represents a single string."""
    return [
        max(1, window * 2 // 5),
        window - window // 8,
        window - window // 40,
        window,
    ]


def _find_candidate_spans(
    texts: DataFrame, window: int, seed: int, skew_threshold: int, scratch: Scratch
) -> DataFrame:
    """Collect each document's spans whose anchor occurs more than once in the corpus."""
    with Scratch(texts.sparkSession) as inner_scratch:
        anchored = inner_scratch.table(
            texts.mapInArrow(
                partial(_compute_anchors, window=window, seed=seed), ANCHORED_SCHEMA
            )
        )
        counts = anchored.groupBy("anchor").agg(
            count("*").alias("count"), bool_or("recurs").alias("recurring")
        )
        repeated = join_group_aggregates(
            anchored, counts.where("count > 1 or recurring"), ["anchor"], inner_scratch
        )
        span = struct(
            "start",
            "windows",
            "anchor",
            (col("count") > skew_threshold).alias("crowded"),
        )
        return scratch.table(
            repeated.groupBy(*DOCUMENT_KEY).agg(collect_set(span).alias("stretches"))
        )


def _extract_span_bytes(candidates: DataFrame, window: int) -> DataFrame:
    spans = candidates.select(*DOCUMENT_KEY, "bytes", inline("stretches"))
    content = substring("bytes", col("start") + 1, col("windows") + window - 1).alias(
        "bytes"
    )
    return spans.select(
        *DOCUMENT_KEY, "start", "anchor", content, lit(False).alias("copied"), "crowded"
    )


def _reduce_anchor_skew(
    spans: DataFrame,
    window: int,
    seeds: list[int],
    skew_threshold: int,
    scratch: Scratch,
) -> DataFrame:
    """Return all spans, deduplicating those with skewed anchors and splitting them if the skew remains."""
    balanced_dfs = [spans.where("not crowded").drop("crowded")]
    for seed in [None, *seeds]:
        skewed_spans = spans.where("crowded").drop("crowded")
        if skewed_spans.isEmpty():
            break
        if seed:
            skewed_spans = skewed_spans.mapInArrow(
                partial(_split_spans, window=window, seed=seed), WINDOW_SPANS_SCHEMA
            )
        distinct_spans = scratch.table(_merge_duplicate_spans(skewed_spans))
        skewed_anchors = (
            distinct_spans.groupBy("anchor")
            .count()
            .where((col("count") > skew_threshold) & lit(seed != window))
        )
        spans = distinct_spans.join(scratch.table(skewed_anchors), "anchor", "left")
        spans = spans.withColumn("crowded", isnotnull("count")).drop("count")
        balanced_dfs.append(spans.where("not crowded").drop("crowded"))
    return reduce(DataFrame.unionByName, balanced_dfs)


def _merge_duplicate_spans(spans: DataFrame) -> DataFrame:
    first_occurrence = F.min(struct(*DOCUMENT_KEY, "start")).alias("first")
    has_duplicates = (bool_or("copied") | (count("*") > 1)).alias("copied")
    return (
        spans.groupBy("anchor", "bytes")
        .agg(first_occurrence, has_duplicates)
        .select("first.*", "anchor", "bytes", "copied")
    )


def _find_run_boundaries(candidates: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the sorted start and end offsets of each document's runs of duplicate windows.

    Original ranges lie within candidate ranges, so a boundary is an endpoint of an odd number of these ranges.
    """
    spans = (
        candidates.select(*DOCUMENT_KEY, inline("stretches"))
        .select(originals.columns)
        .union(originals)
    )
    mark = explode(array("start", col("start") + col("windows"))).alias("mark")
    endpoints = spans.select(*DOCUMENT_KEY, mark).repartition(*DOCUMENT_KEY)
    boundaries = endpoints.groupBy(*DOCUMENT_KEY, "mark").count().where("count % 2 = 1")
    return boundaries.groupBy(*DOCUMENT_KEY).agg(
        sort_array(collect_list("mark")).alias("marks")
    )


def _compute_anchors(
    batches: Iterator[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES, "bytes"):
        spans = find_window_spans(Ragged.of_binary(batch["bytes"]), window, seed)
        range_columns = {
            "start": spans.start.astype(np.int32),
            "windows": spans.windows.astype(np.int32),
        }
        yield pa.record_batch(
            {
                **_take_document_keys(batch, spans.row),
                **range_columns,
                "anchor": spans.anchor,
                "recurs": spans.recurs,
            }
        )


def _split_spans(
    batches: Iterator[pa.RecordBatch], window: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SORT_BATCH_BYTES, "bytes"):
        contents = Ragged.of_binary(batch["bytes"])
        spans = find_window_spans(contents, window, seed)
        lengths = spans.windows + window - 1
        span_bytes = Ragged.of_lengths(
            contents.values[
                concat_ranges(contents.bounds[spans.row] + spans.start, lengths)
            ],
            lengths,
        )
        start = (batch["start"].to_numpy()[spans.row] + spans.start).astype(np.int32)
        columns = {
            "anchor": spans.anchor,
            "bytes": span_bytes.to_binary(),
            "copied": batch["copied"].take(spans.row),
        }
        yield pa.record_batch(
            {**_take_document_keys(batch, spans.row), "start": start, **columns}
        )


def _find_original_windows(
    batches: Iterator[pa.RecordBatch], window: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_anchor(batches):
        batch, has_duplicates = _deduplicate_spans(batch.sort_by(CORPUS_ORDER))
        contents = Ragged.of_binary(batch["bytes"])
        window_counts = contents.lengths - window + 1
        # Add an always-false sentinel after each span's windows so that runs cannot cross span boundaries.
        mask_offsets = lengths_to_offsets(window_counts + 1)
        is_original = np.zeros(mask_offsets[-1], bool)

        anchor_offsets = np.append(
            np.unique(batch["anchor"].to_numpy(), return_index=True)[1], len(batch)
        )
        for anchor_slice in slice_by_size(
            np.diff(contents.bounds[anchor_offsets]), SORT_BATCH_BYTES
        ):
            row_slice = slice(
                anchor_offsets[anchor_slice.start], anchor_offsets[anchor_slice.stop]
            )
            start_byte = contents.bounds[row_slice.start]
            end_byte = contents.bounds[row_slice.stop]
            suffix_starts = concat_ranges(
                contents.bounds[row_slice] - start_byte, window_counts[row_slice]
            )
            suffixes = SuffixArray(
                contents.values[start_byte:end_byte], suffix_starts, window
            )
            unmatched = suffixes.longest_previous_factors() < window
            if not keep_first:
                unmatched &= (suffixes.longest_next_factors() < window) & ~np.repeat(
                    has_duplicates[row_slice], window_counts[row_slice]
                )
            is_original[
                concat_ranges(mask_offsets[row_slice], window_counts[row_slice])
            ] = unmatched

        run_starts, run_ends = runs(is_original)
        row_indices = np.searchsorted(mask_offsets, run_starts, "right") - 1
        start = (
            batch["start"].to_numpy()[row_indices]
            + run_starts
            - mask_offsets[row_indices]
        ).astype(np.int32)
        yield pa.record_batch(
            {
                **_take_document_keys(batch, row_indices),
                "start": start,
                "windows": (run_ends - run_starts).astype(np.int32),
            }
        )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by anchor so that no anchor is split across batches."""
    pending = None
    for batch in batches:
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        anchors = combined["anchor"].to_numpy()
        last_anchor_start = np.searchsorted(anchors, anchors[-1])
        pending = combined[last_anchor_start:]
        if last_anchor_start:
            yield combined[:last_anchor_start]
    if pending is not None:
        yield pending


def _deduplicate_spans(batch: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each span's first occurrence and whether it has duplicates. Later copies contain no original windows."""
    content_ids = pc.dictionary_encode(batch["bytes"]).indices.to_numpy()
    _, first_indices, counts = np.unique(
        content_ids, return_index=True, return_counts=True
    )
    batch = batch.take(first_indices)
    return batch, batch["copied"].to_numpy(zero_copy_only=False) | (counts > 1)


def _remove_marked_spans(
    contents: pa.Array, marks: pa.Array, window: int, whole_characters: bool
) -> pa.Array:
    removed_spans, kept_bytes = [], []
    for content, doc_marks in zip(contents.to_pylist(), marks.to_pylist()):
        offsets = _byte_boundaries(content, doc_marks or [], window, whole_characters)
        removed_spans.append(list(zip(offsets[::2], offsets[1::2])))
        kept_bytes.append(
            b"".join(
                content[start:end]
                for start, end in zip([0, *offsets[1::2]], [*offsets[::2], None])
            )
        )
    fields = [
        pa.array(removed_spans, pa.list_(BYTE_SPAN_TYPE)),
        pa.array(kept_bytes, pa.binary()),
    ]
    return pa.StructArray.from_arrays(fields, ["removed_spans", "kept_bytes"])


def _byte_boundaries(
    content: bytes, marks: list[int], window: int, whole_characters: bool
) -> list[int]:
    """Merge the marked windows into maximal byte ranges and return alternating start and end offsets."""
    spans: list[list[int]] = []
    for run_start, run_end in zip(marks[::2], marks[1::2]):
        if not spans or run_start > spans[-1][1]:
            spans.append([run_start, run_start])
        spans[-1][1] = run_end + window - 1
    if whole_characters:
        spans = [
            [
                _align_to_character(content, start, 1),
                _align_to_character(content, end, -1),
            ]
            for start, end in spans
        ]
    return [offset for start, end in spans if start < end for offset in (start, end)]


def _align_to_character(content: bytes, offset: int, direction: int) -> int:
    while 0 < offset < len(content) and content[offset] & 0xC0 == 0x80:
        offset += direction
    return offset


def _take_document_keys(
    batch: pa.RecordBatch, row_indices: np.ndarray
) -> dict[str, pa.Array]:
    return {name: batch[name].take(row_indices) for name in DOCUMENT_KEY}
