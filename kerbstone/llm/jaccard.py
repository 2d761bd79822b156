"""Exact Jaccard self-join on word shingles, computed as a blocked product of the incidence matrix and its transpose.

Matrix rows are distinct shingle sets and columns are shingles. Two sets are linked if they meet the similarity
threshold. Bounds derived from set sizes prune nearly all of the product, with no false negatives:

1. Prefiltering: a linked set has a bounded number of unshared shingles. Counting them in a sample of the
   columns is enough to prune most rows, so most shingles are never shuffled.
2. Prefix filtering: with columns in ascending frequency order, linked sets share a column in their prefixes.
   Rows with overlapping prefixes are blocked together, and only blocks with overlapping prefixes are
   multiplied. Common passages sort last and generate no candidate block pairs.
3. Each block product has bounded size and returns link counts and a spanning forest instead of pairs.

Identical sets collapse to one row, so exact duplicates add no comparisons. Counting links among ``m`` distinct
near duplicates takes ``(m / block_rows) ** 2 / 2`` distributed block products. Clustering them takes about
``m / block_rows``, since already connected sets need not be compared. Shingles are compared by 64-bit hash.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bool_or,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from kerbstone.llm.components import connected_components
from kerbstone.llm.corpus import (
    DOCUMENT_KEY,
    as_documents,
    join_group_aggregates,
    left_join_results,
    inner_join_results,
    with_document_key,
    with_result_columns,
)
from kerbstone.llm.kernels.ragged import Ragged, slice_batches
from kerbstone.llm.kernels.shingles import (
    label_components,
    find_similar_pairs,
    shingle_sets,
)
from kerbstone.operators.execution import checkpoint_to_parquet
from kerbstone.operators.scratch import Scratch

SLICE_BYTES = 1 << 20
BLOCK_ROWS = 1024
# Limits a block to about ``block_rows`` times this many shingles, so blocks of long documents have fewer rows.
SHINGLES_PER_ROW = 512
# Prefilter sampling fraction, as a multiple of the maximum fraction of unshared shingles in a linked set.
PREFILTER_MARGIN = 1.6


def link_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest id), ``component_size`` and ``n_links``.

    Text is split on ASCII whitespace with A-Z lowercased; a text with fewer than ``shingle_words`` words is one
    shingle. Two rows are linked if their Jaccard similarity is at least ``similarity``. Null texts and texts
    without words have no links. ``leads`` flags the document with the smallest id in each component. Duplicate
    rows link to each other and get the same result. ``component_id`` is null if all ids in the component are null.
    """
    return _similarity_join(
        documents, shingle_words, similarity, block_rows, count_links=True
    )


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Like ``link_near_duplicates``, but omit ``n_links``, making it much cheaper on large clusters."""
    return _similarity_join(
        documents, shingle_words, similarity, block_rows, count_links=False
    )


def deduplicate_by_similarity(
    documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one lowest-id row per component, preserving the input schema. Texts without words are always kept."""
    representatives = cluster_near_duplicates(
        as_documents(documents), shingle_words, similarity
    ).where("leads")
    clustered = representatives.where("component_size > 1").select(
        "doc_id", xxhash64("row.text").alias("variant"), "row"
    )
    clustered = clustered.dropDuplicates(["doc_id", "variant"])
    return (
        representatives.where("component_size = 1")
        .select("row.*")
        .union(clustered.select("row.*"))
    )


def _similarity_join(
    documents: DataFrame,
    width: int,
    similarity: float,
    block_rows: int,
    count_links: bool,
) -> DataFrame:
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    keyed_docs = with_document_key(as_documents(documents))
    texts = keyed_docs.select(*DOCUMENT_KEY, "doc_id", "text")
    with Scratch(documents.sparkSession) as scratch:
        members, sets, candidates = _prefilter_candidates(
            texts, width, threshold, scratch
        )
        rows = scratch.table(
            _with_shingles(inner_join_results(texts, candidates), width)
        )
        prefixes = _shared_prefixes(rows, threshold, scratch)
        blocks, products = (
            _assign_blocks(
                _assign_candidate_groups(prefixes, scratch), block_rows, scratch
            ),
            [],
        )
        if (
            not count_links
            and not (multi_block_groups := blocks.where("parts > 1")).isEmpty()
        ):
            products.append(
                scratch.table(
                    _multiply(
                        rows,
                        multi_block_groups,
                        _pairs_with_first_block(multi_block_groups),
                        threshold,
                    )
                )
            )
            blocks = _assign_blocks(
                _regroup_by_component(
                    blocks, _find_component_roots(products[0], scratch)
                ),
                block_rows,
                scratch,
            )
        products.append(
            scratch.table(
                _multiply(
                    rows,
                    blocks,
                    _candidate_block_pairs(prefixes, blocks, threshold),
                    threshold,
                )
            )
        )
        results = checkpoint_to_parquet(
            _build_document_results(
                members, sets, reduce(DataFrame.union, products), scratch
            )
        )
    result_names = [
        "n_shingles",
        "component_id",
        "component_size",
        "leads",
        *["n_links"] * count_links,
    ]
    return with_result_columns(
        left_join_results(keyed_docs, results), {name: name for name in result_names}
    )


def _prefilter_candidates(
    texts: DataFrame, width: int, threshold: Fraction, scratch: Scratch
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document-to-set mapping, the distinct sets, and one representative document per candidate set."""
    summarize = partial(
        _summarize_shingle_sets,
        width=width,
        share=min(1.0, PREFILTER_MARGIN * float(1 - threshold) + 0.01),
    )
    schema = "doc_order long, doc_variant long, doc_id long, size long, digest binary, screened array<long>"
    with Scratch(texts.sparkSession) as inner_scratch:
        summaries = inner_scratch.table(texts.mapInArrow(summarize, schema))
        members = scratch.table(summaries.drop("screened"))
        first_doc = F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        sets = (
            members.where("size > 0")
            .groupBy("digest", "size")
            .agg(first_doc, count("*").alias("copies"))
        )
        sets = scratch.table(sets.withColumn("set_id", monotonically_increasing_id()))

        # Use a short hash of the digest as the key. Colliding sets are evaluated together, which cannot lose a match.
        digest_hash = xxhash64("digest").alias("tag")
        sets_by_shingle = summaries.select(
            digest_hash, explode("screened").alias("shingle")
        ).groupBy("shingle")
        sets_by_shingle = sets_by_shingle.agg(
            F.min("tag").alias("tag"), F.max("tag").alias("last_tag")
        )
        unshared_counts = sets_by_shingle.where("tag = last_tag").groupBy("tag").count()
        unshared_limits = sets.groupBy(digest_hash).agg(
            (F.sum("size") - F.min(_ceil_fraction("size", threshold))).alias("spare")
        )
        pruned = unshared_limits.join(unshared_counts, "tag").where("count > spare")
        candidates = sets.withColumn("tag", digest_hash).join(
            pruned, "tag", "left_anti"
        )
        candidates = candidates.select(
            "first.doc_order", "first.doc_variant", "set_id", "size", "copies"
        )
        return members, sets, scratch.table(candidates)


def _with_shingles(candidates: DataFrame, width: int) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            shingle_sets(texts, width).to_lists()
            for texts in slice_batches(batches, SLICE_BYTES)
        )

    distinct_sets = candidates.select(
        "set_id", "size", "copies", "text"
    ).dropDuplicates(["set_id"])
    return distinct_sets.select(
        "set_id", "size", "copies", compute_shingles("text").alias("shingles")
    )


def _shared_prefixes(
    rows: DataFrame, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return each set's prefix: enough of its rarest shingles to guarantee an overlap with any linked set.

    A shorter prefix, flagged as ``leading``, suffices against sets of equal or greater size. Shingles unique
    to one set are the rarest, so they count toward the prefix length but are omitted from the output.
    """
    entries = rows.select("set_id", "size", explode("shingles").alias("shingle"))
    shared = join_group_aggregates(
        entries,
        entries.groupBy("shingle").count().where("count > 1"),
        ["shingle"],
        scratch,
    )
    frequency_rank = row_number().over(
        Window.partitionBy("set_id").orderBy(desc("count"), "shingle")
    )
    prefixes = shared.withColumn("rest", frequency_rank).where(
        col("rest") >= _ceil_fraction("size", threshold)
    )
    is_leading = col("rest") >= _ceil_fraction("size", 2 * threshold / (1 + threshold))
    return scratch.table(
        prefixes.select("set_id", "size", "shingle", is_leading.alias("leading"))
    )


def _assign_candidate_groups(prefixes: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign each candidate set a ``group``: the smallest id among the sets whose prefixes overlap its own."""
    shingle_stats = prefixes.groupBy("shingle").agg(
        F.min("set_id").alias("least"),
        ((count("*") > 1) & bool_or("leading")).alias("matters"),
    )
    overlaps = join_group_aggregates(
        prefixes, shingle_stats.where("matters"), ["shingle"], scratch
    )
    return overlaps.groupBy("set_id", "size").agg(F.min("least").alias("group"))


def _regroup_by_component(blocks: DataFrame, roots: DataFrame) -> DataFrame:
    """Move each known connected component into its own group, identified by a negative group id."""
    group_id = coalesce(-1 - col("root"), "group")
    return blocks.join(roots, "set_id", "left").select(
        "set_id", "size", group_id.alias("group")
    )


def _assign_blocks(
    grouped_sets: DataFrame, block_rows: int, scratch: Scratch
) -> DataFrame:
    effective_rows = greatest(count("*"), F.sum("size") / SHINGLES_PER_ROW)
    block_counts = grouped_sets.groupBy("group").agg(
        ceil(effective_rows / block_rows).alias("parts")
    )
    block_id = xxhash64("group", pmod(xxhash64("set_id"), "parts"))
    return scratch.table(
        join_group_aggregates(
            grouped_sets, block_counts, ["group"], scratch
        ).withColumn("block", block_id)
    )


def _pairs_with_first_block(blocks: DataFrame) -> DataFrame:
    group_blocks = blocks.select("group", col("block").alias("other")).distinct()
    return (
        group_blocks.groupBy("group")
        .agg(F.min("other").alias("one"))
        .join(group_blocks, "group")
        .drop("group")
    )


def _candidate_block_pairs(
    prefixes: DataFrame, blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return block pairs that pass the prefix and size filters, excluding pairs within an already connected group."""
    size_bounds = (
        prefixes.join(blocks.drop("size"), "set_id")
        .groupBy("shingle", "group", "block")
        .agg(
            F.min(when(col("leading"), col("size"))).alias("least_leading"),
            F.min("size").alias("least"),
            F.max("size").alias("greatest"),
        )
    )
    # Join blocks to groups first to avoid generating the pairs within an already connected group.
    groups = size_bounds.select("shingle", "group").distinct()
    block_group_pairs = size_bounds.select("shingle", struct("*").alias("small")).join(
        groups, "shingle"
    )
    pairs = block_group_pairs.where("group >= 0 or group != small.group").join(
        size_bounds, ["shingle", "group"]
    )
    size_filter = expr("small.least_leading <= greatest") & (
        col("small.greatest") >= _ceil_fraction("least", threshold)
    )
    block_cols = "small.block", "block"
    return (
        pairs.where(size_filter)
        .select(least(*block_cols).alias("one"), greatest(*block_cols).alias("other"))
        .distinct()
    )


def _multiply(
    rows: DataFrame, blocks: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    def multiply_blocks(block_pair: pa.Table) -> pa.Table:
        return _link_block_pair(block_pair, threshold)

    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("one", "other")))
    )
    pair_assignments = blocks.select("set_id", "block").join(pair_blocks, "block")
    operands = rows.drop("size").join(pair_assignments.hint("shuffle_hash"), "set_id")
    return operands.groupBy("one", "other").applyInArrow(
        multiply_blocks, "set_id long, reaches long, links long"
    )


def _find_component_roots(products: DataFrame, scratch: Scratch) -> DataFrame:
    edges = products.select(col("set_id").alias("node"), col("reaches").alias("other"))
    return connected_components(edges, scratch).withColumnRenamed("node", "set_id")


def _build_document_results(
    members: DataFrame, sets: DataFrame, products: DataFrame, scratch: Scratch
) -> DataFrame:
    link_counts = products.groupBy("set_id").agg(F.sum("links").alias("links"))
    sets = sets.join(link_counts, "set_id", "left").join(
        _find_component_roots(products, scratch), "set_id", "left"
    )
    sets = sets.withColumn("root", coalesce("root", "set_id"))
    components = sets.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("documents")
    )

    doc_key = struct(*DOCUMENT_KEY, "doc_id")
    representative_key = coalesce("leader", doc_key)
    joined = members.distinct().join(
        join_group_aggregates(sets, components, ["root"], scratch).drop("size"),
        "digest",
        "left",
    )
    return joined.select(
        *DOCUMENT_KEY,
        col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        coalesce("documents", lit(1)).alias("component_size"),
        (representative_key == doc_key).alias("leads"),
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
    )


def _ceil_fraction(size: str, share: Fraction) -> Column:
    """Compute ``ceil(size * share)`` using only integer arithmetic."""
    return call_function(
        "div",
        col(size) * share.numerator + share.denominator - 1,
        lit(share.denominator),
    )


def _summarize_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int, share: float
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES, "text"):
        sets = shingle_sets(batch["text"], width)
        digests = pa.array(
            [xxhash.xxh3_128_digest(row) for row in sets.rows()], pa.binary()
        )
        sampled_shingles = sets.where(sets.values & 0xFFFF < share * 0x10000).to_lists()
        keys = {name: batch[name] for name in (*DOCUMENT_KEY, "doc_id")}
        yield pa.record_batch(
            {
                **keys,
                "size": sets.lengths,
                "digest": digests,
                "screened": sampled_shingles,
            }
        )


def _link_block_pair(block_pair: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the linked document count and smallest reachable set id for each linked set in a block pair."""
    block_pair = block_pair.sort_by("set_id")
    sets = Ragged.of_lists(block_pair["shingles"])
    ids = block_pair["set_id"].to_numpy()
    doc_counts = block_pair["copies"].to_numpy()
    in_left_block = pc.equal(block_pair["block"], block_pair["one"]).to_numpy()
    if in_left_block.all():
        src, dst = find_similar_pairs(sets, sets, threshold)
    else:
        left = np.flatnonzero(in_left_block)
        right = np.flatnonzero(~in_left_block)
        src, dst = find_similar_pairs(sets.take(left), sets.take(right), threshold)
        src, dst = left[src], right[dst]
    link_counts = np.bincount(src, doc_counts[dst], len(ids)) + np.bincount(
        dst, doc_counts[src], len(ids)
    )
    root_ids = ids[label_components(len(ids), src, dst)]
    return pa.table(
        {"set_id": ids, "reaches": root_ids, "links": link_counts.astype(np.int64)}
    ).filter(link_counts > 0)
