"""SimHash fingerprinting and neighbour search within a Hamming radius, implemented in pure Spark SQL.

See Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007.
"""

from collections.abc import Mapping
from functools import partial, reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    isnotnull,
    least,
    length,
    lit,
    lower,
    pmod,
    posexplode_outer,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from kerbstone.llm.components import connected_components
from kerbstone.llm.corpus import (
    WHITESPACE,
    join_group_aggregates,
    text_or_empty,
    with_result_columns,
)
from kerbstone.operators.execution import (
    Measured,
    checkpoint_with_stats,
    checkpoint_to_parquet,
)
from kerbstone.operators.joins import skew_aware_join
from kerbstone.operators.scratch import Scratch

BITS = 64
FULL_WEIGHT_CHARS = 12
TILE_SIZE = 512


def compute_fingerprints(documents: DataFrame, key_col: str = "doc_id") -> DataFrame:
    """Return a checkpointed table of each row's ``key_col`` and the 64-bit ``fingerprint`` of its full text.

    Terms are the distinct lowercased words, and each bit is a weighted majority vote over their hashes.
    A term's weight is its length, capped at 12: long words are rare, and corpus-independent weights keep
    fingerprints comparable across crawls. Ties resolve to 0, so a text that is null or has no words gets
    fingerprint 0. Keys may be null or duplicated; other columns are dropped. No text is shuffled.
    """
    df = documents.select(col(key_col).alias("key"), text_or_empty().alias("text"))
    terms = array_distinct(split(lower("text"), f"[{WHITESPACE}]+"))
    terms_df = df.select("key", xxhash64("text").alias("variant"), terms.alias("terms"))
    terms_df = terms_df.select(
        "key", "variant", posexplode_outer("terms").alias("number", "term")
    )
    weight = least(length("term"), lit(FULL_WEIGHT_CHARS))
    terms_df = terms_df.withColumns({"hash": xxhash64("term"), "weight": weight})

    bit_weights = terms_df.groupBy("key", "variant").agg(
        count_if(col("number") == 0).alias("rows"),
        F.sum("weight").alias("total"),
        *[
            expr(f"sum((shiftright(hash, {bit}) & 1) * weight) as for_{bit}")
            for bit in range(BITS)
        ],
    )
    majority_bits = [
        expr(f"shiftleft(bigint(2 * for_{bit} > total), {bit})") for bit in range(BITS)
    ]
    fingerprint = reduce(
        lambda left, right: left.bitwiseOR(right), majority_bits
    ).alias("fingerprint")
    exploded_df = bit_weights.select(
        "key", fingerprint, explode(sequence(lit(1), "rows"))
    )
    return checkpoint_to_parquet(
        exploded_df.select(col("key").alias(key_col), "fingerprint")
    )


def hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints, which is about 0.5 for unrelated texts."""
    return 1 - hamming_distance(left, right) / BITS


def find_neighbours(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find the neighbours within Hamming distance ``radius`` of each distinct ``fingerprint``.

    A fingerprint may have several output rows; each neighbour appears once across their ``near`` arrays.
    Each element holds the neighbour's ``fingerprint``, row count (``copies``) and minimum id (``first_id``).
    Null fingerprints are ignored.

    The bits are split into ``radius + key_blocks`` blocks. Neighbours match in at least ``key_blocks``
    of them, so they share a bucket in the hash table keyed on those blocks. Increasing ``key_blocks``
    gives more tables with longer keys; the default is 20 tables with keys of about 32 bits, for up to 2 ** 32
    fingerprints. Large buckets are split into tiles to distribute comparisons across tasks.
    """
    return _search_neighbours(_classes(fingerprints), radius, key_blocks, tile_size)


def count_neighbours(
    fingerprints: DataFrame, radius: int = 3, **search_options: int
) -> DataFrame:
    """Add ``n_near``, the number of other rows within ``radius``, and ``first_near_id``.

    ``first_near_id`` is the minimum id among the row and its neighbours. A null fingerprint yields nulls.
    The input is scanned several times, so it should be materialized.
    """
    neighbour_stats = find_neighbours(fingerprints, radius, **search_options).select(
        "fingerprint",
        aggregate(
            "near.copies", lit(0).cast("long"), lambda acc, count: acc + count
        ).alias("copies"),
        array_min("near.first_id").alias("first_id"),
    )
    totals = _classes(fingerprints).unionByName(neighbour_stats).groupBy("fingerprint")
    totals = totals.agg(
        (F.sum("copies") - 1).alias("n_near"), F.min("first_id").alias("first_near_id")
    )
    defaults = {"n_near": lit(0), "first_near_id": col("doc_id")}
    return _join_fingerprint_results(
        fingerprints, checkpoint_with_stats(totals.where("n_near > 0")), defaults
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    key_blocks: int = 3,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Find connected components, linking fingerprints that differ by at most ``radius`` bits.

    Adds ``component_id`` (the minimum id in the component, or null if all its ids are null) and
    ``component_size``. Duplicate rows are all counted and get the same result. A null fingerprint yields nulls.
    The input is scanned twice, so it should be materialized.
    """
    search = partial(
        _search_neighbours, radius=radius, key_blocks=key_blocks, tile_size=tile_size
    )
    with Scratch(fingerprints.sparkSession) as scratch:
        distinct = scratch.table(_classes(fingerprints))
        # A fingerprint's hub is the minimum of itself and its neighbours. Dense clusters have few hubs, so linking
        # each fingerprint to its own hub and its neighbours' hubs gives the same components without listing all pairs.
        min_fingerprint = least("fingerprint", array_min("near.fingerprint"))
        neighbours = search(distinct.select("fingerprint")).where(size("near") > 0)
        hubs = scratch.table(
            neighbours.groupBy("fingerprint").agg(F.min(min_fingerprint).alias("hub"))
        )
        hub_edges = search(hubs).select(
            "fingerprint", explode(array_distinct("near.hub"))
        )
        roots = connected_components(
            hubs.union(hub_edges).toDF("node", "other"), scratch
        ).toDF("fingerprint", "root")

        membership = distinct.join(roots, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        agg_exprs = F.min("first_id").alias("component_id"), F.sum("copies").alias(
            "component_size"
        )
        components = (
            membership.groupBy("root").agg(*agg_exprs).where("component_size > 1")
        )
        results = checkpoint_with_stats(
            join_group_aggregates(
                membership.select("fingerprint", "root"), components, ["root"], scratch
            )
        )
    return _join_fingerprint_results(
        fingerprints, results, {"component_id": col("doc_id"), "component_size": lit(1)}
    )


def table_masks(radius: int, key_blocks: int) -> list[int]:
    """Return each hash table's key bitmask as a signed long. Masking gives the same buckets as permuting the bits."""
    num_blocks = radius + key_blocks
    if radius < 0 or key_blocks < 1 or num_blocks > BITS:
        raise ValueError(f"Cannot cut {BITS} bits into {radius} + {key_blocks} blocks")
    block_masks = [
        (1 << BITS * (i + 1) // num_blocks) - (1 << BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    masks = [sum(combination) for combination in combinations(block_masks, key_blocks)]
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]


def _search_neighbours(
    distinct: DataFrame, radius: int, key_blocks: int, tile_size: int
) -> DataFrame:
    """Like ``find_neighbours``, for input with one row per ``fingerprint``. Its rows become the elements of ``near``."""
    masks = lit(table_masks(radius, key_blocks)).cast("array<long>")
    with Scratch(distinct.sparkSession) as scratch:
        members = scratch.table(distinct.select(struct("*").alias("member")))
        entries = members.select("member", explode(masks).alias("mask"))
        entries = entries.withColumn(
            "bucket", col("member.fingerprint").bitwiseAND(col("mask"))
        )
        buckets = entries.groupBy("mask", "bucket").count().where("count > 1")
        collisions = join_group_aggregates(
            entries, buckets, ["mask", "bucket"], scratch
        )
        collisions = collisions.withColumn("tiles", ceil(col("count") / tile_size))
        tile = pmod(xxhash64("member.fingerprint"), "tiles").alias("tile")
        tiles = checkpoint_to_parquet(
            collisions.groupBy("mask", "bucket", "tiles", tile).agg(
                collect_list("member").alias("members")
            )
        )

    tile_ids = explode(sequence(lit(0), col("tiles") - 1))
    left = tiles.select(
        "mask", "bucket", "members", col("tile").alias("one"), tile_ids.alias("other")
    )
    right = tiles.select(
        "mask", "bucket", col("members").alias("others"), tile_ids.alias("one"), "tile"
    )
    candidates = left.join(
        right.withColumnRenamed("tile", "other"), ["mask", "bucket", "one", "other"]
    )
    candidates = candidates.select(
        "mask", "others", explode("members.fingerprint").alias("fingerprint")
    )

    def is_first_match(candidate: Column) -> Column:
        """Match a neighbour only in the first table where the pair collides, to avoid reporting duplicates."""
        diff_bits = candidate["fingerprint"].bitwiseXOR(col("fingerprint"))
        first_mask = get(
            F.filter(masks, lambda mask: diff_bits.bitwiseAND(mask) == 0), 0
        )
        return bit_count(diff_bits).between(1, radius) & (first_mask == col("mask"))

    return candidates.select(
        "fingerprint", F.filter("others", is_first_match).alias("near")
    )


def _join_fingerprint_results(
    fingerprints: DataFrame, results: Measured, defaults: Mapping[str, Column]
) -> DataFrame:
    """Join ``results`` to each row by fingerprint, using ``defaults`` for unmatched non-null fingerprints."""
    df = skew_aware_join(
        fingerprints.select("doc_id", "fingerprint", struct("*").alias("row")),
        results,
        ["fingerprint"],
    )
    has_fingerprint = isnotnull("fingerprint")
    return with_result_columns(
        df,
        {
            name: coalesce(name, when(has_fingerprint, value))
            for name, value in defaults.items()
        },
    )


def _classes(fingerprints: DataFrame) -> DataFrame:
    groups = fingerprints.where(isnotnull("fingerprint")).groupBy("fingerprint")
    return groups.agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
