import random
from collections import Counter

import pytest
from pyspark.sql.functions import explode

from kerbstone.llm.simhash import (
    count_neighbours,
    compute_fingerprints,
    cluster_fingerprints,
    find_neighbours,
)
from tests.llm import support
from tests.llm.support import (
    hamming_distance,
    random_text,
    collect_row_counts,
    to_signed_int64,
    simhash,
    table,
    with_clashing_columns,
)

FINGERPRINT_SCHEMA = "doc_id long, fingerprint long"
COMPONENT_COLUMNS = ("doc_id", "component_id", "component_size")


def test_fingerprints_match_reference_simhash(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (None, "Été one ONE " + "x" * 50),
        (6, random_text(6, 20_000)),
    ]
    rows += [(7, "twice over"), (7, "twice over"), (7, "another text")]
    fingerprints_df = compute_fingerprints(with_clashing_columns(table(spark, rows)))
    assert collect_row_counts(fingerprints_df, "*") == Counter(
        (doc_id, simhash(text)) for doc_id, text in rows
    )


def test_near_duplicates_have_small_hamming_distance(spark):
    text = random_text(1, 1000)
    fingerprints = dict(
        compute_fingerprints(
            table(spark, enumerate([text, text + " and so on", random_text(2, 1000)]))
        ).collect()
    )
    assert (
        hamming_distance(fingerprints[0], fingerprints[1]) <= 3
        and hamming_distance(fingerprints[0], fingerprints[2]) >= 20
    )


@pytest.mark.parametrize(
    "radius, key_blocks, tile_size", [(3, 3, 512), (3, 1, 4), (6, 2, 9), (0, 1, 4)]
)
def test_finds_each_pair_within_radius_exactly_once(
    spark, radius, key_blocks, tile_size
):
    rng = random.Random(radius)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        for _ in range(150)
    ]
    fingerprints = [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]
    fingerprints_df = table(spark, enumerate(fingerprints), FINGERPRINT_SCHEMA)

    pairs_df = find_neighbours(fingerprints_df, radius, key_blocks, tile_size).select(
        "fingerprint", explode("near.fingerprint")
    )
    assert collect_row_counts(pairs_df, "*") == {
        (a, b): 1
        for a in fingerprints
        for b in fingerprints
        if 0 < hamming_distance(a, b) <= radius
    }
    neighbour_ids = [
        [
            doc_id
            for doc_id, b in enumerate(fingerprints)
            if hamming_distance(a, b) <= radius
        ]
        for a in fingerprints
    ]
    counts_df = count_neighbours(
        fingerprints_df, radius, key_blocks=key_blocks, tile_size=tile_size
    )
    expected = Counter(
        (doc_id, len(ids) - 1, ids[0]) for doc_id, ids in enumerate(neighbour_ids)
    )
    assert (
        collect_row_counts(counts_df, "doc_id", "n_near", "first_near_id") == expected
    )


def test_connected_components_match_brute_force(spark):
    rng, fingerprints = random.Random(7), []
    # Generate random walks, where steps beyond the radius may split a component, plus one dense cluster.
    for bits in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(40):
            bits ^= sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([0, 1, 2, 3, 3, 3, 4]))
            )
            fingerprints.append(to_signed_int64(bits))
    fingerprints += [
        to_signed_int64(bits ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(9))
        for _ in range(80)
    ]
    rng.shuffle(fingerprints)

    components: list[set[int]] = []
    for doc_id, fingerprint in enumerate(fingerprints):
        adjacent = [
            members
            for members in components
            if any(
                hamming_distance(fingerprint, fingerprints[other_id]) <= 3
                for other_id in members
            )
        ]
        components = [members for members in components if members not in adjacent] + [
            {doc_id}.union(*adjacent)
        ]
    expected = Counter(
        (doc_id, min(members), len(members))
        for members in components
        for doc_id in members
    )
    clustered_df = cluster_fingerprints(
        table(spark, enumerate(fingerprints), FINGERPRINT_SCHEMA), tile_size=8
    )
    assert (
        len(components) > 3
        and collect_row_counts(clustered_df, *COMPONENT_COLUMNS) == expected
    )


def test_clustering_handles_nulls_duplicates_clashing_columns_and_empty_input(spark):
    rows = [
        (None, 0),
        (9, 0b111),
        (4, 0b111111),
        (4, 0b111111),
        (2, None),
        (None, -1),
        (None, -2),
        (7, 0xFFFF0000),
    ]
    clustered_df = cluster_fingerprints(
        with_clashing_columns(table(spark, rows, FINGERPRINT_SCHEMA))
    )
    support.assert_preserves_clashing_columns(clustered_df)
    transitive_component = {(None, 4, 4): 1, (9, 4, 4): 1, (4, 4, 4): 2}
    assert collect_row_counts(
        clustered_df, *COMPONENT_COLUMNS
    ) == transitive_component | {(2, None, None): 1, (None, None, 2): 2, (7, 7, 1): 1}
    assert cluster_fingerprints(table(spark, [], FINGERPRINT_SCHEMA)).collect() == []


def test_count_neighbours_handles_nulls_duplicates_clashing_columns_and_empty_input(
    spark,
):
    counts_df = count_neighbours(
        with_clashing_columns(
            table(spark, [(None, 1), (4, 3), (4, 3), (2, None)], FINGERPRINT_SCHEMA)
        )
    )
    support.assert_preserves_clashing_columns(counts_df)
    assert collect_row_counts(counts_df, "doc_id", "n_near", "first_near_id") == {
        (None, 2, 4): 1,
        (4, 2, 4): 2,
        (2, None, None): 1,
    }
    assert count_neighbours(compute_fingerprints(table(spark, []))).collect() == []
