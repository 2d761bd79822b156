import random
from collections import Counter
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.llm import jaccard
from kerbstone.llm.components import connected_components
from kerbstone.llm.jaccard import (
    deduplicate_by_similarity,
    cluster_near_duplicates,
    link_near_duplicates,
)
from kerbstone.llm.kernels.ragged import Ragged
from kerbstone.llm.kernels.shingles import find_similar_pairs
from kerbstone.operators.scratch import Scratch
from tests.llm import support
from tests.llm.support import (
    brute_force_jaccard_components,
    random_text,
    collect_row_counts,
    table,
)

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")
BLOCK_STRATEGY = st.lists(
    st.sets(st.integers(0, 7), min_size=1), min_size=1, max_size=8
)


def make_near_duplicate_texts() -> dict[int, str | None]:
    """Build near-duplicates above and below the threshold, a transitive chain, and texts sharing only a passage."""
    rng = random.Random(3)
    passage = random_text(0, 80)
    texts = [
        None,
        "",
        " \t",
        "Two words",
        "two\x0bWORDS",
        "two",
        "É",
        "é",
        "a a a a a a",
        "a a a a a a a a",
    ]
    for group_index in range(12):
        words = random_text(100 + group_index, rng.choice([12, 60, 200, 2500])).split()
        for _ in range(9):
            edit_positions = set(
                rng.sample(range(len(words)), rng.randint(0, 1 + len(words) // 50))
            )
            edited_words = [
                rng.choice(["", "x", "y z"]) if i in edit_positions else word
                for i, word in enumerate(words)
            ]
            texts.append(" ".join(edited_words))
    chain_words = random_text(1, 300).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 6)]
    texts += [
        f"{passage} {random_text(200 + num_extra_words, num_extra_words)}"
        for num_extra_words in range(30)
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def to_ragged(sets: list[set[int]]) -> Ragged:
    return Ragged.of_lengths(
        np.array([value for row in sets for value in sorted(row)]),
        np.array([*map(len, sets)]),
    )


@settings(deadline=None)
@given(
    BLOCK_STRATEGY,
    BLOCK_STRATEGY,
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_find_similar_pairs_matches_brute_force(left, right, similarity):
    pairs = product(enumerate(left), enumerate(right))
    expected = [
        (i, j) for (i, a), (j, b) in pairs if len(a & b) >= similarity * len(a | b)
    ]
    assert (
        list(zip(*find_similar_pairs(to_ragged(left), to_ragged(right), similarity)))
        == expected
    )


@pytest.mark.parametrize(
    "width, similarity, block_rows",
    [(4, "0.85", 1024), (5, "0.8", 3), (1, "0.3", 10), (2, "1", 8)],
)
def test_components_and_links_match_brute_force(spark, width, similarity, block_rows):
    texts = make_near_duplicate_texts()
    linked = link_near_duplicates(
        table(spark, texts.items()), width, float(similarity), block_rows
    )
    assert collect_row_counts(
        linked, *RESULT_COLUMNS
    ) == brute_force_jaccard_components(texts, width, similarity)


@pytest.mark.parametrize(
    "width, similarity, block_rows", [(5, "0.8", 2), (1, "0.3", 5)]
)
def test_clustering_without_link_counts_matches_brute_force(
    spark, width, similarity, block_rows
):
    texts = make_near_duplicate_texts()
    components = {
        doc_id: component_id
        for doc_id, _, component_id, _ in brute_force_jaccard_components(
            texts, width, similarity
        )
    }
    sizes = Counter(components.values())
    clustered = cluster_near_duplicates(
        table(spark, texts.items()), width, float(similarity), block_rows
    )
    expected = {
        (doc_id, component_id, sizes[component_id], doc_id == component_id): 1
        for doc_id, component_id in components.items()
    }
    assert (
        collect_row_counts(
            clustered, "doc_id", "component_id", "component_size", "leads"
        )
        == expected
    )


def test_clustering_many_near_duplicates_compares_few_block_pairs(spark, monkeypatch):
    original_multiply = jaccard._multiply
    pair_counts = []

    def counting_multiply(rows, blocks, pairs, threshold):
        pair_counts.append(pairs.count())
        return original_multiply(rows, blocks, pairs, threshold)

    monkeypatch.setattr(jaccard, "_multiply", counting_multiply)
    near_duplicates = table(
        spark, [(doc_id, f"{random_text(1, 100)} {doc_id}") for doc_id in range(400)]
    )
    assert collect_row_counts(
        cluster_near_duplicates(near_duplicates, block_rows=10), "component_id"
    ) == {(0,): 400}
    assert sum(pair_counts) <= 2 * 40 + 1


def test_threshold_is_inclusive_for_very_long_texts(spark):
    words = [f"w{number}" for number in range(200_000)]
    texts = [" ".join(part) for part in (words, words[:170_000], words[30_001:])]
    linked = link_near_duplicates(table(spark, enumerate(texts)), 1, 0.85)
    assert collect_row_counts(linked, *RESULT_COLUMNS) == {
        (0, 200_000, 0, 1): 1,
        (1, 170_000, 0, 1): 1,
        (2, 169_999, 2, 0): 1,
    }


def test_handles_null_ids_duplicate_rows_and_clashing_columns(spark):
    rows = [
        (None, "a b"),
        (5, "A b"),
        (5, "A b"),
        (5, "c"),
        (None, "d"),
        (8, None),
        (8, None),
    ]
    documents = support.with_clashing_columns(table(spark, rows))
    linked = link_near_duplicates(documents)
    deduplicated = deduplicate_by_similarity(documents)
    expected = {
        (None, 1, 5, 2): 1,
        (5, 1, 5, 2): 2,
        (5, 1, 5, 0): 1,
        (None, 1, None, 0): 1,
        (8, 0, 8, 0): 2,
    }
    assert collect_row_counts(linked, *RESULT_COLUMNS) == expected
    assert collect_row_counts(deduplicated, "doc_id", "text") == {
        (5, "A b"): 1,
        (5, "c"): 1,
        (None, "d"): 1,
        (8, None): 2,
    }
    assert deduplicated.columns == documents.columns
    support.assert_preserves_clashing_columns(linked)


def test_handles_empty_input(spark):
    assert link_near_duplicates(table(spark, [])).collect() == []


def test_connected_components_handles_long_paths(spark):
    nodes = random.Random(1).sample(range(1000), 120)
    paths = [nodes[:90], nodes[90:]]
    edges = table(
        spark,
        [edge for path in paths for edge in zip(path, path[1:])],
        "node long, other long",
    )
    with Scratch(spark) as scratch:
        roots = dict(connected_components(edges, scratch).collect())
    assert roots == {
        node: min(path) for path in paths for node in path if node != min(path)
    }
