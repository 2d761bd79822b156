"""Small synthetic corpora and naive reference implementations for testing the operators."""

import base64
import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence
from fractions import Fraction
from functools import cache
from pathlib import Path

import numpy as np
import tiktoken
import tokenizers
import xxhash
from pyspark.sql import DataFrame, SparkSession

from kerbstone.llm.vocabulary import get_tokenizer_path
from kerbstone.operators.execution import create_local_dataframe

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Names that the operators use for intermediate or output columns.
CLASHING_COLUMNS = "row count hash length size digest anchor shard kept result block weight batch score a.b _word".split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'mine' as `{name}`" for name in CLASHING_COLUMNS])


def assert_preserves_clashing_columns(
    result: DataFrame, replaced: Sequence[str] = ()
) -> None:
    rows = result.toArrow().to_pylist()
    assert rows and len(set(result.columns)) == len(result.columns)
    assert all(
        (row[name] == "mine") != (name in replaced)
        for row in rows
        for name in CLASHING_COLUMNS
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    return Counter(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def random_text(
    seed: int, num_words: int, alphabet: str = string.ascii_lowercase
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def unpack_token_ids(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@cache
def make_tiktoken_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    lines = [
        line.split()
        for line in Path(get_tokenizer_path(name)).read_bytes().splitlines()
    ]
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def make_huggingface_tokenizer() -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return tokenizer


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard_components(
    texts: dict[int, str | None], width: int, similarity: str
) -> Counter:
    """Return (doc ID, shingle count, component ID, link count) for each text by comparing all pairs."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    threshold = Fraction(similarity)
    adjacency = {
        doc_id: {
            other_id
            for other_id, b in shingle_sets.items()
            if other_id != doc_id and a and len(a & b) >= threshold * len(a | b)
        }
        for doc_id, a in shingle_sets.items()
    }
    components: dict[int, int] = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in components:
                components[doc_id] = root_id
                stack += adjacency[doc_id]
    return Counter(
        (doc_id, len(shingle_sets[doc_id]), components[doc_id], len(adjacency[doc_id]))
        for doc_id in shingle_sets
    )


def brute_force_substring_dedup(
    texts: dict[int, str | None], window: int, keep_first: bool
) -> Counter:
    """Return (doc ID, removed span count, remaining bytes) for each text by enumerating every window."""
    contents = {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}
    windows = [
        (doc_id, start)
        for doc_id, data in contents.items()
        for start in range(len(data) - window + 1)
    ]
    occurrences: dict[bytes, list] = {}
    for doc_id, start in windows:
        occurrences.setdefault(contents[doc_id][start : start + window], []).append(
            (doc_id, start)
        )
    removal_masks = {doc_id: bytearray(len(data)) for doc_id, data in contents.items()}
    for positions in occurrences.values():
        for doc_id, start in positions[keep_first:] if len(positions) > 1 else []:
            removal_masks[doc_id][start : start + window] = b"\1" * window
    return Counter(
        (
            doc_id,
            len(re.findall(b"\1+", removal_masks[doc_id])),
            bytes(
                byte
                for byte, is_removed in zip(data, removal_masks[doc_id])
                if not is_removed
            ),
        )
        for doc_id, data in contents.items()
    )


def to_signed_int64(bits: int) -> int:
    return int.from_bytes(bits.to_bytes(8), signed=True)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def simhash(text: str | None) -> int:
    words = set((text or "").lower().split())
    weighted_hashes = [
        (xxhash.xxh64_intdigest(word.encode(), 42), min(len(word), 12))
        for word in words
    ]
    bit_scores = [
        sum(
            weight if word_hash >> bit & 1 else -weight
            for word_hash, weight in weighted_hashes
        )
        for bit in range(64)
    ]
    return to_signed_int64(
        sum(1 << bit for bit, score in enumerate(bit_scores) if score > 0)
    )


def make_overlapping_texts() -> dict[int, str | None]:
    """Build a corpus of exact duplicates, near-duplicates, texts sharing a passage and internally repetitive texts."""
    rng = random.Random(5)
    passage = random_text(0, 70)
    base = random_text(1, 400, "abcé漢")
    texts = [
        None,
        "",
        "short",
        base,
        base,
        "a" * 3000,
        "xy" * 150,
        random_text(2, 5) * 9,
        random_text(3, 60) * 2,
    ]
    texts += [
        base[:position] + "!" + base[position + 1 :]
        for position in rng.sample(range(len(base)), 8)
    ]
    texts += [
        random_text(seed, rng.randint(0, 30), "ab")
        + passage
        + random_text(-seed, 9, "ab")
        for seed in range(10, 50)
    ]
    texts += [
        f"{delimiter}{random_text(size, 60)[:size]}{delimiter}"
        for size in (199, 200, 201)
        for delimiter in "<>"
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))
