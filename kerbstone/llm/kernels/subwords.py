"""A fastText-style classifier over mean-pooled hashed subword embeddings (Joulin et al., "Bag of Tricks", 2016)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbstone.llm.kernels.characters import LETTER, CharacterClasses, decode_utf8
from kerbstone.llm.kernels.ragged import Ragged

# The 32-bit FNV prime, and 2 ** 32 divided by the golden ratio.
FNV_PRIME = np.uint32(16777619)
GOLDEN_RATIO_32 = np.uint32(0x9E3779B1)
CHUNK_ROWS = 1 << 15


class SubwordExtractor:
    """Extracts three hashed character n-grams per letter (n = 2, 3, 4), each starting at the preceding character.

    Non-letters are treated as word boundaries, and no n-gram extends past a boundary.
    """

    def __init__(self, bucket_bits: int):
        self._shift = np.uint32(32 - bucket_bits)
        self._classes = CharacterClasses()

    def buckets(self, texts: pa.Array) -> Ragged:
        (code_points, bounds), _ = decode_utf8(Ragged.of_binary(pc.utf8_lower(texts)))
        letters = (code_points * (self._classes.of(code_points) == LETTER)).astype(
            np.uint32
        )
        letters = np.append(np.insert(letters, bounds, 0), np.zeros(2, np.uint32))
        previous = letters[:-3]
        current = letters[1:-2]
        next1 = letters[2:-1]
        next2 = letters[3:]
        letter_idx = np.flatnonzero(current)

        hashes = np.empty((len(letter_idx), 3), np.uint32)
        running_hash = previous * GOLDEN_RATIO_32
        for i, chars in enumerate((current, next1, next2 * (next1 != 0))):
            running_hash = (running_hash ^ chars) * FNV_PRIME
            hashes[:, i] = running_hash[letter_idx]
        text_bounds = np.searchsorted(letter_idx, bounds + np.arange(len(bounds)))
        return Ragged(
            (hashes * GOLDEN_RATIO_32 >> self._shift).ravel(), 3 * text_bounds
        )


@dataclass(frozen=True)
class Network:
    embeddings: np.ndarray
    weights: np.ndarray
    trained: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_buckets: int,
        embedding_dim: int,
        num_classes: int,
        rng: np.random.Generator,
    ) -> "Network":
        """Create a network with zero-initialized embeddings, so unseen subwords do not favor any class."""
        weights = rng.normal(
            0, embedding_dim**-0.5, (embedding_dim, num_classes)
        ).astype(np.float32)
        return cls(
            np.zeros((num_buckets, embedding_dim), np.float32),
            weights,
            np.zeros(num_buckets, bool),
        )

    def descend(self, batch: Ragged, labels: np.ndarray, learning_rate: float) -> None:
        """Run one gradient descent step on the cross-entropy loss of a mini-batch."""
        bucket_ids, columns = np.unique(batch.values, return_inverse=True)
        flat_idx = (
            np.repeat(np.arange(len(labels)) * len(bucket_ids), batch.lengths) + columns
        )
        counts = np.bincount(flat_idx, minlength=len(labels) * len(bucket_ids)).reshape(
            len(labels), -1
        )
        frequencies = (counts / batch.lengths[:, None]).astype(np.float32)
        hidden = frequencies @ self.embeddings[bucket_ids]
        grad_logits = softmax(hidden @ self.weights)
        grad_logits[np.arange(len(labels)), labels] -= 1
        self.embeddings[bucket_ids] -= (
            learning_rate * frequencies.T @ (grad_logits @ self.weights.T)
        )
        self.trained[bucket_ids] = True
        self.weights[:] -= learning_rate / len(labels) * hidden.T @ grad_logits

    def logits(self, features: Ragged) -> np.ndarray:
        sums = np.zeros((len(features.lengths), self.embeddings.shape[1]))
        ones = np.ones(CHUNK_ROWS, np.float32)
        for total, buckets in zip(sums, features.rows()):
            for start in range(0, len(buckets), CHUNK_ROWS):
                vectors = self.embeddings.take(
                    buckets[start : start + CHUNK_ROWS], axis=0
                )
                total += ones[: len(vectors)] @ vectors
        return sums / np.maximum(features.lengths, 1)[:, None] @ self.weights

    def familiar_shares(self, features: Ragged) -> np.ndarray:
        is_trained = Ragged(self.trained.take(features.values), features.bounds)
        return np.array(
            [np.count_nonzero(row) for row in is_trained.rows()]
        ) / np.maximum(features.lengths, 1)


@dataclass(frozen=True)
class Calibration:
    """Temperature scaling parameters and the minimum probability for accepting a prediction.

    Mean pooling ignores how many subwords support a prediction, so the logits of a text with ``n`` subwords
    are also scaled by the shrinkage factor ``n / (n + half_evidence)``.
    """

    sharpness: float = 1.0
    half_evidence: float = 0.0
    threshold: float = 0.0

    @classmethod
    def fit(
        cls,
        logits: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        min_precision: float,
    ) -> "Calibration":
        """Minimize log loss on held-out examples, then choose the lowest threshold that meets ``min_precision``."""
        # Platt's label smoothing stops a perfectly classified held-out set from driving every confidence to 1.
        targets = np.full(logits.shape, 1 / (len(labels) + logits.shape[1]))
        targets[np.arange(len(labels)), labels] *= len(labels) + 1
        candidates = [
            cls(2.0**power, shrinkage)
            for power in np.arange(-3, 4.1, 0.5)
            for shrinkage in (0, 10, 30, 100, 300)
        ]
        best = min(
            candidates,
            key=lambda c: -np.sum(
                targets * np.log(c.probabilities(logits, lengths) + 1e-300)
            ),
        )

        scores = best.probabilities(logits, lengths).max(axis=1)
        desc_order = np.argsort(-scores)
        precision_at_k = np.cumsum(
            (logits.argmax(axis=1) == labels)[desc_order]
        ) / np.arange(1, len(labels) + 1)
        num_accepted = (
            np.flatnonzero(precision_at_k >= min_precision).max(initial=-1) + 1
        )
        threshold = (
            0.0
            if num_accepted == len(labels)
            else np.nextafter(scores[desc_order[num_accepted]], 2)
        )
        return cls(best.sharpness, best.half_evidence, float(threshold))

    def probabilities(self, logits: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return softmax(
            logits
            * (self.sharpness * lengths / np.maximum(lengths + self.half_evidence, 1))[
                :, None
            ]
        )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
