"""Language identification using averaged hashed subword embeddings, with a calibrated rejection threshold."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    struct,
    substring,
    xxhash64,
)

from kerbstone.llm.corpus import text_or_empty, with_result_fields
from kerbstone.llm.kernels.ragged import Ragged, slice_batches
from kerbstone.llm.kernels.subwords import Calibration, Network, SubwordExtractor
from kerbstone.operators.execution import checkpoint_with_stats
from kerbstone.operators.joins import skew_aware_join

UNDETERMINED = "und"
SLICE_BYTES = 1 << 18
# Training passage lengths in characters. Mixing lengths ensures that training and calibration cover short texts.
PASSAGE_CHARS = (16, 32, 64, 128, 256)
CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and prediction acceptance thresholds.

    ``max_examples`` limits the labelled passages collected to the driver; each has at most 256 characters.

    A prediction is accepted if its calibrated probability reaches both ``min_confidence`` and the threshold
    that achieves ``precision`` on held-out passages. Softmax picks a language even for an unseen script,
    so the fraction of subwords seen in training must also be at least ``min_familiar``.
    """

    max_examples: int = 40_000
    bucket_bits: int = 17
    dimensions: int = 16
    steps: int = 2_000
    batch_size: int = 16
    rate: float = 2.0
    seed: int = 0
    precision: float = 0.9
    min_confidence: float = 0.5
    min_familiar: float = 0.5


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: Network | None
    calibration: Calibration
    training: TrainingConfig

    def verdicts(self, texts: Ragged) -> pa.Array:
        label_ids = np.full(len(texts.lengths), len(self.languages))
        scores = np.zeros(len(texts.lengths))
        is_scorable = (texts.lengths > 0) & bool(self.languages)
        accepted = is_scorable.copy()
        if is_scorable.any():
            probabilities = self.calibration.probabilities(
                self.network.logits(texts), texts.lengths
            )[is_scorable]
            label_ids[is_scorable], scores[is_scorable] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
            accepted &= scores >= max(
                self.calibration.threshold, self.training.min_confidence
            )
            accepted &= (
                self.network.familiar_shares(texts) >= self.training.min_familiar
            )
        predictions = pa.array([*self.languages, UNDETERMINED]).take(label_ids)
        return pa.StructArray.from_arrays(
            [predictions, scores, accepted], ["lang_pred", "score", "accepted"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    label_col: str = "lang",
    config: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``label_col``, ignoring rows with no label or no letters.

    The result is independent of row order and partitioning.
    """
    sample = _sample_passages(labelled_df, label_col, config.max_examples)
    extractor = SubwordExtractor(config.bucket_bits)
    sample = (
        sample.filter(_map_passages(sample, extractor, attrgetter("lengths")) > 0)
        if len(sample)
        else sample
    )
    if not len(sample):
        return LanguageModel((), None, Calibration(), config)

    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    is_held_out = sample["fold"].to_numpy() == 0
    is_held_out &= np.isin(labels, labels[~is_held_out])
    network = _train(
        sample["passage"].filter(~is_held_out).combine_chunks(),
        labels[~is_held_out],
        extractor,
        config,
    )
    if not len(held_out := sample.filter(is_held_out)):
        return LanguageModel(tuple(languages), network, Calibration(), config)
    logits, lengths = (
        _map_passages(held_out, extractor, func)
        for func in (network.logits, attrgetter("lengths"))
    )
    calibration = Calibration.fit(
        logits, lengths, labels[is_held_out], config.precision
    )
    return LanguageModel(tuple(languages), network, calibration, config)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``accepted``, using only the full text.

    Texts that are null or have no letters are labelled ``und`` with score 0 and rejected, as are all texts
    if the model is untrained. Ties resolve to the language that sorts first. Rows are classified
    independently, regardless of id, and without a shuffle.
    """

    @arrow_udf("lang_pred string, score double, accepted boolean")
    def predict_languages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        extractor = SubwordExtractor(model.training.bucket_bits)
        for texts in slice_batches(batches, SLICE_BYTES):
            yield model.verdicts(extractor.buckets(texts))

    df = documents.select(
        make_valid_utf8(text_or_empty()).alias("text"), struct("*").alias("row")
    )
    # Mark the UDF as nondeterministic so that filtering on the prediction does not make Spark evaluate it twice.
    return with_result_fields(df, predict_languages.asNondeterministic()("text"))


def _train(
    passages: pa.Array,
    labels: np.ndarray,
    extractor: SubwordExtractor,
    config: TrainingConfig,
) -> Network:
    """Run stochastic gradient descent with class-balanced sampling and linear learning rate decay to zero."""
    rng = np.random.default_rng(config.seed)
    sample_weights = 1 / np.bincount(labels)[labels]
    network = Network.untrained(
        1 << config.bucket_bits, config.dimensions, labels.max() + 1, rng
    )
    batches = rng.choice(
        len(labels),
        (config.steps, config.batch_size),
        p=sample_weights / sample_weights.sum(),
    )
    for batch, learning_rate in zip(
        batches, np.linspace(config.rate, 0, config.steps, endpoint=False).tolist()
    ):
        network.descend(
            extractor.buckets(passages.take(batch)), labels[batch], learning_rate
        )
    return network


def _map_passages(
    sample: pa.Table, extractor: SubwordExtractor, func: Callable[[Ragged], np.ndarray]
) -> np.ndarray:
    """Apply ``func`` to the subwords one slice at a time, since they use twelve times the memory of their text."""
    slices = slice_batches(sample["passage"].chunks, SLICE_BYTES)
    return np.concatenate([func(extractor.buckets(texts)) for texts in slices])


def _sample_passages(labelled_df: DataFrame, label_col: str, limit: int) -> pa.Table:
    """Sample up to ``limit`` passages at hash-based offsets, roughly balanced across labels.

    Passages from the same text or its duplicates are assigned the same ``fold``.
    """
    df = labelled_df.select(
        col(label_col).cast("string").alias("label"),
        make_valid_utf8("text").alias("text"),
    )
    df = df.where("label is not null and text != ''").withColumn(
        "hash", xxhash64("text")
    )
    df = df.withColumn(
        "width", lit(list(PASSAGE_CHARS))[pmod(F.hash("hash"), len(PASSAGE_CHARS))]
    )
    label_counts = checkpoint_with_stats(df.groupBy("label").count())
    df = skew_aware_join(df, label_counts, ["label"]).withColumn(
        "quota", lit(limit / max(label_counts.rows, 1)) / col("count")
    )

    # Stochastically round each text's quota, and cap it at the number of passages needed to cover the text.
    rounding_noise = pmod(xxhash64("hash"), 1 << 52) / (1 << 52)
    num_passages = least(
        floor(col("quota") + rounding_noise), ceil(length("text") / col("width"))
    )
    df = df.withColumn("draws", num_passages).where("draws > 0")
    df = df.withColumn("number", explode(sequence(lit(1), "draws")))
    sample_hash = xxhash64("hash", "number")
    start = (
        pmod(sample_hash, greatest(length("text") - col("width") + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    passages = df.select(
        sample_hash.alias("draw"),
        "label",
        substring("text", start, "width").alias("passage"),
        pmod("hash", CALIBRATION_FOLDS).alias("fold"),
    )
    return passages.distinct().orderBy("draw", "label").limit(limit).toArrow()
