"""A compression-based text quality classifier.

One Zstandard dictionary is trained on good text and one on bad. Each document is compressed with
both, and a logistic curve maps the size difference per input byte to a probability. Scoring takes
a single pass over the texts and needs no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession

from rosterlake.llm.arrays import build_struct_array
from rosterlake.llm.labelled import LabelledSample, draw_sample
from rosterlake.llm.model_files import load_arrays, save_arrays
from rosterlake.llm.words import byte_sizes, map_texts

# Compress in blocks, or a long text would match its own content rather than the dictionary.
BLOCK_BYTES = 1024

# Short texts give noisy scores, so smooth each with a prior of this many bytes of typical good text.
PRIOR_BYTES = 200

_COMPRESSION_LEVEL = 3
_NUM_FOLDS = 4
_RIDGE_PENALTY = 0.05
_MIN_TRAINING_BYTES = 16 * BLOCK_BYTES
_PREDICTION_SCHEMA = (
    "score DOUBLE, difference DOUBLE, bytes_as_good BIGINT, bytes_as_bad BIGINT"
)


class CompressionSizes(NamedTuple):
    """Text sizes in bytes, uncompressed and compressed with each dictionary."""

    plain: np.ndarray
    as_bad: np.ndarray
    as_good: np.ndarray

    def difference(self, prior: float = 0.0) -> np.ndarray:
        """Return the good dictionary's savings per input byte, smoothed towards ``prior``."""
        return (self.as_bad - self.as_good + prior * PRIOR_BYTES) / (
            self.plain + PRIOR_BYTES
        )


class CalibrationCurve(NamedTuple):
    """The median difference of good text (``typical``) and the logistic regression coefficients."""

    typical: float
    intercept: float
    slope: float


class CompressionDictionaries(NamedTuple):
    """The raw bytes of the two Zstandard dictionaries."""

    bad: bytes
    good: bytes

    def measure(self, texts: pa.Array) -> CompressionSizes:
        blocks_by_text = _split_into_blocks(texts)
        return CompressionSizes(
            byte_sizes(texts),
            *(
                _compute_compressed_sizes(blocks_by_text, dictionary)
                for dictionary in self
            ),
        )


@dataclass(frozen=True)
class CompressionClassifier:
    """A pair of compression dictionaries and a curve that calibrates their size difference."""

    dictionaries: CompressionDictionaries
    curve: CalibrationCurve

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        sample_bytes: int = 2 << 20,
        dictionary_bytes: int = 110 << 10,
    ) -> Self:
        """Train on at most ``sample_bytes`` each of good (``label`` 1) and bad (0) documents.

        The calibration curve is fitted on out-of-fold sizes. If either class has no examples,
        the curve is constant at the smoothed positive rate.
        """
        sample = draw_sample(docs, labels, sample_bytes)
        classes = sample.negatives, sample.positives
        dictionaries = CompressionDictionaries(
            *(_train_dictionary(texts, dictionary_bytes) for texts in classes)
        )
        if min(map(len, classes)) == 0:
            log_odds = np.log(sample.positive_share / (1 - sample.positive_share))
            return cls(dictionaries, CalibrationCurve(0, log_odds, 0))
        sizes, is_good = _compute_out_of_fold_sizes(sample, dictionary_bytes)
        return cls(
            dictionaries, _calibrate(sizes, is_good, np.take(sample.weights, is_good))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by ``save``."""
        dictionaries, curve = (
            array.to_pylist() for array in load_arrays(spark, path).values()
        )
        return cls(CompressionDictionaries(*dictionaries), CalibrationCurve(*curve))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new ``path``. Its dictionaries contain verbatim training text."""
        save_arrays(
            spark,
            path,
            dictionaries=self.dictionaries,
            curve=np.array(self.curve, float),
        )

    def judge(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (the probability of good quality) and its input metrics.

        Null or empty text gets sizes of zero, and the difference and score of typical good text.
        """
        return map_texts(
            partial(_score_texts, self.dictionaries, self.curve),
            text,
            _PREDICTION_SCHEMA,
        )


def _score_texts(
    dictionaries: CompressionDictionaries, curve: CalibrationCurve, texts: pa.Array
) -> pa.Array:
    sizes = dictionaries.measure(texts)
    difference = sizes.difference(curve.typical)
    return build_struct_array(
        score=_sigmoid(curve.intercept + curve.slope * difference),
        difference=difference,
        bytes_as_good=sizes.as_good,
        bytes_as_bad=sizes.as_bad,
    )


def _split_into_blocks(texts: pa.Array) -> list[list[bytes]]:
    return [
        [
            text[start : start + BLOCK_BYTES]
            for start in range(0, len(text), BLOCK_BYTES)
        ]
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    ]


def _train_dictionary(texts: pa.Array, dictionary_bytes: int) -> bytes:
    """Train a Zstandard dictionary, falling back to the raw text if there is too little data."""
    blocks = [
        block for text_blocks in _split_into_blocks(texts) for block in text_blocks
    ]
    if sum(map(len, blocks)) < _MIN_TRAINING_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        dictionary_bytes, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _compute_compressed_sizes(
    blocks_by_text: list[list[bytes]], dictionary: bytes
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL,
        zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    ).compress
    return np.array(
        [sum(len(compress(block)) for block in blocks) for blocks in blocks_by_text],
        np.int64,
    )


def _compute_out_of_fold_sizes(
    sample: LabelledSample, dictionary_bytes: int
) -> tuple[CompressionSizes, np.ndarray]:
    """Return each sampled text's sizes and label, using dictionaries trained on the other folds."""
    classes = (sample.negatives, sample.positives)
    sizes = []
    labels = []
    for fold in range(_NUM_FOLDS):
        holdout_masks = [
            np.arange(len(texts)) % _NUM_FOLDS == fold for texts in classes
        ]
        dictionaries = CompressionDictionaries(
            *(
                _train_dictionary(t.filter(~mask), dictionary_bytes)
                for t, mask in zip(classes, holdout_masks)
            )
        )
        for label, (texts, mask) in enumerate(zip(classes, holdout_masks)):
            sizes.append(dictionaries.measure(texts.filter(mask)))
            labels.append(np.full(mask.sum(), label))
    return CompressionSizes(*np.hstack(sizes)), np.concatenate(labels)


def _calibrate(
    sizes: CompressionSizes, labels: np.ndarray, weights: np.ndarray
) -> CalibrationCurve:
    """Fit a logistic regression using Newton's method.

    A small ridge penalty keeps the coefficients finite when the classes are perfectly separable.
    """
    prior = np.median(sizes.difference()[labels == 1])
    features = np.column_stack([np.ones(len(labels)), sizes.difference(prior)])
    ridge = np.diag([0, _RIDGE_PENALTY * features[:, 1].var() + 1e-9])
    coefs = np.zeros(2)
    for _ in range(30):
        probs = _sigmoid(features @ coefs)
        hessian = features.T * (weights * probs * (1 - probs)) @ features + ridge
        coefs += np.linalg.pinv(hessian) @ (
            features.T @ (weights * (labels - probs)) - ridge @ coefs
        )
    return CalibrationCurve(prior, *coefs)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
