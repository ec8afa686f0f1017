"""Draw a size-limited sample of labelled texts for training classifiers."""

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlake.operators.keyed import union_all
from rosterlake.sources.workspace import store

MAX_TEXTS_PER_CLASS = 5000


class LabelledSample(NamedTuple):
    """Distinct, untruncated texts per class, and the positive rate across all labelled texts."""

    negatives: pa.Array
    positives: pa.Array
    positive_share: float

    @property
    def weights(self) -> tuple[float, float]:
        """Negative and positive sample weights that restore the class priors, with a mean of 1."""
        counts = len(self.negatives), len(self.positives)
        priors = 1 - self.positive_share, self.positive_share
        return tuple(
            prior * sum(counts) / max(count, 1) for prior, count in zip(priors, counts)
        )


def draw_sample(
    docs: DataFrame, labels: DataFrame, bytes_per_class: int
) -> LabelledSample:
    """Sample up to ``bytes_per_class`` bytes and ``MAX_TEXTS_PER_CLASS`` texts per label (0 or 1).

    ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``label``) are joined on id. Other
    labels, null ids and empty texts are ignored, and duplicates count once. Texts are selected in
    hash order, so the sample is independent of ids and partitioning, and no text is shuffled.
    A text that would exceed the byte budget is skipped, never truncated.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("draw"))
    labelled = store(
        texts.select("doc_id", "draw", F.octet_length("text").alias("size"))
        .join(labels.select("doc_id", F.col("label").cast("int")), "doc_id")
        .filter("label IN (0, 1) AND size > 0")
        .select("label", "draw", "size")
        .distinct()
    )
    n_positive, n_total = labelled.agg(
        F.expr("count_if(label = 1)"), F.count("*")
    ).first()
    candidates = union_all(
        labelled.filter(F.col("label") == label)
        .orderBy("draw")
        .limit(MAX_TEXTS_PER_CLASS)
        for label in (0, 1)
    )

    sampled_hashes = ([], [])
    remaining_bytes = [bytes_per_class] * 2
    for label, text_hash, size in sorted(candidates.collect()):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            sampled_hashes[label].append(text_hash)
    is_sampled = f"draw IN ({', '.join(map(str, sampled_hashes[0] + sampled_hashes[1])) or 'NULL'})"
    text_by_hash = dict(
        texts.filter(is_sampled).select("draw", "text").distinct().collect()
    )
    class_texts = (
        pa.array([text_by_hash[h] for h in hashes], pa.string())
        for hashes in sampled_hashes
    )
    return LabelledSample(
        *class_texts, positive_share=(n_positive + 0.5) / (n_total + 1)
    )
