"""Read corpus tables from a data directory and train models on their labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.llm.compression import CompressionClassifier
from rosterlake.llm.toxicity import ToxicityTagger

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Each model's holdout set, as (number of folds, index of the held-out fold).
QUALITY_FOLD = (5, 0)
LANGUAGE_MODEL_FOLD = (5, 1)
TOXICITY_FOLD = (3, 1)

# Minimum scores (inclusive) for classifying a document as good quality or as toxic.
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# Weights assigned cyclically to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(fold: tuple[int, int]) -> Column:
    """Return whether ``doc_id``, cast to string, hashes (CRC-32) to the fold. False for null."""
    n_folds, fold_index = fold
    return F.expr(f"crc32(string(doc_id)) % {n_folds} <=> {fold_index}")


def train_quality(docs: DataFrame, data_dir: str) -> CompressionClassifier:
    """Train a quality classifier on the labelled documents outside the holdout set."""
    return CompressionClassifier.fit(
        docs, _read_training_labels(docs, data_dir, "quality", QUALITY_FOLD)
    )


def train_toxicity(docs: DataFrame, data_dir: str) -> ToxicityTagger:
    """Train a toxicity tagger on the labelled documents outside the holdout set."""
    return ToxicityTagger.from_documents(
        docs, _read_training_labels(docs, data_dir, "toxic", TOXICITY_FOLD)
    )


def _read_training_labels(
    docs: DataFrame, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = read_table(docs.sparkSession, data_dir, "labels").filter(~held_out(fold))
    return labels.select("doc_id", F.col(label_col).alias("label"))
