"""Build a training data mix from raw documents in five stages.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Stages select the ``documents`` columns and
drop any others. Null text is treated as empty, rows with null or duplicate ids are evaluated on
their own text, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlake.errors import IncompleteTableError
from rosterlake.llm import corpus, mixing
from rosterlake.llm.corpus import DOCUMENT_COLUMNS, read_table
from rosterlake.llm.decontamination import drop_contaminated
from rosterlake.llm.quality_rules import apply_quality_rules
from rosterlake.llm.simhash import drop_near_duplicates
from rosterlake.session import build_session
from rosterlake.sources.filesystem import Folder
from rosterlake.sources.workspace import resolve_output_folder, save


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Empty documents are kept."""
    classifier = corpus.train_toxicity(read_table(spark, sf_dir, "documents"), sf_dir)
    return docs.select(*DOCUMENT_COLUMNS).filter(
        classifier.tag()["score"] < corpus.TOXICITY_THRESHOLD
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip boilerplate and drop empty, short, repetitive and boilerplate-heavy documents.

    ``source`` is used as the host. ``n_chars`` is recomputed when words are removed.
    """
    passed_df = apply_quality_rules(
        docs.select(*DOCUMENT_COLUMNS), host="source"
    ).filter("kept")
    n_chars = F.expr("if(removed_words > 0, length(clean_text), n_chars)")
    cleaned_df = passed_df.withColumns(
        {"text": F.col("clean_text"), "n_chars": n_chars}
    )
    return cleaned_df.select(*DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, returning one row per document and ``epoch``."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return mixing.mix(docs, mixing.assign_cyclic_weights(docs, corpus.SOURCE_WEIGHTS))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    start_at: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each output as Parquet for the next stage to read.

    ``start_at`` names the stage to resume from, e.g. after an interruption or a benchmark update.
    Its input is the previous stage's output, saved in ``output_dir`` by an earlier run.

    Raises:
        IncompleteTableError: The previous stage's output is missing or incomplete.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    stage_names = [name for name, _ in STAGES]
    start_index = stage_names.index(start_at) if start_at else 0
    if start_index == 0:
        docs = read_table(spark, sf_dir, "documents")
    elif Folder(spark, output_dir).has(
        f"{stage_names[start_index - 1]}.parquet/_SUCCESS"
    ):
        docs = read_table(spark, output_dir, stage_names[start_index - 1])
    else:
        raise IncompleteTableError(
            f"{output_dir} holds no whole result of {stage_names[start_index - 1]}"
        )
    for name, stage in STAGES[start_index:]:
        docs = save(stage(spark, docs, sf_dir), name, output_dir)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents, labels and benchmark")
    parser.add_argument("output_dir", help="gets one Parquet table per stage")
    parser.add_argument(
        "--start-at", choices=dict(STAGES), help="keep the stages before this one"
    )
    arguments = parser.parse_args(argv)
    spark = spark or build_session()
    run(spark, arguments.data_dir, arguments.output_dir, arguments.start_at)
    for name, _ in STAGES:
        print(
            f"{name:<16} {read_table(spark, arguments.output_dir, name).count():>15,} rows"
        )


if __name__ == "__main__":
    main()
