"""Logistic regression with mean imputation, and exact area under the ROC curve (AUC)."""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlake.functions.numbers import round_half_even
from rosterlake.operators.keyed import drop_nulls
from rosterlake.operators.ranking import magnitude_bucket, with_positions

# L2 penalty, divided by the row count: stabilises fits on hundreds of rows, negligible on millions.
_PRIOR_STRENGTH = 10.0

# Further digits are nondeterministic because they depend on task completion order.
_PROBABILITY_PLACES = 6


def train(examples: DataFrame, features: Sequence[str]) -> PipelineModel:
    """Fit a logistic regression for the boolean ``outcome``, imputing nulls with training means.

    One example with all-null features is added per class, as in Laplace smoothing, so that a model
    can be fitted even if the training data is empty or contains only one class.
    """
    pseudo_rows = examples.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label"
    )
    train_df = examples.selectExpr(*features, "double(outcome) AS label")
    train_df = train_df.unionByName(pseudo_rows, allowMissingColumns=True)
    row_count, *means = train_df.agg(F.count("*"), *map(F.avg, features)).first()

    imputed_columns = {
        f"{name}_filled": f"coalesce({name}, {mean or 0.0!r}D)"
        for name, mean in zip(features, means)
    }
    select_list = ", ".join(
        f"{expr} AS {name}" for name, expr in imputed_columns.items()
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(imputed_columns), outputCol="features"),
    ]
    regression = LogisticRegression(
        regParam=_PRIOR_STRENGTH / row_count, probabilityCol="chances"
    )
    return PipelineModel(
        [*stages, regression.fit(PipelineModel(stages).transform(train_df))]
    )


def predict(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted positive-class probability as ``output_col``."""
    probability = round_half_even(
        vector_to_array(F.col("chances"))[1], _PROBABILITY_PLACES
    )
    return model.transform(df).select(*df.columns, probability.alias(output_col))


def area_under_roc(df: DataFrame, scores: Mapping[str, Column]) -> DataFrame:
    """Compute the exact ROC AUC of each ``scorer`` against the boolean ``outcome``.

    Rows with any null score are dropped so that all scorers are evaluated on the same rows. The
    AUC is derived from the rank sum of the positives (Mann-Whitney U), using mean ranks for ties.
    """
    scored = df.select(
        "outcome", *(score.alias(name) for name, score in scores.items())
    )
    score_counts = (
        drop_nulls(scored, *scores)
        .unpivot("outcome", list(scores), "scorer", "score")
        .groupBy("scorer", "score")
        .agg(F.count("*").alias("ties"), F.count_if("outcome").alias("hits"))
    )
    return (
        with_positions(
            score_counts,
            ["scorer"],
            magnitude_bucket("score"),
            ["score"],
            F.col("ties"),
        )
        .groupBy("scorer")
        .agg(
            F.expr("sum(hits) AS positives"),
            F.expr("sum(ties - hits) AS negatives"),
            F.expr("sum(hits * (rows_before + (ties + 1) / 2)) AS rank_sum"),
        )
        .selectExpr(
            "scorer",
            "positives",
            "negatives",
            "try_divide(try_divide(rank_sum, positives) - (positives + 1) / 2, negatives) AS auc",
        )
    )
