"""Tests that models score identically after save and load. The toxic example is synthetic."""

import pytest
from pyspark.errors import AnalysisException

from rosterlake.llm.compression import CompressionClassifier
from rosterlake.llm.suffix_tree import SuffixTreeModel
from rosterlake.llm.toxicity import ToxicityTagger
from rosterlake.operators.summaries import create_local_dataframe
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import assert_same_rows

TEXTS = [
    f"{random_text(n, 80)} {'you zorblat' * (n % 5 == 0)} {random_text(n + 500, 9)}"
    for n in range(100)
]


@pytest.fixture(params=[TEXTS, []], ids=["trained", "empty"])
def training(request, spark):
    return documents(spark, request.param)


@pytest.fixture
def unseen(spark):
    return documents(
        spark, [*EDGE_CASE_TEXTS, "Zorblat, you zorblat!", random_text(900, 300)]
    )


@pytest.mark.parametrize(
    ("train", "verdict"),
    [
        (ToxicityTagger.from_documents, ToxicityTagger.tag),
        (CompressionClassifier.fit, CompressionClassifier.judge),
    ],
)
def test_classifier_save_load_round_trip(
    spark, training, unseen, tmp_path, train, verdict
):
    labels = create_local_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(100)], "doc_id INT, label INT"
    )
    model = train(training, labels)
    path = str(tmp_path / "model")
    model.save(spark, path)
    prediction_pairs = unseen.select(
        verdict(model), verdict(type(model).load(spark, path))
    ).collect()
    assert all(before == after for before, after in prediction_pairs)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(spark, path)


def test_suffix_tree_save_load_round_trip(spark, training, unseen, tmp_path):
    model = SuffixTreeModel.fit(training)
    model.save(spark, str(tmp_path))
    loaded = SuffixTreeModel.load(spark, str(tmp_path))
    assert_same_rows(loaded.score(unseen), model.score(unseen))
