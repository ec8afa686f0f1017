import pytest

from rosterlake.llm.exclusion import anti_join_exclusions
from rosterlake.session import temporary_settings
from rosterlake.sources.workspace import store
from tests.llm.support import NO_BROADCASTS
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "max_words", [1 << 20, 20, 1], ids=["roomy", "crowded", "full"]
)
def test_prefilter_size_does_not_affect_anti_join_result(spark, monkeypatch, max_words):
    monkeypatch.setattr("rosterlake.llm.exclusion._MAX_SIEVE_WORDS", max_words)
    docs = store(spark.range(6000).selectExpr("nullif(id % 3000, 0) AS word"))
    exclusions = store(docs.filter("ifnull(word, 0) % 6 = 0"))
    with temporary_settings(spark, NO_BROADCASTS):
        remaining = anti_join_exclusions(docs, exclusions, "word")
        assert_same_rows(
            remaining, [(number,) for number in range(3000) if number % 6] * 2
        )
