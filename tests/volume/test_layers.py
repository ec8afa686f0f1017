from rosterlake.plans.catalog import FACT_TABLE
from rosterlake.plans.refresh import refresh_analytics
from rosterlake.sources.workspace import save
from tests.volume.support import measure_shuffle_records


def test_refresh_shuffles_reviews_and_kpis_once(spark, chain, no_broadcasts, tmp_path):
    root = str(tmp_path)
    for name, df in chain.all_staged().items():
        save(df, name, root)
    shuffle_records = measure_shuffle_records(
        spark, lambda: refresh_analytics(spark, root, root, tables=[FACT_TABLE])
    )
    assert shuffle_records < 2.2 * chain.reviews.count()
