from rosterlake.plans.catalog import FACT_TABLE
from rosterlake.plans.erasure import erase_people
from rosterlake.plans.refresh import refresh_analytics
from rosterlake.sources.layer import Layer
from rosterlake.warehouse.star import fact_employee_monthly
from tests.support import assert_same_rows
from tests.volume.support import measure_shuffle_records


def test_erasure_skips_joins_when_fact_table_is_up_to_date(spark, chain, tmp_path):
    root = str(tmp_path)
    layer = Layer(spark, root)
    for name, df in chain.all_staged().items():
        layer.publish(name, df)
    refresh_analytics(spark, root, root, tables=[FACT_TABLE])

    shuffle_records = measure_shuffle_records(
        spark, lambda: erase_people(spark, chain.changes, root, root)
    )
    assert shuffle_records < chain.reviews.count()
    sources = map(layer.read, ("monthly_performance", "role_kpis", "employees"))
    assert_same_rows(layer.read(FACT_TABLE, "csv"), fact_employee_monthly(*sources))
    (entry,) = refresh_analytics(spark, root, root, tables=[FACT_TABLE], resume=True)
    assert (entry.row_count, entry.rebuilt) == (299 * 24, False)
