import pyarrow.parquet as pq
import pytest

from rosterlake.dataset import EXPORT_DATE
from rosterlake.errors import MalformedExportError
from rosterlake.operators.joins import shuffle_reuse, with_salt
from rosterlake.plans.catalog import FACT_TABLE
from rosterlake.plans.refresh import refresh_analytics, refresh_staging
from rosterlake.session import temporary_settings
from rosterlake.sources.layer import Layer
from rosterlake.sources.layouts import EXPORTS
from rosterlake.sources.workspace import save
from rosterlake.warehouse.star import REVIEW_KEY, join_by_employee
from tests.volume.support import measure_shuffle_bytes


def test_resumed_refresh_does_not_rebuild_gzipped_fact_table(
    spark, chain, tmp_path, monkeypatch
):
    monkeypatch.setattr("rosterlake.sources.layer.PLAIN_CSV_BYTES", 100)
    root = str(tmp_path)
    for name, df in chain.all_staged().items():
        save(df, name, root)
    refresh_analytics(spark, root, root, tables=[FACT_TABLE])
    parts = set(tmp_path.glob(f"{FACT_TABLE}.csv/part-*.gz"))
    (entry,) = refresh_analytics(spark, root, root, tables=[FACT_TABLE], resume=True)
    assert parts and not entry.rebuilt
    assert set(tmp_path.glob(f"{FACT_TABLE}.csv/part-*")) == parts


def test_resumed_refresh_reads_only_changed_exports(spark, tmp_path, monkeypatch):
    export_path = tmp_path / "stores.csv"
    header = ",".join(EXPORTS["stores"].columns)
    export_path.write_text(f"{header}\nS1,,,,,,\n")

    def resume_refresh():
        dirs = str(tmp_path), str(tmp_path / "staging")
        (entry,) = refresh_staging(
            spark, *dirs, EXPORT_DATE, resume=True, tables=["stores"]
        )
        return entry.rebuilt, entry.row_count

    assert resume_refresh() == (True, 1)
    with monkeypatch.context() as patch:
        patch.setattr(
            "rosterlake.plans.refresh.read_export", lambda *_, **__: pytest.fail("read")
        )
        assert resume_refresh() == (False, 1)
    # Simulate a malformed export with an unclosed quote.
    export_path.write_text(f'{header}\nS1,"open,,,,,\n')
    with pytest.raises(MalformedExportError):
        resume_refresh()


@pytest.mark.parametrize("number", ["id", "if(id % 3 = 0, 0, id)"])
def test_fact_join_adds_little_shuffle_overhead(spark, chain, no_broadcasts, number):
    """Shuffled rows grow only when a skewed join key requires a salt column."""
    reviews = spark.range(200_000, numPartitions=2).selectExpr(
        f"concat('E', {number}) AS employee_id",
        "DATE '2024-01-01' AS year_month",
        "id AS bonus",
    )
    kpis = chain.all_staged()["role_kpis"].select(*REVIEW_KEY, "productivity_index")

    def get_shuffle_bytes(df):
        return measure_shuffle_bytes(
            spark, df.write.format("noop").mode("overwrite").save
        )

    salted_reviews, _, join_keys = with_salt(reviews, kpis, ["employee_id"])
    with shuffle_reuse(spark):
        fact = join_by_employee(reviews, kpis, chain.employees)
        assert get_shuffle_bytes(fact) < 1.2 * get_shuffle_bytes(
            salted_reviews.repartition(*join_keys)
        )


@pytest.mark.parametrize(
    ("settings", "codec"),
    [({}, "ZSTD"), ({"spark.sql.parquet.compression.codec": "gzip"}, "GZIP")],
)
def test_published_parquet_uses_zstd_unless_overridden(
    spark, tmp_path, settings, codec
):
    with temporary_settings(spark, settings):
        Layer(spark, str(tmp_path)).publish("numbers", spark.range(10, numPartitions=1))
    (part,) = tmp_path.glob("numbers.parquet/part-*")
    assert pq.read_metadata(part).row_group(0).column(0).compression == codec
