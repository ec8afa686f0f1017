import pytest

from rosterlake.dataset import Dataset
from rosterlake.session import temporary_settings
from rosterlake.sources.layer import CSV_COMPRESSION_SETTING, Layer
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("settings", "suffix"), [({}, ".gz"), ({CSV_COMPRESSION_SETTING: "none"}, ".csv")]
)
def test_large_csv_is_gzipped_unless_overridden(
    spark, messy, tmp_path, monkeypatch, settings, suffix
):
    monkeypatch.setattr("rosterlake.sources.layer.PLAIN_CSV_BYTES", 100)
    layer = Layer(spark, str(tmp_path))
    employees = Dataset(spark, messy).employees
    with temporary_settings(spark, settings):
        layer.publish("employees", employees)
    assert {part.suffix for part in tmp_path.glob("employees.csv/part-*")} == {suffix}
    assert_same_rows(layer.read("employees", "csv"), employees)
