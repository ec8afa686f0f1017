from pyspark.sql import functions as F

from rosterlake.sources.layer import Layer


def test_splits_single_partition_into_ordered_csv_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("rosterlake.sources.csv_files.ROWS_PER_FILE", 100)
    Layer(spark, str(tmp_path)).publish(
        "long", spark.range(250).coalesce(1), [F.desc("id")]
    )
    parts = [
        part.read_text().split() for part in sorted(tmp_path.glob("long.csv/part-*"))
    ]
    assert [(part[0], len(part[1:])) for part in parts] == [
        ("id", 100),
        ("id", 100),
        ("id", 50),
    ]
    assert [int(value) for part in parts for value in part[1:]] == list(
        range(249, -1, -1)
    )
