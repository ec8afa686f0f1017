"""Measure a job's shuffle writes using stage metrics from Spark's status store."""

from collections.abc import Callable


def measure_shuffle_records(spark, job: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteRecords() for stage in _run_and_get_stages(spark, job))


def measure_shuffle_bytes(spark, job: Callable[[], object]) -> int:
    return sum(stage.shuffleWriteBytes() for stage in _run_and_get_stages(spark, job))


def _run_and_get_stages(spark, job: Callable[[], object]) -> list:
    stages_before = _get_stages_by_id(spark)
    job()
    return [
        stage
        for stage_id, stage in _get_stages_by_id(spark).items()
        if stage_id not in stages_before
    ]


def _get_stages_by_id(spark) -> dict:
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway
    context.listenerBus().waitUntilEmpty()
    no_quantiles = gateway.new_array(gateway.jvm.double, 0)
    scala_stages = context.statusStore().stageList(
        None, False, False, no_quantiles, None
    )
    java_stages = gateway.jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        scala_stages
    )
    return {stage.stageId(): stage for stage in java_stages}
