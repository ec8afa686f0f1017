"""Materialise intermediate results in shared storage so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rosterlake.errors import RosterlakeError
from rosterlake.session import temporary_settings
from rosterlake.sources.parquet_files import write_parquet

logger = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session, whose tasks all see one disk, gets a temporary folder when the
    setting is absent.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RosterlakeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder all executors share"
            )
        folder = tempfile.mkdtemp(prefix="rosterlake-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared folder."""
    return (
        str(output_dir)
        if output_dir
        else f"{get_shared_folder(spark)}/rosterlake-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, truncating its lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def save(rows: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite ``<name>.parquet`` in the output folder and return the stored rows.

    Stored tables have accurate size statistics, so Spark broadcasts them only if they are small.
    """
    path = f"{resolve_output_folder(rows.sparkSession, output_dir)}/{name}.parquet"
    stored_df = write_parquet(rows, path)
    logger.info("Wrote %s", path)
    return stored_df


def store(rows: DataFrame) -> DataFrame:
    """Materialise as Parquet, which is smaller than a checkpoint and has accurate size statistics.

    Use this in iterative algorithms. A checkpoint keeps the optimiser's size estimate, which every
    join multiplies, so after a dozen iterations query planning alone takes minutes.
    """
    return write_parquet(rows, resolve_output_folder(rows.sparkSession))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within the context. Lineage is preserved, so lost blocks are recomputed."""
    # Let AQE coalesce partitions, or even a small result writes one file per shuffle partition.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with temporary_settings(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
