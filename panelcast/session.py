"""Session helpers: shared work folders, lineage cuts and write observations."""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job's outputs."""
    return f"{checkpoint_root(spark)}/panelcast/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the checkpoint folder and return it with a short plan.

    Used before iterative model fits and wherever a plan is consumed several
    times, so that a lost executor reads the table again rather than the landed
    files. Columns take a fraction of the space of whole rows, and readers take
    only those that they need.
    """
    path = work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """The folder that a job writes: ``output``, or a new folder in the warehouse if none is given.

    Jobs write with Spark's default mode, so an existing folder is an error and
    nothing is ever removed. Whoever owns a folder clears it before it is used again.
    """
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return (output or f"{warehouse}/panelcast/{name}-{uuid.uuid4().hex[:12]}").rstrip("/")


@dataclass(frozen=True)
class WriteResult:
    """Outcome of a job that writes a table: where it went and how many rows."""

    path: str
    rows: int


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> WriteResult:
    """Write ``df`` as Parquet to a new folder and count the rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    result = WriteResult(path=path, rows=int(obs.get["rows"]))
    log.info("%d rows written to %s", result.rows, result.path)
    return result
