"""Writing job results as tables below the shared checkpoint folder.

Results that a job must persist (a rebuilt registry, a quarantine table)
are written as Parquet to a new folder under ``spark.checkpoint.dir`` and
read back, which also cuts the lineage of what follows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickrate.session import job_folder


def write_table(spark: SparkSession, df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a new job folder) and return the written table."""
    target = path or job_folder(spark, name)
    df.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
