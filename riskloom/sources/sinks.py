"""Writers: tables under the job output folder, CSV exports, SQL tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom.session import work_dir

OUTPUT_DIR_KEY = "riskloom.output.dir"


def output_dir(spark: SparkSession) -> str:
    """Where jobs write their tables: ``riskloom.output.dir`` when set, else a
    ``tables`` folder under the session's shared checkpoint folder."""
    return spark.conf.get(OUTPUT_DIR_KEY, None) or work_dir(spark, "tables")


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None,
                path: str | None = None) -> DataFrame:
    """Replace the Parquet table ``name`` with ``df`` and return it read back.

    Overwrite makes a re-run replace rather than append; readers of the
    returned frame read the written files, which also cuts lineage.
    """
    spark = df.sparkSession
    target = path or os.path.join(output_dir(spark), name)
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    return spark.read.parquet(target)


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """One CSV file ``<folder>/<name>.csv`` with a header row and no index column.

    Dashboard tables are small aggregates, so their rows are sent to one task, which
    does none of the work behind them; the file Spark writes is copied over its stable name, so a
    re-run replaces the earlier export.
    """
    spark = df.sparkSession
    tmp = os.path.join(folder, f"_{name}_parts")
    df.repartition(1).write.mode("overwrite").option("header", True).csv(tmp)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_dir = jvm.org.apache.hadoop.fs.Path(tmp)
    fs = src_dir.getFileSystem(conf)
    part = [s.getPath() for s in fs.listStatus(src_dir) if s.getPath().getName().startswith("part-")][0]
    dest = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, f"{name}.csv"))
    # Copy with overwrite onto the stable name, then drop the staging folder
    # this call created.
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, part, fs, dest, True, True, conf)
    fs.delete(src_dir, True)
    return os.path.join(folder, f"{name}.csv")
