"""Session helpers: shared scratch folders, lineage cuts and bounded collects."""

from __future__ import annotations

import json
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and intermediate tables, shared by all executors.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder, since there
    every task runs on the same machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="formsight-"))
    else:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a table this run writes."""
    return f"{checkpoint_root(spark)}/formsight/{name}-{uuid.uuid4().hex[:12]}"


def freeze(df: DataFrame) -> DataFrame:
    """Write a DataFrame as a Parquet table in the checkpoint folder and read it back.

    Cuts the lineage in one job (a plain ``checkpoint()`` computes its input a
    second time to save it). Used where later steps depend on values that must
    not change if a lost partition is recomputed (row positions, cell
    assignments), and where one result feeds several jobs.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "frozen")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def array_literal(values: list, element_type: str) -> Column:
    """A constant array column built from one JSON literal.

    ``F.lit(list)`` makes one gateway call per element; parsing a single string
    is folded to a constant by the optimizer, so it costs nothing per row.
    """
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that is small by construction, failing loudly if it is not."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to bring it to the driver")
    return rows


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executors' Python workers (once per context).

    Jobs that run NumPy or Arrow code inside tasks pickle functions of this
    package by reference; executors need the package to unpickle them.
    """
    import os
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_formsight_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="formsight-pkg-"), "formsight.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for folder, _, files in os.walk(root):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.join("formsight", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    sc._formsight_shipped = True
