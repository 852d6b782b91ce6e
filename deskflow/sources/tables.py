"""Readers for the raw support tables, feeds, ledgers and the job workspace."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deskflow.sources import schemas


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(os.path.join(base_dir, f"{name}.parquet"))


class Tables:
    """Lazy access to the raw tables under one folder: ``Tables(spark, d).ticket_versions``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)


def read_feed(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Load a typed feed and drop anchor rows (``is_anchor`` true, or every column NULL).

    A failed read raises; an empty feed is a valid, empty result.
    """
    reader = spark.read.schema(schema)
    df = reader.option("mode", "FAILFAST").json(path) if fmt == "json" else reader.format(fmt).load(path)
    all_null = F.lit(True)
    for f in schema.fields:
        if f.name != "is_anchor":
            all_null = all_null & F.col(f.name).isNull()
    keep = ~all_null
    if "is_anchor" in schema.fieldNames():
        keep = keep & ~F.coalesce(F.col("is_anchor"), F.lit(False))
    return df.filter(keep)


def read_state(spark: SparkSession, path: str | None, schema: T.StructType) -> DataFrame:
    """A state table that starts empty: the stored rows, or no rows when it was never written."""
    if path and _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job tables.

    Uses ``spark.checkpoint.dir`` from the session. Only a local session without
    that setting gets a fresh folder of its own, which is then set as the checkpoint dir.
    """
    conf = spark.sparkContext.getConf()
    value = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            value = jdir.get()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        value = tempfile.mkdtemp(prefix="deskflow-")
        spark.sparkContext.setCheckpointDir(value)
    elif not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(value)
    return value


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job inside the shared folder."""
    return os.path.join(shared_dir(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
