"""Session helpers: time zone, scratch folders and one-time evaluation."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Run date and time arithmetic in UTC, as the claim contract requires."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their intermediate tables and outputs below it, so every
    executor can read them and a lost executor loses nothing. Only a local
    session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running claim jobs")
        root = tempfile.mkdtemp(prefix="claimlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder below the shared root, for one run's outputs."""
    return f"{shared_root(spark).rstrip('/')}/claimlake/{name}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared folder."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    Later steps then start from files and read only the columns they use, and a lost executor costs no recomputation of
    what led to them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def computed_once(df: DataFrame, **columns) -> DataFrame:
    """Add columns that are evaluated once per row, however often later steps use them.

    The new columns come out of a one-element generator. The optimizer inlines
    plain projections into every filter and projection that reads them, which
    for a JSON parse or a set of regular expressions would repeat the work per
    use; it never moves expressions across a generator.
    """
    packed = F.struct(*[col.alias(name) for name, col in columns.items()])
    return df.select("*", F.inline(F.array(packed)))


def present_texts(*texts: Column) -> Column:
    """The texts that are neither null nor empty, in order, as an array.

    ``array_compact`` would do, but it is a lambda function, which Spark interprets together with all that it reads.
    """
    return F.array_remove(F.array(*[F.coalesce(text, F.lit("")) for text in texts]), "")


def spread(table: DataFrame) -> DataFrame:
    """Give CPU-heavy row work (JSON parsing) on a stored table at least one task per core.

    A large table already arrives in thousands of splits and is left alone; a
    small one stored in a few large row groups would otherwise be parsed by a
    handful of tasks. Only for tables as read: counting the tasks of a plan
    with shuffles would run them.
    """
    cores = table.sparkSession.sparkContext.defaultParallelism
    return table if table.rdd.getNumPartitions() >= cores else table.repartition(cores)
