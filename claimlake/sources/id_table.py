"""Claim ids loaded so far, kept in a table bucketed by claim_id.

Every batch asks which of its claims are known. With the ids in buckets, Spark shuffles the batch alone and joins it to the
stored buckets as they lie, so a batch costs no shuffle of all earlier ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Buckets of the table. The number is part of the stored files: one folder must always be opened with the same.
BUCKETS = 32


class IdTable:
    """The ids stored at ``path``, each with the batch that loaded it; created when first used."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.buckets = spark, buckets
        # The session's catalog only points to the files, so a later session finds the same ids.
        self.name = f"loaded_ids_{hashlib.md5(path.encode()).hexdigest()}"
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} (claim_id STRING, batch_id STRING) USING parquet "
            f"CLUSTERED BY (claim_id) INTO {buckets} BUCKETS LOCATION '{location}'"
        )
        spark.catalog.refreshTable(self.name)

    def ids(self, counted: Column | None = None) -> DataFrame:
        """Distinct ids of the batches that ``counted`` selects by ``batch_id``; of all if it is None."""
        table = self.rows()
        return (table if counted is None else table.filter(counted)).select("claim_id").distinct()

    def count(self) -> int:
        return self.rows().count()

    def rows(self) -> DataFrame:
        """All stored rows: claim_id and batch_id."""
        return self.spark.table(self.name)

    def add(self, ids: DataFrame, batch: str, replace: bool = False) -> None:
        """Store the claim_id column of ``ids``, one file per bucket; ``replace`` drops what was stored before."""
        rows = ids.select("claim_id", F.lit(batch).alias("batch_id"))
        rows.repartition(self.buckets, "claim_id").write.insertInto(self.name, overwrite=replace)
