"""Spark helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The session's own folder under spark.checkpoint.dir, which all executors share.

    Where a session has none, it is made beside the warehouse, which executors share as well.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None)
                                 or spark.conf.get("spark.sql.warehouse.dir") + "/_checkpoints")
    return context.getCheckpointDir().rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Compute `df` once into the shared folder and cut its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def remainder(key: str, modulus: int) -> Column:
    """crc32 of the key's text modulo `modulus`; a null key counts as empty text."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % modulus


def label_sample(labelled: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """Up to about `per_label` rows of each label, chosen by a hash of the key.

    The count by label is exact over all rows; only as many labels as the model has
    classes reach the driver.
    """
    known = labelled.where(F.col(label).isNotNull())
    counts = known.groupBy(label).count().collect()
    if not counts:
        return known.limit(0)
    share = F.lit(0.0)
    for row in counts:
        share = F.when(F.col(label) == F.lit(row[label]),
                       F.lit(min(1.0, per_label / row["count"]))).otherwise(share)
    return known.where(F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) < share * (1 << 30))


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written as Parquet under a new name in the shared folder, and read back."""
    path = f"{shared_folder(df.sparkSession)}/{name.replace(' ', '_')}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
