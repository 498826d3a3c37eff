"""Versioned table folders driven by micro-batch ids.

A stream writes what each batch adds to its table into a fresh folder
``<root>/v/<batch_id>-<unique>`` and then commits it with a marker file
``<root>/commits/<batch_id>`` holding that folder's path.  The current table is the
initial one merged with the folders of all committed batches.  Re-running a
committed batch is a no-op; re-running an uncommitted one writes another fresh
folder, so nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cakeledger.operators.merge import upsert_latest
from cakeledger.schemas import LANDING_KEYS, ORDER_COLUMNS, ORDERS, PAGES

#: Order rows with the place where they landed, which settles ties.
ORDER_ROWS = StructType([*ORDERS.fields, PAGES["landed_at"], PAGES["page_id"], StructField("edge_index", IntegerType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def committed_ids(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, f"{root}/commits")
    if not fs.exists(p):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(p) if s.getPath().getName().isdigit())


def is_committed(spark: SparkSession, root: str, batch_id: int) -> bool:
    fs, p = _fs(spark, f"{root}/commits/{batch_id}")
    return fs.exists(p)


def unique_path(base: str, batch_id: int) -> str:
    """A folder name no earlier attempt of the same batch can have used."""
    return f"{base}/{batch_id}-{uuid.uuid4().hex}"


def new_version_path(root: str, batch_id: int) -> str:
    return unique_path(f"{root}/v", batch_id)


def commit(spark: SparkSession, root: str, batch_id: int, version_path: str) -> None:
    fs, p = _fs(spark, f"{root}/commits/{batch_id}")
    out = fs.create(p, False)
    out.write(bytearray(version_path.encode("utf-8")))
    out.close()


def committed_path(spark: SparkSession, root: str, batch_id: int) -> str:
    fs, p = _fs(spark, f"{root}/commits/{batch_id}")
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        return reader.readLine()
    finally:
        stream.close()


def add_rows(rows: DataFrame, root: str, batch_id: int) -> None:
    """Add a batch's rows to a table that grows by whole batches, and commit them."""
    path = new_version_path(root, batch_id)
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.parquet(path)
    commit(rows.sparkSession, root, batch_id, path)


def added_rows(spark: SparkSession, root: str, schema: StructType, last: int | None = None) -> DataFrame:
    """The rows of all committed batches, up to ``last`` if given, with their ``batch_id``."""
    ids = [i for i in committed_ids(spark, root) if last is None or i <= last]
    paths = [committed_path(spark, root, i) for i in ids]
    schema = StructType([*schema.fields, StructField("batch_id", LongType())])
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def merged_orders(spark: SparkSession, root: str, initial: DataFrame, last: int | None = None) -> DataFrame:
    """``initial`` with the order rows of all batches merged in, as if one batch after the other."""
    rows = added_rows(spark, root, ORDER_ROWS, last)
    return upsert_latest(initial.select(*ORDER_COLUMNS), rows, batch_order=["batch_id", *LANDING_KEYS])
