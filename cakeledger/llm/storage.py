"""Written intermediate tables: they cut lineage and survive lost executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cakeledger.session import write_step


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder on the session's shared storage and read it back."""
    return write_step(df, job)[0]


def columns_of(df: DataFrame) -> list[Column]:
    """All columns of ``df``, whatever signs are in their names."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]


def with_id(field: StructField, columns: str) -> StructType:
    """Schema of ``columns`` (as DDL) behind an ``id`` of any type."""
    return StructType([StructField("id", field.dataType), *StructType.fromDDL(columns).fields])
