"""Orders in one folder per UTC creation month, so that a load rewrites only the months it touches.

A load touches the months of its own rows and those in which stored rows of its keys lie (a
version may name another creation time). Merged months go to new folders; files of other
months are neither moved nor written, and only their order ids are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cakeledger.operators.merge import BROADCAST_ROWS, upsert_latest
from cakeledger.schemas import LANDING_KEYS, ORDER_COLUMNS, ORDERS
from cakeledger.sources.tables import list_folders, quoted

MONTH = "created_month"
UNKNOWN_MONTH = "unknown"


def month_of() -> Column:
    """The creation month of an order row, as 'yyyy-MM' in UTC."""
    return F.coalesce(F.date_format("created_at", "yyyy-MM"), F.lit(UNKNOWN_MONTH))


def write_months(orders: DataFrame, path: str) -> dict[str, str]:
    """Write ``orders`` into a folder per month under ``path``; returns each month's folder.

    Rows are brought together by month first, in parts of a good file size.
    """
    (orders.select(*ORDER_COLUMNS, month_of().alias(MONTH)).hint("rebalance", F.col(MONTH))
     .write.partitionBy(MONTH).parquet(path))
    folders = [name for name in list_folders(orders.sparkSession, path) if name.startswith(f"{MONTH}=")]
    return {name.split("=", 1)[1]: f"{path}/{name}" for name in folders}


def touched_months(stored: DataFrame, batch: DataFrame, batch_rows_bound: int) -> list[str]:
    """Months that merging ``batch`` into ``stored`` changes; as many as the calendar has at most."""
    keys = batch.select("order_id").distinct()
    held = stored.join(F.broadcast(keys) if batch_rows_bound <= BROADCAST_ROWS else keys, "order_id", "left_semi")
    months = held.select(month_of().alias(MONTH)).union(batch.select(month_of()))
    return sorted(row[0] for row in months.distinct().collect())


def read_months(base: DataFrame, folders: dict[str, str], only: list[str] | None = None) -> DataFrame:
    """The orders of ``base`` with the months in ``folders`` read from there; an empty folder name is an empty month.

    ``only`` limits the result to some months.
    """
    rows = base.select(*ORDER_COLUMNS)
    if folders:
        rows = rows.filter(~month_of().isin(list(folders)))
    if only is not None:
        rows = rows.filter(month_of().isin(only))
    paths = [path for month, path in folders.items() if path and (only is None or month in only)]
    return rows.unionByName(base.sparkSession.read.schema(ORDERS).parquet(*paths)) if paths else rows


def merge_months(base: DataFrame, folders: dict[str, str], batch: DataFrame, path: str, batch_rows_bound: int,
                 touched: list[str] | None = None) -> dict[str, str]:
    """Upsert ``batch`` into the orders that ``read_months`` gives; returns the new folders.

    ``touched`` may name the months to rewrite if they are known.
    """
    if touched is None:
        touched = touched_months(read_months(base, folders), batch, batch_rows_bound)
    merged = upsert_latest(read_months(base, folders, touched), batch, batch_order=LANDING_KEYS, batch_rows_bound=batch_rows_bound)
    written = write_months(merged, path)
    return folders | {month: written.get(month, "") for month in touched}


def create_month_table(spark: SparkSession, name: str, path: str, folders: dict[str, str]) -> None:
    """Make the catalog table ``name`` over months written under ``path``."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in ORDERS.fields)
    spark.sql(f"CREATE TABLE {quoted(name)} ({columns}, {MONTH} string) USING parquet PARTITIONED BY ({MONTH}) LOCATION '{path}'")
    _add_months(spark, name, folders)


def _add_months(spark: SparkSession, name: str, folders: dict[str, str]) -> None:
    parts = " ".join(f"PARTITION ({MONTH}='{month}') LOCATION '{folder}'" for month, folder in folders.items())
    if parts:
        spark.sql(f"ALTER TABLE {quoted(name)} ADD IF NOT EXISTS {parts}")


def load_month_table(spark: SparkSession, name: str, batch: DataFrame, path: str, batch_rows_bound: int) -> list[str]:
    """Upsert ``batch`` into the month table ``name`` and return the months rewritten.

    Months are repointed one by one; a load that stops between two of them is made whole by
    running it again.
    """
    table = spark.table(name)
    touched = touched_months(table, batch, batch_rows_bound)
    affected = table.filter(F.col(MONTH).isin(touched)).select(*ORDER_COLUMNS)
    merged = upsert_latest(affected, batch, batch_order=LANDING_KEYS, batch_rows_bound=batch_rows_bound)
    folders = write_months(merged, path)
    _add_months(spark, name, folders)
    for month in touched:
        part = f"PARTITION ({MONTH}='{month}')"
        change = f"{part} SET LOCATION '{folders[month]}'" if month in folders else f"DROP IF EXISTS {part}"
        spark.sql(f"ALTER TABLE {quoted(name)} {change}")
    spark.catalog.refreshTable(name)
    return touched
