"""Reading and writing the warehouse's tables.

A warehouse folder holds one Parquet dataset per table, named ``<table>.parquet``.
Writes always go to a new folder and are read back, so a job never overwrites a
path its own plan is still reading, and the returned DataFrame has a short lineage.
"""

from __future__ import annotations

import re
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cakeledger.session import new_run_dir, prepare_session

TABLE_FORMAT = "parquet"


def table_path(warehouse_dir: str, name: str) -> str:
    return f"{warehouse_dir.rstrip('/')}/{name}.parquet"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable dataset."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory())


def read_table(spark: SparkSession, warehouse_dir: str, name: str,
               schema: T.StructType | None = None, fmt: str = TABLE_FORMAT) -> DataFrame:
    """Scan a stored table; fails if it is missing.

    With ``schema`` the declared columns are selected in order, so a job always
    sees the declared layout even if the files carry extra columns.
    """
    path = table_path(warehouse_dir, name)
    if not table_exists(spark, path):
        raise FileNotFoundError(f"table {name!r} not found at {path}")
    df = spark.read.format(fmt).load(path)
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def write_table(df: DataFrame, path: str, fmt: str = TABLE_FORMAT,
                partition_by: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of what was written."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return df.sparkSession.read.format(fmt).load(path)


def write_new_table(df: DataFrame, job: str, name: str, fmt: str = TABLE_FORMAT,
                    partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh run folder of ``job``; return the scan."""
    folder = new_run_dir(df.sparkSession, job)
    return write_table(df, table_path(folder, name), fmt=fmt, partition_by=partition_by)


def quoted(name: str) -> str:
    """A table name, with or without a database, for use in SQL."""
    return ".".join(f"`{part}`" for part in name.split("."))


def register_table(spark: SparkSession, name: str, path: str, fmt: str = TABLE_FORMAT) -> None:
    """Publish ``path`` under ``name`` in the catalog, repointing an existing entry."""
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=fmt)
    elif spark.catalog.getTable(name).isTemporary:
        # A temporary view of that name shadows the catalog: repoint the view.
        spark.read.format(fmt).load(path).createOrReplaceTempView(name)
    else:
        spark.sql(f"ALTER TABLE {quoted(name)} SET LOCATION '{path}'")
        spark.catalog.refreshTable(name)


def loaded_table_name(folder: str, name: str) -> str:
    """Catalog name under which loads keep their state of a folder's table ``name``.

    It differs by folder, so that loads of two warehouses in one session stay apart.
    """
    return f"loaded_{name}_{zlib.crc32(folder.rstrip('/').encode()):08x}"


def current_table(spark: SparkSession, target: str, folder: str, name: str) -> DataFrame:
    """The table that loads into ``target`` have built so far, or the folder's own one before the first."""
    if spark.catalog.tableExists(target):
        return spark.table(target)
    if not table_exists(spark, table_path(folder, name)):
        raise FileNotFoundError(f"table {name} is missing in {folder}")
    return read_table(spark, folder, name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove the catalog entry of ``name``; the files stay where they are."""
    spark.sql(f"DROP TABLE IF EXISTS {quoted(name)}")


def definition_of(spark: SparkSession, name: str) -> str:
    """The statement that makes the catalog entry of ``name`` again; it changes nothing while the entry exists."""
    return spark.sql(f"SHOW CREATE TABLE {quoted(name)}").first()[0].replace("CREATE TABLE ", "CREATE TABLE IF NOT EXISTS ", 1)


def location_of(spark: SparkSession, name: str) -> str:
    """The folder that holds the files of a catalog table."""
    details = spark.sql(f"DESCRIBE TABLE EXTENDED {quoted(name)}")
    return details.filter("col_name = 'Location'").select("data_type").first()[0]


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """Run ``query`` inside a remote database and read its result as a DataFrame.

    With ``partition_column`` and bounds the result is read in parallel slices:
    the query is wrapped as a derived table and each task reads one range of the
    column.  Without them a single task reads the whole result.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        return (reader.option("dbtable", f"({query}) remote_query")
                .option("partitionColumn", partition_column)
                .option("lowerBound", str(lower_bound))
                .option("upperBound", str(upper_bound))
                .option("numPartitions", str(num_partitions or 8))
                .load())
    return reader.option("query", query).load()


def catalog_type(data_type: T.DataType) -> str:
    """The name an outside (Hive-style) catalog uses for a Spark type."""
    if isinstance(data_type, T.TimestampNTZType):
        return "timestamp"
    if isinstance(data_type, T.ArrayType):
        return f"array<{catalog_type(data_type.elementType)}>"
    if isinstance(data_type, T.MapType):
        return f"map<{catalog_type(data_type.keyType)},{catalog_type(data_type.valueType)}>"
    if isinstance(data_type, T.StructType):
        return "struct<" + ",".join(f"{f.name}:{catalog_type(f.dataType)}" for f in data_type.fields) + ">"
    return data_type.simpleString().lower()


def describe(df: DataFrame, table_name: str) -> list[tuple]:
    """(table, position, column, Spark type, catalog type, nullable) for each column."""
    return [(table_name, i + 1, f.name, f.dataType.simpleString().lower(), catalog_type(f.dataType), f.nullable)
            for i, f in enumerate(df.schema.fields)]


def create_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = TABLE_FORMAT,
                 catalog_name: str | None = None) -> DataFrame:
    """Write an empty table with ``schema``; fails if ``path`` already holds one."""
    if table_exists(spark, path):
        raise FileExistsError(f"a table already exists at {path}")
    df = write_table(spark.createDataFrame([], schema), path, fmt=fmt)
    if catalog_name:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {quoted(catalog_name)} ({columns}) USING {fmt} LOCATION '{path}'")
    return df


def cast_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast the declared columns by name in one projection; extra columns and order are kept.

    A declared column missing from ``df`` is an error; a value that does not cast
    becomes NULL.
    """
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing from the input: {missing}")
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[df[c].try_cast(types[c]).alias(c) if c in types else df[c] for c in df.columns])


def pad_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add each declared column ``df`` lacks as a typed NULL."""
    extra = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name not in df.columns]
    return df.select("*", *extra)


def column_names(keys: list[str], taken: list[str]) -> dict[str, str]:
    """A column name for each key: the key itself, numbered where another differs from it in case only."""
    used, names = {name.lower() for name in taken}, {}
    for key in sorted(keys):
        name, number = key, 2
        while name.lower() in used:
            name, number = f"{key}_{number}", number + 1
        used.add(name.lower())
        names[key] = name
    return names


def record_type(records: DataFrame, column: str) -> str | None:
    """The type that holds every record of a ``VARIANT`` column, as DDL, found in one distributed pass.

    Fields that are NULL everywhere, or of types that don't go together, are text. None if the
    records aren't objects with fields.
    """
    found = records.agg(F.schema_of_variant_agg(column)).first()[0] or ""
    if not found.startswith("OBJECT<") or found == "OBJECT<>":
        return None
    words = {"OBJECT<": "STRUCT<", "OBJECT<>": "STRING", "VOID": "STRING", "VARIANT": "STRING"}
    parts = re.split(r"(`(?:[^`]|``)*`)", found)  # quoted names stay as they are
    parts[::2] = [re.sub(r"OBJECT<>|OBJECT<|(?<=[ <])(?:VOID|VARIANT)(?=[,>])", lambda m: words[m[0]], part)
                  for part in parts[::2]]
    return "".join(parts)


def read_records(records: DataFrame, column: str) -> DataFrame:
    """Records with differing fields as one typed table: a column per field, NULL where a record lacks it.

    ``column`` holds the records as ``VARIANT``. Fields whose names differ in case only are
    told apart by a number.
    """
    ddl = record_type(records, column)
    if ddl is None:
        return records.select()
    fields = T.StructType.fromDDL(f"record {ddl}")["record"].dataType.fieldNames()
    names = column_names(fields, [])
    # Renamed by position, as two fields may have the same name but for case.
    return records.select(F.inline(F.array(F.try_variant_get(column, "$", ddl)))).toDF(*map(names.get, fields))


def sql_over_tables(spark: SparkSession, warehouse_dir: str, tables: dict[str, str], text: str,
                    args: dict | None = None) -> DataFrame:
    """Run one SQL query that sees stored tables under the names that ``tables`` gives them.

    ``args`` are values for the query's named parameters (``:name``). They are bound as
    values, so nothing in them is read as SQL. The names exist for this query only: they
    neither hide nor replace tables and views of ``spark``.
    """
    own = prepare_session(spark.newSession())
    for name, table in tables.items():
        read_table(own, warehouse_dir, table).createOrReplaceTempView(name)
    return own.sql(text, args=args)


def list_keys(df: DataFrame, key: str, n: int = 250) -> DataFrame:
    """The ``n`` smallest distinct values of ``key``, in order (a top-n, not a full sort)."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
