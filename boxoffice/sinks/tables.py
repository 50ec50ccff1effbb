"""Writers: row-format and columnar tables, partitioned tables and exports, catalog entries.

Every writer writes through Spark's ``DataFrameWriter`` (one file per task
and partition value, written in parallel by the executors) and registers the
result in the session catalog when it is a table. Tables lie in the place of their
database unless they are given a location of their own; on a cluster both are
folders of the shared file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's bundled Avro writer, addressed by class (the short name needs a separate package)
AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def to_sql(value: str | int | None) -> str:
    """A value as an SQL literal."""
    if value is None:
        return "null"
    return str(value) if isinstance(value, int) else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def widen_for_avro(df: DataFrame) -> DataFrame:
    """Avro has no 16-bit integer: store ``smallint`` columns as ``int``."""
    return df.select(
        *[
            F.col(f.name).cast("int").alias(f.name) if isinstance(f.dataType, T.ShortType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def narrow_to(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast columns back to the types of ``schema`` (for example int back to smallint)."""
    types = {f.name: f.dataType for f in schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in df.columns])


def _replace_table(df: DataFrame, table: str, fmt: str) -> None:
    """Write ``df`` as ``table``, in the place of its database, instead of what stood there.

    The rows are written in full under a name of their own before the old
    table is dropped, with its files, and the new one takes its name. So a rerun
    replaces the table's rows rather than adding to them, leaves no old
    files behind, and if it fails, the table stays as it was.
    """
    spark = df.sparkSession
    new = f"{table.replace('`', '')}__{uuid.uuid4().hex[:8]}"
    df.write.format(fmt).saveAsTable(new)
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"ALTER TABLE {new} RENAME TO {table}")


def avro_table(df: DataFrame, table: str) -> None:
    """Write ``df`` as unpartitioned Avro files that ``table`` names; a rerun replaces them."""
    _replace_table(widen_for_avro(df), table, AVRO)


def parquet_table(df: DataFrame, table: str) -> None:
    """Write ``df`` as unpartitioned Parquet files that ``table`` names; a rerun replaces them."""
    _replace_table(df, table, "parquet")


def _spread(df: DataFrame, partition_by: Sequence[str], files_per_partition: int | None) -> DataFrame:
    """Arrange rows so each partition value is written by few tasks.

    ``None`` (the default) asks adaptive execution to rebalance on the
    partition columns: a partition value below the advisory partition size
    (64 MB unless configured) is written by one task into one file, and a
    larger one, such as a category holding a third of all sales, is split
    over several tasks instead of overloading one. A number forces that many
    files per partition value.
    """
    parts = [F.col(c) for c in partition_by]
    if files_per_partition is None:
        return df.hint("rebalance", *partition_by)
    if files_per_partition <= 1:
        return df.repartition(*parts)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_partition))
    return df.repartition(*parts, salt)


def create_table_if_absent(
    df: DataFrame,
    table: str,
    path: str | None,
    partition_by: Sequence[str],
    bucket_by: str | None = None,
    buckets: int = 1,
    files_per_partition: int | None = None,
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> bool:
    """Materialise ``df`` as a partitioned Parquet table unless ``table`` already exists.

    Returns whether it wrote. By default each partition value small enough
    for one task is written as one file and larger ones are split (see
    :func:`_spread`); ``files_per_partition`` fixes the count instead. Without a
    ``path`` the files lie in the place of the table's database.
    ``bucket_by`` additionally buckets each partition. ``derive`` makes the table's
    rows from those of ``df`` after these have been shuffled to their partitions, so
    columns that follow from others need not be shuffled.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return False
    rows = _spread(df, partition_by, files_per_partition)
    w = (derive(rows) if derive else rows).write.format("parquet").mode("ignore")
    w = w.option("compression", "snappy").partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    if bucket_by:
        w = w.bucketBy(buckets, bucket_by)
    w.saveAsTable(table)
    return True


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace those partitions of ``table`` that ``df`` has rows of; the files of all others stay.

    Nothing changes unless all rows have been written. Only a session setting makes an
    insert replace single partitions, so it is made in a session of its own.
    """
    spark, rows = df.sparkSession, f"rows_{uuid.uuid4().hex[:12]}"
    df.select(*spark.table(table).columns).createGlobalTempView(rows)
    session = spark.newSession()
    session.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        session.table(f"global_temp.{rows}").write.mode("overwrite").insertInto(table)
    finally:
        spark.catalog.dropGlobalTempView(rows)
    spark.catalog.refreshTable(table)


def drop_partitions(spark: SparkSession, table: str, columns: Sequence[str], partitions: list[list]) -> None:
    """Drop these partitions (values in the order of ``columns``) as far as they exist."""
    for values in partitions:
        parts = ", ".join(f"`{c}` = {to_sql(v)}" for c, v in zip(columns, values))
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({parts})")


def partitioned_export(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[str] = (),
    clean: str = "partitions",
    hidden: Sequence[str] = (),
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Write ``df`` as a partitioned Parquet tree, each file sorted by ``order_by``.

    ``clean="partitions"`` clears only the partitions being rewritten;
    ``clean="all"`` clears the whole tree first. ``hidden`` columns serve the
    order only and are not written. Rows are rebalanced on the partition
    columns (no sampling pass over the input): a small partition is one
    sorted file, a large one is split by adaptive execution into several
    files, each sorted. ``derive`` is as in :func:`create_table_if_absent`.
    """
    if clean not in ("partitions", "all"):
        raise ValueError(f"clean must be 'partitions' or 'all', not {clean!r}")
    keys = [F.col(c).asc_nulls_last() for c in (*partition_by, *order_by)]
    rows = df.hint("rebalance", *partition_by)
    ordered = (derive(rows) if derive else rows).sortWithinPartitions(*keys)
    if hidden:
        ordered = ordered.drop(*hidden)
    (
        ordered.write.format("parquet")
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if clean == "partitions" else "static")
        .option("compression", "snappy")
        .partitionBy(*partition_by)
        .save(path)
    )


def register_partitioned_tree(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Register an existing partitioned Parquet tree as ``table`` and load its partitions.

    Columns and partition columns are inferred from the files and the folder
    names; without registering the partitions the table would read empty.
    """
    spark.catalog.createTable(table, path=path, source="parquet")
    spark.catalog.recoverPartitions(table)
    return spark.table(table)


def register_parquet(spark: SparkSession, table: str, path: str) -> None:
    """Register existing Parquet files as an external table (no copy)."""
    spark.catalog.createTable(table, path=path, source="parquet")


def _table_info(spark: SparkSession, table: str) -> dict:
    return {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}


def evolving_append(df: DataFrame, table: str) -> None:
    """Append ``df`` to a Parquet or Avro table, first adding any columns the table lacks.

    Columns are matched by name; the table's order is kept and new columns go
    last. A Parquet table gets them through ``ALTER TABLE``: its files are left as
    they are, and reading them gives null in the new columns. An Avro table
    refuses that and is written anew.
    """
    spark = df.sparkSession
    current = spark.table(table).schema
    have = {f.name.lower() for f in current.fields}
    new = [f for f in df.schema.fields if f.name.lower() not in have]
    info = _table_info(spark, table)
    is_avro = "avro" in info.get("Provider", "").lower()
    target = T.StructType([*current.fields, *[T.StructField(f.name, f.dataType, True) for f in new]])
    aligned = df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in target.fields
        ]
    )
    if not is_avro:
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
        aligned.write.insertInto(table)
        return
    if new:
        avro_table(spark.table(table).unionByName(widen_for_avro(aligned), allowMissingColumns=True), table)
    else:
        widen_for_avro(aligned).write.insertInto(table)


def save_csv_with_header(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` as delimited text with a header at ``path`` (which must be new); read it back."""
    df.write.mode("errorifexists").option("header", True).csv(path)
    return df.sparkSession.read.option("header", True).schema(df.schema).csv(path)


def file_manifest(df: DataFrame) -> DataFrame:
    """Per data file of a file-backed DataFrame: its path, size in bytes and row count.

    Uses the scan's per-file metadata column; the count is a distributed
    aggregate, one partial row per file and task.
    """
    return df.select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    ).groupBy("file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
