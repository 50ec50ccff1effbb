"""Bulk loads of delimited text (gzipped files, plain ones, or lines of a table) into typed rows.

There is no header and no quoting; fields stand in table order and an empty one
is null. Text stays as stored, blanks included. Gzip files cannot be split, so
each is read by one task; the rows are then spread by the following shuffle of
the upsert.

A line that has another number of fields, a field that is no value of its
column's type, or a value that breaks the table's rules is set aside with the name
of the first such column (``mode="quarantine"``) or fails the load (``mode="strict"``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice.operators.conform import ConformanceError, violation_reason
from boxoffice.schema import Column as Field
from boxoffice.schema import TableSpec

# How values of each type are written.
WRITTEN = {
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp_ntz": "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?",
    "decimal(8,2)": "-?[0-9]+([.][0-9]{1,2})?",
    "int": "-?[0-9]+",
    "smallint": "[0-9]+",
    "bigint": "[0-9]+",
}


def read_boolean(text: Column) -> Column:
    """The truth value that a field's text stands for, null for any other text."""
    word = F.lower(text)
    return F.when(word.isin("t", "true", "yes", "y", "1"), True).when(word.isin("f", "false", "no", "n", "0"), False)


def _value(text: Column, field: Field) -> Column:
    if field.type == "string":
        return text
    if field.type == "boolean":
        return read_boolean(text)
    return F.when(text.rlike(f"^{WRITTEN[field.type]}$"), text).try_cast(field.type)


def parse_lines(lines: DataFrame, spec: TableSpec, keep: tuple[str, ...] = (), sep: str = "|") -> DataFrame:
    """The columns to ``keep``, typed fields, and ``reason``: the first rule that the ``line`` breaks, null when valid."""
    parts = lines.select(*keep, F.split("line", re.escape(sep), -1).alias("parts"))
    texts = parts.select(*keep, F.size("parts").alias("n"), *(
        F.nullif(F.get("parts", F.lit(i)), F.lit("")).alias(f"t{i}") for i in range(len(spec.columns))))
    values = texts.select("*", *(_value(F.col(f"t{i}"), c).alias(c.name) for i, c in enumerate(spec.columns)))
    reason = F.when(F.col("n") != len(spec.columns), F.lit("field_count"))
    for i, c in enumerate(spec.columns):
        reason = reason.when(F.col(f"t{i}").isNotNull() & F.col(c.name).isNull(), F.lit(c.name))
    # as a generated row, or else a filter on the reason would parse the line again for each rule
    row = F.struct(*(c.name for c in spec.columns), F.coalesce(reason, violation_reason(spec)).alias("reason"))
    return values.select(*keep, F.inline(F.array(row)))


def write_delimited(df: DataFrame, path: str, sep: str = "|") -> DataFrame:
    """Write rows as gzipped lines to ``path``, which must be new.

    Returns the rows that such lines cannot hold, since a text in them has a separator or a line break; these are left out.
    """
    texts = [f.name for f in df.schema if f.dataType.simpleString() == "string"]
    broken = F.lit(False)
    for name in texts:
        broken |= F.coalesce(F.col(name).rlike(f"[{re.escape(sep)}\r\n]"), F.lit(False))
    fields = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns)
    df.where(~broken).select(F.concat_ws(sep, *fields).alias("value")).write.option("compression", "gzip").text(path)
    return df.where(broken)


def checked_lines(spark: SparkSession, path: str, spec: TableSpec, sep: str = "|") -> DataFrame:
    """The typed rows of the files at ``path``, with the ``reason`` why a line is rejected, null when valid."""
    return parse_lines(spark.read.text(path).withColumnRenamed("value", "line"), spec, sep=sep)


def delimited_load(
    spark: SparkSession, path: str, spec: TableSpec, sep: str = "|", mode: str = "strict"
) -> tuple[DataFrame, DataFrame]:
    """``(conforming typed rows, rejected rows with reason)`` of the files at ``path``.

    ``strict`` raises :class:`ConformanceError` on any malformed or
    non-conforming line before anything is written.
    """
    rows = checked_lines(spark, path, spec, sep)
    rejected = rows.where(F.col("reason").isNotNull())
    if mode == "strict" and (first := rejected.first()):
        raise ConformanceError(f"{spec.warehouse}: {path} has lines that break the schema (first: {first['reason']})")
    return rows.where(F.col("reason").isNull()).drop("reason"), rejected
