"""Landing-file jobs: typed loads, the current version of each sale, and file audits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import ensure_checkpoint_dir, fresh_database, fresh_location
from boxoffice.functions import sale_amount
from boxoffice.functions.parsing import LISTING_LAYOUT, SALES_LAYOUT
from boxoffice.operators.checks import enforce, value_check
from boxoffice.operators.difference import difference
from boxoffice.operators.joins import not_exists
from boxoffice.schema import SPECS
from boxoffice.sinks.publish import create_keyed_table, upsert_table
from boxoffice.sinks.tables import parquet_table
from boxoffice.sources.delimited import parse_lines
from boxoffice.sources.landing import load_files, load_lines, parsed_lines

SALES_FIELDS = [n for n, _ in SALES_LAYOUT]
LISTING_FIELDS = [n for n, _ in LISTING_LAYOUT]


def _lines(spark, data_dir) -> DataFrame:
    return tables.load(spark, data_dir, "landing_lines")


def sales_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the sales files: valid lines as typed rows; invalid ones and counts per file are stored beside them."""
    return load_files(_lines(spark, data_dir), "sales", fresh_location(spark, "sales_files"))["valid"]


def listing_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listing files like :func:`sales_file_load`."""
    return load_files(_lines(spark, data_dir), "listing", fresh_location(spark, "listing_files"))["valid"]


def latest_versions(valid: DataFrame, key: str = "salesid") -> DataFrame:
    """Per key, the row that landed last; ties to the larger file name, then line number.

    ``max_by`` is an ordinary aggregate, merged partially on every task, so
    a key with many versions never gathers them in one place.
    """
    others = [c for c in valid.columns if c != key]
    order = F.struct("landed_at", "file_name", "line_no")
    return (
        valid.groupBy(key)
        .agg(F.max_by(F.struct(*others), order).alias("__r"))
        .select(key, *[F.col(f"__r.{c}").alias(c) for c in others])
    )


def current_sales(lines: DataFrame) -> DataFrame:
    """The current version of each sale among the valid sales lines."""
    valid, _ = load_lines(lines, "sales", extra=("file_name", "line_no", "landed_at"))
    return latest_versions(valid).select(*SALES_FIELDS, "file_name", "line_no", "landed_at")


def landing_sales_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_sales(_lines(spark, data_dir))


def file_audit(lines: DataFrame) -> DataFrame:
    """Per landing file: lines, valid/invalid, repeated and late lines, arrival span."""
    file_month = F.make_date(
        F.regexp_extract("file_name", r"^landing/[^/]+/([0-9]{4})/", 1).cast("int"),
        F.regexp_extract("file_name", r"^landing/[^/]+/[0-9]{4}/([0-9]{2})/", 1).cast("int"),
        F.lit(1),
    )
    kept = ("file_name", "line_no", "line", "landed_at")
    kind = F.regexp_extract("file_name", r"^landing/([^/]+)/", 1)
    # per line: whether it is valid for its kind, and its time (the last field of both layouts)
    times = {"sales": "saletime", "listing": "listtime"}
    checked = [
        parsed_lines(lines, k, kept).select(*kept, F.col("reason").isNull().alias("__valid"), F.col(t).alias("__ts"))
        for k, t in times.items()
    ]
    others = lines.where(~kind.isin(*times)).select(*kept, F.lit(False), F.lit(None).cast("timestamp_ntz"))
    per_line = checked[0].union(checked[1]).union(others).select("*", kind.alias("kind"), file_month.alias("file_month"))
    valid = F.coalesce(F.col("__valid"), F.lit(False))
    late = valid & F.col("__ts").isNotNull() & (F.col("__ts") < F.col("file_month").cast("timestamp_ntz"))
    return per_line.groupBy("file_name").agg(
        F.first("kind").alias("kind"),
        F.first("file_month").alias("file_month"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(valid).alias("valid_lines"),
        F.count_if(~valid).alias("invalid_lines"),
        (F.count(F.lit(1)) - F.count_distinct("line")).alias("repeated_lines"),
        F.count_if(late).alias("late_lines"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_audit(_lines(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)


def _parse_sql(layout, prefix: str, extra: str) -> str:
    fields, checks = [], []
    for i, (name, kind) in enumerate(layout, 1):
        f = f"nullif(trim(p[{i}], ' \t\r'), '')"
        if kind in ("long", "short"):
            t = "BIGINT" if kind == "long" else "SMALLINT"
            v = f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]+') THEN TRY_CAST({f} AS {t}) END"
            checks.append(f"({v}) IS NOT NULL")
        elif kind == "money":
            v = f"CASE WHEN regexp_full_match({f}, '[+-]?[0-9]{{1,6}}([.][0-9]{{1,2}})?') THEN CAST({f} AS DECIMAL(8,2)) END"
            checks.append(f"({f} IS NULL OR ({v}) IS NOT NULL)")
        else:
            v = (
                f"CASE WHEN regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                f"THEN TRY_STRPTIME({f}, '%Y-%m-%d %H:%M:%S') END"
            )
            checks.append(f"({f} IS NULL OR ({v}) IS NOT NULL)")
        fields.append(f"{v} AS {name}")
    return f"""
SELECT {', '.join(fields)}, {extra}
FROM (SELECT *, string_split(line, '|') AS p FROM landing_lines WHERE starts_with(file_name, '{prefix}'))
WHERE len(p) = {len(layout)} AND {' AND '.join(checks)}
"""


SALES_FILE_LOAD_SQL = _parse_sql(SALES_LAYOUT, "landing/sales/", "file_name, line_no")
LISTING_FILE_LOAD_SQL = _parse_sql(LISTING_LAYOUT, "landing/listing/", "file_name, line_no")

SALES_LINES_SQL = _parse_sql(SALES_LAYOUT, "landing/sales/", "file_name, line_no, landed_at")
LISTING_LINES_SQL = _parse_sql(LISTING_LAYOUT, "landing/listing/", "file_name, line_no, landed_at")

LANDING_SALES_LATEST_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY salesid ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS rn
  FROM ({SALES_LINES_SQL})
) WHERE rn = 1
"""

TICKETS_LEFT_SQL = f"""
WITH l AS (
  SELECT * FROM ({LISTING_LINES_SQL})
  QUALIFY row_number() OVER (PARTITION BY listid ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
), s AS (SELECT listid, sum(qtysold) AS sold FROM ({LANDING_SALES_LATEST_SQL}) GROUP BY 1)
SELECT l.listid, numtickets AS offered, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CAST(numtickets - coalesce(sold, 0) AS BIGINT) AS tickets_left
FROM l LEFT JOIN s ON l.listid = s.listid
"""

LANDING_FILE_AUDIT_SQL = f"""
WITH s AS ({_parse_sql(SALES_LAYOUT, "landing/sales/", "file_name, line_no")}),
l AS ({_parse_sql(LISTING_LAYOUT, "landing/listing/", "file_name, line_no")}),
v AS (SELECT file_name, line_no, saletime AS ts FROM s UNION ALL SELECT file_name, line_no, listtime FROM l),
x AS (
  SELECT a.*, regexp_extract(a.file_name, '^landing/([^/]+)/', 1) AS kind,
         make_date(CAST(regexp_extract(a.file_name, '^landing/[^/]+/([0-9]{{4}})/', 1) AS INTEGER),
                   CAST(regexp_extract(a.file_name, '^landing/[^/]+/[0-9]{{4}}/([0-9]{{2}})/', 1) AS INTEGER), 1) AS file_month,
         v.line_no IS NOT NULL AS valid, v.ts
  FROM landing_lines a LEFT JOIN v ON a.file_name = v.file_name AND a.line_no = v.line_no
)
SELECT file_name, any_value(kind) AS kind, any_value(file_month) AS file_month, count(*) AS lines,
       count(*) FILTER (WHERE valid) AS valid_lines, count(*) FILTER (WHERE NOT valid) AS invalid_lines,
       count(*) - count(DISTINCT line) AS repeated_lines,
       count(*) FILTER (WHERE valid AND ts IS NOT NULL AND ts < CAST(file_month AS TIMESTAMP)) AS late_lines,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM x GROUP BY file_name
"""


def reconcile(sales: DataFrame, current: DataFrame) -> DataFrame:
    """Per sale month: how the landing files' current sales line up with the sales table.

    Both sides are reduced to one row per ``salesid`` first (exact repeats in
    the table count once, its other rows of a sale are summed; the landing
    side is already one version per sale), then full-outer-joined on ``salesid``. A sale is dated by the
    landing version when present, else by the table's earliest time.
    """
    table = sales.distinct().groupBy("salesid").agg(
        F.sum(sale_amount()).alias("t_amount"), F.min("saletime").alias("t_time"), F.count(F.lit(1)).alias("t_rows")
    )
    landed = current.select("salesid", sale_amount().alias("l_amount"), F.col("saletime").alias("l_time"), F.lit(1).alias("l_rows"))
    j = table.join(landed, "salesid", "full")
    both = F.col("t_rows").isNotNull() & F.col("l_rows").isNotNull()
    month = F.trunc(F.to_date(F.coalesce("l_time", "t_time")), "month")
    return j.groupBy(month.alias("month_start")).agg(
        F.count_if(both).alias("matched"),
        F.count_if(F.col("l_rows").isNull()).alias("table_only"),
        F.count_if(F.col("t_rows").isNull()).alias("landing_only"),
        F.count_if(both & ~F.col("t_amount").eqNullSafe(F.col("l_amount"))).alias("amount_mismatches"),
        F.sum("t_amount").cast("decimal(28,2)").alias("table_amount"),
        F.sum("l_amount").cast("decimal(28,2)").alias("landing_amount"),
    )


def landing_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales table versus the current sales of the landing files, per sale month."""
    return reconcile(tables.load(spark, data_dir, "ticket_sales"), current_sales(_lines(spark, data_dir)))


def table_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the landing files' current sales would change in the sales table, key by key."""
    old = tables.load(spark, data_dir, "ticket_sales")
    landed = current_sales(_lines(spark, data_dir)).select(*SALES_FIELDS)
    # a comparison reads both versions several times: parse and join once
    location = fresh_location(spark, "landed_sales")
    not_exists(old, landed, "salesid").unionByName(landed).write.parquet(location)
    return difference(old, spark.read.parquet(location), "salesid")


_DIFFERS = ", ".join(
    f"CASE WHEN list_sort(list(DISTINCT coalesce({c}::VARCHAR, '\\N')) FILTER (WHERE side = 0)) <> "
    f"list_sort(list(DISTINCT coalesce({c}::VARCHAR, '\\N')) FILTER (WHERE side = 1)) THEN '{c}' END" for c in SALES_FIELDS)

TABLE_DIFFERENCE_SQL = f"""
WITH c AS (SELECT {", ".join(SALES_FIELDS)} FROM ({LANDING_SALES_LATEST_SQL})),
n AS (SELECT * FROM ticket_sales WHERE salesid NOT IN (SELECT salesid FROM c) UNION ALL SELECT * FROM c),
b AS (SELECT *, 0 AS side FROM ticket_sales UNION ALL SELECT *, 1 FROM n),
g AS (
  SELECT salesid AS id, count(*) FILTER (WHERE side = 0) AS old_rows, count(*) FILTER (WHERE side = 1) AS new_rows,
         concat_ws(',', {_DIFFERS}) AS names,
         list_sort(list(concat_ws('|', {", ".join(f"coalesce({c}::VARCHAR, '-')" for c in SALES_FIELDS)})) FILTER (WHERE side = 0)) AS old_bag,
         list_sort(list(concat_ws('|', {", ".join(f"coalesce({c}::VARCHAR, '-')" for c in SALES_FIELDS)})) FILTER (WHERE side = 1)) AS new_bag
  FROM b GROUP BY salesid
)
SELECT id, CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed' ELSE 'changed' END AS change, old_rows, new_rows,
       CASE WHEN old_rows > 0 AND new_rows > 0 THEN names END AS changed_columns
FROM g WHERE old_bag IS DISTINCT FROM new_bag
"""


# ---------------------------------------------------------------- member files


def parsed_members(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Member lines with their place, typed fields and ``reason``, the first rule a line breaks (null when valid)."""
    return parse_lines(lines, SPECS["members"], ("file_name", "line_no", *keep))


def load_members(target: DataFrame, lines: DataFrame, location: str) -> dict[str, DataFrame]:
    """Upsert all member files into ``target`` by ``userid``, as if one after the other by name.

    A file's lines replace what the target holds of their members, so each
    member ends with the lines of the last file that names it: one aggregate
    and one join do what a load per file would. ``members`` is the new target;
    every line is stored under ``location`` first, invalid ones with the reason, and
    the counts per file beside them.
    """
    names = SPECS["members"].names
    parsed_members(lines).write.parquet(location)
    stored = lines.sparkSession.read.parquet(location)
    valid = stored.where(F.col("reason").isNull())
    last = valid.groupBy("userid").agg(F.max("file_name").alias("file_name"))
    newest = valid.join(last, ["userid", "file_name"]).select(*names)
    members = not_exists(target, last, "userid").select(*names).unionByName(newest)
    stored.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(F.col("reason").isNotNull()).alias("quarantined_lines")).write.parquet(f"{location}_counts")
    quarantined = stored.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")
    return {"members": members, "quarantined": quarantined, "counts": lines.sparkSession.read.parquet(f"{location}_counts")}


def member_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The member table after loading all member files into a copy of it, its row count checked."""
    target = tables.load(spark, data_dir, "members")
    loaded = load_members(target, tables.load(spark, data_dir, "member_lines"), fresh_location(spark, "member_lines"))
    db, table = fresh_database(spark, "member_files"), "members"
    spark.sql(f"CREATE DATABASE {db}")
    parquet_table(loaded["members"], f"{db}.{table}")
    result = spark.table(f"{db}.{table}")
    enforce(value_check(table, result, loaded["members"].count()))
    return result


_MEMBERS = SPECS["members"].names

MEMBER_LINES_SQL = f"""
SELECT CAST(f[1] AS BIGINT) AS userid, {", ".join(f"nullif(f[{i}], '') AS {n}" for i, n in enumerate(_MEMBERS[1:8], 2))},
       {", ".join(f"CASE WHEN f[{i}] <> '' THEN lower(f[{i}]) IN ('true', 't', 'yes', 'y', '1') END AS {n}"
                  for i, n in enumerate(_MEMBERS[8:], 9))},
       landed_at, file_name, line_no
FROM (SELECT *, string_split(line, '|') AS f FROM member_lines)
WHERE len(f) = 18 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
  AND length(f[2]) <= 8 AND length(f[3]) <= 30 AND length(f[4]) <= 30 AND length(f[5]) <= 30
  AND length(f[6]) <= 2 AND length(f[7]) <= 100 AND length(f[8]) <= 14
  AND len(list_filter(f[9:18], lambda x: lower(x) NOT IN ('', 'true', 't', 'yes', 'y', '1', 'false', 'f', 'no', 'n', '0'))) = 0
"""

MEMBER_FILE_LOAD_SQL = f"""
WITH n AS (SELECT * FROM ({MEMBER_LINES_SQL}) QUALIFY file_name = max(file_name) OVER (PARTITION BY userid))
SELECT * FROM members WHERE userid IS NULL OR userid NOT IN (SELECT userid FROM n)
UNION ALL
SELECT * EXCLUDE (landed_at, file_name, line_no) FROM n
"""


# ---------------------------------------------------------------- resumable file-by-file loads

BATCH_TARGET_COLUMNS = ", ".join(
    [
        "salesid bigint, listid bigint, sellerid bigint, buyerid bigint, eventid bigint, dateid smallint",
        "qtysold smallint, pricepaid decimal(8,2), commission decimal(8,2), saletime timestamp_ntz, file_name string",
    ]
)


def file_order(lines: DataFrame, prefix: str = "landing/sales/") -> list[str]:
    """Landing files of one kind in apply order: smallest landed_at, ties by name.

    Only file names reach the driver (one per landing file).
    """
    rows = (
        lines.where(F.col("file_name").startswith(prefix))
        .groupBy("file_name")
        .agg(F.min("landed_at").alias("first"))
        .orderBy("first", "file_name")
        .select("file_name")
        .collect()
    )
    return [r[0] for r in rows]


def finished_files(spark: SparkSession, ledger: str) -> set[str]:
    """Files recorded as applied in the ledger folder."""
    spark.createDataFrame([], "file_name string").write.mode("ignore").parquet(f"{ledger}/step=-1")
    return {r[0] for r in spark.read.schema("file_name string").parquet(ledger).select("file_name").collect()}


def staged_from_files(valid: DataFrame, files: list[str]) -> DataFrame:
    """Valid sales lines of ``files`` as they stand after applying the files in order.

    ``valid`` holds the parsed valid sales lines with their ``file_name``.
    Within one step, a sale in several files keeps only the lines of the last of them.
    """
    if len(files) == 1:
        return valid.where(F.col("file_name") == files[0])
    rank = F.create_map(*[x for i, f in enumerate(files) for x in (F.lit(f), F.lit(i))])
    ranked = valid.where(F.col("file_name").isin(files)).withColumn("__rk", F.element_at(rank, F.col("file_name")))
    last = ranked.groupBy("salesid").agg(F.max("__rk").alias("__rk"))
    return ranked.join(last, ["salesid", "__rk"], "left_semi").drop("__rk")


def apply_landing_files(
    spark: SparkSession,
    lines: DataFrame,
    table: str,
    ledger: str,
    files_per_step: int = 1,
    max_steps: int | None = None,
) -> int:
    """Apply pending sales files to ``table`` as keyed upserts; returns the steps run.

    Each step upserts the valid lines of its files on ``salesid`` and
    publishes the table atomically, then records the files in the ledger
    folder (one new file per step). Files already in the ledger are skipped,
    so a rerun after a stop continues with the rest; a step interrupted
    between publishing and recording is simply applied again, which yields
    the same table.
    """
    done = finished_files(spark, ledger)
    pending = [f for f in file_order(lines) if f not in done]
    if not pending:
        return 0
    # parse the pending files once; the checkpoint in the shared folder cuts the lineage
    ensure_checkpoint_dir(spark)
    valid = load_lines(lines.where(F.col("file_name").isin(pending)), "sales", extra=("file_name",))[0].checkpoint()
    steps = 0
    for i in range(0, len(pending), max(1, files_per_step)):
        if max_steps is not None and steps >= max_steps:
            break
        chunk = pending[i : i + max(1, files_per_step)]
        upsert_table(table, staged_from_files(valid, chunk), ["salesid"])
        step = len(done) + i
        # a new folder per record: a step recorded twice (after a stop) only repeats names
        spark.createDataFrame([(f,) for f in chunk], "file_name string").write.mode("errorifexists").parquet(
            f"{ledger}/step={step}_{uuid.uuid4().hex[:8]}"
        )
        steps += 1
    return steps


def landing_batch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sales files one by one, stopping halfway, then resume and rerun."""

    lines = _lines(spark, data_dir)
    db = fresh_database(spark, "landing")
    spark.sql(f"CREATE DATABASE {db}")
    table = f"{db}.sales_current"
    root = fresh_location(spark, "landing_batches")
    create_keyed_table(spark, table, BATCH_TARGET_COLUMNS, "salesid", f"{root}/table")
    half = max(1, len(file_order(lines)) // 2)
    apply_landing_files(spark, lines, table, f"{root}/ledger", max_steps=half)
    apply_landing_files(spark, lines, table, f"{root}/ledger")
    apply_landing_files(spark, lines, table, f"{root}/ledger")
    return spark.table(table)


LANDING_BATCH_RESUME_SQL = f"""
WITH v AS ({_parse_sql(SALES_LAYOUT, "landing/sales/", "file_name")}),
f AS (SELECT file_name, min(landed_at) AS first FROM landing_lines WHERE starts_with(file_name, 'landing/sales/')
      GROUP BY file_name),
r AS (SELECT file_name, row_number() OVER (ORDER BY first, file_name) AS rk FROM f),
vv AS (SELECT v.*, r.rk FROM v JOIN r USING (file_name)),
l AS (SELECT salesid, max(rk) AS rk FROM vv GROUP BY salesid)
SELECT vv.salesid, listid, sellerid, buyerid, eventid, dateid, qtysold, pricepaid, commission, saletime, file_name
FROM vv JOIN l ON vv.salesid = l.salesid AND vv.rk = l.rk
"""

LANDING_RECONCILIATION_SQL = f"""
WITH t AS (
  SELECT salesid, sum(round(pricepaid * qtysold, 2)) AS t_amount, min(saletime) AS t_time, count(*) AS t_rows
  FROM (SELECT DISTINCT * FROM ticket_sales) GROUP BY salesid
), l AS (
  SELECT salesid, round(pricepaid * qtysold, 2) AS l_amount, saletime AS l_time, 1 AS l_rows
  FROM ({LANDING_SALES_LATEST_SQL})
), j AS (
  SELECT coalesce(t.salesid, l.salesid) AS salesid, t_amount, t_time, t_rows, l_amount, l_time, l_rows
  FROM t FULL OUTER JOIN l ON t.salesid = l.salesid
)
SELECT CAST(date_trunc('month', coalesce(l_time, t_time)) AS DATE) AS month_start,
       count(*) FILTER (WHERE t_rows IS NOT NULL AND l_rows IS NOT NULL) AS matched,
       count(*) FILTER (WHERE l_rows IS NULL) AS table_only,
       count(*) FILTER (WHERE t_rows IS NULL) AS landing_only,
       count(*) FILTER (WHERE t_rows IS NOT NULL AND l_rows IS NOT NULL AND t_amount IS DISTINCT FROM l_amount) AS amount_mismatches,
       CAST(sum(t_amount) AS DECIMAL(28,2)) AS table_amount,
       CAST(sum(l_amount) AS DECIMAL(28,2)) AS landing_amount
FROM j GROUP BY 1
"""
