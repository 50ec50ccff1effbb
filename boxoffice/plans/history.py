"""How things changed over time: versions of members, and monthly totals as they were known."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.functions import month_start, sale_amount
from boxoffice.operators.asof import as_of
from boxoffice.plans.landing import MEMBER_LINES_SQL, SALES_LINES_SQL, parsed_members
from boxoffice.schema import SPECS
from boxoffice.sources.landing import load_lines

LANDED = ("landed_at", "file_name", "line_no")


def member_versions(lines: DataFrame) -> DataFrame:
    """One row per version of a member's details, with the time span in which it held.

    Valid lines are taken in the order in which they landed. A line that
    repeats the details of the one before it starts no version.
    """
    names = SPECS["members"].names
    valid = parsed_members(lines, keep=("landed_at",)).where(F.col("reason").isNull())
    details = F.struct(*(n for n in names if n != "userid"))
    before = F.lag(details).over(Window.partitionBy("userid").orderBy(*LANDED))
    changes = valid.withColumn("changed", ~details.eqNullSafe(before)).where("changed")
    order = Window.partitionBy("userid").orderBy(*LANDED)
    return changes.select(
        "userid", F.row_number().over(order).alias("version"), *(n for n in names if n != "userid"),
        F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(order).alias("valid_to"),
    )


def member_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versions of every member in the monthly member files."""
    return member_versions(tables.load(spark, data_dir, "member_lines"))


def with_parties_as_known(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Each sale with the version, city and state of its buyer and its seller as known when it happened."""
    found = sales.select("salesid", "saletime", "buyerid", "sellerid")
    for role in ("buyer", "seller"):
        shown = {f"{role}_{c}": c for c in ("version", "city", "state")}
        found = as_of(found, versions, (f"{role}id", "userid"), ("saletime", "valid_from"), shown, ("version",))
    known = lambda role: (f"{role}id", *(f"{role}_{c}" for c in ("version", "city", "state")))
    return found.select("salesid", "saletime", *known("buyer"), *known("seller"))


def sales_with_member_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its parties' homes at its time, so that later moves change no regional report."""
    versions = member_versions(tables.load(spark, data_dir, "member_lines"))
    return with_parties_as_known(tables.load(spark, data_dir, "ticket_sales"), versions)


def sales_as_known(lines: DataFrame) -> DataFrame:
    """Per sale month and later month start: the month's sales as known at that moment, and the change since the last.

    A version of a sale counts from the first month start after it landed
    and stops counting when the sale's next version does. These changes are summed
    per pair of months before anything is added up over time, so the running
    totals only see a few rows per month.
    """
    valid, _ = load_lines(lines, "sales", extra=LANDED)
    known = F.add_months(F.trunc(F.to_date("landed_at"), "month"), 1)
    replaced = F.lead("known_at").over(Window.partitionBy("salesid").orderBy(*LANDED))
    versions = valid.withColumn("known_at", known).withColumn("replaced_at", replaced)
    change = lambda at, sign: F.struct(F.col(at).alias("known_at"), F.lit(sign).alias("sign"))
    amount = F.coalesce(sale_amount(), F.lit(0))
    changes = versions.select(
        month_start("saletime").alias("month_start"), amount.alias("amount"),
        F.explode(F.array(change("known_at", 1), change("replaced_at", -1))).alias("c"),
    ).where("c.known_at is not null")
    summed = changes.groupBy("month_start", "c.known_at").agg(
        F.sum("c.sign").alias("sales"), F.sum(F.col("amount") * F.col("c.sign")).alias("amount"))
    summed = summed.withColumn("last", F.max("known_at").over(Window.partitionBy())).where("month_start is not null")
    spans = summed.groupBy("month_start", "last").agg(F.min("known_at").alias("first"))
    moments = spans.select("month_start", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("known_at"))
    by_month = Window.partitionBy("month_start").orderBy("known_at")
    totals = moments.join(summed.drop("last"), ["month_start", "known_at"], "left").select(
        "month_start", "known_at", F.sum("sales").over(by_month).alias("sales"),
        F.coalesce(F.sum("amount").over(by_month), F.lit(0)).cast("decimal(28,2)").alias("sum_sales"))
    # a month without known sales has a sum of zero, so the row before is right even if it is left out below
    earlier = F.coalesce(F.lag("sum_sales").over(by_month), F.lit(0))
    revised = totals.withColumn("revision", (F.col("sum_sales") - earlier).cast("decimal(28,2)"))
    return revised.where("sales > 0")


def monthly_sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each month's sales total was revised as late sales and corrections landed."""
    return sales_as_known(tables.load(spark, data_dir, "landing_lines"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

MEMBER_HISTORY_SQL = f"""
WITH v AS ({MEMBER_LINES_SQL}), c AS (
  SELECT *, row_number() OVER w AS place, lag(columns(* EXCLUDE (userid, landed_at, file_name, line_no))) OVER w AS "before_\\0"
  FROM v WINDOW w AS (PARTITION BY userid ORDER BY landed_at, file_name, line_no)
), d AS (
  SELECT * FROM c WHERE place = 1 OR {" OR ".join(f"{n} IS DISTINCT FROM before_{n}" for n in SPECS["members"].names[1:])}
)
SELECT userid, CAST(row_number() OVER w AS INTEGER) AS version, {", ".join(SPECS["members"].names[1:])},
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM d WINDOW w AS (PARTITION BY userid ORDER BY landed_at, file_name, line_no)
"""

SALES_WITH_MEMBER_AS_KNOWN_SQL = f"""
WITH v AS ({MEMBER_HISTORY_SQL})
SELECT s.salesid, s.saletime, s.buyerid, b.version AS buyer_version, b.city AS buyer_city, b.state AS buyer_state,
       s.sellerid, a.version AS seller_version, a.city AS seller_city, a.state AS seller_state
FROM ticket_sales s
LEFT JOIN v b ON b.userid = s.buyerid AND b.valid_from <= s.saletime AND (b.valid_to > s.saletime OR b.valid_to IS NULL)
LEFT JOIN v a ON a.userid = s.sellerid AND a.valid_from <= s.saletime AND (a.valid_to > s.saletime OR a.valid_to IS NULL)
"""

MONTHLY_SALES_REVISIONS_SQL = f"""
WITH v AS ({SALES_LINES_SQL}), k AS (
  SELECT unnest(generate_series(date_trunc('month', min(landed_at)), date_trunc('month', max(landed_at)) + INTERVAL 1 MONTH,
                                INTERVAL 1 MONTH)) AS known_at FROM v
), known AS (
  SELECT * FROM k JOIN v ON v.landed_at < k.known_at
  QUALIFY row_number() OVER (PARTITION BY known_at, salesid ORDER BY landed_at DESC, file_name DESC, line_no DESC) = 1
), t AS (
  SELECT CAST(date_trunc('month', saletime) AS DATE) AS month_start, CAST(known_at AS DATE) AS known_at, count(*) AS sales,
         coalesce(sum(round(pricepaid * qtysold, 2)), 0) AS sum_sales
  FROM known WHERE saletime IS NOT NULL GROUP BY 1, 2
)
SELECT t.month_start, t.known_at, t.sales, CAST(t.sum_sales AS DECIMAL(28,2)) AS sum_sales,
       CAST(t.sum_sales - coalesce(b.sum_sales, 0) AS DECIMAL(28,2)) AS revision
FROM t LEFT JOIN t b ON b.month_start = t.month_start AND b.known_at = t.known_at - INTERVAL 1 MONTH
"""
