"""Enriched sales, the gold tables built from it, and the monthly sales report.

Enriched sales is every ticket sale left-joined to its listing, its seller
and buyer (one member table in two roles), its show, its day, and the
category of its show. No sale is dropped, and because no key is enforced
anywhere, a key repeated on any lookup side multiplies the sale: the gold
tables hold one row per sale and join match.

Plan shape: the two fixed-size lookups (calendar days, categories) are
broadcast; the show name and the show's categories are combined into one
show-level lookup first, so the large sales side is joined on ``eventid``
only once, and not shuffled for it unless there are very many shows. The other
growing lookups (listings, members) are left to the planner, which broadcasts
them when it measures them small and otherwise sort-merge joins them. Sales of hot sellers, buyers and shows (one show or
broker may hold a third of all sales) are spread over many tasks by salted
joins, so no task receives a hot key whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.functions import commission_percent, full_name, sale_amount
from boxoffice.operators.joins import (
    BROADCAST_ROW_LIMIT,
    broadcast_if_small,
    find_hot_keys,
    left_lookup,
    repeated_lookup,
    salted_lookup,
    with_salts,
)

# smallint keys bound the fixed lookups: at most this many distinct days or categories
SMALLINT_KEYS = 65_536

ENRICHED_COLUMNS = (
    "salesid",
    "saletime",
    "caldate",
    "pricepaid",
    "qtysold",
    "commission",
    "eventname",
    "seller",
    "buyer",
    "catgroup",
    "catname",
)

# the measures every gold table and the export carry, in order
CORE_COLUMNS = ("pricepaid", "qtysold", "sale_amount", "commission", "commission_prcnt", "eventname", "seller", "buyer")

BY_CATEGORY_PARTITIONS = ("catgroup", "catname")
BY_DATE_PARTITIONS = ("year", "month")


def event_category_lookup(shows: DataFrame, categories: DataFrame) -> DataFrame:
    """Distinct ``(eventid, catgroup, catname)`` of shows left-joined to categories."""
    cats = broadcast_if_small(categories.select("catid", "catgroup", "catname"), SMALLINT_KEYS)
    return (
        shows.select("eventid", "catid")
        .join(cats, "catid", "left")
        .select("eventid", "catgroup", "catname")
        .distinct()
    )


def show_lookup(shows: DataFrame, categories: DataFrame) -> DataFrame:
    """One row per show row and category match: ``eventid, eventname, catgroup, catname``.

    Joining a sale to the shows and then to the category lookup on the same
    key yields, per sale, every pair of a show row and a lookup row; building
    those pairs on the (much smaller) show side first gives the same rows and
    lets the sales side be shuffled once for both.
    """
    lookup = event_category_lookup(shows, categories)
    return shows.select("eventid", "eventname").join(lookup, "eventid", "inner")


def sales_in_category(sales: DataFrame, shows: DataFrame, categories: DataFrame, group: str, name: str) -> DataFrame:
    """The sales that enriched sales show in this category, found before any other join.

    A sale whose show has several categories is among them, so its enriched rows still have to be filtered.
    """
    lookup = event_category_lookup(shows, categories)
    wanted = lookup.where((F.col("catgroup") == group) & (F.col("catname") == name)).select("eventid")
    return sales.join(broadcast_if_small(wanted, wanted.count()), "eventid", "left_semi").select(*sales.columns)


def enriched_sales_from(
    sales: DataFrame,
    listings: DataFrame,
    members: DataFrame,
    shows: DataFrame,
    calendar: DataFrame,
    categories: DataFrame,
    calendar_columns: tuple[str, ...] = ("caldate",),
    split_hot_keys: bool = True,
    name: Column | None = None,
) -> DataFrame:
    """The enriched sales relation over the given tables.

    With ``split_hot_keys`` one light pass over the sales' seller, buyer and
    (if there are very many shows) show ids finds values holding more rows than two average shuffle
    partitions (a festival show, a broker); their sales are spread over
    several tasks by a salted join instead of landing in one. ``name`` is how a
    member's name is written, by default its two parts with a space between.
    """
    of_show = {c: c for c in ("eventname", "catgroup", "catname")}
    lookup = show_lookup(shows, categories)
    n_shows = lookup.count()
    few_shows = n_shows <= BROADCAST_ROW_LIMIT
    hot = find_hot_keys(sales, ("sellerid", "buyerid") if few_shows else ("sellerid", "buyerid", "eventid")) if split_hot_keys else {}
    out = repeated_lookup(with_salts(sales, hot), listings, "listid")
    names = members.select("userid", (full_name() if name is None else name).alias("__name"))
    out = salted_lookup(out, names, ("sellerid", "userid"), {"seller": "__name"}, hot.get("sellerid"))
    out = salted_lookup(out, names, ("buyerid", "userid"), {"buyer": "__name"}, hot.get("buyerid"))
    if few_shows:
        out = left_lookup(out, lookup, "eventid", of_show, max_rows=n_shows)
    else:
        out = salted_lookup(out, lookup, ("eventid", "eventid"), of_show, hot.get("eventid"))
    out = left_lookup(
        out,
        calendar,
        "dateid",
        {c: c for c in calendar_columns},
        max_rows=SMALLINT_KEYS,
    )
    return out


def _load_enriched(spark: SparkSession, data_dir: str, calendar_columns=("caldate",)) -> DataFrame:
    t = tables.load_all(spark, data_dir, ("ticket_sales", "listings", "members", "shows", "calendar", "categories"))
    return enriched_sales_from(
        t["ticket_sales"], t["listings"], t["members"], t["shows"], t["calendar"], t["categories"], calendar_columns
    )


def gold_by_category_rows(enriched: DataFrame) -> DataFrame:
    """Gold columns partitioned by category: core measures plus ``bucket_catname``."""
    return enriched.select(
        "caldate",
        "pricepaid",
        "qtysold",
        sale_amount().alias("sale_amount"),
        "commission",
        commission_percent().alias("commission_prcnt"),
        "eventname",
        "seller",
        "buyer",
        F.col("catname").alias("bucket_catname"),
        "catgroup",
        "catname",
    )


def gold_by_date_rows(enriched: DataFrame) -> DataFrame:
    """Gold columns partitioned by year and month text (as stored, padded)."""
    return enriched.select(
        "caldate",
        "pricepaid",
        "qtysold",
        sale_amount().alias("sale_amount"),
        "commission",
        commission_percent().alias("commission_prcnt"),
        "eventname",
        "seller",
        "buyer",
        "catgroup",
        "catname",
        F.col("month").alias("bucket_month"),
        "year",
        "month",
    )


def monthly_report(gold: DataFrame) -> DataFrame:
    """Per year and month number of ``caldate``: rounded sums and row count.

    Rows with no day form one group with null year and month, sorted last.
    The aggregate is partial on each task before the shuffle, so a month
    holding a large share of sales costs no more than any other.
    """
    return (
        gold.groupBy(
            F.year("caldate").cast("int").alias("sales_year"),
            F.month("caldate").cast("int").alias("sales_month"),
        )
        .agg(
            F.round(F.sum("sale_amount"), 2).cast("decimal(26,2)").alias("sum_sales"),
            F.round(F.sum("commission"), 2).cast("decimal(19,2)").alias("sum_commission"),
            F.count(F.lit(1)).alias("order_volume"),
        )
        .orderBy(F.col("sales_year").asc_nulls_last(), F.col("sales_month").asc_nulls_last())
    )


# ---------------------------------------------------------------- queries


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale with its show, seller, buyer, day and category."""
    return _load_enriched(spark, data_dir).select(*ENRICHED_COLUMNS)


def event_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct show-to-category lookup."""
    return event_category_lookup(tables.load(spark, data_dir, "shows"), tables.load(spark, data_dir, "categories"))


def sale_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale: amount and commission percentage, exactly rounded."""
    return tables.load(spark, data_dir, "ticket_sales").select(
        "salesid",
        "pricepaid",
        "qtysold",
        "commission",
        sale_amount().alias("sale_amount"),
        commission_percent().alias("commission_prcnt"),
    )


def sale_party_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale, the seller's and buyer's full names from one member table in two roles."""
    sales = tables.load(spark, data_dir, "ticket_sales").select("salesid", "sellerid", "buyerid")
    names = tables.load(spark, data_dir, "members").select("userid", full_name().alias("__name"))
    hot = find_hot_keys(sales, ("sellerid", "buyerid"))
    out = salted_lookup(with_salts(sales, hot), names, ("sellerid", "userid"), {"seller": "__name"}, hot.get("sellerid"))
    out = salted_lookup(out, names, ("buyerid", "userid"), {"buyer": "__name"}, hot.get("buyerid"))
    return out.select("salesid", "sellerid", "buyerid", "seller", "buyer")


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship monthly report over the by-category gold rows.

    The gold rows are enriched sales with their measures; the report needs
    only ``caldate``, ``sale_amount`` and ``commission``, and Catalyst prunes
    everything else from the scans (the joins stay, since they multiply rows).
    """
    return monthly_report(gold_by_category_rows(_load_enriched(spark, data_dir)))


def monthly_sales_by_date_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same report from the by-date gold rows; equal to :func:`monthly_sales`."""
    enriched = _load_enriched(spark, data_dir, ("caldate", "year", "month"))
    return monthly_report(gold_by_date_rows(enriched))


# ---------------------------------------------------------------- reference SQL
# DuckDB SQL over the marketplace tables registered as views under their own
# names. Commission percentages use integer cents, since DuckDB divides
# decimals as doubles.

ENRICHED_SALES_SQL = """
WITH lookup AS (
  SELECT DISTINCT s.eventid, c.catgroup, c.catname
  FROM shows s LEFT JOIN categories c ON s.catid = c.catid
)
SELECT t.salesid, t.saletime, d.caldate, t.pricepaid, t.qtysold, t.commission, e.eventname,
       su.firstname || ' ' || su.lastname AS seller,
       bu.firstname || ' ' || bu.lastname AS buyer,
       k.catgroup, k.catname
FROM ticket_sales t
LEFT JOIN listings l ON t.listid = l.listid
LEFT JOIN members su ON t.sellerid = su.userid
LEFT JOIN members bu ON t.buyerid = bu.userid
LEFT JOIN shows e ON t.eventid = e.eventid
LEFT JOIN calendar d ON t.dateid = d.dateid
LEFT JOIN lookup k ON t.eventid = k.eventid
"""

# commission percent of a sale: round-half-up of commission*100/amount, in cents
_PRCNT_SQL = """CASE WHEN CAST(round(pricepaid * qtysold * 100) AS BIGINT) = 0 THEN NULL
  ELSE CAST(((20000 * CAST(round(commission * 100) AS BIGINT) + CAST(round(pricepaid * qtysold * 100) AS BIGINT))
        // (2 * CAST(round(pricepaid * qtysold * 100) AS BIGINT))) * 0.01 AS DECIMAL(15,2)) END"""

SALE_MEASURES_SQL = f"""
SELECT salesid, pricepaid, qtysold, commission,
       CAST(round(pricepaid * qtysold, 2) AS DECIMAL(15,2)) AS sale_amount,
       {_PRCNT_SQL} AS commission_prcnt
FROM ticket_sales
"""

EVENT_CATEGORY_LOOKUP_SQL = """
SELECT DISTINCT s.eventid, c.catgroup, c.catname
FROM shows s LEFT JOIN categories c ON s.catid = c.catid
"""

SALE_PARTY_NAMES_SQL = """
SELECT t.salesid, t.sellerid, t.buyerid,
       su.firstname || ' ' || su.lastname AS seller,
       bu.firstname || ' ' || bu.lastname AS buyer
FROM ticket_sales t
LEFT JOIN members su ON t.sellerid = su.userid
LEFT JOIN members bu ON t.buyerid = bu.userid
"""

GOLD_BY_CATEGORY_SQL = f"""
WITH enriched AS ({ENRICHED_SALES_SQL})
SELECT caldate, pricepaid, qtysold,
       CAST(round(pricepaid * qtysold, 2) AS DECIMAL(15,2)) AS sale_amount,
       commission, {_PRCNT_SQL} AS commission_prcnt,
       eventname, seller, buyer, catname AS bucket_catname, catgroup, catname
FROM enriched
"""

GOLD_BY_DATE_SQL = """
WITH lookup AS (
  SELECT DISTINCT s.eventid, c.catgroup, c.catname
  FROM shows s LEFT JOIN categories c ON s.catid = c.catid
)
SELECT d.caldate, t.pricepaid, t.qtysold,
       CAST(round(t.pricepaid * t.qtysold, 2) AS DECIMAL(15,2)) AS sale_amount,
       t.commission, """ + _PRCNT_SQL.replace("pricepaid", "t.pricepaid").replace("qtysold", "t.qtysold").replace(
    "commission", "t.commission"
) + """ AS commission_prcnt,
       e.eventname,
       su.firstname || ' ' || su.lastname AS seller,
       bu.firstname || ' ' || bu.lastname AS buyer,
       k.catgroup, k.catname, d.month AS bucket_month, d.year, d.month
FROM ticket_sales t
LEFT JOIN listings l ON t.listid = l.listid
LEFT JOIN members su ON t.sellerid = su.userid
LEFT JOIN members bu ON t.buyerid = bu.userid
LEFT JOIN shows e ON t.eventid = e.eventid
LEFT JOIN calendar d ON t.dateid = d.dateid
LEFT JOIN lookup k ON t.eventid = k.eventid
"""

MONTHLY_SALES_SQL = f"""
WITH gold AS ({GOLD_BY_CATEGORY_SQL})
SELECT CAST(year(caldate) AS INTEGER) AS sales_year, CAST(month(caldate) AS INTEGER) AS sales_month,
       CAST(round(sum(sale_amount), 2) AS DECIMAL(26,2)) AS sum_sales,
       CAST(round(sum(commission), 2) AS DECIMAL(19,2)) AS sum_commission,
       count(*) AS order_volume
FROM gold
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
"""
