"""Tickets on offer over time, and what was known about each listing when it was placed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.functions.time import epoch_seconds
from boxoffice.plans.reports import leading_row

LAST_DAY = "2009-12-31"  # the last whole day in the data
LISTINGS_PER_TASK = 50_000


def current_offers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(listings, sales, endings)`` with one row per listing, sale and ended listing."""
    t = tables.load_all(spark, data_dir, ("listings", "ticket_sales", "listing_endings"))
    return (
        leading_row(t["listings"], "listid", "numtickets", "listtime"),
        leading_row(t["ticket_sales"], "salesid", "qtysold", "saletime"),
        t["listing_endings"].groupBy("listid").agg(F.max("endtime").alias("endtime")),
    )


def open_tickets(listings: DataFrame, sales: DataFrame, endings: DataFrame, last_day: str = LAST_DAY) -> DataFrame:
    """Per show and day: listings still open at the day's end, tickets left in them, lowest asking price.

    A listing's days are cut where it sold tickets, which gives stretches with
    the same number left. A show's stretches with the same first and last day are added up,
    which leaves even the largest show few of them. They unfold into days only after
    each show's have been brought together, so days are never shuffled, and a
    task holds those of a bounded number of listings.
    """
    sold = sales.where(F.col("saletime").isNotNull()).groupBy("listid", F.to_date("saletime").alias("day")).agg(
        F.sum("qtysold").alias("qty"))
    offered = listings.where(F.col("listtime").isNotNull()).withColumn("listed", F.to_date("listtime"))
    known = offered.join(endings, "listid", "left").join(sold, "listid", "left")
    change = lambda day, qty: F.struct(day.alias("day"), qty.cast("long").alias("qty"))
    changes = F.array(change(F.col("listed"), F.lit(0)), change(F.greatest("listed", "day"), F.coalesce("qty", F.lit(0))))
    last = F.least(F.lit(last_day).cast("date"), F.date_sub(F.to_date("endtime"), 1))
    rows = known.select("listid", "eventid", "numtickets", "priceperticket", last.alias("last"), F.explode(changes).alias("c"))
    # a listing has two rows per day with sales at most
    by_day = Window.partitionBy("listid").orderBy("c.day")
    stretches = rows.select(
        "eventid", "priceperticket", F.col("c.day").alias("first"),
        F.least("last", F.date_sub(F.lead("c.day").over(by_day), 1)).alias("last"),
        (F.col("numtickets") - F.sum("c.qty").over(by_day)).alias("tickets"),
    ).where("tickets > 0 and first <= last")
    spans = stretches.groupBy("eventid", "first", "last").agg(
        F.count(F.lit(1)).alias("listings"), F.sum("tickets").alias("tickets"), F.min("priceperticket").alias("price"))
    tasks = max(int(listings.sparkSession.conf.get("spark.sql.shuffle.partitions")), listings.count() // LISTINGS_PER_TASK)
    days = spans.repartition(tasks, "eventid").select("*", F.explode(F.sequence("first", "last")).alias("day"))
    return days.groupBy("eventid", "day").agg(
        F.sum("listings").alias("open_listings"), F.sum("tickets").alias("open_tickets"), F.min("price").alias("lowest_price"))


def open_tickets_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Supply of every show, day by day."""
    return open_tickets(*current_offers(spark, data_dir))


def _known_before(listings: DataFrame, sales: DataFrame, key: str) -> DataFrame:
    """Per listing: listings, tickets sold and prices of the same ``key`` from before its time.

    Whole earlier days and hours come from their totals, the listing's own hour
    from a window over that hour alone, so a broker or show with a large share of
    all rows is spread over its hours.
    """
    micros = lambda c: F.round(epoch_seconds(c) * 1_000_000).cast("long").alias("at")
    none = F.lit(None)
    placed = listings.select(key, "listid", micros("listtime"), F.to_date("listtime").alias("day"), F.lit(1).alias("listings"),
                             F.lit(0).alias("tickets"), F.col("priceperticket").alias("price"))
    sold = sales.select(key, none.cast("long").alias("listid"), micros("saletime"), F.to_date("saletime").alias("day"),
                        F.lit(0).alias("listings"), F.col("qtysold").cast("int").alias("tickets"),
                        none.cast("decimal(8,2)").alias("price"))
    events = placed.unionByName(sold).where(F.col("at").isNotNull() & F.col(key).isNotNull())
    sums = {"listings": F.sum("listings"), "tickets": F.sum("tickets"), "price": F.sum("price"), "priced": F.count("price")}
    events = events.withColumn("hour", F.floor(F.col("at") / 3_600_000_000))
    earlier = lambda order, *of: Window.partitionBy(key, *of).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    hourly = events.groupBy(key, "day", "hour").agg(*(s.alias(n) for n, s in sums.items()))
    daily = hourly.groupBy(key, "day").agg(*(F.sum(n).alias(n) for n in sums)).select(
        key, "day", *(F.sum(n).over(earlier("day")).alias(f"days_{n}") for n in sums))
    hourly = hourly.select(key, "day", "hour", *(F.sum(n).over(earlier("hour", "day")).alias(f"hours_{n}") for n in sums))
    same_hour = Window.partitionBy(key, "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    within = events.select(key, "hour", "listid", *(s.over(same_hour).alias(f"hour_{n}") for n, s in sums.items()))
    total = lambda n: sum((F.coalesce(f"{span}_{n}", F.lit(0)) for span in ("hours", "hour")), F.coalesce(f"days_{n}", F.lit(0)))
    return within.where(F.col("listid").isNotNull()).join(hourly.join(daily, [key, "day"]), [key, "hour"]).select(
        "listid", *(total(n).alias(n) for n in sums))


def labelled_listings(listings: DataFrame, sales: DataFrame, endings: DataFrame) -> DataFrame:
    """Listings whose outcome is known, with features from before each was placed and whether it sold."""
    sold = sales.groupBy("listid").agg((F.sum("qtysold") > 0).alias("has_sold"))
    ended = endings.select("listid", F.lit(True).alias("ended"))
    decided = listings.where("listid is not null and listtime is not null").join(sold, "listid", "left").join(
        ended, "listid", "left").where("has_sold or ended")
    seller, show = (_known_before(listings, sales, key) for key in ("sellerid", "eventid"))
    known = decided.join(seller.select("listid", F.col("listings").alias("seller_listings"), F.col("tickets").alias("seller_tickets")),
                         "listid", "left").join(show, "listid", "left")
    count = lambda c, name: F.coalesce(c, F.lit(0)).cast("long").alias(name)
    mean = F.try_divide(F.col("price").cast("double"), F.col("priced"))
    return known.select(
        "listid", "listtime", count("seller_listings", "seller_listings"), count("seller_tickets", "seller_tickets"),
        count("listings", "show_listings"), count("tickets", "show_tickets"),
        F.try_divide(F.col("priceperticket").cast("double"), mean).alias("price_ratio"),
        F.coalesce("has_sold", F.lit(False)).alias("sold"),
    )


def listing_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows for predicting which listings sell, free of anything learned later."""
    return labelled_listings(*current_offers(spark, data_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_OFFERS = """
l AS (
  SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY listid ORDER BY numtickets DESC NULLS LAST,
    listtime DESC NULLS LAST, sellerid DESC NULLS LAST, eventid DESC NULLS LAST, dateid DESC NULLS LAST,
    priceperticket DESC NULLS LAST) = 1
), s AS (
  SELECT * FROM ticket_sales QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY qtysold DESC NULLS LAST,
    saletime DESC NULLS LAST, listid DESC NULLS LAST, sellerid DESC NULLS LAST, buyerid DESC NULLS LAST, eventid DESC NULLS LAST) = 1
), e AS (SELECT listid, max(endtime) AS endtime FROM listing_endings GROUP BY 1)
"""

OPEN_TICKETS_DAILY_SQL = f"""
WITH {_OFFERS}, d AS (
  SELECT l.eventid, l.listid, l.numtickets, l.priceperticket, CAST(unnest(generate_series(date_trunc('day', l.listtime),
    least(TIMESTAMP '2009-12-31', date_trunc('day', e.endtime) - INTERVAL 1 DAY), INTERVAL 1 DAY)) AS DATE) AS day
  FROM l LEFT JOIN e ON l.listid = e.listid WHERE listtime IS NOT NULL
), r AS (
  SELECT d.eventid, d.listid, d.day, any_value(d.priceperticket) AS price,
         any_value(d.numtickets) - coalesce(sum(s.qtysold), 0) AS tickets
  FROM d LEFT JOIN s ON s.listid = d.listid AND s.saletime < d.day + INTERVAL 1 DAY GROUP BY 1, 2, 3
)
SELECT eventid, day, count(*) AS open_listings, CAST(sum(tickets) AS BIGINT) AS open_tickets, min(price) AS lowest_price
FROM r WHERE tickets > 0 GROUP BY 1, 2
"""

LISTING_TRAINING_SET_SQL = f"""
WITH {_OFFERS}, t AS (SELECT listid, sum(qtysold) AS sold FROM s GROUP BY 1),
ev AS (
  SELECT listid, sellerid, eventid, listtime AS moment, 1 AS listings, 0 AS tickets, priceperticket AS price FROM l
  UNION ALL SELECT NULL, sellerid, eventid, saletime, 0, qtysold, NULL FROM s
), f AS (
  SELECT listid, sum(listings) OVER a AS seller_listings, sum(tickets) OVER a AS seller_tickets,
         sum(listings) OVER b AS show_listings, sum(tickets) OVER b AS show_tickets, avg(price) OVER b AS mean_price
  FROM ev WHERE moment IS NOT NULL
  WINDOW a AS (PARTITION BY sellerid ORDER BY epoch_us(moment) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         b AS (PARTITION BY eventid ORDER BY epoch_us(moment) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT l.listid, l.listtime,
       CAST(CASE WHEN l.sellerid IS NULL THEN 0 ELSE coalesce(seller_listings, 0) END AS BIGINT) AS seller_listings,
       CAST(CASE WHEN l.sellerid IS NULL THEN 0 ELSE coalesce(seller_tickets, 0) END AS BIGINT) AS seller_tickets,
       CAST(CASE WHEN l.eventid IS NULL THEN 0 ELSE coalesce(show_listings, 0) END AS BIGINT) AS show_listings,
       CAST(CASE WHEN l.eventid IS NULL THEN 0 ELSE coalesce(show_tickets, 0) END AS BIGINT) AS show_tickets,
       CASE WHEN l.eventid IS NOT NULL AND mean_price <> 0 THEN l.priceperticket / mean_price END AS price_ratio,
       coalesce(t.sold, 0) > 0 AS sold
FROM l JOIN f ON l.listid = f.listid LEFT JOIN t ON t.listid = l.listid LEFT JOIN e ON e.listid = l.listid
WHERE coalesce(t.sold, 0) > 0 OR e.listid IS NOT NULL
"""
