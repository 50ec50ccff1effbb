"""Sales, listing and member reports over the marketplace tables.

All reports are aggregations that Spark computes partially on every task
before the shuffle, so a hot key (the festival show, the large broker) adds
one partial row per task rather than a third of all rows to one reducer.
Window functions only ever run over already-aggregated rows whose count per
partition is bounded by the fixed time span (days or months).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import ensure_checkpoint_dir
from boxoffice.functions import month_start, sale_amount
from boxoffice.functions.time import epoch_seconds
from boxoffice.operators.joins import (
    broadcast_if_small, find_hot_keys, left_lookup, not_exists, salted_lookup, skew_safe_lookup,
)
from boxoffice.operators.keys import join_null_safe
from boxoffice.operators.quantiles import lower_median
from boxoffice.plans.enriched import SMALLINT_KEYS, event_category_lookup

AMOUNT = "decimal(28,2)"


def _sales(spark, data_dir) -> DataFrame:
    return tables.load(spark, data_dir, "ticket_sales")


def _amount_sum():
    return F.sum(sale_amount()).cast(AMOUNT)


def monthly_sales_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver-level report per calendar year and month text; undated sales dropped."""
    sales = _sales(spark, data_dir)
    cal = broadcast_if_small(tables.load(spark, data_dir, "calendar").select("dateid", "year", "month"), SMALLINT_KEYS)
    return monthly_refined_report(sales, cal)


def monthly_refined_report(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """``sales`` inner-joined to ``calendar`` on ``dateid``, totals per (year, month text)."""
    return (
        sales.join(calendar.select("dateid", "year", "month"), "dateid", "inner")
        .groupBy("year", "month")
        .agg(
            F.round(F.sum(F.col("pricepaid") * F.col("qtysold")), 2).cast("decimal(26,2)").alias("sum_sales"),
            F.round(F.sum("commission"), 2).cast("decimal(19,2)").alias("sum_commission"),
            F.count(F.lit(1)).alias("order_volume"),
        )
        .orderBy("year", "month")
    )


def window_boundary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: counts by the inclusive date-pair window, the whole month, and since its start."""
    sales = _sales(spark, data_dir).where(F.col("saletime").isNotNull())
    ms = month_start("saletime")
    last_day_midnight = F.to_timestamp_ntz(F.date_format(F.last_day("saletime"), "yyyy-MM-dd"))
    per_month = sales.groupBy(ms.alias("month_start")).agg(
        F.count_if(F.col("saletime") <= last_day_midnight).alias("between_count"),
        F.count(F.lit(1)).alias("month_count"),
    )
    # months of the fixed time span: a handful of rows, so one ordered window is cheap
    later = Window.orderBy(F.col("month_start").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        "month_start",
        "between_count",
        "month_count",
        F.sum("month_count").over(later).cast("bigint").alias("since_count"),
    )


def sales_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct sale row; nulls compare equal."""
    return _sales(spark, data_dir).distinct()


def listing_total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose total differs from price per ticket times tickets."""
    lst = tables.load(spark, data_dir, "listings")
    expected = (F.col("priceperticket") * F.col("numtickets")).cast("decimal(14,2)")
    return (
        lst.where(F.col("priceperticket").isNotNull() & F.col("totalprice").isNotNull())
        .where(F.col("totalprice") != expected)
        .select(
            "listid",
            "numtickets",
            "priceperticket",
            "totalprice",
            expected.alias("expected"),
            (F.col("totalprice") - expected).cast("decimal(15,2)").alias("difference"),
        )
    )


def self_dealing_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: sales where the buyer is the seller."""
    return (
        _sales(spark, data_dir)
        .where(F.col("buyerid") == F.col("sellerid"))
        .groupBy("sellerid")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("qtysold").cast("bigint").alias("tickets"),
            _amount_sum().alias("amount"),
        )
    )


def buyer_state_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer home state and sale year: sales, distinct buyers, amount.

    Sales are first aggregated per buyer and year, so a buyer's many sales
    reach the member lookup as one row (and keep their count and amount).
    """
    per_buyer = (
        _sales(spark, data_dir)
        .where(F.col("saletime").isNotNull())
        .groupBy("buyerid", F.year("saletime").cast("int").alias("year"))
        .agg(F.count(F.lit(1)).alias("n"), _amount_sum().alias("amount"))
    )
    members = tables.load(spark, data_dir, "members")
    joined = left_lookup(per_buyer, members, [("buyerid", "userid")], {"state": "state"})
    return joined.groupBy("state", "year").agg(
        F.sum("n").cast("bigint").alias("sales"),
        F.count_distinct("buyerid").alias("buyers"),
        F.sum("amount").cast(AMOUNT).alias("amount"),
    )


def seller_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and sale month: sales, tickets, amount and commission."""
    return (
        _sales(spark, data_dir)
        .where(F.col("saletime").isNotNull())
        .groupBy("sellerid", month_start("saletime").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("qtysold").cast("bigint").alias("tickets"),
            _amount_sum().alias("sale_amount"),
            F.sum("commission").cast("decimal(18,2)").alias("commission"),
        )
    )


def top_shows_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` shows with the largest sale amount, with name, category and tickets.

    Planned as a top-k: every task keeps its own best ``k`` and one task
    merges them, so only ``k`` rows per task cross the network. The
    descriptive columns are then looked up for those ``k`` shows alone.
    """
    per_show = (
        _sales(spark, data_dir)
        .groupBy("eventid")
        .agg(_amount_sum().alias("revenue"), F.sum("qtysold").cast("bigint").alias("tickets"))
        .where(F.col("revenue").isNotNull())
    )
    ensure_checkpoint_dir(spark)
    # used twice below: kept, so that the sales are summed once
    top = per_show.orderBy(F.col("revenue").desc(), F.col("eventid").asc()).limit(k).checkpoint()
    shows = tables.load(spark, data_dir, "shows")
    cats = tables.load(spark, data_dir, "categories")
    # one show row per event: smallest catid, then smallest name, nulls last
    best = shows.join(F.broadcast(top.select("eventid")), "eventid", "left_semi").groupBy("eventid").agg(
        F.min_by(F.struct("catid", "eventname"), F.struct("catid", F.col("eventname").isNull(), "eventname")).alias(
            "s"
        )
    )
    described = left_lookup(
        top, best, "eventid", {"catid": "s.catid", "eventname": "s.eventname"}, max_rows=k
    )
    described = left_lookup(
        described, cats, "catid", {"catgroup": "catgroup", "catname": "catname"}, max_rows=SMALLINT_KEYS
    )
    rank = F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("eventid").asc()))
    return described.select(
        rank.cast("int").alias("rank"), "eventid", "eventname", "catgroup", "catname", "revenue", "tickets"
    ).orderBy("rank")


def category_monthly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month and category: amount and its share of the month.

    Sales are aggregated per month and show before the category lookup, so
    even the busiest show reaches the join as one row per month; a show with
    several category rows multiplies its monthly amount, as it would each sale.
    """
    per_show = (
        _sales(spark, data_dir)
        .where(F.col("saletime").isNotNull())
        .groupBy(month_start("saletime").alias("month_start"), "eventid")
        .agg(_amount_sum().alias("amount"))
    )
    lookup = event_category_lookup(tables.load(spark, data_dir, "shows"), tables.load(spark, data_dir, "categories"))
    joined = left_lookup(per_show, lookup, "eventid", {"catgroup": "catgroup", "catname": "catname"})
    per = joined.groupBy("month_start", "catgroup", "catname").agg(
        F.coalesce(F.sum("amount").cast(AMOUNT), F.lit(0).cast(AMOUNT)).alias("amount")
    )
    month_total = F.sum("amount").over(Window.partitionBy("month_start"))
    return per.select(
        "month_start",
        "catgroup",
        "catname",
        "amount",
        F.when(month_total != 0, F.col("amount").cast("double") / month_total.cast("double")).alias("share"),
    )


def venue_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue: shows, tickets sold, amount and tickets per seat."""
    venues = tables.load(spark, data_dir, "venues")
    shows = tables.load(spark, data_dir, "shows")
    per_event = _sales(spark, data_dir).groupBy("eventid").agg(
        F.sum("qtysold").cast("bigint").alias("tickets"), _amount_sum().alias("amount")
    )
    venue_events = shows.select("venueid", "eventid").distinct()
    per_venue = (
        venue_events.join(per_event, "eventid", "left")
        .groupBy("venueid")
        .agg(
            F.count(F.lit(1)).alias("shows"),
            F.sum("tickets").cast("bigint").alias("tickets"),
            F.sum("amount").cast(AMOUNT).alias("amount"),
        )
    )
    v = venues.select("venueid", "venuename", "venueseats").dropDuplicates(["venueid"])
    out = v.join(per_venue, "venueid", "left")
    tickets = F.coalesce(F.col("tickets"), F.lit(0).cast("bigint"))
    seats = F.col("venueseats")
    return out.select(
        "venueid",
        "venuename",
        "venueseats",
        F.coalesce(F.col("shows"), F.lit(0).cast("bigint")).alias("shows"),
        tickets.alias("tickets"),
        F.coalesce(F.col("amount"), F.lit(0).cast(AMOUNT)).alias("amount"),
        F.when(seats.isNotNull() & (seats != 0), tickets.cast("double") / seats.cast("double")).alias(
            "tickets_per_seat"
        ),
    )


def listing_sell_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing: tickets offered, tickets sold and the fraction sold."""
    offered = tables.load(spark, data_dir, "listings").groupBy("listid").agg(F.max("numtickets").alias("offered"))
    sold = _sales(spark, data_dir).groupBy("listid").agg(F.sum("qtysold").cast("bigint").alias("sold"))
    out = offered.join(sold, "listid", "left")
    s = F.coalesce(F.col("sold"), F.lit(0).cast("bigint"))
    return out.select(
        "listid",
        "offered",
        s.alias("sold"),
        F.when(F.col("offered") != 0, s.cast("double") / F.col("offered").cast("double")).alias("sell_through"),
    )


def unsold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with no sale at all."""
    return not_exists(tables.load(spark, data_dir, "listings"), _sales(spark, data_dir), "listid")


def holiday_sales_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily sale amount on holidays, other days and days of unknown status."""
    cal = broadcast_if_small(
        tables.load(spark, data_dir, "calendar").select("dateid", "caldate", "holiday"), SMALLINT_KEYS
    )
    return (
        _sales(spark, data_dir)
        .join(cal, "dateid", "inner")
        .groupBy("holiday")
        .agg(F.count_distinct("caldate").alias("days"), _amount_sum().alias("amount"))
        .select("holiday", "days", "amount", (F.col("amount").cast("double") / F.col("days")).alias("per_day"))
    )


def hours_to_sale_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show category: pairs, mean and lower-median hours from listing to sale."""
    sales = _sales(spark, data_dir).where(F.col("saletime").isNotNull()).select("listid", "eventid", "saletime")
    lst = tables.load(spark, data_dir, "listings").where(F.col("listtime").isNotNull()).select("listid", "listtime")
    lookup = event_category_lookup(tables.load(spark, data_dir, "shows"), tables.load(spark, data_dir, "categories"))
    # hot shows are found on the sales scan itself, not on the joined pairs
    hot = find_hot_keys(sales, ["eventid"])["eventid"]
    pairs = sales.join(lst, "listid", "inner")
    pairs = salted_lookup(pairs, lookup, ("eventid", "eventid"), {"catgroup": "catgroup", "catname": "catname"}, hot)
    hours = (epoch_seconds("saletime") - epoch_seconds("listtime")) / F.lit(3600.0)
    ensure_checkpoint_dir(spark)
    # the mean and the median both read the joined pairs: join once
    waits = pairs.select("catgroup", "catname", hours.alias("wait")).checkpoint()
    stats = waits.groupBy("catgroup", "catname").agg(F.count(F.lit(1)).alias("pairs"), F.avg("wait").alias("mean_hours"))
    med = lower_median(waits, ["catgroup", "catname"], "wait", "median_hours")
    return join_null_safe(stats, med, ["catgroup", "catname"], "left").select(
        "catgroup", "catname", "pairs", "mean_hours", "median_hours"
    )


def buyer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: purchases, tickets, spend, first and last purchase, active months."""
    return _sales(spark, data_dir).groupBy("buyerid").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.sum("qtysold").cast("bigint").alias("tickets"),
        _amount_sum().alias("spend"),
        F.min("saletime").alias("first_purchase"),
        F.max("saletime").alias("last_purchase"),
        F.count_distinct(month_start("saletime")).alias("active_months"),
    )


def show_daily_running_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per show and sale day: tickets that day and cumulative tickets so far."""
    daily = (
        _sales(spark, data_dir)
        .where(F.col("saletime").isNotNull())
        .groupBy("eventid", F.to_date("saletime").alias("sale_day"))
        .agg(F.sum("qtysold").cast("bigint").alias("tickets"))
    )
    # at most one row per day of the time span per show, so each window partition is bounded
    running = Window.partitionBy("eventid").orderBy("sale_day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("eventid", "sale_day", "tickets", F.sum("tickets").over(running).cast("bigint").alias("cumulative_tickets"))


def seller_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: the top seller by amount and its share of the month."""
    per_seller = (
        _sales(spark, data_dir)
        .where(F.col("saletime").isNotNull())
        .groupBy(month_start("saletime").alias("month_start"), "sellerid")
        .agg(F.coalesce(_amount_sum(), F.lit(0).cast(AMOUNT)).alias("amount"))
    )
    # max_by is an ordinary partial aggregate: no window over a month's sellers
    best = F.max_by(F.struct("sellerid", "amount"), F.struct("amount", (-F.col("sellerid")).alias("neg")))
    per_month = per_seller.groupBy("month_start").agg(
        best.alias("top"),
        F.sum("amount").cast(AMOUNT).alias("month_amount"),
        F.count(F.lit(1)).alias("sellers"),
    )
    return per_month.select(
        "month_start",
        F.col("top.sellerid").alias("top_sellerid"),
        F.col("top.amount").alias("top_amount"),
        "month_amount",
        F.when(F.col("month_amount") != 0, F.col("top.amount").cast("double") / F.col("month_amount").cast("double")).alias(
            "share"
        ),
        "sellers",
    )


PRICE_BANDS = (("under 50", 50), ("50-199", 200), ("200-499", 500))


def price_band(price="priceperticket"):
    """Ticket price band text; ``unknown`` when the price is null."""
    p = F.col(price)
    expr = F.when(p.isNull(), F.lit("unknown"))
    for label, upper in PRICE_BANDS:
        expr = expr.when(p < upper, F.lit(label))
    return expr.otherwise(F.lit("500 and over"))


def price_band_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings and tickets offered per price band and category group.

    Listings are counted per show and band first, so the lookup join sees
    one row per show and band however many listings a show has.
    """
    shows = tables.load(spark, data_dir, "shows")
    cats = tables.load(spark, data_dir, "categories")
    lookup = event_category_lookup(shows, cats).select("eventid", "catgroup").distinct()
    per_show = (
        tables.load(spark, data_dir, "listings")
        .groupBy("eventid", price_band().alias("band"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("numtickets").alias("t"))
    )
    joined = left_lookup(per_show, lookup, "eventid", {"catgroup": "catgroup"})
    return joined.groupBy("catgroup", "band").agg(
        F.sum("n").cast("bigint").alias("listings"), F.sum("t").cast("bigint").alias("tickets")
    )


def venue_capacity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shows that sold more tickets than their venue has seats, with the overshoot.

    Sales are summed per show first; each distinct (show, venue) pair of the
    shows table is then compared with the venue's seats (venues with unknown
    or zero seats are not evaluated).
    """
    per_show = _sales(spark, data_dir).groupBy("eventid").agg(F.sum("qtysold").cast("bigint").alias("tickets"))
    pairs = tables.load(spark, data_dir, "shows").select("eventid", "venueid").distinct()
    venues = broadcast_if_small(
        tables.load(spark, data_dir, "venues").select("venueid", "venuename", "venueseats"), SMALLINT_KEYS
    )
    return (
        pairs.join(per_show, "eventid", "inner")
        .join(venues, "venueid", "inner")
        .where((F.col("venueseats") > 0) & (F.col("tickets") > F.col("venueseats")))
        .select(
            "eventid",
            "venueid",
            "venuename",
            "venueseats",
            "tickets",
            (F.col("tickets") - F.col("venueseats")).cast("bigint").alias("overshoot"),
        )
    )


LEAD_BANDS = ((0, "same week"), (1, "1 week"), (2, "2 weeks"), (3, "3 weeks"))


def price_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, tickets and mean ticket price per category group and weeks before the show.

    Lead time is the show's day minus the listing's day, in whole weeks
    (``4+ weeks`` beyond three, ``after show`` when negative, ``unknown``
    when the show is missing). Listings are aggregated per show and listing
    day before the show lookup.
    """
    per_day = (
        tables.load(spark, data_dir, "listings")
        .groupBy("eventid", "dateid")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("numtickets").alias("t"),
            F.sum("priceperticket").alias("p"),
            F.count("priceperticket").alias("pn"),
        )
    )
    shows = tables.load(spark, data_dir, "shows")
    show_day = shows.groupBy("eventid").agg(F.min("dateid").alias("show_dateid"))
    lookup = event_category_lookup(shows, tables.load(spark, data_dir, "categories")).select("eventid", "catgroup").distinct()
    x = left_lookup(per_day, show_day, "eventid", {"show_dateid": "show_dateid"})
    x = left_lookup(x, lookup, "eventid", {"catgroup": "catgroup"})
    weeks = F.floor((F.col("show_dateid") - F.col("dateid")) / 7)
    band = F.when(F.col("show_dateid").isNull(), F.lit("unknown")).when(weeks < 0, F.lit("after show"))
    for w, label in LEAD_BANDS:
        band = band.when(weeks == w, F.lit(label))
    band = band.otherwise(F.lit("4+ weeks"))
    return x.groupBy("catgroup", band.alias("lead_time")).agg(
        F.sum("n").cast("bigint").alias("listings"),
        F.sum("t").cast("bigint").alias("tickets"),
        (F.sum("p").cast("double") / F.sum("pn")).alias("mean_price"),
    )


ID_BLOCK = 20  # consecutive sale ids compared with each other
LATE_AFTER_DAYS = 3  # how far before its neighbours a sale must lie to count as late


def late_sales_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sale month: sales recorded well before their neighbouring ids, and all sales.

    Sale ids are grouped in blocks of consecutive ids; a sale is late when
    its time lies more than three days before the lower median time of its
    block (ids are issued in time order, so a much older time means the sale
    arrived late). A block holds few rows, so its exact median is taken in
    one window, with a single shuffle of the sales.
    """
    sales = _sales(spark, data_dir).where(F.col("saletime").isNotNull())
    blocked = sales.select(
        F.floor(F.col("salesid") / ID_BLOCK).alias("block"), "saletime", epoch_seconds("saletime").alias("t")
    )
    times = F.array_sort(F.collect_list("t").over(Window.partitionBy("block")))
    timed = blocked.withColumn("times", times).withColumn("median_t", F.element_at("times", F.ceil(F.size("times") / 2).cast("int")))
    late = F.col("t") < F.col("median_t") - LATE_AFTER_DAYS * 86400
    return (
        timed.groupBy(month_start("saletime").alias("month_start"))
        .agg(F.count_if(late).alias("late_sales"), F.count(F.lit(1)).alias("sales"))
    )


def buyer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of first purchase and number of months after it: how many of those buyers bought again."""
    dated = _sales(spark, data_dir).where(F.col("saletime").isNotNull())
    active = dated.select("buyerid", month_start("saletime").alias("month")).distinct()
    # a buyer has one row per month of the span at most
    first = F.min("month").over(Window.partitionBy("buyerid"))
    months = lambda c: F.year(c) * 12 + F.month(c)
    cohorts = active.withColumn("cohort_month", first).groupBy(
        "cohort_month", (months("month") - months("cohort_month")).alias("months_since")
    ).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.first("buyers").over(Window.partitionBy("cohort_month").orderBy("months_since"))
    return cohorts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "buyers", (F.col("buyers") / F.col("cohort_size")).alias("retention")
    )


def leading_row(df: DataFrame, key: str, *order: str) -> DataFrame:
    """Of rows sharing ``key``, the largest by ``order`` and then by all columns; nulls rank lowest."""
    largest = F.max(F.struct(*order, F.struct(*df.columns).alias("row"))).alias("m")
    return df.groupBy(F.col(key).alias("__key")).agg(largest).select("m.row.*")


def listing_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each listing ended: sold out, expired, withdrawn, or still open when the data was cut."""
    listings = leading_row(tables.load(spark, data_dir, "listings"), "listid", "numtickets", "listtime")
    sales = leading_row(_sales(spark, data_dir), "salesid", "qtysold", "saletime")
    sold = sales.groupBy("listid").agg(F.sum("qtysold").alias("sold"), F.max("saletime").alias("last_sale"))
    endings = tables.load(spark, data_dir, "listing_endings").groupBy("listid").agg(
        F.max(F.struct("endtime", "reason")).alias("ending"))
    joined = listings.join(sold, "listid", "left").join(endings, "listid", "left")
    amount = F.coalesce("sold", F.lit(0)).cast("bigint")
    gone = amount >= F.col("numtickets")
    ended = F.when(F.col("ending").isNotNull(), F.coalesce("ending.reason", F.lit("ended"))).otherwise("open")
    return joined.select(
        "listid", F.col("numtickets").alias("offered"), amount.alias("sold"),
        F.when(gone, "sold_out").otherwise(ended).alias("outcome"),
        F.when(gone, F.col("last_sale")).otherwise(F.col("ending.endtime")).alias("ended_at"),
    )


def show_values(shows: DataFrame, lookup: DataFrame, key: str, value: str) -> DataFrame:
    """Per show: ``value`` of the smallest ``key`` that the show has and the lookup holds."""
    held = shows.select("eventid", key).join(broadcast_if_small(lookup.select(key, value), SMALLINT_KEYS), key)
    return held.groupBy("eventid").agg(F.min_by(value, key).alias(value))


def sales_cube(sales: DataFrame, shows: DataFrame, categories: DataFrame, venues: DataFrame) -> DataFrame:
    """Sales, tickets, amount and distinct buyers by month, category group and venue state, with all subtotals.

    Of repeated sales one counts. Sales are summed per buyer first, so what the eight levels
    multiply is one row per buyer and combination, and a buyer is counted on its own key.
    Finding the one needs all sales sorted by id, so what is left of them is stored and not found again.
    """
    ensure_checkpoint_dir(sales.sparkSession)
    dims = ["sale_month", "catgroup", "venuestate"]
    order = ["qtysold", "saletime"]
    one_each = sales.groupBy("salesid").agg(F.max(F.struct(*order, *(c for c in sales.columns if c not in ("salesid", *order)))).alias("s"))
    found = one_each.select("s.eventid", "s.buyerid", "s.qtysold", F.trunc(F.to_date("s.saletime"), "month").alias("sale_month"),
                            F.coalesce(sale_amount(F.col("s.pricepaid"), F.col("s.qtysold")), F.lit(0)).alias("amount")).checkpoint()
    about = show_values(shows, categories, "catid", "catgroup").join(show_values(shows, venues, "venueid", "venuestate"), "eventid", "full")
    found = skew_safe_lookup(found, about, "eventid", {"catgroup": "catgroup", "venuestate": "venuestate"})
    totals = {"sales": "sales", "tickets": "qtysold", "amount": "amount"}
    sums = [F.sum(c).alias(n) for n, c in totals.items()]
    by_buyer = found.withColumn("sales", F.lit(1).cast("bigint")).groupBy(*dims, "buyerid").agg(*sums)
    by_buyer = by_buyer.select(*dims, "buyerid", "sales", F.col("tickets").alias("qtysold"), "amount")
    names = [F.when(F.grouping(c) == 0, F.lit(c)) for c in dims]
    cube = by_buyer.cube(*dims).agg(F.concat_ws(",", *names).alias("level"), *sums, F.count_distinct("buyerid").alias("buyers"))
    level = F.when(F.col("level") == "", "all").otherwise(F.col("level"))
    return cube.where("sales > 0").select(level.alias("level"), *dims, "sales", "tickets", F.col("amount").cast("decimal(28,2)").alias("amount"), "buyers")


def sales_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures of the sales dashboard for every combination of its filters."""
    return sales_cube(*(tables.load(spark, data_dir, n) for n in ("ticket_sales", "shows", "categories", "venues")))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_AMT = "round(pricepaid * qtysold, 2)"

MONTHLY_SALES_REFINED_SQL = """
SELECT d.year, d.month,
       CAST(round(sum(t.pricepaid * t.qtysold), 2) AS DECIMAL(26,2)) AS sum_sales,
       CAST(round(sum(t.commission), 2) AS DECIMAL(19,2)) AS sum_commission,
       count(*) AS order_volume
FROM ticket_sales t JOIN calendar d ON t.dateid = d.dateid
GROUP BY d.year, d.month
ORDER BY d.year, d.month
"""

WINDOW_BOUNDARY_COUNTS_SQL = """
WITH m AS (
  SELECT DISTINCT CAST(date_trunc('month', saletime) AS DATE) AS month_start
  FROM ticket_sales WHERE saletime IS NOT NULL
)
SELECT m.month_start,
  (SELECT count(*) FROM ticket_sales t WHERE t.saletime BETWEEN CAST(m.month_start AS TIMESTAMP)
      AND CAST(last_day(m.month_start) AS TIMESTAMP)) AS between_count,
  (SELECT count(*) FROM ticket_sales t WHERE t.saletime >= CAST(m.month_start AS TIMESTAMP)
      AND t.saletime < CAST(m.month_start + INTERVAL 1 MONTH AS TIMESTAMP)) AS month_count,
  (SELECT count(*) FROM ticket_sales t WHERE t.saletime >= CAST(m.month_start AS TIMESTAMP)) AS since_count
FROM m
"""

SALES_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM ticket_sales"

LISTING_TOTAL_MISMATCH_SQL = """
SELECT listid, numtickets, priceperticket, totalprice,
       CAST(priceperticket * numtickets AS DECIMAL(14,2)) AS expected,
       CAST(totalprice - priceperticket * numtickets AS DECIMAL(15,2)) AS difference
FROM listings
WHERE priceperticket IS NOT NULL AND totalprice IS NOT NULL AND totalprice <> priceperticket * numtickets
"""

SELF_DEALING_SALES_SQL = f"""
SELECT sellerid, count(*) AS sales, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum({_AMT}) AS DECIMAL(28,2)) AS amount
FROM ticket_sales WHERE buyerid = sellerid GROUP BY sellerid
"""

BUYER_STATE_REVENUE_SQL = """
SELECT m.state, CAST(year(t.saletime) AS INTEGER) AS year, count(*) AS sales,
       count(DISTINCT t.buyerid) AS buyers,
       CAST(sum(round(t.pricepaid * t.qtysold, 2)) AS DECIMAL(28,2)) AS amount
FROM ticket_sales t LEFT JOIN members m ON t.buyerid = m.userid
WHERE t.saletime IS NOT NULL
GROUP BY 1, 2
"""

SELLER_MONTHLY_REVENUE_SQL = f"""
SELECT sellerid, CAST(date_trunc('month', saletime) AS DATE) AS month_start, count(*) AS sales,
       CAST(sum(qtysold) AS BIGINT) AS tickets, CAST(sum({_AMT}) AS DECIMAL(28,2)) AS sale_amount,
       CAST(sum(commission) AS DECIMAL(18,2)) AS commission
FROM ticket_sales WHERE saletime IS NOT NULL GROUP BY 1, 2
"""

TOP_SHOWS_BY_REVENUE_SQL = f"""
WITH per AS (
  SELECT eventid, CAST(sum({_AMT}) AS DECIMAL(28,2)) AS revenue, CAST(sum(qtysold) AS BIGINT) AS tickets
  FROM ticket_sales GROUP BY eventid HAVING sum({_AMT}) IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, eventid) AS INTEGER) AS rank FROM per
), best AS (
  SELECT eventid, catid, eventname FROM (
    SELECT eventid, catid, eventname,
           row_number() OVER (PARTITION BY eventid ORDER BY catid, eventname NULLS LAST) AS rn
    FROM shows) WHERE rn = 1
)
SELECT r.rank, r.eventid, b.eventname, c.catgroup, c.catname, r.revenue, r.tickets
FROM ranked r LEFT JOIN best b ON r.eventid = b.eventid LEFT JOIN categories c ON b.catid = c.catid
WHERE r.rank <= 10 ORDER BY r.rank
"""

CATEGORY_MONTHLY_SHARE_SQL = """
WITH lookup AS (SELECT DISTINCT s.eventid, c.catgroup, c.catname FROM shows s LEFT JOIN categories c ON s.catid = c.catid),
per AS (
  SELECT CAST(date_trunc('month', t.saletime) AS DATE) AS month_start, k.catgroup, k.catname,
         CAST(coalesce(sum(round(t.pricepaid * t.qtysold, 2)), 0) AS DECIMAL(28,2)) AS amount
  FROM ticket_sales t LEFT JOIN lookup k ON t.eventid = k.eventid
  WHERE t.saletime IS NOT NULL GROUP BY 1, 2, 3
)
SELECT month_start, catgroup, catname, amount,
       CASE WHEN sum(amount) OVER (PARTITION BY month_start) = 0 THEN NULL
            ELSE CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY month_start) AS DOUBLE) END AS share
FROM per
"""

VENUE_SALES_SUMMARY_SQL = f"""
WITH ve AS (SELECT DISTINCT venueid, eventid FROM shows),
pe AS (SELECT eventid, sum(qtysold) AS tickets, sum({_AMT}) AS amount FROM ticket_sales GROUP BY eventid),
pv AS (SELECT ve.venueid, count(*) AS shows, sum(pe.tickets) AS tickets, sum(pe.amount) AS amount
       FROM ve LEFT JOIN pe ON ve.eventid = pe.eventid GROUP BY ve.venueid)
SELECT v.venueid, v.venuename, v.venueseats, coalesce(pv.shows, 0) AS shows,
       CAST(coalesce(pv.tickets, 0) AS BIGINT) AS tickets,
       CAST(coalesce(pv.amount, 0) AS DECIMAL(28,2)) AS amount,
       CASE WHEN v.venueseats IS NULL OR v.venueseats = 0 THEN NULL
            ELSE CAST(coalesce(pv.tickets, 0) AS DOUBLE) / v.venueseats END AS tickets_per_seat
FROM venues v LEFT JOIN pv ON v.venueid = pv.venueid
"""

LISTING_SELL_THROUGH_SQL = """
WITH o AS (SELECT listid, max(numtickets) AS offered FROM listings GROUP BY listid),
s AS (SELECT listid, sum(qtysold) AS sold FROM ticket_sales GROUP BY listid)
SELECT o.listid, o.offered, CAST(coalesce(s.sold, 0) AS BIGINT) AS sold,
       CASE WHEN o.offered = 0 THEN NULL ELSE CAST(coalesce(s.sold, 0) AS DOUBLE) / o.offered END AS sell_through
FROM o LEFT JOIN s ON o.listid = s.listid
"""

UNSOLD_LISTINGS_SQL = """
SELECT * FROM listings l WHERE NOT EXISTS (SELECT 1 FROM ticket_sales t WHERE t.listid = l.listid)
"""

HOLIDAY_SALES_COMPARISON_SQL = """
SELECT d.holiday, count(DISTINCT d.caldate) AS days,
       CAST(sum(round(t.pricepaid * t.qtysold, 2)) AS DECIMAL(28,2)) AS amount,
       CAST(sum(round(t.pricepaid * t.qtysold, 2)) AS DOUBLE) / count(DISTINCT d.caldate) AS per_day
FROM ticket_sales t JOIN calendar d ON t.dateid = d.dateid
GROUP BY d.holiday
"""

HOURS_TO_SALE_BY_CATEGORY_SQL = """
WITH lookup AS (SELECT DISTINCT s.eventid, c.catgroup, c.catname FROM shows s LEFT JOIN categories c ON s.catid = c.catid),
w AS (
  SELECT k.catgroup, k.catname,
         (epoch_us(t.saletime) - epoch_us(l.listtime)) / 3600000000.0 AS wait
  FROM ticket_sales t JOIN listings l ON t.listid = l.listid
  LEFT JOIN lookup k ON t.eventid = k.eventid
  WHERE t.saletime IS NOT NULL AND l.listtime IS NOT NULL
)
SELECT catgroup, catname, count(*) AS pairs, avg(wait) AS mean_hours,
       quantile_disc(wait, 0.5) AS median_hours
FROM w GROUP BY catgroup, catname
"""

BUYER_ACTIVITY_SUMMARY_SQL = f"""
SELECT buyerid, count(*) AS purchases, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum({_AMT}) AS DECIMAL(28,2)) AS spend, min(saletime) AS first_purchase,
       max(saletime) AS last_purchase,
       count(DISTINCT date_trunc('month', saletime)) AS active_months
FROM ticket_sales GROUP BY buyerid
"""

SHOW_DAILY_RUNNING_SALES_SQL = """
WITH d AS (
  SELECT eventid, CAST(saletime AS DATE) AS sale_day, CAST(sum(qtysold) AS BIGINT) AS tickets
  FROM ticket_sales WHERE saletime IS NOT NULL GROUP BY 1, 2
)
SELECT eventid, sale_day, tickets,
       CAST(sum(tickets) OVER (PARTITION BY eventid ORDER BY sale_day) AS BIGINT) AS cumulative_tickets
FROM d
"""

SELLER_SHARE_BY_MONTH_SQL = """
WITH p AS (
  SELECT CAST(date_trunc('month', saletime) AS DATE) AS month_start, sellerid,
         coalesce(sum(round(pricepaid * qtysold, 2)), 0) AS amount
  FROM ticket_sales WHERE saletime IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY amount DESC, sellerid) AS rn,
         sum(amount) OVER (PARTITION BY month_start) AS month_amount,
         count(*) OVER (PARTITION BY month_start) AS sellers
  FROM p
)
SELECT month_start, sellerid AS top_sellerid, CAST(amount AS DECIMAL(28,2)) AS top_amount,
       CAST(month_amount AS DECIMAL(28,2)) AS month_amount,
       CASE WHEN month_amount = 0 THEN NULL ELSE CAST(amount AS DOUBLE) / CAST(month_amount AS DOUBLE) END AS share,
       sellers
FROM r WHERE rn = 1
"""

PRICE_BAND_DISTRIBUTION_SQL = """
WITH lookup AS (SELECT DISTINCT s.eventid, c.catgroup FROM shows s LEFT JOIN categories c ON s.catid = c.catid)
SELECT k.catgroup,
       CASE WHEN l.priceperticket IS NULL THEN 'unknown' WHEN l.priceperticket < 50 THEN 'under 50'
            WHEN l.priceperticket < 200 THEN '50-199' WHEN l.priceperticket < 500 THEN '200-499'
            ELSE '500 and over' END AS band,
       count(*) AS listings, CAST(sum(l.numtickets) AS BIGINT) AS tickets
FROM listings l LEFT JOIN lookup k ON l.eventid = k.eventid
GROUP BY 1, 2
"""

VENUE_CAPACITY_ALERTS_SQL = """
WITH per_show AS (SELECT eventid, CAST(sum(qtysold) AS BIGINT) AS tickets FROM ticket_sales GROUP BY eventid),
pairs AS (SELECT DISTINCT eventid, venueid FROM shows)
SELECT p.eventid, p.venueid, v.venuename, v.venueseats, s.tickets, CAST(s.tickets - v.venueseats AS BIGINT) AS overshoot
FROM pairs p JOIN per_show s ON p.eventid = s.eventid JOIN venues v ON p.venueid = v.venueid
WHERE v.venueseats > 0 AND s.tickets > v.venueseats
"""

PRICE_BY_LEAD_TIME_SQL = """
WITH sd AS (SELECT eventid, min(dateid) AS show_dateid FROM shows GROUP BY eventid),
lookup AS (SELECT DISTINCT s.eventid, c.catgroup FROM shows s LEFT JOIN categories c ON s.catid = c.catid),
x AS (
  SELECT l.*, k.catgroup, sd.show_dateid, floor((sd.show_dateid - l.dateid) / 7) AS weeks
  FROM listings l LEFT JOIN sd ON l.eventid = sd.eventid LEFT JOIN lookup k ON l.eventid = k.eventid
)
SELECT catgroup,
       CASE WHEN show_dateid IS NULL THEN 'unknown' WHEN weeks < 0 THEN 'after show' WHEN weeks = 0 THEN 'same week'
            WHEN weeks = 1 THEN '1 week' WHEN weeks = 2 THEN '2 weeks' WHEN weeks = 3 THEN '3 weeks'
            ELSE '4+ weeks' END AS lead_time,
       count(*) AS listings, CAST(sum(numtickets) AS BIGINT) AS tickets,
       CAST(sum(priceperticket) AS DOUBLE) / count(priceperticket) AS mean_price
FROM x GROUP BY 1, 2
"""

LATE_SALES_BY_MONTH_SQL = """
WITH b AS (
  SELECT floor(salesid / 20) AS block, saletime, epoch(saletime) AS t FROM ticket_sales WHERE saletime IS NOT NULL
), m AS (SELECT block, quantile_disc(t, 0.5) AS median_t FROM b GROUP BY block)
SELECT CAST(date_trunc('month', saletime) AS DATE) AS month_start,
       count(*) FILTER (WHERE t < median_t - 3 * 86400) AS late_sales, count(*) AS sales
FROM b JOIN m USING (block) GROUP BY 1
"""

BUYER_RETENTION_COHORTS_SQL = """
WITH a AS (SELECT DISTINCT buyerid, date_trunc('month', saletime) AS m FROM ticket_sales WHERE saletime IS NOT NULL),
f AS (SELECT buyerid, min(m) AS c FROM a GROUP BY 1), n AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT CAST(f.c AS DATE) AS cohort_month, CAST(date_diff('month', f.c, m) AS INTEGER) AS months_since,
       cohort_size, count(*) AS buyers, count(*) / cohort_size AS retention
FROM a JOIN f ON a.buyerid IS NOT DISTINCT FROM f.buyerid JOIN n ON n.c = f.c GROUP BY f.c, m, cohort_size
"""

LISTING_OUTCOMES_SQL = """
WITH l AS (
  SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY listid ORDER BY numtickets DESC NULLS LAST,
    listtime DESC NULLS LAST, sellerid DESC NULLS LAST, eventid DESC NULLS LAST, dateid DESC NULLS LAST) = 1
), s AS (
  SELECT * FROM ticket_sales QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY qtysold DESC NULLS LAST,
    saletime DESC NULLS LAST, listid DESC NULLS LAST) = 1
), t AS (
  SELECT listid, sum(qtysold) AS sold, max(saletime) AS last_sale FROM s GROUP BY 1
), e AS (
  SELECT * FROM listing_endings QUALIFY row_number() OVER (
    PARTITION BY listid ORDER BY endtime DESC NULLS LAST, reason DESC NULLS LAST) = 1
)
SELECT l.listid, numtickets AS offered, CAST(coalesce(sold, 0) AS BIGINT) AS sold,
       CASE WHEN coalesce(sold, 0) >= numtickets THEN 'sold_out' WHEN e.listid IS NULL THEN 'open'
            ELSE coalesce(reason, 'ended') END AS outcome,
       CASE WHEN coalesce(sold, 0) >= numtickets THEN last_sale ELSE endtime END AS ended_at
FROM l LEFT JOIN t ON l.listid = t.listid LEFT JOIN e ON l.listid = e.listid
"""

_LATER = ", ".join(f"{c} DESC NULLS LAST" for c in
                   ("qtysold", "saletime", "listid", "sellerid", "buyerid", "eventid", "dateid", "pricepaid", "commission"))

SALES_DASHBOARD_CUBE_SQL = f"""
WITH s AS (SELECT * FROM ticket_sales QUALIFY row_number() OVER (PARTITION BY salesid ORDER BY {_LATER}) = 1),
c AS (SELECT eventid, arg_min(catgroup, catid) AS catgroup FROM shows JOIN categories USING (catid) GROUP BY 1),
v AS (SELECT eventid, arg_min(venuestate, venueid) AS venuestate FROM shows JOIN venues USING (venueid) WHERE venuestate IS NOT NULL GROUP BY 1),
f AS (SELECT CAST(date_trunc('month', saletime) AS DATE) AS sale_month, catgroup, venuestate, qtysold, buyerid,
             coalesce(round(pricepaid * qtysold, 2), 0) AS amount
      FROM s LEFT JOIN c ON s.eventid = c.eventid LEFT JOIN v ON s.eventid = v.eventid)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(sale_month) = 0 THEN 'sale_month' END, CASE WHEN grouping(catgroup) = 0 THEN 'catgroup' END,
                                 CASE WHEN grouping(venuestate) = 0 THEN 'venuestate' END), ''), 'all') AS level,
       sale_month, catgroup, venuestate, count(*) AS sales, CAST(sum(qtysold) AS BIGINT) AS tickets,
       CAST(sum(amount) AS DECIMAL(28,2)) AS amount, count(DISTINCT buyerid) AS buyers
FROM f GROUP BY CUBE (sale_month, catgroup, venuestate)
"""
