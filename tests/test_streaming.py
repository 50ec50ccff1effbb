"""The landing stream: stopped and restarted, it ends equal to the batch result."""

from __future__ import annotations

from pyspark.sql import functions as F

from boxoffice import tables
from boxoffice.config import fresh_location
from boxoffice.plans.landing import LANDING_SALES_LATEST_SQL, TICKETS_LEFT_SQL, current_sales
from boxoffice.streaming import landing as S
from tests.oracle import assert_same_bag, run_sql


def test_stream_survives_restart_and_matches_batch(spark, sf001):
    lines = tables.load(spark, sf001, "landing_lines")
    source = fresh_location(spark, "arrivals")
    root = fresh_location(spark, "stream")
    year = F.year("landed_at")
    years = sorted(r[0] for r in lines.select(year.alias("y")).distinct().collect())
    for i, y in enumerate(years):
        # arrivals come year by year; the job is stopped and restarted after each
        lines.where(year == y).write.mode("append").parquet(source)
        S.run_to_end(spark, source, root, max_files_per_trigger=1 + i % 2, ids_per_range=500, kinds=("sales", "listing"))
    S.run_to_end(spark, source, root)  # nothing new: no change
    got = S.current_sales(spark, root)
    assert_same_bag(got, sf001, LANDING_SALES_LATEST_SQL)
    assert_same_bag(current_sales(lines), sf001, LANDING_SALES_LATEST_SQL)
    hourly_sql = f"""
      SELECT eventid, date_trunc('hour', saletime) AS hour_start, count(*) AS sales, CAST(sum(qtysold) AS BIGINT) AS tickets,
             CAST(coalesce(sum(round(pricepaid * qtysold, 2)), 0) AS DECIMAL(28,2)) AS amount
      FROM ({LANDING_SALES_LATEST_SQL}) WHERE saletime IS NOT NULL GROUP BY 1, 2"""
    assert_same_bag(S.hourly_sales(spark, root), sf001, hourly_sql)
    monthly_sql = f"""
      SELECT CAST(date_trunc('month', saletime) AS DATE) AS month_start, count(*) AS sales,
             CAST(sum(round(pricepaid * qtysold, 2)) AS DECIMAL(28,2)) AS sum_sales,
             CAST(sum(commission) AS DECIMAL(18,2)) AS sum_commission
      FROM ({LANDING_SALES_LATEST_SQL}) GROUP BY 1"""
    assert_same_bag(S.monthly_sales(spark, root), sf001, monthly_sql)
    assert_same_bag(S.ticket_availability(spark, root), sf001, TICKETS_LEFT_SQL)
    invalid = run_sql(sf001, "SELECT count(*) FROM landing_lines WHERE starts_with(file_name, 'landing/sales/')")[1][0][0]
    valid = run_sql(sf001, f"SELECT count(*) FROM ({LANDING_SALES_LATEST_SQL.replace('WHERE rn = 1', '')})")[1][0][0]
    assert S.quarantined(spark, root).count() == invalid - valid


def test_replayed_and_late_batches_change_nothing(spark, sf001):
    """The table depends on the lines alone: not on clocks, batch sizes or replays."""
    lines = tables.load(spark, sf001, "landing_lines")
    valid = S.parsed_lines(lines, "sales").where("reason is null").select(*S.state_columns("sales"))
    root = fresh_location(spark, "replay")
    merge = S._merge_into(root, 500)
    halves = [valid.where(F.col("line_no") % 2 == i) for i in (1, 0)]
    for batch, half in ((0, halves[0]), (1, halves[1]), (1, halves[1]), (2, halves[0])):
        merge(half, batch)
    assert_same_bag(S.current_sales(spark, root), sf001, LANDING_SALES_LATEST_SQL)
    sizes = []
    for batch in (3, 4, 5):  # of many versions, only one per range is read
        merge(halves[0], batch)
        table = S._newest_ranges(spark, root, "sales")
        sizes.append(table.select("_metadata.file_path").distinct().count())
        assert table.select("id_range", "batch").distinct().count() == table.select("id_range").distinct().count() == sizes[-1]
        assert "PartitionFilters: [concat_ws" in table._jdf.queryExecution().executedPlan().toString()
    assert len(set(sizes)) == 1 and len(table.sparkSession.read.parquet(f"{root}/sales/current").inputFiles()) > 3 * sizes[0]
    plan = S.current_sales(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
