"""A link history from deliveries made up for the test, in any order and repeated."""

from pyspark.sql import functions as F

from shufflelens.plans.link_history import add_deliveries, daily_links, link_history

DAY = 86_400_000


def test_deliveries_in_any_order_and_again(spark, workdir):
    hosts = spark.createDataFrame([(1, "hn1", "hn1.grid.invalid", "10.0.0.1", 5)], "host_id long, host string, fqdn string, ip string, added_at int").withColumn("rack", F.lit(None).cast("string"))

    def deliver(name, rows, legacy=False, to="history"):
        transfers = spark.createDataFrame(rows, "src string, dest string, ts_ms long, time_ms long")
        add_deliveries(daily_links(transfers, hosts, F.lit(name), legacy), f"{workdir}/{to}")

    first = [("a", "HN1.grid.invalid", DAY + 5, 10), ("a", "10.0.0.1", DAY + 5, 10), ("a", "hn1", 2 * DAY, 7), ("a", None, DAY, 1)]
    second = [("a", " hn1\r", 2 * DAY - 1, 40), ("b", "hn1", -1, 3)]
    deliver("one", first)
    deliver("two", second, legacy=True)
    deliver("one", first)
    deliver("two", second, True, "other")
    deliver("one", first, to="other")
    for folder in ("history", "other"):
        got = {tuple(r) for r in link_history(spark.read.parquet(f"{workdir}/{folder}")).collect()}
        assert got == {(DAY, "a", "hn1", 3, 1, 20.0, 40), (2 * DAY, "a", "hn1", 1, 0, 7.0, 7), (-DAY, "b", "hn1", 1, 1, 3.0, 3)}
