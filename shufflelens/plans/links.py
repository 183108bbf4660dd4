"""Machine-to-machine link reports from end-to-end shuffle times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shufflelens.operators.extract import end_to_end_timings, fetch_requests, timed_links
from shufflelens.operators.filters import dedupe_lines, once_per_row, with_row_id
from shufflelens.operators.graph import connected_components
from shufflelens.operators.hosts import rack_of, rack_table, resolve_hosts
from shufflelens.operators.joins import bounded_broadcast
from shufflelens.operators.machines import distinct_machines
from shufflelens.operators.models import additive_effects_by_size
from shufflelens.operators.quantiles import medians
from shufflelens.tables import log_lines, read_table


def _links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed transfers with known source and destination, repeats removed first."""
    timed = timed_links(with_row_id(log_lines(spark, tables_dir)), keep=("row_id",))
    return once_per_row(timed, *[c for c in timed.columns if c != "row_id"])


def slowest_links_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, total, mean and worst transfer per (src, dest) link."""
    return (_links(spark, tables_dir).groupBy("src", "dest")
            .agg(F.count(F.lit(1)).alias("transfers"), F.sum("time_ms").alias("total_ms"),
                 F.max("time_ms").alias("max_ms"))
            .select("src", "dest", "transfers", "total_ms",
                    (F.col("total_ms") / F.col("transfers")).alias("mean_ms"), "max_ms"))


def host_shuffle_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each host as fetcher (src) and as serving side (dest): transfer counts and mean times."""
    links = _links(spark, tables_dir)
    as_src = links.groupBy(F.col("src").alias("host")).agg(
        F.count(F.lit(1)).alias("as_src_transfers"), F.avg("time_ms").alias("as_src_mean_ms"))
    as_dest = links.groupBy(F.col("dest").alias("host")).agg(
        F.count(F.lit(1)).alias("as_dest_transfers"), F.avg("time_ms").alias("as_dest_mean_ms"))
    return as_src.join(as_dest, "host", "full").select(
        "host", F.coalesce("as_src_transfers", F.lit(0)).alias("as_src_transfers"), "as_src_mean_ms",
        F.coalesce("as_dest_transfers", F.lit(0)).alias("as_dest_transfers"), "as_dest_mean_ms")


def shuffle_time_by_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and their times per application and UTC clock hour."""
    links = _links(spark, tables_dir).filter(F.col("ts_ms").isNotNull())
    hour = (F.floor(F.col("ts_ms") / 3_600_000) * 3_600_000).cast("bigint")
    return links.groupBy("application", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("transfers"), F.avg("time_ms").alias("mean_ms"), F.max("time_ms").alias("max_ms"))


def top_slowest_fetches_per_application_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` slowest transfers of each application; ties at the boundary are all kept.

    The rank filter lets Spark keep only the top rows per task before the
    shuffle, so a huge application sends k rows per task, not all of its rows.
    """
    w = Window.partitionBy("application").orderBy(F.col("time_ms").desc())
    ranked = _links(spark, tables_dir).withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)
    return ranked.select("application", F.col("rank").cast("int").alias("rank"), "src", "dest", "vertex",
                         "thread_id", "ts_ms", "time_ms")


def link_means(links: DataFrame) -> DataFrame:
    return links.groupBy("application", "src", "dest").agg(
        F.count(F.lit(1)).alias("transfers"), F.avg("time_ms").alias("mean_ms"))


# Width of the stretches of time in which the sums behind a link's trend are taken.
TREND_BLOCK_MS = 3_600_000


def link_time_trend(links: DataFrame) -> DataFrame:
    """Per application and link, the least-squares slope of ``time_ms`` over ``ts_ms``, in milliseconds per hour.

    Sums are taken within stretches of time and moved to the link's first
    moment, in whole numbers: times since 1970 would swamp transfers that lie
    milliseconds apart. The slope is null where all transfers share one moment.
    """
    link = ["application", "src", "dest"]
    whole = lambda c: c.cast("decimal(38,0)")
    block = F.floor(F.col("ts_ms") / TREND_BLOCK_MS)
    at, y = F.col("ts_ms") - F.col("_block") * TREND_BLOCK_MS, F.col("time_ms")
    blocks = links.withColumn("_block", block).groupBy(*link, "_block").agg(
        F.count("*").alias("n"), F.sum(at).alias("t"), F.sum(whole(y)).alias("y"), F.sum(at.cast("decimal(10,0)") * at.cast("decimal(10,0)")).alias("tt"),
        F.sum(at.cast("decimal(10,0)") * y.cast("decimal(19,0)")).alias("ty"), F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"),
        F.min(y).alias("least"), F.max(y).alias("most"))
    moved = whole(F.col("_block") * TREND_BLOCK_MS - F.min("first").over(Window.partitionBy(*link)))
    n, t, ys = (whole(F.col(c)) for c in ("n", "t", "y"))
    sums = blocks.withColumn("d", moved).groupBy(*link).agg(
        F.sum("n").alias("n"), F.sum(t + n * F.col("d")).cast("double").alias("t"), F.sum("y").cast("double").alias("y"),
        F.sum(whole(F.col("tt")) + 2 * F.col("d") * t + n * F.col("d") * F.col("d")).cast("double").alias("tt"),
        F.sum(whole(F.col("ty")) + F.col("d") * ys).cast("double").alias("ty"),
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("least").alias("least"), F.max("most").alias("most"))
    slope = (F.col("ty") - F.col("t") * F.col("y") / F.col("n")) / (F.col("tt") - F.col("t") * F.col("t") / F.col("n"))
    return sums.select(*link, F.col("n").alias("transfers"), (F.col("y") / F.col("n")).alias("mean_ms"), F.col("first").alias("first_ts_ms"),
                       F.col("last").alias("last_ts_ms"), F.when(F.col("first") < F.col("last"), F.when(
                           F.col("least") == F.col("most"), 0.0).otherwise(slope * 3_600_000)).alias("slope_ms_per_hour"))


def link_time_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links that got slower, or faster, while their application ran."""
    return link_time_trend(_links(spark, tables_dir).filter(F.col("ts_ms").isNotNull()))


def link_anomaly_flags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links whose mean time is far above the application's other links (robust z > 3.5)."""
    means = link_means(_links(spark, tables_dir)).cache()
    med = medians(means, "mean_ms", ["application"]).withColumnRenamed("median", "_m")
    dev = means.join(bounded_broadcast(med), "application").withColumn(
        "_dev", F.abs(F.col("mean_ms") - F.col("_m")))
    mad = medians(dev, "_dev", ["application"]).withColumnRenamed("median", "_mad")
    out = dev.join(bounded_broadcast(mad), "application")
    z = F.when(F.col("_mad") != 0, (F.col("mean_ms") - F.col("_m")) / (F.lit(1.4826) * F.col("_mad")))
    return out.select("application", "src", "dest", "transfers", "mean_ms", z.alias("z"),
                      F.coalesce(z > 3.5, F.lit(False)).alias("anomalous"))


def rack_shuffle_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfers and times between racks, hosts resolved through the inventory."""
    hosts = read_table(spark, tables_dir, "cluster_hosts")
    links = _links(spark, tables_dir).select("src", "dest", "time_ms")
    # One lookup table for both ends: the names seen as source or destination.
    names = links.select(F.col("src").alias("name")).unionByName(links.select(F.col("dest").alias("name")))
    racks = bounded_broadcast(rack_table(names, hosts))
    links = rack_of(links, hosts, "src", "src_rack", racks)
    links = rack_of(links, hosts, "dest", "dest_rack", racks)
    return links.groupBy("src_rack", "dest_rack").agg(
        F.count(F.lit(1)).alias("transfers"), F.avg("time_ms").alias("mean_ms"), F.max("time_ms").alias("max_ms"))


def resolve_host_aliases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every host name form seen in fetch lines, and every machine, mapped to one inventory host."""
    lines = log_lines(spark, tables_dir)
    names = (fetch_requests(lines).select(F.col("dest").alias("name"))
             .unionByName(end_to_end_timings(lines).select(F.col("dest").alias("name")))
             .unionByName(distinct_machines(lines).select(F.col("machine").alias("name")))
             .filter(F.col("name").isNotNull()).distinct())
    resolved = resolve_hosts(names, read_table(spark, tables_dir, "cluster_hosts"))
    return resolved.select("name", "host", "host_id", "rack", "matched_by")


def transfer_graph_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the undirected transfer graph between hosts."""
    edges = _links(spark, tables_dir).select(F.col("src").alias("u"), F.col("dest").alias("v")).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(F.col("vertex").alias("host"), "component", "component_size")


def host_effect_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, its additive effect on log shuffle time as fetcher (src) and as source (dest).

    Each connected part of the link graph is fitted alone; parts up to a few
    thousand hosts are solved exactly in one task, larger ones by conjugate
    gradient spread over the cluster.
    """
    links = _links(spark, tables_dir).filter(F.col("time_ms") > 0)
    pairs = links.groupBy("src", "dest").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.log(F.col("time_ms").cast("double"))).alias("sum_y")).cache()
    # src and dest are separate roles: tag vertices so a host's two roles stay apart.
    edges = pairs.select(F.concat(F.lit("s:"), "src").alias("u"), F.concat(F.lit("d:"), "dest").alias("v"))
    comp = connected_components(edges)
    src_comp = comp.filter(F.col("vertex").startswith("s:")).select(
        F.substring("vertex", 3, 1 << 30).alias("src"), F.col("component").alias("comp"))
    return additive_effects_by_size(pairs, src_comp)


def approx_link_time_quantiles_job(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 shuffle time per link (rank error about 1/accuracy of its rows)."""
    q = F.percentile_approx("time_ms", [0.5, 0.9, 0.99], accuracy)
    return (_links(spark, tables_dir).groupBy("src", "dest")
            .agg(F.count(F.lit(1)).alias("transfers"), q.alias("_q"))
            .select("src", "dest", "transfers", F.col("_q")[0].cast("bigint").alias("p50_ms"),
                    F.col("_q")[1].cast("bigint").alias("p90_ms"), F.col("_q")[2].cast("bigint").alias("p99_ms")))


def approx_shuffle_time_deciles_job(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of end-to-end shuffle time over all transfers, in one pass."""
    timings = end_to_end_timings(log_lines(spark, tables_dir))
    probs = [i / 10 for i in range(11)]
    q = timings.agg(F.percentile_approx("time_ms", probs, accuracy).alias("_q"))
    return q.select(F.posexplode(F.coalesce(F.col("_q"), F.array_repeat(F.lit(None).cast("bigint"), 11)))
                    .alias("decile", "value")).select(F.col("decile").cast("int"), F.col("value").cast("double"))


def approx_distinct_fetcher_threads_job(spark: SparkSession, tables_dir: str, rsd: float = 0.015) -> DataFrame:
    """Approximate distinct fetcher threads and source hosts per application.

    HyperLogLog++ estimates every application in one pass; at ``rsd`` 0.015
    it keeps 8192 registers (a relative standard error near 1.2%, so a 5%
    error is about four standard errors away). A count whose estimate is
    small (under 1000) is taken again exactly, each column by itself.
    """
    rows = end_to_end_timings(dedupe_lines(log_lines(spark, tables_dir)))
    thread = F.when(F.col("container").isNotNull() & F.col("vertex").isNotNull() & F.col("thread_id").isNotNull(),
                    F.struct("container", "vertex", "thread_id"))
    rows = rows.select("application", thread.alias("thread"), "dest").cache()
    est = rows.groupBy("application").agg(F.approx_count_distinct("thread", rsd).alias("t_est"),
                                          F.approx_count_distinct("dest", rsd).alias("s_est"))
    out = est
    for column, estimate, exact in (("thread", "t_est", "t_exact"), ("dest", "s_est", "s_exact")):
        small = bounded_broadcast(est.filter(F.col(estimate) < 1000).select("application"))
        out = out.join(rows.join(small, "application", "left_semi").groupBy("application").agg(
            F.count_distinct(column).alias(exact)), "application", "left")
    return out.select(
        "application",
        F.when(F.col("t_est") < 1000, F.col("t_exact")).otherwise(F.col("t_est")).cast("bigint").alias("threads"),
        F.when(F.col("s_est") < 1000, F.col("s_exact")).otherwise(F.col("s_est")).cast("bigint").alias("sources"))


PROFILE_FEATURES = ["errors_per_1000", "warns_per_1000", "src_transfers", "src_mean_log_ms",
                    "dest_transfers", "dest_mean_log_ms", "failures_per_1000"]


def host_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per inventory host (or unresolved name) with its shuffle and error profile.

    Names are resolved through the inventory, so the short, qualified and IP
    forms of one host are one profile. Shuffle times enter as mean log
    times, so a few huge transfers do not dominate.
    """
    from shufflelens.plans.health import identified_records
    hosts = read_table(spark, tables_dir, "cluster_hosts")

    def resolved(df: DataFrame, col: str) -> DataFrame:
        names = resolve_hosts(df.select(F.col(col).alias("name")).distinct(), hosts).select(
            "name", F.coalesce("host", "name").alias("_host"), "rack")
        return df.join(bounded_broadcast(names), df[col] == names["name"], "left").drop("name")

    rec = once_per_row(identified_records(spark, tables_dir), "machine", "level",
                       F.col("message").startswith("Failed to connect to ").alias("failed"))
    logs = rec.groupBy("machine").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("level") == "ERROR", 1)).alias("errors"),
        F.count(F.when(F.col("level") == "WARN", 1)).alias("warns"),
        F.count(F.when((F.col("level") == "WARN") & F.col("failed"), 1))
        .alias("failures"))
    logs = resolved(logs, "machine").groupBy("_host").agg(
        F.first("rack", ignorenulls=True).alias("rack"), F.sum("lines").alias("lines"),
        F.sum("errors").alias("errors"), F.sum("warns").alias("warns"), F.sum("failures").alias("failures"))
    links = _links(spark, tables_dir).filter(F.col("time_ms") > 0).select(
        "src", "dest", F.log(F.col("time_ms").cast("double")).alias("ly"))
    as_src = resolved(links, "src").groupBy("_host").agg(
        F.count(F.lit(1)).alias("src_transfers"), F.avg("ly").alias("src_mean_log_ms"))
    as_dest = resolved(links, "dest").groupBy("_host").agg(
        F.count(F.lit(1)).alias("dest_transfers"), F.avg("ly").alias("dest_mean_log_ms"))
    prof = logs.join(as_src, "_host", "full").join(as_dest, "_host", "full")

    def per_k(c: str):
        return F.coalesce(F.lit(1000.0) * F.col(c) / F.col("lines"), F.lit(0.0))

    return prof.select(
        F.col("_host").alias("host"), "rack", F.coalesce("lines", F.lit(0)).alias("lines"),
        per_k("errors").alias("errors_per_1000"), per_k("warns").alias("warns_per_1000"),
        F.coalesce("src_transfers", F.lit(0)).cast("double").alias("src_transfers"),
        "src_mean_log_ms",
        F.coalesce("dest_transfers", F.lit(0)).cast("double").alias("dest_transfers"),
        "dest_mean_log_ms", per_k("failures").alias("failures_per_1000"))


def host_profile_clusters_job(spark: SparkSession, tables_dir: str, k: int = 4, seed: int = 7) -> DataFrame:
    """Group hosts with similar shuffle and error profiles by k-means on standardized features.

    Missing means (a host never fetched or never served) are filled with the
    mean over hosts before scaling. Each row carries its cluster and its
    distance to the cluster centre in standard units; far-off members of a
    cluster and small clusters point at misbehaving machines.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    prof = host_profiles(spark, tables_dir).cache()
    filled = [f"{c}_f" for c in PROFILE_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=PROFILE_FEATURES, outputCols=filled, strategy="mean"),
        VectorAssembler(inputCols=filled, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    model = pipeline.fit(prof)
    centers = model.stages[-1].clusterCenters()
    out = model.transform(prof)
    center_cols = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centers])
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(F.zip_with(feats, F.element_at(center_cols, F.col("cluster") + 1),
                                         lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))
    return out.select("host", "rack", F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"),
                      "lines", *PROFILE_FEATURES)
