"""Crawl health and traffic reports over the responses table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from leakledger.functions.ids import capture_id
from leakledger.functions.text import ascii_lower, utf8_text
from leakledger.functions.urls import url_authority, url_host
from leakledger.operators.captures import is_successful
from leakledger.plans.common import load, row_fingerprint
from leakledger.plans.response_index import distinct_responses
from leakledger.session import materialize


def _status_between(lo: int, hi: int):
    return F.col("status").between(lo, hi)


def keep_successful(spark: SparkSession, folder: str) -> DataFrame:
    """Responses with status 200-299, repeats kept, with body length."""
    r = load(spark, folder, "responses")
    return r.where(is_successful(F.col("status"))).select(
        "crawl_id", "sitename", "kind", "page", "url", "status", "fetched_at",
        F.length("body").cast("long").alias("length"))


def flatten_headers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response header entry: name as sent, first value as text, value count."""
    r = load(spark, folder, "responses")
    entries = r.select("crawl_id", "url", "fetched_at", F.explode(F.map_entries("headers")).alias("h"))
    return entries.select(
        "crawl_id", "url", "fetched_at", F.col("h.key").alias("name"),
        utf8_text(F.try_element_at(F.col("h.value"), F.lit(1))).alias("value"),
        F.coalesce(F.size(F.col("h.value")), F.lit(0)).cast("int").alias("values"))


def header_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per header name (ASCII lower case): rows having it, sites, multi/empty/bad UTF-8 entries."""
    r = distinct_responses(spark, folder, "sitename", "headers", keep_key=True)
    entries = r.select("row_hash", "sitename", F.explode(F.map_entries("headers")).alias("h"))
    first = F.try_element_at(F.col("h.value"), F.lit(1))
    flagged = entries.select(
        "row_hash", "sitename", ascii_lower(F.col("h.key")).alias("name"),
        (F.coalesce(F.size("h.value"), F.lit(0)) >= 2).alias("multi"),
        (F.coalesce(F.size("h.value"), F.lit(0)) == 0).alias("empty"),
        (first.isNotNull() & ~F.is_valid_utf8(first.cast("string"))).alias("bad"))
    return flagged.groupBy("name").agg(
        F.countDistinct("row_hash").alias("rows"), F.countDistinct("sitename").alias("sites"),
        F.count(F.when(F.col("multi"), 1)).alias("multi"),
        F.count(F.when(F.col("empty"), 1)).alias("empty"),
        F.count(F.when(F.col("bad"), 1)).alias("bad_utf8"))


def response_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and URL authority (case, port, user info kept): responses, first/last seen."""
    r = load(spark, folder, "responses")
    return r.groupBy("sitename", url_authority(F.col("url")).alias("domain")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))


def domain_rotation(spark: SparkSession, folder: str) -> DataFrame:
    """Hosts each site answers from, and whether a seed of the site names that host."""
    r = load(spark, folder, "responses")
    hosts = r.groupBy("sitename", url_host(F.col("url")).alias("host")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"))
    seeded = (load(spark, folder, "seeds").where(F.col("domain").isNotNull())
              .select("sitename", ascii_lower(F.col("domain")).alias("host")).distinct()
              .withColumn("seeded", F.lit(True)))
    return hosts.join(seeded, ["sitename", "host"], "left").select(
        "sitename", "host", "rows", "first_seen", "last_seen",
        F.coalesce("seeded", F.lit(False)).alias("seeded"))


def redirect_report(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose final URL differs from the requested one, per site."""
    r = distinct_responses(spark, folder, "sitename", "request_url", "url", "fetched_at",
                           where=F.col("request_url") != F.col("url"))
    return r.groupBy("sitename", "request_url", "url").agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("fetched_at").alias("first_at"), F.max("fetched_at").alias("last_at"))


def site_status_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per site and UTC day: responses by status class and the success rate."""
    r = distinct_responses(spark, folder, "sitename", "status", "fetched_at")
    daily = r.groupBy("sitename", F.to_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.count(F.when(_status_between(200, 299), 1)).alias("ok"),
        F.count(F.when(_status_between(300, 399), 1)).alias("redirects"),
        F.count(F.when(_status_between(400, 499), 1)).alias("client_errors"),
        F.count(F.when(_status_between(500, 599), 1)).alias("server_errors"))
    return daily.withColumn("success_rate", F.col("ok") / F.col("responses"))


def site_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of at least two consecutive 5xx responses per site, with the recovery time.

    Rows of a site are ordered by (fetched_at, url, status); see outage_runs.
    """
    r = distinct_responses(spark, folder, "sitename", "fetched_at", "url", "status")
    return outage_runs(r)


def outage_runs(rows: DataFrame, bucket: str = "hour") -> DataFrame:
    """Maximal runs of two or more consecutive 5xx rows per site.

    rows: sitename, fetched_at, url, status. Each site's rows are cut into time buckets
    (hours by default) and runs are found inside a bucket with windows over that bucket
    only, so a site holding a large share of all rows is spread over many tasks. Runs
    touching a bucket edge are then stitched across consecutive buckets; only those
    edge runs (at most two per bucket) and one summary row per bucket take part.
    """
    err = F.col("status").between(500, 599)
    b = F.date_trunc(bucket, F.col("fetched_at"))
    in_bucket = Window.partitionBy("sitename", "b").orderBy("fetched_at", "url", "status")
    seq = rows.select("sitename", "fetched_at", "url", "status", b.alias("b"),
                      err.alias("err")).select(
        "sitename", "b", "fetched_at", "err",
        F.row_number().over(in_bucket).alias("rn"),
        F.lead("fetched_at").over(in_bucket).alias("next_at"))
    buckets = seq.groupBy("sitename", "b").agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("first_at"))
    site_order = Window.partitionBy("sitename").orderBy("b")
    buckets = buckets.select(
        "sitename", "b", "n", F.lag("b").over(site_order).alias("prev_b"),
        F.lead("first_at").over(site_order).alias("next_bucket_at"))
    errs = Window.partitionBy("sitename", "b", "err").orderBy("rn")
    runs = (seq.where("err")
            .withColumn("grp", F.col("rn") - F.row_number().over(errs))
            .groupBy("sitename", "b", "grp").agg(
                F.min("fetched_at").alias("start"), F.max("fetched_at").alias("finish"),
                F.count(F.lit(1)).alias("failures"), F.min("rn").alias("first_rn"),
                F.max("rn").alias("last_rn"), F.max_by("next_at", "rn").alias("next_at"))
            .join(buckets, ["sitename", "b"])
            .withColumn("at_start", F.col("first_rn") == 1)
            .withColumn("at_end", F.col("last_rn") == F.col("n")))
    inner = runs.where(~F.col("at_start") & ~F.col("at_end")).select(
        "sitename", "start", "finish", "failures", F.col("next_at").alias("recovered_at"))
    edge_order = Window.partitionBy("sitename").orderBy("b", "first_rn")
    edges = runs.where(F.col("at_start") | F.col("at_end"))
    continues = (F.col("at_start") & F.lag("at_end").over(edge_order)
                 & (F.lag("b").over(edge_order) == F.col("prev_b")))
    chained = edges.withColumn("cont", F.coalesce(continues, F.lit(False))).withColumn(
        "chain", F.sum(F.when(F.col("cont"), 0).otherwise(1)).over(
            edge_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    recovered = F.when(F.col("at_end"), F.col("next_bucket_at")).otherwise(F.col("next_at"))
    stitched = chained.groupBy("sitename", "chain").agg(
        F.min("start").alias("start"), F.max("finish").alias("finish"),
        F.sum("failures").alias("failures"),
        F.max_by(recovered, F.struct("b", "first_rn")).alias("recovered_at"))
    out = inner.unionByName(stitched.drop("chain"))
    return out.where(F.col("failures") >= 2).select(
        "sitename", "start", "finish", F.col("failures").cast("long"), "recovered_at")


def crawl_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl: sites, requests by kind, successes, bytes and first/last fetch."""
    r = distinct_responses(spark, folder, "crawl_id", "sitename", "kind", "status",
                           "fetched_at", F.col("body_length").alias("n"))
    return r.groupBy("crawl_id").agg(
        F.countDistinct("sitename").alias("sites"),
        F.count(F.when(F.col("kind") == "landing", 1)).alias("landing"),
        F.count(F.when(F.col("kind") == "listing", 1)).alias("listing"),
        F.count(F.when(F.col("kind") == "item", 1)).alias("item"),
        F.count(F.when(is_successful(F.col("status")), 1)).alias("ok"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("bytes"),
        F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch"))


def page_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Visits of a URL whose body differs from the previous successful visit's body.

    Visits of a URL are ordered by (fetched_at, body bytes). One pass reduces each body to its
    hash and length; bodies are read again, and compared, only where different ones share a
    URL and time. The order is applied within
    day buckets per URL, so a URL visited very often is spread over many tasks; the first
    visit of a bucket is compared with the last visit of the URL's previous bucket,
    found from one summary row per bucket.
    """
    successful, body_hash = is_successful(F.col("status")), F.sha2("body", 256).alias("h")
    ok = materialize(distinct_responses(
        spark, folder, "url", "sitename", "fetched_at", F.col("body_hash").alias("h"),
        F.col("body_length").alias("n"), where=successful), "page-visits")
    moment = ["url", "fetched_at"]
    tied = ok.groupBy(*moment).agg(F.min("h").alias("least"), F.max("h").alias("most")) \
        .where("least <> most").select(*moment)
    places = load(spark, folder, "responses").where(successful) \
        .join(tied, moment, "left_semi").groupBy(*moment, body_hash) \
        .agg(F.first("body").alias("body")).select(*moment, "h", F.row_number().over(
            Window.partitionBy(*moment).orderBy("body")).alias("place"))
    order = Window.partitionBy("url", "b").orderBy("fetched_at", F.col("h").isNotNull(), "place")
    visits = ok.join(places, [*moment, "h"], "left") \
        .withColumn("b", F.date_trunc("day", "fetched_at")).select(
        "url", "sitename", "b", "fetched_at", "h", "n",
        F.row_number().over(order).alias("rn"),
        F.lag("fetched_at").over(order).alias("prev_at"),
        F.lag("h").over(order).alias("prev_h"),
        F.lag("n").over(order).alias("prev_n"))
    last = visits.groupBy("url", "b").agg(
        F.max_by(F.struct("fetched_at", "h", "n"), "rn").alias("last"))
    url_order = Window.partitionBy("url").orderBy("b")
    carried = last.select("url", "b", F.lag("last").over(url_order).alias("carry"))
    joined = visits.join(carried, ["url", "b"], "left")
    first = F.col("rn") == 1
    prev_at = F.when(first, F.col("carry.fetched_at")).otherwise(F.col("prev_at"))
    prev_h = F.when(first, F.col("carry.h")).otherwise(F.col("prev_h"))
    prev_n = F.when(first, F.col("carry.n")).otherwise(F.col("prev_n"))
    changed = joined.where(prev_h.isNotNull() & (prev_h != F.col("h")))
    return changed.select("url", "sitename", prev_at.alias("previous_at"),
                          F.col("fetched_at").alias("changed_at"),
                          prev_n.alias("bytes_before"), F.col("n").alias("bytes_after"))


def response_size_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Body size statistics per site and page kind."""
    sized = distinct_responses(spark, folder, "sitename", "kind",
                               F.col("body_length").alias("n"))
    return sized.groupBy("sitename", "kind").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("n").cast("long").alias("total_bytes"),
        F.min("n").alias("min_bytes"), F.max("n").alias("max_bytes"),
        F.avg("n").alias("avg_bytes"), F.count(F.when(F.col("n") == 0, 1)).alias("empty"))


def body_size_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of body size per site (rank error about 1/accuracy)."""
    sized = distinct_responses(spark, folder, "sitename",
                               F.col("body_length").alias("n"))
    q = sized.groupBy("sitename").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return q.select("sitename", "rows", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def top_request_urls(spark: SparkSession, folder: str, k: int = 10,
                     buckets: int = 64) -> DataFrame:
    """The k most requested URLs per UTC day (ties by URL), repeats counted.

    A busy day can hold a large share of all distinct URLs, so the URLs of a day are
    first ranked inside hash buckets and only each bucket's k best meet in the final
    per-day ranking. Every URL of a day's top k is in its bucket's top k, so the
    result is exact.
    """
    r = load(spark, folder, "responses")
    counts = r.groupBy(F.to_date("fetched_at").alias("day"), "request_url") \
        .agg(F.count(F.lit(1)).alias("rows"))
    by_rows = [F.desc("rows"), "request_url"]
    bucketed = counts.withColumn("b", F.pmod(F.xxhash64("request_url"), F.lit(buckets)))
    local = bucketed.withColumn(
        "r", F.row_number().over(Window.partitionBy("day", "b").orderBy(*by_rows)))
    short = local.where(F.col("r") <= k)
    ranked = short.withColumn(
        "rank", F.row_number().over(Window.partitionBy("day").orderBy(*by_rows)).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "request_url", "rows")


def capture_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Capture ids shared by successful item responses with different bodies."""
    r = load(spark, folder, "responses")
    items = r.where((F.col("kind") == "item") & is_successful(F.col("status")))
    keyed = items.select(capture_id(F.col("fetched_at"), F.col("url")).alias("sha256"),
                         "url", F.sha2("body", 256).alias("h"))
    grouped = keyed.groupBy("sha256").agg(
        F.min("url").alias("url"), F.countDistinct("h").alias("bodies"),
        F.count(F.lit(1)).alias("rows"))
    return grouped.where(F.col("bodies") >= 2).select("sha256", "url", "bodies", "rows")


VALID_KINDS = ("landing", "listing", "item")


REPEAT_CHUNK = 100_000


def validate_responses(responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined, clean) response rows.

    Checks in order: bad_kind, bad_status, bad_url, no_page (listing without page) and
    repeat (every copy after the first of an exactly repeated row). Copies are counted
    per fingerprint of the whole row with a partial aggregation, and the extra copies
    are regenerated in chunks, so even a row repeated millions of times never lands in
    one task. quarantined: crawl_id, url, fetched_at, reason; clean: whole rows, once.
    """
    static = (F.when(~F.coalesce(F.col("kind").isin(*VALID_KINDS), F.lit(False)), "bad_kind")
              .when(~F.coalesce(F.col("status").between(100, 599), F.lit(False)), "bad_status")
              .when(~F.coalesce(F.col("url").rlike(r"^https?://[^/?#]+"), F.lit(False)),
                    "bad_url")
              .when((F.col("kind") == "listing") & F.col("page").isNull(), "no_page"))
    keyed = responses.select(row_fingerprint(responses).alias("_row"), "*",
                             static.alias("static_reason"))
    groups = keyed.groupBy("_row").agg(
        F.count(F.lit(1)).alias("n"), F.first("crawl_id").alias("crawl_id"),
        F.first("url").alias("url"), F.first("fetched_at").alias("fetched_at"),
        F.first("static_reason").alias("static_reason"))
    first = F.when(F.col("static_reason").isNull(), F.lit(2)).otherwise(F.lit(1))
    reason = F.coalesce(F.col("static_reason"), F.lit("repeat"))
    bad = groups.select("_row", "crawl_id", "url", "fetched_at", "n", first.alias("first"),
                        reason.alias("reason")).where(F.col("n") >= F.col("first"))
    chunked = bad.select("*", F.explode(F.sequence(
        F.lit(0).cast("long"),
        F.floor((F.col("n") - F.col("first")) / REPEAT_CHUNK).cast("long"))).alias("chunk"))
    lo = F.col("first").cast("long") + F.col("chunk") * REPEAT_CHUNK
    hi = F.least(F.col("n"), lo + REPEAT_CHUNK - 1)
    quarantined = chunked.repartition("chunk", "_row").select(
        "crawl_id", "url", "fetched_at", "reason", F.explode(F.sequence(lo, hi)).alias("_i")) \
        .drop("_i")
    clean = keyed.where(F.col("static_reason").isNull()).dropDuplicates(["_row"]) \
        .drop("_row", "static_reason")
    return quarantined, clean


def responses_validation(spark: SparkSession, folder: str,
                         quarantine_target: str | None = None,
                         clean_target: str | None = None) -> DataFrame:
    """Quarantined response rows with their reason; clean rows can be written apart."""
    quarantined, clean = validate_responses(load(spark, folder, "responses"))
    if quarantine_target is not None:
        quarantined.write.mode("overwrite").parquet(quarantine_target)
    if clean_target is not None:
        clean.write.mode("overwrite").parquet(clean_target)
    return quarantined


# ------------------------------------------------------------ reference SQL
# Plain SQL (DuckDB dialect, tables registered as views under their names) stating what
# some of the jobs above return; the tests compare the jobs with it.

SUCCESSFUL_RESPONSES_SQL = """
SELECT crawl_id, sitename, kind, page, url, status, fetched_at,
       CAST(octet_length(body) AS BIGINT) AS length
FROM responses WHERE status BETWEEN 200 AND 299
"""

RESPONSE_DOMAINS_SQL = """
SELECT sitename,
       regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1) AS domain,
       count(*) AS responses, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM responses GROUP BY 1, 2
"""

HOSTS_BY_SITE_SQL = """
WITH h AS (
  SELECT sitename, fetched_at,
         translate(regexp_replace(regexp_replace(
             regexp_extract(url, '^(?:[A-Za-z][A-Za-z0-9+.\\-]*:)?//([^/?#]*)', 1),
             '^.*@', ''), ':[^:\\]]*$', ''),
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
  FROM responses)
SELECT sitename, host, count(*) AS rows, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen,
       EXISTS (SELECT 1 FROM seeds s WHERE s.sitename = h.sitename
               AND translate(s.domain, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                             'abcdefghijklmnopqrstuvwxyz') = h.host) AS seeded
FROM h GROUP BY sitename, host
"""

HEADER_INVENTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM responses),
n AS (SELECT row_number() OVER () AS rid, sitename, headers FROM d),
e AS (SELECT rid, sitename, unnest(map_entries(headers)) AS h FROM n)
SELECT translate(h.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
       count(DISTINCT rid) AS rows, count(DISTINCT sitename) AS sites,
       count(*) FILTER (WHERE coalesce(len(h.value), 0) >= 2) AS multi,
       count(*) FILTER (WHERE coalesce(len(h.value), 0) = 0) AS empty,
       count(*) FILTER (WHERE h.value[1] IS NOT NULL AND try(decode(h.value[1])) IS NULL)
         AS bad_utf8
FROM e GROUP BY 1
"""

SITE_STATUS_DAILY_SQL = """
SELECT sitename, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS responses,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS redirects,
       count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
       (count(*) FILTER (WHERE status BETWEEN 200 AND 299)) / count(*) AS success_rate
FROM (SELECT DISTINCT * FROM responses) GROUP BY 1, 2
"""

RESPONSE_SIZE_STATS_SQL = """
SELECT sitename, kind, count(*) AS rows, CAST(sum(n) AS BIGINT) AS total_bytes,
       min(n) AS min_bytes, max(n) AS max_bytes, avg(n) AS avg_bytes,
       count(*) FILTER (WHERE n = 0) AS empty
FROM (SELECT sitename, kind, CAST(octet_length(body) AS BIGINT) AS n
      FROM (SELECT DISTINCT * FROM responses)) GROUP BY 1, 2
"""

CRAWL_RUN_SUMMARY_SQL = """
SELECT crawl_id, count(DISTINCT sitename) AS sites,
       count(*) FILTER (WHERE kind = 'landing') AS landing,
       count(*) FILTER (WHERE kind = 'listing') AS listing,
       count(*) FILTER (WHERE kind = 'item') AS item,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS ok,
       CAST(coalesce(sum(octet_length(body)), 0) AS BIGINT) AS bytes,
       min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch
FROM (SELECT DISTINCT * FROM responses) GROUP BY 1
"""

REDIRECTS_SQL = """
SELECT sitename, request_url, url, count(*) AS rows, min(fetched_at) AS first_at,
       max(fetched_at) AS last_at
FROM (SELECT DISTINCT * FROM responses) WHERE request_url <> url GROUP BY 1, 2, 3
"""

TOP_REQUEST_URLS_SQL = """
SELECT day, rank, request_url, rows FROM (
  SELECT day, request_url, rows,
         CAST(row_number() OVER (PARTITION BY day ORDER BY rows DESC, request_url) AS INTEGER) AS rank
  FROM (SELECT CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, request_url, count(*) AS rows
        FROM responses GROUP BY 1, 2))
WHERE rank <= 10
"""

CAPTURE_ID_COLLISIONS_SQL = """
SELECT sha256, min(url) AS url, count(DISTINCT h) AS bodies, count(*) AS rows
FROM (SELECT sha256(strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || url) AS sha256,
             url, sha256(body) AS h
      FROM responses WHERE kind = 'item' AND status BETWEEN 200 AND 299)
GROUP BY 1 HAVING count(DISTINCT h) >= 2
"""
