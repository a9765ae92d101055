"""Watching victims: who was delisted, which sites share victims, and who is on a watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leakledger.functions.companies import match_form, slip_keys
from leakledger.functions.text import utf8_text
from leakledger.functions.urls import canonical_url
from leakledger.operators.captures import build_captures, is_capture
from leakledger.operators.notices import notices_by_profile
from leakledger.plans.common import load
from leakledger.plans.crawl import delisted_links
from leakledger.plans.notice_store import current_notices
from leakledger.plans.victims import victim_input
from leakledger.session import materialize

#: Shorter names match only when equal; one changed character makes another name of them.
MIN_SLIP_LENGTH = 8


def delisted_victims(spark: SparkSession, folder: str) -> DataFrame:
    """Detail links a site took off its listing, since when, and the company they named.

    A victim that vanishes from the listing may have paid or be negotiating. company is the
    latest non-blank name on the link's detail page (ties: least name), NULL if the page was
    never captured. Only pages of delisted links are parsed.
    """
    gone = materialize(delisted_links(spark, folder), "delisted-links")
    responses = load(spark, folder, "responses")
    pages = responses.where(is_capture(responses)) \
        .withColumn("page_url", canonical_url(F.col("request_url"))) \
        .join(gone.select("sitename", F.col("url").alias("page_url")),
              ["sitename", "page_url"], "left_semi")
    files = build_captures(pages).select(
        "sha256", "sitename", "length", "fetched_at", "request_url",
        utf8_text(F.col("body")).alias("value"))
    named = notices_by_profile(files, load(spark, folder, "site_profiles"),
                               keep=("fetched_at", "request_url")) \
        .where(F.col("company").rlike(r"(?U)\S")) \
        .groupBy("sitename", canonical_url(F.col("request_url")).alias("url")).agg(
            F.min(F.struct((-F.unix_micros("fetched_at")).alias("latest"), "company"))["company"]
            .alias("company"))
    return gone.join(named, ["sitename", "url"], "left").select(
        "sitename", "url", "company", "last_crawl_id", "last_listed_at", "missing_since",
        "crawls_listed")


def site_victim_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of sites that name the same companies, and which of them named more first.

    similarity is the share of both sites' companies that both hold. Companies held by the
    same sites in the same order of first sighting are counted together before pairs of
    sites are formed, so the pairs grow with the number of sites and not of companies.
    """
    seen = victim_input(spark, folder).groupBy("company_key", "sitename") \
        .agg(F.min("seen").alias("first_seen"))
    # as many entries as sites at most; earlier: sites that named the company before
    sites = F.array_sort(F.collect_list(F.struct("sitename", "first_seen")))
    ranked = F.transform("sites", lambda x: F.struct(
        x["sitename"].alias("sitename"),
        F.when(x["first_seen"].isNotNull(), F.size(F.filter(
            "sites", lambda y: y["first_seen"] < x["first_seen"]))).alias("earlier")))
    holders = materialize(
        seen.groupBy("company_key").agg(sites.alias("sites")).groupBy(ranked.alias("sites"))
        .agg(F.count(F.lit(1)).alias("companies")), "company-holders")
    each = holders.select("sites", "companies", F.explode("sites").alias("a"))
    totals = each.groupBy(F.col("a.sitename").alias("site")).agg(F.sum("companies").alias("held"))
    pairs = each.select("companies", "a", F.explode(F.filter(
        "sites", lambda b: b["sitename"] > F.col("a.sitename"))).alias("b"))
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("companies"))), F.lit(0))
    shared = pairs.groupBy(F.col("a.sitename").alias("site_a"), F.col("b.sitename").alias("site_b")) \
        .agg(F.sum("companies").alias("shared"),
             count(F.col("a.earlier") < F.col("b.earlier")).alias("a_first"),
             count(F.col("a.earlier") > F.col("b.earlier")).alias("b_first"))
    return shared \
        .join(totals.select(F.col("site").alias("site_a"), F.col("held").alias("held_a")), "site_a") \
        .join(totals.select(F.col("site").alias("site_b"), F.col("held").alias("held_b")), "site_b") \
        .select("site_a", "site_b", "shared", "a_first", "b_first",
                (F.col("shared") / (F.col("held_a") + F.col("held_b") - F.col("shared")))
                .alias("similarity"))


def screen(notices: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Organisations of a watchlist that notices name, despite legal forms and typing slips.

    notices: sitename, company, modification_time; watchlist: company. Names are compared in
    their match form. Equal forms have distance 0; forms of 8 or more characters that differ
    by one character have distance 1. Each distinct form is filed under hashes of itself
    without one character, so slips are found by an equi-join and then verified.
    """
    form = match_form.asNondeterministic()(F.col("company"))
    screened = materialize(notices.withColumn("company_form", form)
                           .where("company_form <> ''").groupBy("sitename", "company_form")
                           .agg(F.count(F.lit(1)).alias("notices"),
                                F.min("modification_time").alias("first_seen")), "screened-names")
    watched = materialize(watchlist.select("company").distinct().select(form.alias("watch_form"))
                          .where("watch_form <> ''").distinct(), "watched-names")
    named = screened.select("company_form").distinct()

    def keyed(forms: DataFrame) -> DataFrame:
        name = F.col(forms.columns[0])
        return forms.where(F.length(name) >= MIN_SLIP_LENGTH) \
            .select(name, F.explode(slip_keys.asNondeterministic()(name)).alias("key"))

    slips = keyed(watched).join(keyed(named), "key") \
        .where("watch_form <> company_form").select("watch_form", "company_form").distinct() \
        .where(F.levenshtein("watch_form", "company_form", 1) == 1)
    equal = watched.join(named, F.col("watch_form") == F.col("company_form"))
    matches = equal.withColumn("distance", F.lit(0)).unionByName(slips.withColumn("distance", F.lit(1)))
    return matches.join(screened, "company_form").select(
        "watch_form", "sitename", "company_form", "distance", "notices", "first_seen")


def watchlist_screening(spark: SparkSession, folder: str,
                        watchlist: DataFrame | None = None) -> DataFrame:
    """Notices of the raw store screened against a watchlist (column company).

    Without one, the companies of the notice archive are watched: names seen before.
    """
    if watchlist is None:
        watchlist = load(spark, folder, "notice_archive")
    return screen(current_notices(spark, folder), watchlist)
