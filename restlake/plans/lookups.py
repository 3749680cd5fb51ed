"""Jobs over resource lookups: media type negotiation and response caching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restlake.operators import lookups as lk
from restlake.session import written
from restlake.sources.tables import read_table


def negotiate_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best offered media type for each lookup's Accept header."""
    return lk.negotiate(read_table(spark, data_dir, "lookups"))


def _served(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups = read_table(spark, data_dir, "lookups")
    stored = lk.stored_responses(read_table(spark, data_dir, "exchanges"))
    return lk.lookup_fresh(lookups.select("lookup_id", "url", "asked_at"), stored)


def response_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup served from a fresh stored response, or a miss.

    The distinct URLs of the misses are written below the shared folder as
    the refetch list.
    """
    served = _served(spark, data_dir).checkpoint(eager=True)
    misses = served.where("not hit").join(read_table(spark, data_dir, "lookups"), "lookup_id") \
        .select("url").distinct()
    written(misses, "cache", "refetch")
    return served


def cache_revalidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each lookup is served, revalidated by entity tag or fetched anew.

    The requests for what is not served, conditional ones and plain ones, are
    written below the shared folder.
    """
    exchanges = read_table(spark, data_dir, "exchanges")
    judged = written(lk.revalidate(read_table(spark, data_dir, "lookups"), lk.stored_responses(exchanges),
                                   lk.renewals(exchanges)), "cache", "decisions")
    requests = lk.refresh_requests(judged)
    written(requests.where("action = 'revalidate'").drop("action"), "cache", "conditional_requests")
    written(requests.where("action = 'fetch'").drop("action"), "cache", "plain_requests")
    return judged.select("lookup_id", "action", "exchange_id", "renewed_at", "etag")


def cache_hit_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookups, hits, hit rate and distinct refetch URLs per day and caller."""
    lookups = read_table(spark, data_dir, "lookups")
    rows = _served(spark, data_dir).join(lookups, "lookup_id")
    return rows.groupBy(F.to_date("asked_at").alias("day"), "caller").agg(
        F.count("*").alias("lookups"), F.count_if("hit").alias("hits"),
        F.countDistinct(F.when(~F.col("hit"), F.col("url"))).alias("refetch_urls"),
    ).select("day", "caller", "lookups", "hits", (F.col("hits") / F.col("lookups")).alias("hit_rate"),
             "refetch_urls")


# Lookups served from the latest stored GET response, in SQL.
_SERVED_SQL = """
WITH s AS (SELECT DISTINCT ON (exchange_id) exchange_id, uri, ts FROM exchanges
           WHERE verb = 'GET' AND status = 200 AND content IS NOT NULL),
m AS (SELECT l.lookup_id, l.asked_at, l.caller, l.url,
             arg_max(s.exchange_id, (s.ts, s.exchange_id)) AS x, max(s.ts) AS ts
      FROM lookups l LEFT JOIN s ON s.uri = l.url AND s.ts <= l.asked_at
      GROUP BY l.lookup_id, l.asked_at, l.caller, l.url),
served AS (SELECT *, coalesce(epoch_us(asked_at) < epoch_us(ts) + 86400000000, false) AS hit FROM m)
"""

RESPONSE_CACHE_REFRESH_SQL = _SERVED_SQL + """
SELECT lookup_id, hit, CASE WHEN hit THEN x END AS exchange_id,
       CASE WHEN hit THEN CAST(floor((epoch_us(asked_at) - epoch_us(ts)) / 1000000) AS BIGINT) END AS age_s
FROM served
"""

# The stored response of each lookup, its renewals by 304 replies and the newest entity tag.
CACHE_REVALIDATION_SQL = """
WITH e AS (SELECT exchange_id, uri, ts, status, status = 200 AND content IS NOT NULL AS stored,
                  list_filter(map_entries(response_headers), lambda h: lower(h.key) = 'etag')[1].value AS etag
           FROM exchanges WHERE verb = 'GET' AND (status = 304 OR (status = 200 AND content IS NOT NULL))),
m AS (SELECT l.lookup_id, l.asked_at, l.url, arg_max(e.exchange_id, (e.ts, e.exchange_id)) AS x, max(e.ts) AS since
      FROM lookups l LEFT JOIN e ON e.stored AND e.uri = l.url AND e.ts <= l.asked_at
      GROUP BY l.lookup_id, l.asked_at, l.url),
r AS (SELECT m.lookup_id, m.asked_at, m.x, max(e.ts) AS renewed_at,
             arg_max(e.etag, (e.ts, e.exchange_id)) FILTER (WHERE e.etag IS NOT NULL) AS etag
      FROM m LEFT JOIN e ON e.uri = m.url AND (e.exchange_id = m.x OR (
          e.status = 304 AND e.ts BETWEEN m.since AND m.asked_at))
      GROUP BY m.lookup_id, m.asked_at, m.x)
SELECT lookup_id, CASE WHEN epoch_us(asked_at) < epoch_us(renewed_at) + 86400000000 THEN 'fresh'
                       WHEN etag IS NOT NULL THEN 'revalidate' ELSE 'fetch' END AS action, x, renewed_at, etag
FROM r
"""

CACHE_HIT_RATE_DAILY_SQL = _SERVED_SQL + """
SELECT CAST(timezone('UTC', asked_at) AS DATE) AS day, caller, count(*) AS lookups,
       count(*) FILTER (WHERE hit) AS hits, count(*) FILTER (WHERE hit) / count(*) AS hit_rate,
       count(DISTINCT url) FILTER (WHERE NOT hit) AS refetch_urls
FROM served GROUP BY ALL
"""
