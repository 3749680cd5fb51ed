"""Lookups of resources: media type negotiation and a one-day response cache."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restlake.functions.http import header

# Representations a server can offer, in order of preference on ties (later wins).
OFFERS = ["application/json", "application/xml", "text/csv", "text/plain", "image/png",
          "application/atom+xml"]
# How long a stored response stays fresh.
CACHE_TTL_SECONDS = 86_400


def parse_accept(accept: Column) -> Column:
    """Accept header ranges as array<struct<type, subtype, q>>.

    A bare ``*`` means ``*/*``.  A missing, empty, unparseable, zero or out
    of range q counts as 1; when q is given twice the last one counts.
    """
    def one(raw: Column) -> Column:
        parts = F.split(F.trim(raw), ";")
        full = F.trim(parts[0])
        full = F.when(full == "*", F.lit("*/*")).otherwise(full)
        has_slash = F.instr(full, "/") > 0
        q_params = F.filter(F.slice(parts, 2, F.size(parts)),
                            lambda p: F.trim(F.substring_index(p, "=", 1)) == "q")
        q_value = F.trim(F.substring_index(F.try_element_at(q_params, F.lit(-1)), "=", -1)).try_cast("double")
        q = F.when(q_value.isNull() | (q_value == 0) | (q_value > 1) | (q_value < 0), F.lit(1.0)) \
            .otherwise(q_value)
        return F.struct(
            F.when(has_slash, F.substring_index(full, "/", 1)).alias("type"),
            F.when(has_slash, F.regexp_extract(full, r"^[^/]*/(.*)$", 1)).alias("subtype"),
            q.alias("q"))
    return F.transform(F.split(accept, ","), one)


def _best_for_offer(ranges: Column, offer: str) -> Column:
    """(fitness, q) of the best fitting range for one offer; fitness -1 if none."""
    otype, osub = offer.split("/", 1)
    start = F.struct(F.lit(-1).alias("fitness"), F.lit(0.0).alias("q"))

    def step(acc, r):
        fits = ((r["type"] == otype) | (r["type"] == "*")) & ((r["subtype"] == osub) | (r["subtype"] == "*"))
        fitness = F.when(r["type"] == otype, 100).otherwise(0) + F.when(r["subtype"] == osub, 10).otherwise(0)
        better = F.coalesce(fits, F.lit(False)) & (fitness > acc["fitness"])
        return F.when(better, F.struct(fitness.alias("fitness"), r["q"].alias("q"))).otherwise(acc)
    return F.aggregate(ranges, start, step)


def negotiate(lookups: DataFrame, offers: list[str] | None = None) -> DataFrame:
    """Pick the best offered media type for each lookup's Accept header.

    The offer with the greatest (fitness, q) wins, the later offer on ties;
    empty when nothing fits, null when there is no Accept header.
    """
    offers = offers or OFFERS
    staged = lookups.select("lookup_id", "accept", parse_accept(F.col("accept")).alias("ranges"))
    scored = staged.select("lookup_id", "accept", F.array(*[
        F.struct(_best_for_offer(F.col("ranges"), o)["fitness"].alias("fitness"),
                 _best_for_offer(F.col("ranges"), o)["q"].alias("q"), F.lit(o).alias("offer"))
        for o in offers]).alias("cands"))
    start = F.struct(F.lit(-1).alias("fitness"), F.lit(0.0).alias("q"), F.lit("").alias("offer"))

    def pick(acc, c):
        take = (c["fitness"] >= 0) & ((c["fitness"] > acc["fitness"]) | (
            (c["fitness"] == acc["fitness"]) & (c["q"] >= acc["q"])))
        return F.when(take, c).otherwise(acc)
    best = F.aggregate("cands", start, pick)
    return scored.select("lookup_id", F.when(F.col("accept").isNotNull(), best["offer"]).alias("chosen"))


def _media_type(text: Column) -> Column:
    """``type/subtype;name=value;...`` as struct<type, subtype, params>, white space aside; ``*`` means ``*/*``."""
    parts = F.transform(F.split(text, ";"), lambda part: F.trim(part))
    full = F.when(parts[0] == "*", "*/*").otherwise(parts[0])
    pair = lambda part: F.struct(F.trim(F.substring_index(part, "=", 1)).alias("name"), F.trim(F.regexp_extract(part, "=(.*)$", 1)).alias("value"))
    return F.struct(F.when(F.instr(full, "/") > 0, F.trim(F.substring_index(full, "/", 1))).alias("type"),
                    F.trim(F.regexp_extract(full, "/(.*)$", 1)).alias("subtype"), F.transform(F.slice(parts, 2, F.size(parts)), pair).alias("params"))


def negotiate_offers(lookups: DataFrame, offers: DataFrame) -> DataFrame:
    """Pick for each lookup the best of its own resource's offers.

    ``lookups`` has lookup_id, resource and accept, ``offers`` resource and offer,
    a media type that may have parameters.  Every offer is listed under the four
    ranges that fit it, wildcards included, so ranges find offers by an equal join.
    Fitness is 100 for an equal type, 10 for an equal subtype and 1 for each
    parameter that the range repeats.  For an offer its fittest range counts, the
    first on ties; then the greatest (fitness, q) wins, on ties the offer that
    sorts last.  Empty when nothing fits, null without an Accept header.
    """
    wanted = lookups.where("accept is not null").select("resource", "accept").distinct()
    texts = F.split("accept", ",")
    ranges = wanted.select("resource", "accept", F.posexplode(F.arrays_zip(
        parse_accept(F.col("accept")).alias("parsed"), F.transform(texts, _media_type).alias("range"))).alias("place", "both")).select(
        "resource", "accept", "place", F.col("both.parsed.q").alias("q"), "both.range.*").withColumnRenamed("params", "given")
    own = offers.select("resource", "offer").distinct().select("resource", "offer", _media_type(F.col("offer")).alias("own"))
    either = lambda name: F.array_distinct(F.array(F.col(f"own.{name}"), F.lit("*")))
    keys = own.withColumn("type", F.explode(either("type"))).withColumn("subtype", F.explode(either("subtype")))
    repeated = lambda param: F.coalesce(F.try_element_at(F.filter("given", lambda g: g["name"] == param["name"]), F.lit(-1))["value"] == param["value"], F.lit(False))
    fitness = (F.when(F.col("type") == F.col("own.type"), 100).otherwise(0) + F.when(F.col("subtype") == F.col("own.subtype"), 10).otherwise(0)
               + F.size(F.filter("own.params", lambda param: (param["name"] != "q") & repeated(param))))
    fitting = ranges.join(keys, ["resource", "type", "subtype"]).withColumn("fitness", fitness)
    per_offer = fitting.groupBy("resource", "accept", "offer").agg(F.max(F.struct("fitness", (-F.col("place")).alias("early"), "q")).alias("best"))
    chosen = per_offer.groupBy("resource", "accept").agg(F.max(F.struct("best.fitness", "best.q", "offer"))["offer"].alias("chosen"))
    return lookups.join(chosen, ["resource", "accept"], "left").select(
        "lookup_id", F.when(F.col("accept").isNotNull(), F.coalesce("chosen", F.lit(""))).alias("chosen"))


def stored_responses(exchanges: DataFrame) -> DataFrame:
    """Successful GET responses with content: url, ts, exchange_id, etag.

    Lines logged twice stay: they cannot change which response is the latest.
    """
    return exchanges.where((F.col("verb") == "GET") & (F.col("status") == 200) & F.col("content").isNotNull()) \
        .select(F.col("uri").alias("url"), "ts", "exchange_id", header("response_headers", "etag").alias("etag"))


def renewals(exchanges: DataFrame) -> DataFrame:
    """GET replies saying that the stored response still holds (304), shaped like ``stored_responses``."""
    return exchanges.where((F.col("verb") == "GET") & (F.col("status") == 304)) \
        .select(F.col("uri").alias("url"), "ts", "exchange_id", header("response_headers", "etag").alias("etag"))


def latest_before(lookups: DataFrame, events: DataFrame, kinds: list[str]) -> DataFrame:
    """Add to each lookup the latest event of its URL at or before ``asked_at``, one column per kind.

    ``events`` has url, ts and a struct column per kind (null where the event is
    of another kind), whose fields start with what orders them.  The search is
    split by (url, hour): one window finds the latest event of the same hour,
    another carries the latest of earlier hours over hourly summaries.  So no
    window holds more of a URL than an hour of events, or a row per hour.
    """
    asked = lookups.select("lookup_id", "url", F.col("asked_at").alias("ts"), F.lit(True).alias("asked"))
    both = events.select("url", "ts", *kinds, F.lit(False).alias("asked")) \
        .unionByName(asked, allowMissingColumns=True).withColumn("hour", F.date_trunc("hour", "ts"))
    in_hour = Window.partitionBy("url", "hour").orderBy("ts", "asked") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy("url", "hour").agg(*[F.max(k).alias(k) for k in kinds]) \
        .select("url", "hour", *[F.max(k).over(earlier).alias(f"earlier_{k}") for k in kinds])
    return both.withColumns({k: F.max(k).over(in_hour) for k in kinds}).where("asked") \
        .join(hours, ["url", "hour"], "left") \
        .select("lookup_id", "url", F.col("ts").alias("asked_at"),
                *[F.greatest(k, f"earlier_{k}").alias(k) for k in kinds])


def _fresh(since: Column, ttl_seconds: int) -> Column:
    return F.coalesce(F.unix_micros("asked_at") < F.unix_micros(since) + F.lit(ttl_seconds * 1_000_000), F.lit(False))


def lookup_fresh(lookups: DataFrame, stored: DataFrame, ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    """Serve each lookup from the latest stored response at or before it.

    A response of ``ttl_seconds`` or older is a miss.
    """
    found = latest_before(lookups, stored.withColumn("stored", F.struct("ts", "exchange_id")), ["stored"])
    hit = _fresh(F.col("stored.ts"), ttl_seconds)
    age = F.floor((F.unix_micros("asked_at") - F.unix_micros("stored.ts")) / F.lit(1_000_000)).cast("bigint")
    return found.select("lookup_id", hit.alias("hit"), F.when(hit, F.col("stored.exchange_id")).alias("exchange_id"),
                        F.when(hit, age).alias("age_s"))


def revalidate(lookups: DataFrame, stored: DataFrame, renewed: DataFrame,
               ttl_seconds: int = CACHE_TTL_SECONDS) -> DataFrame:
    """How a cache that keeps old responses answers each lookup.

    ``fresh``: from the latest stored response, which arrived or was renewed
    less than ``ttl_seconds`` before; ``revalidate``: ask whether the entity tag
    it holds is still current; ``fetch``: read the resource anew.  A renewal
    counts when it is not older than the stored response.
    """
    tagged = F.when(F.col("etag").isNotNull(), F.struct("ts", "exchange_id", "etag"))
    events = stored.select("url", "ts", F.struct("ts", "exchange_id", "etag").alias("stored")).unionByName(
        renewed.select("url", "ts", F.struct("ts", "exchange_id").alias("renewal"), tagged.alias("retagged")),
        allowMissingColumns=True)
    found = latest_before(lookups, events, ["stored", "renewal", "retagged"])
    since = F.col("stored.ts")
    renewed_at = F.when(F.col("renewal.ts") >= since, F.col("renewal.ts")).otherwise(since)
    newest_tag = F.greatest(F.when(F.col("stored.etag").isNotNull(), F.col("stored")),
                            F.when(F.col("retagged.ts") >= since, F.col("retagged")))
    judged = found.select("lookup_id", "url", "asked_at", F.col("stored.exchange_id").alias("exchange_id"),
                          renewed_at.alias("renewed_at"), newest_tag["etag"].alias("etag"))
    action = F.when(_fresh(F.col("renewed_at"), ttl_seconds), "fresh") \
        .when(F.col("etag").isNotNull(), "revalidate").otherwise("fetch")
    return judged.withColumn("action", action)


def refresh_requests(judged: DataFrame) -> DataFrame:
    """One GET request per URL and action that ``revalidate`` asks for, conditional where a tag is known."""
    wanted = judged.where("action <> 'fresh'").groupBy("url", "action").agg(F.max_by("etag", "renewed_at").alias("etag"))
    return wanted.select("action", F.lit("GET").alias("verb"), F.col("url").alias("uri"),
                         F.when(F.col("action") == "revalidate", F.create_map(F.lit("If-None-Match"), "etag"))
                         .otherwise(F.create_map().cast("map<string,string>")).alias("headers"))
