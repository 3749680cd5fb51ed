"""Operators over the HTTP attempt log (``exchanges``).

The log holds one row per attempt; a line shipped twice repeats its
``exchange_id``.  Each operator first drops repeated lines with a shuffle on
the unique id (evenly spread, whatever the skew of methods or APIs), then
aggregates with map-side partial aggregation, so a hot API or method never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restlake.functions.http import (error_detail, error_message, is_failure,
                                     is_http_error, is_retryable, is_success)
from restlake.functions.json import parse_bytes

# Most attempts a request may make: the first plus this many retries.
DEFAULT_RETRIES = 3


def dedup_exchanges(exchanges: DataFrame) -> DataFrame:
    """One row per ``exchange_id``.

    Copies collapse in a partial aggregate on each map task before the
    shuffle, so a line shipped very many times reaches the shuffle at most
    once per task and never lands whole in one reducer.  Following windows
    and aggregates shuffle the deduplicated log again on their own keys.
    """
    return exchanges.dropDuplicates(["exchange_id"])


def order_key(attempt="attempt", exchange_id="exchange_id") -> Column:
    """Attempts order by number, ties by exchange id."""
    return F.struct(F.col(attempt).alias("a"), F.col(exchange_id).alias("x"))


def classify_errors(exchanges: DataFrame) -> DataFrame:
    """Normalise every failed attempt's error body.

    One row per distinct attempt with status 300 or above: the message, the
    detail and whether the reply may be retried.
    """
    # Copies of a line are identical, so the body is read before the
    # deduplication shuffle and only the small derived columns cross it.
    body = parse_bytes("content")
    text = F.col("content").cast("string")
    failed = exchanges.where(is_http_error("status")).select(
        "exchange_id", "request_id", "api", "version", "method_id", "status", "ts",
        error_message(body, "reason").alias("message"),
        error_detail(body, text).alias("detail"),
        is_retryable("status", "content", body).alias("retryable"),
    )
    return dedup_exchanges(failed)


def with_attempt_flags(exchanges: DataFrame) -> DataFrame:
    """Add ``retryable`` (status rule) and ``failed``, dropping the body."""
    return exchanges.withColumns({
        "retryable": F.when(F.col("status").isNull(), F.lit(True))
                      .otherwise(is_retryable("status", "content")),
        "failed": is_failure("status"),
    }).drop("content")


def request_outcomes(exchanges: DataFrame, retries: int = DEFAULT_RETRIES) -> DataFrame:
    """Reduce the attempt log to one outcome per request.

    A request succeeded at its first 2xx attempt and failed at its first
    final error (status >= 300 that may not be retried), whichever comes
    first; otherwise it is exhausted after ``retries + 1`` attempts, or still
    pending, with the bound ``2**attempts`` seconds on the next wait.
    """
    log = dedup_exchanges(with_attempt_flags(exchanges))
    decisive = is_success("status") | (is_http_error("status") & ~F.col("retryable"))
    keyed = log.withColumn("k", order_key())
    per_request = keyed.groupBy("request_id").agg(
        F.count("*").cast("int").alias("attempts"),
        F.min(F.struct("k", "api", "version", "method_id")).alias("first"),
        F.min(F.when(decisive, F.struct("k", "status"))).alias("decided"),
        F.max(F.struct("k", "status")).alias("last"),
    )
    outcome = (F.when(F.col("decided").isNotNull(),
                      F.when(is_success(F.col("decided.status")), "succeeded").otherwise("failed"))
               .when(F.col("attempts") >= retries + 1, "exhausted")
               .otherwise("pending"))
    return per_request.select(
        "request_id",
        F.col("first.api").alias("api"),
        F.col("first.version").alias("version"),
        F.col("first.method_id").alias("method_id"),
        "attempts",
        outcome.alias("outcome"),
        F.coalesce(F.col("decided.status"), F.col("last.status")).alias("final_status"),
        F.when(outcome == "pending", F.pow(F.lit(2.0), F.col("attempts")))
         .cast("double").alias("next_wait_max_s"),
    )


def error_report(errors: DataFrame) -> DataFrame:
    """Count classified errors by method, status, message and retryability."""
    return errors.groupBy("api", "version", "method_id", "status", "message", "retryable").agg(
        F.count("*").alias("errors"),
        F.countDistinct("request_id").alias("requests"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def throttled_flag() -> Column:
    s = F.col("status")
    return F.coalesce((s == 429) | ((s == 403) & is_retryable("status", "content")), F.lit(False))


def failure_counts(exchanges: DataFrame, bucket: Column, bucket_name: str) -> DataFrame:
    """Attempts, failures and throttled attempts per time bucket and API."""
    flagged = exchanges.select("exchange_id", "api", bucket.alias(bucket_name),
                               is_failure("status").alias("failed"), throttled_flag().alias("throttled"))
    return dedup_exchanges(flagged).groupBy(bucket_name, "api").agg(
        F.count("*").alias("attempts"),
        F.count_if("failed").alias("failures"),
        F.count_if("throttled").alias("throttled"),
    )


def error_rate_hourly(exchanges: DataFrame) -> DataFrame:
    """Hourly attempts, failures, throttled attempts and failure rate per API."""
    counts = failure_counts(exchanges, F.date_trunc("hour", "ts"), "hour")
    return counts.withColumn("rate", F.col("failures") / F.col("attempts"))


def transport_failure_report(exchanges: DataFrame) -> DataFrame:
    """Attempts that failed below HTTP, by day, API and kind of failure.

    ``recovered`` counts the affected requests that succeed at a later
    attempt.
    """
    log = dedup_exchanges(exchanges)
    later = Window.partitionBy("request_id").orderBy("attempt", "exchange_id") \
        .rowsBetween(1, Window.unboundedFollowing)
    marked = log.withColumn("recovers", F.max(is_success("status").cast("int")).over(later))
    failures = marked.where(F.col("status").isNull() & F.col("transport_error").isNotNull())
    kind = F.trim(F.split(F.col("transport_error"), ":", 2)[0])
    return failures.groupBy(F.to_date("ts").alias("day"), "api", kind.alias("kind")).agg(
        F.count("*").alias("failures"),
        F.countDistinct("request_id").alias("requests"),
        F.countDistinct(F.when(F.col("recovers") == 1, F.col("request_id"))).alias("recovered"),
    )


def top_error_messages(errors: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent error messages of each API."""
    per_message = errors.groupBy("api", "message").agg(
        F.count("*").alias("errors"),
        F.array_sort(F.collect_set("status")).alias("statuses"),
    )
    w = Window.partitionBy("api").orderBy(F.desc("errors"), F.asc("message"))
    ranked = per_message.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "api", F.col("rank").cast("int"), "message", "errors", "statuses")


def latency_quantiles(exchanges: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile latency per method.

    ``percentile_approx`` returns values that occur in the data with a rank
    error of at most ``n / accuracy``; its sketch is merged map-side, so a
    method with most of the traffic costs no more than a small one.
    """
    log = dedup_exchanges(exchanges).where(F.col("elapsed_ms").isNotNull())
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return log.groupBy("api", "version", "method_id").agg(
        F.count("*").alias("n"), q.alias("q"),
    ).select("api", "version", "method_id", "n",
             F.col("q")[0].cast("bigint").alias("p50"),
             F.col("q")[1].cast("bigint").alias("p95"),
             F.col("q")[2].cast("bigint").alias("p99"))


def distinct_uris_daily(exchanges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct URIs and exact attempts per day and method.

    HyperLogLog++ sketches with relative standard deviation ``rsd`` keep the
    estimate well inside five percent.  Repeated lines go first, so that both
    figures come from one aggregation and a task sends one sketch per group.
    """
    lines = exchanges.select("exchange_id", "ts", "api", "method_id", "uri").dropDuplicates(["exchange_id"])
    return lines.groupBy(F.to_date("ts").alias("day"), "api", "method_id").agg(
        F.approx_count_distinct("uri", rsd).alias("uris"), F.count("*").alias("attempts"))


def slowest_requests(exchanges: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` requests with the most logged time over all attempts."""
    log = dedup_exchanges(exchanges)
    per_request = log.groupBy("request_id").agg(
        F.min(F.struct(order_key().alias("k"), "method_id")).alias("first"),
        F.count("*").cast("int").alias("attempts"),
        F.sum(F.coalesce("elapsed_ms", F.lit(0))).cast("bigint").alias("total_ms"),
    )
    top = per_request.orderBy(F.desc("total_ms"), F.asc("request_id")).limit(k)
    # Only k rows remain, so numbering them in one partition is cheap.
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("total_ms"), F.asc("request_id"))).cast("int"))
    return ranked.select("rank", "request_id", F.col("first.method_id").alias("method_id"),
                         "attempts", "total_ms")


def log_arrival_delay(exchanges: DataFrame) -> DataFrame:
    """How late log lines arrive, and how many were shipped twice, per day."""
    per_line = exchanges.groupBy(F.to_date("ts").alias("day"), "exchange_id").agg(
        F.count("*").alias("copies"),
        F.max(F.unix_micros("logged_at") - F.unix_micros("ts")).alias("delay_us"),
    )
    return per_line.groupBy("day").agg(
        F.sum("copies").alias("lines"),
        F.count("*").alias("distinct_lines"),
        (F.sum("copies") - F.count("*")).alias("repeated"),
        F.count_if(F.col("delay_us") > 3_600_000_000).alias("late"),
        F.floor(F.max("delay_us") / F.lit(1_000_000)).cast("bigint").alias("max_delay_s"),
    )


def traffic_daily_summary(exchanges: DataFrame) -> DataFrame:
    """Requests, attempts, successes, failures and retries per day and method.

    A request counts on the day of its earliest attempt, under the method of
    its first attempt, and succeeds when its last attempt is a 2xx.
    """
    log = dedup_exchanges(exchanges)
    per_request = log.groupBy("request_id").agg(
        F.min("ts").alias("first_ts"),
        F.min(F.struct(order_key().alias("k"), "api", "version", "method_id")).alias("first"),
        F.max(F.struct(order_key().alias("k"), "status")).alias("last"),
        F.count("*").alias("attempts"),
    )
    ok = is_success(F.col("last.status"))
    return per_request.groupBy(
        F.to_date("first_ts").alias("day"), F.col("first.api").alias("api"),
        F.col("first.version").alias("version"), F.col("first.method_id").alias("method_id"),
    ).agg(
        F.count("*").alias("requests"),
        F.sum("attempts").alias("attempts"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(~ok).alias("failed"),
        F.count_if(F.col("attempts") > 1).alias("retried"),
    )
