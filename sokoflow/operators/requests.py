"""Request-log jobs: a clean log, the request quota, sessions, traffic and approximate summaries.

The log is the largest table and one client address holds a large share of it, arriving in bursts.
Jobs therefore group by (client, 15-minute window) or (client, hour) rather than by client alone
wherever order matters, and use mergeable summaries (partial aggregates, HyperLogLog, quantile
sketches, Misra-Gries counters) where an estimate is asked for.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sokoflow.functions.paths import route
from sokoflow.plans.materialize import materialize
from sokoflow.plans.numbering import number_rows, running_max_before
from sokoflow.plans.snapshots import write_snapshot
from sokoflow.session import new_output_dir
from sokoflow.sources.tables import read_table

QUOTA_LIMIT = 100  # requests allowed per client and window
QUOTA_WINDOW_MINUTES = 15
SESSION_GAP_SECONDS = 30 * 60
PERCENTILE_POINTS = 101  # cut points of the per-signal quantile sketch in abuse scoring
HEAVY_HITTER_SHARE = 0.01
_MINUTE_US = 60 * 1_000_000


def window_start(ts: Column, minutes: int = QUOTA_WINDOW_MINUTES) -> Column:
    """Start of the fixed, epoch-aligned window of ``minutes`` containing ``ts``."""
    width = minutes * _MINUTE_US
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / width).cast("bigint") * width)


def is_api(path: Column) -> Column:
    return path.startswith("/api/")


def clean_log(requests: DataFrame) -> DataFrame:
    """One row per distinct seq with route, day and flags (repeated log lines removed)."""
    return requests.dropDuplicates(["seq"]).select(
        "seq", "ts", F.to_date("ts").alias("day"), "client", "method",
        route(F.col("path")).alias("route"), is_api(F.col("path")).alias("is_api"),
        F.col("path").contains("?").alias("has_query"), "actor_id", "duration_ms", "path", "user_agent",
    )


def counted_requests(requests: DataFrame) -> DataFrame:
    """API requests that count against the quota: identical rows once, path under /api/.

    Only the four columns the quota needs are deduplicated, so the shuffle carries no other column.
    """
    return (
        requests.filter(is_api(F.col("path")))
        .select("seq", "ts", "client", "path")
        .distinct()
        .withColumn("window_start", window_start(F.col("ts")))
    )


def request_quota(requests: DataFrame) -> DataFrame:
    """Rank each client's requests within its window by (ts, seq) and flag those past the limit.

    A line logged twice has the same (ts, seq), so its copies sort next to each other inside the
    (client, window) partition; they are dropped there, with no separate deduplication shuffle.
    """
    c = requests.filter(is_api(F.col("path"))).select("seq", "ts", "client", window_start(F.col("ts")).alias("window_start"))
    w = Window.partitionBy("client", "window_start").orderBy("ts", "seq")
    copy = F.coalesce((F.lag("seq").over(w) == F.col("seq")) & (F.lag("ts").over(w) == F.col("ts")), F.lit(False))
    once = c.withColumn("__copy", copy).filter(~F.col("__copy"))
    rank = F.row_number().over(w).cast("bigint")
    return once.select("seq", "client", "window_start", rank.alias("rank")).withColumn("flagged", F.col("rank") > QUOTA_LIMIT)


def client_windows(requests: DataFrame) -> DataFrame:
    """Requests per (client, window), each logged line counted once (distinct seq, combined map-side)."""
    c = requests.filter(is_api(F.col("path"))).select("seq", "client", window_start(F.col("ts")).alias("window_start"))
    return c.groupBy("client", "window_start").agg(F.count_distinct("seq").alias("requests"))


def top_clients(requests: DataFrame, limit: int = 20) -> DataFrame:
    """The clients with most API requests, with their busiest window and flagged count."""
    per_window = client_windows(requests)
    per_client = per_window.groupBy("client").agg(
        F.sum("requests").alias("requests"),
        F.max(F.struct(F.col("requests"), (-F.unix_micros("window_start")).alias("neg"))).alias("__busiest"),
        F.sum(F.greatest(F.col("requests") - QUOTA_LIMIT, F.lit(0))).alias("flagged"),
    )
    top = per_client.orderBy(F.col("requests").desc(), F.col("client").asc()).limit(limit)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("client").asc())).cast("int"))
    return ranked.select(
        "rank", "client", F.col("requests").cast("bigint").alias("requests"),
        F.timestamp_micros(-F.col("__busiest.neg")).alias("busiest_window_start"),
        F.col("__busiest.requests").cast("bigint").alias("busiest_window_requests"),
        F.col("flagged").cast("bigint").alias("flagged"),
    )


def route_traffic_daily(requests: DataFrame) -> DataFrame:
    return clean_log(requests).groupBy("day", "method", "route").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("client").alias("clients"),
        F.sum("duration_ms").alias("duration_sum_ms"),
        F.max("duration_ms").alias("duration_max_ms"),
    )


def distinct_clients_approx(requests: DataFrame) -> DataFrame:
    """Distinct clients per (day, route) by a theta sketch, which is exact for up to 4,096 clients."""
    return clean_log(requests).groupBy("day", "route").agg(
        F.count(F.lit(1)).alias("requests"), F.theta_sketch_estimate(F.theta_sketch_agg("client")).alias("distinct_clients")
    )


def request_duration_quantiles_approx(requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 95th and 99th percentile duration per (day, route) from a mergeable quantile sketch."""
    q = F.percentile_approx("duration_ms", [0.5, 0.95, 0.99], accuracy)
    return clean_log(requests).groupBy("day", "route").agg(F.count(F.lit(1)).alias("requests"), q.alias("__q")).select(
        "day", "route", "requests",
        F.col("__q")[0].alias("p50_ms"), F.col("__q")[1].alias("p95_ms"), F.col("__q")[2].alias("p99_ms"),
    )


def client_heavy_hitters_approx(requests: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Each day's clients with at least ``share`` of its API requests.

    Counts are partial sums in every task that can spill, so memory stays bounded and no count is estimated.
    """
    counts = counted_requests(requests).groupBy(F.to_date("ts").alias("day"), "client").agg(F.count(F.lit(1)).alias("estimated_requests"))
    totals = counts.groupBy("day").agg(F.sum("estimated_requests").alias("day_requests"))
    return counts.join(totals, "day").filter(F.col("estimated_requests") >= share * F.col("day_requests")).select(
        "day", "client", "estimated_requests", "day_requests"
    )


def client_sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions per client split by more than ``gap_seconds`` of silence.

    Rows are first sessionised within (client, hour) chunks, so a client with a huge share of the log
    is spread over many tasks; chunk pieces are then stitched across chunk boundaries using one row
    per piece.
    """
    gap_us = gap_seconds * 1_000_000
    # Identical log lines agree on every column, so deduplicating the four columns used here is enough
    # and keeps the shuffle narrow.
    rows = requests.select("client", "ts", "seq", "path").distinct().select(
        "client", "ts", "seq", is_api(F.col("path")).alias("api"), route(F.col("path")).alias("route"),
        F.floor(F.unix_micros("ts") / (60 * _MINUTE_US)).alias("chunk"),
    )
    w = Window.partitionBy("client", "chunk").orderBy("ts", "seq")
    prev = F.lag("ts").over(w)
    rows = rows.withColumn("__new", (prev.isNull() | ((F.unix_micros("ts") - F.unix_micros(prev)) > gap_us)).cast("int"))
    rows = rows.withColumn("piece", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = rows.groupBy("client", "chunk", "piece").agg(
        F.min("ts").alias("start"), F.max("ts").alias("end"), F.count(F.lit(1)).alias("requests"),
        F.count_if("api").alias("api_requests_count"), F.collect_set("route").alias("routes"),
    )
    pw = Window.partitionBy("client").orderBy("chunk", "piece")
    prev_end = F.lag("end").over(pw)
    continues = (F.col("piece") == 1) & prev_end.isNotNull() & ((F.unix_micros("start") - F.unix_micros(prev_end)) <= gap_us)
    pieces = pieces.withColumn("__new", F.when(continues, 0).otherwise(1))
    pieces = pieces.withColumn("session", F.sum("__new").over(pw.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return pieces.groupBy("client", "session").agg(
        F.min("start").alias("session_start"), F.max("end").alias("session_end"),
        F.sum("requests").alias("requests"), F.sum("api_requests_count").alias("api_requests_count"),
        F.size(F.array_distinct(F.flatten(F.collect_list("routes")))).cast("bigint").alias("distinct_routes"),
    ).select("client", "session_start", "session_end", F.col("requests").cast("bigint"), F.col("api_requests_count").cast("bigint"), "distinct_routes")


def late_rows(feed: DataFrame) -> DataFrame:
    """Rows of a feed with ``lateness_ms``: how far the largest earlier-arrived ts exceeds their own."""
    distinct = feed.select("seq", "ts").distinct()
    with_prev = running_max_before(distinct, ["seq", "ts"], "ts", "__prev_max")
    lateness = F.floor((F.unix_micros("__prev_max") - F.unix_micros("ts")) / 1000).cast("bigint")
    return with_prev.withColumn("lateness_ms", F.when(F.col("__prev_max") > F.col("ts"), lateness))


def late_event_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per feed: rows, rows arriving after a later-stamped row, and the largest lateness."""
    parts = []
    for name, df in feeds.items():
        parts.append(
            late_rows(df).agg(
                F.count(F.lit(1)).alias("rows"), F.count("lateness_ms").alias("late_rows"),
                F.coalesce(F.max("lateness_ms"), F.lit(0)).cast("bigint").alias("max_lateness_ms"),
            ).select(F.lit(name).alias("feed"), "rows", "late_rows", "max_lateness_ms")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _below(value: Column):
    def test(point: Column) -> Column:
        return point < value

    return test


def request_abuse_scoring(requests: DataFrame) -> DataFrame:
    """Score clients by how bot-like their traffic is, beyond the fixed quota.

    Signals per client: peak requests in a 15-minute window relative to the quota, share of time in
    sub-second gaps, share of requests without a user agent, concentration on one route and the share
    of flagged requests. Each signal is turned into a percentile over clients (from a quantile sketch)
    and the score is their mean, in [0, 1]; rank 1 is the most bot-like.
    """
    log = clean_log(requests)
    api = log.filter("is_api").withColumn("window_start", window_start(F.col("ts")))
    per_window = api.groupBy("client", "window_start").agg(F.count(F.lit(1)).alias("n"))
    window_stats = per_window.groupBy("client").agg(
        F.max("n").alias("peak_window_requests"),
        F.sum(F.greatest(F.col("n") - QUOTA_LIMIT, F.lit(0))).alias("flagged_requests"),
    )
    hour_w = Window.partitionBy("client", F.floor(F.unix_micros("ts") / (60 * _MINUTE_US))).orderBy("ts", "seq")
    gaps = log.withColumn("__gap_us", F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(hour_w)))
    route_counts = log.groupBy("client", "route").agg(F.count(F.lit(1)).alias("rn"))
    top_route = route_counts.groupBy("client").agg(F.max("rn").alias("top_route_requests"), F.count(F.lit(1)).alias("distinct_routes"))
    base = gaps.groupBy("client").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg((F.col("__gap_us") < 1_000_000).cast("double")).alias("fast_gap_share"),
        F.avg(F.col("user_agent").isNull().cast("double")).alias("missing_agent_share"),
    )
    s = base.join(window_stats, "client", "left").join(top_route, "client", "left").fillna(0, ["peak_window_requests", "flagged_requests"])
    s = s.withColumn("route_concentration", F.col("top_route_requests") / F.col("requests")).withColumn(
        "flagged_share", F.col("flagged_requests") / F.col("requests")
    )
    signals = ["peak_window_requests", "fast_gap_share", "missing_agent_share", "route_concentration", "flagged_share"]
    s = materialize(s.fillna(0.0, subset=signals))
    # Percentile of each signal against a quantile sketch of all clients: PERCENTILE_POINTS cut points
    # per signal, a bounded list, so no global sort of the clients is needed.
    qs = [i / PERCENTILE_POINTS for i in range(1, PERCENTILE_POINTS)]
    cuts = s.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, 10000).alias(c) for c in signals]).first()
    for c in signals:
        points = F.array(*[F.lit(float(x)) for x in cuts[c]])
        s = s.withColumn(f"__pr_{c}", F.size(F.filter(points, _below(F.col(c)))) / float(PERCENTILE_POINTS - 1))
    s = s.withColumn("score", sum(F.col(f"__pr_{c}") for c in signals) / len(signals))
    ranked = number_rows(s, [F.col("score").desc(), F.col("client")], name="rank")
    return ranked.select(
        "client", F.col("requests").cast("bigint"), F.col("peak_window_requests").cast("bigint"),
        F.col("flagged_requests").cast("bigint"), "fast_gap_share", "missing_agent_share", "route_concentration",
        "distinct_routes", "score", F.col("rank").cast("bigint"),
    )


# ---------------------------------------------------------------- jobs over a table folder


def _log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_requests")


def run_request_log_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean request log partitioned by day and return it read back."""
    out = out_dir or new_output_dir(spark, "request_log_ingest")
    clean = clean_log(_log(spark, base_dir)).select("seq", "ts", "day", "client", "method", "route", "is_api", "has_query", "actor_id")
    path = write_snapshot(clean, out, "request_log", partition_by=["day"])
    return spark.read.parquet(path).select("seq", "ts", "day", "client", "method", "route", "is_api", "has_query", "actor_id")


def run_request_quota(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_quota(_log(spark, base_dir))


def run_top_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_clients(_log(spark, base_dir))


def run_route_traffic_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return route_traffic_daily(_log(spark, base_dir))


def run_distinct_clients_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_clients_approx(_log(spark, base_dir))


def run_request_duration_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_duration_quantiles_approx(_log(spark, base_dir))


def run_client_heavy_hitters_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_heavy_hitters_approx(_log(spark, base_dir))


def run_client_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return client_sessions(_log(spark, base_dir))


FEEDS = ["checkouts", "gateway_replies", "payment_polls", "payment_callbacks", "order_confirmations", "api_requests"]


def run_late_event_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_event_report({name: read_table(spark, base_dir, name) for name in FEEDS})


def run_request_abuse_scoring(spark: SparkSession, base_dir: str) -> DataFrame:
    return request_abuse_scoring(_log(spark, base_dir))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_COUNTED = """
WITH c AS (SELECT DISTINCT * FROM api_requests WHERE starts_with(path, '/api/')),
w AS (SELECT *, make_timestamp((floor(epoch_us(ts) / 900000000) * 900000000)::BIGINT) AS window_start FROM c)
"""

REQUEST_QUOTA_SQL = _COUNTED + """
SELECT seq, client, window_start, rank, rank > 100 AS flagged FROM (
  SELECT seq, client, window_start, row_number() OVER (PARTITION BY client, window_start ORDER BY ts, seq) AS rank FROM w
)
"""

TOP_CLIENTS_SQL = _COUNTED + """
, pw AS (SELECT client, window_start, count(*) AS n FROM w GROUP BY client, window_start),
pc AS (
  SELECT client, sum(n)::BIGINT AS requests, sum(greatest(n - 100, 0))::BIGINT AS flagged,
         arg_max(window_start, (n, -epoch_us(window_start))) AS busiest_window_start, max(n) AS busiest_window_requests
  FROM pw GROUP BY client
)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, client) AS INTEGER) AS rank, client, requests,
       busiest_window_start, busiest_window_requests, flagged
FROM pc ORDER BY requests DESC, client LIMIT 20
"""

_ROUTE = r"""
CASE
  WHEN regexp_matches(p, '^/api/notifications/[^/]+/unread-count$') THEN '/api/notifications/{phone}/unread-count'
  WHEN regexp_matches(p, '^/api/notifications/[^/]+$') THEN '/api/notifications/{phone}'
  WHEN regexp_matches(p, '^/api/products/[^/]+$') THEN '/api/products/{id}'
  WHEN regexp_matches(p, '^/api/orders/[^/]+$') THEN '/api/orders/{order_id}'
  WHEN regexp_matches(p, '^/api/payments/status/[^/]+$') THEN '/api/payments/status/{reference}'
  WHEN regexp_matches(p, '^/api/admin/products/[^/]+$') THEN '/api/admin/products/{id}'
  WHEN regexp_matches(p, '^/api/admin/images/[^/]+$') THEN '/api/admin/images/{filename}'
  WHEN regexp_matches(p, '^/uploads/[^/]+$') THEN '/uploads/{file}'
  ELSE p END
"""

ROUTE_TRAFFIC_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM api_requests),
r AS (SELECT *, {_ROUTE} AS route FROM (SELECT *, regexp_extract(path, '^[^?]*', 0) AS p FROM d))
SELECT CAST(ts AS DATE) AS day, method, route, count(*) AS requests, count(DISTINCT client) AS clients,
       sum(duration_ms) AS duration_sum_ms, max(duration_ms) AS duration_max_ms
FROM r GROUP BY 1, 2, 3
"""


def _late_sql(feed: str) -> str:
    return f"""
SELECT '{feed}' AS feed, count(*) AS rows, count(*) FILTER (WHERE prev > ts) AS late_rows,
       coalesce(max(floor((epoch_us(prev) - epoch_us(ts)) / 1000)) FILTER (WHERE prev > ts), 0)::BIGINT AS max_lateness_ms
FROM (SELECT seq, ts, max(ts) OVER (ORDER BY seq, ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM (SELECT DISTINCT seq, ts FROM {feed}))
"""


LATE_EVENT_REPORT_SQL = "\nUNION ALL\n".join(
    _late_sql(f) for f in ["checkouts", "gateway_replies", "payment_polls", "payment_callbacks", "order_confirmations", "api_requests"]
)

REQUEST_LOG_INGEST_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM api_requests),
r AS (SELECT *, {_ROUTE} AS route FROM (SELECT *, regexp_extract(path, '^[^?]*', 0) AS p FROM d))
SELECT seq, ts, CAST(ts AS DATE) AS day, client, method, route, starts_with(path, '/api/') AS is_api,
       contains(path, '?') AS has_query, actor_id
FROM r
"""

CLIENT_SESSIONS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM api_requests),
r AS (SELECT *, {_ROUTE} AS route FROM (SELECT *, regexp_extract(path, '^[^?]*', 0) AS p FROM d)),
g AS (
  SELECT *, CASE WHEN lag(ts) OVER (PARTITION BY client ORDER BY ts, seq) IS NULL
                   OR epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY client ORDER BY ts, seq)) > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM r
),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY client ORDER BY ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT client, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(path, '/api/')) AS api_requests_count, count(DISTINCT route) AS distinct_routes
FROM s GROUP BY client, session
"""
