"""Clickstream jobs over ``user_events``: sessions, funnels, activity reports and behaviour anomalies.

Rows equal in event_id are repeated deliveries; every job keeps one per event_id.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.joins import scalar
from tessera.operators.ranking import global_rank
from tessera.operators.windows import tumbling_start
from tessera.sources.tables import read_table

FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "checkout", "purchase")


def events(spark: SparkSession, base: str, where: Column | None = None) -> DataFrame:
    """Clickstream events, one per event_id, keeping only rows that satisfy ``where``.

    Repeated deliveries are identical rows, so filtering before removing them
    gives the same result; it lets the filter reach the parquet scan and keeps
    the dedup shuffle to the rows a job needs.
    """
    e = read_table(spark, base, "user_events")
    if where is not None:
        e = e.where(where)
    return e.dropDuplicates(["event_id"])


def search_query(q: Column) -> Column:
    """A search query as typed, normalised: trimmed and lower-cased."""
    return F.lower(F.trim(q))


def session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per session id: its user, first and last event, duration, event mix and distinct pages."""
    e = events(spark, base, F.col("session_id").isNotNull())
    head = e.groupBy("session_id").agg(
        F.min_by("user_id", F.struct("ts", "event_id")).alias("user_id"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count(F.lit(1)).alias("events"),
        F.countDistinct("page_url").alias("distinct_pages"))
    mix = (e.groupBy("session_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("session_id").agg(F.map_from_entries(F.collect_list(F.struct("event_type", "n"))).alias("event_mix")))
    duration = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / 1_000_000
    return head.join(mix, "session_id").select("session_id", "user_id", "first_ts", "last_ts",
                                               duration.alias("duration_s"), "events", "event_mix",
                                               "distinct_pages")


def funnel_conversion(spark: SparkSession, base: str, steps: tuple[str, ...] = FUNNEL_STEPS) -> DataFrame:
    """Distinct users per funnel step and conversion from the previous step (steps counted independently)."""
    e = events(spark, base, F.col("user_id").isNotNull() & F.col("event_type").isin(*steps))
    per = e.select("event_type", "user_id").distinct().groupBy("event_type").agg(F.count(F.lit(1)).alias("users"))
    spine = F.inline(F.array(*[F.struct(F.lit(i + 1).alias("step_no"), F.lit(s).alias("step"))
                               for i, s in enumerate(steps)]))
    st = per.sparkSession.range(1).select(spine)
    j = st.join(per, st["step"] == per["event_type"], "left").select(
        "step_no", "step", F.coalesce("users", F.lit(0)).cast("bigint").alias("users"))
    w = Window.orderBy("step_no")
    prev = F.lag("users").over(w)
    conv = F.when(F.col("step_no") == 1, F.lit(100.0)).otherwise(
        F.when(prev != 0, F.col("users") / prev * 100))
    return j.select(F.col("step_no").cast("int").alias("step_no"), "step", "users", conv.alias("conversion"))


def top_values(df: DataFrame, keys: list[str], facets: dict[str, str], k: int) -> DataFrame:
    """The ``k`` most frequent non-null values of each facet column per ``keys`` (ties by value)."""
    long = df.select(*keys, F.explode(F.array(*[F.struct(F.lit(name).alias("facet"), F.col(c).alias("value"))
                                               for name, c in facets.items()])).alias("f")).select(*keys, "f.*")
    counts = long.where(F.col("value").isNotNull()).groupBy(*keys, "facet", "value").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*keys, "facet").orderBy(F.col("n").desc(), "value")
    top = counts.withColumn("rk", F.row_number().over(w)).where(F.col("rk") <= k)
    return top.groupBy(*keys).agg(*[
        F.transform(F.array_sort(F.collect_list(F.when(F.col("facet") == name, F.struct("rk", "value")))),
                    lambda x: x["value"]).alias(name) for name in facets])


def user_activity_metrics(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Per hour: events, active users, events per minute, and top pages, countries and devices."""
    e = events(spark, base).withColumn("hour", F.date_trunc("hour", "ts"))
    head = e.groupBy("hour").agg(F.count(F.lit(1)).alias("events"), F.countDistinct("user_id").alias("active_users"))
    tops = top_values(e, ["hour"], {"top_pages": "page_url", "top_countries": "country", "top_devices": "device_type"}, k)
    empty = F.array().cast("array<string>")
    return head.join(tops, "hour", "left").select(
        "hour", "events", "active_users", (F.col("events") / 60).alias("events_per_minute"),
        *[F.coalesce(c, empty).alias(c) for c in ("top_pages", "top_countries", "top_devices")])


def approx_distinct_users(spark: SparkSession, base: str, lg_k: int = 12) -> DataFrame:
    """Approximate distinct users per day and event type from mergeable HLL sketches."""
    e = read_table(spark, base, "user_events")
    g = e.groupBy(F.to_date("ts").alias("day"), "event_type").agg(F.hll_sketch_agg("user_id", lg_k).alias("sk"))
    return g.select("day", "event_type", F.coalesce(F.hll_sketch_estimate("sk"), F.lit(0)).alias("users"))


def composite_bucket_pages(spark: SparkSession, base: str, page_size: int = 1000) -> DataFrame:
    """All (country, device, day) buckets in key order, numbered into pages of ``page_size``.

    Each country numbers its own buckets, after those of the countries before it.
    """
    e = events(spark, base)
    b = e.groupBy("country", "device_type", F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("events"))
    country = F.when(F.col("country").isNull(), "").otherwise(F.concat(F.lit("-"), "country"))
    ranked = global_rank(b, [F.col(c).asc_nulls_first() for c in ("device_type", "day")], country)
    return ranked.select("country", "device_type", "day", "events", F.ceil(F.col("rank") / page_size).cast("int").alias("page"))


def failed_auth_report(spark: SparkSession, base: str, min_failures: int = 3) -> DataFrame:
    """Failed logins per user and clock hour, for users with at least three in the hour."""
    e = events(spark, base, (F.col("event_type") == "login_failed") & F.col("user_id").isNotNull())
    g = e.groupBy("user_id", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("failures"), F.countDistinct("client_ip").alias("ips"))
    return g.where(F.col("failures") >= min_failures)


def high_count_users(spark: SparkSession, base: str, sigmas: float = 3.0) -> DataFrame:
    """(user, 15-minute bucket) counts more than three population sigmas above the mean count."""
    e = events(spark, base, F.col("user_id").isNotNull())
    c = e.groupBy("user_id", tumbling_start(F.col("ts"), 900).alias("bucket_start")).agg(
        F.count(F.lit(1)).alias("count"))
    mean = scalar(c, F.avg("count"))
    std = scalar(c, F.stddev_pop("count"))
    return c.where(F.col("count") > mean + sigmas * std).select(
        "user_id", "bucket_start", "count", ((F.col("count") - mean) / std).alias("z"))


def rare_ip_users(spark: SparkSession, base: str) -> DataFrame:
    """Client IPs used by exactly one user, for users who also use other IPs."""
    e = events(spark, base, F.col("user_id").isNotNull() & F.col("client_ip").isNotNull())
    pairs = e.groupBy("user_id", "client_ip").agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_seen"))
    ip_users = pairs.groupBy("client_ip").agg(F.count(F.lit(1)).alias("ip_users"))
    user_ips = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("user_ips"))
    j = pairs.join(ip_users.where(F.col("ip_users") == 1), "client_ip").join(
        user_ips.where(F.col("user_ips") > 1), "user_id")
    return j.select("user_id", "client_ip", "events", "first_seen")


def unusual_hour_activity(spark: SparkSession, base: str, min_events: int = 20,
                          max_share: float = 0.05) -> DataFrame:
    """Hours of day in which an active user is rarely seen (under 5 % of their events)."""
    e = events(spark, base, F.col("user_id").isNotNull())
    per = e.groupBy("user_id", F.hour("ts").alias("hour_of_day")).agg(F.count(F.lit(1)).alias("events"))
    tot = per.groupBy("user_id").agg(F.sum("events").alias("total")).where(F.col("total") >= min_events)
    j = per.join(tot, "user_id").withColumn("share", F.col("events") / F.col("total"))
    return j.where(F.col("share") < max_share).select("user_id", F.col("hour_of_day").cast("int").alias("hour_of_day"),
                                                      "events", "share")


def trending_searches(spark: SparkSession, base: str, as_of: datetime.datetime = datetime.datetime(2026, 3, 31),
                      k: int = 20) -> DataFrame:
    """Most searched queries of the last 7 days before ``as_of``, with the 7 days before for growth."""
    t = F.lit(as_of)
    window = (F.col("ts") >= t - F.expr("INTERVAL 14 DAYS")) & (F.col("ts") < t)
    e = events(spark, base, (F.col("event_type") == "search") & window).withColumn(
        "query", search_query(F.col("search_query")))
    e = e.where(F.col("query").isNotNull() & (F.col("query") != ""))
    t = F.lit(as_of)
    recent = (F.col("ts") >= t - F.expr("INTERVAL 7 DAYS")) & (F.col("ts") < t)
    previous = (F.col("ts") >= t - F.expr("INTERVAL 14 DAYS")) & (F.col("ts") < t - F.expr("INTERVAL 7 DAYS"))
    g = e.where(F.col("ts") >= t - F.expr("INTERVAL 14 DAYS")).groupBy("query").agg(
        F.count_if(recent).alias("recent"), F.count_if(previous).alias("previous"),
        F.countDistinct(F.when(recent, F.col("user_id"))).alias("users"))
    top = g.where(F.col("recent") > 0).orderBy(F.col("recent").desc(), "query").limit(k)
    w = Window.orderBy(F.col("recent").desc(), "query")
    return top.select(F.row_number().over(w).alias("rank"), "query", "recent", "previous", "users")


def hopping_user_activity(spark: SparkSession, base: str) -> DataFrame:
    """Per user, 10-minute windows every 5 minutes: events, distinct pages and durations."""
    e = events(spark, base, F.col("user_id").isNotNull())
    g = e.groupBy("user_id", F.window("ts", "10 minutes", "5 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("page_url").alias("distinct_pages"),
        F.coalesce(F.sum("duration"), F.lit(0.0)).alias("total_duration"), F.avg("duration").alias("avg_duration"))
    return g.select("user_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "events", "distinct_pages", "total_duration", "avg_duration")


def sessions(e: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Inactivity sessions per session key (batch or stream): a gap over ``gap`` starts a new one."""
    key = F.when(F.col("session_id").isNotNull() & (F.col("session_id") != ""), F.col("session_id")).otherwise(
        F.col("user_id"))
    k = e.withColumn("session_key", key).where(F.col("session_key").isNotNull())
    g = k.groupBy("session_key", F.session_window("ts", gap).alias("sw")).agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events"),
        F.countDistinct("page_url").alias("distinct_pages"),
        F.array_sort(F.collect_list(F.struct("ts", "event_id", "page_url"))).alias("_path"))
    dur = (F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000
    return g.select("session_key", "session_start", "session_end", "events", "distinct_pages",
                    dur.alias("duration_s"),
                    (F.col("events") / F.greatest(dur / 60, F.lit(1.0))).alias("clicks_per_minute"),
                    F.col("_path.page_url").alias("page_path"))


def session_windows(spark: SparkSession, base: str) -> DataFrame:
    """Clickstream sessions split by 30 minutes of inactivity, per session id or else per user."""
    return sessions(events(spark, base))


def search_follow_up(spark: SparkSession, base: str) -> DataFrame:
    """How often each search query leads to a product view or a purchase before the session's next search.

    A running count of searches numbers the stretches of a session; each stretch then takes one
    aggregation. Searches outside a session have nothing that follows.
    """
    e = events(spark, base, F.col("event_type").isin("search", "product_view", "purchase")).select(
        "event_id", "session_id", "ts", "event_type", "user_id", F.lower(F.trim("search_query")).alias("query"))
    order = Window.partitionBy("session_id").orderBy("ts", "event_id")
    inside = e.where(F.col("session_id").isNotNull()).withColumn("stretch", F.count_if(F.col("event_type") == "search").over(order))
    is_search = F.col("event_type") == "search"
    searches = inside.where("stretch > 0").groupBy("session_id", "stretch").agg(
        F.max(F.when(is_search, F.col("query"))).alias("query"), F.max(F.when(is_search, F.col("user_id"))).alias("user_id"),
        F.max((F.col("event_type") == "product_view").cast("int")).alias("viewed"),
        F.max((F.col("event_type") == "purchase").cast("int")).alias("purchased")).drop("session_id", "stretch")
    alone = e.where(F.col("session_id").isNull() & is_search).select(
        "query", "user_id", F.lit(0).alias("viewed"), F.lit(0).alias("purchased"))
    g = searches.unionByName(alone).where("query <> ''").groupBy("query").agg(
        F.count(F.lit(1)).alias("searches"), F.countDistinct("user_id").alias("users"), F.sum("viewed").alias("viewed"),
        F.sum("purchased").alias("purchased"))
    return g.withColumn("view_rate", F.col("viewed") / F.col("searches"))


# Reference SQL (DuckDB) for some of the jobs above; tests compare the jobs with it.
EVENTS_SQL = "WITH e AS (SELECT * FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1)\n"

SESSION_SUMMARY_SQL = EVENTS_SQL + """
, s AS (SELECT * FROM e WHERE session_id IS NOT NULL),
h AS (SELECT session_id, arg_min_null(user_id, (ts, event_id)) AS user_id, min(ts) AS first_ts, max(ts) AS last_ts,
             count(*) AS events, count(DISTINCT page_url) AS distinct_pages FROM s GROUP BY 1),
m AS (SELECT session_id, map_from_entries(list((event_type, n))) AS event_mix
      FROM (SELECT session_id, event_type, count(*) AS n FROM s GROUP BY 1, 2) GROUP BY 1)
SELECT session_id, user_id, first_ts, last_ts, (epoch_us(last_ts) - epoch_us(first_ts)) / 1e6 AS duration_s, events, event_mix,
       distinct_pages
FROM h JOIN m USING (session_id)
"""

FUNNEL_CONVERSION_SQL = EVENTS_SQL + """
, steps AS (SELECT * FROM (VALUES (1, 'page_view'), (2, 'product_view'), (3, 'add_to_cart'), (4, 'checkout'),
                                  (5, 'purchase')) t(step_no, step)),
u AS (SELECT event_type, count(DISTINCT user_id) AS users FROM e WHERE user_id IS NOT NULL GROUP BY 1),
j AS (SELECT step_no, step, coalesce(users, 0) AS users FROM steps LEFT JOIN u ON u.event_type = steps.step)
SELECT CAST(step_no AS INTEGER) AS step_no, step, users,
       CASE WHEN step_no = 1 THEN 100.0
            WHEN lag(users) OVER (ORDER BY step_no) <> 0 THEN users / lag(users) OVER (ORDER BY step_no) * 100 END
         AS conversion
FROM j
"""

FAILED_AUTH_REPORT_SQL = EVENTS_SQL + """
SELECT user_id, date_trunc('hour', ts) AS hour, count(*) AS failures, count(DISTINCT client_ip) AS ips
FROM e WHERE event_type = 'login_failed' AND user_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 3
"""

HIGH_COUNT_USERS_SQL = EVENTS_SQL + """
, c AS (SELECT user_id, time_bucket(INTERVAL 15 MINUTE, ts) AS bucket_start, count(*) AS count
        FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2),
s AS (SELECT avg(count) AS m, stddev_pop(count) AS sd FROM c)
SELECT user_id, bucket_start, count, (count - m) / sd AS z FROM c, s WHERE count > m + 3 * sd
"""

RARE_IP_USERS_SQL = EVENTS_SQL + """
, p AS (SELECT user_id, client_ip, count(*) AS events, min(ts) AS first_seen FROM e
        WHERE user_id IS NOT NULL AND client_ip IS NOT NULL GROUP BY 1, 2)
SELECT user_id, client_ip, events, first_seen FROM p
WHERE client_ip IN (SELECT client_ip FROM p GROUP BY 1 HAVING count(*) = 1)
  AND user_id IN (SELECT user_id FROM p GROUP BY 1 HAVING count(*) > 1)
"""

UNUSUAL_HOUR_ACTIVITY_SQL = EVENTS_SQL + """
, h AS (SELECT user_id, hour(ts) AS hour_of_day, count(*) AS events FROM e WHERE user_id IS NOT NULL GROUP BY 1, 2),
t AS (SELECT user_id, sum(events) AS total FROM h GROUP BY 1 HAVING sum(events) >= 20)
SELECT user_id, CAST(hour_of_day AS INTEGER) AS hour_of_day, events, events / total AS share
FROM h JOIN t USING (user_id) WHERE events / total < 0.05
"""

TRENDING_SEARCHES_SQL = EVENTS_SQL + """
, s AS (SELECT lower(trim(search_query)) AS query, ts, user_id FROM e WHERE event_type = 'search'),
g AS (SELECT query,
             count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00') AS recent,
             count(*) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-17 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-24 00:00:00+00') AS previous,
             count(DISTINCT user_id) FILTER (WHERE ts >= TIMESTAMPTZ '2026-03-24 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-31 00:00:00+00') AS users
      FROM s WHERE query IS NOT NULL AND query <> '' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY recent DESC, query) AS INTEGER) AS rank, query, recent, previous, users
FROM g WHERE recent > 0 ORDER BY recent DESC, query LIMIT 20
"""

HOPPING_USER_ACTIVITY_SQL = EVENTS_SQL + """
, w AS (SELECT e.*, unnest([time_bucket(INTERVAL 5 MINUTE, ts), time_bucket(INTERVAL 5 MINUTE, ts) - INTERVAL 5 MINUTE])
          AS window_start FROM e WHERE user_id IS NOT NULL)
SELECT user_id, window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS events,
       count(DISTINCT page_url) AS distinct_pages, coalesce(sum(duration), 0.0) AS total_duration,
       avg(duration) AS avg_duration
FROM w GROUP BY 1, 2
"""

SESSION_WINDOWS_SQL = EVENTS_SQL + """
, k AS (SELECT *, CASE WHEN session_id IS NOT NULL AND session_id <> '' THEN session_id ELSE user_id END AS session_key
        FROM e),
g AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS st
      FROM k WHERE session_key IS NOT NULL WINDOW w AS (PARTITION BY session_key ORDER BY ts, event_id)),
n AS (SELECT *, sum(st) OVER (PARTITION BY session_key ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sn FROM g)
SELECT session_key, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events,
       count(DISTINCT page_url) AS distinct_pages, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS duration_s,
       count(*) / greatest((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 / 60, 1.0) AS clicks_per_minute,
       list(page_url ORDER BY ts, event_id) AS page_path
FROM n GROUP BY session_key, sn
"""

COMPOSITE_BUCKET_PAGES_SQL = EVENTS_SQL + """
, b AS (SELECT country, device_type, CAST(ts AS DATE) AS day, count(*) AS events FROM e GROUP BY 1, 2, 3)
SELECT country, device_type, day, events,
       CAST(ceil(row_number() OVER (ORDER BY country NULLS FIRST, device_type NULLS FIRST, day NULLS FIRST) / 1000)
            AS INTEGER) AS page
FROM b
"""

USER_ACTIVITY_METRICS_SQL = EVENTS_SQL + """
, h AS (SELECT date_trunc('hour', ts) AS hour, count(*) AS events, count(DISTINCT user_id) AS active_users FROM e GROUP BY 1),
f AS (SELECT date_trunc('hour', ts) AS hour, 'p' AS facet, page_url AS value FROM e
      UNION ALL SELECT date_trunc('hour', ts), 'c', country FROM e
      UNION ALL SELECT date_trunc('hour', ts), 'd', device_type FROM e),
c AS (SELECT hour, facet, value, count(*) AS n FROM f WHERE value IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT hour, facet, list(value ORDER BY n DESC, value)[1:3] AS top FROM c GROUP BY 1, 2)
SELECT h.hour, events, active_users, events / 60 AS events_per_minute,
       coalesce((SELECT top FROM r WHERE r.hour = h.hour AND facet = 'p'), []) AS top_pages,
       coalesce((SELECT top FROM r WHERE r.hour = h.hour AND facet = 'c'), []) AS top_countries,
       coalesce((SELECT top FROM r WHERE r.hour = h.hour AND facet = 'd'), []) AS top_devices
FROM h
"""

SEARCH_FOLLOW_UP_SQL = """
WITH e AS (SELECT *, lower(trim(search_query)) AS q FROM user_events QUALIFY row_number() OVER (PARTITION BY event_id) = 1),
s AS (SELECT event_id, session_id, ts, user_id, q,
             lead((ts, event_id)) OVER (PARTITION BY session_id ORDER BY ts, event_id) AS upto FROM e WHERE event_type = 'search'),
f AS (SELECT s.event_id, s.q, s.user_id,
             EXISTS (SELECT 1 FROM e v WHERE v.session_id = s.session_id AND v.event_type = 'product_view'
                     AND (v.ts, v.event_id) > (s.ts, s.event_id) AND (s.upto IS NULL OR (v.ts, v.event_id) < s.upto)) AS v,
             EXISTS (SELECT 1 FROM e v WHERE v.session_id = s.session_id AND v.event_type = 'purchase'
                     AND (v.ts, v.event_id) > (s.ts, s.event_id) AND (s.upto IS NULL OR (v.ts, v.event_id) < s.upto)) AS p FROM s)
SELECT q AS query, count(*) AS searches, count(DISTINCT user_id) AS users, count(*) FILTER (WHERE v) AS viewed,
       count(*) FILTER (WHERE p) AS purchased, count(*) FILTER (WHERE v) / count(*) AS view_rate
FROM f WHERE q <> '' GROUP BY 1
"""
