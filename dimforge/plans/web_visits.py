"""What single users do on the web site: their sessions, who was behind
anonymous hits, and who will come back tomorrow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.sequences import last_known, sessionize
from dimforge.plans import inputs
from dimforge.session import fresh_folder
from dimforge.sources.tables import PeriodTable

HIT = ("url", "referrer", "user_id", "device_id", "host", "event_ts")


def web_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 30) -> DataFrame:
    """One row per session of a user: its times, hits, pages and referrer.
    Repeated hits count once."""
    hits = inputs.known_user_hits(spark, data_dir).select(*HIT)
    hits = sessionize(hits, ["user_id"], "event_ts", 60 * gap_minutes, parts=True).distinct()
    landing = F.min(F.struct("event_ts", "url", F.col("referrer").isNull(), "referrer"))

    def summed(rows: DataFrame, *by: str) -> DataFrame:
        return rows.groupBy("user_id", "session_start", *by).agg(
            F.max(F.struct("event_ts", "url")).alias("exit"), landing.alias("landing"), F.count("*").alias("hits"),
            F.count_distinct("url").alias("distinct_urls"))

    # Most sessions are short and summed up where their hits are; only the hits of others meet by session.
    sessions = summed(hits.where("is_whole"), "part").drop("part").unionByName(summed(hits.where("not is_whole")))
    return sessions.select("user_id", "session_start", F.col("exit.event_ts").alias("session_end"), "hits",
                           "distinct_urls", F.col("landing.url").alias("landing_url"), "landing.referrer",
                           F.col("exit.url").alias("exit_url"))


def web_sessions_load(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write all sessions by the day they start, and return them."""
    path = path or fresh_folder(spark, "web-sessions")
    sessions = web_sessions(spark, data_dir)
    dated = sessions.withColumn("session_date", F.to_date("session_start"))
    table = PeriodTable(path, "session_date", dated.schema)
    table.write_periods(dated)
    return table.read(spark).select(*sessions.columns)


def anonymous_hits_identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every anonymous hit with the user last seen on its device, if any."""
    hits = inputs.hits(spark, data_dir)
    anonymous = hits.where("user_id is null").select("url", "host", "device_id", "event_ts")
    found = last_known(anonymous, hits.where("user_id is not null"), ["device_id"], "event_ts", "user_id")
    return found.select("url", "host", "device_id", "event_ts", F.col("known.user_id").alias("matched_user_id"),
                        F.col("known.event_ts").alias("matched_ts"))


def user_next_day_forecast(spark: SparkSession, data_dir: str, as_of: str = "2023-01-30",
                           learn_days: int = 7, prior_users: int = 20) -> DataFrame:
    """How likely each known user is to be active on the day after ``as_of``.

    The forecast is the share of users with as many active days in the last four
    weeks who came back the next day, over the ``learn_days`` days before; rare
    counts are drawn towards the share of all, as if by ``prior_users`` more.
    """
    hits = inputs.known_user_hits(spark, data_dir).where(F.col("event_date") <= F.lit(as_of).cast("date"))
    # One bit for each day, the last one first; older days than a number holds don't matter here.
    hits = hits.withColumn("age", F.datediff(F.lit(as_of), "event_date"))
    users = hits.groupBy("user_id").agg(
        F.count_distinct("event_date").cast("int").alias("active_days"),
        F.bit_or(F.expr("if(age < 62, shiftleft(1L, age), 0L)")).alias("mask"))

    def days(mask: str) -> Column:
        return F.bit_count(F.expr(f"{mask} & {(1 << 28) - 1}")).alias("days")

    past = users.select("mask", F.explode(F.sequence(F.lit(1), F.lit(learn_days))).alias("ago"))
    past = past.select(F.expr("shiftright(mask, ago)").alias("then"),
                       F.expr("shiftright(mask, ago - 1) & 1").alias("returned")).where("then != 0")
    counts = past.groupBy(days("then")).agg(F.sum("returned").alias("returned"), F.count("*").alias("users"))
    rates = {r.days: (r.returned, r.users) for r in counts.collect()}  # at most 29 rows
    users_seen = sum(n for _, n in rates.values())
    share = sum(r for r, _ in rates.values()) / users_seen if users_seen else 0.5
    chances = [(r + prior_users * share) / (n + prior_users) for r, n in (rates.get(d, (0, 0)) for d in range(29))]
    return users.select("user_id", "active_days",
                        F.get(F.array(*map(F.lit, chances)), days("mask").cast("int")).alias("p_active"))
