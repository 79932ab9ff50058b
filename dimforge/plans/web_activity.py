"""Per-user, per-browser and per-host activity date lists and bitmasks over
the web hit log (January 2023 loads).

Daily loads fold one day into the previous day's snapshot; backfills give the
result of that fold for every day at once.  Every job takes the data folder
and its parameters; the defaults are the January 2023 load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.activity import (
    activity_flags,
    active_days,
    activity_masks,
    bits_to_datelist,
    datelist_backfill,
    datelist_map,
    datelist_step,
    datelist_to_bits,
    empty_datelist,
    rolling_active_counts,
)
from dimforge.operators.facts import enrich
from dimforge.plans import inputs

LOAD_START = "2023-01-01"
LOAD_END = "2023-01-31"


def _day_before(day: str) -> str:
    return (dt.date.fromisoformat(day) - dt.timedelta(days=1)).isoformat()


# --- per user ---------------------------------------------------------------

def user_activity(spark: SparkSession, data_dir: str, start: str = LOAD_START) -> DataFrame:
    """Distinct (user_id, day) of identified users with readable hits."""
    return active_days(inputs.known_user_hits(spark, data_dir), ["user_id"], "event_date", start)


def users_cumulated_load(spark: SparkSession, data_dir: str, day: str = LOAD_END,
                         prev: DataFrame | None = None) -> DataFrame:
    """Per-user date list at ``day``, newest day first.

    ``prev`` is the snapshot of the day before; when it is not given it is
    rebuilt from the log by the backfill (equal to the day-by-day fold).
    """
    act = user_activity(spark, data_dir)
    if prev is None:
        if day == LOAD_START:
            prev = empty_datelist(spark, "user_id decimal(38,0)", "dates_active", "date")
        else:
            prev = datelist_backfill(act, ["user_id"], LOAD_START, _day_before(day),
                                     "dates_active", "date", latest_only=True)
    else:
        prev = prev.withColumn("user_id", F.col("user_id").cast("decimal(38,0)"))
    out = datelist_step(prev, act, ["user_id"], day, "dates_active", "date")
    return out.select(F.col("user_id").cast("string").alias("user_id"), "date", "dates_active")


def users_datelist_backfill(spark: SparkSession, data_dir: str, end: str = LOAD_END,
                            latest_only: bool = False) -> DataFrame:
    """Every daily per-user snapshot (or only ``end``'s), newest day first."""
    snap = datelist_backfill(user_activity(spark, data_dir), ["user_id"], LOAD_START, end,
                             "dates_active", "date", latest_only=latest_only)
    return snap.select(F.col("user_id").cast("string").alias("user_id"), "date", "dates_active")


def deletion_requests(spark: SparkSession, data_dir: str, pages: str = "/profile/") -> DataFrame:
    """``user_id`` (text) of the users who left from the profile pages, where an
    account is deleted: one of their latest hits is on a url that starts with ``pages``."""
    hits = inputs.known_user_hits(spark, data_dir)
    latest = hits.groupBy("user_id").agg(
        F.max(F.struct("event_ts", F.col("url").startswith(pages).alias("left"))).alias("latest"))
    return latest.where("latest.left").select(F.col("user_id").cast("string").alias("user_id"))


def _user_bits(spark: SparkSession, data_dir: str, day: str, include_today: bool) -> DataFrame:
    masks = activity_masks(inputs.known_user_hits(spark, data_dir), ["user_id"], "event_date",
                           LOAD_START, day, "date", include_today=include_today)
    flagged = activity_flags(masks)
    return flagged.select(F.col("user_id").cast("string").alias("user_id"), "date", "datelist_int", "datelist_bits", "active_days",
                          "is_daily_active", "is_weekly_active", "is_monthly_active")


def user_activity_bits(spark: SparkSession, data_dir: str, day: str = LOAD_END) -> DataFrame:
    """Daily, weekly and monthly active users as of ``day`` from a 32-bit
    mask whose leftmost bit is ``day`` itself."""
    return _user_bits(spark, data_dir, day, include_today=True)


def user_activity_bits_shifted(spark: SparkSession, data_dir: str,
                               day: str = LOAD_END) -> DataFrame:
    """The mask with each day of age ``a`` weighted ``2^(32-a)``: the snapshot
    day drops out and the flags look from yesterday back."""
    return _user_bits(spark, data_dir, day, include_today=False)


def activity_bits_to_dates(spark: SparkSession, data_dir: str, day: str = LOAD_END) -> DataFrame:
    """Decode each user's mask back into the dates it stands for."""
    bits = user_activity_bits(spark, data_dir, day)
    return bits_to_datelist(bits, "datelist_int", "date").select("user_id", "date", "active_dates")


def daily_active_user_counts(spark: SparkSession, data_dir: str,
                             end: str = LOAD_END) -> DataFrame:
    """Known, daily, weekly and monthly active users for every day of the load.

    The same as counting the flags of every daily snapshot, with neither
    snapshots nor date lists: see ``rolling_active_counts``.
    """
    return rolling_active_counts(
        user_activity(spark, data_dir), "user_id", end,
        {"daily_active": 1, "weekly_active": 7, "monthly_active": 30}, "event_date", "total_users")


# --- per user and browser ------------------------------------------------------

def user_browser_activity(spark: SparkSession, data_dir: str,
                          start: str = LOAD_START) -> DataFrame:
    """(user_id, browser_type, day) of hits inner-joined to devices.

    Hits are reduced to distinct (user, device, day) before the join, so a
    crawler's millions of hits on one device become a handful of rows and the
    join is not skewed by them.  A device with two rows counts under both
    browsers; unknown and NULL devices drop out.
    """
    hits = active_days(inputs.known_user_hits(spark, data_dir), ["user_id", "device_id"],
                       "event_date", start)
    dev = inputs.devices(spark, data_dir).select("device_id", "browser_type").distinct()
    # Repeats of (user, browser, day) remain; every consumer removes them.
    # The device table is broadcast when its size estimate allows, so the
    # hits are never shuffled for the join.
    return enrich(hits, dev, ["device_id"], "inner", strategy="broadcast") \
        .select("user_id", "browser_type", "day")


def user_devices_cumulated_load(spark: SparkSession, data_dir: str, day: str = LOAD_END,
                                prev: DataFrame | None = None) -> DataFrame:
    """Per-user, per-browser date lists at ``day``, newest first."""
    act = user_browser_activity(spark, data_dir)
    keys = ["user_id", "browser_type"]
    if prev is None:
        if day == LOAD_START:
            prev = empty_datelist(spark, "user_id decimal(38,0), browser_type string",
                                  "device_activity_datelist", "curr_date")
        else:
            prev = datelist_backfill(act, keys, LOAD_START, _day_before(day),
                                     "device_activity_datelist", "curr_date", latest_only=True)
    return datelist_step(prev, act, keys, day, "device_activity_datelist", "curr_date")


def user_devices_datelist_backfill(spark: SparkSession, data_dir: str, end: str = LOAD_END,
                                   resume_after: str | None = None,
                                   activity: DataFrame | None = None) -> DataFrame:
    """Every daily per-user, per-browser snapshot of the load in one pass, from
    the log or from its stored ``activity``."""
    return datelist_backfill(activity or user_browser_activity(spark, data_dir),
                             ["user_id", "browser_type"], LOAD_START, end,
                             "device_activity_datelist", "curr_date",
                             resume_after=resume_after)


def user_devices_datelist_int(spark: SparkSession, data_dir: str,
                              day: str = LOAD_END) -> DataFrame:
    """Per-user, per-browser 32-bit masks as of ``day``."""
    snap = datelist_backfill(user_browser_activity(spark, data_dir),
                             ["user_id", "browser_type"], LOAD_START, day,
                             "device_activity_datelist", "curr_date", latest_only=True)
    bits = datelist_to_bits(snap, "device_activity_datelist", "curr_date")
    return bits.select("user_id", "browser_type", "curr_date", "datelist_int", "datelist_bits")


def user_devices_activity_flags(spark: SparkSession, data_dir: str,
                                day: str = LOAD_END) -> DataFrame:
    """Daily, weekly and monthly active flags per user and browser as of
    ``day``, from the per-browser 32-bit masks."""
    flagged = activity_flags(user_devices_datelist_int(spark, data_dir, day))
    return flagged.select("user_id", "browser_type", "curr_date", "datelist_int", "active_days",
                          "is_daily_active", "is_weekly_active", "is_monthly_active")


def user_browser_datelist_map(spark: SparkSession, data_dir: str,
                              day: str = LOAD_END) -> DataFrame:
    """One row per user with browser -> active days (oldest first)."""
    m = datelist_map(user_browser_activity(spark, data_dir), "user_id", "browser_type", day,
                     LOAD_START, out="browser_dates")
    return m.select("user_id", "curr_date", "browser_dates")


# --- per host ----------------------------------------------------------------

def host_activity(spark: SparkSession, data_dir: str, start: str = LOAD_START) -> DataFrame:
    """Distinct (host, day) over all readable hits, anonymous ones included."""
    return active_days(inputs.hits(spark, data_dir), ["host"], "event_date", start)


def hosts_cumulated_load(spark: SparkSession, data_dir: str, day: str = LOAD_END,
                         prev: DataFrame | None = None) -> DataFrame:
    """Per-host date list at ``day``, oldest day first."""
    act = host_activity(spark, data_dir)
    if prev is None:
        if day == LOAD_START:
            prev = empty_datelist(spark, "host string", "host_activity_datelist", "curr_date")
        else:
            prev = datelist_backfill(act, ["host"], LOAD_START, _day_before(day),
                                     "host_activity_datelist", "curr_date",
                                     newest_first=False, latest_only=True)
    return datelist_step(prev, act, ["host"], day, "host_activity_datelist", "curr_date",
                         newest_first=False)


def hosts_datelist_backfill(spark: SparkSession, data_dir: str, end: str = LOAD_END,
                            resume_after: str | None = None,
                            activity: DataFrame | None = None) -> DataFrame:
    """Every daily per-host snapshot of the load in one pass, oldest day first,
    from the log or from its stored ``activity``."""
    return datelist_backfill(activity or host_activity(spark, data_dir), ["host"], LOAD_START, end,
                             "host_activity_datelist", "curr_date", newest_first=False,
                             resume_after=resume_after)


def host_activity_bits(spark: SparkSession, data_dir: str, day: str = LOAD_END) -> DataFrame:
    """Per-host 32-bit activity masks as of ``day`` (leftmost bit = ``day``)
    with daily, weekly and monthly active flags, from the host date lists."""
    snap = datelist_backfill(host_activity(spark, data_dir), ["host"], LOAD_START, day,
                             "host_activity_datelist", "curr_date", newest_first=False,
                             latest_only=True)
    flagged = activity_flags(datelist_to_bits(snap, "host_activity_datelist", "curr_date"))
    return flagged.select("host", "curr_date", "datelist_int", "datelist_bits", "active_days",
                          "is_daily_active", "is_weekly_active", "is_monthly_active")
