"""Who watches what, when and how far: reports on the viewers of titles.

All functions take valid playback events and count distinct users exactly.
A user id is compared as it stands; the empty id is a user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow import config
from reelflow.operators.catalog import join_catalog, with_catalog_defaults
from reelflow.operators.ordering import first_by_arrival, materialize, running_count

#: Titles of one user that are paired in one piece of work.
TITLES_PER_PIECE = 256
#: Seconds between two HEARTBEAT events of a player.
HEARTBEAT_SECONDS = 30
#: Silence after which a screen counts as switched off: players report every half minute.
SCREEN_GAP = dt.timedelta(seconds=90)
DAILY_COLUMNS = ("day", "content_id", "title", "genre", "plays", "viewers", "watch_seconds", "buffering")


def co_watched_titles(unique_plays: DataFrame, n: int = 10, titles_per_piece: int = TITLES_PER_PIECE) -> DataFrame:
    """For each title the ``n`` others that most of its viewers also played.

    A user with k titles adds k * (k - 1) / 2 pairs. The titles of a user are
    dealt into parts, and each pair of parts is a piece of work of its own, so
    that somebody who played everything keeps many tasks busy, not one. Pairs
    are counted within the tasks before they are exchanged.
    """
    played = materialize(unique_plays.select("user_id", "content_id").distinct())
    parts = F.ceil(F.count(F.lit(1)) / F.lit(titles_per_piece)).alias("_parts")
    dealt = (played.join(played.groupBy("user_id").agg(parts, F.count(F.lit(1)).alias("_n")).where("_n > 1"), "user_id")
             .groupBy("user_id", F.pmod(F.xxhash64("content_id"), F.col("_parts")).alias("_part"))
             .agg(F.collect_list("content_id").alias("_titles")))
    other = dealt.select("user_id", F.col("_part").alias("_other_part"), F.col("_titles").alias("_others"))
    pieces = (dealt.join(other, "user_id").where(F.col("_part") <= F.col("_other_part"))
              .repartition("user_id", "_part", "_other_part"))
    pairs = (pieces.select("_part", "_other_part", "_others", F.explode("_titles").alias("_a"))
             .select("_part", "_other_part", "_a", F.explode("_others").alias("_b"))
             # within a part every pair comes in both orders
             .where((F.col("_part") < F.col("_other_part")) | (F.col("_a") < F.col("_b")))
             .groupBy(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b"))
             .agg(F.count(F.lit(1)).alias("shared_viewers")))
    both = F.array(F.struct(F.col("_a").alias("content_id"), F.col("_b").alias("other_content_id")),
                   F.struct(F.col("_b").alias("content_id"), F.col("_a").alias("other_content_id")))
    rank = F.row_number().over(Window.partitionBy("content_id").orderBy(F.desc("shared_viewers"), "other_content_id"))
    return (pairs.select(F.inline(both), "shared_viewers").withColumn("rank", rank).where(F.col("rank") <= n)
            .select("content_id", "rank", "other_content_id", "shared_viewers"))


def concurrent_viewers(valid: DataFrame) -> DataFrame:
    """Distinct users per minute and region, and per minute over all regions (region null).

    Events are reduced to one row per minute and user, with a bit for each
    region. Counting those rows and their bits gives the regions and the total
    in one pass, with a user in two regions counted once in the total.
    """
    bits = {region: 1 << i for i, region in enumerate(config.REGIONS)}
    bit = F.lit(0)
    for region, value in bits.items():
        bit = F.when(F.col("region") == region, F.lit(value)).otherwise(bit)
    seen = (valid.groupBy(F.date_trunc("minute", "event_time").alias("minute"), "user_id")
            .agg(F.bit_or(bit).alias("_regions")))
    counts = seen.groupBy("minute").agg(
        F.count(F.lit(1)).alias("_all"),
        *(F.count_if(F.col("_regions").bitwiseAND(value) != 0).alias(region) for region, value in bits.items()))
    rows = F.array(F.struct(F.lit(None).cast("string").alias("region"), F.col("_all").alias("viewers")),
                   *(F.struct(F.lit(region).alias("region"), F.col(f"`{region}`").alias("viewers")) for region in bits))
    return counts.select("minute", F.inline(rows)).where("viewers > 0")


def audience_retention(valid: DataFrame, snapshot: DataFrame) -> DataFrame:
    """For every tenth of a title's length, how many of its viewers got that far.

    Each viewer counts with the furthest point reached. Eleven conditional
    counts over one row per viewer give all steps at once.
    """
    furthest = valid.groupBy("content_id", "user_id").agg(F.max("position_seconds").cast("bigint").alias("_furthest"))
    lengths = snapshot.where("duration_seconds > 0").select("content_id", "duration_seconds")
    reached = furthest.join(lengths, "content_id").withColumn("_tenths", F.expr("_furthest * 10 div duration_seconds"))
    counts = reached.groupBy("content_id").agg(
        F.array(*(F.count_if(F.col("_tenths") >= tenth) for tenth in range(11))).alias("_viewers"))
    return (counts.select("content_id", F.posexplode("_viewers").alias("_tenth", "viewers"), F.get("_viewers", F.lit(0)).alias("_all"))
            .select("content_id", (F.col("_tenth") * 10).alias("percent"), "viewers", (F.col("viewers") / F.col("_all")).alias("share")))


def storm_impact(valid: DataFrame, episodes_of, stay_minutes: int = config.SESSION_GAP_MINUTES) -> DataFrame:
    """How many viewers each buffering storm reached, how many it affected, and how many of those left the title.

    ``episodes_of`` finds the storm episodes in valid events. An episode covers
    whole minutes, so its events are found by an equi-join on the minute. Those
    who stayed have an event of the title up to ``stay_minutes`` after the end,
    found by an equi-join on time bins of that length, of which an episode
    touches two.
    """
    events = materialize(valid.select("content_id", "region", "user_id", "event_type", "event_time"))
    episodes = materialize(episodes_of(events).select("content_id", "region", "episode_start", "episode_end"))
    of_storms = events.join(episodes.select("content_id").distinct(), "content_id", "left_semi")
    minutes = episodes.withColumn("_minute", F.explode(F.sequence(
        "episode_start", F.col("episode_end") - F.expr("INTERVAL 1 MINUTE"), F.expr("INTERVAL 1 MINUTE"))))
    episode = ["content_id", "region", "episode_start", "episode_end"]
    seen = (of_storms.groupBy("content_id", "region", "user_id", F.date_trunc("minute", "event_time").alias("_minute"))
            .agg(F.max(F.col("event_type") == "BUFFERING").alias("_affected"))
            .join(minutes, ["content_id", "region", "_minute"])
            .groupBy(*episode, "user_id").agg(F.max("_affected").alias("_affected")))
    width = stay_minutes * 60_000_000
    end = F.unix_micros("episode_end")
    bins = F.array_distinct(F.array(F.floor(end / width), F.floor((end + width) / width)))
    affected = seen.where("_affected").select(*episode, "user_id", F.explode(bins).alias("_bin"))
    later = of_storms.select("content_id", "user_id", "event_time", F.floor(F.unix_micros("event_time") / width).alias("_bin"))
    stayed = (affected.join(later, ["content_id", "user_id", "_bin"])
              .where((F.col("event_time") >= F.col("episode_end"))
                     & (F.unix_micros("event_time") <= F.unix_micros("episode_end") + width))
              .select(*episode, "user_id").distinct().withColumn("_stayed", F.lit(True)))
    return (seen.join(stayed, [*episode, "user_id"], "left").groupBy(*episode)
            .agg(F.count(F.lit(1)).alias("viewers"), F.count_if("_affected").alias("affected_viewers"),
                 F.count_if(F.col("_affected") & F.col("_stayed").isNull()).alias("left_viewers")))


def daily_title_report(valid: DataFrame, snapshot: DataFrame, days: DataFrame | None = None) -> DataFrame:
    """Plays, viewers, time watched and buffering per UTC day and title, with title and genre from the catalog.

    Repeated messages of one type count once, the first to arrive. ``days``
    (day) restricts the report to some days. Events are first counted per
    viewer, which leaves nothing distinct to count afterwards.
    """
    events = first_by_arrival(valid.select("event_type", "event_id", "user_id", "content_id", "event_time", "record_ts", "offset"),
                              ["event_type", "event_id"])
    events = events.withColumn("day", F.to_date("event_time"))
    if days is not None:
        events = events.join(days, "day", "left_semi")
    of_type = {name: F.count_if(F.col("event_type") == kind).alias(name)
               for name, kind in (("plays", "PLAY"), ("watch_seconds", "HEARTBEAT"), ("buffering", "BUFFERING"))}
    counts = (events.groupBy("day", "content_id", "user_id").agg(*of_type.values()).groupBy("day", "content_id")
              .agg(F.sum("plays").alias("plays"), F.count(F.lit(1)).alias("viewers"),
                   (F.sum("watch_seconds") * HEARTBEAT_SECONDS).alias("watch_seconds"), F.sum("buffering").alias("buffering")))
    joined = join_catalog(counts, snapshot.select("content_id", "title", "genre"))
    title, genre = with_catalog_defaults(F.col("_matched"), F.col("title"), F.col("genre"))
    return joined.withColumn("title", title).withColumn("genre", genre).select(*DAILY_COLUMNS)


def refresh_daily_titles(valid: DataFrame, snapshot: DataFrame, arrived: DataFrame, path: str) -> None:
    """Bring the report kept at ``path``, one partition per day, up to date with the events that just ``arrived``.

    ``valid`` holds all events, those included. Only the days on which the new
    ones happened are computed and replaced, so a late event rewrites the
    partition of its own day.
    """
    days = arrived.select(F.to_date("event_time").alias("day")).distinct()
    (daily_title_report(valid, snapshot, days).repartition("day")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def viewings(valid: DataFrame, max_gap: dt.timedelta = SCREEN_GAP) -> DataFrame:
    """Spans (user_id, device, region, content_id, start_us, end_us) in which one screen showed one title.

    Events further apart than ``max_gap`` belong to different viewings. They
    are first reduced to one span per ``max_gap`` of time, within which nothing
    can be too far apart, so only those spans are put in order.
    """
    screen = ["user_id", "device", "region", "content_id"]
    gap = max_gap // dt.timedelta(microseconds=1)
    if gap < 1:
        raise ValueError("max_gap must be positive")
    at = F.unix_micros("event_time")
    spans = valid.groupBy(*screen, F.floor(at / gap).alias("_slot")).agg(F.min(at).alias("_from"), F.max(at).alias("_to"))
    in_order = Window.partitionBy(*screen).orderBy("_from")
    before = F.lag("_to").over(in_order)
    starts = F.when(before.isNull() | (F.col("_from") - before > gap), F.col("_from"))
    return (spans.withColumn("_starts", starts)
            .withColumn("start_us", F.max("_starts").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*screen, "start_us").agg(F.max("_to").alias("end_us")))


def shared_accounts(valid: DataFrame, max_gap: dt.timedelta = SCREEN_GAP) -> DataFrame:
    """Accounts with several viewings at once: the most at one instant, when first, and for how long two or more ran.

    The starts and ends of a user's viewings are counted in order of time, in
    hourly pieces, so an account that many share is no single task. Both ends
    belong to a viewing. The time shared is the sum of the instants at which
    the second viewing stops less the sum of those at which it begins.
    """
    edge = F.explode(F.array(F.struct(F.col("start_us").alias("us"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                             F.struct(F.col("end_us").alias("us"), F.lit(0).alias("starts"), F.lit(1).alias("ends"))))
    edges = (viewings(valid, max_gap).select("user_id", edge.alias("_edge"))
             .groupBy("user_id", F.timestamp_micros("_edge.us").alias("at"))
             .agg(F.sum("_edge.starts").alias("_starts"), F.sum("_edge.ends").alias("_ends"))
             .withColumn("_change", F.col("_starts") - F.col("_ends")))
    running = running_count(edges, "_after", ["user_id"], order=("at",), bucket_unit="hour", weight="_change")
    at, after, earlier = F.unix_micros("at").cast("decimal(20,0)"), F.col("_after"), F.col("_after") - F.col("_change")
    shared = F.when((earlier < 2) & (after >= 2), -at).when((earlier >= 2) & (after < 2), at).otherwise(F.lit(0))
    most = F.max(F.struct((after + F.col("_ends")).alias("streams"), (-F.unix_micros("at")).alias("first"))).alias("_most")
    return (running.groupBy("user_id").agg(most, F.sum(shared).alias("_shared")).where("_most.streams > 1")
            .select("user_id", F.col("_most.streams").alias("peak_streams"), F.timestamp_micros(-F.col("_most.first")).alias("peak_at"),
                    (F.col("_shared").cast("bigint") / F.lit(1_000_000.0)).alias("shared_seconds")))
