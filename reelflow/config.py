"""Domain constants and session helpers.

The enum domains, reject messages and catalog placeholders below are the
values the playback application publishes; downstream consumers match on
them, so they are kept verbatim (the messages and placeholders are in
French, as the consumers expect them).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Accepted values of the three enum fields of a playback event (case-sensitive).
EVENT_TYPES = ("PLAY", "PAUSE", "HEARTBEAT", "BUFFERING", "STOP")
DEVICES = ("TV", "MOBILE", "WEB", "CONSOLE")
REGIONS = ("EU-FR", "EU-DE", "EU-ES", "US-EAST", "US-WEST", "APAC")

# Dead-letter reasons, in priority order: the first failing check wins.
REASON_UNREADABLE = "JSON illisible (tronque, vide ou mal forme)"
REASON_MISSING_FIELD = "champ requis absent ou null"
REASON_BAD_VALUE = "type invalide ou valeur hors bornes (position_seconds/timestamp)"
REASON_UNKNOWN_ENUM = "valeur enum inconnue (event_type/device/region)"
REASONS = (REASON_UNREADABLE, REASON_MISSING_FIELD, REASON_BAD_VALUE, REASON_UNKNOWN_ENUM)

# Placeholders for trending rows whose content has no live catalog entry.
UNKNOWN_TITLE = "titre inconnu"
UNKNOWN_GENRE = "genre inconnu"

# Topic names of the raw feeds and the suffixes of the outputs.
EVENTS_TOPIC = "playback.events"
CATALOG_TOPIC = "content.catalog"
DEFAULT_GROUP = "grp00"
OUTPUT_DLQ = "dlq"
OUTPUT_VIEWS = "views.by-title"
OUTPUT_TRENDING = "trending"
OUTPUT_ALERTS = "alerts.qoe"
OUTPUT_SESSIONS = "sessions"

# Analytics parameters of the application.
TRENDING_SIZE_MINUTES = 10
TRENDING_ADVANCE_MINUTES = 1
TRENDING_GRACE_MINUTES = 180
ALERT_WINDOW_MINUTES = 1
ALERT_GRACE_MINUTES = 2
STORM_THRESHOLD = 30
SESSION_GAP_MINUTES = 30
SESSION_LATENESS_MINUTES = 180


def build_session(master: str | None = None, app_name: str = "reelflow",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a SparkSession configured for these jobs.

    UTC session time (window bounds are UTC minutes), AQE with skew-join
    handling and partition coalescing, and the UI off. On a cluster pass no
    master and let spark-submit decide; size ``shuffle_partitions`` to the
    data (about 128-256 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Run the session in UTC.

    Hour buckets and the printed instants (``2026-03-02T14:03:00Z``) are
    defined in UTC; Spark evaluates both in the session time zone, so every
    job pins it before it builds a plan.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and state tables.

    Taken from ``spark.checkpoint.dir`` as the cluster configures it. Only a
    local-mode session without that setting gets a fresh private folder, so
    that tests and laptop runs work; a cluster session without it is an
    error, since executors cannot share a machine-local folder.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="reelflow-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one job run."""
    path = os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path
