"""Whether the lines of an inbox's files reached the raw topic before the files left.

A drop is named by its path and modification time. Three tables tell its story: the drops themselves
(kept as an archive), the events of the inbox, and the log of every attempt to publish a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lineforge.operators.inbox import DROP_KEY, raw_topic_records, selected_drops

LINE_KEY = (*DROP_KEY, "line_no")
GONE_EVENTS = ("removed", "archived")
ACKNOWLEDGED = "acknowledged"


def whereabouts(drops: DataFrame, events: DataFrame) -> DataFrame:
    """Per selected drop whether it is still ``in_inbox``.

    It has left if its latest event says so, or if a later drop has taken its path.
    """
    latest = events.groupBy(*DROP_KEY).agg(F.max_by("event", "event_at").alias("event"))
    newest = F.max("modified_at").over(Window.partitionBy("path"))
    placed = selected_drops(drops).select(*DROP_KEY, (F.col("modified_at") < newest).alias("replaced"))
    gone = F.col("replaced") | F.coalesce(F.col("event").isin(*GONE_EVENTS), F.lit(False))
    return placed.join(latest, list(DROP_KEY), "left").select(*DROP_KEY, (~gone).alias("in_inbox"))


def line_sends(drops: DataFrame, log: DataFrame) -> DataFrame:
    """Every non-empty line of the selected drops with the attempts to send it and whether one was acknowledged.

    Attempts are added up before the join, and log rows without such a line have no effect.
    """
    acknowledged = F.coalesce(F.bool_or(F.col("outcome") == ACKNOWLEDGED), F.lit(False))
    tried = log.groupBy(*LINE_KEY).agg(F.count("*").alias("sends"), acknowledged.alias("acknowledged"))
    lines = raw_topic_records(drops).join(tried, list(LINE_KEY), "left")
    return lines.select(*LINE_KEY, "value", F.coalesce("sends", F.lit(0)).alias("sends"), F.coalesce("acknowledged", F.lit(False)).alias("acknowledged"))


def removal_report(drops: DataFrame, events: DataFrame, log: DataFrame) -> DataFrame:
    """Per selected drop: its lines, how many were acknowledged, whether it is in the inbox, and its state.

    ``done``: gone, and all lines arrived. ``lines lost``: gone, but some did not. ``left over``: all lines
    arrived, but the file is still there. ``waiting``: anything else.
    """
    counted = line_sends(drops, log).groupBy(*DROP_KEY).agg(F.count("*").alias("lines"), F.count_if("acknowledged").alias("acknowledged"))
    found = whereabouts(drops, events).join(counted, list(DROP_KEY), "left").withColumns({c: F.coalesce(c, F.lit(0)) for c in ("lines", "acknowledged")})
    arrived = F.col("acknowledged") == F.col("lines")
    state = F.when(~F.col("in_inbox"), F.when(arrived, "done").otherwise("lines lost")).when(arrived & (F.col("lines") > 0), "left over").otherwise("waiting")
    return found.select(*DROP_KEY, "lines", "acknowledged", "in_inbox", state.alias("state"))


def lost_lines(drops: DataFrame, events: DataFrame, log: DataFrame) -> DataFrame:
    """The lines of drops that have left the inbox although no attempt to send them was acknowledged."""
    gone = whereabouts(drops, events).where(~F.col("in_inbox")).select(*DROP_KEY)
    return line_sends(drops.join(gone, list(DROP_KEY), "left_semi"), log).where(~F.col("acknowledged")).select(*LINE_KEY, "value", "sends")
