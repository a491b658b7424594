"""How well polled feeds were supplied: failures, outages and gaps between usable responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions.columns import strict_json


def _gap(since: Column, until: Column) -> Column:
    """Micros between two good polls and when they began; of equally long gaps the earliest is the greatest."""
    return F.when(since.isNotNull() & until.isNotNull(), F.struct((until - since).alias("micros"), (-since).alias("began")))


def feed_freshness(feed: DataFrame, name: str) -> DataFrame:
    """Per competition of a feed: polls, good ones, outages (unbroken runs of others) and the
    longest time between two good polls that follow each other.

    A poll is good if it succeeded and its body is JSON; rows stored twice count once.  Days
    are summed up on their own, so that no task sorts the whole history of a competition;
    then their borders are compared.
    """
    polls = feed.select(
        "poll_id", "competition_code", "requested_at",
        ((F.col("http_status") == 200) & F.coalesce(strict_json(F.col("body")).isNotNull(), F.lit(False))).alias("good"),
    ).dropDuplicates(["poll_id"]).withColumns({"day": F.to_date("requested_at"), "at": F.unix_micros("requested_at")})
    order = F.struct("requested_at", "poll_id")
    within = Window.partitionBy("competition_code", "day").orderBy("requested_at", "poll_id")
    good_at = F.when(F.col("good"), F.col("at"))
    days = polls.select(
        "*",
        (~F.col("good") & F.coalesce(F.lag("good").over(within), F.lit(True))).alias("fails_anew"),
        _gap(F.last(good_at, ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1)), good_at).alias("gap"),
    ).groupBy("competition_code", "day").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if("good").alias("good_polls"), F.count_if("fails_anew").alias("outages"), F.max("gap").alias("gap"),
        F.min_by("good", order).alias("starts_good"), F.max_by("good", order).alias("ends_good"), F.min(good_at).alias("first_good"), F.max(good_at).alias("last_good"),
    )
    across = Window.partitionBy("competition_code").orderBy("day")
    before = F.last("last_good", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1))
    # An outage that lasts over midnight was counted on both days.
    lasting = ~F.col("starts_good") & ~F.coalesce(F.lag("ends_good").over(across), F.lit(True))
    joined = days.select("*", _gap(before, F.col("first_good")).alias("night"), lasting.cast("long").alias("lasting"))
    return joined.groupBy("competition_code").agg(
        F.sum("polls").alias("polls"), F.sum("good_polls").alias("good_polls"), (F.sum("outages") - F.sum("lasting")).alias("outages"),
        F.max(F.greatest("gap", "night")).alias("gap"),
    ).select(
        F.lit(name).alias("feed"), "competition_code", "polls", "good_polls", "outages",
        (F.col("gap.micros") / 1e6).alias("longest_gap_seconds"), F.timestamp_micros(-F.col("gap.began")).alias("gap_started_at"),
    )
