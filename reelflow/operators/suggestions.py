"""Titles to suggest to each viewer, learned from what everyone played.

A title is the better a suggestion the more of those who played the same
titles as the viewer also played it. That share is held back for titles with
few viewers, where it says little, and the title's share of all viewers is
added, so that somebody with few plays gets what most people watch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.audience import co_watched_titles
from reelflow.operators.ordering import materialize, number_rows

#: Titles watched together with a title that count in its favour, and the viewers from which on their share counts by half.
COMPANIONS, ENOUGH_VIEWERS = 50, 50


def title_recommendations(unique_plays: DataFrame, snapshot: DataFrame, n: int = 10, companions: int = COMPANIONS,
                          enough_viewers: int = ENOUGH_VIEWERS) -> DataFrame:
    """(user_id, rank, content_id, score): the ``n`` best titles of the catalog for each user, without those already played.

    Candidates are the companions of the titles that the user played and the
    most watched titles. Of these a user gets as many as it takes to leave
    ``n`` new ones, whatever was played: a place in the list of titles each,
    looked up by an equi-join.
    """
    played = materialize(unique_plays.select("user_id", "content_id").distinct())
    titles = snapshot.select("content_id")
    known = played.join(titles, "content_id", "left_semi")
    viewers = known.groupBy("content_id").agg(F.count(F.lit(1)).alias("_viewers"))
    users = played.select("user_id").distinct()
    everybody = max(users.count(), 1)
    popular = (titles.join(viewers, "content_id", "left")
               .select("content_id", (-F.coalesce("_viewers", F.lit(0))).alias("_less")))
    popular = number_rows(popular, "_place", ("_less", "content_id"))

    places = (users.join(known.groupBy("user_id").agg(F.count(F.lit(1)).alias("_known")), "user_id", "left")
              .select("user_id", F.explode(F.sequence(F.lit(1), n + F.coalesce("_known", F.lit(0)))).alias("_place")))
    most_watched = places.join(popular, "_place").select("user_id", "content_id", F.lit(0.0).alias("_share"))
    share = F.col("shared_viewers") / (F.col("_viewers") + enough_viewers)
    pairs = (co_watched_titles(known, companions).join(viewers, "content_id")
             .select(F.col("content_id").alias("_seen"), F.col("other_content_id").alias("content_id"), share.alias("_share")))
    companions_of = known.withColumnRenamed("content_id", "_seen").join(pairs, "_seen").select("user_id", "content_id", "_share")

    candidates = (most_watched.unionByName(companions_of).groupBy("user_id", "content_id").agg(F.sum("_share").alias("_shares"))
                  .join(played, ["user_id", "content_id"], "left_anti")
                  .join(popular.select("content_id", (-F.col("_less") / everybody).alias("_of_all")), "content_id")
                  .select("user_id", "content_id", (F.col("_shares") + F.col("_of_all")).alias("score")))
    best_first = Window.partitionBy("user_id").orderBy(F.desc("score"), "content_id")
    return (candidates.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= n)
            .select("user_id", "rank", "content_id", "score"))
