"""Approximate counts stay within their error bound of the exact counts;
the "trending now" list equals the full ranking restricted to its window."""

import datetime as dt
import os

from pyspark.sql import functions as F

from reelflow.plans import queries as q


def _within(estimate, exact):
    if exact >= 40:
        return abs(estimate - exact) <= 0.05 * exact
    return abs(estimate - exact) <= 2


def test_approx_views_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {r["content_id"]: r["count"] for r in q.views_by_content(spark, folder).collect()}
    approx = {r["content_id"]: r["approx_count"] for r in q.approx_views_by_content(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_approx_hopping_views_within_bound(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(r["content_id"], r["window_start"]): r["count"] for r in q.hopping_views(spark, folder).collect()}
    approx = {(r["content_id"], r["window_start"]): r["approx_count"]
              for r in q.approx_hopping_views(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_current_top_equals_ranking_of_its_window(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    busiest = (q.hopping_views(spark, folder).groupBy("window_start").agg(F.sum("count").alias("n"))
               .orderBy(F.col("n").desc(), "window_start").first()["window_start"])
    at = busiest + dt.timedelta(minutes=10, seconds=30)
    now = q.current_top_by_genre(spark, folder, at=at, n=3)
    full = q.top_by_genre(spark, folder, n=3).where(F.col("window_start") == F.lit(busiest))
    rows = sorted(tuple(r) for r in now.collect())
    assert rows and rows == sorted(tuple(r) for r in full.collect())
    assert max(r["rank"] for r in now.collect()) <= 3
