"""Paths that many visitors follow: frequent sequences with gaps allowed.

Each visitor has one row for every frequent path they follow, with the place at
which they first complete it.  A path grows by one page by looking up where
that page comes next, so no history is ever gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.timecols import utc_date
from quarry.session import materialize


def _next_views(views: DataFrame, pages: list[str]) -> DataFrame:
    """(user_id, at, next): for every view, the user's next view of each page.

    Days are ordered one by one, and a small table of each user's days carries
    what comes on later ones, so a very busy visitor is spread over their days.
    """
    rows = views.withColumn("day", utc_date("at.ts"))
    firsts = rows.groupBy("user_id", "day").agg(*(F.min(F.when(F.col("page") == p, F.col("at"))).alias(f"first{i}") for i, p in enumerate(pages)))
    later = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select("user_id", "day", *(F.min(f"first{i}").over(later).alias(f"later{i}") for i in range(len(pages))))
    rest = Window.partitionBy("user_id", "day").orderBy(F.desc("at")).rowsBetween(Window.unboundedPreceding, -1)
    coming = [F.struct(F.lit(p).alias("page"), F.coalesce(F.min(F.when(F.col("page") == p, F.col("at"))).over(rest), F.col(f"later{i}")).alias("at"))
              for i, p in enumerate(pages)]
    return rows.join(firsts, ["user_id", "day"]).select("user_id", "at", F.filter(F.array(*coming), lambda n: n["at"].isNotNull()).alias("next"))


def frequent_paths(views: DataFrame, goals: DataFrame, min_share: float) -> DataFrame:
    """(path, users, share, reached) for every path of two or more pages that at least ``min_share`` of all users follow.

    ``views`` holds (user_id, page, at) with ``at`` a struct that begins with
    ``ts`` and differs from view to view.  ``goals`` holds (user_id, ts);
    ``reached`` counts users with a goal after they first completed the path.
    """
    views = materialize(views)
    users = views.agg(F.countDistinct("user_id")).first()[0]
    if not users:
        return views.sparkSession.createDataFrame([], "path array<string>, users long, share double, reached long")
    last_goal = goals.groupBy("user_id").agg(F.max("ts").alias("goal"))
    share = F.col("users") / F.lit(users)

    def common(followed: DataFrame) -> DataFrame:
        return materialize(followed.groupBy("path").agg(F.count("*").alias("users"), F.count_if(F.col("goal") > F.col("at.ts")).alias("reached"))
                           .where(share >= min_share))

    followed = views.groupBy("user_id", "page").agg(F.min("at").alias("at")).join(last_goal, "user_id", "left").select(
        "user_id", F.array("page").alias("path"), "at", "goal")
    found = common(followed)
    # A page on a frequent path is frequent itself, so these are few: at most a user's mean number of pages, over min_share.
    pages = sorted(r.path[0] for r in found.select("path").collect())
    out = found.limit(0)
    if pages:
        coming = materialize(_next_views(views.where(F.col("page").isin(pages)), pages))
        while not found.isEmpty():
            followed = followed.join(found.select("path"), "path", "left_semi").join(coming, ["user_id", "at"]).select(
                "user_id", "path", "goal", F.explode("next").alias("step"))
            followed = materialize(followed.select("user_id", F.concat("path", F.array("step.page")).alias("path"), "step.at", "goal"))
            found = common(followed)
            out = out.unionByName(found)
    return out.select("path", "users", share.alias("share"), "reached")
