"""Did a reminded user post again soon after the reminder?

For each accepted request the answer is the recipient's first notice
created strictly after the request and at most ``horizon_days`` later: a
forward as-of lookup. Joining requests to all of the recipient's notices
would pair every request to a feed bot with all of the bot's notices, so
the lookup is split by time instead, each part with a fixed cost per
request:

* same hour as the request: requests and that hour's notices of the same
  author are sorted together, and a running minimum over the later rows
  gives the first notice after each request. A running frame is linear in
  the rows of one author-hour, and only author-hours that hold a request
  are read;
* the rest of that day: notices are reduced to their earliest time per
  author and hour, and each request looks up the remaining hours of its
  day by an equi-join (at most 23 keys);
* later days: notices are reduced to their earliest time per author and
  day, and each request looks up exactly ``horizon_days`` author-days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(ts: Column) -> Column:
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(ts))


def first_post_after(requests: DataFrame, notices: DataFrame, horizon_days: int = 30) -> DataFrame:
    """``request_id`` and ``first_post_after`` (NULL when none in the horizon).

    ``requests`` has ``request_id``, ``recipient_id``, ``requested_at`` (one
    row per request); ``notices`` has ``profile_id``, ``created``.
    """
    reqs = requests.select("request_id", F.col("recipient_id").alias("profile_id"),
                           F.col("requested_at").alias("t"),
                           _hour(F.col("requested_at")).alias("hour"),
                           F.to_date("requested_at").alias("day"))
    horizon = F.make_dt_interval(days=F.lit(horizon_days))
    # Only notices that can answer some request: authors that were reminded,
    # created inside the span the requests can reach. The bounds are two values.
    span = requests.agg(F.min("requested_at").alias("lo"), F.max("requested_at").alias("hi")).first()
    posts = notices.where(F.col("created").isNotNull())
    if span["lo"] is not None:
        posts = posts.where(F.col("created").between(
            F.lit(span["lo"].isoformat(sep=" ")).cast("timestamp_ntz"),
            F.lit(span["hi"].isoformat(sep=" ")).cast("timestamp_ntz") + horizon))
    posts = (posts.select("profile_id", F.col("created").alias("t"),
                          _hour(F.col("created")).alias("hour"), F.to_date("created").alias("day"))
                  .join(reqs.select("profile_id").distinct(), "profile_id", "left_semi"))

    # Same hour: running minimum over later rows, requests sorted before equal-time notices.
    same_hour_posts = posts.join(reqs.select("profile_id", "hour").distinct(), ["profile_id", "hour"], "left_semi")
    events = (same_hour_posts.select("profile_id", "hour", "t", F.lit(None).cast("bigint").alias("request_id"))
              .unionByName(reqs.select("profile_id", "hour", "t", "request_id")))
    later_first = Window.partitionBy("profile_id", "hour") \
        .orderBy(F.col("t").desc(), F.col("request_id").isNull().asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    same_hour = (events.select("request_id",
                               F.min(F.when(F.col("request_id").isNull(), F.col("t"))).over(later_first)
                               .alias("first_t"))
                       .where(F.col("request_id").isNotNull() & F.col("first_t").isNotNull()))

    # Later hours of the same day: earliest notice per author-hour.
    hour_first = posts.groupBy("profile_id", "hour").agg(F.min("t").alias("first_t"))
    hours_left = (reqs.select("request_id", "profile_id", "hour", "day",
                              F.explode(F.sequence(F.lit(1), F.lit(23))).alias("k"))
                      .select("request_id", "profile_id", "day",
                              (F.col("hour") + F.make_dt_interval(hours=F.col("k"))).alias("hour"))
                      .where(F.to_date("hour") == F.col("day"))
                      .drop("day"))
    later_hours = hours_left.join(hour_first, ["profile_id", "hour"]).select("request_id", "first_t")

    # Later days: earliest notice per author-day, within the horizon.
    day_first = posts.groupBy("profile_id", "day").agg(F.min("t").alias("first_t"))
    days_ahead = (reqs.select("request_id", "profile_id", "t",
                              F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("k"), "day")
                      .select("request_id", "profile_id", "t", F.date_add("day", F.col("k")).alias("day")))
    later_days = (days_ahead.join(day_first, ["profile_id", "day"])
                            .where(F.col("first_t") <= F.col("t") + horizon)
                            .select("request_id", "first_t"))

    found = (same_hour.unionByName(later_hours).unionByName(later_days)
             .groupBy("request_id").agg(F.min("first_t").alias("first_post_after")))
    return requests.select("request_id").join(found, "request_id", "left")
