"""Login behaviour model: what is normal for a user on a host, and how unusual a login is.

The model is a set of counts learned from logins before ``train_until``: per (user,
host) the number of logins, their hour of day, their source addresses and outcomes.
A later login is scored by its surprise, ``-log`` of the smoothed probabilities of its
hour, source and outcome under that user's profile on that host; it is flagged when
the surprise passes ``threshold``, if it comes from a source never seen for the pair, or if
it is the user's first accepted login on that host.
Everything is aggregation and equi-joins on the profile keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seclog.functions.timecols import HOUR_US, micros

KEY = ["user", "host"]


def login_events(records: DataFrame) -> DataFrame:
    """Password logins with an outcome and a user name (accepted or failed)."""
    return (records.filter(F.col("authentication").isin("failure", "successful") & F.col("user").isNotNull()
                           & (F.col("user") != ""))
            .withColumn("hour", (F.pmod(micros("ts"), F.lit(24 * HOUR_US)) / F.lit(HOUR_US)).cast("int")))


def fit_profiles(train: DataFrame) -> dict[str, DataFrame]:
    return {
        "total": train.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"),
                                        F.count_distinct("rhost").alias("sources")),
        "hour": train.groupBy(*KEY, "hour").agg(F.count(F.lit(1)).alias("n_hour")),
        "source": train.groupBy(*KEY, "rhost").agg(F.count(F.lit(1)).alias("n_source")),
        "outcome": train.groupBy(*KEY, "authentication").agg(F.count(F.lit(1)).alias("n_outcome")),
    }


def score_logins(logins: DataFrame, profiles: dict[str, DataFrame], alpha: float = 1.0,
                 threshold: float = 8.0) -> DataFrame:
    df = (logins.join(profiles["total"], KEY, "left")
          .join(profiles["hour"], [*KEY, "hour"], "left")
          .join(profiles["source"], [*KEY, "rhost"], "left")
          .join(profiles["outcome"], [*KEY, "authentication"], "left"))
    n = F.coalesce(F.col("n"), F.lit(0))
    a = F.lit(alpha)
    p_hour = (F.coalesce("n_hour", F.lit(0)) + a) / (n + a * 24)
    p_source = (F.coalesce("n_source", F.lit(0)) + a) / (n + a * (F.coalesce("sources", F.lit(0)) + 1))
    p_outcome = (F.coalesce("n_outcome", F.lit(0)) + a) / (n + a * 2)
    df = df.withColumns({"p_hour": p_hour, "p_source": p_source, "p_outcome": p_outcome})
    score = -(F.log("p_hour") + F.log("p_source") + F.log("p_outcome"))
    first_login = (n == 0) & (F.col("authentication") == "successful")
    new_source = F.col("n_source").isNull() & ((n > 0) | first_login)
    return df.select(
        "ts", "host", "user", "rhost", "authentication", "hour",
        n.cast("long").alias("train_logins"), "p_hour", "p_source", "p_outcome",
        score.alias("score"), new_source.alias("new_source"),
        ((score >= threshold) | new_source).alias("anomalous"),
    )


def login_anomalies(records: DataFrame, train_until, alpha: float = 1.0, threshold: float = 8.0) -> DataFrame:
    """Score every login at or after ``train_until`` against profiles learned before it."""
    from seclog.functions.timecols import as_utc
    cut = F.lit(as_utc(train_until)).cast("timestamp")
    ev = login_events(records)
    return score_logins(ev.filter(F.col("ts") >= cut), fit_profiles(ev.filter(F.col("ts") < cut)), alpha, threshold)
