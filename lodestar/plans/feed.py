"""Infinite-feed app: sessions, top posts, approximate dashboards, and the
design, validity check and readouts of the ``recsys_v2`` A/B test.

Redelivered events repeat an ``event_id`` with an identical row.  Because
the copies are identical, a row filter gives the same result before or
after making events distinct, so the jobs filter first (the filter reaches
the Parquet scan and the dedup shuffle carries only the rows needed), and
measures that ignore repeats (first times, "at least once", distinct users)
skip the dedup entirely.  The unit of every test is the user, never the
session or the event, because one user's events are not independent.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.functions.hashing import assign_arm, hash_bucket
from lodestar.functions.stats import Z_80, Z_975, chi2_p_1df, holm_adjusted, normal_p_two_sided, student_t_p_two_sided
from lodestar.operators.cohorts import age_spine, fill_spine
from lodestar.operators.periods import with_scalars
from lodestar.operators.prep import period_conversion
from lodestar.operators.ranking import top_n
from lodestar.operators.sequences import sessions
from lodestar.operators.upsert import current_rows, upsert
from lodestar.session import materialize, work_path
from lodestar.sources.tables import read_table

TEST_NAME = "recsys_v2"
TEST_START = dt.datetime(2024, 3, 4)
HISTORY_START = dt.date(2024, 2, 5)
SESSION_GAP_SECONDS = 30 * 60
DESIGN_LIFTS = (0.01, 0.02, 0.03, 0.05, 0.1)
# Last day of the event log and the retention horizon of the test readout (days 0 to 6).
LOG_END = dt.date(2024, 3, 31)
RETENTION_DAYS = 7
# Stored audiences are sketches of 2 ** SKETCH_BITS counters, with a standard error of about 0.8 %.
SKETCH_BITS = 14


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event id (redelivered copies are identical)."""
    return events.dropDuplicates(["event_id"])


def norm_group(c: str = "test_group") -> F.Column:
    return F.upper(F.trim(F.col(c)))


def _raw(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_events")


def _events(spark: SparkSession, tables: str) -> DataFrame:
    return distinct_events(_raw(spark, tables))


# ------------------------------------------------- stored daily audiences

def merge_daily_users(events: DataFrame, path: str) -> None:
    """Add a delivery of events to the stored summaries: one sketch of the users per event day and device.

    Uniting sketches ignores users that are already in, so late events
    update their day and a delivery that arrives twice changes nothing.
    """
    keys = [F.to_date("ts").alias("day"), "device"]
    sketches = events.groupBy(*keys).agg(F.hll_sketch_agg("user_id", F.lit(SKETCH_BITS)).alias("users"))
    upsert(sketches, path, ["day", "device"],
           lambda rows: rows.groupBy("day", "device").agg(F.hll_union_agg("users").alias("users")), buckets=1)


def active_users_periods(daily: DataFrame) -> DataFrame:
    """Approximate users per week and month, by device and in all (device NULL), from daily summaries alone."""
    periods = F.explode(F.array(*(F.struct(F.lit(grain).alias("grain"), F.trunc("day", grain).alias("period_start"))
                                  for grain in ("week", "month")))).alias("period")
    rows = daily.select(periods, "device", "users").select(
        "period.*", F.explode(F.array("device", F.lit(None).cast("string"))).alias("device"), "users")
    return rows.groupBy("grain", "period_start", "device").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("users_approx"))


def feed_active_users_periods(spark: SparkSession, tables: str, state_dir: str | None = None) -> DataFrame:
    """Weekly and monthly feed users, kept up to date by one delivery for each day on which events were received."""
    path = state_dir or work_path(spark, "feed_daily_users")
    events = _raw(spark, tables).select("user_id", "ts", "device", "received_at")
    received = F.to_date("received_at")
    for row in events.select(received.alias("day")).distinct().orderBy("day").collect():  # a calendar
        merge_daily_users(events.where(received == F.lit(row["day"])), path)
    return active_users_periods(current_rows(spark, path))


# ----------------------------------------------------------------- sessions

def sessions_from(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per user session: start, end, whole-second duration, depth and views."""
    out = sessions(events, "user_id", "ts", gap_seconds, {
        "depth": F.lit(1), "views": F.when(F.col("event") == "view", 1).otherwise(0)})
    micros = (F.unix_micros(F.col("session_end").cast("timestamp"))
              - F.unix_micros(F.col("session_start").cast("timestamp")))
    return out.select("user_id", F.col("session_start").cast("timestamp").alias("session_start"),
                      F.col("session_end").cast("timestamp").alias("session_end"),
                      F.floor(micros / 1_000_000).cast("long").alias("duration_s"), "depth", "views")


def feed_sessions(spark: SparkSession, tables: str) -> DataFrame:
    """Sessions of feed users split by more than 30 minutes of inactivity."""
    return sessions_from(_events(spark, tables))


def top_posts_from(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most viewed posts of each day with views and distinct viewers (redelivered copies count once)."""
    views = (distinct_events(events.filter((F.col("event") == "view") & F.col("post_id").isNotNull()))
             .withColumn("event_day", F.to_date("ts"))
             .groupBy("event_day", "post_id")
             .agg(F.count("*").alias("views"), F.count_distinct("user_id").alias("viewers")))
    ranked = top_n(views, ["event_day"], [F.col("views").desc(), F.col("post_id").asc()], n)
    return ranked.select("event_day", F.col("rank").cast("int").alias("rank"), "post_id", "views", "viewers")


def feed_top_posts(spark: SparkSession, tables: str) -> DataFrame:
    """Ten most viewed posts per day."""
    return top_posts_from(_raw(spark, tables))


def daily_users_approx_from(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day and device (relative std. error ``rsd``).

    The sketch is merged map-side, so a day of any size costs a few
    kilobytes of shuffle per partition; repeats cannot change it.
    """
    return (events.groupBy(F.to_date("ts").alias("event_day"), "device")
            .agg(F.approx_count_distinct("user_id", rsd).cast("long").alias("users_approx")))


def feed_daily_users_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate distinct users per day and device."""
    return daily_users_approx_from(read_table(spark, tables, "feed_events"))


# --------------------------------------------------------------- assignment

def assign_from(units: DataFrame, key: str, salt: str, weights: Sequence[tuple[str, float]]) -> DataFrame:
    """Stable arm per unit from the salted md5 bucket (order- and partition-independent)."""
    bucket = hash_bucket(key, salt)
    return units.select(key, bucket.alias("bucket")).withColumn("arm", assign_arm(F.col("bucket"), weights))


def ab_assign(spark: SparkSession, tables: str, salt: str = "exp1",
              weights: Sequence[tuple[str, float]] = (("A", 0.5), ("B", 0.5))) -> DataFrame:
    """Arm of every feed user for an experiment salt."""
    users = read_table(spark, tables, "feed_events").select("user_id").distinct()
    return assign_from(users, "user_id", salt, weights)


# ------------------------------------------------------------------- design

def ab_design_from(events: DataFrame, test_start: dt.datetime = TEST_START,
                   history_start: dt.date = HISTORY_START, lifts: Sequence[float] = DESIGN_LIFTS,
                   z_alpha: float = Z_975, z_power: float = Z_80) -> DataFrame:
    """Baseline of views per user before the test and the sample size per relative lift.

    One pass over the history: per user, the distinct view event ids (so
    redelivered copies count once and a user without views gets 0).  The
    users first seen before the test are exactly the users of the history,
    so their count also gives the daily inflow of new users.
    """
    history = events.filter(F.col("ts") < F.lit(test_start))
    per_user = history.groupBy("user_id").agg(
        F.count_distinct(F.when(F.col("event") == "view", F.col("event_id"))).alias("y"))
    days = (test_start.date() - history_start).days
    base = (per_user.agg(F.count("*").alias("n_hist"), F.avg("y").alias("mean"), F.var_samp("y").alias("var"))
            .withColumn("new_per_day", F.col("n_hist") / F.lit(float(days))))
    lift_rows = base.sparkSession.createDataFrame([(float(x),) for x in lifts], "mde double")
    z2 = (z_alpha + z_power) ** 2
    d = F.col("mde") * F.col("mean")
    n = F.ceil(F.try_divide(F.lit(z2) * 2 * F.col("var"), d * d))
    return (with_scalars(lift_rows, base)
            .select("mde", "n_hist", "mean", "var", "new_per_day", n.cast("long").alias("n_per_group"))
            .withColumn("days", F.ceil(F.try_divide(2 * F.col("n_per_group"), F.col("new_per_day"))).cast("long")))


def feed_ab_design(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline views per user and users/days needed per detectable lift."""
    return ab_design_from(_raw(spark, tables))


def ab_design_rate_from(events: DataFrame, test_start: dt.datetime = TEST_START,
                        history_start: dt.date = HISTORY_START, lifts: Sequence[float] = DESIGN_LIFTS,
                        z_alpha: float = Z_975, z_power: float = Z_80) -> DataFrame:
    """Share of users who like or share before the test, and the sample size per relative lift of it."""
    per_user = events.filter(F.col("ts") < F.lit(test_start)).groupBy("user_id").agg(
        F.coalesce(F.bool_or(F.col("event").isin("like", "share")), F.lit(False)).alias("goal"))
    days = (test_start.date() - history_start).days
    base = per_user.agg(F.count("*").alias("n_hist"), F.avg(F.col("goal").cast("int")).alias("rate"))
    lift_rows = base.sparkSession.createDataFrame([(float(x),) for x in lifts], "mde double")
    rate, target, d = F.col("rate"), F.col("target"), F.col("mde") * F.col("rate")
    spread = rate * (1 - rate) + target * (1 - target)
    n = F.when(target <= 1, F.ceil(F.try_divide(F.lit((z_alpha + z_power) ** 2) * spread, d * d)))
    return (with_scalars(lift_rows, base).withColumn("target", rate + d)
            .select("mde", "n_hist", "rate", "target", (F.col("n_hist") / F.lit(float(days))).alias("new_per_day"),
                    n.cast("long").alias("n_per_group"))
            .withColumn("days", F.ceil(F.try_divide(2 * F.col("n_per_group"), F.col("new_per_day"))).cast("long")))


def feed_ab_design_rate(spark: SparkSession, tables: str) -> DataFrame:
    """Users and days needed to detect a lift in the share of users who like or share."""
    return ab_design_rate_from(_raw(spark, tables))


# --------------------------------------------------------- units and checks

def test_exposure(events: DataFrame, test_name: str = TEST_NAME) -> DataFrame:
    """Per user of the test: seen in A, seen in B, and the smallest device of its test events."""
    grp = norm_group()
    tagged = events.filter((F.col("test_name") == F.lit(test_name)) & grp.isNotNull())
    return tagged.groupBy("user_id").agg(
        F.bool_or(grp == "A").alias("in_a"), F.bool_or(grp == "B").alias("in_b"),
        F.min("device").alias("device"))


def test_units(events: DataFrame, test_name: str = TEST_NAME) -> DataFrame:
    """Users seen in exactly one of the groups A and B, with their group and device."""
    exp = test_exposure(events, test_name)
    return (exp.filter(F.col("in_a") != F.col("in_b"))
            .select("user_id", F.when(F.col("in_a"), F.lit("A")).otherwise(F.lit("B")).alias("grp"), "device"))


def ab_validity_from(events: DataFrame, test_name: str = TEST_NAME, alpha_srm: float = 0.001) -> DataFrame:
    """Users in both groups and a chi-square test of the planned 50/50 split (sample ratio mismatch)."""
    exp = test_exposure(events, test_name)
    counts = exp.agg(
        F.count_if(F.col("in_a") & ~F.col("in_b")).alias("users_a"),
        F.count_if(F.col("in_b") & ~F.col("in_a")).alias("users_b"),
        F.count_if(F.col("in_a") & F.col("in_b")).alias("users_both"))
    expected = (F.col("users_a") + F.col("users_b")) / 2.0
    chi2 = F.when(expected > 0, (F.pow(F.col("users_a") - expected, 2) + F.pow(F.col("users_b") - expected, 2))
                  / expected)
    out = counts.withColumn("chi2", chi2).withColumn("p_value", chi2_p_1df(F.col("chi2")))
    return out.withColumn("srm", F.col("p_value") < F.lit(alpha_srm))


def feed_ab_validity(spark: SparkSession, tables: str) -> DataFrame:
    """Sample ratio and cross-group contamination check of the recsys_v2 test (repeats cannot change it)."""
    return ab_validity_from(_raw(spark, tables))


def proportion_readout_from(units: DataFrame, outcome: DataFrame, z_alpha: float = Z_975) -> DataFrame:
    """Two-proportion comparison of B against A: pooled z, two-sided p and unpooled interval.

    ``units`` has (user_id, grp); ``outcome`` lists converting user ids.
    """
    conv = outcome.select("user_id").distinct().withColumn("x", F.lit(1))
    joined = units.join(conv, "user_id", "left")
    agg = joined.agg(
        F.count_if(F.col("grp") == "A").alias("n_a"), F.count_if((F.col("grp") == "A") & F.col("x").isNotNull()).alias("x_a"),
        F.count_if(F.col("grp") == "B").alias("n_b"), F.count_if((F.col("grp") == "B") & F.col("x").isNotNull()).alias("x_b"))
    ok = (F.col("n_a") > 0) & (F.col("n_b") > 0)
    p_a = F.when(ok, F.col("x_a") / F.col("n_a"))
    p_b = F.when(ok, F.col("x_b") / F.col("n_b"))
    out = agg.withColumn("p_a", p_a).withColumn("p_b", p_b).withColumn("diff", F.col("p_b") - F.col("p_a"))
    pooled = (F.col("x_a") + F.col("x_b")) / (F.col("n_a") + F.col("n_b"))
    se_pooled = F.sqrt(pooled * (1 - pooled) * (1 / F.col("n_a") + 1 / F.col("n_b")))
    se = F.sqrt(F.col("p_a") * (1 - F.col("p_a")) / F.col("n_a") + F.col("p_b") * (1 - F.col("p_b")) / F.col("n_b"))
    out = (out.withColumn("lift", F.when(F.col("p_a") != 0, F.col("diff") / F.col("p_a")))
           .withColumn("z", F.when(ok & (se_pooled > 0), F.col("diff") / se_pooled))
           .withColumn("ci_low", F.col("diff") - F.lit(z_alpha) * se)
           .withColumn("ci_high", F.col("diff") + F.lit(z_alpha) * se))
    return out.withColumn("p_value", normal_p_two_sided(F.col("z"))).select(
        "n_a", "x_a", "n_b", "x_b", "p_a", "p_b", "diff", "lift", "z", "p_value", "ci_low", "ci_high")


def feed_ab_proportion_readout(spark: SparkSession, tables: str) -> DataFrame:
    """Share of test users who liked or shared, B against A, with a pooled z-test."""
    events = _raw(spark, tables)
    outcome = events.filter(F.col("event").isin("like", "share") & (F.col("ts") >= F.lit(TEST_START)))
    return proportion_readout_from(test_units(events), outcome)


def mean_readout_from(units: DataFrame, metric: DataFrame, segment: str = "device") -> DataFrame:
    """Welch's t-test of the mean metric, B against A, overall ('all') and per segment value.

    ``units`` has (user_id, grp, segment); ``metric`` has (user_id, y); a
    unit without a metric row has y = 0.
    """
    y = units.join(metric, "user_id", "left").withColumn("y", F.coalesce(F.col("y").cast("double"), F.lit(0.0)))
    # The grouping id tells the 'all' row from a NULL segment.
    per = y.groupingSets([[segment], []], segment).agg(F.grouping_id().alias("_gid"), *arm_moments("y"))
    both = per.select(F.when(F.col("_gid") == 1, F.lit("all")).otherwise(F.col(segment)).alias("segment"), *ARM_MOMENTS)
    return with_welch_test(both, "segment")


ARM_MOMENTS = ("n_a", "n_b", "mean_a", "mean_b", "var_a", "var_b")


def arm_moments(metric: str) -> list[F.Column]:
    """``ARM_MOMENTS`` of a metric: both arms in one aggregation, so units and metric are computed once."""
    arms = [F.when(F.col("grp") == arm, F.col(metric)) for arm in "AB"]
    found = [measure(arm) for measure in (F.count, F.avg, F.var_samp) for arm in arms]
    return [value.alias(name) for value, name in zip(found, ARM_MOMENTS)]


def with_welch_test(both: DataFrame, *keys: str) -> DataFrame:
    """``ARM_MOMENTS`` rows to Welch's t-test of B against A; without a valid test t, df and p_value are NULL."""
    sa, sb = F.col("var_a") / F.col("n_a"), F.col("var_b") / F.col("n_b")
    valid = (F.col("n_a") >= 2) & (F.col("n_b") >= 2) & ~((F.col("var_a") == 0) & (F.col("var_b") == 0))
    diff = F.col("mean_b") - F.col("mean_a")
    t = F.when(valid, diff / F.sqrt(sa + sb))
    df = F.when(valid, F.pow(sa + sb, 2) / (F.pow(sa, 2) / (F.col("n_a") - 1) + F.pow(sb, 2) / (F.col("n_b") - 1)))
    out = both.select(*keys, "n_a", "n_b", "mean_a", "mean_b", diff.alias("diff"), t.alias("t"), df.alias("df"))
    return out.withColumn("p_value", student_t_p_two_sided(F.col("t"), F.col("df")))


def feed_ab_mean_readout(spark: SparkSession, tables: str) -> DataFrame:
    """Views per test user, B against A, by Welch's t-test overall and per device."""
    events = _raw(spark, tables)
    views = (distinct_events(events.filter((F.col("event") == "view") & (F.col("ts") >= F.lit(TEST_START))))
             .groupBy("user_id").agg(F.count("*").alias("y")))
    return mean_readout_from(test_units(events), views)


def ab_report_from(events: DataFrame, test_start: dt.datetime = TEST_START, alpha: float = 0.05,
                   alpha_srm: float = 0.001) -> DataFrame:
    """Verdict per metric of the test: four user metrics, B against A, corrected for testing several.

    ``events`` may hold redelivered events.  A metric without a valid test,
    or whose adjusted p-value is not below ``alpha``, is unclear; where the
    groups are not split as planned, every metric is invalid.
    """
    kinds = {"views": ["view"], "reactions": ["like", "share", "comment"], "shares": ["share"]}
    during = distinct_events(events.filter(F.col("ts") >= F.lit(test_start)).select("event_id", "user_id", "event", "ts"))
    per_day = during.groupBy("user_id", F.to_date("ts").alias("day")).agg(
        *(F.count_if(F.col("event").isin(of)).alias(name) for name, of in kinds.items()))
    per_user = per_day.groupBy("user_id").agg(
        F.sum("views").alias("views"), F.sum("reactions").alias("reactions"), F.count("*").alias("active_days"),
        F.max((F.col("shares") > 0).cast("int")).alias("sharer"))
    metrics = "views", "reactions", "active_days", "sharer"
    users = test_units(events).join(per_user, "user_id", "left").select(
        "grp", *(F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in metrics))
    figures = users.agg(*(F.struct(*arm_moments(m)).alias(m) for m in metrics))
    by_metric = F.create_map(*(x for m in metrics for x in (F.lit(m), F.col(m))))
    rows = figures.select(F.explode(by_metric).alias("metric", "figures")).select("metric", "figures.*")
    tested = holm_adjusted(with_welch_test(rows, "metric"), "p_value", "p_holm")
    split = ab_validity_from(events).select(F.coalesce(F.col("p_value") >= alpha_srm, F.lit(False)).alias("split_ok"))
    verdict = (F.when(~F.col("split_ok"), "invalid").when(F.coalesce(F.col("p_holm") >= alpha, F.lit(True)), "unclear")
               .when(F.col("diff") > 0, "better").otherwise("worse"))
    return with_scalars(tested, split).select("metric", "n_a", "n_b", "mean_a", "mean_b", "diff", "p_value", "p_holm",
                                              "split_ok", verdict.alias("verdict"))


def feed_ab_report(spark: SparkSession, tables: str) -> DataFrame:
    """Full report of the recsys_v2 test: split, four metrics and a verdict for each."""
    return ab_report_from(_raw(spark, tables))


def retention_by_group_from(events: DataFrame, horizon: int = RETENTION_DAYS, log_end: dt.date = LOG_END,
                            test_name: str = TEST_NAME) -> DataFrame:
    """Day-N return rate of test users per group, counted from each user's first test day.

    Units are the users seen in exactly one group; day 0 is the calendar day
    of a unit's first test event, and a unit counts as retained on day N if
    it has any event N calendar days later.  Only units whose whole horizon
    (days 0 to ``horizon`` - 1) lies on or before ``log_end`` are counted, so
    late cohorts do not look less loyal.  Activity is reduced to distinct
    (user, day) pairs before the join, so a heavy user adds at most one row
    per day.  Output: grp, age, users, retained, retention.
    """
    grp = norm_group()
    tagged = events.filter((F.col("test_name") == F.lit(test_name)) & grp.isNotNull())
    per_user = tagged.groupBy("user_id").agg(
        F.bool_or(grp == "A").alias("in_a"), F.bool_or(grp == "B").alias("in_b"),
        F.min(F.to_date("ts")).alias("day0"))
    units = (per_user.filter((F.col("in_a") != F.col("in_b"))
                             & (F.date_add("day0", horizon - 1) <= F.lit(log_end)))
             .select("user_id", F.when(F.col("in_a"), F.lit("A")).otherwise(F.lit("B")).alias("grp"), "day0"))
    units = materialize(units)
    days = events.select("user_id", F.to_date("ts").alias("day")).distinct()
    retained = (days.join(units, "user_id")
                .withColumn("age", F.datediff("day", "day0"))
                .filter(F.col("age").between(0, horizon - 1))
                .groupBy("grp", "age").agg(F.count("*").alias("retained")))
    sizes = units.groupBy("grp").agg(F.count("*").alias("users"))
    out = fill_spine(age_spine(sizes, horizon), retained, ["grp", "age"], ["retained"])
    return out.select("grp", F.col("age").cast("int").alias("age"), "users", "retained",
                      (F.col("retained") / F.col("users")).alias("retention"))


def feed_retention_by_group(spark: SparkSession, tables: str) -> DataFrame:
    """Day 0 to 6 return rates of recsys_v2 test users, group A against group B."""
    return retention_by_group_from(_raw(spark, tables))


def engagement_conversion_from(events: DataFrame, grain: str = "day") -> DataFrame:
    """Per period and device: active users, users who liked, shared or commented, and their share."""
    goal = F.col("event").isin("like", "share", "comment")
    return period_conversion(events, "user_id", "ts", goal, grain, ["device"])


def feed_engagement_conversion(spark: SparkSession, tables: str) -> DataFrame:
    """Daily share of active feed users who engaged with a post (like, share or comment), per device."""
    return engagement_conversion_from(_raw(spark, tables))
