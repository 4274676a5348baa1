"""Attendance analyses by team, department, site and reporting line.

The log is aggregated to one row per user before it is joined to the roster, so high-volume users
do not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.functions.arithmetic import zero_if_null
from deskhours.operators import presence
from deskhours.operators.graphs import descendant_totals
from deskhours.operators.joins import join_skewed
from deskhours.operators.ranking import with_rank_stats
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.workspace import materialize


def _day_count_aggs(rules: Rules) -> list[Column]:
    return [
        F.count("day").alias("attended_days"),
        F.count_if(measures.is_late(measures.expected_arrival(rules))).alias(
            "late_days"
        ),
    ]


def roll_up_by_org_level(
    user_days: DataFrame, employees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Roll up user-days to team (depth 3), department (2), site (1) and grand total (0) levels."""
    levels = ["site", "department", "team"]
    user_totals = user_days.groupBy("username").agg(
        *_day_count_aggs(rules),
        F.sum(measures.span_seconds()).alias("span_seconds"),
        F.sum("idle_samples").alias("idle_samples"),
    )
    agg_exprs = {
        "headcount": F.count("*"),
        "attended_days": zero_if_null(F.sum("attended_days")),
        "late_days": zero_if_null(F.sum("late_days")),
        "span_hours": zero_if_null(F.sum("span_seconds")) / clock.HOUR,
        "idle_samples": zero_if_null(F.sum("idle_samples")),
    }
    return (
        employees.join(user_totals, "username", "left")
        .rollup(*levels)
        .agg(
            (len(levels) - F.bit_count(F.grouping_id())).alias("depth"),
            *(expr.alias(name) for name, expr in agg_exprs.items()),
        )
        .select("depth", *levels, *agg_exprs)
    )


def rank_among_peers(user_days: DataFrame, employees: DataFrame) -> DataFrame:
    """Rank employees within their department by total time from login to logout."""
    spans = (
        user_days.groupBy("username")
        .agg(F.sum(measures.span_seconds()).alias("span_seconds"))
        .filter(F.col("span_seconds").isNotNull())
        .join(employees.select("employee_id", "username", "department"), "username")
    )
    spans = materialize(spans, "spans")
    return with_rank_stats(spans, ["department"], "span_seconds", clock.HOUR).select(
        "employee_id",
        "department",
        "span_seconds",
        "place",
        (F.col("below") / F.col("peers")).alias("share_below"),
        F.col("median").alias("peer_median_seconds"),
    )


def aggregate_by_manager(
    logins: DataFrame, employees: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count each employee's direct and indirect reports and those reports' attended and late days.

    A manager who is not on the roster is treated as null. Employees in a reporting cycle are not
    counted as their own reports, and ``depth`` is null if a reporting line leads into a cycle.
    """
    parent_ids = employees.select(F.col("employee_id").alias("parent"))
    nodes = (
        employees.join(parent_ids, F.col("manager_id") == F.col("parent"), "left")
        .join(
            logins.groupBy("username").agg(*_day_count_aggs(rules)), "username", "left"
        )
        .select(
            F.col("employee_id").alias("node"),
            "parent",
            F.lit(1).cast("long").alias("all_reports"),
            zero_if_null("attended_days").alias("attended_days"),
            zero_if_null("late_days").alias("late_days"),
        )
    )
    metric_cols = ["all_reports", "attended_days", "late_days"]
    direct_report_counts = (
        employees.filter(F.col("manager_id") != F.col("employee_id"))
        .groupBy(F.col("manager_id").alias("node"))
        .agg(F.count("*").alias("direct_reports"))
    )
    return (
        descendant_totals(nodes, metric_cols)
        .join(direct_report_counts, "node", "left")
        .select(
            F.col("node").alias("employee_id"),
            "depth",
            zero_if_null("direct_reports").alias("direct_reports"),
            *metric_cols,
        )
    )


def compute_team_overlap(log: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute how much each team member's time at work overlaps with that of their teammates.

    ``alone_minutes`` is the time with no teammate present, and ``mean_overlap_minutes`` is the
    average overlap per teammate. Both are derived from the team's headcount per slot, so the cost
    is linear rather than quadratic in team size.
    """
    members = employees.filter(F.col("team").isNotNull()).select(
        "employee_id", "username", "team"
    )
    bitmaps = presence.daily_presence(log).join(members, "username")
    overlap_counts = (
        presence.with_headcounts(bitmaps, "team")
        .select("employee_id", F.explode("headcounts").alias("headcount"))
        .withColumn("others", F.col("headcount") - 1)
        .groupBy("employee_id")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("others") == 0).alias("alone"),
            F.sum("others").alias("shared"),
        )
    )
    teammate_counts = members.groupBy("team").agg((F.count("*") - 1).alias("teammates"))

    def to_minutes(slot_count_col: str) -> Column:
        return zero_if_null(slot_count_col) * presence.SLOT_MINUTES

    return (
        join_skewed(members, teammate_counts, ["team"])
        .join(overlap_counts, "employee_id", "left")
        .select(
            "employee_id",
            "team",
            "teammates",
            to_minutes("present").alias("present_minutes"),
            to_minutes("alone").alias("alone_minutes"),
            F.try_divide(to_minutes("shared"), "teammates").alias(
                "mean_overlap_minutes"
            ),
        )
    )
