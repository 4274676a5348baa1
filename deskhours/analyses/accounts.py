"""Account analyses: identity resolution, shared accounts and unauthorized account use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.functions import clock, measures
from deskhours.operators import graphs, leave, presence, roster
from deskhours.operators.activity import filter_attributed
from deskhours.operators.hours import daily_login_logout
from deskhours.operators.joins import join_skewed
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.workspace import materialize


def _with_resolved_person(
    df: DataFrame, links: DataFrame, shared_logins: Sequence[str]
) -> DataFrame:
    """Add ``person``, the minimum username in each account's connected component."""
    endpoints = [F.col("username"), F.col("other_username")]
    src_valid, dst_valid = (
        col.isNotNull() & ~col.isin(list(shared_logins)) for col in endpoints
    )
    edges = links.filter(src_valid & dst_valid).select(*endpoints)
    components = graphs.connected_components(edges).toDF("username", "person")
    return df.join(components, "username", "left").withColumn(
        "person", F.coalesce("person", "username")
    )


def resolve_persons(
    log: DataFrame, links: DataFrame, shared_logins: Sequence[str]
) -> DataFrame:
    """Return ``username, person, accounts`` for every username in ``log`` or ``links``.

    Links involving any of the ``shared_logins`` are ignored when grouping accounts.
    """
    linked_users = links.select(
        F.explode(F.array("username", "other_username")).alias("username")
    )
    usernames = log.select("username").unionByName(linked_users).dropna().distinct()
    mapping = _with_resolved_person(usernames, links, shared_logins)
    account_counts = mapping.groupBy("person").agg(F.count("*").alias("accounts"))
    return join_skewed(mapping, account_counts, ["person"]).select(
        "username", "person", "accounts"
    )


def compute_attendance_by_person(
    log: DataFrame,
    links: DataFrame,
    shared_logins: Sequence[str],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute hours, late days and leave per person across all of their linked accounts."""
    user_days = materialize(daily_login_logout(filter_attributed(log)), "user-days")
    resolved = _with_resolved_person(user_days, links, shared_logins)
    account_counts = resolved.groupBy("person").agg(
        F.count_distinct("username").alias("logins_used")
    )
    metrics = (
        resolved.groupBy("person", "day")
        .agg(F.min("login").alias("login"), F.max("logout").alias("logout"))
        .groupBy("person")
        .agg(
            measures.total_hours().alias("total_hours"),
            F.count_if(measures.is_late(measures.expected_arrival(rules))).alias(
                "late_count"
            ),
            F.count("*").alias("attended_days"),
        )
    )
    leave_count = leave.working_days(user_days).scalar() - F.col("attended_days")
    return account_counts.join(metrics, "person").select(
        "person",
        "logins_used",
        "total_hours",
        "late_count",
        leave_count.alias("leave_count"),
    )


def find_concurrent_logins(log: DataFrame) -> DataFrame:
    """Find user-days with activity on multiple workstations in the same five-minute slot.

    The log is aggregated to one slot bitmap per user-day and workstation. Only user-days with
    multiple workstations are exploded into individual slots.
    """
    user_day_keys = ["username", "day"]
    active_samples = log.filter(measures.is_active() & F.col("workstation").isNotNull())
    bitmaps = materialize(
        presence.daily_presence(active_samples, "workstation"), "desks"
    )
    candidate_days = bitmaps.groupBy(*user_day_keys).count().filter(F.col("count") > 1)
    peak_offset = (
        F.min_by("slot", F.struct(-F.col("workstations"), "slot"))
        * presence.SLOT_SECONDS
    )
    return (
        presence.explode_present_slots(
            join_skewed(bitmaps, candidate_days, user_day_keys, "semi")
        )
        .groupBy(*user_day_keys, "slot")
        .agg(F.count("*").alias("workstations"))
        .filter(F.col("workstations") > 1)
        .groupBy(*user_day_keys)
        .agg(
            F.count("*").alias("shared_slots"),
            F.max("workstations").alias("peak_workstations"),
            clock.add_seconds(clock.midnight("day"), peak_offset).alias("peak_slot"),
        )
    )


def find_activity_outside_employment(
    log: DataFrame, employees: DataFrame, leave_requests: DataFrame
) -> DataFrame:
    """Find active user-days on which the account owner was unknown, not employed or on leave."""
    active_samples = filter_attributed(log).filter(measures.is_active())
    user_days = daily_login_logout(active_samples, F.count("*").alias("active_samples"))
    finding = (
        F.when(F.col("employee_id").isNull(), "not_on_roster")
        .when(roster.before_hire(), "before_hire")
        .when(roster.after_leaving(), "after_leaving")
        .when(F.col("on_leave"), "on_leave")
    )
    return (
        roster.with_leave(user_days.join(employees, "username", "left"), leave_requests)
        .select(
            "username",
            "day",
            finding.alias("finding"),
            "active_samples",
            F.col("login").alias("first_active"),
            F.col("logout").alias("last_active"),
        )
        .filter(F.col("finding").isNotNull())
    )


def find_accounts_exposed_to_leavers(log: DataFrame, employees: DataFrame) -> DataFrame:
    """Find accounts reachable via shared workstations from one used after its owner's termination.

    Returns ``username, hops, nearest_source``.
    """
    usage = materialize(
        log.filter(F.col("username") != "")
        .groupBy(F.col("username").alias("node"), F.col("workstation").alias("place"))
        .agg(clock.day_of(F.max("datetime")).alias("day")),
        "workstation-users",
    )
    owners = employees.select(F.col("username").alias("node"), "left_on")
    sources = (
        usage.join(owners, "node")
        .filter(roster.after_leaving())
        .select("node")
        .distinct()
    )
    reachable = graphs.nearest_sources(usage.select("node", "place").dropna(), sources)
    return reachable.toDF("username", "hops", "nearest_source")
