"""Workstation analyses: sampling gaps, holder history and CPU load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskhours.functions import measures
from deskhours.functions.arithmetic import rounded_div
from deskhours.operators.activity import filter_attributed, filter_timestamped, with_day
from deskhours.operators.timeline import find_gaps, find_value_runs
from deskhours.rules import DEFAULT_RULES, Rules
from deskhours.workspace import materialize


def _drop_null_workstations(log: DataFrame) -> DataFrame:
    return log.filter(F.col("workstation").isNotNull())


def find_sampling_gaps(log: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Find gaps of at least one missing sample within each workstation-day."""
    samples = with_day(filter_timestamped(_drop_null_workstations(log)))
    missed_samples = rounded_div(F.col("pause_seconds"), rules.sample_seconds) - 1
    return (
        find_gaps(samples, ["workstation", "day"], rules.missed_sample_seconds)
        .filter(F.col("pause_end").isNotNull())
        .select(
            "workstation",
            F.col("pause_start").alias("gap_start"),
            F.col("pause_end").alias("gap_end"),
            F.col("pause_seconds").alias("gap_seconds"),
            missed_samples.alias("missed_samples"),
        )
    )


def build_holder_history(log: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each workstation's user; current rows have null ``valid_to``.

    Timestamp ties go to the lowest username. On most days a workstation has a single user, so the
    first and last samples are sufficient. Only days with multiple users are read in full.
    """
    workstation_day_keys = ["workstation", "day"]
    samples = with_day(filter_attributed(_drop_null_workstations(log)))
    endpoints = F.array(F.min("datetime"), F.max("datetime")).alias("ends")
    visits = materialize(
        samples.groupBy(*workstation_day_keys, "username").agg(endpoints), "visits"
    )
    shared_days = (
        visits.groupBy(*workstation_day_keys).count().filter(F.col("count") > 1)
    )
    shared_day_samples = samples.join(
        materialize(shared_days, "shared-days"), workstation_day_keys, "semi"
    )
    observations = (
        visits.select("workstation", "username", F.explode("ends").alias("datetime"))
        .unionByName(shared_day_samples.select("workstation", "username", "datetime"))
        .groupBy("workstation", "datetime")
        .agg(F.min("username").alias("username"), F.lit(1).alias("samples"))
    )
    return find_value_runs(observations, ["workstation"], "username").select(
        "workstation",
        F.col("first_seen").alias("valid_from"),
        "username",
        "last_seen",
        F.col("next_seen").alias("valid_to"),
    )


def compute_idle_cpu_load(
    file_samples: DataFrame, busy_cpu_pct: float = 25
) -> DataFrame:
    """Compute idle sample counts and mean CPU load with and without input, per workstation."""
    cpu, is_idle = F.col("cpu_pct"), F.col("is_quiet")
    return (
        _drop_null_workstations(file_samples)
        .filter(cpu.isNotNull())
        .withColumn("is_quiet", ~measures.is_active())
        .groupBy("workstation")
        .agg(
            F.count("*").alias("samples"),
            F.count_if(is_idle).alias("quiet_samples"),
            F.count_if(is_idle & (cpu >= busy_cpu_pct)).alias("busy_quiet_samples"),
            F.avg(F.when(~is_idle, cpu)).alias("mean_cpu_input"),
            F.avg(F.when(is_idle, cpu)).alias("mean_cpu_quiet"),
        )
    )
