"""Tests for column pruning, scans and shuffles in the physical plans."""

import re
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from deskhours.analyses import punctuality
from deskhours.operators import graphs, hours, idle
from deskhours.operators.joins import join_skewed
from deskhours.plans import catalogue
from deskhours.sources import tables
from deskhours.sources.day_table import DayPartitionedTable
from tests.support import make_df, make_log_df, sample, make_samples

TIME_COLUMNS = {"datetime", "username"}
ACTIVITY_COLUMNS = {*TIME_COLUMNS, "keyboard", "mouse"}


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet during a test."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_write(writer, *args, **kwargs):
        written_dfs.append(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return written_dfs


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("highest_idle_hours", ACTIVITY_COLUMNS, 5),
        ("highest_average_hours", ACTIVITY_COLUMNS, 5),
        ("lowest_average_hours", ACTIVITY_COLUMNS, 5),
        ("most_late_arrivals", TIME_COLUMNS, 3),
        ("average_late_hours", TIME_COLUMNS, 2),
        ("leave_count", TIME_COLUMNS, 4),
        ("daily_idle_hours", ACTIVITY_COLUMNS, 3),
        ("idle_runs", ACTIVITY_COLUMNS, 3),
        ("activity_flag", ACTIVITY_COLUMNS, 0),
    ],
)
def test_report_prunes_columns_and_avoids_joins_and_python_udfs(
    spark, awkward_dir, plan_of, name, columns, shuffles
):
    plan = plan_of(catalogue.get_queries()[name](spark, awkward_dir))

    assert scanned_columns(plan) == columns
    assert count_shuffles(plan) == shuffles
    assert not re.search("Join|Cartesian|Python|InArrow|InPandas", plan)


@pytest.mark.parametrize(
    "name",
    [
        "highest_average_hours",
        "idle_runs",
        "activity_sequence",
        "daily_activity_sequence",
        "daily_focus_time",
    ],
)
def test_idle_query_is_lazy_and_scans_log_once(
    spark, tmp_path, monkeypatch, plan_of, name
):
    # Use a deliberately corrupt file so that any Spark job reading the log fails.
    (tmp_path / "part-0.parquet").write_text("damaged")
    log_df = spark.read.schema(tables.SAMPLE_SCHEMA).parquet(str(tmp_path))
    monkeypatch.setattr(tables, "log", lambda *_: log_df)

    plan = plan_of(catalogue.get_queries()[name](spark, str(tmp_path)))

    assert plan.count("ReadSchema") == 1


@pytest.mark.parametrize("name", ["daily_idle_hours", "idle_runs"])
def test_sample_windows_are_partitioned_by_hour(spark, awkward_dir, plan_of, name):
    plan = plan_of(catalogue.get_queries()[name](spark, awkward_dir))

    partition_specs = re.findall(
        r"windowspecdefinition\(([^()]*)datetime#\d+ ASC", plan
    )
    assert partition_specs and all("hour#" in keys for keys in partition_specs)


def test_skewed_user_day_is_distributed_across_tasks(spark):
    """The log has three equal parts: one user-day, duplicates of one sample, and many users."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    log_df = session.range(0, 259_200, 1, 8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'kiosk' WHEN 1 THEN 'flood' ELSE string(id % 999) END AS username",
        "TIMESTAMP_NTZ '2024-01-01' + if(id % 3 = 1, 0, id DIV 3) * INTERVAL 1 SECOND AS datetime",
        "double(id DIV 3 % 10 = 0) AS keyboard",
        "0D AS mouse",
    )

    windowed_df = idle._with_running_inactive_count(log_df).select(
        "tally", F.spark_partition_id().alias("task")
    )
    task_sizes = (
        windowed_df.groupBy("task").agg(F.count("tally").alias("rows")).collect()
    )

    assert max(size.rows for size in task_sizes) < 86_400 / 4
    user_days = idle.user_days(log_df).where("username IN ('kiosk', 'flood')").collect()
    assert {day.username: day.idle_samples for day in user_days} == {
        "kiosk": 77_760,
        "flood": 77_760,
    }


@pytest.mark.parametrize(
    "name", ["work_sessions", "shift_lateness", "department_peer_ranking"]
)
def test_analysis_scans_log_once_across_all_steps(
    spark, awkward_dir, plan_of, written, name
):
    result_df = catalogue.get_queries()[name](spark, awkward_dir)

    plans = "".join(map(plan_of, [*written, result_df]))
    assert len(re.findall("ReadSchema: struct<datetime:", plans)) == 1


def test_peer_ranking_windows_are_partitioned_by_value_band(
    spark, awkward_dir, plan_of
):
    plan = plan_of(
        catalogue.get_queries()["department_peer_ranking"](spark, awkward_dir)
    )

    partition_specs = re.findall(
        r"windowspecdefinition\(([^()]*)span_seconds#\w+ ASC", plan
    )
    assert partition_specs and all("value_band#" in keys for keys in partition_specs)


def test_deduplication_shuffles_log_once(spark, awkward_dir, plan_of, written):
    catalogue.get_queries()["log_deduplication"](spark, awkward_dir)

    assert sum(count_shuffles(plan_of(df)) for df in written) == 1


@pytest.mark.parametrize(("starts", "kept"), [([540], 2), ([540, 547], 3)])
def test_unaligned_shift_start_adds_one_candidate_login_per_day(spark, starts, kept):
    log_df = make_log_df(spark, make_samples("ann", "2024-01-01", "1" * 288))
    assignments_df = make_df(spark, [(start,) for start in starts], "start_minute int")

    assert (
        punctuality.get_candidate_logins(log_df, assignments_df, early_hours=4).count()
        == kept
    )


def test_new_day_partitions_are_written_once(spark, tmp_path, written):
    table = DayPartitionedTable(spark, str(tmp_path))

    for day in (1, 2):
        table.revise(
            make_df(spark, [(date(2024, 1, day), 1)], "day date, samples long")
        )

    assert len(written) == table.read().count() == 2


def test_graph_search_writes_each_node_once(spark, monkeypatch):
    chain = [(node, place) for node in range(4) for place in (node, node + 1)]
    row_counts, original_store = [], graphs.store
    monkeypatch.setattr(
        graphs,
        "store",
        lambda *args: row_counts.append(args[0].count()) or original_store(*args),
    )

    memberships_df = make_df(spark, chain, "node int, place int")
    graphs.nearest_sources(memberships_df, make_df(spark, [(0,)], "node int"))

    assert row_counts == [1, 1, 1, 1, 0]


def test_username_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of):
    totals_df = hours.total_hours(
        hours.daily_login_logout(tables.log(spark, awkward_dir))
    )

    assert "EqualTo(username,ann)" in plan_of(totals_df.where("username = 'ann'"))


@pytest.mark.parametrize("how", ["inner", "left", "semi"])
def test_skewed_key_is_split_when_joined_with_own_aggregate(spark, how):
    """Lower the size thresholds so that a small join is planned like a large one."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    join_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    skewed_df = session.range(0, 90_000, 1, 10).select(
        join_key.alias("key"), F.xxhash64("id")
    )

    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"], how)

    rows_per_task = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert rows_per_task.total() == 90_000
    assert max(rows_per_task.values()) < 9_000
