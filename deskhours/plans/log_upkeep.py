"""Data quality checks and maintenance jobs for the activity log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskhours.analyses import quality
from deskhours.jobs import history, upkeep
from deskhours.plans import fragments as sql
from deskhours.sources import csv_log, tables
from deskhours.sources.ranges import compute_load_cutoffs
from deskhours.sources.stored_log import live_samples, store_log
from deskhours.workspace import new_folder_path

RETENTION_CUTOFF = datetime(2024, 3, 4)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, malformed and duplicate lines per CSV file.

    Helps identify faulty collectors and retried uploads.
    """
    return quality.audit_files(tables.read_file_lines(spark, data_dir))


CSV_FILE_AUDIT_SQL = f"""
SELECT file_name,
       count(*) FILTER (class = 1) AS skipped_lines, count(*) FILTER (class = 2) AS misshapen_lines,
       count(*) FILTER (class = 3) AS bad_time_lines,
       count(*) FILTER (class = 4) AS bad_counter_lines, count(*) FILTER (class = 5) AS good_lines,
       count(*) FILTER (class = 5 AND occurrence > 1) AS copied_lines,
       min(datetime) FILTER (class = 5) AS first_sample,
       max(datetime) FILTER (class = 5) AS last_sample
FROM (
    SELECT *, row_number() OVER (PARTITION BY line_text ORDER BY file_name, line_no) AS occurrence,
           CASE WHEN is_skipped THEN 1 WHEN NOT is_whole THEN 2 WHEN datetime IS NULL THEN 3
                WHEN NOT is_readable THEN 4 ELSE 5 END AS class
    FROM {sql.CSV_LINES}
)
GROUP BY file_name
"""


def log_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues that would distort the reports, per ingestion date."""
    return quality.profile_log(tables.log(spark, data_dir))


LOG_QUALITY_PROFILE_SQL = """
SELECT received_at::DATE AS received_on, count(*) AS samples,
       count(*) FILTER (datetime IS NULL) AS undated,
       count(*) FILTER (coalesce(username, '') = '') AS unnamed,
       count(*) FILTER (username LIKE ' %' OR username LIKE '% ') AS padded_names,
       count(*) FILTER (keyboard IS NULL OR mouse IS NULL) AS missing_counters,
       count(*) FILTER (keyboard < 0 OR mouse < 0) AS negative_counters,
       count(*) FILTER (datetime > received_at) AS future_dated,
       count(*) FILTER (received_at > datetime + INTERVAL 24 HOUR) AS delayed,
       count(*) - count(DISTINCT s) AS surplus_copies
FROM activity_samples s GROUP BY 1
"""


def username_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find usernames that differ only in case, surrounding spaces or Unicode normalisation.

    The reports treat these variants as separate users.
    """
    return quality.name_variants(tables.log(spark, data_dir))


USERNAME_VARIANTS_SQL = """
SELECT *, rank() OVER (PARTITION BY normal_name ORDER BY samples DESC, username) = 1 AS is_main
FROM (
    SELECT username, nfc_normalize(lower(trim(username, ' '))) AS normal_name, count(*) AS samples
    FROM activity_samples GROUP BY username
)
WHERE normal_name <> ''
QUALIFY count(*) OVER (PARTITION BY normal_name) > 1
"""


def workstation_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fast or reset clocks per workstation and ingestion date.

    These faults cause spurious late arrivals and leave days in the reports.
    """
    return quality.clock_faults(tables.log(spark, data_dir))


WORKSTATION_CLOCK_FAULTS_SQL = f"""
SELECT workstation, received_at::DATE AS received_on, count(*) AS samples,
       count(*) FILTER (ahead > 60) AS fast_samples,
       max(ahead) FILTER (ahead > 60) AS ahead_seconds,
       count(*) FILTER (received_at > datetime + INTERVAL 365 DAY) AS reset_samples
FROM (
    SELECT *, {sql.epoch_seconds("datetime")} - {sql.epoch_seconds("received_at")} AS ahead
    FROM activity_samples WHERE workstation IS NOT NULL AND datetime IS NOT NULL
)
GROUP BY 1, 2 HAVING fast_samples > 0 OR reset_samples > 0
"""


def unnamed_sample_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples with no username per workstation-day and infer the user if unambiguous."""
    return quality.attribute_unnamed(tables.log(spark, data_dir))


UNNAMED_SAMPLE_ATTRIBUTION_SQL = """
SELECT workstation, day, unnamed_samples, len(logins) AS logins_seen,
       CASE WHEN len(logins) = 1 THEN logins[1] END AS username
FROM (
    SELECT workstation, datetime::DATE AS day,
           count(*) FILTER (coalesce(username, '') = '') AS unnamed_samples,
           coalesce(list(DISTINCT username) FILTER (username <> ''), []) AS logins
    FROM activity_samples WHERE workstation IS NOT NULL AND datetime IS NOT NULL GROUP BY 1, 2
)
WHERE unnamed_samples > 0
"""


def log_forms_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV log with the database log and return missing or mismatched samples."""
    csv_samples = csv_log.intact_samples(tables.read_file_lines(spark, data_dir))
    return quality.reconcile_forms(tables.log(spark, data_dir), csv_samples)


LOG_FORMS_RECONCILIATION_SQL = f"""
WITH lines AS {sql.VALID_CSV_SAMPLES},
files AS (
    SELECT username, workstation, datetime, list_sort(list(DISTINCT [keyboard, mouse])) AS counters
    FROM lines GROUP BY ALL
),
logged AS (
    SELECT username, workstation, datetime, list_sort(list(DISTINCT [keyboard, mouse])) AS counters
    FROM activity_samples WHERE datetime::DATE IN (SELECT datetime::DATE FROM lines) GROUP BY ALL
)
SELECT username, workstation, datetime,
       CASE WHEN logged.counters IS NULL THEN 'only_in_files'
            WHEN files.counters IS NULL THEN 'only_in_table' ELSE 'counters_differ' END AS finding
FROM files FULL JOIN logged USING (username, workstation, datetime)
WHERE files.counters IS DISTINCT FROM logged.counters AND username <> '' AND workstation <> ''
"""


def approx_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ingestion latency, to decide how long reports and streams wait for late data."""
    return quality.delivery_delays(tables.log(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the usernames, workstations and applications that account for over 1% of the log."""
    return quality.heavy_hitters(tables.log(spark, data_dir))


def log_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the log so that duplicates do not inflate idle runs."""
    output_dir = new_folder_path(spark, "deduplicated")
    log = tables.log(spark, data_dir)
    log_table = upkeep.deduplicate_log(
        log, f"{output_dir}/log", f"{output_dir}/undated"
    )
    return log_table.read().drop("day", "correction")


LOG_DEDUPLICATION_SQL = f"SELECT * FROM {sql.latest_versions()}"


def apply_sample_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the log, merge the change feed into it and return the corrected log."""
    log_table = store_log(tables.log(spark, data_dir), new_folder_path(spark, "log"))
    upkeep.apply_corrections(log_table, tables.corrections(spark, data_dir))
    is_corrected = F.col("correction").isNotNull().alias("corrected")
    return live_samples(log_table.read()).select(
        "datetime", "username", "workstation", "keyboard", "mouse", is_corrected
    )


APPLY_SAMPLE_CORRECTIONS_SQL = f"SELECT * FROM {sql.CORRECTED_LOG}"


def corrected_days_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new login, logout and idle time of user-days changed by corrections."""
    return quality.restated_days(
        tables.log(spark, data_dir), tables.corrections(spark, data_dir)
    )


CORRECTED_DAYS_RESTATEMENT_SQL = f"""
SELECT username, day, o.login AS old_login, n.login AS new_login, o.logout AS old_logout,
       n.logout AS new_logout, o.idle_samples AS old_idle_samples,
       n.idle_samples AS new_idle_samples
FROM {sql.USER_DAYS} o FULL JOIN {sql.user_days(sql.CORRECTED_LOG)} n USING (username, day)
WHERE username IS NOT NULL AND day IS NOT NULL
  AND (o.login, o.logout, o.idle_samples) IS DISTINCT FROM (n.login, n.logout, n.idle_samples)
"""


def log_backfill_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the log, backfill missing samples from CSV and return the inserted rows."""
    log_table = store_log(tables.log(spark, data_dir), new_folder_path(spark, "log"))
    csv_samples = csv_log.intact_samples(tables.read_file_lines(spark, data_dir))
    return upkeep.backfill_from_files(log_table, csv_samples)


LOG_BACKFILL_FROM_FILES_SQL = f"""
SELECT username, workstation, datetime, keyboard, mouse, application, file_name
FROM {sql.VALID_CSV_SAMPLES} ANTI JOIN activity_samples USING (username, workstation, datetime)
WHERE username IS NOT NULL AND workstation IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY username, workstation, datetime ORDER BY file_name, line_no
) = 1
"""


def incremental_daily_summary(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Load the user-day table incrementally, updating days affected by late-arriving samples."""
    log = tables.log(spark, data_dir)
    path = new_folder_path(spark, "daily-summary")
    for cutoff in compute_load_cutoffs(log, loads):
        summary_table = history.load_daily_summary(log, path, cutoff)
    return summary_table.read()


INCREMENTAL_DAILY_SUMMARY_SQL = f"""
SELECT username, day, login, logout, samples, idle_samples FROM {sql.USER_DAYS}
WHERE day IS NOT NULL
"""


def log_retention_rollup(
    spark: SparkSession, data_dir: str, cutoff: datetime = RETENTION_CUTOFF
) -> DataFrame:
    """Write the log with expired samples replaced by hourly rollups, and return the rollups."""
    log_path = tables.table_path(data_dir, "activity_samples")
    rollup = upkeep.enforce_retention(
        spark, log_path, cutoff, new_folder_path(spark, "retention")
    )
    return rollup.read().drop("day")


LOG_RETENTION_ROLLUP_SQL = f"""
SELECT username, date_trunc('hour', datetime) AS hour_start, count(*) AS samples,
       count(*) FILTER ({sql.ACTIVE}) AS active_samples,
       min(datetime) AS first_sample, max(datetime) AS last_sample
FROM activity_samples WHERE datetime < TIMESTAMP '{RETENTION_CUTOFF}' GROUP BY 1, 2
"""
