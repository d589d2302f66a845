"""Machine history analytics: status transitions, runs, status periods and derived metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftloom.analytics.state import (
    MACHINE_KEY,
    SITE_KEY,
    PlantHistory,
    get_current_machines,
    get_site_planning_time,
)
from shiftloom.functions.times import (
    elapsed_minutes,
    count_minute_boundaries,
    seconds_between,
)
from shiftloom.operators.combine import join_lookup, union_by_name
from shiftloom.operators.ordered import (
    collapse_consecutive,
    with_previous,
    with_running_sum,
)
from shiftloom.operators.selection import EVENT_ORDER, get_latest_per_key
from shiftloom.storage.intermediate import materialize

SHIFT_MINUTES = 480

# Status transitions expected from a machine that operates and reports correctly.
VALID_TRANSITIONS = (
    ("idle", "running"),
    ("running", "idle"),
    ("running", "down"),
    ("down", "idle"),
)

CAN_END_RUN = "status IN ('idle', 'down')"
ENDS_RUN = f"prev_status = 'running' AND {CAN_END_RUN}"


def get_status_transitions(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Pair each event with the previous one and flag transitions outside the normal cycle.

    Duplicate rows count once. ``extra_columns`` are kept from both events.
    """
    paired = with_previous(
        history.select(
            "seq", *MACHINE_KEY, "status", "type", "event_time", *extra_columns
        ),
        MACHINE_KEY,
        EVENT_ORDER,
        prev_time="event_time",
        prev_status="status",
        prev_type="type",
        **{f"prev_{name}": name for name in extra_columns},
    )
    is_valid_transition = " OR ".join(
        f"(prev_status = '{from_status}' AND status = '{to_status}')"
        for from_status, to_status in VALID_TRANSITIONS
    )
    in_cycle = F.expr(f"IF(prev_status IS NULL, NULL, {is_valid_transition})")
    return paired.drop("type").withColumn("in_cycle", in_cycle)


def to_runs(transitions: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert :func:`get_status_transitions` rows to runs. Only the start event has the type."""
    return transitions.select(
        "seq",
        *MACHINE_KEY,
        F.expr("prev_type AS type"),
        F.expr("prev_time AS started_at"),
        F.expr("event_time AS ended_at"),
        count_minute_boundaries("prev_time", "event_time").alias("duration_minutes"),
        F.expr("int(status = 'down') AS ended_in_breakdown"),
        *extra_columns,
    )


def get_completed_runs(history: DataFrame) -> DataFrame:
    """Return one row per ``running`` event directly followed by ``idle`` or ``down``.

    A run is keyed by the ``seq`` of its end event. Both models train on this table.
    """
    return to_runs(get_status_transitions(history).filter(ENDS_RUN))


def build_machine_summary(history: DataFrame, with_outages: bool = False) -> DataFrame:
    """Materialize a summary of machine history for planning, using a single window pass.

    Each row is a machine's latest event per ``status``, ``type`` and ``run_type``, with the count
    (``runs``) and total ``minutes`` of the runs that those events ended. If ``with_outages`` is
    set, each outage start or end also gets its own row, with ``machines_down`` set to 1 or -1.
    """
    down_delta = (
        "int(status = 'down') - int(prev_status <=> 'down')" if with_outages else "0"
    )
    transitions = get_status_transitions(
        history.withColumn("sent_type", F.col("type")), "sent_type"
    ).select(
        *MACHINE_KEY,
        *EVENT_ORDER,
        "status",
        F.col("sent_type").alias("type"),
        F.expr(f"IF({ENDS_RUN}, prev_type, NULL) AS run_type"),
        F.when(
            F.expr(ENDS_RUN), count_minute_boundaries("prev_time", "event_time")
        ).alias("minutes"),
        F.expr(f"{down_delta} AS machines_down"),
        F.expr(f"IF({down_delta} = 0, NULL, seq) AS outage_seq"),
    )
    group_key = [
        *MACHINE_KEY,
        "status",
        "type",
        "run_type",
        "machines_down",
        "outage_seq",
    ]
    return materialize(
        get_latest_per_key(
            transitions, group_key, runs="count(minutes)", minutes="sum(minutes)"
        )
    )


def compute_run_stats_by_type(runs: DataFrame) -> DataFrame:
    """Compute mean duration and breakdown rate per type, which the models should converge to."""
    return runs.groupBy("type").agg(
        F.expr("count(*) AS runs"),
        F.expr("sum(ended_in_breakdown) AS breakdowns"),
        F.expr("avg(duration_minutes) AS mean_minutes"),
        F.expr("avg(ended_in_breakdown) AS breakdown_rate"),
    )


def compute_run_duration_quantiles(runs: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 durations per type using mergeable sketches (0.1% rank error)."""
    quantiles = F.expr(
        "percentile_approx(duration_minutes, array(0.5, 0.9, 0.99), 1000) AS q"
    )
    return (
        runs.groupBy("type")
        .agg(F.expr("count(*) AS runs"), quantiles)
        .selectExpr(
            "type",
            "runs",
            "q[0] AS p50_minutes",
            "q[1] AS p90_minutes",
            "q[2] AS p99_minutes",
        )
    )


def build_status_periods(history: DataFrame, *extra_columns: str) -> DataFrame:
    """Build contiguous status periods per machine. The current period has a null ``valid_to``.

    ``extra_columns`` are taken from the first event of each period.
    """
    events = history.select("seq", *MACHINE_KEY, "status", "event_time", *extra_columns)
    return collapse_consecutive(events, MACHINE_KEY, EVENT_ORDER, "status").selectExpr(
        "seq AS first_seq",
        *MACHINE_KEY,
        "status",
        "event_time AS valid_from",
        "stretch_end AS valid_to",
        "stretch_rows AS reports",
        *extra_columns,
    )


def compute_reliability_metrics(history: DataFrame) -> DataFrame:
    """Compute each machine's mean time between failures (MTBF) and mean time to repair (MTTR).

    MTBF counts running time only. MTTR uses completed ``down`` periods, excluding ongoing outages.
    """
    is_outage_start = "status = 'down' AND NOT prev_status <=> 'down'"
    is_outage_end = "prev_status = 'down' AND status != 'down'"
    transitions = get_status_transitions(history).select(
        "*",
        count_minute_boundaries("prev_time", "event_time").alias("minutes"),
        seconds_between("prev_time", "event_time").alias("seconds"),
    )
    totals = transitions.groupBy(MACHINE_KEY).agg(
        F.expr(f"count_if({ENDS_RUN}) AS runs"),
        F.expr(f"sum(IF({ENDS_RUN}, minutes, 0)) AS run_minutes"),
        F.expr(f"count_if({ENDS_RUN} AND status = 'down') AS breakdowns"),
        F.expr(f"count_if({is_outage_start}) AS outages"),
        F.expr(f"count_if({is_outage_end}) AS repairs"),
        F.expr("sum(IF(prev_status = 'down', seconds, 0)) AS down_seconds"),
        F.expr(f"max(IF({is_outage_start}, event_time, NULL)) AS last_outage_at"),
        F.expr("max(event_time) AS last_event_at"),
    )
    repair_seconds = "down_seconds - IF(outages > repairs, since_last_outage, 0)"
    return totals.withColumn(
        "since_last_outage", seconds_between("last_outage_at", "last_event_at")
    ).selectExpr(
        *MACHINE_KEY,
        "runs",
        "run_minutes",
        "breakdowns",
        "try_divide(run_minutes, breakdowns) AS mtbf_minutes",
        "repairs",
        f"try_divide({repair_seconds}, repairs) / 60 AS mttr_minutes",
    )


def compute_repair_estimate_accuracy(history: DataFrame) -> DataFrame:
    """Compute downtime and the error of machine-reported repair estimates per breakdown reason.

    The median is exact. It uses a duration histogram, so no task holds all repairs for a reason.
    """
    has_valid_estimate = (
        "expected_repair_min > 0 AND expected_repair_min < double('Infinity')"
    )
    histogram = materialize(
        build_status_periods(history, "reason", "expected_repair_min")
        .filter("status = 'down' AND valid_to IS NOT NULL")
        .withColumn("seconds", seconds_between("valid_from", "valid_to"))
        .groupBy("reason", "seconds")
        .agg(
            F.expr("count(*) AS cases"),
            F.expr(f"count_if({has_valid_estimate}) AS estimates"),
            F.expr(
                f"sum(IF({has_valid_estimate}, abs(expected_repair_min - seconds / 60), 0)) AS error"
            ),
        )
    )
    totals = histogram.groupBy("reason").agg(F.expr("sum(cases) AS total"))
    cumulative_histogram = with_running_sum(
        histogram, ["reason"], ["seconds"], up_to="cases"
    )
    is_median_bucket = "2 * up_to >= total AND 2 * (up_to - cases) <= total"
    return (
        join_lookup(cumulative_histogram, totals, ["reason"])
        .groupBy("reason")
        .agg(
            F.expr("sum(cases) AS repairs"),
            F.expr("sum(cases * seconds) / 60 AS downtime_minutes"),
            F.expr(
                f"avg(IF({is_median_bucket}, seconds, NULL)) / 60 AS median_minutes"
            ),
            F.expr("sum(estimates) AS estimated"),
            F.expr("try_divide(sum(error), sum(estimates)) AS mean_abs_error_minutes"),
        )
    )


def compute_daily_utilization(history: DataFrame) -> DataFrame:
    """Compute utilization and seconds spent in each status per machine and day.

    A status lasts until the machine's next event, or the site's latest event if none follows.
    """
    machines = materialize(get_current_machines(history).drop("type"))
    site_end_times = machines.groupBy("site_id").agg(F.expr("max(event_time) AS until"))
    intervals = union_by_name(
        [
            get_status_transitions(history).selectExpr(
                *MACHINE_KEY,
                "prev_status AS status",
                "prev_time AS since",
                "event_time AS until",
            ),
            join_lookup(machines, site_end_times, SITE_KEY).withColumnRenamed(
                "event_time", "since"
            ),
        ]
    )
    days = F.expr(
        "explode(sequence(unix_date(date(since)), unix_date(date(until)))) AS day"
    )
    overlap_seconds = seconds_between(
        "greatest(since, CAST(event_date AS TIMESTAMP_NTZ))",
        "least(until, CAST(event_date + 1 AS TIMESTAMP_NTZ))",
    )
    return (
        intervals.filter("since < until")
        .select("*", days)
        .withColumn("event_date", F.date_from_unix_date("day"))
        .withColumn("seconds", overlap_seconds)
        .filter("seconds > 0")
        .groupBy(*MACHINE_KEY, "event_date")
        .agg(
            F.expr("sum(IF(status = 'running', seconds, 0)) AS running_seconds"),
            F.expr("sum(IF(status = 'idle', seconds, 0)) AS idle_seconds"),
            F.expr("sum(IF(status = 'down', seconds, 0)) AS down_seconds"),
            F.expr(
                "sum(IF(status IN ('running', 'idle', 'down'), 0, seconds)) AS other_seconds"
            ),
            F.expr(
                "sum(IF(status = 'running', seconds, 0)) / sum(seconds) AS utilization"
            ),
        )
    )


def compute_status_deltas(history: DataFrame) -> DataFrame:
    """Compute each event's delta to its site's ``machines_known`` and ``machines_down`` counts."""
    return get_status_transitions(history).selectExpr(
        *MACHINE_KEY,
        *EVENT_ORDER,
        "int(prev_status IS NULL) AS machines_known",
        "int(status = 'down') - int(prev_status <=> 'down') AS machines_down",
    )


def compute_peak_machines_down(history: DataFrame) -> DataFrame:
    """Compute peak concurrent outages per site and day, and when the peak was first reached."""
    # The peak occurs at a change or at the day's first event, so collapse its zero-delta events.
    deltas = (
        compute_status_deltas(history)
        .groupBy(
            "site_id",
            F.expr("date(event_time) AS event_date"),
            F.expr("IF(machines_down = 0, NULL, event_time) AS changed_at"),
        )
        .agg(
            F.expr("min(event_time) AS instant"), F.expr("sum(machines_down) AS change")
        )
        .selectExpr(
            "site_id",
            "event_date",
            "instant",
            "changed_at IS NULL AS is_quiet",
            "change",
        )
    )
    order_by = ["instant", "is_quiet"]
    running_totals = with_running_sum(
        materialize(deltas), SITE_KEY, order_by, down="change"
    )
    return running_totals.groupBy("site_id", "event_date").agg(
        F.expr("max(down) AS peak_down"),
        F.expr("min_by(instant, struct(-down, instant)) AS peak_at"),
    )


def find_stale_machines(
    plant: PlantHistory, threshold_minutes: int = SHIFT_MINUTES
) -> DataFrame:
    """Find machines considered available whose last event is over ``threshold_minutes`` old."""
    machines = get_current_machines(plant.machines).filter("status != 'down'")
    return (
        join_lookup(machines, get_site_planning_time(plant), SITE_KEY)
        .filter(f"event_time < now - INTERVAL {threshold_minutes} MINUTES")
        .select(
            *MACHINE_KEY,
            "status",
            F.expr("event_time AS last_event_time"),
            elapsed_minutes("event_time", "now").alias("silent_minutes"),
        )
    )


def find_high_volume_machines(history: DataFrame) -> DataFrame:
    """Find machines that produced about 1% or more of a day's rows.

    A single pass shuffles only a frequent-items sketch per day. The count error is under 0.05% of
    the day's rows, so a 0.75% threshold reports every machine above 1% and none below 0.5%.
    """
    composite_key = "concat(site_id, '/', machine_id)"
    return (
        history.groupBy(F.expr("date(event_time) AS event_date"))
        .agg(
            F.expr("count(*) AS day_rows"),
            F.expr(f"approx_top_k({composite_key}, 200, 10000) AS top"),
        )
        .selectExpr(
            "event_date", "day_rows", "inline(top) AS (machine, estimated_rows)"
        )
        .filter("estimated_rows >= 0.0075 * day_rows")
        .selectExpr(
            "event_date",
            "bigint(substring_index(machine, '/', 1)) AS site_id",
            "substr(machine, instr(machine, '/') + 1) AS machine_id",
            "day_rows",
            "estimated_rows",
        )
    )
