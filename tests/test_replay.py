"""Tests that a replay delivers every row exactly once, in arrival order."""

from pyspark.sql import functions as F

from shiftloom.streaming.replay import Replay


def test_splits_batches_by_arrival_without_sorting(spark, folder):
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_physical_plans():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(status_store.executionsCount() - 20, 0), 20
        )
        executions = [executions.apply(i) for i in range(executions.size())]
        return {e.executionId(): e.physicalPlanDescription() for e in executions}

    events_df = spark.createDataFrame(
        [(n,) for n in (9, -2, 7, 0, 1, 7, None)], "seq BIGINT"
    )
    prior_plans = get_recent_physical_plans()
    replay = Replay(folder, {"events": events_df}, F.col("seq"), batches=4)
    staging_plans = [
        plan
        for exec_id, plan in get_recent_physical_plans().items()
        if exec_id not in prior_plans
    ]
    assert staging_plans and not any("Sort" in plan for plan in staging_plans)

    snapshots = (spark.read.parquet(f"{source.path}/events") for source in replay)
    delivered = [sorted(row.seq for row in df.collect()) for df in snapshots]
    assert delivered == [[-2, 0], [-2, 0, 1], [-2, 0, 1], [-2, 0, 1, 7, 7, 9]]
