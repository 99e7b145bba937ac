"""Measure the cost of an action using Spark's stage metrics."""


def measure_scan_and_shuffle(spark, action):
    """Run ``action`` and return its result, input record count and shuffle write bytes.

    Stages are selected by id range because a streaming query runs in its own job group.
    """
    start_marker_id = _run_marker_stage(spark)
    result = action()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    input_records = 0
    shuffle_bytes = 0
    for stage_id in range(start_marker_id + 1, _run_marker_stage(spark)):
        stage = status_store.lastStageAttempt(stage_id)
        input_records += stage.inputRecords()
        shuffle_bytes += stage.shuffleWriteBytes()
    return result, input_records, shuffle_bytes


def _run_marker_stage(spark):
    """Run a single-stage job and return its stage id."""
    sc = spark.sparkContext
    spark.range(1).collect()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    return max(tracker.getJobInfo(max(tracker.getJobIdsForGroup())).stageIds)
