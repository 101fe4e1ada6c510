"""Collect Spark stage metrics for a block of test code."""

from collections import Counter
from contextlib import contextmanager


@contextmanager
def work_done(spark):
    """Yield a Counter that is populated with stage metrics when the block exits.

    The keys are ``tasks`` (completed tasks), ``read`` (input records), ``shuffled``
    (shuffle records written) and ``bytes`` (shuffle bytes written).
    """
    jvm_sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = jvm_sc.dagScheduler().nextStageId()
    yield metrics
    jvm_sc.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, jvm_sc.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = jvm_sc.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                tasks=stage.numCompleteTasks(),
                read=stage.inputRecords(),
                shuffled=stage.shuffleWriteRecords(),
                bytes=stage.shuffleWriteBytes(),
            )
