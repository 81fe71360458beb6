"""Helpers for measuring the shuffle write and file output bytes of Spark jobs."""

import random
from typing import NamedTuple


class IOMetrics(NamedTuple):
    shuffled: int
    written: int


def make_incompressible_text(seed, size):
    """Generate seeded random test text that resists shuffle compression."""
    return random.Random(seed).randbytes(size // 2).hex()


def measure_io(spark, action):
    """Return the total shuffle write and output bytes of all stages run during `action()`."""
    scala_sc = spark.sparkContext._jsc.sc()
    first_stage_id = scala_sc.dagScheduler().nextStageId()
    action()
    scala_sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = scala_sc.statusStore()
    stage_ids = range(first_stage_id, scala_sc.dagScheduler().nextStageId())
    stages = [
        status_store.lastStageAttempt(i) for i in stage_ids if tracker.getStageInfo(i)
    ]
    assert stages
    return IOMetrics(
        sum(s.shuffleWriteBytes() for s in stages), sum(s.outputBytes() for s in stages)
    )
