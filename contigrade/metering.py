"""Measure the resource usage of a block of code, isolated from concurrent work in the same application.

Spark jobs started by the block are tagged. Their task metrics are then summed from the application's status store,
which requires neither the Spark UI nor an open port. These metrics only cover the JVM, so Python workers report their
CPU time through an accumulator.
"""

import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark import Accumulator, SparkContext
from pyspark.sql import SparkSession

# Accumulators for Python worker CPU seconds, one per active metered() context.
_worker_seconds: ContextVar[tuple[Accumulator, ...]] = ContextVar(
    "worker_seconds", default=()
)


@dataclass
class Usage:
    """Resource usage of a metered block. ``cpu_s`` covers both its Spark tasks and the calling thread."""

    wall_s: float = 0.0
    cpu_s: float = 0.0
    jobs: int = 0
    input_rows: int = 0
    shuffled_bytes: int = 0
    shuffled_rows: int = 0


def _add_task_metrics(usage: Usage, sc: SparkContext, job_tag: str) -> None:
    """Add the task metrics of all jobs tagged with ``job_tag`` to ``usage``.

    Spark retains only the last ``spark.ui.retainedStages`` stages (1000 by default), so older ones are not counted.
    """
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty(600_000)
    tracker = sc.statusTracker()
    jobs = [
        job
        for job in map(
            tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag)
        )
        if job
    ]
    usage.jobs += len(jobs)
    empty_quantiles = sc._gateway.new_array(sc._jvm.double, 0)
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        attempts = jvm_sc.statusStore().stageData(
            stage_id, False, [], False, empty_quantiles
        )
        for attempt in map(attempts.apply, range(attempts.size())):
            usage.cpu_s += (
                attempt.executorCpuTime() + attempt.executorDeserializeCpuTime()
            ) / 1e9
            usage.input_rows += attempt.inputRecords()
            usage.shuffled_bytes += attempt.shuffleWriteBytes()
            usage.shuffled_rows += attempt.shuffleWriteRecords()


@contextmanager
def metered(spark: SparkSession) -> Iterator[Usage]:
    """Measure the work this thread runs inside the block. The yielded ``Usage`` is populated on successful exit."""
    sc = spark.sparkContext
    usage = Usage()
    job_tag = f"meter-{uuid.uuid4().hex}"
    worker_cpu_seconds = sc.accumulator(0.0)
    token = _worker_seconds.set((*_worker_seconds.get(), worker_cpu_seconds))
    sc.addJobTag(job_tag)
    wall_start = time.perf_counter()
    cpu_start = time.thread_time()
    try:
        yield usage
    finally:
        sc.removeJobTag(job_tag)
        _worker_seconds.reset(token)
    usage.wall_s = time.perf_counter() - wall_start
    usage.cpu_s = time.thread_time() - cpu_start + worker_cpu_seconds.value
    _add_task_metrics(usage, sc, job_tag)


def track_cpu_time[Batch](
    func: Callable[[Iterator[Batch]], Iterable[Batch]],
) -> Callable:
    """Wrap a ``mapInArrow`` or ``mapInPandas`` function to report its CPU time to the currently active meters."""
    accumulators = _worker_seconds.get()

    def wrapper(batches: Iterator) -> Iterator:
        cpu_start = time.process_time()
        yield from func(batches)
        for accumulator in accumulators:
            accumulator.add(time.process_time() - cpu_start)

    return wrapper if accumulators else func
