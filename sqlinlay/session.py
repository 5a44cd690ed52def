"""Spark session setup and concurrent execution of independent actions."""

import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, Future, ThreadPoolExecutor, wait
from contextvars import copy_context
from itertools import islice
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording a call site for every column operation doubles the time to build a query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job repeats the same few hundred stages across steps and batches. These settings let their
    # generated classes be compiled once and reused, even across the sessions a stream creates.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicates can arrive arbitrarily late, so keep streaming state on disk instead of the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

MAX_CONCURRENT_ACTIONS = 4

# An action may be between two jobs when cancelled, so cancellation is retried at this interval.
_CANCEL_INTERVAL_SECONDS = 0.2


class ActionTimeout(NamedTuple):
    """Cancel an action after ``seconds`` and use ``give_up(item)`` as its fallback result."""

    seconds: float
    give_up: Callable


class _Submission(NamedTuple):
    item: object
    tag: str
    started: float


def build_session(master: str | None = None, **settings: str) -> SparkSession:
    """Get or create a session with :data:`DEFAULT_SPARK_CONF`, overridden by ``settings``.

    If ``master`` is omitted, the launcher's setting applies.
    """
    builder = SparkSession.builder.appName("sqlinlay").config(
        map={**DEFAULT_SPARK_CONF, **settings}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a Spark action on each item with bounded concurrency. Results are unordered."""
    return list(run_as_completed(spark, action, items, MAX_CONCURRENT_ACTIONS))


def run_as_completed(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int,
    timeout: ActionTimeout | None = None,
) -> Iterator[Result]:
    """Run a Spark action on each item and yield the results as they complete.

    Items are consumed only when a worker is free, so a slow item blocks only its own worker.
    Actions run under the caller's job group, each with a unique job tag. If one raises, or the
    iterator is closed, the jobs of running actions are cancelled and no more are submitted.
    """
    sc, items = spark.sparkContext, iter(items)
    running: dict[Future, _Submission] = {}

    def run_with_job_tag(submission: _Submission) -> Result:
        sc.addJobTag(submission.tag)
        try:
            return action(submission.item)
        finally:
            sc.removeJobTag(submission.tag)

    with ThreadPoolExecutor(max_workers) as pool:
        try:
            timed_out: set[Future] = set()
            while True:
                for item in islice(items, max_workers - len(running)):
                    submission = _Submission(
                        item, f"sqlinlay-{uuid.uuid4().hex}", time.monotonic()
                    )
                    target = inheritable_thread_target(spark)(run_with_job_tag)
                    running[pool.submit(copy_context().run, target, submission)] = (
                        submission
                    )
                if not running:
                    return
                for future in wait(
                    running, _CANCEL_INTERVAL_SECONDS, FIRST_COMPLETED
                ).done:
                    item = running.pop(future).item
                    was_cancelled = future in timed_out and future.exception()
                    yield timeout.give_up(item) if was_cancelled else future.result()
                if timeout:
                    cutoff = time.monotonic() - timeout.seconds
                    timed_out = {
                        future for future, x in running.items() if x.started < cutoff
                    }
                for future in timed_out:
                    sc.cancelJobsWithTag(running[future].tag)
        finally:
            while unfinished := [future for future in running if not future.done()]:
                for future in unfinished:
                    sc.cancelJobsWithTag(running[future].tag)
                wait(unfinished, _CANCEL_INTERVAL_SECONDS)
