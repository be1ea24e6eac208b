"""Running independent steps of a job at the same time."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_together(spark: SparkSession, message: str, *steps: Callable[[], object]) -> None:
    """Run ``steps`` at the same time, so that one uses the cores that another leaves idle.

    No step stops another. When all have ended, those that failed are raised as one group, named by ``message``.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    failures = [step.exception() for step in running if step.exception()]
    if failures:
        raise BaseExceptionGroup(message, failures)
