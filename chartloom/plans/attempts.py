"""Helpers for retrying steps and running independent Spark jobs concurrently."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Hashable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

logger = logging.getLogger(__name__)

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

_MAX_CONCURRENT_JOBS = 5


def with_one_retry(
    name: str,
    step: Callable[[], Result],
    delay_seconds: float = 0,
    errors: tuple[type[Exception], ...] = (Exception,),
) -> Result:
    """Run an idempotent step, retrying once after a delay if it raises one of `errors`."""
    try:
        return step()
    except errors:
        logger.warning(
            "%s failed; trying again in %g s", name, delay_seconds, exc_info=True
        )
    time.sleep(delay_seconds)
    return step()


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Future[Result]]:
    """Run a job per item concurrently and wait for all. One failure does not stop the others."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        return {
            item: pool.submit(inheritable_thread_target(spark)(job), item)
            for item in items
        }


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results.

    If a step fails, its exception is raised after all steps have finished.
    """
    return [
        future.result()
        for future in map_concurrently(spark, lambda step: step(), steps).values()
    ]
