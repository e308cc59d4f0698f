"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, cached_property
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from halfstar.storage.sizes import is_large

MAX_CONCURRENT_STEPS = 6

_concurrency_limit: ContextVar[int] = ContextVar(
    "steps_at_once", default=MAX_CONCURRENT_STEPS
)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run the steps in a thread pool and return their results in order.

    This lets small stages from different steps overlap instead of leaving the cluster idle. Each step inherits the
    caller's job group and scratch scope.
    """
    with ThreadPoolExecutor(_concurrency_limit.get()) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def paced_for(table: DataFrame) -> Iterator[None]:
    """Make ``run_concurrently`` run its steps sequentially within this context if the stored table is large.

    Each step then saturates the cluster, so concurrency would only increase peak broadcast and shuffle storage.
    """
    token = _concurrency_limit.set(1 if is_large(table) else _concurrency_limit.get())
    try:
        yield
    finally:
        _concurrency_limit.reset(token)


def memoize(func: Callable[[], Any]) -> Callable[[], Any]:
    """Return a thread-safe wrapper that caches the result of the first call. Concurrent callers wait for it."""
    lock, cached_func = Lock(), cache(func)

    def wrapper() -> Any:
        with lock:
            return cached_func()

    return wrapper


class synchronized_cached_property(cached_property):
    """A thread-safe cached property that is computed only once, even under concurrent access."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        with vars(instance).setdefault(f"_{self.attrname}_lock", Lock()):
            return super().__get__(instance, owner)
