"""Submitting independent Spark jobs at the same time.

The four catalogues are handled by independent jobs; running them from
separate threads lets the scheduler interleave their stages instead of
leaving executors idle while one small job finishes.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(tasks: dict[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run the callables concurrently; results by key. The first failure is raised."""
    if len(tasks) <= 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}
