"""Intermediate results a job keeps in executor memory while it runs, released together at its end."""

from __future__ import annotations

import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame


class Retained:
    """Persisted intermediates of one job.

    Plans reuse some intermediates several times (outcomes and the next
    snapshot read the same decided requests); they are persisted memory-first
    with spill to disk, and released once the job's outputs are written so a
    long-lived session does not fill its storage memory.
    """

    def __init__(self) -> None:
        self._frames: list[DataFrame] = []
        self._lock = threading.Lock()

    def keep(self, df: DataFrame) -> DataFrame:
        kept = df.persist(StorageLevel.MEMORY_AND_DISK)
        with self._lock:
            self._frames.append(kept)
        return kept

    def __enter__(self) -> Retained:
        return self

    def __exit__(self, *failure) -> None:
        self.release()

    def release(self) -> None:
        with self._lock:
            frames, self._frames = self._frames, []
        for df in frames:
            df.unpersist()
