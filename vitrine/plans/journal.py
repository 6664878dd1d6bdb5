"""Jobs of several stages that go on where they stopped."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine.sources.parallel import run_all
from vitrine.sources.sinks import current_version, new_version_path, write_and_read, write_parquet


class Journal:
    """Keeps the tables of finished stages below ``root``, a folder shared by all executors.

    A stage may write many tables. They count only once the journal names
    them, and that one small write is committed whole or not at all. A run that
    stops within a stage leaves the tables of the stages before; the next run
    reads these and does the stopped stage again, in a fresh folder.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def stage(self, name: str, build: Callable[[str], dict[str, DataFrame]]) -> dict[str, DataFrame]:
        """The tables of a stage. ``build`` plans them, with a folder for its own intermediate tables, unless they are there."""
        entries = os.path.join(self.root, "journal", name)
        entry = current_version(self.spark, entries)
        if entry is None:
            folder = os.path.join(self.root, name, uuid.uuid4().hex)
            tables = build(os.path.join(folder, "work"))
            paths = {t: os.path.join(folder, t) for t in tables}
            run_all({t: (lambda t=t: write_and_read(self.spark, tables[t], paths[t])) for t in tables})
            entry = write_parquet(self.spark.createDataFrame(sorted(paths.items()), "name string, path string"), new_version_path(entries))
        return {row["name"]: self.spark.read.parquet(row["path"]) for row in self.spark.read.parquet(entry).collect()}
