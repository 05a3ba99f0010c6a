"""Stored tables that small changes keep up to date.

Each change is combined with what the table holds by a rule that does not depend on order,
such as sums per title or the newest revision per page.  Rewriting a large table for every
micro-batch would cost more and more, and keeping every change would make readers slow.  So
changes are kept as runs that double in size: two runs of the same level become one of the
next.  A row is rewritten a few times in its life, and readers combine a handful of runs.

A small manifest names the runs and, for each writer, the last change that they hold.  It is
replaced in one step.  A change that was interrupted leaves the table as it was, and one that
is repeated changes nothing.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeflow.sources import lake


class MergedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, combine: Callable[[DataFrame], DataFrame]):
        """``combine`` reduces rows of ``schema`` (DDL) to one row per key, for any grouping of
        the rows into parts that are combined before."""
        self.spark, self.path, self.schema, self.combine = spark, path.rstrip("/"), schema, combine
        self.made: set[str] = set()         # runs written by this object
        self.replaced: list[str] = []       # those that no manifest names since the last change

    def manifest(self) -> dict:
        text = lake.read_text_file(self.spark, f"{self.path}/manifest.json")
        return json.loads(text) if text else {"applied": {}, "runs": []}

    def last(self, writer: str) -> int | None:
        """The number of the writer's last change that the table holds."""
        return self.manifest()["applied"].get(writer)

    def add(self, rows: DataFrame, number: int, writer: str = "batches") -> None:
        """Apply one change.  A writer numbers its changes upwards; one that the table already
        holds is passed over."""
        state = self.manifest()
        if state["applied"].get(writer, -1) >= number:
            return
        level, merged = 0, []
        while state["runs"] and state["runs"][-1]["level"] <= level:
            merged.append(state["runs"].pop()["path"])
            level += 1
        names = StructType.fromDDL(self.schema).names
        for path in merged:
            rows = rows.select(*names).unionAll(lake.scan(rows.sparkSession, path, self.schema))
        target = f"{self.path}/run-{uuid.uuid4().hex}"
        self.combine(rows).select(*names).write.parquet(target)
        state["runs"].append({"path": target, "level": level})
        state["applied"][writer] = number
        lake.write_text_file(self.spark, f"{self.path}/manifest.json", json.dumps(state))
        self.made.add(target)
        # Readers that started before the last change may still use the runs it replaced.
        for path in self.replaced:
            lake.remove(self.spark, path)
        self.replaced = [path for path in merged if path in self.made]
        self.made.difference_update(merged)

    def rows(self) -> DataFrame:
        """The table as of its last change, one row per key."""
        runs = self.manifest()["runs"]
        found = self.spark.createDataFrame([], self.schema)
        for run in runs:
            found = found.unionAll(lake.scan(self.spark, run["path"], self.schema))
        return self.combine(found) if len(runs) > 1 else found
