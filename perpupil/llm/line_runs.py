"""An LSM-style index of the line hashes in a growing corpus, stored as sorted runs in levels.

A run is a Parquet table, bucketed and sorted by ``line_hash``. For each line it stores the number of
``documents`` in the run's batches that contain it and, if the line first appeared there, the document that
retains it (``keeper``). New lines are found by a sort-merge anti-join against each run, which shuffles the
batch but never the history. Each batch's run starts at level 0; when a level is full, its runs are compacted
into one run at the next level. Run count and write amplification are thus logarithmic in the batch count.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from perpupil import files
from perpupil.operators.groups import aggregate


class LineRuns:
    """Sorted runs stored in a directory. Batch ids start at 0, as in Structured Streaming's ``foreachBatch``.

    A batch is committed once its manifest of runs is written, so a failed batch can be retried and a
    successful one is not counted twice. Runs are immutable and never deleted; those missing from the latest
    manifest are only needed to query earlier batches. The first batch fixes ``buckets`` for all later ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        buckets: int | None = None,
        runs_per_level: int = 4,
    ):
        if runs_per_level < 2:
            raise ValueError("A level must hold at least two runs.")
        self._spark = spark
        self._folder = base_dir
        self._runs_per_level = runs_per_level
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        if self._has(0):
            self._buckets = self._listing(0)["buckets"]

    def add(self, batch_id: int, lines: DataFrame) -> None:
        """Record a batch of (``line_hash``, ``doc_id``) rows. A new line's ``keeper`` is its largest ``doc_id``."""
        if self._has(batch_id):
            return
        runs = self.runs_after(batch_id - 1)
        distinct_lines = lines.select("line_hash", "doc_id").distinct()
        line_stats = aggregate(
            distinct_lines, ["line_hash"], documents="count(*)", keeper="max(doc_id)"
        )
        new_lines = line_stats
        for _, name in runs:
            new_lines = new_lines.join(
                self._read(name).hint("merge"), "line_hash", "left_anti"
            )

        level, to_merge = 0, [
            line_stats.drop("keeper").join(
                new_lines.drop("documents"), "line_hash", "left"
            )
        ]
        while (
            sum(run_level == level for run_level, _ in runs) >= self._runs_per_level - 1
        ):
            to_merge += [
                self._read(name) for run_level, name in runs if run_level == level
            ]
            runs, level = [run for run in runs if run[0] != level], level + 1
        manifest = {
            "buckets": self._buckets,
            "runs": [*runs, (level, self._write(_merge_runs(to_merge)))],
        }
        files.write_text(
            self._spark, self._folder, f"batch-{batch_id}.json", json.dumps(manifest)
        )

    def lines_after(self, batch_id: int) -> DataFrame:
        """Return ``line_hash``, ``documents`` and ``keeper`` for every line up to and including this batch."""
        return _merge_runs(
            [self._read(name) for _, name in reversed(self.runs_after(batch_id))]
        )

    def runs_after(self, batch_id: int) -> list[tuple[int, str]]:
        """Return the level and name of each run that was active after this batch was committed."""
        if batch_id >= 0 and not self._has(batch_id):
            raise ValueError(f"Batch {batch_id} has not been added to {self._folder}.")
        return (
            [tuple(run) for run in self._listing(batch_id)["runs"]]
            if batch_id >= 0
            else []
        )

    def _has(self, batch_id: int) -> bool:
        return files.exists(self._spark, f"{self._folder}/batch-{batch_id}.json")

    def _listing(self, batch_id: int) -> dict:
        return json.loads(
            files.read_text(self._spark, f"{self._folder}/batch-{batch_id}.json")
        )

    def _write(self, run: DataFrame) -> str:
        with self._table_name() as name:
            writer = run.repartition(self._buckets, "line_hash").write.option(
                "path", f"{self._folder}/{name}"
            )
            writer.bucketBy(self._buckets, "line_hash").sortBy("line_hash").saveAsTable(
                name, format="parquet"
            )
            return name

    def _read(self, name: str) -> DataFrame:
        location = f"{self._folder}/{name}".replace("\\", "\\\\").replace("'", "\\'")
        with self._table_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (line_hash binary, documents long, keeper long) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS LOCATION '{location}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark tracks bucketing only in the catalog. Neither the files nor a scan need the entry afterwards.
        """
        name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")


def _merge_runs(runs: list[DataFrame]) -> DataFrame:
    """Merge runs from smallest to largest, so that only the intermediate result is shuffled.

    A union does not work here: Spark 4.1 plans around its inputs' bucketing but then scans them unbucketed.
    """

    def merge(newer: DataFrame, older: DataFrame) -> DataFrame:
        older = older.selectExpr(
            "line_hash", "documents AS before", "keeper AS first_keeper"
        ).hint("merge")
        return newer.join(older, "line_hash", "full").selectExpr(
            "line_hash",
            "zeroifnull(documents) + zeroifnull(before) AS documents",
            "coalesce(first_keeper, keeper) AS keeper",
        )

    return reduce(merge, runs)
