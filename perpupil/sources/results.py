"""Versioned storage for job outputs, in which each partition (a district or district-year) can be replaced on its own.

A run writes each of its tables to a new folder, ``<table>/<run>/``, and then commits one entry to the
run log listing the tables and the districts it covered. Readers take each district from the latest
committed run that covered it. As a result, a run's tables are replaced atomically, a partially
written run is never visible, and a district whose report has become empty loses its old rows.
Overwriting partitions in place would give none of these guarantees. Nothing is overwritten or deleted.

Many small runs would force a reader to open as many folders, so once a table has more than a few, the
current rows of the smallest are compacted into one new run.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass, fields
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perpupil.buckets import get_bucket_count, scan_buckets, write_buckets
from perpupil.functions.text import literal, is_in
from perpupil.operators.groups import BLOCK, union_by_name
from perpupil.scratch import PARQUET_CODEC, new_scratch_path
from perpupil.session import run_concurrently
from perpupil.sources.delimited import (
    Export,
    csv_reader,
    csv_writer,
    read_export,
    write_export,
)
from perpupil.sources.run_log import (
    Part,
    Run,
    RunLog,
    district_of,
    last_by_part,
    parts_by_run,
    parts_to_compact,
)


@dataclass(frozen=True)
class Table:
    """A stored table's folder name and file layout.

    Attributes:
        by_district: whether the files are partitioned by district.
        by_year: whether the files are partitioned by year.
        year: the year column, used to replace individual years of a district.
        bucketed_by: the column to bucket and sort by instead of partitioning, for joins without a shuffle.
    """

    name: str
    format: Literal["parquet", "csv", "export"] = "parquet"
    by_district: bool = False
    by_year: bool = False
    year: str = "fiscal_year"
    bucketed_by: str | None = None

    def within(self, parts: Iterable[Part]) -> str:
        """Return a SQL predicate that matches the rows in the given partitions."""
        district_column = "lea_id" if self.format == "export" else "district_id"
        ids_by_year_filter = defaultdict(list)
        for part in parts:
            year_filter = (
                f"{self.year} <=> {literal(part[1])}"
                if isinstance(part, tuple)
                else "true"
            )
            ids_by_year_filter[year_filter].append(district_of(part))
        return (
            " OR ".join(
                f"({year_filter} AND {is_in(district_column, sorted(ids))})"
                for year_filter, ids in ids_by_year_filter.items()
            )
            or "false"
        )


TableContent = DataFrame | Export
Outputs = Mapping[Table, TableContent | Callable[[], TableContent]]


class Results:
    """Reads and publishes the tables stored in one output folder."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._log = RunLog(spark, f"{folder}/run_log")

    @classmethod
    def temporary(cls, spark: SparkSession) -> Results:
        """Create an empty store on shared scratch storage."""
        return cls(spark, new_scratch_path(spark, "results"))

    def publish(self, outputs: Outputs, parts: Iterable[Part]) -> None:
        """Replace all rows of the given districts or (district, year) pairs, leaving other partitions unchanged.

        The tables are written concurrently, and those passed as callables are also built concurrently. A table
        that is never published for any partition is fully replaced each time.
        """
        self._add_run(outputs, sorted(parts), origins=[])
        for table in outputs:
            self._compact(table)

    def mark_finished(self, job: str, district_ids: Iterable[int], basis: str) -> None:
        """Record that a job has published all its tables for these districts, using the options in ``basis``."""
        self._log.add(
            Run(self._new_run_name(), sorted(district_ids), finished={job: basis})
        )

    def has(self, table: Table) -> bool:
        """Return whether any run has written the table."""
        return table.name in self.table_names()

    def table_names(self) -> set[str]:
        """Return the names of all tables written by any run."""
        return {name for run in self._log.current() for name in run.tables}

    def read(self, table: Table, covering: Collection[Part] | None = None) -> DataFrame:
        """Read a table's current rows with the logged schema, optionally limited to the partitions in ``covering``.

        Raises if a requested partition was never written, since it would otherwise look empty. A bucketed
        table keeps its bucketing if a single run holds all the rows.
        """
        runs = self._runs_of(table.name)
        if not runs:
            raise FileNotFoundError(
                f"No finished run has written {table.name} in {self.folder}."
            )
        latest_runs = last_by_part(runs)
        requested_parts = latest_runs if covering is None else covering
        source_runs = {
            part: latest_runs.get(part) or latest_runs.get(district_of(part))
            for part in requested_parts
        }
        if missing_parts := sorted(
            part for part, run in source_runs.items() if run is None
        ):
            raise FileNotFoundError(
                f"No finished run has written {table.name} for the districts {missing_parts}."
            )
        year_overrides = {
            part: run
            for part, run in latest_runs.items()
            if isinstance(part, tuple) and part[0] in source_runs
        }
        active_parts_by_run = parts_by_run(source_runs | year_overrides)
        scans = []
        for run in runs:
            if (
                active_parts := active_parts_by_run.get(run.name, set())
            ) or run is runs[-1]:
                df = self._scan(
                    table,
                    run,
                    in_buckets=len(active_parts_by_run) == 1 and bool(active_parts),
                )
                df = (
                    df
                    if active_parts == set(run.parts)
                    else df.filter(table.within(active_parts))
                )
                superseded_parts = [
                    part for part in year_overrides if part[0] in active_parts
                ]
                scans.append(
                    df.filter(f"NOT ({table.within(superseded_parts)})")
                    if superseded_parts
                    else df
                )
        return union_by_name(*scans)

    def table(self, name: str) -> Table:
        """Look up a stored table's definition by name."""
        if not (runs := self._runs_of(name)):
            raise FileNotFoundError(
                f"No finished run has written {name} in {self.folder}."
            )
        layout = {**runs[-1].tables[name], "name": name}
        return Table(
            **{
                field.name: layout[field.name]
                for field in fields(Table)
                if field.name in layout
            }
        )

    def current_runs(self, table: Table) -> dict[Part, Run]:
        """Map each district or district-year to the run that holds its current rows of the table."""
        return last_by_part(self._runs_of(table.name))

    def finished_runs(self, job: str) -> dict[int, Run]:
        """Map each district to the log entry for the job's latest completion."""
        return last_by_part(run for run in self._log.current() if job in run.finished)

    def next_run_no(self) -> int:
        """Return the next run number, starting at 1."""
        return max((run.number for run in self._log.current()), default=0) + 1

    def current_folders(self, table: Table) -> dict[Part, str]:
        """Map each district, and each year replaced since, to the folder external readers should use."""
        return {
            part: self._folder(table.name, run.name)
            for part, run in self.current_runs(table).items()
        }

    def latest_folder(self, table: Table) -> str:
        """Return the folder the table was most recently written to."""
        return self._folder(table.name, self._runs_of(table.name)[-1].name)

    def current_files(
        self, table: Table
    ) -> Iterator[tuple[str, StructType, list[Part]]]:
        """Yield ``(folder, schema, current partitions)`` for each folder that holds current rows of the table."""
        runs = self._runs_of(table.name)
        active_parts_by_run = parts_by_run(last_by_part(runs))
        for run in runs:
            if active_parts := sorted(active_parts_by_run.get(run.name, ())):
                yield self._folder(table.name, run.name), StructType.fromJson(
                    run.tables[table.name]["schema"]
                ), active_parts

    def superseded_folders(self) -> list[str]:
        """List the folders that readers no longer need. Archiving or deleting them is left to the operator."""
        superseded = {
            (table, run.name) for run in self._log.history() for table in run.tables
        }
        for table in {table for table, _ in superseded}:
            runs = self._runs_of(table)
            superseded -= {
                (table, run.name) for run in (runs[-1], *last_by_part(runs).values())
            }
        return [self._folder(table, run) for table, run in sorted(superseded)]

    def _folder(self, table_name: str, run_name: str) -> str:
        return f"{self.folder}/{table_name}/{run_name}"

    def _new_run_name(self) -> str:
        return f"{self.next_run_no():08d}-{uuid.uuid4().hex[:8]}"

    def _runs_of(self, table_name: str) -> list[Run]:
        return [run for run in self._log.current() if table_name in run.tables]

    def _add_run(self, outputs: Outputs, parts: list[Part], origins: list[str]) -> None:
        run_name = self._new_run_name()
        write_tasks = [
            partial(self._write, table, content, run_name)
            for table, content in outputs.items()
        ]
        layouts = {
            layout["name"]: layout
            for layout in run_concurrently(self.spark, *write_tasks)
        }
        years = [part[1] for part in parts if isinstance(part, tuple)]
        self._log.add(
            Run(
                run_name,
                list(map(district_of, parts)),
                tables=layouts,
                fiscal_years=years,
                origins=origins,
            )
        )

    def _compact(self, table: Table) -> None:
        """Compact small runs. Exports are skipped: other programs fetch them, and malformed lines cannot be copied."""
        if table.format != "export" and (
            origins := parts_to_compact(self.current_runs(table))
        ):
            df = self.read(table, covering=origins).hint("rebalance", "district_id")
            self._add_run({table: df}, list(origins), list(origins.values()))

    def _write(
        self,
        table: Table,
        content: TableContent | Callable[[], TableContent],
        run_name: str,
    ) -> dict:
        """Write a table to its run folder and return the layout metadata needed to read it back."""
        content = content() if callable(content) else content
        has_block_column = table.format != "export" and BLOCK in content.columns
        content = content.drop(BLOCK) if has_block_column else content
        folder = self._folder(table.name, run_name)
        layout = {**asdict(table), "schema": content.schema.jsonValue()}
        if table.format == "export":
            write_export(content, folder)
        elif table.bucketed_by:
            layout["buckets"] = get_bucket_count(self.spark)
            write_buckets(content, table.bucketed_by, layout["buckets"], folder)
        else:
            partition_columns = ["district_id"] * table.by_district + [
                table.year
            ] * table.by_year
            # Rebalancing coalesces small districts into few files and splits large ones across many tasks.
            # Data partitioned into blocks is already distributed this way.
            df = (
                content.hint("rebalance", "district_id")
                if partition_columns and not has_block_column
                else content
            )
            writer = (
                csv_writer(df)
                if table.format == "csv"
                else df.write.option("compression", PARQUET_CODEC)
            )
            writer.save(folder, table.format, partitionBy=partition_columns or None)
        return layout

    def _scan(self, table: Table, run: Run, in_buckets: bool) -> DataFrame:
        layout = run.tables[table.name]
        folder = self._folder(table.name, run.name)
        schema = StructType.fromJson(layout["schema"])
        if table.format == "export":
            return read_export(self.spark, schema, folder)
        if in_buckets and "buckets" in layout:
            return scan_buckets(
                self.spark, schema, layout["bucketed_by"], layout["buckets"], folder
            )
        reader = (
            csv_reader(self.spark, schema)
            if table.format == "csv"
            else self.spark.read.schema(schema)
        )
        return reader.format(table.format).load(folder).to(schema.toNullable())
