"""Access to a run's input tables, optionally filtered by district."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from perpupil import files
from perpupil.errors import InputError
from perpupil.functions.text import is_in
from perpupil.operators.groups import collect_with_limit
from perpupil.session import (
    apply_job_settings,
    run_concurrently,
    tune_shuffle_partitions,
)
from perpupil.sources import schemas
from perpupil.sources.corrections import Corrections, Hook
from perpupil.sources.delimited import csv_reader, read_field_list

MAX_DISTRICTS = 100_000
MAX_YEARS = 100


@dataclass(frozen=True, eq=False)
class Inputs:
    """An input directory with one Parquet file or directory per table, named ``<table>.parquet``.

    ``inputs["payroll"]`` reads a table with its declared schema, filtered to the selected districts.
    A manually maintained table may instead be ``<table>.csv``, with a header and its columns in schema order. If it
    is a directory, it may be partitioned as ``district_id=<id>``, in which case the files omit that column.

    Attributes:
        selected: the ids of the districts to process; ``None`` for all in the master list.
        supplied: DataFrames that override the tables of the same name in the directory.
        hooks: functions keyed by correction point, for fixes that the corrections table cannot express.
    """

    spark: SparkSession
    folder: str
    selected: tuple[int, ...] | None = None
    supplied: Mapping[str, DataFrame] = field(default_factory=dict)
    hooks: Mapping[str, Hook] = field(default_factory=dict)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Inputs:
        """Open an input directory and tune the session for it. The constructor does not modify the session."""
        inputs = cls(spark, folder)
        apply_job_settings(spark)
        tune_shuffle_partitions(
            spark, [inputs.path(table) for table in schemas.LARGEST_TABLES]
        )
        return inputs

    def __getitem__(self, table: str) -> DataFrame:
        df = self._read(table)
        if self.selected is None or table in schemas.CATEGORY_TABLES:
            return df
        if table == "account_chart":
            return df.filter(
                f"sheet != 'district_program' OR {is_in('district_id', self.selected)}"
            )
        return self.restrict(df)

    def has(self, table: str) -> bool:
        """Return whether the table exists, either as a supplied DataFrame or in the input directory."""
        return table in self.supplied or files.exists(self.spark, self.path(table))

    def path(self, table: str) -> str:
        """Return the table's path, falling back to CSV for a manually maintained table with no Parquet version."""
        parquet_path = f"{self.folder}/{table}.parquet"
        csv_path = f"{self.folder}/{table}.csv"
        return (
            csv_path
            if table in schemas.MANUALLY_MAINTAINED_TABLES
            and not files.exists(self.spark, parquet_path)
            else parquet_path
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected districts."""
        return (
            df
            if self.selected is None
            else df.filter(is_in("district_id", self.selected))
        )

    def with_tables(self, **tables: DataFrame) -> Inputs:
        """Return a copy in which the given DataFrames override the tables of the same name."""
        return replace(self, supplied={**self.supplied, **tables})

    def for_districts(self, codes: Iterable[str] | None) -> Inputs:
        """Select districts by their codes in the master list; ``None`` keeps the current selection."""
        if codes is None:
            return self
        codes = set(codes)
        if unknown_codes := codes - self._master_list.keys():
            raise InputError(
                f"Unknown district codes: {', '.join(sorted(unknown_codes))}"
            )
        return self.for_district_ids(self._master_list[code] for code in codes)

    def for_district_ids(self, district_ids: Iterable[int]) -> Inputs:
        """Select districts by id."""
        selected_ids = tuple(sorted(district_ids))
        return (
            self
            if selected_ids == self.district_ids
            else replace(self, selected=selected_ids)
        )

    @property
    def district_ids(self) -> tuple[int, ...]:
        """The ids of the districts that a run on these inputs covers, including those with no data."""
        return (
            tuple(sorted(self._master_list.values()))
            if self.selected is None
            else self.selected
        )

    @cached_property
    def corrections(self) -> Corrections:
        """The corrections, rules and hooks for the selected districts, if any."""
        return Corrections(
            self.optional("district_corrections"),
            self.hooks,
            self.optional("district_rules"),
        )

    def optional(self, table: str) -> DataFrame | None:
        """Return the table, or ``None`` if it does not exist."""
        return self[table] if self.has(table) else None

    def uncorrected(self) -> Inputs:
        """Return a copy without the districts' corrections, rules and hooks."""
        empty_tables = {
            table: self[table].limit(0)
            for table in (*schemas.CORRECTION_TABLES, "entity_corrections")
        }
        return replace(self, hooks={}).with_tables(**empty_tables)

    def field_list(self, name: str) -> list[str] | None:
        """Read the export fields that the database expects from ``<name>.csv``, or return ``None`` if it is absent."""
        path = f"{self.folder}/{name}.csv"
        return (
            read_field_list(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )

    def validate(self, tables: Iterable[str] = tuple(schemas.TABLES)) -> None:
        """Raise ``InputError`` for missing tables or columns. A declared schema would silently read such columns as null."""
        results = run_concurrently(
            self.spark, *(partial(self._problem, table) for table in sorted(tables))
        )
        if errors := [error for error in results if error]:
            raise InputError("; ".join(errors))

    def _problem(self, table: str) -> str | None:
        if not self.has(table):
            return (
                None
                if table in schemas.OPTIONAL_TABLES
                else f"table {table} is missing"
            )
        present_or_optional = {
            *self._delivered_columns(table),
            *schemas.OPTIONAL_COLUMNS.get(table, ()),
        }
        missing_cols = [
            name
            for name in StructType.fromDDL(schemas.TABLES[table]).names
            if name not in present_or_optional
        ]
        return (
            f"table {table} lacks {', '.join(missing_cols)}" if missing_cols else None
        )

    def _delivered_columns(self, table: str) -> list[str]:
        if table in self.supplied:
            return self.supplied[table].columns
        path = self.path(table)
        return self.spark.read.load(
            path, format=path.rpartition(".")[2], header=True
        ).columns

    @cached_property
    def _master_list(self) -> dict[str, int]:
        districts_df = self._read("districts").select("district_code", "district_id")
        return dict(collect_with_limit(districts_df, MAX_DISTRICTS, "districts"))

    def _read(self, table: str) -> DataFrame:
        if table in self.supplied:
            return self.supplied[table]
        path = self.path(table)
        schema = schemas.TABLES[table]
        if not files.exists(self.spark, path):
            if table not in schemas.OPTIONAL_TABLES:
                raise InputError(f"table {table} is missing")
            return self.spark.createDataFrame([], schema).limit(0)
        if path.endswith(".csv"):
            return csv_reader(self.spark, schema).load(path)
        return self.spark.read.schema(schema).parquet(path)


def collect_district_ids(df: DataFrame) -> list[int]:
    """Collect the distinct district ids in ``df``."""
    return [
        row.district_id
        for row in collect_with_limit(
            df.select("district_id").distinct(), MAX_DISTRICTS, "districts"
        )
    ]


def collect_district_years(df: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct ``(district_id, fiscal_year)`` pairs in ``df``."""
    pairs_df = df.select("district_id", "fiscal_year").distinct()
    return [
        tuple(row)
        for row in collect_with_limit(
            pairs_df, MAX_DISTRICTS * MAX_YEARS, "years of districts"
        )
    ]
