"""Readers and writers for lossless CSV and the statewide database's pipe-delimited files."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType, DoubleType, StructField, StructType

from perpupil.buckets import get_bucket_count
from perpupil.errors import InputError
from perpupil.functions.text import literal
from perpupil.operators.groups import (
    BLOCK,
    aggregate,
    derive_columns,
    lookup_join,
    collect_with_limit,
    union_by_name,
)
from perpupil.operators.long_expressions import stop_filter_pushdown
from perpupil.scratch import materialize

ROWS_PER_EXPORT_FILE = 100_000
MAX_FIELDS = 10_000

# About 50 MB of text. Uncompressed, a class export is over 100 times the size of its class file.
MAX_UNCOMPRESSED_CELLS = 10_000_000
# zlib's fast levels (1-3) do not index the text they have just matched, so they miss much repetition in adjacent lines.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "SIX"}

# Helper columns present on the output of ``sort_in_file_order``.
FILE_ORDER_COLUMNS = ["_district", BLOCK, "_place", "_opens_file"]

CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True, eq=False)
class Export:
    """A dataset to export to the statewide database. Raises ``InputError`` if a listed field is missing.

    Attributes:
        rows: the data to export. Must contain the listed fields and ``lea_code``.
        fields: the columns to write, in order.
        census: a cheap-to-compute DataFrame with roughly the same row count per ``lea_code``, used to size the
            output files. If ``rows`` is partitioned into blocks, it must have exactly the same blocks.
    """

    rows: DataFrame
    fields: Sequence[str]
    census: DataFrame

    def __post_init__(self) -> None:
        available_cols = set(self.rows.columns)
        if missing_fields := [
            name for name in self.fields if name not in available_cols
        ]:
            raise InputError(
                f"The export lacks the fields: {', '.join(missing_fields)}"
            )

    @property
    def schema(self) -> StructType:
        """The schema of the exported fields."""
        return StructType([self.rows.schema[name] for name in self.fields])


def compute_field_coverage(
    df: DataFrame, columns: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Report each column's and field's status (exported, dropped or missing) and non-empty row count per district."""
    names = list(dict.fromkeys([*columns, *fields]))
    available_cols = df.columns
    # Some columns are named after categories, so their names may not be valid SQL identifiers.
    aliases = {name: f"column_{index}" for index, name in enumerate(available_cols)}
    count_cols = {name: f"filled_{aliases[name]}" for name in names if name in aliases}
    counts_df = aggregate(
        derive_columns(
            df.toDF(*map(aliases.get, available_cols)),
            district_id=aliases["district_id"],
        ),
        ["district_id"],
        **{
            count_col: f"count_if(string({aliases[name]}) != '')"
            for name, count_col in count_cols.items()
        },
    )

    def build_stack_row(name: str) -> str:
        position = fields.index(name) + 1 if name in fields else None
        status = (
            "missing"
            if name not in count_cols
            else "exported" if position else "dropped"
        )
        return f"{literal(name)}, '{status}', int({literal(position)}), {count_cols.get(name, '0L')}"

    stack_expr = f"stack({len(names)}, {', '.join(map(build_stack_row, names))})"
    return counts_df.selectExpr(
        "district_id", f"{stack_expr} AS (field, status, field_position, filled_rows)"
    )


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer that writes a header and preserves whitespace, quotes and line breaks."""
    return df.write.format("csv").options(header=True, **CSV_DIALECT)


def csv_reader(spark: SparkSession, schema: StructType | str) -> DataFrameReader:
    """Return a reader for ``csv_writer`` output that fails if a header or value does not match the schema.

    An empty field is read as null, and a quoted empty field as the empty string.
    """
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": "\0",
    }
    return (
        spark.read.format("csv")
        .schema(schema)
        .options(header=True, **CSV_DIALECT, **strict_options)
    )


def read_field_list(spark: SparkSession, path: str) -> list[str]:
    """Read the database's ordered field names from the ``field`` column of a CSV file."""
    fields_df = (
        spark.read.options(header=True, multiLine=True).csv(path).select("field")
    )
    return [
        row.field for row in collect_with_limit(fields_df, MAX_FIELDS, "export fields")
    ]


def _rename_columns_by_position(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """Return ``df`` with positional column names, and a mapping from old names to new.

    Export field names come from the data, so they may be invalid or ambiguous as SQL identifiers.
    """
    aliases = [f"_{position}" for position in range(len(df.columns))]
    return df.toDF(*aliases), dict(zip(df.columns, aliases, strict=True))


def write_export(
    export: Export,
    path: str,
    rows_per_file: int = ROWS_PER_EXPORT_FILE,
    plain_cells: float = MAX_UNCOMPRESSED_CELLS,
) -> None:
    """Write the export's fields for the statewide database, partitioned by lower-case ``lea_code``.

    The loader expects '|' as the delimiter, an empty string for null, and no quoting or escaping of any
    value. Quoting cannot be disabled in Spark's CSV writer, so lines are written as plain text.
    Large districts are split across multiple files, each starting with the header. Rows already in blocks
    keep their partitioning. An export of more than ``plain_cells`` values is written as ``.txt.gz``.
    """
    num_partitions = get_bucket_count(export.rows.sparkSession)
    sizing_df = derive_columns(export.census, district="lower(lea_code)")
    header = literal("|".join(export.fields))

    df, aliases = _rename_columns_by_position(export.rows)
    cell_exprs = ", ".join(
        _format_cell_expr(aliases[field.name], field) for field in export.schema
    )
    line_expr = f"concat_ws('|', {cell_exprs}) AS line"
    lea_code_col = aliases["lea_code"]
    if aliases.keys() >= set(FILE_ORDER_COLUMNS):
        output_df = _insert_headers(
            df.selectExpr(
                line_expr,
                *(f"{aliases[name]} AS {name}" for name in FILE_ORDER_COLUMNS),
            ),
            header,
        )
    elif BLOCK in aliases:
        lines_df = df.selectExpr(
            line_expr, f"{lea_code_col} AS lea_code", f"{aliases[BLOCK]} AS {BLOCK}"
        )
        output_df = _insert_headers(
            sort_in_file_order(lines_df, sizing_df, ["line"]), header
        )
    else:
        lines_df = df.selectExpr(f"lower({lea_code_col}) AS district", line_expr)
        output_df = _partition_into_files(
            lines_df, sizing_df, header, num_partitions, rows_per_file
        )
    compression_options = (
        _GZIP_OPTIONS if sizing_df.count() * len(export.fields) > plain_cells else {}
    )
    output_df.select("district", "line").write.options(
        **compression_options
    ).partitionBy("district").text(path)


def _partition_into_files(
    lines_df: DataFrame,
    sizing_df: DataFrame,
    header: str,
    num_partitions: int,
    rows_per_file: int,
) -> DataFrame:
    file_count_expr = f"least(ceil(count(*) / {rows_per_file}), {num_partitions})"
    file_counts_df = materialize(
        aggregate(sizing_df, ["district"], files=file_count_expr), "export-sizes"
    )
    headers_df = file_counts_df.selectExpr(
        "district",
        f"{header} AS line",
        "explode(sequence(0, files - 1)) AS file",
        "0 AS place",
    )
    joined_df = lookup_join(lines_df, file_counts_df, ["district"])
    body_df = joined_df.selectExpr(
        "district", "line", "pmod(xxhash64(line), files) AS file", "1 AS place"
    )

    # Assign a district's files to consecutive partitions, so no partition gets two headers for the same district.
    partition_id = expr(f"CAST(pmod(hash(district) + file, {num_partitions}) AS INT)")
    return (
        union_by_name(headers_df, body_df)
        .repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("district", "place")
    )


def sort_in_file_order(
    df: DataFrame, sizing_df: DataFrame, sort_cols: Sequence[str]
) -> DataFrame:
    """Sort rows within each block into output file order, and add the ``FILE_ORDER_COLUMNS``.

    Calling this before the rows are widened avoids sorting the formatted lines. Each task writes one file per
    district; ``_opens_file`` flags the first row of the district's first block in that task.
    """
    num_partitions = get_bucket_count(df.sparkSession)
    blocks_df = derive_columns(
        sizing_df,
        _district="lower(lea_code)",
        task=f"pmod(hash({BLOCK}), {num_partitions})",
    )
    first_blocks_df = aggregate(
        blocks_df, ["_district", "task"], **{BLOCK: f"min({BLOCK})"}
    )
    keyed_df = derive_columns(
        df, _district="lower(lea_code)", _place=f"struct({', '.join(sort_cols)})"
    )
    flagged_df = lookup_join(
        keyed_df,
        first_blocks_df.selectExpr("_district", BLOCK, "true AS _opens_file"),
        ["_district"],
    )
    is_first_row = (
        f"row_number() OVER (PARTITION BY _district, {BLOCK} ORDER BY _place) = 1"
    )
    return derive_columns(
        flagged_df.repartition(num_partitions, BLOCK),
        _opens_file=f"_opens_file AND {is_first_row}",
    )


def _insert_headers(lines_df: DataFrame, header: str) -> DataFrame:
    """Prepend the header to each file's first line. Spark skips the sort if the lines are already in file order."""
    sorted_df = lines_df.sortWithinPartitions("_district", BLOCK, "_place")
    return sorted_df.selectExpr(
        "_district AS district",
        f"IF(_opens_file, {header} || chr(10) || line, line) AS line",
    )


def read_export_lines(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read each non-header ``line`` of an export, with its ``cells`` and lower-case ``district`` code."""
    return (
        read_export_lines_with_headers(spark, schema, path)
        .filter("NOT is_header")
        .drop("is_header")
    )


def read_export_lines_with_headers(
    spark: SparkSession, schema: StructType, path: str
) -> DataFrame:
    """Read all lines of an export, flagging those that match the schema's header with ``is_header``."""
    lines_df = (
        spark.read.schema("value STRING, district STRING")
        .text(path)
        .withColumnRenamed("value", "line")
    )
    return derive_columns(
        lines_df,
        is_header=f"line = {literal('|'.join(schema.names))}",
        cells=r"split(line, r'\|')",
    )


def parse_export(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``cells`` to the typed columns ``_0``, ``_1``..., and set ``problem`` on lines that do not match the schema."""
    cell_exprs = [
        f"nullif(get(cells, {position}), '')" for position in range(len(schema))
    ]
    cast_exprs = {
        f"_{i}": f"try_cast({cell_exprs[i]} AS {field.dataType.simpleString()})"
        for i, field in enumerate(schema)
    }
    type_mismatch_exprs = [
        f"_{i} IS NULL AND {cell_exprs[i]} IS NOT NULL OR {_lost_precision_expr(f'_{i}', cell_exprs[i], field)}"
        for i, field in enumerate(schema)
    ]
    error_expr = f"""CASE
        WHEN size(cells) != {len(schema)} THEN 'field_count'
        WHEN array_contains(array({", ".join(type_mismatch_exprs)}), true) THEN 'field_type'
    END"""
    return derive_columns(
        derive_columns(lines_df, **cast_exprs), problem=error_expr
    ).drop("cells")


def read_export(spark: SparkSession, schema: StructType, path: str) -> DataFrame:
    """Read an export back. Values are not escaped, so a line corrupted by an embedded '|' or line break is an error."""
    parsed_df = stop_filter_pushdown(
        parse_export(read_export_lines(spark, schema, path), schema), "problem"
    )
    valid_df = parsed_df.filter(
        "IF(problem IS NULL, true, raise_error('Broken export line: ' || left(line, 200)) IS NULL)"
    )
    return valid_df.select(*(f"_{position}" for position in range(len(schema)))).toDF(
        *schema.names
    )


def _lost_precision_expr(typed_col: str, cell_expr: str, field: StructField) -> str:
    """Return a SQL predicate that is true if a decimal cast lost precision."""
    return (
        f"{typed_col} != try_cast({cell_expr} AS DECIMAL(38, 18))"
        if isinstance(field.dataType, DecimalType)
        else "false"
    )


def _format_cell_expr(column: str, field: StructField) -> str:
    """Return SQL that formats a value as a string. Most amounts are zero, which skips the cast and avoids -0.0."""
    string_expr = f"coalesce(CAST({column} AS STRING), '')"
    return (
        f"IF({column} = 0, '0.0', {string_expr})"
        if isinstance(field.dataType, DoubleType)
        else string_expr
    )
