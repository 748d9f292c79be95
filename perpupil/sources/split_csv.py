"""Parallel reader for multiline CSV files, i.e. files with line breaks inside quoted fields.

Spark reads such a file in a single task, because a split cannot tell whether it starts inside quotes. However,
only lines with an odd number of quotes change the quote state. Each split therefore lists these *toggles*, and a
cumulative count over the preceding splits shows whether it starts inside a field. The lines between an opening
and a closing toggle are then concatenated, even across splits. Every other line is already a complete record.

This assumes that quotes only enclose whole fields. Files with a stray quote are detected and fall back to Spark's reader.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_csv

from perpupil import files
from perpupil.functions.text import literal, string_array
from perpupil.operators.groups import aggregate, derive_columns, union_by_name
from perpupil.scratch import materialize
from perpupil.sources.delimited import CSV_DIALECT, csv_reader

# Maps a file's column names, in order, to their data types.
CsvLayout = Mapping[str, str]

_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",\r]*+)'
_COMPLETE_RECORD_PATTERN = literal(rf"\A(?:{_FIELD_PATTERN},)*+{_FIELD_PATTERN}\r?\z")
_UNCLOSED_QUOTE_PATTERN = literal(
    rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
# Prepend the opening quote so that a line starting inside a quoted field can be matched with the same patterns.
_CONTINUATION_LINE_EXPR = """('"' || line)"""


def read_csv_in_splits(
    spark: SparkSession, paths: Sequence[str], layouts: Sequence[CsvLayout]
) -> DataFrame:
    """Read CSV records along with their source ``file``. Each file's header must match one of the layouts.

    Missing columns and empty fields are read as null. A value that does not match its type raises an error.
    The lines are read once and materialized, which keeps their line numbers stable for the later steps.
    """
    lines = materialize(_read_numbered_lines(spark, paths), "csv-lines")
    splits = materialize(_summarize_splits(lines, layouts), "csv-splits")
    valid_splits = splits.filter("layout IS NOT NULL")
    fragments = materialize(_pieces(valid_splits), "csv-pieces")

    valid_lines = lines.join(
        valid_splits.filter("split = 0").selectExpr(
            "file", "layout", "first AS header_no"
        ),
        "file",
    )
    single_line_records = valid_lines.filter(
        "line_no != header_no AND btrim(line, ' \t\r') != ''"
    ).join(fragments, "line_no", "left_anti")
    concat_lines_expr = (
        "array_join(sort_array(collect_list(struct(split, line_no, line))).line, '\n')"
    )
    multiline_records = aggregate(
        valid_lines.join(fragments, "line_no"),
        ["file", "layout", "record"],
        line=concat_lines_expr,
    )
    records = derive_columns(
        union_by_name(single_line_records, multiline_records),
        line="IF(endswith(line, '\r'), left(line, length(line) - 1), line)",
    )

    fallback_paths = [
        unquote(file)
        for (file,) in splits.filter("layout IS NULL AND split = 0")
        .select("file")
        .collect()
    ]
    layout_by_path = {
        path: _match_layout(files.read_first_line(spark, path), layouts)
        for path in fallback_paths
    }
    dfs = []
    for layout_index, layout in enumerate(layouts):
        schema = ", ".join(f"{name} {data_type}" for name, data_type in layout.items())
        parsed = from_csv(
            "line", schema, {**CSV_DIALECT, "mode": "FAILFAST", "nullValue": ""}
        ).alias("parsed")
        dfs.append(
            records.filter(f"layout = {layout_index}")
            .select(parsed, "file")
            .select("parsed.*", "file")
        )
        if matching_paths := [
            files.escape_glob(path)
            for path in fallback_paths
            if layout_by_path[path] is layout
        ]:
            reader = csv_reader(spark, schema).option("nullValue", "")
            dfs.append(
                reader.load(matching_paths).selectExpr(
                    "*", "_metadata.file_path AS file"
                )
            )
    return union_by_name(*dfs)


def _read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each ``line`` with a unique ``line_no`` that is consecutive within its ``file`` and ``split``."""
    return spark.read.text(
        [files.escape_glob(path) for path in paths], lineSep="\n"
    ).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line_no",
        "value AS line",
        """octet_length(value) - octet_length(replace(value, '"')) AS quotes""",
    )


def _summarize_splits(lines: DataFrame, layouts: Sequence[CsvLayout]) -> DataFrame:
    """Return each split's ``first`` and ``last`` line, its ``toggles``, and the file's toggle count ``before`` it.

    ``layout`` is null unless the file has a known header and all of its quotes are in valid positions.
    """
    toggle_expr = f"struct(line_no, line RLIKE {_UNCLOSED_QUOTE_PATTERN} AS opens, {_CONTINUATION_LINE_EXPR} RLIKE {_COMPLETE_RECORD_PATTERN} AS closes)"
    preserves_quote_state = f"line RLIKE {_COMPLETE_RECORD_PATTERN} OR {_CONTINUATION_LINE_EXPR} RLIKE {_UNCLOSED_QUOTE_PATTERN}"
    splits = aggregate(
        lines,
        ["file", "split"],
        first="min(line_no)",
        last="max(line_no)",
        header="min_by(IF(split = 0, line, NULL), line_no)",
        toggles=f"sort_array(collect_list(IF(quotes % 2 = 1, {toggle_expr}, NULL)))",
        sound=f"bool_and(quotes = 0 OR quotes % 2 = 1 OR {preserves_quote_state})",
    )
    splits = derive_columns(
        splits,
        before="sum(size(toggles)) OVER (PARTITION BY file ORDER BY split) - size(toggles)",
    )
    has_misplaced_quote = "array_contains(transform(toggles, (own, i) -> IF((before + i) % 2 = 0, own.opens, own.closes)), false)"
    file_window = "OVER (PARTITION BY file)"
    is_well_formed = f"bool_and(sound AND NOT {has_misplaced_quote}) {file_window} AND sum(size(toggles)) {file_window} % 2 = 0"
    header = f"""replace(rtrim('\r', max(header) {file_window}), '"')"""
    layout_index = f"nullif(array_position({string_array(map(','.join, layouts))}, {header}), 0) - 1"
    return derive_columns(
        splits,
        layout=f"IF({is_well_formed}, {layout_index}, NULL)",
        toggles="toggles.line_no",
    ).drop("header", "sound")


def _pieces(splits: DataFrame) -> DataFrame:
    """Return the ``line_no`` of every line in a multiline record, with that ``record``'s number within its file."""
    boundaries_expr = """IF(before % 2 = 1, array(first), array()) || toggles
        || IF((before + size(toggles)) % 2 = 1, array(last), array())"""
    range_expr = "struct(before DIV 2 + i AS record, ends[2 * i] AS low, ends[2 * i + 1] AS high)"
    explode_ranges_expr = f"inline(transform(array_repeat(0, int(size(ends) / 2)), (zero, i) -> {range_expr}))"
    line_ranges = splits.selectExpr(
        "before", f"explode(array({boundaries_expr})) AS ends"
    ).selectExpr(explode_ranges_expr)
    return line_ranges.selectExpr("record", "explode(sequence(low, high)) AS line_no")


def _match_layout(header: str, layouts: Sequence[CsvLayout]) -> CsvLayout:
    return max(
        layouts, key=lambda layout: len(layout) * all(name in header for name in layout)
    )
