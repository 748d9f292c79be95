"""Fill-in-the-middle (FIM): move the middle of a document to its end so a left-to-right model learns infilling.

Based on Bavarian et al., "Efficient Training of Language Models to Fill in the Middle" (2022). Each text is
split at two unit boundaries. A Python UDF stores the boundaries in a ``BoundarySet`` and selects the two
offsets; sampling, rearranging and restoring are Spark expressions. No shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import astuple, dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    conv,
    left,
    lit,
    make_valid_utf8,
    sha2,
    substr,
    substring_index,
    when,
)

from perpupil.llm.boundary_set import CHUNK_SIZE, BoundarySet
from perpupil.llm.columns import text_or_empty, unique_column_name

PLAIN_FORMAT = "plain"
# Segment order for each FIM format.
FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

# Given the code points before and after each position, returns whether a unit ends there.
BoundaryFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def words(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Mark word boundaries. A unit is a word with its leading ASCII whitespace, or the text's trailing whitespace."""
    return _is_whitespace(after) > _is_whitespace(before)


def lines(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Mark line boundaries. A unit is a line including its line feed."""
    return before == ord("\n")


def characters(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Mark every position as a boundary. A unit is one code point."""
    return np.ones(len(before), bool)


@dataclass(frozen=True)
class Sentinels:
    """The sentinel tokens that precede the three segments.

    No token may overlap itself or another, or rearranging a text could produce a spurious sentinel.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        is_nested = any(token in other for token, other in permutations(tokens, 2))
        has_overlap = any(
            other.startswith(token[i:])
            for token, other in product(tokens, tokens)
            for i in range(1, len(token))
        )
        if is_nested or has_overlap:
            raise ValueError(
                f"The sentinels {tokens} could be mistaken for each other."
            )


def apply_fill_in_middle(
    docs_df: DataFrame,
    boundary_fn: BoundaryFn = words,
    percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged ``output``.

    About ``percent`` percent of the documents are rearranged, and ``spm_percent`` percent of those use the
    suffix-first (SPM) format. Any segment may be empty. The remaining documents are plain: their output is
    their text and their segment lengths are null. Texts that contain a sentinel are always plain, as are
    empty and null texts, whose output is empty.

    Sampling depends only on the seed and ``doc_id`` (or the text if the id is null), so duplicate rows and
    reruns give the same result. Invalid UTF-8 is replaced first. Each text, however long, is processed whole by
    one Python worker, where its boundaries take about one bit per code point. Empty input gives empty output.
    """
    temp_columns = {
        name: unique_column_name(docs_df, name) for name in ("text", "digest", "cuts")
    }
    text, digest, splits = map(col, temp_columns.values())
    first_draw, second_draw, fim_draw, format_draw = (
        conv(digest.substr(pos, 8), 16, 10).cast("long") for pos in range(1, 32, 8)
    )

    @arrow_udf("units long, start long, end long")
    def split_offsets_udf(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        draws = zip(first_draws.to_pylist(), second_draws.to_pylist())
        offsets = [
            compute_split_offsets(doc_text.as_py(), boundary_fn, *draw_pair)
            for doc_text, draw_pair in zip(texts, draws)
        ]
        return pa.StructArray.from_arrays(
            np.array(offsets, np.int64).reshape(-1, 3).T, ["units", "start", "end"]
        )

    hash_input = concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), text))
    df = docs_df.withColumn(temp_columns["text"], make_valid_utf8(text_or_empty()))
    df = df.withColumn(temp_columns["digest"], sha2(hash_input, 256)).withColumn(
        temp_columns["cuts"], split_offsets_udf(text, first_draw, second_draw)
    )

    is_plain = (fim_draw % 100 >= percent) | (text == "")
    for token in astuple(sentinels):
        is_plain |= text.contains(token)
    df = df.withColumn(
        "form",
        when(is_plain, PLAIN_FORMAT)
        .when(format_draw % 100 < spm_percent, "spm")
        .otherwise("psm"),
    )

    start = splits["start"].cast("int")
    end = splits["end"].cast("int")
    segments = {
        "prefix": left(text, start),
        "middle": substr(text, start + 1, end - start),
        "suffix": substr(text, end + 1),
    }
    tagged_segments = {
        name: concat(lit(getattr(sentinels, name)), segment)
        for name, segment in segments.items()
    }
    is_fim = col("form") != PLAIN_FORMAT
    output_columns = {
        "n_units": splits["units"],
        "prefix_chars": when(is_fim, splits["start"]),
        "middle_chars": when(is_fim, splits["end"] - splits["start"]),
        "output": _case_by_format(
            lambda segment_order: concat(*map(tagged_segments.get, segment_order)),
            plain=text,
        ),
    }
    return df.withColumns(output_columns).drop(*temp_columns.values())


def restore_texts(df: DataFrame, sentinels: Sentinels = Sentinels()) -> DataFrame:
    """Add ``restored``, the text rebuilt from ``output`` and ``form``; null if either is null or ``form`` is unknown."""
    output = col("output")

    def restore_order(segment_order: tuple[str, ...]) -> Column:
        tokens = [getattr(sentinels, name) for name in segment_order]
        heads = [
            *(substring_index(output, next_token, 1) for next_token in tokens[1:]),
            output,
        ]
        segments = {
            name: substring_index(head, token, -1)
            for name, token, head in zip(segment_order, tokens, heads)
        }
        return concat(segments["prefix"], segments["middle"], segments["suffix"])

    return df.withColumn("restored", _case_by_format(restore_order, plain=output))


def compute_split_offsets(
    text: str, boundary_fn: BoundaryFn, first_draw: int, second_draw: int
) -> tuple[int, int, int]:
    """Return the unit count and the code point offsets of the two boundaries selected by the random draws."""
    offsets = find_boundaries(text, boundary_fn)
    start, end = sorted(
        offsets.select(draw % len(offsets)) for draw in (first_draw, second_draw)
    )
    return len(offsets) - 1, start, end


def find_boundaries(text: str, boundary_fn: BoundaryFn) -> BoundarySet:
    """Return the offsets of the start of the text and the end of each unit."""

    def iter_chunk_masks() -> Iterator[np.ndarray]:
        for start in range(0, len(text) + 1, CHUNK_SIZE):
            code_points = np.frombuffer(
                text[max(start - 1, 0) : start + CHUNK_SIZE].encode("utf-32-le"), "<u4"
            )
            inner_mask = boundary_fn(code_points[:-1], code_points[1:])
            mask = np.ones(min(CHUNK_SIZE, len(text) + 1 - start), bool)
            mask[int(start == 0) :][: len(inner_mask)] = inner_mask
            yield mask

    return BoundarySet(iter_chunk_masks())


def _is_whitespace(code_points: np.ndarray) -> np.ndarray:
    return (code_points == ord(" ")) | (code_points >= ord("\t")) & (
        code_points <= ord("\r")
    )


def _case_by_format(
    build_expr: Callable[[tuple[str, ...]], Column], plain: Column
) -> Column:
    case_expr = when(col("form") == PLAIN_FORMAT, plain)
    for fim_format, segment_order in FIM_FORMATS.items():
        case_expr = case_expr.when(col("form") == fim_format, build_expr(segment_order))
    return case_expr
