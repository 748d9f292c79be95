"""Find all word pairs at edit distance 1 using an equi-join on PartEnum signatures.

Each word is a binary vector with one dimension per letter occurrence (first "a", second "a" and so on).
An insertion or deletion flips one bit, and a substitution flips two. The dimensions are partitioned into
parts, and a signature is the vector's projection onto all but k parts, where k bits may differ. Enumerating
every such projection guarantees that similar words share a signature (Arasu, Ganti and Kaushik, "Efficient
Exact Set-Similarity Joins", 2006).

The vectors ignore letter order, so signatures alone would match all anagrams. Words are therefore compared
within *blocks* of bounded size. An initial block holds the words of two adjacent lengths, with the edit at any
position. An oversized block is split by halving the edit range and grouping the words that match outside each half.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from perpupil.functions.text import sql_literals, string_array
from perpupil.operators.groups import aggregate, attach, derive_columns, union_by_name
from perpupil.scratch import materialize

BLOCK_WORDS = 2048

# Up to this many of the most frequent letters are balanced across parts by frequency; the rest are hashed.
_MAX_WEIGHTED_LETTERS = 256
# Spark's edit distance is quadratic, so longer words are compared by their suffixes after the first mismatch.
_SHORT_WORD_BYTES = 64

_FIRST_DIFFERENCE_EXPR = "int(array_position(zip_with(split(word, ''), split(other, ''), (a, b) -> a <=> b), false))"
_ONE_EDIT_PREDICATE = f"""word != other AND IF(
    octet_length(word) <= {_SHORT_WORD_BYTES},
    levenshtein(word, other, 1) = 1,
    length(word) - length(other) IN (0, 1) AND endswith(other, substr(word, {_FIRST_DIFFERENCE_EXPR} + 1))
)"""


@dataclass(frozen=True)
class PartEnum:
    """A signature scheme that partitions the dimensions into ``groups`` groups of ``parts`` parts each.

    More parts produce more signatures and fewer false positives. More groups have the opposite effect.
    """

    groups: int = 1
    parts: int = 4

    def __post_init__(self) -> None:
        if self.groups < 1 or self.parts <= 2 // self.groups:
            raise ValueError("A signature must keep at least one part.")

    def projections(self, distance: int) -> list[tuple[int, ...]]:
        """Return sets of parts such that any two vectors within this Hamming distance agree on at least one set.

        By the pigeonhole principle, some group has at most ``distance // groups`` differing bits, which affect
        at most that many of its parts.
        """
        n_kept = self.parts - distance // self.groups
        starts = range(0, self.groups * self.parts, self.parts)
        return [
            subset
            for start in starts
            for subset in combinations(range(start, start + self.parts), n_kept)
        ]


def find_one_edit_pairs(
    words: DataFrame, scheme: PartEnum = PartEnum(), block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return the distinct word pairs that differ by one inserted, deleted or substituted code point.

    ``words`` is a materialized table with one row per ``word`` and its count ``n``. Returns ``word``, ``n``,
    ``other`` and ``other_n``. The result does not depend on the scheme or the block size.
    """
    return (
        generate_candidate_pairs(words, scheme, block_words)
        .filter(_ONE_EDIT_PREDICATE)
        .distinct()
    )


def generate_candidate_pairs(
    words: DataFrame, scheme: PartEnum, block_words: int
) -> DataFrame:
    """Return one row per signature shared by two words in the same block, with the longer word first."""
    members = _assign_blocks(
        _add_part_digests(words, scheme.groups * scheme.parts), block_words
    )
    longer = members.filter("length(word) = span")
    shorter = members.filter("length(word) < span")

    def join_with(others: DataFrame, distance: int) -> DataFrame:
        signatures = ", ".join(
            f"xxhash64(block, {i}, {', '.join(f'parts[{part}]' for part in projection)})"
            for i, projection in enumerate(scheme.projections(distance))
        )
        signature = f"explode(array({signatures})) AS signature"
        right_df = others.selectExpr("word AS other", "n AS other_n", signature)
        # Force a sort-merge join: Spark does not account for the explode and would underestimate both sides.
        return (
            longer.selectExpr("word", "n", signature)
            .join(right_df.hint("merge"), "signature")
            .drop("signature")
        )

    return union_by_name(
        join_with(longer, distance=2).filter("word < other"),
        join_with(shorter, distance=1),
    )


def _add_part_digests(words: DataFrame, n_parts: int) -> DataFrame:
    """Add ``parts``, an array with one order-independent digest of the word's letters per part."""
    letter_counts = aggregate(
        words.selectExpr("explode(split(word, '')) AS letter"),
        ["letter"],
        uses="count(*)",
    )
    weights, part_map = [0] * n_parts, {}
    for letter, count in letter_counts.orderBy(desc("uses"), "letter").take(
        _MAX_WEIGHTED_LETTERS
    ):
        part_map[letter] = weights.index(min(weights))
        weights[part_map[letter]] += count
    map_expr = f"map_from_arrays({string_array(part_map)}, CAST(array({sql_literals(part_map.values())}) AS ARRAY<INT>))"
    part_expr = f"coalesce({map_expr}[letter], pmod(hash(letter), {n_parts}))"
    encoded = derive_columns(
        words,
        parts=f"transform(split(word, ''), letter -> struct({part_expr} AS part, hash(letter) AS code))",
    )
    digest = "aggregate(parts, 0L, (total, letter) -> total + IF(letter.part = own, letter.code, 0))"
    encoded = encoded.selectExpr("word", "n", "explode(array(parts)) AS parts")
    return materialize(
        derive_columns(
            encoded, parts=f"transform(sequence(0, {n_parts - 1}), own -> {digest})"
        ),
        "letter-vectors",
    )


def _assign_blocks(words: DataFrame, max_block_size: int) -> DataFrame:
    """Return one row per word and ``block``, excluding singleton blocks.

    ``span`` is the length of the block's longer words, and the edit lies in [``start``, ``end``). If that range
    is a single position, the block has at most one word per letter of the alphabet, all within one edit.
    """
    spans = words.selectExpr(
        "*", "explode(array(length(word), length(word) + 1)) AS span"
    )
    rows = derive_columns(spans, start="0", end="span")
    final_blocks = []
    needs_split = f"members > {max_block_size} AND end - start > 1"
    midpoint = "shiftright(start + end, 1)"
    while True:
        rows = derive_columns(
            rows,
            block="xxhash64(span, start, end, left(word, start), right(word, span - end))",
        )
        rows = materialize(
            attach(rows, ["block"], members="count(*)").filter("members > 1"),
            "word-blocks",
        )
        final_blocks.append(rows.filter(f"NOT ({needs_split})"))
        if rows.filter(needs_split).isEmpty():
            return union_by_name(*final_blocks)
        halves = f"stack(2, start, {midpoint}, {midpoint}, end) AS (start, end)"
        rows = rows.filter(needs_split).selectExpr(*spans.columns, halves)
