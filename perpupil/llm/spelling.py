"""Group rare spelling variants under frequent words at edit distance one.

``group_variants(count_words(extract_words(docs_df)))`` is the full pipeline. The texts are scanned once
and all later steps run on the vocabulary, so a very frequent word costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, regexp_extract_all

from perpupil.llm.columns import lower_ascii, text_or_empty
from perpupil.llm.part_enum import BLOCK_WORDS, PartEnum, find_one_edit_pairs
from perpupil.operators.groups import aggregate, derive_columns, lookup_join
from perpupil.scratch import materialize, materialize_with_cleanup

# Body of a regex character class covering ASCII letters and the Latin-1 accented range.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"
# Shorter words are too often one edit away from another real word.
MIN_LENGTH = 7


def extract_words(
    docs_df: DataFrame, min_length: int = MIN_LENGTH, letters: str = LATIN_LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters, with A to Z lowercased.

    Null or empty texts produce no rows, and duplicate rows are not deduplicated. Other columns are not
    read. Time and memory are linear in text length, even for very long texts.
    """
    words = regexp_extract_all(
        text_or_empty(), lit(f"[{letters}]{{{max(min_length, 1)},}}+"), 0
    )
    return docs_df.select("doc_id", explode(words).alias("word")).withColumn(
        "word", lower_ascii(col("word"))
    )


def count_words(
    words_df: DataFrame, min_length: int = MIN_LENGTH, min_count: int = 2
) -> DataFrame:
    """Return the count ``n`` of each non-null ``word`` with at least ``min_length`` code points and ``min_count`` occurrences."""
    counts_df = aggregate(
        words_df, ["word"], n=f"count_if(length(word) >= {min_length})"
    )
    return counts_df.filter(f"n >= {max(min_count, 1)}")


def group_variants(
    word_counts_df: DataFrame,
    dominance: int = 10,
    scheme: PartEnum = PartEnum(),
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Given ``word`` and ``n``, return one row per word with ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Two words are neighbours if they differ by one inserted, deleted or substituted code point. ``form`` is
    the word's most frequent neighbour (the smallest on a tie) if that is at least ``dominance`` times as
    frequent, and null otherwise. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Counts of duplicate words are summed. Rows with a null or empty word, or without a positive count, are
    ignored. Other columns are not read, and empty input produces empty output. Word length is unlimited.
    """
    if dominance <= 1:
        raise ValueError(
            "A form must be commoner than its variants, or forms could lead in a circle."
        )

    def build_groups() -> DataFrame:
        totals_df = aggregate(
            word_counts_df.filter("word != '' AND n > 0"), ["word"], n="bigint(sum(n))"
        )
        vocabulary_df = materialize(totals_df, "vocabulary")
        symmetric_pairs_df = find_one_edit_pairs(
            vocabulary_df, scheme, block_words
        ).selectExpr(
            "stack(2, word, other, other_n, other, word, n) AS (word, other, other_n)"
        )
        neighbours_df = aggregate(
            symmetric_pairs_df,
            ["word"],
            n_near="count(*)",
            best="min(struct(-other_n AS rank, other))",
        )
        is_dominant = f"-best.rank DIV {dominance} >= n"
        forms_df = vocabulary_df.join(neighbours_df, "word", "left").selectExpr(
            "word",
            f"IF({is_dominant}, best.other, NULL) AS form",
            "n",
            "coalesce(n_near, 0) AS n_near",
            f"IF({is_dominant}, -best.rank, NULL) AS form_n",
        )
        forms_df = materialize(forms_df, "forms")
        groups_df = derive_columns(
            forms_df.join(_find_roots(forms_df), "word", "left"),
            root="coalesce(root, word)",
        )
        return groups_df.select("word", "form", "root", "n", "n_near", "form_n")

    return materialize_with_cleanup(
        word_counts_df.sparkSession, "spelling-variants", build_groups
    )


def _find_roots(forms_df: DataFrame) -> DataFrame:
    """Find the ``root`` of each word that has a form, using pointer jumping.

    Counts at least double at each link, so a chain has at most 63 links and needs at most seven iterations.
    """
    pointers_df = forms_df.filter("form IS NOT NULL").selectExpr(
        "word", "form AS root", "true AS moved"
    )
    while not pointers_df.filter("moved").isEmpty():
        next_pointers_df = lookup_join(
            pointers_df,
            pointers_df.selectExpr("word AS root", "root AS onward"),
            ["root"],
        )
        next_pointers_df = next_pointers_df.selectExpr(
            "word", "coalesce(onward, root) AS root", "onward IS NOT NULL AS moved"
        )
        pointers_df = materialize(next_pointers_df, "roots")
    return pointers_df.drop("moved")
