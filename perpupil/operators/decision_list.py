"""Decision list classifier (Yarowsky, "Decision Lists for Lexical Ambiguity Resolution", 1994).

Each row has an array of features in ``clues``. Training records each feature's most frequent label and
a confidence score. Prediction uses the label of the row's highest-confidence feature. Training takes two
aggregations and scoring one join, with no limit on features or labels, and the model is a human-readable table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.operators.groups import aggregate, lookup_join

MODEL_SCHEMA = "clue STRING, suggested STRING, confidence DOUBLE"

# Pseudo-count added to the confidence denominator, so that rare features score lower.
CONFIDENCE_SMOOTHING = 1

# Add an empty-string feature to every row as a fallback that predicts the majority label.
_EXPLODE_FEATURES_EXPR = "explode(array_union(array_compact(clues), array(''))) AS clue"


def words_expr(text: str) -> str:
    """Return SQL that tokenizes text into lowercase words, skipping numbers. Null yields an empty array."""
    return rf"regexp_extract_all(lower(coalesce({text}, '')), r'\p{{L}}[\p{{L}}\p{{N}}]*', 0)"


def ngrams_expr(word_array: str) -> str:
    """Return SQL for the unigrams and bigrams of a word array."""
    return f"concat({word_array}, transform({word_array}, (word, i) -> word || ' ' || get({word_array}, i + 1)))"


def train(examples: DataFrame) -> DataFrame:
    """Train a model on rows with ``clues`` and a non-null ``label``."""
    counts = aggregate(
        examples.selectExpr("label", _EXPLODE_FEATURES_EXPR),
        ["clue", "label"],
        seen="count(*)",
    )
    return aggregate(
        counts,
        ["clue"],
        suggested="max(struct(seen, label)).label",
        confidence=f"max(seen) / (sum(seen) + {CONFIDENCE_SMOOTHING})",
    )


def predict(df: DataFrame, model: DataFrame, keys: list[str]) -> DataFrame:
    """Return the ``suggested`` label and its ``confidence`` per key. An empty model yields null and 0."""
    scored_features = lookup_join(
        df.selectExpr(*keys, _EXPLODE_FEATURES_EXPR), model, ["clue"]
    )
    predictions = aggregate(
        scored_features, keys, best="max(struct(confidence, suggested))"
    )
    return predictions.selectExpr(
        *keys, "best.suggested", "coalesce(best.confidence, 0D) AS confidence"
    )
