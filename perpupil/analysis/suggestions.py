"""Predict the categories and pay types that are missing from the mapping sheets.

Both models are trained on labelled rows from before the latest year. They then score all unlabelled rows
and the entire latest year, whose labels serve as a holdout set for measuring accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from perpupil.expenses.defaults import resolve_chart, with_default_subcode
from perpupil.functions.accounts import IS_PURCHASE
from perpupil.functions.text import literal
from perpupil.operators import decision_list
from perpupil.operators.decision_list import ngrams_expr, words_expr
from perpupil.operators.groups import derive_columns
from perpupil.payroll.pay import add_chart_pay_type


def suggest_subcodes(ledger: DataFrame, chart: DataFrame, model_path: str) -> DataFrame:
    """Train a default-category classifier on purchase descriptions and payees, save it, and return its predictions."""
    purchases = ledger.filter(IS_PURCHASE)
    with_subcodes = with_default_subcode(purchases, resolve_chart(chart))
    tokenized = derive_columns(
        with_subcodes, label="subcode", wording=words_expr("description")
    )
    examples = derive_columns(
        tokenized,
        clues=f"array_append({ngrams_expr('wording')}, 'payee: ' || lower(coalesce(name, '')))",
    )
    train_df, scoring_df = _split(examples, purchases)
    decision_list.train(train_df).write.parquet(model_path)
    model = ledger.sparkSession.read.schema(decision_list.MODEL_SCHEMA).parquet(
        model_path
    )
    return decision_list.predict(scoring_df, model, ["ledger_id", "label"])


def suggest_pay_types(pay_lines: DataFrame, chart: DataFrame) -> DataFrame:
    """Predict the pay type of cleaned pay lines from their description, function code and log-scaled amount."""
    tokenized = derive_columns(
        add_chart_pay_type(pay_lines, chart),
        label="pay_type",
        wording=words_expr("description"),
        purpose="'function: ' || CAST(u_function AS STRING)",
        size="'size: ' || CAST(floor(log2(abs(amount) + 1)) AS STRING)",
    )
    account_features = "array(purpose, size, purpose || ', ' || size, purpose || ', ' || array_join(wording, ' '))"
    train_df, scoring_df = _split(
        derive_columns(
            tokenized, clues=f"concat({ngrams_expr('wording')}, {account_features})"
        ),
        pay_lines,
    )
    return decision_list.predict(
        scoring_df, decision_list.train(train_df), ["line_id", "label"]
    ).drop("confidence")


def _split(examples: DataFrame, source: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split examples into a training set (labelled rows before the source's latest year) and a scoring set (the rest)."""
    latest_year = source.selectExpr("max(fiscal_year)").first()[0]
    is_training_row = f"label IS NOT NULL AND fiscal_year < {literal(latest_year)}"
    return examples.filter(is_training_row), examples.filter(f"NOT ({is_training_row})")
