"""Detect and mask credentials in text using only Spark SQL functions.

Each rule's regex is compiled to a Boolean trigram query and evaluated against an inverted index, so the
regex only runs on candidate documents. A regex with no required trigrams, such as a run of hex digits,
runs on every text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    col,
    concat,
    decode,
    encode,
    flatten,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from perpupil.llm.columns import (
    bind_once,
    cumulative_sum,
    text_or_empty,
    unique_column_name,
)
from perpupil.llm.trigram_index import build_index, mark_candidates
from perpupil.llm.trigram_query import MATCH_ALL, trigram_query


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. The Java regex is matched left to right, without overlaps.

    The secret is the capture ``group``, which must end the match, and is reported only if it has at least
    ``min_length`` characters. Its span covers that group, or the entire match if ``whole_match`` is set.
    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


# Values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Credentials with a published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}KEY-----",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)(?=@)", group=1),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# Masking hides only the assigned value, but reported spans cover the whole assignment, including the name.
REPORT_RULES = (
    tuple(replace(rule, whole_match=True) for rule in BASE_RULES) + FORMAT_RULES
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``, an array of (``kind``, ``start``, ``end``) spans in code points, with ``end`` exclusive.

    Spans are sorted by start, then by rule order. A null or empty text has no spans. Each row is verified
    against its own text, so null and duplicate ids do not affect the result. ``index`` is a materialized
    ``build_index`` result that covers these documents; it is built if omitted.
    A very long text is scanned in a single task. Empty input produces empty output.
    """
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != MATCH_ALL
    }
    flags_col = unique_column_name(docs, "candidate")
    if queries:
        docs = mark_candidates(
            docs,
            build_index(docs) if index is None else index,
            list(queries.values()),
            flags_col,
        )
    is_candidate = {rule: col(flags_col)[i] for i, rule in enumerate(queries)}

    matches = [
        when(is_candidate.get(rule, lit(True)), _split_on_matches(rule, i))
        for i, rule in enumerate(rules)
    ]
    spans = sort_array(
        flatten(transform(array_compact(array(*matches)), _compute_spans))
    )
    secrets = transform(
        spans,
        lambda span: _named_struct(
            kind=span["kind"], start=span["start"], end=span["end"]
        ),
    )
    return docs.withColumn("secrets", secrets).drop(flags_col)


def _split_on_matches(rule: Rule, rule_index: int) -> Column:
    """Split the text into the rule's matches and the gaps between them. Return null if there are no matches."""
    text = text_or_empty()
    parts = _named_struct(
        kind=lit(rule.kind),
        order=lit(rule_index),
        min_length=lit(rule.min_length),
        whole_match=lit(rule.whole_match),
        gaps=split(text, rule.pattern),
        matches=regexp_extract_all(text, lit(rule.pattern), 0),
        secrets=regexp_extract_all(text, lit(rule.pattern), rule.group),
    )
    return when(text.rlike(rule.pattern), parts)


def _compute_spans(parts: Column) -> Column:
    """Compute the spans for one rule. Each end offset is the cumulative sum of the gap and match lengths."""

    def make_span(end: Column, span_text: Column) -> Column:
        return _named_struct(
            start=end - length(span_text),
            order=parts["order"],
            end=end,
            kind=parts["kind"],
        )

    lengths = zip_with(
        parts["gaps"], parts["matches"], lambda gap, match: length(gap) + length(match)
    )
    span_texts = when(parts["whole_match"], parts["matches"]).otherwise(
        parts["secrets"]
    )
    spans = zip_with(cumulative_sum(array_compact(lengths)), span_texts, make_span)
    return F.filter(
        spans, lambda _, i: length(parts["secrets"][i]) >= parts["min_length"]
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def mask_secrets(scanned: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the ``secrets`` spans in ``text`` with ``mask``, merging overlaps. Other texts are unchanged."""
    # UTF-32 is fixed-width, so slicing by code point does not have to scan the preceding text.
    utf32_text = encode("text", "UTF-32")
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def redact(content: Column) -> Column:
        def extract_gap(gap_start: Column, gap_end: Column) -> Column:
            gap_bytes = substring(
                content,
                (4 * gap_start + 1).cast("int"),
                (4 * (gap_end - gap_start)).cast("int"),
            )
            return when(
                gap_start <= gap_end,
                decode(concat(byte_order_mark, gap_bytes), "UTF-32"),
            )

        # Unmasked text lies between the nth smallest span end and the start of span n + 1.
        ends = array_prepend(sort_array("secrets.end"), lit(0).cast("long"))
        starts = array_append("secrets.start", length("text").cast("long"))
        return array_join(zip_with(ends, starts, extract_gap), mask)

    return scanned.withColumn(
        "text",
        when(size("secrets") > 0, bind_once(utf32_text, redact)).otherwise(col("text")),
    )
