"""Language identification that combines a text model with the declared language and a per-host prior.

    P(language | row)  ~  P(text | language) * P(declared | language) * P(language | host)

Only the text model is trained on labels. The other two factors are estimated from the corpus, where each
row votes for the language predicted from its text. The host's prior is smoothed towards that of its domain,
the domain's towards that of its suffix (``.de``), and the suffix's towards the whole corpus. Each level
excludes the votes of the next narrower level, and a row's own vote is left out, so the smoothing counts no
vote twice. For a long text the text model dominates; a short or ambiguous one is decided by the other factors.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    exp,
    from_json,
    get,
    lit,
    log,
    lower,
    map_from_entries,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from perpupil.llm.columns import bind_once, document_key, join_attributes
from perpupil.llm.text_model import UNDETERMINED, TextModel
from perpupil.operators.groups import lookup_join
from perpupil.scratch import materialize

# Weight of the parent level's prior, in votes, when smoothing a level.
SMOOTHING_PSEUDOCOUNT = 10.0
# Probability that a row's language is independent of its host, so a large host cannot override an unambiguous text.
OUTLIER_SHARE = 0.02
# Prior probability that a declared language is correct, before it is updated with corpus counts.
DECLARED_LANGUAGE_RELIABILITY = 0.9

_HOST_LEVELS = ("suffix", "domain", "host")
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
# Second-level public suffixes used by country-code registries, as in example.co.uk.
_TWO_LABEL_SUFFIX_PATTERN = r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z]{2,3})(?![a-z])""",
)
_MARKUP_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*>|&#?\w+;"
)


def extract_visible_text(html: Column) -> Column:
    """Strip tags, scripts, styles, comments and entities from a page."""
    return regexp_replace(html, _MARKUP_PATTERN, " ")


def extract_declared_language(html: Column) -> Column:
    """Return the primary language subtag from the ``html`` element, else the content-language meta tag, else null."""
    return lower(
        coalesce(
            *(
                nullif(regexp_extract(html, pattern, 1), lit(""))
                for pattern in _DECLARED_LANGUAGE_PATTERNS
            )
        )
    )


def identify_languages(
    evidence_df: DataFrame, model: TextModel, min_confidence: float = 0.7
) -> DataFrame:
    """Identify the language of each row, given ``key``, ``text``, ``declared`` and ``address`` (a URL or host).

    Returns ``key``, ``language``, ``confidence`` (its posterior), ``text_language`` (from the text alone) and
    ``accepted`` (a trained language with at least ``min_confidence``). A null declaration or address is ignored.
    A text that is null, empty or has no letters is undetermined with confidence 0. Ties are broken
    alphabetically. Every row gets a result, even if its key is null or duplicated, and empty input gives empty
    output. Each text, however long, is scored whole by one Python worker.
    """
    language_codes = lit(list(model.languages))
    scores = model.log_likelihoods(evidence_df.sparkSession, col("text"))
    declared_index = pmod(
        array_position(language_codes, col("declared")) - 1, size(language_codes)
    ).cast("int")
    host = nullif(regexp_extract(lower("address"), _HOST_PATTERN, 1), lit(""))
    scored_df = evidence_df.select(
        "key",
        scores.alias("scores"),
        declared_index.alias("declared"),
        host.alias("host"),
    )
    scored_df = materialize(scored_df, "language-scores").withColumn(
        "vote", _argmax(col("scores"))
    )

    votes_df = materialize(
        scored_df.filter("vote IS NOT NULL")
        .groupBy("host", "declared", "vote")
        .count(),
        "language-votes",
    )
    corpus_priors, declared_likelihoods = _estimate_corpus_probabilities(
        votes_df, len(model.languages)
    )

    def joint_log_probability(score: Column, language_index: Column) -> Column:
        declared_likelihood = coalesce(
            _array_literal(declared_likelihoods)[col("declared")][language_index],
            lit(1.0),
        )
        prior = _host_prior(
            language_index, _array_literal(corpus_priors)[language_index]
        )
        return (
            score
            + log(declared_likelihood)
            + log((1 - OUTLIER_SHARE) * prior + OUTLIER_SHARE / len(model.languages))
        )

    def max_posterior(log_probs: Column) -> Column:
        return 1 / bind_once(
            array_max(log_probs),
            lambda max_log_prob: aggregate(
                log_probs, lit(0.0), lambda acc, x: acc + exp(x - max_log_prob)
            ),
        )

    joint_df = lookup_join(
        scored_df, _aggregate_votes_by_level(votes_df), ["host"]
    ).withColumn("joint", transform("scores", joint_log_probability))
    predictions_df = joint_df.select(
        "key",
        coalesce(get(language_codes, _argmax(col("joint"))), lit(UNDETERMINED)).alias(
            "language"
        ),
        coalesce(max_posterior(col("joint")), lit(0.0)).alias("confidence"),
        coalesce(get(language_codes, "vote"), lit(UNDETERMINED)).alias("text_language"),
    )
    return predictions_df.withColumn(
        "accepted",
        (col("language") != UNDETERMINED) & (col("confidence") >= min_confidence),
    )


def filter_by_language(
    docs_df: DataFrame, model: TextModel, languages: Collection[str] | None = None
) -> DataFrame:
    """Keep the documents accepted as one of ``languages``, which defaults to all of the model's languages.

    The ``source`` column, if present, is used as the address. Documents without letters are dropped; duplicate
    rows are kept or dropped together.
    """
    predictions_df = identify_languages(
        extract_document_evidence(docs_df, document_key()), model
    )
    keep_condition = col("accepted") & col("language").isin(
        *(model.languages if languages is None else languages)
    )
    rejected_df = materialize(
        predictions_df.filter(~keep_condition).select("key").distinct(), "rejected"
    )
    return join_attributes(docs_df, document_key(), rejected_df, "left_anti")


def extract_document_evidence(docs_df: DataFrame, key: Column) -> DataFrame:
    """Extract evidence from plain documents: the text, any ``source``, and any language declared in leftover markup."""
    address = "source" if "source" in docs_df.columns else lit(None).cast("string")
    columns = key, "text", extract_declared_language(col("text")), address
    return docs_df.select(*columns).toDF("key", "text", "declared", "address")


def extract_page_evidence(pages_df: DataFrame, key: Column) -> DataFrame:
    """Extract evidence from web pages: the visible text and declared language in ``html``, and the ``url``."""
    columns = (
        key,
        extract_visible_text(col("html")),
        extract_declared_language(col("html")),
        "url",
    )
    return pages_df.select(*columns).toDF("key", "text", "declared", "address")


def _argmax(scores: Column) -> Column:
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def _array_literal(values: np.ndarray) -> Column:
    return from_json(
        lit(str(values.tolist())), "array<" * values.ndim + "double" + ">" * values.ndim
    )


def _estimate_corpus_probabilities(
    votes_df: DataFrame, num_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate P(language) and P(declared | language), collecting only one count per language pair."""
    counts = np.zeros((num_languages + 1, num_languages))
    for declared, vote, count in (
        votes_df.groupBy("declared", "vote").sum("count").collect()
    ):
        counts[num_languages if declared is None else declared, vote] = count
    declared_prior = (
        DECLARED_LANGUAGE_RELIABILITY * np.eye(num_languages)
        + (1 - DECLARED_LANGUAGE_RELIABILITY) / num_languages
    )
    smoothed_counts = counts[:num_languages] + SMOOTHING_PSEUDOCOUNT * declared_prior
    totals = counts.sum(axis=0) + 1
    return totals / totals.sum(), smoothed_counts / smoothed_counts.sum(axis=0)


def _aggregate_votes_by_level(votes_df: DataFrame) -> DataFrame:
    """Return each host's per-language and total vote counts at the suffix, domain and host levels."""
    last_labels = [substring_index("host", ".", -count) for count in (1, 2, 3)]
    domain = when(
        col("host").rlike(_TWO_LABEL_SUFFIX_PATTERN), last_labels[2]
    ).otherwise(last_labels[1])
    votes_df = votes_df.filter("host IS NOT NULL").withColumns(
        {"suffix": last_labels[0], "domain": domain}
    )
    hosts_df = votes_df.select(*_HOST_LEVELS).distinct()
    for level in _HOST_LEVELS:
        language_counts_df = votes_df.groupBy(level, "vote").agg(
            F.sum("count").alias("count")
        )
        level_counts_df = language_counts_df.groupBy(level).agg(
            map_from_entries(collect_list(struct("vote", "count"))).alias(
                f"{level}_votes"
            ),
            F.sum("count").alias(f"{level}_total"),
        )
        hosts_df = lookup_join(hosts_df, level_counts_df, [level])
    return materialize(hosts_df, "host-votes")


def _host_prior(language_index: Column, corpus_prior: Column) -> Column:
    """Compute P(language | host) from the corpus prior by applying Dirichlet smoothing at each level."""
    own_vote = (col("vote") == language_index).cast("long")
    language_votes = [
        *(
            coalesce(col(f"{level}_votes")[language_index], lit(0))
            for level in _HOST_LEVELS
        ),
        own_vote,
    ]
    total_votes = [*(col(f"{level}_total") for level in _HOST_LEVELS), lit(1)]
    smoothed = corpus_prior
    for level in range(len(_HOST_LEVELS)):
        votes = language_votes[level] - language_votes[level + 1]
        total = total_votes[level] - total_votes[level + 1]
        smoothed = (votes + SMOOTHING_PSEUDOCOUNT * smoothed) / (
            total + SMOOTHING_PSEUDOCOUNT
        )
    return coalesce(smoothed, corpus_prior)
