"""Tests for language identification on held-out texts, and for disambiguation by HTML metadata and URLs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, when

from perpupil.llm import queries
from perpupil.llm.language import (
    identify_languages,
    filter_by_language,
    extract_page_evidence,
)
from perpupil.llm.text_model import TextModel, train_text_model
from tests.llm.support import assert_extra_columns_unchanged, make_documents
from tests.support import data_dir, make_df, collect_dicts, collect_tuples

# Synthetic training texts of the same length, so that their shared word favours neither language.
ENGLISH = "the weather will be fine on monday so they walk to the old hotel"
GERMAN = "am montag wird das wetter schön und wir gehen zum neuen hotel"
AMBIGUOUS_TEXT = "hotel"
EVIDENCE_SCHEMA = "key string, text string, declared string, address string"


@pytest.fixture(scope="module")
def model(spark) -> TextModel:
    rows = [
        (1, ENGLISH, "en"),
        (2, GERMAN, "de"),
        (3, "unlabelled", None),
        (None, None, "fr"),
        (5, "123", "es"),
    ]
    return train_text_model(
        make_df(spark, "doc_id long, text string, lang string", rows)
    )


def test_training_ignores_labels_without_alphabetic_text(model):
    assert model.languages == ("de", "en", "und")


def test_held_out_documents_are_identified(spark):
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    model = train_text_model(docs.filter("hash(text) % 2 = 0"), sample_per_language=40)
    held_out = docs.filter("hash(text) % 2 != 0").selectExpr(
        "lang", "text", "string(NULL)", "source"
    )
    result = collect_dicts(
        identify_languages(held_out.toDF("key", "text", "declared", "address"), model)
    )
    assert sum(
        row["accepted"] and row["language"] == row["key"] for row in result
    ) >= 0.98 * len(result)


def test_metadata_resolves_ambiguous_text_but_does_not_override_clear_text(
    spark, model
):
    background_rows = [
        (None, GERMAN, "de", f"https://site{n}.example.de/") for n in range(40)
    ]
    background_rows += [(None, GERMAN, None, "http://www.verlag.co.uk/a")] * 30 + [
        (None, ENGLISH, None, "intl.example.de")
    ] * 60
    background_rows += [
        (None, ENGLISH, "en", f"https://shop{n}.co.uk/") for n in range(200)
    ]
    background_rows += [
        (None, GERMAN, None, f"https://laden{n}.de/") for n in range(200)
    ]
    cases = {
        "declared": (AMBIGUOUS_TEXT, "de", None, "de"),
        "suffix": (AMBIGUOUS_TEXT, None, "HTTP://user@Unseen.DE.:8080/en", "de"),
        "other suffix": (AMBIGUOUS_TEXT, None, "unseen.co.uk", "en"),
        "domain over suffix": (AMBIGUOUS_TEXT, None, "https://neu.verlag.co.uk", "de"),
        "host over domain": (
            AMBIGUOUS_TEXT,
            None,
            "https://intl.example.de/x?y=z",
            "en",
        ),
        "text over all": (ENGLISH, "de", "https://site1.example.de/", "en"),
    }
    rows = background_rows + [(name, *case[:3]) for name, case in cases.items()]
    result = identify_languages(make_df(spark, EVIDENCE_SCHEMA, rows), model).filter(
        "key IS NOT NULL AND accepted"
    )
    assert dict(collect_tuples(result, "key", "language")) == {
        name: case[3] for name, case in cases.items()
    }


def test_extracts_declared_language_and_visible_text_from_html(spark):
    pages = [
        (
            1,
            "u",
            '<HTML dir=ltr xml:lang="DE-at"><script>x="</p>"</script><!-- <b> --><p>Gut&amp;so</p>',
        ),
        (
            2,
            None,
            "<meta content='fr' http-equiv=Content-Language><style>p{}</style>oui<script>unclosed",
        ),
        (3, "u", '<html lang="english">hi'),
        (4, None, None),
    ]
    result = collect_tuples(
        extract_page_evidence(
            make_df(spark, "page_id long, url string, html string", pages),
            col("page_id"),
        )
    )
    actual = [(text and text.split(), declared) for _, text, declared, _ in result]
    assert actual == [
        (["Gut", "so"], "de"),
        (["oui"], "fr"),
        (["hi"], None),
        (None, None),
    ]


def test_edge_case_rows_are_filtered_by_their_own_text(spark, model):
    accepted_rows = [
        (1, ENGLISH),
        (1, ENGLISH),
        (None, GERMAN),
        (2, ENGLISH * 20 + GERMAN * 40_000),
    ]
    rejected_rows = [
        (1, "这不是训练过的语言"),
        (None, None),
        (3, ""),
        (4, "12 + 30 = 42"),
        (5, "qxzj kqvx zzjq"),
    ]
    docs = make_documents(spark, accepted_rows + rejected_rows).withColumn(
        "source", when(col("doc_id") > 1, "src")
    )
    result = collect_dicts(filter_by_language(docs, model))
    assert sorted(row["text"] for row in result) == sorted(
        text for _, text in accepted_rows
    )
    assert_extra_columns_unchanged(result)
    assert collect_tuples(filter_by_language(docs, model, ["en"]), "doc_id") == [
        (1,),
        (1,),
    ]


def test_empty_input_trains_no_languages_and_returns_empty_result(spark):
    docs = make_df(spark, "doc_id long, text string, lang string, source string", [])
    model = train_text_model(docs)
    assert model.languages == ("und",)
    assert filter_by_language(docs, model).isEmpty()


def test_query_classifies_every_sample_document_and_page(spark, sample, sample_texts):
    result = collect_dicts(queries.language_id(spark, sample))
    assert sorted(row["doc_id"] for row in result if row["page_id"] is None) == sorted(
        sample_texts
    )
    assert (
        len(result)
        == len(sample_texts) + spark.read.parquet(f"{sample}/pages.parquet").count()
    )
    assert all(0 <= row["confidence"] <= 1 for row in result)
    assert sum(row["accepted"] for row in result) > 0.95 * len(result)
