"""Edge-case tests for row-level expressions."""

from __future__ import annotations

from perpupil.functions.accounts import parse_account_codes
from perpupil.functions.text import literal, title_case
from perpupil.operators.groups import derive_columns
from tests.support import make_df, collect_dicts, collect_tuples


def test_parses_both_account_number_formats_without_truncation(spark):
    all_nulls = (None,) * 5
    expected = {
        "10-102-18-0100-1000-131": (10, "102", "0100", 1000, 131),
        "10-5-100-1000-131": (10, "005", "0100", 1000, 131),
        "10-1234-12345-1000-007": (10, "1234", "12345", 1000, 7),
        "x-1-2-3 -1234567890": (None, "001", "0002", None, None),
        "10-1-2-3-131\n": (10, "001", "0002", 3, None),
        "----": (None, "000", "0000", None, None),
        "1-2-3-4": all_nulls,
        "1-2-3-4-5-6-7": all_nulls,
        "": all_nulls,
        None: all_nulls,
    }
    accounts_df = make_df(
        spark, "account_no STRING", [(account,) for account in expected]
    )
    assert {
        row[0]: row[1:]
        for row in collect_tuples(derive_columns(accounts_df, **parse_account_codes()))
    } == expected


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        "it's",
        "back\\slash\\",
        "${user.name}",
        "two\nlines",
        "100%_",
        "😀",
        "",
        None,
        -3,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_title_case_capitalises_after_spaces_and_hyphens(spark):
    expected = {
        "AFTER-SCHOOL  o'clock": "After-School  O'clock",
        " é-": " É-",
        "": "",
        None: None,
    }
    texts_df = make_df(spark, "text STRING", [(text,) for text in expected])
    assert {
        row["text"]: row["title"]
        for row in collect_dicts(derive_columns(texts_df, title=title_case("text")))
    } == expected
