"""Tests for the generic DataFrame operators, checked against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
import statistics

import numpy as np
import pytest

from perpupil.operators.fill import fill_gaps
from perpupil.operators.fuzzy import join_within_one_edit
from perpupil.operators.graph import greedy_matching, connected_components
from perpupil.operators.groups import (
    attach,
    lookup_join,
    flag_membership,
    compute_modes,
    collect_with_limit,
)
from perpupil.operators.statistics import exact_median, fit_least_squares
from tests.support import make_df, collect_dicts, collect_tuples


def test_null_keys_form_a_group(spark):
    df = make_df(spark, "key STRING, n INT", [("a", 1), (None, 2), (None, 3), ("", 4)])
    assert collect_tuples(attach(df, ["key"], total="sum(n)"), "n", "total") == [
        (1, 1),
        (2, 5),
        (3, 5),
        (4, 4),
    ]
    members_df = make_df(spark, "key STRING", [(None,), (None,)])
    flagged_df = flag_membership(df, members_df, ["key"], "listed")
    assert collect_tuples(flagged_df, "n", "listed") == [
        (1, False),
        (2, True),
        (3, True),
        (4, False),
    ]
    assert collect_tuples(lookup_join(df, members_df, ["key"], "left_anti"), "n") == [
        (1,),
        (4,),
    ]


def test_modes_count_nulls_and_break_ties_by_first_occurrence(spark):
    df = make_df(
        spark,
        "key INT, position INT, text STRING, number INT",
        [
            (1, 1, "z", 5),
            (1, 2, "a", None),
            (1, 3, "a", None),
            (1, 4, "z", 7),
            (None, 5, None, 1),
            (None, 6, "b", 2),
        ],
    )
    assert collect_tuples(
        compute_modes(df, ["key"], "position", word="text", count="number")
    ) == [(1, "z", None), (None, None, 1)]


def test_collect_with_limit_raises_when_limit_exceeded(spark):
    assert len(collect_with_limit(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_with_limit(spark.range(4), 3, "things")


@pytest.mark.parametrize("window_rows", [0, 3, 100, 1_000])
def test_fill_gaps_is_independent_of_which_groups_are_split(
    spark, configure, window_rows
):
    configure(
        {
            "spark.sql.shuffle.partitions": "30",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(window_rows)
    rows = [
        (
            pos,
            rng.choice([None, 1, 1, 1, 2, pos]),
            *(pos if rng.random() < 0.08 else None for _ in "ab"),
        )
        for pos in range(-150, 150)
    ]

    def get_expected_value(row, col_idx):
        non_null_values = [
            other[col_idx]
            for other in rows
            if other[1] == row[1] and other[col_idx] is not None
        ]
        return max(
            (value for value in non_null_values if value <= row[0]),
            default=min(non_null_values, default=None),
        )

    df = make_df(spark, "position BIGINT, key INT, a INT, b INT", rows)
    filled_df = fill_gaps(df, ["key"], ["a", "b"], "position", window_rows)
    assert collect_tuples(filled_df) == [
        (*row[:2], get_expected_value(row, 2), get_expected_value(row, 3))
        for row in rows
    ]


def _single_edit_variants(text: str, alphabet: str) -> set[str]:
    splits = [(text[:i], text[i:]) for i in range(len(text) + 1)]
    return {
        *(head + tail[1:] for head, tail in splits),
        *(
            head + char + tail[skip:]
            for head, tail in splits
            for char in alphabet
            for skip in (0, 1)
        ),
        *(head + tail[1::-1] + tail[2:] for head, tail in splits),
    } - {text}


def test_fuzzy_join_finds_each_pair_within_one_edit_exactly_once(spark):
    alphabet = "aé😀"
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product(alphabet, repeat=length)
    ]
    left_df = make_df(
        spark, "scope INT, one STRING", [(1, text) for text in [*texts, None]]
    )
    right_df = make_df(
        spark,
        "scope INT, other STRING",
        [(1, text) for text in [*texts, None]] + [(2, "aa")],
    )
    expected = [(text, text, 0) for text in texts]
    expected += [
        (text, variant, 1)
        for text in texts
        for variant in _single_edit_variants(text, alphabet)
        if len(variant) < 6
    ]
    pairs_df = join_within_one_edit(left_df, right_df, ["scope"], "one", "other")
    assert collect_tuples(pairs_df, "one", "other", "edits") == sorted(expected)


def test_connected_components_handles_long_chains_and_isolates_scopes(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [(1, *pair) for pair in itertools.pairwise(chain)]
    edges += [(2, 500, leaf) for leaf in range(300, 400)] + [(2, 7, 7)]
    edges += [(3, rng.randrange(120), rng.randrange(120)) for _ in range(70)]

    labels = {(scope, node): node for scope, *endpoints in edges for node in endpoints}
    for _ in edges:
        for scope, src, dst in edges:
            labels[scope, src] = labels[scope, dst] = min(
                labels[scope, src], labels[scope, dst]
            )

    components_df = connected_components(
        make_df(spark, "scope INT, node BIGINT, other BIGINT", edges), ["scope"]
    )
    assert collect_tuples(components_df) == sorted(
        (*key, label) for key, label in labels.items() if key[1] != label
    )


def test_greedy_matching_equals_sequential_reference(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = random.Random(5)
    ranks = {(1, step // 2, f"e{(step + 1) // 2:03d}"): 1 for step in range(400)}
    ranks |= {
        (2, left, right): 1
        for left in range(9)
        for right in ["a", "B", "é", "😀", "Ａ"]
    }
    ranks |= {
        (3, rng.randrange(60), str(rng.randrange(60))): rng.randrange(4)
        for _ in range(250)
    }

    matched_nodes, expected = set(), []
    for scope, left, right in sorted(ranks, key=lambda pair: (ranks[pair], pair)):
        if matched_nodes.isdisjoint({(scope, left), (scope, right)}):
            matched_nodes |= {(scope, left), (scope, right)}
            expected.append((scope, left, right))

    candidates_df = make_df(
        spark,
        "scope INT, one INT, other STRING, rank INT",
        [(*pair, ranks[pair]) for pair in ranks],
    )
    matches_df = greedy_matching(candidates_df, ["scope"], "one", "other", "rank")
    assert collect_tuples(matches_df, "scope", "one", "other") == sorted(expected)


def test_median_is_exact(spark):
    rng = random.Random(9)
    scales = [0.0, 1.0, -1.0, 1e-300, 1e300, 1.0000001, -2.5]

    def sample_value() -> float:
        return rng.choice(scales) * rng.choice([1, 1, rng.random()])

    histograms = {
        key: {sample_value(): rng.randint(1, 4) for _ in range(key + 1)}
        for key in range(40)
    }
    rows = [
        (key, value, count)
        for key, counts in histograms.items()
        for value, count in counts.items()
    ]
    expected = [
        (
            key,
            statistics.median(
                value for value, count in counts.items() for _ in range(count)
            ),
        )
        for key, counts in histograms.items()
    ]
    assert (
        collect_tuples(
            exact_median(
                make_df(spark, "key INT, value DOUBLE, copies BIGINT", rows), ["key"]
            )
        )
        == expected
    )


def test_least_squares_matches_numpy_and_is_null_when_rank_deficient(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(1_000, 3, 60)
    flag = rng.integers(0, 2, 60).astype(float)
    y = 4 + 0.5 * x - 2 * flag + rng.normal(0, 1, 60)
    groups = {
        "regular": zip(x, flag, y),
        "constant_predictor": zip(np.full(60, 0.1), flag, y),
        "collinear": zip(3 * flag + 1, flag, y),
        "too_few": [(1.0, 0.0, 2.0), (2.0, 1.0, 5.0)],
        "constant_outcome": zip(x, flag, np.full(60, 0.7)),
    }
    rows = [
        (name, *map(float, row))
        for name, observations in groups.items()
        for row in observations
    ]
    df = make_df(
        spark, "name STRING, x DOUBLE, flag DOUBLE, y DOUBLE", rows
    ).repartition(3)
    fits = {
        fit.pop("name"): fit
        for fit in collect_dicts(fit_least_squares(df, ["name"], "y", ["x", "flag"]))
    }

    coefficients, (residual,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(60), x, flag]), y
    )
    assert list(fits["regular"].values()) == pytest.approx(
        [60, *coefficients, 1 - residual / (60 * y.var())]
    )
    for name in ("constant_predictor", "collinear", "too_few"):
        assert list(fits[name].values())[1:] == [None] * 4
    assert fits["constant_outcome"]["intercept"] == pytest.approx(0.7)
    assert fits["constant_outcome"]["r_squared"] is None
