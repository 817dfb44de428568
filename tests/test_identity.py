"""Test fuzzy name matching against a brute-force pairwise comparison. The names are synthetic."""

from itertools import combinations, product

from tests.support.compare import assert_same_rows
from tests.support.tables import make_dataframe
from tillhouse.analytics.identity import find_names_one_edit_apart, find_fuzzy_matches
from tillhouse.catalog import CUSTOMERS


def accounts(spark, names):
    rows = [
        {
            "customer_id": f"C{i:03d}",
            "first_name": first_name,
            "last_name": last_name,
            "city": "velm",
        }
        for i, (first_name, last_name) in enumerate(names)
    ]
    return make_dataframe(spark, CUSTOMERS, *rows)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_short_name_matches_are_exactly_the_pairs_within_one_edit(spark):
    words = [
        "".join(chars)
        for length in (1, 2)
        for chars in product("ab\U0001f600", repeat=length)
    ] + ["a a", "aba"]
    names = [*product(words, words), ("a", "a")]
    distances = [
        (
            f"C{i:03d}",
            f"C{j:03d}",
            "velm",
            edit_distance(" ".join(names[i]), " ".join(names[j])),
        )
        for i, j in combinations(range(len(names)), 2)
    ]
    assert_same_rows(
        find_fuzzy_matches(accounts(spark, names)),
        [pair for pair in distances if pair[-1] <= 1],
    )


def test_detects_single_edit_in_middle_of_long_name(spark):
    padding = "abcde" * 2_000
    names = [("a", padding + middle + padding) for middle in ("", "x", "xy")]
    expected = [("C000", "C001", "velm", 1), ("C001", "C002", "velm", 1)]
    assert_same_rows(find_fuzzy_matches(accounts(spark, names)), expected)


def test_same_name_in_different_cities_yields_no_candidates(spark):
    names_df = spark.range(1_000).selectExpr(
        "id AS name_id", "'city ' || id AS city", "'ana velm' AS name"
    )
    assert find_names_one_edit_apart(names_df).count() == 0
