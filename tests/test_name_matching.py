"""Tests for the edit-distance operators against brute-force pairwise comparison."""

import random

import pytest
from platepick.operators.edit_join import edit_distance_join
from platepick.plans.posts.tags import match_posts_to_restaurants
from tests.support import (
    assert_rows_equal,
    measuring,
    create_dataframe,
    without_broadcasts,
    write_tables,
)


def levenshtein(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        row = [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    previous_row[j + 1] + 1,
                    previous_row[j] + (left_char != right_char),
                )
            )
        previous_row = row
    return previous_row[-1]


def _make_random_strings(
    seed: int, count: int, alphabet: str, max_length: int
) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "",
            *(
                "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
                for _ in range(count)
            ),
        }
    )


@pytest.mark.parametrize(
    ("max_distance", "crowded_bucket"), [(0, 1000), (1, 1000), (3, 1000), (2, 4)]
)
def test_join_finds_all_pairs_within_max_distance(spark, max_distance, crowded_bucket):
    def make_rows(seed: int) -> list[tuple]:
        texts = _make_random_strings(seed, 90, "abé🍜", 7)
        return [
            (city, text + suffix)
            for text in texts
            for city, suffix in [("x", ""), ("y", " Noodle House")]
        ]

    left_rows, right_rows = make_rows(1), make_rows(2)
    pairs = [
        (city, left, right, levenshtein(left, right))
        for city, left in left_rows
        for right_city, right in right_rows
        if city == right_city
    ]
    input_dfs = [
        create_dataframe(spark, "city string, text string", rows)
        for rows in (left_rows, right_rows)
    ]
    joined_df = edit_distance_join(*input_dfs, max_distance, ["city"], crowded_bucket)
    assert_rows_equal(joined_df, [pair for pair in pairs if pair[-1] <= max_distance])


def test_single_lookup_matches_names_of_different_lengths(spark):
    rng = random.Random(9)
    texts = [
        "".join(rng.choices("abcdefgh", k=rng.randint(12, 27))) for _ in range(1000)
    ]
    distance_by_name = {texts[0][deletions:]: deletions for deletions in range(4)} | {
        "x" * insertions + texts[0]: insertions for insertions in range(4)
    }
    with measuring(spark) as metrics:
        joined_df = edit_distance_join(
            *[
                create_dataframe(spark, "text string", zip(side))
                for side in (texts, distance_by_name)
            ],
            3,
        )
        assert_rows_equal(
            joined_df, [(texts[0], *match) for match in distance_by_name.items()]
        )
    assert metrics["shuffled"] < 25 * len(texts)


def test_post_matching_shuffles_text_once_and_handles_edge_cases(spark, tmp_path):
    # The synthetic posts use random text so that shuffle compression cannot shrink them.
    rng = random.Random(10)
    num_posts = 200
    post_length = 5000
    posts = [
        (post_id, None, None, f"{rng.randbytes(post_length // 2).hex()}#Pie Stop")
        for post_id in range(num_posts)
    ]
    edge_cases = [
        (-1, None, None, None),
        (-2, None, None, "no tag"),
        (-3, None, None, "#"),
        (-4, None, None, "# Pie Shop #b"),
    ]
    ids_and_names = [("b", "Pie Stop"), ("a", "Pie Stop"), ("c", None), ("d", "")]
    businesses = [
        (*id_and_name, *[None] * 7, "Restaurants") for id_and_name in ids_and_names
    ]
    tables = write_tables(
        tmp_path, posts=posts + edge_cases + edge_cases, businesses=businesses
    )
    expected = [
        (post_id, "Pie Stop", "a", "Pie Stop", 0) for post_id in range(num_posts)
    ]
    expected += [(-3, "", "d", "", 0), (-4, "Pie Shop", "a", "Pie Stop", 1)]
    with without_broadcasts(spark), measuring(spark) as metrics:
        assert_rows_equal(match_posts_to_restaurants(spark, tables), expected)
    assert metrics["shuffled_bytes"] < 1.5 * num_posts * post_length
