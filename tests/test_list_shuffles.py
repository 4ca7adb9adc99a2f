"""Tests for the shuffle volume of per-user top-k recommendations."""

from platepick.operators.dot_products import top_k_dot_products
from tests.support import measuring, without_broadcasts


def _make_vectors(spark, num_vectors: int):
    return spark.range(num_vectors).selectExpr(
        "string(id) AS id", "array(sin(id), cos(id * id)) AS vector"
    )


def test_top_k_results_are_ranked_within_tiles_and_not_shuffled(spark):
    with measuring(spark) as metrics:
        top_k_df = top_k_dot_products(
            _make_vectors(spark, 500), _make_vectors(spark, 100), 20
        ).toPandas()
    assert len(top_k_df) == 500 * 20 and metrics["shuffled"] < 2 * (500 + 100)
    sorted_df = top_k_df.sort_values(
        ["query_id", "score", "item_id"], ascending=[True, False, True]
    )
    assert sorted_df["rank"].tolist() == list(range(1, 21)) * 500


def test_queries_and_exclusions_are_each_shuffled_once(spark):
    num_queries, num_items = 3000, 5
    # Some exclusions reference a nonexistent query or item.
    excluded_df = spark.range(num_queries + 50).selectExpr(
        "string(id) AS query_id", f"string(id % {num_items + 1}) AS item_id"
    )
    with without_broadcasts(spark), measuring(spark) as metrics:
        actual = top_k_dot_products(
            _make_vectors(spark, num_queries),
            _make_vectors(spark, num_items),
            num_items,
            excluded=excluded_df,
        ).collect()
    expected = [
        (query, item)
        for query in range(num_queries)
        for item in range(num_items)
        if item != query % (num_items + 1)
    ]
    assert sorted((int(row.query_id), int(row.item_id)) for row in actual) == expected
    assert metrics["shuffled"] < 2.5 * num_queries
