"""The restaurant and review extracts that the recommender reads instead of the full tables."""

from pyspark.sql import DataFrame, SparkSession

from platepick.errors import OutputExists
from platepick.session import map_concurrently
from platepick.sources.catalog import Catalog
from platepick.sources.datasets import Folder
from platepick.sources.schemas import BUSINESS_USER_KEY

RESTAURANTS = "restaurants"
RESTAURANT_REVIEWS = "restaurant_reviews"


def extract_restaurants_and_reviews(
    spark: SparkSession, tables: str, output: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Write the restaurants and their current reviews, and return the reviews joined with restaurant names.

    Existing extracts are replaced only if ``overwrite`` is set.
    """
    catalog = Catalog(spark, tables)
    folder = Folder(spark, output)
    extracts = {
        RESTAURANTS: catalog.restaurants().select("business_id", "name"),
        RESTAURANT_REVIEWS: catalog.reviews_with_texts().select(
            *BUSINESS_USER_KEY, "text", "stars"
        ),
    }
    for name in extracts:
        if folder[name].exists() and not overwrite:
            raise OutputExists(
                f"{folder[name].path} exists; ask for overwrite to replace it"
            )
    restaurants, reviews = map_concurrently(
        spark, lambda name: folder[name].write_table(extracts[name]), extracts
    )
    return reviews.join(restaurants, "business_id").select(
        *BUSINESS_USER_KEY, "name", "text", "stars"
    )
