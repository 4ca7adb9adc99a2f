"""Schema profiling and integrity checks for the dump and the stored tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    from_json,
    inline,
    lit,
    map_keys,
    map_values,
    reverse,
    struct,
    transform,
)

from platepick.functions.arrays import bind
from platepick.functions.json_values import JsonValue, as_string, json_kind
from platepick.sources.catalog import Catalog
from platepick.sources.dump import Dump, with_record
from platepick.sources.schemas import WRITE_ID_COLUMNS
from platepick.sources.scratch import materialize

# Each entry is (source table, foreign key column, referenced table).
_FOREIGN_KEYS = [
    ("reviews", "business_id", "businesses"),
    ("tips", "business_id", "businesses"),
    ("checkins", "business_id", "businesses"),
    ("reviews", "user_id", "reviewers"),
    ("tips", "user_id", "reviewers"),
    ("posts", "user_id", "reviewers"),
    ("visit_requests", "user_id", "reviewers"),
]


def _field_kinds(record: Column) -> Column:
    """Return ``field`` and ``json_kind`` for each key in a map of variants. Duplicate keys use their last value."""

    def describe_fields(reversed_keys: Column) -> Column:
        def describe_field(name: Column) -> Column:
            last_value = element_at(
                map_values(record), -array_position(reversed_keys, name).cast("int")
            )
            return struct(name.alias("field"), json_kind(last_value).alias("json_kind"))

        return transform(array_distinct(reversed_keys), describe_field)

    return bind(reverse(map_keys(record)), describe_fields)


def profile_dump_fields(spark: SparkSession, dump: str) -> DataFrame:
    """Profile the top-level fields and their JSON types for each record type, to catch schema drift.

    ``share`` is the fraction of the record type's JSON object lines that have that field and JSON type.
    """

    line = col("line")
    objects = with_record(Dump(spark, dump).lines(), "map<string,variant>").filter(
        col("record").isNotNull()
    )
    # Add a null sentinel field to every line so that the totals are computed in the same pass.
    fields = concat(_field_kinds(col("record")), array(lit(None)))
    record_type = coalesce(
        as_string(JsonValue.of(line, from_json(line, "type string"), "type")),
        lit("(none)"),
    )
    field_counts = materialize(
        objects.withColumn("record_type", record_type)
        .select("record_type", inline(fields))
        .groupBy("record_type", "field", "json_kind")
        .agg(count("*").alias("lines"))
    )
    totals = field_counts.filter(col("field").isNull()).select(
        "record_type", col("lines").alias("total")
    )
    profile = field_counts.filter(col("field").isNotNull()).join(totals, "record_type")
    return profile.select(
        *field_counts.columns, (col("lines") / col("total")).alias("share")
    )


def orphan_references(spark: SparkSession, tables: str) -> DataFrame:
    """Find foreign keys with no matching business or user, and count the rows an inner join would drop for each."""
    catalog = Catalog(spark, tables)

    def find_orphans(
        source_table: str, id_column: str, referenced_table: str
    ) -> DataFrame:
        df = catalog.table(source_table).filter(col(id_column).isNotNull())
        write_id = WRITE_ID_COLUMNS.get(source_table)
        row_count = count_distinct(write_id) if write_id in df.columns else count("*")
        counts = (
            df.join(catalog.table(referenced_table), id_column, "left_anti")
            .groupBy(id_column)
            .agg(row_count)
        )
        report = counts.select(lit(source_table), lit(id_column), "*")
        return report.toDF("source_table", "id_column", "missing_id", "row_count")

    return reduce(
        DataFrame.union, [find_orphans(*foreign_key) for foreign_key in _FOREIGN_KEYS]
    )


def reconcile_business_figures(spark: SparkSession, tables: str) -> DataFrame:
    """Reconcile each listing's star rating and review count against its current reviews."""
    catalog = Catalog(spark, tables)
    review_stats = (
        catalog.current("reviews")
        .groupBy("business_id")
        .agg(
            count("*").alias("stored_count"),
            avg(col("stars").cast("double")).alias("mean_stars"),
        )
    )
    listing_stats = catalog.table("businesses").select(
        "business_id",
        col("review_count").alias("listed_count"),
        col("stars").alias("listed_stars"),
    )
    comparison = listing_stats.join(review_stats, "business_id", "left").fillna(
        0, "stored_count"
    )
    return comparison.withColumn("count_gap", col("listed_count") - col("stored_count"))
