"""Text I/O for labeled sparse vectors. Each line holds an ID, a tab and ``(label,(size,[indices],[values]))``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    col,
    concat,
    format_string,
    inline,
    lit,
    raise_error,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    unwrap_udt,
    when,
)

from platepick.sources.datasets import Dataset

_NUMBER_PATTERN = r"-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?"
_INDEX_PATTERN = "[0-9]{1,9}"
_LINE_PATTERN = rf"\A-?[0-9]+\t\({_NUMBER_PATTERN},\({_INDEX_PATTERN},\[(?:{_INDEX_PATTERN}(?:,{_INDEX_PATTERN})*+)?\],\[(?:{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*+)?\]\)\)\z"


def write_labeled_vectors(df: DataFrame, dataset: Dataset) -> str:
    """Publish rows of ``id``, ``label`` and a sparse ML ``vector`` as text, and return the output directory."""
    vector = unwrap_udt("vector")
    indices, values = (
        array_join(vector[field].cast("array<string>"), ",")
        for field in ("indices", "values")
    )
    label = col("label").cast("double").cast("string")
    line = format_string(
        "%d\t(%s,(%d,[%s],[%s]))", "id", label, vector["size"], indices, values
    )
    return dataset.write_lines(df.select(line))


def read_labeled_vectors(spark: SparkSession, path: str) -> DataFrame:
    """Parse labeled vectors into ``id``, ``line``, ``label``, ``size``, ``indices`` and ``values``.

    A malformed line fails the job so that a model never trains on partial input. The error includes the line.
    """
    text = col("value")

    def extract_between(opening: str, closing: str, occurrence: int) -> Column:
        return substring_index(substring_index(text, closing, occurrence), opening, -1)

    def parse_array(occurrence: int, dtype: str) -> Column:
        return array_remove(
            split(extract_between("[", "]", occurrence), ","), ""
        ).try_cast(f"array<{dtype}>")

    parsed = spark.read.text(path).select(
        text,
        substring_index(text, "\t", 1).try_cast("bigint").alias("id"),
        substring_index(text, "\t", -1).alias("line"),
        extract_between("(", ",", 1).try_cast("double").alias("label"),
        extract_between("(", ",", 2).try_cast("int").alias("size"),
        parse_array(1, "int").alias("indices"),
        parse_array(2, "double").alias("values"),
    )
    indices = col("indices")
    is_valid = (
        text.rlike(_LINE_PATTERN)
        & col("id").isNotNull()
        & (size(indices) == size("values"))
        & (indices == sort_array(array_distinct(indices)))
        & (coalesce(array_max(indices), lit(-1)) < col("size"))
    )
    parse_error = raise_error(concat(lit("malformed labelled vector: "), text))
    validated = when(is_valid, struct(*parsed.columns[1:])).otherwise(parse_error)
    return parsed.select(inline(array(validated)))
