"""Read JSON Lines dumps of mixed record types and convert them to typed rows.

A dump location is a directory of JSON Lines files, or a directory whose ``dump_lines.parquet`` holds the lines.
Both formats are ordered by arrival time: a file uses its modification time, and a table uses that of its oldest
file. Within a file or table, later lines take precedence.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from platepick.errors import MissingInput
from platepick.functions import json_values
from platepick.functions.json_values import JsonValue
from platepick.functions.text import drop_line_feeds, trim_white_space
from platepick.operators.partitions import repartition_small_scan
from platepick.session import configure
from platepick.sources import files
from platepick.sources.schemas import ARRIVAL_ORDER, KEYS, SCHEMAS
from platepick.sources.text_lines import (
    TIME_DIGITS,
    delivery_sort_key,
    with_line_ids,
    with_origin,
)

ORIGIN = [*ARRIVAL_ORDER, "file_name"]
FILE_KEY = ["delivery", "file_name"]

# Deliveries sort lexicographically, so the empty string orders existing rows before any dump.
STORED_DELIVERY = ""


def _field(name: str) -> JsonValue:
    return JsonValue.of(col("line"), col("record"), name)


@dataclass(frozen=True)
class RecordType:
    """A record type definition. ``values`` maps each non-key column to its JSON field and converter."""

    name: str
    table: str
    values: Mapping[str, tuple[str, Callable[[JsonValue], Column]]]

    @property
    def keys(self) -> list[str]:
        """The key columns, which have the same names in JSON."""
        return KEYS[self.table]

    @property
    def fields(self) -> list[str]:
        """The JSON fields to parse."""
        return [*self.keys, *(field for field, _ in self.values.values())]

    def key_of(self, row: Column) -> Column:
        """Return the key of a typed row as an array, or null if the row is null."""
        return when(
            row[self.keys[0]].isNotNull(), array(*[row[key] for key in self.keys])
        )

    def lacks_key(self) -> Column:
        """Return whether any key field of a parsed line is missing, empty or not a string."""
        return reduce(
            or_, [json_values.as_key(_field(key)).isNull() for key in self.keys]
        )

    def columns(self) -> list[Column]:
        """Return the expressions that extract typed columns from a parsed line."""
        key_cols = [_field(key).text.alias(key) for key in self.keys]
        return key_cols + [
            convert(_field(field)).alias(name)
            for name, (field, convert) in self.values.items()
        ]


BUSINESS = RecordType(
    "business",
    "businesses",
    {
        "name": ("name", json_values.as_text),
        "city": ("city", json_values.as_text),
        "state": ("state", json_values.as_text),
        "full_address": ("full_address", json_values.as_text),
        "latitude": ("latitude", json_values.as_plain_number),
        "longitude": ("longitude", json_values.as_plain_number),
        "stars": ("stars", json_values.as_decimal),
        "review_count": ("review_count", json_values.as_int),
        "categories": ("categories", json_values.as_joined_strings),
    },
)
REVIEW = RecordType(
    "review",
    "reviews",
    {
        "stars": ("stars", json_values.as_decimal),
        "text": ("text", lambda value: drop_line_feeds(json_values.as_text(value))),
        "review_date": ("date", json_values.as_day),
    },
)
CHECKIN = RecordType(
    "checkin",
    "checkins",
    {"checkin_info": ("checkin_info", json_values.as_printed_checkins)},
)
TIP = RecordType(
    "tip",
    "tips",
    {
        "text": (
            "text",
            lambda value: drop_line_feeds(trim_white_space(json_values.as_text(value))),
        ),
        "likes": ("likes", json_values.as_int),
        "tip_date": ("date", json_values.as_day),
    },
)
USER = RecordType(
    "user",
    "reviewers",
    {
        "name": ("name", json_values.as_text),
        "review_count": ("review_count", json_values.as_int),
        "average_stars": ("average_stars", partial(json_values.as_decimal, scale=2)),
        "member_since": ("member_since", json_values.as_month),
        "fans": ("fans", json_values.as_int),
    },
)

# Record types ingested by a full load. User records are merged only on request.
LOADED_TYPES = (BUSINESS, REVIEW, CHECKIN, TIP)


def with_record(lines: DataFrame, schema: str) -> DataFrame:
    """Add ``record``: the line parsed as a struct or map, or null if it is not a single JSON object."""
    # Filters are not pushed down through a generator, so explode ensures each line is parsed only once.
    return lines.withColumn(
        "record", explode(array(json_values.parse_object(col("line"), schema)))
    )


def _parse(lines: DataFrame, types: Sequence[RecordType]) -> DataFrame:
    fields = dict.fromkeys(
        [
            json_values.MARKER_FIELD,
            "type",
            *(field for spec in types for field in spec.fields),
        ]
    )
    parsed = with_record(
        lines, f"struct<{', '.join(f'{field}: string' for field in fields)}>"
    )
    raw_type = col("record.type")
    is_known_type = raw_type.isin(*[record_type.name for record_type in types])
    return parsed.withColumn(
        "record_type", when(is_known_type, raw_type).otherwise("other")
    )


def parse_records(lines: DataFrame, record_type: RecordType) -> DataFrame:
    """Parse the valid lines of one record type into typed rows with origin columns. Keys are not deduplicated."""
    # Pre-filter to avoid needless parsing: a matching line must contain its type name or a Unicode-escaped letter.
    line = col("line")
    is_candidate = (
        line.contains(f'"{record_type.name}"')
        | line.contains(r"\u006")
        | line.contains(r"\u007")
    )
    parsed = _parse(lines.filter(is_candidate), [record_type])
    accepted = parsed.filter(
        (col("record_type") == record_type.name) & ~record_type.lacks_key()
    )
    return accepted.select(*record_type.columns(), *ORIGIN)


def route_lines(lines: DataFrame) -> DataFrame:
    """Validate and classify all lines in a single pass.

    An accepted line populates the struct column named after its ``record_type``. A rejected line keeps its raw
    text and gets a ``reason``: ``blank``, ``not_object``, ``other_type`` or ``bad_key``.
    """
    record = col("record")
    type_col = col("record_type")
    reason = (
        when(coalesce(trim_white_space(col("line")), lit("")) == "", "blank")
        .when(record.isNull(), "not_object")
        .when(type_col == "other", "other_type")
        .when(
            reduce(
                or_,
                [(type_col == spec.name) & spec.lacks_key() for spec in LOADED_TYPES],
            ),
            "bad_key",
        )
    )
    is_valid = col("reason").isNull()
    structs = [
        when(is_valid & (type_col == spec.name), struct(*spec.columns())).alias(
            spec.name
        )
        for spec in LOADED_TYPES
    ]
    validated = _parse(lines, LOADED_TYPES).withColumn("reason", reason)
    return validated.select(
        *ORIGIN,
        "record_type",
        "reason",
        when(~is_valid, col("line")).alias("line"),
        *structs,
    )


def accepted_records(routed: DataFrame, record_type: RecordType) -> DataFrame:
    """Return the valid typed rows of one record type from the output of ``route_lines``."""
    accepted = routed.filter(
        (col("record_type") == record_type.name) & col("reason").isNull()
    )
    return accepted.select(f"{record_type.name}.*", *ORIGIN)


def rejected_lines(routed: DataFrame) -> DataFrame:
    """Return the routed lines that failed validation, with their rejection reason."""
    return routed.filter(col("reason").isNotNull()).select(*ORIGIN, "reason", "line")


class Dump:
    """Reader for the lines at a dump location. ``path`` is the file or directory to scan."""

    def __init__(self, spark: SparkSession, location: str):
        if not files.exists(spark, location):
            raise MissingInput(f"there is no dump at {location}")
        self.spark = configure(spark)
        self.location = location
        table_path = f"{location}/dump_lines.parquet"
        self.is_table = files.exists(spark, table_path)
        self.path = table_path if self.is_table else location
        self._arrival: str | None = None

    def arrival(self) -> Column:
        """Return one delivery key for the whole dump, timestamped by its oldest file. Cached once a file exists."""
        if self._arrival is None:
            mtime_ms, path = files.oldest_file_time(self.spark, self.path)
            if mtime_ms is not None:
                self._arrival = f"{mtime_ms:0{TIME_DIGITS}d} {blake2b(path.encode(), digest_size=8).hexdigest()}"
        return lit(self._arrival).cast("string")

    def lines(self, file_names: list[str] | None = None) -> DataFrame:
        """Read ``delivery``, ``line_id``, ``file_name`` and ``line``, optionally filtered to ``file_names``."""
        df = self._scan()
        if file_names is not None:
            df = df.filter(col("file_name").isin(file_names))
        return self.with_arrival(df)

    def with_arrival(self, df: DataFrame) -> DataFrame:
        """Add the remaining arrival order columns to a scan or micro-batch and repartition it for parsing."""
        lines = (
            df.withColumn("delivery", self.arrival())
            if self.is_table
            else with_line_ids(df)
        )
        return repartition_small_scan(lines, "line_id")

    def delivered_files(self) -> DataFrame:
        """Return the distinct ``delivery`` and ``file_name`` pairs. Text files are listed without being read."""
        if self.is_table:
            return (
                self._scan()
                .select(self.arrival().alias("delivery"), "file_name")
                .distinct()
            )
        metadata = col("_metadata")
        return (
            files.list_file_metadata(self.spark, self.path)
            .select(delivery_sort_key(metadata), metadata.file_name)
            .toDF(*FILE_KEY)
        )

    def _scan(self) -> DataFrame:
        if self.is_table:
            return self.spark.read.schema(SCHEMAS["dump_lines"]).parquet(self.path)
        return with_origin(self.spark.read.text(self.path))
