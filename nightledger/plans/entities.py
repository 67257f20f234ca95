"""Entity definitions for the three feeds: table names per layer and column parsing rules."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from nightledger.functions.parsing import (
    Parser,
    cast_date,
    cast_decimal,
    cast_degrees,
    cast_id,
    cast_integer,
    clean_money,
    clean_percent,
    empty_to_null,
    flag_or_false,
    flag_or_null,
    sentinel_to_null,
)


def _identity(text: Column) -> Column:
    return text


@dataclass(frozen=True)
class Field:
    """A silver column and its parsing rule. Only `Parser` rules detect malformed values."""

    name: str
    rule: Callable[[Column], Column] = _identity
    renamed_from: str | None = None

    @property
    def source(self) -> str:
        """The source column name in bronze."""
        return self.renamed_from or self.name

    @cached_property
    def strict(self) -> Column:
        """The typed column, failing the job on a malformed value."""
        source_col = F.col(self.source)
        return (
            self.rule(source_col, self.source)
            if isinstance(self.rule, Parser)
            else self.rule(source_col)
        ).alias(self.name)

    @cached_property
    def lenient(self) -> Column:
        """The typed column, with null for empty and malformed values."""
        source_col = F.col(self.source)
        parsed_col = (
            self.rule.or_null(source_col)
            if isinstance(self.rule, Parser)
            else self.rule(empty_to_null(source_col))
        )
        return parsed_col.alias(self.name)


@dataclass(frozen=True)
class Entity:
    """The schema and constraints of one feed.

    Staging drops bronze rows in which a `not_null` column is null or a `not_empty` column is null or empty.
    `key` lists the silver columns that form the primary key after deduplication.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    not_empty: tuple[str, ...] = ()

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def topic(self) -> str:
        return self.name

    @property
    def bronze_table(self) -> str:
        return f"{self.name}_raw"

    @property
    def silver_table(self) -> str:
        return f"stg_{self.name}"

    @property
    def columns(self) -> list[str]:
        """The silver column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def sources(self) -> list[str]:
        """The bronze columns that staging reads."""
        return [field.source for field in self.fields]

    @property
    def required(self) -> list[Field]:
        """The fields with a `not_null` or `not_empty` constraint."""
        return [
            field
            for field in self.fields
            if field.source in (*self.not_null, *self.not_empty)
        ]

    @property
    def parsed(self) -> list[Field]:
        """The numeric and date fields, which use a `Parser` and can be malformed."""
        return [field for field in self.fields if isinstance(field.rule, Parser)]

    @cached_property
    def rejections(self) -> dict[str, Column]:
        """A mapping from each parsed bronze column to a predicate that flags malformed values."""
        return {
            field.source: field.rule.rejects(F.col(field.source))
            for field in self.parsed
        }

    @cached_property
    def is_malformed(self) -> Column:
        """Whether a bronze row contains any malformed value; never null."""
        return reduce(or_, self.rejections.values())


LISTINGS = Entity(
    name="listings",
    key=("listing_id",),
    not_empty=("id",),
    fields=(
        Field("listing_id", cast_id, renamed_from="id"),
        Field("host_id", cast_id),
        Field("host_name"),
        Field("host_since", cast_date.optional()),
        Field("host_response_time", sentinel_to_null),
        Field("host_response_rate", clean_percent),
        Field("host_acceptance_rate", clean_percent),
        Field("host_is_superhost", flag_or_false),
        Field("neighbourhood", renamed_from="neighbourhood_cleansed"),
        Field("neighbourhood_group", renamed_from="neighbourhood_group_cleansed"),
        Field("latitude", cast_degrees),
        Field("longitude", cast_degrees),
        Field("property_type"),
        Field("room_type"),
        Field("accommodates", cast_integer),
        Field("bedrooms", cast_integer.optional()),
        Field("beds", cast_integer.optional()),
        Field("price", clean_money),
        Field("minimum_nights", cast_integer),
        Field("maximum_nights", cast_integer),
        Field("number_of_reviews", cast_integer),
        Field("first_review", cast_date.optional()),
        Field("last_review", cast_date.optional()),
        Field("review_scores_rating", cast_decimal.optional()),
        Field("review_scores_accuracy", cast_decimal.optional()),
        Field("review_scores_cleanliness", cast_decimal.optional()),
        Field("review_scores_checkin", cast_decimal.optional()),
        Field("review_scores_communication", cast_decimal.optional()),
        Field("review_scores_location", cast_decimal.optional()),
        Field("review_scores_value", cast_decimal.optional()),
        Field("instant_bookable", flag_or_false),
        Field("reviews_per_month", cast_decimal.optional()),
    ),
)

REVIEWS = Entity(
    name="reviews",
    key=("review_id",),
    not_null=("listing_id", "id"),
    not_empty=("date",),
    fields=(
        Field("listing_id", cast_id),
        Field("review_id", cast_id, renamed_from="id"),
        Field("review_date", cast_date, renamed_from="date"),
        Field("reviewer_id", cast_id),
        Field("reviewer_name"),
    ),
)

CALENDAR = Entity(
    name="calendar",
    key=("listing_id", "calendar_date"),
    not_null=("listing_id",),
    not_empty=("date",),
    fields=(
        Field("listing_id", cast_id),
        Field("calendar_date", cast_date, renamed_from="date"),
        Field("available", flag_or_null),
        Field("price", clean_money),
        Field("adjusted_price", clean_money),
        Field("minimum_nights", cast_integer.optional()),
        Field("maximum_nights", cast_integer.optional()),
    ),
)

ENTITIES = (LISTINGS, REVIEWS, CALENDAR)
FILE_NAMES = tuple(entity.file_name for entity in ENTITIES)

# All columns of a raw review record, in order. Silver drops the comments.
REVIEW_RECORD_COLUMNS = (*REVIEWS.sources, "comments")
