"""Parse untrusted JSON into typed columns and serialize columns back to JSON."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolag.functions.times import iso_date, iso_instant, utc_date
from aerolag.functions.values import decimal_number, finite_or_null

# Spark's default format would truncate timestamps to milliseconds.
WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "true",
}


class FieldType(NamedTuple):
    """A field's JSON parser type, its validating conversion, and the resulting column type."""

    parsed_as: str
    convert: Callable[[Column], Column]
    column_type: str


def _string_or_null(value: Column) -> Column:
    # Parsing as a string would also coerce numbers and nested objects to strings.
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


TEXT = FieldType("variant", _string_or_null, "string")
INTEGER = FieldType("int", lambda value: value, "int")
BIG_INTEGER = FieldType("bigint", lambda value: value, "bigint")
NUMBER = FieldType("double", finite_or_null, "double")
NUMBER_OR_NUMERIC_TEXT = FieldType("string", decimal_number, "double")
DATE = FieldType("string", iso_date, "date")
DATE_OR_INSTANT = FieldType(
    "string", lambda value: utc_date(iso_instant(value)), "date"
)
INSTANT = FieldType("string", iso_instant, "timestamp")


class Field(NamedTuple):
    """A mapping from a case-sensitive JSON field name to a typed column."""

    name: str
    column: str
    type: FieldType


class Layout:
    """The schema of one JSON record type."""

    def __init__(self, *fields: Field) -> None:
        self.fields = fields

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{field.column} {field.type.column_type}" for field in self.fields
        )

    @property
    def json_schema(self) -> str:
        return ", ".join(
            f"`{field.name}` {field.type.column_type}" for field in self.fields
        )

    def only(self, *columns: str) -> "Layout":
        fields_by_column = {field.column: field for field in self.fields}
        return Layout(*(fields_by_column[column] for column in columns))

    def plus(self, *fields: Field) -> "Layout":
        return Layout(*self.fields, *fields)

    def under_json_names(self) -> list[Column]:
        return [F.col(field.column).alias(field.name) for field in self.fields]

    def encode(self) -> Column:
        """Serialize the layout's columns to a JSON object, omitting null fields."""
        return F.to_json(F.struct(*self.under_json_names()), WRITE_OPTIONS)

    def decode(self, df: DataFrame, json_column: str) -> DataFrame:
        """Parse the string or binary ``json_column``, adding ``well_formed`` and the layout's columns.

        A record is well formed if it is exactly one complete JSON object; otherwise all its parsed columns are null.
        A field that is missing or does not match its type becomes null without affecting the other fields.
        """
        # The parser ignores anything after the first value. Wrapping the input in an array with a trailing sentinel
        # forces it to consume the whole input. The sentinel is the input's own hash, so the input cannot forge it.
        json_text = F.col(json_column).cast("string")
        wrapped_json = F.concat(
            F.lit("["),
            json_text,
            F.lit(',{"_seal":'),
            F.xxhash64(json_text).cast("string"),
            F.lit("}]"),
        )
        json_fields_ddl = ", ".join(
            f"`{field.name}`: {field.type.parsed_as}" for field in self.fields
        )
        columns_ddl = ", ".join(
            f"`{field.column}`: {field.type.parsed_as}" for field in self.fields
        )
        parsed_array = F.from_json(
            wrapped_json,
            f"array<struct<{json_fields_ddl}, _seal: bigint>>",
            {"allowSingleQuotes": "false"},
        )
        has_valid_sentinel = F.get("_values", 1)["_seal"] == F.xxhash64(json_text)
        parsed_df = df.withColumn(
            "_values", parsed_array.cast(f"array<struct<{columns_ddl}, _seal: bigint>>")
        ).withColumn("_record", F.when(has_valid_sentinel, F.get("_values", 0)))
        record = F.col("_record")
        decoded = F.struct(
            record.isNotNull().alias("well_formed"),
            *(
                field.type.convert(record[field.column]).alias(field.column)
                for field in self.fields
            ),
        )
        # The generator blocks predicate pushdown, so the JSON is parsed once however many filters reference it.
        return parsed_df.select(*df.columns, F.inline(F.array(decoded)))
