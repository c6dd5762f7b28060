"""Strict JSON parsing and lossless JSON serialization."""

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from varve.functions.text import column_named

_STRICT_READ_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Matches a quote followed by a literal or escaped opening bracket. In valid JSON this only occurs within a string.
_BRACKET_IN_STRING_PATTERN = r'"(?: |\\[nrt])*+(?:[{\[]|\\u00[57][bB])++'
_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_to_json(schema: StructType) -> Column:
    """Serialize a row of `schema` as a compact JSON object that any client can parse losslessly.

    Decimals are written as strings because most parsers read JSON numbers as doubles. Dates and timestamps are ISO
    strings, non-finite floats are strings, binary values are Base64 without line breaks, and nulls are preserved.
    """
    columns = [
        _cast_decimals_to_string(column_named(field.name), field.dataType).alias(
            field.name
        )
        for field in schema
    ]
    return F.to_json(F.struct(*columns), _WRITE_OPTIONS)


def _cast_decimals_to_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DecimalType):
        # Unlike `cast` with ANSI mode off, `try_cast` never produces scientific notation.
        return value.try_cast("string")
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: _cast_decimals_to_string(item, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return F.transform_values(
            value, lambda _, item: _cast_decimals_to_string(item, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _cast_decimals_to_string(value[field.name], field.dataType).alias(
                field.name
            )
            for field in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def is_json(text: Column) -> Column:
    """Check whether the entire text is a single valid JSON value. Duplicate keys are allowed.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is wrapped in an
    array whose second and last element must be a sentinel: the text's own hash, which the text cannot contain.
    """
    sentinel = F.sha2(text, 256)
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')),
        "array<string>",
        _STRICT_READ_OPTIONS,
    )
    return F.coalesce(
        (F.size(elements) == 2) & (F.get(elements, 1) == sentinel), F.lit(False)
    )


def extract_json_objects(text: Column, path: Sequence[str]) -> Column:
    """Extract the objects in the array at `path` as JSON strings. Return null if the text is not valid JSON."""
    schema = functools.reduce(
        lambda acc, key: StructType().add(key, acc), reversed(path), StringType()
    )

    def extract_elements(document: Column) -> Column:
        return F.from_json(
            functools.reduce(operator.getitem, path, F.from_json(document, schema)),
            "array<string>",
        )

    # Parsed strings lose their quotes, so strip their leading brackets to tell them apart from objects and arrays.
    sanitized_elements = extract_elements(
        F.regexp_replace(text, _BRACKET_IN_STRING_PATTERN, '"')
    )
    objects = F.zip_with(
        extract_elements(text),
        sanitized_elements,
        lambda raw, sanitized: F.when(sanitized.startswith("{"), raw),
    )
    return F.when(is_json(text), F.array_compact(objects))
