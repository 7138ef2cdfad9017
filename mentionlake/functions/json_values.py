"""Lookups in parsed JSON that tell a missing key, a JSON null and a wrong type apart."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    expr,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    schema_of_variant,
    try_variant_get,
    when,
)


def _try_get_path(value: Column | str, path: str, data_type: str) -> Column:
    steps = "".join(f"['{key}']" for key in path.split(".") if key)
    return try_variant_get(value, f"${steps}", data_type)


def json_field(
    value: Column | str, path: str, data_type: str = "variant", default: object = None
) -> Column:
    """The field at the dotted `path`, as `data_type`.

    `default` stands in for a missing key only. A JSON null gives null, or a variant null if
    `data_type` is variant.
    """
    found = _try_get_path(value, path, data_type)
    if default is None:
        return found
    return when(isnull(_try_get_path(value, path, "variant")), lit(default)).otherwise(
        found
    )


def json_array(value: Column | str, path: str) -> Column:
    """The elements of the array at `path`; null if no array lies there."""
    return _try_get_path(value, path, "array<variant>")


def json_array_length(value: Column | str, path: str) -> Column:
    """The length of the array at `path`, without copying its elements; null if there is none."""
    return array_size(_try_get_path(value, path, "array<struct<>>"))


def json_members(value: Column | str) -> Column:
    """An object as a map from key to value; null for anything else."""
    return _try_get_path(value, "", "map<string,variant>")


def is_json_object(value: Column | str, path: str = "") -> Column:
    return isnotnull(_try_get_path(value, path, "struct<>"))


def json_type(value: Column) -> Column:
    """`absent`, `null`, `boolean`, `integer`, `number`, `string`, `array` or `object`."""
    kind = lower(regexp_extract(schema_of_variant(value), "^[A-Z]+", 0))
    renamed = expr(
        "map('void', 'null', 'bigint', 'integer', 'decimal', 'number', 'double', 'number')"
    )
    return coalesce(renamed[kind], kind, lit("absent"))


def json_text(value: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return when(
        schema_of_variant(value) == "STRING", _try_get_path(value, "", "string")
    )


def json_integer(value: Column) -> Column:
    """The value if it is a JSON integer of at most 64 bits, else null."""
    return when(
        schema_of_variant(value) == "BIGINT", _try_get_path(value, "", "bigint")
    )


def json_number(value: Column) -> Column:
    """The value, to six decimals, if it is a JSON number, else null."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, _try_get_path(value, "", "decimal(38,6)"))
