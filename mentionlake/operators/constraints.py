"""Apply a table's column defaults and constraints to batches of rows."""

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, map_contains_key, when

from mentionlake.functions.times import moment, parse_published
from mentionlake.operators.skew import lookup_join
from mentionlake.schemas import LOAD_TIME, TableSchema

VIOLATIONS = ("missing_required", "too_long", "bad_value", "unknown_coin")

_LOSSLESS_JSON = """map('ignoreNullFields', 'false', 'timestampNTZFormat', 'yyyy-MM-dd\\'T\\'HH:mm:ss.SSSSSS')"""


class Validated(NamedTuple):
    accepted: DataFrame
    rejected: DataFrame


def add_missing_null_columns(df: DataFrame, table: TableSchema) -> DataFrame:
    """Add a null column for each table column that is missing from the batch and has no default."""
    missing_columns = [
        name for name in table.columns if name not in (*df.columns, *table.defaults)
    ]
    return df.selectExpr(
        "*",
        *(f"CAST(NULL AS {table.columns[name]}) AS {name}" for name in missing_columns),
    )


def apply_defaults(df: DataFrame, table: TableSchema, load_time: datetime) -> DataFrame:
    """Add the table columns missing from the batch, filled with their defaults or null.

    Existing columns are unchanged, including their nulls.
    """
    defaults = {
        name: moment(load_time) if value is LOAD_TIME else lit(value)
        for name, value in table.defaults.items()
        if name not in df.columns
    }
    return add_missing_null_columns(df, table).withColumns(defaults)


def conform_batches(
    batches: Iterable[DataFrame], table: TableSchema, load_time: datetime
) -> DataFrame:
    """Union batches with different schemas, adding their missing columns with `apply_defaults`."""
    conformed = (apply_defaults(batch, table, load_time) for batch in batches)
    return reduce(DataFrame.unionByName, conformed)


def check_foreign_key(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `unknown_coin`: true for a non-null `crypto_id` that is not in the catalog."""
    keyed = df.withColumn("_coin", col("crypto_id").cast("bigint"))
    catalog_keys = catalog.selectExpr(
        "CAST(crypto_id AS BIGINT) AS _coin", "true AS _known"
    )
    return (
        lookup_join(keyed, catalog_keys, ["_coin"], "left")
        .withColumn("unknown_coin", F.expr("crypto_id IS NOT NULL AND _known IS NULL"))
        .drop("_coin", "_known")
    )


def _any_true(conditions: list[str]) -> Column:
    return F.expr(f"coalesce({' OR '.join(['false', *conditions])}, false)")


def _try_cast_column(name: str, source_type: str, target_type: str) -> Column:
    if (source_type, target_type) == ("string", "timestamp_ntz"):
        return parse_published(col(name))
    return col(name).try_cast(target_type)


def check_rows(
    df: DataFrame, table: TableSchema, catalog: DataFrame | None = None
) -> DataFrame:
    """Cast columns to the table's types and flag each row's constraint violations.

    Adds one boolean per name in `VIOLATIONS`, `problem` (comma-separated violations, or null) and,
    for invalid rows, `record` (the original row as JSON). Existing `problem` and `record` values
    take precedence. Trailing spaces beyond a length limit are truncated.
    """
    input_types = dict(df.dtypes)
    input_columns = [name for name in table.columns if name in input_types]
    max_lengths = {
        name: limit for name, limit in table.max_lengths.items() if name in input_types
    }
    cast_columns = [
        name for name in input_columns if input_types[name] != table.columns[name]
    ]

    if catalog is None:
        df = df.withColumn("unknown_coin", lit(False))
    else:
        df = check_foreign_key(df, catalog)
    df = df.withColumns(
        {
            f"_typed_{name}": _try_cast_column(
                name, input_types[name], table.columns[name]
            )
            for name in cast_columns
        }
    )
    df = df.withColumns(
        {
            "missing_required": _any_true(
                [
                    f"{name} IS NULL" if name in input_types else "true"
                    for name in table.required
                ]
            ),
            "too_long": _any_true(
                [
                    f"length(rtrim({name})) > {limit}"
                    for name, limit in max_lengths.items()
                ]
            ),
            "bad_value": _any_true(
                [
                    f"{name} IS NOT NULL AND _typed_{name} IS NULL"
                    for name in cast_columns
                ]
            ),
        }
    )

    has_violation = " OR ".join(VIOLATIONS)
    violation_names = ", ".join(f"IF({flag}, '{flag}', NULL)" for flag in VIOLATIONS)
    error_exprs = {
        "problem": f"IF({has_violation}, concat_ws(',', {violation_names}), NULL)",
        "record": f"IF({has_violation}, to_json(struct({', '.join(input_columns)}), {_LOSSLESS_JSON}), NULL)",
    }
    updates = {
        name: f"coalesce({name}, {expr})" if name in input_types else expr
        for name, expr in error_exprs.items()
    }
    updates |= {name: f"_typed_{name}" for name in cast_columns}
    updates |= {
        name: f"IF(too_long, {name}, left({name}, {limit}))"
        for name, limit in max_lengths.items()
    }
    checked = df.withColumns({name: F.expr(expr) for name, expr in updates.items()})
    return checked.drop(*(f"_typed_{name}" for name in cast_columns))


def parse_rejected_records(
    rejected: DataFrame, table: TableSchema, load_time: datetime
) -> DataFrame:
    """Expand the JSON `record` from `check_rows` into the table's columns, as strings for revalidation.

    Columns missing from the original row get their defaults.
    """
    parsed = rejected.withColumn("record", from_json("record", "map<string,string>"))
    defaults = {
        name: lit(load_time.isoformat() if value is LOAD_TIME else value).cast("string")
        for name, value in table.defaults.items()
    }
    values = {
        name: when(map_contains_key("record", name), col("record")[name]).otherwise(
            defaults.get(name)
        )
        for name in table.columns
    }
    return parsed.withColumns(values).drop("record")


def split_valid_rejected(checked: DataFrame) -> Validated:
    """Split the output of `check_rows`; only rejected rows keep the validation columns."""
    return Validated(
        accepted=checked.filter("problem IS NULL").drop(
            *VIOLATIONS, "problem", "record"
        ),
        rejected=checked.filter("problem IS NOT NULL"),
    )


def validate_rows(
    df: DataFrame, table: TableSchema, catalog: DataFrame | None = None
) -> Validated:
    """Validate a batch and split it into accepted rows and rejected rows with their violations."""
    return split_valid_rejected(check_rows(df, table, catalog))
