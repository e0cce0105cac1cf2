"""Validate incoming rows against rules or a table schema, and record rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_replace

from tillhouse.functions.dates import timestamp_ntz_literal
from tillhouse.schema import RUN_TIME, Field, Table

# Maps a rejection reason to the SQL predicate that valid rows satisfy. A null result is a failure.
Rules = Mapping[str, str]


class ValidationResult(NamedTuple):
    """Accepted and rejected rows. Each input row is in exactly one; rejected rows have `reasons`."""

    accepted: DataFrame
    rejected: DataFrame


def required(*columns: str) -> dict[str, str]:
    """Return a not-null rule for each column."""
    return {f"{name}:missing": f"`{name}` IS NOT NULL" for name in columns}


def rejection_reasons(rules: Rules) -> Column:
    """Return a row's failed rules as a comma-separated string in rule order, or null if all pass."""
    reason_exprs = [
        f"if({condition}, NULL, '{reason}')" for reason, condition in rules.items()
    ]
    return expr(f"nullif(concat_ws(',', {', '.join(reason_exprs) or 'NULL'}), '')")


def split_by_rules(df: DataFrame, rules: Rules) -> ValidationResult:
    """Split rows into accepted and rejected, using plain filters that allow predicate pushdown."""
    is_valid = " AND ".join(f"({condition})" for condition in rules.values()) or "true"
    is_invalid = (
        " OR ".join(f"NOT ({rule}) OR ({rule}) IS NULL" for rule in rules.values())
        or "false"
    )
    rejected_df = df.filter(is_invalid).withColumn("reasons", rejection_reasons(rules))
    return ValidationResult(df.filter(is_valid), rejected_df)


def split(validated_df: DataFrame) -> ValidationResult:
    """Split rows into accepted and rejected by their existing `reasons` column."""
    return ValidationResult(
        validated_df.filter("reasons IS NULL").drop("reasons"),
        validated_df.filter("reasons IS NOT NULL"),
    )


def align_to_schema(
    df: DataFrame, table: Table, as_of: date | datetime, *extra_columns: Column | str
) -> DataFrame:
    """Select and cast the table's columns, then `extra_columns`. Missing columns get defaults."""
    input_types = {field.name: field.dataType for field in df.schema}

    def align_column(field: Field) -> Column | str:
        if input_types.get(field.name) == field.type:
            return field.name
        if field.name in input_types:
            return col(field.name).try_cast(field.type).alias(field.name)
        return _default_value_expr(field, as_of)

    return df.select(*map(align_column, table.fields), *extra_columns)


def with_defaults(df: DataFrame, table: Table, as_of: date | datetime) -> DataFrame:
    """Add any missing columns for which the table defines a default."""
    input_columns = set(df.columns)
    missing_fields = [
        f for f in table.fields if f.default is not None and f.name not in input_columns
    ]
    return df.select(
        "*", *(_default_value_expr(field, as_of) for field in missing_fields)
    )


def _default_value_expr(field: Field, as_of: date | datetime) -> Column:
    value = (
        timestamp_ntz_literal(as_of)
        if field.default is RUN_TIME
        else lit(field.default)
    )
    return value.cast(field.type.simpleString()).alias(field.name)


def build_insert_rules(
    df: DataFrame, table: Table, text_lengths: bool = True
) -> dict[str, str]:
    """Build the validation rules for inserting `df` into `table`, ordered by column name.

    The rejection reasons are `<column>:bad_type`, `<column>:missing` and `<column>:too_long`.
    """
    input_types = {field.name: field.dataType for field in df.schema}
    rules = {}
    for field in sorted(table.fields, key=lambda field: field.name):
        name, quoted_name = field.name, f"`{field.name}`"
        if name not in input_types:
            if field.required and field.default is None:
                rules[f"{name}:missing"] = "false"
            continue
        if input_types[name] != field.type:
            cast_expr = f"try_cast({quoted_name} AS {field.type.simpleString()})"
            rules[f"{name}:bad_type"] = (
                f"{cast_expr} IS NOT NULL OR {quoted_name} IS NULL"
            )
        if field.required:
            rules |= required(name)
        if text_lengths and field.max_length is not None:
            rules[f"{name}:too_long"] = (
                f"{quoted_name} IS NULL OR length({quoted_name}) <= {field.max_length}"
            )
    return rules


def check_insert(df: DataFrame, table: Table, as_of: date | datetime) -> DataFrame:
    """Align rows to the table's schema and add a `reasons` column listing any failed insert rules.

    Strings are never truncated or trimmed. Columns that are not in the table are passed through.
    """
    extra_columns = [name for name in df.columns if name not in table.columns]
    return align_to_schema(
        df,
        table,
        as_of,
        *extra_columns,
        rejection_reasons(build_insert_rules(df, table)).alias("reasons"),
    )


def conform(df: DataFrame, table: Table, as_of: date | datetime) -> ValidationResult:
    """Apply a table's insert rules: types, required columns, text lengths and defaults."""
    return split(check_insert(df, table, as_of))


def invalid_column_names() -> Column:
    """Extract the comma-separated column names from the `reasons` added by `check_insert`."""
    return regexp_replace("reasons", ":[a-z_]+", "")
