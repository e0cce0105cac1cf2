"""Readers for extract files from POS and master data systems.

Every extract has a declared schema (`layout`); nothing is inferred. Each reader returns the
declared columns plus three metadata columns: `source_file`, `raw_text` and `malformed`, which
flags records that do not match the schema.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    expr,
    first,
    from_json,
    get,
    length,
    lit,
    regexp_extract_all,
    struct,
    to_json,
    transform,
    when,
)

from tillhouse.schema import Table
from tillhouse.sources.tables import to_ddl

# Staging columns that the warehouse populates and source systems omit.
_STAGING_METADATA_COLUMNS = (
    "staging_id",
    "errors",
    "loaded_at",
    "processed",
    "batch_id",
)

_QUOTE = '"'

# RFC 4180 quoting, preserving leading and trailing whitespace.
CSV_DIALECT = {
    "escape": _QUOTE,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# By default, Spark writes JSON timestamps with only millisecond precision.
JSON_MICROSECONDS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def get_extract_schema(staging: Table, columns: Sequence[str] | None = None) -> Table:
    """Return a feed's file schema: by default `source_row`, then the other source columns."""
    if columns is None:
        columns = [
            "source_row",
            *staging.without("source_row", *_STAGING_METADATA_COLUMNS).columns,
        ]
    fields_by_name = {column.name: column for column in staging.fields}
    return replace(staging, fields=tuple(fields_by_name[name] for name in columns))


def read_csv(
    spark: SparkSession, path: str, layout: Table, **options: str
) -> DataFrame:
    """Read UTF-8 CSV files with RFC 4180 quoting. Headers must list the `layout` columns in order.

    Lines may end in LF or CRLF. An unquoted empty field is null and a quoted one is an empty
    string. Values remain strings so that the conform step can report which column fails to parse.
    If no valid record starts on a line, e.g. because of an unclosed quote, only that line is
    flagged as malformed and parsing resumes on the next.

    Values may contain line breaks, so each file is read by a single task; pass `multiLine="false"`
    to make large files splittable. `sep` may be any single character.
    """
    separator = options.get("sep", ",")
    sep_re = f"\\x{{{ord(separator):x}}}"
    field_re = rf'"(?:[^"]++|"")*+"|(?!")(?:[^{sep_re}\r\n]++|\r(?!\n))*+'
    record_re = (
        rf"(?:{field_re})(?:{sep_re}(?:{field_re})){{{len(layout.columns) - 1}}}"
    )
    header_re = rf"(?i)\A\x{{feff}}?{sep_re.join(f'{_QUOTE}?{c}{_QUOTE}?' for c in layout.columns)}\z"
    _validate_headers(spark, path, header_re, options)

    record_matches = regexp_extract_all(
        "raw", lit(rf"({record_re}|[^\n]*?)(?:\r?\n|\z)")
    )
    records_df = (
        _read_raw_records(spark, path, options)
        .select("source_file", explode(record_matches).alias("raw_text"))
        .filter((col("raw_text") != "") & ~col("raw_text").rlike(header_re))
    )
    terminated_text = concat("raw_text", lit(separator))
    fields = regexp_extract_all(terminated_text, lit(rf"\G({field_re}){sep_re}"))
    return records_df.withColumn("values", transform(fields, _unquote_field)).select(
        *(
            get("values", index).alias(name)
            for index, name in enumerate(layout.columns)
        ),
        "source_file",
        "raw_text",
        (~col("raw_text").rlike(rf"\A{record_re}\z")).alias("malformed"),
    )


def _read_raw_records(
    spark: SparkSession, path: str, options: Mapping[str, str]
) -> DataFrame:
    """Split each file on unquoted line breaks, preserving the raw text of each record.

    Spark retains raw text only for corrupt records, so this deliberately uses a schema that
    matches nothing except true, false and an empty value.
    """
    csv_options = CSV_DIALECT | {"multiLine": "true", "lineSep": "\n"} | dict(options)
    raw_df = spark.read.options(**csv_options).csv(
        path, "word boolean, _corrupt_record string"
    )
    raw_text = coalesce("_corrupt_record", col("word").cast("string"), lit(_QUOTE * 2))
    return raw_df.select(
        col("_metadata.file_path").alias("source_file"), raw_text.alias("raw")
    )


def _validate_headers(
    spark: SparkSession, path: str, header_re: str, options: Mapping[str, str]
) -> None:
    lines_df = (
        spark.read.options(**options)
        .text(path)
        .filter("_metadata.file_block_start = 0")
    )
    header_matches = first(col("value").rlike(header_re)).alias("fits")
    if (
        invalid_file := lines_df.groupBy("_metadata.file_path")
        .agg(header_matches)
        .filter("NOT fits")
        .first()
    ):
        raise ValueError(f"{invalid_file[0]} does not begin with the declared columns")


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(lit(2), length(field) - 2), lit(_QUOTE * 2), lit(_QUOTE)
    )
    return when(field.startswith(_QUOTE), unquoted).when(field != "", field)


def read_json(
    spark: SparkSession, path: str, layout: Table, **options: str
) -> DataFrame:
    """Read UTF-8 JSON Lines files. Missing fields are null.

    Lines are read as text and then parsed, because Spark's JSON reader retains the raw text only
    for malformed records.
    """
    schema = to_ddl(layout.sql_types | {"_corrupt_record": "string"})
    json_options = options | {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": "_corrupt_record",
    }
    lines_df = (
        spark.read.options(**options).text(path).filter(col("value").rlike(r"\S"))
    )
    records_df = lines_df.select(
        from_json("value", schema, json_options).alias("record"),
        col("_metadata.file_path").alias("source_file"),
        col("value").alias("raw_text"),
    )
    is_valid = "record IS NOT NULL AND record._corrupt_record IS NULL AND is_valid_utf8(raw_text)"
    return records_df.select(
        *(col("record")[name].alias(name) for name in layout.columns),
        "source_file",
        "raw_text",
        expr(f"NOT ({is_valid}) AS malformed"),
    )


def read_parquet(
    spark: SparkSession, path: str, layout: Table, **options: str
) -> DataFrame:
    """Read Parquet files with the `layout` schema. `raw_text` is the record serialized as JSON."""
    records_df = spark.read.schema(layout.schema).options(**options).parquet(path)
    return from_rows(records_df, source_file="_metadata.file_path")


READERS = {"csv": read_csv, "json": read_json, "parquet": read_parquet}


def from_rows(rows: DataFrame, source_file: str = "string(NULL)") -> DataFrame:
    """Add the reader metadata columns to any DataFrame. `source_file` is a SQL expression."""
    raw_text = to_json(struct(*rows.columns), JSON_MICROSECONDS)
    return rows.withColumns(
        {
            "source_file": expr(source_file),
            "raw_text": raw_text,
            "malformed": lit(False),
        }
    )
