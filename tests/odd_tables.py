"""Edge-case and empty copies of the test tables.

Edge-case copies preserve primary keys and keep required columns non-null.
"""

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import EXPORTED_TABLES

EDGE_CASE_FRACTION = 0.15

# Synthetic edge-case strings: blanks, case and Unicode variants, quotes, line breaks.
EDGE_CASE_STRINGS = [
    *(
        "",
        " ",
        "a",
        "A",
        "a ",
        "\u00e9",
        "e\u0301",
        "\U0001f600" * 50,
        "\U0001f600" * 51,
        "\uffff",
    ),
    *(
        '"',
        '""',
        "a,b",
        "x\ny",
        "x\r\ny",
        "\r",
        "\\",
        '\\"',
        "n/a",
        "null",
        "#",
        "\t",
        "a|1",
    ),
    *("Inicio", "VIP", "x" * 600),
]
EDGE_CASE_DATE_KEYS = [
    *(
        0,
        -1,
        -20250101,
        2**31 - 1,
        -(2**31),
        20240230,
        20230229,
        20251301,
        20250800,
        20191231,
    ),
    *(
        20200101,
        20240229,
        20241218,
        20241225,
        20250301,
        20250601,
        20250801,
        20250802,
        20301231,
    ),
]
EDGE_CASE_DATES = [
    date(1, 1, 2),
    date(1582, 10, 10),
    date(2025, 12, 1),
    date(2025, 12, 2),
    date.max,
]
EDGE_CASE_TIMESTAMPS = [
    datetime(1, 1, 3),
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2025, 3, 9, 2, 30, 0, 1),
    datetime(2025, 10, 1),
    datetime(9999, 12, 30, 23, 59, 59, 999999),
]


def get_edge_case_values(column: pa.Field) -> list:
    dtype = column.type
    if column.name == "date_key":
        return EDGE_CASE_DATE_KEYS
    if column.name == "version":
        return [-1, 0, 5]
    if pa.types.is_integer(dtype):
        return [
            -5,
            0,
            1,
            2,
            3,
            2 ** (dtype.bit_width - 1) - 1,
            -(2 ** (dtype.bit_width - 1)),
        ]
    if pa.types.is_decimal(dtype):
        min_positive = Decimal(1).scaleb(-dtype.scale)
        max_value = min_positive * (10**dtype.precision - 1)
        return [
            Decimal(0),
            min_positive,
            -min_positive,
            max_value,
            -max_value,
            Decimal("0.05"),
            Decimal(-3),
        ]
    if pa.types.is_boolean(dtype):
        return [True, False]
    if pa.types.is_date(dtype):
        return EDGE_CASE_DATES
    return EDGE_CASE_TIMESTAMPS if pa.types.is_timestamp(dtype) else EDGE_CASE_STRINGS


def write_edge_case_copy(source_dir: Path, target_dir: Path) -> str:
    rng = random.Random(7)
    for table in EXPORTED_TABLES:
        data = pq.read_table(source_dir / f"{table.name}.parquet")
        required_columns = {column.name for column in table.fields if column.required}
        for index, column in list(enumerate(data.schema))[1:]:
            choices = get_edge_case_values(column) + (
                [] if column.name in required_columns else [None]
            )
            values = [
                rng.choice(choices) if rng.random() < EDGE_CASE_FRACTION else value
                for value in data[index].to_pylist()
            ]
            data = data.set_column(index, column, pa.array(values, column.type))
        # Rows that share a primary key are exact duplicates in the source, so keep them identical.
        first_index_by_key = {}
        data = data.take(
            [
                first_index_by_key.setdefault(key, i)
                for i, key in enumerate(data[0].to_pylist())
            ]
        )
        pq.write_table(data, target_dir / f"{table.name}.parquet")
    return str(target_dir)


def write_empty_copy(source_dir: Path, target_dir: Path) -> str:
    for table in EXPORTED_TABLES:
        filename = f"{table.name}.parquet"
        pq.write_table(
            pq.read_schema(source_dir / filename).empty_table(), target_dir / filename
        )
    return str(target_dir)
