"""Small synthetic corpora and reference implementations shared by the operator tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba do fi gu he jo ka lu me ni po ra si tu ve wo ál ün".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "it's  they'LL 12 345\n\n\nnext\r\n  indented\ttab \n",
    "naïve café no break 漢字 かな 🙂🙂 İß \x00 \x1c\x85 <|endoftext|> end",
    "a a a a a a a a",
    "x" * 3000,
]

# Covers null, negative, boundary and duplicate IDs, plus an exact duplicate row.
EDGE_CASE_DOCS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, "a document that has no id at all"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "the greatest id"),
    (3, "another text under an id that is taken"),
    (50, "the very same row twice"),
    (50, "the very same row twice"),
]


def generate_text(num_words: int, seed: int, words_per_line: int = 25) -> str:
    """Generate lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def add_typo(text: str, seed: int) -> str:
    """Insert one letter at a random position in the text."""
    rng = random.Random(seed)
    position = rng.randrange(len(text))
    return text[:position] + rng.choice("qxyz") + text[position:]


def reverse_some_words(text: str, interval: int) -> str:
    """Reverse the characters of every `interval`-th word in each line."""
    return "\n".join(
        " ".join(
            word if n % interval else word[::-1]
            for n, word in enumerate(line.split(), start=1)
        )
        for line in text.split("\n")
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(2)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def create_pages_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, "page_id bigint, url string, html string")


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named string columns, plus a few whose names often cause resolution errors."""
    return df.withColumns(
        {name: lit("extra") for name in (*names, "count", "a.b", "____")}
    )


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


def brute_force_components(
    nodes: Iterable, has_edge: Callable[[object, object], bool]
) -> dict:
    """Map each node to its connected component by checking all pairs."""
    components = {node: {node} for node in nodes}
    for left, right in combinations(list(components), 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components
