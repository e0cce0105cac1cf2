"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

from __future__ import annotations

import codecs
import struct
from collections.abc import Callable
from functools import lru_cache
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.fragments import FragmentEncoder


def make_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[pa.Array], pa.Array]:
    """Return an executor-side function that encodes each text as packed ids followed by `end_id`.

    No other special tokens are added. Special token strings in the input are encoded as plain text.
    """
    definition = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    suffix = struct.pack("<I", end_id)

    def encode(texts: pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(
            _get_worker_encoder(definition.value)(texts), suffix, b""
        )

    return encode


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: bytes) -> FragmentEncoder:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_padding()
    tokenizer.no_truncation()
    splittable = _uses_default_byte_level_regex(tokenizer)
    alphabet = _build_byte_alphabet()
    tokenize_word = tokenizer.model.tokenize

    def encode(fragment: bytes) -> bytes:
        text = fragment.decode()
        if splittable and text.removeprefix(" ").isalpha():
            # A single word can skip pre-tokenization, which dominates the tokenizer's runtime.
            byte_level_word, _ = codecs.charmap_decode(fragment, "strict", alphabet)
            ids = [token.id for token in tokenize_word(byte_level_word)]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    return FragmentEncoder(encode, splittable)


def _uses_default_byte_level_regex(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_byte_alphabet() -> str:
    """Build the byte-to-Unicode table: printable bytes map to themselves, others to U+0100 and up."""
    printable = set(ByteLevel.alphabet())
    substitutes = map(chr, count(0x100))
    return "".join(
        chr(byte) if chr(byte) in printable else next(substitutes)
        for byte in range(256)
    )
