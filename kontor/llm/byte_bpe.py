"""Byte-level BPE encoding and decoding of whole texts with a local rank file.

A rank file holds one token per line: its bytes in base64 and its rank. The driver reads the file
(about a megabyte, whatever the corpus size) and broadcasts it, so executors need no copy.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kontor.llm import tables
from kontor.session import ship_package

#: How the byte-level vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts longer than this many characters are encoded in parts.
PART_CHARS = 100_000

#: Between a visible ASCII character and a space, one match of the pattern ends and another begins.
_SAFE_CUT = re.compile(r"(?<=[!-~])(?= )")
_LONG_SPACE = re.compile(r"\s{10000,}")


class ByteBpe:
    """Encoder and decoder for one rank file's contents."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._split = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                        special_tokens={})
        self._whole = tiktoken.Encoding("piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks,
                                        special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text, as unsigned 32-bit integers."""
        if len(text) <= PART_CHARS:
            return np.array(self._encode_part(text), dtype="<u4")
        ids = [np.array(self._encode_part(part), dtype="<u4") for part in parts(text, PART_CHARS)]
        return np.concatenate(ids)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for. They need not be valid UTF-8: a token may end inside
        a character."""
        return self._split.decode_bytes(ids.tolist())

    def _encode_part(self, text: str) -> list[int]:
        ids: list[int] = []
        at = 0
        # The pattern's lookahead keeps one state per character of a run of white space, so very
        # long runs go round it: such a run is one piece, without its last character if text
        # follows.
        for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._split.encode_ordinary(text[at:run.start()])
            ids += self._whole.encode_ordinary(text[run.start():end])
            at = end
        return ids + self._split.encode_ordinary(text[at:])


def parts(text: str, size: int) -> Iterator[str]:
    """Cut a text at safe boundaries into parts of at least ``size`` characters. A stretch without
    such a boundary stays whole."""
    at = 0
    while len(text) - at > size:
        cut = _SAFE_CUT.search(text, at + size)
        if not cut:
            break
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


@lru_cache(maxsize=4)
def _codec(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _broadcast(spark: SparkSession, rank_file: str):
    ship_package(spark)
    return spark.sparkContext.broadcast(Path(rank_file).read_bytes())


def encode_text(spark: SparkSession, text: Column, rank_file: str) -> Column:
    """Token ids of ``text`` as one binary value of little-endian unsigned 32-bit integers.

    NULL stays NULL and an empty text gives no bytes. The text is encoded whole, without special
    tokens: their spellings are ordinary text.
    """
    ranks = _broadcast(spark, rank_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.array([None if t is None else codec.encode(t).tobytes()
                         for t in (x.as_py() for x in texts)], pa.binary())

    return encode(text)


def decode_ids(spark: SparkSession, ids: Column, rank_file: str) -> Column:
    """The bytes that ids from :func:`encode_text` stand for; NULL stays NULL."""
    ranks = _broadcast(spark, rank_file)

    @F.arrow_udf("binary")
    def decode(values: pa.Array) -> pa.Array:
        codec = _codec(ranks.value)
        return pa.array([None if v is None else codec.decode(np.frombuffer(v, "<u4"))
                         for v in (x.as_py() for x in values)], pa.binary())

    return decode(ids)


def document_tokens(spark: SparkSession, tables_dir: str, rank_file: str | None = None):
    """Encode every document and decode its ids again; return the token count and digests of both.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``. A NULL text counts as empty.
    """
    rank_file = rank_file or default_rank_file()
    docs = tables.read(spark, tables_dir, "documents")
    encoded = docs.select("doc_id", encode_text(spark, F.coalesce("text", F.lit("")), rank_file).alias("ids"))
    decoded = encoded.withColumn("decoded", decode_ids(spark, F.col("ids"), rank_file))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def default_rank_file() -> str:
    import os
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
