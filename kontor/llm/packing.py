"""Best-fit packing of tokenised documents into sequences, certified by lower bounds.

Documents longer than a sequence are cut; whole sequences stand alone and the shorter pieces are
packed. Pieces are dealt to groups of bounded size, and each group runs best-fit decreasing. A
dual-feasible-function bound certifies a group that needs no fewer sequences. The pieces of the
other groups, and those of each certified group's emptiest sequence, are exchanged between new
groups and packed again, until an exchange saves nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import tables
from kontor.llm.word_tokens import default_tokenizer_file, encode_words
from kontor.session import ship_package

CAPACITY = 2048
END_ID = 0
#: Pieces that one task packs together.
GROUP_PIECES = 8192


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 text: str = "text") -> DataFrame:
    """Tokenise each document, end it with ``end_id`` and cut it into pieces.

    Adds ``piece, start, length`` and ``ids`` (little-endian unsigned 32-bit integers) and drops
    the text. Only documents longer than ``capacity`` are cut; their first piece takes the
    remainder and the others are full. A NULL or empty text is one piece holding the end id.
    """
    ids = encode_words(docs.sparkSession, F.col(text), tokenizer_file)
    end = F.lit(end_id.to_bytes(4, "little"))
    coded = docs.withColumn("__ids", ids).withColumn("__ids", F.concat("__ids", end)).drop(text)
    total = (F.octet_length("__ids") / 4).cast("long")
    first = (total - 1) % capacity + 1
    cut = coded.withColumn("__first", first).select(
        "*", F.explode(F.sequence(F.lit(0), ((total - first) / capacity).cast("int"))).alias("piece"))
    start = F.when(F.col("piece") == 0, F.lit(0)).otherwise(F.col("__first") + (F.col("piece") - 1) * capacity)
    length = F.when(F.col("piece") == 0, F.col("__first")).otherwise(F.lit(capacity))
    return cut.withColumns({
        "start": start.cast("long"), "length": length.cast("long"),
        "ids": F.substring(F.col("__ids"), (start * 4 + 1).cast("int"), (length * 4).cast("int")),
    }).drop("__ids", "__first")


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Fewest sequences that can hold pieces of these lengths.

    For each threshold t up to half the capacity, the dual feasible function counts a piece longer
    than capacity - t as a whole sequence, one shorter than t as nothing and others by length.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    number, volume = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    t = np.arange(0, capacity // 2 + 1)
    below = np.where(t > 0, volume[np.maximum(t - 1, 0)], 0)
    load = (number[-1] - number[capacity - t]) * capacity + volume[capacity - t] - below
    return int(-(-load.max() // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence and offset of each piece, and the number of sequences.

    Longest first, each piece goes to the sequence that it fills best. Bit r of ``free`` says that
    a sequence has r places left, so the best fit is the lowest set bit at or above the length.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free, used = 0, 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fits = free >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            at = by_space[space].pop()
            if not by_space[space]:
                free &= ~(1 << space)
        else:
            space, at = capacity, used
            used += 1
        sequence[i], offset[i] = at, capacity - space
        by_space[space - size].append(at)
        free |= 1 << (space - size)
    return sequence, offset, used


def _pack_groups(pieces: DataFrame, groups: int, turn: int, capacity: int) -> DataFrame:
    """Deal (piece_key, length) rows to groups and pack each; ``open`` marks what to exchange."""
    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy(np.int64)
        order = np.argsort(group["piece_key"].to_numpy())  # a repeated task packs alike
        sequence, offset, used = best_fit_decreasing(lengths[order], capacity)
        fill = np.bincount(sequence, lengths[order], minlength=used)
        certified = used == lower_bound(lengths, capacity)
        number = (turn << 52) + (int(group["group"].iloc[0]) << 20)
        return pd.DataFrame({
            "piece_key": group["piece_key"].to_numpy()[order], "length": lengths[order],
            "sequence_id": number + sequence, "offset": offset,
            "open": (sequence == fill.argmin()) if certified else np.ones(len(order), bool)})

    dealt = pieces.select("piece_key", "length",
                          F.pmod(F.xxhash64("piece_key", F.lit(turn)), F.lit(groups)).alias("group"))
    return dealt.groupBy("group").applyInPandas(
        pack, "piece_key long, length long, sequence_id long, offset long, open boolean")


def _sequences(packed: DataFrame) -> tuple[int, int]:
    """Number of sequences and of pieces."""
    # A sequence has exactly one piece at offset 0.
    row = packed.agg(F.count_if(F.col("offset") == 0), F.count(F.lit(1))).first()
    return row[0], row[1]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Other columns pass through; names in use for the working columns are ``piece_key`` and those
    added. The number of tasks follows the number of pieces; no task holds more than about
    ``group_pieces`` of them. An empty table gives an empty result.
    """
    ship_package(pieces.sparkSession)
    keyed = tables.saved(pieces.withColumn("piece_key", F.monotonically_increasing_id()), "pieces")
    full = keyed.where(F.col("length") == capacity).select(
        "piece_key", (-F.col("piece_key") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pool = keyed.where(F.col("length") < capacity).select("piece_key", "length")
    settled = full
    count, before, turn, current = pool.count(), None, 0, None
    while count:
        packed = tables.saved(_pack_groups(pool, -(-count // group_pieces), turn, capacity), "packed")
        used, _ = _sequences(packed)
        if before is not None and used >= before:
            break
        if current is not None:
            settled = settled.unionByName(current.where(~F.col("open")).select(full.columns))
        current = packed
        pool = packed.where("open").select("piece_key", "length")
        before, count = _sequences(packed.where("open"))
        turn += 1
    if current is not None:
        settled = settled.unionByName(current.select(full.columns))
    return keyed.join(settled, "piece_key").drop("piece_key")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens; one row per piece."""
    return pack_documents(tables.read(spark, tables_dir, "documents"))


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Place of every piece of every document: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``. :func:`pack_pieces` keeps the ids themselves if they are passed on."""
    pieces = token_pieces(docs.select("doc_id", "text"), tokenizer_file or default_tokenizer_file())
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(digests)
