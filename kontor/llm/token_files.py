"""Token ids as compact binary files: canonical Huffman codes of limited length.

The ids of a whole corpus, in document order, are written with one code whose lengths follow the
global counts of each id. A folder of token files holds

* ``codes``: the code length of each id that occurs (the canonical code follows from the lengths);
* ``segments``: runs of whole documents: their keys and lengths, the packed bits, and the bit offset
  of every block of ``BLOCK_IDS`` ids. Any block can be decoded by itself.

All blocks of a segment are decoded side by side, each step looking up one id of every block in a
table indexed by the next bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kontor.llm import tables
from kontor.llm.word_tokens import default_tokenizer_file, word_encoder
from kontor.session import run_folder, ship_package

LONGEST_CODE = 16
BLOCK_IDS = 256
#: Ids in a segment, unless a single document has more. Its working arrays fit a processor's cache.
SEGMENT_IDS = 50_000
END_ID = 0


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Optimal code length of each symbol, none above ``longest`` (package-merge).

    ``longest`` grows where it is too small for the number of symbols. Symbols without occurrences
    get length 0, a single symbol length 1.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    level, leaf_counts = leaves, [np.arange(len(leaves) + 1)]
    for _ in range(longest - 1):
        packages = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        leaf_counts.append(np.concatenate([[0], np.cumsum(by_weight < len(leaves))]))
    take = 2 * len(leaves) - 2
    for leaves_among in reversed(leaf_counts):
        chosen = int(leaves_among[take])
        lengths[order[:chosen]] += 1
        take = 2 * (take - chosen)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    code = 0
    for size in range(1, int(lengths.max(initial=0)) + 1):
        same = np.flatnonzero(lengths == size)
        codes[same] = code + np.arange(len(same), dtype=np.uint64)
        code = (code + len(same)) << 1
    return codes


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` in a row as bits, and the bit offset of every block."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    # Each code lies in the 64-bit window that starts at one of the 32-bit words.
    word = starts >> 5
    placed = codes[ids] << (64 - (starts & 31) - size).astype(np.uint64)
    first = np.flatnonzero(np.diff(word, prepend=-1))
    windows = np.bitwise_or.reduceat(placed, first) if len(ids) else placed
    words = np.zeros(int(ends[-1] >> 5) + 2 if len(ids) else 1, np.uint64)
    words[word[first]] |= windows >> np.uint64(32)
    words[word[first] + 1] |= windows & np.uint64(0xFFFFFFFF)
    return words.astype(">u4").tobytes(), starts[::BLOCK_IDS]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Symbol and code length for every value of the next ``width`` bits."""
    width = int(lengths.max(initial=1))
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    spans = 1 << (width - lengths[order].astype(np.int64))
    symbols = np.zeros(1 << width, np.uint32)
    symbols[: spans.sum()] = np.repeat(order, spans)
    return symbols, lengths[symbols].astype(np.int64), width


def decode_bits(bits: bytes, offsets: np.ndarray, count: int, table: tuple) -> np.ndarray:
    """The ``count`` ids written by :func:`encode_bits`."""
    symbols, sizes, width = table
    words = np.frombuffer(bits, ">u4").astype(np.uint64)
    windows = (words << np.uint64(32)) | np.append(words[1:], np.uint64(0))
    at = offsets.astype(np.int64)
    out = np.zeros((BLOCK_IDS, len(at)), np.uint32)
    last = count - (len(at) - 1) * BLOCK_IDS
    for i in range(BLOCK_IDS if len(at) > 1 else last):
        if i == last:
            at = at[:-1]
        ahead = (windows[at >> 5] >> (64 - width - (at & 31)).astype(np.uint64)) & np.uint64((1 << width) - 1)
        out[i, : len(at)] = symbols[ahead]
        at = at + sizes[ahead]
    return out.T.reshape(-1)[:count]


def _joined(ids: pa.Array) -> np.ndarray:
    """The ids of several documents in a row."""
    return np.frombuffer(b"".join(ids.to_pylist()), "<u4")


def _stage(docs: DataFrame, key: str, ids: Column, encode: Callable[[pa.Array], pa.Array] | None) -> DataFrame:
    """Documents in key order with their place: ``shard`` (ascending with the key) and ``start``
    (ids before it in the shard)."""
    ordered = docs.repartitionByRange(F.col(key)).sortWithinPartitions(key).select(F.col(key).alias("key"), ids.alias("ids"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = encode(batch["ids"]) if encode else batch["ids"]
            lengths = pc.binary_length(ids).to_numpy().astype(np.int64) // 4
            starts = before + np.cumsum(lengths) - lengths
            before += int(lengths.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["key"], pa.array(np.full(len(lengths), shard, np.int64)), pa.array(starts),
                 pa.array(lengths), ids], ["key", "shard", "start", "length", "ids"])

    kind = ordered.schema["key"].dataType
    schema = T.StructType([T.StructField("key", kind), *T._parse_datatype_string(
        "shard long, start long, length long, ids binary").fields])
    return tables.saved(ordered.mapInArrow(place, schema), "token-ids")


def _counts(staged: DataFrame) -> np.ndarray:
    """Occurrences of each id over all documents. One row per id comes to the driver: as many as
    the vocabulary has, whatever the corpus size."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            seen = np.bincount(_joined(batch["ids"]), minlength=len(total))
            seen[: len(total)] += total
            total = seen
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    rows = staged.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 0, np.int64)
    counts[rows["id"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return counts


def write_token_files(docs: DataFrame, path: str, key: str, ids: Column,
                      encode: Callable[[pa.Array], pa.Array] | None = None) -> None:
    """Write the ids of all documents in ascending order of ``key`` as token files at ``path``.

    ``ids`` holds little-endian unsigned 32-bit integers, or whatever ``encode`` turns into such. The
    tasks that place the documents call it, so none needs a second Python process. Equal keys stay separate documents, in any
    order; a NULL key comes first. Documents without ids are kept.
    """
    spark = docs.sparkSession
    ship_package(spark)
    staged = _stage(docs, key, ids, encode)
    lengths = code_lengths(_counts(staged))
    coded = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(coded.tolist(), lengths[coded].tolist())), "id long, length int") \
        .coalesce(1).write.parquet(f"{path}/codes")
    # One row per writing task comes to the driver to add up the ids before each shard.
    before, shards = 0, []
    for shard, n in sorted(staged.groupBy("shard").agg(F.sum("length")).collect()):
        shards.append((shard, before))
        before += n
    first = spark.createDataFrame(shards, "shard long, before long")
    placed = staged.join(F.broadcast(first), "shard").select(
        "key", (F.col("start") + F.col("before")).alias("start"), "length", "ids")
    code = spark.sparkContext.broadcast((lengths, canonical_codes(lengths)))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, sizes = batch["start"].to_numpy(), batch["length"].to_numpy()
            # A segment ends where the next document does not follow on, or where it has enough ids.
            lot = np.cumsum(sizes) // SEGMENT_IDS
            cuts = 1 + np.flatnonzero((starts[1:] != starts[:-1] + sizes[:-1]) | (lot[1:] != lot[:-1]))
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(starts)]):
                part = _joined(batch["ids"][a:b])
                bits, offsets = encode_bits(part, *code.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(starts[a:b][:1]), pa.array([batch["key"][a:b].to_pylist()], pa.list_(batch["key"].type)),
                     pa.array([sizes[a:b]], pa.list_(pa.int64())), pa.array([offsets], pa.list_(pa.int64())),
                     pa.array([bits], pa.binary())], ["start", "keys", "lengths", "offsets", "bits"])

    schema = T.StructType([
        T.StructField("start", T.LongType()), T.StructField("keys", T.ArrayType(docs.schema[key].dataType)),
        *T._parse_datatype_string("lengths array<long>, offsets array<long>, bits binary").fields])
    placed.mapInArrow(segments, schema).write.parquet(f"{path}/segments")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the token files at ``path``: ``key, start, length, ids``.

    ``start`` counts the ids of all documents before it.
    """
    ship_package(spark)
    rows = spark.read.parquet(f"{path}/codes").toPandas()
    lengths = np.zeros(int(rows["id"].max()) + 1 if len(rows) else 1, np.uint8)
    lengths[rows["id"].to_numpy(np.int64)] = rows["length"]
    shared = spark.sparkContext.broadcast(lengths)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(shared.value)
        for batch in batches:
            for start, keys, sizes, offsets, bits in zip(*(batch[c] for c in ("start", "keys", "lengths", "offsets", "bits"))):
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                data = decode_bits(bits.as_py(), offsets.values.to_numpy(), int(ends[-1]), table).tobytes()
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes),
                     pa.array([data[4 * a:4 * b] for a, b in zip((ends - sizes).tolist(), ends.tolist())], pa.binary())],
                    ["key", "start", "length", "ids"])

    segments = spark.read.parquet(f"{path}/segments")
    schema = T.StructType([T.StructField("key", segments.schema["keys"].dataType.elementType),
                           *T._parse_datatype_string("start long, length long, ids binary").fields])
    return segments.mapInArrow(documents, schema)


def document_token_files(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Tokenise all documents, each ended with id 0, write token files and read them back.

    Returns ``doc_id, start, n_tokens, ids_crc32`` as the files have them.
    """
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    encode, end = word_encoder(spark, tokenizer_file or default_tokenizer_file()), END_ID.to_bytes(4, "little")
    path = run_folder(spark, "token-files")
    write_token_files(docs, path, "doc_id", F.col("text"),
                      lambda texts: pc.binary_join_element_wise(encode(texts), end, b""))
    return read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", F.col("length").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
