import numpy as np
import pytest
from pyspark.sql import functions as F

from kontor.llm import byte_bpe, packing, token_files, word_tokens

# Texts made up for the tests: empty, spaces only, runs of space, and very long ones.
TEXTS = [None, "", " ", "  two  spaces ", "it's 'd\n\n \n x", "<|endoftext|> b", "é² 5a  ", "a\x1c b",
         "word " * 60_000, "x" * 20_000, " " * 30_000 + "end", "one", "one"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer
    t = Tokenizer.from_file(word_tokens.default_tokenizer_file())
    t.encode_special_tokens = True
    return t


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(None, "no key", "clash"), (3, "same key", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, piece_key string")


def expected(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_rank_file_encodes_and_decodes_whole_texts(spark, docs, tokenizer):
    ranks = byte_bpe.default_rank_file()
    coded = docs.withColumn("ids", byte_bpe.encode_text(spark, F.col("text"), ranks))
    for r in coded.withColumn("back", byte_bpe.decode_ids(spark, F.col("ids"), ranks)).collect():
        if r["text"] is None:
            assert r["ids"] is None and r["back"] is None
        else:
            assert np.frombuffer(r["ids"], "<u4").tolist() == expected(tokenizer, r["text"])
            assert bytes(r["back"]).decode() == r["text"]


def test_longest_runs_of_space_are_one_piece():
    codec = byte_bpe.ByteBpe(open(byte_bpe.default_rank_file(), "rb").read())
    text = "a" + "\n" * 1_200_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_word_by_word_equals_whole_texts(spark, docs, tokenizer):
    coded = docs.select("text", word_tokens.encode_words(spark, F.col("text"), word_tokens.default_tokenizer_file()).alias("ids"))
    for r in coded.collect():
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected(tokenizer, r["text"])


def test_token_files_round_trip_in_key_order(spark, docs, tokenizer, tmp_path):
    ids = word_tokens.encode_words(spark, F.col("text"), word_tokens.default_tokenizer_file())
    token_files.write_token_files(docs, str(tmp_path / "t"), "doc_id", ids)
    rows = sorted(token_files.read_token_files(spark, str(tmp_path / "t")).collect(), key=lambda r: (r["start"], r["length"]))
    assert [r["key"] for r in rows if r["key"] is not None] == sorted(r["doc_id"] for r in docs.collect() if r["doc_id"] is not None)
    at = 0
    for r in rows:
        assert r["start"] == at and len(r["ids"]) == 4 * r["length"]
        at += r["length"]
    found = sorted(np.frombuffer(r["ids"], "<u4").tolist() for r in rows)
    assert found == sorted(expected(tokenizer, r["text"]) for r in docs.collect())


def test_token_files_of_an_empty_table(spark, docs, tmp_path):
    token_files.write_token_files(docs.limit(0), str(tmp_path / "t"), "doc_id", F.col("text").cast("binary"))
    assert token_files.read_token_files(spark, str(tmp_path / "t")).count() == 0


def test_code_lengths_are_limited_and_complete():
    counts = np.array([2 ** i for i in range(30)] + [0])
    lengths = token_files.code_lengths(counts, longest=8)
    assert lengths.max() <= 8 and lengths[-1] == 0
    assert sum(2.0 ** -int(x) for x in lengths if x) == 1.0
    assert token_files.code_lengths(np.array([5, 9, 12, 13, 16, 45])).tolist() == [4, 4, 3, 3, 3, 1]


def test_packing_places_every_piece_without_gaps(spark, docs):
    pieces = packing.token_pieces(docs.select("doc_id", "text"), word_tokens.default_tokenizer_file(), capacity=64)
    rows = packing.pack_pieces(pieces.drop("ids"), capacity=64, group_pieces=20).collect()
    assert sum(r["start"] == 0 for r in rows) == docs.count()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_pieces(pieces.drop("ids").limit(0), capacity=64).count() == 0


def test_bound_never_exceeds_best_fit():
    rng = np.random.default_rng(3)
    for top in (20, 60, 100):
        lengths = rng.integers(1, top + 1, 300)
        _, _, used = packing.best_fit_decreasing(lengths, 100)
        assert -(-lengths.sum() // 100) <= packing.lower_bound(lengths, 100) <= used
    assert packing.lower_bound(np.full(10, 51), 100) == 10
