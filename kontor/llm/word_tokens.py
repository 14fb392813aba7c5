"""Encoding whole texts with a byte-level BPE tokenizer file, each distinct word once.

A byte-level tokenizer never merges across the boundary between a visible character and a space,
so the ids of a text are those of its space-separated words in a row. Words repeat far more than
texts do: each task keeps the ids of recent words, asks the tokenizer only for new ones and puts whole
batches of texts together from them.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kontor.session import ship_package

#: Words whose ids a task keeps; beyond that it starts afresh. A word takes about 30 bytes.
MAX_WORDS = 700_000
#: Bytes of text encoded together.
STEP_BYTES = 8_000_000
#: Marks that are tokens apart from the letters before them.
MARKS = ".,;:!?"


class WordTokenizer:
    """Encodes texts by the contents of a tokenizer file (byte-level BPE without added prefix
    space)."""

    def __init__(self, tokenizer_file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self._tokenizer = Tokenizer.from_str(tokenizer_file.decode())
        self._tokenizer.encode_special_tokens = True
        vocab = self._tokenizer.get_vocab()
        self._starts_word = np.zeros(max(vocab.values()) + 1, bool)
        self._starts_word[[i for token, i in vocab.items() if token.startswith("Ġ")]] = True
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array([], pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Ids of each text as little-endian unsigned 32-bit integers, without special tokens. NULL
        counts as an empty text."""
        texts = pc.fill_null(texts, "")
        step = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // STEP_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        found = pa.concat_arrays([self._encode_step(texts[a:b]) for a, b in zip(cuts, cuts[1:]) if b > a]
                                 or [pa.array([], pa.binary())])
        # Python processes live on between tasks, several to an executor.
        pa.default_memory_pool().release_unused()
        return found

    def _encode_step(self, texts: pa.Array) -> pa.Array:
        # White space before a space belongs to the same token or to its lookahead. Texts that have
        # some are encoded whole.
        uneven = pc.match_substring_regex(texts, r"[\s\v\x1c-\x1f\x{85}\p{Z}] ").to_numpy(zero_copy_only=False) \
            | pc.ends_with(texts, " ").to_numpy(zero_copy_only=False)
        split = pc.split_pattern(pc.if_else(pa.array(uneven), "", texts), " ")
        starts = split.offsets.to_numpy()
        words, first = split.values, starts[:-1]
        # First words have no space before them.
        begins = words.take(pa.array(first)).to_pylist()
        for i in np.flatnonzero(uneven).tolist():
            begins[i] = texts[i].as_py()
        if len(self._words) > MAX_WORDS:
            self._forget()
        coded = words.dictionary_encode()
        number, different = coded.indices.to_numpy(), coded.dictionary
        known = pc.index_in(different, self._words)
        later = np.ones(len(words), bool)
        later[first] = False
        used = np.zeros(len(different), bool)
        used[number[later]] = True
        new = different.filter(pc.and_(known.is_null(), pa.array(used)))
        if len(new):
            self._learn(new.to_pylist())
            known = pc.index_in(different, self._words)
        number = pc.fill_null(known, 0).to_numpy(zero_copy_only=False).astype(np.int64)[number]
        number[first] = len(self._words) + np.arange(len(texts))
        found = pa.concat_arrays([self._ids, pa.array(self._plain(begins), pa.binary())]).take(pa.array(number))
        ends = np.frombuffer(found.buffers()[1], np.int32)[found.offset:found.offset + len(found) + 1][starts]
        return pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends.tobytes()), found.buffers()[2]])

    def _learn(self, words: list[str]) -> None:
        """Keep the ids of new words, each with a space before it. A word followed by marks has the ids
        of the word and those of the marks."""
        stems = [w.rstrip(MARKS) for w in words]
        stems = [stem if stem.isalpha() else w for stem, w in zip(stems, words)]
        different = pa.array(stems, pa.string()).unique()
        at = pc.index_in(different, self._words)
        old, unknown = different.filter(at.is_valid()).to_pylist(), different.filter(at.is_null()).to_pylist()
        ids = dict(zip(old, self._ids.take(at.drop_null()).to_pylist()))
        ids.update(zip(unknown, self._spaced(unknown)))
        after = {w[len(stem):] for w, stem in zip(words, stems)}
        after = dict(zip(after, self._plain(list(after))))
        ids.update([(w, ids[stem] + after[w[len(stem):]]) for w, stem in zip(words, stems) if len(w) > len(stem)])
        for word in old:
            del ids[word]
        self._words = pa.concat_arrays([self._words, pa.array(ids.keys(), pa.string())])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids.values(), pa.binary())])

    def _spaced(self, words: list[str]) -> list[bytes]:
        """Ids of words, each with a space before it."""
        out: list[bytes] = []
        for at in range(0, len(words), 1000):
            some = words[at:at + 1000]
            data = self._plain([" " + " ".join(some)])[0]
            starts = np.flatnonzero(self._starts_word[np.frombuffer(data, "<u4")])
            if len(starts) == len(some):
                cuts = [*(starts * 4).tolist(), len(data)]
                out += [data[a:b] for a, b in zip(cuts, cuts[1:])]
            else:
                out += self._plain([" " + w for w in some])
        return out

    def _plain(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_file: bytes) -> WordTokenizer:
    return WordTokenizer(tokenizer_file)


def word_encoder(spark: SparkSession, tokenizer_file: str) -> Callable[[pa.Array], pa.Array]:
    """A function for use within tasks that gives the token ids of texts, each as one binary value of
    little-endian unsigned 32-bit integers.

    NULL counts as an empty text, which has no ids. The driver reads the tokenizer file, whose
    size does not depend on the corpus, and broadcasts it.
    """
    ship_package(spark)
    file = spark.sparkContext.broadcast(Path(tokenizer_file).read_bytes())
    return lambda texts: _tokenizer(file.value).encode(texts)


def encode_words(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Token ids of ``text`` as :func:`word_encoder` gives them."""
    encoder = word_encoder(spark, tokenizer_file)

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder(texts)

    return encode(text)


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
