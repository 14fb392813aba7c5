"""Near-duplicate vectors, vector codes and the dataset manifest against plain Python, on rows built here."""

import hashlib
import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from kontor.llm import merkle, vector_codes, vector_duplicates

VECTORS = "vec_id long, label int, embedding array<float>, links string, digest string"
NAN, INF = float("nan"), float("inf")
UNUSABLE = [None, [], [0.0] * 32, [None] * 32, [NAN] + [1.0] * 31, [INF] + [1.0] * 31]


def _vectors(rng: np.random.Generator) -> list[tuple]:
    """Clusters with copies, chains and scaled vectors, in two labels and without one."""
    rows = []
    for _ in range(6):
        at = rng.standard_normal(32)
        for _ in range(12):
            at = at + rng.standard_normal(32) * 0.12
            for _ in range(int(rng.integers(1, 3))):
                label = [1, 1, 2, None][int(rng.integers(4))]
                rows.append((label, (at * [1, 1000][int(rng.integers(2))]).astype(np.float32).tolist()))
    rows += [(1, v) for v in UNUSABLE] + [(1, [1.0] * 8), (1, [1.0] * 8), (1, [1e38] * 32), (1, [1e-38] * 32)]
    order = rng.permutation(len(rows))
    return [(int(i), *rows[i], "x", "y") for i in order]


def _usable(v) -> bool:
    return bool(v) and all(x is not None and math.isfinite(x) for x in v)


def _linked(rows: list[tuple], least: float) -> set[tuple]:
    degree, root = defaultdict(int), {r[0]: r[0] for r in rows}
    pairs = []
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[1] is not None and a[1] == b[1] and _usable(a[2]) and _usable(b[2]) and len(a[2]) == len(b[2]):
                x, y = np.array(a[2], float), np.array(b[2], float)
                if x.any() and y.any() and x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= least:
                    pairs.append((a[0], b[0]))
    for a, b in pairs:
        degree[a] += 1
        degree[b] += 1
    for _ in rows:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    return {(i, degree[i], root[i], root[i] == i) for i in root}


def test_near_duplicate_vectors_equal_all_pairs(spark, monkeypatch):
    rows = _vectors(np.random.default_rng(3))
    df = spark.createDataFrame(rows, VECTORS)
    want = _linked(rows, 0.98)
    assert max(w[1] for w in want) > 5
    assert {tuple(r) for r in vector_duplicates.near_duplicate_vectors(df).collect()} == want
    # Buckets cut into chunks lose and repeat no link.
    monkeypatch.setattr(vector_duplicates, "BUCKET_ROWS", 4)
    assert {tuple(r) for r in vector_duplicates.near_duplicate_vectors(df).collect()} == want


def test_near_duplicate_vectors_without_keys_and_without_rows(spark):
    v = [1.0, 2.0]
    df = spark.createDataFrame([(None, 1, v, "", ""), (None, 1, v, "", ""), (5, 2, v, "", ""), (None, 2, v, "", ""), (7, 3, v, "", ""),
                                (7, 3, v, "", "")], VECTORS)
    got = sorted(map(tuple, vector_duplicates.near_duplicate_vectors(df).collect()), key=repr)
    assert got == [(5, 1, 5, True), (7, 1, 7, True), (7, 1, 7, True), (None, 1, 5, False), (None, 1, None, True), (None, 1, None, True)]
    assert vector_duplicates.near_duplicate_vectors(df.limit(0)).count() == 0


def _codes(rows: list[tuple], parts: int, entries: int, rounds: int) -> set[tuple]:
    rows = sorted((r for r in rows if _usable(r[2]) and len(r[2]) == 32), key=lambda r: r[0])
    points = [[math.floor(min(max(x * 256, -2**24), 2**24)) for x in r[2]] for r in rows]
    width = 32 // parts
    cut = [[p[i:i + width] for i in range(0, 32, width)] for p in points]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def nearest(p, part):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(books[p]))

    for _ in range(rounds):
        near = [[nearest(p, c[p])[1] for p in range(parts)] for c in cut]
        for p in range(parts):
            for k in range(len(books[p])):
                own = [c[p] for c, n in zip(cut, near) if n[p] == k]
                if own:
                    books[p][k] = [sum(x) // len(own) for x in zip(*own)]
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    found = [[nearest(p, c[p]) for p in range(parts)] for c in cut]
    errors = [sum(d for d, _ in f) for f in found]
    total = defaultdict(int)
    for r, e in zip(rows, errors):
        total[r[1]] += e
    return {(r[0], "".join(f"{k:02x}" for _, k in f), e, total[r[1]], digest) for r, f, e in zip(rows, found, errors)}


def test_vector_codes_equal_full_search(spark):
    rows = _vectors(np.random.default_rng(4))
    df = spark.createDataFrame(rows, VECTORS)
    for entries in (12, 200):
        got = vector_codes.compressed_vectors(df, parts=8, entries=entries)
        assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
        assert {tuple(r) for r in got.collect()} == _codes(rows, 8, entries, 2)
    empty = vector_codes.compressed_vectors(df.where("embedding is null"))
    assert empty.count() == 0 and empty.dtypes == got.dtypes


def test_pivots_find_the_lower_of_equally_near_entries():
    rng = np.random.default_rng(5)
    points, entries = rng.integers(-3, 4, (500, 3)), rng.integers(-3, 4, (40, 3))
    pivots = vector_codes.spread_pivots(entries, 4)
    all_pairs = vector_codes.squared(points[:, None], entries)
    number, distance = vector_codes.nearest_entries(points, vector_codes.squared(points[:, None], pivots), entries, pivots)
    assert (number == all_pairs.argmin(1)).all() and (distance == all_pairs.min(1)).all()


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_hash(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0]


def _leaf(*fields) -> str:
    return _hash(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def test_manifest_equals_a_sorted_tree(spark):
    # Dense, spread and extreme keys; 17 and 257 leaves leave a lone node in the last run.
    keys = {"a": range(-5, 252), "ä": [i * 10**15 for i in range(-8, 9)], None: [-2**63, 2**63 - 1, 63, 64], "b": [7]}
    keys |= {f"s{i}": [i] for i in range(20)}
    rows = [(k, g, f"text {k} ü" if k % 3 else None, "p") for g, some in keys.items() for k in some]
    df = spark.createDataFrame(rows, "id long, source string, text string, path string").repartition(5)
    leaf = merkle.leaf_digest([F.col("id"), F.col("source"), F.col("text")])
    tree = merkle.manifest(df, leaf, "id", "source", keep={"path_of": F.col("path")})
    tree = tree.withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path")))
    got = {(r.id, r.leaf, r.subroot, r.root, r.folded, r.path_of) for r in tree.collect()}
    text = {(r[0], r[1]): r[2] for r in rows}
    order = sorted(keys, key=lambda g: (g is not None, (g or "").encode()))
    subroots = {g: _root([_leaf(k, g, text[k, g]) for k in sorted(keys[g])]) for g in order}
    root = _root([subroots[g] for g in order])
    assert got == {(k, _leaf(k, g, text[k, g]), subroots[g], root, root, "p") for g in order for k in keys[g]}


def test_manifest_of_repeated_and_missing_keys(spark):
    rows = [(None, "a", "x"), (1, "a", "y"), (1, "a", "y"), (2, "a", "u"), (2, "a", "v")]
    df = spark.createDataFrame(rows, "id long, source string, text string")
    tree = merkle.manifest(df, merkle.leaf_digest([F.col("id"), F.col("text")]), "id", "source", keep={"text": F.col("text")})
    got = {(r.id, r.text): r.folded == r.root for r in tree.withColumn(
        "folded", merkle.folded_root(F.col("leaf"), F.col("path"))).collect()}
    first = _leaf(2, "u") < _leaf(2, "v")
    assert got == {(None, "x"): True, (1, "y"): True, (2, "u"): first, (2, "v"): not first}
    assert tree.first()["root"] == _root([_leaf(None, "x"), _leaf(1, "y"), min(_leaf(2, "u"), _leaf(2, "v"))])
    assert merkle.manifest(df.limit(0), F.col("text"), "id", "source").count() == 0
