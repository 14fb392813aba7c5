import base64
import hashlib
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from kontor.llm import nearest, private_data, quality, simhash, sketches, url_filters, warc

WORDS = [f"w{i}" for i in range(400)]


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = [" ".join(rng.choice(WORDS, 200)) for _ in range(12)]
    texts = base + [t.replace(" ", "  ", 3).upper() for t in base[:4]] + [t + " more" for t in base] + [None, "", " \n"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string")
    prints = [simhash.fingerprint(t or "") for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert [int(rows[i]["fingerprint"], 16) for i in range(len(texts))] == prints
    assert simhash.without_near_duplicates(docs).count() == len(set(group))
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_pair_within_four_bits_is_found(spark):
    rng = np.random.default_rng(6)
    seeds = rng.integers(0, 2 ** 63, 20, dtype=np.uint64)
    near = {int(s) ^ sum(1 << int(b) for b in rng.choice(64, n, replace=False)) for s in seeds for n in range(7)}
    signed = [x - (1 << 64) if x >> 63 else x for x in near]
    pairs = simhash.near_fingerprints(spark.createDataFrame([(x,) for x in signed], "p long"), "p").collect()
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 4}
    assert {tuple(r) for r in pairs} == expected


def test_sketches_estimate_and_merge(spark):
    a, b = " ".join(WORDS[:300]), " ".join(WORDS[150:])
    df = spark.createDataFrame([(1, a), (1, b), (2, ""), (3, None), (4, "a b")], "k int, text string")
    rows = sketches.with_sketch(df, "text", "s", size=64)
    whole = {r["k"]: r["s"] for r in sketches.merge_sketches(rows, ["k"], "s", size=64).collect()}
    parts = [r["s"] for r in rows.where("k = 1").collect()]
    assert whole[1] == sorted({*parts[0], *parts[1]})[:64]
    assert whole[2] == whole[3] == [] and len(whole[4]) == 1
    pair = spark.createDataFrame([(parts[0], parts[1])], "a array<long>, b array<long>")
    near, size, held = pair.select(sketches.resemblance(F.col("a"), F.col("b"), 64), sketches.distinct_shingles(F.col("a"), 64),
                                   sketches.containment(F.col("a"), F.col("b"), 64)).first()
    assert abs(near - 146 / 396) < 0.2 and 180 < size < 420 and abs(held - 146 / 296) < 0.25


def test_rules_separate_held_out_documents(spark):
    rng = np.random.default_rng(8)
    good = [" ".join(rng.choice(WORDS, 60)) for _ in range(300)]
    rows = [(i, t if i % 3 else t.upper().replace(" ", "!! "), int(i % 3 > 0)) for i, t in enumerate(good)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (5, None)], "doc_id long, quality int")
    model = quality.fit_quality(docs, labels)
    assert model.rules and model.describe()
    scored = quality.score_documents(docs, model).withColumn("held", quality.held_out(F.col("doc_id"))).collect()
    held = [r for r in scored if r["held"] and r["doc_id"] < 1000]
    assert held and np.mean([(r["score"] >= 0.7) == (r["doc_id"] % 3 > 0) for r in held]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in scored)
    alone = quality.fit_quality(docs, labels.where("quality = 1"))
    assert not alone.rules


@pytest.mark.parametrize("labels", [[], [(77, 1)], [(1, 1)]])
def test_all_documents_stay_without_a_learned_rule(spark, tmp_path, labels):
    docs = spark.createDataFrame([(i, " ".join(WORDS[i:i + 50])) for i in range(20)], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).count() == 20


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def confirmed(kind, value):
    digits = re.sub("[^0-9]", "", value)
    luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]


def test_fixed_patterns_match_plain_ones(spark):
    # All addresses and numbers are made up for the test.
    texts = ["é😀 a@b.c_d@e.f x@y@z.org", "1.2.3.4.5.6.7.8 256.1.1.1 000.01.2.255", "4111 1111-1111 1111 5", None, "",
             "+49 (30) 1234-567 tel +1", "4111111111111112 +12345678.", "9" * 50_000, "a." * 20_000 + "@", "x@y.z", "x@y.z"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    model = private_data.CandidateModel([], [], [])
    for r in private_data.with_private_data(rows, model).collect():
        text = r["text"] or ""
        plain = [(k, m.start(), m.end()) for k, (kind, p) in enumerate(PLAIN.items()) if len(text) < 30_000
                 for m in re.finditer(p, text) if confirmed(kind, m[0])]
        assert [tuple(s) for s in r["base"]] == plain
    shown = rows.select(private_data.redacted(F.col("text"), private_data.base_spans(F.col("text"))).alias("t"))
    assert [r["t"] for r in shown.collect()][-1] == "[EMAIL]"


def test_long_tables_of_figures_take_time_in_proportion(spark):
    # Made-up addresses; overlapping and touching spans are redacted as one after the other would be.
    found = [(f"u{i}@ex.org", "[EMAIL]") if i % 3 == 0 else (f"10.0.{i % 256}.{i % 250}", "[IP]") for i in range(30_000)]
    rows = spark.createDataFrame([(" and ".join(v for v, _ in found),)], "text string")
    began = time.monotonic()
    r = private_data.with_private_data(rows, private_data.CandidateModel([], [], [])).select(
        F.size("spans").alias("n"), private_data.redacted(F.col("text"), F.col("spans")).alias("shown")).first()
    assert r["n"] == len(found) and r["shown"] == " and ".join(label for _, label in found)
    assert time.monotonic() - began < 60
    text, spans = "abcdefghij" * 1000, [(0, 2, 5), (1, 3, 4), (2, 4, 7), (3, 7, 9), (0, 4090, 4100), (1, 4099, 8200), (2, 9998, 10000)]
    row = spark.createDataFrame([(text, spans)], "text string, spans array<struct<kind:int,start:int,end:int>>")
    shown = row.select(private_data.redacted(F.col("text"), F.col("spans"))).first()[0]
    assert shown == text[:2] + "[EMAIL][PHONE]" + text[9:4090] + "[EMAIL]" + text[8200:9998] + "[CARD]"


def test_respelled_data_is_added_in_held_out_texts(spark):
    # All names, addresses and numbers are made up for the test.
    rng = np.random.default_rng(12)

    def text(i):
        a, b, c, d = (int(n) for n in rng.integers(1000, 9999, 4))
        word = "abcdefgh"[i % 8:] + "xyz"[i % 3]
        loose = [f"({a % 900 + 100}) {b % 900 + 100}-{c}", f"kim{d} (at) mail{i % 7}.example.com"]
        others = [f"20{a % 90 + 10}-0{b % 9 + 1}-1{c % 10}", f"1{a % 10}/1{b % 3}/20{c % 90 + 10}", f"$ {a}{b}.{c % 90 + 10}", f"version {a}.{b}.{c}"]
        fixed = [f"+1 ({b % 900 + 100}) {a % 900 + 100}-{d}", f"lee{c}@mail{i % 5}.example.org"]
        return f"{word} {loose[0]}, and {others[0]} or {fixed[0]} with {others[1]}; {loose[1]}. From {others[2]} to {fixed[1]} in {others[3]} {word}", {*loose, *fixed}

    known = spark.createDataFrame([(text(i)[0],) for i in range(400)], "text string")
    new = [text(i) for i in range(400, 440)]
    marked = private_data.with_private_data(spark.createDataFrame([(t,) for t, _ in new], "text string"), private_data.fit_candidates(known))
    found = {r["text"]: {r["text"][s["start"]:s["end"]] for s in r["spans"]} for r in marked.collect()}
    assert found == dict(new)


def test_every_document_gives_examples_of_private_data(spark):
    # Made-up addresses, one in each text; the last texts are copies.
    docs = spark.range(30_000).select(F.concat(F.lit("to u"), F.least("id", F.lit(24_999)), F.lit("@ex.org")).alias("text"))
    kinds = {(r["kind"], r["label"]): r["n"] for r in private_data.counted_examples(docs).groupBy("kind", "label").agg(F.sum("n").alias("n")).collect()}
    assert kinds == {(0, 1.0): 50_000, (0, 0.0): 50_000}


def test_neighbours_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(9)
    x = rng.standard_normal((1500, 16)).astype(np.float32)
    x[100:130] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = r
    assert set(found) == set(range(0, 1500, 20))
    hits = 0
    for q, ranks in found.items():
        scores = x.astype(np.float64) @ x[q].astype(np.float64)
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores))[:10]
        assert sorted(ranks) == list(range(1, 11))
        hits += len({r["vec_id"] for r in ranks.values()} & set(best.tolist()))
    assert hits / (10 * len(found)) >= 0.9
    few = nearest.nearest_neighbours(df.where("vec_id < 4"), F.col("vec_id") == 0, k=10)
    assert few.count() == 3
    assert nearest.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_copies_of_a_unit_vector_rank_by_key(spark):
    rng = np.random.default_rng(10)
    x = rng.standard_normal((1200, 64))
    copies = np.sort(rng.choice(1200, 50, replace=False))
    copies[0] = 0
    x[copies] = x[0]
    # Next to the copies, but none of them.
    x[1199] = x[0] + 0.05 * rng.standard_normal(64)
    copies = copies[copies != 1199]
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    asking = [*copies.tolist(), 1199]
    found = {}
    for r in nearest.nearest_neighbours(df, F.col("vec_id").isin(asking), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {q: [c for c in copies.tolist() if c != q][:10] for q in asking}


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/", "same"), (2, "http://b/\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (None, "u", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archive(df, str(tmp_path / "w"))
    rows = warc.read_archive(spark, str(tmp_path / "w")).select(
        warc.header_field("WARC-Type").alias("kind"), warc.header_field("WARC-Refers-To").alias("refers"),
        warc.header_field("WARC-Payload-Digest").alias("digest"), "payload").collect()
    assert sorted(bytes(r["payload"]) for r in rows) == sorted((p[2] or "").encode() for p in pages)
    assert all(r["digest"] == "sha1:" + base64.b32encode(hashlib.sha1(r["payload"]).digest()).decode() for r in rows)
    assert sorted((bytes(r["payload"]), r["kind"], r["refers"]) for r in rows if r["kind"] == "revisit") == [
        (b"", "revisit", "<urn:page:4>"), (b"same", "revisit", "<urn:page:2>"), (b"same", "revisit", "<urn:page:2>")]


@pytest.mark.parametrize("day,blocked", [(1, False), (3, True), (5, False), (9, True)])
def test_filters_apply_as_of_the_fetch(spark, day, blocked):
    entries = spark.sql("""select * from values ('l', 'Bad.example', true, date'2024-01-03'), ('l', 'bad.example', true, date'2024-01-04'),
        ('l', 'bad.example', false, date'2024-01-05'), ('l', 'bad.example', true, date'2024-01-08'), ('l', null, true, date'2024-01-01'),
        ('m', 'ok.example/ads', true, date'2024-01-01') as e(list, rule, listed, changed_at)""")
    captures = spark.createDataFrame([("https://u@www.BAD.example:8080/x?y", "c"), ("https://ok.example/ads/1", "c"),
                                      ("https://ok.example/adsy", "c"), (None, "c"), ("nonsense", "c"), ("nonsense", "c")], "url string, rule string")
    rows = url_filters.filter_captures(captures.withColumn("fetched_at", F.make_date(F.lit(2024), F.lit(1), F.lit(day))), entries).collect()
    assert len(rows) == 6
    assert {r["url"]: r["blocked"] for r in rows} == {
        "https://u@www.BAD.example:8080/x?y": blocked, "https://ok.example/ads/1": True, "https://ok.example/adsy": False, None: False, "nonsense": False}
