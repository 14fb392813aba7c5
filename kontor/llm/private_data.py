"""Personal data in texts: fixed patterns, and boosted trees over further candidates.

Four patterns find e-mail addresses, IPv4 addresses, card numbers and telephone numbers; what they
find and their checks confirm always counts. Looser patterns propose more: other spellings of the
same kinds. Boosted trees judge these candidates by format and context, and each kind has a
threshold at which held-out examples are precise enough.

The trees learn from the fixed patterns' finds in all documents: the finds themselves
and the same values respelled are examples of personal data. Counter-examples are values whose
checks fail, and candidates that their format or context shows to be something else, such as dates
and prices. Candidates without such a sign may be personal data in another spelling, so they are no
examples of either.

All work on a document happens in column expressions over its row, without exchanges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kontor.llm import tables, trees

KINDS = ["email", "ip", "card", "phone"]

# Possessive repeats and the looks behind keep the time linear in the text; they change no match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Characters without which a pattern finds nothing.
_NEEDS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+"}
_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"

#: Looser patterns: groups of digits, and names and hosts around a spelled or real at sign.
CANDIDATES = {
    "[0-9]{2}": r"[+(]?[0-9][0-9\x20().+/-]{5,}[0-9]",
    r"@|[\[(]at[\])]": r"(?<![^\s@()\[\]])[^\s@()\[\]]++\x20?(?:@|[\[(]at[\])])\x20?[^\s@()\[\]]*[\p{L}\p{N}]",
}
_DATE = (r"(?:(?:19|20)[0-9]{2}([-/.])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?:\x20[0-9]{1,2})?"
         r"|(?:19|20)[0-9]{2}\x20?[-/]\x20?(?:19|20)[0-9]{2}")
#: A telephone number's country code, where groups of digits follow.
_COUNTRY = r"^\+[0-9]{1,3}(?:[\x20.-]|(?=\())(?=\(|[0-9]+[\x20().-])"
_CURRENCY = r"(?:[$€£¥]|\b(?:USD|EUR|GBP)\b)"
CONTEXT_CHARS = 24
#: Numbers added up, and characters put together, at a time.
STRETCH, BLOCK_CHARS = 512, 4096
ROUNDS = 12
PRECISION = 0.99


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _before(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of numbers, those before it combined, starting from 0.

    Appending to an array copies it, so the running results are gathered in stretches and then put
    together. The time stays nearly linear for hundreds of thousands of numbers."""
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all"))

    def add(done: Column, number: Column) -> Column:
        return F.struct(combine(done["at"], number).alias("at"), F.array_append(done["all"], done["at"]).alias("all"))

    def stretches(numbers: Column) -> Column:
        last = F.floor((F.greatest(F.size(numbers), F.lit(1)) - 1) / STRETCH).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(
            F.slice(numbers, i * STRETCH + 1, F.lit(STRETCH)), nothing, add))

    def joined(parts: Column) -> Column:
        starts = F.aggregate(parts, nothing, lambda done, part: add(done, part["at"]), lambda done: done["all"])
        return F.flatten(F.zip_with(parts, starts, lambda part, start: F.transform(part["all"], lambda at: combine(start, at))))

    return _once(_once(numbers, stretches), joined)


def _found(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right: ``start, end`` (in code points, end exclusive),
    the ``value``, and the text ``before`` and ``after``."""
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(gaps.alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
                         F.slice(gaps, F.lit(2), F.size(gaps)).alias("rest"))

    def span(part: Column, at: Column) -> Column:
        start = at + F.length(part["gap"])
        return F.struct(start.alias("start"), (start + F.length(part["value"])).alias("end"), part["value"].alias("value"),
                        F.right(part["gap"], F.lit(CONTEXT_CHARS)).alias("before"),
                        F.left(part["rest"], F.lit(CONTEXT_CHARS)).alias("after"))

    def spans(parts: Column) -> Column:
        sizes = F.transform(parts, lambda part: F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0)))
        return F.zip_with(parts, _before(sizes, lambda a, b: a + b), span)

    return F.filter(_once(parts, spans), lambda s: s["value"].isNotNull())


def _confirmed(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(8, 15) if kind == "phone" else F.lit(True)


def _checked(kind: str, spans: Column) -> Column:
    """The spans of a fixed pattern that its checks confirm."""
    return F.filter(spans, lambda s: _confirmed(kind, s["value"]))


def _of_kind(spans: Column, number: int) -> Column:
    return F.filter(spans, lambda s: s["kind"] == number)


def _none() -> Column:
    return F.array().cast("array<struct<kind:int,start:int,end:int>>")


def base_spans(text: Column) -> Column:
    """Confirmed matches of the fixed patterns: ``kind`` (place in ``KINDS``), ``start, end``."""
    def of(number: int, kind: str) -> Column:
        found = _checked(kind, _found(text, PATTERNS[kind]))
        spans = F.transform(found, lambda s: F.struct(F.lit(number).alias("kind"), s["start"], s["end"]))
        return F.when(text.rlike(_NEEDS[kind]), spans.cast("array<struct<kind:int,start:int,end:int>>")).otherwise(_none())

    return F.concat(*(of(i, kind) for i, kind in enumerate(KINDS)))


def _covered(span: Column) -> Column:
    """Whether a fixed pattern has confirmed data in a candidate already, or an address around it."""
    def holds(kind: str) -> Column:
        return F.exists(F.regexp_extract_all(span["value"], F.lit(PATTERNS[kind]), F.lit(0)), lambda v: _confirmed(kind, v))

    return holds("email") | holds("ip") | holds("card") | holds("phone") | span["after"].rlike(r"^[A-Za-z0-9._%+-]*@") | span["before"].rlike(r"@[A-Za-z0-9.-]*$")


def _something_else(span: Column) -> Column:
    """Whether format or context show that a candidate is no personal data: a part of a word, a date,
    a version, a price or decimal number, or a number in the format of a card or an IPv4 address that
    fails its check."""
    value, before, after = span["value"], span["before"], span["after"]
    card = value.rlike(r"^[0-9]{4}(?:[\x20/-]?[0-9]{4}){3}[0-9]{0,3}$")
    return (before.rlike(r"[\p{L}\p{N}_]$") | after.rlike(r"^[\p{L}\p{N}_]") | value.rlike(f"^(?:{_DATE})$")
            | before.rlike(r"(?i)\b(?:v|version|release|build)[.:\s]*$") | value.rlike(r"^(?:[0-9]+\.[0-9]{1,2}|[0-9]\.[0-9]+)$")
            | before.rlike(_CURRENCY + r"\x20?$") | after.rlike(r"^\x20?(?:%|" + _CURRENCY + ")")
            | (card & ~F.call_function("luhn_check", F.regexp_replace(value, "[^0-9]", "")))
            | (value.rlike(r"^[0-9]{1,3}(?:\.[0-9]{1,3}){3}$") & ~_confirmed("ip", value)))


def _kind(value: Column) -> Column:
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return F.when(value.rlike(r"@|[\[(]at[\])]"), 0).when(value.rlike(r"^[0-9]+(\.[0-9]+){3}$"), 1) \
        .when(digits >= 13, 2).otherwise(3)


def _features(value: Column, before: Column, after: Column) -> list[Column]:
    """Format of a candidate, then its context."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    flags = [
        F.call_function("luhn_check", digits), value.rlike(r"^\+"), value.rlike(r"\([0-9]+\)"), value.rlike(r"@|[\[(]at[\])]"),
        value.rlike(r"\.[A-Za-z]{2,}$"), value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
        value.rlike(r"^(19|20)[0-9]{2}[-/.]"), before.rlike(r"[\p{L}\p{N}_=#$€\"']$"), after.rlike(r"^[\p{L}\p{N}_%\"']"),
        before.rlike(r"(?i)(phone|tel|call|mobile|fax|mail|contact|card|visa|address|\bip)\W*$")]
    numbers = [F.length(value), F.length(digits), F.regexp_count(value, F.lit("[0-9]+")), F.regexp_count(value, F.lit(r"[.]"))]
    return [F.coalesce(c.cast("double"), F.lit(0.0)) for c in [*numbers, *flags]]


@dataclass
class CandidateModel:
    """Boosted trees with a threshold for each kind; without trees nothing is added."""
    ensemble: list[list[trees.Leaf]]
    weights: list[float]
    thresholds: list[float]

    def score(self, features: list[Column]) -> Column:
        total = F.lit(0.0)
        for weight, leaves in zip(self.weights, self.ensemble):
            total = total + weight * trees.tree_value(leaves, features)
        return 1 / (1 + F.exp(-2 * total))

    def added_spans(self, text: Column) -> Column:
        """Candidates beyond the fixed patterns' finds that reach their kind's threshold."""
        if not self.ensemble:
            return _none()

        def judged(needs: str, pattern: str) -> Column:
            open_spans = F.filter(_found(text, pattern), lambda s: ~_covered(s))
            described = F.transform(open_spans, lambda s: F.struct(
                _kind(s["value"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                F.array(*_features(s["value"], s["before"], s["after"])).alias("features")))
            size = len(_features(F.lit(""), F.lit(""), F.lit("")))
            limits = F.array(*map(F.lit, self.thresholds))
            chosen = F.filter(described, lambda s: self.score(
                [F.get(s["features"], F.lit(i)) for i in range(size)]) >= F.get(limits, s["kind"]))
            spans = F.transform(chosen, lambda s: F.struct(s["kind"], s["start"], s["end"]))
            return F.when(text.rlike(needs), spans.cast("array<struct<kind:int,start:int,end:int>>")).otherwise(_none())

        return F.concat(*(judged(needs, pattern) for needs, pattern in CANDIDATES.items()))


def _examples(docs: DataFrame, text: str) -> DataFrame:
    """``value, before, after, label`` from the fixed patterns' finds and from loose candidates
    that are something else. Each text is searched once per pattern. Copies of a text count once."""
    body = F.col(text)
    several = "array<struct<value:string,before:string,after:string,label:int>>"

    def spelled(spans: Column, spellings: list[tuple[Callable[[Column], Column], int]], needs: str) -> Column:
        examples = F.flatten(F.transform(spans, lambda s: F.array(*(
            F.struct(spell(s["value"]).alias("value"), s["before"].alias("before"), s["after"].alias("after"), F.lit(label).alias("label"))
            for spell, label in spellings))))
        return F.when(body.rlike(needs), examples.cast(several)).otherwise(F.array().cast(several))

    def same(value: Column) -> Column:
        return value

    def no_domain(value: Column) -> Column:
        return F.regexp_replace(value, r"(@[^.]*)\..*", "$1")

    def spelled_at(value: Column) -> Column:
        return F.replace(value, F.lit("@"), F.lit(" (at) "))

    respelled = {
        "email": [(same, 1), (spelled_at, 1), (no_domain, 0), (lambda v: spelled_at(no_domain(v)), 0)],
        "ip": [(same, 1), (lambda v: F.regexp_replace(v, r"^[0-9]+", "999"), 0)],
        "card": [(same, 1), (lambda v: F.regexp_replace(v, r"([0-9]{4})(?=[0-9])", "$1/"), 1),
                 (lambda v: F.concat(F.left(v, F.length(v) - 1), ((F.right(v, F.lit(1)).cast("int") + 1) % 10).cast("string")), 0)],
        "phone": [(same, 1), (lambda v: F.regexp_replace(v, _COUNTRY, ""), 1), (lambda v: F.regexp_replace(v, "[^0-9]", ""), 0)],
    }
    found = [spelled(_checked(kind, _found(body, PATTERNS[kind])), spellings, _NEEDS[kind]) for kind, spellings in respelled.items()]
    others = [spelled(F.filter(_found(body, pattern), lambda s: _something_else(s) & ~_covered(s)), [(same, 0)], needs)
              for needs, pattern in CANDIDATES.items()]
    numbered = docs.where(body.rlike("[0-9@]")).select(F.xxhash64(text).alias("text_hash"), F.posexplode(F.concat(*found, *others)).alias("n", "e"))
    return numbered.select("text_hash", "n", "e.*").distinct()


def counted_examples(docs: DataFrame, text: str = "text") -> DataFrame:
    """The examples in all documents as ``label, kind, held, x`` (the features) and ``n``, how many are
    alike in these. There are few different ones, however many documents there are."""
    return _examples(docs, text).select(
        F.col("label").cast("double").alias("label"), _kind(F.col("value")).alias("kind"),
        (F.pmod(F.xxhash64("value", "before"), F.lit(4)) == 0).alias("held"),
        F.array(*_features(F.col("value"), F.col("before"), F.col("after"))).alias("x")) \
        .groupBy("label", "kind", "held", "x").agg(F.count(F.lit(1)).cast("double").alias("n"))


def fit_candidates(docs: DataFrame, text: str = "text") -> CandidateModel:
    """Learn to judge candidates from all documents.

    A quarter of the examples is held out to set each kind's threshold: the lowest score from which
    on at least ``PRECISION`` of them are personal data, or above 1 if there is none. Documents
    without examples of both labels give a model that adds nothing.
    """
    rows = tables.saved(counted_examples(docs, text), "pii-examples")
    fitting = rows.where("not held").cache()
    if fitting.select("label").distinct().count() < 2:
        return CandidateModel([], [], [])
    model = GBTClassifier(maxIter=ROUNDS, maxDepth=3, stepSize=0.3, seed=7, weightCol="n").fit(
        fitting.select("label", "n", array_to_vector("x").alias("features")))
    fitting.unpersist()
    fitted = CandidateModel(trees.read_trees(model), list(model.treeWeights), [])
    size = len(_features(F.lit(""), F.lit(""), F.lit("")))
    score = fitted.score([F.get("x", F.lit(i)) for i in range(size)])
    # At most a hundred scores of each kind come to the driver.
    steps = rows.where("held").groupBy("kind", F.floor(score * 100).alias("step")).agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right")).collect()
    for kind in range(len(KINDS)):
        threshold, n, right = 2.0, 0, 0.0
        for row in sorted((r for r in steps if r["kind"] == kind), key=lambda r: -r["step"]):
            n, right = n + row["n"], right + row["right"]
            if right >= PRECISION * n:
                threshold = row["step"] / 100
        fitted.thresholds.append(threshold)
    return fitted


def with_private_data(docs: DataFrame, model: CandidateModel, text: str = "text") -> DataFrame:
    """Add ``base`` (the fixed patterns' finds) and ``spans`` (these and the added ones), each
    ordered by kind and start. NULL counts as an empty text; spans of different kinds may overlap."""
    body = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn("base", base_spans(body)).withColumn(
        "spans", F.array_sort(F.concat("base", model.added_spans(body))))


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets; overlapping spans share the first
    one's. Long texts are put together block by block, as finding a place in a text takes time in
    proportion to it."""
    labels = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def apart(ordered: Column) -> Column:
        """Without the spans that begin inside an earlier one; that one reaches to their end."""
        before = _before(F.transform(ordered, lambda s: s["end"]), F.greatest)
        return F.zip_with(ordered, before, lambda s, at: F.struct(
            F.greatest(s["start"], at).alias("start"), s["end"].alias("end"),
            F.when(s["start"] >= at, F.get(labels, s["kind"])).otherwise("").alias("label")))

    def blocks(spans: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK_CHARS).cast("int")), lambda i: block(spans, i * BLOCK_CHARS))

    def block(spans: Column, first: Column) -> Column:
        inside = F.filter(spans, lambda s: (s["end"] > first) & (s["start"] < first + BLOCK_CHARS))

        def put(own: Column) -> Column:
            def step(done: Column, s: Column) -> Column:
                start = F.greatest(s["start"] - first, F.lit(0))
                label = F.when(s["start"] >= first, s["label"]).otherwise("")
                piece = F.concat(F.substring(own, done["at"] + 1, F.greatest(start - done["at"], F.lit(0))), label)
                return F.struct(F.greatest(done["at"], s["end"] - first).alias("at"), F.array_append(done["parts"], piece).alias("parts"))

            start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
            return F.aggregate(inside, start, step, lambda done: F.concat(
                F.array_join(done["parts"], ""), F.substring(own, done["at"] + 1, F.lit(BLOCK_CHARS))))

        return _once(F.substring(text, first + 1, F.lit(BLOCK_CHARS)), put)

    return F.when(F.size(spans) == 0, text).otherwise(F.array_join(_once(_once(ordered, apart), blocks), ""))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns' finds by kind, a digest of
    their places, and all spans as text."""
    docs = tables.read(spark, tables_dir, "documents").select("doc_id", "text")
    marked = with_private_data(docs, fit_candidates(docs))
    counts = [F.size(_of_kind(F.col("base"), i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return marked.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                         _listed(F.col("spans")).alias("spans"))
