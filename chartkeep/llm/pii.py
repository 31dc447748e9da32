"""Find and redact personal data with DataFrame expressions alone.

Four kinds have exact rules: e-mail addresses, IPv4 addresses, payment card
numbers and international phone numbers.  Beyond them, generous generators
propose spans that may overlap, and gradient-boosted trees score each by its
format and context.  The trees learn to tell confirmed phone numbers and
addresses, written without the marks that the rules need, from ordinary
numbers and words.  They become one SQL expression, and the score at which a
span is taken is calibrated on all examples, each scored by trees that were not
fitted to it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartkeep.llm.common import read_table, span_report
from chartkeep.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep each pattern linear in the text
# and its recursion flat; they match what the plain greedy forms match.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
GENERATORS = {
    "number": r"(?<![0-9])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,23}+(?![0-9])",
    "contact": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?(?:@|[\[(]at[\])]) ?[A-Za-z0-9-]++"
    r"(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)*+",
}
_BYTE = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_IN_RANGE = rf"^0*{_BYTE}\.0*{_BYTE}\.0*{_BYTE}\.0*{_BYTE}$"
# Ordinary numbers, from eight pairs of digits: counters, dates, decimals, years,
# thousands, groups of four, book numbers, lists and versions.
_ORDINARY = (
    "$1$2$3$4", "$1$2$3$4$5", "$1$2$3$4$5$6$7$8", "20$1-$2-$3", "$2.$3.20$1", "20$1-$2-$3 $4", "$1.$2$3$4$5", "19$1-20$2",
    "$1 0$2 1$3", "1$1 0$2 1$3", "$1$2 $3$4 $5$6 $7$8", "978-3-$1-$2$3$4-0", "$1 $2 $3 $4 $5", "$1.$2.$3.$4",
)
_HINTS = r"(?i)(phone|tel|call|fax|mobile|card|visa|account|ssn|mail|contact|reach|address)"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(items: Column, emit: Callable, after: Callable, kind: str) -> Column:
    """Array of ``emit(at, item)`` for each item of an array, where ``at`` is 0
    at first and ``after(at, item)`` from then on.  ``kind`` is the type emitted.

    Appending to an array copies it, so the items are taken in pieces of about the
    square root of their number.
    """
    none = F.array().cast(f"array<{kind}>").alias("out")

    def piece(at: Column, part: Column) -> Column:
        step = lambda s, x: F.struct(after(s["at"], x).alias("at"), F.concat(s["out"], F.array(emit(s["at"], x))).alias("out"))
        return F.aggregate(part, F.struct(at.alias("at"), none), step)

    def pieces(every: Column) -> Column:
        length = F.ceil(F.sqrt(F.size(every))).cast("int")
        add = lambda done, i: F.concat(done, F.array(piece(F.element_at(done, -1)["at"], F.slice(every, i, length))))
        first = F.array(F.struct(F.lit(0).alias("at"), none))
        done = F.aggregate(F.sequence(F.lit(1), F.size(every), length), first, add)
        return F.when(F.size(every) > 0, F.flatten(F.transform(done, lambda d: d["out"]))).otherwise(none)

    return _bound(items, pieces)


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (start, kind, end, value, before) of a pattern's matches, by
    code points; ``before`` is the end of the text in front of the match."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    span = "struct<start:int,kind:string,end:int,value:string,before:string>"

    def emit(at: Column, pair: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), (start + F.length(pair["value"])).alias("end"),
            pair["value"].alias("value"), F.substring(pair["gap"], -24, 24).alias("before"),
        )

    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    pairs = F.transform(pairs, lambda p: F.struct(p["gap"].alias("gap"), p["value"].alias("value")))
    spans = _scan(pairs, emit, lambda at, pair: at + F.length(pair["gap"]) + F.length(pair["value"]), span)
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{span}>"))


def _digits(value: Column) -> Column:
    return F.translate(value, " ().+-", "")


def _luhn(value: Column) -> Column:
    """Whether the digits' check sum holds.  Padded to an even length, every
    other digit from the left counts double, less 9 if that exceeds 9."""
    padded = F.lpad(_digits(value), 20, "0")

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substr(padded, i, F.lit(1))) - 48
        return total + F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    return F.aggregate(F.sequence(F.lit(1), F.lit(20)), F.lit(0), add) % 10 == 0


def _confirmed(text: Column) -> Column:
    """All spans that the exact rules confirm, by start and then by kind."""
    checks = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: s["value"].rlike(_IN_RANGE),
        "card": lambda s: _luhn(s["value"]),
        "phone": lambda s: F.length(_digits(s["value"])).between(9, 15),
    }
    return F.concat(*[F.filter(_matches(text, RULES[k], k), checks[k]) for k in KINDS])


def _in_order(spans: Column) -> Column:
    """Sorted (kind, start, end) spans, without values."""
    rank = F.array(*map(F.lit, [*KINDS, *GENERATORS]))
    keyed = F.transform(
        spans, lambda s: F.struct(s["start"], F.array_position(rank, s["kind"]).alias("rank"), s["end"], s["kind"])
    )
    return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))


def _features(span: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    value, before = span["value"], span["before"]

    def count(letters: str) -> Column:
        return F.length(value) - F.length(F.translate(value, letters, ""))

    return [
        count("0123456789"), F.length(value), count(" "), count("."), count("-"), count("()[]"), count("@"),
        value.startswith("+").cast("int"), before.rlike(_HINTS).cast("int"), before.rlike("[:=] ?$").cast("int"),
        before.rlike("[A-Za-z0-9.]$").cast("int"), F.length(F.regexp_extract(value, "([0-9]*)[^0-9]*$", 1)),
        value.rlike(r"(@|at[\])]).*(\.|[\[(]dot)").cast("int"),
    ]


def _examples(opening: Column, words: Column, span: Column) -> Column:
    """Array of (value, before, label) made from a confirmed span, the first 24
    characters of its text and the first two words there.

    Label 1 has a phone number without its plus sign, and without its country
    code, or an e-mail address whose marks are spelt out or set apart; one form
    is plain letters, as addresses elsewhere may have no digits.  Label 0
    has ordinary numbers and pairs of words, half of them in the span's place.
    """
    value, kind = span["value"], span["kind"]
    bare = F.substring(value, 2, 1000)
    name, host = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    short = F.substring_index(host, ".", -2)
    hidden = F.when(kind == "phone", F.array(bare, F.regexp_replace(bare, "^[0-9]{1,3}[ .-]+", ""))).when(
        kind == "email",
        F.array(
            F.concat(name, F.lit(" [at] "), F.replace(host, F.lit("."), F.lit(" [dot] "))),
            F.concat(name, F.lit(" (at) "), host), F.concat(name, F.lit(" @ "), host),
            F.translate(F.concat(name, F.lit(" [at] "), F.replace(short, F.lit("."), F.lit(" [dot] "))), "0123456789.", ""),
        ),
    ).otherwise(F.array().cast("array<string>"))
    digits = F.lpad(F.pmod(F.xxhash64(value), F.lit(10**16)).cast("string"), 16, "0")
    ordinary = F.array(
        *[F.regexp_replace(digits, "(..)" * 8, form) for form in _ORDINARY],
        *[F.concat(F.get(words, F.lit(0)), F.lit(at), F.get(words, F.lit(1))) for at in (" [at] ", " (at) ", "@")],
    )
    elsewhere = F.regexp_replace(opening, r"\S+$", "")
    place = lambda v: F.when(F.xxhash64(v) % 2 == 0, span["before"]).otherwise(elsewhere)
    example = lambda v, before, label: F.struct(v.alias("value"), before.alias("before"), F.lit(label).alias("label"))
    # Digits without any mark are an ordinary number, whatever they were.
    marked = F.filter(hidden, lambda v: ~v.rlike("^[0-9]*$"))
    made = F.concat(
        F.transform(marked, lambda v: example(v, span["before"], 1.0)), F.transform(ordinary, lambda v: example(v, place(v), 0.0))
    )
    return F.filter(made, lambda e: e["value"].rlike("|".join(f"^(?:{p})$" for p in GENERATORS.values())))


def _candidates(text: Column, rules: Column) -> Column:
    """Proposed spans with their features and whether a rule's span touches them."""
    powers = F.array(*[F.lit(1 << bit) for bit in range(30, -1, -1)])

    def describe(s: Column, reach: Column) -> Column:
        # Binary search: how many rules' spans start before this one ends?
        more = lambda n, power: F.when(F.get(reach, n + power - 1)["start"] < s["end"], n + power).otherwise(n)
        earlier = F.aggregate(powers, F.lit(0), more)
        touched = F.coalesce(F.get(reach, earlier - 1)["end"] > s["start"], F.lit(False))
        features = F.array(*[f.cast("double") for f in _features(s)])
        return F.struct(s["start"], s["kind"], s["end"], features.alias("features"), touched.alias("confirmed"))

    # Each rule's span by start, with the farthest end up to there.
    ordered = F.array_sort(F.transform(rules, lambda r: F.struct(r["start"].alias("start"), r["end"].alias("end"))))
    farthest = lambda at, r: F.greatest(at, r["end"])
    reach = _scan(
        ordered, lambda at, r: F.struct(r["start"].alias("start"), farthest(at, r).alias("end")), farthest, "struct<start:int,end:int>"
    )
    proposed = F.concat(*[_matches(text, p, k) for k, p in GENERATORS.items()])
    return _bound(reach, lambda known: F.transform(proposed, lambda s: describe(s, known)))


def _tree(node, features: Column) -> Column:
    """One regression tree as nested conditions."""
    if node.getClass().getSimpleName() == "LeafNode":
        return F.lit(float(node.prediction()))
    split = node.split()
    goes_left = features[split.featureIndex()] <= F.lit(float(split.threshold()))
    return F.when(goes_left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class SpanModel:
    """Boosted trees over candidate features, and the least score to accept."""

    def __init__(self, trees: list[tuple[float, object]], threshold: float | None):
        self.trees, self.threshold = trees, threshold

    def score(self, features: Column) -> Column:
        margin = reduce(lambda a, b: a + b, [F.lit(w) * _tree(root, features) for w, root in self.trees])
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


def span_examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """fold, features, label, n: the examples made from every confirmed span of every
    distinct text, counted by their features.

    Features are small numbers, so far fewer rows than examples remain.
    """
    text = F.col(text_col).cast("string")
    words = F.array(
        F.regexp_extract(text, "[A-Za-z]{2,}", 0), F.regexp_extract(text, "(?s)[A-Za-z]{2,}+.*?([A-Za-z]{2,})", 1)
    )
    opening = F.substring(text, 1, 24)
    keep = lambda spans: F.when(F.size(spans) > 0, F.struct(opening.alias("opening"), words.alias("words"), spans.alias("spans")))
    found = docs.where(text.isNotNull()).select(F.xxhash64(text).alias("h"), _bound(_confirmed(text), keep).alias("found"))
    return (
        found.groupBy("h").agg(F.first("found").alias("found"))
        .select("h", "found.opening", "found.words", F.explode("found.spans").alias("span"))
        .select("h", F.explode(_examples(F.col("opening"), F.col("words"), F.col("span"))).alias("e"))
        .select(
            F.pmod(F.xxhash64("h", "e.value"), F.lit(3)).alias("fold"),
            F.array(*[f.cast("double") for f in _features(F.col("e"))]).alias("features"),
            F.col("e.label").alias("label"),
        )
        .groupBy("fold", "features", "label")
        .agg(F.count(F.lit(1)).cast("double").alias("n"))
    )


def _grow(examples: DataFrame, bins: int) -> SpanModel:
    """Trees fitted to examples, without a threshold."""
    vectors = examples.withColumn("vector", array_to_vector("features"))
    trees = GBTClassifier(
        featuresCol="vector", labelCol="label", weightCol="n", maxIter=8, maxDepth=3, stepSize=0.3, seed=7, maxBins=bins
    )
    boosted = trees.fit(vectors)
    return SpanModel([(w, t._java_obj.rootNode()) for w, t in zip(boosted.treeWeights, boosted.trees)], None)


def fit_spans(docs: DataFrame, text_col: str = "text", precision: float = 0.97) -> SpanModel | None:
    """Fit the trees on the examples of all documents (see ``span_examples``).

    The threshold is the lowest score at which ``precision`` of all examples are
    personal data.  For it, each third of them is scored by trees fitted to the other
    two, so no example is judged by trees that know it.  None if two thirds lack
    examples of one sort, or if no threshold is that precise.
    """
    checkpoint_root(docs.sparkSession)
    found = span_examples(docs, text_col).checkpoint()
    sorts = {(row["fold"], row["label"]): row["rows"] for row in found.groupBy("fold", "label").agg(F.count("n").alias("rows")).collect()}
    if any(len({label for other, label in sorts if other != fold}) < 2 for fold in range(3)):
        return None
    # Spark looks for splits in all rows if there are at most 10,000 or the square of the bins.
    rows = sum(sorts.values())
    bins = 32 if rows <= 10_000 else isqrt(rows) + 1
    scored = []
    for fold in range(3):
        model, own = _grow(found.where(F.col("fold") != fold), bins), found.where(F.col("fold") == fold)
        scored.append(own.select(F.floor(model.score(F.col("features")) * 100).alias("score"), "label", "n"))
    counts = reduce(DataFrame.unionByName, scored).groupBy("score")
    model = _grow(found, bins)
    right = n = 0
    per_score = counts.agg(F.sum(F.col("label") * F.col("n")).alias("right"), F.sum("n").alias("n")).collect()
    for row in sorted(per_score, key=lambda r: -r["score"]):  # at most 101 rows
        right, n = right + row["right"], n + row["n"]
        if right >= precision * n:
            model.threshold = row["score"] / 100
    return model if model.threshold is not None else None


def add_spans(docs: DataFrame, model: SpanModel | None, text_col: str = "text") -> DataFrame:
    """The documents with ``known``, the spans that the rules confirm, and
    ``spans``, which adds the candidates that the model accepts; both are
    sorted arrays of (kind, start, end) with exclusive ends.

    Null and empty texts have no spans.  The rows are not moved or joined, so
    repeated rows and null ids do not matter.  Columns of these two names are
    replaced; all others stay.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.withColumn("known", _confirmed(text))
    spans = F.transform("known", lambda s: F.struct(s["start"], s["kind"], s["end"]))
    if model:
        taken = F.filter(
            _candidates(text, F.col("known")),
            lambda c: ~c["confirmed"] & (model.score(c["features"]) >= model.threshold),
        )
        spans = F.concat(spans, F.transform(taken, lambda s: F.struct(s["start"], s["kind"], s["end"])))
    return rows.withColumn("spans", _in_order(spans)).withColumn("known", _in_order(F.col("known")))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span, or run of overlapping spans, replaced by the
    first one's kind in brackets."""
    edit = "struct<at:int,start:int,label:string>"  # keep text[at:start], then write the label

    def emit(at: Column, s: Column) -> Column:
        label = F.when(s["start"] >= at, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise("")
        return F.struct(at.alias("at"), F.greatest(at, s["start"]).alias("start"), label.alias("label"))

    def rewrite(edits: Column) -> Column:
        # A substring is searched for from the start of its text, so the edits go through the text in parts.
        length = F.ceil(F.sqrt(F.size(edits))).cast("int")

        def part(own: Column) -> Column:
            first = own[0]["at"]
            near = F.substr(text, first + 1, F.element_at(own, -1)["start"] - first)
            put = lambda near: F.transform(own, lambda e: F.concat(F.substr(near, e["at"] - first + 1, e["start"] - e["at"]), e["label"]))
            return F.array_join(_bound(near, put), "")

        parts = F.transform(F.sequence(F.lit(1), F.size(edits), length), lambda i: _bound(F.slice(edits, i, length), part))
        return F.array_join(parts, "")

    rest = F.substr(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1)
    changed = _bound(_scan(spans, emit, lambda at, s: F.greatest(at, s["end"]), edit), rewrite)
    return F.when(F.size(spans) > 0, F.concat(changed, rest)).otherwise(text)


def redact_documents(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    """The documents with personal data replaced in ``text``, and ``n_chars``,
    if there is such a column, brought up to date.  Null texts stay null."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col("text").cast("string").alias("text"))
    clean = add_spans(packed, model).select("row", redact(F.col("text"), F.col("spans")).alias("text"))
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select(*[new.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of the personal data in all documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    return span_report(add_spans(docs, fit_spans(docs)), KINDS)
