"""Personal data in texts: candidate spans chosen by boosted trees.

Generators propose spans with loose patterns, so that little is missed; spans may
overlap.  Spans that satisfy a strict format (a valid address, a card number with a right
check digit) are always taken.  The others are judged by gradient-boosted trees on
features of their format and their context.  No labelled data exists for this, so the
trees learn from the corpus itself: strict spans are examples of personal data and
failed look-alikes (wrong check digits, impossible addresses) of other numbers.  A
threshold per kind is calibrated on held-back candidates.

Where numbers stand side by side, a pattern may take them for one and fail.  Every run of
whole digit groups in such a match that has a valid format is proposed; the trees choose
among those that overlap.

Everything runs on built-in functions: the trained trees become one column expression.
"""

from __future__ import annotations

import math
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lumberyard.sources.tables import read_table, stored

KINDS = ("email", "ip", "card", "phone")
# The strict patterns.  Possessive repeats give the same matches in linear time.
STRICT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Loose patterns propose further spans: addresses spelled out, and numbers without a plus.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++"
             r"(?:\x20?(?:\.|[\[(]dot[\])])\x20?[A-Za-z0-9-]++)++",
    "phone": r"(?<![\p{L}0-9+.-])(?:\([0-9]{2,5}\)\x20?|00[1-9])[0-9](?:[\x20.-]?+[0-9])++(?!\p{L})",
}
# Matches that may hold a shorter number, and the digit groups it can consist of.
GROUPS = {"ip": r"[0-9]++", "card": r"[0-9]++", "phone": r"[+(]?[0-9]++"}
DOTTED = r"(?<![0-9.])[0-9]++(?:\.[0-9]++){4,}+"
SHORTER = {"ip": r"^[0-9]+(?:\.[0-9]+){3}$", "card": "^[0-9]", "phone": r"^(?:\+|\([0-9]{2,5}\)|00[1-9])"}
CONTEXT = 24
HINTS = {"email": "mail|contact|write", "ip": r"\bip\b|host|server|addr", "card": "card|visa|pay|credit",
         "phone": "phone|tel|call|mobile|fax"}
FEATURES = ("length", "digits", "groups", "blanks", "dashes", "dots", "distinct", "hinted", "letter_before",
            "letter_after", "opens_line")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))),
                                                          d.cast("int") + 1)))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d) % 10 == 0


def _is_valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (kind, start, end, value) of all matches.  The pieces between the matches
    give their positions."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern), F.length)
    sizes = F.arrays_zip(gaps.alias("gap"), values.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int,value:string>>")
                     .alias("found"))
    placed = F.aggregate(F.slice(sizes, 1, F.size(values)), start, lambda a, m: F.struct(
        (a["at"] + m["gap"] + F.length(m["value"])).alias("at"),
        F.concat(a["found"], F.array(F.struct(
            F.lit(kind).alias("kind"), (a["at"] + m["gap"]).alias("start"),
            (a["at"] + m["gap"] + F.length(m["value"])).alias("end"), m["value"].alias("value")))).alias("found")))
    return F.when(F.size(values) > 0, placed["found"]).otherwise(start["found"])


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _shorter(kind: str, matches: Column) -> Column:
    """Runs of whole digit groups inside ``matches`` that have a valid format.  A number
    has at most 19 digits, so no run is longer than 19 groups."""

    def runs(match: Column) -> Column:
        def within(groups: Column) -> Column:
            return F.flatten(F.transform(groups, lambda first, i: F.transform(
                F.slice(groups, i + 1, 19), lambda last: F.struct(
                    F.lit(kind).alias("kind"), (match["start"] + first["start"]).alias("start"),
                    (match["start"] + last["end"]).alias("end"),
                    F.substring(match["value"], first["start"] + 1, last["end"] - first["start"]).alias("value")))))

        # The array of one element binds the groups, which would else be sought for each run.
        found = F.flatten(F.transform(F.array(_matches(match["value"], GROUPS[kind], kind)), within))
        return F.filter(found, lambda s: s["value"].rlike(SHORTER[kind]) & _is_valid(kind, s["value"]))

    return F.flatten(F.transform(matches, runs))


def _features(text: Column, span: Column) -> dict[str, Column]:
    """Format and context of a candidate; check digits and value ranges are left out."""
    value = span["value"]
    before = F.lower(F.substring(text, F.greatest(span["start"] + 1 - CONTEXT, F.lit(1)),
                                 F.least(span["start"], F.lit(CONTEXT))))
    after = F.substring(text, span["end"] + 1, F.lit(1))
    hint = F.lit(False)
    for kind, words in HINTS.items():
        hint = hint | ((span["kind"] == kind) & before.rlike(words))

    def count(characters: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, characters, ""))

    columns = {
        "length": F.length(value), "digits": count("[0-9]"), "groups": F.size(F.split(value, "[^0-9]+")),
        "blanks": count(" "), "dashes": count("-"), "dots": count(r"\."),
        "distinct": F.size(F.array_distinct(F.split(value, ""))), "hinted": hint,
        "letter_before": before.rlike(r"\p{L}$"), "letter_after": after.rlike(r"^\p{L}"),
        "opens_line": before.rlike(r"(?:^|\n)$"),
    }
    return {name: columns[name].cast("double") for name in FEATURES}


def _candidates(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the ``strict`` spans, the ``failed`` look-alikes and the ``loose``
    proposals of each text."""
    text_ = F.coalesce(F.col(text), F.lit(""))
    found = docs.withColumns({f"_{kind}": _matches(text_, pattern, kind) for kind, pattern in STRICT.items()})

    def valid(wanted: bool) -> Column:
        return F.concat(*[F.filter(f"_{kind}", lambda s: _is_valid(kind, s["value"]) == F.lit(wanted)) for kind in KINDS])

    loose = F.concat(*[_matches(text_, pattern, kind) for kind, pattern in LOOSE.items()])
    found = (found.withColumns({"strict": valid(True), "failed": valid(False), "loose": loose})
             .drop(*[f"_{kind}" for kind in KINDS]))

    def long(spans: str, kind: str) -> Column:
        least = {"card": 14, "phone": 15}[kind]
        return F.filter(spans, lambda s: (s["kind"] == kind) & (F.length(s["value"]) > least) & ~_is_valid(kind, s["value"]))

    shorter = F.concat(_shorter("ip", _matches(text_, DOTTED, "ip")), _shorter("card", long("failed", "card")),
                       _shorter("phone", F.concat(long("failed", "phone"), long("loose", "phone"))))
    # What is part of a number of any kind is no number of its own.
    beside = F.filter(shorter, lambda s: ~F.exists("strict", lambda t: _overlap(s, t)))
    return found.withColumn("loose", F.concat("loose", beside))


def trees_margin(description: str, values: dict[str, Column]) -> Column:
    """The margin of boosted trees as a column, from Spark's own description of a model."""
    lines = [line.strip() for line in description.splitlines()]
    names, total, at = [*values], F.lit(0.0), 0

    def node() -> Column:
        nonlocal at
        line = lines[at]
        at += 1
        if leaf := re.fullmatch(r"Predict: (\S+)", line):
            return F.lit(float(leaf[1]))
        test = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)
        below = node()
        at += 1  # the matching "Else"
        return F.when(values[names[int(test[1])]] <= float(test[2]), below).otherwise(node())

    while at < len(lines):
        tree = re.match(r"Tree \d+ \(weight (\S+)\):", lines[at])
        at += 1
        if tree:
            total = total + float(tree[1]) * node()
    return total


def fit_margin(docs: DataFrame, key: str, text: str, precision: float = 0.98) -> tuple[str, dict]:
    """Description of the trees and, per kind, the least margin to accept.

    Learns from the candidates of all documents; those of a third, chosen by a hash of
    ``key``, are held back.  Candidates with the same features are one row with a weight.  The threshold of a kind is the smallest
    margin at which ``precision`` of its held-back candidates above it are strict; a kind
    whose candidates never reach that is not extended.  Proposed cards have the right check
    digit, which failed ones lack, so their threshold is the margin that this share of the
    strict cards reaches.  Without examples of both sorts no span is accepted."""
    spans = F.concat(*[F.transform(side, lambda s: F.struct(s.alias("span"), F.lit(label).alias("label")))
                       for side, label in (("strict", 1.0), ("failed", 0.0))])
    held_back = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(3)) == 0
    exploded = (_candidates(docs.select(key, text), text).select(held_back.alias("held"), F.col(text).alias("_text"),
                                                                 F.explode(spans).alias("c")))
    rows = stored(exploded.select("held", F.col("c.label").alias("label"), F.col("c.span.kind").alias("kind"),
                                  *[c.alias(n) for n, c in _features(F.col("_text"), F.col("c.span")).items()])
                  .groupBy("held", "label", "kind", *FEATURES).agg(F.count("*").cast("double").alias("weight")), "pii_candidates")
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return "", {}
    table = VectorAssembler(inputCols=[*FEATURES], outputCol="features").transform(rows)
    # Spark looks for split points in the square of ``maxBins`` rows: here, in all of them.
    bins = max(32, math.isqrt(sum(counts.values())) + 1)
    model = GBTClassifier(maxIter=12, maxDepth=3, maxBins=bins, seed=5, weightCol="weight").fit(table.where("NOT held"))
    margin = trees_margin(model.toDebugString, {name: F.col(name) for name in FEATURES})
    scored = rows.where("held").groupBy("kind", F.round(margin, 2).alias("margin")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n")).orderBy("kind", F.desc("margin")).collect()
    cards = sum(row["right"] for row in scored if row["kind"] == "card")
    thresholds, right, total, kind = {}, 0.0, 0, None
    for row in scored:
        if row["kind"] != kind:
            kind, right, total = row["kind"], 0.0, 0
        enough = right >= precision * cards
        right, total = right + row["right"], total + row["n"]
        if not enough if kind == "card" else right >= precision * total:
            thresholds[kind] = row["margin"]
    return model.toDebugString, thresholds


def find_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with ``strict`` (spans with a valid format) and ``spans`` (these and the
    accepted candidates), arrays of (kind, start, end) ordered by start and kind.

    Positions count characters from 0, ends are exclusive.  Null and empty texts have no
    spans.  Columns that already have these names are replaced; other columns and
    repeated rows stay as they are."""
    trees, thresholds = fit_margin(docs, key, text)
    least = F.create_map(*[F.lit(x) for pair in {"": 0.0, **thresholds}.items() for x in pair])
    text_ = F.coalesce(F.col(text), F.lit(""))
    kinds = F.array(*map(F.lit, KINDS))

    def ordered(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("k"),
                                                      s["end"].alias("end"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(F.array_distinct(keyed)), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    def judged(span: Column) -> Column:
        values = F.array(F.struct(*[c.alias(name) for name, c in _features(text_, span).items()]))
        margin = F.transform(values, lambda f: trees_margin(trees, {name: f[name] for name in FEATURES}))
        return F.struct((-F.round(F.element_at(margin, 1), 2)).alias("order"), (span["start"] - span["end"]).alias("size"),
                        span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind"),
                        span["value"].alias("value"))

    def accepted(span: Column) -> Column:
        possible = (span["kind"] != "phone") | _is_valid("phone", span["value"])
        return possible & F.coalesce(-span["order"] >= F.try_element_at(least, span["kind"]), F.lit(False))

    kept = [c for c in docs.columns if c not in ("strict", "failed", "loose", "spans")]
    # A proposal that overlaps a strict span of its kind, or a better proposal, adds nothing.
    free = F.filter("loose", lambda s: ~F.exists("strict", lambda t: (s["kind"] == t["kind"]) & _overlap(s, t)))
    best = F.array_sort(F.filter(F.transform(free, judged), accepted))
    new = F.aggregate(best, F.filter("loose", lambda s: F.lit(False)), lambda a, s: F.when(
        F.exists(a, lambda t: (s["kind"] == t["kind"]) & _overlap(s, t)), a).otherwise(F.concat(a, F.array(F.struct(
            *[s[name].alias(name) for name in ("kind", "start", "end", "value")])))))
    new = F.when(F.size("loose") > 0, new).otherwise(F.col("loose"))
    return (_candidates(docs.select(kept), text)
            .select(*kept, ordered(F.col("strict")).alias("strict"), ordered(F.concat("strict", new)).alias("spans")))


def redacted(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind."""
    found = find_personal_data(docs, key, text)
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate("spans", start, lambda a, s: F.when(s["start"] >= a["at"], F.struct(
        s["end"].alias("at"), F.concat(a["out"], F.substring(F.col(text), a["at"] + 1, s["start"] - a["at"]), F.lit("<"),
                                       s["kind"], F.lit(">")).alias("out"))).otherwise(
        F.struct(F.greatest(a["at"], s["end"]).alias("at"), a["out"].alias("out"))))
    rest = F.concat(cut["out"], F.substring(F.col(text), cut["at"] + 1, F.length(text)))
    return found.withColumn(text, F.when(F.size("spans") > 0, rest).otherwise(F.col(text))).drop("strict", "spans")


def _joined(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and where it stands."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id")
    return found.select("doc_id", *[F.size(F.filter("strict", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
                                    for kind in KINDS],
                        F.sha2(_joined("strict"), 256).alias("base_sha256"), _joined("spans").alias("spans"))
