"""Finds personal data by weak supervision, with DataFrame functions only.

Strict patterns with checks (valid address parts, checksums, digit counts) find the base
spans, which always stay.  Looser patterns add candidates: obfuscated mail addresses,
phone numbers without a country code, and credentials.  Three labelers vote on every
candidate:

* pattern: does it pass its kind's strict checks?
* gazetteer: does it begin or end as known ones do (top-level domains, card issuers,
  calling codes, credential names)?
* context: does a word that announces its kind stand in front of it?

Expectation-maximisation estimates from all votes of the corpus how reliable each
labeler is, and with that how likely each combination of votes is personal data.  These
probabilities train a logistic regression, which decides on the candidates.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripstack.session import new_run_dir

KINDS = ("email", "ip", "card", "phone", "secret")
BASE_KINDS = KINDS[:4]
LABELERS = ("pattern", "gazetteer", "context")
#: Characters in front of a span in which a context word counts.
CONTEXT_CHARS = 24

# Possessive quantifiers and the looks behind keep the time linear and the matches as
# they are: a match can only begin where its run of characters does.
_PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(]at[\])] ?[A-Za-z0-9-]++(?: ?(?:\.|[\[(]dot[\])]) ?[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-]|\+[0-9]{1,3}[ (]{1,2}|[0-9)] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
    "secret": r"(?i)(?<![a-z])(?:password|passwd|token|secret|api[_-]?key)[\"']?\s{0,3}+[:=]\s{0,3}+[\"']?[a-z0-9+/_-]{12,}+",
}
_GAZETTEER = {
    "email": r"(?i)(?:\.|dot[\])] ?)(?:com|org|net|edu|gov|io|info|de|fr|es|it|uk|eu)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]|2[3-5][0-9])",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6[05])",
    "phone": r"^(?:\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])|\(?[2-9][0-9]{2})",
    "secret": r"(?i)^(?:password|token|secret|api)",
}
_CONTEXT = {
    "email": r"(?i)mail|contact|write|address",
    "ip": r"(?i)\bip\b|host|server|address|from",
    "card": r"(?i)card|visa|credit|payment|account",
    "phone": r"(?i)phone|tel|call|mobile|fax|contact",
    "secret": r"(?i)login|export|config|auth|user|key",
}
_SPAN = "struct<start:int,kind:int,end:int,base:boolean,votes:int>"


def _valid(kind: str, found: Column) -> Column:
    """The check that a strict match of its kind must pass."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """Spans of all matches, from left to right, with their votes.

    The text between the matches gives their places and contexts.
    """
    number = KINDS.index(kind)
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda gap, found: F.struct(gap.alias("gap"), found.alias("found")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(so_far: Column, part: Column) -> Column:
        start = so_far["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        votes = [F.lit(strict), part["found"].rlike(_GAZETTEER[kind]), F.right(part["gap"], F.lit(CONTEXT_CHARS)).rlike(_CONTEXT[kind])]
        votes = sum((vote.cast("int") * (1 << i) for i, vote in enumerate(votes)), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), F.lit(strict).alias("base"), votes.alias("votes"))
        good = part["found"].isNotNull() & (_valid(kind, part["found"]) if strict else F.lit(True))
        return F.struct(end.alias("at"), F.when(good, F.array_append(so_far["spans"], span)).otherwise(so_far["spans"]).cast(f"array<{_SPAN}>").alias("spans"))

    return F.aggregate(parts, nothing, step, lambda x: x["spans"])


def _candidates(text: Column) -> Column:
    """All base spans and candidates of a text; texts that cannot hold any are not searched."""
    none = F.array().cast(f"array<{_SPAN}>")
    marks = {"email": F.contains(text, F.lit("@"))}
    digits = text.rlike("[0-9]")
    found = [F.when(marks.get(kind, digits), _spans(text, kind, pattern, True)).otherwise(none) for kind, pattern in _PATTERNS.items()]
    marks = {"email": text.rlike(r"[\[(]at[\])]"), "secret": text.rlike("[:=]")}
    found += [F.when(marks.get(kind, digits), _spans(text, kind, pattern, False)).otherwise(none) for kind, pattern in _LOOSE.items()]
    return F.array_sort(F.concat(*found))


def label_model(counts: dict[int, int], rounds: int = 50) -> dict[int, float]:
    """How likely each combination of votes (bit i: labeler i) is personal data.

    Expectation-maximisation for labelers that err independently: each has a rate of
    votes for true spans and one for false ones.  It starts from the share of votes.
    """
    n = len(LABELERS)
    likely = {votes: (votes.bit_count() + 0.5) / (n + 1) for votes in counts}
    for _ in range(rounds):
        true = sum(c * likely[v] for v, c in counts.items())
        false = sum(counts.values()) - true
        rates = [
            tuple((sum(c * p(v) for v, c in counts.items() if v >> i & 1) + 1) / (total + 2) for p, total in ((likely.get, true), (lambda v: 1 - likely[v], false)))
            for i in range(n)
        ]
        for votes in counts:
            odds = math.log((true + 1) / (false + 1))
            for i, (yes, no) in enumerate(rates):
                odds += math.log(yes / no if votes >> i & 1 else (1 - yes) / (1 - no))
            likely[votes] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return likely


def _features(kind: int, votes: int) -> list[float]:
    return [float(kind == k) for k in range(len(KINDS))] + [float(votes >> i & 1) for i in range(len(LABELERS))]


def _classifier(spans: DataFrame):
    """Test of a span, trained on what the label model says of all spans of the corpus."""
    table = spans.select(F.explode("spans").alias("span")).groupBy("span.kind", "span.votes").count().collect()
    counts: dict[int, int] = {}
    for row in table:
        counts[row["votes"]] = counts.get(row["votes"], 0) + row["count"]
    if not counts:
        return lambda span: span["base"]
    likely = label_model(counts)
    rows = [
        (Vectors.dense(_features(row["kind"], row["votes"])), float(label), row["count"] * p)
        for row in table
        for label, p in ((1, likely[row["votes"]]), (0, 1 - likely[row["votes"]]))
    ]
    examples = spans.sparkSession.createDataFrame(rows, ["features", "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(examples)
    weights, bias = model.coefficients.toArray().tolist(), float(model.intercept)
    kept = [(k, v) for k in range(len(KINDS)) for v in range(1 << len(LABELERS)) if bias + sum(w * x for w, x in zip(weights, _features(k, v))) >= 0]
    codes = F.array(*(F.lit(k << len(LABELERS) | v) for k, v in kept)) if kept else F.array().cast("array<int>")
    return lambda span: span["base"] | F.array_contains(codes, span["kind"] * (1 << len(LABELERS)) + span["votes"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``spans`` of each document: ``start``, ``kind``, ``end`` and ``base``, by start, then kind.

    Places count characters from 0, ends are exclusive, and ``kind`` is a place in
    ``KINDS``.  ``base`` marks what the strict patterns found.  Null and empty texts have
    no spans.  Spans of different kinds may overlap.
    """
    path = f"{new_run_dir(docs.sparkSession, 'personal_data')}/candidates"
    docs.select(F.col(id_col), _candidates(F.coalesce(text_col, F.lit(""))).alias("spans")).write.parquet(path)
    spans = docs.sparkSession.read.parquet(path)
    return spans.withColumn("spans", F.filter("spans", _classifier(spans)))


def describe(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
