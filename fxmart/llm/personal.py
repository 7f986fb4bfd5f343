"""Personal data in documents: fixed patterns, and further spans found by weak supervision.

Fixed patterns with checks give e-mail and IP addresses, payment cards and
international phone numbers.  Other candidates, secrets and local phone
numbers, are judged without hand-made labels: labelers that look at the shape
of a candidate, a gazetteer of cue words and the text around it vote or
abstain; expectation-maximisation over the counts of vote patterns estimates
how reliable each labeler is; and the resulting probabilities train the span
classifier that decides.
"""

from __future__ import annotations

import json
import math
import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fxmart.llm.common import saved

# Kinds in listing order and their patterns.  Possessive forms and look-behinds find what the plain
# patterns find, in time proportional to the text.
PATTERNS: dict[str, str] = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?=(?:[0-9][\x20-]?){11}[0-9])[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9_/+=-])(?=[0-9_/+=-]*+[A-Za-z])(?=[A-Za-z_/+=-]*+[0-9])[A-Za-z0-9_/+=-]{16,}+",
    "local_phone": r"(?<![A-Za-z0-9+(.-])(?<![0-9)]\x20)\(?[0-9]{2,4}\)?[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![A-Za-z0-9]|[\x20.-][0-9])",
}
BASE = ("email", "ip", "card", "phone")
OCTETS = r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$"
CONTEXT = 24
# Words that announce a secret or a phone number.
CUES = r"(?i)\b(token|secret|password|passwd|pwd|key|apikey|bearer|credential|auth|tel|phone|telephone|mobile|cell|fax|call|telefon|teléfono|téléphone)\b"

FEATURE_VALUES = 64
# Numbers of an array that one running aggregate takes at a time, and a position after every text's end.
BLOCK = 128
FAR = 2**31 - 1


def labelers(x: Column) -> dict[str, Column]:
    """Votes on a span: 1 (personal), 0 (not) or null (abstain)."""
    value, before = x["value"], x["before"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    return {
        "shape": F.when(value.rlike(r"^([0-9a-fA-F]{32,}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})$"), 1)
        .when(value.rlike("[a-z]{12,}|[-_/=+]{3,}|/.*/"), 0),
        "gazetteer": F.when(before.rlike(CUES), 1),
        "assignment": F.when(before.rlike(r"""[=:]\x20*["']?$"""), 1).when(before.rlike(r"[A-Za-z0-9,.]\x20$"), 0),
        "variety": F.when(digits >= 7, 1).otherwise(0),
    }


def features(x: Column) -> Column:
    """What the span classifier sees of a span: numbers below FEATURE_VALUES."""
    value, before = x["value"], x["before"]
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    last_word = F.lower(F.regexp_extract(before, r"(\p{L}+)[^\p{L}]*$", 1))
    return F.array(
        F.pmod(F.xxhash64(last_word), F.lit(FEATURE_VALUES)).cast("int"),
        F.least(F.length(value), F.lit(FEATURE_VALUES - 1)),
        F.floor(10 * digits / F.length(value)).cast("int"),
        F.pmod(F.ascii(F.right(before, F.lit(1))), F.lit(FEATURE_VALUES)),
        F.pmod(F.ascii(x["after"]), F.lit(FEATURE_VALUES)),
    )


def running(values: Column, merge: Callable[[Column, Column], Column], start: int) -> Column:
    """``merge`` of each number of the array and all before it; ``start`` is its neutral value.

    Appending copies an array, so the numbers are taken in blocks: a text with
    very many spans then takes time nearly in proportion to them.
    """
    none = F.array().cast("array<int>")

    def last(x: Column) -> Column:
        return F.coalesce(F.get(x, F.size(x) - 1), F.lit(start))

    def block(numbers: Column) -> Column:
        return F.aggregate(numbers, none, lambda done, v: F.array_append(done, merge(last(done), v)))

    def add(acc: Column, x: Column) -> Column:
        moved = F.transform(x, lambda v: merge(acc["before"], v))
        return F.struct(merge(acc["before"], last(x)).alias("before"), F.array_append(acc["blocks"], moved).alias("blocks"))

    def total(numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))
        blocks = F.transform(starts, lambda at: block(F.slice(numbers, at, F.lit(BLOCK))))
        return F.when(F.size(numbers) > 0, F.aggregate(blocks, zero, add, lambda acc: F.flatten(acc["blocks"]))).otherwise(none)

    zero = F.struct(F.lit(start).alias("before"), F.array().cast("array<array<int>>").alias("blocks"))
    # As the argument of a function, the array is computed once and not again for every block.
    return F.get(F.transform(F.array(values), total), F.lit(0))


def _lengths(found: str, gaps: str) -> Column:
    """Code points from the end of the match before, or the start of the text, to the end of each match."""
    return F.transform(found, lambda v, i: F.length(v) + F.length(F.get(gaps, i)))


def _locate(found: str, gaps: str, ends: str) -> Column:
    """Spans of the matches ``found``, which stand between the ``gaps`` and end at ``ends``; positions count code points."""
    parts = F.transform(found, lambda v, i: F.struct(v.alias("value"), F.get(gaps, i).alias("gap"), F.get(gaps, i + 1).alias("next")))
    return F.zip_with(parts, ends, lambda x, end: F.struct(
        (end - F.length(x["value"])).alias("start"), end.alias("end"), x["value"].alias("value"),
        F.right(x["gap"], F.lit(CONTEXT)).alias("before"), F.left(x["next"], F.lit(1)).alias("after"),
    ))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(OCTETS)
    if kind == "card":
        return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _only_valid(kind: str) -> Column:
    return F.filter(kind, lambda x: _valid(kind, x["value"]))


def _spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and one array of valid spans per kind, for every document."""
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    rows = rows.withColumns({f"{k}_found": F.regexp_extract_all("t", F.lit(p), F.lit(0)) for k, p in PATTERNS.items()})
    rows = rows.withColumns({f"{k}_gaps": F.when(F.size(f"{k}_found") > 0, F.split("t", p, -1)) for k, p in PATTERNS.items()})
    rows = rows.withColumns({f"{k}_lengths": _lengths(f"{k}_found", f"{k}_gaps") for k in PATTERNS})
    rows = rows.withColumns({f"{k}_ends": running(F.col(f"{k}_lengths"), operator.add, 0) for k in PATTERNS})
    located = rows.select("key", *[_locate(f"{k}_found", f"{k}_gaps", f"{k}_ends").alias(k) for k in PATTERNS])
    return located.select("key", *[_only_valid(k).alias(k) for k in PATTERNS])


def estimate(patterns: list[tuple[tuple[int | None, ...], int]], rounds: int = 50) -> dict[tuple[int | None, ...], float]:
    """The probability that a candidate is personal, for each pattern of votes and its count.

    Expectation-maximisation with one prior and, per labeler and class, the
    share of votes for personal; it starts from the share of such votes in
    each pattern.  Smoothing keeps a labeler that always agrees from deciding alone.
    """
    belief = {v: (1 + sum(x or 0 for x in v)) / (2 + sum(x is not None for x in v)) for v, _ in patterns}
    for _ in range(rounds if patterns else 0):
        total = {y: 1 + sum(n * (belief[v] if y else 1 - belief[v]) for v, n in patterns) for y in (0, 1)}
        share = {}
        for i in range(len(patterns[0][0])):
            for y in (0, 1):
                cast = [(v[i], n * (belief[v] if y else 1 - belief[v])) for v, n in patterns if v[i] is not None]
                # As if each labeler had also been right in four of five earlier votes.
                share[i, y] = (sum(n for x, n in cast if x) + (4 if y else 1)) / (sum(n for _, n in cast) + 5)
        for v, _ in patterns:
            odds = math.log(total[1] / total[0])
            for i, x in enumerate(v):
                if x is not None:
                    odds += math.log(share[i, 1] / share[i, 0]) if x else math.log((1 - share[i, 1]) / (1 - share[i, 0]))
            belief[v] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    return belief


@dataclass(frozen=True)
class SpanClassifier:
    """Log odds of being personal, per feature and value; a span is accepted if they add up to more than zero."""

    prior: float
    weights: list[list[float]]

    def accepts(self, x: Column) -> Column:
        flat = F.from_json(F.lit(json.dumps([w for row in self.weights for w in row])), "array<double>")
        each = F.transform(features(x), lambda value, i: F.get(flat, i * FEATURE_VALUES + value))
        return F.aggregate(each, F.lit(self.prior), lambda a, b: a + b) > 0


def train(found: DataFrame) -> SpanClassifier | None:
    """The span classifier learnt from all weakly supervised spans, or None if there are none.

    Only counts per vote pattern and per feature value reach the driver.
    """
    spans = found.select(F.explode(F.concat(*[F.col(k) for k in PATTERNS if k not in BASE])).alias("x"))
    votes = labelers(F.col("x"))
    code = sum((3**i * F.coalesce(v + 1, F.lit(0)) for i, v in enumerate(votes.values())), F.lit(0))
    seen = spans.select(code.alias("code"), features(F.col("x")).alias("features"))
    patterns = {}
    for c, n in seen.groupBy("code").count().collect():
        patterns[c] = tuple((None, 0, 1)[c // 3**i % 3] for i in range(len(votes))), n
    if not patterns:
        return None
    belief = estimate(list(patterns.values()))
    table = [belief[patterns[c][0]] if c in patterns else 0.5 for c in range(3 ** len(votes))]
    p = F.get(F.from_json(F.lit(json.dumps(table)), "array<double>"), F.col("code"))
    counts = seen.select(p.alias("p"), F.posexplode("features")).groupBy("pos", "col").agg(F.sum("p"), F.sum(1 - F.col("p"))).collect()
    size = 1 + max(r[0] for r in counts)
    yes, no = ([[0.1] * FEATURE_VALUES for _ in range(size)] for _ in range(2))
    for feature, value, a, b in counts:
        yes[feature][value] += a
        no[feature][value] += b
    weights = [[math.log(a / sum(y)) - math.log(b / sum(n)) for a, b in zip(y, n)] for y, n in zip(yes, no)]
    return SpanClassifier(math.log(sum(yes[0]) / sum(no[0])), weights)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key`` and ``spans``, structs of start, kind, end (code points, exclusive) and value, in order.

    Spans of the fixed patterns always stay; a weakly supervised span is added
    if the classifier accepts it and it overlaps none of them.  Every input
    row gives one row; a null or empty text has no spans.
    """
    found = saved(_spans(docs, key, text))
    model = train(found)

    def named(rank: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda x: F.struct(
            x["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            x["end"].alias("end"), x["value"].alias("value"),
        ))

    base = [named(i, k, F.col(k)) for i, k in enumerate(PATTERNS) if k in BASE]
    more = [named(i, k, F.filter(k, model.accepts)) for i, k in enumerate(PATTERNS) if k not in BASE and model]
    spans = found.select(F.col("key").alias(key), F.sort_array(F.concat(*base, *more)).alias("spans"))
    return spans.withColumn("spans", _without_overlaps("spans")) if model else spans


def _without_overlaps(spans: str) -> Column:
    """``spans``, in order, without those of further kinds that overlap one of a fixed pattern."""

    def fixed(x: Column) -> Column:
        return x["rank"] < len(BASE)

    # How far the fixed spans up to here reach, and where the next one begins.
    reach = running(F.transform(spans, lambda x: F.when(fixed(x), x["end"]).otherwise(0)), F.greatest, 0)
    begins = F.transform(F.reverse(spans), lambda x: F.when(fixed(x), x["start"]).otherwise(FAR))
    near = F.zip_with(reach, F.reverse(running(begins, F.least, FAR)), lambda a, b: F.struct(a.alias("reach"), b.alias("next")))
    judged = F.zip_with(spans, near, lambda x, n: F.struct(
        x.alias("span"), (fixed(x) | ((n["reach"] <= x["start"]) & (n["next"] >= x["end"]))).alias("stays")
    ))
    both = F.exists(spans, fixed) & F.exists(spans, lambda x: ~fixed(x))
    return F.when(both, F.transform(F.filter(judged, lambda x: x["stays"]), lambda x: x["span"])).otherwise(F.col(spans))
