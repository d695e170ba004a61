"""Personal data: exact patterns, and a span classifier trained by weak supervision.

Patterns find e-mail addresses, IP addresses, card and phone numbers. Looser
patterns propose further spans (credentials, national phone and identity
numbers). Labelers built from value formats, word lists and the text just
before a span vote on every proposal. Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is, without any labelled
span, and the resulting probabilities train a naive Bayes classifier of the
span's own shape and context, which decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import stored

# The patterns below use possessive quantifiers and start only where a run of
# their first characters starts, so a long run is read once, not once per character.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9]++(?:[\x20-][0-9]++)*+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Kinds in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")

#: Looser patterns, by the kind that they propose.
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{16,}+",
    "national_phone": r"(?<![0-9+(]|[0-9][\x20-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}(?![0-9])",
    "identity": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
KINDS = (*BASE_KINDS, *PROPOSALS)

#: Words that announce personal data or a credential.
ANNOUNCING = ("password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "auth", "bearer",
              "email", "mail", "phone", "tel", "call", "fax", "mobile", "ssn", "card", "account")

#: How credentials of well-known issuers begin.
ISSUED = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "ghs_", "github_pat_", "glpat-", "sk-", "sk_", "pk_", "xoxb-", "xoxp-", "npm_", "eyJ")

#: How often each labeler is taken to vote yes on private spans and on others before any span is seen, and how many
#: spans of either sort that belief weighs: it decides in small corpora and vanishes in large ones.
EXPECTED_RATES = ((0.5, 0.1), (0.6, 0.05), (0.5, 0.2), (0.5, 0.4), (0.3, 0.01))
EXPECTED_WEIGHT = 10

#: Characters of context kept before a span.
CONTEXT = 24


def find_spans(text: Column, pattern: str, kind: str) -> Column:
    """Array of (kind, start, end, value, before) for each match, in text order, by code points.

    The pieces between matches and the matches themselves give every position.
    """
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")
    both = F.arrays_zip(pieces.alias("piece"), found.alias("value"))
    spans = F.aggregate(
        F.filter(both, lambda x: x["value"].isNotNull()),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        lambda a, x: F.struct(
            (a["at"] + F.length(x["piece"]) + F.length(x["value"])).alias("at"),
            F.concat(a["spans"], F.array(F.struct(
                F.lit(kind).alias("kind"), (a["at"] + F.length(x["piece"])).alias("start"),
                (a["at"] + F.length(x["piece"]) + F.length(x["value"])).alias("end"), x["value"].alias("value"),
                F.right(x["piece"], F.lit(CONTEXT)).alias("before")))).alias("spans")),
        lambda a: a["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(empty)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Valid spans of the four exact kinds, by kind and then by start."""
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    n_digits = {"card": (16, 19), "phone": (8, 15)}
    valid = {
        "email": lambda x: F.lit(True),
        "ip": lambda x: F.regexp_like(x["value"], F.lit(rf"^{octet}(?:\.{octet}){{3}}$")),
        "card": lambda x: F.length(_digits(x["value"])).between(*n_digits["card"]) & F.call_function("luhn_check", _digits(x["value"])),
        "phone": lambda x: F.length(_digits(x["value"])).between(*n_digits["phone"]),
    }
    patterns = dict(zip(BASE_KINDS, (EMAIL, IP, CARD, PHONE), strict=True))
    return F.concat(*(F.filter(find_spans(text, patterns[k], k), valid[k]) for k in BASE_KINDS))


def proposed_spans(text: Column) -> Column:
    return F.concat(*(find_spans(text, pattern, kind) for kind, pattern in PROPOSALS.items()))


def votes(x: Column) -> list[Column]:
    """One 0/1 vote per labeler: known value format, announcing word before, assignment or quote before, mixed digits, known issuer."""
    known = (r"^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,}|(?:sk|pk|gh[a-z])[_-][A-Za-z0-9_-]{16,}|eyJ[A-Za-z0-9_-]+"
             r"|\(?[0-9]{3}\)?[\x20.-][0-9]{3}[.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9.\x20-]+|\+.*|.*@.*)$")
    announced = rf"(?i)(?<![a-z])(?:{'|'.join(ANNOUNCING)})[^a-z]{{0,6}}$"
    return [F.regexp_like(x["value"], F.lit(known)).cast("int"),
            F.regexp_like(x["before"], F.lit(announced)).cast("int"),
            F.regexp_like(x["before"], F.lit(r"[=:\"']\s*$")).cast("int"),
            (F.length(_digits(x["value"])) * 5 >= F.length(x["value"])).cast("int"),
            F.regexp_like(x["value"], F.lit(f"^(?:{'|'.join(ISSUED)})")).cast("int")]


def shape(x: Column) -> list[Column]:
    """What the classifier sees of a span, each a small number: kind, length, share of digits, case, end of context."""
    value, n = x["value"], F.length(x["value"])
    return [F.array_position(F.array(*map(F.lit, KINDS)), x["kind"]).cast("int"),
            F.least(F.floor(n / 8), F.lit(6)).cast("int"),
            F.floor(4 * F.length(_digits(value)) / n).cast("int"),
            (F.regexp_like(value, F.lit("[a-z]")).cast("int") + 2 * F.regexp_like(value, F.lit("[A-Z]")).cast("int")),
            F.regexp_like(x["before"], F.lit(r"[^\s]$")).cast("int")]


@dataclass(frozen=True)
class SpanClassifier:
    """Naive Bayes over ``shape``: log odds of a span being private, by feature and value."""

    prior: float
    weights: tuple[tuple[tuple[int, float], ...], ...]

    def accepts(self, x: Column) -> Column:
        odds = F.lit(self.prior)
        for value, table in zip(shape(x), self.weights, strict=True):
            if table:
                known = F.create_map(*(F.lit(y) for pair in table for y in pair))
                odds = odds + F.coalesce(F.try_element_at(known, value), F.lit(0.0))
        return odds > 0


def estimate_truth(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a span with each vote pattern is private, by expectation-maximisation.

    Labelers err independently given the truth. The start is ``EXPECTED_RATES``,
    which also fix which of the two classes is the private one.
    """
    truth = dict.fromkeys(patterns, 0.0)
    yes = no = 0.0
    for _ in range(rounds):
        rates = [((sum(n * truth[p] * p[j] for p, n in patterns.items()) + EXPECTED_WEIGHT * a) / (yes + EXPECTED_WEIGHT),
                  (sum(n * (1 - truth[p]) * p[j] for p, n in patterns.items() if no) + EXPECTED_WEIGHT * b) / (no + EXPECTED_WEIGHT))
                 for j, (a, b) in enumerate(EXPECTED_RATES)]
        for p in patterns:
            odds = math.log((yes + 1) / (no + 1)) + sum(
                math.log(a / b) if v else math.log((1 - a) / (1 - b)) for v, (a, b) in zip(p, rates, strict=True))
            truth[p] = 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
        yes = sum(n * truth[p] for p, n in patterns.items())
        no = sum(n * (1 - truth[p]) for p, n in patterns.items())
    return truth


def train_span_classifier(spans: DataFrame) -> SpanClassifier:
    """Learn from a column ``span`` of proposals without labels.

    Only counts reach the Spark driver: one row per combination of votes and
    shape, of which there are at most 2^5 * 7 * 7 * 5 * 4 * 2.
    """
    n_votes = len(EXPECTED_RATES)
    cols = [c.alias(f"c{k}") for k, c in enumerate([*votes(F.col("span")), *shape(F.col("span"))])]
    rows = [(tuple(r[:n_votes]), tuple(r[n_votes:-1]), r[-1])
            for r in spans.select(*cols).groupBy(*(f"c{k}" for k in range(len(cols)))).count().collect()]
    if not rows:
        return SpanClassifier(-1.0, ((),) * (len(cols) - n_votes))
    patterns: dict[tuple[int, ...], int] = {}
    for p, _, n in rows:
        patterns[p] = patterns.get(p, 0) + n
    truth = estimate_truth(patterns)
    yes = sum(n * truth[p] for p, _, n in rows)
    no = sum(n * (1 - truth[p]) for p, _, n in rows)
    tables = []
    for f in range(len(rows[0][1])):
        seen: dict[int, list[float]] = {}
        for p, s, n in rows:
            at = seen.setdefault(s[f], [0.0, 0.0])
            at[0] += n * truth[p]
            at[1] += n * (1 - truth[p])
        tables.append(tuple((v, math.log((a + 1) / (yes + len(seen)) * (no + len(seen)) / (b + 1)))
                            for v, (a, b) in sorted(seen.items())))
    return SpanClassifier(math.log((yes + 1) / (no + 1)), tuple(tables))


def find_private_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``base`` and ``spans``: arrays of (kind, start, end, value, before).

    ``base`` has the valid matches of the exact patterns; ``spans`` adds the
    proposals that the classifier accepts. Positions count code points from 0,
    ends are exclusive. NULL and empty texts have empty arrays. Columns of ``docs``
    that are called like the added ones are replaced; all others stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    others = docs.drop(text, "base", "spans").columns
    found = stored(docs.select(*others, base_spans(whole).alias("base"),
                               proposed_spans(whole).alias("_proposed")), "private-spans")
    classifier = train_span_classifier(found.select(F.explode(F.concat("base", "_proposed")).alias("span")))
    return (found.withColumn("spans", F.concat("base", F.filter("_proposed", classifier.accepts))).drop("_proposed"))


def mask(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; spans that overlap become one."""
    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                                                                 x["kind"].alias("kind"))))
    built = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda a, x: F.when(x["start"] < a["at"], F.struct(F.greatest(a["at"], x["end"]).alias("at"), a["out"].alias("out")))
        .otherwise(F.struct(x["end"].alias("at"), F.concat(
            a["out"], F.substring(text, a["at"] + 1, x["start"] - a["at"]),
            F.lit("["), F.upper(x["kind"]), F.lit("]")).alias("out"))),
        lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, built).otherwise(text)
