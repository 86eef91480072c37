"""Personal data in texts by weak supervision.

Patterns find candidate spans.  Labelers then vote on each candidate: the
kind's own check (digit counts, checksum, ranges), gazetteers (cue words before
it, usual endings) and its surroundings.  No labelled data is needed:
expectation-maximisation over how often each combination of votes occurs
estimates every labeler's reliability, and the resulting probabilities train
the final span classifier, a logistic regression over the votes and their
pairs.

Candidates and votes are column expressions over whole texts.  The number of
vote combinations is fixed by the number of labelers, so the table that leaves
Spark for the estimation has a few rows, while its counts cover all texts.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simrec.llm.learning import fit_logistic, sigmoid
from simrec.llm.spans import listed, matches, no_spans
from simrec.llm.texts import filled
from simrec.session import cut_lineage

#: Kinds whose checked matches always count.
KINDS = ["email", "ip", "card", "phone"]

# Each pattern starts only where a run of its characters starts (or the last
# match ended), and repetitions never give characters back, so that long runs
# without a match are walked once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Twelve digits or more, the whole run of digits with single blanks or hyphens between them.
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    # National numbers in groups of two digits or more: only the classifier can accept these.
    "local": r"(?<![0-9+().-])(?<![0-9+)][\x20/])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,8}){1,4}+(?![\x20./-]?[0-9])",
}

#: A character that every match of the kind holds, looked for before the pattern.
HOLDS = {"email": "@", "ip": ".", "card": "", "phone": "+", "local": ""}

#: The grouping of national numbers that needs no announcement, and dates.
USUAL = r"^\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}$"
DATE = r"^(?:(?:19|20)[0-9]{2}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2})"

#: Words that announce personal data.
CUES = r"(?i)\b(?:phone|tel|telefon|call|mobile|mail|email|contact|card|visa|kontakt|correo|courriel|fax)\b"

#: Usual endings of addresses' domains.
DOMAINS = r"(?i)\.(?:com|org|net|edu|gov|io|de|fr|es|uk|example|test)$"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    number = F.transform(F.split(F.reverse(digits), "(?<=[0-9])(?=[0-9])"), lambda d: d.cast("int"))
    parts = F.transform(number, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(parts, F.lit(0), lambda a, d: a + d) % 10 == 0


def check(span: Column) -> Column:
    """The kind's own check of a match."""
    value, digits = span["value"], _digits(span["value"])
    small = F.forall(F.split(value, r"\."), lambda p: p.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(span["kind"] == "email", F.lit(True)).when(span["kind"] == "ip", small)
            .when(span["kind"] == "card", luhn(digits))
            .when(span["kind"] == "phone", F.length(digits).between(9, 15))
            # Dates and amounts are grouped alike, so unusual groupings need a word that announces a number.
            .otherwise(F.length(digits).between(8, 11) & ~value.rlike(DATE) & (value.rlike(USUAL) | span["before"].rlike(CUES))))


def votes(span: Column) -> list[Column]:
    """What each labeler says about a candidate."""
    before, after, value = span["before"], span["after"], span["value"]
    return [
        check(span),
        before.rlike(CUES),
        F.when(span["kind"] == "email", value.rlike(DOMAINS)).otherwise(value.rlike("[().-]") | (span["kind"] == "card")),
        before.rlike(r"(?:^|[\s(\[:;,\"'])$"),
        after.rlike(r"^(?:$|[\s)\];:,.!?\"'])"),
    ]


def reliabilities(codes: np.ndarray, counts: np.ndarray, labelers: int, rounds: int = 100) -> np.ndarray:
    """Probability that a candidate with each vote combination is personal data, by expectation-maximisation.

    Labelers are taken as independent given the truth.  Starts from the share
    of votes in favour.
    """
    said = (codes[:, None] >> np.arange(labelers)) & 1
    p = 0.1 + 0.8 * said.mean(axis=1)
    for _ in range(rounds):
        odds = np.zeros(len(codes))
        for truth, sign in ((p, 1), (1 - p, -1)):
            weight = counts * truth
            rate = (weight @ said + 1) / (weight.sum() + 2)  # one vote each way is assumed beforehand
            odds += sign * (np.log(weight.sum() + 1) + said @ np.log(rate) + (1 - said) @ np.log(1 - rate))
        p = sigmoid(odds)
    return p


def train_classifier(codes: np.ndarray, counts: np.ndarray, truth: np.ndarray, labelers: int) -> np.ndarray:
    """Probabilities of all vote combinations by logistic regression over votes and pairs of votes."""
    def features(c: np.ndarray) -> np.ndarray:
        v = ((c[:, None] >> np.arange(labelers)) & 1).astype(float)
        return np.column_stack([v, *[v[:, i] * v[:, j] for i in range(labelers) for j in range(i)]])

    w = fit_logistic(features(codes), truth, counts)
    return sigmoid(w[0] + features(np.arange(1 << labelers)) @ w[1:])


def find_personal_data(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """Spans of personal data in every whole text.

    Returns the columns of ``docs`` but for the text, ``base`` (checked matches
    of the four kinds) and ``spans`` (those and what the classifier adds where
    no base span lies).  A null or empty text has none; without any candidate
    in the corpus nothing is trained and nothing added.  Columns named like the
    new ones are replaced.
    """
    kept, body = [c for c in docs.columns if c not in (text, "base", "spans")], filled(text)
    digit = body.rlike("[0-9]")
    found = F.concat(*[
        F.when(F.contains(body, F.lit(HOLDS[k])) if HOLDS[k] else digit, matches(body, k, p)).otherwise(no_spans())
        for k, p in PATTERNS.items()])
    candidates = cut_lineage(docs.select(*kept, found.alias("_found")))

    def judged(s: Column) -> Column:
        said = [F.coalesce(v, F.lit(False)).cast("int") * (1 << i) for i, v in enumerate(votes(s))]
        return F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop"), sum(said[1:], said[0]).alias("code"))

    seen = candidates.select(*kept, F.transform("_found", judged).alias("_found"))
    table = (seen.select(F.explode("_found.code").alias("code")).groupBy("code")
             .agg(F.count(F.lit(1)).alias("n")).orderBy("code").collect())
    labelers = len(votes(F.col("_found")[0]))
    codes, counts = np.array([r["code"] for r in table], dtype=int), np.array([r["n"] for r in table], dtype=float)
    accepted = np.zeros(1 << labelers, dtype=bool)
    if len(codes):
        accepted = train_classifier(codes, counts, reliabilities(codes, counts, labelers), labelers) >= threshold
    def checked(s: Column) -> Column:
        return s["kind"].isin(KINDS) & (s["code"] % 2 == 1)

    base = F.filter("_found", checked)
    added = F.filter("_found", lambda s: ~checked(s) & ((s["kind"] != "local") | (s["code"] % 2 == 1)) & F.get(F.lit(accepted.tolist()), s["code"]) & ~F.exists(
        "base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])))
    return seen.withColumn("base", base).select(*kept, "base", F.concat("base", added).alias("spans"))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of all spans in order."""
    return listed(F.col(spans), [*KINDS, "local"])
