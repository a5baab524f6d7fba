"""Finding personal data with patterns and with weak labels.

E-mail and IP addresses, payment cards and international phone numbers have
exact patterns. Other numbers and disguised addresses are candidates on which
three labelers vote: one on their shape, one on lists of known number ranges,
one on the words before them. No labeler is right all the time, so
expectation-maximisation estimates from all votes in the corpus how far each
can be trusted. The resulting probabilities train a classifier of spans that
decides on the candidates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Groupings of national phone numbers and of social security numbers.
_PERSONAL_SHAPE = r"(?:\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4})"
_PERSONAL_SHAPES = re.compile(_PERSONAL_SHAPE)
# A number of such a shape stands for itself, also beside another one.
_NUMBER = re.compile(rf"(?<![0-9A-Za-z.+-])(?:{_PERSONAL_SHAPE}(?![0-9A-Za-z]|[.-][0-9])"
                     r"|\(?[0-9][0-9\x20().-]{5,24}[0-9](?![0-9A-Za-z]))")
_DISGUISED = re.compile(r"[A-Za-z0-9._-]{1,64}\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|[(\[](?:dot|DOT)[)\]])\x20?[A-Za-z]{2,})+")

# First digits of payment cards by issuer, and area codes of free numbers, which name no person.
_CARD_RANGES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011", "65")
_FREE_NUMBERS = ("800", "833", "844", "855", "866", "877", "888")
_CONTEXT_FOR = re.compile(r"\b(?:phone|tel|call|mobile|cell|fax|contact|ssn|passport|account|iban|card|mail)\b", re.I)
_CONTEXT_AGAINST = re.compile(r"\b(?:order|invoice|version|isbn|page|item|part|no|total|price|year)\b", re.I)
CONTEXT = 32

# Votes: 0 abstains, 1 is against and 2 for personal data.
LABELERS = 3
ACCEPT = 0.9
SPAN = "struct<kind:int,start:int,end:int>"
CANDIDATE_TYPE = "struct<start:int,end:int,votes:int,features:int,known:boolean>"


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Places of e-mail addresses, found from their signs, which takes linear time."""
    free, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, sign + 1) if start < sign else None
        if match:
            yield start, match.end()
            free = match.end()
        else:
            free = sign + 1
        sign = text.find("@", free)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind index, start, end) of everything with an exact pattern, by kind and then start."""
    found = [(0, *place) for place in emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3
                                                                for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = _digits(match[0])
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    if "+" in text:
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def votes(span: str, before: str) -> list[int]:
    """What the labelers of shape, number ranges and context say about a span."""
    digits = _digits(span)
    shape = 2 if not digits or _PERSONAL_SHAPES.fullmatch(span) or "(at" in span.lower() else 1
    card = 15 <= len(digits) <= 19 and digits.startswith(_CARD_RANGES)
    listed = 0
    if card or digits.startswith(_FREE_NUMBERS):
        listed = 2 if card and passes_luhn(digits) else 1
    context = 2 if _CONTEXT_FOR.search(before) else 1 if _CONTEXT_AGAINST.search(before) else 0
    return [shape, listed, context]


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple]:
    """Spans to vote on, with votes and features as numbers, and whether a base span overlaps."""
    places = [m.span() for m in _NUMBER.finditer(text)]
    if "(" in text or "[" in text:
        places += [m.span() for m in _DISGUISED.finditer(text)]
    places += [(start, end) for _, start, end in known]
    found = []
    for start, end in sorted(set(places)):
        span = text[start:end]
        vote = votes(span, text[max(start - CONTEXT, 0):start])
        n = len(_digits(span))
        features = [n >= 7, n >= 10, n >= 13, n > 19, any(c in " .-()" for c in span), any(map(str.isalpha, span)),
                    span.startswith("+"), vote[0] == 2, vote[1] == 2, vote[1] == 1, vote[2] == 2, vote[2] == 1]
        found.append((start, end, vote[0] + 3 * vote[1] + 9 * vote[2], sum(f << i for i, f in enumerate(features)),
                      any(a < end and start < b for _, a, b in known)))
    return found


FEATURES = 12


def scan(documents: DataFrame) -> DataFrame:
    """Add ``base``, the spans with exact patterns, and ``candidates`` to every document."""
    added = StructType.fromDDL(f"base array<{SPAN}>, candidates array<{CANDIDATE_TYPE}>")
    text = documents.columns.index("text")
    span = pa.struct([(name, pa.int32()) for name in ("kind", "start", "end")])
    candidate = pa.struct([*((name, pa.int32()) for name in ("start", "end", "votes", "features")),
                           ("known", pa.bool_())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, others = [], []
            for value in batch.column(text):
                string = value.as_py() or ""
                spans = base_spans(string)
                base.append([dict(zip(span.names, s, strict=True)) for s in spans])
                others.append([dict(zip(candidate.names, c, strict=True)) for c in candidates(string, spans)])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(base, pa.list_(span)), pa.array(others, pa.list_(candidate))],
                [*batch.schema.names, "base", "candidates"])

    return documents.mapInArrow(find, StructType([*documents.schema, *added]))


def estimate(vote_counts: dict[int, float], rounds: int = 50) -> dict[int, float]:
    """Probability of personal data for every combination of votes, by expectation-maximisation.

    A labeler's reliability is how often it casts each vote on spans of either
    kind. All start out mostly right.
    """
    codes = np.array(sorted(vote_counts))
    n = np.array([vote_counts[c] for c in codes], float)
    cast = np.stack([codes // 3 ** i % 3 for i in range(LABELERS)], axis=1)
    rates = np.tile([[[0.3, 0.55, 0.15], [0.3, 0.15, 0.55]]], (LABELERS, 1, 1))
    share = 0.5
    for _ in range(rounds):
        likely = [np.prod([rates[i, truth, cast[:, i]] for i in range(LABELERS)], axis=0) for truth in (0, 1)]
        positive = share * likely[1] / (share * likely[1] + (1 - share) * likely[0])
        share = float(np.clip((n * positive).sum() / n.sum(), 0.01, 0.99))
        for i in range(LABELERS):
            for truth, weight in enumerate((n * (1 - positive), n * positive)):
                held = np.bincount(cast[:, i], weight, 3) + 1.0
                rates[i, truth] = held / held.sum()
    return dict(zip(codes.tolist(), positive.tolist(), strict=True))


def train_classifier(counts: list[tuple[int, int, int]], steps: int = 400) -> dict[int, float]:
    """Probability of personal data for each combination of features in (votes, features, count)."""
    by_votes: dict[int, float] = {}
    for vote, _, n in counts:
        by_votes[vote] = by_votes.get(vote, 0) + n
    truth = estimate(by_votes)
    codes = np.array([features for _, features, _ in counts])
    x = np.column_stack([codes[:, None] >> np.arange(FEATURES) & 1, np.ones(len(codes))]).astype(float)
    y = np.array([truth[vote] for vote, _, _ in counts])
    n = np.array([n for _, _, n in counts], float)
    n /= n.sum()
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= 2.0 * (x.T @ (n * (p - y)) + 1e-4 * weights)
    return dict(zip(codes.tolist(), (1 / (1 + np.exp(-x @ weights))).tolist(), strict=True))


def find_personal_data(documents: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """Add ``base`` and ``personal`` to every document, arrays of (kind, start, end) in code points.

    ``base`` has the spans with exact patterns and ``personal`` also the
    candidates with a probability of at least ``accept``, of kind 4, both by kind
    and then start. A null or empty text has none; columns of these names and
    ``candidates`` are replaced. Votes are counted over all documents first, so
    the texts are scanned twice.
    """
    documents = documents.drop("base", "candidates", "personal")
    counts = (scan(documents.select("text")).select(F.inline("candidates"))
              .groupBy("votes", "features").count().collect())
    chosen = sorted(code for code, p in train_classifier([tuple(row) for row in counts]).items()
                    if p >= accept) if counts else []
    more = F.transform(
        F.filter("candidates", lambda c: ~c["known"] & c["features"].isin(chosen)),
        lambda c: F.struct(F.lit(len(KINDS)).alias("kind"), c["start"].alias("start"), c["end"].alias("end")))
    return scan(documents).withColumn("personal", F.concat("base", more)).drop("candidates")


def spelled(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in (*KINDS, OTHER)])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document, as counts and spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spelled("base"), 256).alias("base_sha256"),
                        spelled("personal").alias("spans"))
