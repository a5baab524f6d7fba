"""Finding credentials in text: known shapes, and strings that look random.

Known shapes are assignments to secret-like names, cloud access keys and long
hexadecimal strings. Beyond them, every long string of an encoding's characters
takes a battery of tests against being uniformly random: chi-squared over the
alphabet and over its character classes, runs above and below the middle, and
serial correlation. Which combined p-value is enough depends on the length:
per encoding and length, the share of strings that are not random among those
accepted is estimated from all strings of the corpus and held below a limit.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
# A secret's name is followed by one of these, so texts without them need no search.
ASSIGN_MARKS = re.compile(r"[:=]")
ASSIGN_LEAST = 6
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex")

# An equals sign belongs to a string only as padding at its end; elsewhere it parts a name from its value.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_-]{20,}(?:=+(?![A-Za-z0-9+/_=-]))?")
# Alphabets from narrow to wide: a string is read in the first that holds all its characters.
ENCODINGS = {
    "base16": "0123456789abcdef",
    "base16_upper": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64_url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
P_BINS = 20
# Share of strings that may be ordinary text among those reported, per encoding and length.
FALSE_DISCOVERY_RATE = 0.05
# No string is reported below this p-value, however rare ordinary strings are.
LEAST_P = 0.01

SPAN = "struct<start:int,kind:int,end:int>"
CANDIDATE_TYPE = "struct<start:int,end:int,encoding:string,length_class:int,p_bin:int,known:boolean>"


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind index, end) of the known shapes, by start and then kind."""
    found = []
    if ASSIGN_MARKS.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= ASSIGN_LEAST]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _tail(z: float) -> float:
    """Two-sided p-value of a standard normal value."""
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(value: float, freedom: int) -> float:
    """Upper tail of chi-squared, by the cube-root approximation to a normal value."""
    spread = 2 / (9 * freedom)
    z = ((value / freedom) ** (1 / 3) - (1 - spread)) / math.sqrt(spread)
    return 0.5 * math.erfc(z / math.sqrt(2))


def infer_encoding(token: str) -> str | None:
    """The narrowest encoding whose alphabet holds every character of ``token``."""
    held = set(token)
    return next((name for name, alphabet in ENCODINGS.items() if held <= set(alphabet)), None)


def randomness(token: str, encoding: str) -> float:
    """Combined p-value of the battery: uniform on 0 to 1 for random strings."""
    alphabet = ENCODINGS[encoding]
    values = np.array([alphabet.index(c) for c in token])
    n, size = len(values), len(alphabet)
    counts = np.bincount(values, minlength=size)
    p_values = [_chi_squared_tail(float(((counts - n / size) ** 2).sum() * size / n), size - 1)]

    classes = {}
    for c in alphabet:
        kind = "digit" if c.isdigit() else "upper" if c.isupper() else "lower" if c.islower() else "sign"
        classes[kind] = classes.get(kind, 0) + 1
    if len(classes) > 1:
        held = {"digit": sum(c.isdigit() for c in token), "upper": sum(c.isupper() for c in token),
                "lower": sum(c.islower() for c in token)}
        held["sign"] = n - sum(held.values())
        value = sum((held[kind] - n * share / size) ** 2 / (n * share / size) for kind, share in classes.items())
        p_values.append(_chi_squared_tail(value, len(classes) - 1) if value else 1.0)

    above = values >= size / 2
    high = int(above.sum())
    if 0 < high < n:
        runs = 1 + int(np.count_nonzero(above[1:] != above[:-1]))
        mean = 1 + 2 * high * (n - high) / n
        variance = (mean - 1) * (mean - 2) / (n - 1)
        p_values.append(_tail((runs - mean) / math.sqrt(variance)) if variance > 0 else 1.0)
    else:
        p_values.append(0.5 ** (n - 1))

    centred = values - values.mean()
    power = float((centred ** 2).sum())
    p_values.append(_tail(float((centred[1:] * centred[:-1]).sum()) / power * math.sqrt(n)) if power else 0.0)
    return 1.0 - (1.0 - min(p_values)) ** len(p_values)


def candidates(text: str, known: list[tuple[int, int, int]]) -> list[tuple]:
    """Long strings in an encoding's alphabet that pass as random at ``LEAST_P``.

    Each has its place, encoding, length class, p-value bin and whether it
    overlaps one of the ``known`` spans.
    """
    found = []
    for match in CANDIDATE.finditer(text):
        token = match[0].rstrip("=")
        encoding = infer_encoding(token)
        p = randomness(token, encoding) if encoding else 0.0
        if p >= LEAST_P:
            start, end = match.span()
            found.append((start, end, encoding, min(len(token) // 4, 32), min(int(p * P_BINS), P_BINS - 1),
                          any(a < end and start < b for a, _, b in known)))
    return found


def scan(documents: DataFrame) -> DataFrame:
    """Add ``base``, the spans of known shapes, and ``candidates`` to every document."""
    added = StructType.fromDDL(f"base array<{SPAN}>, candidates array<{CANDIDATE_TYPE}>")
    schema = StructType([*documents.schema, *added])
    text = documents.columns.index("text")
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
    candidate = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("encoding", pa.string()),
                           ("length_class", pa.int32()), ("p_bin", pa.int32()), ("known", pa.bool_())])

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

    return documents.mapInArrow(find, schema)


def least_bins(counts: dict[tuple[str, int, int], int], rate: float) -> dict[tuple[str, int], int]:
    """Per encoding and length class, the lowest p-value bin that may be reported.

    ``counts`` has the strings of every (encoding, length class, bin). Random
    strings spread evenly over the bins and others gather in the low ones, so
    twice the upper half estimates the random strings. What a bin and all above
    it hold beyond their share of these are false discoveries.
    """
    limits = {}
    for group in {key[:2] for key in counts}:
        held = np.array([counts.get((*group, b), 0) for b in range(P_BINS)], float)
        random_per_bin = held[P_BINS // 2:].sum() / (P_BINS // 2)
        reported = held[::-1].cumsum()[::-1]
        false = np.maximum(reported - random_per_bin * np.arange(P_BINS, 0, -1), 0)
        fits = np.flatnonzero((false <= rate * reported) & (reported > 0))
        if len(fits):
            limits[group] = int(fits[0])
    return limits


def find_secrets(documents: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> DataFrame:
    """Add ``base`` and ``secrets`` to every document.

    ``base`` has the known shapes and ``secrets`` these and the random strings
    that the false-discovery limit lets through, both as arrays of (start, kind,
    end) in code points, by start and then kind; ``kind`` is an index into
    ``KINDS``, or 3 for a random string. A null or empty text has no spans;
    columns ``base``, ``candidates`` and ``secrets`` of the input are replaced.
    The texts are scanned twice, once for the statistics and once for the
    result, which is cheaper than storing them again.
    """
    scanned = scan(documents.drop("base", "candidates", "secrets"))
    counted = (scan(documents.select("text")).select(F.explode("candidates").alias("c")).select("c.*")
               .groupBy("encoding", "length_class", "p_bin").count().collect())
    limits = least_bins({tuple(row[:3]): row[3] for row in counted}, rate)
    bins = F.create_map(*[F.lit(x) for (encoding, size), least in sorted(limits.items())
                          for x in (f"{encoding}:{size}", least)]) if limits else None

    def reported(c: Column) -> Column:
        key = F.concat_ws(":", c["encoding"], c["length_class"])
        return ~c["known"] & F.coalesce(c["p_bin"] >= bins[key], F.lit(False))

    def as_span(c: Column) -> Column:
        return F.struct(c["start"].alias("start"), F.lit(len(KINDS)).alias("kind"), c["end"].alias("end"))

    random = F.transform(F.filter("candidates", reported), as_span) if limits else F.array().cast(f"array<{SPAN}>")
    return scanned.withColumn("secrets", F.sort_array(F.concat("base", random))).drop("candidates")


def spelled(spans: str) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in (*KINDS, "random")])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def redact(found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """Replace every span in ``secrets`` by ``mark`` in ``text``, and drop the span columns.

    Overlapping spans are replaced once. Texts without spans stay as they are.
    """
    start = F.struct(F.lit("").alias("kept"), F.lit(0).alias("at"))

    def cut(done: Column, span: Column) -> Column:
        before = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        return F.when(span["start"] >= done["at"], F.struct(
            F.concat(done["kept"], before, F.lit(mark)).alias("kept"), span["end"].alias("at"))).otherwise(
            F.struct(done["kept"].alias("kept"), F.greatest(done["at"], span["end"]).alias("at")))

    text = F.aggregate("secrets", start, cut, lambda done: F.concat(
        done["kept"], F.substring("text", done["at"] + 1, F.length("text"))))
    return found.withColumn("text", F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))).drop(
        "base", "secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document, as counts and spans."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(spelled("base"), 256).alias("base_sha256"),
                        spelled("secrets").alias("spans"))
