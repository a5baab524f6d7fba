"""The results per document, digests included, against plain Python on small written tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pytest

from forecourt.llm import decontamination, language, line_quality, personal_data, repeated_text, secrets

# Parts of made-up credentials, addresses and numbers; joined at random they make borders and near misses.
PARTS = {
    "secrets": ["password", "Secret", "TOKEN", "api_key", "apikey", "passwd", "=", ": ", " ", "'", '"', "hunter22", "ab.c", "AKIA",
                "Q7Q7Q7Q7", "ABCDEFGH12345678", "0123456789abcdef", "deadbeef", "é", "🚗", "\n", "ſecret", "toKen"],
    "personal": ["a.b", "@", "x.org", ".", "10.", "255", ".1", "300", "4111 1111 1111 1111", "4111111111111111", "2", "+", "1 ",
                 "(202) ", "555-0100", " ", "-", "é", "🚗", "\n", "0", "000", "٣"],
    "words": ["one", "two", "three", "One", " ", " ", " ", "\n", "\n", "\t", "#", "*|", "é", "🚗", " ", "a b c", "\r\n"],
}


def digest(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    made = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for parts in PARTS.values() for _ in range(150)]
    long_text = " ".join(rng.choices(["alpha", "beta", "gamma", "delta", "epsilon", "zeta"], k=400))
    return [*made, None, "", " ", *made[:5], long_text, long_text[300:900], f"é{long_text[:1500]}🚗{long_text[:700]}"]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en" if i % 3 else None, f"host{i % 2}") for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(
        os.path.join(folder, "documents.parquet"))
    items = [("i1", "one two three"), ("i2", texts[-3][500:620]), ("i10", "ALPHA"), ("i3", None)]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def spelled(spans):
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def passes_luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def found(kinds, text):
    """(kind, start, end) of all matches that pass their test, by kind and then start."""
    return [(kind, *m.span()) for kind, (pattern, test) in kinds.items()
            for m in re.finditer(pattern, text or "") if test(m)]


def compare_spans(rows, texts, kinds, order):
    for row in rows:
        base = sorted(found(kinds, texts[row.doc_id]), key=order)
        assert row.base_sha256 == digest(spelled(base)), (texts[row.doc_id], base, row.spans)
        assert tuple(row[f"n_{kind}"] for kind in kinds) == tuple(sum(s[0] == kind for s in base) for kind in kinds)
        assert {spelled([span]) for span in base} <= set(row.spans.split(","))
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))


def test_secrets(spark, data_dir, texts):
    names = "(?i:password|passwd|secret|token|api_?key)"
    kinds = {"assign": (re.compile(rf"(?a:{names})[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"), lambda m: len(m[1]) >= 6),
             "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
             "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24)}
    listed = list(kinds)
    compare_spans(secrets.document_secrets(spark, data_dir).collect(), texts, kinds, lambda s: (s[1], listed.index(s[0])))


def test_personal_data(spark, data_dir, texts):
    def digits(m):
        return re.sub("[^0-9]", "", m[0])

    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    listed = list(kinds)
    compare_spans(personal_data.document_personal_data(spark, data_dir).collect(), texts, kinds,
                  lambda s: (listed.index(s[0]), s[1]))


def test_quality(spark, data_dir, texts):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for row in line_quality.document_quality(spark, data_dir).collect():
        text = texts[row.doc_id] or ""
        words = word.findall(text)
        lines = [line for line in text.split("\n") if word.search(line)]
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        again = len({i + k for held in places.values() if len(held) > 1 for i in held for k in range(3)})
        failed = len(words) < 50 or 100 * again > 50 * len(words)
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
                                   len(lines) - len(set(lines)), again, failed), text
        assert not (failed and row.kept)


def test_repeats(spark, data_dir, texts):
    seen = set()
    rows = {row.doc_id: row for row in repeated_text.document_repeats(spark, data_dir).collect()}
    assert sorted(rows) == list(range(len(texts)))
    for doc_id, text in enumerate(texts):
        data, removed = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                removed.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        rest = bytes(b for i, b in enumerate(data) if i not in removed)
        assert tuple(rows[doc_id])[1:5] == (len(data), len(removed), sum(i - 1 not in removed for i in removed), digest(rest))


def test_benchmark_passages(spark, data_dir, texts):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    items = {row.item_id: words(row.text) for row in spark.read.parquet(f"{data_dir}/benchmark.parquet").collect()}
    for row in decontamination.contaminated_documents(spark, data_dir).collect():
        own, hit, ids = words(texts[row.doc_id]), set(), set()
        for item_id, held in items.items():
            n = min(10, len(held))
            for at in range(len(held) - n + 1) if n else ():
                for i in range(len(own) - n + 1):
                    if own[i:i + n] == held[at:at + n]:
                        hit.update(range(i, i + n))
                        ids.add(item_id)
        assert tuple(row)[1:6] == (len(own), len(hit), len(ids), digest(",".join(sorted(ids))), bool(hit)), texts[row.doc_id]


def test_languages(spark, data_dir, texts):
    rows = language.document_languages(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        has_letter = any(c.isalpha() for c in texts[row.doc_id] or "")
        assert row.lang_pred in ({"en", "und"} if has_letter else {"und"}) and 0 <= row.score <= 1
