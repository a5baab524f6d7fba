"""Alignment of two tokenizers against a byte-by-byte version."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from forecourt.llm import token_alignment

SCHEMA = "doc_id long, text string, digest string, n_docs string"
COPIED = "The same text, held by several documents."
TEXTS = ["Hello world", COPIED, "naïve café 🚗🚗 ünïcödé", None, "", " ", "  two  spaces\n\n\tand tabs  ", COPIED,
         "special <|endoftext|> and </s> <unk> <0x41>", "a▁b", "ends in a space ", "123 4567 8.90", COPIED,
         "x" * 3000, "long text " * 20_000, "\x00 zero", "中文字符と日本語"]


def byte_alphabet() -> dict[str, int]:
    """The letters that stand for the 256 bytes in byte-level vocabularies."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_alignment(texts):
    """Owner of every byte by either tokenizer, then links and groups from these."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_alphabet()
    found = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in zip(b, pieces, strict=True)]
        data = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != data or b"".join(b_bytes) != data:
            found.append(None)
            continue
        a_at = [i for i, token in enumerate(a_bytes) for _ in token]
        b_at = [i for i, token in enumerate(b_bytes) for _ in token]
        links = [(a[i], b[j]) for i, j in sorted(set(zip(a_at, b_at, strict=True)))]
        groups, start = [], 0
        for k in range(1, len(data) + 1):
            if k == len(data) or (a_at[k] != a_at[k - 1] and b_at[k] != b_at[k - 1]):
                groups.append(",".join(str(a[i]) for i in sorted(set(a_at[start:k]))) + "|"
                              + ",".join(str(b[j]) for j in sorted(set(b_at[start:k]))))
                start = k
        found.append((len(a), len(b), groups, links))
    held = Counter(pair for one in found if one for pair in set(one[3]))
    highest = Counter()
    for (a_id, _), n in held.items():
        highest[a_id] = max(highest[a_id], n)
    return [(0, 0, 0, 0, 0, 0, "") if one is None else
            (one[0], one[1], len(one[2]), len(one[3]), sum(held[p] == highest[p[0]] for p in one[3]),
             sum(held[p] for p in one[3]), hashlib.sha256(";".join(one[2]).encode()).hexdigest()) for one in found]


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20])
def test_matches_a_plain_alignment(spark, monkeypatch, frequent):
    """Also where most pairs and copies are too rare to be broadcast."""
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    ids = [*range(len(TEXTS) - 2), 4, 4]  # an id that repeats
    table = spark.createDataFrame([(i, text, "clash", "clash") for i, text in zip(ids, TEXTS, strict=True)], SCHEMA)
    got = sorted(map(tuple, token_alignment.align_documents(table.repartition(3)).collect()))
    assert got == sorted((i, *row) for i, row in zip(ids, plain_alignment(TEXTS), strict=True))


def test_empty_table(spark):
    assert token_alignment.align_documents(spark.createDataFrame([], SCHEMA)).count() == 0
