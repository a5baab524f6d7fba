"""Corpus operators against brute-force versions on small rows, odd ones included."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest

from forecourt.llm import (decontamination, language, line_quality, packing, personal_data, repeated_text, secrets,
                           similar_documents, toxicity, url_lists)
from forecourt.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, item_id string"


def invented_texts(seed: int = 5) -> list[str | None]:
    """Random texts with copies, near copies and shared passages, then odd ones."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "und", "Élan", "été", *("".join(rng.choices("abcdeimnorst", k=rng.randint(3, 9)))
                                                       for _ in range(300))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(20, 160))) for _ in range(24)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    for text in texts[:8]:
        words = text.split()
        words[rng.randrange(len(words))] = "edited"
        texts += [text, " ".join(words), f"{text[:60]}\n{passage}\n{text[60:]}"]
    return [*texts, None, "", " \n\t", "one", "Two words", "é" * 150, "ab" * 400, "x " * 300]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, "en", f"host{i % 2}", "clash") for i, text in enumerate(invented_texts())]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_packing_keeps_every_token_once(documents, rows, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    width = 64
    pieces = packing.pack_documents(documents, width=width).collect()
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for piece in pieces:
        by_document[piece.doc_id].append(piece)
        by_sequence[piece.sequence_id].append(piece)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        at = 0
        for piece in sorted(by_document[doc_id], key=lambda p: p.start):
            part = np.array(ids[at:at + piece.length], "<u4")
            assert (piece.start, piece.doc_tokens, piece.ids_crc32) == (at, len(ids), zlib.crc32(part.tobytes()))
            at += piece.length
        assert at == len(ids)
    for held in by_sequence.values():
        at = 0
        for piece in sorted(held, key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= width
    assert packing.pack_documents(no_documents).count() == 0


def test_cuts_are_the_cheapest_chain():
    rng = np.random.default_rng(3)
    for _ in range(50):
        cuts = np.concatenate([[0], np.cumsum(rng.integers(1, 6, 12))])
        costs = rng.integers(0, 9, len(cuts)).astype(float)
        best = [0.0] + [np.inf] * (len(cuts) - 1)
        for j in range(1, len(cuts)):
            best[j] = min(best[i] + 10 - (cuts[j] - cuts[i]) + costs[j] for i in range(j) if cuts[j] - cuts[i] <= 10)
        chain = packing.choose_cuts(cuts, costs, 10)
        paid = sum(10 - (b - a) + costs[list(cuts).index(b)] for a, b in zip(chain, chain[1:], strict=False))
        assert paid == min(best[i] for i in range(len(cuts)) if cuts[i] > cuts[-1] - 10)


def test_contamination_matches_a_plain_search(spark, documents, rows, no_documents):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [(1, rows[0][1][:150]), (2, rows[3][1]), (3, "ONE"), (4, None), (5, "!"), (6, "not in any text at all"),
             (2, "two words")]
    windows = defaultdict(set)
    for item_id, text in items:
        words = word.findall(lower(text))
        n = min(10, len(words))
        for i in range(len(words) - n + 1) if n else ():
            windows[tuple(words[i:i + n])].add(str(item_id))
    expected = {}
    for doc_id, text, *_ in rows:
        words, hit, found = word.findall(lower(text)), set(), set()
        for window, ids in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= ids
        expected[doc_id] = (len(words), len(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(documents, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected
    assert decontamination.contamination(no_documents, benchmark).count() == 0
    clean = decontamination.contamination(documents, benchmark.limit(0))
    assert clean.where("n_hit > 0").count() == 0 and clean.count() == len(rows)


def test_short_item_in_a_very_long_text(spark):
    long_text = "yes no maybe so " * 12_500
    documents = spark.createDataFrame([(1, long_text), (2, "no")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "yes"), ("b", "maybe so yes")], "item_id string, text string")
    found = {row.doc_id: row for row in decontamination.contamination(documents, items).collect()}
    assert (found[1].n_words, found[1].n_hit, found[1]["items"]) == (50_000, 12_500 + 2 * 12_499, ["a", "b"])
    assert found[2].n_hit == 0


def test_near_matches_ignore_word_order(spark):
    documents = spark.createDataFrame(
        [(1, "gamma x alpha y beta"), (2, "alpha " + "x " * 30 + "beta gamma"), (3, "alpha beta")],
        "doc_id long, text string")
    items = spark.createDataFrame([(7, "alpha beta gamma")], "item_id long, text string")
    found = decontamination.near_matches(decontamination.build_index(documents, items), within=6).collect()
    assert [tuple(row) for row in found] == [(1, 7, 0)]


def test_posting_lists_are_shuffled_once_for_near_matches(spark, monkeypatch):
    documents = spark.createDataFrame(
        [(1, "red green blue"), (2, "red x green"), (2, "y blue"), (3, "red " + "z " * 30 + "green blue"),
         (None, "red green blue"), (None, "lone"), (4, "lone red green"), (4, None), (5, "")],
        "doc_id long, text string")
    items = spark.createDataFrame([("a", "blue red green"), ("b", "lone"), ("c", "green red green")],
                                  "item_id string, text string")
    plans = []

    def noted(df, run=decontamination.materialize):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return run(df)

    monkeypatch.setattr(decontamination, "materialize", noted)
    # Without these, small tables are broadcast and a plan does not show yet what is shuffled once.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        index = decontamination.build_index(documents, items)
        found = {tuple(row) for row in decontamination.near_matches(index).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    # The rows of document 2 count as one text, and a document without an id has only matches of single words.
    assert found == {(1, "a", 0), (2, "a", 0), (None, "b", 0), (4, "b", 0), (1, "c", 0), (2, "c", 0), (4, "c", 1)}
    joins = [plan for plan in plans if "SortMergeJoin" in plan and "stretch" in plan]
    assert len(joins) == 1
    assert joins[0].count("ReusedExchange [doc_id") == 2
    assert joins[0].count("- Exchange hashpartitioning(doc_id") == 1


def test_edited_passages_are_near_matches(spark):
    rng = random.Random(6)
    passage = [f"w{i}" for i in range(50)]
    # No ten words in a row stay as they were.
    edited = ["changed" if i % 8 == 3 else word for i, word in enumerate(passage)]
    filler = " ".join(rng.choices("abcdefgh", k=200))
    texts = [" ".join(edited), f"{filler} {' '.join(passage)}", filler,
             " ".join(f"{word} {filler}" for word in passage)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(7, f"absent {' '.join(passage)}"), (8, "none of it")], "item_id long, text string")
    found = {r.doc_id: (r["items"], r["near_items"])
             for r in decontamination.contamination(documents, items, near=True).collect()}
    assert found == {0: ([], ["7"]), 1: (["7"], ["7"]), 2: ([], []), 3: ([], [])}


def test_repeated_text_matches_a_plain_scan(documents, rows, no_documents):
    seen, expected, n_spans = set(), {}, {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        removed = set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                removed |= set(range(i, i + 100))
            seen.add(data[i:i + 100])
        expected[doc_id] = bytes(b for i, b in enumerate(data) if i not in removed)
        n_spans[doc_id] = sum(i - 1 not in removed for i in removed)
    for batches in (1, 3):
        spans = repeated_text.repeated_spans(documents, batches)
        got = repeated_text.cut_spans(documents, spans).collect()
        assert {r.doc_id: bytes(r.kept) for r in got} == expected
        assert {r.doc_id: len(r.begins or ()) for r in got} == n_spans
    assert repeated_text.repeated_spans(no_documents).count() == 0


def test_lists_of_repeats_are_not_forced_into_a_broadcast(spark, documents, monkeypatch):
    plans = []
    for step in ("_stretches", "_strings"):
        def noted(joined, run=getattr(repeated_text, step)):
            plans.append(joined._jdf.queryExecution().toString())
            return run(joined)
        monkeypatch.setattr(repeated_text, step, noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cut = repeated_text.cut_spans(documents, repeated_text.repeated_spans(documents))
        plans.append(cut._jdf.queryExecution().toString())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [plan.count("SortMergeJoin") for plan in plans] == [1, 1, 1]


def test_similar_groups_match_all_pairs(documents, rows, no_documents):
    sets, group = {}, {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
        group[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    got = similar_documents.similar_groups(documents).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {d: (len(sets[d]), group[d]) for d in sets}
    assert len(set(group.values())) < len(group) - 8
    assert similar_documents.similar_groups(no_documents).count() == 0


def test_common_shingles_are_counted_over_all_documents(spark):
    texts = ["one two three four five"] * 9 + ["six seven eight nine ten"] * 4 + ["a b c d e", "f g h i j"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert sorted(similar_documents.frequent_shingles(documents).classes) == [2, 3]
    assert list(similar_documents.frequent_shingles(documents, most=1).classes) == [3]


def test_shingles_are_not_gathered_before_their_shuffle(spark):
    texts = ["one two three four five"] * 3 + ["one two three four five six", "two", None, ""]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    counts = similar_documents.shingle_counts(documents)
    assert sorted(row.n for row in counts.collect()) == [1, 1, 4]
    behind, _, before = counts._jdf.queryExecution().sparkPlan().toString().partition("Exchange")
    assert "HashAggregate" in behind
    assert "MapInArrow" in before
    assert "Aggregate" not in before


def test_crowds_of_similar_documents_are_not_compared_with_themselves(spark, monkeypatch):
    # Twelve near copies and two pairs of others, all with one line in common.
    line = "this line stands in every one of them"
    texts = [f"{line} " + " ".join(f"w{i}" for i in range(60)) + f" end{k}" for k in range(12)]
    texts += [f"{line} {word} {word}{k}" for k in range(2) for word in ("red", "blue")]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = dict.fromkeys(range(12), 0) | {12: 12, 13: 13, 14: 14, 15: 15}
    for k in range(12, 16):
        for other in range(12, k):
            a, b = ({tuple(t[i:i + 5]) for i in range(len(t) - 4)} for t in (texts[k].split(), texts[other].split()))
            if 100 * len(a & b) >= 75 * len(a | b):
                expected[k] = min(expected[k], expected[other])
    written = []

    def noted(df, run=similar_documents.materialize):
        written.append(run(df))
        return written[-1]

    monkeypatch.setattr(similar_documents, "materialize", noted)
    monkeypatch.setattr(similar_documents, "CROWD", 2)
    # No links before the crowds are compared, then all that a first comparison finds.
    for share in (100, similar_documents.FIRST_SHARE):
        monkeypatch.setattr(similar_documents, "FIRST_SHARE", share)
        got = similar_documents.similar_groups(documents).collect()
        assert {r.doc_id: r.component_id for r in got} == expected
    crowds = [df for df in written if "rest" in df.columns]
    assert len(crowds) == 2
    assert all(r.rest == (r.component != 0) for r in crowds[1].collect() if r.doc_id < 12)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80), (80, 80)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 80: 80, 90: 80}


def test_secrets_and_redaction(spark, no_documents):
    # Made-up credentials.
    rng = random.Random(1)
    texts = ["é password = 'hunter22' and", "token: ab", "key AKIA" + "Q7" * 10, "id " + "0123456789abcdef" * 2,
             "", None, *("".join(rng.choices(secrets.ENCODINGS["base62"], k=40)) for _ in range(60))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(documents).select("*", secrets.spelled("base").alias("b")).orderBy("doc_id").collect()
    assert [r.b for r in found[:6]] == ["assign:2:22", "", "access:4:28", "hex:3:35", "", ""]
    assert sum(bool(r.secrets) for r in found[6:]) > 45
    kept = [r.text for r in secrets.redact(secrets.find_secrets(documents)).orderBy("doc_id").collect()]
    assert kept[:2] == ["é [secret]' and", "token: ab"] and kept[4:6] == ["", None]
    assert secrets.find_secrets(no_documents).count() == 0


def test_values_behind_any_name_are_tested_by_themselves(spark):
    # Made-up keys.
    rng = random.Random(4)
    keys = ["".join(rng.choices(secrets.ENCODINGS["base62"], k=40)) for _ in range(60)]
    texts = [f"AWS_SECRET_ACCESS_KEY={key}" for key in keys[:30]] + [f"/get?sig={key}==&x=1" for key in keys[30:]]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = [r.text for r in secrets.redact(secrets.find_secrets(documents)).orderBy("doc_id").collect()]
    assert kept[:30].count("AWS_SECRET_ACCESS_KEY=[secret]") > 22
    assert kept[30:].count("/get?sig=[secret]&x=1") > 22
    short = ["".join(rng.choices(secrets.ENCODINGS["base62"], k=20)) for _ in range(2000)]
    without_digit = [key for key in short if key.isalpha()]
    assert sum(bool(secrets.candidates(key, [])) for key in without_digit) > 0.9 * len(without_digit) > 20


def test_quality_counts(documents, rows, no_documents):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        places = defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        again = {i + k for held in places.values() if len(held) > 1 for i in held for k in range(3)}
        return len(words), sum(map(len, words)), len(again)

    got = line_quality.text_measures(documents).collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_repeat_words) for r in got} == {
        r[0]: measure(r[1]) for r in rows}
    assert line_quality.text_measures(no_documents).count() == 0


def test_frequent_lines_go_and_depleted_documents_too(spark):
    rows = [(i, f"Menu {i} of all pages here\nown words of document number {'abcdefgh'[i]} follow", "a") for i in range(5)]
    rows += [(5, "menu 9 of all pages here", "a"), (6, "menu 9 of all pages here", "b"), (7, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in line_quality.remove_boilerplate(documents, limit=3).collect()}
    assert sorted(kept) == [0, 1, 2, 3, 4, 6, 7] and kept[6] == rows[6][1] and kept[7] is None
    assert kept[0] == "own words of document number a follow"


def test_clashing_columns_are_replaced_or_kept(spark):
    names = ["begins", "ends", "kept", "keys", "boilerplate_words"]
    documents = spark.createDataFrame([(i, "a line of words\nown text here", "h", *"12345") for i in range(3)],
                                      "doc_id long, text string, source string, " + " string, ".join(names) + " string")
    spans = repeated_text.repeated_spans(documents)
    assert repeated_text.cut_spans(documents, spans).select("kept", "keys").count() == 3
    rest = line_quality.remove_boilerplate(documents, limit=2, least_kept=0.0)
    assert rest.columns == documents.columns and {row["keys"] for row in rest.collect()} == {"4"}


def test_nothing_to_learn_from(spark, no_documents):
    texts = spark.createDataFrame([(1, "some text", None), (2, None, "en"), (3, "...", None)],
                                  "doc_id long, text string, lang string")
    model = language.fit(texts)
    assert [tuple(row)[3:] for row in language.identify(texts, model).orderBy("doc_id").collect()] == [
        ("und", 0.0, False), ("und", 0.0, True), ("und", 0.0, True)]
    assert language.identify(no_documents, language.fit(no_documents)).count() == 0
    chain = toxicity.fit(texts.where("false").selectExpr("text", "0 as insult", "1 as toxic"), ["insult", "toxic"])
    assert all(row.p_toxic < 1e-9 for row in toxicity.classify(texts, chain).collect())
    assert toxicity.classify(no_documents, chain).count() == 0


def test_languages_of_unseen_texts(spark, sf01):
    documents = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    model = language.fit(documents.where(~language.is_held_out()))
    found = language.identify(documents.where(language.is_held_out()), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !")], "doc_id long, text string")
    assert {(r.lang_pred, r.score, r.rejected) for r in language.identify(odd, model).collect()} == {
        ("und", 0.0, True)}


def test_unseen_language_is_rejected_beside_a_rare_label(spark):
    # Made-up languages, each with letters of its own; one has two labelled texts only.
    rng = random.Random(2)

    def write(letters, n_words):
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n_words))

    labelled = [(write(letters, 400), lang) for letters, lang, n in
                (("abcde", "a", 60), ("fghij", "b", 60), ("klmno", "rare", 2)) for _ in range(n)]
    model = language.fit(spark.createDataFrame(
        [(i, *row) for i, row in enumerate(labelled)], "doc_id long, text string, lang string"))
    unseen = [(write(letters, 400), known) for letters, known in
              (("abcde", "a"), ("fghij", "b"), ("klmno", "rare"), ("uvwxyz", None), ("pqrst", None)) for _ in range(5)]
    found = language.identify(spark.createDataFrame(unseen, "text string, known string"), model).collect()
    assert [r.rejected for r in found] == [r.known is None for r in found]
    assert all(r.lang_pred == r.known for r in found if r.known)


def test_chain_learns_from_earlier_categories():
    rng = np.random.default_rng(0)
    held = (rng.random((600, 4)) < 0.3).astype(float)
    labels = np.column_stack([held[:, 0], np.maximum(held[:, 0], held[:, 1])])
    chain = toxicity.train_chain(held, labels, ["first", "second"], list("abcd"))
    assert ((chain.predict(held) > 0.5) == labels).mean() > 0.99
    assert len(chain.weights[1]) == len(chain.weights[0]) + 1


def test_lists_hold_only_while_entries_are_active(spark):
    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    changes = spark.createDataFrame(
        [("bad", "Example.org", True, day(10)), ("bad", "example.org", False, day(100)),
         ("old", "example.org", True, day(5)), ("old", "example.org", False, day(5)), ("bad", None, True, day(1))],
        "list string, domain string, listed boolean, changed_at timestamp")
    captures = spark.createDataFrame(
        [("http://a.b.example.org:80/x", day(9)), ("http://a.b.example.org/x", day(10)), ("https://u@EXAMPLE.org", day(99)),
         ("http://example.org/", day(100)), ("http://notexample.org/", day(50)), (None, day(50)), ("http://example.org", None),
         ("http://example.org", dt.datetime(9999, 1, 1)), ("http://example.org", dt.datetime(1, 1, 2))],
        "url string, fetched_at timestamp")
    found = url_lists.judge(captures, changes).where("blocked").collect()
    assert sorted((r.fetched_at, r.lists) for r in found) == [(day(10), ["bad"]), (day(99), ["bad"])]
    assert url_lists.judge(captures, changes.limit(0)).where("blocked").count() == 0
    assert url_lists.judge(captures.limit(0), changes).count() == 0


def test_personal_data_patterns(spark, no_documents):
    # Made-up addresses and numbers; the card numbers are public test numbers.
    texts = ["é a.b@c.example.org_d@e.org", "at 10.0.0.255 or 300.1.1.1", "card 4111 1111 1111 1111, 4111111111111112",
             "call +1 (202) 555-0100 now", None, "", "@@ a@b"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(documents).select(
        "doc_id", personal_data.spelled("base").alias("b")).orderBy("doc_id").collect()
    assert [r.b for r in found] == ["email:2:19,email:19:27", "ip:3:13", "card:5:24", "phone:5:22", "", "", ""]
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_neighbouring_numbers_are_candidates_of_their_own():
    # Made-up phone numbers.
    def spans(text):
        return [text[c[0]:c[1]] for c in personal_data.candidates(text, [])]

    assert spans("202-555-0100 202-555-0101") == ["202-555-0100", "202-555-0101"]
    assert spans("call (202) 555-0100 (202) 555-0101 (202) 555-0102.") == [
        "(202) 555-0100", "(202) 555-0101", "(202) 555-0102"]
    assert spans("202-555-0100-77 or 12345678") == ["202-555-0100-77", "12345678"]


def test_reliable_labelers_outweigh_others():
    counts = {2 + 3 * 2 + 9 * 2: 500, 1 + 3 * 1 + 9 * 1: 500, 2 + 3 * 2 + 9 * 1: 60, 1 + 3 * 1 + 9 * 2: 60}
    truth = personal_data.estimate(counts)
    assert truth[2 + 3 * 2 + 9 * 1] > 0.9 and truth[1 + 3 * 1 + 9 * 2] < 0.1
