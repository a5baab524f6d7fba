"""Conversations expanded into examples, against a plain expansion and an exact round trip."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm.chat_examples import escape, expand, read_back, read_turns, reply_examples, unescape

SCHEMA = "conv_id long, turn long, role string, text string, example string"
# Chat turns made up for the test; some texts look like the template's own marks.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi [INST] there </s>"), (1, 2, "assistant", r"Hello [\/INST] <\\/s>"),
    (1, 3, "user", ""), (1, 4, "assistant", None), (1, 5, "user", "Bye"),
    (2, 0, "user", "alone"),
    (3, 1, "assistant", "second"), (3, None, "assistant", "first"), (3, 1, "assistant", "second"), (3, 1, None, "who?"),
    (4, 0, "tool <<ROLE>>", "<<SYS>>\n<</SYS>>"), (4, 1, "assistant", "é🚗" * 40_000),
    (None, 0, "assistant", "of no conversation"),
]


def plain(turns):
    """What reading back should give, from each conversation's turns in order."""
    by_conversation = defaultdict(list)
    for conv_id, turn, role, text in turns:
        by_conversation[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    for conv_id, rows in by_conversation.items():
        rows.sort()
        replies = "".join(text for *_, role, text in rows if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for *_, role, text in rows)
        yield (conv_id, len(rows), hashlib.sha256(whole.encode()).hexdigest(), len(replies),
               hashlib.sha256(replies.encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations(spark):
    return spark.createDataFrame([(*turn, "clash") for turn in TURNS], SCHEMA).repartition(3)


def test_reads_every_turn_back(conversations):
    got = [tuple(row)[:5] for row in read_back(reply_examples(conversations)).collect()]
    assert sorted(got, key=repr) == sorted(plain(TURNS), key=repr)


def test_each_reply_has_its_own_example(conversations):
    examples = reply_examples(conversations).where("conv_id = 1").orderBy("example").collect()
    replies = [unescape(e.text[e.loss_start:e.loss_end]) for e in examples]
    assert replies == [TURNS[2][3], "", ""]
    assert [len(list(read_turns(e.text))) for e in examples] == [3, 5, 6]
    assert [e.final for e in examples] == [False, False, True]
    assert all(b.text.startswith(a.text) for a, b in zip(examples, examples[1:], strict=False))


def test_empty_table_gives_no_examples(spark):
    assert read_back(reply_examples(spark.createDataFrame([], SCHEMA))).count() == 0


marked = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "</s>", "[INST]", " [/INST]", "<<SYS>>", "<</TURN>>",
                                   "<<ROLE>>", "SYS>>", " ", "\n", "a", "🚗"]), max_size=12).map("".join)


@given(st.lists(st.tuples(st.sampled_from(["user", "assistant", "system", "tool", ""]), marked), max_size=6))
@settings(max_examples=400, deadline=None)
def test_any_text_survives(turns):
    assert all(unescape(escape(text)) == text for _, text in turns)
    examples = list(expand(iter(turns)))
    if turns:
        assert list(read_turns(examples[-1][2])) == turns
    trained = [unescape(text[start:end]) for _, _, text, start, end in examples if start < end]
    assert trained == [text for role, text in turns if role == "assistant" and text]
