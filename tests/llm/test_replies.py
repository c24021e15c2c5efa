"""Replies in random threads against a plain version; all messages are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from leadlens.llm import quotes

SCHEMA = "conv_id long, turn long, role string, text string"


def plain_replies(messages):
    """Each message without the lines it quotes from earlier ones, and the turns they come from."""
    split = lambda text: [(len(re.sub("[^>]", "", m)), " ".join(x[len(m) :].lower().split()), x) for x in text.split("\n") for m in [re.match(r"(?:[ \t]*(?:>[ \t]?)+)?", x)[0]]]
    wrote = defaultdict(list)
    for conv, turn, _, text in messages:
        for level, line, _ in split(text):
            if line and not level:
                wrote[conv, line].append(turn)
    for conv, turn, role, text in messages:
        kept, votes = [], defaultdict(Counter)
        for level, line, whole in split(text):
            source = max((t for t in wrote[conv, line] if t < turn), default=None) if level and line else None
            if source is None:
                kept.append(whole)
            else:
                votes[level][source] += 1
        quoted = {level: max(found, key=lambda t: (found[t], t)) for level, found in votes.items()}
        yield conv, turn, role, "\n".join(kept).strip(" \t\r\n"), quoted.get(1), tuple(quoted[k] for k in sorted(quoted))


def random_threads(rng):
    words = ["Thanks!", "yes", "No", "see below", ">>> print(1)", "a  note", "How are\tyou?", "ok", "", "Fine."]
    for conv in range(12):
        texts = []
        for turn in range(rng.randint(1, 30)):
            own = [rng.choice(words) + rng.choice(["", "", f" {rng.randint(1, 40)}"]) for _ in range(rng.randint(1, 4))]
            quoted = []
            for marks in (["> "] if texts and rng.random() < 0.7 else []) + (["> > ", ">>"] if texts and rng.random() < 0.3 else []):
                quoted += [marks + x for x in rng.choice(texts).split("\n")]
            texts.append("\n".join(own + quoted if rng.random() < 0.5 else quoted + own))
            yield conv, turn, rng.choice("ab"), texts[-1]


def test_random_threads(spark, monkeypatch):
    monkeypatch.setattr(quotes, "SPAN", 7)
    messages = list(random_threads(random.Random(4)))
    got = quotes.link_replies(spark.createDataFrame(messages, SCHEMA).repartition(5)).collect()
    assert {(*r[:5], tuple(r[5] or ())) for r in got} == set(plain_replies(messages)) and len(got) == len(messages)


def test_own_lines_stay(spark):
    text = "Try\n>>> print(1)\n> a note\nOn Monday, Ann wrote:\n> nothing known"
    rows = [(1, 0, "a", "Hello"), (1, 1, "b", text), (1, 2, "a", "Thanks!"), (1, 3, "b", "Thanks!"), (1, 4, "a", "On Monday, Ann wrote:\n\n> THANKS!\nBye")]
    got = {r.turn: r for r in quotes.link_replies(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].text == text and got[1].reply_to is None
    assert (got[4].text, got[4].reply_to) == ("Bye", 3)


def test_whole_conversations(spark, monkeypatch):
    monkeypatch.setattr(quotes, "PART", 2)
    rows = [(1, 2, "a", "> B\nC"), (1, 0, "a", "A"), (1, 1, "b", "> A\nB"), (2, 0, None, None), (None, 0, "a", "A"), (2, None, "a", "A"), (1, 1, "b", "> A\nB")]
    linked = quotes.link_replies(spark.createDataFrame(rows, SCHEMA))
    got = {(r.conv_id, r.part): [tuple(m) for m in r.messages] for r in quotes.conversations(linked).collect()}
    assert got == {(1, 0): [(0, "a", "A", None), (1, "b", "B", 0), (1, "b", "B", 0)], (1, 1): [(2, "a", "C", 1)], (2, 0): [(0, None, "", None)]}
    assert quotes.conversations(linked.limit(0)).count() == quotes.link_replies(spark.createDataFrame([], SCHEMA)).count() == 0
