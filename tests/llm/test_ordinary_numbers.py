"""Ordinary numbers stay, personal ones get the pseudonym of a plain version; all values are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from leadlens.llm.pseudonyms import ROUNDS, pseudonymise

ORDINARY = [
    "It cost 10,000,000 dollars, or 1 234 567 890 in all.", "Il a coûté 10 000 000 euros, puis 10 000 000 000 euros.",
    "Es kostete 12.345.678 Euro und +10 000 000 000 Euro mehr.", "Costó 1.234.567.890 euros; antes, 2 500 000.",
    "1990-1995-2000", "2003 2004 2005 2006", "1990 1991 1992", "version 10.4.1234.5678, v2.10.300", "build 2024.1001.2002",
    "scores 12-345-678", "pages 100-200-300", "ISBN 978-3-16-148410-0", "lat 48.8566, 2.3522", "1-800", "from 0,5 to 0.123 456 789",
]
PHONES = [
    "+1 (212) 555-0199", "212-555-0199", "(212) 555-0199", "212.555.0199", "+44 20 7946 0958", "020 7946 0958", "+33 1 23 45 67 89",
    "06 12 34 56 78", "+49 30 1234567", "030/1234567", "+34 912 345 678", "+34912345678",
]


def test_ordinary_numbers_stay(spark):
    rows = spark.createDataFrame([(t,) for t in ORDINARY], "text string")
    assert [r[0] for r in rows.select(pseudonymise("text", "k")).collect()] == ORDINARY


def permuted(digits: str, key: str) -> str:
    """A Feistel network over both halves of the digits."""
    key, half = f"{key}|{len(digits)}", len(digits) // 2
    sizes = [10**half, 10 ** (len(digits) - half)]
    parts = [int(digits[:half] or 0), int(digits[half:])]
    for i in range(1, ROUNDS + 1):
        side = 0 if i % 2 else 1
        shift = int(hashlib.sha256(f"{key}|{i}|{parts[1 - side]}".encode()).hexdigest()[:14], 16)
        parts[side] = (parts[side] + shift) % sizes[side]
    return (str(parts[0]).zfill(half) if half else "") + str(parts[1]).zfill(len(digits) - half)


def refilled(pattern: str, digits: str) -> str:
    rest = iter(digits)
    return re.sub(r"\d", lambda _: next(rest), pattern)


def check_digit(body: str) -> str:
    doubled = [sum(divmod(2 * int(c), 10)) if i % 2 == 0 else int(c) for i, c in enumerate(reversed(body))]
    return str(-sum(doubled) % 10)


@pytest.mark.parametrize("text", ["Call {}, please.", "{}", "Tel.: {}"])
def test_phones_equal_a_plain_version(spark, text):
    rows = spark.createDataFrame([(p, text.format(p)) for p in PHONES], "phone string, text string")
    for phone, got in rows.select("phone", pseudonymise("text", "k")).collect():
        country = (re.match(r"\+\d{1,3}(?=[ .(-])", phone) or [""])[0]
        rest = phone[len(country) :]
        assert got == text.format(country + refilled(rest, permuted(re.sub(r"\D", "", rest), "k|phone")))


def test_cards_equal_a_plain_version(spark):
    rng = random.Random(1)
    bodies = ["".join(rng.choices("0123456789", k=15)) for _ in range(50)]
    cards = [b + check_digit(b) for b in bodies]
    rows = spark.createDataFrame([(c, f"Card {c[:4]} {c[4:8]} {c[8:12]} {c[12:]}.") for c in cards], "card string, text string")
    for card, got in rows.select("card", pseudonymise("text", "k")).collect():
        body = permuted(card[:-1], "k|card")
        assert re.sub(r"\D", "", got) == body + check_digit(body)
