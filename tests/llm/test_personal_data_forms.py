"""Long secrets and European phone numbers; all values are made up for the tests."""

from __future__ import annotations

import re

from leadlens.llm.pseudonyms import pseudonymise

PHONES = ["+33 1 23 45 67 89", "06 12 34 56 78", "06.12.34.56.78", "+33 (0)1 23 45 67 89", "+49 30 1234567", "030 1234567", "0171/1234567", "(030) 1234567", "+49 171 1234567"]


def test_phone_numbers_in_pairs_and_undivided(spark):
    rows = spark.createDataFrame([(p, f"Call {p}, or write.") for p in PHONES], "phone string, text string")
    for phone, text in rows.select("phone", pseudonymise("text", "k")).collect():
        assert phone not in text
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"Call {phone}, or write.")


def test_long_secrets(spark):
    secret = "eyJhbGciOi.J9" * 60
    text = spark.createDataFrame([(f'token = "{secret}" end',)], "text string").select(pseudonymise("text", "k")).first()[0]
    assert "eyJ" not in text and re.fullmatch(r'token = "[0-9a-f]{%d}" end' % len(secret), text)
