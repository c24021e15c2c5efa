"""Short license notices, and licenses whose notices differ in a word or two."""

from __future__ import annotations

import pyarrow as pa
import pytest

from leadlens.llm.licenses import NOTICES, Templates, scan_licenses


def test_short_notice_is_found_within_one_text():
    texts = ["(c) 2020 Us. ALL rights\nreserved.", "all rights", "reserved", "All rights reserved", None, "all rights are reserved"]
    assert [(row, name) for row, name, *_ in Templates.of(NOTICES).scan(pa.array(texts))] == [(0, "All rights reserved"), (3, "All rights reserved")]


@pytest.mark.parametrize(("name", "notice"), NOTICES)
def test_every_notice_names_its_own_license_only(name, notice):
    found = list(Templates.of(NOTICES).scan(pa.array([f"Some words before. {notice} And some words after it."])))
    assert [(license, share) for _, license, share, *_ in found] == [(name, 1.0)]


SHORT = {
    "SPDX-License-Identifier: MIT": "MIT",
    "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0-or-later",
    "# SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
    "It is available under the MIT License": "MIT",
    "Apache License 2.0": "Apache-2.0",
    "MIT License": "MIT",
    "Licensed under CC BY 3.0.": "CC-BY-3.0",
    "Photo: CC BY-NC-SA 2.5": "CC-BY-NC-SA-2.5",
}


def test_short_forms(spark):
    rows = [(i, f"Some words before.\n{text}\nAnd after.") for i, text in enumerate(SHORT)]
    docs = spark.createDataFrame([*rows, (99, "He studied at MIT. A license to drive, 2.0 litres."), (None, None)], "doc_id long, text string")
    assert {(r.doc_id, r.license) for r in scan_licenses(docs).collect()} == set(enumerate(SHORT.values()))
    assert scan_licenses(docs.limit(0)).count() == 0
