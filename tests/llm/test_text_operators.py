"""The text operators on small rows, against plain versions and with odd rows.

All texts here are made up for the tests, personal data included.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadlens.llm import bpe, licenses, packing, pages, pseudonyms, queries, quality, quotes, simhash, tokens, toxicity
from leadlens.llm.decontamination import contaminated, without_benchmark

ODD = [None, "", " \n\t ", "x", "x", "ß" * 5000, "word " * 3000, "A b C d E f\nA b C d E f"]
SCHEMA = "doc_id long, text string, score double, id string"


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Random sentences, some copied with one word changed."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeghilnorst", k=rng.randint(1, 8))) for _ in range(400)]
    made = [" ".join(rng.choices(words, k=rng.randint(25, 120))) for _ in range(60)]
    for text in made[:20]:
        copy = text.split()
        copy[rng.randrange(len(copy))] = "changed"
        made += [text, " ".join(copy)]
    return made


def table(spark, texts):
    """Documents with a repeated row, a null id and columns that clash with the operators' own."""
    rows = [(i, t, 1.0, "a") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[-1], (None, "no id", 2.0, "b")], SCHEMA)


def test_tokens_equal_the_library(spark, texts):
    definition = tokens.tokenizer_definition()
    library = Tokenizer.from_str(definition)
    odd = [*ODD, "It's <|endoftext|>x<|startoftext|>", "a\tb c", "ΑΣ. İI é", "aaaaaaa!!!!", "日本 12a3 😀", *texts]
    rows = spark.createDataFrame(list(enumerate(odd)), "i int, text string").select("i", tokens.token_count("text", definition).alias("n")).collect()
    assert {r.i: r.n for r in rows} == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(odd)}
    ids, bounds = bpe.ArrayBpe(definition).encode([t or "" for t in odd])
    for i, t in enumerate(odd):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(t or "", add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(spark, texts):
    docs = table(spark, [*texts, *ODD])
    packed = packing.pack_documents(docs, tokens.tokenizer_definition(), capacity=256).toPandas()
    assert len(packed) == len(packed.drop_duplicates(["sequence_id", "offset"]))
    for _, rows in packed.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *np.cumsum(rows.length)[:-1]]
        assert rows.length.sum() <= 256
    assert packed.sequence_id.nunique() <= 1.05 * packed.length.sum() / 256 + 1
    assert packing.pack_documents(docs.limit(0), tokens.tokenizer_definition()).count() == 0


def test_packing_equals_one_document_at_a_time():
    rng = random.Random(3)
    lengths = [rng.choice([1, 7, 30, 31, 50, 64, 99, 100]) for _ in range(500)]
    left: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(left) if room >= n]
        if fits:
            left[min(fits)[1]] -= n
        else:
            left.append(100 - n)
    runs = packing.plan_sequences({n: lengths.count(n) for n in set(lengths)}, 100)
    used = np.zeros(len(left), int)
    for length, _, n, first, offset in runs.tolist():
        assert (used[first : first + n] == offset).all()
        used[first : first + n] += length
    assert sorted(100 - used) == sorted(left)


def fingerprint(text: str | None) -> int:
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_brute_force(spark, texts):
    all_texts = [*ODD, *texts]
    got = {r.doc_id: r for r in simhash.near_duplicates(table(spark, all_texts)).collect() if r.doc_id is not None}
    prints = [fingerprint(t) for t in all_texts]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert [got[i].fingerprint for i in range(len(prints))] == [f"{p:016x}" for p in prints]
    assert [got[i].component_id for i in range(len(prints))] == group
    assert simhash.near_duplicates(table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 7])
@pytest.mark.parametrize("rows", [0, 10**6, 10**9, 10**12])
def test_segments_find_all_neighbours(distance, rows):
    parts = simhash.segments(distance, rows)
    assert len(parts) == 1 or min(width for _, width, _ in parts) >= rows.bit_length()
    assert sum(width for _, width, _ in parts) == 64
    assert sum(radius + 1 for *_, radius in parts) == distance + 1


def test_dense_groups_link_up(spark):
    fps = sorted({sum(1 << (5 * b) for b in range(10) if m >> b & 1) for m in range(1024)} | {1 << 63 | 0x7FFF << 40})
    rows = spark.createDataFrame([(f - (1 << 64) if f >> 63 else f,) for f in fps], "fp long")
    linked = simhash.link_fingerprints(rows, 4).collect()
    assert len({r.component for r in linked}) == 1 and len(linked) == 1023


def test_benchmark_passages(spark, texts):
    passage = texts[0].split()[:20]
    changed = [w if i % 6 else "other" for i, w in enumerate(passage)]
    benchmark = spark.createDataFrame([(7, " ".join(passage)), (8, None), (9, ""), (10, "too short")], "item_id long, text string")
    docs = table(spark, [*ODD, texts[30] + " " + " ".join(passage).upper(), texts[31] + " " + " ".join(changed) + " " + texts[32], texts[33], " ".join(passage[:9])])
    found = {(r.doc_id, r.item_id) for r in contaminated(docs, benchmark).collect()}
    n = len(ODD)
    assert found == {(n, 7), (n + 1, 7)}
    kept = without_benchmark(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert contaminated(docs, benchmark.limit(0)).count() == 0
    assert contaminated(docs.limit(0), benchmark).count() == 0


def test_license_notices(spark, texts):
    docs = table(spark, [*ODD, texts[0] + "\nReleased under the MIT License.", "LICENSED under\nCC BY-NC 4.0", "licensed to drive", texts[1] + " " + licenses.NOTICES[2][1] + " " + texts[2]])
    found = {(r.doc_id, r.license, r.excerpt[:12]) for r in licenses.scan_licenses(docs).collect()}
    n = len(ODD)
    assert found == {(n, "MIT", "Released und"), (n + 1, "CC-BY-NC-4.0", "LICENSED und"), (n + 3, "MIT", "Permission i")}


PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body><header>Site</header><nav><ul><li><a>Home</a><li><a>News</a></ul></nav>
<div class="ad">Buy</div>{open}<h1>Fish &amp; chips</h1><p>One
  <b>two</b>.<p>A much longer paragraph, so that this is the text of the page.<div class="cookie-notice">We use cookies</div><p>End.{close}
<div id="comments"><p>First!</p></div><form>Mail <input name=a></form><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(("open", "close"), [("<article>", "</article>"), ("<div>", "</div>")])
def test_page_text(open, close):
    want = "Fish & chips\n\nOne two.\n\nA much longer paragraph, so that this is the text of the page.\n\nEnd."
    assert pages.main_text(PAGE.format(open=open, close=close)) == want


def test_odd_pages():
    assert [pages.main_text(p) for p in (None, "", "<", "<p", "</div></div>", "<script>x", "plain &lt;text&gt;", "<p>" * 3000)] == ["", "", "<", "<p", "", "", "plain <text>", ""]


def test_quality_counts(spark, texts):
    repeated = " ".join(texts[0].split()[:12])
    rows = [*ODD, *texts[:10], f"{repeated} mid {repeated}\n{repeated}\n\n{repeated} # $"]
    docs = table(spark, rows)
    got = {r.doc_id: r for r in quality.assess_quality(docs, docs.where("doc_id BETWEEN 8 AND 15")).collect()}
    for i, text in enumerate(rows):
        words = re.findall("[^\x20\x09-\x0d]+", text or "")
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} if len(words) < 1000 else set(range(len(words)))
        lines = [x for x in (text or "").split("\n") if x.strip(" \t\n\v\f\r")]
        want = len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == want
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (got[i].kept and got[i].base_failed)
    assert quality.assess_quality(docs.limit(0), docs).count() == 0


def test_pseudonyms_keep_formats_and_links(spark):
    cards = ["4111111111111111", "5500005555555559", "4012 8888 8888 1881"]
    rows = [*ODD, *(f"pay {c} now" for c in cards), "again 4111111111111111.", "not valid: 4111111111111112, 999.1.1.1, 2023-02-30", "29.02.2024 and 10.1.2.3 and +1 (212) 555-0199 4111111111111111", "write a.b@c.example.com"]
    docs = table(spark, rows)
    got = {r.doc_id: r.text for r in pseudonyms.pseudonymise_documents(docs, "k").collect()}
    assert [got[i] for i in range(len(ODD))] == ODD
    n = len(ODD)
    found = [re.search(r"\d[\d ]+\d", got[n + i])[0] for i in range(4)]
    for old, new in zip(cards, found, strict=False):
        digits = [int(c) for c in reversed(new) if c != " "]
        assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
        assert old != new and [c == " " for c in old] == [c == " " for c in new]
    assert found[0] == found[3]
    assert got[n + 4] == rows[n + 4]
    assert re.fullmatch(r"\d\d\.\d\d\.\d{4} and \d+(\.\d+){3} and \+1 \(\d{3}\) \d{3}-\d{4} \d{16}", got[n + 5])
    assert "a.b" not in got[n + 6] and re.fullmatch(r"write \w+@\w+\.example", got[n + 6])


def test_permutation_is_one_to_one(spark):
    pairs = spark.range(21 * 13).select((F.col("id") % 21).alias("x"), (F.col("id") / 21).cast("int").alias("y"))
    mixed = pairs.select(pseudonyms.permute(F.col("x"), F.col("y"), F.lit(21), F.lit(13), F.lit("k")).alias("m"))
    assert mixed.distinct().count() == 21 * 13
    assert mixed.where("m.x BETWEEN 0 AND 20 AND m.y BETWEEN 0 AND 12").count() == 21 * 13


def test_replies_are_linked(spark):
    rows = [
        (1, 0, "a", "Hello there\nHow are you?"),
        (1, 1, "b", "Fine.\n\nOn Monday, a wrote:\n> Hello   THERE\n> How are you?"),
        (1, 2, "a", "> Fine.\n> > How are you?\nGood"),
        (1, 3, "b", "> never said"),
        (2, 0, "a", "> Fine."),
        (None, 0, "a", "> Fine."),
        (2, None, None, None),
    ]
    got = quotes.link_replies(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {(r.conv_id, r.turn, r.text, r.reply_to, tuple(r.quoted_turns or ())) for r in got} == {
        (1, 0, "Hello there\nHow are you?", None, ()),
        (1, 1, "Fine.", 0, (0,)),
        (1, 2, "Good", 1, (1, 0)),
        (1, 3, "> never said", None, ()),
        (2, 0, "> Fine.", None, ()),
        (None, 0, "> Fine.", None, ()),
        (2, None, "", None, ()),
    }


def test_nearest_examples_equal_a_full_scan():
    rng = np.random.default_rng(4)
    vectors = [(np.sort(rng.choice(40, rng.integers(1, 9), replace=False)), None) for _ in range(500)]
    vectors = [(t, rng.random(len(t)) + 0.1) for t, _ in vectors]
    dense = np.zeros((500, 40))
    for i, (t, w) in enumerate(vectors):
        dense[i, t] = w / np.linalg.norm(w)
    index = toxicity.BlockMaxIndex.build(vectors, [0] * 500, 40)
    for t, w in vectors[:60]:
        cosines = (dense[:, t] @ (w / np.linalg.norm(w))).round(9)
        want = np.lexsort((np.arange(500), -cosines))[:25]
        found, near = index.nearest(t, w, 25)
        assert found.tolist() == want.tolist() and np.allclose(near, cosines[want])


def test_toxicity_on_held_out_documents(spark, sf001):
    scores = queries.toxicity_scores(spark, sf001.replace("sf0.01", "sf0.1"))
    labels = spark.read.parquet(os.path.join(sf001.replace("sf0.01", "sf0.1"), "labels.parquet"))
    rows = scores.where("held_out").join(labels, "doc_id").select("predicted", "toxic").toPandas()
    assert (rows.predicted == rows.toxic).mean() > 0.96
    assert rows.toxic[rows.predicted == 1].mean() > 0.95


def test_toxicity_is_found_in_every_language(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    known = spark.read.parquet(os.path.join(folder, "labels.parquet")).join(spark.read.parquet(os.path.join(folder, "documents.parquet")), "doc_id")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(known.where("toxic = 1").select("doc_id", "lang"), "doc_id").toPandas()
    recall = rows.groupby("lang").predicted.mean()
    assert len(recall) == 4 and recall.min() > 0.75, recall


def test_few_toxicity_examples_keep_rare_words(spark):
    """Made-up words: one common and one rare pair mark the toxic texts."""
    rng = random.Random(8)
    words = [a + b for a in "bcdfghjklmnprst" for b in ("a", "e", "in", "or", "um", "ist")]
    plain = lambda: " ".join(rng.choices(words, k=30))
    marked = lambda a, b: f"{a} {plain()} {b}"
    rows = [(i, marked("vile", "foul") if i < 400 else marked("bah", "pfui") if i < 420 else plain(), int(i < 420)) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs, docs, max_examples=40)
    new = spark.createDataFrame([(marked("vile", "foul"),), (marked("pfui", "bah"),), (plain(),)], "text string")
    assert [r[0] >= 0.5 for r in new.select(model.score("text")["score"]).collect()] == [True, True, False]


def test_toxicity_without_labels(spark, texts):
    docs = table(spark, [*ODD, *texts[:3]])
    model = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    scores = {r[0] for r in docs.select(model.score("text")["score"]).collect()}
    assert scores == {0.05}


def test_word_hashes_stop_at_texts():
    words = next(licenses.hashed_words(pa.array(["Abc, É", None, "abc", "", "é"])))
    assert words.bounds.tolist() == [0, 2, 2, 3, 3, 4]
    assert words.hashes[0] == words.hashes[2] and words.hashes[1] == words.hashes[3]
