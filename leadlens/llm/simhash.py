"""SimHash fingerprints of word shingles, and groups of near-equal ones by multi-index hashing."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.components import connected_components
from leadlens.session import cut_lineage

BITS = 64
SALTS = 16
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
_WORD = re.compile(f"[^{SPACE}]+")
_SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_SHINGLES = 1 << 16  # hashes whose bits are counted at once


def fingerprint_of(text: str | None, shingle_words: int) -> int:
    """Bit i is set if it is set in over half of the shingles' 64-bit hashes; zero without words."""
    words = _WORD.findall((text or "").translate(_SMALL))
    if not words:
        return 0
    joined = " ".join(words).encode("utf-8", "surrogatepass")
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts = np.concatenate(([0], gaps + 1))
    n = max(1, len(words) - shingle_words + 1)
    ends = np.append(gaps, len(joined))[min(shingle_words, len(words)) - 1 :]
    view, digest = memoryview(joined), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(view[a:b], 42) for a, b in zip(starts[:n].tolist(), ends.tolist(), strict=True)), np.uint64, n)
    ones = sum(
        np.unpackbits(hashes[i : i + _SHINGLES].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        for i in range(0, n, _SHINGLES)
    )
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """64-bit fingerprint of each text's shingles of words between ASCII white space, as a signed long.

    ASCII capitals count as small letters.  A shorter text is one shingle; null, empty
    and blank texts have fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        found = np.fromiter((fingerprint_of(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return fingerprint(text)


def segments(max_distance: int, rows: int = 0) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment of a fingerprint, for a table of so many ``rows``.

    Two fingerprints within ``max_distance`` bits agree in some segment up to its radius,
    since the radii plus one add up to ``max_distance + 1``.  About two bits of distance
    fall to each segment, which keeps the balls small.  A large table takes fewer and longer
    segments, of about as many bits as its number of rows has, so that few strangers match.
    """
    n = max(1, min((max_distance + 2) // 2, BITS // max(1, rows.bit_length())))
    edges = [round(i * BITS / n) for i in range(n + 1)]
    spare, more = divmod(max_distance + 1 - n, n)
    return [(a, b - a, spare + (i < more)) for i, (a, b) in enumerate(zip(edges, edges[1:]))]


def _segment(i: int, value: Column) -> Column:
    """Number and value of a segment in one long."""
    return value * BITS + i


def ball(width: int, radius: int) -> list[int]:
    """All masks of at most ``radius`` bits among ``width``."""
    masks = {0}
    for _ in range(radius):
        masks |= {m | 1 << i for m in masks for i in range(width)}
    return sorted(masks)


def link_fingerprints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Components of distinct fingerprints linked at ``max_distance`` or fewer differing bits.

    ``fingerprints`` has one column ``fp`` without repeats.  Returns ``node`` and
    ``component`` for every fingerprint that has a link.

    First come links between neighbours in a few sorted orders, which join up dense
    groups with no more links than members.  Then each fingerprint looks up the small
    ball around each of its segments in a table of segments; matches inside one of the
    groups found before are dropped in the join, so a dense group is never paired out.
    """
    first = connected_components(_neighbour_links(fingerprints, max_distance))
    grouped = cut_lineage(
        fingerprints.join(first, F.col("fp") == F.col("node"), "left").select("fp", F.coalesce("component", "fp").alias("part"))
    )
    own, around = [], []
    for i, (at, width, radius) in enumerate(segments(max_distance, fingerprints.count())):
        value = F.shiftrightunsigned("fp", at).bitwiseAND(F.lit((1 << width) - 1))
        own.append(_segment(i, value))
        around += [_segment(i, value.bitwiseXOR(F.lit(mask))) for mask in ball(width, radius)]
    table = grouped.select(F.col("fp").alias("fp_2"), F.col("part").alias("part_2"), F.explode(F.array(*own)).alias("segment"))
    probe = grouped.select("fp", "part", F.explode(F.array(*around)).alias("segment_1"))
    near = (
        (F.col("part") < F.col("part_2"))
        & (F.bit_count(F.col("fp").bitwiseXOR(F.col("fp_2"))) <= max_distance)
        & (F.col("segment_1") == F.col("segment"))
    )
    found = probe.join(table, near).select("part", "part_2").distinct()
    return connected_components(found.union(first.select("node", "component")))


def _neighbour_links(fingerprints: DataFrame, max_distance: int, orders: int = 6) -> DataFrame:
    """Links between fingerprints that follow each other in sorted order, for several rotations of the bits.

    Neighbours across a partition's edge are passed over; the full search finds them.
    """
    turns = [round(i * BITS / orders) for i in range(orders)]
    turned = F.array(
        *(
            F.struct(F.lit(t).alias("turn"), F.shiftleft("fp", t).bitwiseOR(F.shiftrightunsigned("fp", BITS - t) if t else F.lit(0)).alias("turned"))
            for t in turns
        )
    )
    rows = fingerprints.select("fp", F.explode(turned).alias("o")).select("fp", "o.*")
    ordered = rows.repartitionByRange("turn", "turned").sortWithinPartitions("turn", "turned")

    def pairs(batches):
        for batch in batches:
            fp = np.asarray(batch["fp"])
            near = np.flatnonzero(np.bitwise_count((fp[1:] ^ fp[:-1]).view(np.uint64)) <= max_distance)
            yield pa.RecordBatch.from_arrays([pa.array(fp[near]), pa.array(fp[near + 1])], ["a", "b"])

    return ordered.select("fp").mapInArrow(pairs, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its ``fingerprint`` and ``component_id``, the smallest id reachable over near-equal fingerprints.

    Texts without words share fingerprint zero and are linked like any others.  Rows
    with a null id keep their row; they count in the links but never name a component
    unless all ids in it are null.
    """
    marked = cut_lineage(docs.select(F.col(id_column).alias("doc_id"), simhash(F.col(text_column), shingle_words).alias("fp")))
    smallest = cut_lineage(marked.groupBy("fp").agg(F.min("doc_id").alias("smallest")))
    linked = link_fingerprints(smallest.select("fp"), max_distance)
    parts = smallest.join(linked, F.col("fp") == F.col("node"), "left").withColumn("part", F.coalesce("component", "fp"))
    # a component's smallest id, back on each of its fingerprints
    named = parts.groupBy("part").agg(F.min("smallest").alias("component_id"))
    # a component with very many fingerprints gets its name in several tasks
    named = named.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = parts.select("fp", "part", F.pmod(F.xxhash64("fp"), F.lit(SALTS)).cast("int").alias("salt"))
    by_fp = cut_lineage(salted.join(named, ["part", "salt"]).select("fp", "component_id"))
    return marked.join(by_fp, "fp").select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
