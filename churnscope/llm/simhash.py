"""SimHash near-duplicate detection by meet-in-the-middle ball hashing.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it. Two fingerprints are linked when they differ in at
most ``MAX_BITS`` = 3 bits; linked documents form groups.

Every fingerprint emits the variants that lie half the radius away, and
fingerprints that meet in a variant are linked. All variants of a 64-bit word
would be about two thousand, so they are made in two steps that give the same
groups:

1. Two fingerprints with up to three different bits share all but two bits of
   one 32-bit half at least. Each half is emitted as it is and with each bit
   flipped (33 variants). Fingerprints that meet nobody are done.
2. Those that met complete the variant with the other half, one bit left open.
   Three different bits in one half (the other half equal) leave the lowest
   open and flip one above it, of the bits in which close fingerprints differ.

All that meet in a completed variant differ by at most 1 + 2 bits, so no list of
pairs is needed: groups grow in rounds, in each of which a group keeps two links
to others that it met.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.components import connected_components
from churnscope.llm.documents import keep_rows, read_documents, row_key, written
from churnscope.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
#: Shingles whose bits are unpacked at once (64 bytes each).
BIT_ROWS = 1 << 16


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one UTF-8 text as a signed 64-bit integer.

    A-Z is lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle counts as one shingle; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = min(words_per_shingle, len(words)) - 1
    spans = zip(starts[: len(words) - last].tolist(), ends[last:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in spans], dtype=">u8")
    set_bits = np.zeros(64, np.int64)
    for i in range(0, len(hashes), BIT_ROWS):
        part = hashes[i : i + BIT_ROWS].view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes)).view(">i8")[0])


def with_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint) of every row; ``key`` is the row key of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), words_per_shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.int64())], ["key", "fingerprint"])

    rows = docs.select(row_key().alias("key"), F.col("text").cast("binary").alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(run, f"key {key_type}, fingerprint bigint")


def _half(high: Column) -> Column:
    """The high or low 32 bits of ``fingerprint``."""
    return F.when(high, F.shiftrightunsigned("fingerprint", 32)).otherwise(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)))


def _meetings(prints: DataFrame) -> DataFrame:
    """Where fingerprints meet in half of their bits, as it is or with one bit
    flipped: fingerprint, variant (the half), exact (unflipped) and rest (the
    other half). Variants of the low half are below 2^32, those of the high half
    above."""
    flips = [0, *[1 << i for i in range(32)]]
    ways = [F.struct(F.lit(bool(h)).alias("high"), F.lit(b + (h << 32)).cast("bigint").alias("flip")) for h in (0, 1) for b in flips]
    keyed = prints.select("fingerprint", F.explode(F.array(*ways)).alias("w")).select(
        "fingerprint", _half(F.col("w.high")).bitwiseXOR(F.col("w.flip")).alias("variant")
    )
    of_high = F.col("variant") >= F.lit(1 << 32)
    same_variant = Window.partitionBy("variant")
    return (
        keyed.withColumn("half", _half(of_high))
        .select(
            "fingerprint",
            "variant",
            (F.col("variant").bitwiseAND(F.lit(0xFFFFFFFF)) == F.col("half")).alias("exact"),
            F.count(F.lit(1)).over(same_variant).alias("n"),
            (F.min("half").over(same_variant) != F.max("half").over(same_variant)).alias("mixed"),
        )
        # Where all have the same half, the unflipped variant shows it already.
        .where("n > 1 and (exact or mixed)")
        .select("fingerprint", "variant", "exact", _half(~of_high).alias("rest"))
    )


def _differ(*place: str | Column) -> Column:
    """True where fingerprints of several components share ``place``."""
    same = Window.partitionBy(*place)
    return F.min("component").over(same) != F.max("component").over(same)


def _linked(members: DataFrame, *place: str) -> DataFrame:
    """Links (a, b) between components whose fingerprints share a place: each to
    the smallest there, the smallest to the largest. Of its links a component
    keeps two, so a dense group makes no more rows than a sparse one."""
    same = Window.partitionBy(*place)
    met = members.select("component", F.min("component").over(same).alias("first"), F.max("component").over(same).alias("last"))
    other = F.when(F.col("component") == F.col("first"), F.col("last")).otherwise(F.col("first"))
    kept = met.where("first < last").groupBy("component").agg(F.min(other).alias("near"), F.max(other).alias("far"))
    return kept.select(F.col("component").alias("a"), F.explode(F.array("near", "far")).alias("b"))


def _neighbour_links(met: DataFrame) -> DataFrame:
    """Links of fingerprints that stand next to each other in the order of a
    half's other bits. They find no links of their own, but join most of a dense
    group, so the exact steps have few components left to bring together."""
    before = Window.partitionBy("variant").orderBy("rest", "fingerprint")
    pairs = met.select("component", "fingerprint", F.lag("component").over(before).alias("b"), F.lag("fingerprint").over(before).alias("last"))
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("last"))) <= MAX_BITS
    links = pairs.where(near & (F.col("component") != F.col("b"))).groupBy("component").agg(F.min("b").alias("near"), F.max("b").alias("far"))
    return links.select(F.col("component").alias("a"), F.explode(F.array("near", "far")).alias("b"))


def _one_bit_links(met: DataFrame) -> DataFrame:
    """Links where the other half differs in one bit at most: that bit is left
    open. Only bits of a byte are tried outside which somebody has the same."""
    left_open = [F.when(_differ("variant", F.col("rest").bitwiseAND(F.lit(0xFFFFFFFF ^ 255 << 8 * i))), F.lit(8 * i)) for i in range(4)]
    near = met.select("component", "variant", "rest", F.array_compact(F.array(*left_open)).alias("bytes")).where("size(bytes) > 0")
    bits = F.flatten(F.transform("bytes", lambda first: F.sequence(first, first + 7)))
    opened = near.select("component", "variant", "rest", F.explode(bits).alias("open"))
    closed = F.col("rest").bitwiseAND(F.expr("~shiftleft(1L, open)"))
    return _linked(opened.withColumn("closed", closed), "variant", "open", "closed")


def _sharing_all_but(parts: list[int], rows: DataFrame) -> DataFrame:
    """Rows (component, variant, rest) that can differ in three bits of the other half
    from another component with the same variant: three bits leave all but three
    ``parts`` untouched. ``bits`` are those in which the rows that share them differ."""
    masks = F.array(*[F.lit(sum(kept)).cast("bigint") for kept in combinations(parts, len(parts) - MAX_BITS)])
    masked = rows.select("component", "variant", "rest", F.explode(masks).alias("mask"))
    place = ("variant", "mask", F.col("rest").bitwiseAND(F.col("mask")))
    same = Window.partitionBy(*place)
    bits = F.bit_or("rest").over(same).bitwiseXOR(F.bit_and("rest").over(same))
    shared = masked.select("component", "variant", "rest", bits.alias("bits"), _differ(*place).alias("differ"))
    return shared.where((F.bit_count("bits") >= MAX_BITS) & F.col("differ")).groupBy("component", "variant", "rest").agg(F.bit_or("bits").alias("bits"))


def _three_bit_variants(met: DataFrame) -> DataFrame:
    """Fingerprints with an equal half and the other one completed: one bit left open
    and one above it flipped. Five wide parts leave few fingerprints to be compared by
    eight narrow ones; a dense group has many that share two wide parts by chance."""
    exact = met.where("exact").withColumn("differ", _differ("variant")).where("differ")
    wide = _sharing_all_but([0x7F, 0x7F << 7, 0x3F << 14, 0x3F << 20, 0x3F << 26], exact)
    near = _sharing_all_but([0xF << i for i in range(0, 32, 4)], wide)
    pairs = [(i, 1 << j, 1 << i | 1 << j) for i in range(32) for j in range(i + 1, 32)]
    ways = F.array(*[F.struct(F.lit(i).alias("open"), *[F.lit(n).cast("bigint").alias(c) for n, c in ((flip, "flip"), (both, "both"))]) for i, flip, both in pairs])
    differing = F.filter(ways, lambda way: F.col("bits").bitwiseAND(way["both"]) == way["both"])
    flipped = near.select("component", "variant", "rest", F.explode(differing).alias("w"))
    closed = F.col("rest").bitwiseXOR(F.col("w.flip")).bitwiseAND(F.expr("~shiftleft(1L, w.open)"))
    return flipped.select("component", "variant", F.col("w.open").alias("open"), closed.alias("closed"))


def _three_bit_links(met: DataFrame) -> DataFrame:
    """Links where one half is equal and the other differs in three bits."""
    return _linked(_three_bit_variants(met), "variant", "open", "closed")


def near_components(fingerprints: DataFrame) -> DataFrame:
    """(node, component) of every ``fingerprint`` that is linked to another by
    steps of at most three bits; the component is its smallest member.

    Components are linked and merged in rounds until no two of them meet. A
    component that can grow does so in every round, so few rounds are needed.
    """
    met = written(_meetings(fingerprints.select("fingerprint").distinct()), "simhash-meetings")
    alone = met.select(F.col("fingerprint").alias("node"), F.col("fingerprint").alias("component")).limit(0)
    links, found = alone.toDF("a", "b"), alone
    steps, idle = [_neighbour_links, _one_bit_links, _three_bit_links], 0
    while idle < 2:
        step = steps.pop(0)
        if step is not _neighbour_links:
            steps.append(step)
        labelled = met.join(found, F.col("fingerprint") == F.col("node"), "left").drop("node")
        fresh = written(step(labelled.withColumn("component", F.coalesce("component", "fingerprint"))), "simhash-links")
        if fresh.isEmpty():
            idle += 1
            continue
        links, idle = links.union(fresh), 0
        found = connected_components(links)
    return found


def near_groups(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(key, fingerprint, first_key) of every row of ``docs``; ``first_key``
    is the smallest row key of the row's group, smallest ``id`` first."""
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprints(docs, words_per_shingle).checkpoint()
    # Nulls sort first in structs; ids that are present come before missing ones.
    order = F.struct(F.col("key.id").isNull().alias("missing"), F.col("key").alias("key"))
    firsts = prints.groupBy("fingerprint").agg(F.min(order).alias("first"))
    roots = near_components(firsts)
    rooted = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first"))
    of_print = rooted.drop("first").join(smallest, "root").select("fingerprint", F.col("first.key").alias("first_key")).checkpoint()
    return prints.join(of_print, "fingerprint").select("key", "fingerprint", "first_key")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of every group, all columns kept."""
    keys = near_groups(docs).select(F.col("first_key").alias("key")).distinct()
    return keep_rows(docs, keys)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that can be reached over links of at most three bits. Null and
    blank texts have fingerprint zero and are linked like any other. Repeated
    rows each have a row in the result. A row without a doc_id belongs to the
    group of its text; component_id is null only if the whole group has none.
    """
    return near_groups(read_documents(spark, folder)).select(
        F.col("key.id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("first_key.id").alias("component_id"),
    )
