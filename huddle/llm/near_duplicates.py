"""Near-duplicate documents by SimHash, compared exactly in tiles.

Every text gets a 64-bit fingerprint in which similar texts differ in few bits.
Distinct fingerprints are laid out in tiles of equal population count. Two
fingerprints can't differ in fewer bits than their population counts do, so
only tiles whose counts lie within the radius are compared, each pair of tiles
with numpy exclusive-or and bit counts. Each comparison returns a spanning
forest of the links it found, and the groups are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import read_documents, stored
from huddle.session import checkpointed

#: Fingerprints in a tile at most, on average; a pair of tiles is one unit of work.
TILE = 16_384
#: Shingles whose bits are counted at a time, which bounds the memory for one text.
COUNTED = 65_536


def fingerprint(text: bytes | None, words: int, seed: int = 42) -> int:
    """SimHash of a UTF-8 text's word shingles; A-Z count as lower case, and a text without words gives 0.

    A text of fewer words is one shingle. Repeated shingles count each time.
    """
    found = text.lower().split() if text else []
    if not found:
        return 0
    joined = b" ".join(found)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    last = min(words, len(found)) - 1
    ends = np.append(blanks, len(joined))[last:].tolist()
    starts = np.insert(blanks + 1, 0, 0)[: len(ends)].tolist()
    digest, ones = xxhash.xxh64_digest, np.zeros(64, np.int64)
    for low in range(0, len(ends), COUNTED):
        part = b"".join([digest(joined[a:b], seed) for a, b in zip(starts[low : low + COUNTED], ends[low : low + COUNTED])])
        ones += np.unpackbits(np.frombuffer(part, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(ends)).tobytes(), "big")


def fingerprints(text: Column, words: int) -> Column:
    """The fingerprint of each text, as a signed long."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words) for t in texts], np.uint64).view(np.int64))

    return of(text.cast("binary"))


def spanning_links(bits: np.ndarray, radius: int, other: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(a, b)`` of links that join what lies within the radius; with ``other``, between the two tiles, whose positions follow on.

    Each joined fingerprint but the first of its group has one link, so a tile
    of near copies gives as many links as it has members, not their square.
    """
    start = 0 if other is None else len(bits)
    other = bits if other is None else other
    group = np.arange(start + len(other))
    step = max(1, (1 << 19) // max(1, len(other)))
    for low in range(0, len(bits), step):
        near = np.bitwise_count(bits[low : low + step, None] ^ other[None, :]) <= radius
        for i in np.flatnonzero(near.sum(axis=1) > (start == 0)):
            own, others = group[low + i], group[start + np.flatnonzero(near[i])]
            if (others != own).any():
                joined = np.unique(np.append(others, own))
                group[np.isin(group, joined)] = joined[0]
    moved = np.flatnonzero(group != np.arange(len(group)))
    return moved, group[moved]


def links(distinct: DataFrame, radius: int, tile: int = TILE) -> DataFrame:
    """Links ``(a, b)`` between the ``id`` values of distinct fingerprints ``bits``, enough to join all that lie within ``radius``.

    The driver receives the number of fingerprints for each of the 65 population counts.
    """
    counted = distinct.select("id", "bits", F.bit_count("bits").cast("int").alias("ones"))
    parts = {r["ones"]: -(-r["count"] // tile) for r in counted.groupBy("ones").count().collect()}
    first, total = {}, 0
    for ones in sorted(parts):
        first[ones], total = total, total + parts[ones]
    within = lambda ones: [q for q in parts if abs(q - ones) <= radius]
    layout = [(ones, first[ones], parts[ones], first[min(within(ones))], first[max(within(ones))] + parts[max(within(ones))] - 1) for ones in sorted(parts)]
    places = distinct.sparkSession.createDataFrame(layout, "ones int, first int, parts int, low int, high int")
    tiles = (
        counted.join(F.broadcast(places), "ones")
        .groupBy((F.col("first") + F.pmod(F.xxhash64("bits"), "parts")).cast("int").alias("tile"), "low", "high")
        .agg(F.collect_list(F.struct("id", "bits")).alias("members"))
    )
    pairs = tiles.withColumn("other", F.explode(F.sequence("low", "high"))).select(F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "members")

    def compare(pair: pa.Table) -> pa.Table:
        sides = [x.values for x in pair["members"].combine_chunks()]
        both = pair["i"][0].as_py() != pair["j"][0].as_py()
        ids = np.concatenate([x.field("id").to_numpy() for x in sides])
        bits = [x.field("bits").to_numpy().view(np.uint64) for x in sides]
        a, b = spanning_links(bits[0], radius, *bits[1:]) if len(sides) == 1 + both else ([], [])
        return pa.table({"a": pa.array(ids[a], pa.int64()), "b": pa.array(ids[b], pa.int64())})

    return pairs.groupBy("i", "j").applyInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest id that can be reached from each linked id, as ``(node, root)``; roots themselves have no row.

    Every round hangs the neighbours of each node on the smallest of them, until
    nothing changes. Each round's links are checkpointed.
    """
    edges = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node != root").distinct())
    before = None
    while (state := tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())) != before and state[0]:
        before = state
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.where("root > node").join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        smallest = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(smallest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        edges = checkpointed(smaller.union(smallest).distinct())
    return edges


def near_duplicate_groups(documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """``id``, ``bits`` (the fingerprint) and ``component_id``, the smallest id in the document's group, for every row.

    Documents belong to one group when a chain of fingerprints joins them, each
    within ``radius`` bits of the next. Null texts count as empty, and all texts
    without words have the fingerprint 0. Rows without an id are in no group.
    """
    own = stored(documents.select(F.col(id).cast("long").alias("id"), fingerprints(F.col(text), words).alias("bits")), "fingerprints")
    distinct = own.where("id IS NOT NULL").groupBy("bits").agg(F.min("id").alias("id"))
    roots = components(links(distinct, radius))
    named = distinct.join(roots, distinct["id"] == roots["node"], "left").select("bits", F.coalesce("root", "id").alias("component_id"))
    return own.join(named, "bits", "left").select("id", "bits", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def drop_near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 4, radius: int = 4) -> DataFrame:
    """The documents without near copies: of each group, the one with the smallest id.

    All columns stay as they are. Rows without an id are kept. Of rows that repeat an id, one is kept.
    """
    groups = near_duplicate_groups(documents, id, text, words, radius)
    dropped = groups.where("id != component_id").select(F.col("id").alias("dropped_id")).distinct()
    kept = documents.join(dropped, F.col(id).cast("long") == F.col("dropped_id"), "left_anti")
    repeated = groups.groupBy("id").count().where("id IS NOT NULL AND count > 1").limit(1).count()
    if not repeated:
        return kept
    return kept.where(F.col(id).isNotNull()).dropDuplicates([id]).unionByName(kept.where(F.col(id).isNull()))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by fingerprints of four-word shingles at most four bits apart."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
