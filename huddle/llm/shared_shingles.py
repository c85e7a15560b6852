"""Near-duplicate documents by the share of word shingles they have in common, found with MinHash and odd sketches.

Texts with equal sets of shingles count as one. Bands of MinHash samples bring
together what may be similar. All samples of a text are also folded into a
bitmap of parities, its odd sketch: two sketches differ in the more bits the
less similar the texts are, which sorts out most chance meetings. What is left
is compared on the full sets.

Chains of texts whose sketches agree make up candidate groups, far fewer and
smaller than the corpus. Each is compared exactly, tile by tile, by multiplying
matrices that say which text holds which shingle. A comparison gives back only
as many links as it needs to join what belongs together, never all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import read_documents, stored
from huddle.llm.near_duplicates import components

#: MinHash bands and samples in each. Sets with a similarity of 0.8 share a band but for one pair in eighty million.
BANDS, SAMPLES = 46, 5
#: Bits of an odd sketch.
SKETCH = 512
#: Shingles whose samples are taken at a time, which bounds the memory for one text.
SAMPLED = 1024
#: Texts in a tile of a candidate group, on average; a pair of tiles is one unit of work.
TILE = 2048
#: Ids that are broadcast at most, to pick out the values of candidates before they are moved.
FEW = 2_000_000
#: Columns of a matrix that are multiplied at a time.
COLUMNS = 4096
MIX = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(2014)
SALTS, FACTORS = (_random.integers(0, 2**63, BANDS * SAMPLES).astype(np.uint64) * np.uint64(2) + np.uint64(1) for _ in range(2))


def shingles(text: bytes | None, words: int) -> np.ndarray:
    """Hashes of a UTF-8 text's distinct word shingles, sorted; A-Z count as lower case, and a text of fewer words is one shingle."""
    found = text.lower().split() if text else []
    if not found:
        return np.zeros(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, found)), ">u8").astype(np.uint64)
    number = len(found) - min(words, len(found)) + 1
    joined = np.zeros(number, np.uint64)
    for first in range(len(found) - number + 1):
        joined = (joined ^ hashes[first : first + number]) * MIX
        joined ^= joined >> np.uint64(31)
    return np.unique(joined)


def samples(members: np.ndarray) -> np.ndarray:
    """MinHash samples of a set: its least member in each of many random orders."""
    halves, salts, factors = (x.astype(np.uint32) for x in (members >> np.uint64(32), SALTS, FACTORS))  # 32 bits are enough to order a text's shingles, and faster
    least = np.full(len(salts), np.iinfo(np.uint32).max)
    for low in range(0, len(halves), SAMPLED):
        mixed = halves[low : low + SAMPLED, None] ^ salts
        mixed *= factors
        np.minimum(least, mixed.min(axis=0), out=least)
    return least.astype(np.uint64)


def odd_sketch(sampled: np.ndarray) -> bytes:
    """The parity of how many samples fall on each bit."""
    places = ((sampled ^ sampled >> np.uint64(29)) * MIX ^ SALTS) * MIX >> np.uint64(64 - SKETCH.bit_length() + 1)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=SKETCH) & 1).tobytes()


def most_different_bits(similarity: float) -> int:
    """How many bits of two sketches may differ at this similarity: the expected number and six standard deviations."""
    number = BANDS * SAMPLES
    left = math.exp(-4 * number * (1 - similarity) / SKETCH)
    spread = 4 * number * similarity * (1 - similarity) * left**2 + SKETCH / 4 * (1 - left**2)
    return math.ceil(SKETCH / 2 * (1 - left) + 6 * math.sqrt(spread))


def described(text: Column, words: int) -> Column:
    """Each text's number of distinct shingles, a digest of their set, its bands and its odd sketch."""

    @F.arrow_udf("n long, digest binary, bands array<long>, sketch binary")
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            members = shingles(text.as_py(), words)
            if not len(members):
                rows.append((0, None, [], None))
                continue
            sampled = samples(members)
            bands = np.zeros(BANDS, np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for part in sampled.reshape(BANDS, SAMPLES).T:
                bands = (bands ^ part) * MIX
                bands ^= bands >> np.uint64(31)
            rows.append((len(members), xxhash.xxh3_128_digest(members.tobytes()), bands.view(np.int64), odd_sketch(sampled)))
        return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()))] if rows else [pa.array([], t) for t in (pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary())], ["n", "digest", "bands", "sketch"])

    return of(text.cast("binary"))


def bitmaps(sketches: pa.Array) -> np.ndarray:
    """Sketches as rows of 64-bit numbers."""
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint64).reshape(-1, SKETCH // 64)


def different_bits(a: Column, b: Column) -> Column:
    """In how many bits two sketches differ."""

    @F.arrow_udf("int")
    def of(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.bitwise_count(bitmaps(a) ^ bitmaps(b)).sum(axis=1, dtype=np.int32))

    return of(a, b)


def similar(sets: list[np.ndarray], others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the ``sets`` (rows) share at least ``percent`` of all members with which of the ``others`` (columns)."""
    sizes = [np.array([len(x) for x in side], np.int64) for side in (sets, others)]
    members = [np.unique(np.concatenate(side)) for side in (sets, others)]
    common = np.intersect1d(*members, assume_unique=True)
    both = np.zeros((len(sets), len(others)))
    places = []
    for side, size in zip((sets, others), sizes):
        own, row = np.concatenate(side), np.repeat(np.arange(len(side)), size)
        column = np.minimum(np.searchsorted(common, own), max(0, len(common) - 1))
        held = common[column] == own if len(common) else np.zeros(len(own), bool)
        order = np.argsort(column[held], kind="stable")
        places.append((row[held][order], column[held][order]))
    for low in range(0, len(common), COLUMNS):
        parts = []
        for (row, column), side in zip(places, (sets, others)):
            within = slice(*np.searchsorted(column, (low, low + COLUMNS)))
            part = np.zeros((len(side), min(COLUMNS, len(common) - low)), np.float32)
            part[row[within], column[within] - low] = 1
            parts.append(part)
        both += parts[0] @ parts[1].T
    return 100 * both >= percent * (sizes[0][:, None] + sizes[1] - both)


def spanning(near: np.ndarray, start: int) -> list[tuple[int, int]]:
    """What a matrix of neighbours joins, each linked to the first of its group. Columns are numbered from ``start``; 0 if they are the rows themselves."""
    group = np.arange(start + near.shape[1])
    for i in np.flatnonzero(near.any(axis=1)):
        joined = np.unique(np.append(group[start + np.flatnonzero(near[i])], group[i]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    moved = np.flatnonzero(group != np.arange(len(group)))
    return list(zip(moved.tolist(), group[moved].tolist()))


def tiled_links(members: DataFrame, values: DataFrame, prepare: Callable[[pa.Array], Sequence], near: Callable[[Sequence, Sequence], np.ndarray]) -> DataFrame:
    """Links ``(a, b)`` that join everything near within each group of ``members``, given as ``id`` and ``group``.

    ``values`` holds a ``value`` for each ``id``. ``prepare`` turns those of a
    unit of work into what ``near`` compares, all of one side with all of the
    other. Small groups share units; large ones get one for each pair of tiles.
    """
    parts = members.groupBy("group").agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"))
    number = members.count()
    if number <= FEW:
        values = values.join(F.broadcast(members.select("id").distinct()), "id", "left_semi")
    small = F.col("parts") == 1
    tiled = members.join(parts, "group").withColumn("tile", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    tiled = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        F.when(small, F.pmod(F.xxhash64("group"), F.lit(-(-number // TILE) or 1))).alias("unit"), F.when(~small, F.col("group")).alias("large"),
        F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "group", "id",
    )

    def compare(unit: pa.Table) -> pa.Table:
        unit = unit.sort_by([("group", "ascending"), ("tile", "ascending"), ("id", "ascending")])
        ids, group, value = unit["id"].to_numpy(), unit["group"].to_numpy(), prepare(unit["value"].combine_chunks())
        pairs = []
        if unit["i"][0].as_py() != unit["j"][0].as_py():
            cut = int((unit["tile"].to_numpy() == unit["i"][0].as_py()).sum())
            pairs += spanning(near(value[:cut], value[cut:]), cut) if 0 < cut < len(value) else []
        else:
            starts = np.flatnonzero(np.diff(group, prepend=~group[0]))
            for low, high in zip(starts.tolist(), [*starts[1:].tolist(), len(group)]):
                pairs += [(low + a, low + b) for a, b in spanning(near(value[low:high], value[low:high]), 0)]
        found = ids[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table({"a": pa.array(found[:, 0], pa.int64()), "b": pa.array(found[:, 1], pa.int64())})

    return tiled.join(values, "id").groupBy("unit", "large", "i", "j").applyInArrow(compare, "a long, b long")


def similar_groups(documents: DataFrame, id: str = "doc_id", text: str = "text", words: int = 2, percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` and ``component_id``, the smallest id in the document's group, for every row.

    Two documents are linked when they share at least ``percent`` of the distinct
    shingles that either has; a group is what a chain of links joins. Null texts
    and texts without words are linked with nothing. Rows without an id are in no
    group. Repeated rows stay. Ids are whole numbers and should not repeat with
    different texts; where they do, each row goes by its own text. ``percent``
    must be 80 or more, since the bands would miss less similar pairs.
    """
    if percent < 80:
        raise ValueError("the bands find only texts that share 80 % of their shingles or more")
    texts = documents.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    own = stored(texts.select("id", described(F.col("text"), words).alias("of")).select("id", "of.*"), "shingles")
    sets = own.where("id IS NOT NULL AND n > 0").groupBy("digest").agg(F.min("id").alias("first"))
    one_each = own.join(sets, (own["digest"] == sets["digest"]) & (own["id"] == sets["first"]), "left_semi")
    sketches = stored(one_each.select("id", "sketch"), "sketches")
    banded = one_each.select("id", F.explode("bands").alias("band"))
    banded = stored(banded.join(banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1"), "band"), "bands")
    # In each band, the text that meets the most others is the likeliest to be what the others were copied from.
    meetings = banded.groupBy("id").agg(F.sum("size").alias("meetings"))
    centres = banded.join(meetings, "id").groupBy("band").agg(F.max_by("id", F.struct("meetings", "id")).alias("centre"))

    # Everything in a band is compared with its centre. Only bands that hold something else, most of them chance meetings, are then compared whole.
    allowed = most_different_bits(percent / 100)
    centred = stored(banded.join(centres, "band").select("band", "centre", "id"), "centred")
    sketch = lambda side: sketches.select(F.col("id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    pairs = centred.where("id != centre").select("centre", "id").distinct().join(sketch("id"), "id").join(sketch("centre"), "centre")
    pairs = stored(pairs.select("centre", "id", (different_bits(F.col("sketch_centre"), F.col("sketch_id")) <= allowed).alias("close")), "centre-pairs")
    mixed = centred.join(pairs.where("NOT close"), ["centre", "id"], "left_semi").select("band").distinct()
    unsettled = stored(centred.join(mixed, "band", "left_semi").select("id", F.col("band").alias("group")), "unsettled")
    links = pairs.where("close").select(F.col("centre").alias("a"), F.col("id").alias("b"))
    near = lambda a, b: np.concatenate([np.bitwise_count(part[:, None] ^ b).sum(axis=2, dtype=np.int32) for part in np.array_split(a, 1 + len(a) // 64)]) <= allowed
    candidates = components(links.union(tiled_links(unsettled, sketches.select("id", F.col("sketch").alias("value")), bitmaps, near)))
    members = stored(candidates.select(F.col("node").alias("id"), F.col("root").alias("group")).union(candidates.select("root", "root").distinct()), "candidates")
    sets_of = lambda texts: [shingles(text.as_py(), words) for text in texts]
    roots = components(tiled_links(members, texts.select("id", F.col("text").alias("value")), sets_of, lambda a, b: similar(a, b, percent)))
    named = sets.join(roots, sets["first"] == roots["node"], "left").select("digest", F.coalesce("root", "first").alias("component"))
    return own.join(named, "digest", "left").select("id", F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document among those that share 80 % of their two-word shingles, and whether it is the one to keep."""
    groups = similar_groups(read_documents(spark, folder))
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
