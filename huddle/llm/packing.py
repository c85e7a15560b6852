"""Packing of tokenized documents into training sequences by length patterns.

A pattern is a handful of piece lengths that fill a sequence almost exactly.
Non-negative least squares finds how often to repeat each pattern so that
together they use up the histogram of piece lengths. Repeat counts are rounded
down to what the histogram holds, and best-fit decreasing packs the rest. The
driver sees only the histogram, of as many numbers as a sequence has places;
ranks among pieces of one length tell each piece its sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from huddle.llm.common import read_documents, stored, tokenizer_file
from huddle.llm.tokenizing import word_tokenizer

#: Second lengths tried with each first one when patterns are enumerated.
SECONDS = 24
#: Share of a sequence that a pattern may leave empty.
SLACK = 1 / 256
#: Pieces of one length that one task numbers, on average; lengths are split further below RANK_PARTS.
RANKED, RANK_PARTS = 100_000, 128


def token_pieces(documents: DataFrame, tokenizer: str, capacity: int, id: str = "doc_id", text: str = "text", end: int = 1, keep_ids: bool = False) -> DataFrame:
    """Every document's token ids with ``end`` after them, cut into pieces of ``capacity`` where they are longer.

    Gives ``id``, ``piece`` (from 0), ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` as
    little-endian unsigned 32-bit numbers. A null text counts as empty. The
    tokenizer must drop white space and case.
    """
    fields = ["id", "piece", "start", "length", "ids_crc32", "ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, closing = word_tokenizer(tokenizer), end.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for own, text in zip(batch["id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + closing
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    cut = ids[at : at + 4 * capacity]
                    rows.append((own, piece, at // 4, len(cut) // 4, zlib.crc32(cut), cut if keep_ids else None))
            types = (batch["id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else [[]] * 6, types)], fields)

    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    pieces = source.mapInArrow(cut, f"id {source.schema['id'].dataType.simpleString()}, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if keep_ids else pieces.drop("ids")


def patterns(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns that nearly fill a sequence: rows of positions in ``lengths`` (ascending), and how often each occurs.

    Each first length goes alone and with a spread of second ones, and the
    largest that still fits follows. Where these leave much room, as short
    pieces do, the first two are repeated as often as they fit.
    """
    first = np.arange(len(lengths))
    spread = np.unique(np.linspace(0, len(lengths) - 1, SECONDS).astype(int))
    a, b = (x.ravel() for x in np.meshgrid(first, spread))
    a, b, both = np.append(first, a), np.append(first, b), np.repeat([0, 1], [len(first), len(a)])
    size = lengths[a] + both * lengths[b]
    a, b, both, size = (x[size <= capacity] for x in (a, b, both, size))

    def filled(times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found, number, room = [a, b], [times, times * both], capacity - times * size
        for _ in range(2):
            largest = np.maximum(np.searchsorted(lengths, room, "right") - 1, 0)
            found.append(largest)
            number.append(room // lengths[largest])
            room = room - number[-1] * lengths[largest]
        return np.stack(found, axis=1), np.stack(number, axis=1), room <= capacity * SLACK

    once, repeated = filled(np.ones_like(a)), filled(capacity // size)
    short = ~once[2] & repeated[2]
    found, number = (np.concatenate([x[once[2]], y[short]]) for x, y in zip(once[:2], repeated[:2]))
    return found, number


def repeats(found: np.ndarray, number: np.ndarray, counts: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Non-negative repeat counts of the patterns that fit the histogram best in least squares, by multiplicative updates."""
    pattern, column = number.nonzero()
    at, times = found[pattern, column], number[pattern, column].astype(float)
    gather = lambda per_length: np.bincount(pattern, times * per_length[at], minlength=len(found))
    target, x = gather(counts.astype(float)), np.full(len(found), counts.sum() / max(1, number.sum()))
    for _ in range(rounds):
        used = np.bincount(at, times * x[pattern], minlength=len(counts))
        x *= target / np.maximum(gather(used), 1e-12)
    return x


def best_fit(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[list[int], int]]:
    """Best-fit decreasing over a histogram: contents of sequences and how many have them."""
    open_: dict[int, list[tuple[list[int], int]]] = {}
    room_at = np.zeros(capacity + 1, bool)
    done = []

    def put(inside: list[int], room: int, number: int) -> None:
        if room < lengths[0]:
            done.append((inside, number))
        else:
            open_.setdefault(room, []).append((inside, number))
            room_at[room] = True

    for length, left in zip(lengths[::-1].tolist(), counts[::-1].tolist()):
        while left:
            fits = room_at[length:].argmax() + length
            if not room_at[fits]:
                each = min(capacity // length, left)
                number = left // each
                put([length] * each, capacity - each * length, number)
                left -= each * number
                continue
            inside, number = open_[fits].pop()
            taken = min(number, left)
            if taken < number:
                open_[fits].append((inside, number - taken))
            room_at[fits] = bool(open_[fits])
            put([*inside, length], fits - length, taken)
            left -= taken
    return done + [x for groups in open_.values() for x in groups]


def packing_plan(histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Contents of the sequences, as piece lengths, with the number of sequences that have them; uses up the histogram exactly."""
    if not histogram:
        return []
    lengths = np.array(sorted(histogram))
    counts = np.array([histogram[x] for x in lengths.tolist()])
    found, number = patterns(lengths, capacity)
    fitted = np.floor(repeats(found, number, counts) + 1e-6).astype(np.int64)
    plan, left = [], counts.copy()
    for i in np.argsort(-fitted, kind="stable"):
        if not fitted[i]:
            break
        inside = np.repeat(found[i], number[i])
        own, times = np.unique(inside, return_counts=True)
        if most := min(int(fitted[i]), int((left[own] // times).min())):
            left[own] -= most * times
            plan.append((lengths[np.sort(inside)[::-1]].tolist(), most))
    if left.any():
        plan += best_fit(lengths[left > 0], left[left > 0], capacity)
    return plan


def placed(plan: list[tuple[list[int], int]], length: Column, rank: Column, spark: SparkSession) -> Column:
    """Sequence and offset of the piece with a given length and rank among those of its length (from 0)."""
    rows, sequence = [], 0
    for inside, number in plan:
        offsets = np.cumsum([0, *inside[:-1]]).tolist()
        rows += [(size, number, sequence, offset) for size, offset in zip(inside, offsets)]
        sequence += number
    size, number, sequence, offset = np.array(sorted(rows), np.int64).reshape(-1, 4).T
    before = np.cumsum(number) - number
    before -= before[np.searchsorted(size, size)] if len(size) else 0
    # Within 2**44 pieces of one length, length and rank make one sorted key.
    shared = spark.sparkContext.broadcast(((size << 44) + before, before, sequence, offset))

    @F.arrow_udf("sequence long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, before, sequence, offset = shared.value
        rank = rank.to_numpy()
        at = np.searchsorted(keys, (length.to_numpy() << 44) + rank, "right") - 1
        return pa.StructArray.from_arrays([pa.array(sequence[at] + rank - before[at]), pa.array(offset[at])], names=["sequence", "offset"])

    return place(length, rank)


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """The pieces, which have ``id``, ``piece``, ``length`` (1 to ``capacity``) and ``ids_crc32``, with ``sequence_id`` and ``offset``."""
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # Ranks are counted in parts of each length, so that a length that most pieces have is no single task's work.
    parts = max(RANK_PARTS, sum(histogram.values()) // RANKED)
    split = pieces.withColumn("part", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(parts)))
    sizes = split.groupBy("length", "part").count()
    before = sizes.select("length", "part", (F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("id", "piece", "ids_crc32")) - 1
    ranked = split.withColumn("within", within).join(before, ["length", "part"])
    found = ranked.withColumn("place", placed(packing_plan(histogram, capacity), F.col("length"), (F.col("within") + F.col("before")).cast("long"), pieces.sparkSession))
    return found.select(*pieces.columns, F.col("place.sequence").alias("sequence_id"), F.col("place.offset").alias("offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves, from packed pieces with ``ids``: ``sequence_id`` and its token ids as bytes."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda all_ids, piece: F.concat(all_ids, piece["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = 4096) -> DataFrame:
    """Where every piece of every document goes: one row per piece, with ``doc_id``."""
    pieces = stored(token_pieces(documents, tokenizer, capacity), "pieces")
    columns = ["piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return pack(pieces, capacity).select(F.col("id").alias("doc_id"), *columns)


def packed_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into sequences of at most 4096 tokens."""
    return pack_documents(read_documents(spark, folder), tokenizer or tokenizer_file("word_bpe_49k.json"))
