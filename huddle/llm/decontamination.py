"""Benchmark decontamination with suffix arrays over the training texts.

Each batch of documents is a shard with its own array of sorted word suffixes.
Every suffix of every test item is looked up in it by binary search, which
gives all places where the item's next words occur. Places that follow on
from each other make up the longest verbatim matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import read_documents, stored

#: Consecutive words that count as a match; an item of fewer words must match whole.
WINDOW = 10
#: Bytes of test items that are broadcast at a time. More are searched for in several passes.
ITEM_BYTES = 32 << 20
#: Test suffixes that are compared together, which bounds a task's memory.
TOGETHER = 200_000
#: Occurrences in test items that are put together into matches at a time; a document's own stay together.
EXPANDED = 500_000
#: For UTF-8: digits, letters and all bytes beyond ASCII make words, with A-Z as a-z.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(WORD_BYTES).split() if text else []


@dataclass
class TestItems:
    """Test items as word numbers, ready to be searched for; equal words have equal numbers from 1 on."""

    __test__ = False

    ids: list[str]
    vocabulary: dict[bytes, int]
    #: By window length: the words of each different window, and where those it stands in begin and end in ``places``.
    windows: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    #: An item and a place in it for every window of every item, equal windows together.
    places: np.ndarray

    @classmethod
    def of(cls, items: list[tuple[object, bytes | None]], window: int) -> TestItems:
        vocabulary: dict[bytes, int] = {}
        found: dict[int, list] = {}
        for i, (_, text) in enumerate(items):
            words = [vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)]
            if words:
                size = min(window, len(words))
                rows = np.lib.stride_tricks.sliding_window_view(np.array(words, np.int32), size)
                found.setdefault(size, []).append((rows, np.full(len(rows), i), np.arange(len(rows))))
        windows, places, known = {}, [np.zeros((0, 2), np.int64)], 0
        for size, parts in found.items():
            rows, item, at = map(np.concatenate, zip(*parts))
            order = np.lexsort(rows.T)
            rows = rows[order]
            first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(axis=1)))
            windows[size] = (rows[first], known + first, known + np.append(first[1:], len(rows)))
            places.append(np.stack([item[order], at[order]], axis=1))
            known += len(rows)
        return cls(["" if i is None else str(i) for i, _ in items], vocabulary, windows, np.concatenate(places))


def spread(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of several ranges, one range after the other, and which range each is from."""
    number = ends - begins
    which = np.repeat(np.arange(len(number)), number)
    return np.arange(number.sum()) + (begins - np.cumsum(number) + number)[which], which


def suffix_array(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The starts in the order of the ``depth`` words that follow each; ``words`` has as many spare zeros at its end."""
    keys = [(words[starts + i].astype(np.int64) << 32) + (words[starts + i + 1] if i + 1 < depth else 0) for i in range(0, depth, 2)]
    return starts[np.lexsort(keys[::-1])]


def search(words: np.ndarray, array: np.ndarray, wanted: np.ndarray, after: bool) -> np.ndarray:
    """Binary search: where in the suffix array each wanted row of words would go, before or after equal ones."""
    low, high, columns = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(array)), np.arange(wanted.shape[1])
    while (open_ := low < high).any():
        middle = (low + high) // 2
        differs = words[array[np.minimum(middle, len(array) - 1)][:, None] + columns] - wanted
        sign = differs[np.arange(len(wanted)), (differs != 0).argmax(axis=1)]
        right = open_ & ((sign <= 0) if after else (sign < 0))
        low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
    return low


def occurrences(words: np.ndarray, items: TestItems) -> np.ndarray:
    """Every place where a test window occurs, in order: rows of (place, begin and end in the items' places, window length)."""
    none = np.zeros((0, 4), np.int64)
    if not items.windows:
        return none
    # A window can only begin where enough words in a row occur in the items at all; other suffixes are left out of the array.
    depth = max(items.windows)
    unknown = np.flatnonzero(words == 0)
    places = np.flatnonzero(words)
    places = places[unknown[np.searchsorted(unknown, places)] - places >= min(items.windows)]
    if not len(places):
        return none
    array, found = suffix_array(words, places, depth), [none]
    for size, (rows, begins, ends) in items.windows.items():
        for part in range(0, len(rows), TOGETHER):
            wanted = rows[part : part + TOGETHER]
            low, high = search(words, array, wanted, False), search(words, array, wanted, True)
            at, which = spread(low, high)
            found.append(np.stack([array[at], begins[part + which], ends[part + which], np.full(len(which), size)], axis=1))
    found = np.concatenate(found)
    return found[np.argsort(found[:, 0], kind="stable")]


def longest_matches(found: np.ndarray, items: TestItems) -> np.ndarray:
    """Rows of (start, item, start in the item, length): windows of one item that follow on from each other in both texts make one match."""
    member, which = spread(found[:, 1], found[:, 2])
    place, size = found[which, 0], found[which, 3]
    item, at = items.places[member].T
    order = np.lexsort((place, place - at, item))
    place, size, item, at = place[order], size[order], item[order], at[order]
    begins = np.ones(len(place), bool)
    begins[1:] = (np.diff(place) != 1) | (np.diff(at) != 1) | (np.diff(item) != 0)
    first = np.flatnonzero(begins)
    last = np.append(first[1:], len(place))[: len(first)] - 1
    rows = np.stack([place[first], item[first], at[first], place[last] + size[last] - place[first]], axis=1)
    return rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]


def matches(text: Column, items: TestItems, spark: SparkSession) -> Column:
    """For each text: ``n_words``, and ``matches``, its longest verbatim matches (``item``, ``item_start``, ``start``, ``length``, in words)."""
    shared = spark.sparkContext.broadcast(items)
    match = pa.struct([("item", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("length", pa.int64())])

    @F.arrow_udf("n_words long, matches array<struct<item: string, item_start: long, start: long, length: long>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = shared.value
        number = items.vocabulary.get
        for batch in batches:
            texts, ends = [], [0]
            for text in batch:
                found = words_of(text.as_py())
                texts.append(np.fromiter((number(w, 0) for w in found), np.int32, len(found)))
                texts.append(np.zeros(1, np.int32))
                ends.append(ends[-1] + len(found) + 1)
            ends = np.array(ends)
            rows = occurrences(np.concatenate([*texts, np.zeros(WINDOW + 2, np.int32)]), items)
            # Many items can share a passage that many documents hold, so only some documents' matches are made at a time.
            begins = np.searchsorted(rows[:, 0], ends)
            reached = np.append(0, np.cumsum(rows[:, 2] - rows[:, 1]))[begins]
            done = 0
            while done < len(batch):
                to = max(done + 1, int(np.searchsorted(reached, reached[done] + EXPANDED, "right")) - 1)
                start, item, at, length = longest_matches(rows[begins[done] : begins[to]], items).T
                document = np.searchsorted(ends, start, "right") - 1
                values = [np.array(items.ids, object)[item], at, start - ends[document], length]
                flat = pa.StructArray.from_arrays([pa.array(v, f.type) for v, f in zip(values, match)], fields=list(match))
                offsets = pa.array(np.searchsorted(document, np.arange(done, to + 1)), pa.int32())
                yield pa.StructArray.from_arrays([pa.array(np.diff(ends[done : to + 1]) - 1), pa.ListArray.from_arrays(offsets, flat)], names=["n_words", "matches"])
                done = to

    return find(text.cast("binary"))


def find_matches(documents: DataFrame, items: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW, item_bytes: int = ITEM_BYTES, column: str = "found") -> DataFrame:
    """The documents with a struct ``column`` of their words and longest matches with the test items.

    Null texts have no words. A column of the documents with that name is
    replaced. Items are broadcast in blocks of about ``item_bytes``, with one
    pass over the documents for each.
    """
    spark = documents.sparkSession
    items = items.select(F.col(item).alias("item"), F.col(item_text).cast("binary").alias("text"))
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // item_bytes)
    found = documents.drop(column)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        new = matches(F.col(text), TestItems.of([(r["item"], r["text"] and bytes(r["text"])) for r in rows], window), spark)
        if block:
            found = found.withColumn("__new", new).withColumn(column, F.struct(f"{column}.n_words", F.concat(f"{column}.matches", "__new.matches").alias("matches"))).drop("__new")
        else:
            found = found.withColumn(column, new)
        if blocks > 1:
            found = stored(found, "matches")
    return found


def drop_contaminated(documents: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents in which no test item occurs, with their columns as they are."""
    return find_matches(documents, items, column="__found", **options).where(F.size("__found.matches") == 0).drop("__found")


def summary(matches: Column) -> Column:
    """A struct of the words inside any match, the number of matched items, and the digest of their sorted ids."""
    items = F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item"])))
    stretches = F.array_sort(F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["length"]).alias("end"))))
    state = lambda hit, covered: F.struct(hit.alias("hit"), covered.alias("covered"))
    none = F.lit(0).cast("long")
    add = lambda s, m: state(s["hit"] + F.greatest(none, m["end"] - F.greatest(m["start"], s["covered"])), F.greatest(m["end"], s["covered"]))
    hit = F.aggregate(stretches, state(none, none), add, lambda s: s["hit"])
    return F.struct(hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in the benchmark items, and which items."""
    items = spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")
    found = find_matches(read_documents(spark, folder).select("doc_id", "text"), items)
    counted = found.select("doc_id", "found.n_words", summary(F.col("found.matches")).alias("s"))
    return counted.select("doc_id", "n_words", "s.*", (F.col("s.n_hit") > 0).alias("contaminated"))
