"""Bigram language model by deleted interpolation, counted and applied over the whole corpus.

A word's probability mixes its maximum-likelihood estimate after the word
before it with its smoothed overall frequency. How much the first counts for
depends on how often the context was seen: contexts fall into buckets by
frequency, and expectation-maximisation finds each bucket's weight on counts
from which the word that is being predicted has been deleted. After a word that
was never seen, only the overall frequency counts. Rounded estimates
serve to fit the weights; texts are scored in a second pass, from exact counts.

No table of n-grams is broadcast. Documents are packed into blocks of numbered
words. Each block sends the distinct n-grams it needs, with its own counts, to
ranges of their hashes, where the blocks' counts are added up and sent back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import id_fold, read_documents, stored

#: Tokens in a block and in a range, which bound the memory of a task.
BLOCK_TOKENS, RANGE_TOKENS = 1_000_000, 2_000_000
#: What a context says about a word is its estimate over the word's overall frequency, in steps of a sixteenth of an octave.
STEPS, LEAST, MOST = 16, -30, 60
CELLS = (MOST - LEAST) * STEPS + 2
BUCKETS = 48
END = b" "


class Numbers(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: bytes) -> int:
        self[word] = len(self)
        return self[word]


def encode_blocks(documents: DataFrame) -> DataFrame:
    """Documents with ``id``, ``text`` (binary) and ``training`` as blocks: numbered tokens, and a 64-bit hash for each distinct one.

    A-Z count as lower case, words end at ASCII white space, and every text has one end after its words.
    """
    fields = ["block", "ids", "training", "lengths", "tokens", "keys"]

    def row(block: int, ids: list, training: list, lengths: list, tokens: list, numbers: Numbers) -> pa.RecordBatch:
        keys = np.array([xxhash.xxh64_intdigest(word) for word in numbers], np.uint64)
        values = [pa.array([block]), pa.array([ids], pa.list_(pa.int64())), pa.array([training], pa.list_(pa.bool_())), pa.array([lengths], pa.list_(pa.int64()))]
        return pa.RecordBatch.from_arrays([*values, pa.array([planes(np.concatenate(tokens))]), pa.array([keys.tobytes()])], fields)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block, size, parts = TaskContext.get().partitionId() << 32, 0, ([], [], [], [], Numbers({END: 0}))
        for batch in batches:
            for id, text, training in zip(batch["id"].to_pylist(), batch["text"], batch["training"].to_pylist()):
                ids, flags, lengths, tokens, numbers = parts
                words = (text.as_py() or b"").lower().split()
                words.append(END)
                tokens.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                ids.append(id)
                flags.append(training)
                lengths.append(len(words))
                size += len(words)
                if size >= BLOCK_TOKENS:
                    yield row(block, *parts)
                    block, size, parts = block + 1, 0, ([], [], [], [], Numbers({END: 0}))
        if size:
            yield row(block, *parts)

    return documents.mapInArrow(encode, "block long, ids array<long>, training array<boolean>, lengths array<long>, tokens binary, keys binary")


def planes(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second ones and so on: the zeros of small numbers lie together and take little room when compressed."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def numbers(values: bytes, size: int) -> np.ndarray:
    """The ``size`` unsigned values, of 32 or 64 bits each, that ``planes`` has written."""
    found = np.frombuffer(values, np.uint8).reshape(-1, size).T if size else np.zeros((0, 4), np.uint8)
    return np.ascontiguousarray(found).view(np.uint32 if found.shape[1] == 4 else np.uint64).ravel()


class Block:
    """One block's tokens and distinct n-grams, in the order in which they are sent to the ranges."""

    def __init__(self, row: dict, ranges: int):
        self.ids, self.lengths = row["ids"], np.array(row["lengths"])
        self.tokens, keys = numbers(row["tokens"], self.lengths.sum()).view(np.int32), np.frombuffer(row["keys"], np.uint64)
        self.training = np.repeat(np.array(row["training"]), self.lengths)
        self.starts = np.cumsum(self.lengths) - self.lengths
        before = np.roll(self.tokens, 1)
        before[self.starts] = 0
        self.before = before
        pairs = (keys[before] * np.uint64(0x9E3779B97F4A7C15) ^ keys[self.tokens]) * np.uint64(0xC2B2AE3D27D4EB4F)
        pairs ^= pairs >> np.uint64(29)
        distinct, self.pair = np.unique(pairs, return_inverse=True)
        #: For words and pairs: the hash of each one, and which of them go to each range that gets any.
        self.sent = []
        for own in (keys, distinct):
            range_ = ((own & np.uint64(0xFFFFFFFF)) % np.uint64(ranges)).astype(np.int32)
            order = np.argsort(range_, kind="stable").astype(np.int32)
            used, first = np.unique(range_[order], return_index=True)
            self.sent.append((own, dict(zip(used.tolist(), np.split(order, first[1:])))))

    def counts(self) -> list[np.ndarray]:
        """How often each distinct word and pair occurs in this block's training documents."""
        return [np.bincount(x[self.training], minlength=len(part)) for x, (part, _) in zip((self.tokens, self.pair), self.sent)]


def add_up(asked: pa.Table) -> pa.Table:
    """Answers to the blocks that ask one range for n-grams of one order: the totals of all blocks' counts, in 64 bits where any needs them."""
    sizes = asked["size"].to_pylist()
    keys, counts = ([numbers(*x) for x in zip(asked[column].to_pylist(), sizes)] for column in ("keys", "counts"))
    _, which = np.unique(np.concatenate(keys), return_inverse=True)
    total = np.bincount(which, np.concatenate(counts))
    total = total.astype(np.uint32 if total.max() < 2**32 else np.uint64)
    answers = np.split(total[which], np.cumsum(sizes)[:-1])
    known = [int((total > 0).sum())] + [0] * (len(keys) - 1)
    return pa.table({"range": asked["range"], "order": asked["order"], "block": asked["block"], "counts": pa.array(map(planes, answers), pa.binary()), "known": pa.array(known, pa.int64())})


def corpus_counts(blocks: DataFrame, ranges: int) -> DataFrame:
    """For each block, range and n-gram order, the corpus-wide counts of what the block holds, and the number of different ones in the range."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row, ranges)
                for order, (counts, (part, own)) in enumerate(zip(block.counts(), block.sent), start=1):
                    columns = list(own), [order] * len(own), [row["block"]] * len(own), [planes(part[x]) for x in own.values()], [planes(counts[x].astype(np.uint32)) for x in own.values()], [len(x) for x in own.values()]
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, (pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.int64()))], ["range", "order", "block", "keys", "counts", "size"])

    asked = blocks.mapInArrow(ask, "range int, order int, block long, keys binary, counts binary, size long")
    return asked.groupBy("range", "order").applyInArrow(add_up, "range int, order int, block long, counts binary, known long")


def buckets(context: np.ndarray) -> np.ndarray:
    """The bucket of contexts that occur so often."""
    return np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64), BUCKETS - 1)


def cells(pair: np.ndarray, context: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The cell of each token: its context's frequency bucket and what the context says about the word."""
    with np.errstate(divide="ignore"):
        ratio = np.log2(pair / np.maximum(context, 1) / frequency)
    step = np.where(pair > 0, np.clip(np.rint((ratio - LEAST) * STEPS), 0, CELLS - 2) + 1, 0)
    return buckets(context) * CELLS + step.astype(np.int64)


def cell_ratios() -> np.ndarray:
    """The ratio that each step of a bucket stands for; the first is for pairs never seen."""
    return np.concatenate([[0.0], 2.0 ** (LEAST + np.arange(CELLS - 1) / STEPS)])


def fit_weights(histogram: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Each bucket's weight for the context's estimate, by expectation-maximisation on the tokens in each cell."""
    ratios, weights = cell_ratios(), np.full((BUCKETS, 1), 0.5)
    total = np.maximum(histogram.sum(axis=1, keepdims=True), 1)
    for _ in range(rounds):
        due = weights * ratios / (weights * ratios + 1 - weights)
        weights = np.clip((histogram * due).sum(axis=1, keepdims=True) / total, 1e-9, 1 - 1e-6)
    return weights


def probability(pair: np.ndarray, context: np.ndarray, count: np.ndarray, size: int, weights: np.ndarray) -> np.ndarray:
    """Each token's probability after the one before: how often both, the one before and the token itself occur, among ``size`` smoothed tokens."""
    weight = np.where(context > 0, weights[buckets(context)], 0)
    return weight * pair / np.maximum(context, 1) + (1 - weight) * (count + 1) / size


def score_texts(documents: DataFrame, training: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10-probabilities of all texts under a model of those where ``training`` holds.

    Gives ``id``, ``training``, ``n_tokens``, ``n_known`` (tokens that occur in
    training texts), ``train_tokens``, ``base_score`` (smoothed word frequencies
    alone) and ``score``. Null texts count as empty, and repeated rows each count.
    """
    spark = documents.sparkSession
    blocks = stored(encode_blocks(documents.select(F.col(id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))), "blocks")
    of_training = F.aggregate(F.zip_with("lengths", "training", lambda n, t: F.when(t, n).otherwise(0)), F.lit(0).cast("long"), lambda a, b: a + b)
    all_tokens, tokens = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)), F.sum(of_training)).first()
    tokens = tokens or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(all_tokens or 0) // RANGE_TOKENS))
    counts = stored(corpus_counts(blocks, ranges), "counts")
    words = counts.where("order = 1").agg(F.sum("known")).first()[0] or 0

    def looked_up(block: pa.Table, answers: pa.Table) -> tuple[Block, np.ndarray, np.ndarray, np.ndarray]:
        """A block, and for each of its tokens how often the word, the one before and both together occur in training texts."""
        own = Block(block.to_pylist()[0], ranges)
        found = [np.zeros(len(part), np.int64) for part, _ in own.sent]
        for r, order, values in zip(*(answers[c].to_pylist() for c in ("range", "order", "counts"))):
            at = own.sent[order - 1][1][r]
            found[order - 1][at] = numbers(values, len(at))
        return own, found[0][own.tokens], found[0][own.before], found[1][own.pair]

    def delete(block: pa.Table, answers: pa.Table) -> pa.Table:
        own, count, context, pair = looked_up(block, answers)
        t = own.training
        t &= context > 1  # A context that deletion leaves empty says nothing about how far to trust the others.
        deleted = np.bincount(cells(pair[t] - 1, context[t] - 1, count[t] / (tokens + words)), minlength=1)
        used = np.flatnonzero(deleted)
        return pa.table({"cell": pa.array(used, pa.int64()), "n": pa.array(deleted[used], pa.int64())})

    both = blocks.groupBy("block").cogroup(counts.groupBy("block"))
    histogram = np.zeros(BUCKETS * CELLS)
    deleted = both.applyInArrow(delete, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    histogram[deleted["cell"].to_numpy(np.int64)] = deleted["n"].to_numpy(float)
    weights = fit_weights(histogram.reshape(BUCKETS, CELLS)).ravel()

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        own, count, context, pair = looked_up(block, answers)
        size = tokens + words + 1
        sums = lambda values: pa.array(np.add.reduceat(values, own.starts))
        return pa.table({
            "id": pa.array(own.ids, pa.int64()), "training": block["training"].combine_chunks().flatten(), "n_tokens": pa.array(own.lengths),
            "n_known": sums((count > 0).astype(np.int64)), "base_score": sums(np.log10((count + 1) / size)), "score": sums(np.log10(probability(pair, context, count, size, weights))),
        })

    scored = both.applyInArrow(score, "id long, training boolean, n_tokens long, n_known long, base_score double, score double")
    return scored.select("id", "training", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10-probability under a model learned from six sevenths of them; ``held_out`` marks the others."""
    scores = score_texts(read_documents(spark, folder), id_fold("doc_id", 7) != 2)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
