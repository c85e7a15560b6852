"""Alignment of two tokenizers' tokens on the same texts, with corpus-wide counts of the token pairs that meet.

Both tokenizers cut the same bytes, so their tokens are intervals. Sorted by
start, with a running maximum of their ends, they fall into groups: a new one
opens where a start reaches that maximum. Inside a group every start opens one
further overlap between a token of each side, which makes the links.

How many documents hold a pair is counted over the whole corpus. Documents are
packed into blocks that list each pair once, so that a pair which nearly every
document holds costs one row for a block and not one for a document.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import read_documents, stored, tokenizer_file
from huddle.llm.tokenizing import load_tokenizer

#: Bytes of text in a block at least, unless its part of the table ends before; bounds a task's memory.
BLOCK_BYTES = 6_000_000
#: Texts that go through one tokenizer before they go through the other: the tables of both don't fit in a processor's cache.
TOGETHER = 64
#: How byte-level tokenizers cut a text before they merge bytes.
STRETCHES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are left to the tokenizer's own library, as the faster one may give up on endless runs of white space.
LONGEST = 500_000
BLOCK_SCHEMA = (
    "block long, ids array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups array<string>, "
    "held array<long>, which binary, times binary, pairs array<long>, documents array<long>"
)


def align(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group of each token and the links, from the byte lengths of the tokens that two tokenizers cut one text into.

    Gives the groups of the A tokens and of the B tokens, numbered from 0, and
    for each overlap the places of its A token and its B token. Both sides must
    hold the same bytes, at least one, and no token may be empty.
    """
    start = np.concatenate([np.cumsum(a) - a, np.cumsum(b) - b])
    end = start + np.concatenate([a, b])
    order = np.lexsort((start,))
    start, reached = start[order], np.maximum.accumulate(end[order])
    group = np.zeros(len(order), np.int64)
    group[order[1:]] = np.cumsum(start[1:] >= reached[:-1])
    of_a = order < len(a)
    opens = np.append(start[1:] > start[:-1], True)  # The last of those that start together: by then both sides have moved on.
    return group[: len(a)], group[len(a) :], (np.cumsum(of_a) - 1)[opens], (np.cumsum(~of_a) - 1)[opens]


class Vocabulary:
    """The bytes of a tokenizer's tokens by id, and their lengths."""

    def __init__(self, tokens: list[bytes]):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens], np.int64)


def byte_letters() -> dict[str, int]:
    """The letter with which byte-level vocabularies write each byte: printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


@cache
def byte_encoder(path: str) -> tuple[Callable[[str], list[int]], Vocabulary]:
    """A function that gives a text's ids by a byte-level tokenizer file, and its vocabulary; both are kept from task to task.

    Strings of special tokens inside a text are plain text. Where ids follow the
    order of merges, as they do in most such files, a faster library with equal
    results does the work.
    """
    letters, tokenizer = byte_letters(), load_tokenizer(path)
    tokenizer.encode_special_tokens = True
    words = tokenizer.get_vocab()
    tokens = [b""] * (1 + max(words.values()))
    for word, i in words.items():
        tokens[i] = bytes(letters[c] for c in word) if all(c in letters for c in word) else word.encode()
    whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    merged = [words["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in parts["model"]["merges"]]
    cut = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or merged != list(range(256, 256 + len(merged))):
        return whole, Vocabulary(tokens)
    import tiktoken

    fast = tiktoken.Encoding("merges", pat_str=STRETCHES, mergeable_ranks={t: i for i, t in enumerate(tokens[: 256 + len(merged)])}, special_tokens={})
    return lambda text: whole(text) if len(text) > LONGEST else fast.encode_ordinary(text), Vocabulary(tokens)


@cache
def piece_model(path: str):
    """A model of pieces and its vocabulary: a piece's mark for a blank counts as one, and byte pieces as their byte."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return model, Vocabulary(pieces)


def written_groups(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray) -> bytes:
    """The groups as text: ``a1,a2|b1;a3|b2,b3`` with decimal ids in order."""
    side = np.concatenate([2 * group_a, 2 * group_b + 1])
    order = np.argsort(side, kind="stable")
    ids, side = np.concatenate([a, b])[order], side[order]
    letters = decimals(1 << int(ids.max()).bit_length())[ids]
    ends = np.flatnonzero(side[1:] != side[:-1])
    letters[ends, -1] = np.where(side[ends] & 1, ord(";"), ord("|"))
    return letters.tobytes().translate(None, b"\0")[:-1]


@cache
def decimals(size: int) -> np.ndarray:
    """The digits of 0 to ``size`` - 1 and a comma, one row each, filled with zero bytes."""
    digits = len(str(size - 1))
    return np.column_stack([np.arange(size).astype(f"S{digits}").view(np.uint8).reshape(size, digits), np.full(size, ord(","), np.uint8)])


class Block:
    """Aligned documents whose token pairs are listed together."""

    def __init__(self, number: int):
        self.number, self.bytes = number, 0
        self.rows: list[tuple] = []
        self.pairs: list[np.ndarray] = [np.zeros(0, np.int64)]
        self.times: list[np.ndarray] = [np.zeros(0, np.int64)]

    def add(self, id: int | None, text: str | None, a: list[int], b: list[int], vocabulary: Vocabulary, pieces: Vocabulary) -> None:
        whole = (" " + (text or "")).encode()
        self.bytes += len(whole)
        a = np.array(a, np.int64)
        # Byte-level tokens never change a text; they could only leave something out. Pieces may write another text.
        if not text or vocabulary.lengths[a].sum() != len(whole) or b"".join(map(pieces.tokens.__getitem__, b)) != whole:
            self.rows.append((id, 0, 0, 0, 0, "", 0))
            return
        b = np.array(b, np.int64)
        group_a, group_b, link_a, link_b = align(vocabulary.lengths[a], pieces.lengths[b])
        pairs, times = np.unique(a[link_a] << 32 | b[link_b], return_counts=True)
        digest = hashlib.sha256(written_groups(a, b, group_a, group_b)).hexdigest()
        self.rows.append((id, len(a), len(b), int(group_a[-1]) + 1, len(link_a), digest, len(pairs)))
        self.pairs.append(pairs)
        self.times.append(times)

    def row(self) -> pa.RecordBatch:
        pairs, which, documents = np.unique(np.concatenate(self.pairs), return_inverse=True, return_counts=True)
        lists = [[values] for values in zip(*self.rows)]
        binary = [[x.astype(np.uint32).tobytes()] for x in (which, np.concatenate(self.times))]
        types = [pa.int64(), *[pa.list_(pa.int64())] * 5, pa.list_(pa.string()), pa.list_(pa.int64()), pa.binary(), pa.binary(), *[pa.list_(pa.int64())] * 2]
        names = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip([[self.number], *lists, *binary, [pairs], [documents]], types)], names)


def aligned_blocks(documents: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Documents with ``id`` and ``text``, aligned and packed into blocks; each block lists its distinct token pairs with the number of its documents that hold them."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        (encode, vocabulary), (model, piece_vocabulary) = byte_encoder(tokenizer), piece_model(pieces)
        block = Block(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in (batch.slice(low, TOGETHER) for low in range(0, len(batch), TOGETHER)):
                texts = part["text"].to_pylist()
                a = [encode(" " + text) if text else [] for text in texts]
                b = [model.encode(text) if text else [] for text in texts]
                for row in zip(part["id"].to_pylist(), texts, a, b):
                    block.add(*row, vocabulary, piece_vocabulary)
                    if block.bytes >= BLOCK_BYTES:
                        yield block.row()
                        block = Block(block.number + 1)
        if block.rows:
            yield block.row()

    return documents.mapInArrow(pack, BLOCK_SCHEMA)


def align_documents(documents: DataFrame, tokenizer: str, pieces: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """How the tokens of a byte-level ``tokenizer`` file (A) and of a model of ``pieces`` (B) lie on each text, after a leading blank.

    One row for each document: ``id``, ``n_a`` and ``n_b`` tokens, ``n_groups``
    (the smallest stretches that both sides cut alike), ``n_links`` (overlapping
    pairs of tokens), ``groups_sha256`` (of the ids by group), ``count_sum`` (for
    each link, the number of documents in the corpus that hold its pair of ids,
    added up) and ``n_best`` (links whose pair is the most frequent one of its A id).

    Null and empty texts have no tokens, and so do texts that a tokenizer
    doesn't give back byte for byte. Repeated rows stay and each count.
    """
    blocks = stored(aligned_blocks(documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")), tokenizer, pieces), "aligned")
    listed = blocks.select(F.col("block").alias("of"), F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "pair")).select("of", "place", "pair.*")
    counts = stored(listed.groupBy("pairs").agg(F.sum("documents").alias("count")), "pair-counts")
    side = F.shiftright("pairs", 32)
    most = counts.groupBy(side.alias("a")).agg(F.max("count").alias("most"))
    # There are at most as many rows in ``most`` as tokens in the vocabulary.
    ranked = counts.join(F.broadcast(most), side == F.col("a")).select("pairs", "count", (F.col("count") == F.col("most")).alias("best"))
    answers = listed.select("of", "place", "pairs").join(ranked, "pairs").select("of", "place", "count", "best")

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        place, size = answers["place"].to_numpy(), len(answers)
        count, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
        count[place], best[place] = answers["count"].to_numpy(), answers["best"].to_numpy()
        which, times = (np.frombuffer(block[c][0].as_py(), np.uint32).astype(np.int64) for c in ("which", "times"))
        column = lambda name: block[name].combine_chunks().flatten()
        ends = np.append(0, np.cumsum(column("held").to_numpy()))
        total = lambda values: pa.array(np.diff(np.append(0, np.cumsum(values[which] * times))[ends]))
        return pa.table({"id": column("ids"), **{c: column(c) for c in ("n_a", "n_b", "n_groups", "n_links")}, "n_best": total(best), "count_sum": total(count), "groups_sha256": column("groups")})

    result = "id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return blocks.groupBy("block").cogroup(answers.groupBy("of")).applyInArrow(add_up, result)


def document_alignments(spark: SparkSession, folder: str, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """Every document's alignment between a byte-level tokenizer and a model of word pieces."""
    found = align_documents(read_documents(spark, folder), tokenizer or tokenizer_file("byte_bpe_50k.json"), pieces or tokenizer_file("piece_bpe_32k.model"))
    return found.withColumnRenamed("id", "doc_id")
