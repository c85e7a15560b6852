"""Language identification with piece probabilities, summed over every segmentation.

A text's words are strings over a fixed public piece vocabulary. Each language
has its own probability for every piece, and a word's probability in a language
is the sum over all ways to cut it into pieces, which a forward pass computes
without listing them. Piece probabilities are fitted by expectation-maximisation
on the word counts of a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import id_fold, read_documents, stored, tokenizer_file

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
WORD_START = "▁"
#: Longer words are read in stretches of this many letters, which keeps their probabilities above zero.
STRETCH = 32
#: Distinct words whose probabilities a worker keeps at a time.
KEPT_WORDS = 400_000
NO_PIECE, UNKNOWN_LETTER = 0, 1


def read_pieces(path: str) -> dict[str, int]:
    """Number the lower-case letter pieces of a sentencepiece vocabulary; 0 and 1 are reserved."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    found = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    letters = {p for p in found if p == p.lower() and (p.removeprefix(WORD_START).isalpha() or p == WORD_START)}
    return {p: i for i, p in enumerate(sorted(letters), start=2)}


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters of a text."""
    return WORD.findall(text.lower()) if text else []


def stretches(word: str) -> list[str]:
    """A word with the mark of a word's start, in parts if it is long."""
    word = WORD_START + word
    return [word[i : i + STRETCH] for i in range(0, len(word), STRETCH)]


def lattices(words: list[str], pieces: dict[str, int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For words grouped by length: their positions in ``words`` and the piece that ends at each letter with each length."""
    by_length: dict[int, list[int]] = {}
    for i, word in enumerate(words):
        by_length.setdefault(len(word), []).append(i)
    get, sizes = pieces.get, sorted({1, *map(len, pieces)})
    for length, at in by_length.items():
        own = [size for size in sizes if size <= length]
        spans = [(max(0, end - size), end, size <= end) for end in range(1, length + 1) for size in own]
        for low in range(0, len(at), 20_000):
            part = at[low : low + 20_000]
            known = np.array([get(word[a:b], NO_PIECE) if fits else NO_PIECE for word in map(words.__getitem__, part) for a, b, fits in spans], dtype=np.int32)
            found = np.full((len(part), length, own[-1]), NO_PIECE, np.int32)
            found[:, :, np.array(own) - 1] = known.reshape(len(part), length, len(own))
            single = found[:, :, 0]
            single[single == NO_PIECE] = UNKNOWN_LETTER
            yield np.array(part), found


def forward(found: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Probability of each prefix of each word and language, summed over its segmentations."""
    words, length, longest = found.shape
    sums = np.zeros((words, length + 1, p.shape[1]))
    sums[:, 0] = 1
    for end in range(1, length + 1):
        for size in range(1, min(end, longest) + 1):
            # Few words have a long piece at a given place.
            at = found[:, end - 1, size - 1].nonzero()[0]
            if len(at):
                sums[at, end] += sums[at, end - size] * p[found[at, end - 1, size - 1]]
    return sums


def expected_pieces(words: list[str], counts: np.ndarray, pieces: dict[str, int], p: np.ndarray) -> np.ndarray:
    """How often each piece is used in the counted words, averaged over segmentations by their probability."""
    used = np.zeros(len(p))
    for at, found in lattices(words, pieces):
        ahead = forward(found, p[:, None])[:, :, 0]
        _, length, longest = found.shape
        back = np.zeros_like(ahead)
        back[:, length] = 1
        for start in range(length - 1, -1, -1):
            for size in range(1, min(length - start, longest) + 1):
                has = found[:, start + size - 1, size - 1].nonzero()[0]
                back[has, start] += back[has, start + size] * p[found[has, start + size - 1, size - 1]]
        weight = counts[at] / ahead[:, length]
        for end in range(1, length + 1):
            for size in range(1, min(end, longest) + 1):
                has = found[:, end - 1, size - 1].nonzero()[0]
                if len(has):
                    piece = found[has, end - 1, size - 1]
                    np.add.at(used, piece, weight[has] * ahead[has, end - size] * p[piece] * back[has, end])
    return used


@dataclass
class LanguageModel:
    """Piece probabilities, one column per language."""

    languages: list[str]
    pieces: dict[str, int]
    probabilities: np.ndarray

    def __post_init__(self):
        #: Rows of known words in a table of scores; row 0 is for what holds no evidence. Workers keep it from task to task.
        self.known: tuple[dict[str, int], np.ndarray] = {}, np.zeros((1, len(self.languages)))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        scores = np.empty((len(words), len(self.languages)))
        for at, found in lattices(words, self.pieces):
            scores[at] = np.log(forward(found, self.probabilities)[:, -1])
        return scores


def train(documents: DataFrame, vocabulary: str, text: str = "text", label: str = "lang", rows_per_language: int = 300, rounds: int = 3, smoothing: float = 0.1) -> LanguageModel:
    """Fit the piece probabilities of every language on a sample of about ``rows_per_language`` labelled documents each.

    Rows without text or label are passed over. The driver receives one number
    per language and piece.
    """
    pieces = read_pieces(vocabulary)
    labelled = documents.select(F.col(text).alias("text"), F.col(label).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(totals)
    size = len(pieces) + 2
    if not languages:
        return LanguageModel([], pieces, np.zeros((size, 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, rows_per_language / totals[lang]))])
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))

    def count_words(batches):
        for batch in batches:
            counts: Counter = Counter()
            for words, lang in zip(map(words_of, batch["text"].to_pylist()), batch["lang"].to_pylist()):
                counts.update((lang, part) for word in words for part in stretches(word))
            rows = [(lang, word, n) for (lang, word), n in counts.items()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows) if rows else ([], [], []), (pa.string(), pa.string(), pa.int64()))], ["lang", "word", "n"])

    words = stored(sample.mapInArrow(count_words, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    p = np.full((size, len(languages)), 1 / size)
    for _ in range(rounds):
        p[NO_PIECE] = 0
        shared = documents.sparkSession.sparkContext.broadcast((languages, pieces, p))

        def count_pieces(batches):
            languages, pieces, p = shared.value
            used = np.zeros_like(p)
            for batch in batches:
                frame = batch.to_pandas()
                for lang, own in frame.groupby("lang"):
                    column = languages.index(lang)
                    used[:, column] += expected_pieces(own["word"].tolist(), own["n"].to_numpy(float), pieces, p[:, column])
            piece, column = used.nonzero()
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(column), pa.array(used[piece, column])], ["piece", "lang", "used"])

        rows = words.mapInArrow(count_pieces, "piece long, lang long, used double").groupBy("piece", "lang").agg(F.sum("used").alias("used")).toPandas()
        p = np.full_like(p, smoothing)
        p[rows["piece"], rows["lang"]] += rows["used"]
        p[NO_PIECE] = 0
        p /= p.sum(axis=0)
        shared.unpersist()
    return LanguageModel(languages, pieces, p)


def identify(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """The language of each text as a struct: ``lang``, and ``score``, its probability among the known languages.

    Texts that are null or have no letter get ``und`` and a score of 0. Ties go
    to the language first in alphabetical order.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("lang string, score double")
    def best(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], dtype=object)
        for batch in texts:
            known, table = model.known
            if len(known) > KEPT_WORDS:
                known, table = {}, table[:1]
            lang, score = [], []
            for low in range(0, len(batch), 2000):
                found = [words_of(t) for t in batch[low : low + 2000].to_pylist()]
                new = set().union(*found) - known.keys()
                # A number that Unicode counts among word characters isn't a letter: row 0 holds no evidence.
                real = [w for w in new if any(c.isalpha() for c in w)]
                if real:
                    parts = list(map(stretches, real))
                    starts = np.cumsum([0, *map(len, parts[:-1])])
                    rows = np.add.reduceat(model.word_scores([x for p in parts for x in p]), starts, axis=0)
                    known.update(zip(real, range(len(table), len(table) + len(rows))))
                    table = np.concatenate([table, rows])
                known.update((w, 0) for w in new.difference(real))
                for words in found:
                    at = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
                    if not at.any() or not model.languages:
                        lang.append(len(model.languages))
                        score.append(0.0)
                        continue
                    total = table[at].sum(axis=0)
                    lang.append(int(total.argmax()))
                    score.append(float(1 / np.exp(total - total.max()).sum()))
            model.known = known, table
            yield pa.StructArray.from_arrays([pa.array(names[lang], pa.string()), pa.array(score, pa.float64())], names=["lang", "score"])

    return best(text)


def document_languages(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """The predicted language of every document, learned from two thirds of the labelled ones.

    ``held_out`` marks the third whose labels the model has not seen, on which
    its accuracy can be measured.
    """
    documents = read_documents(spark, folder).select("doc_id", "text", "lang")
    held_out = id_fold("doc_id", 3) == 1
    model = train(documents.where(~held_out), vocabulary or tokenizer_file("piece_bpe_32k.model"))
    found = documents.select("doc_id", held_out.alias("held_out"), identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
