"""Secret scanning with formats inferred from labelled credentials.

Fixed patterns find credentials that announce themselves. Their values are
labelled examples from which a grammar is inferred for each alphabet they use:
a prefix tree of the examples, in which states whose continuations are
statistically compatible are merged into a probabilistic automaton. Every other
token that could be a credential is then scored by how likely the automata are
to write it, which finds values of a known format that nothing announces.

Code also assigns ordinary words to names like ``token``. So the letters of all
texts are counted too, and whatever they explain about as well as chance does
is neither an example nor a credential: words, paths, file names, dates.
"""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from huddle.llm.common import read_documents, stored

#: What announces itself: (kind, pattern, group that holds the value, shortest value). Order breaks ties between spans.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
]
FORMAT = "format"
KINDS = [*[kind for kind, *_ in PATTERNS], FORMAT]
#: Characters of common encodings. Runs of them are the tokens that are scored.
SEPARATORS = "+/_=-"
ENCODED = string.ascii_letters + string.digits + SEPARATORS
TOKEN = re.compile(f"[{ENCODED}]+")
#: Sets of characters that formats draw from; a token's alphabet is made of the smallest that hold its characters.
CLASSES = [string.digits, "abcdef", string.ascii_lowercase, "ABCDEF", string.ascii_uppercase]
#: Examples used for each alphabet, and how many characters of each; longer ones show their format without their end.
EXAMPLES, SHOWN = 500, 1000
#: Log-probability of a character that a format can't hold.
UNSEEN = math.log(1e-6)
#: How much more likely, as a logarithm, chance must write a token than ordinary writing does.
EVIDENCE = 8.0
#: What ordinary writing pays for going from letters to digits or back, or from small letters to capitals.
CHANGE = math.log(20)
#: Share of letters, as in abbreviations and names, that follow no habit of the corpus.
FOREIGN = 0.1


def alphabet(token: str) -> str:
    """The characters that a token seems to be drawn from; separators count only if they occur."""
    used = set(token)
    digits, few, lower, few_capitals, upper = (not used.isdisjoint(c) for c in CLASSES)
    small = CLASSES[2] if not used.isdisjoint(CLASSES[2][6:]) else CLASSES[1] if few else ""
    capitals = CLASSES[4] if not used.isdisjoint(CLASSES[4][6:]) else CLASSES[3] if few_capitals else ""
    return (CLASSES[0] if digits else "") + small + capitals + "".join(c for c in SEPARATORS if c in used)


class Writing:
    """How texts are ordinarily written: how often each letter follows another, or begins or ends a run of letters."""

    #: For bytes: 1 to 26 for letters in either case, 0 for all else.
    LETTERS = np.array([(b | 32) - 96 if chr(b) in string.ascii_letters else 0 for b in range(256)], np.int16)

    def __init__(self, pairs: dict[int, int]):
        counts = np.ones((27, 27))
        for pair, number in pairs.items():
            counts[divmod(pair, 27)] += number
        letters = -np.log((1 - FOREIGN) * counts / counts.sum(axis=1, keepdims=True) + FOREIGN / 27)
        self.costs = {(a, b): self._cost(a, b, letters) for a in " " + ENCODED for b in ENCODED}

    @classmethod
    def count(cls, texts: list[str]) -> np.ndarray:
        """How often each pair of letters occurs, by 27 times the first plus the second."""
        total = np.zeros(27 * 27, np.int64)
        for text in texts:
            letters = cls.LETTERS[np.frombuffer(f" {text} ".encode(), np.uint8)]
            total += np.bincount(letters[:-1] * 27 + letters[1:], minlength=27 * 27)
        return total

    @classmethod
    def _cost(cls, a: str, b: str, letters: np.ndarray) -> float:
        if b in SEPARATORS:
            return math.log(len(SEPARATORS))
        if b.isdigit():
            return math.log(10) + CHANGE * a.isalpha()
        return letters[cls.LETTERS[ord(a)], cls.LETTERS[ord(b)]] + CHANGE * (a.isdigit() or (a.islower() and b.isupper()))

    def explains(self, token: str) -> bool:
        """Whether ordinary writing is about as good an explanation of the token as chance."""
        return sum(map(self.costs.__getitem__, zip(" " + token, token))) < len(token) * math.log(len(alphabet(token))) + EVIDENCE


class Automaton:
    """A probabilistic automaton: for each state, transitions ``{character: [state, count]}``, visits and ends.

    Every fifth example is held out to set the bar for other tokens. Lengths
    are the shortest and the longest that a token of the format can be.
    """

    def __init__(self, examples: list[str], lengths: tuple[int, int] | None = None, confidence: float = 0.05):
        self.next: list[dict[str, list[int]]] = [{}]
        self.visits, self.ends = [0], [0]
        self.characters = frozenset("".join(map(alphabet, examples)))
        for example in [e for i, e in enumerate(examples) if i % 5 != 4]:
            self._add(example)
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()
        held_out = sorted(self.score(e[:SHOWN], len(e) <= SHOWN) for e in examples[4::5] or examples)
        #: Tokens belong to the format if it writes them about as readily as nearly all examples that it wasn't learned from.
        self.threshold = held_out[len(held_out) // 50] - 0.1 - 1 / len(examples)
        self.lengths = lengths or (min(map(len, examples)), max(map(len, examples)))

    def _add(self, example: str) -> None:
        state = 0
        self.visits[0] += 1
        for c in example[:SHOWN]:
            if c not in self.next[state]:
                self.next[state][c] = [len(self.next), 0]
                self.next.append({})
                self.visits.append(0)
                self.ends.append(0)
            edge = self.next[state][c]
            edge[1] += 1
            state = edge[0]
            self.visits[state] += 1
        self.ends[state] += len(example) <= SHOWN

    def _differ(self, a: int, n: int, b: int, m: int) -> bool:
        """Hoeffding's bound: whether shares a / n and b / m can't come from one probability."""
        return abs(a / n - b / m) > self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))

    def _compatible(self, kept: int, new: int) -> bool:
        waiting = [(kept, new)]
        while waiting:
            a, b = waiting.pop()
            n, m = self.visits[a], self.visits[b]
            if self._differ(self.ends[a], n, self.ends[b], m):
                return False
            for c in self.next[a].keys() | self.next[b].keys():
                x, y = self.next[a].get(c), self.next[b].get(c)
                if self._differ(x[1] if x else 0, n, y[1] if y else 0, m):
                    return False
                if x and y:
                    waiting.append((x[0], y[0]))
        return True

    def _fold(self, kept: int, new: int) -> None:
        """Add the subtree at ``new`` to the automaton at ``kept``."""
        waiting = [(kept, new)]
        while waiting:
            a, b = waiting.pop()
            self.visits[a] += self.visits[b]
            self.ends[a] += self.ends[b]
            for c, (target, count) in self.next[b].items():
                if c in self.next[a]:
                    self.next[a][c][1] += count
                    waiting.append((self.next[a][c][0], target))
                else:
                    self.next[a][c] = [target, count]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            known = set(settled)
            open_ = [(self.visits[e[0]], s, c) for s in settled for c, e in self.next[s].items() if e[0] not in known]
            if not open_:
                return
            _, state, c = max(open_)
            edge = self.next[state][c]
            for kept in settled:
                if self._compatible(kept, edge[0]):
                    new, edge[0] = edge[0], kept
                    self._fold(kept, new)
                    break
            else:
                settled.append(edge[0])

    def score(self, token: str, ended: bool = True) -> float:
        """Mean log-probability of the token's characters and, if it has ``ended``, its end.

        Half a sighting is added for everything that the format's alphabet allows.
        """
        state, total, possible = 0, 0.0, (len(self.characters) + 1) / 2
        for c in token:
            edge = self.next[state].get(c)
            if edge:
                total += math.log((edge[1] + 0.5) / (self.visits[state] + possible))
                state = edge[0]
            else:
                total += math.log(0.5 / (self.visits[state] + possible)) if c in self.characters else UNSEEN
        if not ended:
            return total / len(token)
        return (total + math.log((self.ends[state] + 0.5) / (self.visits[state] + possible))) / (len(token) + 1)

    def accepts(self, token: str) -> bool:
        """Whether the token is of the format: as likely as other examples, and not much likelier drawn from a smaller alphabet."""
        if not self.lengths[0] <= len(token) <= self.lengths[1]:
            return False
        score = self.score(token)
        return score >= self.threshold and (score + math.log(len(alphabet(token))) + 0.1) * len(token) >= -EVIDENCE


class Formats:
    """All that was learned from a corpus: its ordinary writing and an automaton for each alphabet of credentials."""

    def __init__(self, writing: Writing, automata: list[Automaton]):
        self.writing, self.automata = writing, automata
        shortest = min((a.lengths[0] for a in automata), default=0)
        #: Tokens that are long enough for some format; without any format there are none.
        self.candidates = re.compile(f"(?<![{ENCODED}])[{ENCODED}]{{{shortest},}}+" if automata else r"(?!)")

    def accept(self, token: str) -> bool:
        return not self.writing.explains(token) and any(a.accepts(token) for a in self.automata)


def announced(text: str) -> list[tuple[int, int, int, str]]:
    """Spans that the fixed patterns find: start, number of the kind, end and the value."""
    found = []
    for number, (_, pattern, group, shortest) in enumerate(PATTERNS):
        found += [(m.start(), number, m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= shortest]
    return found


def told_values(text: str) -> list[str]:
    """The announced values of a text, each character at most once."""
    values, covered = [], 0
    for start, _, end, value in sorted(announced(text)):
        if start >= covered:
            values.append(value)
            covered = end
    return values


def spans(text: str | None, formats: Formats) -> list[tuple[int, int, int]]:
    """Start, number of the kind and end of every credential, in that order; null has none."""
    if not text:
        return []
    found = sorted(x[:3] for x in announced(text))
    added, begun, covered = [], 0, 0
    for m in formats.candidates.finditer(text):
        while begun < len(found) and found[begun][0] < m.end():
            covered = max(covered, found[begun][2])
            begun += 1
        if covered <= m.start() and formats.accept(m[0]):
            added.append((m.start(), len(PATTERNS), m.end()))
    return sorted(found + added)


def learn_formats(documents: DataFrame, text: str = "text", examples: int = EXAMPLES) -> Formats:
    """The formats of the credentials that any document announces, and how all documents are written.

    At most ``examples`` different values of an alphabet come to the driver,
    and of each no more than an automaton reads. All values count for the
    lengths. Values are taken apart at dots, as tokens are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t for t in batch["text"].to_pylist() if t]
            told = [value for t in texts for value in told_values(t)]
            values = sorted({part for value in told for part in TOKEN.findall(value)})
            # Announced values say nothing about ordinary writing.
            pairs = np.maximum(Writing.count(texts) - Writing.count(told), 0)
            seen = np.flatnonzero(pairs)
            columns = [pa.array([None] * len(seen) + values, pa.string()), pa.array([*seen.tolist(), *[None] * len(values)], pa.int32()), pa.array([*pairs[seen].tolist(), *[1] * len(values)], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["value", "pair", "number"])

    counted = documents.select(F.col(text).alias("text")).mapInArrow(count, "value string, pair int, number long")
    found = stored(counted.groupBy("value", "pair").agg(F.sum("number").alias("number")), "credentials")
    writing = Writing({r["pair"]: r["number"] for r in found.where("pair IS NOT NULL").collect()})

    @F.arrow_udf("string")
    def drawn_from(values: pa.Array) -> pa.Array:
        """The letters and digits of each value's alphabet; null for ordinary writing."""
        return pa.array([None if writing.explains(v) else alphabet(v).rstrip(SEPARATORS) for v in values.to_pylist()], pa.string())

    labelled = stored(found.where("value IS NOT NULL").select("value", drawn_from("value").alias("alphabet")).where("alphabet IS NOT NULL"), "labelled")
    lengths = {r["alphabet"]: (r["least"], r["most"]) for r in labelled.groupBy("alphabet").agg(F.min(F.length("value")).alias("least"), F.max(F.length("value")).alias("most")).collect()}
    # One character more than is read tells that a value goes on.
    shown = labelled.select("alphabet", F.xxhash64("value").alias("place"), F.substring("value", 1, SHOWN + 1).alias("value"))
    chosen = {a: shown.where(F.col("alphabet") == a).orderBy("place", "value").limit(examples).collect() for a in sorted(lengths)}
    return Formats(writing, [Automaton([row["value"] for row in rows], lengths[a]) for a, rows in chosen.items()])


def find_credentials(text: Column, formats: Formats, spark: SparkSession) -> Column:
    """All spans of each text, as an array of structs ``start``, ``kind`` and ``end``, in code points; ends are exclusive."""
    shared = spark.sparkContext.broadcast(formats)
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))

    @F.arrow_udf("array<struct<start: long, kind: string, end: long>>")
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[{"start": a, "kind": KINDS[kind], "end": b} for a, kind, b in spans(t.as_py(), shared.value)] for t in texts], span)

    return find(text)


def redact(documents: DataFrame, text: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every credential in their texts replaced by a mark; texts without any stay as they are."""
    shared = documents.sparkSession.sparkContext.broadcast(learn_formats(documents, text))

    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        cleaned = []
        for whole in texts.to_pylist():
            kept, at = [], 0
            for start, _, end in spans(whole, shared.value):
                if end > at:
                    kept += [whole[at:start], mark] if start >= at else []
                    at = end
            cleaned.append("".join([*kept, whole[at:]]) if at else whole)
        return pa.array(cleaned, pa.string())

    return documents.withColumn(text, clean(F.col(text)))


def document_credentials(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: how many of each announced kind, a digest of those spans, and all spans."""
    documents = read_documents(spark, folder).select("doc_id", "text")
    found = documents.select("doc_id", find_credentials(F.col("text"), learn_formats(documents), spark).alias("spans"))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    base = F.sha2(listed(F.filter("spans", lambda s: s["kind"] != FORMAT)).cast("binary"), 256)
    return found.select("doc_id", *[number(kind).alias(f"n_{kind}") for kind in KINDS[:-1]], base.alias("base_sha256"), listed(F.col("spans")).alias("spans"))
