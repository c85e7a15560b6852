"""Operations on texts against plain versions of themselves, with odd rows. All texts and credentials are made up for the tests."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from huddle.llm import credentials, decontamination, language, language_model, licenses, near_duplicates, packing, sharding, token_counts
from huddle.llm.tokenizing import token_counter, word_tokenizer

WORDS = "the of and river stone Über café 12 naïve light, x. token water green hill".split()
COLUMNS = "doc_id long, text string, lang string, found string, id string, shard string"


def made_up_texts(seed: int, number: int, longest: int = 60) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(WORDS, k=pick.randint(1, longest))) for _ in range(number)]


@pytest.fixture(scope="module")
def texts():
    """Null, empty, wordless, very long and repeated texts among ordinary ones."""
    made = made_up_texts(1, 40)
    return [None, "", " \n\t", "?!", "½ 7", "A" * 5000, " ".join(made), *made, *made[:5], made[0] + " extra", "a b  c \n d\x1ce <|endoftext|>"]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """The texts with columns whose names the operations use themselves."""
    return spark.createDataFrame([(i, t, [None, "en"][i % 2], "f", "i", "s") for i, t in enumerate(texts)], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": 2, "▁a": 3, "a": 4, "b": 5, "ab": 6, "▁ab": 7}
    p = np.array([[0], [0.01], [0.1], [0.2], [0.15], [0.14], [0.3], [0.1]])
    word = "▁abc"
    total = 0.0
    for cuts in itertools.product([0, 1], repeat=len(word) - 1):
        parts = "".join(c + "|" * cut for c, cut in zip(word, [*cuts, 0])).split("|")
        total += np.prod([p[pieces.get(x, 1 if len(x) == 1 else 0), 0] for x in parts])
    (_, found), = language.lattices([word], pieces)
    assert np.isclose(language.forward(found, p)[0, -1, 0], total)


def test_vocabulary_keeps_its_long_pieces():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    words = {p for p in map(model.id_to_piece, range(model.get_piece_size())) if p.isalpha() and p == p.lower()}
    pieces = language.read_pieces(tokenizer("piece_bpe_32k.model"))
    assert words <= pieces.keys()
    longest = max(words, key=len)
    (_, found), = language.lattices([longest], pieces)
    assert found[0, -1, len(longest) - 1] == pieces[longest]


def test_languages_of_unseen_documents(spark, small_dir):
    found = language.document_languages(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    held_out = found.where("held_out AND lang IS NOT NULL").toPandas()
    assert len(held_out) > 30 and (held_out["lang"] == held_out["lang_pred"]).mean() > 0.95


def test_odd_texts_have_no_language(spark, documents, nothing):
    model = language.train(documents, tokenizer("piece_bpe_32k.model"))
    found = [r["x"] for r in documents.orderBy("doc_id").select(language.identify(F.col("text"), model, spark).alias("x")).collect()]
    assert [x["lang"] for x in found[:8]] == ["und"] * 5 + ["en"] * 3
    untrained = language.train(nothing, tokenizer("piece_bpe_32k.model"))
    assert {r["x"]["lang"] for r in documents.select(language.identify(F.col("text"), untrained, spark).alias("x")).collect()} == {"und"}


def plain_fingerprint(text, size=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) if hashes else 0


def test_near_duplicate_groups(spark, documents, texts, nothing):
    bits = [plain_fingerprint(t) for t in texts]
    group = list(range(len(bits)))
    for i, j in itertools.combinations(range(len(bits)), 2):
        if (bits[i] ^ bits[j]).bit_count() <= 4:
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_duplicates.near_duplicate_groups(documents).orderBy("id").collect()
    assert [r["bits"] % 2**64 for r in found] == bits
    assert [r["component_id"] for r in found] == group
    kept = near_duplicates.drop_near_duplicates(documents.union(documents))
    assert kept.columns == documents.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_links_join_the_same_groups_in_small_tiles(spark):
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 2**63, 20)
    bits = sorted({int(c) ^ sum(1 << int(b) for b in pick.integers(0, 63, pick.integers(0, 5))) for c in centres for _ in range(15)})
    group = list(range(len(bits)))
    for i, j in itertools.combinations(range(len(bits)), 2):
        if (bits[i] ^ bits[j]).bit_count() <= 3:
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    found = near_duplicates.components(near_duplicates.links(spark.createDataFrame(list(enumerate(bits)), "id long, bits long"), 3, tile=7))
    assert {r["node"]: r["root"] for r in found.collect()} == {i: g for i, g in enumerate(group) if i != g}


def test_stretches_encode_as_whole_texts(texts):
    pick = random.Random(5)
    odd = ["".join(pick.choices("ab Éß.,'s\n\t ́½1<|>", k=pick.randint(0, 30))) for _ in range(3000)]
    for text in [t for t in texts if t] + odd:
        assert token_counter(tokenizer("byte_bpe_50k.json"))(text) == len(BYTES.encode(text, add_special_tokens=False).ids), repr(text)
        got = np.frombuffer(word_tokenizer(tokenizer("word_bpe_49k.json"))(text), "<u4").tolist()
        assert got == PIECES.encode(text, add_special_tokens=False).ids, repr(text)


BYTES, PIECES = (Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], f)) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))


def test_counted_texts_are_not_counted_again(spark, documents, texts, nothing, tmp_path):
    cache = str(tmp_path / "cache")
    for _ in range(2):
        found = token_counts.count_tokens(documents, tokenizer("byte_bpe_50k.json"), cache, id="doc_id").orderBy("id").collect()
        assert [(r["n_bytes"], r["n_tokens"]) for r in found] == [(len((t or "").encode()), len(BYTES.encode(t or "").ids)) for t in texts]
        assert spark.read.parquet(cache).count() == len({t or "" for t in texts})
    assert token_counts.count_tokens(nothing, tokenizer("byte_bpe_50k.json"), cache).count() == 0


def test_shards_are_even_and_depend_on_the_seed_alone(documents, texts, nothing):
    shuffled = lambda docs, seed: [tuple(r) for r in sharding.shuffled(docs, 7, seed, bucket_bytes=500).select("doc_id", "text", "shard", "slot").orderBy("doc_id").collect()]
    found = shuffled(documents, 1)
    assert [r[:2] for r in found] == list(enumerate(texts))
    sizes = Counter(r[2] for r in found)
    assert set(sizes) == set(range(7)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted(r[2:] for r in found) == sorted((s, i) for s, n in sizes.items() for i in range(n))
    assert found == shuffled(documents.repartition(5, "text"), 1) != shuffled(documents, 2)
    assert sharding.shuffled(nothing, 7).count() == 0


def test_benchmark_matches(spark, documents, texts, nothing):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    items = [(7, " ".join(texts[8].split()[3:20])), (8, texts[9]), (None, "river stone"), (9, None), (10, "?"), (11, "never seen words"), (8, texts[12]), (12, texts[6][40:400])]
    table = spark.createDataFrame(items, "item_id long, text string")
    for options in ({}, {"item_bytes": 100}):
        found = decontamination.find_matches(documents, table, **options)
        rows = found.orderBy("doc_id").select("found.n_words", decontamination.summary(F.col("found.matches")).alias("s")).collect()
        for text, row in zip(texts, rows, strict=True):
            words, hit, matched = cut(text), set(), set()
            for item, wording in items:
                own = cut(wording)
                size = min(10, len(own))
                windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
                for i in range(len(words) - size + 1):
                    if tuple(words[i : i + size]) in windows:
                        hit |= set(range(i, i + size))
                        matched.add("" if item is None else str(item))
            digest = hashlib.sha256(",".join(sorted(matched)).encode()).hexdigest()
            assert (row["n_words"], *row["s"]) == (len(words), len(hit), len(matched), digest), text
    assert decontamination.drop_contaminated(documents, table).columns == documents.columns
    assert decontamination.find_matches(documents, table.limit(0)).where(F.size("found.matches") > 0).count() == 0
    assert decontamination.find_matches(nothing, table).count() == 0


def test_passage_that_many_items_and_documents_share(spark):
    passage = " ".join(f"w{i}" for i in range(16))
    items = spark.range(1000).select(F.col("id").alias("item_id"), F.concat(F.lit(f"{passage} own"), "id").alias("text"))
    documents = spark.range(400).coalesce(1).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.lit("before"), F.when(F.col("id") != 7, passage), F.lit("after")).alias("text"))
    found = decontamination.find_matches(documents, items).select("doc_id", "found.n_words", decontamination.summary(F.col("found.matches")).alias("s"))
    assert {(r["n_words"], r["s"]["n_hit"], r["s"]["n_items"]) for r in found.where("doc_id != 7").collect()} == {(18, 16, 1000)}
    assert found.where("s.n_hit = 0").count() == 1


def test_language_model(documents, texts, nothing):
    training = F.col("doc_id") % 4 != 0
    found = language_model.score_texts(documents, training).orderBy("id").toPandas()
    cut = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in cut(t))
    total = counts.total()
    base = [sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in cut(t)) for t in texts]
    assert np.allclose(found["base_score"], base)
    assert found["n_known"].tolist() == [sum(counts[w] > 0 for w in cut(t)) for t in texts]
    assert set(found["train_tokens"]) == {total} and (found["score"] <= 0).all()
    assert language_model.score_texts(nothing, training).count() == 0


def test_scores_are_exact(documents, texts):
    found = language_model.score_texts(documents, F.col("doc_id") % 4 != 0).orderBy("id").toPandas()
    cut = lambda t: ["", *re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""]
    learned = [list(itertools.pairwise(cut(t))) for i, t in enumerate(texts) if i % 4]
    pairs = Counter(pair for text in learned for pair in text)
    words = Counter(b for text in learned for _, b in text)
    total = words.total()
    seen = lambda text: np.array([(pairs[p], words[p[0]], words[p[1]]) for p in text]).T
    pair, context, count = seen([p for text in learned for p in text])
    pair, context, count = (x[context > 1] for x in (pair, context, count))
    cells = language_model.cells(pair - 1, context - 1, count / (total + len(words)))
    weights = language_model.fit_weights(np.bincount(cells, minlength=language_model.BUCKETS * language_model.CELLS).reshape(language_model.BUCKETS, -1)).ravel()
    for text, score in zip(texts, found["score"], strict=True):
        pair, context, count = seen(itertools.pairwise(cut(text)))
        weight = np.where(context > 0, weights[np.log2(np.maximum(context, 1)).astype(int)], 0)
        assert np.isclose(score, np.log10(weight * pair / np.maximum(context, 1) + (1 - weight) * (count + 1) / (total + len(words) + 1)).sum(), rtol=1e-9)


def test_probabilities_add_up_to_one():
    # Over all known words and one unknown word, after a context that was seen and after one that never was.
    weights, count = np.linspace(0.1, 0.9, language_model.BUCKETS), np.array([50, 30, 19, 1, 0])
    for pair in ([5, 3, 0, 1, 0], [0, 1, 0, 0, 0], [0, 0, 0, 0, 0]):
        context = np.full(5, sum(pair))
        assert np.isclose(language_model.probability(np.array(pair), context, count, count.sum() + 4 + 1, weights).sum(), 1)


def test_counts_add_up_beyond_32_bits():
    keys, counts = (language_model.planes(np.array(x, t)) for x, t in (([5, 5 + 2**40], np.uint64), ([3 * 10**9, 1], np.uint32)))
    asked = pa.table({"range": [0, 0], "order": [2, 2], "block": [0, 1], "keys": [keys] * 2, "counts": [counts] * 2, "size": [2, 2]})
    added = language_model.add_up(asked)
    assert [language_model.numbers(x, 2).tolist() for x in added["counts"].to_pylist()] == [[6 * 10**9, 2]] * 2


def test_weights_follow_what_contexts_know():
    histogram = np.zeros((language_model.BUCKETS, language_model.CELLS))
    histogram[0, 0], histogram[3, 0], histogram[3, -200] = 100, 20, 80
    weights = language_model.fit_weights(histogram).ravel()
    assert weights[0] < 0.01 and 0.75 < weights[3] < 0.85


def test_packed_sequences_hold_every_token_once(spark, documents, texts, nothing):
    pieces = packing.token_pieces(documents, tokenizer("word_bpe_49k.json"), 64, keep_ids=True).cache()
    packed = packing.pack(pieces, 64).cache()
    sequences = {r["sequence_id"]: bytes(r["ids"]) for r in packing.sequences(packed).collect()}
    assert max(map(len, sequences.values())) <= 4 * 64
    found = {}
    for r in packed.orderBy("id", "piece").collect():
        found[r["id"]] = found.get(r["id"], b"") + sequences[r["sequence_id"]][4 * r["offset"] : 4 * (r["offset"] + r["length"])]
    for i, text in enumerate(texts):
        assert np.frombuffer(found[i], "<u4").tolist() == [*PIECES.encode(text or "", add_special_tokens=False).ids, 1]
    assert sum(map(len, sequences.values())) == sum(map(len, found.values()))
    assert packing.pack_documents(nothing, tokenizer("word_bpe_49k.json")).count() == 0


def test_packing_wastes_little():
    pick = np.random.default_rng(0)
    for number in (300, 200_000):
        lengths = np.minimum(4096, pick.lognormal(6.5, 1, number)).astype(int) + 0
        histogram = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True)) if k}
        plan = packing.packing_plan(histogram, 4096)
        used = Counter()
        for inside, repeated in plan:
            assert sum(inside) <= 4096
            for x in inside:
                used[x] += repeated
        assert used == histogram
        assert sum(n for _, n in plan) <= 1.01 * sum(k * n for k, n in histogram.items()) / 4096 + 1


@pytest.mark.parametrize("histogram", [{100: 40_000}, {512: 50_000, **{n: 100 for n in range(20, 512)}}, {60: 90_000, **{n: 3 for n in range(1, 60)}}, {700: 9_000, 648: 9_000, 30: 50}])
def test_packing_fills_sequences_with_short_pieces(histogram):
    plan = packing.packing_plan(histogram, 4096)
    used = Counter()
    for inside, repeated in plan:
        assert sum(inside) <= 4096
        used.update({x: n * repeated for x, n in Counter(inside).items()})
    assert used == histogram
    assert sum(n for _, n in plan) <= 1.03 * sum(k * n for k, n in histogram.items()) / 4096 + 1


def test_credentials(spark, documents, nothing):
    pick = random.Random(2)
    value = lambda n=40: "".join(pick.choices("0123456789abcdef", k=n))
    short = value(18)
    rows = [f'token = "{value()}" and password: {value(18)}' for _ in range(60)] + [f"see {short} here", "plainlowercasewords and 1234567890123456789", "token=token:abcdefgh", "AKIA" + "Q7" * 8 + " secret='ab'", None, ""]
    table = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    formats = credentials.learn_formats(table)
    found = [[(s["kind"], s["start"], s["end"]) for s in r["s"]] for r in table.orderBy("doc_id").select(credentials.find_credentials(F.col("text"), formats, spark).alias("s")).collect()]
    assert [k for k, _, _ in found[0]] == ["assign", "hex", "assign"]
    assert found[60:] == [[("format", 4, 22)], [], [], [("access", 0, 20)], [], []]
    cleaned = [r["text"] for r in credentials.redact(table).orderBy("doc_id").collect()]
    assert cleaned[60] == "see [SECRET] here" and cleaned[61] == rows[61] and cleaned[64:] == [None, ""]
    assert not any(re.search("[0-9a-f]{18}", t) for t in cleaned[:60])
    assert credentials.redact(documents).columns == documents.columns and credentials.redact(nothing).count() == 0


def test_rare_and_long_credentials(spark):
    # All values are made up for the test.
    pick = random.Random(6)
    value = lambda n: "".join(pick.choices("0123456789GHJKLMNPQR", k=n))
    rare = spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit("plain words").alias("text"))
    told = spark.createDataFrame([(-i, f"token = {value(n)}") for i, n in enumerate([40, 40, 40, 300, 3000], start=1)], "doc_id long, text string")
    formats = credentials.learn_formats(rare.union(told))
    for n in (40, 200, 2500):
        assert credentials.spans(f"see {value(n)} here", formats) == [(4, len(credentials.PATTERNS), 4 + n)], n
    assert not credentials.spans("see " + "Z9-" * 50, formats)


def test_ordinary_text_is_no_credential(spark):
    # All keys are made up for the test, as is the code that assigns ordinary words to names like token.
    pick = random.Random(8)
    keys = lambda characters, n, length: ["".join(pick.choices(characters, k=length)) for _ in range(n)]
    alphanumeric = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    words = ["os.environ", "your-api-key-here", "settings/prod/database-url-2", "getTokenFromRequest", "config.secrets.main", "placeholder", "next_page_token_2"]
    prose = ["The annual report for the year describes how the committee made its decisions about water, trade and public health.", "Every project has a list of settings, and most of them are read from the environment when the server starts."]
    told = [f"token = '{v}'" for v in keys("0123456789abcdef", 150, 40) + keys(alphanumeric, 120, 32) + keys(alphanumeric, 60, 20) + words]
    formats = credentials.learn_formats(spark.createDataFrame([(t,) for t in told + prose * 50], "text string"))
    clean = "annual-report-for-the-year-2024 backup-2024-01-15T10-30-00Z 123e4567-e89b-12d3-a456-426614174000 src/main/java/org/example/ServerSettings2 internationalisation 2024-01-15T10-30-00 1234567890123456789012 next_page_token_3 XMLHttpRequestFactory2 /usr/local/lib/python3/site-packages/numpy"
    assert [clean[a:b] for a, _, b in credentials.spans(clean, formats)] == []
    for fresh in (keys("0123456789abcdef", 200, 40), keys(alphanumeric, 200, 32), keys(alphanumeric, 200, 20)):
        assert sum(credentials.spans(f"see {key} here", formats)[:1] != [] for key in fresh) >= 190


def test_licences(spark, documents, nothing):
    rows = ["Intro.\nRELEASED under the *MIT* License!\nmore", "All rights reserved.", "the license of the river", None, "", "This work is now licensed under the GNU General Public License, version 3.\n" * 2]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("id").collect()
    assert [(r["id"], r["license"], r["line"]) for r in found] == [(0, "MIT", 2), (1, "proprietary", 1), (5, "GPL-3.0", 1)]
    assert [round(r["dice"], 3) for r in found] == [1, 1, round(2 * 10 / (11 + 12), 3)]
    wrap = lambda text, n: "\n".join(" ".join(text.split()[i : i + n]) for i in range(0, len(text.split()), n))
    for wording in (lambda text: "Intro of the file.\n" + wrap(text, 6), lambda text: "Some words of the author come first. " + text + " More of them follow in the same line."):
        rows = [(i, "river stone " * 400 + "\n" + wording(text)) for i, (_, _, text) in enumerate(licenses.TEMPLATES)]
        found = {(r["id"], r["license"]) for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
        assert found >= {(i, name) for i, (name, _, _) in enumerate(licenses.TEMPLATES)}
    assert licenses.find_licenses(documents).count() == 0 == licenses.find_licenses(nothing).count()
