"""Groups of documents by shared shingles against a comparison of all pairs. All texts are made up for the tests."""

import itertools
import random
import re

import numpy as np
import pytest

from huddle.llm import shared_shingles

SCHEMA = "doc_id long, text string, id string, band int, n string"


def shingle_set(text: str | None, size: int = 2) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_groups(texts: list[str | None], percent: int) -> list[int]:
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def made_up_copies(pick: random.Random, number: int, words: int, changed: float) -> list[str]:
    """Copies of one text in which a share of the words is replaced."""
    text = [f"w{pick.randrange(5000)}" for _ in range(words)]
    return [" ".join(f"w{pick.randrange(5000)}" if pick.random() < changed else w for w in text) for _ in range(number)]


def test_groups_equal_a_comparison_of_all_pairs(spark):
    pick = random.Random(8)
    odd = [None, "", " \n\t", "?", "?", "One", "one", "one two", "one TWO one two", "É é", "a b c d e f", "a b c d e f g", "b a"]
    near = [made_up_copies(pick, 12, pick.choice([8, 40, 200]), pick.choice([0.01, 0.03, 0.06, 0.09])) for _ in range(25)]
    texts = [*odd, *itertools.chain(*near), " ".join(made_up_copies(pick, 1, 30_000, 0))]
    table = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)
    for percent in (80, 92):
        found = shared_shingles.similar_groups(table, percent=percent).orderBy("id").collect()
        assert [r["n_shingles"] for r in found] == [len(shingle_set(t)) for t in texts]
        assert [r["component_id"] for r in found] == plain_groups(texts, percent)
    with pytest.raises(ValueError):
        shared_shingles.similar_groups(table, percent=79)
    assert shared_shingles.similar_groups(table.limit(0)).count() == 0


@pytest.mark.parametrize("tile", [shared_shingles.TILE, 60])
def test_a_large_group_around_the_limit_is_joined_whole(spark, monkeypatch, tile):
    monkeypatch.setattr(shared_shingles, "TILE", tile)
    monkeypatch.setattr(shared_shingles, "COLUMNS", tile)
    # Pairs of these copies lie on both sides of the limit, so one member never reaches all the others.
    texts = made_up_copies(random.Random(9), 400, 120, 0.05)
    group = plain_groups(texts, 80)
    assert 1 < len(set(group)) < 200
    table = spark.createDataFrame([(i, t, "x", 1, None) for i, t in enumerate(texts)], SCHEMA)
    assert [r["component_id"] for r in shared_shingles.similar_groups(table).orderBy("id").collect()] == group


def test_rows_without_an_id_and_repeated_rows(spark):
    table = spark.createDataFrame([(None, "a b c", "x", 1, None), (7, "a b c", "x", 1, None), (7, "a b c", "x", 1, None), (9, "A b  c", "x", 1, None)], SCHEMA)
    assert sorted(map(tuple, shared_shingles.similar_groups(table).collect()), key=str) == [(7, 2, 7), (7, 2, 7), (9, 2, 7), (None, 2, None)]


def test_sketches_of_similar_sets_differ_in_few_bits():
    pick = np.random.default_rng(1)
    allowed = shared_shingles.most_different_bits(0.8)
    for size in (20, 300):
        for shared, close in ((8 * size // 10, True), (size // 10, False)):
            for _ in range(50):
                union = pick.integers(0, 2**63, 2 * size, dtype=np.uint64)
                if close:
                    a, b = union[:size], union[:shared]
                else:
                    a, b = union[:size], union[size - shared : 2 * size - shared]
                bits = [np.frombuffer(shared_shingles.odd_sketch(shared_shingles.samples(x)), np.uint8) for x in (a, b)]
                assert (np.bitwise_count(bits[0] ^ bits[1]).sum() <= allowed) == close


def test_one_document_of_each_group_is_kept(spark, odd_dir):
    found = shared_shingles.similar_documents(spark, odd_dir)
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert found.where("kept").count() == found.select("component_id").distinct().count() < found.count()
