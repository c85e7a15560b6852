"""The permutation index against brute force."""

import numpy as np

from huddle.llm import vector_search


def brute_force(ids, vectors, query, k):
    distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, distance)) if i != query][:k]
    return [(int(ids[i]), float(distance[i])) for i in order]


def test_recall_and_exact_distances(spark, large_dir):
    found = vector_search.nearest_embeddings(spark, large_dir).toPandas()
    rows = spark.read.parquet(f"{large_dir}/embeddings.parquet").toPandas()
    ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"]).astype(float)
    hits = wanted = 0
    for query in np.flatnonzero(ids % 100 == 0):
        best, own = dict(brute_force(ids, vectors, query, 10)), found[found["query_id"] == ids[query]]
        assert own["rank"].tolist() == list(range(1, 11))
        hits += len(best.keys() & set(own["vec_id"]))
        wanted += 10
        assert all(best[v] == s for v, s in zip(own["vec_id"], own["score"]) if v in best)
    assert hits / wanted >= 0.9


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, None), (4, [0.0, 0.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (9, [4.0, 4.0]), (None, [1.0, 2.0])]
    table = spark.createDataFrame(rows, "id long, vector array<float>")
    found = vector_search.search(table, table.where("id IN (0, 4)"), 10).orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 1.0), (0, 2, 2, 1.0), (0, 3, 9, 5.0)]
    assert vector_search.search(table.limit(0), table, 10).count() == 0 == vector_search.search(table, table.limit(0), 10).count()


def test_copies_and_near_copies_are_found(spark):
    pick = np.random.default_rng(4)
    vectors = pick.normal(size=(3000, 32))
    vectors[::3] = vectors[0]
    vectors[1::3] = vectors[1] + 0.05 * pick.normal(size=(1000, 32))
    ids = pick.permutation(3000)
    table = spark.createDataFrame(list(zip(ids.tolist(), vectors.tolist())), "id long, vector array<double>").coalesce(1)
    found = vector_search.search(table, table.where("id % 30 = 0"), 10).toPandas()
    hits = {0: [], 1: [], 2: []}
    for query in np.flatnonzero(ids % 30 == 0):
        best = {i for i, _ in brute_force(ids, vectors, query, 10)}
        hits[query % 3].append(len(best & set(found.loc[found["query_id"] == ids[query], "id"])) / 10)
    recall = {kind: np.mean(x) for kind, x in hits.items()}
    assert recall[0] == 1 and min(recall.values()) >= 0.9, recall
