import numpy as np

from rentgrid.llm import embedding_join

SCHEMA = "vec_id long, embedding array<float>, label int"


def made_up_vectors():
    rng = np.random.default_rng(8)
    rows = []
    for family in range(30):
        center = rng.normal(size=20)
        rows += [(center + rng.normal(size=20) * rng.choice([0.0, 0.2, 0.35]), family % 3) for _ in range(rng.integers(1, 14))]
    rows += [(rows[0][0] * 2, rows[0][1]), (rows[0][0], None), (np.zeros(20), 1), (np.ones(3), 1), (np.ones(3) * 2, 1)]
    out = [(k, [float(x) for x in np.float32(v)], label) for k, (v, label) in enumerate(rows, 5)]
    return [*out, (1, None, 1), (2, [], 1), (3, [None, 1.0], 1), (4, [float("nan")] * 20, 1), (9000, [float("inf")] * 20, 1), (9001, out[3][1], out[3][2])]


def plain_links(rows, cosine):
    links = {i: set() for i, _, _ in rows}
    for i, v, k in rows:
        for j, w, m in rows:
            if i < j and v and w and k is not None and k == m and len(v) == len(w) and None not in v and None not in w:
                x, y = np.array(v), np.array(w)
                size = np.linalg.norm(x) * np.linalg.norm(y)
                if np.isfinite(size) and size > 0 and x @ y / size >= cosine:
                    links[i].add(j)
                    links[j].add(i)
    return links


def test_same_links_as_comparing_all_pairs(spark, monkeypatch):
    rows = made_up_vectors()
    links = plain_links(rows, 0.93)
    assert sum(map(len, links.values())) > 100
    vectors = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "1 AS id", "2 AS strip")
    for members in (8192, 5):
        monkeypatch.setattr(embedding_join, "MEMBERS", members)
        got = {r.vec_id: r for r in embedding_join.near_duplicates(vectors).collect()}
        assert {i: r.n_links for i, r in got.items()} == {i: len(x) for i, x in links.items()}
        for i, r in got.items():
            reached, open_ids = {i}, [i]
            while open_ids:
                new = links[open_ids.pop()] - reached
                reached |= new
                open_ids += new
            assert r.component_id == min(reached) and r.kept == (i == min(reached))


def test_empty_table(spark):
    assert embedding_join.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = embedding_join.near_duplicates(spark.createDataFrame([(None, [1.0], 1), (3, [1.0], 1), (3, [1.0], 1)], SCHEMA)).collect()
    assert sorted((str(r.vec_id), r.n_links) for r in odd) == [("3", 1), ("3", 1), ("None", 0)]


def test_vectors_are_copied_by_spark_alone_and_in_their_own_precision(spark, monkeypatch):
    copied, paired = [], embedding_join.paired_blocks
    monkeypatch.setattr(embedding_join, "paired_blocks", lambda members, *more: copied.append(members) or paired(members, *more))
    vectors = spark.createDataFrame(made_up_vectors(), SCHEMA)
    double = vectors.withColumn("embedding", vectors.embedding.cast("array<double>"))
    one, other = (sorted(map(str, embedding_join.near_duplicates(x).collect())) for x in (vectors, double))
    assert one == other
    assert [x.schema["embedding"].dataType.simpleString() for x in copied] == ["array<float>", "array<double>"]
    plan = copied[0]._jdf.queryExecution().executedPlan().toString()
    assert "Pandas" not in plan and "Python" not in plan
