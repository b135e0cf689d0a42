"""The best inner products against a full matrix of them, on drawn vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlekit.llm import vector_search
from candlekit.llm.vector_search import most_similar, segment_statistics, whole_steps

SCHEMA = "vec_id bigint, embedding array<bigint>, score string"


def plain_search(queries, vectors, k):
    width = max(len(v) for _, v in vectors)
    filled = [(i, np.array(v + [0] * (width - len(v)))) for i, v in vectors]
    for own, query in {i: v for i, v in queries}.items():
        query = np.array(query + [0] * (width - len(query)))
        best = sorted((-int(query @ v), i) for i, v in filled if i != own)[:k]
        yield from ((own, rank, i, -score) for rank, (score, i) in enumerate(best, 1))


@pytest.mark.parametrize("values", [1 << 20, 300])
@pytest.mark.parametrize("spread", [2, 100])
def test_search_matches_the_full_matrix(spark, monkeypatch, values, spread):
    monkeypatch.setattr(vector_search, "BLOCK_VALUES", values)
    monkeypatch.setattr(vector_search, "PAIRS", 1500)
    draw = np.random.default_rng(spread)
    near = draw.integers(-9, 9, (6, 20)) * 50
    vectors = [(i, (near[i % 6] + draw.integers(-spread, spread, 20)).tolist()) for i in range(400)]
    vectors += [(1000 + i, vectors[7][1]) for i in range(30)]  # ties
    vectors += [(2000, [5] * 3), (2001, []), (2002, [10**6] * 25), (-3, [0] * 20)]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors], SCHEMA).repartition(3)
    odd = spark.createDataFrame([(None, [1] * 20, "x"), (9999, None, "x")], SCHEMA)
    queries = [(i, v) for i, v in vectors if i % 25 == 0 or i > 1990]
    asked = table.where("vec_id % 25 = 0 or vec_id > 1990").union(odd)
    got = most_similar(asked.union(asked), table.union(odd), k=4)
    assert sorted(map(tuple, got.collect())) == sorted(plain_search(queries, vectors, 4))


def test_few_candidates_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [3, 4], ""), (2, [1, 0], "")], SCHEMA)
    assert [tuple(r) for r in most_similar(table.where("vec_id = 1"), table).collect()] == [(1, 1, 2, 3)]
    assert most_similar(table.limit(0), table).count() == 0
    assert most_similar(table, table.limit(0)).count() == 0


def test_statistics_bound_every_product():
    rows = np.random.default_rng(1).integers(-300, 300, (50, 30))
    for segments in (1, 4, 7, 30):
        part = segment_statistics(rows, segments)
        assert (part @ part.T + 1e-6 >= rows @ rows.T).all()


def test_whole_steps_reject_odd_components(spark):
    rows = [([0.5, -0.001],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    assert [r[0] for r in table.select(whole_steps(F.col("v"))).collect()] == [[128, -1], None, None, None, None, []]
