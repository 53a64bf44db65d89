"""Recommendations: the shape and the hit share of top-k lists; dense numbering."""

import numpy as np
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import functions as F

from ringload.operators.upsert import latest_by_key
from ringload.plans import models
from ringload.plans.ratings import RATING_KEYS, RATING_ORDER, ratings


def test_top_k_lists(spark, sf001):
    out = models.als_recommend_top_k(spark, sf001).toPandas()
    catalog = set(spark.read.parquet(f"{sf001}/catalog.parquet").toPandas().item_id)
    train = models.training_ratings(spark, sf001).toPandas()
    rated = train.groupby("user_id").item_id.agg(set)
    assert set(out.user_id) == set(rated.index) and set(out.item_id) <= catalog
    lists = {}
    for user, g in out.sort_values("position").groupby("user_id"):
        assert list(g.position) == list(range(1, 11)) and g.item_id.is_unique
        assert (g.score.diff().dropna() <= 0).all()
        lists[user] = set(g.item_id)
        assert not lists[user] & rated[user]
    # Later good ratings: the lists must hold nearly as many as the most-rated unrated items do.
    later = latest_by_key(ratings(spark, sf001), RATING_KEYS, RATING_ORDER).where(
        (F.col("write_ts") >= models.TRAIN_BEFORE) & F.col("rating").between(4, 5)
    ).select("user_id", "item_id").toPandas()
    popular = [i for i in train.item_id.value_counts().index if i in catalog]
    hits = most_rated = 0
    for user, item in later.itertuples(index=False):
        if user in lists:
            hits += item in lists[user]
            most_rated += item in [i for i in popular[:400] if i not in rated[user]][:10]
    assert hits >= 0.8 * most_rated > 0
    assert len(set(map(frozenset, lists.values()))) > len(lists) / 2


def test_lists_are_exact_without_ranking_every_item(spark, monkeypatch):
    # Made-up ratings: user 0 has rated the 300 items with the greatest weights, the others 20 items each.
    pairs = [(0, i) for i in range(300)] + [(u, (u * 37 + j * j) % 1000) for u in range(1, 30) for j in range(20)] + [(30, i) for i in range(1000)]
    rated = spark.createDataFrame(sorted(set(pairs)), "u int, i int")
    model = ALS(rank=4, maxIter=2, seed=1, userCol="u", itemCol="i", ratingCol="r").fit(rated.withColumn("r", F.lit(1.0) + (F.col("u") + F.col("i")) % 5))
    model = models.weighted_by_item(model, spark.range(1000).selectExpr("cast(id as int) i", "1 / (1 + id) weight"))
    users, items = ({r.id: np.array(r.features) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    want = {}
    for u, factors in users.items():
        unrated = sorted(set(items) - {i for v, i in pairs if v == u})
        want[u] = sorted((float(factors @ items[i]) for i in unrated), reverse=True)[:2]
    ranked, recommend = [], ALSModel.recommendForUserSubset

    def counted(self, dataset, k):
        ranked.append(dataset.count() * self.itemFactors.count())
        return recommend(self, dataset, k)

    monkeypatch.setattr(ALSModel, "recommendForUserSubset", counted)
    lists = {u: [] for u in users}
    for r in models.top_unrated(model, rated, 2).orderBy("u", "position").collect():
        assert (r.u, r.i) not in pairs and np.isclose(r.score, users[r.u] @ items[r.i], rtol=1e-4)
        lists[r.u].append(r.score)
        assert r.position == len(lists[r.u])
    assert all(len(lists[u]) == len(want[u]) and np.allclose(lists[u], want[u], rtol=1e-4) for u in users)
    assert sum(ranked) < len(users) * len(items) / 2


def test_dense_numbering_is_dense_ordered_and_unique(spark):
    # Made-up ids spread over several partitions, with repeats.
    df = spark.createDataFrame([(i * 7919 % 1000,) for i in range(3000)], "k bigint").repartition(5)
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        got = models.dense_numbering(df.distinct(), [F.col("k")], "n").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    pairs = sorted((r.k, r.n) for r in got)
    assert [n for _, n in pairs] == list(range(len(pairs)))


def test_numbers_stay_distinct_with_a_carried_column(spark):
    df = spark.range(0, 400_000, 1, 8).selectExpr("hash(id) as k", "id", "repeat(cast(id as string), 20) as carried")
    got = models.dense_numbering(df, [F.col("k"), F.col("id")], "n").agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (400_000, 0, 399_999)
