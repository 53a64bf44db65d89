"""Recommend items to users with an ALS model of the ratings.

Training data is the upserted ratings table (latest write per key) before
2026-03-18, with ratings in [0.5, 5]. ALS needs integer ids, so user and item
ids get dense indexes, numbered on the JVM from a distributed sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringload.operators.upsert import latest_by_key
from ringload.plans.configs import configs, with_signature
from ringload.plans.export import export_frame
from ringload.plans.keyed_table import KeyedTable
from ringload.plans.ratings import RATING_KEYS, RATING_ORDER, ratings
from ringload.session import fresh_dir, table_path
from ringload.sources.parquet import input_bytes, scan_parquet

TRAIN_BEFORE = 1773792000  # 2026-03-18 00:00:00 UTC
TOP_K = 10
RECS_TTL = 604800


def dense_numbering(df: DataFrame, order: list, name: str, first: int = 0) -> DataFrame:
    """``df`` with ``name`` = first, first+1, ... in ``order``, computed on the JVM.

    A global sort range-partitions the rows; every row's number is its
    partition's offset (from a table of one count per partition, so bounded
    by the partition count, not the data) plus its position in the partition.
    The sorted rows are written once with their partition and position: a
    second sort could draw its range bounds elsewhere.
    """
    spark, path = df.sparkSession, fresh_dir(df.sparkSession, "numbered")
    placed = df.orderBy(*order).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    placed.write.parquet(path)
    ordered = spark.read.schema(placed.schema).parquet(path)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off")
    )
    return ordered.join(F.broadcast(offsets), "_pid").withColumn(
        name, F.col("_off") + F.col("_pos") + F.lit(first)
    ).drop("_pid", "_pos", "_off")


def _dense_index(ids: DataFrame, col: str, idx: str) -> DataFrame:
    """Dense 0..n-1 integer index of the distinct values of ``col``."""
    numbered = dense_numbering(ids.select(col).distinct(), [F.col(col)], idx)
    return numbered.withColumn(idx, F.col(idx).cast("int"))


def training_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ratings to train on, with dense indexes ``u`` and ``i``, from a written table that every pass of ALS reads."""
    r = latest_by_key(ratings(spark, sf_dir), RATING_KEYS, RATING_ORDER)
    r = r.where(F.col("rating").between(0.5, 5.0) & (F.col("write_ts") < TRAIN_BEFORE)).select("user_id", "item_id", "rating")
    return _written(r.join(_dense_index(r, "user_id", "u"), "user_id").join(_dense_index(r, "item_id", "i"), "item_id"), "als_training")


def fitted(train: DataFrame, config) -> ALSModel:
    """ALS with one registered configuration."""
    als = ALS(
        rank=int(config["rank"]),
        maxIter=int(config["max_iter"]),
        regParam=float(config["reg_param"]),
        alpha=float(config["alpha"]),
        implicitPrefs=bool(config["implicit_prefs"]),
        numUserBlocks=int(config["user_blocks"]),
        numItemBlocks=int(config["item_blocks"]),
        nonnegative=bool(config["nonnegative"]),
        userCol="u",
        itemCol="i",
        ratingCol="rating",
    )
    if config["seed"] is not None:
        als.setSeed(int(config["seed"]))
    return als.fit(train)


def _written(df: DataFrame, name: str) -> DataFrame:
    """``df`` read back from a new table, so that later steps don't compute it again."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_item_factors(model: ALSModel, factors: DataFrame) -> ALSModel:
    """The model with the item factors ``factors`` (``id``, ``features``) in place of its own."""
    path = fresh_dir(model.itemFactors.sparkSession, "als_model")
    model.save(path)
    factors.write.mode("overwrite").parquet(f"{path}/itemFactors")
    return ALSModel.load(path)


def weighted_by_item(model: ALSModel, weights: DataFrame) -> ALSModel:
    """The model with every prediction multiplied by its item's ``weight``; items without one are never recommended.

    A prediction is the product of a user's and an item's factors, so the
    weight goes into the item's factors. ``weights`` has ``i`` and ``weight``.
    """
    return with_item_factors(model, model.itemFactors.join(weights, F.col("id") == F.col("i")).select(
        "id", F.transform("features", lambda x: (x * F.col("weight")).cast("float")).alias("features")
    ))


def _best_unrated(model: ALSModel, rated: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of the model's items for each user in ``rated``, without those listed there.

    ``rated`` has a user's rated items of the model, or one null item. A user
    with n of them needs the best k + n items, of which at most n fall away.
    Users are served in classes of up to 1, 4, 16, ... rated items, so that no
    class asks for more than k plus four times its users' own.
    """
    sizes = rated.groupBy("u").agg(F.ceil(F.log2(F.greatest(F.count("i"), F.lit(1))) / 2).cast("int").alias("size"))
    found = [
        model.recommendForUserSubset(sizes.where(F.col("size") == size), k + 4**size)
        for size in [r["size"] for r in sizes.select("size").distinct().collect()] or [0]
    ]
    listed = reduce(DataFrame.unionByName, found).select("u", F.inline("recommendations")).withColumnRenamed("rating", "score")
    listed = listed.join(rated, ["u", "i"], "left_anti")
    order = Window.partitionBy("u").orderBy(F.desc("score"), "i")
    return listed.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)


def top_unrated(model: ALSModel, rated: DataFrame, k: int) -> DataFrame:
    """Each user's ``k`` best items not in ``rated``: ``(u, i, score, position)``.

    A score is at most the length of the user's factors times that of the
    item's. So users are ranked against the 64 k items with the longest factors,
    and a list is final once its last score is above what the longest item left
    out could reach. The other users go on with eight times as many items, in
    the end with all.
    """
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + F.pow(x, F.lit(2))))
    users = model.userFactors.select(F.col("id").alias("u"), length.alias("length")).join(rated.select("u").distinct(), "u", "left_semi")
    items = dense_numbering(model.itemFactors.withColumn("length", length), [F.desc("length"), F.col("id")], "place")
    head, final = 64 * k, []
    while True:
        longest = items.where(F.col("place") < head)
        left_out = items.where(F.col("place") == head).select("length").first()
        rated_longest = rated.join(longest.select(F.col("id").alias("i")), "i", "left_semi")
        rated_longest = _written(users.join(rated_longest, "u", "left").select("u", "i"), "als_rated")
        ranked = _written(_best_unrated(with_item_factors(model, longest.select("id", "features")), rated_longest, k), "als_ranked")
        if left_out is None:
            final.append(ranked)
            break
        # Scores are sums of single-precision products: the margin covers their rounding.
        reach = F.col("length") * left_out["length"] * 1.0001
        done = ranked.where(F.col("position") == k).join(users, "u").where(F.col("score") > reach).select("u")
        final.append(ranked.join(done, "u", "left_semi"))
        users = users.join(done, "u", "left_anti")
        if users.isEmpty():
            break
        head *= 8
    return reduce(DataFrame.unionByName, final)


def als_recommend_top_k(spark: SparkSession, sf_dir: str, k: int = TOP_K, target: str | None = None) -> DataFrame:
    """Fit the smallest explicit configuration; write each user's top-k unrated catalog items.

    Score: the predicted rating times the item's share of training ratings,
    since a good rating can only follow where the item is rated at all.
    """
    config = with_signature(configs(spark, sf_dir)).where(~F.col("implicit_prefs")).orderBy("config_id").first()
    train = training_ratings(spark, sf_dir)
    catalog = scan_parquet(spark, table_path(sf_dir, "catalog")).select("item_id")
    weights = train.join(catalog, "item_id", "left_semi").groupBy("i").agg((F.count("*") / train.count()).alias("weight"))
    top = top_unrated(weighted_by_item(fitted(train, config), weights), train.select("u", "i"), k)
    users, items = train.select("u", "user_id").distinct(), train.select("i", "item_id").distinct()
    out = top.join(users, "u").join(items, "i").select("user_id", "position", "item_id", "score")
    lists = fresh_dir(spark, "als_lists")
    out.write.parquet(lists)
    target = target or fresh_dir(spark, "als_recommend_top_k")
    export_frame(
        scan_parquet(spark, lists), f"model:{config['signature']}", target, keys=("user_id", "position"), keyspace="recs",
        table="top_k", ttl=RECS_TTL, n_bytes=input_bytes(spark, lists),
        properties={"model_signature": config["signature"], "config_id": str(config["config_id"])},
    )
    return KeyedTable(spark, target).read()
