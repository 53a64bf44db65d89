"""Jobs over ``user_recs``: recommendation lists exported to keyed tables.

A list is keyed by (user_id, config_id); the latest list wins by
``write_ts``, then ``generated_at``, then ``batch_row`` (equal batch_row
means an exact repeat). Lists carry ``items`` as ``it-<item_id>`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.json import encode
from ringload.operators.effects import parameter_shares
from ringload.operators.history import known_at
from ringload.operators.layout import partitions_for_bytes
from ringload.operators.normalize import normalize_rows as _normalize_rows
from ringload.operators.normalize import violations
from ringload.operators.tokens import layout_by_token as _layout_by_token
from ringload.operators.ttl import expire_by_ttl as _expire_by_ttl
from ringload.operators.upsert import latest_by_key
from ringload.plans.configs import DESCRIPTION_FIELDS, configs, description, with_signature
from ringload.plans.export import export_bulk as _export_bulk
from ringload.plans.export import export_frame
from ringload.plans.keyed_table import KeyedTable
from ringload.plans.ratings import RATING_KEYS, export_daily_ratings, likes, ratings
from ringload.session import fresh_dir, table_path
from ringload.sources.parquet import input_bytes, scan_parquet

REC_KEYS = ("user_id", "config_id")
REC_ORDER = ("write_ts", "generated_at", "batch_row")
RECS_TTL = 604800
RECS_AS_OF = 1775001600  # 2026-04-01 00:00:00 UTC


def user_recs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return scan_parquet(spark, table_path(sf_dir, "user_recs"))


def item_id_of(element: Column) -> Column:
    """bigint id from an ``it-<digits>`` element; null for anything else."""
    digits = F.regexp_extract(element, r"^it-([0-9]+)$", 1)
    return F.when(element.rlike(r"^it-[0-9]+$"), digits.try_cast("bigint"))


def export_bulk(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Bulk-export user_recs keyed by (user_id, config_id) with a 7-day TTL; read live rows."""
    path = table_path(sf_dir, "user_recs")
    target = target or fresh_dir(spark, "export_bulk")
    _export_bulk(
        spark, path, target, keys=REC_KEYS, keyspace="recs", table="user_recs", ttl=RECS_TTL,
        order_by=REC_ORDER, write_time="write_ts",
    )
    return KeyedTable(spark, target).read(as_of=RECS_AS_OF)


def export_recs_by_signature(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Latest list per (model signature, user), exported with a 7-day TTL and read back.

    Configurations sharing a signature merge into one key, as the key says.
    """
    path = table_path(sf_dir, "user_recs")
    sigs = with_signature(configs(spark, sf_dir)).select("config_id", "signature")
    rows = user_recs(spark, sf_dir).join(sigs, "config_id").select(
        "signature", "user_id", "config_id", "items", "scores", "generated_at", "write_ts", "batch_row"
    )
    target = target or fresh_dir(spark, "export_recs_by_signature")
    export_frame(
        rows, f"{path}#by_signature", target, keys=("signature", "user_id"), keyspace="recs",
        table="by_signature", ttl=RECS_TTL, order_by=REC_ORDER, write_time="write_ts",
        n_bytes=input_bytes(spark, path),
    )
    out = KeyedTable(spark, target).read(as_of=RECS_AS_OF)
    return out.select("signature", "user_id", "config_id", "items", "scores", "generated_at", "write_ts")


def normalize_rows(spark: SparkSession, sf_dir: str, nulls: str = "keep") -> DataFrame:
    """user_recs cells converted to the keyed table's types under a null policy."""
    return _normalize_rows(user_recs(spark, sf_dir), nulls)


def null_text_violations(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Rows the strict null policy rejects, one row per (batch_row, column, reason).

    Rows without faults are exported under the strict policy; the faults go
    to a quarantine table beside it. Both come from one scan, tagged once.
    """
    path = table_path(sf_dir, "user_recs")
    target = target or fresh_dir(spark, "null_text_violations")
    tagged = user_recs(spark, sf_dir)
    tagged = tagged.withColumn("_faults", violations(tagged))
    clean = tagged.where(F.size("_faults") == 0).drop("_faults")
    export_frame(
        clean, f"{path}#clean", f"{target}/table", keys=REC_KEYS, keyspace="recs",
        table="user_recs", order_by=REC_ORDER, nulls="error", n_bytes=input_bytes(spark, path),
    )
    faults = (
        tagged.where(F.size("_faults") > 0)
        .select("batch_row", "user_id", "config_id", F.explode("_faults").alias("f"))
        .select("batch_row", "user_id", "config_id", F.col("f.column").alias("column"),
                F.col("f.reason").alias("reason"))
        .dropDuplicates(["batch_row", "column", "reason"])
    )
    faults.write.parquet(f"{target}/quarantine")
    return spark.read.parquet(f"{target}/quarantine")


def layout_by_token(spark: SparkSession, sf_dir: str, n_ranges: int = 16,
                    target: str | None = None) -> DataFrame:
    """Ring token and range of every list's user_id; each file written holds one range, in token order."""
    target = target or fresh_dir(spark, "layout_by_token")
    laid = _layout_by_token(
        user_recs(spark, sf_dir).select("user_id", "config_id", "batch_row"), "user_id", n_ranges,
        ["config_id"], max(n_ranges, partitions_for_bytes(input_bytes(spark, table_path(sf_dir, "user_recs")))),
    )
    laid.write.partitionBy("range_id").parquet(target)
    return spark.read.parquet(target).select("user_id", "config_id", "batch_row", "token", "range_id")


def approx_row_size_quantiles(spark: SparkSession, sf_dir: str, accuracy: int = 10000) -> DataFrame:
    """Exact rows and max size, approximate median and 99th percentile of row size.

    Row size is the UTF-8 length of the row as compact JSON with null fields
    written. Percentiles come from Spark's mergeable quantile sketch
    (relative rank error 1/accuracy).
    """
    df = user_recs(spark, sf_dir)
    size = F.octet_length(encode(F.struct(*[F.col(c) for c in df.columns]))).cast("bigint")
    q = F.percentile_approx(F.col("size"), [0.5, 0.99], accuracy)
    return df.select(size.alias("size")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("size").alias("max_bytes"),
        q.alias("q"),
    ).select("rows", "max_bytes", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def recs_item_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per configuration: distinct catalog items reached, unknown items, catalog share."""
    cat = scan_parquet(spark, table_path(sf_dir, "catalog")).select("item_id")
    pairs = (
        user_recs(spark, sf_dir)
        .select("config_id", F.explode("items").alias("el"))
        .select("config_id", item_id_of(F.col("el")).alias("item_id"))
        .where(F.col("item_id").isNotNull())
        .distinct()
    )
    known = cat.select("item_id", F.lit(True).alias("known"))
    total = cat.agg(F.count(F.lit(1))).scalar()
    configs_seen = user_recs(spark, sf_dir).select("config_id").distinct()
    per = (
        pairs.join(known, "item_id", "left")
        .groupBy("config_id")
        .agg(
            F.count_if(F.col("known").isNotNull()).alias("distinct_items"),
            F.count_if(F.col("known").isNull()).alias("unknown_items"),
        )
    )
    return (
        configs_seen.join(per, "config_id", "left")
        .select(
            "config_id",
            F.coalesce("distinct_items", F.lit(0)).cast("bigint").alias("distinct_items"),
            F.coalesce("unknown_items", F.lit(0)).cast("bigint").alias("unknown_items"),
        )
        .withColumn("coverage", F.col("distinct_items") / total)
    )


def recs_catalog_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each list unnested into ranked items, with catalog titles (unknown items kept)."""
    cat = scan_parquet(spark, table_path(sf_dir, "catalog")).select("item_id", "title")
    lists = user_recs(spark, sf_dir).dropDuplicates(["batch_row"])
    ranked = lists.select(
        "batch_row", "user_id", "config_id", "scores", F.posexplode("items").alias("p", "el")
    ).select(
        "batch_row", "user_id", "config_id",
        (F.col("p") + 1).cast("int").alias("position"),
        item_id_of(F.col("el")).alias("item_id"),
        F.try_element_at("scores", (F.col("p") + 1).cast("int")).alias("score"),
    )
    return ranked.join(cat, "item_id", "left").select(
        "batch_row", "user_id", "config_id", "position", "item_id", "score", "title"
    )


NORMALIZE_ROWS_SQL = "select * from user_recs"

EXPORT_BULK_SQL = """
select * from (
  select * from user_recs
  qualify row_number() over (partition by user_id, config_id
                             order by write_ts desc, generated_at desc, batch_row desc) = 1
) where write_ts + 604800 > 1775001600
"""

RECS_CATALOG_JOIN_SQL = """
with l as (select * from user_recs qualify row_number() over (partition by batch_row) = 1),
u as (select batch_row, user_id, config_id, scores, unnest(items) as el,
             generate_subscripts(items, 1) as position from l)
select u.batch_row, u.user_id, u.config_id, u.position::int as position,
       case when regexp_full_match(u.el, 'it-[0-9]+') then try_cast(substr(u.el, 4) as bigint) end as item_id,
       u.scores[u.position] as score, c.title
from u left join catalog c
  on c.item_id = case when regexp_full_match(u.el, 'it-[0-9]+') then try_cast(substr(u.el, 4) as bigint) end
"""

RECS_ITEM_COVERAGE_SQL = """
with p as (
  select distinct config_id, try_cast(substr(el, 4) as bigint) as item_id
  from (select config_id, unnest(items) as el from user_recs)
  where regexp_full_match(el, 'it-[0-9]+')
),
c as (select distinct config_id from user_recs)
select c.config_id,
  count(k.item_id) as distinct_items,
  count(p.item_id) - count(k.item_id) as unknown_items,
  count(k.item_id) / (select count(*) from catalog) as coverage
from c left join p using (config_id) left join catalog k on k.item_id = p.item_id
group by c.config_id
"""


def list_hits(spark: SparkSession, sf_dir: str, live_for: int = RECS_TTL) -> DataFrame:
    """``(batch_row, config_id, hit)`` per list: 1 / the first position whose item its user came to like in time, else null.

    In time is within ``live_for`` seconds after the list's write. A semi-join
    finds the positions, so repeated likes don't multiply rows.
    """
    lists = user_recs(spark, sf_dir).select("batch_row", "user_id", "config_id", "write_ts", "items").dropDuplicates(["batch_row"])
    ranked = lists.select("batch_row", "user_id", "write_ts", F.posexplode("items").alias("at", "element")).select(
        "batch_row", "user_id", "write_ts", "at", item_id_of(F.col("element")).alias("item_id")
    )
    liked = likes(spark, sf_dir).select("user_id", "item_id", F.unix_micros("event_ts").alias("liked_at"))
    r, like = ranked.alias("r"), liked.alias("l")
    in_time = F.expr(f"l.liked_at > r.write_ts * 1000000 and l.liked_at < (r.write_ts + {int(live_for)}) * 1000000")
    same = (F.col("r.user_id") == F.col("l.user_id")) & (F.col("r.item_id") == F.col("l.item_id"))
    hits = r.join(like, same & in_time, "left_semi").groupBy("batch_row").agg((1 / (F.min("at") + 1)).alias("hit"))
    return lists.select("batch_row", "config_id").join(hits, "batch_row", "left")


def recs_hit_rate(spark: SparkSession, sf_dir: str, live_for: int = RECS_TTL) -> DataFrame:
    """Per model signature: how often a user came to like a recommended item while the list was live.

    ``mrr`` is the mean of 1 / a list's first hit position, 0 without one.
    """
    signatures = with_signature(configs(spark, sf_dir)).select("config_id", "signature")
    return list_hits(spark, sf_dir, live_for).join(signatures, "config_id").groupBy("signature").agg(
        F.count("*").alias("lists"), F.count("hit").alias("lists_hit"),
        (F.count("hit") / F.count("*")).alias("hit_rate"), F.avg(F.coalesce("hit", F.lit(0.0))).alias("mrr"),
    )


def parameter_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of the difference between models' hit rates goes with each ALS parameter, and whether chance explains it.

    A model is a distinct description; each counts once, however many lists it has.
    """
    named = configs(spark, sf_dir).select("config_id", description().alias("description"), *(F.col(c).alias(p) for p, c in DESCRIPTION_FIELDS))
    parameters = [p for p, _ in DESCRIPTION_FIELDS]
    models = list_hits(spark, sf_dir).join(named, "config_id").groupBy("description").agg(
        (F.count("hit") / F.count("*")).alias("hit_rate"), *(F.first(p).alias(p) for p in parameters)
    )
    return parameter_shares(models, parameters, "hit_rate")


def recs_documents(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """One JSON document per user of all live recommendation lists with catalog titles, exported by user_id.

    Lists come by config_id and keep the order of their items; elements that
    name no item are left out, and an item without a title has a null one.
    """
    live = latest_by_key(_expire_by_ttl(user_recs(spark, sf_dir), "write_ts", RECS_TTL, RECS_AS_OF), REC_KEYS, REC_ORDER)
    titles = scan_parquet(spark, table_path(sf_dir, "catalog")).select(F.col("item_id").alias("id"), "title")
    items = live.select(*REC_KEYS, F.posexplode("items").alias("at", "element")).select(*REC_KEYS, "at", item_id_of(F.col("element")).alias("id"))
    named = items.where("id is not null").join(titles, "id", "left").groupBy(*REC_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("at", "id", "title"))).alias("found")
    )
    found = F.coalesce(F.transform("found", lambda i: F.struct(i["id"].alias("id"), i["title"].alias("title"))), F.array())
    lists = live.select(*REC_KEYS, "label").join(named, list(REC_KEYS), "left").select(
        "user_id", F.struct(F.col("config_id").alias("config"), "label", found.alias("items")).alias("list")
    )
    docs = lists.groupBy("user_id").agg(F.count("*").alias("lists"), F.array_sort(F.collect_list("list")).alias("all")).select(
        "user_id", "lists", encode(F.struct(F.col("user_id").alias("user"), F.col("all").alias("lists"))).alias("document")
    )
    target = target or fresh_dir(spark, "recs_documents")
    export_frame(docs, f"{table_path(sf_dir, 'user_recs')}#documents", target, keys=("user_id",), keyspace="recs", table="documents", mode="stream")
    return KeyedTable(spark, target).read()


def keyed_lookup(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Look up the ratings that users gave to the items of each configuration's newest list, in a table of daily loads."""
    target = target or fresh_dir(spark, "keyed_lookup")
    export_daily_ratings(spark, sf_dir, target, key_filters=True)
    newest = latest_by_key(user_recs(spark, sf_dir), ["config_id"], ["generated_at", "batch_row"])
    named = newest.select("user_id", F.explode("items").alias("item")).select("user_id", item_id_of(F.col("item")).alias("item_id"))
    found = KeyedTable(spark, target).lookup(named.where("item_id is not null"))
    return found.select(
        *RATING_KEYS, F.col("row").isNotNull().alias("found"), "row.rating_id", "row.rating", "row.event_ts", "row.write_ts", "files_opened", "table_files"
    )


def recs_already_rated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommended items that the user had rated when the list was made, with the rating known then."""
    lists = user_recs(spark, sf_dir).dropDuplicates(["batch_row"])
    items = lists.select("batch_row", "user_id", "config_id", "generated_at", F.posexplode("items").alias("at", "item"))
    asked = items.select("batch_row", (F.col("at") + 1).alias("position"), "user_id", "config_id", item_id_of(F.col("item")).alias("item_id"), "generated_at")
    writes = ratings(spark, sf_dir).select(*RATING_KEYS, "write_ts", "seq", "rating_id", "rating")
    whole_seconds = F.floor(F.unix_micros("generated_at") / 1_000_000)
    known = known_at(asked, writes, RATING_KEYS, whole_seconds, "write_ts", ("seq", "rating_id"))
    return known.select("batch_row", "position", "user_id", "config_id", "item_id", "known.rating_id", "known.rating")


RECS_ALREADY_RATED_SQL = """
with lists as (select distinct on (batch_row) * from user_recs),
items as (select batch_row, user_id, config_id, generated_at, unnest(items) as item, generate_subscripts(items, 1) as position from lists),
asked as (select *, try_cast(substr(item, 4) as bigint) as item_id, floor(epoch_us(generated_at) / 1e6)::bigint as t
          from items where regexp_full_match(item, 'it-[0-9]+')),
writes as (select distinct on (user_id, item_id, write_ts) * from ratings order by user_id, item_id, write_ts, seq desc, rating_id desc)
select a.batch_row, a.position, a.user_id, a.config_id, a.item_id, w.rating_id, w.rating
from asked a asof join writes w on a.user_id = w.user_id and a.item_id = w.item_id and a.t >= w.write_ts
"""

RECS_HIT_RATE_SQL = """
with lists as (select * from user_recs qualify row_number() over (partition by batch_row) = 1),
i as (select batch_row, user_id, write_ts, unnest(items) as element, generate_subscripts(items, 1) as position from lists),
h as (
  select batch_row, min(position) as position from i join ratings r
    on r.user_id = i.user_id and regexp_full_match(element, 'it-[0-9]+') and r.item_id = try_cast(substr(element, 4) as bigint)
  where rating between 4 and 5 and epoch_us(event_ts) > i.write_ts * 1000000 and epoch_us(event_ts) < (i.write_ts + 604800) * 1000000
  group by batch_row
)
select config_id, count(*) as lists, count(position) as lists_hit, sum(coalesce(1 / position, 0)) as reciprocal
from lists left join h using (batch_row) where config_id in (select config_id from als_configs) group by config_id
"""
