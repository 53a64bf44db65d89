"""Jobs over the ``events`` table: latest event per user and type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringload.functions.json import decode_strict
from ringload.operators.ttl import expire_by_ttl
from ringload.operators.upsert import latest_by_key
from ringload.plans.export import export_frame
from ringload.plans.keyed_table import KeyedTable
from ringload.session import fresh_dir, table_path
from ringload.sources.parquet import input_bytes, scan_parquet

EVENT_KEYS = ("user_id", "event_type")
EVENT_ORDER = ("ts", "event_id")


def latest_event_per_user_type(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Each user's latest event of each type, with ``props.k`` decoded.

    ``props`` is decoded strictly over the whole input (malformed JSON fails
    the job), the rows are bulk-exported keyed by (user_id, event_type), and
    the table is read back: greatest ``ts`` wins, then greatest ``event_id``.
    """
    path = table_path(sf_dir, "events")
    events = scan_parquet(spark, path)
    with_k = events.withColumn("k", decode_strict("props", "k bigint").getField("k"))
    target = target or fresh_dir(spark, "latest_event_per_user_type")
    export_frame(
        with_k, f"{path}#k", target, keys=EVENT_KEYS, keyspace="events", table="latest_event",
        order_by=EVENT_ORDER, n_bytes=input_bytes(spark, path),
    )
    out = KeyedTable(spark, target).read()
    return out.select("user_id", "event_type", "event_id", "ts", "value", "props", "k")


EVENTS_LIVE_TTL = 259200
EVENTS_AS_OF = "2024-01-31T00:00:00"


def events_live_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The events table keyed by (user_id, event_type), ``ts`` as write time, under a TTL.

    This is the keyed table's read view computed straight from the events:
    the TTL filter goes first (the ordering starts with the write time, so an
    expired winner means every older write expired too) and reaches the scan.
    """
    events = scan_parquet(spark, table_path(sf_dir, "events"))
    live = expire_by_ttl(events, "ts", EVENTS_LIVE_TTL, EVENTS_AS_OF)
    out = latest_by_key(live, EVENT_KEYS, EVENT_ORDER)
    return out.select("user_id", "event_type", "event_id", "ts", "value", "props")


LATEST_EVENT_PER_USER_TYPE_SQL = """
select user_id, event_type, event_id, ts, value, props,
       cast(json_extract(props, '$.k') as bigint) as k
from events
qualify row_number() over (partition by user_id, event_type order by ts desc, event_id desc) = 1
"""

EVENTS_LIVE_KEYS_SQL = """
select user_id, event_type, event_id, ts, value, props
from events
qualify row_number() over (partition by user_id, event_type order by ts desc, event_id desc) = 1
  and ts + interval 259200 second > timestamp '2024-01-31 00:00:00'
"""
