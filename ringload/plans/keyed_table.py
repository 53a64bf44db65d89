"""A primary-keyed table stored as Parquet loads with completion markers.

Layout under the table folder::

    _spec.json                         schema, keys, TTL, GC grace, ordering, CQL text
    loads/<load_id>/<attempt>/         the rows of one attempt at one load
    _markers/<load_id>.json            written only after the attempt committed
    _filters/<load_id>-<attempt>/      which files may hold a key, for tables that are looked up

Readers see only loads that have a marker, and only the attempt the marker
names, so a failed or half-written attempt is never visible and a rerun
writes a fresh attempt instead of touching the old one. Every stored row
carries ``_load_ts`` (when its load started, in microseconds), which breaks
ties in favour of the later load.

The live view is the keyed-store semantics computed by Spark: drop rows whose
time to live has passed, then keep the latest write per key, taken whole.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import hashlib
import json
import math
import re
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringload.functions import cql
from ringload.operators.throttle import SEND, SEND_TYPE, send_log
from ringload.operators.ttl import epoch_seconds, live_condition
from ringload.operators.upsert import latest_by_key
from ringload.plans.key_filters import files_to_open, write_key_filters
from ringload.sources import fs

LOAD_TS = "_load_ts"
SPEC_FILE = "_spec.json"
MARKERS_DIR = "_markers"
# Up to this many markers are read one by one; beyond it a Spark job reads them all.
DIRECT_MARKER_READS = 16
LOADS_DIR = "loads"
FILTERS_DIR = "_filters"
# Parquet can be cut between row groups only. Small ones let many tasks read a file, each sorting a small part of it.
ROW_GROUPS = {"parquet.block.size": 32 << 20}

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("input", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("load_ts", T.LongType()),
        T.StructField("committed_at", T.StringType()),
        T.StructField("replaces", T.ArrayType(T.StringType())),
        T.StructField("newest_write", T.LongType()),
        T.StructField("loads", T.LongType()),
        T.StructField("loaded_rows", T.LongType()),
    ]
)

#: Loads of one tier that are merged: a tier's loads are up to this many times as large as its smallest.
FAN_IN = 8


def most_open_loads(loads: int) -> int:
    """How many loads readers may have to scan after so many were written."""
    return 3 + int(3 * math.log2(max(loads, 1)))


def loads_to_merge(sizes: Sequence[int], written: int, fan_in: int = FAN_IN) -> list[int]:
    """Positions of the loads to merge next, given the rows that went into each open load; empty if none.

    As in log-structured storage, loads of like size go together once there
    are ``fan_in`` of them, along with those of the tier that the result
    falls into if that fills it too. Each merge makes a row's load at least
    that many times as large, so a row is rewritten about log(loads) times.
    If sizes are too uneven for that, the smallest loads are merged before
    there are more than :func:`most_open_loads`.
    """
    tier = lambda size: int(math.log(max(size, 1), fan_in) + 1e-9)
    tiers: dict[int, list[int]] = {}
    for i, size in enumerate(sizes):
        tiers.setdefault(tier(size), []).append(i)
    chosen: list[int] = []
    for level in sorted(tiers):
        if chosen and tier(sum(sizes[i] for i in chosen)) < level:
            break
        if len(tiers[level]) + bool(chosen) >= fan_in:
            chosen += tiers[level]
    if not chosen and len(sizes) > most_open_loads(written):
        by_size = sorted(range(len(sizes)), key=lambda i: sizes[i])
        chosen = by_size[: len(sizes) // 2 + 1]
    return chosen


def write_seconds(df: DataFrame, write_time: str | None):
    """The write-time column as epoch seconds, or None where loads cannot be pruned.

    Epoch-second integers and time-zoned timestamps qualify; wall-clock
    timestamps (without zone) are left out rather than guessed.
    """
    if not write_time or write_time not in df.columns:
        return None
    dtype = df.schema[write_time].dataType
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.col(write_time).cast("bigint")
    if isinstance(dtype, T.TimestampType):
        return F.ceil(F.unix_micros(F.col(write_time)) / 1_000_000)
    return None


class SpecConflict(ValueError):
    """A write whose columns, types, keys or options differ from the stored spec."""


class NullKeyError(ValueError):
    """A primary-key column holds a null; the load is refused before any write."""


def load_id_for(input_uri: str) -> str:
    """Stable id of one input within a table (hash of the input identity)."""
    return hashlib.sha1(input_uri.encode("utf-8")).hexdigest()[:20]


@dataclasses.dataclass(frozen=True)
class TableSpec:
    """Definition of a keyed table, fixed by its first write.

    ``order_by`` names the columns that decide the latest write of a key
    (greater wins, compared left to right); ``write_time`` names the column
    holding each row's write time (epoch seconds or timestamp) for TTL.
    """

    keyspace: str
    table: str
    schema: T.StructType
    keys: tuple[str, ...]
    ttl: int | None = None
    gc_grace: int | None = None
    order_by: tuple[str, ...] = ()
    write_time: str | None = None
    properties: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def __post_init__(self):
        object.__setattr__(self, "keys", tuple(self.keys))
        object.__setattr__(self, "order_by", tuple(self.order_by))
        if self.ttl is not None and self.ttl < 0:
            object.__setattr__(self, "ttl", None)
        if self.gc_grace is not None and self.gc_grace < 0:
            object.__setattr__(self, "gc_grace", None)

    # -- validation and text ---------------------------------------------------
    def validate(self) -> "TableSpec":
        names = self.schema.fieldNames()
        for ident in (self.keyspace, self.table, *names):
            if not _IDENT.match(ident):
                raise SpecConflict(f"invalid identifier: {ident!r}")
        if not self.keys:
            raise SpecConflict("a keyed table needs at least one key column")
        for k in (*self.keys, *self.order_by, *([self.write_time] if self.write_time else [])):
            if k not in names:
                raise SpecConflict(f"column {k!r} is not in the schema")
        if len(set(self.keys)) != len(self.keys):
            raise SpecConflict("repeated key column")
        self.create_statement  # raises UnsupportedType for struct/interval columns
        return self

    @property
    def columns(self) -> list[tuple[str, str]]:
        return cql.schema_columns(self.schema)

    @property
    def create_statement(self) -> str:
        return cql.create_statement(
            self.keyspace, self.table, self.columns, self.keys, self.ttl, self.gc_grace
        )

    @property
    def insert_statement(self) -> str:
        return cql.insert_statement(self.keyspace, self.table, self.schema.fieldNames())

    # -- storage ---------------------------------------------------------------
    def to_json(self) -> str:
        return json.dumps(
            {
                "keyspace": self.keyspace,
                "table": self.table,
                "schema": json.loads(self.schema.json()),
                "keys": list(self.keys),
                "ttl": self.ttl,
                "gc_grace": self.gc_grace,
                "order_by": list(self.order_by),
                "write_time": self.write_time,
                "properties": dict(self.properties),
                "create_statement": self.create_statement,
                "insert_statement": self.insert_statement,
            },
            indent=2,
        )

    @classmethod
    def from_json(cls, text: str) -> "TableSpec":
        d = json.loads(text)
        return cls(
            keyspace=d["keyspace"],
            table=d["table"],
            schema=T.StructType.fromJson(d["schema"]),
            keys=tuple(d["keys"]),
            ttl=d.get("ttl"),
            gc_grace=d.get("gc_grace"),
            order_by=tuple(d.get("order_by") or ()),
            write_time=d.get("write_time"),
            properties=d.get("properties") or {},
        )

    def conflict_with(self, other: "TableSpec") -> str | None:
        """Why ``other`` cannot write into a table defined by ``self``, or None.

        Column order alone is no conflict: later rows bind by name.
        """
        mine = {(f.name.lower(), f.dataType.simpleString()) for f in self.schema.fields}
        theirs = {(f.name.lower(), f.dataType.simpleString()) for f in other.schema.fields}
        if mine != theirs:
            return "columns"
        if [k.lower() for k in self.keys] != [k.lower() for k in other.keys]:
            return "keys"
        if (self.ttl, self.gc_grace) != (other.ttl, other.gc_grace):
            return "options"
        return None


@dataclasses.dataclass(frozen=True)
class LoadResult:
    load_id: str
    skipped: bool
    rows: int | None = None
    path: str | None = None


class KeyedTable:
    """A keyed table rooted at ``path`` on the session's file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    # -- spec ------------------------------------------------------------------
    @property
    def _spec_path(self) -> str:
        return f"{self.path}/{SPEC_FILE}"

    def spec(self) -> TableSpec | None:
        if not fs.exists(self.spark, self._spec_path):
            return None
        return TableSpec.from_json(fs.read_text(self.spark, self._spec_path))

    def check_spec(self, spec: TableSpec) -> TableSpec:
        """The spec writes must follow: the stored one, after checking ``spec`` fits it."""
        spec.validate()
        stored = self.spec()
        if stored is None:
            return spec
        reason = stored.conflict_with(spec)
        if reason:
            raise SpecConflict(
                f"{reason} differ from the table definition at {self.path}: "
                f"{stored.create_statement}"
            )
        return stored

    def create_if_absent(self, spec: TableSpec) -> TableSpec:
        """Store ``spec`` if the table has none; return the spec in force."""
        spec = self.check_spec(spec)
        if not fs.exists(self.spark, self._spec_path):
            fs.mkdirs(self.spark, f"{self.path}/{MARKERS_DIR}")
            fs.mkdirs(self.spark, f"{self.path}/{LOADS_DIR}")
            try:
                fs.write_text(self.spark, self._spec_path, spec.to_json())
            except Exception:
                # Another writer created the table first: its spec must fit ours.
                if self.spec() is None:
                    raise
                return self.check_spec(spec)
        return self.spec()

    # -- loads -----------------------------------------------------------------
    def _marker_path(self, load_id: str) -> str:
        return f"{self.path}/{MARKERS_DIR}/{load_id}.json"

    def is_loaded(self, load_id: str) -> bool:
        return fs.exists(self.spark, self._marker_path(load_id))

    def marked_load_ids(self) -> set[str]:
        """Ids of completed loads, from one listing of the marker folder."""
        names = fs.child_names(self.spark, f"{self.path}/{MARKERS_DIR}")
        return {n[: -len(".json")] for n in names if n.endswith(".json")}

    def bind(self, df: DataFrame, spec: TableSpec, carry: Sequence[str] = ()) -> DataFrame:
        """Select ``df``'s columns by name into the table's column order and types.

        ``carry`` names extra columns passed through after the table's own.
        """
        by_lower = {c.lower(): c for c in df.columns}
        cols = []
        for f in spec.schema.fields:
            src = by_lower.get(f.name.lower())
            if src is None:
                raise SpecConflict(f"column {f.name!r} is missing from the input")
            if df.schema[src].dataType.simpleString() != f.dataType.simpleString():
                raise SpecConflict(
                    f"column {f.name!r} has type {df.schema[src].dataType.simpleString()}, "
                    f"the table has {f.dataType.simpleString()}"
                )
            cols.append(F.col(src).alias(f.name))
        return df.select(*cols, *[F.col(c) for c in carry])

    def new_attempt_path(self, load_id: str) -> tuple[str, str]:
        attempt = uuid.uuid4().hex[:16]
        return attempt, f"{self.path}/{LOADS_DIR}/{load_id}/{attempt}"

    def write_load(
        self,
        rows: DataFrame,
        load_id: str,
        input_uri: str,
        attempt: tuple[str, str] | None = None,
        load_ts: int | None = None,
        folder_column: str | None = None,
    ) -> LoadResult:
        """Write one load's rows (already bound and laid out), then its marker.

        ``folder_column``, a column beyond the table's own, gets a folder per
        value; readers don't see it.

        The marker is created only after Spark committed the files, so a
        failure anywhere before leaves the load invisible.
        """
        attempt_id, path = attempt or self.new_attempt_path(load_id)
        obs = Observation(f"load_{attempt_id}")
        load_ts = int(time.time() * 1_000_000) if load_ts is None else int(load_ts)
        spec = self.spec()
        seconds = write_seconds(rows, spec.write_time if spec else None)
        metrics = [F.count(F.lit(1)).alias("rows")]
        if seconds is not None:
            metrics.append(F.max(seconds).alias("newest"))
        out = rows.withColumn(LOAD_TS, F.lit(load_ts).cast("bigint")).observe(obs, *metrics)
        out.write.partitionBy(*([folder_column] if folder_column else [])).mode("errorifexists").options(**ROW_GROUPS).parquet(path)
        got = obs.get
        n = int(got.get("rows", 0))
        self.mark(load_id, attempt_id, path, input_uri, n, load_ts, newest_write=got.get("newest"))
        return LoadResult(load_id, False, n, path)

    def mark(self, load_id, attempt_id, path, input_uri, rows, load_ts, replaces=(),
             newest_write=None, loads: int = 1, loaded_rows: int | None = None) -> dict:
        """Write a load's completion marker; a merged one tells how many loads and rows went into it."""
        marker = {
            "load_id": load_id,
            "attempt": attempt_id,
            "path": path,
            "input": input_uri,
            "rows": rows,
            "load_ts": load_ts,
            "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(),
            "replaces": list(replaces),
            "newest_write": None if newest_write is None else int(newest_write),
            "loads": loads,
            "loaded_rows": rows if loaded_rows is None else loaded_rows,
        }
        fs.write_text(self.spark, self._marker_path(load_id), json.dumps(marker))
        return marker

    def markers(self) -> DataFrame:
        """One row per completed load (read by Spark; bounded by the load count)."""
        return self.spark.read.schema(MARKER_SCHEMA).json(f"{self.path}/{MARKERS_DIR}")

    def _marker_records(self) -> list[dict]:
        """Every marker's fields. A few markers are read directly; many, by Spark."""
        names = [n for n in fs.child_names(self.spark, f"{self.path}/{MARKERS_DIR}") if n.endswith(".json")]
        if len(names) <= DIRECT_MARKER_READS:
            return [json.loads(fs.read_text(self.spark, f"{self.path}/{MARKERS_DIR}/{n}")) for n in names]
        return [r.asDict() for r in self.markers().collect()]

    def _visible(self) -> list:
        """Markers of loads readers use: completed and not replaced by a compaction."""
        rows = self._marker_records()
        replaced = {r for m in rows for r in (m.get("replaces") or [])}
        return [m for m in rows if m["load_id"] not in replaced]

    def completed_paths(self, expired_before: int | None = None) -> list[str]:
        """Paths of visible loads; with ``expired_before``, loads whose newest
        write is at or before it (every row expired) are left out."""
        return [
            m["path"] for m in self._visible()
            if expired_before is None or m.get("newest_write") is None
            or m["newest_write"] > expired_before
        ]

    def unmarked_attempts(self) -> DataFrame:
        """Attempt folders no marker names: failed, interrupted or superseded writes.

        Readers never see them; this sizes what a cleanup could reclaim. One
        row per attempt: load_id, attempt, bytes and files on disk (partial
        task output included) and whether the load itself was completed by
        another attempt. Listing is metadata only (one call per folder).
        """
        marked = {m["path"].rstrip("/") for m in self._marker_records()}
        complete = self.marked_load_ids()
        rows = []
        for load_id in fs.child_names(self.spark, f"{self.path}/{LOADS_DIR}"):
            for attempt in fs.child_names(self.spark, f"{self.path}/{LOADS_DIR}/{load_id}"):
                path = f"{self.path}/{LOADS_DIR}/{load_id}/{attempt}"
                if path in marked or any(m.startswith(path + "/") for m in marked):
                    continue
                size, files = fs.summary(self.spark, path)
                rows.append((load_id, attempt, size, files, load_id in complete))
        return self.spark.createDataFrame(
            rows, "load_id string, attempt string, bytes bigint, files bigint, load_completed boolean"
        )

    def merge_similar(self, open_loads: list[dict] | None = None, fan_in: int = FAN_IN) -> tuple[list[dict], int]:
        """Merge some loads if enough of them are of like size, and leave large ones alone.

        Called after every load or few, this keeps the number of loads that
        readers scan logarithmic, and so is how often each row is rewritten.
        Returns the markers of the loads that are open now, and the rows
        written. A caller that adds loads one by one can pass the markers on
        instead of having them read again.
        """
        open_loads = self._visible() if open_loads is None else open_loads
        sizes = [m.get("loaded_rows") or m.get("rows") or 0 for m in open_loads]
        chosen = loads_to_merge(sizes, sum(m.get("loads") or 1 for m in open_loads), fan_in)
        if len(chosen) < 2:
            return open_loads, 0
        merged = self._merge([open_loads[i] for i in chosen])
        return [m for i, m in enumerate(open_loads) if i not in chosen] + [merged], merged["rows"]

    def compact(self, keep_expired: bool = True, as_of=None) -> LoadResult | None:
        """Merge the visible loads into one load holding each key's winner.

        Winners keep their own ``_load_ts``, so the live view is unchanged;
        with ``keep_expired=False`` winners already expired at ``as_of`` are
        dropped too (they can never be live again for a later ``as_of``).
        The new marker names the loads it replaces; their files stay in place
        (nothing is deleted), readers just stop scanning them. A load that
        commits while compaction runs is not in the list and stays visible.
        """
        visible = self._visible()
        if len(visible) <= 1:
            return None
        merged = self._merge(visible, keep_expired, as_of)
        return LoadResult(merged["load_id"], False, merged["rows"], merged["path"])

    def _merge(self, visible: list[dict], keep_expired: bool = True, as_of=None) -> dict:
        spec = self.spec()
        schema = T.StructType(spec.schema.fields + [T.StructField(LOAD_TS, T.LongType())])
        stored = read_loads(self.spark, schema, [m["path"] for m in visible])
        winners = latest_by_key(stored, spec.keys, [*spec.order_by, LOAD_TS])
        if not keep_expired and spec.ttl and spec.write_time:
            winners = winners.where(
                live_condition(winners, spec.write_time, spec.ttl,
                               int(time.time()) if as_of is None else as_of)
            )
        load_id = f"compact-{uuid.uuid4().hex[:12]}"
        attempt, path = self.new_attempt_path(load_id)
        obs = Observation(f"compact_{attempt}")
        first = spec.schema.fieldNames()[0]
        seconds = write_seconds(winners, spec.write_time)
        metrics = [F.count(F.lit(1)).alias("rows")]
        if seconds is not None:
            metrics.append(F.max(seconds).alias("newest"))
        winners.sortWithinPartitions(F.col(first).asc_nulls_first()).observe(obs, *metrics) \
            .write.mode("errorifexists").options(**ROW_GROUPS).parquet(path)
        got = obs.get
        n = int(got.get("rows", 0))
        return self.mark(load_id, attempt, path, f"compaction:{len(visible)} loads", n, None,
                         replaces=[m["load_id"] for m in visible], newest_write=got.get("newest"),
                         loads=sum(m.get("loads") or 1 for m in visible),
                         loaded_rows=sum(m.get("loaded_rows") or m.get("rows") or 0 for m in visible))

    def send_log(self, load_id: str) -> DataFrame:
        """What each partition of a capped load sent and when, read from the load's own rows.

        For loads exported with ``log_sends``; a load without completion marker has no log.
        """
        marker = json.loads(fs.read_text(self.spark, self._marker_path(load_id)))
        return send_log(read_loads(self.spark, T.StructType([T.StructField(SEND, SEND_TYPE)]), [marker["path"]]))

    # -- lookups ---------------------------------------------------------------
    def _filter_folder(self, path: str) -> str:
        """Where the key filters of a load's folder are: one folder per write."""
        load_id, attempt = path.split(f"/{LOADS_DIR}/", 1)[1].split("/")[:2]
        return f"{load_id}-{attempt}"

    def store_key_filters(self, paths: Sequence[str], keys: Sequence[str]) -> None:
        """Store what tells which files of these load folders may hold a key, unless it is stored."""
        stored = set(fs.child_names(self.spark, f"{self.path}/{FILTERS_DIR}"))
        missing: dict[str, list[str]] = {}
        for path in paths:
            if self._filter_folder(path) not in stored:
                missing.setdefault(self._filter_folder(path), []).append(path)
        for folder, loads in missing.items():
            write_key_filters(self.spark, loads, keys, f"{self.path}/{FILTERS_DIR}/{folder}")

    def lookup(self, wanted: DataFrame) -> DataFrame:
        """The latest row of each wanted key, and what finding it took.

        ``wanted`` holds few keys, in columns named as the table's. Returns each
        once, with ``row`` (null if the table lacks the key), ``files_opened``
        (files that may hold the key by their filters; no others are read) and
        ``table_files``. Loads without completion marker don't count, and
        neither does a time to live. Keys with a null aren't in any table.
        """
        spec, paths = self.spec(), self.completed_paths()
        keys = list(spec.keys)
        wanted = wanted.select(keys).distinct()
        if not paths:
            return wanted.select(*keys, F.lit(None).cast(spec.schema).alias("row"), F.lit(0).alias("files_opened"), F.lit(0).alias("table_files"))
        self.store_key_filters(paths, keys)
        folders = sorted({f"{self.path}/{FILTERS_DIR}/{self._filter_folder(p)}" for p in paths})
        inside = F.substring_index("file", f"/{LOADS_DIR}/", -1)
        visible = self.spark.createDataFrame([(p.split(f"/{LOADS_DIR}/", 1)[1],) for p in paths], "folder string")
        # A load's files lie in its folder, or one below if they are apart by range.
        filters = self.spark.read.parquet(*folders).withColumn("folder", F.regexp_replace(inside, r"(/range_id=\d+)?/[^/]+$", ""))
        filters = filters.join(F.broadcast(visible), "folder", "left_semi")
        table_files = filters.select("file").distinct().count()
        hits = files_to_open(filters, wanted, keys).persist()
        files = [r.file for r in hits.select("file").distinct().collect()]
        schema = T.StructType(spec.schema.fields + [T.StructField(LOAD_TS, T.LongType())])
        rows = self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)
        found = latest_by_key(rows.join(wanted, keys, "left_semi"), keys, [*spec.order_by, LOAD_TS])
        found = found.select(*keys, F.struct(*spec.schema.names).alias("row"))
        opened = hits.groupBy("key_hash").agg(F.count("*").cast("int").alias("files_opened"))
        counted = wanted.withColumn("key_hash", F.xxhash64(*keys)).join(opened, "key_hash", "left")
        return counted.join(found, keys, "left").select(
            *keys, "row", F.coalesce("files_opened", F.lit(0)).alias("files_opened"), F.lit(table_files).alias("table_files")
        )

    # -- reading ---------------------------------------------------------------
    def stored(self, with_load_ts: bool = False, expired_before: int | None = None) -> DataFrame:
        """All rows of completed loads, before any upsert or expiry."""
        spec = self.spec()
        if spec is None:
            raise FileNotFoundError(f"no keyed table at {self.path}")
        schema = T.StructType(spec.schema.fields + [T.StructField(LOAD_TS, T.LongType())])
        df = read_loads(self.spark, schema, self.completed_paths(expired_before))
        return df if with_load_ts else df.drop(LOAD_TS)

    def read(self, as_of: int | str | dt.datetime | None = None) -> DataFrame:
        """The table as readers see it at ``as_of``: live rows, latest write per key.

        When the first ordering column is the write time, expiring first gives
        the same answer (an expired winner means every older write expired
        too) and lets the filter reach the Parquet scan.
        """
        spec = self.spec()
        ttl_on = spec.ttl is not None and spec.ttl > 0
        as_of = int(time.time()) if as_of is None else as_of
        expire_first = ttl_on and bool(spec.order_by) and spec.order_by[0] == spec.write_time
        # With expiry applied first, a load whose newest write expired is skipped unread.
        cutoff = epoch_seconds(as_of) - int(spec.ttl) if expire_first else None
        df = self.stored(with_load_ts=True, expired_before=cutoff)
        order = [*spec.order_by, LOAD_TS]
        write_time = spec.write_time
        if ttl_on and write_time is None:
            write_time = "_write_s"
            df = df.withColumn(write_time, (F.col(LOAD_TS) / 1_000_000).cast("bigint"))
        if ttl_on and spec.order_by and spec.order_by[0] == write_time:
            df = df.where(live_condition(df, write_time, spec.ttl, as_of))
            out = latest_by_key(df, spec.keys, order)
        else:
            out = latest_by_key(df, spec.keys, order)
            if ttl_on:
                out = out.where(live_condition(out, write_time, spec.ttl, as_of))
        return out.select(*spec.schema.fieldNames())


_PARTITION_DIR = re.compile(r"^(?P<parent>.+)/(?P<col>[^/=]+)=(?P<value>[^/]+)$")


def read_loads(spark: SparkSession, schema: T.StructType, paths: Sequence[str]) -> DataFrame:
    """Rows of the given load folders, with ``schema``.

    Loads written together (``<attempt>/<col>=<value>`` folders) are read as
    one partitioned folder filtered to the wanted values, so the scan lists
    one root and prunes partitions instead of listing every load's path.
    """
    if not paths:
        return spark.createDataFrame([], schema)
    groups: dict[tuple[str, str], list[str]] = {}
    singles: list[str] = []
    for p in paths:
        m = _PARTITION_DIR.match(p)
        if m:
            groups.setdefault((m["parent"], m["col"]), []).append(m["value"])
        else:
            singles.append(p)
    parts = []
    for (parent, col), values in groups.items():
        if len(values) == 1:
            singles.append(f"{parent}/{col}={values[0]}")
            continue
        part_schema = T.StructType(schema.fields + [T.StructField(col, T.StringType())])
        scan = spark.read.schema(part_schema).option("basePath", parent).parquet(parent)
        parts.append(scan.where(F.col(col).isin(values)).select(*schema.fieldNames()))
    if singles:
        # Folders within a load only separate its files.
        parts.append(spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*singles))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_non_null_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail before any write if a key column holds a null.

    Only the key columns are scanned, and ``IS NULL`` is pushed to Parquet,
    whose statistics let row groups without nulls be skipped unread.
    """
    cond = None
    for k in keys:
        cond = F.col(k).isNull() if cond is None else (cond | F.col(k).isNull())
    if not df.select(*keys).where(cond).isEmpty():
        raise NullKeyError(f"null value in key column(s) {', '.join(keys)}")
