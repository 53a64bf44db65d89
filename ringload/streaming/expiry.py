"""A stream of writes to reports of the keys whose time to live runs out.

Keys are dealt by hash to a fixed number of groups. The state of a group holds
its keys' writes and what was reported of them, so that thousands of keys take
one step; a timer rings when the first of them runs out, so no further write is
needed. Writes may arrive in any order: one that shows that a key had not run
out withdraws the report. Reports go to a keyed table, numbered per key and
time, so the last word on each (key, expired_at) counts and a replayed batch
changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

#: Groups of keys. Their states are read and written whole: take more for tables of over some hundred million keys.
GROUPS = 1024


def merged(writes: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    """One row per key and ``time``, in that order: the greatest ``(order, id)``, with what was reported of any of them."""
    writes = writes.sort_values([*keys, "time", "order", "id"], ignore_index=True)
    first = np.flatnonzero(~writes.duplicated([*keys, "time"]))
    out = writes[~writes.duplicated([*keys, "time"], keep="last")].reset_index(drop=True)
    # Only one row of each has been reported of; the others hold zeros.
    for column in ("stands", "told", "change"):
        out[column] = np.add.reduceat(writes[column].to_numpy(), first)
    return out


class ExpiryReports(StatefulProcessor):
    """Rows ``(group, *key, time, order, id)`` to rows ``(*key, expired_at, id, change, withdrawn)``.

    All that runs out by ``known_until`` (epoch seconds) is reported with the
    batch that brings it, later run-outs when their time comes. A key's
    distinct write times stay in its group's state, since a late write can
    concern any.
    """

    def __init__(self, keys: T.StructType, columns: Sequence[str], ttl: int, known_until: int) -> None:
        self.columns, self.ttl, self.known_until = list(columns), ttl, known_until
        self.keys = [f"key{i}" for i in range(len(keys))]
        held = [*zip(self.keys, (f.dataType for f in keys), strict=True), *((c, T.LongType()) for c in ("time", "order", "id", "stands", "told", "change"))]
        self.held = [name for name, _ in held]
        self.schema = T.StructType([T.StructField(name, T.ArrayType(kind)) for name, kind in held]).add("timer", "long")

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("writes", self.schema)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        arrived = pd.concat(rows, ignore_index=True).iloc[:, 1:]
        arrived.columns = self.held[:-3]
        return self._reported([arrived.assign(stands=0, told=0, change=0)], timerValues)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        return self._reported([], timerValues)

    def _reported(self, parts: list[pd.DataFrame], timers) -> Iterator[pd.DataFrame]:
        *known, timer = self.state.get() or [0]
        if known:
            parts = [pd.DataFrame(dict(zip(self.held, known, strict=True))), *parts]
        writes = merged(pd.concat(parts, ignore_index=True), self.keys)
        # The batch's own time: a replayed batch comes to the same reports.
        now = max(self.known_until, timers.getCurrentProcessingTimeInMs() // 1000)
        time, write, told = (writes[c].to_numpy() for c in ("time", "id", "told"))
        at, newest = time + self.ttl, ~writes.duplicated(self.keys, keep="last").to_numpy()
        ran_out = (at <= now) & (newest | (np.append(time[1:], 0) > at))
        stood = writes["stands"].to_numpy() == 1
        changed = (ran_out != stood) | (ran_out & (told != write))
        writes["told"] = np.where(ran_out, write, told)
        writes["stands"], writes["change"] = ran_out.astype(np.int64), writes["change"] + changed
        out = writes[[*self.keys, "time", "told", "change"]].assign(time=at, withdrawn=~ran_out)[changed]
        due = at[newest & (at > now)]
        if len(due) and due.min() != timer:
            timer = int(due.min())
            self.handle.registerTimer(timer * 1000)
        self.state.update((*(writes[c].tolist() for c in self.held), timer))
        yield out.set_axis(self.columns, axis=1)


def expiry_reports(
    stream: DataFrame, keys: Sequence[str], write_time: str, order: str, write_id: str, ttl: int, known_until: int = 0, groups: int = GROUPS
) -> DataFrame:
    """The stream's reports ``(*keys, expired_at, write_id, change, withdrawn)``; the greatest ``change`` of a key's ``expired_at`` counts.

    Times are epoch seconds. Of writes at one time the greatest ``order``, then
    ``write_id``, counts. Rows with a null in any of these columns are left
    out. Needs the RocksDB state store. A checkpoint holds for one number of
    ``groups``.
    """
    used = [*keys, write_time, order, write_id]
    group = F.pmod(F.xxhash64(*keys), F.lit(groups)).alias("_group")
    rows = stream.dropna(subset=used).select(group, *keys, *(F.col(c).cast("bigint") for c in used[len(keys) :]))
    key = rows.select(*keys).schema
    schema = T.StructType([*key.fields]).add("expired_at", "long").add(write_id, "long").add("change", "long").add("withdrawn", "boolean")
    reports = ExpiryReports(key, schema.names, ttl, known_until)
    return rows.groupBy("_group").transformWithStateInPandas(reports, schema, "Update", "ProcessingTime")
