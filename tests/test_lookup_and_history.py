"""Looking up few keys in a keyed table, and what was known at a time; small rows made up for the tests."""

import random

from pyspark.sql import functions as F
from ringload.plans import ratings, recs
from ringload.plans.keyed_table import KeyedTable


def test_lookup_opens_few_files(spark, sf001, scratch):
    rows = recs.keyed_lookup(spark, sf001, target=scratch).collect()
    table = {(r.user_id, r.item_id): r for r in ratings.upsert_ratings(spark, sf001).collect()}
    assert len({(r.user_id, r.item_id) for r in rows}) == len(rows) > 100
    for r in rows:
        want = table.get((r.user_id, r.item_id))
        assert r.found == (want is not None)
        assert (r.rating_id, r.rating, r.event_ts, r.write_ts) == ((want.rating_id, want.rating, want.event_ts, want.write_ts) if want else (None,) * 4)
        assert r.files_opened >= r.found and r.table_files == rows[0].table_files > 90
    absent = [r.files_opened for r in rows if not r.found]
    assert sum(absent) / len(absent) <= rows[0].table_files / 20
    # Merged loads get their filters when they are first looked up.
    kt = KeyedTable(spark, scratch)
    kt.compact()
    wanted = [*list(table)[:50], (1, 1), (None, 1)]
    again = kt.lookup(spark.createDataFrame(wanted, "user_id long, item_id long")).collect()
    assert {(r.user_id, r.item_id): r.row for r in again} == {key: table.get(key) for key in wanted}
    assert {r.table_files for r in again} == {len(kt.stored().select(F.input_file_name()).distinct().collect())}
