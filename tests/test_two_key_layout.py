"""Files that are narrow in two keys at once."""

import numpy as np

from ringload.plans import ratings


def test_either_key_opens_few_files(spark, sf001, scratch):
    files = ratings.two_key_layout(spark, sf001, target=scratch).toPandas()
    source = spark.read.parquet(f"{sf001}/ratings.parquet")
    rows = source.select(*ratings.RATING_KEYS).toPandas()
    assert sorted(files.file) == list(range(64)) and files["rows"].sum() == len(rows) and files["rows"].max() <= 2 * -(-len(rows) // 64)
    for key in ratings.RATING_KEYS:
        counts = rows[key].value_counts()
        values = counts.index[counts <= len(rows) / 64].to_numpy()[:, None]
        opened = ((files[f"min_{key}"].to_numpy() <= values) & (values <= files[f"max_{key}"].to_numpy())).sum(1)
        assert np.mean(opened) <= 20
    stored = spark.read.parquet(scratch)
    assert stored.columns == source.columns and stored.exceptAll(source).isEmpty() and stored.count() == len(rows)
