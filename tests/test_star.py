"""The published star schema gives history back, and keeps its keys as history grows."""

import pytest
from pyspark.sql import functions as F

from chartlake.plans import upkeep
from chartlake.sources import star, tables
from tests.conftest import assert_same_rows


def contents(rows):
    return sorted(map(tuple, rows.collect()), key=str)


def test_table_sizes_match_sql(spark, sf_dir, duck):
    assert_same_rows(upkeep.publish_star_schema(spark, sf_dir), duck, upkeep.PUBLISH_STAR_SCHEMA_SQL)


def test_publishing_in_steps_keeps_keys_and_gives_history_back(spark, data_root, tmp_path):
    root, rows = str(tmp_path / "star"), tables.history_rows(spark, f"{data_root}/odd")
    early = rows.where("month = 1 or pmod(unique_no, 3) = 0")
    star.publish(spark, early, root)
    assert contents(star.published_history(spark, root)) == contents(early)
    before = {table: set(contents(star.read_star(spark, root, table))) for table in star.VALUES}
    sizes = contents(star.publish(spark, rows, root))
    assert contents(star.published_history(spark, root)) == contents(rows)
    for table, kept in before.items():
        now = star.read_star(spark, root, table)
        assert kept <= set(contents(now))
        if table != "credits":
            key = star.key_of(table)
            assert now.where(F.col(key).isNull()).isEmpty() and now.select(key).distinct().count() == now.count()
    assert contents(star.publish(spark, rows, root)) == sizes


def test_interrupted_publication_is_completed_by_the_next(spark, small_dir, tmp_path, monkeypatch):
    root, rows = str(tmp_path / "star"), tables.history_rows(spark, small_dir)
    whole = star.with_keys

    def interrupted(spark, rows, root, table):
        if table == "snapshots":
            raise KeyboardInterrupt
        return whole(spark, rows, root, table)

    with monkeypatch.context() as patched:
        patched.setattr(star, "with_keys", interrupted)
        with pytest.raises(KeyboardInterrupt):
            star.publish(spark, rows, root)
    star.publish(spark, rows, root)
    assert contents(star.published_history(spark, root)) == contents(rows)


def test_a_missing_row_is_noticed(spark, small_dir, tmp_path):
    root = str(tmp_path / "star")
    star.publish(spark, tables.history_rows(spark, small_dir).limit(50), root)
    spark.createDataFrame([(1, None, None, 99, 99, 99, None)],
                          "unique_no long, added_at string, popularity long, snapshot_key long, artist_key long, track_key long, "
                          "snapshot_date date").write.mode("append").partitionBy("snapshot_date").parquet(f"{root}/credits")
    with pytest.raises(RuntimeError, match="snapshots lack"):
        star.check_references(spark, root)
