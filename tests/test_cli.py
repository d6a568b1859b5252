"""The command-line runners write where asked."""

import datetime as dt
from chartlake.__main__ import main
from chartlake.sources import  tables


def test_runner_writes_result(spark, small_dir, tmp_path):
    out = str(tmp_path / "top_albums")
    main(["reports.daily_top_albums", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["playlist_id", "dt", "album_name", "tracksFeatured", "rnk"]
    assert written.count() > 0
