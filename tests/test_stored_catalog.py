"""The stored catalog: updated in place by ranges of ids, and compacted from an upsert log."""

import datetime
import os

import pytest

from marquee.config import scratch_dir
from marquee.operators.relational import row_differences
from marquee.plans.catalog import merge_into_catalog_frames, merge_into_stored_catalog, store_catalog
from marquee.sources.tables import load_table
from marquee.streaming import log_table
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_merge_in_place(spark, folder):
    tables = [load_table(spark, os.path.join(data_root(), folder), t) for t in ("movie_catalog", "trending_raw", "genre_raw")]
    path = scratch_dir(spark, "stored")
    store_catalog(tables[0], path)
    got = merge_into_stored_catalog(spark, path, *tables[1:])
    want = merge_into_catalog_frames(*tables)
    assert got.columns == want.columns and row_differences(want, got).isEmpty()


def files(spark, path):
    return set(spark.read.parquet(path).inputFiles())


def rows(spark, *found):
    return spark.createDataFrame([(i, datetime.date(2024, 1, d), t) for i, d, t in found], "id long, day date, title string")


def test_compaction(spark):
    root, table = scratch_dir(spark, "log"), "marquee_compact.movies"
    compact = lambda *want: log_table.compact(spark, root, table, ["id"], ["day"], rows(spark, *want))
    shown = lambda: {tuple(r)[::2] for r in spark.table(table).collect()}
    log_table.write_batch(rows(spark, (1, 1, "a"), (2, 1, "b")), root, 0)
    log_table.write_batch(rows(spark, (1, 2, "new"), (2, 1, "b")), root, 1)
    compact((1, 2, "new"), (2, 1, "b"))
    assert shown() == {(1, "new"), (2, "b")}
    place = spark.table(table).inputFiles()
    # Without new batches nothing is written or compared.
    compact()
    assert spark.table(table).inputFiles() == place
    # An entry for an older date comes late; a difference in any column stops the switch.
    log_table.write_batch(rows(spark, (1, 1, "late"), (3, 3, None)), root, 2)
    with pytest.raises(log_table.CompactionDiffers):
        compact((1, 2, "new"), (2, 1, "b"), (3, 3, "wrong"))
    assert spark.table(table).inputFiles() == place
    compact((1, 2, "new"), (2, 1, "b"), (3, 3, None))
    assert shown() == {(1, "new"), (2, "b"), (3, None)}
