from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from panelcast.concurrency import run_concurrently
from panelcast.sources import releases
from panelcast.sources.releases import DraftRelease, Release, publish
from panelcast.sources.scratch import (
    cached,
    checkpoint,
    materialise,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.support.awkward import EDGE_CASE_STRINGS
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(rows, "id int, value string").coalesce(1)


def read_published_rows(spark, folder):
    return collect_sorted_rows(Release(spark, folder).read("pairs"), "id", "value")


def test_rerun_replaces_all_tables_and_keeps_previous_release_readable(
    spark, folder, pairs
):
    with publish(spark, folder) as first:
        first.write("pairs", pairs((1, "old")))
        first.write("extra", pairs())
    with publish(spark, folder) as second:
        second.write("pairs", pairs((2, "new")))
    assert read_published_rows(spark, folder) == [(2, "new")]
    assert Release(spark, folder).names == ["pairs"]
    assert collect_sorted_rows(first.read("pairs"), "value") == [("old",)]


def test_interrupted_run_publishes_nothing(spark, folder, pairs):
    with pytest.raises(InterruptedError), publish(spark, folder) as release:
        release.write("pairs", pairs((1, "half done")))
        raise InterruptedError
    with pytest.raises(FileNotFoundError, match="no finished run has published pairs"):
        read_published_rows(spark, folder)


def test_second_commit_from_same_base_release_is_rejected(spark, folder, pairs):
    first = DraftRelease(spark, folder, carry_over=True)
    second = DraftRelease(spark, folder, carry_over=True)
    first.write("pairs", pairs((1, "one")))
    second.write("pairs", pairs((1, "other")))
    first.commit()
    with pytest.raises(FileExistsError):
        second.commit()
    assert read_published_rows(spark, folder) == [(1, "one")]


def test_csv_round_trip_preserves_strings_and_distinguishes_null_from_empty(
    spark, folder, pairs
):
    rows = list(
        enumerate(
            [
                None,
                *EDGE_CASE_STRINGS,
                '\\"',
                "\n",
                "\r",
                '""',
                "\t",
                "﻿mark",
                "nul\x00l",
            ]
        )
    )
    with publish(spark, folder) as release:
        release.write("pairs", pairs(*rows), file_format="csv")
    assert read_published_rows(spark, folder) == rows


@pytest.mark.parametrize("max_patches", [2, 16], ids=["merging", "patching"])
def test_upserts_update_insert_delete_and_reinsert_keys(
    spark, folder, pairs, monkeypatch, max_patches
):
    monkeypatch.setattr(releases, "MAX_PATCHES", max_patches)
    with publish(spark, folder) as release:
        release.write(
            "pairs",
            pairs((1, "a"), (2, "a"), (2, "b"), (3, "a"), (5, None)),
            by="value",
        )
    batches = [
        (pairs((2, "c"), (4, "c")), None),
        (pairs((4, "d")), pairs((3, ""), (4, ""), (1, ""))),
        (pairs((1, "e")), None),
    ]
    for updates, deletes in batches:
        with publish(spark, folder, carry_over=True) as release:
            release.upsert(
                "pairs", updates, ["id"], clear=deletes and deletes.select("id")
            )
    assert read_published_rows(spark, folder) == [
        (1, "e"),
        (2, "c"),
        (4, "d"),
        (5, None),
    ]
    with publish(spark, folder, carry_over=True) as release:
        release.compact("pairs")
    assert read_published_rows(spark, folder) == [
        (1, "e"),
        (2, "c"),
        (4, "d"),
        (5, None),
    ] and not release.has_upserts("pairs")


def test_small_upserts_keep_base_files_and_compaction_rewrites_only_affected_partitions(
    spark, folder, pairs
):
    with publish(spark, folder) as first:
        first.write(
            "pairs", pairs((1, "a=b/c"), (2, "idle"), (3, None), (4, None)), by="value"
        )
    for i in range(releases.MAX_PATCHES + 2):
        with publish(spark, folder, carry_over=True) as release:
            release.upsert(
                "pairs",
                pairs((10 + i, "a=b/c")),
                ["id"],
                clear=pairs((3 + 7 * i, "")).select("id"),
            )
    assert release.locations("pairs") == first.locations("pairs")
    with publish(spark, folder, carry_over=True) as release:
        release.compact("pairs")
    (unchanged_partition,) = set(release.locations("pairs")) & set(
        first.locations("pairs")
    )
    assert (
        unchanged_partition.endswith("value=idle")
        and len(release.locations("pairs")) == 3
    )
    assert read_published_rows(spark, folder) == [
        (1, "a=b/c"),
        (2, "idle"),
        (4, None),
        *((n, "a=b/c") for n in range(11, 28)),
    ]


@pytest.mark.parametrize("by", [None, "value"])
def test_appends_can_be_compacted(spark, folder, pairs, by):
    with publish(spark, folder) as release:
        for i in range(3):
            release.append("pairs", pairs((i, "a")), by)
        release.compact("pairs")
    assert len(release.locations("pairs")) == 1 and read_published_rows(
        spark, folder
    ) == [(0, "a"), (1, "a"), (2, "a")]


def test_direct_read_of_table_folder_fails_instead_of_mixing_releases(
    spark, folder, pairs
):
    for _ in range(2):
        with publish(spark, folder) as release:
            release.write("pairs", pairs((1, "a")))
    with pytest.raises(AnalysisException):
        spark.read.parquet(f"{folder}/pairs")
    assert spark.read.parquet(*release.locations("pairs")).count() == 1


def test_latest_release_is_found_from_known_release_without_file_listing(
    spark, folder, monkeypatch
):
    for _ in range(4):
        DraftRelease(spark, folder, carry_over=True).commit()
    monkeypatch.delattr(releases.files, "last_match")
    assert Release(spark, folder, at_least=2).number == 4


def test_intermediate_tables_use_session_checkpoint_dir(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    assert all(
        str(tmp_path) in path for path in materialise(spark.range(3)).inputFiles()
    )
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    assert (
        checkpoint(spark.range(3)).count() == 3
        and spark.sparkContext.getCheckpointDir() == checkpoint_dir
    )

    configure({"spark.checkpoint.dir": ""})
    assert get_shared_folder(spark) == checkpoint_dir


def test_cached_dataframe_is_unpersisted_on_error(spark):
    with pytest.raises(InterruptedError), cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise InterruptedError
    assert not df.storageLevel.useDisk


def test_scratch_scope_removes_only_folders_created_within_it(spark):
    unscoped_folder = create_scratch_folder(spark)
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, [lambda: create_scratch_folder(spark)]),
        ]
        assert all(Path(folder).exists() for folder in scoped_folders)
    assert not any(Path(folder).exists() for folder in scoped_folders)
    assert Path(unscoped_folder).exists()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
