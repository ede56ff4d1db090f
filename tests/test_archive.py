"""Tests that compaction preserves all posts through crashes and late-arriving data."""

import pytest

from postlens.operators import archive as archiving
from postlens.operators.archive import Archive
from postlens.sources.folders import Folder
from tests.builders import create_dataframe, make_point, make_post, make_retweet
from tests.comparison import assert_same_rows

EARLY_POSTS = [
    make_post(id, 200 * id + 0.000001, "" if id % 2 else None) for id in range(30)
] * 2
LATE_POSTS = [
    make_retweet(40, 5, 1, None),
    make_post(41, 7, coordinates=make_point(1.5, None)),
]


@pytest.fixture
def reopened(spark, tmp_path):
    Archive(spark, str(tmp_path)).add(create_dataframe(spark, EARLY_POSTS, "posts"), 0)
    return lambda: Archive(spark, str(tmp_path))


def files_by_hour(archive_dir):
    return {
        partition.name: set(partition.glob("*.parquet"))
        for partition in archive_dir.glob("compacted/hour=*")
    }


def test_compaction_is_idempotent_and_merges_late_data_into_its_partition(
    spark, reopened, tmp_path
):
    reopened().compact()
    files_before = files_by_hour(tmp_path)
    assert [len(files) for files in files_before.values()] == [1, 1]
    assert not list(tmp_path.glob("posts/batch=*"))
    reopened().compact()
    assert files_by_hour(tmp_path) == files_before

    reopened().add(create_dataframe(spark, LATE_POSTS, "posts"), 1)
    reopened().compact(file_bytes=1_500)
    files_after = files_by_hour(tmp_path)
    assert files_after["hour=2024-03-10_00"] == files_before["hour=2024-03-10_00"]
    assert len(files_after["hour=2024-03-09_23"]) == 3
    assert_same_rows(
        reopened().read(), create_dataframe(spark, EARLY_POSTS + LATE_POSTS, "posts")
    )


@pytest.mark.parametrize("fatal", ["hour=2024-03-09_23", "batch=1"])
def test_interrupted_compaction_causes_no_data_loss_or_duplicates(
    spark, reopened, monkeypatch, fatal
):
    reopened().compact()
    reopened().add(create_dataframe(spark, LATE_POSTS, "posts"), 1)
    original_retire = Folder.retire

    def crash_during_retire(folder, name):
        if name.startswith("hour"):
            original_retire(folder, name)
        if name == fatal:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(Folder, "retire", crash_during_retire)
        reopened().compact()
    for _ in range(2):
        assert_same_rows(
            reopened().read(),
            create_dataframe(spark, EARLY_POSTS + LATE_POSTS, "posts"),
        )
        reopened().compact()


def test_failed_partition_validation_preserves_source_data(
    spark, reopened, monkeypatch
):
    monkeypatch.setattr(archiving, "_in_files", lambda df, *_: df.fillna({"text": ""}))
    with pytest.raises(RuntimeError, match="differs from its sources"):
        reopened().compact()
    assert_same_rows(reopened().read(), create_dataframe(spark, EARLY_POSTS, "posts"))


def test_retire_deletes_only_files_written_by_current_run(spark, tmp_path):
    Folder(spark, str(tmp_path)).write_bytes("earlier", b"kept")
    folder = Folder(spark, str(tmp_path))
    folder.write_bytes("own", b"gone")
    for name in ("earlier", "own", "absent"):
        folder.retire(name)
    assert folder.visible_names() == []
    assert [file.read_bytes() for file in tmp_path.glob("_retired/[!.]*")] == [b"kept"]
