"""Test versioned outputs, upserts, settings and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests import sites
from tests.compare import rows
from threadlens import DataQualityError, LanguageAxis, SettingsError, SizeLimitError
from threadlens.runtime import (
    cached,
    collect_bounded,
    shared_folder,
    create_small_dataframe,
    unless_configured,
)
from threadlens.sources.dataset import Dataset
from threadlens.sources.files import FileStore
from threadlens.sources.keyed_log import KeyedLog
from threadlens.sources.upserts import UpsertTable
from threadlens.sources.versions import VersionedDocument, VersionedTable


@pytest.fixture
def pairs(spark):
    return lambda *values: create_small_dataframe(
        spark, values, "key BIGINT, value STRING"
    )


def test_version_is_visible_only_after_commit(spark, pairs, output):
    table = VersionedTable(spark, output)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.write(pairs((1, "old")))
    with pytest.raises(InterruptedError), table.publishing() as folder:
        table.write_folder(pairs((1, "half")), folder)
        raise InterruptedError
    assert rows(table.read()) == [(1, "old")]
    table.write(pairs())
    assert rows(table.read()) == []
    assert rows(table.read(before=1)) == [(1, "old")]


def test_read_returns_latest_write_attempt_for_version(spark, tmp_path):
    documents = VersionedDocument(spark, str(tmp_path / "with space"))
    for version, text in [(9, "ninth"), (10, "first try"), (10, "zweiter Versuch ✓")]:
        documents.write({"text": text}, version)
    assert list(documents.folders()) == [9, 10]
    assert documents.read() == {"text": "zweiter Versuch ✓"}


def test_latest_version_lookup_avoids_full_listing(spark, output, monkeypatch):
    documents = VersionedDocument(spark, output)
    calls = []
    names_in = FileStore.names_in
    for version in (0, 999, 1000, 2500, 11_000):
        documents.write(version, version)
    assert list(documents.folders()) == [0, 999, 1000, 2500, 11_000]
    assert (documents.read(before=2500), documents.read(before=1000)) == (1000, 999)
    monkeypatch.setattr(
        FileStore, "names_in", lambda *args: calls.append(args) or names_in(*args)
    )
    assert (documents.next_number(), len(calls)) == (11_001, 2)


def test_publishing_preserves_unrelated_files(spark, pairs, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for value in "ab":
        VersionedTable(spark, str(tmp_path)).write(pairs((1, value)))
    assert (tmp_path / "notes.txt").read_text() == "keep me"
    assert len(list(tmp_path.glob("v*"))) == 2


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upserts_insert_replace_and_delete(spark, pairs, output, compact_after):
    table = UpsertTable(spark, output, ["key"], compact_after)
    table.replace(pairs((1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d")))
    table.upsert(pairs((2, None), (4, "e")))
    table.upsert(
        pairs((3, "d"), (4, "e"), (9, "z")).selectExpr("*", "true AS tombstone")
    )
    table.upsert(pairs((4, "back")))
    assert rows(table.read()) == [(1, "a"), (1, "a"), (2, None), (4, "back")]
    assert rows(table.read(before=2)) == [(1, "a"), (1, "a"), (2, None)]
    assert rows(table.read(before=1)) == [
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, "d"),
        (4, "e"),
    ]
    assert len(list(Path(output).glob("snapshots/v*"))) == (
        2 if compact_after == 2 else 1
    )
    table.replace(pairs((7, "fresh")))
    assert rows(table.read()) == [(7, "fresh")]


def test_small_upserts_never_rewrite_a_large_table(spark, pairs, output):
    table = UpsertTable(spark, output, ["key"], compact_after=3)
    table.replace(pairs(*((key, "old") for key in range(100))))
    table.upsert(pairs((0, None)).selectExpr("*", "true AS tombstone"))
    for value in "abcde":
        table.upsert(pairs((1, value)))
    assert rows(table.read())[:2] == [(1, "e"), (2, "old")]
    assert rows(table.read(before=4))[:2] == [(1, "c"), (2, "old")]
    assert len(list(Path(output).glob("snapshots/v*"))) == 1


def test_keyed_log_compacts_runs_and_drops_superseded_attempt(spark, pairs, output):
    log = KeyedLog(spark, output, "key BIGINT, value STRING", "key")
    for version, value in [
        (0, "a"),
        (1, "lost"),
        (1, "b"),
        (2, "c"),
        (3, "d"),
        (4, "e"),
    ]:
        log.append(pairs((version % 2, value)), version)
    assert [
        run["rows"] for run in VersionedDocument(spark, f"{output}/manifest").read()
    ] == [4, 1]
    assert rows(log.matching(pairs((1, None), (9, None)), before=5)) == [
        (1, "b"),
        (1, "d"),
    ]
    assert rows(log.between(0, 1, before=3)) == [(0, "a"), (0, "c")]
    assert rows(log.between(0, 9, before=0)) == []


def test_keyed_log_indexes_all_row_groups_regardless_of_parquet_config(spark, output):
    session = spark.newSession()
    session.conf.set("parquet.block.size", "1024")
    session.conf.set("parquet.column.statistics.enabled", "false")
    key_expr = f"CASE id WHEN 0 THEN NULL WHEN 1 THEN {-(2**63)}L WHEN 2 THEN {2**63 - 1}L ELSE id END"
    log = KeyedLog(session, f"{output}/odd name", "value STRING, key BIGINT", "key")
    log.append(
        session.range(5000).selectExpr(
            "md5(string(id)) AS value", f"{key_expr} AS key"
        ),
        0,
    )
    for lookup_key in (-(2**63), 2500, 2**63 - 1):
        matched_df = log.matching(session.sql(f"SELECT {lookup_key}L AS key"), before=1)
        assert rows(matched_df.select("key")) == [(lookup_key,)]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SizeLimitError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def test_cached_unpersists_on_exit_unless_already_cached(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            assert df.storageLevel.useDisk
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk


def make_fake_session(master, conf, set_dir_calls, checkpoint_dir=None):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dir,
        setCheckpointDir=set_dir_calls.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize(
    ("in_use", "redirected"),
    [
        (None, True),
        ("file:/local/disk", True),
        ("hdfs://cluster/scratch/some-run", False),
    ],
)
def test_shared_folder_uses_configured_checkpoint_dir(in_use, redirected):
    set_dir_calls = []
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch"}, set_dir_calls, in_use
    )
    assert shared_folder(session) == "hdfs:///scratch"
    assert set_dir_calls == (["hdfs:///scratch"] if redirected else [])


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(shared_folder(make_fake_session("local[4]", {}, []))).is_dir()
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session("yarn", {}, []))


def test_defaults_do_not_override_session_config_and_are_unset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with unless_configured(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        "8",
        None,
    )


@pytest.mark.parametrize(
    "arguments",
    [{"spread": 0}, {"spread": -1}, {"languages": ()}, {"languages": ("Go", "Go")}],
)
def test_language_axis_rejects_invalid_spread_or_languages(arguments):
    with pytest.raises(SettingsError):
        LanguageAxis(**arguments)


def test_vocabulary_with_index_gap_is_rejected(spark, tmp_path):
    sites.land(tmp_path, "languages", [("Go", 0), ("Zig", 2)])
    with pytest.raises(DataQualityError, match="gaps"):
        Dataset(spark, str(tmp_path)).languages()
