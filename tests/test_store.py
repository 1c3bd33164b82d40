"""Tests for versioned Parquet tables."""

import random

import pytest
from pyspark.sql.functions import raise_error

from ledgerloom.schemas import BOOLEAN, INT, STRING, build_schema
from ledgerloom.sources import store as store_module
from ledgerloom.sources.store import REMOVED, CommitConflictError, Store, Table
from tests.builders import add_parquet_file, read_file_tree, make_df, in_order, values

NAME_VALUE_SCHEMA = build_schema(name=STRING, value=INT)
KEYED_TABLE = Table("keyed", NAME_VALUE_SCHEMA, key=("name",), null_key=True)
LOG_TABLE = Table("log", NAME_VALUE_SCHEMA)


def pairs(spark, items):
    """Build a name/value DataFrame from a dict; a None value marks its key as deleted."""
    rows = [
        {"name": name, "value": value, REMOVED: value is None}
        for name, value in items.items()
    ]
    return make_df(spark, build_schema(NAME_VALUE_SCHEMA, **{REMOVED: BOOLEAN}), rows)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


def test_new_store_has_empty_tables(store):
    assert store.latest().number == 0
    assert store.latest().read(KEYED_TABLE).schema == NAME_VALUE_SCHEMA
    assert store.latest().read(KEYED_TABLE).isEmpty()


def test_resolves_latest_version_after_each_commit(store):
    for number in range(1, 20):
        store.latest().commit(progress={"step": number})
        assert (store.latest().number, store.latest().progress) == (
            number,
            {"step": number},
        )


def test_previous_versions_are_immutable(spark, store):
    first_version = store.latest().commit(
        add={KEYED_TABLE: pairs(spark, {"a": 1, "b": 2, None: 3})}
    )
    first_version.commit(
        add={KEYED_TABLE: pairs(spark, {"a": 4, "b": None, None: 5, "": 6})}
    )

    assert values(store.latest().read(KEYED_TABLE)) == [(None, 5), ("", 6), ("a", 4)]
    assert values(store.version(1).read(KEYED_TABLE)) == [(None, 3), ("a", 1), ("b", 2)]


def test_failed_commit_leaves_tables_unchanged(spark, store):
    first_version = store.latest().commit(add={KEYED_TABLE: pairs(spark, {"a": 1})})
    failing_df = spark.range(1).select(
        raise_error("made-up failure").cast(STRING).alias("name")
    )

    with pytest.raises(Exception, match="made-up failure"):
        first_version.commit(
            add={KEYED_TABLE: pairs(spark, {"a": 2}), LOG_TABLE: failing_df}
        )

    assert store.latest().number == 1
    assert values(store.latest().read(KEYED_TABLE)) == [("a", 1)]


def test_concurrent_commit_raises_conflict(spark, store):
    base_version = store.latest()
    base_version.commit(add={KEYED_TABLE: pairs(spark, {"a": 1})})

    with pytest.raises(CommitConflictError):
        base_version.commit(add={KEYED_TABLE: pairs(spark, {"a": 2})})

    assert values(store.latest().read(KEYED_TABLE)) == [("a", 1)]


def test_external_files_are_read_in_place_and_never_modified(spark, store, tmp_path):
    add_parquet_file(
        tmp_path / "given",
        NAME_VALUE_SCHEMA,
        [{"name": "a", "value": 1}, {"name": "b"}],
    )
    original_files = read_file_tree(tmp_path / "given")

    version = store.latest().commit(replace={KEYED_TABLE: tmp_path / "given"})
    version = version.commit(
        add={KEYED_TABLE: pairs(spark, {"b": None, "c": 3})}
    ).compact(KEYED_TABLE)

    assert values(version.read(KEYED_TABLE)) == [("a", 1), ("c", 3)]
    assert len(version.parts[KEYED_TABLE.name]) == 1
    assert version.changes(KEYED_TABLE, since=1) is None
    assert read_file_tree(tmp_path / "given") == original_files


def test_store_is_relocatable(spark, store, tmp_path):
    for items in ({"a": 1, "b": 2}, {"a": 3}):
        store.latest().commit(add={KEYED_TABLE: pairs(spark, items)})
    new_path = (tmp_path / "store").rename(tmp_path / "elsewhere")
    assert values(Store(spark, new_path).latest().read(KEYED_TABLE)) == [
        ("a", 3),
        ("b", 2),
    ]


def test_minor_compaction_preserves_rows_and_changes_and_limits_parts(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLD_SIZE", 3)
    rng = random.Random(1)
    batches = [
        {name: rng.choice([n, n, None]) for name in rng.sample([*"abcdefg", None], 3)}
        for n in range(13)
    ]
    version = store.latest()
    for batch in batches:
        version = version.commit(
            add={KEYED_TABLE: pairs(spark, batch), LOG_TABLE: pairs(spark, {"x": 1})}
        )

    def get_net_changes(start):
        return {
            name: value for batch in batches[start:] for name, value in batch.items()
        }.items()

    assert values(version.read(KEYED_TABLE)) == in_order(
        pair for pair in get_net_changes(0) if pair[1] is not None
    )
    assert version.read(LOG_TABLE).count() == len(batches)
    assert [part.changes for part in version.parts[KEYED_TABLE.name]] == [0, 9, 1, 1, 1]
    for since in (1, 8, 11, 13):
        expected = in_order(
            (name, value, value is None) for name, value in get_net_changes(since)
        )
        assert values(version.changes(KEYED_TABLE, since)) == expected
