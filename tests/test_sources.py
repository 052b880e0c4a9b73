"""Test schema validation, the shared checkpoint directory, table publishing and CSV I/O."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rentalmart import Tables, TableStore
from rentalmart.operators.frames import create_small_df
from rentalmart.sources import files
from rentalmart.sources import store as store_module
from rentalmart.sources.flat_files import read_csv, write_csv
from rentalmart.sources.schemas import SCHEMAS, SchemaError
from rentalmart.sources.store import ConcurrentPublishError
from rentalmart.workspace import (
    run_concurrently,
    materialize,
    get_shared_folder,
    short_lived_tables,
)
from tests.helpers import collect_multiset, rows


def load_inventory_with_columns(spark, data_dir, **columns):
    pq.write_table(pa.table(columns), data_dir / "inventory.parquet")
    return Tables(spark, str(data_dir))["inventory"]


def test_schema_error_names_missing_column(spark, tmp_path):
    with pytest.raises(SchemaError, match="column film_id is missing"):
        load_inventory_with_columns(spark, tmp_path, inventory_id=[1], store_id=[1])


@pytest.mark.parametrize("unfit", [["1"], [1.0]])
def test_schema_error_names_column_with_incompatible_type(spark, tmp_path, unfit):
    with pytest.raises(SchemaError, match="column store_id is .*, not bigint"):
        load_inventory_with_columns(
            spark, tmp_path, inventory_id=[1], film_id=[1], store_id=unfit
        )


def test_schema_accepts_narrower_reordered_and_extra_columns(spark, tmp_path):
    int16_column = pa.array([3], pa.int16())
    df = load_inventory_with_columns(
        spark,
        tmp_path,
        store_id=int16_column,
        note=["x"],
        film_id=[2],
        inventory_id=[1],
    )
    assert (df.schema, rows(df)) == (SCHEMAS["inventory"], [(1, 2, 3)])


def test_overwritten_file_is_revalidated(spark, tmp_path):
    load_inventory_with_columns(
        spark, tmp_path, inventory_id=[1], film_id=[1], store_id=[1]
    )
    with pytest.raises(SchemaError):
        load_inventory_with_columns(spark, tmp_path, inventory_id=[1])


@pytest.mark.parametrize("count", [2, 20])
def test_schema_error_names_column_missing_from_single_file(spark, tmp_path, count):
    partition_dir = tmp_path / "a b%20" / "inventory.parquet" / "store_id=1"
    partition_dir.mkdir(parents=True)
    for i in range(count):
        pq.write_table(
            pa.table({"inventory_id": [i], "film_id": [1]}),
            partition_dir / f"{i}.parquet",
        )
    assert (
        Tables(spark, str(partition_dir.parents[1]))["inventory"]
        .filter("store_id = 1")
        .count()
        == count
    )
    pq.write_table(pa.table({"inventory_id": [1]}), partition_dir / "1.parquet")
    with pytest.raises(SchemaError, match="column film_id is missing in .*/1.parquet"):
        Tables(spark, str(partition_dir.parents[1]))["inventory"]


def test_missing_optional_request_columns_read_as_null(spark, messy, tmp_path):
    full_table = pq.read_table(f"{messy}/desk_request.parquet")
    pq.write_table(
        full_table.drop(["address2", "postal_code"]), tmp_path / "desk_request.parquet"
    )
    requests = Tables(spark, str(tmp_path))["desk_request"]
    assert collect_multiset(requests.select("address2", "postal_code")) == {
        (None, None): full_table.num_rows
    }


def test_materialize_writes_to_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_short_lived_tables_cleans_up_only_its_own_scope(spark):
    retained_df = materialize(spark.range(3))
    with short_lived_tables(spark):
        temp_dfs = run_concurrently(
            spark, lambda: materialize(retained_df), lambda: materialize(retained_df)
        )
        with short_lived_tables(spark):
            temp_dfs.append(materialize(retained_df, lasting=True))
        retained_df = materialize(temp_dfs[-1], lasting=True)
    for df in temp_dfs:
        with pytest.raises(FileNotFoundError):
            files.get_modification_time(spark, df.inputFiles()[0])
    assert retained_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def create_id_value_df(spark, *records):
    return create_small_df(spark, records, "id bigint, value string")


def changes(spark, *records):
    return create_small_df(
        spark, records, "seq bigint, op string, id bigint, value string"
    )


def test_readers_get_snapshot_isolation(spark, location):
    store = TableStore(spark, location)
    snapshot_df = store.publish_table("a", create_id_value_df(spark, (1, "old")))
    draft = store.begin()
    draft.replace("a", create_id_value_df(spark, (1, "new")))
    draft.replace("b", create_id_value_df(spark))
    assert (
        rows(store.current().read("a")) == [(1, "old")] and "b" not in store.current()
    )
    draft.publish()
    assert (
        rows(TableStore(spark, location).current().read("a")) == [(1, "new")]
        and "b" in store.current()
    )
    assert rows(snapshot_df) == [(1, "old")]


def test_concurrent_publish_rejects_stale_draft(spark, location):
    store = TableStore(spark, location)
    stale_draft = store.begin()
    stale_draft.replace("a", create_id_value_df(spark, (1, "slow")))
    store.publish_table("a", create_id_value_df(spark, (1, "quick")))
    with pytest.raises(ConcurrentPublishError):
        stale_draft.publish()
    assert rows(store.current().read("a")) == [(1, "quick")]


def test_stale_changes_stay_superseded_after_folder_compaction(
    spark, location, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_GENERATION", 2)
    store = TableStore(spark, location)
    store.publish_table("t", create_id_value_df(spark, (1, "stored"), (2, "stored")))
    change_log = [
        (9, "D", 1, None),
        (8, "U", 2, "newer"),
        (3, "U", 1, "late"),
        (4, "U", 2, "late"),
    ]
    for i, change in enumerate(change_log):
        draft = store.begin()
        draft.merge("t", changes(spark, change))
        draft.append("t", create_id_value_df(spark, (10 + i, "added")))
        draft.publish()

    version = store.current()
    assert collect_multiset(version.read("t")) == Counter(
        [(2, "newer"), *((10 + n, "added") for n in range(4))]
    )
    assert (len(version.tables["t"].rows), len(version.tables["t"].changes)) == (3, 0)


def test_compaction_rewrites_only_affected_files_and_late_changes_still_apply(
    spark, location
):
    draft = TableStore(spark, location).begin()
    draft.replace(
        "t", spark.range(4, numPartitions=2).selectExpr("id", "'stored' value")
    )
    original_files = set(draft.read("t").inputFiles())
    draft.merge("t", changes(spark, (8, "D", 0, None), (9, "I", 4, "recent")))
    draft.compact("t")
    assert [len(original_files), *map(len, draft.tables["t"].retired.values())] == [
        2,
        1,
    ]
    assert (
        "Join" not in draft.read("t")._jdf.queryExecution().optimizedPlan().toString()
    )

    draft.merge(
        "t",
        changes(
            spark, *((seq, "U", key, "late") for seq, key in enumerate([0, 1, 2, 4]))
        ),
    )
    expected = [(1, "late", 1), (2, "late", 2), (3, "stored", None), (4, "recent", 9)]
    assert sorted(rows(draft.read("t", seq_column="seq_applied"))) == expected
    draft.compact("t")
    assert sorted(rows(draft.read("t", seq_column="seq_applied"))) == expected
    assert sorted(rows(draft.changes("t").select("id", "op"))) == [
        (0, "D"),
        (1, "U"),
        (2, "U"),
        (4, "I"),
    ]


def test_csv_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " ",
        " a ",
        '"',
        '""',
        'a"b,c',
        "\\",
        '\\"',
        "a\tb\t",
        "a\nb",
        "a\r\nb\r",
    ]
    values += ["#a", "null", "\\N", "ñЖ😀"]
    df = create_small_df(
        spark,
        [(v, v, 2000 + n % 2) for n, v in enumerate(values)],
        "a string, b string, year int",
    )
    output_dir = str(tmp_path / "extract")
    write_csv(df, output_dir, "year")
    assert collect_multiset(read_csv(spark, output_dir, df.schema)) == collect_multiset(
        df
    )
    assert {
        path.read_text().split("\n")[0]
        for path in Path(output_dir).glob("year=200[01]/*.csv")
    } == {"a,b"}


def test_changes_above_broadcast_threshold_are_compacted_with_struct_key(
    spark, location, as_if_large
):
    store = TableStore(spark, location)
    df = create_id_value_df(
        spark, (1, "stored"), (2, "stored"), (3, "stored")
    ).selectExpr("struct(id) id", "value")
    store.publish_table("t", df)
    for key in (1, 2):
        draft = store.begin()
        draft.upsert("t", df.filter(f"id.id = {key}").replace("stored", "changed"))
        draft.publish()
    assert not store.current().tables["t"].changes
    assert sorted(rows(store.current().read("t"))) == [
        ((1,), "changed"),
        ((2,), "changed"),
        ((3,), "stored"),
    ]
