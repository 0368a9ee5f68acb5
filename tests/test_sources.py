"""Tests for reading shards with schema drift and safely overwriting existing tables."""

from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from citegraph import Extract, Prepared, PreparedPaths, load_shards
from citegraph.errors import (
    MissingTableError,
    ShardSchemaMismatchError,
    UnsafeOverwriteError,
)
from citegraph.sources import files, shards
from citegraph.sources.extract import write_extract
from citegraph.sources.tables import replace_table
from tests.comparison import assert_rows


def write_file(path: Path, **columns) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), path)
    return str(path)


def test_files_with_schema_drift_are_unioned_as_strings(spark, tmp_path):
    meta_type = pa.struct({"a": pa.int32(), "b": pa.int32()})
    write_file(
        tmp_path / "0" / "a.parquet",
        year=[2020],
        tags=[["a", None, "b"]],
        meta=pa.array([{"a": 1}], meta_type),
    )
    write_file(
        tmp_path / "k=1" / "[x] 50%.parquet",
        tags=pa.array([None], pa.list_(pa.string())),
        meta=["-"],
        year=["2020-01"],
    )
    assert_rows(
        load_shards(spark, str(tmp_path)),
        [("2020", "a,b", '{"a":1,"b":null}'), ("2020-01", None, "-")],
    )


def test_arrays_maps_and_decimals_are_converted_to_strings(spark, tmp_path):
    lookup = pa.array([[("k", 1)]], pa.map_(pa.string(), pa.int32()))
    write_file(
        tmp_path / "a.parquet",
        numbers=[[1, 2]],
        people=[[{"n": "é"}]],
        lookup=lookup,
        price=[Decimal("1.50")],
    )
    assert_rows(
        load_shards(spark, str(tmp_path)), [("1,2", '{"n":"é"}', '{"k":1}', "1.50")]
    )


def test_files_are_grouped_into_one_scan_per_schema(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shards, "FOOTERS_PER_TASK", 4)
    paths = [
        write_file(tmp_path / f"{n}.parquet", value=[n if n % 2 else str(n)])
        for n in range(12)
    ]
    paths.append(str(tmp_path / "gone.parquet"))
    assert sorted(
        len(group.paths) for group in shards.group_by_schema(spark, paths)
    ) == [6, 6]
    assert_rows(load_shards(spark, str(tmp_path)), [(str(n),) for n in range(12)])


def test_per_file_transform_is_applied_to_each_file_separately(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shards, "FILES_PER_PLAN", 2)
    for size in range(1, 6):
        write_file(tmp_path / f"{size}.parquet", value=list(range(size)))
    counts_df = load_shards(
        spark, str(tmp_path), lambda df: df.groupBy().count(), per_file=True
    )
    assert_rows(counts_df, [(size,) for size in range(1, 6)])


def test_file_deleted_after_planning_is_skipped(spark, tmp_path):
    paths = [write_file(tmp_path / f"{n}.parquet", value=[n]) for n in (1, 2)]
    loaded_df = load_shards(spark, [*paths, str(tmp_path / "never-there.parquet")])
    Path(paths[0]).unlink()
    assert_rows(loaded_df, [("2",)])


def test_missing_file_raises_when_skip_missing_is_false(spark, tmp_path):
    paths = [write_file(tmp_path / f"{n}.parquet", value=[n]) for n in (1, 2)]
    loaded_df = load_shards(spark, paths, skip_missing=False)
    Path(paths[1]).unlink()
    with pytest.raises(Py4JJavaError, match="2.parquet"):
        loaded_df.collect()
    with pytest.raises(MissingTableError, match="2.parquet"):
        load_shards(spark, paths, skip_missing=False)


@pytest.mark.parametrize("total", [2, 64, 65])
def test_types_differing_only_in_footer_metadata_load_consistently_for_any_file_count(
    spark, tmp_path, total
):
    for name, value in (("a", "86400000000L"), ("b", "INTERVAL '1' DAY")):
        spark.sql(f"SELECT {value} AS value").write.parquet(str(tmp_path / name))
    (bigint_file,) = (tmp_path / "a").glob("*.parquet")
    for n in range(total - 2):
        (tmp_path / "a" / f"copy-{n}.parquet").write_bytes(bigint_file.read_bytes())
    assert_rows(
        load_shards(spark, str(tmp_path)),
        [("INTERVAL '1' DAY",)] + [("86400000000",)] * (total - 1),
    )


def test_aggregation_by_path_column_uses_one_scan(spark, tmp_path, capsys):
    for size in range(1, 6):
        write_file(tmp_path / f"{size}.parquet", value=list(range(size)))
    counts_df = load_shards(
        spark, str(tmp_path), lambda df: df.groupBy("file").count(), path_column="file"
    )
    counts_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert_rows(counts_df.drop("file"), [(size,) for size in range(1, 6)])


def test_corrupt_file_is_not_skipped(spark, tmp_path):
    write_file(tmp_path / "good.parquet", value=[1])
    (tmp_path / "bad.parquet").write_text("made-up bytes that are not Parquet")
    with pytest.raises(Py4JJavaError, match="bad.parquet"):
        load_shards(spark, str(tmp_path)).collect()


def test_missing_table_or_schema_mismatch_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        load_shards(spark, str(tmp_path / "nothing"))
    int_path = write_file(tmp_path / "a.parquet", x=[1])
    string_path = write_file(tmp_path / "b.parquet", x=["1"])
    with pytest.raises(ShardSchemaMismatchError):
        load_shards(spark, [int_path, write_file(tmp_path / "c.parquet", y=[1])])
    with pytest.raises(ShardSchemaMismatchError):
        load_shards(spark, [int_path, string_path], lambda df: df)


def test_extract_layout_matches_shard_glob_patterns(spark, tmp_path):
    df = spark.range(6).selectExpr("id", "CAST(id % 2 + 1 AS INT) AS shard")
    write_extract(str(tmp_path), {"publications": df})
    assert list((tmp_path / "2" / "publications").glob("*.parquet"))
    assert_rows(
        spark.read.parquet(Extract.sharded(str(tmp_path)).publications), df.collect()
    )
    assert_rows(
        spark.read.parquet(Extract.sharded(str(tmp_path), shard=1).publications),
        [(0, 1), (2, 1), (4, 1)],
    )
    assert_rows(
        spark.read.parquet(Extract.sharded(str(tmp_path), shard=0).publications), []
    )


def test_replace_table_backs_up_existing_table_and_rejects_non_table_paths(
    spark, tmp_path
):
    original_df = replace_table(spark.range(5), str(tmp_path / "table"))
    assert_rows(
        replace_table(original_df.where("id < 1"), str(tmp_path / "table")), [(0,)]
    )
    (backup_path,) = (tmp_path / "_replaced").glob("*/table")
    assert spark.read.parquet(str(backup_path)).count() == 5

    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(UnsafeOverwriteError):
            replace_table(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_save_interrupted_at_any_rename_leaves_both_tables_at_same_version(
    spark, tmp_path, monkeypatch
):
    paths = PreparedPaths(str(tmp_path / "a" / "edges"), str(tmp_path / "b" / "works"))
    original_move = files.move

    def save(version: int, renames: int) -> None:
        rename_counter = count()

        def failing_move(*args):
            if next(rename_counter) >= renames:
                raise InterruptedError("made-up stop")
            original_move(*args)

        df = spark.range(version, version + 1)
        with monkeypatch.context() as patch:
            patch.setattr(files, "move", failing_move)
            publications_df = df.selectExpr(
                "id",
                "current_date() AS publication_date",
                "current_date() AS _min_date",
            )
            paths.save(
                Prepared(df.selectExpr("id AS source", "id AS target"), publications_df)
            )

    save(-1, renames=6)
    for renames in range(6):
        with pytest.raises(InterruptedError):
            save(renames, renames)
        loaded = paths.load(spark)
        expected_version = renames or -1
        assert_rows(
            loaded.edges.select("source").union(loaded.publications.select("id")),
            [(expected_version,)] * 2,
        )
