"""Tests for file readers and writers. All malformed input files are synthetic."""

import csv
import gzip
import io
import json
import os
from dataclasses import replace
from types import SimpleNamespace

import pytest

from spendrisk.config import MODEL_FEATURES
from spendrisk.jobs import prepare
from spendrisk.operators.scaling import fit_scaler
from spendrisk.plans import training
from spendrisk.session import (
    CHECKPOINT_SETTING,
    resolve_output_folder,
    get_shared_folder,
)
from spendrisk.sources import feature_files, models, raw_files, versions
from spendrisk.sources.filesystem import FileSystem, fingerprint
from spendrisk.sources.holdout import read_holdout_ids, write_holdout_ids
from spendrisk.sources.mutable_tables import BatchLog, KeyedTable, PartitionedTable
from spendrisk.sources.raw_files import RawFiles
from spendrisk.sources.tables import get_table_path
from tests.sample_tables import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, session_settings

USER_HEADER = ",".join(raw_files.USER_COLUMNS)


@pytest.fixture
def files(tmp_path) -> RawFiles:
    (tmp_path / "transactions.csv").write_text(
        "mcc,shop.name,amount,date,client_id\n"
        '0742,"a, ""b""\nc",$-77.00,2020-01-01 23:00:00,9007199254740993\n'
        "5411.0,,oops,01/02/2020,\n"
        ",,1e3,,2\n"
    )
    (tmp_path / "categories.json").write_text('{\n "742": "Vets",\n "5411": null\n}')
    return RawFiles.in_folder(str(tmp_path))


def test_csv_columns_are_resolved_by_name_and_extra_columns_are_preserved(
    spark, files, output
):
    prepared_df = prepare.prepare_transactions(spark, files, output)
    actual_df = prepared_df.selectExpr(
        "client_id", "amount", "mcc", "mcc_description", "`shop.name`"
    )
    assert actual_df.collect() == [
        (2**53 + 1, -77, 742, "Vets", 'a, "b"\nc'),
        (None, 0, 5411, None, None),
        (2, 1000, None, None, None),
    ]
    manifest = versions.get_current_version(spark, output).manifest
    assert manifest == {"bad_lookup_keys": 0, "malformed_dates": 1}


def test_strict_mode_fails_without_publishing(spark, files, output, tmp_path):
    with pytest.raises(ValueError, match="1 malformed dates"):
        prepare.prepare_transactions(spark, files, output, strict=True)
    (tmp_path / "categories.json").write_text('{"x": "Not a code"}')
    with pytest.raises(ValueError, match="1 bad lookup keys"):
        prepare.prepare_transactions(spark, files, output, strict=True)
    assert versions.find_latest_version(spark, output) is None


def test_iso_date_parsing_is_opt_in(spark, files, output, tmp_path):
    rows = [
        "client_id,date,amount,mcc",
        "1,2023-01-01T02:00+05:30,$1.00,5411",
        "1,soon,$2.00,5411",
    ]
    (tmp_path / "transactions.csv").write_text("\n".join(rows))

    def get_parse_results(df) -> tuple[list, int]:
        timestamps = [
            row[0] for row in df.selectExpr("string(transaction_time)").collect()
        ]
        return (
            timestamps,
            versions.get_current_version(spark, output).manifest["malformed_dates"],
        )

    assert get_parse_results(prepare.prepare_transactions(spark, files, output)) == (
        [None, None],
        2,
    )
    expected_utc = ["2022-12-31 20:30:00", None], 1
    iso_files = replace(files, iso_dates=True)
    assert (
        get_parse_results(prepare.prepare_transactions(spark, iso_files, output))
        == expected_utc
    )
    assert (
        get_parse_results(prepare.import_iso_export(spark, files.transactions, output))
        == expected_utc
    )


def test_missing_columns_are_listed_in_error(spark, files, tmp_path):
    (tmp_path / "transactions.csv").write_text("client_id,date\n1,\n")
    with pytest.raises(ValueError, match="amount, mcc"):
        raw_files.read_transactions(spark, files.transactions)


@pytest.mark.parametrize("line_breaks", [True, False])
def test_reads_csv_with_byte_order_mark(spark, tmp_path, line_breaks):
    csv_text = "client_id,date,amount,mcc\r\n7,,$1.00,5411\r\n"
    (tmp_path / "sheet.csv").write_bytes(csv_text.encode("utf-8-sig"))
    df = raw_files.read_transactions(spark, f"{tmp_path}/sheet.csv", line_breaks)
    assert df.collect() == [(7, None, "$1.00", 5411)]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("client_id,date,amount,mcc\n1,,$1.00,5411\n")
    (tmp_path / "b.csv").write_text("mcc,date,amount,client_id\n5411,,$1.00,1\n")
    df = raw_files.read_csv(spark, str(tmp_path), raw_files.TRANSACTION_COLUMNS)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        df.select("client_id").collect()


def test_csv_is_split_across_partitions_when_multiline_is_disabled(spark, tmp_path):
    (tmp_path / "one.csv").write_text("client_id\n" + "7\n" * 5000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 1000}):
        df = raw_files.read_csv(
            spark, f"{tmp_path}/one.csv", ["client_id"], line_breaks=False
        )
        partition_ids = df.selectExpr("spark_partition_id()").collect()
    assert len(partition_ids) == 5000 and len(set(partition_ids)) > 5


def test_rejects_malformed_lookup_json(spark, files, tmp_path):
    (tmp_path / "categories.json").write_text('{"742": ')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        raw_files.read_categories(spark, files.categories).collect()


@pytest.mark.parametrize(
    ("ids", "message"), [(["1", "2", "1"], "id 1 twice"), (["1", ""], "null")]
)
def test_rejects_duplicate_or_null_user_ids(spark, files, tmp_path, ids, message):
    rows = [f"{user_id},40,$1,$1,$1,0,0" for user_id in ids]
    (tmp_path / "users.csv").write_text("\n".join([USER_HEADER, *rows]))
    with pytest.raises(ValueError, match=message):
        raw_files.read_users(spark, files.users)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_feature_files_round_trip_and_reject_reordered_columns(
    spark, tmp_path, file_format
):
    edge_values = (
        0.1 + 0.2,
        1e-300,
        3,
        -8e7,
        1 / 3,
        0.0,
        9,
        2.0,
        1e22,
        0,
        0.0,
        1,
        0,
        0.5,
        2.0,
        None,
    )
    row = (2**63 - 1, *edge_values)
    features_df = spark.createDataFrame([row], feature_files.SCHEMA)
    feature_files.write_features(features_df, f"{tmp_path}/good", file_format)
    reloaded_df = feature_files.read_features(spark, f"{tmp_path}/good", file_format)
    assert (reloaded_df.dtypes, reloaded_df.collect()) == (features_df.dtypes, [row])

    reordered_writer = features_df.select(features_df.columns[::-1]).write.option(
        "header", True
    )
    reordered_writer.format(file_format).save(f"{tmp_path}/bad")
    with pytest.raises(ValueError, match="not a feature table"):
        feature_files.read_features(spark, f"{tmp_path}/bad", file_format)


@pytest.mark.parametrize("ids", [[], [0], [2**63 - 1, -3, 7]])
def test_reads_line_delimited_and_json_array_holdout_ids(spark, tmp_path, ids):
    ids_df = spark.createDataFrame([(i,) for i in ids], "client_id bigint")
    write_holdout_ids(ids_df, f"{tmp_path}/lines")
    (tmp_path / "array").write_text(json.dumps(ids))
    (tmp_path / "indented").write_text("\n" + json.dumps(ids, indent=2) + "\n")
    for name in ("lines", "array", "indented"):
        assert_same_rows(
            read_holdout_ids(spark, f"{tmp_path}/{name}").toArrow(), ids_df.toArrow()
        )


def test_saved_scaler_preserves_feature_order(spark, odd_dir, output):
    fitted = training.fit_scaler(spark, odd_dir, output).drop("n_values").collect()
    saved = models.read_scaler(spark, f"{output}/scaler")
    assert list(saved) == sorted(fitted)
    assert tuple(entry.feature for entry in saved) == MODEL_FEATURES


def test_constant_feature_has_unit_scale_across_partitions(spark):
    constants = (
        f"{1 if i % 2 else 0.1}D AS {name}" for i, name in enumerate(MODEL_FEATURES)
    )
    scaler, n_clients = fit_scaler(
        spark.range(196, numPartitions=4).selectExpr(*constants)
    )
    assert n_clients == 196 and {entry[2:] for entry in scaler} == {(1, 1), (0.1, 1)}


def test_model_serialization_round_trip(spark, odd_dir, tmp_path):
    model = models.read_model(
        spark, get_table_path(odd_dir, "saved_models"), "candidate"
    )
    models.write_model(spark, model, f"{tmp_path}/model")
    assert models.read_model(spark, f"{tmp_path}/model") == model


def test_rejects_missing_ambiguous_and_mismatched_models(spark, odd_dir, tmp_path):
    path = get_table_path(odd_dir, "saved_models")
    with pytest.raises(FileNotFoundError, match="no model retired"):
        models.read_model(spark, path, "retired")
    with pytest.raises(FileNotFoundError, match="no model"):
        models.read_model(spark, f"{tmp_path}/nothing")
    with pytest.raises(ValueError, match="several models"):
        models.read_model(spark, path)
    models_df = spark.read.parquet(path)
    truncated_df = models_df.selectExpr(
        "* EXCEPT (scaler)", "slice(scaler, 1, 3) AS scaler"
    )
    truncated_df.write.parquet(f"{tmp_path}/short")
    with pytest.raises(ValueError, match="takes the features"):
        models.read_model(spark, f"{tmp_path}/short", "current")


def test_fingerprint_detects_modified_file_in_folder(spark, files, tmp_path):
    before = fingerprint(spark, [str(tmp_path)])
    assert fingerprint(spark, [str(tmp_path)]) == before
    os.utime(files.categories, (0, 0))
    assert fingerprint(spark, [str(tmp_path)]) != before
    with pytest.raises(FileNotFoundError, match="users.csv does not exist"):
        fingerprint(spark, [files.users])


def test_publish_replaces_output_atomically(spark, tmp_path):
    path = f"{tmp_path}/a table"
    versions.publish(spark.range(1), path)
    with pytest.raises(KeyboardInterrupt), versions.new_version(spark, path) as version:
        spark.range(2).write.parquet(version.folder)
        raise KeyboardInterrupt
    assert versions.read_published(spark, path).count() == 1
    versions.publish(spark.range(3), path)
    assert versions.read_published(spark, path).count() == 3


def test_partition_overwrite_preserves_other_partitions(spark, output):
    table = PartitionedTable(spark, output, "part")
    table.replace(spark.range(6).selectExpr("id % 3 AS part", "id"), [0, 1, 2])
    table.replace(spark.range(9, 10).selectExpr("1L AS part", "id"), [1, 2])
    assert sorted(table.read().collect()) == [(0, 0), (0, 3), (1, 9)]


def test_upserts_keep_latest_row_per_key_across_compactions(spark, output):
    table = KeyedTable(spark, output, ["id"], max_layers=3)
    expected = {}
    for step in (0, 1, 1, 2, 3, 4):
        table.upsert(spark.range(step, step + 3).selectExpr("id", f"{step} AS step"))
        expected |= dict.fromkeys(range(step, step + 3), step)
        assert sorted(table.read().collect()) == sorted(expected.items())
    assert len(versions.get_current_version(spark, output).manifest["on_top_of"]) < 3


def test_batch_log_compacts_old_batches_without_listing_files(
    spark, output, monkeypatch
):
    log = BatchLog(spark, output, fan_in=2)
    for batch_id in (0, 1, 2, 2, *range(3, 11)):
        if batch_id == 8:
            monkeypatch.delattr(FileSystem, "last_match")
            monkeypatch.delattr(FileSystem, "matches")
        log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(row.id for row in log.read().collect()) == list(range(11))
    assert len({os.path.dirname(path) for path in log.read().inputFiles()}) <= 4
    with pytest.raises(ValueError, match="already has batches after 3"):
        log.append(spark.range(1), 3)


@pytest.mark.parametrize("pointer", ["", "1", "7", "damaged"])
def test_stale_or_corrupt_pointer_resolves_to_latest_version(spark, tmp_path, pointer):
    for _ in range(3):
        with versions.new_version(spark, str(tmp_path)):
            (tmp_path / "_recent_version").write_text(pointer)
    assert versions.get_current_version(spark, str(tmp_path)).name == "v00000003"


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    assert spark.conf.get(CHECKPOINT_SETTING, "") in get_shared_folder(spark)
    assert resolve_output_folder(spark).startswith(get_shared_folder(spark))
    assert resolve_output_folder(spark) != resolve_output_folder(spark)


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_export_writes_standard_csv_with_gzip_compression(spark, tmp_path):
    df = spark.range(0, 2000, 1, 1).selectExpr(
        "string(id) AS id", "'a, \"b\"\n c' AS memo"
    )
    files = prepare.export_raw_files(spark, str(tmp_path), transactions=df)
    [part_file] = tmp_path.rglob("part-*")
    csv_text = gzip.decompress(part_file.read_bytes()).decode()
    assert part_file.stat().st_size < len(csv_text) / 3
    assert list(csv.DictReader(io.StringIO(csv_text))) == df.toArrow().to_pylist()
    assert (
        raw_files.read_csv(spark, files.transactions, ["id"]).collect() == df.collect()
    )


def test_training_output_is_smaller_than_input_as_csv(spark, tmp_path):
    tables = generate_edge_case_tables()
    tables["card_transactions"] *= 20
    data_dir = write_tables(tmp_path, tables)
    training.train_anomaly_model(spark, data_dir, f"{tmp_path}/run")
    output_bytes = sum(
        path.stat().st_size for path in (tmp_path / "run").rglob("part-*")
    )
    csv_text = (
        spark.read.parquet(get_table_path(data_dir, "card_transactions"))
        .toPandas()
        .to_csv()
    )
    assert output_bytes < len(csv_text) / 2
