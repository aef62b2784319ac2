"""Test file readers, loads and snapshots against pure Python reference readers."""

import hashlib
import json
import zipfile
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from botsift.errors import BotsiftError
from botsift.plans import ingest
from botsift.schemas import DATASET_FILES, DIALOG_TABLES
from botsift.settings import Consensus
from botsift.sources import datasets
from botsift.sources.database import embedded_database
from botsift.sources.tables import ParquetTableStore, SortedParquetTableStore
from tests import file_readers as plain
from tests.support import assert_same_rows, make_timestamp, append_input_files, make_zip

# Synthetic dialogs and labels. Several of the files built from them are deliberately corrupted.
DIALOGS = {
    "007": [
        {
            "message": 1,
            "participant_index": 0,
            "text": " Добрый\nвечер 😀 ",
            "edited": True,
        },
        {
            "message": "2",
            "participant_index": "01",
            "text": 42,
            "Text": "clash",
            "a.b": 1.5,
        },
        {"message": 0.5, "text": ""},
        {"participant_index": None, "text": None},
        {"participant_index": 1, "text": "long " * 9_000},
    ],
    'a,"b"': [{}],
    "silent": [],
}
ZIP_MEMBERS = {
    "train.json": json.dumps(DIALOGS, indent=1),
    "test.json": "{}",
    "ytrain.csv": (
        '\ufeffis_bot,remark,dialog_id,participant_index\r\n1,"x\r\n""y""",007,0\r\n\r\n0,,"",z'
    ),
    "ytest.csv": "dialog_id,participant_index,ID\n",
    "sample_submission.csv": "ID,is_bot\n 001,0.5\n 001,0.5\nshort\n",
}
JSON_LINE = '{"dialog_id": "d", "text": "hi"}'
EDGE_CASE_FILES = {
    "bundles/good one+50%.zip": make_zip(ZIP_MEMBERS | {"notes/train.json": "{"}),
    "bundles/stored.zip": make_zip(ZIP_MEMBERS, zipfile.ZIP_STORED),
    "bundles/flipped.zip": make_zip(ZIP_MEMBERS, zipfile.ZIP_STORED).replace(
        b"short", b"shirt"
    ),
    "bundles/empty.zip": b"",
    "bundles/cut.zip": make_zip(ZIP_MEMBERS)[:-30],
    "bundles/nested.zip": make_zip(
        {f"in/{name}": content for name, content in ZIP_MEMBERS.items()}
    ),
    "bundles/trailing.zip": make_zip(ZIP_MEMBERS | {"test.json": '{"d": [{}]} ]'}),
    "bundles/no_list.zip": make_zip(
        ZIP_MEMBERS | {"test.json": '{"d": [{}], "e": null}'}
    ),
    "bundles/no_message.zip": make_zip(
        ZIP_MEMBERS | {"test.json": '{"d": [{}, null]}'}
    ),
    "bundles/not_utf8.zip": make_zip(
        ZIP_MEMBERS | {"test.json": b'{"d": [{"text": "\xff"}]}'}
    ),
    **{f"objects/a/{name}": content for name, content in ZIP_MEMBERS.items()},
    "objects/b/train.json": f'{JSON_LINE}\r\n \n{{"dialog_id": "e"}}\n{JSON_LINE}',
    "objects/b/test.json": f"{JSON_LINE}\n{JSON_LINE[:-1]}",
    "objects/c/train.json": '{"dialog_id": [{"text": "a dialog with an odd name"}]}',
    "objects/c/test.json": '{"dialog_id": 5}',
    "objects/c/ytrain.csv": (
        "dialog_id,votes_count,n_votes,consensus\na,9,,1\nb,0,1,0.8\nc,1,1,NaN\n"
    ),
    "objects/c/ytest.csv": "",
    "collections/a/train.jsonl": '{"_id": {"$oid": "1"}, "text": 12, "n": 1}\n\n[1]\n{"dialog_',
    "collections/b/train.jsonl": '{"dialog_id": "d", "n": "01", "N": null}',
}


def write_dataset_files(folder, files):
    rows = [
        (
            path,
            make_timestamp(0),
            content if isinstance(content, bytes) else content.encode(),
        )
        for path, content in files.items()
    ]
    return append_input_files(folder, dataset_files=rows)


@pytest.fixture(scope="module")
def odd_files(tmp_path_factory):
    return write_dataset_files(tmp_path_factory.mktemp("files"), EDGE_CASE_FILES)


@pytest.fixture(params=["data", "odd_files"])
def files(request):
    return request.getfixturevalue(request.param)


def test_archive_scan(spark, files):
    expected = []
    for path, content in plain.read_matching_files(files, "bundles/*.zip").items():
        members = plain.members(content)
        for name in DATASET_FILES.values():
            if members and members.get(name) is not None:
                digest = hashlib.sha256(members[name]).hexdigest()
                expected.append((path, name, "ok", len(members[name]), digest))
            else:
                status = (
                    "unreadable" if members is None or name in members else "missing"
                )
                expected.append((path, name, status, None, None))
    assert_same_rows(ingest.archive_scan(spark, files), expected)


def test_bundle_status(spark, files):
    bundles = plain.read_matching_files(files, "bundles/*.zip")
    expected = [
        (path, plain.parse_bundle(content)[0]) for path, content in bundles.items()
    ]
    assert_same_rows(ingest.bundle_status(spark, files), expected)


def test_dialog_json_scan(spark, files):
    expected = [
        (path, table, *plain.message_columns(message))
        for path, content in plain.read_matching_files(files, "bundles/*.zip").items()
        for table in DIALOG_TABLES
        for member in [(plain.members(content) or {}).get(f"{table}.json")]
        for message in plain.parse_document_messages(member or b"") or []
    ]
    assert_same_rows(ingest.dialog_json_scan(spark, files), expected)


def test_json_auto_scan(spark, files, tmp_path):
    parsed_files = {
        path: plain.detect_layout_and_parse(content)
        for path, content in plain.read_matching_files(files, "objects/*.json").items()
    }
    expected = [
        (path, layout, *plain.message_columns(message))
        for path, (layout, messages) in parsed_files.items()
        for message in messages or []
    ]
    assert_same_rows(ingest.json_auto_scan(spark, files, str(tmp_path)), expected)
    assert_same_rows(
        ParquetTableStore(spark, str(tmp_path)).read("unreadable_files"),
        [(path,) for path, (_, messages) in parsed_files.items() if messages is None],
    )


def test_csv_scan(spark, files):
    expected = [
        (path, record_no, record.get("ID"), record.get("dialog_id"))
        + (
            plain.try_parse_int(record.get("participant_index")),
            plain.number(record.get("is_bot")),
        )
        for path, content in plain.read_matching_files(files, "objects/*.csv").items()
        for record_no, record in enumerate(plain.parse_csv_records(content), start=1)
    ]
    assert_same_rows(ingest.csv_scan(spark, files), expected)


def test_consensus_filter(spark, files):
    expected = [
        (path, *label)
        for path, content in plain.read_matching_files(
            files, "objects/*/ytrain.csv"
        ).items()
        for label in plain.compute_consensus_labels(plain.parse_csv_records(content))
    ]
    assert_same_rows(ingest.consensus_filter(spark, files), expected)


@pytest.mark.parametrize(("missing_votes", "kept"), [("pass", 2), ("one", 0)])
def test_consensus_filter_applies_missing_votes_policy(
    spark, odd_files, missing_votes, kept
):
    assert (
        ingest.consensus_filter(
            spark, odd_files, Consensus(2, 0.8, missing_votes)
        ).count()
        == kept
    )


def test_valid_bundles_are_loaded_into_all_targets(spark, files):
    expected = [
        (target, *row)
        for target in ingest.TARGETS
        for row in plain.compute_bundle_sizes(files)
    ]
    assert_same_rows(ingest.dataset_load(spark, files), expected)


def test_objects_are_copied_unchanged_and_can_be_snapshotted(
    spark, odd_files, tmp_path
):
    ingest.dataset_load(spark, odd_files, str(tmp_path), "objects")
    assert {path.name for path in (tmp_path / "objects").iterdir()} == {
        "good one+50%",
        "stored",
    }
    for name, content in ZIP_MEMBERS.items():
        assert (
            tmp_path / "objects" / "good one+50%" / name
        ).read_bytes() == content.encode()
    assert not (tmp_path / "sorted").exists()
    assert ParquetTableStore(spark, str(tmp_path)).read("rejected_bundles").count() == 8
    assert_same_rows(
        ingest.snapshot_from_objects(spark, str(tmp_path)),
        plain.compute_bundle_sizes(odd_files),
    )


def test_load_handles_special_characters_in_bundle_names(spark, tmp_path):
    names = ["", "..", "_hidden", "12:30", "%5F", "a=b", "[*]"]
    rows = [
        (f"bundles/{name}.zip", make_timestamp(0), make_zip(ZIP_MEMBERS))
        for name in names
    ]
    data_dir = append_input_files(tmp_path, dataset_files=rows)
    sizes_df = ingest.dataset_load(spark, data_dir, target="objects")
    assert_same_rows(sizes_df.drop("target"), plain.compute_bundle_sizes(data_dir))


def test_sorted_target_appends_and_preserves_all_fields(spark, odd_files, tmp_path):
    for _ in range(2):
        sizes_df = ingest.dataset_load(spark, odd_files, str(tmp_path), "sorted")
    assert sizes_df.filter("table_name = 'train'").first().num_rows == 24
    train_df = SortedParquetTableStore(spark, f"{tmp_path}/sorted").read("train")
    second_message = train_df.filter("pos = 1").first().asDict()
    assert second_message | {"path": None} == {
        **{"path": None, "dialog_id": "007", "pos": 1, "text": "42", "Text_": "clash"},
        **{"message": "2", "participant_index": "01", "a.b": "1.5", "edited": None},
    }


def test_load_propagates_write_failure(spark, odd_files, tmp_path):
    Path(tmp_path, "collections").write_text("a file where a folder should be")
    with pytest.raises(Py4JJavaError):
        ingest.dataset_load(spark, odd_files, str(tmp_path), "collections")


def test_database_load_overwrites_and_snapshot_matches_sorted_target(
    spark, odd_files, tmp_path
):
    with embedded_database(spark) as database:
        ingest.dataset_load_sql(spark, odd_files, database.url)
        sizes_df = ingest.dataset_load_sql(spark, odd_files, database.url)
        assert_same_rows(sizes_df, plain.compute_bundle_sizes(odd_files))
        ingest.snapshot_from_sql(spark, database.url, f"{tmp_path}/snapshot")
        appended_sizes_df = ingest.dataset_load_sql(
            spark, odd_files, database.url, append=True
        )
        assert appended_sizes_df.filter("table_name = 'train'").first().num_rows == 24
    ingest.dataset_load(spark, odd_files, str(tmp_path), "sorted")
    for table in DATASET_FILES:
        assert_same_rows(
            ParquetTableStore(spark, f"{tmp_path}/snapshot").read(table),
            SortedParquetTableStore(spark, f"{tmp_path}/sorted").read(table),
        )


def test_snapshot_from_objects_is_idempotent(spark, files, tmp_path):
    def iter_records(table):
        for content in plain.read_matching_files(
            files, f"objects/*/{DATASET_FILES[table]}"
        ).values():
            if table in DIALOG_TABLES:
                yield from plain.detect_layout_and_parse(content)[1] or []
            else:
                yield from plain.parse_csv_records(content)

    expected = [
        (table, *plain.sizes(list(iter_records(table)))) for table in DATASET_FILES
    ]
    for _ in range(2):
        assert_same_rows(
            ingest.snapshot_from_objects(spark, files, str(tmp_path)), expected
        )


def test_snapshot_from_collections(spark, files, tmp_path):
    expected, unreadable_count = [], 0
    for table in DATASET_FILES:
        content = b"\n".join(
            plain.read_matching_files(files, f"collections/*/{table}.jsonl").values()
        )
        parsed_lines = [
            plain.try_parse_json(line) for line in content.split(b"\n") if line.strip()
        ]
        documents = [line for line in parsed_lines if isinstance(line, dict)]
        unreadable_count += len(parsed_lines) - len(documents)
        column_names = ",".join(sorted(set().union(*documents) - {"_id"}))
        expected.append((table, *plain.sizes(documents), column_names))
    assert_same_rows(
        ingest.snapshot_from_collections(spark, files, str(tmp_path)), expected
    )
    assert (
        ParquetTableStore(spark, str(tmp_path)).read("unreadable_lines").count()
        == unreadable_count
    )


def test_mixed_type_column_preserves_values(spark, odd_files, tmp_path):
    ingest.snapshot_from_collections(spark, odd_files, str(tmp_path))
    assert_same_rows(
        ParquetTableStore(spark, str(tmp_path)).read("train").select("n"),
        [("1",), ("01",)],
    )


def test_csv_records_split_only_on_unquoted_line_feeds(spark, tmp_path):
    long_cell = 'a "",\n' * 100_000
    id_by_record = {
        "a\rb": "a\rb",
        '" "': " ",
        '"""x"" $1\\"\r': '"x" $1\\',
        '5" disk': '5" disk',
        f'"{long_cell}"': long_cell.replace('""', '"'),
        ",second": None,
        '"never\nclosed\n': "never\nclosed",
    }
    data_dir = write_dataset_files(
        tmp_path, {"objects/a/ytest.csv": "\n \r\nID,ID,\n" + "\n".join(id_by_record)}
    )
    assert_same_rows(
        ingest.csv_scan(spark, data_dir).select("record_no", "id"),
        enumerate(id_by_record.values(), 1),
    )


def test_value_types_can_change_between_loads(spark, tmp_path):
    for value in ("0", "n/a"):
        message = dict.fromkeys(("message", "participant_index", "extra"), value)
        bundle = make_zip(ZIP_MEMBERS | {"train.json": json.dumps({"d": [message]})})
        data_dir = write_dataset_files(tmp_path / value[0], {"bundles/one.zip": bundle})
        ingest.dataset_load(spark, data_dir, f"{tmp_path}/out", "sorted")
    train_df = SortedParquetTableStore(spark, f"{tmp_path}/out/sorted").read("train")
    assert_same_rows(train_df.select(*message), [("0",) * 3, ("n/a",) * 3])


def test_wide_documents_preserve_all_fields(spark, tmp_path):
    documents = [
        {"text": "hi", **{f"f{n}": value for n in range(1_700)}}
        for value in (1, 0.5, "x")
    ]
    lines = "\n".join(map(json.dumps, documents))
    data_dir = write_dataset_files(tmp_path, {"collections/a/train.jsonl": lines})
    report_df = ingest.snapshot_from_collections(spark, data_dir, f"{tmp_path}/out")
    column_names = report_df.filter("table_name = 'train'").first().column_names
    assert column_names == ",".join(sorted(documents[0]))
    for row in ParquetTableStore(spark, f"{tmp_path}/out").read("train").collect():
        fields = row.asDict() | json.loads(row[datasets.OTHER_FIELDS])
        assert row.text == "hi" and {fields[f"f{n}"] for n in range(1_700)} == {row.f0}


def compute_dataset_sizes(tables):
    num_chars = sum(plain.sizes(tables[name])[2] for name in DIALOG_TABLES)
    return (
        *(len(tables[name]) for name in DATASET_FILES),
        num_chars,
        len(plain.build_training_rows(tables)),
    )


def test_roundtrip_from_paths_is_consistent_across_stores(spark, files, tmp_path):
    for path, content in plain.read_matching_files(files, "*").items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(content)
    paths = [f"{tmp_path}/bundles/*.zip", f"{tmp_path}/objects/*"]
    with embedded_database(spark) as database:
        options = {"user": "loader"}
        sizes_df = ingest.dataset_roundtrip(
            spark, paths, f"{tmp_path}/out", "all", database.url, options
        )
        assert spark.read.jdbc(database.url, 'loader."train"').count() > 0

    valid_bundles = plain.read_valid_bundles(files)
    expected = [
        (store, path, *compute_dataset_sizes(tables))
        for store in ingest.STORES
        for path, tables in (
            valid_bundles | plain.read_unbundled_batches(files)
        ).items()
    ]
    assert_same_rows(sizes_df, expected)
    rejected_df = ParquetTableStore(spark, f"{tmp_path}/out").read("rejected_inputs")
    invalid_paths = (
        plain.read_matching_files(files, "bundles/*.zip").keys() - valid_bundles.keys()
    )
    assert {row.path for row in rejected_df.collect()} >= invalid_paths


def test_roundtrip_requires_existing_zip_and_accepts_any_filename(spark, tmp_path):
    path = tmp_path / "delivery [2].bin"
    output_dir = f"{tmp_path}/out"
    with pytest.raises(BotsiftError, match="no file"):
        ingest.dataset_roundtrip(spark, [str(path)], output_dir, "sorted")
    path.write_bytes(make_zip(ZIP_MEMBERS))
    expected = (
        "sorted",
        path.name,
        *compute_dataset_sizes(plain.parse_bundle(path.read_bytes())[1]),
    )
    assert_same_rows(
        ingest.dataset_roundtrip(spark, [str(path)], output_dir, "sorted"), [expected]
    )
