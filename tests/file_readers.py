"""Pure-Python reference readers for dataset files, used to validate the Spark readers."""

import csv
import io
import json
import re
import zipfile
from collections import Counter, defaultdict
from fnmatch import fnmatch

from botsift.schemas import CSV_TABLES, DATASET_FILES, DIALOG_TABLES
from tests.support import read_sample_table


def read_matching_files(data_dir: str, pattern: str) -> dict[str, bytes]:
    rows = read_sample_table(data_dir, "dataset_files").to_pylist()
    return {
        row["path"]: row["content"] for row in rows if fnmatch(row["path"], pattern)
    }


def try_parse_int(value):
    return int(value) if re.fullmatch(r" *[+-]?[0-9]+ *", str(value)) else None


def number(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def text(value):
    return None if value is None else str(value)


def try_parse_json(content):
    try:
        return json.loads(content)
    except ValueError:
        return None


def members(content: bytes) -> dict[str, bytes | None] | None:
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
    except zipfile.BadZipFile:
        return None
    corrupt_name = archive.testzip()
    return {
        name: None if name == corrupt_name else archive.read(name)
        for name in archive.namelist()
    }


def parse_document_messages(content: bytes) -> list[dict] | None:
    dialogs = try_parse_json(content)
    if not isinstance(dialogs, dict) or not all(
        isinstance(messages, list)
        and all(isinstance(message, dict) for message in messages)
        for messages in dialogs.values()
    ):
        return None
    return [
        {**message, "dialog_id": dialog_id, "pos": pos}
        for dialog_id, messages in dialogs.items()
        for pos, message in enumerate(messages)
    ]


def detect_layout_and_parse(content: bytes) -> tuple[str, list[dict] | None]:
    lines = [try_parse_json(line) for line in content.split(b"\n") if line.strip()]
    if not all(
        isinstance(line, dict) and isinstance(line.get("dialog_id"), str)
        for line in lines
    ):
        return "document", parse_document_messages(content)
    message_counts = Counter()
    for line in lines:
        line["pos"] = message_counts[line["dialog_id"]]
        message_counts[line["dialog_id"]] += 1
    return "lines", lines


def message_columns(message: dict) -> tuple:
    raw_fields = text(message.get("participant_index")), text(message.get("text"))
    return (
        message["dialog_id"],
        message["pos"],
        try_parse_int(message.get("message")),
        *raw_fields,
    )


def parse_csv_records(content: bytes) -> list[dict]:
    reader = csv.DictReader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [{name: cell or None for name, cell in record.items()} for record in reader]


def parse_bundle(content: bytes) -> tuple[str, dict[str, list[dict]]]:
    """Return a bundle's load status and, if it is valid, its five tables."""
    entries = members(content)
    if entries is None or None in entries.values():
        return "unreadable", {}
    if not set(DATASET_FILES.values()) <= set(entries):
        return "incomplete", {}
    tables = {
        table: parse_document_messages(entries[f"{table}.json"])
        for table in DIALOG_TABLES
    }
    if None in tables.values():
        return "bad_json", {}
    return "loaded", tables | {
        table: parse_csv_records(entries[f"{table}.csv"]) for table in CSV_TABLES
    }


def read_valid_bundles(data_dir: str) -> dict[str, dict[str, list[dict]]]:
    parsed = {
        path: parse_bundle(content)
        for path, content in read_matching_files(data_dir, "bundles/*.zip").items()
    }
    return {
        path: tables for path, (status, tables) in parsed.items() if status == "loaded"
    }


def read_unbundled_batches(data_dir: str) -> dict[str, dict[str, list[dict]]]:
    batches = defaultdict(lambda: {table: [] for table in DATASET_FILES})
    for table, filename in DATASET_FILES.items():
        for path, content in read_matching_files(
            data_dir, f"objects/*/{filename}"
        ).items():
            records = (
                detect_layout_and_parse(content)[1]
                if table in DIALOG_TABLES
                else parse_csv_records(content)
            )
            batches[path.rpartition("/")[0]][table] = records or []
    return batches


def sizes(records: list[dict]) -> tuple[int, int, int]:
    dialog_ids = {record.get("dialog_id") for record in records} - {None}
    return (
        len(records),
        len(dialog_ids),
        sum(len(text(record.get("text")) or "") for record in records),
    )


def compute_bundle_sizes(data_dir: str) -> list[tuple]:
    bundles = read_valid_bundles(data_dir).values()
    return [
        (table, *sizes([record for tables in bundles for record in tables[table]]))
        for table in DATASET_FILES
    ]


def compute_consensus_labels(records: list[dict]):
    """Yield (dialog, participant, class, votes, agreement) for labels that reach consensus."""

    def get_first_present(record, aliases):
        return next((record[name] for name in aliases.split() if name in record), 1)

    for record in records:
        votes = try_parse_int(
            get_first_present(record, "num_estimates n_votes votes_count")
        )
        agreement = number(
            get_first_present(record, "consent agreement consensus majority_share")
        )
        if (votes or 0) >= 1 and (agreement or 0) >= 0.8:
            int_fields = [
                try_parse_int(record.get(name))
                for name in ("participant_index", "is_bot")
            ]
            yield record["dialog_id"], *int_fields, votes, agreement


def concat_text_by_speaker(messages: list[dict]) -> dict[tuple, str]:
    texts_by_speaker = defaultdict(list)
    for dialog_id, _, _, participant, message_text in map(message_columns, messages):
        if try_parse_int(participant) is not None:
            texts_by_speaker[dialog_id, int(participant)].append(message_text or "")
    return {speaker: " ".join(texts) for speaker, texts in texts_by_speaker.items()}


def build_training_rows(tables: dict[str, list[dict]]) -> list[tuple[str, int]]:
    """Return a (document, class) pair for each usable label in a dataset."""
    text_by_speaker = concat_text_by_speaker(tables["train"])
    return [
        (text_by_speaker[dialog_id, participant], is_bot)
        for dialog_id, participant, is_bot, _, _ in compute_consensus_labels(
            tables["ytrain"]
        )
        if is_bot in (0, 1) and (dialog_id, participant) in text_by_speaker
    ]
