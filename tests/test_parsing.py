"""Test strict parsing of numbers, UUIDs and JSON, and the request validation built on it."""

import json
import uuid

import pytest
from pyspark.sql.functions import col

from botsift.functions import parsing
from botsift.operators import requests
from botsift.session import create_local_dataframe
from tests.support import make_timestamp, body, create_input_df, make_uuid


def evaluate(spark, column_fn, texts):
    texts_df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return dict(texts_df.select("text", column_fn(col("text"))).collect())


def test_integers_require_ascii_digits_and_int32_range(spark):
    expected = {" 1": 1, "01 ": 1, "-1": -1, "+7": 7, "2147483647": 2147483647}
    expected |= dict.fromkeys(
        [None, "", "n/a", "1.0", "1\n", "\t1", "1 2", "٣", "2147483648", "-"]
    )
    assert evaluate(spark, parsing.as_integer, expected) == expected


def test_numbers_reject_java_suffixes_and_hex(spark):
    expected = {"0.5": 0.5, " 1e-3 ": 0.001, ".5": 0.5, "3": 3.0}
    expected |= dict.fromkeys(["1d", "2f", "0x1p3", "", "1,5"])
    assert evaluate(spark, parsing.as_number, expected) == expected


def test_uuids_require_version_variant_and_consistent_hyphens(spark):
    valid_uuid = make_uuid(5)
    expected = dict.fromkeys(
        [valid_uuid, valid_uuid.upper(), valid_uuid.replace("-", "")], valid_uuid
    )
    wrong_version = f"{valid_uuid[:14]}1{valid_uuid[15:]}"
    wrong_variant = f"{valid_uuid[:19]}c{valid_uuid[20:]}"
    expected |= dict.fromkeys(
        [
            wrong_version,
            wrong_variant,
            valid_uuid.replace("-", "", 1),
            f"{valid_uuid}\n",
        ]
    )
    assert evaluate(spark, parsing.as_uuid4, expected) == expected


def test_derived_uuids_are_valid_and_distinct(spark):
    derived_uuids = evaluate(
        spark, parsing.derived_uuid4, map(str, range(200))
    ).values()
    assert len(set(derived_uuids)) == 200
    assert {
        (uuid.UUID(value).version, uuid.UUID(value).variant) for value in derived_uuids
    } == {(4, uuid.RFC_4122)}


def test_json_object_requires_exactly_one_complete_object(spark):
    expected = {' {"a": 1, "b": null}\r\n': {"a": "1", "b": None}, "{}": {}}
    # Synthetic JSON, deliberately malformed for this test.
    malformed = [
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1},{"a":2}',
        '{"a":1}]}',
        '{"a":1,}',
        '{"a":',
    ]
    unsupported = [
        None,
        "",
        "null",
        "[]",
        '[{"a":1}]',
        '"a"',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":"\n"}',
    ]
    expected |= dict.fromkeys(malformed + unsupported)
    assert evaluate(spark, parsing.json_object, expected) == expected


def make_body_with_overrides(**overrides) -> str:
    return json.dumps(json.loads(body(1)) | overrides)


def validate_bodies(spark, bodies, **options):
    requests_df = create_input_df(
        spark,
        "incoming_messages",
        [(n, make_timestamp(n), payload) for n, payload in enumerate(bodies)],
    )
    return requests.validate(requests_df, **options).orderBy("request_no").collect()


def test_rejection_reason_is_first_failing_check(spark):
    expected = {
        None: "json",
        f"[{body(1)}]": "json",
        body(1)[:-1]: "json",
        body(1) + body(2): "json",
        body(1)[:-1] + ', "extra": [1,}': "json",
        body(1)[:-1] + r', "extra": "\q"}': "json",
        body(1)[:-1] + ', "text": 5}': "text",
        make_body_with_overrides(text=5, id="x"): "text",
        make_body_with_overrides(text=None): "text",
        make_body_with_overrides(text=["hi"]): "text",
        body(1).replace("text", "Text"): "text",
        make_body_with_overrides(dialog_id=7, id="x"): "dialog_id",
        make_body_with_overrides(id=str(uuid.UUID(int=5, version=1))): "id",
        make_body_with_overrides(participant_index=0.5): "participant_index",
        make_body_with_overrides(participant_index=True): "participant_index",
        make_body_with_overrides(participant_index="first"): "participant_index",
        make_body_with_overrides(participant_index=2**31): "participant_index",
        make_body_with_overrides(participant_index=[1]): "participant_index",
    }
    results = validate_bodies(spark, expected)
    assert [row.reason for row in results] == list(expected.values())
    assert [row.body for row in results] == list(expected)
    assert {
        (row.text, row.id, row.dialog_id, row.participant_index) for row in results
    } == {(None, None, None, None)}


@pytest.mark.parametrize("participant", [1, 1.0, " 01", "+1"])
def test_valid_request_is_normalised(spark, participant):
    unhyphenated_id = make_uuid(1).upper().replace("-", "")
    (row,) = validate_bodies(
        spark,
        [
            make_body_with_overrides(
                text="", id=unhyphenated_id, participant_index=participant, extra={}
            )
        ],
    )
    assert (row.reason, row.text, row.id, row.participant_index) == (
        None,
        "",
        make_uuid(1),
        1,
    )


def test_json_like_text_is_preserved_as_string(spark):
    texts = ["5", "null", "true", '{"a": 1}', '"quoted"', "я😀\n\\"]
    assert [
        row.text
        for row in validate_bodies(
            spark, [make_body_with_overrides(text=text) for text in texts]
        )
    ] == texts


def test_text_service_requires_only_text_field(spark):
    results = validate_bodies(
        spark, ['{"text": "hi"}', '{"text": 1}'], required=requests.TEXT_FIELDS
    )
    assert [(row.reason, row.text) for row in results] == [(None, "hi"), ("text", None)]
