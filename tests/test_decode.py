"""Tests for decoding and flattening JSON events. All invalid lines are synthetic."""

import json
import random
import re
from datetime import UTC, date, datetime

import pytest

from forgelens.functions.json_values import MAX_VALUE_DEPTH
from forgelens.operators.decode import check_lines
from forgelens.operators.normalize import check_events
from forgelens.quality.archive import raw_key_census
from forgelens.schema import ARCHIVE_LINE, FETCHED_EVENT, FLAT_COLUMNS
from tests.support import to_multiset, create_df, settings

TIME = "2024-03-10T02:30:00Z"
UTC_TIME = datetime(2024, 3, 10, 2, 30)


def make_json_line(fields: str = "", id: str = '"1"', time: str = TIME) -> str:
    return f'{{"id":{id},"created_at":"{time}"{"," if fields else ""}{fields}}}'


def make_line_with_commits(count: int) -> str:
    return make_json_line(f'"payload":{{"commits":{json.dumps([0] * count)}}}')


def make_nested_lists(depth: int) -> str:
    return "[" * depth + "]" * depth


def decode(spark, lines: list[str]) -> list:
    """Return each line's rejection reason, or its flattened row if the line is valid."""
    numbered_lines = [
        ("2024-03-10-2.json.gz", line_no, line) for line_no, line in enumerate(lines)
    ]
    checked_df = check_lines(
        create_df(spark, numbered_lines, ARCHIVE_LINE).repartition(2)
    ).orderBy("line_no")
    return [
        row.reason or tuple(row[name] for name in FLAT_COLUMNS)
        for row in checked_df.collect()
    ]


BAD_LINES = {
    "malformed": [
        "",
        " ",
        "null",
        "17",
        "<html>502</html>",
        f"[{make_json_line()}]",
        make_json_line()[:-1],
        make_json_line() + make_json_line(),
        make_json_line() + "," + make_json_line(),
        make_json_line() + " x",
        make_json_line() + "}",
        make_json_line() + "]}",
        make_json_line() + '],"values":[{},' + make_json_line(),
        make_json_line() + ",",
        make_json_line().replace('"', "'"),
        make_json_line('"x":1,'),
        make_json_line('"x":NaN'),
        make_json_line('"x":01'),
        make_json_line('"x":"\\q"'),
        make_json_line('"x":"\t"'),
        make_json_line('"actor":"ghost","x":tru'),
        make_json_line('"actor":{"id":tru}'),
        make_json_line('"payload":{"commits":[{"a":}]}'),
    ],
    "wrong_type": [
        make_json_line(id="5"),
        make_json_line(id="true"),
        make_json_line(id='{"a":"b"}'),
        '{"created_at":17}',
        make_json_line('"type":["PushEvent"]'),
        make_json_line('"actor":"ghost"'),
        make_json_line('"actor":""'),
        make_json_line('"repo":[]'),
        make_json_line('"payload":0'),
        make_json_line('"payload":18446744073709551621'),
        make_json_line('"actor":{"id":"5"}'),
        make_json_line('"actor":{"id":""}'),
        make_json_line('"actor":{"id":true}'),
        make_json_line('"repo":{"id":5.0}'),
        make_json_line('"repo":{"id":1e3}'),
        make_json_line('"repo":{"id":1e30}'),
        make_json_line('"repo":{"id":18446744073709551621.0}'),
        make_json_line('"repo":{"id":"18446744073709551621"}'),
        make_json_line('"actor":{"id":18446744073709551621},"repo":{"id":1.5}'),
        make_json_line('"payload":{"ref_type":1}'),
        make_json_line('"payload":{"commits":{}}'),
        make_json_line('"payload":{"commits":3}', time="never"),
    ],
    "missing_field": [
        "{}",
        '{"id":"1"}',
        '{"id":"1","created_at":null}',
        make_json_line(id="null"),
        make_json_line().replace('"id"', '"ID"'),
        make_json_line('"actor":{"id":18446744073709551621}', id="null", time="never"),
    ],
    "bad_time": [
        make_json_line('"actor":{"id":-1}', time="unknown"),
        make_json_line('"actor":{"id":18446744073709551621}', time=""),
        *(
            make_json_line(time=time)
            for time in (
                "2024-03-10",
                "2024-03-10 02:30:00",
                "2024-03-10T02:30Z",
                "2023-02-29T10:15:00Z",
                "2024-13-01T10:15:00Z",
                "2024-03-10T24:00:00Z",
                "2024-03-10T23:59:60Z",
                "2024-03-10T02:30:00.Z",
                "2024-03-10T02:30:00z",
                "2024-03-10T02:30:00+0100",
                "2024-03-10T02:30:00+24:00",
                "2024-03-10T02:30:00Z\\n",
                " 2024-03-10T02:30:00Z",
                "20240310T023000Z",
            )
        ),
    ],
    "out_of_range": [
        make_json_line('"actor":{"id":-1}'),
        make_json_line(f'"repo":{{"id": {2**63} }}'),
        make_json_line(f'"payload":{{"push_id":{10**50}}}'),
        make_json_line(f'"payload":{{"push_id":{-(10**20)},"commits":[]}}'),
        make_line_with_commits(65_536),
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("reason", BAD_LINES)
def test_invalid_line_gets_first_matching_rejection_reason(spark, reason, ansi):
    lines = BAD_LINES[reason]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(lines, decode(spark, lines))) == dict.fromkeys(lines, reason)


def test_missing_and_null_fields_use_defaults(spark):
    lines = [
        make_json_line(),
        f" \t{make_json_line()} ",
        make_json_line('"type":null,"actor":null,"repo":null,"payload":null'),
        make_json_line(
            '"actor":{},"repo":{"id":null},"payload":{"ref_type":null,"commits":null}'
        ),
        make_json_line(
            '"commits":[1],"Type":1,"org":{"id":-1.5},"payload":{"issue":{"commits":7}}'
        ),
        make_json_line('"actor":{"id":-0},"x":1e999'),
    ]
    assert decode(spark, lines) == [("1", UTC_TIME, "", 0, 0, "", 0, 0)] * len(lines)


def test_decoding_preserves_exact_values(spark):
    line = make_json_line(
        '"t\\u0079pe":" Push\\u00c9vent\\n",'
        f'"actor":{{"id":{2**63 - 1}}},"repo":{{"id":{2**53 + 1}}},'
        '"payload":{"ref_type":"null","push_id":3,"commits":[null,1,"\\ud800",[],{"id":"x"}]}',
        id='"\\ud83d\\ude00 {\\"id\\":2}"',
    )
    expected = (
        '\U0001f600 {"id":2}',
        UTC_TIME,
        " PushÉvent\n",
        2**63 - 1,
        2**53 + 1,
        "null",
        3,
        5,
    )
    assert decode(spark, [line]) == [expected]
    assert decode(spark, [make_line_with_commits(65_535)])[0][-1] == 65_535


def test_timestamps_are_converted_to_utc_and_truncated_to_seconds(spark):
    timestamps = [
        "2024-03-10T02:30:00",
        "2024-03-10T02:30:00.9999999999Z",
        "2024-03-10T08:15:00.5+05:45",
        "2024-03-10T02:00:00-00:30",
        "2024-03-09T03:00:00-23:30",
    ]
    assert {
        row[1]
        for row in decode(spark, [make_json_line(time=time) for time in timestamps])
    } == {UTC_TIME}


def decode_in_python(line: str):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        event = json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return "malformed"
    if not isinstance(event, dict):
        return "malformed"
    nested_objects = [event.get(name) for name in ("actor", "repo", "payload")]
    if any(obj is not None and not isinstance(obj, dict) for obj in nested_objects):
        return "wrong_type"
    actor, repo, payload = (obj or {} for obj in nested_objects)
    string_values = [
        event.get("id"),
        event.get("created_at"),
        event.get("type"),
        payload.get("ref_type"),
    ]
    int_values = [actor.get("id"), repo.get("id"), payload.get("push_id")]
    for values, expected_type in (
        (string_values, str),
        (int_values, int),
        ([payload.get("commits")], list),
    ):
        if any(
            value is not None and type(value) is not expected_type for value in values
        ):
            return "wrong_type"
    id, raw_timestamp, expected_type, ref_type = string_values
    if id is None or raw_timestamp is None:
        return "missing_field"
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", raw_timestamp
    ):
        return "bad_time"
    try:
        time = datetime.fromisoformat(raw_timestamp).replace(microsecond=0)
    except ValueError:
        return "bad_time"
    time = time.astimezone(UTC).replace(tzinfo=None) if time.tzinfo else time
    actor_id, repo_id, push_id = int_values = [value or 0 for value in int_values]
    if not all(0 <= value < 2**63 for value in int_values):
        return "out_of_range"
    commit_count = len(payload.get("commits") or [])
    return (
        id,
        time,
        expected_type or "",
        actor_id,
        repo_id,
        ref_type or "",
        push_id,
        commit_count,
    )


def test_decoding_fuzzed_lines_matches_strict_reference_parser(spark):
    valid_line = make_json_line(
        '"type":"PushEvent","actor":{"id":922337203685477580,"x":[1.5e3,true]},"repo":{"id":34},'
        '"payload":{"ref_type":null,"push_id":56,"commits":[{"m":"a\\"\\u00e9"},7]},"y":{"id":[]}',
        time="2024-02-29T23:30:10.25-01:30",
    )
    rng = random.Random(5)
    tokens = [*'{}[]":,\\ -+.eE019x\t', "", "", "null", '""', "{}", "[]"]
    lines = []
    for _ in range(20_000):
        line = valid_line
        for _ in range(rng.choice([1, 1, 2, 3])):
            pos = rng.randrange(len(line))
            line = (
                line[:pos]
                + rng.choice(tokens)
                + line[pos + rng.choice([0, 1, 1, 2, 9]) :]
            )
        lines.append(line)
    expected = [decode_in_python(line) for line in lines]
    assert set(BAD_LINES) <= set(expected)
    mismatches = [
        case
        for case in zip(lines, decode(spark, lines), expected)
        if case[1] != case[2]
    ]
    assert mismatches == []


def test_decoded_events_use_same_validation_rules_as_raw_lines(spark):
    date_field = {"archive_date": date(2024, 3, 10)}
    valid_event = {"id": "1", "created_at": TIME, **date_field}
    fetched_events = [
        valid_event,
        {**valid_event, "actor": {"id": None}, "payload": {"commits": [None, None]}},
        {**valid_event, "id": None, "created_at": "never"},
        {**valid_event, "created_at": "never", "repo": {"id": -1}},
        {**valid_event, "repo": {"id": -1}},
    ]
    checked_rows = check_events(
        create_df(spark, fetched_events, FETCHED_EVENT)
    ).collect()
    assert [row.reason for row in checked_rows[2:]] == [
        "missing_field",
        "bad_time",
        "out_of_range",
    ]
    assert [tuple(row) for row in checked_rows[:2]] == [
        ("1", UTC_TIME, "", 0, 0, "", 0, commit_count, date_field["archive_date"], None)
        for commit_count in (0, 2)
    ]


def test_key_census_distinguishes_json_types_and_edge_case_keys(spark):
    lines = [
        '{"type":"A","actor":{"id":1,"deep":{"x":1}},"actor.id":2.5,"":null}',
        '{"":null, "actor.id":1e3,"actor":{"deep":{},"id":18446744073709551621},"type":"\\u0041"}',
        '{"type":5,"repo":[{"id":1}],"payload":{"a b":"1","A b":true}}',
        '{"type":"A"} trailing',
    ]
    numbered_lines = [
        (f"2024-03-1{i}-2.json.gz", 1, line) for i, line in enumerate(lines)
    ]
    key_stats_df = raw_key_census(create_df(spark, numbered_lines, ARCHIVE_LINE))
    seen_twice = (2, date(2024, 3, 10), date(2024, 3, 11))
    seen_once = (1, *[date(2024, 3, 12)] * 2)
    assert to_multiset(key_stats_df) == to_multiset(
        [
            ("A", "type", "string", *seen_twice),
            ("A", "actor", "object", *seen_twice),
            ("A", "actor.id", "number", *seen_twice),
            ("A", "actor.deep", "object", *seen_twice),
            ("A", "", "null", *seen_twice),
            ("", "type", "number", *seen_once),
            ("", "repo", "array", *seen_once),
            ("", "payload", "object", *seen_once),
            ("", "payload.a b", "string", *seen_once),
            ("", "payload.A b", "boolean", *seen_once),
        ]
    )


def test_lines_with_large_values_or_ignored_keys_are_valid_and_counted_in_key_census(
    spark,
):
    nested_array = make_nested_lists(MAX_VALUE_DEPTH - 1)
    long_key = 'k\\"' * 30_000
    lines = [
        make_json_line(f'"deep":{nested_array}'),
        make_json_line(f'"number":{"9" * 1_200}'),
        make_json_line(f'"text":"{long_key}","{long_key}" :1'),
        make_json_line(f'"payload":{{"commits":["{"c" * 21_000_000}"]}}'),
        make_json_line('"forgelens_seal":"x"'),
    ]
    invalid_lines = [
        make_json_line(f'"{long_key}\\q":1'),
        make_json_line(f'"{long_key}":1,"actor":5'),
        f'{{"{long_key}',
    ]
    decoded = decode(spark, lines + invalid_lines)
    assert [row[:2] for row in decoded[:5]] == [("1", UTC_TIME)] * 5
    assert decoded[5:] == ["malformed", "wrong_type", "malformed"]

    numbered_lines = [
        ("2024-03-10-2.json.gz", line_no, line) for line_no, line in enumerate(lines)
    ]
    key_stats = raw_key_census(create_df(spark, numbered_lines, ARCHIVE_LINE)).collect()
    stats_by_key = {
        row.key_path[:15]: (row.json_type, row.line_count) for row in key_stats
    }
    assert stats_by_key["id"] == ("string", 5)
    assert stats_by_key["deep"] == stats_by_key["payload.commits"] == ("array", 1)
    assert stats_by_key["number"] == stats_by_key[('k"' * 8)[:15]] == ("number", 1)


def test_deep_nesting_does_not_invalidate_ignored_fields_or_overflow_stack(spark):
    values = [make_nested_lists(depth) for depth in (495, 2_000, 100_000)]
    values.append('{"a":' * 495 + "1" + "}" * 495)
    decoded = decode(
        spark,
        [
            make_json_line(f'"{key}":{value}')
            for key in ("x", "type")
            for value in values
        ],
    )
    assert decoded == [("1", UTC_TIME, "", 0, 0, "", 0, 0)] * 4 + ["wrong_type"] * 4
