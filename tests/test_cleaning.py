"""Judging and converting export text. The corrupted values are made up for the tests."""

from datetime import datetime

from tests.helpers import create_df, line, raw, collect_records
from tripflow.operators.cleaning import validate_lines, validate_rows, split_lines
from tripflow.schemas import EXPORT_LINES, RAW_COLUMNS, RAW_TRIPS


def get_cleaning_results(
    spark, field: str, texts, parsed_column: str | None = None
) -> dict:
    """Map each text, set in an otherwise valid row, to its parsed value or rejection reason."""
    raw_df = create_df(spark, RAW_TRIPS, [raw(**{field: text}) for text in texts])
    validated_rows = collect_records(validate_rows(raw_df))
    return {
        getattr(row, field): row.reason or row.parsed[parsed_column or field]
        for row in validated_rows
    }


def create_export_lines_df(spark, texts):
    return create_df(spark, EXPORT_LINES, [(1, 2, text) for text in texts])


def test_parses_ids(spark):
    expected = {
        "8": 8,
        "+008": 8,
        " \t8\r\n": 8,
        "-0": 0,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
        "0" * 30 + "1": 1,
        None: "missing_field",
        **dict.fromkeys(
            ["2147483648", "9" * 30, "8.0", "8e0", "0x8", "1_0", "8 8"], "bad_id"
        ),
        **dict.fromkeys(["", " ", "+", "+-8"], "bad_id"),
        **dict.fromkeys(["\uff18", "\u00a08", "\x008", "8\x1f", "8L"], "bad_id"),
    }
    for field in ("user_id", "origin_station", "dest_station"):
        assert get_cleaning_results(spark, field, expected) == expected


def test_parses_start_timestamps_day_first_without_time_zone(spark):
    unparseable = [
        *(
            "29/02/2023 10:00",
            "31/04/2023",
            "00/01/2023",
            "01/13/2023",
            "01/01/0000",
            "1/1/23",
        ),
        *(
            "01/01/2023 24:00",
            "01/01/2023 10:60",
            "01/01/2023 23:59:60",
            "01/01/2023 10:5",
        ),
        *(
            "2023-1-05",
            "2023-01-05T10:00",
            "2023-01-05 10:00Z",
            "2023-01-05 10:00:00.5",
        ),
        *(
            "01/01/2023  10:00",
            "01/01/2023 10",
            "2023/01/05",
            "\uff101/01/2023",
            "2023",
            "now",
            "",
        ),
    ]
    expected = {
        "07/01/2016 19:53": datetime(2016, 1, 7, 19, 53),
        "7/1/2016 9:05:07": datetime(2016, 1, 7, 9, 5, 7),
        " 29/02/2024\n": datetime(2024, 2, 29),
        "2016-01-07 23:59:59": datetime(2016, 1, 7, 23, 59, 59),
        "26/03/2023 02:30": datetime(2023, 3, 26, 2, 30),
        "01/01/1900 00:00:01": datetime(1900, 1, 1, 0, 0, 1),
        "01/01/1900 00:00": "early_start",
        "10/10/1582": "early_start",
        None: "missing_field",
        **dict.fromkeys(unparseable, "bad_start"),
    }
    assert get_cleaning_results(spark, "start_ts", expected) == expected


def test_parses_durations(spark):
    malformed = [
        "4MIN 0SEG",
        "0H 4MIN 1.5SEG",
        "0h 4min 1seg",
        "0H 4M 1S",
        "0H  4MIN 1SEG",
        "",
    ]
    padded = [" 0H 4MIN 1SEG", "0H 4MIN 1SEG\n", "\uff10H 4MIN 1SEG", "+0H 4MIN 1SEG"]
    expected = {
        "0H 8MIN 34SEG": 514,
        "1h 2m 3s": 3723,
        "1H 2m 3SEG": 3723,
        "30H 90MIN 75SEG": 113_475,
        "0H 0MIN 0SEG": 0,
        "999999H 999999MIN 999999SEG": 999_999 * 3661,
        None: "missing_field",
        "0H -4MIN 0SEG": "signed_duration",
        "n-a": "signed_duration",
        **dict.fromkeys(malformed + padded, "malformed_duration"),
        **dict.fromkeys(
            ["H MIN SEG", "0H MIN 30SEG", "0000000H 0MIN 0SEG"], "bad_duration"
        ),
    }
    assert get_cleaning_results(spark, "duration", expected, "duration_s") == expected


def test_filters_take_precedence_over_parse_errors(spark):
    expected = {
        raw(user_id="x", duration="n/a"): "malformed_duration",
        raw(user_id=None, duration="-"): "missing_field",
        raw(dest_station="x", start_ts="x", duration="H MIN SEG"): "bad_id",
        raw(start_ts="x", duration="H MIN SEG"): "bad_start",
        raw(start_ts="1/1/1800", duration="H MIN SEG"): "bad_duration",
        raw(period_code=None, origin_name=None, dest_name=None, created_on=None): None,
    }
    validated_rows = collect_records(
        validate_rows(create_df(spark, RAW_TRIPS, expected))
    )
    assert {row[:9]: row.reason for row in validated_rows} == expected


def test_fields_are_unquoted_and_otherwise_unchanged(spark):
    quoted = ["", " ", "a;b", '"', 'a"b']
    many_quotes = 'a;"' * 50_000
    expected = {
        ';"";" ";"a;b";"""";"a""b"; c ;\\;#\r': (None, *quoted, " c ", "\\", "#"),
        ";;;;;;;;": (None,) * 9,
        "a\rb;;;;;;;;ñ\r\r": ("a\rb", *[None] * 7, "ñ\r"),
        ';;;;;;;;"' + many_quotes.replace('"', '""') + '"': (*[None] * 8, many_quotes),
    }
    split_df = split_lines(create_export_lines_df(spark, expected)).filter(
        "reason IS NULL"
    )
    assert {
        row[0]: row[1:]
        for row in collect_records(split_df.select("line_text", *RAW_COLUMNS))
    } == expected


def test_rejects_malformed_lines(spark):
    valid_line = line(raw())
    texts = ["", "\r", valid_line + ";", valid_line[7:]]
    texts += [
        '"' + valid_line,
        valid_line + '"',
        '"a"b' + valid_line,
        ' "a"' + valid_line[6:],
    ]
    validated_rows = collect_records(
        validate_lines(create_export_lines_df(spark, texts))
    )
    assert [row.reason for row in validated_rows] == ["malformed_line"] * len(texts)
