"""Tests for column expressions. The malformed inputs are synthetic test data."""

from fractions import Fraction
from math import floor

from pyspark.sql import functions as F

from shoptrail.functions.json_text import parse_object, parse_objects
from shoptrail.functions.numbers import (
    has_bad_entry,
    id_count,
    list_ids,
    parse_integer,
    rounded_ratio,
    strip_end_commas,
)
from shoptrail.functions.records import build_record, get_field, has_field, set_field
from shoptrail.functions.times import (
    format_date_hour,
    format_date,
    parse_time,
    format_timestamp,
)
from tests.support import values


def assert_cases(spark, column_fn, cases):
    assert dict(zip(cases, values(spark, column_fn, list(cases)))) == cases


def test_valid_timestamps_round_trip_zero_padded_without_shifting(spark):
    in_dst_gap = "2024-03-10 02:30:00"
    in_gregorian_cutover = "1582-10-10 00:00:00"
    unchanged = [
        in_dst_gap,
        in_gregorian_cutover,
        "1969-12-31 23:59:59",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ]
    cases = {
        "2024-02-29 7:05:09": "2024-02-29 07:05:09",
        **{text: text for text in unchanged},
    }
    assert_cases(spark, lambda text: format_timestamp(parse_time(text)), cases)
    assert_cases(
        spark,
        lambda text: format_date(parse_time(text)),
        {text: text[:10] for text in cases},
    )
    assert_cases(
        spark,
        lambda text: format_date_hour(parse_time(text)),
        {"2024-03-10 2:30:00": "2024-03-10_02"},
    )


def test_parse_time_returns_timezone_independent_epoch_seconds(spark):
    assert_cases(
        spark,
        parse_time,
        {
            "1970-01-01 00:00:00": 0,
            "1970-01-02 0:00:01": 86401,
            "1969-12-31 23:59:59": -1,
        },
    )


def test_parse_time_returns_null_for_unsupported_formats_and_invalid_times(spark):
    invalid = [
        None,
        "",
        "2024-03-01",
        "2023-02-29 10:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 10:60:00",
    ]
    invalid += [
        "2024-03-01 10:00:60",
        "2024-3-01 10:00:00",
        "2024-03-01 010:00:00",
        "2024-03-01 10:00:00Z",
    ]
    invalid += [
        "2024-03-01 10:00:00\n",
        "2024-03-01 10:00:00.5",
        "0000-01-01 00:00:00",
        "2024-03-01 1٠:00:00",
    ]
    assert_cases(spark, parse_time, dict.fromkeys(invalid))


def test_parse_integer(spark):
    cases = {" +7 ": 7, "-0": 0, "0" * 30 + "5": 5, str(-(2**63)): -(2**63)}
    assert_cases(
        spark,
        parse_integer,
        cases
        | dict.fromkeys([str(2**63), "7.0", "\t7", "7\n", "", "1e3", "- 7", None]),
    )
    assert_cases(
        spark,
        lambda text: parse_integer(text, "int"),
        {str(2**31 - 1): 2**31 - 1, str(2**31): None},
    )


def test_id_list_parsing(spark):
    assert_cases(
        spark,
        list_ids,
        {
            "3,1,3": [3, 1, 3],
            f",, 5 ,x,{2**63},-2,": [5, -2],
            "": [],
            "1 2": [],
            None: None,
        },
    )
    assert_cases(
        spark, id_count, {"3,1,3": 3, f",, 5 ,x,{2**63},-2,": 2, "": 0, None: None}
    )
    assert_cases(
        spark,
        has_bad_entry,
        {
            "1, 2": False,
            None: False,
            "": True,
            "1,": True,
            "1,,2": True,
            str(2**63): True,
        },
    )
    assert_cases(
        spark,
        strip_end_commas,
        {",,5,": ",5", ",": "", ",,": "", ",,,": ",", "5,\n": "5,\n"},
    )


def test_rounded_ratio_rounds_half_up(spark):
    counts = [
        (numerator, denominator)
        for denominator in (1, 3, 8, 200, 1000)
        for numerator in range(denominator + 1)
    ]
    df = spark.createDataFrame([*counts, (0, 0)], "part bigint, whole bigint")
    expected = [
        floor(Fraction(100 * numerator, denominator) + Fraction(1, 2)) / 100
        for numerator, denominator in counts
    ]
    assert [row[0] for row in df.select(rounded_ratio("part", "whole")).collect()] == [
        *expected,
        0.0,
    ]


def test_get_field(spark):
    present = {
        "a=b": "b",
        "a=b==": "b",
        "x=1|a=|a=c|a=d": "c",
        "a=b=c|a= ": " ",
        "a=b\n": "b\n",
    }
    missing = dict.fromkeys(["a=", "a==b", "A=b", "ba=c", "a", "", None])
    assert_cases(spark, lambda record: get_field(record, "a"), present | missing)
    assert_cases(
        spark,
        lambda record: get_field(record, "a.b (c)"),
        {"axb (c)=1": None, "a.b (c)=2": "2"},
    )


def test_set_field_and_has_field(spark):
    present = {
        "a=1|b=2": "a=$1\\|b=2",
        "|b=2||a|a=3||": "|b=2||a=$1\\|a=3",
        "a=x=y": "a=$1\\",
    }
    missing = {"ab=1|A=2|": "ab=1|A=2", "||": "", "": "", None: None}
    assert_cases(
        spark, lambda record: set_field(record, "a", "$1\\"), present | missing
    )
    assert_cases(
        spark,
        lambda record: has_field(record, "a"),
        dict.fromkeys(present, True) | dict.fromkeys(missing, False),
    )


def test_build_record(spark):
    cases = {"x": "a=x|n=3", "": "a=|n=3", None: "a=null|n=3"}
    assert_cases(spark, lambda text: build_record({"a": text, "n": F.lit(3)}), cases)


def test_parse_objects_requires_entire_input_to_be_valid(spark):
    # The invalid and injection inputs are synthetic test data. @ is a placeholder for a JSON object.
    invalid = [
        "[@, @",
        "[@] x",
        "[@]]",
        "[@],[@]",
        "[@,]",
        '[@, "two"]',
        "[@, null]",
        "@",
        "1",
        "null",
        "",
    ]
    injections = [
        '[@]],"x":[1',
        '[@]],"closed":true} junk',
        "[@],[@]]} junk",
        '[@]],"values":[[@],[@]',
    ]
    cases = {"[@, {}]": ["1", None], " [] ": [], **dict.fromkeys(invalid + injections)}
    cases = {
        None: None,
        **{text.replace("@", '{"a": 1}'): value for text, value in cases.items()},
    }
    assert_cases(spark, lambda text: parse_objects(text, ["a"])["a"], cases)


def test_parse_object_requires_entire_input_to_be_valid(spark):
    # The invalid and injection inputs are synthetic test data.
    invalid = [
        "{",
        "{} x",
        "{},{}",
        "[{}]",
        "null",
        "",
        None,
        '{}],"x":[1',
        '{}],"x":[',
        '{}],"values":[{},{}',
    ]
    cases = {"{}": True, "{'a': 'b'}": True, **dict.fromkeys(invalid, False)}
    assert_cases(
        spark,
        lambda text: parse_object(text, ["a"], single_quotes=True).isNotNull(),
        cases,
    )
