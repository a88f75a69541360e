"""Test column functions against Python's built-in parsers on synthetic and fuzzed input."""

import csv
import json
import math
import random
import re
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tallyloom.functions import json as json_functions
from tallyloom.functions import numbers, text, times
from tallyloom.functions.checksum import checksum
from tallyloom.functions.csv import csv_fields
from tallyloom.session import create_local_df
from tests.support import timestamp_at, fuzz_strings, strict_loads


def apply(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return df.select(function(col("value"))).toArrow().column(0).to_pylist()


def random_texts(alphabet, count, max_length):
    rng = random.Random(1)
    lengths = (rng.randint(0, max_length) for _ in range(count))
    return ["".join(rng.choices(alphabet, k=length)) for length in lengths]


def test_csv_fields_match_csv_module(spark):
    lines = random_texts('ab ,,""\\é😀', 2_000, 12) + ['"' + 'long ""' * 20_000]
    expected = [next(csv.reader([line])) or [""] for line in lines]
    assert apply(spark, csv_fields, lines) == expected


def test_checksum_sums_ascii_json_bytes(spark):
    lines = random_texts(
        'a1 ~"\\/\b\f\n\r\t\x00\x1f\x7f\x80é中\uffff😀\U0010ffff', 1_000, 8
    )
    lines += random_texts("0123456789,.~ ", 500, 70) + ["~" * 50_000]
    assert apply(spark, checksum, lines) == [
        sum(json.dumps(line).encode()) for line in lines
    ]
    assert apply(spark, checksum, ["", "1", "12", "21"]) == [68, 117, 167, 167]


def test_word_tokenization_matches_python_regex(spark):
    lines = random_texts("aB _'’é\u03017²Ⅷ中😀𝐀-\t", 1_000, 15)
    assert apply(spark, text.words, lines) == [
        re.findall(r"[\w']+", line) for line in lines
    ]
    ascii_words = apply(
        spark, lambda line: text.words(line, text.ASCII_WORD), ["l'été a_b 42"]
    )
    assert ascii_words == [["l'", "t", "a", "b"]]


def test_parse_integer_is_strict(spark):
    cases = {" 7 ": 7, "+7": 7, "-007": -7, str(-(2**63)): -(2**63), "0" * 30 + "1": 1}
    invalid = ["", "7.0", "1_0", "1e3", "\t7", "7\n", "٧", "- 7", "+", str(2**63), None]
    cases |= dict.fromkeys(invalid)
    assert apply(spark, numbers.parse_integer, cases) == list(cases.values())


def test_parse_number_accepts_only_finite_decimals(spark):
    cases = {" 1.5 ": 1.5, "-2E-1": -0.2, ".5": 0.5, "+1.": 1.0}
    invalid = ["", ".", "NaN", "inf", "7d", "1f", "3,5", "1e", "1e999", "0x1p1", "\t1"]
    cases |= dict.fromkeys(invalid)
    assert apply(spark, numbers.parse_number, cases) == list(cases.values())


def test_require_number_raises_on_non_numeric_text(spark):
    assert apply(spark, numbers.require_number, ["1", " ", None]) == [1.0, None, None]
    with pytest.raises(PySparkException, match="not a number: 7d"):
        apply(spark, numbers.require_number, ["7d"])


def test_three_decimals_matches_python_formatting(spark):
    values = [step / 2_000 for step in range(-20, 2_100)] + [
        0.0625,
        0.1875,
        1 / 3,
        16.1181,
    ]
    assert apply(spark, numbers.three_decimals, values, "double") == [
        f"{v:.3f}" for v in values
    ]


def test_is_records_body_matches_json_module(spark):
    def is_records(document):
        return isinstance(document, list) and all(
            isinstance(record, dict)
            and all(
                type(value) in (int, float, type(None)) for value in record.values()
            )
            for record in document
        )

    bodies = list(
        fuzz_strings(
            ['[{"a": 10, "b\\n": null}, {"c": -0.5e+3}, {}]', "[]", "[{}]"], 3_000
        )
    )
    expected = [is_records(strict_loads(body)) for body in bodies]
    assert min(Counter(expected).values()) > 100
    assert apply(spark, json_functions.is_records_body, bodies) == expected


def test_parse_strict_object_matches_json_module(spark):
    lines = list(
        fuzz_strings(
            ['{"a": [1, {"b": "x\\"]"}], "cd": true}', "{}", '{"e": -1.5}'], 3_000
        )
    )
    actual = apply(
        spark,
        lambda line: json_functions.parse_strict_object(line, "ae").isNotNull(),
        lines,
    )
    assert actual == [isinstance(strict_loads(line), dict) for line in lines]


def test_message_text_strips_one_line_ending_and_rejects_invalid_utf8(spark):
    cases = {
        b"a\n": "a",
        b"a\r\n": "a",
        b"a\n\n": "a\n",
        b"a\r": "a\r",
        b"": "",
        "é".encode(): "é",
    }
    cases |= dict.fromkeys(
        [None, b"\xff", b"\xc3", b"\xc0\x80", b"\xed\xa0\x80", b"\xff\n"]
    )
    assert apply(spark, text.message_text, cases, "binary") == list(cases.values())


def test_prefix_label_uses_first_matching_rule(spark):
    rules = [("ab", "long"), ("a", "short")]
    labels = apply(
        spark, lambda word: text.prefix_label(word, rules), ["ABc", "ac", "ä", "", None]
    )
    assert labels == ["long", "short", None, None, None]


def test_time_functions_ignore_session_time_zone_and_floor_before_epoch(spark):
    before_epoch = timestamp_at(-timestamp_at(0).timestamp() - 0.000001)
    timestamps = [timestamp_at(7_199.999999), timestamp_at(7_200), before_epoch]
    assert apply(spark, times.time_text, timestamps, "timestamp") == [
        "2025-03-14 23:59:59.000",
        "2025-03-15 00:00:00.000",
        "1969-12-31 23:59:59.000",
    ]
    assert apply(spark, times.utc_day, timestamps, "timestamp") == [
        ts.date() for ts in timestamps
    ]
    starts = apply(
        spark, lambda ts: times.window_start(ts, times.HOUR), timestamps, "timestamp"
    )
    assert starts == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


@pytest.mark.parametrize(
    "parse, convert", [(numbers.parse_integer, int), (numbers.parse_number, float)]
)
def test_numeric_parsing_matches_python_on_random_input(spark, parse, convert):
    def reference_parse(candidate):
        try:
            return convert(candidate) if math.isfinite(convert(candidate)) else None
        except ValueError:
            return None

    texts = random_texts("0019.eE+- ", 6_000, 6)
    assert apply(spark, parse, texts) == [
        reference_parse(candidate) for candidate in texts
    ]
