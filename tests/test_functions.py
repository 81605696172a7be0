import json
import random

import pytest
from pyspark.sql import functions as F

from quarterbook.functions import casts
from quarterbook.functions.json_text import checked_object, parse_raw_fields
from quarterbook.functions.numbers import row_median
from tests.support import day, make_df


def is_object(_):
    return checked_object("text").isNotNull()


def field_a(_):
    return parse_raw_fields("text", ["a"])["a"]


def evaluate(spark, column_fn, texts):
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(F.col("text"))).collect())


@pytest.mark.parametrize(
    ("cast", "accepted", "refused"),
    [
        (
            casts.strict_date,
            {"2024-02-29": day("2024-02-29"), "2023-3-1": day("2023-03-01")},
            [
                "2023",
                "2023-12",
                "2023-02-29",
                "2023-03-31T00:00",
                " 2023-03-31",
                "2023-03-31\n",
            ],
        ),
        (
            casts.padded_date,
            {"0001-01-01": day("0001-01-01")},
            ["2023-3-1", "0000-01-01"],
        ),
        (
            casts.compact_date,
            {"20241202": day("2024-12-02")},
            ["20241302", "202412021"],
        ),
        (
            casts.strict_number,
            {"-12": -12.0, "+.5": 0.5, "7.": 7.0, "1.5E3": 1500.0, "1e-999": 0.0},
            [
                "NaN",
                "Infinity",
                "1e999",
                "1,234",
                "(12)",
                "1.5d",
                "0x1p3",
                ".",
                "1e",
                "1 ",
                "١٢",
            ],
        ),
        (
            casts.strict_integer,
            {"0": 0, "002023": 2023},
            ["FY23", "-1", "2023.0", "1234567890"],
        ),
    ],
)
def test_casts_accept_only_well_formed_strings(spark, cast, accepted, refused):
    expected = accepted | dict.fromkeys([*refused, "", None])
    assert evaluate(spark, cast, expected) == expected


def test_zero_fill_never_truncates(spark):
    expected = {
        "42": "0000000042",
        "12345678901": "12345678901",
        "": "0" * 10,
        None: None,
    }
    assert evaluate(spark, lambda text: casts.zero_fill(text, 10), expected) == expected


def test_json_validation_accepts_only_a_single_complete_object(spark):
    valid = ["{}", ' {"a": [1, {"b": null}]}\r\n', '{"a": "}"}', '{"a": 1}']
    # Synthetic, intentionally malformed JSON.
    invalid = [
        '{"a": 1',
        '{"a": 1} x',
        "{} {}",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    invalid += [
        '{"a": 1,}',
        '{"a": 01}',
        '{"a": "\t"}',
        "[{}]",
        "null",
        '"{}"',
        "",
        None,
    ]
    invalid += [
        '{"a": 1}, "b": {}',
        '{"a": [1}]}',
        '{"a": 1[2]}',
        '{"a": "\\x"}',
        '{"a": "}',
        "{}}",
    ]
    # Repeat the cases in documents nested too deeply for a regex or Spark's JSON parser.
    nested_template = f'{{{{"deep": {"[" * 1001}{"]" * 1001}, "last": {{}}}}}}'
    valid += [nested_template.format(text) for text in valid]
    invalid += [nested_template.format(text) for text in invalid[:10]]
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert evaluate(spark, is_object, expected) == expected
    has_fields = evaluate(
        spark, lambda _: parse_raw_fields("text", ["a"]).isNotNull(), expected
    )
    assert has_fields == expected


def test_parsed_fields_preserve_raw_text(spark):
    rng = random.Random(3)
    numbers = [
        f"{rng.uniform(-1, 1) * 10 ** rng.randint(-5, 12):.{n % 9}f}"
        for n in range(5000)
    ]
    literals = [
        *numbers,
        "1.50",
        "1E3",
        "-0",
        "9" * 50,
        "true",
        '[1.0,  "]"]',
        '{"x": {"y": 2}}',
    ]
    expected = {f'{{"other": "a:1", "a": {text}}}': text for text in literals}
    for text in ("0042", "", "null", 'say "hi"\\', "Ålder\n\U0001d400"):
        expected[json.dumps({"a": text})] = text
        expected[json.dumps({"n": 1e30, "a": text}, ensure_ascii=False)] = text
    expected |= {'{"a": null, "n": 1e3}': None, '{"A": 1}': None}
    assert evaluate(spark, field_a, expected) == expected


def test_long_and_deeply_nested_lines_are_not_truncated(spark):
    long_text = 'quoted "text" ' * 50_000
    nested_json = "[" * 40 + "]" * 40
    many_fields = {f"n{number}": number for number in range(20_000)}
    expected = {
        json.dumps({"a": long_text}): long_text,
        json.dumps({**many_fields, "a": 1}): "1",
        f'{{"a": {nested_json}}}': nested_json,
    }
    assert evaluate(spark, field_a, expected) == expected


@pytest.mark.parametrize("depth", [9, 10, 11, 17, 1001])
def test_raw_text_is_preserved_with_deeply_nested_fields(spark, depth):
    nested_json = '[{"x ]": ' * depth + "2.0e3" + "}]" * depth
    expected = {
        f'{{"deep": {nested_json}, "\\u0061": 1.50}}': "1.50",
        f'{{"a": {nested_json}}}': nested_json,
    }
    assert evaluate(spark, field_a, expected) == expected


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    rng = random.Random(5)
    inner = '{"b": [-1.5e3, "x\\n]", {}], "c": null}'
    expected = {}
    for _ in range(3000):
        # Synthetic JSON, intentionally corrupted with random edits.
        depth = rng.choice([1, 12])
        text = '{"a": ' + "[" * depth + inner + "]" * depth + "}"
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(text))
            text = (
                text[:pos]
                + rng.choice(["", *'[]{}",: 0.\\'])
                + text[pos + rng.randrange(2) :]
            )
        try:
            expected[text] = isinstance(json.loads(text), dict)
        except ValueError:
            expected[text] = False
    assert evaluate(spark, is_object, expected) == expected


def test_row_median_skips_nulls(spark):
    expected = {"[3, null, 1, 2]": 2.0, "[4, 1]": 2.5, "[null]": None, "[]": None}
    medians = evaluate(
        spark, lambda text: row_median(F.from_json(text, "array<double>")), expected
    )
    assert medians == expected
