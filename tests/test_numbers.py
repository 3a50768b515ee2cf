import math
import random
import re

from broadsheet.functions.numbers import TYPES_BY_WIDTH, narrowest_type, parse_number
from broadsheet.functions.sql import typed_literal
from tests.support import evaluate_expression, settings


def test_parse_number_accepts_only_finite_decimal_numbers(frame):
    valid = {
        "5": 5,
        "5.": 5,
        ".5": 0.5,
        " 1.5 ": 1.5,
        "+1e3": 1000,
        "2.5E-1": 0.25,
        "0": 0,
    }
    invalid = [
        None,
        "",
        " ",
        "NA",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1,2",
        "１",
        "1\n",
        ".",
    ]
    actual = evaluate_expression(frame, [*valid, *invalid], parse_number("text"))
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_parse_number_matches_python_on_random_input_in_both_ansi_modes(spark, frame):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("0019.eE+- d", k=rng.randrange(7))) for _ in range(3000)
    ]

    def parse_in_python(text):
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            return float(text) if math.isfinite(float(text)) else None
        return None

    for ansi in ("true", "false"):
        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            assert evaluate_expression(frame, texts, parse_number("text")) == list(
                map(parse_in_python, texts)
            )


def test_narrowest_type_widens_at_range_boundaries(frame):
    expected = {
        "2147483647": "int",
        "-2147483648": "int",
        "+000000000000000000000001": "int",
        "2147483648": "bigint",
        "-9223372036854775808": "bigint",
        "9223372036854775808": "double",
        " 1": "double",
        "1.0": "double",
        "1e999": "string",
        "true": "string",
    }
    *widths, empty_width = evaluate_expression(
        frame, [*expected, ""], narrowest_type("text")
    )
    assert [TYPES_BY_WIDTH[width] for width in widths] == list(expected.values())
    assert empty_width is None


def test_typed_literal_escapes_quotes_backslashes_and_variable_syntax(spark):
    values = ["it's", "a\\b", '"', "${spark.app.name}", "two\nlines", "🛒", "", None]
    assert (
        spark.range(1).selectExpr(typed_literal(values, "array<string>")).first()[0]
        == values
    )
