"""Column expressions: white space, tokens, number grammar, dates, export quoting."""

import math

from pyspark.sql import functions as F

from linetally.functions import calendar_month, month_token, pair_line, parse_trimmed_number, split_ws, trim_ws

ALL_SPACE = "".join(
    chr(c)
    for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)


def test_whitespace_set_matches_python(spark):
    assert all(ch.isspace() for ch in ALL_SPACE)
    assert len(ALL_SPACE) == 29
    # Characters Python does not treat as space must stay inside tokens.
    text = "a" + ALL_SPACE + "b\u200bc\ufeffd"
    row = spark.range(1).select(split_ws(F.lit(text)).alias("t"), trim_ws(F.lit(ALL_SPACE + "x" + ALL_SPACE)).alias("s")).first()
    assert row.t == text.split()
    assert row.s == "x"


def test_tokens_keep_case_and_punctuation(spark):
    lines = ["Sun sun sun, sea", "", "  sun\tmoon\xa0sea ", "(sea) l'eau", "   ", "x\r"]
    got = [r.t for r in spark.createDataFrame([(x,) for x in lines], "line string").select(split_ws("line").alias("t")).collect()]
    assert got == [x.split() for x in lines]


def test_number_grammar(spark):
    cases = {
        "1": 1.0, " 2.5 ": 2.5, "1.": 1.0, ".5": 0.5, "+3": 3.0, "-0": -0.0, "1e3": 1000.0,
        "1.5E-2": 0.015, "\t7\r": 7.0, "inf": math.inf, "-Infinity": -math.inf, "NaN": math.nan,
        "-nan": math.nan, "1e400": math.inf,
        "": None, "abc": None, "1,5": None, "12a": None, "1.2.3": None, "1.5d": None, "0x1p3": None,
        "1_000": None, "#N/A": None, "n/a": None, "e5": None, ".": None, "+": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string").select("s", parse_trimmed_number("s").alias("v"))
    got = {r.s: r.v for r in df.collect()}
    for text, want in cases.items():
        value = got[text]
        if want is None:
            assert value is None, text
        elif math.isnan(want):
            assert math.isnan(value), text
        else:
            assert value == want and math.copysign(1, value) == math.copysign(1, want), text


def test_calendar_month_and_token(spark):
    cases = {
        "21/08/1984": (8, "08"), "1/2/1984": (2, "2"), "31/02/1987": (None, "02"), "a/b/c": (None, "b"),
        "21/08/84": (None, "08"), "21/08/1984 00:00": (None, "08"), "001/2/1984": (None, "2"),
        "29/02/1984": (2, "02"), "29/02/1985": (None, "02"), "1984-08-21": (None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases], "d string").select(
        "d", calendar_month("d").alias("m"), month_token("d").alias("t")
    )
    assert {r.d: (r.m, r.t) for r in df.collect()} == cases


def test_export_quoting(spark):
    words = ["sea", "l'eau", 'say "hi"', "it's \"x\"", "back\\slash", "o'\\k"]
    df = spark.createDataFrame([(w, 3) for w in words], "word string, freq bigint")
    got = [r.line for r in df.select(pair_line("word", "freq").alias("line")).collect()]
    assert got == [repr((w, 3)) for w in words]


def _python_number(text):
    try:
        return float(text.strip())
    except ValueError:
        return None


def test_tokens_and_numbers_agree_with_python_on_random_text(spark):
    import random

    rng = random.Random(11)
    alphabet = "ab,.'(-" + ALL_SPACE + "é​"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    number_alphabet = "0123456789.eE+- \tnaifty"
    numbers = ["".join(rng.choice(number_alphabet) for _ in range(rng.randint(0, 6))) for _ in range(1500)]
    numbers += ["inf", "-Infinity", "nan", "+NaN", "1e5", "-.5e-3", "5.", " 7 "]
    df = spark.createDataFrame([(t, "") for t in texts] + [("", n) for n in numbers], "t string, n string")
    got = df.select("t", "n", split_ws("t").alias("tokens"), parse_trimmed_number("n").alias("v")).collect()
    for row in got[: len(texts)]:
        assert row.tokens == row.t.split(), repr(row.t)
    for row in got[len(texts):]:
        want = _python_number(row.n)
        if want is None:
            assert row.v is None, repr(row.n)
        elif math.isnan(want):
            assert math.isnan(row.v), repr(row.n)
        else:
            assert row.v == want, repr(row.n)
