"""Tests for the reply cleaners and line parser on handwritten and fuzzed synthetic inputs."""

import json
import random
import re

import pytest
from pyspark.sql.functions import col, size

from rxtract.functions import cleaning
from rxtract.functions.python_literal import literal_items
from rxtract.sources.annotation_files import parse_annotations
from rxtract.sources.local import create_local_df
from tests.support import get_executed_plan

# reply: (strict, tolerant)
BRACKETED_CASES = {
    "[a, b]": (["a", "b"], ["a", "b"]),
    "[a,\n\tb]": (["a", "b"], ["a", "b"]),
    "[]": ([], []),
    "[ ]": ([" "], ["", ""]),
    "[a ,b, ]": (["a ", "b", ""], ["a ", "b", ""]),
    "[a,,b]": (["a", "", "b"], ["a", "", "b"]),
    "[a,\u00a0b]": (["a", "\u00a0b"], ["a", "\u00a0b"]),
    '["a", "b"]': (['"a"', '"b"'], ['"a"', '"b"']),
    "['a' 'b']": (["'a' 'b'"], ["a", "b"]),
    "['a', ' b']": (["'a'", "' b'"], ["a", " b"]),
    "[[a]": (["[a"], ["[a"]),
    "[a]\r\n": (["a"], ["a"]),
    "[a]\u0085": (["a"], ["a"]),
    "[a]\n\n": ([], []),
    " [a]": ([], []),
    "[a].": ([], []),
    "[a, [b]]": ([], []),
    "": ([], []),
    None: (None, None),
}

LITERAL_CASES = {
    """ \t["it's", 'say "x"',]\n""": ["it's", 'say "x"'],
    '["a" "b"]': ["ab"],
    '("a", "\\u03b2\\n")': ["a", "β\n"],
    '["\\ud835\\udefc", "\\ud835"]': ["𝛼", "\ufffd"],
    "[0x10, -1, True, None, ['a', [False]]]": [
        "16",
        "-1",
        "true",
        None,
        "[a, [false]]",
    ],
    "'a', 'b'": ["a", "b"],
    '["""a"""]  # done': ["a"],
    **dict.fromkeys(["'x'", "5", "None", "{'a'}", '{"a": 1}'], None),
    **dict.fromkeys(
        [None, "", "[null]", "[a]", '["a"] more', '["a"', "[,]", '["a\nb"]'], []
    ),
    **dict.fromkeys(["{[]:1}", '["\x00"]', "-" * 50_000 + "1", "[" * 5_000], []),
    "[__import__('os').getcwd()]": [],
}

REPLY_FRAGMENTS = [
    *(
        '"a"',
        "'b'",
        '""',
        '"it\'s"',
        '"x]"',
        '"[y"',
        '"\\n"',
        '"\u2028β"',
        '"\t"',
        '"\x0c"',
    ),
    *(
        "1",
        "-0",
        "01",
        "true",
        "null",
        "None",
        "NaN",
        "word",
        '"',
        "'",
        "[",
        "]",
        "\\",
        "#",
    ),
    *("True", "False", "Nonet", "set()", "r'a'", "Rb'a'", "u'a'"),
]
SEPARATORS = ["", "", "", "", " ", " ", "\n", "\t", "\r", "\x0c", "\u00a0", "\n ", ","]


def apply(spark, column_fn, texts):
    input_df = create_local_df(
        spark, enumerate(texts), "number int, text string"
    ).repartition(2)
    return [
        row[1] for row in sorted(input_df.select("number", column_fn("text")).collect())
    ]


def generate_random_replies():
    rng = random.Random(3)

    def pad(text):
        return rng.choice(SEPARATORS) + text + rng.choice(SEPARATORS)

    def generate_reply():
        fragments = rng.choices(
            REPLY_FRAGMENTS[: rng.choice([4, 10, len(REPLY_FRAGMENTS)])],
            k=rng.randrange(4),
        )
        return pad(f"[{','.join(map(pad, fragments))}]")

    return [
        generate_reply() + rng.choice(["", "", "", generate_reply()])
        for _ in range(20_000)
    ]


def parse_strict_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return None


def test_parses_bracketed_lists(spark):
    expected_strict, expected_tolerant = map(list, zip(*BRACKETED_CASES.values()))
    assert apply(spark, cleaning.strict_list, BRACKETED_CASES) == expected_strict
    assert apply(spark, cleaning.tolerant_list, BRACKETED_CASES) == expected_tolerant


def test_parses_python_literals(spark):
    assert apply(spark, cleaning.literal_list, LITERAL_CASES) == list(
        LITERAL_CASES.values()
    )


@pytest.mark.filterwarnings("ignore::SyntaxWarning")
def test_jvm_fast_path_matches_python(spark):
    replies = generate_random_replies()
    assert apply(spark, cleaning.literal_list, replies) == list(
        map(literal_items, replies)
    )


def test_embedded_json_matches_python(spark):
    def parse_with_python(reply):
        candidate = re.search(r"\[[^\]\n]*\]", reply)
        items = parse_strict_json(candidate[0]) if candidate else None
        return [
            x if x is None or isinstance(x, str) else json.dumps(x) for x in items or []
        ]

    replies = generate_random_replies()
    assert apply(spark, cleaning.embedded_json_list, replies) == list(
        map(parse_with_python, replies)
    )


@pytest.mark.parametrize("cleaner", cleaning.CLEANERS)
def test_parses_very_long_replies_without_truncation(spark, cleaner):
    replies = [json.dumps(["alvorix"] * 100_000), "[" * 500_000]
    sizes = apply(spark, lambda text: size(cleaning.CLEANERS[cleaner](text)), replies)
    assert sizes == [100_000, 0]


@pytest.mark.parametrize("cleaner", ["strict", "tolerant", "json"])
def test_native_cleaners_use_no_python_udfs(spark, cleaner):
    cleaned_df = spark.range(3).select(
        cleaning.CLEANERS[cleaner](col("id").cast("string"))
    )
    assert "Python" not in get_executed_plan(cleaned_df)


def test_line_parser_matches_python_on_malformed_lines(spark):
    spans = [{"text": "b", "end": 2}, {"text": ""}]
    valid_line = json.dumps({"sentence": "aé", "n": [1, {"m": "x"}], "spans": spans})
    rng = random.Random(5)

    def generate_fuzzed_line():
        line = valid_line
        for _ in range(rng.randrange(3)):
            start = rng.randrange(len(line) + 1)
            replacement = rng.choice(
                ["", "", "null", "[]", "{}", "NaN", *"\"'{}[],:\\ \t1x"]
            )
            line = line[:start] + replacement + line[start + rng.choice([0, 1, 3, 9]) :]
        return line

    def parse_with_python(line):
        match parse_strict_json(line):
            case {"sentence": str(sentence), "spans": list(spans)}:
                texts = [
                    span.get("text") if isinstance(span, dict) else None
                    for span in spans
                ]
                if all(isinstance(text, str) for text in texts):
                    return True, sentence, texts, None
        return False, None, None, line

    lines = [generate_fuzzed_line() for _ in range(20_000)]
    lines_df = create_local_df(
        spark, enumerate(lines), "number int, json_line string"
    ).repartition(2)
    parsed = [row[1:] for row in sorted(parse_annotations(lines_df).collect())]
    assert parsed == list(map(parse_with_python, lines))
