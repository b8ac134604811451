"""Test column expressions on edge cases. Advisory IDs and malformed documents are synthetic."""

import json
import random
from datetime import date

import pytest
from pyspark.sql.functions import array, col, lit, when

from repocensus.functions import (
    advisory_ids,
    csv_text,
    json_text,
    numbers,
    paths,
    source_code,
    times,
    versions,
)
from tests.brute_force.results import count_of
from tests.brute_force.trees import parse_strict_json
from tests.helpers import settings, utc


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Return a helper that asserts a column function maps each input to its expected value."""

    def check(column_fn, cases, input_type="string"):
        cases = list(cases.items() if isinstance(cases, dict) else cases)
        input_df = spark.createDataFrame(
            [(value,) for value, _ in cases], f"value {input_type}"
        ).coalesce(1)
        with settings(spark, {"spark.sql.ansi.enabled": request.param}):
            results = (
                input_df.select(column_fn(col("value")).alias("result"))
                .toArrow()["result"]
                .to_pylist()
            )
        assert [(value, result) for (value, _), result in zip(cases, results)] == cases

    return check


def generate_mutations(text, alphabet, count):
    rng = random.Random(1)
    for _ in range(count):
        pos = rng.randrange(len(text) + 1)
        yield text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(3) :]


def test_to_count(check):
    cases = {
        " 7 ": 7,
        "+7": 7,
        "7.9": 7,
        "-7.9": -7,
        "7.": 7,
        ".9": 0,
        "7e0": 7,
        "1.25E+1": 12,
        "125e-2": 1,
        "7\n": 7,
    }
    cases |= dict.fromkeys(
        [
            "3d",
            "1,204",
            "NaN",
            "inf",
            "",
            ".",
            "e5",
            "1e",
            "0x1",
            "\u0667",
            "7\u00a0",
            None,
        ],
        0,
    )
    cases |= {
        str(2**63 - 1): 2**63 - 1,
        f"{-(2**63)}.5": -(2**63),
        str(2**63): 0,
        "9007199254740993.0": 2**53 + 1,
    }
    cases |= {
        "0." + "9" * 40: 0,
        "0." + "0" * 40 + "5e41": 5,
        "1e" + "9" * 400: 0,
        "1e-99999999999": 0,
    }
    check(numbers.to_count, cases)


def test_to_count_matches_decimal_arithmetic(check):
    texts = {
        text
        for seed_text in ("12.5e1", "-0.034E+2")
        for text in generate_mutations(seed_text, "0123.eE+- ", 500)
    }
    check(numbers.to_count, {text: count_of(text) for text in texts})


def test_to_number_preserves_fractions_and_rejects_non_finite_values(check):
    check(
        numbers.to_number,
        {
            " 7.9\t": 7.9,
            "-1e2": -100.0,
            "1e999": None,
            "2f": None,
            "Infinity": None,
            None: None,
        },
    )


def test_clean_id_array(check):
    cases = [
        (None, []),
        ([" A\u00a0", None, "", "\t", "'B'", "A"], ["A", "B", "A"]),
        (["''", "' C '"], ["", " C "]),
    ]
    check(advisory_ids.clean_id_array, cases, "array<string>")


def test_parse_id_text(check):
    cases = dict.fromkeys(
        [None, "", " ", "nan", " NaN ", "[]", "[ ]", "[,]", "[null]"], []
    )
    cases |= {
        '["A", null, " B\\u00a0", "", "A"]': ["A", "B", "A"],
        '["A,B"]': ["A,B"],
        "[\"'A'\"]": ["'A'"],
        "['it\\'s', 'None', None,]": ["it's", "None"],
        "['A' , ]": ["A"],
        "[1.50, 1e3, true, -0]": ["1.50", "1e3", "true", "-0"],
        '["A", [1,  "]"], {"k": 2}]': ["A", '[1,  "]"]', '{"k": 2}'],
        "[A, 'B',, ]": ["A", "B"],
        "[A, None]": ["A", "None"],
        "['A',, None]": ["A", "None"],
        '["A" "B"]': ['A" "B'],
        '["A"], [null]': ['A"]', "[null"],
        '["A", null, "B-': ["A", "null", "B-"],
        "A, B": ["A", "B"],
        '"A"': ["A"],
        "null": ["null"],
    }
    check(advisory_ids.parse_id_text, cases)


def test_preserves_numeric_literals_after_deeply_nested_element(check):
    nested = "[" * 50 + '1.0,  {"a,": 2}' + "]" * 50
    check(
        advisory_ids.parse_id_text,
        {f"[{nested}, 1.50 ,\n'a,b', 1e2,]": [nested, "1.50", "a,b", "1e2"]},
    )


def test_very_long_values_do_not_overflow_the_stack(check):
    ids = [f"ID-{n}" for n in range(30_000)]
    escaped = '"\\' * 100_000
    check(
        advisory_ids.parse_id_text,
        {str(ids): ids, json.dumps([escaped, None]): [escaped]},
    )
    check(advisory_ids.parse_id_text, {str([*ids, [1, 2]]): [*ids, "[1, 2]"]})
    check(advisory_ids.parse_id_text, {"[" * 41 + "]" * 41: ["[" * 40 + "]" * 40]})
    document = json.dumps({"a": escaped})
    check(
        lambda text: json_text.as_string(
            json_text.parse_strict_object(text, ["a"])["a"]
        ),
        {document: escaped},
    )
    check(
        csv_text.split_fields,
        {'"' + escaped.replace('"', '""') + '",b': [escaped, "b"]},
    )


def test_id_schemes(check):
    cases = {"cve-2024-12345": "CVE", "ghsa-a1b2-C3D4-0000": "GHSA"}
    cases |= {"CVE-2024-123": "other", "CVE-2024-1234\n": "other"}
    check(advisory_ids.id_scheme, cases | {"GH\u017fA-aaaa-bbbb-cccc": "other"})


def test_parse_strict_object_matches_reference_parser(check):
    document = (
        '{"a": "x\\"y", "b" : [1.5e3, true, null, {"a": "\\\\"}], "c": {}, "a": "z"} '
    )
    texts = {
        document,
        *generate_mutations(
            document, [*"\"'\\{}[],: \n\t0.-/", "NaN", "\ufeff"], 4_000
        ),
    }
    texts |= {
        '{},{"_end":"end"}]}',
        '{},{"_end":"end"}',
        '{},{"_end":"end":',
        "null",
        "[]",
        "",
    }

    def extract_with_python(text):
        parsed = parse_strict_json(text)
        return (
            [parsed["a"] if isinstance(parsed.get("a"), str) else None]
            if isinstance(parsed, dict)
            else None
        )

    def extract_with_spark(text):
        parsed = json_text.parse_strict_object(text, ["a"])
        return when(parsed.isNotNull(), array(json_text.as_string(parsed["a"])))

    check(extract_with_spark, {text: extract_with_python(text) for text in texts})


def test_maps_version_specs_to_release_lines(check):
    cases = {
        "^1.2.3": "1",
        "^10.0.0": "10",
        "^0.2.3": "0.2",
        "^0.0.3": "0.0.3",
        "^0.0.0": "0.0.0",
        "~0.0.3": "0.0",
    }
    check(
        versions.spec_line,
        cases
        | {"latest": "", "1.2.3": None, "^1.2": None, "^ 1.2.3": None, "^01.2.3": None},
    )


def test_code_areas(check):
    cases = {
        "test/node_modules/a": "vendored",
        "examples/__tests__/a": "tests",
        "a/examples/b": "examples",
    }
    check(
        paths.code_area,
        cases
        | dict.fromkeys(["test", "latest/a", "Test/a", "src/node_modules"], "core"),
    )


def test_converts_timestamps_to_utc_dates(check):
    cases = {
        utc("2024-03-31T23:59:59.999999"): date(2024, 3, 31),
        utc("1969-12-31T23:00"): date(1969, 12, 31),
    }
    check(times.utc_day, cases, "timestamp")


def test_physical_lines(check):
    cases = {
        "": 0,
        "a": 1,
        "a\n": 1,
        "a\r\nb\rc": 3,
        "\n\r\r\n": 3,
        "a\u2028b\x0cc": 1,
        None: None,
    }
    check(source_code.physical_lines, cases)


def bare(content):
    return source_code.strip_non_code(lit("a.jsx"), content)


def test_referenced_packages(check):
    cases = {
        "import a, {\n b as c } from 'x/y'; import '@s/p/q'; export * from \"Z\"; import{d}from'x'": [
            "x",
            "@s/p",
            "Z",
        ],
        "require ( /* why */ 'a' ); await import('b'); [...require('c')]; require('@solo')": [
            "a",
            "b",
            "c",
            "@solo",
        ],
        "require('./a'); require('/b'); require('node:c'); require('')": [],
        "require('a', 1); require('a' + b); require(`a`); my.require('a'); $require('a'); Array.from('a')": [],
        "// require('a')\n\"require('a')\"; 'from \"a\"'; `import 'a'`; x = <p>import 'a'</p>; 'from ' + a + 'b'": [],
        "`${require('a')}`; import b from 'cut off": ["a"],
    }
    check(lambda content: source_code.referenced_packages(bare(content)), cases)


def test_package_bindings(check):
    cases = {
        "import a, { b as c, d } from 'x'; import * as e from 'x'; import 'x'": [
            "a",
            "c",
            "d",
            "e",
        ],
        "const a = require('x'); let { b: c, d } = await import('x'); var e = f('x')": [
            "a",
            "c",
            "d",
        ],
    }
    check(lambda content: source_code.package_bindings(bare(content))["name"], cases)


def test_callees(check):
    cases = {
        "a(b.c (d?.e?.(1))).f(...g('h()')); new I()": [
            "a",
            "b.c",
            "d.e",
            ".f",
            "g",
            "I",
        ],
        "function a() { if (b) return (c) } class D { e(f) {} }": [],
    }
    check(lambda content: source_code.callees(bare(content)), cases)
