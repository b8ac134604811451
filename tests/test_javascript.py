"""Tests for the JavaScript scanner, using hand-computed cases and generated programs with known metrics."""

import time

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from repocensus.functions import javascript, source_code


def scan(text, path="a.js"):
    result = source_code.scan_batch(
        pa.array([path]), pa.array([text]), pa.array([True])
    )[0].as_py()
    assert result["problem"] is None
    return result


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
@pytest.mark.parametrize(
    ("text", "lines"),
    [
        ("", 0),
        ("\ufeff", 0),
        ("\ufeff#!/usr/bin/env node\nrun()", 1),
        ("a\n\n \t\u00a0\nb\n", 2),
        ("f(\n  'only a string',\n  /and a pattern/gi,\n  [{}]:\n);", 1),
        ("a /* one\ntwo\nthree */ b", 2),
        ("// don't\na\n/* \"open */ b", 2),
        ("'/*'\na\n'*/'", 1),
        ("'http://host' + a", 1),
        ("'can\\'t' \n\"back\\\\\" + a", 1),
        ("a = 'goes \\\non \\\nhere' + b", 2),
        ("`\n// text\n${a}\n${'b'}\n${`${c}`} \\${d}\n`", 2),
        ("`${ {a: '}'}\n.a\n}\ntext`", 2),
        ("a / b /* c\nd */", 1),
        ("(a) / 2 /* c\nd */", 1),
        ("a++ / 2 /* c\nd */", 1),
        ("a.return / 2 /* c\nd */", 1),
        ("x = 1./2 /* c\nd */", 1),
        ("x = {} / 2 /* c\nd */", 1),
        ("f({a: {b: ''}} / 2) /* c\nd */", 1),
        ("x = of / 2 /* c\nd */", 1),
        ("for (x = of / 2;;) /* c\nd */", 1),
        ("for (const [x] of /[/*]/.exec(a))\nb", 2),
        ("for await (x of y) /[/*]/.test(x)\nb", 2),
        ("if (a) {} /[/*]/.test(b)\nc", 2),
        ("x = [.../[/*]/.exec(a)]\nb", 2),
        ("if (a) !/[/*]/.test(b)\nc", 2),
        ("x = a + +/[/*]/.test(b)\nc", 2),
        ("x = /[/*]/\nb", 2),
        ("x = /[\"'`]\\//\nb", 2),
        ("if (f(a)) /[/*]/.test(b)\nc", 2),
        ("return /[/*]/\nb", 2),
        ("x = !/[/*]/.test(a)\nb", 2),
        ("x = 1<<n // a\n// b", 1),
        ("a\n/* never closed\nb", 1),
        ("a\n`never closed\nb", 1),
        ("'never closed\nb", 1),
        ("(/never closed\nb", 1),
        ("x = <p>\n  it's text\n  {/* note */}\n</p>", 3),
    ],
)
def test_code_lines(text, lines, line_end):
    assert scan(text.replace("\n", line_end))["code_lines"] == lines


@pytest.mark.parametrize("path", ["a.js", "a.tsx"])
@pytest.mark.parametrize(
    ("text", "complexities"),
    [
        ("if (a && b) { for (;;) {} }", []),
        ("function f() { if (a) {} else if (b) {} else {} }", [3]),
        ("function f() { do {} while (a); while (b); for await (x of y); }", [4]),
        (
            "function f() { switch (a) { case 1: case (2): { if (b) {} } default: { if (c) {} } } }",
            [5],
        ),
        ("function f() { try {} catch (e) {} finally {} try {} catch {} }", [3]),
        (
            "function f() { a?.b ?? c?.[d]?.(); a &&= b; a ||= b; a ??= b; return a?.5:1 }",
            [2],
        ),
        (
            "function f() { p.catch(g); Symbol.for('if'); q\n.catch(g); return { if: 1, case: 2, class: 3 } }",
            [1],
        ),
        ("function f(a = b || c, g = () => d && e) { return a ? 1 : 2 }", [3, 2]),
        ("async function* f() { yield function () { a || b } }", [1, 2]),
        ("const f = a => b => a || b, g = c && d", [1, 2]),
        ("function f() { return xs.filter(x => x && x.y).length || 0 }", [2, 2]),
        ("function f() { return a ? x => x || 1 : y && z }", [3, 2]),
        ("function f() { return x => a ? b : c || d }", [1, 3]),
        ("function f() { const g = x => x\n h(a || b) }", [2, 1]),
        ("function f() { const g = x => x++\n h(a || b) }", [2, 1]),
        ("function f() { const g = x =>\n x\n || await\n y && z }", [1, 3]),
        ("function f() { g(a)\n { if (b) {} } }", [2]),
        ("function f()\n{\n if (a)\n {\n }\n}", [2]),
        ("function f() { outer: { if (a) break outer } }", [2]),
        (
            "class A extends mix(B) { constructor() {} get a() { b || c } static async *[d]() {} #e() {} }",
            [1, 2, 1, 1],
        ),
        (
            "class A { x = a || b; y = () => c && d\n static { if (e) {} } catch(f) {} if() {} }",
            [2, 1, 1],
        ),
        (
            "export default { a() {}, set b(v) {}, 'c d'() {}, catch(e) {}, function: 1, f: g(h) }",
            [1, 1, 1, 1],
        ),
        (
            "function f() { return `if ${a ? `${b && c}` : x => d || e} while ||` }",
            [3, 2],
        ),
        ("function f() { return /a||b?(c)/.test('&&') /* if (x) */ }", [1]),
        (
            'f = () => <a b="if ||" c={() => d || e} {...g}>Can\'t? if (x) {h && <>// <i/></>}</a>',
            [2, 2],
        ),
        ("f = () => a < b ? <B /> : c > d && e", [3]),
        ("function f() { if (a) { g(x => { while (b", [2, 2]),
        ("function f(a, b", []),
        ("function f(){ a++\n{ if (b) {} } }", [2]),
        (f"function f(){{ if{' ' * 200}(a) /x||y/.test(b) }}", [2]),
        (f"function f(){{ if{' /**/' * 20}(g('')) /x||y/.test(b) }}", [2]),
        ("function\n/* name: */\nf\n(a) { a || b }", [2]),
        ("class A extends\n B { m() {} }", [1]),
        ("function f() { const g = () => {}\n [a ? b : c].forEach(g) }", [2, 1]),
    ],
)
def test_function_complexities(text, complexities, path):
    assert scan(text, path)["complexities"] == complexities


@pytest.mark.parametrize("path", ["a.ts", "a.tsx"])
@pytest.mark.parametrize(
    ("text", "complexities"),
    [
        ("type F = (a: string) => void; type G<T = X> = T extends U ? () => A : B", []),
        (
            "interface I<T> extends J, K { a?: (b) => c; m(d): void; new (e): I; [k: string]: () => f }",
            [],
        ),
        (
            "declare function f(a?: number): string; function g(a): void\nfunction g(a) { a || b }",
            [2],
        ),
        (
            "abstract class A<T> implements I { abstract m(): void; p?: () => void; q!: X; n(): { a: B } {} }",
            [1],
        ),
        (
            "function f(a?: A, b?, done?: (e: Error) => void): () => void { return () => {} }",
            [1, 1],
        ),
        (
            "function f<T extends () => void>(a: T): a is U { let g: (x) => y = x => x || 1 }",
            [1, 2],
        ),
        (
            "function f() { type T = A extends B ? C : D; return g<(a) => b, T>(x as () => void) || y }",
            [2],
        ),
        ("function f() { return x as A extends B ? C : D }", [1]),
        ("function f() { return (x as any) ? a! / 2 : b / 3 || c }", [3]),
        ("function f() { if (a < b && c > (d)) return a < b ? c : d > (e) }", [4]),
        (
            "function f() { const as = 1, type = as || 2; return a ? (b) : c => d }",
            [3, 1],
        ),
        ("const f = async <T,>(a: Map<A, B[]>): Promise<T> => a ? b : c", [2]),
        ("const f = (): (() => void) => g, h = (): (A | B) => a || b", [1, 2]),
        ("const f = a ? (b: B): C => b && c : (): void => {}", [2, 1]),
        ("interface I { m?(): () => void }", []),
        ("function f(){ interface I { m?(): void; n?<T>(a: T): T } return 1 }", [1]),
        ("function f(){ class A { x = a ? (b) : c; m?(): void; n?() {} } }", [2, 1]),
        ("const B = styled.div<{ on: () => void }>`${p => p.a ? 1 : 2}`", [2]),
        ("interface A extends B<() => void>, C {}", []),
        ("const h = f<() => void>\nconst k = () => 1", [1]),
        ("function f(){ g(a < b, x => x > [1].length) }", [1, 1]),
        ("function f(){ a!\n{ if (b) {} } let c: Array<B>\n{ if (d) {} } }", [3]),
        ("function f() { function g(): void {}\n/a||b/.test(c) }", [1, 1]),
        ("const f: <T>(a: T) => T = a => a", [1]),
        ("type T<S> = S extends\n A | ((a) => B)\n ? C : D", []),
        (
            "class A { constructor(private a: A, @Inject() b?: B) {} @On('x') m(): void {} }",
            [1, 1],
        ),
        ("function f() { switch (a) { case g(b): return { m(): void {} } } }", [2, 1]),
        (
            "function f(a: typeof import('x').y, b: `k${K}`): asserts a is B { enum E { A } }",
            [1],
        ),
    ],
)
def test_type_syntax_is_not_counted_as_functions_or_branches(text, complexities, path):
    assert scan(text, path)["complexities"] == complexities


@pytest.mark.parametrize("argument", ["Map<a,b>", "{ on: () => Set<a> }"])
def test_jsx_elements_support_nested_type_arguments(argument):
    text = (
        f"const A = () => <List<{argument}> x={{y => y||z}} />; function g(){{ a&&b }}"
    )
    assert scan(text, "a.tsx")["complexities"] == [1, 2, 2]


def test_angle_brackets_are_casts_in_files_without_jsx():
    assert scan("function f() { return <() => void>a || <B>b }", "a.ts")[
        "complexities"
    ] == [2]


# Each production is (template, decision points added, is_function). E is an expression and S is a statement.
GRAMMAR_RULES = {
    "E": [
        ("a", 0, False),
        ("'if (a) /* {'", 0, False),
        ("/[/'{]||x?/g", 0, False),
        ("a.catch(E)?.for ?? b / 2", 0, False),
        ("(E) && (E)", 1, False),
        ("(E) || (E)", 1, False),
        ("(E) ? E : E", 1, False),
        ("`while ${E} }`", 0, False),
        ("({ if: E, case: [E] })", 0, False),
        ("<p a='||' b={E}>don't? {E}</p>", 0, False),
        ("x => E", 0, True),
        ("async (x = E) => { S }", 0, True),
        ("(function ({ x = E }) { S })", 0, True),
        ("({ catch(x) { S } })", 0, True),
    ],
    "S": [
        ("// if (a) {\n", 0, False),
        ("S S", 0, False),
        ("const v = E;", 0, False),
        ("v = E\n", 0, False),
        ("if (E) { S } else { S }", 1, False),
        ("for (const v of E) { S }", 1, False),
        ("do { S } while (E);", 1, False),
        ("switch (E) { case 1: S case 2: { S } default: S }", 2, False),
        ("try { S } catch (e) { S }", 1, False),
        ("function* g() { S }", 0, True),
        ("class C { static m() { S } }", 0, True),
    ],
}


@st.composite
def programs(draw, kind="S", depth=5):
    """Generate (source text, decision points added to the enclosing function, complexities of its own functions)."""
    template, decisions, is_function = draw(
        st.sampled_from(GRAMMAR_RULES[kind] if depth else GRAMMAR_RULES[kind][:1])
    )
    text, complexities = "", []
    for char in template:
        part, part_decisions, part_complexities = (
            draw(programs(char, depth - 1)) if char in GRAMMAR_RULES else (char, 0, [])
        )
        text = text + part
        decisions = decisions + part_decisions
        complexities = complexities + part_complexities
    return (
        (text, 0, [1 + decisions, *complexities])
        if is_function
        else (text, decisions, complexities)
    )


@settings(max_examples=500, deadline=None, derandomize=True)
@given(programs(), st.sampled_from(["a.jsx", "a.tsx"]))
def test_generated_program_complexities(program, path):
    text, _, complexities = program
    assert scan(text, path)["complexities"] == complexities


SYNTAX_FRAGMENTS = [
    *"(){}[]<>/*'\"`\\\n:?=,;.!|& a",
    *"${ => </ /> function class type as extends interface const case".split(),
]


@settings(max_examples=2_000, deadline=None, derandomize=True)
@given(
    st.lists(st.sampled_from(SYNTAX_FRAGMENTS), max_size=14),
    st.sampled_from(["", " "]),
    st.sampled_from(["a.js", "a.ts", "a.tsx"]),
)
def test_scanner_handles_arbitrary_text(fragments, separator, path):
    text = separator.join(fragments)
    result = scan(text, path)
    assert result["code_lines"] <= len(text.split("\n"))
    assert all(complexity >= 1 for complexity in result["complexities"])


@pytest.mark.parametrize(
    ("start", "piece", "path"),
    [
        ("(", ")/1", "a.js"),
        ("={", "}/1", "a.js"),
        ("", "a<b,", "a.ts"),
        ("", "f=<T>(a)=>a;", "a.tsx"),
    ],
)
def test_lookaround_does_not_cause_quadratic_scan_time(start, piece, path):
    def time_scan(repeats):
        start_time = time.process_time()
        scan(start * repeats + piece * repeats, path)
        return time.process_time() - start_time

    assert time_scan(50_000) < 30 * time_scan(5_000) + 0.5


def test_scan_errors_are_isolated_per_file(monkeypatch):
    def fake_mask(text, jsx):
        return {"good": "a"}[text]

    monkeypatch.setattr(javascript, "mask", fake_mask)
    results = source_code.scan_batch(
        pa.array(["a.js"] * 2), pa.array(["bad", "good"]), pa.array([True] * 2)
    )
    assert results.field("problem").to_pylist() == ["KeyError: 'bad'", None]
    assert results.field("code_lines").to_pylist() == [None, 1]
