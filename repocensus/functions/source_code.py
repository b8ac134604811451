"""Static analysis of JavaScript and TypeScript files: line counts, function complexity, imports and calls."""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    arrow_udf,
    concat,
    contains,
    flatten,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    struct,
    substring_index,
    transform,
    when,
)

from repocensus.functions import javascript
from repocensus.functions.expressions import ColumnOrName
from repocensus.workers import release_memory

SCAN_DDL = "code_lines bigint, complexities array<int>, problem string"
_SCAN_TYPE = pa.struct(
    {
        "code_lines": pa.int64(),
        "complexities": pa.list_(pa.int32()),
        "problem": pa.string(),
    }
)
_NON_JSX_EXTENSIONS = (".ts", ".mts", ".cts")

# A masked line counts as code if it contains anything besides whitespace, masked literals and this punctuation.
_CODE_LINE = re.compile(r'[^\s"(),:;\[\]{}][^\n]*')

_NAME = r"[\p{L}_$][\p{L}\d_$]*+"
_NOT_A_MEMBER = r"(?<![\p{L}\d_$#])(?<![^.]\.)"
_STRING = r'"[^"]*+"'
_LOADED_MODULE = rf"(?:require|import)\s*+\(\s*+{_STRING}\s*+,?\s*+\)"
_MEMBERS = rf"(?:\s*+\??\.\s*+{_NAME})*+"
_ARGUMENTS_START = r"\s*+(?:\?\.)?\("
_REQUIRED_CALLEE = rf"require\s*+\(\s*+{_STRING}\s*+\){_MEMBERS}(?={_ARGUMENTS_START})"
_MODULE_REFERENCE = (
    rf"(?=[fir]){_NOT_A_MEMBER}(?:(?:from|import)\s*+{_STRING}|{_LOADED_MODULE})"
)
_DESTRUCTURING = r'(?:const|let|var)\s*+[\[{][^\[\]{}"=]*+'
_MODULE_BINDING = (
    rf"(?=[cilv]){_NOT_A_MEMBER}(?:import\b(?:(?!\bfrom\b)[^\";()=])*+from\s*+{_STRING}"
    rf"|(?:const|let|var|import)\b\s*+(?:{_NAME}|\{{[^{{}}\"]*+\}})\s*+=\s*+(?:await\s++)?"
    rf"(?!{_REQUIRED_CALLEE}){_LOADED_MODULE})"
)
_DECLARATION = rf"(?=[cflv]){_NOT_A_MEMBER}(?:(?:function|class|const|let|var)\b[\s*]*+{_NAME}|{_DESTRUCTURING})"
_KEYWORD = r"(?:function|class|const|let|var|import|require|await|type|as|from)\b"
_BOUND_NAME = rf"{_NOT_A_MEMBER}(?!{_KEYWORD}){_NAME}(?!\s*+:|\s++as\b)"
_CHAIN = r"[\p{L}\d_$#.]++"
_NON_CALL = rf"function\b[\s*]*+[\w$]*+|(?:if|for|while|switch|catch|return)\b|{_CHAIN}(?!\s*+\((?![^()]*+\)\s*+\{{))"
_NEXT_CALLEE = (
    rf'\G(?:[^\p{{L}}\d_$#."]++|{_STRING}|{_REQUIRED_CALLEE}|{_NON_CALL})*+({_CHAIN})'
)


def _scan(content: str | None, extension: str, with_functions: bool) -> dict:
    if content is None:
        return {}
    try:
        code = javascript.mask(content, jsx=extension != "ts")
        complexities = (
            javascript.function_complexities(code, extension in ("ts", "tsx"))
            if with_functions
            else None
        )
    except Exception as error:
        # Catch any error so that one malformed file can't fail the whole job.
        return {"problem": f"{type(error).__name__}: {error}"}
    return {"code_lines": len(_CODE_LINE.findall(code)), "complexities": complexities}


def scan_batch(
    paths: pa.Array, contents: pa.Array, with_functions: pa.Array
) -> pa.Array:
    """Scan one Arrow batch for ``scan_source``. Duplicate files, such as vendored libraries, are scanned once."""
    cache, results = {}, []
    # Key the cache by content hash so that only one file at a time is held as a Python string.
    for path, content, include_functions in zip(
        paths.to_pylist(), contents, with_functions.to_pylist()
    ):
        options = path.rpartition(".")[2], include_functions
        key = (
            hashlib.sha256(content.as_buffer()).digest() if content.is_valid else None
        ), options
        if key not in cache:
            cache[key] = _scan(content.as_py(), *options)
        results.append(cache[key])
    release_memory()
    return pa.array(results, _SCAN_TYPE)


def scan_source(path: Column, content: Column, with_functions: Column) -> Column:
    """Return a struct of ``code_lines``, function ``complexities`` (if requested) and ``problem``.

    Analysis errors are reported in ``problem`` instead of failing the job. All three fields are null for null content.
    """
    return arrow_udf(scan_batch, SCAN_DDL)(path, content, with_functions)


def physical_lines(content: Column) -> Column:
    """Count all lines, including blank lines and comments. A line ends at CRLF, CR, LF or the end of the text."""
    normalized = replace(replace(content, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    newline_count = octet_length(normalized) - octet_length(
        replace(normalized, lit("\n"))
    )
    is_unterminated = (
        (content != "") & ~content.endswith("\n") & ~content.endswith("\r")
    )
    return newline_count + is_unterminated.cast("bigint")


def _mask_code_udf(paths: pa.Array, contents: pa.Array) -> pa.Array:
    has_jsx = (not path.endswith(_NON_JSX_EXTENSIONS) for path in paths.to_pylist())
    code = [
        text and javascript.mask(text, jsx, keep_strings=True)
        for text, jsx in zip(contents.to_pylist(), has_jsx)
    ]
    return pa.array(code, pa.string())


def strip_non_code(path: Column, content: Column) -> Column:
    """Strip comments, template literals, regex literals and JSX text. Strings are kept and double-quoted.

    The functions below expect this output, in which only string literals can still be mistaken for code.
    """
    return arrow_udf(_mask_code_udf, "string")(path, content)


def _find_outside_strings(code: ColumnOrName, pattern: str) -> Column:
    """Extract all matches of a pattern that starts with a word, skipping string literals and non-matching words."""
    return regexp_extract_all(
        code, lit(rf'\G(?:[^\w"]++|{_STRING}|(?!{pattern})\w++)*+({pattern})'), 1
    )


def _extract_package_name(statement: Column) -> Column:
    """Extract the package from the statement's module specifier, or '' if it is relative, absolute or 'node:'."""
    return regexp_extract(
        statement, r'\A[^"]*+"(?![./]|node:)((?:@[^/"]*+/)?[^/"]*+)', 1
    )


def referenced_packages(code: ColumnOrName) -> Column:
    """Return the distinct packages referenced by imports, re-exports, ``require(...)`` and ``import(...)``."""
    packages = transform(
        _find_outside_strings(code, _MODULE_REFERENCE), _extract_package_name
    )
    return array_remove(array_distinct(packages), "")


def package_bindings(code: ColumnOrName) -> Column:
    """Return the local ``name`` and ``package`` of each binding created by an import or require."""

    def extract_bindings(statement: Column) -> Column:
        names = regexp_extract_all(
            substring_index(statement, '"', 1), lit(_BOUND_NAME), 0
        )
        package = _extract_package_name(statement).alias("package")
        return transform(names, lambda name: struct(name.alias("name"), package))

    return flatten(
        transform(_find_outside_strings(code, _MODULE_BINDING), extract_bindings)
    )


def callees(code: ColumnOrName) -> Column:
    """Return the callee of each call as written: 'fetch', 'Object.assign', or '.flat' after a longer expression."""
    normalized = regexp_replace(code, r"\?\.(?=\()|\?(?=\.)|\.\.\.", "")
    return regexp_extract_all(normalized, lit(_NEXT_CALLEE), 1)


def directly_called_packages(code: ColumnOrName) -> Column:
    """Return the package of each call like ``require('p')(a)`` or ``require('p').f(a)``, which ``callees`` skips."""
    return transform(
        _find_outside_strings(code, f"(?=r){_NOT_A_MEMBER}{_REQUIRED_CALLEE}"),
        _extract_package_name,
    )


def declared_names(code: ColumnOrName) -> Column:
    """Return the distinct function, class and variable names declared in any scope of the file."""
    declarations = array_join(_find_outside_strings(code, _DECLARATION), ";")
    return array_distinct(regexp_extract_all(declarations, lit(_BOUND_NAME), 0))


def built_in_candidates(callee: Column, is_declared: Column) -> Column:
    """Return the built-in names that a callee could refer to, for matching against ``call_name``.

    'window.Promise.all' yields 'Promise', 'Promise.all' and the instance method '.all'. Only the instance method
    applies if the callee starts with a name declared in the file.
    """
    path = regexp_replace(
        callee, r"\A(?:globalThis|window|self|global)\.|\.(?:call|apply)\z", ""
    )
    method = when(
        contains(path, lit(".")), concat(lit("."), substring_index(path, ".", -1))
    )
    global_names = (
        when(~is_declared, substring_index(path, ".", depth)) for depth in (1, 2, 3)
    )
    return array_distinct(array(*global_names, method))


def call_name(built_in: ColumnOrName) -> Column:
    """Return a built-in's call-site name: '.flat' for 'Array.prototype.flat'. Non-prototype names are unchanged."""
    return regexp_replace(built_in, r"\A.*\.prototype(?=\.)", "")
