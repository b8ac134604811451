"""Two JavaScript and TypeScript parsing passes that need a stack, so they cannot be column expressions.

``mask`` strips comments and literals, and ``function_complexities`` tracks bracket nesting in the masked code.
Neither builds a syntax tree, so truncated or otherwise invalid files are measured on a best-effort basis.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, groupby, repeat

_KEYWORDS_BEFORE_OPERAND = frozenset(
    "await case default delete in instanceof new of return throw typeof void yield".split()
)

_COMMENT = r"//[^\n]*|/\*.*?(?:\*/|\Z)"
_CODE_DELIMITERS = rf"""{_COMMENT}|"(?:[^"\\\n]+|\\.?)*+(")?|'(?:[^'\\\n]+|\\.?)*+(')?|`|/|<(?<!<<)(?=[^\W\d]|[$>])"""
_NESTED_CODE_DELIMITERS = re.compile(_CODE_DELIMITERS + r"|\{|\}", re.S)
# Delimiter pattern for each lexer mode. A "hole" is an expression embedded in a template literal or JSX.
_DELIMITERS_BY_MODE = {
    "code": re.compile(_CODE_DELIMITERS, re.S),
    "hole": _NESTED_CODE_DELIMITERS,
    "braces": _NESTED_CODE_DELIMITERS,
    "template": re.compile(r"\\.|`|\$\{", re.S),
    "tag": re.compile(rf"""{_COMMENT}|"[^"]*"?|'[^']*'?|<|\{{|/>|>""", re.S),
    "children": re.compile(r"\{|</[^>]*>|<"),
}
_REGEX_LITERAL = re.compile(
    r"/(?:[^\\/\[\n]+|\\.?|\[(?:[^\\\]\n]+|\\.?)*+\]?)*+(?:/[\w$]*)?"
)
_TYPE_PARAMETERS = re.compile(
    r"<(?:const\s+)?([\w$]+)(?:\s*[,=]|\s+extends\s|(>\s*\())"
)
_MARKUP_LINE = re.compile(r"\S[^\n]*")
_BRACKET = re.compile(r"[(){}]")
_ANGLE = re.compile(r"=>|<|>")
_CLOSING_TAG = re.compile(r"</([\w$]+)>")


def _is_word_part(char: str) -> bool:
    return char.isalnum() or char in "_$#."


def _iter_tokens_reversed(chars: Iterator[str]) -> Iterator[str]:
    """Yield tokens from a reversed character stream, then semicolons indefinitely. A member chain is one token.

    A '!' directly after other code is skipped: neither negation nor a non-null assertion changes what may follow.
    """
    after_bang = False
    for is_word, group in groupby(chars, _is_word_part):
        if is_word:
            _, spread, word = "".join(group)[::-1].rpartition("...")
            yield word or spread
            after_bang = False
            continue
        for char in group:
            if char.isspace() and after_bang:
                yield "!"
            elif not char.isspace() and char != "!":
                yield char
            after_bang = char == "!"
    yield from repeat(";")


def _iter_tokens_before(text: str, end: int) -> Iterator[str]:
    return _iter_tokens_reversed(map(text.__getitem__, reversed(range(end))))


def _skip_type_arguments(text: str, start: int) -> int:
    depth = 0
    for angle in _ANGLE.finditer(text, start):
        depth += (angle[0] == "<") - (angle[0] == ">")
        if not depth:
            return angle.end()
    return len(text)


class _LexerContext:
    """Incremental lexer state that disambiguates the next character without rescanning all the masked ``code``."""

    def __init__(self, text: str, code: list[str]) -> None:
        self.text, self.code = text, code
        self.pieces_read = 0
        # (text, offset) locations of the open brackets and of the start of the most recently closed pair.
        self.opened = [("", 0)]
        self.closed = self.opened[0]

    @cached_property
    def last_closing_tags(self) -> dict[str, int]:
        return {tag[1]: tag.start() for tag in _CLOSING_TAG.finditer(self.text)}

    def follow_brackets(self) -> None:
        unread = "".join(self.code[self.pieces_read :])
        stack = self.opened
        self.pieces_read = len(self.code)
        for bracket in _BRACKET.finditer(unread):
            if bracket[0] in "({":
                stack.append((unread, bracket.start()))
            else:
                self.closed = stack.pop() if len(stack) > 1 else stack[0]

    def before_brackets(self, open_char: str, close_char: str) -> Iterator[str]:
        """Iterate backward over the tokens that precede the code's trailing bracket pair."""
        prefix, _, suffix = self.code[-1].rpartition(open_char)
        if suffix.count(close_char) == 1 and prefix.strip():
            return _iter_tokens_before(prefix, len(prefix))
        self.follow_brackets()
        return _iter_tokens_before(*self.closed)

    def expects_operand(self) -> bool:
        """Return whether an operand may start here. Only then can '/' start a regex literal or '<' start JSX."""
        prev_tokens = _iter_tokens_reversed(
            chain.from_iterable(map(reversed, reversed(self.code)))
        )
        last_token = next(prev_tokens)
        if last_token == ")":
            preceding = self.before_brackets("(", ")")
            return (word := next(preceding)) in ("if", "for", "while", "with") or (
                word,
                next(preceding),
            ) == ("await", "for")
        if last_token == "}":
            # A block can also follow a label, an arrow or a return type.
            return (
                token := next(self.before_brackets("{", "}"))
            ) not in _TOKENS_BEFORE_OBJECT or token in (":", ">", "void")
        if last_token == "of":
            self.follow_brackets()
            return next(_iter_tokens_before(*self.opened[-1])) in (
                "for",
                "await",
            ) and next(prev_tokens) not in {*_TOKENS_BEFORE_OBJECT, ";"}
        if last_token in ("+", "-"):
            return (
                not next(chunk for chunk in reversed(self.code) if chunk.strip())
                .rstrip()
                .endswith(2 * last_token)
            )
        if _is_word_part(last_token[0]):
            return last_token in _KEYWORDS_BEFORE_OPERAND or last_token in (
                "do",
                "else",
                "...",
            )
        return last_token not in '"]'

    def opens_element(self, pos: int) -> bool:
        """Return whether the '<' at ``pos`` starts JSX rather than a comparison or a function's type parameters."""
        if not self.expects_operand():
            return False
        type_params = _TYPE_PARAMETERS.match(self.text, pos)
        return (
            not type_params
            or bool(type_params[2])
            and self.last_closing_tags.get(type_params[1], 0) > pos
        )


def mask(text: str, jsx: bool = True, keep_strings: bool = False) -> str:
    """Strip comments and literal contents from source text. Code on separate lines stays on separate lines.

    Strings and regex literals become ``""``. Template literals and JSX elements become square brackets around
    their embedded expressions, and each line of JSX markup becomes ``_``. With ``keep_strings``, terminated
    strings keep their contents and are double-quoted, with inner double quotes replaced by single quotes.
    """
    text = (
        text.removeprefix("\ufeff")
        .replace("\ufeff", " ")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    if text.startswith("#!"):
        text = "//" + text
    code, mode_stack, pos = [], ["code"], 0
    context = _LexerContext(text, code)
    while True:
        mode = mode_stack[-1]
        delimiter = _DELIMITERS_BY_MODE[mode].search(text, pos)
        chunk = text[pos : delimiter.start() if delimiter else None]
        if mode == "template":
            chunk = "\n" if "\n" in chunk else ""
        elif mode == "tag" or mode == "children":
            chunk = _MARKUP_LINE.sub("_", chunk)
        code.append(chunk)
        if not delimiter:
            return "".join(code)

        token, pos = delimiter.group(), delimiter.end()
        if token[0] in "\"'":
            content = (
                token[1:-1].replace('"', "'")
                if keep_strings and delimiter.lastindex
                else ""
            )
            token = f'"{content}"\n' if "\n" in token else f'"{content}"'
        elif token == "/":
            if context.expects_operand():
                token = '""'
                pos = _REGEX_LITERAL.match(text, pos - 1).end()
        elif token == "<" and mode == "tag":
            token = " "
            pos = _skip_type_arguments(text, pos - 1)
        elif token == "<":
            if mode == "children" or jsx and context.opens_element(pos - 1):
                mode_stack.append("tag")
                token = "[_"
        elif token == ">":
            mode_stack[-1] = "children"
            token = "_"
        elif token == "`" and mode != "template":
            mode_stack.append("template")
            token = "["
        elif token == "{" and mode in ("hole", "braces"):
            mode_stack.append("braces")
        elif token in ("{", "${"):
            mode_stack.append("hole")
            token = "["
        elif token in ("}", "`", "/>") or mode == "children":
            token = {"braces": "}", "hole": "]", "template": "]"}.get(
                mode_stack.pop(), "_]"
            )
        else:
            token = "\n" if "\n" in token else " "
        code.append(token)


# Sentinel token for a line break that may imply a semicolon. Masked code never contains backticks.
_STATEMENT_BREAK = "`"
_BREAK_BETWEEN_STATEMENTS = re.compile(
    r"""\n (?: (?<=[\w$)\]}"!]\n) | (?<=\+\+\n|--\n) )
           (?<!(?<![\w$.])function\n) (?<!\sextends\n) (?<!\simplements\n)
           (?=[\w$#@"!~]|\+\+|--) (?!(?:in|instanceof|as|satisfies|extends|implements)(?![\w$])|!=)""",
    re.X,
)
_WHITESPACE_AFTER_DOT = re.compile(r"\.\s(?<!\.\.\.\s)\s*")
_OPERATOR = re.compile(
    r"(=>?|&&=?|\|\|=?|\?\?=?|\?(?!\.(?!\d))|\.\.\.|\+|-|\*|/|%|&|\||\^|!|~|<|>)"
)
# Most brackets contain no decision points or parameters and can be skipped. Type syntax makes this harder to detect.
_PLAIN_BRACKETS = (
    re.compile(r"\[[^][(){}?&|=]*+\]"),
    re.compile(r"\([^][(){}?&|=]*+\)(?=[;,.)\]])"),
)
_PUNCTUATION = {symbol: f" {symbol} " for symbol in (*"(){}[];,:", '""')}

_CLOSING_BRACKETS = {"(": ")", "[": "]", "{": "}", "<": ">"}
_NON_TYPE_TOKENS = frozenset((*_CLOSING_BRACKETS.values(), "&&", "||"))
_BRANCH_KEYWORDS = frozenset("if for while case catch".split())
_DECLARATION_KEYWORDS = frozenset("const let var".split())
_ARROW_TERMINATORS = (
    _BRANCH_KEYWORDS
    | _DECLARATION_KEYWORDS
    | {",", ";", ":", _STATEMENT_BREAK, ")", "]", "}", "return"}
)
_CONTINUATION_KEYWORDS = _KEYWORDS_BEFORE_OPERAND | _DECLARATION_KEYWORDS
_TOKENS_BEFORE_OBJECT = _CONTINUATION_KEYWORDS | {
    *"([,:?=+-*/%&|^!~<>",
    *"... && || ?? &&= ||= ??=".split(),
}
_TOKENS_AFTER_TYPE_ARGUMENTS = frozenset(
    (
        *"({[,;)]}",
        "",
        "extends",
        "implements",
        "export",
        "return",
        *_DECLARATION_KEYWORDS,
    )
)
_TYPE_PREFIXES = frozenset(
    "| & - abstract asserts infer keyof new readonly typeof unique import".split()
)


def _tokenize(code: str) -> list[str]:
    """Tokenize masked code. A member chain stays one token so that '.catch' is not mistaken for a keyword.

    Padding tokens with spaces and then splitting is faster than matching each token.
    """
    code = "\n".join(filter(None, map(str.strip, code.split("\n"))))
    code = _BREAK_BETWEEN_STATEMENTS.sub(
        f" {_STATEMENT_BREAK} ", _WHITESPACE_AFTER_DOT.sub(".", code)
    )
    code = " ".join(_OPERATOR.split(code))
    for symbol, padded in _PUNCTUATION.items():
        code = code.replace(symbol, padded)
    return code.split()


def _is_name(token: str) -> bool:
    return token[:1].isalnum() or token[:1] in ("_", "$", '"')


def _skip_bracket_group(tokens: list[str], start: int) -> int:
    """Return the position after the bracketed part of a type at ``start``, or ``start`` if there is none."""
    if tokens[start] not in _CLOSING_BRACKETS:
        return start
    stack = []
    is_conditional = False
    is_angle = tokens[start] == "<"
    for pos in range(start, len(tokens)):
        token = tokens[pos]
        is_conditional |= token == "extends"
        if token in _CLOSING_BRACKETS:
            stack.append(pos)
        elif token == _CLOSING_BRACKETS[tokens[stack[-1]]]:
            if stack.pop() == start:
                return pos + 1
        elif not token and not is_angle:
            return pos
        elif (
            token in _NON_TYPE_TOKENS
            or is_angle
            and len(stack) == 1
            and (token == ";" or token == "?" and not is_conditional)
        ):
            break
        elif is_angle and token == "=>" and tokens[pos - 1] != ")":
            break
    # Any unmatched '<' is a comparison. Replace it with another operator to avoid rescanning it.
    for pos in stack:
        tokens[pos] = tokens[pos].replace("<", "-")
    return start


def _skip_type(tokens: list[str], pos: int) -> int:
    """Return the position after the TypeScript type that starts at ``pos``."""
    open_conditionals = 0
    while True:
        while tokens[pos] in _TYPE_PREFIXES:
            pos += 1
        if tokens[pos] == "<":
            pos = _skip_bracket_group(tokens, pos)
        start = pos
        pos = pos + 1 if _is_name(tokens[pos]) else _skip_bracket_group(tokens, pos)
        is_parameter_list = tokens[start] == "(" and (
            tokens[start + 1] in (")", "...", "{", "[", "")
            or tokens[start + 2] in (":", ",", "?")
            or pos == start + 3
        )
        while (
            tokens[pos][:1] == "."
            or tokens[pos] in ("<", "[")
            and _skip_bracket_group(tokens, pos) > pos
        ):
            pos = max(pos + 1, _skip_bracket_group(tokens, pos))
        next_token = tokens[pos]
        if next_token == "extends":
            open_conditionals += 1
        elif next_token in ("?", ":") and open_conditionals:
            open_conditionals -= next_token == ":"
        elif next_token not in ("|", "&", "is") and not (
            next_token == "=>" and is_parameter_list
        ):
            return pos
        pos += 1


def _skip_type_syntax(tokens: list[str], pos: int) -> int:
    """Return the position after the cast, type arguments or type alias at ``pos``, or ``pos`` if there is none."""
    if tokens[pos] == "<":
        end = _skip_bracket_group(tokens, pos)
        return (
            end
            if tokens[end] in _TOKENS_AFTER_TYPE_ARGUMENTS
            or tokens[pos - 1] in _TOKENS_BEFORE_OBJECT
            else pos
        )
    if tokens[pos] == "type":
        end = _skip_type(tokens, pos + 1) if _is_name(tokens[pos + 1]) else pos
        return _skip_type(tokens, end + 1) if tokens[end] == "=" else pos
    return (
        pos
        if tokens[pos - 1] in _TOKENS_BEFORE_OBJECT or tokens[pos - 1] in (";", "{")
        else _skip_type(tokens, pos + 1)
    )


@dataclass(slots=True)
class _Scope:
    """Parser state for an open bracket or the expression body of an arrow function."""

    kind: str
    # Running complexity counter of the enclosing function, shared by all of its scopes.
    tally: list[int]
    outer: _Scope | None = None
    # Snapshot of the counts when a parenthesis opened, in case it turns out to be a parameter list.
    tally_before: int = 0
    functions_before: int = 0
    # The kind of declaration being parsed: 'function', 'class' or 'variable'.
    heading: str = ""
    open_conditionals: int = 0
    annotated: bool = False
    # Whether '=' has been seen in the current statement. Before that, a '?' in a class marks an optional member.
    assigning: bool = False


class _FunctionFinder:
    """Single-pass token scanner that attributes each decision point to its enclosing function."""

    def __init__(self, tokens: list[str], typescript: bool) -> None:
        self.tokens = [";", *tokens, ""]
        self.typescript = typescript
        self.tallies: list[list[int]] = []
        self.scope = _Scope("block", [0])

    def run(self) -> list[int]:
        """Return each function's complexity. Token handlers that read ahead return the position to resume at."""
        handlers = _TYPESCRIPT_TOKEN_HANDLERS if self.typescript else _TOKEN_HANDLERS
        tokens = self.tokens
        resume_pos = 0
        for pos, token in enumerate(tokens):
            if token not in handlers or pos < resume_pos:
                continue
            if (
                token == _STATEMENT_BREAK
                and pos > resume_pos
                and tokens[pos - 1] in _CONTINUATION_KEYWORDS
            ):
                continue
            scope = self.scope
            while (
                scope.kind == "arrow"
                and token in _ARROW_TERMINATORS
                and not (token == ":" and scope.open_conditionals)
            ):
                scope = self.scope = scope.outer
            if handler := handlers[token]:
                resume_pos = handler(self, scope, pos) or resume_pos
        return [counter[0] for counter in self.tallies]

    def open_bracket(self, scope: _Scope, pos: int) -> None:
        self.scope = _Scope(
            "bracket", scope.tally, scope, scope.tally[0], len(self.tallies)
        )

    def open_brace(self, scope: _Scope, pos: int) -> None:
        if scope.heading == "class":
            kind, scope.heading = "class", ""
        elif (
            self.tokens[pos - 2 : pos] in (["+", "+"], ["-", "-"])
            or self.tokens[pos - 1] == "!"
        ):
            kind = "block"
        elif (
            self.tokens[pos - 1] == ">"
            and scope.heading == "variable"
            and not scope.assigning
        ):
            kind = "block"
        else:
            kind = (
                "object" if self.tokens[pos - 1] in _TOKENS_BEFORE_OBJECT else "block"
            )
        self.scope = _Scope(kind, scope.tally, scope)

    def close(self, scope: _Scope, pos: int) -> None:
        self.scope = scope.outer or scope

    def close_parenthesis(self, inner_scope: _Scope, pos: int) -> int | None:
        """Close the scope. If a body follows, start a function and move its parameters' decision points to it."""
        scope = self.scope = inner_scope.outer or inner_scope
        tokens = self.tokens
        body_pos = pos + 1
        is_declaration = scope.heading == "function"
        if self.typescript and tokens[body_pos] == ":":
            is_parameter_list = (
                inner_scope.annotated
                or tokens[pos - 1] == "("
                and tokens[pos - 2] in ("?", "async")
            )
            if is_declaration or is_parameter_list or not scope.open_conditionals:
                body_pos = _skip_type(tokens, body_pos + 1)
        if tokens[body_pos] == "{" and (
            is_declaration or scope.kind in ("object", "class") and not scope.heading
        ):
            scope.heading = ""
        elif tokens[body_pos] == "=>":
            body_pos += 1
        else:
            return None
        counter = [1 + scope.tally[0] - inner_scope.tally_before]
        scope.tally[0] = inner_scope.tally_before
        self.tallies.insert(inner_scope.functions_before, counter)
        return self.enter_body(scope, counter, body_pos)

    def arrow_of_one_name(self, scope: _Scope, pos: int) -> int:
        self.tallies.append([1])
        return self.enter_body(scope, self.tallies[-1], pos + 1)

    def enter_body(self, scope: _Scope, counter: list[int], pos: int) -> int:
        is_block = self.tokens[pos] == "{"
        self.scope = _Scope("block" if is_block else "arrow", counter, scope)
        return pos + is_block

    def logical_operator(self, scope: _Scope, pos: int) -> None:
        scope.tally[0] += 1

    def branch_keyword(self, scope: _Scope, pos: int) -> None:
        """Count a branch keyword only in a statement block; elsewhere it is a property name."""
        scope.tally[0] += scope.kind == "block"
        scope.heading = ""

    def question_mark(self, scope: _Scope, pos: int) -> None:
        if self.tokens[pos + 1] not in (":", ")", ",", ";", "=") and (
            scope.kind != "class" or scope.assigning or not self.typescript
        ):
            scope.tally[0] += 1
            scope.open_conditionals += 1

    def colon(self, scope: _Scope, pos: int) -> int | None:
        """Handle a colon in a ternary, after a case or label, or before a type annotation."""
        if scope.open_conditionals:
            scope.open_conditionals -= 1
        elif scope.kind == "block" and not scope.heading:
            self.tokens[pos] = ";"
        elif self.typescript and scope.kind != "object":
            scope.annotated = True
            return _skip_type(self.tokens, pos + 1)
        return None

    def function_keyword(self, scope: _Scope, pos: int) -> None:
        scope.heading = "" if self.tokens[pos + 1] in (":", "?", "=") else "function"

    def class_keyword(self, scope: _Scope, pos: int) -> None:
        scope.heading = (
            "class"
            if self.tokens[pos + 1] in ("{", "<") or _is_name(self.tokens[pos + 1])
            else ""
        )

    def variable_keyword(self, scope: _Scope, pos: int) -> None:
        scope.heading = "variable" if scope.kind == "block" else ""

    def equals_sign(self, scope: _Scope, pos: int) -> None:
        scope.assigning = True

    def end_of_statement(self, scope: _Scope, pos: int) -> None:
        scope.heading, scope.assigning = "", False

    def type_syntax(self, scope: _Scope, pos: int) -> int:
        return _skip_type_syntax(self.tokens, pos)


_TOKEN_HANDLERS = {
    **dict.fromkeys(_ARROW_TERMINATORS),
    **dict.fromkeys("([", _FunctionFinder.open_bracket),
    **dict.fromkeys("]}", _FunctionFinder.close),
    **dict.fromkeys((";", _STATEMENT_BREAK), _FunctionFinder.end_of_statement),
    **dict.fromkeys(("&&", "||"), _FunctionFinder.logical_operator),
    **dict.fromkeys(_BRANCH_KEYWORDS, _FunctionFinder.branch_keyword),
    **dict.fromkeys(_DECLARATION_KEYWORDS, _FunctionFinder.variable_keyword),
    "{": _FunctionFinder.open_brace,
    ")": _FunctionFinder.close_parenthesis,
    "=>": _FunctionFinder.arrow_of_one_name,
    "?": _FunctionFinder.question_mark,
    ":": _FunctionFinder.colon,
    "function": _FunctionFinder.function_keyword,
    "class": _FunctionFinder.class_keyword,
}
_TYPESCRIPT_TOKEN_HANDLERS = {
    **_TOKEN_HANDLERS,
    **dict.fromkeys(("<", "as", "satisfies", "type"), _FunctionFinder.type_syntax),
    "=": _FunctionFinder.equals_sign,
    "interface": _FunctionFinder.class_keyword,
}


def function_complexities(code: str, typescript: bool = False) -> list[int]:
    """Return the cyclomatic complexity (McCabe, 1976) of each function in masked code, ordered by start position."""
    for pattern in () if typescript else _PLAIN_BRACKETS:
        code = pattern.sub('""', code)
    return _FunctionFinder(_tokenize(code), typescript).run()
