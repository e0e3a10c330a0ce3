"""Helpers for parsing and rewriting the SQL expressions and regex patterns in specs."""

from __future__ import annotations

import re

from tidemark.errors import SpecError

# Maps POSIX character classes to their Java equivalents, which are also ASCII-only.
_JAVA_CLASSES = (
    "Alnum Alpha ASCII Blank Cntrl Digit Graph Lower Print Punct Space Upper XDigit"
)
POSIX_CLASSES = {name.lower(): name for name in _JAVA_CLASSES.split()}

_QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_CURRENT_DATE_PATTERN = re.compile(
    rf"({_QUOTED_PATTERN})|(?<![\w.])(?:current_date\b(?:\s*\(\s*\))?|curdate\s*\(\s*\))",
    re.IGNORECASE,
)


def is_name(text: str) -> bool:
    """Return whether an expression is a bare column name."""
    return re.fullmatch(
        r"[A-Za-z_]\w*", text
    ) is not None and not _CURRENT_DATE_PATTERN.fullmatch(text)


def extract_identifiers(expression: str) -> set[str]:
    """Return lowercased candidate identifiers, a superset of the columns the expression references."""
    return {name.lower() for name in re.findall(r"(?<=`)[^`]+(?=`)|\w+", expression)}


def replace_current_date(expression: str, date_sql: str) -> str:
    """Replace ``CURRENT_DATE()`` with the SQL expression ``date_sql``."""
    return _CURRENT_DATE_PATTERN.sub(lambda match: match[1] or date_sql, expression)


def split_expressions(text: str) -> list[str]:
    """Split a comma-separated list of expressions, ignoring commas inside parentheses or quotes."""
    expressions, depth = [""], 0
    for token in re.findall(f"{_QUOTED_PATTERN}|.", text, re.DOTALL):
        depth += (token == "(") - (token == ")")
        if token == "," and depth == 0:
            expressions.append("")
        else:
            expressions[-1] += token
    return [expression.strip() for expression in expressions if expression.strip()]


def to_java_regex(pattern: str) -> str:
    """Convert POSIX character classes such as ``[[:digit:]]``, which Java would misinterpret, to Java syntax."""
    depth = 0

    def translate_token(match: re.Match) -> str:
        nonlocal depth
        depth = max(0, depth + (match[0] == "[") - (match[0] == "]"))
        if match["name"] is None:
            return match[0]
        if match["name"] not in POSIX_CLASSES or not depth:
            raise SpecError(
                f"{match[0]} is no POSIX class within brackets, as in [[:digit:]]"
            )
        return rf"\{'P' if match['negated'] else 'p'}{{{POSIX_CLASSES[match['name']]}}}"

    return re.sub(
        r"\\.|\[:(?P<negated>\^)?(?P<name>[a-z]+):\]|[\[\]]", translate_token, pattern
    )
