"""Licence restriction scores and evaluation of SPDX licence expressions."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.1
ATTRIBUTION = 0.2
WEAK_COPYLEFT = 0.4
UNKNOWN = 0.5
COPYLEFT = 0.6
NETWORK_COPYLEFT = 0.7
LIMITED_USE = 0.8
RESERVED = 1.0

# Restriction score for each licence family, keyed by SPDX identifier prefix.
LICENSE_FAMILIES = {
    "0bsd": PUBLIC_DOMAIN,
    "agpl": NETWORK_COPYLEFT,
    "apache": PERMISSIVE,
    "artistic": WEAK_COPYLEFT,
    "bsd": PERMISSIVE,
    "bsl": PERMISSIVE,
    "busl": LIMITED_USE,
    "cc-by": ATTRIBUTION,
    "cc-by-nc": LIMITED_USE,
    "cc-by-nd": LIMITED_USE,
    "cc-by-sa": COPYLEFT,
    "cc0": PUBLIC_DOMAIN,
    "cddl": WEAK_COPYLEFT,
    "epl": WEAK_COPYLEFT,
    "eupl": COPYLEFT,
    "gfdl": COPYLEFT,
    "gpl": COPYLEFT,
    "isc": PERMISSIVE,
    "lgpl": WEAK_COPYLEFT,
    "mit": PERMISSIVE,
    "mpl": WEAK_COPYLEFT,
    "odbl": COPYLEFT,
    "public-domain": PUBLIC_DOMAIN,
    "reserved": RESERVED,
    "sspl": LIMITED_USE,
    "unknown": UNKNOWN,
    "unlicense": PUBLIC_DOMAIN,
    "zlib": PERMISSIVE,
}
_MAX_FAMILY_NAME_PARTS = max(name.count("-") for name in LICENSE_FAMILIES) + 1
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(rb"[\t ]*([()]|[a-z0-9](?:[a-z0-9.:-]*[a-z0-9])?\+?)")


class LicenseTerms(NamedTuple):
    """The licence families in an expression and the lowest restriction score it allows."""

    families: frozenset[str]
    restriction: float


def family_of(identifier: str) -> str:
    """Return the family of a lower-case SPDX identifier, e.g. ``gpl`` for ``gpl-3.0-or-later``."""
    parts = identifier.rstrip("+").split("-")
    prefixes = ("-".join(parts[:n]) for n in range(_MAX_FAMILY_NAME_PARTS, 0, -1))
    return next(
        (prefix for prefix in prefixes if prefix in LICENSE_FAMILIES), "unknown"
    )


def tokenize_expression(text: bytes, start: int) -> tuple[list[str], int]:
    """Return the tokens and end offset of the expression at ``start`` in lower-case ``text``.

    Tokenization stops at the end of the line, or earlier at trailing prose or a comment terminator.
    """
    tokens: list[str] = []
    depth = 0
    while match := _TOKEN.match(text, start):
        token = match[1].decode()
        after_operand = bool(tokens) and tokens[-1] not in (*_PRECEDENCE, "(")
        if after_operand and not depth and token not in _PRECEDENCE:
            break
        depth += (token == "(") - (token == ")")
        tokens.append(token)
        start = match.end()
    return tokens, start


def evaluate_expression(tokens: list[str]) -> LicenseTerms:
    """Evaluate a tokenized SPDX expression. Raise ``ValueError`` if it is malformed.

    ``or`` takes the lower restriction, as the user may choose, and ``and`` takes the higher, as
    both apply. ``with`` grants an exception, which downgrades copyleft to weak copyleft.
    """
    stack: list[LicenseTerms] = []
    for token in _to_postfix(tokens):
        if token not in _PRECEDENCE:
            family = family_of(token)
            stack.append(LicenseTerms(frozenset({family}), LICENSE_FAMILIES[family]))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            is_copyleft = left.restriction in (COPYLEFT, NETWORK_COPYLEFT)
            stack.append(
                left._replace(restriction=WEAK_COPYLEFT) if is_copyleft else left
            )
        else:
            combine = min if token == "or" else max
            restriction = combine(left.restriction, right.restriction)
            stack.append(LicenseTerms(left.families | right.families, restriction))
    return stack.pop()


def _to_postfix(tokens: list[str]) -> Iterator[str]:
    """Yield the tokens in postfix order using Dijkstra's shunting-yard algorithm."""
    operator_stack: list[str] = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise ValueError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                yield operator_stack.pop()
            if not operator_stack:
                raise ValueError("a parenthesis is not opened")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
        expects_operand = token in _PRECEDENCE or token == "("
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is not complete")
    yield from reversed(operator_stack)
