"""Licence expressions such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Licence families grouped by their reuse terms, ordered from least to most restrictive.
FAMILIES_BY_TERMS = {
    "public-domain": ("cc0", "unlicense", "0bsd", "public-domain"),
    "permissive": ("mit", "apache", "bsd", "isc", "zlib", "bsl", "psf", "cc-by"),
    "weak-copyleft": ("lgpl", "mpl", "epl", "cddl"),
    "strong-copyleft": ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"),
    "restricted": (
        "cc-by-nc",
        "cc-by-nd",
        "cc-by-nc-sa",
        "cc-by-nc-nd",
        "busl",
        "sspl",
    ),
    "unknown": ("unknown",),
    "proprietary": ("reserved", "proprietary"),
}
TERMS = tuple(FAMILIES_BY_TERMS)
# Exceptions that allow linking, which downgrades strong copyleft to weak copyleft.
LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)

_RESTRICTIVENESS = {
    family: TERMS.index(terms)
    for terms, families in FAMILIES_BY_TERMS.items()
    for family in families
}
_FAMILY = re.compile(
    f"(?:{'|'.join(sorted(_RESTRICTIVENESS, key=len, reverse=True))})(?![a-z])"
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[^\s()]+")


class ExpressionError(ValueError):
    """Raised when text is not a valid licence expression."""


@dataclass(frozen=True, order=True)
class Obligation:
    """Licence families that all apply. ``burden`` is the ``TERMS`` index of the strictest."""

    burden: int
    families: tuple[str, ...]

    @classmethod
    def of(cls, family: str) -> Obligation:
        return cls(_RESTRICTIVENESS[family], (family,))

    @property
    def terms(self) -> str:
        return TERMS[self.burden]

    def __and__(self, other: Obligation) -> Obligation:
        families = sorted({*self.families, *other.families})
        return Obligation(max(self.burden, other.burden), tuple(families))


def get_license_family(identifier: str) -> str:
    """Return the licence family (``gpl`` for ``gpl-3.0-or-later``), or ``unknown`` if unlisted."""
    match = _FAMILY.match(identifier)
    return match[0] if match else "unknown"


def extract_leading_expression(line: str) -> str:
    """Strip any prose that follows a complete expression at the start of the line.

    If the trailing text names another licence, the line is returned unchanged so that it fails to
    parse instead of being read as a less restrictive expression.
    """
    matches, depth = list(_TOKEN.finditer(line)), 0
    tokens = [match[0].lower() for match in matches]
    for i, token in enumerate(tokens[:-1]):
        depth += (token == "(") - (token == ")")
        continues = tokens[i + 1] in _PRECEDENCE and not token.endswith(".")
        if depth == 0 and token not in _PRECEDENCE and not continues:
            is_prose = not any(map(_FAMILY.match, tokens[i + 1 :]))
            return line[: matches[i].end()] if is_prose else line
    return line


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to lowercase postfix tokens using the shunting-yard algorithm.

    Operator precedence, from highest to lowest, is WITH, AND, OR.
    """
    output, operators, expects_operand = [], [], True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ExpressionError(f"{token!r} is out of place")
        if token == "(":
            operators.append(token)
        elif expects_operand:
            output.append(token)
            expects_operand = False
        else:
            while operators and _PRECEDENCE.get(operators[-1], -1) >= _PRECEDENCE.get(
                token, 0
            ):
                output.append(operators.pop())
            if token != ")":
                operators.append(token)
                expects_operand = True
            elif operators:
                operators.pop()
            else:
                raise ExpressionError("A parenthesis is closed but not opened")
    if expects_operand or "(" in operators:
        raise ExpressionError("The expression stops too early")
    return output + operators[::-1]


def evaluate(expression: str) -> tuple[Obligation, set[str]]:
    """Return an expression's least restrictive obligation and all the families it references."""
    stack: list[Obligation | str] = []
    referenced_families = set()

    def pop_operand() -> Obligation:
        value = stack.pop()
        if isinstance(value, Obligation):
            return value
        referenced_families.add(get_license_family(value))
        return Obligation.of(get_license_family(value))

    for token in to_postfix(expression):
        if token == "or":
            stack.append(min(pop_operand(), pop_operand()))
        elif token == "and":
            stack.append(pop_operand() & pop_operand())
        elif token == "with":
            if not all(isinstance(value, str) for value in stack[-2:]):
                raise ExpressionError("WITH joins one licence and one exception")
            exception, obligation = stack.pop(), pop_operand()
            if obligation.terms == "strong-copyleft" and exception.startswith(
                LINKING_EXCEPTIONS
            ):
                obligation = Obligation(
                    TERMS.index("weak-copyleft"), obligation.families
                )
            stack.append(obligation)
        else:
            stack.append(token)
    return pop_operand(), referenced_families
