"""Extract name-literal pairs from source code and config files, with constant propagation.

Documents mix prose with fragments of many languages, so the lexer does not require well-formed
input. It searches for an assignment target, parses one expression after it, and resumes scanning.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""
      <(?P<element>{_NAME_PATTERN})>                                      # <password>
    | \b(?:name|key)=["'](?P<attribute>{_NAME_PATTERN})["']\s++value=     # name="password" value=
    | \#define[ \t]++(?P<macro>{_NAME_PATTERN})[ \t]++                    # #define PASSWORD
    | (?<![\w-])--(?P<option>{_NAME_PATTERN})(?:=|[ \t]++(?!-))           # --password
    | \(["'](?P<argument>{_NAME_PATTERN})["'],[ \t]*+(?=["'])             # setenv("PASSWORD",
    | (?<![\w.-])(?P<variable>{_NAME_PATTERN})(?:["']\]?)?[ \t]*+         # password, conf["password"]
      (?::[ \t]*+&?(?:str|[Ss]tring|bytes|Final|Optional)[\w\[\]?]*+[ \t]*+(?==))?
      (?:=>|:=|<-|=(?!=)|:(?!:|//))[ \t]*+
    """,
    re.VERBOSE | re.ASCII,
)
_OPERAND = re.compile(
    rf"""
      (?:\(\s*+)?[rbuf]{{0,2}}
      (?: \"\"\"(?P<long>(?s:.*?))\"\"\"
        | "(?P<double>(?:[^"\\\n]++|\\.)*+)"
        | '(?P<single>(?:[^'\\\n]++|\\.)*+)'
        | `(?P<template>[^`\n]*+)` )
    | (?:\$\{{|\$\(|\{{\{{[ ]*+)(?P<expanded>{_NAME_PATTERN})(?:[ ]*+\}}\}}|[)}}])
    | \$?(?P<word>{_NAME_PATTERN})(?![^\s,;)}}\]<])
    | (?P<bare>[^\s"'`,;:()\[\]{{}}<>]++(?::[^\s"'`,;()\[\]{{}}<>]++)?+)(?![(\[])
    """,
    re.VERBOSE | re.ASCII,
)
_CONCAT_OPERATOR = re.compile(
    r"[ \t]*+\+\s*+|[ \t]++\.\.?[ \t]++|(?<=[\"'])[ \t]*+(?=[\"'])"
)
_ASSIGNMENT_OPERATOR = re.compile(r"[ \t]*+[:=]")
_STATEMENT_END = re.compile(r"[ \t]*+(?:$|[\r\n,;<#)}\]]|--?\w)")
_INTERPOLATION = re.compile(rf"\$?\{{({_NAME_PATTERN})\}}", re.ASCII)


class Literal(NamedTuple):
    start: int
    end: int


class Assignment(NamedTuple):
    """An assignment to `name` of `literals` and the values of the assignments indexed by `sources`."""

    name: str
    literals: list[Literal]
    sources: list[int]


class _Operand(NamedTuple):
    """Resolves to `reference` if the text defines that name, else `literal`. Either may be None."""

    reference: str | None
    literal: Literal | None


def find_assignments(text: str) -> list[Assignment]:
    """Return the assignments in a text, in order, with variable references resolved.

    A name resolves to its latest preceding assignment or, as in config files, its first later one.
    """
    statements = list(_parse_statements(text))
    symbol_table: dict[str, int] = {}
    for index, (name, _) in enumerate(statements):
        symbol_table.setdefault(name, index)
    assignments = []
    for index, (name, operands) in enumerate(statements):
        literals, sources = [], []
        for reference, literal in operands:
            if symbol_table.get(reference, index) != index:
                sources.append(symbol_table[reference])
            elif literal:
                literals.append(literal)
        assignments.append(Assignment(name, literals, sources))
        symbol_table[name] = index
    return assignments


def _parse_statements(text: str) -> Iterator[tuple[str, list[_Operand]]]:
    """Yield (name, operands), also scanning quoted values such as connection strings or commands."""
    search_pos = 0
    while target := _ASSIGNMENT_TARGET.search(text, search_pos):
        operands, search_pos = [], target.end()
        operand_pos = search_pos
        while token := _OPERAND.match(text, operand_pos):
            if (
                _ASSIGNMENT_OPERATOR.match(text, token.end())
                and token.lastgroup != "bare"
            ):
                break
            operands += _parse_operands(text, token)
            if token.lastgroup == "bare":
                search_pos = token.end()
            concat_op = _CONCAT_OPERATOR.match(text, token.end())
            if not concat_op:
                break
            operand_pos = concat_op.end()
        yield target[target.lastgroup], operands


def _parse_operands(text: str, token: re.Match) -> Iterator[_Operand]:
    kind = token.lastgroup
    start, end = token.span(kind)
    if kind == "expanded" or (kind == "word" and token[0].startswith("$")):
        yield _Operand(token[kind], None)
    elif kind in ("word", "bare"):
        is_dotted_name = (
            kind == "word" and "." in token[kind] and not re.search(r"\d", token[kind])
        )
        is_literal = _STATEMENT_END.match(text, end) and not is_dotted_name
        yield _Operand(token[kind], Literal(start, end) if is_literal else None)
    else:
        for placeholder in _INTERPOLATION.finditer(text, start, end):
            if placeholder.start() > start:
                yield _Operand(None, Literal(start, placeholder.start()))
            yield _Operand(placeholder[1], None)
            start = placeholder.end()
        if end > start:
            yield _Operand(None, Literal(start, end))
