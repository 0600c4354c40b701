"""Operations on raw delimited lines: delimiter repair and positional split."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pieces of a line: an innermost parenthesized group, a run without '(' or a
# lone '(' (an unclosed or outer parenthesis). Every character falls in one piece.
REPAIR_PIECES = r"\([^()]*\)|[^(]+|\("


def repair_delimiters(line: Column) -> Column:
    """Blank every comma inside a pair of parentheses that holds no other
    parenthesis; nothing else changes. Length is preserved and the repair is
    idempotent."""
    pieces = F.regexp_extract_all(line, F.lit(REPAIR_PIECES), 0)
    fixed = F.transform(pieces, lambda p: F.when(p.startswith("("), F.translate(p, ",", " ")).otherwise(p))
    return F.array_join(fixed, "")


def comma_pieces(line: Column) -> Column:
    """Pieces between commas, quotes ignored; a line with c commas has c+1."""
    return F.split(line, ",", -1)


def piece_count(line: Column) -> Column:
    return F.size(comma_pieces(line))


def positional(line: Column, width: int, prefix: str, empty_as_null: bool = False) -> list[Column]:
    """``width`` positional string columns; missing pieces are null and pieces
    past the width are dropped."""
    pieces = comma_pieces(line)
    cols = []
    for i in range(width):
        piece = F.get(pieces, i)
        if empty_as_null:
            piece = F.nullif(piece, F.lit(""))
        cols.append(piece.alias(f"{prefix}{i}"))
    return cols


QUOTED_FIELD = re.compile(r'"((?:[^"]|"")*+)"(?=,|\Z)')
FIELD_MARKS = re.compile(r"[(),]")


def split_export_line(line: str) -> list[str] | None:
    """Fields of an export line, in which quoted fields and parentheses may hold
    commas; None if a quote or a parenthesis stays open.

    Only a field that starts with a quote is quoted. Parentheses nest to any depth,
    which is more than a regular expression can follow.
    """
    fields, at = [], 0
    while True:
        if line.startswith('"', at):
            quoted = QUOTED_FIELD.match(line, at)
            if quoted is None:
                return None
            fields.append(quoted[1].replace('""', '"'))
            at = quoted.end()
        else:
            start, at, depth = at, len(line), 0
            for mark in FIELD_MARKS.finditer(line, start):
                if mark[0] == "(":
                    depth += 1
                elif mark[0] == ")":
                    depth = max(depth - 1, 0)
                elif depth == 0:
                    at = mark.start()
                    break
            if depth:
                return None
            fields.append(line[start:at])
        if at == len(line):
            return fields
        at += 1
