"""A plain-Python landing-line parser, written independently of Spark, used
as the brute-force reference for the Spark parser."""

from __future__ import annotations

import re

COLUMNS = [
    ("dni", "bigint"),
    ("nombre", "string"),
    ("edad", "int"),
    ("nota_acceso", "double"),
    ("rama_bachillerato", "string"),
    ("provincia", "string"),
    ("es_extranjero", "boolean"),
    ("modalidad", "string"),
    ("programa_elegido", "string"),
    ("ano_ingreso", "int"),
    ("creditos_primera_matricula", "int"),
    ("exito_academico", "int"),
]
_INT = re.compile(r"-?[0-9]+")
_DEC = re.compile(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
_LIMITS = {"int": 2**31, "bigint": 2**63}


def split_fields(line: str) -> list[str | None] | None:
    """Fields of a line, or None when a quote is unbalanced."""
    if line.count('"') % 2:
        return None
    fields, value, raw, quoted, i = [], [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            raw.append(ch)
            if quoted and line[i + 1 : i + 2] == '"':
                value.append('"')
                raw.append('"')
                i += 2
                continue
            quoted = not quoted
        elif ch == "," and not quoted:
            fields.append("".join(value) if raw else None)
            value, raw = [], []
        else:
            value.append(ch)
            raw.append(ch)
        i += 1
    fields.append("".join(value) if raw else None)
    return fields


def convert(value: str | None, kind: str):
    """(ok, typed value) for one field."""
    if value is None or kind == "string":
        return True, value
    if kind in _LIMITS:
        if not _INT.fullmatch(value):
            return False, None
        n = int(value)
        return (-_LIMITS[kind] <= n < _LIMITS[kind]), n
    if kind == "double":
        return (bool(_DEC.fullmatch(value)), float(value) if _DEC.fullmatch(value) else None)
    low = value.lower()
    return low in ("true", "false"), low == "true"


def classify(line_no: int, line: str):
    """(kind, reason, bad_column, values) like the Spark parser."""
    if line.endswith("\r"):
        line = line[:-1]
    if line_no == 1:
        return "header", None, None, None
    if line == "":
        return "blank", None, None, None
    fields = split_fields(line)
    if fields is None:
        return "malformed", "quote", None, None
    if len(fields) != len(COLUMNS):
        return "malformed", "field_count", None, None
    values = []
    for (name, kind), field in zip(COLUMNS, fields):
        ok, typed = convert(field, kind)
        if not ok:
            return "malformed", "type", name, None
        values.append(typed)
    return "good", None, None, tuple(values)
