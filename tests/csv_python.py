"""A plain-Python reading of delivered CSV lines, used as the brute-force expectation in tests."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict

import pyarrow.parquet as pq

from starmart import loans

INTEGER = re.compile(r"^[+-]?[0-9]+$")
DECIMAL = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def files_of(path: str) -> dict[str, list[tuple[int, str]]]:
    table = pq.read_table(path, columns=["source_file", "line_no", "line"]).to_pylist()
    files = defaultdict(list)
    for r in table:
        files[r["source_file"]].append((r["line_no"], r["line"]))
    return {f: sorted(v) for f, v in files.items()}


def parse_file(lines: list[tuple[int, str]]):
    """(header fields or None, [(start line_no, fields)]) for one file."""
    header_idx = next((i for i, (_, text) in enumerate(lines) if text.startswith("id,")), None)
    if header_idx is None:
        return None, []
    header = next(csv.reader([lines[header_idx][1]]))
    body = lines[header_idx + 1 :]
    # A stored line may itself hold a line break inside quotes; map every text line
    # of the joined file back to the stored line it came from.
    numbers = [n for n, t in body for _ in range(t.count("\n") + 1)]
    text = "\n".join(t for _, t in body)
    reader = csv.reader(io.StringIO(text, newline=""))
    records = []
    consumed = 0
    while True:
        start = consumed
        try:
            row = next(reader)
        except StopIteration:
            break
        consumed = reader.line_num
        if row == [] or start >= len(numbers):
            continue
        records.append((numbers[start], row))
    return header, records


def records(path: str):
    """Well-formed records mapped by header name, and over-long records."""
    good, bad = [], []
    for name, lines in files_of(path).items():
        header, recs = parse_file(lines)
        if header is None:
            continue
        for line_no, fields in recs:
            if len(fields) > len(header):
                bad.append((name, line_no, len(fields), len(header)))
                continue
            values = {h: (fields[i] if i < len(fields) else None) for i, h in enumerate(header)}
            out = [name, line_no]
            for c in loans.CSV_RECORD_COLUMNS:
                v = values.get(c)
                out.append(None if v is None or v in loans.MISSING_TOKENS else v)
            good.append(tuple(out))
    return good, bad


def label(values: list[str | None]) -> str:
    """The warehouse's type label for one column's values."""
    as_text = ["nan" if v is None else v for v in values]
    if all(re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", v) for v in as_text):
        return "datetime64"
    if all(re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", v) for v in as_text):
        return "date"
    present = [v for v in values if v is not None]
    if not present:
        return "floating"
    if len(present) == len(values) and all(INTEGER.match(v) for v in present):
        return "integer"
    if all(DECIMAL.match(v) for v in present) and (
        any(not INTEGER.match(v) for v in present) or len(present) < len(values)
    ):
        return "floating"
    if all(v in ("True", "TRUE", "true", "False", "FALSE", "false") for v in present):
        return "boolean"
    return "string"


def inferred_types(path: str):
    out = []
    for name, lines in files_of(path).items():
        header, recs = parse_file(lines)
        if header is None:
            continue
        ok = [f for _, f in recs if len(f) <= len(header)]
        for i, h in enumerate(header):
            vals = []
            for f in ok:
                v = f[i] if i < len(f) else None
                vals.append(None if v is None or v in loans.MISSING_TOKENS else v)
            out.append((name, h, i + 1, label(vals)))
    return out
