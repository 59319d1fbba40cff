"""Plain-Python CSV parsing used as the brute-force check of the Spark parsers."""

from __future__ import annotations

import csv
import io
import re

NUMBER = re.compile(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\Z")


def strip_control(s: str) -> str:
    return re.sub(r"^[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def car_records(files: list[tuple[str, str]]) -> list[tuple]:
    """Valid car records: first record of each file dropped, eleven or more numbers."""
    out = []
    for path, content in files:
        for i, rec in enumerate(csv.reader(io.StringIO(content, newline=""))):
            if i == 0:
                continue
            fields = [strip_control(x) for x in (rec or [""])]
            if len(fields) >= 11 and all(NUMBER.match(x) for x in fields):
                out.append((path, i + 1, *[float(x) for x in fields[:11]]))
    return out


def scanned_records(files: list[tuple[str, str]]) -> list[tuple[str, list[str]]]:
    """Data records after comment lines, blank lines and each file's header are removed."""
    out = []
    for path, content in files:
        lines = content.replace("\r\n", "\n").split("\n")
        kept = "\n".join(line for line in lines if not line.startswith("#"))
        records = [r for r in csv.reader(io.StringIO(kept, newline="")) if r]
        out.extend((path, r) for r in records[1:])
    return out


def car_scan(files: list[tuple[str, str]]) -> list[tuple]:
    """Scanned rows padded or truncated to eleven text fields; empty fields NULL."""
    return [(p, *[None if x == "" else x for x in (r + [None] * 11)[:11]]) for p, r in scanned_records(files)]
