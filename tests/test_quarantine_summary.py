"""Malformed-line summary against a character-by-character CSV check on made-up lines."""

from __future__ import annotations

import random

from intakeflow.operators import quality


def _fields(line):
    """Field count of a well-formed CSV line, or None when its quoting is broken."""
    i, n, count = 0, len(line), 0
    while True:
        count += 1
        if i < n and line[i] == '"':
            i += 1
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        i += 2
                        continue
                    i += 1
                    break
                i += 1
            if i == n:
                return count
            if line[i] != ",":
                return None
            i += 1
        else:
            while i < n and line[i] != ",":
                if line[i] == '"':
                    return None
                i += 1
            if i == n:
                return count
            i += 1


def _kind(line, header):
    width = 0 if header == "" else len(header.split(","))
    if line.count('"') % 2:
        return "unterminated_quote"
    fields = _fields(line)
    if fields is None:
        return "bad_quoting"
    return "too_few_fields" if fields < width else "too_many_fields" if fields > width else "other"


def test_summary_matches_brute_force(spark):
    # made-up uploads and malformed lines; upload 3 is not current (path rewritten by upload 4)
    files = [(1, "p/a.csv", "a,b,c"), (2, "p/b.csv", ""), (3, "p/c.csv", "a,b"), (4, "p/c.csv", "a,b")]
    samples = ['x', '', 'a,b,c,d', '"open,b,c', 'a"b,c,d', '"q"x,b,c', '"a""b",c', '"",,', 'a,"b,c',
               '"ok","fine","x"', 'ï»¿####', 'a,b', '"a"",b']
    rng = random.Random(5)
    records = []
    for file_id, count in [(1, 60), (2, 15), (3, 10), (4, 20)]:
        for line_no in range(1, count + 1):
            records.append((file_id, line_no, rng.choice(samples) if line_no % 4 else None))
    files_df = spark.createDataFrame(files, "file_id bigint, path string, header string")
    current = files_df.filter("file_id <> 3")
    records_df = spark.createDataFrame(records, "file_id bigint, line_no int, raw_line string")

    want = {}
    headers = {f: (p, h) for f, p, h in files if f != 3}
    for file_id, line_no, line in records:
        if line is None or file_id not in headers:
            continue
        path, header = headers[file_id]
        key = (file_id, path, _kind(line, header))
        lines, first = want.get(key, (0, line_no))
        want[key] = (lines + 1, min(first, line_no))
    got = {(r.file_id, r.path, r.kind): (r.lines, r.first_line_no)
           for r in quality.quarantine_summary(current, records_df).collect()}
    assert got == want
    assert {k[2] for k in want} == set(quality.MALFORMATION_KINDS)
