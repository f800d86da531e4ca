"""Merkle manifests against trees that are built plainly, level by level."""

from __future__ import annotations

from hashlib import sha256
from zlib import crc32

import pytest

from intakeflow.llm import manifest

TABLE = "doc_id long, text string, lang string, source string, n_chars long, digest string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    fields = [row[0], row[3], row[2], row[4], row[1]]
    return digest(*("-" if value is None else f"{len(str(value).encode())}:{value}" for value in fields))


def tree(leaves):
    """(root, siblings per leaf)"""
    level, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(level) > 1:
        runs = [level[start : start + 2] for start in range(0, len(level), 2)]
        for leaf, place in enumerate(at):
            siblings[leaf] += [node for side, node in enumerate(runs[place // 2]) if side != place % 2]
            at[leaf] = place // 2
        level = [digest(*run) for run in runs]
    return level[0], siblings


def expected(rows):
    """(doc_id, leaf, subroot, root, proof digest) of every row"""
    groups = sorted({row[2] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    members = [sorted((row[0] is not None, row[0] or 0, leaf_of(row)) for row in rows if row[2] == lang) for lang in groups]
    trees = [tree([leaf for *_, leaf in part]) for part in members]
    root, above = tree([top for top, _ in trees])
    return sorted(
        (str(number if known else None), leaf, top, root, digest(*siblings, *rest))
        for part, (top, paths), rest in zip(members, trees, above)
        for (known, number, leaf), siblings in zip(part, paths)
    )


@pytest.mark.parametrize(("size", "levels"), [(0, 12), (1, 12), (2, 1), (23, 2), (64, 12)])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, levels, size):
    monkeypatch.setattr(manifest.build_manifest, "__defaults__", (levels,))
    langs = ["en", None, "de", "en", "é", "", "en"]
    rows = [(7 * n % 64, f"text {n} é", langs[n % 7], None, None if n % 5 == 0 else n, "x") for n in range(size)]
    if size == 23:  # repeated rows, null ids and texts
        rows += [rows[3], (None, None, None, "s", 1, "x"), (None, "", "en", "s", 1, "x"), (None, "", "en", "s", 1, "x")]
    spark.createDataFrame(rows, TABLE).write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert sorted((str(row[0]), *row[1:5]) for row in got) == (expected(rows) if rows else [])
    lengths = {row[0]: row[4] for row in rows}
    for row in got:
        changed = row.doc_id is not None and crc32(str(row.doc_id).encode()) % 7 == 0 and lengths[row.doc_id] is not None
        assert row.verified == (not changed) == (row.folded_root == row.root)


def test_proofs_stand_alone():
    leaves = [sha256(bytes([n])).digest() for n in range(11)]
    nodes, top = manifest.sweep_up(list(range(11)), leaves, 4)
    proofs = manifest.sweep_down(nodes, b"")
    assert [manifest.fold(leaf, proof) for leaf, proof in zip(leaves, proofs)] == [top] * 11
    assert manifest.fold(leaves[0], proofs[1]) != top
