"""The dataset manifest against a plain recursive version."""

from __future__ import annotations

import hashlib

import pytest

from carestar.llm import manifest


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and for each leaf the joined nodes before and after it on every level."""
    steps, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + fanout] for i in range(0, len(nodes), fanout)]
        for leaf, k in enumerate(at):
            run, place = runs[k // fanout], k % fanout
            steps[leaf].append(("".join(run[:place]), "".join(run[place + 1:])))
            at[leaf] = k // fanout
        nodes = [digest("".join(run)) for run in runs]
    return nodes[0], steps


@pytest.mark.parametrize("fanout, levels", [(2, 1), (3, 1), (3, 2), (16, 2)])
def test_proofs_equal_a_plain_tree(spark, fanout, levels):
    sizes = {None: 1, "": 3, "B": 53, "a": 9, "é": 28, "z": 2}
    rows = [(name, k * 7 - 30, digest(f"{name}{k}"), None) for name, n in sizes.items() for k in range(n)]
    rows += [("z", None, digest("no key"), "f" * 64), ("z", 5, digest("twice"), None), ("z", 5, digest("twice"), None)]
    expected, subroots = [], {}
    for name in sizes:
        own = sorted([(k is not None, k or 0, leaf) for tree, k, leaf, _ in rows if tree == name])
        subroots[name] = plain_tree([leaf for *_, leaf in own], fanout) + (own,)
    names = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    root, over = plain_tree([subroots[name][0] for name in names], fanout)
    for name, above in zip(names, over):
        subroot, steps, own = subroots[name]
        expected += [(name, k if has else None, leaf, subroot, root, tuple(own_steps + above))
                     for (has, k, leaf), own_steps in zip(own, steps)]
    leaves = spark.createDataFrame(rows, "tree string, key long, leaf string, claim string").repartition(5)
    found = manifest.dataset_proofs(leaves, fanout, levels).withColumn("folded", manifest.fold("leaf", "proof"))
    got = found.collect()
    assert {r.folded for r in got} == {root} and [r.claim for r in got if r.key is None] == ["f" * 64]
    assert sorted(((r.tree, r.key, r.leaf, r.subroot, r.root, tuple(map(tuple, r.proof))) for r in got), key=repr) == sorted(expected, key=repr)


def test_row_digest_tells_nulls_and_field_borders_apart(spark):
    rows = [(1, None, "é"), (1, "", "é"), (1, "-", None), (11, "", "x")]
    df = spark.createDataFrame(rows, "a long, b string, c string")
    expected = ["1:1-2:é", "1:10:2:é", "1:11:--", "2:110:1:x"]
    assert [r[0] for r in df.select(manifest.row_digest("a", "b", "c")).collect()] == [digest(x) for x in expected]


def test_changed_rows_and_only_they_fail(spark, tmp_path):
    texts = {k: f"Text {k}" if k % 3 else f"text {k}" for k in range(60)} | {60: None, 61: "", 62: "LONG " * 50_000}
    rows = [(k, t, None if k % 5 else "en", f"s{k % 4}" if k % 7 else None, None, "x") for k, t in texts.items()]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, leaf string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in manifest.document_manifest(spark, str(tmp_path)).collect()}
    import zlib
    changed = {k for k, t in texts.items() if zlib.crc32(str(k).encode()) % 5 == 0 and t and t.lower() != t}
    assert {k for k, r in found.items() if not r.verified} == changed and changed
    assert set(found) == set(texts) and len({r.root for r in found.values()}) == 1


def test_empty_table_has_no_proofs(spark):
    assert manifest.dataset_proofs(spark.createDataFrame([], "tree string, key long, leaf string, claim string")).count() == 0
