"""The persistent tree against a plain one that is built anew for every change."""

from __future__ import annotations

import hashlib

import pytest

from campuslens.llm import merkle


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(leaves: list[str]) -> list[list[str]]:
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def root(groups: list[list[str]]) -> str:
    return levels([levels(g)[-1][0] for g in groups])[-1][0]


def beside(leaves: list[str], place: int) -> str:
    """The other child at every level of the way up, if there is one."""
    return "".join(x for k, nodes in enumerate(levels(leaves)[:-1]) for x in nodes[(place >> k) ^ 1 : ((place >> k) ^ 1) + 1])


@pytest.mark.parametrize("block_levels", [1, 2, 10])
def test_proofs_and_versions_match_a_tree_built_anew(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    # Made-up groups: a null one, one with a lone leaf, one with equal rows and a null id.
    sizes = {None: 3, "a": 1, "b": 13, "z": 4, "é": 6}
    rows = [(g, i, digest(f"{g}{i}"), digest("new", f"{g}{i}") if i % 3 == 1 else None, "x") for g, n in sizes.items() for i in range(n)]
    rows += [("b", None, digest("no id"), None, "y"), ("b", 2, digest("b2"), None, "x")]
    table = spark.createDataFrame(rows[::-1], "group string, id long, digest string, changed string, tree string")
    order = sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2]))
    groups = [[r for r in order if r[0] == g] for g in sizes]
    leaves = [[r[2] for r in group] for group in groups]
    expected = []
    for g, group in enumerate(groups):
        for place, (_, i, leaf, changed, _) in enumerate(group):
            proof = beside(leaves[g], place) + beside([levels(x)[-1][0] for x in leaves], g)
            now = [[changed or leaf if (h, k) == (g, place) else x for k, x in enumerate(xs)] for h, xs in enumerate(leaves)]
            expected.append((i, leaf, levels(leaves[g])[-1][0], root(leaves), proof, root(now)))
    found = [(r.id, r.leaf, r.subroot, r.root, r.proof, r.version[-64:]) for r in merkle.manifest(table).collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_one_row_is_its_own_root_and_none_give_none(spark):
    table = spark.createDataFrame([(None, 7, "ab" * 32, None)], "group string, id int, digest string, changed string")
    made = merkle.manifest(table).first()
    assert (made.root, made.subroot, made.proof, made.version) == ("ab" * 32, "ab" * 32, "", "ab" * 32)
    assert merkle.manifest(table.where("false")).count() == 0


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", "bc", 1), ("ab", "c", 1), (None, "", 1), ("", None, 1), ("-", "", None), ("é", "", 12)]
    table = spark.createDataFrame(rows, "x string, y string, z long")
    found = [r[0] for r in table.select(merkle.row_digest(table.x, table.y, table.z)).collect()]
    assert len(set(found)) == len(rows)
    assert found[0] == digest("1:a2:bc1:1") and found[2] == digest("-0:1:1") and found[5] == digest("2:é0:2:12")
