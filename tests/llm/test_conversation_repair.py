"""Repairs of conversations against a search over all edits, and manifests against plain trees."""

import random
from functools import lru_cache
from hashlib import sha256

from hourglass.llm import conversation_repair, merkle_manifest
from hourglass.llm.conversation_repair import repair_conversations, repair_digests

NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
ROLES = {"u": "user", "a": "assistant"}


def cheapest(rows):
    """Cost, audit and lines of the best repair, by trying all edits."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    seen, faults = set(), []
    for _, role, text in rows:
        faults.append("b" if not text.strip() else "d" if (role, text) in seen else "t" if text.strip()[-1] not in ".!?" else "-")
        seen.add((role, text))

    @lru_cache(None)
    def best(row, state, inserted):
        ways = [(0, "", ())] if row == len(rows) and state in ("", "a") else []

        def add(cost, letter, state, row, inserted, line=None):
            if state is not None and (rest := best(row, state, inserted)):
                ways.append((cost + rest[0], letter + rest[1], ((line,) if line else ()) + rest[2]))

        for turn in "ua" if inserted < 3 else "":
            add(2, "I", NEXT.get((state, turn)), row, inserted + 1, f"{ROLES[turn]}:")
        if row < len(rows):
            _, role, text = rows[row]
            late = faults[row] == "t"
            add(3, "D", state, row + 1, 0)
            if faults[row] in "t-":
                add(late, "K", NEXT.get((state, role[:1])), row + 1, 0, f"{role}:{text}")
                for turn in "ua":
                    add(2 + late, "R", NEXT.get((state, turn)), row + 1, 0, f"{ROLES[turn]}:{text}")
        return min(ways, default=None)

    return (*(faults.count(f) for f in "bdt"), *best(0, "", 0))


def test_repairs_are_the_cheapest(spark, monkeypatch):
    # Chat turns made up for the test, with and without faults.  Small blocks cut most conversations.
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", 4)
    draw = random.Random(3)
    texts = ["Why?", "So.", "cut off", "", " \n", "Yes! ", "No.", "Well.", "And?", "é."]
    groups = {c: [(draw.choice([None, *range(9)]), draw.choice(["user", "assistant", "system", "tool"]), draw.choice(texts)) for _ in range(draw.randint(1, 14))] for c in range(60)}
    rows = [(c, *r, "x") for c, turns in groups.items() for r in turns]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    ids = spark.createDataFrame([(c,) for c in [*groups, 99]], "conv_id long")
    found = {r.conv_id: r for r in repair_digests(conversations, ids).collect()}
    assert found.keys() == {*groups, 99}
    for c, turns in groups.items():
        *faults, cost, audit, lines = cheapest(turns)
        r = found[c]
        assert ([r.blank, r.duplicate, r.truncated], r.cost, r.audit) == (faults, cost, audit), turns
        assert r.repaired_sha256 == sha256("\n".join(lines).encode()).hexdigest(), turns
    assert tuple(found[99])[1:] == (0, 0, 0, 0, 0, 0, "", sha256().hexdigest())


def test_missing_values_and_empty_conversations(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 4, "user", "Hm?"), (1, 7, "assistant", "Yes."), (None, 1, "user", "Hm?")]
    report, turns = repair_conversations(spark.createDataFrame(rows, schema))
    found = {r.conv_id: (r.gaps, r.blank, r.illegal, r.cost, r.audit) for r in report.collect()}
    assert found == {1: (2, 1, 1, 3, "DKK"), None: (0, 0, 0, 2, "KI")}
    left = [(r.conv_id, r.role, r.text) for r in turns.orderBy("conv_id", "block", "at").collect()]
    assert left == [(None, "user", "Hm?"), (None, "assistant", ""), (1, "user", "Hm?"), (1, "assistant", "Yes.")]
    empty = spark.createDataFrame([], schema)
    assert repair_digests(empty, empty).count() == 0


def digest(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def grown(nodes):
    """All levels of a tree above nodes."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def way(levels, at):
    for nodes in levels[:-1]:
        first = at - at % 16
        yield nodes[first:at], nodes[at + 1 : first + 16]
        at //= 16


def test_proofs_lead_to_the_root(spark):
    # One group needs two sweeps; others have one leaf, a whole run, and one leaf more.
    sizes = {None: 1, "a": 4100, "b": 16, "c": 17, "é": 1}
    records = [(g, i, digest(str(g), str(i)), digest("x") if i % 5 == 0 else digest(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    records.append(("b", None, digest("none"), digest("none")))
    trees = {g: sorted(((i is not None, i or 0), leaf, r) for h, i, leaf, r in records if h == g) for g in sizes}
    levels = {g: grown([leaf for _, leaf, _ in rows]) for g, rows in trees.items()}
    top = grown([levels[g][-1][0] for g in sizes])
    expected = set()
    for k, g in enumerate(sizes):
        for at, ((known, i), leaf, folded) in enumerate(trees[g]):
            steps = [*way(levels[g], at), *way(top, k)]
            for left, right in steps:
                folded = digest(*left, folded, *right)
            proof = digest(*(x for left, right in steps for x in left + right))
            expected.add((i if known else None, leaf, levels[g][-1][0], top[-1][0], proof, folded, folded == top[-1][0]))
    draw = random.Random(4)
    draw.shuffle(records)
    found = merkle_manifest.prove(spark.createDataFrame(records, "group string, id long, leaf string, received string")).collect()
    assert len(found) == len(records) and set(map(tuple, found)) == expected
    assert sum(r.verified for r in found) == sum(leaf == received for *_, leaf, received in records)


def test_records_are_sealed_with_missing_values(spark):
    from pyspark.sql import functions as F

    documents = spark.createDataFrame([(1, "é", None, "s", 1, 0)], "doc_id long, text string, lang string, source string, n_chars long, leaf long")
    row = merkle_manifest.prove_documents(documents, F.col("text")).first()
    leaf = digest("1:1", "1:s", "-", "1:1", "2:é")
    assert tuple(row) == (1, leaf, leaf, leaf, digest(), leaf, True)
    assert merkle_manifest.prove_documents(documents.limit(0), F.col("text")).count() == 0
