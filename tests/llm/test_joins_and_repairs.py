"""Similarity join, whitening and turn repair against plain Python on small made-up rows."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from starcheck.llm import shingle_join, turn_repair, whitening

WORD = re.compile("[^\x20\x09-\x0d]+")


def components(sets, linked):
    """The least id that each id reaches over links."""
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            if root[a] != root[b] and linked(sets[a], sets[b]):
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


@pytest.mark.parametrize("group", [3, 128])
def test_join_equals_comparing_all_pairs(spark, monkeypatch, group):
    monkeypatch.setattr(shingle_join, "GROUP", group)  # small groups make documents meet through the matrix
    monkeypatch.setattr(shingle_join, "VISITORS", 2)
    rng = random.Random(3)
    text = lambda n: [rng.choice("abcdefgh") + rng.choice("xyz") * rng.randint(1, 4) for _ in range(n)]
    shared, texts = text(30), []
    for _ in range(12):
        base = text(rng.randint(4, 60))
        for _ in range(rng.randint(1, 6)):
            base = list(base)
            base[rng.randrange(len(base))] = rng.choice(["new", "Ax", "é"])
            texts.append(" ".join(base))
    texts += [" ".join(shared + text(rng.randint(1, 12))) for _ in range(15)]
    texts += [None, "", " \n", "one", "ONE", "one two", "One\ttwo", " ".join(text(5000))] + texts[:5]
    rng.shuffle(texts)
    rows = [(5 * i, t, 0) for i, t in enumerate(texts)]
    sets = {}
    for i, t, _ in rows:
        words = WORD.findall((t or "").lower())
        sets[i] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    wanted = components(sets, lambda a, b: len(a & b) * 100 >= 70 * len(a | b) > 0)
    frame = spark.createDataFrame(rows, "doc_id long, text string, at int")
    found = shingle_join.similar_documents(frame, n_words=3, percent=70)
    assert {tuple(r) for r in found.collect()} == {(i, len(sets[i]), wanted[i]) for i in sets}
    assert shingle_join.similar_documents(frame.where(F.lit(False))).count() == 0


@pytest.mark.parametrize("by_count", [True, False])
def test_whitening_equals_a_plain_fit(spark, by_count):
    rng = np.random.default_rng(1)
    distinct = np.unique(rng.normal(0, [9, 30, 4, 60, 15], (80, 5)).round().astype(int), axis=0)
    x = np.concatenate([distinct, distinct[:9], np.repeat(distinct[:1], 70, 0)])
    rows = [(i, v.tolist(), 1.0) for i, v in enumerate(x)] + [(900, None, 1.0), (901, [], 1.0), (902, [7], 1.0)]
    frame = spark.createDataFrame(rows, "id long, x array<long>, weight double")
    found = {r["id"]: r for r in whitening.whitened(frame, 3, by_count).collect()}
    fitted = x if by_count else distinct
    values, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    z = (x - fitted.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    assert sorted(found) == [*range(len(x)), 902] and found[902]["whitened"] == []
    own = np.array([found[i]["whitened"] for i in range(len(x))])
    assert np.allclose(np.abs(own), np.abs(z)) and np.allclose(own * own[0] * z[0] * z >= -1e-9, True)
    for i in range(len(x)):
        assert found[i]["n"] == len(fitted) and found[i]["identity_error"] < 1e-9
        assert found[i]["deviation"] == ((len(fitted) * x[i] - fitted.sum(0)) ** 2).sum()
        assert np.allclose(found[i]["explained"], values[::-1][:3] / values.sum())
    assert whitening.whitened(frame.where(F.lit(False))).count() == 0


def test_embeddings_are_whitened_in_long_form(spark, tmp_path):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).tolist()) for i in range(40)]
    odd = [(90, None), (91, [float("nan")] * 6), (92, [None, 1.0]), (93, [float("inf")] * 6), (94, rows[0][1])]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, c) for i in [*range(40), 94] for c in range(1, 5)]
    assert {r["n"] for r in found} == {40}


def cheapest(turns):
    """The least cost and the first edits of that cost, over all edits with an insertion before each turn and two at the end."""
    best, seen = None, set()
    options = []
    for role, text in turns:
        end = text.rstrip(turn_repair.SPACE)
        cut = 0 if end[-1:] in (".", "!", "?") else 5
        own = [("D", 2, None)]
        if end and (role, text) not in seen:
            own += [("K", cut, (role, text)), ("R", 1 + cut, ("user", text)), ("R", 1 + cut, ("assistant", text))]
        seen.add((role, text))
        options.append(own)
    fill = [[("I", 5, (r, "")) for r in roles] for n in range(3) for roles in itertools.product(["user", "assistant"], repeat=n)]
    for edits in itertools.product(*options):
        for filled in itertools.product(*[fill[:3]] * len(edits), fill):
            path = [e for edit, before in zip([*edits, None], filled) for e in [*before, edit] if e]
            kept = [e[2] for e in path if e[2]]
            if re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in kept)):
                option = sum(e[1] for e in path), "".join(e[0] for e in path), "\n".join(f"{r}:{t}" for r, t in kept)
                best = min(best or option, option)
    return best


@pytest.mark.parametrize("look", [1, 256])
def test_turn_repair_finds_the_cheapest_edits(spark, monkeypatch, look):
    monkeypatch.setattr(turn_repair, "LOOK", look)
    rng = random.Random(7)
    talk = {}  # made-up turns
    for i in range(150):
        roles, texts = ["user", "assistant", "system", "user", "assistant", "tool"], ["Yes.", "No", "Why?", " ", "So!", "Well."]
        talk[i] = sorted((k, rng.choice(roles), rng.choice(texts)) for k in range(rng.randint(1, 3)))
    rows = [(i, *turn, "x") for i in talk for turn in talk[i]]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = {r["conv_id"]: r for r in turn_repair.summaries(turn_repair.repaired(frame)).collect()}
    assert len(found) == len(talk)
    for i, turns in talk.items():
        cost, audit, text = cheapest([turn[1:] for turn in turns])
        assert (found[i]["cost"], found[i]["audit"]) == (cost, audit), turns
        assert found[i]["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_odd_and_giant_conversations(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "BLOCK", 64)
    rows = [(1, k, ["user", "assistant"][k % 2], f"Made-up turn {k}.") for k in range(3000) if k != 7]
    rows += [(2, k, "system", f"Note {k}.") for k in range(1001)]  # undecided up to the end
    rows += [(3, None, None, None), (3, None, "user", "Hm."), (3, 5, "user", "Hm."), (3, 9, "assistant", "x" * 200_000 + "."), (None, 1, "user", "?")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r["conv_id"]: r for r in turn_repair.summaries(turn_repair.repaired(frame)).collect()}
    assert (found[1]["gaps"], found[1]["illegal"], found[1]["cost"], len(found[1]["audit"])) == (1, 1, 2, 2999)
    assert (found[2]["cost"], found[2]["audit"]) == (1000, "K" + "R" * 1000)
    assert (found[3]["gaps"], found[3]["blank"], found[3]["duplicate"], found[3]["audit"]) == (3, 1, 1, "DKDK")
    assert found[None]["audit"] == "D"
    assert turn_repair.repaired(frame.where(F.lit(False))).count() == 0
