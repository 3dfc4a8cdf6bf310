"""Searches against brute force, and quotation linking, on small made-up rows."""

import numpy as np

from pyspark.sql import functions as F

from starcheck.llm import exact_search, graph_search, quoted_chat


def vectors(spark, n=600):
    """Random vectors with many equal ones, and rows that can take no part."""
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in rng.normal(size=8)]) for i in range(n)] + [(n + i, [1.0] * 8) for i in range(40)]
    odd = [(9000, None), (9050, [float("nan")] * 8), (9100, [None, 1.0]), (9150, [0.0] * 8)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def test_exact_search_equals_brute_force(spark, tmp_path):
    rows, frame = vectors(spark)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = [*rows, (9150, [0.0] * 8)]
    ids, whole = np.array([i for i, _ in rows]), np.floor(1024 * np.array([v for _, v in rows], np.float32).astype(float))
    expected = set()
    for q in np.flatnonzero(ids % 100 == 0):
        score = whole @ whole[q]
        order = [k for k in np.lexsort((ids, -score)) if k != q][:10]
        expected |= {(int(ids[q]), rank, int(ids[k]), int(score[k])) for rank, k in enumerate(order, 1)}
    assert {tuple(r) for r in exact_search.exact_neighbours(spark, str(tmp_path)).collect()} == expected


def test_graph_search_finds_nine_in_ten(spark, tmp_path):
    rows, frame = vectors(spark)
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    ids, unit = np.array([i for i, _ in rows]), np.array([v for _, v in rows], np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    found = graph_search.approximate_neighbours(spark, str(tmp_path)).collect()
    hits = 0
    for q in np.flatnonzero(ids % 50 == 0):
        score = np.delete(unit @ unit[q], q)
        own = [r for r in found if r["query_id"] == ids[q]]
        assert sorted(r["rank"] for r in own) == [1, 2, 3, 4, 5] and ids[q] not in {r["vec_id"] for r in own}
        hits += sum(r["score"] >= np.sort(score)[-5] - 1e-9 for r in own)
    assert hits >= 0.9 * len(found)


def test_graph_search_goes_on_until_results_settle(spark, monkeypatch):
    # Few and small blocks stand for a table that is large beside them.
    for name, value in {"ORDERS": 2, "ORDER_BLOCK": 8, "BEAM": 12}.items():
        monkeypatch.setattr(graph_search, name, value)
    unit = np.random.default_rng(4).normal(size=(4000, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(unit)], "id long, vector array<double>")
    found = graph_search.nearest(frame, frame.where("id % 40 = 0")).collect()
    score = unit[::40] @ unit.T
    fifth = np.sort(score, axis=1)[:, -6]
    assert len(found) == 500 and sum(r["score"] >= fifth[r["query_id"] // 40] - 1e-9 for r in found) >= 0.9 * 500


def test_quotes_link_messages_and_are_removed(spark):
    rows = [  # made-up messages
        (1, 1, "ann", "Shall we meet on Monday?\nThe small room is free."),
        (2, 2, "bob", "Ann wrote:\n> Shall we meet on Monday?\n> The small room is free.\nMonday is fine."),
        (3, 3, "ann", ">> Shall we meet on Monday?\n>> The small room is free.\n> Monday is fine.\nGood."),
        (4, 4, "cem", "> The small room is free.\nIs it really?"),
        (5, 5, "dee", "> nobody ever wrote this line\nHello"),
        (6, None, None, None),
    ]
    frame = spark.createDataFrame(rows, "message_id long, sent int, role string, text string")
    found = {r["message_id"]: (r["conversation_id"], r["position"], r["text"]) for r in quoted_chat.conversations(frame).collect()}
    assert found == {
        1: (1, 0, rows[0][3]),
        2: (1, 1, "Monday is fine."),
        3: (1, 2, "Good."),
        4: (1, 1, "Is it really?"),
        5: (5, 0, "Hello"),
        6: (6, 0, ""),
    }
    assert quoted_chat.conversations(frame.where(F.lit(False))).count() == 0


def test_equal_openings_of_different_exchanges_stay_apart(spark):
    rows = [  # made-up messages
        (10 * k + turn, f"room {k}", turn, "ann", text)
        for k in range(1, 4)
        for turn, text in enumerate(["Hello, can you help me?", f"> Hello, can you help me?\nYes, with number {k}."])
    ]
    frame = spark.createDataFrame(rows, "message_id long, exchange string, sent int, role string, text string")
    found = {r["message_id"]: (r["conversation_id"], r["position"]) for r in quoted_chat.conversations(frame).collect()}
    assert found == {10 * k + turn: (10 * k, turn) for k in range(1, 4) for turn in range(2)}


def test_a_reply_answers_the_latest_of_equal_messages(spark):
    # A made-up exchange that says the same thing again and again; each message quotes the two before it.
    turns = ["Continue.", "Part one.", "Continue.", "Part two.", "Continue.", "Part three."]
    quote = lambda i: [f"{'>' * back} {turns[i - back]}" for back in (2, 1) if i >= back]
    rows = [(i, i, "ann", "\n".join([*quote(i), text])) for i, text in enumerate(turns)]
    frame = spark.createDataFrame(rows, "message_id long, sent int, role string, text string")
    found = sorted((r["message_id"], r["conversation_id"], r["position"], r["text"]) for r in quoted_chat.conversations(frame).collect())
    assert found == [(i, 0, i, text) for i, text in enumerate(turns)]


def test_equal_messages_are_looked_up_over_all_ranges(spark):
    # Made-up times: one key holds nearly all rows, so it lies in several ranges.
    key = F.when(F.col("id") % 50 == 0, F.lit("rare")).otherwise(F.lit("hot")).cast("binary").alias("key")
    originals = spark.range(0, 4000).where("id % 7 = 3 AND id < 1500").select(key, F.col("id").alias("sent"), F.col("id").alias("message_id"))
    quotes = spark.range(0, 4000).select(key, F.lit(1).alias("kind"), F.col("id").alias("sent"), F.col("id").alias("message_id"))
    found = {r["message_id"]: r["original"]["message_id"] for r in quoted_chat.latest_before(originals, quotes).collect()}
    last, expected = {}, {}
    for i in range(4000):
        if (i % 50 == 0) in last:
            expected[i] = last[i % 50 == 0]
        if i % 7 == 3 and i < 1500:
            last[i % 50 == 0] = i
    assert found == expected
