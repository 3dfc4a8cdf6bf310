"""Toxic spans and document scores from a linear-chain conditional random field.

Labels say which documents are toxic, not which words.  So tokens are labelled
first: a word of a toxic document is marked when it, or one of its first few
letters' prefixes, stands in several unrelated toxic documents and hardly ever
in clean ones.  A two-tag chain learns from these marks, which lets it weigh a
word's neighbours.  Forward-backward gives each word its probability of being
toxic; a document's score comes from its most toxic word and the expected number
of toxic words, and its spans are runs of words above one half.

The model is fitted on the driver from a bounded sample of labelled rows (see
``Sample``); scoring reads every text whole, in one pass without a shuffle.
Null and empty texts get the score of a text without toxic words.  Without
labels of both kinds every score is the share of toxic labels, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starcheck.llm.words import PUNCTUATION, Run, runs

PREFIXES = (4, 5, 6)
# With the coupling held at or below MAX_COUPLING, the influence of a word on one
# this far away is below the precision of a double.
REACH, MAX_COUPLING, SEGMENT = 48, 2.0, 208
# Windows of tokens are fitted in blocks of this many, which bounds the memory for their features.
WINDOWS = 1024


@dataclass(frozen=True)
class Sample:
    """Bounds of the labelled rows that the model is fitted on, and of their texts' total length for each label."""

    toxic_rows: int = 2000
    clean_rows: int = 4000
    chars: int = 40_000_000


def token_features(run: Run) -> np.ndarray:
    """Hashes of each word and its prefixes, one row a word; a prefix as long as the word counts too."""
    spans = run.byte_hashes()
    lead = np.append(np.flatnonzero((run.data & 0xC0) != 0x80), np.full(max(PREFIXES) + 1, len(run.data)))
    char = np.searchsorted(lead, run.starts)
    out = np.empty((len(run.starts), 1 + len(PREFIXES)), np.uint64)
    out[:, 0] = spans(run.starts, run.ends)
    for k, length in enumerate(PREFIXES, 1):
        ends = np.minimum(lead[np.minimum(char + length, len(lead) - 1)], run.ends)
        out[:, k] = spans(run.starts, ends) + np.uint64(k)
    return out


def chain(emission: np.ndarray, begins: np.ndarray, coupling: float) -> np.ndarray:
    """Probability of the toxic tag for each token of many texts laid end to end.

    ``emission`` has each token's log odds by itself, ``begins`` marks the first
    token of a text.  The stream is cut into segments that run side by side, each
    warmed up on the tokens before and after it.
    """
    n = len(emission)
    if not n:
        return np.empty(0)
    odds, k = np.exp(np.clip(emission, -30, 30)), np.exp(coupling)
    at = np.arange(-REACH, SEGMENT + REACH)[:, None] + np.arange(0, n, SEGMENT)[None, :]
    inside = (at >= 0) & (at < n)
    at = np.clip(at, 0, n - 1)
    own = np.where(inside, odds[at], 0.0)
    joined = np.where(inside & ~begins[at], 1.0, 0.0)  # 0 where nothing comes before
    forward, backward = np.empty_like(own), np.empty_like(own)
    r = np.zeros(own.shape[1])
    for t in range(len(own)):
        r = r * joined[t]
        r = own[t] * (1 + k * r) / (1 + r)
        forward[t] = r
    s = np.ones(own.shape[1])
    for t in range(len(own) - 1, -1, -1):
        backward[t] = s
        ahead = own[t] * s * joined[t]
        s = (1 + k * ahead) / (1 + ahead)
    both = (forward * backward)[REACH : REACH + SEGMENT].T.ravel()[:n]
    return both / (1 + both)


@dataclass
class Tagger:
    """A fitted chain: weights of known features, coupling of neighbours, and the step to document scores."""

    keys: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    weights: np.ndarray = field(default_factory=lambda: np.empty(0))
    bias: float = -8.0
    coupling: float = 0.0
    document: np.ndarray = field(default_factory=lambda: np.array([-30.0, 0.0, 0.0]))

    def emissions(self, features: np.ndarray) -> np.ndarray:
        out = np.full(len(features), self.bias)
        if len(self.keys):
            for column in features.T:
                at = np.minimum(np.searchsorted(self.keys, column), len(self.keys) - 1)
                out += np.where(self.keys[at] == column, self.weights[at], 0.0)
        return out

    def tag(self, run: Run) -> np.ndarray:
        begins = np.zeros(len(run.starts), bool)
        begins[run.first[:-1][run.counts > 0]] = True
        return chain(self.emissions(token_features(run)), begins, self.coupling)

    def score(self, summary: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.document[0] + summary @ self.document[1:], -30, 30)))


def summarise(run: Run, tagged: np.ndarray) -> np.ndarray:
    """Two figures a text: its highest token probability and the log of its expected toxic tokens."""
    out = np.zeros((len(run), 2))
    full = np.flatnonzero(run.counts)
    if len(full):
        out[full, 0] = np.maximum.reduceat(tagged, run.first[full])
        out[full, 1] = np.log1p(np.add.reduceat(tagged, run.first[full]))
    return out


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, ""))


def _unrelated(runs_: list[Run]) -> list[np.ndarray]:
    """For each run, which texts are not near copies of an earlier one, by two least hashes of word triples."""
    seen: set[int] = set()
    out = []
    for run in runs_:
        words = run.word_hashes()
        triples = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7) if len(words) > 2 else words
        fresh = np.ones(len(run), bool)
        for i in range(len(run)):
            own = triples[run.first[i] : max(run.first[i + 1] - 2, run.first[i] + 1)]
            if len(own):
                least = {int(own.min()), int((own * np.uint64(0x9E3779B97F4A7C15)).min())}
                fresh[i] = not least & seen
                seen |= least
        out.append(fresh)
    return out


def _add(counts: tuple[np.ndarray, np.ndarray], found: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted features and the number of texts that hold each, with those of further texts."""
    keys, at = np.unique(np.concatenate([counts[0], *found]), return_inverse=True)
    n = np.bincount(at, minlength=len(keys))
    n[at[: len(counts[0])]] += counts[1] - 1
    return keys, n


def fit(texts: pa.Array, toxic: np.ndarray, ratio: float = 20.0) -> Tagger:
    """Fit a tagger to labelled texts.

    A feature marks toxic tokens when its share of unrelated toxic texts is
    ``ratio`` times that of clean ones, and when chance would not put it into as
    many toxic texts even once among all features.
    """
    n_toxic, n_clean = int(toxic.sum()), int((~toxic).sum())
    if not n_toxic or not n_clean:
        share = np.clip(n_toxic / max(1, len(toxic)), 1e-9, 1 - 1e-9)
        return Tagger(document=np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    all_runs = list(runs(_lower(texts), PUNCTUATION))
    # Features are counted run by run, so that only distinct ones are held.
    counts = {kind: (np.empty(0, np.uint64), np.empty(0, np.int64)) for kind in (True, False)}
    unrelated = {True: 0, False: 0}
    for run, fresh in zip(all_runs, _unrelated(all_runs), strict=True):
        features = token_features(run)
        for kind in counts:
            own = np.flatnonzero(fresh & (toxic[run.begin : run.begin + len(run)] == kind))
            counts[kind] = _add(counts[kind], [np.unique(features[run.first[i] : run.first[i + 1]]) for i in own])
            unrelated[kind] += len(own)
    (in_toxic, n), (in_clean, m) = counts[True], counts[False]
    clean = np.zeros(len(in_toxic))
    if len(in_clean):
        at = np.minimum(np.searchsorted(in_clean, in_toxic), len(in_clean) - 1)
        clean = np.where(in_clean[at] == in_toxic, m[at], 0)
    odds = (n + 0.5) / (unrelated[True] + 1) / ((clean + 0.5) / (unrelated[False] + 1))
    share = unrelated[True] / max(1, sum(unrelated.values()))
    surprise = n * np.log(n / ((n + clean) * share)) + clean * np.log(np.maximum(clean, 1) / ((n + clean) * (1 - share)))
    telling = (odds >= 2) & (surprise >= np.log(len(in_toxic) + 1) + 2)
    keys, marks = in_toxic[telling], (odds >= ratio)[telling]
    tagger = _fit_chain(all_runs, toxic, keys, marks)
    _fit_documents(tagger, all_runs, toxic)
    return tagger


def _fit_chain(all_runs: list[Run], toxic: np.ndarray, keys: np.ndarray, marks: np.ndarray, steps: int = 80) -> Tagger:
    """Gradient ascent on the chain's likelihood, over windows of tokens around marked ones and of clean texts."""
    width, per_text, absent = 32, 4, len(keys)
    rng, windows, labels = np.random.default_rng(0), [], []
    if not len(keys):
        return Tagger()
    for run in all_runs:
        features = token_features(run)
        at = np.minimum(np.searchsorted(keys, features), len(keys) - 1)
        known = np.where(keys[at] == features, at, absent).astype(np.int32)
        marked = np.append(marks, False)[known].any(1) & toxic[run.begin + run.text_of_word]
        for i in np.flatnonzero(run.counts >= width):
            own = run.first[i] + np.flatnonzero(marked[run.first[i] : run.first[i + 1]])
            centres = own if len(own) else rng.integers(run.first[i], run.first[i + 1], per_text)
            if toxic[run.begin + i] and not len(own):
                continue
            for centre in rng.permutation(centres)[:per_text]:
                begin = min(max(int(centre) - int(rng.integers(width)), run.first[i]), run.first[i + 1] - width)
                # Copies, because a view would keep the features of the whole run.
                windows.append(known[begin : begin + width].copy())
                labels.append(marked[begin : begin + width].copy())
    tagger = Tagger(keys, np.zeros(len(keys)))
    if not windows:
        return Tagger()
    known, y = np.stack(windows), np.stack(labels).astype(float)
    del windows, labels
    blocks = [slice(i, i + WINDOWS) for i in range(0, len(known), WINDOWS)]
    # Features are hidden at random, all but one of a token, so that each learns to
    # tell by itself: a prefix must do for words that no sample holds.
    for block in blocks:
        chance = np.where(known[block] < absent, rng.random(known[block].shape), 0.0)
        known[block] = np.where((chance > 0.5) | (chance == chance.max(-1, keepdims=True)), known[block], absent)
    begins = np.zeros(y.shape, bool)
    begins[:, 0] = True
    theta, momentum, scale = np.zeros(len(keys) + 3), 0.0, 0.0  # weights, absent, bias, coupling
    theta[-2] = -4.0
    for step in range(1, steps + 1):
        weights = np.append(theta[: len(keys)], 0.0)
        emission = np.concatenate([weights[known[block]].sum(2) for block in blocks]) + theta[-2]
        p = chain(emission.ravel(), begins.ravel(), theta[-1]).reshape(y.shape)
        gradient = np.zeros_like(theta)
        for block in blocks:
            missed = np.repeat((y[block] - p[block]).ravel(), known.shape[2])
            gradient[: len(keys) + 1] += np.bincount(known[block].ravel(), missed, len(keys) + 1)
        gradient[-2] = (y - p).sum()
        gradient[-1] = (y[:, 1:] * y[:, :-1] - p[:, 1:] * p[:, :-1]).sum()  # neighbours taken as independent given p
        gradient = gradient / len(y) - 1e-5 * theta
        momentum = 0.9 * momentum + 0.1 * gradient
        scale = 0.99 * scale + 0.01 * gradient**2
        theta += 0.3 * (momentum / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-8)
        theta[-1] = np.clip(theta[-1], -MAX_COUPLING, MAX_COUPLING)
    return Tagger(keys, theta[: len(keys)], float(theta[-2]), float(theta[-1]))


def _fit_documents(tagger: Tagger, all_runs: list[Run], toxic: np.ndarray) -> None:
    """Logistic regression from the two summary figures to the document label."""
    x = np.concatenate([summarise(run, tagger.tag(run)) for run in all_runs])
    x1, y, theta = np.column_stack([np.ones(len(x)), x]), toxic.astype(float), np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x1 @ theta, -30, 30)))
        slope = x1.T @ (y - p) - 0.1 * theta
        theta += np.linalg.solve((x1 * (p * (1 - p))[:, None]).T @ x1 + 0.1 * np.eye(3), slope)
    tagger.document = theta


def train(docs: DataFrame, labels: DataFrame, sample: Sample = Sample()) -> Tagger:
    """Fit a tagger to a bounded sample of ``labels`` (doc_id, toxic) and their texts in ``docs``."""
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("_doc"), "toxic")
    chosen = [
        known.where(F.col("toxic") == kind).orderBy(F.xxhash64("_doc"), "_doc").limit(rows)
        for kind, rows in ((1, sample.toxic_rows), (0, sample.clean_rows))
    ]
    asked = F.broadcast(chosen[0].union(chosen[1]))
    # Texts are taken whole, in the order of the choice, until their total length is reached.
    sized = docs.select("doc_id", "text").join(asked, F.col("doc_id") == F.col("_doc")).select("_doc", "toxic", F.coalesce(F.char_length("text"), F.lit(0)).alias("n"))
    before = Window.partitionBy("toxic").orderBy(F.xxhash64("_doc"), "_doc").rowsBetween(Window.unboundedPreceding, -1)
    kept = sized.where(F.col("n") <= sample.chars).withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).where(F.col("before") + F.col("n") <= sample.chars)
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(kept.select("_doc", "toxic")), F.col("doc_id") == F.col("_doc"))
        .select("doc_id", "text", "toxic")
        .toArrow()
        .sort_by("doc_id")
    )
    toxic = rows["toxic"].to_numpy() == 1
    tagger = fit(rows["text"].combine_chunks(), toxic)
    if toxic.any() and not toxic.all():
        # The sample holds more toxic rows than the labels do; bring the odds back to theirs.
        share = known.agg(F.avg("toxic")).first()[0]
        tagger.document[0] += np.log(share / (1 - share)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return tagger


SPANS = "array<struct<begin: int, end: int, toxicity: double>>"


def _spans(run: Run, tagged: np.ndarray) -> list[list[dict]]:
    """For each text, its runs of toxic words by character offset."""
    out: list[list[dict]] = [[] for _ in range(len(run))]
    hot = np.flatnonzero(tagged >= 0.5)
    if len(hot):
        chars = np.concatenate([[0], np.cumsum((run.data & 0xC0) != 0x80)])
        texts = np.searchsorted(run.first, hot, "right") - 1
        breaks = np.flatnonzero((np.diff(hot) > 1) | (np.diff(texts) > 0)) + 1
        for part in np.split(np.arange(len(hot)), breaks):
            i, a, b = texts[part[0]], hot[part[0]], hot[part[-1]]
            base = chars[run.offsets[i]]
            out[i].append(
                {
                    "begin": int(chars[run.starts[a]] - base),
                    "end": int(chars[run.ends[b]] - base),
                    "toxicity": float(tagged[a : b + 1].max()),
                }
            )
    return out


def score(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """doc_id, toxicity (0 to 1) and the toxic spans, as character offsets in the lower-cased text."""
    span_type = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("toxicity", pa.float64())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, spans = [np.empty(0)], []
            for run in runs(_lower(batch["text"]), PUNCTUATION):
                tagged = tagger.tag(run)
                scores.append(tagger.score(summarise(run, tagged)))
                spans += _spans(run, tagged)
            yield pa.record_batch(
                [batch["doc_id"], pa.array(np.concatenate(scores)), pa.array(spans, span_type)],
                names=["doc_id", "toxicity", "spans"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id {kind}, toxicity double, spans {SPANS}")


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One document in five, by its id, that fitting never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without those whose toxicity reaches the threshold."""
    rejected = score(docs, train(docs, labels)).where(F.col("toxicity") >= threshold).select("doc_id")
    return docs.join(rejected, "doc_id", "left_anti").select(*docs.columns)


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four documents in five."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out())
    return score(docs, train(docs, labels)).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )
