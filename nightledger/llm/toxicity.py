"""Toxic spans by a linear-chain conditional random field.

Every word is in one of two states, harmless or toxic. A word's state depends on the word, on its first letters
(which find stems with unseen endings) and on the state before it. Training needs labelled words, but people label
documents; so the words that give toxic documents away are found first, strongest first, each counted only in
documents that no earlier one explains, which keeps the other words of much-copied documents out.

Scoring runs the forward-backward algorithm over whole texts. The marginals name the toxic words; their largest
value and their sum, calibrated on the labelled documents, give the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.samples import labelled_sample
from nightledger.llm.words import hash_words, slices

PREFIX_BYTES = (4, 5, 6)
#: Features are hashed into a table of this many weights.
TABLE_BITS = 22
#: Documents that a word or stem must explain to count as toxic, and its largest share of harmless documents.
LEAST_SUPPORT, MOST_HARMLESS = 3, 0.02
#: Documents of one training step, which bounds its arrays, and the least numbers of passes over all documents and of steps.
BATCH, PASSES, STEPS = 500, 5, 30


_FITTED = pa.schema([("places", pa.list_(pa.int64())), ("weights", pa.list_(pa.float32())), ("others", pa.list_(pa.float64()))])


class ToxicityModel(NamedTuple):
    weights: np.ndarray
    #: Log potentials of a state after another, and of the first state.
    moves: np.ndarray
    first: np.ndarray
    #: Weights of the document score: constant, log odds of the largest marginal, log of 1 + expected toxic words.
    document: np.ndarray


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", rows_per_class: int = 4_000) -> ToxicityModel:
    """Train on at most `rows_per_class` documents of each label; without toxic documents every score is near 0.

    One task reads this sample and trains; only the weights that it set come back.
    """
    rows = labelled_sample(docs, labels, label, rows_per_class)
    order = F.xxhash64("text", "label")

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, toxic = [], []
        for batch in batches:
            toxic += batch["label"].to_pylist()
            for _, part in slices(batch["text"]):
                found, words = _features(part)
                features += [found[:, a:b] for a, b in zip(words.bounds[:-1], words.bounds[1:], strict=True)]
        model = _train(features, np.array(toxic, bool))
        places = np.flatnonzero(model.weights)
        others = np.concatenate([model.moves.ravel(), model.first, model.document])
        yield pa.RecordBatch.from_pylist([{"places": places, "weights": model.weights[places], "others": others}], _FITTED)

    sample = rows.select("text", "label").repartition(1).sortWithinPartitions(order, "text")
    fitted = sample.mapInArrow(train, "places array<long>, weights array<float>, others array<double>").toArrow()
    if not fitted.num_rows:
        return _train([], np.empty(0, bool))
    places, values, others = (fitted[c].combine_chunks().flatten().to_numpy() for c in fitted.column_names)
    weights = np.zeros(1 << TABLE_BITS, np.float32)
    weights[places] = values
    return ToxicityModel(weights, others[:4].reshape(2, 2), others[4:6], others[6:])


def _train(features: list[np.ndarray], toxic: np.ndarray) -> ToxicityModel:
    model = _fit_chain(features, toxic, _telling_features(features, toxic))
    evidence = [_evidence(_marginals(model, flat, bounds), bounds) for _, flat, bounds in _batches(features, np.arange(len(features)))]
    return model._replace(document=_fit_logistic(np.concatenate(evidence or [np.empty((0, 3))]), toxic))


def toxic_spans(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of `docs`: id, score (0 to 1) and toxic_at, where toxic words start in the UTF-8 text.

    Null text counts as empty; a text without words gets the score of a text without toxic words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch["text"]):
                features, words = _features(part)
                marginals = _marginals(shared.value, features, words.bounds)
                score = _scores(shared.value, marginals, words.bounds)
                spans = np.flatnonzero(marginals >= 0.5)
                places = pa.array(np.searchsorted(spans, words.bounds), pa.int32())
                lists = pa.ListArray.from_arrays(places, pa.array(words.starts[spans], pa.int64()))
                yield pa.RecordBatch.from_arrays([batch["id"].slice(start, len(part)), pa.array(score), lists], ["id", "score", "toxic_at"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, score double, toxic_at array<long>"
    return rows.mapInArrow(tag, schema).withColumnRenamed("id", id_col)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores less than 0.5, whatever their id.

    Each task passes on the rows it accepts, so no text is shuffled however many are toxic.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch[text_col]):
                features, words = _features(part)
                score = _scores(shared.value, _marginals(shared.value, features, words.bounds), words.bounds)
                yield batch.slice(start, len(part)).filter(pa.array(score < 0.5))

    return docs.mapInArrow(accept, docs.schema)


def _scores(model: ToxicityModel, marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _logistic(_evidence(marginals, bounds) @ model.document)


def _features(texts: pa.Array):
    words = hash_words(texts, PREFIX_BYTES)
    hashes = np.stack([words.hashes, *(p + np.uint64(k) for k, p in enumerate(words.prefixes, 1))])
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int32), words


def _telling_features(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features that mark toxic documents, each explaining enough documents that the ones before don't."""
    sets = [np.unique(f) for f in features]
    harmless = np.bincount(np.concatenate([s for s, t in zip(sets, toxic, strict=True) if not t] or [np.empty(0, np.int32)]), minlength=1 << TABLE_BITS)
    open_sets = [s for s, t in zip(sets, toxic, strict=True) if t]
    share = max(1, len(sets) - len(open_sets)) / max(1, len(open_sets))
    found: list[int] = []
    while open_sets:
        support = np.bincount(np.concatenate(open_sets), minlength=1 << TABLE_BITS)
        support[harmless > MOST_HARMLESS * share * support] = 0
        best = int(support.argmax())
        if support[best] < LEAST_SUPPORT:
            break
        found.append(best)
        open_sets = [s for s in open_sets if s[min(np.searchsorted(s, best), len(s) - 1)] != best] if support[best] else []
        open_sets = [s for s in open_sets if len(s)]
    return np.array(found, np.int64)


def _batches(features: list[np.ndarray], order: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which documents, their words end to end, and where each document starts and ends in them."""
    for start in range(0, len(order), BATCH):
        part = order[start : start + BATCH]
        yield part, np.concatenate([features[i] for i in part], axis=1), np.cumsum([0, *(features[i].shape[1] for i in part)])


def _steps(model: ToxicityModel, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Potentials of (state before, state) at each word; the first word of a text ignores the state before."""
    emission = np.exp(np.clip(model.weights[features].sum(axis=0), -30, 30))
    steps = np.empty((features.shape[1], 2, 2))
    steps[:] = np.exp(model.moves)
    steps[bounds[:-1][np.diff(bounds) > 0]] = np.exp(model.first)
    steps[:, :, 1] *= emission[:, None]
    return steps / steps.max(axis=(1, 2), keepdims=True)


def _run(steps: np.ndarray) -> np.ndarray:
    """State shares after each step of a long chain, computed in about 3 * sqrt(length) array operations.

    The chain is cut into equal parts that advance side by side: once to find what each part does to any state
    before it, and once more from the right state.
    """
    count, length = len(steps), int(np.ceil(np.sqrt(max(1, len(steps)))))
    parts = np.tile(np.eye(2), (length * length, 1, 1))
    parts[:count] = steps
    parts = parts.reshape(length, length, 2, 2).transpose(1, 2, 3, 0).copy()
    effect = np.zeros((2, 2, length))
    effect[0, 0] = effect[1, 1] = 1
    for m in parts:
        effect = effect[:, 0, None] * m[0] + effect[:, 1, None] * m[1]
        effect /= effect.max(axis=(0, 1))
    state = np.empty((2, length))
    at = np.full(2, 0.5)
    for k in range(length):
        state[:, k] = at
        at = at @ effect[:, :, k]
        at /= at.sum()
    out = np.empty((length, 2, length))
    for i, m in enumerate(parts):
        state = state[0] * m[0] + state[1] * m[1]
        state /= state.sum(axis=0)
        out[i] = state
    return out.transpose(2, 0, 1).reshape(-1, 2)[:count]


def _messages(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward messages at each word."""
    after = _run(np.concatenate([np.eye(2)[None], steps[:0:-1].transpose(0, 2, 1)]))[::-1] if len(steps) else np.empty((0, 2))
    return _run(steps), after


def _marginals(model: ToxicityModel, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    before, after = _messages(_steps(model, features, bounds))
    both = before * after
    return both[:, 1] / both.sum(axis=1)


def _fit_chain(features: list[np.ndarray], toxic: np.ndarray, signs: np.ndarray) -> ToxicityModel:
    """Gradient ascent on the likelihood of the word labels, with steps scaled by past gradients.

    Every pass takes all documents, in batches drawn anew.
    """
    model = ToxicityModel(np.zeros(1 << TABLE_BITS), np.array([[0.0, -3.0], [0.0, -3.0]]), np.array([0.0, -3.0]), np.zeros(3))
    telling = np.zeros(1 << TABLE_BITS, bool)
    telling[signs] = True
    past, past_moves = np.full(1 << TABLE_BITS, 1e-6), np.full((2, 2), 1e-6)
    draw, share = np.random.default_rng(0), BATCH / max(BATCH, len(features))
    place = np.zeros(1 << TABLE_BITS, np.int32)
    for _ in range(max(PASSES, int(np.ceil(STEPS * share)))):
        for documents, flat, bounds in _batches(features, draw.permutation(len(features))):
            if not flat.size:
                continue
            present = np.zeros(1 << TABLE_BITS, bool)
            present[flat] = True
            used = np.flatnonzero(present)
            place[used] = np.arange(len(used))
            truth = telling[flat].any(axis=0) & np.repeat(toxic[documents], np.diff(bounds))
            starts = np.zeros(flat.shape[1], bool)
            starts[bounds[:-1][np.diff(bounds) > 0]] = True
            inner = np.flatnonzero(~starts)
            steps = _steps(model, flat, bounds)
            before, after = _messages(steps)
            both = before * after
            error = truth - both[:, 1] / both.sum(axis=1)
            gradient = sum(np.bincount(place[row], error, len(used)) for row in flat) - 0.01 * share * model.weights[used]
            past[used] += gradient**2
            model.weights[used] += 0.5 * gradient / np.sqrt(past[used])
            pairs = before[inner - 1][:, :, None] * steps[inner] * after[inner][:, None, :]
            expected = (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            seen = np.bincount(2 * truth[inner - 1] + truth[inner], minlength=4).reshape(2, 2)
            move = seen - expected - 0.1 * share * model.moves
            past_moves += move**2
            model.moves[:] += 0.1 * move / np.sqrt(past_moves)
    return model._replace(weights=model.weights.astype(np.float32))


def _evidence(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """What the document score weighs, for each text."""
    largest, total = np.zeros(len(bounds) - 1), np.zeros(len(bounds) - 1)
    full = np.diff(bounds) > 0
    if full.any():
        largest[full] = np.maximum.reduceat(marginals, bounds[:-1][full])
        total[full] = np.add.reduceat(np.where(marginals > 0.05, marginals, 0), bounds[:-1][full])
    largest = np.clip(largest, 1e-3, 1 - 1e-3)
    return np.stack([np.ones(len(largest)), np.log(largest / (1 - largest)), np.log1p(total)], axis=1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Newton's method with a small ridge."""
    weights = np.zeros(x.shape[1])
    if not y.any():
        return np.array([-5.0, 0.0, 0.0])
    for _ in range(25):
        p = _logistic(x @ weights)
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curvature, x.T @ (y - p) - 0.1 * weights)
    return weights
