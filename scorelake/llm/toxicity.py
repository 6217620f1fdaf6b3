"""Toxicity scores by a small recurrent network, trained here in numpy.

A text is read in windows of words that overlap by half. Every word is the sum of a vector of its own and the
mean of its character sequences' vectors, both looked up by hash.
Gated recurrent units read each window in
both directions, attention weighs what they remember at each word, and the window's score follows. The most
toxic window decides on the text, by a curve fitted to labelled texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scorelake.llm.common import stored
from scorelake.llm.wordhash import numbered_words, text_batches

#: Words of a window, and words between the starts of two.
WINDOW, STEP = 32, 16
#: Size of a word's vector, and of what the units of one direction remember.
WIDTH, UNITS = 16, 12
#: Bits of a hash, the lengths in bytes of character sequences, and the training windows that must hold a word
#: or sequence before it has a vector: what is rarer would only be learned by heart.
HASH_BITS, SEQUENCES, SEEN = 20, (3, 4, 5, 7), 25
#: The most labelled texts, and windows of each label, that training reads.
TRAINING_TEXTS, TRAINING_WINDOWS = 20_000, 12_000
#: False alarms that are as bad as one toxic text missed.
MISSED = 3.0
#: Windows that are scored together.
TOGETHER = 2048
#: A-Z as a-z; white space and ASCII marks lie between words.
BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))

Weights = dict[str, np.ndarray]


# ---- inputs --------------------------------------------------------------------------------
def _sequences(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed character sequences of words set in ``<>``, one word after the other, and how many each has."""
    lengths = np.diff(np.frombuffer(words.buffers()[1], dtype="<i8")[words.offset : words.offset + len(words) + 1]) + 2
    text = np.frombuffer(b"<" + b"><".join(words.to_pylist()) + b">" + bytes(8), dtype=np.uint8).astype(np.uint64)
    starts, word = np.cumsum(lengths) - lengths, np.repeat(np.arange(len(words)), lengths)
    left = (starts + lengths)[word] - np.arange(len(word))  # bytes from here to the word's end
    rows, owners, rolled, size = [], [], np.zeros(len(word), dtype=np.uint64), 0
    for n in SEQUENCES:
        while size < n:
            rolled = rolled * np.uint64(0x100000001B3) + text[size : size + len(word)] + np.uint64(1)
            size += 1
        fits = (left >= n) | ((size == SEQUENCES[0]) & (left == lengths[word]))  # every word has one at least
        rows.append(((rolled[fits] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)).astype(np.int64))
        owners.append(word[fits])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(rows)[order], np.bincount(owner, minlength=len(words))


@dataclass
class Inputs:
    """Distinct words, as hashes of them and of their sequences, and windows of them, filled up with ``-1``."""

    word: np.ndarray
    sequences: np.ndarray
    counts: np.ndarray
    windows: np.ndarray
    text: np.ndarray


def inputs(texts: list[bytes]) -> Inputs:
    """All windows of the texts. One without words has a window without words."""
    ids, text, _, distinct, hashes = numbered_words(texts, BYTES)
    sizes = np.bincount(text, minlength=len(texts))
    many = np.maximum(-(-(sizes - WINDOW) // STEP), 0) + 1
    of = np.repeat(np.arange(len(texts)), many)
    start = (np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)) * STEP
    at = start[:, None] + np.arange(WINDOW)
    first = (np.cumsum(sizes) - sizes)[of][:, None]
    windows = np.where(at < sizes[of][:, None], np.append(ids, -1)[np.minimum(first + at, len(ids))], -1)
    rows, counts = _sequences(distinct) if len(distinct) else (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))
    return Inputs((hashes >> np.uint64(64 - HASH_BITS)).astype(np.int64), rows, counts, windows, of)


def _word_vectors(weights: Weights, words: Inputs) -> np.ndarray:
    """A vector for each distinct word, and zeros behind them."""
    out = np.zeros((len(words.word) + 1, WIDTH), dtype=np.float32)
    if len(words.word):
        starts = np.cumsum(words.counts) - words.counts
        for a in range(0, len(starts), 1 << 14):  # some words at a time, for their many sequences
            b = min(a + (1 << 14), len(starts))
            end = starts[b] if b < len(starts) else len(words.sequences)
            found = weights["sequences"][weights["sequence_rows"][words.sequences[starts[a] : end]]]
            out[a:b] = np.add.reduceat(found, starts[a:b] - starts[a]) / words.counts[a:b, None]
        out[:-1] += weights["words"][weights["word_rows"][words.word]]
    return out


# ---- the network ---------------------------------------------------------------------------
def _rows_of(hashes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, int]:
    """A row for each hash that is frequent, 0 for others, and the number of rows."""
    frequent = np.flatnonzero(np.bincount(hashes, times, 1 << HASH_BITS) >= SEEN)
    rows = np.zeros(1 << HASH_BITS, dtype=np.int32)
    rows[frequent] = np.arange(1, len(frequent) + 1)
    return rows, len(frequent) + 1


def new_weights(words: Inputs, seed: int = 5) -> Weights:
    random = np.random.default_rng(seed)
    draw = lambda *shape: (random.normal(size=shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
    windows = np.sort(words.windows, axis=1)
    windows[:, 1:][windows[:, 1:] == windows[:, :-1]] = -1  # a word counts once in a window
    times = np.bincount(windows.ravel() + 1, minlength=len(words.word) + 1)[1:]
    word_rows, n_words = _rows_of(words.word, times)
    sequence_rows, n_sequences = _rows_of(words.sequences, np.repeat(times, words.counts))
    return {
        "word_rows": word_rows,
        "sequence_rows": sequence_rows,
        "words": np.zeros((n_words, WIDTH), dtype=np.float32),
        "sequences": np.concatenate((np.zeros((1, WIDTH)), random.normal(size=(n_sequences - 1, WIDTH)) * 0.1)).astype(np.float32),
        "input": draw(2, WIDTH, 3 * UNITS),
        "offset": np.zeros((2, 1, 3 * UNITS), dtype=np.float32),
        "memory": draw(2, UNITS, 3 * UNITS),
        "attention": draw(2 * UNITS) * np.float32(0.1),
        "output": draw(2 * UNITS) * np.float32(0.3),
        "bias": np.zeros(1, dtype=np.float32),
    }


def _gate(x: np.ndarray) -> np.ndarray:
    x *= np.float32(0.5)
    np.tanh(x, out=x)
    x += np.float32(1)
    x *= np.float32(0.5)
    return x


def _read(weights: Weights, vectors: np.ndarray, windows: np.ndarray, trace: list | None = None) -> tuple[np.ndarray, ...]:
    """The logit of each window, its attention, and what both directions remember at each word."""
    n, k = len(windows), UNITS
    own = vectors @ weights["input"] + weights["offset"]  # for each direction and distinct word
    states = np.zeros((WINDOW, n, 2 * k), dtype=np.float32)
    h = np.zeros((2, n, k), dtype=np.float32)
    inside = windows >= 0
    for i in range(WINDOW):
        places = (i, WINDOW - 1 - i)
        x = np.stack([own[d][windows[:, p]] for d, p in enumerate(places)])
        there = np.stack([inside[:, p] for p in places])[:, :, None]
        u = h @ weights["memory"]
        gates = _gate(x[:, :, : 2 * k] + u[:, :, : 2 * k])
        r, z = gates[:, :, :k], np.where(there, gates[:, :, k:], np.float32(1))  # nothing changes behind the last word
        new = np.tanh(x[:, :, 2 * k :] + r * u[:, :, 2 * k :])
        if trace is not None:
            trace.append((h, u[:, :, 2 * k :], r, z, new, there))
        h = new + z * (h - new)
        states[places[0], :, :k], states[places[1], :, k:] = h[0], h[1]
    weight = np.where(inside.T, states @ weights["attention"], np.float32(-1e9))
    weight = np.exp(weight - weight.max(axis=0))
    weight *= inside.T
    weight /= np.maximum(weight.sum(axis=0), np.float32(1e-9))
    pooled = np.einsum("tn,tnk->nk", weight, states)
    return pooled @ weights["output"] + weights["bias"], weight, states, pooled


def _add_rows(to: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Add each value to its row, also where rows repeat."""
    if len(rows):
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order], prepend=-2))
        to[rows[order][first]] += np.add.reduceat(values[order], first)


def _gradients(weights: Weights, words: Inputs, labels: np.ndarray, emphasis: np.ndarray) -> tuple[Weights, float]:
    """The gradient of the mean logistic loss over the windows, by walking back through the words, and the loss."""
    k, trace, windows = UNITS, [], words.windows
    vectors = _word_vectors(weights, words)
    logits, weight, states, pooled = _read(weights, vectors, windows, trace)
    chance = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
    error = ((chance - labels) * emphasis / len(labels)).astype(np.float32)
    out = {"output": error @ pooled, "bias": error.sum(keepdims=True)}
    to_pooled = error[:, None] * weights["output"]
    to_weight = np.einsum("nk,tnk->tn", to_pooled, states)
    to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
    out["attention"] = np.einsum("tn,tnk->k", to_score, states)
    to_states = weight[:, :, None] * to_pooled + to_score[:, :, None] * weights["attention"]
    to_own, memory = np.zeros((2, len(vectors), 3 * k), dtype=np.float32), np.zeros_like(weights["memory"])
    back = np.zeros((2, len(windows), k), dtype=np.float32)
    steps = []
    for i in range(WINDOW - 1, -1, -1):
        places = (i, WINDOW - 1 - i)
        before, u, r, z, new, there = trace[i]
        back = back + np.stack([to_states[places[0], :, :k], to_states[places[1], :, k:]])
        to_new = back * (1 - z) * (1 - new**2)
        to_z = np.where(there, back * (before - new) * z * (1 - z), np.float32(0))
        to_r = to_new * u * r * (1 - r)
        to_u = np.concatenate((to_r, to_z, to_new * r), axis=2)
        memory += before.transpose(0, 2, 1) @ to_u
        steps.append((places, np.concatenate((to_r, to_z, to_new), axis=2)))
        back = back * z + to_u @ weights["memory"].transpose(0, 2, 1)
    for d in range(2):  # add up what every word's places ask of its vector
        word = np.concatenate([windows[:, places[d]] for places, _ in steps])
        _add_rows(to_own[d], word, np.concatenate([step[d] for _, step in steps]))
    to_own[:, -1] = 0
    out["memory"], out["offset"] = memory, to_own.sum(axis=1, keepdims=True)
    out["input"] = vectors.T @ to_own
    to_vector = (to_own @ weights["input"].transpose(0, 2, 1)).sum(axis=0)[:-1]
    out["words"], out["sequences"] = np.zeros_like(weights["words"]), np.zeros_like(weights["sequences"])
    _add_rows(out["words"], weights["word_rows"][words.word], to_vector)
    _add_rows(out["sequences"], weights["sequence_rows"][words.sequences], np.repeat(to_vector / words.counts[:, None], words.counts, axis=0))
    out["words"][0] = out["sequences"][0] = 0  # rare ones
    loss = np.mean(emphasis * (np.logaddexp(0, logits) - labels * logits))
    return out, float(loss)


def _chosen(words: Inputs, rows: np.ndarray) -> Inputs:
    """Some of the windows, with only the words in them."""
    used, windows = np.unique(words.windows[rows], return_inverse=True)
    windows = windows.reshape(len(rows), WINDOW)
    if len(used) and used[0] == -1:
        used, windows = used[1:], windows - 1
    starts = np.cumsum(words.counts) - words.counts
    counts = words.counts[used]
    at = np.repeat(starts[used] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return Inputs(words.word[used], words.sequences[at], counts, windows, words.text[rows])


def logits(weights: Weights, words: Inputs) -> np.ndarray:
    """The score of every window in log odds."""
    vectors = _word_vectors(weights, words)
    parts = [_read(weights, vectors, words.windows[i : i + TOGETHER])[0] for i in range(0, len(words.windows), TOGETHER)]
    return np.concatenate(parts) if parts else np.empty(0, dtype=np.float32)


def train(words: Inputs, labels: np.ndarray, rounds: int = 5, batch: int = 256, rate: float = 0.01, decay: float = 1.0, seed: int = 5) -> Weights:
    """Learn from windows that bear the labels of their texts.

    A toxic text has harmless windows too. So each round but the first leaves out those windows of toxic texts
    that look harmless by then.
    """
    weights, random = new_weights(words, seed), np.random.default_rng(seed)
    first, second = ({name: np.zeros_like(w) for name, w in weights.items()} for _ in range(2))
    rows, step = np.arange(len(labels)), 0
    for turn in range(rounds):
        if turn:
            rows = np.flatnonzero((labels == 0) | (logits(weights, words) > 0))
        share = max(labels[rows].mean(), 1e-6) if len(rows) else 0.5
        for some in np.array_split(random.permutation(rows), max(len(rows) // batch, 1)):
            if not len(some):
                continue
            step += 1
            emphasis = np.where(labels[some] == 1, 0.5 / share, 0.5 / max(1 - share, 1e-6))
            for name, g in _gradients(weights, _chosen(words, some), labels[some], emphasis)[0].items():
                first[name] += (g - first[name]) * np.float32(0.1)
                second[name] += (g * g - second[name]) * np.float32(0.01)
                scale = rate * (1 - turn / rounds) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
                weights[name] -= np.float32(scale) * (first[name] / (np.sqrt(second[name]) + np.float32(1e-7)) + np.float32(decay) * weights[name])
    return weights


# ---- texts ---------------------------------------------------------------------------------
@dataclass(frozen=True)
class ToxicityModel:
    """The network, and the curve from a text's most toxic window to its chance of being toxic."""

    weights: Weights
    slope: float = 1.0
    offset: float = 0.0


def _worst_windows(docs: DataFrame, weights: Weights, into: str) -> DataFrame:
    """Every row with the log odds of its most toxic window."""
    text_at, shared = docs.columns.index("text"), docs.sparkSession.sparkContext.broadcast(weights)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.DoubleType())])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            worst = []
            for texts in text_batches(batch.column(text_at).cast(pa.binary()).to_pylist()):
                words = inputs(texts)
                found = np.full(len(texts), -np.inf)
                np.maximum.at(found, words.text, logits(shared.value, words))
                worst.append(found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(worst) if worst else [], pa.float64())], names)

    return docs.mapInArrow(run, schema)


def _curve(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve that fits best, by Newton's method.

    Labels count as slightly uncertain, or the curve would have no end of slope where they are separable. A
    toxic text that is missed weighs as much as ``MISSED`` false alarms.
    """
    weight = np.where(labels == 1, MISSED, 1.0)
    labels = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    x, beta = np.stack((values, np.ones(len(values))), axis=1), np.zeros(2)
    loss = lambda beta: np.sum(weight * (np.logaddexp(0, x @ beta) - labels * (x @ beta))) + 5e-4 * beta @ beta
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -700, 700)))
        step = np.linalg.solve((x.T * (weight * p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (weight * (p - labels)) + 1e-3 * beta)
        while loss(beta - step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta - step
        if np.abs(step).max() < 1e-9:
            break
    return max(float(beta[0]), 1e-3), float(beta[1])


def fit(docs: DataFrame, labels: DataFrame, texts: int = TRAINING_TEXTS, windows: int = TRAINING_WINDOWS) -> ToxicityModel:
    """Learn ``labels.toxic`` (1 toxic, 0 not) from the labelled texts of ``docs``.

    At most ``texts`` labels are used, those whose ids have the smallest hashes, and ``windows`` windows of each
    label. Rows without an id or a label are left out. A fifth of the texts is kept for the curve. With labels of
    one kind, or none, all texts score alike.
    """
    chosen = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(texts).withColumn("kept", F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0)
    known = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "kept", "text"))
    counts = {(r["kept"], r["label"]): r["count"] for r in known.groupBy("kept", "label").count().collect()}
    toxic, n = (sum(c for (_, label), c in counts.items() if label in of) for of in ((1,), (0, 1)))
    if toxic in (0, n):
        return ToxicityModel(new_weights(inputs([])) | {"output": np.zeros(2 * UNITS, dtype=np.float32)}, 1.0, 0.0 if not n else 5.0 if toxic else -5.0)
    apart = len(counts) == 4  # both labels on both sides

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist(), strict=True):
                words = (text or b"").translate(BYTES).split()
                pieces = [b" ".join(words[i : i + WINDOW]) for i in range(0, max(len(words) - WINDOW + STEP, 1), STEP)]
                pieces = [p for p in pieces if len(p) < 1024]  # bounds what one task learns from
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(pieces), pa.int32()), pa.array(pieces, pa.binary())], ["label", "piece"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, pa.schema([("label", pa.int32()), ("piece", pa.binary())]))
        weights = train(inputs(rows["piece"].to_pylist()), rows["label"].to_numpy().astype(np.float32))
        yield pa.RecordBatch.from_pydict({"weights": [pickle.dumps(weights)]})

    pieces = stored(known.filter(~F.col("kept") | F.lit(not apart)).select("label", "text").mapInArrow(cut, "label int, piece binary"))
    some = [pieces.filter(F.col("label") == label).orderBy(F.xxhash64("piece"), "piece").limit(windows) for label in (0, 1)]
    weights = pickle.loads(some[0].union(some[1]).coalesce(1).sortWithinPartitions("label", "piece").mapInArrow(learn, "weights binary").first()[0])
    worst = _worst_windows(known.filter(F.col("kept") | F.lit(not apart)), weights, "worst").select("label", "worst").collect()
    values = np.array([tuple(r) for r in worst])
    return ToxicityModel(weights, *_curve(values[:, 1], values[:, 0]))


def with_scores(docs: DataFrame, model: ToxicityModel, into: str = "score") -> DataFrame:
    """Every row with the chance from 0 to 1 that its text is toxic. Null and empty texts have no words.

    ``into`` must not name a column of ``docs``.
    """
    if into.lower() in {c.lower() for c in docs.columns}:
        raise ValueError(f"{into} is a column already")
    worst = _worst_windows(docs, model.weights, into)
    return worst.withColumn(into, 1 / (1 + F.exp(-(F.col(into) * model.slope + model.offset))))
