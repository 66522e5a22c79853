"""Toxicity of whole documents from a small recurrent network.

A gated recurrent network reads windows of words in both directions, an
attention layer pools its states, and the pooled state gives a score for the
window.  A word enters as the sum of a word vector (words known from training
only) and the mean vector of its character trigrams, so new spellings of known
stems still count.  Windows overlap and cover the whole document; a logistic
layer turns the document's highest and mean window scores into its own.

The network is trained in numpy on the whole texts of a bounded sample of
labelled documents: at most `SAMPLE` by label, none longer than `SAMPLE_BYTES`.
A window of a toxic document need not be toxic itself, so after the first pass
only its highest-scoring windows count as such.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import kernels as K
from reviewlake.llm.marks import LAST_ID, keyed_texts, without

SAMPLE = {1: 700, 0: 1400}
SAMPLE_BYTES = 1 << 18
SPAN, STEP = 48, 36
STRETCH = 3 << 19
SIZE, STATE = 16, 8
TRIGRAMS = 1 << 14
KNOWN_FROM = 5
SPLIT = K._separators(c for c in range(128) if not chr(c).isalnum())
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def read_words(data: np.ndarray, bounds: np.ndarray):
    """Distinct words of some texts: hashes, trigram numbers, first trigram of
    each word; then the distinct word at every place and the texts' bounds."""
    data = LOWER[data]
    starts, ends, first = K.word_spans(data, bounds, SPLIT)
    hashes, example, place = np.unique(K.run_hashes(data, starts, ends), return_index=True, return_inverse=True)
    starts, sizes = starts[example], (ends - starts)[example]
    begin = np.cumsum(sizes) - sizes
    inner = np.arange(sizes.sum()) - np.repeat(begin, sizes)
    at = np.repeat(starts, sizes) + inner
    letter = data[at].astype(np.uint32)
    before = np.where(inner > 0, data[at - 1], 1).astype(np.uint32)
    after = np.where(inner + 1 < np.repeat(sizes, sizes), data[np.minimum(at + 1, len(data) - 1)], 2).astype(np.uint32)
    code = (before << 16 | letter << 8 | after) * np.uint32(0x9E3779B1)
    return hashes, code >> np.uint32(18), begin, place, first


def windows(first: np.ndarray, pad: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over all words of every text (one empty window for
    a text without words), and the text of each."""
    n = np.diff(first)
    count = np.maximum(-(-(n - SPAN) // STEP), 0) + 1
    text = np.repeat(np.arange(len(n)), count)
    start = (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * STEP
    at = first[:-1][text][:, None] + start[:, None] + np.arange(SPAN)
    inside = at < first[1:][text][:, None]
    return np.where(inside, np.append(place, pad)[np.where(inside, at, len(place))], pad), text


def _word_vectors(model: dict, hashes, codes, begin) -> tuple[np.ndarray, np.ndarray]:
    """Vector of every distinct word (a last row of zeros pads), and its row
    in the table of known words (0: unknown)."""
    known = model["known"]
    row = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    row = np.where(known[row] == hashes, row + 1, 0)
    out = model["word"][row]
    if len(begin):
        count = np.diff(np.append(begin, len(codes)))[:, None]
        out = out + np.add.reduceat(model["chars"][codes], begin) / count.astype(np.float32)
    return np.vstack([out, np.zeros((1, SIZE), np.float32)]).astype(np.float32), row


def _sigmoid(x):
    x = np.tanh(0.5 * x)
    x *= 0.5
    x += 0.5
    return x


def _read(model: dict, way: str, vectors: np.ndarray, at: np.ndarray, keep: list | None = None) -> np.ndarray:
    """States (STATE, SPAN, windows) of one direction."""
    table = (vectors @ model["in" + way] + model["bias" + way]).astype(np.float32)
    again = model["again" + way].T.astype(np.float32)
    real = (at != len(vectors) - 1).T.astype(np.float32)
    h = np.zeros((STATE, len(at)), np.float32)
    out = np.zeros((STATE, SPAN, len(at)), np.float32)
    for t in range(SPAN) if way == "_on" else range(SPAN - 1, -1, -1):
        x, g = np.ascontiguousarray(np.take(table, at[:, t], axis=0).T), again @ h
        gates = _sigmoid(x[: 2 * STATE] + g[: 2 * STATE])
        update, reset = gates[:STATE] * real[t], gates[STATE:]
        new = np.tanh(x[2 * STATE:] + reset * g[2 * STATE:])
        if keep is not None:
            keep.append((t, h, update, gates[:STATE], reset, new.copy(), g[2 * STATE:], real[t]))
        new -= h
        new *= update
        h = np.add(h, new, out=out[:, t])
    return out


def _pool(model: dict, states: np.ndarray, at: np.ndarray, pad: int):
    """Attention weights, pooled states and score of every window."""
    weight = (model["look"].astype(np.float32) @ states.reshape(len(states), -1)).reshape(states.shape[1:])
    weight = np.where(at.T != pad, weight, np.float32(-30))
    weight = np.exp(weight - weight.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tb,stb->sb", weight, states)
    return weight, pooled, model["out"].astype(np.float32) @ pooled + np.float32(model["base"][0])


def window_scores(model: dict, vectors: np.ndarray, at: np.ndarray, batch: int = 2048) -> np.ndarray:
    scores = [np.zeros(0, np.float32)]
    for k in range(0, len(at), batch):
        part = at[k : k + batch]
        states = np.concatenate([_read(model, w, vectors, part) for w in ("_on", "_back")])
        scores.append(_pool(model, states, part, len(vectors) - 1)[2])
    return np.concatenate(scores)


def _gradients(model: dict, vectors: np.ndarray, at: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
    """Gradients of the mean log loss by parameter, and by word vector."""
    pad, kept = len(vectors) - 1, {"_on": [], "_back": []}
    states = np.concatenate([_read(model, w, vectors, at, kept[w]) for w in kept])
    weight, pooled, score = _pool(model, states, at, pad)
    d = (_sigmoid(score) - labels) / len(labels)
    grad = {"out": pooled @ d, "base": np.array([d.sum()])}
    d_pooled = model["out"][:, None] * d
    d_weight = np.einsum("sb,stb->tb", d_pooled, states)
    d_weight = weight * (d_weight - (weight * d_weight).sum(0))
    grad["look"] = np.einsum("tb,stb->s", d_weight, states)
    d_states = d_pooled[:, None] * weight + model["look"][:, None, None] * d_weight
    d_vectors = np.zeros_like(vectors, np.float64)
    for side, way in enumerate(kept):
        own = d_states[side * STATE : (side + 1) * STATE]
        again = model["again" + way]
        d_again, d_h = np.zeros_like(again), np.zeros((STATE, len(at)))
        d_x = np.zeros((3 * STATE, SPAN, len(at)))
        for t, h, update, gate, reset, new, g, real in reversed(kept[way]):
            d_h = d_h + own[:, t]
            d_new = d_h * update * (1 - new**2)
            d_gate = d_h * (new - h) * real * gate * (1 - gate)
            d_reset = d_new * g * reset * (1 - reset)
            d_x[:, t] = np.concatenate([d_gate, d_reset, d_new])
            d_g = np.concatenate([d_gate, d_reset, d_new * reset])
            d_again += h @ d_g.T
            d_h = d_h * (1 - update) + again @ d_g
        grad["again" + way], grad["bias" + way] = d_again, d_x.sum((1, 2))
        flat = at.T.ravel()
        by_word = np.stack([np.bincount(flat, row.ravel(), len(vectors)) for row in d_x], 1)
        grad["in" + way] = vectors.T @ by_word
        d_vectors += by_word @ model["in" + way].T
    return grad, d_vectors[:-1]


def train(texts: list[str], toxic: np.ndarray, passes: int = 4, batch: int = 128, rate: float = 0.01) -> dict:
    """Fit the network on three quarters of the documents, then the layer that
    scores whole documents on the others, whose windows it has not seen.  With
    40 documents or fewer there are none to spare, and both learn from all."""
    rng = np.random.default_rng(7)
    apart = np.arange(len(texts)) % 4 == 3 if len(texts) > 40 else np.zeros(len(texts), bool)
    every, labels_of_all = texts, toxic
    texts, toxic = [t for t, a in zip(texts, apart) if not a], toxic[~apart]
    data, bounds = K.text_buffer(pa.array(texts, pa.string()))
    hashes, codes, begin, place, first = read_words(data, bounds)
    at, text = windows(first, len(hashes), place)

    spread = np.unique(np.stack([np.repeat(np.arange(len(texts)), np.diff(first)), place]), axis=1)[1]
    known = hashes[np.bincount(spread, minlength=len(hashes)) >= KNOWN_FROM]
    known = known if len(known) else np.zeros(1, np.uint64)
    model = {"word": np.zeros((len(known) + 1, SIZE)), "chars": rng.normal(0, 0.3, (TRIGRAMS, SIZE)),
             "look": np.zeros(2 * STATE), "out": rng.normal(0, 0.3, 2 * STATE), "base": np.zeros(1)}
    for way in ("_on", "_back"):
        model |= {"in" + way: rng.normal(0, 0.3, (SIZE, 3 * STATE)), "again" + way: rng.normal(0, 0.3, (STATE, 3 * STATE)),
                  "bias" + way: np.zeros(3 * STATE)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in model.items()}
    model["known"] = known
    trigram_ends = np.append(begin, len(codes))
    counts = np.diff(trigram_ends)
    step = 0
    for turn in range(passes):
        labels = toxic[text].astype(float)
        chosen = np.arange(len(at))
        if turn:
            vectors, _ = _word_vectors(model, hashes, codes, begin)
            scores = window_scores(model, vectors, at)
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, text, scores)
            chosen = chosen[(labels == 0) | (scores >= np.minimum(best[text], 0.0))]
        for part in np.array_split(rng.permutation(chosen), max(1, len(chosen) // batch)):
            words, local = np.unique(at[part], return_inverse=True)
            words = words[words < len(hashes)]
            local = np.where(at[part] < len(hashes), local.reshape(at[part].shape), len(words))
            size = counts[words]
            begins = np.cumsum(size) - size
            code = codes[np.repeat(begin[words] - begins, size) + np.arange(size.sum())]
            vectors, row = _word_vectors(model, hashes[words], code, begins)
            grad, d_words = _gradients(model, vectors, local, labels[part])
            per_code = np.repeat(d_words / size[:, None], size, axis=0)
            grad["word"] = np.stack([np.bincount(row, d, len(known) + 1) for d in d_words.T], 1)
            grad["word"][0] = 0
            grad["chars"] = np.stack([np.bincount(code, d, TRIGRAMS) for d in per_code.T], 1)
            step += 1
            for k, g in grad.items():
                m, v = moments[k]
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                model[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)

    apart = apart if apart.any() else ~apart
    unseen = pa.array([t for t, a in zip(every, apart) if a], pa.string())
    features = np.concatenate([f for _, f, _ in read_documents(model, unseen)])
    model["document"] = _logistic(features, labels_of_all[apart])
    return {k: v.astype(np.float32) if v.dtype == float else v for k, v in model.items()}


def read_documents(model: dict, column: pa.Array):
    """Per stretch of a text column: first row, features and window count of each text."""
    for row, data, bounds in K.chunks(*K.text_buffer(column), STRETCH):
        hashes, codes, begin, place, first = read_words(data, bounds)
        vectors, _ = _word_vectors(model, hashes, codes, begin)
        at, text = windows(first, len(hashes), place)
        n = len(bounds) - 1
        yield row, _document_features(window_scores(model, vectors, at), text, n), np.bincount(text, minlength=n)


def _document_features(scores: np.ndarray, text: np.ndarray, n: int) -> np.ndarray:
    """Constant, highest score, and mean probability of each text's windows on a log scale."""
    best = np.full(n, -np.inf)
    np.maximum.at(best, text, scores)
    mean = np.bincount(text, _sigmoid(scores), n) / np.maximum(np.bincount(text, minlength=n), 1)
    mean = np.clip(mean, 1e-4, 1 - 1e-4)
    return np.stack([np.ones(n), np.clip(best, -9, 9), np.log(mean / (1 - mean))], 1)


def _logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Newton steps for a logistic layer."""
    w = np.zeros(features.shape[1])
    for _ in range(25):
        p = _sigmoid(features @ w)
        bend = (features.T * (p * (1 - p))) @ features + 0.1 * np.eye(len(w))
        w = w - np.linalg.solve(bend, features.T @ (p - labels) + 0.1 * w)
    return w


def fit(documents: DataFrame, labels: DataFrame) -> dict:
    """Train on a sample of labelled documents outside the held-out fifth, in
    one task, since the sample is bounded.

    Without documents of both labels the model holds no text to be toxic.
    """
    own = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    sample = _sample(documents, own)

    def learn(batches):
        rows = sorted(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        texts, toxic = [r[1] for r in rows], np.array([r[2] for r in rows])
        both = len(set(toxic.tolist())) == 2
        model = train(texts, toxic) if both else train(["a", "a"], np.array([0, 1]))
        if not both:
            model["document"] = np.array([-9, 0, 0], np.float32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(model)), pa.array([v.dtype.str for v in model.values()]),
             pa.array([list(v.shape) for v in model.values()], pa.list_(pa.int64())),
             pa.array([v.tobytes() for v in model.values()], pa.binary())], ["name", "kind", "shape", "data"])

    found = sample.repartition(1).mapInArrow(learn, "name string, kind string, shape array<long>, data binary").collect()
    return {r["name"]: np.frombuffer(r["data"], r["kind"]).reshape(r["shape"]) for r in found}


def _sample(documents: DataFrame, own: DataFrame) -> DataFrame:
    """(doc_id, text, toxic) of at most `SAMPLE` labelled documents of each label,
    in no order that their label follows."""
    clean, toxic = (own.where(F.col("toxic") == x).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE[x]) for x in (0, 1))
    chosen = clean.union(toxic)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(
        F.octet_length("text") <= SAMPLE_BYTES)
    return rows.limit(4 * sum(SAMPLE.values()))


def held_out():
    """Whether a document belongs to the fifth that is never trained on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _scored(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, _text_key, score, n_windows, _id) of every document."""
    model = spark.sparkContext.broadcast(fit(documents, labels))

    def scan(batches):
        for batch in batches:
            score, count = np.zeros(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for row, features, n in read_documents(model.value, batch.column(1)):
                score[row : row + len(n)] = _sigmoid(features @ model.value["document"])
                count[row : row + len(n)] = n
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(score), pa.array(count)],
                                             ["doc_id", "_text_key", "score", "n_windows"])

    found = keyed_texts(documents).select("doc_id", "text", "_text_key").mapInArrow(
        scan, "doc_id long, _text_key long, score double, n_windows long")
    return found.withColumn("_id", F.coalesce("doc_id", F.lit(LAST_ID)))


def score_documents(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1 from a score of 0.5)
    of every document, and n_windows, the windows that were scored.

    Only the text enters the score.  A missing or empty text scores as one
    empty window; repeated rows score alike; other columns are ignored.
    """
    return _scored(spark, documents, labels).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "n_windows")


def keep_clean(spark: SparkSession, documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents not predicted to be toxic, with all their columns."""
    return without(documents, _scored(spark, documents, labels).where("score >= 0.5"))
