"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads a text as windows of bytes in both directions, gives every
byte its own language probabilities, and pools them into those of the document.
It is trained in NumPy by backpropagation through time on a bounded, balanced
sample of labelled documents; scoring reads every byte of every text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from barflow.llm import texts

UNKNOWN = "und"


@dataclass
class Network:
    """Weights; the leading axis of two holds the forward and the backward direction."""

    languages: list[str]
    inputs: np.ndarray  # (2, 256, 3h): update, reset and candidate terms of each byte
    gates: np.ndarray  # (2, h, 2h)
    candidate: np.ndarray  # (2, h, h)
    output: np.ndarray  # (2, h, languages)
    bias: np.ndarray  # (languages,)

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.gates, self.candidate, self.output, self.bias]


def fit(samples: list[tuple[str, bytes]], hidden: int = 8, window: int = 48, steps: int = 300,
        batch: int = 256, rate: float = 0.02, seed: int = 7) -> Network:
    """Train on (language, text) pairs with Adam.

    Each step draws windows evenly over the languages, then over their texts,
    then over all places of the text, so long texts do not outweigh others.
    A window at the end of a text goes on with the next one of its language.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({name for name, _ in samples})
    if not languages:
        return Network([], *[np.zeros(0)] * 5)
    pools = []
    for name in languages:
        parts = [text + b"\n" for k, text in samples if k == name]
        pools.append((np.frombuffer(b"".join(parts) + b"\n" * window, np.uint8), np.cumsum([0, *map(len, parts)])))
    c, h = len(languages), hidden
    net = Network(languages, rng.normal(0, 0.3, (2, 256, 3 * h)), rng.normal(0, h**-0.5, (2, h, 2 * h)),
                  rng.normal(0, h**-0.5, (2, h, h)), rng.normal(0, 0.3, (2, h, c)), np.zeros(c))
    for name in ("inputs", "gates", "candidate", "output", "bias"):
        setattr(net, name, getattr(net, name).astype(np.float32))
    first = [np.zeros_like(w) for w in net.weights()]
    second = [np.zeros_like(w) for w in net.weights()]
    for step in range(1, steps + 1):
        target = np.arange(batch) % c
        x = np.empty((batch, window), np.uint8)
        for row, (data, offsets) in enumerate(pools[k] for k in target):
            text = rng.integers(0, len(offsets) - 1)
            at = rng.integers(offsets[text], offsets[text + 1])
            x[row] = data[at : at + window]
        speed = rate * min(1, 3 * (1 - (step - 1) / steps))
        for w, g, m, v in zip(net.weights(), _gradients(net, x, target), first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= speed * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
    return net


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _gradients(net: Network, x: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all positions, through the whole window."""
    n, steps = x.shape
    h = net.candidate.shape[1]
    both = np.stack([x, x[:, ::-1]])  # direction, row, step
    side = np.arange(2)[:, None]
    state = np.zeros((steps + 1, 2, n, h), np.float32)
    kept = []
    for t in range(steps):
        term, old = net.inputs[side, both[:, :, t]], state[t]
        gate = _sigmoid(term[..., : 2 * h] + old @ net.gates)
        z, r = gate[..., :h], gate[..., h:]
        new = np.tanh(term[..., 2 * h :] + (r * old) @ net.candidate)
        state[t + 1] = old + z * (new - old)
        kept.append((z, r, new))
    forward, backward = state[1:, 0], state[1:, 1][::-1]
    logits = forward @ net.output[0] + backward @ net.output[1] + net.bias
    p = np.exp(logits - logits.max(-1, keepdims=True))
    p /= p.sum(-1, keepdims=True)
    p[:, np.arange(n), target] -= 1
    p /= n * steps
    d_output = np.stack([np.einsum("tnh,tnc->hc", s, p) for s in (forward, backward)])
    from_output = np.stack([p @ net.output[0].T, (p @ net.output[1].T)[::-1]], 1)
    d_inputs, d_gates, d_candidate = (np.zeros_like(w) for w in (net.inputs, net.gates, net.candidate))
    flow = np.zeros((2, n, h), np.float32)
    for t in reversed(range(steps)):
        z, r, new = kept[t]
        old = state[t]
        flow = flow + from_output[t]
        d_new = flow * z * (1 - new * new)
        back = d_new @ net.candidate.transpose(0, 2, 1)
        d_gate = np.concatenate([flow * (new - old) * z * (1 - z), back * old * r * (1 - r)], -1)
        d_candidate += (r * old).transpose(0, 2, 1) @ d_new
        d_gates += old.transpose(0, 2, 1) @ d_gate
        np.add.at(d_inputs, (side, both[:, :, t]), np.concatenate([d_gate, d_new], -1))
        flow = flow * (1 - z) + back * r + d_gate @ net.gates.transpose(0, 2, 1)
    return [d_inputs, d_gates, d_candidate, d_output, p.sum((0, 1))]


def position_probabilities(net: Network, x: np.ndarray) -> np.ndarray:
    """Language probabilities of every byte of equally long windows: (step, window, language)."""
    n, steps = x.shape
    h = net.candidate.shape[1]
    scores = np.empty((2, steps, n, len(net.languages)), np.float32)
    for side in range(2):
        # Contiguous parts, and sigmoid(x) written as (tanh(x / 2) + 1) / 2: half the time of exp.
        term_z, term_r, term_new = (np.ascontiguousarray(net.inputs[side, :, k * h : (k + 1) * h]) * f for k, f in enumerate((0.5, 0.5, 1.0)))
        into_z, into_r = (np.ascontiguousarray(net.gates[side, :, k * h : (k + 1) * h]) * 0.5 for k in range(2))
        into_new = net.candidate[side] * 0.5
        old = np.zeros((n, h), np.float32)
        for t in range(steps) if side == 0 else reversed(range(steps)):
            byte = x[:, t]
            reset = old @ into_r
            reset += term_r.take(byte, 0)
            np.tanh(reset, out=reset)
            reset += 1
            reset *= old
            new = reset @ into_new
            new += term_new.take(byte, 0)
            np.tanh(new, out=new)
            new -= old
            update = old @ into_z
            update += term_z.take(byte, 0)
            np.tanh(update, out=update)
            update += 1
            new *= update
            new *= 0.5
            old += new
            np.matmul(old, net.output[side], out=scores[side, t])
    p = scores[0]
    p += scores[1]
    p += net.bias
    np.clip(p, -40, 40, out=p)
    np.exp(p, out=p)
    p /= p.sum(-1, keepdims=True)
    return p


def document_probabilities(net: Network, data: np.ndarray, offsets: np.ndarray, window: int = 64) -> np.ndarray:
    """Mean of the byte probabilities of each row; a row without bytes gets equal shares."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // window)
    row = np.repeat(np.arange(len(sizes)), pieces)
    at = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[row] + at * window
    length = np.minimum(window, offsets[row + 1] - start)
    total = np.zeros((len(sizes), len(net.languages)))
    padded = np.concatenate([data, np.full(window, 0x20, np.uint8)])
    step = np.arange(window)
    for k in range(0, len(row), 4096):
        some = slice(k, k + 4096)
        p = position_probabilities(net, padded[start[some, None] + step])
        p *= (step[:, None] < length[some])[:, :, None]
        sums = p.sum(0)
        for c in range(sums.shape[1]):
            total[:, c] += np.bincount(row[some], sums[:, c], len(sizes))
    return np.where(sizes[:, None] > 0, total / np.maximum(sizes, 1)[:, None], 1 / max(1, len(net.languages)))


def training_sample(docs: DataFrame, text: str, lang: str, key: str, per_language: int) -> list[tuple[str, bytes]]:
    """The whole texts of about ``per_language`` documents of each language.

    A document is taken when the hash of its key is below its language's
    share, so the choice is made where the row is read.
    """
    labelled = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in labelled.groupBy(lang).count().collect()}
    if not counts:
        return []
    chance = F.pmod(F.xxhash64(F.lit("language"), F.col(key)), F.lit(1_000_003)) / 1_000_003.0
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    rows = labelled.where(chance < share[F.col(lang)]).select(lang, text)
    return [(r[0], r[1].encode()) for r in rows.collect()]


def train(docs: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          per_language: int = 1500, **options) -> Network:
    """Fit a network on a bounded sample; ``docs`` must hold training rows only.

    At most about ``per_language`` documents of each language reach the driver.
    """
    samples = training_sample(docs, text, lang, key, per_language)
    return fit(sorted(samples), **options)


def language(net: Network, text: str | Column) -> Column:
    """Struct column (lang, score) of a text.

    ``lang`` is ``und`` with score 0 for a null text, a text without a letter,
    or a network that saw no language; ``score`` is the document's probability
    of the language.
    """
    text = F.col(text) if isinstance(text, str) else text

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(column: pa.Array) -> pa.Array:
        best, score = [], []
        for start, stop in texts.slices(column):
            p = document_probabilities(net, *texts.utf8(column[start:stop]))
            best += [net.languages[k] for k in p.argmax(1)]
            score += p.max(1).clip(0, 1).tolist()
        return pa.StructArray.from_arrays([pa.array(best, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    nothing = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not net.languages:
        return nothing
    # Not deterministic in Spark's terms, so that a later filter does not run the network twice.
    return F.when(text.rlike(r"\p{L}"), predict.asNondeterministic()(text)).otherwise(nothing)
