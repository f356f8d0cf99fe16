"""Text quality by a small convolutional network over bytes, trained and run in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tidemark.tables import load

#: Labelled texts to train on, at most, and the longest of them in bytes.
SAMPLE_ROWS = 2400
SAMPLE_BYTES = 1 << 16
#: Score from which a text counts as good.
THRESHOLD = 0.7

CHUNK, STEP = 512, 384
WIDTH, STRIDE, POOL = 12, 4, 8
FILTERS = 16
POSITIONS = (CHUNK - WIDTH) // STRIDE + 1
#: Distances at which a repeated word can follow itself, and the bytes that must agree.
LAGS, AGREE = range(2, 33), 8


def byte_channels() -> np.ndarray:
    """Per byte value: lower case, upper case, digit, space, line end, sentence mark, other mark, part of a longer character."""
    table = np.zeros((256, 8), np.float32)
    groups = [range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:'\"-?()", b"!#$%&*+/<=>@[\\]^_`{|}~", range(128, 256)]
    for channel, values in enumerate(groups):
        table[list(values), channel] = 1
    return table


CHANNELS = byte_channels()


def echoes(data: np.ndarray) -> np.ndarray:
    """1 where the last bytes equal those some fixed short distance before, as in a word said over and over."""
    out = np.zeros(len(data), bool)
    for lag in LAGS:
        same = data[lag:] == data[:-lag]
        span = 1
        while span < AGREE and len(same) > span:
            same = same[span:] & same[:-span]
            span *= 2
        if span == AGREE:
            out[len(data) - len(same) :] |= same
    return out


def chunks(data: bytes) -> np.ndarray:
    """Windows (chunk, position, channel x width) of overlapping chunks that cover all of ``data``; the last is padded."""
    raw = np.frombuffer(data, np.uint8)
    n = max(1, -(-(len(raw) - (CHUNK - STEP)) // STEP))
    signal = np.zeros(((n - 1) * STEP + CHUNK, CHANNELS.shape[1] + 1), np.float32)
    signal[: len(raw), :-1] = CHANNELS[raw]
    signal[: len(raw), -1] = echoes(raw)
    s0, s1 = signal.strides
    view = np.lib.stride_tricks.as_strided(signal, (n, POSITIONS, WIDTH, signal.shape[1]), (STEP * s0, STRIDE * s0, s0, s1))
    return view.reshape(n, POSITIONS, -1)


@dataclass
class Network:
    """Filters, max-pooled over neighbouring positions, then averaged over the chunk and weighed."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float

    def respond(self, x: np.ndarray) -> np.ndarray:
        """Filter responses by chunk, pool, position in the pool and filter."""
        x = x[:, : POSITIONS // POOL * POOL]
        return (x.reshape(-1, x.shape[2]) @ self.filters + self.bias).reshape(len(x), -1, POOL, FILTERS)

    def logits(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logit of each chunk and the mean of its pooled responses."""
        mean = np.maximum(pooled, 0).mean(1)
        return mean @ self.weights + self.offset, mean

    def score(self, text: bytes | None) -> float:
        """Probability that a text is good: its chunks' logits are averaged over the whole text; 0 without a byte."""
        text = text or b""
        if not text:
            return 0.0
        total = count = 0.0
        block = STEP << 9
        for at in range(0, max(1, len(text) - (CHUNK - STEP)), block):
            logits, _ = self.logits(self.respond(chunks(text[at : at + block + CHUNK - STEP])).max(2))
            total, count = total + float(logits.sum()), count + len(logits)
        return float(1 / (1 + np.exp(-np.clip(total / count, -30, 30))))


def train(texts: list[bytes], good: list[int], steps: int = 400, batch: int = 64, rate: float = 0.01, seed: int = 7) -> Network:
    """Fit the network by Adam on random chunks of labelled texts, both labels equally often."""
    rng = np.random.default_rng(seed)
    size = WIDTH * (CHANNELS.shape[1] + 1)
    net = Network(rng.normal(0, size**-0.5, (size, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.3, FILTERS).astype(np.float32), 0.0)
    pools = [[t for t, g in zip(texts, good, strict=True) if g == label and t] for label in (0, 1)]
    if not all(pools):
        net.weights[:] = 0
        net.offset = 5.0 if pools[1] else -5.0
        return net
    params = [net.filters, net.bias, net.weights, np.zeros(1, np.float32)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    usable = POSITIONS // POOL * POOL
    for step in range(1, steps + 1):
        labels = np.arange(batch) % 2
        parts = []
        for label in labels:
            text = pools[label][rng.integers(len(pools[label]))]
            at = rng.integers(max(1, len(text) - CHUNK + 1))
            parts.append(chunks(text[at : at + CHUNK])[:1])
        x = np.concatenate(parts)
        net.offset = float(params[3][0])
        response = net.respond(x)
        source = response.argmax(2)
        pooled = np.take_along_axis(response, source[:, :, None], 2)[:, :, 0]
        logit, mean = net.logits(pooled)
        error = ((1 / (1 + np.exp(-logit)) - labels) / batch).astype(np.float32)
        back = error[:, None, None] * net.weights / pooled.shape[1] * (pooled > 0)
        spread = np.zeros((batch, pooled.shape[1], POOL, FILTERS), np.float32)
        np.put_along_axis(spread, source[:, :, None], back[:, :, None], 2)
        flat = spread.reshape(-1, FILTERS)
        grads = [x[:, :usable].reshape(-1, size).T @ flat + 1e-4 * net.filters, flat.sum(0), mean.T @ error + 1e-4 * net.weights, error.sum(keepdims=True)]
        for p, g, m, v in zip(params, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    net.offset = float(params[3][0])
    return net


def held_out(doc_id: Column) -> Column:
    """Rows never learned from: a quarter, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Network:
    """Train on at most ``sample_rows`` labelled texts, half of each label if there are as many, none of them held out."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    chosen = None
    for label in (0, 1):
        part = usable.where(F.col("quality") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["text"]))
    return train([bytes(r["text"]) for r in rows], [r["quality"] for r in rows])


def quality_score(text: Column, net: Network) -> Column:
    """Score of a text column between 0 and 1; 0 for null and empty texts."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([net.score(t) for t in texts], dtype="float64")

    return F.pandas_udf(score, DoubleType())(text.cast("binary"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with whether its label was held out of training."""
    docs = load(spark, folder, "documents")
    net = learn_quality(docs, load(spark, folder, "labels"))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
