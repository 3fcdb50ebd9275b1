"""Predict a text's language from averaged embeddings of its hashed character runs."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
RUN_LENGTHS = (2, 4)
#: Labelled documents that training takes of each language, about.
SAMPLE_PER_LANGUAGE = 600
_NO_LETTER = re.compile(r"[\W\d_]+")
_MULTIPLIER = np.uint32(2654435761)
PREDICTION = T.StructType([
    T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    T.StructField("rejected", T.BooleanType()),
])


def subwords(text: str) -> np.ndarray:
    """Buckets of every 2- and 4-byte run of the text's lower-cased letters and gaps."""
    raw = np.frombuffer((" " + _NO_LETTER.sub(" ", text.lower()) + "    ").encode(), np.uint8)
    codes = raw.astype(np.uint32)
    n = len(raw) - 4
    found = []
    for length in RUN_LENGTHS:
        run = np.full(n, length, np.uint32)
        for k in range(length):
            run = (run ^ codes[k : k + n]) * _MULTIPLIER
            run ^= run >> np.uint32(15)
        found.append(run % np.uint32(BUCKETS))
    return np.concatenate(found)


def has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


@dataclass
class LanguageModel:
    """Per-bucket contributions to the logits (embedding times softmax weights), and more."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    scale: float
    threshold: float

    def logits(self, text: str) -> np.ndarray:
        return self.table[subwords(text)].mean(axis=0) + self.bias

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated probability, and whether that is too low to trust."""
        if not has_letter(text):
            return UNDETERMINED, 0.0, True
        p = softmax(self.logits(text) * self.scale)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.threshold)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    texts: list[str], labels: list[str], passes: int = 4, example: int = 256, batch: int = 64,
    rate: float = 8.0, keep: float = 0.999, seed: int = 7,
) -> LanguageModel:
    """Fit by stochastic gradient descent; every fifth text calibrates.

    The examples are all runs of ``example`` subwords of the training texts,
    so that short texts are learnt as well as long ones. Embeddings start at
    zero: subwords never seen add nothing, and a text made of them gets even
    odds. The threshold is half the calibrated probability that the share
    ``keep`` of the calibration texts reaches, but never below even odds.
    """
    languages = sorted(set(labels))
    known = np.array([languages.index(x) for x in labels])
    rng = np.random.default_rng(seed)
    inputs, targets = [], []
    for n, text in enumerate(texts):
        if n % 5:
            runs = subwords(text)
            runs = np.resize(runs, -(-len(runs) // example) * example)
            inputs.append(rng.permutation(runs).reshape(-1, example))
            targets.append(np.full(len(inputs[-1]), known[n]))
    embedding = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    weights = rng.normal(0, 1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    if inputs:
        x, y = np.concatenate(inputs), np.concatenate(targets)
        share = np.bincount(y, minlength=len(languages)) * len(languages) / len(y)
        one = np.eye(len(languages), dtype=np.float32)
        for step in range(passes):
            now = rate * (1 - step / passes)
            for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // batch)):
                mean = embedding[x[rows]].mean(axis=1)
                error = softmax(mean @ weights + bias) - one[y[rows]]
                error /= share[y[rows], None].astype(np.float32) * len(rows)
                pull = error @ weights.T * (-now)
                for k in range(DIMENSIONS):
                    embedding[:, k] += np.bincount(
                        x[rows].ravel(), np.repeat(pull[:, k], example), BUCKETS
                    )
                weights -= 0.1 * now * (mean.T @ error)
                bias -= 0.01 * now * error.sum(axis=0)
    model = LanguageModel(languages, embedding @ weights, bias, 1.0, 0.0)
    check = [n for n in range(0, len(texts), 5) if texts[n]]
    if check:
        logits = np.array([model.logits(texts[n]) for n in check])
        truth = known[check]
        loss = {
            s: -np.log(softmax(logits * s)[np.arange(len(check)), truth] + 1e-9).mean()
            for s in 2.0 ** np.arange(-4, 5)
        }
        model.scale = float(min(loss, key=loss.get))
        sure = softmax(logits * model.scale).max(axis=1)
        model.threshold = max(1.0 / len(languages) + 0.02, float(np.quantile(sure, 1 - keep)) / 2)
    return model


class NoLabels(ValueError):
    """There is no labelled text to learn from."""


def train_on_sample(
    docs: DataFrame, usable: Column, per_language: int = SAMPLE_PER_LANGUAGE,
) -> LanguageModel:
    """Fit on about ``per_language`` labelled documents of every language, chosen by hash of doc_id.

    Only rows that meet ``usable`` and have text and lang are learnt from.
    """
    labelled = docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        raise NoLabels("no labelled text to learn languages from")
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, per_language / n)).otherwise(share)
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    rows = labelled.where(place < share).select("doc_id", "text", "lang").collect()
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    return train([r["text"] for r in rows], [r["lang"] for r in rows])


def train_if_labelled(docs: DataFrame, usable: Column) -> LanguageModel | None:
    """As :func:`train_on_sample`; None where there is nothing to learn from, such as in an empty table."""
    try:
        return train_on_sample(docs, usable)
    except NoLabels:
        return None


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add lang_pred, score (0 to 1) and rejected, judged from the whole text alone.

    Without a model every text gets ``und`` with score 0, and only texts
    without a letter are rejected. With one, null text and text without a letter get ``und`` with score 0 and are
    rejected. Columns of these names are replaced; every row is judged by
    itself, so repeated rows repeat their result.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predicted(texts: pa.Array) -> pa.Array:
        known = sent.value
        rows = [known.predict(text.as_py()) if known else (UNDETERMINED, 0.0, not has_letter(text.as_py()))
                for text in texts]
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays(
            [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)],
            PREDICTION.fieldNames(),
        )

    fields = PREDICTION.fieldNames()
    return (
        docs.drop("_predicted").withColumn("_predicted", predicted("text"))
        .withColumns({f: F.col(f"_predicted.{f}") for f in fields}).drop("_predicted")
    )
