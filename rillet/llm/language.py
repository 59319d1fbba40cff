"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed character n-grams; a
linear softmax on top gives a probability per language. Embeddings and softmax
are trained together by stochastic gradient descent on a bounded sample of
labelled texts. A temperature and a rejection limit are then fitted on held-back
texts of that sample.

The average and the softmax are both linear, so for predictions every n-gram
bucket holds its contribution to each language's score, and a text of any length
costs one table row per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
SIZES = (2, 3, 4)
UNKNOWN = "und"

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_LETTER = regex.compile(r"\p{L}")
_IS_LETTER = np.array([chr(b).isalpha() or b >= 128 for b in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """``scores`` has a row per n-gram bucket and a column per language."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float
    reject_below: float


def train(
    labelled: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    per_language: int = 600,
    reject_share: float = 0.001,
    seed: int = 5,
) -> LanguageModel:
    """Fit a model on about ``per_language`` different texts of each language, drawn by a hash of the text.

    All texts of a language that has fewer are taken, and copies of a text count once. Rows with a null text or label are ignored. ``reject_share`` is the share of
    the rightly labelled held-back texts that may fall under the rejection limit.
    With no labelled text at all the model knows no language and rejects everything.
    """
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(label_col).alias("lang")).dropna()
    different = F.approx_count_distinct(F.xxhash64("text"), 0.02)
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(different.alias("n")).collect()}
    if not counts:
        return LanguageModel((), np.zeros((BUCKETS, 0), np.float32), np.zeros(0), 1.0, 1.0)
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    sample = labelled.where(draw < share[F.col("lang")]).distinct().toPandas().sort_values(["lang", "text"])
    languages = tuple(sorted(counts))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(sample))
    target = np.searchsorted(languages, sample["lang"].to_numpy()[order])
    # One text of every language comes last, so that it is never held back.
    last = np.unique(target, return_index=True)[1]
    places = np.concatenate([np.delete(np.arange(len(order)), last), last])
    texts, target = sample["text"].to_numpy()[order][places], target[places]
    held_back = min(len(texts) // 5, len(texts) - len(last))
    pieces, labels = _pieces(texts[held_back:], target[held_back:], rng)
    table, bias = _descend(pieces, labels, len(languages), rng)

    logits = _logits(list(texts[:held_back]), table, bias)
    known = target[:held_back]
    temperatures = np.geomspace(0.25, 8, 26)
    losses = [-np.log(_softmax(logits / t)[np.arange(len(known)), known] + 1e-12).mean() for t in temperatures]
    temperature = float(temperatures[int(np.argmin(losses))]) if held_back else 1.0
    confidence = _softmax(logits / temperature)
    right = confidence.max(1)[confidence.argmax(1) == known]
    # Never reject what is more likely than not.
    limit = min(0.5, float(np.quantile(right, reject_share))) if len(right) else 0.0
    return LanguageModel(languages, table, bias, temperature, limit)


def language(text: Column | str, model: LanguageModel) -> Column:
    """A struct ``lang, score, accepted`` for each whole text.

    ``lang`` is the likeliest language and ``score`` its calibrated probability. A
    null text or one without any letter gets ``und``, 0 and is not accepted; other
    texts are accepted unless their score is below the model's limit.
    """

    @F.pandas_udf("lang string, score double, accepted boolean")
    def predict(series: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names = np.array([*model.languages, UNKNOWN], object)
        for texts in series:
            known = np.array([t is not None and _LETTER.search(t) is not None for t in texts], bool)
            known &= len(model.languages) > 0
            lang, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            if known.any():
                own = _softmax(_logits(texts[known].tolist(), model.scores, model.bias) / model.temperature)
                lang[known], score[known] = own.argmax(1), own.max(1)
            yield pd.DataFrame(
                {"lang": names[lang], "score": score, "accepted": known & (score >= model.reject_below)}
            )

    return predict(F.col(text) if isinstance(text, str) else text)


def _ngrams(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the buckets of all n-grams within words, their borders
    included, and where each text's begin."""
    encoded = [f" {t.lower()} ".encode("utf-8", "replace") for t in texts]
    data = np.frombuffer(b"".join(encoded) + b" " * max(SIZES), np.uint8)
    letter = _IS_LETTER[data]
    code = np.where(letter, data, np.uint8(32)).astype(np.uint64)
    n = len(data) - max(SIZES)
    cuts = np.cumsum([0] + [len(e) for e in encoded])
    found = []
    for size in SIZES:
        h = np.full(n, size, np.uint64)
        for k in range(size):
            h = h * np.uint64(257) + code[k : k + n]
        inside = letter[1 : n + 1] & letter[size - 2 : n + size - 2]
        for k in range(2, size - 2):
            inside &= letter[k : k + n]
        at = np.flatnonzero(inside)
        found.append(((h[at] * _SPREAD >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.searchsorted(at, cuts)))
    return found


def _logits(texts: list[str], scores: np.ndarray, bias: np.ndarray) -> np.ndarray:
    out = np.zeros((len(texts), scores.shape[1]))
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size < 1 << 17):
            size += len(texts[end])
            end += 1
        grams = _ngrams(texts[at:end])
        for i in range(end - at):
            own = np.concatenate([buckets[begins[i] : begins[i + 1]] for buckets, begins in grams])
            if len(own) > BUCKETS // 8:
                out[at + i] = np.bincount(own, minlength=BUCKETS) @ scores / len(own)
            elif len(own):
                out[at + i] = scores[own].sum(0) / len(own)
        at = end
    return out + bias


def _softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(1, keepdims=True)) if logits.shape[1] else logits
    return e / e.sum(1, keepdims=True)


def _pieces(texts, target, rng, per_text: int = 4) -> tuple[list[str], np.ndarray]:
    """Random stretches of words, from two words to a few hundred, so that short texts are learned too."""
    pieces, labels = [], []
    for text, label in zip(texts, target):
        words = text.split()
        for _ in range(per_text):
            n = int(np.exp(rng.uniform(np.log(2), np.log(300))))
            at = int(rng.integers(0, max(1, len(words) - n + 1)))
            pieces.append(" ".join(words[at : at + n]))
            labels.append(label)
    return pieces, np.array(labels, np.int64)


def _descend(pieces, labels, languages: int, rng, width: int = 16, passes: int = 4, batch: int = 32):
    """Embeddings and softmax weights by gradient descent, folded into one table."""
    embedding = rng.uniform(-1, 1, (BUCKETS, width)) / width
    weights, bias = np.zeros((width, languages)), np.zeros(languages)
    grams = [np.concatenate([buckets for buckets, _ in _ngrams([p])]) for p in pieces]
    usable = np.flatnonzero([len(g) > 0 for g in grams])
    steps, done = passes * (len(usable) // batch + 1), 0
    for _ in range(passes):
        order = rng.permutation(usable)
        for at in range(0, len(order), batch):
            own = order[at : at + batch]
            rate = 1.0 * (1 - done / steps)
            done += 1
            sizes = np.array([len(grams[i]) for i in own])
            buckets = np.concatenate([grams[i] for i in own])
            begins = np.cumsum(sizes) - sizes
            average = np.add.reduceat(embedding[buckets], begins) / sizes[:, None]
            error = _softmax(average @ weights + bias)
            error[np.arange(len(own)), labels[own]] -= 1
            back = (error @ weights.T) / sizes[:, None]
            weights -= rate * average.T @ error / len(own) * 4
            bias -= rate * error.mean(0)
            np.add.at(embedding, buckets, np.repeat(-rate * 4 * back, sizes, 0))
    return (embedding @ weights).astype(np.float32), bias
