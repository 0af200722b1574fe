"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
hashed byte n-grams learns whether a text's language has that bit set. A text's
predicted margins are compared with all codewords, each bit weighted by how
reliable its classifier was on held-back rows, and the codeword with the least
loss names the language; a wrong bit or two is thereby corrected. Where the
runner-up is nearly as close, the prediction is flagged as ambiguous.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
FEATURES = 2048
BLOCK_BYTES = 1 << 20


class Model(NamedTuple):
    languages: tuple[str, ...]
    codes: np.ndarray      # languages x bits, -1 or 1
    weights: np.ndarray    # (features + 1) x bits, the last row is the bias
    trust: np.ndarray      # weight of each bit in the decoding


def text_features(text: str) -> np.ndarray:
    """Square roots of the shares of a text's hashed byte pairs and triples."""
    data = text.lower().encode("utf-8", "surrogatepass")
    counts = np.zeros(FEATURES, np.int64)
    for at in range(0, len(data), BLOCK_BYTES):
        x = np.frombuffer(data[at:at + BLOCK_BYTES + 2], np.uint8).astype(np.uint32)
        pairs = x[:-1] << 8 | x[1:]
        for grams in (pairs[:BLOCK_BYTES], (pairs[:-1] << 8 | x[2:]) + (1 << 24)):
            counts += np.bincount((grams * np.uint32(2654435761)) >> np.uint32(21), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of -1 and 1 for each language, no two columns alike or opposite.

    Up to seven languages get every possible column; more get random columns, the
    draw whose closest two codewords lie furthest apart.
    """
    if languages <= 7:
        columns = [[1 if i in chosen else -1 for i in range(languages)]
                   for size in range(1, languages) for chosen in combinations(range(languages), size)
                   if 0 in chosen]
        return np.array(columns, np.float32).reshape(len(columns), languages).T
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    draws = [rng.choice(np.float32([-1, 1]), (languages, bits)) for _ in range(50)]
    return min(draws, key=lambda code: (code @ code.T - 2 * bits * np.eye(languages)).max())


def _fit_bits(x: np.ndarray, y: np.ndarray, rounds: int = 300, decay: float = 1e-5) -> np.ndarray:
    """Logistic regression of every bit at once, by gradient descent with momentum."""
    weights = np.zeros((x.shape[1], y.shape[1]), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(rounds):
        slope = x.T @ (-y / (1 + np.exp(np.clip(y * (x @ weights), -30, 30)))) / len(x) + decay * weights
        speed = 0.9 * speed - 4 * slope
        weights += speed
    return weights


def _with_bias(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1), np.float32)])


def fit(x: np.ndarray, languages: list[str]) -> Model:
    """Learn from feature rows and their languages; every fifth row only rates the bits."""
    names = tuple(sorted(set(languages)))
    codes = codewords(len(names))
    if len(names) < 2:
        return Model(names, codes, np.zeros((FEATURES + 1, codes.shape[1]), np.float32), np.ones(codes.shape[1]))
    y = codes[np.searchsorted(names, languages)]
    held = np.arange(len(x)) % 5 == 4
    x = _with_bias(x)
    weights = _fit_bits(x[~held], y[~held])
    right = (np.sign(x[held] @ weights) == y[held]).mean(0) if held.any() else np.ones(y.shape[1])
    trust = np.maximum(right - 0.5, 0.01)
    return Model(names, codes, weights, trust / trust.mean())


def decode(model: Model, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For feature rows: the number of the nearest codeword, its score, and its lead in score."""
    margins = _with_bias(x) @ model.weights
    loss = (np.logaddexp(0, -margins[:, None, :] * model.codes[None]) * model.trust).sum(2)
    share = np.exp(loss.min(1, keepdims=True) - loss)
    share /= share.sum(1, keepdims=True)
    ranked = np.sort(share, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
    return loss.argmin(1), ranked[:, -1], lead


DRAWS = 2 ** 52


def draws_to_learn_from(count: int, languages: int, max_rows: int) -> int:
    """Of ``DRAWS`` equally likely draws, how many pick a row for learning, if a language has ``count`` rows."""
    return min(DRAWS, DRAWS * max_rows // (languages * count))


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
          max_rows: int = 4000) -> Model:
    """A model of all languages that label rows of ``docs``.

    At most about ``max_rows`` labelled rows are learnt from, shared out evenly over the
    languages and picked by a hash of ``key``, so the same table gives the same model.
    Rows without text or language teach nothing.
    """
    rows = docs.where(F.col(text).isNotNull() & F.col(lang).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}
    if not counts:
        return fit(np.zeros((0, FEATURES), np.float32), [])
    draw = F.pmod(F.xxhash64(F.lit("train"), F.col(key)), F.lit(DRAWS))
    chosen = F.lit(False)
    for name, count in counts.items():
        chosen = chosen | ((F.col(lang) == name) & (draw < draws_to_learn_from(count, len(counts), max_rows)))

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t).astype(np.float16).tobytes())

    sample = (rows.where(chosen).select(F.xxhash64(F.col(key), F.col(text)).alias("at"), F.col(lang).alias("lang"),
                                        features(F.col(text)).alias("x"))
              .toPandas().sort_values(["at", "lang"]))
    x = np.frombuffer(b"".join(sample["x"]), np.float16).reshape(-1, FEATURES).astype(np.float32)
    return fit(x, sample["lang"].tolist())


def language_of(text: Column, model: Model, least_lead: float = 0.2) -> Column:
    """``struct<lang, score, ambiguous>`` of a whole text.

    A null text, one without letters, and any text under a model without languages is
    ``und`` with score 0. ``ambiguous`` means that the runner-up's score is within
    ``least_lead`` of the winner's.
    """
    @F.pandas_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame({"lang": UNKNOWN, "score": 0.0, "ambiguous": False}, index=range(len(texts)))
        known = [i for i, t in enumerate(texts)
                 if model.languages and t and next(filter(str.isalpha, t), None)]
        for at in range(0, len(known), 200):
            part = known[at:at + 200]
            best, score, lead = decode(model, np.stack([text_features(texts.iloc[i]) for i in part]))
            out.loc[part, "lang"] = np.array(model.languages, object)[best]
            out.loc[part, "score"] = score.astype(float)
            out.loc[part, "ambiguous"] = lead < least_lead
        return out

    return predict(text)
