"""Toxicity categories predicted one after the other by a chain of linear models.

Each model sees which telling words a text holds and the probabilities of the
categories before its own. While the chain is trained, these come from models
that did not see the text, so later models learn to trust them as much as they
deserve.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled texts the chain is trained on, those with the smallest hash of their id.
SAMPLE = 12_000
TERMS = 150
LEAST_TEXTS = 5
FOLDS = 4
THRESHOLD = 0.35


def words(text: str) -> Column:
    """The distinct words of a text in lower case."""
    return F.array_distinct(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}]+"))


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, rounds: int = 12) -> np.ndarray:
    """Weights of a logistic regression, the last one being the constant, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    weights = np.zeros(x.shape[1])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        p = probability(x[:, :-1], weights)
        gradient = x.T @ (p - y) + ridge * weights
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(curve, gradient)
        weights -= step
        if np.abs(step).max() < 1e-5:
            break
    return weights


def probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


@dataclass(frozen=True)
class Chain:
    categories: list[str]
    terms: list[str]
    weights: list[np.ndarray]

    def predict(self, held: np.ndarray) -> np.ndarray:
        """Probabilities of all categories, one column each, for rows of term presence."""
        for weights in self.weights:
            held = np.column_stack([held, probability(held, weights)])
        return held[:, len(self.terms):]


def train_chain(held: np.ndarray, labels: np.ndarray, categories: list[str], terms: list[str],
                folds: int = FOLDS) -> Chain:
    """Fit one model per category; each learns from out-of-fold probabilities of those before."""
    fold = np.arange(len(held)) % folds
    x, weights = held, []
    for k in range(len(categories)):
        weights.append(fit_linear(x, labels[:, k]))
        unseen = np.zeros(len(x))
        for f in range(folds):
            unseen[fold == f] = probability(x[fold == f], fit_linear(x[fold != f], labels[fold != f, k]))
        x = np.column_stack([x, unseen])
    return Chain(categories, terms, weights)


def telling_terms(texts: DataFrame, categories: list[str], most: int = TERMS) -> list[str]:
    """Words whose presence depends most on a category, by chi-squared."""
    total = texts.agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories]).first()
    if not total.n:
        return []
    counted = (texts.select(F.explode("words").alias("word"), *categories).groupBy("word")
               .agg(F.count("*").alias("n"), *[F.sum(c).alias(c) for c in categories])
               .where((F.col("n") >= LEAST_TEXTS) & (F.col("word") != "")))

    def chi_squared(c: str) -> Column:
        share = (total[c] or 0) / total.n
        spread = max(share * (1 - share), 1e-9)
        return (F.col(c) - F.col("n") * share) ** 2 / (F.col("n") * spread)

    scores = F.greatest(*[chi_squared(c) for c in categories], F.lit(0.0))
    return [row.word for row in counted.orderBy(F.desc(scores), "word").limit(most).collect()]


def sample_labels(labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """At most ``most`` rows of a table with ``doc_id``, chosen by a hash of the id."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)


def fit(labelled: DataFrame, categories: list[str]) -> Chain:
    """Train a chain on rows of ``text`` and a 0 or 1 for each category, in their order.

    All rows are gathered, so choose them with ``sample_labels`` first. A null
    label counts as 0, a null text as one without words. Without any row, the chain
    gives every text the lowest probability.
    """
    texts = labelled.select(words("text").alias("words"), *[F.coalesce(c, F.lit(0)).alias(c) for c in categories])
    terms = telling_terms(texts, categories)
    rows = texts.select(_held("words", terms).alias("held"), *categories).toPandas()
    if rows.empty:
        return Chain(categories, [], [np.append(np.zeros(k), -30.0) for k in range(len(categories))])
    return train_chain(presence(rows["held"], terms), rows[categories].to_numpy(float), categories, terms)


def _held(found: Column | str, terms: list[str]) -> Column:
    return F.array_intersect(found, F.array(*map(F.lit, terms)).cast("array<string>"))


def presence(held: pd.Series, terms: list[str]) -> np.ndarray:
    """One row per text and one column per term, 1 where the text holds it."""
    place = {term: i for i, term in enumerate(terms)}
    out = np.zeros((len(held), len(terms)))
    for row, found in enumerate(held):
        out[row, [place[term] for term in found]] = 1
    return out


def classify(documents: DataFrame, chain: Chain) -> DataFrame:
    """Add a probability per category (``p_`` and its name) to every document.

    Columns of these names are replaced. A null text is one without words.
    """
    schema = "struct<" + ",".join(f"p_{c}:double" for c in chain.categories) + ">"

    @F.pandas_udf(schema)
    def predict(held: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(chain.predict(presence(held, chain.terms)), columns=[f"p_{c}" for c in chain.categories])

    held = _held(words("text"), chain.terms)
    names = [f"p_{c}" for c in chain.categories]
    found = documents.drop(*names).select("*", predict(held).alias("_found"))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.*")
