"""Scoring documents for toxicity, with weak supervision.

Many voters look for one sign of abuse each: words and word beginnings of a
lexicon, found by comparing labelled texts, and a few fixed patterns. A
generative model takes the true class of a text as unknown and estimates how
often each voter fires in either class. Voters that fire together more than
the class explains share one vote. Its posterior classes, not the labels, train
a linear classifier over signs in a text, which then scores all documents.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.llm.corpus import per_batch, small_batches, stored, texts

#: Insults that are always voters, in English.
INSULTS = ("bastard", "bitch", "clown", "disgusting", "dumb", "filth", "idiot", "loser", "moron", "pathetic", "scum", "stupid", "trash", "ugly", "vermin", "worthless")
#: Patterns that are always voters: threats, shouting and orders to leave.
PATTERNS = {
    "threat": re.compile(rb"\b(?:kill|hurt|beat|hate) (?:you|u|them|him|her)\b"),
    "order": re.compile(rb"\b(?:shut up|get lost|go to hell|go die)\b"),
    "you are": re.compile(rb"\byou(?:'re| are) (?:an? |such an? )?(?:idiot|moron|loser|clown|joke)"),
    "marks": re.compile(rb"[!?]{4}"),
}
#: Log odds of a built-in insult, of a built-in pattern, and of a text without any sign, as far as examples don't say otherwise.
INSULT_ODDS, PATTERN_ODDS, NO_SIGN_ODDS = 2.0, 1.0, -3.0
#: Share of labels that the generative model expects to be right.
LABEL_RIGHT = 0.95
#: Characters of a word beginning; shorter words count as they are.
STEMS = (4, 5, 6, 7)
EDGES = " .,;:!?\"'()[]{}<>*_-\n\t"


def signs(text: str) -> set[str]:
    """The different words of a text in lower case, and their beginnings,
    marked by a trailing hyphen."""
    words = {w.strip(EDGES) for w in set(text.lower().split())}
    return words.union(*({f"{w[:n]}-" for w in words if len(w) > n} for n in STEMS))


def all_signs(text: str) -> set[str]:
    raw = text.lower().encode()
    return signs(text) | {name for name, pattern in PATTERNS.items() if pattern.search(raw)}


@dataclass
class ToxicityModel:
    """Weights of the signs that the classifier knows; ``bias`` is the score of
    a text without any. Both are in log odds."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str) -> float:
        total = self.bias + sum(self.weights[s] for s in sorted(all_signs(text).intersection(self.weights)))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def evidence(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """How surely a sign is commoner in toxic texts: the log-likelihood ratio
    of one rate for each class against a common one; negative if it is rarer."""

    def fit(hits: np.ndarray, n: int, rate: np.ndarray) -> np.ndarray:
        rate = np.clip(rate, 1e-12, 1 - 1e-12)
        return hits * np.log(rate) + (n - hits) * np.log(1 - rate)

    both = (toxic + clean) / max(1, n_toxic + n_clean)
    ratio = fit(toxic, n_toxic, toxic / max(1, n_toxic)) + fit(clean, n_clean, clean / max(1, n_clean)) - fit(toxic, n_toxic, both) - fit(clean, n_clean, both)
    return np.where(toxic * n_clean >= clean * n_toxic, ratio, -ratio)


def label_model(votes: np.ndarray, toxic: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior probability of the toxic class for each row of ``votes``.

    Expectation maximisation over the voters' firing rates in both classes. The
    given label is a voter too, taken to be right ``LABEL_RIGHT`` of the time. A
    voter that doesn't fire abstains, as most signs
    belong to one language; that none fires is a vote of its own. Correlations
    come from what the classes leave unexplained; a voter's weight is one over
    the sum of its squared ones.
    """
    votes = np.hstack([votes, votes.sum(1, keepdims=True) == 0])
    posterior = np.where(toxic, LABEL_RIGHT, 1 - LABEL_RIGHT)
    given = np.log(posterior / (1 - posterior))
    for _ in range(rounds):
        share = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        fires = np.stack([(votes.T @ p + 0.05) / (p.sum() + 1) for p in (posterior, 1 - posterior)])
        rest = votes - np.outer(posterior, fires[0]) - np.outer(1 - posterior, fires[1])
        spread = np.sqrt((rest**2).mean(0)) + 1e-9
        together = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        np.fill_diagonal(together, 1)
        together[-1, :-1] = together[:-1, -1] = 0  # silence follows from the others
        weight = 1 / (np.where(np.abs(together) > 0.1, together, 0) ** 2).sum(0)
        odds = np.log(share / (1 - share)) + given + votes @ (weight * np.log(fires[0] / fires[1]))
        new = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return new


def linear_model(features: np.ndarray, target: np.ndarray, prior: np.ndarray, penalty: float = 0.05, steps: int = 100) -> np.ndarray:
    """Logistic regression by Newton's method on soft labels. Weights are drawn
    to ``prior``; the last one is the bias, which hardly is."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w, ridge = prior.copy(), np.full(x.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * (w - prior))
        w += step * min(1, 2 / (np.abs(step).max() + 1e-12))  # far steps overshoot
        if np.abs(step).max() < 1e-6:
            break
    return w


SIGNS = pa.schema([("signs", pa.string()), ("toxic", pa.int32())])


def _signs_of(batch: pa.RecordBatch) -> dict:
    return {"signs": ["\n".join(sorted(all_signs(t.decode()))) for t in texts(batch["text"])], "toxic": batch["toxic"]}


def labelled_signs(documents: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """(signs, toxic) of ``rows`` labelled documents, taken by a hash of their
    ids. Equal texts count once; of contradicting labels the toxic one holds."""
    small_batches(documents.sparkSession)
    known = labels.where("doc_id is not null and toxic is not null").groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    # At most ``rows`` ids are sent to all executors.
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(rows))
    examples = documents.where("text is not null").join(chosen, F.col("doc_id").cast("long") == chosen["id"]).groupBy("text").agg(F.max("toxic").alias("toxic"))
    found = examples.mapInArrow(per_batch(_signs_of, SIGNS), "signs string, toxic int")
    return stored(found.select(F.split("signs", "\n").alias("signs"), "toxic"), "examples")


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 20_000, voters: int = 300) -> ToxicityModel:
    """A model learnt from the texts of ``documents`` that ``labels`` (doc_id,
    toxic) marks, of which at most ``rows`` are used.

    ``voters`` is the largest number of signs taken up from the texts. Where no
    text is marked toxic, the model only knows the built-in insults and patterns.
    """
    seen = labelled_signs(documents, labels, rows)
    n = {r["toxic"]: r["count"] for r in seen.groupBy("toxic").count().collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    always = dict.fromkeys(INSULTS, INSULT_ODDS) | dict.fromkeys(PATTERNS, PATTERN_ODDS)
    if not n_toxic:
        return ToxicityModel(always, NO_SIGN_ODDS)
    counts = seen.select(F.explode("signs").alias("sign"), "toxic").groupBy("sign").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    # Signs of one or two texts can't be told from chance.
    common = counts.where((F.col("toxic") >= 3) & (F.col("toxic") * n_clean > 5 * F.col("clean") * n_toxic))
    top = common.orderBy(F.desc(F.col("toxic") / (F.col("clean") + 1)), "sign").limit(20 * voters).toPandas()
    sure = evidence(top["toxic"].to_numpy(float), top["clean"].to_numpy(float), n_toxic, n_clean)
    lexicon = [top["sign"][i] for i in np.argsort(-sure, kind="stable")[:voters] if sure[i] > 6]
    names = {name: i for i, name in enumerate(dict.fromkeys([*always, *lexicon]))}

    votes_of = seen.select(F.array_intersect("signs", F.array(*map(F.lit, names))).alias("signs"), "toxic").toPandas()
    votes_of = votes_of.iloc[sorted(range(len(votes_of)), key=lambda i: (votes_of["toxic"][i], sorted(votes_of["signs"][i])))]
    votes = np.zeros((len(votes_of), len(names)))
    for i, found in enumerate(votes_of["signs"]):
        votes[i, [names[s] for s in found]] = 1
    posterior = label_model(votes, votes_of["toxic"].to_numpy() == 1)
    prior = np.array([*(always.get(name, 0.0) for name in names), NO_SIGN_ODDS])
    *weights, bias = linear_model(votes, posterior, prior).tolist()
    return ToxicityModel({name: weights[i] for name, i in names.items()}, bias)


def toxicity_score(model: ToxicityModel):
    """A column function that gives a text's probability of being toxic; a
    null text is scored as an empty one."""

    def score(text: pa.Array) -> pa.Array:
        return pa.array([model.score(t.decode()) for t in texts(text)], pa.float64())

    return F.arrow_udf(score, "double")


def drop_toxic(documents: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """``documents`` that score under ``threshold``, unchanged."""
    return documents.where(toxicity_score(model)("text") < threshold)
