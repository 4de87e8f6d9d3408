"""Text quality by multiple-instance learning with gated attention.

A text is a bag of passages of about 60 words. Every passage is described by
its characters and words, encoded by a small network, and weighted by a gated
attention that is learned from labels of whole texts. The weighted mean of the
encoded passages gives the score, so one junk passage can decide a long text.

Odd rows: a NULL or blank text is one empty passage and gets a score like any
other. Repeated rows are scored each on its own. Without labels of both kinds
the model stays at its start and scores near one half.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.training import labelled_sample

PASSAGE_WORDS = 60
GROUPS = ("A-Z", "a-z", "0-9", "#*$%&<>{}[]=~^_\\@+", "!", "|", ".", ",;:?", " \t", "\n", "'\"()-/")


def _byte_groups() -> np.ndarray:
    groups = np.full(256, len(GROUPS), dtype=np.uint8)  # the rest: other control and non-ASCII bytes
    for number, members in enumerate(GROUPS):
        if re.fullmatch("[A-Za-z0-9]-[A-Za-z0-9]", members):
            groups[ord(members[0]):ord(members[2]) + 1] = number
        else:
            groups[[ord(c) for c in members]] = number
    return groups


BYTE_GROUPS = _byte_groups()
SIZE = len(GROUPS) + 1 + 5


def describe(text: str | None) -> np.ndarray:
    """One row per passage: shares of character groups, word length, repetition and size."""
    words = (text or "").split()
    if not words:
        return np.zeros((1, SIZE))
    count = max(1, round(len(words) / PASSAGE_WORDS))
    edges = [len(words) * i // count for i in range(count + 1)]
    rows = np.empty((count, SIZE))
    lines = (text or "").encode("utf-8", "replace")
    groups = BYTE_GROUPS[np.frombuffer(lines, dtype=np.uint8)]
    breaks = np.bincount(groups, minlength=len(GROUPS) + 1)[GROUPS.index("\n")] / len(words)
    for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
        part = words[a:b]
        joined = " ".join(part).encode("utf-8", "replace")
        share = np.bincount(BYTE_GROUPS[np.frombuffer(joined, dtype=np.uint8)], minlength=len(GROUPS) + 1)
        rows[i, :len(GROUPS) + 1] = share / len(joined)
        rows[i, len(GROUPS) + 1:] = (len(joined) / len(part) / 10, len(set(part)) / len(part),
                                     sum(map(str.__eq__, part, part[1:])) / len(part), min(1.0, len(part) / PASSAGE_WORDS),
                                     min(1.0, breaks))
    return rows


@dataclass
class AttentionModel:
    """Weights of the encoder, the gated attention and the final score."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def start(cls, rows: np.ndarray, hidden: int = 16, attention: int = 8, seed: int = 7) -> AttentionModel:
        rng = np.random.default_rng(seed)

        def draw(*shape: int) -> np.ndarray:
            return rng.normal(0, 1 / np.sqrt(shape[0]), shape)

        return cls(rows.mean(0), rows.std(0) + 0.02, {
            "encode": draw(SIZE, hidden), "shift": np.zeros(hidden), "content": draw(hidden, attention),
            "gate": draw(hidden, attention), "attend": draw(attention), "out": draw(hidden) * 0.1, "bias": np.zeros(1)})

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags that begin at ``starts``, with all steps in between."""
        w, size = self.weights, np.diff(np.append(starts, len(rows)))
        x = np.clip((rows - self.mean) / self.scale, -6, 6)
        h = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(h @ w["content"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        energy = (content * gate) @ w["attend"]
        part = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), size))
        part /= np.repeat(np.add.reduceat(part, starts), size)
        bag = np.add.reduceat(part[:, None] * h, starts)
        score = 1 / (1 + np.exp(-np.clip(bag @ w["out"] + w["bias"], -30, 30)))
        return {"x": x, "h": h, "content": content, "gate": gate, "part": part, "bag": bag, "score": score, "size": size}

    def gradients(self, f: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean log loss."""
        w, wrong = self.weights, (f["score"] - labels) / len(labels)
        to_bag = np.repeat(wrong[:, None] * w["out"], f["size"], axis=0)
        pull = (to_bag * f["h"]).sum(1)
        energy = f["part"] * (pull - np.repeat(np.add.reduceat(f["part"] * pull, starts), f["size"]))
        both = energy[:, None] * w["attend"]
        content = both * f["gate"] * (1 - f["content"] ** 2)
        gate = both * f["content"] * f["gate"] * (1 - f["gate"])
        h = f["part"][:, None] * to_bag + content @ w["content"].T + gate @ w["gate"].T
        h *= 1 - f["h"] ** 2
        return {"encode": f["x"].T @ h, "shift": h.sum(0), "content": f["h"].T @ content, "gate": f["h"].T @ gate,
                "attend": (f["content"] * f["gate"]).T @ energy, "out": f["bag"].T @ wrong, "bias": wrong.sum(keepdims=True)}

    def learn(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> None:
        """Adam over the whole sample."""
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            slopes = self.gradients(self.forward(rows, starts), starts, labels)
            for name, slope in slopes.items():
                slope = slope + 1e-4 * self.weights[name]
                first[name] = 0.9 * first[name] + 0.1 * slope
                second[name] = 0.999 * second[name] + 0.001 * slope ** 2
                self.weights[name] = self.weights[name] - rate * (first[name] / (1 - 0.9 ** step)) / (
                    np.sqrt(second[name] / (1 - 0.999 ** step)) + 1e-8)

    def score(self, texts) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        bags = [describe(t) for t in texts]
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        return self.forward(np.concatenate(bags), starts)["score"]


def fit(docs: DataFrame, labels: DataFrame, usable, rows_per_class: int = 3000) -> AttentionModel:
    """Learn from at most ``rows_per_class`` labelled documents of each kind.

    The passages are described by Spark tasks; the driver gets their numbers only.
    """
    sample = labelled_sample(docs, labels, "quality", usable, {1: rows_per_class, 0: rows_per_class})

    def described(frames):
        for frame in frames:
            yield pd.DataFrame({"_id": frame["_id"], "label": frame["label"],
                                "rows": [describe(t).ravel() for t in frame["text"]]})

    found = sample.mapInPandas(described, "_id bigint, label int, rows array<double>").toPandas().sort_values("_id")
    bags = [np.asarray(r).reshape(-1, SIZE) for r in found["rows"]] or [np.zeros((1, SIZE))]
    rows, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags)])[:-1]
    model = AttentionModel.start(rows)
    if found["label"].nunique() > 1:
        model.learn(rows, starts, found["label"].to_numpy(dtype=float))
    return model


def score(text: Column, model: AttentionModel, batch: int = 256) -> Column:
    """The quality of each text, 0 to 1."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        values = texts.tolist()
        parts = [model.score(values[i:i + batch]) for i in range(0, len(values), batch)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return scores(text)
