"""Toxicity by a weighted grammar of word patterns.

Finite-state transducers read the tagged words of a clause one after another:
each opens at a trigger word (a negation, a reporting verb, a person addressed,
a word for the future) and rewrites what follows within its reach. An insult
that is denied, quoted or aimed at somebody so ends as a different symbol, and
each symbol has its own weight. A text is scored by the symbols of all its
clauses, not by single words.

The insults themselves are learned: word beginnings that labelled toxic texts
share and clean ones lack, so inflected forms count. Weights are fitted by
logistic regression on the same bounded sample.

Odd rows: NULL and blank texts have no clause and get the score of a clean
text. Repeated rows are scored each on its own. An empty or one-sided label
table leaves the built-in weights, an empty lexicon and the threat patterns.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverlake.llm.training import labelled_sample

WORDS = {
    "negation": "not no never neither without cannot nicht kein keine nie ne n' pas jamais sin nunca",
    "report": "said says called quoted wrote claimed alleged sagte nannte dit appelé dijo llamó",
    "target": "your you're he they she him her them tu usted ustedes du ihr ihn",
    "you": "you you'll ya vous",
    "yourself": "yourself yourselves",
    "object": "dich euch toi te t' os",  # you, where a verb can follow
    "future": "will shall gonna going wanna want should must werde werden wird wirst "
              "vais va allons vont veux voy vamos van quiero",
    "harm": "hurt shoot beat burn frapper verprügeln schlagen verletzen golpear disparar",
    "kill": "kill stab murder strangle slaughter "
            "tuer tue égorger poignarder étrangler buter massacrer "
            "töten umbringen erschießen erstechen abstechen totschlagen ermorden erwürgen "
            "matar mato apuñalar degollar asesinar",
    "attack": "matarte mataros golpearte apuñalarte dispararte degollarte asesinarte",  # these end in "you"
    "maim": "maim matarlo matarla matarlos",  # these name somebody
    "planned": "frapperai golpearé dispararé",  # these and the next hold the future themselves
    "doom": "tuerai tuerons égorgerai poignarderai étranglerai töte erschieße ersteche ermorde erwürge "
            "mataré mataremos apuñalaré degollaré asesinaré",
}
HITS = ("harm", "kill", "attack", "maim", "planned", "doom")
LIMBS = "neck throat skull bones legs arms jaw teeth kneecaps"
TAGS = {word: tag for tag, words in WORDS.items() for word in words.split()}
CLAUSE_END = re.compile(r"[.!?;:,\n()\"]")
WORD = re.compile(r"[^\W\d_]{1,2}'(?=[^\W\d_]{3})|[^\W\d_]+(?:'[^\W\d_]+)?")  # French t' and n' are words of their own
SEPARATED = re.compile(r"\b(bring|stech|schlag)(?:en?)? ((?:[^\W\d_]+ ){1,3})(um|ab|tot)\s*$")  # "bringe dich um" is umbringen
BROKEN = re.compile(r"\b(?:break|snap|crush|smash|slit|cut) (?:your|his|her|their) (?:[^\W\d_]+ )?"
                    rf"(?:{LIMBS.replace(' ', '|')})\b")
EVERYBODY = re.compile(r"\b(?:all|both|each) of (?=you\b|them\b)")


def _known_tag(word: str) -> str | None:
    """The tag of a word that needs no learning."""
    return TAGS.get(word) or ("future" if word.endswith("'ll") else "negation" if word.endswith("n't") else None)


@dataclass(frozen=True)
class Transducer:
    """After ``opener``, or before it if ``back``, rewrites symbols within ``reach`` words."""

    opener: str
    reach: int
    rewrite: dict[str, str]
    back: bool = False

    def run(self, symbols: list[str]) -> list[str]:
        left, out = 0, []
        for symbol in reversed(symbols) if self.back else symbols:
            out.append(self.rewrite.get(symbol, symbol) if left else symbol)
            left = self.reach if symbol == self.opener else max(0, left - 1)
        return out[::-1] if self.back else out


AT_YOU = {"harm": "attack", "kill": "attack", "planned": "threat", "doom": "threat"}

# Composed in this order: what one writes, the next reads. Harm to come is a threat only if it is aimed at somebody.
GRAMMAR = (
    Transducer("you", 1, {"future": "warning"}),
    Transducer("future", 6, {"harm": "planned", "kill": "doom", "maim": "threat", "attack": "threat"}),
    Transducer("target", 1, {"doom": "threat"}, back=True),
    Transducer("yourself", 1, {"kill": "threat", "doom": "threat"}, back=True),
    Transducer("you", 1, AT_YOU, back=True),
    Transducer("object", 2, AT_YOU, back=True),
    Transducer("object", 5, AT_YOU | {"insult": "aimed"}),
    Transducer("target", 5, {"insult": "aimed"}),
    Transducer("you", 5, {"insult": "aimed"}),
    Transducer("negation", 3, {"insult": "denied", "aimed": "denied", "threat": "denied", "attack": "denied"}),
    Transducer("report", 8, {"insult": "quoted", "aimed": "quoted", "threat": "quoted", "attack": "quoted"}),
)
FEATURES = ("insult", "aimed", "threat", "attack", "harm", "denied", "quoted")
PRIOR = np.array([-4.0, 8.0, 8.0, 8.0, 6.0, 0.0, 1.0, 1.0])  # bias, then FEATURES


@dataclass
class ToxicityModel:
    """Word beginnings that mark insults, and the weights of bias and ``FEATURES``."""

    beginnings: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: PRIOR.copy())

    def __post_init__(self):
        self._search = None
        self._starts = tuple(self.beginnings)

    def __getstate__(self):
        return {"beginnings": self.beginnings, "weights": self.weights, "_search": None, "_starts": self._starts}

    def symbols(self, text: str) -> Counter:
        """How often each symbol is left after the grammar has read the clauses with a hit."""
        if self._search is None:
            import ahocorasick

            self._search = ahocorasick.Automaton()
            for word in [*self.beginnings, *(w for tag in HITS for w in WORDS[tag].split()), *LIMBS.split(), "bring", "stech", "schlag"]:
                self._search.add_word(word, len(word))
            self._search.make_automaton()
        low = text.lower().replace("\u2019", "'")
        found, done = Counter(), -1
        for end, size in self._search.iter(low):
            start = end - size + 1
            if start < done or (start and low[start - 1].isalpha()):
                continue
            left = max((m.end() for m in CLAUSE_END.finditer(low, max(0, done), start)), default=max(0, done))
            stop = CLAUSE_END.search(low, end)
            done = stop.start() if stop else len(low)  # whole clauses, so that no trigger is cut off from its hit
            clause = EVERYBODY.sub("", BROKEN.sub("maim", SEPARATED.sub(r"werde \2\3\1en", low[left:done])))
            symbols = [self._tag(w) for w in WORD.findall(clause)]
            for transducer in GRAMMAR:
                symbols = transducer.run(symbols)
            found.update(symbols)
        return found

    def _tag(self, word: str) -> str:
        return _known_tag(word) or ("insult" if word.startswith(self._starts) else "word")

    def features(self, text: str) -> list[float]:
        found = self.symbols(text)
        return [1.0, *(math.log1p(found[name]) for name in FEATURES)]

    def score(self, text: str | None) -> float:
        return float(1 / (1 + math.exp(-float(np.dot(self.weights, self.features(text or ""))))))


def open_words(text: str) -> set[str]:
    """The words of a text that, were they insults, would be neither denied nor quoted."""
    found: set[str] = set()
    for clause in CLAUSE_END.split(text.lower().replace("\u2019", "'")):
        words = WORD.findall(clause)
        symbols = [_known_tag(w) or "insult" for w in words]
        if "negation" in symbols or "report" in symbols:
            for transducer in GRAMMAR:
                symbols = transducer.run(symbols)
        found.update(w for w, s in zip(words, symbols, strict=True) if s in ("insult", "aimed"))
    return found


def learn_beginnings(texts: list[str], labels: list[int], shortest: int = 3, longest: int = 12) -> list[str]:
    """Word beginnings that tell toxic texts from clean ones.

    Denied and quoted uses do not count, since the grammar tells them apart. A
    beginning counts if it is fifty times as common among toxic texts as among
    clean ones, and held by so many toxic texts that chance is ruled out for all
    beginnings tried together. Of beginnings that contain each other the one with most
    toxic texts is taken, or a longer one that has nearly as many.
    """
    def beginnings(text: str) -> set[str]:
        words = {w[:longest] for w in open_words(text) if len(w) >= shortest}
        return {w[:n] for w in words for n in range(shortest, len(w) + 1)}

    toxic = [t for t, y in zip(texts, labels, strict=True) if y]
    clean = [t for t, y in zip(texts, labels, strict=True) if not y]
    if not toxic or not clean:
        return []
    within = Counter()
    for text in toxic:
        within.update(beginnings(text))
    chance = math.log((len(toxic) + len(clean)) / len(toxic))
    least = max(4, math.ceil((math.log(len(within) + 1) + 2) / chance))
    frequent = {b for b, n in within.items() if n >= least}
    without = Counter()
    for text in clean:
        without.update(beginnings(text) & frequent)
    chosen: list[str] = []
    good = [b for b in frequent if 50 * without[b] * len(toxic) <= within[b] * len(clean)]
    for b in sorted(good, key=lambda b: (-within[b], -len(b), b)):
        if not any(b.startswith(c) or c.startswith(b) for c in chosen):
            chosen.append(max((c for c in good if c.startswith(b) and 20 * within[c] >= 19 * within[b]), key=len))
    return sorted(chosen)


def fit_weights(model: ToxicityModel, texts: list[str], labels: list[int], strength: float = 0.05) -> np.ndarray:
    """Logistic regression by Newton steps, drawn towards ``PRIOR`` with ``strength``."""
    x, y = np.array([model.features(t) for t in texts]), np.array(labels, dtype=float)
    w = PRIOR.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - y) + strength * (w - PRIOR)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)), gradient)
        w = w - np.clip(step, -2, 2)
    return w


def fit(docs: DataFrame, labels: DataFrame, usable, toxic_rows: int = 3000, clean_rows: int = 5000) -> ToxicityModel:
    """Learn from at most ``toxic_rows`` and ``clean_rows`` labelled documents."""
    sample = labelled_sample(docs, labels, "toxic", usable, {1: toxic_rows, 0: clean_rows}).toPandas().sort_values("_id")
    texts, marks = sample["text"].tolist(), sample["label"].tolist()
    model = ToxicityModel(learn_beginnings(texts, marks))
    if 0 < sum(marks) < len(marks):
        model.weights = fit_weights(model, texts, marks)
    return model


def score(text: Column, model: ToxicityModel) -> Column:
    """The toxicity of each text, 0 to 1."""
    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scores(text)
