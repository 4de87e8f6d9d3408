import random
import re

import numpy as np
import pytest

from coverlake.llm import repeats
from coverlake.llm.repeated_passages import remove_repeated_passages
from coverlake.llm.repeated_strings import remove_repeated_strings


def made_up_docs():
    """Texts of a small vocabulary that share passages, lines and whole copies; made up for the test."""
    rng = random.Random(5)
    words = [a + b for a in "th on er an re".split() for b in "ing ed ly s at".split()] + ["é", "the", "a"]

    def say(n):
        return " ".join(rng.choice(words) for _ in range(n))

    shared = [say(n) for n in (49, 50, 51, 60, 90, 130)]
    docs = []
    for i in range(60):
        text = say(rng.randint(0, 90))
        for _ in range(rng.randint(0, 3)):
            text += rng.choice([" ", "\n", "  "]) + rng.choice(shared) + " " + say(rng.randint(0, 40))
        docs.append((i * 3 % 61, text))
    docs += [(100, docs[3][1]), (101, docs[3][1]), (102, None), (103, ""), (104, " \n\t "), (105, "x"),
             (106, "a " * 300), (107, "a " * 120), (108, docs[7][1].replace("the", "teh")), (-5, docs[9][1])]
    return docs


def covered(units_by_doc, window):
    """Brute force: mark every unit under a window that starts in a document with a smaller id."""
    first = {}
    for doc, units in units_by_doc.items():
        for i in range(len(units) - window + 1):
            key = tuple(units[i:i + window])
            first[key] = min(first.get(key, doc), doc)
    out = {}
    for doc, units in units_by_doc.items():
        gone = [False] * len(units)
        for i in range(len(units) - window + 1):
            if first[tuple(units[i:i + window])] < doc:
                gone[i:i + window] = [True] * window
        out[doc] = gone
    return out


@pytest.mark.parametrize("block_bytes", [2000, 1 << 20])
def test_repeated_passages_match_brute_force(spark, block_bytes):
    docs = made_up_docs()
    words = {d: re.findall(r"[^\x20\x09-\x0D]+", t or "") for d, t in docs}
    gone = covered(words, 50)
    assert any(map(any, gone.values()))
    rows = remove_repeated_passages(spark.createDataFrame(docs, "doc_id long, text string"), block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept).decode()) for r in rows} == {
        d: (len(w), sum(gone[d]), " ".join(x for x, g in zip(w, gone[d], strict=True) if not g)) for d, w in words.items()}


@pytest.mark.parametrize("block_bytes", [2000, 1 << 20])
def test_repeated_strings_match_brute_force(spark, block_bytes):
    docs = made_up_docs()
    data = {d: (t or "").encode() for d, t in docs}
    gone = covered(data, 50)
    rows = remove_repeated_strings(spark.createDataFrame(docs, "doc_id long, text string"), block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == {
        d: (len(b), sum(gone[d]), sum(g and not (i and gone[d][i - 1]) for i, g in enumerate(gone[d])),
            bytes(x for x, g in zip(b, gone[d], strict=True) if not g)) for d, b in data.items()}


def test_places_beyond_the_packed_bits(monkeypatch):
    """A sequence longer than the places that fit is searched like a short one."""
    monkeypatch.setattr(repeats, "PLACE_BITS", 8)
    text = np.random.default_rng(8).integers(0, 1 << 63, 3000, dtype=np.uint64)
    text[2500:2600] = text[:100]
    found = repeats.stretches(text, np.array([1250, 1750]), 50, 20)
    places = repeats.smallest_grams(text, 31)
    kept = text & ~np.uint64(255)
    assert len(places) == 2970 and all(kept[p] == kept[i:i + 31].min() and i <= p < i + 31 for i, p in enumerate(places))
    assert set(found.whole[found.doc == 0]) & set(found.whole[found.doc == 1])


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string, block int, kept string")
    assert remove_repeated_passages(none).count() == remove_repeated_strings(none).count() == 0
