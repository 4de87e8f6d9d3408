import random
import re

import numpy as np
import pandas as pd
import pytest

from coverlake.llm.repeats import planes
from coverlake.llm.similar_sets import Segments, _folded, _groups, _open_pairs, _short, link_similar, sketch


def near_copies():
    """Texts with groups of edited copies of every size; made up for the test."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    docs = []
    for group in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([1, 3, 4, 5, 8, 12, 20, 40, 90, 200, 400]))]
        for _ in range(rng.choice([1, 2, 6, 14])):
            text = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                text[rng.randrange(len(text))] = rng.choice(words)
            docs.append((rng.randrange(10**9), rng.choice([" ", "\n"]).join(text).title() if group % 2 else " ".join(text)))
    return [*docs, (5, None), (6, ""), (7, " \t"), (8, "Only"), (9, "only")]


@pytest.mark.parametrize("block_bytes", [3000, 1 << 20])
def test_components_match_all_pairs(spark, block_bytes):
    docs = near_copies()
    sets = {}
    for doc_id, text in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
    label = {d: d for d in sets}

    def root(d):
        while label[d] != d:
            d = label[d]
        return d

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                label[y] = x
    rows = link_similar(spark.createDataFrame(docs, "doc_id long, text string"), block_bytes=block_bytes).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {d: (len(s), root(d)) for d, s in sets.items()}
    assert len({r.component_id for r in rows}) < len(rows) * 0.6


def test_sketches_never_overstate_and_mostly_tell_sets_apart():
    rng = np.random.default_rng(5)
    for size in (1, 30, 700, 40_000):
        members = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64)
        for shift in (0, size // 10, size // 2, size):
            a, b = members[:size], members[shift:shift + size + size // 5]
            x, y = sketch(a), sketch(b)
            n = min(len(x), len(y))
            differ = int(np.bitwise_count(_folded(x, n) ^ _folded(y, n)).sum())
            true = len(np.setxor1d(a, b))
            assert differ <= true
            if size > 100 and shift >= size // 2:
                assert differ > 0.4 * size


def test_empty_table(spark):
    assert link_similar(spark.createDataFrame([], "doc_id long, text string, block string")).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 6])
def test_short_sets_share_keys_only_with_near_ones(size):
    """Thousands of different short texts must not meet in one group."""
    rng = np.random.default_rng(size)
    segments = Segments(85, {Segments(85, largest=50).band(size): 5000}, 50)
    keys = np.concatenate([segments.keys(rng.integers(0, 1 << 63, size, dtype=np.uint64)) for _ in range(5000)])
    assert len(np.unique(keys)) >= len(keys) - 10


@pytest.mark.parametrize(("size", "extra", "changed"), [(300, 0, 1), (300, 0, 30), (300, 60, 0), (2000, 100, 150), (40, 0, 4), (9, 1, 0)])
def test_near_copies_form_a_group_per_segment_at_most(size, extra, changed):
    """However many buckets the keys are spread over: here each key has its own."""
    rng = np.random.default_rng(size + changed)
    segments = Segments(80, {band: 20_000 for band in range(60)}, 3000)
    members = rng.integers(0, 1 << 63, size + extra + changed, dtype=np.uint64)
    keys = [segments.keys(np.sort(s), marked=True) for s in (members[:size], members[changed:])]
    docs = np.repeat([1, 2], [len(k) for k in keys])
    rows = pd.DataFrame({"key": np.concatenate(keys), "doc_id": docs})
    groups = [_groups(pd.DataFrame({"keys": [_short(same["key"].to_numpy())], "docs": [planes(same["doc_id"].to_numpy())]}))
              for _, same in rows.groupby(rows["key"] // 4) if len(same) > 1]
    count, by_parts = segments.plans[segments.band(size)]
    assert not by_parts and 1 <= sum(map(len, groups)) <= count


COLUMNS = ["number", "doc_id", "component", "n_shingles", "content", "sketch"]


def test_a_pair_in_many_groups_is_looked_at_once():
    members = np.arange(40, dtype=np.uint64)
    rows = pd.DataFrame([(number, doc_id, doc_id, 40, 1, sketch(members)) for number in range(6) for doc_id in range(5) if doc_id != number],
                        columns=COLUMNS)
    pairs = sorted(map(tuple, _open_pairs(80)(rows).to_numpy().tolist()))
    assert pairs == [(2, 1), (3, 1), (3, 2), (4, 1), (4, 2), (4, 3)]


def test_each_text_of_a_repeated_id_is_looked_at():
    near, far = (sketch(np.arange(start, start + 40, dtype=np.uint64)) for start in (0, 100))
    texts = [(0, 40, 1, near), (1, 40, 1, near), (2, 40, 2, far), (2, 40, 1, near), (2, 40, 1, near), (3, 40, 2, far)]
    rows = pd.DataFrame([(7, doc_id, doc_id, *text) for doc_id, *text in texts], columns=COLUMNS)
    assert set(map(tuple, _open_pairs(80)(rows).to_numpy().tolist())) == {(2, 1), (3, 2)}
