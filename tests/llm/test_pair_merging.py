"""Pair merging against the tokenizers library; the texts are made up for the test."""

import json
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverlake.llm import pair_merging
from coverlake.llm.tokens import default_tokenizer

TEXTS = [None, "", " ", "a", "It's  a\n\ntest, isn't it? \t12 a1b2 x-y_z (café) DON'T 'll'LL", "<|endoftext|>", "a <|endoftext|><|endoftext|>b",
         "<|endoftext", "x" * 3000, "ab" * 2000 + " " * 50 + "é" * 700, "\x1c a\x1fb \x85 x\xa0 y  z ٣ ½²ª 中文字 漢 字", "\U0001f600 ́a\x00"]


def test_ids_and_texts_match_the_library(spark):
    rng = random.Random(6)
    signs = "aeghilnorstä'é.,!?-  \n\t0123456789中\xa0 ñß<|>"
    texts = TEXTS + ["".join(rng.choices(signs, k=rng.randint(1, 300))) for _ in range(300)] * 2
    path = default_tokenizer()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = docs.select("doc_id", pair_merging.encode(F.col("text"), path).alias("ids"))
    library = Tokenizer.from_file(path)
    for r in coded.select("*", pair_merging.decode(F.col("ids"), path).alias("text")).collect():
        assert r.ids == library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.text == library.decode(r.ids, skip_special_tokens=False) == (texts[r.doc_id] or "")
    assert docs.limit(0).select(pair_merging.encode(F.col("text"), path)).count() == 0
    broken = spark.createDataFrame([([8582, 999_999, -1, 64],), (None,)], "ids array<int>")  # the first id is half a character
    assert [r[0] for r in broken.select(pair_merging.decode(F.col("ids"), path)).collect()] == [library.decode([8582, 64]), ""]


def test_other_kinds_of_tokenizers_are_refused(scratch):
    with open(default_tokenizer(), encoding="utf-8") as file:
        rules = json.load(file)
    rules["pre_tokenizer"]["add_prefix_space"] = True
    with open(f"{scratch}/other.json", "w", encoding="utf-8") as file:
        json.dump(rules, file)
    with pytest.raises(ValueError, match="byte-level"):
        pair_merging.PairMerger(f"{scratch}/other.json")
