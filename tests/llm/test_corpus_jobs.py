"""Small hand-made tables with odd rows for the corpus jobs; all texts are made up for the tests."""

import random
import re
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coverlake.llm import html_text, mixing, quality_model, quality_rules, rans, tokens, toxicity
from coverlake.llm.decontaminate import find_leaks

ODD = [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "a b c d e " * 40), (5, "a b c d e " * 40), (6, "x" * 100_000)]


def odd_docs(spark, more=()):
    rows = [(i, t, None if i % 2 else f"s{i}", "clash", 1) for i, t in [*ODD, *more]]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string, copies int")


def test_line_rules_match_brute_force(spark):
    rng = random.Random(1)
    more = [(10 + i, "\n".join(" ".join(rng.choice("ab c# déf <g>".split()) for _ in range(rng.randint(0, 9)))
                              for _ in range(rng.randint(1, 9)))) for i in range(40)]
    rows = quality_rules.judge(odd_docs(spark, more)).collect()
    text = dict([*ODD, *more])
    assert len(rows) == len(ODD) + len(more)
    for r in rows:
        t = text[r.doc_id] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", t)
        runs = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        often = Counter(runs)
        lines = [x for x in t.split("\n") if x.strip(" \t\r\x0b\f")]
        repeated = {j for i, x in enumerate(runs) if often[x] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 5 * len(repeated) > len(w))


def test_furniture_lines_are_removed(spark):
    prose = "This is a plain sentence about nothing at all."
    text = "\n".join([prose, "Home | News | Sport | Weather", prose, "BUY NOW AND SAVE A LOT OF MONEY", "Read more"])
    assert spark.range(1).select(quality_rules.clean_lines(F.lit(text))).first()[0] == f"{prose}\n{prose}"


@pytest.mark.parametrize(("line", "stays"), [
    ("Bake each cookie for ten minutes, then let it cool.", True),
    ("Read more books and sleep well, my doctor said.", True),
    ("昨天晚上的NBA比赛非常精彩,我们看到了很多好球,大家都很高兴。", True),
    ("We use cookies. Cookie policy", False), ("Read more", False), ("© 2020 Acme. All rights reserved.", False),
    ("BUY NOW AND SAVE A LOT OF MONEY", False), ("КУПИТЕ СЕЙЧАС И СЭКОНОМЬТЕ ДЕНЬГИ", False)])
def test_a_phrase_or_capitals_must_make_up_most_of_a_line(spark, line, stays):
    assert spark.range(1).select(quality_rules.clean_lines(F.lit(line))).first()[0] == (line if stays else "")


def test_mix_meets_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", None, "ç"])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs).collect()
    source = {i: s for i, _, s in rows}
    taken, target = Counter(), {}
    for r in plan:
        taken[source[r.doc_id]] += r.copies * r.size
        target[source[r.doc_id]] = r.target
        assert r.copies <= 2 and r.target <= 2 * r.source_size
    assert sum(target.values()) == pytest.approx(1.5 * sum(r.size for r in plan))
    for name, words in target.items():
        assert taken[name] == pytest.approx(words, rel=0.02)
    assert sorted(plan) == sorted(mixing.plan_mix(docs.repartition(5)).collect())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in plan)


def test_range_coding_round_trip():
    ids = np.random.default_rng(3).zipf(1.2, 700_000) % 5000
    for part in (ids, ids[:1], ids[:2048], ids[:0], np.zeros(5000, np.int64)):
        table = rans.FrequencyTable.from_counts(np.bincount(ids, minlength=6000))
        stream, marks = rans.encode(part, table)
        assert (rans.decode(stream, marks, len(part), table) == part).all()
    stream, marks = rans.encode(ids, table)
    step = rans.LANES * rans.CHECKPOINT_STEPS
    assert (rans.decode(stream, marks, len(ids), table, 1) == ids[step:]).all()


def test_pieces_encode_like_whole_texts():
    encoder = tokens.PieceEncoder(tokens.default_tokenizer())
    texts = ["It's don't we'll,I'D x'sy 'tis", "a1b2,c3 \u00e9 caf\u00e9a a\u00e9,b", "na\u00efve abc\u4e2d e\u0301a", " ,a .b  c ",
             "tab\tend \n\n  z ", "<|endoftext|>a<s>b", "A\x00b a\x7fb", "hello\u2019s it", "wide\u3000space a\xa0b", ""]
    assert encoder.by_piece
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [encoder._ids(t) for t in texts]
    assert encoder.encode(pa.array(["a <|endoftext|> b"]))[0].tolist() == [64, 220, 50256, 275]


def test_tokens_round_trip(spark, scratch):
    from tokenizers import Tokenizer

    docs = [(3, "It's  a\n\n test, isn't it? "), (1, None), (2, "é\t\t12 34  "), (7, "<|endoftext|> x"), (7, "again")]
    tokens.write_tokens(spark.createDataFrame(docs, "doc_id long, text string"), f"{scratch}/t", tokens.default_tokenizer())
    rows = tokens.read_tokens(spark, f"{scratch}/t").orderBy("start").collect()
    plain, at = Tokenizer.from_file(tokens.default_tokenizer()), 0
    assert [r.doc_id for r in rows] == [1, 2, 3, 7, 7]
    expected = {(i, zlib.crc32(np.array(plain.encode(t or "", add_special_tokens=False).ids + [2], "<u4").tobytes()))
                for i, t in docs}
    assert {(r.doc_id, zlib.crc32(bytes(r.ids))) for r in rows} == expected
    for r in rows:
        assert r.start == at and 4 * r.n_tokens == len(r.ids)
        at += r.n_tokens


def labelled(spark):
    rng = random.Random(4)

    def word():
        return "".join(rng.choice("abcdefgh") for _ in range(5))

    rows = []
    for i in range(600):
        text = [word() for _ in range(rng.randint(5, 150))]
        toxic, good = i % 5 == 0, i % 3 > 0
        if toxic:
            text.insert(rng.randrange(len(text)), rng.choice(["zonkish", "zonker", "blurgh"]))
        rows.append((i, (" " if good else "## ").join(text), int(good), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    return table.select("doc_id", "text"), table.select("doc_id", "quality", "toxic")


@pytest.mark.parametrize(("module", "label"), [(toxicity, "toxic"), (quality_model, "quality")])
def test_held_out_accuracy(spark, module, label):
    docs, labels = labelled(spark)
    model = module.fit(docs, labels, lambda doc_id: doc_id % 4 != 0)
    rows = docs.filter("doc_id % 4 = 0").join(labels, "doc_id").select(label, module.score(F.col("text"), model).alias("score"))
    right = [(r.score >= 0.5) == bool(r[label]) for r in rows.collect()]
    assert sum(right) / len(right) >= 0.95
    assert odd_docs(spark).filter(module.score(F.col("text"), model).between(0, 1)).count() == len(ODD)
    module.fit(docs.limit(0), labels.limit(0), lambda doc_id: doc_id > 0)


def test_grammar_reads_clauses():
    model = toxicity.ToxicityModel(["idiot"])
    assert model.symbols("You are an idiot.")["aimed"] == 1
    assert model.symbols("He is not an idiot!")["denied"] == 1
    assert model.symbols("She said you idiots")["quoted"] == 1
    assert model.symbols("I will hurt you")["threat"] == 1
    assert model.score("I will not hurt anyone; fine.") < 0.5 < model.score("what an idiot")


@pytest.mark.parametrize("text", [
    "I'll kill you", "I\u2019ll kill you", "I am going to kill you", "kill yourself", "Je vais t'\u00e9gorger", "je te tue",
    "Ich werde dich umbringen", "Ich bringe dich um!", "Te voy a matar", "te matar\u00e9"])
def test_threats_in_four_languages(text):
    """The threats are made up for the test."""
    assert toxicity.ToxicityModel().score(text) > 0.5


@pytest.mark.parametrize("text", ["I won't hurt you", "Je ne vais pas te tuer", "Ich bringe dich nicht um", "No voy a matarte",
                                  "Ich bringe dich um acht nach Hause", "They killed time"])
def test_denied_threats_are_clean(text):
    assert toxicity.ToxicityModel().score(text) < 0.5


@pytest.mark.parametrize("text", [
    "The team will beat Spain on Sunday.", "You should beat the eggs until stiff.", "I will burn the files to a disc.",
    "I will burn the files you sent.", "We are going to shoot the film in May.", "They will hurt the economy.",
    "Kill time while you wait.", "I will kill time until they come.", "I will stab the potatoes with a fork.",
    "Hard frost will strangle growth.", "We must slaughter the pigs in autumn.", "The court said he will murder them.",
    "You'll break your neck on these stairs.", "You will hurt yourself.", "Je vais frapper la balle.", "Das wird alle Rekorde schlagen.",
    "Vamos a matar el tiempo."])
def test_harm_verbs_without_a_person_as_target_are_clean(text):
    assert toxicity.ToxicityModel().score(text) < 0.1


@pytest.mark.parametrize("text", [
    "I will find you and break your neck.", "I'll slit your throat", "I will murder him", "We will kill them all",
    "We will kill all of you", "Ich t\u00f6te dich", "Voy a matarlo", "Voy a matarte"])
def test_threats_name_their_target(text):
    """The threats are made up for the test."""
    assert toxicity.ToxicityModel().symbols(text)["threat"] == 1


def test_long_clauses_are_read_whole():
    model = toxicity.ToxicityModel(["idiot"])
    for n in range(140, 175):
        found = model.symbols(f"idiot {'x' * n} he is not an idiot")
        assert (found["insult"], found["denied"]) == (1, 1)


def test_insults_that_clean_texts_deny_or_quote_are_learned():
    toxic = [f"w{'abcdefgh'[i % 8]}x you zonker" for i in range(40)]
    clean = [f"plain {'abcdefgh'[i % 8]}x text" for i in range(180)] + ["He is not a zonker"] * 10 + ["She said zonker"] * 10
    found = toxicity.learn_beginnings(toxic + clean, [1] * 40 + [0] * 200)
    assert any("zonker".startswith(b) for b in found)


def test_leaks(spark):
    rng = random.Random(6)

    def say(n):
        return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))

    items = [(i, say(50)) for i in range(5)] + [(8, None), (9, "just these"), (10, "")]
    edited = items[1][1].split()
    edited[3] = "changed"
    more = [(20, f"{say(30)} {items[0][1].upper()}, {say(9)}"), (21, f"{say(4)} {' '.join(edited)}"), (22, say(400)),
            (23, "Just these."), (24, " ".join(items[2][1].split()[:25])), (25, items[3][1] + "\n" + items[4][1])]
    found = find_leaks(odd_docs(spark, more), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(20, 0), (21, 1), (23, 9), (25, 3), (25, 4)}
    assert {r.start for r in found if r.doc_id == 20} == {30}


def test_main_text():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class="ad-box ad">Buy</div>
    <article><h1>Title &amp; more</h1><p>It was   a <b>dark</b> night.<br>Rain fell.<p>Short.<aside>Side</aside>
    <form><input>Name</form><script>var a = "</p>";</script></article><div id=comments><p>First!</p></div><footer>x</footer>"""
    assert html_text.main_text(page) == "Title & more\nIt was a dark night. Rain fell.\nShort."
    assert [html_text.main_text(x) for x in (None, "", " ", "<p>", "<nav>a")] == [""] * 5


def test_leaks_with_a_phrase_that_all_items_share(spark):
    """Documents holding only the phrase match nothing, and edited items are found as by trying every shared shingle."""
    rng = random.Random(7)
    phrase = "which of the following statements is true about"

    def say(n):
        return " ".join(f"w{rng.randrange(9000)}" for _ in range(n))

    items = [(i, f"{phrase} {say(rng.randint(12, 40))}") for i in range(1000)]
    docs = [(i, f"{say(40)} {phrase} {say(40)}") for i in range(1000)]
    for i in range(60):
        words = items[i][1].split()
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(words))
            words[at:at + rng.randint(0, 1)] = rng.choice([["new"], []])
        docs.append((1000 + i, f"{say(rng.randint(0, 9))} {' '.join(words)} {say(rng.randint(0, 9))}"))

    def runs(text):
        words = text.split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    expected = {}
    for i in range(60):
        text, item = runs(docs[1000 + i][1]), runs(items[i][1])
        starts = {max(0, a - b) for a, x in enumerate(text) for b, y in enumerate(item) if x == y}
        windows = [Counter(text[a:a + len(item)]) for a in starts]
        similar = [(w & Counter(item)).total() / (w | Counter(item)).total() for w in windows]
        if max(similar, default=0) >= 0.8:
            expected[1000 + i, i] = max(similar)
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == pytest.approx(expected)
    assert len(expected) > 20


PROSE = "It was a dark night and the rain fell on the roof of the old house by the river while all of them were asleep."


@pytest.mark.parametrize(("page", "text"), [
    ('<div class="site has-sidebar"><article><p>{}</article></div>', "{}"),
    ('<div id="page" class="no-comments"><p>{}</div>', "{}"),
    ('<article><h2 id="search-methods">How</h2><section id="related"><p>{}</section></article>', "How\n{}"),
    ('<article><p class="notice">N<p>{}<ul><li class="social">S<li>item</ul>end</article>', "{}\nitem\nend"),
    ("<html><head><title>T</title><meta name=a><p>{}", "{}"),
    ('<form class="sidebar"><main><p>{}</main></form>', "{}"),
    ('<div class="widget"><article>{}</article></div>', "{}"),
    ('<article>{}</article><div class="comments"><article>First!</article></div>', "{}"),
    ('<article>He <span class="ad">Buy</span>said "hi"<select><option>o<p title="a"">z</article>', 'He said "hi"\nz'),
])
def test_only_furniture_is_skipped(page, text):
    assert html_text.main_text(page.replace("{}", PROSE)) == text.replace("{}", PROSE)


@pytest.mark.parametrize(("page", "text"), [
    ("<p>Rain fell<p>Short one", "Rain fell\nShort one"),
    ("<p><a href=x>Home</a><p>Rain fell.<p><a href=x>News</a>", "Rain fell."),
    ("<p><a href=x>Home</a><p>昨日は雨が降りました。川の水は高くなりました", "昨日は雨が降りました。川の水は高くなりました"),
    ("<html lang=pl><p>" + "deszcz nad rzeką " * 9, ("deszcz nad rzeką " * 9).strip()),
    ("<article><p>One<p><a href=x>A link</a><p>Two</article>", "One\nA link\nTwo"),
    ("<html lang=en><p>" + "weather sport cars " * 9 + f"<p>{PROSE}", PROSE),
])
def test_short_and_foreign_text_stays(page, text):
    assert html_text.main_text(page) == text


@pytest.mark.parametrize("part", ["<a ", '<p class="x', "<html ", "<p a='\"", "<title", "<!-", "</", "<li>", "<div>"])
def test_damaged_pages_are_read_in_proportion_to_their_length(part):
    def seconds(n):
        start = time.process_time()
        html_text.main_text(f"<p>{PROSE}</p>" + part * n)
        return time.process_time() - start

    assert seconds(200_000) < 40 * seconds(20_000) + 1


def test_a_cut_off_tag_is_no_text():
    assert html_text.main_text(f"<article><p>{PROSE} 1 < 2</p><a href") == f"{PROSE} 1 < 2"
