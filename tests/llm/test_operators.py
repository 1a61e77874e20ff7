"""Operators on documents against brute force, on small rows made up for the tests."""

import collections
import hashlib
import itertools
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from wreckyard.llm import contamination, exact, language, mixing, near, pages, passages, secret_scan, toxicity

LONG = " ".join(["long text"] * 12)
LINKS = "<li><a>Some other page</a></li>" * 4
COLUMNS = "doc_id long, text string, lang string, source string, found string, slot long"


def table(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "own", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(1, 7))) for _ in range(400)]
    made = [" ".join(draw.choices(words, k=draw.choice([1, 3, 5, 20, 60, 200]))) for _ in range(60)]
    for text in made[:20]:
        changed = text.split()
        for _ in range(len(changed) // 40):
            changed[draw.randrange(len(changed))] = draw.choice(words)
        made += [text, " ".join(changed).upper()]
    return [None, "", " \n", "é ß 東京", "x" * 50_000, *made]


def test_fuse_filter_has_no_false_negatives():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000, dtype=np.uint64)
    for n in (1, 2, 10, 1000, 10_000):
        made = exact.FuseFilter.build(keys[:n])
        assert made.may_hold(keys[:n]).all()
        assert made.may_hold(keys[10_000:]).mean() < 0.02


def test_equal_texts_keep_the_largest_id(spark, texts):
    docs = table(spark, texts)
    same = collections.defaultdict(list)
    for i, t in enumerate(texts):
        same[t or ""].append(i)
    want = {(i, max(ids), len(ids), i == max(ids)) for ids in same.values() for i in ids}
    got = exact.equal_texts(*exact.halves(docs))
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in got.collect()} == want
    kept = exact.without_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in same.values())


def test_equal_texts_compare_bytes_when_digests_collide(spark):
    from pyspark.sql import functions as F

    docs = table(spark, ["ab", "cd", "ab", "cd", "ef"])
    got = exact.equal_texts(*exact.halves(docs), digest=F.lit("one"))
    assert {r.doc_id: r.keep_id for r in got.collect()} == {0: 2, 1: 3, 2: 2, 3: 3, 4: 4}


def test_near_duplicates_equal_all_pairs(spark, texts):
    sets = {}
    for i, t in enumerate(texts):
        w = [x for x in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = near.near_duplicates(table(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(sets[i]), g, i == g) for i, g in group.items()}


def test_benchmark_windows_equal_a_plain_search(spark, texts):
    long = next(t for t in texts if t and len(t.split()) == 200).split()
    items = [("a", " ".join(long[20:50])), ("b", " ".join(long[40:45])), ("b", "nowhere to be found"), ("c", None), (None, "é ß"), ("d", long[3] + " " + long[3])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    want = set()
    for i, t in enumerate(texts):
        w, hit, found = split(t), set(), set()
        for item, text in items:
            v = split(text)
            size = min(13, len(v))
            for a, b in itertools.product(range(len(v) - size + 1), range(len(w) - size + 1)) if v else ():
                if v[a : a + size] == w[b : b + size]:
                    hit.update(range(b, b + size))
                    found |= {item} - {None}
        want.add((i, len(w), len(hit), tuple(sorted(found))))
    for block in (10, 1 << 20):
        got = contamination.find_benchmark(table(spark, texts), benchmark, ["doc_id"], block_bytes=block)
        assert {(r[0], r[1].n_words, r[1].n_hit, tuple(r[1]["items"])) for r in got.collect()} == want
    assert contamination.find_benchmark(table(spark, texts), benchmark.limit(0), ["doc_id"]).where("found_.n_hit > 0").count() == 0


def test_shared_passages_resist_insertions(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(2, 9)))
    own = [" ".join(word() for _ in range(150)) for _ in range(12)]
    passage = " ".join(word() for _ in range(80))
    texts = [f"{t[: 31 * i]} {passage} {t}" if i < 6 else t for i, t in enumerate(own)] + [None, ""]
    got = passages.shared_passages(table(spark, texts)).collect()
    assert {r.doc_id for r in got} == set(range(6))
    assert {r.doc_id for r in got if r.repeat} == set(range(1, 6))
    assert all(texts[r.doc_id].encode()[r.start : r.stop].decode() in f" {passage} " for r in got)


def test_passages_of_over_50_words_are_found_wherever_chunks_end(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choices("abcdefghijklmnop", k=draw.randint(1, 5)))
    some = lambda n: " ".join(word() for _ in range(n))
    texts, want = [], {}
    for i in range(400):
        n = 51 if i % 2 else 50
        passage = some(n)
        for _ in range(2):
            before = some(draw.randint(1, 40)) + f" {len(texts)} "
            if n == 51:
                want[len(texts)] = (len(before), len(before) + len(passage), 51)
            texts.append(f"{before}{passage} {len(texts)} {some(20)}")
    got = passages.shared_passages(table(spark, texts)).collect()
    assert {r.doc_id: (r.start, r.stop, r.n_words) for r in got} == want
    assert {(r.first_doc, r.repeat) for r in got} == {(i - i % 2, i % 2 == 1) for i in want}


def test_mixture_follows_its_weights(spark):
    draw = random.Random(4)
    for weights in ([5, 3, 1.5, 0.01], [0.33, *[0.67 / 1200] * 1200], [draw.random() for _ in range(20)]):
        total, counts = sum(map(Fraction, weights)), [0] * len(weights)
        for source, block, slot, balanced in itertools.islice(mixing.schedule(weights, [10**9] * len(weights)), 20_000):
            assert (block, balanced) == (counts[source], True)
            counts[source] += 1
            assert abs(counts[source] - (slot + 1) * Fraction(weights[source]) / total) < 1
            if slot % 500 == 0:
                assert all(abs(n - (slot + 1) * Fraction(w) / total) < 1 for n, w in zip(counts, weights, strict=True))
    placed = list(mixing.schedule([1, 1, 2], [2, 50, 3]))
    assert [slot for _, _, slot, _ in placed] == list(range(55))
    assert len({(source, block) for source, block, _, _ in placed}) == 55
    assert 5 < sum(balanced for *_, balanced in placed) < 10
    docs = table(spark, ["word " * (i % 40) for i in range(300)])
    got = mixing.interleave(docs, {"s0": 2.0, "s1": 1.0}, block_chars=300, run_chars=2000)
    assert got.columns == [*docs.columns, "block", "slot_", "place", "balanced"]
    rows = got.collect()
    assert sorted(r.doc_id for r in rows) == list(range(300))
    assert len({r.slot_ for r in rows}) == len({(r.source, r.block) for r in rows}) > 50
    assert mixing.interleave(docs.limit(0)).count() == 0


def test_languages_are_told_apart_and_mixed(spark):
    english = "the cat and the dog went with that thing to the other house "
    german = "der Hund und die Katze gehen nicht mit einem anderen Haus auf "
    rows = [(i, english * 3 if i % 2 else german * 3, "en" if i % 2 else "de") for i in range(40)]
    model = language.LanguageMixture.fit(spark.createDataFrame(rows, "id long, text string, lang string"))
    docs = table(spark, [english, german, english * 4 + german * 4, None, "", "123 !?", "\u00bd \u00b2 \u2167 _"])
    got = {r.doc_id: r for r in language.infer_languages(docs, ["doc_id"], model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 3, 4, 5, 6)] == ["en", "de", "und", "und", "und", "und"]
    assert set(got[2].mixture) == {"en", "de"} and 0.3 < got[2].score < 0.7


def test_a_text_may_mix_more_than_three_languages(spark):
    # The languages are made up for the test: each has letters of its own.
    draw = random.Random(7)
    some = lambda letters, n: " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))
    letters = {"aa": "abcd", "bb": "efgh", "cc": "ijkl", "dd": "mnop", "ee": "qrst"}
    rows = [(some(own, 200), lang) for lang, own in letters.items() for _ in range(5)]
    model = language.LanguageMixture.fit(spark.createDataFrame(rows, "text string, lang string"))
    mixed = " ".join(some(own, 100) for own in letters.values())
    shares = model.shares([mixed, some("abcd", 100), ""])
    assert np.allclose(shares[:, 0], 0.2, atol=0.03)
    assert np.allclose(shares[:, 1], [1, 0, 0, 0, 0])


def test_secrets(spark):
    # The credentials are made up for the test.
    draw = random.Random(2)
    secret = "".join(draw.choices("ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz23456789", k=40))
    samples = [("".join(draw.choices(secret_scan.ALPHABET[:62], k=30)), True) for _ in range(300)] + [("the_long_identifier_of_some_ordinary_thing", False)] * 300
    models = secret_scan.CharacterModels.fit(spark.createDataFrame(samples, "text string, is_random boolean"))
    text = f"é Password = 'hunter2hunter2' {secret} the_other_ordinary_identifier 0123456789abcdef AKIAABCDEFGHIJKLMN token: short"
    got = secret_scan.find_secrets(table(spark, [text, None, ""]), ["doc_id"], models).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start : s.stop]) for s in got[0].found] == [
        ("assign", "Password = 'hunter2hunter2"), ("random", secret), ("hex", "0123456789abcdef"), ("access", "AKIAABCDEFGHIJKLMN"),
    ]
    assert got[1].found == got[2].found == []


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<html><nav><a>Home</a></nav></html>", ""),
        ("<nav>Menu</nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>Four</article><footer>End</footer>", "A & B\n\nOne two three\n\nFour"),
        ("<script>var t='</p>';</script><div class='ad'>Buy</div><article><p>Text</p><form>Name</form><section id=comments><article><p>Me too</article></section></article>", "Text"),
        (f"<div class=menu>Menu</div><div><p>{'long text ' * 12}</p><p>Short.</p></div><div class='cookie-notice'>Accept</div>", f"{('long text ' * 12).strip()}\n\nShort."),
        ("<article><p>Cut off <b>here &am", "Cut off here &am"),
        (f"<div class='page has-sidebar'><h1>Title</h1><p>{LONG}</p><div class=sidebar><p>More</p></div><p>End.</p></div><div class=ad>Buy</div>", f"Title\n\n{LONG}\n\nEnd."),
        (f"<article><p>{LONG}</p><div id=social-science><p>{LONG}</p></div><div class=cookie-notice>{LONG}</div></article>", f"{LONG}\n\n{LONG}"),
        (f"<article><ul>{LINKS}</ul><h1><a>Title</a></h1><p>By A<p>Today<p>{LONG}</p><p><a>Inner link</a></p><p>End.</p><ul>{LINKS}</ul></article>", f"Title\n\nBy A\n\nToday\n\n{LONG}\n\nInner link\n\nEnd."),
        (f"<article><p>Notice</p><ul>{LINKS}</ul><p>{LONG}</p></article><p>{LONG}</p>", LONG),
        (f"<article><h2>Title</h2><p>By A</p><p>Today</p><p>{LONG}</p></article>", f"Title\n\nBy A\n\nToday\n\n{LONG}"),
        (f"<article><p>Short one</p><p>two</p><p>three</p><p>four</p><p>{LONG}</p></article>", f"Short one\n\ntwo\n\nthree\n\nfour\n\n{LONG}"),
        (f"<article><p>{LONG}</p>{'<p><a>Inner</a></p>' * 3}<p>The end.</p><ul>{LINKS}</ul><p>Accept</p></article>", f"{LONG}\n\nInner\n\nInner\n\nInner\n\nThe end."),
        ("<article><p>Text <span class=ad>Buy</span>goes on</article>", "Text goes on"),
        (f"<div id=header><p>{LONG}</p></div><div class=comments><p>{LONG * 3}</p></div>", LONG),
    ],
)
def test_main_text(html, text):
    assert pages.main_text(html) == text


def test_clause_patterns():
    # The insult is made up for the test.
    clauses = toxicity.ClauseGrammar({"zorg": "insult"})
    names = lambda text: {p for p, n in zip(toxicity.PATTERNS, clauses.patterns(text, {}), strict=True) if n}
    assert names("A zorg.") == {"insult"}
    assert names("You are a zorgling") == {"targeted insult"}
    assert names("This is not zorg. Fine") == {"negated insult"}
    assert names("She said: well. They said zorg") == {"reported insult"}
    assert names("I will hurt you") == {"threat"}
    assert names(None) == names("") == set()


def test_rare_insults_are_learned_beside_many_frequent_ones(spark):
    # The insults are made up for the test.
    draw = random.Random(8)
    word = lambda letters: "".join(draw.choices(letters, k=8))
    frequent, rare, clean = [word("abcdefghijkl") for _ in range(450)], [word("mnopq") for _ in range(5)], [word("uvwxyz") for _ in range(40)]
    toxic = [draw.sample(frequent, 90) for _ in range(200)]
    for insult in rare:
        for words in draw.sample(toxic, 20):
            words.append(insult)
    rows = [(1, " ".join(words)) for words in toxic] + [(0, " ".join(draw.sample(clean, 30))) for _ in range(200)]
    stems = toxicity.learn_stems(spark.createDataFrame(rows, "toxic int, text string"))
    kinds = toxicity.ClauseGrammar(stems)
    assert {kinds.word_class(w) for w in frequent + rare} == {"insult"}
    assert not any(a != b and b.startswith(a) for a in stems for b in stems)


def test_digest_is_sha256_of_the_text(spark):
    got = exact.equal_texts(*exact.halves(table(spark, ["é", None]))).orderBy("doc_id").collect()
    assert [r.digest for r in got] == [hashlib.sha256(t.encode()).hexdigest() for t in ("é", "")]
