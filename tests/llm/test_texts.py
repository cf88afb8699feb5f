"""Text-preparation operators against brute force, exact round trips and held-out accuracy, on rows built here."""

from __future__ import annotations

import collections
import os
import random

import numpy as np
import pytest

import corpus_pipeline
from lakeshore.llm import (
    decontamination,
    fingerprints,
    html_text,
    jaccard_join,
    language,
    ngram_lm,
    packing,
    quality,
    samples,
    token_counts,
    url_filter,
)
from lakeshore.llm.elias_fano import EliasFano

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")
DOCS = "doc_id long, text string, lang string, items string, extra int"


def texts() -> list[str | None]:
    """Made-up texts: null, empty, odd white space, near copies, repeats and one very long word."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    base = [word() for _ in range(120)]
    edited = [[*base[:60], "changed", *base[61:]], [*base[:100], "x", "y"], base[:70]]
    other = [" ".join(word() for _ in range(n)) + "." for n in (3, 5, 40, 700)]
    return [None, "", " \n\t ", " ".join(base), " ".join(base), *map(" ".join, edited), *other, "One two", "one TWO", "<|endoftext|>  x\x1cy z", "=" * 5000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, "aa", "clash", i) for i, t in enumerate(texts())], DOCS).cache()


def test_windows_are_found_and_cut(spark, docs):
    words = texts()[3].split()
    items = spark.createDataFrame([(7, " ".join(words[20:35])), (8, "One, two!"), (9, None), (7, " ".join(words[20:35]))], "item_id long, text string")
    windows = {tuple(decontamination.words_of(w.encode())): i for i, w in [(8, "one two")] + [(7, " ".join(words[k : k + 10])) for k in range(20, 26)]}
    found = {r["doc_id"]: r for r in decontamination.find_overlap(docs, items).collect()}
    for i, text in enumerate(texts()):
        own = decontamination.words_of((text or "").encode())
        hit, ids = set(), set()
        for k in range(len(own)):
            for window, item in windows.items():
                if tuple(own[k : k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    ids.add(item)
        assert (found[i * 3]["n_words"], found[i * 3]["n_hit"], found[i * 3]["items"]) == (len(own), len(hit), sorted(ids))
    clean = decontamination.remove_overlap(docs, items)
    assert clean.columns == docs.columns
    assert {r["n_hit"] for r in decontamination.find_overlap(clean, items).collect()} == {0}
    assert clean.where("doc_id = 9").count() == 1 and clean.where("doc_id in (36, 39)").count() == 0
    assert decontamination.find_overlap(docs, items.limit(0)).where("n_hit > 0").count() == 0


@pytest.mark.parametrize("words_at_once", [500_000, 12])
def test_cuts_do_not_depend_on_the_size_of_the_benchmark(spark, monkeypatch, words_at_once):
    """Made-up texts: passages of two items in one document, and one that closes up when another is cut."""
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", words_at_once)
    one, two = [f"a{i}" for i in range(12)], [f"b{i}" for i in range(12)]
    other = [f"c{i}" for i in range(60)]
    items = spark.createDataFrame([(1, " ".join(one)), (2, " ".join(two))], "item_id long, text string")
    texts = {
        1: " ".join([*one, *other[:9], *two]),  # 24 of 33 words
        2: " ".join([*one, *other, *two]),
        3: " ".join([*other[:20], *one[:6], *two, *one[6:], *other[20:]]),
        4: " ".join(other), 5: None, 6: "", 7: " ".join([*one, *other, *two]),
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, n_chars int")
    clean = {r["doc_id"]: (r["text"], r["n_chars"]) for r in decontamination.remove_overlap(docs, items).collect()}
    rest, split = " ".join(other), f"{' '.join(other[:20])}\n{' '.join(other[20:])}"
    words = {i: " ".join((t or "").split()) for i, (t, _) in clean.items()}
    assert words == {2: rest, 3: " ".join(split.split()), 4: rest, 5: "", 6: "", 7: rest}
    assert clean[5] == (None, 0) and clean[6] == ("", 0) and clean[4] == (rest, len(rest))


@needs_vocabulary
def test_token_counts_and_packed_ids_equal_the_library(docs):
    from tokenizers import Tokenizer

    path = f"{FOLDER}/byte_bpe_50k.json"
    counted = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    library = Tokenizer.from_file(path)
    assert counted == {i * 3: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(texts())}
    path = f"{FOLDER}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs, path, window=256).orderBy("sequence_id", "offset").collect()
    ids, ends = collections.defaultdict(list), collections.Counter()
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        assert p["start"] == len(ids[p["doc_id"]])
        ids[p["doc_id"]] += np.frombuffer(p["ids"], "<u4").tolist()
    for p in pieces:
        assert p["offset"] == ends[p["sequence_id"]]
        ends[p["sequence_id"]] += p["length"]
    assert max(ends.values()) <= 256
    assert ids == {i * 3: [*library.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts())}


@needs_vocabulary
def test_ids_are_the_same_when_words_are_forgotten(monkeypatch):
    path = f"{FOLDER}/word_bpe_49k.json"
    rows = [t or "" for t in texts()]
    whole, small = packing.WordIds(path), packing.WordIds(path)
    monkeypatch.setattr(packing, "CACHED_WORDS", 20)
    for text in rows * 2:
        ids, sizes, _ = small.encode([text])
        assert len(small.numbers) == len(small.starts) and ids.tolist() == [*whole.tokenizer.encode(text, add_special_tokens=False).ids, 1] and sizes.tolist() == [len(ids)]


@needs_vocabulary
def test_plain_words_are_encoded_without_the_general_rules():
    words = packing.WordIds(f"{FOLDER}/word_bpe_49k.json")
    samples = ["Word", "word,", "WORD...", "_a_", "it's", "x_1", "é", "Été!", "...", "a`b", "ß)", "end.\""]
    expected = [tuple(words.tokenizer.encode(w, add_special_tokens=False).ids) for w in samples]
    assert [tuple(words._word(w)) for w in samples] == expected


def test_ascending_arrays_are_merged():
    a, b = np.array([1, 4, 4, 9]), np.array([2, 4, 10])
    assert packing.merged(a, b).tolist() == [1, 2, 4, 9, 10]
    assert packing.merged(a[:0], b[:0]).tolist() == []


def test_cuts_cost_least():
    rng = random.Random(1)
    for _ in range(50):
        places = np.cumsum([rng.randint(1, 40) for _ in range(40)])
        penalties = np.array([rng.choice([8, 9, 12]) for _ in places])
        at, cost = [0, *places.tolist()], [0]
        padding = lambda n: 0 if n >= 32 and n & (n - 1) == 0 else 100 - n
        for j in range(1, len(at)):
            cost.append(penalties[j - 1] + min(cost[i] + padding(at[j] - at[i]) for i in range(j) if at[j] - at[i] <= 100))
        cuts = packing.choose_cuts(places, penalties, 100)
        price = dict(zip(places.tolist(), penalties.tolist()))
        assert sum(price[b] + padding(b - a) for a, b in zip([0, *cuts], cuts)) == cost[-1]


@pytest.mark.parametrize("part", [4_000_000, 150])
def test_components_equal_all_pairs(docs, monkeypatch, part):
    monkeypatch.setattr(jaccard_join, "PART_SHINGLES", part)
    sets = {}
    for i, text in enumerate(texts()):
        words = (text or "").encode().lower().split()
        sets[i * 3] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.join_similar(docs).collect()}
    assert found == {i: (len(sets[i]), root[i]) for i in sets}
    assert jaccard_join.join_similar(docs.limit(0)).count() == 0


def test_texts_that_share_only_a_rare_phrase_are_not_compared(spark, monkeypatch):
    met, like_size = [], jaccard_join._of_like_size
    monkeypatch.setattr(jaccard_join, "_of_like_size", lambda members: met.extend(r["doc_id"] for r in members.collect()) or like_size(members))
    rng = random.Random(3)
    phrases = [" ".join(f"{letter}{i // 2}" for letter in "abcde") for i in range(20)]  # each in two texts
    rows = [(i, " ".join(rng.choices([f"w{k}" for k in range(50)], k=100)) + " " + phrase) for i, phrase in enumerate(phrases)]
    rows.append((20, rows[0][1] + " end"))
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.join_similar(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert set(met) == {0, 20}
    assert found == {i: i % 20 for i in range(21)}


def test_one_row_of_each_group_and_all_without_an_id_stay(spark):
    one, other = texts()[3], texts()[-5]
    rows = [(1, one), (1, one), (2, one), (3, other), (3, other), (4, "alone"), (None, one), (None, "no id")]
    kept = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(1, one), (3, other), (4, "alone"), (0, one), (0, "no id")])


def test_fingerprints_tell_edits_from_other_texts(docs):
    both = docs.selectExpr("doc_id", "text", "substring(text, 1, 400) as cut")
    sketched = fingerprints.with_sketch(fingerprints.with_sketch(both, "text", "one"), "cut", "two")
    rows = {r["doc_id"]: r[1] for r in sketched.select("doc_id", fingerprints.likeness(sketched["one"], sketched["two"])).collect()}
    assert rows[0] == rows[3] == rows[12 * 3] == 1.0 and 0.4 < rows[9] < 1.0
    prints = {r["doc_id"]: r["fingerprint"] for r in fingerprints.fingerprint_documents(docs).collect()}
    assert prints[9] == prints[12] != prints[15] and prints[0] == prints[3] == ""


def test_fingerprints_are_alike_at_any_length_and_without_spaces(spark):
    """Made-up near copies: on both sides of 200 characters, and long texts without spaces."""
    rng = random.Random(3)
    letters = lambda n, more="": "".join(rng.choice("abcdefghij" + more) for _ in range(n))
    spaced, solid = letters(205, "  "), letters(4000)
    pairs = [(spaced, spaced[:195]), (solid, f"{solid[:2000]}#{solid[2001:]}"), (solid, letters(4000)), ("ab", "ab"), ("ab", "ac")]
    frame = spark.createDataFrame([(i, *pair) for i, pair in enumerate(pairs)], "doc_id long, a string, b string")
    sketched = fingerprints.with_sketch(fingerprints.with_sketch(frame, "a", "one"), "b", "two")
    near = [r[1] for r in sketched.select("doc_id", fingerprints.likeness(sketched["one"], sketched["two"])).orderBy("doc_id").collect()]
    assert near[0] > 0.8 and near[1] > 0.9 and near[2] < 0.1 and near[3:] == [1.0, 0.0]


def test_main_text_comes_from_the_paths_hosts_agree_on(spark):
    furniture = '<div id="main-nav"><a href=/>Home of everything there is</a></div>{}<div class="comments"><p>Made-up comment, long enough to win.</p></div><footer>c</footer>'
    page = lambda body: f'<html><head><title>T</title></head><body class="has-sidebar">{furniture.format(body)}'
    good = page('<div class="text n1"><h2>A &amp; b</h2><p>One <b>two</b>&nbsp;three\n four<p>Five</div>')
    short = page('<div class="text n2"><p>x</div><div class="promo-list2"><p>A much longer passage on what else to read.</p></div>')
    rows = [(1, "http://a.b/1", good), (2, "http://a.b/2", good), (3, "http://A.b/3", short), (4, None, None), (5, "http://c/", "")]
    found = {r["page_id"]: r["text"] for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & b\nOne two three four\nFive", 2: "A & b\nOne two three four\nFive", 3: "x", 4: "", 5: ""}


def test_articles_in_parts_and_in_forms_are_whole():
    """Made-up pages: an article whose parts have containers of their own, and pages wrapped in a form."""
    intro, body = "An introduction that says what follows below.", "The body of the text goes on for longer than that. " * 3
    parts = f"<div><div class=intro><p>{intro}</p></div><div class=body><p>{body}</p></div></div>"
    whole = f"{intro}\n{body.strip()}"
    signup = "<form><p>Leave your address to hear from us every week.</p><input name=a></form>"
    for page in (f"<main>{parts}</main>", f"<body>{parts}</body>", f"<body><form id=aspnetForm><div>{parts}</div></form></body>", f"<body>{parts}{signup}</body>"):
        blocks, paths = html_text.read_blocks(page)
        voted = paths[html_text.best_container(blocks, paths)[0]]
        assert html_text.main_text(page, None) == html_text.main_text(page, voted) == whole
    assert html_text.main_text("<body><form><div>Short.</div></form></body>", None) == "Short."


def test_articles_keep_headlines_and_sections_with_odd_names():
    """Made-up pages: a headline outside the text's container, an article off the winning path, furniture-like names."""
    body = "The body of the text goes on for longer than that. " * 3
    post = f"<div id=page><p><a href=/>Home of the made-up page</a></p><div class=post><h1>Title</h1><div class=entry-content><p>{body}</div><p>The end.</div></div>"
    assert html_text.main_text(f"<body>{post}</body>", None) == f"Title\n{body.strip()}\nThe end."
    stub = f"<body><div class=lead><p>Short.</div><div class=long><p>{body}</div></body>"
    assert html_text.main_text(stub, ">body>div.lead") == html_text.main_text(stub, None)
    names = ["related-work", "share-price", "comments-on-law", "alert-level"]
    sections = "".join(f"<section class={name}><p>On {name}.</section>" for name in names)
    furniture = "".join(f'<div class="{name}"><p>Made-up furniture.</div>' for name in ("comments", "comment-list comments-area", "share-buttons", "related-posts", "ad-300x250"))
    assert html_text.main_text(f"<article><p>{body}{sections}{furniture}</article>", None) == "\n".join([body.strip(), *(f"On {name}." for name in names)])


def test_longest_rule_wins_and_models_judge_the_rest(spark):
    urls = [None, "no url", "https://X.example.org/en/1?q", "http://example.org/en/2", "http://badexample.org", "http://a.com/fr/x#y", "http://com/de/", "http://a.net/fr/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages).collect()}
    assert found[2] == ("x.example.org", "/en/1", "example.org/en/1", "block")
    assert found[3][2:] == ("org/", "allow") and found[5][2:] == ("com/fr/", "allow") and found[6][2:] == ("com/de/", "block")
    assert found[0][:3] == found[1][:3] == ("", "", None) and found[4][2] is None and len(found) == len(urls)


def test_rare_sequences_count_in_large_tables(spark):
    """Made-up URLs: one rejected host appears once among 4,000 accepted URLs."""
    rows = [(f"\nsite{i % 7}.org/page/{i % 1000}/of/many/others\n", True) for i in range(4000)] + [("\nzqxjv.com/de/\n", False)]
    ratios = url_filter.train_ratios(spark.createDataFrame(rows, "letters string, accepted boolean")).cache()
    known = {r["sequence"]: r["ratio"] for r in ratios.collect()}
    assert set(known) == {text[k : k + n] for text, _ in rows for n in range(1, 6) for k in range(len(text) - n + 1)}
    assert known["zqxjv"] < 0
    urls = ["\nzqxjv.net/\n", "\nsite1.net/page\n", "\n\n", "\n\u00fc\n"]
    for r in url_filter.mean_ratio(spark.createDataFrame([(u,) for u in urls], "letters string"), ratios).collect():
        text = r["letters"]
        ends = [next((known[text[k:at]] for k in range(max(at - 5, 0), at) if text[k:at] in known), 0.0) for at in range(1, len(text) + 1)]
        assert r["score"] == pytest.approx(sum(ends) / len(text))


def test_classifiers_on_held_out_texts(spark):
    """Made-up sentences of two languages; low quality is a run of marks."""
    rng = random.Random(2)
    parts = {"aa": ["the", "thing", "oning", "with"], "bb": ["que", "ción", "dora", "los"]}
    rows = []
    for i in range(400):
        lang = "aa" if i % 2 else "bb"
        words = ["".join(rng.choices(parts[lang], k=2)) for _ in range(rng.randint(3, 80))]
        good = i % 5 != 0
        rows.append((i, " ".join(words if good else [w + "###" for w in words]), lang, int(good)))
    rows += [(400, None, "aa", 1), (401, "123 ###", None, 0), (402, "", "aa", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, good int")
    train, held = frame.where("doc_id % 4 <> 1"), frame.where("doc_id % 4 = 1 or doc_id >= 400")
    scored = quality.score_quality(frame, train.selectExpr("doc_id", "good as label")).where("doc_id % 4 = 1 and doc_id < 400").collect()
    assert np.mean([(r["quality_score"] >= 0.5) == r["good"] for r in scored]) > 0.95
    found = {r["doc_id"]: r for r in language.identify_languages(held, language.train_languages(train)).collect()}
    assert np.mean([r["lang_pred"] == r["lang"] for i, r in found.items() if i < 400]) > 0.97
    assert [found[i]["lang_pred"] for i in (400, 401, 402)] == ["und"] * 3


def test_rare_languages_are_learned(spark):
    """Made-up words of three languages: one text has 300 copies, and one language has three texts among 700."""
    parts = {"aa": ["the", "thing", "oning", "with"], "bb": ["que", "ción", "dora", "los"], "cc": ["szcz", "wych", "nych", "prze"]}
    rng = random.Random(5)
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(40))
    rows = [(i, "the with thing", "aa") for i in range(300)]
    rows += [(i, text("aa" if i % 2 else "bb"), "aa" if i % 2 else "bb") for i in range(300, 700)]
    rows += [(i, text("cc"), "cc") for i in range(700, 703)] + [(703, text("bb"), None), (None, text("bb"), "bb"), (704, None, "dd")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = samples.sample_by_label(docs, "lang", 24).collect()
    assert collections.Counter(r["label"] for r in sample) == {"aa": 10, "bb": 10, "cc": 3, "dd": 1}
    assert len({r["text"] for r in sample}) == 24
    new = spark.createDataFrame([(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 5)], "doc_id long, text string, lang string")
    found = language.identify_languages(new, language.train_languages(docs, 60)).collect()
    assert all(r["lang_pred"] == r["lang"] for r in found)
    assert language.train_languages(docs.where("lang is null")) is None


def test_code_switched_text_is_labelled_piece_by_piece():
    model = language.fit([("aa", ["the", "thing", "with", "oning"] * 8), ("bb", ["que", "dora", "los", "ción"] * 8)] * 8)
    words = ["the", "thing", "with", "oning", "que", "dora", "los", "ción"]
    single = language.marginals(model.emissions(words)[None], model.transitions)[0]
    assert single.argmax(axis=1).tolist() == [0] * 4 + [1] * 4


def test_elias_fano_finds_every_number():
    rng = np.random.default_rng(1)
    for n, universe in ((0, 7), (1, 5), (900, 4000), (3000, 10**12)):
        values = np.unique(rng.integers(0, universe, n))
        wanted = np.append(rng.integers(0, universe, 500), values)
        places = {v: i for i, v in enumerate(values.tolist())}
        assert EliasFano(values, universe).find(wanted).tolist() == [places.get(v, -1) for v in wanted.tolist()]


@pytest.mark.parametrize(("share", "part"), [(1e-6, 2_000_000), (0.01, 100)])
def test_model_scores_and_plain_counts(docs, monkeypatch, share, part):
    """Equal to the probabilities by definition, with one shard or many, and with words in the table or joined."""
    monkeypatch.setattr(ngram_lm, "SENT_SHARE", share)
    monkeypatch.setattr(ngram_lm, "SHARD_TOKENS", part)
    train = docs.where("doc_id < 36")
    model = ngram_lm.train(train)
    tokens = [[*(t or "").encode().lower().split(), b""] for t in texts()]
    counts = collections.Counter(w for i, ws in enumerate(tokens) if i * 3 < 36 for w in ws)
    total = sum(counts.values())
    grams = {n: collections.Counter() for n in (2, 3)}
    for ws in tokens[:12]:
        grams[2].update(zip([b"", *ws], ws))
        grams[3].update(zip([b"", *ws], ws, ws[1:]))
    grams = {n: {g: c for g, c in found.items() if c > 1} for n, found in grams.items()}
    seen = collections.Counter(counts.values())
    off = min(max(seen[1] / max(seen[1] + 2 * seen[2], 1), 0.1), 0.9)
    kept = collections.Counter()
    for n in (2, 3):
        for gram, c in grams[n].items():
            kept[gram[:-1]] += c - 0.75

    def chance(context, word):
        if not context:
            return (counts[word] - off) / total if word in counts else off * len(counts) / total
        times = counts[context[0]] if len(context) == 1 else grams[2].get(context, 0)
        shorter = chance(context[1:], word)
        if not times:
            return shorter
        return max(grams[len(context) + 1].get((*context, word), 0) - 0.75, 0) / times + max(1 - kept[context] / times, 1e-6) * shorter

    assert sum(chance(tuple(tokens[3][:2]), w) for w in [*counts, b"never seen"]) == pytest.approx(1)
    found = ngram_lm.score_texts(docs, model).collect()
    assert len(found) == len(tokens)
    for r in found:
        own = tokens[r["doc_id"] // 3]
        base = sum(np.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert r["base_score"] == pytest.approx(base)
        before = [b"", *own]
        assert r["score"] == pytest.approx(sum(np.log10(chance(tuple(before[max(k - 1, 0) : k + 1]), w)) for k, w in enumerate(own)))
