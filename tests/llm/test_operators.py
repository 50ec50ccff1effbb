"""Operators against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import html
import importlib
import inspect
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxoffice.llm import (
    language, licenses, main_text, mixing, packing, quality_classifier, quality_rules, secrets, simhash, statistics,
    vector_search,
)
from boxoffice.tables import load

KEY = "b7Qx9LmP2vTz"  # made up for these tests, like every credential below


def found(text):
    return [(secrets.KINDS[k], text[a:b]) for a, k, b, _ in secrets.find_secrets(text)]


def test_fixed_patterns_take_the_leftmost_match_and_then_drop_short_ones():
    assert found("Api_Key: 'abcdefghijkl'")[0] == ("assign", "Api_Key: 'abcdefghijkl")
    # the short match swallows what would have matched from its middle on
    assert not [k for k, _ in found("token=secret:abcdefghijklmnop") if k == "assign"]
    assert ("access", "AKIA" + "Z9" * 7) in found("id AKIA" + "Z9" * 7) and not found("id AKIA" + "Z" * 13)
    assert found("0123456789abcdef") == [("hex", "0123456789abcdef")] and not found("0123456789abcde")


def test_constants_carry_secrets_to_sensitive_names():
    code = f'base = "{KEY}"\nhost = "www.example.org"\nclient.private_key = base + "77aK"\n'
    assert found(code) == [("literal", KEY), ("literal", "77aK")]
    assert secrets.mask(code) == code.replace(KEY, "[secret]").replace("77aK", "[secret]")
    assert not found('password = "your-password-here"'.replace("password =", "pwd =")) and not found("Key: morning")
    assert found(f"token = {KEY}") and not found(secrets.mask(f"token = {KEY}"))


@pytest.mark.parametrize("code", [
    'password: str = "%s"', 'const apiKey: string = "%s"', "let pwd: &'static str = '%s';", 'var pwd string = "%s"',
    'char pwd[] = "%s";', 'config["pwd"] = "%s"', 'pwd += "%s"', 'password = ("%s")', 'password = b"%s"', "pwd = f'%s'",
    'password = """%s"""', "pwd = `%s`", 'pwd =\n    "%s"', 'pwd = \\\n  "%s"', 'pwd = (\n    "%s"\n)', '<add key="Password" value="%s"/>',
    '{"name": "DB_PASSWORD", "value": "%s"}', "- name: TOKEN\n  value: %s", "<password>%s</password>", "auth: %s",
])
def test_literals_in_the_syntax_of_many_languages(code):
    assert found(code % KEY) == [("literal", KEY)] and secrets.mask(code % KEY) == code % secrets.MASK


@pytest.mark.parametrize("code", [
    "sorted(rows, key=operator.itemgetter(1))", 'password = os.getenv("X")', "token = self.cache_key_for(row)", "key = default_key",
    "login(password=settings.database_password)", 'pwd = f"{user}:{host_name_of_it}"', 'key = "spark.task.resource.gpu.amount"',
])
def test_names_in_code_are_no_secrets(code):
    assert secrets.mask(code) == code and not [k for k, _ in found(code) if k != "assign"]


@pytest.mark.parametrize("module", ["argparse", "getpass", "heapq", "http.client", "netrc", "smtplib", "tokenize", "email.message"])
def test_source_code_passes_the_masking_unchanged(module):
    source = inspect.getsource(importlib.import_module(module))
    assert secrets.mask(source) == source


def test_fixed_patterns_match_a_search_from_every_place():
    rng = np.random.default_rng(8)
    pieces = ["password", "Token", "api_key", "=", ":", " ", "'", "AKIA", "AKIA" + "Q7" * 8, "0123456789abcdef", "ab", "é", "\n", "x-9", "Zz" * 7]

    def plain(text, fits):
        """Leftmost spans from each place on, grown as far as they fit."""
        spans, at = [], 0
        while at < len(text):
            end = fits(text, at)
            spans, at = (spans + [(at, end)], end) if end else (spans, at + 1)
        return spans

    def run_of(chars, text, at):
        end = at
        while end < len(text) and text[end] in chars:
            end += 1
        return end

    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def access(text, at):
        end = run_of(letters + "0123456789", text, at + 4)
        return end if text.startswith("AKIA", at) and end > at + 4 else None

    def value_start(text, at):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if text[at:].lower().startswith(n)), None)
        if name is None:
            return None
        end = at + len(name)
        end = run_of(" ", text, end + (text[end : end + 1] in ("'", '"')))
        if text[end : end + 1] not in ("=", ":"):
            return None
        end = run_of(" ", text, end + 1)
        return end + (text[end : end + 1] in ("'", '"'))

    def assign(text, at):
        start = value_start(text, at)
        end = start and run_of(letters + letters.lower() + "0123456789+/_.=-", text, start)
        return end if start and end > start else None

    for _ in range(400):
        text = "".join(rng.choice(pieces, rng.integers(1, 25)))
        spans = [[(a, b) for a, k, b, _ in secrets.find_secrets(text) if k == kind] for kind in range(3)]
        assert spans[0] == [(a, b) for a, b in plain(text, assign) if b - value_start(text, a) >= 12]
        assert spans[1] == [(a, b) for a, b in plain(text, access) if b - a >= 18]
        hexes = plain(text, lambda t, a: run_of("0123456789abcdef", t, a) if t[a] in "0123456789abcdef" else None)
        assert spans[2] == [(a, b) for a, b in hexes if b - a >= 16]


def test_constants_keep_all_their_parts():
    pieces = [f"q{i}z" for i in range(100)]  # made up for this test
    whole = "KEY = " + " + ".join(f'"{p}"' for p in pieces) + "\npassword = KEY\n"
    assert found(whole) == [("literal", p) for p in pieces]
    grown = 'k = "q"\n' + "".join(f'k = k + "{p}"\n' for p in pieces) + "password = k"
    assert found(grown) == [("literal", p) for p in ["q", *pieces]]
    assert not found(whole.replace('"q50z"', '"chan" + "geme"')) and not found(whole.replace("q50z", "q 50z"))
    assert len(found('token = "q7"\n' + 'token = token + "x8"\n' * 50_000)) > 49_000
    assert not found('k = "a"\n' + "j = k + k\nk = j + j\n" * 20_000 + "password = k")


def test_words_full_of_operators_are_read_once():
    assert found(f"user:password:{KEY}") == [("assign", f"password:{KEY}"), ("literal", KEY)]
    assert found(f"page?a=1&b={KEY}") == [] and len(found("a=b:" * 200_000)) == 0
    assert found(f"pwd={KEY}&" + "token=" * 100_000)[0][0] == "literal"
    for piece in ("= (", "k:\n\n", 'k = """', "<k>", "k='", "key=a value=", "k: a = ", "k = 'a' 'b' + "):
        assert not found(piece * 100_000)


def test_repeated_words_match_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(200):
        words = [bytes([97 + i]) for i in rng.integers(0, 4, rng.integers(0, 25))]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert statistics.repeated_window_words(words) == len(covered)
    text = "é b|\n\né b|\nc d\n".encode()
    assert statistics.describe(text)[0] == (6, 8, 2, 1, 0)


def test_trees_learn_and_respect_their_constraints():
    rng = np.random.default_rng(2)
    x = rng.uniform(size=(3000, 3))
    good = (x[:, 0] > 0.5) ^ (rng.uniform(size=3000) < 0.05)
    y = np.where(x[:, 1] > 0.9, True, good).astype(float)  # the labels reward what may only lower the score
    trees = quality_rules.fit_trees(x, y, falling=[1])
    assert ((trees.scores(x) > 0.5) == good)[x[:, 1] < 0.9].mean() > 0.93
    steps = np.repeat(rng.uniform(size=(50, 3)), 40, 0)
    steps[:, 1] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(trees.scores(steps).reshape(50, 40), axis=1) <= 1e-12).all()


def test_isotonic_fit():
    x, y = quality_classifier.isotonic(np.array([1.0, 2, 3, 4, 4]), np.array([0.0, 1, 0, 1, 1]))
    assert list(x) == [1, 2.5, 4] and list(y) == [0, 0.5, 1]


def test_quality_and_language_on_held_out_documents(spark, sf01):
    labels, docs = load(spark, sf01, "labels").select("doc_id", "quality"), load(spark, sf01, "documents")
    scored = quality_classifier.document_quality(spark, sf01).where("held_out").join(labels, "doc_id").toPandas()
    assert len(scored) > 50 and (scored.predicted == scored.quality).mean() > 0.95 and scored.score.between(0, 1).all()
    named = language.document_languages(spark, sf01).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    named = named.where("lang is not null").toPandas()
    assert len(named) > 150 and (named.lang == named.lang_pred).mean() > 0.97


def test_rare_languages_are_learned_too(spark):
    rng = np.random.default_rng(6)
    rows = []
    for i in range(210):  # made-up languages of a few words each; the last ones are the rarest
        words = ["".join(rng.choice(list("abcdefghijklmnopqrstuvwxyz"), 5)) for _ in range(8)]
        rows += [(len(rows) + j, " ".join(rng.choice(words, 40)), f"x{i:03}") for j in range(8 if i < 200 else 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.learn_languages(docs)
    named = docs.where("lang >= 'x200'").select("lang", language.language_of(F.col("text"), network)["lang_pred"].alias("found"))
    assert np.mean([r["lang"] == r["found"] for r in named.collect()]) > 0.9


def test_quality_rules_keep_good_documents(spark, sf01):
    judged = quality_rules.document_rules(spark, sf01).join(load(spark, sf01, "labels"), "doc_id").where("not base_failed")
    table = judged.toPandas()
    assert (table.kept == (table.quality == 1)).mean() > 0.97


PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body class="comments-open">
<header><h2>Site</h2></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies to make this page work better for all of you who read it.</div>
%s<h1>Boats &amp; gulls</h1><p>The <b>har</b>bour was quiet<br>and grey.</p><div class="ad">Buy boats now</div>
<p>Gulls&nbsp;argued   over scraps.</p>%s
<section id="comments"><p>First! What a good read, thank you so much for it.</p></section>
<form><label>Name</label></form><footer>&copy; Site</footer></body></html>"""


@pytest.mark.parametrize("around", [("<article>", "</article>"), ("<div>", "</div>"), ("<main>", "</main>"), ("", "")])
def test_main_text_without_what_surrounds_it(around):
    assert main_text.main_text(PAGE % around, {"article": 40.0, "/article": 40.0}) == (
        "Boats & gulls The harbour was quiet and grey. Gulls argued over scraps.")


def test_main_text_of_odd_pages():
    read = lambda html: main_text.main_text(html, {})
    assert read("") == read("<p></p>") == read("<script>x") == "" and read("just words &lt;") == "just words <"
    assert read("<div class=sidebar><p>all there is</p></div>") == "all there is"
    assert read("<nav>menu<article><p>never closed</p></article>") == "never closed"
    assert read("<p>1 < 2</p><p>cut off <a href='/next") == "1 < 2 cut off"
    assert read("<p>cut off</p>" + "<!--" * 50_000) == read("<p>cut off</p>" + "<a " * 50_000) == "cut off"


def test_main_text_under_names_that_are_partly_marked():
    read = lambda html: main_text.main_text(html, {})
    words = "Boats that look for fish follow the gulls, and gulls follow boats."
    assert read(f"<p>One {words}</p><section id='related-work'><p>{words}</p></section><h2 id='search-algorithms'>Two</h2><p>{words}") == (
        f"One {words} {words} Two {words}")
    assert read(f"<div class='layout has-sidebar'><p>{words}</p><div class=sidebar>{words}</div></div><p>&copy; Site") == words
    assert read(f"<div class='content-sidebar-wrap'><p>{words}</p></div>") == words
    assert read(f"<p>{words}</p><div class='related-reads'><a>More</a> <a>on gulls</a></div><p>{words}") == f"{words} {words}"
    assert read(f"<div class=sidebar><p>{words * 3}</p></div><p>&copy;") == words * 3
    assert read(f"<p>A film of gulls</p><div class=comments><p>{words * 9}</p></div>") == "A film of gulls"


def test_an_article_is_taken_whole_whatever_stands_beside_it():
    read = lambda html: main_text.main_text(html, {"article": 40.0, "/article": 40.0, "p": 3.0, "h2": 9.0})
    short, words = "Gulls argued over scraps of old bread.", "Boats look for fish. " * 50
    assert read(f"<article><p>{short}</p></article><div class=sidebar><p>{words}</p></div>") == short
    assert read(f"<div><p>{words}</p></div><main><article><p>{short}</p></article></main><p>{words}</p>") == short
    assert read(f"<main><h2>One</h2><p>{short}</p><h2>End</h2></main><div>{words}</div>") == f"One {short} End"
    kept = "<div class='related-work'><p>One two three.</p></div>"
    assert read(f"<article>{kept}<p>{short}</p><p></p><h2>Fin</h2></article>") == f"One two three. {short} Fin"
    assert read(f"<article></article><p>{short}</p>") == read(f"<article> <nav>menu</nav></article><p>{short}</p>") == short
    formula = "<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>"
    assert read(f"<article><p>So {formula}, it says.</p></article>") == "So x=2, it says."


def test_elements_left_out_end_where_html_ends_them():
    read = lambda html: main_text.main_text(html, {})
    assert read("<p class=notice>Note<p>Second paragraph<p>Third") == "Second paragraph Third"
    assert read("<div><p class=notice>Note</div>Second paragraph") == "Second paragraph"
    assert read("<ul><li class=ad>Buy<ul><li>now</ul><li>First real item<li>and the next</ul>") == "First real item and the next"
    assert read("<dl><dt class=ad>Buy<dd>what a word means</dl>") == "what a word means"
    assert read("<table><tr><td class=ad>Buy<td>one full cell<tr class=ad><td>Buy<tr><td>last row</table>") == "one full cell last row"
    assert read("<b><nav>menu</b> more menu</nav>text of the page") == "text of the page"
    assert read("<span class=ad>Buy <span>more</span> now</span>text of the page") == "text of the page"
    assert read("<p class=ad>" + "<div><li>" * 50_000 + "text") == "text"


def test_pages_give_back_their_articles(spark, sf01):
    pages = load(spark, sf01, "pages").toPandas().set_index("page_id").html
    found = main_text.page_texts(spark, sf01).toPandas()
    for page, text in zip(found.page_id, found.text):
        inner = re.search("<article>(.*)</article>", pages[page], re.S)[1]
        inner = re.sub(r"<(script|style)\b.*?</\1>|<!--.*?-->", "", inner, flags=re.S)
        blocks = re.sub("<[^>]*>", " ", re.sub("</?(b|i|a|em|span|strong)\\b[^>]*>", "", inner))
        assert text == " ".join(html.unescape(blocks).split())


def test_every_page_has_a_row_whatever_it_holds(spark):
    rows = [(1, None), (2, ""), (1, None), (3, "<p>One"), (3, "<p>One"), (None, "<p>" + "word " * 90_000), (4, "\x00<")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    costs = main_text.learn_tag_costs(pages)
    texts = pages.select("page_id", main_text.extracted(F.col("html"), costs).alias("t")).collect()
    assert [len(r["t"].split()) for r in texts][:6] == [0, 0, 0, 1, 1, 90_000] and len(texts) == len(rows)
    assert pages.where("false").select(main_text.extracted(F.col("html"), costs)).collect() == []


def test_near_groups_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**64, 60, np.uint64)
    values = [int(s) for s in seeds]
    for s in values[:40]:  # chains of copies, each one or two bits from the last
        for _ in range(rng.integers(0, 12)):
            s ^= (1 << int(rng.integers(64))) | (1 << int(rng.integers(64)))
            values.append(s)
    values += values[:10]
    signed = lambda v: v - 2**64 if v >> 63 else v
    table = spark.createDataFrame([(i, signed(v)) for i, v in enumerate(values)], "id long, fingerprint long")
    group = list(range(len(values)))
    for _ in group:  # spread the smallest id along the links
        group = [min(g for g, b in zip(group, values) if (a ^ b).bit_count() <= 2) for a in values]
    for largest in (simhash.LARGEST_NODE, 3):  # 3: most nodes are searched by one-bit neighbours
        monkeypatch.setattr(simhash, "LARGEST_NODE", largest)
        assert {r["id"]: r["component_id"] for r in simhash.near_groups(table).collect()} == dict(enumerate(group))


def test_gray_index_finds_all_neighbours():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 2**12, 900, np.uint64) << np.uint64(20))
    index = simhash.GrayIndex(values)
    for x in values[::50]:
        near = index.values[index.within(x, np.ones(len(values), bool))]
        assert sorted(near) == [v for v in values if int(v ^ x).bit_count() <= 2]


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "One two  THREE\nfour five"
    shingles = ["one two three", "two three four", "three four five"]
    hashes = spark.createDataFrame([(s,) for s in shingles], "s string").select(F.xxhash64("s")).collect()
    bits = [sum(h[0] >> b & 1 for h in hashes) * 2 > 3 for b in range(64)]
    assert simhash.fingerprint(text.encode()) & (2**64 - 1) == sum(1 << b for b, on in enumerate(bits) if on)


def assert_top_ten(spark, x, every=30):
    """The ten best of every so many vectors, by comparing all of them."""
    table = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    found = vector_search.top_k(table, table.where(f"vec_id % {every} = 0")).orderBy("query_id", "rank").toPandas()
    whole = [[int(c) for c in v] for v in x]
    for q in range(0, len(x), every):
        scores = [sum(a * b for a, b in zip(v, whole[q])) for v in whole]
        best = sorted((i for i in range(len(x)) if i != q), key=lambda i: (-scores[i], i))[:10]
        mine = found[found.query_id == q]
        assert list(mine.vec_id) == best and list(mine.score) == [scores[i] for i in best]


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 100)
    monkeypatch.setattr(vector_search, "BATCH", 3)
    monkeypatch.setattr(vector_search, "SAMPLE", 100)
    rng = np.random.default_rng(5)
    x = rng.integers(-3, 4, (450, 5))
    x[:200] = x[0]  # a very common vector: ties everywhere
    assert_top_ten(spark, x)


def test_scores_of_large_components_are_exact(spark):
    rng = np.random.default_rng(6)
    x = rng.integers(-900, 900, (200, 4))
    x[::7] *= 300_000  # products beyond what doubles hold exactly
    x[5] = [1024 * 200_000, 2048, 0, 1]
    assert_top_ten(spark, x, 20)
    vectors = spark.createDataFrame([(0, [200_000.0]), (1, [2.0]), (2, [3e38]), (100, [-1.0])], "vec_id long, v array<float>")
    vectors = vectors.select("vec_id", vector_search.scaled(F.col("v")).alias("vector"))
    best = vector_search.top_k(vectors, vectors.where("vec_id in (0, 2)")).orderBy("query_id", "rank").collect()
    assert [(r["vec_id"], r["score"]) for r in best[:3]] == [(2, 2**63 - 1), (1, 419_430_400_000), (100, -(1024**2) * 200_000)]


def test_groups_that_cannot_hold_a_better_score_are_left_out(spark):
    rng = np.random.default_rng(7)
    kinds = np.eye(16, dtype=int)[rng.integers(0, 16, 3_000)] * 1_000  # vectors of sixteen kinds, each along an axis
    x = kinds + rng.integers(-40, 40, kinds.shape)
    table = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    asked = table.where("vec_id % 30 = 0")
    searched = vector_search.worth_searching(asked, table.where("vec_id < 500").toArrow(), vector_search.extents(table, 16), 10, 16)
    assert searched.count() <= 0.1 * 16 * asked.count()  # nine of ten groups are skipped
    assert_top_ten(spark, x, 300)


def test_targets_match_repeated_sharing(spark):
    sizes = {"a": 100, "b": 5000, "c": 10, "d": 800, "é": 40, None: 3000}
    table = spark.createDataFrame([*sizes.items()], "source string, source_size long")
    weights, total = dict(zip(sizes, (5, 2, 1, 5, 2, 1))), 1.5 * sum(sizes.values())
    wanted, open_ = {}, set(sizes)
    while open_:
        level = (total - sum(wanted.values())) / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        wanted |= {s: 2.0 * sizes[s] for s in full} or {s: level * weights[s] for s in open_}
        open_ -= full or open_
    got = {r["source"]: r["target"] for r in mixing.source_targets(table, 1.5, 2.0).collect()}
    assert got == pytest.approx(wanted)


def test_mix_meets_targets_and_fills_all_shards(spark, sf01):
    plan = mixing.document_mix(spark, sf01).toPandas()
    assert (plan.taken <= 2 * plan["size"]).all() and (plan.taken == plan["size"] * plan.shards.map(len)).all()
    for _, source in plan.groupby("source", dropna=False):
        assert abs(source.taken.sum() - source.target.iloc[0]) <= source["size"].max() / 2 + 1
    shards = Counter(s for row in plan.shards for s in row)
    assert set(shards) <= set(range(64)) and len(shards) > 50
    again = mixing.document_mix(spark, sf01).toPandas()
    assert plan.groupby("doc_id").taken.sum().equals(again.groupby("doc_id").taken.sum())
    rows = mixing.mixed(load(spark, sf01, "documents"))
    assert rows.count() == sum(shards.values())


def test_splitting_keeps_every_quota(spark):
    quotas = spark.createDataFrame([(0, 1000), (1, 0), (2, 37)], "number int, blocks long")
    bounds = {r["number"]: r["bounds"] for r in mixing.shard_bounds(quotas, 3).collect()}
    assert [bounds[i][-1] for i in range(3)] == [1000, 0, 37]
    per_shard = np.diff(np.array([bounds[i] for i in range(3)]), axis=1, prepend=0)
    assert (per_shard >= 0).all() and np.ptp(per_shard.sum(0)) <= 1


def test_packed_sequences_hold_every_token(spark, sf01):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = load(spark, sf01, "documents").select("doc_id", "text").toPandas().set_index("doc_id").text
    rows = packing.packed_documents(spark, sf01).toPandas().sort_values(["sequence_id", "offset"])
    ends = (rows.offset + rows.length).groupby(rows.sequence_id).shift(fill_value=0)
    assert (rows.offset == ends).all() and (rows.offset + rows.length).max() <= packing.ROOM
    assert rows.sequence_id.nunique() <= 1.005 * rows.length.sum() / packing.ROOM + 1
    for doc, pieces in list(rows.sort_values("piece").groupby("doc_id"))[:200]:
        ids = np.array([*tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids, packing.END], "<u4")
        assert pieces.length.sum() == len(ids) and (pieces.length.iloc[1:] == packing.ROOM).all()
        for p in pieces.itertuples():
            assert packing.crc32(ids[p.start : p.start + p.length].tobytes()) == p.ids_crc32


def test_long_texts_are_tokenised_as_a_whole(monkeypatch):
    text, tokenizer = "One  two\n \n three's   (4)  \n" * 30, packing.open_tokenizer()
    whole = tokenizer.encode_ordinary(text)
    monkeypatch.setattr(packing, "LONG_TEXT", 5)
    assert packing.token_ids(tokenizer, text).tolist() == [*whole, packing.END]


def test_markers_within_texts_are_single_tokens():
    from tokenizers import Tokenizer

    text = "One<|endoftext|> two  <|endoftext|>\n<|endoftext |>"
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = whole.encode(text, add_special_tokens=False).ids
    assert packing.token_ids(packing.open_tokenizer(), text).tolist() == [*ids, packing.END]


def test_plans_use_exact_complements():
    assert packing.plan_sequences({1000: 3, 24: 2, 14: 1, 10: 1}) == [((1000, 24), 2), ((1000, 14, 10), 1)]
    assert packing.plan_sequences({900: 1, 60: 1, 40: 1, 24: 1}) == [((900, 60, 40, 24), 1)]
    assert packing.plan_sequences({512: 5, 1024: 2}) == [((1024,), 2), ((512, 512), 2), ((512,), 1)]
    assert packing.plan_sequences({}) == []


def test_licences_by_identifier_and_lesser_known_notices(spark):
    texts = {
        "# SPDX-License-Identifier: MIT": "mit", "License: Apache-2.0": "apache", "license: 'ISC'": "isc", "// SPDX-License-Identifier: CC0-1.0": "cc0",
        '"license": "BSD-3-Clause",': "bsd", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl", "License: GPL-3.0-only": "gpl",
        "under the terms of the GNU Lesser General Public License": "gpl,lgpl", "the GNU Affero General Public License": "agpl,gpl",
        "This is free and unencumbered software released into the public domain.": "unlicense", "Released under the ISC license": "isc",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.": "isc",
        "Jo has waived all copyright and related or neighboring rights to this work": "cc0", "a driving license identifier": "",
        "a license to fish at mit": "", "the license isc": "isc", "licensed by mit": "", "free software released into the wild": "",
    }
    found = licenses.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string"), ["text"])
    assert {r["text"]: r["labels"] for r in found.collect()} == texts


def test_phrase_places_match_a_search_from_every_word():
    rng = np.random.default_rng(9)
    for _ in range(300):
        text = "".join(rng.choice(["cc", "CC-", "by", " ", "-", ".", "1", "é", "all", " rights", " reserved", "general public license "], 30))
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c.isascii() else c for c in text))
        raw = licenses.words_of(text.encode())
        assert [w.decode() for w in raw] == words
        for phrase in licenses.PHRASES:
            wanted = phrase.split()
            assert licenses.phrase_places(raw, phrase) == [i for i in range(len(words)) if words[i : i + len(wanted)] == wanted]


def test_licences_by_phrase_and_by_notice(spark):
    apache = licenses.NOTICES["apache"][1].replace("except in", "at all except perhaps in")  # a reworded copy
    rows = [(1, "Photo: CC-BY, cc by cc by."), (2, "Released under the MIT\nlicense!"), (3, "words " * 50 + apache),
            (4, "a licence to sail under the open sky"), (5, None), (6, "GNU General Public License. All rights reserved")]
    found = {r["doc_id"]: r for r in licenses.scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string"), ["doc_id"]).collect()}
    assert {i: r["labels"] for i, r in found.items()} == {1: "cc-by", 2: "mit", 3: "apache", 4: "", 5: "", 6: "gpl,reserved"}
    assert [found[1][c] for c in ("n_words", "n_base", "first_word", "last_word")] == [7, 3, 1, 5]
    assert found[2]["base_labels"] == "" and found[5]["score"] == 0 and found[4]["first_word"] is None


def test_creative_commons_variants_are_told_apart(spark):
    long = "This work is licensed under a Creative Commons %s License"
    texts = {
        "Licensed under CC BY-SA 3.0": "cc-by,cc-by-sa",  # the phrase "cc by" counts by itself
        "CC BY-SA 4.0": "cc-by,cc-by-sa", "Photos: CC-BY-NC-ND-2.5, text: CC BY-NC": "cc-by,cc-by-nc,cc-by-nc-nd",
        long % "Attribution 4.0 International": "cc-by", long % "Attribution-NonCommercial 4.0 International": "cc-by-nc",
        long % "Attribution-Noncommercial-Share Alike 3.0 Unported": "cc-by-nc-sa", long % "Attribution-NoDerivs 2.0": "cc-by-nd",
        "https://creativecommons.org/licenses/by-nc-sa/2.0/": "cc-by-nc-sa", "Creative Commons Attribution 2.5": "cc-by",
        (long % "Attribution 4.0 International").replace("a Creative", "a non-commercial Creative"): "cc-by-nc",
        long % "4.0 International": "", "Creative Commons by Ann": "", "CC Attribution-ShareAlike": "cc-by-sa", "a work by Sa, in cc": "",
    }
    found = licenses.scan_licences(spark.createDataFrame([(t,) for t in texts], "text string"), ["text"])
    assert {r["text"]: r["labels"] for r in found.collect()} == texts
