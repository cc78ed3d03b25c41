"""Main text of pages with known articles. All pages are made up."""

from __future__ import annotations

import html
import random
import re
import time

from rows import sentence

from shelfcast.llm.html_extraction import _Page, deduce_templates, extract_text, read_tokens
from shelfcast.llm.queries import page_texts

PAGES = "page_id long, url string, html string"


def page(rng, host, n):
    """A page with menus, adverts, notices and comments around an article, and the article's text."""
    parts = [sentence(rng, 6), *(sentence(rng, rng.randrange(5, 80)) + " & more <b>" for _ in range(4))]
    body = "".join(f"<p>{html.escape(p)}" + ("</p>" if rng.random() < 0.5 else "\n") for p in parts[1:])
    box = ("<div id=content>", "</div>") if host % 2 else ("<article>", "</article>")
    text = (f"<html><head><title>{parts[0]}</title><style>p>a{{}}</style></head><body><nav><a href='/'>home</a></nav>"
            f"<div class='cookie-notice'>We use cookies</div><div class=sidebar><p>{sentence(rng, 30)}</p></div>"
            f"<script>if (a<b) document.write('<p>no</p>')</script>{box[0]}<h1>{parts[0]}</h1>{body}<p>Share this story</p>"
            f"<form><p>Sign up</p></form>{box[1]}<div class='comments'><p>{sentence(rng, 40)}</p></div>"
            f"<div><p>{sentence(rng, 12)}</p></div><footer>&copy; us</footer></body></html>")
    return n, f"https://h{host}.example.com/{n}", text, " ".join(parts)


def test_articles_come_out_whole(spark):
    rng = random.Random(1)
    made = [page(rng, n % 3, n) for n in range(60)]
    got = {r.page_id: r.main_text for r in extract_text(spark.createDataFrame([m[:3] for m in made], PAGES).repartition(4)).collect()}
    assert got == {n: text for n, _, _, text in made}
    hosts = spark.createDataFrame([(m[1][8:22], m[2]) for m in made], "host string, html string")
    templates = deduce_templates(read_tokens(hosts, ["host"])).collect()
    assert len(templates) == 3 and all(r.main and len(r.repeated) == 1 for r in templates)  # "Share this story"


def texts(spark, bodies):
    """The main text of pages of one host, by number."""
    rows = [(n, f"https://one.example.com/{n}", b) for n, b in enumerate(bodies)]
    return {r.page_id: r.main_text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}


def test_headline_and_lead_stay_with_the_body(spark):
    rng = random.Random(3)
    parts = [(sentence(rng, 5), sentence(rng, 15), sentence(rng, 90)) for _ in range(12)]
    inner = [f"<h1>{a}</h1><div class=lead>{b}</div><div class=body><p>{c}</p></div>" for a, b, c in parts]
    want = {n: " ".join(p) for n, p in enumerate(parts)}
    for start, end in (("<article>", "</article>"), ("<div class=story>", "</div>")):
        other = [f"<html><body><h1>The Site</h1>{start}{i}{end}<div>{sentence(rng, 9)}</div></body></html>" for i in inner]
        assert texts(spark, other) == want


def test_names_around_the_article_do_not_hide_it(spark):
    rng = random.Random(4)
    parts = [sentence(rng, 60) for _ in range(12)]
    rest = "<div class=comments><article><p>I agree</p></article></div><div class=sidebar><p>More</p></div>"
    for start, end in (("<body class='has-sidebar'><article>", "</article>"), ("<body class=widget><div id=content>", "</div>"),
                       ("<body><div class='content no-sidebar'><p>", "</p></div>"),
                       ("<body><div class='banner-page'><article>", "</article></div>")):
        assert texts(spark, [f"<html>{start}{p}{end}{rest}</body></html>" for p in parts]) == dict(enumerate(parts))


def test_other_pages_do_not_bring_notices_back(spark):
    rng = random.Random(5)
    parts = [sentence(rng, 60) for _ in range(20)]
    pages = [f"<html><body><article><p>{p}</p><p>Share this story</p></article></body></html>" for p in parts]
    # Made-up broken pages: empty, cut off in the article, and built in another way.
    odd = ["", f"<html><body><article><p>{parts[0]}", "<html><body><table><tr><td>Closed</table></body></html>"]
    assert texts(spark, pages + odd) == dict(enumerate([*parts, "", parts[0], "Closed"]))


def test_copies_on_a_small_host_keep_their_text(spark):
    row = page(random.Random(2), 0, 1)
    rows = spark.createDataFrame([(i, "http://one.example.com/", row[2]) for i in range(20)], PAGES)
    assert {r.main_text for r in extract_text(rows).collect()} == {row[3] + " Share this story"}


def test_given_pages_give_their_article(spark, sf01):
    rows = page_texts(spark, sf01).collect()
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)(</article>|$)", pages[r.page_id], re.S)
        want = " ".join(html.unescape(re.sub(r"<[^>]*(>|$)", " ", article[1])).split()) if article else ""
        assert r.text == want and r.n_chars == len(want)


def test_odd_pages(spark):
    odd = [None, "", "plain & simple", "<p>one<p>two<br>three", "a < b <i>c</i>d", "<div><p>cut &amp", "<!-- only", "<nav><p>menu</p>", "<p>x</p", "</p></div>"]
    rows = spark.createDataFrame([(i, [None, "no url"][i % 2], h, 1) for i, h in enumerate(odd)], PAGES + ", main_text int")
    got = {r.page_id: r.main_text for r in extract_text(rows).collect()}
    assert list(map(got.get, range(10))) == ["", "", "plain & simple", "one two three", "a < b cd", "cut &", "", "", "x", ""]
    assert extract_text(rows.limit(0)).count() == 0
    listed = _Page("<ul><li>a<li>b</ul>")
    assert listed.texts == ["a", "b"] and listed.depths == [1, 2, 0, 2, 0] and listed.ends == [5, 3, 3, 5, 5]


def test_classes_tell_the_template_from_repeated_words(spark):
    rng = random.Random(6)
    parts = [(sentence(rng, 5), sentence(rng, 60), sentence(rng, 60)) for _ in range(40)]
    made, want = [], {}
    for n, (head, a, b) in enumerate(parts):
        # A box on two pages of three always follows the text; a saying on every page stands now before the headline, now after it.
        box = "<div class=more><p>Read our guide</p></div>" if n % 3 else ""
        order = [f"<h1>{head}</h1>", "<p>So it goes</p>"][::1 if n % 2 else -1]
        made.append(f"<html><body><article>{''.join(order)}<p>{a}</p><p>{b}</p>{box}</article><div><p>{sentence(rng, 9)}</p></div></body></html>")
        want[n] = " ".join([*re.findall(r">([^<>]+)<", "".join(order)), a, b])
    assert texts(spark, made) == want


def test_names_and_broken_tags_inside_the_article():
    """Made-up markup with names that only resemble furniture, media within words and unclosed quotes."""
    cases = {"<main><section class='notice-period'><p>Three months</p></section></main>": ["Three months"],
             "<main><div class='cookie-notice'>We use cookies</div><div class='ad-slot left'>Buy</div>text</main>": ["text"],
             "<p>foo<img src=x>bar": ["foobar"], "<p title=\"x>Hello</p><p>World</p>": ["Hello", "World"],
             "<p title=it's>It's</p>": ["It's"], "<b><p>one</b> two</p>": ["one two"]}
    assert {source: _Page(source).texts for source in cases} == cases


def test_reading_takes_linear_time():
    for piece in ("<div>x", "<a b=\"", "<b><div></div>", "</i><i>", "<p><b>x", "<article><div class=ad>x", "<!--", "<a '"):
        seconds = []
        for n in (20_000, 80_000):
            start = time.process_time()
            _Page(piece * n)
            seconds.append(time.process_time() - start)
        assert seconds[1] < 10 * seconds[0] + 0.5, piece
