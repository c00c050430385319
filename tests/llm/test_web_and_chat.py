"""URL filter, page text, templates and chat formatting."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from aerowx.llm import chat, html_text, templates, url_filter


def test_url_parts_and_rules(spark):
    urls = [None, "", "no-scheme/x", "http://A.Org?x", "x://É.example.ORG/es/1?y://b", "http://com/de/", "http://xorg/",
            "https://a.example.org/en/12#p"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, score string")
    rows = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(pages).collect()}
    assert rows == {
        0: ("", "", None), 1: ("", "", None), 2: ("", "", None), 3: ("a.org", "", None),
        4: ("É.example.org", "/es/1", "example.org/es/"), 5: ("com", "/de/", "com/de/"), 6: ("xorg", "/", None),
        7: ("a.example.org", "/en/12", "example.org/en/1")}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_language_models_tell_urls_apart(spark):
    rows = [(f"https://{'news' if i % 2 else 'casino'}{i}.example/{'story' if i % 2 else 'bonus'}/{i}", i % 2 == 1)
            for i in range(400)]
    model = url_filter.fit_url_model(spark.createDataFrame(rows[:300], "url string, accepted boolean"))
    scored = url_filter.score_urls(spark.createDataFrame(rows[300:], "url string, accepted boolean"), model).collect()
    assert all((r.score >= model.threshold) == r.accepted for r in scored)


def test_verdicts_follow_rules_then_models(spark):
    # Made-up URLs: rules decide those on .org and .com, the models those on .net.
    rows = [(i, ("https://{}{}.example.org/{}/{}" if i % 4 < 2 else "https://{}{}.example.net/{}/{}").format(
        *(("news", i, "en/story", i) if i % 2 else ("casino", i, "es/bonus", i)))) for i in range(800)]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()
    assert len(judged) == 800 and sum(r.rule is None for r in judged) == 400
    assert all(r.verdict == ("allow" if r.page_id % 2 else "block") for r in judged if r.path[:5] != "/en/1")


@pytest.mark.parametrize("frequent", [10_000, 50])
def test_url_scores_follow_exact_counts(spark, monkeypatch, frequent):
    monkeypatch.setattr(url_filter, "_FREQUENT", frequent)
    rng = random.Random(3)
    # Made-up URLs with many different contexts.
    rows = [(f"http://{rng.randbytes(12).hex()}.example/{rng.randrange(10 ** 9)}", i % 3 == 0) for i in range(3000)]
    model = url_filter.fit_url_model(spark.createDataFrame(rows, "url string, accepted boolean"))
    # A score that is there already is replaced.
    frame = spark.createDataFrame([(u, "x") for u, _ in rows[:50]] + [("é", "x"), ("", None), (None, "x")],
                                  "url string, Score string")

    def events(url):
        padded = [0] * 5 + [b + 1 for b in url.encode()]
        return [tuple(padded[i:i + 6]) for i in range(len(padded) - 5)]

    counts = {True: Counter(), False: Counter()}
    kept = {r.url for r in spark.createDataFrame(rows, "url string, accepted boolean")
            .where(url_filter._kept_for_calibration("url")).collect()}
    for url, accepted in rows:
        for event in events(url) if url not in kept else ():
            for order in range(6):
                counts[accepted]["next", event[5 - order:]] += 1
                counts[accepted]["context", event[5 - order:5]] += 1

    def likelihood(event, accepted):
        p = 1 / 256
        for order in range(6):
            own = counts[accepted]
            p = (own["next", event[5 - order:]] + 2 * p) / (own["context", event[5 - order:5]] + 2)
        assert p <= 1
        return math.log(p)

    for r in url_filter.score_urls(frame, model).collect():
        own = events(r.url or "")
        expected = sum(likelihood(e, True) - likelihood(e, False) for e in own) / max(1, len(own))
        assert r.score == pytest.approx(expected, abs=1e-6)


# Made-up page.
PAGE = """<html><body class="has-sidebar"><div id="header"><a href=/>Site</a> A slogan that is quite long</div>
<div class="menu"><ul><li><a>One</a><li><a>Two</a></ul></div><script>var t = "<p>no</p>";</script>
<div class="content"><h2>Title</h2><p>First part with <a href="x">a link</a> &amp; more text, long enough.
<p>Sec<b>ond</b> &nbsp; part.<div class="ad">Buy!</div><p>Short.</div><!-- <p>hidden</p> -->
<div class="comments"><p>Nice article, I liked it a lot and will come again</p></div>
<div class="cookie-notice">We use cookies</div><form>Name <input></form><footer>&copy; me</footer></body></html>"""


def test_main_text_of_a_page():
    assert html_text.extract_text(PAGE) == "Title First part with a link & more text, long enough. Second part. Short."
    article = "<nav>Menu</nav><article><h1>A</h1><ul><li><a>b</a></ul><p>c<br>d</article><p>Some longer text outside"
    assert html_text.extract_text(article) == "A b c d"
    assert html_text.extract_text("") == html_text.extract_text("<p") == html_text.extract_text("<nav>x</nav>") == ""


def test_adverts_do_not_part_the_text():
    # Made-up page without an article element.
    advert = '<div class="ad"><p>Buy!</p></div>'
    page = (f"<div>Slogan</div><div class=menu><p>Menu</p></div><div><p>Opening.</p>{advert}<p>{'word ' * 80}</p>"
            f"{advert}{advert}<p>Closing.</p></div><div class=menu><p>Menu</p></div><div>Imprint</div>")
    assert html_text.extract_text(page) == f"Opening. {'word ' * 80}Closing."


@pytest.mark.parametrize("name", ["has-sidebar", "no-comments", "layout-nav-left", "content"])
def test_names_of_wrappers_do_not_cost_the_article(name):
    # Made-up pages.
    opening, closing = "Opening words of the story. " * 5, "More of the story. " * 5
    page = (f'<div class="{name}"><div class="nav-right"><h1>Headline</h1><p>{opening}<p>{closing}</div>'
            '<div class="sidebar"><p>Seen elsewhere</div></div><div>Imprint</div>')
    assert html_text.extract_text(page) == f"Headline {opening}{closing}".strip()
    comments = f'<div><h1>Headline</h1><p>{opening}</div><div class="comments">{"<p>I liked it. " * 40}</div>'
    assert html_text.extract_text(comments) == f"Headline {opening}".strip()


def test_lines_alone_tell_article_from_menu_and_footer():
    story = [f"Part {i} of a story that goes on for a while, as stories about rivers do when there is time." for i in range(6)]
    page = (f"<div><ul>{'<li><a href=x>Somewhere</a>' * 8}</ul></div><div><div>{'</div><div>'.join(story)}</div></div>"
            f"<div></div><div><div>Some street 5</div><div>All rights</div></div>")
    assert html_text.extract_text(page) == " ".join(story)


def test_pages_keep_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None), (1, "u", ""), (None, "u", "<p>Text")], "page_id long, url string, html string")
    assert sorted(r.text for r in html_text.extract_pages(pages).collect()) == ["", "", "Text"]


@given(st.text(st.sampled_from("<s>/[]INSTEXT\\a\n"), max_size=60))
def test_escaping_is_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(mark in escaped for mark in chat.CONTROL)


def test_templates_fold_constants_and_mark_generation():
    tree = templates.fold(templates.parse("a{{ 'b' + 'c' }}{% if 1 == 2 %}x{% else %}y{% endif %}{# z #}d"))
    assert tree.parts == (templates.Node("const", "abcyd"),)
    render = templates.compile_template(
        "{% for m in ms %}{% if loop.first %}>{% endif %}{% generation %}{{ m.t | up }}{% endgeneration %}"
        "{% if not loop.last %},{% endif %}{% endfor %}", {"up": str.upper})
    assert [s for s in render({"ms": iter([{"t": "a"}, {"t": "b"}])}) if s] == [
        (">", False), ("A", True), (",", False), ("B", True)]


def test_marks_trim_white_space():
    # The layout of common chat templates, with made-up turns.
    source = """
{%- for m in messages -%}
    {%- if m.role == 'user' %}
        {{- '[INST] ' + m.content + ' [/INST]' }}
    {%- else %}
        {% generation -%} {{ m['content'] -}}   {#- nothing -#}   {% endgeneration -%}
    {% endif %}
{%- endfor -%}
"""
    turns = [{"role": "user", "content": " hi "}, {"role": "assistant", "content": "ok"}]
    render = templates.compile_template(source)
    text = "".join(segment[0] for segment in render({"messages": turns}) if segment)
    assert text == "[INST]  hi  [/INST]\n        ok"
    plain = templates.compile_template("a {{ 'b' }} {% if true %} c {% endif %} d")
    assert "".join(segment[0] for segment in plain({}) if segment) == "a b  c  d"


@pytest.mark.parametrize("source", ["{% for x %}", "{{ a b }}", "{% if a %}", "{{ a | nothing }}", "{% endfor %}", "{{ (a }}"])
def test_faulty_templates_are_refused(source):
    with pytest.raises(templates.TemplateError):
        templates.compile_template(source)


def test_templates_cannot_reach_python_attributes():
    with pytest.raises(templates.TemplateError):
        list(templates.compile_template("{{ a.__class__ }}")({"a": "text"}))


def test_long_conversations_come_in_parts(spark, monkeypatch):
    # Made-up turns.
    turns = [(1, i, "assistant" if i % 2 else None, f"<s> {i}") for i in range(20)] + [(None, None, "user", None)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(frame)).collect()}
    assert rows[1].n_turns == 20 and rows[None].n_turns == 1 and rows[None].loss_chars == 0
    assert rows[1].loss_chars == sum(len(t[3]) for t in turns[:20] if t[2] == "assistant")
