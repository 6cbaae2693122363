"""Tests for article extraction from synthetic HTML pages with various layouts."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from metricloom.llm.main_text import extract_article_text, with_main_text
from tests.llm.texts import to_multiset, generate_text
from tests.support import make_df

ONE, TWO, THREE, TALK = [generate_text(seed, 40) for seed in range(4)]
BODY = f"<h1>Title</h1><p>{ONE}</p><p>So.</p><p>{TWO}</p><p>{THREE}</p>"
ARTICLE = f"Title\n{ONE}\nSo.\n{TWO}\n{THREE}"
LINKS = (
    "<ul>" + "<li><a href=x>A link, with commas, and a long label</a>" * 12 + "</ul>"
)
COMMENTS = f"<div><b>Reader</b><p>{TALK}</p></div>"
HTML_FRAGMENTS = (
    "< > </ <![ <!-- <p> </p> <td> <li> <svg> <a> <br/> & &# x , <h1>".split()
)

LAYOUTS = {
    "semantic": f"""<head><title>T</title><style>p{{}}</style><script>x="</p>"</script></head>
        <header><h1>Site</h1></header><nav>{LINKS}</nav><main>
        <article class="post tag-social">{BODY}</article>
        <section id=comments>{COMMENTS * 30}</section></main><aside>{TALK}</aside>
        <footer>{TALK}</footer>""",
    "named": f"""<div class=cookieNotice>{TALK}</div><div id=site-header>Site</div>
        <div class="page has-sidebar"><div class=post>{BODY}</div>
        <div class=sidebar>{TALK}</div>""",
    "unnamed": f"<div>{LINKS}</div><div><div>{BODY}</div></div><div>Small print here.</div>",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<tr><td>Small print here.</table>",
    "bare": f"<body>{LINKS}{BODY}<form><p>{TALK}<input><button>Go</button></form>",
    "in a form": f"<form><div class=menu>{LINKS}</div><div>{BODY}</div></form>",
    "split": f"""<h1>Title</h1><div class=x><p>{ONE}<p>So.<p>{TWO}</div><div class=ad>{TALK}</div>
        <div class=x><p>{THREE}</div><div>{LINKS}</div>""",
    "interrupted": f"""<article><header><h1>Title</h1></header><section><p>{ONE}</p>
        <div class=ad-slot>{TALK}</div><p>So.<span class=share>Share</span></section><!-- note -->
        <p hidden>{TALK}</p><ul><li>{TWO}</ul><blockquote>{THREE}</blockquote>{LINKS}</article>
        <div>{COMMENTS}</div>""",
    "divs as paragraphs": f"<div>{BODY.replace('p>', 'div>')}</div><div>{LINKS}</div>",
    "unclosed": f"<article><h1>Title</h1><p><b>{ONE}<br><p>So.</i><p>{TWO}<br>{THREE}",
    "cut off": BODY + "<a " * 50_000,
    "open comment": BODY + "<!-- <p>x" * 50_000,
    "deep": "<div>" * 20_000 + BODY,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_article_text(LAYOUTS[layout]) == ARTICLE


def test_normalizes_entities_whitespace_and_inline_markup():
    html = "<p> Fish &amp;\n\t chi<i>ps</i>&nbsp;&#8364;5, <a href=x>caf&eacute;</a> &lt;b&gt; &#"
    assert extract_article_text(html + "9" * 5000) == "Fish & chips €5, café <b> \ufffd"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    lines = extract_article_text("".join(fragments)).splitlines()
    assert all(line and line == line.strip() for line in lines)


def test_with_main_text_populates_text_for_every_row(spark):
    long_html = f"<p>{ONE}" * 5000
    cases = [
        (1, None, ""),
        (2, "", ""),
        (None, f"<nav>{LINKS}</nav><footer>{TALK}</footer>", ""),
    ]
    cases += [(3, BODY, ARTICLE)] * 2
    cases += [(4, long_html, "\n".join([ONE] * 5000)), (5, "Plain.", "Plain.")]
    pages_df = make_df(
        spark, "page_id long, html string, text int", [(*row[:2], 0) for row in cases]
    )
    assert to_multiset(with_main_text(pages_df)) == to_multiset(cases)
