from __future__ import annotations

import itertools
from math import exp

import pytest

from pedalflow.llm import labelled_pages, main_text

# Made up for the test.
PAGE = """<html><head><title>No</title><script>var a = "</p>";</script></head><body>
<div id=top><a href=/>Home</a> <a href=/b>Blog</a></div><div class="cookie-banner"><p>We use cookies to make this better.</p></div>
<div id="main"><h1>A &amp; B</h1><p>One <b>two</b>
 three<br>four<p>Long text about a town where nothing much ever happened until a day in spring.</p>
<div class="ad">Buy now</div><p>End.</div>
<section class="comments"><div class="comment"><p>Nice article, I enjoyed it.</p></div></section>
<form><label>Mail</label><input><button>Go</button></form><footer>&copy; me</footer>"""


@pytest.fixture(scope="module")
def model():
    return main_text.train()


def test_page(spark, model):
    rows = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<<<"), (5, PAGE[:300])], "page_id int, html string")
    got = {r["page_id"]: r["text"] for r in main_text.extract(rows.selectExpr("*", "1 AS text"), model).collect()}
    assert got[1].split("\n") == [
        "A & B", "One two three four", "Long text about a town where nothing much ever happened until a day in spring.", "End."
    ]
    assert got[2] == got[3] == "" and len(got) == 5


def test_formulas_keep_their_visible_text():
    formula = "<math><semantics><mrow><mi>E</mi><mo>=</mo><mi>m</mi></mrow><annotation encoding=tex>E=m</annotation></semantics></math>"
    page = main_text.read_page(f"<p>Energy is {formula} at rest.</p>")
    assert [text for _, text, _ in page.runs] == ["Energy is E=m at rest."]


def test_held_out_pages(model):
    right = total = 0
    for html in labelled_pages.pages(150, seed=99):
        page = main_text.read_page(html)
        content, _ = model.marginals(page.parents, main_text.evidence(page))
        labels = main_text.labels_of(page)
        right += sum((content[block] >= main_text.CONTENT) == labels[block] for block, _, _ in page.runs)
        total += len(page.runs)
    assert right / total > 0.96


def test_messages_give_the_exact_marginals():
    model = main_text.PageModel({"a": 0.7, "b": -1.1, "c": 0.2}, [[0.4, -0.9], [-0.3, 1.2]])
    parents, seen = [-1, 0, 0, 1, 1, 4], [["a"], ["b"], ["c"], ["a", "b"], [], ["a"]]
    total, content = 0.0, [0.0] * 6
    for states in itertools.product((0, 1), repeat=6):
        energy = sum(model.weights[s] for state, own in zip(states, seen) if state for s in own)
        energy += sum(model.agree[states[p]][states[i]] for i, p in enumerate(parents) if i)
        total += exp(energy)
        content = [c + exp(energy) * s for c, s in zip(content, states)]
    assert model.marginals(parents, seen)[0] == pytest.approx([c / total for c in content])
