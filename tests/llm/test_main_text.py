"""Main text extraction: exact marginals and page layouts. The pages are made up for the test."""

import itertools

import numpy as np
import pytest

from panelworks.llm.main_text import LABELS, ContentModel, Nodes, extract_main_text, main_texts
from panelworks.llm.page_samples import labelled_pages

MODEL = ContentModel(labelled_pages())
TEXT = "The river rose during the night, and by the morning it had reached the lower houses of the village."


def test_marginals_equal_enumeration():
    nodes = Nodes()
    nodes.add_page(f"<body><div class=menu><a href=/>Home</a></div><article><p>{TEXT}</article>")
    n = len(nodes.parents)
    totals = np.zeros((n, len(LABELS)))
    looks = MODEL.tags[nodes.tags] + MODEL.words[nodes.words] + MODEL.sizes[nodes.sizes]
    for labels in itertools.product(range(len(LABELS)), repeat=n):
        score = np.log([0.98, 0.01, 0.01])[labels[0]] + sum(looks[i, label] for i, label in enumerate(labels))
        score += sum(MODEL.pairs[labels[nodes.parents[i]], labels[i]] for i in range(1, n))
        totals[range(n), labels] += np.exp(score)
    assert MODEL.marginals(nodes) == pytest.approx(totals / totals.sum(axis=1, keepdims=True), abs=1e-6)


@pytest.mark.parametrize("around", [
    "<nav><ul><li><a href='/'>Home</a></li></ul></nav>{}", "{}<footer>All rights reserved &copy; us</footer>", "{}<aside><p>" + TEXT + "</p></aside>",
    "<header><h1>The Daily</h1></header>{}", "<div class='cookie-banner'><p>We use cookies for this and that purpose.</p></div>{}",
    "{}<section class='comments'><div class='comment'><p>" + TEXT + "</p></div></section>", "<form><p>Sign up to our letter</p><input></form>{}",
    "<script>document.write('<article>no</article>')</script>{}<style>p{{}}</style>", "<div class='ad'>Buy now, while it lasts</div><!-- <p>x</p> -->{}"])
def test_surroundings_are_left_out(around):
    page = f"<html><head><title>T</title></head><body>{around.format(f'<article><h1>A flood</h1><p>{TEXT}<br>Caf&eacute; &amp;  <b>b</b>ar</p><p>It fell.</article>')}"
    assert main_texts(MODEL, [page]) == [f"A flood {TEXT} Café & bar It fell."]


def test_formulas_stay_and_empty_drawings_end_at_once():
    page = (f"<body><article><p>{TEXT}</p><svg class='icon' width=5 /><p>The level is <math><mi>h</mi><mo>=</mo><mn>3</mn><annotation encoding=tex>h=3</annotation></math> metres, "
            f"<math display='block' />as <svg><text>drawn</text></svg>measured.</p><p>{TEXT}</p></article></body>")
    assert main_texts(MODEL, [page]) == [f"{TEXT} The level is h=3 metres, as measured. {TEXT}"]


def test_odd_pages(spark):
    rows = [(1, None, "s"), (2, "", "s"), (3, "<nav>Home</nav>", "s"), (4, "<article>" + f"<p>{TEXT}</p>" * 5000, "s"), (5, "<article><p>a < b</article>", "s")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string").withColumnRenamed("text", "url")).collect()}
    assert [found[i] for i in (1, 2, 3, 5)] == ["", "", "", "a < b"]
    assert found[4] == " ".join([TEXT] * 5000)
