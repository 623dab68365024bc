import html
import re
from itertools import compress, product

import numpy as np
import pyarrow as pa
import pytest

from evenlend.llm import queries
from evenlend.llm.pages.dom import parse_pages
from evenlend.llm.pages.extraction import generate_training_pages, decode, fit_extractor
from evenlend.llm.pages.features import contains_main_content
from evenlend.llm.pages.layouts import composed_page
from evenlend.llm.tables import read_corpus_table
from tests.llm.support import run_corpus_sql, prose, sorted_rows, table

# Hand-written layouts. Placeholders: A, B, C and D are article blocks, X is boilerplate text and L is a link list.
LAYOUTS = {
    "blog": """<header><h1><a href=/>Site</a></h1><nav>L</nav></header><main><article><header><h1>A</h1></header>
        <p>B</p><div class="ad-slot">X</div><blockquote>C</blockquote><p>D</p><footer>L</footer></article>
        <section id="comments"><h2>Replies</h2><article><p>X X X</p></article><article><p>X X</p></article></section>
        </main><aside><p>X</p>L</aside><footer>X</footer>""",
    "named boxes": """<div id="cookieNotice">X<button>OK</button></div><div class="top-menu">L</div>
        <div class="wrap"><div class="sidebar"><p>X X</p></div><div class="post"><h1>A</h1><div class="post-body">
        <p>B<p>C<p>D</div></div><div class="comment-list"><div class="comment"><b>Ann</b><p>X X X X</p></div></div>
        </div><div class="foot">X</div>""",
    "opaque boxes": """<div class="a1">L</div><div class="b2"><div class="c3"><h1>A</h1><p>B</p><p>C</p><p>D</p></div>
        <div class="d4"><div class="e5"><span>Ann</span><p>X</p></div><div class="e5"><span>Bo</span><p>X X</p></div>
        </div></div><div class="f6"><h3>More</h3>L</div><div class="g7">X</div>""",
    "table": """<table><tr><td colspan=2>L<tr><td>L<td><h1>A</h1>B<br><br>C<br><br>D<tr><td colspan=2>X</table>""",
    "page in a form": """<form id="page"><div class="nav">L</div><div id="content"><h2>A</h2><div>B</div><div>C</div>
        <div>D</div></div><div id="footer">X</div></form>""",
    "bare": "<h1>A</h1><p>B</p><ul><li>C</li></ul><p>D</p>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(generate_training_pages(spark))


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<p>a<b>b</b> \n c<br>d<P>e&amp;f&#33;&nbsp;&lt;p&gt;",
            ["ab c d", "e&f! <p>"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><!-- <p>no --><style>p{}</style>a",
            ["a"],
        ),
        ('<div title="1 > 0">a<p>b</p>c</div></div></p>d', ["a", "b", "c", "d"]),
        ("<ul><li>a<li>b<ul><li>c</ul></ul>1 < 2 <3", ["a", "b", "c", "1 < 2 <3"]),
        ("<p>a<script>never closed", ["a"]),
        ('<p>a<a href="cut off', ["a"]),
    ],
)
def test_parses_text_blocks_from_malformed_html(page, blocks):
    assert list(filter(None, parse_pages([page]).text)) == blocks


@pytest.mark.parametrize("seed", range(10))
def test_decode_finds_optimal_consistent_labeling(seed):
    nodes = parse_pages(
        ["<div><div><p>a<p>b</div><p>c</div><ul><li>d<li>e</ul>", "<p>f"]
    )
    log_odds = np.random.default_rng(seed).normal(size=len(nodes.parent))
    labelings = np.array(list(product([False, True], repeat=len(log_odds))))
    consistent = labelings[(labelings <= labelings[:, nodes.parent]).all(axis=1)]
    assert (
        decode(nodes, log_odds).tolist()
        == consistent[(consistent @ log_odds).argmax()].tolist()
    )


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_article_from_hand_written_layouts(extractor, name):
    article = {
        "A": prose(1, 7),
        "B": prose(2, 70),
        "C": prose(3, 12),
        "D": prose(4, 45),
    }
    replacements = article | {
        "X": prose(5, 25),
        "L": "<ul>" + '<li><a href="/x">Elsewhere</a></li>' * 5 + "</ul>",
    }
    page = re.sub(r"\b[ABCDXL]\b", lambda match: replacements[match[0]], LAYOUTS[name])
    assert (
        extractor.texts(pa.array([page, "<div>" * 20 + page])).to_pylist()
        == [" ".join(article.values())] * 2
    )


def test_accuracy_on_held_out_synthetic_pages(extractor):
    pages = [composed_page(seed) for seed in range(10**6, 10**6 + 300)]
    content_blocks = (
        compress(nodes.text, contains_main_content(nodes))
        for nodes in map(parse_pages, zip(pages))
    )
    expected = [" ".join(filter(None, blocks)) for blocks in content_blocks]
    assert (
        np.mean(
            list(
                map(str.__eq__, extractor.texts(pa.array(pages)).to_pylist(), expected)
            )
        )
        > 0.8
    )


def test_accuracy_on_crawled_pages(spark, extractor, data_dir):
    def extract_article_text(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = {
        page_id: extract_article_text(page)
        for page_id, page in run_corpus_sql(data_dir, "SELECT page_id, html FROM pages")
    }
    actual = extractor.extract(read_corpus_table(spark, data_dir, "pages")).collect()
    assert len(actual) == len(expected)
    assert np.mean([row.text == expected[row.page_id] for row in actual]) >= 0.99


def test_handles_edge_case_pages(spark, extractor):
    long_text = prose(1, 100_000)
    nested_html = "<div>" * 3_000 + f"<p>{prose(2, 50)}"
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<html><nav><a href=/>Home</a></nav>", ""),
        (4, nested_html, prose(2, 50)),
    ]
    cases += [
        (None, f"<article><p>{long_text}", long_text),
        *[(5, "Only text.", "Only text.")] * 2,
    ]
    pages_df = table(
        spark,
        [(page_id, page, "old") for page_id, page, _ in cases],
        "page_id long, html string, text string",
    )
    actual_df = extractor.extract(pages_df).select("page_id", "text")
    assert sorted_rows(actual_df.collect()) == sorted_rows(case[::2] for case in cases)
    assert extractor.extract(pages_df.limit(0)).collect() == []


def test_page_texts_query_counts_code_points(spark, extractor, tiny_dir, monkeypatch):
    monkeypatch.setattr(queries, "fit_extractor", lambda pages: extractor)
    pages_df = queries.page_texts(spark, tiny_dir)
    assert pages_df.dtypes == [
        ("page_id", "bigint"),
        ("url", "string"),
        ("text", "string"),
        ("n_chars", "bigint"),
    ]
    assert all(page.n_chars == len(page.text) > 0 for page in pages_df.collect())
