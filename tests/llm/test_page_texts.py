"""Main text of pages in layouts that the labeller was not trained on."""

import time
import tracemalloc

import numpy as np
import pytest

from staylens.llm import html_text
from staylens.llm.html_layouts import MARK, PageMaker

# Made-up news text; every sentence is a paragraph of its own.
TEXT = ["The harbour was quiet when the first boats came in with the morning tide.",
        "Nobody expected the council to change its plans for the old bridge so soon.",
        "Repairs will take two years, the engineers said, and cost more than was planned.",
        "Shops on both sides fear that customers will stay away while the road is closed.",
        "A ferry is to carry people across the river until the work is finished next spring.",
        "The last word has not been spoken, as the mayor told reporters on Friday evening."]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in TEXT)
MENU = "<ul><li><a href=/>Home</a></li><li><a href=/n>News</a></li></ul>"
LAYOUTS = {
    "plain": f"<html><body>{PARAGRAPHS}</body></html>",
    "menu and footer": f"<body><nav>{MENU}</nav>{PARAGRAPHS}<footer>&copy; 2024 Example</footer></body>",
    "blog": f"""<body class="home"><header><a href=/>Blog</a></header><main><article class="post-12 hentry">{PARAGRAPHS}
        </article></main><aside class=widget-area><p>Search</p></aside></body>""",
    "encyclopedia": f"""<body class="ltr"><div id="content" class="mw-body" role="main"><div id="bodyContent" class="vector-body">
        <div class="mw-parser-output">{PARAGRAPHS}</div></div></div><div role="navigation">{MENU}</div></body>""",
    "generated names": f"""<body><div class="css-9ab"><div class="css-1x2">{MENU}</div><div class="css-77f"><div class="css-q1">
        {PARAGRAPHS}</div></div></div></body>""",
    "names on body": f"""<body class="has-sidebar cookie-consent"><nav>{MENU}</nav><article>{PARAGRAPHS}</article></body>""",
    "table": f"<body><table><tr><td>{MENU}</td><td>{'<br>'.join(TEXT)}</td></tr></table></body>",
}


@pytest.fixture(scope="module")
def labeller():
    return html_text.trained_labeller()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_articles_are_found_whole_in_common_layouts(labeller, layout):
    text, = html_text.main_texts([LAYOUTS[layout]], labeller)
    assert text == (" " if layout == "table" else "\n").join(TEXT)


def test_blocks_of_unseen_pages_are_labelled_right(labeller):
    maker, wrong, total = PageMaker(999), 0, 0
    for _ in range(300):
        blocks = html_text.text_blocks(maker.page())
        wanted = np.array([MARK in b.text for b in blocks])
        vectors = html_text.block_vectors([b._replace(text=b.text.replace(MARK, "") or "-") for b in blocks])
        wrong += ((labeller.log_odds([vectors])[0] > 0) != wanted).sum()
        total += len(blocks)
    assert wrong / total < 0.02


def test_deeply_nested_pages_take_time_by_length():
    def seconds(times):
        begin = time.process_time()
        assert len(html_text.text_blocks("<div class=a>x" * times)) == times
        return time.process_time() - begin

    seconds(1000)
    assert seconds(80_000) < 12 * seconds(20_000)  # four times the length; the square would be 16 times


def test_a_very_long_page_is_read_beside_short_ones(labeller):
    long = "<body>" + "<p>Some words of a long text.</p>" * 30_000 + "</body>"
    tracemalloc.start()
    texts = html_text.main_texts([LAYOUTS["blog"], long, *[LAYOUTS["plain"]] * 100], labeller)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 500e6 and texts[0] == texts[-1] == "\n".join(TEXT)
    assert texts[1].count("\n") == 29_999
