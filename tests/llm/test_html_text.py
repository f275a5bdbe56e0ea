"""Main text of made-up pages, malformed ones included."""

import random
import time

import pytest

from sentiloom.llm.html_text import WINDOW, main_text, text_between

LONG = "word " * 40


def test_text_after_the_first_surge_stays():
    links = "<p><a href=x>elsewhere</a></p>" * WINDOW
    assert main_text(f"<div><p>{LONG}</p>{links}<p>The end.</p>{links}</div>").split() == f"{LONG} The end.".split()
    weights = [random.Random(i).choice([0, 0, 0, 5, 50]) for i in range(400)]
    for cut in range(0, 400, 7):
        part = weights[cut : cut + 40]
        sums = [sum(part[i : i + WINDOW]) for i in range(len(part))]
        first = next((i for i, s in enumerate(sums) if s > 80), len(part))
        kept = {i for a, b in text_between(part, 80) for i in range(a, b)}
        # All lines of weight from the first surge on, and of the others those between two of them in a window.
        assert {i for i in kept if part[i]} == {i for i in range(first, len(part)) if part[i]}
        for i in kept:
            near = range(max(i - WINDOW + 1, first), min(i + WINDOW, len(part)))
            assert any(part[j] for j in near if j <= i) and any(part[j] for j in near if j >= i)


def test_labels_do_not_take_the_text():
    assert main_text(f'<div class="content search-results"><p>{LONG}</p></div>') == LONG.strip()
    assert main_text(f'<div class="comments"><p>{LONG}</p></div>') == LONG.strip()
    page = f'<article><p>{LONG}<p class="related-work">Earlier work<div class="post-comments">Nice!</div></article>'
    assert main_text(page) == f"{LONG}Earlier work"


@pytest.mark.parametrize("piece", ["<a ", '<a href="', "<a b='", "<!", "<script ", "<script></script  ", "<b>", "<div><p>x", "<td>x", "&lt"])
def test_unclosed_markup_takes_linear_time(piece):
    began = time.time()
    assert main_text("Hello " + piece * (1_000_000 // len(piece))).startswith("Hello")
    assert time.time() - began < 20
