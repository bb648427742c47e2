"""Main text of pages that are built in less tidy ways. All pages are made up."""

from __future__ import annotations

import pytest

from eventlake.llm.html_text import main_text

ONE = "The first paragraph of the article says what happened and where, in a long and complete sentence."
TWO = "The second paragraph goes on with more of the story, told by somebody who has seen all of it that day."
PARAGRAPHS = f"<p>{ONE}</p><p>{TWO}</p>"
TEXT = f"{ONE}\n\n{TWO}"
MENU = "<div><a href=/a>Home</a> <a href=/b>News</a> <a href=/c>Sport</a> <a href=/d>Weather</a></div>"


@pytest.mark.parametrize(("html", "text"), [
    (f'<div class="layout sidebar-right"><article>{PARAGRAPHS}</article></div>', TEXT),
    (f'<article class="post comments-open">{PARAGRAPHS}</article>', TEXT),
    (f'<article class="social-science">{PARAGRAPHS}</article>', TEXT),
    (f'<article><p>{ONE}</p><section id="related-work"><p>{TWO}</p></section></article>', TEXT),
    (f"<article><header><h1>Title</h1><p>{ONE}</p><nav><p>Share this</p></nav></header><p>{TWO}</p></article>", f"Title\n\n{TEXT}"),
    (f'<article><p class="ad"><b>Buy<p>{ONE}</p><p>{TWO}</p></article>', TEXT),
    (f"<body>{MENU}<div><h1>Title</h1>{PARAGRAPHS * 3}</div><div>Copyright 2026 by the publisher of this paper, all rights reserved, also for pictures.</div>",
     f"Title\n\n{TEXT}\n\n{TEXT}\n\n{TEXT}"),
    (f"<body>{MENU}<div><p>{ONE}</p></div><div><p>{TWO}</p></div>{MENU}", TEXT),
    (f'<div class="sidebar"><main>{PARAGRAPHS}</main></div>', TEXT),
    (f'<div class="notice"><p>{ONE}</p></div>', ONE),
    (f'<article>{PARAGRAPHS}</article><section class="comments">{PARAGRAPHS * 5}</section>', TEXT),
    (f'<main><article>{PARAGRAPHS}</article><div class="comments"><article>{PARAGRAPHS * 5}</article></div></main>', TEXT),
    (f'<article>{PARAGRAPHS}<div class="share">Tell your friends</div><ul><li class="ad"><i>Buy<li>Item</ul></article>', f"{TEXT}\n\nItem"),
])
def test_main_text(html, text):
    assert main_text(html) == text
