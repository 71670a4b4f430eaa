"""Main text of made-up pages whose markup could mislead."""

from __future__ import annotations

import time

import pytest

from panelfold.llm.html import main_text

TEXT = "an article that goes on for a while"
MENU = "<ul class='menu'>" + "<li><a href='/'>menu item</a></li>" * 40 + "</ul>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body class='no-sidebar'>{MENU}<article><p>{TEXT}</p></article></body>",
        f"{MENU}<article class='post comments-open'><p>{TEXT}</p></article>",
        f"{MENU}<article class='social-science'><p>{TEXT}</p></article>",
        f"<div class='has-banner'>{MENU}<article><p>{TEXT}</p></article></div>",
        f"<form id='page'>{MENU}<main><p>{TEXT}</p></main></form>",
        f"<form id='page'><nav>a b</nav><div><p>{TEXT}</p></div></form>",
        f"<article><p>{TEXT}</p><div class='related-posts'>another</div></article>",
        f"<article><p>{TEXT}</p></article><div class='comments'><article>nice</article></div>",
    ],
)
def test_surroundings_do_not_hide_the_article(page):
    assert main_text(page, {}) == TEXT


def test_all_articles_are_joined():
    page = f"<article><p>{TEXT}</p></article>{MENU}<article><p>more</p><div class='related-work'>of it</div></article>"
    assert main_text(page, {}) == f"{TEXT}\n\nmore\n\nof it"


@pytest.mark.parametrize("damage", ["<a ", "<!", '<a ="', "<div>x ", "<p>a", "</script "])
def test_damaged_markup_takes_linear_time(damage):
    begun = time.process_time()
    assert main_text(f"<article>{TEXT}</article>" + damage * (1_000_000 // len(damage)), {}).startswith(TEXT)
    assert time.process_time() - begun < 15
