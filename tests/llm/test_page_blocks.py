"""What counts as main text; the pages are made up for the tests."""

import pytest

from tidepool.llm.page_text import main_text

TEXT = "A sentence of the article that is long enough to count. " * 4


def page(body):
    return f"<html><body><nav><a href='/'>Home</a></nav>{body}<footer>End</footer></body></html>"


@pytest.mark.parametrize("name", ["content with-sidebar", "post header-fixed", "story social-policy", "entry search-result", "pageWithComments"])
def test_a_class_may_name_what_is_beside_the_text(name):
    got = main_text(page(f'<div class="{name}"><h1>Title</h1><p>{TEXT}</p><div class="sidebar">Other</div></div>'))
    assert got == f"Title\n\n{TEXT.strip()}"


def test_marked_paragraphs_and_items_go_and_end_where_the_next_begins():
    got = main_text(page(
        f'<article><p class="advert">Buy<p>{TEXT}</p><p class="cookie-notice">We store</p><ul><li class="share">Share<li>One</li></ul><p>Last</p></article>'
    ))
    assert got == f"{TEXT.strip()}\n\nOne\n\nLast"


def test_an_article_keeps_the_title_in_its_own_header():
    got = main_text(page(f'<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By A. Writer</p></header><p>{TEXT}</p></article>'))
    assert got == f"Title\n\n{TEXT.strip()}"


def test_long_reader_comments_stay_out():
    got = main_text(page(f'<article><p>{TEXT}</p></article><div class="comment-list"><p>{TEXT * 9}</p></div><div class="comments"><p>{TEXT * 9}</p></div>'))
    assert got == TEXT.strip()


def test_a_page_without_text_has_none():
    assert main_text(None) == main_text("") == main_text(page("")) == ""
