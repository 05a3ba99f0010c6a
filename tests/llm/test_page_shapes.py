"""Made-up pages of odd shapes: markup that must not cost an article its text, or end the job."""

import pytest

from changeflow.llm import main_text


def text(page):
    return main_text.main_text(main_text.Tree(page).root, None)


@pytest.mark.parametrize("name", ["layout with-sidebar", "no-sidebar", "comments-open", "has-cookie-banner", "share-price", "page sidebar"])
def test_class_names_do_not_drop_an_article(name):
    assert text(f'<div class="{name}"><article><p>Story</p></article></div><div class="sidebar">Menu</div>') == "Story"


def test_teasers_do_not_silence_the_story():
    story = "A long story about made-up things that goes on for a while."
    assert text(f"<div><p>{story}</div><article>Teaser one</article><article>Teaser two</article>") == story


def test_a_form_around_the_page_keeps_its_text():
    assert text("<form><div><p>The whole text of a page</div></form><nav>Home</nav>") == "The whole text of a page"


@pytest.mark.parametrize("page,expected", [
    ("<p>a<![foo]>b", "ab"), ("<p>a<![CDATA[x]]>b", "ab"), ("<p>a<!x>b<!", "ab"), ("<p>a<?x?>b</", "ab"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000 + "<p>after", "deep\n\nafter"), ("<ul><li>" * 2000 + "x", "x")])
def test_no_markup_ends_the_job(page, expected):
    root = main_text.Tree(page).root
    outline = main_text.outline(root)
    assert main_text.main_text(root, main_text.merge(outline, main_text.outline(main_text.Tree("<p>else").root))).startswith(expected)


def test_wrappers_named_after_their_page_are_aligned(spark):
    rows = [(i, "http://a.test/x", f'<div class="post-{i} post"><div class="top">Made-up slogan</div><p>Text {i}</div>') for i in range(200)]
    found = main_text.extract(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(200)}
