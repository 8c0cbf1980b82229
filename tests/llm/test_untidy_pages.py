"""Pages with stray quotes and left-out head tags keep their text."""

import time

import pytest

from spendmap.llm.html_text import visible_text

# Made-up pages with broken markup.
UNTIDY = [
    ('<a href="x"">Link</a><p>rest', "Link\n\nrest"),
    ("<p title=it's>Hello", "Hello"),
    ("<p title=it's>Hello <b class='>'>you</b>, it's me", "Hello you, it's me"),
    ('<a href = "a>b" x=\'>\'>one</a> <i "quoted">two</i> <i =">three</i>', "one two three"),
    ("<html><head><title>t</title><meta charset=utf-8><p>First<p>second", "First\n\nsecond"),
    ("<head><title>t</title>\n<style>p {}</style>\nplain text <b>bold</b>", "plain text bold"),
    ("<head><head><html><script>'no'</script><div>shown</div></head>", "shown"),
    ("<head><title>t</title></head>\n<body>shown", "shown"),
]


@pytest.mark.parametrize(("html", "text"), UNTIDY)
def test_untidy_markup_keeps_the_text(html, text):
    assert visible_text(html) == text


# Made-up pages in which words of attribute values look like attributes.
ATTRIBUTES = [
    ('<p title="a hidden gem">Visible words</p>', "Visible words"),
    ("<p title='style=\"display:none\"'>shown</p><p data-hidden>too</p>", "shown\n\ntoo"),
    ("<p hidden>a</p><p HIDDEN=''>b</p><p class=x hidden=until-found>c</p>d", "d"),
    ('<p style="color:red; DISPLAY : none">a</p><p style=visibility:hidden>b</p><p alt="display:none">c</p>', "c"),
    ('<ol class="start=7"><li>a</ol><ol start="3"><li>b</ol>', "1. a\n\n3. b"),
    ("<table><tr><td colspan=2>wide<td>c<tr><td>a1<td>b1<td>c1</table>", "wide    c\na1  b1  c1"),
    ("<table><tr><td>a<td>b<td>c<tr><td colspan='2'>much longer<td>d</table>", "a  b         c\nmuch longer  d"),
    ("<table><tr><td colspan=0>a<td colspan=x>b<td colspan=99999>c</table>", "a  b  c"),
]


@pytest.mark.parametrize(("html", "text"), ATTRIBUTES)
def test_attributes_are_told_from_their_values(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("page", ["<ul>" + "<b>" * 60_000 + "<li>x" * 60_000, "<div><span><p>x" * 25_000])
def test_deeply_nested_pages_take_linear_time(page):
    start = time.process_time()
    assert visible_text(page).count("x") >= 25_000
    assert time.process_time() - start < 20


@pytest.mark.parametrize("part", ["<a b=", "<a '", '<a ="', "<a x =", "<html lang", "a = ", "= \t"])
def test_broken_tags_take_linear_time(part):
    start = time.process_time()
    visible_text("<p " + part * 100_000)
    assert time.process_time() - start < 5
