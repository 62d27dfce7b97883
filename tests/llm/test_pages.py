import random

from geomart.llm import pages

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style></head><body>
<nav><ul><li><a href="/a">Menu</a></li></ul></nav><script>var t="</p>";</script><!-- a > b -->
<div class="ad">Buy</div><article><header><h1>Bread &amp;  butter</h1></header><p><b>One<br>two<p>Three &eacute;</p>
<form><input name="q"> search</form></article><section id="comments"><div>First!</div></section><footer>&copy; us</footer></body></html>"""


def test_markup_alone():
    lines = pages.lines_of(PAGE)
    assert [line for line, frame, _ in lines if not frame] == ["Bread & butter", "One two", "Three é"]
    assert {line for line, frame, _ in lines if frame} == {"Menu", "Buy", "search", "First!", "© us"}
    assert pages.lines_of("<p>a < b <b>c") == [("a < b c", False, False)]


def test_lines_shared_with_the_next_page_of_the_host_go(spark):
    def page(text):
        return f"<body><div>Welcome to us</div><p>{text}</p><div>Call 123</div></body>"

    rows = [
        (1, "http://h.example/a/1", page("one")),
        (2, "https://h.example/a/2?x=1", page("two")),
        (3, "http://other.example/a/1", page("three")),
        (4, None, None),
        (5, "nonsense", page("five")),
        (6, "http://h.example/a/3", ""),
        (6, "http://h.example/a/3", ""),
    ]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    whole = "Welcome to us\n\n{}\n\nCall 123"
    assert sorted((r.page_id, r.text) for r in found) == [
        (1, "one"), (2, "two"), (3, whole.format("three")), (4, ""), (5, whole.format("five")), (6, ""), (6, "")
    ]
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_longest_common_subsequence_matches_the_table_method():
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = pages.common(a, b)
        rest = iter(b)
        assert len(found) == best[-1][-1] and found == sorted(found) and all(a[i] in rest for i in found)


def test_copies_without_an_article_keep_their_text(spark):
    def page(*paragraphs):
        return "<body><div>Welcome to us</div>" + "".join(f"<p>{x}</p>" for x in paragraphs) + "<div>Call 123</div></body>"

    text = [" ".join(f"{name}{i}" for i in range(12)) for name in "abcde"]
    rows = [
        (1, "http://equal.example/a", page("one")),
        (2, "http://equal.example/a?x=1", page("one")),
        (3, "http://near.example/a", page(*text[:3])),
        (4, "http://near.example/b", page(*text[:2], text[3])),
        (5, "http://more.example/a", page(*text[:3])),
        (6, "http://more.example/b", page(*text[:3])),
        (7, "http://more.example/c", page(*text[:2], text[3])),
        (8, "http://more.example/d", page(text[4])),
    ]
    found = {r.page_id: r.text.split("\n\n") for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    frame = lambda *x: ["Welcome to us", *x, "Call 123"]
    assert found == {
        1: frame("one"),
        2: frame("one"),
        3: frame(*text[:3]),
        4: frame(*text[:2], text[3]),
        5: frame(*text[:3]),
        6: frame(*text[:3]),
        7: [*text[:2], text[3]],
        8: [text[4]],
    }


def kept(html):
    return [line for line, frame, _ in pages.lines_of(html) if not frame]


LONG = "one two three four five six seven eight nine ten eleven"


def test_wrappers_that_look_like_frame_keep_the_article():
    article = f"<article><h1 class='entry-header'>Title</h1><p>{LONG}</p></article>"
    for wrapper in ('div class="content with-sidebar"', "form", 'div class="page-header notice"', "header"):
        end = wrapper.split()[0]
        page = f"<nav>Menu</nav><{wrapper}>{article}</{end}><div class='comments'><article>{LONG * 5}</article></div>"
        assert kept(page) == ["Title", LONG]
        assert kept(f"<nav>Menu</nav><{wrapper}><h1>Title</h1><p>{LONG}</p></{end}><footer>Us</footer>") == ["Title", LONG]
    assert kept(f"<aside><article>{LONG} {LONG}</article></aside><article>Short</article>") == ["Short"]
    assert kept(f"<p>{LONG}</p><div id=comments><p>{LONG}</p><p>{LONG}</p></div>") == [LONG]


def test_missing_end_tags():
    assert kept("<article><p class='ad'>Buy<p>Main text<div>More</div></article>") == ["Main text", "More"]
    assert kept("<ul><li class=ad>Buy<li>One<ul><li>Inner</ul><li class=ad>Two</ul>") == ["One", "Inner"]
    assert kept("<table><tr><td class=ad>Buy<td>One<tr><td>Two</table>End") == ["One", "Two", "End"]
    assert kept("<head><title>T</title><body><p>Text") == ["Text"]
    assert kept("Text<script>var x = 'code'") == ["Text"]
    assert kept("""<p title=it's>Text<p title="a > b" lang = 'c>d'>More""") == ["Text", "More"]
