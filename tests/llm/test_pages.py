"""Main text of pages with known articles, and alignment against a plain longest common subsequence."""

import random

from linewise.llm.pages import main_text, page_lines, shared_lines, site_and_path


def test_text_of_marked_and_unmarked_articles(spark):
    frame = "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div>All rights reserved by us</div>"
    rows = [
        (1, "https://a.org/x/1", f"<title>T</title>{frame}<article><h1>One &amp; two</h1><p>a\n <b>b</b>c<br>d<p>e</article>"
                                 "<footer>f</footer>"),
        (2, "https://www.a.org/x/2.html", f"{frame}<p>Own text <i>here</i></p><div class='comments'><p>nice!</p></div><p>more</p>"),
        (3, "https://a.org/x/3/", f"{frame}<p>Third</p><script>var a = '<p>no</p>';</script><!-- <p>no</p> -->"),
        (4, "https://alone.org/", "<div>Only page</div>"), (5, None, "<p>x < y &#233;</p>"), (6, "http://[bad", None), (7, "", ""),
        (8, "https://a.org/y", "<main><p>cut of<p cla"), (8, "https://a.org/y", "<main><p>cut of<p cla")]
    pages = spark.createDataFrame([(*r, "old", 1) for r in rows], "page_id int, url string, html string, text string, path int")
    found = {r.page_id: r.text for r in main_text(pages).collect()}
    assert found == {1: "One & two\na bc d\ne", 2: "Own text here\nmore", 3: "Third", 4: "Only page", 5: "x < y é", 6: "",
                     7: "", 8: "cut of"}
    assert main_text(pages).count() == len(rows) and main_text(pages.limit(0)).count() == 0


def test_alignment_is_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(200):
        a, b = (rng.sample(range(15), rng.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = [a[k] for k in shared_lines(a, b)]
        assert len(found) == table[-1][-1] and found == [y for y in b if y in found]
    assert shared_lines(["x", "x", "x"], ["x", "x"]) == [0, 1]


def test_paths():
    assert site_and_path("https://www.A.org/b/c.html?q=1#top") == ("a.org", "/b/c")
    assert site_and_path(None) == ("", "")


def test_a_layout_around_the_article_is_not_frame():
    def kept(source):
        return [line for line, _, frame in page_lines(source) if not frame]

    article, teaser = "<article><p>Text</p></article>", "<div class='related'><article>Teaser</article></div>"
    assert kept(f"<div class='layout has-sidebar'><p>Lead</p>{article}{teaser}<div class='sidebar'>Side</div></div>") == ["Lead", "Text"]
    assert kept(f"<form><nav>Menu</nav>{article}<aside><article>Other</article></aside></form>") == ["Text"]
    assert kept(f"{article}{teaser}") == ["Text"]


def test_neighbours_decide_on_all_pages_and_copies_are_none(spark):
    frame, article = "<div>Shared frame</div>", "<article>Story</article>"
    rows = [("https://a.org/x?p=1", f"{frame}<p>Own</p>"), ("https://a.org/x?p=2", f"{frame}<p>Own</p>"),
            ("https://a.org/y", f"{frame}<p>Byline</p>{article}"), ("https://b.org/1", "<p>All alike</p>"),
            ("https://b.org/2", "<p>All alike</p>"), ("https://c.org/", f"{frame}{article}")]
    found = {r.url: r.text for r in main_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert list(map(found.get, [url for url, _ in rows])) == ["Own", "Own", "Byline\nStory", "All alike", "All alike", "Story"]
