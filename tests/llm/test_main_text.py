"""The main text of pages made up for the test."""

import time

from pyspark.sql import functions as F

from sidefx.llm.main_text import extract_main_text, main_text

STORY = ["A flood cut the valley road on Monday, and buses turned back at the mill.", "Repairs   may\n take\ta week &amp; more, the council said.", "Short line."]
EXPECTED = "A flood cut the valley road on Monday, and buses turned back at the mill. Repairs may take a week & more, the council said. Short line."


def page(body: str) -> str:
    return f"<!DOCTYPE html><html><head><title>Flood</title><style>p > a {{}}</style><script>if (a < b) document.write('<p>no</p>')</script></head><body>{body}</body></html>"


def test_article_without_furniture():
    story = "".join(f"<p>{x}</p>" for x in STORY)
    around = '<nav><ul><li>Home</li></ul></nav><div class="ad">Buy now</div>{}<aside>Weather</aside><section id="comments"><p>First!</p></section><footer>&copy; Us</footer>'
    assert main_text(page(around.format(f"<article>{story}</article>"))) == EXPECTED
    assert main_text(page(around.format(f"<article>{story}<form><input><p>Subscribe</p></form></article>"))) == EXPECTED
    assert main_text(page(around.format(f"<div>{story}</div>"))) == EXPECTED


def test_inline_markup_and_unclosed_blocks():
    assert main_text(page("<article><h1>Ti<b>t</b>le</h1><p>One <i>word</i><!-- <p>no</p> --><br>two<p>th&#114;ee &lt;p&gt;</article>")) == "Title One word two three <p>"


def test_surge_and_dive_without_an_article_element():
    menu = "".join(f"<div>m{i}</div>" for i in range(3))
    gap = "<div></div>" * 6
    story = "".join(f"<p>{'words of the story ' * 20}{i}</p>" for i in range(5))
    found = main_text(page(menu + gap + story + gap + menu))
    assert found.startswith("words of the story") and found.endswith("story 4")


def test_all_regions_without_an_article_element():
    assert main_text("<div><p>A</p></div><div><p>B</p></div>") == "A B"
    long, short = "word " * 4_000 + "end.", "A paragraph of the usual length, as most are."
    parts = [short, long, short, "Two eggs", "Milk", "Salt", short]
    between = '</section><div class="ad">Buy</div><div></div><section>'
    links = "".join(f'<div><a href="/{i}">Another story of the day</a></div>' for i in range(4))
    assert main_text(page(f"{links}<section>{between.join(f'<p>{x}</p>' for x in parts)}</section>{links}<p>{short}</p>{links}")) == " ".join([*parts, short])
    assert main_text(page(f"{'<div>menu</div>' * 3}<h1>Title</h1><p>{short}</p>")) == f"Title {short}"


def test_article_element_is_a_hint():
    assert main_text("<article><p>A</p><aside><article>teaser</article></aside><p>B</p></article>") == "A B"
    story = "".join(f"<p>{x}</p>" for x in STORY)
    assert main_text(page(f"<div>Home</div><div>{story}</div><article>Read on</article><div>Top</div>")).endswith(f"{EXPECTED} Read on")
    assert main_text(page(f"<div>Home</div><article>{story}</article><div>Top</div>")) == EXPECTED
    assert main_text(page(f'<div class="ad">Buy now<article>{story}</article>')) == EXPECTED
    assert main_text(page(f'<div class="ad">Buy now</body><p>{STORY[0]}</p>')) == STORY[0]


def test_odd_rows(spark):
    rows = [(1, None), (1, ""), (2, "plain text"), (3, "<p"), (4, "<nav>only a menu</nav>"), (None, "<p>" + "x " * 300_000 + "</p>"), (5, "<article></article>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumns({"text": F.lit(7), "n chars": F.lit("kept")})
    out = extract_main_text(pages)
    assert out.columns == ["page_id", "html", "n chars", "text"]
    found = {(r.page_id, r.text) for r in out.collect()}
    assert {(1, ""), (2, "plain text"), (4, ""), (5, ""), (None, ("x " * 300_000).strip())} <= found
    assert out.count() == len(rows) and extract_main_text(pages.limit(0)).collect() == []


def test_wrappers_named_after_furniture_keep_their_text():
    story = "".join(f"<p>{x}</p>" for x in STORY)
    for body in (
        f'<div class="site has-sidebar"><article>{story}</article></div>',
        f'<div class="post share-enabled">{story}</div>',
        f'<form id="page-form"><div class="content-sidebar-wrap">{story}<div class="sidebar">Rain</div></div></form>',
        f'<div class="banner-layout"><nav>Home</nav><article>{story}</article></div>',
        f"<nav><a href='/'>Home</a><div>{story}</div>",  # a menu without an end
    ):
        assert main_text(page(body)) == EXPECTED


def test_short_lines_beside_the_text_stay():
    long = "The road stays shut until the bridge has been looked at. " * 3
    ends = ["The end.", "Fin.", "By J."]
    found = main_text(page(f'<div><p>News</p><p>{long}</p>{"".join(f"<p>{x}</p>" for x in ends)}</div><div>Top</div><div>Help</div><div>Us</div>'))
    assert found == " ".join(["News", long.strip(), *ends])


def test_readers_words_go_however_many():
    story = "".join(f"<p>{x}</p>" for x in STORY)
    for name in ("comment-list", "reactions", "post-comments"):
        assert main_text(page(f'<article>{story}</article><section class="{name}"><article><p>{"I saw it too. " * 90}</p></article></section>')) == EXPECTED


def test_broken_markup_takes_one_pass():
    started = time.monotonic()
    for broken in ('<p a="', "<a ' <b \" ", "<", "<p", "<div>", "</div>", "<main>", "</article>", "<!--", "<div><article>", '<p class="x>'):
        main_text(broken * (300_000 // len(broken)))
    main_text("<main>" * 30_000 + "</article>" * 30_000)
    assert time.monotonic() - started < 12
    assert main_text('<p title="no end>One</p><p>Two</p>') == "One Two"
