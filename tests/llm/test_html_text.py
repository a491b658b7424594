import time

from pyspark.sql import functions as F

from tidewater.llm.html_text import main_text, with_main_text

# Invented page texts.
LONG = "The committee said that it was not able to find the reason for the delay, and that there will be a report on it by the end of the month."


def test_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p>";</script></head><body class="page">
    <header><h1>The Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav><div class="cookie-notice">{LONG}</div>
    <article><h1>A&amp;B</h1><p><b>{LONG}<br>Next&nbsp; line.<p>Short.</p><div class="ad">Buy!</div><form>{LONG}</form></article>
    <aside>{LONG}</aside><section id="comments"><p>{LONG}</p></section><!-- {LONG} --><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page) == f"A&B {LONG} Next line. Short."


def test_pages_that_mark_no_article():
    menu = "".join(f'<li><a href="/{i}">Entry number {i}</a></li>' for i in range(5))
    page = f"<body><div><ul>{menu}</ul></div><div><h2>Headline</h2><p>{LONG}</p><p>So it was.</p><p>{LONG}</p></div><div><p><a href='/x'>{LONG}</a></p></div>"
    assert main_text(page) == f"Headline {LONG} So it was. {LONG}"
    assert main_text("<p>Hello.</p>") == "Hello."
    assert main_text("plain &lt; text") == "plain < text"


def test_wrappers_that_look_like_furniture():
    side = f'<nav><a href="/">Home</a></nav><aside><article>{LONG}</article></aside><div class="related"><article><p>Another story.</article></div>'
    talk = f'<div id="comments"><p>{LONG}<p>{LONG}<p>{LONG}</div>'
    for wrapper in ('form id="aspnetForm"', 'div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'form><div class="has-sidebar"'):
        for inner in ("article", "main", "div"):
            page = f"<body><{wrapper}>{side}<{inner}><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></{inner}>{talk}</div></form><footer>{LONG}</footer>"
            assert main_text(page) == f"Title {LONG} {LONG}", (wrapper, inner)
    assert main_text(f"<main class='has-sidebar'><form>{LONG}</form></main>") == LONG
    assert main_text(f"<div><p>{LONG}</p></div>{talk}") == LONG
    assert main_text(f'<div class="widget w-1"><h1>Title</h1></div><div class="widget"><p>{LONG}</p></div><div class="widget"><p>{LONG}</p></div>') == f"Title {LONG} {LONG}"


def test_adverts_do_not_drop_the_text_beside_them():
    ad = '<div class="ad">Buy!</div>'
    page = f"<article><p>{LONG}<p>First.<p>Second.</p>{ad}<p>{LONG}</p>{ad}<h2>Heading</h2><p>Third.<p>{LONG}</article>"
    assert main_text(page) == f"{LONG} First. Second. {LONG} Heading Third. {LONG}"
    assert main_text("<p>Hello.</p><form>Search this site</form>") == "Hello."


def test_languages_without_stop_words():
    texts = (
        "Комиссия сообщила, что причину задержки установить не удалось и что подробный доклад будет представлен до конца месяца.",
        "Komisja poinformowała, że nie udało się ustalić przyczyny opóźnienia, a do końca miesiąca zostanie przedstawiony szczegółowy raport.",
        "委员会表示，目前还无法查明延误的原因，并将在本月底之前提交一份详细的报告，供各方参考。",
    )
    menu = "".join(f'<li><a href="/{i}">Entry number {i}</a></li>' for i in range(5))
    for text in texts:
        assert main_text(f"<ul>{menu}</ul><p>{text}</p><ul>{menu}</ul>") == text
        assert main_text(f'<article><p>{text}</p><div class="ad">Buy!</div><p>{text}</p></article>') == f"{text} {text}"
    assert main_text(f"<p>{LONG}</p><p>{LONG}</p><ul>{menu}</ul><p>{texts[0]}</p><ul>{menu}</ul>") == f"{LONG} {LONG} {texts[0]}"
    tags = "holiday beach flight hotel cheap deals summer island booking travel luggage passport"
    assert main_text(f"<p>{LONG}</p><p>{LONG}</p><ul>{menu}</ul><p>{tags}</p><ul>{menu}</ul>") == f"{LONG} {LONG}"


def test_self_closed_svg_hides_nothing():
    page = f"""<p>{LONG} An <svg class="icon" aria-label="a > b" />icon.</p><p>{LONG}</p><p><svg viewBox="0 0 1 1"><text>Drawn</text><path d="M0"/></svg>End.</p>"""
    assert main_text(page) == f"{LONG} An icon. {LONG} End."
    assert main_text(f"<svg/><p>{LONG}</p>") == LONG


def test_teasers_beside_the_main_text():
    teaser = '<a href="/x"><div><h3>Another story</h3><p>Read on about the other thing that was in the news of the day, and what it is for.</p></div></a>'
    text = f"<div><h1>Title</h1><p>{LONG}</p><p>{LONG}</p></div>"
    assert main_text(f"<body>{text}<article><p>{LONG[:90]}</p></article></body>").startswith(f"Title {LONG} {LONG}")
    assert main_text(f"<body>{text}<section>{teaser}{teaser}</section></body>") == f"Title {LONG} {LONG}"
    # A link without an end, or without an address, doesn't take the text with it.
    assert main_text(f'<ul><li><a href="/">Home</ul>{text}') == main_text(f'<a name="top">{text}') == f"Title {LONG} {LONG}"


def test_broken_tags():
    assert main_text(f"<p data-x=it's>{LONG}</p><p title='a > b'>{LONG}</p>") == f"{LONG} {LONG}"
    assert main_text(f'<p title="open>{LONG}</p><p>{LONG}</p>') == f"{LONG} {LONG}"
    for junk in ("<div ", '<div a="', "<div a='x\" ", "<svg ", "<script ", "<!-- ", "<a href=x><div>", "<div>"):
        start = time.process_time()
        assert isinstance(main_text(junk * (1_000_000 // len(junk))), str)
        assert time.process_time() - start < 10, junk


def test_odd_pages(spark):
    for page in (None, "", "   ", "<", "<p", "<!--", "<script>x", "</div></div>", "<a href='", "<nav>Home"):
        assert isinstance(main_text(page), str)
    assert len(main_text("<p>" + "and then the " * 100_000)) == 1_299_999
    rows = [(1, None), (2, "<p>a\n b</p>"), (2, "<p>a\n b</p>")]
    pages = spark.createDataFrame(rows, "page_id long, html string").withColumn("text", F.lit("clash"))
    assert sorted((r.page_id, r.text) for r in with_main_text(pages).collect()) == [(1, ""), (2, "a b"), (2, "a b")]
    assert with_main_text(pages.limit(0)).count() == 0
