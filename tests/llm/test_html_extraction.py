"""Tests for HTML main text extraction. All pages defined here are synthetic."""

import html
import re

from tests.llm.corpus import prose, read_rows, with_conflicting_columns
from tests.support import assert_same_rows
from vitrine.llm import queries
from vitrine.llm.html_extraction import extract_main_text
from vitrine.session import create_small_dataframe

PAGES = "page_id bigint, url string, html string"


def assert_extracts(spark, pages_by_host):
    """Check extraction against `pages_by_host`, which maps hosts to (html, expected text) pairs."""
    pages = [
        (f"https://{host}/page", *page)
        for host, host_pages in pages_by_host.items()
        for page in host_pages
    ]
    pages_df = create_small_dataframe(
        spark,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(pages)],
        PAGES,
    )
    expected = [(page_id, url, text) for page_id, (url, _, text) in enumerate(pages)]
    assert_same_rows(extract_main_text(pages_df), expected)


def unmarked_page(seed):
    """Build a page with no markup identifying the article, where boilerplate is the longest block."""
    title = prose(4, seed)
    paragraphs = [prose(60, seed * 10 + n) for n in range(1, 2 + seed % 3)]
    promo = "<div class=k><b>Only today:</b> half price</div>" * (seed % 2)
    comments = "".join(
        f"<div class=r><p>{prose(25, -seed * 10 - n - 9000)}</div>"
        for n in range(seed % 4)
    )
    markup = f"""<html><body><div><a href=/>Home</a> <a href=/x>{prose(2, seed + 7000)}</a></div>
        <div><div><h2>{title}</h2><p>{"<p>".join(paragraphs)}<p>Tell your friends.</p>{promo}</div>
        <div>{prose(8, seed + 8000)}</div><div>{comments}</div></div>
        <div><p>{prose(400, 6000)}</p></div></body></html>"""
    return markup, " ".join([title, *paragraphs])


def article_page(*paragraphs, extra=""):
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    return f"<body><nav>Menu</nav><article>{body}{extra}</article></body>", " ".join(
        paragraphs
    )


def test_query_extracts_each_article(spark, data_dir):
    expected = []
    for page_id, url, markup in read_rows(data_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.html_extraction(spark, data_dir), expected)


def test_infers_template_without_semantic_markup(spark, either_size):
    assert_extracts(
        spark, {"plain.example": [unmarked_page(seed) for seed in range(1, 41)]}
    )


def test_shared_article_text_is_not_treated_as_boilerplate(spark):
    shared_line_pages = [
        article_page(prose(20, seed), *["A popular line."] * (seed % 5 > 0))
        for seed in range(20)
    ]
    duplicate_pages = [article_page(prose(50, 99), extra="<figure></figure>")] * 6
    orders = [("One.", "Two."), ("Two.", "One.")] * 4
    reordered_pages = [
        article_page(prose(9, seed), *order) for seed, order in enumerate(orders)
    ]
    assert_extracts(
        spark,
        {
            "a.example": shared_line_pages + duplicate_pages,
            "b.example": duplicate_pages,
            "c.example": reordered_pages,
        },
    )


def test_supports_multiple_layouts_per_host(spark):
    pages = [unmarked_page(seed) for seed in range(1, 21)]
    pages += [article_page(prose(90, seed)) for seed in range(10)]
    assert_extracts(
        spark, {"mixed.example": [*pages, ("<main><p>Not found</main>", "Not found")]}
    )


def test_infers_layout_template_regardless_of_host_size(spark):
    pages = [unmarked_page(seed) for seed in range(1, 41)]
    pages += [article_page(prose(300, seed)) for seed in range(400)]
    markup, text = unmarked_page(41)
    outlier_page = markup.replace("</body>", "<div class=z></div></body>"), text
    assert_extracts(spark, {"large.example": [*pages, outlier_page]})


def test_handles_notices_and_content_slots_specific_to_small_sections(spark):
    def make_section_pages(seeds, old, new):
        return [
            (markup.replace(old, new), text)
            for markup, text in map(unmarked_page, seeds)
        ]

    pages = [unmarked_page(seed) for seed in range(1, 201)]
    pages += make_section_pages(
        range(201, 207), "<h2>", "<div class=w>Prices may vary.</div><h2>"
    )
    pages += make_section_pages(
        range(300, 372, 12), "<div><h2>", "<div></div><div class=brief><h2>"
    )
    assert_extracts(spark, {"sections.example": pages})


def test_single_page_hosts_fall_back_to_markup_heuristics(spark):
    boilerplate = """<head><title>T</title><style>p{}</style><script>x="</p>"</script></head>
        <header>Site</header><div id=cookie-notice>Accept</div><aside>More</aside>
        <form>Name</form>"""
    cases = [
        (
            f"{boilerplate}<p>Fish &amp; chips&#33;</p><footer>Bye</footer>",
            "Fish & chips!",
        ),
        (
            "<article><header><h1>Title</h1>by me</header>un<b>cu</b>t<br>line",
            "Title uncut line",
        ),
        ("<article><p> a \n\t b <!-- c --><div class='ad top'>Buy</div>", "a b"),
        ("<article><ul><li>x<li>y</ul>z</article>", "x y z"),
        (
            "<main><p>Story</p><section id=comments><article><p>First! And much more",
            "Story",
        ),
        ("<p class=shadow>a < b</i></div><span hidden>no</span><![odd]>", "a < b"),
        ("just text", "just text"),
        ("<div>" * 5000 + "deep", "deep"),
    ]
    assert_extracts(spark, {f"host{i}.example": [case] for i, case in enumerate(cases)})


def test_edge_case_rows(spark):
    markup, text = article_page(*(prose(100, seed) for seed in range(2000)))
    rows = [
        (1, None, "<p>no url", "no url"),
        (2, "not a url", "", ""),
        (3, "https://a.example", None, ""),
        (None, "https://a.example", markup, text),
        *[(4, "HTTP://B.example/x", "<p>again", "again")] * 6,
    ]
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [row[:3] for row in rows], PAGES)
    )
    assert_same_rows(
        extract_main_text(pages_df),
        [(page_id, url, text) for page_id, url, _, text in rows],
    )


def test_empty_table(spark):
    assert extract_main_text(create_small_dataframe(spark, [], PAGES)).isEmpty()
