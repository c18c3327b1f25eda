"""Tests for main-text extraction against known articles. All pages and comments are synthetic."""

import html
import re
from itertools import product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rackgauge.llm import queries
from rackgauge.llm.page_tree import parse_page
from rackgauge.llm.style_tree import extract_main_text
from rackgauge.session import create_local_df
from tests.builders import values
from tests.llm import corpora
from tests.llm.corpora import generate_text
from tests.llm.sites import MARKUP_STYLES, SETTINGS, Site

# Templates without semantic markup, with placeholders for a page number and the article.
UNMARKED_LAYOUTS = [
    "<div>The Daily Example</div><div><div>{1}</div><div><p>Visit us.</div></div>"
    f"<div><p>Visitor {{0}}<p>{'All rights reserved. ' * 90}</div>",
    "<div class=a{0}><b>Welcome</b></div><div class=b>{1}<div class=c>Tell a friend!</div></div>",
    "<table><tr><td>Home<br>Archive<td>{1}<tr><td>Made by hand in {0}</table>",
]

# Standalone pages mapped to their expected main text.
MARKED_PAGES = {
    None: "",
    "": "",
    "just  text": "just text",
    "<p>&amp;amp; b&#33; &eacute;&nbsp;&lt;p&gt;<p>x<b>y</b> \n z<br>w": "&amp; b! é <p>\nxy z w",
    "<title>T</title><style>p{}</style><script>'</p>'</script><!-- c --><p>kept": "kept",
    "<nav>menu</nav><article></article><div>Accept cookies?</div>": "",
    "<header><h1>Site</h1></header><div>A notice that is far longer than the article is.</div>"
    "<article><header><h1>Title</h1></header><p>One<div class='adBox'>Buy!</div><ul><li>a<li>b</ul>"
    "<p hidden>no<p>Two <span class=sponsored>Ad</span><button>Like</button>"
    "<section id=comments><article><p>First!</article></section></article>"
    "<aside>More</aside><form><p>Name <input></form><footer>Bye</footer>": "Title\nOne\na\nb\nTwo",
    "<form><div class=has-sidebar><main><p>Wrapped</main></div></form>": "Wrapped",
    "<div><a href=1>Home</a> <a href=2>Up</a></div><div>See <a href=3>this</a>.</div>": "See this.",
    "<div class=t><h1>Title</h1></div><div class=l>Lead</div><div class=s><p>The first part</div>"
    "<div class=x>Buy!</div><div class=s><p>End</div>": "Title\nLead\nThe first part\nEnd",
    "<div><p class=lead>A long first paragraph<p>End</div>": "A long first paragraph\nEnd",
    "<div>" * 3000 + "deep" + "</span>" * 3000: "deep",
    "<article>" + "<p>long text" * 20_000: "\n".join(["long text"] * 20_000),
}


def make_pages(spark, rows):
    records = [
        {"page_id": n, "url": url, "html": page} for n, (url, page) in enumerate(rows)
    ]
    return create_local_df(spark, records, "page_id long, url string, html string")


def collect_texts(extracted_df):
    return [text for _, text in values(extracted_df, "page_id", "text")]


def test_detects_unmarked_template_by_comparing_pages_from_same_host(spark):
    random, rows, articles = Random(1), [], []
    for host, n_pages in enumerate([2, 2, 2, 30, 30, 30]):
        for page_number in range(n_pages):
            blocks = [
                " ".join(generate_text(random, 12).split())
                for _ in range(random.randint(2, 5))
            ]
            blocks.insert(1, "Summary")
            article = "".join(f"<p>{block}</p>" for block in blocks)
            page = UNMARKED_LAYOUTS[host % 3].format(page_number, article)
            rows.append(
                (
                    f"https://{'Hh'[page_number % 2]}ost{host}.example:80/{page_number}",
                    page,
                )
            )
            articles.append("\n".join(blocks))
    rows += [rows[0]] * 50
    standalone_rows = [
        ("https://alone.example/", rows[1][1]),
        (None, rows[0][1]),
        (None, rows[1][1]),
    ]

    *extracted, first, second, third = collect_texts(
        extract_main_text(make_pages(spark, rows + standalone_rows))
    )
    assert extracted == articles + articles[:1] * 50
    assert all("All rights reserved" in text for text in (first, second, third))


def extracted_and_expected_texts(spark, markup_styles, n_pages):
    """Generate one site per layout and return the extracted and expected text of each page."""
    sites = [
        Site(*layout) for layout in product(markup_styles, SETTINGS, (True, False))
    ]
    pages = [
        (f"https://{site.host}/{n}", *site.page())
        for site in sites
        for n in range(n_pages)
    ]
    extracted_df = extract_main_text(
        make_pages(spark, ((url, page) for url, page, _ in pages))
    )
    return collect_texts(extracted_df), [article for *_, article in pages]


def test_removes_comments_teasers_and_ads_regardless_of_class_names(spark):
    extracted, expected = extracted_and_expected_texts(
        spark, ("tags", "names", "generated"), n_pages=40
    )
    assert extracted == expected


def test_removes_most_boilerplate_on_sites_without_classes(spark):
    extracted, expected = extracted_and_expected_texts(spark, ("bare",), n_pages=40)
    assert sum(map(len, extracted)) < 1.03 * sum(map(len, expected))


@pytest.mark.parametrize("n_pages", [1, 3, 40])
def test_preserves_all_article_blocks_regardless_of_page_count(spark, n_pages):
    for extracted, expected in zip(
        *extracted_and_expected_texts(spark, MARKUP_STYLES, n_pages)
    ):
        assert set(expected.split("\n")) <= set(extracted.split("\n"))


def test_preserves_article_wrapper_with_boilerplate_class_or_id(spark):
    wrappers = [
        "<div class=content-sidebar-wrap><div>{0}{1}</div><div class=sidebar>{2}</div></div>",
        "<div id=content-sidebar-wrap><div>{0}{1}</div><div id=sidebar>{2}</div></div>",
        "<div class='post comments-open'>{0}{1}<div class=comments>{2}</div></div>",
        "<div>{0}<div class='post comments-open'>{1}</div></div><div class=comments>{2}</div>",
        "<article>{0}<div class='text share-enabled'>{1}</div><div class=ad>{2}</div></article>",
        "<page-body class=sidebar-left><div>{0}{1}</div></page-body><div class=ad>{2}</div>",
    ]
    random, rows, articles = Random(2), [], []
    for host, (wrapper, n_pages) in enumerate(product(wrappers, [1, 10])):
        for page_number in range(n_pages):
            boilerplate, *blocks = (
                " ".join(generate_text(random, n).split()) for n in (20, 5, 40, 40)
            )
            page = wrapper.format(
                f"<h1>{blocks[0]}</h1>", f"<p>{blocks[1]}<p>{blocks[2]}", boilerplate
            )
            rows.append(
                (
                    f"https://host{host}.example/{page_number}",
                    f"<div>Welcome</div>{page}",
                )
            )
            articles.append("\n".join(blocks))
    assert collect_texts(extract_main_text(make_pages(spark, rows))) == articles


def test_boilerplate_class_does_not_remove_words_within_sentence():
    link = "<a class=related href=/1>the report</a>"
    tree = parse_page(
        "site", f"<p>Read {link} first.<p>{link} says so.<p>See {link}<p>End. {link}"
    )
    expected = [
        "Read the report first.",
        "the report says so.",
        "See the report",
        "End.",
    ]
    assert [text for _, text in tree.blocks] == expected


def test_falls_back_to_markup_for_standalone_pages(spark):
    pages_df = corpora.with_conflicting_columns(
        make_pages(spark, ((None, p) for p in MARKED_PAGES))
    )
    extracted_df = extract_main_text(pages_df)
    assert collect_texts(extracted_df) == list(MARKED_PAGES.values())
    corpora.assert_conflicting_columns_preserved(extracted_df)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ <! <![ ]> -- <? & &# ; ' = / p li td div svg x".split())
    )
)
def test_parser_handles_malformed_markup(fragments):
    tree = parse_page("site", "".join(fragments))
    assert all(text == " ".join(text.split()) for _, text in tree.blocks)


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(make_pages(spark, [])).collect() == []


def article_text(page):
    blocks = re.split(
        "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    )
    texts = (
        " ".join(html.unescape(re.sub("<.*?>", " ", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, texts))


def test_extracts_articles_from_unmarked_pages_with_rotating_ads(spark, data_root):
    rows = values(
        queries.read_table(spark, str(data_root / "sf0.1"), "pages"), "url", "html"
    )
    semantic_tag_re = re.compile('<(/?)(?:article|nav|footer|div class="ad")>')
    unmarked_df = make_pages(
        spark, ((url, semantic_tag_re.sub(r"<\1div>", page)) for url, page in rows)
    )
    assert collect_texts(extract_main_text(unmarked_df)) == [
        article_text(page) for _, page in rows
    ]


def test_query_returns_full_article_text(spark, fleet_dir):
    rows = values(
        queries.read_table(spark, fleet_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (n, url, article_text(page), len(article_text(page))) for n, url, page in rows
    ]
    result_df = queries.extract_page_texts(spark, fleet_dir)
    assert values(result_df, "page_id", "url", "text", "n_chars") == expected
