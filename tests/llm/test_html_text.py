"""Test main-text extraction on synthetic sites with known article text."""

import random
import re
from collections import Counter, defaultdict

import pytest

from insightmill.llm.html_text import extract_main_text
from insightmill.llm.page_trees import parse_page
from insightmill.llm.wrappers import Wrapper, match_trees
from tests.llm.corpus import make_test_dataframe, prose
from tests.support import read_input_rows, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
COOKIE_NOTICE = (
    "This site stores small files on your computer, and by reading on you agree to that. "
    * 12
)

LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}"
    "<aside>{noise}</aside></article><section id=comments><article><p>{noise}</article></section></main>"
    "<footer>{noise}</footer>",
    "classes": "<div class='page has-sidebar'><div class=topMenu>{menu}</div><div class=post-{number}><h1>{title}</h1>"
    "<div class=ad-slot>{noise}</div>{body}<form><p>Your name</form></div><div class=sidebar><p>{noise}</div></div>",
    "unmarked": "<div class=q1><p>{notice}</div><div class=q2>{menu}</div><div class=q3><h1>{title}</h1>{body}"
    "<p>Thank you for reading.<div class=q4>Print this page</div></div><div class=q5><p>{noise}</div>",
    "bare": "<div>{menu}</div><div><h1>{title}</h1></div><div><div>{body}</div><div>{noise}</div></div><p>{notice}",
    "talkative": "<div class=k1><h1>{title}</h1>{body}</div><div class=k2>"
    + "<div><p>{noise}</div>" * 150,
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>Imprint<td>{noise}</table></form>",
}


def generate_page(rng, layout):
    title = prose(rng, 4)
    paragraphs = [prose(rng, rng.randint(20, 40)) for _ in range(rng.randint(2, 5))]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        menu="<ul>"
        + "".join(
            f"<li><a href=/{i}>{prose(rng, 3)}</a>" for i in range(rng.randint(3, 30))
        )
        + "</ul>",
        noise=prose(rng, 8),
        notice=COOKIE_NOTICE,
        number=rng.randrange(999),
    )
    return f"<html><head><title>{title}</title></head><body>{html}", "\n".join(
        [title, *paragraphs]
    )


def extract_main_texts(*htmls):
    pages = [parse_page(html) for html in htmls]
    return list(map(Wrapper(pages).main_text, pages))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_wrapper_extracts_exact_article_text(layout):
    rng = random.Random(0)
    htmls, articles = zip(*(generate_page(rng, layout) for _ in range(8)))
    assert extract_main_texts(*htmls) == list(articles)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_merged_wrappers_detect_template_across_single_page_cohorts(layout):
    rng = random.Random(0)
    htmls, articles = zip(*(generate_page(rng, layout) for _ in range(60)))
    page_summaries = [Wrapper([parse_page(html)]).summary() for html in htmls]
    partial_summaries = [
        Wrapper(summaries=page_summaries[start::2] + page_summaries[:1] * 50).summary()
        for start in range(2)
    ]
    merged = Wrapper(summaries=partial_summaries)
    assert [merged.main_text(parse_page(html)) for html in htmls] == list(articles)
    assert len(merged.summary()) < sum(map(len, page_summaries)) / 10


def test_removes_boilerplate_after_long_articles_of_varying_length():
    rng = random.Random(3)
    articles = [
        [prose(rng, 6) for _ in range(2 * num_sections)]
        for num_sections in range(60, 68)
    ]
    bodies = (
        "".join(
            f"<h2>{heading}</h2><p>{paragraph}</p>"
            for heading, paragraph in zip(lines[::2], lines[1::2])
        )
        for lines in articles
    )
    htmls = (
        f"<article>{body}<div class=q4>Print this page</div></article>"
        for body in bodies
    )
    assert extract_main_texts(*htmls) == ["\n".join(lines) for lines in articles]


@pytest.mark.parametrize("kept_cells", [1, 200, 10**6])
def test_tree_matching_is_independent_of_cell_limits(monkeypatch, kept_cells):
    rng = random.Random(4)
    blocks = [
        "<h2>a</h2>",
        "<p>b</p>",
        "<div><p>c</div>",
        "<div><h2>d</h2><p>e</div>",
        "<div><p>f<h3>g</h3></div>",
    ]
    pages = [
        parse_page("".join(rng.choices(blocks, k=rng.randint(1, 30))))
        for _ in range(60)
    ]
    pairs = [*zip(pages, pages[1:]), (pages[0], pages[0])]
    expected = [match_trees(*pair) for pair in pairs]
    monkeypatch.setattr("insightmill.llm.wrappers._MAX_MATCH_CELLS", 1)
    monkeypatch.setattr("insightmill.llm.wrappers._KEPT_CELLS", kept_cells)
    assert [match_trees(*pair) for pair in pairs] == expected


def test_unmarked_boilerplate_is_not_detected_from_single_page():
    (text,) = extract_main_texts(generate_page(random.Random(0), "unmarked")[0])
    assert "Thank you for reading." in text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c &amp;lt; &#233;&eacute;<br>d </p><p> </p><p>e",
            "a bc &lt; éé\nd\ne",
        ),
        ("<p><b>open<br><p>next</b> one</p></i></div>", "open\nnext one"),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p>yes<span hidden>no</span>',
            "yes",
        ),
        (
            "<article>lead<ul><li>one<li>one</ul><p><a href=x>link</a></p>tail</article>",
            "lead\none\none\nlink\ntail",
        ),
        ("<![odd[ x ]]><p>a &#" + "9" * 5000 + "; b", "a � b"),
        ("<div>" * 5000 + "deep<script>no</script>", "deep"),
        ("plain text", "plain text"),
        ("<nav>only a menu</nav>", ""),
    ],
    ids=[
        "spacing",
        "misnested",
        "invisible",
        "blocks",
        "malformed",
        "deep",
        "plain",
        "no article",
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_main_texts(html) == [text]


@pytest.mark.parametrize(
    "html",
    [
        '<article><p>one<h2 id="related-work">two</h2><p>three</p><div class=share-this>no</div></article>',
        '<article><p>one<section id="market-share"><h2>two</h2><p>three</section></article>',
        "<nav><a href=/>no</a></nav><article><p>one<ul><li><a href=/a>two</a><li><a href=/b>three</a></ul></article>",
        '<h1>one</h1><div class="post comments-open"><p>two<p>three</div><div class=comment-list><p>no</div>',
        "<div>" * 300
        + "<nav>no</nav><p>one<p>two<p>three</p><footer><div><p>no</div></footer>",
    ],
    ids=["heading", "section", "sources", "body", "deep furniture"],
)
def test_preserves_article_text_with_boilerplate_like_markup(html):
    assert extract_main_texts(html) == ["one\ntwo\nthree"]


def test_sample_extraction_does_not_depend_on_boilerplate_tags_or_classes(sample):
    htmls_by_host = defaultdict(list)
    for _, url, html in read_input_rows(sample, "pages"):
        htmls_by_host[url.split("/")[2]].append(html)
    for htmls in htmls_by_host.values():
        unmarked_htmls = (
            re.sub(' class="[^"]*"', "", re.sub("(</?)(nav|footer)", r"\1div", html))
            for html in htmls
        )
        assert extract_main_texts(*unmarked_htmls) == extract_main_texts(*htmls)


def test_preserves_duplicate_articles_and_shared_lines():
    rng = random.Random(1)
    body = [prose(rng, 30) for _ in range(4)]
    near_duplicates = [["Same title", *body, f"Edition {i}"] for i in range(8)]
    shared_line_articles = [
        [prose(rng, 3), prose(rng, 30), *["All rights reserved."] * (i % 2)]
        for i in range(8)
    ]
    for articles in (near_duplicates, shared_line_articles, near_duplicates[:1] * 6):
        htmls = (
            f"<article><h1>{title}</h1><p>{'<p>'.join(paragraphs)}</article>"
            for title, *paragraphs in articles
        )
        assert extract_main_texts(*htmls) == [
            "\n".join(article) for article in articles
        ]


def test_handles_skewed_hosts_and_edge_case_rows(spark, as_if_large):
    rng = random.Random(2)
    layouts = ["unmarked"] * 100 + list(LAYOUTS) * 6
    rows = [
        (i, f"https://{layout}.example/{i}", *generate_page(rng, layout))
        for i, layout in enumerate(layouts)
    ]
    cells = [prose(rng, 2) for _ in range(6000)]
    table_html = "<article><table>" + "".join(f"<tr><td>{cell}" for cell in cells)
    rows += [
        (500 + i, "http://long.example", table_html, "\n".join(cells)) for i in range(2)
    ]
    rows += [rows[0], (None, None, "<p>a", "a"), (600, "no url", "<p>a", "a")]
    rows += [(601, rows[0][1], None, ""), (602, "", "", "")]
    actual = collect_tuples(
        extract_main_text(
            make_test_dataframe(spark, [row[:3] for row in rows], PAGES_SCHEMA),
            cohort_pages=25,
            fan_in=3,
        )
    )
    assert Counter(actual) == Counter(
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    )
    assert (
        collect_tuples(extract_main_text(make_test_dataframe(spark, [], PAGES_SCHEMA)))
        == []
    )
