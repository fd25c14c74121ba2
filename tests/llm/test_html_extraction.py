"""Tests for main text extraction from synthetic websites."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from riskloom.llm import html_extraction
from riskloom.llm.dom import Page
from riskloom.llm.html_extraction import (
    PruningConfig,
    extract_main_text,
    parse_pages,
    style_tree,
)
from riskloom.llm.queries import page_texts, read_table
from tests.llm.corpora import with_conflicting_columns, prose
from tests.support import create_df, values

MENU = "<ul><li><a href=/>Home</a><li><a href='/a>b'>About</a></ul>"
TEMPLATES = {
    "semantic": """<header><h1>Daily</h1><nav>{menu}</nav></header><div class=cookie-notice>We use cookies.</div>
        <main><article><header><h1>{title}</h1></header><div class=ad>{other}</div>{body}</article>
        <section id=comments><article><p>{comments}</article></section></main><aside><p>{other}</aside>
        <form><label>Mail</label><input><button>Send</button></form><footer>© Daily</footer>""",
    "named": """<form><div class="page has-sidebar"><div id=menu>{menu}</div><div class="post post-{number}00">
        <h1>{title}</h1><div class=text>{body}</div></div><div class=sidebar>{other}</div></div></form>""",
    "opaque": """<div class=a><h1>Daily</h1>{menu}</div><div class=b><div class=c><h1>{title}</h1>
        <div class=d>Support our work with a gift.</div>{body}</div><div class=e><p>{other}</div></div>""",
    "unnamed-comments": """<div class=x><h2>{title}</h2><div class="y no-ads">{body}</div>
        <div class=z><h3>Replies</h3><p>{other}</div></div><div class=w>{other}</div>""",
    "long-comments": """<article><p>{title}</p>{body}</article><div id=comments><h2>Replies</h2><p>{comments}</div>""",
    "bare": """<div>The paper of record</div><div><a href=x>{other}</a></div><div><h2>{title}</h2>{body}</div>
        <div>All content is ours.</div>Served with love""",
    "rotating": """<div>{other}</div><div><p>{title}</p>{body}</div><div>© Daily · {other}</div>""",
    "layout-name": """<div><h1>Daily</h1></div><div class=content-sidebar-wrap><div><h2>{title}</h2>{body}</div>
        <div class=sidebar>{other}</div></div><div>{other}</div>""",
    "wrapped": """<div><h1>Daily</h1></div><form><div><h2>{title}</h2>{body}</div><aside>{other}</aside></form>""",
    "table": """<table><tr><td colspan=2>Daily<tr><td>{menu}<td><h1>{title}</h1>{body}<tr><td>Imprint</table>""",
    "form-and-clock": """<form><div><p>{title}</p>{body}</div></form><div>Served at 10:{number}</div>""",
    "bare-notices": """<div><p>We use cookies.<h1>{title}</h1><ins class=advert>{other}</ins>{body}<p>© Daily</div>""",
}


def make_site(template: str, num_pages: int, first_id: int = 0) -> list[tuple]:
    """Generate pages from a template as ``(page_id, url, html, expected_text)`` tuples."""
    rows = []
    for page_id in range(first_id, first_id + num_pages):
        title, paragraphs = prose(1, -page_id), [
            prose(3, page_id * 10 + n) for n in range(2 + page_id % 3)
        ]
        paragraphs += ["Thanks for reading."] * (page_id % 3 > 0)
        fields = {
            "title": title,
            "other": prose(1, page_id, "bb"),
            "comments": prose(30, page_id, "cc"),
            "menu": MENU,
        }
        markup = TEMPLATES[template].format(
            body="".join(f"<p>{p}</p>" for p in paragraphs), number=page_id, **fields
        )
        rows.append(
            (
                page_id,
                f"https://{template}.test/{page_id}",
                markup,
                "\n\n".join([title, *paragraphs]),
            )
        )
    return rows


def create_pages_df(spark, rows: list[tuple]):
    return create_df(
        spark, "page_id bigint, url string, html string", [row[:3] for row in rows]
    ).coalesce(3)


def assert_extracted(spark, rows: list[tuple], **options) -> None:
    actual = values(
        extract_main_text(create_pages_df(spark, rows), **options), "page_id", "text"
    )
    assert actual == [(row[0], row[3]) for row in rows]


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p>a <b>b</b>c\n\t d<P>e<br>f<br> <br>g", ["a bc d", "e f", "g"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy 1 < 2",
            ["<p> &amp; é😀 © 1 < 2"],
        ),
        (
            "<title>t</title><script>x='</p><p>no'</script><style>p{}</style><!-- <p>no -->yes",
            ["yes"],
        ),
        (
            "<svg/><img alt='a>b'>one<span hidden>no<span>no</span>no</span> two<button>no</button>",
            ["one two"],
        ),
        (
            "</div><ul><li>a<li>b<ul><li>c</ul></ul>d<table><tr><td>e<td>f<tr><th>g",
            [*"abcdefg"],
        ),
        ("kept<script>never closed", ["kept"]),
        ("kept<a href='cut", ["kept"]),
        (f"&#{'9' * 5000};", ["�"]),
    ],
    ids=range(8),
)
def test_parses_blocks_from_malformed_markup(markup, blocks):
    assert [block[1] for block in Page(markup).blocks] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"<>/ =\"'&#;x",
                "<p>",
                "</p>",
                "<div",
                "</div>",
                "<td>",
                "<tr>",
                "<!--",
                "<br>",
            ]
        )
    )
)
def test_arbitrary_markup_parses_to_tree_with_unique_node_ids(fragments):
    page = Page("".join(fragments))
    assert len(set(page.node_ids(b"site"))) == len(page.elements)


def test_extracts_articles_from_all_site_templates(spark):
    assert_extracted(
        spark,
        [
            row
            for n, template in enumerate(TEMPLATES)
            for row in make_site(template, 6, 10 * n)
        ],
    )


def test_entropy_alone_removes_boilerplate_undetectable_from_single_page(spark):
    ((page_id, _, markup, article),) = make_site("opaque", 1, 50)
    with_notice = article.replace("\n\n", "\n\nSupport our work with a gift.\n\n", 1)
    rows = [
        *make_site("opaque", 3),
        (page_id, "http://elsewhere.test/", markup, with_notice),
    ]
    assert_extracted(spark, rows, pruning=PruningConfig(chrome_weight=1))


def test_importance_scores_match_expected_entropies(spark):
    rows = [
        (
            n,
            "http://a.test",
            f"<div>fixed</div><div>{'<p>text' * (1 + n % 2)} {n}</div>",
        )
        for n in range(8)
    ]
    tree_df = style_tree(parse_pages(create_pages_df(spark, rows)))
    body, fixed, varied = values(
        tree_df.selectExpr("int(chars)", "pages", "styles", "presentation", "content")
    )
    constant_entropy = 1 - math.log(8) / math.log(9)
    half_split_penalty = math.log(4) / math.log(9)
    assert body == (0, 8, 1, pytest.approx(constant_entropy), 0.0)
    assert fixed == (
        5,
        8,
        1,
        pytest.approx(constant_entropy),
        pytest.approx(constant_entropy),
    )
    assert varied == (
        8,
        8,
        2,
        pytest.approx(1 - half_split_penalty),
        pytest.approx(1 - half_split_penalty * 8 / (8 + 8 * 6)),
    )


def test_style_tree_matches_python_reference(spark):
    rows = [
        row
        for n, template in enumerate(TEMPLATES)
        for row in make_site(template, 2 + n % 5, 10 * n)
    ]
    styles = defaultdict(Counter)
    texts = defaultdict(Counter)
    pages_with_text = Counter()
    link_chars = Counter()
    for _, url, markup, _ in rows:
        page = Page(markup)
        node_ids = page.node_ids(url.split("/")[2].encode())
        for node, element in zip(node_ids, page.elements):
            styles[node][*element.style] += 1
            pages_with_text[node] += element.has_text
        for element_index, text, block_link_chars, is_new, _ in page.blocks:
            texts[node_ids[element_index]][text] += is_new
            link_chars[node_ids[element_index]] += block_link_chars * is_new

    def compute_importances(node: int) -> tuple:
        num_pages = styles[node].total()
        num_chars = sum(len(text) * n for text, n in texts[node].items())
        non_link_ratio = 1 - link_chars[node] / max(num_chars, 1)
        weights = [(len(t) * n**0.5, n) for t, n in texts[node].items()]
        presentation = 1 - sum(
            n * math.log(n) for n in styles[node].values()
        ) / num_pages / math.log(num_pages + 1)
        total = sum(weight for weight, _ in weights)
        content = sum(
            weight / total * (1 - math.log(n, pages_with_text[node] + 1))
            for weight, n in weights
        )
        num_template_texts = sum(
            n >= 3 and n == pages_with_text[node] for n in texts[node].values()
        )
        return (
            node,
            pytest.approx(presentation * non_link_ratio),
            pytest.approx(content * non_link_ratio),
            num_template_texts,
        )

    tree_df = style_tree(parse_pages(create_pages_df(spark, rows))).withColumn(
        "fixed", F.size("template")
    )
    assert values(tree_df, "node", "presentation", "content", "fixed") == [
        *map(compute_importances, sorted(styles))
    ]


def test_extraction_succeeds_with_entropy_alone_and_fails_with_constant_importances(
    spark, monkeypatch
):
    templates_without_hints = ["opaque", "bare", "rotating", "table"]
    rows = [
        row
        for n, template in enumerate(templates_without_hints)
        for row in make_site(template, 6, 10 * n)
    ]
    assert_extracted(spark, rows, pruning=PruningConfig(hints=False))
    constant_importances = dict.fromkeys(["presentation", "content"], lit(1.0))
    monkeypatch.setattr(
        html_extraction,
        "style_tree",
        lambda pages: style_tree(pages).withColumns(constant_importances),
    )
    with pytest.raises(AssertionError):
        assert_extracted(spark, rows)


def test_keeps_anchored_and_trailing_article_sections(spark):
    layouts = [
        "<article><h1>{}</h1><section id=binary-search><p>{}</section><h2 id=related-work>{}</h2><p>{}</article>",
        "<div><h1>{}</h1><div class=body><p>{}</div><div class=conclusion><p>{}</div><div class=q><p>{}</div></div>",
    ]
    rows = []
    for n in range(12):
        blocks = [
            prose(num_sentences, 10 * n + k)
            for k, num_sentences in enumerate((1, 20, 1, 2))
        ]
        markup = f"<nav>{MENU}</nav>{layouts[n % 2].format(*blocks)}"
        rows.append((n, f"http://site{n % 2}.test/", markup, "\n\n".join(blocks)))
    assert_extracted(spark, rows)


def test_keeps_both_branches_when_tied(spark):
    text_pairs = [[f"{n} {word} words" for word in ("some", "more")] for n in range(6)]
    markup = "<div class=a><p>{}</div><div class=b><p>{}</div>"
    rows = [
        (n, "http://a.test", markup.format(*pair), "\n\n".join(pair))
        for n, pair in enumerate(text_pairs)
    ]
    assert_extracted(spark, rows)


def test_keeps_lists_and_tables_inside_article(spark):
    table_and_list = "<table><tr><td>Serves<td>4</table><ul><li><a href=s>Salt</a></ul>"
    markup = "<div>Site name</div><div><p>{}</p>" + table_and_list + "</div>"
    rows = [
        (
            n,
            "http://a.test",
            markup.format(prose(2, n)),
            f"{prose(2, n)}\n\nServes\n\n4\n\nSalt",
        )
        for n in range(5)
    ]
    assert_extracted(spark, rows)


def test_drops_unlabeled_comment_threads_but_keeps_article_steps(spark):
    rows = []
    for n in range(18):
        title = prose(1, -n)
        body = [prose(1, 10 * n + k) for k in range(1 + n % 2)]
        entries = [prose(9, 10 * n + k, "bb") for k in range(1 + n % 4)]
        body_html = "<p>" + "<p>".join(body)
        entries_html = "".join(f"<div class=f><p>{entry}</div>" for entry in entries)
        thread = f"<div class=e><h3>And then</h3>{entries_html}</div>"
        markup, blocks = [
            (
                f"<div><div class=d><h1>{title}</h1>{body_html}</div>{thread}</div>",
                body,
            ),
            (
                f"<div><div class=t><h1>{title}</h1></div><div class=d>{body_html}</div>{thread}</div>",
                body,
            ),
            (f"<article><h1>{title}</h1>{body_html}{thread}</article>", body + entries),
        ][n % 3]
        rows.append(
            (n, f"http://site{n % 3}.test/", markup, "\n\n".join([title, *blocks]))
        )
    assert_extracted(spark, rows)


def test_long_chapter_is_not_mistaken_for_whole_article(spark):
    chapters = [("One", prose(20, 1)), ("Two", prose(1, 2))]
    markup = "".join(
        f"<div class=part><h2>{title}</h2><p>{text}</div>" for title, text in chapters
    )
    assert_extracted(
        spark,
        [
            (
                0,
                None,
                markup,
                "\n\n".join(block for chapter in chapters for block in chapter),
            )
        ],
    )


def test_duplicate_pages_keep_article_text(spark):
    distinct_pages, (single_page,) = make_site("opaque", 10), make_site("semantic", 1)
    duplicates = [
        *((n, *distinct_pages[0][1:]) for n in range(10, 60)),
        *((n, *single_page[1:]) for n in range(60, 90)),
    ]
    assert_extracted(spark, [*distinct_pages, *duplicates])


def test_edge_case_rows(spark):
    paragraphs = [prose(1, n) for n in range(20_000)]
    rows = [
        (None, "no scheme", "<p>a", "a"),
        (0, None, None, ""),
        (1, "http://a.test", "", ""),
        *[(2, None, "plain text", "plain text")] * 4,
        (3, "http://a.test", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (4, "http://b.test", "<div>" * 3000 + "deep", "deep"),
        (5, "http://b.test", "<nav>only a menu</nav>", ""),
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(create_pages_df(spark, rows), "text", "blocks"),
        keep=["page_id", "row", "blocks"],
    )
    assert values(extracted_df) == [(row[0], "row", "blocks", row[3]) for row in rows]
    assert_extracted(spark, [])


def extract_expected_article(markup: str) -> str:
    blocks = re.split("<p>|<h1>", markup.split("<article>")[1].split("</article>")[0])
    return "\n\n".join(
        filter(
            None,
            (" ".join(html.unescape(re.sub("<.*?>", " ", b)).split()) for b in blocks),
        )
    )


@pytest.mark.parametrize("size", ["small", "medium"])
def test_query_returns_every_article(request, spark, size):
    data_dir = request.getfixturevalue(size)
    articles = [
        (n, url, extract_expected_article(page))
        for n, url, page in values(read_table(spark, data_dir, "pages"))
    ]
    assert values(page_texts(spark, data_dir)) == [
        (*row, len(row[2])) for row in articles
    ]


def test_extracts_dataset_articles_without_hints(spark, medium):
    pages_df = read_table(spark, medium, "pages")
    actual = values(
        extract_main_text(
            pages_df, keep=["page_id", "html"], pruning=PruningConfig(hints=False)
        )
    )
    assert [text for _, _, text in actual] == [
        extract_expected_article(page) for _, page, _ in actual
    ]
