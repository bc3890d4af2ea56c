"""Tests for main-text extraction. The sites are synthetic, so each page's expected text is known."""

import html
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import collect_rows
from tests.llm.corpus import prose, query_corpus_rows
from trendlake.llm.html_extraction import (
    extract_main_text,
    parse_pages,
    build_style_tree,
)
from trendlake.llm.markup import parse_page, text_hash
from trendlake.llm.queries import page_texts

PAGES_SCHEMA = "page_id long, url string, html string"

# These templates have no semantic markup, and their boilerplate is longer than the articles.
NON_SEMANTIC_TEMPLATES = {
    "boxes": "<div>{menu}</div><div>{fixed}</div><div>{title}{body}</div><div>{rotating}</div>"
    "<div>{legal}</div>",
    "table": "<table><tr><td colspan=2>{fixed}<tr><td>{menu}<td>{title}{body}<tr><td>{legal}</table>",
    "inside": "<div class=k1>{title}<div class=k2>{fixed}</div>{body}<div class=k3>{rotating}</div>"
    "<p class=k4>{legal}</p></div>",
    "apart": "<div class=k1>{fixed}</div><div class=k2>{title}</div><div class=k3>{body}</div>{menu}",
}
SEMANTIC_TEMPLATES = {
    "tags": "<header><h1>Site</h1>{fixed}</header><nav>{menu}</nav>"
    "<main><article><header>{title}</header>{body}<footer>{rotating}</footer></article>"
    "<section id=comments><article>{unique}</article></section></main>"
    "<aside>{unique}</aside><form>{legal}<input></form>",
    "names": "<body class='has-sidebar'><div id=cookieNotice>{legal}</div><div class=content-sidebar-wrap>"
    "<div class='post tag-ads'>{title}{body}<div class=ad-slot>{rotating}</div></div>"
    "<div class=sidebar>{fixed}</div></div><div class=comment-list><p>{unique}</p></div>",
    "form": "<form id=all><div class=menu>{menu}</div><div>{title}{body}</div>"
    "<div id=footer>{legal}</div></form>",
}


def make_site_pages(
    host: str, template: str, n_pages: int
) -> list[tuple[str, str, str]]:
    """Generate a (URL, HTML, expected main text) tuple for each page of a synthetic site."""
    rng = random.Random(host)
    menu = (
        "<ul>"
        + "".join(f"<li><a href=/{n}>{prose(rng, 2)}</a>" for n in range(6))
        + "</ul>"
    )
    fixed = prose(rng, 200)
    legal = prose(rng, 15)
    adverts = [prose(rng, 30) for _ in range(3)]
    pages = []
    for page_number in range(n_pages):
        title = prose(rng, 5)
        body = [*(prose(rng, 30) for _ in range(rng.randint(1, 4))), "Said everywhere."]
        page = template.format(
            menu=menu,
            fixed=fixed,
            legal=legal,
            rotating=rng.choice(adverts),
            unique=prose(rng, 300),
            title=f"<h1>{title}</h1>",
            body="".join(f"<p>{paragraph}</p>" for paragraph in body),
        )
        pages.append(
            (f"https://{host}.example/{page_number}", page, "\n".join([title, *body]))
        )
    return pages


def run_extraction(spark, pages: list[tuple], **options) -> list[str]:
    pages_df = spark.createDataFrame(
        [(n, url, page) for n, (url, page, *_) in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row["text"]
        for row in collect_rows(
            extract_main_text(pages_df, **options).orderBy("page_id")
        )
    ]


def test_entropy_alone_extracts_articles_without_semantic_markup(spark):
    pages = [
        page
        for host, template in NON_SEMANTIC_TEMPLATES.items()
        for page in make_site_pages(host, template, 30)
    ]
    assert run_extraction(spark, pages, trust_markup=False) == [
        text for *_, text in pages
    ]


def test_boilerplate_is_detected_per_host(spark):
    pages = make_site_pages("boxes", NON_SEMANTIC_TEMPLATES["inside"], 20)
    _, page, text = pages[0]
    urls = [
        "HTTP://someone@BOXES.example:8080?x",
        "https://other.example/0",
        "no host",
        None,
    ]
    same_host_text, *other_texts = run_extraction(
        spark, pages + [(url, page) for url in urls]
    )[len(pages) :]
    assert same_host_text == text
    assert len(set(other_texts)) == 1 and set(other_texts[0].split("\n")) > set(
        text.split("\n")
    )


def test_semantic_markup_is_used_when_entropy_is_insufficient(spark):
    sites = [
        make_site_pages(f"{host}{n}", template, n)
        for host, template in SEMANTIC_TEMPLATES.items()
        for n in (1, 2, 12)
    ]
    pages = [page for site_pages in sites for page in site_pages]
    assert run_extraction(spark, pages) == [text for *_, text in pages]


def test_unlabeled_comments_inside_article_are_detected_by_heading(spark):
    comment_sections = {
        "counted": (
            "<div><h3>12 Comments</h3><div><h4>Name</h4><p>{unique}</div></div>",
            1,
        ),
        "loose": (
            "<h2>Kommentare <b>(3)</b></h2>{unique}<h2>Leave a reply</h2><p>{legal}",
            1,
        ),
        "microdata": ("<div itemprop=comment>{unique}</div>", 1),
        "usual": ("<h2>Comments</h2><p>{unique}", 12),
    }
    article = "<article>{title}{body}%s</article>"
    pages = [
        page
        for host, (section, n) in comment_sections.items()
        for page in make_site_pages(host, article % section, n)
    ]
    assert run_extraction(spark, pages) == [text for *_, text in pages]


def test_keeps_section_about_comments_and_resumes_after_user_comments(spark):
    pages = make_site_pages("manual", "<article>{title}{body}</article>", 8)
    url, rng = pages[0][0], random.Random(5)
    for page_url, heading in [
        (url, "Comments"),
        (url, "Comments"),
        (None, "Comments"),
        (url, "2 comments"),
    ]:
        blocks = [
            prose(rng, 3),
            prose(rng, 40),
            heading,
            *(prose(rng, 9) for _ in range(4)),
        ]
        page = "<article><h1>{}</h1><p>{}<h2>{}</h2><p>{}<h3>{}</h3><h2>{}</h2><p>{}".format(
            *blocks
        )
        pages.append(
            (
                page_url,
                page,
                "\n".join(blocks if heading == "Comments" else blocks[:2] + blocks[5:]),
            )
        )
    assert run_extraction(spark, pages) == [text for *_, text in pages]


def test_duplicate_pages_keep_their_article_and_template_only_page_is_empty(spark):
    pages = make_site_pages("boxes", NON_SEMANTIC_TEMPLATES["boxes"], 30)
    url, page, _ = pages[0]
    pages += [pages[1]] * 300 + [(url, re.sub("<h1>.*</p>", "", page), "")]
    assert run_extraction(spark, pages) == [text for *_, text in pages]


def test_style_tree_entropies_match_reference(spark):
    pages = make_site_pages(
        "boxes", NON_SEMANTIC_TEMPLATES["inside"].replace("{body}", "{body}{body}"), 25
    )
    style_counts, passage_counts = {}, {}
    for _, page, _ in pages:
        branches, page_styles, passages = parse_page(page, text_hash("boxes.example"))
        for branch, style in zip(branches, page_styles):
            style_counts.setdefault(branch.node, Counter())[style] += 1
        for passage, n in Counter(passages).items():
            passage_counts.setdefault(branches[passage.branch].node, {}).setdefault(
                passage.text, []
            ).append(n)

    def entropy(counts) -> float:
        return -sum(n / sum(counts) * math.log(n / sum(counts)) for n in counts)

    pages_df = spark.createDataFrame(
        [(0, url, page) for url, page, _ in pages], PAGES_SCHEMA
    )
    tree = collect_rows(
        build_style_tree(parse_pages(pages_df, "page_id", "url", "html"))
    )
    assert {node["node"] for node in tree} == set(style_counts)
    for node in tree:
        counts = style_counts[node["node"]].values()
        assert node["presentation"] == pytest.approx(
            entropy(counts) / math.log(sum(counts)), abs=1e-8
        )
        text_stats = [
            (len(text) * sum(ns), entropy(ns))
            for text, ns in passage_counts.get(node["node"], {}).items()
        ]
        assert node["n_chars"] == sum(n_chars for n_chars, _ in text_stats)
        information = sum(
            n_chars * math.exp(-text_entropy) for n_chars, text_entropy in text_stats
        )
        assert node["content"] * node["n_chars"] == pytest.approx(information)


EDGE_CASE_PAGES = [
    (None, ""),
    ("", ""),
    (" \n<!-- only a remark -->", ""),
    ("plain  text", "plain text"),
    ("<nav><a href=/>Home</a></nav><footer>Legal</footer>", ""),
    ("<title>T</title><script>a='</p><p>b'</script><style>p{}</style><p>c</p>", "c"),
    (
        "<p>a &amp;amp; &lt;b&gt; &#233;&#x1F600;&nbsp;&bogus;\t\n z ",
        "a &amp; <b> é😀 &bogus; z",
    ),
    ("<p>un<b>bro</b>ken <a href=x>link</a><br>next", "unbroken link\nnext"),
    ("<p>open<p>again<div>box</div>tail", "open\nagain\nbox\ntail"),
    (
        "<p hidden>no<p>a<span style='display: none'>n<span>o</span>!</span>b<svg/><button>no</button>c",
        "abc",
    ),
    ("<h1>T</h1><ul><li>a<li>b<ol><li>c</ol></ul>", "T\na\nb\nc"),
    ("<table><tr><th>d<td>e</table><pre> f\n g</pre>", "d\ne\nf g"),
    ("</div></p><![if x]><![odd]><P TITLE='a>b'>1 < 2</P></html>after", "1 < 2\nafter"),
    ("<p>&#" + "0" * 5_000 + "65;&#" + "9" * 5_000 + ";&#xD800;", "A��"),
    ("<h1>T</h1><p>By N<h4>3 comments</h4><p>story", "T\nBy N\n3 comments\nstory"),
    ("<div>" * 20_000 + "deep", "deep"),
    ("<p>" + "long " * 1_500_000, " ".join(["long"] * 1_500_000)),
]


def test_edge_case_pages_return_expected_text(spark):
    texts = run_extraction(spark, [(None, page) for page, _ in EDGE_CASE_PAGES])
    for (page, expected), text in zip(EDGE_CASE_PAGES, texts, strict=True):
        assert text == expected, (page or "")[:80]


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, "//a/1", "<p>one"),
        (1, "//a/1", "<p>one"),
        (1, "//a/2", "<p>two"),
        (None, None, "<p>three"),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        dict.fromkeys(("text", "host", "layout", "kept"), F.lit("x"))
    )
    actual = [tuple(row.values()) for row in collect_rows(extract_main_text(pages_df))]
    assert Counter(actual) == Counter(
        (page_id, url, page[3:]) for page_id, url, page in rows
    )
    assert collect_rows(extract_main_text(pages_df.limit(0))) == []


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_extracts_article_blocks_from_sample_pages(spark, sample_data, scale):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        blocks = re.split("</?(?:h1|p|br)>", inner_html.replace("<b>", ""))
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row["page_id"]: extract_article_text(row["html"])
        for row in query_corpus_rows("FROM pages", sample_data(scale))
    }
    actual = collect_rows(page_texts(spark, sample_data(scale)))
    assert {row["page_id"]: row["text"] for row in actual} == expected
    assert all(row["n_chars"] == len(row["text"]) for row in actual)
