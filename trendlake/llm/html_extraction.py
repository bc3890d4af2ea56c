"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, whose nodes are the element paths they share.
Templates repeat across pages and articles do not, so a node is important if its layout has high
entropy across pages and the distribution of each of its passages over pages has low entropy.
Low-importance branches are then pruned from every page.

The tree is a table with one row per node, built by aggregation, so no host is ever collected into one task.
Pages with the same layout are classified once, and their text is parsed once and shuffled at most once.

A single-page site provides no entropy signal, and user comments vary as much as articles do. Link text
therefore gets zero importance, as does any branch whose markup identifies it as a menu, advert or similar.
Comment sections without such markup are detected by their heading and how many of the site's pages have it there.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlake.functions.columns import column
from trendlake.llm.batches import get_ddl_type, map_rows, sanitize_text
from trendlake.llm.markup import BoilerplateCue, parse_page, text_hash
from trendlake.llm.pruning import StyleNode, select_content_elements
from trendlake.operators.joins import join_lookup
from trendlake.session import Steps, broadcast_if_small, materialize

_HOST_PATTERN = (
    r"^\s*+(?:[A-Za-z][\w+.-]*+:)?//(?:[^/?#@]*+@)?(\[[^\]]*+\]|[^/?#:\s]*+)"
)

_PARSED_SCHEMA = """site long, layout long, fingerprint long,
    styles array<long>, texts array<string>, owners array<int>,
    branches array<struct<node long, parent int, kind tinyint, cue tinyint, label long>>,
    passages array<struct<branch int, passage long, n int, n_chars int, n_linked int>>"""


def parse_pages(
    pages: DataFrame, id_column: str, url_column: str, html_column: str
) -> DataFrame:
    """Parse each page into `branches`, their `styles`, `texts`, their branch indices (`owners`) and `passages` counts."""

    def parse_partition(rows: Iterator[tuple]) -> Iterator[dict]:
        for page_id, url, host, html in rows:
            site_hash = text_hash(host) if host else text_hash(html, 1)
            page = parse_page(html, site_hash)
            passages = [
                (branch, text_hash(text), n, len(text), n_linked)
                for (branch, text, n_linked), n in Counter(page.passages).items()
            ]
            layout_hash = text_hash(str([branch.node for branch in page.branches]))
            yield {
                "page_id": page_id,
                "url": url,
                "site": site_hash,
                "layout": layout_hash,
                "fingerprint": text_hash(str((page.styles, passages)), layout_hash),
                "styles": page.styles,
                "texts": [passage.text for passage in page.passages],
                "owners": [passage.branch for passage in page.passages],
                "branches": page.branches,
                "passages": passages,
            }

    url = F.make_valid_utf8(column(url_column).cast("string"))
    rows = pages.select(
        column(id_column).alias("page_id"),
        url.alias("url"),
        F.lower(F.regexp_extract(url, _HOST_PATTERN, 1)).alias("host"),
        sanitize_text(html_column).alias("html"),
    )
    return map_rows(
        rows,
        parse_partition,
        f"page_id {get_ddl_type(rows, 'page_id')}, url string, {_PARSED_SCHEMA}",
    )


def _entropy(count_column: str) -> Column:
    """Return an aggregate expression for the entropy of a distribution given as counts."""
    return F.log(F.sum(count_column)) - F.sum(
        F.col(count_column) * F.log(count_column)
    ) / F.sum(count_column)


def build_style_tree(parsed: DataFrame) -> DataFrame:
    """Aggregate parsed pages into one row per `site` and `node`. The pages should already be deduplicated.

    `presentation` is the entropy of the node's `n_styles` child layouts, normalized by the maximum possible
    for its `n_pages`. `content` is the mean of exp(-H) over its `n_chars` characters, where H is the entropy
    of the character's passage across pages: 1 for text unique to one page, 1/n for text shared by n pages.
    Unlike normalized entropy, this also detects a pool of adverts rotated across a large site.
    """
    node_styles = parsed.select(
        "site", F.inline(F.arrays_zip(F.col("branches.node").alias("node"), "styles"))
    )
    presentation = (
        node_styles.groupBy("site", "node", "styles")
        .count()
        .groupBy("site", "node")
        .agg(
            F.sum("count").alias("n_pages"),
            F.count("*").alias("n_styles"),
            (_entropy("count") / F.log(F.greatest(F.sum("count"), F.lit(2)))).alias(
                "presentation"
            ),
        )
    )
    n = F.col("n").cast("long")
    n_chars = F.col("n_chars")
    content = (
        parsed.select("branches.node", F.inline("passages"))
        .groupBy(F.get("node", F.col("branch")).alias("node"), "passage")
        .agg(
            F.sum(n * n_chars).alias("n_chars"),
            (F.sum(n * (n_chars - F.col("n_linked"))) * F.exp(-_entropy("n"))).alias(
                "information"
            ),
        )
        .groupBy("node")
        .agg(
            F.sum(n_chars).alias("n_chars"),
            (F.sum("information") / F.sum(n_chars)).alias("content"),
        )
    )
    # Round so that floating-point summation order does not affect the result.
    rounded = {name: F.round(name, 9) for name in ("presentation", "content")}
    return (
        presentation.join(content, "node", "left")
        .fillna(0, ["n_chars", "content"])
        .withColumns(rounded)
    )


def _classify_branches(
    pages: DataFrame, tree: DataFrame, min_importance: float, trust_markup: bool
) -> DataFrame:
    """Return a boolean mask, `kept`, of the branches to keep for each `layout`."""

    def classify_partition(layouts: Iterator[tuple]) -> Iterator[dict]:
        for layout, site_importance, nodes in layouts:
            keep_mask = select_content_elements(
                [StyleNode(**node) for node in nodes],
                site_importance or 0,
                min_importance,
            )
            yield {"layout": layout, "kept": keep_mask}

    branches = (
        pages.dropDuplicates(["layout"])
        .select("layout", F.posexplode("branches").alias("place", "branch"))
        .select("layout", "place", "branch.*")
    )
    if not trust_markup:
        branches = branches.withColumn("cue", F.lit(BoilerplateCue.NONE.value))
    indexed_node = F.struct("place", F.struct(*StyleNode._fields).alias("node"))
    layouts = (
        join_lookup(
            branches,
            tree.withColumn("mean_chars", F.col("n_chars") / F.col("n_pages")),
            ["node"],
        )
        .groupBy("site", "layout")
        .agg(F.sort_array(F.collect_list(indexed_node))["node"].alias("nodes"))
    )
    weighted_mean_content = F.try_divide(
        F.sum(F.col("content") * F.col("n_chars")), F.sum("n_chars")
    )
    sites = tree.groupBy("site").agg(
        F.round(weighted_mean_content, 9).alias("importance")
    )
    scored_layouts = join_lookup(layouts, sites, ["site"]).select(
        "layout", "importance", "nodes"
    )
    return map_rows(
        scored_layouts, classify_partition, "layout long, kept array<boolean>"
    )


def extract_main_text(
    pages: DataFrame,
    *,
    min_importance: float = 0.3,
    trust_markup: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return `page_id`, `url` and the article `text`, one block per line, for each input row.

    Character references are decoded, and whitespace within a block is collapsed to one space. A part of the
    article is removed if its importance is below `min_importance` times the article's; plain paragraphs and
    headings are always kept, even if other pages repeat them. If `trust_markup` is false, boilerplate cues
    in the markup are ignored.

    Null or empty HTML, and pages without an article, return ''. Pages are parsed in full regardless of length
    or depth. A page whose URL is null or has no host is treated as its own site. Duplicate rows and pages
    count once in the tree, but each still gets its text. Ties between branches go to the later one.
    Ids may be null or duplicated, other columns are ignored, and empty input returns an empty result.
    """
    parsed = materialize(
        parse_pages(pages, id_column, url_column, html_column), compression="zstd"
    )
    with Steps() as steps:
        page_features = parsed.select(
            "fingerprint", "site", "layout", "styles", "branches", "passages"
        )
        distinct_pages = steps.store(
            page_features.dropDuplicates(["fingerprint"]), compression="zstd"
        )
        tree = steps.store(build_style_tree(distinct_pages))
        branch_masks = materialize(
            _classify_branches(distinct_pages, tree, min_importance, trust_markup)
        )
    content_texts = F.filter(
        "texts", lambda _, idx: F.get("kept", F.get("owners", idx))
    )
    classified_pages = parsed.join(broadcast_if_small(branch_masks), "layout")
    return classified_pages.select(
        "page_id", "url", F.array_join(content_texts, "\n").alias("text")
    )
