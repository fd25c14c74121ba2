"""Extract the main text of web pages using a site style tree (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree, where a node represents the same element across pages.
Templates repeat while articles do not, so node importance is measured by the entropy of its child
arrangements (presentation) and of its text (content). The tree is built by aggregation as a DataFrame with
one row per node, so no task has to hold all of a host's pages or its whole tree. Pages that share a layout
are pruned identically, so each layout is evaluated only once.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    inline,
    length,
    lit,
    log,
    log1p,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from riskloom.functions.numbers import is_true
from riskloom.llm.arrays import as_binary
from riskloom.llm.dom import ARTICLE, CHROME, PLAIN, PROSE, TITLE_PROMINENCE, Page
from riskloom.llm.frames import attach, let, with_arrow_columns
from riskloom.llm.urls import url_host
from riskloom.session import checkpoint_to_parquet

_PARSED_PAGE_SCHEMA = """layout long,
    nodes array<struct<node: long, parent: int, signature: string, role: string, has_text: boolean, prominence: int>>,
    styles array<long>,
    blocks array<struct<element: int, text: string, linked: int, is_new: boolean, is_heading: boolean>>"""

# Minimum page count and exclusive upper bound on importance for a text block to count as template text.
_TEMPLATE_PAGES, _TEMPLATE_IMPORTANCE = 3, 0.02


def _parse_html_batch(pages: pa.Array, hosts: pa.Array) -> dict:
    parsed = {"layout": [], "nodes": [], "styles": [], "blocks": []}
    for html, host in zip(as_binary(pages).to_pylist(), as_binary(hosts).to_pylist()):
        page = Page(html.decode("utf-8-sig", errors="replace"))
        node_ids = page.node_ids(host or html)
        nodes = [
            (node_id, e.parent, e.signature, e.role, e.has_text, e.prominence)
            for node_id, e in zip(node_ids, page.elements)
        ]
        parsed["layout"].append(xxhash.xxh3_64_intdigest(repr(nodes)) >> 1)
        parsed["nodes"].append(nodes)
        parsed["styles"].append(
            [xxhash.xxh3_64_intdigest(">".join(e.style)) >> 1 for e in page.elements]
        )
        parsed["blocks"].append(page.blocks)
    return parsed


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse the ``html`` column, replacing it with ``nodes``, their ``styles``, text ``blocks`` and a ``layout`` hash."""
    return with_arrow_columns(
        pages, ["html", url_host(col("url"))], _parse_html_batch, _PARSED_PAGE_SCHEMA
    ).drop("html")


def style_tree(parsed_df: DataFrame) -> DataFrame:
    """Build all hosts' style trees: one row per ``node`` with ``pages``, ``styles``, mean ``chars`` and importance scores.

    A style or text shared by ``c`` of a node's ``m`` pages has entropy ``log c / log(m + 1)``; the add-one smoothing
    prevents two pages from being enough to establish a template. ``presentation`` and ``content`` are one minus the
    mean entropy, scaled by the fraction of non-link text, because link lists vary without being content. Texts are
    weighted by length and the square root of their count, so duplicates of one article do not make its node look
    like boilerplate.

    Text blocks are the leaves of the tree, each with importance ``1 - log c / log m``. ``template`` holds the hashes
    of blocks with near-zero importance, and ``has_fixed_heading`` indicates whether any of them is a heading.
    """
    styles_df = parsed_df.select(inline(arrays_zip("nodes", "styles"))).select(
        "nodes.node",
        lit(True).alias("is_style"),
        col("styles").alias("feature"),
        "nodes.has_text",
    )

    def to_text_feature(block):
        return struct(
            col("nodes")[block.element]["node"].alias("node"),
            lit(False).alias("is_style"),
            xxhash64(block.text).alias("feature"),
            length(block.text).alias("chars"),
            block.linked.alias("linked"),
            block.is_heading.alias("is_heading"),
        )

    texts_df = parsed_df.select(
        inline(
            transform(F.filter("blocks", lambda block: block.is_new), to_text_feature)
        )
    )
    is_style = col("is_style")
    frequency = col("times")
    chars = col("chars")
    weight = chars / sqrt(frequency)
    features_df = (
        styles_df.unionByName(texts_df, allowMissingColumns=True)
        .groupBy("node", "is_style", "feature")
        .agg(
            count("*").alias("times"),
            count_if("has_text").alias("with_text"),
            F.sum("chars").alias("chars"),
            F.sum("linked").alias("linked"),
            F.max("is_heading").alias("is_heading"),
        )
    )
    features_df = checkpoint_to_parquet(features_df, "features")
    node_stats_df = features_df.groupBy("node").agg(
        F.sum(when(is_style, frequency)).alias("pages"),
        F.sum("with_text").alias("with_text"),
        count_if(is_style).alias("styles"),
        F.sum(when(is_style, frequency * log(frequency))).alias("style_repetition"),
        try_divide(
            F.sum(weight * log(frequency)), F.sum(weight) * log1p(F.sum("with_text"))
        ).alias("entropy"),
        coalesce(1 - try_divide(F.sum("linked"), F.sum(chars)), lit(1.0)).alias(
            "unlinked"
        ),
        F.sum(chars).alias("chars"),
    )
    # Template blocks occur on most of their node's pages, so each collected list is bounded by about one page's blocks.
    templates_df = (
        features_df.where(~is_style & (frequency >= _TEMPLATE_PAGES))
        .transform(
            attach,
            col("node"),
            node_stats_df.select("node", "with_text"),
            "node",
            "inner",
        )
        .where(1 - log(frequency) / log("with_text") < _TEMPLATE_IMPORTANCE)
        .groupBy("node")
        .agg(
            sort_array(collect_list("feature")).alias("template"),
            F.max("is_heading").alias("has_fixed_heading"),
        )
    )
    page_count = col("pages")
    non_link_ratio = col("unlinked")
    return node_stats_df.join(templates_df, "node", "left").select(
        "node",
        "pages",
        "styles",
        coalesce(chars / page_count, lit(0.0)).alias("chars"),
        (
            (1 - col("style_repetition") / page_count / log1p(page_count))
            * non_link_ratio
        ).alias("presentation"),
        (greatest(1 - col("entropy"), lit(0.0)) * non_link_ratio).alias("content"),
        coalesce("template", array()).alias("template"),
        is_true("has_fixed_heading").alias("has_fixed_heading"),
    )


@dataclass(frozen=True)
class PruningConfig:
    """Settings for pruning a layout's subtrees based on style tree importance.

    A node's composite importance is a weighted average of its presentation score and the mean importance of its
    text and children, whose weight decays by a factor of ``attenuation`` per distinct style. A subtree is pruned
    if nothing in it reaches ``threshold``. Entropy cannot distinguish comments or rotating ads from an article,
    so the importance of a subtree marked up as boilerplate (menus, ads, comments, etc.) or structured like a
    comment thread is multiplied by ``chrome_weight``; a value of 1 disables this penalty. The remaining subtree
    that contains the headline and most of the important text is selected as the article; in a tie, both are kept.

    If ``hints`` is false, tags, names and headings are ignored and only the entropy scores are used.
    """

    threshold: float = 0.35
    attenuation: float = 0.9
    chrome_weight: float = 0.25
    hints: bool = True

    def kept_elements(self, layouts: pa.ListArray) -> dict:
        """Return a boolean mask per layout indicating which elements' text to keep."""
        return {"kept": [self._kept(nodes) for nodes in layouts.to_pylist()]}

    def _kept(self, nodes: list[dict]) -> list[bool]:
        if not self.hints:
            nodes = [
                {**node, "role": PLAIN, "prominence": 0, "signature": ""}
                for node in nodes
            ]
        kept = self._important(nodes)
        if not any(kept):
            # The article may be in a wrapper mislabeled as boilerplate. With no other candidate, accept any heading.
            kept = self._important(nodes, title_prominence=1)
        if not any(kept):
            # All of the site's pages have the same text, so repetition carries no signal. Score it like a single page.
            nodes = [{**node, "content": 1.0} for node in nodes]
            kept = self._important(nodes)
        article_mask = _flag_article_nodes(nodes, kept)
        return [
            is_kept and in_article for is_kept, in_article in zip(kept, article_mask)
        ]

    def _peaks(self, nodes: list[dict]) -> tuple[list[float], list[float]]:
        """Return the maximum importance in each subtree and the importance of each element's own text."""
        text_scores = [node["content"] * node["has_text"] for node in nodes]
        max_scores = text_scores.copy()
        component_scores = [[node["content"]] * node["has_text"] for node in nodes]
        for i, node in reversed(list(enumerate(nodes))):
            if component_scores[i]:
                component_weight = self.attenuation ** node["styles"]
                mean_score = sum(component_scores[i]) / len(component_scores[i])
                composite_score = (1 - component_weight) * node[
                    "presentation"
                ] + component_weight * mean_score
                max_scores[i] = max(max_scores[i], composite_score)
                if node["has_text"] and len(component_scores[i]) == 1:
                    text_scores[i] = max_scores[i]
                if i:
                    component_scores[node["parent"]].append(composite_score)
                    max_scores[node["parent"]] = max(
                        max_scores[node["parent"]], max_scores[i]
                    )
        return max_scores, text_scores

    def _important(
        self, nodes: list[dict], title_prominence: int = TITLE_PROMINENCE
    ) -> list[bool]:
        max_scores, text_scores = self._peaks(nodes)
        is_important = [score >= self.threshold for score in text_scores]
        weighted_chars, has_headline = _aggregate_subtrees(nodes, is_important)
        has_title = any(
            node["prominence"] >= title_prominence
            for node in compress(nodes, is_important)
        )
        is_thread = _flag_comment_threads(
            nodes, is_important, weighted_chars, has_headline
        )
        subtree_kept = [True]
        kept = [text_scores[0] >= self.threshold]
        in_prose = [False]
        for i, node in enumerate(nodes[1:], 1):
            # Some frameworks wrap the whole page in a form, so a form can count as the article wrapper without a title.
            is_whole_page = (
                node["signature"].startswith("form")
                and has_headline[i] == has_headline[0]
            )
            wraps_article = (
                has_title and has_headline[i] or is_whole_page
            ) and 2 * weighted_chars[i] > weighted_chars[0]
            weight = (
                self.chrome_weight
                if is_thread[i] or node["role"] == CHROME and not wraps_article
                else 1
            )
            # Keep an unnamed list or table embedded in important text, even if its labels repeat across pages.
            is_embedded_prose = node["role"] == PROSE and in_prose[node["parent"]]
            subtree_kept.append(
                is_embedded_prose
                or subtree_kept[node["parent"]]
                and weight * max_scores[i] >= self.threshold
            )
            in_prose.append(
                is_embedded_prose
                or subtree_kept[i]
                and text_scores[i] >= self.threshold
            )
            kept.append(in_prose[i] and node["has_text"])
        return kept


def _aggregate_subtrees(
    nodes: list[dict], mask: list[bool]
) -> tuple[list[float], list[bool]]:
    """Return each subtree's importance-weighted text length and whether it contains the highest-level heading.

    Only nodes selected by ``mask`` are counted.
    """
    weighted_chars = [
        node["content"] * node["chars"] * selected
        for node, selected in zip(nodes, mask)
    ]
    prominences = [node["prominence"] * selected for node, selected in zip(nodes, mask)]
    max_prominence = max(prominences)
    has_headline = [0 < prominence == max_prominence for prominence in prominences]
    for i in range(len(nodes) - 1, 0, -1):
        weighted_chars[nodes[i]["parent"]] += weighted_chars[i]
        has_headline[nodes[i]["parent"]] |= has_headline[i]
    return weighted_chars, has_headline


def _flag_comment_threads(
    nodes: list[dict],
    is_important: list[bool],
    weighted_chars: list[float],
    has_headline: list[bool],
) -> list[bool]:
    """Flag subtrees structured like comment threads: a template heading over a variable number of similar children.

    A subtree is flagged only if it follows the headline and body text and is outside any ``article`` element.
    """
    child_types = [set() for _ in nodes]
    in_article = [False]
    for node, subtree_chars in zip(nodes[1:], weighted_chars[1:]):
        in_article.append(
            in_article[node["parent"]] or node["signature"].startswith("article")
        )
        if subtree_chars:
            child_types[node["parent"]].add((node["role"], node["signature"]))

    is_thread = []
    after_headline = False
    after_body = False
    for i, node in enumerate(nodes):
        has_template_heading = node["prominence"] > 0 and not is_important[i]
        is_list = node["styles"] > 1 and [role for role, _ in child_types[i]] == [PLAIN]
        is_thread.append(
            after_body
            and has_template_heading
            and is_list
            and not in_article[i]
            and not has_headline[i]
        )
        after_headline |= is_important[i] and has_headline[i]
        after_body |= (
            after_headline
            and is_important[i]
            and (node["styles"] > 1 or not node["prominence"])
        )
    return is_thread


def _flag_article_nodes(nodes: list[dict], kept: list[bool]) -> list[bool]:
    """Flag the nodes of the deepest subtree that has most of the important text and one additional article signal.

    The signal is article markup, the headline or, on a page without headings, a presentation that varies across pages.
    """
    weighted_chars, has_headline = _aggregate_subtrees(nodes, kept)
    sibling_keys = [(node["parent"], node["signature"]) for node in nodes]
    headline_counts = Counter(
        key
        for key, contains_headline in zip(sibling_keys, has_headline)
        if contains_headline
    )

    def is_article(i: int) -> bool:
        node = nodes[i]
        has_most_text = 2 * weighted_chars[i] > weighted_chars[0]
        if node["role"] == ARTICLE:
            return has_headline[i] or has_most_text and not has_headline[0]
        is_section = (
            node["signature"] == "section" or headline_counts[sibling_keys[i]] > 1
        )
        is_variable_body = (
            node["styles"] > 1 and 3 * weighted_chars[i] > 2 * weighted_chars[0]
        )
        return (
            has_headline[i] and has_most_text if has_headline[0] else is_variable_body
        ) and not is_section

    is_candidate = [is_article(i) for i in range(len(nodes))]
    has_nested_candidate = [False] * len(nodes)
    for i in range(len(nodes) - 1, 0, -1):
        has_nested_candidate[nodes[i]["parent"]] |= (
            is_candidate[i] or has_nested_candidate[i]
        )

    in_article = [not has_nested_candidate[0]]
    body_key_by_parent = {}
    for i, node in enumerate(nodes[1:], 1):
        parent = node["parent"]
        # Unless markup delimits the article, exclude containers that follow the body and have a template heading.
        follows_body = (
            body_key_by_parent.get(parent, sibling_keys[i]) != sibling_keys[i]
        )
        is_trailing_boilerplate = (
            node["role"] == PLAIN and node["has_fixed_heading"] and follows_body
        )
        in_article.append(
            in_article[parent]
            and not is_trailing_boilerplate
            or is_candidate[i]
            and not has_nested_candidate[i]
        )
        if (
            3 * weighted_chars[i] > 2 * weighted_chars[0]
            and nodes[parent]["role"] != ARTICLE
            and node["signature"][:3] == "div"
        ):
            body_key_by_parent[parent] = sibling_keys[i]
    return in_article


def _drop_template_blocks(blocks: Column) -> Column:
    """Drop template paragraphs from elements that also contain non-template body text."""

    def is_template(block: Column) -> Column:
        return ~block.is_heading & array_contains(
            col("template")[block.element], xxhash64(block.text)
        )

    def filter_blocks(content_elements: Column) -> Column:
        return F.filter(
            blocks,
            lambda block: ~(
                is_template(block) & array_contains(content_elements, block.element)
            ),
        )

    content_blocks = F.filter(
        blocks, lambda block: ~block.is_heading & ~is_template(block)
    )
    return let(array_distinct(content_blocks["element"]), filter_blocks)


def extract_main_text(
    pages: DataFrame,
    keep: Sequence[str] = ("page_id", "url"),
    pruning: PruningConfig = PruningConfig(),
) -> DataFrame:
    """Return the ``keep`` columns and the extracted article ``text`` for every row of ``pages(url, html)``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. Null or empty HTML yields an empty string. A page without a host is treated as its own site and pruned
    using only link density and markup. Duplicate rows are preserved and get the same text. Pages are never truncated
    by length or nesting depth, other columns are ignored, and an empty input yields an empty DataFrame.
    """
    parsed_df = parse_pages(
        pages.select(struct(*keep).alias("row"), "url", "html")
    ).drop("url")
    parsed_df = checkpoint_to_parquet(parsed_df, "parsed")
    layouts_df = parsed_df.select(
        "layout", posexplode("nodes").alias("number", "element")
    ).distinct()
    scored_df = attach(
        layouts_df.select("layout", "number", "element.*"),
        col("node"),
        style_tree(parsed_df),
        "node",
    )
    # Each collected list is bounded by the number of elements on a single page.
    scored_df = scored_df.groupBy("layout").agg(
        sort_array(collect_list(struct(*scored_df.columns))).alias("elements")
    )
    masks_df = with_arrow_columns(
        scored_df,
        ["elements"],
        pruning.kept_elements,
        "kept array<boolean>",
        slice_size=20_000,
    )
    # Repeated labels in a list or table are content, so do not treat them as template text.
    template_hashes = transform(
        "elements",
        lambda node: when(node.role == PROSE, array()).otherwise(node.template),
    )
    masks_df = masks_df.withColumn("template", template_hashes)

    joined_df = attach(
        parsed_df,
        col("layout"),
        checkpoint_to_parquet(masks_df.drop("elements"), "verdicts"),
        "layout",
    )
    article_blocks = let(
        F.filter("blocks", lambda block: col("kept")[block.element]),
        _drop_template_blocks,
    )
    return joined_df.select(
        "row.*", array_join(article_blocks["text"], "\n\n").alias("text")
    )
