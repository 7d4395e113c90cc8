"""Main text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

Each host's pages are aggregated into a single tree, so there is no limit on pages per host.
Node importance is the entropy-based variation in a node's layout and text across pages. Subtrees
in which every node has low importance form the site template and are removed from every page.

Entropy cannot detect boilerplate that varies between pages, such as comments and rotating ads, or
the template of a host with few pages. Markup heuristics are also applied to cover these cases.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    ln,
    log1p,
    lower,
    regexp_extract,
    sha2,
    struct,
    when,
)

from wiredesk.llm.columns import with_struct_fields, make_struct, text_or_empty
from wiredesk.llm.html_outline import Block, Element, Outline, digest, normalize_numbers
from wiredesk.operators.skew import lookup_join
from wiredesk.session import MAX_BROADCAST_ROWS
from wiredesk.sources.files import materialise

_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
_FEATURE_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "is_style": pa.bool_(),
        "value": pa.int64(),
    }
)
_PAGE_TYPE = pa.struct({"content": pa.int64(), "features": pa.list_(_FEATURE_TYPE)})
_CLASSIFICATION_TYPE = pa.struct(
    {
        "node": pa.int64(),
        "parent": pa.int64(),
        "weighted": pa.float64(),
        "is_template": pa.bool_(),
    }
)
_MENU_LINK_DENSITY = 0.7
# Templates up to this size are attached to each page as an array. Larger ones are joined by node.
_CARRIED_NODES = 1000


@dataclass(frozen=True)
class StyleTrees:
    """Learns site templates and removes them from pages.

    A subtree is classified as template if every node in it has an importance (0 to 1) below
    ``min_importance``. ``attenuation`` weights a node's children relative to its own layout. All
    nodes that appear on at least two pages are classified. Single-page nodes show no repetition
    and are assigned maximum importance.
    """

    min_importance: float = 0.4
    attenuation: float = 0.9
    url_col: str = "url"
    html_col: str = "html"

    def templates(self, pages: DataFrame) -> DataFrame:
        """Return one row per ``host`` and template ``node``, deduplicating pages by content."""

        @arrow_udf(
            "content long, "
            "features array<struct<node long, parent long, is_style boolean, value long>>"
        )
        def extract_features_udf(html: pa.Array) -> pa.Array:
            return pa.array(
                [_extract_features(Outline(page.as_py())) for page in html], _PAGE_TYPE
            )

        host_pages = pages.select(self._host(), text_or_empty(self.html_col)).toDF(
            "host", "html"
        )
        unique_pages = (
            with_struct_fields(
                host_pages.where("host != ''"), extract_features_udf("html")
            )
            .groupBy("host", "content")
            .agg(F.min("features").alias("features"))
        )
        features = unique_pages.select(
            "host", col("content").alias("page"), inline("features")
        )
        classified = self._verdicts(materialise(_compute_entropies(features), "nodes"))
        return materialise(
            classified.where("is_template").select("host", "node"), "templates"
        )

    def extract(
        self, pages: DataFrame, templates: DataFrame | None = None
    ) -> DataFrame:
        """Add a ``text`` column with the article's blocks in document order, one per line.

        Whitespace within each block is collapsed. If ``templates`` is omitted, it is learned from
        ``pages``. Null or empty HTML yields an empty string, and malformed HTML is parsed on a
        best-effort basis. Pages without a host are cleaned using markup heuristics only.

        All rows are preserved, including duplicates, and empty input produces empty output. An
        existing ``text`` column is overwritten.
        """

        @arrow_udf("string")
        def extract_main_text_udf(html: pa.Array, template_nodes: pa.Array) -> pa.Array:
            texts = (
                _extract_main_text(Outline(page.as_py()), set(nodes.as_py() or ()))
                for page, nodes in zip(html, template_nodes)
            )
            return pa.array(texts, pa.string())

        if templates is None:
            templates = self.templates(pages)
        host_pages = pages.select(self._host(), struct("*")).toDF("host", "row")
        html = text_or_empty(f"row.{self.html_col}")
        text = extract_main_text_udf(html, "template")
        return with_struct_fields(
            _with_templates(host_pages, html, templates),
            make_struct(text=text),
            unpack="row",
        )

    def _host(self) -> Column:
        return regexp_extract(lower(text_or_empty(self.url_col)), _HOST_PATTERN, 1)

    def _verdicts(self, nodes: DataFrame) -> DataFrame:
        """Classify all nodes bottom-up, in groups no larger than one page.

        Nodes are grouped by ``owner``, the lowest hash among the pages that contain them. Each
        iteration classifies the nodes with no pending dependency on another group. Hashes are
        effectively random, so the number of iterations is logarithmic in the host's page count,
        regardless of tree width or depth.
        """

        @arrow_udf(
            "array<struct<node long, parent long, weighted double, is_template boolean>>"
        )
        def classify_udf(groups: pa.Array) -> pa.Array:
            return pa.array(
                [self._judge(group.as_py()) for group in groups],
                pa.list_(_CLASSIFICATION_TYPE),
            )

        node_struct = struct(*nodes.drop("host", "owner").columns)
        results = []
        # While nodes remain, an iteration can only be empty if two node hashes collide.
        while not (results and (nodes.isEmpty() or results[-1].isEmpty())):
            groups = nodes.groupBy("host", "owner").agg(
                collect_list(node_struct).alias("piece")
            )
            results.append(
                materialise(
                    groups.select("host", inline(classify_udf("piece"))), "verdicts"
                )
            )
            nodes = materialise(_get_unclassified_nodes(nodes, results[-1]), "nodes")
        return reduce(DataFrame.union, results)

    def _judge(self, group: list[dict]) -> list[tuple]:
        """Propagate importance up within a group and mark low-importance subtrees as template."""
        nodes_by_id = {node["node"]: node for node in group}
        ready_nodes = [
            nodes_by_id[key]
            for key in sorted(nodes_by_id)
            if not nodes_by_id[key]["waiting"]
        ]
        classifications = []
        for node in ready_nodes:
            child_importance = node["below"] + node["blocks"] * node["content"]
            child_importance /= max(1, node["children"] + node["blocks"])
            weight = self.attenuation ** node["styles"]
            importance = (1 - weight) * node["presentation"] + weight * child_importance
            is_below_threshold = max(importance, node["content"]) < self.min_importance
            is_template = is_below_threshold and not node["has_content_below"]
            classifications.append(
                (node["node"], node["parent"], node["pages"] * importance, is_template)
            )
            if parent := nodes_by_id.get(node["parent"]):
                parent["below"] += node["pages"] * importance
                parent["has_content_below"] |= not is_template
                parent["waiting"] -= 1
                if not parent["waiting"]:
                    ready_nodes.append(parent)
        return classifications


def _get_unclassified_nodes(nodes: DataFrame, classified: DataFrame) -> DataFrame:
    """Return the unclassified nodes, updated with aggregates from their classified children."""
    child_stats = classified.groupBy("host", col("parent").alias("node")).agg(
        count("*").alias("judged"),
        F.sum("weighted").alias("weighted"),
        count_if(~col("is_template")).alias("kept"),
    )
    column_updates = {
        "waiting": col("waiting") - col("judged"),
        "below": col("below") + col("weighted"),
        "has_content_below": col("has_content_below") | (col("kept") > 0),
    }
    return (
        nodes.join(classified, ["host", "node"], "left_anti")
        .join(child_stats, ["host", "node"], "left")
        .fillna(0, ["judged", "weighted", "kept"])
        .withColumns(column_updates)
        .select(*nodes.columns)
    )


def _with_templates(pages: DataFrame, html: Column, templates: DataFrame) -> DataFrame:
    """Add a ``template`` column with the host's template node IDs.

    If any template exceeds the size limit, each page gets only the nodes that contain its text.
    """

    @arrow_udf("array<long>")
    def extract_text_nodes_udf(batch: pa.Array) -> pa.Array:
        node_ids = (
            list({b.element.node for b in Outline(page.as_py()).blocks})
            for page in batch
        )
        return pa.array(node_ids, pa.list_(pa.int64()))

    max_nodes = min(_CARRIED_NODES, MAX_BROADCAST_ROWS.get(pages.sparkSession))
    if templates.groupBy("host").count().where(col("count") > max_nodes).isEmpty():
        host_templates = templates.groupBy("host").agg(
            collect_list("node").alias("template")
        )
        return lookup_join(
            pages, materialise(host_templates, "host-templates"), "host", "left"
        )

    join_key = struct("host", "node").alias("place")
    pages = pages.withColumn("page", sha2(concat_ws(" ", "host", html), 256))
    text_nodes = pages.select(
        "page", "host", explode(extract_text_nodes_udf(html)).alias("node")
    )
    page_nodes = materialise(
        text_nodes.select("page", join_key).distinct(), "page-nodes"
    )
    matched_nodes = lookup_join(page_nodes, templates.select(join_key), "place")
    page_templates = matched_nodes.groupBy("page").agg(
        collect_list("place.node").alias("template")
    )
    return lookup_join(
        pages, materialise(page_templates, "page-templates"), "page", "left"
    )


def _extract_features(outline: Outline) -> tuple[int, list[tuple]]:
    """Return the page's content hash and each node's layout and distinct text block hashes."""
    styles = defaultdict(list)
    for element in outline.elements:
        styles[_place(element)] += element.style
    features = {
        (*node_key, True, digest("\n".join(style)))
        for node_key, style in styles.items()
    }
    for block in outline.blocks:
        features.add(
            (*_place(block.element), False, digest(normalize_numbers(block.text)))
        )
    return digest(_extract_main_text(outline, set())), sorted(features)


def _place(element: Element) -> tuple[int, int | None]:
    return element.node, element.parent and element.parent.node


def _compute_entropies(features: DataFrame) -> DataFrame:
    """Compute ``presentation`` and ``content`` importance for nodes that appear on multiple pages.

    ``presentation`` is the entropy of the node's layouts. ``content`` is 1 minus the mean entropy
    of its text blocks across pages. The log base is the page count plus one, which discounts small
    samples. ``waiting`` counts multi-page children pending classification, and ``below`` is
    initialised to the number of single-page children.
    """
    n, is_style = col("count"), col("is_style")
    feature_counts = features.groupBy(
        "host", "node", "parent", "is_style", "value"
    ).agg(count("*").alias("count"), F.min("page").alias("owner"))
    node_stats = feature_counts.groupBy("host", "node", "parent").agg(
        F.min("owner").alias("owner"),
        count_if(is_style).alias("styles"),
        F.sum(when(is_style, n)).alias("pages"),
        F.sum(when(is_style, n * ln(n))).alias("style_logs"),
        F.sum(when(~is_style, n)).alias("blocks"),
        F.sum(when(~is_style, n * ln(n))).alias("block_logs"),
    )
    node_stats = materialise(node_stats, "node-counts")
    child_stats = node_stats.groupBy("host", col("parent").alias("node")).agg(
        F.sum("pages").alias("children"),
        count_if(col("pages") > 1).alias("waiting"),
        count_if(col("pages") == 1).cast("double").alias("below"),
    )
    log_base = log1p("pages")
    presentation = (ln("pages") - col("style_logs") / col("pages")) / log_base
    content = 1 - col("block_logs") / col("blocks") / log_base
    return (
        node_stats.where("pages > 1")
        .join(child_stats, ["host", "node"], "left")
        .withColumns({"presentation": presentation, "content": content})
        .withColumn("has_content_below", lit(False))
        .fillna(0, ["blocks", "content", "children", "waiting", "below"])
        .drop("style_logs", "block_logs")
    )


def _extract_main_text(outline: Outline, template_nodes: set[int]) -> str:
    """Return the page text with boilerplate and template nodes removed.

    Restrict the text to the article element if there is one. Otherwise, also remove menus.
    """
    blocks = _remove_boilerplate(outline)
    article = _find_article(outline, blocks)
    if article:
        article_elements = _descendants(outline, {article})
        blocks = [block for block in blocks if block.element in article_elements]
    else:
        blocks = _remove_menus(outline, blocks)
    text_lengths = Counter()
    for block in blocks:
        text_lengths[block.element.node] += len(block.text)
    # Near-duplicate pages repeat the article itself, so avoid treating it as template.
    if text_lengths and (article or template_nodes.issuperset(text_lengths)):
        title_nodes = {
            block.element.node for block in blocks if block.element.tag == "h1"
        }
        template_nodes = (
            template_nodes - title_nodes - {text_lengths.most_common(1)[0][0]}
        )
    return "\n".join(
        block.text for block in blocks if block.element.node not in template_nodes
    )


def _remove_boilerplate(outline: Outline) -> list[Block]:
    """Drop elements marked as boilerplate unless they wrap the article, as some sites' forms do."""
    non_link_chars = _subtree_sums(
        outline, [(b.element, len(b.text) - b.linked) for b in outline.blocks]
    )
    landmarks = [e for e in outline.elements if e.tag in ("h1", "main")]
    landmarks += [e for e in outline.elements if e.is_article and not e.is_furniture][
        :1
    ]
    landmark_counts = _subtree_sums(outline, [(landmark, 1) for landmark in landmarks])

    def is_wrapper(element: Element) -> bool:
        is_container = element.tag in ("div", "form", "section", "article", "main")
        return (
            is_container
            and landmark_counts[element] > 0
            and 2 * non_link_chars[element] > non_link_chars[outline.elements[0]]
        )

    boilerplate = {e for e in outline.elements if e.is_furniture and not is_wrapper(e)}
    excluded_elements = _descendants(outline, boilerplate)
    return [block for block in outline.blocks if block.element not in excluded_elements]


def _find_article(outline: Outline, blocks: list[Block]) -> Element | None:
    """Return the innermost article element that contains all article text, or None."""
    candidates = [element for element in outline.elements if element.is_article]
    article_elements = _descendants(outline, set(candidates))
    block_counts = _subtree_sums(
        outline, [(b.element, 1) for b in blocks if b.element in article_elements]
    )
    total = block_counts[outline.elements[0]]
    return next(
        (e for e in reversed(candidates) if total and block_counts[e] == total), None
    )


def _remove_menus(outline: Outline, blocks: list[Block]) -> list[Block]:
    """Drop blocks with high link density, except paragraphs or headings in a low-density parent."""
    link_excess = [
        (b.element, b.linked - _MENU_LINK_DENSITY * len(b.text)) for b in blocks
    ]
    subtree_excess = _subtree_sums(outline, link_excess)
    return [
        block
        for block, (element, block_excess) in zip(blocks, link_excess)
        if block_excess <= 0
        or (element.is_paragraph and subtree_excess[element.parent] <= 0)
    ]


def _subtree_sums(outline: Outline, values: list[tuple[Element, float]]) -> Counter:
    sums = Counter()
    for element, value in values:
        sums[element] += value
    for element in reversed(outline.elements[1:]):
        if element in sums:
            sums[element.parent] += sums[element]
    return sums


def _descendants(outline: Outline, roots: set[Element]) -> set[Element]:
    descendants = set(roots)
    for element in outline.elements:
        if element.parent in descendants:
            descendants.add(element)
    return descendants
