"""Main content extraction from web pages using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree, where each node represents the same DOM position across
pages. Template content repeats on every page, while authored content varies. For a node that
appears on m pages, with entropies in base m:

* its *content importance* decreases with the mean entropy H of its distinct blocks across pages, as
  (m^(1 - H) - 1) / (m - 1), times its fraction of non-link text. It is 1 if every block is unique
  to one page and 0 if on all pages, and it is also low for blocks that rotate from a small pool;
* its *presentation importance* is the entropy of its l distinct sequences of child elements.

Presentation importance is added to content importance with weight 1 - 0.9^l. Nodes that score far
below the maximum for their page are removed.

Reader comments vary as much as articles do, as do ads on a small host, so they are pruned by
branch. A branch's weight is the sum of each node's importance times its mean length on the host. If
a branch containing the headline has most of the page's weight, the branches outside it are removed.

Entropy is uninformative for a host with only one page, so elements that the markup identifies as
boilerplate are also removed, and an article's own text is always kept.

The trees are stored as rows keyed by node and built by aggregation, so they scale to any host size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    exp,
    inline,
    length,
    lit,
    log,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from recoup.functions.columns import deterministic_sum
from recoup.llm.carrying import restore_columns, stash_columns
from recoup.llm.page_blocks import ARTICLE, FURNITURE, PAGE_SCHEMA, parse_page
from recoup.llm.texts import text_or_empty, map_texts
from recoup.llm.urls import extract_host
from recoup.operators.joins import skew_join
from recoup.workspace import stage

ATTENUATION = 0.9


def extract_main_text(
    pages: DataFrame, min_importance: float = 0.5, branch_share: float = 2 / 3
) -> DataFrame:
    """Replace each page's ``html`` with its main ``text`` and that text's length, ``n_chars``.

    A node is kept if its importance is at least ``min_importance`` times the maximum for its page,
    so a host whose pages are all identical keeps its text. A node is dropped if it is outside a
    branch that contains the headline and has more than ``branch_share`` of the page's weight. Set
    ``branch_share`` to 1 to disable this pruning.

    Blocks are joined in page order with blank lines. Null HTML or HTML without text produces an
    empty string. Pages without a host are treated as one site. Duplicate rows are preserved, and
    existing ``text`` and ``n_chars`` columns are overwritten.
    """
    parsed = stage(_parse_pages(pages), "pages", compression="zstd")
    roles = transform("nodes", lambda node: node.dropFields("style"))
    parsed = parsed.withColumn("roles", roles).withColumn("layout", xxhash64("roles"))
    content_nodes = _select_content_nodes(
        parsed.select("layout", "roles"),
        _build_style_tree(parsed),
        min_importance,
        branch_share,
    )
    parsed = skew_join(parsed, content_nodes, ["layout"], "left", spread_by=["blocks"])

    blocks = F.filter("blocks", lambda block: array_contains("kept", block["node"]))
    parsed = parsed.withColumn("text", array_join(blocks["text"], "\n\n"))
    return restore_columns(
        parsed, pages.drop("html"), text="text", n_chars=length("text").cast("long")
    )


def style_trees(pages: DataFrame) -> DataFrame:
    """Return (node, pages, mean_chars, presentation, content, importance) per node with text."""
    return _build_style_tree(stage(_parse_pages(pages), "pages", compression="zstd"))


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into ``nodes`` and ``blocks``, stashing all input columns except ``html``."""
    # A host never contains a slash, so the first slash separates it from the HTML.
    host_and_html = concat(extract_host("url"), lit("/"), text_or_empty("html"))
    page = map_texts(
        lambda value: parse_page(*value.split("/", 1)), PAGE_SCHEMA, host_and_html
    )
    parsed = stash_columns(pages, without="html", page=page)
    return parsed.select("*", "page.*").drop("page")


def _build_style_tree(parsed: DataFrame) -> DataFrame:
    style_counts = (
        parsed.select(inline("nodes"))
        .groupBy("node", "style")
        .agg(count("*").alias("n"))
    )
    presentation_stats = style_counts.groupBy("node").agg(
        F.sum("n").alias("pages"),
        count("*").alias("styles"),
        deterministic_sum(col("n") * log("n")).alias("style_logs"),
    )

    def extract_features(block: Column) -> Column:
        text = block["text"]
        text_fields = [xxhash64(text).alias("block"), length(text).alias("chars")]
        return struct(
            block["node"].alias("node"),
            *text_fields,
            block["link_chars"].alias("links")
        )

    features = parsed.select(
        inline(array_distinct(transform("blocks", extract_features)))
    )
    block_counts = features.groupBy("node", "block", "chars", "links").agg(
        count("*").alias("n")
    )
    content_stats = block_counts.groupBy("node").agg(
        (deterministic_sum(log("n")) / count("*")).alias("block_log"),
        (F.sum("links") / F.sum("chars")).alias("link_share"),
        F.sum(col("n") * col("chars")).alias("all_chars"),
    )

    # Both ratios are undefined for a single-page node. With no sign of boilerplate, default to 1.
    page_count = col("pages")
    style_entropy = 1 - try_divide("style_logs", page_count * log(page_count))
    novelty = try_divide(page_count / exp("block_log") - 1, page_count - 1)
    presentation = coalesce(style_entropy, lit(1.0))
    content = coalesce(novelty, lit(1.0)) * (1 - col("link_share"))
    importance = content + (1 - content) * presentation * (
        1 - F.pow(ATTENUATION, "styles")
    )
    metrics = {
        "mean_chars": col("all_chars") / page_count,
        "presentation": presentation,
        "content": content,
        "importance": importance,
    }
    return presentation_stats.join(content_stats, "node").select(
        "node",
        "pages",
        *[F.round(value, 9).alias(name) for name, value in metrics.items()]
    )


def _select_content_nodes(
    layouts: DataFrame, tree: DataFrame, min_importance: float, branch_share: float
) -> DataFrame:
    """Return the nodes to keep as (layout, kept), computed once per distinct page layout."""
    nodes = layouts.distinct().select("layout", inline("roles"))
    candidates = nodes.filter(col("role") != FURNITURE)
    scored = skew_join(
        candidates, stage(tree, "style-trees"), ["node"], spread_by=["layout"]
    )

    layout_window = Window.partitionBy("layout")
    closer_window = layout_window.orderBy(desc("closeness")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    weight = ceil(col("importance") * col("mean_chars"))
    in_branch = zeroifnull(F.sum(weight).over(closer_window)) <= branch_share * F.sum(
        weight
    ).over(layout_window)
    is_important = col("importance") >= min_importance * F.max("importance").over(
        layout_window
    )
    flagged = scored.withColumn(
        "stays", in_branch & is_important | (col("role") == ARTICLE)
    )
    content_nodes = collect_list(when(col("stays"), col("node")))
    return stage(
        flagged.groupBy("layout").agg(content_nodes.alias("kept")), "kept-nodes"
    )
