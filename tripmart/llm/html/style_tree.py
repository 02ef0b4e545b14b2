"""Main text extraction using site style trees (Yi, Liu and Li, 2003).

A host's pages are merged into one tree by counting the presentation styles and text blocks at each
path from the root. Template content is similar on every page, so it has low presentation entropy
and its text repeats across many pages. Each page is then scored against its host's tree, and
low-importance branches are pruned.

The merge aggregates on (host, path, style or text), which avoids skew even if one host has a third
of all pages. Site statistics miss two cases: reader comments and ads that vary between pages, and
hosts with a single page. These rely on the markup instead, so branches flagged as boilerplate have
zero importance.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession

from tripmart.functions.sql import alias_exprs
from tripmart.llm.corpus import read_table
from tripmart.llm.filters.urls import extract_host
from tripmart.llm.html.dom import Branch, Page
from tripmart.llm.tasks import map_slices, ensure_min_partitions
from tripmart.operators.joins import join_lookup
from tripmart.operators.materialize import materialize

# Branches with importance (0 to 1) at or below this value are treated as noise.
NOISE_THRESHOLD = 0.5

# For a node with l styles, content importance is weighted by ATTENUATION ** l.
ATTENUATION = 0.9

# A template path must appear on at least two pages and at least this fraction of the host's pages.
# This caps a tree at 100 times the host's average page size. Other paths have full importance.
TEMPLATE_SHARE = 0.01

# Weight multiplier for text in a semantic article or main element when selecting the main branch.
_DECLARED_ARTICLE_WEIGHT = 20

# Maps each path to [style count, presentation importance, content importance].
StyleTree = dict[int, list[float]]

_DEFAULT_NODE_STATS = [1, 1.0, 1.0]


def build_style_trees(pages: DataFrame) -> DataFrame:
    """Build a JSON style ``tree`` per ``host`` from the ``host`` and ``html`` columns of ``pages``.

    Presentation importance is 1 - exp(-H), where H is the entropy of the node's styles. A text that
    appears on k pages has entropy ln k and importance exp(-H) = 1 / k. Content importance is the
    mean over the node's texts.
    """
    schema = "host string, path long, is_text boolean, variant long, pages long"
    variants = map_slices(
        pages.select("host", "html"), _count_variants, schema, sized_by="html"
    )
    nodes = materialize(
        variants.groupBy("host", "path", "is_text", "variant")
        .agg(*alias_exprs(k="sum(pages)"))
        .groupBy("host", "path")
        .agg(
            *alias_exprs(
                pages="sum(k) FILTER (WHERE NOT is_text)",
                styles="count_if(NOT is_text)",
                order="sum(k * ln(k)) FILTER (WHERE NOT is_text)",
                content="coalesce(avg(1 / k) FILTER (WHERE is_text), 1)",
            )
        )
        .filter("pages > 1")
    )
    host_page_counts = nodes.filter("path = 0").selectExpr(
        "host", "pages AS host_pages"
    )
    stats_expr = (
        "array(styles, round(1 - exp(order / pages - ln(pages)), 6), round(content, 6))"
    )
    return (
        join_lookup(nodes, host_page_counts, ["host"])
        .filter(f"pages >= host_pages * {TEMPLATE_SHARE}")
        .groupBy("host")
        .agg(
            *alias_exprs(
                tree=f"to_json(map_from_entries(collect_list(struct(path, {stats_expr}))))"
            )
        )
    )


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and extracted article ``text``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null, empty and boilerplate-only pages yield an empty string. Pages whose URL
    is null or has no host are scored on markup alone. A page's most important branch is always
    retained, so duplicate rows keep their article. Ids are passed through.
    """
    normalized_pages = ensure_min_partitions(
        pages.select(
            *alias_exprs(page_id="CAST(page_id AS long)", url="string(url)"),
            *alias_exprs(host=extract_host("url"), html="coalesce(html, '')"),
        )
    )
    pages_with_trees = join_lookup(
        normalized_pages,
        build_style_trees(normalized_pages.filter("host != ''")),
        ["host"],
        "left",
    )
    return map_slices(
        pages_with_trees, _prune_pages, "page_id long, url string, text string", "html"
    )


def html_extraction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article as plain text, with its character count."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("*", "CAST(length(text) AS long) AS n_chars")


def extract_page_text(page: Page, tree: StyleTree) -> str:
    """Return the text left after pruning the article subtree, keeping the path to the main branch.

    The article root is the semantic article or main element enclosing the main branch, falling
    back to the nearest ancestor with a title. Nested articles are treated as comments, following
    the HTML standard.
    """
    own_scores, subtree_scores = _compute_importance(page, tree)
    main_path = [_find_main_branch(page, own_scores)]
    while main_path[-1].parent:
        main_path.append(main_path[-1].parent)
    main_branch = main_path[0]
    main_path_set = set(main_path)
    article_root = main_branch.declared or next(
        (b for b in main_path if b.titled and b.tag != "section"), main_path[-1]
    )
    # If even the main branch is noise, the host has only duplicates and entropy is uninformative.
    noise_threshold = (
        NOISE_THRESHOLD if own_scores[main_branch] > NOISE_THRESHOLD else 0
    )

    retained, main_subtree = {article_root}, {main_branch}
    for branch in page.branches:
        if branch.tag == article_root.tag == "article" and branch not in main_path_set:
            continue
        if branch.parent in main_subtree:
            main_subtree.add(branch)
        # Relax the threshold within the main subtree: a list or quote may repeat only because
        # the article has one or two duplicates.
        threshold = noise_threshold / 2 if branch in main_subtree else noise_threshold
        if branch.parent in retained and (
            branch in main_path_set or subtree_scores[branch] > threshold
        ):
            retained.add(branch)
    retained -= {
        branch for branch in main_path if own_scores[branch] <= noise_threshold
    }
    return "\n\n".join(text for branch, text in page.blocks if branch in retained)


def _find_main_branch(page: Page, own_scores: dict[Branch, float]) -> Branch:
    """Return the branch whose own text has the highest weight, using noise only as a fallback."""

    def weight(branch: Branch) -> float:
        return (
            branch.chars
            * own_scores[branch]
            * (_DECLARED_ARTICLE_WEIGHT if branch.declared else 1)
        )

    important_branches = [
        b for b in page.branches if b.chars and own_scores[b] > NOISE_THRESHOLD
    ]
    article_branches = [b for b in page.branches if b.declared and not b.furniture]
    return max(important_branches + article_branches or page.branches, key=weight)


def _compute_importance(
    page: Page, tree: StyleTree
) -> tuple[dict[Branch, float], dict[Branch, float]]:
    """Return importance scores for each branch's own text and for its entire subtree.

    Both combine presentation and content importance, weighted by text length. Boilerplate scores
    zero, as does link text outside a semantic article or main element.
    """
    own_scores = dict.fromkeys(page.branches, 0.0)
    subtree_scores = dict.fromkeys(page.branches, 0.0)
    descendant_chars = Counter()
    descendant_weights = Counter()
    for branch in reversed(page.branches):
        if branch.furniture:
            continue
        num_styles, presentation, content = tree.get(branch.path, _DEFAULT_NODE_STATS)
        content_share = ATTENUATION**num_styles
        non_link_ratio = (
            1.0
            if branch.declared
            else max(1 - branch.link_chars / (branch.chars or 1), 0)
        )
        own_scores[branch] = (
            (1 - content_share) * presentation + content_share * content
        ) * non_link_ratio
        blended_descendant_weight = (
            1 - content_share
        ) * presentation * descendant_chars[
            branch
        ] + content_share * descendant_weights[
            branch
        ]
        subtree_chars = descendant_chars[branch] + branch.chars
        own_weight = own_scores[branch] * branch.chars
        subtree_scores[branch] = (own_weight + blended_descendant_weight) / (
            subtree_chars or 1
        )
        descendant_chars[branch.parent] += subtree_chars
        descendant_weights[branch.parent] += descendant_weights[branch] + own_weight
    return own_scores, subtree_scores


def _count_variants(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in slices:
        counts = Counter()
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            page = Page(html)
            styles = {branch.path: ",".join(branch.style) for branch in page.branches}
            counts.update(
                (host, path, False, _hash(style)) for path, style in styles.items()
            )
            counts.update(
                {(host, b.path, True, _hash(text)) for b, text in page.blocks}
            )
        yield [*zip(*counts), list(counts.values())]


def _prune_pages(slices: Iterator[pa.RecordBatch]) -> Iterator[list]:
    @lru_cache(maxsize=256)
    def parse_tree(tree: str | None) -> StyleTree:
        return {int(path): stats for path, stats in json.loads(tree or "{}").items()}

    for batch in slices:
        pages = map(Page, batch["html"].to_pylist())
        trees = map(parse_tree, batch["tree"].to_pylist())
        yield [
            batch["page_id"],
            batch["url"],
            list(map(extract_page_text, pages, trees)),
        ]


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1
