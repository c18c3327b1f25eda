"""Extract the main text of web pages using a site style tree.

Implements Yi, Liu and Li, "Eliminating noisy information in web pages for data mining". The DOM
trees of all pages on a host are merged. An element is important if its child layout (style) or its
text varies across pages. Elements that stay constant are treated as the site template.

The merged tree is a table with one row per element, built by aggregation, so a host's pages are
never collected in one place. Each page is then joined to its own nodes and pruned independently.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rackgauge.llm.page_tree import Element, PageTree, parse_page, stable_hash
from rackgauge.llm.runtime import make_arrow_udf, store, summary, utf8

# Weight of an element's content in its importance score, compounded once per distinct style.
_ATTENUATION = 0.9
# Importance floor for constant text, needed for hosts whose pages all show the same article.
_MIN_IMPORTANCE = 0.05
# Text below a headline counts as the body rather than a lead once it has this many large elements,
# or this share of their total weight.
_BODY_ELEMENTS = 3
_BODY_SHARE = 2 / 3
# Text weight multiplier, applied once per enclosing element with a class or id like "sidebar".
_HINTED_SHARE = 0.25

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_SEPARATORS_AND_NUMBERS = re.compile(r"[|·•–—:0-9]+")
_FEATURES_SCHEMA = (
    "array<struct<node: long, is_style: boolean, feature: long, n: long, chars: long>>"
)


class _Node(NamedTuple):
    """A style tree node. The defaults describe an element that appears on only one page."""

    node: int = 0
    n_styles: int = 1
    presentation: float = 1.0
    content: float = 1.0
    mean_chars: float | None = None


def extract_main_text(pages: DataFrame, threshold: float = 0.55) -> DataFrame:
    """Replace each page's ``html`` with ``text``: its main content blocks, one per line.

    A page's main element is the one whose text has the highest site-wide importance. A branch is
    pruned if its importance is below ``threshold`` times the main element's. Rotating ads and reader
    comments vary as much as articles do, so elements are also penalized for link text, for being
    much smaller than and separate from the main element, for coming after the body that follows the
    headline, and for tags, roles or class names that indicate boilerplate. Class names and ids only
    lower a text's rank, and never remove the branch that still ranks first.

    A null or empty page yields empty text. A page whose ``url`` has no host is its own site.
    Pages with the same host and html are counted once and get the same text.
    """
    keyed = pages.select(
        *_site_and_html(), F.struct("*").dropFields("html").alias("row")
    )
    keyed = keyed.withColumn("page", F.xxhash64("site", "html"))
    features = _extract_features(keyed)
    nodes = store(
        _build_style_trees(features).where(F.col("n_pages") > 1), "style-tree"
    )
    page_nodes = (
        features.where("is_style")
        .join(nodes, "node")
        .groupBy("page")
        .agg(F.sort_array(F.collect_set(F.struct(*_Node._fields))).alias("nodes"))
    )

    def extract_batch(sites: pa.Array, htmls: pa.Array, trees: pa.Array) -> pa.Array:
        node_maps = (
            {row["node"]: _Node(**row) for row in rows or []}
            for rows in trees.to_pylist()
        )
        texts = (
            _prune(*pair, threshold)
            for pair in zip(_parse_pages(sites, htmls), node_maps)
        )
        return pa.array(texts, pa.string())

    text = make_arrow_udf(pages.sparkSession, extract_batch, "string")(
        "site", "html", "nodes"
    )
    # Force a sort-merge join: this table compresses so well that it looks small enough to broadcast.
    page_nodes = summary(page_nodes, "branches").hint("merge")
    pruned = keyed.join(page_nodes, "page", "left").withColumn("text", text)
    return pruned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _site_and_html() -> tuple[Column, Column]:
    host = F.nullif(F.lower(F.regexp_extract("url", _HOST_PATTERN, 1)), F.lit(""))
    site = F.xxhash64(F.coalesce(host, "html"))
    return site.alias("site"), utf8("html").alias("html")


def _parse_pages(sites: pa.Array, htmls: pa.Array) -> Iterator[PageTree]:
    for site, html in zip(sites.to_pylist(), htmls.to_pylist()):
        yield parse_page(str(site), html.decode(errors="replace"))


def _extract_features(pages: DataFrame) -> DataFrame:
    """Count style and phrase occurrences per element for each distinct page."""
    arrow_type = to_arrow_type(DataType.fromDDL(_FEATURES_SCHEMA))

    def count_features(tree: PageTree) -> list[tuple]:
        counts = Counter()
        for element in tree.elements:
            counts[element.key, True, " ".join(element.style)] += 1
            for block in element.blocks:
                for phrase in filter(str.strip, _SEPARATORS_AND_NUMBERS.split(block)):
                    counts[element.key, False, phrase] += 1
        return [
            (*key, stable_hash(text), n, len(text))
            for (*key, text), n in counts.items()
        ]

    def extract_batch(sites: pa.Array, htmls: pa.Array) -> pa.Array:
        return pa.array(map(count_features, _parse_pages(sites, htmls)), arrow_type)

    features = make_arrow_udf(pages.sparkSession, extract_batch, _FEATURES_SCHEMA)(
        "site", "html"
    )
    rows = pages.select("page", features.alias("features")).select(
        "page", F.inline("features")
    )
    return store(rows.distinct(), "page-features")


def _build_style_trees(features: DataFrame) -> DataFrame:
    """Build the style trees of all hosts: one row per element, with two importance scores in [0, 1].

    ``presentation`` is the entropy of the element's styles, normalized by the entropy if every page
    differed. For ``content``, a phrase whose distribution over pages has entropy H scores
    ``exp(-H)``: 1 if it is on one page, 1/k if it is on k. The length-weighted mean of these scores
    is rescaled so that text present on every page scores 0, then floored at ``_MIN_IMPORTANCE``.
    """
    n, is_style = F.col("n"), F.col("is_style")
    feature_stats = features.groupBy("node", "is_style", "feature").agg(
        F.sum(n).alias("n"),
        (F.log(F.sum(n)) - F.sum(n * F.log(n)) / F.sum(n)).alias("entropy"),
        F.sum(n * F.col("chars")).alias("chars"),
    )
    n_pages = F.when(is_style, n)
    chars = F.when(~is_style, F.col("chars"))
    similarity = F.try_divide(
        F.sum(n_pages * F.log(n_pages)) / F.sum(n_pages), F.log(F.sum(n_pages))
    )
    uniqueness = F.sum(chars * F.exp(-F.col("entropy"))) / F.sum(chars)
    content = F.coalesce(
        F.try_divide(uniqueness * F.sum(n_pages) - 1, F.sum(n_pages) - 1), F.lit(1.0)
    )
    return feature_stats.groupBy("node").agg(
        F.sum(n_pages).alias("n_pages"),
        F.count(n_pages).alias("n_styles"),
        F.round(1 - similarity, 9).alias("presentation"),
        F.round(F.greatest(content, F.lit(_MIN_IMPORTANCE)), 9).alias("content"),
        (F.sum(chars) / F.sum(n_pages)).alias("mean_chars"),
    )


def _prune(tree: PageTree, nodes: Mapping[int, _Node], threshold: float) -> str:
    elements = tree.branches(lambda element: not element.is_surrounding)
    stats = {element: nodes.get(element.key, _Node()) for element in elements}
    scores = {e: stats[e].content * (1 - e.link_share**2) for e in elements}
    weights = {e: scores[e] * (stats[e].mean_chars or e.n_chars) for e in elements}
    boilerplate = _find_boilerplate(tree, scores, weights, threshold)
    elements = tree.branches(lambda element: element not in boilerplate)
    scores = {element: scores[element] for element in elements}
    in_article = [
        e for e in tree.inside(lambda element: element.is_article) if e in scores
    ]
    use_markup = bool(in_article) and not all(e.link_share == 1 for e in in_article)
    main = max(in_article if use_markup else elements, key=weights.get)

    cutoff = threshold * scores[main]
    large_weights = {
        e: weights[e] for e in elements if weights[e] >= threshold * weights[main]
    }
    up_to_main = enumerate(elements[: elements.index(main) + 1])
    headlines = [i for i, e in up_to_main if e.has_headline and scores[e] > cutoff]
    use_headline = bool(headlines) and not use_markup
    body = (
        _find_article_body(elements[headlines[-1] :], large_weights, stats)
        if use_headline
        else main
    )
    for element in set(elements) - tree.article_around(body, boilerplate):
        if use_markup or use_headline or element not in large_weights:
            scores[element] = 0
    importance = _branch_importance(scores, stats)
    main_lineage = set(main.lineage())
    retained = set(
        tree.branches(lambda e: e in main_lineage or importance.get(e, -1) >= cutoff)
    )
    return "\n".join(
        text for e, text in tree.blocks if e in retained and scores[e] > cutoff
    )


def _find_boilerplate(
    tree: PageTree,
    scores: Mapping[Element, float],
    weights: Mapping[Element, float],
    threshold: float,
) -> set[Element]:
    """Return the elements whose markup indicates boilerplate.

    Hinted elements that match a wrapper of the highest-weighted text are exempt. A hint lowers the
    weight of an element's subtree, unless the subtree contains a headline that varies across pages.
    """
    candidates = [element for element in scores if element.n_chars]
    cutoff = threshold * max(map(scores.get, candidates), default=0)
    candidates = [element for element in candidates if scores[element] > cutoff]
    headline_lineage = {
        wrapper for e in candidates if e.has_headline for wrapper in e.lineage()
    }
    scale = {None: 1.0}
    for e in scores:
        scale[e] = scale[e.parent] * (
            _HINTED_SHARE if e.hints and e not in headline_lineage else 1
        )
    in_article = set(tree.inside(lambda e: e.is_article and scale.get(e) == 1))
    candidates = [
        element for element in candidates if element in in_article
    ] or candidates
    bodies = [
        e for e in candidates if not e.has_headline or len(e.blocks) > 1
    ] or candidates
    best = max(bodies, key=lambda e: scale[e] * weights[e], default=tree.elements[0])
    wrappers = {(element.label, element.hints) for element in best.lineage()}
    hinted = (
        e for e in tree.elements if e.hints and (e.label, e.hints) not in wrappers
    )
    return {*hinted, *(element for element in tree.elements if element.is_surrounding)}


def _find_article_body(
    elements: list[Element],
    large_weights: Mapping[Element, float],
    stats: Mapping[Element, _Node],
) -> Element:
    """Return the first branch at which the text after a headline is enough to form an article.

    ``elements`` starts at the headline. When each paragraph is its own element, a comment or teaser
    can outweigh any one of them, so size alone is unreliable. A short body is detected by having
    more styles across the site than later branches.
    """
    headline = elements[0]
    headline_lineage = {*headline.lineage(), None}
    branch_of = {}
    n_styles = {}
    by_branch = defaultdict(list)
    for element in elements:
        branch_of[element], n_styles[element] = element, stats[element].n_styles
        if element.parent not in headline_lineage:
            branch_of[element] = branch_of[element.parent]
            n_styles[element] = max(n_styles[element], n_styles[element.parent])
        if element in large_weights:
            by_branch[branch_of[element]].append(element)
    candidates = [element for element in elements if element in large_weights]
    max_styles = max(map(n_styles.get, candidates), default=1)
    if n_styles[headline] > max_styles and any(
        branch.parent is headline for branch in by_branch
    ):
        return headline
    n_needed = _BODY_ELEMENTS
    weight_needed = _BODY_SHARE * sum(map(large_weights.get, candidates))
    for branch, members in by_branch.items():
        n_needed -= len(members)
        weight_needed -= sum(map(large_weights.get, members))
        varies_most = (
            branch not in large_weights
            and max(map(n_styles.get, members)) == max_styles > 1
        )
        if n_needed <= 0 or weight_needed <= 0 or varies_most:
            # Sections are siblings with the same label, but just two may be the body and comments.
            siblings = [
                e
                for e in elements
                if (e.parent, e.label) == (branch.parent, branch.label)
            ]
            sections = [element for element in siblings if element in by_branch]
            return (
                siblings[-1]
                if len(sections) > 2 or branch is not sections[0]
                else branch
            )
    return headline


def _branch_importance(
    scores: Mapping[Element, float], stats: Mapping[Element, _Node]
) -> dict[Element, float]:
    """Score each branch bottom-up by its text, with a boost if its presentation score is higher."""
    importance = {}
    weighted_sum = Counter()
    size = Counter()
    for element in reversed(scores):
        size[element] += element.n_chars
        content = (weighted_sum[element] + scores[element] * element.n_chars) / max(
            size[element], 1
        )
        decay = _ATTENUATION ** stats[element].n_styles
        importance[element] = max(
            content, decay * content + (1 - decay) * stats[element].presentation
        )
        weighted_sum[element.parent] += importance[element] * size[element]
        size[element.parent] += size[element]
    return importance
