"""Prune boilerplate from a page layout using statistics from the site's style tree."""

from collections.abc import Sequence
from typing import NamedTuple

from trendlake.llm.markup import BoilerplateCue, ElementKind

# The weight of a node's descendants decays by this factor for each additional style the node has.
_ATTENUATION = 0.9

# Share of its parent's prose that a subtree must exceed to be the article, with and without a title.
_TITLED_SHARE, _UNTITLED_SHARE = 0.4, 2 / 3

# Share of the page's prose above which an element with a boilerplate-like name is treated as a wrapper.
_TITLED_WRAPPER_SHARE = 0.5
_UNTITLED_WRAPPER_SHARE = 0.9


class StyleNode(NamedTuple):
    """A layout node with its site-wide statistics; see `build_style_tree`."""

    parent: int
    kind: int
    cue: int
    label: int
    n_pages: int
    n_styles: int
    presentation: float
    mean_chars: float
    content: float


class _CompositeImportance:
    """Composite importance of every subtree, computed bottom-up. Nodes flagged in `excluded` are ignored.

    A subtree's importance is the mean importance of its text, boosted by its presentation diversity.
    Its `prose` is the importance-weighted character count of its non-title text.
    """

    def __init__(self, nodes: Sequence[StyleNode], excluded: Sequence[bool]) -> None:
        self.nodes = nodes
        self.children = [[] for _ in nodes]
        self.importance = [0.0] * len(nodes)
        char_counts = [node.mean_chars for node in nodes]
        weighted_chars = [node.mean_chars * node.content for node in nodes]
        self.prose = [
            chars * (node.kind != ElementKind.TITLE)
            for node, chars in zip(nodes, weighted_chars)
        ]
        self._squares = [prose * node.content for node, prose in zip(nodes, self.prose)]
        self.is_titled = [
            node.kind in (ElementKind.TITLE, ElementKind.MAIN, ElementKind.ARTICLE)
            for node in nodes
        ]
        self.holds_cue = [False] * len(nodes)
        for index in reversed(range(len(nodes))):
            node = nodes[index]
            if char_counts[index] and not excluded[index]:
                text_importance = weighted_chars[index] / char_counts[index]
                style_diversity = (
                    1 - _ATTENUATION ** (node.n_styles - 1)
                ) * node.presentation
                self.importance[index] = text_importance + style_diversity * (
                    1 - text_importance
                )
            if index:
                self.holds_cue[node.parent] |= (
                    self.holds_cue[index] or node.cue != BoilerplateCue.NONE
                )
            if index and not excluded[index]:
                self.children[node.parent].append(index)
                char_counts[node.parent] += char_counts[index]
                weighted_chars[node.parent] += (
                    self.importance[index] * char_counts[index]
                )
                self.prose[node.parent] += self.prose[index]
                self._squares[node.parent] += self._squares[index]
                self.is_titled[node.parent] |= self.is_titled[index]

    def prose_importance(self, index: int) -> float:
        """Return a subtree's prose-weighted importance, so that template text in it does not lower the score."""
        return (
            self._squares[index] / self.prose[index]
            if self.prose[index]
            else self.importance[index]
        )

    def wraps_page(self, index: int) -> bool:
        if self.is_titled[index]:
            return self.prose[index] > _TITLED_WRAPPER_SHARE * self.prose[0]
        return (
            self.holds_cue[index]
            and self.prose[index] > _UNTITLED_WRAPPER_SHARE * self.prose[0]
        )

    def narrowed(self, index: int, min_importance: float) -> int | None:
        """Return the index of the child that contains the entire article, or None if there is none."""
        nodes, total_prose = self.nodes, self.prose[index]
        candidates = [
            child
            for child in self.children[index]
            if nodes[child].kind >= ElementKind.CELL
            and self.prose[child]
            > total_prose
            * (_TITLED_SHARE if self.is_titled[child] else _UNTITLED_SHARE)
        ]
        if not candidates or nodes[index].kind == ElementKind.ARTICLE:
            return None
        best = max(candidates, key=self.prose.__getitem__)
        threshold = min_importance * self.prose_importance(best)
        siblings = [
            child
            for child in self.children[index]
            if child != best and self.importance[child] > threshold
        ]
        if any(nodes[sibling].label == nodes[best].label != 0 for sibling in siblings):
            return None
        if not self.is_titled[best]:
            has_content_sibling = any(
                self.is_titled[i] or nodes[i].kind < ElementKind.CELL for i in siblings
            )
            if has_content_sibling or nodes[index].content > threshold:
                return None
        return best


def _resolve_cue(node: StyleNode, parent: StyleNode) -> StyleNode:
    """Resolve an `IF_USUAL` cue based on the share of the parent's pages that contain the node."""
    if node.cue != BoilerplateCue.IF_USUAL:
        return node
    is_frequent = node.n_pages > max(1, parent.n_pages / 2)
    return node._replace(
        cue=BoilerplateCue.CERTAIN if is_frequent else BoilerplateCue.NONE
    )


def select_content_elements(
    nodes: Sequence[StyleNode], site_importance: float, min_importance: float
) -> list[bool]:
    """Return a mask of the nodes that belong to the article. Parents must precede their children.

    The article is the smallest subtree that contains most of the prose. Within it, a box or labelled
    block is pruned if its importance is below `min_importance` times the article's. If the article itself
    falls below that fraction of `site_importance` and is not marked up as an article, no nodes are selected.
    """
    nodes = [_resolve_cue(node, nodes[node.parent]) for node in nodes]
    initial_tree = _CompositeImportance(
        nodes, [node.cue == BoilerplateCue.CERTAIN for node in nodes]
    )
    excluded = [
        node.cue == BoilerplateCue.CERTAIN
        or (node.cue == BoilerplateCue.LIKELY and not initial_tree.wraps_page(index))
        for index, node in enumerate(nodes)
    ]
    tree = _CompositeImportance(nodes, excluded)
    article_root = 0
    has_article_markup = False
    while (child := tree.narrowed(article_root, min_importance)) is not None:
        article_root = child
        has_article_markup = has_article_markup or nodes[child].kind >= ElementKind.MAIN

    is_content = [False] * len(nodes)
    article_importance = tree.prose_importance(article_root)
    is_content[article_root] = (
        has_article_markup or article_importance > min_importance * site_importance
    )
    for index, node in enumerate(nodes[article_root + 1 :], article_root + 1):
        is_prunable = node.kind == ElementKind.BOX or (
            node.kind == ElementKind.TEXT and node.label != 0
        )
        is_unimportant = (
            tree.importance[index] < min_importance * article_importance
            and not tree.is_titled[index]
        )
        is_content[index] = (
            is_content[node.parent]
            and not excluded[index]
            and not (is_prunable and is_unimportant)
        )
    return is_content
