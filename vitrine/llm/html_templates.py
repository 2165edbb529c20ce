"""Builds a template tree from a host's equivalence classes and locates the article slot."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

from vitrine.llm.html_tokens import CONTAINERS, HEADINGS, Token

_LEADING_SHARE = 0.6

# An element found on less than this fraction of its parent's pages can hold the article on those
# pages, but does not affect slot selection for the others.
_USUAL_SHARE = 0.1

# Down-weight containers that repeat within a page: they are usually teasers or reader comments.
_RECORD_WEIGHT = 0.2


class EquivalenceClassMember(NamedTuple):
    """A token in an equivalence class, with totals over the `support` pages that contain it."""

    vector: int
    key: int
    path: str
    is_text: bool
    support: int
    occurrences: int
    prose: int
    page_prose: int
    nb_empty: int


class Template(NamedTuple):
    """The paths of the article `slots` (most content first) and the keys of the `fixed` text."""

    slots: list[str]
    fixed: list[int]


@dataclass(eq=False)
class _Node:
    """A template element. `prose` is its variable text length on all pages, excluding children."""

    path: str
    support: int
    repeats: bool = False
    prose: float = 0
    nb_empty: int = 0
    children: list["_Node"] = field(default_factory=list)

    @cached_property
    def tag(self) -> str:
        return _get_tag(self.path)

    @cached_property
    def weight(self) -> float:
        is_record = self.repeats and self.tag in ("div", "li")
        total = self.prose + sum([child.weight for child in self.children])
        return total * _RECORD_WEIGHT if is_record else total

    @cached_property
    def article_weight(self) -> float:
        child_weights = [child.article_weight for child in self.children]
        return self.weight if self.tag == "article" else sum(child_weights)

    def slots(self) -> Iterator["_Node"]:
        """Yield article slots by recursing into containers that hold most of the variable text."""
        frequent_children = [
            c for c in self.children if c.support >= _USUAL_SHARE * self.support
        ]
        dominant = self._leading_boxes(frequent_children)
        containers = dominant + [
            node for node in self._leading_boxes(self.children) if node not in dominant
        ]
        if dominant:
            containers += self._stand_ins(containers)
        elif self.weight and sum(node.support for node in containers) < self.support:
            yield self
        for node in containers:
            yield from node.slots()

    def _leading_boxes(self, children: list["_Node"]) -> list["_Node"]:
        containers = [
            c for c in children if c.tag in CONTAINERS and self.tag != "article"
        ]
        avg_weight = self.weight / self.support
        tagged = [
            c
            for c in containers
            if c.article_weight > _RECORD_WEIGHT * avg_weight * c.support
        ]
        # Pages without an <article> tag may use a different layout with its own container.
        nb_untagged = self.support - sum(node.support for node in tagged)
        has_direct_text = any(
            c.weight and (c.tag == "p" or c.tag in HEADINGS) for c in children
        )
        return tagged + [
            node
            for node in containers
            if (self.tag == "body" or not has_direct_text)
            and not (node.repeats or node in tagged or node.support > nb_untagged)
            and node.weight > _LEADING_SHARE * avg_weight * node.support
        ]

    def _stand_ins(self, containers: list["_Node"]) -> list["_Node"]:
        """Return fallback containers for pages, however short, with no content in `containers`."""
        nb_unmatched = self.support - sum(
            node.support - node.nb_empty for node in containers
        )
        selected = set(containers)
        others = [child for child in self.children if child not in selected]
        shared_weight = (
            self.prose + sum(c.weight for c in others if c.support > nb_unmatched)
        ) / self.support
        return [
            node
            for node in others
            if node.tag in CONTAINERS
            and not (node.repeats or node.support > nb_unmatched)
            and node.weight
            > _LEADING_SHARE * (node.weight + shared_weight * node.support)
        ]


def _get_tag(path: str) -> str:
    return path.rpartition("/")[2].partition(".")[0]


def _get_parent_path(path: str) -> str:
    return path.rpartition("/")[0]


def _ancestors(path: str) -> Iterator[str]:
    while path:
        path = _get_parent_path(path)
        yield path


def top_level_container_paths(tokens: Sequence[Token]) -> list[str]:
    """Return the paths of a page's outermost containers, skipping wrappers around all the rest."""
    child_paths = defaultdict(set)
    for token in tokens:
        if (
            token.text is None
            and not token.is_furniture
            and _get_tag(token.path) in CONTAINERS
        ):
            child_paths[_get_parent_path(token.path)].add(token.path)
    path = ""
    while _get_tag(path) != "article" and child_paths[path]:
        if len(child_paths[path]) > 1:
            return sorted(child_paths[path])
        (path,) = child_paths[path]
    return [path]


def nest_classes(members: Iterable[EquivalenceClassMember], nb_pages: int) -> Template:
    """Build a template from the members of a host's ordered equivalence classes.

    A class is accepted only if each element's parent is in that class or an already accepted one.
    """
    classes = defaultdict(list)
    for member in sorted(
        members, key=lambda m: (-m.support, m.path.count("/"), m.is_text, m.path)
    ):
        classes[member.vector].append(member)

    nodes, fixed_tokens = {"": _Node("", nb_pages)}, []
    for tokens in classes.values():
        elements = {token.path: token for token in tokens if not token.is_text}
        parents = set(map(_get_parent_path, elements))
        if not parents <= elements.keys() | nodes.keys():
            continue
        for path, token in elements.items():
            repeats = token.occurrences > token.support
            nodes[path] = _Node(
                path, token.support, repeats, token.prose, token.nb_empty
            )
            nodes[_get_parent_path(path)].children.append(nodes[path])
            nodes[_get_parent_path(path)].prose -= token.prose
        # Text that dominates some pages and is absent from the rest is a duplicated article.
        text_tokens = [token for token in tokens if token.is_text]
        if (
            "" in parents
            or 2 * sum(token.prose for token in text_tokens) <= tokens[0].page_prose
        ):
            fixed_tokens += text_tokens

    for token in fixed_tokens:
        path = token.path
        while path not in nodes:
            path = _get_parent_path(path)
        nodes[path].prose -= token.prose
    nodes[""].prose = 0

    slots = sorted(
        nodes[""].slots(), key=lambda node: (-node.weight / node.support, node.path)
    )
    # Sort enclosing slots last: they are fallbacks for pages that have none of the nested slots.
    ancestor_paths = {path for node in slots for path in _ancestors(node.path)}
    slots.sort(key=lambda node: node.path in ancestor_paths)
    # Pages with no variable text are all duplicates, so no template can be inferred from them.
    return Template(
        [node.path for node in slots], [token.key for token in fixed_tokens if slots]
    )


def own_slot(tokens: Sequence[Token]) -> str:
    """Infer the article path from a single page, as a fallback when no template matches."""
    nodes = {"": _Node("", 1)}
    for path, count in Counter(
        token.path for token in tokens if token.text is None
    ).items():
        nodes[path] = _Node(path, 1, count > 1)
        nodes[_get_parent_path(path)].children.append(nodes[path])
    for token in tokens:
        nodes[token.path].prose += token.prose if token.text else 0
    return max(nodes[""].slots(), key=lambda node: node.weight, default=nodes[""]).path
