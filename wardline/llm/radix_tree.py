"""An adaptive radix tree over byte strings (Leis et al., "The Adaptive Radix Tree", 2013).

Each node stores its children in the smallest of four layouts that fits, and path compression collapses non-branching
runs of bytes. As a result, n keys need fewer than 2n nodes, regardless of key length.
"""

from bisect import bisect
from collections.abc import Iterable
from typing import Any


class SortedChildren:
    """Node4/Node16 layout: up to 4 or 16 children, with a parallel sorted array of their byte labels."""

    def __init__(self, capacity: int = 4):
        self.capacity = capacity
        self.labels = bytearray()
        self.slots = []

    def get(self, label: int) -> "Node | None":
        index = self.labels.find(label)
        return None if index < 0 else self.slots[index]

    def add(self, label: int, child: "Node") -> "Children":
        if len(self.slots) == self.capacity:
            return _copy_children(
                self, SortedChildren(16) if self.capacity == 4 else IndexedChildren()
            ).add(label, child)
        index = bisect(self.labels, label)
        self.labels.insert(index, label)
        self.slots.insert(index, child)
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return zip(self.labels, self.slots)


class IndexedChildren:
    """Node48 layout: up to 48 children, with a lookup table from each byte to its 1-based slot index."""

    capacity = 48

    def __init__(self):
        self.places, self.slots = bytearray(256), [None]

    def get(self, label: int) -> "Node | None":
        return self.slots[self.places[label]]

    def add(self, label: int, child: "Node") -> "Children":
        if len(self.slots) > self.capacity:
            return _copy_children(self, DirectChildren()).add(label, child)
        self.places[label] = len(self.slots)
        self.slots.append(child)
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return (
            (label, self.slots[index])
            for label, index in enumerate(self.places)
            if index
        )


class DirectChildren:
    """Node256 layout: one slot per byte value."""

    capacity = 256

    def __init__(self):
        self.slots = [None] * self.capacity

    def get(self, label: int) -> "Node | None":
        return self.slots[label]

    def add(self, label: int, child: "Node") -> "Children":
        self.slots[label] = child
        return self

    def items(self) -> Iterable[tuple[int, "Node"]]:
        return ((label, child) for label, child in enumerate(self.slots) if child)


Children = SortedChildren | IndexedChildren | DirectChildren


class Node:
    """A node for the prefix ``key[:depth]``. The bytes between its parent's depth and its own are its compressed path."""

    __slots__ = ("children", "depth", "key", "value")

    def __init__(
        self,
        key: bytes = b"",
        depth: int = 0,
        children: Children | None = None,
        value: Any = None,
    ):
        self.key = key
        self.depth = depth
        self.children = children or SortedChildren()
        self.value = value

    def insert(self, key: bytes, value: Any) -> None:
        """Insert a key and value into the tree rooted at this node. A key may be a prefix of another."""
        node = self
        while node.depth < len(key):
            child = node.children.get(key[node.depth])
            if child is None:
                child = Node(key, len(key))
                node.children = node.children.add(key[node.depth], child)
            elif key[node.depth : child.depth] != child.key[node.depth : child.depth]:
                mismatches = (
                    offset
                    for offset in range(node.depth, len(key))
                    if key[offset] != child.key[offset]
                )
                child._cut_path(next(mismatches, len(key)))
            node = child
        node.value = value

    def walk(self) -> list[tuple["Node", int]]:
        """Return all nodes in key order, each with its parent's index in the result (-1 for the root)."""
        visited, stack = [], [(self, -1)]
        while stack:
            visited.append(stack.pop())
            stack += reversed(
                [
                    (child, len(visited) - 1)
                    for _, child in visited[-1][0].children.items()
                ]
            )
        return visited

    def _cut_path(self, depth: int) -> None:
        suffix_node = Node(self.key, self.depth, self.children, self.value)
        self.depth, self.children, self.value = (
            depth,
            SortedChildren().add(self.key[depth], suffix_node),
            None,
        )


def _copy_children(source: Children, target: Children) -> Children:
    for label, child in source.items():
        target.add(label, child)
    return target
