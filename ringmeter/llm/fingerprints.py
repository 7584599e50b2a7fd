"""Merkle trees over a text's paragraphs and sections, used to test equality and locate edits.

Each line is a paragraph. A section ends at a blank line or before a Markdown heading. Content-defined chunking
on the paragraph hash also ends a section after one in eight paragraphs on average, so unstructured text has
sections too and an insertion leaves later sections unchanged. Trees can be stored and compared without the
source text; they take about 23 bytes per paragraph.
"""

import hashlib
import re
import struct
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from ringmeter.llm.batches import make_text_udf
from ringmeter.llm.frames import text_or_empty, with_struct_fields

# Serialised node: hash and size. Size is in code points for a paragraph and in paragraphs for a section.
_NODE_FORMAT = "<16sI"
_PARAGRAPH, _SECTION, _ROOT = b"\0", b"\1", b"\2"
_PARAGRAPHS_PER_SECTION = 8
_HEADING_PATTERN = re.compile(r"#{1,6} ")

_TREE_TYPE = pa.struct(
    {"root": pa.string(), "sections": pa.binary(), "paragraphs": pa.binary()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_DIFF_TYPE = pa.struct(
    {
        "equal": pa.bool_(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)


class MerkleTree(NamedTuple):
    """A hex-encoded root hash, plus the packed section and paragraph nodes in document order."""

    root: str
    sections: bytes
    paragraphs: bytes


class TextDiff(NamedTuple):
    """The diff of two texts. Spans are code point ranges: ``removed`` in the first text, ``added`` in the second."""

    equal: bool
    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


def _hash(level_prefix: bytes, content: bytes) -> bytes:
    return hashlib.sha256(level_prefix + content).digest()


def build_tree(text: str) -> MerkleTree:
    """Build the Merkle tree of a text."""
    groups, at_boundary = [], True
    for line in text.split("\n"):
        leaf = struct.pack(_NODE_FORMAT, _hash(_PARAGRAPH, line.encode()), len(line))
        if at_boundary or _HEADING_PATTERN.match(line):
            groups.append([])
        groups[-1].append(leaf)
        at_boundary = (
            not line or line.isspace() or leaf[0] % _PARAGRAPHS_PER_SECTION == 0
        )

    sections = b"".join(
        struct.pack(_NODE_FORMAT, _hash(_SECTION, b"".join(group)), len(group))
        for group in groups
    )
    return MerkleTree(
        _hash(_ROOT, sections).hex(), sections, b"".join(map(b"".join, groups))
    )


def _find_unmatched_nodes(
    nodes: Iterable[tuple], other_nodes: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield the nodes with no matching hash in ``other_nodes``. Each node is matched at most once."""
    remaining_counts = Counter(node[0] for node in other_nodes)
    for node in nodes:
        if remaining_counts.get(node[0]):
            remaining_counts[node[0]] -= 1
        else:
            yield node


def _unpack_sections(tree: MerkleTree) -> tuple[list[tuple[bytes, list]], int]:
    """Return each section's hash with its paragraphs as ``(hash, start, end)``, and the text length plus 1."""
    leaves, offset = [], 0
    for digest, length in struct.iter_unpack(_NODE_FORMAT, tree.paragraphs):
        leaves.append((digest, offset, offset + length))
        offset += length + 1
    sections, leaf_idx = [], 0
    for digest, count in struct.iter_unpack(_NODE_FORMAT, tree.sections):
        sections.append((digest, leaves[leaf_idx : leaf_idx + count]))
        leaf_idx += count
    return sections, offset


def _leaves_to_spans(leaves: Iterable[tuple[bytes, int, int]]) -> list[tuple[int, int]]:
    spans = []
    for _, start, end in leaves:
        if spans and spans[-1][1] + 1 == start:
            start = spans.pop()[0]
        spans.append((start, end))
    return spans


def compare_trees(before: MerkleTree, after: MerkleTree) -> TextDiff:
    """Diff two trees top-down, comparing roots, then sections, then the paragraphs of unmatched sections.

    ``likeness`` is the fraction of both texts, including newlines, covered by shared paragraphs. Texts with
    the same paragraphs in a different order are not equal, but have a ``likeness`` of 1 and no spans.
    """
    if before.root == after.root:
        return TextDiff(True, 1.0, [], [])
    (old_sections, old_size), (new_sections, new_size) = _unpack_sections(
        before
    ), _unpack_sections(after)
    old_leaves = [
        leaf
        for _, leaves in _find_unmatched_nodes(old_sections, new_sections)
        for leaf in leaves
    ]
    new_leaves = [
        leaf
        for _, leaves in _find_unmatched_nodes(new_sections, old_sections)
        for leaf in leaves
    ]
    removed = _leaves_to_spans(_find_unmatched_nodes(old_leaves, new_leaves))
    added = _leaves_to_spans(_find_unmatched_nodes(new_leaves, old_leaves))
    changed_size = sum(end + 1 - start for start, end in removed + added)
    return TextDiff(False, 1 - changed_size / (old_size + new_size), removed, added)


def merkle_tree(text: Column) -> Column:
    """Return a text's tree as a struct with the fields of ``MerkleTree``. Null is treated as empty text."""

    def build_trees(texts: pa.Array) -> pa.Array:
        return pa.array(
            [build_tree(value or "") for value in texts.to_pylist()], _TREE_TYPE
        )

    return make_text_udf(
        build_trees, "root string, sections binary, paragraphs binary"
    )(text)


def _trees_from_arrow(trees: pa.StructArray) -> Sequence[MerkleTree]:
    rows = zip(*(field.to_pylist() for field in trees.flatten()))
    return [MerkleTree(*row) if row[0] else build_tree("") for row in rows]


def tree_difference(before: Column, after: Column) -> Column:
    """Return the result of ``compare_trees`` as a struct. A null tree is treated as empty text."""

    def diff_trees(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        return pa.array(
            [
                *map(
                    compare_trees,
                    _trees_from_arrow(old_trees),
                    _trees_from_arrow(new_trees),
                )
            ],
            _DIFF_TYPE,
        )

    spans = "array<struct<start: long, end: long>>"
    return arrow_udf(
        diff_trees, f"equal boolean, likeness double, removed {spans}, added {spans}"
    )(before, after)


def with_fingerprints(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Add each full text's Merkle ``tree`` and its root hash as ``fingerprint``, without a shuffle.

    Fingerprints match if and only if the texts do, including whitespace and case. Null is treated as empty text.
    """
    return docs.withColumn("tree", merkle_tree(text_or_empty(text_column))).withColumn(
        "fingerprint", col("tree.root")
    )


def with_differences(pairs: DataFrame, before: str, after: str) -> DataFrame:
    """Diff two tree columns and add ``equal``, ``likeness``, ``removed`` and ``added``."""
    return with_struct_fields(pairs, tree_difference(col(before), col(after)))
