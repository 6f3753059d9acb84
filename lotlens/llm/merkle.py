"""Merkle tree document fingerprints: equal roots mean equal texts, and differing subtrees locate the edits.

A document is split into sections, sections into paragraphs, and paragraphs into sentences, which are the leaves.
Sections end at blank lines, before headings, and at content-defined boundaries based on the paragraph digest, so an
insertion changes only the subtree that contains it.
"""

import re
import struct
from collections import Counter
from collections.abc import Iterator, Mapping
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from lotlens.llm.frames import unpack_row_struct, with_struct_fields
from lotlens.llm.tasks import map_texts

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+(?:\r?\n)*|\n+")
_SENTENCE_PATTERN = re.compile(r"[^.!?]+[.!?]*\s*|[.!?]+\s*")
_MEAN_SECTION_PARAGRAPHS = 4

# Nodes are serialized in preorder as (digest, text length in code points, size of descendants in bytes).
_DIGEST_BYTES = 16
_NODE_FORMAT = f"<{_DIGEST_BYTES}sII"
_NODE_BYTES = struct.calcsize(_NODE_FORMAT)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_DIFF_SCHEMA = f"likeness double, removed {_SPANS_TYPE}, added {_SPANS_TYPE}"


def _encode_leaf(sentence: str) -> bytes:
    return struct.pack(
        _NODE_FORMAT,
        blake2b(sentence.encode(), digest_size=_DIGEST_BYTES).digest(),
        len(sentence),
        0,
    )


def _encode_branch(level: bytes, children: list[bytes], length: int) -> bytes:
    """Serialize a branch and its ``children``. ``level`` provides domain separation between branch and leaf hashes."""
    digests = b"".join([child[:_DIGEST_BYTES] for child in children])
    descendants = b"".join(children)
    digest = blake2b(digests, digest_size=_DIGEST_BYTES, person=level).digest()
    return struct.pack(_NODE_FORMAT, digest, length, len(descendants)) + descendants


def build_tree(text: str) -> bytes:
    """Build the serialized Merkle tree of a text. The result starts with the root digest."""
    sections, paragraphs, section_start = [], [], 0
    for match in _PARAGRAPH_PATTERN.finditer(text):
        paragraph, end = match[0], match.end()
        paragraphs.append(
            _encode_branch(
                b"paragraph",
                [
                    _encode_leaf(sentence)
                    for sentence in _SENTENCE_PATTERN.findall(paragraph)
                ],
                len(paragraph),
            )
        )
        is_boundary = (
            paragraph.endswith(("\n\n", "\n\r\n"))
            or text.startswith("#", end)
            or end == len(text)
        )
        if is_boundary or paragraphs[-1][0] % _MEAN_SECTION_PARAGRAPHS == 0:
            sections.append(_encode_branch(b"section", paragraphs, end - section_start))
            paragraphs, section_start = [], end
    return _encode_branch(b"document", sections, len(text))


# (digest, start code point, length in code points, descendants' start byte, descendants' end byte)
_NodeRef = tuple[bytes, int, int, int, int]


def _iter_siblings(
    tree: bytes, offset: int, end_offset: int, text_start: int
) -> Iterator[_NodeRef]:
    """Yield the sibling nodes in a byte range. The first node begins at code point ``text_start``."""
    while offset < end_offset:
        digest, length, descendant_bytes = struct.unpack_from(
            _NODE_FORMAT, tree, offset
        )
        offset += _NODE_BYTES + descendant_bytes
        yield digest, text_start, length, offset - descendant_bytes, offset
        text_start += length


def _get_children(tree: bytes, nodes: list[_NodeRef]) -> list[_NodeRef]:
    return [
        child
        for _, text_start, _, offset, end in nodes
        for child in _iter_siblings(tree, offset, end, text_start)
    ]


def _find_unmatched_nodes(
    nodes: list[_NodeRef], other_nodes: list[_NodeRef]
) -> list[_NodeRef]:
    """Return the multiset difference of ``nodes`` and ``other_nodes``, comparing by digest."""
    digest_counts = Counter(other[0] for other in other_nodes)
    unmatched = []
    for node in nodes:
        if digest_counts.get(node[0]):
            digest_counts[node[0]] -= 1
        else:
            unmatched.append(node)
    return unmatched


def _merge_leaf_spans(leaves: list[_NodeRef]) -> list[tuple[int, int]]:
    spans = []
    for _, start, length, _, _ in leaves:
        span_start = spans.pop()[0] if spans and spans[-1][1] == start else start
        spans.append((span_start, start + length))
    return spans


def diff_trees(
    old: bytes, new: bytes
) -> tuple[float, list[tuple[int, int]], list[tuple[int, int]]]:
    """Return the similarity of two trees, the spans removed from the old text, and the spans added to the new one.

    Only differing subtrees are traversed. Similarity is the fraction of both texts' code points in matching subtrees,
    regardless of position: 1 for equal texts, including two empty ones, and 0 if no sentence is shared.
    """
    old_nodes = list(_iter_siblings(old, 0, len(old), 0))
    new_nodes = list(_iter_siblings(new, 0, len(new), 0))
    total_length = old_nodes[0][2] + new_nodes[0][2]
    for _ in ("document", "section", "paragraph"):
        old_nodes, new_nodes = _get_children(
            old, _find_unmatched_nodes(old_nodes, new_nodes)
        ), _get_children(new, _find_unmatched_nodes(new_nodes, old_nodes))
    removed = _merge_leaf_spans(_find_unmatched_nodes(old_nodes, new_nodes))
    added = _merge_leaf_spans(_find_unmatched_nodes(new_nodes, old_nodes))
    return (
        1 - sum(end - start for start, end in removed + added) / max(total_length, 1),
        removed,
        added,
    )


def merkle_tree(text: Column | str) -> Column:
    """Return a struct column of ``fingerprint`` (the hex root digest) and ``tree``. Null text is treated as empty."""

    def build_trees(texts: pa.Array) -> list[tuple[str, bytes]]:
        return [
            (tree[:_DIGEST_BYTES].hex(), tree)
            for tree in map(build_tree, texts.to_pylist())
        ]

    return map_texts(text, {"fingerprint": "string", "tree": "binary"}, build_trees)


def tree_difference(old: Column | str, new: Column | str) -> Column:
    """Diff two serialized trees into a struct of ``likeness``, ``removed`` and ``added``; null if either is null."""
    schema = StructType.fromDDL(_DIFF_SCHEMA)
    arrow_type = to_arrow_type(schema)

    def diff_batch(old_trees: pa.Array, new_trees: pa.Array) -> pa.Array:
        pairs = zip(old_trees.to_pylist(), new_trees.to_pylist())
        return pa.array(
            [diff_trees(*pair) if all(pair) else None for pair in pairs], arrow_type
        )

    return F.arrow_udf(diff_batch, schema)(old, new)


def fingerprint_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``fingerprint`` and ``tree`` columns, without a shuffle.

    Texts are hashed in full regardless of length, and null is treated as empty. Other columns pass through unchanged,
    including nulls. Duplicate rows are preserved, and empty input produces empty output.
    """
    return with_struct_fields(docs, merkle_tree(text_col))


def compare_versions(
    docs: DataFrame, versions: Mapping[str, str], text_col: str = "text"
) -> DataFrame:
    """Fingerprint each row's text and compare it with other versions in the same row.

    ``versions`` maps each version name to its text column. Adds ``fingerprint`` and, for each name,
    ``<name>_fingerprint`` and the ``<name>_difference`` struct from :func:`tree_difference`. Nulls, duplicate rows and
    column name collisions are handled as in :func:`fingerprint_documents`.
    """
    trees = docs.select(
        F.struct("*").alias("row"),
        merkle_tree(text_col).alias("own"),
        *(
            merkle_tree(column).alias(f"version_{i}")
            for i, column in enumerate(versions.values())
        ),
    )
    new_columns = {"fingerprint": F.col("own.fingerprint")}
    for i, name in enumerate(versions):
        new_columns[f"{name}_fingerprint"] = F.col(f"version_{i}.fingerprint")
        new_columns[f"{name}_difference"] = tree_difference(
            "own.tree", f"version_{i}.tree"
        )
    return unpack_row_struct(trees.withColumns(new_columns), *new_columns)
