"""Merkle fingerprints: equal roots mean equal texts, and differing subtrees locate the edits.

A text is represented as a tree of sections, paragraphs and sentences, with one paragraph per line.
A section ends at an empty line, and also after about one in four paragraphs, selected by hash. The
boundaries are content-defined, so an insertion changes only the subtree that contains it. All logic
uses row-level built-in expressions, so there is no shuffle and no key skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    lpad,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tallyhouse.llm.arrays import let, split_runs, total

# The delimiter is one character, as for paragraphs, so the ordered leaves determine the text.
_SENTENCE_BREAK_PATTERN = " (?<=[.!?] )"
_HASH_DIGITS, _PLACE_DIGITS = 64, 10


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the root hash as ``fingerprint``, and the ``tree`` of each row's ``text``.

    Null text is treated as empty, and long texts are not truncated. Null ids and duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    trees = docs.select("doc_id", build_merkle_tree(col("text")).alias("tree"))
    return trees.select("doc_id", col("tree.root").alias("fingerprint"), "tree")


def build_merkle_tree(text: Column) -> Column:
    """Build a Merkle tree as a struct of ``root``, ``n_chars`` and ``sections``.

    Each section lists its ``paragraphs``. A paragraph has a ``hash``, a zero-based ``line``,
    ``n_chars`` and ``sentences``, which are split at a space that follows a full stop, question
    mark or exclamation mark. Null text is treated as empty.
    """
    text = coalesce(text, lit(""))

    def build_paragraph(content: Column, line_index: Column) -> Column:
        def build_leaf(sentence: Column, sentence_index: Column) -> Column:
            return struct(
                _hash_node("sentence", sentence).alias("hash"),
                struct(
                    line_index.alias("line"), sentence_index.alias("sentence")
                ).alias("place"),
                length(sentence).alias("n_chars"),
            )

        def build_parent(leaves: Column) -> Column:
            return struct(
                _hash_node("paragraph", leaves["hash"]).alias("hash"),
                line_index.alias("line"),
                length(content).alias("n_chars"),
                leaves.alias("sentences"),
            )

        return let(
            transform(split(content, _SENTENCE_BREAK_PATTERN), build_leaf), build_parent
        )

    def is_section_end(paragraph: Column, _: Column) -> Column:
        return (paragraph["n_chars"] == 0) | (paragraph["hash"] < "4")

    def build_section(paragraphs: Column) -> Column:
        digest = _hash_node("section", paragraphs["hash"])
        return struct(digest.alias("hash"), paragraphs.alias("paragraphs"))

    def build_root(sections: Column) -> Column:
        return struct(
            _hash_node("document", sections["hash"]).alias("root"),
            length(text).cast("long").alias("n_chars"),
            sections.alias("sections"),
        )

    paragraphs = transform(split(text, "\n"), build_paragraph)
    return let(
        transform(split_runs(paragraphs, is_section_end), build_section), build_root
    )


def compare_trees(old: Column, new: Column) -> Column:
    """Diff two Merkle trees, returning their similarity and the removed and added content.

    ``removed_lines`` and ``added_lines`` hold the line numbers of unmatched paragraphs, and
    ``removed_sentences`` and ``added_sentences`` hold the ``line`` and ``sentence`` of the edits in
    them. Only unmatched subtrees are traversed, and duplicates are matched one-to-one. ``likeness``
    is the fraction of both texts, including delimiters, covered by matched sentences: 1 for
    identical or reordered texts, and 0 if they have no sentence in common.
    """

    def diff_children(parents: Column, level: str) -> Column:
        """Return, for each side, the children of ``parents`` with no match on the other side."""
        children = let(
            parents, lambda sides: array(*(flatten(sides[i][level]) for i in (0, 1)))
        )
        return let(children, _find_unmatched_nodes)

    def build_summary(paragraphs: Column, sentences: Column) -> Column:
        changed_chars = total(
            transform(flatten(sentences), lambda leaf: leaf["n_chars"] + 1)
        )
        return struct(
            (1 - changed_chars / (old["n_chars"] + new["n_chars"] + 2)).alias(
                "likeness"
            ),
            paragraphs[0]["line"].alias("removed_lines"),
            paragraphs[1]["line"].alias("added_lines"),
            sentences[0]["place"].alias("removed_sentences"),
            sentences[1]["place"].alias("added_sentences"),
        )

    def build_diff(paragraphs: Column) -> Column:
        return let(
            diff_children(paragraphs, "sentences"),
            lambda sentences: build_summary(paragraphs, sentences),
        )

    roots = (
        F.filter(array(tree), lambda _: old["root"] != new["root"])
        for tree in (old, new)
    )
    return let(
        diff_children(diff_children(array(*roots), "sections"), "paragraphs"),
        build_diff,
    )


def _hash_node(level: str, content: Column) -> Column:
    """Hash content with a level prefix, so that text cannot collide with an internal node."""
    return sha2(concat_ws(" ", lit(level), content), 256)


def _find_unmatched_nodes(sides: Column) -> Column:
    """Match two node arrays one-to-one by hash and return the unmatched nodes in document order.

    A single sort groups equal hashes. It uses string keys, which sort much faster than structs.
    """
    old, new = sides[0], sides[1]

    def is_old(index: Column) -> Column:
        return index < size(old)

    def build_sort_key(digest: Column, index: Column) -> Column:
        return concat(digest, lpad(index.cast("string"), _PLACE_DIGITS, "0"))

    def extract_index(sort_key: Column) -> Column:
        return substring(sort_key, _HASH_DIGITS + 1, _PLACE_DIGITS).cast("int")

    def get_unmatched_indices(hash_group: Column) -> Column:
        def slice_unmatched(n_old: Column) -> Column:
            n_new = size(hash_group) - n_old
            offset = when(n_old > n_new, n_new).otherwise(2 * n_old)
            return F.slice(hash_group, offset + 1, F.abs(n_old - n_new))

        unmatched = let(size(F.filter(hash_group, is_old)), slice_unmatched)
        return when(size(hash_group) > 1, unmatched).otherwise(hash_group)

    def remove_matched_nodes(nodes: Column) -> Column:
        def hashes_differ(prev_index: Column, index: Column) -> Column:
            return nodes[prev_index]["hash"] != nodes[index]["hash"]

        def split_by_side(indices: Column) -> Column:
            side_indices = F.filter(indices, is_old), F.filter(
                indices, lambda index: ~is_old(index)
            )
            return array(
                *(transform(side, lambda index: nodes[index]) for side in side_indices)
            )

        indices = transform(
            sort_array(transform(nodes["hash"], build_sort_key)), extract_index
        )
        unmatched = flatten(
            transform(split_runs(indices, hashes_differ), get_unmatched_indices)
        )
        return let(sort_array(unmatched), split_by_side)

    has_matches = arrays_overlap(old["hash"], new["hash"])
    return when(has_matches, let(concat(old, new), remove_matched_nodes)).otherwise(
        sides
    )
