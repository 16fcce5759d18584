"""Fingerprint documents with Merkle trees: equal roots mean equal texts, and differing branches locate the edits.

The leaves are paragraphs, split on line feeds. Sections use content-defined chunking: a section ends after a blank
paragraph or one whose hash is below a threshold (one in eight on average), so an insertion leaves all other sections
unchanged. Each leaf also stores sentence hashes, used to measure how much of an edited paragraph is unchanged.
All operations are per-row column expressions, so no shuffle is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    flatten,
    get,
    least,
    length,
    lit,
    regexp_extract_all,
    sha2,
    shiftleft,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from wakeline.functions.columns import Operand, as_column, record
from wakeline.llm.expressions import let, pack_row, runs, unpack_row

REMOVED, ADDED = "removed", "added"

# A sentence ends at the first terminator after its 16th character. Text without one is split about every 128 characters.
SENTENCE_PATTERN = r"(?s).{1,16}+[^.!?。]{0,112}+[.!?。]? ?"
_SIZE_BITS = 8


def build_merkle_tree(text: Operand) -> Column:
    """Build a text's Merkle tree: its ``root``, ``size`` and ``sections``, each with a ``hash`` and ``paragraphs``.

    Each paragraph has a ``hash``, a zero-based ``number`` and a ``size`` (character count plus one for the line
    ending). Hashes are hex SHA-256, with the input prefixed by tree level so that a leaf cannot collide with an
    internal node. A paragraph's ``sentences`` cover its full text. Each is encoded as one long, a hash with the size
    in its lowest byte, and is not used to determine paragraph equality. Null is treated as empty text, which has one
    empty paragraph.
    """

    def encode_sentence(sentence: Column) -> Column:
        return shiftleft(xxhash64(sentence), _SIZE_BITS).bitwiseOR(length(sentence))

    def build_leaf(paragraph: Column, index: Column) -> Column:
        digest = sha2(concat(lit("paragraph:"), paragraph), 256)
        sentences = regexp_extract_all(
            concat(paragraph, lit(" ")), lit(SENTENCE_PATTERN), 0
        )
        return record(
            hash=digest,
            number=index,
            size=length(paragraph) + 1,
            sentences=transform(sentences, encode_sentence),
        )

    def hash_children(level: str, children: Column) -> Column:
        return sha2(concat_ws("", lit(f"{level}:"), children["hash"]), 256)

    def is_section_boundary(paragraph: Column, _: Column) -> Column:
        return (paragraph["size"] == 1) | (paragraph["hash"] < "2")

    full_text = coalesce(as_column(text), lit(""))
    leaf_groups = runs(
        transform(split(full_text, "\n"), build_leaf), is_section_boundary
    )
    sections = transform(
        leaf_groups,
        lambda leaves: record(hash=hash_children("section", leaves), paragraphs=leaves),
    )
    size = length(full_text).cast("bigint") + 1
    return let(
        sections,
        lambda nodes: record(
            root=hash_children("document", nodes), size=size, sections=nodes
        ),
    )


def diff_trees(old: Column, new: Column) -> Column:
    """Return the ``change`` (added or removed), ``number`` and ``size`` of each paragraph found in only one tree.

    Only differing branches are traversed. Identical paragraphs are matched one-to-one regardless of position, so an
    extra copy of a paragraph counts as an edit but a move does not. ``number`` is the paragraph's index in the tree
    that contains it.
    """
    return sort_array(
        transform(
            _diff_paragraphs(old, new),
            lambda leaf: leaf.dropFields("hash", "sentences"),
        )
    )


def tree_similarity(old: Column, new: Column) -> Column:
    """Return the fraction of content two texts share: 1 if identical, 0 if they have no sentence in common.

    Matched paragraphs count in full. In the remaining paragraphs, identical sentences are matched one-to-one, so a
    repeated sentence contributes the lower of its two occurrence counts.
    """

    def compute_edited_size(leaves: Column) -> Column:
        def get_sentences(change: str) -> Column:
            return flatten(
                F.filter(leaves, lambda leaf: leaf["change"] == change)["sentences"]
            )

        total_size = aggregate(
            leaves["size"], lit(0).cast("bigint"), lambda acc, size: acc + size
        )
        return total_size - 2 * _common_size(
            get_sentences(REMOVED), get_sentences(ADDED)
        )

    return 1 - let(_diff_paragraphs(old, new), compute_edited_size) / (
        old["size"] + new["size"]
    )


def fingerprint_documents(docs: DataFrame, *, text: str = "text") -> DataFrame:
    """Add each text's Merkle ``tree``, and its root hash as ``fingerprint``. Long texts are not truncated.

    Null is treated as empty text, duplicate rows get identical results, and empty input gives empty output. Input
    columns with the same name as an output column are replaced; all others are kept.
    """
    return unpack_row(
        pack_row(docs, tree=build_merkle_tree(text)),
        fingerprint="tree.root",
        tree="tree",
    )


def _diff_paragraphs(old: Column, new: Column) -> Column:
    def tag_sections(tree: Column, change: str) -> Column:
        return transform(
            tree["sections"],
            lambda node: record(
                hash=node["hash"], change=lit(change), paragraphs=node["paragraphs"]
            ),
        )

    def tag_paragraphs(section: Column) -> Column:
        def tag_leaf(leaf: Column) -> Column:
            fields = {name: leaf[name] for name in ("number", "size", "sentences")}
            return record(hash=leaf["hash"], change=section["change"], **fields)

        return transform(section["paragraphs"], tag_leaf)

    changed_sections = _unmatched_nodes(
        concat(tag_sections(old, REMOVED), tag_sections(new, ADDED))
    )
    changed_leaves = _unmatched_nodes(
        flatten(transform(changed_sections, tag_paragraphs))
    )
    return when(old["root"] != new["root"], changed_leaves).otherwise(array())


def _common_size(old: Column, new: Column) -> Column:
    """Return the total size of the sentences common to both arrays, matching each occurrence at most once.

    Sorts both arrays and runs a two-pointer merge, which takes one step per sentence even with many duplicates.
    """

    def sum_matching_sizes(old_sorted: Column, new_sorted: Column) -> Column:
        def advance(acc: Column, _: Column) -> Column:
            left = get(old_sorted, acc["old"])
            right = get(new_sorted, acc["new"])
            size = left.bitwiseAND((1 << _SIZE_BITS) - 1)
            return (
                when(
                    left < right,
                    record(old=acc["old"] + 1, new=acc["new"], size=acc["size"]),
                )
                .when(
                    left > right,
                    record(old=acc["old"], new=acc["new"] + 1, size=acc["size"]),
                )
                .when(
                    left == right,
                    record(
                        old=acc["old"] + 1, new=acc["new"] + 1, size=acc["size"] + size
                    ),
                )
                .otherwise(acc)
            )

        initial_state = record(old=lit(0), new=lit(0), size=lit(0).cast("bigint"))
        return aggregate(concat(old_sorted, new_sorted), initial_state, advance)["size"]

    return let(
        sort_array(old),
        lambda old_sorted: let(
            sort_array(new),
            lambda new_sorted: sum_matching_sizes(old_sorted, new_sorted),
        ),
    )


def _unmatched_nodes(nodes: Column) -> Column:
    """Return the nodes left after dropping pairs with the same ``hash`` and opposite ``change``.

    Equal hashes are grouped by sorting, which stays fast even for a text with a million paragraphs.
    """

    def drop_matched_pairs(group: Column) -> Column:
        num_added = F.size(F.filter(group, lambda node: node["change"] == ADDED))
        return let(
            least(num_added, F.size(group) - num_added),
            lambda n: F.slice(group, n + 1, F.size(group) - 2 * n),
        )

    hash_groups = runs(
        sort_array(nodes), lambda node, next_node: node["hash"] != next_node["hash"]
    )
    return flatten(transform(hash_groups, drop_matched_pairs))
