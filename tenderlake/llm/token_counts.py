"""Incremental token counting that avoids re-encoding whole documents after edits.

A byte-level BPE tokenizer splits text into pre-tokens and encodes each independently. A text is
therefore split into segments of a few dozen pre-tokens, indexed by two sum trees: character counts,
to locate the segment that an edit touches, and token counts, whose root is the total. The trees are
an ordinary column that can be stored alongside the text. Counting and editing need no shuffle.
"""

import base64
import math
import os
from collections.abc import Callable, Iterator, Sequence
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_type

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

SEGMENT_PRE_TOKENS = 32

# The pre-tokenization pattern for the GPT-2 family of vocabularies.
_PRE_TOKEN_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pattern has no lookbehind, and reads at most this many characters past the end of a match.
_LOOKAHEAD = 2

_MAX_CACHED_PRE_TOKENS = 400_000
_MAX_CACHED_LENGTH = 64

_SUMS_TYPE = pa.list_(pa.int32())
_TREE_TYPE = pa.struct(
    {"chars": _SUMS_TYPE, "tokens": _SUMS_TYPE, "text_hash": pa.binary()}
)
_EDIT_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "token_tree": _TREE_TYPE, "reencoded_chars": pa.int64()}
)


class TokenCounter(dict):
    """A lazily populated cache of token counts, keyed by pre-token."""

    def __init__(self, rank_file: bytes):
        pairs = map(bytes.split, rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._encoding = tiktoken.Encoding(
            "pre-tokens", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )

    def __missing__(self, pre_token: str) -> int:
        count = len(self._encoding.encode_ordinary(pre_token))
        if len(self) >= _MAX_CACHED_PRE_TOKENS:
            self.clear()
        if len(pre_token) <= _MAX_CACHED_LENGTH:
            self[pre_token] = count
        return count


class SumTree:
    """An array-backed segment tree: node 1 is the root, and node n sums nodes 2n and 2n + 1."""

    def __init__(self, nodes: list[int]):
        self.nodes = nodes
        self._width = len(nodes) // 2

    @classmethod
    def over(cls, leaves: list[int]) -> "SumTree":
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [0] * width + leaves + [0] * (width - len(leaves))
        for node in range(width - 1, 0, -1):
            nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
        return cls(nodes)

    @property
    def total(self) -> int:
        return self.nodes[1]

    @property
    def leaves(self) -> list[int]:
        """The leaf values without zero padding. Leaves in use are never zero."""
        return list(filter(None, self.nodes[self._width :]))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and exclusive prefix sum of the leaf at or nearest to `position`."""
        position = max(min(position, self.total - 1), 0)
        node = 1
        prefix_sum = 0
        while node < self._width:
            node *= 2
            if prefix_sum + self.nodes[node] <= position:
                prefix_sum = prefix_sum + self.nodes[node]
                node = node + 1
        return node - self._width, prefix_sum

    def replaced(self, first: int, stop: int, values: list[int]) -> "SumTree":
        """Replace leaves `first:stop` in place, or return a new tree if the leaf count changes."""
        if len(values) != stop - first:
            return self.over(self.leaves[:first] + values + self.leaves[stop:])
        for node, value in enumerate(values, self._width + first):
            delta = value - self.nodes[node]
            while node:
                self.nodes[node] += delta
                node //= 2
        return self


class CountedText:
    """A text segmented at pre-token boundaries, with sum trees of character and token counts."""

    def __init__(self, counter: TokenCounter, text: str, tree: dict | None = None):
        self._counter = counter
        self.encoded_chars = 0
        if tree and tree.get("text_hash") == xxhash.xxh3_64_digest(text.encode()):
            self.chars = SumTree(tree["chars"])
            self.tokens = SumTree(tree["tokens"])
            bounds = accumulate(self.chars.leaves, initial=0)
            self._segments = [text[start:end] for start, end in pairwise(bounds)]
        else:
            self.chars = SumTree.over([])
            self.tokens = SumTree.over([])
            self._segments = []
            self._replace(0, 0, _PRE_TOKEN_PATTERN.findall(text))

    @property
    def text(self) -> str:
        return "".join(self._segments)

    @property
    def tree(self) -> dict:
        text_hash = xxhash.xxh3_64_digest(self.text.encode())
        return {
            "chars": self.chars.nodes,
            "tokens": self.tokens.nodes,
            "text_hash": text_hash,
        }

    def edit(self, start: int, length: int, replacement: str) -> None:
        """Replace a character range and re-encode only the segments that may be affected."""
        start = min(max(start, 0), self.chars.total)
        end = start + max(length, 0)
        first, offset = self.chars.locate(start - _LOOKAHEAD)
        stop = min(self.chars.locate(end)[0] + 1, len(self._segments))
        region = "".join(self._segments[first:stop])
        region = region[: start - offset] + replacement + region[end - offset :]
        while (pre_tokens := self._split_before(region, stop)) is None:
            region = region + self._segments[stop]
            stop = stop + 1
        self._replace(first, stop, pre_tokens)

    def _split_before(self, region: str, next_index: int) -> list[str] | None:
        """Return the region's pre-tokens, or None if the last one extends into the next segment."""
        context = "".join(self._segments[next_index : next_index + _LOOKAHEAD])[
            :_LOOKAHEAD
        ]
        pre_tokens = _PRE_TOKEN_PATTERN.findall(region + context)
        excess_chars = len(context)
        while excess_chars > 0:
            excess_chars -= len(pre_tokens.pop())
        return None if excess_chars else pre_tokens

    def _replace(self, first: int, stop: int, pre_tokens: Sequence[str]) -> None:
        n_segments, total = stop - first, len(pre_tokens)
        if not n_segments <= total <= 2 * SEGMENT_PRE_TOKENS * n_segments:
            n_segments = math.ceil(total / SEGMENT_PRE_TOKENS)
        groups = [
            pre_tokens[total * i // n_segments : total * (i + 1) // n_segments]
            for i in range(n_segments)
        ]
        segments = list(map("".join, groups))
        char_counts = list(map(len, segments))
        token_counts = [sum(map(self._counter.__getitem__, group)) for group in groups]
        self._segments[first:stop] = segments
        self.chars = self.chars.replaced(first, stop, char_counts)
        self.tokens = self.tokens.replaced(first, stop, token_counts)
        self.encoded_chars += sum(char_counts)


def _build_token_tree(counter: TokenCounter, text: str | None) -> dict:
    return CountedText(counter, text or "").tree


def _edit_document(
    counter: TokenCounter, text: str | None, tree: dict | None, edits: list | None
) -> dict:
    counted_text = CountedText(counter, text or "", tree)
    edits = [edit for edit in edits or () if edit and edit["start"] is not None]
    for edit in edits:
        counted_text.edit(edit["start"], edit["length"] or 0, edit["replacement"] or "")
    text = counted_text.text if edits else text
    return {
        "text": text,
        "token_tree": counted_text.tree,
        "reencoded_chars": counted_text.encoded_chars,
    }


def _make_document_udf(
    docs: DataFrame,
    step: Callable[..., dict],
    return_type: pa.StructType,
    vocabulary: str | None,
) -> Callable[[Column], Column]:
    """Build a UDF over a struct column that calls `step` with a counter and the struct's fields."""
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    rank_file = docs.sparkSession.sparkContext.broadcast(path.read_bytes())

    @arrow_udf(from_arrow_type(return_type))
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = None
        for batch in batches:
            counter = TokenCounter(rank_file.value) if counter is None else counter
            yield pa.array(
                (step(counter, **row.as_py()) for row in batch),
                return_type,
                size=len(batch),
            )

    return count_tokens


def _with_token_total(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_tokens", col("token_tree.tokens")[1].cast("bigint"))


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `n_tokens` and the `token_tree` that `apply_edits` uses to update it incrementally.

    `vocabulary` is the path to a tiktoken rank file on the driver. It defaults to
    `DEFAULT_VOCABULARY` in TOKENIZER_DIR. Special tokens are treated as ordinary text. Null and
    empty texts have zero tokens, and invalid UTF-8 bytes count as U+FFFD. Rows are counted
    independently, regardless of id. See `tenderlake.llm` for other edge cases.
    """
    count_udf = _make_document_udf(docs, _build_token_tree, _TREE_TYPE, vocabulary)
    tree = count_udf(struct(make_valid_utf8("text").alias("text")))
    return _with_token_total(docs.withColumn("token_tree", tree))


def apply_edits(
    counted_docs: DataFrame, edits: Column, vocabulary: str | None = None
) -> DataFrame:
    """Edit each `text`, update its `token_tree` and `n_tokens`, and add `reencoded_chars`.

    `edits` is an array of structs, each replacing `length` code points at the zero-based offset
    `start` with `replacement`. Edits are applied sequentially and clamped to the current text.
    Edits with a null start are skipped. A null length is treated as 0 and a null replacement as
    empty. A null text is edited as an empty string, and stays null if there are no edits.

    The vocabulary must match the one used to build the trees. A text whose tree is null, or
    was built for a different text, is recounted from scratch.
    """
    edit_udf = _make_document_udf(
        counted_docs, _edit_document, _EDIT_RESULT_TYPE, vocabulary
    )
    text = make_valid_utf8("text").alias("text")
    tree = col("token_tree").alias("tree")
    edited_docs = counted_docs.withColumn(
        "token_tree", edit_udf(struct(text, tree, edits.alias("edits")))
    )
    result_columns = {name: col("token_tree")[name] for name in _EDIT_RESULT_TYPE.names}
    return _with_token_total(edited_docs.withColumns(result_columns))
