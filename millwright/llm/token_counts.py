"""Token counts that follow edits without encoding a text again.

Each document keeps a segment tree. A leaf covers LEAF consecutive pre-tokens (the strings that the tokenizer encodes one by
one) and holds their characters and tokens; inner nodes hold sums. An edit reads the text again from the leaf CONTEXT
characters before it up to the first old leaf border after it where pre-tokens fall into step again. Only those leaves
change, with the sums above them.

Edits of a document carry offsets into its text before any edit. They are applied from the last to the first; where two
overlap, the earlier one ends where the later one starts. Offsets outside the text are moved to its ends. Null text counts
as empty, and a null replacement deletes. Repeated rows give repeated results. Texts are read whole, however long. An empty table
gives an empty result. Columns other than doc_id, text and edits are ignored.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

LEAF = 64
CONTEXT = 4
KNOWN = 500_000
# The split pattern published with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class PreTokenCounter:
    """Number of tokens per pre-token, kept for its next use."""

    def __init__(self, rank_file: str):
        import regex
        import tiktoken

        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(PATTERN)
        self.known: dict[str, int] = {}

    def counts(self, parts: list[str]) -> list[int]:
        if len(self.known) > KNOWN:
            self.known.clear()
        for part in set(parts).difference(self.known):
            self.known[part] = len(self.encoding.encode_ordinary(part))
        return list(map(self.known.__getitem__, parts))


class TokenTree:
    """The segment tree of one text."""

    def __init__(self, text: str, counter: PreTokenCounter):
        self.text, self.counter, self.encoded = text, counter, 0
        parts = counter.pattern.findall(text)
        counts = counter.counts(parts)
        leaves = range(0, len(parts), LEAF)
        self.width = 1 << max(len(leaves) - 1, 0).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        for leaf, at in enumerate(leaves, self.width):
            self.chars[leaf] = sum(map(len, parts[at:at + LEAF]))
            self.tokens[leaf] = sum(counts[at:at + LEAF])
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def _leaf_at(self, place: int) -> tuple[int, int]:
        """The leaf that covers a character, and the leaf's first character."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += self.chars[node]
                node += 1
        return node, start

    def replace(self, start: int, end: int, new: str) -> None:
        """Replace text[start:end] and bring the counts up to date."""
        first, begin = self._leaf_at(max(start - CONTEXT, 0))
        last, border = first, begin + self.chars[first]
        shift = len(new) - (end - start)
        self.text = self.text[:start] + new + self.text[end:]
        parts: list[str] = []
        at = begin
        for match in self.counter.pattern.finditer(self.text, begin):
            while last < 2 * self.width - 1 and (border < end or border + shift < at):
                last += 1
                border += self.chars[last]
            if border >= end and at == border + shift and at >= start + len(new):
                break
            parts.append(match.group())
            at = match.end()
        else:
            last = 2 * self.width - 1  # in step only at the end of the text
        self.encoded += at - begin
        for leaf in range(first, last + 1):
            self.chars[leaf] = self.tokens[leaf] = 0
        self.chars[first], self.tokens[first] = at - begin, sum(self.counter.counts(parts))
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._sum(node)
            low, high = low // 2, high // 2


def count_edited(docs: DataFrame, rank_file: str) -> DataFrame:
    """Token counts before and after the edits of every row of `docs`.

    `docs` needs doc_id, text and edits, an array of (start, end, replacement). Returned are doc_id, n_tokens_before, n_edits,
    n_tokens, chars_encoded (read again for the edits) and edited_text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PreTokenCounter(rank_file)
        for batch in batches:
            rows = []
            for text, edits in zip(batch.column("text").to_pylist(), batch.column("edits").to_pylist()):
                tree = TokenTree(text or "", counter)
                before, limit = tree.total, len(tree.text)
                known = [e for e in edits or [] if e and e["start"] is not None and e["end"] is not None]
                for edit in sorted(known, key=lambda e: (e["start"], e["end"]), reverse=True):
                    start = min(max(edit["start"], 0), limit)
                    tree.replace(start, max(min(edit["end"], limit), start), edit["replacement"] or "")
                    limit = start
                rows.append((before, len(known), tree.total, tree.encoded, tree.text))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.string()]
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                  ["doc_id", "n_tokens_before", "n_edits", "n_tokens", "chars_encoded", "edited_text"])

    return docs.select("doc_id", "text", "edits").mapInArrow(
        count, f"doc_id {kind}, n_tokens_before long, n_edits long, n_tokens long, chars_encoded long, edited_text string")
