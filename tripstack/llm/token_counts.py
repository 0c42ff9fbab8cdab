"""Token counts under a unigram language model, with one forward pass per shared prefix.

A text's tokens are those of its most likely segmentation, pre-token by pre-token.  The
distinct pre-tokens of a batch form a trie: in sorted order, neighbours share their
longest common prefix.  The forward scores of a prefix are worked out once and stay
while the pre-tokens below it are visited; each end of a pre-token stores its count.

The vocabulary file ranks its tokens by frequency.  A token's probability follows
Zipf's law: it falls with one over its rank.
"""

from __future__ import annotations

import base64
import math
from functools import cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tripstack.llm import pretokens, scan

#: Distinct pre-tokens whose counts a task keeps; beyond it, the kept ones are forgotten.
KEPT_PIECES = 1_000_000


class UnigramCounts:
    """Number of tokens of pre-tokens in their most likely segmentation."""

    def __init__(self, vocabulary: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, vocabulary.splitlines()) if a}
        total = math.log(sum(1 / (r + 1) for r in ranks.values()))
        self.scores = {token: -math.log(rank + 1) - total for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self.known: dict[str, int] = {}

    def learn(self, pieces: set[str]) -> None:
        """Store the counts of all pieces, visiting them as a trie.

        Of equally likely segmentations the one with fewer tokens counts.
        """
        scores, longest = self.scores, self.longest
        before, best, count = b"", [0.0], [0]
        for piece in sorted(x.encode() for x in pieces):
            shared, most = 0, min(len(before), len(piece))
            while shared < most and before[shared] == piece[shared]:
                shared += 1
            del best[shared + 1 :], count[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                top, tokens = -math.inf, 0
                for start in range(max(0, end - longest), end):
                    score = scores.get(piece[start:end])
                    if score is not None:
                        score += best[start]
                        if score > top or score == top and count[start] < tokens:
                            top, tokens = score, count[start] + 1
                best.append(top)
                count.append(tokens)
            self.known[piece.decode()] = count[-1]
            before = piece

    def count(self, texts: list[list[str]]) -> list[int]:
        """Tokens of each text, given its pre-tokens."""
        new = set().union(*texts) - self.known.keys()
        if len(self.known) + len(new) > KEPT_PIECES:
            self.known.clear()
            new = set().union(*texts)
        self.learn(new)
        return [sum(map(self.known.__getitem__, x)) for x in texts]


@cache
def _counts(vocabulary: bytes) -> UnigramCounts:
    return UnigramCounts(vocabulary)


def count_tokens(text: Column, vocabulary: bytes) -> Column:
    """Struct of ``n_pretokens`` and ``n_tokens`` of a text; null and empty texts have none."""

    @F.arrow_udf("n_pretokens long, n_tokens long")
    def run(column: pa.Array) -> pa.Array:
        counts, n_pretokens, n_tokens = _counts(vocabulary), [], []
        for texts in scan.text_lists(column):
            split = pretokens.split(texts)
            n_pretokens += map(len, split)
            n_tokens += counts.count(split)
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (n_pretokens, n_tokens)], ["n_pretokens", "n_tokens"])

    return run(text)
