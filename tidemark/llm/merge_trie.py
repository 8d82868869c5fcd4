"""Batch byte-pair encoding (BPE) of words using a depth-first traversal of their trie.

Removing the last token from a BPE encoding leaves the encoding of the remaining prefix, so the only
state needed is the last token of each prefix. This is the unique token that ends at that position
and would not have been merged with the preceding token (Berglund and van der Merwe, 2023). Words
with a common prefix share this state, so the traversal computes it only once.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence

# Code point offset added to a word's last character when the vocabulary has an end-of-word marker,
# to distinguish it from the same character in other positions.
_WORD_END = 0x1000

_MAX_CACHED_PAIRS = 1 << 18


def _build_trie(words: Iterable[str]) -> dict:
    """Build a trie of nested dicts keyed by symbol.

    A single-word subtree is stored as the word itself, and the key "" marks the end of a word.
    """
    root: dict = {}
    for word in words:
        node, depth = root, 0
        while (
            child := node.setdefault(symbol := word[depth : depth + 1], word)
        ) != word:
            depth += 1
            if isinstance(child, str):
                child = node[symbol] = {child[depth : depth + 1]: child}
            node = child
    return root


def _traverse_depth_first(root: dict) -> Iterator[tuple[str, int]]:
    """Yield each word in the trie and the length of its common prefix with the previous word."""
    stack = [(0, child) for child in root.values()]
    common_prefix_len = 0
    while stack:
        depth, node = stack.pop()
        common_prefix_len = min(common_prefix_len, depth)
        if isinstance(node, str):
            yield node, common_prefix_len
            common_prefix_len = len(node)
        else:
            stack += [(depth + 1, child) for child in node.values()]


class MergeTable:
    """The ranked merge rules of a BPE vocabulary over an ``alphabet``."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        alphabet: Iterable[str],
        end_of_word_suffix: str = "",
    ):
        self._word_end = end_of_word_suffix
        self._size = max(vocabulary.values()) + 1
        self._ranks: dict[int, int] = {}
        self._made_at = [-1] * self._size
        self._parts = [(0, 0)] * self._size
        self._stay_apart: dict[int, bool] = {}

        token_texts = {}
        for char in alphabet:
            if char not in vocabulary or char + end_of_word_suffix not in vocabulary:
                raise ValueError(f"The vocabulary cannot spell {char!r}.")
            token_texts[vocabulary[char]] = char
            token_texts[vocabulary[char + end_of_word_suffix]] = self._symbols(char)
        unresolved_merges = []
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            if left not in token_texts or right not in token_texts:
                unresolved_merges.append((left, right))
            elif self._are_neighbours(left, right):
                token_texts[token] = token_texts[left] + token_texts[right]
                self._ranks[left * self._size + right] = self._made_at[token] = rank
                self._parts[token] = left, right
        if any(
            left in token_texts and right in token_texts
            for left, right in unresolved_merges
        ):
            raise ValueError("A merge is ranked before one that makes its parts.")
        self._tokens = {text: token for token, text in token_texts.items()}
        self._lengths = [len(token_texts.get(token, "")) for token in range(self._size)]

    def _symbols(self, word: str) -> str:
        return (
            word[:-1] + chr(ord(word[-1]) + _WORD_END)
            if self._word_end and word
            else word
        )

    def _are_neighbours(self, left: int, right: int) -> bool:
        """Return whether the two tokens' concatenated text encodes to exactly these two tokens.

        Undoes their merges in reverse rank order to check whether a merge across the token boundary
        would apply first.
        """
        rank_limit = math.inf
        while self._ranks.get(left * self._size + right, math.inf) >= rank_limit:
            if self._made_at[left] > self._made_at[right]:
                rank_limit = self._made_at[left]
                left = self._parts[left][1]
            elif self._made_at[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = self._made_at[right] + 1
                right = self._parts[right][0]
            else:
                return True
        return False

    def _extend(self, last_tokens: list[int], word: str) -> None:
        """Append the last token of each prefix of ``word`` not yet covered by ``last_tokens``."""
        tokens = self._tokens
        compatibility_cache = self._stay_apart
        vocab_size = self._size
        for end in range(len(last_tokens), len(word) + 1):
            for start in range(end - 1, -1, -1):
                token = tokens.get(word[start:end])
                if token is not None and start:
                    is_compatible = compatibility_cache.get(
                        pair_key := last_tokens[start] * vocab_size + token
                    )
                    if is_compatible is None:
                        is_compatible = compatibility_cache[pair_key] = (
                            self._are_neighbours(last_tokens[start], token)
                        )
                    if is_compatible:
                        break
            last_tokens.append(token)

    def encode(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Return a mapping from each distinct word to its token ids."""
        original_words = {self._symbols(word): word for word in words}
        encodings, last_tokens = {}, [0]
        for word, common_prefix_len in _traverse_depth_first(
            _build_trie(original_words)
        ):
            if len(self._stay_apart) > _MAX_CACHED_PAIRS:
                self._stay_apart.clear()
            del last_tokens[common_prefix_len + 1 :]
            self._extend(last_tokens, word)
            token_ids, end = [], len(word)
            while end:
                token_ids.append(last_tokens[end])
                end -= self._lengths[last_tokens[end]]
            encodings[original_words[word]] = token_ids[::-1]
        return encodings
