"""Batch byte-pair encoding using a depth-first traversal of a word trie.

Dropping the last token of an encoding leaves the encoding of a prefix, so storing one token per prefix describes the
encodings of all prefixes. That token is the only one ending there that is compatible with the last token of the
preceding prefix (van Antwerpen and Neubeck, 2024). Words with a common prefix share these states.
"""

from collections.abc import Iterable, Iterator, Sequence

# Maps the next symbol to (a word in the edge's subtree, prefix length at the end of the edge, child node or None).
Node = dict[str, tuple[str, int, "Node | None"]]


class MergeTable:
    """A BPE model over strings of symbols. Token ids are assigned to the alphabet first, then in merge order."""

    def __init__(
        self, alphabet: Sequence[str], merges: Iterable[tuple[str, str]]
    ) -> None:
        self.spellings = list(alphabet)
        self._parts: list[tuple[int, int] | None] = [None] * len(alphabet)
        self._merged: dict[tuple[int, int], int] = {}
        vocab = {symbol: token_id for token_id, symbol in enumerate(alphabet)}
        # A token can appear in an encoding only if its own string encodes to that single token.
        self._reachable = dict(vocab)
        for token_id, (left, right) in enumerate(merges, len(alphabet)):
            if left not in vocab or right not in vocab or left + right in vocab:
                raise ValueError(
                    f"the merge of {left!r} and {right!r} must join earlier tokens into a new one"
                )
            pair = vocab[left], vocab[right]
            if (
                left in self._reachable
                and right in self._reachable
                and self._stay_apart(*pair)
            ):
                self._reachable[left + right] = token_id
            vocab[left + right] = self._merged[pair] = token_id
            self.spellings.append(left + right)
            self._parts.append(pair)

    def encode(self, words: set[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its token ids, in time linear in the size of the word trie."""
        lookup_token = self._reachable.get
        compatibility_cache = {}
        vocab_size = len(self.spellings)
        last_tokens = [-1]
        stack = [(0, edge) for edge in _build_trie(words).values()]
        while stack:
            depth, (word, end, node) = stack.pop()
            del last_tokens[depth + 1 :]
            for stop in range(depth + 1, end + 1):
                for start in range(stop - 1, 0, -1):
                    if (token_id := lookup_token(word[start:stop])) is not None:
                        pair_key = last_tokens[start] * vocab_size + token_id
                        if (is_compatible := compatibility_cache.get(pair_key)) is None:
                            is_compatible = compatibility_cache[pair_key] = (
                                self._stay_apart(last_tokens[start], token_id)
                            )
                        if is_compatible:
                            break
                else:
                    token_id = self._reachable[word[:stop]]
                last_tokens.append(token_id)
            if node is None:
                yield word, self._read_back(last_tokens)
            else:
                stack += [(end, edge) for edge in node.values()]

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        tokens, stop = [], len(last_tokens) - 1
        while stop:
            tokens.append(last_tokens[stop])
            stop -= len(self.spellings[tokens[-1]])
        return tokens[::-1]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no merge crosses the boundary between two tokens by undoing their merges in reverse order."""
        limit = len(self.spellings)
        while self._merged.get((left, right), limit) >= limit:
            if (parts := self._parts[max(left, right)]) is None:
                return True
            if left > right:
                limit, left = left, parts[1]
            else:
                # When two merges have the same rank, the leftmost is applied first.
                limit, right = right + 1, parts[0]
        return False


def _build_trie(words: set[str]) -> Node:
    """Build a radix trie with words as leaves. Nodes exist only at branch points, so a very long word is one edge."""
    root: Node = {}
    for word in words:
        node, depth = root, 0
        while edge := node.get(word[depth : depth + 1]):
            edge_word, end, child = edge
            if child is None or word[depth:end] != edge_word[depth:end]:
                end = depth + 1
                while word[end : end + 1] == edge_word[end : end + 1]:
                    end += 1
                child = {edge_word[end : end + 1]: edge}
                node[word[depth]] = edge_word, end, child
            node, depth = child, end
        node[word[depth : depth + 1]] = word, len(word), None
    return root
