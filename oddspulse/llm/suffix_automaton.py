"""A word-level suffix automaton over a set of passages (Blumer et al., 1985)."""

from bisect import bisect_left
from collections.abc import Iterator, Mapping

# The position of a passage in the corpus. Positions sort in corpus order.
CorpusPosition = tuple[int, ...]


class SuffixAutomaton:
    """Recognises every contiguous word sequence in its passages and tracks its first occurrence.

    Passages are concatenated in corpus order with a separator between them. Each state represents the
    sequences that share a set of end positions, and `first_end` stores the smallest of those positions.
    """

    def __init__(self, passages: Mapping[CorpusPosition, bytes]):
        self.places = sorted(passages)
        self.offsets = [0]
        words = []
        for place in self.places:
            words += [*passages[place].split(), None]
            self.offsets.append(len(words))
        self.edges = [{}]
        self.link = [-1]
        self.longest = [0]
        self.first_end = [-1]
        self._read(words)

    def _read(self, words: list[bytes | None]) -> None:
        edges = self.edges
        suffix_link = self.link
        max_length = self.longest
        first_end = self.first_end
        last = 0
        for position, word in enumerate(words):
            state, last = last, len(edges)
            edges.append({})
            suffix_link.append(0)
            max_length.append(position + 1)
            first_end.append(position)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = edges[state][word]
            if max_length[target] == max_length[state] + 1:
                suffix_link[last] = target
                continue
            clone = len(edges)
            edges.append(edges[target].copy())
            suffix_link.append(suffix_link[target])
            max_length.append(max_length[state] + 1)
            first_end.append(first_end[target])
            suffix_link[target] = suffix_link[last] = clone
            while state >= 0 and edges[state][word] == target:
                edges[state][word] = clone
                state = suffix_link[state]

    def matching_statistics(self, place: CorpusPosition, text: bytes) -> Iterator[int]:
        """For each word of the passage at `place`, yield the length of the longest previously seen sequence ending there."""
        edges = self.edges
        suffix_link = self.link
        max_length = self.longest
        first_end = self.first_end
        index = bisect_left(self.places, place)
        end_limit = self.offsets[index]
        # A passage that is part of the automaton may also match its own earlier words.
        limit_step = int(self.places[index : index + 1] == [place])
        state = match_length = 0
        for word in text.split():
            while True:
                target = edges[state].get(word)
                if target is not None and first_end[target] < end_limit:
                    state, match_length = target, match_length + 1
                    break
                if not state:
                    break
                state = suffix_link[state]
                match_length = max_length[state]
            end_limit += limit_step
            yield match_length

    def repeated_spans(
        self, place: CorpusPosition, text: bytes, min_words: int
    ) -> list[list[int]]:
        """Return the maximal word spans [first, end) covered by earlier matches of at least `min_words` words."""
        spans = []
        for end, match_length in enumerate(self.matching_statistics(place, text), 1):
            if match_length < min_words:
                continue
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
        return spans
