"""Linear-time WordPiece token counting with a longest-match automaton (Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from cubemill.llm.corpus import to_keyed_bytes
from cubemill.llm.tasks import WordCache, split_batches

_WORD_START, _INSIDE_WORD = 0, 1
_CONTINUATION_MARK = "##"
_WORD_START_MARK = "\u2581"


class PieceAutomaton:
    """Counts a word's pieces under greedy longest-match-first, without materializing them.

    The vocabulary is stored as a trie with two roots, one for word-initial pieces and one for
    continuation pieces. When the next character has no transition, pieces are popped from the front
    of the matched prefix. Each node stores the pop count and a failure link to the node for the
    remaining suffix, so no backtracking is needed.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ):
        self._children: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(_WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        self._link_failures(terminal_nodes)

    @classmethod
    def from_word_pieces(cls, path: str) -> "PieceAutomaton":
        """Load a WordPiece vocabulary with one piece per line and ``##`` marking continuations."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        return cls(
            (piece for piece in pieces if not piece.startswith(_CONTINUATION_MARK)),
            (piece[2:] for piece in pieces if piece.startswith(_CONTINUATION_MARK)),
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> "PieceAutomaton":
        """Load a SentencePiece model's vocabulary. Single-character pieces may also start words."""
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(i)
            for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        initial = [piece[1:] for piece in pieces if piece.startswith(_WORD_START_MARK)]
        continuations = [
            piece for piece in pieces if not piece.startswith(_WORD_START_MARK)
        ]
        return cls(
            [*initial, *(piece for piece in continuations if len(piece) == 1)],
            continuations,
        )

    def count(self, word: str) -> int:
        """Return the number of pieces, or 0 if greedy matching cannot tokenize the word."""
        children = self._children
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = _WORD_START, 0
        for character in word:
            while (next_node := children[node].get(character)) is None:
                n_pieces += pop_counts[node]
                if (node := failure_links[node]) is None:
                    return 0
            node = next_node
        while node != _INSIDE_WORD:
            n_pieces += pop_counts[node]
            if (node := failure_links[node]) is None:
                return 0
        return n_pieces

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            if character not in self._children[node]:
                self._children[node][character] = len(self._children)
                self._children.append({})
            node = self._children[node][character]
        return node

    def _link_failures(self, terminal_nodes: set[int]) -> None:
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._failure[node], self._popped[node] = _INSIDE_WORD, 1
                    continue
                fallback = self._failure[parent]
                n_popped = self._popped[parent]
                while (
                    fallback is not None and character not in self._children[fallback]
                ):
                    fallback, n_popped = (
                        self._failure[fallback],
                        n_popped + self._popped[fallback],
                    )
                if fallback is not None:
                    self._failure[node] = self._children[fallback][character]
                    self._popped[node] = n_popped


def count_tokens(documents: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown`` per row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized
    counts as one unknown token. Null and empty texts have zero counts, and duplicate rows are
    counted separately. The automaton is broadcast; its size depends only on the vocabulary.
    """
    names = ["doc_id", "n_words", "n_tokens", "n_unknown"]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = WordCache(lambda word: automaton.count(word.decode(errors="replace")))
        for batch in split_batches(batches, "text"):
            totals = []
            for text in batch["text"].to_pylist():
                counts = list(map(cache.__getitem__, text.split()))
                n_unknown = counts.count(0)
                totals.append((len(counts), sum(counts) + n_unknown, n_unknown))
            columns = [batch["key"].field("doc_id"), *map(pa.array, zip(*totals))]
            yield pa.record_batch(columns, names)

    return to_keyed_bytes(documents).mapInArrow(
        count_partition, ", ".join(f"{name} bigint" for name in names)
    )
