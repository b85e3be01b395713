"""Tests that PieceAutomaton token counts match greedy longest-match-first tokenization."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from cubemill.llm.token_counts import PieceAutomaton, count_tokens
from tests.llm.made_up import documents, make_edge_case_rows, tokenizer_file, words

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=14)


def greedy_count(word, initial, continuation):
    n_pieces = 0
    while word:
        matches = list(filter(word.startswith, continuation if n_pieces else initial))
        if not matches:
            return 0
        word = word[max(map(len, matches)) :]
        n_pieces = n_pieces + 1
    return n_pieces


@settings(max_examples=600, deadline=None, database=None)
@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=14), max_size=8))
def test_automaton_matches_greedy_count_for_any_vocabulary(
    initial, continuation, samples
):
    initial, continuation = initial | {"a"}, continuation | {"a", "b"}
    automaton = PieceAutomaton(initial, continuation)
    for word in [
        *samples,
        *(head + tail[:-1] + "a" for head in initial for tail in continuation),
    ]:
        assert automaton.count(word) == greedy_count(word, initial, continuation)


def test_token_counts_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = [*words("vocabulary", 900), *"abdeiklmnoprstuvwxyzéö"]
    vocabulary = list(
        dict.fromkeys(["[UNK]", *pieces, *(f"##{piece}" for piece in pieces[300:])])
    )
    (tmp_path / "vocab.txt").write_text("\n".join(vocabulary) + "\n", encoding="utf-8")
    piece_to_id = {piece: i for i, piece in enumerate(vocabulary)}
    model = WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)

    def get_expected_counts(doc_id, text):
        doc_words = [word.decode() for word in (text or "").encode().split()]
        token_ids = [token.id for word in doc_words for token in model.tokenize(word)]
        return doc_id, len(doc_words), len(token_ids), token_ids.count(0)

    rows = [*make_edge_case_rows(), (1, "bade" * 200)]
    automaton = PieceAutomaton.from_word_pieces(str(tmp_path / "vocab.txt"))
    actual = count_tokens(documents(spark, rows), automaton).collect()
    assert Counter(map(tuple, actual)) == Counter(
        get_expected_counts(*row[:2]) for row in rows
    )
    assert count_tokens(documents(spark, []), automaton).count() == 0


def test_handles_sentencepiece_vocabulary_and_very_long_word():
    automaton = PieceAutomaton.from_sentencepiece(tokenizer_file("piece_bpe_32k.model"))
    assert [automaton.count(word) for word in ("the", "the,", "\U000e0001")] == [
        1,
        2,
        0,
    ]
    assert PieceAutomaton(["a"], ["a", "a" * 999 + "b"]).count("a" * 10**6) == 10**6
