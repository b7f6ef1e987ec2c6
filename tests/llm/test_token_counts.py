"""Tests for token counts against a reference WordPiece tokenizer that materializes the tokens."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.compare import collect_tuples
from tests.llm.corpus import documents, with_edge_case_rows
from tillwatch.llm import jobs
from tillwatch.llm.token_counts import WORD, LongestMatchAutomaton, count_tokens
from tillwatch.llm.vocabularies import get_tokenizer_path, load_wordpiece_vocab

pieces = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=4)
)


def make_word_piece_model(vocabulary) -> WordPiece:
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    return WordPiece(token_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)


@settings(deadline=None, max_examples=500)
@given(
    st.sets(pieces, min_size=5),
    st.lists(st.text("ab", min_size=1, max_size=12), max_size=10),
)
def test_automaton_counts_match_greedy_tokenization(vocabulary, words):
    automaton = LongestMatchAutomaton(vocabulary)
    model = make_word_piece_model(vocabulary)
    for word in words:
        tokens = model.tokenize(word)
        assert automaton.count(word) == (len(tokens) if tokens[0].id else None)


def test_handles_edge_case_rows_and_empty_input(spark):
    vocabulary = [
        "un",
        "##able",
        "##a",
        "##ff",
        "long",
        "te",
        "##xt",
        "x",
        "##x",
        "##xxx",
        "!",
        "#",
    ]
    counts_df = count_tokens(
        documents(spark, with_edge_case_rows(["unaffable! unb ##a"]), "n_tokens"),
        vocabulary,
    )
    assert Counter(
        collect_tuples(counts_df.select("doc_id", "n_words", "n_tokens", "n_unknown"))
    ) == {
        (0, 6, 9, 2): 2,
        (None, 6, 9, 2): 1,
        (1, 0, 0, 0): 1,
        (2, 0, 0, 0): 1,
        (3, 0, 0, 0): 1,
        (4, 3, 3, 2): 1,
        (5, 6, 6, 5): 1,
        (6, 30_000, 45_000, 0): 1,
        (7, 1, 46_668, 0): 1,
    }
    assert count_tokens(documents(spark, []), vocabulary).isEmpty()


def test_job_matches_reference_tokenizer_on_sample_data(spark, sample_dir, sample):
    model = make_word_piece_model(
        load_wordpiece_vocab(get_tokenizer_path(jobs.WORD_PIECE_VOCABULARY))
    )
    expected = []
    for row in sample("documents"):
        tokenized_words = [model.tokenize(word) for word in WORD.findall(row["text"])]
        expected.append(
            (
                row["doc_id"],
                len(tokenized_words),
                sum(map(len, tokenized_words)),
                sum(not tokens[0].id for tokens in tokenized_words),
            )
        )
    assert sorted(collect_tuples(jobs.word_piece_counts(spark, sample_dir))) == sorted(
        expected
    )
