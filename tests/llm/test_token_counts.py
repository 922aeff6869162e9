import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from oreflow.llm import queries
from oreflow.llm.token_counts import TokenCounter, find_single_token_strings
from oreflow.llm.vocabulary import load_tokenizer, resolve_vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_fuzz_texts,
    load_texts,
)
from tests.support import assert_rows_equal, write_parquet


def reference_token_counts(name, texts):
    encodings = Tokenizer.from_file(resolve_vocabulary_path(name)).encode_batch(
        texts, add_special_tokens=False
    )
    return [len(encoding.ids) for encoding in encodings]


def test_query_counts_match_reference_tokenizer(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, " the" * 1024, " the" * 1025, *load_texts().values()]
    write_parquet(make_documents_df(spark, texts), tmp_path / "documents.parquet")
    texts = [text or "" for text in texts]
    counts = reference_token_counts(queries.COUNTING_TOKENIZER, texts)
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 1024)
        for doc_id, count in enumerate(counts)
    ]
    assert_rows_equal(queries.token_counts(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "name", [queries.COUNTING_TOKENIZER, queries.PACKING_TOKENIZER]
)
def test_fuzz_text_counts_match_reference_tokenizer_with_small_cache(name, monkeypatch):
    monkeypatch.setattr("oreflow.llm.words.CACHED_WORDS", 50)
    unicode_texts = [
        f"a{chr(codepoint)} {chr(codepoint)}{chr(codepoint)}.\n{chr(codepoint)}  \n"
        for codepoint in range(0x3100)
    ]
    texts = [*generate_fuzz_texts(5000), *unicode_texts]
    counter = TokenCounter(load_tokenizer(resolve_vocabulary_path(name)))
    assert counter(pa.array(texts))["n_tokens"].tolist() == reference_token_counts(
        name, texts
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_single_token():
    vocabulary = {
        token: token_id
        for token_id, token in enumerate(["a", "b", "c", "bc", "ab", "abc"])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    assert find_single_token_strings(tokenizer) == vocabulary.keys() - {"abc"}
    assert TokenCounter(tokenizer)(pa.array(["abc", "ab abc"]))[
        "n_tokens"
    ].tolist() == [2, 3]


def test_rejects_tokenizer_that_cannot_encode_words_independently(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(queries.COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="independently"):
        load_tokenizer(str(tmp_path / "prefixing.json"))
