import os

from tokenizers import Tokenizer

from shoplake.llm.encoding import vocabulary_file
from shoplake.llm.token_counts import encoded_lengths, length_histogram, length_quantile, tokens_within


def test_histogram_answers_every_limit(odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = [len(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids) for r in odd_documents.collect()]
    histogram = length_histogram(encoded_lengths(odd_documents, vocabulary_file())).cache()
    assert {r["n_tokens"] for r in histogram.collect()} == set(lengths)
    for r in histogram.collect():
        n = r["n_tokens"]
        within = [x for x in lengths if x <= n]
        assert (r["documents"], r["documents_at_most"], r["tokens_at_most"]) == (lengths.count(n), len(within), sum(within))
        assert (r["documents_longer"], r["tokens_longer"]) == (len(lengths) - len(within), sum(lengths) - sum(within))
        assert r["truncated_tokens"] == sum(min(x, n) for x in lengths)
        assert abs(r["quantile"] - len(within) / len(lengths)) < 1e-12
    for r in tokens_within(histogram, [0, 7, 2048, 10 ** 6]).collect():
        assert r["truncated_tokens"] == sum(min(x, r["context_limit"]) for x in lengths)
        assert r["documents_within"] == sum(x <= r["context_limit"] for x in lengths)
    assert length_quantile(histogram, 0.5).first()["n_tokens"] == sorted(lengths)[(len(lengths) - 1) // 2]


def test_no_documents(no_documents):
    histogram = length_histogram(encoded_lengths(no_documents, vocabulary_file()))
    assert histogram.collect() == []
    assert tokens_within(histogram, [5]).collect()[0]["truncated_tokens"] == 0


def test_texts_are_encoded_once(spark, odd_documents):
    encoded = spark.sparkContext.accumulator(0)

    def lengths(batches):
        for batch in batches:
            encoded.add(len(batch))
            yield batch[["doc_id"]].fillna(0).astype("int64").rename(columns={"doc_id": "n_tokens"})

    length_histogram(odd_documents.select("doc_id").mapInPandas(lengths, "n_tokens long")).collect()
    assert encoded.value == odd_documents.count()
