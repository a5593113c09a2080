"""A hidden Markov language model over the full vocabulary of a corpus.

States emit symbols: an end-of-text marker, a frequent word, or the suffix class of a rare word. A
suffix class then emits a word according to its corpus count. This keeps the part of the model that
every task needs at a fixed size, while the word counts, which grow with the corpus, stay in a
DataFrame and are joined in.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forgelens.llm import arrays
from forgelens.llm.columns import CHUNK_BYTES, apply_text_udf, iter_text_chunks, utf8
from forgelens.llm.hmm import ExpectedCounts, HiddenMarkovModel
from forgelens.llm.steps import saved_steps
from forgelens.llm.words import WHITE_SPACE, TokenizedTexts, rolling_hashes
from forgelens.operators.joins import lookup_join
from forgelens.scratch import materialize

# Symbols are 16-bit ids, ordered as suffix classes, end-of-text, then frequent words.
_ENDINGS, _ENDING_BYTES = 1_024, 3
_END_SYMBOL = _ENDINGS
_SYMBOL_DTYPE = np.dtype("<u2")

# The HMM recursions run one Python iteration per token of a chunk's longest text, so larger
# chunks amortise the overhead.
_LARGE_CHUNK_BYTES = 4 * CHUNK_BYTES


@dataclass(frozen=True)
class Alphabet:
    """The sorted hashes of the frequent words, plus each symbol's count and ``mass``.

    A token's probability given its symbol is (count + 1) / mass. A suffix class's mass covers its
    known words plus one unknown word. Its own count is 0, as its words are looked up separately.
    """

    frequent: np.ndarray
    counts: np.ndarray
    mass: np.ndarray

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Encode texts, returning symbols, per-text offsets and each text's rare-word hashes."""
        words = TokenizedTexts(texts, WHITE_SPACE)
        hashes = words.distinct_hashes()
        frequent_idx = arrays.find(self.frequent, hashes)
        symbols = np.where(
            frequent_idx >= 0, _END_SYMBOL + 1 + frequent_idx, _suffix_classes(words)
        )
        symbols = symbols.astype(_SYMBOL_DTYPE)[words.codes]
        rare_idx = np.flatnonzero(symbols < _END_SYMBOL)
        rare_words = arrays.lists(
            hashes[words.codes[rare_idx]], np.searchsorted(rare_idx, words.offsets)
        )
        symbols_with_eos = np.insert(symbols, words.offsets[1:], _END_SYMBOL)
        return (
            symbols_with_eos,
            arrays.lengths_to_offsets(words.counts() + 1),
            rare_words,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``word_counts`` holds every training word, keyed by its ``xxhash64``. The token totals include
    end-of-text tokens.
    """

    word_counts: DataFrame
    alphabet: Alphabet
    hmm: HiddenMarkovModel
    train_tokens: int
    distinct_tokens: int


def fit_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 4,
    frequent_words: int = 16_000,
    training_span: int = 1_024,
) -> LanguageModel:
    """Count all words in the ``text`` column and train the HMM on them with Baum-Welch.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended.
    In each iteration, tasks compute expected counts and Spark sums them. To bound task memory,
    long texts are split into consecutive training sequences of ``training_span`` tokens.

    A null or empty text yields only the end-of-text token. Duplicate rows are each counted. An
    empty input produces a model with an empty vocabulary. Ties among the ``frequent_words`` are
    broken by hash. Other columns are ignored.
    """
    if _END_SYMBOL + frequent_words > np.iinfo(_SYMBOL_DTYPE).max:
        raise ValueError(
            f"There can be {np.iinfo(_SYMBOL_DTYPE).max - _END_SYMBOL} frequent words at most."
        )
    texts = docs.select(utf8("text").alias("text"))
    with saved_steps(docs.sparkSession) as scratch:
        partial_counts = texts.mapInArrow(
            _count_words, "word long, ending short, n long"
        )
        word_counts = materialize(
            partial_counts.groupBy("word").agg(
                F.min("ending").alias("ending"), F.sum("n").alias("n")
            )
        )
        alphabet, num_tokens, vocab_size = _build_alphabet(
            word_counts, texts.count(), frequent_words
        )

        def encode_symbols(chunk: pa.Array) -> pa.Array:
            symbols, offsets, _ = alphabet.read(chunk)
            return arrays.to_arrow_strings(
                symbols, offsets * _SYMBOL_DTYPE.itemsize
            ).cast(pa.binary())

        symbols = apply_text_udf(encode_symbols, "text", "binary", _LARGE_CHUNK_BYTES)
        sequences = scratch.save(texts.select(symbols.alias("symbols")))
        hmm = HiddenMarkovModel.untrained(alphabet.mass, states)
        for _ in range(iterations):
            counts = _expected_counts(sequences, hmm, training_span)
            hmm = HiddenMarkovModel.estimated(
                counts, 0.1 * alphabet.mass / alphabet.mass.mean()
            )
    return LanguageModel(word_counts, alphabet, hmm, num_tokens, vocab_size)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each ``doc_id, text`` row, returning ``doc_id, n_tokens, n_known, base_score, score``.

    ``score`` is the exact log10 probability of the full text under the model, computed with the
    scaled forward algorithm. ``base_score`` is the same for an add-one smoothed unigram baseline,
    and ``n_known`` counts the tokens seen in training.

    A null or empty text yields only the end-of-text token. Rows are scored independently, including
    those with null or duplicate ids. Other columns are ignored.
    """
    alphabet, hmm = model.alphabet, model.hmm
    partial_scores = apply_text_udf(
        lambda texts: _score_symbols(texts, alphabet, hmm),
        "text",
        "n_tokens long, known long, log_counts double, log_rest double, rare array<long>",
        _LARGE_CHUNK_BYTES,
    )
    with saved_steps(docs.sparkSession) as scratch:
        scored = docs.select("doc_id", partial_scores.alias("partial")).select(
            "doc_id", "partial.*"
        )
        rows = scratch.save(scored.withColumn("row", F.monotonically_increasing_id()))
        rare_words = rows.select("row", F.explode("rare").alias("word"))
        rare_word_stats = (
            lookup_join(rare_words, model.word_counts, ["word"])
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(F.col("n") + 1)).alias("log_rare"),
            )
        )
        joined = (
            rows.drop("rare")
            .join(rare_word_stats, "row", "left")
            .fillna(0, ["rare_known", "log_rare"])
        )
        log_counts = F.col("log_counts") + F.col("log_rare")
        log_total = math.log10(model.train_tokens + model.distinct_tokens + 1)
        return materialize(
            joined.select(
                "doc_id",
                "n_tokens",
                (F.col("known") + F.col("rare_known")).alias("n_known"),
                (log_counts - F.col("n_tokens") * log_total).alias("base_score"),
                (log_counts + F.col("log_rest")).alias("score"),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"], _LARGE_CHUNK_BYTES):
            words = TokenizedTexts(batch["text"][chunk], WHITE_SPACE)
            columns = [
                words.distinct_hashes(),
                _suffix_classes(words),
                np.bincount(words.codes),
            ]
            yield pa.record_batch(columns, ["word", "ending", "n"])


def _suffix_classes(words: TokenizedTexts) -> np.ndarray:
    """Assign each distinct word a suffix class by hashing its last bytes."""
    data, offsets = arrays.flat_bytes(words.distinct)
    suffixes = np.zeros(len(words.distinct), np.int64)
    for i in range(1, _ENDING_BYTES + 1):
        suffixes = suffixes << 8 | data[np.maximum(offsets[1:] - i, offsets[:-1])]
    return (rolling_hashes(suffixes, 1) % _ENDINGS).astype(np.int16)


def _build_alphabet(
    word_counts: DataFrame, num_docs: int, top_k: int
) -> tuple[Alphabet, int, int]:
    """Return the alphabet and the total and distinct training token counts."""
    log2_count = F.length(F.bin("n")) - 1
    histogram = (
        word_counts.groupBy("ending", log2_count)
        .agg(F.sum("n"), F.count("*"))
        .collect()
    )
    totals = np.zeros((2, _ENDINGS), np.int64)
    bucket_sizes = np.zeros(63, np.int64)
    for suffix_class, bucket, num_tokens, num_words in histogram:
        totals[:, suffix_class] += num_tokens, num_words
        bucket_sizes[bucket] += num_words
    # Filter by a minimum count so that not every partition sends a full top-k list to the final task.
    min_count = 2 ** int(np.count_nonzero(np.cumsum(bucket_sizes[:0:-1]) >= top_k))
    top_words = (
        word_counts.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(top_k)
    )
    top_words = top_words.toArrow().sort_by("word")
    hashes, suffix_classes, counts = (
        top_words[name].to_numpy() for name in ("word", "ending", "n")
    )

    suffix_mass = (
        totals.sum(axis=0) + 1 - np.bincount(suffix_classes, counts + 1, _ENDINGS)
    )
    counts = np.concatenate((np.zeros(_ENDINGS, np.int64), [num_docs], counts))
    alphabet = Alphabet(
        hashes, counts, np.concatenate((suffix_mass, counts[_END_SYMBOL:] + 1.0))
    )
    num_tokens, vocab_size = totals.sum(axis=1).tolist()
    return alphabet, num_tokens + num_docs, vocab_size + (num_docs > 0)


def _expected_counts(
    sequences: DataFrame, hmm: HiddenMarkovModel, max_length: int
) -> ExpectedCounts:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(np.vstack(hmm))
        for batch in batches:
            for chunk in iter_text_chunks(batch["symbols"]):
                data, offsets = arrays.flat_bytes(batch["symbols"][chunk])
                split_offsets = _split_sequences(
                    offsets // _SYMBOL_DTYPE.itemsize, max_length
                )
                total += np.vstack(
                    hmm.expected_counts(data.view(_SYMBOL_DTYPE), split_offsets)
                )
        yield pa.record_batch([np.arange(len(total)), *total.T], ["line", *state_cols])

    state_cols = [f"state_{state}" for state in range(len(hmm.initial))]
    schema = ", ".join(["line long", *(f"{name} double" for name in state_cols)])
    sums = (
        sequences.mapInArrow(aggregate_partition, schema)
        .groupBy("line")
        .sum(*state_cols)
        .toArrow()
    )
    total = np.zeros_like(np.vstack(hmm))
    total[sums["line"].to_numpy()] = np.column_stack(sums.columns[1:])
    return ExpectedCounts.of(total)


def _split_sequences(offsets: np.ndarray, max_length: int) -> np.ndarray:
    """Return the offsets after splitting each sequence every ``max_length`` symbols."""
    segment_counts = -(-np.diff(offsets) // max_length)
    starts = np.repeat(
        offsets[:-1], segment_counts
    ) + max_length * arrays.concat_ranges(np.zeros_like(segment_counts), segment_counts)
    return np.append(starts, offsets[-1])


def _score_symbols(
    texts: pa.Array, alphabet: Alphabet, hmm: HiddenMarkovModel
) -> pa.Array:
    """Compute each text's partial scores, excluding the terms that need rare-word counts."""
    symbols, offsets, rare_words = alphabet.read(texts)

    def sum_per_text(symbol_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(symbol_values[symbols], offsets[:-1])

    return arrays.structs(
        n_tokens=np.diff(offsets),
        known=sum_per_text(np.sign(alphabet.counts)),
        log_counts=sum_per_text(np.log10(alphabet.counts + 1)),
        log_rest=hmm.log10_likelihoods(symbols, offsets)
        - sum_per_text(np.log10(alphabet.mass)),
        rare=rare_words,
    )
