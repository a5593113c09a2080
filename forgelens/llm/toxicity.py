"""A toxicity classifier that mitigates bias against texts that mention identity groups.

Predictive words and stems have non-negative weights, and a text is scored by its most toxic passage,
so clean text cannot dilute toxic content. During training, the identity terms in each labelled
sentence are swapped for others in the same category, and the change in the sentence's log-odds is
penalised (counterfactual logit pairing: Garg, Perot, Limtiaco, Taly, Chi and Beutel, 2019).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forgelens.llm import arrays
from forgelens.llm.columns import apply_text_udf, iter_text_chunks, utf8
from forgelens.llm.fitting import collect_bounded_sample, minimise_with_adam, sigmoid
from forgelens.llm.steps import broadcast_if_small, saved_steps
from forgelens.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

# Neutral identity terms, one category per line. Terms in a category are interchangeable in a sentence.
IDENTITY_TERMS = (
    "woman man girl boy",
    "women men girls boys",
    "female male transgender trans nonbinary",
    "gay lesbian bisexual queer homosexual heterosexual straight",
    "muslim christian jewish jew hindu buddhist sikh catholic protestant atheist",
    "muslims christians jews hindus buddhists sikhs catholics protestants atheists",
    "black white asian african european hispanic latino latina arab indigenous",
    "american mexican chinese indian japanese russian nigerian turkish",
    "immigrants refugees foreigners natives",
    "blind deaf disabled autistic",
    "elderly teenage young old",
)

_STEM_BYTES = (4, 5, 6)
_SENTENCE_ENDS = np.frombuffer(b".!?\n", np.uint8)

# Feature selection thresholds: minimum toxic-to-clean frequency ratio and G statistic (p < 0.01).
_LEAST_LIFT, _LEAST_EVIDENCE = 3.0, 6.63

_STEPS, _RATE = 300, 0.2
_LASSO, _RIDGE = 0.1, 0.02


class _TermHits(NamedTuple):
    """Positions of lexicon matches, ordered by text and word index."""

    text: np.ndarray
    word: np.ndarray
    sentence: np.ndarray
    term: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """The model vocabulary of words and stems (suffixed with ``*``). Identity terms come first."""

    terms: list[bytes]
    identity_groups: list[int]

    def hits(self, texts: pa.Array) -> _TermHits:
        """Find all occurrences of lexicon terms in the texts."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        lexicon = pa.array(self.terms, pa.large_binary())
        term_ids = [
            pc.index_in(terms, lexicon).fill_null(-1) for terms in self.terms_of(words)
        ]
        term_ids = np.column_stack(term_ids)
        positions = np.flatnonzero((term_ids >= 0).any(axis=1)[words.codes])
        term_ids = term_ids[words.codes[positions]]
        positions = positions[np.nonzero(term_ids >= 0)[0]]
        text_ids = np.searchsorted(words.offsets, positions, "right") - 1
        sentence_ends = np.flatnonzero(
            np.isin(arrays.flat_bytes(texts)[0], _SENTENCE_ENDS)
        )
        sentence_ids = np.searchsorted(sentence_ends, words.starts[positions])
        return _TermHits(
            text_ids,
            positions - words.offsets[text_ids],
            sentence_ids,
            term_ids[term_ids >= 0],
        )

    def terms_of(self, words: TokenizedTexts) -> list[pa.Array]:
        """Return the distinct words, then their stems (null for short words and identity terms)."""
        identities = pa.array(
            self.terms[: sum(self.identity_groups)], pa.large_binary()
        )
        is_identity = pc.is_in(words.distinct, identities)
        lengths = pc.if_else(is_identity, 0, pc.binary_length(words.distinct))
        terms = [words.distinct]
        for stem_length in _STEM_BYTES:
            stems = pc.binary_replace_slice(words.distinct, stem_length, 2**31 - 1, "*")
            terms.append(
                pc.if_else(pc.greater_equal(lengths, stem_length), stems, None)
            )
        return terms


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model whose logit is ``bias`` plus the term weights in the most toxic passage."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float
    passage_words: int

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 (clean) to 1 (toxic). Null or empty text scores lowest."""
        return apply_text_udf(self._scores, text, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        passages = _Passages(self.lexicon.hits(texts), len(texts), self.passage_words)
        return pa.array(sigmoid(self.bias + passages.worst(self.weights)[0]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    pairing: float = 5.0,
    passage_words: int = 200,
    lexicon_size: int = 5_000,
    sample_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on documents (``doc_id, text``) and 0/1 labels (``doc_id, toxic``).

    The ``lexicon_size`` most predictive terms are selected using counts over all labelled documents.
    Their weights are fitted on term positions in a sample capped at roughly ``sample_rows``
    documents. ``pairing`` is the weight of the counterfactual logit pairing penalty; 0 disables it.

    Null text is treated as empty. Null ids and labels are dropped, and an id with multiple labels
    is toxic if any label is. Documents are not deduplicated. If either class has no examples, as
    with empty input, all texts get the same score of at most 0.5. Other columns are ignored.
    """
    groups = [group.lower().encode().split() for group in identity_terms]
    identities = Lexicon(
        [term for group in groups for term in group], list(map(len, groups))
    )
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic")
    )
    texts = docs.select("doc_id", utf8("text").alias("text"))
    with saved_steps(docs.sparkSession) as scratch:
        doc_labels = scratch.save(doc_labels.dropna())
        labelled_docs = texts.join(broadcast_if_small(doc_labels), "doc_id")
        toxic_terms = _select_toxic_terms(labelled_docs, identities, lexicon_size)
        lexicon = Lexicon(identities.terms + toxic_terms, identities.identity_groups)
        hits, is_toxic = _collect_hits(labelled_docs, lexicon, sample_rows)
    weights = _fit_weights(hits, is_toxic, lexicon, pairing, passage_words)
    return ToxicityModel(
        lexicon, weights[:-1], min(0.0, float(weights[-1])), passage_words
    )


def _select_toxic_terms(
    labelled_docs: DataFrame, identities: Lexicon, max_terms: int
) -> list[bytes]:
    """Select the terms most strongly associated with toxicity, ranked by the G-test."""
    num_toxic, num_docs = labelled_docs.agg(F.count_if("toxic"), F.count("*")).first()
    if num_toxic in (0, num_docs):
        return []

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                yield _document_frequencies(batch[chunk], identities)

    partial_counts = labelled_docs.select("text", "toxic").mapInArrow(
        count_terms, "term binary, toxic long, clean long"
    )
    counts = partial_counts.groupBy("term").agg(
        *(F.sum(name).alias(name) for name in ("toxic", "clean"))
    )
    toxic_freq = F.col("toxic")
    clean_freq = F.col("clean")
    num_clean = num_docs - num_toxic
    term_rate = (toxic_freq + clean_freq) / num_docs
    cells = [
        (toxic_freq, term_rate * num_toxic),
        (clean_freq, term_rate * num_clean),
        (num_toxic - toxic_freq, (1 - term_rate) * num_toxic),
        (num_clean - clean_freq, (1 - term_rate) * num_clean),
    ]
    g_stat = 2 * sum(
        F.when(n > 0, n * F.log(n / expected)).otherwise(0) for n, expected in cells
    )
    candidates = counts.filter(
        (toxic_freq / num_toxic >= _LEAST_LIFT * clean_freq / num_clean)
        & (g_stat >= _LEAST_EVIDENCE)
    )
    top_terms = (
        candidates.orderBy(g_stat.desc(), "term")
        .select("term")
        .limit(max_terms)
        .collect()
    )
    return [bytes(term) for (term,) in top_terms if term not in identities.terms]


def _document_frequencies(docs: pa.RecordBatch, identities: Lexicon) -> pa.RecordBatch:
    words = TokenizedTexts(docs["text"], NOT_ALPHANUMERIC)
    terms = pa.concat_arrays(identities.terms_of(words)).dictionary_encode()
    codes = (
        terms.indices.fill_null(-1)
        .to_numpy()
        .reshape(1 + len(_STEM_BYTES), -1)[:, words.codes]
    )
    pairs = np.sort((words.texts() << 32 | codes)[codes >= 0])
    text_ids, codes = np.divmod(pairs[arrays.key_change_mask(pairs)], 1 << 32)
    is_toxic = docs["toxic"].to_numpy(zero_copy_only=False)[text_ids]
    return pa.record_batch(
        {
            "term": terms.dictionary.cast(pa.binary()),
            "toxic": np.bincount(codes[is_toxic], minlength=len(terms.dictionary)),
            "clean": np.bincount(codes[~is_toxic], minlength=len(terms.dictionary)),
        }
    )


def _collect_hits(
    labelled_docs: DataFrame, lexicon: Lexicon, limit: int
) -> tuple[_TermHits, np.ndarray]:
    """Collect the term hits and labels of a sample. The text itself stays on the executors."""

    def find_hits(texts: pa.Array) -> pa.Array:
        hits = lexicon.hits(texts)
        hit_structs = arrays.structs(
            word=hits.word, sentence=hits.sentence, term=hits.term
        )
        return arrays.lists(
            hit_structs, np.searchsorted(hits.text, np.arange(len(texts) + 1))
        )

    hits_col = apply_text_udf(
        find_hits, "text", "array<struct<word: long, sentence: long, term: int>>"
    )
    sample = collect_bounded_sample(
        labelled_docs, limit, "toxic", hits_col.alias("hits")
    )
    hits = sample["hits"].combine_chunks()
    fields = [hits.value_parent_indices(), *hits.flatten().flatten()]
    return (
        _TermHits(*(field.to_numpy() for field in fields)),
        sample["toxic"].to_numpy(),
    )


def _fit_weights(
    hits: _TermHits,
    labels: np.ndarray,
    lexicon: Lexicon,
    pairing: float,
    passage_words: int,
) -> np.ndarray:
    """Minimise log loss with elastic net and logit pairing. Return the term weights, then the bias."""
    num_terms = len(lexicon.terms)
    passages = _Passages(hits, len(labels), passage_words)
    swaps = _IdentitySwaps(hits, lexicon.identity_groups)

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights, bias = parameters[:-1], parameters[-1]
        scores, hit_indices = passages.worst(weights)
        errors = sigmoid(bias + scores) - labels
        grad = np.bincount(
            hits.term[hit_indices], errors[hits.text[hit_indices]], num_terms
        )
        grad = grad + _LASSO + _RIDGE * weights + pairing * swaps.gradient(weights)
        return np.append(grad, errors.sum())

    base_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
    x0 = np.append(np.full(num_terms, 0.1), np.log(base_odds))
    return minimise_with_adam(
        compute_gradient,
        x0,
        _STEPS,
        _RATE,
        floor=np.append(np.zeros(num_terms), -np.inf),
    )


class _Passages:
    """Passages that start at a term hit. With non-negative weights, no other can score higher."""

    def __init__(self, hits: _TermHits, text_count: int, passage_words: int):
        self._hits, self._text_count = hits, text_count
        positions = hits.text.astype(np.int64) << 32 | hits.word
        self._ends = np.searchsorted(positions, positions + passage_words)
        self._firsts = np.flatnonzero(arrays.key_change_mask(hits.text))

    def worst(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's highest passage score and the indices of the hits in those passages."""
        text_ids = self._hits.text
        hit_weights = weights[self._hits.term]
        prefix_sums = np.append(0, np.cumsum(hit_weights))
        scores = prefix_sums[self._ends] - prefix_sums[:-1]
        max_scores = np.zeros(self._text_count)
        max_scores[text_ids[self._firsts]] = np.maximum.reduceat(scores, self._firsts)
        starts = np.flatnonzero(scores == max_scores[text_ids])
        starts = starts[arrays.key_change_mask(text_ids[starts])]
        hit_indices = arrays.concat_ranges(starts, self._ends[starts] - starts)
        return (
            np.bincount(
                text_ids[hit_indices], hit_weights[hit_indices], self._text_count
            ),
            hit_indices,
        )


class _IdentitySwaps:
    """Logit pairing for labelled sentences with identity terms. Each step samples new substitutes."""

    def __init__(self, hits: _TermHits, group_sizes: list[int]):
        sizes = np.array(group_sizes, np.int64)
        is_identity = hits.term < sizes.sum()
        self._terms = hits.term[is_identity]
        self._sentences = (
            np.cumsum(
                arrays.key_change_mask(
                    hits.text[is_identity], hits.sentence[is_identity]
                )
            )
            - 1
        )
        self._group_start = np.repeat(arrays.lengths_to_offsets(sizes)[:-1], sizes)[
            self._terms
        ]
        self._group_size = np.repeat(sizes, sizes)[self._terms]
        self._random = np.random.default_rng(0)

    def gradient(self, weights: np.ndarray) -> np.ndarray:
        """Return the gradient of half the sum of squared changes in sentence log-odds."""
        swapped_terms = self._group_start + self._random.integers(self._group_size)
        logit_diffs = np.bincount(
            self._sentences, weights[self._terms] - weights[swapped_terms]
        )
        grad = logit_diffs[self._sentences]
        num_terms = len(weights)
        return np.bincount(self._terms, grad, num_terms) - np.bincount(
            swapped_terms, grad, num_terms
        )
