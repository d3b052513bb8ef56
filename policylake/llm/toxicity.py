"""Toxicity scoring with a lexicon learned from labelled documents.

The lexicon holds the words that best separate toxic from clean documents. Levenshtein automata over
its trie also match misspellings. Each match is weighted by context: quoted or reported terms are
down-weighted, and terms aimed at the reader are up-weighted. Logistic regression maps a text's
abuse score and length to a probability. For a given model, the score depends only on the text.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    exp,
    expr,
    first,
    greatest,
    lit,
    log,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from policylake.llm.abuse import Lexicon, TokenizedTexts
from policylake.llm.corpus import bounded_sample, quoted_columns, read_table
from policylake.llm.fuzzy_lexicon import FuzzyMatcher
from policylake.llm.tasks import (
    Batches,
    map_batches,
    split_text_batches,
    select_valid_utf8_texts,
)
from policylake.sources.folders import delete_staged_tables, staged

# Prior on the number of abusive words in the vocabulary.
_EXPECTED_TERMS = 200
_MIN_TERM_WEIGHT = 0.1
_TERMS_PER_DOCUMENT = 5
_MIN_ALLOWLIST_FREQUENCY = 2
# Prior means of the intercept, abuse and length coefficients. The fit is regularized towards them.
_PRIOR_COEFFICIENTS = (-3.0, 6.0, -0.3)
_PRIOR_PRECISION = 0.5


@dataclass(frozen=True)
class TrainingLimits:
    """Size limits for the training set and the fitted model."""

    max_examples: int = 40_000
    max_terms: int = 2_000
    max_innocent_words: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier. ``background`` is the per-word abuse from chance matches in clean text."""

    lexicon: Lexicon
    background: float = 0.0
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS

    def scores(self, texts: pa.Array) -> np.ndarray:
        features = _build_features(
            *_measure_abuse_and_length(texts, self.lexicon), self.background
        )
        return _sigmoid(features @ self.coefficients)


def _measure_abuse_and_length(
    texts: pa.Array, lexicon: Lexicon
) -> tuple[np.ndarray, np.ndarray]:
    tokenized = TokenizedTexts(texts)
    return tokenized.abuse(lexicon), np.diff(tokenized.words.offsets)


def _build_features(
    abuse: np.ndarray, num_words: np.ndarray, background: float
) -> np.ndarray:
    excess_abuse = np.log1p(abuse) - np.log1p(background * num_words)
    return np.column_stack(
        [np.ones(len(num_words)), excess_abuse, np.log1p(num_words / 100)]
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, limits: TrainingLimits = TrainingLimits()
) -> ToxicityModel:
    """Fit a model on at most ``limits.max_examples`` documents listed in ``labels`` (doc_id, toxic).

    Null labels are ignored. Examples are deduplicated by text, and a text is toxic if any of its
    labels is. Unless both classes are present, the lexicon is empty and nothing scores as toxic.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "toxic").dropna(), limits.max_examples
    )
    examples = staged(
        select_valid_utf8_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max(col("toxic") > 0).alias("toxic"))
        .withColumn("spare", xxhash64("text") % 4 == 0)
    )
    # The lexicon overfits its training examples, so fit the regression on a held-out split.
    measure = partial(
        _measure_batches, _fit_lexicon(examples.filter("NOT spare"), limits)
    )
    calibration_set = map_batches(
        examples.filter("spare"), measure, "toxic boolean, abuse double, words long"
    )
    toxic, abuse, num_words = (
        np.array(sorted(calibration_set.collect()), float).reshape(-1, 3).T
    )
    lexicon = _fit_lexicon(examples, limits)
    delete_staged_tables(examples)
    if not lexicon.terms:
        return ToxicityModel(lexicon)
    background = float((abuse @ (1 - toxic) + 1) / (num_words @ (1 - toxic) + 10_000))
    return ToxicityModel(
        lexicon,
        background,
        _fit_logistic_regression(_build_features(abuse, num_words, background), toxic),
    )


def _fit_lexicon(examples: DataFrame, limits: TrainingLimits) -> Lexicon:
    (base_rate,) = examples.select(avg(col("toxic").cast("int"))).first()
    if base_rate in (None, 0, 1):
        return Lexicon()
    doc_freqs = staged(
        map_batches(examples, _count_words, "word string, uses long, toxic_uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"), F.sum("toxic_uses").alias("toxic_uses"))
    )
    weights = _compute_term_weights(examples, doc_freqs, base_rate, limits.max_terms)
    terms = tuple(weights)
    schema = f"{doc_freqs.schema.toDDL()}, edits long, term long"
    fuzzy_matches = staged(
        map_batches(doc_freqs, partial(_find_fuzzy_matches, terms), schema)
    )
    is_benign = expr(
        f"uses - toxic_uses >= greatest({_MIN_ALLOWLIST_FREQUENCY}, toxic_uses)"
    )
    benign_matches = fuzzy_matches.filter(is_benign).orderBy(desc("uses"), "word")
    allowlist = frozenset(
        row.word for row in benign_matches.limit(limits.max_innocent_words).collect()
    )
    # Weight unseen misspellings by how often the term's known fuzzy matches occur in toxic texts.
    toxic_rate = (F.sum(col("toxic_uses") / col("uses")) + 1) / (count("*") + 1)
    confidence = greatest((toxic_rate - base_rate) / (1 - base_rate), lit(0)) ** 2
    confidence_rows = fuzzy_matches.groupBy("term", "edits").agg(confidence).collect()
    confidences = {(term, edits): value for term, edits, value in confidence_rows}
    delete_staged_tables(doc_freqs, fuzzy_matches)
    weights_by_edits = tuple(
        tuple(
            weight * confidences.get((term, edits), 1 - edits / 8) for edits in range(3)
        )
        for term, weight in enumerate(weights.values())
    )
    return Lexicon(terms, weights_by_edits, allowlist)


def _compute_term_weights(
    examples: DataFrame, doc_freqs: DataFrame, base_rate: float, max_terms: int
) -> dict[str, float]:
    """Weight terms by toxic rate and its statistical confidence, ordered by descending evidence."""
    toxic_rate = col("toxic_uses") / col("uses")

    def relative_entropy(observed: Column, expected: float) -> Column:
        return coalesce(observed * log(observed / expected), lit(0))

    evidence = col("uses") * (
        relative_entropy(toxic_rate, base_rate)
        + relative_entropy(1 - toxic_rate, 1 - base_rate)
    )
    prior_penalty = math.log1p(doc_freqs.count() / _EXPECTED_TERMS)
    weight = toxic_rate / (1 + exp(prior_penalty - evidence))
    candidates = doc_freqs.filter(
        (toxic_rate >= (1 + base_rate) / 2) & (weight >= _MIN_TERM_WEIGHT)
    ).select("word", evidence.alias("evidence"), (weight**2).alias("weight"))
    # Near-duplicates of a toxic text make all of its rare words look abusive. Keep only each
    # text's top few terms, which are enough to explain its label.
    sort_order = [desc("evidence"), "word"]
    text_window = Window.partitionBy("task", "text_no").orderBy(sort_order)
    top_terms = (
        map_batches(examples.filter("toxic"), _list_words, "text_no long, word string")
        .withColumn("task", spark_partition_id())
        .join(candidates, "word")
        .withColumn("place", row_number().over(text_window))
        .withColumn("best", first("weight").over(text_window))
        .filter(f"place <= {_TERMS_PER_DOCUMENT} AND 2 * weight >= best")
        .select("word", "evidence", "weight")
        .distinct()
        .orderBy(sort_order)
        .limit(max_terms)
    )
    return {row.word: row.weight for row in top_terms.collect()}


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit logistic regression with damped Newton steps, L2-regularized towards the prior."""
    prior = np.array(_PRIOR_COEFFICIENTS)
    coefficients = prior.copy()
    for _ in range(100):
        predicted = _sigmoid(features @ coefficients)
        gradient = features.T @ (predicted - labels) + _PRIOR_PRECISION * (
            coefficients - prior
        )
        hessian = features.T * predicted * (
            1 - predicted
        ) @ features + _PRIOR_PRECISION * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients -= step / max(np.abs(step).max(), 1)
    return tuple(coefficients.tolist())


def _distinct_text_word_pairs(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the distinct (text index, word code) pairs as parallel arrays."""
    words = TokenizedTexts(texts).words
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.offsets))
    packed_pairs = pa.array(text_indices << 32 | words.codes).unique().to_numpy()
    return (
        words.vocabulary.cast(pa.string()),
        packed_pairs >> 32,
        packed_pairs & 0xFFFFFFFF,
    )


def _count_words(batches: Batches) -> Batches:
    for batch in split_text_batches(batches, 2 << 20):
        vocabulary, text_indices, codes = _distinct_text_word_pairs(batch["text"])
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        doc_freqs = [
            np.bincount(subset, minlength=len(vocabulary))
            for subset in (codes, codes[is_toxic])
        ]
        yield pa.record_batch(
            [vocabulary, *doc_freqs], names=["word", "uses", "toxic_uses"]
        )


def _list_words(batches: Batches) -> Batches:
    row_offset = 0
    for batch in split_text_batches(batches):
        vocabulary, text_indices, codes = _distinct_text_word_pairs(batch["text"])
        yield pa.record_batch(
            {"text_no": row_offset + text_indices, "word": vocabulary.take(codes)}
        )
        row_offset += len(batch)


def _find_fuzzy_matches(terms: tuple[str, ...], batches: Batches) -> Batches:
    matcher = FuzzyMatcher(terms)
    for batch in batches:
        matches = map(matcher.nearest, batch["word"].to_numpy(zero_copy_only=False))
        edits, term = (
            np.array([match or (0, 0) for match in matches], np.int64).reshape(-1, 2).T
        )
        yield batch.append_column("edits", edits).append_column("term", term).filter(
            edits > 0
        )


def _measure_batches(lexicon: Lexicon, batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        abuse, num_words = _measure_abuse_and_length(batch["text"], lexicon)
        yield pa.record_batch(
            {"toxic": batch["toxic"], "abuse": abuse, "words": num_words}
        )


def _score_batches(model: ToxicityModel, batches: Batches) -> Batches:
    for batch in split_text_batches(batches, 2 << 20):
        yield batch.drop_columns("text").append_column(
            "score", model.scores(batch["text"])
        )


def _score_rows(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` column with its toxicity ``score``."""
    schema = df.drop("text").withColumn("score", lit(None).cast("double")).schema
    return map_batches(df, partial(_score_batches, model), schema)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and the toxicity ``score`` of its full text, from 0 to 1.

    Null or empty texts are scored as containing no abuse, and identical texts get identical scores.
    Duplicate rows are scored separately, and empty input gives empty output. Rows with a null
    ``doc_id`` and extra columns are ignored.
    """
    return _score_rows(select_valid_utf8_texts(docs), model)


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    df = select_valid_utf8_texts(docs, struct(*quoted_columns(docs)).alias("row"))
    return _score_rows(df, model).filter(col("score") < threshold).select("row.*")


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out for model evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        docs, fit_toxicity(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
