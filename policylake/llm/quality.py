"""Quality rules based on distribution divergence, using only DataFrame expressions.

Prose in a given language has a stable distribution of character classes and common words. Tables,
menus, all-caps text and symbol noise do not. Each document's two histograms are compared with its
language's reference distributions by Jensen-Shannon distance. The references are computed from the
whole corpus and are robust to the low-quality documents in it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    find_in_set,
    flatten,
    forall,
    get,
    least,
    length,
    lit,
    log2,
    median,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    row_number,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from policylake.functions.binding import let
from policylake.llm.corpus import (
    WORD_PATTERN,
    coalesce_to_empty,
    read_table,
    repartition_across_cores,
    texts,
    extract_words,
)
from policylake.operators.skew import lookup_join
from policylake.sources.folders import staged

_MIN_WORDS = 20
_MAX_REPEATED_PERCENT = 30
_WINDOW_WORDS = 8
_SYMBOLS = "#*$%&|<>"
_PLAIN_WORD = r"(?<!\S)\p{IsAlphabetic}++(?!\S)"
# An explicit character class is a table lookup, so try the most common characters in one first.
_LOWERCASE_AND_WHITESPACE = (
    f"(?:[{ascii_lowercase} ]++|" r"[\s\p{Ll}\p{Lo}\p{Lm}\p{M}])++"
)
# Uppercase letters, digits, sentence punctuation and symbols. Lowercase letters, word breaks and
# all other characters form three more classes.
_COUNTED_CLASSES = (r"\p{Lu}\p{Lt}", r"\p{N}", ".,;:。、，", _SYMBOLS)
_FREQUENCY_RESOLUTION = 1_000
# Sampling noise gives a squared distance of about 0.18 * bins / length, where 0.18 is 1 / (8 ln 2).
# Its variance is high over the few character classes, so allow 3x. Over the many word bins its
# variance is low, and 3x would let a short text with no common words pass.
_SAMPLING_NOISE_PER_BIN = {"character": 0.54, "word": 0.18}


@dataclass(frozen=True)
class DivergenceThresholds:
    """Maximum distances from the language reference, and the minimum sample sizes to apply them.

    Distances range from 0 to 1. Each limit is widened by the expected sampling noise for the text's
    length. A histogram is checked only if the document has ``min_characters`` or ``min_words``,
    and its language has ``min_reference_documents`` to build a reference from.

    ``max_word_distance`` must stay well below the distance of a text with no common words. That is
    only about the square root of half their combined frequency: 0.35 if they are 23% of all words.
    """

    max_character_distance: float = 0.2
    max_word_distance: float = 0.2
    common_words: int = 24
    min_characters: int = 80
    min_words: int = 50
    min_reference_documents: int = 10


def js_distance(counts: Column, reference: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance of two histograms, or null if either is empty."""

    def normalize(histogram: Column) -> Column:
        totals = array_repeat(_array_sum(histogram), size(histogram))
        return zip_with(
            histogram, totals, lambda count, total: try_divide(count, total)
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(try_divide(2 * p, p + q)))

    terms = zip_with(
        normalize(counts),
        normalize(reference),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return when(size(counts) > 0, sqrt(F.abs(_array_sum(terms)) / 2))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_duplicate_lines(text: Column) -> Column:
    def count_nonblank_duplicates(lines: Column) -> Column:
        nonblank_lines = F.filter(lines, lambda line: line.rlike(WORD_PATTERN))
        return when(
            _count_duplicates(lines) > 0, let(nonblank_lines, _count_duplicates)
        ).otherwise(0)

    return let(split(text, "\n"), count_nonblank_duplicates)


def _window_hashes(words: Column) -> Column:
    """Hash each word n-gram by doubling the window width three times."""

    def double_window(hashes: Column, width: int) -> Column:
        count = size(hashes) - width
        halves = F.slice(hashes, 1, count), F.slice(hashes, 1 + width, count)
        return zip_with(
            *halves, lambda left, right: shiftleft(left, width).bitwiseXOR(right)
        )

    hashes = transform(words, lambda word: xxhash64(word))
    for step in range(_WINDOW_WORDS.bit_length() - 1):
        hashes = let(hashes, lambda prev_hashes: double_window(prev_hashes, 1 << step))
    return hashes


def _find_adjacent_matches(
    entries: Column,
    is_match: Callable[[Column, Column], Column],
    name: Callable[[Column], Column],
) -> Column:
    """Sort the entries and return adjacent pairs that satisfy ``is_match``, mapped by ``name``."""

    def pair_adjacent(sorted_entries: Column) -> Column:
        next_entries = F.slice(sorted_entries, 2, size(sorted_entries))
        return zip_with(
            sorted_entries,
            next_entries,
            lambda a, b: when(is_match(a, b), array(name(a), name(b))),
        )

    return array_compact(let(sort_array(entries), pair_adjacent))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    Hashes identify the few candidate n-grams, whose words are then compared to rule out collisions.
    """

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return least(start - get(starts, i - 1), lit(_WINDOW_WORDS))

        return _array_sum(transform(starts, count_new_words))

    def unpack_start(entry: Column) -> Column:
        return entry.bitwiseAND(2**31 - 1).cast("int")

    def ngram_at(start: Column) -> Column:
        return F.slice(words, start + 1, _WINDOW_WORDS)

    def verify_candidates(pairs: Column) -> Column:
        ngrams = transform(
            array_distinct(flatten(pairs)),
            lambda start: struct(ngram_at(start).alias("words"), start.alias("start")),
        )
        exact_pairs = _find_adjacent_matches(
            ngrams, lambda a, b: a["words"] == b["words"], lambda a: a["start"]
        )
        no_collisions = forall(
            pairs, lambda pair: ngram_at(pair[0]) == ngram_at(pair[1])
        )
        return sort_array(flatten(when(no_collisions, pairs).otherwise(exact_pairs)))

    def count_from_hashes(hashes: Column) -> Column:
        packed = transform(hashes, lambda value, start: shiftleft(value, 31) + start)
        pairs = _find_adjacent_matches(
            packed, lambda a, b: shiftright(a.bitwiseXOR(b), 31) == 0, unpack_start
        )
        return when(
            _count_duplicates(hashes) > 0,
            let(let(pairs, verify_candidates), count_covered_words),
        )

    repeated_count = when(
        size(words) > _WINDOW_WORDS, let(_window_hashes(words), count_from_hashes)
    )
    return coalesce(repeated_count, lit(0))


def _count_character_classes(text: Column) -> Column:
    """Count characters per counted class, then all others except lowercase and whitespace."""

    def count_classes(remaining: Column) -> Column:
        strip_patterns = [f"[^{char_class}]+" for char_class in _COUNTED_CLASSES]
        strip_patterns.append(f"[{''.join(_COUNTED_CLASSES)}]+")
        return array(
            *(
                length(regexp_replace(remaining, pattern, ""))
                for pattern in strip_patterns
            )
        )

    return let(regexp_replace(text, _LOWERCASE_AND_WHITESPACE, ""), count_classes)


def _count_common_words(words: Column, vocabulary: Column) -> Column:
    """Return the count of each common word, followed by the count of all other words."""

    def build_histogram(indices: Column) -> Column:
        counts = transform(
            vocabulary, lambda _, i: size(indices) - size(array_remove(indices, i + 1))
        )
        return array_append(counts, size(words) - size(indices))

    def lookup_indices(vocabulary_csv: Column) -> Column:
        return array_remove(
            transform(words, lambda word: find_in_set(word, vocabulary_csv)), 0
        )

    return let(let(array_join(vocabulary, ","), lookup_indices), build_histogram)


def common_words(docs: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent alphabetic words per ``lang`` as ``common``."""
    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    return (
        texts(docs, coalesce_to_empty("lang"))
        .filter("lang != ''")
        .withColumn("word", explode(regexp_extract_all("text", lit(_PLAIN_WORD), 0)))
        .groupBy("lang", "word")
        .count()
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") <= limit)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")).alias("common"))
    )


def _build_profiles(docs: DataFrame, vocabularies: DataFrame) -> DataFrame:
    """Compute each document's basic counts and its character and word histograms."""
    text, words = col("text"), col("words")
    # A generator materializes the column, so Spark cannot inline it into a loop over the words.
    tokenized = lookup_join(
        texts(docs, coalesce_to_empty("lang")), vocabularies, ["lang"], "left"
    ).withColumn("words", explode(array(extract_words(text))))
    metrics = tokenized.select(
        "doc_id",
        "lang",
        size(words).cast("long").alias("n_words"),
        length(concat_ws("", words)).cast("long").alias("word_chars"),
        _count_duplicate_lines(text).cast("long").alias("n_dup_lines"),
        _count_repeated_ngram_words(words).cast("long").alias("n_repeat_words"),
        _count_character_classes(text).cast("array<long>").alias("classes"),
        _count_common_words(words, col("common")).alias("word_counts"),
    )
    n_words = col("n_words")
    class_counts = col("classes")
    lowercase_count = col("word_chars") - _array_sum(class_counts).cast("long")
    is_repetitive = 100 * col("n_repeat_words") > _MAX_REPEATED_PERCENT * n_words
    return metrics.withColumns(
        {
            "n_symbols": class_counts[_COUNTED_CLASSES.index(_SYMBOLS)],
            "base_failed": (n_words < _MIN_WORDS) | is_repetitive,
            "character_counts": concat(class_counts, array(lowercase_count, n_words)),
        }
    ).drop("classes")


def _with_reference_distance(
    profiles: DataFrame,
    reference_profiles: DataFrame,
    kind: str,
    frequency_agg: Column,
    rules: DivergenceThresholds,
) -> DataFrame:
    """Add ``<kind>_distance`` from a reference built by ``frequency_agg`` per language and bin."""
    counts = col(f"{kind}_counts")
    references = staged(
        reference_profiles.withColumn("total", _array_sum(counts))
        .select("lang", "total", posexplode(counts).alias("bin", "hits"))
        .withColumn(
            "share",
            F.round(_FREQUENCY_RESOLUTION * col("hits") / col("total")).cast("long"),
        )
        .groupBy("lang", "bin")
        .agg(frequency_agg.alias("typical"), F.count("*").alias("documents"))
        .filter(col("documents") >= rules.min_reference_documents)
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("bin", "typical")))["typical"].alias(
                "reference"
            )
        )
    )
    return (
        lookup_join(profiles, references, ["lang"], "left")
        .withColumn(f"{kind}_distance", js_distance(counts, col("reference")))
        .drop("reference")
    )


def _exceeds_distance_limit(kind: str, limit: float, min_length: int) -> Column:
    counts = col(f"{kind}_counts")
    sampling_noise = try_divide(
        _SAMPLING_NOISE_PER_BIN[kind] * size(counts), _array_sum(counts)
    )
    exceeds_limit = col(f"{kind}_distance") ** 2 > limit**2 + sampling_noise
    return coalesce(exceeds_limit & (_array_sum(counts) >= min_length), lit(False))


def evaluate_quality(
    docs: DataFrame, rules: DivergenceThresholds = DivergenceThresholds()
) -> DataFrame:
    """Return each row's counts, its distances from the language reference, and a ``kept`` flag.

    ``base_failed`` flags texts with fewer than 20 words, including null and empty ones, or with
    over 30% of their words in repeated 8-grams. ``reason`` is the first rule that a row fails. A
    distance is null if there is no reference. Rows without a language are compared with each other
    on characters only. Ties in word frequency are broken by code point order. Duplicate rows are
    each evaluated, and empty input returns no rows. Texts are never truncated. Rows with a null id
    and extra columns are ignored.
    """
    profiles = staged(
        _build_profiles(docs, staged(common_words(docs, rules.common_words)))
    )
    is_character_outlier = _exceeds_distance_limit(
        "character", rules.max_character_distance, rules.min_characters
    )
    is_word_outlier = _exceeds_distance_limit(
        "word", rules.max_word_distance, rules.min_words
    )
    base_failed = col("base_failed")

    # The median is robust to outliers. Shares are quantized, so it buffers few distinct values.
    scored = _with_reference_distance(
        profiles, profiles.filter(~base_failed), "character", median("share"), rules
    )
    prose_profiles = scored.filter(~base_failed & ~is_character_outlier)
    scored = _with_reference_distance(
        scored, prose_profiles, "word", F.sum("share"), rules
    )
    reason = (
        when(base_failed, "base")
        .when(is_character_outlier, "characters")
        .when(is_word_outlier, "words")
    )
    return scored.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "character_distance",
        "word_distance",
    )


def run_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document resembles prose in its language, with the supporting metrics."""
    return evaluate_quality(
        repartition_across_cores(read_table(spark, data_dir, "documents"))
    )
