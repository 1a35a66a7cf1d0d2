"""Language-agnostic, document-level text quality statistics, computed as column expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    col,
    get,
    greatest,
    lit,
    log1p,
    regexp_extract_all,
    regexp_replace,
    right,
    rtrim,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from areajoin.llm.frames import WORD_PATTERN

_SHORT_WORD, _SHORT_LINE = 3, 30


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / greatest(denominator, lit(1))


def _duplicate_ratio(items: Column, count: Column) -> Column:
    return _safe_ratio(count - size(array_distinct(items)), count)


def _count_chars(lines: Column) -> Column:
    return F.length(array_join(lines, ""))


def _count_symbols(char_class: str) -> Column:
    """Count the characters in the ``marks`` column that match a regex character class."""
    return F.length(regexp_replace("marks", f"[^{char_class}]+", ""))


def with_statistics(df: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with a ``statistics`` struct. All fields are 0 for empty text."""
    temp_columns = {
        "words": regexp_extract_all("text", lit(WORD_PATTERN), 0),
        "lines": array_remove(split("text", "\n"), ""),
        # Strip lowercase letters and whitespace, so the character class counts only scan a short string.
        "marks": regexp_replace("text", r"[a-z\s\p{Ll}\p{Lo}\p{M}]+", ""),
        "length": F.length("text"),
    }
    words = col("words")
    lines = col("lines")
    length = col("length")
    n_words = size(words)
    ngrams = transform(
        words,
        lambda word, i: xxhash64(
            word, *(get(words, i + offset) for offset in (1, 2, 3))
        ),
    )
    # On a log scale, the distinct word ratio is nearly independent of text length.
    word_repetition = 1 - log1p(size(array_distinct(words))) / log1p(n_words)
    statistics = {
        "n_chars": length,
        "n_words": n_words,
        "chars_per_word": _safe_ratio(length, n_words),
        "words_per_line": _safe_ratio(n_words, size(lines)),
        "short_words": _safe_ratio(
            size(F.filter(words, lambda word: F.length(word) <= _SHORT_WORD)), n_words
        ),
        "word_sameness": when(n_words > 0, word_repetition).otherwise(0),
        "repeated_phrases": _duplicate_ratio(ngrams, n_words),
        "repeated_lines": _duplicate_ratio(lines, size(lines)),
        "chars_in_repeated_lines": _safe_ratio(
            _count_chars(lines) - _count_chars(array_distinct(lines)), length
        ),
        "short_lines": _safe_ratio(
            size(F.filter(lines, lambda line: F.length(line) <= _SHORT_LINE)),
            size(lines),
        ),
        "finished_lines": _safe_ratio(
            size(
                F.filter(
                    lines, lambda line: right(rtrim(line), lit(1)).isin(*'.!?"”»。')
                )
            ),
            size(lines),
        ),
        "capitals": _safe_ratio(_count_symbols(r"\p{Lu}"), length),
        "digits": _safe_ratio(_count_symbols(r"\p{N}"), length),
        "symbols": _safe_ratio(_count_symbols(r"\p{S}\p{C}#%&*@/\\_{}\[\]"), length),
        "stops_per_word": _safe_ratio(_count_symbols(".。"), n_words),
        "commas_per_word": _safe_ratio(_count_symbols(",;:，"), n_words),
        "exclamations_per_word": _safe_ratio(_count_symbols("!?"), n_words),
    }
    statistics_struct = struct(
        *(value.cast("double").alias(name) for name, value in statistics.items())
    )
    return (
        df.withColumns(temp_columns)
        .withColumn("statistics", statistics_struct)
        .drop("text", *temp_columns)
    )
