"""Licence detection with ordered regex rules, using only native column expressions.

Each text is tokenised once. Most texts contain no rule keyword and need no further work. For the rest, each
keyword's rules are evaluated only on a small context window around it. The cost is therefore linear in the text
length, regardless of the number of rules, and no shuffle is needed.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    element_at,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    when,
    zip_with,
)

from areajoin.llm.frames import pack_input_columns, unpack_input_columns, text_or_empty
from areajoin.llm.license_rules import CONFIDENCE, RULES, Rule

# In lower-cased text, a word is a sequence of letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Context window size, in words on each side of the keyword.
CONTEXT_WORDS = 24


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, text_column: str = "text"
) -> DataFrame:
    """Add ``n_words``, ``detections``, ``labels`` and ``score``, replacing existing columns with those names.

    Each detection has its ``rule`` index, its ``label``, zero-based ``first_word`` and ``last_word`` offsets, and
    ``pinned`` and ``suppressed`` flags. A detection is suppressed if it overlaps one of higher priority or is
    contained in one of equal priority; the earlier rule wins ties on priority and span. ``labels`` holds the sorted,
    distinct labels of pinned or unsuppressed detections, and ``score`` is the highest confidence among unsuppressed
    detections.

    Null or empty text has no words, no labels and a score of 0. Texts are never truncated. Rows are processed
    independently, so duplicate rows produce duplicate results and empty input produces empty output.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    keywords = _large_literal(sorted({rule.keyword for rule in rules}), "array<string>")
    df = pack_input_columns(
        docs,
        words=regexp_extract_all(
            lower(text_or_empty(text_column)), lit(WORD_PATTERN), 0
        ),
    )
    df = df.withColumn("n_words", size("words").cast("bigint"))
    df = df.withColumn("present", array_intersect("words", keywords))
    df = df.withColumn(
        "matches",
        transform(
            _find_keyword_occurrences(),
            lambda occurrence: _match_rules_at(occurrence, rules),
        ),
    )
    df = df.withColumn(
        "matches", F.filter("matches", lambda matches: size(matches) > 0)
    )
    df = df.withColumn("detections", _resolve_overlaps(col("matches")))

    reported = F.filter(
        "detections", lambda detection: detection.pinned | ~detection.suppressed
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    labels = sort_array(array_distinct(array_compact(reported.label)))
    df = df.withColumns(
        {
            "labels": labels,
            "score": coalesce(array_max(unsuppressed.confidence), lit(0.0)),
        }
    )
    return unpack_input_columns(df, "n_words", "detections", "labels", "score")


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal from a single JSON string, which the optimizer constant-folds."""
    return from_json(lit(json.dumps(value)), data_type)


def _find_keyword_occurrences() -> Column:
    """Return each keyword occurrence as a struct of ``word``, ``index`` and ``context`` (with the keyword marked)."""

    def build_occurrence(index: Column) -> Column:
        before = F.slice(
            "words",
            greatest(index - CONTEXT_WORDS, lit(0)) + 1,
            least(index, lit(CONTEXT_WORDS)),
        )
        word = get("words", index)
        after = F.slice("words", index + 2, CONTEXT_WORDS)
        context = concat_ws(
            " ", lit(""), before, concat(lit("<"), word, lit(">")), after, lit("")
        )
        return struct(
            word.alias("word"), index.alias("index"), context.alias("context")
        )

    indexes = transform(
        "words", lambda word, index: when(array_contains("present", word), index)
    )
    return transform(
        when(size("present") > 0, array_compact(indexes)).otherwise(array()),
        build_occurrence,
    )


def _match_rules_at(occurrence: Column, rules: Sequence[Rule]) -> Column:
    """Return the rule matches at one keyword occurrence. Patterns are literals, so each is compiled once per task."""
    rule_ids_by_keyword: dict[str, list[int]] = defaultdict(list)
    for rule_id, rule in enumerate(rules):
        rule_ids_by_keyword[rule.keyword].append(rule_id)

    word = occurrence.word
    context = occurrence.context
    matched_texts = when(lit(False), None)
    for keyword, rule_ids in rule_ids_by_keyword.items():
        extract_exprs = (
            regexp_extract(context, f" ({rules[rule_id].pattern}) ", 1)
            for rule_id in rule_ids
        )
        matched_texts = matched_texts.when(word == keyword, array(*extract_exprs))

    def get_rule_metadata(rule_id: int) -> dict:
        rule = rules[rule_id]
        scoring = {"priority": rule.evidence, "confidence": CONFIDENCE[rule.evidence]}
        return {"rule": rule_id, "label": rule.label, "pinned": rule.pinned, **scoring}

    def build_match(text: Column, rule: Column) -> Column:
        n_before, n_after = (
            regexp_count(substring_index(text, "<", side), lit(" ")) for side in (1, -1)
        )
        match = rule.withField("first_word", occurrence["index"] - n_before).withField(
            "last_word", occurrence["index"] + n_after
        )
        return when(text != "", match)

    rule_metadata = _large_literal(
        [
            [get_rule_metadata(rule_id) for rule_id in rule_ids]
            for rule_ids in rule_ids_by_keyword.values()
        ],
        "array<array<struct<rule: int, label: string, pinned: boolean, priority: int, confidence: double>>>",
    )
    keyword_rules = element_at(
        rule_metadata,
        array_position(
            _large_literal(list(rule_ids_by_keyword), "array<string>"), word
        ).cast("int"),
    )
    return array_compact(zip_with(matched_texts, keyword_rules, build_match))


def _resolve_overlaps(matches: Column) -> Column:
    """Flag suppressed matches. Overlaps require nearby keywords, so comparisons are limited to a bounded window."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other.first_word <= match.last_word) & (
            match.first_word <= other.last_word
        )
        contains = (other.first_word <= match.first_word) & (
            match.last_word <= other.last_word
        )
        wins_tiebreak = (
            other.last_word - other.first_word > match.last_word - match.first_word
        ) | (other.rule < match.rule)
        return overlaps & (
            (other.priority > match.priority)
            | ((other.priority == match.priority) & contains & wins_tiebreak)
        )

    def flag_suppressed(occurrence_matches: Column, index: Column) -> Column:
        neighbours = flatten(
            F.slice(
                matches,
                greatest(index - 2 * CONTEXT_WORDS, lit(0)) + 1,
                4 * CONTEXT_WORDS + 1,
            )
        )
        return transform(
            occurrence_matches,
            lambda match: match.withField(
                "suppressed", exists(neighbours, lambda other: suppresses(other, match))
            ),
        )

    return flatten(transform(matches, flag_suppressed))
