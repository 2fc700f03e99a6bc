"""Detect license statements using ordered signature rules.

The scan is a single projection of built-in functions, with no Python UDFs or shuffles. A keyword prefilter
selects the candidate rules for each text, all matches of those rules are collected, and overlapping matches
are resolved by priority and containment.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions import alias_columns, record
from haulhouse.llm.documents import sanitize_text
from haulhouse.llm.license_rules import RULES, Rule

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Match runs of non-alphanumeric ASCII characters, except those that are already a single space.
_SEPARATOR = r"[\x00-\x7F&&[^a-z]&&[^A-Z0-9]]"
_IRREGULAR_SEPARATOR = f"{_SEPARATOR}(?:{_SEPARATOR}+|(?<! ))"
_RULE_TYPE = "array<struct<rule int, label string, keywords array<string>, pattern string, priority int>>"


def scan_licenses(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan each document and return its ``doc_id``, ``n_words``, ``matches``, ``detections`` and ``score``.

    Words are runs of digits, lowercased ASCII letters and non-ASCII characters. Each match has a ``first_word``
    and ``last_word`` (zero-based), a ``rule`` index into ``rules``, a ``priority`` and a ``label``.

    A match is a detection unless it overlaps a higher-priority match or is contained in one of equal priority.
    Rule order breaks ties between identical spans. For example, "Lesser General Public License" is not also
    detected as the GPL.

    The score is the highest detected priority divided by 100. Null or empty text has no words and scores 0.
    """
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    # Each step's result is used more than once by the next, which keeps Catalyst from inlining it into a lambda.
    normalized_df = documents.select(
        "doc_id",
        F.trim(F.regexp_replace(sanitize_text(), _IRREGULAR_SEPARATOR, " ")).alias(
            "text"
        ),
    )
    words_df = normalized_df.withColumn("words", F.split(F.lower("text"), " "))
    keywords_df = words_df.select(
        "doc_id",
        "text",
        *alias_columns(
            n_words=F.when(F.col("text") == "", 0)
            .otherwise(F.size("words"))
            .cast("long"),
            present=F.array_intersect(
                "words", _nested_literal(keywords, "array<string>")
            ),
        ),
    )
    candidates_df = keywords_df.withColumn(
        "rules", _filter_rules_by_keywords(rules, F.col("present"))
    )
    padded_text = F.concat(
        F.lit(" "), F.translate("text", _UPPER, _UPPER.lower()), F.lit(" ")
    )
    prepared_df = candidates_df.withColumn(
        "text", F.when(F.size("rules") > 0, padded_text)
    )
    matches_df = prepared_df.select(
        "doc_id",
        "n_words",
        _find_matches(F.col("text"), F.col("rules")).alias("matches"),
    )
    with_distance_df = matches_df.withColumn(
        "reach", _max_overlap_distance(F.col("matches"))
    )
    detections_df = with_distance_df.withColumn(
        "detections", _drop_suppressed_matches(F.col("matches"), F.col("reach"))
    ).drop("reach")
    return detections_df.withColumn(
        "score", F.coalesce(F.array_max("detections.priority"), F.lit(0)) / 100
    )


def _nested_literal(value: object, data_type: str) -> Column:
    """Build a nested literal from JSON, which Catalyst parses once at planning time."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _filter_rules_by_keywords(rules: Sequence[Rule], found_keywords: Column) -> Column:
    """Return the rules whose keywords are all in ``found_keywords``.

    Most texts do not contain the first keyword of any rule, so that check short-circuits the filter.
    """
    bounded_rules = [
        rule._replace(pattern=f"(?<= )(?:{rule.pattern})(?= )") for rule in rules
    ]
    rule_array = _nested_literal(
        [{"rule": index, **rule._asdict()} for index, rule in enumerate(bounded_rules)],
        _RULE_TYPE,
    )
    first_keywords = _nested_literal(
        sorted({rule.keywords[0] for rule in rules}), "array<string>"
    )
    candidate_rules = F.filter(
        rule_array,
        lambda rule: F.forall(
            rule["keywords"], lambda word: F.array_contains(found_keywords, word)
        ),
    )
    return F.when(
        F.arrays_overlap(found_keywords, first_keywords), candidate_rules
    ).otherwise(_nested_literal([], _RULE_TYPE))


def _find_matches(text: Column, rules: Column) -> Column:
    """Return all matches of ``rules``, sorted by first word.

    Each match is wrapped in angle brackets, and the indices of the words containing them give its span.
    """

    def find_marker_indices(words: Column, marker: str) -> Column:
        return F.array_compact(
            F.transform(words, lambda word, index: F.when(word.contains(marker), index))
        )

    def mark_matches(rule: Column) -> Column:
        return record(
            rule=rule,
            words=F.split(F.trim(F.regexp_replace(text, rule["pattern"], "<$0>")), " "),
        )

    def extract_spans(marked: Column) -> Column:
        rule_fields = {
            field: marked["rule"][field] for field in ("rule", "priority", "label")
        }
        starts = find_marker_indices(marked["words"], "<")
        ends = find_marker_indices(marked["words"], ">")
        return F.zip_with(
            starts,
            ends,
            lambda start, end: record(first_word=start, last_word=end, **rule_fields),
        )

    matching_rules = F.filter(rules, lambda rule: F.regexp_like(text, rule["pattern"]))
    return F.sort_array(
        F.flatten(F.transform(F.transform(matching_rules, mark_matches), extract_spans))
    )


def _max_overlap_distance(matches: Column) -> Column:
    """Return an upper bound on the distance between overlapping matches in the sorted array.

    The bound holds because each rule starts at most one match per word.
    """
    max_span_length = F.array_max(
        F.transform(matches, lambda match: match["last_word"] - match["first_word"] + 1)
    )
    return F.least(
        max_span_length.cast("long") * F.size(F.array_distinct(matches["rule"])),
        F.size(matches),
    ).cast("int")


def _drop_suppressed_matches(matches: Column, max_distance: Column) -> Column:
    """Drop matches that are suppressed by another match.

    Only neighbours within ``max_distance`` are compared, so the cost stays linear for texts with many notices.
    """

    def is_detection(match: Column, index: Column) -> Column:
        neighbours = F.slice(
            matches,
            F.greatest(index + 1 - max_distance, F.lit(1)),
            2 * max_distance + 1,
        )
        return ~F.exists(neighbours, lambda other: _suppresses(other, match))

    return F.filter(matches, is_detection)


def _suppresses(match: Column, other: Column) -> Column:
    left_margin = other["first_word"] - match["first_word"]
    right_margin = match["last_word"] - other["last_word"]
    overlaps = (match["first_word"] <= other["last_word"]) & (
        other["first_word"] <= match["last_word"]
    )
    contains = (
        (left_margin >= 0)
        & (right_margin >= 0)
        & ((left_margin + right_margin > 0) | (match["rule"] < other["rule"]))
    )
    return overlaps & (
        (match["priority"] > other["priority"])
        | (match["priority"] == other["priority"]) & contains
    )
