import re
from itertools import product
from random import Random

from haulhouse.llm.license_rules import RULES, Rule
from haulhouse.llm.licenses import scan_licenses
from tests.llm.support import EDGE_CASE_ROWS, make_dataframe, lower_ascii
from tests.support.compare import assert_same_rows, rows


def generate_matching_text(pattern: str, rng: Random) -> str:
    """Generate random text that matches the pattern. Supports only the regex constructs used by the rules."""

    def choose_character(match):
        return rng.choice(
            [
                character
                for character in "0123456789bcszeé ’"
                if re.match(match[0], character)
            ]
        )

    def choose_alternative(match):
        return rng.choice(match[1].split("|") + [""] * len(match[2]))

    text = re.sub(
        r"\[.*?\]", choose_character, pattern.replace("([^ ]+ ){0,8}?", "some one ")
    )
    text = f"({text})"
    while "(" in text:
        text = re.sub(r"\(([^()]*)\)(\??)", choose_alternative, text)
    return re.sub(r"(.)\?", lambda match: rng.choice([match[1], ""]), text)


def reference_detections(text, rules=RULES):
    normalized = " ".join(
        ["", *re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)), ""]
    )
    matches = [
        (
            *(normalized.count(" ", 0, offset) - 1 for offset in match.span()),
            rule_index,
            rule.priority,
            rule.label,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f"(?<= )(?:{rule.pattern})(?= )", normalized)
    ]
    suppressed = {
        candidate
        for other, candidate in product(matches, repeat=2)
        if other[0] <= candidate[1]
        and candidate[0] <= other[1]
        and other[3] > candidate[3]
        or other[3] == candidate[3]
        and other[0] <= candidate[0]
        and candidate[1] <= other[1]
        and (other[:2] != candidate[:2] or other[2] < candidate[2])
    }
    return sorted(set(matches) - suppressed)


def collect_detections(session, texts, **options):
    scanned = scan_licenses(make_dataframe(session, list(enumerate(texts))), **options)
    return [
        list(map(tuple, detections))
        for _, detections in sorted(rows(scanned, "doc_id", "detections"))
    ]


def test_rule_matches_contain_all_rule_keywords():
    rng = Random(1)
    assert len(RULES) > 200
    for rule, _ in product(RULES, range(20)):
        example = generate_matching_text(rule.pattern, rng)
        assert re.fullmatch(rule.pattern, example)
        assert set(rule.keywords) <= set(example.split(" "))


def test_scan_matches_brute_force_reference(session):
    rng = Random(2)
    examples = [generate_matching_text(rule.pattern, rng) for rule in RULES]
    mixed_texts = [
        " -- ".join(rng.choices(examples, k=12)).title().replace(" ", ",\n", 9)
        for _ in range(20)
    ]
    actual = collect_detections(session, examples + mixed_texts)
    assert actual == [reference_detections(text) for text in examples + mixed_texts]
    assert all(
        rule.label in [match[4] for match in matches]
        for rule, matches in zip(RULES, actual)
    )


def test_specific_match_suppresses_generic_match(session):
    expected = {
        "the GNU Lesser General Public License": ["lgpl"],
        "GNU Affero General Public License, version 3": ["agpl-3.0"],
        "Licensed under the Apache License, Version 2.0, or the MIT license.": [
            "apache-2.0",
            "mit",
        ],
        "CC BY-NC-SA 4.0. All Rights Reserved": ["cc-by-nc-sa", "all-rights-reserved"],
        "// SPDX-License-Identifier: GPL-2.0-only": ["gpl-2.0"],
        "Ich komme mit. Submit license plates! émit license": [],
    }
    assert [
        [match[4] for match in matches]
        for matches in collect_detections(session, expected)
    ] == list(expected.values())


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(session):
    rules = [
        Rule("ab", ("a",), "a b", 50),
        Rule("bc", ("c",), "b c", 50),
        Rule("same", ("b",), "a b", 50),
    ]
    assert collect_detections(session, ["a b c"], rules=rules) == [
        [(0, 1, 0, 50, "ab"), (1, 2, 1, 50, "bc")]
    ]
    extended_rules = [*rules, Rule("cd", ("d",), "c d", 90)]
    assert collect_detections(session, ["a b c d"], rules=extended_rules) == [
        [(0, 1, 0, 50, "ab"), (2, 3, 3, 90, "cd")]
    ]


def test_scan_handles_edge_cases_and_many_notices(session):
    scanned = scan_licenses(
        make_dataframe(
            session, [*EDGE_CASE_ROWS, (1, "Lesser General Public License; " * 20_000)]
        )
    )
    n_words = [
        len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))
        for _, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        scanned.selectExpr(
            "doc_id", "n_words", "size(matches)", "size(detections)", "score"
        ),
        [
            (1, 80_000, 40_000, 20_000, 0.5),
            *(
                (row[0], count, 0, 0, 0.0)
                for row, count in zip(EDGE_CASE_ROWS, n_words)
            ),
        ],
    )
    assert scan_licenses(make_dataframe(session, [])).isEmpty()


def test_scan_plan_has_no_python_udfs_or_shuffles(session, sample_dir):
    scanned = scan_licenses(session.read.parquet(f"{sample_dir}/documents.parquet"))
    assert not re.search(
        "Python|Arrow|Exchange", scanned._jdf.queryExecution().executedPlan().toString()
    )
