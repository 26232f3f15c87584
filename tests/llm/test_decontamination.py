"""Tests for detecting benchmark contamination in documents, using synthetic questions."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import pyarrow.parquet as pq
import pytest

from plumbline.llm import decontamination, queries
from plumbline.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    documents,
    create_test_df,
    build_edge_case_documents,
    generate_prose,
)
from tests.results import assert_rows_equal, collect_rows

RIDE_TEMPLATE = "{} rides {} {} to visit {} and then {} rides {} {} back home. How far does {} ride in all?"
ITEM = RIDE_TEMPLATE.format("Tom", 12, "miles", "Ann", "Tom", 7, "miles", "Tom")
SHORT_ITEM = "Name the longest river of Mars"
SUM_ITEM = "Add 17, 23, 41, 5, 96, 38, 72, 64, 29"
PUMP_TEMPLATE = "A pump moves {0} {1} per {2}. How many {1} does it move in {3} {2}s?"
ITEMS = [
    (1, ITEM),
    (1, ITEM),
    (2, SHORT_ITEM),
    (3, SUM_ITEM),
    (4, None),
    (5, ""),
    (6, "?!"),
]
ITEMS.append((7, PUMP_TEMPLATE.format(40, "gallons", "hour", "two hundred")))
APPLES_TEMPLATE = "小明有{}个苹果，他给了朋友{}个，现在还剩下多少个苹果？"
MEAN_TEMPLATE = "Find the mean of the numbers {}"
ITEMS += [
    (8, "Who wrote Moby Dick?"),
    (9, APPLES_TEMPLATE.format(5, 2)),
    (10, MEAN_TEMPLATE.format([*range(3, 90, 7)])),
]
ITEMS += [(11, "defenestration"), (12, "Who wrote War Horse?")]
UNCONTAMINATED_RESULT = (False, 0, None, 0.0, 0)
CASES = {
    "verbatim": (ITEM, (True, 1, 1, 1.0, 0)),
    "shouted and rewrapped": (ITEM.upper().replace(" ", " |\n"), (True, 1, 1, 1.0, 0)),
    "other values": (
        RIDE_TEMPLATE.format("Eva", "3.5", "km", "Bo", "Eva", "nine", "km", "Eva"),
        (True, 1, 1, 1.0, 8),
    ),
    "other numbers in lower case": (
        ITEM.lower().replace("12", "1,200"),
        (True, 1, 1, 1.0, 1),
    ),
    "units apart from numbers": (
        PUMP_TEMPLATE.format(9, "litres", "minute", "two hundred"),
        (True, 1, 7, 1.0, 5),
    ),
    "numbers of several words": (
        PUMP_TEMPLATE.format("twenty-five", "gallons", "hour", 6),
        (True, 1, 7, 1.0, 2),
    ),
    "an inserted word": (
        ITEM.replace("then Tom", "then quietly Tom"),
        (True, 1, 1, 1.0, 0),
    ),
    "inconsistent slots": (
        RIDE_TEMPLATE.format("Eva", 3, "km", "Bo", "Cy", 9, "hours", "Di"),
        UNCONTAMINATED_RESULT,
    ),
    "names of several words": (ITEM.replace("Tom", "Mary Jane"), (True, 1, 1, 1.0, 3)),
    "a name that changes after an inserted word": (
        RIDE_TEMPLATE.format("Eva", 12, "miles", "Ann", "quietly Cy", 7, "miles", "Cy"),
        UNCONTAMINATED_RESULT,
    ),
    "two fillings, each consistent": (
        f"{ITEM.replace('Tom', 'Eva')} {ITEM.replace('Tom', 'Cy')}",
        (True, 1, 1, 1.0, 3),
    ),
    "four words": ("who wrote MOBY DICK", (True, 1, 8, 1.0, 0)),
    "too few words around another name": (
        "Who wrote Little Women?",
        UNCONTAMINATED_RESULT,
    ),
    "one word": ("a Defenestration.", (True, 1, 11, 1.0, 0)),
    "Chinese": (f"题目如下{APPLES_TEMPLATE.format(5, 2)}请回答", (True, 1, 9, 1.0, 0)),
    "Chinese with other numbers": (
        APPLES_TEMPLATE.format("二十三", 8),
        (True, 1, 9, 1.0, 2),
    ),
    "mostly other numbers": (
        MEAN_TEMPLATE.format([*range(100, 113)]),
        (True, 1, 10, 1.0, 13),
    ),
    "only a phrase": (
        "back home. How far does Tom ride in all?",
        UNCONTAMINATED_RESULT,
    ),
    "a short item": (SHORT_ITEM, (True, 1, 2, 1.0, 0)),
    "a row of the same numbers": (SUM_ITEM, (True, 1, 3, 1.0, 0)),
    "a row of other numbers": ("Add 1, 2, 3, 4, 5, 6, 7, 8, 9", UNCONTAMINATED_RESULT),
    "two items": (f"{SHORT_ITEM} {ITEM} {ITEM}", (True, 2, 1, 1.0, 0)),
}


def benchmark(spark, items=ITEMS):
    return create_test_df(spark, "item_id bigint, text string", items)


@pytest.fixture(scope="module")
def verdicts(spark):
    rows = [
        (case, f"{generate_prose(1, 40)} {passage} {generate_prose(2, 40)}")
        for case, (passage, _) in CASES.items()
    ]
    report = build_contamination_report(
        create_test_df(spark, "doc_id string, text string", rows), benchmark(spark)
    )
    return {case: tuple(result) for case, *result in collect_rows(report)}


@pytest.mark.parametrize("case", CASES)
def test_classifies_passage_embedded_in_document(verdicts, case):
    assert verdicts[case] == CASES[case][1]


def test_edge_case_documents_are_classified_per_row(spark):
    clean = [*build_edge_case_documents(), (50, ITEM[:45]), (51, ITEM[45:])]
    contaminated = [
        (None, ITEM),
        (99, ITEM),
        (99, ITEM),
        (7, f"{generate_prose(3, 60_000)} {ITEM}"),
        (8, generate_prose(4, 20)),
    ]
    docs = documents(spark, [*clean, *contaminated])
    items = benchmark(spark, [*ITEMS, (None, generate_prose(4, 20))])
    expected = [
        *((row[0], False) for row in clean),
        *((row[0], True) for row in contaminated),
    ]
    assert_rows_equal(
        build_contamination_report(docs, items).select("doc_id", "contaminated"),
        expected,
    )
    assert_rows_equal(
        drop_contaminated(docs, items), collect_rows(documents(spark, clean))
    )


def test_shared_instruction_does_not_cause_join_explosion(spark):
    # Aligning every document with every item would join over half a billion pairs of windows.
    instruction = "read the question below with care and then write only the letter of the right answer"
    items = benchmark(
        spark,
        [(n, f"{instruction} {generate_prose(n, 12).lower()}") for n in range(3_000)],
    )
    rows = [(n, f"{'so ' * (n % 50)}{instruction} now") for n in range(20_000)]
    docs = documents(spark, [*rows, (-1, f"{instruction} {generate_prose(77, 12)}")])
    report = build_contamination_report(docs, items).select(
        "doc_id", "n_items", "item_id", "coverage"
    )
    assert_rows_equal(report, [*((n, 0, None, 0.0) for n, _ in rows), (-1, 1, 77, 1.0)])


def test_joined_window_count_scales_linearly_with_input_size(spark, monkeypatch):
    original_occurrences = decontamination._occurrences
    hit_counts = Counter()
    instruction = "read question {} below with care and then write only the letter of the right answer"

    def occurrences_spy(hits):
        hit_counts[size] += hits.count()
        return original_occurrences(hits)

    def build_ride_question(n: int) -> str:
        rider = generate_prose(n % 7, 1).strip(".,")
        friend = generate_prose(100 + n % 11, 1).strip(".,")
        return RIDE_TEMPLATE.format(
            rider, n, "km", friend, rider, f"{n}.5", "km", rider
        )

    monkeypatch.setattr(decontamination, "_occurrences", occurrences_spy)
    for size in (100, 200):
        items = [(n, build_ride_question(n)) for n in range(size)]
        items += [
            (-1 - n, f"{instruction.format(n)} {generate_prose(n, 12).lower()}")
            for n in range(size)
        ]
        rows = [
            (n, f"{instruction.format(n)}. {build_ride_question(n)}")
            for n in range(5 * size)
        ]
        report = build_contamination_report(
            documents(spark, rows), benchmark(spark, items)
        )
        expected = [(n, size, n if n < size else 0) for n, _ in rows]
        assert_rows_equal(report.select("doc_id", "n_items", "item_id"), expected)
    assert 0 < hit_counts[200] <= 2.1 * hit_counts[100]


def brute_force_matches(
    docs: list[list[str]], items: list[list[str]]
) -> dict[tuple[int, int], int]:
    """Return matched token counts by (doc_id, item_id), aligning each item at every offset of each document."""

    def build_windows(tokens: list[str], mask_names: bool) -> list[tuple]:
        masked = [
            "#" if token.isdigit() else "@" if mask_names and token.istitle() else token
            for token in tokens
        ]
        return [
            tuple(map(str.lower, masked[pos : pos + 8]))
            for pos in range(len(masked) - 7)
        ]

    matches, inconsistent_pairs = {}, set()
    for mask_names in (True, False):
        items_per_window = Counter(
            window for item in items for window in set(build_windows(item, mask_names))
        )
        for item_id, item in enumerate(items):
            item_windows = build_windows(item, mask_names)
            slots = {
                pos
                for pos, token in enumerate(item)
                if token.isdigit() or (mask_names and token.istitle())
            }
            weights = {
                pos: 1
                / max(
                    map(items_per_window.get, item_windows[max(pos - 7, 0) : pos + 1])
                )
                for pos in range(len(item))
            }
            for doc_id, doc in enumerate(docs):
                doc_windows = dict(enumerate(build_windows(doc, mask_names)))
                for offset in range(-len(item), len(doc)):
                    hits = [
                        pos
                        for pos, window in enumerate(item_windows)
                        if doc_windows.get(pos + offset) == window
                    ]
                    covered, slot_values = {
                        pos + step for pos in hits for step in range(8)
                    }, defaultdict(set)
                    for pos in covered & slots:
                        slot_values[item[pos]].add(doc[pos + offset])
                    conflicts = Counter(
                        {
                            value: len(substitutions) - 1
                            for value, substitutions in slot_values.items()
                        }
                    )
                    covered_weight, total_weight = (
                        sum(map(weights.get, positions))
                        for positions in (covered, weights)
                    )
                    is_consistent = 5 * conflicts.total() <= len(
                        covered & slots
                    ) and not any(map(str.istitle, +conflicts))
                    if 5 * covered_weight < 3 * total_weight:
                        continue
                    if not is_consistent:
                        inconsistent_pairs.add((doc_id, item_id))
                    elif (doc_id, item_id) not in inconsistent_pairs or 5 * len(
                        covered
                    ) >= 4 * len(item):
                        matches.setdefault((doc_id, item_id), len(covered))
    return matches


def test_generated_question_matches_equal_brute_force(spark):
    rng = Random(3)
    names = "Ada Bo Cy Di Eva Fay".split()

    def generate_word() -> str:
        return "".join(rng.choices("bdfkpqxz", k=5))

    def resample_slot(token: str) -> str:
        return (
            rng.choice(names)
            if token.istitle()
            else str(rng.randrange(4)) if token.isdigit() else token
        )

    def generate_passage(length: int) -> list[str]:
        pairs = (
            [
                resample_slot(
                    rng.choice(["Name", "1", generate_word(), generate_word()])
                ),
                generate_word(),
            ]
            for _ in range(length)
        )
        return [generate_word(), *sum(pairs, [])]

    shared_prefix = generate_passage(6)
    items = [
        [
            *shared_prefix * (n < 4),
            *generate_passage(rng.randint(5, 14)),
            "Ada",
            generate_word(),
        ]
        for n in range(12)
    ]
    docs = []
    for item in rng.choices(items, k=150):
        substitutions = {
            token: rng.choice([token, resample_slot(token)]) for token in item
        }
        resample_rate = rng.choice([0, 0.2])
        doc = [
            (
                resample_slot(token)
                if rng.random() < resample_rate
                else substitutions[token]
            )
            for token in item
        ]
        doc = [
            generate_word() if rng.random() < 0.02 else token
            for token in doc[: rng.randint(10, 60)]
        ]
        docs.append(
            [
                *generate_passage(2),
                *(map(str.lower, doc) if rng.random() < 0.2 else doc),
                generate_word(),
            ]
        )

    expected = brute_force_matches(docs, items)
    assert 20 < len(expected) < len(docs) - 20
    doc_rows, item_rows = (
        enumerate(map(" ".join, token_lists)) for token_lists in (docs, items)
    )
    matches = find_benchmark_matches(
        documents(spark, doc_rows), benchmark(spark, item_rows)
    )
    actual = matches.select("document.doc_id", "item_id", "matched_tokens")
    assert_rows_equal(
        actual, [(*pair, token_count) for pair, token_count in expected.items()]
    )


def test_partial_matches_are_combined_regardless_of_gap(spark):
    first, second = ITEM.split(" rides 7 ")
    rows = [
        (gap, f"{first} {'so ' * gap}rides 7 {second}") for gap in (0, 1, 30, 3_000)
    ]
    matches = find_benchmark_matches(
        documents(spark, [*rows, (-1, first)]), benchmark(spark)
    )
    actual = matches.select("document.doc_id", "item_id", "matched_tokens")
    assert_rows_equal(actual, [(gap, 1, 22) for gap, _ in rows])


def test_empty_tables_match_nothing(spark):
    assert_rows_equal(
        build_contamination_report(documents(spark, [(1, ITEM)]), benchmark(spark, [])),
        [(1, *UNCONTAMINATED_RESULT)],
    )
    assert_rows_equal(
        build_contamination_report(documents(spark, []), benchmark(spark)), []
    )


def test_sample_contamination_counts_match_substring_search(spark, small_data):
    def load_normalized_texts(table: str) -> list[tuple]:
        rows = collect_rows(pq.read_table(f"{small_data}/{table}.parquet"))
        return [
            (row[0], f" {' '.join(re.findall(r'\w+', row[1].lower()))} ")
            for row in rows
        ]

    items = load_normalized_texts("benchmark")
    expected = [
        (doc_id, sum(item in text for _, item in items))
        for doc_id, text in load_normalized_texts("documents")
    ]
    assert sum(count for _, count in expected) > 10
    assert_rows_equal(
        queries.benchmark_contamination(spark, small_data).select("doc_id", "n_items"),
        expected,
    )
