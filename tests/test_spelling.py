import random

import pytest

from shoptrail.plans.journeys.searches import search_spelling_corrections
from tests.support import make_action, rows


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        diagonal, costs[0] = costs[0], row
        for column, target_char in enumerate(target, 1):
            min_cost = min(
                costs[column] + 1,
                costs[column - 1] + 1,
                diagonal + (source_char != target_char),
            )
            diagonal, costs[column] = costs[column], min_cost
    return costs[-1]


@pytest.mark.parametrize("max_edits", [2, 3])
def test_corrections_match_brute_force_search(spark, shop, no_broadcast, max_edits):
    rng = random.Random(max_edits)
    terms = [
        "".join(rng.choices("abé\U0001f375", k=rng.randint(1, 9))) for _ in range(700)
    ]
    session_counts = {
        term: rng.choice([0, 1, 1, 1, 2, 4, 5, 9, 10, 25]) for term in terms
    }
    session_counts |= {"long " * 60 + "tea": 5, "ong " + "long " * 59 + "tee": 1}
    actions = [
        make_action(f"s{n}", search_keyword=term)
        for term, count in session_counts.items()
        for n in range(count)
    ]
    actions += [
        make_action(None, search_keyword=f" {term.upper()}\t")
        for term in session_counts
    ]

    expected = []
    for term, term_count in sorted(session_counts.items()):
        candidates = [
            candidate
            for candidate, count in session_counts.items()
            if count >= 5 * max(term_count, 1)
        ]
        scored_candidates = [
            (edit_distance(term, candidate), -session_counts[candidate], candidate)
            for candidate in candidates
        ]
        distance, negated_count, correction = min(
            scored_candidates, default=(99, 0, "")
        )
        if distance <= max_edits and 2 * distance < len(term):
            expected.append((term, correction, distance, term_count, -negated_count))
    assert len(expected) > 100
    assert (
        rows(
            search_spelling_corrections(
                spark, shop(user_visit_action=actions), max_edits=max_edits
            )
        )
        == expected
    )
