"""Test the edit-distance join against a brute-force comparison of all pairs."""

import itertools
import random

from skygauge.operators.spelling import edit_distance_join
from tests.helpers import collect_sorted_rows


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def test_edit_distance_join_finds_all_pairs_within_two_edits_at_any_length(spark):
    rng, alphabet = random.Random(0), "abé𝒵 "

    def apply_random_edits(name, num_edits):
        for _ in range(num_edits):
            position = rng.randint(0, len(name))
            suffix = name[position + rng.randint(0, 1) :]
            name = name[:position] + rng.choice(["", "", *alphabet]) + suffix
        return name

    targets = [
        "".join(rng.choices(alphabet, k=n)) for n in [0, 1, 2, 3, *range(21, 29), 60]
    ]
    names = {
        apply_random_edits(target, num_edits)
        for target in targets
        for num_edits in [1, 2, 2, 3] * 6
    }
    result_df = edit_distance_join(
        spark.createDataFrame([(name,) for name in names], "name string"),
        spark.createDataFrame([(target,) for target in targets], "target string"),
    )
    distances = [
        (*pair, edit_distance(*pair)) for pair in itertools.product(names, targets)
    ]
    assert collect_sorted_rows(result_df) == sorted(
        row for row in distances if row[2] <= 2
    )
