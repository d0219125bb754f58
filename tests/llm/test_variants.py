"""Tests for variant search, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from catalogflow.llm.arrays import RaggedArray, lengths_to_offsets
from catalogflow.llm.variants import Excerpts


@pytest.mark.parametrize(
    "shingles, percent", [(3, 80), (12, 60), (10**6, 60), (10**6, 100)]
)
def test_each_window_matches_first_similar_candidate(shingles, percent):
    rng = np.random.default_rng(shingles)
    n_rows = 200
    span = 8
    random_tokens = rng.integers(-shingles, shingles, (n_rows, 15))
    token_matrix = np.where(
        rng.random((n_rows, 15)) < 0.2, random_tokens, random_tokens[0]
    )
    starts = rng.integers(0, 3, n_rows)
    ends = rng.integers(13, 16, n_rows)
    group_ids = np.arange(n_rows) // 70
    doc_ids = np.arange(n_rows) // 2
    candidates = np.flatnonzero(rng.random(n_rows) < 0.8)
    positions = [
        (row, column)
        for row in range(n_rows)
        for column in range(starts[row], ends[row] - span + 1)
    ]
    windows = {
        (row, column): set(token_matrix[row, column : column + span])
        for row, column in positions
    }
    expected = {}
    for (row, column), target in windows.items():
        for candidate in candidates[
            (group_ids[candidates] == group_ids[row])
            & (doc_ids[candidates] < doc_ids[row])
        ]:
            source = windows.get((candidate, column), set())
            if 100 * len(target & source) >= percent * len(target | source):
                expected.setdefault((row, column), candidate)

    excerpts = [token_matrix[row, starts[row] : ends[row]] for row in range(n_rows)]
    tokens = RaggedArray(np.concatenate(excerpts), lengths_to_offsets(ends - starts))
    match_batches = Excerpts(tokens, starts, group_ids, doc_ids, span, percent).matches(
        *np.array(positions).T, candidates
    )
    assert (
        expected
        and {
            (row, column): candidate
            for batch in match_batches
            for row, column, candidate in batch.T
        }
        == expected
    )
