"""Merged classes, explained predictions and vocabulary shifts, each against a plain recount."""

from __future__ import annotations

import collections
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from headliner.plans import evaluation, explanations, filing


def test_merges_follow_the_largest_confusion(spark, sf0001):
    found = collections.defaultdict(list)
    for r in sorted(filing.merge_confused_classes(spark, sf0001).collect()):
        found[r.run_id].append(r)
    pairs = collections.defaultdict(list)
    for r in evaluation.confusion_matrix(spark, sf0001).collect():
        pairs[r.run_id].append(r)
    assert found and set(found) <= set(pairs)
    for run, rows in pairs.items():
        group = {c: c for r in rows for c in (r.true_category, r.predicted_category)}
        for step in found[run]:
            names, best = sorted(set(group.values())), None
            for i, a in enumerate(names):
                for b in names[i + 1:]:
                    wrong = sum(r.n for r in rows if {group[r.true_category], group[r.predicted_category]} == {a, b})
                    size = sum(r.n for r in rows if group[r.true_category] in (a, b))
                    if wrong and (best is None or Fraction(wrong, size) > best[0]):
                        best = Fraction(wrong, size), a, b
            assert (step.group_a, step.group_b) == best[1:] and step.confusion == pytest.approx(float(best[0]))
            group = {c: best[1] if g == best[2] else g for c, g in group.items()}
            right = sum(r.n for r in rows if group[r.true_category] == group[r.predicted_category])
            assert step.accuracy == pytest.approx(right / sum(r.n for r in rows))
            assert step.groups_left == len(set(group.values()))
        assert all(group[r.true_category] == group[r.predicted_category] for r in rows)


def test_contributions_add_up_to_the_margin(spark, sf0001):
    rows = explanations.explain_predictions(spark, sf0001).collect()
    articles = collections.defaultdict(list)
    for r in rows:
        articles[r.article_id].append(r)
    gaps = collections.defaultdict(list)
    for own in articles.values():
        own.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r.contribution, r.term))
        assert own[0].margin >= 0 and own[0].predicted != own[0].runner_up
        sign = 1 if own[0].predicted < own[0].runner_up else -1
        gaps[tuple(sorted((own[0].predicted, own[0].runner_up)))].append(
            sign * (own[0].margin - sum(r.contribution for r in own)))
    assert len(gaps) > 1
    for found in gaps.values():
        assert found == pytest.approx([found[0]] * len(found), abs=1e-9)


def test_terms_are_ranked_within_each_article():
    lists = lambda *rows: pa.array(rows)
    found = explanations.ranked_terms(
        lists([0, 1, 2], [], [1]), lists([0.5, 0.5, 1.0], [], [2.0]), pa.array([0, 0, 1]), pa.array([1, 1, 0]),
        pa.array(["a", "b", "c"]), np.array([[1.0, 0.0], [1.0, 0.0], [3.0, 0.0]])).to_pylist()
    assert [[tuple(t.values()) for t in row] for row in found] == [
        [(1, "c", 3.0), (2, "a", 0.5), (3, "b", 0.5)], [], [(1, "b", -2.0)]]
