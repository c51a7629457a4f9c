"""Test the queries that rebuild the keyword dictionary against a brute-force implementation."""

from collections import Counter

import pytest

from billflow.schemas import FACTS, MERCHANTS, RULES
from tests.brute_force import ProposalSummary
from tests.helpers import assert_same_rows, read_rows


@pytest.fixture(scope="session")
def proposals(data_dir):
    return ProposalSummary(data_dir)


@pytest.fixture(scope="session")
def rules(data_dir):
    return sorted(read_rows(data_dir, RULES), key=lambda rule: rule["rule_rank"])


@pytest.mark.query("parse_proposals")
def test_parse_proposals(result, proposals):
    counts = {
        proposal_id: len(candidates)
        for proposal_id, candidates in proposals.candidates.items()
    }
    expected = [
        (proposal_id, outcome, counts.get(proposal_id))
        for proposal_id, outcome in proposals.outcomes.items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("screen_keywords")
def test_screen_keywords(result, proposals):
    expected = proposals.screened(proposals.candidates)
    assert_same_rows(result, expected)


@pytest.mark.query("dropped_keyword_report")
def test_dropped_keyword_report(result, proposals):
    dropped = [
        (proposal_id, label, keyword)
        for proposal_id, label, _, keyword, verdict in proposals.screened(
            proposals.final
        )
        if verdict in ("noise", "not_merchant")
    ]
    counts = (len(dropped), max(len(dropped) - 20, 0))
    expected = [(n, *row, *counts) for n, row in enumerate(dropped[:20], start=1)]
    assert_same_rows(result, expected)


@pytest.mark.query("review_changes")
def test_review_changes(result, proposals):
    expected = []
    for batch in proposals.batches:
        proposal_ids = [
            proposals.latest.get((batch, stage)) for stage in ("draft", "review")
        ]
        if None in proposal_ids:
            continue
        draft, review = (
            proposals.candidates[proposal_id] for proposal_id in proposal_ids
        )
        for keyword in {keyword for _, _, keyword in draft + review}:
            before, after = (
                sorted({label for label, _, text in candidates if text == keyword})
                for candidates in (draft, review)
            )
            if before != after:
                change = (
                    "moved" if before and after else "added" if after else "removed"
                )
                expected.append((batch, keyword, before, after, change))
    assert_same_rows(result, expected)


@pytest.mark.query("normalize_rules")
def test_normalize_rules(result, proposals):
    expected = [(keyword, *entry) for keyword, entry in proposals.dictionary().items()]
    assert_same_rows(result, expected)


@pytest.mark.query("rule_counts")
def test_rule_counts(result, proposals):
    kept_counts = Counter(label for label, _ in proposals.dictionary().values())
    screened = proposals.screened(proposals.final)
    dropped_counts = Counter(
        row[1] for row in screened if row[-1] in ("noise", "not_merchant")
    )
    expected = [
        (label, kept_counts[label], dropped_counts[label])
        for label in proposals.taxonomy
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("regenerate_rules")
def test_regenerate_rules(result, proposals, rules):
    if len(proposals.final) == len(proposals.batches):
        ranks = {
            label: (c["match_rank"], c["conflict_rank"])
            for label, c in proposals.taxonomy.items()
        }
        sorted_labels = sorted(ranks, key=ranks.get)
        expected = [
            (label, keyword, sorted_labels.index(label) + 1, "综合", 1, True)
            for keyword, (label, _) in proposals.dictionary().items()
        ]
    else:
        expected = {
            (rule["main_cat"], rule["keyword"], None, None, None, False)
            for rule in rules
        }
    assert_same_rows(result, expected)


@pytest.mark.query("rule_change_impact")
def test_rule_change_impact(result, data_dir, proposals, rules):
    old_rules = [(rule["keyword"], rule["main_cat"]) for rule in rules]
    new_rules = sorted(
        ((keyword, label) for keyword, (label, _) in proposals.dictionary().items()),
        key=lambda rule: proposals.taxonomy[rule[1]]["match_rank"],
    )
    transitions = {
        merchant["peer_id"]: tuple(
            next(
                (
                    label
                    for keyword, label in rule_set
                    if keyword in merchant["original_name"]
                ),
                "none",
            )
            for rule_set in (old_rules, new_rules)
        )
        for merchant in read_rows(data_dir, MERCHANTS)
    }
    expenses = Counter()
    for fact in read_rows(data_dir, FACTS):
        expenses[transitions.get(fact["peer_id"])] += (
            fact["amount"] if fact["direction"] == 1 else 0
        )
    expected = [
        (*transition, count, expenses[transition])
        for transition, count in Counter(transitions.values()).items()
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("rules_file_round_trip")
def test_rules_file_round_trip(result, rules):
    rules_by_label = {}
    for rule in rules:
        rules_by_label.setdefault(rule["main_cat"], []).append(rule)
    entries = [
        (
            n,
            position,
            label,
            label_rules[0]["sub_cat"],
            label_rules[0]["is_essential"],
            rule["keyword"],
        )
        for n, (label, label_rules) in enumerate(rules_by_label.items(), start=1)
        for position, rule in enumerate(label_rules, start=1)
    ]
    expected = [(rank, *entry) for rank, entry in enumerate(entries, start=1)]
    assert_same_rows(result, expected)
