"""Test alignment against textbook Smith-Waterman, and detection of synthetic benchmark leaks."""

import random
import re
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from billflow.llm import decontamination, queries
from billflow.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from tests.llm.corpora import documents, edge_case_rows, random_text, sample, table

ITEM = random_text(101, 30)
LONG_ITEM = random_text(102, 200)
SHORT_ITEM = random_text(103, 6)
WORDS = st.lists(st.integers(0, 3), max_size=14)


def benchmark(spark, rows):
    return table(spark, rows, item_id="int64", text="string")


def reference_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i, j] + (2 if a == b else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


def embed_in_text(words, before=40):
    return " ".join([random_text(201, before), *words, random_text(202, 40)])


@given(WORDS, WORDS)
def test_alignment_returns_optimal_score_and_span(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


def test_detects_exact_edited_and_partial_copies_without_false_positives(
    spark, any_size
):
    words = ITEM.split()
    injected_docs = {
        100: embed_in_text(words),
        101: embed_in_text([f"{word.upper()},\n" for word in words], before=50_000),
        102: embed_in_text(
            ["other" if i % 5 == 2 else word for i, word in enumerate(words)], before=85
        ),
        103: embed_in_text([*words[:10], "in", "fact", *words[10:20], *words[23:]]),
        104: embed_in_text(LONG_ITEM.split()[60:80]),
        105: SHORT_ITEM,
        106: embed_in_text(words[:8]),
        107: embed_in_text(words[::-1]),
        108: "前文天地玄黄宇宙洪荒后文",
    }
    items = [(2, ITEM), (1, ITEM), (1, ITEM), (3, LONG_ITEM), (None, SHORT_ITEM)]
    items += [(5, None), (6, ""), (7, "two words"), (8, "天地玄黄，宇宙洪荒。")]
    rows = [
        *edge_case_rows(),
        *injected_docs.items(),
        (100, injected_docs[100]),
        (None, injected_docs[100]),
    ]
    results = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()

    assert len(results) == len(rows) and all(row["key"] == "key" for row in results)
    matches = [
        (r.doc_id, r.item_id, r.score, r.start_word, r.end_word)
        for r in results
        if r.score
    ]
    assert sorted(matches, key=str) == [
        (100, 1, 60, 40, 70),
        (100, 1, 60, 40, 70),
        (101, 1, 60, 50_000, 50_030),
        (102, 1, 42, 85, 115),
        (103, 1, 49, 40, 69),
        (104, 3, 40, 40, 60),
        (105, None, 12, 0, 6),
        (108, 8, 16, 2, 10),
        (4, 7, 4, 0, 2),
        (None, 1, 60, 40, 70),
    ]
    assert sum(row.contaminated for row in results) == len(matches)


def test_detection_matches_all_pairs_alignment_for_each_edit_type(spark):
    rng = random.Random(7)
    stopwords = "the of and a to in is that".split()

    def make_words(num_words):
        rare_words = random_text(rng.random(), num_words).split()
        return [
            rng.choice(stopwords) if rng.random() < 0.4 else word for word in rare_words
        ]

    edits = {
        "random": lambda i, word: rng.choices(
            [[word], ["x"], [], [word, "x"]], [15, 2, 1, 2]
        )[0],
        "every third replaced": lambda i, word: ["x" if i % 3 == 2 else word],
        "every third deleted": lambda i, word: [word] * (i % 3 != 2),
        "one after every word": lambda i, word: [word, "x"],
        "one after every second": lambda i, word: [word, *"x" * (i % 2)],
        "two after every second": lambda i, word: [word, *"xy" * (i % 2)],
        "every second replaced": lambda i, word: ["x" if i % 2 else word],
    }
    items = [make_words(rng.randint(10, 40)) for _ in range(30)]
    copies = [
        (
            edit_type,
            [
                *make_words(15),
                *(word for pair in enumerate(item) for word in edit(*pair)),
                *make_words(9),
            ],
        )
        for edit_type, edit in edits.items()
        for item in items
    ]

    def is_contaminated(words):
        scores = (
            (smith_waterman(np.array(i), np.array(words))[0], len(i)) for i in items
        )
        return any(score >= min(length, 26) for score, length in scores)

    docs_df = documents(spark, enumerate(" ".join(words) for _, words in copies))
    result_df = find_contamination(
        docs_df, benchmark(spark, enumerate(map(" ".join, items)))
    )
    actual = {row.doc_id for row in result_df.where("contaminated").collect()}
    expected = {n for n, (_, words) in enumerate(copies) if is_contaminated(words)}
    assert actual == expected
    counts_by_type = Counter(copies[n][0] for n in expected)
    assert [counts_by_type[edit_type] > 15 for edit_type in edits] == [True] * 6 + [
        False
    ]


def test_detects_short_item_only_if_rare(spark):
    rows = [
        (1, embed_in_text(["Quantum chromodynamics!"])),
        (2, "quantum leap"),
        (3, "it is " * 5000),
    ]
    items_df = benchmark(
        spark, [(1, "quantum chromodynamics"), (2, "It is"), (3, "it")]
    )
    clean_df = drop_contaminated(documents(spark, rows), items_df)
    assert {row.doc_id for row in clean_df.collect()} == {2, 3}


def test_detects_widely_leaked_and_templated_items(spark):
    templated_items = [
        (n, f"which of the following is {random_text(n, 12)}") for n in range(40)
    ]
    leaked_rows = [(n, f"{ITEM} {n}") for n in range(3000)]
    clean_row = (-1, embed_in_text(["which of the following is"]))
    docs_df = documents(
        spark, [*leaked_rows, (-2, embed_in_text([templated_items[7][1]])), clean_row]
    )
    items_df = benchmark(spark, [(99, ITEM), *templated_items])
    clean_df = drop_contaminated(docs_df, items_df, max_seed_chance=1e-15)
    assert clean_df.dtypes == docs_df.dtypes
    assert [(row.doc_id, row.Score) for row in clean_df.collect()] == [(-1, "Score")]


def test_detects_edited_copies_of_prefix_shared_by_many_items(spark, any_size):
    items, rows, expected = [], [], []
    for num_items in (16, 17, 1500):
        prefix, first_id = random_text(num_items, 30).split(), 10_000 * num_items
        items += [
            (n, " ".join([*prefix, f"a{n} b{n} c{n}"]))
            for n in range(first_id, first_id + num_items)
        ]
        # Each copy preserves a different n-gram of the prefix and ends with a word of the last item.
        last_id = first_id + num_items - 1
        for ngram_start in range(len(prefix) - 2):
            edited_positions = {
                *range(ngram_start - 1, -1, -3),
                *range(ngram_start + 3, len(prefix), 3),
            }
            copy = [
                *(
                    "other" if i in edited_positions else w
                    for i, w in enumerate(prefix)
                ),
                f"a{last_id}",
            ]
            scores = {
                n: reference_score([*prefix, f"a{n}"], copy)
                for n in (first_id, last_id)
            }
            best_id = max(scores, key=scores.get)
            rows.append((first_id + ngram_start, " ".join(copy)))
            expected.append((first_id + ngram_start, best_id, scores[best_id]))
    result_df = find_contamination(documents(spark, rows), benchmark(spark, items))
    assert sorted(result_df.select("doc_id", "item_id", "score").collect()) == expected


def test_detects_edited_copies_without_minimum_corpus_size(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FEWEST_CORPUS_WORDS", 1)
    words = ITEM.split()
    rows = [(-1, random_text(106, 100_000))]
    # Synthetic edits: each copy preserves exactly one n-gram of the item.
    for ngram_start in range(len(words) - 2):
        edited_positions = {
            *range(ngram_start - 1, -1, -3),
            *range(ngram_start + 3, len(words), 3),
        }
        rows.append(
            (
                ngram_start,
                " ".join(
                    "other" if i in edited_positions else w for i, w in enumerate(words)
                ),
            )
        )
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark, [(1, ITEM)]))
    assert [row.doc_id for row in clean_df.collect()] == [-1]


def test_identical_passages_keep_their_own_offsets(spark):
    rows = [
        (offset, " ".join(["filler"] * offset + [ITEM])) for offset in (180, 270, 900)
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, [(1, ITEM)])
    )
    actual = result_df.select("doc_id", "start_word", "end_word").collect()
    assert sorted(actual) == [(offset, offset, offset + 30) for offset, _ in rows]


@given(
    st.lists(st.lists(st.integers(0, 6), min_size=1, max_size=14)),
    WORDS,
    st.integers(1, 12),
)
def test_batch_alignment_matches_single_alignment_above_threshold(
    items, passage, min_score
):
    items = list(map(np.array, items))
    passage = np.array([0, *passage])
    batch_results = decontamination._align_items(
        items, passage, lambda score, _: score >= min_score
    )
    for item, actual in zip(items, batch_results, strict=True):
        expected = smith_waterman(item, passage)
        assert actual == expected or (actual == (0, 0, 0) and expected[0] < min_score)


def test_detects_every_exact_run_without_rare_ngrams(spark):
    template = random_text(104, 20)
    items = [
        (0, LONG_ITEM),
        *((n, f"{template} {random_text(n, 30)}") for n in range(1, 30)),
    ]
    runs = [
        words[start : start + length]
        for words in (LONG_ITEM.split(), items[9][1].split())
        for length in (12, 13)
        for start in range(len(words) - length + 1)
    ]
    docs_df = documents(spark, [(len(run), " ".join(run)) for run in runs])
    result_df = find_contamination(docs_df, benchmark(spark, items), max_seed_chance=0)
    assert set(result_df.select("doc_id", "contaminated").collect()) == {
        (12, False),
        (13, True),
    }


def test_detects_long_item_without_widening_short_item_passages(spark, monkeypatch):
    original_fn = decontamination._seeded_passages
    captured_dfs = []

    def capture_passages(*args):
        captured_dfs.append(original_fn(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(decontamination, "_seeded_passages", capture_passages)
    long_text = random_text(105, 3000, "go hi ju ko wa xe yo qu")
    docs_df = documents(
        spark,
        [(1, embed_in_text([ITEM], before=5000)), (2, embed_in_text([long_text]))],
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, [(1, ITEM), (2, long_text)])
    )
    actual = result_df.select("doc_id", "item_id", "start_word", "end_word").collect()
    assert sorted(actual) == [(1, 1, 5000, 5030), (2, 2, 40, 3040)]
    assert (
        max(len(row.words) for row in captured_dfs[0].where("key.doc_id = 1").collect())
        <= 9 * 30
    )


def test_large_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(2_000_000).selectExpr(
        "xxhash64(id) AS seed", "id % 2 = 0 AS is_member"
    )
    bloom_filter = decontamination._build_bloom_filter(
        hashes_df.where("is_member"), "seed"
    )
    seeds, is_member = map(np.asarray, hashes_df.toArrow().columns)
    is_hit = decontamination._might_contain(bloom_filter, seeds)
    assert is_hit[is_member].all() and is_hit[~is_member].sum() < 10


def test_handles_empty_inputs(spark):
    assert (
        drop_contaminated(documents(spark, [(1, ITEM)]), benchmark(spark, [])).count()
        == 1
    )
    assert (
        drop_contaminated(documents(spark, []), benchmark(spark, [(1, ITEM)])).count()
        == 0
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [normalize(item["text"]) for item in sample(sample_dir, "benchmark")]
    texts = {
        doc["doc_id"]: normalize(doc["text"]) for doc in sample(sample_dir, "documents")
    }
    actual = queries.benchmark_contamination(spark, sample_dir).collect()
    assert {row.doc_id: row.contaminated for row in actual} == {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
