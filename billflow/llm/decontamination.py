"""Detect exact and edited copies of benchmark items in a corpus using seed-and-extend matching.

Rare n-grams of the items serve as seeds. Corpus passages that contain a seed are joined to that
seed's items, and each candidate pair is scored by word-level local alignment (Smith and Waterman,
"Identification of common molecular subsequences", 1981). Words are lowercased runs of letters and
digits, so matching is insensitive to case, punctuation and spacing.

Evenly spaced edits can break every contiguous n-gram, so seeds may have gaps. An item n-gram may
skip one word before its last word. A document n-gram may skip one or two words there, or one word
between each pair of its words. For trigrams, edits that evade all of these shapes are too dense
for a long copy to reach half the score of an exact match.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billflow.llm.frames import document_key, restore_columns, add_working_columns
from billflow.llm.text_arrays import (
    Words,
    alphanumeric_words,
    decode_characters,
    iter_chunked_batches,
    gapped_hashes,
    to_list_array,
)
from billflow.operators.joins import lookup_join
from billflow.operators.ordering import add_row_numbers
from billflow.workspace import materialize

MATCH, MISMATCH, GAP = 2, -1, -1

# Each item keeps this many of its rarest n-grams as seeds, even if they are common.
_MIN_SEEDS = 3
# Maximum candidate items per tile. Tiling spreads a passage with many candidates across tasks.
_ITEMS_PER_TILE = 1024
# Lower bound on the corpus size used for frequencies. Below it, random matches are negligible.
_FEWEST_CORPUS_WORDS = 10_000_000
# The Bloom filter drops most corpus words and n-grams before the shuffle. With three million
# entries, its false positive rate is one in 18,000.
_BLOOM_FILTER_BITS = 1 << 27
_BLOOM_FILTER_HASHES = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seed_words: int = 3,
    max_seed_chance: float = 1e-8,
    min_similarity: float = 0.5,
    min_copied_words: int = 13,
) -> DataFrame:
    """Add `contaminated`, `item_id`, `score`, `similarity`, `start_word` and `end_word` to `docs`.

    `benchmark` has `item_id` and `text`. An alignment scores +2 per matching word and -1 per
    substitution, insertion or deletion; `similarity` is `score` divided by the score of a full
    copy. A document is contaminated if an item reaches `min_similarity` or the score of
    `min_copied_words` consecutive matches. The other columns describe the best such alignment (ties
    go to the lowest `item_id`, then the earliest position) and are null for clean documents.

    An n-gram of `seed_words` words is rare if its probability per position, estimated from corpus
    word frequencies, is at most `max_seed_chance`. Unlike the n-gram's own count, this estimate
    barely grows when an item has leaked into thousands of documents. An exact copy of a whole item,
    or of `min_copied_words` consecutive words of one, is always found, even if its words are
    common. A rare n-gram is a seed for every item that contains it, with no cap on their number.

    Frequencies assume a corpus of at least ten million words, since no word would be rare in a
    tiny corpus. This can only add seeds.

    An item shorter than `seed_words` is its own seed if it is rare. Otherwise it matches nothing,
    as do null and empty items. Null and empty texts are clean, and long texts are searched in full.
    Duplicate rows are preserved and get identical results, a null `doc_id` or `item_id` is treated
    like any other value, and empty input returns no rows. Existing columns with the same names as
    the result columns are replaced.
    """
    items = _prepare_items(benchmark, seed_words)
    seeds = materialize(
        _select_seeds(items, docs, seed_words, max_seed_chance, min_copied_words)
    )
    # An alignment with a positive score spans less than three times the item's length.
    sizes_df = items.where("size(grams) > 0").select(
        "tier", F.size("item_words").alias("size")
    )
    tier_stats = (
        sizes_df.groupBy("tier").agg(3 * F.max("size"), F.min("size")).collect()
    )
    min_item_length = min((size for *_, size in tier_stats), default=seed_words)
    shapes = [
        *_document_ngram_offsets(seed_words),
        *map(range, range(min_item_length, seed_words)),
    ]
    max_span_by_tier = {tier: max_span for tier, max_span, _ in tier_stats}
    passages = materialize(_seeded_passages(docs, seeds, shapes, max_span_by_tier))

    def is_copy(score: Column | int, length: Column | int) -> Column | bool:
        return (score / (MATCH * length) >= min_similarity) | (
            score >= MATCH * min_copied_words
        )

    unique_passages_df = materialize(
        passages.select("passage", "words", "seeds").dropDuplicates(["passage"])
    )
    alignments_df = _align_candidates(
        _find_candidates(unique_passages_df, seeds), unique_passages_df, items, is_copy
    )
    match_columns = ("item_id", "score", "similarity", "start_word", "end_word")
    ranked_match = F.struct((-F.col("score")).alias("rank"), *match_columns)
    best_match = F.min(F.when(F.col("copied"), ranked_match)).alias("best")
    passage_matches_df = materialize(
        alignments_df.groupBy("passage").agg(best_match).where("best IS NOT NULL")
    )
    doc_matches_df = (
        lookup_join(
            passages.select("key", "first_word", "passage"),
            passage_matches_df,
            "passage",
            "inner",
        )
        .select("key", "first_word", "best.*")
        .withColumns(
            {
                name: F.col("first_word") + F.col(name)
                for name in ("start_word", "end_word")
            }
        )
    )
    best_matches_df = materialize(
        doc_matches_df.groupBy("key").agg(F.min(ranked_match).alias("best"))
    )
    flagged_df = add_working_columns(docs, key=document_key()).join(
        best_matches_df, "key", "left"
    )
    flagged_df = flagged_df.select(
        "*", F.col("best").isNotNull().alias("contaminated"), "best.*"
    )
    return restore_columns(flagged_df, "contaminated", *match_columns)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of `docs` that `find_contamination` does not flag with the given options."""
    working_df = add_working_columns(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return restore_columns(
        find_contamination(working_df, benchmark, **options).where("NOT contaminated")
    )


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the score of the best local alignment and its start and end in the passage.

    Ties go to the earliest start, then the earliest end. Each cell packs its score times `scale`
    plus the distance from its start to the end of the passage, so a single maximum compares both
    and only one row of the matrix is kept.
    """
    scale = len(passage) + 1
    zero_score_row = np.arange(scale)[::-1]
    gap_penalties = GAP * scale * np.arange(scale)
    row = best = zero_score_row
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(zero_score_row, row + GAP * scale)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        best = np.maximum(best, row)
    end = int(best.argmax())
    score, offset_from_end = divmod(int(best[end]), scale)
    return score, len(passage) - offset_from_end, end


def _select_seeds(
    items: DataFrame, docs: DataFrame, n: int, max_probability: float, run_length: int
) -> DataFrame:
    """Return the distinct `seed` and `item_no` pairs used to generate candidates.

    All rare n-grams are selected, gapped or not. Among contiguous n-grams of `n` words, each item's
    rarest and least shared are also selected, as is the rarest in every window of `run_length`
    words. A seed is the n-gram hash XOR the item's tier, so it only joins to that tier's passages.
    """
    all_ngrams_df = materialize(_estimate_ngram_probabilities(items, docs, n))
    contiguous_df = all_ngrams_df.where("is_whole")
    item_counts_df = materialize(
        contiguous_df.groupBy("gram").agg(F.count_distinct("item_no").alias("sharers"))
    )
    rarity = F.struct("chance", "gram")
    item_window = Window.partitionBy("item_no")
    max_offset = max(run_length - n, 0)
    forward_window = item_window.orderBy("place").rangeBetween(0, max_offset)
    backward_window = item_window.orderBy("place").rangeBetween(-max_offset, 0)
    is_full_window = F.count("*").over(forward_window) > max_offset
    ranked_df = (
        lookup_join(contiguous_df, item_counts_df, "gram")
        .withColumn("rank", F.dense_rank().over(item_window.orderBy(rarity)))
        .withColumn(
            "own_rank", F.dense_rank().over(item_window.orderBy("sharers", rarity))
        )
        .withColumn(
            "pick", F.when(is_full_window, F.min(rarity).over(forward_window)["gram"])
        )
        .withColumn("picks", F.collect_list("pick").over(backward_window))
    )
    is_required = F.expr(
        f"least(rank, own_rank) <= {_MIN_SEEDS} OR array_contains(picks, gram)"
    )
    selected_df = ranked_df.where(is_required).select(*all_ngrams_df.columns)
    selected_df = selected_df.union(
        all_ngrams_df.where(F.col("chance") <= max_probability)
    )
    return selected_df.selectExpr("gram ^ tier AS seed", "item_no").distinct()


def _estimate_ngram_probabilities(
    items: DataFrame, docs: DataFrame, n: int
) -> DataFrame:
    """Return the position (`place`) and probability (`chance`) of each item n-gram.

    Only n-grams whose words all occur in the corpus are returned. `is_whole` is false if the n-gram
    has a gap or its item is shorter than `n`.
    """
    explode_sql = "posexplode(arrays_zip(item_words, grams, gapped)) AS (place, at)"
    item_words_df = items.selectExpr(
        "item_no", "tier", f"size(item_words) >= {n:d} AS is_long", explode_sql
    )
    item_words_df = item_words_df.withColumn("word", F.col("at.item_words"))
    count_words = functools.partial(
        _count_words, wanted=_build_bloom_filter(item_words_df, "word")
    )
    word_counts_df = materialize(
        docs.select("text")
        .mapInArrow(count_words, "word long, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    total_words = max(
        word_counts_df.selectExpr("coalesce(sum(uses), 0)").first()[0],
        _FEWEST_CORPUS_WORDS,
    )

    item_window = Window.partitionBy("item_no").orderBy("place")
    frequency = F.col("share")
    prefix_prob = (
        F.product(frequency).over(item_window.rowsBetween(0, n - 2))
        if n > 1
        else F.lit(1.0)
    )
    contiguous_prob, gapped_prob = (
        prefix_prob * F.lead(frequency, offset, 1.0).over(item_window)
        for offset in (n - 1, n)
    )
    unpivot_sql = "stack(2, at.grams, whole, is_long, at.gapped, gapped, false) (gram, chance, is_whole)"
    return (
        lookup_join(item_words_df, word_counts_df, "word")
        .withColumn("share", F.coalesce("uses", F.lit(0)) / total_words)
        .withColumns({"whole": contiguous_prob, "gapped": gapped_prob})
        .selectExpr("item_no", "tier", "place", unpivot_sql)
        .where("gram IS NOT NULL AND chance > 0")
    )


def _gapped_offsets(n: int, gap_size: int) -> tuple[int, ...]:
    return (*range(n - 1), n - 1 + gap_size) if n > 1 else (0,)


def _document_ngram_offsets(n: int) -> list[tuple[int, ...]]:
    return sorted(
        {
            *(_gapped_offsets(n, gap_size) for gap_size in range(3)),
            tuple(range(0, 2 * n, 2)),
        }
    )


def _words(texts: pa.Array) -> Words:
    return alphanumeric_words(decode_characters(texts, lower=True))


def _prepare_items(benchmark: DataFrame, n: int) -> DataFrame:
    """Deduplicate and tokenize the benchmark items.

    Each row has `item_no`, the lowest `item_id` for its text, `item_words`, `grams` and `gapped`
    n-grams. Items in the same `tier` are within a factor of two in length. Passages are extracted
    per tier, so a few long items do not widen the passages that short items are aligned with.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunked_batches(batches):
            words = _words(batch["text"])
            ngram_sets = [gapped_hashes(words, range(n))]
            for size in range(1, n):
                starts, ngrams = gapped_hashes(words, range(size))
                is_entire_item = np.isin(
                    starts, words.bounds[:-1][np.diff(words.bounds) == size]
                )
                ngram_sets.append((starts[is_entire_item], ngrams[is_entire_item]))
            ngrams_by_column = {
                "grams": _merge_by_position(ngram_sets),
                "gapped": gapped_hashes(words, _gapped_offsets(n, 1)),
            }
            columns = {
                name: to_list_array(ngrams, np.searchsorted(starts, words.bounds))
                for name, (starts, ngrams) in ngrams_by_column.items()
            }
            item_words = to_list_array(words.hashes, words.bounds)
            yield pa.record_batch(
                {"item_id": batch["item_id"], "item_words": item_words} | columns
            )

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    unique_items_df = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    schema = f"item_id {id_type}, item_words array<long>, grams array<long>, gapped array<long>"
    items = add_row_numbers(
        unique_items_df.mapInArrow(tokenize, schema),
        ["item_id", "item_words"],
        "item_no",
    )
    return items.withColumn("tier", F.length(F.bin(F.size("item_words"))))


def _merge_by_position(
    ngram_sets: Sequence[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge (positions, hashes) array pairs into one pair sorted by position."""
    positions, hashes = map(np.concatenate, zip(*ngram_sets))
    order = np.argsort(positions, kind="stable")
    return positions[order], hashes[order]


def _build_bloom_filter(rows: DataFrame, column: str) -> Broadcast:
    """Build and broadcast a fixed-size Bloom filter of the hashes in `column`, for `_might_contain`."""
    start = F.col(column).bitwiseAND(_BLOOM_FILTER_BITS - 1)
    stride = F.shiftright(column, 32)
    bit_positions = [
        (start + probe * stride).bitwiseAND(_BLOOM_FILTER_BITS - 1) + 1
        for probe in range(_BLOOM_FILTER_HASHES)
    ]
    bitmaps_df = (
        rows.select(F.explode(F.array(bit_positions)).alias("bit"))
        .groupBy(F.bitmap_bucket_number("bit"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")))
    )
    bits = np.zeros(_BLOOM_FILTER_BITS // 8, np.uint8)
    for bucket, bitmap in bitmaps_df.collect():
        bits[(bucket - 1) * len(bitmap) : bucket * len(bitmap)] = np.frombuffer(
            bitmap, np.uint8
        )
    return rows.sparkSession.sparkContext.broadcast(bits)


def _might_contain(bloom_filter: Broadcast, hashes: np.ndarray) -> np.ndarray:
    def is_set(probe_hashes: np.ndarray) -> np.ndarray:
        bits = bloom_filter.value.take((probe_hashes & (_BLOOM_FILTER_BITS - 1)) >> 3)
        return (bits >> (probe_hashes.astype(np.uint8) & 7) & 1).view(bool)

    maybe_present = is_set(hashes)
    for probe in range(1, _BLOOM_FILTER_HASHES):
        remaining = np.flatnonzero(maybe_present)
        maybe_present[remaining] = is_set(
            hashes[remaining] + probe * (hashes[remaining] >> 32)
        )
    return maybe_present


def _count_words(
    batches: Iterator[pa.RecordBatch], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Count each word that passes the `wanted` Bloom filter, grouping all others under hash 0."""
    for batch in iter_chunked_batches(batches):
        hashes = _words(batch["text"]).hashes
        words, counts = np.unique(
            hashes * _might_contain(wanted, hashes), return_counts=True
        )
        yield pa.record_batch({"word": words, "uses": counts})


def _seeded_passages(
    docs: DataFrame,
    seeds: DataFrame,
    shapes: Sequence[Sequence[int]],
    reaches: Mapping[int, int],
) -> DataFrame:
    """Extract the passages around possible seed hits for each tier.

    Hits are grouped into blocks of `reaches[tier]` words and padded by that many words on each
    side. Passages with identical words and seeds share the same 128-bit `passage` hash.
    """
    bloom_filter = _build_bloom_filter(seeds, "seed")

    def find_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunked_batches(batches):
            words = _words(batch["text"])
            hits_by_tier = {tier: [] for tier in reaches}
            for positions, ngrams in (gapped_hashes(words, shape) for shape in shapes):
                for tier, hits in hits_by_tier.items():
                    is_hit = _might_contain(bloom_filter, ngrams ^ tier)
                    hits.append((positions[is_hit], ngrams[is_hit] ^ tier))
            for tier, hits in hits_by_tier.items():
                positions, hit_seeds = _merge_by_position(hits)
                if len(positions):
                    yield _extract_passages(
                        batch["key"], words, positions, hit_seeds, reaches[tier]
                    )

    keyed_df = docs.select(document_key().alias("key"), "text")
    key_type = keyed_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, first_word long, words array<long>, seeds array<long>"
    passage_hash = F.struct(
        F.xxhash64("words").alias("high"), F.xxhash64("seeds", "words").alias("low")
    )
    return keyed_df.mapInArrow(find_passages, schema).withColumn(
        "passage", passage_hash
    )


def _extract_passages(
    keys: pa.Array, words: Words, positions: np.ndarray, seeds: np.ndarray, reach: int
) -> pa.RecordBatch:
    doc_indices = np.searchsorted(words.bounds, positions, "right") - 1
    block_starts = positions - (positions - words.bounds[doc_indices]) % reach
    bounds = np.flatnonzero(np.diff(block_starts, prepend=-1, append=-1))
    doc_indices = doc_indices[bounds[:-1]]
    starts = np.maximum(positions[bounds[:-1]] - reach, words.bounds[doc_indices])
    ends = np.minimum(positions[bounds[1:] - 1] + reach, words.bounds[doc_indices + 1])
    return pa.record_batch(
        {
            "key": keys.take(doc_indices),
            "first_word": starts - words.bounds[doc_indices],
            "words": pa.array(
                [words.hashes[start:end] for start, end in zip(starts, ends)]
            ),
            "seeds": to_list_array(seeds, bounds),
        }
    )


def _find_candidates(passages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the `item_nos` that share a seed with each `passage`, grouped by `tile`.

    Seeds with the same set of items form a `family`, so a passage joins to items with shared text
    once rather than once per seed in that text. Family hash collisions can only add candidates.
    """
    family_hash = F.bit_xor(F.xxhash64("item_no")).alias("family")
    seed_families_df = materialize(seeds.groupBy("seed").agg(family_hash))
    family_items_df = materialize(
        lookup_join(seeds, seed_families_df, "seed", "inner").drop("seed").distinct()
    )
    hits_df = passages.select("passage", F.explode("seeds").alias("seed"))
    passage_families_df = materialize(
        lookup_join(hits_df, seed_families_df, "seed", "inner").drop("seed").distinct()
    )
    pairs_df = lookup_join(passage_families_df, family_items_df, "family", "inner")
    tiles = pairs_df.groupBy(
        "passage", F.expr(f"item_no DIV {_ITEMS_PER_TILE}").alias("tile")
    )
    return materialize(tiles.agg(F.collect_set("item_no").alias("item_nos")))


def _align_candidates(
    tiles: DataFrame, passages: DataFrame, items: DataFrame, is_copy: Callable
) -> DataFrame:
    """Align each candidate pair, returning a `copied` flag and each copy's score and passage span."""

    def align(item_words: pa.Array, passage_words: pa.Array) -> pa.Array:
        alignments = []
        for passage, pairs in itertools.groupby(
            zip(item_words, passage_words), lambda p: p[1]
        ):
            candidate_items = (item.values.to_numpy() for item, _ in pairs)
            alignments += _align_items(
                candidate_items, passage.values.to_numpy(), is_copy
            )
        columns = np.array(alignments, np.int64).reshape(-1, 3).T
        return pa.StructArray.from_arrays(list(columns), ["score", "start", "end"])

    # Tiles are small but CPU-heavy, so fix the partition count to stop AQE from coalescing them.
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs_df = (
        lookup_join(tiles, passages.drop("seeds"), "passage", "inner")
        .repartition(num_partitions, "passage", "tile")
        .select("passage", "words", F.explode("item_nos").alias("item_no"))
    )
    alignment = F.arrow_udf(align, "score long, start long, end long")(
        "item_words", "words"
    )
    score = F.col("found.score")
    length = F.size("item_words")
    return (
        lookup_join(pairs_df, items.drop("grams", "gapped"), "item_no", "inner")
        .withColumn("found", alignment)
        .select(
            "passage",
            "item_id",
            score,
            is_copy(score, length).alias("copied"),
            (score / (MATCH * length)).alias("similarity"),
            F.col("found.start").alias("start_word"),
            F.col("found.end").alias("end_word"),
        )
    )


def _align_items(
    items: Iterable[np.ndarray], passage: np.ndarray, is_copy: Callable
) -> Iterator[tuple[int, int, int]]:
    """Yield each item's `smith_waterman` result for one passage, or zeros if it cannot be a copy.

    The score is bounded by the item's best span when every word found in the passage counts as a
    match. Words absent from the passage are interchangeable and add nothing at either end, so items
    that differ only in those words share one cached alignment.
    """
    vocabulary, encoded_passage = np.unique(passage, return_inverse=True)
    cache = {}
    for item in items:
        codes = vocabulary.searchsorted(item)
        in_passage = vocabulary.take(codes, mode="clip") == item
        prefix_sums = np.where(in_passage, MATCH, max(MISMATCH, GAP)).cumsum()
        upper_bound = int(
            (prefix_sums - np.minimum.accumulate(np.minimum(prefix_sums, 0))).max()
        )
        if not upper_bound or not is_copy(upper_bound, len(item)):
            yield 0, 0, 0
            continue
        first, last = np.flatnonzero(in_passage)[[0, -1]]
        encoded_item = np.where(in_passage, codes, -1)[first : last + 1]
        if (key := encoded_item.tobytes()) not in cache:
            cache[key] = smith_waterman(encoded_item, encoded_passage)
        yield cache[key]
