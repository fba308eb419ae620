"""Detect benchmark contamination in training documents using spaced seeds, tolerating word substitutions.

A *mask* such as `1111011` specifies which words of a span are hashed into a *seed* and which are ignored;
see Ma, Tromp and Li, "PatternHunter" (2002). Documents and benchmark items are joined on their seeds,
and each hit is then verified word by word. The masks are validated to cover every combination of
substitution positions, so the result is identical to an exhaustive comparison.

A seed shared by many items, such as the prefix of a templated question, is a *hot* join key: joining on it would
pair every document containing the phrase with all of those items. Both sides *extend* hot seeds to full windows,
excluding each possible set of substituted words, and join on these instead, so that only true overlaps match.

Words are lower-cased runs of letters and digits. Everything is implemented with native Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from wakeline.plans.grouping import aggregate
from wakeline.plans.lookup import LookupTable
from wakeline.plans.scratch import broadcast_if_small, materialize

MAX_SEED_PLACES = 8
"""Seeds that occur at more benchmark positions than this are treated as hot keys. Does not affect results."""

_WORDS_SQL = r"regexp_extract_all(lower(coalesce(text, '')), r'[\p{L}\p{M}\p{N}]+', 0)"
_ROW_KEY_SQL = "struct(doc_id, xxhash64(text) AS text_hash)"
"""Identifies a row even when ids are null or duplicated."""
_BLOOM_FILTER_SLOTS = 1 << 21
"""Number of rows in the Bloom filter used for large benchmarks: 32 MB regardless of input size."""


def _hashed_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


class SeedExtension(NamedTuple):
    """A window of `width` words around a seed of `mask`. `start` and the hashed `offsets` are relative to the seed."""

    mask: str
    width: int
    start: int
    offsets: tuple[int, ...]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as `window` aligned words with at most `substitutions` mismatches.

    An item shorter than the window must match over its full length, with proportionally fewer mismatches, rounded
    down: by default one for 7 to 12 words and none below that. An item shorter than `min_words` words, such as
    "yes", can match by chance, so it only contaminates a document that contains nothing else.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111010011")
    min_words: int = 7

    def __post_init__(self) -> None:
        self.extensions(self.window)

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return masks that detect every overlap with an item of `n_words` words.

        If a short item allows k substitutions and is split into k + 1 segments, at least one segment is unchanged.
        """
        if n_words >= self.window:
            return self.masks
        return ("1" * (n_words // (n_words * self.substitutions // self.window + 1)),)

    def extensions(self, width: int) -> list[SeedExtension]:
        """For each set of substitution positions in a window, extend an unaffected seed to all unchanged words."""
        seeds = [
            (mask, start)
            for mask in self.masks_for(width)
            for start in range(width - len(mask) + 1)
        ]
        extensions = []
        for substituted in combinations(
            range(width), width * self.substitutions // self.window
        ):
            intact_seeds = [
                (mask, pos)
                for mask, pos in seeds
                if all(pos + i not in substituted for i in _hashed_offsets(mask))
            ]
            if not intact_seeds:
                raise ValueError(
                    f"no mask survives substitutions at words {substituted} of the window"
                )
            mask, pos = intact_seeds[0]
            extensions.append(
                SeedExtension(
                    mask,
                    width,
                    -pos,
                    tuple(i - pos for i in range(width) if i not in substituted),
                )
            )
        return extensions


DEFAULT_RULE = OverlapRule()


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return one row per overlapping alignment of a `benchmark` item (`item_id`, `text`) with a document.

    Each row has `doc_id`, `item_id`, and the document span from `start_word` to `end_word` (exclusive), covering
    the first through last matching window. `n_equal` counts the matching words in that span, and `contaminates`
    indicates whether the overlap counts as contamination.
    """
    return _overlaps(docs, benchmark, rule).selectExpr("row.doc_id", "* EXCEPT (row)")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Add a `contaminated` flag, the sorted overlapping `item_ids` and the maximum `n_equal` to each row.

    Matching items that are too short to count as contamination are listed separately in `short_item_ids`.

    Null and empty texts on either side never match, and an empty benchmark leaves all rows clean.
    Rows with a null or duplicate `doc_id` are each evaluated on their own text. An item with a null id
    still contaminates but is not listed. Existing columns with any of the four output names are overwritten.
    """
    overlaps_by_doc = aggregate(
        _overlaps(docs, benchmark, rule),
        ["row"],
        item_ids="sort_array(collect_set(item_id) FILTER (WHERE contaminates))",
        n_equal="max(n_equal) FILTER (WHERE contaminates)",
        short_item_ids="sort_array(collect_set(item_id) FILTER (WHERE NOT contaminates))",
    )
    flagged = (
        col("doc")
        .withField("contaminated", expr("n_equal IS NOT NULL"))
        .withField("item_ids", expr("coalesce(item_ids, array())"))
        .withField("n_equal", expr("coalesce(n_equal, 0)"))
        .withField("short_item_ids", expr("coalesce(short_item_ids, array())"))
    )
    return (
        _with_row_key(docs)
        .join(broadcast_if_small(overlaps_by_doc), "row", "left")
        .select(flagged.alias("doc"))
        .select("doc.*")
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = DEFAULT_RULE
) -> DataFrame:
    """Return the rows that `flag_contaminated` considers clean, unchanged."""
    contaminated_keys = broadcast_if_small(
        _overlaps(docs, benchmark, rule).where("contaminates").select("row").distinct()
    )
    return (
        _with_row_key(docs).join(contaminated_keys, "row", "left_anti").select("doc.*")
    )


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.selectExpr("struct(*) AS doc", f"{_ROW_KEY_SQL} AS row")


def _overlaps(docs: DataFrame, benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    texts = docs.selectExpr(f"{_ROW_KEY_SQL} AS row", "text")
    # Key items by a hash of their words so that duplicates are searched for only once.
    tokenized = benchmark.selectExpr(
        "item_id", f"{_WORDS_SQL} AS item_words"
    ).distinct()
    items = LookupTable(tokenized.selectExpr("*", "xxhash64(item_words) AS item"))
    return _verify_alignments(
        _compare_aligned_words(texts, items, _alignments(texts, items, rule)), rule
    ).distinct()


def _alignments(texts: DataFrame, items: LookupTable, rule: OverlapRule) -> DataFrame:
    """Return the (`row`, `item`) pairs that share a seed, with the item's word offset in the document as `shift`."""
    # Hash documents only with the masks that at least one item needs.
    nonempty_items = items.rows.selectExpr("item", "item_words AS words").where(
        "size(words) > 0"
    )
    width_sql = f"least(size(words), {rule.window})"
    widths = sorted(
        row[0] for row in nonempty_items.selectExpr(width_sql).distinct().collect()
    ) or [rule.window]
    masks = tuple(
        dict.fromkeys(mask for n_words in widths for mask in rule.masks_for(n_words))
    )
    mask_cases = " ".join(
        f"WHEN {n_words} THEN array({', '.join(str(masks.index(mask)) for mask in rule.masks_for(n_words))})"
        for n_words in widths
    )
    item_seeds = _seeds(
        nonempty_items.distinct(), "item", masks, f"CASE {width_sql} {mask_cases} END"
    ).dropna()
    hot_seeds = LookupTable(
        aggregate(item_seeds, ["seed"], crowd="count(*)").where(
            f"crowd > {MAX_SEED_PLACES}"
        )
    )
    flagged_seeds = hot_seeds.join_to(item_seeds, ["seed"], "left", salt_by=["item"])

    # Each hot seed gets a single entry with a null item, so a hit on it records only the document position.
    regular_seeds = flagged_seeds.where("crowd IS NULL").selectExpr(
        "seed", "item", "place"
    )
    doc_seeds = _seeds(
        texts.selectExpr("row", f"{_WORDS_SQL} AS words"),
        "row",
        masks,
        f"sequence(0, {len(masks) - 1})",
    )
    hits = _join_seeds(
        doc_seeds, regular_seeds.union(hot_seeds.rows.selectExpr("seed", "NULL", "0"))
    )
    hits = materialize(
        hits.selectExpr(
            "row", "item", "shift", "if(item IS NULL, mask, NULL) AS mask"
        ).distinct()
    )
    alignments = hits.where("item IS NOT NULL").drop("mask")
    hot_hits = hits.where("item IS NULL")
    if hot_hits.isEmpty():
        return alignments

    extensions = [
        extension for n_words in widths for extension in rule.extensions(n_words)
    ]
    item_positions = items.join_to(
        flagged_seeds.where("crowd IS NOT NULL"), ["item"], salt_by=["place"]
    )
    item_positions = item_positions.selectExpr(
        "item", "mask", "place", "0 AS base", "item_words AS stretch"
    )
    item_windows = _extend_seeds(item_positions, masks, extensions).where(
        f"width = least(size(stretch), {rule.window})"
    )
    stride = 2 * rule.window
    doc_positions = hot_hits.selectExpr(
        "row",
        "mask",
        "shift AS place",
        _chunk_start_sql(f"shift - {rule.window}", stride),
    )
    doc_windows = _extend_seeds(
        _with_word_chunks(texts, doc_positions, stride), masks, extensions
    )
    extended_hits = _join_seeds(
        doc_windows.select("row", "place", "seed"),
        item_windows.select("seed", "item", "place").distinct(),
    )
    return materialize(
        alignments.union(extended_hits.select("row", "item", "shift")).distinct()
    )


def _join_seeds(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join on `seed` and add `shift`, the document position minus the item position."""
    index = LookupTable(item_seeds.withColumnRenamed("place", "item_place"))
    if not index.is_small:
        doc_seeds = materialize(_apply_bloom_filter(doc_seeds, index.rows))
    return index.join_to(doc_seeds, ["seed"], salt_by=["row"]).withColumn(
        "shift", expr("place - item_place")
    )


def _extend_seeds(
    places: DataFrame, masks: tuple[str, ...], extensions: list[SeedExtension]
) -> DataFrame:
    """Compute the extended `seed` and its `width` for each extension at `place` that fits in the chunk (`stretch`)."""
    extensions_sql = ", ".join(
        f"struct({extension_id} AS extension, {masks.index(mask)} AS of_mask, {width} AS width, {start} AS start, "
        f"array({', '.join(map(str, offsets))}) AS offsets)"
        for extension_id, (mask, width, start, offsets) in enumerate(extensions)
    )
    windows = places.selectExpr("*", f"inline(array({extensions_sql}))")
    valid_windows = windows.where(
        "of_mask = mask AND place - base + start BETWEEN 0 AND size(stretch) - width"
    )
    words_sql = "transform(offsets, i -> get(stretch, place - base + i))"
    return valid_windows.selectExpr("*", f"xxhash64(extension, {words_sql}) AS seed")


def _compare_aligned_words(
    texts: DataFrame, items: LookupTable, alignments: DataFrame
) -> DataFrame:
    """Build an `is_equal` array for each alignment, marking which item words match the document."""
    stride = items.rows.selectExpr("max(size(item_words))").first()[0] or 1
    aligned_items = items.join_to(
        alignments.selectExpr("*", _chunk_start_sql("shift", stride)),
        ["item"],
        salt_by=["row", "base"],
    )
    is_equal_sql = "transform(item_words, (word, i) -> int(word = get(stretch, i + shift - base))) AS is_equal"
    return _with_word_chunks(texts, aligned_items, stride).selectExpr(
        "row", "n_words", "item_id", "shift", is_equal_sql
    )


def _chunk_start_sql(start: str, stride: int) -> str:
    """Return SQL for `base`, the offset of the chunk containing the `stride` words that begin at `start`."""
    return f"int(greatest({start}, 0) div {stride} * {stride}) AS base"


def _with_word_chunks(texts: DataFrame, places: DataFrame, stride: int) -> DataFrame:
    """Add the document length (`n_words`) and the chunk of `2 * stride` words from `base` (`stretch`) to `places`.

    Only documents referenced in `places` are tokenized again. They are split into overlapping chunks and each
    position joins to just its own chunk, so row size does not grow with a document's hit count or length.
    """
    positions = broadcast_if_small(places)
    candidate_docs = texts.join(positions.select("row"), "row", "left_semi").selectExpr(
        "row", f"{_WORDS_SQL} AS words"
    )
    chunk_sql = f"struct(base, size(words) AS n_words, slice(words, base + 1, {2 * stride}) AS stretch)"
    chunks = candidate_docs.selectExpr(
        "row",
        f"inline(transform(sequence(0, size(words), {stride}), base -> {chunk_sql}))",
    )
    return chunks.join(positions, ["row", "base"])


def _apply_bloom_filter(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Drop most unmatched seeds before the shuffle, using a Bloom filter with two bits per seed in one 64-bit slot."""
    slot = expr(f"pmod(seed, {_BLOOM_FILTER_SLOTS}) AS slot")
    bits_sql = (
        "(shiftleft(1L, int(seed >> 52 & 63)) | shiftleft(1L, int(seed >> 58 & 63)))"
    )
    bloom_filter = broadcast(aggregate(item_seeds, [slot], taken=f"bit_or({bits_sql})"))
    return (
        doc_seeds.select("*", slot)
        .join(bloom_filter, "slot")
        .where(f"(taken & {bits_sql}) = {bits_sql}")
        .drop("slot", "taken")
    )


def _verify_alignments(comparisons: DataFrame, rule: OverlapRule) -> DataFrame:
    """Keep alignments that have a window with enough matching words within the bounds of both texts."""
    with_thresholds = comparisons.selectExpr(
        "*", f"least(size(is_equal), {rule.window}) AS width"
    ).selectExpr(
        "*", f"width - width * {rule.substitutions} div {rule.window} AS needed"
    )

    def match_count_sql(start: str, length: str) -> str:
        return f"size(array_remove(slice(is_equal, {start} + 1, {length}), 0))"

    starts_sql = f"""filter(sequence(0, size(is_equal) - width),
                        i -> i + shift BETWEEN 0 AND n_words - width AND {match_count_sql("i", "width")} >= needed)"""
    windows = with_thresholds.selectExpr(
        "*",
        f"explode(filter(array({starts_sql}), starts -> size(starts) > 0)) AS starts",
    )
    return windows.selectExpr(
        "row",
        "item_id",
        "shift + starts[0] AS start_word",
        "shift + array_max(starts) + width AS end_word",
        f"{match_count_sql('starts[0]', 'array_max(starts) + width - starts[0]')} AS n_equal",
        f"size(is_equal) >= {rule.min_words} OR size(is_equal) = n_words AS contaminates",
    )


def _seeds(
    texts: DataFrame, key: str, masks: tuple[str, ...], mask_ids_sql: str
) -> DataFrame:
    """Compute the `seed` at each position (`place`) in `words` for each mask index in the SQL array `mask_ids_sql`."""
    positions = texts.selectExpr(
        key, "words", "explode(sequence(0, size(words))) AS place"
    )
    hash_cases = " ".join(
        f"WHEN mask = {mask_id} AND place + {len(mask)} <= size(words) THEN "
        f"xxhash64(mask, {', '.join(f'words[place + {offset}]' for offset in _hashed_offsets(mask))})"
        for mask_id, mask in enumerate(masks)
    )
    with_masks = positions.selectExpr("*", f"explode({mask_ids_sql}) AS mask")
    return with_masks.selectExpr(key, "place", "mask", f"CASE {hash_cases} END AS seed")
