"""Document fingerprinting with closed syncmers, using only Spark built-in functions.

A text is a sequence of *tokens*, by default its words. A k-mer (``k`` consecutive tokens) is a closed syncmer if its
s-mer (``s`` consecutive tokens) with the smallest hash is its first or last (Edgar, "Syncmers are more sensitive than
minimizers for selecting conserved k-mers in biological sequences", 2021). Selection depends only on the k-mer itself,
so a passage has the same *anchors* in every text that contains it. Anchors are at most ``k - s`` tokens apart and thus
overlap: every shared passage of ``2 * k - s - 1`` tokens is detected, and its matching anchors cover it without gaps.

All computation is per row and runs in time linear in the text length, apart from one sort.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_remove,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    concat,
    conv,
    flatten,
    get,
    lead,
    least,
    lit,
    regexp_replace,
    sequence,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

# Scripts written without spaces between words: Thai, Lao, kana and common Chinese characters.
UNSPACED_SCRIPTS_PATTERN = r"[\u0E00-\u0EFF\u3040-\u9FFF]"
# An anchor is packed into a long: the k-mer hash in the upper 32 bits, then a reserved bit, then the token offset.
OFFSET_BITS = 31


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, where Spark would otherwise re-evaluate it per element."""
    return get(transform(array(value), body), 0)


def _anchor_hash(anchor: Column) -> Column:
    return shiftrightunsigned(anchor, OFFSET_BITS + 1)


def _anchor_offset(anchor: Column) -> Column:
    return anchor.bitwiseAND(2**OFFSET_BITS - 1)


def _run_bounds(
    items: Column, is_same_run: Callable[[Column, Column], Column]
) -> Column:
    """Return each run's start index, followed by the size of ``items``. ``is_same_run`` compares adjacent items."""
    return F.filter(
        sequence(lit(0), array_size(items)),
        lambda i: ~coalesce(is_same_run(get(items, i - 1), get(items, i)), lit(False)),
    )


@dataclass(frozen=True)
class ClosedSyncmers:
    """Column expressions for selecting and matching anchors. About 2 in ``k - s + 1`` positions are anchors.

    Tokens are split on whitespace, and each character matching the ``single`` pattern is a separate token.
    For sequences or code, where words are less useful, ``ClosedSyncmers(24, 7, "(?s).")`` uses character k-mers.
    """

    k: int = 5
    s: int = 2
    single: str = UNSPACED_SCRIPTS_PATTERN

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must lie between 0 and k.")

    def anchors(self, text: Column) -> Column:
        """Return a text's anchors in order, including k-mers whose first or last s-mer ties for the smallest hash.

        A text too short to contain a syncmer, including empty or null text, gets one anchor that hashes all of it.
        """
        last_offset = self.k - self.s

        def hash_ngram(tokens: Column, pos: Column, length: int) -> Column:
            return xxhash64(array_join(F.slice(tokens, pos + 1, length), " "))

        def find_syncmer_starts(hashes: Column) -> Column:
            def is_closed_syncmer(pos: Column) -> Column:
                return least(hashes[pos], hashes[pos + last_offset]) == array_min(
                    F.slice(hashes, pos + 1, last_offset + 1)
                )

            return F.filter(
                sequence(lit(0), array_size(hashes) - last_offset - 1),
                is_closed_syncmer,
            )

        def select_anchors(tokens: Column) -> Column:
            def pack_anchor(pos: Column, length: int = self.k) -> Column:
                return shiftleft(
                    hash_ngram(tokens, pos, length), OFFSET_BITS + 1
                ).bitwiseOR(pos)

            smer_starts = sequence(lit(0), array_size(tokens) - self.s)
            smer_hashes = transform(
                smer_starts, lambda pos: hash_ngram(tokens, pos, self.s)
            )
            return _let(
                when(
                    array_size(tokens) >= self.k, _let(smer_hashes, find_syncmer_starts)
                ),
                lambda starts: when(
                    array_size(starts) > 0,
                    transform(starts, lambda pos: pack_anchor(pos)),
                ).otherwise(array(pack_anchor(lit(0), length=2 * self.k))),
            )

        spaced_text = regexp_replace(coalesce(text, lit("")), self.single, " $0 ")
        return _let(array_remove(split(spaced_text, r"\s+"), ""), select_anchors)

    @staticmethod
    def as_text(anchors: Column) -> Column:
        """Serialise anchors as a space-separated hexadecimal fingerprint for storage or display."""
        return array_join(transform(anchors, lambda anchor: F.hex(anchor)), " ")

    @staticmethod
    def from_text(fingerprint: Column) -> Column:
        """Parse a fingerprint produced by :meth:`as_text` back into anchors."""
        return transform(
            split(fingerprint, " "),
            lambda hex_anchor: conv(hex_anchor, 16, -10).cast("long"),
        )

    @staticmethod
    def matches(anchors: Column, other_anchors: Column) -> Column:
        """Match two texts' anchors by hash, returning their offsets as ``start`` and ``other_start``.

        The nth occurrence of a hash in one text is paired with the nth in the other, so a repetitive text
        never has more matches than anchors.
        """

        def match_runs(merged: Column, bounds: Column) -> Column:
            def pair_with_next_run(run: Column) -> Column:
                run_start = bounds[run]
                next_run_start = bounds[run + 1]
                return transform(
                    sequence(
                        lit(0),
                        least(
                            next_run_start - run_start, bounds[run + 2] - next_run_start
                        )
                        - 1,
                    ),
                    lambda i: struct(
                        _anchor_offset(merged[run_start + i]).alias("start"),
                        _anchor_offset(merged[next_run_start + i]).alias("other_start"),
                    ),
                )

            runs = sequence(lit(0), array_size(bounds) - 3)
            matched_runs = F.filter(
                runs,
                lambda run: _anchor_hash(merged[bounds[run]])
                == _anchor_hash(merged[bounds[run + 1]]),
            )
            return flatten(transform(matched_runs, pair_with_next_run))

        def has_same_hash_and_side(left: Column, right: Column) -> Column:
            return shiftrightunsigned(left.bitwiseXOR(right), OFFSET_BITS) == 0

        # Set the reserved bit on the other text's anchors, so they sort right after this text's with the same hash.
        tagged_anchors = transform(
            other_anchors, lambda anchor: anchor.bitwiseOR(2**OFFSET_BITS)
        )
        return _let(
            sort_array(concat(anchors, tagged_anchors)),
            lambda merged: _let(
                _run_bounds(merged, has_same_hash_and_side),
                lambda bounds: match_runs(merged, bounds),
            ),
        )

    def _covered(self, starts: Column) -> Column:
        """Count the tokens covered by the union of the k-mers at ``starts``."""

        def sum_coverage(sorted_starts: Column) -> Column:
            increments = transform(
                sorted_starts,
                lambda start, i: least(start - get(sorted_starts, i - 1), lit(self.k)),
            )
            return aggregate(
                increments, lit(0).cast("long"), lambda acc, length: acc + length
            )

        return _let(sort_array(starts), sum_coverage)

    def likeness(self, anchors: Column, other_anchors: Column) -> Column:
        """Compute similarity as the fraction of both texts' anchored tokens covered by matching anchors.

        Identical texts score 1 and unrelated texts score 0.
        """
        matched_coverage = _let(
            self.matches(anchors, other_anchors),
            lambda pairs: self._covered(pairs["start"])
            + self._covered(pairs["other_start"]),
        )
        coverage, other_coverage = (
            self._covered(transform(side, _anchor_offset))
            for side in (anchors, other_anchors)
        )
        has_match = arrays_overlap(
            transform(anchors, _anchor_hash), transform(other_anchors, _anchor_hash)
        )
        return when(
            has_match, matched_coverage / (coverage + other_coverage)
        ).otherwise(0.0)

    def shared_passages(self, anchors: Column, other_anchors: Column) -> Column:
        """Return the zero-based ``start`` and ``other_start`` and the ``length`` of each shared passage, in tokens.

        A passage is a chain of overlapping matches with the same shift between the texts. It may miss fewer than
        ``k - s`` tokens at either end of the actual shared text.
        """
        matches_by_shift = transform(
            self.matches(anchors, other_anchors),
            lambda pair: struct(
                (pair["other_start"] - pair["start"]).alias("shift"),
                pair["start"].alias("start"),
            ),
        )

        def is_same_passage(left: Column, right: Column) -> Column:
            return (left["shift"] == right["shift"]) & (
                right["start"] - left["start"] <= self.k
            )

        def merge_matches(matches: Column, bounds: Column) -> Column:
            def build_passage(run_end: Column, run: Column) -> Column:
                first_match = matches[bounds[run]]
                return struct(
                    first_match["start"].alias("start"),
                    (first_match["start"] + first_match["shift"]).alias("other_start"),
                    (
                        matches[run_end - 1]["start"] + self.k - first_match["start"]
                    ).alias("length"),
                )

            return sort_array(
                transform(F.slice(bounds, 2, array_size(bounds)), build_passage)
            )

        return _let(
            sort_array(matches_by_shift),
            lambda matches: _let(
                _run_bounds(matches, is_same_passage),
                lambda bounds: merge_matches(matches, bounds),
            ),
        )


def fingerprint_documents(
    documents: DataFrame, syncmers: ClosedSyncmers = ClosedSyncmers()
) -> DataFrame:
    """Return each row as the struct ``document``, with the ``anchors`` and ``fingerprint`` of its full ``text``.

    No shuffle is needed. Null text is treated as empty. Each input row produces one output row, including duplicates
    and rows with null ids; empty input produces no rows. A very long text is held in memory in full, using about
    200 bytes per token.
    """
    with_anchors = documents.select(
        struct("*").alias("document"), syncmers.anchors(col("text")).alias("anchors")
    )
    return with_anchors.withColumn("fingerprint", syncmers.as_text(col("anchors")))


def compare_revisions(
    documents: DataFrame,
    window_spec: WindowSpec,
    syncmers: ClosedSyncmers = ClosedSyncmers(),
) -> DataFrame:
    """Compute the similarity of each ``text`` to its ``revised`` text and to the next row's text in ``window_spec``.

    Adds ``fingerprint``, ``revised_fingerprint`` and the similarity scores ``near_revised`` and ``near_next`` (0 if
    there is no next row). Existing columns with these names are overwritten, and other columns are preserved.
    Each text is fingerprinted once and reused in three comparisons. Each window partition is processed by a single
    task, so keep partitions small, such as the crawls of one URL. The order of tied rows is nondeterministic.
    Null text is treated as empty, and each input row produces one output row. See :func:`fingerprint_documents` for
    memory usage on very long texts.
    """
    anchors, revised_anchors, next_anchors = map(
        col, ["_anchors", "_revised_anchors", "_next_anchors"]
    )
    output_columns = {
        "fingerprint": syncmers.as_text(anchors),
        "revised_fingerprint": syncmers.as_text(revised_anchors),
        "near_revised": syncmers.likeness(anchors, revised_anchors),
        "near_next": syncmers.likeness(anchors, next_anchors),
    }
    return (
        documents.withColumn("_anchors", syncmers.anchors(col("text")))
        .withColumn("_next_anchors", lead(anchors).over(window_spec))
        .withColumn("_revised_anchors", syncmers.anchors(col("revised")))
        .withColumns(output_columns)
        .drop("_anchors", "_revised_anchors", "_next_anchors")
    )
