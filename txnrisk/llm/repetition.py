"""Quality filters that detect repetitive text using word-level suffix arrays.

Adjacent suffix array entries that share a prefix form a longest-common-prefix (LCP) interval, which
corresponds to a repeated phrase. The deepest interval containing a suffix gives the longest repeat
starting at that word. This finds repeats of all lengths at once, whereas n-gram filters need one
pass per n. Texts are processed within their partitions, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from txnrisk.llm.arrays import map_texts, lengths_to_offsets, split_words, utf8_bytes
from txnrisk.llm.texts import sanitize_text

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WINDOW_WORDS = 3
_REPORT_SCHEMA = """struct<
    n_words: long, word_chars: long, n_symbols: long, n_dup_lines: long, n_repeat_words: long,
    base_failed: boolean, kept: boolean, covered_fraction: double, longest_repeat: long,
    repeated_spans: array<struct<start: long, stop: long>>
>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Repetition filter thresholds. Every occurrence of a repeat counts, including the first.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` of them
    in repeated trigrams. In addition, repeats of ``min_repeat_words`` or more may cover at most
    ``max_covered_fraction`` of the characters in words, and none may exceed ``max_repeat_words``.
    The default fraction allows a passage making up 20% of a text to appear twice.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.4
    max_repeat_words: int = 200


def repetition_report(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return metrics and the filter result for every row, even if ``doc_id`` is duplicated or null.

    ``n_symbols`` counts the characters ``#*$%&|<>``, and ``n_dup_lines`` counts non-blank lines
    that duplicate an earlier line. ``repeated_spans`` is the union of the repeats included in
    ``covered_fraction``, as zero-based word positions with ``stop`` exclusive. Occurrences may
    overlap. A text with no words has all-zero metrics and fails the base rules.
    """
    return docs.select("doc_id", _build_report_column(rules).alias("report")).select(
        "doc_id", "report.*"
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Filter to the rows ``repetition_report`` marks as kept. Rows are evaluated independently."""
    return docs.filter(_build_report_column(rules)["kept"])


def _build_report_column(rules: RepetitionRules) -> Column:
    return map_texts(
        sanitize_text(), partial(_evaluate_repetition, rules=rules), _REPORT_SCHEMA
    )


def _evaluate_repetition(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    word_ids, text_indices, vocab = split_words(texts)
    # Give each text a disjoint symbol range so they can share a suffix array without cross-matches.
    repeat_lengths = find_longest_repeats(text_indices * len(vocab) + word_ids)
    is_covered = _mark_repeated_words(repeat_lengths, rules.min_repeat_words)
    word_lengths = pc.utf8_length(vocab).to_numpy()[word_ids]

    def sum_per_text(values: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts)).astype(np.int64)

    n_words = sum_per_text()
    word_chars = sum_per_text(word_lengths)
    n_repeat_words = sum_per_text(_mark_repeated_words(repeat_lengths, _WINDOW_WORDS))
    coverage = sum_per_text(word_lengths * is_covered) / np.maximum(word_chars, 1)
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_indices, repeat_lengths)
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeat_percent * n_words
    )
    within_limits = (coverage <= rules.max_covered_fraction) & (
        longest_repeat <= rules.max_repeat_words
    )
    report = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": _count_symbols(texts),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
        "covered_fraction": coverage,
        "longest_repeat": longest_repeat,
        "repeated_spans": _extract_spans(
            is_covered, text_indices, lengths_to_offsets(n_words)
        ),
    }
    return pa.record_batch(report).to_struct_array()


def find_longest_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeated substring starting at each position."""
    terminated = np.append(symbols, -1)
    suffix_array = build_suffix_array(terminated)
    lcp = _build_lcp_array(terminated, suffix_array)
    repeat_lengths = np.empty_like(suffix_array)
    repeat_lengths[suffix_array] = np.maximum(lcp, np.append(lcp[1:], 0))
    return repeat_lengths[:-1]


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass
    (Larsson and Sadakane, "Faster suffix sorting", 2007).
    """
    suffix_array = np.argsort(symbols)
    keys = symbols[suffix_array]
    slots = np.arange(len(symbols))
    rank = np.empty_like(suffix_array)
    prefix_length = 1
    while len(slots):
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        rank[suffix_array[slots]] = np.maximum.accumulate(slots * is_group_start)
        slots = slots[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffix_array[slots]
        keys = rank[tied_suffixes] * len(symbols) + rank[tied_suffixes + prefix_length]
        order = np.argsort(keys)
        suffix_array[slots], keys = tied_suffixes[order], keys[order]
        prefix_length *= 2
    return suffix_array


def _build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length between each suffix and its predecessor in the suffix array.

    Only maximal repeats, which cannot be extended to the left, are compared. Any other is a suffix
    of one (Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array", 2009).
    """
    curr, prev = suffix_array[1:], suffix_array[:-1]
    is_maximal = (symbols[curr] == symbols[prev]) & (
        symbols[curr - 1] != symbols[prev - 1]
    )
    curr, prev = curr[is_maximal], prev[is_maximal]
    match_ends = np.arange(len(symbols))
    n_matched = 1
    while len(curr):
        offsets = np.arange(n_matched, 2 * n_matched)
        curr_block, prev_block = (
            symbols.take(pos[:, None] + offsets, mode="clip") for pos in (curr, prev)
        )
        mismatches = curr_block != prev_block
        has_mismatch = mismatches.any(axis=1)
        match_ends[curr[has_mismatch]] += n_matched + mismatches[has_mismatch].argmax(
            axis=1
        )
        curr, prev, n_matched = curr[~has_mismatch], prev[~has_mismatch], 2 * n_matched
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _mark_repeated_words(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a boolean mask of the words inside a repeat of at least ``min_length`` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )


def _extract_spans(
    mask: np.ndarray, text_indices: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Return each text's contiguous spans of words selected by ``mask``."""
    labels = np.where(mask, text_indices, -1)
    starts = np.flatnonzero(mask & (np.diff(labels, prepend=-1) != 0))
    stops = np.flatnonzero(mask & (np.diff(labels, append=-1) != 0)) + 1
    text_starts = offsets[text_indices[starts]]
    spans = pa.record_batch(
        {"start": starts - text_starts, "stop": stops - text_starts}
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), spans.to_struct_array()
    )


def _count_symbols(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8_bytes(texts)
    return np.diff(np.searchsorted(np.flatnonzero(_IS_SYMBOL.take(data)), offsets))


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts, "\n")
    flat_lines = lines.flatten()
    has_word = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(flat_lines)), 0)
    line_ids = flat_lines.dictionary_encode().indices.filter(has_word).to_numpy()
    keys = np.sort(
        pc.list_parent_indices(lines).filter(has_word).to_numpy() * len(flat_lines)
        + line_ids
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(flat_lines), minlength=len(texts)
    )
