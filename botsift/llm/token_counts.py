"""Count tokens per document and attribute them to fields or sections by character offset.

Encoding each section separately would miscount, because tokens can cross section boundaries. Each
document is therefore encoded once, as a model would see it, and its token spans are joined to its
section spans. Both are sorted, so this interval join runs as a merge within the task.
"""

import base64
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, split, transform

from botsift.llm.batches import (
    as_lists,
    flatten_lists,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    run_starts,
    slice_by_weight,
    to_numpy,
)
from botsift.llm.frames import (
    prepare_for_python_workers,
    or_empty,
    unpack_row,
    pack_row,
)

CROSSING_RULES = ("largest", "first", "last", "proportional")

# Pre-tokenization pattern for byte-level BPE. Matching whitespace in chunks of 256 gives the same
# splits, and prevents millions of spaces from overflowing the regex engine's stack.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"
)

_CHARS_AT_A_TIME = 1 << 18
_COUNTS_SCHEMA = (
    "n_tokens long, separator_tokens long, "
    "sections array<struct<start: long, end: long, tokens: double, crossing: long>>"
)

Spans = tuple[np.ndarray, np.ndarray]


def split_sentences(text: Column | str) -> Column:
    """Split text after each line break and after the space that follows a sentence."""
    return F.filter(
        split(or_empty(text), r"(?<=\n|[.!?] )"), lambda sentence: sentence != ""
    )


def _byte_level_spans(tokenizer: tuple, text: str) -> Spans:
    encoding, token_byte_lengths = tokenizer
    byte_offsets = lengths_to_offsets(
        token_byte_lengths[encoding.encode_to_numpy(text, disallowed_special=())]
    )
    if text.isascii():
        return byte_offsets[:-1], byte_offsets[1:]
    # A token may contain only part of a multi-byte character. Its span covers the whole character.
    cumulative_chars = np.cumsum(np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80)
    return (
        cumulative_chars[byte_offsets[:-1]] - 1,
        cumulative_chars[byte_offsets[1:] - 1],
    )


def _pipeline_spans(tokenizer, text: str) -> Spans:
    tokenizer.encode_special_tokens = True
    offsets = tokenizer.encode(text, add_special_tokens=False).offsets
    return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)


def _load_tokenizer(path: str) -> tuple[object, Callable[..., Spans]]:
    """Return a tokenizer that can be broadcast and the function that computes its token spans."""
    if path.endswith(".tiktoken"):
        import tiktoken

        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        token_byte_lengths[list(ranks.values())] = list(map(len, ranks))
        options = {
            "pat_str": WORD_PATTERN,
            "mergeable_ranks": ranks,
            "special_tokens": {},
        }
        return (
            tiktoken.Encoding(Path(path).stem, **options),
            token_byte_lengths,
        ), _byte_level_spans
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer, _pipeline_spans
    raise ValueError(f"{path} is neither a .tiktoken rank file nor a .json tokenizer")


def _partial_token_shares(
    token_idx: np.ndarray, section_idx: np.ndarray, overlap: np.ndarray, rule: str
) -> np.ndarray:
    """Return the section's share of the token for each partially overlapping pair."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    sort_key = {"largest": -overlap, "first": section_idx, "last": -section_idx}[rule]
    order = np.lexsort((section_idx, sort_key, token_idx))
    shares = np.zeros(len(token_idx))
    shares[order] = run_starts(token_idx[order])
    return shares


def attribute_tokens(
    token_spans: Spans, section_spans: Spans, rule: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's attributed token count and its number of boundary-crossing tokens."""
    (token_starts, token_ends), (section_starts, section_ends) = (
        token_spans,
        section_spans,
    )
    first = np.searchsorted(token_ends, section_starts, "right")
    stop = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends),
        first,
    )
    first_inside = np.searchsorted(token_starts, section_starts).clip(first, stop)
    stop_inside = np.searchsorted(token_ends, section_ends, "right").clip(
        first_inside, stop
    )

    boundary_counts = np.concatenate([first_inside - first, stop - stop_inside])
    token_idx = concat_ranges(np.concatenate([first, stop_inside]), boundary_counts)
    section_idx = np.repeat(np.tile(np.arange(len(section_starts)), 2), boundary_counts)
    overlap = np.minimum(token_ends[token_idx], section_ends[section_idx]) - np.maximum(
        token_starts[token_idx], section_starts[section_idx]
    )
    partial_counts = np.bincount(
        section_idx,
        _partial_token_shares(token_idx, section_idx, overlap, rule),
        len(section_starts),
    ).astype(float)
    return stop_inside - first_inside + partial_counts, np.bincount(
        section_idx, minlength=len(section_starts)
    )


def _count_batch_tokens(
    section_lists: pa.Array, separator: str, get_spans: Callable, rule: str
) -> pa.StructArray:
    """Count tokens for a batch of documents, concatenating their spans for one interval join."""
    texts = pc.binary_join(section_lists.cast(pa.list_(pa.string())), separator)
    doc_offsets = lengths_to_offsets(to_numpy(pc.utf8_length(texts)))[:-1]
    token_starts, token_ends = zip(*map(get_spans, texts.to_pylist()), strict=True)
    n_tokens = np.array([len(starts) for starts in token_starts])
    shift = np.repeat(doc_offsets, n_tokens)
    token_spans = (
        np.concatenate(token_starts) + shift,
        np.concatenate(token_ends) + shift,
    )

    sections_per_doc, flat_sections = flatten_lists(section_lists)
    doc_idx = lengths_to_run_ids(sections_per_doc)
    lengths = to_numpy(pc.utf8_length(flat_sections))
    section_offsets = lengths_to_offsets(lengths + len(separator))
    starts_in_doc = (
        section_offsets[:-1]
        - section_offsets[lengths_to_offsets(sections_per_doc)[doc_idx]]
    )
    starts_in_batch = starts_in_doc + doc_offsets[doc_idx]
    token_counts, crossing_counts = attribute_tokens(
        token_spans, (starts_in_batch, starts_in_batch + lengths), rule
    )

    columns = [starts_in_doc, starts_in_doc + lengths, token_counts, crossing_counts]
    sections = pa.StructArray.from_arrays(
        columns, ["start", "end", "tokens", "crossing"]
    )
    separator_tokens = n_tokens - np.bincount(
        doc_idx, token_counts, len(section_lists)
    ).round().astype(np.int64)
    columns = [n_tokens, separator_tokens, as_lists(sections_per_doc, sections)]
    return pa.StructArray.from_arrays(
        columns, ["n_tokens", "separator_tokens", "sections"]
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    tokenizer_path: str,
    *,
    separator: str = "",
    rule: str = "largest",
) -> DataFrame:
    """Add ``n_tokens``, ``separator_tokens`` and ``sections`` to every row.

    ``sections`` is an array of strings, such as ``split_sentences("text")`` or
    ``array("title", "body")``, joined with ``separator`` to form the document. Each section is
    returned, in order, with its ``start`` and ``end`` in code points, its ``tokens`` count, and the
    number of tokens ``crossing`` its boundaries. ``tokenizer_path`` is a local ``.tiktoken`` rank
    file or ``.json`` tokenizer.

    ``rule`` assigns a token that overlaps several sections to the one with the ``largest`` overlap
    (the first on a tie), to the ``first`` or the ``last``, or to all of them, ``proportional`` to
    the overlap. A token that overlaps none is a separator token, so the counts sum to ``n_tokens``.

    A null section is treated as empty, an empty section gets no tokens, and a null array is an
    empty document. Texts are never truncated, and special token strings are encoded as plain text.
    Duplicate rows are each counted. Input columns named like the output columns are overwritten.
    """
    if rule not in CROSSING_RULES:
        raise ValueError(f"rule must be one of {', '.join(CROSSING_RULES)}")
    tokenizer, span_fn = _load_tokenizer(tokenizer_path)
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def get_spans(text: str) -> Spans:
        return span_fn(broadcast_tokenizer.value, text)

    @arrow_udf(_COUNTS_SCHEMA)
    def count_tokens_udf(section_lists: pa.Array) -> pa.Array:
        sections_per_doc, flat_sections = flatten_lists(section_lists)
        lengths = to_numpy(pc.binary_length(flat_sections))
        doc_sizes = np.bincount(
            lengths_to_run_ids(sections_per_doc), lengths, len(section_lists)
        )
        batches = slice_by_weight(doc_sizes, _CHARS_AT_A_TIME)
        return pa.concat_arrays(
            [
                _count_batch_tokens(section_lists[batch], separator, get_spans, rule)
                for batch in batches
            ]
        )

    section_lists = coalesce(
        transform(sections, lambda section: or_empty(section)), array()
    )
    # Mark the UDF nondeterministic so that a filter on the counts does not evaluate it twice.
    with_counts = prepare_for_python_workers(docs).select(
        pack_row(), count_tokens_udf.asNondeterministic()(section_lists).alias("counts")
    )
    field_names = with_counts.schema["counts"].dataType.names
    return unpack_row(
        with_counts, **{name: col("counts")[name] for name in field_names}
    )
