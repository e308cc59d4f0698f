"""Column expressions that parse a message into its own text and its quotes, and split both into passages."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    btrim,
    concat,
    concat_ws,
    flatten,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# These patterns match whole lines, including the line feed. ">=" is a comparison operator, not a quote marker.
QUOTE_MARKS = r"[> \t]*>(?!=)"
FENCED_CODE = r" {0,3}(?<fence>`{3,}+(?!.*`)|~{3,}+).*\n(?:(?! {0,3}\k<fence>[`~]*+[ \t]*\n).*\n)*+(?:.*\n)?"
ATTRIBUTION = r"(?iU:.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,80}):\h*\n(?:\h*+\n)?"
QUOTE_START = rf"(?:(?!{QUOTE_MARKS})(?=.*+\n(?:\h*+\n)?{QUOTE_MARKS}){ATTRIBUTION})?(?={QUOTE_MARKS})"

# Group 1 captures a segment of unquoted text, and group 3 captures the quote that follows it.
TEXT_AND_QUOTE = rf"(?d)((?:{FENCED_CODE}|(?!{QUOTE_START}).*\n)*+)((?:{QUOTE_START}(?:{QUOTE_MARKS}.*\n)++)?)"
SAME_LEVEL_QUOTE_LINES = rf"(?dm)^({QUOTE_MARKS}).*\n(?:\1(?!=|{QUOTE_MARKS}).*\n)*+"

# Normalised text contains only letters, digits, line feeds, and a form feed after each sentence.
SENTENCE_END = r"[.!?](?=\s)"
SENTENCE_BREAK = "\f"
IGNORED_CHARS = r"[^\p{L}\p{N}\n\f]+"


class MessageParts(NamedTuple):
    """A message as alternating unquoted (``own``) and quoted segments, starting with ``own``. Any may be empty.

    A quote is a run of lines starting with ``>`` outside fenced code, plus any preceding attribution line such as
    "Kim wrote:".
    """

    own: Column
    quotes: Column


def split_message(text: Column) -> MessageParts:
    lines = concat(replace(text, lit("\r\n"), lit("\n")), lit("\n"))
    return MessageParts(
        *(regexp_extract_all(lines, lit(TEXT_AND_QUOTE), group) for group in (1, 3))
    )


def extract_blocks(parts: MessageParts) -> Column:
    """Return (``quote``, ``level``, ``block``) structs: all unquoted text at level 0, then each same-level quote run."""

    def make_block_struct(quote_index: Column, level: Column, block: Column) -> Column:
        return struct(
            quote_index.alias("quote"), level.alias("level"), block.alias("block")
        )

    def split_by_level(quote: Column, quote_index: Column) -> Column:
        def get_level(block: Column) -> Column:
            return length(translate(regexp_extract(block, QUOTE_MARKS, 0), " \t", ""))

        blocks = regexp_extract_all(quote, lit(SAME_LEVEL_QUOTE_LINES), 0)
        return transform(
            blocks,
            lambda block: make_block_struct(quote_index, get_level(block), block),
        )

    unquoted_block = make_block_struct(lit(-1), lit(0), concat_ws("\n", parts.own))
    return concat(
        array(unquoted_block), flatten(transform(parts.quotes, split_by_level))
    )


def strip_quotes(parts: MessageParts, quote_indices: Column) -> Column:
    """Rebuild the text without the quotes at ``quote_indices``, trimming leading and trailing line feeds."""
    remaining_quotes = transform(
        parts.quotes,
        lambda quote, index: when(~array_contains(quote_indices, index), quote),
    )
    return btrim(
        concat_ws(
            "", flatten(zip_with(parts.own, remaining_quotes, lambda a, b: array(a, b)))
        ),
        lit("\n"),
    )


def normalise_block(block: Column) -> Column:
    # Remove spaces with a literal replace first, so the final regex has far fewer matches to process.
    without_spaces = replace(
        regexp_replace(block, SENTENCE_END, SENTENCE_BREAK), lit(" ")
    )
    return regexp_replace(lower(without_spaces), IGNORED_CHARS, "")


def extract_passages(normalised_block: Column) -> Column:
    """Return the distinct sentences and lines of a normalised block.

    Sentences still match when a quote has been re-wrapped, even mid-word. Lines still match when a quote is truncated
    mid-sentence.
    """
    unwrapped = replace(
        replace(normalised_block, lit("\n\n"), lit(SENTENCE_BREAK)), lit("\n")
    )
    return array_union(
        split(unwrapped, SENTENCE_BREAK),
        split(replace(normalised_block, lit(SENTENCE_BREAK)), "\n"),
    )
