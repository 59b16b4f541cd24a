"""Replace PII in text with format-preserving pseudonyms.

A keyed permutation maps each validated value to a valid value of the same format. Equal values
therefore get the same pseudonym in every document and distinct values get distinct ones, without
a lookup table or a shuffle.
"""

import re
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callgauge.functions.columns import column
from callgauge.llm.feistel import KeyedPermutation
from callgauge.llm.frames import unique_column_name, text_or_empty
from callgauge.llm.pii_formats import FORMATS, KINDS
from callgauge.llm.tasks import make_arrow_udf

# A match must not follow a letter or digit, or start inside a grouped or decimal number.
_START_BOUNDARY = r"(?<![0-9A-Za-z])(?:(?<![0-9][.-])|(?![0-9]))"
_SPAN_ARROW_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "stop": pa.int32()}
)
_REWRITE_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "spans": pa.list_(_SPAN_ARROW_TYPE)}
)
_REWRITE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: int, stop: int>>"
)


class Pseudonymizer:
    """Pseudonymizes the given ``kinds`` of PII in individual texts using one secret key."""

    def __init__(
        self, key: bytes, kinds: Sequence[str] = KINDS, backwards: bool = False
    ):
        if not kinds or not set(kinds) <= set(KINDS):
            raise ValueError(f"kinds must be some of {KINDS}, not {kinds}")
        formats = [fmt for fmt in FORMATS if fmt.kind in kinds]
        self._permutation = KeyedPermutation(key, backwards)
        self._formats = [(re.compile(fmt.pattern, re.ASCII), fmt) for fmt in formats]
        combined_pattern = "|".join(fmt.pattern for fmt in formats)
        self._finder = re.compile(f"{_START_BOUNDARY}(?:{combined_pattern})", re.ASCII)

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """Return the rewritten text and the (kind, start, stop) span of each pseudonym in it."""
        parts, spans = [], []
        input_pos = output_pos = search_pos = 0
        while candidate := self._finder.search(text, search_pos):
            start = candidate.start()
            search_pos = start + 1
            for pattern, fmt in self._formats:
                match = pattern.match(text, start)
                if match and (pseudonym := fmt.pseudonym(match[0], self._permutation)):
                    parts += [text[input_pos:start], pseudonym]
                    output_pos += start - input_pos + len(pseudonym)
                    spans.append((fmt.kind, output_pos - len(pseudonym), output_pos))
                    input_pos = search_pos = match.end()
                    break
        return "".join([*parts, text[input_pos:]]), spans


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Sequence[str] = KINDS,
    text_column: str = "text",
    spans_column: str = "pii_spans",
    backwards: bool = False,
) -> DataFrame:
    """Pseudonymize ``text_column`` and add ``spans_column`` with the kinds and character ranges.

    ======  =================================  ========================================
    kind    validation                         preserved in the pseudonym
    ======  =================================  ========================================
    card    Luhn check digit                   first digit and checksum validity
    iban    check digits modulo 97             country code and checksum validity
    ssn     issuable area, group and serial    issuability
    phone   8 to 15 digits                     calling code
    ip      four octets up to 255              number of digits in each octet
    ip      global or local IPv6 address       first group, zeros and group lengths
    date    date from 1900 to 2099             date format
    email   local part and dotted domain       domain and non-ASCII letters
    ======  =================================  ========================================

    Separators and case are preserved, and values that fail validation are left unchanged. Anyone
    with ``key`` can invert the mapping with ``backwards``, though dates and IPv6 addresses may come
    back formatted differently. Two dash-separated IPv4 addresses or year-first dates form one span.

    Null and empty texts are returned unchanged, with no spans. Texts are never truncated. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output. An
    existing ``spans_column`` is overwritten.
    """
    pseudonymizer = Pseudonymizer(key, kinds, backwards)

    def rewrite_batch(texts: pa.Array) -> pa.Array:
        results = [(None, [])] * len(texts)
        # Prefilter: every format contains a digit or an @, and most texts contain neither.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, "[0-9@]")
        ).to_pylist():
            text, spans = pseudonymizer.rewrite(texts[row].as_py())
            if spans:
                results[row] = text, spans
        return pa.array(results, _REWRITE_ARROW_TYPE)

    rewritten = make_arrow_udf(docs.sparkSession, rewrite_batch, _REWRITE_SCHEMA)(
        text_or_empty(text_column)
    )
    temp_column = unique_column_name(docs, "rewritten")
    return (
        docs.withColumn(temp_column, rewritten)
        .withColumn(
            text_column, F.coalesce(F.col(temp_column)["text"], column(text_column))
        )
        .withColumn(spans_column, F.col(temp_column)["spans"])
        .drop(temp_column)
    )
