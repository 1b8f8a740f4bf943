"""Format-preserving pseudonymization of personally identifiable information (PII).

Card numbers, bank accounts, social security numbers, phone numbers, IP addresses and dates are
validated and then mapped to valid values of the same format by a keyed permutation. Email
addresses and access tokens are permuted within their character classes. The mapping is one-to-one
and deterministic across documents, tasks and runs, so it needs no lookup table and no shuffle.

Pseudonymization is not anonymization: anyone with the key can reverse it, and value frequencies
remain visible.
"""

import re
from collections.abc import Collection, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, inline, make_valid_utf8

from wattsite.errors import InvalidOptionsError
from wattsite.llm.batches import arrow_schema, merge_ranges
from wattsite.llm.feistel import FeistelCipher
from wattsite.llm.pii_formats import FORMATS, TRIGGER_RADIUS, TRIGGER_PATTERN
from wattsite.session import limit_arrow_batch_size

_RESULT_SCHEMA = "text string, findings array<struct<kind string, start int, end int>>"


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    kinds: Collection[str] = tuple(FORMATS),
    undo: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text``, and ``findings`` with each match's kind and character range.

    Each input row produces one output row, including duplicates and rows with a null id. Null text
    stays null and has no findings. Values that fail validation, such as a wrong check digit or
    February 30, are left unchanged. With ``undo``, the same key restores the original values; only
    the leading zeros of a date's day and month may differ. Texts are scanned in full, and the first
    of any overlapping matches takes precedence. Empty input returns no rows, and other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    result = inline(array(pseudonymize_column(col("text"), key, kinds, undo)))
    return docs.select("doc_id", "text").select("doc_id", result)


def with_pseudonyms(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize the ``text`` column of ``docs``, preserving all rows and other columns."""
    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("text", pseudonymize_column(col("text"), key)["text"])


def pseudonymize_column(
    text: Column,
    key: bytes,
    kinds: Collection[str] = tuple(FORMATS),
    undo: bool = False,
) -> Column:
    """Pseudonymize a string column, returning a struct of ``text`` and ``findings`` as in ``pseudonymize``."""
    if not key:
        raise InvalidOptionsError("Pseudonyms need a key.")
    if unknown := set(kinds) - set(FORMATS):
        raise InvalidOptionsError(f"Unknown kinds of personal data: {sorted(unknown)}")
    pseudonymizer = _Pseudonymizer(FeistelCipher(key, undo), kinds)
    result_type = pa.struct(arrow_schema(_RESULT_SCHEMA))

    @arrow_udf(f"struct<{_RESULT_SCHEMA}>")
    def pseudonymize_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (pseudonymizer(value.as_py()) for value in batch),
            result_type,
            size=len(batch),
        )

    return pseudonymize_batch(make_valid_utf8(text))


class _Pseudonymizer:
    def __init__(self, cipher: FeistelCipher, kinds: Collection[str]) -> None:
        self._cipher = cipher
        self._trigger = re.compile(f"{TRIGGER_PATTERN}+")
        patterns = {
            kind: (pii_format.lead, pii_format.pattern)
            for kind, pii_format in FORMATS.items()
            if kind in kinds
        }
        # A match must end at a word boundary, except that a date may be followed by a time component.
        full_patterns = {
            kind: rf"{prefix}({value})(?:(?!\w)|(?=T[0-9]{{2}}:))"
            for kind, (prefix, value) in patterns.items()
        }
        self._formats = {
            kind: re.compile(pattern) for kind, pattern in full_patterns.items()
        }
        self._any = re.compile(
            rf"(?<!\w)(?:{'|'.join(full_patterns.values()) or '(?!)'})"
        )

    def __call__(
        self, text: str | None
    ) -> tuple[str | None, list[tuple[str, int, int]]]:
        if text is None:
            return None, []
        parts, findings, prev_end, shift = [], [], 0, 0
        for kind, start, end, pseudonym in self._values(text):
            parts += [text[prev_end:start], pseudonym]
            findings.append((kind, start + shift, start + shift + len(pseudonym)))
            prev_end = end
            shift = shift + len(pseudonym) - (end - start)
        return "".join([*parts, text[prev_end:]]), findings

    def _values(self, text: str) -> Iterator[tuple[str, int, int, str]]:
        """Yield valid PII matches from left to right. Only text near a trigger character can contain a match."""
        triggers = np.array(
            [match.span() for match in self._trigger.finditer(text)], np.int64
        ).reshape(-1, 2)
        if not len(triggers):
            return
        for pos, end in zip(
            *merge_ranges(
                np.maximum(triggers[:, 0] - TRIGGER_RADIUS, 0),
                triggers[:, 1] + TRIGGER_RADIUS,
            )
        ):
            while candidate := self._any.search(text, pos, end):
                pos = candidate.start() + 1
                for kind, pattern in self._formats.items():
                    match = pattern.match(text, candidate.start())
                    if match and (
                        pseudonym := FORMATS[kind].replace(match[1], self._cipher)
                    ):
                        yield kind, *match.span(1), pseudonym
                        pos = match.end()
                        break
