"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers.

Standard formats are always detected by regex. A character-level tagger also scans each full text
and adds what the patterns miss: national phone numbers, obfuscated addresses, IPv6, and numbers
that run into adjacent ones. Rows are processed independently, without a shuffle.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    greatest,
    length,
    lit,
    pmod,
    substring,
)

from tallyhouse.llm.batches import values_of
from tallyhouse.llm.frames import bounded_sample, sanitize_text
from tallyhouse.llm.pii_examples import generate_labelled_examples
from tallyhouse.llm.pii_patterns import KINDS, is_valid, find_standard_spans
from tallyhouse.llm.tagger import Span, Tagger, train_tagger

_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_standard": pa.bool_(),
    }
)


def fit(docs: DataFrame, max_excerpts: int = 2000, excerpt_chars: int = 300) -> Tagger:
    """Train a tagger on one excerpt from each of at most ``max_excerpts`` documents.

    If the corpus is empty, the tagger is trained on synthetic text only. To train on manually
    labelled spans, call ``train_tagger`` directly.
    """
    text = sanitize_text()
    start = pmod(F.hash(text), greatest(length(text) - excerpt_chars, lit(0)) + 1) + 1
    excerpts = docs.select(
        "doc_id", substring(text, start, excerpt_chars).alias("excerpt")
    )
    sample = bounded_sample(excerpts, max_excerpts, "doc_id").collect()
    return train_tagger(
        generate_labelled_examples([row.excerpt for row in sample]), KINDS
    )


def detect_pii(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add or replace ``spans``, an array of ``(kind, start, end, is_standard)`` structs.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by kind in ``KINDS``
    order, then by start. Spans of different kinds may overlap. Null or empty text has no spans.
    """

    @arrow_udf("array<struct<kind string, start int, end int, is_standard boolean>>")
    def detect_spans_udf(texts: pa.Array) -> pa.Array:
        rows = (
            [(*span, is_standard) for span, is_standard in spans.items()]
            for spans in _detect_spans(texts, tagger)
        )
        return pa.array(rows, pa.list_(_SPAN_TYPE))

    return docs.withColumn("spans", detect_spans_udf(sanitize_text()))


def redact(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans merge into one placeholder with the first span's kind. Everything else is
    unchanged, and null text stays null.
    """

    @arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        detections = zip(texts, _detect_spans(texts, tagger))
        # Most texts contain no PII, so return null to avoid sending them back to the JVM.
        redacted = (
            _mask_spans(text.as_py(), list(spans)) if spans else None
            for text, spans in detections
        )
        return pa.array(redacted, pa.string())

    return docs.withColumn("text", coalesce(redact_udf(sanitize_text()), "text"))


def _detect_spans(texts: pa.Array, tagger: Tagger) -> Iterator[dict[Span, bool]]:
    """For each text, yield its sorted spans mapped to whether they match a standard format."""
    for text, predicted_spans in zip(
        values_of(texts), tagger.find_spans(values_of(texts))
    ):
        spans = dict.fromkeys(find_standard_spans(text), True)
        is_covered = bytearray(len(text))
        for _, start, end in spans:
            is_covered[start:end] = b"\1" * (end - start)
        for span in predicted_spans:
            if not any(is_covered[span.start : span.end]) and _is_valid_span(
                span, text
            ):
                spans[span] = False
        yield {
            span: spans[span]
            for span in sorted(spans, key=lambda s: (KINDS.index(s.kind), s))
        }


def _is_valid_span(span: Span, text: str) -> bool:
    """Return whether a span is valid for its kind and has no adjacent ASCII letter or digit."""
    adjacent_chars = (
        text[max(span.start - 1, 0) : span.start] + text[span.end : span.end + 1]
    )
    is_delimited = not any(char.isascii() and char.isalnum() for char in adjacent_chars)
    return is_delimited and is_valid(span.kind, text[span.start : span.end])


def _mask_spans(text: str, spans: list[Span]) -> str:
    segments, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: (span.start, -span.end)):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(segments) + text[cursor:]
