"""Detect license statements with an exact set-similarity join, using only DataFrame expressions.

Texts are split into blocks, and blocks and templates are tokenized into sets of word bigrams. A
block matches a template if it contains a given fraction of the template's bigrams. Bigrams are
sorted by ascending corpus frequency, and length, prefix and positional filters (Xiao et al.,
WWW 2008) then prune nearly every block with no false negatives.
"""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.llm.frames import (
    with_columns_evaluated_once,
    document_key,
    literal_table,
    sanitize_text,
)
from tallyhouse.llm.words import (
    index_range,
    extract_matches,
    required_overlap,
    ngram_to_text,
    word_ngrams,
)
from tallyhouse.storage.scratch import materialize

# License names matched as exact word sequences, mapped to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# (label, text) pairs with each license's standard notice or its most distinctive sentence.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("apache", "www.apache.org/licenses/LICENSE-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "CC BY 4.0"),
    ("cc-by", "Creative Commons Attribution 4.0"),
    ("cc-by-nc", "CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    ("cc-by-nd", "CC BY-ND 4.0"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    ("cc-by-sa", "CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    ("cc0", "CC0 1.0 Universal"),
    ("gfdl", "GNU Free Documentation License"),
    ("gpl", "GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mit", "under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mpl", "Mozilla Public License"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# Matches digits, ASCII letters and all non-ASCII characters. Assumes A-Z are already lowercased.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Split at blank lines and at lines that end a sentence, so line-wrapped notices stay in one block.
_BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*+\n"


def detect_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
    phrases: Mapping[str, str] = PHRASES,
) -> DataFrame:
    """Detect the licenses in each document by phrase and template matching.

    ``n_base`` counts the matches of ``phrases``, ``first_word`` and ``last_word`` are their minimum
    and maximum start offsets in words (null if there are none), and ``base_labels`` holds their
    labels. ``labels`` adds the labels from ``find_matching_blocks``; both are sorted arrays.
    ``score`` is 1 for a phrase match, otherwise the highest containment, or 0 if no license is
    found, as for null or empty text. Returns one row per input row, regardless of its id. Other
    columns are ignored.
    """
    words = col("words")
    tokenized = with_columns_evaluated_once(
        _select_key_and_text(docs), words=_split_words(col("text"))
    )
    occurrences = concat(
        *(
            _find_phrase_matches(words, phrase, label)
            for phrase, label in phrases.items()
        )
    )
    phrase_matches = with_columns_evaluated_once(tokenized, places=occurrences).select(
        "key",
        size(words).cast("long").alias("n_words"),
        size("places").cast("long").alias("n_base"),
        array_min("places.start").alias("first_word"),
        array_max("places.start").alias("last_word"),
        sort_array(array_distinct("places.label")).alias("base_labels"),
    )
    template_matches = (
        find_matching_blocks(docs, templates, threshold)
        .groupBy("key")
        .agg(collect_set("label").alias("quoted"), F.max("containment").alias("best"))
    )
    return phrase_matches.join(template_matches, "key", "left").select(
        "key.doc_id",
        *phrase_matches.columns[1:],
        sort_array(array_union("base_labels", coalesce("quoted", array()))).alias(
            "labels"
        ),
        when(col("n_base") > 0, 1.0)
        .otherwise(coalesce("best", lit(0.0)))
        .alias("score"),
    )


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Return ``(key, block, template, label, containment)`` for blocks that meet the threshold.

    ``key.doc_id`` identifies the document; block and template indices are zero-based. Matches from
    duplicate rows are deduplicated, and a template of fewer than two words never matches. The size
    of every broadcast is bounded by the length of the templates.
    """
    rows = (
        {"template": i, "label": label, "text": text}
        for i, (label, text) in enumerate(templates)
    )
    template_tokens = _explode_bigrams(
        literal_table(docs.sparkSession, rows), "template", "label"
    )
    blocks = _select_key_and_text(docs).select(
        "key", posexplode(split("text", _BLOCK_END_PATTERN)).alias("block", "text")
    )
    # Tokens absent from all templates cannot add to an overlap, so drop them before any shuffle.
    block_tokens = materialize(
        _explode_bigrams(blocks, "key", "block").join(
            broadcast(template_tokens), "token", "left_semi"
        ),
        "license-tokens",
    )
    frequencies = broadcast(
        block_tokens.groupBy("token").agg(count("*").alias("frequency"))
    )

    def collect_sorted_tokens(tokens: DataFrame, output_col: str) -> DataFrame:
        sorted_tokens = sort_array(collect_set(struct("frequency", "token")))["token"]
        grouped = tokens.join(frequencies, "token", "left").groupBy(
            *tokens.drop("token").columns
        )
        return grouped.agg(sorted_tokens.alias(output_col))

    template_sets = collect_sorted_tokens(template_tokens, "wanted").withColumns(
        {
            "n_wanted": size("wanted"),
            "required": required_overlap(size("wanted"), threshold),
        }
    )
    overlap = size(array_intersect("held", "wanted"))
    return (
        _find_candidate_pairs(
            collect_sorted_tokens(block_tokens, "held"), template_sets
        )
        .join(broadcast(template_sets), "template")
        .filter(overlap >= col("required"))
        .withColumn("containment", overlap / col("n_wanted"))
        .select("key", "block", "template", "label", "containment")
    )


def _find_candidate_pairs(block_sets: DataFrame, template_sets: DataFrame) -> DataFrame:
    """Return the block-template pairs that pass the prefix, length and positional filters."""
    # Two sorted sets that share `required` tokens must share one in their prefixes, which exclude
    # the last `required - 1` tokens of each set.
    prefixes = template_sets.selectExpr(
        "template",
        "n_wanted",
        "required",
        "posexplode(slice(wanted, 1, n_wanted - required + 1)) AS (template_at, token)",
    )
    probes = block_sets.selectExpr("*", "posexplode(held) AS (block_at, token)")
    prefix_matches = (
        probes.join(broadcast(prefixes), "token")
        .filter("size(held) >= required")
        .filter("block_at <= size(held) - required")
    )
    # After the last shared prefix token, the shorter suffix bounds the remaining overlap.
    min_suffix_length = expr("least(size(held) - block_at, n_wanted - template_at) - 1")
    return (
        prefix_matches.groupBy("key", "block", "held", "template", "required")
        .agg((count("*") + F.min(min_suffix_length)).alias("reachable"))
        .filter("reachable >= required")
        .select("key", "block", "held", "template")
    )


def _select_key_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(docs).alias("key"), sanitize_text().alias("text"))


def _split_words(text: Column) -> Column:
    return extract_matches(
        translate(text, ascii_uppercase, ascii_lowercase), _WORD_PATTERN
    )


def _explode_bigrams(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Return one row per word bigram."""
    tokenized = with_columns_evaluated_once(texts, words=_split_words(col("text")))
    bigrams = tokenized.select(
        *key_cols, explode(word_ngrams(col("words"), 2)).alias("pair")
    )
    return bigrams.select(*key_cols, ngram_to_text(col("pair"), 2).alias("token"))


def _find_phrase_matches(words: Column, phrase: str, label: str) -> Column:
    """Return an array of ``(start, label)`` structs, one per occurrence of the phrase."""
    phrase_words = phrase.split()
    n_starts = when(array_contains(words, phrase_words[-1]), size(words)).otherwise(0)
    starts = F.filter(
        index_range(n_starts),
        lambda pos: F.slice(words, pos + 1, len(phrase_words)) == lit(phrase_words),
    )
    return transform(
        starts,
        lambda pos: struct(pos.cast("long").alias("start"), lit(label).alias("label")),
    )
