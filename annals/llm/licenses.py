"""License notice detection with an exact set-similarity join (Xiao et al., 2008), using only SQL functions.

Notice templates and text blocks are represented as sets of word bigrams. A block matches if it contains
a large enough fraction of a template's bigrams. Bigrams are sorted by ascending corpus frequency for
prefix and positional filtering: a match must share a bigram that occurs early enough in both sets.
"""

import itertools
import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from annals.llm.corpus import read_table, row_key, text_or_empty
from annals.operators.skew import Lookup
from annals.runtime import ScratchSpace, checkpoint, local_frame

CONTAINMENT_THRESHOLD = 0.8

# Words are delimited by non-alphanumeric ASCII characters.
WORD_PATTERN = "[a-zA-Z0-9\x80-\U0010ffff]+"

# License names that produce a label wherever they appear in the text.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


class LicenseTemplate(NamedTuple):
    """A license notice template. If several in a ``family`` match the same words, only the best match is labelled."""

    label: str
    family: str
    text: str


# The six Creative Commons licenses, keyed by code.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

# Standard notice text for common public licenses.
TEMPLATES = (
    LicenseTemplate("mit", "mit", "Released under the MIT License"),
    LicenseTemplate("mit", "mit", "Licensed under the MIT License"),
    LicenseTemplate(
        "mit",
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software",
    ),
    LicenseTemplate(
        "apache", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "gpl", "gnu", "This work is licensed under the GNU General Public License"
    ),
    LicenseTemplate(
        "gpl",
        "gnu",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "lgpl",
        "gnu",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "agpl",
        "gnu",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "gfdl",
        "gfdl",
        "Permission is granted to copy, distribute and/or modify this document under the "
        "terms of the GNU Free Documentation License",
    ),
    LicenseTemplate(
        "bsd",
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "cc", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        LicenseTemplate(f"cc-{code}", "cc", text)
        for code, terms in _CREATIVE_COMMONS.items()
        for text in (
            f"Licensed under CC {code} 4.0",
            f"Licensed under CC {code} 3.0",
            f"licensed under a Creative Commons {terms} 4.0 International License",
            f"licensed under a Creative Commons {terms.replace('Derivatives', 'Derivs')} 3.0 Unported License",
        )
    ),
    LicenseTemplate("all-rights-reserved", "reserved", "All rights reserved"),
)


def tokenize_words(text: Column) -> Column:
    lowercased = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0)


def find_matching_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return every block that contains at least a ``threshold`` fraction of a template's bigrams.

    The output columns are the document ``key``, ``block``, ``label, family, overlap, containment``, and
    ``common``, which holds the ranks of the shared bigrams.
    Block ``n`` starts at word ``n * stride`` and spans two strides. The stride is 25% longer than the
    longest template, so every notice fits entirely within some block, regardless of line wrapping.
    """
    with ScratchSpace(docs.sparkSession, "licences") as scratch:
        return checkpoint(_join_blocks(docs, templates, threshold, scratch))


def _join_blocks(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    threshold: float,
    scratch: ScratchSpace,
) -> DataFrame:
    spark = docs.sparkSession
    template_words = [
        re.findall(WORD_PATTERN, t.text.encode().lower().decode()) for t in templates
    ]
    if (
        not template_words
        or min(map(len, template_words)) < 2
        or not 0 < threshold <= 1
    ):
        raise ValueError(
            "Give templates of at least two words, and a threshold above 0 and up to 1."
        )
    template_bigrams = [set(itertools.pairwise(words)) for words in template_words]
    bigram_to_token = {
        bigram: token
        for token, bigram in enumerate(sorted(set().union(*template_bigrams)))
    }
    blocks = scratch.store(
        _build_bigram_blocks(
            docs, bigram_to_token, math.ceil(1.25 * max(map(len, template_words)))
        ),
        "blocks",
    )

    # Safe to collect: there is at most one count per template bigram, regardless of corpus size.
    counts = dict(
        blocks.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    ranks = [0] * len(bigram_to_token)
    for rank, token in enumerate(
        sorted(
            bigram_to_token.values(), key=lambda token: (counts.get(token, 0), token)
        )
    ):
        ranks[token] = rank
    prefixes = []
    for template, bigrams in zip(templates, template_bigrams, strict=True):
        sorted_ranks = sorted(ranks[bigram_to_token[bigram]] for bigram in bigrams)
        min_overlap = math.ceil(threshold * len(sorted_ranks) - 1e-9)
        prefixes += [
            (rank, template.label, template.family, sorted_ranks, min_overlap)
            for rank in sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ]
    prefix_index = local_frame(
        spark,
        prefixes,
        "rank int, label string, family string, template array<int>, needed int",
    )

    global_min_overlap = min(min_overlap for *_, min_overlap in prefixes)
    ranked_blocks = blocks.filter(F.size("tokens") >= global_min_overlap).select(
        "key",
        "block",
        F.sort_array(F.transform("tokens", lambda token: F.lit(ranks)[token])).alias(
            "ranks"
        ),
    )
    probes = ranked_blocks.selectExpr(
        "*",
        f"posexplode(slice(ranks, 1, size(ranks) - {global_min_overlap - 1})) AS (position, rank)",
    )
    length_filter = F.expr("size(ranks) >= needed")
    positional_filter = F.expr("size(ranks) - position >= needed")
    candidates = (
        Lookup(prefix_index, ["rank"])
        .join(probes, spread_by=["key", "block"])
        .filter(length_filter & positional_filter)
    )
    with_overlap = candidates.withColumn(
        "common", F.array_intersect("ranks", "template")
    )
    # Deduplicate matches by keeping only the row for the rarest shared bigram.
    return with_overlap.filter(
        "size(common) >= needed AND array_min(common) = rank"
    ).selectExpr(
        *("key", "block", "label", "family"),
        "size(common) AS overlap",
        "size(common) / size(template) AS containment",
        "common",
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, n_words, places, phrase_labels, labels, score`` for each input row.

    ``places`` holds the zero-based word offsets where one of ``PHRASES`` starts. ``labels`` combines the phrase
    and template labels. A template match is suppressed if better nearby matches in its family cover all its
    bigrams, so a non-commercial notice does not also get the base license label, while two adjacent notices
    are both detected. ``score`` is the highest containment, 1 for a phrase match and 0 if there is no label.
    Null texts have no words, long texts are not truncated, tied templates all contribute their labels,
    duplicate rows are preserved, extra columns are ignored, and empty input produces empty output.
    """
    adjacent_window = (
        Window.partitionBy("key", "family").orderBy("block").rangeBetween(-1, 1)
    )
    matches = find_matching_blocks(docs, templates, threshold).withColumn(
        "closeness", F.struct("containment", "overlap")
    )
    with_adjacent = matches.withColumn(
        "rivals", F.collect_list(F.struct("closeness", "common")).over(adjacent_window)
    )
    covered_bigrams_sql = (
        "flatten(filter(rivals, rival -> rival.closeness > closeness).common)"
    )
    template_labels = (
        with_adjacent.filter(f"size(array_except(common, {covered_bigrams_sql})) > 0")
        .groupBy("key")
        .agg(
            F.collect_set("label").alias("noticed"),
            F.max("containment").alias("containment"),
        )
    )
    may_contain_phrase = text_or_empty().rlike(
        "(?i)" + "|".join(sorted({phrase.split()[-1] for phrase in PHRASES}))
    )
    tokenized_docs = docs.select(
        "doc_id",
        row_key().alias("key"),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
        F.when(may_contain_phrase, tokenize_words(text_or_empty())).alias("words"),
    )
    phrase_matches = F.concat(
        *(
            _find_phrase_positions(F.col("words"), phrase.split(), label)
            for phrase, label in PHRASES.items()
        )
    )
    with_phrases = tokenized_docs.select(
        "doc_id", "key", "n_words", phrase_matches.alias("found")
    )
    return (
        Lookup(template_labels, ["key"])
        .join(with_phrases, "left")
        .selectExpr(
            "doc_id",
            "n_words",
            "sort_array(found.place) AS places",
            "sort_array(array_distinct(found.label)) AS phrase_labels",
            "sort_array(array_union(found.label, coalesce(noticed, array()))) AS labels",
            "IF(size(found) > 0, 1D, coalesce(containment, 0D)) AS score",
        )
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's license name positions and its phrase and template labels."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places) AS first_word",
        "array_max(places) AS last_word",
        "array_join(phrase_labels, ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def _build_bigram_blocks(
    docs: DataFrame, bigram_to_token: dict[tuple[str, str], int], stride: int
) -> DataFrame:
    """Return each block's set of template bigrams. Other bigrams cannot affect containment and are dropped early."""
    vocabulary_rows = [(*bigram, token) for bigram, token in bigram_to_token.items()]
    vocabulary = Lookup(
        local_frame(
            docs.sparkSession, vocabulary_rows, "word string, next string, token int"
        ),
        ["word", "next"],
    )
    # Emit the key from a generator so that it is computed once per text rather than once per word.
    tokenized_docs = docs.select(
        F.inline(
            F.array(
                F.struct(
                    row_key().alias("key"),
                    tokenize_words(text_or_empty()).alias("words"),
                )
            )
        )
    )
    bigrams = tokenized_docs.selectExpr(
        "key", "words", "posexplode_outer(words) AS (place, word)"
    ).selectExpr("key", "place", "word", "get(words, place + 1) AS next")
    matched_bigrams = vocabulary.join(bigrams).selectExpr(
        "key",
        "token",
        f"explode(array(place DIV {stride}, greatest(place DIV {stride} - 1, 0))) AS block",
    )
    return matched_bigrams.groupBy("key", "block").agg(
        F.collect_set("token").alias("tokens")
    )


def _find_phrase_positions(words: Column, phrase: list[str], label: str) -> Column:
    def starts_at(pos: Column) -> Column:
        return F.slice(words, pos + 1, len(phrase)) == F.lit(phrase)

    positions = F.filter(
        F.sequence(F.lit(0), F.size(words) - 1),
        lambda pos: (words[pos] == phrase[0]) & starts_at(pos),
    )
    matches = F.transform(
        positions,
        lambda pos: F.struct(
            pos.cast("long").alias("place"), F.lit(label).alias("label")
        ),
    )
    return F.when(F.array_contains(words, phrase[0]), matches).otherwise(F.array())
