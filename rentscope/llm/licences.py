"""Licence notices and licence texts in documents, by the Dice coefficient over word bigrams.

Templates are compared with each line, with the whole text, and with passages of about their own
length anywhere in it, also across line breaks. Such a passage begins and ends where a template's
bigram in the text says that the template would. A coefficient of t needs t / (2 - t) of a template's
bigrams, so most texts are compared with few templates or none.

All of it is DataFrame expressions, without a shuffle. Null texts, empty lines and single words
match nothing. Of equally similar templates the first by name counts. Repeated rows get the same
result. Input columns named like an output column are replaced.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.batches import without

#: Notices and opening grants of common licences, as their texts give them.
TEMPLATES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License."
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met:"
    ),
    "cc-by-4.0": "Licensed under CC BY 4.0.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3.0-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version."
    ),
    "mit": "Released under the MIT License.",
    "mit-grant": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
        'documentation files (the "Software"), to deal in the Software without restriction'
    ),
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}


#: Whole licences, one file each.
TEXTS = Path(__file__).parent / "licence_texts"
#: So many bigrams of a template, spread evenly, say where it would begin.
MARKS = 64


def known_templates() -> dict[str, str]:
    """All notices, and the whole licence texts as ``<name>-text``."""
    return TEMPLATES | {f"{file.stem}-text": file.read_text("utf-8") for file in TEXTS.glob("*.txt")}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))


def bigrams(text: Column) -> Column:
    """Pairs of neighbouring lower-case words, in order."""
    return _with(_words(text), lambda words: F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)),
        lambda a, b: F.concat_ws(" ", a, b),
    ))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _constant(values: list[str]) -> Column:
    """An array of bigrams as a single literal."""
    return F.split(F.lit("\n".join(values)), "\n")


def _lines(text: Column) -> Column:
    """Where the bigrams of each line, and of the whole text, start and end."""
    sizes = F.transform(F.split(text, "\n"), lambda line: F.size(_words(line)))

    def add(done: Column, size: Column) -> Column:
        line = F.struct(done["at"].alias("start"), (done["at"] + size - 1).alias("end"))
        return F.struct((done["at"] + size).alias("at"), F.when(size > 1, F.concat(done["lines"], F.array(line))).otherwise(done["lines"]).alias("lines"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("lines"))
    whole = lambda done: F.array(F.struct(F.lit(0).alias("start"), (done["at"] - 1).alias("end")))
    return F.aggregate(sizes, begin, add, lambda done: F.array_distinct(F.concat(done["lines"], whole(done))))


def _passages(hits: Column, pairs: list[str]) -> Column:
    """Where a template with these bigrams may start and end, told by its bigrams in the text."""
    counts = Counter(pairs)
    rare = [i for i, pair in enumerate(pairs) if counts[pair] == 1] or [pairs.index(pair) for pair in counts]
    marks = rare[:: -(-len(rare) // MARKS)]
    names, places = _constant([pairs[i] for i in marks]), F.split(F.lit(",".join(map(str, marks))), ",").cast("array<int>")
    found = F.filter(F.transform(hits, lambda h: F.struct(h["at"].alias("at"), F.array_position(names, h["pair"]).cast("int").alias("mark"))), lambda h: h["mark"] > 0)
    starts = F.array_sort(F.array_distinct(F.transform(found, lambda h: h["at"] - F.element_at(places, h["mark"]))))
    # words put in or left out move the end against the start
    near = lambda starts: F.flatten(F.transform(starts, lambda start, i: F.transform(
        F.slice(starts, F.greatest(i - 2, F.lit(1)), 7),
        lambda other: F.struct(F.greatest(start, F.lit(0)).alias("start"), (other + len(pairs)).alias("end")),
    )))
    return _with(starts, near)


def scan_licences(
    docs: DataFrame, text: str = "text", templates: dict[str, str] | None = None, similarity: float = 0.8
) -> DataFrame:
    """``docs`` with ``licence``, ``licence_similarity`` and ``licence_passages``.

    The last is the number of separate passages that match; overlapping ones count once.
    """
    spark = docs.sparkSession
    known = known_templates() if templates is None else templates
    rows = spark.createDataFrame(sorted(known.items()), "name string, text string").select("name", bigrams(F.col("text")).alias("pairs"))
    table = [(r["name"], r["pairs"]) for r in rows.collect() if r["pairs"]]
    low, high = similarity / (2 - similarity), (2 - similarity) / similarity
    nothing = F.array().cast("array<struct<score:double,order:int,name:string,start:int,end:int>>")
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))

    def matches(order: int, name: str, pairs: list[str], all_pairs: Column, hits: Column, lines: Column) -> Column:
        """Passages that are similar enough to one template."""
        distinct = _constant(list(dict.fromkeys(pairs)))
        n = len(set(pairs))

        def score(passage: Column) -> Column:
            size = F.size(passage)
            return F.when(size.between(n * low, n * high), 2.0 * F.size(F.array_intersect(passage, distinct)) / (size + n)).otherwise(0.0)

        part = lambda p: F.array_distinct(F.slice(all_pairs, p["start"] + 1, p["end"] - p["start"]))
        places = F.filter(F.concat(lines, _passages(hits, pairs)), lambda p: p["end"] - p["start"] >= n * low)
        scored = F.transform(F.array_distinct(places), lambda p: F.struct(
            _with(part(p), score).alias("score"), F.lit(-order).alias("order"), F.lit(name).alias("name"), p["start"].alias("start"), p["end"].alias("end")
        ))
        enough = (F.size(hits) >= n * low) & (F.size(F.array_intersect(F.transform(hits, lambda h: h["pair"]), distinct)) >= n * low)
        return F.when(enough, F.filter(scored, lambda m: m["score"] >= similarity)).otherwise(nothing)

    def compare(all_pairs: Column) -> Column:
        # as SQL text, since thousands of literals take long to make one by one; words hold no quotes
        wanted = ",".join(sorted({f"'{pair}'" for _, pairs in table for pair in pairs}))
        hits = F.expr(f"filter(transform(_pairs, (pair, i) -> if(pair in ({wanted}), struct(i as at, pair), null)), h -> h is not null)")
        every = lambda hits: _with(_lines(content), lambda lines: F.concat(
            *(matches(i, name, pairs, all_pairs, hits, lines) for i, (name, pairs) in enumerate(table))
        ))
        least = min(len(set(pairs)) for _, pairs in table) * low
        return _with(hits, lambda hits: F.when(F.size(hits) >= least, every(hits)).otherwise(nothing))

    def separate(found: Column) -> Column:
        """How many passages there are, without those that overlap an earlier one."""
        ends = F.array_sort(F.transform(found, lambda m: F.struct(m["end"].alias("end"), m["start"].alias("start"))))
        step = lambda done, m: F.when(m["start"] >= done["at"], F.struct(m["end"].alias("at"), (done["n"] + 1).alias("n"))).otherwise(done)
        return F.aggregate(ends, F.struct(F.lit(0).alias("at"), F.lit(0).cast("long").alias("n")), step, lambda done: done["n"])

    top = F.array_max("_found")
    return (
        without(docs, "licence", "licence_similarity", "licence_passages")
        .withColumn("_pairs", bigrams(content))
        .withColumn("_found", _with(F.col("_pairs"), compare) if table else nothing)
        .withColumns({"licence": top["name"], "licence_similarity": top["score"], "licence_passages": separate(F.col("_found"))})
        .drop("_pairs", "_found")
    )
