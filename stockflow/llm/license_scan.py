"""Licences of source files, from their headers and from licence files above them.

Passages of a file that read like a licence are compared with templates by the
cosine of their TF-IDF vectors. Files without a licence of their own inherit that of
the nearest directory above them which holds a licence file.

Only words of the templates matter for the comparison, so vectors are sparse maps
over that small vocabulary plus the weight of all other words. Everything is built
from SQL functions.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.llm.text import ascii_lower, split_lines, whole
from stockflow.session import StagedTables

GNU = "it under the terms of the GNU"
FREE = "This program is free software: you can redistribute it and/or modify " + GNU
LIBRARY = "This library is free software; you can redistribute it and/or modify " + GNU
FOUNDATION = "License as published by the Free Software Foundation"
LATER = "of the License, or (at your option) any later version"
CREATIVE = "This work is licensed under a Creative Commons"

# Notices that files carry, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-2.0-only": [
        "This work is licensed under the GNU General Public License, version 2",
        f"{FREE} General Public License version 2 as published by the Free Software Foundation",
    ],
    "GPL-2.0-or-later": [f"{FREE} General Public {FOUNDATION}; either version 2 {LATER}"],
    "GPL-3.0-only": [
        "This work is licensed under the GNU General Public License, version 3",
        f"{FREE} General Public License version 3 as published by the Free Software Foundation",
        f"{FREE} General Public {FOUNDATION}, version 3 of the License",
    ],
    "GPL-3.0-or-later": [f"{FREE} General Public {FOUNDATION}, either version 3 {LATER}"],
    "LGPL-2.0-or-later": [f"{LIBRARY} Library General Public {FOUNDATION}; either version 2 {LATER}"],
    "LGPL-2.1-only": ["This work is licensed under the GNU Lesser General Public License, version 2.1"],
    "LGPL-2.1-or-later": [f"{LIBRARY} Lesser General Public {FOUNDATION}; either version 2.1 {LATER}"],
    "LGPL-3.0-only": ["This work is licensed under the GNU Lesser General Public License, version 3"],
    "LGPL-3.0-or-later": [f"{FREE} Lesser General Public {FOUNDATION}, either version 3 {LATER}"],
    "AGPL-3.0-only": ["This work is licensed under the GNU Affero General Public License, version 3"],
    "AGPL-3.0-or-later": [f"{FREE} Affero General Public {FOUNDATION}, either version 3 {LATER}"],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", f"{CREATIVE} Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", f"{CREATIVE} Attribution-ShareAlike 4.0 International License"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", f"{CREATIVE} Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", f"{CREATIVE} Attribution-NonCommercial 4.0 International License"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", f"{CREATIVE} Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0", f"{CREATIVE} Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution"],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "0BSD": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
}
# The BSD licences begin alike; their later clauses tell them apart.
BINARY_CLAUSE = "(?i)binary[^a-z]+form[^a-z]+must[^a-z]+reproduce"
NAME_CLAUSE = "(?i)endorse[^a-z]+or[^a-z]+promote"
WORD = "[a-z0-9]+(?:[.][0-9]+)*"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([-.][\w.-]*)?$"


def words_of(text: Column) -> Column:
    """Lower-case words of Latin letters and digits; version numbers keep their point."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD), F.lit(0))


def _words(template: str) -> list[str]:
    return re.findall(WORD, template.lower())


def word_weights(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each vocabulary word over all whole texts, and of unseen words as ''."""
    known = F.array(*map(F.lit, vocabulary))
    held = files.select(F.array_intersect(F.array_distinct(words_of(whole(F.col("text")))), known).alias("held"))
    # A row for each vocabulary word at most.
    counts = held.select(F.explode("held").alias("word")).groupBy("word").count().collect()
    total, seen = files.count(), {r["word"]: r["count"] for r in counts}
    return {word: math.log((1 + total) / (1 + seen.get(word, 0))) + 1 for word in [*vocabulary, ""]}


def _template_vectors(templates: dict[str, list[str]], weights: dict[str, float]) -> list[tuple[str, dict[str, float]]]:
    vectors = []
    for name, texts in templates.items():
        for text in texts:
            words = _words(text)
            vector = {word: words.count(word) * weights[word] for word in words}
            norm = math.sqrt(sum(x * x for x in vector.values()))
            vectors.append((name, {word: x / norm for word, x in vector.items()}))
    return vectors


def _anchors(vectors: list[tuple[str, dict[str, float]]], threshold: float) -> list[str]:
    """Words of which a passage must hold one to reach the threshold with any template.

    Without a template's heaviest words, what is left of its unit vector is
    shorter than the threshold, and so is any cosine with it.
    """
    anchors: set[str] = set()
    for _, vector in vectors:
        left = 1.0
        for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
            if left < threshold**2:
                break
            anchors.add(word)
            left -= weight * weight
    return sorted(anchors)


def _starts(words: Column, breaks: Column, anchors: list[str], reach: int) -> Column:
    """Those of ``breaks``, the numbers of words before each line, with an anchor among the next ``reach`` words."""
    places = F.filter(F.transform(words, lambda x, k: F.when(x.isin(anchors), k)), lambda k: k.isNotNull())
    return F.filter(F.array_distinct(breaks), lambda k: F.exists(places, lambda at: (at >= k) & (at < k + reach)))


def find_notices(files: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = 0.6) -> DataFrame:
    """``path``, ``license`` and ``similarity`` of the passage of each file that fits a template best.

    Passages are runs of words that begin with a line, anywhere in the whole text, and are
    as long as a template. Files without a passage at ``threshold`` or above are left out. Of
    templates that fit about equally well, the longest counts, since some notices begin like
    others; then the first licence by name.
    """
    templates = templates or TEMPLATES
    vocabulary = sorted({word for texts in templates.values() for text in texts for word in _words(text)})
    weights = word_weights(files, vocabulary)
    vectors = _template_vectors(templates, weights)
    anchors, lengths = _anchors(vectors, threshold), [len(_words(text)) for texts in templates.values() for text in texts]
    anchor = r"(?i)(?<![a-z0-9])(?:" + "|".join(map(re.escape, anchors)) + r")(?![a-z0-9])"
    two_clauses = F.col("text").rlike(BINARY_CLAUSE) & ~F.col("text").rlike(NAME_CLAUSE)
    lines = F.transform(split_lines(F.col("text")), words_of)
    rows = files.where(F.col("text").rlike(anchor)).select("path", lines.alias("lines"), two_clauses.alias("two_clauses"))
    before = F.aggregate("lines", F.array(F.lit(0)), lambda found, line: F.concat(found, F.array(F.element_at(found, -1) + F.size(line))))
    rows = rows.select("path", "two_clauses", F.flatten("lines").alias("all"), before.alias("breaks"))
    # Runs are measured in words, so it makes no difference how a notice is wrapped.
    starts = _starts(F.col("all"), F.col("breaks"), anchors, max(lengths))
    # Rows are numbered, so that those which repeat a path aren't added up.
    rows = rows.select("path", "two_clauses", "all", starts.alias("starts"), F.monotonically_increasing_id().alias("row"))
    passages = rows.select("path", "two_clauses", "row", "all", F.explode("starts").alias("start"))
    passages = passages.select("*", F.explode(F.array(*map(F.lit, sorted(set(lengths))))).alias("length"))
    passages = passages.select("path", "two_clauses", "row", F.struct("start", "length").alias("passage"), F.slice("all", F.col("start") + 1, F.col("length")).alias("words"))
    # One row for each different word of a passage, then one sum for each template.
    table = F.create_map(*[x for word, weight in weights.items() for x in (F.lit(word), F.lit(weight))])
    # Each word's weight in every template, so that one look-up serves them all.
    by_word = {word: [vector.get(word, 0.0) for _, vector in vectors] for word in vocabulary}
    entries = F.from_json(F.lit(json.dumps(by_word)), "map<string,array<double>>")
    counted = passages.select("path", "two_clauses", "row", "passage", "words", F.explode(F.array_distinct("words")).alias("word"))
    counted = counted.select(
        "path", "two_clauses", "row", "passage", F.try_element_at(entries, F.col("word")).alias("entries"),
        (F.size(F.filter("words", lambda x: x == F.col("word"))) * F.coalesce(F.try_element_at(table, F.col("word")), F.lit(weights[""]))).alias("weight"),
    )
    products = [F.coalesce(F.sum(F.col("weight") * F.col("entries")[k]), F.lit(0.0)).alias(f"product_{k}") for k in range(len(vectors))]
    scored = counted.groupBy("path", "two_clauses", "row", "passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), *products)
    order = {name: -k for k, name in enumerate(sorted(templates))}

    def fit(k: int, name: str) -> Column:
        similarity = F.col(f"product_{k}") / F.col("norm")
        fields = {"about": F.round(similarity * 50), "length": F.lit(lengths[k]), "order": F.lit(order[name]), "license": F.lit(name), "similarity": similarity}
        return F.struct(*[x.alias(field) for field, x in fields.items()])

    best = scored.groupBy("path").agg(F.max(F.greatest(*[fit(k, name) for k, (name, _) in enumerate(vectors)])).alias("best"), F.max("two_clauses").alias("two_clauses"))
    name = F.when((F.col("best.license") == "BSD-3-Clause") & F.col("two_clauses"), "BSD-2-Clause").otherwise(F.col("best.license"))
    return best.select("path", name.alias("license"), "best.similarity").where(F.col("similarity") >= threshold)


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, threshold: float = 0.6) -> DataFrame:
    """The licence of every file, its own or that of the nearest directory above.

    ``files`` has ``path``, with ``/`` between directories, and ``text``. Returns
    ``path``, ``license``, ``similarity`` and ``licensed_by``: the path of the file
    whose notice counts, itself or a licence file above. Where a directory has
    several licence files, the first by name with a notice counts. Files without
    either have NULL there. NULL and empty texts have no notice; files without a
    path inherit nothing; repeated rows give repeated results; other columns are
    ignored; an empty table gives an empty result.
    """
    # Stored, since both the files' own licences and those of their folders come from it.
    notices = StagedTables(files.sparkSession, "licences").write(find_notices(files, templates, threshold))
    name, folder = F.substring_index("path", "/", -1), F.regexp_replace("path", "/?[^/]*$", "")
    granted = notices.where(name.rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(
        F.min_by(F.struct("license", "similarity", F.col("path").alias("licensed_by")), "path").alias("granted")
    )
    own = files.select("path").join(notices.select(F.col("path").alias("_path"), "license", "similarity"), F.col("path") == F.col("_path"), "left")
    # Folders are looked up once each, however many files they hold.
    folders = files.where("path is not null").select(folder.alias("home")).distinct()
    parts = F.split("home", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda k: F.struct(k.alias("depth"), F.array_join(F.slice(parts, 1, k), "/").alias("folder")))
    nearest = folders.select("home", F.inline(above)).join(granted, "folder").groupBy("home").agg(F.max_by("granted", "depth").alias("granted"))
    return own.withColumn("home", folder).join(nearest, "home", "left").select(
        "path",
        F.coalesce("license", "granted.license").alias("license"),
        F.coalesce("similarity", "granted.similarity").alias("similarity"),
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("granted.licensed_by")).alias("licensed_by"),
    )
