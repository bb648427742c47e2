"""Recognise licences by their sentences.

Sentences are normalised and mapped to identifiers of known licence sentences. The
identifiers of a document, in order, are matched against rules: a licence is a sequence
of sentences that must follow each other, with few other sentences between them.

A sentence may be wrapped over several lines, each behind a comment mark. As titles,
copyright lines and short notices have no full stop, a sentence may also begin at any of
its lines, and each line may be a notice of its own.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm.common import read

# Known sentences of public licences and licence notices.
SENTENCES = {
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "apache-2-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-2-short": "Licensed under the Apache License, Version 2.0.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "gpl-2-short": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-3-short": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-hope": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "all-rights": "All rights reserved.",
    "gpl-2-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-2-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "agpl-3-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "apache-2-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "mpl-2-header": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "epl-1-title": "Eclipse Public License - v 1.0",
    "epl-2-title": "Eclipse Public License - v 2.0",
    "epl-2-header": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "cc0-title": "CC0 1.0 Universal",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "bsl-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
}

# Licence of each rule and its sentences in order.
RULES = [
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("Apache-2.0", ["apache-2-header", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-short"]),
    ("GPL-2.0-only", ["gpl-2-short"]),
    ("GPL-3.0-only", ["gpl-3-short"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("CC-BY-4.0", ["cc-by-short"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-short"]),
    ("all rights reserved", ["all-rights"]),
    ("Apache-2.0", ["apache-2-header"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("GPL-3.0-or-later", ["gpl-free"]),
    ("GPL-2.0-or-later", ["gpl-2-or-later"]),
    ("GPL-2.0-only", ["gpl-2-only"]),
    ("GPL-2.0-only", ["gpl-2-title"]),
    ("GPL-3.0-only", ["gpl-3-title"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-or-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-or-later"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title"]),
    ("LGPL-3.0-only", ["lgpl-3-title"]),
    ("AGPL-3.0-or-later", ["agpl-3-or-later"]),
    ("AGPL-3.0-only", ["agpl-3-title"]),
    ("MPL-2.0", ["mpl-2-header"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("EPL-1.0", ["epl-1-title"]),
    ("EPL-2.0", ["epl-2-title"]),
    ("EPL-2.0", ["epl-2-header"]),
    ("CC0-1.0", ["cc0-title"]),
    ("Unlicense", ["unlicense"]),
    ("BSL-1.0", ["bsl-grant"]),
    ("Zlib", ["zlib-grant"]),
]

# Names by which one-line notices call a licence: "This project is licensed under the MIT License".
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "GPL-2.0-only": ["GNU General Public License v2.0", "GNU General Public License, version 2"],
    "GPL-3.0-only": ["GNU General Public License v3.0", "GNU General Public License, version 3"],
    "LGPL-3.0-only": ["GNU Lesser General Public License v3.0", "GNU Lesser General Public License, version 3"],
    "AGPL-3.0-only": ["GNU Affero General Public License v3.0", "GNU Affero General Public License, version 3"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International License"],
}
NOTICES = {name: licence for licence, names in NAMES.items() for name in names}

# Parts of normalised sentences in which texts of the same licence differ, and how they are read.
VARIANTS = [
    (r"^neither the names? of .+? n?or (?:the )?names? of (?:its|their|the|any) contributors ", "neither the name of the copyright holder nor the names of its contributors "),
    (r" including the next paragraph ", " "),
    (r"^(?:this|the) (?:\S+ ){1,4}?is (?:licensed|released|distributed|made available) under ", "licensed under "),
    (r"^(licensed|released) under (?:the terms of )?(?:the |an? )?", "$1 under "),
    (r"(?<=^(?:licensed|released) under .{1,99}) see (?:the )?(?:file )?licen[cs]e(?: \S+){0,6}$", ""),
]
MAY_VARY = r"^neither the name| next paragraph |^(?:licensed|released) under |^(?:this|the) (?:\S+ ){1,5}under "

# Sentences end at a mark before white space, or at a line without letters and digits. An address on a line of its own belongs to the sentence before it.
LINE_END = r"(?:\r\n?|\n)"
SENTENCE_END = rf"(?<=[.!?:])(?<! v\.)(?!(?<= (?:Inc|Ltd|Corp|Co)\.)\s+\p{{Ll}})(?<!SPDX-License-Identifier:)\s+|{LINE_END}(?:[^\p{{L}}\p{{N}}\r\n]*+{LINE_END})++(?![^\p{{L}}\p{{N}}\r\n]*+https?://)"
COMMENT_WORD = r"(?m)^[ \t]*(?:dnl|REM|rem)[ \t]"  # comment marks made of letters
# Identifiers joined by AND, OR and WITH; what follows WITH is an exception and no licence.
SPDX_LINE = r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]+\)*)*)"
# Every line of a sentence has a word, so a known sentence has no more lines than words (and some for a holder's name).
MOST_LINES = max(len(words.split()) for words in SENTENCES.values()) + 20
MOST_BETWEEN = 2  # other sentences that may stand between two of a rule


def normalised(text: Column) -> Column:
    """Letters and digits in lower case, anything else as one space."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def _canonical(words: Column) -> Column:
    """A normalised sentence with names and additions that vary between texts of a licence put in one form."""
    read_as = words
    for pattern, form in VARIANTS:
        read_as = F.regexp_replace(read_as, pattern, form)
    return F.when(words.rlike(MAY_VARY), read_as).otherwise(words)


# First words of the known sentences; others need not be looked for inside a paragraph.
BEGINNINGS = r"(?i)^\W*(?:(?:this|the)\b|" + "|".join(sorted({re.split(r"\W+", words)[0] for words in SENTENCES.values()})) + r")\b"


def _candidates(sentence: Column) -> Column:
    """(line, raw) for each text in a sentence that may be a known one: from any line to the end, and each line."""
    lines = F.split(sentence, LINE_END)

    def from_line(line: Column, i: Column) -> Column:
        rest = F.when((i == 0) | (i >= F.size(lines) - MOST_LINES) & line.rlike(BEGINNINGS), F.array_join(F.slice(lines, i + 1, F.size(lines)), " "))
        return F.array(F.struct(i.alias("line"), line.alias("raw")), F.struct(i.alias("line"), rest.alias("raw")))

    whole = F.array(F.struct(F.lit(0).alias("line"), sentence.alias("raw")))
    return F.when(sentence.rlike(r"[\r\n]"), F.flatten(F.transform(lines, from_line))).otherwise(whole)


def _tagged_licences(sentences: DataFrame) -> DataFrame:
    """One row for each identifier in SPDX lines."""
    tags = sentences.select("doc_id", "at", F.explode(F.regexp_extract_all("sentence", F.lit(SPDX_LINE), F.lit(1))).alias("tag"))
    names = F.split(F.regexp_replace("tag", r"\s+WITH\s+[^\s()]+|[()]", ""), r"\s+(?:AND|OR)\s+")
    names = tags.select("doc_id", F.explode(names).alias("name"), "at")
    licence = F.regexp_replace(F.regexp_replace("name", r"\.$", ""), r"^([AL]?GPL-\d\.\d)\+$", "$1-or-later")
    licence = F.regexp_replace(licence, r"^([AL]?GPL-\d\.\d)$", "$1-only")
    return names.select("doc_id", licence.alias("licence"), F.col("at").alias("first_sentence"), F.col("at").alias("last_sentence")).distinct()


def scan_licences(docs: DataFrame) -> DataFrame:
    """One row for each licence and place found: doc_id, licence, first_sentence, last_sentence.

    Sentences are numbered from 0 within the text; a line end alone does not end one. Where one rule begins like another, the
    longest that matches counts. NULL and empty texts have no licence. Repeated rows are
    one document; documents without doc_id are left out. Other columns are ignored.
    """
    spark = docs.sparkSession
    notices = [(name, f"Licensed under the {name}") for name in NOTICES]
    known = spark.createDataFrame([*SENTENCES.items(), *notices], "sentence string, words string")
    known = known.select("sentence", _canonical(normalised(F.col("words"))).alias("words"))
    known = known.groupBy("words").agg(F.min_by("sentence", F.col("sentence").isin(list(NOTICES))).alias("sentence"))
    rules = spark.createDataFrame([*RULES, *((licence, [name]) for name, licence in NOTICES.items())], "licence string, sentences array<string>")
    longest = max(len(ids) for _, ids in RULES)

    sentences = F.posexplode(F.split(F.regexp_replace("text", COMMENT_WORD, ""), SENTENCE_END)).alias("at", "sentence")
    split = docs.where("doc_id is not null").select("doc_id", sentences)
    split = split.select("doc_id", "at", F.inline(_candidates(F.col("sentence"))))
    found = split.select("doc_id", "at", "line", _canonical(normalised(F.col("raw"))).alias("words")).join(F.broadcast(known), "words").select("doc_id", "at", "line", "sentence")

    in_order = Window.partitionBy("doc_id").orderBy("at", "line")
    following = F.array(*[F.lead(F.struct("at", "sentence"), i).over(in_order) for i in range(longest)])
    # A line without letters before a sentence makes it begin at two lines.
    found = found.groupBy("doc_id", "at", "sentence").agg(F.min("line").alias("line"))
    sequences = found.withColumn("following", following)
    matched = sequences.join(F.broadcast(rules), F.col("sentence") == F.col("sentences")[0])
    size = F.size("sentences")
    run = F.slice("following", F.lit(1), size)
    last = F.element_at(run, size)["at"]
    matched = matched.where((F.transform(run, lambda s: s["sentence"]) == F.col("sentences")) & (last - F.col("at") <= (size - 1) * (MOST_BETWEEN + 1)))
    best = matched.groupBy("doc_id", "at", "line").agg(F.max(F.struct(size.alias("size"), "licence", last.alias("last"))).alias("best"))
    by_sentences = best.select("doc_id", "best.licence", F.col("at").alias("first_sentence"), F.col("best.last").alias("last_sentence"))
    tagged = docs.where(F.col("doc_id").isNotNull() & F.col("text").contains("SPDX-License-Identifier:")).select("doc_id", sentences)
    return by_sentences.unionByName(_tagged_licences(tagged))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences named in ``documents``."""
    return scan_licences(read(spark, tables, "documents"))
