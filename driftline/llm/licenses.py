"""Recognises licences in texts by their sentences.

A text is cut at sentence and line ends into pieces, which are lower-cased and stripped of
punctuation. Notices are often wrapped, so pieces of a paragraph that follow one another are put
together for as long as they begin a known licence sentence; the longest sentence counts. Known
sentences become identifiers; all else is skipped. Ordered rules then match runs of identifiers. A rule takes what it matches, so that a longer notice is not also counted as the
shorter one it contains; identifiers that no rule takes are reported as unmatched.

Null and empty texts, and texts without known sentences, get empty lists.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from driftline.sources.tables import read_table

# Known sentences by identifier, as their licences word them; "…" stands for a holder's name.
SENTENCES = {
    "mit-name": ["Released under the MIT License", "Licensed under the MIT License", "MIT License", "The MIT License"],
    "mit-grant": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "apache-2-name": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0", "Released under the Apache License, Version 2.0"],
    "apache-2-grant": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl-3-name": ["This work is licensed under the GNU General Public License, version 3", "Licensed under the GNU General Public License, version 3"],
    "gpl-2-name": ["This work is licensed under the GNU General Public License, version 2", "Licensed under the GNU General Public License, version 2"],
    "gpl-3-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "gpl-2-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version"
    ],
    "gpl-warranty": [
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
        "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    ],
    "lgpl-3-name": ["This work is licensed under the GNU Lesser General Public License, version 3", "Licensed under the GNU Lesser General Public License, version 3"],
    "lgpl-2.1-name": ["This work is licensed under the GNU Lesser General Public License, version 2.1", "Licensed under the GNU Lesser General Public License, version 2.1"],
    "agpl-3-name": ["This work is licensed under the GNU Affero General Public License, version 3", "Licensed under the GNU Affero General Public License, version 3"],
    "lgpl-3-later": [
        f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
        for work in ("program", "library")
    ],
    "lgpl-2.1-later": [
        f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version"
        for work in ("program", "library")
    ],
    "agpl-3-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"
    ],
    "mpl-2-name": ["Licensed under the Mozilla Public License, Version 2.0", "Mozilla Public License Version 2.0"],
    "mpl-2-grant": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "mpl-copy": [f"If a copy of the MPL was not distributed with this file, You can obtain one at {scheme}://mozilla.org/MPL/2.0/" for scheme in ("http", "https")],
    "isc-name": ["Released under the ISC License", "Licensed under the ISC License", "ISC License", "The ISC License"],
    "isc-grant": [
        f"Permission to use, copy, modify, {joined} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"
        for joined in ("and", "and/or")
    ],
    "cc0-1": [
        "Licensed under CC0 1.0",
        "This work is licensed under CC0 1.0 Universal",
        "To the extent possible under law, … has waived all copyright and related or neighboring rights to this work",
    ],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"
    ],
    "bsd-names": [
        f"Neither the name of … nor the names of {whose} contributors may be used to endorse or promote products derived from this software without specific prior written permission"
        for whose in ("its", "their")
    ],
    "bsd-3-name": ["BSD 3-Clause License", "Licensed under the BSD 3-Clause License", "Released under the BSD 3-Clause License"],
    "bsd-2-name": ["BSD 2-Clause License", "Licensed under the BSD 2-Clause License", "Released under the BSD 2-Clause License"],
    "cc-by-4": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa-4": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc-4": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "reserved": ["All rights reserved"],
}

# Licences and the runs of identifiers that state them, longest runs first.
RULES = [
    ("MIT", ["mit-name", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-2-grant", "apache-copy"]),
    ("GPL-3.0-or-later", ["gpl-3-later", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-2-later", "gpl-warranty"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later", "gpl-warranty"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-later", "gpl-warranty"]),
    ("AGPL-3.0-or-later", ["agpl-3-later", "gpl-warranty"]),
    ("MPL-2.0", ["mpl-2-grant", "mpl-copy"]),
    ("ISC", ["isc-name", "isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-2-later"]),
    ("LGPL-3.0-or-later", ["lgpl-3-later"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-later"]),
    ("AGPL-3.0-or-later", ["agpl-3-later"]),
    ("Apache-2.0", ["apache-2-grant"]),
    ("Apache-2.0", ["apache-2-name"]),
    ("MIT", ["mit-name"]),
    ("GPL-3.0-only", ["gpl-3-name"]),
    ("GPL-2.0-only", ["gpl-2-name"]),
    ("LGPL-3.0-only", ["lgpl-3-name"]),
    ("LGPL-2.1-only", ["lgpl-2.1-name"]),
    ("AGPL-3.0-only", ["agpl-3-name"]),
    ("MPL-2.0", ["mpl-2-grant"]),
    ("MPL-2.0", ["mpl-2-name"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-name"]),
    ("BSD-3-Clause", ["bsd-3-name"]),
    ("BSD-2-Clause", ["bsd-2-name"]),
    ("CC0-1.0", ["cc0-1"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("All-rights-reserved", ["reserved"]),
]

# Each known sentence holds one of these words; texts without them are not cut up.
_HINTS = "licen[sc]e|permission|permitted|copyright|redistribut|warranty|reserved|mozilla|mpl|cc0"

_PIECE_END = re.compile(r"(?<=[.!?])\s+|\n", re.A)
_PARAGRAPH_END = re.compile(r"\n\s*\n", re.A)


def normalised(sentence: str) -> str:
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


# Sentences with a holder's name, which is left out; one that is still to come may be cut by line ends.
_NAMED = re.compile(r"(neither the name of|to the extent possible under law) .{1,200}? (nor the names of|has waived)\b")
_NAME_TO_COME = re.compile(r"(neither the name of|to the extent possible under law) .{1,230}")

_KNOWN = {normalised(form): name for name, forms in SENTENCES.items() for form in forms}
_BEGINNINGS = {" ".join(words[:k]) for words in map(str.split, _KNOWN) for k in range(1, len(words) + 1)}


def known_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences in a text, in order."""
    found = []
    for paragraph in _PARAGRAPH_END.split(text):
        pieces = [piece for piece in map(normalised, _PIECE_END.split(paragraph)) if piece]
        at = 0
        while at < len(pieces):
            sentence, end, name, after = pieces[at], at + 1, None, at + 1
            while (sentence := _NAMED.sub(r"\1 \2", sentence, count=1)) in _BEGINNINGS or _NAME_TO_COME.fullmatch(sentence):
                if sentence in _KNOWN:
                    name, after = _KNOWN[sentence], end
                if end == len(pieces):
                    break
                sentence, end = f"{sentence} {pieces[end]}", end + 1
            if name:
                found.append(name)
            at = after
    return found


@F.pandas_udf(ArrayType(StringType()))
def _sentences(texts: pd.Series) -> pd.Series:
    return pd.Series([known_sentences(t) if t else [] for t in texts], dtype=object)


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, sentences (identifiers in order), licenses (distinct), unmatched."""
    none = F.array().cast("array<string>")
    found = docs.select("doc_id", _sentences(F.when(F.lower("text").rlike(_HINTS), F.col("text"))).alias("sentences"))
    rules = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(f"|{'||'.join(run)}|").alias("run")) for name, run in RULES])
    start = F.struct(F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|")).alias("left"), none.alias("licenses"))
    read = F.aggregate(
        rules,
        start,
        lambda state, rule: F.struct(
            F.replace(state["left"], rule["run"], F.lit(" ")).alias("left"),
            F.when(F.contains(state["left"], rule["run"]), F.array_append(state["licenses"], rule["license"]))
            .otherwise(state["licenses"])
            .alias("licenses"),
        ),
    )
    return found.withColumn("read", read).select(
        "doc_id",
        "sentences",
        F.array_sort(F.array_distinct("read.licenses")).alias("licenses"),
        F.filter(F.split("read.left", "[| ]+"), lambda name: name != "").alias("unmatched"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return find_licenses(read_table(spark, data_dir, "documents"))
