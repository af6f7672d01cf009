"""Recognise licences in documents by their sentences.

Known licence sentences are looked for in the normalised text, so line breaks, comment marks and
punctuation within them don't matter; a licence is named where the identifiers found follow each other as
one of its rules says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences, normalised: identifier and text.
SENTENCES = {
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-may-not-use": "you may not use this file except in compliance with the license",
    "apache-obtain": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-free-software": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl2-free-software": "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-no-warranty": "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose",
    "mit-notice": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-endorse": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "lgpl2-free-software": "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "isc-older-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "zlib-warranty": "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software",
    "unlicense-dedication": "this is free and unencumbered software released into the public domain",
    "epl-notice": "made available under the terms of the eclipse public license 2 0",
    "mit-title": "mit license copyright c",
    "isc-title": "isc license copyright c",
    "apache-title": "apache license version 2 0 january 2004",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "lgpl2-title": "gnu lesser general public license version 2 1 february 1999",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "boost-title": "boost software license version 1 0 august 17th 2003",
    "mpl-title": "mozilla public license version 2 0 1 definitions",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
}

# Licences by the sentences that follow each other in them, the longest rule of a licence first.
RULES = [
    ("Apache-2.0", ["apache-notice", "apache-may-not-use", "apache-obtain"]),
    ("Apache-2.0", ["apache-notice"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free-software", "gpl-no-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-free-software", "gpl-no-warranty"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("MPL-2.0", ["mpl-title"]),
    ("LGPL-2.1-or-later", ["lgpl2-free-software"]),
    ("ISC", ["isc-older-grant"]),
    ("Zlib", ["zlib-warranty"]),
    ("Unlicense", ["unlicense-dedication"]),
    ("EPL-2.0", ["epl-notice"]),
    ("MIT", ["mit-title"]),
    ("ISC", ["isc-title"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-3.0", ["gpl3-title"]),
    ("GPL-2.0", ["gpl2-title"]),
    ("LGPL-3.0", ["lgpl3-title"]),
    ("LGPL-2.1", ["lgpl2-title"]),
    ("AGPL-3.0", ["agpl3-title"]),
    ("BSL-1.0", ["boost-title"]),
]

# Names that a file can state in an SPDX tag, besides those of the rules.
OTHER_NAMES = [
    "AGPL-3.0-only", "AGPL-3.0-or-later", "Artistic-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "MIT-0", "0BSD",
]
for _name in sorted({name for name, _ in RULES} | set(OTHER_NAMES), key=len, reverse=True):  # a name comes before those that it begins with
    SENTENCES[f"spdx-{_name}"] = "spdx license identifier " + _name.lower().replace("-", " ").replace(".", " ")
    RULES.append((_name, [f"spdx-{_name}"]))

TELLING = "(?i)licen|permission|redistribut|warrant|free software|copyright|unencumbered"  # in every known sentence
KNOWN = rf"\b(?:{'|'.join(SENTENCES.values())})\b"


def normalised(text: Column) -> Column:
    """Lower case, with one blank for everything but ASCII letters and digits."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, licenses (sorted names) and sentences (identifiers in order).

    A rule matches where its sentences follow each other, other text in between left aside.  The two-clause
    BSD licence isn't named where the three-clause one is found in its place.  A document without a
    known sentence, a null text included, has empty lists.
    """
    known = F.create_map(*[F.lit(x) for name, text in SENTENCES.items() for x in (text, name)])
    sentences = F.transform(F.regexp_extract_all(normalised(F.col("text")), F.lit(KNOWN), F.lit(0)), lambda s: known[s])
    found = F.when(F.col("text").rlike(TELLING), sentences)
    line = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    pattern = lambda rule: " " + "  ".join(rule) + " "
    longer = pattern(dict(RULES)["BSD-3-Clause"])
    names = F.array(*[
        F.when((F.replace(line, F.lit(longer), F.lit("")) if name == "BSD-2-Clause" else line).contains(pattern(rule)), name) for name, rule in RULES
    ])
    return (
        documents.select("doc_id", F.coalesce(found, F.array().cast("array<string>")).alias("sentences"))
        .select("doc_id", F.array_sort(F.array_distinct(F.array_compact(names))).alias("licenses"), "sentences")
    )
