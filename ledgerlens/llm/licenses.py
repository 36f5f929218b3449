"""Finding licences in texts by their sentences.

A licence is recognised by whole sentences, not by single words. Each sentence
of a text is normalised (lower case, words only) and looked up among known licence
sentences. The identifiers found, in the order of the text, are then matched
against rules: a rule names a licence and the sentences that state it, in order.
Other sentences may stand between them.

Each sentence is looked up as a whole, with line breaks as spaces, and line by
line. The first finds licence texts that are wrapped, the second notices on a line
of their own. What both find is put in one order, so a rule may use either. All
work is done by Spark's own functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How notices begin.
NOTICES = (
    "Licensed under", "Released under", "Distributed under", "This project is licensed under",
    "This work is licensed under", "This software is licensed under", "This program is licensed under",
)

#: What notices call each licence.
CALLED = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU AGPL v3", "the AGPL-3.0 License"),
    "Apache-2.0": ("the Apache License, Version 2.0", 'the Apache License, Version 2.0 (the "License")', "the Apache License 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "BSL-1.0": ("the Boost Software License, Version 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "a Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "EPL-2.0": ("the Eclipse Public License 2.0",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2.0", "the GNU GPL v2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU General Public License v3.0", "the GNU GPL v3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the GNU LGPL v2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU LGPL v3"),
    "MIT": ("the MIT License", "the MIT license (MIT)", "MIT"),
    "MPL-1.1": ("the Mozilla Public License, version 1.1",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0"),
    "Unlicense": ("the Unlicense",),
}

#: Titles of whole licence texts, with the version where there is one.
TITLES = {
    "AGPL-3.0": "GNU Affero General Public License Version 3, 19 November 2007",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "Artistic-1.0": 'The "Artistic License"',
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "GFDL-1.2": "GNU Free Documentation License Version 1.2, November 2002",
    "GFDL-1.3": "GNU Free Documentation License Version 1.3, 3 November 2008",
    "GPL-1.0": "GNU General Public License Version 1, February 1989",
    "GPL-2.0": "GNU General Public License Version 2, June 1991",
    "GPL-3.0": "GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.0": "GNU Library General Public License Version 2, June 1991",
    "LGPL-2.1": "GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "GNU Lesser General Public License Version 3, 29 June 2007",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

#: Licences whose file headers tell that one can redistribute and modify the work, with their full name and version.
GNU_TERMS = {
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
}

#: Sentences from within licences and file headers.
PASSAGES = {
    "mit-conditions": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "gpl-free-software": ("This program is free software", "This program is free software: you can redistribute it and/or modify"),
    "gpl-no-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY",
    "mpl1.1-notice": "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "bsd-permission": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-endorsement": tuple(
        f"Neither the name of the {holder} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"
        for holder in ("copyright holder", "University", "author", "organization")
    ),
    "isc-permission": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense-public": "This is free and unencumbered software released into the public domain",
}


def _wordings() -> dict[str, str | tuple[str, ...]]:
    """All known sentences by identifier: ``PASSAGES``, and notices, tags, titles and header terms of each licence."""
    known = dict(PASSAGES)
    for name, called in CALLED.items():
        known[f"{name} notice"] = tuple(f"{notice} {words}" for notice in NOTICES for words in called)
        endings = ("", "-only", "-or-later") if name in GNU_TERMS else ("",)
        known[f"{name} tag"] = tuple(f"SPDX-License-Identifier {name}{ending}" for ending in endings)
    for name, title in TITLES.items():
        known[f"{name} title"] = title
    for name, (title, version) in GNU_TERMS.items():
        terms = f"you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation"
        known[f"{name} terms"] = tuple(
            f"{start}{terms}, {which}"
            for start in ("", "This program is free software, ")
            for which in (f"either version {version} of the License, or (at your option) any later version", f"version {version} of the License", f"version {version}")
        )
    return known


#: Known licence sentences by identifier; an identifier may have several wordings.
SENTENCES = _wordings()

#: A licence and the sentences that state it, in order. A licence may have several rules.
RULES = (
    *((identifier.split(" ")[0], (identifier,)) for identifier in SENTENCES if " " in identifier),
    ("MIT", ("mit-conditions",)),
    ("GPL", ("gpl-free-software", "gpl-no-warranty")),
    ("MPL-1.1", ("mpl1.1-notice",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("BSD", ("bsd-permission", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-permission", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("ISC", ("isc-permission",)),
    ("Unlicense", ("unlicense-public",)),
)

#: What does not belong to a sentence or end it: hints at a licence file, the colon of a licence tag, and
#: the semicolon before the version in GNU headers. The groups hold the words to keep.
ASIDES = (
    r"\(see\b[^()\n]*\)|[-\u2013\u2014]\s+see the \S+ file(?: for (?:more )?details)?"
    r"|(spdx-license-identifier):|(software\s+foundation);(?=[^\p{L}\p{N}]+(?:either )?version)"
)

#: Ends of sentences: a stop before white space or the end of the text, so "2.0" and "v.2" stay whole; a blank line.
SENTENCE_END = r"[.;:!?]+(?=\s|$)|\n\s*\n"


def normalised(sentence: str) -> str:
    """A known sentence as ``_identifiers`` sees it in a text."""
    return " ".join(re.findall(r"[^\W_]+", sentence.lower()))


def inner_stops(sentence: str) -> list[str]:
    """Patterns of the stops within a known sentence, such as the one of "v. 2.0", each after the words before it.

    They match only where all words of the sentence stand in the text.
    """
    gap = r"[^\p{L}\p{N}]+"
    parts = [normalised(part).replace(" ", gap) for part in re.split(SENTENCE_END, sentence)]
    parts = [part for part in parts if part]
    return [
        rf"(?<![\p{{L}}\p{{N}}])({gap.join(parts[:k])})[.;:!?]+(?={gap}{gap.join(parts[k:])}(?![\p{{L}}\p{{N}}]))"
        for k in range(1, len(parts))
    ]


def _identifiers(text: Column, sentences: dict[str, str | tuple[str, ...]]) -> Column:
    """Identifiers of the known sentences in ``text``, in order; a whole sentence comes before its lines.

    A stop inside a known sentence, such as "v. 2.0", does not end it.
    """
    worded = [(name, s) for name, wordings in sentences.items() for s in ([wordings] if isinstance(wordings, str) else wordings)]
    known = {normalised(sentence): name for name, sentence in worded}
    # Map keys are compared one by one, so sentences are filed by length first.
    tables = {n: [F.lit(x) for pair in known.items() if len(pair[0]) == n for x in pair] for n in {len(s) for s in known}}
    by_length = F.create_map(*[x for n, table in tables.items() for x in (F.lit(n), F.create_map(*table))])
    text = F.regexp_replace(F.lower(text), ASIDES, "$1$2 ")
    for stop in [stop for _, sentence in worded for stop in inner_stops(sentence)]:
        text = F.regexp_replace(text, stop, "$1")

    def identifier(part: Column) -> Column:
        words = F.trim(F.regexp_replace(part, r"[^\p{L}\p{N}]+", " "))
        return F.transform(F.array(words), lambda w: F.element_at(F.element_at(by_length, F.length(w)), w))[0]

    found = F.transform(F.split(text, SENTENCE_END), lambda s: F.struct(
        identifier(s).alias("whole"), F.array_compact(F.transform(F.split(s, "\n"), identifier)).alias("lines")
    ))
    # A sentence on a line of its own is found both ways and counts once.
    return F.array_compact(F.flatten(F.transform(found, lambda s: F.when(s["whole"].isNull(), s["lines"]).otherwise(
        F.concat(F.array(s["whole"]), F.array_remove(s["lines"], s["whole"]))
    ))))


def find_licenses(
    docs: DataFrame,
    text_col: str = "text",
    sentences: dict[str, str | tuple[str, ...]] = SENTENCES,
    rules: tuple[tuple[str, tuple[str, ...]], ...] = RULES,
) -> DataFrame:
    """``docs`` with ``licenses`` (names, sorted, none twice) and ``license_sentences`` (identifiers found).

    Null and empty texts have empty arrays, as have texts without a known
    sentence. A sentence that occurs more than once is listed once. A general name such as
    "GPL" gives way to a more exact one ("GPL-3.0", "AGPL-3.0"). Columns of the
    input that bear a name of the output are replaced.
    """
    kept = [c for c in docs.columns if c.lower() not in ("licenses", "license_sentences")]
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        *[F.col(f"`{c}`") for c in kept],
        _identifiers(text, sentences).alias("__found"),
    )
    sequence = F.concat(F.lit(","), F.array_join("__found", ",,"), F.lit(","))
    stated = F.array(*[
        F.when(F.regexp_like(sequence, F.lit(".*".join(f",{re.escape(i)}," for i in order))), F.lit(name))
        for name, order in rules
    ])
    names = F.array_distinct(F.array_compact(stated))
    exact = F.filter(names, lambda name: ~F.exists(names, lambda other: other.contains(F.concat(name, F.lit("-")))))
    none = F.array().cast("array<string>")
    return found.select(
        *[F.col(f"`{c}`") for c in kept],
        F.when(F.size("__found") > 0, F.sort_array(exact)).otherwise(none).alias("licenses"),
        F.array_distinct("__found").alias("license_sentences"),
    )
