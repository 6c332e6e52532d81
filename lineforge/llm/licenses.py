"""Finding licence texts and notices in documents by their sentences.

Sentences are normalised and looked up among known licence sentences. The identifiers found in a
text, in order, are matched against rules: a rule is a run of identifiers that stands for a licence.
Everything is a column expression, so a scan is one pass without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lineforge.llm.components import unused_name
from lineforge.sources.tables import read_table

#: Known licence sentences by identifier, in lower case with single spaces between words and numbers.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice-kept": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-2-grant": "licensed under the apache license version 2 0 the license",
    "bsd-author": "the name of the author may not be used to endorse or promote products derived from this software without specific prior written permission",
    "isc-and-grant": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "apache-2-asf-grant": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-2-use": "you may not use this file except in compliance with the license",
    "gpl-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "gpl-3-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "gpl-3-version": "either version 3 of the license or at your option any later version",
    "gpl-2-grant": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    "gpl-2-version": "either version 2 of the license or at your option any later version",
    "gpl-2-only-grant": "you can redistribute it and or modify it under the terms of the gnu general public license version 2 as published by the free software foundation",
    "lgpl-grant": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation",
    "lgpl-3-grant": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "lgpl-2-1-grant": "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    "lgpl-2-1-version": "either version 2 1 of the license or at your option any later version",
    "agpl-grant": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation",
    "agpl-3-grant": "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    "cc0-dedication": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "mpl-2-grant": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "all-rights": "all rights reserved",
}

#: Wordings that differ between texts, and how they stand in ``SENTENCES``. A holder's name may end in a mark, as
#: in "Inc.", and so be cut off.
ALIKE = {
    r"^(?:neither the names? .*)?nor the names? of (?:[a-z]+ )?contributors": "nor the names of its contributors",
    r"^to the extent possible under law .* (?:has|have) (?:waived|dedicated) all copyright and related (?:and|or) neighboring rights to .*$": "to the extent possible under law the author s have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide",
}

#: How short notices name a licence, as patterns over normalised words; "license" may follow.
NAMES = {
    "MIT": r"(?:expat |x11 )?mit",
    "ISC": r"isc",
    "BSD-3-Clause": r"(?:bsd 3 clause(?: new or revised)?|(?:3 clause|new|revised|modified) bsd)",
    "BSD-2-Clause": r"(?:bsd 2 clause(?: simplified)?|(?:2 clause|simplified) bsd)",
    "Apache-2.0": r"apache(?: software)?(?: license)? (?:version |v ?)?2(?: 0)?",
    "GPL-3.0": r"(?:gnu )?(?:general public license|gpl)(?: gpl)? ?(?:version |v ?)?3(?: 0)?",
    "GPL-2.0": r"(?:gnu )?(?:general public license|gpl)(?: gpl)? ?(?:version |v ?)?2(?: 0)?",
    "LGPL-2.1": r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)(?: lgpl)? ?(?:version |v ?)?2 1",
    "LGPL-3.0": r"(?:gnu )?(?:lesser general public license|lgpl)(?: lgpl)? ?(?:version |v ?)?3(?: 0)?",
    "AGPL-3.0": r"(?:gnu )?(?:affero general public license|agpl)(?: agpl)? ?(?:version |v ?)?3(?: 0)?",
    "CC0-1.0": r"(?:creative commons (?:cc0|zero)|cc0)(?: (?:version |v ?)?1(?: 0)?)?(?: universal)?(?: public domain dedication)?",
    "Unlicense": r"unlicense",
    "MPL-2.0": r"(?:mozilla public license|mpl)(?: mpl)? ?(?:version |v ?)?2(?: 0)?",
    "CC-BY-NC-4.0": r"(?:creative commons attribution non ?commercial|cc by nc) (?:version |v ?)?4(?: 0)?(?: international)?(?: public)?",
    "CC-BY-4.0": r"(?:creative commons attribution|cc by) (?:version |v ?)?4(?: 0)?(?: international)?(?: public)?",
    "CC-BY-SA-4.0": r"(?:creative commons attribution share ?alike|cc by sa) (?:version |v ?)?4(?: 0)?(?: international)?(?: public)?",
}
#: What stands before and after the name: "This project is licensed under the ... - see the LICENSE file for details".
BEFORE_NAME = r"^(?:(?:this|the|all|our) (?:[\p{L}\p{N}]+ ){1,4}?(?:is|are) |it is )?(?:released|licensed|distributed|published|provided|(?:made )?available) under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
AFTER_NAME = r"(?: licen[cs]e)?(?: or (?:at your option )?(?:any )?later(?: version)?)?(?: (?:see|https?) .*)?$"
SPDX = r"SPDX-License-Identifier:[ \t]*([^\r\n]*)"

#: Licences by the sentence runs that state them, besides short notices and SPDX lines. Other sentences may stand between those of a run.
RULES = {
    "MIT": (("mit-grant", "mit-notice-kept"),),
    "ISC": (("isc-grant",), ("isc-and-grant",)),
    "BSD-3-Clause": (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), ("bsd-grant", "bsd-source", "bsd-binary", "bsd-author")),
    "BSD-2-Clause": (("bsd-grant", "bsd-source", "bsd-binary"),),
    "Apache-2.0": (("apache-2-grant", "apache-2-use"), ("apache-2-asf-grant", "apache-2-use")),
    "GPL-3.0": (("gpl-3-grant",), ("gpl-grant", "gpl-3-version")),
    "GPL-2.0": (("gpl-2-grant",), ("gpl-grant", "gpl-2-version"), ("gpl-2-only-grant",)),
    "LGPL-2.1": (("lgpl-2-1-grant",), ("lgpl-grant", "lgpl-2-1-version")),
    "LGPL-3.0": (("lgpl-3-grant",), ("lgpl-grant", "gpl-3-version")),
    "AGPL-3.0": (("agpl-3-grant",), ("agpl-grant", "gpl-3-version")),
    "CC0-1.0": (("cc0-dedication",),),
    "Unlicense": (("unlicense",),),
    "MPL-2.0": (("mpl-2-grant",),),
    "CC-BY-NC-4.0": (),
    "CC-BY-4.0": (),
    "CC-BY-SA-4.0": (),
    "all-rights-reserved": (("all-rights",),),
}
#: A licence on the left is part of the one on the right and isn't reported with it.
PART_OF = {"BSD-2-Clause": "BSD-3-Clause"}
#: Stands in the headers of many licences, and is reported only without any.
RESERVED = "all-rights-reserved"

#: Sentences end at . ; : ! ? before white space, but not after "v." for version, and at a
#: line that is empty or has only comment marks. A notice's first words also begin a sentence on a new line.
MARK_END = r"(?<=[.;:!?])(?<!\b[vV]\.)[\"')]*\s+"
SENTENCE_END = MARK_END + r"|\n[\s/#*-]*\n|\n(?=[\s/#*-]*(?:Permission|Redistribution|Licensed|This) )"
#: A notice often is a line of its own next to lines without an end mark.
LINE_END = MARK_END + r"|\n"
LIST_MARK = r"^ ?(\d{1,2}|[a-z]) (?=redistributions|neither)"


def known_sentences(text: Column, boundary: str) -> Column:
    """Identifiers of the known sentences of ``text`` in order, as an array."""
    known = F.create_map(*[F.lit(x) for name, sentence in SENTENCES.items() for x in (sentence, name)])
    shortest, longest = len("licensed under mit"), 2 * max(map(len, SENTENCES.values()))

    def identify(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
        named = [F.when(words.rlike(BEFORE_NAME + pattern + AFTER_NAME), F.lit(f"{name.lower()}-named")) for name, pattern in NAMES.items()]
        alike = reduce(lambda c, item: F.regexp_replace(c, *item), ALIKE.items(), F.regexp_replace(words, LIST_MARK, ""))
        return F.coalesce(F.try_element_at(known, alike), F.when(words.contains(" under "), F.coalesce(*named)))

    sized = F.filter(F.split(text, boundary), lambda s: F.length(s).between(shortest, longest) & s.rlike(r"(?i)licen|copyright|permi|redistribut|reserved|endorse|public domain|(?:released|distributed|published|provided|available)\W+under"))
    return F.filter(F.transform(sized, identify), lambda name: name.isNotNull())


def spdx_lines(text: Column) -> Column:
    """Identifiers of the licences that the SPDX lines of ``text`` name, as an array."""
    parts = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)), lambda line: F.split(F.lower(line), "[^a-z0-9.+-]+")))
    names = F.transform(parts, lambda part: F.concat(F.regexp_replace(part, r"(?:-only|-or-later|\+)?\.?$", ""), F.lit("-spdx")))
    return F.filter(names, lambda name: name.isin([f"{known.lower()}-spdx" for known in NAMES]))


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``, the sorted licences that a text states, and ``license_sentences``, what was recognised.

    A null or empty text, or one without a known sentence, has empty arrays. Columns of these names
    are replaced. Repeated statements count once.
    """
    keep = df.drop("licenses", "license_sentences")
    by_line = unused_name(df, "by_line")
    found = keep.withColumns({"license_sentences": F.coalesce(known_sentences(F.col(text), SENTENCE_END), F.array().cast("array<string>")), by_line: F.coalesce(F.concat(known_sentences(F.col(text), LINE_END), spdx_lines(F.col(text))), F.array().cast("array<string>"))})

    def states(run: tuple[str, ...]) -> Column:
        wanted = f" {' '.join(run)} "
        return reduce(Column.__or__, [F.concat(F.lit(" "), F.array_join(c, " "), F.lit(" ")).contains(wanted) for c in ("license_sentences", by_line)])

    short = {name: ((f"{name.lower()}-named",), (f"{name.lower()}-spdx",)) for name in NAMES}
    stated = {name: reduce(Column.__or__, map(states, runs + short.get(name, ()))) for name, runs in RULES.items()}
    stated |= {part: stated[part] & ~stated[whole] for part, whole in PART_OF.items()}
    named = [F.when(stated[name], F.lit(name)) for name in sorted(RULES) if name != RESERVED]
    sentences = F.array_distinct(F.concat("license_sentences", by_line))
    none = F.array().cast("array<string>")
    licenses = F.when(F.size(sentences) > 0, F.array_compact(F.array(*named))).otherwise(none)
    licenses = F.when((F.size(licenses) == 0) & stated[RESERVED], F.array(F.lit(RESERVED))).otherwise(licenses)
    return found.withColumns({"licenses": licenses, "license_sentences": sentences}).drop(by_line)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).select("doc_id", "licenses", "license_sentences")
