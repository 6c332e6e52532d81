"""Fingerprints, languages, licences and language-model scores on small made-up texts."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import textwrap
from collections import Counter

import pytest

from lineforge.llm import fingerprints, language, licenses, lm_scores
from tests.llm.samples import EMPTY, SCHEMA, texts, words


def test_edited_texts_follow_the_order_of_ids(spark):
    rows = sorted(texts())
    found = {r.doc_id: r for r in fingerprints.edit_likeness(spark.createDataFrame(rows[::-1], SCHEMA)).collect()}
    assert len(found) == len(rows)
    plain = [text or "" for _, text in rows]
    for k, (doc_id, _) in enumerate(rows):
        text, after = plain[k], plain[(k + 1) % len(rows)]
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        assert found[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[doc_id].near_next <= 1
        if text == after:
            assert found[doc_id].near_next == 1
    assert fingerprints.edit_likeness(spark.createDataFrame(EMPTY, SCHEMA)).count() == 0


def test_held_out_languages(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    model = language.fit(docs.where(~language.held_out()))
    judged = language.identify(docs.where(language.held_out()), model).where("lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in judged) >= 0.97 * len(judged)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_unlearned_languages_are_rejected(spark, size):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], size, "documents.parquet"))
    model = language.fit(docs.where(~language.held_out()))
    # Made up for this test; the last one is random bytes in base64.
    unlearned = [
        "Tämä on tavallinen suomenkielinen lause, jossa kerrotaan säästä ja ihmisten arjesta kaupungissa.",
        "Bugün hava çok güzel olduğu için arkadaşlarımla birlikte parkta uzun bir yürüyüş yaptık.",
        base64.b64encode(random.Random(5).randbytes(300)).decode(),
    ]
    assert [r.rejected for r in language.identify(spark.createDataFrame(list(enumerate(unlearned)), SCHEMA), model).collect()] == [True] * 3
    judged = language.identify(docs.where(language.held_out()).where("lang is not null"), model).selectExpr("rejected", "octet_length(text) < 64 short").collect()
    for short in (True, False):
        own = [r.rejected for r in judged if r.short == short]
        assert sum(own) <= 0.01 * len(own)


def test_languages_of_odd_texts(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "12 ... 34"), (4, "wort")], SCHEMA)
    untrained = language.fit(df.selectExpr("text", "cast(null as string) lang"))
    assert [(r.lang_pred, r.score, r.rejected) for r in language.identify(df, untrained).orderBy("doc_id").collect()] == [("und", 0, True)] * 3 + [("und", 0, False)]


def test_licence_texts_and_notices(spark):
    mit = "# " + licenses.SENTENCES["mit-grant"].replace("conditions", "conditions:").replace(" this", "\n# this") + "\n\nThe above copyright notice and this permission notice shall be\nincluded in all copies or substantial portions of the Software."
    rows = [(1, mit), (2, "Prose without an end\nReleased under the MIT License."), (3, "Licensed under the Apache License, Version 2.0."), (4, "The MIT licence is short."), (5, None), (6, "")]
    found = {r.doc_id: r.licenses for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: ["Apache-2.0"], 4: [], 5: [], 6: []}


#: The official wordings of licence grants and notices.
OFFICIAL = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.""",
    "GPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "GPL-2.0": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.""",
    "LGPL-2.1": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Lesser General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "AGPL-3.0": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all
copyright and related and neighboring rights to this software to the
public domain worldwide. This software is distributed without any warranty.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-NC-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "all-rights-reserved": "All rights reserved.",
}
OFFICIAL["BSD-3-Clause"] = OFFICIAL["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."""


def licenses_of(spark, found: list[str]) -> list[list[str]]:
    return [r.licenses for r in licenses.scan(spark.createDataFrame(list(enumerate(found)), SCHEMA)).orderBy("doc_id").collect()]


def test_every_official_wording(spark):
    assert set(OFFICIAL) == set(licenses.RULES)
    assert dict(zip(OFFICIAL, licenses_of(spark, list(OFFICIAL.values())))) == {name: [name] for name in OFFICIAL}


def test_wrapped_notices_in_comments(spark):
    found = []
    for name in ("MIT", "BSD-3-Clause"):
        for mark in ("//", "#", " *", "--"):
            for gap in ("\n\n", "\n"):
                lines = f"Copyright (c) 2015 Foo Authors{gap}{OFFICIAL[name]}".split("\n")
                found.append("\n".join(f"{mark} {part}".rstrip() for line in lines for part in textwrap.wrap(line, 70) or [""]))
    assert licenses_of(spark, found) == [["MIT"]] * 8 + [["BSD-3-Clause"]] * 8


def test_headers_as_projects_write_them(spark):
    owned = "Copyright 2010 {0} All rights reserved.\n\n" + OFFICIAL["BSD-3-Clause"].replace("the copyright holder", "{0}")
    found = {
        owned.format("Google Inc."): ["BSD-3-Clause"],
        owned.format("the University of Somewhere").replace("names of its", "names of"): ["BSD-3-Clause"],
        OFFICIAL["BSD-2-Clause"] + "\n3. The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.": ["BSD-3-Clause"],
        """# Licensed to the Apache Software Foundation (ASF) under one or more
# contributor license agreements.  See the NOTICE file distributed with
# this work for additional information regarding copyright ownership.
# The ASF licenses this file to You under the Apache License, Version 2.0
# (the "License"); you may not use this file except in compliance with
# the License.  You may obtain a copy of the License at""": ["Apache-2.0"],
        """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License version 2 as published by the Free Software Foundation.""": ["GPL-2.0"],
        OFFICIAL["ISC"].replace("and/or distribute", "and distribute"): ["ISC"],
        "To the extent possible under law, Jane Doe has waived all copyright and related or neighboring rights to Some Work.": ["CC0-1.0"],
        "Copyright 2010 Someone. All rights reserved.": ["all-rights-reserved"],
    }
    assert licenses_of(spark, list(found)) == list(found.values())


def test_short_notices_and_spdx_lines(spark):
    names = {
        "MIT": "MIT License", "ISC": "ISC license", "BSD-3-Clause": "BSD 3-Clause License", "BSD-2-Clause": "2-clause BSD license",
        "Apache-2.0": "Apache License 2.0", "GPL-3.0": "GNU General Public License v3.0", "GPL-2.0": "GPLv2", "MPL-2.0": "Mozilla Public License, v. 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0", "CC-BY-4.0": "CC BY 4.0 license", "CC-BY-SA-4.0": "CC BY-SA 4.0",
        "LGPL-2.1": "GNU Lesser General Public License v2.1", "LGPL-3.0": "LGPLv3", "AGPL-3.0": "GNU AGPL v3", "CC0-1.0": "CC0 1.0 Universal", "Unlicense": "Unlicense",
    }
    assert set(names) == set(licenses.RULES) - {"all-rights-reserved"}
    forms = ["This project is licensed under the {} - see the LICENSE file for details.", "Prose\nReleased under the {}", "This work is licensed under the terms of the {}."]
    for form in forms:
        assert licenses_of(spark, [form.format(name) for name in names.values()]) == [[key] for key in names]
    assert licenses_of(spark, [f"// SPDX-License-Identifier: {key}\n// Code" for key in names]) == [[key] for key in names]
    others = ["/* SPDX-License-Identifier: GPL-2.0-only WITH Linux-syscall-note */", "# SPDX-License-Identifier: (MIT OR Apache-2.0)", "This project is not licensed under the MIT License."]
    assert licenses_of(spark, others) == [["GPL-2.0"], ["Apache-2.0", "MIT"], []]


def test_scores_leave_the_own_document_out(spark):
    rows = texts()
    found = {r.doc_id: r for r in lm_scores.score_documents(spark.createDataFrame(rows, SCHEMA), block_bytes=20_000).collect()}
    split = {doc_id: words(text) for doc_id, text in rows}
    runs = lambda own: Counter(own[k : k + n] for n in (1, 2, 3) for k in range(len(own) - n + 1))
    split = {doc_id: tuple(own) for doc_id, own in split.items()}
    every, total = sum((runs(own) for own in split.values()), Counter()), sum(map(len, split.values()))
    for doc_id, own in split.items():
        mine, score = runs(own), 0.0
        seen = lambda run: every[run] - mine[run]
        for k in range(len(own)):
            share = max(seen(own[k : k + 1]), 0.5) / max(total - len(own), 1)
            for n in range(2, min(k + 1, 3) + 1):
                run = own[k - n + 1 : k + 1]
                share = seen(run) / seen(run[:-1]) if seen(run) else 0.4 * share
            score += math.log(share)
        assert found[doc_id].n_words == len(own)
        assert math.isclose(found[doc_id].log_score, score, rel_tol=1e-9, abs_tol=1e-9)
    assert lm_scores.score_documents(spark.createDataFrame(EMPTY, SCHEMA)).count() == 0
