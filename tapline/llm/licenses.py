"""Licences of files: notices compared with templates, else the nearest directory's licence.

Sentences that speak of licences, and whole licence files, become sparse TF-IDF
vectors; the template with the highest cosine names the licence.  Sentences are
compared with notices, file headers and SPDX lines, whole licence files with
full licence texts too.  A file without
a notice takes the licence of the nearest directory above it that has a licence
file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, Window, functions as F

#: Usual notices by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "AGPL-3.0": ["This work is licensed under the GNU Affero General Public License, version 3."],
    "MPL-2.0": ["This work is subject to the terms of the Mozilla Public License, version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

_GNU_HEADERS = [
    "{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.",
    "{0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1} version {2} as published by the Free Software Foundation.",
]
_GNU = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
#: Sentences of the usual file headers.
HEADERS = {licence: [header.format("This program", *name) for header in _GNU_HEADERS] for licence, name in _GNU.items()} | {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "MIT": ["This source code is licensed under the MIT license found in the LICENSE file in the root directory of this source tree."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

#: Kinds of Creative Commons licences whose texts differ from the plain one's in little but the title.
_CC_KINDS = {
    "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives", "NC-SA": "NonCommercial-ShareAlike", "NC-ND": "NonCommercial-NoDerivatives",
}

#: Marks of comments at the start and end of lines, and line breaks within a paragraph.
_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|;+|--+|%+|<!--)?[ \t]*|[ \t]*(?:\*+/|-->)?[ \t\r]*$"
_WRAP = r"(?<!\n)\n(?!\n)"

#: What makes a sentence worth comparing, and names of licence files.
SPEAKS_OF_LICENCES = r"(?i)licen[cs]|\bcc[ -]by\b"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def full_texts() -> dict[str, str]:
    """Full licence texts by SPDX identifier."""
    texts = {file.stem: file.read_text(encoding="utf-8") for file in (Path(__file__).parent / "licence_texts").glob("*.txt")}
    texts["AGPL-3.0"] = texts["GPL-3.0"].replace("General Public License", "Affero General Public License").replace("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC")
    for kind, title in _CC_KINDS.items():
        texts[f"CC-BY-{kind}-4.0"] = texts["CC-BY-4.0"].replace("Attribution 4.0", f"Attribution-{title} 4.0")
    return texts


def usual_templates() -> dict[str, list[str]]:
    """Notices, file headers and SPDX lines by SPDX identifier."""
    found = {}
    for licence in sorted({*TEMPLATES, *full_texts()}):
        forms = [licence, f"{licence}-only", f"{licence}-or-later"] if "GPL" in licence else [licence]
        found[licence] = [*TEMPLATES.get(licence, []), *HEADERS.get(licence, []), *(f"SPDX-License-Identifier: {form}" for form in forms)]
    return found


def _terms(text: Column) -> Column:
    """Lower-case terms; version numbers and names with hyphens stay whole."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _weighted(terms: DataFrame, weights: DataFrame, rarest: Column, key: list[str]) -> DataFrame:
    """``key``, ``term`` and the TF-IDF ``weight`` over the vector's length; ``key`` holds ``whole``."""
    counted = terms.groupBy(*key, "term").agg(F.count("*").alias("tf")).join(F.broadcast(weights), ["whole", "term"], "left")
    weighted = counted.select(*key, "term", (F.col("tf") * F.coalesce("idf", rarest)).alias("weight"))
    length = F.sqrt(F.sum(F.col("weight") * F.col("weight")).over(Window.partitionBy(*key)))
    return weighted.select(*key, "term", (F.col("weight") / length).alias("weight"))


def own_licences(files: DataFrame, templates: dict[str, list[str]], texts: dict[str, str], least_cosine: float) -> DataFrame:
    """Files with a notice of their own: ``path``, ``licence`` and ``cosine`` of the best match."""
    notices = [(licence, text) for licence, several in templates.items() for text in several]
    compared = {False: notices, True: notices + list(texts.items())}  # by whether a whole file is compared
    rows = [(whole, licence, n, text) for whole, known in compared.items() for n, (licence, text) in enumerate(known)]
    known = files.sparkSession.createDataFrame(rows, "whole boolean, licence string, notice int, text string")
    template_terms = known.select("whole", "licence", "notice", F.explode(_terms(F.col("text"))).alias("term"))
    most = F.when(F.col("whole"), float(len(compared[True]))).otherwise(float(len(notices)))
    idf = template_terms.groupBy("whole", "term").agg(F.count_distinct("notice").alias("n")).select("whole", "term", (1 - F.log(F.col("n") / most)).alias("idf"))  # as few terms as the templates have
    rarest = F.lit(1.0) + F.log(most)
    vectors = _weighted(template_terms, idf, rarest, ["whole", "licence", "notice"]).withColumnRenamed("weight", "template_weight")

    sentences = lambda text: F.filter(F.split(text, r"\n|(?<=[.!?;])\s+(?=\p{Lu})"), lambda s: s.rlike(SPEAKS_OF_LICENCES))
    unwrapped = F.regexp_replace(F.regexp_replace("text", _MARKS, ""), _WRAP, " ")
    part = lambda whole: lambda content: F.struct(F.lit(whole).alias("whole"), content.alias("content"))
    parts = F.transform(F.array_distinct(F.concat(sentences(F.col("text")), sentences(unwrapped))), part(False))
    licence_file = F.col("path").rlike(LICENCE_FILE)
    parts = F.when(licence_file, F.concat(parts, F.array(part(True)(F.col("text"))))).otherwise(parts)
    spoken = files.filter(F.col("text").rlike(SPEAKS_OF_LICENCES) | licence_file)  # some licences never name themselves one
    # A part goes by its content: rows that share a path each bring their own.
    terms = spoken.select("path", F.explode(parts).alias("of")).select("path", F.xxhash64("of.content").alias("part"), "of.whole", F.explode(_terms(F.col("of.content"))).alias("term"))
    return (
        _weighted(terms, idf, rarest, ["path", "part", "whole"])
        .join(F.broadcast(vectors), ["whole", "term"])
        .groupBy("path", "part", "licence", "notice")
        .agg(F.sum(F.col("weight") * F.col("template_weight")).alias("cosine"))
        .filter(F.col("cosine") >= least_cosine)
        .groupBy("path")
        .agg(F.min(F.struct((-F.round("cosine", 9)).alias("distance"), "licence")).alias("best"))
        .select("path", "best.licence", (-F.col("best.distance")).alias("cosine"))
    )


def scan_licences(files: DataFrame, templates: dict[str, list[str]] | None = None, least_cosine: float = 0.8, texts: dict[str, str] | None = None) -> DataFrame:
    """One row per distinct ``path``: ``licence``, ``cosine`` of its own notice, and the directory it was ``inherited_from``.

    ``files`` has ``path`` (parts divided by ``/``) and ``text``.  ``templates``
    are notices and ``texts`` full licences, both by licence name.  Equal cosines
    go to the licence first in the alphabet.  Several licence files in a
    directory count by the same order.  A file whose notice matches nothing, or
    without text, inherits; without a licence file above it, its licence is null.
    Rows without a path are left out; rows that share one are one file.
    """
    files = files.select(F.col("path").cast("string"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).filter("path is not null")
    own = own_licences(files, templates or usual_templates(), full_texts() if texts is None else texts, least_cosine)
    paths = files.select("path").distinct().join(own, "path", "left")
    directory = lambda path: F.regexp_extract(path, r"^(.*)/[^/]*$", 1)
    covered = own.filter(F.col("path").rlike(LICENCE_FILE)).groupBy(directory(F.col("path")).alias("directory")).agg(F.min("licence").alias("from_above"))
    parts = F.split(directory(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))
    inherited = (
        paths.filter("licence is null")
        .select("path", F.explode(F.array_distinct(above)).alias("directory"))
        .join(covered, "directory")
        .groupBy("path")
        .agg(F.max_by(F.struct("directory", "from_above"), F.length("directory")).alias("nearest"))
    )
    return paths.join(inherited, "path", "left").select("path", F.coalesce("licence", "nearest.from_above").alias("licence"), "cosine", F.col("nearest.directory").alias("inherited_from"))
