"""Licences of files: notices compared with templates, and inheritance by directory.

Notices are found around cue words, as many words as each template has, so line
ends and the rest of a sentence don't matter.  A licence file is first compared
whole with the texts of licences.  Notices, texts and templates are sparse
TF-IDF vectors, and the template with the largest cosine names the licence.  Files without a notice take the licence of
the nearest directory above them that has a licence file.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.session import new_workspace

#: Customary notices and the SPDX names of their licences.
TEMPLATES = (
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause Simplified License"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause New or Revised License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("ISC", "Released under the ISC License"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    *(
        (f"{short}-{version}", f"GNU {name} as published by the Free Software Foundation, either version {version_said} of the License")
        for short, name, version, version_said in (
            ("AGPL", "Affero General Public License", "3.0", "3"),
            ("GPL", "General Public License", "2.0", "2"),
            ("GPL", "General Public License", "3.0", "3"),
            ("LGPL", "Lesser General Public License", "2.1", "2.1"),
            ("LGPL", "Lesser General Public License", "3.0", "3"),
        )
    ),
)
#: Whole licences, in files named by their SPDX names.
TEXTS = Path(__file__).with_name("license_texts")

CUE = r"(?i)licen[cs]ed?|copyright|permission|public domain|spdx"
#: The same among single words.
CUE_WORD = r"licen[cs]|copyright|permission|domain|spdx"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([.-][^/]*)?$"
#: Words, and numbers with their decimals.
TERM = r"[a-z]+|[0-9]+(?:\.[0-9]+)*"


def license_texts() -> list[tuple[str, str]]:
    """Names and texts of whole licences."""
    texts = {path.stem: path.read_text("utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    # The Affero licence is the GNU GPL under its own name, but for one section.
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU General", "GNU Affero General", texts["GPL-3.0"])
    return sorted(texts.items())


def notice_templates() -> list[tuple[str, str]]:
    """Customary notices, and the SPDX line of every licence."""
    names = sorted({name for name, _ in TEMPLATES} | {name for name, _ in license_texts()})
    return [*TEMPLATES, *((name, f"SPDX-License-Identifier: {name}") for name in names)]


def _template_vectors(templates: Sequence[tuple[str, str]], common: float) -> tuple[dict[str, float], float, list[dict]]:
    """Inverse document frequencies over the templates, that of an unknown term, and unit vectors.

    ``common`` is the weight of a term that all templates have.
    """
    texts = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    found = Counter(term for text in texts for term in text)
    idf = {term: common + math.log((1 + len(texts)) / (1 + n)) for term, n in found.items()}
    vectors = []
    for (name, _), text in zip(templates, texts):
        length = math.sqrt(sum((n * idf[term]) ** 2 for term, n in text.items()))
        vectors.append({"license": name, "weights": {term: n * idf[term] / length for term, n in text.items()}})
    return idf, common + math.log(1 + len(texts)), vectors


def terms_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"({TERM})"), F.lit(1))


def notice_windows(terms: Column, templates: Sequence[tuple[str, str]]) -> Column:
    """The words around every cue, cut like each template around its own cues."""
    shapes = set()
    for _, text in templates:
        words = re.findall(TERM, text.lower())
        shapes |= {(i, len(words)) for i, word in enumerate(words) if re.search(CUE_WORD, word)}
    cuts = F.array(*(F.struct(F.lit(i).alias("before"), F.lit(n).alias("size")) for i, n in sorted(shapes)))
    cues = F.filter(F.transform(terms, lambda x, i: F.when(F.rlike(x, F.lit(CUE_WORD)), i)), lambda i: i.isNotNull())

    def around(i: Column) -> Column:
        return F.transform(
            cuts, lambda c: F.array_join(F.slice(terms, F.greatest(i - c["before"], F.lit(0)) + 1, c["size"]), " ")
        )

    # Repeats are found by hash among strings, but by comparing all pairs among arrays.
    return F.transform(F.array_distinct(F.flatten(F.transform(cues, around))), lambda notice: F.split(notice, " "))


def best_license(notices: Column, templates: Sequence[tuple[str, str]], common: float = 1.0) -> Column:
    """The best match of an array of notices, each an array of terms: a struct of ``score`` and ``license``."""
    idf, unknown, vectors = _template_vectors(templates, common)
    known = F.from_json(F.lit(json.dumps(idf)), "map<string,double>")
    templates = F.from_json(F.lit(json.dumps(vectors)), "array<struct<license:string,weights:map<string,double>>>")

    def entries(terms: Column) -> Column:
        """The notice's terms that templates have, with their weights, and its length."""
        own = F.transform(
            F.array_intersect(F.map_keys(known), terms),
            lambda t: F.struct(t.alias("term"), (F.size(F.filter(terms, lambda x: x == t)) * known[t]).alias("weight")),
        )
        others = F.size(F.filter(terms, lambda x: ~F.map_contains_key(known, x)))
        return F.struct(own.alias("own"), (others * F.lit(unknown * unknown)).alias("others"))

    def total(items: Column, value) -> Column:
        return F.aggregate(items, F.lit(0.0), lambda acc, x: acc + value(x))

    def closest(notice: Column) -> Column:
        length = F.sqrt(total(notice["own"], lambda x: x["weight"] * x["weight"]) + notice["others"])
        scores = F.transform(
            templates,
            lambda t: F.struct(
                (
                    total(notice["own"], lambda x: x["weight"] * F.coalesce(t["weights"][x["term"]], F.lit(0.0)))
                    / F.greatest(length, F.lit(1e-9))
                ).alias("score"),
                t["license"].alias("license"),
            ),
        )
        return F.array_max(scores)

    return F.array_max(F.transform(F.transform(notices, entries), closest))


def scan_licenses(
    files: DataFrame, least_score: float = 0.6, key: str = "doc_id", path: str = "path", text: str = "text"
) -> DataFrame:
    """Per row of ``files``: key, path, ``license``, ``score``, ``found`` and ``inherited_from``.

    ``found`` says whether the licence is the file's ``own``, ``inherited`` or
    ``none``.  Of a file's notices the closest to a template counts, of equally
    close templates the last by name; of several licence files in a directory
    the one with the best score, then the smallest key.  NULL texts have no notice, and
    NULL paths lie in the top directory.
    """
    spark = files.sparkSession
    folder = new_workspace(spark, "licenses")
    place = F.coalesce(F.col(path), F.lit(""))
    name = F.element_at(F.split(place, "/"), -1)
    notices = notice_templates()
    # Only texts with a cue are split at all.
    terms = F.when(F.rlike(F.col(text), F.lit(CUE)), terms_of(F.col(text)))
    rows = files.select(
        F.col(key).alias("key"),
        F.col(path).alias("path"),
        F.regexp_replace(place, "/?[^/]*$", "").alias("directory"),
        F.rlike(name, F.lit(LICENSE_FILE)).alias("for_directory"),
        terms.alias("terms"),
    )
    whole = F.when(F.col("for_directory"), best_license(F.array("terms"), license_texts(), common=0.0))
    rows = rows.withColumn("whole", F.when(F.col("terms").isNotNull(), whole))
    # A licence's text names other licences, so notices count only where no text fits.
    windows = F.when(F.col("terms").isNotNull(), notice_windows(F.col("terms"), notices))
    best = F.when(F.col("whole.score") >= least_score, F.col("whole")).when(
        F.size(windows) > 0, best_license(windows, notices)
    )
    rows = rows.withColumn("best", best).drop("terms", "whole")
    rows.withColumn("best", F.when(F.col("best.score") >= least_score, F.col("best"))).write.parquet(f"{folder}/own")
    own = spark.read.parquet(f"{folder}/own")

    given = (
        own.where(F.col("for_directory") & F.col("best").isNotNull())
        .groupBy(F.col("directory").alias("above"))
        .agg(F.min_by("best", F.struct(-F.col("best.score"), "key")).alias("given"))
    )
    steps = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    nearest = (
        own.select("directory")
        .distinct()
        .select("directory", F.explode(F.array_distinct(above)).alias("above"))
        .join(given, "above")
        .groupBy("directory")
        .agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("nearest"))
    )
    has = F.col("best").isNotNull()
    return own.join(nearest, "directory", "left").select(
        F.col("key").alias(key),
        F.col("path").alias(path),
        F.coalesce("best.license", "nearest.given.license").alias("license"),
        F.coalesce("best.score", "nearest.given.score").alias("score"),
        F.when(has, "own").when(F.col("nearest").isNotNull(), "inherited").otherwise("none").alias("found"),
        F.when(~has, F.col("nearest.above")).alias("inherited_from"),
    )
