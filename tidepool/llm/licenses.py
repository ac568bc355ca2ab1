"""Licences of files: notices compared with templates, then inherited by directory.

A notice is compared by the cosine of sparse TF-IDF vectors.  A file without one gets the
licence of the nearest directory above it that has a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.scratch import map_arrow, saved

#: Notices by which a licence is known, by SPDX name.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the License)", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "Permission is hereby granted, free of charge, to any person obtaining a copy",
            "SPDX-License-Identifier: MIT"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0"],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 License"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 License"],
}
#: A notice has one of these; the sentence around it is what is compared.
CUE = re.compile(r"licen[sc]e|permission is hereby granted|redistribution and use", re.IGNORECASE)
SENTENCE_END = re.compile(r"\n|[.!?](?=\s)")
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"
LIKE_FROM = 0.6
#: Sentences are compared in pieces of this many words.
PIECE_WORDS = 40
#: Parts in which the files of a directory meet its licence, so that a huge one is spread.
DIRECTORY_PARTS = 32


def _terms(text: str) -> Counter:
    return Counter(re.findall(r"[a-z]+|[0-9]+", text.lower()))


class Templates:
    """TF-IDF vectors of the templates."""

    def __init__(self, templates: dict[str, list[str]] = TEMPLATES):
        self.names = [name for name, notices in templates.items() for _ in notices]
        counts = [_terms(t) for notices in templates.values() for t in notices]
        seen = Counter(w for c in counts for w in c)
        self.weight = {w: float(np.log((1 + len(counts)) / n) + 0.1) for w, n in seen.items()}
        self.other = float(np.log(1 + len(counts)))
        self.vectors = [self._vector(c) for c in counts]

    def _vector(self, counts: Counter) -> dict[str, float]:
        raw = {w: n * self.weight.get(w, self.other) for w, n in counts.items()}
        size = sum(v * v for v in raw.values()) ** 0.5 or 1.0
        return {w: v / size for w, v in raw.items()}

    def nearest(self, notice: str) -> tuple[float, str]:
        """Highest cosine and its licence."""
        v = self._vector(_terms(notice))
        return max((sum(x * v.get(w, 0.0) for w, x in t.items()), name) for t, name in zip(self.vectors, self.names))


def find_notice(text: str, templates: Templates) -> tuple[str | None, float]:
    """The licence whose template a sentence of the text is most like, if any is like it."""
    best, done = (0.0, None), -1
    for cue in CUE.finditer(text):
        if cue.start() < done:
            continue
        before = max(text.rfind("\n", 0, cue.start()), text.rfind(". ", 0, cue.start())) + 1
        after = SENTENCE_END.search(text, cue.end())
        done = after.start() if after else len(text)
        words = text[before:done].split()
        for at in range(0, max(len(words), 1), PIECE_WORDS):
            best = max(best, templates.nearest(" ".join(words[at:at + PIECE_WORDS])), key=lambda x: x[0])
    return (best[1], best[0]) if best[0] >= LIKE_FROM else (None, best[0])


def scan_licences(files: DataFrame) -> DataFrame:
    """``files`` (path, text, any others) -> the others, path, license, similarity, found_in.

    ``found_in`` is the file's own path, or the directory whose licence file it follows.
    Files with neither have a null license, and so have those without a path or text.
    Where a directory has several licence files, the most similar one counts, then the
    first by name.
    """
    def step(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates()
        for batch in batches:
            texts = batch.column("text")
            likely = pc.fill_null(pc.match_substring_regex(texts, CUE.pattern, ignore_case=True), False)
            found = [find_notice(t.as_py(), templates) if yes.as_py() else (None, 0.0) for t, yes in zip(texts, likely)]
            rest = batch.drop_columns(["text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                [*rest.schema.names, "license", "similarity"])

    files = files.drop("license", "similarity", "found_in", "directory", "part")
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema if f.name != "text")
    own = saved(map_arrow(files, step, f"{kept}, license string, similarity double")
                .withColumn("directory", F.regexp_replace("path", "/?[^/]*$", "")), "licences")
    licensed = (own.where(F.col("path").rlike(LICENCE_FILE) & F.col("license").isNotNull()).groupBy("directory")
                .agg(F.min_by("license", F.struct(-F.col("similarity"), "path")).alias("inherited")))
    # every directory with each one above it; the deepest with a licence wins
    parts = F.split("directory", "/")
    above = (own.select("directory").where("directory is not null").distinct()
             .select("directory", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)),
                                                        lambda i: F.array_join(F.slice(parts, 1, i), "/"))).alias("parent")))
    nearest = (above.join(licensed.withColumnRenamed("directory", "parent"), "parent").groupBy("directory")
               .agg(F.max_by(F.struct("parent", "inherited"), F.length("parent")).alias("near")))
    nearest = nearest.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_PARTS - 1))))
    return (own.withColumn("part", F.pmod(F.hash("path"), F.lit(DIRECTORY_PARTS))).join(nearest, ["directory", "part"], "left")
            .withColumn("found_in", F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("near.parent")))
            .withColumn("license", F.coalesce("license", "near.inherited")).drop("near", "directory", "part"))
