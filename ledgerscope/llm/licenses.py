"""The licence of every file, from notices in its text or from its directories.

A file's licence is the one that an SPDX line names. Failing that, the whole text
and its leading comment are compared with full licence texts and the usual file
headers, and then each line with short notices, all by the cosine of TF-IDF
vectors. Files without a notice of their own take the licence of the nearest
directory above them that has a licence file.
"""

from __future__ import annotations

import functools
import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.batches import ROWS_AT_ONCE, map_rows
from ledgerscope.sources.tables import materialize

LEAST_COSINE = 0.75

# Names of files whose licence holds for their directory.
LICENSE_FILE = r"(?i)^(licen[sc]e|copying|notice)([._-].*)?$"

# For each licence the word without which a line does not name it, and its names in short notices.
NAMES = {
    "MIT": ("mit", ["MIT License"]),
    "Apache-2.0": ("apache", ["Apache License, Version 2.0", "Apache License 2.0"]),
    "GPL-2.0": ("gnu", ["GNU General Public License, version 2", "GNU General Public License v2.0"]),
    "GPL-3.0": ("gnu", ["GNU General Public License, version 3", "GNU General Public License v3.0"]),
    "LGPL-2.1": ("lesser", ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"]),
    "LGPL-3.0": ("lesser", ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0"]),
    "AGPL-3.0": ("affero", ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"]),
    "MPL-2.0": ("mozilla", ["Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"]),
    "BSD-3-Clause": ("bsd", ["BSD 3-Clause License"]),
    "CC-BY-4.0": ("by", ["CC BY 4.0"]),
    "CC-BY-SA-4.0": ("by-sa", ["CC BY-SA 4.0"]),
    "CC-BY-NC-4.0": ("by-nc", ["CC BY-NC 4.0"]),
}
FORMS = ("{}", "Licensed under {}.", "Licensed under the {}.", "Released under the {}.",
         "This work is licensed under the {}.", "This project is licensed under the {}.",
         "This project is licensed under the {} - see the LICENSE file for details.",
         "This Source Code Form is subject to the terms of the {}.")
OTHER_NOTICES = [
    ("BSD-3-Clause", "bsd-style", "Use of this source code is governed by a BSD-style license."),
    ("LicenseRef-AllRightsReserved", "reserved", "All rights reserved."),
]
# ``(licence, naming word, text)`` of each notice.
NOTICES = OTHER_NOTICES + [(license_id, word, form.format(name)) for license_id, (word, names) in NAMES.items()
                           for name in names for form in FORMS]

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the
GNU {0} as published by the Free Software Foundation, either version {1} of the License, or (at your option) any
later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details.
You should have received a copy of the GNU {0} along with this program. If not, see https://www.gnu.org/licenses/."""

# What stands at the top of source files; the full texts are in license_texts.
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.""",
    "GPL-2.0": _GNU_HEADER.format("General Public License", "2"),
    "GPL-3.0": _GNU_HEADER.format("General Public License", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General Public License", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General Public License", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "BSD-3-Clause": """Use of this source code is governed by a BSD-style license that can be found in the LICENSE
file.""",
}

_SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+-]+\)*(?: (?:OR|AND|WITH) \(*[\w.+-]+\)*)*)")
_IN_BRACKETS = re.compile(r"\(([^()]*)\)")
_LEADING_COMMENT = re.compile(r"(?:\s++|/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|(?:#|//|--|;|%)[^\n]*+)*+", re.DOTALL)
_WORD = re.compile(r"[a-z]+(?:-[a-z]+)*|[0-9]+(?:\.[0-9]+)*")


def words(text: str) -> list[str]:
    return _WORD.findall(text.lower())


VOCABULARY = frozenset(word for _, _, notice in NOTICES for word in words(notice))
NAMING_WORDS = frozenset(word for _, word, _ in NOTICES)


class LicenseTexts:
    """The full texts and headers as weighted vectors, to compare whole texts with.

    Words count by the logarithm of their number, and more the fewer templates
    have them, so that common words alone never make a text look like a licence.
    """

    def __init__(self):
        folder = resources.files(__package__) / "license_texts"
        templates = [(file.name.removesuffix(".txt"), file.read_text("utf-8")) for file in folder.iterdir()
                     if file.name.endswith(".txt")]
        templates = [(name, words(text)) for name, text in sorted([*templates, *HEADERS.items()])]
        found = Counter(word for _, text in templates for word in set(text))
        self.weights = {word: math.log(len(templates) / n) + 1 for word, n in found.items()}
        self.unknown = math.log(len(templates)) + 1
        self.vectors = [(name, self.vector(text)) for name, text in templates]

    def vector(self, text: list[str]) -> dict[str, float]:
        raw = {word: (1 + math.log(n)) * self.weights.get(word, self.unknown) for word, n in Counter(text).items()}
        length = math.sqrt(sum(x * x for x in raw.values()))
        return {word: x / length for word, x in raw.items()}

    def best(self, lines: list[list[str]]) -> tuple[float, str | None]:
        """The closest template to the lines, without those of mostly other words, and its cosine."""
        own = [word for line in lines if 4 * sum(word in self.weights for word in line) >= 3 * len(line) for word in line]
        # A text that is mostly something else only mentions a licence.
        if not own or 2 * len(own) < sum(map(len, lines)):
            return 0.0, None
        vector = self.vector(own)
        return max((sum(x * template.get(word, 0.0) for word, x in vector.items()), name)
                   for name, template in self.vectors)


@functools.cache
def license_texts() -> LicenseTexts:
    return LicenseTexts()


def notice_word_counts(files: DataFrame, text_column: str = "text") -> tuple[int, dict[str, int]]:
    """The number of files, and of those that hold each word of the notices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter({"": batch.num_rows})
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                for text in batch.column(0).slice(start, ROWS_AT_ONCE).to_pylist():
                    found.update(VOCABULARY.intersection(words(text or "")))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    rows = files.select(text_column).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n")).collect()
    counts = {word: n for word, n in rows}  # a row for each word of the notices
    return counts.pop("", 0), counts


class Notices:
    """The notices as weighted vectors, to compare lines with."""

    def __init__(self, n_files: int, counts: dict[str, int]):
        self.weights = {word: math.log((1 + n_files) / (1 + counts.get(word, 0))) + 1 for word in VOCABULARY}
        self.unknown = math.log(1 + n_files) + 1  # of words that no notice has
        self.vectors = [(name, word, self.vector(words(notice))) for name, word, notice in NOTICES]

    def vector(self, line: list[str]) -> dict[str, float]:
        raw = {word: n * self.weights.get(word, self.unknown) for word, n in Counter(line).items()}
        length = math.sqrt(sum(x * x for x in raw.values()))
        return {word: x / length for word, x in raw.items()}

    def best(self, text: str | None) -> tuple[str | None, float | None]:
        """The licence that a text names or comes closest to, and its cosine."""
        text = text or ""
        if named := _SPDX.search(text):
            whole = _IN_BRACKETS.fullmatch(named[1])
            return whole[1] if whole else named[1], 1.0
        lines = [words(line) for line in text.split("\n")]
        comment = [words(line) for line in _LEADING_COMMENT.match(text)[0].split("\n")]
        found = max(license_texts().best(lines), license_texts().best(comment), key=lambda pair: pair[0])
        # Lines of a licence's own text may look like the notice of another.
        if found[0] < LEAST_COSINE:
            found = max(map(self.best_of_line, lines), key=lambda pair: pair[0])
        return (found[1], round(found[0], 6)) if found[0] >= LEAST_COSINE else (None, None)

    def best_of_line(self, own: list[str]) -> tuple[float, str | None]:
        # A line with few words of the notices is too far from all of them.
        if NAMING_WORDS.isdisjoint(own) or 2 * sum(word in VOCABULARY for word in own) <= len(own):
            return 0.0, None
        vector = self.vector(own)
        return max(((sum(x * vector.get(word, 0.0) for word, x in notice.items()), name)
                    for name, naming, notice in self.vectors if naming in vector), key=lambda pair: pair[0])


def scan_licenses(files: DataFrame, id_column: str = "doc_id", path_column: str = "path",
                  text_column: str = "text") -> DataFrame:
    """``(id, path, license, cosine, origin)`` of every file.

    ``origin`` is the file's own path if its text has a notice, or else the
    directory whose licence file counts; both it and ``license`` are null where
    neither is found. A null text has no notice, a null path no directory. If a
    directory has several licence files, the closest notice counts.
    """
    notices = Notices(*notice_word_counts(files, text_column))
    id_type = files.schema[id_column].dataType.simpleString()
    own = materialize(map_rows(
        files.select(id_column, path_column, text_column),
        lambda i, path, text: (i, path, (path or "").rpartition("/")[0], *notices.best(text)),
        f"id {id_type}, path string, directory string, license string, cosine double"), "own-licenses")

    granted = (own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE) & F.col("license").isNotNull())
               .groupBy(F.col("directory").alias("above"))
               .agg(F.max(F.struct("cosine", "license")).alias("granted")))
    steps = F.split("directory", "/")
    above = own.where("license is null and path is not null").select("directory").distinct().select(
        "directory", F.explode(F.sequence(F.lit(0), F.size(steps))).alias("depth"))
    above = above.select("directory", "depth", F.array_join(F.slice(steps, 1, F.col("depth")), "/").alias("above"))
    nearest = above.join(granted, "above").groupBy("directory").agg(
        F.max(F.struct("depth", "above", "granted")).alias("nearest"))
    nothing = F.col("license").isNull() & F.col("path").isNotNull()
    return own.join(nearest, "directory", "left").select(
        F.col("id").alias(id_column), F.col("path").alias(path_column),
        F.when(nothing, F.col("nearest.granted.license")).otherwise(F.col("license")).alias("license"),
        F.when(nothing, F.col("nearest.granted.cosine")).otherwise(F.col("cosine")).alias("cosine"),
        F.when(nothing, F.col("nearest.above")).when(F.col("license").isNotNull(), F.col("path")).alias("origin"))
