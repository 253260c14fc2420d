"""Licences of files, found in their text or inherited from a directory.

Notices are compared with templates as sparse TF-IDF vectors by cosine, with document
frequencies counted over all files. A notice may be any run of lines, as long as the template, so
it is found however it is wrapped; it is a *header* and covers the file itself. A file that as a
whole is close to a template, or begins with the title of a licence, is a *licence file* and
covers its directory. A file without a header takes the licence of the nearest directory above it
that has one. For that, every file's directory is joined with the licensed directories once per
level above it, so only paths are compared, never files with each other.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemarts.llm.notices import TEMPLATES, Template
from lakemarts.llm.text import as_bytes, saved, slices, term_counts, words
from lakemarts.sources.lake import read_table

SIMILARITY = 0.8


# A title may follow this many other lines at the beginning of a file.
LINES_BEFORE_TITLE = 2


class Notices:
    """TF-IDF vectors of the templates; a word that no template has weighs as one found in a single file."""

    def __init__(self, templates: Sequence[Template], frequency: Mapping[bytes, int], files: int, least: float):
        self.templates, self.least = templates, least
        self.unknown = np.log(files + 1) + 1
        self.idf = {t: np.log((files + 1) / (n + 1)) + 1 for t, n in frequency.items()}
        tokens = [words(t.text.encode()) for t in templates]
        self.sizes = [len(t) for t in tokens]
        self.vectors = [self.vector(t) for t in tokens]
        self.needed = [set(words(t.needed.encode())) for t in templates]
        self.column = {t: i for i, t in enumerate(self.idf)}
        self.weights = np.array([[v.get(t, 0.0) for t in self.column] + [0.0] for v in self.vectors])
        self.idfs = np.array([*self.idf.values(), self.unknown])

    def vector(self, tokens: list[bytes]) -> dict[bytes, float]:
        v = {t: n * self.idf.get(t, self.unknown) for t, n in Counter(tokens).items()}
        norm = sum(x * x for x in v.values()) ** 0.5
        return {t: x / norm for t, x in v.items()}

    def cosine(self, template: int, tokens: list[bytes]) -> float:
        vector = self.vector(tokens)
        return float(round(sum(x * vector.get(t, 0.0) for t, x in self.vectors[template].items()), 9))

    def possible(self, present: set[bytes]) -> np.ndarray:
        """Templates that a text with these of their words can be close to: no cosine exceeds the weight of the shared words."""
        columns = [self.column[t] for t in present]
        near = np.flatnonzero((self.weights[:, columns] ** 2).sum(axis=1) >= self.least**2 - 1e-9)
        return np.array([i for i in near if self.needed[i] <= present], np.int64)

    def find(self, text: bytes) -> tuple[str | None, float, bool]:
        """The licence that a text states, the cosine of its notice, and whether the text is a licence file.

        A title counts before other notices, a closer notice before others, then the first by name.
        """
        tokens = words(text)
        possible = self.possible(self.column.keys() & set(tokens))
        if not len(possible):
            return None, 0.0, False
        lengths = np.array([n for n in (len(words(line)) for line in text.split(b"\n")) if n])
        stops = np.cumsum(lengths)
        starts = stops - lengths
        columns = np.array([self.column.get(t, len(self.column)) for t in tokens])
        squares = np.append(0.0, np.cumsum(self.idfs[columns] ** 2))
        best = (False, self.least - 1e-9, None, -1)
        for i in possible:
            template = self.templates[i]
            first = starts[: LINES_BEFORE_TITLE + 1] if template.title else starts
            # The runs of lines just shorter and just longer than the template.
            reach = np.searchsorted(stops, first + self.sizes[i])
            longer = np.minimum(reach, len(stops) - 1)
            shorter = np.maximum(reach - 1, np.arange(len(first)))
            a, b = np.concatenate([first, first]), np.concatenate([stops[longer], stops[shorter]])
            # Repeated words only make a vector longer, so this is never below the cosine.
            products = np.append(0.0, np.cumsum(self.weights[i, columns] * self.idfs[columns]))
            bound = (products[b] - products[a]) / np.sqrt(squares[b] - squares[a])
            for at in np.flatnonzero(bound >= self.least - 1e-9):
                run = tokens[a[at] : b[at]]
                if not self.needed[i].issubset(run):
                    continue
                cosine = self.cosine(i, run)
                if (template.title, cosine) > best[:2] or (template.title, cosine) == best[:2] and template.license < best[2]:
                    best = (template.title, cosine, template.license, i)
        title, cosine, name, i = best
        return (name, cosine, title or self.cosine(i, tokens) >= self.least) if name else (None, 0.0, False)


def scan_notices(files: DataFrame, keep: list[Column], text: str, templates: Sequence[Template], least: float) -> DataFrame:
    """``keep`` with ``header``, ``header_cosine`` and ``whole``, the licence that a licence file states."""
    rows = files.select(*keep, as_bytes(text).alias("_text"))
    terms = frozenset(t for n in templates for t in words(n.text.encode()))
    everywhere = term_counts(rows.withColumn("_all", F.lit(0)), "_all", lambda t: terms.intersection(words(t)))
    counted = {r["term"] and bytes(r["term"]): r["n"] for r in everywhere.collect()}
    total = counted.pop(None, 0)
    notices = Notices(templates, {t: counted.get(t, 0) for t in sorted(terms)}, total, least)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_text").schema.fields)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = [notices.find(t) for t in batch.column(batch.num_columns - 1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:-1],
                    pa.array([name for name, _, _ in found], pa.string()),
                    pa.array([cosine for _, cosine, _ in found], pa.float64()),
                    pa.array([name if whole else None for name, _, whole in found], pa.string()),
                ],
                [*batch.schema.names[:-1], "header", "header_cosine", "whole"],
            )

    return rows.mapInArrow(run, f"{fields}, header string, header_cosine double, whole string")


def licenses(
    files: DataFrame,
    path: Column,
    doc_id: str = "doc_id",
    text: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    least: float = SIMILARITY,
) -> DataFrame:
    """One row per row of ``files``: ``doc_id, path, license, cosine, found_in``.

    ``found_in`` is ``header``, or the directory whose licence file covers the file, or NULL
    without a licence. A directory with several licence files has the licence that most of them
    state, the first by name if several do. NULL texts are empty; a NULL path is in no directory.
    """
    scanned = saved(scan_notices(files, [F.col(doc_id).alias("doc_id"), path.alias("path")], text, templates, least), "notices")
    directory = F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    stated = scanned.where(F.col("whole").isNotNull() & F.col("path").isNotNull())
    votes = stated.groupBy(directory.alias("directory"), F.col("whole").alias("license")).agg(F.count("*").alias("n"))
    covered = saved(
        votes.groupBy("directory").agg(F.min_by("license", F.struct(-F.col("n"), "license")).alias("inherited")), "licensed"
    )
    # The directories of files without a header, each once, with all directories above them.
    below = scanned.where(F.col("header").isNull() & F.col("path").isNotNull()).select(directory.alias("below")).distinct()
    parts = F.split("below", "/")
    levels = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    above = below.select("below", F.explode(F.array_distinct(levels)).alias("directory"))
    nearest = above.join(covered, "directory").groupBy("below").agg(
        F.max_by(F.struct("directory", "inherited"), F.length("directory")).alias("nearest")
    )
    own = F.col("header").isNotNull()
    return scanned.join(nearest, directory == F.col("below"), "left").select(
        "doc_id",
        "path",
        F.when(own, F.col("header")).otherwise(F.col("nearest.inherited")).alias("license"),
        F.when(own, F.col("header_cosine")).alias("cosine"),
        F.when(own, F.lit("header")).otherwise(F.col("nearest.directory")).alias("found_in"),
    )


def document_licenses(spark: SparkSession, lake: str) -> DataFrame:
    """The licence of each document of the lake; a document lies in the folder of its language within its source's."""
    path = F.concat_ws("/", F.col("source"), F.col("lang"), F.col("doc_id").cast("string"))
    return licenses(read_table(spark, lake, "documents"), path)
