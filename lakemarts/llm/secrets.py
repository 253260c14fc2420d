"""Secrets in texts, told apart from widely copied examples by who else holds them.

Patterns find candidates in every text (:data:`PATTERNS`). A credential that is live belongs
to one owner; a value from a manual or a tutorial turns up with many. So the hash of each
value is counted over the whole corpus by distinct owners and repositories, and a value held
by at least ``example_owners`` owners is an example, any other is owner-specific.

Everything is built from SQL functions. ``regexp_extract_all`` gives the matches of a text
and ``split`` by the same pattern the text between them, so the running sum of both lengths
gives each match's place. The sums are taken over one row per match, so a text with very many
matches, such as a list of checksums, takes time in proportion to them. Offsets count code
points and ends are exclusive. Only hashes of the values are written to intermediate tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemarts.llm.text import saved
from lakemarts.sources.lake import read_table


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: its matches, the part that is the secret, and the least length of that part."""

    kind: str
    regex: str
    value: str
    least: int


# In the order in which spans with the same start are listed, the base kinds first. Only ASCII letters match in either
# case under (?i). A run is matched whole and then measured, so that a short one is not searched again.
PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
        r"""^(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$""",
        6,
    ),
    Pattern("access", r"AKIA[A-Z0-9]+", r"^(.*)$", 20),
    Pattern("hex", r"[0-9a-f]{24,}", r"^(.*)$", 24),
    Pattern("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", r"^(.*)$", 30),
    Pattern("login", r"://[A-Za-z0-9._-]+:[^\s/@:]{6,}@", r":([^\s/@:]+)@$", 6),
)
BASE_KINDS = tuple(p.kind for p in PATTERNS[:3])
EXAMPLE_OWNERS = 3

FOUND = "array<struct<rank:int,place:int,gap:int,size:int,long_enough:boolean,value:bigint>>"


def _matches(p: Pattern, rank: int) -> Column:
    """The matches of one pattern in column ``text``, as :data:`FOUND`; ``gap`` is the length of the text before each."""
    hits = F.regexp_extract_all("text", F.lit(p.regex), F.lit(0))
    gaps = F.slice(F.split("text", p.regex, -1), 1, F.size(hits))

    def match(pair: Column, place: Column) -> Column:
        value = F.regexp_extract(pair["hit"], p.value, 1)
        return F.struct(
            F.lit(rank).alias("rank"),
            place.alias("place"),
            F.length(pair["gap"]).alias("gap"),
            F.length(pair["hit"]).alias("size"),
            (F.length(value) >= p.least).alias("long_enough"),
            F.xxhash64(value).alias("value"),
        )

    found = F.transform(F.arrays_zip(hits.alias("hit"), gaps.alias("gap")), match)
    return F.when(F.col("text").rlike(p.regex), found).otherwise(F.array().cast(FOUND))


def _listed(found: Column) -> Column:
    kinds = F.array(*[F.lit(p.kind) for p in PATTERNS])
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", F.get(kinds, x["rank"]), x["start"], x["stop"])), ",")


def secret_spans(
    documents: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    owner: str = "source",
    repository: str = "source",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """One row per row of ``documents`` with its secrets.

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans of the three base kinds,
    ``base_sha256`` is the digest of their list, ``spans`` lists all spans as
    ``kind:start:stop``, and ``n_live`` and ``n_examples`` count the spans whose value is
    owner-specific or widely copied. A NULL text is empty, a NULL owner counts as no owner,
    and repeated rows each get their result.
    """
    rows = documents.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
    )
    found = F.concat(*[_matches(p, i) for i, p in enumerate(PATTERNS)])
    scanned = saved(
        rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository", found.alias("found")), "secrets"
    )
    so_far = Window.partitionBy("row", "rank").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = (
        scanned.select("row", "owner", "repository", F.inline("found"))
        .withColumn("stop", F.sum(F.col("gap") + F.col("size")).over(so_far))
        .where("long_enough")
        .select("row", "owner", "repository", "value", F.struct((F.col("stop") - F.col("size")).alias("start"), "rank", "stop").alias("span"))
    )
    # One row per value, owner and repository first, so a value that is everywhere is counted from few rows.
    holders = spans.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one"))
    spread = holders.groupBy("value").agg(
        F.count_distinct("owner").alias("owners"), F.count_distinct("repository").alias("repositories")
    )
    example = (F.col("owners") >= example_owners) & (F.col("repositories") >= example_owners)
    kind = lambda k: F.count_if(F.col("span.rank") == [p.kind for p in PATTERNS].index(k)).alias(f"n_{k}")
    judged = spans.join(spread, "value").groupBy("row").agg(
        F.sort_array(F.collect_list("span")).alias("spans"),
        *[kind(k) for k in BASE_KINDS],
        F.count_if(~example).alias("n_live"),
        F.count_if(example).alias("n_examples"),
    )
    base = F.filter("spans", lambda x: x["rank"] < len(BASE_KINDS))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id",
        *[count(f"n_{k}") for k in BASE_KINDS],
        F.sha2(F.coalesce(_listed(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(_listed(F.col("spans")), F.lit("")).alias("spans"),
        count("n_live"),
        count("n_examples"),
    )


def document_secrets(spark: SparkSession, lake: str) -> DataFrame:
    """Secrets in the documents of the lake; a document's source is both its owner and its repository."""
    return secret_spans(read_table(spark, lake, "documents"))
