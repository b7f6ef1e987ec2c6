"""Licence detection by hashing canonical text, using only built-in Spark functions.

Normalisation follows the SPDX matching guidelines: case, whitespace, punctuation, list markers, copyright
lines and spelling variants are ignored. Any other change of wording prevents a match.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.known_licenses import common_licenses
from tillwatch.sources.scratch import materialize_with_metrics

# Maps spelling variants to their canonical form. Both are written without spaces or hyphens.
SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "cancelled": "canceled",
    "centre": "center",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
    "wilful": "willful",
}

# Both match after any indentation and comment markers. A sentence that just wraps before "copyright" does not match.
_COPYRIGHT_LINE = (
    r"(?:copyright[ \t:]*+(?:\(c\)|©|[0-9<\[])|©|\(c\)[ \t]*+[0-9])[^\n]*+"
)
_LIST_MARKER = r"\(?(?:[0-9]{1,2}|[a-z])[.)](?=[ \t])"
_LINE_NOISE = rf"\n[^\p{{L}}\p{{N}}\n©(]*+(?:{_COPYRIGHT_LINE}|{_LIST_MARKER})"
_RIGHTS_RESERVED_TEXT = "allrightsreserved"


def find_licenses(
    docs: DataFrame, catalogue: DataFrame | None = None, broadcast_bytes: int = 16 << 20
) -> DataFrame:
    """Return one row per document: ``doc_id``, the canonical ``digest`` of its full text, ``licenses`` and ``scope``.

    ``catalogue`` has a ``license`` and a ``text`` per known variant, and defaults to the built-in one. A full-text
    match has scope ``text``. Otherwise, matches on whole paragraphs and lines, such as headers and notices, are
    reported with scope ``part``. ``licenses`` is sorted and includes every licence that shares a matched text.

    A null or empty text gets the digest of the empty string, no licences and a null scope. Rows are deduplicated by id
    and canonical text. Other columns are ignored, and empty input gives empty output. Catalogue rows with a null
    ``license`` or empty canonical text are ignored.

    If the catalogue's identifiers and digests fit in ``broadcast_bytes``, they are broadcast and only one row per
    document is shuffled. Otherwise the join shuffles digests, never texts, and adaptive execution handles skewed keys.
    """
    catalogue = common_licenses(docs.sparkSession) if catalogue is None else catalogue
    variants_df = catalogue.select(
        "license", _canonical_lines(F.col("text")).alias("lines")
    )
    valid_df = variants_df.filter("license IS NOT NULL AND lines != ''")
    license_keys_df = valid_df.select("license", _digest(F.col("lines")).alias("key"))
    lookup_df, metrics = materialize_with_metrics(
        license_keys_df.distinct(),
        size=F.sum(F.octet_length("license") + F.octet_length("key")),
    )
    if (metrics["size"] or 0) <= broadcast_bytes:
        lookup_df = F.broadcast(lookup_df)

    canonical_df = docs.select("doc_id", _canonical_lines(F.col("text")).alias("lines"))
    paragraphs = F.filter(
        F.split("lines", "\n\n+"),
        lambda part: part.contains("\n") & (part != F.col("lines")),
    )
    parts = F.array_distinct(
        F.array_remove(F.concat(paragraphs, F.split("lines", "\n")), "")
    )
    doc_keys_df = canonical_df.select(
        "doc_id", F.transform(F.concat(F.array("lines"), parts), _digest).alias("keys")
    )
    doc_keys_df = (
        doc_keys_df.withColumn("digest", F.col("keys")[0])
        .withColumn("key", F.explode_outer("keys"))
        .drop("keys")
    )

    is_full_text = F.col("key") == F.col("digest")
    matches_df = doc_keys_df.join(lookup_df, "key", "left").filter(
        is_full_text | F.isnotnull("license")
    )
    licenses_df = matches_df.groupBy("doc_id", "digest").agg(
        F.collect_set(F.when(is_full_text, F.col("license"))).alias("of_text"),
        F.collect_set("license").alias("of_parts"),
    )
    has_full_match = F.size("of_text") > 0
    return licenses_df.select(
        "doc_id",
        "digest",
        F.array_sort(
            F.when(has_full_match, F.col("of_text")).otherwise(F.col("of_parts"))
        ).alias("licenses"),
        F.when(has_full_match, "text")
        .when(F.size("of_parts") > 0, "part")
        .alias("scope"),
    )


def _canonical_lines(text: Column) -> Column:
    """Normalise text to lowercase letters and digits with canonical spellings, preserving line breaks."""
    lowercased = F.concat(F.lit("\n"), F.lower(F.coalesce(text, F.lit(""))))
    stripped = F.regexp_replace(
        F.regexp_replace(lowercased, _LINE_NOISE, "\n"), r"[^a-z\p{L}\p{N}&\n]++", ""
    )
    normalized = reduce(
        lambda acc, pair: F.replace(acc, *map(F.lit, pair)), SPELLINGS.items(), stripped
    )
    return F.btrim(normalized, F.lit("\n"))


def _digest(lines: Column) -> Column:
    """Hash canonical lines, skipping a leading "all rights reserved" as part of the preceding copyright line."""
    start = F.when(
        lines.startswith(_RIGHTS_RESERVED_TEXT + "\n"), len(_RIGHTS_RESERVED_TEXT) + 1
    ).otherwise(1)
    return F.sha2(
        F.substr(F.replace(lines, F.lit("\n"), F.lit("")).cast("binary"), start), 256
    )
