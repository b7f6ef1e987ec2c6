"""Detect and redact credentials, using a trigram index to select candidate documents for each rule."""

import re
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.spans import merge_spans, split_around_spans
from tillwatch.llm.tasks import annotate
from tillwatch.llm.trigrams import Query, TrigramIndex, build_trigram_query


class SecretRule(NamedTuple):
    """Detection rule for one kind of secret. A match counts if its ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----",
    ),
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bauthorization: *bearer +[\w.~+/=-]{16,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{6,128}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES

_OUTPUT_SCHEMA = (
    "secrets array<struct<kind: string, start: long, end: long>>, redacted_text string"
)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "<REDACTED>"
) -> DataFrame:
    """Add a ``secrets`` column, and a ``redacted_text`` column with each merged secret span replaced by ``mask``.

    Each secret holds the kind, start and end of a full match. Offsets are in code points, with the end exclusive.
    Each rule returns its leftmost non-overlapping matches under ``re.ASCII``. Matches from different rules may
    overlap, and are sorted by start offset, then by rule order.

    The index is partitioned by document: each block of texts is indexed on the trigrams the rules need and searched
    in the task that read it, so there is no shuffle. A rule runs only on texts that satisfy its trigram query, or on
    all texts if it has no required trigram.

    Null or empty texts have no secrets and are left unchanged. Duplicate rows each get a result, empty input gives
    empty output, and existing columns with the output names are overwritten.
    """
    searches = [(rule, build_trigram_query(rule.pattern)) for rule in rules]
    annotated_df = annotate(
        docs, _OUTPUT_SCHEMA, partial(_search_block, searches, mask)
    )
    return annotated_df.withColumn("redacted_text", F.coalesce("redacted_text", "text"))


def _search_block(
    searches: list[tuple[SecretRule, Query]], mask: str, block: pa.Array
) -> tuple[list, list]:
    index = TrigramIndex(
        block, set().union(*(query.trigrams() for _, query in searches))
    )
    texts = [text.decode() for text in block.to_pylist()]
    secrets = [[] for _ in texts]
    for rule, query in searches:
        pattern = re.compile(rule.pattern, re.ASCII)
        for doc_idx in index.candidates(query).tolist():
            for match in pattern.finditer(texts[doc_idx]):
                if len(match[rule.group] or "") >= rule.min_length:
                    secrets[doc_idx].append((rule.kind, *match.span()))

    redacted = [
        (
            mask.join(
                split_around_spans(
                    text, merge_spans(secret[1:] for secret in doc_secrets)
                )
            )
            if doc_secrets
            else None
        )
        for text, doc_secrets in zip(texts, secrets)
    ]
    return [
        sorted(doc_secrets, key=lambda secret: secret[1]) for doc_secrets in secrets
    ], redacted
