"""Detect credentials and classify them by how widely they occur across the corpus.

A value shared by many unrelated owners is treated as an example copied from documentation or a tutorial. A value with
a single owner may still be valid, however many of that owner's repositories contain it. Detected values only leave a
task as SHA-256 hashes.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from evenlend.llm.frames import salted_join, store
from evenlend.llm.tasks import map_texts
from evenlend.operators.joins import look_up
from evenlend.runtime import spread


class Detector(NamedTuple):
    """A regex that captures a candidate value. ``is_explicit`` means the format alone identifies a credential."""

    kind: str
    pattern: str
    min_length: int
    is_explicit: bool = True


# Assignments and long identifiers, followed by the documented key formats of common services.
# Patterns must be valid in both Python's re and RE2.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        12,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 18),
    Detector("hex", r"([0-9a-f]{16,})", 16, is_explicit=False),
    Detector("github", r"((?:gh[pousr]|github_pat)_[A-Za-z0-9_]+)", 30),
    Detector("slack", r"(xox[abprs]-[A-Za-z0-9-]+)", 20),
    Detector("stripe", r"([rs]k_live_[A-Za-z0-9]+)", 24),
    Detector("google", r"(AIza[A-Za-z0-9_-]+)", 39),
    Detector("bearer", r"Bearer ([A-Za-z0-9._~+/=-]+)", 20),
    Detector("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 8),
    Detector(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)", 64
    ),
)

MIN_ENTROPY_BITS = 3.0
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|placeholder|redacted|your|xxxx|12345678",
    re.IGNORECASE,
)

_CANDIDATE_SCHEMA = """candidates array<struct<
    kind: string, start: long, end: long, value_start: long, value_end: long, value_sha256: string, looks_live: boolean
>>"""


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    min_owners: int = 3,
    min_repositories: int = 10,
) -> DataFrame:
    """Scan ``docs`` for secrets and return ``doc_id``, ``text_hash`` and ``findings`` (in text order) for each row.

    Each finding contains the start and end offsets of the match and of its value in code points, its ``kind``, the
    value's hash, the value's ``n_owners`` and ``n_repositories`` counts, and a ``verdict``:

    - ``example``: found under at least ``min_owners`` owners, or at least two owners and ``min_repositories``
      repositories;
    - ``live``: not an example, looks random, and matches an explicit detector in at least one document;
    - ``inert``: anything else, such as a placeholder or a checksum.

    Null owners count as one owner, and an owner's null repositories as one repository.
    """
    passthrough_cols = [
        "doc_id",
        xxhash64("text").alias("text_hash"),
        xxhash64(owner).alias("owner"),
        xxhash64(owner, repository).alias("repository"),
    ]
    scanned = map_texts(
        spread(docs),
        passthrough_cols,
        "text",
        lambda texts: [find_candidates(texts)],
        _CANDIDATE_SCHEMA,
    )
    rows = store(
        scanned.withColumn("row", monotonically_increasing_id()), "secret_candidates"
    )
    candidates = rows.select("row", "owner", "repository", inline("candidates"))

    looks_live = F.max("looks_live").alias("looks_live")
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= min_owners) | (
        (n_owners > 1) & (n_repositories >= min_repositories)
    )
    value_stats = (
        candidates.groupBy("value_sha256", "owner", "repository")
        .agg(looks_live)
        .groupBy("value_sha256", "owner")
        .agg(looks_live, F.count("*").alias("n_repositories"))
        .groupBy("value_sha256")
        .agg(
            looks_live,
            F.count("*").alias("n_owners"),
            F.sum(n_repositories).alias("n_repositories"),
        )
        .withColumn(
            "verdict",
            when(is_example, "example")
            .when(col("looks_live"), "live")
            .otherwise("inert"),
        )
    )
    fields = (
        "start",
        "end",
        "kind",
        "value_start",
        "value_end",
        "value_sha256",
        n_owners,
        n_repositories,
        "verdict",
    )
    classified = salted_join(candidates, value_stats, "value_sha256", spread_by="row")
    findings_by_row = classified.groupBy("row").agg(
        sort_array(collect_list(struct(*fields))).alias("findings")
    )
    findings = coalesce("findings", array()).alias("findings")
    return rows.join(findings_by_row, "row", "left").select(
        "doc_id", "text_hash", findings
    )


def redact_live_secrets(
    docs: DataFrame, scan_results: DataFrame, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace the live secrets found by ``scan_secrets`` with ``mask``, preserving all rows and columns of ``docs``.

    Overlapping spans are replaced by a single mask. Null texts and texts without live secrets are unchanged.
    """
    live_findings = F.filter("findings", lambda finding: finding.verdict == "live")
    value_spans = transform(
        live_findings,
        lambda x: struct(x.value_start.alias("start"), x.value_end.alias("end")),
    )
    spans = scan_results.select(
        col("doc_id").alias("id"), "text_hash", sort_array(value_spans).alias("spans")
    )
    keyed = docs.select(
        struct("*").alias("doc"),
        col("doc_id").alias("id"),
        xxhash64("text").alias("text_hash"),
    )

    text = col("doc.text")
    redacted = aggregate(
        "spans",
        struct(lit("").alias("done"), lit(0).alias("at")),
        lambda acc, span: struct(
            when(span.start < acc.at, acc.done)
            .otherwise(
                concat(
                    acc.done,
                    text.substr(acc.at + 1, span.start.cast("int") - acc.at),
                    lit(mask),
                )
            )
            .alias("done"),
            greatest(acc.at, span.end.cast("int")).alias("at"),
        ),
        lambda acc: concat(acc.done, substr(text, acc.at + 1)),
    )
    joined = look_up(
        keyed, spans.where(size("spans") > 0).distinct(), ["id", "text_hash"]
    )
    return joined.select(
        col("doc").withField("text", coalesce(redacted, text)).alias("doc")
    ).select("doc.*")


def find_candidates(texts: pa.Array) -> list[list[tuple]]:
    """Find each detector's leftmost, non-overlapping matches. Texts are prefiltered with RE2, since few match."""
    candidates: list[list[tuple]] = [[] for _ in range(len(texts))]
    for kind, pattern, min_length, is_explicit in DETECTORS:
        for text_index in np.flatnonzero(
            pc.match_substring_regex(texts, pattern)
        ).tolist():
            for match in re.finditer(pattern, texts[text_index].as_py(), re.ASCII):
                if len(value := match[1]) >= min_length:
                    digest = hashlib.sha256(value.encode()).hexdigest()
                    looks_live = is_explicit and _looks_random(value)
                    candidates[text_index].append(
                        (kind, *match.span(), *match.span(1), digest, looks_live)
                    )
    return candidates


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    n_char_classes = sum(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return (
        entropy >= MIN_ENTROPY_BITS
        and n_char_classes > 1
        and not _PLACEHOLDER.search(value)
    )
