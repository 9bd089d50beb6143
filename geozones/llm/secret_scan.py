"""Secrets in texts, told apart from copied examples by who owns them.

Texts are scanned for credentials, and each found value is counted over the
whole corpus by the distinct repositories and owners that hold it.  A value that
many owners share is a documentation example or a public test key; one that
stays with a single owner looks live.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Collection, Iterator
from itertools import compress

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.session import materialise

#: A value held by this many owners or more is an example that people copy.
EXAMPLE_OWNERS = 3

#: Kinds in their order for equal starts: pattern, group that holds the secret, its smallest length.
KINDS = {
    "assign": (
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
_PATTERNS = {
    # Only the keywords of an assignment may be in either case, and only ASCII letters fold.
    kind: (re.compile(pattern, re.ASCII | (re.IGNORECASE if kind == "assign" else 0)), group, least)
    for kind, (pattern, group, least) in KINDS.items()
}
#: Other forms of credentials: pattern and group that holds the secret.  Owners decide which of them are spans.
_OTHERS = {
    "key_block": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----((?:(?!-----)[\s\S])+)-----END [A-Z ]*PRIVATE KEY-----", 1),
    "service": (
        r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}|xox[abeoprs]-[A-Za-z0-9-]{10,}"
        r"|[sr]k_live_[A-Za-z0-9]{16,}|AIza[\w-]{35}|eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+)",
        0,
    ),
    "url": (r"://[^\s/:@]*:([^\s/:@]+)@", 1),
    # Any random-looking word may be a value that another text assigns to a keyword.
    "bare": (r"[A-Za-z0-9+/_.-]{8,}=*", 0),
}
_OTHERS = {kind: (re.compile(pattern, re.ASCII), group) for kind, (pattern, group) in _OTHERS.items()}
#: What every text with a secret of a kind matches, in the syntax of Arrow's linear-time search of whole columns.
_SIGNS = {
    **{kind: f"(?i){pattern}" if kind == "assign" else pattern for kind, (pattern, _, _) in KINDS.items()},
    **{kind: pattern.pattern for kind, (pattern, _) in _OTHERS.items()},
    "key_block": "-----BEGIN [A-Z ]*PRIVATE KEY-----",
    # A word looks random only if it has both, and between the nearest two stand neither.
    "bare": r"[A-Za-z][+/_.-]*[0-9]|[0-9][+/_.-]*[A-Za-z]",
}
_ORDER = {kind: k for k, kind in enumerate(KINDS)}


def find_secrets(text: str, kinds: Collection[str] = KINDS) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of every secret of `kinds`, by start and then kind; positions are code points.

    Matches of one kind do not overlap; one that is too short still uses up its characters.
    """
    found = [
        (kind, m.start(), m.end(), m.group(group))
        for kind, (pattern, group, least) in _PATTERNS.items()
        if kind in kinds
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return sorted(found, key=lambda s: (s[1], _ORDER[s[0]]))


def looks_random(value: str) -> bool:
    """Letters and digits mixed, without one character making up half of it."""
    return (
        any(c.isdigit() for c in value)
        and any(c.isalpha() for c in value)
        and max(map(value.count, set(value))) * 2 < len(value)
    )


def find_candidates(
    text: str, taken: list[tuple[str, int, int, str]], kinds: Collection[str] = _OTHERS
) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, value) of other possible secrets of `kinds`, none of which overlaps another or one of `taken`."""
    used, found = bytearray(len(text)), []
    for _, start, end, _ in taken:
        used[start:end] = b"\1" * (end - start)
    for kind, (pattern, group) in _OTHERS.items():
        if kind not in kinds:
            continue
        for m in pattern.finditer(text):
            start, end = m.span(group)
            if (kind != "bare" or looks_random(m.group())) and used.find(1, start, end) < 0:
                used[start:end] = b"\1" * (end - start)
                found.append((kind, start, end, m.group(group)))
    return found


def _digest(value: str) -> str:
    """What a value is counted by: a full stop after it belongs to the sentence."""
    return hashlib.sha256(value.rstrip(".").encode()).hexdigest()


def _kinds_in(texts: pa.Array) -> Iterator[list[str]]:
    """For each text, the kinds of which it may hold a secret: most texts hold none, and need no closer look."""
    signs = [pc.match_substring_regex(texts, sign).to_pylist() for sign in _SIGNS.values()]
    return (list(compress(_SIGNS, found)) for found in zip(*signs, strict=True))


_SPANS = "array<struct<kind:string,start:bigint,end:bigint,value_sha256:string,random:boolean>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("value_sha256", pa.string()),
            ("random", pa.bool_()),
        ]
    )
    for batch in batches:
        spans = []
        texts = batch.column(batch.num_columns - 1)
        for text, kinds in zip(texts, _kinds_in(texts), strict=True):
            secrets = []
            if kinds:
                text = text.as_py()
                secrets = find_secrets(text, kinds)
                # The sort is stable, so secrets with equal starts keep their order.
                secrets = sorted(secrets + find_candidates(text, secrets, kinds), key=lambda s: s[1])
            spans.append([(k, start, end, _digest(value), looks_random(value)) for k, start, end, value in secrets])
        columns = [*batch.columns[:-1], pa.array(spans, pa.list_(kind))]
        yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:-1], "spans"])


def scan_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repo_col: str = "doc_id", owner_col: str = "source"
) -> DataFrame:
    """id, repo, owner, spans: the secrets and candidates of every text, values as SHA-256 only.

    A null text holds none.  Columns are picked by name, so others don't matter.
    """
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(repo_col).cast("string").alias("repo"),
        F.col(owner_col).cast("string").alias("owner"),
        F.col(text_col).alias("text"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(_scan, f"id {kind}, repo string, owner string, spans {_SPANS}")


def ownership(found: DataFrame) -> DataFrame:
    """value_sha256, n_repos, n_owners, assigned: how widely each found value is spread, and if any text assigns it.

    Null repositories and owners count as one each.  Repeats within a repository
    collapse before the shuffle, so a value that a third of all texts hold is
    counted from a few partial rows.
    """
    assigned = F.bool_or("assigned").alias("assigned")
    values = found.select(F.explode("spans").alias("s"), "repo", "owner")
    values = values.select("s.value_sha256", "repo", "owner", (F.col("s.kind") == "assign").alias("assigned"))
    holders = values.groupBy("value_sha256", "repo", "owner").agg(assigned)
    by_owner = holders.groupBy("value_sha256", "owner").agg(F.count(F.lit(1)).alias("n"), assigned)
    return by_owner.groupBy("value_sha256").agg(F.sum("n").alias("n_repos"), F.count(F.lit(1)).alias("n_owners"), assigned)


def judge_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repo_col: str = "doc_id",
    owner_col: str = "source",
    example_owners: int = EXAMPLE_OWNERS,
) -> DataFrame:
    """id, spans, n_live, n_example: one row per input row, repeated rows included.

    Spans are all secrets of the kinds in KINDS, and of the other candidates those that
    fewer than `example_owners` owners hold; a bare word must also be assigned to a
    keyword in some text.  n_example counts the spans whose value at least `example_owners` owners hold;
    n_live those of random-looking values that fewer hold.
    """
    found = materialise(
        scan_secrets(docs, id_col, text_col, repo_col, owner_col).withColumn("row", F.monotonically_increasing_id())
    )
    values = found.select("row", F.explode("spans").alias("s")).select("row", "s.*")
    example, certain = F.col("n_owners") >= example_owners, F.col("kind").isin(*KINDS)
    added = ~certain & ~example & ((F.col("kind") != "bare") | F.col("assigned"))
    verdicts = (
        values.join(ownership(found), "value_sha256")
        .groupBy("row")
        .agg(
            F.count_if((certain | added) & ~example & F.col("random")).alias("n_live"),
            F.count_if(certain & example).alias("n_example"),
            F.collect_list(F.when(added, F.col("start"))).alias("added"),
        )
    )
    # Candidates overlap nothing, so their starts name them.
    is_span = lambda s: s["kind"].isin(*KINDS) | F.array_contains("added", s["start"])
    return found.join(verdicts, "row", "left").select(
        F.col("id").alias(id_col),
        F.filter("spans", is_span).alias("spans"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
    )
