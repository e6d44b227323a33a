"""Detect credentials in text and classify them as live or example values by corpus frequency.

An example key from documentation appears in the repositories of many unrelated owners, while a
leaked key is limited to one or two. Candidates are therefore hashed and counted across the whole
corpus. Only hashes and offsets are shuffled, never the text or the secrets themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    get,
    inline,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from curbflow.llm.corpus import unique_column_name, text_or_empty
from curbflow.llm.expressions import let, running_maxima, running_sums
from curbflow.operators.frames import join_on
from curbflow.operators.skew import skew_join
from curbflow.session import materialize


class SecretPattern(NamedTuple):
    """A regex rule for detecting one kind of secret.

    The secret is the last capture group, which must end the match and have at least `min_length`
    characters. Matches of a `certain` pattern are always reported. Other matches are reported only
    if they are specific to a few owners and not contained in a `certain` secret.
    """

    name: str
    pattern: str
    min_length: int
    certain: bool = True


# Credential patterns: an assignment to a sensitive name, a cloud access key ID, a long hex string,
# and any long mixed-case token containing digits. Each has exactly one capture group.
SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"(?i:password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    SecretPattern("access", r"(AKIA[A-Z0-9]{14,})", 18),
    SecretPattern("hex", r"([0-9a-f]{16,})", 16),
    SecretPattern(
        "token",
        r"(?<![\w+/-])(?=[\w+/-]{24})(?=[\w+/-]*\d)(?=[\w+/-]*[a-z])(?=[\w+/-]*[A-Z])([\w+/-]+=*)",
        24,
        certain=False,
    ),
)

_SPANS_TYPE = (
    "array<struct<start: long, order: int, end: long, kind: string, certain: boolean, "
    "repositories: long, owners: long, live: boolean, match_start: long>>"
)

# Randomness heuristic: matches of non-`certain` patterns need at least this many distinct characters.
_MIN_DISTINCT_CHARACTERS = 14


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_repos: int = 5,
    min_example_owners: int = 3,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Return each row's `doc_id` and its `secrets`, sorted by offset and then by `patterns` order.

    Each secret has `kind`, `start` and `end` (in code points, end exclusive), `certain`, `live`,
    and corpus-wide counts of the distinct `repositories` and `owners` containing its value. It is
    classified as an example rather than live if both counts reach their thresholds.

    Null text has no secrets, and null counts as a distinct repository or owner. Duplicate rows are
    preserved but do not increase the counts. Text is scanned in full regardless of length, other
    columns are ignored, and empty input returns no rows.

    `start` is the offset of the value, and `match_start` is the offset of the full match (for an
    assignment, the name). Both spans end at `end`.
    """
    scanned_df = _extract_candidates(docs, repository_col, owner_col, patterns)
    secrets_df = _classify_candidates(scanned_df, min_example_repos, min_example_owners)
    keys_df = scanned_df.select("doc_id", "digest")
    secrets = coalesce("secrets", array().cast(_SPANS_TYPE)).alias("secrets")
    return join_on(keys_df, secrets_df, keys_df.columns, "left").select(
        "doc_id", secrets
    )


def redact_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_repos: int = 5,
    min_example_owners: int = 3,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
) -> DataFrame:
    """Mask the secrets that `scan_secrets` reports in `text`, preserving all rows and columns.

    Live secrets become `<SECRET>`. Examples matching a `certain` pattern become `<EXAMPLE>`, since
    a real key may also be widely copied; other examples are unchanged. Overlapping secrets share
    one mask. Null text stays null, and the `n_chars` column is updated if present.
    """
    scanned_df = _extract_candidates(docs, repository_col, owner_col, patterns)
    digest_col = unique_column_name(docs, "digest")
    secrets_col = unique_column_name(docs, "secrets")
    secrets_df = materialize(
        _classify_candidates(scanned_df, min_example_repos, min_example_owners)
    )
    keyed_df = docs.withColumn(digest_col, xxhash64(text_or_empty()))
    joined_df = skew_join(
        keyed_df,
        secrets_df.toDF("doc_id", digest_col, secrets_col),
        ["doc_id", digest_col],
        "left",
    )
    is_clean = col(secrets_col).isNull()
    text = when(is_clean, col("text")).otherwise(
        _mask_secrets(col("text"), col(secrets_col))
    )
    joined_df = joined_df.withColumn("text", text)
    if "n_chars" in docs.columns:
        n_chars = when(is_clean, col("n_chars")).otherwise(length("text"))
        joined_df = joined_df.withColumn("n_chars", n_chars)
    return joined_df.drop(digest_col, secrets_col)


def format_secret_spans(secrets: Column) -> Column:
    """Format full matches as comma-separated `kind:start:end`, sorted by start and pattern order."""

    def to_sortable_span(secret: Column) -> Column:
        span = concat_ws(":", secret["kind"], secret["match_start"], secret["end"])
        return struct(secret["match_start"], secret["order"], span.alias("span"))

    return array_join(sort_array(transform(secrets, to_sortable_span))["span"], ",")


def _extract_candidates(
    docs: DataFrame,
    repository_col: str,
    owner_col: str,
    patterns: Sequence[SecretPattern],
) -> DataFrame:
    """Extract candidates in one pass over the text, materializing only hashes and match metadata."""
    matches = concat(
        *(
            _find_matches(text_or_empty(), order, rule)
            for order, rule in enumerate(patterns)
        )
    )
    return materialize(
        docs.select(
            "doc_id",
            xxhash64(text_or_empty()).alias("digest"),
            xxhash64(repository_col).alias("repository"),
            xxhash64(owner_col).alias("owner"),
            matches.alias("candidates"),
        )
    )


def _find_matches(text: Column, order: int, rule: SecretPattern) -> Column:
    """Find the leftmost non-overlapping matches. Spark does not return match offsets, so they are
    derived from the cumulative lengths of the matches and the gaps between them."""

    def build_span(match: Column, end: Column) -> Column:
        return struct((end - length(match)).alias("start"), end.alias("end"))

    def build_candidate(value: Column, span: Column) -> Column:
        num_distinct_chars = size(array_distinct(split(value, "")))
        return when(
            (length(value) >= rule.min_length)
            & (lit(rule.certain) | (num_distinct_chars >= _MIN_DISTINCT_CHARACTERS)),
            struct(
                (span["end"] - length(value)).cast("long").alias("start"),
                lit(order).alias("order"),
                span["end"].cast("long").alias("end"),
                lit(rule.name).alias("kind"),
                lit(rule.certain).alias("certain"),
                sha2(value, 256).alias("value"),
                span["start"].cast("long").alias("match_start"),
            ),
        )

    def locate_candidates(matches: Column) -> Column:
        values = regexp_extract_all(text, lit(rule.pattern), 1)
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        ends = running_sums(zip_with(gaps, matches, lambda a, b: length(a) + length(b)))
        candidates = array_compact(
            zip_with(values, zip_with(matches, ends, build_span), build_candidate)
        )
        return when(size(matches) > 0, candidates).otherwise(array())

    return let(regexp_extract_all(text, lit(rule.pattern), 0), locate_candidates)


def _classify_candidates(
    scanned_df: DataFrame, min_example_repos: int, min_example_owners: int
) -> DataFrame:
    """Return the classified `secrets` per `doc_id` and text `digest`, omitting those with none."""
    candidates_df = scanned_df.select("*", inline("candidates")).drop("candidates")
    frequency_df = materialize(
        candidates_df.groupBy("value").agg(
            count_distinct("owner", "repository").alias("repositories"),
            count_distinct("owner").alias("owners"),
        )
    )
    is_live = (col("repositories") < min_example_repos) | (
        col("owners") < min_example_owners
    )
    fields = [
        "start",
        "order",
        "end",
        "kind",
        "certain",
        "repositories",
        "owners",
        "live",
    ]
    secrets_df = (
        skew_join(candidates_df, frequency_df, ["value"])
        .withColumn("live", is_live)
        .filter(col("certain") | col("live"))
        .groupBy("doc_id", "digest")
        .agg(sort_array(collect_set(struct(*fields, "match_start"))).alias("secrets"))
    )

    def drop_contained_candidates(max_ends: Column) -> Column:
        return F.filter("secrets", lambda x, i: x["certain"] | (max_ends[i] < x["end"]))

    certain_ends = transform(
        "secrets", lambda x: when(x["certain"], x["end"]).otherwise(0)
    )
    return secrets_df.withColumn(
        "secrets", let(running_maxima(certain_ends), drop_contained_candidates)
    )


def _mask_secrets(text: Column, secrets: Column) -> Column:
    """Replace each secret span in `text` with its mask, merging overlapping spans."""

    def build_masked_text(max_ends: Column) -> Column:
        def build_segment(secret: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            prefix = substring(
                text,
                (prev_end + 1).cast("int"),
                (secret["start"] - prev_end).cast("int"),
            )
            mask = when(secret["live"], "<SECRET>").otherwise("<EXAMPLE>")
            return when(secret["start"] >= prev_end, concat(prefix, mask))

        suffix = substr(text, (array_max(max_ends) + 1).cast("int"))
        return concat(array_join(transform(secrets, build_segment), ""), suffix)

    return let(running_maxima(secrets["end"]), build_masked_text)
