"""Find mentions of ids in free text, for an id list of any size.

A mention is an ASCII case-insensitive match of an id with no adjacent ASCII letter or digit. A
short list is compiled into a single regex. For a long list, each id is indexed by its rarest
alphanumeric token (its anchor), which must appear as a whole token in any text that mentions it.
Ids with no tokens are indexed by their rarest character. Joining on the anchors gives each text a
regex of only its candidate ids, so the full list is never collected on a single node.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    transform,
    translate,
    when,
    xxhash64,
)

from curbflow.operators.skew import skew_join
from curbflow.session import materialize, release_materialized

PATTERN_COLUMN = "_mention_pattern"

_SHORT_LIST_IDS, _SHORT_LIST_CHARACTERS = 32, 4096
_TOKEN_REGEX = "[A-Za-z0-9]+"
_TOKEN_OR_CHAR_REGEX = f"{_TOKEN_REGEX}|(?s:.)"


class IdMatcher:
    """Match ids from a single-column DataFrame. Allows duplicates; rejects null and empty ids."""

    def __init__(self, ids: DataFrame):
        lowercase_id = translate(
            col("id").cast("string"), ascii_uppercase, ascii_lowercase
        )
        self.folded = materialize(
            ids.toDF("id").select(lowercase_id.alias("id")).distinct()
        )
        length = coalesce(F.length("id"), lit(0))
        id_count, total_length, min_length, all_have_tokens = self.folded.agg(
            count("*"),
            F.sum(length),
            F.min(length),
            bool_and(col("id").rlike(_TOKEN_REGEX)),
        ).first()
        self._piece = _TOKEN_REGEX if all_have_tokens else _TOKEN_OR_CHAR_REGEX
        if min_length == 0:
            raise ValueError("An id is null or empty.")
        if (
            id_count <= _SHORT_LIST_IDS
            and (total_length or 0) <= _SHORT_LIST_CHARACTERS
        ):
            self._pattern = self.folded.agg(_pattern()).first()[0]
            self._filed = None
        else:
            self._pattern, self._filed = None, materialize(
                _anchor_by_rarest_token(self.folded)
            )

    def with_pattern(self, df: DataFrame, text_col: str) -> DataFrame:
        """Add `PATTERN_COLUMN`, a regex matching only the mentions in each text, longest first.

        The pattern is null when the text has no candidate ids. `df` is read more than once.
        """
        if self._filed is None:
            return df.withColumn(PATTERN_COLUMN, lit(self._pattern))
        # Hash collisions are harmless: the colliding texts just share a longer pattern.
        df = df.withColumn("_text_hash", xxhash64(text_col))
        tokens = df.select(
            "_text_hash",
            explode(_extract_distinct_matches(text_col, lit(self._piece))).alias("run"),
        )
        tokens = tokens.select("_text_hash", _anchor_hash().alias("anchor"))
        anchors = self._filed.select("anchor")
        matched_anchors = materialize(
            skew_join(tokens, anchors, ["anchor"], "semi").distinct()
        )
        candidates = skew_join(matched_anchors, self._filed, ["anchor"])
        patterns = materialize(
            candidates.groupBy("_text_hash").agg(_pattern().alias(PATTERN_COLUMN))
        )
        release_materialized(matched_anchors)
        return skew_join(df, patterns, ["_text_hash"], "left").drop("_text_hash")


def _extract_distinct_matches(text_col: str, pattern: Column) -> Column:
    return array_distinct(regexp_extract_all(text_col, pattern, 0))


def _anchor_hash() -> Column:
    return xxhash64(lower("run"))


def _anchor_by_rarest_token(ids: DataFrame) -> DataFrame:
    """Return each `id` with the hash of its rarest token as `anchor`."""
    token_regex = when(col("id").rlike(_TOKEN_REGEX), _TOKEN_REGEX).otherwise(
        _TOKEN_OR_CHAR_REGEX
    )
    tokens = ids.select(
        "id", explode(_extract_distinct_matches("id", token_regex)).alias("run")
    )
    shared_tokens = materialize(tokens.groupBy("run").count().filter(col("count") > 1))
    token_counts = skew_join(tokens, shared_tokens, ["run"], "left").fillna(
        1, ["count"]
    )
    rarest_hash = min_by(_anchor_hash(), col("count") - F.length("run") / 2**32)
    return token_counts.groupBy("id").agg(rarest_hash.alias("anchor"))


def _pattern() -> Column:
    """Aggregate ids into one regex, sorted descending so each id is tried before its prefixes."""
    ids = sort_array(collect_set("id"), asc=False)
    escaped = transform(ids, lambda id_: regexp_replace(id_, r"\p{Punct}", r"\\$0"))
    alternation = array_join(array_append(escaped, "(?!)"), "|")
    return concat(lit("(?i)(?<![a-z0-9])(?:"), alternation, lit(")(?![a-z0-9])"))
