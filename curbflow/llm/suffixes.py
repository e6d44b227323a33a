"""Extract the public suffix and registered domain of a host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    sequence,
    size,
    split,
    substring_index,
    transform,
    when,
)

from curbflow.operators.skew import skew_join
from curbflow.session import materialize

# Common second-level labels under country-code TLDs, as in co.uk, co.id and com.ar.
GENERIC_LABELS = (
    "ac",
    "co",
    "com",
    "edu",
    "go",
    "gob",
    "gov",
    "mil",
    "ne",
    "net",
    "or",
    "org",
)


def with_domains(hosts: DataFrame, rules: DataFrame | None = None) -> DataFrame:
    """Add `suffix` and `domain` columns derived from `host`, ignoring any userinfo and port.

    `rules` holds the lines of a public suffix list, as returned by `spark.read.text`. Suffixes of
    any depth, `*.` wildcards, `!` exceptions and `//` comments are supported. Without `rules`, a
    generic label followed by a country code is treated as a suffix. If nothing matches, the suffix
    defaults to the last label.
    """
    hostname = regexp_replace(substring_index("host", "@", -1), r"\.?(:\d*)?$", "")
    normalized = hosts.withColumn("_name", hostname)
    if rules is None:
        is_generic = hostname.rlike(
            rf"(^|\.)({'|'.join(GENERIC_LABELS)})\.[a-z]{{2}}\z"
        )
        normalized = normalized.withColumn("_labels", when(is_generic, 2))
    else:
        normalized = materialize(normalized)
        normalized = skew_join(
            normalized, _match_suffix_lengths(normalized, rules), ["_name"], "left"
        )
    n_labels = coalesce("_labels", lit(1))
    domain_columns = {
        "suffix": _last_labels(n_labels),
        "domain": _last_labels(n_labels + 1),
    }
    return normalized.withColumns(domain_columns).drop("_name", "_labels")


def _last_labels(count: Column) -> Column:
    return call_function("substring_index", col("_name"), lit("."), -count)


def _match_suffix_lengths(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the number of suffix labels (`_labels`) for each `_name` that matches a rule."""
    rule = lower(regexp_extract("line", r"^\s*([^\s/]*)", 1))
    parsed = rules.toDF("line").select(
        regexp_extract(rule, r"^[!*]?", 0).alias("kind"),
        regexp_replace(rule, r"^(!|\*\.)", "").alias("ending"),
    )
    depth = size(split("ending", r"\."))
    parsed = materialize(
        parsed.filter(col("ending") != "").distinct().withColumn("depth", depth)
    )
    (max_depth,) = parsed.agg(F.max("depth")).first()
    suffixes = transform(sequence(lit(1), lit(max_depth or 1)), _last_labels)
    candidates = hosts.select(
        "_name", explode(array_distinct(suffixes)).alias("ending")
    )
    kind, depth = col("kind"), col("depth")
    exception_length = F.max(when(kind == "!", depth - 1))
    longest_match = F.max(depth + (kind == "*").cast("int"))
    matches = skew_join(candidates, parsed, ["ending"]).groupBy("_name")
    return materialize(
        matches.agg(coalesce(exception_length, longest_match).alias("_labels"))
    )
