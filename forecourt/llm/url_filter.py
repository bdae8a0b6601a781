"""Allow or block URLs by host and path rules, using an equi-join on short hash prefixes.

Each URL is expanded into the candidate expressions that a rule could match: a host suffix followed by a path prefix.
Expressions are joined to rules on the first bytes of their SHA-256 digests, the full digests are compared to discard
prefix collisions, and the longest matching rule sets the verdict. Only built-in DataFrame functions are used.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import broadcast_if_small
from forecourt.sources.folders import staged

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` for each distinct ``page_id``, host and path.

    A rule matches its host and all subdomains when the URL path starts with the rule's path. The longest rule takes
    precedence; ties go to the longer host, then to a block rule. If no rule matches, ``rule`` is null and the verdict
    is `default`. A null URL, or one without ``://``, has an empty host and path and matches nothing. Host matching is
    ASCII case-insensitive and path matching is case-sensitive. Pages are deduplicated and other columns are ignored.

    Args:
        pages: DataFrame with ``page_id`` and ``url`` columns.
        rules: DataFrame with ``host``, ``path`` and ``verdict`` columns. A null path matches every path. Rules without
            a host, or with a verdict other than allow or block, are ignored. A table too large to broadcast is
            shuffled, and adaptive query execution then handles skew from rules that match very many pages.
        default: Verdict for pages that match no rule.
        prefix_bytes: Number of digest bytes used as the join key, from 1 to 7. Does not affect the result.
    """
    hashed_rules = staged(_hash_rules(rules, prefix_bytes))
    expressions = _expand_url_expressions(pages, hashed_rules)
    candidates = expressions.withColumn(
        "prefix", _hash_prefix(F.col("digest"), prefix_bytes)
    ).join(
        broadcast_if_small(hashed_rules.select("prefix", "rule_digest", "precedence")),
        "prefix",
        "left",
    )
    best_match = F.max(
        F.when(F.col("digest") == F.col("rule_digest"), F.col("precedence"))
    )
    return candidates.groupBy("page_id", "host", "path").agg(
        best_match["rule"].alias("rule"),
        F.coalesce(best_match["verdict"], F.lit(default)).alias("verdict"),
    )


def _hash_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat(host, path)
    precedence = F.struct(
        F.length(rule).alias("length"),
        F.length(host).alias("host_length"),
        F.col("verdict"),
        rule.alias("rule"),
    )
    return rules.filter(
        (F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _hash_prefix(_expression_digest(host, path), prefix_bytes).alias("prefix"),
        _expression_digest(host, path).alias("rule_digest"),
        precedence.alias("precedence"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("cut"),
        path.endswith("/").alias("is_directory"),
    )


def _expand_url_expressions(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each page into one row per candidate expression, with that expression's digest.

    Only host label counts and path lengths that occur in some rule are generated, so even a very long URL has few
    expressions. The size of the collected lists is bounded by the length of the longest rule.
    """
    rule_lengths = rules.agg(
        F.collect_set("labels"),
        F.collect_set(F.when(F.col("is_directory"), F.col("cut"))),
        F.collect_set(F.when(~F.col("is_directory"), F.col("cut"))),
    ).first()
    label_counts, dir_lengths, other_lengths = (
        F.lit(sorted(values)).cast("array<int>") for values in rule_lengths
    )

    url = F.coalesce("url", F.lit(""))
    host = F.col("host")
    path = F.col("path")
    suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    prefix_lengths = F.array_union(
        F.filter(dir_lengths, lambda length: F.substring(path, length, 1) == "/"),
        F.filter(other_lengths, lambda length: length <= F.length(path)),
    )
    return (
        pages.select(
            "page_id",
            _ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias(
                "host"
            ),
            F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        )
        .withColumn("suffix", F.explode_outer(F.array_distinct(suffixes)))
        .withColumn("cut", F.explode_outer(prefix_lengths))
        .select(
            "page_id",
            host,
            path,
            _expression_digest(F.col("suffix"), F.left(path, F.col("cut"))).alias(
                "digest"
            ),
        )
    )


def _expression_digest(host: Column, path: Column) -> Column:
    """Hash a host and path with SHA-256. The ``#`` separator occurs in neither, so the concatenation is unambiguous."""
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _hash_prefix(digest: Column, num_bytes: int) -> Column:
    return F.conv(F.hex(F.substring(digest, 1, num_bytes)), 16, 10).cast("long")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)
